"""Match legacy codes, ignoring case and trailing spaces."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, upper

from claimroles.errors import SettingError


def normalize_code(column: str) -> Column:
    """Normalize a code by lowercasing it and trimming trailing spaces."""
    return expr(f"lower(rtrim({column}))")


def is_code(column: str, *codes: str) -> Column:
    """Return whether the column matches any of the codes, or null if the column is null."""
    return normalize_code(column).isin([code.rstrip(" ").lower() for code in codes])


def is_code_if_given(column: str, code: str | None) -> Column:
    """Apply ``is_code`` as an optional filter that matches every row when ``code`` is ``None``."""
    return lit(True) if code is None else is_code(column, code)


def is_yes(flag_column: str) -> Column:
    """Return whether a link flag is ``YES``. Similar values such as ``Y`` do not match."""
    return is_code(flag_column, "YES")


def contains_keyword(column: str, keyword: str) -> Column:
    """Return whether free text contains the keyword, ignoring case."""
    return upper(column).contains(keyword.upper())


def is_blank(column: str) -> Column:
    """Return whether text is empty or only spaces. Tabs and other whitespace are not blank."""
    return expr(f"rtrim({column}) = ''")


def validate_code(parameter: str, value: str, choices: Iterable[str]) -> str:
    """Return the choice matching ``value``, or raise so that a typo cannot yield an empty report."""
    choices_by_code = {choice.lower(): choice for choice in choices}
    choice = choices_by_code.get(value.rstrip(" ").lower())
    if choice is None:
        raise SettingError(
            f"{parameter} must be one of {', '.join(choices_by_code.values())}, not {value!r}"
        )
    return choice
