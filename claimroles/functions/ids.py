"""Build and parse role IDs, extract ID prefixes and normalize IDs."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    translate,
    trim,
    when,
)

from claimroles.domain import CLAIMANT, PRODUCTS, ROLE_ID_LENGTH, Product
from claimroles.functions.classify import map_by_product
from claimroles.functions.codes import is_code


def build_role_id() -> Column:
    """Build a role ID from ``product``, ``header_id``, ``role`` and ``exposure_id``.

    A contact has one claimant role per exposure, so claimant IDs also include the exposure ID.
    The ID is null if any component is null, and is truncated to the target column's length. It is
    deterministic but not unique.
    """
    claimant_suffix = concat(lit(f"{CLAIMANT}_"), map_by_product(_shorten_exposure_id))
    full_id = concat(
        map_by_product(lambda product: product.role_id_prefix),
        col("header_id").cast("string"),
        lit("_"),
        when(is_code("role", CLAIMANT), claimant_suffix).otherwise(col("role")),
    )
    return substring(full_id, 1, ROLE_ID_LENGTH)


def _shorten_exposure_id(product: Product) -> Column:
    exposure_id = col("exposure_id")
    for text, abbreviation in product.exposure_abbreviations:
        exposure_id = replace(exposure_id, lit(text), lit(abbreviation))
    return exposure_id


def parse_role_id_product() -> Column:
    """Return the name of the product whose prefix matches ``role_id``, or null."""
    role_id = col("role_id")
    return coalesce(
        *(when(role_id.startswith(p.role_id_prefix), p.name) for p in PRODUCTS)
    )


def parse_role_id_header() -> Column:
    """Return the header ID between the ``role_id`` prefix and the next underscore, or null."""
    prefix_pattern = "|".join(product.role_id_prefix for product in PRODUCTS)
    return regexp_extract("role_id", f"^(?:{prefix_pattern})([^_]*)_", 1).try_cast(
        "bigint"
    )


def extract_id_prefix(identifier: Column | str) -> Column:
    """Return the text before the first digit, or the whole ID if it has no digits."""
    return regexp_extract(identifier, "^[^0-9]*", 0)


def normalize_id(identifier: Column | str) -> Column:
    """Trim an ID, lowercase its ASCII letters and collapse each run of separators to ``_``."""
    lowercased = translate(
        trim(identifier), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_replace(lowercased, "[_: -]+", "_")
