"""Spark expressions that flatten a chat turn's typed content parts into text with placeholders."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    concat,
    format_string,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    size,
    struct,
    when,
)

from claimroles.llm.columns import evaluate_once, sanitize_text

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
PART_SCHEMA = (
    f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in PART_FIELDS.items())}>"
)
ATTACHMENTS_SCHEMA = (
    "array<struct<type: string, uri: string, start: bigint, n_tokens: bigint>>"
)

# The control tokens are <|...|>, <s>, </s>, [INST] and [/INST]. These patterns match their first
# character, even when it is already followed by backslashes.
_CONTROL_PATTERN = r"(<(?=\\*+(?:\||/?s>))|\[(?=\\*+/?INST\]))"
_ESCAPED_CONTROL_PATTERN = _CONTROL_PATTERN + r"\\"


def escape(text: Column) -> Column:
    r"""Escape control tokens by adding a backslash after their first character: ``<\/s>``."""
    return regexp_replace(text, _CONTROL_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    """Undo ``escape`` exactly."""
    return regexp_replace(text, _ESCAPED_CONTROL_PATTERN, "$1")


def build_part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct of the given type; omitted ``PART_FIELDS`` are null."""
    values = {"type": lit(part_type)} | fields
    return struct(
        *(
            values.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


@dataclass(frozen=True)
class PartVisitor:
    """Computes, per attachment type, how many tokens a model expands its placeholder to.

    Subclasses override or add a type with a ``visit_<type>`` method. An attachment whose size is
    unknown or out of range counts as one token.
    """

    patch_pixels: int = 28
    most_image_tokens: int = 4096
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit_image(self, image: Column) -> Column:
        """Count one token per patch, capped because the model downscales larger images."""
        patches_x, patches_y = (
            ceil(image[dimension] / self.patch_pixels)
            for dimension in ("width", "height")
        )
        n_patches = least(patches_x * patches_y, lit(self.most_image_tokens))
        return when((patches_x > 0) & (patches_y > 0), n_patches)

    def visit_audio(self, audio: Column) -> Column:
        """Count one token per audio frame, rounding up."""
        return ceil(audio["seconds"] * self.tokens_per_second)

    def visit_document(self, document: Column) -> Column:
        """Count a fixed number of tokens per page."""
        return document["pages"].cast("bigint") * self.tokens_per_page

    def flatten(self, parts: Column) -> Column:
        """Return a struct of a turn's ``content`` and ``attachments``, both in part order.

        The attachments follow ``ATTACHMENTS_SCHEMA``. The n-th attachment becomes a placeholder
        such as ``<|image_2|>`` at code point ``start``. Any part without a visit method is treated
        as text. Adjacent text parts are escaped together, so that a control token cannot form
        across their boundary. Null parts are ignored.
        """

        def build_state(
            rendered: Column, pending: Column, attachments: Column
        ) -> Column:
            return struct(
                rendered.alias("done"),
                pending.alias("pending"),
                attachments.alias("seen"),
            )

        def render_content(acc: Column) -> Column:
            return concat(acc["done"], escape(acc["pending"]))

        def add_text(acc: Column, text: Column) -> Column:
            pending = concat(acc["pending"], sanitize_text(text["text"]))
            return build_state(acc["done"], pending, acc["seen"])

        def add_attachment(acc: Column, part: Column, prefix: Column) -> Column:
            placeholder = format_string(
                "<|%s_%d|>", part["type"], size(acc["seen"]) + 1
            )
            record = struct(
                part["type"], part["uri"], length(prefix), self._n_tokens(part)
            )
            attachments = concat(acc["seen"], array(record).cast(ATTACHMENTS_SCHEMA))
            return build_state(concat(prefix, placeholder), lit(""), attachments)

        def add_part(acc: Column, part: Column) -> Column:
            with_attachment = evaluate_once(
                render_content(acc), lambda prefix: add_attachment(acc, part, prefix)
            )
            is_attachment = part["type"].isin(self._attachment_types())
            return when(is_attachment, with_attachment).otherwise(add_text(acc, part))

        return aggregate(
            coalesce(parts, array()),
            build_state(lit(""), lit(""), array().cast(ATTACHMENTS_SCHEMA)),
            add_part,
            lambda acc: struct(
                render_content(acc).alias("content"), acc["seen"].alias("attachments")
            ),
        )

    def _attachment_types(self) -> list[str]:
        return [
            name.removeprefix("visit_")
            for name in dir(self)
            if name.startswith("visit_")
        ]

    def _n_tokens(self, part: Column) -> Column:
        counts_by_type = [
            when(
                part["type"] == part_type,
                getattr(self, f"visit_{part_type}")(part).try_cast("int"),
            )
            for part_type in self._attachment_types()
        ]
        return greatest(*counts_by_type, lit(1))
