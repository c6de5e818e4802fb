"""Credential detection that separates copied examples from live secrets by owner count.

A real key belongs to one owner, no matter how many of that owner's repositories leak it. A value
shared by many unrelated owners comes from documentation or a template. Each candidate is therefore
hashed, and the distinct repositories and owners of each hash are counted across the corpus.

The module uses only DataFrame functions. The scan does not shuffle document text, and secret
values are never stored or returned, only their offsets and hashes.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log2,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from claimroles.llm.columns import (
    extract_spans,
    evaluate_once,
    make_temp_column_name,
    sanitize_text,
)
from claimroles.operators.joins import join_wide_rows, spread_join
from claimroles.operators.skew import find_hot_keys
from claimroles.sources.scratch import keep

EXAMPLE = "example"
WEAK = "weak"
SHARED = "shared"
LIVE = "live"


@dataclass(frozen=True)
class Detector:
    """A regex secret detector. The value is capture group ``group``, which must end the pattern.

    Values that are shorter than ``least_chars`` or fail the ``plausible`` check are ignored. A
    ``tentative`` detector only knows that a value looks like a key, so its ``example`` and ``weak``
    matches are not reported.
    """

    kind: str
    pattern: str
    group: int = 0
    least_chars: int = 1
    plausible: Callable[[Column], Column] = isnotnull
    tentative: bool = False


def _looks_random(value: Column) -> Column:
    """Check that a value has no more separators or long lowercase runs than expected by chance."""
    length = F.length(value)
    has_few_separators = regexp_count(value, lit("[+/-]")) <= greatest(
        length / 12, lit(3)
    )
    return has_few_separators & (regexp_count(value, lit("[a-z]{8}")) <= length / 64)


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        least_chars=6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
)
DETECTORS = (
    *BASE_DETECTORS,
    # Documented prefixes of common service tokens.
    Detector(
        "vendor",
        r"\b(?:gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    # A mixed-case word of at least 24 characters with three or more digit groups. Matching is
    # anchored at the start of each word, so the scan stays linear.
    Detector(
        "random",
        r"(?<![\w+/-])(?=[\w+/-]{24})(?=(?:[A-Za-z_+/-]*+\d++){3})"
        r"(?=[\w+/-]*?[A-Z][a-z])[\w+/-]++",
        plausible=_looks_random,
        tentative=True,
    ),
)

# Words commonly used to mark a value as a placeholder.
_PLACEHOLDER_PATTERN = r"(?i)changeme|dummy|example|placeholder|sample|your|xxxx"
_CHARS_PER_RANDOM_WORD = 256
_MIN_ENTROPY_BITS = 3.0


def find_secrets(
    docs: DataFrame,
    repository: Column,
    owner: Column,
    min_example_owners: int = 5,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Return one row for each secret found in each document's ``text``.

    Rows have ``doc_id``, ``text_hash``, ``kind``, ``start`` and ``end`` in code points and bytes
    (ends exclusive), ``value_hash``, its corpus-wide ``n_repositories`` and ``n_owners``, and a
    ``verdict``: ``example`` if it has at least ``min_example_owners`` owners, else ``weak`` if it
    is a placeholder or has low entropy, else ``shared`` if it has several owners, else ``live``.
    The offsets refer to the value; the full match, including any variable name, begins at
    ``match_start``.

    Each detector takes the leftmost non-overlapping matches over the whole text. Null text has no
    matches, and null repositories and owners are not counted. Secrets are deduplicated across rows
    with the same ID and text. Other columns are ignored, and empty input returns no rows.
    """
    matches = keep(_scan_for_matches(docs, repository, owner, detectors))
    # Aggregate in two stages so that a value found in millions of rows is first reduced per owner.
    owner_counts = matches.groupBy("value_hash", "owner").agg(
        count_distinct("repository").alias("n_repositories")
    )
    value_counts = owner_counts.groupBy("value_hash").agg(
        F.sum("n_repositories").alias("n_repositories"),
        count("owner").alias("n_owners"),
    )
    verdict = (
        when(col("n_owners") >= min_example_owners, EXAMPLE)
        .when(~col("looks_live"), WEAK)
        .when(col("n_owners") > 1, SHARED)
        .otherwise(LIVE)
    )
    hot_keys = find_hot_keys(matches, "value_hash")
    joined = spread_join(
        _resolve_offsets(matches), value_counts, "value_hash", hot=hot_keys
    )
    is_reported = ~col("tentative") | verdict.isin(SHARED, LIVE)
    return (
        joined.withColumn("verdict", verdict)
        .where(is_reported)
        .drop("looks_live", "tentative")
    )


def group_secrets_by_document(docs: DataFrame, secrets: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and an array of its ``secrets``, sorted by start and detector.

    Rows without secrets, including those with null text, get an empty array. Duplicate rows and
    null IDs each get their secrets. Other columns are ignored, and empty input returns no rows.
    """
    secret = struct("start", "detector", "end", "kind", "verdict", "match_start")
    secrets_by_doc = secrets.groupBy(_secret_document_key()).agg(
        sort_array(collect_list(secret)).alias("secrets")
    )
    joined = docs.select("doc_id", _document_key().alias("document")).join(
        secrets_by_doc, "document", "left"
    )
    return joined.select("doc_id", coalesce("secrets", array()).alias("secrets"))


def redact(docs: DataFrame, secrets: DataFrame, mask: str = "<SECRET>") -> DataFrame:
    """Return all rows, replacing each span of ``text`` covered by secrets with ``mask``.

    Overlapping or adjacent secrets are merged into one mask. Text without secrets, including null
    text, and all other columns are unchanged.
    """
    doc_window = Window.partitionBy("doc_id", "text_hash").orderBy(
        "byte_start", "byte_end"
    )
    prev_max_end = F.max("byte_end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = secrets.withColumn("covered", prev_max_end)
    gap = struct(
        coalesce("covered", lit(0)).alias("byte_start"),
        col("byte_start").alias("byte_end"),
    )
    starts_new_span = isnull("covered") | (col("byte_start") > col("covered"))
    gaps_col = make_temp_column_name()
    last_end_col = make_temp_column_name()
    gaps_by_doc = spans.groupBy(_secret_document_key()).agg(
        sort_array(collect_list(when(starts_new_span, gap))), F.max("byte_end")
    )
    gaps_by_doc = keep(gaps_by_doc.toDF("document", gaps_col, last_end_col))

    text = sanitize_text()
    n_bytes = octet_length(text).cast("bigint")
    tail = struct(col(last_end_col).alias("byte_start"), n_bytes.alias("byte_end"))
    redacted = array_join(extract_spans(text, array_append(gaps_col, tail)), mask)
    joined = join_wide_rows(docs, _document_key(), gaps_by_doc, "left")
    output_text = when(isnull(last_end_col), col("text")).otherwise(redacted)
    return joined.withColumn("text", output_text).drop(gaps_col, last_end_col)


def _document_key() -> Column:
    """Build the join key between documents and secrets. The struct makes it null-safe."""
    return struct("doc_id", xxhash64(sanitize_text()).alias("text_hash"))


def _secret_document_key() -> Column:
    return struct("doc_id", "text_hash").alias("document")


def _scan_for_matches(
    docs: DataFrame, repository: Column, owner: Column, detectors: Sequence[Detector]
) -> DataFrame:
    """Return every match, with its end offset relative to the end of the detector's prior match."""
    texts = docs.select(
        "doc_id",
        xxhash64(sanitize_text()).alias("text_hash"),
        repository.alias("repository"),
        owner.alias("owner"),
        sanitize_text().alias("text"),
    )
    matches = concat(
        *(_extract_matches(col("text"), *indexed) for indexed in enumerate(detectors))
    )
    value = col("value")
    max_chance_hits = F.length(value) / _CHARS_PER_RANDOM_WORD
    is_placeholder = regexp_count(value, lit(_PLACEHOLDER_PATTERN)) > max_chance_hits
    value_cols = {
        "value_hash": sha2(value, 256),
        "value_chars": F.length(value),
        "value_bytes": octet_length(value),
        "looks_live": ~is_placeholder & (_entropy(value) >= _MIN_ENTROPY_BITS),
    }
    return (
        texts.select("*", inline(matches)).withColumns(value_cols).drop("text", "value")
    )


def _extract_matches(text: Column, detector_index: int, detector: Detector) -> Column:
    """Extract a detector's matches as an array of structs.

    Spark does not return match offsets, so they are derived from the gaps between matches.
    """

    def build_match_struct(pair: Column, index: Column) -> Column:
        consumed = concat(pair["gap"], pair["match"])
        value = pair["match"]
        if detector.group:
            value = regexp_extract(value, detector.pattern, detector.group)
        return struct(
            lit(detector_index).alias("detector"),
            lit(detector.kind).alias("kind"),
            lit(detector.tentative).alias("tentative"),
            index.alias("index"),
            F.length(pair["match"]).alias("match_chars"),
            F.length(consumed).alias("chars_passed"),
            octet_length(consumed).alias("bytes_passed"),
            (
                (F.length(value) >= detector.least_chars) & detector.plausible(value)
            ).alias("counts"),
            value.alias("value"),
        )

    def zip_with_gaps(matches: Column) -> Column:
        gaps = F.slice(split(text, detector.pattern), 1, size(matches))
        gaps = when(size(matches) > 0, gaps).otherwise(matches)
        pairs = zip_with(
            gaps, matches, lambda a, b: struct(a.alias("gap"), b.alias("match"))
        )
        return transform(pairs, build_match_struct)

    return evaluate_once(
        regexp_extract_all(text, lit(detector.pattern), 0), zip_with_gaps
    )


def _resolve_offsets(matches: DataFrame) -> DataFrame:
    match_window = Window.partitionBy("doc_id", "text_hash", "detector").orderBy(
        "index"
    )
    end_offsets = {
        "end": F.sum("chars_passed").over(match_window),
        "byte_end": F.sum("bytes_passed").over(match_window),
    }
    with_offsets = (
        matches.drop("repository", "owner").distinct().withColumns(end_offsets)
    )
    return with_offsets.where("counts").select(
        "doc_id",
        "text_hash",
        "detector",
        "kind",
        (col("end") - col("value_chars")).alias("start"),
        "end",
        (col("byte_end") - col("value_bytes")).alias("byte_start"),
        "byte_end",
        (col("end") - col("match_chars")).alias("match_start"),
        "value_hash",
        "looks_live",
        "tentative",
    )


def _entropy(value: Column) -> Column:
    """Compute the Shannon entropy in bits per character."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        probability = 1 - F.length(replace(value, char)) / greatest(
            F.length(value), lit(1)
        )
        return acc - probability * log2(probability)

    return aggregate(array_distinct(split(value, "")), lit(0.0), add_entropy_term)
