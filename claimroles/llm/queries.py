"""Report queries that run each corpus operator on a corpus folder: ``name(spark, folder)``.

When an operator returns text or token IDs, its report contains their sizes and digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    explode,
    expr,
    flatten,
    format_string,
    get,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from claimroles.llm import bpe, chat, corpus, neighbours
from claimroles.llm.conversation_repair import (
    COUNT_COLUMNS,
    repair_conversations,
    filter_surviving_edits,
)
from claimroles.llm.corpus import read_table
from claimroles.llm.link_graph import compute_host_reputation
from claimroles.llm.mixing import plan_mixture, weight_cyclically
from claimroles.llm.near_duplicates import find_near_duplicate_groups
from claimroles.llm.odd_sketches import Similarity
from claimroles.llm.periodic_runs import find_runs
from claimroles.llm.quality_grades import predict_grades
from claimroles.llm.quality_rules import apply_quality_rules
from claimroles.llm.secret_scan import (
    BASE_DETECTORS,
    EXAMPLE,
    LIVE,
    group_secrets_by_document,
)
from claimroles.llm.token_counts import count_tokens
from claimroles.llm.tokenizer_files import TokenizerFile
from claimroles.llm.url_filter import (
    extract_host_links,
    extract_host,
    classify_urls,
    find_seed_hosts,
)
from claimroles.llm.vector_index import build_index
from claimroles.operators.groups import union_by_name
from claimroles.sources.scratch import Scratch, keep


def nearest_neighbours(
    spark: SparkSession, folder: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding with ID divisible by ``query_every``."""
    vectors = read_table(spark, folder, "embeddings")
    query_vectors = vectors.where(col("vec_id") % query_every == 0)
    return neighbours.search(build_index(vectors), query_vectors, k)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, based on two-word shingles."""
    docs = read_table(spark, folder, "documents")
    return find_near_duplicate_groups(docs, Similarity(shingle_words=2, percent=80))


def url_verdicts(
    spark: SparkSession,
    folder: str,
    more_links: DataFrame | None = None,
    seed_domains: DataFrame | None = None,
) -> DataFrame:
    """Return whether each page is allowed, using the pages' links plus any ``more_links``.

    Trust and distrust propagate from ``seed_domains``, which defaults to the corpus's seed table.
    """
    pages = read_table(spark, folder, "pages")
    links = keep(
        union_by_name([extract_host_links(pages), *filter(None, [more_links])])
    )
    linked_hosts = links.select(explode(array("source", "target")).alias("host"))
    hosts = union_by_name(
        [pages.select(extract_host("url").alias("host")), linked_hosts]
    )
    seeds = find_seed_hosts(
        hosts, seed_domains or corpus.read_seed_domains(spark, folder)
    )
    return classify_urls(pages, corpus.URL_RULES, compute_host_reputation(links, seeds))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return corpus.pack_training_documents(
        read_table(spark, folder, "documents")
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def quality_grades(spark: SparkSession, folder: str, **bounds: int) -> DataFrame:
    """Return each document's expected grade and whether it is more likely clean than not."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return predict_grades(
        docs, corpus.train_grade_model(spark, folder, **bounds), corpus.CLEAN
    ).drop("text")


def quality_verdicts(spark: SparkSession, folder: str, **bounds: int) -> DataFrame:
    """Return each document's counts, whether it passes the quality rules, and the deciding rule."""
    docs = read_table(spark, folder, "documents")
    return apply_quality_rules(
        docs, corpus.train_quality_rules(spark, folder, **bounds)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def chat_records(
    spark: SparkSession, folder: str, more_turns: DataFrame | None = None
) -> DataFrame:
    """Format the conversations, including any ``more_turns``, and audit the resulting records."""
    turns = read_table(spark, folder, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    turns = turns if more_turns is None else turns.unionByName(more_turns)
    return chat.audit_records(chat.format_conversations(chat.add_text_parts(turns)))


def token_counts(
    spark: SparkSession, folder: str, cache: str | None = None, limit: int = 1024
) -> DataFrame:
    """Return each document's byte and token counts. ``cache`` defaults to a new scratch folder."""
    tokenizer = TokenizerFile.read(corpus.COUNTING_TOKENIZER)
    docs = read_table(spark, folder, "documents")
    counts = count_tokens(docs, tokenizer, cache or Scratch(spark).location)
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "was_cached")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's token IDs and of the text decoded from them."""
    tokenizer = TokenizerFile.read(corpus.TRAINING_TOKENIZER)
    return bpe.encode(
        read_table(spark, folder, "documents"), tokenizer, and_decode=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts by base kind and verdict.

    A span covers the detector's full match, so an assignment's span starts at the variable name.
    """
    docs = read_table(spark, folder, "documents")
    base_kinds = [detector.kind for detector in BASE_DETECTORS]

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def count_secrets(field: str, value: str) -> Column:
        return size(filter_secrets(field, value)).cast("bigint").alias(f"n_{value}")

    def to_match_span(secret: Column) -> Column:
        fields = (secret[name].alias(name) for name in ("detector", "end", "kind"))
        return struct(secret["match_start"].alias("start"), *fields)

    def format_spans(secrets: Column) -> Column:
        matches = sort_array(transform(secrets, to_match_span))
        spans = transform(
            matches, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return group_secrets_by_document(docs, corpus.scan_repository_secrets(docs)).select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in base_kinds),
        sha2(format_spans(filter_secrets("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        count_secrets("verdict", LIVE),
        count_secrets("verdict", EXAMPLE),
    )


def periodic_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``run_report`` for all documents."""
    return run_report(read_table(spark, folder, "documents"))


def run_report(docs: DataFrame) -> DataFrame:
    """Return each document's run count, longest run, and digests of its runs and collapsed text."""

    def longest_first_key(run: Column) -> Column:
        return struct(-run["length"], run["start"], run["period"], run.alias("run"))

    def format_run(run: Column) -> Column:
        return format_string("%d,%d,%d\n", run["start"], run["length"], run["period"])

    longest_run = array_min(transform("runs", longest_first_key))["run"]
    docs_with_runs = find_runs(docs.select("doc_id", "text")).withColumn(
        "longest", longest_run
    )
    return docs_with_runs.select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
        "n_dropped",
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words drawn from each document for a corpus-sized mixture."""
    docs = read_table(spark, folder, "documents")
    return plan_mixture(docs, weight_cyclically(*corpus.SOURCE_WEIGHTS)).allocation()


def conversation_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``repair_report`` for all conversations."""
    return repair_report(read_table(spark, folder, "conversations"))


def repair_report(turns: DataFrame, expected_ids: DataFrame | None = None) -> DataFrame:
    """Return each conversation's defect counts, repair cost, edit codes and repaired-text digest.

    A ``conv_id`` in ``expected_ids`` that has no turns is reported as an empty conversation. A gap
    count that overflows bigint is null.
    """
    lines = transform(
        filter_surviving_edits("edits"),
        lambda row: concat_ws(":", row["role"], row["text"]),
    )
    is_single_segment = col("n_segments") == 1
    # Only multi-segment conversations need their text shuffled again.
    segment_summary = struct(
        "segment",
        array_join("edits.edit", "").alias("audit"),
        when(is_single_segment, sha2(array_join(lines, "\n"), 256)).alias("digest"),
        when(~is_single_segment, lines).alias("lines"),
    )
    sum_cols = (*COUNT_COLUMNS, "cost")
    segments = repair_conversations(turns).select(
        "conv_id", *sum_cols, segment_summary.alias("part")
    )
    if expected_ids is not None:
        segments = segments.unionByName(
            expected_ids.select("conv_id"), allowMissingColumns=True
        )

    summaries = sort_array(collect_list("part"))
    combined_digest = sha2(array_join(flatten(summaries["lines"]), "\n"), 256)
    return segments.groupBy("conv_id").agg(
        *(
            coalesce(F.sum(name), lit(0)).try_cast("bigint").alias(name)
            for name in sum_cols
        ),
        array_join(summaries["audit"], "").alias("audit"),
        coalesce(get(summaries["digest"], 0), combined_digest).alias("repaired_sha256"),
    )
