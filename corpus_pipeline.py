"""Turn raw documents into training windows: filter, deduplicate, redact and pack.

Run with ``python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER`` or with ``spark-submit``. The
corpus folder contains ``documents.parquet`` and ``labels.parquet``; the two quality models are
trained on its labelled documents.

Every stage takes the session, the previous stage's output and the corpus folder. All but the last
preserve the input columns, including any extra ones. Every stage accepts empty input; see each
stage's docstring for other edge cases.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from claimroles.llm import corpus
from claimroles.llm.near_duplicates import drop_near_duplicates
from claimroles.llm.odd_sketches import Similarity
from claimroles.llm.packing import assemble_windows
from claimroles.llm.quality_grades import drop_low_grades
from claimroles.llm.quality_rules import drop_by_quality_rules
from claimroles.llm.secret_scan import EXAMPLE, redact
from claimroles.llm.stages import run_or_resume_stages
from claimroles.session import get_session
from claimroles.sources.scratch import Scratch, scratch_scope


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those that the learned rules classify as junk.

    Texts are never truncated, and duplicate rows are either all kept or all dropped.
    """
    return drop_by_quality_rules(docs, corpus.train_quality_rules(spark, sf_dir))


def filter_by_grade(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are more likely junk or offensive than clean; null is graded as empty.

    Texts are never truncated, and duplicate rows are either all kept or all dropped.
    """
    return drop_low_grades(docs, corpus.train_grade_model(spark, sf_dir), corpus.CLEAN)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID row of each near-duplicate cluster, and one row per duplicate ID.

    Five-word shingles require long shared passages before a document is permanently dropped. Texts
    are never truncated. Rows with a null ID or no words never match another row.
    """
    return drop_near_duplicates(docs, Similarity(shingle_words=5, percent=80))


def redact_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str, spare_examples: bool = False
) -> DataFrame:
    """Mask every recognised credential, and every key-like token found under only a few owners.

    A leaked key that has been mirrored is indistinguishable from a documented example, so only set
    ``spare_examples`` if ``source`` identifies the true owners. All rows are kept, including
    duplicates. Texts are never truncated, nulls stay null, and ``n_chars`` is recomputed.
    """
    secrets = corpus.scan_repository_secrets(docs)
    if spare_examples:
        secrets = secrets.where(col("verdict") != EXAMPLE)
    return redact(docs, secrets).withColumn("n_chars", length("text").cast("bigint"))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each text into training window segments, each with its token IDs and their checksum.

    A null text yields only its end token, a long text spans multiple windows, and duplicate rows
    are packed separately.
    """
    return corpus.pack_training_documents(docs).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_grade),
    ("near_dedup", deduplicate),
    ("secret_scan", redact_secrets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the folder's documents and return the packed segments.

    Each stage's output is materialized as Parquet in the shared scratch folder, so losing an
    executor only recomputes part of one stage. That output is deleted once the next stage's has
    been written, and a stage's own intermediate data is deleted when the stage ends.
    """
    docs = corpus.read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for _, stage in STAGES:
        scratch = Scratch(spark)
        with scratch_scope(spark):
            docs = scratch.keep(stage(spark, docs, sf_dir))
        if previous_scratch is not None:
            previous_scratch.remove()
        previous_scratch = scratch
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline on a corpus and write its training windows to a new folder."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the training windows")
    parser.add_argument(
        "--work", help="folder that keeps each stage's result for a restart"
    )
    args = parser.parse_args(argv)
    spark = get_session("corpus_pipeline")
    if args.work:
        segments = run_or_resume_stages(spark, STAGES, args.corpus, args.work)
    else:
        segments = run(spark, args.corpus)
    assemble_windows(segments, corpus.WINDOW_TOKENS).write.parquet(args.output)


if __name__ == "__main__":
    main()
