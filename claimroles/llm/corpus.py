"""Readers for the tables of a corpus folder, and this project's preprocessing settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index, when

from claimroles.llm.decision_lists import DecisionList
from claimroles.llm.packing import pack
from claimroles.llm.quality_grades import GradeModel, fit_grade_model
from claimroles.llm.quality_rules import learn_quality_rules
from claimroles.llm.secret_scan import find_secrets
from claimroles.llm.tokenizer_files import TokenizerFile
from claimroles.llm.url_filter import ALLOW, BLOCK, UrlRule
from claimroles.sources.files import Folder

TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
WINDOW_TOKENS = 4096
SOURCE_WEIGHTS = (1, 2, 3)

JUNK, OFFENSIVE, CLEAN = range(3)

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the ``<name>.parquet`` file or directory of a corpus."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def read_seed_domains(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the curated ``(domain, trusted)`` table, or return an empty DataFrame if it is missing."""
    if "seed_domains.parquet" in Folder(spark, corpus_dir):
        return read_table(spark, corpus_dir, "seed_domains")
    return spark.range(0).selectExpr("string(NULL) AS domain", "true AS trusted")


def train_quality_rules(
    spark: SparkSession, corpus_dir: str, **limits: int
) -> DecisionList:
    """Train a decision list on the corpus labels, passing ``limits`` to ``learn_quality_rules``."""
    labels = read_table(spark, corpus_dir, "labels")
    binary_labels = labels.select("doc_id", (col("quality") > 0).alias("good"))
    return learn_quality_rules(
        read_table(spark, corpus_dir, "documents"), binary_labels, **limits
    )


def derive_ratings(labels: DataFrame) -> DataFrame:
    """Map quality and toxicity to an ordinal grade: junk, well written but offensive, or clean."""
    quality, toxic = col("quality"), col("toxic")
    toxicity_grade = when(toxic > 0, OFFENSIVE).when(toxic <= 0, CLEAN)
    grade = when(quality <= 0, JUNK).when(quality > 0, toxicity_grade)
    return labels.select("doc_id", grade.alias("grade"))


def train_grade_model(
    spark: SparkSession, corpus_dir: str, **limits: int
) -> GradeModel:
    """Train a model on the ``derive_ratings`` grades, passing ``limits`` to ``fit_grade_model``."""
    ratings = derive_ratings(read_table(spark, corpus_dir, "labels"))
    return fit_grade_model(
        read_table(spark, corpus_dir, "documents"), ratings, **limits
    )


def scan_repository_secrets(docs: DataFrame) -> DataFrame:
    """Find secrets in documents whose ``source`` is a repository: ``owner/name`` or a bare name."""
    return find_secrets(docs, col("source"), substring_index("source", "/", 1))


def pack_training_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into context windows that each preserve the overall source mixture."""
    return pack(
        docs, TokenizerFile.read(TRAINING_TOKENIZER), END_OF_DOCUMENT_ID, WINDOW_TOKENS
    )
