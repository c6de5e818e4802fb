"""Bounded sampling of labelled documents for model training."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, isnotnull, xxhash64

from claimroles.sources.scratch import Scratch


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, features: Column, most_rows: int
) -> list[Row]:
    """Collect the label and features of at most ``most_rows`` documents, in deterministic order.

    Documents are sampled by a hash of ``doc_id``. Rows with a null label or ID are ignored.
    Duplicate IDs count once, with their minimum label and features.
    """
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    doc_labels = (
        labels.where(isnotnull(label_col))
        .groupBy("doc_id")
        .agg(F.min(label_col).alias("label"))
    )
    with Scratch(docs.sparkSession) as scratch:
        doc_labels = scratch.keep(
            doc_labels.join(docs.select("doc_id"), "doc_id", "semi")
        )
        # Prefilter to keys that can rank lowest; otherwise each task would send ``most_rows`` rows.
        candidates = doc_labels.where(
            sample_key * doc_labels.count() <= 2 * most_rows + 100
        )
        sampled_labels = broadcast(candidates.orderBy(sample_key).limit(most_rows))
        examples = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
        examples = examples.select(
            sample_key.alias("draw"), "label", features.alias("features")
        )
        sample = examples.groupBy("draw", "label").agg(
            F.min("features").alias("features")
        )
        return sorted(sample.toLocalIterator())
