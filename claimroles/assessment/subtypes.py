"""Predict a subtype for incidents that are missing from the incident table or have no subtype.

The model is a majority-vote classifier with back-off over two features: ``shape``, the prefix of
the incident ID, and ``setting``, derived from its exposures. The prediction is the first of

1. the subtype of a significant majority of incidents with the same shape and setting,
2. the most frequent subtype for its shape,
3. the most frequent subtype for its setting, which covers misspelt IDs,
4. the most frequent subtype overall.

Training is a single count aggregation. Ties go to the lowest label, so results are deterministic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    sqrt,
    struct,
    substring,
    when,
)

from claimroles.functions.codes import normalize_code
from claimroles.functions.ids import extract_id_prefix
from claimroles.operators.groups import union_by_name
from claimroles.operators.joins import lookup_join
from claimroles.sources.scratch import Scratch
from claimroles.sources.staging import Staging

HOLDOUT_ID_SUFFIXES = ("0", "5")


def predict_subtypes(staging: Staging) -> DataFrame:
    """Return each incident referenced by an exposure, with its ``label`` and predicted subtype.

    Labelled incidents whose ID ends in one of ``HOLDOUT_ID_SUFFIXES`` form the ``test`` split.
    They are excluded from training, so they can be used to evaluate the model's accuracy.
    """
    scratch = Scratch(staging.spark)
    examples = scratch.keep(_build_examples(staging))
    votes = scratch.keep(
        examples.where(col("split") == "train")
        .groupBy("shape", "setting", "label")
        .agg(count("*").alias("votes"))
    )

    # A majority is significant if it exceeds half the votes by two binomial standard deviations.
    is_significant = col("winning_votes") > col("all_votes") / 2 + sqrt("all_votes")
    backoff_levels = {
        ("shape", "setting"): _select_majority_labels(votes, "shape", "setting").where(
            is_significant
        ),
        ("shape",): _select_majority_labels(votes, "shape"),
        ("setting",): _select_majority_labels(votes, "setting"),
    }
    prediction_columns = []
    for features, majority_labels in backoff_levels.items():
        prediction_columns.append(f"by_{'_'.join(features)}")
        lookup = majority_labels.select(
            *features, col("winner").alias(prediction_columns[-1])
        )
        examples = lookup_join(examples, lookup, features, "left")
    default_label = lit(_select_majority_labels(votes).first()["winner"])
    prediction = coalesce(*prediction_columns, default_label).alias("predicted_subtype")
    return examples.select("incident_id", "label", "split", prediction)


def _build_examples(staging: Staging) -> DataFrame:
    """Return one row per referenced incident, with its features, label and split."""
    code_columns = ("origin", "incident_type", "loss_party")
    setting = concat_ws(
        "|",
        extract_id_prefix("exposure_id"),
        *(coalesce(normalize_code(column), lit("")) for column in code_columns),
    )
    references = staging.all_exposures(
        "incident_id", "exposure_id", *code_columns
    ).select("incident_id", setting.alias("setting"))
    labels = staging.incidents.select(
        "incident_id", normalize_code("subtype").alias("label")
    )
    split = (
        when(isnull("label"), "unlabelled")
        .when(substring("incident_id", -1, 1).isin(*HOLDOUT_ID_SUFFIXES), "test")
        .otherwise("train")
    )
    return (
        union_by_name([references.where(isnotnull("incident_id")), labels])
        .groupBy("incident_id")
        .agg(F.min("setting").alias("setting"), F.min("label").alias("label"))
        .where(isnotnull("setting"))
        .withColumns({"shape": extract_id_prefix("incident_id"), "split": split})
    )


def _select_majority_labels(votes: DataFrame, *features: str) -> DataFrame:
    """Return the label with the most votes for each combination of feature values."""
    label_counts = votes.groupBy(*features, "label").agg(F.sum("votes").alias("votes"))
    return label_counts.groupBy(*features).agg(
        min_by("label", struct(-col("votes"), "label")).alias("winner"),
        F.max("votes").alias("winning_votes"),
        F.sum("votes").alias("all_votes"),
    )
