"""Filter documents with two fixed quality checks and a decision list learned from labelled data."""

import logging

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, struct

from claimroles.llm.columns import (
    evaluate_once,
    make_temp_column_name,
    filter_by_struct_field,
    unpack_struct,
)
from claimroles.llm.decision_lists import DecisionList, learn_decision_list
from claimroles.llm.sampling import sample_labelled_docs
from claimroles.llm.text_statistics import (
    MEASURES,
    TextCounts,
    compute_measures,
    text_counts,
)

log = logging.getLogger(__name__)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    most_rows: int = 20_000,
    most_rules: int = 16,
    most_conditions: int = 4,
) -> DecisionList:
    """Learn a keep/drop decision list from ``labels`` (``doc_id``, boolean ``good``).

    The list is fitted on the text statistics of at most ``most_rows`` labelled documents. Null
    labels are ignored, and with no labels the list keeps everything. For readability it is limited
    to ``most_rules`` rules of ``most_conditions`` each; reaching either limit logs a warning.
    """
    features = evaluate_once(
        text_counts(docs.sparkSession), lambda c: array(*compute_measures(c).values())
    )
    sample = sample_labelled_docs(docs, labels, "good", features, most_rows)
    if not sample:
        return DecisionList((), default=True)
    examples = pd.DataFrame([row.features for row in sample], columns=MEASURES)
    targets = [bool(row.label) for row in sample]
    model = learn_decision_list(examples, targets, most_rules, most_conditions)
    rule_lengths = [len(rule.conditions) for rule in model.rules]
    if len(rule_lengths) == most_rules or most_conditions in rule_lengths:
        log.warning(
            "the rules have reached their bounds; larger ones may fit better:\n%s",
            model,
        )
    return model


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the ``TextCounts`` of ``text``, ``base_failed``, the matching ``rule`` and ``kept``.

    Regardless of the decision list, a text fails the base checks if it has fewer than ``MIN_WORDS``
    words or more than ``MAX_REPEATED_PERCENT`` percent of them are in repeats, so null and empty
    texts fail. Texts are measured in full and independently, and existing columns with the same
    names are overwritten. Duplicate rows get the same result, and empty input yields empty output.
    """
    evaluated_df, result_col = _evaluate_rules(docs, rules)
    return unpack_struct(evaluated_df, result_col)


def drop_by_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that ``apply_quality_rules`` marks ``kept``, with their original columns."""
    evaluated_df, result_col = _evaluate_rules(docs, rules)
    return filter_by_struct_field(evaluated_df, result_col, "kept")


def _evaluate_rules(docs: DataFrame, rules: DecisionList) -> tuple[DataFrame, str]:
    temp_col = make_temp_column_name()
    counts = col(temp_col)
    n_words = counts["n_words"]
    measures = compute_measures(counts)
    is_repetitive = 100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    result = struct(
        *(counts[field].alias(field) for field in TextCounts._fields),
        base_failed.alias("base_failed"),
        rules.reason(measures).alias("rule"),
        (~base_failed & rules.outcome(measures)).alias("kept"),
    )
    return (
        docs.withColumn(temp_col, text_counts(docs.sparkSession)).withColumn(
            temp_col, result
        ),
        temp_col,
    )
