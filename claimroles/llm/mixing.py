"""Mix sources to target weights using deterministic, hash-based document sampling.

Each source's target is split into full epochs and one partial epoch, which contains the documents
whose hash is below a threshold. To find that threshold, sizes are summed by source and hash bucket,
a cumulative sum locates the bucket in which the target is reached, and only that bucket is
subdivided. Documents are never sorted, each source is reduced to one histogram before the shuffle
regardless of its size, and sampling is a simple filter. The mix for a smaller budget is always a
subset of the mix for a larger one.

Only DataFrame functions are used, and only a few aggregates are collected to the driver.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    substr,
    when,
    xxhash64,
)

from claimroles.errors import SettingError
from claimroles.llm.columns import WORD_PATTERN, sanitize_text
from claimroles.operators.groups import union_by_name
from claimroles.operators.joins import fits_broadcast, lookup_join, semi_join_stored
from claimroles.operators.ordering import with_row_index
from claimroles.operators.sizing import row_count
from claimroles.operators.skew import find_hot_keys
from claimroles.sources.scratch import keep

BUCKET_BITS = 10

_HASH_BITS = 60

Weighting = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` column to a DataFrame with ``source`` and ``source_size`` columns."""


def weight_by_name(weights: Mapping[str, float], others: float = 0.0) -> Weighting:
    """Look up weights by source name, defaulting to ``others`` for unlisted and null sources."""
    names = lit(list(weights)).cast("array<string>")
    values = lit([float(weight) for weight in weights.values()]).cast("array<double>")
    weight = coalesce(map_from_arrays(names, values)[col("source")], lit(others))
    return lambda sources: sources.withColumn("weight", weight)


def weight_cyclically(*weights: float) -> Weighting:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""
    if not weights:
        raise SettingError("there must be a weight to repeat")
    weight = lit([float(weight) for weight in weights])[col("position") % len(weights)]
    sort_keys = (isnull("source"), "source")
    return lambda sources: with_row_index(sources, *sort_keys).withColumn(
        "weight", weight
    )


@dataclass(frozen=True)
class Mixture:
    """A sampling plan: document sizes and hashes, and per-source ``thresholds`` for each budget."""

    sized: DataFrame
    thresholds: DataFrame
    budgets: Sequence[float]
    seed: int

    def allocation(self, budget: float = 1.0) -> DataFrame:
        """Return each planned row's size, its source's size and target, and the amount sampled."""
        return self._with_copies(self.sized, budget).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("copies") * col("size")).alias("taken"),
            "copies",
            "source",
        )

    def by_source(self, budget: float = 1.0) -> DataFrame:
        """Return each source's target, its sampled size, and the difference as ``excess``.

        Check this before writing a mix: a source with only a few long documents can be far off
        its target.
        """
        sources = self.allocation(budget).groupBy("source", "source_size", "target")
        return sources.agg(
            F.sum("taken").alias("taken"),
            count_if(col("copies") > 0).alias("documents"),
            F.max("copies").alias("most_copies"),
        ).withColumn("excess", col("taken") - col("target"))

    def select(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Return one row per sampled copy of each planned document, with a zero-based ``epoch``.

        All other columns are preserved.
        """
        keyed = docs.select(
            struct("*").alias("row"),
            _encode_source_key(),
            _compute_sampling_hash(self.seed),
        )
        sampled = self._with_copies(keyed, budget).where(col("copies") > 0)
        epoch = explode(sequence(lit(0), col("copies") - 1)).alias("epoch")
        row_with_epoch = col("row").withField("epoch", col("epoch")).alias("row")
        return sampled.select("row", epoch).select(row_with_epoch).select("row.*")

    def _with_copies(self, df: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise SettingError(f"the planned budgets are {self.budgets}, not {budget}")
        thresholds = self.thresholds.where(col("budget") == budget)
        join_keys = ["pool"]
        if fits_broadcast(thresholds):
            thresholds = broadcast(thresholds)
        elif hot_keys := find_hot_keys(self.sized, "pool"):
            df = df.withColumn("slice", hot_keys.own_slice(col("draw")))
            thresholds = thresholds.withColumn("slice", hot_keys.every_slice())
            join_keys = ["pool", "slice"]
        extra_copy = (col("draw") < col("threshold")).cast("bigint")
        return df.join(thresholds, join_keys).withColumn(
            "copies", col("epochs") + extra_copy
        )


def plan_mixture(
    docs: DataFrame,
    weighting: Weighting,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> Mixture:
    """Plan one mix per budget from rows with ``doc_id``, ``source`` and ``text``.

    A budget is a multiple of the total ``size``, which defaults to the word count. It is allocated
    to sources by weight, capped at ``max_epochs`` times each source's size, and any excess is
    redistributed until no source exceeds its cap. Documents are never split, so a source misses its
    target by at most half the size of the document at its threshold, which is included on a tie.

    A null text or size counts as 0, and long texts are not truncated. Null is treated as a source
    of its own, and sources without a positive weight are not sampled. Rows with the same ID
    (including null) and text are sampled together. Other columns are ignored, and empty input
    produces an empty mix. The plan depends on ``seed`` but not on row order or partitioning. An
    infinite or NaN weight or budget raises ``SettingError``.
    """
    if (
        not budgets
        or not all(0 <= budget < math.inf for budget in budgets)
        or max_epochs < 1
    ):
        raise SettingError(
            "there must be a budget, each finite and not negative, and an epoch"
        )
    size = regexp_count(sanitize_text(), lit(WORD_PATTERN)) if size is None else size
    size = greatest(size, lit(0)).cast("bigint").alias("size")
    doc_sizes = keep(
        docs.select("doc_id", _encode_source_key(), size, _compute_sampling_hash(seed))
    )

    totals = doc_sizes.groupBy("pool").agg(F.sum("size").alias("source_size"))
    sources = weighting(totals.withColumn("source", _decode_source_key(col("pool"))))
    weight = greatest(col("weight").cast("double"), lit(0.0)).alias("weight")
    sources = keep(sources.select("pool", "source", "source_size", weight))

    budgets = sorted(set(budgets))
    targets = union_by_name(
        _compute_targets(sources, budget, max_epochs) for budget in budgets
    )
    partial_thresholds = _compute_thresholds(
        doc_sizes, targets.where(col("wanted") > 0)
    )
    thresholds = lookup_join(
        targets.drop("wanted"), partial_thresholds, ["pool", "budget"], "left"
    )
    return Mixture(doc_sizes, keep(thresholds.fillna({"threshold": 0})), budgets, seed)


def _encode_source_key() -> Column:
    """Encode the source as a non-null join key."""
    prefixed = concat(lit("="), col("source").cast("string"))
    return coalesce(prefixed, lit("")).alias("pool")


def _decode_source_key(source_key: Column) -> Column:
    return when(source_key != "", substr(source_key, lit(2)))


def _compute_sampling_hash(seed: int) -> Column:
    hashed = xxhash64(lit(seed), "doc_id", "text")
    return shiftrightunsigned(hashed, 64 - _HASH_BITS).alias("draw")


def _compute_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and a remainder (``wanted``)."""
    size = col("source_size")
    weight = col("weight")
    cap = max_epochs * size
    share = lit(0.0)
    prev_n_capped = -1
    while True:
        is_capped = share > cap
        total_size, capped_size, uncapped_weight, n_capped = sources.agg(
            F.sum(size),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
            count_if(is_capped),
        ).first()
        if not math.isfinite(uncapped_weight or 0):
            raise SettingError("every weight must be a finite number")
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        share = (budget * total_size - (capped_size or 0)) * weight / uncapped_weight
        prev_n_capped = n_capped

    target = least(share, cap.cast("double"))
    epochs = floor(target / greatest(size, lit(1)))
    target_columns = {
        "target": target,
        "epochs": epochs,
        "wanted": target - epochs * size,
    }
    return sources.withColumns({"budget": lit(float(budget)), **target_columns})


def _compute_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash threshold per source and budget whose sampled size is closest to ``wanted``."""
    candidates = doc_sizes.where(col("size") > 0).select("pool", "size", "draw")
    pending = targets.select(
        "pool", "budget", "wanted", lit(0).cast("bigint").alias("bucket")
    )
    has_single_hash = col("lowest") == col("highest")
    round_up = (2 * col("wanted") >= col("size")).cast("bigint")
    resolved = []
    for shift in (*range(_HASH_BITS - BUCKET_BITS, 0, -BUCKET_BITS), 0):
        parent = col("bucket") if resolved else lit(0).cast("bigint")
        candidates = candidates.withColumns(
            {"parent": parent, "bucket": shiftright("draw", shift)}
        )
        boundaries = keep(_find_boundary_buckets(candidates, pending))
        threshold = (col("lowest") + round_up).alias("threshold")
        resolved.append(
            boundaries.where(has_single_hash).select("pool", "budget", threshold)
        )
        pending = boundaries.where(~has_single_hash).select(*pending.columns)
        if not row_count(
            candidates := keep(
                semi_join_stored(candidates, pending, ["pool", "bucket"])
            )
        ):
            break
    return union_by_name(resolved)


def _find_boundary_buckets(candidates: DataFrame, pending: DataFrame) -> DataFrame:
    """For each pending search, find the child bucket where the cumulative size reaches ``wanted``."""
    histogram = candidates.groupBy("pool", "parent", "bucket").agg(
        F.sum("size").alias("size"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("pool", "parent").orderBy("bucket")
    )
    histogram = histogram.withColumn("before", cumulative_size - col("size"))
    parents = pending.withColumnRenamed("bucket", "parent")
    children = lookup_join(histogram, parents, ["pool", "parent"])
    children = children.withColumn("wanted", col("wanted") - col("before"))
    return children.where((col("wanted") > 0) & (col("wanted") <= col("size")))
