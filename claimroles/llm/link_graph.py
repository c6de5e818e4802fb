"""Host trust and distrust scores from personalised PageRank over the host link graph.

Trust propagates forward from trusted seeds (TrustRank; Gyongyi et al., 2004), since good sites
rarely link to bad ones. Distrust propagates backward from blocked seeds (Anti-TrustRank; Krishnan
and Raj, 2006): linking to a bad site is penalised, but receiving a link from one is not.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from claimroles.errors import SettingError
from claimroles.operators.groups import union_by_name
from claimroles.operators.joins import fits_broadcast, spread_join
from claimroles.operators.sizing import row_count
from claimroles.operators.skew import HotKeys, find_hot_keys
from claimroles.sources.scratch import Scratch, keep

_WALK_KEYS = ["host", "trusted"]
_CHECKPOINT_INTERVAL = 6


def compute_host_reputation(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Return ``host``, ``trust``, ``distrust`` and ``seed`` for every host either walk reaches.

    ``links`` has one ``(source, target)`` row of hosts per link, so duplicates add weight.
    Self-links and links with a null or empty endpoint are ignored. ``seeds`` has ``host``, a
    positive ``weight`` and a boolean ``trusted``, which is returned as ``seed``. Seeds containing
    nulls are dropped, and a host listed as both trusted and blocked is treated as blocked. With no
    seeds, the result is empty.

    Each walk starts with a total mass equal to the host count, split among its seeds by weight, so
    the average host scores 1 regardless of graph size. Iteration stops once the residual mass is at
    most ``tolerance`` times the host count, which bounds the total error.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise SettingError("damping must be from 0 up to 1, and the tolerance positive")
    seeds = seeds.dropna(subset=_WALK_KEYS).where(col("weight") > 0).groupBy("host")
    with Scratch(links.sparkSession) as scratch:
        seeds, edges = scratch.keep_all(
            seeds.agg(
                F.min("trusted").alias("trusted"), F.max("weight").alias("weight")
            ),
            _build_edges(links),
        )
        hosts = scratch.keep(
            union_by_name(df.select("host") for df in (seeds, edges)).distinct()
        )
        transitions = scratch.keep(_build_transitions(edges, hosts))
        n_hosts = row_count(hosts)
        hot_keys = find_hot_keys(transitions, "host")

        totals = broadcast(seeds.groupBy("trusted").agg(F.sum("weight").alias("total")))
        residual = (n_hosts * col("weight") / col("total")).alias("moving")
        walks = seeds.join(totals, "trusted").select(
            *_WALK_KEYS, lit(0.0).alias("score"), residual
        )
        while True:
            walks, metrics = scratch.keep_measured(walks, moving=F.sum("moving"))
            if (metrics["moving"] or 0) <= tolerance * n_hosts:
                break
            for _ in range(_CHECKPOINT_INTERVAL):
                walks = _advance_walks(walks, transitions, hot_keys, damping)

        # Round away floating-point noise from summation order so score cutoffs are reproducible.
        scores = [
            F.round(
                F.sum(when(col("trusted") == trusted, col("score")).otherwise(0.0)), 9
            )
            for trusted in (True, False)
        ]
        combined = union_by_name(
            [walks, seeds.select("host", col("trusted").alias("seed"))]
        )
        by_host = combined.groupBy("host").agg(*scores, F.min("seed"))
        return keep(by_host.toDF("host", "trust", "distrust", "seed"))


def _advance_walks(
    walks: DataFrame, transitions: DataFrame, hot_keys: HotKeys | None, damping: float
) -> DataFrame:
    """Run one iteration of both walks.

    Each host adds part of its residual mass (``moving``) to its score and propagates the rest.
    A graph small enough to broadcast is processed in a single task to avoid a shuffle.
    """
    if fits_broadcast(transitions):
        joined = walks.coalesce(1).join(broadcast(transitions), _WALK_KEYS)
    else:
        joined = spread_join(transitions, walks, _WALK_KEYS, hot=hot_keys)
    contributions = joined.selectExpr(
        "next AS host",
        "trusted",
        f"if(next = host, score + (1 - {damping}D) * moving, 0) AS score",
        f"{damping}D * share * moving AS moving",
    )
    return (
        contributions.groupBy(*_WALK_KEYS)
        .sum("score", "moving")
        .toDF(*contributions.columns)
    )


def _build_edges(links: DataFrame) -> DataFrame:
    """Build weighted edges from ``host`` to ``next``: forward for trust, reversed for distrust."""
    source, target = col("source"), col("target")
    cross_host_links = links.where((source != target) & (source != "") & (target != ""))
    directions = [
        struct(src.alias("host"), lit(trusted).alias("trusted"), dst.alias("next"))
        for trusted, src, dst in ((True, source, target), (False, target, source))
    ]
    weighted = cross_host_links.groupBy("source", "target").agg(
        count("*").alias("weight")
    )
    return weighted.select(inline(array(*directions)), "weight")


def _build_transitions(edges: DataFrame, hosts: DataFrame) -> DataFrame:
    """Compute transition probabilities (``share``), adding self-loops to carry scores forward."""
    totals = edges.groupBy(*_WALK_KEYS).agg(F.sum("weight").alias("total"))
    with_totals = spread_join(
        edges, totals, _WALK_KEYS, hot=find_hot_keys(edges, "host")
    )
    self_loops = hosts.selectExpr(
        "host", "explode(array(true, false))", "host AS next", "0D"
    )
    return with_totals.selectExpr(*_WALK_KEYS, "next", "weight / total AS share").union(
        self_loops
    )
