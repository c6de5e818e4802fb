"""Estimate volumes for planning a load and its downstream batches, using fixed-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from claimroles.functions.ids import parse_role_id_product
from claimroles.operators.joins import lookup_join
from claimroles.operators.skew import count_duplicates_if_skewed
from claimroles.roles.contacts import CONTACT_KEY, filter_by_product, with_own_case
from claimroles.roles.rules import RULE_KEY
from claimroles.sources.staging import Staging

QUANTILES_PER_MILLE = (500, 900, 990, 999)

# 2**15 HyperLogLog registers give a standard error of about 0.6%.
_SKETCH_BITS = 15
# The relative rank error of a quantile is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 10_000
_APPROX_DISTINCT_COLUMNS = {
    "approx_claims": "root_case_id",
    "approx_contacts": "contact_id",
    "approx_cases": "case_id",
}


def compute_role_volumes(staging: Staging) -> DataFrame:
    """Count contact rows and estimate distinct claims, contacts and cases per product and role.

    HyperLogLog sketches are built once per type code pair and then merged per role, which avoids
    duplicating each contact row for every one of its roles.
    """
    roles = (
        filter_by_product(staging.role_rules)
        .select(*RULE_KEY, "role")
        .dropna()
        .distinct()
    )
    contacts = lookup_join(
        filter_by_product(staging.contacts), roles, RULE_KEY, "left_semi"
    ).select(
        *RULE_KEY,
        "header_id",
        "root_case_id",
        when(isnotnull("contact_id"), xxhash64("contact_id")).alias("contact_id"),
    )
    sketches = (
        with_own_case(
            count_duplicates_if_skewed(contacts, CONTACT_KEY, "contact_rows"), staging
        )
        .groupBy(*RULE_KEY)
        .agg(
            F.sum("contact_rows").alias("contact_rows"),
            *(
                hll_sketch_agg(column, _SKETCH_BITS).alias(name)
                for name, column in _APPROX_DISTINCT_COLUMNS.items()
            ),
        )
    )
    return (
        lookup_join(sketches, roles, RULE_KEY)
        .groupBy("product", "role")
        .agg(
            F.sum("contact_rows").alias("contact_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in _APPROX_DISTINCT_COLUMNS
            ),
        )
    )


def compute_claim_size_quantiles(loaded_roles: DataFrame) -> DataFrame:
    """Compute the maximum and ``QUANTILES_PER_MILLE`` of roles per claim reference, by product."""
    quantiles = [per_mille / 1000 for per_mille in QUANTILES_PER_MILLE]
    return (
        loaded_roles.select(parse_role_id_product().alias("product"), "claim_ref")
        .dropna()
        .groupBy("product", "claim_ref")
        .agg(count("*").alias("roles"))
        .groupBy("product")
        .agg(
            count("*").alias("units"),
            F.max("roles").alias("max_roles"),
            percentile_approx("roles", quantiles, _PERCENTILE_ACCURACY).alias("sizes"),
        )
        .select(
            "*",
            explode(map_from_arrays(lit(list(QUANTILES_PER_MILLE)), "sizes")).alias(
                "per_mille", "approx_roles"
            ),
        )
        .select("product", "per_mille", "units", "max_roles", "approx_roles")
    )
