"""Measure how well the role rules and the other staging tables cover the source contacts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    isnotnull,
    isnull,
    lit,
    when,
)

from claimroles.domain import PRODUCTS
from claimroles.functions.codes import normalize_code
from claimroles.operators.groups import union_by_name
from claimroles.operators.joins import with_match_flag, spread_join
from claimroles.operators.skew import count_duplicates_if_skewed, deduplicate_if_skewed
from claimroles.roles.contacts import (
    CLAIM_KEY,
    CONTACT_KEY,
    TYPE_CODES,
    join_claims_with_risks,
    hot_claims,
    filter_by_product,
    select_product_claims,
)
from claimroles.roles.rules import RULE_KEY, with_matching_rules
from claimroles.sources.staging import Staging

# Ordered by the load stage at which a contact can be dropped.
OUTCOMES = (
    "other_product",
    "no_claim",
    "no_claim_contact",
    "no_rule",
    "null_role",
    "has_role",
)


def reconcile_contacts(staging: Staging) -> DataFrame:
    """Count every contact row once, under the last stage in ``OUTCOMES`` that it reaches."""
    contacts = staging.contacts.select(
        col("product").alias("stored_product"),
        normalize_code("product").alias("product"),
        "root_case_id",
        "contact_id",
        *TYPE_CODES,
    )
    contacts = count_duplicates_if_skewed(contacts, CONTACT_KEY, "contact_rows")
    contact_claim_ids = staging.claim_contacts.select("contact_id", "claim_id").dropna()
    claim_contacts = spread_join(
        deduplicate_if_skewed(contact_claim_ids, contact_claim_ids.columns),
        select_product_claims(staging).distinct(),
        "claim_id",
        hot=hot_claims(staging),
    )
    # From here on, contacts of the same type on the same claim share an outcome. Pre-aggregate
    # them to reduce a block claim to a few rows before the join to its risks fans them out.
    group_columns = ("stored_product", *CLAIM_KEY, *TYPE_CODES, "attached")
    contact_counts = (
        with_match_flag(
            contacts, claim_contacts, ["contact_id", *CLAIM_KEY], "attached"
        )
        .groupBy(*group_columns)
        .agg(F.sum("contact_rows").alias("contact_rows"))
    )
    risks = join_claims_with_risks(staging, distinct=True).drop("claim_id").distinct()
    counts_with_risks = spread_join(
        contact_counts, risks.withColumn("has_claim", lit(True)), CLAIM_KEY, "left"
    )
    rules = filter_by_product(staging.role_rules).withColumn(
        "gives_role", isnotnull("role")
    )

    drop_conditions = (
        ~col("product").isin([product.name for product in PRODUCTS]),
        isnull("has_claim"),
        ~col("attached"),
        isnull("matches"),
        ~array_contains("matches", True),
    )
    outcome_index = coalesce(
        *(when(cond, i) for i, cond in enumerate(drop_conditions)),
        lit(len(drop_conditions)),
    )
    return (
        with_matching_rules(counts_with_risks, rules, "gives_role")
        .groupBy(*group_columns, "contact_rows")
        .agg(get(lit(list(OUTCOMES)), F.max(outcome_index)).alias("outcome"))
        .groupBy(col("stored_product").alias("product"), "header_type_code", "outcome")
        .agg(F.sum("contact_rows").alias("contact_rows"))
    )


def compute_rule_coverage(staging: Staging) -> DataFrame:
    """Return contact counts, rule counts and mapping status per product and type code pair."""

    def filter_valid_keys(df: DataFrame) -> DataFrame:
        return filter_by_product(df).dropna(subset=list(TYPE_CODES))

    contacts = (
        filter_valid_keys(staging.contacts)
        .groupBy(*RULE_KEY)
        .agg(
            count("*").alias("contact_rows"),
            count_distinct("root_case_id").alias("root_cases"),
        )
    )
    rules = filter_valid_keys(staging.role_rules).select(
        *RULE_KEY,
        lit(1).alias("rule_rows"),
        isnull("coverable_type").cast("int").alias("default_rules"),
    )
    count_columns = ["contact_rows", "root_cases", "rule_rows", "default_rules"]
    status = (
        when(col("rule_rows") == 0, "unmapped")
        .when(col("contact_rows") == 0, "unused")
        .when(col("default_rules") == 0, "specific_only")
        .otherwise("mapped")
    )
    return (
        union_by_name([contacts, rules])
        .fillna(0, count_columns)
        .groupBy(*RULE_KEY)
        .agg(*(F.sum(column).alias(column) for column in count_columns))
        .withColumn("status", status)
    )
