"""Resolve each contact to its claim, claim contact, insured risks and own case.

Reports built from these steps keep every combination of duplicate source rows, because
analysts need to see them. The load passes ``distinct=True`` so that duplicates cannot
cause join fan-out.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimroles.domain import PRODUCTS, Product
from claimroles.functions.codes import normalize_code, is_code
from claimroles.operators.buckets import bucket_join
from claimroles.operators.groups import distinct_if
from claimroles.operators.joins import lookup_join, spread_join
from claimroles.operators.skew import (
    HotKeys,
    duplicate_count_columns,
    join_with_collapsed_duplicates,
)
from claimroles.sources.crowding import DUPLICATE_KEY, profile_key_skew
from claimroles.sources.staging import Staging

CLAIM_KEY = ("root_case_id", "product")
CONTACT_KEY = ("root_case_id", "contact_id")
TYPE_CODES = ("header_type_code", "link_type_code")


def filter_by_product(df: DataFrame, *products: Product) -> DataFrame:
    """Normalize ``product`` and filter to the given products (both by default)."""
    product_names = [product.name for product in products or PRODUCTS]
    return df.withColumn("product", normalize_code("product")).where(
        col("product").isin(product_names)
    )


def select_product_contacts(contacts: DataFrame, *products: Product) -> DataFrame:
    """Filter contacts to the given products and select the columns needed to derive roles."""
    return filter_by_product(contacts, *products).select(
        *CLAIM_KEY, "contact_id", "header_id", "claim_ref", *TYPE_CODES
    )


def prefilter_contacts(contacts: DataFrame, many_copies: bool) -> DataFrame:
    """Select product contacts with non-null join keys, for steps that ignore duplicates."""
    return distinct_if(
        many_copies, select_product_contacts(contacts).dropna(subset=CONTACT_KEY)
    )


def select_product_claims(staging: Staging, *products: Product) -> DataFrame:
    """Select ``claim_id`` with the root case and product that contacts join to it on."""
    return filter_by_product(staging.claims, *products).select(*CLAIM_KEY, "claim_id")


def join_claims_with_risks(
    staging: Staging, *products: Product, distinct: bool = False
) -> DataFrame:
    """Left join the products' claims to their selected risks, adding ``coverable_type``.

    Unless ``distinct`` is set, duplicates are tracked as counts; see ``Staging.counted``.
    """
    selected_risks = staging.selected_risks
    risk_units = staging.risk_units
    claims = select_product_claims(staging, *products)
    if distinct:
        selected_risks = distinct_if(
            staging.has_many_copies("selected_risks"), selected_risks
        )
        claims = claims.distinct()
        risk_units = risk_units.distinct()
    else:
        selected_risks = staging.counted("selected_risks", selected_risks)
        claims = staging.counted("claims", claims)
        risk_units = staging.counted("risk_units", risk_units)
    risks = spread_join(selected_risks, risk_units, ["policy_key", "risk_id"], "left")
    risks = risks.select(
        "root_case_id", "coverable_type", *duplicate_count_columns(risks)
    )
    return bucket_join(claims, risks, ["root_case_id"], "left", distinct=distinct)


def find_hot_root_cases(staging: Staging) -> HotKeys | None:
    """Return the root cases of block claims, which account for a large share of all contacts."""
    return staging.hot_keys("contacts", "root_case_id")


def hot_claims(staging: Staging) -> HotKeys | None:
    """Return the IDs of block claims, which are hot keys in the claim contacts."""
    return staging.hot_keys("claim_contacts", "claim_id")


def hot_cases(staging: Staging) -> HotKeys | None:
    """Return the case IDs that account for a large share of all headers."""
    return staging.hot_keys("headers", "case_id")


def find_hot_headers(staging: Staging) -> HotKeys | None:
    """Return the header IDs, such as placeholders, referenced by a large share of all contacts."""
    return staging.hot_keys("contacts", "header_id")


def join_to_claims(
    contacts: DataFrame,
    claims: DataFrame,
    claim_contacts: DataFrame,
    hot: HotKeys | None,
) -> DataFrame:
    """Add the claim columns and ``claim_contact_id``, dropping contacts that lack either match."""
    # Shuffle here so that later steps run in parallel even if the contacts come from few files.
    contacts_with_claims = bucket_join(
        contacts, claims.hint("merge"), CLAIM_KEY, hot=hot
    )
    return spread_join(contacts_with_claims, claim_contacts, ["contact_id", "claim_id"])


def with_headers(df: DataFrame, headers: DataFrame, hot: HotKeys | None) -> DataFrame:
    """Left join the header columns on ``header_id``. ``hot`` must come from a sample.

    Bucketed headers are not shuffled unless there is a hot key: splitting the rows into hot and
    non-hot subsets would recompute all their upstream joins.
    """
    join_fn = bucket_join if hot is None else spread_join
    return join_fn(df, headers, ["header_id"], "left", hot)


def with_own_case(contacts: DataFrame, staging: Staging) -> DataFrame:
    """Add the ``case_id`` of each contact's header, or null if it is unknown."""
    header_cases = staging.headers.select("header_id", "case_id")
    return with_headers(contacts, header_cases, find_hot_headers(staging))


def resolve_contacts(
    contacts: DataFrame,
    claims: DataFrame,
    claim_contacts: DataFrame,
    headers: DataFrame,
    lighten: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Combine ``join_to_claims`` and ``with_own_case`` for steps that ignore duplicates.

    A single sample of the contacts finds every possible hot key in these joins, so they can
    avoid shuffling bucketed tables. ``lighten`` can null out claim values that a contact does
    not need, reducing the size of later shuffles.
    """
    hot_keys = profile_key_skew("contacts", contacts)
    parties = attached_contacts(contacts, claims, claim_contacts, hot_keys, lighten)
    return with_headers(
        parties, headers.select("header_id", "case_id"), hot_keys["header_id"]
    )


def attached_contacts(
    contacts: DataFrame,
    claims: DataFrame,
    claim_contacts: DataFrame,
    hot: dict[str, HotKeys | None],
    lighten: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Join contacts to claims and claim contacts: ``resolve_contacts`` without the header join.

    ``hot`` is the result of ``profile_key_skew`` for the contacts.
    """
    filtered = prefilter_contacts(contacts, many_copies=hot[DUPLICATE_KEY] is not None)
    contacts_with_claims = bucket_join(
        filtered, claims.hint("merge"), CLAIM_KEY, hot=hot["root_case_id"]
    )
    contacts_with_claims = lighten(contacts_with_claims)
    join_keys = ["claim_id", "contact_id"]
    if hot[DUPLICATE_KEY] is None:
        parties = bucket_join(
            contacts_with_claims, claim_contacts, join_keys, distinct=True
        )
    else:
        # Only AQE can split the skew from one contact having very many headers on one claim.
        parties = spread_join(
            contacts_with_claims, claim_contacts.distinct(), join_keys
        )
    return parties.drop(*CONTACT_KEY)


def build_claim_parties(staging: Staging) -> DataFrame:
    """Return the contacts that match both a claim and a claim contact."""
    return join_to_claims(
        prefilter_contacts(staging.contacts, staging.has_many_copies("contacts")),
        select_product_claims(staging).distinct(),
        staging.claim_contacts.distinct(),
        find_hot_root_cases(staging),
    )


def build_parties_by_risk(
    staging: Staging, extra_joins: Callable[..., DataFrame], *products: Product
) -> DataFrame:
    """Return one row per combination of contact, claim, claim contact and selected risk.

    ``extra_joins`` is applied inside ``join_with_collapsed_duplicates``, so no single task
    receives all duplicates of a row.
    """
    claims = join_claims_with_risks(staging, *products)
    hot_root_cases = find_hot_root_cases(staging)
    claim_contacts = staging.counted("claim_contacts", staging.claim_contacts)

    def apply_joins(contacts: DataFrame, *_: str) -> DataFrame:
        parties = join_to_claims(contacts, claims, claim_contacts, hot_root_cases)
        return extra_joins(parties, *duplicate_count_columns(parties))

    contacts = select_product_contacts(staging.contacts, *products)
    return join_with_collapsed_duplicates(
        staging.has_many_copies("contacts"), contacts, apply_joins
    )


def contact_base(staging: Staging) -> DataFrame:
    """Return ``build_parties_by_risk`` with each contact's own case and readable type labels.

    The header label describes the header's own type, which may differ from the contact's.
    """
    headers = _with_label(staging.headers, staging, "header_type", "header_label")
    headers, hot_headers = headers.drop("header_type_code"), find_hot_headers(staging)
    parties = build_parties_by_risk(
        staging, lambda df, *_: with_headers(df, headers, hot_headers)
    )
    return _with_label(parties, staging, "link_type", "link_label").select(
        "product",
        "claim_id",
        "claim_contact_id",
        "contact_id",
        "header_id",
        "root_case_id",
        "claim_ref",
        "header_type_code",
        "header_label",
        "link_type_code",
        "link_label",
        "coverable_type",
        "case_id",
    )


def _with_label(
    df: DataFrame, staging: Staging, list_name: str, label_column: str
) -> DataFrame:
    code_column = f"{list_name}_code"
    labels = (
        staging.code_lists.where(is_code("list_name", list_name))
        .groupBy(col("type_code").alias(code_column))
        .agg(F.min("label").alias(label_column))
    )
    return lookup_join(df, labels, code_column, "left")
