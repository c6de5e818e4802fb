"""Link roles to an exposure, an incident and the policy.

A *grant* is a role assigned to a contact, plus a specification of its links. A *link target* (the
``offer`` column) is an array of IDs that a role can link to: either the IDs selected for a case
or claim, or one of its exposures. Rule-derived and mandatory roles are both grants, so a single
join to the link targets links them all, and the contacts, by far the largest input, are read and
resolved only once.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    get,
    inline_outer,
    isnotnull,
    lit,
    struct,
    when,
)

from claimroles.operators.groups import union_by_name
from claimroles.operators.joins import semi_join, spread_join
from claimroles.operators.skew import HotKeys

ROLE_HOLDER_COLUMNS = (
    "product",
    "claim_id",
    "claim_contact_id",
    "header_id",
    "claim_ref",
)

_GRANT_TYPE = (
    "struct<role string, links_policy boolean, exposure_pick int, incident_pick int, scope int, "
    "granted_by int>"
)


class LinkScope(IntEnum):
    """The set of link targets that a grant joins to."""

    CASE_PICKS = 0
    """The IDs selected for the contact's own case. If none, the role is kept with null links."""
    CASE_LOSSES = 1
    """Each exposure of the contact's own case. If none, the role is dropped."""
    CLAIM_LOSSES = 2
    """Each exposure of the contact's claim. If none, the role is dropped."""

    @property
    def owner(self) -> str:
        """The ID column that joins a contact to its link targets."""
        return "claim_id" if self is LinkScope.CLAIM_LOSSES else "case_id"


class LinkField(IntEnum):
    """Indexes into a link target array. ``LinkField.X`` is populated from the column ``x_id``."""

    EXPOSURE = 0
    INCIDENT = 1
    VEHICLE_EXPOSURE = 2
    VEHICLE_INCIDENT = 3
    AD_EXPOSURE = 4
    PA_EXPOSURE = 5


@dataclass(frozen=True)
class LinkTargets:
    """The targets that roles can link to, and their hot keys."""

    anchored: DataFrame
    """Rows from ``build_case_targets`` and ``build_exposure_targets``, keyed by ``anchor``."""
    fallback: DataFrame | None = None
    """Rows from ``build_claim_targets``, for links that the contact's own case leaves null."""
    hot_cases: HotKeys | None = None
    hot_claims: HotKeys | None = None
    hot_losses: HotKeys | None = None


def build_grant(
    role: Column | str,
    links_policy: Column | bool = False,
    exposure: Column | LinkField | None = None,
    incident: Column | LinkField | None = None,
    scope: LinkScope = LinkScope.CASE_PICKS,
) -> Column:
    """Build a grant struct: a role, a policy link flag and the ``LinkField`` for each other link.

    ``granted_by`` is null until set by ``assign_slot``.
    """
    fields = (role, links_policy, exposure, incident, scope, None)
    return struct(*map(lit, fields)).cast(_GRANT_TYPE)


def assign_slot(grant: Column, slot: int, granted_by: int) -> Column:
    """Tag a grant with its origin and offset its indexes to one slot of ``combine_link_slots``."""
    updated = grant.withField("granted_by", lit(granted_by))
    for field in ("exposure_pick", "incident_pick"):
        updated = updated.withField(field, grant[field] + slot * len(LinkField))
    return updated


def combine_link_slots(
    slots: Sequence[tuple[int, DataFrame]], key_column: str, links_column: str
) -> DataFrame:
    """Concatenate the ``links_column`` arrays by slot, into one row per ``key_column`` and product."""
    unioned = union_by_name(df.withColumn("slot", lit(slot)) for slot, df in slots)
    n_slots = 1 + max(slot for slot, _ in slots)
    slot_arrays = (
        F.max(when(col("slot") == slot, col(links_column))) for slot in range(n_slots)
    )
    combined = array(
        *(
            get(slot_array, int(field))
            for slot_array in slot_arrays
            for field in LinkField
        )
    )
    return unioned.groupBy("product", key_column).agg(combined.alias(links_column))


def build_case_targets(link_ids: DataFrame) -> DataFrame:
    """Build link targets from one row of link ID columns per ``product`` and ``case_id``."""
    return link_ids.selectExpr(
        "product",
        f"{_join_key_sql(LinkScope.CASE_PICKS)} AS anchor",
        f"{_link_array_sql(link_ids)} AS offer",
        "string(NULL) AS loss_claim_ref",
    )


def build_claim_targets(link_ids: DataFrame) -> DataFrame:
    """Build fallback targets from one row of link ID columns per ``product`` and ``claim_id``."""
    return link_ids.selectExpr(
        "product", "claim_id", f"{_link_array_sql(link_ids)} AS fallback"
    )


def build_exposure_targets(exposures: DataFrame) -> DataFrame:
    """Build one link target per scoped exposure row. Linked roles inherit its ``claim_ref``."""
    return exposures.selectExpr(
        "product",
        f"{_join_key_by_scope_sql()} AS anchor",
        "array(exposure_id) AS offer",
        "claim_ref AS loss_claim_ref",
    )


def find_hot_join_keys(
    scoped_hot_keys: Iterable[tuple[LinkScope, HotKeys | None]],
) -> HotKeys | None:
    """Convert each scope's hot case or claim IDs to hot values of the ``anchor`` join key."""
    non_null = [
        (scope, hot_keys) for scope, hot_keys in scoped_hot_keys if hot_keys is not None
    ]
    join_keys = tuple(
        f"{scope:d}:{value}"
        for scope, hot_keys in non_null
        for value in hot_keys.values
    )
    return (
        replace(non_null[0][1], column="anchor", values=join_keys) if non_null else None
    )


def filter_link_targets(
    targets: LinkTargets, cases: DataFrame, claims: DataFrame
) -> LinkTargets:
    """Filter the link targets to those matching the given ``case_id`` and ``claim_id`` values."""
    ids_by_scope = {
        LinkScope.CASE_PICKS: cases,
        LinkScope.CASE_LOSSES: cases,
        LinkScope.CLAIM_LOSSES: claims,
    }
    join_keys = union_by_name(
        ids_by_scope[scope].selectExpr(f"{_join_key_sql(scope)} AS anchor")
        for scope in LinkScope
    )
    targets = replace(
        targets, anchored=semi_join(targets.anchored, join_keys, "anchor")
    )
    if targets.fallback is None:
        return targets
    return replace(targets, fallback=semi_join(targets.fallback, claims, "claim_id"))


def explode_grants(parties: DataFrame, grants: Column) -> DataFrame:
    """Explode the ``grants`` array into one row per party and grant, and populate ``policy_id``.

    The target system uses the claim's ID as the key of its policy.
    """
    roles = parties.select("*", inline_outer(grants))
    return roles.withColumn("policy_id", expr("if(links_policy, claim_id, NULL)"))


def link_roles(
    roles: DataFrame, targets: LinkTargets, *passthrough_columns: str
) -> DataFrame:
    """Resolve all three links for the output of ``explode_grants``, which must have ``case_id``.

    Of the party columns, only ``ROLE_HOLDER_COLUMNS`` and ``passthrough_columns`` are kept.
    """
    needs_link_sql = "exposure_pick IS NOT NULL OR incident_pick IS NOT NULL"
    roles = roles.selectExpr(
        *ROLE_HOLDER_COLUMNS,
        *passthrough_columns,
        "role",
        "policy_id",
        "exposure_pick",
        "incident_pick",
        f"(scope <> {LinkScope.CASE_PICKS:d}) IS TRUE AS on_loss",
        f"if({needs_link_sql}, {_join_key_by_scope_sql()}, NULL) AS anchor",
    )
    return _with_links(
        _join_link_targets(with_fallback(roles, targets), targets), *passthrough_columns
    )


def grant_and_link(
    parties: DataFrame,
    scopes: Column,
    with_grants: Callable[[DataFrame], DataFrame],
    targets: LinkTargets,
    *passthrough_columns: str,
) -> DataFrame:
    """Combine ``explode_grants`` and ``link_roles``, shuffling a party once per scope, not per role.

    ``with_grants`` adds the ``grants`` array after the join to the link targets, so ``scopes``
    must list those grants' scopes up front. Exposure-scoped roles cannot link to the policy.
    """
    is_exposure_scope = col("scope") != LinkScope.CASE_PICKS
    party_scopes = with_fallback(parties, targets).withColumn(
        "scope", explode(array_distinct(scopes))
    )
    party_scopes = party_scopes.withColumns(
        {"on_loss": is_exposure_scope, "anchor": expr(_join_key_by_scope_sql())}
    )
    prunable_columns = [
        name
        for name in ("claim_id", "claim_ref", "fallback")
        if name in party_scopes.columns
    ]
    party_scopes = party_scopes.withColumns(
        {name: when(~is_exposure_scope, col(name)) for name in prunable_columns}
    )

    joined = with_grants(
        _join_link_targets(party_scopes.withColumnRenamed("scope", "asked"), targets)
    )
    scope_grants = F.filter("grants", lambda grant: grant["scope"] == col("asked"))
    return _with_links(
        explode_grants(joined, scope_grants).where(isnotnull("role")),
        *passthrough_columns,
    )


def with_fallback(df: DataFrame, targets: LinkTargets) -> DataFrame:
    """Add the claim-level ``fallback`` link IDs, if there are any and ``df`` lacks the column."""
    if targets.fallback is None or "fallback" in df.columns:
        return df
    return spread_join(
        df, targets.fallback, ["claim_id", "product"], "left", targets.hot_claims
    )


def get_usable_fallback(grants_column: str) -> Column:
    """Return a party's ``fallback``, or null if no grant in ``grants_column`` gets an ID from it."""
    link_id_sql = (
        "coalesce(get(fallback, g.exposure_pick), get(fallback, g.incident_pick))"
    )
    return expr(
        f"if(exists({grants_column}, g -> {link_id_sql} IS NOT NULL), fallback, NULL)"
    )


def with_case_links(parties: DataFrame, targets: LinkTargets) -> DataFrame:
    """Add ``offer``: the link IDs of a party's own case, indexed by ``LinkField``, or null if none."""
    keyed_parties = parties.withColumn(
        "anchor", expr(_join_key_sql(LinkScope.CASE_PICKS))
    )
    return _join_link_targets(
        keyed_parties.withColumn("on_loss", lit(False)), targets
    ).select(*parties.columns, "offer")


def _join_link_targets(roles: DataFrame, targets: LinkTargets) -> DataFrame:
    """Join roles to their link targets, dropping exposure-scoped roles that have no match."""
    keyed_targets = targets.anchored
    join_keys = ["anchor", "product"]
    if targets.hot_losses is not None:
        # One party can be a claimant on very many exposures: salt those and replicate the party.
        keyed_targets = keyed_targets.withColumn(
            "slice", targets.hot_losses.own_slice()
        )
        roles = roles.withColumn("slice", targets.hot_losses.every_slice())
        join_keys.append("slice")
    # A hot case's single row of link IDs can be replicated per salt; its exposures may be too many.
    hot_case_keys = find_hot_join_keys([(LinkScope.CASE_PICKS, targets.hot_cases)])
    joined = spread_join(roles, keyed_targets, join_keys, "left", hot_case_keys)
    return joined.where("NOT on_loss OR offer IS NOT NULL")


def _with_links(roles: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Extract the link IDs for roles that are already joined to their link targets."""
    source_columns = [
        source for source in ("offer", "fallback") if source in roles.columns
    ]

    def build_link_sql(link_type: str) -> str:
        candidates_sql = ", ".join(
            f"get({source}, {link_type}_pick)" for source in source_columns
        )
        return f"coalesce({candidates_sql}) AS {link_type}_id"

    roles = roles.withColumn(
        "claim_ref", expr("if(on_loss, loss_claim_ref, claim_ref)")
    )
    link_exprs = build_link_sql("exposure"), build_link_sql("incident"), "policy_id"
    return roles.selectExpr(
        *ROLE_HOLDER_COLUMNS, *passthrough_columns, "role", *link_exprs
    )


def _join_key_sql(scope: LinkScope) -> str:
    """Return SQL for the key joining grants to link targets. A null ID gives a null key (no match)."""
    return f"'{scope:d}:' || string({scope.owner})"


def _join_key_by_scope_sql() -> str:
    branches = " ".join(
        f"WHEN {scope:d} THEN {_join_key_sql(scope)}" for scope in LinkScope
    )
    return f"CASE scope {branches} END"


def _link_array_sql(link_ids: DataFrame) -> str:
    available_columns = link_ids.columns
    columns = (f"{field.name.lower()}_id" for field in LinkField)
    return f"array({', '.join(column if column in available_columns else 'NULL' for column in columns)})"
