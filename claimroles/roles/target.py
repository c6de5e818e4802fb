"""Targets for loaded roles: a folder shared by loads, merges and streams, or a catalog table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimroles.errors import SchemaError, SettingError
from claimroles.operators.joins import join_wide_rows
from claimroles.roles.assembly import ASSIGNMENT_KEY, build_assignment_key, target_rows
from claimroles.roles.policies import OWN_CASE, LinkingPolicy
from claimroles.sources.catalog import CatalogTable
from claimroles.sources.keyed import DELETED
from claimroles.sources.reading import CATALOG_PREFIX, read_with_schema
from claimroles.sources.schemas import CONTACT_ROLES, STORED_ROLES
from claimroles.sources.views import ViewSyncedTable, resolve_target_folder


def role_table(
    spark: SparkSession, target: str, policy: LinkingPolicy = OWN_CASE
) -> ViewSyncedTable:
    """Return the role table for a folder or view, keyed by assignment. It need not exist yet."""
    return ViewSyncedTable(
        spark,
        target,
        "roles",
        STORED_ROLES,
        ASSIGNMENT_KEY,
        CONTACT_ROLES,
        variant=policy.name,
    )


def read_roles(spark: SparkSession, target: str) -> DataFrame:
    """Read a target's current rows; raise ``SchemaError`` if it is missing or its schema differs.

    ``target`` may also be plain Parquet or any ``catalog:<table>``, so roles that were exported or
    loaded by another system can be read and audited too.
    """
    if (
        target.startswith(CATALOG_PREFIX)
        or not role_table(spark, target).current().subfolders
    ):
        return read_with_schema(spark, "contact_roles", target, CONTACT_ROLES)
    table = role_table(spark, target)
    table.check()
    return table.read().select(*CONTACT_ROLES.names)


class FolderTarget:
    """A folder-backed target for batch jobs. A merge writes only the changed rows."""

    def __init__(self, spark: SparkSession, folder: str, policy: LinkingPolicy):
        self._table = role_table(spark, folder, policy)
        self._as_opened = self._table.version_to_replace()
        self.blocked_keys_folder = f"{folder.rstrip('/')}.blocked"

    def replace(
        self, stored_roles: DataFrame, run: str | None = None, for_merges: bool = False
    ) -> DataFrame:
        """Overwrite the target with these rows and return the published result."""
        version = self._table.replace(stored_roles, run, in_buckets=for_merges)
        return self._table.read(version).select(*CONTACT_ROLES.names)

    def fill_evenly(self, candidate_roles: DataFrame) -> None:
        """Overwrite the target from ``build_candidate_roles`` output, laid out for merges.

        The input must not be skewed by claim contact.
        """
        self._table.replace_combined(candidate_roles, target_rows)

    def is_from(self, run: str) -> bool:
        """Check whether ``run`` wrote the current rows. Syncs views in case it was interrupted."""
        self._table.update_views()
        return self._table.current().run == run

    def check_mergeable(self) -> None:
        """Raise if the target is missing or is known to have been loaded under another policy.

        Views are synced here because retrying an interrupted merge may have nothing to publish.
        """
        self._table.check()
        self._table.version_to_change()
        self._table.update_views()

    def roles_near(self, claim_contacts: DataFrame) -> DataFrame:
        """Return a superset of the stored rows for these claim contacts."""
        return self._table.read(self._as_opened, near=claim_contacts)

    def merge(self, changes: DataFrame) -> None:
        """Upsert changes by assignment key, unless the target has changed since it was opened."""
        self._table.upsert(changes, self._as_opened)


class CatalogTarget:
    """A catalog table target for batch jobs, which stores only the published columns.

    Plain SQL readers cannot apply change sets, so a merge copies the unchanged rows to a new
    folder. They are not recomputed, nor shuffled as long as the changed keys fit a Bloom filter.
    """

    def __init__(self, spark: SparkSession, name: str, policy: LinkingPolicy):
        self._table = CatalogTable(spark, name)
        self._policy = policy.name
        self._table.check_replaceable(CONTACT_ROLES)
        self._as_opened = self._table.state()
        self.blocked_keys_folder = f"{self._table.home}.blocked"

    def replace(
        self, stored_roles: DataFrame, run: str | None = None, for_merges: bool = False
    ) -> DataFrame:
        """Overwrite the table and return it. ``for_merges`` has no effect on the layout."""
        self._table.replace(
            stored_roles.select(*CONTACT_ROLES.names), run, self._policy
        )
        return self._table.read()

    def fill_evenly(self, candidate_roles: DataFrame) -> None:
        """Call ``replace`` for ``build_candidate_roles`` output; this target has no fast path."""
        self.replace(target_rows(candidate_roles))

    def is_from(self, run: str) -> bool:
        """Check whether ``run`` wrote the current rows."""
        return self._table.is_from(run)

    def check_mergeable(self) -> None:
        """Raise if the target is missing or is known to have been loaded under another policy."""
        name = self._table.name
        stored_policy = self._table.variant()
        if not self._as_opened:
            raise SchemaError(f"there is no table {name} to merge into")
        if stored_policy not in (None, self._policy):
            raise SettingError(
                f"{name} holds {stored_policy} roles, not {self._policy} roles"
            )

    def roles_near(self, claim_contacts: DataFrame) -> DataFrame:
        """Return all stored rows, since the table is not bucketed by claim contact."""
        return self._table.read()

    def merge(self, changes: DataFrame) -> None:
        """Upsert changes by assignment key, unless the target has changed since it was opened."""
        key = build_assignment_key()
        unchanged_roles = join_wide_rows(
            self._table.read(), key, changes.select(key), "left_anti"
        )
        merged_roles = unchanged_roles.unionByName(
            changes.where(~col(DELETED)).drop(DELETED)
        )
        self._table.replace(merged_roles, variant=self._policy, after=self._as_opened)


def open_target(
    spark: SparkSession, target: str, policy: LinkingPolicy = OWN_CASE
) -> FolderTarget | CatalogTarget:
    """Open a folder or ``catalog:<table>``; raise ``SettingError`` if it holds other data."""
    if folder := resolve_target_folder(spark, target):
        return FolderTarget(spark, folder, policy)
    return CatalogTarget(spark, target.removeprefix(CATALOG_PREFIX), policy)
