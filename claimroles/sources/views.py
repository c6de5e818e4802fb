"""Catalog views that track a keyed table, so it can be queried by name in plain SQL.

A catalog table is a single folder of files, so updating a row means rewriting all of them. A view
can instead merge change sets into the base snapshot on read. Its definition lists the folders of
one version and is replaced in a single statement after each commit, so readers never see a
partially applied merge or batch.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from claimroles.errors import SettingError
from claimroles.sources.catalog import CatalogTable, quote_identifiers
from claimroles.sources.files import Folder
from claimroles.sources.keyed import BUCKET, DELETED, VERSION, KeyedTable, split
from claimroles.sources.publishing import Publication, Version
from claimroles.sources.reading import CATALOG_PREFIX

MERGE_ON_READ_SQL = """
WITH copied AS (SELECT *, struct({key}) AS _key FROM {copies}),
changed AS (SELECT *, struct({key}) AS _key FROM {changes}),
latest AS (SELECT max_by(struct({columns}, {deleted}), {version}) _row FROM changed GROUP BY _key)
SELECT {columns} FROM copied LEFT ANTI JOIN changed USING (_key)
UNION ALL
SELECT {columns} FROM (SELECT _row.* FROM latest) WHERE NOT {deleted}
"""


def resolve_target_folder(spark: SparkSession, target: str) -> str | None:
    """Resolve a path or ``catalog:`` view to its folder. Other catalog names resolve to ``None``."""
    if not target.startswith(CATALOG_PREFIX):
        return target
    return CatalogTable(spark, target.removeprefix(CATALOG_PREFIX)).followed_folder()


class ViewSyncedTable(KeyedTable):
    """A ``KeyedTable`` that refreshes its catalog views whenever it publishes a version."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        kind: str,
        schema: StructType,
        key: Sequence[str],
        view_schema: StructType | None = None,
        **table_options: str | int,
    ):
        """``target`` is a folder or ``catalog:<view>``. Views expose only ``view_schema`` columns.

        An unused view name maps to a folder under its database's location. The path is
        deterministic, so a stream can resume even if the view is missing from the catalog.
        """
        self._name, folder = None, target
        if target.startswith(CATALOG_PREFIX):
            view = CatalogTable(spark, target.removeprefix(CATALOG_PREFIX))
            self._name = view.name
            folder = view.followed_folder()
            if folder is None and view.state():
                raise SettingError(
                    f"{target} takes only loads and merges; use a new name"
                )
            folder = folder or f"{view.home}.changing"
        super().__init__(spark, folder, kind, schema, key, **table_options)
        self._publication = Publication(spark, folder, afterwards=self.update_views)
        self._views = Folder(spark, self._publication.folder / "_views")
        self._key_terms = key
        self._shown = view_schema or schema

    def expose(self, name: str) -> None:
        """Register ``[database.]name`` as a view that tracks this table until it is dropped.

        Raises ``SettingError`` if the name is already used by another table or view.
        """
        self.version_to_replace()
        view = CatalogTable(self.spark, name)
        if view.state() and not self._is_followed_by(view):
            raise SettingError(f"{view.name} exists, and is no view of {self.location}")
        self._views.create_text(view.name.lower(), "")
        self._point(view)

    def update_views(self) -> None:
        """Refresh every view to the latest version. An interrupted job may have left some stale."""
        if self._name and not self.spark.catalog.tableExists(self._name):
            self.expose(self._name)
        for name in self._views.names():
            if not name.startswith(".") and self.spark.catalog.tableExists(name):
                if self._is_followed_by(view := CatalogTable(self.spark, name)):
                    self._point(view)

    def _is_followed_by(self, view: CatalogTable) -> bool:
        return view.followed_folder() == self._publication.folder.qualified()

    def _point(self, view: CatalogTable) -> None:
        """Point the view at the latest version, then recheck so a race cannot leave it stale."""
        synced_version = None
        while (version := self.current()) != synced_version:
            view.follow(
                self._publication.folder.qualified(),
                self._definition(synced_version := version),
            )

    def _definition(self, version: Version) -> str:
        snapshot_scan, changes_scan = (
            self._scan(version, names) for names in split(version)
        )
        null_columns = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        )
        snapshot_scan = (
            snapshot_scan or f"(SELECT {', '.join(null_columns)} WHERE false)"
        )
        columns = quote_identifiers(self._shown.names)
        if changes_scan is None:
            return f"SELECT {columns} FROM {snapshot_scan}"
        return MERGE_ON_READ_SQL.format(
            columns=columns,
            key=", ".join(self._key_terms),
            copies=snapshot_scan,
            changes=changes_scan,
            deleted=DELETED,
            version=VERSION,
        )

    def _scan(self, version: Version, subfolders: Sequence[str]) -> str | None:
        """Return one SQL relation over the subfolders' active data, or ``None`` if there is none."""
        if version.buckets > 1:
            bucket_map = {
                name: version.held[name] for name in subfolders if version.held[name]
            }
            subfolders = [
                f"{name}/{BUCKET}={'*' if len(buckets) == version.buckets else _build_glob_alternation(buckets)}"
                for name, buckets in bucket_map.items()
            ]
        pattern = f"{self._publication.folder.qualified()}/{_build_glob_alternation(subfolders)}"
        return f"parquet.{quote_identifiers([pattern])}" if subfolders else None


def _build_glob_alternation(choices: Sequence[str | int]) -> str:
    return "{" + ",".join(map(str, choices)) + "}"
