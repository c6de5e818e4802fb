"""A versioned table that supports upserts by key from merge and streaming jobs."""

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, LongType, StructType

from claimroles.errors import SchemaError, SettingError
from claimroles.operators.joins import join_wide_rows
from claimroles.operators.sieves import Sieve
from claimroles.operators.skew import is_large
from claimroles.sources.files import Folder
from claimroles.sources.publishing import Publication, Version
from claimroles.sources.reading import read_with_schema
from claimroles.sources.schemas import build_schema
from claimroles.sources.scratch import keep
from claimroles.sources.writing import parquet_writer

TARGET_BUCKETS = "spark.claimroles.targetBuckets"
DELETED = "_deleted"
VERSION = "_version"
BUCKET = "key_bucket"
MOST_CHANGE_SETS = 15

_TASK_COLUMN = "_task"


class KeyedTable:
    """A merge-on-read Parquet table with one row per key, supporting overwrites and upserts.

    Upserts are written as change sets alongside the base snapshot, and ``read`` merges them into
    that snapshot. Tables that receive upserts are bucketed by a hash of the first key column, so
    a small upsert reads only the affected buckets, and only buckets that have accumulated too many
    change sets are compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        kind: str,
        schema: StructType,
        key: Sequence[str],
        variant: str | None = None,
        buckets: int | None = None,
    ):
        """``key`` contains column names or SQL expressions. Key comparison is null-safe."""
        self.spark = spark
        self.location = location
        self.kind = kind
        self.content = kind if variant is None else f"{variant} {kind}"
        self.schema = schema
        self.key = expr(f"struct({', '.join(key)})")
        self._filed_by = key[0]
        self._buckets = buckets or int(
            spark.conf.get(TARGET_BUCKETS, None)
            or spark.conf.get("spark.sql.shuffle.partitions")
        )
        self._publication = Publication(spark, location)

    def current(self) -> Version:
        """Return the latest version, which is version 0 if the table was never written."""
        return self._publication.current()

    def version_to_replace(self) -> Version:
        """Return the latest version, raising ``SettingError`` if its output kind differs."""
        return self._publication.version_to_replace(self.kind)

    def version_to_change(self) -> Version:
        """Return the latest version, raising ``SettingError`` if its kind or variant differs."""
        version = self.current()
        if version.content not in (None, self.content):
            raise SettingError(
                f"{self.location} holds {version.content}, not {self.content}"
            )
        return version

    def check(self) -> None:
        """Raise ``SchemaError`` unless the table exists and has the declared columns."""
        version = self.version_to_replace()
        if not version.subfolders:
            raise SchemaError(f"no table has been published at {self.location}")
        for first_path in self._paths(version, version.subfolders)[:1]:
            read_with_schema(
                self.spark, self.location, first_path, self.schema, every_file=False
            )

    def read(
        self, version: Version | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read a version (default: the latest). The result is empty if the table was never written.

        If ``near`` is given, prune the scan to the buckets that its first key column hashes to.
        """
        version = version or self.current()
        return self._read(version, self._buckets_of(near, version))

    def replace(
        self,
        df: DataFrame,
        run: str | None = None,
        in_buckets: bool = False,
        after: Version | None = None,
    ) -> Version:
        """Overwrite the table with ``df``, failing if a version newer than ``after`` exists.

        Setting ``in_buckets`` buckets the output at the cost of an extra shuffle.
        """
        after = after or self.version_to_replace()
        buckets = self._buckets if in_buckets else 1
        return self._write_full_copy(df, after, run, self.content, buckets)

    def replace_combined(
        self, df: DataFrame, combine: Callable[[DataFrame, Sequence[str]], DataFrame]
    ) -> Version:
        """Overwrite the table with ``combine(df, partition_cols)``, bucketed, in a single shuffle.

        Aggregating and then calling ``replace`` would need two. ``combine`` must group by
        ``partition_cols`` as well as by the key. Each bucket is one task, so the first key column
        must not be heavily skewed. Rows where it is null are spread across tasks by the full key.
        """
        full_key_hash = pmod(xxhash64(self.key), lit(self._buckets))
        partition_id = when(isnull(self._filed_by), full_key_hash).otherwise(
            self._bucket(self._buckets)
        )
        partitioned_df = df.withColumn(
            _TASK_COLUMN, partition_id.cast("int")
        ).repartitionById(self._buckets, _TASK_COLUMN)
        combined_df = combine(partitioned_df, [_TASK_COLUMN])
        after = self.version_to_replace()
        return self._write_full_copy(
            combined_df, after, None, self.content, self._buckets, dealt=True
        )

    def upsert(
        self, df: DataFrame, after: Version | None = None, run: str | None = None
    ) -> Version:
        """Insert or update rows by key, deleting keys whose optional ``_deleted`` column is true.

        ``df`` must have one row per key. ``after`` is the version it was computed from; the
        upsert fails if a newer version has been published since.
        """
        after = after or self.version_to_change()
        if DELETED not in df.columns:
            df = df.withColumn(DELETED, lit(False))
        if not after.subfolders:
            df = df.where(~col(DELETED))
            return self._write_full_copy(df, after, run, self.content, self._buckets)

        version_col = lit(after.number + 1).cast("bigint").alias(VERSION)
        name, bucket_map = self._write(
            df.select(*self.schema.names, DELETED, version_col), after
        )
        new_state = replace(
            after, subfolders=[*after.subfolders, name], held=after.held | bucket_map
        )
        return self._fold_piles(
            self._publication.publish(after, replace(new_state, run=run))
        )

    def absorb(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        run: str | None = None,
    ) -> Version:
        """Upsert ``df``, using ``combine`` to merge each row with the stored row for its key.

        ``df`` must have one row per key and be cheap to re-read. This is a no-op if ``run`` already
        published the latest version. Rows with new keys may bypass ``combine``, so it must leave
        a key's row unchanged when it is the only one.
        """
        version = self.version_to_change()
        if run is not None and version.run == run:
            return version
        if version.subfolders:
            df = self._combined(df, combine, version)
        return self.upsert(df, version, run)

    def compact(self) -> Version:
        """Compact all buckets and pending change sets into one unbucketed Parquet folder."""
        version = self.current()
        if len(version.subfolders) <= 1 and version.buckets == 1:
            return version
        return self._write_full_copy(
            self.read(version), version, version.run, version.content, 1
        )

    def file_in_buckets(self) -> Version:
        """Rewrite an unbucketed table into buckets to prepare for frequent small upserts."""
        version = self.version_to_change()
        if not version.subfolders or version.buckets > 1 or self._buckets == 1:
            return version
        df = self.read(version)
        return self._write_full_copy(
            df, version, version.run, version.content, self._buckets
        )

    def _combined(
        self, df: DataFrame, combine: Callable[[DataFrame], DataFrame], version: Version
    ) -> DataFrame:
        """Build the rows that ``absorb`` upserts. For a large table, shuffle only matching keys."""

        def merge_with_stored(
            incoming_df: DataFrame, stored_df: DataFrame
        ) -> DataFrame:
            return combine(
                incoming_df.unionByName(
                    self._match_keys(stored_df, incoming_df, "left_semi")
                )
            )

        buckets = self._buckets_of(df, version)
        key = self.key.alias("_key")
        stored_df = self._read(version, buckets)
        key_filter = Sieve.of(df.select(key)) if is_large(stored_df) else None
        if key_filter is None:
            return merge_with_stored(df, stored_df)
        stored_df = keep(self._read(version, buckets, key_filter))
        matched_df, unmatched_df = (
            join_wide_rows(df, self.key, stored_df.select(key), how)
            for how in ("left_semi", "left_anti")
        )
        return merge_with_stored(matched_df, stored_df).unionByName(unmatched_df)

    def _buckets_of(self, df: DataFrame | None, version: Version) -> set[int] | None:
        if df is None or version.buckets == 1:
            return None
        bucket_rows = df.select(self._bucket(version.buckets)).distinct().collect()
        return {bucket for (bucket,) in bucket_rows}

    def _fold_piles(self, version: Version) -> Version:
        """Compact each bucket that has more than ``MOST_CHANGE_SETS`` change sets."""
        snapshots, change_sets = split(version)
        if version.buckets == 1:
            return self.compact() if len(change_sets) > MOST_CHANGE_SETS else version
        change_counts = Counter(
            bucket for name in change_sets for bucket in version.held[name]
        )
        to_compact = {
            bucket
            for bucket, count in change_counts.items()
            if count > MOST_CHANGE_SETS
        }
        if not to_compact:
            return version

        compacted, bucket_map = self._write(self._read(version, to_compact), version)
        for name, buckets in version.held.items():
            if remaining := [bucket for bucket in buckets if bucket not in to_compact]:
                bucket_map[name] = remaining
        subfolders = [
            name for name in (*snapshots, compacted, *change_sets) if name in bucket_map
        ]
        state = replace(
            version, subfolders=subfolders, copies=subfolders.index(compacted) + 1
        )
        return self._publication.publish(version, replace(state, held=bucket_map))

    def _write_full_copy(
        self,
        df: DataFrame,
        after: Version,
        run: str | None,
        content: str | None,
        buckets: int,
        dealt: bool = False,
    ) -> Version:
        state = Version(after.number, (), run, self.kind, content, buckets=buckets)
        name, bucket_map = self._write(df.select(*self.schema.names), state, dealt)
        return self._publication.publish(
            after, replace(state, subfolders=[name], held=bucket_map)
        )

    def _write(
        self, df: DataFrame, after: Version, dealt: bool = False
    ) -> tuple[str, dict[str, list[int]]]:
        """Write ``df`` to a new subfolder and return its name and its ``Version.held`` entry.

        Set ``dealt`` if ``df`` is already partitioned by bucket, to skip the rebalance shuffle.
        """
        name = self._publication.new_subfolder(after)
        folder = Folder(self.spark, self._publication.folder / name)
        if after.buckets == 1:
            parquet_writer(df).parquet(folder.location)
            return name, {}
        bucketed_df = df.withColumn(BUCKET, self._bucket(after.buckets))
        bucketed_df = bucketed_df if dealt else bucketed_df.hint("rebalance", BUCKET)
        parquet_writer(bucketed_df).partitionBy(BUCKET).parquet(folder.location)
        entries = [entry.partition("=") for entry in folder.names()]
        return name, {
            name: sorted(
                int(number) for column, _, number in entries if column == BUCKET
            )
        }

    def _bucket(self, buckets: int) -> Column:
        return pmod(xxhash64(self._filed_by), lit(buckets))

    def _paths(
        self,
        version: Version,
        subfolders: Sequence[str],
        wanted: Collection[int] | None = None,
    ) -> list[str]:
        if version.buckets == 1:
            return [self._publication.folder / name for name in subfolders]
        return [
            self._publication.folder / f"{name}/{BUCKET}={bucket}"
            for name in subfolders
            for bucket in version.held[name]
            if wanted is None or bucket in wanted
        ]

    def _read(
        self,
        version: Version,
        buckets: Collection[int] | None = None,
        key_filter: Sieve | None = None,
    ) -> DataFrame:
        snapshot_paths, change_paths = (
            self._paths(version, names, buckets) for names in split(version)
        )
        if snapshot_paths:
            df = self.spark.read.schema(self.schema).parquet(*snapshot_paths)
        else:
            df = self.spark.createDataFrame([], self.schema).limit(0)
        df = self._sieved(df, key_filter)
        return self._overlay(df, change_paths, key_filter) if change_paths else df

    def _sieved(self, df: DataFrame, key_filter: Sieve | None) -> DataFrame:
        return df if key_filter is None else key_filter.split(df, self.key)[0]

    def _overlay(
        self,
        snapshot_df: DataFrame,
        change_paths: Sequence[str],
        key_filter: Sieve | None,
    ) -> DataFrame:
        metadata_schema = build_schema(**{DELETED: BooleanType(), VERSION: LongType()})
        reader = self.spark.read.schema(StructType([*self.schema, *metadata_schema]))
        changes_df = self._sieved(reader.parquet(*change_paths), key_filter)
        latest_df = (
            changes_df.groupBy(F.hash(self.key), self.key)
            .agg(max_by(struct(*self.schema.names, DELETED), VERSION).alias("_row"))
            .select("_row.*")
        )
        unchanged_df = self._match_keys(snapshot_df, changes_df, "left_anti")
        return unchanged_df.unionByName(latest_df.where(~col(DELETED)).drop(DELETED))

    def _match_keys(self, df: DataFrame, others: DataFrame, how: str) -> DataFrame:
        """Join on the key, which is unique and so not skewed. The hash is only a numeric sort key."""
        keys_df = others.select(self.key.alias("_key"))
        return df.join(
            keys_df, [F.hash(self.key) == F.hash("_key"), self.key == col("_key")], how
        )


def split(version: Version) -> tuple[Sequence[str], Sequence[str]]:
    """Split a version's subfolders into base snapshots and change sets."""
    return version.subfolders[: version.copies], version.subfolders[version.copies :]
