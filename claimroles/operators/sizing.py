"""Measure a DataFrame's inputs in stored bytes and in rows.

Byte sizes come from the plan statistics that ``explain("cost")`` prints. On their own they are
misleading, since forty million duplicates of a key compress to 150 KB of Parquet. A table that is
small in bytes therefore has its rows counted too. The count is read once from the Parquet footers,
or is already cached if this library has just written the table.
"""

from collections import OrderedDict
from threading import Lock

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

_ROW_COUNT_CACHE_SIZE = 4096
_MIN_BYTES_PER_ROW = 4
_WITH_REFERENCE = "CTERelationRef"
_CONSTANT_ROW = "OneRowRelation"

_row_count_cache: OrderedDict[tuple[int, int], int] = OrderedDict()
_row_count_lock = Lock()


class _InputTable:
    """An input table of a DataFrame: a leaf of its logical plan."""

    def __init__(self, df: DataFrame, plan: JavaObject):
        self._spark, self._plan = df.sparkSession, plan
        self.bytes = int(plan.stats().sizeInBytes())

    def rows(self) -> int:
        count = _row_count_cache.get(self._identity())
        if count is None:
            dataset_class = getattr(
                self._spark._jvm, "org.apache.spark.sql.classic.Dataset"
            )
            self.remember(
                count := dataset_class.ofRows(
                    self._spark._jsparkSession, self._plan
                ).count()
            )
        return count

    def remember(self, count: int) -> None:
        with _row_count_lock:
            _row_count_cache[self._identity()] = count
            if len(_row_count_cache) > _ROW_COUNT_CACHE_SIZE:
                _row_count_cache.popitem(last=False)

    def bucket_columns(self) -> list[str]:
        if (
            self._plan.nodeName() != "LogicalRelation"
            or self._plan.catalogTable().isEmpty()
        ):
            return []
        bucket_spec = self._plan.catalogTable().get().bucketSpec()
        return (
            []
            if bucket_spec.isEmpty()
            else bucket_spec.get().bucketColumnNames().mkString(" ").split()
        )

    def files(self) -> list[str] | None:
        if self._plan.nodeName() != "LogicalRelation":
            return None
        relation = self._plan.relation()
        is_file_based = relation.getClass().getSimpleName() == "HadoopFsRelation"
        return sorted(relation.inputFiles()) if is_file_based else None

    def _identity(self) -> tuple[int, int]:
        return self._plan.semanticHash(), self.bytes


def input_sizes(df: DataFrame) -> list[int]:
    """Return the stored size in bytes of each input table; very large if the size is unknown."""
    return [table.bytes for table in _tables(df)]


def max_input_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the largest input table."""
    return max(input_sizes(df))


def input_file_count(df: DataFrame) -> int:
    """Return the number of input files, without fetching their names."""
    return len(df._jdf.inputFiles())


def get_source_files(df: DataFrame) -> list[list[str]] | None:
    """Return the files of each input table, including tables read only by subqueries.

    Returns ``None`` if the result depends on anything else, such as a database or a random number.
    """
    plan = df._jdf.queryExecution().analyzed()
    files = [
        _InputTable(df, leaf).files()
        for query in (plan, *_seq_to_list(plan.subqueriesAll()))
        for leaf in _seq_to_list(query.collectLeaves())
        if leaf.nodeName() not in (_WITH_REFERENCE, _CONSTANT_ROW)
    ]
    return files if plan.deterministic() and None not in files else None


def inputs_within_limits(df: DataFrame, max_bytes: int, max_rows: int) -> bool:
    """Return whether every input table is within both the byte limit and the row limit."""
    tables = _tables(df)
    return all(table.bytes <= max_bytes for table in tables) and all(
        table.rows() <= max_rows for table in tables
    )


def has_underestimated_input(df: DataFrame, max_bytes: int, max_rows: int) -> bool:
    """Return whether an input is within ``max_bytes`` only because its many rows compress well."""
    small_tables = (table for table in _tables(df) if table.bytes <= max_bytes)
    return any(
        t.rows() > max(max_rows, t.bytes // _MIN_BYTES_PER_ROW) for t in small_tables
    )


def row_count(df: DataFrame) -> int:
    """Return ``df.count()``, without running a job if ``df`` is a table with a cached count."""
    plan = df._jdf.queryExecution().analyzed()
    return (
        _InputTable(df, plan).rows()
        if plan.nodeName() == "LogicalRelation"
        else df.count()
    )


def cache_row_count(df: DataFrame, count: int) -> None:
    """Cache the number of rows written to a table, for later size checks."""
    [table] = _tables(df)
    table.remember(count)


def bucket_columns(df: DataFrame) -> list[str]:
    """Return the bucket columns of the only input table, or an empty list if there are several."""
    first, *others = _tables(df)
    return [] if others else first.bucket_columns()


def _tables(df: DataFrame) -> list[_InputTable]:
    """Return the input tables, skipping CTE references since a CTE's inputs are already leaves."""
    leaves = _seq_to_list(df._jdf.queryExecution().analyzed().collectLeaves())
    return [
        _InputTable(df, leaf) for leaf in leaves if leaf.nodeName() != _WITH_REFERENCE
    ]


def _seq_to_list(sequence: JavaObject) -> list[JavaObject]:
    return [sequence.apply(index) for index in range(sequence.size())]
