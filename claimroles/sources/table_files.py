"""Inspect the Parquet files that back a catalog table."""

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableFiles:
    """A table's root ``location`` and its ``partitioning`` columns, stored only in folder names."""

    table: DataFrame
    location: str
    partitioning: StructType

    @classmethod
    def of(cls, df: DataFrame) -> "TableFiles | None":
        """Return a table's file layout, or ``None`` if it is not Parquet or is a transforming view."""
        plan = df._jdf.queryExecution().optimizedPlan()
        if (
            plan.nodeName() != "LogicalRelation"
            or plan.relation().toString() != "parquet"
        ):
            return None
        relation = plan.relation()
        partition_fields = [
            df.schema[name] for name in relation.partitionSchema().fieldNames()
        ]
        location = relation.location().rootPaths().head().toString()
        return cls(df, location, StructType(partition_fields))

    def stored(self, schema: StructType) -> StructType:
        """Return the non-partition columns of ``schema``, which every data file must contain."""
        return StructType(
            [field for field in schema if field.name not in self.partitioning.names]
        )

    def paths(self) -> list[str]:
        """Return the root location or, if partitioned, the folder of each partition with files.

        Partition folders may be outside the root location.
        """
        if not self.partitioning.names:
            return [self.location]
        folders = {unquote(file).rpartition("/")[0] for file in self.table.inputFiles()}
        return sorted(folder.replace(":///", ":/", 1) for folder in folders)

    def lie_together(self) -> bool:
        """Return whether every partition is under the table's root location."""
        return all(f"{path}/".startswith(f"{self.location}/") for path in self.paths())
