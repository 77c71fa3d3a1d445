"""Relational targets over JDBC, with the same read / append / replace interface as the versioned
file tables, so the relational repair and sinks run against a database unchanged.

Reads push filters into the database (Spark's JDBC source turns ``where`` on plain columns into
a WHERE clause, visible as ``PushedFilters`` in the plan) and, given a numeric partition column,
split the scan into parallel ranges between the column's MIN and MAX as the database reports
them. Range bounds only decide how rows are split: rows outside them and rows with a null column
still land in the first or last range, so the result never depends on the bounds.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class JdbcTable:
    spark: SparkSession
    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)
    partition_column: str | None = None
    num_partitions: int = 8
    # Name of a Spark catalog backed by this database (JDBCTableCatalog), used for column changes.
    catalog: str | None = None

    def _reader(self):
        return self.spark.read.format("jdbc").option("url", self.url).options(**self.properties)

    def bounds(self, column: str) -> tuple[int, int]:
        """Low and high value of ``column``, computed by the database."""
        row = (
            self._reader()
            .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {self.table}")
            .load()
            .first()
        )
        lo, hi = (row[0], row[1]) if row else (None, None)
        return (int(lo) if lo is not None else 0, int(hi) if hi is not None else 0)

    def read(self, predicate: Column | None = None) -> DataFrame:
        reader = self._reader().option("dbtable", self.table)
        if self.partition_column:
            lo, hi = self.bounds(self.partition_column)
            reader = (
                reader.option("partitionColumn", self.partition_column)
                .option("lowerBound", lo)
                .option("upperBound", hi + 1)
                .option("numPartitions", self.num_partitions)
            )
        df = reader.load()
        return df.where(predicate) if predicate is not None else df

    def _write(self, df: DataFrame, mode: str) -> str:
        (df.write.format("jdbc").option("url", self.url).option("dbtable", self.table)
         .options(**self.properties).mode(mode).save())
        return self.table

    def append(self, df: DataFrame, number: int | None = None) -> str:
        return self._write(df, "append")

    def replace(self, df: DataFrame, number: int | None = None) -> str:
        """Recreate the table from ``df`` (drop and create, so a dropped column goes too)."""
        return self._write(df, "overwrite")

    def exists(self) -> bool:
        return True

    def _alter(self, clause: str) -> None:
        if not self.catalog:
            raise ValueError(
                f"changing the columns of {self.table} needs a JDBC catalog: register "
                "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog and set `catalog`"
            )
        self.spark.sql(f"ALTER TABLE {self.catalog}.{self.table} {clause}")

    def add_column(self, name: str, sql_type: str = "STRING") -> None:
        """Add a column in place; existing rows read it as null."""
        self._alter(f"ADD COLUMN {name} {sql_type}")

    def drop_column(self, name: str) -> None:
        """Drop a column in place. Never done by overwriting the table from a read of itself."""
        self._alter(f"DROP COLUMN {name}")
