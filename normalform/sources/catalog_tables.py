"""Tables with a declared schema in a Spark catalog database.

The four DDL modes of an import: create (fails if the table exists),
create if absent, replace, and drop.  Tables live in a database whose
location the caller names, so their files stay in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class TableExists(RuntimeError):
    """Raised when creating a table that already exists."""


def all_text_schema(names: list[str]) -> T.StructType:
    """A declared schema of text columns with the given names."""
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


class TableStore:
    """Create, create-if-absent, replace and drop tables in one catalog database."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")

    def _name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(table, self.database)

    def _shaped(self, df: DataFrame, schema: T.StructType) -> DataFrame:
        cols = df.columns
        if len(cols) != len(schema.fields):
            raise ValueError(f"expected {len(schema.fields)} columns, got {len(cols)}")
        return df.select(*[F.col(f"`{c}`").cast(f.dataType).alias(f.name)
                           for c, f in zip(cols, schema.fields)])

    def create(self, table: str, df: DataFrame, schema: T.StructType) -> str:
        """Create the table from ``df`` (by position); raise :class:`TableExists` if present."""
        if self.exists(table):
            raise TableExists(table)
        self._shaped(df, schema).write.mode("errorifexists").format("parquet").saveAsTable(self._name(table))
        return "created"

    def create_if_absent(self, table: str, df: DataFrame, schema: T.StructType) -> str:
        """Create the table unless it exists; returns ``created`` or ``skipped``."""
        if self.exists(table):
            return "skipped"
        self._shaped(df, schema).write.mode("ignore").format("parquet").saveAsTable(self._name(table))
        return "created"

    def replace(self, table: str, df: DataFrame, schema: T.StructType) -> str:
        """Replace the table's schema and rows with ``df``."""
        existed = self.exists(table)
        self._shaped(df, schema).write.mode("overwrite").format("parquet").saveAsTable(self._name(table))
        return "replaced" if existed else "created"

    def drop(self, table: str) -> str:
        """Drop the table if it exists; returns ``dropped`` or ``absent``."""
        if not self.exists(table):
            return "absent"
        self.spark.sql(f"DROP TABLE {self._name(table)}")
        return "dropped"

    def rows(self, table: str) -> int | None:
        return self.spark.table(self._name(table)).count() if self.exists(table) else None
