"""Manage Parquet tables with declared schemas and comments in the Spark catalog."""

import hashlib
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.text import quote_identifier, quote_literal
from caseflow.operators.frames import literal_frame, union_all
from caseflow.storage.files import qualify_path, exists, move, temporary_folder
from caseflow.storage.workspace import create_unique_path

Check = Callable[[DataFrame], object]


@dataclass(frozen=True)
class TableSpec:
    """A table's schema contract: column names, types and comments.

    Sorting files by the ``sorted_by`` columns lets reads that filter on them skip most Parquet pages.
    """

    name: str
    comment: str
    columns: dict[str, str]
    column_comments: Mapping[str, str]
    sorted_by: Sequence[str] = ()

    @property
    def ddl(self) -> str:
        """The column definitions for a ``CREATE TABLE`` statement."""
        return ", ".join(
            f"{quote_identifier(name)} {data_type} COMMENT {quote_literal(self.column_comments[name])}"
            for name, data_type in self.columns.items()
        )

    @property
    def dtypes(self) -> list[tuple[str, str]]:
        """The column names and types in ``DataFrame.dtypes`` format."""
        return [
            (name, data_type.replace(" ", ""))
            for name, data_type in self.columns.items()
        ]

    def conform(self, df: DataFrame, without: str | None = None) -> DataFrame:
        """Select the declared columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
                if name != without
            )
        )

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the schema and sort within partitions if ``sorted_by`` is set."""
        return (
            self.conform(df).sortWithinPartitions(*self.sorted_by)
            if self.sorted_by
            else self.conform(df)
        )


class Warehouse:
    """A database of external tables, one directory each under ``root`` (default: a new shared directory).

    The data files are the source of truth. Tables are registered on first use, so a new session with
    an empty catalog can resume from existing data.

    Overwrites go to a staging directory that is swapped in once complete, so a failed load leaves the
    table unchanged. The previous version is kept under ``_replaced`` for a retention policy to clean up.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ):
        self.spark = spark
        self.root = qualify_path(spark, root or create_unique_path(spark, "warehouse"))
        self.database = (
            database
            or f"caseflow_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        self._declared: dict[str, TableSpec] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.database)} LOCATION {quote_literal(self.root)}"
        )

    def qualified(self, table: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{quote_identifier(self.database)}.{quote_identifier(table)}"

    def location(self, table: str) -> str:
        """Return the table's data directory, first completing any pending or interrupted swap."""
        self._switch_if_ready(table)
        return f"{self.root}/{table}"

    def is_stored(self, spec: TableSpec) -> bool:
        """Return whether any write to the table has completed, including an empty one."""
        location = self.location(spec.name)
        return exists(self.spark, location) and bool(
            self.spark.read.schema(spec.ddl).parquet(location).inputFiles()
        )

    def declare(self, spec: TableSpec) -> None:
        """Create the catalog table if it is missing, or recreate it if its schema has changed."""
        if self._declared.get(spec.name) == spec:
            return
        qualified_name = self.qualified(spec.name)
        if (
            self.spark.catalog.tableExists(qualified_name)
            and self.spark.table(qualified_name).dtypes != spec.dtypes
        ):
            self.spark.sql(f"DROP TABLE {qualified_name}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({spec.ddl}) USING parquet "
            f"COMMENT {quote_literal(spec.comment)} LOCATION {quote_literal(self.location(spec.name))}"
        )
        self._declared[spec.name] = spec

    def register(self, table: str, schema: str, location: str) -> None:
        """Register existing Parquet files as an external table without copying or modifying them."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({schema}) "
            f"USING parquet LOCATION {quote_literal(location)}"
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Refresh the table and return its current contents."""
        self.declare(spec)
        self.spark.catalog.refreshTable(self.qualified(spec.name))
        return self.spark.table(self.qualified(spec.name))

    def overwrite(
        self, spec: TableSpec, df: DataFrame, check: Check | None = None
    ) -> DataFrame:
        """Overwrite the data, preserving the table definition and comments, and return the table.

        ``check`` validates the staged data; if it raises, the existing data is left unchanged.
        """
        self._replace(spec.name, spec.as_stored(df), check)
        return self.read(spec)

    def append(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Append ``df`` and return the updated table."""
        spec.as_stored(df).write.mode("append").parquet(self.location(spec.name))
        return self.read(spec)

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Replace a table's data and schema with ``df`` and return the table."""
        location = self._replace(table, df)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")
        self.register(
            table,
            ", ".join(f"{quote_identifier(name)} {dtype}" for name, dtype in df.dtypes),
            location,
        )
        return self.spark.table(self.qualified(table))

    def sizes(self, specs: Sequence[TableSpec]) -> DataFrame:
        """Return the row and column counts of each stored table."""
        return get_table_sizes({spec.name: self.read(spec) for spec in specs})

    def expose(self, specs: Iterable[TableSpec]) -> None:
        """Register each table as a temporary view under its unqualified name."""
        for spec in specs:
            self.read(spec).createOrReplaceTempView(spec.name)

    def describe(self, spec: TableSpec) -> DataFrame:
        """Return the table's extended catalog metadata."""
        self.declare(spec)
        return self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(spec.name)}")

    def _replace(self, table: str, df: DataFrame, check: Check | None = None) -> str:
        with temporary_folder(self.spark, f"{self.root}/_unfinished") as staging_dir:
            df.write.parquet(f"{staging_dir}/{table}")
            if check:
                check(
                    self.spark.read.schema(df.schema).parquet(f"{staging_dir}/{table}")
                )
            self._switch_if_ready(table)
            move(self.spark, f"{staging_dir}/{table}", f"{self.root}/_ready/{table}")
        return self.location(table)

    def _switch_if_ready(self, table: str) -> None:
        current_path = f"{self.root}/{table}"
        ready_path = f"{self.root}/_ready/{table}"
        if exists(self.spark, ready_path):
            if exists(self.spark, current_path):
                move(
                    self.spark,
                    current_path,
                    f"{self.root}/_replaced/{table}-{uuid.uuid4().hex}",
                )
            move(self.spark, ready_path, current_path)


def get_table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows and columns of each table in a single job, without reading column data."""
    spark = next(iter(tables.values())).sparkSession
    schema = "table_name string, row_count bigint, column_count int"
    column_counts = literal_frame(
        spark, [(name, 0, len(df.columns)) for name, df in tables.items()], schema
    )
    row_markers = [
        df.selectExpr(
            f"{quote_literal(name)} AS table_name",
            "1L AS row_count",
            "0 AS column_count",
        )
        for name, df in tables.items()
    ]
    return (
        union_all([column_counts, *row_markers])
        .groupBy("table_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.max("column_count").alias("column_count"),
        )
    )
