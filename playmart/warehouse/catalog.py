"""File-based warehouse catalog with one subfolder per table. No metastore is required."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from threading import Lock

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from playmart.operators.relational import union_all
from playmart.schema import ALL_TABLES, TableSpec
from playmart.session import create_literal_df
from playmart.warehouse.files import GuardedFileSystem
from playmart.warehouse.scratch import scratch_path
from playmart.warehouse.table import Table

# Temp views are session-scoped, and threads using different warehouses may share a session.
_temp_views_lock = Lock()


class Warehouse:
    """A catalog of the tables under `root`, a path on any storage accessible to all executors."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = GuardedFileSystem(spark, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch folder."""
        return cls(spark, scratch_path(spark))

    def table(self, spec: TableSpec) -> Table:
        """Return a handle to the table, which may not exist yet."""
        return Table(self.spark, self._files, f"{self.root}/{spec.name}", spec)

    def open(self, name: str) -> Table:
        """Open a table by name for reading or compaction, neither of which requires its spec."""
        return self.table(TableSpec(name, fields=()))

    def tables(self, dropped_too: bool = False) -> list[Table]:
        """List existing tables, plus dropped tables if `dropped_too` is set."""
        names = self._files.names(self.root) if self._files.exists(self.root) else []
        return [
            table for table in map(self.open, names) if dropped_too or table.exists()
        ]

    def create_tables(self, specs: Iterable[TableSpec] = ALL_TABLES) -> None:
        """Create the given tables if they do not exist. Existing rows are preserved."""
        for spec in specs:
            self.table(spec).create()

    def drop_tables(self, specs: Iterable[TableSpec] = ALL_TABLES) -> None:
        """Drop the given tables if they exist, along with dependent summaries and job metadata."""
        names = {spec.name for spec in specs}
        for table in self.tables():
            if names & {table.spec.name, *table.about}:
                table.drop()

    def reset_tables(self, specs: Collection[TableSpec] = ALL_TABLES) -> None:
        """Drop and recreate the given tables, clearing their data and job history."""
        self.drop_tables(specs)
        self.create_tables(specs)

    def purge(self, retain_seconds: float = 0) -> list[str]:
        """Delete the files of dropped tables and superseded rows, if this process wrote them.

        Returns the folders left by earlier processes, which only their owner may delete.
        """
        return [
            folder
            for table in self.tables(dropped_too=True)
            for folder in table.purge(retain_seconds)
        ]

    def register_views(self) -> None:
        """Register each table's current snapshot as a temp view for ``spark.sql``.

        Tables in ``ALL_TABLES`` expose only their declared columns.
        """
        declared_cols = {spec.name: spec.columns for spec in ALL_TABLES}
        tables = {table.spec.name: table for table in self.tables(dropped_too=True)}
        for name in {*declared_cols, *tables}:
            if name in tables and tables[name].exists():
                tables[name].read().select(
                    declared_cols.get(name, "*")
                ).createOrReplaceTempView(f"`{name}`")
            else:
                self.spark.catalog.dropTempView(name)

    def sql(self, query: str) -> DataFrame:
        """Run a read-only SQL query on the current table snapshots. Any other statement is rejected."""
        try:
            self.spark._jsparkSession.sessionState().sqlParser().parseQuery(query)
        except ParseException as exc:
            raise ValueError(f"this is not a query: {exc}") from None
        with _temp_views_lock:
            self.register_views()
            return self.spark.sql(query)

    def save(self, name: str, df: DataFrame, **options) -> DataFrame:
        """Create or overwrite the table `name` with `df`, and read it back."""
        table = self.table(TableSpec.like(name, df, **options)).create()
        table.overwrite(df)
        return table.read()

    def inventory(self, specs: Iterable[TableSpec] = ALL_TABLES) -> DataFrame:
        """Return one row per existing table with its row count and column names, computed eagerly."""
        tables = {
            table.spec.name: table.read()
            for table in map(self.table, specs)
            if table.exists()
        }
        counts = [
            df.selectExpr(
                f"'{name}' AS table_name",
                "count(*) AS row_count",
                f"'{','.join(df.columns)}' AS column_names",
            )
            for name, df in tables.items()
        ]
        stats = [row.asDict() for row in union_all(counts).collect()] if counts else []
        return create_literal_df(
            self.spark,
            stats,
            "table_name string, row_count bigint, column_names string",
        )
