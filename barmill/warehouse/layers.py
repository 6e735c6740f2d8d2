"""The warehouse's raw, mart and audit layers, stored under a single root path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from barmill.schemas import KEY, METRICS, VALUES
from barmill.session import new_temp_path
from barmill.storage.dataset import Dataset
from barmill.warehouse.specs import MART, RAW
from barmill.warehouse.tables import KeyedTable


class Warehouse:
    """Manages the tables under ``root``, which can be on any file system Spark can write to."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.raw = KeyedTable(spark, self.root, RAW)
        self.mart = KeyedTable(spark, self.root, MART)

    @classmethod
    def open(
        cls, spark: SparkSession, root: str | None = None, raw_from: str | None = None
    ) -> "Warehouse":
        """Open and initialise a warehouse, by default in a new temporary directory.

        If ``raw_from`` is given, an empty raw table is seeded from the Parquet table at that path.
        """
        warehouse = cls(spark, root or new_temp_path(spark, "warehouse"))
        warehouse.initialise()
        if raw_from:
            warehouse.raw.adopt(raw_from)
        return warehouse

    def exists(self) -> bool:
        """Return whether both the raw and mart tables exist."""
        return self.raw.dataset.exists() and self.mart.dataset.exists()

    def initialise(self) -> None:
        """Create both layers and their tables if missing. Existing rows are never modified."""
        self.raw.create()
        self.mart.create()

    def audit(self, name: str) -> Dataset:
        """Return the named log or quarantine dataset in the audit layer."""
        return Dataset(self.spark, f"{self.root}/audit/{name}")

    def bars_with_metrics(self) -> DataFrame:
        """Left join the raw bars to the mart's five metrics, which are null for unmatched rows."""
        return bars_with_metrics(self.raw.read(), self.mart.read())

    def create_views(self) -> None:
        """Offer the current versions to SQL as ``raw.stock_prices`` and ``mart.stock_metrics``.

        The views live in the session's catalog. Call this again after a load to move them on.
        """
        for table in (self.raw, self.mart):
            table.settle(copy_adopted=True)
            _create_view(self.spark, table)

    def describe(self) -> DataFrame:
        """Return the name, data type and non-null count of each stored column in both tables."""
        return _describe(self.raw).unionByName(_describe(self.mart))


def bars_with_metrics(raw: DataFrame, mart: DataFrame, *columns: str) -> DataFrame:
    """Left join the raw key and ``columns`` (default: all six values) to the mart's metrics."""
    bars = raw.selectExpr(*KEY, *(columns or VALUES))
    return bars.join(mart.select(*KEY, *METRICS), list(KEY), "left")


def _create_view(spark: SparkSession, table: KeyedTable) -> None:
    """Register the current folders as external table partitions and atomically repoint the view."""
    spec, path = table.spec, table.dataset.path
    external_table = f"{spec.name}_files"
    folders = table.dataset.folders()
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {spec.layer} LOCATION '{path}/catalog'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {external_table} ({spec.schema.toDDL()}, folder STRING)"
        f" USING parquet PARTITIONED BY (folder) LOCATION '{path}/catalog'"
    )
    for folder in folders:
        partition = f"PARTITION (folder = '{folder}') LOCATION '{folder}'"
        spark.sql(f"ALTER TABLE {external_table} ADD IF NOT EXISTS {partition}")
    is_current = f"folder IN ({', '.join(map(repr, folders))})" if folders else "false"
    query = f"SELECT {', '.join(spec.schema.names)} FROM {external_table} WHERE {is_current}"
    spark.sql(f"CREATE OR REPLACE VIEW {spec.name} AS {query}")


def _describe(table: KeyedTable) -> DataFrame:
    df = table.read()
    column_stats = (
        struct(
            lit(table.spec.name).alias("table_name"),
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count(name).alias("filled_rows"),
        )
        for name, data_type in df.dtypes
    )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
