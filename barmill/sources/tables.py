"""Readers for the input tables, each stored as a Parquet dataset in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from barmill.schemas import INPUT_TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored prices for per-ticker time series jobs, repartitioning if needed."""
    return repartition_if_few_files(
        read_table(spark, data_dir, "stock_prices"), "ticker"
    )


def repartition_if_few_files(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` by ``key`` across all cores if it has fewer input files than cores.

    Spark sizes tasks by compressed bytes, so parsing or windowing a small table would run in only
    one or two tasks. Input with many files already has enough splits and is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if len(df.inputFiles()) >= cores else df.repartition(cores, key)
