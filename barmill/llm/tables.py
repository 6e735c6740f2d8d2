"""Corpus tables, each stored as a Parquet dataset under a data directory."""

from pyspark.sql import DataFrame, SparkSession

from barmill.sources.tables import table_path

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its stored schema; ID types may be narrower, vector types wider."""
    if name not in CORPUS_TABLES:
        raise KeyError(f"{name!r} is not one of {sorted(CORPUS_TABLES)}")
    return spark.read.parquet(table_path(data_dir, name))
