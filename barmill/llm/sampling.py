"""Fold assignment and size-limited sampling for training classifiers."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, length, octet_length, xxhash64

from barmill.llm.frames import staging, text_bytes
from barmill.operators.merge import lookup_join


def in_fold(num_folds: int, fold: int) -> Column:
    """Test fold membership using the CRC-32 of ``doc_id`` as a string; false for a null ID."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def balanced_sample(examples: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Sample distinct, untruncated ``text`` and ``label`` pairs within the row and byte limits.

    Labels are balanced as far as their row counts allow. Texts are sampled by hash, so the result
    is independent of row order and duplicates count once. Selection uses only hashes and sizes, so
    only the sampled texts are collected to the driver.
    """
    rows = examples.filter(col("label").isNotNull() & (octet_length("text") > 0))
    rows = rows.select(
        xxhash64("text", "label").alias("draw"), "label", text_bytes("text")
    )
    with staging(examples.sparkSession) as stage:
        sizes = stage(
            rows.select("draw", "label", length("text").alias("size")).distinct()
        )
        with_counts = lookup_join(
            sizes, sizes.groupBy("label").count(), ["label"], spread_by=["draw"]
        )
        # Estimate each text's rank within its label so most rows can be pruned before sorting.
        approx_rank = (col("draw") / 2.0**64 + 0.5) * col("count")
        ranked = with_counts.filter(approx_rank <= 2 * max_rows).orderBy(
            approx_rank, "draw"
        )
        candidates = ranked.select("draw", "size").limit(max_rows).collect()
    selected_hashes = []
    for row_hash, size in candidates:
        if size <= max_bytes:
            selected_hashes.append(f"{row_hash}L")
            max_bytes -= size
    sample = rows.filter(f"draw IN ({', '.join(selected_hashes) or 'NULL'})").distinct()
    return sample.toArrow().sort_by("draw").drop_columns("draw")
