"""The leading common factor (first principal component) of all tickers' returns.

The standardised return matrix has a row per date and a column per ticker. Only the shorter date
dimension is ever materialised in one place: each task multiplies its tickers by a block of
date-indexed vectors, and the partial products are summed. With few enough dates, the block is the
identity and one pass is exact. Otherwise a narrower block is refined by subspace iteration.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count,
    count_if,
    lit,
    posexplode,
)

from barmill.indicators.series import get_plausible_returns, build_return_vectors
from barmill.operators.vectors import to_panel
from barmill.session import checkpoint, ship_to_executors

# Maximum number of elements in a block (32 MB). Bounds the broadcast and collected data sizes.
BLOCK_CELLS = 4_000_000

_TOLERANCE = 1e-11
_MAX_PASSES = 1_000


def compute_leading_factor(
    prices: DataFrame, min_returns: int = 60, block_cells: int = BLOCK_CELLS
) -> DataFrame:
    """Compute each ticker's factor ``loading`` and the factor's explained variance ratio.

    Loadings have a mean square of 1 and a non-negative sum. Missing returns are treated as 0.
    """
    has_variance = array_min("returns") < array_max("returns")
    vectors = checkpoint(
        build_return_vectors(get_plausible_returns(prices), min_returns).filter(
            has_variance
        )
    )
    daily_counts = (
        vectors.select(posexplode("days").alias("position", "day"))
        .groupBy("day")
        .agg(
            count("*").alias("returns"), count_if(col("position") == 0).alias("tickers")
        )
        .toArrow()
    )
    days = np.sort(daily_counts["day"].to_numpy())
    weights, explained_share = np.zeros(0), None
    if len(days):
        num_tickers, num_returns = (
            pc.sum(daily_counts[name]).as_py() for name in ("tickers", "returns")
        )
        variance, eigenvector = _leading_eigenpair(vectors, days, block_cells)
        # A ticker's n standardised returns have a sum of squares of n - 1.
        weights, explained_share = eigenvector * np.sqrt(
            num_tickers / variance
        ), variance / (num_returns - num_tickers)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, z_scores in _standardise_batches(batches, days):
            counts = pc.list_value_length(batch["returns"])
            columns = {
                "ticker": batch["ticker"],
                "returns": counts,
                "loading": z_scores @ weights,
            }
            yield pa.record_batch(columns)

    loadings = vectors.mapInArrow(
        ship_to_executors(project), "ticker string, returns int, loading double"
    )
    return loadings.withColumn("explained_share", lit(explained_share).cast("double"))


def _leading_eigenpair(
    vectors: DataFrame, days: np.ndarray, block_cells: int
) -> tuple[float, np.ndarray]:
    """Return the largest eigenvalue of the date-by-date Gram matrix and its eigenvector."""
    width = max(block_cells // len(days), 2)
    if width >= len(days):
        block = np.eye(len(days))
    else:
        block = np.linalg.qr(np.random.default_rng(0).normal(size=(len(days), width))).Q
    for _ in range(_MAX_PASSES):
        product, day_sums = _multiply_gram_matrix(vectors, days, block)
        eigenvalues, rotations = np.linalg.eigh(block.T @ product)
        eigenvector = block @ rotations[:, -1]
        residual = product @ rotations[:, -1] / eigenvalues[-1] - eigenvector
        if np.linalg.norm(residual) < _TOLERANCE:
            return float(eigenvalues[-1]), (
                eigenvector if eigenvector @ day_sums >= 0 else -eigenvector
            )
        block = np.linalg.qr(product).Q
    raise ArithmeticError("the leading factor did not converge; raise block_cells")


def _multiply_gram_matrix(
    vectors: DataFrame, days: np.ndarray, block: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the product of the Gram matrix and ``block``, and the sum of z-scores per date.

    Partial products are shuffled by row and summed on the executors, so only the total is collected.
    """
    shape = len(days), block.shape[1] + 1
    broadcast_block = vectors.sparkSession.sparkContext.broadcast(block)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for _, z_scores in _standardise_batches(batches, days):
            total += z_scores.T @ np.column_stack(
                [z_scores @ broadcast_block.value, np.ones(len(z_scores))]
            )
        yield _to_record_batch(total)

    def sum_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _to_record_batch(_sum_rows(batches, shape))

    schema = "row long, cells array<double>"
    partials = vectors.mapInArrow(ship_to_executors(multiply), schema).repartition(
        "row"
    )
    total = _sum_rows(
        partials.mapInArrow(ship_to_executors(sum_partials), schema)
        .toArrow()
        .to_batches(),
        shape,
    )
    broadcast_block.unpersist()
    return total[:, :-1], total[:, -1]


def _standardise_batches(
    batches: Iterable[pa.RecordBatch], days: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield input chunks no larger than a block, each with its standardised returns."""
    chunk_size = max(BLOCK_CELLS // max(len(days), 1), 1)
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            chunk = batch.slice(start, chunk_size)
            returns, is_present = to_panel(chunk, days)
            counts = is_present.sum(axis=1, keepdims=True)
            centred = (
                returns - returns.sum(axis=1, keepdims=True) / counts
            ) * is_present
            yield chunk, centred / np.sqrt(
                (centred**2).sum(axis=1, keepdims=True) / (counts - 1)
            )


def _to_record_batch(matrix: np.ndarray) -> pa.RecordBatch:
    nonzero_rows = np.flatnonzero(matrix.any(axis=1))
    cells = pa.array(list(matrix[nonzero_rows]), pa.list_(pa.float64()))
    return pa.record_batch({"row": nonzero_rows, "cells": cells})


def _sum_rows(batches: Iterable[pa.RecordBatch], shape: tuple[int, int]) -> np.ndarray:
    total = np.zeros(shape)
    for batch in batches:
        cells = pc.list_flatten(batch["cells"]).to_numpy().reshape(-1, shape[1])
        np.add.at(total, batch["row"].to_numpy(), cells)
    return total
