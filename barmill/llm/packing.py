"""Bin packing of tokenised documents into training sequences, splitting only oversized documents.

The packing plan is built from a histogram of piece lengths, whose size is bounded by the sequence
capacity. The plan assigns a slot to the n-th piece of each length, and pieces are joined to their
slots on length and rank.
"""

import os
import zlib
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from barmill.llm.bins import BinGroup, plan_bins
from barmill.llm.frames import materialise, text_bytes
from barmill.llm.texts import Texts, slice_batches
from barmill.llm.tokens import TOKEN_DTYPE, Encoder
from barmill.operators.merge import lookup_join
from barmill.session import ship_to_executors

DEFAULT_TOKENIZER = "word_bpe_49k.json"
_ENCODED_BYTES = 32 << 20
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "ids_crc32": pa.int64(),
        "rank": pa.int64(),
    }
)
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "times",
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    eos_token_id: int = 0,
    groups: int = 64,
) -> DataFrame:
    """Tokenise and pack each ``text``, returning one row per piece with its assigned sequence.

    Each document is encoded as its token IDs followed by ``eos_token_id``. Documents longer than
    ``capacity`` are split into full-length pieces and a remainder. The output columns are
    ``doc_id``, ``piece``, ``start`` (within the document), ``length``, ``ids`` (little-endian
    32-bit), ``ids_crc32``, ``sequence_id`` and ``offset`` (within the sequence, without gaps).
    See ``plan_bins`` for ``groups``. ``tokenizer_file`` is only read on the driver and defaults to
    ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    Null or empty text is encoded as just ``eos_token_id``. Each row is a separate document, even
    with a null or duplicate ID. Pieces of equal length may swap slots between runs. Other columns
    are not read. Empty input returns an empty DataFrame.
    """
    if capacity < 1 or groups < 1:
        raise ValueError("capacity and groups must be at least 1")
    tokenizer_file = tokenizer_file or Path(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    pieces = materialise(
        _split_into_pieces(docs, tokenizer_json, capacity, eos_token_id)
    )
    counts = materialise(pieces.groupBy("length", "task").count())
    histogram = dict(counts.groupBy("length").sum("count").collect())
    slots = docs.sparkSession.createDataFrame(
        _build_slot_table(plan_bins(histogram, capacity, groups))
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - col("count")
    partition_offsets = counts.select("length", "task", rank_offset.alias("earlier"))
    return (
        lookup_join(pieces, partition_offsets, ["length", "task"], spread_by=["rank"])
        .withColumn("rank", col("rank") + col("earlier"))
        .join(broadcast(slots), "length")
        .where("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            *_PIECE_SCHEMA.names[:-1],
            "first_sequence + (rank - first_rank) div times AS sequence_id",
            "first_offset + (rank - first_rank) % times * length AS offset",
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence, with its ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, binary(''), (head, ids) -> concat(head, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _split_into_pieces(
    docs: DataFrame, tokenizer_json: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenise and split documents, assigning each piece a ``rank`` per length and partition."""
    itemsize = TOKEN_DTYPE.itemsize

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_rank = [0] * (capacity + 1)
        for batch, encoded in _encode_batches(batches, tokenizer_json):
            rows = []
            for doc_id, (doc_start, doc_end) in zip(
                batch["doc_id"].to_pylist(), pairwise(encoded.bounds)
            ):
                doc_bytes = encoded.data[
                    doc_start:doc_end
                ].tobytes() + eos_token_id.to_bytes(itemsize, "little")
                for piece, start in enumerate(
                    range(0, len(doc_bytes) // itemsize, capacity)
                ):
                    ids = doc_bytes[start * itemsize : (start + capacity) * itemsize]
                    length = len(ids) // itemsize
                    rows.append(
                        (
                            doc_id,
                            piece,
                            start,
                            length,
                            ids,
                            zlib.crc32(ids),
                            next_rank[length],
                        )
                    )
                    next_rank[length] += 1
            yield pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)

    texts = docs.select(col("doc_id").cast("long"), text_bytes("text"))
    pieces = texts.mapInArrow(
        ship_to_executors(split_documents), from_arrow_schema(_PIECE_SCHEMA)
    )
    return pieces.withColumn("task", spark_partition_id())


def _encode_batches(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield small batch slices with their token IDs.

    Many slices are encoded in one call so that work on repeated words is shared.
    """
    encoder = None
    for batch in slice_batches(batches, _ENCODED_BYTES):
        encoder, chunks = encoder or Encoder(tokenizer_json), list(
            slice_batches([batch])
        )
        yield from zip(chunks, encoder.encode([chunk["text"] for chunk in chunks]))


def _build_slot_table(bin_groups: list[BinGroup]) -> pa.Table:
    """Build the lookup table from piece length and rank range to sequence and offset.

    Like the number of bin groups, the row count is bounded by the sequence capacity.
    """
    rows, next_rank, sequence_id = [], {}, 0
    for group in bin_groups:
        offset = 0
        for length, per_bin in group.contents:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + per_bin * group.count
            rows.append(
                dict(
                    zip(
                        _SLOT_COLUMNS,
                        (
                            length,
                            first_rank,
                            next_rank[length],
                            sequence_id,
                            offset,
                            per_bin,
                        ),
                    )
                )
            )
            offset += length * per_bin
        sequence_id += group.count
    return pa.Table.from_pylist(
        rows, pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64()))
    )
