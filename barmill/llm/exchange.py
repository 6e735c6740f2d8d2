"""Find the fingerprints that occur more than once in a corpus.

There may be one fingerprint per word, far too many to shuffle as individual rows. They are instead
packed into compressed blocks (``parcels``) at about seven bytes per fingerprint, hash-partitioned
into buckets and counted. Only duplicates are shuffled back. Larger inputs use more buckets rather
than larger ones.

With very many buckets, each sender would produce tiny blocks. The buckets are then arranged in a
square grid with ``line`` buckets per line, and the shuffle runs in two stages: each relay partition
collects the records that one group of senders has for one grid line. This limits each stage's
fan-out to the square root of the bucket count and keeps blocks reasonably large.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, flatten

from barmill.llm.arrays import mix64, segment_ids, lookup_sorted, run_offsets
from barmill.llm.frames import group_by_partition_id
from barmill.llm.texts import to_list_array, slice_batches
from barmill.session import ship_to_executors, task_count

SATURATED_COUNT = 255
BUCKET_RECORDS = 1 << 20
MAX_DIRECT_BUCKETS = 1 << 13
_MAX_PER_SENDER = 32
_BLOCK_SCHEMA = "address long, size long, records binary"
_INDEXED, _SALTED = 1, 2
_RECORD_DTYPE = np.dtype(
    [("tag", "<u8"), ("row", "<i8"), ("position", "<u4"), ("mark", "u1")]
)


class Prints(NamedTuple):
    """Fingerprints with the row and position of each occurrence.

    ``hashes`` determine the bucket, and ``tags`` distinguish fingerprints within it. A fingerprint
    is only reported if at least one of its occurrences is ``indexed``. Occurrences with a negative
    row id are counted but not reported.
    """

    rows: np.ndarray
    positions: np.ndarray
    hashes: np.ndarray
    tags: np.ndarray
    indexed: np.ndarray

    @classmethod
    def of(cls, rows, positions, hashes, tags=None, indexed=None) -> "Prints":
        """Build fingerprints, by default all indexed with 32-bit tags (1 in 4,000 false positives)."""
        hashes = mix64(hashes)
        tags = hashes & 0xFFFFFFFF if tags is None else tags
        indexed = np.ones(len(rows), bool) if indexed is None else indexed
        return cls(rows, positions.astype(np.uint32), hashes, tags, indexed)


class Hits(NamedTuple):
    """An unpacked ``hits`` column: the row index, position and count of each hit."""

    texts: np.ndarray
    positions: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Hits":
        """Unpack a ``hits`` column, treating null lists as empty."""
        packed = column.flatten().to_numpy()
        sizes = pc.list_value_length(column).fill_null(0).to_numpy()
        return cls(np.repeat(np.arange(len(column)), sizes), packed >> 8, packed & 0xFF)


def find_shared_positions(
    rows: DataFrame,
    fingerprints: Callable[[pa.RecordBatch], Iterable[Prints]],
    expected_count: int,
) -> DataFrame:
    """Return ``row`` and ``hits``: the positions and counts of each row's duplicate fingerprints.

    ``fingerprints`` is called on slices of ``rows`` and should yield about ``expected_count``
    fingerprints in total. There are no false negatives, and all occurrences of a fingerprint get the
    same count. ``SATURATED_COUNT`` represents any large count. To prevent bucket skew, a sender that
    sees a fingerprint often marks it as saturated locally, sends one occurrence to its bucket and
    salts the rest.
    """
    num_senders = max(1, math.ceil(expected_count / BUCKET_RECORDS))
    buckets = max(num_senders, task_count(rows.sparkSession))
    max_per_sender = max(1, min(_MAX_PER_SENDER, BUCKET_RECORDS // num_senders))
    grid_width = 1 if buckets <= MAX_DIRECT_BUCKETS else math.ceil(math.sqrt(buckets))
    buckets = max(buckets, grid_width**2)
    partition_fn = partial(
        ship_to_executors(_partition_fingerprints),
        fingerprints=fingerprints,
        buckets=buckets,
        line=grid_width,
        most=max_per_sender,
    )
    blocks = rows.mapInArrow(partition_fn, f"{_BLOCK_SCHEMA}, sender long")
    if grid_width > 1:
        relays = group_by_partition_id(blocks, "address", buckets)
        blocks = relays.applyInArrow(
            lambda table: _route_to_buckets(table, grid_width), blocks.schema
        )
    hit_blocks = group_by_partition_id(blocks, "address", buckets).applyInArrow(
        _find_bucket_duplicates, _BLOCK_SCHEMA
    )
    if grid_width > 1:
        relays = group_by_partition_id(hit_blocks, "address", buckets)
        hit_blocks = relays.applyInArrow(
            lambda table: _route_hits_by_row(table, grid_width), _BLOCK_SCHEMA
        )
    return (
        hit_blocks.groupBy("address")
        .applyInArrow(_group_hits_by_row, "row long, hits array<long>")
        .groupBy("row")
        .agg(flatten(collect_list("hits")).alias("hits"))
    )


def _partition_fingerprints(
    batches, fingerprints, buckets: int, line: int, most: int
) -> Iterator[pa.RecordBatch]:
    for prints in _batch_fingerprints(
        prints for batch in slice_batches(batches) for prints in fingerprints(batch)
    ):
        records = np.empty(len(prints.rows), _RECORD_DTYPE)
        records["tag"], records["row"] = prints.tags, prints.rows
        records["position"], records["mark"] = prints.positions, prints.indexed
        partition_ids = ((prints.hashes >> 32) % buckets).astype(
            np.min_scalar_type(buckets)
        )

        sorted_hashes = np.sort(prints.hashes)
        hot_hashes = np.unique(
            sorted_hashes[most:][sorted_hashes[most:] == sorted_hashes[:-most]]
        )
        hot_indices = np.flatnonzero(lookup_sorted(hot_hashes, prints.hashes) >= 0)
        records["mark"][hot_indices] |= _SALTED
        indices_to_salt = np.delete(
            hot_indices, np.unique(prints.hashes[hot_indices], return_index=True)[1]
        )
        sender_id = int(mix64(prints.rows[:1])[0] >> 2) + int(prints.positions[0])
        partition_ids[indices_to_salt] = mix64(indices_to_salt + sender_id) % buckets

        if line > 1:
            # The tag's upper 32 bits tell the relay which bucket in its grid line to route to.
            bucket_offsets = partition_ids % line
            records["tag"] ^= bucket_offsets.astype(np.uint64) << 32
            partition_ids = partition_ids - bucket_offsets + sender_id % line
        yield _with_sender(
            _sort_and_serialise_blocks(records, partition_ids), sender_id
        )


def _route_to_buckets(parcels: pa.Table, line: int) -> pa.Table:
    """Repartition a relay's records across the buckets in its grid line."""
    records = _deserialise_blocks(parcels)
    relay_id = parcels["address"][0].as_py()
    partition_ids = relay_id - relay_id % line + (records["tag"] >> 32) % line
    return pa.table(
        _with_sender(_sort_and_serialise_blocks(records, partition_ids), relay_id)
    )


def _route_hits_by_row(parcels: pa.Table, line: int) -> pa.Table:
    """Repartition a relay's hits by row, co-locating hits from all relays of its sender group."""
    records = _deserialise_blocks(parcels)
    sender_group = parcels["address"][0].as_py() % line
    return pa.table(
        _sort_and_serialise_blocks(
            records, sender_group * line + mix64(records["row"]) % line
        )
    )


def _batch_fingerprints(stream: Iterable[Prints]) -> Iterator[Prints]:
    """Combine fingerprints into batches of about ``BUCKET_RECORDS`` records."""
    buffer, size = [], 0
    for prints in stream:
        buffer.append(prints)
        size += len(prints.rows)
        if size >= BUCKET_RECORDS:
            batch = Prints(*map(np.concatenate, zip(*buffer)))
            buffer = []
            size = 0
            yield batch
    if size:
        yield Prints(*map(np.concatenate, zip(*buffer)))


def _find_bucket_duplicates(parcels: pa.Table) -> pa.Table:
    """Count a bucket's fingerprints and route the duplicates back to their senders."""
    records = _deserialise_blocks(parcels)
    order = np.argsort(records["tag"])
    offsets = run_offsets(records["tag"][order])
    flags = np.bitwise_or.reduceat(records["mark"][order], offsets[:-1])
    counts = np.where(
        flags & _INDEXED, np.minimum(np.diff(offsets), SATURATED_COUNT), 0
    ).astype(np.uint8)
    counts[flags & _SALTED > 0] = SATURATED_COUNT
    records["mark"][order], records["tag"] = counts[segment_ids(offsets)], 0
    duplicate_indices = np.flatnonzero((records["mark"] > 1) & (records["row"] >= 0))
    sender_ids = np.repeat(parcels["sender"].to_numpy(), parcels["size"].to_numpy())
    return pa.table(
        _serialise_blocks(
            records.take(duplicate_indices), sender_ids[duplicate_indices]
        )
    )


def _group_hits_by_row(parcels: pa.Table) -> pa.Table:
    records = _deserialise_blocks(parcels)
    records = records.take(np.lexsort((records["position"], records["row"])))
    offsets = run_offsets(records["row"])
    hits = records["position"].astype(np.int64) << 8 | records["mark"]
    return pa.table(
        {"row": records["row"][offsets[:-1]], "hits": to_list_array(offsets, hits)}
    )


def _with_sender(parcels: pa.RecordBatch, sender_id: int) -> pa.RecordBatch:
    return parcels.append_column("sender", pa.array(np.full(len(parcels), sender_id)))


def _sort_and_serialise_blocks(
    records: np.ndarray, partition_ids: np.ndarray
) -> pa.RecordBatch:
    order = np.argsort(partition_ids, kind="stable")
    return _serialise_blocks(records.take(order), partition_ids[order])


def _serialise_blocks(records: np.ndarray, partition_ids: np.ndarray) -> pa.RecordBatch:
    """Serialise one block per run of equal partition ids, transposing bytes to compress better."""
    offsets = run_offsets(partition_ids)
    codec = pa.Codec("zstd", 1)
    byte_matrix = records.view(np.uint8).reshape(-1, _RECORD_DTYPE.itemsize)
    compressed = [
        codec.compress(byte_matrix[start:end].T.tobytes(), asbytes=True)
        for start, end in pairwise(offsets)
    ]
    return pa.record_batch(
        {
            "address": partition_ids[offsets[:-1]].astype(np.int64),
            "size": np.diff(offsets),
            "records": pa.array(compressed, pa.binary()),
        }
    )


def _deserialise_blocks(parcels: pa.Table) -> np.ndarray:
    sizes = parcels["size"].to_pylist()
    codec = pa.Codec("zstd")
    byte_matrix = np.empty((sum(sizes), _RECORD_DTYPE.itemsize), np.uint8)
    offset = 0
    for compressed, size in zip(parcels["records"], sizes):
        decompressed = codec.decompress(
            compressed.as_buffer(), size * _RECORD_DTYPE.itemsize, asbytes=True
        )
        byte_matrix[offset : offset + size] = (
            np.frombuffer(decompressed, np.uint8).reshape(-1, size).T
        )
        offset += size
    return byte_matrix.view(_RECORD_DTYPE).ravel()
