"""Partition a corpus into bounded-size shards and shuffle NumPy records between their tasks.

Some operators emit a record for every word, or every few bytes. As individual rows, these would be
many times the size of the text. Instead, all records from one task to another go through Spark's
shuffle as a single compressed row, called a *packet*.

Shard assignment depends only on a document's values, and a packet's records only on its shard, so
a retried task sends the same records to the same targets.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length, pmod, xxhash64

from kerbside.llm.arrays import texts_to_buffers, run_starts
from kerbside.llm.expressions import null_to_empty

# A task needs about 30 times this much memory. Larger shards produce fewer, larger packets.
SHARD_BYTES = 8 * 1024**2
# Per-document overhead added to the text size, so that shards of empty texts are also bounded.
ROW_BYTES = 32
# Maximum number of shards a task writes to directly. Above this, packets would be too small.
FAN_OUT = 8192

# Packets marked `held` belong to a later step and are passed through unchanged.
PACKETS_SCHEMA = "source int, target int, packet binary, held boolean"

_COUNT_REQUEST_DTYPE = np.dtype([("key", "u8"), ("count", "u4"), ("shard", "i4")])
_COUNT_RESPONSE_DTYPE = np.dtype([("total", "i8"), ("shard", "i4")])


class Shard(NamedTuple):
    """Documents sorted by ID. `data[offsets[i]:offsets[i + 1]]` is the UTF-8 text of document i."""

    number: int
    ids: pa.Array
    data: np.ndarray
    offsets: np.ndarray


class ShuffleChannel:
    """Routes records of one dtype by their `key` field, or by `shard` if there is no `key`.

    With more than `FAN_OUT` shards, records are routed through relays. Each task then writes only
    about sqrt(n_shards) packets, which keeps packets large at the cost of an extra shuffle.
    """

    def __init__(self, dtype: np.dtype, n_shards: int) -> None:
        self._layout, self._n_shards = dtype, n_shards
        self._per_relay = 1 if n_shards <= FAN_OUT else math.isqrt(n_shards) + 1

    def pack(self, source: int, batch: np.ndarray, held: bool = False) -> pa.Table:
        """Serialize a task's records into `PACKETS_SCHEMA` rows, preserving order per target."""
        return _pack(source, self._targets(batch) // self._per_relay, batch, held)

    def route(self, packets: DataFrame) -> GroupedData:
        """Shuffle the packets from all tasks and group them by final target."""

        def relay(key, incoming):
            to_forward = incoming.filter(pc.invert(incoming["held"])).sort_by("source")
            batch = unpack(to_forward, self._layout)
            forwarded = _pack(key[0].as_py(), self._targets(batch), batch, held=False)
            held = incoming.filter(incoming["held"]).select(forwarded.column_names)
            return pa.concat_tables([forwarded, held])

        if self._per_relay > 1:
            with_relay = packets.withColumn(
                "relay", expr(f"source DIV {self._per_relay}")
            )
            packets = with_relay.groupBy("relay", "target").applyInArrow(
                relay, PACKETS_SCHEMA
            )
        return _group_round_robin(packets, "target", self._n_shards)

    def _targets(self, batch: np.ndarray) -> np.ndarray:
        """Return each record's target shard. Keys are range-partitioned, preserving their order."""
        if "key" not in self._layout.names:
            return batch["shard"]
        shift = np.uint64(32)
        return ((batch["key"] >> shift) * np.uint64(self._n_shards) >> shift).astype(
            np.int32
        )


class ShardedCorpus:
    """Documents partitioned into `n_shards` shards. All steps of a query reuse one text shuffle."""

    def __init__(
        self, docs: DataFrame, id_column: str, text_column: str, shard_bytes: int
    ) -> None:
        self._rows = docs.select(
            col(id_column).cast("long").alias("doc_id"),
            null_to_empty(text_column).cast("binary").alias("text"),
        )
        total_size = F.sum(octet_length("text") + ROW_BYTES)
        self.n_docs, n_bytes = self._rows.agg(F.count("*"), total_size).first()
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        self.n_shards = max(math.ceil((n_bytes or 0) / shard_bytes), parallelism)

    def count_keys(
        self, count_fn: Callable[[Shard], tuple[np.ndarray, np.ndarray]]
    ) -> GroupedData:
        """Sum counts per key across the corpus and route the totals back to the requesting shards.

        `count_fn` returns a shard's distinct 64-bit hashes in ascending order, and their counts.
        Each shard sends a key only once, however frequent it is. Use `unpack_totals` to read the
        response.
        """
        request_channel = ShuffleChannel(_COUNT_REQUEST_DTYPE, self.n_shards)
        response_channel = ShuffleChannel(_COUNT_RESPONSE_DTYPE, self.n_shards)

        def build_requests(key, rows):
            shard = _read_shard(key, rows)
            keys, counts = count_fn(shard)
            requests = records(
                _COUNT_REQUEST_DTYPE, key=keys, count=counts, shard=shard.number
            )
            return request_channel.pack(shard.number, requests)

        def build_responses(key, packets):
            requests = unpack(packets, _COUNT_REQUEST_DTYPE)
            group_ids = np.unique(requests["key"], return_inverse=True)[1]
            totals = np.bincount(group_ids, requests["count"])[group_ids]
            responses = records(
                _COUNT_RESPONSE_DTYPE, total=totals, shard=requests["shard"]
            )
            return response_channel.pack(key[0].as_py(), responses)

        routed = request_channel.route(
            self._shards().applyInArrow(build_requests, PACKETS_SCHEMA)
        )
        return response_channel.route(
            routed.applyInArrow(build_responses, PACKETS_SCHEMA)
        )

    def deliver(
        self,
        packets: GroupedData,
        process_fn: Callable[[Shard, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each shard with the packets routed to it and apply `process_fn`."""

        def process_shard(key, rows, incoming):
            return process_fn(_read_shard(key, rows), incoming)

        return self._shards().cogroup(packets).applyInArrow(process_shard, schema)

    def _shards(self) -> GroupedData:
        shard = pmod(xxhash64("doc_id", "text"), lit(self.n_shards)).cast("int")
        sharded_df = self._rows.toDF("doc_id", "text").withColumn("shard", shard)
        return _group_round_robin(sharded_df, "shard", self.n_shards)


def records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from its fields, the first of which must be an array."""
    result = np.empty(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        result[name] = values
    return result


def unpack(packets: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Decompress and deserialize packets into one structured array, preserving packet order."""
    decompressor = zstandard.ZstdDecompressor()
    payloads = (
        decompressor.decompress(packet) for packet in packets["packet"].to_pylist()
    )
    rows = [_from_bytes(payload, dtype) for payload in payloads]
    return (
        np.concatenate([np.empty((0, dtype.itemsize), np.uint8), *rows])
        .view(dtype)
        .ravel()
    )


def unpack_totals(packets: pa.Table) -> np.ndarray:
    """Decode one shard's `count_keys` response into a total per key, in key order."""
    return unpack(packets.sort_by("source"), _COUNT_RESPONSE_DTYPE)["total"]


def _group_round_robin(df: DataFrame, column: str, n_groups: int) -> GroupedData:
    """Group by zero-based ID, assigning groups to partitions round-robin to avoid hash skew."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(min(n_groups, n_partitions), column).groupBy(column)


def _read_shard(key: tuple[pa.Scalar], rows: pa.Table) -> Shard:
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return Shard(
        key[0].as_py(), rows["doc_id"].combine_chunks(), *texts_to_buffers(rows["text"])
    )


def _pack(source: int, targets: np.ndarray, batch: np.ndarray, held: bool) -> pa.Table:
    order = np.argsort(targets, kind="stable")
    starts = run_starts(targets[order])
    compressor = zstandard.ZstdCompressor(level=1)
    groups = (batch.take(indices) for indices in np.split(order, starts)[1:])
    packets = [compressor.compress(_to_bytes(group)) for group in groups]
    return pa.table(
        {
            "source": pa.array([source] * len(packets), pa.int32()),
            "target": pa.array(targets[order[starts]], pa.int32()),
            "packet": pa.array(packets, pa.binary()),
            "held": pa.array([held] * len(packets), pa.bool_()),
        }
    )


def _to_bytes(batch: np.ndarray) -> bytes:
    """Serialize records column-wise, byte-shuffling numbers to group their constant high bytes."""
    parts = []
    for name in batch.dtype.names:
        field = np.ascontiguousarray(batch[name])
        parts.append(
            field if field.ndim > 1 else field.view(np.uint8).reshape(len(batch), -1).T
        )
    return b"".join(part.tobytes() for part in parts)


def _from_bytes(payload: bytes, dtype: np.dtype) -> np.ndarray:
    """Deserialize the output of `_to_bytes` into one row of bytes per record."""
    data = np.frombuffer(payload, np.uint8)
    count = len(payload) // dtype.itemsize
    rows = np.empty((count, dtype.itemsize), np.uint8)
    for field_dtype, start in dtype.fields.values():
        end = start + field_dtype.itemsize
        field = data[count * start : count * end]
        rows[:, start:end] = field.reshape(
            count, -1, order="C" if field_dtype.ndim else "F"
        )
    return rows
