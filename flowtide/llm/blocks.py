"""Corpus-wide counts of items too numerous to store as one row each, such as word shingles.

Documents are partitioned into blocks of bounded size. Each task pre-aggregates the item counts of
a block and shuffles them as *packets*: rows that hold all of its records for one destination
address. An item costs one record per block regardless of its frequency, which avoids skew.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from flowtide.llm.arrays import lengths_to_offsets, is_run_start
from flowtide.runtime import get_parallelism

BLOCK_BYTES = 8 << 20
PACKET_SCHEMA = "address int, width bigint, n_records bigint, payload binary"

# Above this number of blocks, packets are routed through relays.
MAX_DIRECT_ADDRESSES = 8192

_MIN_BLOCK_BYTES = 1 << 17
_BYTES_PER_ROW = 64
_MAX_TASK_WAVES = 4
_KEY_COUNT_DTYPE = np.dtype([("key", "u8"), ("count", "u4"), ("block", "u4")])


@dataclass(frozen=True)
class Post:
    """Shuffles NumPy records between integer addresses in ``range(n_addresses)``.

    With millions of addresses, direct routing would degrade to one record per packet. Above
    `MAX_DIRECT_ADDRESSES`, each source therefore writes to sqrt(n) relays, and each relay repacks
    the records of sqrt(n) sources for sqrt(n) destinations. This costs one extra shuffle and
    delivers the same records.
    """

    n_addresses: int
    n_relays: int
    n_tasks: int

    @classmethod
    def between(cls, n_addresses: int, max_tasks: int) -> "Post":
        """Choose direct or relayed routing based on the number of addresses."""
        n_relays = 0 if n_addresses <= MAX_DIRECT_ADDRESSES else ceil(sqrt(n_addresses))
        return cls(n_addresses, n_relays, min(n_addresses, max_tasks))

    def pack(self, records: np.ndarray, addresses: np.ndarray, source: int) -> pa.Table:
        """Encode records as packets routed to their destination addresses."""
        rows = records.view(np.uint8).reshape(-1, records.itemsize)
        addresses = addresses.astype(np.int64)
        if not self.n_relays:
            return _encode_packets(rows, addresses)
        addressed_rows = np.hstack([rows, addresses.view(np.uint8).reshape(-1, 8)])
        return _encode_packets(
            addressed_rows, source - source % self.n_relays + addresses % self.n_relays
        )

    def deliver(self, packets: DataFrame) -> GroupedData:
        """Shuffle packets, through relays if needed, and group them by destination address."""
        if self.n_relays:
            packets = self.gather(packets, "address", "width").applyInArrow(
                _relay_packets, PACKET_SCHEMA
            )
        return self.gather(packets, "address")

    def gather(self, df: DataFrame, address_col: str, *extra_cols: str) -> GroupedData:
        """Group by address, assigning addresses to tasks round-robin; hashing would be uneven."""
        return df.repartitionById(self.n_tasks, address_col).groupBy(
            address_col, *extra_cols
        )

    def answer(
        self, packets: DataFrame, handler: Callable[[pa.Table, int], pa.Table]
    ) -> DataFrame:
        """Call ``handler(packets, address)`` for each address and return the packets it emits."""
        return self.deliver(packets).applyInArrow(
            lambda key, received: handler(received, key[0].as_py()), PACKET_SCHEMA
        )


def unpack_records(packets: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Decode the records of one dtype. Dtypes shuffled together must differ in item size."""
    return _decode_packets(packets, dtype.itemsize).reshape(-1).view(dtype)


def build_records(
    dtype: np.dtype, first_field: np.ndarray, *other_fields: np.ndarray | int
) -> np.ndarray:
    """Build a structured array from field values given in dtype order."""
    records = np.empty(len(first_field), dtype)
    for name, values in zip(dtype.names, (first_field, *other_fields), strict=True):
        records[name] = values
    return records


class Frequencies:
    """Lookup table of corpus-wide counts for the items of one block.

    Items are keyed by truncated hashes, so collisions inflate about one count in several thousand.
    Counts are never underestimated, and every block sees the same count for a given item.
    """

    def __init__(self, packets: pa.Table, n_blocks: int) -> None:
        key_counts = unpack_records(packets, _KEY_COUNT_DTYPE)
        order = np.argsort(key_counts["key"])
        sentinel_key = np.uint64(n_blocks << 32)
        self._keys = np.append(key_counts["key"][order], sentinel_key)
        self._counts = np.append(key_counts["count"][order], np.uint32(1))
        self._n_blocks = n_blocks
        # Keys are uniformly distributed, so a scan from the start of a bucket takes a step or two.
        self._range = sentinel_key // len(self._keys) + 1
        self._firsts = lengths_to_offsets(
            np.bincount((self._keys // self._range).view(np.int64))
        )

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the count of each item."""
        keys = _truncate_hashes(hashes, self._n_blocks)
        positions = self._firsts[(keys // self._range).view(np.int64)]
        pending = np.flatnonzero(self._keys[positions] < keys)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._keys[positions[pending]] < keys[pending]]
        return np.where(self._keys[positions] == keys, self._counts[positions], 1)


@dataclass(frozen=True)
class TextBlocks:
    """Documents partitioned evenly into blocks. All passes of a plan reuse one text shuffle."""

    blocks: GroupedData
    post: Post

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> "TextBlocks":
        """Measure the texts and partition them into blocks averaging at most ``block_bytes``."""
        texts = docs.select(col("doc_id").cast("bigint"), "text")
        row_bytes = (
            coalesce(octet_length("text"), lit(0)).cast("bigint") + _BYTES_PER_ROW
        )
        n_bytes = texts.agg(F.sum(row_bytes)).first()[0] or 1
        n_tasks = get_parallelism(docs.sparkSession)
        n_blocks = max(
            ceil(n_bytes / block_bytes), min(n_tasks, n_bytes // _MIN_BLOCK_BYTES)
        )
        block_id = pmod(xxhash64("doc_id", "text"), lit(n_blocks)).cast("int")
        router = Post.between(n_blocks, _MAX_TASK_WAVES * n_tasks)
        return cls(router.gather(texts.withColumn("block", block_id), "block"), router)

    def map_with(
        self,
        packets: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block's documents and the packets addressed to that block."""
        cogrouped = self.blocks.cogroup(self.post.deliver(packets))
        return cogrouped.applyInArrow(
            lambda docs, received: func(docs, received), schema
        )

    def map_with_frequencies(
        self,
        extract_items: Callable[[pa.Table], np.ndarray],
        func: Callable[[pa.Table, Frequencies], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count 64-bit items corpus-wide, then apply ``func`` to each block and its counts."""
        router = self.post
        n_blocks = self.post.n_addresses

        def count_block_items(docs: pa.Table) -> pa.Table:
            block_id = docs["block"][0].as_py()
            keys, counts = np.unique(
                _truncate_hashes(extract_items(docs), n_blocks), return_counts=True
            )
            return router.pack(
                build_records(_KEY_COUNT_DTYPE, keys, counts, block_id),
                keys >> 32,
                block_id,
            )

        def merge_counts(packets: pa.Table, address: int) -> pa.Table:
            repeated = _sum_repeated_keys(unpack_records(packets, _KEY_COUNT_DTYPE))
            return router.pack(repeated, repeated["block"], address)

        totals = router.answer(
            self.blocks.applyInArrow(count_block_items, PACKET_SCHEMA), merge_counts
        )
        return self.map_with(
            totals,
            lambda docs, packets: func(docs, Frequencies(packets, n_blocks)),
            schema,
        )


def _truncate_hashes(hashes: np.ndarray, n_addresses: int) -> np.ndarray:
    """Prefix each hash's low 32 bits with its address, so the key space grows with the corpus."""
    return ((hashes >> 32) * np.uint64(n_addresses) >> 32 << 32) | (hashes & 0xFFFFFFFF)


def _sum_repeated_keys(key_counts: np.ndarray) -> np.ndarray:
    """Replace each per-block count with its key's total, keeping only totals above one."""
    key_counts = key_counts.take(np.argsort(key_counts["key"]))
    starts = np.flatnonzero(is_run_start(key_counts["key"]))
    totals = np.add.reduceat(key_counts["count"], starts, dtype=np.uint64).clip(
        max=0xFFFFFFFF
    )
    key_counts["count"] = np.repeat(totals, np.diff(starts, append=len(key_counts)))
    return key_counts[key_counts["count"] > 1]


def _encode_packets(rows: np.ndarray, addresses: np.ndarray) -> pa.Table:
    """Build one packet per address. Bytes are stored column-major for better compression."""
    order = np.argsort(addresses, kind="stable")
    rows, addresses = rows.take(order, axis=0), addresses[order]
    offsets = np.append(np.flatnonzero(is_run_start(addresses)), len(rows))
    codec = pa.Codec("zstd")
    payloads = [
        codec.compress(rows[start:end].T.ravel(), asbytes=True)
        for start, end in pairwise(offsets)
    ]
    return pa.table(
        {
            "address": addresses[offsets[:-1]].astype(np.int32),
            "width": np.full(len(payloads), rows.shape[1]),
            "n_records": np.diff(offsets),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def _decode_packets(packets: pa.Table, width: int) -> np.ndarray:
    packets = packets.filter(pc.equal(packets["width"], width))
    counts = packets["n_records"].to_pylist()
    rows = np.empty((sum(counts), width), np.uint8)
    codec, offset = pa.Codec("zstd"), 0
    for count, payload in zip(counts, packets["payload"], strict=True):
        columns = codec.decompress(payload.as_buffer(), count * width, asbytes=True)
        rows[offset : offset + count] = (
            np.frombuffer(columns, np.uint8).reshape(width, count).T
        )
        offset += count
    return rows


def _relay_packets(packets: pa.Table) -> pa.Table:
    addressed_rows = _decode_packets(packets, packets["width"][0].as_py())
    return _encode_packets(
        addressed_rows[:, :-8], addressed_rows[:, -8:].copy().view(np.int64).ravel()
    )
