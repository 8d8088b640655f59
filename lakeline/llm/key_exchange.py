"""Compare what groups of documents hold through packed arrays of keys instead of a row for each key.

Documents are dealt into groups of some megabytes. A group sends each distinct key once, packed with
its neighbours of the key space into one array for each bucket. A bucket sees the keys of all groups
and answers each group with an array. A key that a third of all documents hold so costs one entry a
group, and no task ever pairs up its holders.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_BYTES = 16 << 20
BUCKET_BYTES = 32 << 20
LEAST = 64  # groups and buckets of a small table, so that every core gets some


def text_bytes(docs: DataFrame) -> int:
    """Bytes of all texts."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def in_groups(docs: DataFrame, total: int, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``doc_id`` and ``text`` with ``part``, the group of the row; equal rows are in one group."""
    groups = max(LEAST, math.ceil(total / group_bytes))
    return docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("part"))


def bucket_bits(total: int) -> int:
    """How many bits of a hash number the buckets for ``total`` bytes of text."""
    return math.ceil(math.log2(max(LEAST, total / BUCKET_BYTES)))


def packed(part: int, bucket: np.ndarray, **values: np.ndarray) -> pa.Table:
    """One row for each bucket: ``part``, ``bucket`` and the bytes of its slice of each array.

    ``bucket`` is sorted, and the arrays follow its order.
    """
    starts = np.flatnonzero(np.diff(bucket, prepend=-1)) if len(bucket) else np.empty(0, dtype=np.int64)
    ends = np.append(starts[1:], len(bucket))
    slices = {name: pa.array([array[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()) for name, array in values.items()}
    return pa.table({"part": pa.array(np.full(len(starts), part), pa.int64()),
                     "bucket": pa.array(bucket[starts].astype(np.int64)), **slices})


def unpacked(column: pa.ChunkedArray, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """The arrays of all rows joined to one, and where each row's array starts and the last one ends."""
    arrays = [np.frombuffer(x, dtype=dtype) for x in column.to_pylist()]
    return np.concatenate([*arrays, np.empty(0, dtype=dtype)]), np.cumsum([0, *map(len, arrays)])


def held_elsewhere(sent: DataFrame, dtype: str) -> DataFrame:
    """Answer each group with those of its keys that also stand at another place.

    ``sent`` holds rows of ``packed`` with ``keys`` (of ``dtype``) and ``places`` (8-bit): 0 for a key that
    only asks, 1 for a key that stands at one place of the group, 2 for more. Returns ``part`` and ``keys``.
    """

    def answer(table: pa.Table) -> pa.Table:
        keys, bounds = unpacked(table.column("keys"), dtype)
        places, _ = unpacked(table.column("places"), "u1")
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
        total = np.add.reduceat(places[order], starts, dtype=np.int64)
        others = np.empty(len(keys), dtype=bool)
        others[order] = np.repeat(total, np.diff(np.append(starts, len(keys)))) > (places[order] == 1)
        found = [keys[a:b][others[a:b]] for a, b in zip(bounds[:-1], bounds[1:])]
        full = [i for i, x in enumerate(found) if len(x)]
        return pa.table({"part": table.column("part").take(pa.array(full, pa.int64())), "keys": pa.array([found[i].tobytes() for i in full], pa.binary())})

    return sent.groupBy("bucket").applyInArrow(answer, "part long, keys binary")
