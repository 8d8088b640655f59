"""Connected components of a link table that no single machine needs to hold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.llm.groups import smallest_linked
from lakeline.session import checkpoint_root

HELD = 1_000_000  # links that a task contracts at a time


def _contracted(links: DataFrame) -> DataFrame:
    """The same components with fewer links: each task links the ids it sees to the smallest that they reach there."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def stars() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            held.clear()
            ids, place = np.unique(np.concatenate([table.column("u").to_numpy(), table.column("v").to_numpy()]), return_inverse=True)
            lowest = smallest_linked(len(ids), *place.reshape(2, -1))
            other = np.flatnonzero(lowest != np.arange(len(ids)))
            return pa.RecordBatch.from_pydict({"u": ids[other], "v": ids[lowest[other]]})

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= HELD:
                yield stars()
        if held:
            yield stars()

    return links.mapInArrow(work, "u long, v long").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For every id in ``links`` (``a``, ``b``, whole numbers in any order and repeated), the smallest id that it reaches.

    Returns ``node`` and ``component``. Alternates two steps until nothing changes: each id links
    its larger neighbours, then its smaller ones, to the smallest id among its neighbours and
    itself. Links then form stars around the smallest id of each component, after a number of
    rounds that grows with the logarithm of the longest path. Tasks contract their links before each
    shuffle, so a hot id brings few links from each. Every round is written to the
    session's checkpoint folder, so a lost executor costs one round. Links with a null are ignored.
    """
    checkpoint_root(links.sparkSession)
    links = links.filter("a is not null and b is not null and a <> b")
    links = _contracted(links.select(F.col("a").cast("long").alias("u"), F.col("b").cast("long").alias("v"))).checkpoint()
    before = None
    while before != (now := links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()):
        before = now
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
        large = both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select(F.explode(F.array(
            F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("x"))
        links = _contracted(small.select("x.*").filter("u > v")).checkpoint()
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
