"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Candidates come from pigeonring filtering. With at most ``k`` differing bits, cut a fingerprint into
a ring of ``k + 1`` segments: from some segment on, every chain of ``l`` consecutive segments differs
in at most ``l - 1`` bits (its proportional share, rounded down). So the first segment of that chain is
equal, and one half of the second is equal too; both together are the join key. The longer chains
prune the pairs of a key, and the chain around the whole ring is the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeline.llm.components import connected_components
from lakeline.llm.groups import free_name, smallest_linked, whole_groups
from lakeline.llm.pieces import text_batches

SEED = 42
HASHES = 1 << 17
BLOCK = 2_000


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of the text's word shingles: a bit is set if over half of their hashes have it."""
    words = text.encode().lower().split()  # on bytes, both know ASCII letters and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    starts = list(accumulate(map(len, words), lambda at, n: at + n + 1, initial=0))
    size = min(shingle_words, len(words))
    shingles = (joined[a:b - 1] for a, b in zip(starts, starts[size:]))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8", count=len(words) - size + 1)
    ones = sum(np.unpackbits(hashes[i:i + HASHES].view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
               for i in range(0, len(hashes), HASHES))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint's bits as a long) of every row of ``docs``."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, texts in text_batches(whole):
                found = np.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], dtype=np.uint64)
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "print": found.view(np.int64)})

    schema = T.StructType([docs.schema["doc_id"], T.StructField("print", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(work, schema)


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of each segment of the ring."""
    count = max_bits + 1
    edges = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _keys(max_bits: int) -> Column:
    """The join keys of column ``print``: a segment with either half of the next, and the segment's place."""
    def bits(first: int, width: int) -> Column:
        return F.shiftrightunsigned("print", first).bitwiseAND(F.lit((1 << width) - 1))

    ring, keys = _segments(max_bits), []
    for i, (first, width) in enumerate(ring):
        after, whole = ring[(i + 1) % len(ring)]
        for half, (at, part) in enumerate(((after, whole // 2), (after + whole // 2, whole - whole // 2))):
            keys.append(F.struct(F.lit(i).alias("start"), F.xxhash64(F.lit(2 * i + half), bits(first, width), bits(at, part)).alias("key")))
    return F.explode(F.array(*keys))


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct values of ``print`` within ``max_bits`` bits.

    Any two such values are connected through links, though not every pair has one of its own:
    each group of rows with one key yields a tree. A key with over ``BLOCK`` values is dealt
    out in blocks, and every two blocks are compared in a task of their own.
    """
    masks = [np.uint64(((1 << width) - 1) << first) for first, width in _segments(max_bits)]
    rows = prints.select("print").distinct().select("print", _keys(max_bits).alias("k")).select("print", "k.*")
    sizes = rows.groupBy("key").count().filter("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("blocks"))
    cells = (rows.join(sizes, "key").withColumn("blocks", blocks).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("print", "start", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("cell")))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            cell, start = table.column("cell").to_numpy(), table.column("start").to_numpy()
            value = table.column("print").to_numpy().view(np.uint64)
            label, a, b, held = np.arange(len(cell)), [], [], 0
            at, step = np.arange(len(cell)), 1
            while len(at := at[at < len(cell) - step]) and len(at := at[cell[at] == cell[at + step]]):
                left, differ, total = at, value[at] ^ value[at + step], np.zeros(len(at), dtype=np.int64)
                for length in range(len(masks)):
                    which = (start[left] + length) % len(masks)
                    total = total + np.bitwise_count(differ & np.array(masks)[which])
                    near = total <= length
                    left, differ, total = left[near], differ[near], total[near]
                a, b, held, step = [*a, label[left]], [*b, label[left + step]], held + len(left), step + 1
                if held > 1 << 20:
                    label = smallest_linked(len(cell), np.concatenate([*a, label]), np.concatenate([*b, np.arange(len(cell))]))
                    a, b, held = [], [], 0
            label = smallest_linked(len(cell), np.concatenate([*a, label]), np.concatenate([*b, np.arange(len(cell))]))
            moved = label != np.arange(len(cell))
            yield pa.RecordBatch.from_pydict({"a": value[moved].view(np.int64), "b": value[label[moved]].view(np.int64)})

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(work, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group the documents whose fingerprints are chained by steps of at most ``max_bits`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id``
    of the group, for every row, repeated ones too. A text of fewer words than a shingle is one
    shingle; a text without words, or null, has fingerprint zero and is grouped like any other.
    A null ``doc_id`` never names a group unless all of the group have none. Other columns of
    ``docs`` are ignored.
    """
    prints = fingerprints(docs, shingle_words).checkpoint()
    return prints.join(_groups(prints, max_bits), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def _groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """``component`` (the group) and ``component_id`` (its smallest ``doc_id``) of each distinct ``print``."""
    groups = connected_components(links(prints, max_bits))
    lowest = prints.groupBy("print").agg(F.min("doc_id").alias("low"))
    grouped = lowest.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    names = grouped.groupBy("component").agg(F.min("low").alias("component_id"))
    return grouped.join(names, "component").select("print", "component", "component_id")


def keep_one_each(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, the document with the smallest id.

    Of rows with one ``doc_id`` and one fingerprint, one stays. An id that stands at different texts can
    stay once for each of their groups. Rows without a ``doc_id`` stay as they are.
    """
    prints = fingerprints(docs.filter("doc_id is not null"), shingle_words).checkpoint()
    kept = (prints.join(_groups(prints, max_bits), "print").groupBy("component")
            .agg(F.min(F.struct("doc_id", "print")).alias("first")).select("first.*"))
    several = prints.groupBy("doc_id").agg((F.min("print") != F.max("print")).alias("several"))
    kept = kept.join(several, "doc_id").checkpoint()
    place = free_name(docs, "place")
    by_id = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    one = docs.join(kept.filter("not several"), "doc_id", "left_semi").withColumn(place, F.row_number().over(by_id)).filter(F.col(place) == 1)
    # Only where an id stands at different texts, fingerprints tell which of its rows to keep.
    rows = docs.join(kept.filter("several"), "doc_id", "left_semi").select(F.struct(*docs.columns).alias("doc_id"), "text")
    by_print = Window.partitionBy("id", "print").orderBy(F.xxhash64("row.text"))
    more = (fingerprints(rows, shingle_words).select(F.col("doc_id").alias("row"), "doc_id.doc_id", "print").withColumnRenamed("doc_id", "id")
            .join(kept.filter("several").select(F.col("doc_id").alias("id"), "print"), ["id", "print"], "left_semi")
            .withColumn("place", F.row_number().over(by_print)).filter("place = 1").select("row.*"))
    return one.select(docs.columns).unionByName(more).unionByName(docs.filter("doc_id is null"))
