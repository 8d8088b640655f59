"""Resample a corpus towards a target: draw the documents that look most like another text collection.

Every run of words falls into one of a fixed number of buckets. What a bucket gains is the logarithm
of how much more frequent it is in the target than in the corpus, so both are counted whole. A
document's weight is the sum of its gains, and Gumbel noise from a hash of its id turns the largest
scores into a random draw that favours heavy documents and can be repeated.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeline.llm.pieces import WORDS, text_batches
from lakeline.session import new_run_dir

SLICE = 4 << 20  # bytes of one text that are split into words at once
KNOWN = 1_000_000  # words that a task remembers with their buckets
HALVINGS = 4  # halvings of the search interval that one count job decides
NOISE = 1 << 32


class _Buckets(dict):
    """The bucket of each feature; forgets them all when there are too many."""

    def __init__(self, buckets: int) -> None:
        super().__init__()
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) > KNOWN:
            self.clear()
        self[feature] = bucket = crc32(feature) % self.buckets
        return bucket

    def of(self, text: str, longest_run: int) -> Iterator[tuple[int, np.ndarray]]:
        """The number of words and the buckets of all features, for one slice of ``text`` after another."""
        data, start, tail = text.encode().translate(WORDS), 0, []
        while start < len(data):
            end = data.find(b" ", start + SLICE)
            end = len(data) if end < 0 else end
            words = data[start:end].split()
            features = list(map(self.__getitem__, words))
            for n in range(2, longest_run + 1):
                run = tail[max(0, len(tail) - n + 1):] + words
                features += map(self.__getitem__, map(b" ".join, zip(*(run[i:] for i in range(n)))))
            tail, start = (tail + words)[-longest_run:], end
            yield len(words), np.array(features, dtype=np.int64)


def bucket_counts(docs: DataFrame, buckets: int, longest_run: int) -> np.ndarray:
    """How many features of all texts fall into each bucket. Tasks count in arrays of ``buckets`` numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, total = _Buckets(buckets), np.zeros(buckets, dtype=np.int64)
        for whole in batches:
            for _, texts in text_batches(whole):
                for text in texts.to_pylist():
                    for _, features in of.of(text, longest_run):
                        np.add.at(total, features, 1)
        own = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": own, "n": total[own]})

    out = np.zeros(buckets, dtype=np.int64)
    for row in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of the smoothed shares of each bucket in target and corpus, rounded down."""
    size = float(len(corpus))
    s_all, t_all = float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + size) / ((s + 1.0) * (t_all + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def noise(seed: int, doc_id: object) -> int:
    """Thousandths of a Gumbel number that depends only on ``seed`` and ``doc_id``, rounded down."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / NOISE)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int, longest_run: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every document."""
    sent = docs.sparkSession.sparkContext.broadcast(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = sent.value
        of = _Buckets(len(gain))
        for whole in batches:
            for batch, texts in text_batches(whole):
                sums = [[0, 0, 0] for _ in range(len(texts))]
                for row, text in zip(sums, texts.to_pylist()):
                    for words, features in of.of(text, longest_run):
                        row[0] += words
                        row[1] += len(features)
                        row[2] += int(gain[features].sum())
                ids = batch.column("doc_id").to_pylist()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(ids, pa.int64()), **{n: pa.array([r[i] for r in sums], pa.int64()) for i, n in enumerate(("n_words", "n_features", "weight"))},
                    "score": pa.array([None if i is None else r[2] + noise(seed, i) for i, r in zip(ids, sums)], pa.int64())})

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(score, "doc_id long, n_words long, n_features long, weight long, score long"))


def largest_from(rows: DataFrame, value: Column, wanted: int) -> tuple[int, int]:
    """The greatest number that at least ``wanted`` rows reach in ``value``, and how many exceed it.

    Bisects the range of ``value``. Each job counts exactly, for every number that the next few
    halvings can ask about, the rows that reach it; no row leaves its task.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    above = 0
    while low < high:
        steps = sorted({low + (high - low) * i // (1 << HALVINGS) + 1 for i in range(1 << HALVINGS)})
        reached = rows.agg(*(F.count_if(value >= F.lit(step)) for step in steps)).first()
        enough = [step for step, n in zip(steps, reached) if n >= wanted]
        short = [(step, n) for step, n in zip(steps, reached) if n < wanted]
        low = enough[-1] if enough else low
        if short:
            high, above = short[0][0] - 1, short[0][1]
    return low, above


def ranked(rows: DataFrame, order: list[Column], folder: str) -> DataFrame:
    """``rows`` with ``rank`` (1, 2, 3...) in ``order``: sorted ranges, each numbered after the ones before it."""
    place = F.monotonically_increasing_id()  # the partition in the high bits, the row in the low 33
    (rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", place).write.parquet(folder))
    rows = rows.sparkSession.read.parquet(folder)
    part = F.shiftright("place", 33)
    sizes = sorted(rows.groupBy(part.alias("part")).count().collect())  # one row a partition
    bases = accumulate((n for _, n in sizes), initial=1)
    starts = rows.sparkSession.createDataFrame([(p, b) for (p, _), b in zip(sizes, bases)], "part long, base long")
    return (rows.withColumn("part", part).join(starts, "part")
            .withColumn("rank", F.col("base") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))).drop("part", "place", "base"))


def resample(docs: DataFrame, target: DataFrame, percent: int, seed: int, buckets: int = 10_000,
             longest_run: int = 1, least_words: int = 20) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, those with the highest scores.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (null where not drawn) of
    every row. Equal scores go to the smaller ``doc_id``. Repeated rows stay rows of their own; where
    they tie at the end of the draw, any of them takes the last rank. Null and empty texts have no
    features and weight 0. Rows without ``doc_id`` have no score and are never drawn. An empty target
    or corpus counts as one without features. Other columns are ignored.

    Scores are written to the shared work folder once; the cutoff is searched by counting over them.
    """
    spark = docs.sparkSession
    gains = bucket_gains(*(bucket_counts(table, buckets, longest_run) for table in (docs, target)))
    folder = new_run_dir(spark, "resample")
    score_documents(docs, gains, seed, longest_run).write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    columns = ["doc_id", "n_features", "weight", "score"]
    able = scores.filter((F.col("n_words") >= least_words) & F.col("score").isNotNull())
    wanted = able.count() * percent // 100
    no_rank = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return scores.select(*columns, no_rank)
    least, above = largest_from(able, F.col("score"), wanted)
    backwards = F.bitwise_not("doc_id")  # larger for smaller ids
    last = ~largest_from(able.filter(F.col("score") == least), backwards, wanted - above)[0]
    drawn = F.coalesce((F.col("n_words") >= least_words) & (
        (F.col("score") > least) | ((F.col("score") == least) & (F.col("doc_id") <= last))), F.lit(False))
    order = [F.desc("score"), F.asc("doc_id"), F.asc("n_features"), F.asc("weight")]
    best = ranked(scores.filter(drawn).select(columns), order, f"{folder}/drawn")
    best = best.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return scores.filter(~drawn).select(*columns, no_rank).unionByName(best)
