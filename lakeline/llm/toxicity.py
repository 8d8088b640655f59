"""Toxicity scores from gradient-boosted trees over a few dense features of a text.

The features are densities of insulting words, how near they stand to a second person, and rates of
capitals, punctuation and disguised spelling. A short list of insults is given; more terms, among
them word beginnings that catch inflected forms, are learned from labelled documents. Isotonic
regression turns the output of the trees into calibrated probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeline.llm.groups import free_name
from lakeline.llm.pieces import text_batches

# Common insults, as a start for the learned terms.
INSULTS = frozenset("""
    arrogant bastard clown coward creep disgusting dumb failure filth fool freak garbage hateful idiot
    idiotic ignorant imbecile liar loser lunatic maggot moron moronic parasite pathetic pig rat rotten scum
    shut stupid trash ugly vermin vile weakling worthless
""".split())
# Second-person words of the languages covered.
SECOND_PERSON = frozenset("""
    you your yours yourself u du dich dir dein deine euch ihr tu te toi ton ta tes vous votre vos
    usted ustedes tú ti tus
""".split())
# Signs that stand for letters in disguised spelling.
DISGUISE = str.maketrans("013457@$!|*", "oieastasiii")

WORD = re.compile(r"[^\W\d_]+")
# Starts at a word's first letter only and gives nothing back, so that long runs of letters are read once.
DISGUISED = re.compile(r"(?<![^\W\d_])[^\W\d_]++(?:[0134570@$!|*]++[^\W\d_]++)+")
CAPITALS = bytes(range(65, 91))
SIGNS = b"!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~"
INSULT, LEARNED, PERSON = 1, 2, 3
BEGINNINGS = (4, 5, 6)
NEAR = 5
FEATURES = ("insult_density", "learned_density", "hits", "near_person", "capital_rate", "sign_rate",
            "exclamation_rate", "disguised_density", "disguised_insults", "length")


def terms(word: str) -> list[str]:
    """A word as a term, and its beginnings (marked with a hyphen) as further ones."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n)]


class _Kinds(dict):
    """The kind of each word by the given and the learned terms; remembered up to 200,000 words."""

    def __init__(self, learned: frozenset[str]) -> None:
        super().__init__()
        self.learned = learned

    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        kind = (INSULT if word in INSULTS else PERSON if word in SECOND_PERSON
                else LEARNED if any(t in self.learned for t in terms(word)) else 0)
        self[word] = kind
        return kind


def features(text: str, kinds: _Kinds) -> list[float]:
    """The values named in FEATURES; all zero for a text without words."""
    raw = text.encode()
    kind = np.frombuffer(bytes(map(kinds.__getitem__, WORD.findall(text.lower()))), dtype=np.uint8)
    words, size = max(len(kind), 1), max(len(raw), 1)
    insults, learned = np.count_nonzero(kind == INSULT), np.count_nonzero(kind == LEARNED)
    near = 0
    if (insults or learned) and len(people := np.flatnonzero(kind == PERSON)):
        hits = np.flatnonzero((kind == INSULT) | (kind == LEARNED))
        after = np.searchsorted(people, hits)
        gap = np.minimum(np.abs(hits - people[np.minimum(after, len(people) - 1)]), np.abs(hits - people[np.maximum(after - 1, 0)]))
        near = np.count_nonzero(gap <= NEAR)
    disguised = DISGUISED.findall(text)
    hidden = sum(kinds[d.lower().translate(DISGUISE)] in (INSULT, LEARNED) for d in disguised)
    return [insults / words, learned / words, float(np.log1p(insults + learned + hidden)), near / words,
            (len(raw) - len(raw.translate(None, CAPITALS))) / size, (len(raw) - len(raw.translate(None, SIGNS))) / size,
            text.count("!") / size, len(disguised) / words, hidden / words, float(np.log1p(len(kind)))]


@dataclass(frozen=True)
class ToxicityModel:
    """Learned terms, trees and calibration; without trees, every text gets the score ``base``."""

    learned: frozenset[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base: float = 0.0


def _with_features(docs: DataFrame, learned: list[frozenset[str]], half: str | None, name: str) -> DataFrame:
    """``docs`` with a column ``name`` of features; column ``half`` says which set of terms a row uses."""
    places = {c: i for i, c in enumerate(docs.columns)}

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [_Kinds(x) for x in learned]
        for whole in batches:
            for batch, texts in text_batches(whole, places["text"]):
                which = batch.column(places[half]).to_pylist() if half else [0] * len(texts)
                found = np.array([features(t, kinds[k]) for t, k in zip(texts.to_pylist(), which)], dtype=np.float64)
                values = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * len(FEATURES), pa.int32()), pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, name])

    return docs.mapInArrow(work, T.StructType([*docs.schema, T.StructField(name, T.ArrayType(T.DoubleType()))]))


def _learned_terms(sample: DataFrame, count: int, least: int) -> list[frozenset[str]]:
    """The ``count`` terms that tell toxic documents best: by half 1, by half 0, and by both.

    A term must stand in ``least`` toxic documents, and in four times as many toxic as clean ones.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally: list[Counter[str]] = [Counter() for _ in range(4)]
        for batch in batches:
            for row in batch.to_pylist():
                words = {t for w in set(WORD.findall((row["text"] or "").lower())) for t in terms(w)}
                tally[2 * row["half"] + row["toxic"]].update(words)
        all_terms = list(set().union(*tally))
        for at in range(0, len(all_terms), 50_000):
            part = all_terms[at:at + 50_000]
            yield pa.RecordBatch.from_pydict({"term": part} | {f"n{i}": [t[x] for x in part] for i, t in enumerate(tally)})

    tallied = (sample.select("text", "toxic", "half").mapInArrow(work, "term string, n0 long, n1 long, n2 long, n3 long")
               .groupBy("term").agg(*(F.sum(f"n{i}").alias(f"n{i}") for i in range(4)))
               .filter(F.col("n1") + F.col("n3") >= least).checkpoint())
    found = []
    for clean, toxic in (("n2", "n3"), ("n0", "n1"), ("n0 + n2", "n1 + n3")):
        best = (tallied.select("term", F.expr(clean).alias("clean"), F.expr(toxic).alias("toxic"))
                .filter(F.col("toxic") >= least).filter("toxic >= 4 * clean")
                .orderBy(F.expr("toxic * ln((toxic + 1) / (clean + 1))").desc(), "term").limit(count))
        found.append(frozenset(r.term for r in best.collect()))
    return found


def train(docs: DataFrame, labels: DataFrame, allowed: Column | None = None, sample_rows: int = 8_000,
          term_count: int = 400, least: int = 4) -> ToxicityModel:
    """Fit a model on at most ``sample_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other values are left out). ``allowed``, a
    condition on ``doc_id``, keeps documents out of training. The sample is drawn by a hash of the
    id. Terms for each half of it are learned from the other half, so the trees don't see
    terms that a document itself brought in; a quarter of the sample calibrates the scores.
    Without documents of both classes the model gives every text the share of toxic labels.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1) and doc_id is not null")
    if allowed is not None:
        labels = labels.filter(allowed)
    chosen = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    chance = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(8))
    # At most sample_rows rows of two numbers are broadcast.
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select("text", "toxic", (chance % 2).cast("int").alias("half"), (chance < 6).alias("fit")).checkpoint())
    seen = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(seen) < 2:
        return ToxicityModel(frozenset(), None, None, float(max(seen, default=0)))
    *halves, learned = _learned_terms(sample, term_count, least)
    rows = _with_features(sample, halves, "half", "values").select(
        array_to_vector("values").alias("features"), F.col("toxic").cast("double").alias("label"), "fit").checkpoint()
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=1, cacheNodeIds=False).fit(rows.filter("fit"))
    raw = trees.transform(rows).select(vector_to_array("probability")[1].alias("p"), "label", "fit")
    held = raw.filter("not fit")
    held = held if held.agg(F.countDistinct("label")).first()[0] == 2 else raw
    calibration = IsotonicRegression(featuresCol="p", labelCol="label").fit(held.select("p", "label"))
    return ToxicityModel(learned, trees, calibration)


def score(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``docs`` with a column ``name`` (one of that name is replaced): how likely each text is toxic, from 0 to 1.

    All rows stay, repeated ones too. Null and empty texts are scored like texts without words.
    """
    if model.trees is None:
        return docs.withColumn(name, F.lit(model.base))
    values = free_name(docs, "values")
    vector, p, likely = free_name(docs, "vector"), free_name(docs, "raw_probability"), free_name(docs, "calibrated")
    rows = _with_features(docs, [model.learned], None, values).withColumn(vector, array_to_vector(values))
    trees = model.trees.copy().setFeaturesCol(vector).setPredictionCol("").setRawPredictionCol("")
    probability = free_name(docs, "probability")
    trees.setProbabilityCol(probability)
    scored = trees.transform(rows).withColumn(p, vector_to_array(probability)[1])
    calibration = model.calibration.copy().setFeaturesCol(p).setPredictionCol(likely)
    return calibration.transform(scored).select(
        *(c for c in docs.columns if c != name), F.greatest(F.lit(0.0), F.least(F.lit(1.0), likely)).alias(name))
