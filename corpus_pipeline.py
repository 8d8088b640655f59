"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode a corpus.

``STAGES`` lists the stages in order. Each takes (spark, documents, folder of tables) and returns a
DataFrame; all but the last return documents with the columns that they had. ``run`` applies them
to the stored ``documents``, and writes what each stage keeps before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.llm import bpe, decontaminate, queries, secret_scan, simhash, toxicity
from lakeline.llm.groups import free_name
from lakeline.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on ``labels``, doesn't reject."""
    score = free_name(docs, "score")
    model = toxicity.train(docs, queries.read(spark, tables_dir, "labels"))
    return toxicity.score(docs, model, score).filter(f"{score} < {queries.TOXIC}").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates by SimHash."""
    return simhash.keep_one_each(docs, shingle_words=4, max_bits=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of ``benchmark``."""
    return decontaminate.without_passages(docs, queries.read(spark, tables_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret, and ``n_chars`` of the new text."""
    clean = secret_scan.redact(docs, secret_scan.fit(docs))
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text they decode to."""
    return bpe.encode_decode(docs, queries.tokenizer_file(), with_text=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; returns what the last one yields."""
    folder = new_run_dir(spark, "corpus")
    docs = queries.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
