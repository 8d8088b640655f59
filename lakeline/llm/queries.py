"""The operators over whole stored tables, with production parameters.

Each function takes (spark, folder of tables) and returns a DataFrame. Tokenizer files are looked
up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.llm import (bpe, decontaminate, importance, license_scan, lm_score, repeated_passages, secret_scan, simhash,
                          token_alignment, token_files, toxicity, vector_dedup)
from lakeline.session import new_run_dir
from lakeline.tables import table_path

TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
DOCUMENT_END = 2
TOXIC = 0.3


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files in a new run folder; return what the files hold per document."""
    folder = new_run_dir(spark, "token-files")
    token_files.write_token_files(read(spark, tables_dir, "documents"), folder, tokenizer_file(), DOCUMENT_END)
    return token_files.read_token_files(spark, folder)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return bpe.encode_decode(read(spark, tables_dir, "documents"), tokenizer_file(), with_ids=False, with_text=False)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 4-word shingles, at most 4 bits apart."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document, with labels and a score.

    The score is 1 where a phrase stands, else the largest share of a notice that was found.
    """
    found = license_scan.scan_licences(read(spark, tables_dir, "documents"))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"), F.array_max("phrases.first_word").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.least(F.lit(1.0), F.coalesce(F.array_max("notices.share"), F.lit(0.0)))).alias("score"),
        "notices")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with a passage of a benchmark item, once for each item."""
    return decontaminate.find_passages(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest for the known patterns, and all spans."""
    docs = read(spark, tables_dir, "documents")
    found = secret_scan.scan_secrets(docs, secret_scan.fit(docs))
    known = F.filter("spans", lambda s: s.kind != "likely")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; documents of one id hash in four are kept out of training."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = toxicity.train(docs, read(spark, tables_dir, "labels"), allowed=~held_out)
    return (toxicity.score(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group and number of links of every embedding, at a cosine of 0.95 or more."""
    return vector_dedup.near_duplicates(read(spark, tables_dir, "embeddings"), least_cosine=0.95)


def lm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under the n-gram counts of all documents."""
    return lm_score.score_documents(read(spark, tables_dir, "documents"))


def target_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn towards the words of ``benchmark``, with the scores of all."""
    return importance.resample(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), percent=10, seed=2024)


def repeated_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without its repeated runs of 35 words, as a digest, and how much went."""
    kept = repeated_passages.remove_repeats(read(spark, tables_dir, "documents"), window=35)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run.end - run.start)
    return kept.select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of both tokenizers fit together in every document, with a digest of the groups."""
    aligned = token_alignment.align_tokens(read(spark, tables_dir, "documents"), tokenizer_file(),
                                           os.path.join(os.environ["TOKENIZER_DIR"], PIECE_TOKENIZER))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest, "n_shared")
