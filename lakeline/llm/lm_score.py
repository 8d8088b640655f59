"""Language-model scores by stupid backoff over the word n-grams of the whole corpus.

The model predicts each word of a text from the two words before it. How likely a text is under the
rest of the corpus tells prose from gibberish, markup, rare languages and words in senseless order.

Documents are taken in batches. A batch sends each of its distinct n-grams once, with its count, to
the bucket of the n-gram's hash; there the counts of all batches are added up and sent back in the
same order. So the n-gram table is never in one place, and even the most common n-gram has no more
entries than there are batches. N-grams travel as sorted hashes, of which only the differences are stored;
the hashes are so wide that less than one n-gram in a million shares its own with another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.llm.groups import whole_groups
from lakeline.llm.pieces import text_batches

BACKOFF = 0.4
BATCH_BYTES = 9 << 20
# Text for each bucket, whose n-grams one task holds at a time, and the least number of buckets.
BUCKET_BYTES, LEAST_BUCKETS = 32 << 20, 1_024


def pack(values: np.ndarray) -> bytes:
    """Whole numbers, compressed byte plane by byte plane, as the high bytes are mostly alike."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)
    return np.frombuffer(planes, dtype=np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words, the words of all texts as places among these, and the words per text.

    Capitals (A-Z) are lowered and white space parts words. Each text begins with an empty word.
    """
    split = pc.ascii_split_whitespace(pc.ascii_rtrim_whitespace(pc.binary_join_element_wise("", pc.ascii_lower(texts), " ")))
    words = split.flatten().dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words.dictionary.to_pylist()), dtype=np.uint64, count=len(words.dictionary))
    return hashes, words.indices.to_numpy(), pc.list_value_length(split).to_numpy()


def word_grams(words: np.ndarray, lengths: np.ndarray, order: int, width: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (``width`` bits) of the n-grams of 1 to ``order`` words that end at each word (a row for each size), and the place of the word before.

    Before its first word, a text goes on with empty words.
    """
    starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
    before = np.maximum(np.arange(len(words)) - 1, starts)
    grams = [words]
    for _ in range(order - 1):
        mixed = grams[-1][before] * np.uint64(0x9E3779B97F4A7C15) + words
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        grams.append(mixed ^ (mixed >> np.uint64(29)))
    return np.stack(grams) >> np.uint64(64 - width), before


def _scores(words: np.ndarray, lengths: np.ndarray, totals: np.ndarray, order: int, width: int) -> np.ndarray:
    """Mean log score of each text; ``totals`` has the corpus counts of all words, then of each distinct n-gram by hash."""
    grams, before = word_grams(words, lengths, order, width)
    place = np.unique(grams, return_inverse=True)[1].reshape(grams.shape)
    count = totals[1:][place].astype(np.float64)
    text = np.repeat(np.arange(len(lengths)), lengths)
    score = np.log(count[0] / float(totals[0])) + (order - 1) * np.log(BACKOFF)
    for size in range(2, order + 1):
        _, which, own = np.unique(place[size - 1] * len(lengths) + text, return_inverse=True, return_counts=True)
        share = np.log(count[size - 1] / count[size - 2][before]) + (order - size) * np.log(BACKOFF)
        score = np.where(count[size - 1] > own[which], share, score)
    score[np.cumsum(lengths) - lengths] = 0  # the empty words
    return np.bincount(text, score, len(lengths)) / np.maximum(lengths - 1, 1)


def score_documents(docs: DataFrame, order: int = 3) -> DataFrame:
    """Mean log score of the words of every text under the n-gram counts of all texts of ``docs``.

    Returns ``doc_id``, ``n_grams`` (words scored) and ``score`` (natural logarithm, higher is likelier;
    null for texts without words), once for each row, repeated ones too. A word's score is the share
    of its n-gram among those with the same words before it. An n-gram that stands in the scored
    document only is scored by its shorter ends, times BACKOFF for each word given up. Other columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = (max(LEAST_BUCKETS, size // BUCKET_BYTES) - 1).bit_length()
    width = min(64, size.bit_length() + 20)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    # A row holds the n-grams or counts of one batch and bucket, or (with ``ids``) the words of a batch.
    columns = f"batch long, bucket long, packed binary, ids array<{id_type}>, lengths array<long>, hashes array<long>"
    names, longs = ["batch", "bucket", "packed", "ids", "lengths", "hashes"], pa.list_(pa.int64())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_id = TaskContext.get().partitionId() << 32
        for whole in batches:
            for batch, texts in text_batches(whole, max_bytes=BATCH_BYTES):
                hashes, words, lengths = split_words(texts)
                grams, counts = np.unique(word_grams(hashes[words], lengths, order, width)[0], return_counts=True)
                grams, counts = np.append(np.uint64(0), grams), np.append(len(words), counts)  # the n-gram of no words
                bucket = (grams >> np.uint64(width - bits)).astype(np.int64)
                cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
                packed = [pack(np.concatenate([np.diff(grams[a:b], prepend=np.uint64(0)), counts[a:b].astype(np.uint64)]))
                          for a, b in zip(cuts, np.append(cuts[1:], len(grams)))]
                nothing = [None] * len(cuts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(cuts), batch_id)), pa.array(bucket[cuts]), pa.array(packed, pa.binary()),
                     pa.array(nothing, pa.list_(batch.column("doc_id").type)), pa.array(nothing, longs), pa.array(nothing, longs)], names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch_id]), pa.array([xxhash.xxh64_intdigest(str(batch_id)) % (1 << bits)]), pa.array([pack(words)], pa.binary()),
                     pa.array([batch.column("doc_id").to_pylist()], pa.list_(batch.column("doc_id").type)),
                     pa.array([lengths.astype(np.int64)], longs), pa.array([hashes.view(np.int64)], longs)], names)
                batch_id += 1

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket", rows=1):
            is_text = table.column("ids").is_valid()
            yield from table.filter(is_text).to_batches()
            table = table.filter(pc.invert(is_text))
            bucket = table.column("bucket").to_numpy()
            for at in np.split(np.arange(len(bucket)), np.flatnonzero(np.diff(bucket)) + 1):
                if len(at):
                    sent = [unpack(p).reshape(2, -1) for p in table.column("packed").slice(at[0], len(at)).to_pylist()]
                    _, place = np.unique(np.concatenate([np.cumsum(s[0], dtype=np.uint64) for s in sent]), return_inverse=True)
                    totals = np.bincount(place, np.concatenate([s[1] for s in sent]))[place].astype(np.uint64)
                    packed = [pack(t) for t in np.split(totals, np.cumsum([s.shape[1] for s in sent])[:-1])]
                    same = table.slice(at[0], len(at))
                    yield from same.set_column(2, "packed", pa.array(packed, pa.binary())).combine_chunks().to_batches()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "batch", rows=1):
            batch = table.column("batch").to_numpy()
            for at in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(batch)) + 1):
                same = table.slice(at[0], len(at))
                is_text = same.column("ids").is_valid()
                texts, counts = same.filter(is_text).combine_chunks(), same.filter(pc.invert(is_text))
                lengths, hashes = (texts.column(c).chunk(0).flatten().to_numpy() for c in ("lengths", "hashes"))
                words = hashes.view(np.uint64)[unpack(texts.column("packed")[0].as_py()).astype(np.int64)]
                means = _scores(words, lengths, np.concatenate([unpack(p) for p in counts.column("packed").to_pylist()]), order, width)
                yield pa.RecordBatch.from_pydict({"doc_id": texts.column("ids").chunk(0).flatten(), "n_grams": lengths - 1,
                                                  "score": pa.array(means, mask=lengths == 1)})

    return (docs.select("doc_id", "text").mapInArrow(send, columns)
            .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(add_up, columns)
            .repartition("batch").sortWithinPartitions("batch", "bucket").mapInArrow(score, f"doc_id {id_type}, n_grams long, score double"))
