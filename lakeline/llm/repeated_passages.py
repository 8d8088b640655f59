"""Remove passages that stand word for word at more than one place of a corpus.

Fixed blocks are the anchors. With windows of L words, each text is cut into blocks of (L + 1) / 2
words, so that every window holds a whole block. These reference blocks are indexed by hash over all
documents, and the run of words at every place of every text is looked up among them. Only around a
hit can a repeat of L words lie. The hit is extended in both directions by looking up whole windows
around it: they go on as long as the same words go on somewhere else, which ends at the bounds of the
longest exact repeat.

Both look-ups send hashes in packed arrays (see ``key_exchange``), so that a passage with a million
copies makes no pairs. Blocks are compared by 32 bits and more, which only decides where to look;
windows by 70 bits and more, which grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from lakeline.llm.key_exchange import bucket_bits, held_elsewhere, in_groups, packed, text_bytes, unpacked

ODD = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class _Numbers(dict):
    """Numbers words in order of arrival."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def text_words(text: bytes) -> list[bytes]:
    """The words of a text, cut at ASCII white space alone."""
    return text.split()


class Windows:
    """The words of a group of texts as two hashes each, in one array, and the windows on them."""

    def __init__(self, texts: pa.ChunkedArray) -> None:
        numbers = _Numbers()
        runs = [np.fromiter(map(numbers.__getitem__, text_words(t)), dtype=np.int64) for t in _bytes(texts)]
        lengths = np.array([len(r) for r in runs], dtype=np.int64)
        self.starts = np.concatenate([[0], np.cumsum(lengths)])
        words = np.concatenate([*runs, np.empty(0, dtype=np.int64)])
        digests = np.frombuffer(b"".join(map(_digest, numbers)), dtype="<u8").reshape(-1, 2)
        self.hashes = [digests[words, i] for i in (0, 1)]
        self.place = np.arange(len(words)) - np.repeat(self.starts[:-1], lengths)  # in its own text
        self.left = np.repeat(lengths, lengths) - self.place  # words from here to the end of the text

    def hashed(self, size: int, which: int) -> np.ndarray:
        """The hash of the ``size`` words from each place on; places too near the array's end are left out."""
        words = self.hashes[which]
        if len(words) < size:
            return np.empty(0, dtype=np.uint64)
        power = np.cumprod(np.full(len(words), ODD))
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(words * power)])
        back = np.cumprod(np.full(len(words) - size + 1, BACK))
        h = (sums[size:] - sums[:-size]) * back
        h ^= h >> np.uint64(32)
        h *= ODD
        return h ^ (h >> np.uint64(29))


def _digest(word: bytes) -> bytes:
    return xxhash.xxh3_128_digest(word)


def _bytes(texts: pa.ChunkedArray) -> Iterator[bytes]:
    return (t.as_py() for t in pc.fill_null(texts, "").cast(pa.binary()))


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each distinct key first stands (in key order), how often it occurs, and the order of all keys."""
    order = np.argsort(keys, kind="stable")
    firsts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]])) if len(keys) else order
    return order[firsts], np.diff(np.append(firsts, len(keys))), order


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word that a repeated window of ``window`` words covers, all copies alike.

    Returns ``doc_id``, ``n_words``, ``removed`` (the removed runs in order, as ``start`` and ``end`` in words)
    and ``text``, the kept words joined by single spaces. A window is repeated where its words also stand
    from any other place on, in the same text or another; this is judged on the texts as they came.
    Null, empty and short texts lose nothing; repeated rows lose all that a window covers. Rows without
    ``doc_id`` count like others. Other columns are ignored.
    """
    block = (window + 1) // 2
    total = text_bytes(docs)
    shift = np.uint64(64 - bucket_bits(total))
    grouped = in_groups(docs, total)
    kinds = "part long, bucket long, keys binary, places binary"

    def ask_blocks(table: pa.Table) -> pa.Table:
        own = Windows(table.column("text"))
        h = own.hashed(block, 0)
        at = np.flatnonzero((own.left >= block)[:len(h)] & (own.left + own.place >= window)[:len(h)])
        first, count, order = _counted(h[at])
        anchors = (own.place[at] % block == 0)[order]
        held = np.add.reduceat(anchors, np.cumsum(count) - count, dtype=np.int64) if len(at) else count
        places = np.where(held == 0, 0, np.where(count == 1, 1, 2)).astype("u1")
        keys = h[at[first]]
        return packed(table.column("part")[0].as_py(), keys >> shift, keys=keys.astype("<u4"), places=places)

    def ask_windows(table: pa.Table, hits: pa.Table) -> pa.Table:
        if not table.num_rows or not hits.num_rows:
            return packed(0, np.empty(0, dtype=np.int64), keys=np.empty(0), places=np.empty(0))
        own = Windows(table.column("text"))
        hit = np.isin(own.hashed(block, 0).astype("<u4"), unpacked(hits.column("keys"), "<u4")[0])
        before = np.concatenate([[0], np.cumsum(hit)])
        h = own.hashed(window, 0)
        near = before[window - block + 1:][:len(h)] > before[:len(h)]  # a hit in the window
        at = np.flatnonzero(near & (own.left >= window)[:len(h)])
        keys = own.hashed(window, 1)[at]
        first, count, _ = _counted(keys)
        bucket = h[at[first]] >> shift
        order = np.argsort(bucket, kind="stable")
        return packed(table.column("part")[0].as_py(), bucket[order], keys=keys[first][order],
                      places=np.minimum(count, 2).astype("u1")[order])

    def cut(table: pa.Table, repeats: pa.Table) -> pa.Table:
        own = Windows(table.column("text"))
        covered = np.zeros(len(own.left) + 1, dtype=np.int64)
        if repeats.num_rows:
            h = own.hashed(window, 1)
            at = np.flatnonzero(np.isin(h, unpacked(repeats.column("keys"), "<u8")[0]) & (own.left >= window)[:len(h)])
            covered[at] += 1
            covered[at + window] -= 1
        gone = np.cumsum(covered)[:-1] > 0
        kept, removed = [], []
        for text, a, b in zip(_bytes(table.column("text")), own.starts[:-1], own.starts[1:]):
            words = text_words(text)
            edges = np.flatnonzero(np.diff(gone[a:b].astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
            removed.append([{"start": s, "end": e} for s, e in edges.tolist()])
            kept.append(b" ".join(compress(words, (~gone[a:b]).tolist()) if len(edges) else words))
        return pa.table({"doc_id": table.column("doc_id"), "n_words": np.diff(own.starts),
                         "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                         "text": pa.array(kept, pa.binary()).cast(pa.string())})

    by_part = grouped.groupBy("part")
    hits = held_elsewhere(by_part.applyInArrow(ask_blocks, kinds), "<u4")
    repeats = held_elsewhere(by_part.cogroup(hits.groupBy("part")).applyInArrow(ask_windows, kinds), "<u8")
    return by_part.cogroup(repeats.groupBy("part")).applyInArrow(
        cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, removed array<struct<start:long,end:long>>, text string")
