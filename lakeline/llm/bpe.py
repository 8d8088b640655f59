"""Byte-level BPE in numpy: encode documents to token ids and decode ids back to text.

The merge table is applied in rounds to many words at once. Their symbols lie in one flat array;
a binary search over the sorted pair keys gives each neighbouring pair its rank, and every round
merges the lowest-ranked pair of each word, until no word has a known pair left.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from lakeline.llm.pieces import PieceEncoder, text_batches

# The split pattern of byte-level BPE vocabularies: contractions, letters, digits, other signs, white space.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NO_RANK = np.int64(1) << 40
LONG = 1_000  # bytes from which a word is merged by itself
BATCH_BYTES = 1 << 20  # text that is encoded at once
KNOWN = 300_000  # pieces that a task remembers


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary, mapped to the byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """A byte-level BPE vocabulary read from the text of a tokenizer JSON file."""

    def __init__(self, spec: str) -> None:
        spec = json.loads(spec)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.width = max([*vocab.values(), *self.special.values()]) + 1
        self.of_byte = np.zeros(256, dtype=np.int64)
        for letter, byte in letters.items():
            self.of_byte[byte] = vocab[letter]
        left, right = (np.array([vocab[p[i]] for p in pairs], dtype=np.int64) for i in (0, 1))
        merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        keys = left * self.width + right
        order = np.argsort(keys, kind="stable")
        self.keys, self.rank, self.merged = keys[order], order.astype(np.int64), merged
        self.rank_of, self.merged_ids = dict(zip(self.keys.tolist(), self.rank.tolist())), merged.tolist()
        self.bytes_of = [b""] * self.width
        for token, i in vocab.items():
            self.bytes_of[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank[at], NO_RANK)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words`` in one array, and the number of ids of each.

        A very long word would need a round for nearly every pair, so it is merged by itself.
        """
        done = [(np.full(len(ids), i), ids) for i, w in enumerate(words) if len(w) > LONG for ids in [self._merge_long(w)]]
        words = [w if len(w) <= LONG else b"" for w in words] if done else words
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        symbols = self.of_byte[np.frombuffer(b"".join(words), dtype=np.uint8)]
        word = np.repeat(np.arange(len(words)), lengths)
        while len(symbols):
            rank = np.full(len(symbols), NO_RANK)
            inside = word[1:] == word[:-1]
            rank[:-1][inside] = self._ranks(symbols[:-1][inside], symbols[1:][inside])
            starts = np.flatnonzero(np.concatenate([[True], ~inside]))
            lowest = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.append(starts, len(symbols)))
            best = np.repeat(lowest, sizes)
            ended = best == NO_RANK
            if ended.any():
                done.append((word[ended], symbols[ended]))
            chosen = (rank == best) & ~ended
            at = np.flatnonzero(chosen)
            # In a run such as "aaa" every second pair is merged, from the left.
            first = np.concatenate([[True], np.diff(at) != 1]) if len(at) else np.empty(0, dtype=bool)
            run_start = np.maximum.accumulate(np.where(first, np.arange(len(at)), 0)) if len(at) else at
            at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep = ~ended
            keep[at + 1] = False
            symbols, word = symbols[keep], word[keep]
        if not done:
            return np.empty(0, dtype=np.int64), lengths
        word, symbols = (np.concatenate([d[i] for d in done]) for i in (0, 1))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def _merge_long(self, word: bytes) -> np.ndarray:
        """Ids of one long word: its pairs wait in a heap, lowest rank and then leftmost first."""
        symbols = self.of_byte[np.frombuffer(word, dtype=np.uint8)]
        ranks = self._ranks(symbols[:-1], symbols[1:])
        at = np.flatnonzero(ranks < NO_RANK)
        heap = list(zip(ranks[at].tolist(), at.tolist()))
        heapify(heap)
        symbols, size = symbols.tolist(), len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            if symbols[i] < 0 or j == size or self.rank_of.get(symbols[i] * self.width + symbols[j]) != rank:
                continue  # one of the pair has been merged with another neighbour
            symbols[i], symbols[j], after[i] = self.merged_ids[rank], -1, after[j]
            if after[i] < size:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < size and (rank := self.rank_of.get(symbols[left] * self.width + symbols[right])) is not None:
                    heappush(heap, (rank, left))
        ids = np.array(symbols, dtype=np.int64)
        return ids[ids >= 0]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` in one array, and the number of ids of each."""
        seen: dict[str, int] = {}
        uses, counts = [], []
        for text in texts:
            before = len(uses)
            special = any(token in text for token in self.special)
            for part in self.split_special.split(text) if special else [text]:
                if part in self.special:
                    uses.append(-1 - self.special[part])
                else:
                    uses += [seen.setdefault(w, len(seen)) for w in WORD.findall(part)]
            counts.append(len(uses) - before)
        ids, lengths = self.merge([w.encode() for w in seen])
        use = np.array(uses, dtype=np.int64)
        # Special tokens follow the words as entries of one id each.
        own = np.array(sorted({-1 - u for u in uses if u < 0}), dtype=np.int64)
        use = np.where(use < 0, len(seen) + np.searchsorted(own, -1 - use), use)
        ids, lengths = np.concatenate([ids, own]), np.concatenate([lengths, np.ones(len(own), dtype=np.int64)])
        per_use = lengths[use]
        ends = np.cumsum(per_use)
        at = np.repeat((np.cumsum(lengths) - lengths)[use] - (ends - per_use), per_use) + np.arange(int(per_use.sum()))
        bounds = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        ends = np.concatenate([[0], ends])
        return ids[at], ends[bounds[1:]] - ends[bounds[:-1]]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, special tokens included; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", errors="replace")


@lru_cache(maxsize=1)
def _vocabulary(spec: str) -> BytePairs:
    """One in each Python worker, shared by its tasks."""
    return BytePairs(spec)


def encode_decode(docs: DataFrame, tokenizer_file: str, keep: list[str] | None = None,
                  with_ids: bool = True, with_text: bool = True) -> DataFrame:
    """Encode every text to token ids and decode them again.

    Returns ``doc_id``, the columns in ``keep``, ``ids array<int>`` (unless ``with_ids`` is off),
    ``n_tokens``, ``ids_sha256`` (over the ids as little-endian unsigned 32-bit integers),
    ``decoded string`` (unless ``with_text`` is off) and ``decoded_sha256`` (over its UTF-8 bytes). Rows stay
    as they are, repeated ones too. A null or empty text has no ids and decodes to the empty
    text; texts of any length are encoded whole. Other columns of ``docs`` are ignored.

    ``tokenizer_file`` is read once on the driver and sent to the tasks; it holds a byte-level BPE
    vocabulary, whose size does not depend on the data.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    sent = docs.sparkSession.sparkContext.broadcast(spec)
    keep = [c for c in keep or [] if c not in ("doc_id", "text")]

    def encoded(pairs: BytePairs, encode: PieceEncoder, whole: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(whole, max_bytes=BATCH_BYTES):
            ids, bounds = encode(texts)
            ids = ids.astype("<u4")
            own = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            decoded = [pairs.decode(x) for x in own]
            out = {c: batch.column(c) for c in ["doc_id", *keep]}
            if with_ids:
                out["ids"] = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
            if with_text:
                out["decoded"] = pa.array(decoded, pa.string())
            out["n_tokens"] = pa.array(np.diff(bounds), pa.int64())
            out["ids_sha256"] = pa.array([hashlib.sha256(x).hexdigest() for x in own], pa.string())
            out["decoded_sha256"] = pa.array([hashlib.sha256(x.encode()).hexdigest() for x in decoded], pa.string())
            yield pa.RecordBatch.from_pydict(out)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _vocabulary(sent.value)
        encode = PieceEncoder(pairs.encode, KNOWN)  # known pieces go with the task, as idle workers live on
        return chain.from_iterable(map(partial(encoded, pairs, encode), batches))  # lets go of a batch before it takes the next

    kept = [f"{c} {docs.schema[c].dataType.simpleString()}" for c in ["doc_id", *keep]]
    schema = ", ".join([*kept, *(["ids array<int>"] if with_ids else []), *(["decoded string"] if with_text else []),
                        "n_tokens long, ids_sha256 string, decoded_sha256 string"])
    return docs.select("doc_id", "text", *keep).mapInArrow(work, schema)
