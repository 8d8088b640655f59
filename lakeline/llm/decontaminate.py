"""Find passages of benchmark items in documents, edited ones too.

The CGK embedding walks a list of words with a pointer that random bits, the same for all lists, move
on or leave: lists a few edits apart give sequences that agree in most places. A hash of a few
sampled places then meets for a document's window and an item with a known chance, and tables with
walks of their own are added until the wanted recall is reached. Items are embedded from each of
their words on, so an unedited stretch anywhere in a passage is enough. For each candidate, the
edit distance of the item-sized window around it is computed exactly. Items too short for any edit
are looked up word by word instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.llm.pieces import text_batches, words

STEPS = 7  # steps of the walk from which places are sampled
SAMPLED = 4
TRIALS = 300  # copies of items of about one length on which the recall is measured
LENGTHS = (8, 12, 20)  # where these lengths part
KEYS = 1_000_000  # words whose keys are looked up at once
CHUNK = 5_000  # candidates whose windows are compared at once


def _mixed(key: np.ndarray, codes: np.ndarray) -> np.ndarray:
    key = (key ^ (codes.astype(np.uint64) + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
    return key ^ (key >> np.uint64(29))


@dataclass
class _Table:
    """Random bits of one walk, the places sampled from it, and the sorted keys of all items' places."""

    factors: np.ndarray
    places: np.ndarray
    keys: np.ndarray | None = None
    owner: np.ndarray | None = None

    def key(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The hashed places of the embedding of the words from each of ``starts`` on."""
        at, key = starts.copy(), np.zeros(len(starts), dtype=np.uint64)
        for step, factor in enumerate(self.factors[:self.places[-1] + 1]):
            code = codes[at]
            if step in self.places:
                key = _mixed(key, code)
            at += (((code.astype(np.uint64) + np.uint64(1)) * factor) >> np.uint64(40)).astype(np.int64) & 1
        return key

    def fill(self, codes: np.ndarray, places: np.ndarray) -> None:
        keys = self.key(codes, places)
        order = np.argsort(keys, kind="stable")
        self.keys, self.owner = keys[order], places[order]


class _WholeItems(_Table):
    """Finds items of one length that allow no edit by all their words."""

    def key(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        key = np.zeros(len(starts), dtype=np.uint64)
        for place in self.places:
            key = _mixed(key, codes[starts + place])
        return key


class PassageFinder:
    """Finds passages within ``1 - similarity`` edits a word of one of ``items`` (id, text) of ``least_words`` or more."""

    def __init__(self, items: list[tuple[int, str]], similarity: float = 0.8, recall: float = 0.99,
                 least_words: int = 1, seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        self.vocabulary: dict[bytes, int] = {}
        coded = [(i, [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(t or "")]) for i, t in items]
        coded = [(i, c) for i, c in coded if len(c) >= least_words]
        self.ids = [i for i, _ in coded]
        self.size = np.array([len(c) for _, c in coded], dtype=np.int64)
        self.allowed = np.floor((1 - similarity) * self.size + 1e-9).astype(np.int64)
        self.longest = int(max(self.size, default=0))
        self.codes = np.array([c + [0] * (self.longest + STEPS - len(c)) for _, c in coded], dtype=np.int64)
        self.tables: list[_Table] = []
        edited = np.flatnonzero(self.allowed)
        length = np.searchsorted(LENGTHS, self.size[edited], side="right")
        if len(edited):
            self._add_tables([edited[length == n] for n in np.unique(length)], recall, random)
        for size in np.unique(self.size[self.allowed == 0]):
            whole = _WholeItems(np.empty(0), np.arange(size))
            whole.fill(self.codes.ravel(), np.flatnonzero((self.allowed == 0) & (self.size == size)) * self.codes.shape[1])
            self.tables.append(whole)

    def _add_tables(self, lengths: list[np.ndarray], recall: float, random: np.random.Generator) -> None:
        """Add tables until, of copies with the most edits allowed, the share ``recall`` meets its item in each of ``lengths``.

        Other words of the items stand behind each copy, as a document goes on behind a passage.
        """
        width = self.codes.shape[1]
        place = np.flatnonzero(self.codes.ravel() * np.repeat(self.allowed > 0, width))
        tried = np.concatenate([random.choice(items, TRIALS) for items in lengths])
        copies = random.choice(self.codes.ravel()[place], (len(tried), width + int(self.allowed.max()) + STEPS))
        own = np.zeros(copies.shape, dtype=bool)
        for row, item in enumerate(tried):
            copy = self.codes[item, :self.size[item]].tolist()
            for _ in range(self.allowed[item]):
                at, kind = int(random.integers(len(copy))), random.integers(3)  # replace, delete or insert a word
                copy[at:at + (kind != 2)] = [] if kind == 1 else [0]
            copies[row, :len(copy)] = copy
            own[row, :len(copy)] = np.array(copy) > 0
        starts = np.flatnonzero(own.ravel())
        met = np.zeros(len(tried), dtype=bool)
        while met.reshape(-1, TRIALS).mean(axis=1).min() < recall:
            table = _Table(random.integers(1, 1 << 62, size=STEPS, dtype=np.uint64) | np.uint64(1),
                           np.sort(np.append(random.choice(np.arange(1, STEPS), SAMPLED - 1, replace=False), 0)))
            table.fill(self.codes.ravel(), place)
            self.tables.append(table)
            which, at = self._meet(table, copies.ravel(), starts)
            row = starts[which] // copies.shape[1]
            met[row[at // width == tried[row]]] = True

    def _meet(self, table: _Table, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of an index into ``starts`` and a place in the items' codes with one key."""
        keys = table.key(codes, starts)
        low = np.searchsorted(table.keys, keys)
        hit = np.flatnonzero(table.keys[np.minimum(low, len(table.keys) - 1)] == keys)
        count = np.searchsorted(table.keys, keys[hit], side="right") - low[hit]
        offset = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(hit, count), table.owner[np.repeat(low[hit], count) + offset]

    def find(self, texts: list[str]) -> list[tuple[int, int, int, int]]:
        """(text, item, about its first word, edits) for the closest passage of each item in each text."""
        if not self.tables:
            return []
        pad = np.zeros(2 * self.longest + STEPS, dtype=np.int64)
        coded, firsts, total = [pad], [], len(pad)
        for text in texts:
            own = words(text)
            coded += [np.fromiter(map(self.vocabulary.get, own, repeat(0)), dtype=np.int64, count=len(own)), pad]
            firsts.append(total)
            total += len(own) + len(pad)
        codes, width = np.concatenate(coded), self.codes.shape[1]
        known, starts = np.concatenate([[0], np.cumsum(codes > 0)]), np.flatnonzero(codes)
        pairs = []
        for table in self.tables:
            for i in range(0, len(starts), KEYS):
                which, place = self._meet(table, codes, starts[i:i + KEYS])
                item, offset = np.divmod(place, width)
                first = starts[i + which] - offset
                size, edits = self.size[item], self.allowed[item]
                # Every word of an item that was not edited is in the vocabulary.
                enough = known[first + size + edits] - known[first - edits] >= size - edits
                pairs.append(first[enough] * len(self.ids) + item[enough])
        first, item = np.divmod(np.unique(np.concatenate(pairs)), len(self.ids))
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for n in np.unique(self.size[item]):
            same = np.flatnonzero(self.size[item] == n)
            for i in range(0, len(same), CHUNK):
                start, which = first[same[i:i + CHUNK]], item[same[i:i + CHUNK]]
                most = int(self.allowed[which[0]])
                own, around = self.codes[which, :n], codes[(start - most)[:, None] + np.arange(n + 2 * most)]
                near = _holding(own, around, most)
                start, which = start[near], which[near]
                edits = _edits(own[near], around[near])
                for k in np.flatnonzero(edits <= most):
                    text = int(np.searchsorted(firsts, start[k] + n // 2, side="right")) - 1
                    found = (int(edits[k]), max(0, int(start[k]) - firsts[text]))
                    key = (text, int(which[k]))
                    best[key] = min(found, best.get(key, found))
        return [(text, which, start, edits) for (text, which), (edits, start) in sorted(best.items())]


def _holding(items: np.ndarray, texts: np.ndarray, most: int) -> np.ndarray:
    """Rows whose text has all but ``most`` of the item's words, in any order. Every other word takes an edit."""
    rows, absent = np.arange(len(items)), np.zeros(len(items), dtype=np.int64)
    for i in range(items.shape[1]):
        absent += ~(texts == items[:, i:i + 1]).any(axis=1)
        if absent.max(initial=0) > most:
            kept = absent <= most
            rows, absent, items, texts = rows[kept], absent[kept], items[kept], texts[kept]
    return rows


def _edits(items: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Row by row, the least edits from an item to any stretch of a text. Code 0 equals no word."""
    step = np.arange(texts.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(items), len(step)), dtype=np.int32)
    for i in range(items.shape[1]):
        new = row + 1
        new[:, 1:] = np.minimum(new[:, 1:], row[:, :-1] + (texts != items[:, i:i + 1]))
        row = np.minimum.accumulate(new - step, axis=1) + step
    return row.min(axis=1)


def _finders(benchmark: DataFrame, similarity: float, recall: float, most_items: int, least_words: int = 1) -> Iterator[PassageFinder]:
    """Finders for at most about ``most_items`` items each, so that what is sent to tasks stays bounded."""
    items = benchmark.select("item_id", "text").filter("item_id is not null and text is not null").distinct()
    slices = max(1, math.ceil(items.count() / most_items))
    for i in range(slices):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == i).orderBy("item_id", "text").collect()
        yield PassageFinder([tuple(r) for r in own], similarity, recall, least_words)


def find_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, recall: float = 0.99,
                  most_items: int = 20_000) -> DataFrame:
    """One row for each document and benchmark item that it holds a passage of.

    ``benchmark`` has ``item_id`` and ``text``. Returns ``doc_id``, ``item_id``, ``first_word`` (about
    where it starts, from 0), ``edits`` (words inserted, deleted or replaced) and ``similarity``
    (1 - edits / words of the item), at least ``similarity``. Words are compared without ASCII signs
    and capitals. Null and empty texts hold nothing; items without id, text or
    words are left out. Items too short for an edit (of fewer than five words by default) are found word by word. A larger benchmark is searched in slices of ``most_items``, each in a pass
    of its own. Other columns are ignored; repeated rows of ``docs`` are reported each.
    """
    def search(finder: PassageFinder) -> DataFrame:
        sent = docs.sparkSession.sparkContext.broadcast(finder)

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            size = sent.value.size
            for whole in batches:
                for batch, texts in text_batches(whole, max_bytes=4 << 20):
                    found = sent.value.find(texts.to_pylist())
                    text, item, first, edits = (np.array([f[i] for f in found], dtype=np.int64) for i in range(4))
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": batch.column("doc_id").take(pa.array(text)),
                        "item_id": pa.array([sent.value.ids[i] for i in item], pa.int64()), "first_word": first, "edits": edits,
                        "similarity": 1 - edits / size[item]})

        kind = docs.schema["doc_id"].dataType.simpleString()
        return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {kind}, item_id long, first_word long, edits long, similarity double")

    return reduce(DataFrame.unionByName, map(search, _finders(benchmark, similarity, recall, most_items)))


def without_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, recall: float = 0.99,
                     most_items: int = 20_000, least_words: int = 5) -> DataFrame:
    """The rows of ``docs``, all columns, that hold no passage of a benchmark item (see ``find_passages``).

    Items of fewer than ``least_words`` words don't count, as they stand in texts that never saw a benchmark.
    """
    place = docs.columns.index("text")
    for finder in _finders(benchmark, similarity, recall, most_items, least_words):
        sent = docs.sparkSession.sparkContext.broadcast(finder)

        def work(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch, texts in text_batches(whole, place, max_bytes=4 << 20):
                    clean = np.ones(len(texts), dtype=bool)
                    clean[[f[0] for f in sent.value.find(texts.to_pylist())]] = False
                    yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(work, docs.schema)
    return docs
