"""Tokenise texts by encoding each distinct space-delimited piece once.

A byte-level tokeniser never joins a character that is not white space with a space after it,
so a text can be cut before such spaces and the pieces encoded apart. Natural text repeats its
pieces, so only new ones reach the encoder; ids of known ones are gathered from one flat array.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space directly before a space: such texts are cut with CUT instead of at every space.
SPACE_RUN = "[\\t-\\r\\x1c-\\x20\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}] "
CUT = re.compile(r"(?<=\S) ")

# Lower-cases ASCII letters and turns all other ASCII signs but digits into spaces; other bytes stay.
WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words(text: str) -> list[bytes]:
    """The words of a text without ASCII signs and capitals, as UTF-8."""
    return text.encode().translate(WORDS).split()


class _Codes(dict):
    """Numbers pieces in order of arrival and remembers the new ones."""

    def __init__(self) -> None:
        super().__init__()
        self.fresh: list[str | bytes] = []

    def __missing__(self, piece: str | bytes) -> int:
        self[piece] = code = len(self)
        self.fresh.append(piece)
        return code


class PieceEncoder:
    """Encodes texts through ``encode``, which maps a list of strings to (flat ids, ids per string).

    At most ``max_pieces`` pieces are remembered between calls, which bounds memory.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 max_pieces: int = 500_000) -> None:
        self.encode, self.max_pieces = encode, max_pieces
        self._reset()

    def _reset(self) -> None:
        self.codes = _Codes()
        self.flat = np.empty(1 << 16, dtype=np.uint32)
        self.used = 0
        self.starts = np.empty(0, dtype=np.int64)
        self.lengths = np.empty(0, dtype=np.int64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the offsets of each text in it (one more than texts)."""
        if len(self.codes) > self.max_pieces:
            self._reset()
        pieces, bounds = _cut(texts)
        if not len(pieces):
            return np.empty(0, dtype=np.uint32), np.zeros(len(texts) + 1, dtype=np.int64)
        distinct = pieces.dictionary_encode()
        known = self.codes.__getitem__
        names = distinct.dictionary.to_pylist()
        by_name = np.fromiter(map(known, names), dtype=np.int64, count=len(names))
        codes = by_name[distinct.indices.to_numpy()]
        firsts = pieces.take(pa.array(bounds[:-1])).to_pylist()  # no space stands before these
        codes[bounds[:-1]] = np.fromiter((known(p.encode()) for p in firsts), dtype=np.int64, count=len(firsts))
        self._learn()
        lengths = self.lengths[codes]
        ends = np.cumsum(lengths)
        total = int(ends[-1])
        at = np.repeat(self.starts[codes] - (ends - lengths), lengths)
        at += np.arange(total)
        return self.flat[at], np.concatenate([[0], ends[bounds[1:] - 1]])

    def _learn(self) -> None:
        fresh, self.codes.fresh = self.codes.fresh, []
        if not fresh:
            return
        ids, lengths = self.encode([p.decode() if isinstance(p, bytes) else " " + p for p in fresh])
        need = self.used + len(ids)
        if need > len(self.flat):
            grown = np.empty(max(need, 2 * len(self.flat)), dtype=np.uint32)
            grown[:self.used] = self.flat[:self.used]
            self.flat = grown
        self.flat[self.used:need] = ids
        self.starts = np.concatenate([self.starts, self.used + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.used = need


def _cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All pieces, and where each text's pieces start (every text has at least one, maybe empty)."""
    split = pc.split_pattern(texts, " ")
    runs = pc.match_substring_regex(texts, SPACE_RUN).to_numpy(zero_copy_only=False)
    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    pieces = split.flatten()
    if runs.any():
        bounds = np.concatenate([[0], np.cumsum(counts)])
        parts, done = [], 0
        for i in np.flatnonzero(runs):
            own = CUT.split(texts[i].as_py())
            parts += [pieces.slice(bounds[done], bounds[i] - bounds[done]), pa.array(own, type=pieces.type)]
            counts[i], done = len(own), i + 1
        pieces = pa.concat_arrays([*parts, pieces.slice(bounds[done])])
    return pieces, np.concatenate([[0], np.cumsum(counts)])


def text_batches(batch: pa.RecordBatch, column: str = "text", max_bytes: int = 4 << 20) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slices of ``batch`` with their texts, nulls as empty, each of about ``max_bytes`` or one long text."""
    texts = pc.fill_null(batch.column(column), "")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + max_bytes, side="right")))
        yield batch.slice(start, end - start), texts.slice(start, end - start)
        start = end
    pa.default_memory_pool().release_unused()  # Python workers live on between tasks
