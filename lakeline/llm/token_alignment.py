"""Align the tokens of two tokenizers over the bytes that they share.

Each tokenizer's tokens tile the same bytes. As matrices of tokens by bytes, A and B are kept in
compressed rows, and the row products of A with the transpose of B hold the bytes that each token of
A shares with each token of B: an entry is a link. Where a token of A and one of B end together, the
text can be cut, which gives groups. Products of the token-by-group matrices would list all pairs of
one group; only their number is taken, as a long group has more pairs than anyone can store.

Neither tokenizer joins a sign before a space with that space, so texts are cut into pieces there, and
each distinct piece is tokenised and aligned once for all its places.

A link's pair of ids counts in all documents. Groups of documents send the sums of their pairs in
packed arrays to buckets of ids (see ``key_exchange``), which add them up and answer with totals.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lakeline.llm.bpe import byte_letters
from lakeline.llm.key_exchange import bucket_bits, in_groups, packed, text_bytes, unpacked
from lakeline.llm.pieces import CUT

SPACE = "▁"  # stands for a space in the pieces of B
KNOWN = 300_000  # pieces that a worker remembers between groups
JOINED = 5_000  # new pieces that A encodes as one text
ROWS = 100_000  # rows of A that are multiplied at once
SENT_DOCS = 2_000
GROUP_BYTES = 6 << 20  # text that a worker tokenises at once
SIGNS = ",|;"  # after an id, after a group's last id of A, and after its last one of B
B_IDS = np.uint64(32)  # a pair's key holds A's id above B's, which has so many bits


@dataclass
class Rows:
    """A matrix of ones in compressed rows: row i has ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    def times(self, other: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Entries of the product with ``other`` as (row, column, value), in order.

        Each row gathers the rows of ``other`` that its columns name, and adds up equal columns.
        """
        sizes = np.diff(other.starts)[self.columns]
        ends = np.cumsum(sizes)
        if not len(ends) or not ends[-1]:
            return (np.empty(0, dtype=np.int64),) * 3
        at = np.repeat(other.starts[self.columns] - (ends - sizes), sizes) + np.arange(ends[-1])
        row = np.repeat(np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), sizes)
        width = int(other.columns.max()) + 1
        entries = row * width + other.columns[at]
        if (entries[1:] < entries[:-1]).any():
            entries.sort()
        first = np.flatnonzero(np.diff(entries, prepend=-1))
        return entries[first] // width, entries[first] % width, np.diff(first, append=len(entries))


def overlap_links(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a token of A and one of B that share bytes, from the offsets where tokens end."""
    links = [(np.empty(0, dtype=np.int64),) * 2]
    for first in range(0, len(a_ends), ROWS):
        ends = a_ends[first:first + ROWS]
        start = a_ends[first - 1] if first else 0
        a = Rows(np.concatenate([[0], ends - start]), np.arange(ends[-1] - start))
        b = np.searchsorted(b_ends, np.arange(start, ends[-1]), side="right")  # each byte's token
        row, column, _ = a.times(Rows(np.arange(len(b) + 1), b - b[0]))
        links.append((row + first, column + b[0]))
    return tuple(np.concatenate([x[i] for x in links]) for i in (0, 1))


class _Codes(dict):
    def __init__(self) -> None:
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = code = len(self)
        self.fresh.append(piece)
        return code


class PieceAligner:
    """Tokenises and aligns pieces of text, each with a space before it, and remembers them.

    ``counts`` has a row for each known piece: tokens of A and of B, groups, links, pairs within groups,
    and 1 if both tokenizers keep its bytes. ``groups`` has the ids of its groups as text, with a semicolon after each group.
    """

    def __init__(self, a_spec: str, b_model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks fill the cores
        spec = json.loads(a_spec) | {"added_tokens": []}  # special tokens in a text are text
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.a_bytes = [b""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            self.a_bytes[i] = bytes(letters[c] for c in token)
        self.a = Tokenizer.from_str(json.dumps(spec))
        self.b = SentencePieceProcessor(model_proto=b_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("the second tokenizer has tokens with a space inside, so texts can't be cut at spaces")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.b_space = self.b.piece_to_id(SPACE)
        self.written = [f"{i}{sign}" for i in range(max(len(self.a_bytes), len(pieces))) for sign in SIGNS]
        self._forget()

    def _forget(self) -> None:
        self.codes, self.groups = _Codes(), []
        self.counts = np.empty((0, 6), dtype=np.int64)
        self.links, self.link_piece = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)

    def read(self, texts: pa.ChunkedArray) -> list[np.ndarray]:
        """The codes of each text's pieces; none for texts that are empty or whose bytes a tokenizer changes."""
        if len(self.codes) > KNOWN:
            self._forget()
        codes = [np.fromiter(map(self.codes.__getitem__, CUT.split(t) if t else []), dtype=np.int64)
                 for t in pc.fill_null(texts, "").to_pylist()]
        self._learn()
        return [c if self.counts[c, 5].all() else c[:0] for c in codes]

    def _learn(self) -> None:
        fresh, self.codes.fresh = self.codes.fresh, []
        if not fresh:
            return
        whole = [(" " + p).encode() for p in fresh]
        sizes = np.fromiter(map(len, whole), dtype=np.int64, count=len(whole))
        a = self._tokens(self._encode_a(fresh), self.a_bytes)
        b = self._tokens([i for p, ids in zip(fresh, self.b.encode(fresh, num_threads=1)) for i in ids or [self.b_space]], self.b_bytes)
        kept = np.ones(len(fresh), dtype=bool)
        if any(b"".join(map(of.__getitem__, ids.tolist())) != b"".join(whole) for (ids, _), of in ((a, self.a_bytes), (b, self.b_bytes))):
            own = [(self.a.encode(" " + p, add_special_tokens=False).ids, self.b.encode(p) or [self.b_space]) for p in fresh]
            kept = np.array([all(b"".join(map(of.__getitem__, ids)) == w for ids, of in zip(x, (self.a_bytes, self.b_bytes))) for x, w in zip(own, whole)])
            a, b = (self._tokens([i for x, k in zip(own, kept) if k for i in x[side]], of) for side, of in ((0, self.a_bytes), (1, self.b_bytes)))
        (a_ids, a_ends), (b_ids, b_ends) = a, b
        ends = np.cumsum(sizes * kept)  # pieces without tokens end where the one before them does
        n_a, n_b = (np.diff(np.searchsorted(x, ends, side="right"), prepend=0) for x in (a_ends, b_ends))
        a_piece = np.repeat(np.arange(len(fresh)), n_a)
        row, column = overlap_links(a_ends, b_ends)
        piece = a_piece[row]
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_cuts, b_cuts = (np.searchsorted(x, cuts) + 1 for x in (a_ends, b_ends))
        a_sizes, b_sizes = (np.diff(x, prepend=0) for x in (a_cuts, b_cuts))
        cut_piece = a_piece[a_cuts - 1]

        def total(of: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
            return np.bincount(of, values, minlength=len(fresh)).astype(np.int64)

        new = [n_a, n_b, total(cut_piece), total(piece), total(cut_piece, a_sizes * b_sizes), kept.astype(np.int64)]
        # Each group is written as its ids of A and then those of B, every id with the sign after it.
        signs = np.zeros(len(a_ids) + len(b_ids), dtype=np.int64)
        ids = np.empty_like(signs)
        ids[np.arange(len(a_ids)) + np.repeat(b_cuts - b_sizes, a_sizes)] = a_ids
        ids[np.arange(len(b_ids)) + np.repeat(a_cuts, b_sizes)] = b_ids
        signs[a_cuts + b_cuts - b_sizes - 1], signs[a_cuts + b_cuts - 1] = 1, 2
        written = list(map(self.written.__getitem__, (ids * len(SIGNS) + signs).tolist()))
        bounds = [0, *np.cumsum(n_a + n_b).tolist()]
        self.groups += ["".join(written[i:j]) for i, j in zip(bounds, bounds[1:])]
        known = len(self.counts)
        self.counts = np.concatenate([self.counts, np.stack(new, axis=1)])
        self.links = np.concatenate([self.links, a_ids[row].astype(np.uint64) << B_IDS | b_ids[column].astype(np.uint64)])
        self.link_piece = np.concatenate([self.link_piece, piece + known])

    def _encode_a(self, pieces: list[str]) -> list[int]:
        """Ids of A of all pieces. The library works faster on a few long texts than on many short ones."""
        runs, start = [], 0
        for i, piece in enumerate(pieces, 1):
            if i - start >= JOINED or i == len(pieces) or not piece or piece[-1].isspace():  # white space would join with the next piece
                runs.append(" " + " ".join(pieces[start:i]))
                start = i
        return [i for e in self.a.encode_batch_fast(runs, add_special_tokens=False) for i in e.ids]

    @staticmethod
    def _tokens(ids: list[int], of: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids as an array, and the byte offset where each token ends."""
        flat = np.array(ids, dtype=np.int64)
        return flat, np.cumsum(np.fromiter(map(len, of), dtype=np.int64, count=len(of))[flat])


@lru_cache(maxsize=1)
def _aligner(a_spec: str, b_model: bytes) -> PieceAligner:
    """One in each Python worker, shared by its tasks."""
    return PieceAligner(a_spec, b_model)


def _add_up(table: pa.Table) -> pa.Table:
    """Totals of the pairs of one bucket of B's ids, and whether each is the highest of its id of B."""
    keys, bounds = unpacked(table.column("keys"), "<u8")
    counts, _ = unpacked(table.column("counts"), "<i8")
    pairs, at = np.unique(keys, return_inverse=True)
    total = np.zeros(len(pairs), dtype=np.int64)
    np.add.at(total, at, counts)
    b = (pairs & np.uint64((1 << 32) - 1)).astype(np.int64)
    highest = np.zeros(int(b.max()) + 1, dtype=np.int64)
    np.maximum.at(highest, b, total)
    total, best = total[at], (total == highest[b])[at]
    cut = list(zip(bounds[:-1], bounds[1:]))
    return pa.table({"part": table.column("part"), "keys": table.column("keys"),
                     "totals": pa.array([total[i:j].tobytes() for i, j in cut], pa.binary()),
                     "best": pa.array([best[i:j].tobytes() for i, j in cut], pa.binary())})


def align_tokens(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Align the tokens of byte-level BPE ``a_file`` (JSON) with those of SentencePiece model ``b_file``.

    Both see each text after a space. Returns for every row ``doc_id``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links``, ``n_shared`` (pairs of tokens within one group), ``n_best`` (links whose pair of ids
    counts highest for its id of B in all documents, ties included), ``count_sum`` (these counts over all
    links) and ``groups``: ids of A, ``|`` and ids of B, each joined by commas, the groups by ``;``.

    Special tokens in a text are text. Null and empty texts, and texts whose bytes a tokenizer doesn't
    keep, have zeros, no groups, and add nothing to the counts. Repeated rows count each time. Other
    columns are ignored. The tokenizers' files, whose size doesn't depend on the data, go to every task.
    """
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        sent = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    total_bytes = text_bytes(docs)
    buckets = 1 << bucket_bits(total_bytes)

    def count(table: pa.Table) -> pa.Table:
        own = _aligner(*sent.value)
        codes = own.read(table.column("text"))
        uses = np.bincount(np.concatenate(codes), minlength=len(own.counts))[own.link_piece]
        links, uses = own.links[uses > 0], uses[uses > 0]
        keys, at = np.unique(links, return_inverse=True)
        counts = np.zeros(len(keys), dtype=np.int64)
        np.add.at(counts, at, uses)
        bucket = (keys & np.uint64((1 << 32) - 1)).astype(np.int64) % buckets
        order = np.argsort(bucket, kind="stable")
        return packed(table.column("part")[0].as_py(), bucket[order], keys=keys[order], counts=counts[order])

    def align(table: pa.Table, totals: pa.Table) -> pa.Table:
        own = _aligner(*sent.value)
        codes = own.read(table.column("text"))
        (keys, _), (total, _), (best, _) = (unpacked(totals.column(c), t) for c, t in (("keys", "<u8"), ("totals", "<i8"), ("best", "?")))
        order = np.argsort(keys)
        per_piece = np.zeros((len(own.counts), 2), dtype=np.int64)
        if len(keys):
            # Pieces that only other groups of documents hold get wrong sums here, and are not used.
            at = order[np.minimum(np.searchsorted(keys[order], own.links), len(keys) - 1)]
            for i, values in enumerate((best, total)):
                np.add.at(per_piece[:, i], own.link_piece, values[at])
        sums = np.concatenate([own.counts[:, :5], per_piece], axis=1)
        rows = np.stack([sums[c].sum(axis=0) for c in codes])
        names = ("n_a", "n_b", "n_groups", "n_links", "n_shared", "n_best", "count_sum")
        parts = []
        for i in range(0, len(codes), SENT_DOCS):
            parts.append(pa.table({
                "doc_id": table.column("doc_id").slice(i, SENT_DOCS).combine_chunks(), **{n: rows[i:i + SENT_DOCS, k] for k, n in enumerate(names)},
                "groups": pa.array(["".join(map(own.groups.__getitem__, c.tolist()))[:-1] for c in codes[i:i + SENT_DOCS]], pa.string())}))
        return pa.concat_tables(parts)

    by_part = in_groups(docs, total_bytes, GROUP_BYTES).groupBy("part")
    totals = (by_part.applyInArrow(count, "part long, bucket long, keys binary, counts binary")
              .groupBy("bucket").applyInArrow(_add_up, "part long, keys binary, totals binary, best binary"))
    return by_part.cogroup(totals.groupBy("part")).applyInArrow(
        align, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, "
               "n_shared long, n_best long, count_sum long, groups string")
