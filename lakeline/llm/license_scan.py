"""Find licence notices in documents with a generalised suffix automaton of licence words.

The automaton accepts every run of words that stands in any notice or phrase. A document streamed
through it yields matching statistics: how many words up to each place stand somewhere in the
templates. Long matches that follow each other in a document and in one template are chained, and
the share of the template that a chain covers tells how sure the finding is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeline.llm.license_templates import NOTICES, PHRASES
from lakeline.llm.pieces import text_batches, words

@dataclass
class _State:
    length: int
    link: int = -1
    next: dict[int, int] = field(default_factory=dict)
    ends: dict[int, int] = field(default_factory=dict)  # template: the first place where these words end in it
    phrases: tuple[int, ...] = ()  # phrases that end wherever this state is reached at full length


class LicenceAutomaton:
    """Matches word lists against phrases (label by phrase) and notices (label and text)."""

    def __init__(self, phrases: dict[str, str], notices: list[tuple[str, str]], least_words: int = 4,
                 least_share: float = 0.6, widest_gap: int = 12) -> None:
        self.least_words, self.least_share, self.widest_gap = least_words, least_share, widest_gap
        texts = [*phrases, *(text for _, text in notices)]
        self.labels = [*phrases.values(), *(label for label, _ in notices)]
        self.phrase_count = len(phrases)
        self.vocabulary: dict[bytes, int] = {}
        self.sizes: list[int] = []
        self.states = [_State(0)]
        for template, text in enumerate(texts):
            codes = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text)]
            self.sizes.append(len(codes))
            last = 0
            for end, code in enumerate(codes):
                last = self._extend(last, code)
                at = last
                while at > 0 and template not in self.states[at].ends:
                    self.states[at].ends[template] = end
                    at = self.states[at].link
        for state in sorted(self.states[1:], key=lambda s: s.length):
            own = tuple(p for p in range(self.phrase_count) if state.ends.get(p) == self.sizes[p] - 1 and state.length == self.sizes[p])
            state.phrases = self.states[state.link].phrases + own

    def _extend(self, last: int, code: int) -> int:
        """The state of the words of ``last`` and one more; built on first use."""
        states = self.states
        if (known := states[last].next.get(code)) is not None:
            return known if states[known].length == states[last].length + 1 else self._split(last, known, code)
        states.append(_State(states[last].length + 1))
        new, at = len(states) - 1, last
        while at >= 0 and code not in states[at].next:
            states[at].next[code] = new
            at = states[at].link
        if at < 0:
            states[new].link = 0
        else:
            target = states[at].next[code]
            states[new].link = target if states[target].length == states[at].length + 1 else self._split(at, target, code)
        return new

    def _split(self, at: int, target: int, code: int) -> int:
        """Give the shorter words of ``target`` a state of their own, one word longer than ``at``."""
        states, old = self.states, self.states[target]
        states.append(_State(states[at].length + 1, old.link, dict(old.next), dict(old.ends)))
        shorter = len(states) - 1
        old.link = shorter
        while at >= 0 and states[at].next.get(code) == target:
            states[at].next[code] = shorter
            at = states[at].link
        return shorter

    def scan(self, text: str) -> tuple[int, list[tuple[str, int]], list[tuple[str, int, int, float]]]:
        """Number of words, phrases as (label, first word), notices as (label, first word, end, share covered)."""
        found = words(text)
        codes = np.fromiter(map(self.vocabulary.get, found, repeat(0)), dtype=np.int32, count=len(found))
        known = np.flatnonzero(codes)
        places: list[tuple[str, int]] = []
        matches: list[tuple[int, int, int]] = []  # end, words, state
        if len(known) > 1:
            breaks = np.flatnonzero(np.diff(known) > 1)
            firsts, lasts = known[np.concatenate([[0], breaks + 1])], known[np.concatenate([breaks, [len(known) - 1]])]
            longer = lasts > firsts
            for first, last in zip(firsts[longer].tolist(), lasts[longer].tolist()):
                self._stream(codes[first:last + 1].tolist(), first, places, matches)
        return len(found), places, self._chains(matches)

    def _stream(self, codes: list[int], first: int, places: list[tuple[str, int]], matches: list[tuple[int, int, int]]) -> None:
        states, at, length = self.states, 0, 0
        for i, code in enumerate(codes):
            before, had = at, length
            while at and code not in states[at].next:
                at = states[at].link
                length = states[at].length
            at = states[at].next.get(code, 0)
            length = length + 1 if at else 0
            if length <= had and had >= self.least_words:
                matches.append((first + i - 1, had, before))
            for p in states[at].phrases if length == states[at].length else self._shorter(at, length):
                places.append((self.labels[p], first + i + 1 - self.sizes[p]))
        if length >= self.least_words:
            matches.append((first + len(codes) - 1, length, at))

    def _shorter(self, at: int, length: int) -> list[int]:
        return [p for p in self.states[at].phrases if self.sizes[p] <= length]

    def _chains(self, matches: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Chains of matches in order in the document and in one template, each as a finding."""
        open_: dict[int, list[int]] = {}  # template: first word, end, end in the template, words covered
        found = []

        def close(template: int) -> None:
            first, end, _, covered = open_.pop(template)
            if (share := covered / self.sizes[template]) >= self.least_share:
                found.append((self.labels[template], first, end, share))

        for end, length, state in matches:
            for template, there in self.states[state].ends.items():
                if template < self.phrase_count:
                    continue
                chain = open_.get(template)
                if chain and (there <= chain[2] or end - length - chain[1] > self.widest_gap):
                    close(template)
                    chain = None
                if chain:
                    chain[3] += min(length, there - chain[2], end - chain[1])
                    chain[1:3] = end, there
                else:
                    open_[template] = [end - length + 1, end, there, length]
        for template in list(open_):
            close(template)
        return sorted(found, key=lambda f: (f[1], f[2], f[0]))


def scan_licences(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Licence phrases and notices in every text.

    Returns ``doc_id``, ``n_words``, ``phrases`` (label and first word of each place where a phrase
    stands) and ``notices`` (label, first and last word, and the share of the template covered), for
    every row, repeated ones too. Words count from 0. Null and empty texts have no words. Other
    columns of ``docs`` are ignored.
    """
    place = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64())]))
    span = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("share", pa.float64())]))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LicenceAutomaton(phrases, notices)
        for whole in batches:
            for batch, texts in text_batches(whole):
                counts, places, spans = zip(*map(automaton.scan, texts.to_pylist()))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id"), "n_words": pa.array(counts, pa.int64()),
                    "phrases": pa.array([[dict(zip(("label", "first_word"), p)) for p in row] for row in places], place),
                    "notices": pa.array([[dict(zip(("label", "first_word", "last_word", "share"), s)) for s in row] for row in spans], span)})

    return docs.select("doc_id", "text").mapInArrow(
        work, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, phrases array<struct<label string, first_word long>>, "
              "notices array<struct<label string, first_word long, last_word long, share double>>")
