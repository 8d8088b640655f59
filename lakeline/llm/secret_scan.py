"""Find secrets in documents: by known patterns, and by a character network over further candidates.

The network is a convolution over the characters of a candidate and of the text before it, with the
highest response of each filter on either side going into one logistic output. It is trained on
labelled findings, its output is calibrated on findings held back, and its threshold is the highest
one that still finds a wanted share of the secrets among these.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.llm.pieces import text_batches

# Patterns of known kinds, in the order in which spans with one start are listed, and the least length
# of the part that counts.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "likely")
LEAST_ASSIGNED, LEAST_ACCESS = 6, 20
# Anything else that could be a key: long, with letters and digits.
KEY = r"(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}"
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])" + KEY)
REST = re.compile(r"[+/_=-]*+(" + KEY + ")")  # what a known span leaves of a candidate, behind the signs that part them

BEFORE, INSIDE, AFTER, FILTERS, WIDE = 20, 44, 8, 24, 5
LENGTH = BEFORE + INSIDE
FINDINGS_PER_TASK = 16_000
# Each byte as one of 97 signs, and as one of 8 types: other, white space, sign, digit, a-f, g-z, A-F, G-Z.
SIGN = np.array([b - 31 if 32 <= b < 127 else 0 for b in range(256)], dtype=np.int64)
TYPE = np.array([1 if b in b" \t\n\r" else 3 if 48 <= b < 58 else 4 if 97 <= b < 103 else 5 if 103 <= b < 123 else
                 6 if 65 <= b < 71 else 7 if 71 <= b < 91 else 2 if 32 < b < 127 else 0 for b in range(256)], dtype=np.int64)
INPUTS = 97 + 8


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all matches of the known patterns, without overlaps within a kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED] if ":" in text or "=" in text else []
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def overlapping(spans: list[tuple[int, ...]]) -> Callable[[int, int], list[tuple[int, ...]]]:
    """A search for the ``spans`` (sorted; first start, last end) that share characters with a place."""
    starts, reach = [s[0] for s in spans], list(accumulate((s[-1] for s in spans), max))
    return lambda start, end: [s for s in spans[bisect_right(reach, start):bisect_left(starts, end)] if s[-1] > start]


def candidates(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Where further keys could stand: candidates, or what the known ``spans`` leave of them on either side."""
    known = overlapping(spans)
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        own = known(start, end)
        if not own:
            yield start, end
            continue
        for a, _, b in [*own, (end, 0, end)]:
            if a > start and (rest := REST.match(text, start, a)):
                yield rest.span(1)
            start = max(start, b)


def window_starts(start: int, end: int) -> range:
    """Where the windows of a candidate start; each overlaps the next by half, and the last reaches past the end."""
    return range(start, max(start + 1, end + AFTER - INSIDE // 2), INSIDE // 2)


def windows(text: str, start: int, end: int) -> list[bytes]:
    """What the network sees of a candidate: each window has some characters before it, and what follows the candidate."""
    return [text[max(0, at - BEFORE):at].encode("latin-1", "replace").rjust(BEFORE, b"\0")
            + text[at:min(end + AFTER, at + INSIDE)].encode("latin-1", "replace").ljust(INSIDE, b"\0") for at in window_starts(start, end)]


def labelled_windows(text: str, start: int, end: int, secrets: list[tuple[int, int]]) -> list[tuple[bytes, bool]]:
    """The windows of a candidate that hold none of a secret, or a whole one or half a window of it."""
    found, near = [], overlapping(secrets)
    for at, seen in zip(window_starts(start, end), windows(text, start, end)):
        shared = [(min(b, at + INSIDE) - max(a, at), b - a) for a, b in near(at, at + INSIDE)]
        if all(n <= 0 for n, _ in shared) or any(n >= min(size, INSIDE // 2) for n, size in shared):
            found.append((seen, any(n > 0 for n, _ in shared)))
    return found


@dataclass
class SecretNet:
    """Weights of the network; scores are calibrated by ``scale`` and ``shift``."""

    filters: np.ndarray  # place in the filter x input x filter
    bias: np.ndarray
    out: np.ndarray
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5
    let_through: float = 0.0  # share of harmless findings, among those held back, that reach the threshold

    def _peaks(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest response of each filter before and inside the candidate, and where it is."""
        signs, types = SIGN[windows], 97 + TYPE[windows]
        steps = LENGTH - WIDE + 1
        response = sum(self.filters[k][signs[:, k:k + steps]] + self.filters[k][types[:, k:k + steps]] for k in range(WIDE)) + self.bias
        parts = (response[:, :BEFORE - WIDE + 1], response[:, BEFORE - WIDE + 1:])
        at = np.concatenate([parts[0].argmax(axis=1), parts[1].argmax(axis=1) + BEFORE - WIDE + 1], axis=1)
        both = np.concatenate([p.max(axis=1) for p in parts], axis=1)
        return np.maximum(both, 0), at

    def raw(self, windows: np.ndarray) -> np.ndarray:
        return np.concatenate([self._peaks(windows[i:i + 2048])[0] @ self.out[:-1] + self.out[-1] for i in range(0, len(windows), 2048)])

    def score(self, windows: list[bytes]) -> np.ndarray:
        """How likely each window holds a secret, from 0 to 1."""
        if not windows:
            return np.empty(0)
        seen = np.frombuffer(b"".join(windows), dtype=np.uint8).reshape(-1, LENGTH)
        return 1 / (1 + np.exp(-np.clip(self.scale * self.raw(seen) + self.shift, -30, 30)))


def made_findings(count: int, random: np.random.Generator) -> list[tuple[bytes, bool]]:
    """Windows of ``count`` made-up findings: random keys of common forms, and harmless strings that look like them.

    A third of either stand at the end of a path.
    """
    def letters(signs: str, n: int) -> str:
        return "".join(np.array(list(signs))[random.integers(len(signs), size=n)])

    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    mixed = lower + lower.upper() + digits
    names = ["key", "auth", "credential", "private_key", "access_key", "bearer", "pwd", "client_secret", "signature"]
    plain = ["order", "version", "file", "see", "page", "from", "host", "model", "invoice", "build", "at"]
    secret = [lambda: letters(mixed + "+/", 40), lambda: letters(mixed, 32), lambda: "ghp_" + letters(mixed, 36), lambda: "sk-" + letters(mixed, 32),
              lambda: "eyJ" + letters(mixed + "_-", 50), lambda: letters(digits + "abcdef", int(random.choice([32, 40, 64])))]
    harmless = [lambda: "-".join(letters(lower, int(random.integers(3, 9))) for _ in range(4)) + letters(digits, 2),
                lambda: "/".join(letters(lower, int(random.integers(3, 9))) for _ in range(4)) + "/" + letters(digits, 3),
                lambda: "20" + letters(digits, 2) + "-01-" + letters(digits, 2) + "T" + letters(digits, 6) + "Z",
                lambda: letters(lower, 12) + "_v" + letters(digits, 1) + "_" + letters(lower, 6), lambda: letters(digits, 18) + "x",
                lambda: letters(lower, int(random.integers(15, 25))) + letters(digits, 1)]
    found = []
    for i in range(count):
        makers, before = (secret, names) if i % 2 else (harmless, plain)
        value = makers[int(random.integers(len(makers)))]()
        lead = letters(lower, 8) + " " + before[int(random.integers(len(before)))] + str(random.choice([" ", "=", ": ", ' = "']))
        path = "".join(letters(lower, int(random.integers(3, 10))) + "/" for _ in range(int(random.integers(2, 12)))) if random.random() < 1 / 3 else ""
        start, end = len(lead + path), len(lead + path + value)
        found += labelled_windows(lead + path + value + " " + letters(lower, 8), len(lead), end, [(start, end)] if i % 2 else [])
    return found


def untrained(random: np.random.Generator) -> SecretNet:
    return SecretNet(random.normal(0, 0.1, (WIDE, INPUTS, FILTERS)), np.zeros(FILTERS), random.normal(0, 0.1, 2 * FILTERS + 1))


def as_arrays(findings: list[tuple[bytes, bool]]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(w for w, _ in findings), dtype=np.uint8).reshape(-1, LENGTH), np.array([y for _, y in findings], dtype=np.float64)


def learn(net: SecretNet, seen: np.ndarray, truth: np.ndarray, used: np.ndarray, random: np.random.Generator, rounds: int, rate: float = 0.01) -> None:
    """Move the weights of ``net`` by ``rounds`` passes over the windows whose numbers are in ``used``."""
    weights = [net.filters, net.bias, net.out]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(rounds):
        for rows in np.array_split(random.permutation(used), max(1, len(used) // 64)):
            peaks, at = net._peaks(seen[rows])
            error = (1 / (1 + np.exp(-np.clip(peaks @ net.out[:-1] + net.out[-1], -30, 30))) - truth[rows]) / len(rows)
            back = error[:, None] * net.out[:-1] * (peaks > 0)
            slopes = [np.zeros_like(net.filters), back.reshape(len(rows), 2, FILTERS).sum(axis=(0, 1)), np.append(error @ peaks, error.sum())]
            which = np.tile(np.arange(FILTERS), 2)[None, :]
            for k in range(WIDE):
                own = seen[rows[:, None], at + k]
                np.add.at(slopes[0][k], (SIGN[own], which), back)
                np.add.at(slopes[0][k], (97 + TYPE[own], which), back)
            step += 1
            for w, slope, mean, square in zip(weights, slopes, means, squares):  # Adam
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)


def calibrate(net: SecretNet, raw: np.ndarray, truth: np.ndarray, count: np.ndarray, recall: float) -> None:
    """Set the scale, shift and threshold of ``net`` from outputs that it gave ``count`` times for findings held back."""
    for _ in range(200):  # logistic calibration by gradient steps
        gap = 1 / (1 + np.exp(-np.clip(net.scale * raw + net.shift, -30, 30))) - truth
        net.scale, net.shift = (max(0.05, net.scale - 0.05 * float(np.average(gap * raw, weights=count))),
                                net.shift - 0.05 * float(np.average(gap, weights=count)))
    scores = 1 / (1 + np.exp(-np.clip(net.scale * raw + net.shift, -30, 30)))
    secret = truth == 1
    order = np.argsort(scores[secret])
    upto = np.cumsum(count[secret][order])
    if len(upto):
        net.threshold = float(scores[secret][order][np.searchsorted(upto, int((1 - recall) * upto[-1]), side="right")])
    net.let_through = float(np.average(scores[~secret] >= net.threshold, weights=count[~secret])) if (~secret).any() else 0.0


def train(findings: list[tuple[bytes, bool]], recall: float = 0.98, rounds: int = 6, seed: int = 5) -> SecretNet:
    """Fit the network on labelled windows; a quarter of them calibrates it and sets the threshold."""
    random = np.random.default_rng(seed)
    seen, truth = as_arrays(findings)
    order = random.permutation(len(seen))
    held, used = order[:len(order) // 4], order[len(order) // 4:]
    net = untrained(random)
    learn(net, seen, truth, used, random, rounds)
    calibrate(net, net.raw(seen[held]), truth[held], np.ones(len(held)), recall)
    return net


def labelled_findings(docs: DataFrame) -> DataFrame:
    """The different windows (``window``, ``secret``) of all candidates in all documents, labelled by the known patterns.

    ``held`` marks the quarter that is kept from training.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_batches(batch):
                found = set()
                for text in texts.to_pylist():
                    known = overlapping(known_spans(text))
                    for m in CANDIDATE.finditer(text):
                        found.update(labelled_windows(text, m.start(), m.end(), [(a, b) for a, _, b in known(*m.span())]))
                yield pa.RecordBatch.from_pydict({"window": pa.array([w for w, _ in found], pa.binary()), "secret": pa.array([y for _, y in found], pa.bool_())})

    found = docs.select("doc_id", "text").mapInArrow(work, "window binary, secret boolean").distinct()
    return found.withColumn("held", F.pmod(F.xxhash64("window"), F.lit(4)) == 0)


def fit(docs: DataFrame, recall: float = 0.98, rounds: int = 3) -> SecretNet:
    """A network trained on all findings of ``docs`` (see ``labelled_findings``) and on made-up ones of other forms.

    It starts from the made-up ones. In each round every task goes on with its share of the findings and with the
    made-up ones, and the next round starts from the mean of their weights. Findings held back calibrate it.
    """
    made = made_findings(4_000, np.random.default_rng(3))
    net = train(made, recall)
    findings = labelled_findings(docs).checkpoint()
    count = findings.count()
    if not count:
        return net
    findings = findings.repartition(-(-count // FINDINGS_PER_TASK), "window").checkpoint()
    shape, ends = net.filters.shape, np.cumsum([net.filters.size, net.bias.size])

    for turn in range(rounds):
        def go_on(batches: Iterator[pa.RecordBatch], net: SecretNet = net, turn: int = turn) -> Iterator[pa.RecordBatch]:
            own = sorted((w, y) for b in batches for w, y in zip(b.column("window").to_pylist(), b.column("secret").to_pylist()))
            if own:
                seen, truth = as_arrays(own + made)
                learn(net, seen, truth, np.arange(len(seen)), np.random.default_rng(turn), 1, 0.003)
                weights = np.concatenate([net.filters.ravel(), net.bias, net.out])
                # Whole numbers have the same sum in any order.
                yield pa.RecordBatch.from_pydict({"place": np.arange(len(weights)), "total": np.round(weights * len(own) * 2 ** 24).astype(np.int64),
                                                  "n": np.full(len(weights), len(own))})

        sums = (findings.where("not held").mapInArrow(go_on, "place long, total long, n long").groupBy("place")
                .agg((F.sum("total") / F.sum("n")).alias("mean")).orderBy("place").collect())
        if sums:
            filters, bias, out = np.split(np.array([r["mean"] for r in sums]) / 2 ** 24, ends)
            net = SecretNet(filters.reshape(shape), bias, out)

    def outputs(batches: Iterator[pa.RecordBatch], net: SecretNet = net) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                seen, _ = as_arrays([(w, False) for w in b.column("window").to_pylist()])
                yield pa.RecordBatch.from_pydict({"step": np.floor(np.clip(net.raw(seen), -64, 64) * 64).astype(np.int64), "secret": b.column("secret")})

    # Outputs are counted in steps of 1/64, so that few rows reach the driver.
    held = findings.where("held").mapInArrow(outputs, "step long, secret boolean").groupBy("step", "secret").count().orderBy("step", "secret").collect()
    seen, truth = as_arrays(made)
    calibrate(net, np.concatenate([[r["step"] / 64 for r in held], net.raw(seen)]), np.concatenate([[float(r["secret"]) for r in held], truth]),
              np.concatenate([[r["count"] for r in held], np.ones(len(made))]), recall)
    return net


def find_in(texts: list[str], net: SecretNet) -> list[list[tuple[int, int, int, float]]]:
    """(start, kind, end, score) of all secrets of each text; all known spans, and candidates over the threshold."""
    known = [known_spans(t) for t in texts]
    more = [(i, a, b) for i, t in enumerate(texts) for a, b in candidates(t, known[i])]
    places = [(i, a, kind, b) for i, spans in enumerate(known) for a, kind, b in spans] + [(i, a, 3, b) for i, a, b in more]
    seen = [windows(texts[i], a, b) for i, a, _, b in places]
    firsts = np.cumsum([0, *map(len, seen)])[:-1]
    scores = np.maximum.reduceat(net.score([w for own in seen for w in own]), firsts) if places else np.empty(0)
    found: list[list[tuple[int, int, int, float]]] = [[] for _ in texts]
    for (i, a, kind, b), score in zip(places, scores.tolist()):
        if kind < 3 or score >= net.threshold:
            found[i].append((a, kind, b, score))
    return [sorted(f) for f in found]


def scan_secrets(docs: DataFrame, net: SecretNet) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, score) of every row of ``docs``.

    ``kind`` is one of KINDS, ``likely`` for what only the network found. Places count characters from 0,
    ends excluded. Null and empty texts have no spans. Other columns are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, texts in text_batches(whole):
                spans = [[{"kind": KINDS[k], "start": a, "end": b, "score": s} for a, k, b, s in f] for f in find_in(texts.to_pylist(), net)]
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "spans": pa.array(spans, kind)})

    return docs.select("doc_id", "text").mapInArrow(
        work, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans array<struct<kind string, start long, end long, score double>>")


def redact(docs: DataFrame, net: SecretNet, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all rows and other columns stay."""
    place = docs.columns.index("text")

    def clean(text: str, spans: list[tuple[int, int, int, float]]) -> str:
        out, done = [], 0
        for start, _, end, _ in spans:
            if start >= done:
                out += [text[done:start], mark]
            done = max(done, end)
        return "".join([*out, text[done:]])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, filled in text_batches(whole, place):
                texts = filled.to_pylist()
                cleaned = pa.array(map(clean, texts, find_in(texts, net)), batch.column(place).type, mask=batch.column(place).is_null().to_numpy(zero_copy_only=False))
                yield batch.set_column(place, batch.schema.field(place), cleaned)

    return docs.mapInArrow(work, docs.schema)
