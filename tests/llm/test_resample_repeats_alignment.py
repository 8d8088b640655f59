"""Resampling, repeated passages and token alignment against plain versions of the same rules."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from lakeline.llm import importance, queries, repeated_passages, token_alignment

TEXT = "doc_id long, text string, score double, part string, rank int, n_words int"  # with names that operators use


def table(spark, rows, parts=4):
    return spark.createDataFrame([(i, t, 0.5, "x", 1, 2) for i, t in rows], TEXT).repartition(parts)


# ---- resampling ---------------------------------------------------------------------------

def plain_resample(docs, target, percent, seed, buckets, longest, least):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [crc32(r.encode()) % buckets for r in runs]

    own = [(i, *features(t)) for i, t in docs]
    s = Counter(b for _, _, f in own for b in f)
    t = Counter(b for _, text in target for b in features(text)[1])
    s_all, t_all = sum(s.values()), sum(t.values())

    def gain(b):
        return math.floor(1000 * math.log((t[b] + 1) * (s_all + buckets) / ((s[b] + 1) * (t_all + buckets))))

    rows = {}
    for i, n, f in own:
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f))
        rows[i] = [n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))]
    able = sorted((i for i in rows if rows[i][0] >= least), key=lambda i: (-rows[i][3], i))
    rank = {i: k for k, i in enumerate(able[:len(able) * percent // 100], 1)}
    return {i: (*r[1:], rank.get(i)) for i, r in rows.items()}


@pytest.mark.parametrize("percent, longest, buckets", [(10, 1, 10_000), (37, 3, 50), (100, 1, 7), (0, 1, 10)])
def test_resample_matches_plain_version(spark, percent, longest, buckets):
    rng = random.Random(percent)
    words = ["Tree", "tree", "déjà", "42", "a-b", "Öl", "x", "the", "MODEL", "日本"]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([0, 3, 20, 21, 60])))) for i in range(300)] + [(900, None), (901, ""), (902, "x\x00y " * 3000)]
    target = [(i, " ".join(rng.choices(words[:4], k=30))) for i in range(20)] + [(50, None)]
    got = importance.resample(table(spark, docs), table(spark, target), percent, 7, buckets, longest).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == plain_resample(docs, target, percent, 7, buckets, longest, 20)


def test_resample_ties_repeated_rows_and_missing_ids(spark):
    docs = [(5, "w " * 30)] * 40 + [(i, "w " * 30) for i in range(100, 110)] + [(None, "w " * 30)]
    rows = importance.resample(table(spark, docs), table(spark, []), 50, 1).collect()
    assert len(rows) == 51
    assert sorted(r.rank for r in rows if r.rank) == list(range(1, 26))
    assert all(r.score is None and r.rank is None for r in rows if r.doc_id is None)
    assert importance.resample(table(spark, []), table(spark, []), 50, 1).collect() == []


def test_cutoff_search_counts_exactly(spark):
    values = [-5, -5, 0, 0, 0, 3, 900_000_000_000, 7]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    for wanted in range(1, len(values) + 1):
        least, above = importance.largest_from(rows, rows.v, wanted)
        assert least == sorted(values, reverse=True)[wanted - 1] and above == sum(v > least for v in values)


# ---- repeated passages ------------------------------------------------------------------------

def plain_removal(docs, size):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in docs}
    seen = Counter(tuple(w[p:p + size]) for w in words.values() for p in range(len(w) - size + 1))
    out = {}
    for i, w in words.items():
        gone = {k for p in range(len(w) - size + 1) if seen[tuple(w[p:p + size])] > 1 for k in range(p, p + size)}
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


@pytest.mark.parametrize("size", [1, 2, 5, 8, 35])
def test_removed_windows_match_plain_version(spark, size):
    rng = random.Random(size)
    def some(n, letters="abcdefgh"):
        return "".join(rng.choice(letters) + rng.choice([" ", "  ", "\n", "\x1f", "  "]) for _ in range(n))
    passages = [some(k, "klmnopqrst") for k in (4, 34, 35, 36, 90)]
    docs = [(i, some(rng.choice([0, 1, 5, 60])) + rng.choice(passages) + some(rng.choice([0, 7, 30]))) for i in range(150)]
    docs += [(900, None), (901, ""), (902, "z " * 400), (903, docs[3][1]), (904, "\t\n")]
    got = repeated_passages.remove_repeats(table(spark, docs), size).collect()
    assert {r.doc_id: (r.n_words, sum(x.end - x.start for x in r.removed), r.text) for r in got} == plain_removal(docs, size)


def test_repeated_rows_lose_their_text_and_empty_tables_stay_empty(spark):
    text = " ".join(map(str, range(50)))
    rows = repeated_passages.remove_repeats(table(spark, [(None, text), (1, text), (1, text), (2, "alone " + text[:20])])).collect()
    assert sorted((r.doc_id or 0, len(r.text) == 0) for r in rows) == [(0, True), (1, True), (1, True), (2, False)]
    assert repeated_passages.remove_repeats(table(spark, [])).collect() == []


def test_texts_are_shuffled_once(spark):
    out = repeated_passages.remove_repeats(table(spark, [(i, "a b c") for i in range(9)]), 3)
    out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("ReusedExchange") == 2


# ---- token alignment ------------------------------------------------------------------------

def plain_alignment(docs, a_file, b_file):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    from lakeline.llm.bpe import byte_letters
    a, b, letters = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file), byte_letters()
    a.encode_special_tokens = True

    def b_piece(i):
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    found, count = {}, Counter()
    for i, text in docs:
        x = a.encode(" " + (text or ""), add_special_tokens=False).ids
        y = b.encode(text or "")
        xs, ys = [bytes(letters[c] for c in a.id_to_token(t)) for t in x], [b_piece(t) for t in y]
        if not text or not b"".join(xs) == b"".join(ys) == (" " + text).encode():
            found[i] = ([], [], 0)
            continue
        links, groups, shared, ends = [], [], 0, ([0], [0])
        for side, tokens in zip(ends, (xs, ys)):
            for t in tokens:
                side.append(side[-1] + len(t))
        j = 0
        for k, t in enumerate(x):
            while ends[1][j + 1] <= ends[0][k]:
                j += 1
            m = j
            while m < len(y) and ends[1][m] < ends[0][k + 1]:
                links.append((t, y[m]))
                m += 1
        cuts = sorted(set(ends[0]) & set(ends[1]))
        for start, end in zip(cuts, cuts[1:]):
            own = [[t for t, e in zip(ids, side[1:]) if start < e <= end] for ids, side in zip((x, y), ends)]
            shared += len(own[0]) * len(own[1])
            groups.append("|".join(",".join(map(str, ids)) for ids in own))
        count.update(links)
        found[i] = (links, groups, shared, len(x), len(y))
    highest = defaultdict(int)
    for (_, t), n in count.items():
        highest[t] = max(highest[t], n)
    return {i: (*(rest or (0, 0)), len(groups), len(links), shared, sum(count[k] == highest[k[1]] for k in links), sum(count[k] for k in links), ";".join(groups))
            for i, (links, groups, shared, *rest) in found.items()}


def test_alignment_matches_plain_version(spark):
    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, queries.TOKENIZER), os.path.join(folder, queries.PIECE_TOKENIZER)
    texts = ["Hello world", "tokenization  of   spaces ", " lead", " ", "  ", "", None, "a\tb\r\n\n c", "x▁y", "<|endoftext|> </s> <0x41>",
             "日本語のテキスト 🦄🦄 é", "don't 12345 can't", "end ", "\x00 a", "  x", "ﬁ ½", "Straße Ünder", "zz" * 500]
    rng = random.Random(1)
    signs = ["the", "ing", " ", "  ", "\n", "é", "ß", "日", "'s", "7", "-", "Q", "▁", " ", "​"]
    docs = list(enumerate(texts + ["".join(rng.choices(signs[:12], k=rng.choice([2, 9, 60]))) for _ in range(200)]
                          + ["".join(rng.choices(signs, k=12)) for _ in range(60)]))
    docs.append((999, texts[0]))
    got = token_alignment.align_tokens(table(spark, docs), *files).collect()
    names = ("n_a", "n_b", "n_groups", "n_links", "n_shared", "n_best", "count_sum", "groups")
    assert {r.doc_id: tuple(r[n] for n in names) for r in got} == plain_alignment(docs, *files)
    assert token_alignment.align_tokens(table(spark, []), *files).collect() == []


def test_row_products_and_long_runs_of_links(monkeypatch):
    import numpy as np
    a = token_alignment.Rows(np.array([0, 2, 2, 3]), np.array([0, 1, 1]))  # rows {0, 1}, {}, {1}
    b = token_alignment.Rows(np.array([0, 1, 3]), np.array([2, 0, 2]))  # rows {2}, {0, 2}
    assert [x.tolist() for x in a.times(b)] == [[0, 0, 2, 2], [0, 2, 0, 2], [1, 2, 1, 1]]
    rng = random.Random(4)
    ends = [np.array(sorted({*rng.sample(range(1, 500), 80), 500})) for _ in range(2)]
    whole = token_alignment.overlap_links(*ends)
    monkeypatch.setattr(token_alignment, "ROWS", 7)
    assert all((x == y).all() for x, y in zip(whole, token_alignment.overlap_links(*ends)))
    assert len(whole[0]) == len(ends[0]) + len(ends[1]) - len(set(ends[0]) & set(ends[1]))
