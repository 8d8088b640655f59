"""Texts without a break and long lists of checksums, all made up for the test, must not hold up a corpus."""

import os
import random
import re
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakeline.llm import bpe, importance, queries, repeated_passages, secret_scan, simhash, token_alignment, toxicity

RANDOM = random.Random(2)
LETTERS = "".join(RANDOM.choices("ACGT", k=1_000_000))
CHECKSUMS = "\n".join(f"{RANDOM.getrandbits(128):032x}  file{i}.bin" for i in range(100_000))


@pytest.fixture(scope="module")
def pairs():
    with open(queries.tokenizer_file(), encoding="utf-8") as f:
        return bpe.BytePairs(f.read())


@pytest.fixture(scope="module")
def net():
    return secret_scan.train(secret_scan.made_findings(4000, np.random.default_rng(3)))


def test_disguised_words_are_found_as_before():
    plain = re.compile(r"[^\W\d_]+(?:[0134570@$!|*]+[^\W\d_]+)+")
    texts = ["".join(RANDOM.choices("abé1$!_ 9|", k=30)) for _ in range(3000)]
    assert [toxicity.DISGUISED.findall(t) for t in texts] == [plain.findall(t) for t in texts]


def test_each_long_text_takes_seconds(pairs, net):
    kinds = toxicity._Kinds(frozenset())
    for text in (LETTERS, CHECKSUMS):
        start = time.perf_counter()
        toxicity.features(text, kinds)
        secret_scan.find_in([text], net)
        pairs.encode([text])
        assert time.perf_counter() - start < 90


def test_operators_take_both_texts(spark):
    docs = spark.createDataFrame([(1, LETTERS), (2, CHECKSUMS)], "doc_id long, text string")
    for out in (importance.resample(docs, docs, 100, 1), repeated_passages.remove_repeats(docs), simhash.near_duplicates(docs, 4, 4),
                token_alignment.align_tokens(docs, queries.tokenizer_file(), os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_TOKENIZER))):
        assert out.count() == 2


@pytest.mark.parametrize("signs", ["ACGT", "a", "ab", "étranger", "thein "])
def test_long_words_get_the_ids_of_the_tokenizers_library(pairs, signs):
    library = Tokenizer.from_file(queries.tokenizer_file())
    text = "x " + "".join(RANDOM.choices(signs.strip(), k=5000)) + " end"
    ids, lengths = pairs.encode([text, "short", text[:900]])
    assert ids[:lengths[0]].tolist() == library.encode(text, add_special_tokens=False).ids
    assert ids[lengths[0]:].tolist() == [i for t in ("short", text[:900]) for i in library.encode(t, add_special_tokens=False).ids]


def test_keys_beside_known_spans_are_found(net):
    def key():
        return "".join(RANDOM.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=36))
    keys = [key() for _ in range(200)]
    texts = [f"see {RANDOM.getrandbits(128):032x}/{k} now" for k in keys]
    found = secret_scan.find_in(texts, net)
    assert sum(any(kind == 3 and t[a:b] == k for a, kind, b, _ in f) for t, k, f in zip(texts, keys, found)) >= 180
    assert all(any(kind == 2 and (a, b) == (4, 36) for a, kind, b, _ in f) for f in found)
