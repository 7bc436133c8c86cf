"""Importance resampling and token alignment against plain versions.

The tables are small and made up here; they hold nulls, empty texts,
repeated rows and columns whose names clash with the results'.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from hourloom.llm import resampling, token_alignment

SCHEMA = "doc_id long, text string, weight string, n_a string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder of vocabularies")
WORDS = ["red", "Blue", "GREEN", "über", "x9", "7", "plum", "don't", "zürich", "of", "the"]


def made_up_text(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return pick.choice([" ", ", ", "\n"]).join(pick.choices(WORDS, k=words))


@pytest.fixture(scope="module")
def rows():
    out = [(i, made_up_text(i, 3 + 2 * i), "w", None) for i in range(60)]
    out += [(60, None, None, None), (61, "", "w", "x"), (62, " .\x00! ", "w", "x"), (63, "é\x00 <|endoftext|> ▁ 漢字", "w", "x")]
    return out + [(64, "the plum " * 4000, "w", "x"), (3, out[3][1], "w", None), (None, made_up_text(7, 30), "w", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def plain_ngrams(text: str | None, longest: int) -> list[str]:
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_a_plain_version(spark, docs, rows, longest):
    target = ["The plum of Zürich", None, "", "red red the of"]
    buckets, percent = 97, 30

    def hashed(text):
        return [zlib.crc32(gram.encode()) % buckets for gram in plain_ngrams(text, longest)]

    corpus = Counter(bucket for _, text, *_ in rows for bucket in hashed(text))
    wanted = Counter(bucket for text in target for bucket in hashed(text))
    corpus_size, target_size = corpus.total() + buckets, wanted.total() + buckets
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * corpus_size / ((corpus[b] + 1) * target_size))) for b in corpus}
    want = []
    for doc_id, text, *_ in rows:
        found = hashed(text)
        weight = math.floor(sum(map(gain.get, found)) / len(found)) if found else 0
        name = "" if doc_id is None else doc_id
        chance = (int(hashlib.sha256(f"2024:{name}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(chance)))
        want.append((doc_id, len(plain_ngrams(text, 1)), len(found), weight, score))
    drawable = sorted((row for row in want if row[1] >= 20), key=lambda row: (-row[4], -1 if row[0] is None else row[0]))
    ranks = [(*row, i + 1) for i, row in enumerate(drawable[: len(drawable) * percent // 100])]
    assert ranks

    got = resampling.resample(
        docs, spark.createDataFrame([(t,) for t in target], "text string"), percent, longest, buckets
    ).collect()
    assert Counter(tuple(row)[:5] for row in got) == Counter(want)
    assert sorted((tuple(row) for row in got if row.rank), key=lambda row: row[5]) == ranks


def test_ngrams_stay_within_their_text():
    texts = [b"a b", b"", b"c", b"d e f"]
    owners = [owner.tolist() for owner, _ in resampling.hashed_ngrams(texts, 3, 1000)]
    assert owners == [[0, 0, 2, 3, 3, 3], [0, 3, 3], [3]]


def test_resampling_of_nothing(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert resampling.resample(nothing, nothing).collect() == []


def plain_alignment(tokenizers, text):
    """Token ids of both, and the places where both end."""
    a, b = tokenizers.encode(text or "")
    ends = []
    for ids, vocabulary in ((a, tokenizers.a), (b, tokenizers.b)):
        at, found = 0, {}
        for place, token in enumerate(ids):
            at += len(vocabulary.tokens[token])
            found[at] = place
        ends.append(found)
    return a, b, [(ends[0][end], ends[1][end]) for end in sorted(ends[0].keys() & ends[1].keys())]


@needs_tokenizers
@pytest.mark.parametrize("block_bytes", [token_alignment.BLOCK_BYTES, 300])
def test_alignment_equals_a_plain_version(spark, docs, rows, monkeypatch, block_bytes):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(token_alignment, "BATCH_BYTES", min(block_bytes, token_alignment.BATCH_BYTES))
    paths = f"{TOKENIZERS}/byte_bpe_50k.tiktoken", f"{TOKENIZERS}/piece_bpe_32k.model"
    tokenizers = token_alignment._tokenizers(*paths)
    plain = [(doc_id, *plain_alignment(tokenizers, text)) for doc_id, text, *_ in rows]
    links = [Counter((a[i], b[j]) for i, j in cuts) for _, a, b, cuts in plain]
    total = sum(links, Counter())
    best = {}
    for (_, b), n in total.items():
        best[b] = max(best.get(b, 0), n)
    want = Counter()
    for (doc_id, a, b, cuts), own in zip(plain, links):
        groups, a_from, b_from = [], 0, 0
        for i, j in cuts:
            groups.append(",".join(map(str, a[a_from : i + 1])) + "|" + ",".join(map(str, b[b_from : j + 1])))
            a_from, b_from = i + 1, j + 1
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        n_best = sum(n for pair, n in own.items() if total[pair] == best[pair[1]])
        count_sum = sum(n * total[pair] for pair, n in own.items())
        want[doc_id, len(a), len(b), len(cuts), len(cuts), n_best, count_sum, digest] += 1
    scored, pairs = token_alignment.align_tokens(docs, *paths)
    assert Counter(map(tuple, scored.collect())) == want
    got = {(row.a, row.b): (row.links, row.documents, row.best) for row in pairs.collect()}
    assert got == {
        pair: (n, sum(pair in own for own in links), n == best[pair[1]]) for pair, n in total.items()
    }


@needs_tokenizers
def test_tokens_equal_those_of_the_reference_tokenizer(rows):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    reference.encode_special_tokens = True
    tokenizers = token_alignment._tokenizers(f"{TOKENIZERS}/byte_bpe_50k.tiktoken", f"{TOKENIZERS}/piece_bpe_32k.model")
    for _, text, *_ in rows:
        a, _ = tokenizers.encode(text or "")
        assert not a or a == reference.encode(" " + text, add_special_tokens=False).ids


@needs_tokenizers
def test_alignment_of_nothing(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    paths = f"{TOKENIZERS}/byte_bpe_50k.tiktoken", f"{TOKENIZERS}/piece_bpe_32k.model"
    scored, pairs = token_alignment.align_tokens(nothing, *paths)
    assert scored.collect() == pairs.collect() == []


@pytest.mark.parametrize("held", [[], [5], list(range(0, 1000, 3)), [0, 65_535]])
def test_bitmaps_give_their_numbers_back(held):
    assert token_alignment.bitmap_numbers(token_alignment.bitmap(np.array(held, int), 65_536)).tolist() == held
