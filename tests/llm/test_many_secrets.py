"""Texts with very many secrets, and values that many owners share; all made up for the tests."""

from __future__ import annotations

import hashlib
import random
import time

from pyspark.sql import functions as F

from hourloom.llm import secrets
from hourloom.llm.arrays import replace_spans


def _hashes(n: int) -> str:
    return " ".join(hashlib.sha256(str(i).encode()).hexdigest() for i in range(n))


def test_time_grows_with_the_matches(spark):
    taken = {}
    for n in (1_000, 20_000, 40_000):
        docs = spark.createDataFrame([(n, "s", _hashes(n))], "doc_id long, source string, text string")
        start = time.time()
        (row,) = secrets.find_secrets(docs)[0].collect()
        taken[n] = time.time() - start
        assert [(s.start, s.end) for s in row.secrets] == [(65 * i, 65 * i + 64) for i in range(n)]
    assert taken[40_000] < 3 * taken[20_000] + 2


def test_only_values_of_few_owners_are_added(spark):
    shared, own = "Zx9" + "aB3" * 9, "Qw7" + "cD5" * 9
    rows = [(i, f"owner{i}", f"copied {shared} here") for i in range(9)] + [(9, "owner9", f"key {own} {shared} " + "f" * 24)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = {r.row.doc_id: r.secrets for r in secrets.find_secrets(docs)[0].collect()}
    assert all(not found[i] for i in range(9))
    assert [(s.kind, s.owners, s.live) for s in found[9]] == [("opaque", 1, True), ("hex", 1, True)]


def test_redaction_time_grows_with_the_matches(spark):
    taken = {}
    for n in (1_000, 20_000, 40_000):
        docs = spark.createDataFrame([(n, "s", "é " + _hashes(n) + " end")], "doc_id long, source string, text string")
        start = time.time()
        (row,) = secrets.redact_secrets(docs).collect()
        taken[n] = time.time() - start
        assert row.text == "é " + " ".join(["[secret]"] * n) + " end"
    assert taken[40_000] < 3 * taken[20_000] + 2


def test_replaced_spans_match_a_plain_loop(spark):
    pick = random.Random(6)
    rows = [("", []), ("none", []), (None, [])]
    for n in [1, 2, 5, 64, 65, 200] * 5:
        text = "".join(pick.choices("abc é漢😀", k=pick.randint(1, 8 * n)))
        starts = sorted(pick.randrange(len(text)) for _ in range(n))
        rows.append((text, [(s, pick.randint(s + 1, min(len(text), s + 6))) for s in starts]))

    def plain(text, spans):
        out, at = "", 0
        for start, end in spans:
            if start >= at:
                out += text[at:start] + "#"
            at = max(at, end)
        return out + text[at:] if text is not None else None

    table = spark.createDataFrame(rows, "text string, spans array<struct<start:long,end:long>>")
    got = table.select("text", "spans", replace_spans(F.col("text"), F.col("spans"), "#").alias("out")).collect()
    assert all(r.out == plain(r.text, r.spans) for r in got)
