"""Personal data against a plain version; the people, numbers and addresses are made up for the tests."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hourloom.llm import arrays, personal_data

SCHEMA = "doc_id long, text string, findings string"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
ODD = [
    None,
    "",
    "😀 é a.b@c.de_f@g.hi-x@y @z.z a@b a@b.c.",
    "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.255 1.2.3 0.0.0.0",
    "4111 1111-1111 1111 4111111111111112 79927398713 0000000000000",
    "+1 (555) 010-9999 +1 2 +12345678901234567 +4111111111111111",
    "x@1.2.3.4 +1.2.3.4444 5 4111111111111111@a.b",
    "a." * 30_000 + "@b" + ".c" * 30_000,
    "7" * 40_000 + " " + "9 " * 20_000,
]


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    def fits(kind: str, value: str) -> bool:
        digits = [int(c) for c in value if c.isdigit()]
        if kind == "ip":
            return all(int(part) <= 255 for part in value.split("."))
        if kind == "phone":
            return 9 <= len(digits) <= 15
        doubled = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return kind == "email" or 13 <= len(digits) <= 19 and doubled % 10 == 0

    return [(kind, m.start(), m.end()) for kind, p in PATTERNS.items() for m in re.finditer(p, text or "") if fits(kind, m[0])]


def spans(row) -> list[tuple[str, int, int]]:
    return [(found.kind, found.start, found.end) for found in row.findings if found.kind != "term"]


def test_entities_equal_a_plain_version(spark):
    pick = random.Random(4)
    texts = ODD[:7] + ["".join(pick.choices("0123456789..@ +-()ab_é", k=80)) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(0, None, None), (1, "", None)], SCHEMA)
    got = personal_data.find_personal_data(docs).collect()
    assert len(got) == len(texts) + 2
    for row in got:
        assert spans(row) == plain_spans(row.text), row.text


def test_long_runs_take_no_long_time(spark):
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(ODD[7:])], SCHEMA)
    start = time.time()
    got = {row.doc_id: spans(row) for row in personal_data.find_personal_data(docs).collect()}
    assert got == {0: [("email", 0, 120_002)], 1: []}
    assert time.time() - start < 60


@pytest.fixture(scope="module")
def letters(spark):
    """Letters in which one name always stands by one address, in ever new words; made up for the test."""
    pick = random.Random(2)
    words = ["".join(pick.choices("abcdefghij", k=4)) for _ in range(400)]

    def some(n: int) -> str:
        return " ".join(pick.choices(words, k=n))

    rows = [(i, f"{some(40)} Quillon {some(1)} q.f@mail.example the {some(20)}", None) for i in range(12)]
    rows += [(100 + i, f"{some(30)} the {some(30)}", None) for i in range(60)]
    rows += [(200, f"{some(9)} then Quillon left", None)]  # gives the address's owner away without it
    copied = f"{some(10)} Zyxwor {some(3)} z@copy.example {some(10)}"
    return spark.createDataFrame(rows + [(300 + i, copied, None) for i in range(30)], SCHEMA)


def test_names_that_reveal_an_entity_are_found_everywhere(letters):
    found = {row.doc_id: row for row in personal_data.find_personal_data(letters).collect()}
    terms = {i: {row.text[f.start : f.end] for f in row.findings if f.kind == "term"} for i, row in found.items()}
    assert all("Quillon" in terms[i] for i in [*range(12), 200])
    assert {i for i, held in terms.items() if held - {"Quillon"}} == set()  # copies of one passage are no evidence


def test_sanitised_texts_hold_neither_entities_nor_names(letters):
    clean = {row.doc_id: row.text for row in personal_data.sanitise(letters, remove_at=1.0).collect()}
    assert "[email]" in clean[0] and "@" not in "".join(clean.values())
    assert "Quillon" not in "".join(clean.values()) and "then [name] left" in clean[200]
    before = {row.doc_id: row.text for row in letters.collect()}
    assert all(clean[i] == before[i] for i in range(100, 160))
    assert clean[300] == before[300].replace("z@copy.example", "[email]")
    assert "then [removed] left" in {r.doc_id: r.text for r in personal_data.sanitise(letters, remove_at=0.95).collect()}[200]


def test_nothing_in_nothing_out(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert personal_data.find_personal_data(nothing).collect() == []
    assert personal_data.sanitise(nothing).columns == nothing.columns


def test_sums_before(spark):
    lists = [[], [3], list(range(64)), list(range(1000))]
    rows = spark.createDataFrame([(x,) for x in lists], "x array<long>").select("x", arrays.sums_before(F.col("x")).alias("y"))
    for x, y in rows.collect():
        assert y == [sum(x[:i]) for i in range(len(x))]


def test_repeated_rows_stay(spark):
    docs = spark.createDataFrame([(1, "a@b.c", None)] * 3 + [(None, "a@b.c", None)], SCHEMA)
    assert Counter(row.doc_id for row in personal_data.find_personal_data(docs).collect()) == {1: 3, None: 1}
