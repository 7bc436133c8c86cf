"""Near-duplicate classes of repeated ids and large groups, and what the pipeline's stages decide; all texts made up here."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hourloom.llm import near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, row string"


def sentence(seed: int, words: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 6))) for _ in range(words))


def test_texts_under_one_id_are_told_apart(spark):
    one, other = sentence(1), sentence(2)
    rows = [(5, one), (5, other), (5, other), (7, one + " tail"), (None, other + " tail"), (None, sentence(3)), (9, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates.near_duplicate_classes(docs).collect()
    links = sorted((r.doc_id or 0, r.class_id or 0, r.n_links, r.n_text_links, r.kept) for r in got)
    assert links == sorted(
        [(5, 5, 1, 1, True), (7, 5, 1, 1, False)]  # the first text
        + [(5, 5, 2, 1, True), (5, 5, 2, 1, False), (0, 5, 2, 1, False)]  # the other one
        + [(0, 0, 0, 0, True), (9, 9, 1, 0, True), (0, 9, 1, 0, False)]
    )
    left = near_duplicates.one_of_each_class(docs).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in left) == sorted([(5, one), (5, other), (0, sentence(3)), (9, "")])


def test_wide_rows_are_picked_where_they_lie(spark, capsys):
    rows = [(i, sentence(100 + i // 2)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    capsys.readouterr()
    left = near_duplicates.one_of_each_class(docs)
    left.explain("formatted")
    shuffled = re.findall(r"^\(\d+\) Exchange *\nInput \[\d+\]: \[(.*)\]$", capsys.readouterr().out, re.MULTILINE)
    assert shuffled and not any(re.search(r"\b(row|text|shingles)#", columns) for columns in shuffled)
    assert sorted(r.doc_id for r in left.collect()) == list(range(0, 60, 2))


def test_marked_rows_are_exactly_the_marked_ones(spark):
    rows = spark.range(1000, numPartitions=3).select(F.monotonically_increasing_id().alias("row"), "id")
    marked = {r.row for r in rows.collect() if r.id % 7 == 0 or 300 < r.id < 420}
    some = spark.createDataFrame([(i,) for i in [*marked, 63]], "row long")
    assert {r.row for r in near_duplicates.marked_rows(rows, some, "row").collect()} == marked | {63}


def test_blocks_meet_only_where_sizes_can_match(spark):
    sizes = [100] * 90 + [124] * 90 + [400] * 90
    members = spark.createDataFrame(
        [(i, 1, float(n)) for i, n in enumerate(sizes)] + [(1000 + i, 2, 10.0 * (i + 1)) for i in range(20)],
        "text_id long, component long, size double",
    )
    rows = near_duplicates.pairs_of_blocks(members, 0.8, 30).collect()
    assert {(r.left, r.right) for r in rows if r.component == 2} == {(0, 0)}
    met = {}
    for r in rows:
        met.setdefault((r.component, r.left, r.right), set()).add(r.text_id)
    together = {(a, b) for ids in met.values() for a in ids if a < 270 for b in ids if a < b}
    close = {(a, b) for a in range(270) for b in range(a + 1, 270) if min(sizes[a], sizes[b]) >= 0.8 * max(sizes[a], sizes[b])}
    assert close <= together
    assert not any(sizes[a] == 124 and sizes[b] == 400 for a, b in together)


def test_a_large_class_of_many_sizes_keeps_all_links(spark):
    words = sentence(4, 400).split()
    texts = [" ".join(words[: 200 + 2 * i]) for i in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicate_classes(docs, block=20).collect()}
    sets = [196 + 2 * i for i in range(100)]
    assert got == {i: (0, sum(i != j and min(a, b) >= 0.8 * max(a, b) for j, b in enumerate(sets))) for i, a in enumerate(sets)}


@pytest.fixture(scope="module")
def docs(spark):
    # "row" clashes with names used inside the stages; the password is made up
    rows = [(i, sentence(i + 10), "aa" if i % 2 else None, f"s{i % 2}", "x") for i in range(20)]
    rows += [(20, sentence(10) + " more", "aa", "s0", None), (3, sentence(50), "aa", None, "x"), (21, None, None, None, None)]
    rows += [(22, sentence(51) + " password: hunter2hunter2", "aa", "s1", "x"), (23, "123 456", "aa", "s1", "x"), rows[4]]
    return spark.createDataFrame(rows, SCHEMA)


def test_stages_decide_as_described(spark, docs):
    named = corpus_pipeline.label_languages(spark, docs, "")
    assert named.columns == docs.columns
    assert {r.doc_id for r in docs.select("doc_id").subtract(named.select("doc_id")).collect()} == {21, 23}
    assert named.filter("lang <> 'aa' OR lang IS NULL").isEmpty()
    single = corpus_pipeline.drop_near_duplicates(spark, named, "")
    assert single.columns == docs.columns
    assert sorted(r.doc_id for r in single.collect()) == sorted([*range(20), 3, 22])
    clean = corpus_pipeline.redact_secrets(spark, single, "")
    changed = clean.exceptAll(single).collect()
    assert clean.columns == docs.columns and clean.count() == 22
    assert [(r.doc_id, r.text) for r in changed] == [(22, sentence(51) + " [secret]")]
    mixed = corpus_pipeline.mix_sources(spark, clean, "")
    whole = {(r.doc_id, r.source, r.text) for r in clean.collect()}
    assert mixed.columns == docs.columns
    # The last repetition of a document may be its beginning only.
    for r in mixed.collect():
        assert any((r.doc_id, r.source) == (i, source) and text.startswith(r.text) for i, source, text in whole)
    before, after = (d.select(F.sum(F.size(F.split("text", " ")))).first()[0] for d in (clean, mixed))
    assert abs(after - before) <= 0.1 * before


def test_stages_take_an_empty_table(spark, docs):
    nothing = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, nothing, "")
        assert result.columns == docs.columns and result.isEmpty()
