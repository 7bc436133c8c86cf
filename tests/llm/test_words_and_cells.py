"""Words of all scripts, bounded word caches, and the cells that vectors visit; all data made up here."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourloom.llm import language, near_duplicates, packing, token_counts, vector_links, warc

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
#: Syllables of two made-up languages that share their consonants; in the second script vowels are marks.
SYLLABLES = {
    "latin": {"aa": ["ki", "ka", "ti", "na"], "bb": ["ku", "ko", "tu", "no"]},
    "devanagari": {"aa": ["कि", "का", "ति", "ना"], "bb": ["कु", "को", "तु", "नो"]},
}


@pytest.mark.parametrize("script", SYLLABLES)
def test_languages_that_differ_by_vowels_are_told_apart(spark, script):
    pick = random.Random(7)

    def text(lang):
        return " ".join("".join(pick.choices(SYLLABLES[script][lang], k=3)) for _ in range(20))

    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs.filter("doc_id < 40"))
    got = language.identify_languages(docs.filter("doc_id >= 40"), model, keep=("doc_id", "lang")).collect()
    assert len(got) == 40 and all(r.lang_pred == r.lang for r in got)


def test_word_labels_are_those_of_a_plain_viterbi():
    pick = np.random.default_rng(1)
    scores, penalty = pick.normal(size=(50, 3)).astype(np.float32), 1.5
    texts = [pick.integers(0, 50, n) for n in (7, 1, 30, 0, 12)]
    labels = language.label_words(scores, np.concatenate(texts), np.array([len(t) for t in texts]), penalty)

    def worth(words, path):
        return sum(scores[w, k] for w, k in zip(words, path)) - penalty * sum(a != b for a, b in zip(path, path[1:]))

    at = 0
    for words in texts:
        own = labels[at : at + len(words)].tolist()
        at += len(words)
        best = {(): 0.0}
        paths = {k: ((k,), scores[words[0], k]) for k in range(3)} if len(words) else {}
        for w in words[1:]:
            paths = {
                k: max(((p + (k,), v - penalty * (p[-1] != k) + scores[w, k]) for p, v in paths.values()), key=lambda x: x[1])
                for k in range(3)
            }
        most = max((v for _, v in paths.values()), default=best[()])
        assert abs(worth(words, own) - most) < 1e-3


def test_long_words_are_not_kept():
    # text without spaces, as one "word" each
    texts = [chr(0x4E00 + i) * 5000 for i in range(50)]
    for text in texts:
        near_duplicates.shingle_set(text)
    assert not any(len(word) > 64 for word in near_duplicates._words)
    counts = token_counts.WordCounts({"▁": -1.0, "a": -2.0})
    assert counts.text("a" * 5000 + " aa") == 5001 + 3 and list(counts) == ["aa"]
    if TOKENIZERS:
        packed = packing._packed_ids(f"{TOKENIZERS}/byte_bpe_50k.tiktoken", None)
        assert packed.document("x " + texts[0]) == packed.pack("x " + texts[0])
        assert not any(len(word) > 64 for word in packed)


def test_visits_are_all_cells_within_reach():
    pick = np.random.default_rng(3)
    points = pick.normal(size=(500, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    grid, reach = vector_links.ProductGrid(points, 12), 0.15
    (near, first), (its_near, second) = grid.ways(points)
    size = len(grid.books[1])
    spelt_out = (first[:, :, None] + second[:, None, :]).reshape(len(points), -1) <= reach**2
    rows, cells, own = grid.visits(points, reach)
    assert sorted(zip(rows.tolist(), cells.tolist())) == sorted(zip(*(x.tolist() for x in np.nonzero(spelt_out))))
    assert (np.bincount(rows[own]) == 1).all() and (cells[own] == (near * size + its_near)[rows[own]]).all()


def test_default_recall_on_neighbours_at_the_threshold(spark):
    pick = np.random.default_rng(8)
    base = pick.normal(size=(3000, 32))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    away = pick.normal(size=base.shape)
    away -= (away * base).sum(axis=1, keepdims=True) * base
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    near = 0.981 * base + np.sqrt(1 - 0.981**2) * away
    rows = [(i, v, 0) for i, v in enumerate(np.concatenate([base, near]).tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = vector_links.link_vectors(table, cell_rows=20).filter("vec_id >= 3000 AND component_id = vec_id - 3000").count()
    assert found >= 0.9 * 3000


def test_a_crowded_cell_is_spread_over_tasks(spark):
    visits = spark.range(2000).selectExpr("0 AS group", "0L AS cell", "id AS first_id", "1L AS copies", "array(1.0D) AS vector", "id < 400 AS at_home")
    conf = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf, "false")
    try:
        pairs = vector_links.pairs_of_blocks(visits, 50).withColumn("task", F.spark_partition_id())
        tasks = pairs.groupBy("visiting", "filing").agg(F.count_distinct("task").alias("n"), F.max("task").alias("task")).collect()
    finally:
        spark.conf.unset(conf)
    assert {r.n for r in tasks} == {1} and len({r.task for r in tasks}) > 4


def test_pages_that_share_an_id_are_archived_once_each(spark, tmp_path):
    pages = [(1, "u", "a"), (1, "u", "b"), (2, "u", "a"), (2, "u", "b")]
    warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/w")
    assert len(warc.read_records(spark, f"{tmp_path}/w").collect()) == 4
