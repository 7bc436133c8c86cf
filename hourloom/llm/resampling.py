"""Resampling a corpus towards a target distribution by importance weights.

Texts become counts of hashed n-grams.  A bucket's gain is the log ratio of
its smoothed frequency in the target to that in the corpus, and a document's
weight the mean gain of its n-grams.  Adding Gumbel noise to the weights and
keeping the highest scores draws documents without replacement, in
proportion to their importance.

Counting works on batches: texts are joined with a separator, one pass of a
regular expression finds all words, and the documents' offsets tell which
n-grams would cross from one text into the next.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourloom.llm.batches import by_text_size
from hourloom.plans.workspace import stored

#: ASCII digits, lower-cased letters and everything beyond ASCII, in UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SEPARATOR = b"\n"
BATCH_BYTES = 4 << 20


def hashed_ngrams(texts: list[bytes], longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``longest``: the text and the bucket of every n-gram."""
    starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    joined = SEPARATOR.join(texts).lower()
    spans = [match.span() for match in WORD.finditer(joined)]
    words = [joined[start:end] for start, end in spans]
    owner = np.searchsorted(starts, np.fromiter((start for start, _ in spans), np.int64, len(spans)), side="right") - 1
    hashes = [zlib.crc32(word) for word in words]
    following = [b" " + word for word in words] if longest > 1 else []
    for n in range(1, longest + 1):
        if n > 1:  # a hash is continued with the next word
            hashes = [zlib.crc32(word, start) for word, start in zip(following[n - 1 :], hashes)]
        whole = owner[: len(hashes)] == owner[n - 1 :]
        yield owner[: len(hashes)][whole], np.array(hashes, np.int64)[whole] % buckets


def _texts(batch: pa.RecordBatch, column: int) -> list[bytes]:
    return [text or b"" for text in batch.column(column).cast(pa.binary()).to_pylist()]


def bucket_counts(docs: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in by_text_size(batches, 0, BATCH_BYTES):
            for _, bucket in hashed_ngrams(_texts(batch, 0), longest, buckets):
                counts += np.bincount(bucket, minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for row in docs.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[row[0]] = row[1]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of smoothed frequencies, rounded down."""
    buckets = len(corpus)
    corpus_size, target_size = float(corpus.sum() + buckets), float(target.sum() + buckets)
    ratios = ((float(t) + 1) * corpus_size / ((float(s) + 1) * target_size) for s, t in zip(corpus, target))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def importance_weights(
    docs: DataFrame, gains: np.ndarray, longest: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down (0 without words)."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, 1, BATCH_BYTES):
            rows = batch.num_rows
            words, features, gained = (np.zeros(rows, np.int64) for _ in range(3))
            for n, (owner, bucket) in enumerate(hashed_ngrams(_texts(batch, 1), longest, len(gains))):
                found = np.bincount(owner, minlength=rows)
                features += found
                if n == 0:
                    words = found
                np.add.at(gained, owner, gains[bucket])
            weight = gained // np.maximum(features, 1)
            columns = [batch.column(0), *map(pa.array, (words, features, weight))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 2,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document's ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with ``least_words`` or more, ``percent`` % are drawn:
    ``rank`` numbers them by falling score, ties by id; it is null for all
    others.  ``target`` holds texts under the same column name.  A null text
    has no words, a null id counts as an empty one and sorts first, and
    repeated rows are drawn each by itself.
    """
    corpus = bucket_counts(docs, text_col, longest, buckets)
    gains = bucket_gains(corpus, bucket_counts(target, text_col, longest, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))
    scored = stored(importance_weights(docs, gains, longest, id_col, text_col).withColumn("score", score), "resampling")

    # Scores are whole numbers within a fixed range, so their counts stay small however many documents there are.
    may_be_drawn = F.col("n_words") >= least_words
    levels = scored.filter(may_be_drawn).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    above = F.coalesce(F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    levels = levels.select("score", "n", above.alias("above")).collect()
    draws = sum(level.n for level in levels) * percent // 100
    reached = [(level.score, level.above) for level in levels if level.above < draws]
    lowest = min((score for score, _ in reached), default=None)
    drawable = may_be_drawn & (F.col("score") >= lowest) if reached else F.lit(False)
    above = scored.sparkSession.createDataFrame(reached, "score long, above long")
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id", "n_features", "weight"))
    ranked = scored.filter(drawable).join(above, "score").withColumn("rank", F.when(place <= draws, place))
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    rest = scored.filter(~drawable).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked.select(*columns, "rank").union(rest)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn towards the benchmark's distribution of words."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    drawn = resample(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), percent=10, longest=1)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
