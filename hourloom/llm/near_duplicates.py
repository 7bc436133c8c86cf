"""Similarity join of documents on their word shingles.

A document is the set of its five-word shingles (case and punctuation set
aside); two documents link when the Jaccard similarity of their sets is at
least the threshold.  Candidates come from a chosen-path join: every run
splits the documents by a sampled coordinate of their min-hash signature,
that is by a shared shingle, and splits large buckets again by further
ones, one or two a level so that a similar pair is as likely to stay
together at any depth.  Small buckets are compared whole, and runs repeat
until a pair at the threshold is found with the target recall.  Each group
of connected candidates is then verified on the full shingle sets, block
by block, so similarities and link counts are exact.

Equal texts are one text throughout: they share a class, and their copies
only count.  No step emits the pairs of a group.

Texts and full shingle sets are wide, and most of them are in no group.
They are picked where they lie, by a bit for each row, so that only the
sets of groups move between tasks.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.llm.batches import by_text_size
from hourloom.llm.blocks import linked_roots
from hourloom.operators.graph import connected_components
from hourloom.plans.workspace import stored

COORDINATES = 64
#: Longer words, as in text without spaces, are not kept.
CACHED_WORDS, CACHED_LENGTH = 100_000, 64
#: Bytes of text that a task sketches at a time.
SKETCHED_BYTES = 4_000_000
NOT_WORD = re.compile(r"[\W_]+")
#: Letters of scripts written without spaces (Thai, Lao, Burmese, Khmer, kana, Han): each is a word.
UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff])")
_ODD = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(20_011)
_FACTORS = _random.integers(0, 2**31, COORDINATES, dtype=np.uint32) * 2 + 1
_SHIFTS = _random.integers(0, 2**32, COORDINATES, dtype=np.uint32)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD
    return (x ^ (x >> np.uint64(29))) * _ODD


class _WordHashes(dict):
    """64-bit hash of each word without case and punctuation; 0 when nothing is left."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        plain = NOT_WORD.sub("", word.lower())
        value = xxhash.xxh3_64_intdigest(plain) | 1 if plain else 0
        if len(word) <= CACHED_LENGTH:
            self[word] = value
        return value


_words = _WordHashes()


def shingle_set(text: str, words: int = 5) -> np.ndarray:
    """Sorted distinct 32-bit hashes of the text's shingles; shorter texts have one.

    In scripts written without spaces every letter counts as a word.
    """
    if not text.isascii() and UNSPACED.search(text):
        text = UNSPACED.sub(r" \1 ", text)
    tokens = text.split()
    hashes = np.fromiter(map(_words.__getitem__, tokens), np.uint64, len(tokens))
    hashes = hashes[hashes != 0]
    if not len(hashes):
        return np.empty(0, np.uint32)
    hashes = np.concatenate([hashes, np.zeros(max(0, words - len(hashes)), np.uint64)])
    n = len(hashes) - words + 1
    rolled = np.zeros(n, np.uint64)
    for k in range(words):
        rolled = rolled * _ODD + hashes[k : k + n]
    return np.unique((_mix(rolled) >> np.uint64(32)).astype(np.uint32))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each of the permutations over the set."""
    least = np.full(COORDINATES, 2**32 - 1, np.uint32)
    for at in range(0, len(shingles), 4096):
        part = shingles[at : at + 4096]
        np.minimum(least, (part[None, :] * _FACTORS[:, None] + _SHIFTS[:, None]).min(axis=1), out=least)
    return least


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_text_size(batches, 3, SKETCHED_BYTES):
        signatures, sets = [], []
        for text in batch.column(3):
            shingles = shingle_set(text.as_py() or "")
            sets.append(shingles.tobytes())
            signatures.append(signature(shingles).tobytes() if len(shingles) else None)
        columns = [*batch.columns[:3], pa.array(signatures, pa.binary()), pa.array(sets, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "row_id", "text_md5", "signature", "shingles"])
    _words.clear()


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, COORDINATES)


def _start_runs(runs: int):
    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = _signatures(batch.column(1))
            for run in range(runs):
                root = _mix(np.full(len(signs), run + 1, np.uint64))
                yield _descend(batch.column(0), signs, root, root % COORDINATES).select(["text_id", "path"])

    return start


def _descend(ids: pa.Array, signs: np.ndarray, path: np.ndarray, coordinate: np.ndarray) -> pa.RecordBatch:
    """Each document one level down its path, by its value in the chosen coordinate."""
    value = signs[np.arange(len(signs)), coordinate.astype(np.int64)].astype(np.uint64)
    down = _mix(path ^ _mix(value * np.uint64(COORDINATES) + coordinate.astype(np.uint64)))
    column = pa.array([x.tobytes() for x in signs], pa.binary())
    return pa.RecordBatch.from_arrays([ids, pa.array(down.view(np.int64)), column], names=["text_id", "path", "signature"])


def _split_further(threshold: float, alike: float):
    """Splits large buckets by one more coordinate, or two, ``1 / threshold`` on average.

    A document alike to the bucket's first one has been linked to it and
    leaves.  Whatever is similar to such a document is not far from the
    first one either, and linked to it by a lower bar.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs, pivots = _signatures(batch.column(2)), _signatures(batch.column(3))
            stays = np.flatnonzero((signs == pivots).mean(axis=1) < alike)
            ids = batch.column(0).take(pa.array(stays))
            path = batch.column(1).to_numpy().view(np.uint64)[stays]
            first = _mix(path) % COORDINATES
            yield _descend(ids, signs[stays], path, first)
            again = np.flatnonzero(_mix(path + np.uint64(1)) % 1000 < 1000 * (1 / threshold - 1))
            if len(again):
                second = (first[again] + 1 + _mix(path[again] + np.uint64(2)) % (COORDINATES - 1)) % COORDINATES
                yield _descend(ids.take(pa.array(again)), signs[stays][again], path[again], second)

    return split


def _compare_small(least: float):
    """Links within the buckets of a sorted partition, as one row per document and bucket."""

    def links(table: pa.Table) -> pa.RecordBatch:
        ids, path, signs = table["text_id"].to_numpy(), table["path"].to_numpy(), _signatures(table["signature"])
        left, right, k = [], [], 1
        while k < len(path):
            same = np.flatnonzero(path[k:] == path[:-k])
            if not len(same):
                break
            near = same[(signs[same] == signs[same + k]).mean(axis=1) >= least]
            left.append(near)
            right.append(near + k)
            k += 1
        root = np.arange(len(ids))
        if left:
            a, b = np.concatenate(left), np.concatenate(right)
            while len(a):
                low = np.minimum(root[a], root[b])
                before = root.copy()
                np.minimum.at(root, a, low)
                np.minimum.at(root, b, low)
                root = root[root]
                if (before == root).all():
                    break
        moved = np.flatnonzero(root != np.arange(len(ids)))
        return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], names=["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            path = table["path"].to_numpy()
            last = int(np.searchsorted(path, path[-1])) if len(path) else 0
            held = table.slice(last)
            if last:
                yield links(table.slice(0, last))
        if held is not None and held.num_rows:
            yield links(held)

    return compare


def candidate_links(
    texts: DataFrame, threshold: float, recall: float = 0.99, bucket: int = 64, levels: int = 12
) -> DataFrame:
    """Pairs ``a``, ``b`` of texts that connect every candidate pair, directly or not."""
    runs = math.ceil(math.log(1 - recall) / math.log(1 - threshold**3))
    spread = 3 * math.sqrt(threshold * (1 - threshold) / COORDINATES)
    signs = texts.filter("signature IS NOT NULL").select("text_id", "signature")
    # The first level moves ids alone; signatures join once a document shares a bucket, and stay with it.
    placed = signs.mapInArrow(_start_runs(runs), "text_id long, path long")
    found = []
    for level in range(levels):
        placed = stored(placed, "chosen_paths")
        sizes = placed.groupBy("path").agg(F.count(F.lit(1)).alias("size"))
        shared = placed.join(sizes.filter("size > 1"), "path")
        shared = stored(shared if level else shared.join(signs, "text_id"), "chosen_paths")
        small = shared.filter(F.col("size") <= bucket).select("text_id", "path", "signature")
        found.append(
            small.repartition("path").sortWithinPartitions("path", "text_id").mapInArrow(
                _compare_small(threshold - spread), "a long, b long"
            )
        )
        large = shared.filter(F.col("size") > bucket)
        if large.isEmpty():
            break
        firsts = large.groupBy("path").agg(F.min(F.struct("text_id", "signature")).alias("first"))
        firsts = firsts.select("path", F.col("first.text_id").alias("first_id"), F.col("first.signature").alias("pivot"))
        near = large.join(firsts, "path").select("text_id", "path", "signature", "pivot", "first_id")
        found.append(near.mapInArrow(_near_first(3 * threshold - 2 - spread), "a long, b long"))
        placed = near.mapInArrow(_split_further(threshold, 2 * threshold - 1), "text_id long, path long, signature binary")
    else:
        # What no sampled shingle splits is alike; its exact comparison follows for all of it.
        found.append(near.select(F.col("text_id").alias("a"), F.col("first_id").alias("b")))
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links.filter("a <> b")


def _near_first(least: float):
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = (_signatures(batch.column(2)) == _signatures(batch.column(3))).mean(axis=1) >= least
            keep = pa.array(np.flatnonzero(close))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(keep), batch.column(4).take(keep)], names=["a", "b"])

    return near


def overlaps(sets: list[np.ndarray], columns: int = 2048) -> np.ndarray:
    """The sizes of the intersections of all pairs of the sets."""
    tokens = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    fresh = np.concatenate([[True], tokens[1:] != tokens[:-1]])
    number = np.cumsum(fresh) - 1
    often = np.bincount(number) > 1
    owner, number = owner[often[number]], (np.cumsum(often) - 1)[number[often[number]]]
    out = np.zeros((len(sets), len(sets)), np.float64)
    for at in range(0, int(often.sum()), columns):
        a, b = np.searchsorted(number, [at, at + columns])
        has = np.zeros((len(sets), columns), np.float32)
        has[owner[a:b], number[a:b] - at] = 1
        out += has @ has.T
    return out


def _verify(threshold: float):
    def verify(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("component", "ascending"), ("left", "ascending"), ("right", "ascending"), ("text_id", "ascending")])
        columns = {c: rows[c].to_numpy() for c in ("component", "left", "right", "block", "text_id", "copies")}
        key = np.stack([columns[c] for c in ("component", "left", "right")])
        edges = np.flatnonzero(np.concatenate([[True], (key[:, 1:] != key[:, :-1]).any(axis=0), [True]]))
        sets = [np.frombuffer(x, np.uint32) for x in rows["shingles"].to_pylist()]
        texts, links, roots = np.zeros(len(sets), np.int64), np.zeros(len(sets), np.int64), columns["text_id"].copy()
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            block, ids = columns["block"][a:b], columns["text_id"][a:b]
            size = np.array([len(s) for s in sets[a:b]], np.float64)
            common = overlaps(sets[a:b])
            alike = common >= threshold * (size[:, None] + size[None, :] - common) - 1e-9
            np.fill_diagonal(alike, False)
            if columns["left"][a] != columns["right"][a]:
                alike &= block[:, None] != block[None, :]
            texts[a:b], links[a:b] = alike.sum(axis=1), alike @ columns["copies"][a:b]
            roots[a:b] = linked_roots(alike, ids)
        return pa.table({"text_id": columns["text_id"], "texts": texts, "links": links, "root": roots})

    return verify


def text_digest(text_col: str) -> Column:
    """What tells one text from another; a null text counts as empty."""
    return F.md5(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))


def pairs_of_blocks(members: DataFrame, threshold: float, block: int) -> DataFrame:
    """``members`` (``component``, ``size`` and more) once for each pair of blocks it is compared in: ``left``, ``right``.

    A large component is cut by set size, in steps of the threshold, and
    then into blocks of about ``block`` sets.  Sets two or more steps apart
    can't reach the threshold, so only blocks of the same or the next step
    meet.  Smaller components are one block.
    """
    # A hair wider than the threshold, so that rounding never sets a pair at the threshold two steps apart.
    step = F.floor(F.log("size") / (1e-9 - math.log(threshold)))
    stepped = members.withColumn("step", step)
    counts = stepped.groupBy("component", "step").agg(F.count(F.lit(1)).alias("n"))
    steps = counts.groupBy("component").agg(
        F.sum("n").alias("total"),
        F.map_from_entries(F.collect_list(F.struct("step", F.ceil(F.col("n") / block).alias("blocks")))).alias("blocks"),
    )

    def named(step: Column, number: Column) -> Column:
        return step * F.lit(2**32) + number

    def blocks_of(step: Column) -> Column:
        count = F.coalesce(F.element_at("blocks", step), F.lit(0))
        numbers = F.when(count > 0, F.sequence(F.lit(0).cast("long"), count - 1)).otherwise(F.array().cast("array<long>"))
        return F.transform(numbers, lambda number: named(step, number))

    around = F.concat(*[blocks_of(F.col("step") + away) for away in (-1, 0, 1)])
    own = named(F.col("step"), F.pmod(F.xxhash64("text_id"), F.element_at("blocks", F.col("step"))))
    whole, none = F.col("total") <= block, F.lit(0).cast("long")
    return (
        stepped.join(steps, "component")
        .withColumn("block", F.when(whole, none).otherwise(own))
        .withColumn("other", F.explode(F.when(whole, F.array(none)).otherwise(around)))
        .select(*members.columns, "block", whole.alias("whole"), F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
    )


def marked_rows(rows: DataFrame, marked: DataFrame, id_col: str) -> DataFrame:
    """The ``rows`` whose id is in ``marked``, without moving them between tasks.

    Ids come from ``monotonically_increasing_id``.  The marked ones are sent
    to all tasks as bits, 64 neighbouring ids to a word: about two bits a row.
    """
    word, place = F.shiftright(id_col, 6), F.pmod(id_col, F.lit(64)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    words = marked.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return rows.join(F.broadcast(words), word == F.col("_word")).filter(F.getbit("_bits", place) == 1).select(*rows.columns)


def near_duplicate_classes(
    docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text", block: int = 512
) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``n_links``, ``n_text_links``, ``kept``, ``text_md5``.

    ``class_id`` is the smallest id reachable over links, ``n_links`` the
    other documents linked directly (copies included) and ``n_text_links``
    the different texts among them.  ``kept`` marks one row of each class,
    with its smallest id.  A null text counts as empty; texts without a word
    link only with their copies.  Ids are integers.  They may repeat: rows
    are told apart by themselves and texts by ``text_md5``.  Rows without an
    id link like others; a class without any id has a null ``class_id``.
    """
    named = docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row_id"), F.col(text_col).alias("text"))
    return _classes_of_rows(named, threshold, block).drop("row_id")


def _classes_of_rows(docs: DataFrame, threshold: float = 0.8, block: int = 512) -> DataFrame:
    """``near_duplicate_classes`` of ``doc_id``, ``row_id`` and ``text``, with the ``row_id``."""
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "row_id", text_digest("text").alias("text_md5"), "text")
    sketches = named.mapInArrow(_sketch, "doc_id long, row_id long, text_md5 string, signature binary, shingles binary")
    sketches = stored(sketches, "near_duplicates")
    # The row that stands for a text or a class: smallest id first, rows without one last.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id", "signature"))
    texts = stored(
        sketches.groupBy("text_md5")
        .agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
        .select("text_md5", "copies", "first.unnamed", "first.doc_id", F.col("first.row_id").alias("text_id"), "first.signature"),
        "near_duplicates",
    )
    groups = stored(connected_components(candidate_links(texts, threshold), "a", "b"), "near_duplicates")
    sets = sketches.select(F.col("row_id").alias("text_id"), "shingles", (F.length("shingles") / 4).alias("size"))
    sets = marked_rows(sets, groups.select(F.col("node").alias("text_id")), "text_id")
    grouped = groups.withColumnRenamed("node", "text_id").join(texts.select("text_id", "copies"), "text_id")
    sized = stored(grouped.join(sets.select("text_id", "size"), "text_id"), "near_duplicates")
    members = pairs_of_blocks(sized, threshold, block)
    # Small groups share tasks; every pair of blocks of a large one has its own.
    bundles = max(1, math.ceil(groups.count() / 1024))
    shared = F.pmod(F.xxhash64("component"), F.lit(bundles))
    members = members.withColumn("_task", F.when(F.col("whole"), shared).otherwise(F.xxhash64("component", "left", "right")))
    members = members.join(sets.drop("size"), "text_id")
    verified = stored(
        members.groupBy("_task").applyInArrow(_verify(threshold), "text_id long, texts long, links long, root long"),
        "near_duplicates",
    )
    classes = connected_components(verified.filter("text_id <> root"), "text_id", "root").withColumnRenamed("node", "text_id")
    linked = verified.groupBy("text_id").agg(F.sum("texts").alias("texts"), F.sum("links").alias("links"))
    heads = (
        classes.join(texts, "text_id")
        .groupBy("component")
        .agg(F.min(F.struct("unnamed", "doc_id", "text_id")).alias("head"))
    )
    result = (
        texts.select("text_md5", "text_id", "copies", F.struct("unnamed", "doc_id", "text_id").alias("own"))
        .join(linked, "text_id", "left")
        .join(classes.join(heads, "component").select("text_id", "head"), "text_id", "left")
        .withColumn("head", F.coalesce("head", "own"))
    )
    return sketches.select("doc_id", "row_id", "text_md5").join(result, "text_md5").select(
        "doc_id",
        "row_id",
        F.col("head.doc_id").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("texts", F.lit(0)).alias("n_text_links"),
        (F.col("row_id") == F.col("head.text_id")).alias("kept"),
        "text_md5",
    )


def one_of_each_class(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8, block: int = 512
) -> DataFrame:
    """``docs`` with one row of each near-duplicate class left, the one with the smallest id.

    Rows equal in id and text are one document, whatever their other
    columns hold.  All columns stay.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row_id"), row), "near_duplicates")
    named = rows.select(F.col(f"row.`{id_col}`").alias("doc_id"), "row_id", F.col(f"row.`{text_col}`").alias("text"))
    kept = _classes_of_rows(named, threshold, block).filter("kept").select("row_id")
    return marked_rows(rows, kept, "row_id").select("row.*")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: five-word shingles, similarity 0.8 or more."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
