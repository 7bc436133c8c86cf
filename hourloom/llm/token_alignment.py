"""Aligning the tokens of two tokenizers over a corpus.

Both tokenizers split the same bytes.  Where a token of each ends at the
same byte, the two are linked, and the text falls into groups there.  How
often two token ids are linked over the whole corpus tells how well they
correspond.

The counts come from an inverted index.  Documents lie in blocks of bounded
text size, and every pair of ids has a bitmap of the documents of a block
that link it, merged from the block's batches, plus planes for the further
times a document does: plane ``k`` holds bit ``k - 1`` of that number.  A
bitmap is kept as document numbers where that is shorter.  Popcounts give a
pair's documents and links, and the same postings carry the pair's score
back to the documents of their block.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourloom.llm.batches import by_text_size
from hourloom.llm.packing import SPLIT_PATTERN
from hourloom.plans.workspace import stored

SPACE = "▁"
BATCH_BYTES, BLOCK_BYTES, BLOCK_DOCUMENTS = 2 << 20, 16 << 20, 1 << 16


class _Vocabulary:
    """Each id's bytes, their number, and the id in decimal with what follows it in a list of groups."""

    def __init__(self, tokens: list[bytes], group_end: str):
        self.tokens = tokens
        self.lengths = np.array([len(token) for token in tokens], np.int64)
        self.inner = np.array([f"{i}," for i in range(len(tokens))], object)
        self.last = np.array([f"{i}{group_end}" for i in range(len(tokens))], object)

    def text(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class _Tokenizers:
    def __init__(self, ranks_path: str, pieces_path: str):
        import sentencepiece
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.model = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self.a = _Vocabulary(sorted(ranks, key=ranks.get), "|")
        self.b = _Vocabulary([self.piece_bytes(i) for i in range(self.model.vocab_size())], ";")

    def piece_bytes(self, number: int) -> bytes:
        piece = self.model.id_to_piece(number)
        return bytes([int(piece[3:-1], 16)]) if self.model.is_byte(number) else piece.replace(SPACE, " ").encode()

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """The ids of both, or none where one of them does not keep the text."""
        if not text:
            return [], []
        spaced = " " + text
        a, b = self.encoding.encode_ordinary(spaced), self.model.encode(text)
        whole = spaced.encode()
        return (a, b) if self.a.text(a) == whole == self.b.text(b) else ([], [])


@lru_cache(maxsize=1)
def _tokenizers(ranks_path: str, pieces_path: str) -> _Tokenizers:
    return _Tokenizers(ranks_path, pieces_path)


def align(tokenizers: _Tokenizers, texts: list[str]) -> tuple[dict[str, list], np.ndarray, np.ndarray]:
    """Counts and groups of each text; and the text and pair of ids (``a << 32 | b``) of every link."""
    encoded = [tokenizers.encode(text) for text in texts]
    counts = np.array([[len(a), len(b)] for a, b in encoded], np.int64).reshape(-1, 2)
    a = np.fromiter((i for ids, _ in encoded for i in ids), np.int64, counts[:, 0].sum())
    b = np.fromiter((i for _, ids in encoded for i in ids), np.int64, counts[:, 1].sum())
    a_ends, b_ends = tokenizers.a.lengths[a].cumsum(), tokenizers.b.lengths[b].cumsum()
    _, a_last, b_last = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
    owner = np.repeat(np.arange(len(texts)), counts[:, 0])[a_last]

    # All ids in the order of the groups: those of a group's first tokenizer, then of its second.
    order = np.empty(len(a) + len(b), object)
    before = np.concatenate([[0], b_last + 1])
    a_group = np.searchsorted(a_last, np.arange(len(a)))
    b_group = np.searchsorted(b_last, np.arange(len(b)))
    a_place, b_place = np.arange(len(a)) + before[a_group], np.arange(len(b)) + a_last[b_group] + 1
    order[a_place], order[b_place] = tokenizers.a.inner[a], tokenizers.b.inner[b]
    order[a_place[a_last]], order[b_place[b_last]] = tokenizers.a.last[a[a_last]], tokenizers.b.last[b[b_last]]
    ends = counts.sum(axis=1).cumsum()
    groups = ["".join(order[start:end].tolist())[:-1] for start, end in zip([0, *ends], ends)]
    links = np.bincount(owner, minlength=len(texts))
    rows = {"n_a": counts[:, 0], "n_b": counts[:, 1], "n_groups": links, "n_links": links}
    return rows | {"groups": groups}, owner, a[a_last] << 32 | b[b_last]


def bitmap(numbers: np.ndarray, size: int) -> bytes:
    """Ascending numbers below ``size`` as a bitmap, or as 16-bit numbers where those are shorter."""
    if len(numbers) * 16 < size:
        return b"n" + numbers.astype("<u2").tobytes()
    bits = np.zeros(size, bool)
    bits[numbers] = True
    return b"b" + np.packbits(bits).tobytes()


def bitmap_numbers(packed: bytes) -> np.ndarray:
    """The numbers a bitmap holds."""
    if packed[:1] == b"n":
        return np.frombuffer(packed, "<u2", offset=1)
    return np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8, offset=1)))


def _postings(owners: np.ndarray, pairs: np.ndarray, size: int) -> dict[str, list]:
    """One row per pair and plane of a block: its bitmap and popcount."""
    order = np.lexsort((owners, pairs))
    pairs, owners = pairs[order], owners[order]
    new = np.flatnonzero((np.diff(pairs, prepend=-1) != 0) | (np.diff(owners, prepend=-1) != 0))
    further = np.diff(np.append(new, len(pairs))) - 1
    pairs, owners = pairs[new], owners[new]
    planes = [np.ones(len(pairs), bool)]
    planes += [further >> bit & 1 == 1 for bit in range(int(further.max(initial=0)).bit_length())]
    rows: dict[str, list] = {"pair": [], "plane": [], "documents": [], "popcount": []}
    for plane, held in enumerate(planes):
        of_plane, numbers = pairs[held], owners[held]
        starts = np.flatnonzero(np.diff(of_plane, prepend=-1))
        ends = np.append(starts, len(of_plane))[1:]
        rows["pair"] += of_plane[starts].tolist()
        rows["plane"] += [plane] * len(starts)
        rows["documents"] += [bitmap(numbers[start:end], size) for start, end in zip(starts, ends)]
        rows["popcount"] += (ends - starts).tolist()
    return rows


SCHEMA = """doc_id {}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,
    block long, number int, pair long, plane int, documents binary, popcount long"""


def index_alignments(docs: DataFrame, ranks_path: str, pieces_path: str, id_col: str, text_col: str) -> DataFrame:
    """Rows of documents (``pair`` is null) and of postings (``pair`` is not), by ``block``."""
    kind = docs.schema[id_col].dataType.simpleString()
    columns = [part.split()[0] for part in SCHEMA.format(kind).replace("\n", " ").split(", ")]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(ranks_path, pieces_path)
        block, size, text_bytes, links = TaskContext.get().partitionId() << 32, 0, 0, []

        def closed() -> Iterator[pa.RecordBatch]:
            if links:
                owners, pairs = (np.concatenate(parts) for parts in zip(*links))
                yield from rows(_postings(owners, pairs, size), block)

        def rows(values: dict, block: int) -> Iterator[pa.RecordBatch]:
            length = len(next(iter(values.values())))
            values["block"] = np.full(length, block)
            filled = {c: pa.array(values[c]) if c in values else pa.nulls(length) for c in columns}
            yield pa.RecordBatch.from_arrays([filled[c].cast(types[c]) for c in columns], names=columns)

        for batch in by_text_size(batches, 1, BATCH_BYTES):
            types = OUTPUT | {"doc_id": batch.column(0).type}
            if text_bytes + batch.column(1).nbytes > BLOCK_BYTES or size + batch.num_rows > BLOCK_DOCUMENTS:
                yield from closed()
                block, size, text_bytes, links = block + 1, 0, 0, []
            found, owners, pairs = align(tokenizers, [text or "" for text in batch.column(1).to_pylist()])
            found["groups_sha256"] = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in found.pop("groups")]
            yield from rows(found | {"doc_id": batch.column(0), "number": np.arange(size, size + batch.num_rows)}, block)
            links.append((owners + size, pairs))
            size, text_bytes = size + batch.num_rows, text_bytes + batch.column(1).nbytes
        yield from closed()

    return docs.select(id_col, text_col).mapInArrow(index, SCHEMA.format(kind))


OUTPUT = dict.fromkeys(["n_a", "n_b", "n_groups", "n_links", "block", "pair", "popcount"], pa.int64()) | {
    "groups_sha256": pa.string(),
    "number": pa.int32(),
    "plane": pa.int32(),
    "documents": pa.binary(),
}


def linked_pairs(index: DataFrame) -> DataFrame:
    """Every linked pair of ids: ``a``, ``b``, the ``documents`` and ``links`` that hold it.

    ``best`` says that no other pair of the same ``b`` has more links.
    """
    times = F.expr("if(plane > 0, shiftleft(1L, plane - 1), 1L)")
    counted = index.filter("pair IS NOT NULL").groupBy("pair").agg(
        F.sum(F.when(F.col("plane") == 0, F.col("popcount"))).alias("documents"), F.sum(F.col("popcount") * times).alias("links")
    )
    a, b = F.shiftright("pair", 32), F.col("pair").bitwiseAND(0xFFFFFFFF)
    best = F.col("links") == F.max("links").over(Window.partitionBy("b"))
    return counted.select("pair", a.alias("a"), b.alias("b"), "documents", "links").withColumn("best", best)


def align_tokens(
    docs: DataFrame, ranks_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Each document's alignment and score; and all linked pairs with their counts.

    ``ranks_path`` is a byte-level vocabulary as tiktoken ranks (A),
    ``pieces_path`` a sentencepiece model that puts a space in front (B); A
    gets that space too.  ``n_best`` counts a document's links that are the
    best of their B id, ``count_sum`` adds up the corpus-wide links of its
    pairs.  Null and empty texts, and those that a tokenizer does not keep
    byte for byte, have no tokens.  Repeated rows count each by itself.
    """
    index = stored(index_alignments(docs, ranks_path, pieces_path, id_col, text_col), "token_alignment")
    pairs = stored(linked_pairs(index), "token_alignment")
    scored = index.filter("pair IS NOT NULL").select(F.col("block").alias("held_in"), "pair", "plane", "documents")
    scored = scored.join(pairs.select("pair", "links", "best"), "pair").drop("pair")
    found = index.filter("pair IS NULL").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "block", "number")

    def add_scores(documents: pa.Table, postings: pa.Table) -> pa.Table:
        numbers = documents["number"].to_numpy()
        best, total = (np.zeros(int(numbers.max(initial=0)) + 1, np.int64) for _ in range(2))
        for packed, plane, links, is_best in zip(*(postings[c].to_pylist() for c in ("documents", "plane", "links", "best"))):
            at, times = bitmap_numbers(packed), 1 << max(plane - 1, 0)
            total[at] += links * times
            if is_best:
                best[at] += times
        kept = documents.drop_columns(["block", "number", "groups_sha256"])
        kept = kept.append_column("n_best", pa.array(best[numbers])).append_column("count_sum", pa.array(total[numbers]))
        return kept.append_column("groups_sha256", documents["groups_sha256"])

    kind = found.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return found.groupBy("block").cogroup(scored.groupBy("held_in")).applyInArrow(add_scores, schema), pairs


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents aligned between the public 50k byte-level and 32k piece vocabularies."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return align_tokens(docs, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")[0]
