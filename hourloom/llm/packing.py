"""Packing documents into fixed-length training sequences.

Documents are tokenised once into pieces of at most ``capacity`` tokens.
Pieces are dealt over groups, and every group packs its own by best-fit
decreasing.  Dual feasible functions give a lower bound on the sequences a
group needs; a group that meets its bound is certified optimal and final.
Groups with a gap release the sequences that still have room; those meet
in new groups, mixed with the leftovers of other groups, and are packed
again.  A repacking is kept only where it saves a sequence.
"""

from __future__ import annotations

import base64
import json
import math
import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.plans.workspace import stored

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space with white space on both sides: only there do neighbouring words share a token.
SHARED_SPACE = re.compile(r"\s (?!\S)")
#: Longer words, as in text without spaces, are not kept.
CACHED_WORDS, CACHED_LENGTH = 400_000, 64


class _PackedIds(dict):
    """Little-endian 32-bit token ids of a word and the space before it."""

    def __init__(self, ranks_path: str, tokenizer_path: str | None):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokenizer_path, self.added = tokenizer_path, []
        if tokenizer_path:
            with open(tokenizer_path, encoding="utf-8") as file:
                self.added = [token["content"] for token in json.load(file).get("added_tokens") or []]

    @cached_property
    def tokenizer(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.tokenizer_path)

    def pack(self, text: str) -> bytes:
        ids = self.encoding.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        if len(word) > CACHED_LENGTH:
            return self.pack(" " + word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        packed = self[word] = self.pack(" " + word)
        return packed

    def document(self, text: str) -> bytes:
        if any(token in text for token in self.added):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        if SHARED_SPACE.search(text):
            return self.pack(text)
        first, *words = text.split(" ")
        return self.pack(first) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def _packed_ids(ranks_path: str, tokenizer_path: str | None) -> _PackedIds:
    return _PackedIds(ranks_path, tokenizer_path)


def token_pieces(
    docs: DataFrame,
    ranks_path: str,
    capacity: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """One row per piece: id, ``piece``, ``start``, ``length``, ``ids_crc32``.

    ``ranks_path`` is a byte-level BPE vocabulary as tiktoken ranks, and
    ``tokenizer_path`` the same one as a ``tokenizers`` file: the strings of
    its added tokens stand for those tokens in a text.  Without it they are
    ordinary text.  ``end_id`` closes every document.  Only documents over
    ``capacity`` are cut, and only their first piece may be shorter.  A null
    text counts as empty.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed, end = _packed_ids(ranks_path, tokenizer_path), struct.pack("<I", end_id)
        for batch in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = memoryview(packed.document(text.as_py() or "") + end)
                total = len(ids) // 4
                at, n = 0, (total - 1) % capacity + 1
                for k in range(math.ceil(total / capacity)):
                    row.append(i)
                    piece.append(k)
                    start.append(at)
                    length.append(n)
                    crc.append(zlib.crc32(ids[4 * at : 4 * (at + n)]))
                    at, n = at + n, capacity
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row, pa.int64())),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(crc, pa.int64()),
                ],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        pieces, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its offset there; longest items go first."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, made = 0, 0  # bit r is set while some bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fits = open_rooms >> n
        if fits:
            r = n + (fits & -fits).bit_length() - 1
            b = room[r].pop()
            if not room[r]:
                open_rooms ^= 1 << r
        else:
            r, b, made = capacity, made, made + 1
        bins[i], offsets[i] = b, capacity - r
        if r > n:
            room[r - n].append(b)
            open_rooms |= 1 << (r - n)
    return bins, offsets


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins any packing needs, from dual feasible functions.

    The first family counts items over ``capacity - e`` as whole bins and
    drops those under ``e``; the second rounds each item down to a multiple
    of a ``k + 1``-th of a bin, worth a ``k``-th.
    """
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    whole, words = count[::-1].cumsum()[::-1], (count * size).cumsum()
    best = 0
    for e in range(capacity // 2 + 1):
        large = whole[capacity - e + 1] if e else 0
        middle = words[capacity - e] - (words[e - 1] if e else 0)
        best = max(best, int(large) + -(-int(middle) // capacity))
    for k in range(1, 21):
        parts = (k + 1) * size
        exact = parts % capacity == 0
        worth = np.where(exact, size * k, parts // capacity * capacity)
        best = max(best, -(-int((count * worth).sum()) // (k * capacity)))
    return best


def pack_pieces(pieces: DataFrame, capacity: int = 1024, group_rows: int = 65_536, rounds: int = 3) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, its place in the sequence.

    Needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``).  Repeated
    rows are packed as separate pieces.  Groups hold about ``group_rows``
    pieces whatever the input's size; ``rounds`` bounds the repackings.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    columns = ", ".join(f"`{c}` {pieces.schema[c].dataType.simpleString()}" for c in kept)
    schema = f"{columns}, sequence_id long, offset long, _open boolean"

    def packer(number: int):
        def pack(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            rows = rows.sort_by([("length", "ascending"), ("doc_id", "ascending"), ("piece", "ascending")])
            lengths = rows["length"].to_numpy()
            sequences, offsets = rows["sequence_id"].to_numpy(), rows["offset"].to_numpy()
            bins, places = best_fit_decreasing(lengths, capacity)
            before, made = len(np.unique(sequences)), int(bins.max()) + 1
            if number == 0 or made < before:
                sequences, offsets = (number << 58) + (key[0].as_py() << 20) + bins, places
            own = np.unique(sequences, return_inverse=True)[1]
            gap = (made if number == 0 else min(made, before)) > fewest_bins(lengths, capacity)
            room = np.bincount(own, weights=lengths)[own] < capacity
            columns = [rows[c] for c in kept] + [pa.array(x) for x in (sequences, offsets, room & gap)]
            return pa.table(columns, names=[*kept, "sequence_id", "offset", "_open"])

        return pack

    state = pieces.select(*kept, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    deal, count, final = F.xxhash64("doc_id", "piece"), pieces.count(), []
    for number in range(rounds):
        groups = max(1, math.ceil(count / group_rows))
        dealt = state.withColumn("_group", F.pmod(deal, F.lit(groups)))
        packed = stored(dealt.groupBy("_group").applyInArrow(packer(number), schema), "packing")
        final.append(packed.filter(~F.col("_open")).drop("_open"))
        state = packed.filter("_open").drop("_open")
        count = state.count()
        if not count:
            break
        deal = F.xxhash64("sequence_id", F.lit(number))
    out = state
    for part in final:
        out = out.union(part)
    return out


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    return pack_corpus(spark.read.parquet(f"{data_dir}/documents.parquet"))


def pack_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document goes, by the public 50k byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = token_pieces(docs, f"{folder}/byte_bpe_50k.tiktoken", tokenizer_path=f"{folder}/byte_bpe_50k.json")
    return pack_pieces(stored(pieces, "packing"))
