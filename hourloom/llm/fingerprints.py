"""Fingerprints of texts from prefix polynomial hashes.

The hashes of all prefixes of a text, modulo two primes, answer in constant
time whether any two spans are equal, and a binary search over them finds
how far two texts agree from given places.  The fingerprint is the hash of
the whole text with its length; two texts are as alike as the share of
them that spans found in both, in the same order, cover.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Two primes under 2^31 and a base for each.
PRIMES = np.array([2_147_483_647, 2_147_483_629], np.uint64)
BASES = (911_382_323, 972_663_749)
INVERSES = tuple(pow(base, -1, int(prime)) for base, prime in zip(BASES, PRIMES, strict=True))
BLOCK = 1 << 16
#: Texts that disagree somewhere agree again where this many characters are equal.
SPAN = 16
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _first_powers(bases: tuple[int, ...]) -> np.ndarray:
    powers = np.ones((2, BLOCK + 1), np.uint64)
    for row, base in enumerate(bases):
        prime, done = PRIMES[row], 1
        while done <= BLOCK:
            step = np.uint64(pow(base, done, int(prime)))
            more = min(done, BLOCK + 1 - done)
            powers[row, done : done + more] = powers[row, :more] * step % prime
            done += more
    return powers


_POWERS = _first_powers(BASES)
_INVERSE_POWERS = _first_powers(INVERSES)


def _furthest(agree: Callable[[int], bool], most: int) -> int:
    """The largest length up to ``most`` that agrees, as all shorter ones do."""
    high = 1
    while high <= most and agree(high):
        high *= 2
    low, high = high // 2, min(high - 1, most)
    while low < high:
        middle = (low + high + 1) // 2
        if agree(middle):
            low = middle
        else:
            high = middle - 1
    return low


def _may_be_in(keys: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Where ``keys`` may be among ``others``: all that are, and a few more."""
    mask = np.uint64((1 << (len(others).bit_length() + 4)) - 1)
    table = np.zeros(int(mask) + 1, bool)
    table[others & mask] = True
    return np.flatnonzero(table[keys & mask])


def _numbered(keys: np.ndarray) -> np.ndarray:
    """Keys that also tell the first, second and further rows of an equal key apart."""
    order = np.argsort(keys, kind="stable")
    ordered, at = keys[order], np.arange(len(keys))
    fresh = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    out = np.empty_like(keys)
    out[order] = ordered + (at - np.maximum.accumulate(np.where(fresh, at, 0))).astype(np.uint64) * _ODD
    return out


def _heaviest_chain(runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The runs ``(start, other_start, length)`` of greatest total length that are in order in both texts.

    They come in order of ``start`` and don't overlap there.
    """
    # The best chains by where they end in the other text; later ends are heavier.
    ends, weights, last, before = [], [], [], []
    for k, (_, start, length) in enumerate(runs):
        at = bisect_right(ends, start)
        weight, end = length + (weights[at - 1] if at else 0), start + length
        before.append(last[at - 1] if at else -1)
        low = bisect_left(ends, end)
        if (low and weights[low - 1] >= weight) or (low < len(ends) and ends[low] == end and weights[low] >= weight):
            continue
        high = bisect_right(weights, weight, low)
        ends[low:high], weights[low:high], last[low:high] = [end], [weight], [k]
    chain, k = [], last[-1] if last else -1
    while k >= 0:
        chain.append(runs[k])
        k = before[k]
    return chain[::-1]


class PrefixHashes:
    """Hashes of all prefixes of a text; ``prefix[k]`` sums ``code * base ** i`` over the first ``k``."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        self.length = len(codes)
        self.prefix = np.zeros((2, self.length + 1), np.uint32)
        for row in range(2):
            prime, sum_before = PRIMES[row], np.uint64(0)
            for at in range(0, self.length, BLOCK):
                part = codes[at : at + BLOCK].astype(np.uint64) + np.uint64(1)
                terms = part * _POWERS[row, : len(part)] % prime
                if at:
                    terms = terms * np.uint64(pow(BASES[row], at, int(prime))) % prime
                sums = (np.cumsum(terms) + sum_before) % prime
                self.prefix[row, at + 1 : at + 1 + len(part)] = sums
                sum_before = sums[-1]

    def fingerprint(self) -> str:
        return f"{self.length:x}-{self.prefix[0, -1]:08x}{self.prefix[1, -1]:08x}"

    def span_equals(self, start: int, other: PrefixHashes, other_start: int, length: int) -> bool:
        """Whether ``length`` characters from ``start`` equal those of ``other`` from ``other_start``."""
        for row in range(2):
            prime = int(PRIMES[row])
            mine = int(self.prefix[row, start + length]) - int(self.prefix[row, start])
            its = int(other.prefix[row, other_start + length]) - int(other.prefix[row, other_start])
            # Bring both to the same power of the base.
            if start < other_start:
                mine *= pow(BASES[row], other_start - start, prime)
            elif start > other_start:
                its *= pow(BASES[row], start - other_start, prime)
            if (mine - its) % prime:
                return False
        return True

    def common_extension(self, start: int, other: PrefixHashes, other_start: int, most: int | None = None) -> int:
        """The most characters, up to ``most``, that agree from the two places on."""
        room = min(self.length - start, other.length - other_start)
        return _furthest(lambda n: self.span_equals(start, other, other_start, n), room if most is None else min(room, most))

    def common_end(self, end: int, other: PrefixHashes, other_end: int, most: int) -> int:
        """The most characters, up to ``most``, that agree up to the two places."""
        return _furthest(lambda n: self.span_equals(end - n, other, other_end - n, n), most)

    @cached_property
    def spans(self) -> np.ndarray:
        """A key for the ``SPAN`` characters from each place on, equal for equal characters."""
        count = max(0, self.length - SPAN + 1)
        keys = np.zeros(count, np.uint64)
        for row in range(2):
            prime = PRIMES[row]
            for at in range(0, count, BLOCK):
                upto = min(at + BLOCK, count)
                sums = self.prefix[row, at + SPAN : upto + SPAN] + (prime - self.prefix[row, at:upto])
                sums = sums * _INVERSE_POWERS[row, : upto - at] % prime
                if at:
                    sums = sums * np.uint64(pow(INVERSES[row], at, int(prime))) % prime
                keys[at:upto] = keys[at:upto] << np.uint64(32) | sums
        return keys

    def _common_runs(self, other: PrefixHashes, gaps: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int]]:
        """Runs of places in the gaps from which ``SPAN`` characters agree, in order in both texts."""

        def places(text: PrefixHashes, bounds: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
            at = np.concatenate([np.arange(start, end - SPAN + 1) for start, end in bounds])
            gap = np.repeat(np.arange(len(bounds), dtype=np.uint64), [end - start - SPAN + 1 for start, end in bounds])
            return at, text.spans[at] ^ gap * _ODD

        mine, keys = places(self, [gap[:2] for gap in gaps])
        its, other_keys = places(other, [gap[2:] for gap in gaps])
        some = _may_be_in(keys, other_keys)
        if not len(some):
            return []
        mine, keys = mine[some], keys[some]
        some = _may_be_in(other_keys, keys)
        its, other_keys = its[some], other_keys[some]
        if not len(some):
            return []
        # Where characters repeat, the first place goes with the first, the second with the second.
        _, a, b = np.intersect1d(_numbered(keys), _numbered(other_keys), assume_unique=True, return_indices=True)
        order = np.argsort(a)
        a, b = mine[a[order]], its[b[order]]
        if not len(a):
            return []
        edges = np.flatnonzero(np.concatenate([[True], (np.diff(a) != 1) | (np.diff(b) != 1), [True]]))
        firsts = edges[:-1]
        return _heaviest_chain(list(zip(a[firsts].tolist(), b[firsts].tolist(), np.diff(edges).tolist(), strict=True)))

    def shared(self, other: PrefixHashes) -> int:
        """The characters in spans that both texts have in the same order.

        The common beginning and end count at any length, and so does what
        extends a shared span; a span between two edits counts from
        ``SPAN`` characters on.
        """
        total, gaps = 0, [(0, self.length, 0, other.length)]
        while gaps:
            wide = []
            for start, end, other_start, other_end in gaps:
                most = min(end - start, other_end - other_start)
                begin = self.common_extension(start, other, other_start, most)
                close = self.common_end(end, other, other_end, most - begin)
                total += begin + close
                if most - begin - close >= SPAN:
                    wide.append((start + begin, end - close, other_start + begin, other_end - close))
            runs = self._common_runs(other, wide) if wide else []
            gaps, k = [], 0
            for start, end, other_start, other_end in wide:
                found = k
                while k < len(runs) and runs[k][0] < end:
                    at, other_at, places = runs[k]
                    # Neighbouring runs may overlap in either text by less than a span.
                    over = max(0, start - at, other_start - other_at)
                    length = places + SPAN - 1 - over
                    gaps.append((start, at + over, other_start, other_at + over))
                    start, other_start = at + over + length, other_at + over + length
                    total += length
                    k += 1
                if k > found:
                    gaps.append((start, end, other_start, other_end))
        return total

    def likeness(self, other: PrefixHashes) -> float:
        """The share of the longer text that shared spans cover; 1 for equal texts only."""
        longer = max(self.length, other.length)
        return self.shared(other) / longer if longer else 1.0


def with_neighbours(docs: DataFrame, range_chars: int = 4_000_000, most_ranges: int = 10_000) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) in partitions where each row is followed by the next one.

    Rows go by descending id, those without an id last, and the first row
    follows the last.  They are dealt over ranges of ids of about
    ``range_chars`` characters (longer ones beyond ``most_ranges``), and the
    first row of each range also closes the one before, as ``closing``.
    """
    lowest = -(2**63)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("order"), "doc_id", "text")
    chars = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = int(min(most_ranges, max(1, chars // range_chars)))
    shares = [k / ranges for k in range(1, ranges)]
    cuts = sorted(set(docs.agg(F.percentile_approx("order", shares, 20 * ranges)).first()[0] or [])) if shares else []
    above = F.lit(0)
    if cuts:
        above = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col("order")))
    placed = docs.withColumn("range", above)
    tops = sorted(tuple(r) for r in placed.groupBy("range").agg(F.max("order")).collect())
    # One row for each range: the first row of the next lower range, or of the highest, closes it.
    closes = [(*tops[i - 1], tops[i][0]) for i in range(len(tops))]
    small = docs.sparkSession.createDataFrame(closes or [(0, 0, 0)], "range int, order long, closed int")
    copies = placed.join(F.broadcast(small), ["range", "order"]).select(
        F.col("closed").alias("range"), F.lit(True).alias("closing"), "order", "doc_id", "text"
    )
    everything = placed.select("range", F.lit(False).alias("closing"), "order", "doc_id", "text").union(copies)
    return everything.repartition("range").sortWithinPartitions(
        "range", "closing", F.desc("order"), F.xxhash64("text")
    ).select("range", "closing", "doc_id", "text")


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The fingerprint of every text, and its likeness to an edited text and to the next one.

    The edited text has its last half (rounded down) replaced by the first
    as many characters of the next document's text, or all if it is
    shorter.  A null text counts as empty.  Characters are code points.
    """

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            ids, out = [], []
            for part, closing, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text = text or ""
                own = None
                if held is not None and held[0] == part:
                    own = PrefixHashes(text)
                    ids.append(held[1])
                    out.append(compare(held[2], held[3] or PrefixHashes(held[2]), text, own))
                held = None if closing else (part, doc_id, text, own)
            columns = [pa.array(ids, batch.schema.field("doc_id").type), *map(pa.array, zip(*out, strict=True))]
            if out:
                yield pa.RecordBatch.from_arrays(columns, names=[name for name, _ in names])

    def compare(text: str, own: PrefixHashes, after: str, following: PrefixHashes) -> tuple:
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        hashes = PrefixHashes(edited)
        digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
        likeness = own.likeness(hashes), own.likeness(following)
        return len(text), digest, own.fingerprint(), hashes.fingerprint(), *likeness

    names = [
        ("doc_id", docs.schema[id_col].dataType.simpleString()),
        ("n_chars", "long"),
        ("edited_sha256", "string"),
        ("fingerprint", "string"),
        ("edited_fingerprint", "string"),
        ("near_edited", "double"),
        ("near_next", "double"),
    ]
    ordered = with_neighbours(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
    return ordered.mapInArrow(fingerprint, ", ".join(f"{name} {kind}" for name, kind in names))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return fingerprint_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
