"""Array expressions that stay linear, or nearly so, in the length of the array."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` needs it in a lambda."""
    return F.transform(F.array(value), use)[0]


def chunked(items: Column, width: int = 64) -> Column:
    """The array cut into arrays of ``width`` elements; an empty one gives one empty part."""
    last = F.floor((F.greatest(F.size(items), F.lit(1)) - 1) / width).cast("int")
    return bound(items, lambda all_: F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(all_, k * width + 1, width)))


def _before_each(numbers: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each element, all elements before it merged, from 0.

    Merging chunk by chunk keeps this far from quadratic.
    """

    def merged(part: Column) -> Column:
        return F.aggregate(part, F.lit(0).cast("long"), merge)

    def of_chunk(chunk: Column, before: Column) -> Column:
        return bound(before, lambda start: F.transform(chunk, lambda _, i: merge(start, merged(F.slice(chunk, 1, i)))))

    def of_chunks(chunks: Column) -> Column:
        return bound(
            F.transform(chunks, merged),
            lambda done: F.flatten(F.transform(chunks, lambda chunk, k: of_chunk(chunk, merged(F.slice(done, 1, k))))),
        )

    return bound(chunked(numbers), of_chunks)


def sums_before(numbers: Column) -> Column:
    """For each element, the sum of all elements before it."""
    return _before_each(numbers, lambda done, x: done + x)


def most_before(numbers: Column) -> Column:
    """For each element, the greatest of 0 and all elements before it."""
    return _before_each(numbers, lambda done, x: F.greatest(done, x))


def pieces(text: Column, pattern: str) -> Column:
    """``gap`` and ``match`` for every match of ``pattern`` in order, then the rest with a null match."""
    gaps = F.split(text, pattern, -1).alias("gap")
    return F.arrays_zip(gaps, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))


def placed_matches(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` with its ``start`` and ``end`` (exclusive) in code points."""

    def placed(parts: Column) -> Column:
        lengths = F.transform(parts, lambda p: (F.length(p["gap"]) + F.coalesce(F.length(p["match"]), F.lit(0))).cast("long"))

        def span(part: Column, before: Column) -> Column:
            start = before + F.length(part["gap"])
            return F.struct(part["match"].alias("match"), start.alias("start"), (start + F.length(part["match"])).alias("end"))

        return F.filter(F.zip_with(parts, sums_before(lengths), span), lambda s: s["match"].isNotNull())

    return bound(pieces(text, pattern), placed)


def replace_spans(text: Column, spans: Column, by: str) -> Column:
    """``text`` with ``by`` in place of its ``spans``, which have ``start`` and ``end`` and come by start.

    Overlapping spans are replaced as one.  The text is first cut at every
    few spans, so that no span is looked up from the text's beginning.
    """

    def cut(start: Column | int, end: Column, whole: Column) -> Column:
        return F.substring(whole, (start + 1).cast("int"), (end - start).cast("int"))

    def replaced(part: Column) -> Column:
        first = part[0]["after"]
        stretch = cut(first, F.element_at(part, -1)["start"], text)
        return bound(
            stretch,
            lambda own: F.array_join(F.transform(part, lambda s: F.concat(cut(s["after"] - first, s["start"] - first, own), F.lit(by))), ""),
        )

    ends = F.transform(spans, lambda s: s["end"].cast("long"))
    gaps = F.zip_with(spans, most_before(ends), lambda s, after: F.struct(after.alias("after"), s["start"].cast("long").alias("start")))
    apart = F.filter(gaps, lambda s: s["start"] >= s["after"])
    rest = cut(F.array_max(ends), F.length(text).cast("long"), text)
    return F.when(F.size(spans) > 0, F.concat(F.array_join(F.transform(chunked(apart), replaced), ""), rest)).otherwise(text)
