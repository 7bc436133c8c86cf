"""Shards of equal size by histogram sort.

Rows sort by a hash of their text, then of their id, so copies lie next to
each other and no run of ids or sources makes a shard special.  Rounds of
exact byte counts below candidate boundaries narrow every splitter down,
each round looking only into the key ranges that still hold one, until the
cut is within the tolerance; one exchange then moves the rows.  A group of
copies is cut only where it is too large to keep whole within the
tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourloom.plans.workspace import stored

#: A key has 36 bits of the text's hash and 27 of the id's; a round reads 9 more of them.
TEXT_BITS, ID_BITS, ROUND_BITS = 36, 27, 9


def find_splitters(sized: DataFrame, shards: int, tolerance: float = 0.005) -> list[int]:
    """The first key of every shard but the first, for rows of ``key`` and ``size``.

    Counts go to the driver as at most 512 rows for each splitter and round.
    """
    total = int(sized.agg(F.sum("size")).first()[0] or 0)
    allowed = tolerance * total / shards
    splitters: dict[int, int] = {}
    # For each range of keys under scrutiny: the bytes below it and the splitters within.
    ranges: dict[int, tuple[int, list[int]]] = {0: (0, list(range(1, shards)))}
    shift = TEXT_BITS + ID_BITS
    while ranges and total:
        active = sized.filter(F.shiftright("key", shift).isin(list(ranges))) if shift < TEXT_BITS + ID_BITS else sized
        shift -= ROUND_BITS
        bins = active.groupBy(F.shiftright("key", shift).alias("bin")).agg(F.sum("size").alias("size")).collect()
        narrower: dict[int, tuple[int, list[int]]] = {}
        for prefix, (below, wanted) in ranges.items():
            own = sorted((r["bin"], r["size"]) for r in bins if r["bin"] >> ROUND_BITS == prefix)
            for number, size in own:
                inside = [k for k in wanted if below <= k * total / shards < below + size]
                for k in inside:
                    over = k * total / shards - below
                    if min(over, size - over) <= allowed or not shift:
                        splitters[k] = (number + (over > size - over)) << shift
                    else:
                        narrower.setdefault(number, (below, []))[1].append(k)
                below += size
        ranges = narrower
    return [splitters[k] for k in sorted(splitters)]


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", slot_rows: int = 200_000) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    A document's size is its text's UTF-8 bytes and 8 for the id; a null
    text has none.  Slots number a shard's documents from 0 without a gap.
    Rows that repeat an id and text are placed one by one.
    """
    text = F.coalesce(text_col, F.lit(""))
    key = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 64 - TEXT_BITS), ID_BITS)
    key = key + F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit("id")), 64 - ID_BITS)
    sized = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            key.alias("key"),
        ),
        "sharding",
    )
    cuts = F.array(*[F.lit(k).cast("long") for k in find_splitters(sized, shards)]).cast("array<long>")
    placed = sized.withColumn("shard", F.size(F.filter(cuts, lambda cut: cut <= F.col("key"))))
    # Within a shard, slots are counted in even parts of about ``slot_rows``.
    parts = max(1, sized.count() // (shards * slot_rows))
    placed = placed.withColumn("part", F.pmod(F.col("key"), F.lit(parts)))
    counts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    order = Window.partitionBy("shard", "part").orderBy("key", "doc_id", "size")
    numbered = placed.withColumn("place", F.row_number().over(order)).join(offsets, ["shard", "part"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    shards = assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), 24)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
