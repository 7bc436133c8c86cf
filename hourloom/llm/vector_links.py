"""Near-duplicate embeddings by an inverted multi-index.

A codebook for each half of the vectors spans a product grid of cells, and
every vector is filed under its own cell.  A vector visits the cells
nearest first: a cell's distance is how far the vector would have to move
to fall into it, combined over both halves.  The visit ends where a
neighbour at the similarity threshold is no longer expected at the target
recall; every visited cell is then compared in double precision.  Equal
vectors are filed once and only count.  The visitors of a cell and the
vectors filed there are split into blocks, and every pair of blocks is
compared on its own, so that no task holds a whole crowded cell.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.llm.blocks import linked_roots
from hourloom.operators.graph import connected_components
from hourloom.plans.workspace import stored


COMPARED = "first_id long, links long, root long"


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def learn_codebook(points: np.ndarray, size: int, steps: int = 10, seed: int = 7) -> np.ndarray:
    """Centres by k-means."""
    start = np.random.default_rng(seed).choice(len(points), min(size, len(points)), replace=False)
    centres = points[start]
    for _ in range(steps):
        own = nearest(points, centres)
        for k in np.unique(own):
            centres[k] = points[own == k].mean(axis=0)
    return np.unique(centres, axis=0)


class ProductGrid:
    """The cells spanned by one codebook for each half of the unit vectors."""

    def __init__(self, sample: np.ndarray, size: int):
        self.half = sample.shape[1] // 2
        self.books = [learn_codebook(x.copy(), size) for x in (sample[:, : self.half], sample[:, self.half :])]

    def ways(self, units: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each half: every vector's own centre, and the squared way from it to all centres."""
        found = []
        for part, centres in zip((units[:, : self.half], units[:, self.half :]), self.books, strict=True):
            far = (centres**2).sum(axis=1) - 2 * part @ centres.T
            near = far.argmin(axis=1)
            apart = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(axis=2))[near]
            way = (far - far.min(axis=1, keepdims=True)) / (2 * np.where(apart > 0, apart, 1))
            found.append((near, way**2))
        return found

    def visits(self, units: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, cell and whether it is the row's own, for every cell within ``reach`` of a vector.

        Both halves are sorted by their ways.  For each centre of the first
        half in turn, the second's are taken from the nearest on, until the
        two ways add up to more than the reach; the grid is never spelt out.
        """
        (near, first), (its_near, second) = self.ways(units)
        order, its_order = first.argsort(axis=1), second.argsort(axis=1)
        first, second = np.take_along_axis(first, order, 1), np.take_along_axis(second, its_order, 1)
        rows, cells, size = [], [], len(self.books[1])
        for step in range(first.shape[1]):
            going = np.flatnonzero(first[:, step] <= reach**2)
            if not len(going):
                break
            row, its_step = np.nonzero(first[going, step, None] + second[going] <= reach**2)
            rows.append(going[row])
            cells.append(order[going[row], step] * size + its_order[going[row], its_step])
        rows, cells = np.concatenate(rows), np.concatenate(cells)
        return rows, cells, near[rows] * size + its_near[rows] == cells


def unit_vectors(column: pa.ChunkedArray | pa.Array, dimension: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return values / np.sqrt((values**2).sum(axis=1, keepdims=True))


def is_comparable(vector: str) -> Column:
    """With finite components that aren't all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(vector, lambda x: x != 0)


def _visit(grid: ProductGrid, dimension: int, reach: float):
    def visit(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                row, cell, own = grid.visits(unit_vectors(part.column("vector"), dimension), reach)
                take = part.take(pa.array(row))
                columns = [*take.columns, pa.array(cell), pa.array(own)]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "cell", "at_home"])

    return visit


def pairs_of_blocks(visits: DataFrame, block: int) -> DataFrame:
    """The rows of every pair of a block of visitors and a block of filed vectors of a cell.

    A pair is named by ``group``, ``cell``, ``visiting`` and ``filing`` and
    has about ``block`` filed vectors and four times as many visitors at
    most; ``filed`` tells them apart.  Vectors visit their own cell too.
    """
    sizes = visits.groupBy("group", "cell").agg(
        F.ceil(F.count(F.lit(1)) / (4 * block)).alias("visitings"), F.ceil(F.count_if("at_home") / block).alias("filings")
    )
    own_visiting, own_filing = F.pmod(F.xxhash64("first_id"), "visitings"), F.pmod(F.xxhash64("first_id", F.lit(1)), "filings")

    def pair(visiting: Column, filing: Column, filed: bool) -> Column:
        return F.struct(visiting.alias("visiting"), filing.alias("filing"), F.lit(filed).alias("filed"))

    as_visitor = F.transform(F.sequence(F.lit(0), F.col("filings") - 1), lambda filing: pair(own_visiting, filing, False))
    as_filed = F.transform(F.sequence(F.lit(0), F.col("visitings") - 1), lambda visiting: pair(visiting, own_filing, True))
    pairs = F.when(F.col("at_home"), F.concat(as_visitor, as_filed)).otherwise(as_visitor)
    # Stored sizes are known to be small, so that the visits need no shuffle by cell to meet them.
    sizes = stored(sizes.filter("filings > 0"), "vector_links")
    dealt = visits.join(sizes, ["group", "cell"]).withColumn("pair", F.explode(pairs))
    dealt = dealt.select("group", "cell", "pair.*", "first_id", "copies", "vector")
    # Without this, rows that were dealt by cell alone would stay so, a crowded cell in one task.
    return dealt.repartition("group", "cell", "visiting", "filing")


def _compare(grid: ProductGrid, dimension: int, reach: float, threshold: float, block: int):
    def compare(rows: pa.Table) -> pa.Table:
        visitors, filed = rows.filter(pc.invert(rows["filed"])), rows.filter(rows["filed"])
        cell = rows["cell"][0].as_py()
        ids, its_ids = visitors["first_id"].to_numpy(), filed["first_id"].to_numpy()
        links, its_links = np.zeros(len(ids), np.int64), np.zeros(len(its_ids), np.int64)
        roots, its_roots = ids.copy(), its_ids.copy()
        if len(ids) and len(its_ids):
            copies, its_copies = visitors["copies"].to_numpy(), filed["copies"].to_numpy()
            units, its_units = unit_vectors(visitors["vector"], dimension), unit_vectors(filed["vector"], dimension)
            (_, its_first), (_, its_second) = grid.ways(its_units)
            for at in range(0, len(ids), block):
                part = slice(at, at + block)
                (home, _), (its_home, _) = grid.ways(units[part])
                away = home * len(grid.books[1]) + its_home != cell
                back = its_first[:, home] + its_second[:, its_home] <= reach**2
                alike = (units[part] @ its_units.T >= threshold) & (ids[part][:, None] != its_ids[None, :])
                # A visitor's link counts for it here, and for the filed vector unless that visits in turn.
                links[part] += alike @ its_copies
                once = alike & ~back.T & away[:, None]
                its_links += copies[part] @ once
                n = len(home)
                square = np.zeros((n + len(its_ids), n + len(its_ids)), bool)
                square[:n, n:] = alike
                square[n:, :n] = alike.T
                low = linked_roots(square, np.concatenate([roots[part], its_roots]))
                roots[part], its_roots = low[:n], low[n:]
        ids, links, roots = (np.concatenate(x) for x in ((ids, its_ids), (links, its_links), (roots, its_roots)))
        found = np.flatnonzero((links > 0) | (roots != ids))
        return pa.table({"first_id": ids[found], "links": links[found], "root": roots[found]})

    return compare


def _compared(
    firsts: DataFrame, dimension: int, count: int, threshold: float, recall: float, sample: int, cell_rows: int, block: int
) -> DataFrame:
    """Links and roots of ``count`` different vectors of one dimension, in parts to be summed."""
    share = min(1.0, sample / count)
    drawn = firsts.filter(F.pmod(F.xxhash64("h1", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000).select("vector")
    points = drawn.limit(2 * sample).toArrow()
    if not points.num_rows:
        points = firsts.select("vector").limit(1).toArrow()
    size = min(256, max(2, math.ceil(math.sqrt(count / cell_rows))))
    grid = ProductGrid(unit_vectors(points["vector"], dimension), size)
    # A neighbour at the threshold is this far; in any one direction only by a share of it.
    radius = math.sqrt(max(0.0, 2 - 2 * threshold))
    reach = radius / math.sqrt(dimension) * math.sqrt(-2 * math.log(1 - recall))
    kinds = {c: firsts.schema[c].dataType.simpleString() for c in ("group", "copies", "first_id", "vector")}
    visits = stored(
        firsts.select(*kinds).mapInArrow(
            _visit(grid, dimension, reach), ", ".join(f"`{c}` {k}" for c, k in kinds.items()) + ", cell long, at_home boolean"
        ),
        "vector_links",
    )
    return stored(
        pairs_of_blocks(visits, block).groupBy("group", "cell", "visiting", "filing").applyInArrow(
            _compare(grid, dimension, reach, threshold, block), COMPARED
        ),
        "vector_links",
    )


def link_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str = "label",
    sample: int = 20_000,
    cell_rows: int = 200,
    block: int = 1024,
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Vectors link when their groups are equal and not null and their cosine
    is at least ``threshold``.  Null or zero vectors and those with a null
    or non-finite component link with nothing.  Vectors of each dimension
    link among themselves, over codebooks of their own that fit on at most
    about ``sample`` vectors; every vector is filed.  ``recall`` is that
    expected for a neighbour just at the threshold that differs in a random
    direction; closer ones are found more surely.  Ids are integers.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), F.col(group_col).alias("group")
    )
    alone = rows.select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
    )
    able = F.coalesce(is_comparable("vector") & F.col("group").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    # 0.0 + x turns a negative zero into zero, so equal vectors hash alike.
    same = F.transform("vector", lambda x: x + F.lit(0.0).cast("float"))
    keyed = rows.withColumn("able", able).select(
        "vec_id", "able", "group", "vector", F.xxhash64(same, F.lit(1)).alias("h1"), F.xxhash64(F.lit(2), same).alias("h2")
    )
    firsts = stored(
        keyed.filter("able")
        .groupBy("group", "h1", "h2")
        .agg(F.min(F.struct("vec_id", "vector")).alias("first"), F.count(F.lit(1)).alias("copies"))
        .select("group", "h1", "h2", "copies", F.col("first.vec_id").alias("first_id"), "first.vector"),
        "vector_links",
    )
    counts = sorted(tuple(r) for r in firsts.groupBy(F.size("vector")).count().collect())
    if not counts:
        return alone
    compared = vectors.sparkSession.createDataFrame([], COMPARED)
    for dimension, count in counts:
        if count > 1:
            alike = firsts.filter(F.size("vector") == dimension)
            if dimension == 1:
                # A zero changes no cosine, and each half needs a component.
                alike, dimension = alike.withColumn("vector", F.concat("vector", F.transform("vector", lambda x: x * 0))), 2
            compared = compared.union(_compared(alike, dimension, count, threshold, recall, sample, cell_rows, block))
    links = compared.groupBy("first_id").agg(F.sum("links").alias("links"))
    classes = connected_components(compared.filter("root <> first_id"), "first_id", "root")
    known = firsts.select("group", "h1", "h2", "copies", "first_id").join(links, "first_id", "left")
    known = known.join(classes.withColumnRenamed("node", "first_id"), "first_id", "left").withColumn("able", F.lit(True))
    joined = keyed.select("vec_id", "able", "group", "h1", "h2").join(known, ["able", "group", "h1", "h2"], "left")
    component = F.coalesce("component", "first_id", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings with equal labels and a cosine of 0.98 or more."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
