"""Find near-duplicate embedding vectors and keep one of each group.

Spherical k-means splits the sphere into cells.  Links between vectors of different
cells are not lost: a vector also visits every cell that could hold a partner of
it, which the plane between two cells' centres decides exactly.  Cells are cut
into blocks of bounded size, and each pair of blocks is compared by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citymetrics.operators.components import connected_components
from citymetrics.workspace import stored

#: Vectors the cells' centres are fitted on, taken by the hash of their ids.
FIT_VECTORS = 8192
#: Vectors per cell aimed at, and the most cells there are; larger cells have more blocks.
CELL_VECTORS, MOST_CELLS = 8192, 1024
FIT_ROUNDS = 10
#: Vectors that travel together, since each is sent once per block it meets, and vectors multiplied at a time.
BLOCK, TILE = 8192, 1024


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_centres(vectors: np.ndarray, cells: int) -> np.ndarray:
    """Spherical k-means: unit centres that maximise the cosine to their nearest vectors."""
    centres = vectors[:: max(1, len(vectors) // cells)][:cells]
    for _ in range(FIT_ROUNDS):
        home = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, vectors)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return np.unique(centres, axis=0)


def _place(vectors: np.ndarray, centres: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and which lower-numbered cells may hold partners of it.

    A partner in cell c lies on c's side of the plane midway between the centres, so
    a vector further from that plane than the sine of the widest angle has none there.
    """
    near = vectors @ centres.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-18))
    depth = (near[np.arange(len(home)), home][:, None] - near) / apart[home]
    reach = np.sqrt(1 - cosine**2) + 1e-9
    return home, (depth <= reach) & (np.arange(len(centres)) < home[:, None])


def _compare(table: pa.Table, cosine: float) -> pa.Table:
    """Links between two blocks of vectors (or inside one), tile by tile.

    Per tile and vector with links there: their number and the smallest vector it
    connects to.  Single precision finds the rows and columns worth an exact product.
    """
    ids, side = table["vec_id"].to_numpy(), table["side"].to_numpy()
    vectors = np.array(table["vector"].combine_chunks().flatten()).reshape(len(ids), -1)
    rough, copies = vectors.astype(np.float32), table["copies"].to_numpy()
    alone = table["i"][0] == table["j"][0]
    left = np.flatnonzero(side == 0)
    right = left if alone else np.flatnonzero(side == 1)
    found = [(ids[:0], ids[:0], ids[:0])]
    for p in range(0, len(left), TILE):
        for q in range(p if alone else 0, len(right), TILE):
            rows, columns = left[p : p + TILE], right[q : q + TILE]
            near = rough[rows] @ rough[columns].T >= cosine - 1e-4
            rows, columns = rows[near.any(axis=1)], columns[near.any(axis=0)]
            a, b = np.nonzero(vectors[rows] @ vectors[columns].T >= cosine)
            a, b = rows[a], columns[b]
            a, b = a[a != b], b[a != b]
            if not alone or p != q:
                a, b = np.concatenate((a, b)), np.concatenate((b, a))
            if len(a):
                links = np.bincount(a, weights=copies[b], minlength=len(ids)).astype(np.int64)
                least, before = ids.copy(), None
                while before is None or (least != before).any():
                    before = least.copy()
                    np.minimum.at(least, a, before[b])
                linked = np.flatnonzero(links)
                found.append((ids[linked], links[linked], least[linked]))
    vec_id, links, least = map(np.concatenate, zip(*found))
    return pa.table({"vec_id": vec_id, "links": links, "least": least})


def group_near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """vec_id, ``n_links`` (other vectors with at least this cosine), ``component_id`` and ``kept`` for every vector.

    ``embedding`` vectors that are missing, zero, or hold missing or non-finite
    components link with nothing.  A group's component is its smallest vec_id, and
    the vector of that id is kept.  Rows are counted one by one, so rows that
    repeat an id link with each other.  Vectors must have one length.
    """
    usable = F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0), F.lit(False)
    )
    rows = vectors.select("vec_id", F.when(usable & F.col("vec_id").isNotNull(), F.col("embedding")).alias("embedding"))
    # Equal vectors are compared once, with the number of their copies.
    distinct = rows.filter("embedding IS NOT NULL").groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    distinct = stored(distinct, "distinct-vectors")

    total = distinct.count()
    sample = distinct.orderBy(F.xxhash64("vec_id")).limit(FIT_VECTORS).select("embedding").collect()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    cells = min(MOST_CELLS, len(sample), max(1, total // CELL_VECTORS))
    centres = fit_centres(_unit(np.array([r[0] for r in sample], np.float64)), cells)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                units = _unit(np.array(batch.column(0).flatten(), np.float64).reshape(batch.num_rows, -1))
                home, visits = _place(units, centres, cosine)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column(1),
                    "copies": batch.column(2),
                    "vector": pa.array(list(units), pa.list_(pa.float64())),
                    "home": pa.array(home, pa.int32()),
                    "visits": pa.array([np.flatnonzero(v) for v in visits], pa.list_(pa.int32())),
                })

    placed = stored(
        distinct.select("embedding", "vec_id", "copies").mapInArrow(
            place, "vec_id long, copies long, vector array<double>, home int, visits array<int>"
        ),
        "placed-vectors",
    )
    # A cell's own vectors fill blocks 0 to own - 1, its visitors the blocks after them.
    stays = placed.select("vec_id", F.explode(F.concat(F.array("home"), "visits")).alias("cell"), (F.col("cell") != F.col("home")).alias("visitor"))
    sizes = stays.groupBy("cell").agg(
        F.ceil(F.count_if(~F.col("visitor")) / BLOCK).cast("int").alias("own"), F.ceil(F.count_if("visitor") / BLOCK).cast("int").alias("guests")
    )
    spread = F.xxhash64("vec_id")
    block = F.when(F.col("visitor"), F.col("own") + F.pmod(spread, F.greatest("guests", F.lit(1)))).otherwise(F.pmod(spread, F.greatest("own", F.lit(1))))
    blocks = stays.join(sizes, "cell").withColumn("block", block.cast("int"))
    # An own block meets all blocks of its cell, a visiting block only the own ones.
    last = F.when(F.col("visitor"), F.col("own")).otherwise(F.col("own") + F.col("guests")) - 1
    met = F.explode(F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array())).alias("other")
    meetings = blocks.select("vec_id", "cell", "block", met).select(
        "vec_id", "cell", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), (F.col("block") > F.col("other")).cast("int").alias("side")
    )
    pairs = meetings.join(placed.select("vec_id", "copies", "vector"), "vec_id")
    found = pairs.groupBy("cell", "i", "j").applyInArrow(lambda t: _compare(t, cosine), "vec_id long, links long, least long")
    found = stored(found, "vector-links")

    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    known = distinct.join(links, "vec_id", "left").join(groups, F.col("vec_id") == F.col("node"), "left")
    known = known.select(
        F.col("embedding").alias("__vector"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "vec_id").alias("component"),
    )
    component = F.coalesce("component", "vec_id")
    return rows.join(known, rows["embedding"] == known["__vector"], "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
