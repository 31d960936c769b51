"""Near-duplicate vectors by cross-polytope hashing.

Randomly rotated vectors get the axis they point along most as their hash.  Similar
vectors agree on it often, so only vectors that share a hash are compared, exactly.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.functions.lineage import cut_lineage
from fundscope.llm import text_arrays as ta
from fundscope.llm.groups import in_parts, lowest_connected, pairs_of_block
from fundscope.operators.graph import connected_components


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row, scaled to keep lengths."""
    n, d = x.shape
    half = 1
    while half < d:
        pairs = x.reshape(n, -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, d)
        half *= 2
    return x / np.sqrt(d)


def polytope_codes(x: np.ndarray, tables: int, functions: int) -> tuple[np.ndarray, np.ndarray]:
    """For each vector and table: its bucket and the next likely one.

    A bucket joins the nearest signed axes after `functions` random rotations, each three rounds
    of random signs and a Hadamard transform.  The second bucket changes the axis that won by
    the smallest margin.
    """
    n, d = x.shape
    wide = np.zeros((n, 1 << max(1, (d - 1).bit_length())))
    wide[:, :d] = x
    size = wide.shape[1]
    rows, best, second = np.arange(n), [], []
    for table in range(tables):
        axes, others, margins = [], [], []
        for f in range(functions):
            y = wide
            for turn in range(3):
                seed = np.uint64(((table * functions + f) * 3 + turn + 1) << 32)
                signs = np.where(ta.mix(np.arange(size, dtype=np.uint64) + seed) & np.uint64(1), 1.0, -1.0)
                y = _hadamard(y * signs)
            strength = np.abs(y)
            top = np.argpartition(-strength, 1, axis=1)[:, :2]
            swap = strength[rows, top[:, 0]] < strength[rows, top[:, 1]]
            top[swap] = top[swap][:, ::-1]
            code = 2 * top + (y[rows[:, None], top] < 0)
            axes.append(code[:, 0])
            others.append(code[:, 1])
            margins.append(strength[rows, top[:, 0]] - strength[rows, top[:, 1]])
        axes, others = np.stack(axes, 1), np.stack(others, 1)
        weakest = np.argmin(np.stack(margins, 1), axis=1)
        near = axes.copy()
        near[rows, weakest] = others[rows, weakest]
        places = (2 * size) ** np.arange(functions)
        best.append(axes @ places)
        second.append(near @ places)
    return np.stack(best, 1), np.stack(second, 1)


def functions_for(dims: int) -> int:
    """How many rotations a bucket joins: enough for 2**28 buckets, but 4 at most, as more would part similar vectors.

    Vectors meet or miss each other whatever else is compared, so the number doesn't depend on the rows.
    """
    axes = 2 << max(1, (dims - 1).bit_length())
    return next((n for n in (2, 3) if axes ** n >= 1 << 28), 4)


def _hash(tables, functions):
    def run(batches):
        for batch in batches:
            lists = batch.column("embedding")
            sizes = np.array([len(v) for v in lists])
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                x = np.stack(own.column("embedding").to_numpy(zero_copy_only=False)).astype(np.float64)
                codes = polytope_codes(x, tables, functions or functions_for(int(size)))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, *(pa.array(list(c), pa.list_(pa.int64())) for c in codes)],
                    names=[*own.schema.names, "best", "second"])
    return run


def _compare(threshold):
    def run(group: pa.Table) -> pa.Table:
        """Link counts of the vectors of one bucket, or of two parts of a large one, and what each hangs together with."""
        ids = group.column("rep").to_numpy()
        copies = group.column("copies").to_numpy()
        x = np.stack(group.column("embedding").to_numpy()).astype(np.float64)
        x /= np.sqrt((x * x).sum(axis=1))[:, None]
        a, b = pairs_of_block(x @ x.T >= threshold, *(group.column(c).to_numpy() for c in ("part", "low", "high")))
        # Count a pair only in the first table, and there the lowest bucket, that it shares.
        best, second = (np.stack(group.column(c).to_numpy()) for c in ("best", "second"))
        table, bucket = group.column("table")[0].as_py(), group.column("bucket")[0].as_py()
        for t in range(table + 1):
            p, q, r, s = best[a, t], second[a, t], best[b, t], second[b, t]
            if t < table:
                fresh = ~((p == r) | (p == s) | (q == r) | (q == s))
            else:
                both = (np.minimum(p, q) == np.minimum(r, s)) & (np.maximum(p, q) == np.maximum(r, s))
                fresh = ~both | (np.minimum(p, q) == bucket)
            a, b = a[fresh], b[fresh]
        links = np.bincount(a, copies[b], len(ids)).astype(np.int64)
        root = lowest_connected(ids, a, b)
        kept = links > 0
        return pa.table({"rep": ids[kept], "links": links[kept], "root": root[kept]})
    return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, tables: int = 8, functions: int | None = None,
                           part_rows: int = 1000) -> DataFrame:
    """Link vectors of the same label whose cosine is at least `threshold`.

    Takes vec_id, embedding and label; returns per vector n_links (vectors linked with it),
    component_id (the smallest vec_id it can be reached from by links, or its own) and `kept`, whether that
    is its own.  Vectors that are null, empty or zero or hold a null, NaN or infinite part, and those without
    label or vec_id, link with nothing.  A row that repeats another isn't linked with it.  No pair below the threshold is linked; a pair above it is missed
    only if its hashes differ in all tables.

    Whether two vectors are linked depends on them alone, not on the other rows.  There are so many buckets (see
    `functions_for`, unless `functions` sets it) that unrelated vectors seldom meet.  Equal vectors are compared once for all.  A bucket with over `part_rows` vectors is compared
    part by part in several tasks, which return counts and never pairs.
    """
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~bad & F.exists("embedding", lambda v: v != 0)
    rows = vectors.select("vec_id", "label", "embedding").filter(usable)
    classes = rows.groupBy("label", "embedding").agg(F.min("vec_id").alias("rep"), F.count_distinct("vec_id").alias("copies"))
    hashed = cut_lineage(classes.mapInArrow(
        _hash(tables, functions),
        ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in classes.schema) + ", best array<long>, second array<long>"))
    keys = ["label", "dims", "table", "bucket"]
    places = (hashed.select("rep", "label", F.size("embedding").alias("dims"),
                            F.posexplode(F.arrays_zip("best", "second")).alias("table", "_b"))
              .select("rep", "label", "dims", "table",
                      F.explode(F.array_distinct(F.array("_b.best", "_b.second"))).alias("bucket")))
    shared = in_parts(places, keys, "rep", part_rows)
    found = cut_lineage(
        shared.select("rep", "dims", "table", "bucket", "part", "low", "high").join(hashed, "rep")
        .groupBy(*keys, "low", "high").applyInArrow(_compare(threshold), "rep long, links long, root long"))
    components = connected_components(
        hashed.select(F.col("rep").alias("node_id")),
        found.filter(F.col("rep") != F.col("root")).select(F.col("rep").alias("src"), F.col("root").alias("dst")).distinct())
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    summary = (hashed.select("rep", "label", "embedding", "copies").join(links, "rep", "left")
               .join(components.select(F.col("node_id").alias("rep"), "component"), "rep")
               .select("label", "embedding", "component",
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    linked = rows.join(summary, ["label", "embedding"]).select("vec_id", "n_links", F.col("component").alias("component_id"))
    alone = (vectors.filter(~F.coalesce(usable, F.lit(False)))
             .select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
