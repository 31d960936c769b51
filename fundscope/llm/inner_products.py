"""Exact searches by inner product: whole-number vectors, and blocks of queries meeting blocks of rows.

Equal vectors are searched for, and searched, once for all of them.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundscope.functions.lineage import cut_lineage
from fundscope.llm.groups import marked

VECTOR = np.dtype("<i4")


def as_binary(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    rows = np.ascontiguousarray(rows)
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.dtype.itemsize * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows)])


def as_matrix(column, dtype=VECTOR) -> np.ndarray:
    """The rows that `as_binary` was given (all of one length)."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of each row of `a` with each row of `b`, without rounding."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    kind = np.float64 if most < 2 ** 53 else np.int64  # doubles are multiplied much faster
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def _scaled(scale):
    def run(batches):
        for batch in batches:
            sizes = pc.list_value_length(batch.column("embedding"))
            for size in pc.unique(sizes).to_pylist():
                own = batch.filter(pc.equal(sizes, size))
                x = own.column("embedding").flatten().to_numpy().astype(np.float64).reshape(-1, size)
                most = min(2 ** 31 - 1, int((2 ** 62 / size) ** 0.5))
                x = np.clip(np.floor(x * scale), -most, most).astype(VECTOR)
                yield pa.RecordBatch.from_arrays([own.column("vec_id"), own.column("label"), as_binary(x)],
                                                 names=["vec_id", "label", "vector"])
    return run


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id, label and `vector`: each component x as floor(scale * x), in binary.

    Rows whose vector is null or empty or holds a null, NaN or infinite part are left out, and so are those
    without vec_id.  Of rows that share a vec_id, one counts (that with the lowest label and vector).
    Components are cut to a size at which any inner product fits into 64 bits: 2^28 for 64 of them.
    """
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = (embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), "embedding")
              .filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~bad))
    scaled = lambda rows: rows.mapInArrow(_scaled(scale), "vec_id long, label int, vector binary")
    again = usable.groupBy("vec_id").count().filter("count > 1")
    one = (scaled(marked(usable, again, "vec_id")).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("_row"))
           .select("vec_id", "_row.label", "_row.vector"))
    return cut_lineage(scaled(marked(usable, again, "vec_id", among=False)).unionByName(one))


def with_first_ids(rows: DataFrame, keys: list[str], most: int) -> DataFrame:
    """One row per distinct `keys` with `ids`, the `most` smallest vec_id of its rows in order."""
    first = rows.withColumn("_n", F.row_number().over(Window.partitionBy(*keys).orderBy("vec_id"))).filter(F.col("_n") <= most)
    return first.groupBy(*keys).agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))


def search_blocks(queries: DataFrame, rows: DataFrame, search, schema: str,
                  query_block: int = 8192, row_block: int = 1 << 17) -> DataFrame:
    """Apply `search` to each pair of a block of queries and a block of rows.

    Both are dealt to blocks by a hash of `vector`, of which both have a column; only vectors of one length meet.
    `search` gets two Arrow tables and returns one with the `schema`.  A block's size is bounded, and
    there are enough of them to keep all cores busy; every row is sent once per block of queries.
    """
    cores = queries.sparkSession.sparkContext.defaultParallelism
    many, few = max(cores, rows.count() // row_block + 1), queries.count() // query_block + 1
    one, other = F.pmod(F.xxhash64("vector"), F.lit(few)), F.pmod(F.xxhash64("vector"), F.lit(many))
    keys, tasks = ["dims", "query_block", "row_block"], max(cores, many * few)
    spread = lambda df, own, own_name, n, name: (
        df.withColumns({"dims": F.length("vector"), own_name: own, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))})
        .withColumns({k: F.col(k).cast("int") for k in keys}).repartition(tasks, *keys))
    queries = queries.toDF(*queries.columns)  # columns of its own, where both stem from one table
    left = spread(queries, one, "query_block", many, "row_block")
    right = spread(rows, other, "row_block", few, "query_block")
    returned = to_arrow_schema(StructType.fromDDL(schema))

    def meet(one, other):
        both = len(one) and len(other)
        return (search(one, other) if both else returned.empty_table()).cast(returned)
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(meet, schema)


def best_ids(found: DataFrame, keys: list[str], most: int) -> DataFrame:
    """Per `keys` the `most` best of the `ids` found, as `best`: an array of rank, score and vec_id.

    Higher scores come first, ties by smaller id.
    """
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "vec_id")
    ranked = (found.select(*keys, "score", F.explode("ids").alias("vec_id"))
              .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most))
    return ranked.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("rank", "score", "vec_id"))).alias("best"))


def others(best: Column, own: Column, most: int) -> Column:
    """The first `most` entries of a `best` array that aren't the vector `own` itself."""
    return F.slice(F.filter(best, lambda b: b["vec_id"] != own), 1, most)
