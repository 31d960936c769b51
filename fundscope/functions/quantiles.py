"""Exact quantiles per group without gathering a group's values in one task.

Values are counted per (key, value) and range-partitioned on (key, value), so
a key holding a third of all rows still spreads over many balanced
partitions.  Each partition's per-key totals (a small table) give every
partition its rank offset within the key; a window inside each (partition,
key) slice gives every distinct value its first rank.  Only the rows covering
the wanted ranks survive the final filter.  Quantiles interpolate linearly
between order statistics at position p x (n - 1), 0-based.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions.lineage import cut_lineage


def exact_quantiles(df: DataFrame, key: str, value: str, probs, partitions: int = None) -> DataFrame:
    """One row per key value (NULL is a group): key, q0, q1, ... as doubles."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = (df.filter(F.col(value).isNotNull())
              .groupBy(key, F.col(value).cast("double").alias("_v")).agg(F.count("*").alias("_c")))
    # Reliable checkpoint: both uses below must see the same range partitions.
    ranged = cut_lineage(counts.repartitionByRange(n_parts, F.col(key).asc_nulls_first(), F.col("_v"))
                         .withColumn("_pid", F.spark_partition_id()))
    totals = ranged.groupBy("_pid", F.col(key).alias("_key")).agg(F.sum("_c").alias("_tot"))
    offsets = totals.select(
        F.col("_pid").alias("_opid"), "_key",
        F.coalesce(F.sum("_tot").over(Window.partitionBy("_key").orderBy("_pid")
                                      .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
        F.sum("_tot").over(Window.partitionBy("_key")).alias("_n"))
    inside = Window.partitionBy("_pid", key).orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    pos = (ranged.join(offsets, (ranged["_pid"] == offsets["_opid"]) & ranged[key].eqNullSafe(offsets["_key"]))
           .select(ranged[key], "_v", "_c", "_n",
                   (F.col("_off") + F.coalesce(F.sum("_c").over(inside), F.lit(0))).alias("_start")))
    covers, picks = [], []
    for i, p in enumerate(probs):
        rank = F.lit(float(p)) * (F.col("_n") - 1)
        for side, r in (("lo", F.floor(rank)), ("hi", F.ceil(rank))):
            hit = (F.col("_start") <= r) & (r < F.col("_start") + F.col("_c"))
            covers.append(hit)
            picks.append(F.when(hit, F.col("_v")).alias(f"_{side}{i}"))
        picks.append((rank - F.floor(rank)).alias(f"_f{i}"))
    any_hit = covers[0]
    for c in covers[1:]:
        any_hit = any_hit | c
    hits = pos.filter(any_hit).select(key, *picks)
    agg = hits.groupBy(key).agg(*[F.max(c).alias(c) for i in range(len(probs))
                                  for c in (f"_lo{i}", f"_hi{i}", f"_f{i}")])
    return agg.select(key, *[(F.col(f"_lo{i}") + F.col(f"_f{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}")))
                             .alias(f"q{i}") for i in range(len(probs))])
