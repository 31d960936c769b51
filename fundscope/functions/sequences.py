"""Order-dependent values per key that stay balanced when one key is hot.

A plain window `partitionBy(key).orderBy(ts)` sends all rows of a key to one
task; a single URL may hold a fifth of all probes.  These helpers split each
key's timeline into time buckets: a window runs within each (key, bucket), and
what earlier buckets contribute comes from a per-bucket summary table (one
row per key and bucket), whose own window is small.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def _bucket(ts: str, seconds: int):
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000)).cast("long")


def with_prior_max(df: DataFrame, key: str, ts: str, tiebreak: str, value: str, out: str,
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add `out` = max of `value` over the key's earlier rows in (ts, tiebreak) order."""
    d = df.withColumn("_b", _bucket(ts, bucket_seconds))
    carry = (d.groupBy(key, "_b").agg(F.max(value).alias("_bmax"))
             .withColumn("_carry", F.max("_bmax").over(
                 Window.partitionBy(key).orderBy("_b")
                 .rowsBetween(Window.unboundedPreceding, -1)))
             .drop("_bmax"))
    inside = (Window.partitionBy(key, "_b").orderBy(ts, tiebreak)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (d.join(carry, [key, "_b"], "inner")
            .withColumn(out, F.greatest(F.col("_carry"), F.max(value).over(inside)))
            .drop("_b", "_carry"))


def with_previous(df: DataFrame, key: str, ts: str, tiebreak: str, value: str, out: str,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add `out` = `value` of the key's preceding row in (ts, tiebreak) order (NULL for the first)
    and `out`_exists = whether such a row exists."""
    d = df.withColumn("_b", _bucket(ts, bucket_seconds))
    order = F.struct(F.col(ts), F.col(tiebreak))
    carry = (d.groupBy(key, "_b").agg(F.max_by(F.col(value), order).alias("_blast"))
             .withColumn("_n", F.row_number().over(Window.partitionBy(key).orderBy("_b")))
             .withColumn("_carry", F.lag("_blast").over(Window.partitionBy(key).orderBy("_b")))
             .drop("_blast"))
    inside = Window.partitionBy(key, "_b").orderBy(ts, tiebreak)
    first_in_bucket = F.row_number().over(inside) == 1
    return (d.join(carry, [key, "_b"], "inner")
            .withColumn(f"{out}_exists", ~(first_in_bucket & (F.col("_n") == 1)))
            .withColumn(out, F.when(first_in_bucket, F.col("_carry"))
                        .otherwise(F.lag(value).over(inside)))
            .drop("_b", "_carry", "_n"))
