"""Finance indicators: unspent funds, overestimated allocations, savings, trends, outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions import delays as dl
from fundscope.functions.delays import completed
from fundscope.functions.money import decimal_lit, ratio, sum_or_zero
from fundscope.functions.quantiles import exact_quantiles
from fundscope.operators.territory import PHASE_DATES, delay_aggs, with_late_rate


def financial_variance(current: DataFrame) -> DataFrame:
    return current.select(
        "project_id",
        (F.col("net_public_funding") - F.col("payments")).alias("unspent"),
        ratio("payments", "net_public_funding").alias("payment_ratio"),
        ratio("public_savings", "public_funding").alias("savings_ratio"))


def overestimated_funding(current: DataFrame, ratio_limit: str = "0.7") -> DataFrame:
    """Completed projects that paid less than `ratio_limit` x net funding (exact decimals)."""
    net, pay = F.col("net_public_funding"), F.col("payments")
    return (current.filter(completed() & net.isNotNull() & pay.isNotNull()
                           & (pay < net * decimal_lit(ratio_limit)))
            .select("project_id", "net_public_funding", "payments",
                    ratio("payments", "net_public_funding").alias("payment_ratio")))


def high_savings(current: DataFrame, ratio_limit: str = "0.2") -> DataFrame:
    gross, sav = F.col("public_funding"), F.col("public_savings")
    return (current.filter((gross > 0) & sav.isNotNull() & (sav >= gross * decimal_lit(ratio_limit)))
            .select("project_id", "public_funding", "public_savings",
                    ratio("public_savings", "public_funding").alias("savings_ratio")))


def reallocatable_funds(current: DataFrame, k: int = 3) -> DataFrame:
    """Top-k sectors by savings in each region, with their share of the region's savings.

    The windows run over the (region, sector) aggregate, whose partitions hold
    one row per sector of a region, never project rows.
    """
    agg = current.groupBy("region", "sector").agg(F.sum("public_savings").alias("savings"))
    region_total = F.sum("savings").over(Window.partitionBy("region"))
    ranked = (agg.withColumn("_total", region_total)
              .filter(F.col("savings") > 0)
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("region").orderBy(F.col("savings").desc(),
                                                       F.col("sector").asc_nulls_last()))))
    return (ranked.filter(F.col("rank") <= k)
            .select("region", "sector", "savings", ratio("savings", "_total").alias("share"),
                    F.col("rank").cast("int")))


def yearly_trends(current: DataFrame) -> DataFrame:
    """Funding per sector and start year, change on the previous year, and least-squares slope."""
    agg = (current.filter(F.col("start_date").isNotNull())
           .groupBy("sector", F.year("start_date").alias("year"))
           .agg(F.count("*").alias("n_projects"), sum_or_zero("public_funding").alias("funding")))
    by_sector = Window.partitionBy("sector")
    prev = Window.partitionBy("sector").orderBy("year")
    slope = F.regr_slope(F.col("funding").cast("double"), F.col("year").cast("double")).over(by_sector)
    n_years = F.count("*").over(by_sector)
    return agg.select(
        "sector", F.col("year").cast("int"), "n_projects", "funding",
        F.when(F.lag("year").over(prev) == F.col("year") - 1,
               F.col("funding") - F.lag("funding").over(prev)).alias("yoy_change"),
        F.when(n_years > 1, slope).alias("slope"))


def _iqr_band(q1, q3):
    iqr = q3 - q1
    return (q1 - 1.5 * iqr), (q3 + 1.5 * iqr)


def _outliers(values: DataFrame, bands: DataFrame) -> DataFrame:
    """Join the per-sector band back to the projects (NULL sector is its own peer group)."""
    j = values.join(bands, values["sector"].eqNullSafe(bands["_sector"]), "inner")
    v = F.col("value").cast("double")
    return (j.filter((v < F.col("low")) | (v > F.col("high")))
            .select("project_id", "sector", "value", "low", "high"))


def _funding_values(current: DataFrame) -> DataFrame:
    return (current.filter(F.col("public_funding").isNotNull())
            .select("project_id", "sector", F.col("public_funding").alias("value")))


def peer_anomalies(current: DataFrame) -> DataFrame:
    """Projects outside Q1 - 1.5 IQR .. Q3 + 1.5 IQR of their sector, exact quartiles.

    Quartiles come from `exact_quantiles`, which ranks values across balanced
    range partitions, so a sector holding most projects never lands in one task.
    """
    values = _funding_values(current)
    q = exact_quantiles(values, "sector", "value", [0.25, 0.75])
    low, high = _iqr_band(F.col("q0"), F.col("q1"))
    return _outliers(values, q.select(F.col("sector").alias("_sector"), low.alias("low"),
                                      high.alias("high")))


def peer_anomalies_approx(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Same rule with quartiles from a mergeable quantile sketch (rank error <= n / accuracy)."""
    values = _funding_values(current)
    q = (values.groupBy(F.col("sector").alias("_sector"))
         .agg(F.percentile_approx("value", [0.25, 0.75], accuracy).alias("_q")))
    low, high = _iqr_band(F.col("_q")[0].cast("double"), F.col("_q")[1].cast("double"))
    return _outliers(values, q.select("_sector", low.alias("low"), high.alias("high")))


def funding_quantiles_approx(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    values = _funding_values(current)
    out = values.groupBy("sector").agg(
        F.count("*").alias("n"),
        F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy).alias("_q"))
    return out.select("sector", "n", *[F.col("_q")[i].cast("double").alias(n)
                                       for i, n in enumerate(["p10", "p50", "p90"])])


def funding_delay_bands(current: DataFrame, as_of, bands: int = 10) -> DataFrame:
    """Delay frequency and intensity per gross-funding band (deciles by default).

    Band edges are exact quantiles of public_funding over all projects with a
    known amount; a project's band is 1 plus the number of edges below its
    amount, so amounts equal to an edge fall in the lower band.
    """
    rows = (dl.with_project_delay(current.select("public_funding", *PHASE_DATES), as_of)
            .filter(F.col("public_funding").isNotNull())
            .withColumn("_all", F.lit(1)))
    probs = [i / bands for i in range(1, bands)]
    edges = exact_quantiles(rows.select("_all", "public_funding"), "_all", "public_funding", probs)
    value = F.col("public_funding").cast("double")
    band = F.lit(1)
    for i in range(len(probs)):
        band = band + F.when(value > F.col(f"q{i}"), 1).otherwise(0)
    # One row of band edges, broadcast by construction.
    banded = rows.join(F.broadcast(edges), "_all").withColumn("band", band.cast("int"))
    out = banded.groupBy("band").agg(F.count("*").alias("n_projects"),
                                     F.min("public_funding").alias("min_funding"),
                                     F.max("public_funding").alias("max_funding"),
                                     *delay_aggs())
    return with_late_rate(out).select("band", "n_projects", "min_funding", "max_funding",
                                      "n_assessed", "n_late", "late_rate", "intensity")
