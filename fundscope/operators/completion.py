"""How long phases and projects take when those still under way count as well."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions.delays import as_date
from fundscope.functions.periods import period
from fundscope.schema import PHASES


def time_spans(current: DataFrame, as_of) -> DataFrame:
    """period, phase, days and finished of each phase and, as phase 'project', of the whole project.

    A span still open has lasted until `as_of`.  One without start, starting later or ending before its start is left out.
    """
    starts, ends = ([F.col(f"{p}_actual_{side}") for p in PHASES] for side in ("start", "end"))
    all_ended = F.when(ends[0].isNotNull() & ends[1].isNotNull() & ends[2].isNotNull(), F.greatest(*ends))
    spans = [*zip(PHASES, starts, ends), ("project", F.least(*starts), all_ended)]
    rows = current.select(period().alias("period"), F.inline(F.array(*(
        F.struct(F.lit(name).alias("phase"), start.alias("start"), end.alias("end")) for name, start, end in spans))))
    return (rows.filter((F.col("start") <= as_date(as_of)) & (F.col("end").isNull() | (F.col("end") >= F.col("start"))))
            .select("period", "phase", F.datediff(F.coalesce("end", as_date(as_of)), "start").alias("days"),
                    F.col("end").isNotNull().alias("finished")))


def completion_times(spans: DataFrame, after: int = 365) -> DataFrame:
    """Median duration and the share still open `after` so many days, by Kaplan and Meier's estimate.

    On each day some spans end, out of those that lasted at least so long; the product of the shares that go on is
    what is still open.  The windows run over one row per group and number of days, however many spans there are.
    """
    days = spans.groupBy("period", "phase", "days").agg(
        F.count("*").alias("n"), F.count_if("finished").alias("ended"))
    order = Window.partitionBy("period", "phase").orderBy("days")
    before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lasted = F.sum("n").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = days.withColumn("lasted", lasted)
    # A product as a sum of logarithms; once everything has ended, nothing is open.
    going_on = F.when(F.col("ended") < F.col("lasted"), F.log(1 - F.col("ended") / F.col("lasted")))
    rows = rows.withColumn("open", F.when(F.max(F.col("ended") == F.col("lasted")).over(before), 0.0)
                           .otherwise(F.exp(F.sum(going_on).over(before))))
    return rows.groupBy("period", "phase").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") - F.col("ended")).alias("n_open"),
        F.min(F.when(F.col("open") <= 0.5 + 1e-9, F.col("days"))).alias("median_days"),
        F.coalesce(F.min(F.when(F.col("days") <= after, F.col("open"))), F.lit(1.0)).alias("open_after_year"))
