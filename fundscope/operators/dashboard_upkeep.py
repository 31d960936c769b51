"""Dashboard totals kept up to date from changes.

Every project adds its figures to one group per dimension.  When a newer row of a project arrives, the figures of
its older row are taken out of their groups and the new ones added to theirs; no other group is touched.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.functions import delays as dl
from fundscope.operators.current import current_rows
from fundscope.operators.territory import PHASE_DATES

COLUMNS = ["region", "municipality_code", "sector", "subsector", "category", "typology", "nature"]
FIGURES = ["n_projects", "funding", "payments", "savings", "n_assessed", "n_late"]
TOTALS = ("dimension string, value string, n_projects long, funding decimal(28,2), payments decimal(28,2), "
          "savings decimal(28,2), n_assessed long, n_late long")


def _added_up(rows: DataFrame) -> DataFrame:
    """Sums per group; groups that no project is left in are gone."""
    kind = dict(p.rsplit(" ", 1) for p in TOTALS.split(", "))
    return (rows.groupBy("dimension", "value").agg(*(F.sum(c).cast(kind[c]).alias(c) for c in FIGURES))
            .select("dimension", "value", *FIGURES))


def group_figures(rows: DataFrame, as_of, sign: int = 1) -> DataFrame:
    """Figures that the project rows add to (or, with sign -1, take from) the groups of every dimension."""
    amount = lambda c: sign * F.coalesce(F.col(c), F.lit(0)).cast("decimal(27,2)")
    delay = dl.project_delay(as_of)
    groups = [F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value")) for c in COLUMNS]
    groups.append(F.struct(F.lit("month").alias("dimension"), F.date_format("start_date", "yyyy-MM").alias("value")))
    figures = rows.select(
        F.array(*groups).alias("_groups"), F.lit(sign).alias("n_projects"), amount("public_funding").alias("funding"),
        amount("payments").alias("payments"), amount("public_savings").alias("savings"),
        (sign * delay.isNotNull().cast("int")).alias("n_assessed"),
        (sign * F.coalesce(delay > 0, F.lit(False)).cast("int")).alias("n_late"))
    return _added_up(figures.select(F.inline("_groups"), *FIGURES))


def changed_totals(totals: DataFrame, newer: DataFrame, stored: DataFrame, as_of) -> DataFrame:
    """The totals after `newer`, at most one row per project, replaced those projects' rows in `stored`."""
    columns = ["project_id", "extracted_at", *COLUMNS, "start_date", "public_funding", "payments", "public_savings", *PHASE_DATES]
    replaced = current_rows(stored.select(*columns).join(newer.select("project_id"), "project_id", "left_semi"))
    after = totals.unionByName(group_figures(newer, as_of)).unionByName(group_figures(replaced, as_of, -1))
    return _added_up(after).filter("n_projects > 0")
