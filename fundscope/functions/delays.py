"""Phase and project delay expressions, evaluated row-wise on a wide project row.

A project row carries four dates for each life-cycle phase
(`<phase>_planned_start`, `_planned_end`, `_actual_start`, `_actual_end`).
Delays are computed with plain column expressions, so the per-project figures
need no unpivot, shuffle or join.

Phase status and delay (first case that applies):
  unknown   NULL  planned_end missing, or actual dates reversed
  finished  actual_end - planned_end (negative when early)
  overdue   as_of - planned_end, when planned_end < as_of
  not_due   NULL
Project delay is the largest known phase delay (never a sum, which would count
inherited slippage twice).  Assessed means not NULL, late means above 0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundscope.schema import PHASES


def _c(name: str) -> Column:
    return F.col(name)


def as_date(as_of) -> Column:
    return F.lit(as_of).cast("date") if isinstance(as_of, str) else as_of


def reversed_dates(phase: str) -> Column:
    s, e = _c(f"{phase}_actual_start"), _c(f"{phase}_actual_end")
    return s.isNotNull() & e.isNotNull() & (s > e)


def phase_status(phase: str, as_of) -> Column:
    pe, ae = _c(f"{phase}_planned_end"), _c(f"{phase}_actual_end")
    return (F.when(pe.isNull() | reversed_dates(phase), "unknown")
            .when(ae.isNotNull(), "finished")
            .when(pe < as_date(as_of), "overdue")
            .otherwise("not_due"))


def phase_delay(phase: str, as_of) -> Column:
    pe, ae = _c(f"{phase}_planned_end"), _c(f"{phase}_actual_end")
    return (F.when(pe.isNull() | reversed_dates(phase), F.lit(None).cast("int"))
            .when(ae.isNotNull(), F.datediff(ae, pe))
            .when(pe < as_date(as_of), F.datediff(as_date(as_of), pe)))


def phase_duration(phase: str) -> Column:
    s, e = _c(f"{phase}_actual_start"), _c(f"{phase}_actual_end")
    return F.when(s.isNotNull() & e.isNotNull() & (s <= e), F.datediff(e, s))


def project_delay(as_of) -> Column:
    """Largest non-NULL phase delay; NULL when no phase is assessed."""
    return F.greatest(*[phase_delay(p, as_of) for p in PHASES])


def with_project_delay(df, as_of, name: str = "delay_days"):
    """Add the project delay plus per-phase delays `_d_<phase>` used by callers."""
    for p in PHASES:
        df = df.withColumn(f"_d_{p}", phase_delay(p, as_of))
    return df.withColumn(name, F.greatest(*[F.col(f"_d_{p}") for p in PHASES]))


def late_summary(df, as_of):
    """Per-row project delay, number of late phases and worst phase (earliest on ties)."""
    df = with_project_delay(df, as_of)
    n_late = sum(F.when(F.col(f"_d_{p}") > 0, 1).otherwise(0) for p in PHASES)
    worst = None
    for p in reversed(PHASES):
        cond = F.col(f"_d_{p}") == F.col("delay_days")
        worst = F.when(cond, p) if worst is None else F.when(cond, p).otherwise(worst)
    return (df.withColumn("n_late_phases", n_late.cast("int"))
              .withColumn("worst_phase", worst)
              .drop(*[f"_d_{p}" for p in PHASES]))


def completed() -> Column:
    """Every phase has an actual end."""
    cond = None
    for p in PHASES:
        c = _c(f"{p}_actual_end").isNotNull()
        cond = c if cond is None else cond & c
    return cond
