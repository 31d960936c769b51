"""Analytic jobs over the project extract: delays, phases, finance, pandemic periods,
territories and dashboard tables.  Each takes (spark, folder) and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from fundscope import AS_OF
from fundscope.operators import completion, covid, current, dashboard, finance, phases, quality, territory
from fundscope.operators import trend_breaks as breaks
from fundscope.sources.tables import Tables


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return current.current_rows(Tables(spark, folder).projects)


def project_current(spark, folder):
    """Current row of every project: its row from the latest extract, all columns unchanged."""
    return current.project_current(Tables(spark, folder).projects)


def phase_unpivot(spark, folder):
    """One row per current project and life-cycle phase with the phase's four dates."""
    return phases.phase_unpivot(_current(spark, folder))


def phase_delays(spark, folder):
    """Status, delay and duration of every phase of every current project."""
    return phases.phase_delays(_current(spark, folder), AS_OF)


def late_projects(spark, folder):
    """Current projects late in any phase, with the worst delay and the phase causing it."""
    return phases.late_projects(_current(spark, folder), AS_OF)


def phase_slippage_chain(spark, folder):
    """How often a late design phase is followed by late execution and testing, per sector."""
    return phases.phase_slippage_chain(_current(spark, folder), AS_OF)


def phase_duration_stats(spark, folder):
    """Mean and sample deviation of each phase's duration: the instability indicator."""
    return phases.phase_duration_stats(_current(spark, folder))


def critical_phases(spark, folder):
    """Phases ranked by mean duration and by instability, to show which need attention."""
    return phases.critical_phases(_current(spark, folder))


def critical_phases_by_sector(spark, folder):
    """Phase rankings by mean duration and instability within each sector."""
    return phases.critical_phases_by_sector(_current(spark, folder))


def territory_comparison(spark, folder):
    """North, Centre and South compared by funds, savings, delay frequency and intensity."""
    t = Tables(spark, folder)
    return territory.territory_comparison(current.current_rows(t.projects), t.areas, AS_OF)


def territory_enrich(spark, folder):
    """Macro-area and resident population of every current project, unmatched projects kept."""
    t = Tables(spark, folder)
    return territory.territory_enrich(current.current_rows(t.projects), t.areas, t.population)


def regional_delays(spark, folder):
    """Delay frequency and intensity in each region."""
    return territory.regional_delays(_current(spark, folder), AS_OF)


def implementer_delay_ranking(spark, folder):
    """The twenty implementers with the most late projects and their late rates."""
    return territory.implementer_delay_ranking(_current(spark, folder), AS_OF)


def beneficiary_delay_ranking(spark, folder):
    """The twenty beneficiaries with the most late projects and their late rates."""
    return territory.beneficiary_delay_ranking(_current(spark, folder), AS_OF)


def province_delays(spark, folder):
    """Delay frequency and intensity in each region and province."""
    return territory.province_delays(_current(spark, folder), AS_OF)


def funding_per_capita(spark, folder):
    """Funding per resident for every municipality, province and region, empty places included."""
    t = Tables(spark, folder)
    return territory.funding_per_capita(current.current_rows(t.projects), t.population)


def territory_scorecard(spark, folder):
    """One row per region: funds, payments, payment ratio, late rate and funding per resident."""
    t = Tables(spark, folder)
    return territory.territory_scorecard(current.current_rows(t.projects), t.areas,
                                         t.population, AS_OF)


def population_coverage(spark, folder):
    """Share of municipalities and residents reached by at least one funded project, per region."""
    t = Tables(spark, folder)
    return territory.population_coverage(current.current_rows(t.projects), t.areas, t.population)


def distinct_subjects_approx(spark, folder):
    """Approximate number of distinct beneficiaries per region (within a few percent)."""
    return territory.distinct_subjects_approx(_current(spark, folder))


def financial_variance(spark, folder):
    """Unspent funds, share of net funding paid and share of gross funding saved, per project."""
    return finance.financial_variance(_current(spark, folder))


def overestimated_funding(spark, folder):
    """Completed projects that paid out less than 0.7 of their net funding."""
    return finance.overestimated_funding(_current(spark, folder))


def high_savings(spark, folder):
    """Projects whose savings reach 0.2 of their gross funding: funds that could be reallocated."""
    return finance.high_savings(_current(spark, folder))


def reallocatable_funds(spark, folder):
    """The three sectors holding the most savings in each region, with their share."""
    return finance.reallocatable_funds(_current(spark, folder))


def yearly_trends(spark, folder):
    """Funding per sector and start year, change on the previous year and linear trend."""
    return finance.yearly_trends(_current(spark, folder))


def funding_delay_bands(spark, folder):
    """Delay frequency and intensity per gross-funding decile band."""
    return finance.funding_delay_bands(_current(spark, folder), AS_OF)


def peer_anomalies(spark, folder):
    """Projects whose gross funding lies outside 1.5 interquartile ranges of their sector's."""
    return finance.peer_anomalies(_current(spark, folder))


def peer_anomalies_approx(spark, folder):
    """The same outlier search with sketch quartiles, for very large inputs."""
    return finance.peer_anomalies_approx(_current(spark, folder))


def funding_quantiles_approx(spark, folder):
    """Approximate deciles and median of gross funding per sector."""
    return finance.funding_quantiles_approx(_current(spark, folder))


def covid_duration(spark, folder):
    """Overall duration of projects started before, during and after 2020-2021."""
    return covid.covid_duration(_current(spark, folder))


def covid_delays(spark, folder):
    """Delay frequency and intensity per pandemic period, and the change against before."""
    return covid.covid_delays(_current(spark, folder), AS_OF)


def covid_funds(spark, folder):
    """Money paid out and saved per pandemic period, with payment and savings ratios."""
    return covid.covid_funds(_current(spark, folder))


def covid_phase_durations(spark, folder):
    """Mean and deviation of each phase's duration per pandemic period."""
    return covid.covid_phase_durations(_current(spark, folder))


# Default dashboard filters: two sectors, two regions and a subject text.
KPI_CATEGORIES = ["TRANSPORT", "ENVIRONMENT"]
KPI_TERRITORIES = ["Valdora", "Calivra"]
KPI_SUBJECT = "municipality"


def filtered_kpis(spark, folder):
    """Headline indicators under the default category, territory and subject filters."""
    return dashboard.filtered_kpis(_current(spark, folder), AS_OF, KPI_CATEGORIES,
                                   KPI_TERRITORIES, KPI_SUBJECT)


def geo_rollup(spark, folder):
    """Map figures per municipality, province, region and in total."""
    return dashboard.geo_rollup(_current(spark, folder))


def monthly_series(spark, folder):
    """Activations and funding per month, empty months filled, with a running total."""
    return dashboard.monthly_series(_current(spark, folder))


def classifier_breakdown(spark, folder):
    """Indicators for each value of the five project classifiers."""
    return dashboard.classifier_breakdown(_current(spark, folder))


def subject_profile(spark, folder):
    """The ten best-funded beneficiaries and implementers within each legal form."""
    return dashboard.subject_profile(_current(spark, folder))


def project_quality_report(spark, folder):
    """Extract rows breaking each data-quality rule."""
    t = Tables(spark, folder)
    return quality.project_quality_report(t.projects, t.areas, t.population)


def snapshot_changes(spark, folder):
    """Payments progress and newly finished phases between a project's successive extracts."""
    return quality.snapshot_changes(Tables(spark, folder).projects)


def portfolio_history(spark, folder):
    """Funds, payments, savings and delays of each macro-area as known at every extract."""
    t = Tables(spark, folder)
    return territory.portfolio_history(t.projects, t.areas)


def phase_completion_times(spark, folder):
    """Median time that phases and whole projects take per pandemic period, those still under way included."""
    return completion.completion_times(completion.time_spans(_current(spark, folder), AS_OF))


def trend_breaks(spark, folder):
    """Months in which a sector's activations or funding left their previous trend."""
    return breaks.trend_breaks(_current(spark, folder))
