"""Delay prediction jobs over the project extract."""

import logging

from fundscope import AS_OF
from fundscope.functions.lineage import cut_lineage
from fundscope.operators import like_for_like, payments, prediction
from fundscope.operators.current import current_rows
from fundscope.sources import store
from fundscope.sources.tables import Tables

_LOG = logging.getLogger(__name__)


def _features(spark, folder):
    return prediction.delay_features(current_rows(Tables(spark, folder).projects), AS_OF)


def delay_features(spark, folder):
    """Labelled examples for delay prediction with a fixed train/test split."""
    return _features(spark, folder)


def delay_predict(spark, folder):
    """Held-out projects scored by the classifier of their own pandemic period."""
    return prediction.delay_predict(_features(spark, folder))


def delay_model_eval(spark, folder):
    """Confusion counts, precision, recall and ROC area of each period's classifier."""
    f = _features(spark, folder)
    return prediction.delay_model_eval(f, prediction.delay_predict(f))


def delay_cross_period_eval(spark, folder):
    """A classifier trained before the pandemic, tested on every period."""
    return prediction.delay_cross_period_eval(_features(spark, folder))


def ongoing_delay_forecast(spark, folder, report_dir: str | None = None):
    """Chance that each unfinished project not yet late will become late.

    The area under the ROC curve of each period's classifier on held-out projects is
    written to `report_dir`, if it names a new folder.
    """
    current = current_rows(Tables(spark, folder).projects)
    features = cut_lineage(prediction.delay_features(current, AS_OF))
    models = prediction.fit_periods(features)
    if report_dir:
        store.write_snapshot(prediction.roc_auc(prediction.score_tests(features, models), "period"), report_dir)
    return prediction.ongoing_delay_forecast(current, models, AS_OF)


def payment_forecast(spark, folder, report_dir: str | None = None):
    """What each unfinished project will have paid out by its next extract.

    The mean absolute error on held-out projects is logged, and written to `report_dir` if it names a new folder.
    """
    forecast = cut_lineage(payments.payment_forecast(Tables(spark, folder).projects))
    error = payments.forecast_error(forecast)
    if report_dir:
        store.write_snapshot(error, report_dir)
    _LOG.info("payment forecast on held-out projects: %s", error.first().asDict())
    return forecast.drop("last_payments")


def covid_like_for_like(spark, folder):
    """How the pandemic changed the late rate when projects of the same kind are compared."""
    return like_for_like.covid_like_for_like(_features(spark, folder))
