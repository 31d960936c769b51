"""Delay prediction with MLlib: labelled examples, one classifier per pandemic
period, held-out evaluation and a cross-period test.

Features are structural traits known when a project is planned: territory,
classifiers, beneficiary legal form, gross funding and planned length.  Actual
dates, payments, savings and net funding are excluded, since they reveal the
outcome.  Every preparation step (category indexes, imputed medians, scaling)
is fitted on the training rows of the model's own period only.
"""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions import delays as dl
from fundscope.functions.lineage import cut_lineage
from fundscope.functions.money import ratio
from fundscope.functions.periods import period
from fundscope.operators.territory import PHASE_DATES

CATEGORICAL = ["region", "sector", "typology", "nature", "beneficiary_legal_form"]
NUMERIC = ["log_funding", "planned_days"]
PERIODS = ["PRE", "DURING", "POST"]
TEST_SHARE_BELOW = 51  # of 256: first MD5 byte of the project id below this -> test row


def split_of(project_id="project_id"):
    """'test' when the first byte of MD5(project_id) is below 51 (about 20%), else 'train'."""
    first_byte = F.conv(F.substring(F.md5(F.col(project_id)), 1, 2), 16, 10).cast("int")
    return F.when(first_byte < TEST_SHARE_BELOW, "test").otherwise("train")


def _traits():
    """The feature columns of a project row."""
    return [*CATEGORICAL,
            F.when(F.col("public_funding") >= 0, F.log1p(F.col("public_funding").cast("double"))).alias("log_funding"),
            F.datediff("testing_planned_end", "design_planned_start").alias("planned_days")]


def delay_features(current: DataFrame, as_of) -> DataFrame:
    """Projects whose every planned end has passed, with a late label and a fixed split."""
    ends = [F.col(f"{p}_planned_end") for p in ("design", "execution", "testing")]
    rows = dl.with_project_delay(
        current.select("project_id", "start_date", *CATEGORICAL, "public_funding", *PHASE_DATES),
        as_of)
    planned_ok = ends[0].isNotNull() & ends[1].isNotNull() & ends[2].isNotNull() & (
        F.greatest(*ends) < dl.as_date(as_of))
    return (rows.withColumn("period", period())
            .filter(F.col("period").isNotNull() & F.col("delay_days").isNotNull() & planned_ok)
            .select("project_id", "period",
                    F.when(F.col("delay_days") > 0, 1).otherwise(0).alias("label"),
                    split_of().alias("split"), *_traits()))


def _prepared(features: DataFrame) -> DataFrame:
    out = features
    for c in NUMERIC:
        out = (out.withColumn(f"_{c}", F.col(c).cast("double"))
               .withColumn(f"_{c}_missing", F.col(c).isNull().cast("double")))
    return out


def delay_pipeline(numeric=tuple(NUMERIC)) -> Pipeline:
    """Classifier stages; `numeric` names the numeric features that have a value to learn from."""
    idx = [f"_{c}_idx" for c in CATEGORICAL]
    vec = [f"_{c}_vec" for c in CATEGORICAL]
    imp = [f"_{c}_imp" for c in numeric]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=idx, handleInvalid="keep"),
        OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
        *([Imputer(inputCols=[f"_{c}" for c in numeric], outputCols=imp, strategy="median")] if numeric else []),
        VectorAssembler(inputCols=vec + imp + [f"_{c}_missing" for c in NUMERIC], outputCol="_features"),
        # Features are standardised inside the solver (standardization=True).
        LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=50, regParam=0.01,
                           elasticNetParam=0.0, standardization=True, probabilityCol="_probability"),
    ])


def _trainable_periods(features: DataFrame):
    """Periods whose training rows hold both labels (a two-row-per-period count)."""
    counts = (features.filter(F.col("split") == "train").groupBy("period")
              .agg(F.countDistinct("label").alias("k")).collect())
    return [r["period"] for r in counts if r["k"] == 2]


def _score(model, rows: DataFrame) -> DataFrame:
    prob = vector_to_array(F.col("_probability"))[1]
    return (model.transform(rows)
            .withColumn("probability", prob)
            .withColumn("prediction", (F.col("probability") >= 0.5).cast("int")))


def fit_period(features: DataFrame, train_period: str):
    train = _prepared(features).filter((F.col("period") == train_period) & (F.col("split") == "train")).withColumn(
        "_label", F.col("label").cast("double"))
    known = train.agg(*(F.count(f"_{c}").alias(c) for c in NUMERIC)).first()
    return delay_pipeline([c for c in NUMERIC if known[c]]).fit(train)


def fit_periods(features: DataFrame) -> dict:
    """The classifier of each period whose training rows hold both labels."""
    trainable = _trainable_periods(features)
    periods = [p for p in PERIODS if p in trainable]
    # The periods' fits are independent chains of small jobs: run them concurrently.
    with ThreadPoolExecutor(max_workers=max(1, len(periods))) as pool:
        return dict(zip(periods, pool.map(lambda p: fit_period(features, p), periods)))


def delay_predict(features: DataFrame) -> DataFrame:
    """Test rows of each period scored by that period's own model.

    The examples are stored first, since each fit scans them several times.
    """
    features = cut_lineage(features)
    return score_tests(features, fit_periods(features))


def score_tests(features: DataFrame, models: dict) -> DataFrame:
    """Test rows of the periods that have a model, scored by it."""
    scored = None
    for p, model in models.items():
        test = _prepared(features).filter((F.col("period") == p) & (F.col("split") == "test"))
        part = _score(model, test).select("project_id", "period", "label", "probability", "prediction")
        scored = part if scored is None else scored.unionByName(part)
    if scored is None:
        return features.limit(0).select("project_id", "period", "label",
                                        F.lit(None).cast("double").alias("probability"),
                                        F.lit(None).cast("int").alias("prediction"))
    return scored


def ongoing_delay_forecast(current: DataFrame, models: dict, as_of) -> DataFrame:
    """Chance of becoming late for each unfinished project that is not late so far.

    Projects of a period without model keep NULL as probability and prediction.
    """
    delay = dl.project_delay(as_of)
    ongoing = cut_lineage(current.filter(period().isNotNull() & ~dl.completed() & (delay.isNull() | (delay <= 0)))
                          .select("project_id", period().alias("period"), *_traits()))
    out = (ongoing.filter(~F.col("period").isin(*models))
           .select("project_id", "period", F.lit(None).cast("double").alias("probability"),
                   F.lit(None).cast("int").alias("prediction")))
    for p, model in models.items():
        scored = _score(model, _prepared(ongoing.filter(F.col("period") == p)))
        out = out.unionByName(scored.select("project_id", "period", "probability", "prediction"))
    return out


AUC_BUCKETS = 1024


def roc_auc(scored: DataFrame, group: str, score: str = "probability", label: str = "label") -> DataFrame:
    """Exact area under the ROC curve per group (ties count one half), as a rank statistic.

    AUC = sum over positives of (negatives scored lower + half the negatives scored
    equal) / (positives x negatives).  Negatives scored lower come from a prefix
    sum over score buckets (a small table) plus a prefix within each bucket, so
    no group's rows are ever sorted in a single task.
    """
    per_score = (scored.groupBy(group, score)
                 .agg(F.count_if(F.col(label) == 1).alias("_pos"),
                      F.count_if(F.col(label) == 0).alias("_neg"))
                 .withColumn("_b", F.least(F.floor(F.col(score) * AUC_BUCKETS), F.lit(AUC_BUCKETS - 1))))
    buckets = (per_score.groupBy(group, "_b").agg(F.sum("_neg").alias("_bneg"))
               .withColumn("_neg_before_bucket", F.coalesce(F.sum("_bneg").over(
                   Window.partitionBy(group).orderBy("_b")
                   .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .drop("_bneg"))
    inside = (Window.partitionBy(group, "_b").orderBy(score)
              .rowsBetween(Window.unboundedPreceding, -1))
    ranked = (per_score.join(buckets, [group, "_b"])
              .withColumn("_neg_below", F.col("_neg_before_bucket")
                          + F.coalesce(F.sum("_neg").over(inside), F.lit(0))))
    return (ranked.groupBy(group)
            .agg(F.sum(F.col("_pos") * (F.col("_neg_below") + 0.5 * F.col("_neg"))).alias("_u"),
                 F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
            .select(group, F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                                  F.col("_u") / (F.col("_p") * F.col("_n"))).alias("auc")))


def delay_model_eval(features: DataFrame, scored: DataFrame) -> DataFrame:
    sizes = features.groupBy("period").agg(F.count_if(F.col("split") == "train").alias("n_train"),
                                           F.count_if(F.col("split") == "test").alias("n_test"))
    pred, lab = F.col("prediction"), F.col("label")
    conf = scored.groupBy("period").agg(
        F.count_if((pred == 1) & (lab == 1)).alias("tp"), F.count_if((pred == 1) & (lab == 0)).alias("fp"),
        F.count_if((pred == 0) & (lab == 0)).alias("tn"), F.count_if((pred == 0) & (lab == 1)).alias("fn"))
    modelled = (features.filter(F.col("split") == "train").groupBy("period")
                .agg(F.count_distinct("label").alias("_k")).filter(F.col("_k") == 2).select("period"))
    return (modelled.join(sizes, "period").join(conf, "period", "left").join(roc_auc(scored, "period"), "period", "left")
            .fillna(0, ["tp", "fp", "tn", "fn"])
            .select("period", "n_train", "n_test", "tp", "fp", "tn", "fn",
                    ratio("tp", F.col("tp") + F.col("fp")).alias("precision"),
                    ratio("tp", F.col("tp") + F.col("fn")).alias("recall"), "auc"))


def delay_cross_period_eval(features: DataFrame, train_period: str = "PRE") -> DataFrame:
    """A model fitted on one period's training rows, scored on every period's test rows."""
    features = cut_lineage(features)
    if train_period not in _trainable_periods(features):
        return features.limit(0).select(F.lit(train_period).alias("train_period"),
                                        F.col("period").alias("test_period"),
                                        F.lit(0).cast("bigint").alias("n_test"),
                                        F.lit(0).cast("bigint").alias("n_late"),
                                        F.lit(None).cast("double").alias("auc"))
    model = fit_period(features, train_period)
    test = _prepared(features).filter(F.col("split") == "test")
    scored = _score(model, test).select(F.col("period").alias("test_period"), "label", "probability")
    counts = scored.groupBy("test_period").agg(F.count("*").alias("n_test"),
                                               F.count_if(F.col("label") == 1).alias("n_late"))
    return (counts.join(roc_auc(scored, "test_period"), "test_period")
            .select(F.lit(train_period).alias("train_period"), "test_period", "n_test", "n_late", "auc"))
