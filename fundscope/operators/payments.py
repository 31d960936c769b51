"""Forecast of what a project will have paid out by its next extract.

A linear model learns how payments go on from two figures: what was paid so far, and what the project's own
pace (payments per extract) would add.  All amounts are shares of the project's size, so that large and small
projects teach alike, and the Huber loss keeps single wrong amounts from bending the model.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions.lineage import cut_lineage
from fundscope.operators.current import distinct_extracts
from fundscope.operators.prediction import split_of

FEATURES = ["paid", "pace", "unpaid"]


def payment_steps(projects: DataFrame) -> DataFrame:
    """Each extract of each project with what was known then, and the payments of its next extract.

    `paid` is the latest known amount and `pace` what the same pace adds until the next extract, both as shares
    of `size`: the gross funding, or the paid amount if that is larger.  `unpaid` is 1 where no payment was ever
    known; `paid` and `pace` are then 0.  `size` is NULL where neither amount is known.
    """
    by_extract = Window.partitionBy("project_id").orderBy("extracted_at")
    rows = (distinct_extracts(projects.select("project_id", "extracted_at", "payments", "public_funding", "testing_actual_end"))
            .withColumn("_n", F.row_number().over(by_extract))
            .withColumns({"_known": F.last(F.when(F.col("payments").isNotNull(), F.struct(
                              F.col("payments").cast("double").alias("amount"), "_n")), ignorenulls=True).over(by_extract),
                          "next_known": F.lead("payments").over(by_extract).cast("double"),
                          "latest": F.lead("extracted_at").over(by_extract).isNull()}))
    amount, funding = F.col("_known.amount"), F.col("public_funding").cast("double")
    size = F.greatest(F.when(funding > 0, funding), F.when(amount != 0, F.abs(amount)))
    ahead = (F.col("_n") + 1 - F.col("_known._n")) / F.col("_known._n")
    share = lambda value: F.coalesce(value / F.col("size"), F.lit(0.0))
    return (rows.withColumn("size", size)
            .withColumns({"paid": share(amount), "pace": share(amount * ahead), "unpaid": amount.isNull().cast("double")})
            .select("project_id", "extracted_at", "payments", "testing_actual_end", "next_known", "latest", "size", *FEATURES))


def expected_next(steps: DataFrame) -> DataFrame:
    """`steps` with `next_payments`, by a model of the training projects' steps.

    Projects of unknown size count as typical ones.  Without any step to learn from, the pace just goes on.
    """
    train = steps.filter((split_of() == "train") & F.col("next_known").isNotNull() & F.col("size").isNotNull())
    n, typical = train.agg(F.count("*"), F.percentile_approx("size", 0.5)).first()
    if not n:
        return steps.withColumn("next_payments", (F.col("paid") + F.col("pace")) * F.coalesce("size", F.lit(0.0)))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    model = LinearRegression(featuresCol="_features", labelCol="_label", predictionCol="_share", loss="huber", maxIter=100).fit(
        vectors.transform(train.withColumn("_label", F.col("next_known") / F.col("size"))))
    return (model.transform(vectors.transform(steps))
            .withColumn("next_payments", F.col("_share") * F.coalesce("size", F.lit(typical))).drop("_features", "_share"))


def payment_forecast(projects: DataFrame) -> DataFrame:
    """Each unfinished project's payments, those expected in its next extract, and those expected for the latest one.

    `expected_payments` is what the model says for the latest extract from the earlier ones alone (NULL if there are
    none).  A project is unfinished if its latest row has no actual end of testing.  Repeated rows change nothing.
    `last_payments`, those of the extract before, is what a forecast of no change would say.
    """
    by_extract = Window.partitionBy("project_id").orderBy("extracted_at")
    return (expected_next(cut_lineage(payment_steps(projects)))
            .withColumns({"expected_payments": F.lag("next_payments").over(by_extract),
                          "last_payments": F.lag("payments").over(by_extract)})
            .filter(F.col("latest") & F.col("testing_actual_end").isNull())
            .select("project_id", "extracted_at", "payments", "next_payments", "expected_payments", "last_payments"))


def forecast_error(forecast: DataFrame) -> DataFrame:
    """Mean absolute error over held-out projects, beside that of expecting no change."""
    known = forecast.filter((split_of() == "test") & F.col("payments").isNotNull() & F.col("last_payments").isNotNull())
    off = lambda value: F.avg(F.abs(F.col(value).cast("double") - F.col("payments").cast("double")))
    return known.agg(F.count("*").alias("n_projects"), off("expected_payments").alias("model_error"),
                     off("last_payments").alias("no_change_error"))
