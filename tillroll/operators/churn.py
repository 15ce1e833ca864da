"""How likely customers are to stop buying, learned from their behaviour so far.

A snapshot describes every customer by the purchases before a date, and notes
whether they bought again in the period after it. A logistic regression learns
from snapshots whose periods end before the cutoff, and scores the snapshot at
the cutoff. One pass over the payments makes all snapshots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import is_eligible

#: Purchases are counted over these last days.
SPANS = (30, 90, 180, 365)

FEATURES = ["away", "known", "pace", *(f"last_{days}" for days in SPANS), "purchases"]


def snapshots(tx: DataFrame, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Behaviour of each customer before each period, and whether they bought in it (``returned``).

    Purchases of one day count once, so split and re-sent payments change
    nothing. Customers who first bought later are absent.
    """
    days = (
        tx.filter(is_eligible("payment_status") & F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
        .select("customer_id", F.col("transaction_date").cast("date").alias("day")).distinct()
    )
    spans = F.array(*[F.struct(F.lit(a).alias("start"), F.lit(b).alias("end")) for a, b in periods])
    ago = F.datediff("start", "day")
    rows = days.select("customer_id", "day", F.inline(spans)).filter(F.col("day") < F.col("end"))
    per = rows.groupBy("start", "customer_id").agg(
        F.min(F.when(ago > 0, ago)).alias("days_away"),
        F.max(F.when(ago > 0, ago)).alias("days_known"),
        F.count_if(ago > 0).alias("n"),
        *[F.count_if((ago > 0) & (ago <= span)).alias(f"n_{span}") for span in SPANS],
        F.bool_or(ago <= 0).alias("returned"),
    )
    gap = F.col("days_known") / F.col("n")  # mean days between purchases, the time since the last one included
    return per.filter(F.col("n") > 0).select(
        "start", "customer_id", "returned", "days_away",
        F.log1p("days_away").alias("away"), F.log1p("days_known").alias("known"),
        F.log(F.col("days_away") / gap).alias("pace"),
        *[F.log1p(f"n_{span}").alias(f"last_{span}") for span in SPANS], F.log1p("n").alias("purchases"),
    )


def churn_prediction(tx: DataFrame, cutoff: dt.date, end: dt.date, lessons: int = 3) -> DataFrame:
    """customer_id, churn_score, returned and days_away of everyone who bought before ``cutoff``.

    Learns from the ``lessons`` periods before ``cutoff`` that are as long as
    the one up to ``end``, so later payments cannot change a score. If nobody
    returned in them, or everybody did, the score follows the days since the
    last purchase alone.
    """
    length = end - cutoff
    periods = [(cutoff - length * k, cutoff - length * (k - 1)) for k in range(lessons + 1)]
    known = snapshots(tx, periods).checkpoint()
    learned = known.filter(F.col("start") < F.lit(cutoff)).withColumn("label", (~F.col("returned")).cast("double"))
    now = known.filter(F.col("start") == F.lit(cutoff))
    if learned.select("label").distinct().count() < 2:
        return now.select("customer_id", (F.col("days_away") / (F.col("days_away") + 90)).alias("churn_score"), "returned", "days_away")
    gather = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(gather.transform(learned))
    # The fitted weights as a plain expression: scoring needs nothing else of the model.
    odds = sum((F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients, strict=True)), F.lit(float(model.intercept)))
    return now.select("customer_id", (1 / (1 + F.exp(-odds))).alias("churn_score"), "returned", "days_away")


def churn_quality(scored: DataFrame) -> DataFrame:
    """How often a customer who stayed away scores higher than one who returned, beside the same for days since the last purchase."""
    rows = scored.select((~F.col("returned")).cast("double").alias("label"), "churn_score", F.col("days_away").cast("double").alias("days_away"))
    measure = BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0)
    found = [float(measure.setRawPredictionCol(name).evaluate(rows)) for name in ("churn_score", "days_away")]
    return scored.sparkSession.createDataFrame([tuple(found)], "score_auc double, days_away_auc double")
