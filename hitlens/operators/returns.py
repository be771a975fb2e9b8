"""How likely a visitor is to come back soon, learned from past sessions.

A logistic regression on what is known when a session ends: how long the visitor had been
away, how often they came in the last week and month and in all, and what they did this time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timekeys import DAY_MS
from .sessions import VISITOR, sessions

FEATURES = ["is_first", "away", "away_squared", "last_week", "last_month", "so_far", "known_for", "hits", "minutes"]


def session_history(visits: DataFrame) -> DataFrame:
    """``sessions`` rows with start and end in ms, the start of the visitor's next session and FEATURES.

    Features look at the session itself and earlier ones only.  Sessions are 30 minutes apart, so a
    visitor has at most 48 a day.
    """
    visits = visits.withColumns({"start": F.unix_millis("session_start"), "end": F.unix_millis("session_end")})
    one = Window.partitionBy(*VISITOR).orderBy("start")
    past = one.rowsBetween(Window.unboundedPreceding, 0)

    def within(days: int) -> Column:
        return F.log1p(F.count(F.lit(1)).over(one.rangeBetween(-days * DAY_MS, 0)).cast("double"))

    away = F.log1p((F.col("start") - F.lag("end").over(one)) / DAY_MS)
    return visits.select(
        *VISITOR, "session_start", "start", "end", F.lead("start").over(one).alias("next_start"),
        F.lag("end").over(one).isNull().cast("double").alias("is_first"),
        F.coalesce(away, F.lit(0.0)).alias("away"), F.coalesce(away * away, F.lit(0.0)).alias("away_squared"),
        within(7).alias("last_week"), within(30).alias("last_month"), F.log1p(F.count(F.lit(1)).over(past).cast("double")).alias("so_far"),
        F.log1p((F.col("start") - F.min("start").over(past)) / DAY_MS).alias("known_for"),
        F.log1p(F.col("hits").cast("double")).alias("hits"), F.log1p((F.col("end") - F.col("start")) / 60_000).alias("minutes"))


def _came_back(days: int) -> Column:
    return F.coalesce(F.col("next_start") - F.col("end") <= days * DAY_MS, F.lit(False))


def fit_returns(stored: DataFrame, cutoff: dt.datetime, days: int = 7) -> PipelineModel | None:
    """Learn from hits before ``cutoff`` alone, and of these from sessions that ended ``days`` or more
    before it, whose outcome is known by then.  None if there are no sessions to learn from."""
    known = (session_history(sessions(stored.where(F.col("ts") < F.lit(cutoff))))
             .where(F.col("end") <= F.unix_millis(F.lit(cutoff)) - days * DAY_MS)
             .withColumn("label", _came_back(days).cast("double")))
    if known.isEmpty():
        return None
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(maxIter=100, regParam=0.001),
    ]).fit(known)


def return_likelihood(stored: DataFrame, model: PipelineModel | None, cutoff: dt.datetime, days: int = 7) -> DataFrame:
    """Every session from ``cutoff`` on, with ``likelihood`` that its visitor is back within ``days`` and
    ``returned``, whether they were; null while the hits don't reach that far.

    Without a model every likelihood is one half.
    """
    latest = stored.agg(F.unix_millis(F.max("ts"))).first()[0]
    newer = session_history(sessions(stored)).where(F.col("session_start") >= F.lit(cutoff))
    scored = (newer.withColumn("likelihood", F.lit(0.5)) if model is None else
              model.transform(newer).withColumn("likelihood", vector_to_array("probability")[1]))
    over = F.lit(latest) - F.col("end") >= days * DAY_MS
    return scored.select(*VISITOR, "session_start", F.when(over, _came_back(days)).alias("returned"), "likelihood")
