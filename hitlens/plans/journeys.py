"""Jobs over ``visit_hits``, the hits of sites that track whole visits.

Each keeps one stored hit per site and millisecond, as the traffic reports do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from ..operators import breaks, credit, journeys, paths, returns
from ..operators.dedup import stored_hits
from ..session import run_dir
from ..sources.tables import read_table

BUY_BUTTON = "div#buy-button"
RETURNS_CUTOFF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def _visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_hits(read_table(spark, tables_dir, "visit_hits"))


def landing_click_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of sessions per site and week that go on to click the buy button."""
    return journeys.landing_click_through(_visits(spark, tables_dir), BUY_BUTTON)


def page_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where visitors go next from each page."""
    return journeys.page_flows(_visits(spark, tables_dir))


def conversion_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outside host to credit for every buy click, looking back thirty days."""
    return journeys.conversion_sources(_visits(spark, tables_dir), BUY_BUTTON)


def source_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit for buy clicks shared among all outside hosts on the visitors' way there."""
    return credit.source_credit(_visits(spark, tables_dir), BUY_BUTTON)


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly cohorts of new visitors and how many come back."""
    return journeys.visitor_retention(_visits(spark, tables_dir))


def page_reading_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical and long reading times per page and month, from sketches stored per day."""
    path = f"{run_dir(spark, 'page_reading_times')}/reading_times"
    journeys.daily_reading_times(_visits(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return journeys.reading_times(spark.read.parquet(path))


def traffic_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a site's traffic moved to a lasting new level."""
    return breaks.traffic_breaks(_visits(spark, tables_dir))


def frequent_page_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of up to five pages that many sessions of a site follow."""
    return paths.frequent_page_paths(_visits(spark, tables_dir))


def visitor_return_likelihood(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """How likely the visitor of each newer session is to come back within a week.

    The model is stored under ``out``, to score later sessions with ``returns.return_likelihood``.
    """
    hits = _visits(spark, tables_dir)
    model = returns.fit_returns(hits, RETURNS_CUTOFF)
    if model is not None:
        path = f"{run_dir(spark, 'visitor_return_likelihood', out)}/model"
        model.write().overwrite().save(path)
        model = PipelineModel.load(path)
    return returns.return_likelihood(hits, model, RETURNS_CUTOFF)
