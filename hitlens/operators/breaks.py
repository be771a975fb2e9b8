"""Days on which a site's traffic moved to a lasting new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .dedup import with_day


def break_days(hits: np.ndarray, weekday: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """(places of breaks, sums of hits before each day, sums of the expected hits) of a daily series.

    A run with N hits where B were expected costs 2 N ln(B/N), each break 3 v ln(T) over T days, v
    being how much neighbouring days differ.  The cheapest cut of the first days is found for
    every number of days in turn; of equally cheap ones that with the fewest breaks.
    """
    days = len(hits)
    usual = (np.bincount(weekday, hits, 7) / np.maximum(np.bincount(weekday, minlength=7), 1))[weekday]
    n, b = (np.concatenate([[0.0], np.cumsum(x)]) for x in (hits, usual))
    both = hits[1:] + hits[:-1]
    noise = np.diff(hits)[both > 0] ** 2 / both[both > 0]
    price = 3 * max(1.0, noise.mean() if len(noise) else 1.0) * np.log(days)
    cost, cuts, start = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    for end in range(1, days + 1):
        seen, expected = n[end] - n[:end], b[end] - b[:end]
        run = np.where(seen > 0, 2 * seen * np.log(np.where(seen > 0, expected, 1) / np.maximum(seen, 1)), 0.0)
        total, count = cost[:end] + run + np.where(np.arange(end) > 0, price, 0), cuts[:end] + (np.arange(end) > 0)
        cheap = np.nonzero(total <= total.min() + 1e-9 * max(1.0, abs(total.min())))[0]
        start[end] = best = cheap[count[cheap].argmin()]
        cost[end], cuts[end] = total[best], count[best]
    found, at = [], start[days]
    while at > 0:
        found.append(int(at))
        at = start[at]
    return found[::-1], n, b


def traffic_breaks(stored: DataFrame) -> DataFrame:
    """(app_id, day, level_before, level_after) of every break in a site's hits per UTC day, levels
    being hits as a multiple of what the weekdays have on average.  Hits at time 0 are left out.

    Hits are counted per site and day first, so a task holds a site's days, not its hits.
    """
    daily = with_day(stored.where(F.col("ts") != F.timestamp_millis(F.lit(0)))).groupBy("app_id", "day").agg(F.count(F.lit(1)).alias("n"))

    def find(site: pd.DataFrame) -> pd.DataFrame:
        series = site.assign(day=pd.to_datetime(site["day"])).set_index("day")["n"].sort_index().asfreq("D", fill_value=0)
        at, n, b = break_days(series.to_numpy(float), series.index.weekday.to_numpy())
        edges = [0, *at, len(series)]
        level = [(n[j] - n[i]) / (b[j] - b[i]) if b[j] > b[i] else 0.0 for i, j in zip(edges, edges[1:])]
        return pd.DataFrame({"app_id": site["app_id"].iloc[0], "day": series.index[at].date, "level_before": level[:-1], "level_after": level[1:]})

    return daily.groupBy("app_id").applyInPandas(find, "app_id string, day date, level_before double, level_after double")
