import datetime as dt
import random

import pytest

from gridsurge.operators import tracks
from gridsurge.sources import tables as T


def _made_up_pings(spark):
    """Made-up pings: streaks of glitches, long silences, equal times, places off the globe and a driver with one ping."""
    dice, rows, start = random.Random(5), [], dt.datetime(2025, 3, 11, 17)
    for driver in range(12):
        at = 0
        for n in range(1 if driver == 0 else 150):
            at += dice.choice([0, 1, 1, 2, 3, 40])
            lost = (n // 9) % 4 == driver % 4 and dice.random() < 0.8
            lat, lon = dice.choice([(0.0, 0.0), (0.0, 0.0), (91.0, 0.0), (float("nan"), 5.0), (38.5, -122.0)]) if lost else (
                37.7 + n / 1e4, -122.4 + dice.random() / 1e3)
            rows.append((driver, driver % 3, 1000 * driver + n, start + dt.timedelta(seconds=at), lat, lon))
    return spark.createDataFrame(rows, "driver_id long, topic_partition int, record_offset long, arrival_ts timestamp, lat double, lon double")


def test_pings_are_dealt_out_by_driver_once_and_the_ends_of_blocks_again(spark, monkeypatch):
    pings, plans = _made_up_pings(spark), []
    checkpoint = type(pings).checkpoint

    def noted(frame, *args):
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return checkpoint(frame, *args)

    monkeypatch.setattr(type(pings), "checkpoint", noted)
    for out in tracks.driver_tracks(pings):
        plans.append(out._jdf.queryExecution().executedPlan().toString())
    assert sum(plan.count("Exchange hashpartitioning(driver_id") for plan in plans) == 2
