"""Ride streams and histories worked out by hand, and streams that stop and start."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from letterpress.operators import running as running_totals
from letterpress.plans.fleet import ride_duration_forecast, taxi_idle_periods
from letterpress.streaming.changes import compact_changes
from letterpress.streaming.dispatch import (
    RIDE_DEMAND,
    RIDE_TIMES,
    long_ride_alerts,
    read_long_ride_alerts,
    read_ride_demand,
    ride_demand_by_area,
)
from letterpress.tables import RIDE_SCHEMA

START = datetime(2013, 1, 5, 10)


def event(ride_id, is_start, minute, taxi_id=1, lon=-73.99, lat=40.75):
    at = START + timedelta(minutes=minute)
    return (ride_id, taxi_id, is_start, at, at, None if is_start else at, lon, lat, lon, lat, 1)


def land(spark, folder, rows):
    spark.createDataFrame(rows, RIDE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_late_end_withdraws_an_alert(spark, scratch):
    rides, table, checkpoint = f"{scratch}/rides", f"{scratch}/times", f"{scratch}/checkpoint"

    def alerts():
        long_ride_alerts(spark, rides, table, checkpoint, max_files_per_trigger=1).awaitTermination()
        found = read_long_ride_alerts(spark, table).collect()
        return {r.ride_id: r.ended_at and (r.ended_at - START).seconds // 60 for r in found}

    land(spark, rides, [event(1, True, 0), event(2, True, 0), event(3, True, 1), event(9, False, 5), event(4, True, 120)])
    assert alerts() == {}  # two hours are up, but not over
    land(spark, rides, [event(5, True, 121)])
    assert alerts() == {1: None, 2: None}
    land(spark, rides, [event(1, False, 119), event(2, False, 121), event(2, False, 121), event(3, False, 121)])
    assert alerts() == {2: 121}
    assert compact_changes(spark, table, RIDE_TIMES) == 2
    assert alerts() == {2: 121}
    land(spark, rides, [event(6, True, 300), event(1, True, 0)])
    assert alerts() == {2: 121, 4: None, 5: None}


def test_demand_counts_late_copies_once(spark, scratch):
    rides, table, checkpoint = f"{scratch}/rides", f"{scratch}/demand", f"{scratch}/checkpoint"

    def demand():
        ride_demand_by_area(spark, rides, table, checkpoint, max_files_per_trigger=1).awaitTermination()
        found = read_ride_demand(spark, table).collect()
        return {((r.window_start - START).total_seconds() / 60, r.cell_lon, r.is_start): r.event_count for r in found}

    land(spark, rides, [event(1, True, 7), event(2, True, 5), event(2, True, 5), event(3, True, 5, lon=-73.5)])
    land(spark, rides, [event(4, False, 600), event(5, True, 5, lat=None)])
    first = {(-5, -9471, True): 2, (0, -9471, True): 2, (5, -9471, True): 2}
    late = {(m, -9471, False): 1 for m in (590, 595, 600)}
    assert demand() == first | late
    compact_changes(spark, table, RIDE_DEMAND)
    land(spark, rides, [event(1, True, 7), event(6, True, 4)])  # a copy and a new event, hours late
    assert demand() == first | late | {(-10, -9471, True): 1, (-5, -9471, True): 3, (0, -9471, True): 3}


def test_demand_keeps_one_count_per_step_and_adds_up_windows(spark, scratch):
    rides, table = f"{scratch}/rides", f"{scratch}/demand"
    made = random.Random(2)
    events = [
        event(made.choice([None, *range(90)]), made.choice([True, False, None]), made.randrange(240) / 2, lon=made.choice([-73.99, -73.9]))
        for _ in range(150)
    ]
    events = list({e[:3:2]: e for e in events}.values())
    untimed = (500, 1, True, None, None, None, -73.99, 40.75, -73.99, 40.75, 1)
    land(spark, rides, [*events, *events, untimed])
    ride_demand_by_area(spark, rides, table, f"{scratch}/checkpoint").awaitTermination()

    steps, windows = Counter(), Counter()
    for _, _, is_start, at, _, _, lon, *_ in events:
        step = int((at - START).total_seconds() // 300) * 5
        steps[step, lon, is_start] += 1
        windows.update((step - back, int(lon * 128 // 1), is_start) for back in (0, 5, 10))
    assert spark.read.parquet(f"{table}/changes").count() == len(steps)
    found = read_ride_demand(spark, table).collect()
    got = {((r.window_start - START).total_seconds() / 60, r.cell_lon, r.is_start): r.event_count for r in found}
    assert got == windows and len(found) == len(windows)


def test_idle_periods(spark):
    events = [
        *[event(r, s, m) for r, a, b in [(5, 0, 10), (4, 5, 10), (3, 10, 20), (8, 70, 200), (7, 70, 75)] for s, m in ((True, a), (False, b))],
        event(20, True, 30), event(21, False, 40),  # without partner
        event(30, True, 60), event(30, False, 50),  # ends before it starts
        event(40, True, 1, taxi_id=2), event(40, False, 9, taxi_id=3), event(41, True, 300, taxi_id=3),
    ]
    found = taxi_idle_periods(spark.createDataFrame(events + events[:4], RIDE_SCHEMA)).collect()
    def minutes(t):
        return int((t - START).total_seconds() // 60)

    assert {(r.taxi_id, minutes(r.idle_from), minutes(r.idle_until), r.previous_ride_id, r.next_ride_id) for r in found} == {
        (1, 20, 30, 3, 20), (1, 30, 40, 20, 21), (1, 40, 50, 21, 30), (1, 50, 60, 30, 30), (1, 60, 70, 30, 7),
    }


def test_forecast_uses_only_rides_that_had_ended(spark):
    events = [event(r, s, m) for r, a, b in [(1, 0, 10), (2, 5, 25), (3, 10, 10), (4, 10, 40), (5, 30, 31)]
              for s, m in ((True, a), (False, b))]
    events += [event(6, True, 50), event(7, True, 60, lon=float("nan")), event(8, True, 60, lon=None)]
    got = {r.ride_id: tuple(r)[2:] for r in ride_duration_forecast(spark.createDataFrame(events, RIDE_SCHEMA)).collect()}
    assert got == {
        1: (600, 0, None), 2: (1200, 0, None), 3: (0, 1, 600), 4: (1800, 2, 300), 5: (60, 3, 600),
        6: (None, 5, (600 + 1200 + 0 + 1800 + 60) / 5), 7: (None, 0, None), 8: (None, 0, None),
    }


@pytest.mark.parametrize("until", [0, -1])
def test_running_totals_cross_spans(spark, until):
    made = random.Random(1)
    rows = [(made.choice("ab"), made.randrange(100), made.randrange(9)) for _ in range(200)]
    table = spark.createDataFrame(rows, "key string, at long, n long")
    sums = {"n": (F.sum, running_totals.added)}
    got = running_totals.running(table, ["key"], "at", sums, until=until, span=7).collect()
    want = [(k, t, sum(n for key, at, n in rows if key == k and at <= t + until)) for k, t, _ in rows]
    assert sorted(map(tuple, got)) == sorted(want)
