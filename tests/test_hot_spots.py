"""Hot spots against a comparison of every pickup with every other."""

import os
from datetime import datetime

import numpy as np
import pytest

from letterpress.plans.hot_spots import pickup_hot_spots
from letterpress.tables import RIDE_SCHEMA, read_table
from tests.conftest import tables_dir


def expected(rides, per_million):
    spots = {}
    for r in rides.where("is_start").collect():
        if r.start_lon is not None and r.start_lat is not None:
            if -74.25 <= r.start_lon <= -73.75 and 40.5 <= r.start_lat <= 40.875:
                spots[r.ride_id] = (round(r.start_lon * 1e6), round(r.start_lat * 1e6))
    ids = sorted(spots)
    x, y = (np.array([spots[i][k] for i in ids], np.int64) for k in range(2))
    near = np.stack([(abs(x - a) <= 6000) & (abs(y - b) <= 4500) for a, b in zip(x, y)]) if ids else np.zeros((0, 0), bool)
    busy = near.sum(axis=1) * 1_000_000 >= per_million * len(ids)
    found, left = set(), busy.copy()
    while left.any():
        group = new = np.arange(len(ids)) == left.argmax()
        while new.any():
            new = near[new].any(axis=0) & busy & ~group
            group = group | new
        left &= ~group
        box = (x[group].min(), x[group].max(), y[group].min(), y[group].max())
        found.add((ids[group.argmax()], int(group.sum()), *(v / 1e6 for v in box)))
    return found


@pytest.mark.parametrize("folder", [d for d in ("sf0.01", "odd") if os.path.isdir(tables_dir(d))])
def test_hot_spots_of_the_ride_table(spark, folder):
    rides = read_table(spark, tables_dir(folder), "rides")
    assert {tuple(r) for r in pickup_hot_spots(rides).collect()} == expected(rides, 500)


@pytest.mark.parametrize("seed", range(2))
def test_hot_spots_of_scattered_and_crowded_pickups(spark, seed):
    rng = np.random.default_rng(seed)
    lon = np.concatenate([rng.uniform(-74, -73.9, 300), rng.normal(-73.95, 0.002, 60), [-73.99] * 30, [-73.984] * 3])
    lat = np.concatenate([rng.uniform(40.7, 40.78, 300), rng.normal(40.75, 0.002, 60), [40.7] * 30, [40.7045] * 3])
    at = datetime(2013, 1, 1)
    rows = [(k, 1, True, at, at, None, round(float(a), 6), round(float(b), 6), None, None, 1) for k, (a, b) in enumerate(zip(lon, lat))]
    rows += [*rows[:50], (900, 1, True, at, at, None, None, 40.7, None, None, 1), (901, 1, False, at, at, at, -73.99, 40.7, None, None, 1)]
    rides = spark.createDataFrame(rows, RIDE_SCHEMA)
    for per_million in (6000, 15000):
        assert {tuple(r) for r in pickup_hot_spots(rides, busy_per_million=per_million).collect()} == expected(rides, per_million)


def test_no_pickups(spark):
    assert pickup_hot_spots(spark.createDataFrame([], RIDE_SCHEMA)).count() == 0
