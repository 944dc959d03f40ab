"""Ride jobs over bounded tables, for backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterpress.operators.filters import CITY_BOX, Box, filter_geofence


def ride_cleansing_batch(rides: DataFrame, box: Box = CITY_BOX) -> DataFrame:
    """Ride events that start or end inside the box, unchanged; repeats stay."""
    return filter_geofence(rides, box)


# Check SQL (DuckDB) over a ``rides`` view with the default city box, used by the tests.
RIDES_IN_CITY_SQL = """
SELECT * FROM rides
WHERE (start_lon BETWEEN -74.25 AND -73.75 AND start_lat BETWEEN 40.5 AND 40.875)
   OR (end_lon BETWEEN -74.25 AND -73.75 AND end_lat BETWEEN 40.5 AND 40.875)
"""


def ride_trips(rides: DataFrame) -> DataFrame:
    """Complete rides: the START and END events of each ride paired, with the duration.

    ``(ride_id, taxi_id, start_time, end_time, duration_seconds, passenger_cnt)``
    for every ride that has both events; repeated deliveries of an event are
    equal copies and collapse. One shuffle on ``ride_id`` with a partial
    aggregation in every task, so copies and the two events of a ride meet
    without a join.
    """
    start = F.col("is_start")
    paired = rides.groupBy("ride_id").agg(
        F.max(F.when(start, F.col("taxi_id"))).alias("taxi_id"),
        F.max(F.when(start, F.col("start_time"))).alias("start_time"),
        F.max(F.when(~start, F.col("end_time"))).alias("end_time"),
        F.max(F.when(start, F.col("passenger_cnt"))).alias("passenger_cnt"),
        F.max(start.cast("int")).alias("_has_start"),
        F.max((~start).cast("int")).alias("_has_end"),
    )
    return paired.where((F.col("_has_start") == 1) & (F.col("_has_end") == 1)).select(
        "ride_id",
        "taxi_id",
        "start_time",
        "end_time",
        ((F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1_000_000.0)).alias(
            "duration_seconds"
        ),
        "passenger_cnt",
    )


# Check SQL (DuckDB) over a ``rides`` view for the paired trips, used by the tests.
RIDE_TRIPS_SQL = """
SELECT ride_id, taxi_id, start_time, end_time,
       (epoch_us(end_time) - epoch_us(start_time)) / 1000000.0 AS duration_seconds, passenger_cnt
FROM (
  SELECT ride_id,
         max(CASE WHEN is_start THEN taxi_id END) AS taxi_id,
         max(CASE WHEN is_start THEN start_time END) AS start_time,
         max(CASE WHEN NOT is_start THEN end_time END) AS end_time,
         max(CASE WHEN is_start THEN passenger_cnt END) AS passenger_cnt,
         max(CAST(is_start AS INT)) AS has_start, max(CAST(NOT is_start AS INT)) AS has_end
  FROM rides GROUP BY ride_id)
WHERE has_start = 1 AND has_end = 1
"""
