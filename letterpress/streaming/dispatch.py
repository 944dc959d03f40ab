"""What a taxi dispatcher watches while rides stream in: overdue rides and demand by area."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from letterpress.operators.filters import CITY_BOX, Box, point_inside
from letterpress.session import setting
from letterpress.streaming.changes import ChangeTable, current_rows, latest_of, start_changes
from letterpress.streaming.rides import STATE_ON_DISK, stream_event_source

#: A ride that lasts longer than this is reported.
RIDE_LIMIT = timedelta(hours=2)

#: Cells of the demand grid to a degree; about 0.9 by 0.65 km in the city.
CELLS_PER_DEGREE = 128
#: Seconds that a demand window lasts, and from the start of one to the next; the first is a multiple of the second.
DEMAND_WINDOW = 15 * 60
DEMAND_STEP = 5 * 60


def _ride_times(rows: DataFrame) -> DataFrame:
    """Times seen of each ride. Copies change nothing, and parts of a ride merge in any order."""
    return rows.groupBy("ride_id").agg(
        F.min("taxi_id").alias("taxi_id"), F.min("started_at").alias("started_at"), F.min("ended_at").alias("ended_at")
    )


RIDE_TIMES = ChangeTable(
    "ride_id BIGINT, taxi_id BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP", _ride_times
)


def long_ride_alerts(
    spark: SparkSession,
    source_folder: str,
    table: str,
    checkpoint: str,
    file_glob: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the times of all rides current in ``table``, for :func:`read_long_ride_alerts`.

    Each micro-batch appends one row per ride it holds events of. The least time per
    ride merges these rows, so the stream needs no state: an END that arrives days
    late costs no more than any other event, and memory does not grow with the
    number of rides.
    """
    rides = stream_event_source(
        spark, source_folder, delay=None, file_glob=file_glob, max_files_per_trigger=max_files_per_trigger
    )
    start = F.col("is_start")
    times = rides.select(
        "ride_id",
        F.when(start, F.col("taxi_id")).alias("taxi_id"),
        F.when(start, F.col("event_time")).alias("started_at"),
        F.when(~start, F.col("event_time")).alias("ended_at"),
    )
    return start_changes(times.writeStream, table, checkpoint, available_now, processing_time, _ride_times)


def read_long_ride_alerts(spark: SparkSession, table: str, limit: timedelta = RIDE_LIMIT) -> DataFrame:
    """``(ride_id, taxi_id, started_at, ended_at)`` of rides that did not end within ``limit``.

    A ride counts as overdue once any event of a later time than its limit has
    arrived. The END may have come since, too late; an END that only arrived late
    but happened in time withdraws the alert. An END without a START gives none.
    """
    rides = current_rows(spark, table, RIDE_TIMES)
    now = rides.agg(F.max(F.greatest("started_at", "ended_at"))).first()[0]
    due = F.col("started_at") + F.lit(limit)
    return rides.where((due < F.lit(now)) & (F.col("ended_at").isNull() | (F.col("ended_at") > due)))


AREA = ["cell_lon", "cell_lat", "is_start"]
RIDE_DEMAND = ChangeTable(
    "step_start TIMESTAMP, cell_lon INT, cell_lat INT, is_start BOOLEAN, event_count BIGINT",
    latest_of(["step_start", *AREA], ["event_count"]),
)


def ride_demand_by_area(
    spark: SparkSession,
    source_folder: str,
    table: str,
    checkpoint: str,
    box: Box = CITY_BOX,
    file_glob: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Count departures and arrivals per grid cell and step, current in ``table``, for :func:`read_ride_demand`.

    A START counts at its start point, an END at its end point, once each however
    many copies arrive and however late. So there is no watermark, and the
    state, kept on disk, holds a key per event and a count per step and cell. Events
    outside the box are dropped before they reach it.
    Only counts that a micro-batch changed are written. Windows overlap, so they are
    added up from the steps when the table is read, not shuffled and kept for each event.
    """
    rides = stream_event_source(
        spark, source_folder, delay=None, file_glob=file_glob, max_files_per_trigger=max_files_per_trigger
    )
    lon, lat = (F.when(F.col("is_start"), F.col(f"start_{c}")).otherwise(F.col(f"end_{c}")) for c in ("lon", "lat"))
    seconds = F.unix_seconds("event_time")
    counts = (
        rides.select("ride_id", "is_start", "event_time", lon.alias("lon"), lat.alias("lat"))
        .where(point_inside("lon", "lat", box))
        .select(
            "ride_id",
            "is_start",
            F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(DEMAND_STEP))).alias("step_start"),
            F.floor(F.col("lon") * CELLS_PER_DEGREE).cast("int").alias("cell_lon"),
            F.floor(F.col("lat") * CELLS_PER_DEGREE).cast("int").alias("cell_lat"),
        )
        .dropDuplicates(["ride_id", "is_start"])
        .where(F.col("step_start").isNotNull())
        .groupBy("step_start", *AREA)
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
    with setting(spark, *STATE_ON_DISK):
        return start_changes(counts.writeStream.outputMode("update"), table, checkpoint, available_now, processing_time)


def read_ride_demand(spark: SparkSession, table: str) -> DataFrame:
    """``(window_start, cell_lon, cell_lat, is_start, event_count)`` as of the last micro-batch.

    Each window comes from the first of its steps that has events, which adds the later ones.
    """
    step = F.unix_seconds("step_start")
    area = Window.partitionBy(*AREA).orderBy(step)
    windows = []
    for back in range(0, DEMAND_WINDOW, DEMAND_STEP):
        rest = area.rangeBetween(0, DEMAND_WINDOW - DEMAND_STEP - back)
        windows.append(F.struct((step - back).alias("start"), F.sum("event_count").over(rest).alias("event_count")))
    return (
        current_rows(spark, table, RIDE_DEMAND)
        .select(*AREA, F.lag(step).over(area).alias("step_before"), F.array(*windows).alias("windows"))
        .select(*AREA, "step_before", F.inline("windows"))
        .where(F.col("step_before").isNull() | (F.col("start") > F.col("step_before")))
        .select(F.timestamp_seconds("start").alias("window_start"), *AREA, "event_count")
    )


# Check SQL (DuckDB) over a ``rides`` view for the final tables of the streams, used by the tests.
LONG_RIDE_ALERTS_SQL = """
WITH starts AS (SELECT DISTINCT ride_id, taxi_id, event_time AS started_at FROM rides WHERE is_start),
ends AS (SELECT DISTINCT ride_id, event_time AS ended_at FROM rides WHERE NOT is_start)
SELECT ride_id, taxi_id, started_at, ended_at
FROM starts LEFT JOIN ends USING (ride_id)
WHERE (ended_at IS NULL OR ended_at > started_at + INTERVAL 2 HOUR)
  AND started_at + INTERVAL 2 HOUR < (SELECT max(event_time) FROM rides)
"""
RIDE_DEMAND_SQL = """
WITH events AS (
  SELECT DISTINCT ride_id, is_start, CAST(event_time AS TIMESTAMP) AS moment,
         CASE WHEN is_start THEN start_lon ELSE end_lon END AS lon,
         CASE WHEN is_start THEN start_lat ELSE end_lat END AS lat
  FROM rides)
SELECT time_bucket(INTERVAL 5 MINUTE, moment) - k * INTERVAL 5 MINUTE AS window_start,
       CAST(floor(lon * 128) AS INT) AS cell_lon, CAST(floor(lat * 128) AS INT) AS cell_lat,
       is_start, count(*) AS event_count
FROM events, range(3) t(k)
WHERE lon BETWEEN -74.25 AND -73.75 AND lat BETWEEN 40.5 AND 40.875
GROUP BY ALL
"""
