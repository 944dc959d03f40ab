"""Where taxis wait and how long rides take, from the paired events of each ride."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterpress.operators.running import added, running

#: Cells to a degree in which rides count as being between the same areas.
AREA_CELLS = 64


def taxi_idle_periods(rides: DataFrame) -> DataFrame:
    """``(taxi_id, idle_from, idle_until, previous_ride_id, next_ride_id)``: when each taxi stood empty.

    A ride occupies its taxi from START to END, both included. An event without a
    partner, or of a ride that ends before it starts, occupies its own taxi at its
    own moment. Overlapping rides are one stretch. An idle period lies between two
    stretches; the rides named are those with the least id at its two ends.

    Each start is compared with the latest end before it, as a running maximum, so
    no ride is joined with another. A taxi id that many rides share is split by hour.
    """
    start = F.col("is_start")

    def of(event: Column, column: str) -> Column:
        return F.min(F.when(event, F.col(column)))

    events = rides.groupBy("ride_id").agg(
        of(start, "taxi_id").alias("start_taxi"),
        of(start, "event_time").alias("started"),
        of(~start, "taxi_id").alias("end_taxi"),
        of(~start, "event_time").alias("ended"),
    )

    def stretch(taxi: str, first: str, last: str) -> Column:
        micros = [F.unix_micros(c) for c in (first, last)]
        return F.struct(F.col(taxi).alias("taxi_id"), micros[0].alias("first"), micros[1].alias("last"))

    whole = F.coalesce(F.col("ended") >= F.col("started"), F.lit(False))
    stretches = F.when(whole, F.array(stretch("start_taxi", "started", "ended"))).otherwise(
        F.array(stretch("start_taxi", "started", "started"), stretch("end_taxi", "ended", "ended"))
    )
    # The greatest end, and of the rides that end there the least id.
    latest = F.struct("last", (-F.col("ride_id")).alias("ride"))
    occupied = (
        events.select("ride_id", F.inline(stretches))
        .where("taxi_id is not null and first is not null")
        .groupBy("taxi_id", "first")
        .agg(F.min("ride_id").alias("next_ride_id"), F.max(latest).alias("before"))
    )
    ahead = running(occupied, ["taxi_id"], "first", {"before": (F.max, F.greatest)}, until=-1)
    return ahead.where("before.last < first").select(
        "taxi_id",
        F.timestamp_micros("before.last").alias("idle_from"),
        F.timestamp_micros("first").alias("idle_until"),
        (-F.col("before.ride")).alias("previous_ride_id"),
        "next_ride_id",
    )


def ride_duration_forecast(rides: DataFrame, cells: int = AREA_CELLS) -> DataFrame:
    """``(ride_id, started_at, duration_seconds, earlier_rides, expected_seconds)`` per started ride.

    A ride is expected to take as long as the earlier rides between the same two
    grid cells took on average. Only rides that had ended when it started count, so
    the forecast is what could have been known then, and later events never change
    it. Rides with a null or non-finite coordinate are not forecast and count for none.

    Ends and starts of each pair of cells are put in order of time, and a start reads
    the running count and sum of the ends so far. No ride is joined with another.
    """
    start = F.col("is_start")
    places = ["start_lon", "start_lat", "end_lon", "end_lat"]
    paired = rides.groupBy("ride_id").agg(
        F.min(F.when(start, F.unix_micros("event_time"))).alias("started"),
        F.min(F.when(~start, F.unix_micros("event_time"))).alias("ended"),
        *[F.min(F.when(start, F.col(c))).alias(c) for c in places],
    )
    placed = [~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))) for c in places]
    known = F.coalesce(placed[0] & placed[1] & placed[2] & placed[3], F.lit(False))
    areas = F.when(known, F.array(*[F.floor(F.when(known, F.col(c)) * cells) for c in places]))
    started = paired.where("started is not null").select(
        "ride_id",
        "started",
        F.when(F.col("ended") >= F.col("started"), F.col("ended") - F.col("started")).alias("took"),
        areas.alias("areas"),
    )
    zero = F.lit(0).cast("long")
    asks = F.struct(F.col("started").alias("at"), F.lit(True).alias("asks"), zero.alias("rides"), zero.alias("micros"))
    tells = F.struct(
        (F.col("started") + F.col("took")).alias("at"), F.lit(False).alias("asks"),
        F.lit(1).cast("long").alias("rides"), F.col("took").alias("micros"),
    )
    moments = started.where("areas is not null").select(
        "ride_id", "started", "took", "areas",
        F.inline(F.when(F.col("took").isNull(), F.array(asks)).otherwise(F.array(asks, tells))),
    )
    sums = {"rides": (F.sum, added), "micros": (F.sum, added)}
    # A ride that took no time has ended when it starts, but is no earlier ride.
    itself = (F.coalesce("took", F.lit(-1)) == 0).cast("long")
    asked = (
        running(moments, ["areas"], "at", sums)
        .where("asks")
        .select("ride_id", "started", "took", (F.col("rides") - itself).alias("rides"), "micros")
    )
    apart = started.where("areas is null").select("ride_id", "started", "took", zero.alias("rides"), zero.alias("micros"))
    return asked.union(apart).select(
        "ride_id",
        F.timestamp_micros("started").alias("started_at"),
        (F.col("took") / 1_000_000).alias("duration_seconds"),
        F.col("rides").alias("earlier_rides"),
        F.when(F.col("rides") > 0, F.col("micros") / F.col("rides") / 1_000_000).alias("expected_seconds"),
    )


# Check SQL (DuckDB) over a ``rides`` view, used by the tests.
TAXI_IDLE_PERIODS_SQL = """
WITH events AS (SELECT DISTINCT ride_id, taxi_id, is_start, event_time FROM rides),
pairs AS (
  SELECT s.ride_id, s.taxi_id, s.event_time AS a, e.event_time AS b
  FROM events s JOIN events e ON s.ride_id = e.ride_id AND s.is_start AND NOT e.is_start
  WHERE e.event_time >= s.event_time),
occupied AS (
  SELECT * FROM pairs
  UNION ALL
  SELECT ride_id, taxi_id, event_time, event_time FROM events WHERE ride_id NOT IN (SELECT ride_id FROM pairs)),
ahead AS (
  SELECT DISTINCT taxi_id, a AS idle_until, max(b) OVER (
    PARTITION BY taxi_id ORDER BY epoch_us(a) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS idle_from
  FROM occupied)
SELECT h.taxi_id, idle_from, idle_until,
       min(o.ride_id) FILTER (o.b = idle_from) AS previous_ride_id,
       min(o.ride_id) FILTER (o.a = idle_until) AS next_ride_id
FROM ahead h JOIN occupied o ON o.taxi_id = h.taxi_id AND (o.b = idle_from OR o.a = idle_until)
WHERE idle_from < idle_until
GROUP BY ALL
"""
RIDE_DURATION_FORECAST_SQL = """
WITH starts AS (
  SELECT DISTINCT ride_id, event_time AS a, start_lon, start_lat, end_lon, end_lat FROM rides WHERE is_start),
ends AS (SELECT DISTINCT ride_id, event_time AS b FROM rides WHERE NOT is_start),
trips AS (
  SELECT ride_id, a, CASE WHEN b >= a THEN b END AS b,
         CASE WHEN isfinite(start_lon) AND isfinite(start_lat) AND isfinite(end_lon) AND isfinite(end_lat)
              THEN [floor(start_lon * 64), floor(start_lat * 64), floor(end_lon * 64), floor(end_lat * 64)] END AS area
  FROM starts LEFT JOIN ends USING (ride_id))
SELECT t.ride_id, t.a AS started_at, (epoch_us(t.b) - epoch_us(t.a)) / 1000000 AS duration_seconds,
       count(o.ride_id) AS earlier_rides,
       sum(epoch_us(o.b) - epoch_us(o.a)) / count(o.ride_id) / 1000000 AS expected_seconds
FROM trips t LEFT JOIN trips o ON o.area = t.area AND o.ride_id <> t.ride_id AND o.b <= t.a
GROUP BY ALL
"""
