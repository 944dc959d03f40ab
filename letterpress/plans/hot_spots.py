"""Areas where taxi pickups crowd together, whatever their shape.

A pickup is busy when enough others are near it, and busy pickups near each other
form one hot spot. Comparing pickups with each other would take the square of their
number in the busiest streets, so neither step does.

Neighbours are counted per tile of the map, with the points around it at hand: the
points are sorted once by longitude and once per level by latitude, and each count is
read off these orders. For the second step the map is cut into cells so small that all busy
pickups of a cell, and of cells side by side, are near each other. Only cells two
apart have to be looked at, and there the outermost points decide. Pickups at one spot are
counted together before all this.

The map has a fixed number of cells (28,000 for the city box) whatever the number of
pickups, and each links to 12 others at most, so the links fit in one place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterpress.operators.filters import CITY_BOX, Box, point_inside
from letterpress.session import keep

#: How far apart two pickups may be and still be near, in millionths of a degree.
NEAR_LON, NEAR_LAT = 6000, 4500
#: Busy pickups have at least this many of a million pickups near them.
BUSY_PER_MILLION = 500

#: Length and width of a tile, in distances at which pickups are near.
TILE = 4
#: Half the distance, so that cells side by side are always near each other.
CELL_LON, CELL_LAT = NEAR_LON // 2, NEAR_LAT // 2
#: Cells to a row of the map, for cell numbers.
ROW = 1_000_000


def near_counts(lon: np.ndarray, lat: np.ndarray, pickups: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Pickups near the points at the places ``asked``, themselves included."""
    order = np.argsort(lon, kind="stable")
    lon_of, lat_of = lon[asked], lat[asked] - lat.min() + NEAR_LAT
    lon, lat, pickups = lon[order], lat[order] - lat.min() + NEAR_LAT, pickups[order]
    first = np.searchsorted(lon, lon_of - NEAR_LON, "left")
    after = np.searchsorted(lon, lon_of + NEAR_LON, "right")
    span = int(lat.max()) + NEAR_LAT + 1
    found = np.zeros(len(asked), np.int64)
    # Points up to a place are whole blocks of 1, 2, 4, … points, one for each bit of it.
    for level in range(len(lon).bit_length()):
        key = (np.arange(len(lon)) >> level) * span + lat
        order = np.argsort(key, kind="stable")
        key, sums = key[order], np.concatenate([[0], np.cumsum(pickups[order])])
        for place, sign in ((after, 1), (first, -1)):
            here = np.flatnonzero(place >> level & 1)
            middle = ((place[here] >> level) - 1) * span + lat_of[here]
            top = np.searchsorted(key, middle + NEAR_LAT, "right")
            found[here] += sign * (sums[top] - sums[np.searchsorted(key, middle - NEAR_LAT, "left")])
    return found


def are_near(lon: np.ndarray, lat: np.ndarray, other_lon: np.ndarray, other_lat: np.ndarray) -> bool:
    """Whether a point is near one of the others, all of which lie further east and north."""
    order = np.argsort(lon)
    highest = np.maximum.accumulate(lat[order][::-1])[::-1]
    place = np.searchsorted(lon[order], other_lon - NEAR_LON, "left")
    there = place < len(lon)
    return bool((highest[place[there]] >= other_lat[there] - NEAR_LAT).any())


def _with_surroundings(points: DataFrame) -> DataFrame:
    """Points by tile; those near a tile's edge are also in the tiles across it."""
    for place, near, tile in (("lon", NEAR_LON, "i"), ("lat", NEAR_LAT, "j")):
        at, size = F.col(place), near * TILE
        points = points.withColumn(f"own_{tile}", F.floor(at / size)).withColumn(
            tile, F.explode(F.sequence(F.floor((at - near) / size), F.floor((at + near) / size)))
        )
    own = (F.col("i") == F.col("own_i")) & (F.col("j") == F.col("own_j"))
    return points.withColumn("own", own).drop("own_i", "own_j").groupBy("i", "j")


def _columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table.column(n).to_numpy() for n in names]


def _busy(least: int):
    def busy(table: pa.Table) -> pa.Table:
        lon, lat, pickups, own = _columns(table, "lon", "lat", "pickups", "own")
        asked = np.flatnonzero(own)
        if pickups.sum() < least:
            asked = asked[:0]
        elif len(asked):
            asked = asked[near_counts(lon, lat, pickups, asked) >= least]
        return table.select(["lon", "lat", "pickups", "ride_id"]).take(pa.array(asked))

    return busy


def _links(table: pa.Table) -> pa.Table:
    """Pairs of near cells, one of them in the tile."""
    lon, lat, own = _columns(table, "lon", "lat", "own")
    cells: dict[tuple[int, int], np.ndarray] = {}
    key = lon // CELL_LON * ROW + lat // CELL_LAT
    order = np.argsort(key, kind="stable")
    for places in np.split(order, np.flatnonzero(np.diff(key[order])) + 1):
        cells[int(lon[places[0]] // CELL_LON), int(lat[places[0]] // CELL_LAT)] = places
    found = []
    for (i, j), here in cells.items():
        if not own[here[0]]:
            continue
        for di, dj in [(0, 1), (0, 2)] + [(di, dj) for di in (1, 2) for dj in (-2, -1, 0, 1, 2)]:
            there = cells.get((i + di, j + dj))
            if there is None:
                continue
            up = 1 if dj >= 0 else -1  # a mirrored map has the other cell in the north
            if max(di, abs(dj)) < 2 or are_near(lon[here], up * lat[here], lon[there], up * lat[there]):
                found.append((i * ROW + j, (i + di) * ROW + j + dj))
    return pa.table({n: pa.array([f[k] for f in found], pa.int64()) for k, n in enumerate("ab")})


def _joined(links: DataFrame) -> list[tuple[int, int]]:
    """The least cell that each linked cell is connected with."""
    up: dict[int, int] = {}

    def least(cell: int) -> int:
        while (above := up.setdefault(cell, cell)) != cell:
            up[cell] = cell = up[above]
        return cell

    for a, b in links.toPandas().itertuples(index=False):
        a, b = least(a), least(b)
        up[max(a, b)] = min(a, b)
    return [(cell, least(cell)) for cell in list(up)]


def _millionths(column: str) -> Column:
    return F.round(F.round(column, 6) * 1_000_000).cast("long").alias(column.removeprefix("start_"))


def pickup_hot_spots(
    rides: DataFrame, box: Box = CITY_BOX, busy_per_million: int = BUSY_PER_MILLION
) -> DataFrame:
    """``(hot_spot_id, pickup_count, west, east, south, north)`` of each crowd of pickups in the box.

    Two pickups are near when they are at most 0.006 degrees of longitude and 0.0045 of
    latitude apart, after rounding to millionths. A pickup is busy when at least
    ``busy_per_million`` of a million pickups are near, itself included. A hot spot holds busy
    pickups only and is named after the least ride id among them. Copies of an event count once.
    """
    spots = keep(
        rides.where(F.col("is_start") & point_inside("start_lon", "start_lat", box))
        .groupBy("ride_id")
        .agg(F.min("start_lon").alias("start_lon"), F.min("start_lat").alias("start_lat"))
        .select("ride_id", _millionths("start_lon"), _millionths("start_lat"))
        .groupBy("lon", "lat")
        .agg(F.count("*").alias("pickups"), F.min("ride_id").alias("ride_id")),
        "pickup-spots",
    )
    total = spots.agg(F.sum("pickups")).first()[0] or 0
    least = max(1, -(-busy_per_million * total // 1_000_000))
    busy = keep(
        _with_surroundings(spots).applyInArrow(_busy(least), "lon long, lat long, pickups long, ride_id long"),
        "busy-pickups",
    )
    links = _with_surroundings(busy).applyInArrow(_links, "a long, b long")
    connected = busy.sparkSession.createDataFrame(_joined(links), "id long, component long")
    cell = F.floor(F.col("lon") / CELL_LON) * ROW + F.floor(F.col("lat") / CELL_LAT)

    def degrees(of: Column) -> Column:
        return of / F.lit(1_000_000.0)

    return (
        busy.withColumn("id", cell)
        .join(F.broadcast(connected), "id", "left")
        .groupBy(F.coalesce("component", "id").alias("spot"))
        .agg(
            F.min("ride_id").alias("hot_spot_id"),
            F.sum("pickups").alias("pickup_count"),
            degrees(F.min("lon")).alias("west"),
            degrees(F.max("lon")).alias("east"),
            degrees(F.min("lat")).alias("south"),
            degrees(F.max("lat")).alias("north"),
        )
        .drop("spot")
    )
