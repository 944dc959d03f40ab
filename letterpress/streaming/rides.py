"""Ride event streams: event-time source, geofence cleansing and exactly-once landing.

Each sink is a Parquet file sink with a checkpoint folder. The checkpoint
records which source files each micro-batch read and the sink's own log
records which batches were committed, so a stopped query resumes where it
left off and a restarted batch never lands twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from letterpress.operators.filters import CITY_BOX, Box, filter_geofence
from letterpress.session import setting
from letterpress.tables import RIDE_SCHEMA

# Allowed disorder of ride events.
RIDE_DELAY = "60 seconds"

# For streams that remember every event: keeps what they remember on disk, not in the executors' memory.
STATE_ON_DISK = (
    "spark.sql.streaming.stateStore.providerClass",
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
)


def stream_event_source(
    spark: SparkSession,
    folder: str,
    schema: T.StructType = RIDE_SCHEMA,
    time_col: str = "event_time",
    delay: str | None = RIDE_DELAY,
    file_glob: str | None = None,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Files of ``folder`` as an event-time stream with a declared schema.

    New files added to the folder are picked up by later micro-batches. The
    watermark trails the greatest event time seen by ``delay``; it only
    bounds the state of later stateful steps, so this source drops nothing.
    ``delay=None`` declares no watermark.
    """
    reader = spark.readStream.schema(schema).format(file_format)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(folder)
    return stream.withWatermark(time_col, delay) if delay else stream


def stream_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append the stream's rows to a Parquet table at ``path``, checkpointed.

    With ``available_now`` the query processes everything present and
    stops; otherwise it runs on ``processing_time`` triggers.
    """
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(path)


def ride_cleansing(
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
    """Stream ride events that start or end inside the box into a durable table.

    Stateless: no deduplication and no lateness cut, so repeated and late
    events are kept, as in the batch filter. With ``available_now=False``
    the query keeps running on ``processing_time`` triggers; at most
    ``max_files_per_trigger`` new files go into one micro-batch.
    """
    rides = stream_event_source(
        spark, source_folder, file_glob=file_glob, max_files_per_trigger=max_files_per_trigger
    )
    return stream_sink(filter_geofence(rides, box), table, checkpoint, available_now, processing_time)


def ride_stream_ingest(
    spark: SparkSession,
    source_folder: str,
    table: str,
    checkpoint: str,
    file_glob: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Land ride events once each: repeated deliveries of an event are dropped.

    An event is identified by ``(ride_id, is_start)``. Late events must be
    kept and late copies caught however late, so the stream carries no
    watermark: Spark's deduplication drops rows behind a watermark even
    when event time is not part of the key. The seen keys stay in the state
    store, on disk, for the life of the query.
    """
    rides = stream_event_source(
        spark, source_folder, delay=None, file_glob=file_glob,
        max_files_per_trigger=max_files_per_trigger,
    )
    unique = rides.dropDuplicates(["ride_id", "is_start"])
    with setting(spark, *STATE_ON_DISK):
        return stream_sink(unique, table, checkpoint, available_now, processing_time)


# Check SQL (DuckDB) over a ``rides`` view for the final tables of the
# streams, used by the tests.
ALL_RIDE_EVENTS_SQL = "SELECT * FROM rides"
UNIQUE_RIDE_EVENTS_SQL = "SELECT DISTINCT * FROM rides"
