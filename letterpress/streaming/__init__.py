"""Structured Streaming jobs: ride event source, cleansing, landing, overdue rides and
demand, running mail counts."""

from letterpress.streaming.dispatch import (
    long_ride_alerts,
    read_long_ride_alerts,
    read_ride_demand,
    ride_demand_by_area,
)
from letterpress.streaming.mail import compact_stream_counts, mail_count_stream, read_stream_counts
from letterpress.streaming.rides import (
    ride_cleansing,
    ride_stream_ingest,
    stream_event_source,
    stream_sink,
)

__all__ = [
    "compact_stream_counts",
    "long_ride_alerts",
    "mail_count_stream",
    "read_long_ride_alerts",
    "read_ride_demand",
    "read_stream_counts",
    "ride_cleansing",
    "ride_demand_by_area",
    "ride_stream_ingest",
    "stream_event_source",
    "stream_sink",
]
