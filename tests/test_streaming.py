"""Streams over folders the tests fill file by file, with stops and restarts."""

import os
from datetime import datetime, timedelta

from letterpress import jobs
from letterpress.plans.mail import mail_count
from letterpress.plans.rides import ride_cleansing_batch
from letterpress.streaming.mail import compact_stream_counts, mail_count_stream, read_stream_counts
from letterpress.streaming.rides import ride_cleansing, ride_stream_ingest, stream_event_source, stream_sink
from letterpress.tables import MAIL_SCHEMA, RIDE_FIELDS, RIDE_SCHEMA, read_table
from tests.conftest import tables_dir


def rows(df):
    return sorted((tuple(r) for r in df.select(*df.columns).collect()), key=str)


def drop_file(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def split3(df):
    return df.randomSplit([0.4, 0.3, 0.3], seed=11)


def test_ride_cleansing_survives_restarts(spark, scratch):
    rides = read_table(spark, tables_dir("odd"), "rides")
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "out", "ckpt"))
    parts = split3(rides)
    for i, part in enumerate(parts):
        drop_file(part, src, f"batch-{i}")
        ride_cleansing(spark, src + "/*", out, ckpt, max_files_per_trigger=1).awaitTermination()
        # A run with nothing new must not land anything twice.
        ride_cleansing(spark, src + "/*", out, ckpt).awaitTermination()
    landed = spark.read.parquet(out).select(*RIDE_FIELDS)
    assert rows(landed) == rows(ride_cleansing_batch(rides))


def test_ride_landing_drops_repeated_deliveries(spark, scratch):
    rides = read_table(spark, tables_dir("odd"), "rides")
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "out", "ckpt"))
    first, second, third = split3(rides)
    # Repeated deliveries across files, one of them arriving much later.
    drop_file(first, src, "a")
    ride_stream_ingest(spark, src + "/*", out, ckpt).awaitTermination()
    drop_file(second.unionByName(first.limit(50)), src, "b")
    drop_file(third, src, "c")
    ride_stream_ingest(spark, src + "/*", out, ckpt).awaitTermination()
    landed = spark.read.parquet(out).select(*RIDE_FIELDS)
    assert landed.count() == landed.select("ride_id", "is_start").distinct().count()
    assert rows(landed) == rows(rides.distinct())


def test_source_and_sink_pass_every_row(spark, scratch):
    rides = read_table(spark, tables_dir("odd"), "rides")
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "out", "ckpt"))
    for i, part in enumerate(split3(rides)):
        drop_file(part, src, f"p{i}")
    stream = stream_event_source(spark, src + "/*", RIDE_SCHEMA)
    assert stream.isStreaming
    stream_sink(stream, out, ckpt).awaitTermination()
    assert rows(spark.read.parquet(out).select(*RIDE_FIELDS)) == rows(rides)


def test_running_mail_counts_survive_restarts(spark, scratch):
    mails = read_table(spark, tables_dir("odd"), "mails")
    src, table, ckpt = (os.path.join(scratch, d) for d in ("src", "table", "ckpt"))
    parts = split3(mails)
    for i, part in enumerate(parts):
        drop_file(part, src, f"m{i}")
        mail_count_stream(spark, src + "/*", table, ckpt, schema=MAIL_SCHEMA).awaitTermination()
        if i == 1:
            # A snapshot taken mid-way must not change what readers see.
            before = rows(read_stream_counts(spark, table))
            assert compact_stream_counts(spark, table) >= 0
            assert rows(read_stream_counts(spark, table)) == before
            assert rows(read_stream_counts(spark, table)) == rows(mail_count(parts[0].unionByName(parts[1])))
    mail_count_stream(spark, src + "/*", table, ckpt, schema=MAIL_SCHEMA).awaitTermination()
    assert rows(read_stream_counts(spark, table)) == rows(mail_count(mails))
    compact_stream_counts(spark, table)
    assert rows(read_stream_counts(spark, table)) == rows(mail_count(mails))


def test_streams_read_tables_stored_as_folders(spark, scratch):
    noon = datetime(2024, 5, 1, 12)
    events = [
        (ride, ride % 3, start, noon + timedelta(hours=ride + (0 if start else 3)), noon, None,
         -73.9, 40.7, -73.8, 40.6, 1)
        for ride in range(6) for start in (True, False)
    ]
    rides = spark.createDataFrame(events, RIDE_SCHEMA)
    mails = spark.createDataFrame(
        [(str(i), "2024-05-01-12:00:00", f"A <a{i % 2}@example.org>", "", "", None) for i in range(4)], MAIL_SCHEMA
    )
    # Another table, and one with a longer name, must not get into the streams.
    for name, table in (("rides", rides), ("mails", mails), ("old_rides", rides), ("rides.parquet.old", rides)):
        table.repartition(3).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    for job in (jobs.ride_cleansing_job, jobs.ride_stream_ingest_job, jobs.stream_event_source_job, jobs.stream_sink_job):
        assert rows(job(spark, scratch)) == rows(rides)
    assert jobs.long_ride_alerts_job(spark, scratch).count() == 6
    assert jobs.ride_demand_by_area_job(spark, scratch).count() > 0
    assert rows(jobs.mail_count_stream_job(spark, scratch)) == rows(mail_count(mails))
