"""The command line lists every job with a description."""

from letterpress.__main__ import available_jobs, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    jobs = available_jobs()
    assert "mail_count" in jobs and "ride_trips" in jobs
    for name, fn in jobs.items():
        assert name in out
        assert fn.__doc__, name


def test_run_writes_the_result(spark, scratch):
    import os

    from tests.conftest import tables_dir

    out = os.path.join(scratch, "mail_count")
    assert main(["mail_count", tables_dir("sf0.001"), "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["month", "email", "mail_count"] and written.count() > 0
