"""Physical plans: no Python evaluation, pushed filters, pruned columns, one tokenizer pass."""

import pytest

from letterpress import jobs
from letterpress.plans.metrics import metrics_by_url
from letterpress.plans.mail import mail_count
from letterpress.plans.tfidf import mail_tfidf
from letterpress.tables import read_table
from tests.conftest import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

TABLE_JOBS = [
    jobs.mail_count_job, jobs.mail_count_lines_job, jobs.mail_tfidf_job, jobs.reply_graph_job,
    jobs.metrics_by_url_job, jobs.metrics_by_url_and_colo_job, jobs.malformed_mails_job,
    jobs.document_frequency_approx_job, jobs.join_tf_df_job, jobs.first_character_job,
    jobs.parse_mail_timestamp_job, jobs.ride_cleansing_batch_job, jobs.count_per_element_job,
]


def plan_text(df, capsys, mode="formatted"):
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize("job", TABLE_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, capsys, job):
    text = plan_text(job(spark, tables_dir("sf0.001")), capsys)
    assert not any(node in text for node in PYTHON_NODES)


def test_metric_filters_reach_the_scan(spark, capsys):
    text = plan_text(metrics_by_url(read_table(spark, tables_dir("sf0.001"), "reports")), capsys)
    for pushed in ("EqualTo(pool,r1cart)", "EqualTo(report,URLTransaction)", "EqualTo(metric,Duration)"):
        assert pushed in text
    assert "ReadSchema: struct<pool:string,report:string,url:string,metric:string,count:int,min:int,max:int,sum:int>" in text


def test_geofence_reaches_the_scan(spark, capsys):
    from letterpress.operators.filters import filter_geofence

    text = plan_text(filter_geofence(read_table(spark, tables_dir("sf0.001"), "rides")), capsys)
    assert "PushedFilters: [Or(And(And(GreaterThanOrEqual(start_lon,-74.25)" in text


def test_mail_count_reads_two_columns(spark, capsys):
    text = plan_text(mail_count(read_table(spark, tables_dir("sf0.001"), "mails")), capsys)
    assert "ReadSchema: struct<sent_at:string,sender:string>" in text


def test_tfidf_tokenizes_once(spark, capsys):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = mail_tfidf(read_table(spark, tables_dir("sf0.001"), "mails"))
        text = plan_text(df, capsys, "simple")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("Generate explode") == 1
    assert text.count("Scan parquet") == 1
    assert "ReusedExchange" in text
