"""Physical plans: broadcasts where promised, pruned scans, no full sort for top-k, no Python in the plans."""

from sluice.plans import graph_jobs, text_jobs, traffic_jobs
from sluice.operators import text as text_ops
from sluice.sources.tables import corpus_lines
from sluice.sources.text import word_set


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_stop_words_are_broadcast(spark, small):
    lines = corpus_lines(spark, small, ["line"])
    stop = word_set(spark.read.parquet(f"{small}/stop_list.parquet"))
    p = plan(text_ops.word_count_without_stopwords(lines, stop))
    assert "BroadcastHashJoin" in p and "LeftAnti" in p


def test_top_k_does_not_sort_everything(spark, small):
    p = plan(text_jobs.top_words(spark, small))
    assert "TakeOrderedAndProject" in p
    p = plan(traffic_jobs.top_hourly_total(spark, small))
    assert "TakeOrderedAndProject" in p


def test_scans_read_only_needed_columns(spark, small):
    df = traffic_jobs.hourly_upload(spark, small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<ts:bigint,sip:string,netbyte:bigint>" in text


def test_core_plans_have_no_python(spark, small):
    for df in (
        text_jobs.top_bigrams(spark, small),
        text_jobs.document_frequency(spark, small),
        graph_jobs.follow_recommendations(spark, small),
        traffic_jobs.traffic_weekly(spark, small),
        traffic_jobs.parse_packet_log(spark, small),
    ):
        p = plan(df)
        assert "Python" not in p and "ArrowEval" not in p


def test_counts_aggregate_partially_before_the_shuffle(spark, small):
    p = plan(text_ops.word_count(corpus_lines(spark, small, ["line"])))
    assert p.count("HashAggregate") >= 2 or "partial_count" in p
