"""Command-line entry for the file-to-file jobs.

Run locally with ``python -m sluice``, or on a cluster with the package
shipped as a zip, e.g.::

    python -m sluice traffic-report flows.parquet /data/out/traffic
    spark-submit --py-files sluice.zip sluice/__main__.py word-count 16 hdfs:///corpus hdfs:///out/wc

Inputs are text folders or files, or Parquet tables (paths ending in
``.parquet``, read from their ``line`` column for line-based jobs). Outputs
are new folders of tab-separated text; a job fails if its output exists.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from sluice.functions.tokens import SPACE, WHITESPACE
from sluice.plans import graph_jobs, text_jobs, traffic_jobs
from sluice.streaming import jobs as streaming_jobs

# Streaming commands: the job that starts each stream and the input it reads.
STREAMS = {
    "stream-word-count": (streaming_jobs.start_word_count, "corpus_lines"),
    "stream-follower-counts": (streaming_jobs.start_follower_counts, "follow_lines"),
    "stream-bytes-by-source": (streaming_jobs.start_bytes_by_source, "packet_lines"),
    "stream-hourly-traffic": (streaming_jobs.start_hourly_traffic, "flow_records"),
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="sluice", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="job", required=True)

    def counted(name: str, help_text: str) -> argparse.ArgumentParser:
        s = sub.add_parser(name, help=help_text)
        s.add_argument("num_files", type=int, help="number of output files")
        return s

    s = counted("word-count", "token counts, word<TAB>n")
    s.add_argument("--tokenizer", choices=[SPACE, WHITESPACE], default=WHITESPACE)
    s.add_argument("input")
    s.add_argument("output")
    for name, help_text in (
        ("word-count-clean", "counts of clean ASCII words before the first tab"),
        ("bigram-counts", "adjacent pair counts, w1 w2<TAB>n"),
        ("bigram-stripes", "successor count maps, w1<TAB>{k=v, ...}"),
        ("relative-frequency", "pair relative frequencies with marginal rows, w1 w2<TAB>value"),
        ("bigram-counts-partitioned", "pair counts with each first word in one sorted file"),
        ("two-hop-paths", "all two-step follower paths, src<TAB>dst"),
    ):
        s = counted(name, help_text)
        s.add_argument("input")
        s.add_argument("output")
    s = counted("stop-word-count", "token counts without the words of a stop list")
    s.add_argument("stop_words")
    s.add_argument("input")
    s.add_argument("output")
    for name, help_text in (
        ("stream-word-count", "keep word counts over corpus Parquet files arriving in a folder"),
        ("stream-follower-counts", "keep follower counts over follower-record Parquet files arriving in a folder"),
        ("stream-bytes-by-source", "keep bytes per source endpoint over capture-line Parquet files arriving in a folder"),
        ("stream-hourly-traffic", "keep hourly traffic per address over flow-record Parquet files arriving in export order"),
    ):
        s = sub.add_parser(name, help=help_text)
        s.add_argument("source", help="folder the input files arrive in")
        s.add_argument("state", help="folder for the stream's checkpoint, stored table and side outputs")
        s.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    for name, help_text in (
        ("two-hop-distinct", "distinct two-step follower paths without loops"),
        ("follower-report", "follower counts, following counts and low-follower outliers"),
        ("bytes-by-source", "bytes sent per source endpoint of a packet capture"),
        ("traffic-report", "hourly/daily/weekly traffic summaries and nine top-10 reports"),
        ("hourly-by-download", "the hourly summary in descending download order"),
    ):
        s = sub.add_parser(name, help=help_text)
        if name == "two-hop-distinct":
            s.add_argument("--num-files", type=int, help="number of join tasks and output files")
        s.add_argument("input")
        s.add_argument("output")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"sluice-{args.job}").getOrCreate()
    job = args.job
    if job == "word-count":
        text_jobs.run_word_count(spark, args.num_files, args.input, args.output, mode=args.tokenizer)
    elif job == "word-count-clean":
        text_jobs.run_word_count_clean(spark, args.num_files, args.input, args.output)
    elif job == "stop-word-count":
        text_jobs.run_word_count_without_stopwords(spark, args.num_files, args.stop_words, args.input, args.output)
    elif job == "bigram-counts":
        text_jobs.run_bigram_counts(spark, args.num_files, args.input, args.output)
    elif job == "bigram-stripes":
        text_jobs.run_bigram_stripes(spark, args.num_files, args.input, args.output)
    elif job == "relative-frequency":
        text_jobs.run_bigram_relative_frequency(spark, args.num_files, args.input, args.output)
    elif job == "bigram-counts-partitioned":
        text_jobs.run_bigram_counts_partitioned(spark, args.num_files, args.input, args.output)
    elif job == "two-hop-paths":
        graph_jobs.run_two_hop_paths(spark, args.num_files, args.input, args.output)
    elif job == "two-hop-distinct":
        graph_jobs.run_two_hop_distinct(spark, args.input, args.output, args.num_files)
    elif job == "follower-report":
        graph_jobs.run_follower_report(spark, args.input, args.output)
    elif job == "bytes-by-source":
        traffic_jobs.run_bytes_by_source(spark, args.input, args.output)
    elif job == "traffic-report":
        traffic_jobs.run_traffic_report(spark, args.input, args.output)
    elif job == "hourly-by-download":
        traffic_jobs.run_hourly_by_download_ordered(spark, args.input, args.output)
    elif job.startswith("stream-"):
        start, table = STREAMS[job]
        start(spark, args.source, args.state, available_now=args.available_now, schema=streaming_jobs.SOURCE_SCHEMAS[table]).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
