"""The command-line entry runs file-to-file jobs against an existing session."""

import glob

import pytest

from sluice.__main__ import main


def read_lines(folder):
    out = []
    for path in sorted(glob.glob(f"{folder}/part-*")):
        with open(path, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_word_count_command(spark, tmp_path):
    src = tmp_path / "in.txt"
    src.write_text("a b a\n\tb  a\n\n", encoding="utf-8")
    out = tmp_path / "wc"
    assert main(["word-count", "2", str(src), str(out)]) == 0
    assert sorted(read_lines(out)) == ["a\t3", "b\t2"]
    space = tmp_path / "wc-space"
    main(["word-count", "--tokenizer", "space", "3", str(src), str(space)])
    assert sorted(read_lines(space)) == ["\tb\t1", "a\t3", "b\t1"]
    with pytest.raises(Exception):
        main(["word-count", "2", str(src), str(out)])


def test_two_hop_and_report_commands(spark, tmp_path):
    # Made-up follower records, two of them malformed.
    src = tmp_path / "edges.tsv"
    src.write_text("1\t2\n1\t3\n1\t5\n2\t1\n2\t4\n3\t4\n6\t6\n7\n\t8\n", encoding="utf-8")
    main(["two-hop-paths", "2", str(src), str(tmp_path / "paths")])
    assert sorted(read_lines(tmp_path / "paths")) == ["1\t4", "1\t4", "2\t3", "2\t5"]
    main(["follower-report", str(src), str(tmp_path / "report")])
    assert sorted(read_lines(tmp_path / "report" / "report=outliers")) == ["2\t2", "3\t1", "6\t1"]
    assert sorted(read_lines(tmp_path / "report" / "report=quarantine")) == ["\t8\t1", "7\t\t1"]


def test_bytes_by_source_command(spark, tmp_path):
    # Made-up capture lines.
    src = tmp_path / "capture.txt"
    src.write_text(
        "2024-01-01 00:00:01.000001 IP 10.0.0.1.5000 > 10.0.0.2.80: Flags [P.], length 100\n"
        "2024-01-01 00:00:02.000001 IP 10.0.0.1.5000 > 10.0.0.3.80: Flags [P.], length 50\n"
        "2024-01-01 00:00:05.000001 ARP, Request who-has 10.0.0.9 tell 10.0.0.1, length 28\n",
        encoding="utf-8",
    )
    main(["bytes-by-source", str(src), str(tmp_path / "bytes")])
    assert sorted(read_lines(tmp_path / "bytes")) == ["\t", "10.0.0.1.5000\t150"]


def test_stream_command_with_declared_schema(spark, small, tmp_path):
    from sluice.operators import graph as graph_ops
    from sluice.streaming import jobs

    landing = tmp_path / "landing"
    landing.mkdir()
    state = str(tmp_path / "state")
    # The landing folder is empty when the stream starts.
    assert main(["stream-follower-counts", "--available-now", str(landing), state]) == 0
    lines = spark.read.parquet(f"{small}/follow_lines.parquet")
    lines.coalesce(1).write.parquet(str(tmp_path / "staging"))
    (written,) = glob.glob(str(tmp_path / "staging" / "part-*.parquet"))
    (tmp_path / "staging" / written.rsplit("/", 1)[1]).rename(landing / "batch1.parquet")
    main(["stream-follower-counts", "--available-now", str(landing), state])
    expected = graph_ops.follower_counts(graph_ops.good_edges(graph_ops.parse_follow_lines(lines)))
    got = jobs.follower_counts_table(spark, state)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
