"""Each query with a SQL statement of its result gives the same rows as DuckDB, on the sample and odd tables."""

import pytest

import oracle
from sluice.plans import cohesion_jobs, graph_jobs, text_jobs, timeline_jobs, traffic_jobs
from sluice.streaming import jobs as streaming_jobs

MODULES = [text_jobs, graph_jobs, cohesion_jobs, traffic_jobs, timeline_jobs, streaming_jobs]


def cases():
    out = []
    for mod in MODULES:
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                fn = getattr(mod, name, None)
                if callable(fn):
                    out.append(pytest.param(mod, name, id=name))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod,name", cases())
def test_query_matches_sql(spark, scale, mod, name):
    base = oracle.data_dir(scale)
    con = oracle.duck(base)
    sql = getattr(mod, name.upper() + "_SQL")
    df = getattr(mod, name)(spark, base)
    got, expected = oracle.spark_rows(df), oracle.duck_rows(con, sql)
    assert df.columns == oracle.duck_columns(con, sql)
    assert oracle.rows_close(got, expected), oracle.diff(got, expected)
