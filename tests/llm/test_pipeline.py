"""The pipeline's stages on made-up documents with nulls, repeated rows and clashing columns."""

import os
from collections import Counter

import pytest

import corpus_pipeline as cp

STORIES = [
    "The old mill stood by the river, and every morning the miller opened its heavy door to let the light in. Children came to watch the wheel turn slowly.",
    "A letter arrived from the coast on Tuesday, written in blue ink by a sailor who had not been home for three long winters. His sister read it twice.",
    "In spring the market fills with honey, bread and cheese from the farms in the hills, while musicians play near the fountain until late at night.",
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, predicted string, fingerprint int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    good = [(i, f"{STORIES[i % 3]} Story number {i} ends here, as all of them do in the end.", "en", "made", 1, "s", "p", 1) for i in range(200)]
    bad = [(i, "zx#| %% $$ " * 30 + f"q{i}", "en", "made", 1, "s", "p", 1) for i in range(200, 260)]
    spark.createDataFrame(good + bad, SCHEMA).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i in range(260)] + [(None, 1, 0), (3, None, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base


def odd_documents(spark):
    rows = [(1, STORIES[0]), (1, STORIES[0]), (1, STORIES[1]), (None, STORIES[2]), (None, STORIES[2] + " "), (7, None), (8, ""), (9, STORIES[0])]
    return spark.createDataFrame([(i, t, None, None, None, "s", "p", 1) for i, t in rows], SCHEMA)


@pytest.mark.parametrize("stage", [s for _, s in cp.STAGES[:4]])
def test_stages_keep_columns_and_take_odd_or_no_rows(spark, folder, stage):
    docs = odd_documents(spark)
    assert stage(spark, docs, folder).schema.simpleString() == docs.schema.simpleString()
    assert stage(spark, docs, folder).count() <= docs.count()
    assert stage(spark, docs.where("false"), folder).count() == 0


def test_different_texts_with_one_id_stay(spark, folder):
    kept = cp.drop_near_duplicates(spark, odd_documents(spark), folder).select("doc_id", "text").collect()
    assert Counter((r.doc_id, (r.text or "").strip()) for r in kept) == Counter([(1, STORIES[0]), (1, STORIES[1]), (None, STORIES[2]), (7, "")])


def test_quality_stages_drop_the_bad_and_keep_the_good(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for stage in (cp.drop_rule_failures, cp.drop_low_quality):
        kept = {r.doc_id for r in stage(spark, docs, folder).collect()}
        assert len(kept & set(range(200))) >= 196 and not kept & set(range(200, 260))


def test_whole_pipeline(spark, folder):
    packed = cp.run(spark, folder)
    assert {"doc_id", "piece", "sequence_id", "offset"} <= set(packed.columns) and packed.count() > 0
    assert os.environ["TOKENIZER_DIR"]
