"""Stages of the corpus pipeline on made-up rows with repeated and missing ids."""

from collections import Counter

import pytest

import corpus_pipeline as P

from .texts import prose

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, root string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [(i, 1, 0) for i in range(30)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(str(path / "labels.parquet"))
    return str(path)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i, 120), "xx", f"s{i % 3}", 0, "own") for i in range(30)]
    rows += [(3, prose(3, 120), "xx", "s0", 0, "repeated"), (3, "too short", "xx", "s0", 0, "repeated id")]
    rows += [(None, prose(5, 120), None, None, 0, "no id"), (None, prose(5, 120), None, None, 0, "no id"), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_each_row_gets_its_own_quality_verdict(spark, docs, folder):
    kept = P.keep_good(spark, docs, folder)
    assert kept.columns == docs.columns
    left = Counter((r.doc_id, r.text) for r in kept.collect())
    assert (3, "too short") not in left and (None, None) not in left
    assert left[3, prose(3, 120)] == 2
    # Equal texts share their verdict, with or without an id.
    texts = Counter(text for _, text in left.elements())
    given = Counter(r.text for r in docs.collect())
    assert all(given[text] == count for text, count in texts.items())


def test_one_row_of_each_class_stays(spark, docs, folder):
    kept = P.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert len(texts) == len(set(texts)) and set(texts) == {r.text for r in docs.collect()}


def test_stages_keep_columns_of_empty_tables(spark, docs, folder):
    empty = spark.createDataFrame([], SCHEMA)
    for _, stage in P.STAGES[:-1]:
        result = stage(spark, empty, folder)
        assert result.columns == docs.columns and result.count() == 0
    assert P.tokenize(spark, empty, folder).count() == 0
