"""Importance resampling on texts of two made-up kinds."""

import random

import pytest

from tabforge.llm.quality import kth_largest, resampled

random.seed(2)
GOOD, BAD = [f"good{i}" for i in range(60)], [f"junk{i}!!" for i in range(60)]


@pytest.fixture(scope="module")
def corpus():
    texts = [" ".join(random.choices(GOOD if i % 4 else BAD, k=random.randint(8, 80))) for i in range(400)]
    return [*texts, None, "", "word " * 30_000]


def test_rejects_what_labels_call_bad(spark, table, corpus):
    docs = table(corpus)
    labels = [(i, int((i - 1) % 4 > 0)) for i in range(1, 200)] + [(None, 1), (250, None), (5, None), (10**6, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    drawn = resampled(docs, labels).select("row.*", "selected", "draw")
    assert drawn.columns == [*docs.columns, "selected", "draw"]
    held_out = [(r.node % 4 != 1, r.selected) for r in drawn.collect() if 200 <= r.node <= 400]
    assert sum(a == b for a, b in held_out) / len(held_out) > 0.98
    again = resampled(docs.repartition(5), labels).select("row.*", "selected", "draw")
    assert {(r.node, round(r.draw, 6)) for r in again.collect()} == {(r.node, round(r.draw, 6)) for r in drawn.collect()}
    assert resampled(docs, labels, k=50).where("selected").count() == 50


def test_without_labels_everything_stays(spark, table, corpus):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert resampled(table(corpus), labels).where("selected").count() == len(corpus)
    assert resampled(table(corpus).limit(0), labels).count() == 0


def test_kth_largest_over_many_rows(spark):
    values = spark.range(100_000).selectExpr("pow(id % 40000, 3) as x")
    ordered = sorted(((i % 40_000) ** 3 for i in range(100_000)), reverse=True)
    for k in (1, 777, 50_000, 100_000):
        assert kth_largest(values, "x", k) == ordered[k - 1]
