"""Source mixing against targets worked out step by step."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tabforge.llm.mixing import mix_sources, mixed_copies


def targets(sizes):
    """Share by weight again and again until no source is above three times its size."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(names)}
    full, left = {}, float(sum(sizes.values()))
    while True:
        open_ = [s for s in names if s not in full]
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = [s for s in open_ if share[s] > 3 * sizes[s]]
        if not above:
            return full | share
        for s in above:
            full[s] = 3.0 * sizes[s]
            left -= full[s]


@pytest.fixture
def docs(spark):
    rows = [(i, " ".join(["w"] * (i % 90)), s, "kept") for s, n in [("b", 900), ("a", 60), ("Z", 300), (None, 40), ("é", 5), ("none", 1)] for i in range(n)]
    rows += [(None, None, "a", "kept"), (7, "x y z  \n", "a", "kept"), (7, "x y z  \n", "a", "kept")]
    return spark.createDataFrame(rows, "doc_id int, text string, source string, size string")


def test_taken_words_meet_the_targets(docs):
    source = F.col("row.source").alias("source")
    rows = mixed_copies(docs).select(source, "row.text", "size", "source_size", "target", "copies").collect()
    assert len(rows) == docs.count()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert 0 <= r.copies <= 3
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
    want = targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 90


def test_reruns_agree_whatever_the_partitions(docs):
    pick = lambda df: sorted(map(tuple, mixed_copies(df).select("doc_id", "row.source", "size", "copies").collect()), key=str)
    assert pick(docs.repartition(7)) == pick(docs.coalesce(1))


def test_mix_repeats_whole_rows(docs):
    mix = mix_sources(docs)
    assert mix.columns == docs.columns
    assert mix.count() == mixed_copies(docs).agg(F.sum("copies")).first()[0]


def test_tables_without_words(docs):
    assert mixed_copies(docs.limit(0)).count() == 0
    assert [r.copies for r in mixed_copies(docs.where("text is null")).collect()] == [0]
