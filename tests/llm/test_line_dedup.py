"""Line de-duplication against counts of every line."""

from collections import Counter

import numpy as np

from tabforge.llm import line_dedup
from tabforge.llm.line_dedup import drop_common_lines, holds, merge_filters

TEXTS = [
    *["Menu \nown line %d\n\n" % i for i in range(9)], "\t mENU\r\nx\nMENU\nlast", *["twice\ntwice\nÉcole %d" % i for i in range(9)],
    *["École\n"] * 5, *["école\n"] * 5, *["same text"] * 12, None, "", "\n\n", "long line " * 40_000,
]
BLANKS = " \t\n\x0b\x0c\r"


def by_count(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(BLANKS).translate(lower)
    n = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} if k)
    return ["\n".join(x for x in (t or "").split("\n") if n[key(x)] < 10) for t in texts]


def test_only_lines_of_ten_documents_go(table):
    docs = table(TEXTS)
    kept = drop_common_lines(docs)
    assert kept.columns == docs.columns
    got = {r.node: r.text for r in kept.collect()}
    assert [got[i] for i in range(1, len(TEXTS) + 1)] == by_count(TEXTS)


def test_full_filters_change_nothing(table, monkeypatch):
    monkeypatch.setattr(line_dedup, "LEAST_BITS", 8)
    monkeypatch.setattr(line_dedup, "MOST_BITS", 8)
    got = {r.node: r.text for r in drop_common_lines(table(TEXTS)).collect()}
    assert [got[i] for i in range(1, len(TEXTS) + 1)] == by_count(TEXTS)


def test_merged_filters_know_what_both_have_seen():
    a, b = np.zeros((2, 1024), np.uint8), np.zeros((2, 1024), np.uint8)
    hashes = np.random.default_rng(1).integers(0, 2**63, 300).astype(np.uint64)
    line_dedup.add(a[0], hashes[:200])
    line_dedup.add(b[0], hashes[100:])
    merged = merge_filters(a, b)
    assert holds(merged[0], hashes).all()
    assert holds(merged[1], hashes[100:200]).all()
    assert holds(merged[1], hashes[:100]).mean() < 0.3


def test_empty_table(table):
    assert drop_common_lines(table(["x"]).limit(0)).count() == 0
