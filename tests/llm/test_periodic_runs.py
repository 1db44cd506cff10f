"""Runs of words against a search over all stretches and periods."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tabforge.llm.periodic_runs import find_runs, periodic_runs


def all_runs(words, min_exponent=4, min_words=6):
    """Every stretch is extended for every period; the smallest period of a stretch counts."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(min_words, min_exponent * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def collapse(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=40), min_size=1, max_size=4), st.integers(2, 5))
def test_runs_of_several_texts(texts, exponent):
    codes = np.array([i * 3 + c for i, text in enumerate(texts) for c in text], np.int64)
    want, before = [], 0
    for text in texts:
        want += [(before + s, n, p) for s, n, p in all_runs(text, exponent, 3)]
        before += len(text)
    assert [tuple(r) for r in find_runs(codes, exponent, 3).tolist()] == want


def test_texts_of_a_table(table):
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(["a", "b"], size=n)) for n in (5, 30, 300)]
    texts += ["x y z " * 2000, " la\tla la\n\nla la  la ", "           ", None, "", "one", "one", "é " * 9 + "e"]
    docs = table(texts)
    got = periodic_runs(docs.union(docs)).collect()
    assert len(got) == 2 * len(texts)
    rows = {r.doc_id: r for r in got if r.doc_id}
    assert all(rows[r.doc_id] == r for r in got if r.doc_id)
    for i, text in enumerate(texts, 1):
        if text is None:
            continue
        words = [w.decode() for w in text.encode().split()]
        runs = all_runs(words) if len(words) < 1000 else [(0, 6000, 3)]
        assert [tuple(r) for r in rows[i].runs] == runs
        assert (rows[i].n_words, rows[i].collapsed) == (len(words), collapse(words, runs))
    missing = [r for r in got if r.doc_id is None]
    assert {(r.n_words, len(r.runs), r.collapsed) for r in missing} == {(0, 0, "")}


def test_empty_table(table):
    assert periodic_runs(table(["x"]).limit(0)).count() == 0
