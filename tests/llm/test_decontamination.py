"""Benchmark passages against a search for every window at every place."""

import random

import pytest

from tabforge.llm import decontamination
from tabforge.llm.decontamination import contamination, without_contaminated
from tabforge.llm.text import words_of

random.seed(4)
WORDS = ["the", "of", "and", "in", "été", "x9", *["w%d" % i for i in range(300)]]


def passage(n):
    return " ".join(random.choices(WORDS, k=n))


ITEMS = [("10", passage(40)), ("9", passage(13)), ("2", passage(12)), ("3", "Only, THREE words"), ("4", ""), ("5", None), (None, passage(20)), ("11", "solo"), ("12", "the " * 14)]
ITEMS.append(("10b", ITEMS[0][1].upper() + " more"))
TEXTS = [
    passage(300), None, "", "...", ITEMS[0][1], passage(50) + " " + ITEMS[0][1][: len(ITEMS[0][1]) // 2] + "! " + passage(30), ITEMS[1][1].replace(" ", ", "),
    " ".join(ITEMS[1][1].split()[:12]), ITEMS[2][1] + " " + ITEMS[2][1], "only three words only three words", "only three", "solo " + passage(30), "the " * 40,
    passage(100) + " " + ITEMS[6][1], passage(20_000) + " solo", ITEMS[0][1],
]


def by_search(text):
    words = words_of(text or "")
    hit, found = set(), set()
    for item, passage_ in ITEMS:
        w = words_of(passage_ or "")
        for window in {tuple(w[i : i + 13]) for i in range(max(len(w) - 12, 1))} if w else []:
            for i in range(len(words) - len(window) + 1):
                if words[i] == window[0] and tuple(words[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found.add(item)
    return len(words), len(hit), sorted(found - {None}), bool(hit) and 20 * len(hit) >= len(words)


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(ITEMS, "item_id string, text string")


@pytest.mark.parametrize("block", [100_000, 9])
def test_hits_are_those_of_a_full_search(table, benchmark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "WINDOWS_PER_BLOCK", block)
    got = {r.doc_id: tuple(r)[1:] for r in contamination(table(TEXTS), benchmark).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS, 1):
        assert got[None if text is None else i] == by_search(text), i


def test_clean_rows_stay_as_they_are(table, benchmark):
    docs = table(TEXTS)
    kept = without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.node for r in kept.collect()) == [i for i, t in enumerate(TEXTS, 1) if not by_search(t)[3]]


def test_empty_tables(table, benchmark):
    docs = table(TEXTS)
    assert contamination(docs.limit(0), benchmark).count() == 0
    assert contamination(docs, benchmark.limit(0)).where("n_hit > 0 or contaminated").count() == 0


def test_no_python_on_the_main_path(table, benchmark):
    plan = contamination(table(TEXTS), benchmark)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
