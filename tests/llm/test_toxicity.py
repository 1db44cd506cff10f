"""Toxicity: chain marginals against all paths, and accuracy on held-out texts."""

import itertools
import random

import numpy as np
import pytest

from tabforge.llm.toxicity import marginals, plain_odds, toxicity, train_toxicity

# Made-up stand-ins for offensive words.
OFFENCES = ["vilename", "vilething", "badword", "slurry"]


def test_marginals_equal_the_sum_over_all_paths():
    energy, starts, moves = np.random.default_rng(0).normal(size=11) * 2, np.array([0, 4, 4, 5, 11]), np.array([-1.0, 0.4, 0.9])
    got, expected = marginals(energy, starts, moves)
    want, counts = [], np.zeros(3)
    for a, b in itertools.pairwise(starts):
        total, ones = 0.0, np.zeros(b - a)
        moved = np.zeros(3)
        for path in itertools.product((0, 1), repeat=int(b - a)):
            kinds = [{(0, 1): 0, (1, 0): 1, (1, 1): 2}.get(x) for x in itertools.pairwise((0, *path))]
            kinds = [k for k in kinds if k is not None]
            weight = np.exp(np.dot(path, energy[a:b]) + moves[kinds].sum())
            total += weight
            ones += weight * np.array(path)
            np.add.at(moved, kinds, weight)
        want.extend(ones / total)
        counts += moved / total if b > a else 0
    assert got == pytest.approx(want)
    assert expected == pytest.approx(counts)


def test_lines_without_features_get_the_same_marginals():
    moves, n = np.array([-1.0, 0.4, 0.9]), 300
    ahead, behind = plain_odds(-2.0, moves, n)
    want, _ = marginals(np.full(n, -2.0), np.array([0, n]), moves)
    assert 1 / (1 + np.exp(-(ahead + behind[::-1]))) == pytest.approx(want)


def test_finds_toxic_documents_and_their_words(spark, table):
    random.seed(3)
    plain = ["p" + "".join(random.choices("aeioulmnr", k=5)) for _ in range(400)]

    def text(toxic):
        words = random.choices(plain, k=random.randint(5, 60))
        for _ in range(3 if toxic else 0):
            words.insert(random.randrange(len(words) + 1), random.choice(OFFENCES).upper() + ",")
        return " ".join(words).replace(" pa", "\npa")

    truth = [i % 5 == 0 for i in range(600)]
    docs = table([*map(text, truth), None, "", "word " * 20_000])
    labels = spark.createDataFrame([(i + 1, int(truth[i])) for i in range(400)] + [(None, 1), (500, None)], "doc_id long, toxic int")
    model = train_toxicity(docs, labels)
    got = toxicity(docs, model).join(docs.select("doc_id", "text"), "doc_id").collect()
    held_out = [r for r in got if 400 < r.doc_id <= 600]
    assert np.mean([(r.score >= 0.5) == truth[r.doc_id - 1] for r in held_out]) > 0.98
    for r in held_out:
        if truth[r.doc_id - 1]:
            found = {w.strip(",").lower() for s in r.spans for w in r.text[s.start : s.end].split()}
            assert found and found <= set(OFFENCES)
    assert all(r.score < 0.5 for r in got if r.doc_id > 600)
    assert toxicity(docs.limit(0), model).count() == 0


def test_words_of_one_copied_text_are_no_offence(spark, table):
    random.seed(8)
    plain = ["p" + "".join(random.choices("aeioulmnr", k=5)) for _ in range(400)]
    rare = ["q" + "".join(random.choices("aeioulmnr", k=5)) for _ in range(40)]
    copied = " ".join(rare) + " badword"
    texts = [" ".join(random.choices(plain, k=40) + ["badword"] * (i % 4 == 0)) for i in range(200)] + [copied, copied + " " + plain[0]] * 5
    labels = spark.createDataFrame([(i + 1, int(i % 4 == 0 or i >= 200)) for i in range(len(texts))], "doc_id long, toxic int")
    model = train_toxicity(table(texts), labels)
    assert "badword" in model.features and not any(f.startswith("q") for f in model.features)


def test_nothing_is_toxic_without_labels(spark, table):
    docs = table(["a b", None])
    model = train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.score < 0.5 for r in toxicity(docs, model).collect()] == [True, True]
