"""Order MinHash samples against a plain computation, and likeness against known edits."""

import random

import numpy as np

from tabforge.llm import order_minhash as om

random.seed(4)


def plain_samples(text):
    """The same samples, one k-mer at a time, from the hashes of the numbered k-mers."""
    kmers, _ = om.numbered_kmers([text])
    factors = (om._mixed(np.arange(1, om.SAMPLES + 1, dtype=np.uint64) * om._MIX) | np.uint64(1)).tolist()
    for factor in factors:
        order = sorted(range(len(kmers)), key=lambda i: ((int(kmers[i]) >> 32) * (factor % 2**32) % 2**32, i))
        yield tuple(int(kmers[i]) for i in sorted(order[: om.TUPLE]))


def test_samples_are_the_first_kmers_in_text_order():
    texts = ["abcd" * 30, "x", "", "".join(random.choices("abc ", k=400)), "kürzer", "".join(random.choices("ab", k=3000))]
    texts += [texts[3], "y" * 8, "z" * 9]
    got = om.order_samples(*om.numbered_kmers(texts))
    assert (got[3] == got[6]).all() and not got[2].any()
    marks = {}
    for text, row in zip(texts, got, strict=True):
        if text:
            for picked, mark in zip(plain_samples(text), row.tolist(), strict=True):
                assert marks.setdefault(picked, mark) == mark


def test_kmers_are_numbered():
    kmers, starts = om.numbered_kmers(["a" * 20, "a" * 20, "abc", "abc\0"])
    n = 20 - om.KMER + 1
    assert starts.tolist() == [0, n, 2 * n, 2 * n + 1, 2 * n + 2]
    assert len(set(kmers[:n].tolist())) == n and (kmers[:n] == kmers[n : 2 * n]).all()


def test_likeness_falls_with_edits_and_sees_order(spark):
    words = [" ".join(random.choices(["".join(random.choices("abcdefgh", k=5)) for _ in range(500)], k=300)) for _ in range(30)]
    edit = lambda t, n: "".join(random.choice("abcdefgh") if i in picked else c for picked in [set(random.sample(range(len(t)), n))] for i, c in enumerate(t))
    turned = lambda t: " ".join(reversed([t[i : i + 150] for i in range(0, len(t), 150)]))
    rows = [(t, edit(t, 10), edit(t, 60), turned(t), random.choice(words[:i] + words[i + 1 :])) for i, t in enumerate(words)]
    names = ["text", "few", "many", "turned", "other"]
    docs = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    prints = om.fingerprints(docs, names, [])
    near = prints.selectExpr("*").select(*[om.likeness("text_fingerprint", f"{n}_fingerprint").alias(n) for n in names])
    mean = near.groupBy().avg().first()
    assert mean["avg(text)"] == 1.0
    assert mean["avg(few)"] > mean["avg(many)"] > mean["avg(other)"] + 0.1
    # The same passages in reverse order have nearly the same k-mers, but fewer ordered samples.
    assert mean["avg(other)"] < mean["avg(turned)"] < 0.8


def test_odd_rows(spark, table):
    docs = table([None, "", "a", "long " * 50_000, "long " * 50_000]).withColumn("text_fingerprint", om.F.lit("clash"))
    got = [r.text_fingerprint for r in om.fingerprints(docs.union(docs)).orderBy("doc_id").collect()]
    assert len(got) == 10 and all(len(p) == om.SAMPLES * om.DIGITS for p in got)
    assert len(set(got)) == 3
    assert om.fingerprints(docs.limit(0)).count() == 0
