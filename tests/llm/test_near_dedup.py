"""Near-duplicates against all pairs compared one by one."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tabforge.llm import near_dedup
from tabforge.llm.near_dedup import near_duplicate_classes, without_near_duplicates

random.seed(9)
WORDS = ["".join(random.choices("abcdefgh", k=6)) for _ in range(3000)]


def text(n=200):
    return " ".join(random.choices(WORDS, k=n))


def edited(base, n):
    words = base.split()
    for i in random.sample(range(len(words)), n):
        words[i] = random.choice(WORDS)
    return " ".join(words)


def shingles(t):
    w = t.lower().split()
    return set(zip(*[w[k:] for k in range(5)], strict=False)) if len(w) >= 5 else {tuple(w)}


@pytest.fixture(scope="module")
def texts():
    base, twin = text(), text()
    # One group in which neighbours are alike and the ends are not: a chain of edits.
    chain = [text()]
    for _ in range(5):
        chain.append(edited(chain[-1], 2))
    return [
        *[text() for _ in range(30)], base, base, base.upper(), *[edited(base, 2) for _ in range(40)], twin, edited(twin, 60),
        *chain, None, "", None, "", "...", "...", "two words", "Two  words!", text(6), text(20_000),
    ]


def test_classes_are_the_linked_texts(table, texts):
    got = {r.doc_id: r for r in near_duplicate_classes(table(texts).drop("row")).collect() if r.doc_id}
    clean = {i: t.lower().rstrip("!") for i, t in enumerate(texts, 1) if t and t.strip(". ")}
    parent = {i: i for i in clean}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    sets = {i: shingles(t) for i, t in clean.items()}
    for a in clean:
        for b in clean:
            if a < b and len(sets[a] & sets[b]) >= 0.82 * len(sets[a] | sets[b]):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    for i in clean:
        assert got[i].class_id == root(i), texts[i - 1][:60]
        assert got[i].class_rows == sum(root(j) == root(i) for j in clean)
    for i, t in enumerate(texts, 1):
        if t is not None and i not in clean:
            # Texts of marks only are grouped with their exact copies, empty ones are not.
            assert (got[i].class_id, got[i].class_rows) == ((texts.index(t) + 1, texts.count(t)) if t else (i, 1))


def test_one_row_of_each_class_stays(spark, table, texts):
    docs = table(texts)
    kept = without_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    classes = near_duplicate_classes(docs)
    with_words = [r.class_id for r in classes.collect() if r.doc_id and texts[r.doc_id - 1].strip(". ")]
    ids = [r.doc_id for r in kept.collect() if r.text and r.text.strip(". ")]
    assert sorted(ids) == sorted(set(with_words))
    # Null and empty rows are never duplicates, copies of a text of marks are.
    assert kept.where("text is null or text = ''").count() == 8
    assert [r.doc_id for r in kept.where("text = '...'").collect()] == [texts.index("...") + 1]


def test_empty_table(table):
    docs = table(["x"]).limit(0)
    assert near_duplicate_classes(docs).count() == 0
    assert without_near_duplicates(docs).count() == 0


def test_bit_maps_never_differ_more_than_the_texts(texts):
    chosen = [t or "" for t in texts if t != "..."]
    elements, _, starts = near_dedup.shingle_counts(pa.array(chosen))
    weights = np.where(np.arange(near_dedup.FREQUENCY_SLOTS) % 3, 1.0, 1.25)
    maps = near_dedup.toggled_bits(elements, starts, weights).reshape(len(chosen), -1)
    sets = [set(elements[a:b].tolist()) for a, b in zip(starts, starts[1:], strict=False)]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            assert np.bitwise_count(maps[i] ^ maps[j]).sum() <= len(a ^ b)


def test_a_crowd_of_loose_copies_forms_few_pairs(table, monkeypatch):
    """Most of 400 edited copies are too far from each other for a link; the number of pairs compared stays low."""
    base = text()
    compared = []
    similar_pairs = near_dedup.similar_pairs

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return similar_pairs(pairs, *rest)

    monkeypatch.setattr(near_dedup, "similar_pairs", counted)
    crowd = [edited(base, (1, 4, 5, 6, 7)[i % 5]) for i in range(400)]
    classes = near_duplicate_classes(table(crowd)).collect()
    assert sum(compared) < 20 * len(crowd)
    assert max(r.class_rows for r in classes) >= 80
