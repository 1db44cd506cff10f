"""Corpus queries over small tables, column by column, against plain Python."""

import hashlib
import random
import re
from collections import Counter

import pytest

from tabforge.llm import queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACE = " \t\n\x0b\x0c\r"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of tables, its documents and its benchmark items."""
    random.seed(12)
    words = ["".join(random.choices("abcdeé", k=4)) for _ in range(300)]
    some = lambda n: " ".join(random.choices(words, k=n))
    items = {f"i{i}": some(n) for i, n in enumerate([30, 13, 40, 5, 1, 20])} | {"none": None, "marks": "..."}
    docs = []
    for i in range(60):
        lines = [some(random.randint(0, 30)) for _ in range(random.randint(1, 6))]
        if i % 3 == 0:
            lines.insert(random.randrange(len(lines) + 1), "\tShared LINE " if i % 2 else "shared line")
        if i % 5 == 0:
            lines.append(" ".join(re.sub("[a-e]", lambda m: m[0].upper(), items[f"i{i % 3}"]).split()[2:19]) + "!")
        docs.append((i, "\n".join(lines), random.choice(["a", "b", "c", None])))
    docs += [(100, None, "a"), (101, "", None), (102, "\n\n", "b"), (103, "word " * 5000, "c")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs, items


def test_common_lines(spark, corpus):
    folder, docs, _ = corpus
    key = lambda line: lower(line.strip(SPACE))
    split = {i: (text or "").split("\n") for i, text, _ in docs}
    holders = Counter(k for lines in split.values() for k in {key(line) for line in lines})
    want = []
    for i, lines in split.items():
        kept = [line for line in lines if not key(line) or holders[key(line)] < 10]
        want.append((i, len(lines), len(lines) - len(kept), digest("\n".join(kept))))
    assert any(dropped for _, _, dropped, _ in want)
    assert sorted(map(tuple, queries.common_lines(spark, folder).collect())) == want


def test_benchmark_overlap(spark, corpus):
    folder, docs, items = corpus
    windows = {}
    for item, text in items.items():
        found = WORD.findall(lower(text or ""))
        for k in range(max(1, len(found) - 12) if found else 0):
            windows.setdefault(tuple(found[k : k + 13]), set()).add(item)
    want = []
    for i, text, _ in docs:
        words, hit, held = WORD.findall(lower(text or "")), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if found := windows.get(tuple(words[k : k + size])):
                    held |= found
                    hit.update(range(k, k + size))
        want.append((i, len(words), len(hit), len(held), digest(",".join(sorted(held))), bool(hit) and 20 * len(hit) >= len(words)))
    assert any(r[-1] for r in want)
    assert sorted(map(tuple, queries.benchmark_overlap(spark, folder).collect())) == want


def test_source_mix(spark, corpus):
    folder, docs, _ = corpus
    rows = {r.doc_id: r for r in queries.source_mix(spark, folder).collect()}
    size = {i: len((text or "").encode().split()) for i, text, _ in docs}
    whole = Counter()
    for i, _, source in docs:
        whole[source] += size[i]
    # Weights 1, 2, 3 and again 1 by name; what exceeds three times a source is shared out again.
    weights, left, target = {"a": 1, "b": 2, "c": 3, None: 1}, sum(size.values()), {}
    while True:
        open_ = {s: w for s, w in weights.items() if s not in target}
        full = [s for s in open_ if left * open_[s] / sum(open_.values()) > 3 * whole[s]]
        if not full:
            target |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
            break
        target |= {s: 3 * whole[s] for s in full}
        left -= sum(3 * whole[s] for s in full)
    taken = Counter()
    for i, _, source in docs:
        assert (rows[i].size, rows[i].source_size, rows[i].target) == (size[i], whole[source], pytest.approx(target[source]))
        assert rows[i].taken <= 3 * size[i]
        taken[source] += rows[i].taken
    assert all(abs(taken[s] - target[s]) <= max(size[i] for i, _, source in docs if source == s) for s in target)
