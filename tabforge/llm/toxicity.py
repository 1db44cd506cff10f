"""Toxic spans by a linear-chain conditional random field.

Labels mark whole documents, so words are labelled first: a word feature (the
word, or its beginning) that many toxic documents hold and others do not is an
offence, and in toxic documents the words with such a feature are toxic.  Copies
and near copies count once, so what a single copied text says is no offence.  On these
labelled words a chain over the words of each line is trained.  Its
forward-backward marginals give the probability that a word is toxic; together
they decide the document's score, and runs of likely words are its spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.near_dedup import shingle_counts
from tabforge.llm.text import WORD_PATTERN, bounded_batches, encode_texts, steps, texts_of, words_of
from tabforge.session import join_lookup, materialize

# Bounds of the training sample: labelled documents of each class, taken by hash,
# lines for the chain, and features.
DOCUMENTS_PER_CLASS = 4_000
TRAINING_LINES = 10_000
# Longer lines are trained on in pieces of so many words; scoring takes them whole.
TRAINING_WORDS = 60
MOST_FEATURES = 20_000
# Share of the sample, by hash, that only the document curve is fitted on.
CURVE_SHARE = 0.25
PREFIXES = (4, 5, 6)
# An offence is at least so many times likelier in toxic documents.
LEAST_RATIO = 20.0
# Texts that must hold it: so many, and this share of all toxic ones.
LEAST_TEXTS, LEAST_SHARE = 3, 0.01
STEPS, RATE, SHRINK = 150, 0.3, 0.01
# Spreads shingle hashes over all 64 bits.
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class ToxicityModel:
    """Weights of word features, the weight of any word, transitions (from 0 to 1, 1 to 0, 1 to 1), and the document curve."""

    features: dict[str, float]
    any_word: float
    moves: np.ndarray
    curve: tuple[float, float] = (0.0, 1.0)


def features_of(word: str) -> list[str]:
    """The word itself and its beginnings, marked by ``~``."""
    return [word, *[word[:n] + "~" for n in PREFIXES if len(word) > n]]


def marginals(energy: np.ndarray, starts: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains of two states, all chains at once.

    ``energy`` is how much the features of each word favour state 1, ``starts``
    where each chain starts.  Returns each word's probability of state 1 and the
    expected number of moves of each kind.  A chain is preceded by state 0.
    """
    up, down, stay = moves
    n = np.diff(starts)
    order = np.argsort(-n, kind="stable")
    first, n = starts[:-1][order], n[order]
    longest = int(n[0]) if len(n) else 0
    active = np.searchsorted(-n, -np.arange(1, longest + 1), side="right")
    ahead, behind = np.empty(len(energy)), np.zeros(len(energy))
    for t in range(longest):
        at = first[: active[t]] + t
        ahead[at] = energy[at] + (up if t == 0 else np.logaddexp(up, ahead[at - 1] + stay) - np.logaddexp(0, ahead[at - 1] + down))
    expected = np.zeros(3)
    for t in range(longest - 2, -1, -1):
        at = first[: active[t + 1]] + t
        onward = energy[at + 1] + behind[at + 1]
        behind[at] = np.logaddexp(down, stay + onward) - np.logaddexp(0, up + onward)
        logs = np.stack([np.zeros(len(at)), up + onward, ahead[at] + down, ahead[at] + stay + onward])
        shares = np.exp(logs - logs.max(0))
        expected += (shares / shares.sum(0))[1:].sum(1)
    p = 1 / (1 + np.exp(-np.clip(ahead + behind, -500, 500)))
    if longest:
        expected[0] += p[first[: active[0]]].sum()
    return p, expected


def fit_chain(lines: list[list[str]], toxic: list[list[bool]], offences: list[str]) -> ToxicityModel:
    """Maximum likelihood by gradient steps of adapted size."""
    index = {f: i for i, f in enumerate(offences)}
    y = np.concatenate([np.array(t, float) for t in toxic])
    starts = np.concatenate(([0], np.cumsum([len(a) for a in lines])))
    hits = [(i, index[f]) for i, w in enumerate(w for a in lines for w in a) for f in features_of(w) if f in index]
    place, feature = np.array(hits, np.int64).reshape(-1, 2).T
    before = np.concatenate(([0.0], y[:-1]))
    before[starts[:-1]] = 0
    seen = np.array([((1 - before) * y).sum(), 0.0, (before * y).sum()])
    seen[1] = (before * (1 - y)).sum()
    weights, squares = np.zeros(len(offences) + 4), np.full(len(offences) + 4, 1e-8)
    for _ in range(STEPS):
        energy = weights[-4] + np.bincount(place, weights[feature], minlength=len(y))
        p, expected = marginals(energy, starts, weights[-3:])
        slope = np.concatenate((np.bincount(feature, (y - p)[place], minlength=len(offences)), [(y - p).sum()], seen - expected))
        slope -= SHRINK * weights
        squares += slope**2
        weights += RATE * slope / np.sqrt(squares)
    return ToxicityModel(dict(zip(offences, weights.tolist(), strict=False)), float(weights[-4]), weights[-3:])


def plain_odds(energy: float, moves: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Forward log odds after 1 to ``n`` words, and backward ones before 0 to ``n - 1`` words, that all have one energy."""
    up, down, stay = moves
    ahead, behind = np.empty(n), np.zeros(n)
    for t in range(n):
        ahead[t] = energy + (up if t == 0 else np.logaddexp(up, ahead[t - 1] + stay) - np.logaddexp(0, ahead[t - 1] + down))
        if t:
            onward = energy + behind[t - 1]
            behind[t] = np.logaddexp(down, stay + onward) - np.logaddexp(0, up + onward)
        if t > 1 and ahead[t] == ahead[t - 1] and behind[t] == behind[t - 1]:
            ahead[t:], behind[t:] = ahead[t], behind[t]
            break
    return ahead, behind


def word_marginals(texts: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability of being toxic, and where each text starts."""
    lines = pc.split_pattern(texts, "\n")

    get, plain = model.features.get, model.any_word
    # All features of a word begin as it does.
    beginnings = {f.rstrip("~")[: min(PREFIXES)] for f in model.features}

    def score(word: str) -> float:
        return plain + sum(get(f, 0.0) for f in features_of(word)) if word[: min(PREFIXES)] in beginnings else plain

    def energies(pieces: list[str]) -> list[bytes]:
        return [np.array([score(w) for w in words_of(p)], np.float64).tobytes() for p in pieces]

    energy, starts = encode_texts(lines.values, energies, np.float64)
    n = np.diff(starts)
    marked = np.diff(np.concatenate(([0], np.cumsum(energy != plain)))[starts]) > 0
    # Lines without a feature differ in length only, so their odds are looked up.
    ahead, behind = plain_odds(plain, model.moves, int(n.max(initial=0)))
    place = np.arange(len(energy)) - np.repeat(starts[:-1], n)
    p = 1 / (1 + np.exp(-(ahead[place] + behind[np.repeat(n, n) - 1 - place])))
    in_marked = np.repeat(marked, n)
    p[in_marked], _ = marginals(energy[in_marked], np.concatenate(([0], np.cumsum(n[marked]))), model.moves)
    return p, starts[lines.offsets.to_numpy()]


def toxic_weight(p: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Log of the summed squares of each text's marginals.

    Likely words count almost fully and the faint doubt about every other word
    hardly at all, so a long clean text stays clean.
    """
    return np.log(np.diff(np.concatenate(([0.0], np.cumsum(p * p)))[starts]) + 0.01)


def _one_of_each(sample: DataFrame) -> DataFrame:
    """The sample with one text of each group of copies, near copies mostly included.

    Texts that share the least hash of their five-word shingles are taken for copies.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            shingles, _, starts = shingle_counts(texts_of(batch))
            full = np.flatnonzero(np.diff(starts))
            least = np.zeros(batch.num_rows, np.uint64)
            if len(full):
                least[full] = np.minimum.reduceat(shingles * HASH_FACTOR, starts[full])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least.view(np.int64))], ["text", "toxic", "order", "least"])

    marked = sample.transform(bounded_batches).mapInArrow(run, "text string, toxic long, order long, least long")
    first = marked.groupBy("toxic", "least").agg(F.min(F.struct("order", "text")).alias("one"))
    return materialize(first.select("one.text", "toxic", "one.order"))


def _offences(sample: DataFrame) -> list[str]:
    """Word features that mark toxic documents of the sample."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            frame = pd.DataFrame({"toxic": batch.column(1).to_pylist(), "text": texts_of(batch).to_pylist()})
            features = [sorted({f for w in set(words_of(t)) for f in features_of(w)}) for t in frame.text]
            counts = frame.assign(feature=features)[["toxic", "feature"]].explode("feature").dropna().groupby(["feature", "toxic"], as_index=False).size()
            yield pa.RecordBatch.from_pydict({"feature": counts.feature.to_numpy(object), "toxic": counts.toxic.to_numpy(np.int64), "n": counts["size"].to_numpy()})

    n = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    counts = sample.select("text", "toxic").transform(bounded_batches).mapInArrow(run, "feature string, toxic long, n long").groupBy("feature").agg(
        *[F.sum(F.when(F.col("toxic") == v, F.col("n")).otherwise(0)).alias(f"n{v}") for v in (0, 1)]
    )
    ratio = (F.col("n1") / max(n.get(1, 0), 1)) / ((F.col("n0") + 0.5) / max(n.get(0, 0), 1))
    return [r.feature for r in counts.where((F.col("n1") >= max(LEAST_TEXTS, LEAST_SHARE * n.get(1, 0))) & (ratio >= min(LEAST_RATIO, 2.0 * n.get(0, 0) / max(n.get(1, 0), 1)))).orderBy(F.desc("n1"), "feature").limit(MOST_FEATURES).collect()]


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression of ``y`` on ``x`` by Newton steps."""
    a = np.stack([np.ones(len(x)), x], 1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ w))
        w += np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 0.01 * np.eye(2), a.T @ (y - p) - 0.01 * w)
    return float(w[0]), float(w[1])


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn from documents with a label (``labels``: ``doc_id, toxic``); ids with differing labels and nulls are left out.

    At most ``DOCUMENTS_PER_CLASS`` documents of each class are used, picked by a
    hash of their ids.  Without labels of both kinds nothing is toxic.  The curve
    from marginals to scores is fitted on texts that the features were not chosen from.
    """
    clean = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
    clean = clean.where("toxic = most and toxic in (0, 1)").select("doc_id", "toxic", F.xxhash64("doc_id").alias("order"))
    picked = [clean.where(F.col("toxic") == v).orderBy("order", "doc_id").limit(DOCUMENTS_PER_CLASS) for v in (0, 1)]
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sample = materialize(join_lookup(rows, picked[0].union(picked[1]), ["doc_id"], "inner").select("text", F.col("toxic").cast("long").alias("toxic"), "order"))
    sample = _one_of_each(sample)
    for_curve = F.pmod(F.xxhash64(F.lit("curve"), "order"), F.lit(1000)) < 1000 * CURVE_SHARE
    learned, judged = sample.where(~for_curve), sample.where(for_curve)
    offences = _offences(learned)
    if not offences:
        return ToxicityModel({}, -10.0, np.zeros(3), (-3.0, 0.0))

    # Pieces of lines, so that no long line reaches the driver.
    pieces = F.regexp_extract_all("text", F.lit(rf"(?:[^\s]{{1,100}}[^\S\n]*){{1,{TRAINING_WORDS}}}"), F.lit(0))
    lines = learned.select("toxic", "order", F.explode(pieces).alias("line"))
    per_class = [lines.where(F.col("toxic") == v).orderBy(F.xxhash64("order", "line")).limit(TRAINING_LINES // 2) for v in (0, 1)]
    chosen = per_class[0].union(per_class[1]).collect()
    known = set(offences)
    words = [words_of(r.line or "") for r in chosen]
    marks = [[r.toxic == 1 and not known.isdisjoint(features_of(w)) for w in line] for r, line in zip(chosen, words, strict=True)]
    cut = lambda rows: [row[i : i + TRAINING_WORDS] for row in rows for i in range(0, len(row), TRAINING_WORDS)]
    model = fit_chain(cut(words), cut(marks), offences)

    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            yield pa.RecordBatch.from_pydict({"x": toxic_weight(*word_marginals(texts_of(batch), shared.value)), "y": batch.column(1).cast(pa.float64())})

    points = judged.select("text", "toxic").transform(bounded_batches).mapInArrow(run, "x double, y double").toPandas()
    model.curve = _curve(points.x.to_numpy(), points.y.to_numpy())
    return model


_WORD = re.compile(WORD_PATTERN)


def _spans(text: str, p: np.ndarray) -> list[dict[str, int]]:
    """Character ranges of runs of words that are toxic more likely than not."""
    places = [m.span() for m in _WORD.finditer(text.translate({i: i + 32 for i in range(65, 91)}))]
    out: list[dict[str, int]] = []
    last = -2
    for i in np.flatnonzero(p >= 0.5).tolist():
        if i == last + 1:
            out[-1]["end"] = places[i][1]
        else:
            out.append({"start": places[i][0], "end": places[i][1]})
        last = i
    return out


def toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score, spans)`` for each row of ``docs``; only the text decides.

    ``score`` is the probability that the document is toxic, ``spans`` the
    character ranges ``(start, end)`` of offending words.  Null and empty texts get the score of
    a text without toxic words.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            texts = texts_of(batch)
            p, starts = word_marginals(texts, shared.value)
            a, b = shared.value.curve
            score = 1 / (1 + np.exp(-(a + b * toxic_weight(p, starts))))
            likely = np.diff(np.concatenate(([0], np.cumsum(p >= 0.5)))[starts])
            spans = [_spans(texts[i].as_py(), p[starts[i] : starts[i + 1]]) if likely[i] else [] for i in range(len(texts))]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column(0), "score": score, "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))}
            )

    return rows.transform(bounded_batches).mapInArrow(run, f"doc_id {id_type}, score double, spans array<struct<start:int,end:int>>")
