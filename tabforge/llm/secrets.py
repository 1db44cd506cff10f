"""Secret scan: candidates by shape, false positives removed by a random forest.

Every long run of key-like characters is a candidate, and so is a value of any
length that is assigned to the name of a credential.  The forest judges it by
its length, by how usual its character transitions are, by how much of it
frequent words cover, by the path it stands in and by its neighbouring words.
It learns from labelled findings.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.merging import merged_arrays
from tabforge.llm.text import bounded_batches, encode_texts, hash_words, steps, texts_of
from tabforge.session import materialize

# A whole run of key characters is a candidate from 16 characters on with a digit, from 24 on without one.
KEY_RUN = re.compile(r"[A-Za-z0-9+/_.-]{16,}")
LEAST_WITHOUT_DIGIT = 24
# The end of a name that holds a credential, in lower case.
CREDENTIAL_NAME = (
    r"(?:token|passw(?:or)?d|passphrase|pwd|secret|credential|bearer"
    r"|(?:api|access|account|auth|encryption|private|secret|signing)[ _-]?key)s?$"
)
# The sign of an assignment, and a value: up to the closing quote, or else up to a blank or separator.
ASSIGNMENT = re.compile(r"(?<![=:])[=:]{1,3}>?[ \t]*")
VALUE = re.compile(r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"'`,;&)}\]>]+))""")
# Characters before an assignment in which the name is looked for.
NAME_REACH = 64
WORD_SLOTS = 1 << 18
# A word is frequent when it makes up at least this share of all words.
FREQUENT = 2e-5
# Labelled findings that the forest learns from at most, taken by hash.
TRAINING_FINDINGS = 50_000
NEIGHBOUR_SLOTS = 64
TREES, DEPTH, SEED = 40, 8, 11

_NAME = re.compile(CREDENTIAL_NAME)
_CHARS = "abcdefghijklmnopqrstuvwxyz0123456789"
_CODE = np.full(256, len(_CHARS))
for _i, _c in enumerate(_CHARS):
    _CODE[ord(_c)] = _CODE[ord(_c.upper())] = _i
_KINDS = len(_CHARS) + 1


def _slot(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word) % WORD_SLOTS


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of each candidate in ``text``, in order."""
    has_digit = re.compile("[0-9]").search
    found = {m.span() for m in KEY_RUN.finditer(text) if m.end() - m.start() >= LEAST_WITHOUT_DIGIT or has_digit(text, *m.span())}
    at = 0
    while sign := ASSIGNMENT.search(text, at):
        at = sign.end()
        name = text[max(0, sign.start() - NAME_REACH) : sign.start()].rstrip(" \t\"'").lower()
        if _NAME.search(name) and (value := VALUE.match(text, at)):
            found.add(value.span(value.lastindex))
            at = value.end()
    return sorted(found)


def language_statistics(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Counts over all texts, in one array of fixed size: hashed words, then character transitions."""

    def build(batches):
        words, moves = np.zeros(WORD_SLOTS, np.int64), np.zeros(_KINDS**2, np.int64)
        for batch in steps(batches):
            texts = texts_of(batch)
            hashes, _ = encode_texts(texts, hash_words, np.uint64)
            words += np.bincount((hashes % np.uint64(WORD_SLOTS)).astype(np.int64), minlength=WORD_SLOTS)
            codes = _CODE[np.frombuffer("\n".join(texts.to_pylist()).encode(), np.uint8)]
            moves += np.bincount(codes[:-1] * _KINDS + codes[1:], minlength=_KINDS**2)
        return np.concatenate((words, moves))

    return merged_arrays(docs.select(F.col(text_col).alias("text")), build, np.add)


class _Judge:
    """Features of a candidate from the language statistics."""

    def __init__(self, statistics: np.ndarray) -> None:
        words, moves = statistics[:WORD_SLOTS], statistics[WORD_SLOTS:].reshape(_KINDS, _KINDS) + 1.0
        self.frequent = words >= max(2.0, FREQUENT * words.sum())
        self.moves = np.log(moves / moves.sum(1, keepdims=True))

    def coverage(self, value: str) -> float:
        low, covered, i = value.lower(), 0, 0
        while i < len(low):
            n = next((n for n in range(min(10, len(low) - i), 2, -1) if low[i : i + n].isalpha() and self.frequent[_slot(low[i : i + n])]), 0)
            covered += n
            i += n or 1
        return covered / len(low)

    def features(self, text: str, start: int, end: int) -> tuple[list[float], str, str]:
        value = text[start:end]
        codes = _CODE[np.frombuffer(value.encode(), np.uint8)]
        before = re.findall(r"\w+", text[max(0, start - 40) : start])
        after = re.match(r"\W*(\w*)", text[end : end + 40])
        words = before[-1].lower() if before else "", after[1].lower() if after else ""
        digits, upper = sum(c.isdigit() for c in value), sum(c.isupper() for c in value)
        return [
            float(len(value)),
            float(self.moves[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0,
            self.coverage(value),
            float(value.count("/")),
            float(value.count(".")),
            float(text[max(0, start - 3) : start].endswith(("://", "/", "\\"))),
            digits / len(value),
            upper / len(value),
            float(text[start - 1 : start] in ("=", '"', "'", ":")),
            *[float(xxhash.xxh3_64_intdigest(w) % NEIGHBOUR_SLOTS) for w in words],
        ], *words


def find_candidates(docs: DataFrame, statistics: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, start, end, value, word_before, word_after, features)`` for each candidate.

    Positions count characters.  Null and empty texts have no candidates; repeated rows are scanned one by one.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(statistics)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = _Judge(shared.value)
        for batch in steps(batches):
            found = [(i, t, *span) for i, t in enumerate(texts_of(batch).to_pylist()) for span in candidate_spans(t)]
            judged = [judge.features(t, a, b) for _, t, a, b in found]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column(0).take(pa.array([f[0] for f in found], pa.int64())),
                    "start": pa.array([f[2] for f in found], pa.int32()),
                    "end": pa.array([f[3] for f in found], pa.int32()),
                    "value": pa.array([t[a:b] for _, t, a, b in found], pa.string()),
                    "word_before": pa.array([j[1] for j in judged], pa.string()),
                    "word_after": pa.array([j[2] for j in judged], pa.string()),
                    "features": pa.array([j[0] for j in judged], pa.list_(pa.float64())),
                }
            )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.transform(bounded_batches).mapInArrow(
        run, f"doc_id {id_type}, start int, end int, value string, word_before string, word_after string, features array<double>"
    )


@dataclass
class Verdicts:
    """A fitted forest or, where findings of both labels were missing, the one score that every candidate gets."""

    forest: RandomForestClassificationModel | None
    score: float


def train_forest(labelled: DataFrame) -> Verdicts:
    """Fit the forest on labelled findings: ``features`` and ``secret`` (0 or 1), at most ``TRAINING_FINDINGS`` by hash.

    Repeated findings count as often as they occur.  Findings of one label only
    give every candidate that label, none at all a score of 0.5, so that
    nothing is taken for a false positive without a reason.
    """
    rows = labelled.where("secret in (0, 1)").orderBy(F.xxhash64("features"), "secret").limit(TRAINING_FINDINGS)
    rows = materialize(rows.select(array_to_vector("features").alias("vector"), F.col("secret").cast("double").alias("label")))
    share = rows.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return Verdicts(None, 0.5 if share is None else share)
    forest = RandomForestClassifier(
        featuresCol="vector", labelCol="label", numTrees=TREES, maxDepth=DEPTH, maxBins=NEIGHBOUR_SLOTS, seed=SEED
    )
    return Verdicts(forest.fit(rows), share)


def judge_candidates(candidates: DataFrame, verdicts: Verdicts) -> DataFrame:
    """``(doc_id, start, end, score, secret)``: the probability that each candidate is a secret, and the verdict."""
    score, scored = F.lit(verdicts.score), candidates
    if verdicts.forest:
        scored = verdicts.forest.transform(candidates.withColumn("vector", array_to_vector("features")))
        score = vector_to_array("probability")[1]
    return scored.select("doc_id", "start", "end", score.alias("score"), (score >= 0.5).alias("secret"))
