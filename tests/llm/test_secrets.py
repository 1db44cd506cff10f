"""Secret scan on made-up credentials and look-alikes."""

import random

from pyspark.sql import functions as F

from tabforge.llm.secrets import candidate_spans, find_candidates, judge_candidates, language_statistics, train_forest

WORDS = ["inter", "nation", "counter", "revolution", "under", "standing", "the", "of", "and", "over"]


def test_forest_removes_false_positives(spark, table):
    random.seed(6)
    texts, truth = [], []
    for i in range(400):
        secret = i % 2 == 0
        # Keys invented for this test; the others are numbers and long words.
        value = "".join(random.choices("0123456789abcdefXYZ", k=28)) if secret else random.choice(["".join(random.choices("0123456789", k=16)), "".join(random.choices(WORDS[:6], k=5))])
        texts.append(" ".join([*random.choices(WORDS, k=20), "key =" if secret else "number", value, *random.choices(WORDS, k=5)]))
        truth.append((i + 1, texts[-1].index(value), int(secret)))
    docs = table([*texts, None, "", "word " * 30_000])
    candidates = find_candidates(docs, language_statistics(docs)).persist()
    labels = spark.createDataFrame(truth, "doc_id long, start int, secret int")
    labelled = candidates.join(labels, ["doc_id", "start"])
    assert labelled.count() >= 0.95 * len(truth)
    judged = judge_candidates(candidates, train_forest(labelled.where("doc_id <= 250"))).withColumnRenamed("secret", "found")
    right = judged.join(labels.where("doc_id > 250"), ["doc_id", "start"]).agg(F.avg((F.col("found") == (F.col("secret") == 1)).cast("int"))).first()[0]
    assert right > 0.97
    assert find_candidates(docs.limit(0), language_statistics(docs.limit(0))).count() == 0


def test_short_values_of_credentials_are_candidates(table):
    # Passwords and keys invented for this test.
    texts = {
        'password = "hunter2024"': ["hunter2024"], "DB_PASSWORD=p@ss!1\nx = 5": ["p@ss!1"], '{"api-key": "ab12", "size": "big"}': ["ab12"],
        "secret => 'two words'": ["two words"], "pwd: x": ["x"], 'url = "http://a.b/?token=q7"': ["q7"], "the password is long, a = b": [],
        'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"': ["04dbebab91ab85687d33eeaaf9ac699e1188f962"], "token := ": [], "=" * 50_000: [],
    }
    assert {t: [t[a:b] for a, b in candidate_spans(t)] for t in texts} == texts
    docs = table(list(texts))
    found = find_candidates(docs, language_statistics(docs)).collect()
    assert sorted(r.value for r in found) == sorted(v for values in texts.values() for v in values)
    assert all(f == f for r in found for f in r.features)


def test_long_keys_are_found_whole():
    # Made up for this test: the first digit is the 71st character.
    key = "k" * 70 + "1" + "b" * 9
    assert candidate_spans(f"see {key} there") == [(4, 84)]
    assert candidate_spans("a" * 23 + " " + "b" * 24) == [(24, 48)]


def test_without_labels_of_both_kinds_all_candidates_score_alike(table):
    docs = table(["see 0a1B2c3D4e5F6a7B8c9D here", None, ""])
    found = find_candidates(docs, language_statistics(docs))
    for labels, score in (("null", 0.5), ("0", 0.0), ("1", 1.0)):
        verdicts = train_forest(found.selectExpr("*", f"cast({labels} as int) as secret"))
        assert [(r.score, r.secret) for r in judge_candidates(found, verdicts).collect()] == [(score, score >= 0.5)]
    assert judge_candidates(found.limit(0), train_forest(found.limit(0).selectExpr("*", "1 as secret"))).count() == 0
