import zlib

import numpy as np

from hourglass.llm.rule_ensemble import RuleSet, Rule, learn_rules, score_documents, scored_documents


def test_held_out_documents_are_told_apart(spark, sf001):
    root = sf001.replace("sf0.01", "sf0.1")
    scores = {r.doc_id: r for r in scored_documents(spark, root).collect()}
    assert all(r.held_out == (zlib.crc32(str(d).encode()) % 5 == 0) for d, r in scores.items())
    labels = spark.read.parquet(f"{root}/labels.parquet").where("quality is not null").collect()
    good, score, guess = np.array([(r.quality, scores[r.doc_id].score, scores[r.doc_id].predicted) for r in labels if scores[r.doc_id].held_out]).T
    order = score.argsort().argsort() + 1
    area = (order[good == 1].sum() - (good == 1).sum() * ((good == 1).sum() + 1) / 2) / ((good == 1).sum() * (good == 0).sum())
    print("area", area, "kept of good", guess[good == 1].mean(), "of poor", guess[good == 0].mean())
    assert area > 0.9 and guess[good == 1].mean() > 0.97 and guess[good == 0].mean() < 0.3


def test_rules_as_columns_agree_with_the_trees(spark):
    draw = np.random.default_rng(1)
    values = draw.random((400, 2))
    good = ((values[:, 0] > 0.5) & (values[:, 1] < 0.7)).astype(float)
    rules = learn_rules(["a", "b"], values, good)
    total = np.full(400, rules.offset)
    for rule in rules.rules:
        total += rule.weight * np.all([(values[:, "ab".index(k)] > t) == above for k, above, t in rule.tests], axis=0)
    assert ((total > 0) == (good == 1)).mean() > 0.97
    assert learn_rules(["a"], np.zeros((0, 1)), np.zeros(0)).rules == []


def test_odd_rows(spark, odd):
    rules = RuleSet([Rule((("characters", True, 3.0),), 2.0)], -1.0)
    frame = spark.createDataFrame([(1, "long text", 3), (1, "long text", 3), (None, None, None), (2, "", 1)], "doc_id long, text string, score int")
    got = sorted(round(r.score, 3) for r in score_documents(frame, rules).collect())
    assert got == [0.269, 0.269, 0.731, 0.731]
    assert score_documents(frame.limit(0), rules).count() == 0
    assert scored_documents(spark, odd).where("score is null or score < 0 or score > 1").count() == 0
