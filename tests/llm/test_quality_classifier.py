"""Quality classifier: exact densities, held-out accuracy on made-up texts, and odd rows."""

import random

import numpy as np

from keyflow.llm.quality_classifier import STATISTICS, classify_quality, fit_discriminant, text_statistics


def test_scores_are_ratios_of_normal_densities():
    rng = np.random.default_rng(5)
    x = [rng.normal(size=(n, 3)) @ rng.normal(size=(3, 3)) + k for k, n in enumerate((400, 900))]
    model = fit_discriminant(np.array([400.0, 900.0]), np.array([v.sum(0) for v in x]), np.array([v.T @ v for v in x]))
    asked, logs = rng.normal(size=(50, 3)), []
    covariances = [np.cov(v.T, bias=True) for v in x]
    common = (400 * covariances[0] + 900 * covariances[1]) / 1300
    common = 0.9 * common + 0.1 * np.diag(np.diag(common))
    for v, own, prior in zip(x, covariances, (401, 901), strict=True):
        c, d = 0.8 * own + 0.2 * common + 1e-4 * np.eye(3), asked - v.mean(0)
        logs.append(np.log(prior) - 0.5 * np.linalg.slogdet(c)[1] - 0.5 * np.einsum("ij,jk,ik->i", d, np.linalg.inv(c), d))
    assert np.allclose(model.scores(asked), 1 / (1 + np.exp(logs[0] - logs[1])))


def test_statistics_count_what_they_say():
    texts = ["AB ab, ab ab\n9 é", "", " \n"]
    data = "".join(texts).encode()
    found = text_statistics(np.frombuffer(data, np.uint8), np.cumsum([0, *(len(t.encode()) for t in texts)]))
    shares = dict(zip(STATISTICS, np.sin(found[0]) ** 2, strict=True))
    wanted = {"capitals": 2 / 9, "digits": 1 / 16, "stops": 1 / 16, "symbols": 0, "line breaks": 1 / 6, "repeated words": 1 / 6, "doubled words": 1 / 6}
    assert all(np.isclose(shares[k], v) for k, v in wanted.items())
    assert np.allclose(found[0, :2], np.log1p([6, 12 / 6])) and not found[1:].any()


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(600):
        words = ["".join(rng.choice("abcdeinorst") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(30, 200))]
        if i % 3 == 0:
            words = [w + "$$$" for w in words] if i % 2 else [w for w in words for _ in range(5)]
        rows.append((i, " ".join(words) + ".", 0.5))
        labels.append((i, int(i % 3 > 0)))
    odd = [(1000, None, 0.1), (1001, "", 0.1), (1002, " \n", 0.1), (None, "no id", 0.1), (5, rows[5][1], 0.5), (1003, "word " * 200_000, 0.1)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score double")
    known = spark.createDataFrame([x for x in labels if x[0] % 4] + [(1, 1), (2, None), (None, 1), (3000, 0)], "doc_id long, quality int")
    found = classify_quality(docs, known).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in found)
    truth = dict(labels)
    held_out = [r.predicted == truth[r.doc_id] for r in found if r.doc_id in truth and r.doc_id % 4 == 0]
    assert np.mean(held_out) >= 0.97
    assert len({r.score for r in found if r.doc_id == 5}) == 1
    assert {r.score for r in classify_quality(docs, known.limit(0)).collect()} == {0.5}
    assert classify_quality(docs.limit(0), known).count() == 0
