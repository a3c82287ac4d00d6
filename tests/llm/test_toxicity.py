"""Toxicity scores of unseen documents; the insults are invented words."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from citymetrics.llm import toxicity

INSULTS = ["grobnak", "fleemwit", "snurdle", "wozzock"]


@pytest.fixture(scope="module")
def corpus():
    """Texts of 3 to 600 words, every third with an insult; in the last twenty of these it is misspelt."""
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("aeioulnrst"), rng.integers(2, 9))) for _ in range(2000)]
    texts = []
    for i in range(600):
        text = rng.choice(words, rng.choice([3, 30, 600])).tolist()
        if i % 3 == 0:
            insult = INSULTS[i % 4]
            text[rng.integers(len(text))] = insult if i < 540 else insult + insult[-1] + "s!"
        texts.append(" ".join(text))
    return texts


def test_unseen_and_misspelt_insults_are_found(spark, corpus):
    docs = spark.createDataFrame([*enumerate(corpus), (None, None), (1000, "")], "doc_id long, text string").withColumn("score", F.lit(1))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)] + [(None, 1), (601, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels, F.col("doc_id") < 420)
    got = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    held_out = [(got[i] >= 0.5, i % 3 == 0) for i in range(420, 600)]
    assert sum(found for found, toxic in held_out if toxic) >= 57
    assert sum(found for found, toxic in held_out if not toxic) <= 2
    assert got[None] == got[1000] < 0.5


def test_one_kind_of_label_teaches_nothing(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels, F.lit(True))
    assert model is None and {r["score"] for r in toxicity.score(docs, model).collect()} == {0.0}
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_subwords_stay_within_their_word():
    bucket, counts = toxicity.subwords(["ab", "c", "ab"])
    assert counts.tolist() == [3, 1, 3] and bucket[:3].tolist() == bucket[4:].tolist()
    # A single short word has fewer characters than the longest n-gram.
    assert [toxicity.subwords([w])[1].tolist() for w in ("c", "ab", "abc")] == [[1], [3], [6]]
