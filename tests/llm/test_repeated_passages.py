"""Removal of repeated passages compared with looking every string up in all earlier texts."""

import numpy as np
from pyspark.sql import functions as F

from citymetrics.llm import repeated_passages

LONG = 50


def removed_by_hand(rows):
    """For each (doc_id, text): which bytes lie in 50 that start in a document with a smaller id."""
    first = {}
    for doc_id, data in rows:
        for i in range(len(data) - LONG + 1):
            key = data[i : i + LONG]
            first[key] = min(first.get(key, doc_id), doc_id)
    for doc_id, data in rows:
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - LONG + 1):
            if first[data[i : i + LONG]] < doc_id:
                gone[i : i + LONG] = True
        yield doc_id, gone


def test_removal_matches_a_full_lookup(spark):
    rng = np.random.default_rng(9)
    passages = ["".join(rng.choice(list("abé \n"), rng.integers(30, 400))) for _ in range(12)]
    texts = ["".join(str(rng.choice([*passages, "x" * 70, "".join(rng.choice(list("abc"), 20))])) for _ in range(rng.integers(0, 6))) for _ in range(150)]
    rows = [(int(i), t) for i, t in zip(rng.permutation(150), texts)]
    table = spark.createDataFrame([*rows, rows[5], (200, None)], "doc_id long, text string").withColumn("data", F.lit("x")).repartition(5)
    got = {r["doc_id"]: r for r in repeated_passages.remove_repeats(table).collect()}
    for doc_id, gone in removed_by_hand([(i, t.encode()) for i, t in rows]):
        data = np.frombuffer(dict(rows)[doc_id].encode(), np.uint8)
        assert bytes(got[doc_id]["kept"]) == data[~gone].tobytes()
        assert (got[doc_id]["n_removed"], got[doc_id]["n_spans"]) == (gone.sum(), (np.diff(gone.astype(int), prepend=0) == 1).sum())
    assert got[200]["n_bytes"] == 0 and repeated_passages.remove_repeats(table.limit(0)).count() == 0


def test_short_documents_share_a_block_and_long_ones_are_read_in_steps(spark):
    # Every part of the keys has a row for every block, so blocks must not stay small when record batches are.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    try:
        short = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text")).coalesce(1)
        assert repeated_passages._blocks(short).count() == 1
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    text = np.random.default_rng(3).choice(np.frombuffer(b"abcdefgh", np.uint8), 4_000_000).tobytes().decode()
    rows = [(1, text), (2, f"-{text[500_000:3_900_000]}-"), (3, "short"), (4, f"{text[:60]}-{text[-49:]}")]
    got = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert {r["doc_id"]: (r["n_removed"], r["n_spans"]) for r in got} == {1: (0, 0), 2: (3_400_000, 1), 3: (0, 0), 4: (60, 1)}
