"""The operators on small rows written for these tests; credentials and broken texts in them are made up."""

import base64

import numpy as np
import pytest
from pyspark.sql import functions as F

from citymetrics.llm import (
    byte_bpe, license_scan, mixture, near_copies, near_vectors, quality_model, quality_rules, repeated_passages, secret_scan, text_likelihood,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, stats string"
WORDS = [f"w{i}" for i in range(400)]


def docs(spark, texts):
    """Documents numbered from 1, one without id, text, language and source, and a column whose name operators use too."""
    rows = [(i, t, "en", "web", len(t or ""), "x") for i, t in enumerate(texts, 1)]
    return spark.createDataFrame([*rows, (None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def ranks(tmp_path_factory):
    """All single bytes, and a few longer tokens."""
    tokens = [bytes([i]) for i in range(256)] + [b"he", b"ll", b"hell", b" w", b"'s", b"\xc3\xa9"]
    path = tmp_path_factory.mktemp("ranks") / "small.tiktoken"
    path.write_text("".join(f"{base64.b64encode(t).decode()} {i}\n" for i, t in enumerate(tokens)))
    return str(path)


def test_tokens_round_trip(spark, ranks):
    texts = ["hello world's  end", "", None, "é" * 3000, "a\n\n b '' 's 12", "hello world's  end"]
    tokens = byte_bpe.encode(docs(spark, texts), ranks)
    first = tokens.filter("doc_id = 1").first()
    assert first["token_ids"][:2] == [258, ord("o")] and first["token_ends"][:2] == [4, 5] and first["token_ends"][-1] == 18
    back = {r["doc_id"]: r["text"] for r in byte_bpe.decode(tokens, ranks).collect()}
    assert back == {**{i: t or "" for i, t in enumerate(texts, 1)}, None: ""}
    assert byte_bpe.encode(docs(spark, []).limit(0), ranks).count() == 0


def test_weak_secrets_need_complementary_parts(spark):
    opaque = "Ab3" * 13 + "x"
    texts = [
        f"user: jane key {opaque}", f"just {opaque}", "see https://example.org/page", "token=abc12 token = 'abc123'",
        "é AKIA" + "Q" * 16, None, "deadbeef" * 3,
    ]
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in secret_scan.find_secrets(docs(spark, texts)).collect()}
    assert [k for k, *_ in found[1]] == ["login", "opaque"] and found[2] == found[3] == found[6] == found[None] == []
    assert found[4] == [("assign", 12, 27)] and found[5] == [("access", 2, 22)] and found[7] == [("hex", 0, 24)]
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(docs(spark, texts)).collect()}
    assert masked[7] == "*" * 24 and masked[2] == texts[1] and masked[6] is None


def test_secrets_link_across_configuration_blocks(spark):
    # Made-up credentials in the style of an environment file.
    key, opaque = "AKIA" + "Q" * 16, "Ab3/" * 10
    lines = "".join(f"SETTING_{i}=on\n" for i in range(40))
    texts = [
        f"AWS_ACCESS_KEY_ID={key}\nAWS_SECRET_ACCESS_KEY={opaque}\n",
        f"AWS_ACCESS_KEY_ID={key}\r\n{lines}export AWS_SECRET_ACCESS_KEY={opaque}",
        f"AWS_ACCESS_KEY_ID={key}\n{lines}\nCHECKSUM={opaque}",
        f"AWS_ACCESS_KEY_ID={key}\n \nAWS_SECRET_ACCESS_KEY={opaque}",
    ]
    found = {r["doc_id"]: [s["kind"] for s in r["secrets"]] for r in secret_scan.find_secrets(docs(spark, texts)).collect()}
    assert found[1] == found[2] == found[4] == ["access", "opaque"] and found[3] == ["access"]
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(docs(spark, texts)).collect()}
    assert masked[1] == f"AWS_ACCESS_KEY_ID={'*' * 20}\nAWS_SECRET_ACCESS_KEY={'*' * 40}\n" and opaque not in masked[2]


def test_mixture_meets_its_weights(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("x" * 50).alias("text"), F.when(F.col("id") < 3600, "big").otherwise("small").alias("source"))
    mixed = mixture.mix(rows, target=F.lit(1.0))
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["big"] - 2000) < 200 and abs(counts["small"] - 2000) < 300
    assert sorted(mixed.collect()) == sorted(mixture.mix(rows, target=F.lit(1.0)).collect())
    assert mixture.mix(docs(spark, [None, ""])).count() == 0


def test_quality_rules_keep_prose_and_drop_junk(spark):
    rng = np.random.default_rng(1)
    prose = [" ".join(rng.choice(WORDS, 60)) + "." for _ in range(300)]
    junk = [" ".join(w + "###" for w in rng.choice(WORDS, 60)), "same words again and " * 20, "too short", "", None]
    verdicts = {r["doc_id"]: r["passed"] for r in quality_rules.document_verdicts(docs(spark, prose + junk)).collect()}
    assert all(verdicts[i] for i in range(1, 301)) and not any(verdicts[i] for i in range(301, 306)) and not verdicts[None]
    kept = quality_rules.keep_good(docs(spark, prose + junk))
    assert kept.columns == docs(spark, []).columns and kept.count() == 300


def test_small_groups_are_judged_by_their_language(spark):
    rng = np.random.default_rng(5)
    prose = [(" ".join(rng.choice(WORDS, 60)) + ".", "en", f"s{i % 12}") for i in range(360)]
    # Made-up text in long runs of letters, as in languages that put no spaces between words.
    unspaced = [(" ".join("".join(rng.choice(list("かきくけこ"), rng.integers(12, 30))) for _ in range(20)), "ja", "s0") for _ in range(20)]
    junk = [(" ".join(w + "###" for w in rng.choice(WORDS, 60)), "en", source) for source in ("s1", "alone")]
    few = [(" ".join(rng.choice(WORDS, 60)) + ".", "en", "web") for _ in range(60)]

    def passed(texts):
        rows = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
        return [r["passed"] for r in quality_rules.document_verdicts(rows).orderBy("doc_id").collect()]

    assert passed(prose + unspaced + junk) == [True] * 380 + [False] * 2
    assert passed(few + junk[:1]) == [True] * 60 + [False]


def test_near_copies_form_groups(spark):
    base = [f"a{i}" for i in range(100)]
    close, far = base[:99] + ["z"], base[:50] + [f"b{i}" for i in range(50)]
    texts = [" ".join(base), " ".join(close), " ".join(far), " ".join(base).upper(), "", None, "one two", "One\ttwo"]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_copies.group_near_copies(docs(spark, texts), 3, 85).collect()}
    assert [got[i][1] for i in range(1, 9)] == [1, 1, 3, 1, 5, 6, 7, 7]
    assert got[1] == (98, 1, True) and got[2] == (98, 1, False) and got[None] == (0, None, True)
    assert sorted(r["doc_id"] or 0 for r in near_copies.keep_one_of_each(docs(spark, texts)).collect()) == [0, 1, 3, 5, 6, 7]


def test_scattered_changes_keep_a_document_and_an_appendix_does_not(spark):
    base = [f"a{i}" for i in range(1000)]
    scattered = [f"b{i}" if i % 38 == 19 else w for i, w in enumerate(base)]  # 26 changes
    appended = base + [f"c{i}" for i in range(200)]
    kept = near_copies.keep_one_of_each(docs(spark, [" ".join(base), " ".join(scattered), " ".join(appended)]))
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2]
    assert near_copies.band_size(85) == near_copies.band_size(80) == 4 and near_copies.band_size(50) == 2


def test_near_vectors_form_groups(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [0.0, 1.0]), (4, [1.0, 0.0]), (5, [0.0, 0.0]), (6, None), (7, [float("nan"), 1.0]), (8, [None, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r["vec_id"]: tuple(r)[1:] for r in near_vectors.group_near_vectors(vectors).collect()}
    assert got[1] == (2, 1, True) and got[2] == got[4] == (2, 1, False)
    assert all(got[i] == (0, i, True) for i in (3, 5, 6, 7, 8))
    assert near_vectors.group_near_vectors(vectors.limit(0)).count() == 0


def test_passages_of_earlier_documents_go(spark):
    rng = np.random.default_rng(2)
    passage = "".join(rng.choice(list("abcdefgh"), 80))
    texts = [f"start {passage} end", f"other {passage[:60]} text", passage[:49], None, "", "q" * 200, "q" * 60]
    got = {r["doc_id"]: (r["n_removed"], r["n_spans"], bytes(r["kept"]).decode()) for r in repeated_passages.remove_repeats(docs(spark, texts)).collect()}
    assert got[1][0] == got[3][0] == got[4][0] == got[6][0] == 0
    assert got[2] == (61, 1, "other text")  # the space before the passage is shared as well
    assert got[7] == (60, 1, "") and got[None] == (0, 0, "")


def test_quality_model_separates_unseen_documents(spark):
    rng = np.random.default_rng(3)
    good = [" ".join(rng.choice(WORDS, 40)) + "." for _ in range(300)]
    bad = [" | ".join(rng.choice(WORDS, 40)) for _ in range(100)]
    rows = docs(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i <= 300)) for i in range(1, 401) if i % 2], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality_model.score(rows, quality_model.fit(rows, labels, F.col("doc_id") % 5 != 0)).collect()}
    assert min(scores[i] for i in range(5, 301, 5)) > max(scores[i] for i in range(305, 401, 5)) and 0 <= scores[None] <= 1


def test_likelihood_counts_and_order(spark):
    rows = docs(spark, ["the cat sat"] * 50 + ["zyx wvu tsr", None])
    got = {r["doc_id"]: r for r in text_likelihood.score_documents(rows, F.coalesce(F.col("doc_id") <= 50, F.lit(False))).collect()}
    assert (got[51]["n_tokens"], got[51]["n_known"], got[51]["train_tokens"], got[52]["n_tokens"]) == (4, 1, 200, 1)
    assert got[1]["base_score"] == pytest.approx(4 * np.log10(51 / 205)) and got[1]["score"] > got[51]["score"]


def test_licences_come_from_notices_or_directories(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c/code.py", "print(1)"), ("a/b/own.py", "# Licensed under the Apache License, Version 2.0.\nx = 1\n" + "y = 2\n" * 40),
        ("z/free.py", None), (None, "text"), ("a/b/c/code.py", "print(1)"),
    ]
    got = {r["path"]: (r["license"], r["found_in"]) for r in license_scan.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {
        "a/LICENSE": ("MIT", "file"), "a/b/c/code.py": ("MIT", "a"), "a/b/own.py": ("Apache-2.0", "file"), "z/free.py": (None, None), None: (None, None),
    }


def test_likelihood_learns_word_order_from_every_document(spark):
    # A fifth of the documents, last by the hash of their ids, count upwards; the others hold the same words in any order.
    ids = [r["id"] for r in spark.range(5000).orderBy(F.xxhash64("id")).collect()]
    rng, upwards = np.random.default_rng(4), [" ".join(f"n{(start + i) % 20}" for i in range(40)) for start in range(20)]
    rows = [(i, upwards[i % 20] if place >= 4000 else " ".join(rng.permutation(upwards[0].split()))) for place, i in enumerate(ids)]
    rows += [(5000, upwards[3]), (5001, " ".join(rng.permutation(upwards[3].split())))]
    scored = text_likelihood.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 5000)
    got = {r["doc_id"]: r["score"] for r in scored.filter("doc_id >= 5000").collect()}
    assert got[5000] > got[5001] + 5
