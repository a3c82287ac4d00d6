"""Alignments compared with a plain reading, token by token, of what the tokenizer libraries give."""

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citymetrics.llm.token_alignment import align_tokens, group_numbers, weigh_links

TEXTS = [
    "Hello world, the tokenizers disagree.", "naïve façade – 日本語のテキスト\n\n  two  spaces\tand\x00 a null", "<|endoftext|> <s> </s> are text",
    "the the the the the", "", None, " ", "a▁b is not spelt out", "x" * 3000, "🙂🙂 can't we'll I'D 12345", "the the the the the", "\r\n\x85 end ",
]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spelt(files, text):
    """(id, start, end) of the tokens of both sides; none if either doesn't spell the text."""
    bpe, pieces = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    bpe.encode_special_tokens = True
    whole, sides = f" {text or ''}".encode(), []
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    a = [(i, bytes(byte_of[c] for c in bpe.id_to_token(i))) for i in bpe.encode(f" {text or ''}", add_special_tokens=False).ids]
    b = []
    for i in pieces.encode(text or ""):
        piece = pieces.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()))
    for side in (a, b):
        ends = np.cumsum([len(t) for _, t in side]).tolist()
        sides.append([(i, e - len(t), e) for (i, t), e in zip(side, ends)])
        if not text or b"".join(t for _, t in side) != whole:
            return [], []
    return sides


def test_alignment_matches_a_plain_reading(spark, files):
    docs = spark.createDataFrame([*enumerate(TEXTS), (None, "no id")], "doc_id long, text string").withColumn("links", F.lit("x"))
    aligned = align_tokens(docs, *files)
    assert aligned.columns == ["doc_id", "n_a", "n_b", "n_groups", "alignment", "links"]
    expected, corpus = {}, Counter()
    for i, text in [*enumerate(TEXTS), (None, "no id")]:
        a, b = spelt(files, text)
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [([t for t, s, e in a if start <= s < end], [t for t, s, e in b if start <= s < end]) for start, end in zip([0, *cuts], cuts)]
        links = Counter((x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2])
        expected[i] = groups, links
        corpus.update(links)
    got = {r["doc_id"]: r for r in aligned.collect()}
    for i, (groups, links) in expected.items():
        assert got[i]["alignment"] == ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups), i
        assert got[i]["n_groups"] == len(groups) and [got[i]["n_a"], got[i]["n_b"]] == [sum(len(g[side]) for g in groups) for side in (0, 1)]
        assert sum(links.values()) == got[i]["n_a"] + got[i]["n_b"] - len(groups)
        assert {(x["a"], x["b"]): x["n"] for x in got[i]["links"]} == links, i
    assert not expected[7][0] and expected[8][0] and expected[2][0]

    most = Counter()
    for (_, b), n in corpus.items():
        most[b] = max(most[b], n)
    for r in weigh_links(aligned.drop("alignment")).collect():
        links = expected[r["doc_id"]][1]
        assert r["count_sum"] == sum(n * corpus[pair] for pair, n in links.items())
        assert r["n_best"] == sum(n for pair, n in links.items() if corpus[pair] == most[pair[1]])


def test_groups_of_long_chains():
    # Tokens of two bytes on both sides, one byte apart: a single group however long.
    a, b = np.append(np.arange(2, 20_000, 2), 20_001), np.append(np.arange(1, 20_000, 2), 20_001)
    first, second = group_numbers(a, b)
    assert not first.any() and not second[1:].any()


def test_empty_table(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert weigh_links(align_tokens(docs, *files)).count() == 0
