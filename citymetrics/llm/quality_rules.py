"""Reject documents that fail word-count rules or are outliers within their language and source.

Every document gets a few statistics of its words, symbols, repeated lines and
repeated phrases.  Per language and source, a minimum-covariance-determinant (MCD)
estimate describes the bulk of its documents: the mean and covariance of the three
quarters that lie closest together, so that junk cannot shift the standard it is
judged by.  Small groups lean on the estimate of their language over all sources, the
more the smaller they are.  A document whose statistics lie too far out by Mahalanobis distance is
rejected.  All estimates are partial aggregates over one small row per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citymetrics.llm.rows import WHITE
from citymetrics.workspace import stored

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words per window when looking for repeated phrases.
WINDOW = 5
#: A document needs this many words, and at most this percentage of them in repeated phrases.
LEAST_WORDS, MOST_REPEATED = 10, 20

#: The statistics that are judged together, each with the spread below which differences do not matter.
#: It keeps a group whose documents are all alike from rejecting harmless ones.
RESOLUTION = {"symbols": 0.05, "word_length": 0.08, "repeated": 0.05, "copied_lines": 0.08, "capitals": 0.06}
#: Share of each group's documents that the estimate rests on.
CORE = 0.75
#: Scales the covariance of that share up to that of a whole normal sample in five dimensions:
#: CORE / P(chi-square with 7 degrees < the CORE quantile with 5 degrees).
CONSISTENCY = 1.412
#: Squared distance beyond which a document is rejected; a normal sample exceeds it once in about 10 million.
CUTOFF = 41.0
#: Concentration steps; the determinant falls with each, most in the first few.
STEPS = 5
#: The wider estimate that a group leans on weighs as much as this many documents in the group's core.
LEANING = 50


def _repeated_words(words: list[bytes]) -> int:
    """Words inside windows that occur twice or more in the text, the first occurrence included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    word = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    window = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        window = (window ^ (window >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + word[i : i + n]
    order = np.argsort(window, kind="stable")
    equal = np.diff(window[order]) == 0
    if not equal.any():
        return 0
    inside = np.zeros(len(words), bool)
    for found in (order[1:][equal], order[:-1][equal]):
        for i in range(WINDOW):
            inside[found + i] = True
    return int(inside.sum())


def _statistics(text: str | None) -> tuple[int, ...]:
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text or "") - len(data) + len(data.translate(None, WHITE)),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(data) - len(data.translate(None, CAPITALS)),
        len(lines),
        len(lines) - len(set(lines)),
        _repeated_words(words),
    )


COUNTS = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words"]


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]))
def text_statistics(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Counts for each text; a missing text counts as empty.

    Words are separated by spaces and control characters from tab to carriage
    return; ``word_chars`` are the code points in words; ``n_dup_lines`` the lines
    with a word that equal an earlier one.
    """
    for series in texts:
        yield pd.DataFrame([_statistics(t) for t in series], columns=COUNTS, dtype="int64")


def base_failed(stats: str) -> Column:
    """Too few words, or too many of them in repeated phrases."""
    words, repeated = F.col(f"{stats}.n_words"), F.col(f"{stats}.n_repeat_words")
    return (words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED * words)


def _vector(stats: str) -> Column:
    """The judged statistics, transformed so that ordinary documents spread evenly."""
    count = {n: F.col(f"{stats}.{n}").cast("double") for n in COUNTS}
    words, chars = F.greatest(count["n_words"], F.lit(1.0)), F.greatest(count["word_chars"], F.lit(1.0))
    values = {
        "symbols": F.log1p(count["n_symbols"] / words),
        "word_length": F.log(chars / words),
        "repeated": count["n_repeat_words"] / words,
        "copied_lines": count["n_dup_lines"] / F.greatest(count["n_lines"], F.lit(1.0)),
        "capitals": count["n_capitals"] / chars,
    }
    return F.array(*[values[name] for name in RESOLUTION])


def _distance(vector: str, mean: str, precision: str) -> Column:
    """Squared Mahalanobis distance."""
    size = range(len(RESOLUTION))
    off = [F.col(vector)[i] - F.col(mean)[i] for i in size]
    return sum((off[i] * off[j] * F.col(precision)[i * len(RESOLUTION) + j] for i in size for j in size), F.lit(0.0))


def _inverted(groups: DataFrame) -> DataFrame:
    """Turn each group's mean and mean products into mean and precision matrix; groups are few small rows."""
    size, least = len(RESOLUTION), np.diag(np.square(list(RESOLUTION.values())))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            precision = []
            for mean, products in zip(frame["mean"], frame["products"]):
                spread = np.reshape(products, (size, size)) - np.outer(mean, mean)
                precision.append(np.linalg.inv(CONSISTENCY * spread + least).ravel())
            yield frame[["group", "mean"]].assign(precision=precision)

    return groups.mapInPandas(run, "group string, mean array<double>, precision array<double>")


def _standards(groups: DataFrame) -> DataFrame:
    """The mean and precision matrix that each pair is judged by, from the moments of its core, its language's and all languages'.

    The fewer documents a pair has, the more its estimate leans on its language.  A
    small language keeps its own mean, and its spread leans on that of all languages
    together, so that a script without spaces is not held to the word lengths of others.
    """
    size, least = len(RESOLUTION), np.diag(np.square(list(RESOLUTION.values())))

    def spread(mean: np.ndarray, products: np.ndarray) -> np.ndarray:
        return np.reshape(products, (size, size)) - np.outer(mean, mean)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            means, precisions = [], []
            for row in frame.itertuples():
                own, shared = row.n / (row.n + LEANING), row.lang_n / (row.lang_n + LEANING)
                language = shared * spread(row.lang_mean, row.lang_products) + (1 - shared) * spread(row.all_mean, row.all_products)
                means.append(own * row.mean + (1 - own) * row.lang_mean)
                precisions.append(np.linalg.inv(CONSISTENCY * (own * spread(row.mean, row.products) + (1 - own) * language) + least).ravel())
            yield frame[["lang", "source"]].assign(mean=means, precision=precisions)

    return groups.mapInPandas(run, "lang string, source string, mean array<double>, precision array<double>")


def fit_groups(stats: DataFrame) -> DataFrame:
    """The standard for each ``lang`` and ``source`` from one row of ``stats`` per document.

    Returns lang, source, mean and precision.  Documents that fail the word rules
    are left out.  Every pair and every language has an MCD estimate of its own;
    a pair's standard combines the two by the pair's size.
    """
    size = range(len(RESOLUTION))
    judged = stats.filter(~base_failed("stats")).select("lang", "source", _vector("stats").alias("x"))
    names = [F.concat(F.lit("pair"), F.to_json(F.struct("lang", "source"))), F.concat(F.lit("lang"), F.to_json(F.struct("lang")))]
    rows = stored(judged.select(F.explode(F.array(*names)).alias("group"), "x"), "quality-vectors")

    quartiles = [F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 2000).alias(f"q{i}") for i in size]
    start = rows.groupBy("group").agg(*quartiles)
    widths = [F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) + r**2 for i, r in enumerate(RESOLUTION.values())]
    model = start.select(
        "group",
        F.array(*[F.col(f"q{i}")[1] for i in size]).alias("mean"),
        F.array(*[1 / widths[i] if i == j else F.lit(0.0) for i in size for j in size]).alias("precision"),
    )
    for _ in range(STEPS):
        placed = rows.join(stored(model, "quality-model"), "group").select("group", "x", _distance("x", "mean", "precision").alias("far"))
        reach = placed.groupBy("group").agg(F.percentile_approx("far", CORE, 2000).alias("reach"))
        core = placed.join(stored(reach, "quality-reach"), "group").filter("far <= reach")
        moments = core.groupBy("group").agg(
            F.count("*").alias("n"),
            F.array(*[F.avg(F.col("x")[i]) for i in size]).alias("mean"),
            F.array(*[F.avg(F.col("x")[i] * F.col("x")[j]) for i in size for j in size]).alias("products"),
        )
        model = _inverted(moments)
    moments = stored(moments, "quality-moments")

    def averaged(column: str, length: int) -> Column:
        return F.array(*[F.sum(F.col(column)[i] * F.col("n")) / F.sum("n") for i in range(length)]).alias(f"all_{column}")

    languages = moments.filter(F.col("group").startswith("lang"))
    everything = languages.agg(averaged("mean", len(size)), averaged("products", len(size) ** 2))
    languages = languages.withColumnsRenamed({"group": "lang_group", "n": "lang_n", "mean": "lang_mean", "products": "lang_products"})
    pairs = judged.select("lang", "source").distinct().select("lang", "source", names[0].alias("group"), names[1].alias("lang_group"))
    groups = pairs.join(moments, "group").join(languages, "lang_group").crossJoin(F.broadcast(everything))  # one row
    return stored(_standards(groups), "quality-groups")


def judge(stats: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``failed`` (the word rules) and ``passed`` (those and the group's standard) to rows with ``stats``."""
    limits = groups.select(
        F.col("lang").alias("__lang"), F.col("source").alias("__source"), F.col("mean").alias("__mean"), F.col("precision").alias("__precision")
    )
    same = stats["lang"].eqNullSafe(limits["__lang"]) & stats["source"].eqNullSafe(limits["__source"])
    far = stats.join(limits, same, "left").withColumn("failed", base_failed("stats")).withColumn("__x", _vector("stats"))
    near = F.coalesce(_distance("__x", "__mean", "__precision") <= CUTOFF, F.lit(True))
    return far.withColumn("passed", ~F.col("failed") & near).drop("__lang", "__source", "__mean", "__precision", "__x")


def document_verdicts(docs: DataFrame) -> DataFrame:
    """doc_id, ``stats``, ``failed`` and ``passed`` of every document.

    A missing text counts as empty and fails.  Missing languages and sources form
    groups of their own; repeated rows are judged alike.
    """
    stats = stored(docs.select("doc_id", "lang", "source", text_statistics("text").alias("stats")), "quality-stats")
    return judge(stats, fit_groups(stats)).select("doc_id", "stats", "failed", "passed")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns as they were.

    The statistics are taken twice, once for the standards and once for the
    verdicts, which costs less than sending all texts over the network.
    """
    packed = docs.select("lang", "source", text_statistics("text").alias("stats"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return judge(packed, fit_groups(stored(packed.drop("doc"), "quality-stats"))).filter("passed").select("doc.*")
