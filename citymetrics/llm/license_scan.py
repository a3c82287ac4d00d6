"""Find each file's licence from its own notices or from the licence files above it.

Sentences that mention a licence are compared with known notices by the cosine of
their TF-IDF vectors.  A file without a notice of its own takes the licence of the
nearest directory above it that holds a licence file.  Everything is built from
Spark's own functions; only distinct sentences are compared and only distinct
directories look upwards, so a notice or a folder shared by very many files costs no
more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common short notices by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD style license"),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under the CC0 1.0 Universal license"),
]
#: Sentences without any of these words are not looked at.
CUE = r"(?i)licen[cs]e|copyright|permission|public domain|terms of"
#: Least cosine between a sentence and a notice.
LEAST_COSINE = 0.6
#: A file is a licence file if its name says so or at least this share of its characters are notices.
NAMES, NOTICE_SHARE = r"(?i)^(licen[cs]e|copying|copyright)([._-].*)?$", 0.4


def _weights(sentences: DataFrame, rarity: DataFrame, unseen: Column) -> DataFrame:
    """TF-IDF weight of each word of each distinct ``sentence``, scaled to a vector of length 1."""
    words = F.explode(F.regexp_extract_all(F.lower("sentence"), F.lit(r"[\p{L}]+|[0-9]+(?:\.[0-9]+)*"), F.lit(0)))
    counted = sentences.select("sentence", words.alias("word")).groupBy("sentence", "word").agg(F.count("*").alias("n"))
    weighted = counted.join(rarity, "word", "left").select("sentence", "word", (F.col("n") * F.coalesce("rarity", unseen)).alias("weight"))
    lengths = weighted.groupBy("sentence").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    return weighted.join(lengths, "sentence").select("sentence", "word", (F.col("weight") / F.col("length")).alias("weight"))


def match_notices(sentences: DataFrame, notices: DataFrame) -> DataFrame:
    """``sentence``, ``license`` and ``cosine`` of each distinct sentence that is close to a notice.

    ``notices`` has license and notice.  Of equally close notices the first licence
    by name counts.
    """
    known = notices.select("license", F.col("notice").alias("sentence")).distinct()
    total = F.lit(float(known.count()))
    words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("sentence"), F.lit(r"[\p{L}]+|[0-9]+(?:\.[0-9]+)*"), F.lit(0))))
    rarity = known.select(words.alias("word")).groupBy("word").agg((F.log((total + 1) / (F.count("*") + 1)) + 1).alias("rarity"))
    unseen = F.log(total + 1) + 1
    left = _weights(sentences.select("sentence").distinct(), rarity, unseen)
    right = _weights(known, rarity, unseen).withColumnsRenamed({"sentence": "notice", "weight": "notice_weight"})
    products = left.join(right, "word").groupBy("sentence", "notice").agg(F.sum(F.col("weight") * F.col("notice_weight")).alias("cosine"))
    near = products.filter(F.col("cosine") >= LEAST_COSINE).join(known.withColumnRenamed("sentence", "notice"), "notice")
    best = F.min_by(F.struct("license", "cosine"), F.struct(-F.round("cosine", 9), "license"))
    return near.groupBy("sentence").agg(best.alias("best")).select("sentence", "best.*")


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licenses(files: DataFrame, notices: DataFrame | None = None) -> DataFrame:
    """``path``, ``license``, ``found_in`` and ``cosine`` for every file.

    ``files`` has path (parts separated by slashes) and text.  ``found_in`` is
    "file" for a notice in the file itself, the closest one if there are several;
    the directory's path for an inherited licence, the most frequent one if its
    licence files differ; and missing, like the licence, where there is neither.
    Missing texts and paths are allowed; a file without a path inherits nothing.
    Rows that repeat a path count as one file and give one row.
    """
    if notices is None:
        notices = files.sparkSession.createDataFrame(NOTICES, "license string, notice string")
    # A sentence ends at a line break or at a full stop before white space.
    sentences = F.filter(F.split(F.coalesce("text", F.lit("")), r"[\r\n]+|(?<=\.)\s+"), lambda s: F.regexp_like(s, F.lit(CUE)))
    cut = files.select("path", F.length("text").alias("chars"), sentences.alias("sentences"))
    cued = cut.filter(F.size("sentences") > 0).select("path", "chars", F.explode("sentences").alias("sentence"))
    matched = cued.join(match_notices(cued, notices), "sentence")
    closest = F.min_by(F.struct("license", "cosine"), F.struct(-F.round("cosine", 9), "license"))
    own = matched.groupBy("path").agg(
        closest.alias("own"), (F.sum(F.length("sentence")) / F.max("chars")).alias("share")
    )

    named = F.regexp_like(F.regexp_extract("path", r"[^/]*$", 0), F.lit(NAMES))
    holders = own.filter(F.col("path").isNotNull() & (named | (F.col("share") >= NOTICE_SHARE)))
    votes = holders.groupBy(_directory(F.col("path")).alias("holder"), F.col("own.license").alias("license")).agg(F.count("*").alias("n"))
    licensed = votes.groupBy("holder").agg(F.min_by("license", F.struct(-F.col("n"), "license")).alias("license"))

    # Every directory looks at itself and each one above it; the deepest with a licence wins.
    directories = files.filter("path IS NOT NULL").select(_directory(F.col("path")).alias("directory")).distinct()
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    upwards = directories.select("directory", F.explode(F.array_distinct(above)).alias("holder"))
    nearest = upwards.join(licensed, "holder").groupBy("directory").agg(
        F.max_by(F.struct("holder", "license"), F.length("holder")).alias("inherited")
    )

    paths = files.select("path").distinct()
    known = paths.join(own.withColumnRenamed("path", "own_path"), F.col("path").eqNullSafe(F.col("own_path")), "left")
    full = known.withColumn("directory", _directory(F.col("path"))).join(nearest, "directory", "left")
    return full.select(
        "path",
        F.coalesce("own.license", "inherited.license").alias("license"),
        F.when(F.col("own").isNotNull(), "file").otherwise(F.col("inherited.holder")).alias("found_in"),
        F.col("own.cosine").alias("cosine"),
    )
