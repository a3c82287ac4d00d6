"""Find near copies among documents and keep one of each group.

Documents are linked when their sets of word shingles overlap enough.  SetSketch
registers are cut into bands; documents that agree on a whole band fall into one
family, which holds every possible link.  Inside a family the registers estimate
each pair's overlap by likelihood, promising pairs are confirmed on the full sets,
and confirmed links join into groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citymetrics.llm.rows import text_parts
from citymetrics.llm.set_sketch import REGISTERS, jaccard, registers, shingle_set
from citymetrics.operators.components import connected_components
from citymetrics.workspace import stored

#: Words in a shingle, and least overlap of linked documents in percent of the union, unless the caller says otherwise.
SHINGLE_WORDS, LEAST_OVERLAP = 5, 80
#: Registers per band, longest first, and the greatest chance that two sets with the least overlap miss all bands.
BANDS, MOST_MISSED = (4, 2, 1), 1e-6
#: An estimate this many standard errors under the limit rules a pair out.
ESTIMATE_ERRORS = 7
#: Documents and shingles that one side of a comparison holds at most on average.
BLOCK_DOCS, BLOCK_SHINGLES = 512, 400_000


def band_size(least_overlap: int) -> int:
    """Registers per band that leave hardly any pair with the least overlap without a common band."""
    overlap = least_overlap / 100
    for size in BANDS:
        if (1 - overlap**size) ** (REGISTERS // size) <= MOST_MISSED:
            return size
    raise ValueError(f"pairs that overlap by {least_overlap} % cannot be found reliably")


def sketch_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, ``n_shingles``, a fingerprint ``set_key`` of the whole set and its ``registers``."""
    schema = docs.select("doc_id").schema
    ddl = f"doc_id {schema[0].dataType.simpleString()}, n_shingles long, set_key binary, registers binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_parts(batches):
            sets = [shingle_set(t, shingle_words) for t in texts]
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column(part.schema.get_field_index("doc_id")),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_key": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                "registers": pa.array([registers(s).tobytes() for s in sets], pa.binary()),
            })

    return docs.select("doc_id", "text").mapInArrow(run, ddl)


def _families(distinct: DataFrame, band: int) -> DataFrame:
    """node and component: sets that share a band, directly or through others."""
    size = 2 * band
    bands = F.explode(
        F.transform(
            F.sequence(F.lit(0), F.lit(REGISTERS // band - 1)),
            lambda i: F.xxhash64(i, F.expr("registers").substr(i * size + 1, F.lit(size))),
        )
    )
    rows = distinct.select("doc_id", bands.alias("band"))
    shared = rows.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    edges = rows.join(shared.drop("last"), "band").filter("doc_id <> first")
    return connected_components(edges.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))


def _links(table: pa.Table, shingle_words: int, least_overlap: int) -> pa.Table:
    """Links that join the documents of one comparison, as few as connect them.

    Side 0 and side 1 are compared with each other, or side 0 with itself.
    """
    table = table.sort_by("doc_id")
    ids, side = table["doc_id"].to_pylist(), np.array(table["side"])
    sets = [shingle_set(t, shingle_words) for t in table["text"].to_pylist()]
    sketches, sizes = np.array([registers(s) for s in sets]), np.array([len(s) for s in sets])
    limit = least_overlap / 100
    likely_from = limit - ESTIMATE_ERRORS * (limit * (1 - limit) / REGISTERS) ** 0.5
    group = np.arange(len(ids))
    found = []
    columns = np.flatnonzero(side == 1) if side.any() else np.arange(len(ids))
    for i in np.flatnonzero(side == 0):
        others = columns[(group[columns] != group[i]) & ((columns > i) | side.any())]
        # The smaller set must hold enough elements for the overlap at all.
        fit = 100 * np.minimum(sizes[others], sizes[i]) >= least_overlap * np.maximum(sizes[others], sizes[i])
        others = others[fit]
        if not len(others):
            continue
        likely = jaccard(np.broadcast_to(sketches[i], (len(others), REGISTERS)), sizes[i], sketches[others], sizes[others])
        order = np.argsort(-likely)
        for j in others[order][likely[order] >= likely_from]:
            if group[j] == group[i]:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= least_overlap * (sizes[i] + sizes[j] - common):
                found.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def group_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, least_overlap: int = LEAST_OVERLAP) -> DataFrame:
    """doc_id, ``n_shingles``, ``component_id`` (the group's smallest doc_id) and ``kept`` for every document.

    Two documents are linked if their sets of ``shingle_words`` consecutive words
    share at least ``least_overlap`` percent of their union.
    Documents without words link with nothing.  Rows that repeat a doc_id count as
    one document if their texts are equal.  A missing doc_id gives a row with a
    missing component that is kept.
    """
    sketches = stored(sketch_documents(docs, shingle_words), "sketches")
    usable = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    # Equal sets, however many, are represented by their first document from here on.
    first = F.min_by(F.struct("n_shingles", "registers"), "doc_id")
    distinct = usable.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), first.alias("sketch"))
    distinct = stored(distinct.select("set_key", "doc_id", "sketch.*"), "distinct-sets")

    family = _families(distinct, band_size(least_overlap)).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    members = stored(family.join(distinct.select("doc_id", "n_shingles"), "doc_id"), "families")
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    members = members.join(members.groupBy("family").agg(blocks.alias("blocks")), "family")
    # Every two blocks of a family meet once: block i as side 0 with block j >= i as side 1.
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda k: F.struct(F.least(own, k).alias("i"), F.greatest(own, k).alias("j"), (own > k).cast("int").alias("side")),
    )
    places = members.select("doc_id", "family", F.explode(meetings).alias("at")).select("doc_id", "family", "at.*")
    texts = docs.select("doc_id", "text").join(places.hint("merge"), "doc_id").dropDuplicates(["doc_id", "family", "i", "j"])

    def linked(table: pa.Table) -> pa.Table:
        return _links(table, shingle_words, least_overlap)

    links = stored(texts.groupBy("family", "i", "j").applyInArrow(linked, "a long, b long"), "near-links")

    groups = connected_components(links)
    classes = distinct.select("set_key", "doc_id").join(groups, F.col("doc_id") == F.col("node"), "left")
    classes = classes.select("set_key", F.coalesce("component", "doc_id").alias("component"))
    keyed = sketches.withColumn("set_key", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("set_key")))
    return keyed.join(classes, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, least_overlap: int = LEAST_OVERLAP) -> DataFrame:
    """The documents without near copies of an earlier one, with their columns as they were.

    Of rows that repeat a doc_id one stays; rows without a doc_id all stay.
    """
    verdicts = group_near_copies(docs, shingle_words, least_overlap).filter("kept").select(F.col("doc_id").alias("__kept_id")).distinct()
    known = docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    kept = known.join(verdicts, known["doc_id"] == verdicts["__kept_id"], "left_semi")
    return kept.union(docs.filter("doc_id IS NULL"))
