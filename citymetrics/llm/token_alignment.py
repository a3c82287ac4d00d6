"""Align the tokens that two tokenizers cut the same text into.

A byte-level BPE and a sentence-piece vocabulary rarely cut at the same places.  Where
tokens of both end at the same byte, the text can be cut into groups that hold the same
bytes in both vocabularies.  Groups are found for many texts at once by pointer
jumping: every token points to the overlapping token that reaches farthest to the
right, and pointers are replaced by the pointers they lead to until each one holds the
last token of its group.

How often two ids overlap in the whole corpus tells which ids correspond.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from citymetrics.llm.rows import bounded_parts, kept_columns, schema_with, text_parts
from citymetrics.workspace import stored

#: How byte-level BPE cuts text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct id pairs of single documents that are counted together.
BLOCK_LINKS = 2_000_000


def _byte_level_tokens(tokenizer_json: bytes) -> dict[bytes, int]:
    """Bytes and id of every token of a byte-level BPE file.

    The file writes a byte as the character of the same number if that is visible, and
    the others as characters from 256 on.
    """
    model = json.loads(tokenizer_json)["model"]
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("tokens must be numbered in the order of their merges")
    return {bytes(map(byte_of.__getitem__, token)): number for token, number in model["vocab"].items()}


class TokenizerPair:
    """Both tokenizers; ``lengths`` has the number of bytes of each of their tokens."""

    def __init__(self, tokenizer_json: bytes, piece_model: bytes):
        tokens = _byte_level_tokens(tokenizer_json)
        self._a = tiktoken.Encoding("a", pat_str=PIECES, mergeable_ranks=tokens, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self._a_bytes = {number: token for token, number in tokens.items()}
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._b_bytes = [
            bytes([int(p[3:-1], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        a_lengths = [len(self._a_bytes.get(i, b"")) for i in range(max(self._a_bytes) + 1)]
        # Every id as text, followed by a comma or by what ends the side's part of a group.
        self.spelt = [[f"{i}{mark}" for i in range(n) for mark in (",", end)] for n, end in ((len(a_lengths), "|"), (len(pieces), ";"))]
        self.lengths = np.array(a_lengths), np.array([len(p) for p in self._b_bytes])

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of both, or none at all unless the tokens of both spell a space and the text."""
        whole = f" {text}".encode("utf-8", "surrogatepass")
        b = self._b.encode(text)
        if not b or b"".join(map(self._b_bytes.__getitem__, b)) != whole:
            return [], []
        a = self._a.encode_ordinary(f" {text}")
        return (a, b) if b"".join(map(self._a_bytes.__getitem__, a)) == whole else ([], [])


@lru_cache(2)
def _tokenizers(tokenizer_json: bytes, piece_model: bytes) -> TokenizerPair:
    return TokenizerPair(tokenizer_json, piece_model)


def group_numbers(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token, given where the tokens of both sides end (the last ones together)."""
    n = len(a_ends)
    # The overlapping token that reaches farthest holds a token's last byte; the B token that no A token outreaches is the last.
    reaches = np.searchsorted(a_ends, b_ends)
    itself = np.arange(n, n + len(b_ends))
    follows = np.concatenate((n + np.searchsorted(b_ends, a_ends), np.where(a_ends[reaches] > b_ends, reaches, itself)))
    while not np.array_equal(farther := follows[follows], follows):
        follows = farther
    last = follows[n:] == itself
    group = (np.cumsum(last) - 1)[follows - n]
    return group[:n], group[n:]


def _lists(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values if isinstance(values, pa.Array) else pa.array(values))


def _written(pair: TokenizerPair, ids: list[np.ndarray], group: list[np.ndarray], n_groups: np.ndarray) -> list[str]:
    """The alignment of each text as ``a,a|b;a|b,b``, given how many groups each text has."""
    spelt = []
    for side in (0, 1):
        last = np.append(np.diff(group[side]) > 0, True)
        spelt.append(list(map(pair.spelt[side].__getitem__, (ids[side] * 2 + last).tolist())))
    # Both sides of a group follow each other.
    order = np.argsort(np.concatenate((group[0] * 2, group[1] * 2 + 1)), kind="stable")
    parts = list(map((spelt[0] + spelt[1]).__getitem__, order.tolist()))
    edges = np.concatenate(([0], np.cumsum(n_groups)))
    cuts = (np.searchsorted(group[0], edges) + np.searchsorted(group[1], edges)).tolist()
    return ["".join(parts[x:y])[:-1] for x, y in zip(cuts, cuts[1:])]


def _aligned(pair: TokenizerPair, texts: list[str]) -> dict[str, pa.Array]:
    """The new columns for some texts, which are laid end to end so that all are aligned at once."""
    encoded = [pair.encode(t) for t in texts]
    sizes = [np.array([len(e[side]) for e in encoded]) for side in (0, 1)]
    ids = [np.fromiter(chain.from_iterable([e[side] for e in encoded]), np.int64, sizes[side].sum()) for side in (0, 1)]
    ends = [np.cumsum(lengths[i]) for lengths, i in zip(pair.lengths, ids)]
    group = group_numbers(*ends)
    text = np.repeat(np.arange(len(texts)), sizes[1])
    n_groups = np.bincount(text[np.flatnonzero(np.diff(group[1], prepend=-1))], minlength=len(texts))
    # Between two neighbouring ends of either side lies the overlap of exactly one pair.
    cut = np.zeros((2, ends[0][-1] + 1 if len(ends[0]) else 1), bool)
    for side in (0, 1):
        cut[side, ends[side]] = True
    stretch = np.flatnonzero(cut[0] | cut[1])
    a, b = (np.cumsum(c)[stretch] - c[stretch] for c in cut)
    n_a, n_b = map(len, pair.lengths)
    links, n = np.unique((text[b] * n_a + ids[0][a]) * n_b + ids[1][b], return_counts=True)
    links, b_id = np.divmod(links, n_b)
    owner, a_id = np.divmod(links, n_a)
    listed = pa.StructArray.from_arrays([pa.array(a_id.astype(np.int32)), pa.array(b_id.astype(np.int32)), pa.array(n)], ["a", "b", "n"])
    return {
        "n_a": pa.array(sizes[0]),
        "n_b": pa.array(sizes[1]),
        "n_groups": pa.array(n_groups),
        "alignment": pa.array(_written(pair, ids, group, n_groups), pa.string()),
        "links": _lists(listed, np.bincount(owner, minlength=len(texts))),
    }


def align_tokens(docs: DataFrame, tokenizer_json: str, piece_model: str) -> DataFrame:
    """Replace the column ``text`` by how the tokens of both vocabularies correspond.

    Side a is the byte-level BPE file ``tokenizer_json``, side b the sentence-piece file
    ``piece_model``.  ``alignment`` lists the ids of each smallest stretch of text at
    whose end tokens of both end, as ``a,a|b;a|b,b``; ``n_a``, ``n_b`` and ``n_groups``
    count tokens and stretches.  ``links`` counts, for every
    pair of ids, how many of their tokens overlap in the text.  Both vocabularies see
    the text behind a space, as the second adds one; special tokens in a text are
    plain text.  A text that is missing, empty or not spelt out by both sides has
    no tokens.  Repeated rows are aligned alike, and input columns
    named like the new ones are replaced.
    """
    context = docs.sparkSession.sparkContext
    files = []
    for path in (tokenizer_json, piece_model):
        with open(path, "rb") as f:
            files.append(context.broadcast(f.read()))  # vocabularies have a fixed size
    added = "n_a long, n_b long, n_groups long, alignment string, links array<struct<a int, b int, n long>>"
    schema = schema_with(docs, added, without=("text",))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _tokenizers(*[f.value for f in files])
        arrow = to_arrow_schema(schema)
        for part, texts in text_parts(batches):
            columns = kept_columns(part, schema) | _aligned(pair, texts)
            yield pa.RecordBatch.from_arrays([columns[n].cast(arrow.field(n).type) for n in schema.names], schema=arrow)

    return docs.mapInArrow(run, schema)


def _blocks(aligned: DataFrame) -> DataFrame:
    """Rows packed into blocks, each with the distinct id pairs of its rows and their links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("links")
            for part in bounded_parts(batch, batch.column(at).value_lengths().fill_null(0).to_pylist(), BLOCK_LINKS):
                links = part.column(at).flatten()
                a, b, n = (links.field(i).to_numpy() for i in range(3))
                pairs, place = np.unique(a.astype(np.int64) << 32 | b, return_inverse=True)
                sizes = part.column(at).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                rest = [i for i in range(part.num_columns) if i != at]
                rows = pa.RecordBatch.from_arrays(
                    [*[part.column(i) for i in rest], _lists(place.astype(np.int32), sizes), _lists(n, sizes)],
                    names=[str(i) for i in range(part.num_columns + 1)],
                )
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                    writer.write_batch(rows)
                packed = sink.getvalue().to_pybytes()
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([xxhash.xxh3_64_intdigest(packed) >> 1], pa.int64()),
                    "rows": pa.array([packed], pa.binary()),
                    "pairs": pa.array([pairs], pa.list_(pa.int64())),
                    "counts": pa.array([np.bincount(place, n, len(pairs)).astype(np.int64)], pa.list_(pa.int64())),
                })

    return aligned.mapInArrow(run, "block long, rows binary, pairs array<long>, counts array<long>")


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Replace the column ``links`` by how common its id pairs are in all rows.

    ``count_sum`` adds up the corpus-wide count of every link's id pair, ``n_best`` is
    the number of links whose pair is the most frequent one for its ``b`` id, ties
    included.  Rows without links have zeros.

    Rows are packed into blocks that list each of their id pairs once, so what is
    shuffled grows with the vocabularies' overlap in a block, not with the text.
    """
    blocks = stored(_blocks(aligned), "linked-blocks")
    entries = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "entry"))
    # Equal blocks share an id; each of them counts.
    totals = entries.groupBy(F.col("entry.pairs").alias("pair")).agg(F.sum("entry.counts").alias("count"))
    totals = stored(totals.withColumn("b", F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))), "linked-pairs")
    best = totals.groupBy("b").agg(F.max("count").alias("most"))
    known = totals.join(best, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    wanted = entries.select("block", "place", F.col("entry.pairs").alias("pair")).distinct()
    answers = wanted.join(known, "pair").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "count", "best"))).alias("known"))
    answers = answers.select("block", F.col("known.count").alias("count"), F.col("known.best").alias("best"))
    schema = schema_with(aligned, "n_best long, count_sum long", without=("links",))
    others = [n for n in aligned.columns if n != "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in batches:
            for packed, count, best in zip(*batch.columns):
                with pa.ipc.open_stream(packed.as_buffer()) as reader:
                    rows = reader.read_next_batch()
                place, n = (rows.column(len(others) + i).flatten().to_numpy() for i in range(2))
                owner = np.repeat(np.arange(rows.num_rows), rows.column(len(others)).value_lengths().to_numpy())
                columns = dict(zip(others, rows.columns))
                for name, worth in (("n_best", best), ("count_sum", count)):
                    each = worth.values.to_numpy(zero_copy_only=False).astype(np.int64) if worth.is_valid else np.zeros(1, np.int64)
                    added = np.zeros(rows.num_rows, np.int64)
                    np.add.at(added, owner, each[place] * n)
                    columns[name] = pa.array(added)
                yield pa.RecordBatch.from_arrays([columns[n].cast(arrow.field(n).type) for n in schema.names], schema=arrow)

    return blocks.join(answers, "block", "left").select("rows", "count", "best").mapInArrow(run, schema)
