"""Remove passages that an earlier document already has, to the byte.

A byte goes if it lies in LONG equal bytes that also start in a document with a
smaller doc_id.  Every stretch of LONG bytes is filed under the smallest hash of the
short strings in it, so equal stretches meet under one key wherever they stand, and
neighbouring stretches mostly share theirs.  Keys that only one document has drop
out first; the text around the others is gathered by key and judged with a
run-length index.

Documents travel in blocks of bounded size, and keys, strings and verdicts as
compressed arrays per block, so that a passage found in very many documents costs one entry
per block instead of one per pair of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citymetrics.llm.rows import bounded_parts
from citymetrics.llm.run_index import LONG, RunIndex
from citymetrics.workspace import stored

#: Bytes of the strings whose hashes file a stretch, and how many start in it.
SHORT = 28
PLACES = LONG - SHORT + 1
#: Bytes of text in a block, and about how many text bytes share a part of the keys, then of the strings.
#: Every block has a row for every part, so both are as large as a task can hold.
BLOCK_BYTES, KEY_PART_BYTES, STRING_PART_BYTES = 16_000_000, 48_000_000, 12_000_000
#: Small tables are cut into up to so many parts, so that many tasks share the work.
FEW_PARTS = 128
#: Bytes of text that are hashed, and of strings that are indexed, at once: few enough for a processor's cache.
HASH_BYTES, INDEX_BYTES = 300_000, 300_000
#: Owner of a document without an id: after all others.
NOBODY = np.iinfo(np.int64).max - 1


@lru_cache(4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0x9E3779B97F4A7C15
    return tuple(np.cumprod(np.full(1 << bits, b, np.uint64)) for b in (base, pow(base, -1, 1 << 64)))


_BYTE = np.random.default_rng(5).integers(0, 1 << 63, 256, np.uint64)


def _pack(values: np.ndarray | bytes) -> bytes:
    return zstandard.compress(values if isinstance(values, bytes) else values.tobytes(), 7)


def _unpack(data: bytes | pa.Buffer, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def _pack_sorted(values: np.ndarray) -> bytes:
    """Ascending 32-bit numbers as steps, byte by byte: the upper bytes of small steps compress to nothing."""
    return _pack(np.diff(values, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T)


def _unpack_sorted(data: bytes | pa.Buffer) -> np.ndarray:
    steps = np.ascontiguousarray(_unpack(data, np.uint8).reshape(4, -1).T)
    return np.cumsum(steps.view(np.uint32).ravel(), dtype=np.uint32)


class _Hashes:
    """Hashes of any parts of a text, equal for equal bytes wherever they stand."""

    def __init__(self, data: np.ndarray):
        # At least the powers for the usual size, so that all smaller texts share them.
        up, self.down = _powers(max(HASH_BYTES, len(data)).bit_length())
        self.sums = np.concatenate(([np.uint64(0)], np.cumsum(_BYTE[data] * up[: len(data)])))

    def of(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + size] - self.sums[start]) * self.down[start]


def _spans(edges: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Neighbouring items joined up to a size of ``most``; a larger item stays alone.

    ``edges`` holds the sizes summed up, from 0 on.
    """
    a = 0
    while a < len(edges) - 1:
        b = max(a + 1, int(np.searchsorted(edges, edges[a] + most, side="right")) - 1)
        yield a, b
        a = b


class _Runs:
    """Runs of neighbouring stretches with one key in a block.

    ``key``, ``start``, ``size`` (stretches, at most PLACES), and the ``digest`` of all bytes of the run.
    """

    def __init__(self, data: np.ndarray, sizes: np.ndarray):
        edges = np.concatenate(([0], np.cumsum(sizes)))
        found = [self._find(data[edges[a] : edges[b]], sizes[a:b], edges[a]) for a, b in _spans(edges, HASH_BYTES)]
        self.key, self.start, self.size, self.digest = (np.concatenate(c) for c in zip(*found))

    @staticmethod
    def _find(data: np.ndarray, sizes: np.ndarray, offset: int) -> tuple[np.ndarray, ...]:
        n = len(data)
        if n < LONG:
            return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
        hashes = _Hashes(data)
        least = hashes.of(np.arange(n - SHORT + 1), SHORT)
        least = (least ^ (least >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        reach = 1
        while reach * 2 <= PLACES:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        least = np.minimum(least[: n - LONG + 1], least[PLACES - reach :])
        # A stretch must not reach into the next document.
        left = np.repeat(np.cumsum(sizes), sizes)[: len(least)] - np.arange(len(least))
        inside = left >= LONG
        opens = inside & np.concatenate(([True], (np.diff(least) != 0) | ~inside[:-1]))
        closes = np.flatnonzero(inside & np.concatenate((opens[1:] | ~inside[1:], [True])))
        start = np.flatnonzero(opens)
        size = closes - start + 1
        pieces = -(-size // PLACES)
        which = np.repeat(np.arange(len(start)), pieces)
        part = np.arange(len(which)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = start[which] + part * PLACES
        size = np.minimum(size[which] - part * PLACES, PLACES)
        return least[start], start + offset, size, hashes.of(start, size + LONG - 1)


def _groups(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each distinct value of a sorted array with its range."""
    edges = np.flatnonzero(np.concatenate(([True], np.diff(values) != 0, [True]))) if len(values) else np.zeros(1, int)
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        yield int(values[a]), slice(a, b)


def _block(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    doc_ids = pa.concat_arrays([p.column(0) for p in parts])
    texts = [x or b"" for p in parts for x in p.column(1).to_pylist()]
    data = b"".join(texts)
    name = xxhash.xxh3_64_intdigest(data + repr(doc_ids.to_pylist()).encode()) >> 1
    return pa.RecordBatch.from_pydict({
        "block": pa.array([name], pa.int64()),
        "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
        "sizes": pa.array([[len(t) for t in texts]], pa.list_(pa.int64())),
        "length": pa.array([len(data)], pa.int64()),
        "data": pa.array([_pack(data)], pa.binary()),
    })


def _blocks(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, length = [], 0
        for batch in batches:
            sizes = pc.binary_length(batch.column(1)).fill_null(0).to_pylist()
            for part in bounded_parts(batch, sizes, BLOCK_BYTES):
                size = pc.sum(pc.binary_length(part.column(1))).as_py() or 0
                if held and length + size > BLOCK_BYTES:
                    yield _block(held)
                    held, length = [], 0
                held.append(part)
                length += size
        if held:
            yield _block(held)

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "block long, doc_ids array<long>, sizes array<long>, length long, data binary")


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray]]:
    """Each block's row, text bytes, document sizes and owners."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {n: batch.column(c)[i] for c, n in enumerate(batch.schema.names)}
            owners = row["doc_ids"].values.fill_null(NOBODY).to_numpy(zero_copy_only=False)
            yield row, _unpack(row["data"].as_buffer(), np.uint8), row["sizes"].values.to_numpy(), owners


def _shared_keys(blocks: DataFrame, parts: int) -> DataFrame:
    """Per block, its keys that another document has too, as codes: part in the upper and a digest in the lower half.

    Two keys with one digest are taken for shared, which only adds text to compare.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, data, sizes, owners in _opened(batches):
            runs = _Runs(data, sizes)
            code, owner = _codes(runs.key, parts), np.repeat(owners, sizes)[runs.start]
            order = np.argsort(code, kind="stable")
            code, owner = code[order], owner[order]
            first = np.flatnonzero(np.concatenate(([True], np.diff(code) != 0))) if len(code) else np.empty(0, int)
            many = np.minimum.reduceat(owner, first) != np.maximum.reduceat(owner, first) if len(first) else np.empty(0, bool)
            code = code[first]
            out = [(p, _pack_sorted(code[s].astype(np.uint32)), many[s].tobytes()) for p, s in _groups(code >> np.uint64(32))]
            columns = list(zip(*out)) or [(), (), ()]
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(columns[0], pa.int64()),
                "block": pa.array([row["block"].as_py()] * len(out), pa.int64()),
                "keys": pa.array(columns[1], pa.binary()),
                "many": pa.array(columns[2], pa.binary()),
            })

    def shared(table: pa.Table) -> pa.Table:
        lists = [_unpack_sorted(k) for k in table["keys"].to_pylist()]
        many = [np.frombuffer(m, bool) for m in table["many"].to_pylist()]
        found, counts = np.unique(np.concatenate([*lists, *[k[m] for k, m in zip(lists, many)]]), return_counts=True)
        found = found[counts > 1]
        part = np.uint64(table["part"][0].as_py()) << np.uint64(32)
        codes = [(k[np.isin(k, found, assume_unique=True)].astype(np.uint64) | part).tobytes() for k in lists]
        return pa.table({"block": table["block"], "codes": pa.array(codes, pa.binary())})

    rows = blocks.mapInArrow(keys, "part long, block long, keys binary, many binary")
    return rows.groupBy("part").applyInArrow(shared, "block long, codes binary")


def _codes(key: np.ndarray, parts: int) -> np.ndarray:
    key = key.astype(np.uint64)
    return (key % np.uint64(parts)) << np.uint64(32) | key >> np.uint64(32)


def _strings(blocks: DataFrame, shared: DataFrame, parts: int, string_parts: int) -> DataFrame:
    """The text around shared keys: per block and part, distinct strings and every place they stand at."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, data, sizes, owners in _opened(batches):
            runs = _Runs(data, sizes)
            known = np.frombuffer(b"".join(row["codes"].as_py()), np.uint64)
            chosen = np.flatnonzero(np.isin(_codes(runs.key, parts), known))
            part = runs.key[chosen].astype(np.uint64) // np.uint64(parts) % np.uint64(string_parts)
            chosen = chosen[np.argsort(part, kind="stable")]
            part = np.sort(part)
            start, length, owner = runs.start[chosen], runs.size[chosen] + LONG - 1, np.repeat(owners, sizes)[runs.start[chosen]]
            digest = runs.digest[chosen]
            for p, s in _groups(part):
                _, first, which = np.unique(digest[s], return_index=True, return_inverse=True)
                a, size = start[s][first], length[s][first]
                at = np.repeat(a - np.cumsum(size) + size, size) + np.arange(size.sum())
                # Hashes do not compress: keys are cut to half, which only joins a few, and digests are taken again later.
                columns = {
                    "keys": runs.key[chosen[s]][first].astype(np.uint32), "lengths": size.astype(np.int32), "text": data[at],
                    "which": which.astype(np.int32), "places": np.diff(start[s], prepend=0).astype(np.int32), "owners": np.diff(owner[s], prepend=0),
                }
                packed = {n: pa.array([_pack(v)], pa.binary()) for n, v in columns.items()}
                yield pa.RecordBatch.from_pydict({"part": pa.array([p], pa.int64()), "block": pa.array([row["block"].as_py()], pa.int64())} | packed)

    found = shared.groupBy("block").agg(F.collect_list("codes").alias("codes"))
    schema = "part long, block long, keys binary, lengths binary, text binary, which binary, places binary, owners binary"
    return blocks.join(found, "block").mapInArrow(cut, schema)


def _first_owners(texts: np.ndarray, start: np.ndarray, size: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For strings given by their places in ``texts``: the first owner of each of their stretches."""
    ends = np.cumsum(size + 1) - 1
    text = np.zeros(ends[-1] + 1, np.int16)
    inside = np.ones(len(text), bool)
    inside[ends] = False
    text[inside] = texts[np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())].astype(np.int16) + 1
    return RunIndex(text, ends, owners).first_owners()


def _judge(table: pa.Table) -> pa.Table:
    """Per block, the places of strings and a bit for each stretch in them that an earlier document has."""
    read = lambda name, kind: [_unpack(b, kind) for b in table[name].to_pylist()]
    which, owners = read("which", np.int32), [np.cumsum(steps) for steps in read("owners", np.int64)]
    sizes, parts = read("lengths", np.int32), read("text", np.uint8)
    digests = [_Hashes(t).of(np.cumsum(n) - n, n) for t, n in zip(parts, sizes)]
    lengths, texts = np.concatenate(sizes).astype(np.int64), np.concatenate(parts)
    distinct, first, number = np.unique(np.concatenate(digests), return_index=True, return_inverse=True)
    numbers = [number[b:][w] for b, w in zip(np.cumsum([0, *map(len, digests)]), which)]
    least = np.full(len(distinct), np.iinfo(np.int64).max)
    for n, o in zip(numbers, owners):
        np.minimum.at(least, n, o)
    stretches = lengths[first] - LONG + 1
    found = np.where(np.arange(PLACES) < stretches[:, None], least[:, None], np.iinfo(np.int64).max)

    # A key with one string only needs no index: all its stretches have the string's first owner.
    _, key, strings = np.unique(np.concatenate(read("keys", np.uint32))[first], return_inverse=True, return_counts=True)
    varied = np.flatnonzero(strings[key] > 1)
    varied = varied[np.argsort(key[varied], kind="stable")]
    # Equal stretches have equal keys, so strings are indexed a few keys at a time.
    edges = np.concatenate(([0], np.flatnonzero(np.diff(key[varied], append=-1)) + 1))
    held = np.concatenate(([0], np.cumsum(lengths[first[varied]])))
    for a, b in _spans(held[edges], INDEX_BYTES):
        some = varied[edges[a] : edges[b]]
        owner = _first_owners(texts, (np.cumsum(lengths) - lengths)[first[some]], lengths[first[some]], least[some])
        found[some, : owner.shape[1]] = owner
    bit = np.int64(1) << np.arange(PLACES)
    masks = [((found[n] < o[:, None]) @ bit) for n, o in zip(numbers, owners)]
    return pa.table({"block": table["block"], "places": table["places"], "masks": pa.array([_pack(m) for m in masks], pa.binary())})


def _without_repeats(doc_ids: pa.Array, sizes: np.ndarray, data: np.ndarray, opens: np.ndarray) -> pa.RecordBatch:
    """What is left of documents when the stretches that start at ``opens`` are removed."""
    passed = np.cumsum(opens)
    passed[LONG:] -= passed[:-LONG].copy()
    gone = passed > 0
    edges = np.concatenate(([0], np.cumsum(sizes)))
    begins = gone & np.concatenate(([True], ~gone[:-1]))[: len(gone)]
    begins[edges[:-1][sizes > 0]] = gone[edges[:-1][sizes > 0]]
    count = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[edges])
    kept = data[~gone].tobytes()
    removed = count(gone)
    cuts = np.concatenate(([0], np.cumsum(sizes - removed))).tolist()
    return pa.RecordBatch.from_pydict({
        "doc_id": doc_ids,
        "n_bytes": pa.array(sizes, pa.int64()),
        "n_removed": pa.array(removed, pa.int64()),
        "n_spans": pa.array(count(begins), pa.int64()),
        "kept": pa.array([kept[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary()),
    })


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and the ``kept`` bytes of every document.

    A missing text counts as empty.  Documents with one doc_id are not earlier than
    each other, so repeated rows leave each other alone; documents without an id
    come after all others.  ``kept`` is binary, as a cut can fall inside a character.
    """
    blocks = stored(_blocks(docs), "passage-blocks")
    total = blocks.agg(F.sum("length")).first()[0] or 0
    few = min(FEW_PARTS, total // 2_000_000)
    parts, string_parts = (max(few, total // size) + 1 for size in (KEY_PART_BYTES, STRING_PART_BYTES))
    strings = _strings(blocks, _shared_keys(blocks, parts), parts, string_parts)
    verdicts = strings.groupBy("part").applyInArrow(_judge, "block long, places binary, masks binary")
    verdicts = verdicts.groupBy("block").agg(F.collect_list(F.struct("places", "masks")).alias("verdicts"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, data, sizes, _ in _opened(batches):
            opens = np.zeros(len(data), bool)
            verdicts = row["verdicts"].as_py() or ()
            if verdicts:
                places = np.concatenate([np.cumsum(_unpack(v["places"], np.int32)) for v in verdicts])
                masks = np.concatenate([_unpack(v["masks"], np.int64) for v in verdicts])
                for i in range(PLACES):
                    opens[places[masks >> i & 1 == 1] + i] = True
            edges = np.concatenate(([0], np.cumsum(sizes)))
            for a, b in _spans(edges, HASH_BYTES):
                yield _without_repeats(row["doc_ids"].values[a:b], sizes[a:b], data[edges[a] : edges[b]], opens[edges[a] : edges[b]])

    return blocks.join(verdicts, "block", "left").mapInArrow(finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
