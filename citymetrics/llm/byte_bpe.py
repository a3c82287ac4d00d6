"""Byte-level BPE encoding and decoding of whole documents.

Text is first cut into pieces (words with their leading space, numbers, marks,
white space, English contractions), then each piece is merged on its own by the
ranks of a vocabulary.  The cuts are found without a regular expression: every
character becomes a transition function of a small automaton, and because such
functions compose associatively, a doubling scan over whole arrays yields the
automaton's state at every character at once.  Pieces repeat a lot, so each
distinct one is merged once and its ids are cached.
"""

from __future__ import annotations

import base64
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from citymetrics.llm.rows import bounded_parts, kept_columns, schema_with, text_parts

#: Pieces whose ids a worker remembers before it starts afresh.
CACHED_PIECES = 400_000

# Character classes.  Letters that can end a contraction ('s 't 'm 'd 're 've 'll) have their own.
MARK, LETTER, DIGIT, BLANK, SPACE, QUOTE, END, STMD, RV, ELL, E = range(11)
LETTERS = (LETTER, STMD, RV, ELL, E)

# States: what the character before belongs to.
FRESH, IN_WORD, IN_NUMBER, IN_MARKS, AFTER_BLANK, AFTER_SPACE, AT_QUOTE, QUOTE_RV, QUOTE_L, CONTRACTED = range(10)

#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _next_state(state: int, kind: int) -> int:
    if kind in LETTERS:
        if state == AT_QUOTE:
            return {STMD: CONTRACTED, RV: QUOTE_RV, ELL: QUOTE_L}.get(kind, IN_WORD)
        if (state, kind) in ((QUOTE_RV, E), (QUOTE_L, ELL)):
            return CONTRACTED
        return IN_WORD
    if kind == QUOTE:
        # An apostrophe opens a piece unless it continues a run of marks or follows a space.
        return IN_MARKS if state in (IN_MARKS, AFTER_SPACE, AT_QUOTE) else AT_QUOTE
    return {DIGIT: IN_NUMBER, MARK: IN_MARKS, BLANK: AFTER_BLANK, SPACE: AFTER_SPACE, END: FRESH}[kind]


def _opens_piece(state: int, kind: int, following: int) -> bool:
    if kind == END:
        return True
    if kind in LETTERS:
        if state == AT_QUOTE:
            return not (kind == STMD or (kind, following) in ((RV, E), (ELL, ELL)))
        return state not in (IN_WORD, AFTER_SPACE, QUOTE_RV, QUOTE_L)
    if kind == DIGIT:
        return state not in (IN_NUMBER, AFTER_SPACE)
    if kind in (MARK, QUOTE):
        return state not in (IN_MARKS, AFTER_SPACE, AT_QUOTE)
    # White space: a run leaves its last character to what follows it.
    return state not in (AFTER_BLANK, AFTER_SPACE) or following not in (BLANK, SPACE, END)


@lru_cache(1)
def _automaton() -> tuple[np.ndarray, ...]:
    """Class of every code point, and the automaton's transition functions under composition.

    Functions are numbered; ``product[f, g]`` is "first f, then g", and
    ``settled[f]`` the state a function always ends in, or -1 if that depends on
    where it starts.
    """
    kinds = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        major = unicodedata.category(chr(code))[0]
        if major in "LN":
            kinds[code] = LETTER if major == "L" else DIGIT
    kinds[WHITE_SPACE] = BLANK
    for chars, kind in ((" ", SPACE), ("'", QUOTE), ("stmd", STMD), ("rv", RV), ("l", ELL), ("e", E)):
        kinds[[ord(c) for c in chars]] = kind

    by_kind = [tuple(_next_state(s, k) for s in range(10)) for k in range(11)]
    known = list(dict.fromkeys(by_kind))
    for f in known:  # grows while it is read, until no new function appears
        known += [h for g in by_kind if (h := tuple(g[s] for s in f)) not in known]
    number = {f: i for i, f in enumerate(known)}
    product = np.array([[number[tuple(g[s] for s in f)] for g in known] for f in known], np.uint8)
    settled = np.array([f[0] if len(set(f)) == 1 else -1 for f in known], np.int8)
    opens = np.array([[[_opens_piece(s, k, n) for n in range(11)] for k in range(11)] for s in range(10)])
    return kinds, np.array([number[f] for f in by_kind], np.uint8), product, settled, opens


def piece_bounds(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """The texts joined, each followed by one separator, its code points, and where pieces open.

    A separator opens a piece of its own, which belongs to no text.
    """
    kinds, by_kind, product, settled, opens = _automaton()
    joined = "\n".join(texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = kinds[codes]
    kind[np.cumsum([len(t) + 1 for t in texts]) - 1] = END
    scan, reach = by_kind[np.concatenate(([END], kind[:-1]))], 1
    while (settled[scan] < 0).any():
        scan = np.concatenate((scan[:reach], product[scan[:-reach], scan[reach:]]))
        reach *= 2
    return joined, codes, np.flatnonzero(opens[settled[scan], kind, np.append(kind[1:], END)])


@lru_cache(2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd 64-bit number and of its inverse, for 2^bits places."""
    base = 0x9E3779B97F4A7C15
    return tuple(np.cumprod(np.full(1 << bits, b, np.uint64)) for b in (base, pow(base, -1, 1 << 64)))


def piece_keys(codes: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of every piece but the last, equal for equal pieces wherever they stand."""
    up, down = _powers(len(codes).bit_length())
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    mixed *= up[: len(codes)]
    before = np.concatenate(([np.uint64(0)], np.cumsum(mixed)))[opens]
    return np.diff(before) * down[opens[:-1]]


class Vocabulary:
    """Merge ranks of a byte-level vocabulary, with a bounded cache of merged pieces."""

    def __init__(self, ranks_file: bytes):
        pairs = [line.split() for line in ranks_file.splitlines() if line.strip()]
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.lengths = np.zeros(max(ranks.values(), default=-1) + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]
        self.bytes = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)
        # Its pattern takes a whole string as one piece, so only the merging is left to the library.
        self.merge = tiktoken.Encoding("pieces", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._forget()

    def _forget(self) -> None:
        #: Piece fingerprint to its number; piece number n has the ids from starts[n] to starts[n + 1].
        self.numbers: dict[int, int] = {}
        self.starts, self.ids = np.zeros(1, np.int64), np.empty(0, np.int32)

    def _learn(self, pieces: dict[int, str]) -> None:
        merged = [self.merge(p) for p in pieces.values()]
        self.numbers.update(zip(pieces, range(len(self.numbers), len(self.numbers) + len(pieces))))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum([len(m) for m in merged])))
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(merged), np.int32)))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and how many each text has."""
        if not texts:
            return np.empty(0, np.int32), np.empty(0, np.int64)
        joined, codes, opens = piece_bounds(texts)
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        if len(self.numbers) > CACHED_PIECES:
            self._forget()
        keys, first, which = np.unique(piece_keys(codes, opens), return_index=True, return_inverse=True)
        keys = keys.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.numbers]
        if new:
            a, b = opens[first[new]].tolist(), opens[first[new] + 1].tolist()
            self._learn({keys[i]: joined[x:y] for i, x, y in zip(new, a, b)})
        number = np.fromiter(map(self.numbers.__getitem__, keys), np.int64, len(keys))[which]
        start, size = self.starts[number], self.starts[number + 1] - self.starts[number]
        # The separators between the texts are pieces too, without ids.
        size[np.searchsorted(opens, ends[:-1])] = 0
        total = np.concatenate(([0], np.cumsum(size)))
        ids = self.ids[np.repeat(start - total[:-1], size) + np.arange(total[-1])]
        return ids, np.diff(total[np.searchsorted(opens, ends)], prepend=0)

    def decode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bytes of all ids on end, and where each id's bytes end."""
        size = self.lengths[ids]
        ends = np.cumsum(size)
        start = (np.cumsum(self.lengths) - self.lengths)[ids]
        return self.bytes[np.repeat(start - ends + size, size) + np.arange(size.sum())].tobytes(), ends


@lru_cache(2)
def _vocabulary(ranks_file: bytes) -> Vocabulary:
    return Vocabulary(ranks_file)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Replace the column ``text`` by the documents' tokens.

    ``token_ids`` are the ids, ``token_ends`` the offset in the text's UTF-8 bytes
    at which each token ends.  ``ranks_path`` is a file of base64 tokens and
    ranks.  A missing or empty text has no tokens; repeated rows are encoded
    alike; input columns named like the two new ones are replaced.
    """
    with open(ranks_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())  # the vocabulary's size is fixed
    schema = schema_with(docs, "token_ids array<int>, token_ends array<int>", without=("text",))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks.value)
        for part, texts in text_parts(batches):
            ids, sizes = vocabulary.encode(texts)
            ends = np.cumsum(vocabulary.lengths[ids])
            before = np.concatenate(([0], ends))[np.cumsum(sizes) - sizes]
            ends = (ends - np.repeat(before, sizes)).astype(np.int32)
            columns = kept_columns(part, schema) | {"token_ids": _lists(ids, sizes), "token_ends": _lists(ends, sizes)}
            yield pa.RecordBatch.from_pydict({n: columns[n] for n in schema.names})

    return docs.mapInArrow(run, schema)


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """Replace ``token_ids`` (and ``token_ends``, if there) by the ``text`` they encode.

    Missing ids give an empty text.  Ids cut in the middle of a character decode
    with the replacement character there.
    """
    with open(ranks_path, "rb") as f:
        ranks = tokens.sparkSession.sparkContext.broadcast(f.read())
    schema = schema_with(tokens, "text string", without=("token_ids", "token_ends"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks.value)
        for batch in batches:
            at = batch.schema.get_field_index("token_ids")
            for part in bounded_parts(batch, batch.column(at).value_lengths().fill_null(0).to_pylist()):
                ids = part.column(at)
                data, ends = vocabulary.decode(ids.flatten().to_numpy(zero_copy_only=False))
                sizes = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                edges = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(sizes)))].tolist()
                texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(edges, edges[1:])]
                columns = kept_columns(part, schema) | {"text": pa.array(texts, pa.string())}
                yield pa.RecordBatch.from_pydict({n: columns[n] for n in schema.names})

    return tokens.mapInArrow(run, schema)
