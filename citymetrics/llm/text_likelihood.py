"""Score whole documents by their likelihood under a language model learnt from the corpus.

Documents are gathered into blocks inside each task.  A block has its own list of
distinct words, so that corpus-wide counts reach it through one small table keyed
by word and block instead of one row per word of the text.  A gated recurrent model
learns from every block: each task trains a copy on its own blocks, and the copies'
weights are averaged between rounds.  It then reads every document of a block from
start to end.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citymetrics.llm.recurrent_model import ENDINGS, FREQUENT, RecurrentModel
from citymetrics.llm.rows import text_parts
from citymetrics.workspace import stored

#: The blocks are dealt into this many rounds of training; each block is read in one of them.
ROUNDS = 4
#: Characters of text in a block.
BLOCK_CHARS = 8_000_000
#: Key of the token that ends every document.
END = 0
BLOCK = (
    "block long, doc_ids array<long>, learns array<boolean>, sizes array<int>, words array<long>, counts array<long>, tokens binary"
)


def word_keys(words: list[bytes]) -> np.ndarray:
    """A 64-bit key for each lower-cased word; the lowest bits tell the word's ending.  The empty word is END."""
    key = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    ending = np.fromiter(map(xxhash.xxh32_intdigest, [w[-3:] for w in words]), np.uint64, len(words))
    key = key // np.uint64(ENDINGS) * np.uint64(ENDINGS) + ending % np.uint64(ENDINGS)
    return np.where(np.fromiter(map(bool, words), bool, len(words)), key, np.uint64(END)).view(np.int64)


def _blocks(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text, learns) packed into blocks of token numbers and distinct words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_parts(batches, most=BLOCK_CHARS):
            ids, _, learns = part.columns
            # Words are numbered as they appear, so that only distinct ones need a key.
            number = defaultdict(count().__next__)
            read = [[*(t or "").encode("utf-8", "surrogatepass").lower().split(), b""] for t in texts]
            sizes = np.array([len(r) for r in read], np.int32)
            tokens = np.fromiter(map(number.__getitem__, chain.from_iterable(read)), np.int32, sizes.sum())
            words = word_keys(list(number))
            counted = np.repeat(np.array(learns.fill_null(True)), sizes)
            row = {
                "block": [xxhash.xxh3_64_intdigest(tokens.tobytes() + words.tobytes() + repr(ids[0].as_py()).encode()) >> 1],
                "doc_ids": [ids],
                "learns": [learns],
                "sizes": [sizes],
                "words": [words],
                "counts": [np.bincount(tokens[counted], minlength=len(words))],
                "tokens": [tokens.tobytes()],
            }
            types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), *[pa.list_(pa.int64())] * 2, pa.binary()]
            yield pa.RecordBatch.from_pydict({n: pa.array(v, t) for (n, v), t in zip(row.items(), types)})

    return docs.mapInArrow(run, BLOCK)


class _Symbols:
    """Turns word keys into the recurrent model's symbols, and knows the weight of words within an ending."""

    def __init__(self, top: np.ndarray, ending_weight: np.ndarray):
        order = np.argsort(top)
        self.keys, self.numbers, self.ending_weight = top[order], order, ending_weight

    def of(self, keys: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.numbers[place], FREQUENT + keys % ENDINGS)


def _train(model: RecurrentModel, symbols: _Symbols, blocks: DataFrame) -> None:
    """Teach the model all learning documents of the blocks.

    A part of the weights is averaged by how often each task's documents use it, so
    words and languages that few tasks hold are not diluted by the others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(len(model.parts()), np.int64)

        def learnt() -> Iterator[np.ndarray]:
            for batch in batches:
                for learns, sizes, words, tokens in zip(*batch.columns):
                    kept = np.repeat(learns.values.to_numpy(zero_copy_only=False), sizes.values.to_numpy())
                    read = symbols.of(words.values.to_numpy())[np.frombuffer(tokens.as_py(), np.int32)[kept]]
                    uses[:] += model.uses(read)
                    yield read

        model.train(learnt())
        used, parts = np.flatnonzero(uses), model.parts()
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(used, pa.int32()),
            "uses": pa.array(uses[used], pa.float64()),
            "weights": pa.array([parts[i].ravel() for i in used], pa.list_(pa.float32())),
        })

    mean = vector_to_array(Summarizer.mean(array_to_vector("weights"), F.col("uses")), "float32")
    for turn in range(ROUNDS):
        dealt = blocks.filter(F.pmod("block", F.lit(ROUNDS)) == turn).select("learns", "sizes", "words", "tokens")
        copies = dealt.mapInArrow(run, "part int, uses double, weights array<float>")
        averaged = copies.groupBy("part").agg(mean.alias("weights")).collect()  # as many rows as the model has parts
        parts = model.parts()
        for part, weights in averaged:
            parts[part][...] = np.reshape(weights, parts[part].shape)


def score_documents(docs: DataFrame, learns: Column) -> DataFrame:
    """Log10 likelihood of every text under word frequencies and under the recurrent model.

    Only documents that meet ``learns`` teach the models.  Returns doc_id, learns,
    ``n_tokens`` (words and one end), ``n_known`` (tokens seen in learning
    documents), ``train_tokens`` (all tokens seen there), ``base_score`` (add-one
    word frequencies) and ``score``.  A missing text counts as empty and has just its
    end; repeated rows are scored, and learnt from, one by one.  If nothing is
    learnt from, all words are unknown.
    """
    texts = docs.select("doc_id", "text", F.coalesce(learns, F.lit(True)).alias("learns"))
    blocks = stored(_blocks(texts), "text-blocks")
    entries = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "entry"))
    entries = entries.select("block", "place", F.col("entry.words").alias("word"), F.col("entry.counts").alias("n"))
    counts = stored(entries.filter("n > 0").groupBy("word").agg(F.sum("n").alias("count")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()

    top = counts.orderBy(F.desc("count"), "word").limit(FREQUENT).collect()
    ending = F.pmod("word", F.lit(ENDINGS)).alias("ending")
    by_ending = {r["ending"]: r for r in counts.groupBy(ending).agg(F.sum("count").alias("count"), F.count("*").alias("words")).collect()}
    frequency = np.zeros(FREQUENT + ENDINGS)
    frequency[: len(top)] = [r["count"] for r in top]
    weight = np.ones(ENDINGS)  # one more for all words that were never seen
    for e, r in by_ending.items():
        frequency[FREQUENT + e], weight[e] = r["count"], weight[e] + r["count"] + r["words"]
    for r in top:
        frequency[FREQUENT + r["word"] % ENDINGS] -= r["count"]
        weight[r["word"] % ENDINGS] -= r["count"] + 1
    symbols = _Symbols(np.array([r["word"] for r in top] or [END], np.int64), weight)
    model = RecurrentModel(frequency)
    _train(model, symbols, blocks)

    answers = entries.join(counts, "word").groupBy("block").agg(F.collect_list("place").alias("places"), F.collect_list("count").alias("found"))
    schema = "doc_id long, learns boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part = {n: batch.column(i)[row] for i, n in enumerate(batch.schema.names)}
                words = part["words"].values.to_numpy()
                count = np.zeros(len(words))
                if part["places"].is_valid:
                    count[part["places"].values.to_numpy()] = part["found"].values.to_numpy()
                tokens = np.frombuffer(part["tokens"].as_py(), np.int32)
                sizes = part["sizes"].values.to_numpy()
                first = np.cumsum(sizes) - sizes
                symbol = symbols.of(words)
                # Within its ending a word weighs its count and one; frequent words are told apart by the model.
                inside = np.where(symbol < FREQUENT, 0.0, np.log10((count + 1) / symbols.ending_weight[words % ENDINGS]))
                base = np.log10((count + 1) / (total + distinct + 1))
                read = model.log_probabilities(np.split(symbol[tokens], first[1:]), int(symbols.of(np.array([END]))[0]))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_ids"].values,
                    "learns": part["learns"].values,
                    "n_tokens": pa.array(sizes, pa.int64()),
                    "n_known": pa.array(np.add.reduceat(count[tokens] > 0, first, dtype=np.int64)),
                    "train_tokens": pa.array(np.full(len(sizes), total, np.int64)),
                    "base_score": pa.array(np.add.reduceat(base[tokens], first)),
                    "score": pa.array(np.array(read) / np.log(10) + np.add.reduceat(inside[tokens], first)),
                })

    return blocks.drop("counts").join(answers, "block", "left").mapInArrow(run, schema)
