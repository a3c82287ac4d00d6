"""Score texts for toxicity with subword embeddings and a linear softmax.

A word's vector is the mean of the vectors of its character n-grams, so a misspelt
or inflected word that was never seen shares most of its vector with the known one.
A passage is the mean of its distinct words, which a linear softmax turns into a
probability.  Embeddings and softmax are trained together.  Long texts would drown a few toxic
words in one overall mean, so every text is cut into short passages, all of them are
scored, and the worst one speaks for the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import punctuation

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in a passage.  Places that repeated words or the end of the text leave free count as
#: neutral, so that one word never stands for a whole passage.
PASSAGE_WORDS = 4
#: Lengths of the character n-grams, counted with a mark at each end of the word.
NGRAMS = (3, 4, 5, 6)
BUCKETS, WIDTH = 1 << 18, 8
STEPS, REFRESH, BATCH, LEARNING_RATE = 900, 50, 256, 0.2
#: Words whose score a worker remembers before it starts afresh.
CACHED_WORDS = 500_000


#: Words whose n-grams are hashed at once.
HASHED_WORDS = 20_000


def _hashed(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    marks = "".join([f"\x02{w}\x03" for w in words])
    points = np.frombuffer(marks.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
    rolled, found = np.zeros(len(points), np.uint64), []
    for length in range(1, max(NGRAMS) + 1):
        # Bring the hash of the characters from each position one character further.
        fits = max(0, len(points) - length + 1)
        rolled = (rolled[:fits] ^ points[length - 1 :]) * np.uint64(0x9E3779B97F4A7C15)
        rolled ^= rolled >> np.uint64(29)
        if length in NGRAMS:
            whole = word[:fits] == word[length - 1 :]
            found.append((word[:fits][whole], (rolled[whole] % np.uint64(BUCKETS)).astype(np.int32)))
    owner, bucket = (np.concatenate(x) for x in zip(*found))
    return bucket[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of the words, and how many each word has (at least one)."""
    parts = [_hashed(words[i : i + HASHED_WORDS]) for i in range(0, len(words), HASHED_WORDS)]
    return np.concatenate([bucket for bucket, _ in parts]), np.concatenate([counts for _, counts in parts])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of several ranges, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _words(text: str | None) -> list[str]:
    """Lower-cased words without the punctuation around them."""
    return [w for w in [w.strip(punctuation) for w in (text or "").lower().split()] if w]


def _passages(n_words: int) -> range:
    """First words of a text's passages; a text without words is one empty passage."""
    return range(0, max(n_words, 1), PASSAGE_WORDS)


class SubwordSoftmax:
    """Mean-of-subwords embeddings and a softmax over two classes, fitted with Adagrad.

    Every step reads as many passages of toxic as of harmless texts.  The first steps
    take any passages; later ones take only the passage of each text that looks worst
    so far, as that is the one the text will be judged by.
    """

    def __init__(self, texts: list[str], toxic: np.ndarray, seed: int = 11):
        rng = np.random.default_rng(seed)
        vocabulary, text_words = {}, []
        for t in texts:
            text_words.append(np.array([vocabulary.setdefault(w, len(vocabulary)) for w in _words(t)], np.int64))
        self._bucket, self._counts = subwords(list(vocabulary) or ["-"])
        del vocabulary
        self._starts = np.cumsum(self._counts) - self._counts
        sizes = np.array([len(_passages(len(words))) for words in text_words])
        text = np.repeat(np.arange(len(texts)), sizes)
        first = np.cumsum(sizes) - sizes
        # The distinct words of all passages, one passage after the other.
        placed = [first[i] + np.arange(len(words)) // PASSAGE_WORDS << 32 | words for i, words in enumerate(text_words)]
        placed = np.unique(np.concatenate(placed))
        self._passage_words, passage = (placed & 0xFFFFFFFF).astype(np.int32), (placed >> 32).astype(np.int32)
        self._passage_sizes = np.bincount(passage, minlength=len(text))
        self._passage_starts = np.cumsum(self._passage_sizes) - self._passage_sizes
        self.embedding = rng.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32)
        self.output, self.bias = rng.normal(0, 0.1, (WIDTH, 2)).astype(np.float32), np.zeros(2, np.float32)
        self._spent, self._spent_output = np.full(BUCKETS, 1e-6, np.float32), 1e-6
        used = np.arange(len(text))
        for step in range(STEPS):
            if step >= STEPS // 3 and step % REFRESH == 0:
                used = self._worst(passage, text)
            label = toxic[text[used]]
            batch = np.concatenate([rng.choice(used[label == kind], BATCH // 2) for kind in (False, True)])
            self._learn(batch, toxic[text[batch]])
        # Mean and softmax are linear up to the last step, so scoring needs one number for each n-gram.
        self.margin, self.offset = self._margins(), float(self.bias[1] - self.bias[0])

    def _margins(self) -> np.ndarray:
        return self.embedding @ (self.output[:, 1] - self.output[:, 0])

    def _worst(self, passage: np.ndarray, text: np.ndarray) -> np.ndarray:
        """The most suspicious passage of each text, given the passage of every word and the text of every passage."""
        word = np.add.reduceat(self._margins()[self._bucket], self._starts) / self._counts
        suspicion = np.bincount(passage, word[self._passage_words], len(text))
        order = np.lexsort((-suspicion, text))
        return order[np.unique(text[order], return_index=True)[1]]

    def _learn(self, passages: np.ndarray, label: np.ndarray) -> None:
        sizes = self._passage_sizes[passages]
        word, place = np.unique(self._passage_words[_ranges(self._passage_starts[passages], sizes)], return_inverse=True)
        row, n = np.repeat(np.arange(len(passages)), sizes), self._counts[word]
        # The n-grams of each distinct word, one word after the other.
        grams = self._bucket[_ranges(self._starts[word], n)]
        vectors = np.add.reduceat(self.embedding[grams], np.cumsum(n) - n) / n[:, None].astype(np.float32)
        hidden = _summed(row, vectors[place], len(passages)) / np.float32(PASSAGE_WORDS)
        slope = ((_softmax(hidden @ self.output + self.bias) - np.eye(2)[label.astype(int)]) / len(label)).astype(np.float32)
        back = _summed(place, (slope @ self.output.T)[row], len(word)) / (PASSAGE_WORDS * n[:, None]).astype(np.float32)
        touched, at = np.unique(grams, return_inverse=True)
        change, change_output = _summed(at, np.repeat(back, n, axis=0), len(touched)), hidden.T @ slope
        self._spent[touched] += (change**2).mean(axis=1)
        self._spent_output += float((change_output**2).mean())
        self.embedding[touched] -= LEARNING_RATE * change / np.sqrt(self._spent[touched])[:, None]
        self.output -= LEARNING_RATE * change_output / np.sqrt(self._spent_output)
        self.bias -= LEARNING_RATE * slope.sum(axis=0)

    def scorer(self) -> PassageScorer:
        return PassageScorer(self.margin, self.offset)


class PassageScorer:
    """What scoring needs of a fitted model, small enough to send along with every task."""

    def __init__(self, margin: np.ndarray, offset: float):
        self.margin, self.offset, self.known = margin, offset, {}

    def _learn(self, words: list[str]) -> None:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        bucket, counts = subwords(words)
        self.known.update(zip(words, (np.add.reduceat(self.margin[bucket], np.cumsum(counts) - counts) / counts).tolist()))

    def score(self, text: str | None) -> float:
        """Probability that the text's worst passage is toxic."""
        words = _words(text)
        new = {w for w in words if w not in self.known}
        if len(self.known) + len(new) > CACHED_WORDS:
            new = set(words)
        if new:
            self._learn(list(new))
        known = self.known.__getitem__
        worst = max([sum(map(known, {*words[i : i + PASSAGE_WORDS]})) for i in _passages(len(words))])
        return float(1 / (1 + np.exp(-np.clip(worst / PASSAGE_WORDS + self.offset, -50, 50))))


def _summed(row: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(row, column, n) for column in values.T], axis=1).astype(np.float32)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(docs: DataFrame, labels: DataFrame, usable: Column, most: int = 2000) -> SubwordSoftmax | None:
    """Fit on labelled documents that meet ``usable`` (a condition on doc_id).

    ``labels.toxic`` is 1 for toxic and 0 for harmless documents; others teach
    nothing.  At most ``most`` documents of each kind are used, chosen by the hash of
    their ids.  Returns None unless there are some of both kinds.
    """
    known = labels.filter(usable & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    chosen = [known.filter(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for kind in (0, 1)]
    # At most 2 * most ids.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "toxic").toPandas()
    if rows["toxic"].nunique() < 2:
        return None
    return SubwordSoftmax(rows["text"].fillna("").tolist(), rows["toxic"].to_numpy() == 1)


def score(docs: DataFrame, model: SubwordSoftmax | None) -> DataFrame:
    """doc_id and ``score``, the probability from 0 to 1 that the text is toxic.

    A missing text counts as empty and, like a text without words, is judged by the
    softmax's bias alone.  Repeated rows are scored one by one.  Without a model
    every document scores 0.
    """
    scorer = model and model.scorer()

    def run(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in series:
            yield pd.Series([scorer.score(t) if scorer else 0.0 for t in texts], dtype="float64")

    run.__annotations__ = {"series": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return docs.select("doc_id", F.pandas_udf(run, "double")("text").alias("score"))
