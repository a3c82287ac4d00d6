"""A small gated recurrent language model with a class-factored output, in numpy.

A token's probability is that of its class given the text so far, times that of the
token within its class.  The most frequent words fill classes of their own, whose
members the network tells apart; all other words form classes by their endings,
within which their corpus counts decide.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

HIDDEN = 32
#: Classes of frequent words and the words in each.
CLASSES, CLASS_WORDS = 32, 64
FREQUENT = CLASSES * CLASS_WORDS
#: Classes of the other words, by their endings.
ENDINGS = 32

#: Fewest and most streams read side by side in training, and the length from which a run of text is cut into more.
STREAMS, STREAM_TOKENS = (16, 512), 1024
#: Tokens per window of truncated backpropagation, step size.
WINDOW, LEARNING_RATE = 16, 0.01
#: Tokens of one document between which the state is carried when scoring.
SCORE_WINDOW = 16


# Both work in place: fresh arrays of this size cost more time than the arithmetic.


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.exp(np.negative(x, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _exp_sums(x: np.ndarray) -> np.ndarray:
    """Replace all numbers by their exponentials and return each row's sum.

    States and weights keep outputs far below the range of exp, so no shift is needed.
    """
    return np.exp(x, out=x) @ np.ones(x.shape[1], x.dtype)


def _softmax(x: np.ndarray) -> np.ndarray:
    sums = _exp_sums(x)
    x /= sums[:, None]
    return x


def _linear(x: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    y = x @ weights
    y += bias
    return y


class RecurrentModel:
    """Reads symbols: 0 to FREQUENT - 1 are frequent words by class, the ENDINGS after them all others."""

    def __init__(self, counts: np.ndarray, seed: int = 11):
        """``counts``: how often the corpus has each symbol; outputs start from these frequencies."""
        rng = np.random.default_rng(seed)
        word = counts[:FREQUENT].reshape(CLASSES, CLASS_WORDS)
        by_class = np.concatenate((word.sum(axis=1), counts[FREQUENT:])) + 1.0
        f32 = np.float32
        self.read = rng.normal(0, 0.1, (FREQUENT + ENDINGS, 3 * HIDDEN)).astype(f32)
        self.carry = rng.normal(0, HIDDEN**-0.5, (HIDDEN, 3 * HIDDEN)).astype(f32)
        self.to_class = np.zeros((HIDDEN, CLASSES + ENDINGS), f32)
        self.class_bias = np.log(by_class / by_class.sum()).astype(f32)
        self.to_word = np.zeros((CLASSES, HIDDEN, CLASS_WORDS), f32)
        # Places of a class that no word fills can not be predicted.
        self.word_bias = np.where(word > 0, np.log(np.maximum(word, 1)), -30.0).astype(f32)

    def _step(self, h: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        seen, kept = self.read[symbols], h @ self.carry
        gates = _sigmoid(seen[:, : 2 * HIDDEN] + kept[:, : 2 * HIDDEN])
        hold, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = reset * kept[:, 2 * HIDDEN :]
        new += seen[:, 2 * HIDDEN :]
        np.tanh(new, out=new)
        after = h - new
        after *= hold
        after += new
        return after, hold, reset, new, kept[:, 2 * HIDDEN :]

    def parts(self) -> list[np.ndarray]:
        """All weights as views: one for each symbol that is read, the shared ones, two for each class of words."""
        return [*self.read, self.carry, self.to_class, self.class_bias, *self.to_word, *self.word_bias]

    @staticmethod
    def uses(symbols: np.ndarray) -> np.ndarray:
        """How many of the symbols teach each of the ``parts``."""
        seen = np.bincount(symbols, minlength=FREQUENT + ENDINGS)
        by_class = seen[:FREQUENT].reshape(CLASSES, CLASS_WORDS).sum(axis=1)
        return np.concatenate((seen, [len(symbols)] * 3, by_class, by_class))

    def train(self, runs: Iterable[np.ndarray]) -> None:
        """Truncated backpropagation over long runs of symbols, each cut into parallel streams and read once."""
        names = ["read", "carry", "to_class", "class_bias", "to_word", "word_bias"]
        first, second = ({n: np.zeros_like(getattr(self, n)) for n in names} for _ in range(2))
        step = 0
        for run in runs:
            if len(run) < 2:
                continue
            count = int(np.clip(len(run) // STREAM_TOKENS, *STREAMS))
            length = max(2, -(-len(run) // count))
            # The last stream is filled up from the start of the run, so that no token is left out.
            streams = np.resize(run, (count, length)).T
            h = np.zeros((count, HIDDEN), np.float32)
            for at in range(0, length - 1, WINDOW):
                symbols, targets = streams[at : at + WINDOW], streams[at + 1 : at + 1 + WINDOW]
                slopes, h = self._slopes(h, symbols[: len(targets)], targets)
                step += 1
                for n in names:
                    g = np.clip(slopes[n] / np.float32(targets.size), -1, 1)
                    first[n] += 0.1 * (g - first[n])
                    second[n] += 0.005 * (g * g - second[n])
                    scale = np.float32(LEARNING_RATE * np.sqrt(1 - 0.995**step) / (1 - 0.9**step))
                    getattr(self, n)[...] -= scale * first[n] / (np.sqrt(second[n]) + np.float32(1e-7))

    def _slopes(self, h: np.ndarray, symbols: np.ndarray, targets: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Slopes of the summed loss over one window, and the state after it."""
        steps, states = [], [h]
        for row in symbols:
            steps.append(self._step(states[-1], row))
            states.append(steps[-1][0])
        held, goal = np.concatenate(states), targets.ravel()
        before, out = held[: len(goal)], held[len(h) :]
        kind = np.where(goal < FREQUENT, goal // CLASS_WORDS, goal - FREQUENT + CLASSES)
        wrong = _softmax(_linear(out, self.to_class, self.class_bias))
        wrong[np.arange(len(goal)), kind] -= 1
        slopes = {"to_class": out.T @ wrong, "class_bias": wrong.sum(axis=0)}
        back = wrong @ self.to_class.T
        slopes |= {"to_word": np.zeros_like(self.to_word), "word_bias": np.zeros_like(self.word_bias)}
        order = np.argsort(kind.astype(np.int16), kind="stable")
        edges = np.searchsorted(kind[order], np.arange(CLASSES + 1))
        by_class, word, added = out[order[: edges[-1]]], goal[order] % CLASS_WORDS, np.empty((edges[-1], HIDDEN), np.float32)
        for c in np.flatnonzero(np.diff(edges)):
            rows = slice(edges[c], edges[c + 1])
            wrong = _softmax(_linear(by_class[rows], self.to_word[c], self.word_bias[c]))
            wrong[np.arange(len(wrong)), word[rows]] -= 1
            slopes["to_word"][c], slopes["word_bias"][c] = by_class[rows].T @ wrong, wrong.sum(axis=0)
            np.matmul(wrong, self.to_word[c].T, out=added[rows])
        back[order[: edges[-1]]] += added
        back = back.reshape(len(symbols), -1, HIDDEN)

        later, inward = np.zeros_like(h), np.empty((*symbols.shape, 3 * HIDDEN), np.float32)
        through = np.empty_like(inward)
        for t in range(len(symbols) - 1, -1, -1):
            _, hold, reset, new, kept = steps[t]
            d = back[t]
            d += later
            d_hold, d_reset, d_new = (inward[t][:, i * HIDDEN : (i + 1) * HIDDEN] for i in range(3))
            np.multiply(d * (1 - hold), 1 - new**2, out=d_new)
            np.multiply(d * (states[t] - new), hold * (1 - hold), out=d_hold)
            np.multiply(d_new * kept, reset * (1 - reset), out=d_reset)
            through[t] = inward[t]
            through[t][:, 2 * HIDDEN :] *= reset
            later = through[t] @ self.carry.T
            later += d * hold
        slopes |= {"read": np.zeros_like(self.read), "carry": before.T @ through.reshape(-1, 3 * HIDDEN)}
        flat = symbols.ravel()
        for column, slope in zip(np.ascontiguousarray(inward.reshape(-1, 3 * HIDDEN).T), slopes["read"].T):
            slope[...] = np.bincount(flat, column, len(slope))
        return slopes, states[-1]

    def log_probabilities(self, texts: list[np.ndarray], start: int) -> list[float]:
        """Natural log of each text's probability as symbols, read from an empty state after ``start``.

        All texts advance together, longest first, and windows only bound how many
        states are held at once; every text is read to its end.
        """
        order = np.argsort([-len(t) for t in texts], kind="stable")
        sizes = np.array([len(texts[i]) for i in order])
        flat = np.concatenate([np.empty(0, np.int64), *[texts[i] for i in order]])
        begins = np.cumsum(sizes) - sizes
        total = np.zeros(len(texts))
        h, last = np.zeros((len(texts), HIDDEN), np.float32), np.full(len(texts), start)
        for at in range(0, int(sizes.max(initial=0)), SCORE_WINDOW):
            states, goals, owners = [], [], []
            for t in range(at, min(at + SCORE_WINDOW, sizes[0])):
                live = np.searchsorted(-sizes, -t, side="left")  # texts longer than t
                h = self._step(h[:live], last[:live])[0]
                last = flat[begins[:live] + t]
                states.append(h)
                goals.append(last)
                owners.append(np.arange(live))
            total += np.bincount(np.concatenate(owners), self._log_goal(np.concatenate(states), np.concatenate(goals)), len(texts))
        result = np.empty(len(texts))
        result[order] = total
        return result.tolist()

    def _log_goal(self, out: np.ndarray, goal: np.ndarray) -> np.ndarray:
        kind = np.where(goal < FREQUENT, goal // CLASS_WORDS, goal - FREQUENT + CLASSES)
        logits = _linear(out, self.to_class, self.class_bias)
        found = logits[np.arange(len(goal)), kind] - np.log(_exp_sums(logits))
        order = np.argsort(kind, kind="stable")
        edges = np.searchsorted(kind[order], np.arange(CLASSES + 1))
        for c in range(CLASSES):
            rows = order[edges[c] : edges[c + 1]]
            if len(rows):
                logits = _linear(out[rows], self.to_word[c], self.word_bias[c])
                found[rows] += logits[np.arange(len(rows)), goal[rows] % CLASS_WORDS] - np.log(_exp_sums(logits))
        return found
