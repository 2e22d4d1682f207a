"""A factorisation machine for texts: hashed words, structure statistics and metadata.

Every pair of features interacts through the product of their short factors.
By the sum-of-squares identity, the sum over all pairs is half of the square of
the summed factors less the sum of their squares, so a text is scored in time
linear in its features.
"""

from __future__ import annotations

import numpy as np

from tagledger.llm.words import Words

WORD_SLOTS = 1 << 17
FACTORS = 8

#: Byte classes: 0 other, 1 lower case, 2 upper case, 3 digit, 4 space, 5 line end, 6 sentence mark, 7 other ASCII mark, 8 beyond ASCII.
_CLASS = np.zeros(256, np.uint8)
_CLASS[0x21:0x7F] = 7
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[[32, 9]], _CLASS[10], _CLASS[128:] = 1, 2, 3, 4, 5, 8
_CLASS[list(b".,;:'\"-()?")] = 6
N_STATISTICS = 15


def statistics(words: Words) -> np.ndarray:
    """Structure statistics and length of every text, a row for each."""
    kinds, size = _CLASS[words.data], np.maximum(np.diff(words.offsets), 1)
    share = [np.diff(np.append(0, np.cumsum(kinds == k))[words.offsets]) / size for k in range(1, 9)]
    count = np.maximum(words.counts, 1)
    marked = np.append(0, np.cumsum(kinds[words.ends - 1] == 7))
    marked = (marked[words.bounds[1:]] - marked[words.bounds[:-1]]) / count
    again = np.append(0, np.cumsum(np.append(False, words.hashes[1:] == words.hashes[:-1])[: len(words.hashes)]))
    again = (again[words.bounds[1:]] - again[words.bounds[:-1]]) / count  # words that repeat the one before
    length = np.append(0, np.cumsum(words.ends - words.starts))
    length = (length[words.bounds[1:]] - length[words.bounds[:-1]]) / count
    lines = share[4] * size + 1
    return np.stack([*share, marked, again, length / 10, np.log(count / lines) / 5, np.log(lines) / 5, np.log(count) / 10, np.log(size) / 10], 1)


def features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, word slot and value of every distinct word slot of the texts, by text."""
    keys = words.text_of_word() * WORD_SLOTS + (words.hashes >> np.uint64(47)).astype(np.int64)
    keys, counts = np.unique(keys, return_counts=True)
    text = keys // WORD_SLOTS
    value = np.sqrt(counts)
    norm = np.sqrt(np.bincount(text, value**2, len(words)))
    return text, keys % WORD_SLOTS, value / norm[text]


class Machine:
    """Scores texts; an untrained one gives every text one half."""

    def __init__(self) -> None:
        self.bias = 0.0
        size = WORD_SLOTS + N_STATISTICS
        self.weights = np.zeros((size, 1 + FACTORS), np.float32)  # linear weight, then factors
        self.mean, self.scale = np.zeros(N_STATISTICS), np.ones(N_STATISTICS)

    def inputs(self, found: tuple[np.ndarray, np.ndarray, np.ndarray], stats: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All features of the texts as (text, feature, value), each text's together."""
        text, slot, value = found
        n = len(stats)
        dense = np.clip((stats - self.mean) / self.scale, -5, 5) / 2
        text = np.concatenate([text, np.repeat(np.arange(n), N_STATISTICS)])
        slot = np.concatenate([slot, np.tile(np.arange(WORD_SLOTS, WORD_SLOTS + N_STATISTICS), n)])
        value = np.concatenate([value, dense.ravel()]).astype(np.float32)
        order = np.argsort(text, kind="stable")
        return text[order], slot[order], value[order]

    def margins(self, text: np.ndarray, slot: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of texts 0, 1, ... and their summed factors; every text has some feature."""
        first = np.searchsorted(text, np.arange(text[-1] + 1))
        terms = self.weights[slot] * value[:, None]
        sums = np.add.reduceat(terms, first)
        squares = np.add.reduceat(np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), first)
        return self.bias + sums[:, 0] + (np.einsum("ij,ij->i", sums[:, 1:], sums[:, 1:]) - squares) / 2, sums[:, 1:]

    def score(self, words: Words) -> np.ndarray:
        """The probability of label 1 for every text of a chunk."""
        margin, _ = self.margins(*self.inputs(features(words), statistics(words)))
        return 1 / (1 + np.exp(-np.clip(margin.astype(np.float64), -30, 30)))

    def fit(self, found: tuple[np.ndarray, np.ndarray, np.ndarray], stats: np.ndarray, labels: np.ndarray, passes: int = 12, rate: float = 0.05, decay: float = 1e-5) -> "Machine":
        """Fit to labelled texts by adaptive gradient steps; without both labels the machine stays as it is."""
        if len(np.unique(labels)) < 2:
            return self
        random = np.random.default_rng(1)
        self.mean, self.scale = stats.mean(0), stats.std(0) + 1e-3
        self.weights[:, 1:] = random.normal(0, 0.02, self.weights[:, 1:].shape)
        self.bias = float(np.log(labels.mean() / (1 - labels.mean())))
        text, slot, value = self.inputs(found, stats)
        ends = np.searchsorted(text, np.arange(len(labels) + 1))
        seen = np.full(self.weights.shape, 1e-3, np.float32)
        for _ in range(passes):
            for rows in np.array_split(random.permutation(len(labels)), max(1, len(labels) // 64)):
                sizes = ends[rows + 1] - ends[rows]
                own = np.repeat(np.arange(len(rows)), sizes)
                at = np.repeat(ends[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(len(own))
                s, v = slot[at], value[at][:, None]
                margin, sums = self.margins(own, s, v[:, 0])
                error = ((1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[rows]) / len(rows)).astype(np.float32)[own][:, None]
                step = np.concatenate([v, v * (sums[own] - self.weights[s, 1:] * v)], 1) * error
                used, place = np.unique(s, return_inverse=True)
                total = np.zeros((len(used), step.shape[1]), np.float32)
                np.add.at(total, place, step)
                total += decay * self.weights[used]
                seen[used] += total**2
                self.weights[used] -= rate * total / np.sqrt(seen[used])
                self.bias -= rate * float(error[np.searchsorted(own, np.arange(len(rows)))].sum())
        return self
