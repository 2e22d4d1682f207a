"""A bidirectional gated recurrent network with attention pooling, in numpy.

A word enters as the sum of a vector of its own (by hash) and the mean vector of
its character triples, so unseen words resemble those they are spelt like.  The
network reads windows of words from both sides; attention weighs the states, and
the pooled state gives the window's log-odds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from tagledger.llm.words import _LOWER, Words, mix

#: Words in a window, and words from one window's start to the next: when learning, and when scoring.
WINDOW, LEARNT_STRIDE, STRIDE = 32, 24, 8
WORD_SLOTS, TRIPLE_SLOTS = 1 << 15, 1 << 13
INPUTS, HIDDEN = 12, 8
#: Steps that fitting takes at least; few texts are gone through more often.
LEAST_STEPS = 240


def distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each word its place among the distinct ones; their slots; their triples' slots, and how many each has."""
    place, distinct = pd.factorize(words.hashes)
    first = np.empty(len(distinct), np.int64)
    first[place[::-1]] = np.arange(len(place))[::-1]
    starts, sizes = words.starts[first], (words.ends - words.starts)[first]
    at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    letter = _LOWER[words.data].astype(np.uint64)
    before = np.where(at == np.repeat(starts, sizes), np.uint64(0), letter[at - 1])
    after = np.where(at + 1 == np.repeat(starts + sizes, sizes), np.uint64(0), letter[np.minimum(at + 1, len(letter) - 1)])
    triple = mix(before << np.uint64(16) | letter[at] << np.uint64(8) | after) >> np.uint64(51)
    return place, (words.hashes[first] >> np.uint64(49)).astype(np.int64), triple.astype(np.int64), sizes


def windows(bounds: np.ndarray, stride: int = STRIDE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and size of overlapping windows that cover every word of every text; a text without words has one empty window."""
    counts = np.diff(bounds)
    each = np.maximum(1, -(-(counts - WINDOW) // stride) + 1)
    text = np.repeat(np.arange(len(counts)), each)
    step = np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
    start = bounds[text] + step * stride
    return text, start, np.minimum(WINDOW, bounds[text + 1] - start)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def by_row(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of the values of each of ``n`` rows."""
    order = np.argsort(rows, kind="stable")
    used, first = np.unique(rows[order], return_index=True)
    out = np.zeros((n, values.shape[1]), np.float32)
    out[used] = np.add.reduceat(values[order], first)
    return out


class Network:
    """Scores windows; ``fit`` learns from whole texts by their highest window."""

    def __init__(self, seed: int = 1):
        random = np.random.default_rng(seed)
        draw = lambda *shape, by: random.normal(0, by, shape).astype(np.float32)
        self.p = {
            "word": draw(WORD_SLOTS, INPUTS, by=0.05), "triple": draw(TRIPLE_SLOTS, INPUTS, by=0.3),
            "attend": draw(2 * HIDDEN, by=0.1), "out": draw(2 * HIDDEN, by=0.3), "bias": np.zeros(1, np.float32),
        }
        for side in ("f", "b"):
            self.p |= {f"in_{side}": draw(INPUTS, 3 * HIDDEN, by=0.4), f"own_{side}": draw(HIDDEN, 3 * HIDDEN, by=0.3), f"shift_{side}": np.zeros(3 * HIDDEN, np.float32)}

    def vectors(self, slots: np.ndarray, triples: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The input vectors of distinct words, and a last one for places beyond a text's end."""
        if not len(slots):
            return np.zeros((1, INPUTS), np.float32)
        spelt = np.add.reduceat(self.p["triple"][triples], np.cumsum(sizes) - sizes) / sizes[:, None]
        return np.concatenate([self.p["word"][slots] + spelt, np.zeros((1, INPUTS))]).astype(np.float32)

    def run(self, inputs: np.ndarray, place: np.ndarray, inside: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """States (time, hidden, window) of one direction; ``place`` and ``inside`` are (time, window)."""
        fed = (inputs @ self.p[f"in_{side}"] + self.p[f"shift_{side}"])[place]
        fed = np.ascontiguousarray(fed.transpose(0, 2, 1))
        own, h = np.ascontiguousarray(self.p[f"own_{side}"].T), np.zeros((HIDDEN, place.shape[1]), np.float32)
        states = np.empty((WINDOW, *h.shape), np.float32)
        for t in range(WINDOW) if side == "f" else range(WINDOW - 1, -1, -1):
            x, u = fed[t], own @ h
            x[: 2 * HIDDEN] += u[: 2 * HIDDEN]
            gates = sigmoid(x[: 2 * HIDDEN])
            z, r = gates[:HIDDEN], gates[HIDDEN:]
            new = np.tanh(x[2 * HIDDEN :] + r * u[2 * HIDDEN :])
            np.copyto(z, np.float32(1), where=~inside[t])  # nothing changes beyond the end
            if keep is not None:
                keep.append((t, h, z, r, new, u[2 * HIDDEN :]))
            h = np.add(new, z * (h - new), out=states[t])
        return states

    def margins(self, inputs: np.ndarray, place: np.ndarray, inside: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Log-odds of windows whose words are ``place`` (time, window) in ``inputs``."""
        steps = {"f": None, "b": None} if keep is None else {"f": [], "b": []}
        states = np.concatenate([self.run(inputs, place, inside, s, steps[s]) for s in "fb"], 1)
        force = np.where(inside, self.p["attend"] @ states, np.float32(-30))
        share = np.exp(force - force.max(0))
        share /= share.sum(0)
        if keep is not None:
            keep.update(steps=steps, states=states, share=share, pooled=np.einsum("tb,thb->hb", share, states))
        return (share * (self.p["out"] @ states)).sum(0) + self.p["bias"][0]

    def score(self, words: Words) -> np.ndarray:
        """The probability of label 1 for every text of a chunk: that of its highest window."""
        place, *parts = distinct_words(words)
        inputs = self.vectors(*parts)
        text, start, size = windows(words.bounds)
        place, margin, at = np.append(place, len(inputs) - 1), np.empty(len(text)), np.arange(WINDOW)[:, None]
        for a in range(0, len(text), 1024):
            rows = slice(a, a + 1024)
            inside = at < size[rows]
            margin[rows] = self.margins(inputs, place[np.where(inside, start[rows] + at, len(place) - 1)], inside)
        return 1 / (1 + np.exp(-np.maximum.reduceat(margin, np.searchsorted(text, np.arange(len(words))))))

    def gradients(self, inputs: np.ndarray, place: np.ndarray, inside: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the weighted logistic loss by parameter, and by input vector."""
        kept: dict = {}
        margin = self.margins(inputs, place, inside, kept)
        error = ((sigmoid(margin) - labels) * weight).astype(np.float32)
        states, share = kept["states"], kept["share"]
        out = {"bias": error.sum(keepdims=True), "out": kept["pooled"] @ error}
        d_share = (self.p["out"] @ states) * error
        d_force = share * (d_share - (share * d_share).sum(0))
        out["attend"] = np.einsum("tb,thb->h", d_force, states)
        d_states = (share * error)[:, None] * self.p["out"][:, None] + d_force[:, None] * self.p["attend"][:, None]
        d_inputs = np.zeros_like(inputs)
        for side, part in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, 2 * HIDDEN))):
            own, d_own = self.p[f"own_{side}"], np.zeros((HIDDEN, 3 * HIDDEN), np.float32)
            fed, times, d_h = [], [], np.zeros((HIDDEN, place.shape[1]), np.float32)
            for t, h, z, r, new, u in reversed(kept["steps"][side]):
                d_h = d_h + d_states[t, part]
                d_new = d_h * (1 - z) * (1 - new**2)
                d_z = d_h * (h - new) * z * (1 - z)
                d_r = d_new * u * r * (1 - r)
                d_u = np.concatenate([d_z, d_r, d_new * r])
                fed.append(np.concatenate([d_z, d_r, d_new]).T)
                times.append(t)
                d_own += h @ d_u.T
                d_h = d_h * z + own @ d_u
            d_fed = by_row(place[times].ravel(), np.concatenate(fed), len(inputs))
            out |= {f"own_{side}": d_own, f"shift_{side}": d_fed.sum(0), f"in_{side}": inputs.T @ d_fed}
            d_inputs += d_fed @ self.p[f"in_{side}"].T
        return out, d_inputs

    def move(self, table: str, rows: np.ndarray, gradient: np.ndarray, seen: np.ndarray, rate: float = 0.1) -> None:
        """An adaptive step on the touched rows of a table of vectors."""
        order = np.argsort(rows, kind="stable")
        used, first = np.unique(rows[order], return_index=True)
        if len(used):
            total = np.add.reduceat(gradient[order], first)
            seen[used] += (total**2).mean(1)
            self.p[table][used] -= rate * total / np.sqrt(seen[used])[:, None]

    def fit(self, words: Words, labels: np.ndarray, passes: int = 10, rate: float = 0.01, batch: int = 128) -> "Network":
        """Fit to texts with labels 0 and 1; without both, every text gets a low score.

        In each pass a text is represented by its highest window so far and, at
        label 0, by a random one too; both labels weigh alike.
        """
        random = np.random.default_rng(2)
        if len(np.unique(labels)) < 2:
            self.p["out"][:], self.p["bias"][:] = 0, -5
            return self
        place, slots, triples, sizes = distinct_words(words)
        place = np.append(place, len(slots))
        text, start, size = windows(words.bounds, LEARNT_STRIDE)
        first, at = np.searchsorted(text, np.arange(len(labels))), np.arange(WINDOW)[:, None]
        dense = [k for k in self.p if k not in ("word", "triple")]
        mean, square = ({k: np.zeros_like(self.p[k]) for k in dense} for _ in range(2))
        step = 0
        seen = {k: np.full(len(self.p[k]), 1e-8) for k in ("word", "triple")}

        def cells(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            inside = at < size[rows]
            return place[np.where(inside, start[rows] + at, len(place) - 1)], inside

        rise = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
        each = max(1, (len(labels) + int((labels == 0).sum())) // batch)
        for n in range(max(passes, -(-LEAST_STEPS // each))):
            inputs = self.vectors(slots, triples, sizes)
            margin = np.concatenate([self.margins(inputs, *cells(np.arange(a, min(a + 4096, len(text))))) for a in range(0, len(text), 4096)])
            margin += random.gumbel(0, 1.0 / (n + 1) ** 2, len(text))  # tries out other windows at first
            high = np.lexsort((margin, text))[np.append(first[1:], len(text)) - 1]
            other = first + (random.random(len(first)) * np.diff(np.append(first, len(text)))).astype(np.int64)
            rows = np.concatenate([high, other[labels == 0]])
            for part in np.array_split(random.permutation(len(rows)), max(1, len(rows) // batch)):
                own = rows[part]
                cell, inside = cells(own)
                used, cell = np.unique(cell, return_inverse=True)
                real = used[used < len(slots)]
                begin = (np.cumsum(sizes) - sizes)[real]
                spelt = triples[np.repeat(begin - np.cumsum(sizes[real]) + sizes[real], sizes[real]) + np.arange(sizes[real].sum())]
                inputs = self.vectors(slots[real], spelt, sizes[real])
                found, d_inputs = self.gradients(inputs, cell.reshape(inside.shape), inside, labels[text[own]], rise[text[own]] / len(own))
                d_inputs = d_inputs[: len(real)]
                self.move("word", slots[real], d_inputs, seen["word"])
                self.move("triple", spelt, np.repeat(d_inputs / sizes[real][:, None], sizes[real], axis=0), seen["triple"])
                step += 1
                for k, g in found.items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    self.p[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-6)
        return self
