"""A log-bilinear language model, trained with noise-contrastive estimation."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

SHARED = ("words", "first", "second")


class LogBilinear:
    """Predicts a word from the classes of the two words before it.

    Words are numbered, and the first ``contexts`` of them are their own class; the others share class 0.
    The vectors of the two classes before, each times a matrix of its position, add up to a predicted
    vector; its product with a word's target vector, plus a bias, is that word's score.
    """

    def __init__(self, shares: np.ndarray, contexts: int, size: int = 16):
        rng = np.random.default_rng(0)
        self.shares = shares
        self.words = rng.normal(0, 0.3, (contexts, size)).astype(np.float32)
        self.first = np.eye(size, dtype=np.float32)
        self.second = np.eye(size, dtype=np.float32)
        # A target vector with its bias behind. With these biases the untrained model gives every word its
        # share of the corpus.
        self.targets = rng.normal(0, 0.03, (len(shares), size + 1)).astype(np.float32)
        self.targets[:, -1] = np.log(shares)
        self._squares = {name: np.full(getattr(self, name).shape, 1e-4, np.float32) for name in (*SHARED, "targets")}
        self._up_to = np.cumsum(shares)
        self._log_shares = np.log(shares).astype(np.float32)

    def parameters(self) -> np.ndarray:
        """All parameters as rows of equal length: every word's target, then those that all words share."""
        shared = np.concatenate([getattr(self, name).ravel() for name in SHARED])
        width = self.targets.shape[1]
        return np.concatenate((self.targets, np.resize(shared, (-(-len(shared) // width), width))))

    def load(self, rows: np.ndarray, values: np.ndarray) -> None:
        """Replace the given rows of :meth:`parameters`."""
        everything = self.parameters()
        everything[rows] = values
        self.targets, shared = np.split(everything, [len(self.targets)])
        at = 0
        for name in SHARED:
            old = getattr(self, name)
            setattr(self, name, shared.ravel()[at : at + old.size].reshape(old.shape))
            at += old.size

    def train(self, grams: np.ndarray, rng, noise: int = 100, batch: int = 512, rate: float = 0.1):
        """One pass over (class before, last class, next word) in random order.

        Every batch is told apart from ``noise`` words drawn by their shares, with AdaGrad steps.
        """
        order, log_noise = rng.permutation(len(grams)), np.float32(np.log(noise))
        for i in range(0, len(order), batch):
            before, last, right = grams[order[i : i + batch]].T
            weight = np.float32(1 / len(right))
            drawn = np.minimum(np.searchsorted(self._up_to, rng.random(noise)), len(self.shares) - 1)
            from_before, from_last = self.words[before], self.words[last]
            predicted = np.ones((len(right), self.targets.shape[1]), np.float32)
            predicted[:, :-1] = from_before @ self.first + from_last @ self.second
            aims, noise_aims = self.targets[right], self.targets[drawn]
            score = np.einsum("ij,ij->i", predicted, aims) - self._log_shares[right] - log_noise
            against = noise_aims.copy()
            against[:, -1] -= self._log_shares[drawn] + log_noise
            noise_score = predicted @ against.T
            error, noise_error = -weight * _sigmoid(-score), weight * _sigmoid(noise_score)
            back = (error[:, None] * aims + noise_error @ noise_aims)[:, :-1]
            everything = slice(None)
            self._step("first", everything, from_before.T @ back, rate)
            self._step("second", everything, from_last.T @ back, rate)
            self._step("words", *_summed((before, last), (back @ self.first.T, back @ self.second.T)), rate)
            self._step("targets", *_summed((right, drawn), (error[:, None] * predicted, noise_error.T @ predicted)), rate)

    def _step(self, name: str, rows, gradient: np.ndarray, rate: float) -> None:
        values, squares = getattr(self, name), self._squares[name]
        squares[rows] += gradient**2
        values[rows] -= np.float32(rate) * gradient / np.sqrt(squares[rows])

    def tables(self, block: int = 16_384) -> tuple[np.ndarray, ...]:
        """What :func:`log_probability` needs: vectors of the classes at either position, targets, normaliser."""
        after_before, after_last = self.words @ self.first, self.words @ self.second
        total = np.zeros((len(self.words),) * 2)
        # exp(a + b) = exp(a) exp(b), so matrix products sum over the vocabulary for all contexts at once.
        for i in range(0, len(self.targets), block):
            vectors, bias = np.split(self.targets[i : i + block].astype(np.float64), [-1], axis=1)
            total += np.exp(after_before @ vectors.T) @ np.exp(vectors @ after_last.T + bias)
        return after_before, after_last, self.targets, np.log(total)


def log_probability(tables: tuple[np.ndarray, ...], grams: np.ndarray, block: int = 65_536) -> float:
    """Log-probability of the next words of all grams together. Those of all words after a context add up to 1."""
    after_before, after_last, targets, normaliser = tables
    total = 0.0
    for i in range(0, len(grams), block):
        before, last, word = grams[i : i + block].T
        aims = targets[word]
        scores = np.einsum("ij,ij->i", after_before[before] + after_last[last], aims[:, :-1])
        total += float(scores.sum(dtype=np.float64) + aims[:, -1].sum(dtype=np.float64) - normaliser[before, last].sum())
    return total


def _sigmoid(x: np.ndarray) -> np.ndarray:
    result = np.tanh(np.float32(0.5) * x)
    result += 1
    result *= np.float32(0.5)
    return result


def _summed(rows, values) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows, and the sum of the values of each."""
    found, place = np.unique(np.concatenate(rows), return_inverse=True)
    values = np.concatenate(values)
    size = values.shape[1]
    cells = (place[:, None] * size + np.arange(size)).ravel()
    return found, np.bincount(cells, values.ravel(), len(found) * size).reshape(-1, size).astype(np.float32)


def grams(sequences: Iterable[np.ndarray], start: int, contexts: int) -> np.ndarray:
    """All (class before, last class, next word) of the sequences, each led by the word ``start`` twice."""
    found = []
    for sequence in sequences:
        led = np.concatenate(([start, start], sequence))
        known = np.where(led < contexts, led, 0)
        found.append(np.stack((known[:-2], known[1:-1], led[2:]), axis=1))
    return np.concatenate(found)
