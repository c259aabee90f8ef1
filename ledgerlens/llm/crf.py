"""A linear-chain conditional random field over hashed features, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class ChainField:
    """Weights of each feature for each label, and of each label after another.

    ``allowed[i, j]`` says whether label j may follow i; its last row is for the first label of a sequence.
    """

    weights: np.ndarray
    transitions: np.ndarray
    allowed: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Each token's score for each label; ``features`` has a row of feature numbers for each token."""
        total = np.zeros((len(features), self.weights.shape[1]))
        for column in features.T:
            total += self.weights[column]
        return total

    def _steps(self) -> np.ndarray:
        return np.where(self.allowed, self.transitions, -1e9)

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The likeliest labels of sequences that follow one another in ``features``, by Viterbi on many at a time."""
        scores, steps = self.scores(features), self._steps()
        begin = np.cumsum(lengths) - lengths
        labels = np.zeros(len(features), np.int8)
        order = np.argsort(-lengths, kind="stable")
        while len(order):
            many = max(1, (1 << 20) // int(lengths[order[0]]))
            labels_of, order = order[:many], order[many:]
            self._decode(scores, steps, begin[labels_of], lengths[labels_of], labels)
        return labels

    @staticmethod
    def _decode(scores: np.ndarray, steps: np.ndarray, begin: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> None:
        """Sequences come longest first, so those still running are always the first ones."""
        best = steps[-1] + scores[begin]
        running = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), "right")
        came_from = []
        for place in range(1, lengths[0]):
            n = running[place]
            ways = best[:n, :, None] + steps[None, :-1]
            came_from.append(ways.argmax(axis=1).astype(np.int8))
            best[:n] = ways.max(axis=1) + scores[begin[:n] + place]
        now = best.argmax(axis=1)
        for place in range(lengths[0] - 1, 0, -1):
            n = running[place]
            labels[begin[:n] + place] = now[:n]
            now[:n] = came_from[place - 1][np.arange(n), now[:n]]
        labels[begin] = now


def fit(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, allowed: np.ndarray, table: int, rounds: int = 40, rate: float = 0.3, decay: float = 1.0, fewest: int = 20
) -> ChainField:
    """Learn from labelled sequences that follow one another, by gradient ascent on their likelihood.

    :param table: how many feature numbers there are.
    :param fewest: features seen less often are not used, as they would only learn single examples by heart.
    """
    kinds, longest = allowed.shape[1], int(lengths.max())
    model = ChainField(np.zeros((table, kinds)), np.zeros((kinds + 1, kinds)), allowed)
    order = np.argsort(-lengths, kind="stable")  # longest first, so those still running are always the first ones
    running = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(longest), "right")
    place = np.arange(len(features)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    row = np.repeat(np.argsort(order), lengths)
    seen_steps = np.zeros((kinds + 1, kinds))
    np.add.at(seen_steps, (np.where(place > 0, np.roll(labels, 1), kinds), labels), 1)
    rare = np.bincount(features.ravel(), minlength=table) < fewest
    speed = [np.full_like(model.weights, 1e-8), np.full_like(model.transitions, 1e-8)]

    for _ in range(rounds):
        steps = np.exp(model._steps())
        scores = model.scores(features)
        fits = np.ones((longest, len(lengths), kinds))
        fits[place, row] = np.exp(scores - scores.max(axis=1, keepdims=True))
        forward, backward = np.zeros_like(fits), np.ones_like(fits)
        forward[0] = steps[-1] * fits[0]
        forward[0] /= forward[0].sum(axis=1, keepdims=True)
        for t in range(1, longest):
            n = running[t]
            forward[t, :n] = forward[t - 1, :n] @ steps[:-1] * fits[t, :n]
            size = forward[t, :n].sum(axis=1, keepdims=True)
            forward[t, :n] /= size
            fits[t, :n] /= size
        expected = np.zeros_like(seen_steps)
        for t in range(longest - 1, 0, -1):
            n = running[t]
            ahead = fits[t, :n] * backward[t, :n]
            backward[t - 1, :n] = ahead @ steps[:-1].T
            expected[:-1] += forward[t - 1, :n].T @ ahead * steps[:-1]
        chance = (forward * backward)[place, row]
        expected[-1] = chance[place == 0].sum(axis=0)
        error = -chance
        error[np.arange(len(labels)), labels] += 1
        slope = np.stack([np.bincount(features.ravel(), np.repeat(error[:, k], features.shape[1]), table) for k in range(kinds)], axis=1)
        slope[rare] = 0
        for values, step, total in ((model.weights, slope, speed[0]), (model.transitions, seen_steps - expected, speed[1])):
            step = step - decay * values
            total += step**2
            values += rate * step / np.sqrt(total)
    return model
