"""A linear-chain conditional random field over the shapes of words.

Each word is described by a small bit code (which kinds of characters it has, how
long it is, how many digits, whether it is a cue word such as "password"). Scores
come from the codes of a word and of its neighbours, and from pairs of labels.
"""

from __future__ import annotations

import numpy as np

from tablescope.llm.columnar import LOWER, RangeHash, BYTE_VALUES, Texts, Words

# Kinds of characters, one bit each.
CHARACTERS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "@", ".", "=:", "+", "-", "()", "\"'`", "!?,;", "#$%&*|<>~^{}[]\\/_"]
_BITS = np.zeros(256, np.uint32)
_BITS[128:] = 1  # letters beyond ASCII count as lower case
for _bit, _characters in enumerate(CHARACTERS):
    _BITS[list(_characters.encode())] |= 1 << _bit
# Then digits (4, 7 and 15 or more, one bit each), length (12 and 24 or more), and the cue words.
DIGITS, LENGTHS = (4, 7, 15), (12, 24)
CUES = ["password", "passwd", "token", "secret", "key", "api_key", "apikey", "pwd"]
N_BITS = len(CHARACTERS) + len(DIGITS) + len(LENGTHS) + 1


def shape_codes(texts: Texts, words: Words) -> np.ndarray:
    """The bit code of every word."""
    if not len(words.starts):
        return np.zeros(0, np.uint32)
    edges = np.stack([words.starts, words.ends], axis=1).ravel()
    bits = np.append(_BITS[texts.data], np.uint32(0))
    codes = np.bitwise_or.reduceat(bits, edges)[::2]
    digits = np.concatenate([[0], np.cumsum(bits[:-1] == 1 << 2)])
    digits = digits[words.ends] - digits[words.starts]
    bit = len(CHARACTERS)
    for values, limits in ((digits, DIGITS), (words.ends - words.starts, LENGTHS)):
        for limit in limits:
            codes |= (values >= limit).astype(np.uint32) << np.uint32(bit)
            bit += 1
    # A cue word may carry its value after "=" or ":", so only its letters in front count.
    data = LOWER[texts.data]
    sums = RangeHash(BYTE_VALUES[data])
    for cue in CUES:
        long = np.flatnonzero(words.ends - words.starts >= len(cue))
        spelled = np.frombuffer(cue.encode(), np.uint8)
        long = long[data[words.starts[long]] == spelled[0]]
        want = RangeHash(BYTE_VALUES[spelled]).of(np.array([0]), np.array([len(cue)]))[0]
        starts = words.starts[long]
        codes[long[sums.of(starts, starts + len(cue)) == want]] |= np.uint32(1 << bit)
    return codes


def _columns(codes: np.ndarray) -> np.ndarray:
    """Codes as 0/1 features, the last one always 1."""
    bits = (codes[:, None] >> np.arange(N_BITS, dtype=np.uint32)) & 1
    return np.concatenate([bits, np.ones((len(codes), 1))], axis=1)


class ShapeField:
    """The trained field: ``weights[place]`` for the word before, the word and the word after."""

    def __init__(self, n_labels: int):
        self.n_labels = n_labels
        self.weights = np.zeros((3, N_BITS + 1, n_labels))
        self.pairs = np.zeros((n_labels, n_labels))

    def emissions(self, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Score of every label for every word; ``first`` marks the words that begin a line."""
        slot = np.zeros(1 << N_BITS, np.int32)
        slot[codes] = 1
        known = np.flatnonzero(slot).astype(np.uint32)
        slot[known] = np.arange(len(known))
        which = slot[codes]
        before, here, after = _columns(known) @ self.weights
        scores = here[which]
        scores[1:] += np.where(first[1:, None], 0, before[which[:-1]])
        scores[:-1] += np.where(first[1:, None], 0, after[which[1:]])
        return scores

    def fit(self, lines: list[tuple[np.ndarray, np.ndarray]], steps: int = 400, rate: float = 0.1, decay: float = 0.003) -> ShapeField:
        """Maximum likelihood with a squared penalty, by Adam on codes and labels of whole lines."""
        codes, labels = np.concatenate([c for c, _ in lines]), np.concatenate([y for _, y in lines])
        sizes = np.array([len(c) for c, _ in lines])
        ends = np.cumsum(sizes)
        first = np.zeros(len(codes), dtype=bool)
        first[ends - sizes] = True
        here = _columns(codes)
        before, after = np.zeros_like(here), np.zeros_like(here)
        before[1:] = np.where(first[1:, None], 0, here[:-1])
        after[:-1] = np.where(first[1:, None], 0, here[1:])
        columns = np.concatenate([before, here, after], axis=1)
        truth = np.eye(self.n_labels)[labels]
        follows = np.flatnonzero(~first)
        true_pairs = np.zeros_like(self.pairs)
        np.add.at(true_pairs, (labels[follows - 1], labels[follows]), 1)
        x = np.concatenate([self.weights.ravel(), self.pairs.ravel()])
        speed, square = np.zeros_like(x), np.zeros_like(x)
        cut = self.weights.size
        for step in range(1, steps + 1):
            self.weights, self.pairs = x[:cut].reshape(self.weights.shape), x[cut:].reshape(self.pairs.shape)
            likely, pairs = self._expected(columns @ self.weights.reshape(-1, self.n_labels), first, sizes)
            slope = np.concatenate([(columns.T @ (likely - truth)).ravel(), (pairs - true_pairs).ravel()]) / len(lines) + decay * x
            speed = 0.9 * speed + 0.1 * slope
            square = 0.99 * square + 0.01 * slope**2
            x = x - rate * (speed / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return self

    def _expected(self, scores: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of every label at every word, and the expected number of label pairs."""
        n, move = len(scores), np.exp(self.pairs)
        local = np.exp(scores - scores.max(axis=1, keepdims=True))
        ahead, behind = np.empty_like(scores), np.ones_like(scores)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
        for t in range(int(sizes[0])):
            at = starts[: np.count_nonzero(sizes > t)] + t
            ahead[at] = local[at] * (ahead[at - 1] @ move if t else 1)
            ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
        for t in range(int(sizes[0]) - 2, -1, -1):
            at = starts[: np.count_nonzero(sizes > t + 1)] + t
            behind[at] = (local[at + 1] * behind[at + 1]) @ move.T
            behind[at] /= behind[at].sum(axis=1, keepdims=True)
        likely = ahead * behind
        likely /= likely.sum(axis=1, keepdims=True)
        at = np.flatnonzero(~first)
        both = ahead[at - 1][:, :, None] * move * (local[at] * behind[at])[:, None, :] if n else np.zeros((0, *move.shape))
        return likely, (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)

    def decode(self, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The best labels of all lines (Viterbi), all lines a step at a time.

        Where every word of a line prefers label 0 by more than two pairs of labels can
        win back, the line is all 0 and needs no search.
        """
        n = len(codes)
        labels = np.zeros(n, np.int8)
        if not n:
            return labels
        scores = self.emissions(codes, first)
        gain = max(0.0, float(self.pairs.max() - self.pairs[0, 0]))
        other = scores[:, 1].copy()
        for label in range(2, self.n_labels):
            np.maximum(other, scores[:, label], out=other)
        unsure = scores[:, 0] - other <= 2 * gain
        starts = np.flatnonzero(first)
        sizes = np.diff(np.append(starts, n))
        search = np.logical_or.reduceat(unsure, starts)
        starts, sizes = starts[search], sizes[search]
        if not len(starts):
            return labels
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        reach = len(sizes) - np.searchsorted(sizes[::-1], np.arange(int(sizes[0])), side="right")
        back = np.zeros((n, self.n_labels), np.int8)
        for t in range(1, int(sizes[0])):
            at = starts[: reach[t]] + t
            paths = scores[at - 1][:, :, None] + self.pairs
            back[at] = paths.argmax(axis=1)
            scores[at] += paths.max(axis=1)
        last = starts + sizes - 1
        labels[last] = scores[last].argmax(axis=1)
        for t in range(int(sizes[0]) - 2, -1, -1):
            at = starts[: reach[t + 1]] + t
            labels[at] = back[at + 1, labels[at + 1]]
        return labels
