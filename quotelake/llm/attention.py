"""A small causal self-attention language model over subword ids, in numpy.

Each position attends to itself and the positions before it, up to `CONTEXT`, and what it
gathers chooses among `MIXTURE` distributions over subwords. One more distribution is the
subwords' frequency in the whole corpus. The next subword's probability is the mixture's, so
it sums to one over the vocabulary without a softmax over all of it at every position.
"""

from __future__ import annotations

import numpy as np

#: Positions a subword may look back on, and subwords scored per window; windows overlap by the former.
CONTEXT = 32
STRIDE = 32
KEY_WIDTH, MIXTURE = 16, 64

#: Windows computed at once, few enough for a processor's cache.
BLOCK = 64

#: Windows whose expected counts are added up at once; a multiple of `BLOCK`.
COUNTED = 1024


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def bounded_exp(x: np.ndarray) -> np.ndarray:
    """exp of x, in place; x is kept within what sums of 32-bit floats can hold."""
    return np.exp(np.clip(x, -80, 80, out=x), out=x)


def sums_by_id(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(distinct ids, sum of each one's rows); negative ids are left out."""
    ids, rows = ids.ravel(), rows.reshape(-1, rows.shape[-1])
    if ids.max(initial=0) < 2 ** 15:
        ids = ids.astype(np.int16)  # sorted in a quarter of the time
    order = np.argsort(ids, kind="stable")
    order = order[np.searchsorted(ids, 0, sorter=order):]
    edges = np.append(np.flatnonzero(np.diff(ids[order], prepend=-1)), len(order))
    begins, times = edges[:-1], np.diff(edges)
    total = rows.take(order[begins], 0)
    total[times == 2] += rows.take(order[begins[times == 2] + 1], 0)
    often = np.flatnonzero(times > 2)
    rows, ones = rows.take(order[np.repeat(times > 2, times)], 0), np.ones(len(order), np.float32)
    ends = np.cumsum(times[often])
    for i, a, b in zip(often.tolist(), (ends - times[often]).tolist(), ends.tolist()):  # faster than np.add.reduceat
        np.dot(ones[:b - a], rows[a:b], out=total[i])
    return ids[order[begins]].astype(np.int64), total


def windows(texts: list[np.ndarray], start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(inputs, targets, text) of overlapping windows that hold every subword of every text as a target once.

    Inputs before a text's beginning are `start`; targets past its end are -1.
    """
    inputs, targets, owner = [], [], []
    for i, ids in enumerate(texts):
        n = -(-len(ids) // STRIDE)
        padded = np.full(n * STRIDE + CONTEXT, start, np.int32)
        padded[CONTEXT:CONTEXT + len(ids)] = ids
        inputs.append(np.lib.stride_tricks.sliding_window_view(padded[:-1], CONTEXT + STRIDE - 1)[::STRIDE])
        wanted = np.full(n * STRIDE, -1, np.int32)
        wanted[:len(ids)] = ids
        targets.append(wanted.reshape(n, STRIDE))
        owner.append(np.full(n, i))
    return np.concatenate(inputs), np.concatenate(targets), np.concatenate(owner)


class AttentionModel:
    def __init__(self, frequency: np.ndarray, seed: int = 0):
        """`frequency`: each subword's probability in the corpus, all above zero."""
        rng, n = np.random.default_rng(seed), len(frequency)
        normal = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        self.tables = {"query": normal(n, KEY_WIDTH), "key": normal(n, KEY_WIDTH), "value": normal(n, MIXTURE), "own": normal(n, MIXTURE)}
        self.near = np.zeros(CONTEXT, np.float32)
        spread = frequency[:, None] * np.exp(rng.normal(0, 0.5, (n, MIXTURE)))
        spread[:, 0] = frequency
        self.frequency, self.mixture = frequency, (spread / spread.sum(axis=0)).astype(np.float32)
        back = (CONTEXT - 1 + np.arange(STRIDE))[:, None] - np.arange(CONTEXT + STRIDE - 1)
        self.seen, self.back = (back >= 0) & (back < CONTEXT), np.clip(back, 0, CONTEXT - 1)

    def _forward(self, inputs: np.ndarray):
        here = inputs[:, CONTEXT - 1:]
        q, k, v = self.tables["query"][here], self.tables["key"][inputs], self.tables["value"][inputs]
        scores = q @ k.transpose(0, 2, 1) + np.where(self.seen, self.near[self.back], np.float32(-1e9))
        attention = softmax(scores)
        return here, q, k, v, attention, softmax(attention @ v + self.tables["own"][here])

    def _weighed(self, inputs: np.ndarray, targets: np.ndarray):
        """For blocks of windows, each distribution's weight at each position and the target's probability in it.

        Weights are in proportion only, which spares the passes that would make them sum to one.
        """
        near = np.where(self.seen, np.exp(self.near[self.back]), np.float32(0))
        for at in range(0, len(inputs), BLOCK):
            x = inputs[at:at + BLOCK]
            here = x[:, CONTEXT - 1:]
            attention = bounded_exp(self.tables["query"].take(here, 0) @ self.tables["key"].take(x, 0).transpose(0, 2, 1))
            attention *= near
            weights = attention @ self.tables["value"].take(x, 0)
            weights *= (1 / (attention @ np.ones(x.shape[1], np.float32)))[..., None]
            weights += self.tables["own"].take(here, 0)
            bounded_exp(weights)
            yield weights, self.mixture.take(np.maximum(targets[at:at + BLOCK], 0), 0)

    def log10(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """log10 probability of each window's targets together."""
        found = [np.einsum("wsm,wsm->ws", weights, given) / (weights @ np.ones(MIXTURE, np.float32))
                 for weights, given in self._weighed(inputs, targets)]
        p = np.concatenate([*found, np.empty((0, STRIDE), np.float32)])
        return np.where(targets >= 0, np.log10(np.maximum(p, 1e-30)), 0).sum(axis=1, dtype=np.float64)

    def add_expected_counts(self, inputs: np.ndarray, targets: np.ndarray, counts: np.ndarray) -> None:
        """Add to `counts` (subwords x distributions) how often each target is expected to come from each distribution."""
        for begin in range(0, len(inputs), COUNTED):
            wanted = targets[begin:begin + COUNTED]
            shares = []
            for weights, given in self._weighed(inputs[begin:begin + COUNTED], wanted):
                weights *= given
                weights *= (1 / (weights @ np.ones(MIXTURE, np.float32) + np.float32(1e-30)))[..., None]
                shares.append(weights)
            used, total = sums_by_id(wanted, np.concatenate(shares))
            counts[used] += total

    def learn(self, inputs: np.ndarray, targets: np.ndarray, counts: np.ndarray, squares: dict[str, np.ndarray], rate: float) -> None:
        """One Adagrad step of the attention weights on all given windows; adds to `counts` as `add_expected_counts` does.

        `squares` holds what earlier steps left behind, and is empty before the first.
        """
        if not squares:
            squares |= {name: np.full(len(t), 1e-3, np.float32) for name, t in [*self.tables.items(), ("near", self.near)]}
        # Products are fastest with a row for each input and a column for each position.
        near = np.ascontiguousarray(np.where(self.seen, np.exp(self.near[self.back]), np.float32(0)).T)
        ones, each, d_near = np.ones(MIXTURE, np.float32), np.ones((1, len(near)), np.float32), np.zeros(near.shape, np.float32)
        shares = np.empty((len(inputs), STRIDE, MIXTURE), np.float32)
        d_here = np.empty((len(inputs), STRIDE, 2 * (MIXTURE + KEY_WIDTH)), np.float32)
        d_before = np.empty((len(inputs), CONTEXT - 1, MIXTURE + KEY_WIDTH), np.float32)
        d_own, d_query, d_value, d_key = np.split(d_here, np.cumsum([MIXTURE, KEY_WIDTH, MIXTURE]), axis=2)
        for at in range(0, len(inputs), BLOCK):
            part = slice(at, at + BLOCK)
            x, y = inputs[part], targets[part]
            here = x[:, CONTEXT - 1:]
            q, k, v = self.tables["query"].take(here, 0), self.tables["key"].take(x, 0), self.tables["value"].take(x, 0)
            attention = bounded_exp(k @ np.ascontiguousarray(q.transpose(0, 2, 1)))
            attention *= near
            attention *= 1 / (each @ attention)
            error = attention.transpose(0, 2, 1) @ v
            error += self.tables["own"].take(here, 0)
            bounded_exp(error)
            error *= (1 / (error @ ones))[..., None]
            share = np.multiply(error, self.mixture.take(np.maximum(y, 0), 0), out=shares[part])
            share *= (1 / (share @ ones + np.float32(1e-30)))[..., None]
            error -= share
            error[y < 0] = 0
            d_input = attention @ error
            d_value[part], d_before[part, :, :MIXTURE] = d_input[:, CONTEXT - 1:], d_input[:, :CONTEXT - 1]
            d_scores = v @ np.ascontiguousarray(error.transpose(0, 2, 1))
            d_scores *= attention
            attention *= each @ d_scores
            d_scores -= attention
            d_near += d_scores.sum(axis=0)
            d_input = d_scores @ q
            d_key[part], d_before[part, :, MIXTURE:] = d_input[:, CONTEXT - 1:], d_input[:, :CONTEXT - 1]
            d_own[part], d_query[part] = error, d_scores.transpose(0, 2, 1) @ k
        used, total = sums_by_id(targets, shares)
        counts[used] += total
        # Windows that follow each other share subwords, whose gradients are put together first.
        first = np.append(True, (inputs[1:, :CONTEXT - 1] != inputs[:-1, STRIDE:]).any(axis=1))
        before, rest = sums_by_id(inputs[first, :CONTEXT - 1], d_before[first])
        d_before[first] = 0
        d_here[:-1, 1:, MIXTURE + KEY_WIDTH:] += d_before[1:]
        own, total = sums_by_id(inputs[:, CONTEXT - 1:], d_here)
        used = np.union1d(own, before)
        gradients = np.zeros((len(used), total.shape[1]), np.float32)
        gradients[np.searchsorted(used, own)] = total
        gradients[np.searchsorted(used, before), -rest.shape[1]:] += rest
        names = ["own", "query", "value", "key"]
        for name, gradient in zip(names, np.split(gradients, np.cumsum([self.tables[n].shape[1] for n in names])[:-1], axis=1)):
            squares[name][used] += (gradient * gradient).mean(axis=1)
            self.tables[name][used] -= rate * gradient / np.sqrt(squares[name][used])[:, None]
        gradient = np.bincount(self.back[self.seen], d_near.T[self.seen], CONTEXT).astype(np.float32)
        squares["near"] += gradient * gradient
        self.near -= rate * gradient / np.sqrt(squares["near"])

    def fit(self, inputs: np.ndarray, targets: np.ndarray, steps: int = 1000, batch: int = 64, rate: float = 0.4, seed: int = 1) -> None:
        """About `steps` Adagrad steps for the attention; the distributions follow from what they were held responsible for."""
        rng, squares = np.random.default_rng(seed), {}
        for epoch in range(-(-steps * batch // len(inputs))):
            counts = np.zeros((len(self.frequency), MIXTURE), np.float32)
            for step, at in enumerate(np.array_split(rng.permutation(len(inputs)), max(1, len(inputs) // batch))):
                self.learn(inputs[at], targets[at], counts, squares, rate)
                if step % 100 == 99 or (epoch == 0 and step in (10, 30, 60)):
                    self.refit(counts)
                    counts *= 0.5
            self.refit(counts)

    @property
    def weights(self) -> np.ndarray:
        """The attention weights: a row for each subword, and a last one for the distances."""
        rows = np.hstack([*self.tables.values()])
        return np.vstack([rows, np.pad(self.near, (0, rows.shape[1] - CONTEXT))])

    @weights.setter
    def weights(self, rows: np.ndarray) -> None:
        parts = np.split(rows[:-1].astype(np.float32), np.cumsum([t.shape[1] for t in self.tables.values()])[:-1], axis=1)
        self.tables = {name: np.ascontiguousarray(part) for name, part in zip(self.tables, parts)}
        self.near = rows[-1, :CONTEXT].astype(np.float32)

    def refit(self, counts: np.ndarray, prior: float = 20.0) -> None:
        """Expected counts, smoothed by the corpus frequency; the first distribution stays that frequency."""
        mixture = counts + prior * self.frequency[:, None]
        self.mixture = (mixture / mixture.sum(axis=0)).astype(np.float32)
        self.mixture[:, 0] = self.frequency
