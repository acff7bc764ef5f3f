"""A small causal self-attention language model over subword ids, in numpy.

The model reads a window of subwords and mixes a fixed number of subword
distributions ("topics"): attention over the window decides the shares, and each
topic's distribution is estimated from the subwords it explains.  A probability is
then a short sum instead of a softmax over the vocabulary.

Windows overlap.  Each predicts its last ``STEP`` subwords and sees ``BEFORE`` more
in front of them, so every subword is scored once and never without context.

Fitting goes in rounds.  In each, tasks ``learn`` from their own texts, all starting
with the same model.  What they return adds up and has the same size for any number of
texts; ``update`` makes the next model of the total.
"""

from __future__ import annotations

import numpy as np

STEP, BEFORE = 24, 8
WIDTH, TOPICS = 16, 32

#: Weight of the topics' first random guess, as a share of all training texts.
FIRST = 0.01

#: query i may look at inputs 0 to BEFORE + i
_MASK = (np.arange(STEP + BEFORE)[None, :] <= BEFORE + np.arange(STEP)[:, None]).astype(np.float32)


def windows(ids: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, targets (-1 past the end of a text) and the text of each window.

    ``ids`` holds texts end to end; each is taken to follow end marks.
    """
    sizes = np.diff(offsets)
    count = -(-sizes // STEP)
    text = np.repeat(np.arange(len(sizes)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    first = offsets[text] + number * STEP
    at = first[:, None] + np.arange(STEP)
    targets = np.where(at < offsets[text + 1][:, None], ids[np.minimum(at, len(ids) - 1)], -1)
    at = first[:, None] + np.arange(-BEFORE - 1, STEP - 1)
    inside = (at >= offsets[text][:, None]) & (at < offsets[text + 1][:, None])
    return np.where(inside, ids[np.clip(at, 0, len(ids) - 1)], end), targets, text


def _add_rows(total: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add each row to the row of ``total`` that ``at`` names; rows may meet.

    Complex numbers add two neighbouring columns in one step.
    """
    width = total.shape[1] // 2
    place = (at.astype(np.intp)[:, None] * width + np.arange(width)).ravel()
    np.add.at(total.reshape(-1).view(np.complex64), place, rows.reshape(-1).view(np.complex64))


def _row_sums(x: np.ndarray) -> np.ndarray:
    """Sums over the last axis, which is kept; a product is faster than ``sum`` on short rows."""
    return x @ np.ones((x.shape[-1], 1), x.dtype)


def _exp(x: np.ndarray) -> np.ndarray:
    """The exponential, in place.  The bounds keep sums finite and above zero."""
    return np.exp(np.clip(x, -40, 60, out=x), out=x)


def _slope(x: np.ndarray, d: np.ndarray) -> np.ndarray:
    """The slope of the weights that made a result with slope ``d`` from ``x``."""
    return (x.transpose(0, 2, 1) @ d).sum(axis=0)


class AttentionModel:
    """For texts that ``end`` closes; ``counts`` says how often the training texts have each subword.

    Subwords that they never have share one place, and its probability evenly.
    """

    def __init__(self, counts: np.ndarray, end: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        known = np.flatnonzero(counts)
        self.place = np.full(len(counts), len(known), np.min_scalar_type(-len(counts) - 1))
        self.place[known] = np.arange(len(known))
        self.rest = max(1, len(counts) - len(known))
        self.end = int(self.place[end])
        size = len(known) + 1
        new = lambda *shape, scale=0.1: rng.normal(0, scale, shape).astype(np.float32)
        self.weights = {
            "embedding": new(size, WIDTH, scale=0.3),
            "place": new(STEP + BEFORE, WIDTH),
            "query": new(WIDTH, WIDTH, scale=0.3),
            "key": new(WIDTH, WIDTH, scale=0.3),
            "value": new(WIDTH, WIDTH, scale=0.3),
            "out": new(WIDTH, TOPICS),
            "last": new(WIDTH, TOPICS, scale=0.3),
            "bias": new(TOPICS),
        }
        self.general = (np.append(counts[known], 0) + 0.5)[:, None]
        #: How often each topic explains each subword: at first by chance, with little weight.
        self.explained = self.general * rng.gamma(1.0, 1.0, (size, TOPICS)) * FIRST / TOPICS
        self.general = (self.general / self.general.sum()).astype(np.float32)
        self.learned = None
        self._prepare()

    def _shares(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 20 * self.general) / (counts.sum(axis=0) + 20)

    def _prepare(self) -> None:
        self.topics = self._shares(self.explained).astype(np.float32)
        w = self.weights
        last = w["embedding"], w["place"][BEFORE:]
        #: What a subword and what its place in the window add to each projection.
        self.parts = {
            "query": [x @ w["query"] / np.float32(WIDTH**0.5) for x in last],
            "key": [x @ w["key"] for x in (w["embedding"], w["place"])],
            "value": [x @ w["value"] @ w["out"] for x in (w["embedding"], w["place"])],
            "last": [last[0] @ w["last"], last[1] @ w["last"] + w["bias"]],
        }

    def log10(self, ids: np.ndarray, offsets: np.ndarray, batch: int = 48) -> np.ndarray:
        """The log10 probability of each text; every text has at least one id."""
        inputs, targets, text = windows(self.place[ids], offsets, self.end)
        total = np.zeros(len(offsets) - 1)
        project = lambda name, x: self.parts[name][0].take(x, axis=0) + self.parts[name][1]
        for i in range(0, len(inputs), batch):
            read, aim = inputs[i : i + batch], targets[i : i + batch]
            look = _exp(project("query", read[:, BEFORE:]) @ project("key", read).transpose(0, 2, 1))
            look *= _MASK
            share = look @ project("value", read)
            share /= _row_sums(look)
            share += project("last", read[:, BEFORE:])
            _exp(share)
            whole = _row_sums(share)[:, :, 0]
            share *= self.topics.take(aim, axis=0)
            p = _row_sums(share)[:, :, 0] / whole
            p[aim == len(self.topics) - 1] /= self.rest
            total += np.bincount(text[i : i + batch], np.where(aim < 0, 0, np.log10(p)).sum(axis=1), len(total))
        return total

    def learn(self, ids: np.ndarray, offsets: np.ndarray, rate: float, batch: int = 96, seed: int = 1) -> None:
        """Go through all windows of some texts once, with gradient steps for the attention,
        and expectation and maximisation with fading counts for the topics.

        Adds to ``learned``: how often each topic explains each subword.
        """
        inputs, targets, _ = windows(self.place[ids], offsets, self.end)
        order = np.random.default_rng(seed).permutation(len(inputs))
        if self.learned is None:
            self.learned = np.zeros_like(self.topics)
            self.recent = self.topics * np.float32(2000)
            # All weights lie end to end, so that a step is taken for all at once.
            self.flat = np.concatenate([w.ravel() for w in self.weights.values()])
            self.weights = self._named(self.flat)
            self.mean, self.square = np.zeros_like(self.flat), np.zeros_like(self.flat)
            self.steps = 0
        w = self.weights
        scale = np.float32(WIDTH**-0.5)
        explained, slopes = np.empty_like(self.recent), np.empty_like(self.flat)
        slope = self._named(slopes)
        every = np.ones(len(self.recent), np.float32)
        back = lambda name: np.ascontiguousarray(w[name].T)
        for i in range(0, len(inputs), batch):
            pick = order[i : i + batch]
            read, aim = inputs[pick], targets[pick]
            real = (aim >= 0)[:, :, None].astype(np.float32)
            x = w["embedding"].take(read, axis=0)
            x += w["place"]
            last = np.ascontiguousarray(x[:, BEFORE:])
            q, k, v = last @ (w["query"] * scale), x @ w["key"], x @ w["value"]
            look = _exp(q @ k.transpose(0, 2, 1))
            look *= _MASK
            look *= 1 / _row_sums(look)
            seen = look @ v
            share = seen @ w["out"]
            share += last @ w["last"]
            share += w["bias"]
            _exp(share)
            # Of each subword, the part that each topic explains.
            blame = self.recent.take(aim, axis=0)
            blame += 20 * self.general.take(aim, axis=0)
            blame *= 1 / (every @ self.recent + 20)
            blame *= share
            blame *= real / _row_sums(blame)
            explained[:] = 0
            _add_rows(explained, aim.ravel(), blame.reshape(-1, TOPICS))
            self.learned += explained
            self.recent *= np.float32(0.985)
            self.recent += explained
            # Slopes are summed over all subwords and divided by their number at the end.
            share *= real / _row_sums(share)
            share -= blame
            d_seen = share @ back("out")
            d_look = d_seen @ v.transpose(0, 2, 1)
            d_look -= _row_sums(d_seen * seen)
            d_look *= look
            d_q, d_k, d_v = d_look @ k, d_look.transpose(0, 2, 1) @ q, look.transpose(0, 2, 1) @ d_seen
            d_q *= scale
            d_x = d_k @ back("key")
            d_x += d_v @ back("value")
            d_last = d_q @ back("query")
            d_last += share @ back("last")
            d_x[:, BEFORE:] += d_last
            slope["embedding"][:] = 0
            _add_rows(slope["embedding"], read.ravel(), d_x.reshape(-1, WIDTH))
            slope["place"][:] = d_x.sum(axis=0)
            slope["query"][:], slope["key"][:], slope["value"][:] = _slope(last, d_q), _slope(x, d_k), _slope(x, d_v)
            slope["out"][:], slope["last"][:] = _slope(seen, share), _slope(last, share)
            slope["bias"][:] = share.sum(axis=0).sum(axis=0)
            slopes /= real.sum()
            self.steps += 1
            self.mean += np.float32(0.1) * (slopes - self.mean)
            slopes *= slopes
            self.square += np.float32(0.01) * (slopes - self.square)
            size = np.sqrt(self.square * np.float32(1 / (1 - 0.99**self.steps)))
            size += np.float32(1e-8)
            self.flat -= np.float32(rate / (1 - 0.9**self.steps)) * self.mean / size

    def _named(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """The parts of ``flat``, which holds one number for each weight, in the weights' shapes."""
        ends = np.cumsum([w.size for w in self.weights.values()])
        parts = np.split(flat, ends[:-1])
        return {name: part.reshape(w.shape) for (name, w), part in zip(self.weights.items(), parts, strict=True)}

    def sums(self) -> np.ndarray:
        """What was learned, end to end: the topics' counts, and the weights times the number of subwords."""
        n = self.learned.sum(dtype=float)
        return np.concatenate([self.learned.ravel(), *(w.ravel() * n for w in self.weights.values()), [n]])

    def update(self, sums: np.ndarray, keep: float) -> None:
        """Take over the total of ``sums``; earlier counts of the topics stay with weight ``keep``."""
        at = self.explained.size
        self.explained = keep * self.explained + sums[:at].reshape(self.explained.shape)
        for name, w in self.weights.items():
            self.weights[name] = (sums[at : at + w.size] / sums[-1]).reshape(w.shape).astype(np.float32)
            at += w.size
        self._prepare()
