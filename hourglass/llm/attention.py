"""A small causal self-attention model of subword ids, in numpy.

One attention head over a context window feeds a hidden layer that predicts the next id's group, in two
steps: first its class, then the group among those of the class. So an id costs CLASSES + MEMBERS
exponentials instead of one per group. Frequent ids are groups of their own; the others share groups,
within which an id's probability follows its count in the training texts.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

#: Ids in a context window, and those that a window scores: its last ones, which have most context.
WINDOW, STEP = 16, 12
WIDTH, HIDDEN = 16, 32
#: Classes of groups, and groups in each.
CLASSES, MEMBERS = 32, 64
#: Groups that the less frequent ids share; every other group is one frequent id.
SHARED = 64
#: Training steps of a task before its steps grow.
FINE_STEPS = 50


class Attention(NamedTuple):
    group: np.ndarray    #: per id: its group
    inside: np.ndarray   #: per id: log probability within its group
    weights: dict[str, np.ndarray]


def _exp_and_sum(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials of ``x``, in its place, and their sum along the last axis.

    Logits are bounded instead of shifted by their maximum, and summed by a product: numpy takes maxima and
    sums of short rows slowly. A masked logit keeps a share of e^-80.
    """
    np.exp(np.clip(x, -80, 80, out=x), out=x)
    return x, _times(x, np.ones((x.shape[-1], 1), np.float32))


def _softmax(x: np.ndarray) -> np.ndarray:
    x, total = _exp_and_sum(x)
    x /= total
    return x


_FUTURE = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)


def _times(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """``x @ w`` as one product of two matrices instead of one per window."""
    return (x.reshape(-1, x.shape[-1]) @ w).reshape(*x.shape[:-1], w.shape[-1])


def _forward(w: dict[str, np.ndarray], groups: np.ndarray) -> tuple[np.ndarray, ...]:
    x = w["embed"][groups] + w["place"]
    return _attend(w, x, *(_times(x, w[name]) for name in ("query", "key", "value")))


def _attend(w: dict[str, np.ndarray], x: np.ndarray, q: np.ndarray, k: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, ...]:
    a = _softmax(q @ k.transpose(0, 2, 1) / np.float32(WIDTH ** 0.5) + _FUTURE)
    z = np.concatenate([x, a @ v], -1)
    return x, q, k, v, a, z, np.maximum(_times(z, w["up"]) + w["up_bias"], 0)


def _groups_by_rank(size: int) -> np.ndarray:
    """Group of each id of a vocabulary, ids ordered from the most frequent; each class gets a share of all ranks."""
    rank = np.arange(size)
    single = CLASSES * MEMBERS - SHARED
    rank = np.where(rank < single, rank, single + rank % SHARED)
    return rank % CLASSES * MEMBERS + rank // CLASSES


def _logits(w: dict[str, np.ndarray], hidden: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, ...]:
    """(hidden, class logits, member logits, bounds of the classes); ``groups`` must be sorted.

    The returned hidden rows end with a one, which carries the bias.
    """
    hidden = np.concatenate([hidden, np.ones((len(hidden), 1), np.float32)], 1)
    bounds = np.searchsorted(groups, np.arange(CLASSES + 1) * MEMBERS)
    members = np.empty((len(hidden), MEMBERS), np.float32)
    for c in np.flatnonzero(np.diff(bounds)):
        np.matmul(hidden[bounds[c]:bounds[c + 1]], w["member"][c], out=members[bounds[c]:bounds[c + 1]])
    return hidden, hidden @ w["class"], members, bounds


def untrained(count: np.ndarray, seed: int = 7) -> Attention:
    """A model that gives each id its share of ``count``, its number in the training texts, in any context."""
    count = count + 0.1
    group = np.empty(len(count), np.int64)
    group[np.argsort(-count, kind="stable")] = _groups_by_rank(len(count))
    n = CLASSES * MEMBERS
    share = np.bincount(group, count, n)
    inside = np.log(count / share[group]).astype(np.float32)

    draw = np.random.default_rng(seed)
    shapes = {"embed": (n, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH),
              "up": (2 * WIDTH, HIDDEN), "up_bias": (HIDDEN,), "class": (HIDDEN + 1, CLASSES), "member": (CLASSES, HIDDEN + 1, MEMBERS)}
    w = {k: (draw.normal(0, 0.15, s) if len(s) > 1 else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}
    share = share.reshape(CLASSES, MEMBERS) / count.sum() + 1e-9
    w["class"][-1], w["member"][:, -1] = np.log(share.sum(1)), np.log(share / share.sum(1, keepdims=True))
    return Attention(group, inside, w)


def _gradients(w: dict[str, np.ndarray], seen: np.ndarray, next_: np.ndarray, used: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean loss over the ``used`` places of windows of groups."""
    x, q, k, v, a, z, r = _forward(w, seen)
    flat = lambda y: y.reshape(-1, y.shape[-1])
    order = np.argsort(next_, axis=None, kind="stable")
    next_ = next_.ravel()[order]
    hidden, classes, members, bounds = _logits(w, flat(r)[order], next_)
    share = (used.ravel()[order] / max(1, used.sum()))[:, None].astype(np.float32)
    rows = np.arange(len(next_))
    classes, members = _softmax(classes), _softmax(members)
    classes[rows, next_ // MEMBERS] -= 1
    members[rows, next_ % MEMBERS] -= 1
    classes *= share
    members *= share
    g = {"class": hidden.T @ classes, "member": np.zeros_like(w["member"])}
    back = classes @ w["class"].T
    for c in np.flatnonzero(np.diff(bounds)):
        part = slice(bounds[c], bounds[c + 1])
        g["member"][c] = hidden[part].T @ members[part]
        back[part] += members[part] @ w["member"][c].T
    d = np.empty_like(r)
    flat(d)[order] = back[:, :-1]
    d *= r > 0
    g |= {"up": flat(z).T @ flat(d), "up_bias": flat(d).sum(0)}
    d = _times(d, w["up"].T)
    dx, dh = d[..., :WIDTH].copy(), d[..., WIDTH:]
    da, dv = dh @ v.transpose(0, 2, 1), a.transpose(0, 2, 1) @ dh
    ds = a * (da - (da * a).sum(-1, keepdims=True)) / np.float32(WIDTH ** 0.5)
    dq, dk = ds @ k, ds.transpose(0, 2, 1) @ q
    for name, part in (("query", dq), ("key", dk), ("value", dv)):
        g[name] = flat(x).T @ flat(part)
        dx += _times(part, w[name].T)
    g["place"] = dx.sum(0)
    g["embed"] = np.zeros_like(w["embed"])
    np.add.at(g["embed"], seen, dx)
    return g


class _Steps:
    """Adam steps that change the weights ``w`` in place."""

    def __init__(self, w: dict[str, np.ndarray]) -> None:
        self.w, self.done = w, 0
        self.moment = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in w.items()}

    def take(self, gradients: dict[str, np.ndarray], rate: float) -> None:
        self.done += 1
        rate *= min(1, self.done / 30)
        for name, grad in gradients.items():
            m, s = self.moment[name]
            m += 0.1 * (grad - m)
            s += 0.01 * (grad ** 2 - s)
            self.w[name] -= (rate * (m / (1 - 0.9 ** self.done)) / (np.sqrt(s / (1 - 0.99 ** self.done)) + 1e-8)).astype(np.float32)


def fit(ids: np.ndarray, offsets: np.ndarray, size: int, start: int, steps: int = 2500, batch: int = 64, seed: int = 7,
        count: np.ndarray | None = None) -> Attention:
    """Train on windows drawn from texts given as flat ``ids``; ``size`` is the vocabulary, ``start`` the id before a text.

    ``count`` is how often each id occurs in all training texts, if these are more than the given ones.
    """
    model = untrained(np.bincount(ids, minlength=size) if count is None else count, seed)
    if not len(ids):
        return model
    draw = np.random.default_rng(seed)
    inputs, targets, begins, _, _ = context_windows(ids, offsets, start)
    adam = _Steps(model.weights)
    for step in range(1, steps + 1):
        at = begins[draw.integers(0, len(begins), batch)][:, None] + np.arange(WINDOW)
        used = at < len(inputs)
        at = np.minimum(at, len(inputs) - 1)
        adam.take(_gradients(model.weights, model.group[inputs[at]], model.group[targets[at]], used), 0.01 * (1 - 0.9 * step / steps))
    return model


def fit_further(model: Attention, texts: Iterable[tuple[np.ndarray, np.ndarray]], start: int, rate: float, batch: int = 64,
                seed: int = 7) -> tuple[dict[str, np.ndarray], int]:
    """(weights, ids learned from) after one pass over ``texts``, slices of (ids, offsets); every id is a target once.

    After FINE_STEPS steps of ``batch`` windows, which short passes need to learn at all, steps take four times as many.
    """
    draw = np.random.default_rng(seed)
    w = {k: v.copy() for k, v in model.weights.items()}
    adam, learned = _Steps(w), 0
    for ids, offsets in texts:
        inputs, targets, begins, _, ends = context_windows(ids, offsets, start, WINDOW)
        seen, following = model.group[inputs], model.group[targets]
        order = draw.permutation(len(begins))
        k = 0
        while k < len(order):
            part = order[k:k + (batch if adam.done < FINE_STEPS else 4 * batch)]
            k += len(part)
            at = begins[part, None] + np.arange(WINDOW)
            used = at < ends[part, None]
            at = np.minimum(at, len(ids) - 1)
            adam.take(_gradients(w, seen[at], following[at], used), rate)
        learned += len(ids)
    return w, learned


def context_windows(ids: np.ndarray, offsets: np.ndarray, start: int, step: int = STEP) -> tuple[np.ndarray, ...]:
    """(inputs, targets, first place of each window, whether it opens its text, its text's end).

    An input is the id before its target; each text opens with ``start``. Windows begin every ``step`` ids.
    """
    inputs = np.empty(len(ids), np.int64)
    inputs[1:] = ids[:-1]
    size = np.diff(offsets)
    inputs[offsets[:-1][size > 0]] = start
    number = np.where(size > 0, np.maximum(1, -(-(size - WINDOW + step) // step)), 0)
    text = np.repeat(np.arange(len(size)), number)
    place = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    return inputs, ids, offsets[text] + place * step, place == 0, offsets[text + 1]


def score(model: Attention, ids: np.ndarray, offsets: np.ndarray, start: int, batch: int = 256) -> np.ndarray:
    """Natural log probability of each text; every id is scored once, in the window with most context."""
    inputs, targets, begins, opens, ends = context_windows(ids, offsets, start)
    seen, following, inside = model.group[inputs], model.group[targets], model.inside[targets]
    w = model.weights
    # Per group once, not per id: its embedding with the query, key and value that follow from it.
    parts = np.concatenate([np.eye(WIDTH, dtype=np.float32), w["query"], w["key"], w["value"]], 1)
    embed, place = w["embed"] @ parts, w["place"] @ parts
    known = np.zeros(len(ids) + 1)
    for k in range(0, len(begins), batch):
        at = begins[k:k + batch, None] + np.arange(WINDOW)
        wanted = (at < ends[k:k + batch, None]) & (opens[k:k + batch, None] | (np.arange(WINDOW) >= WINDOW - STEP))
        at = np.minimum(at, len(ids) - 1)
        hidden = _attend(w, *np.split(embed[seen[at]] + place, 4, -1))[-1][wanted]
        at = at[wanted]
        order = np.argsort(following[at].astype(np.uint16), kind="stable")
        at = at[order]
        next_ = following[at]
        _, classes, members, _ = _logits(w, hidden[order], next_)
        found = inside[at]
        for logit, chosen in ((classes, next_ // MEMBERS), (members, next_ % MEMBERS)):
            found += logit[np.arange(len(at)), chosen]
            found -= np.log(_exp_and_sum(logit)[1][:, 0])
        known[at + 1] = found
    return np.diff(np.cumsum(known)[offsets])
