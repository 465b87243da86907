"""A small causal self-attention network, as run on one block of texts inside a task.

One head looks back over a window of embedded subwords, with a learned bias per distance. Its
result and the current subword pass a rectified layer, and a softmax gives the class of the next
subword. With a single head, the query and key projections are one matrix, and the value projection
is part of the layer that follows.

A batch has a row per position and a column per window. Attention is a stack of small matrix
products, one per window. The layers after it have a column per token, so that their loops are long.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np

from stockwarden.llm.arrays import concat_ranges

type Weights = dict[str, np.ndarray]

# Scores are held within this range, so that their exponentials stay within single precision.
_MAX_ATTENTION_SCORE = 40.0
_TRAIN_BATCH_SIZE = 256
_SCORING_BATCH_SIZE = 512


class ModelConfig(NamedTuple):
    """The size of the network. The defaults let a CPU cluster train on every token of a corpus."""

    width: int = 8  # of embeddings and of the hidden layer
    context: int = 16  # subwords in a window
    overlap: int = 4  # of those, how many only give context when a text is scored
    classes: int = 16  # that the softmax chooses from
    embeddings: int | None = (
        None  # by default one per subword in training, and one for the rest
    )


class Windows(NamedTuple):
    """Windows over texts that lie one after the other, each behind the end mark of the last."""

    starts: np.ndarray  # the first token that each predicts
    ends: np.ndarray  # where its text ends
    opens: np.ndarray  # whether it is the first of its text

    def places(self, chosen: np.ndarray, context: int) -> tuple[np.ndarray, np.ndarray]:
        """The tokens that some windows predict at each position, and which are in their text."""
        places = self.starts[chosen] + np.arange(context)[:, None]
        ends = self.ends[chosen]
        return np.minimum(places, ends - 1), places < ends


def build_windows(offsets: np.ndarray, context: int, overlap: int) -> Windows:
    """Windows that cover every text, each sharing ``overlap`` tokens with the one before."""
    stride = context - overlap
    counts = np.maximum(-(-(np.diff(offsets) - overlap) // stride), 1)
    number = concat_ranges(np.zeros_like(counts), counts)
    starts = np.repeat(offsets[:-1], counts) + stride * number
    return Windows(starts, np.repeat(offsets[1:], counts), number == 0)


def init_weights(shape: ModelConfig, class_counts: np.ndarray, seed: int) -> Weights:
    """Weights that attend mostly to recent subwords, and predict classes by their frequency."""
    random = np.random.default_rng(seed)
    width = shape.width
    weights = {
        "embedding": random.normal(0, 0.5, (shape.embeddings, width)),
        "query": random.normal(0, 0.1, (width, width)),
        "distance": -0.3 * np.arange(shape.context),
        "from_token": random.normal(0, width**-0.5, (width, width)),
        "from_context": random.normal(0, width**-0.5, (width, width)),
        "hidden_bias": np.ones((width, 1)),
        "output": np.zeros((shape.classes, width)),
        "output_bias": np.log(class_counts / class_counts.sum())[:, None],
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class _Activations(NamedTuple):
    """What a forward pass computes. From ``scale`` on there is one column per token."""

    embedded: np.ndarray  # by window, position and feature
    keys: np.ndarray  # the same by window, feature and position
    queries: np.ndarray
    attention: np.ndarray  # by window, query and key; not yet divided by its sum
    attended: np.ndarray  # likewise undivided
    scale: np.ndarray  # one over that sum
    recalled: np.ndarray  # what the context adds to the hidden layer
    hidden: np.ndarray
    odds: np.ndarray


@cache
def _relative_positions(context: int, skipped: int = 0) -> np.ndarray:
    """How far each key lies before each query. The first ``skipped`` positions ask nothing."""
    return np.arange(skipped, context)[:, None] - np.arange(context)


def _exp_scores(scores: np.ndarray) -> np.ndarray:
    if scores.max() > _MAX_ATTENTION_SCORE or scores.min() < -_MAX_ATTENTION_SCORE:
        np.clip(scores, -_MAX_ATTENTION_SCORE, _MAX_ATTENTION_SCORE, out=scores)
    return np.exp(scores, out=scores)


def _flatten_batch(batch: np.ndarray) -> np.ndarray:
    return batch.reshape(-1, batch.shape[-1])


def _forward(weights: Weights, inputs: np.ndarray, skipped: int = 0) -> _Activations:
    embedded = weights["embedding"].take(inputs.T, axis=0)
    current = _flatten_batch(embedded[:, skipped:])
    distances = _relative_positions(len(inputs), skipped)
    queries = (current @ weights["query"]).reshape(len(embedded), len(distances), -1)
    # Small products with a transposed view take three times as long as with a copy.
    keys = embedded.mT.copy()
    attention = _exp_scores(queries @ keys)
    attention *= _exp_scores(weights["distance"][distances]) * (distances >= 0)
    scale = 1 / (_flatten_batch(attention) @ np.ones(len(inputs), attention.dtype))
    attended = _flatten_batch(attention @ embedded)
    recalled = weights["from_context"] @ attended.T
    recalled *= scale
    hidden = weights["from_token"] @ current.T
    hidden += recalled
    hidden += weights["hidden_bias"]
    np.maximum(hidden, np.zeros_like(scale), out=hidden)
    scores = weights["output"] @ hidden
    scores += weights["output_bias"]
    odds = _exp_scores(scores)
    return _Activations(
        embedded, keys, queries, attention, attended, scale, recalled, hidden, odds
    )


def _target_indices(targets: np.ndarray) -> np.ndarray:
    """Where each token's target class lies among the flattened odds."""
    return targets.T.ravel().astype(np.int64) * targets.size + np.arange(targets.size)


def log_likelihoods(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """The natural log probability of the target classes, given for a batch's last positions."""
    odds = _forward(weights, inputs, len(inputs) - len(targets)).odds
    return (
        np.log(odds.take(_target_indices(targets)) / odds.sum(axis=0))
        .reshape(targets.T.shape)
        .T
    )


def compute_gradients(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray, counted: np.ndarray
) -> Weights:
    """The gradient of the mean negative log likelihood of the targets that count."""
    forward = _forward(weights, inputs)
    embedded, keys, queries, attention, attended, scale, recalled, hidden, d_scores = (
        forward
    )
    shares = counted.T.ravel().astype(hidden.dtype) / int(np.count_nonzero(counted))
    d_scores *= shares / d_scores.sum(axis=0)
    d_scores.ravel()[_target_indices(targets)] -= shares
    d_hidden = weights["output"].T @ d_scores
    d_hidden *= hidden > 0

    d_recalled = d_hidden * scale
    d_attended = (d_recalled.T @ weights["from_context"]).reshape(embedded.shape)
    d_attention = d_attended @ keys
    d_attention -= np.einsum("ft,ft->t", d_recalled, recalled).reshape(
        len(embedded), -1, 1
    )
    d_attention *= attention
    d_queries = _flatten_batch(d_attention @ embedded)
    d_embedded = d_hidden.T @ weights["from_token"]
    d_embedded += d_queries @ weights["query"].T.copy()
    d_embedded += _flatten_batch(attention.mT @ d_attended)
    d_embedded += _flatten_batch(d_attention.mT @ queries)

    rows = len(weights["embedding"])
    seen = inputs.T.ravel()
    # Masked pairs have no gradient, so it does not matter which distance they are added to.
    distances = np.abs(_relative_positions(len(inputs))).ravel()
    return {
        "embedding": np.stack(
            [np.bincount(seen, part, rows) for part in d_embedded.T], 1
        ),
        "query": _flatten_batch(embedded).T @ d_queries,
        "distance": np.bincount(distances, d_attention.sum(axis=0).ravel()),
        "from_token": d_hidden @ _flatten_batch(embedded),
        "from_context": d_recalled @ attended,
        "hidden_bias": d_hidden.sum(axis=1, keepdims=True),
        "output": d_scores @ hidden.T,
        "output_bias": d_scores.sum(axis=1, keepdims=True),
    }


def train(
    weights: Weights,
    inputs: np.ndarray,
    targets: np.ndarray,
    offsets: np.ndarray,
    rate: float,
    seed: int,
    min_steps: int = 300,
) -> Weights:
    """Adam over all windows of the texts in a seeded order, with a rate that falls to zero.

    That is one epoch, or as many as it takes to make ``min_steps``. A step moves only the
    embeddings of its own subwords, so its cost does not grow with the vocabulary.
    """
    context = len(weights["distance"])
    random = np.random.default_rng(seed)
    windows = build_windows(offsets, context, overlap=0)
    batches: list[np.ndarray] = []
    while len(batches) < min_steps:
        order = random.permutation(len(windows.starts))
        batches += np.array_split(order, -(-len(order) // _TRAIN_BATCH_SIZE))

    layers = {name: values for name, values in weights.items() if name != "embedding"}
    values = flatten(layers)
    table = weights["embedding"].astype(np.float32)
    layers = unflatten(layers, values)
    moments, table_moments = (
        np.zeros((2, *own.shape), np.float32) for own in (values, table)
    )
    for step, batch in enumerate(batches, 1):
        places, counted = windows.places(batch, context)
        rows, seen = _reindex_ids(inputs.take(places).astype(np.int64), len(table))
        used = table.take(rows, axis=0)
        used_moments = table_moments.take(rows, axis=1)
        slopes = compute_gradients(
            layers | {"embedding": used}, seen, targets.take(places), counted
        )
        size = (
            rate
            * (1 - (step - 1) / len(batches))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        _adam_step(used, used_moments, slopes.pop("embedding").astype(np.float32), size)
        _adam_step(values, moments, flatten(slopes), size)
        table[rows], table_moments[:, rows] = used, used_moments
    return layers | {"embedding": table}


def _reindex_ids(ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids, all below ``size``, and the place of each id among them."""
    present = np.zeros(size, bool)
    places = np.empty(size, np.int64)
    present[ids] = True
    distinct = np.flatnonzero(present)
    places[distinct] = np.arange(len(distinct))
    return distinct, places.take(ids)


def _adam_step(
    values: np.ndarray, moments: np.ndarray, slope: np.ndarray, size: float
) -> None:
    """One step of Adam, in place."""
    mean, square = moments
    mean += 0.1 * (slope - mean)
    square += 0.01 * (slope * slope - square)
    values -= size * mean / (np.sqrt(square) + 1e-8)


def score_tokens(
    weights: Weights,
    inputs: np.ndarray,
    targets: np.ndarray,
    offsets: np.ndarray,
    overlap: int,
) -> np.ndarray:
    """The log likelihood of every token's class, each from the first window that holds it."""
    context = len(weights["distance"])
    windows = build_windows(offsets, context, overlap)
    scores = np.zeros(len(targets), np.float32)
    for skipped, alike in ((0, windows.opens), (overlap, ~windows.opens)):
        chosen = np.flatnonzero(alike)
        for first in range(0, len(chosen), _SCORING_BATCH_SIZE):
            places, inside = windows.places(
                chosen[first:][:_SCORING_BATCH_SIZE], context
            )
            fresh = places[skipped:]
            counted = inside[skipped:]
            found = log_likelihoods(weights, inputs.take(places), targets.take(fresh))
            scores[fresh[counted]] = found[counted]
    return scores


def flatten(weights: Weights) -> np.ndarray:
    """All weights as one new vector."""
    return np.concatenate(
        [weights[name].ravel() for name in sorted(weights)], dtype=np.float32
    )


def unflatten(weights: Weights, values: np.ndarray) -> Weights:
    """Views of a vector from ``flatten``, with the names and shapes of other weights."""
    names = sorted(weights)
    parts = np.split(values, np.cumsum([weights[name].size for name in names]))
    return {name: part.reshape(weights[name].shape) for name, part in zip(names, parts)}
