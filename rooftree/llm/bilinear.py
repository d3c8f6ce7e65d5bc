"""A log-bilinear language model trained with noise-contrastive estimation (NCE).

As in Mnih and Teh (2012), each context symbol has an embedding, which a position-specific matrix
projects to predict the embedding of the next symbol. A *window* is a row of context symbols
followed by the target symbol. Training only discriminates targets from noise sampled by frequency,
which avoids a sum over the vocabulary. Scoring uses the full softmax, so probabilities sum to 1.
"""

from typing import NamedTuple

import numpy as np

# Windows per gradient step, and per group within a step that shares the same noise samples.
_STEP_WINDOWS, _GROUP_WINDOWS = 2048, 64
_NOISE_SAMPLES = 16
_LEARNING_RATE = 0.2

# Small enough that a batch's logits over all symbols fit in the CPU cache.
_CONTEXTS_PER_BATCH = 128


class Shape(NamedTuple):
    """Model dimensions. ``n_symbols`` includes the end-of-text and shared rare-word symbols."""

    n_symbols: int = 2048
    n_context: int = 2
    n_dimensions: int = 16

    def validated(self) -> "Shape":
        in_range = (
            2 <= self.n_symbols <= 2**16 and self.n_symbols**self.n_context < 2**63
        )
        if not in_range or min(self) < 1:
            raise ValueError(f"A symbol must fit 16 bits and a context 63: {self}")
        return self

    def parts(self, weights: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return views of context embeddings, position matrices, target embeddings and biases."""
        n_symbols, n_context, dim = self
        offsets = np.cumsum([n_symbols * dim, n_context * dim * dim, n_symbols * dim])
        context_emb, matrices, target_emb, biases = np.split(weights, offsets)
        matrices = matrices.reshape(n_context, dim, dim)
        return (
            context_emb.reshape(-1, dim),
            matrices,
            target_emb.reshape(-1, dim),
            biases,
        )

    def first_state(self) -> np.ndarray:
        """Return initial weights (row 0, a unigram model) and squared-gradient sums (row 1)."""
        n_symbols, n_context, dim = self
        state = np.zeros(
            (2, n_symbols * (2 * dim + 1) + n_context * dim * dim), np.float32
        )
        context_emb, matrices, _, _ = self.parts(state[0])
        context_emb[:] = np.random.default_rng(0).normal(0, 0.1, context_emb.shape)
        matrices[:], state[1] = np.eye(dim), 1
        return state


def train_epoch(
    shape: Shape,
    frequencies: np.ndarray,
    state: np.ndarray,
    windows: np.ndarray,
    seed: int,
) -> np.ndarray:
    """Run one AdaGrad epoch over the shuffled windows and return the updated state."""
    rng, (weights, grad_sq_sum) = np.random.default_rng(seed), state.copy()
    n_groups = -(-len(windows) // _GROUP_WINDOWS)
    groups = np.resize(rng.permutation(len(windows)), (n_groups, _GROUP_WINDOWS))
    noise = rng.choice(len(frequencies), (n_groups, _NOISE_SAMPLES), p=frequencies)
    groups_per_step = _STEP_WINDOWS // _GROUP_WINDOWS
    for start in range(0, n_groups, groups_per_step):
        batch = slice(start, start + groups_per_step)
        grad = nce_gradient(
            shape, weights, windows[groups[batch]].astype(int), noise[batch]
        )
        grad_sq_sum += grad * grad
        weights += _LEARNING_RATE * grad / np.sqrt(grad_sq_sum)
    return np.array([weights, grad_sq_sum])


def nce_gradient(
    shape: Shape, weights: np.ndarray, windows: np.ndarray, noise: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the NCE log-likelihood, using one row of ``noise`` per group.

    Scores are relative to the symbol's log frequency, which cancels against the noise distribution.
    """
    context_emb, matrices, target_emb, biases = shape.parts(weights)
    *context, target = np.moveaxis(windows, -1, 0)
    pred = sum(
        table.take(ids, axis=0) for table, ids in zip(context_emb @ matrices, context)
    )
    target_vecs = target_emb.take(target, axis=0)
    noise_vecs = target_emb.take(noise, axis=0)
    nce_bias = biases - np.float32(np.log(noise.shape[1]))
    pos_err = (
        1
        - _sigmoid(np.einsum("gwd,gwd->gw", pred, target_vecs) + nce_bias[target])[
            ..., None
        ]
    )
    neg_err = -_sigmoid(pred @ noise_vecs.swapaxes(1, 2) + nce_bias[noise][:, None])

    def scatter_add(symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        dim = rows.size // symbols.size
        flat_idx = (symbols[..., None] * dim + np.arange(dim)).ravel()
        return np.bincount(flat_idx, rows.ravel(), shape.n_symbols * dim).reshape(
            -1, dim
        )

    pred_grad = pos_err * target_vecs + neg_err @ noise_vecs
    table_grads = np.array(
        [scatter_add(ids, pred_grad) for ids in context], dtype=weights.dtype
    )
    grads = (
        (table_grads @ matrices.swapaxes(1, 2)).sum(axis=0),
        context_emb.T @ table_grads,
        scatter_add(target, pos_err * pred)
        + scatter_add(noise, neg_err.swapaxes(1, 2) @ pred),
        scatter_add(target, pos_err) + scatter_add(noise, neg_err.sum(axis=1)),
    )
    return np.concatenate([grad.ravel() for grad in grads], dtype=weights.dtype)


def log_probabilities(
    shape: Shape, frequencies: np.ndarray, weights: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Return each target's natural log probability, normalising once per distinct context."""
    context_emb, matrices, target_emb, biases = shape.parts(weights)
    tables = context_emb @ matrices
    biases = (biases + np.log(frequencies)).astype(weights.dtype)
    keys = np.ravel_multi_index(
        tuple(windows[:, :-1].T), [shape.n_symbols] * shape.n_context
    )
    order = np.argsort(keys)
    bounds = np.flatnonzero(np.diff(keys[order], prepend=-1, append=-1))

    log_probs = np.empty(len(windows))
    for start in range(0, len(bounds) - 1, _CONTEXTS_PER_BATCH):
        batch = bounds[start : start + _CONTEXTS_PER_BATCH + 1]
        context = windows[order[batch[:-1]], :-1].T
        logits = sum(table[ids] for table, ids in zip(tables, context)) @ target_emb.T
        logits += biases
        logits -= logits.max(axis=1, keepdims=True)
        idx = order[batch[0] : batch[-1]]
        row = np.repeat(np.arange(len(logits)), np.diff(batch))
        target_logits = logits[row, windows[idx, -1]]
        log_probs[idx] = (
            target_logits - np.log(np.exp(logits, out=logits).sum(axis=1))[row]
        )
    return log_probs


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
