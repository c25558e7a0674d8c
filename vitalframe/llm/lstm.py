"""A bidirectional LSTM in NumPy that outputs one logit per row for a batch of sequences.

The rows of all sequences are concatenated. Each time step processes only the sequences that are
still active, so no padding is needed and one long sequence does not add cost to the others.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from vitalframe.llm.words import sizes_to_offsets, ragged_range

Weights = dict[str, np.ndarray]


class _Step(NamedTuple):
    """Activations of one time step. The first axis of each array is the direction."""

    rows: np.ndarray
    seen: np.ndarray
    gates: np.ndarray
    old_cell: np.ndarray
    squashed_cell: np.ndarray
    hidden: np.ndarray


def init_weights(
    input_size: int, embedding_size: int, hidden_size: int, dtype=np.float32
) -> Weights:
    """Initialize small random weights, with the forget gate biases set to 1."""
    rng = np.random.default_rng(0)

    def scaled_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-2] ** -0.5, shape)

    weights = {
        "embedding": scaled_normal(input_size, embedding_size),
        "embedding_bias": np.zeros(embedding_size),
        "gates": scaled_normal(2, embedding_size + hidden_size, 4 * hidden_size),
        "gates_bias": np.tile(np.repeat([0.0, 1.0, 0.0, 0.0], hidden_size), (2, 1, 1)),
        "context": scaled_normal(2, hidden_size, 1),
        "own": scaled_normal(embedding_size, 1)[:, 0],
        "bias": np.zeros(1),
    }
    return {name: values.astype(dtype) for name, values in weights.items()}


def embed(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    """Return the embedding of each row of ``inputs``, which is fed to the recurrent layer."""
    return np.tanh(inputs @ weights["embedding"] + weights["embedding_bias"])


def compute_logits(
    weights: Weights, embeddings: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute one logit per row, using its whole sequence as context."""
    return _output_layer(
        weights, embeddings, _forward_steps(weights, embeddings, lengths)
    )


def compute_gradients(
    weights: Weights, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> Weights:
    """Backpropagate through time the mean logistic loss over the rows labelled 0 or 1."""
    embeddings = embed(weights, inputs)
    steps = list(_forward_steps(weights, embeddings, lengths))
    errors = (_sigmoid(_output_layer(weights, embeddings, steps)) - labels) * (
        labels >= 0
    )
    errors = (errors / max((labels >= 0).sum(), 1)).astype(embeddings.dtype)

    gradients = {name: np.zeros_like(values) for name, values in weights.items()}
    embedding_size = embeddings.shape[1]
    hidden_size = weights["context"].shape[1]
    d_embeddings = np.outer(errors, weights["own"])
    d_hiddens, d_cells = np.zeros((2, 2, len(lengths), hidden_size), embeddings.dtype)
    for step in reversed(steps):
        n_active = step.rows.shape[1]
        error = errors[step.rows][..., None]
        input_gate, forget_gate, output_gate, candidate = _split_gates(step.gates)
        d_hidden = d_hiddens[:, :n_active] + error * weights["context"].mT
        d_cell = d_cells[:, :n_active] + d_hidden * output_gate * (
            1 - step.squashed_cell**2
        )
        d_gates = np.concatenate(
            [
                d_cell * candidate * input_gate * (1 - input_gate),
                d_cell * step.old_cell * forget_gate * (1 - forget_gate),
                d_hidden * step.squashed_cell * output_gate * (1 - output_gate),
                d_cell * input_gate * (1 - candidate**2),
            ],
            axis=-1,
        )
        gradients["context"] += step.hidden.mT @ error
        gradients["gates"] += step.seen.mT @ d_gates
        gradients["gates_bias"] += d_gates.sum(axis=1, keepdims=True)
        d_step_input = d_gates @ weights["gates"].mT
        d_hiddens[:, :n_active], d_cells[:, :n_active] = (
            d_step_input[..., embedding_size:],
            d_cell * forget_gate,
        )
        for direction in (0, 1):
            d_embeddings[step.rows[direction]] += d_step_input[
                direction, :, :embedding_size
            ]

    d_embeddings *= 1 - embeddings**2
    return gradients | {
        "embedding": inputs.T @ d_embeddings,
        "embedding_bias": d_embeddings.sum(axis=0),
        "own": errors @ embeddings,
        "bias": errors.sum(keepdims=True),
    }


def train(
    weights: Weights,
    batches: Iterable[tuple],
    n_batches: int,
    learning_rate: float = 0.02,
) -> Weights:
    """Train with Adam, decaying the learning rate linearly to zero over ``n_batches``.

    Each batch is an ``(inputs, lengths, labels)`` tuple for ``compute_gradients``.
    """
    weights = {name: values.copy() for name, values in weights.items()}
    first_moments, second_moments = ({name: 0.0 for name in weights} for _ in range(2))
    for step, batch in enumerate(batches, 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / n_batches)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in compute_gradients(weights, *batch).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights


def _forward_steps(
    weights: Weights, embeddings: np.ndarray, lengths: np.ndarray
) -> Iterator[_Step]:
    sequence_ids, positions = ragged_range(lengths)
    forward_rows = np.lexsort((sequence_ids, -lengths[sequence_ids], positions))
    backward_rows = (
        forward_rows + (lengths[sequence_ids] - 1 - 2 * positions)[forward_rows]
    )
    rows_by_direction = np.stack([forward_rows, backward_rows])
    hidden_size = weights["context"].shape[1]
    hidden = cell = np.zeros((2, len(lengths), hidden_size), embeddings.dtype)
    for start, end in pairwise(sizes_to_offsets(np.bincount(positions))):
        rows = rows_by_direction[:, start:end]
        prev_cell = cell[:, : end - start]
        step_input = np.concatenate(
            [embeddings[rows], hidden[:, : end - start]], axis=-1
        )
        gates = step_input @ weights["gates"] + weights["gates_bias"]
        gates[..., :-hidden_size] = _sigmoid(gates[..., :-hidden_size])
        gates[..., -hidden_size:] = np.tanh(gates[..., -hidden_size:])
        input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
        cell = forget_gate * prev_cell + input_gate * candidate
        tanh_cell = np.tanh(cell)
        hidden = output_gate * tanh_cell
        yield _Step(rows, step_input, gates, prev_cell, tanh_cell, hidden)


def _output_layer(
    weights: Weights, embeddings: np.ndarray, steps: Iterable[_Step]
) -> np.ndarray:
    context_logits = np.zeros((2, len(embeddings)), embeddings.dtype)
    for step in steps:
        context_logits[[[0], [1]], step.rows] = (step.hidden @ weights["context"])[
            ..., 0
        ]
    return context_logits.sum(axis=0) + embeddings @ weights["own"] + weights["bias"]


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    hidden_size = gates.shape[-1] // 4
    return [
        gates[..., start : start + hidden_size]
        for start in range(0, 4 * hidden_size, hidden_size)
    ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
