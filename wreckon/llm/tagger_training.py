"""Train the tagger on labelled spans using the CRF loss, backpropagation and Adam."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from wreckon.llm.tagger import (
    Tagger,
    compute_emissions,
    compute_hidden_states,
    encode_text,
)

Example = tuple[str, Sequence[tuple[int, int, int]]]


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters.

    `width` and `hidden` are the embedding and hidden state dimensions. Training runs for `steps`
    updates, each on `batch` windows of `window` characters.
    """

    width: int = 8
    hidden: int = 10
    steps: int = 300
    batch: int = 48
    window: int = 64
    learning_rate: float = 0.04
    seed: int = 0


def train(examples: Sequence[Example], n_kinds: int, config: TrainingConfig) -> Tagger:
    """Train a tagger on texts labelled with (kind ID, start, end) spans."""
    rng = np.random.default_rng(config.seed)
    tagger = Tagger.untrained(n_kinds, config.width, config.hidden, rng)
    symbols, tags = _concat_examples([*examples, ("\n" * config.window, [])])
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in tagger] for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        batch_indices = np.arange(config.window)[:, None] + rng.integers(
            len(tags) - config.window, size=config.batch
        )
        _, grads = loss_and_gradient(
            tagger, symbols[batch_indices], tags[batch_indices]
        )
        lr = config.learning_rate * min(1, 3 * (1 - step / (config.steps + 1)))
        lr *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        clip_divisor = max(1, sum(np.square(grad).sum() for grad in grads) ** 0.5)
        for weights, grad, m, v in zip(tagger, grads, first_moments, second_moments):
            m += 0.1 * (grad / clip_divisor - m)
            v += 0.01 * (np.square(grad / clip_divisor) - v)
            weights -= lr * m / (np.sqrt(v) + 1e-8)
    return tagger


def _concat_examples(examples: Sequence[Example]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate examples into flat symbol and tag arrays, with a newline after each text."""
    tag_sequences = []
    for text, spans in examples:
        tags = np.zeros(len(text) + 1, dtype=np.int64)
        for kind_id, start, end in spans:
            tags[start:end] = 2 * kind_id + 2
            tags[start] = 2 * kind_id + 1
        tag_sequences.append(tags)
    return encode_text("".join(f"{text}\n" for text, _ in examples)), np.concatenate(
        tag_sequences
    )


def loss_and_gradient(
    tagger: Tagger, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Tagger]:
    """Return the negative log-likelihood of `tags` and its gradient with respect to each weight."""
    cache = []
    states = compute_hidden_states(tagger, symbols, cache)
    loss, grad_scores, grad_transitions = _crf_loss_and_gradients(
        compute_emissions(tagger, states), tagger.transitions, tags
    )
    grad_scores_by_direction = np.stack([grad_scores, grad_scores[::-1]], axis=1)
    grad_outputs = (grad_scores_by_direction @ states.swapaxes(2, 3)).sum(axis=0)
    grad_inputs, grad_gates = _backprop_through_time(
        tagger, cache, tagger.outputs.swapaxes(1, 2) @ grad_scores_by_direction
    )

    grad_embedded = (grad_inputs[:, 0] + grad_inputs[::-1, 1]).swapaxes(0, 1)
    vocab_size = len(tagger.embeddings)
    grad_embeddings = [
        np.bincount(symbols.ravel(), row.ravel(), vocab_size) for row in grad_embedded
    ]
    grad_biases = grad_scores.sum(axis=(0, 2))[:, None]
    return loss, Tagger(
        np.stack(grad_embeddings, axis=1),
        grad_gates,
        grad_outputs,
        grad_biases,
        grad_transitions,
    )


def _crf_loss_and_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and gradients (expected minus observed counts) with forward-backward."""
    exp_scores = np.exp(scores, dtype=np.float64)
    exp_transitions = np.exp(transitions, dtype=np.float64)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    normalizers = np.empty((len(scores), 1, scores.shape[2]))
    for step in range(len(scores)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        normalizers[step] = forward[step].sum(axis=0)
        forward[step] /= normalizers[step]
    exp_scores /= normalizers
    for step in range(len(scores) - 1, 0, -1):
        backward[step - 1] = exp_transitions @ (exp_scores[step] * backward[step])

    one_hot_tags = (tags[:, None] == np.arange(len(transitions))[:, None]).astype(
        np.float64
    )
    observed_counts = (one_hot_tags[:-1] @ one_hot_tags[1:].swapaxes(1, 2)).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(normalizers).sum()
        - (scores * one_hot_tags).sum()
        - (transitions * observed_counts).sum()
    )
    return (
        loss,
        (forward * backward - one_hot_tags).astype(scores.dtype),
        expected_counts - observed_counts,
    )


def _backprop_through_time(
    tagger: Tagger, cache: list, grad_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients with respect to the embedded inputs and the gate weights."""
    embed_dim = tagger.embeddings.shape[1]
    grad_inputs = []
    grad_gates = np.zeros_like(tagger.gates)
    grad_hidden_next, grad_cell = 0, 0
    for grad_hidden, (
        inputs,
        candidate,
        input_gate,
        forget_gate,
        output_gate,
        prev_cell,
        cell_tanh,
    ) in zip(grad_states[::-1], cache[::-1]):
        grad_hidden = grad_hidden + grad_hidden_next
        grad_cell = grad_cell + grad_hidden * output_gate * (1 - cell_tanh * cell_tanh)
        grad_preactivations = np.concatenate(
            [
                grad_cell * input_gate * (1 - candidate * candidate),
                grad_cell * candidate * 2 * input_gate * (1 - input_gate),
                grad_cell * prev_cell * 2 * forget_gate * (1 - forget_gate),
                grad_hidden * cell_tanh * 2 * output_gate * (1 - output_gate),
            ],
            axis=1,
        )
        grad_gates += grad_preactivations @ inputs.swapaxes(1, 2)
        grad_input = tagger.gates.swapaxes(1, 2) @ grad_preactivations
        grad_inputs.append(grad_input[:, :embed_dim])
        grad_hidden_next = grad_input[:, embed_dim:-1]
        grad_cell = grad_cell * forget_gate
    return np.stack(grad_inputs[::-1]), grad_gates
