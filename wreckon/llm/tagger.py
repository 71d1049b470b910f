"""A character-level BiLSTM-CRF sequence tagger (Lample et al., 2016), implemented in NumPy.

Uses BIO tags: 0 is O, and kind k has B tag 2k + 1 and I tag 2k + 2. Arrays are time-major with the
batch dimension last, so each time step is a few vectorized operations on long rows.
"""

from typing import NamedTuple

import numpy as np

from wreckon.llm.arrays import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

# The vocabulary is ASCII plus one symbol for all other characters. Texts are padded with newlines.
_NON_ASCII = 128
_PADDING = ord("\n")
_FORBIDDEN_SCORE = -1e4
_WINDOWS_PER_BATCH = 768


class Tagger(NamedTuple):
    """Model weights. `gates` and `outputs` are stacked by direction: forward, then backward."""

    embeddings: np.ndarray
    gates: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, n_kinds: int, embed_dim: int, hidden_dim: int, rng: np.random.Generator
    ) -> "Tagger":
        """Initialize random weights, with invalid BIO transitions masked out."""
        tags = np.arange(2 * n_kinds + 1)
        is_inside_tag = (tags > 0) & (tags % 2 == 0)
        kind_mismatch = tags_to_kind_ids(tags)[:, None] != tags_to_kind_ids(tags)
        weights = (
            rng.normal(0, 0.5, (_NON_ASCII + 1, embed_dim)),
            rng.normal(
                0,
                (embed_dim + hidden_dim) ** -0.5,
                (2, 4 * hidden_dim, embed_dim + hidden_dim + 1),
            ),
            rng.normal(0, 0.1, (2, len(tags), hidden_dim)),
            np.where(tags == 0, 2, 0)[:, None],
            np.where(is_inside_tag & kind_mismatch, _FORBIDDEN_SCORE, 0),
        )
        return cls(*(array.astype(np.float32) for array in weights))


def tags_to_kind_ids(tags: np.ndarray) -> np.ndarray:
    """Map each tag to its kind ID, or -1 for the O tag."""
    return (tags - 1) // 2


def encode_text(text: str) -> np.ndarray:
    """Encode `text` as one symbol ID per code point."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return np.minimum(code_points, _NON_ASCII).astype(np.uint8)


def compute_hidden_states(
    tagger: Tagger, symbols: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return the hidden states of both LSTM directions, each in its own processing order.

    If `cache` is given, the activations needed for backpropagation are appended to it.
    """
    embed_dim = tagger.embeddings.shape[1]
    hidden_dim = tagger.outputs.shape[2]
    seq_len, batch_size = symbols.shape
    embedded = tagger.embeddings.take(symbols, axis=0)
    states = np.empty((seq_len, 2, hidden_dim, batch_size), dtype=tagger.gates.dtype)
    inputs = np.zeros((2, embed_dim + hidden_dim + 1, batch_size), dtype=states.dtype)
    inputs[:, -1] = 1
    cell = np.zeros_like(states[0])
    for step in range(seq_len):
        inputs[0, :embed_dim], inputs[1, :embed_dim] = (
            embedded[step].T,
            embedded[-1 - step].T,
        )
        gates = tagger.gates @ inputs
        np.tanh(gates, out=gates)
        # Compute the sigmoid as a scaled and shifted tanh, which is much faster in NumPy.
        gates[:, hidden_dim:] *= 0.5
        gates[:, hidden_dim:] += 0.5
        candidate, input_gate, forget_gate, output_gate = gates.reshape(
            2, 4, hidden_dim, batch_size
        ).swapaxes(0, 1)
        prev_cell = cell
        cell = forget_gate * cell + input_gate * candidate
        cell_tanh = np.tanh(cell)
        if cache is not None:
            cache.append(
                (
                    inputs.copy(),
                    candidate,
                    input_gate,
                    forget_gate,
                    output_gate,
                    prev_cell,
                    cell_tanh,
                )
            )
        inputs[:, embed_dim:-1] = np.multiply(output_gate, cell_tanh, out=states[step])
    return states


def compute_emissions(tagger: Tagger, states: np.ndarray) -> np.ndarray:
    """Compute the emission score of each tag at each position."""
    scores = tagger.outputs[0] @ states[:, 0]
    scores += tagger.outputs[1] @ states[::-1, 1]
    scores += tagger.biases
    return scores


def viterbi_decode(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the Viterbi path of each window. Modifies `scores` in place."""
    for step in range(1, len(scores)):
        scores[step] += (scores[step - 1, :, None] + transitions[:, :, None]).max(
            axis=0
        )
    tags = np.empty(scores[:, 0].shape, dtype=np.int8)
    tags[-1] = scores[-1].argmax(axis=0)
    for step in range(len(scores) - 2, -1, -1):
        tags[step] = (
            scores[step].T + transitions.T.take(tags[step + 1], axis=0)
        ).argmax(axis=1)
    return tags


def tag_texts(
    tagger: Tagger, texts: list[str], window_size: int, overlap: int
) -> list[np.ndarray]:
    """Predict a tag for every code point of each text, using overlapping sliding windows."""
    stride = window_size - overlap
    lengths = np.array([len(text) for text in texts])
    window_counts = np.maximum(-((overlap - lengths) // stride), 1)
    offsets = sizes_to_offsets(window_counts * stride + overlap)
    padded = np.full(offsets[-1], _PADDING, dtype=np.uint8)
    for text, offset in zip(texts, offsets):
        padded[offset : offset + len(text)] = encode_text(text)
    window_indices = concat_ranges(np.zeros_like(window_counts), window_counts)
    starts = (
        offsets[offsets_to_parent_indices(sizes_to_offsets(window_counts))]
        + window_indices * stride
    )
    windows = np.lib.stride_tricks.sliding_window_view(padded, window_size)[starts]

    paths = [
        viterbi_decode(
            compute_emissions(tagger, compute_hidden_states(tagger, batch.T.copy())),
            tagger.transitions,
        ).T
        for batch in np.array_split(windows, -(-len(windows) // _WINDOWS_PER_BATCH))
    ]
    tags = merge_window_paths(np.concatenate(paths), window_indices > 0, overlap)
    return [tags[offset : offset + length] for offset, length in zip(offsets, lengths)]


def merge_window_paths(
    paths: np.ndarray, is_continuation: np.ndarray, overlap: int
) -> np.ndarray:
    """Merge the tag paths of overlapping windows into one path per text.

    Adjacent windows are spliced where their tags agree, as close to the middle of the overlap as
    possible, so every transition was predicted by one of them. If they never agree, they are
    spliced at the midpoint, where both have the most context.
    """
    window_size = paths.shape[1]
    next_idx = np.flatnonzero(is_continuation)
    mismatches = (
        paths[next_idx - 1, window_size - overlap :] != paths[next_idx, :overlap]
    )
    splice_points = (
        mismatches * overlap + np.abs(np.arange(overlap) - overlap // 2)
    ).argmin(axis=1)
    starts = np.zeros(len(paths), dtype=np.int32)
    ends = np.full(len(paths), window_size, np.int32)
    starts[next_idx], ends[next_idx - 1] = (
        splice_points,
        window_size - overlap + splice_points,
    )
    positions = np.arange(window_size, dtype=np.int32)
    return paths[(positions >= starts[:, None]) & (positions < ends[:, None])]


def tags_to_spans(tags: np.ndarray) -> list[tuple[int, int, int]]:
    """Convert a BIO tag sequence to (kind ID, start, end) spans."""
    if not tags.any():
        return []
    kind_ids = tags_to_kind_ids(tags)
    run_starts = np.flatnonzero(
        (np.diff(kind_ids, prepend=-2) != 0) | (tags % 2 == 1)
    ).tolist()
    runs = zip(kind_ids[run_starts].tolist(), run_starts, [*run_starts[1:], len(tags)])
    return [run for run in runs if run[0] >= 0]
