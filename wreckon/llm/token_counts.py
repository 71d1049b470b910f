"""Token counting that avoids tokenizing most of the text and never shuffles individual words.

Subword tokenizers split text on whitespace and encode each part independently. A text's token
count is therefore the sum over its *pre-tokens*, here a word with its leading whitespace. Encoded
lengths are looked up in a broadcast table of frequent pre-tokens, then in a per-worker cache,
before falling back to the tokenizer. The tables affect only performance, never the counts.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wreckon.llm.arrays import sizes_to_offsets, factorize
from wreckon.llm.documents import text_bytes
from wreckon.llm.encoders import SPACE_MARKER, Encoder, Vocabulary, encoder_of
from wreckon.llm.texts import (
    Batches,
    iter_bytes,
    compute_content_hashes,
    iter_chunks,
    map_batches,
    slice_buffer,
    with_text_metrics,
)

_CACHE_SLOTS = 1 << 21
_CHUNK_BYTES = 1 << 21
_SAMPLE_TASKS = 4

# The last two UTF-8 bytes of each non-ASCII whitespace character and of the space marker.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code_point).encode()[-2:], "big")
    for code_point in range(0x80, 0x3001)
    if chr(code_point).isspace() or chr(code_point) == SPACE_MARKER
]
_PROBE_TEXT = "It's one of the  tests,\n\n in 2 or\t30 parts: été   (ok) \nend.\n{\n}\r\nso ".encode()


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    table_size: int = 1 << 17,
    sample_size: int = 8000,
    split_pattern: str | None = None,
) -> DataFrame:
    """Add `n_tokens`, the token count of each full text, matching the tokenizer's own library.

    `tokenizer_file` is a `tokenizers` `.json` file, a `sentencepiece` `.model` file, or a
    `.tiktoken` ranks file with its `split_pattern`. No special tokens, truncation or padding are
    applied. Special token strings within a text are recognized only with `.json`. Rows are counted
    independently, and null or empty texts have zero tokens. A tokenizer is rejected if its tokens
    span word boundaries in a probe text.

    The file is read on the driver and broadcast along with the encoded lengths of the
    `table_size` most frequent pre-tokens in a sample of about `sample_size` texts.
    """
    vocabulary = Vocabulary.read(tokenizer_file, split_pattern)
    _require_independent_word_encoding(encoder_of(vocabulary))
    length_table = _build_length_table(docs, vocabulary, table_size, sample_size)
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (vocabulary, length_table)
    )

    def compute_token_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
        return {"n_tokens": _count_chunk_tokens(texts, *broadcast_state.value)}

    return with_text_metrics(docs, compute_token_counts, "n_tokens long", _CHUNK_BYTES)


@dataclass(frozen=True)
class _LengthTable:
    """Direct-mapped cache of token counts by 64-bit hash (12 bytes per slot). Collisions evict."""

    hashes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def empty(cls, num_slots: int) -> "_LengthTable":
        return cls(
            np.zeros(num_slots, dtype=np.uint64), np.full(num_slots, -1, dtype=np.int32)
        )

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the cached length for each hash, or -1 on a miss."""
        slots = hashes % len(self.hashes)
        return np.where(self.hashes[slots] == hashes, self.lengths[slots], -1)

    def put(self, hashes: np.ndarray, lengths: np.ndarray) -> None:
        """Store the entries. If several map to the same slot, keep the first."""
        slots, first_indices = np.unique(hashes % len(self.hashes), return_index=True)
        self.hashes[slots], self.lengths[slots] = (
            hashes[first_indices],
            lengths[first_indices],
        )


@lru_cache(maxsize=2)
def _get_worker_cache(vocabulary: Vocabulary) -> _LengthTable:
    """Return this worker process's cache for the tokenizer, which is reused across tasks."""
    return _LengthTable.empty(_CACHE_SLOTS)


def _pre_tokenize(texts: list[bytes], encoder: Encoder) -> tuple[pa.Array, np.ndarray]:
    """Split where whitespace follows a word. Return the pre-tokens and each text's start index."""
    texts = [text and encoder.opening + text for text in texts]
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    is_space = np.frombuffer(
        joined.translate(bytes(b in encoder.blanks for b in range(256))), bool
    )
    space_starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    suffixes = (data[space_starts - 2].astype(np.uint16) << 8) | data[space_starts - 1]
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[space_starts] = ~np.isin(
        suffixes, _UNICODE_SPACE_SUFFIXES, kind="table"
    )
    is_boundary[text_offsets] = True
    split_offsets = np.flatnonzero(is_boundary)
    return slice_buffer(joined, split_offsets), np.searchsorted(
        split_offsets, text_offsets
    )


def _encoded_lengths(encoder: Encoder, pre_tokens: pa.Array) -> np.ndarray:
    lengths = [np.zeros(0, dtype=np.int64)]
    for chunk in iter_chunks(pre_tokens.to_numpy(zero_copy_only=False), 1 << 16):
        lengths.append(
            encoder.lengths([word.decode(errors="replace") for word in chunk])
        )
    return np.concatenate(lengths)


def _require_independent_word_encoding(encoder: Encoder) -> None:
    words = [
        word.decode() for word in _pre_tokenize([_PROBE_TEXT], encoder)[0].to_pylist()
    ]
    per_word_tokens = [token for word in words for token in encoder.encode_part(word)]
    if per_word_tokens != encoder.encode(_PROBE_TEXT.decode()):
        raise ValueError(
            "this tokenizer does not encode the words of a text independently"
        )


def _count_chunk_tokens(
    texts: list[bytes], vocabulary: Vocabulary, length_table: _LengthTable
) -> np.ndarray:
    pre_tokens, offsets = _pre_tokenize(texts, encoder_of(vocabulary))
    ids, unique_pre_tokens = factorize(pre_tokens)
    hashes = compute_content_hashes(unique_pre_tokens)
    cache = _get_worker_cache(vocabulary)

    lengths = length_table.get(hashes)
    table_misses = np.flatnonzero(lengths < 0)
    lengths[table_misses] = cache.get(hashes[table_misses])
    cache_misses = np.flatnonzero(lengths < 0)
    lengths[cache_misses] = _encoded_lengths(
        encoder_of(vocabulary), unique_pre_tokens.take(cache_misses)
    )
    cache.put(hashes[cache_misses], lengths[cache_misses])
    return np.diff(sizes_to_offsets(lengths[ids])[offsets])


def _build_length_table(
    docs: DataFrame, vocabulary: Vocabulary, table_size: int, sample_size: int
) -> _LengthTable:
    """Build the table from a sample. A fixed number of tasks each emit up to `table_size` rows."""
    fraction = min(1.0, sample_size / max(docs.count(), 1))
    sample = docs.select(text_bytes().alias("text")).sample(fraction, seed=0)
    repartitioned = sample.repartition(_SAMPLE_TASKS)
    kwargs = {"vocabulary": vocabulary, "table_size": table_size}
    partial_counts = map_batches(
        repartitioned, _find_frequent_words, "word binary, uses long", **kwargs
    )
    top_words = _most_common(partial_counts.toArrow(), table_size)[
        "word"
    ].combine_chunks()
    table = _LengthTable.empty(4 * table_size + 1)
    table.put(
        compute_content_hashes(top_words),
        _encoded_lengths(encoder_of(vocabulary), top_words),
    )
    return table


def _find_frequent_words(
    batches: Batches, vocabulary: Vocabulary, table_size: int, max_word_bytes: int = 64
) -> Batches:
    top_counts = pa.schema({"word": pa.binary(), "uses": pa.int64()}).empty_table()
    texts = (text for batch in batches for text in iter_bytes(batch["text"]))
    for chunk in iter_chunks(texts, _CHUNK_BYTES):
        ids, words = factorize(_pre_tokenize(chunk, encoder_of(vocabulary))[0])
        chunk_counts = pa.table(
            [words.cast(pa.binary()), np.bincount(ids)], schema=top_counts.schema
        )
        chunk_counts = chunk_counts.filter(
            pc.binary_length(words).to_numpy() <= max_word_bytes
        )
        top_counts = _most_common(
            pa.concat_tables([top_counts, chunk_counts]), table_size
        )
    yield from top_counts.filter(top_counts["uses"].to_numpy() > 1).to_batches()


def _most_common(counts: pa.Table, size: int) -> pa.Table:
    totals = counts.group_by("word", use_threads=False).aggregate([("uses", "sum")])
    return totals.rename_columns({"uses_sum": "uses"}).sort_by(
        [("uses", "descending")]
    )[:size]
