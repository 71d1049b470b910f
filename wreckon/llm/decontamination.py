"""Benchmark decontamination: find and remove benchmark n-grams in training texts.

Each task builds an FM-index per shard of its texts and searches it for the phrases, so the corpus
is never shuffled. Instead, the benchmark is distributed to executors in blocks of bounded size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckon.llm import spans
from wreckon.llm.arrays import (
    sizes_to_offsets,
    group_by_parent,
    merge_intervals,
    factorize,
    find_parent_indices,
    concat_ranges,
    sorted_distinct,
)
from wreckon.llm.blocks import read_block, share_blocks
from wreckon.llm.documents import text_bytes
from wreckon.llm.fm_index import NO_SYMBOL, FMIndex
from wreckon.llm.texts import (
    Batches,
    Words,
    iter_rows,
    iter_chunks,
    map_batches,
    split_words,
    with_text_metrics,
)

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_BLOCK_SCHEMA = (
    "vocabulary array<binary>, symbols array<int>, item_bounds array<long>, items array<long>, "
    "item_ids array<string>"
)
_RESULT_SCHEMA = f"n_words long, word_spans {spans.SPANS_TYPE}, removed_spans {spans.SPANS_TYPE}, item_ids array<string>"

# Marks the end of a text and any out-of-vocabulary word. No query phrase contains it.
_OOV_SYMBOL = 1
_FIRST_WORD_SYMBOL = 2
_BYTES_PER_WORD = 5


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_words: int = 1 << 18,
    block_bytes: int = 1 << 22,
) -> DataFrame:
    """Flag and remove every occurrence of `window` consecutive words from a benchmark item.

    `benchmark` has `item_id` and `text`. Items shorter than `window` are matched in full, and items
    without words are ignored. Words are runs of ASCII letters, digits and non-ASCII characters,
    with ASCII letters lowercased. The added columns are:

    - `n_words` and `n_hit`: the total and matched word counts;
    - `word_spans` and `removed_spans`: the merged matches, as word and UTF-8 byte offsets;
    - `item_ids`: the distinct non-null ids of the matched items, as sorted strings;
    - `clean_text`: the text with the spans removed. Null text has no words and stays null.

    Rows are processed independently, and a long text spans several overlapping shards. Spark splits
    the benchmark into shared blocks of about `block_bytes` of text. Regardless of the block count,
    the corpus is read once and each shard is indexed once.
    """
    if window < 1 or shard_words < 1:
        raise ValueError("window and shard_words must be positive")
    blocks = _share_phrase_blocks(benchmark, window, block_bytes)

    def find_matches(texts: list[bytes]) -> dict:
        return _find_contamination(texts, blocks, window, shard_words)

    annotated = with_text_metrics(
        docs, find_matches, _RESULT_SCHEMA, shard_words * _BYTES_PER_WORD
    )
    clean_text = spans.remove_spans(text_bytes(), F.col("removed_spans")).cast("string")
    return annotated.withColumns(
        {
            "n_hit": spans.total_span_length(F.col("word_spans")),
            "item_ids": F.sort_array(F.array_distinct(F.array_compact("item_ids"))),
            "clean_text": F.when(F.col("text").isNotNull(), clean_text),
        }
    )


@dataclass(frozen=True)
class _Phrases:
    """Distinct benchmark n-grams as rows of word symbols, with an inverted index to their items."""

    vocabulary: pa.Array
    symbols: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: Sequence[tuple[str | None, bytes]], window: int) -> "_Phrases":
        words = _words([text for _, text in items])
        word_ids, vocabulary = factorize(words.values)
        word_counts = np.diff(words.bounds)
        ngram_counts = np.maximum(word_counts - window + 1, word_counts > 0)
        item_indices = np.repeat(np.arange(len(items)), ngram_counts)
        positions = concat_ranges(words.bounds[:-1], ngram_counts)[:, None] + np.arange(
            window
        )
        in_bounds = positions < words.bounds[item_indices + 1, None]
        ngrams = np.where(
            in_bounds,
            word_ids.take(positions, mode="clip") + _FIRST_WORD_SYMBOL,
            NO_SYMBOL,
        )
        symbols, inverse, counts = np.unique(
            ngrams, axis=0, return_inverse=True, return_counts=True
        )
        item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        return cls(
            vocabulary,
            symbols,
            sizes_to_offsets(counts),
            item_indices[inverse.argsort()],
            item_ids,
        )

    @classmethod
    def read(cls, block: str) -> "_Phrases":
        vocabulary, *numeric_columns, item_ids = (
            column.flatten() for column in read_block(block).columns
        )
        symbols, offsets, items = (column.to_numpy() for column in numeric_columns)
        return cls(
            vocabulary, symbols.reshape(len(offsets) - 1, -1), offsets, items, item_ids
        )

    def as_row(self) -> pa.RecordBatch:
        vocabulary = self.vocabulary.cast(pa.binary())
        symbols = self.symbols.ravel()
        fields = vars(self) | {
            "vocabulary": vocabulary,
            "symbols": symbols.astype(np.int32),
        }
        return pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in fields.items()
            }
        )

    def spelled_in(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and re-encoded symbols of phrases fully covered by `vocabulary`."""
        word_ids = pc.index_in(self.vocabulary.cast(vocabulary.type), vocabulary)
        symbol_map = (
            word_ids.fill_null(_OOV_SYMBOL - _FIRST_WORD_SYMBOL).to_numpy()
            + _FIRST_WORD_SYMBOL
        )
        remapped = symbol_map.take(self.symbols - _FIRST_WORD_SYMBOL, mode="clip")
        ngrams = np.where(self.symbols == NO_SYMBOL, NO_SYMBOL, remapped)
        phrase_indices = np.flatnonzero((ngrams != _OOV_SYMBOL).all(axis=1))
        return phrase_indices, ngrams[phrase_indices]

    def items_in(
        self, text_indices: np.ndarray, phrase_indices: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Map (text index, phrase index) matches to (text index, benchmark item id) pairs."""
        text_indices, phrase_indices = np.divmod(
            sorted_distinct((text_indices << 32) | phrase_indices), 1 << 32
        )
        counts = self.item_bounds[phrase_indices + 1] - self.item_bounds[phrase_indices]
        items = self.items[concat_ranges(self.item_bounds[phrase_indices], counts)]
        text_indices, items = np.divmod(
            sorted_distinct((np.repeat(text_indices, counts) << 32) | items), 1 << 32
        )
        return text_indices, self.item_ids.take(items)


def _words(texts: Sequence[bytes]) -> Words:
    return split_words([text.lower() for text in texts], _SEPARATORS)


def _share_phrase_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> list[str]:
    """Distribute the benchmark's phrases as shared blocks and return the block names."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    )
    [n_bytes] = items.agg(F.sum(F.length("text"))).first()
    items = items.repartition(
        (n_bytes or 0) // block_bytes + 1, "item_id", "text"
    ).distinct()
    phrases = map_batches(
        items,
        _build_phrase_blocks,
        _BLOCK_SCHEMA,
        window=window,
        block_bytes=block_bytes,
    )
    return [row.block for row in share_blocks(phrases, 1).select("block").collect()]


def _build_phrase_blocks(batches: Batches, window: int, block_bytes: int) -> Batches:
    items = ((row["item_id"], row["text"]) for row in iter_rows(batches))
    for block in iter_chunks(items, block_bytes, lambda item: len(item[1])):
        phrases = _Phrases.of(block, window)
        if len(phrases.symbols):
            yield phrases.as_row()


def _find_contamination(
    texts: list[bytes], blocks: list[str], window: int, shard_words: int
) -> dict:
    words = _words(texts)
    word_ids, vocabulary = factorize(words.values)
    symbols = np.insert(word_ids + _FIRST_WORD_SYMBOL, words.bounds[1:], _OOV_SYMBOL)
    offsets = words.bounds + np.arange(len(texts) + 1)
    alphabet_size = len(vocabulary) + _FIRST_WORD_SYMBOL
    shards = {
        shard_start: FMIndex(
            symbols[shard_start : shard_start + shard_words + window - 1], alphabet_size
        )
        for shard_start in range(0, len(symbols), shard_words)
    }

    starts = ends = np.empty(0, dtype=np.int64)
    item_matches = [(starts, pa.array([], pa.string()))]
    for phrases in map(_Phrases.read, blocks):
        phrase_indices, queries = phrases.spelled_in(vocabulary)
        for shard_start, index in shards.items():
            query_indices, positions = index.find(queries)
            positions = shard_start + positions
            sizes = (queries != NO_SYMBOL).sum(axis=1)[query_indices]
            item_matches.append(
                phrases.items_in(
                    find_parent_indices(offsets, positions),
                    phrase_indices[query_indices],
                )
            )
            starts, ends = merge_intervals(
                np.append(starts, positions), np.append(ends, positions + sizes)
            )
    item_parents = np.concatenate([text_indices for text_indices, _ in item_matches])
    item_ids = pa.concat_arrays([ids for _, ids in item_matches]).take(
        item_parents.argsort()
    )
    span_parents = find_parent_indices(offsets, starts)

    def group_spans_by_text(
        starts: np.ndarray, ends: np.ndarray, text_offsets: np.ndarray
    ) -> pa.ListArray:
        relative_offsets = [
            starts - text_offsets[span_parents],
            ends - text_offsets[span_parents],
        ]
        return group_by_parent(
            pa.StructArray.from_arrays(relative_offsets, ["start", "end"]),
            span_parents,
            len(texts),
        )

    byte_starts = words.starts[starts - span_parents]
    byte_ends = words.ends[ends - span_parents - 1]
    return {
        "n_words": np.diff(words.bounds),
        "word_spans": group_spans_by_text(starts, ends, offsets),
        "removed_spans": group_spans_by_text(byte_starts, byte_ends, words.text_bounds),
        "item_ids": group_by_parent(item_ids, np.sort(item_parents), len(texts)),
    }
