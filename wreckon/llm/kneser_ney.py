"""Per-language character models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

Each n-gram is packed into a 64-bit integer, 16 bits per symbol with the last symbol in the lowest
bits, so Spark can derive its context and lower-order n-gram by shifting and masking. No symbol is
encoded as 0, so n-grams of different orders never collide.
"""

import sys
import unicodedata
from collections import defaultdict
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wreckon.llm.arrays import sizes_to_offsets, factorize, concat_ranges
from wreckon.llm.blocks import read_block, share_blocks
from wreckon.llm.texts import Batches, iter_bytes, iter_chunks, map_batches
from wreckon.sources.scratch import materialize

ORDER = 4

_BITS_PER_SYMBOL = 16
_COUNT_CHUNK_BYTES = 1 << 23
_SPACE = ord(" ")
# Letters that don't fit in 16 bits are mapped into the surrogate range, which has no characters.
_SURROGATES = range(0xD800, 0xE000)


@cache
def _build_alphabet() -> tuple[np.ndarray, np.ndarray]:
    """Build a code-point-to-symbol lookup table and a mask of the symbols that are letters.

    Letters and combining marks are lowercased; everything else maps to a space.
    """
    symbols = np.full(sys.maxunicode + 1, _SPACE, dtype=np.uint16)
    is_letter = np.zeros(1 << _BITS_PER_SYMBOL, dtype=bool)
    for code_point in range(1 << _BITS_PER_SYMBOL):
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            symbols[code_point] = ord(chr(code_point).lower()[0])
            is_letter[symbols[code_point]] |= category == "L"
    non_bmp = np.arange(1 << _BITS_PER_SYMBOL, len(symbols), dtype=np.uint32)
    non_bmp = non_bmp[np.strings.isalpha(non_bmp.view("U1"))]
    symbols[non_bmp] = _SURROGATES.start + non_bmp % len(_SURROGATES)
    is_letter[_SURROGATES] = True
    return symbols, is_letter


def extract_char_ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram ending at each symbol and the offsets of each text's n-grams.

    Consecutive spaces are collapsed, and each text is padded with spaces on both sides. Texts
    without letters produce no n-grams.
    """
    symbol_table, is_letter = _build_alphabet()
    padded = [f"{' ' * (ORDER - 1)}{text.decode(errors='replace')} " for text in texts]
    symbols = symbol_table.take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    )
    starts = sizes_to_offsets([len(text) for text in padded])[:-1]
    left_pad_idx = concat_ranges(starts, np.full(len(texts), ORDER - 1))

    keep_mask = symbols != _SPACE
    keep_mask[1:] |= symbols[:-1] != _SPACE
    keep_mask[left_pad_idx] = True
    sizes = np.add.reduceat(keep_mask, starts, dtype=np.int64)
    has_letter = np.logical_or.reduceat(is_letter.take(symbols), starts)
    symbols = symbols[keep_mask]

    columns = [symbols[ORDER - 1 - lag : len(symbols) - lag] for lag in range(ORDER)]
    ngrams = np.stack(columns, axis=1).astype("<u2", copy=False).view("<i8").ravel()
    counts = (sizes - ORDER + 1) * has_letter
    return ngrams[
        concat_ranges(sizes_to_offsets(sizes)[:-1], counts)
    ], sizes_to_offsets(counts)


def count_ngrams(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Return the `count` of each highest-order `gram` in the `text` column, grouped by `keys`."""
    schema = f"{texts.select(*keys).schema.toDDL()}, gram long, count long"
    partial_counts = map_batches(
        texts.select(*keys, "text"), _count_batch_ngrams, schema, keys=keys
    )
    return partial_counts.groupBy(*keys, "gram").agg(F.sum("count").alias("count"))


def _count_batch_ngrams(batches: Batches, keys: list[str]) -> Batches:
    for batch in batches:
        indices_by_key = defaultdict(list)
        for i, key in enumerate(zip(*(batch[name].to_pylist() for name in keys))):
            indices_by_key[key].append(i)
        for indices in indices_by_key.values():
            texts = (
                text for i in indices for text in iter_bytes(batch["text"].slice(i, 1))
            )
            partial_counts = map(_count_text_ngrams, iter_chunks(texts))
            for chunk in iter_chunks(
                partial_counts, _COUNT_CHUNK_BYTES, lambda arr: arr.nbytes
            ):
                ngrams, counts = np.concatenate(chunk, axis=1)
                ids, ngrams = factorize(ngrams)
                key_columns = batch.select(keys).take(np.full(len(ngrams), indices[0]))
                totals = pa.array(np.bincount(ids, counts).astype(np.int64))
                yield key_columns.append_column("gram", ngrams).append_column(
                    "count", totals
                )


def _count_text_ngrams(texts: list[bytes]) -> np.ndarray:
    """Return a two-row array of the distinct n-grams in `texts` and their counts."""
    ids, ngrams = factorize(extract_char_ngrams(texts)[0])
    return np.stack([ngrams.to_numpy(), np.bincount(ids)])


@dataclass(frozen=True)
class _SortedTable:
    """Lookup table keyed by n-gram, using binary search over sorted slices of shared blocks."""

    firsts: list[int]
    pieces: list[tuple[str, int, int]]

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Return each key's value, or `default` if missing. `keys` must be sorted ascending."""
        values = np.full(len(keys), default, dtype=float)
        bounds = [*keys.searchsorted(self.firsts), len(keys)]
        for (block, offset, size), start, end in zip(self.pieces, bounds, bounds[1:]):
            if start < end:
                block_slice = read_block(block).slice(offset, size)
                stored_keys = block_slice["key"].to_numpy()
                query_keys = keys[start:end]
                idx = stored_keys.searchsorted(query_keys, side="right") - 1
                stored_values = block_slice["value"].to_numpy()[idx]
                values[start:end] = np.where(
                    stored_keys[idx] == query_keys, stored_values, default
                )
        return values


@dataclass(frozen=True)
class LanguageModels:
    """Per-language discounted probabilities (`shares`) and backoff weights (`leftovers`)."""

    languages: list[str]
    shares: list[_SortedTable]
    leftovers: list[_SortedTable]

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return P(last symbol | preceding symbols) for each language and n-gram."""
        probs = np.full((len(self.languages), len(ngrams)), 1 / (1 << _BITS_PER_SYMBOL))
        for order in range(1, ORDER + 1):
            suffixes = ngrams.view(np.uint64) & np.uint64(
                (1 << (_BITS_PER_SYMBOL * order)) - 1
            )
            unique_suffixes, suffix_idx = np.unique(
                suffixes.view(np.int64), return_inverse=True
            )
            contexts, context_idx = np.unique(
                (suffixes >> _BITS_PER_SYMBOL).view(np.int64), return_inverse=True
            )
            for lang_probs, prob_table, backoff_table in zip(
                probs, self.shares, self.leftovers
            ):
                lang_probs *= backoff_table.get(contexts, 1)[context_idx]
                lang_probs += prob_table.get(unique_suffixes, 0)[suffix_idx]
        return probs

    def cross_entropies(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per symbol for each language and text, and each text's symbol count."""
        ngrams, offsets = extract_char_ngrams(texts)
        ids, unique_ngrams = factorize(ngrams)
        sizes = np.diff(offsets)
        bits = np.zeros((len(self.languages), len(texts)))
        for lang_bits, losses in zip(
            bits, -np.log2(self.probabilities(unique_ngrams.to_numpy()))
        ):
            lang_bits[sizes > 0] = np.add.reduceat(
                losses.take(ids), offsets[:-1][sizes > 0]
            )
        return bits / np.maximum(sizes, 1), sizes


def fit_language_models(
    counts: DataFrame, discount: float, block_size: int
) -> LanguageModels:
    """Fit models from one row per `lang` and highest-order `gram`, with its `count`.

    Lower orders use continuation counts: the number of distinct symbols preceding an n-gram. All
    n-grams are stored without pruning, in shared blocks of at most `block_size` entries. Only
    their locations are collected to the driver.
    """
    counts_by_order = [counts.select("lang", "gram", "count")]
    for order in range(ORDER - 1, 0, -1):
        suffix = (
            F.col("gram")
            .bitwiseAND((1 << (_BITS_PER_SYMBOL * order)) - 1)
            .alias("gram")
        )
        counts_by_order.append(counts_by_order[-1].groupBy("lang", suffix).count())
    context = F.shiftrightunsigned("gram", _BITS_PER_SYMBOL)
    ngrams = reduce(DataFrame.union, counts_by_order).withColumn("context", context)
    # Window partitions are bounded: each context has at most one row per symbol.
    window = Window.partitionBy("lang", "context")
    ngrams = materialize(
        ngrams.select(
            "lang",
            "gram",
            F.when(F.col("gram") == F.min("gram").over(window), F.col("context")).alias(
                "context"
            ),
            ((F.col("count") - discount) / F.sum("count").over(window)).alias("share"),
            (discount * F.count("*").over(window) / F.sum("count").over(window)).alias(
                "leftover"
            ),
        )
    )
    probs = ngrams.selectExpr(
        "lang", "'share' AS kind", "gram AS key", "share AS value"
    )
    backoffs = ngrams.dropna(subset="context").selectExpr(
        "lang", "'rest'", "context", "leftover"
    )
    entries = share_blocks(
        probs.union(backoffs).orderBy("lang", "kind", "key"), block_size
    )
    slices = entries.groupBy("lang", "kind", "block").agg(
        F.min("key").alias("first"), F.min("at"), F.count("*")
    )
    tables = defaultdict(lambda: _SortedTable([], []))
    for lang, kind, block, min_key, offset, size in sorted(
        slices.collect(), key=lambda r: r.first
    ):
        tables[lang, kind].firsts.append(min_key)
        tables[lang, kind].pieces.append((block, offset, size))
    languages = sorted({lang for lang, _ in tables})
    return LanguageModels(
        languages,
        [tables[lang, "share"] for lang in languages],
        [tables[lang, "rest"] for lang in languages],
    )
