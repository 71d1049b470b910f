"""Detect and mask PII using rule-based patterns and a tagger for formats the rules miss."""

from bisect import bisect_left
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckon.llm.pii_examples import LABELLED_SPANS_TYPE, generate_synthetic_examples
from wreckon.llm.pii_rules import PII_KINDS, Span, sort_spans, is_valid, rule_spans
from wreckon.llm.tagger import Tagger, tag_texts, tags_to_spans
from wreckon.llm.tagger_training import TrainingConfig, train
from wreckon.llm.texts import with_text_metrics

_OUTPUT_SCHEMA = f"rule_spans {LABELLED_SPANS_TYPE}, pii_spans {LABELLED_SPANS_TYPE}, masked_text string"
# No valid PII value exceeds the maximum length of an email address.
_MAX_VALUE_LENGTH = 320


def fit_tagger(
    labelled: DataFrame, max_examples: int = 4000, plan: TrainingConfig | None = None
) -> Tagger:
    """Train on up to `max_examples` short texts, sampled by hash from rows of `text` and `spans`.

    Each span has a `kind` from `PII_KINDS` and `start` and `end` offsets in code points. Null texts
    and null span lists are treated as empty. Raises `ValueError` if a span has an unknown kind or
    is out of bounds.
    """
    shuffled = labelled.select("text", "spans").orderBy(F.xxhash64("text", "spans"))
    examples = []
    for text, spans in shuffled.limit(max_examples).fillna({"text": ""}).collect():
        if not all(
            s.kind in PII_KINDS and 0 <= s.start < s.end <= len(text)
            for s in spans or []
        ):
            raise ValueError(
                f"spans must lie within their text and have a kind out of {PII_KINDS}"
            )
        examples.append(
            (text, [(PII_KINDS.index(s.kind), s.start, s.end) for s in spans or []])
        )
    return train(examples, len(PII_KINDS), plan or TrainingConfig())


def detect_pii(
    docs: DataFrame, tagger: Tagger | None = None, window: int = 384, overlap: int = 48
) -> DataFrame:
    """Add `rule_spans`, `pii_spans` and `masked_text` to each document without a shuffle.

    `rule_spans` contains the rule-based matches. `pii_spans` also includes tagger predictions that
    do not overlap those matches and pass validation for their kind. The tagger scans the full text
    in windows of `window` characters that overlap by `overlap`. If no tagger is given, one is
    trained on the output of `generate_synthetic_examples`.

    `masked_text` replaces each span with `[EMAIL]`, `[IP]`, `[CARD]` or `[PHONE]`; overlapping
    spans use the first span's placeholder. A null text has no spans and stays null. Rows are
    processed independently, so duplicate rows get identical results.
    """
    if not 0 < 2 * overlap <= window:
        raise ValueError("overlap must be positive and at most half of window")
    model = tagger or fit_tagger(generate_synthetic_examples(docs))

    def detect_batch(encoded_texts: list[bytes]) -> dict[str, list]:
        texts = [text.decode(errors="replace") for text in encoded_texts]
        rule_matches = [rule_spans(text) for text in texts]
        pii_spans = list(
            map(
                _merge_tagged_spans,
                texts,
                rule_matches,
                tag_texts(model, texts, window, overlap),
            )
        )
        masked = [
            _mask_spans(text, spans) if spans else None
            for text, spans in zip(texts, pii_spans)
        ]
        return {
            "rule_spans": rule_matches,
            "pii_spans": pii_spans,
            "masked_text": masked,
        }

    annotated = with_text_metrics(
        docs, detect_batch, _OUTPUT_SCHEMA, chunk_bytes=1 << 20
    )
    return annotated.withColumn(
        "masked_text", F.coalesce("masked_text", F.col("text").cast("string"))
    )


def _merge_tagged_spans(text: str, by_rule: list[Span], tags: np.ndarray) -> list[Span]:
    starts = [span.start for span in by_rule]
    max_ends = [0, *accumulate((span.end for span in by_rule), max)]
    tagged_spans = [
        Span(PII_KINDS[kind], start, end)
        for kind, start, end in tags_to_spans(tags)
        if max_ends[bisect_left(starts, end)] <= start
        and _is_valid_span(text, PII_KINDS[kind], start, end)
    ]
    return sort_spans(by_rule + tagged_spans)


def _is_valid_span(text: str, kind: str, start: int, end: int) -> bool:
    """Return whether a tagged span is a valid value and not part of a longer word or number."""
    is_partial_token = (
        text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
    )
    return (
        not is_partial_token
        and end - start <= _MAX_VALUE_LENGTH
        and is_valid(kind, text[start:end])
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
