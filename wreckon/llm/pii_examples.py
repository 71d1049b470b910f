"""Synthetic training data for the PII tagger, for use when no labelled data is available.

Corpus excerpts provide realistic context. Each is injected with PII, including formats that the
regex rules miss, and with non-PII hard negatives. All injected values are randomly generated.
"""

import random
import string
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckon.llm.pii_rules import Span, luhn_remainder, rule_spans
from wreckon.llm.texts import Batches, iter_bytes, map_batches

LABELLED_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"

_SPAN = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_EXCERPT_CHARS = 80

# Format templates by PII kind; None holds the non-PII negatives. Placeholders: # = digit,
# N = integer up to 255, H = hex group, W = word, M = email local part, T = top-level domain.
_FORMAT_TEMPLATES = {
    "email": [
        "M@W.T",
        "M@W#.W.T",
        "M [at] W [dot] T",
        "M(at)W(dot)T",
        "M[at]W.T",
        "M (at) W.T",
    ],
    "ip": ["N.N.N.N", "N.N.N.N", "H:H:H:H:H:H:H:H", "H:H::H:H"],
    "card": [
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
    ],
    "phone": [
        "+# (###) ###-####",
        "+## ### #######",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
    ],
    None: [
        *[
            "####",
            "##",
            "#.#",
            "#.##.#",
            "#,###.##",
            "##%",
            "$###",
            "(####)",
            "####-####",
        ],
        *["####-##-##", "##/##/####", "##.##.####", "##:##", "##:##:##", "########"],
        *[
            "@W",
            "www.W.T",
            "W_W",
            'W = "HHHHHHHHHH"',
            "W!!",
            "W***",
            "W$$$",
            "W%%%",
            "W&&&",
            "|",
        ],
    ],
}
_TOP_LEVEL_DOMAINS = ["com", "org", "net", "edu", "io", "de", "fr", "es"]


def generate_synthetic_examples(
    docs: DataFrame, size: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate `size` rows of `text` and `spans` from excerpts of at most `size` documents.

    Documents and excerpt offsets are sampled by hash, so the result is independent of partitioning.
    """
    text = F.col("text").cast("string")
    text_hash = F.xxhash64(F.lit(seed), text)
    start = F.pmod(text_hash, F.greatest(F.length(text) - _EXCERPT_CHARS, F.lit(1))) + 1
    excerpt = text.substr(start, F.lit(_EXCERPT_CHARS))
    # Downsample first so the final sort stays small regardless of corpus size.
    downsampled = docs.filter(text_hash % (docs.count() // (2 * size) + 1) == 0)
    excerpts = downsampled.select(text_hash.alias("draw"), excerpt.alias("text"))
    blank_row = docs.sparkSession.range(1).select("id", F.lit(""))
    sample = excerpts.union(blank_row).orderBy("draw").limit(size)
    return map_batches(
        sample,
        _generate_example_batches,
        f"text string, spans {LABELLED_SPANS_TYPE}",
        size=size,
        seed=seed,
    )


def _generate_example_batches(batches: Batches, size: int, seed: int) -> Batches:
    excerpts = {
        text.decode(errors="replace")
        for batch in batches
        for text in iter_bytes(batch["text"])
    }
    clean_excerpts = sorted(text for text in excerpts if not rule_spans(text)) or [""]
    rng = random.Random(seed)
    texts, spans = zip(
        *(_build_example(text, rng) for text in islice(cycle(clean_excerpts), size))
    )
    yield pa.record_batch({"text": texts, "spans": pa.array(spans, pa.list_(_SPAN))})


def _build_example(excerpt: str, rng: random.Random) -> tuple[str, list[Span]]:
    parts = [(None, word) for word in excerpt.split(" ")]
    for kind in (rng.choice([kind for kind in _FORMAT_TEMPLATES if kind]), None):
        parts.insert(rng.randint(0, len(parts)), (kind, generate_fake_value(kind, rng)))
    text, spans = "", []
    for kind, value in parts:
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + (
            rng.choice([" ", " ", " ", ". ", ", ", "\n", "!! "]) if kind else " "
        )
    return text.rstrip(), spans


def generate_fake_value(kind: str | None, rng: random.Random) -> str:
    """Generate a random value from one of the format templates for `kind`."""
    value = "".join(
        _fill_placeholder(char, rng) for char in rng.choice(_FORMAT_TEMPLATES[kind])
    )
    if kind == "card":
        payload = "".join(filter(str.isdigit, value[:-1]))
        value = value[:-1] + str(-luhn_remainder(payload + "0") % 10)
    return value.upper() if rng.random() < 0.1 else value


def _fill_placeholder(placeholder: str, rng: random.Random) -> str:
    match placeholder:
        case "#":
            return rng.choice(string.digits)
        case "N":
            return str(rng.randrange(256))
        case "H":
            return f"{rng.randrange(1 << 16):x}"
        case "W":
            return "".join(
                rng.choices(string.ascii_lowercase + "aeeiontrsh", k=rng.randint(2, 8))
            )
        case "M":
            return "".join(
                _fill_placeholder(c, rng)
                for c in rng.choice(["W", "W.W", "W_W", "W##", "W.##"])
            )
        case "T":
            return rng.choice(_TOP_LEVEL_DOMAINS)
    return placeholder
