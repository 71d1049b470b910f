"""Language identification by choosing the character model with the lowest cross-entropy."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wreckon.llm.kneser_ney import LanguageModels, count_ngrams, fit_language_models
from wreckon.llm.texts import with_text_metrics
from wreckon.sources.scratch import materialize

UNDETERMINED = "und"

_RESULT_SCHEMA = "lang_pred string, score double, cross_entropy double, n_scored long"
_FOLDS = 8
# Beyond roughly this many symbols, cross-entropy varies more with topic than with sampling noise.
_STABLE_ENTROPY_LENGTH = 400


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted models with per-language median cross-entropies and a rejection threshold."""

    models: LanguageModels
    usual: Mapping[str, float]
    max_excess: float


def fit_language_identifier(
    labelled_docs: DataFrame,
    false_rejections: float = 0.002,
    discount: float = 0.75,
    block_size: int = 1_000_000,
) -> LanguageIdentifier:
    """Train on the full `text` of every row with a `lang` label. Rows are not deduplicated.

    The rejection threshold is calibrated on a holdout set of one eighth of the texts, targeting a
    false rejection rate of `false_rejections`. The final models are then fitted on all the data.
    They store every n-gram on executor disks for the lifetime of the application. `block_size`
    limits the number of n-grams per file and does not affect results.
    """
    if not (0 < discount < 1 and 0 <= false_rejections < 1):
        raise ValueError("discount must lie in (0, 1) and false_rejections in [0, 1)")
    docs = labelled_docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    docs = docs.withColumn("spare", F.pmod(F.xxhash64("text"), _FOLDS) == 0)
    counts = materialize(count_ngrams(docs, ["lang", "spare"]))

    calibration_models = fit_language_models(
        counts.filter("NOT spare"), discount, block_size
    )
    scored = _score_documents(docs.filter("spare"), calibration_models).filter(
        "lang_pred = lang AND n_scored > 0"
    )
    scored = materialize(scored.select("lang_pred", "cross_entropy", "n_scored"))
    medians = scored.groupBy("lang_pred").agg(F.percentile_approx("cross_entropy", 0.5))
    baselines = dict(medians.collect())
    [threshold] = scored.agg(
        F.percentile_approx(
            _normalized_excess_entropy(baselines), 1.0 - false_rejections
        )
    ).first()

    total_counts = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    return LanguageIdentifier(
        fit_language_models(total_counts, discount, block_size),
        baselines,
        threshold or math.inf,
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add language prediction columns based only on each document's full text, without a shuffle.

    - `lang_pred`: the language with the lowest `cross_entropy`, in bits per symbol over `n_scored`
      symbols. Ties are broken alphabetically.
    - `score`: the posterior probability of that language among the trained languages.
    - `rejected`: even the best model fits poorly, so the text is probably in an unknown language.

    Null texts and texts without letters are labelled `und`, scored 0 and rejected. The same applies
    to every text if the identifier has no trained languages.
    """
    is_outlier = F.coalesce(
        _normalized_excess_entropy(identifier.usual) > identifier.max_excess,
        F.lit(False),
    )
    is_rejected = F.col("cross_entropy").isNull() | is_outlier
    return _score_documents(docs, identifier.models).withColumn("rejected", is_rejected)


def _normalized_excess_entropy(baselines: Mapping[str, float]) -> Column:
    """Return cross-entropy above the baseline, divided by the expected spread at that length."""
    baseline_map = F.create_map(
        *(F.lit(item) for pair in baselines.items() for item in pair)
    )
    excess = (
        F.col("cross_entropy")
        - baseline_map.cast("map<string, double>")[F.col("lang_pred")]
    )
    return excess / F.sqrt(
        1 / F.greatest("n_scored", F.lit(1)) + 1 / _STABLE_ENTROPY_LENGTH
    )


def _score_documents(docs: DataFrame, models: LanguageModels) -> DataFrame:
    models_bc = docs.sparkSession.sparkContext.broadcast(models)
    return with_text_metrics(
        docs, lambda texts: _score_texts(texts, models_bc.value), _RESULT_SCHEMA
    )


def _score_texts(texts: list[bytes], models: LanguageModels) -> dict:
    entropies, sizes = models.cross_entropies(texts)
    min_entropy = entropies.min(axis=0, initial=np.inf)
    is_undetermined = (sizes == 0) | np.isinf(min_entropy)
    best_idx = np.vstack(
        [entropies, np.where(is_undetermined, -np.inf, np.inf)]
    ).argmin(axis=0)
    normalizer = np.exp2((min_entropy - entropies) * sizes).sum(axis=0)
    return {
        "lang_pred": pa.array([*models.languages, UNDETERMINED]).take(best_idx),
        "score": ~is_undetermined / np.maximum(normalizer, 1),
        "cross_entropy": pa.array(min_entropy, mask=is_undetermined),
        "n_scored": sizes,
    }
