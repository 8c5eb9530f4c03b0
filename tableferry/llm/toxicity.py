"""Score toxicity with a classifier trained by positive-unlabelled (PU) learning.

Moderators confirm toxic texts but rarely label clean ones. Unlabelled text is a mixture with a
known toxic fraction, the class prior, so the risk on clean text is the risk on unlabelled text
minus the prior times that on toxic text. A flexible model can overfit and drive this estimate
below zero; the non-negative risk estimator of Kiryo et al. (2017) corrects for that.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.batches import (
    Columns,
    map_batches,
    map_groups,
    apply_row_udf,
    split_by_size,
)
from tableferry.llm.columns import text_or_empty
from tableferry.llm.linear import SparseExamples, minimise_with_adam, sigmoid
from tableferry.llm.sampling import count_distinct_per_label, sample_per_label
from tableferry.storage import scratch_tables

_WORD_PATTERN = re.compile(r"\w+")
_FEATURES_TYPE = "array<struct<term: int, value: double>>"
_STEM_LENGTHS = (4, 5, 6, 7)
_TYPICAL_WORD_COUNT = 100
_MIN_LOG_LIKELIHOOD_RATIO = 3.0
_L1_PENALTY = 0.015
_COUNT_BATCH_BYTES = 1 << 20
_WORD_CACHE_SIZE = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """The terms used as model features: words, and stems marked with a trailing hyphen."""

    terms: tuple[str, ...]

    def features(self, text: str) -> list[tuple[int, float]]:
        """Return sparse (term index, sqrt of term frequency) pairs, normalised for text length."""
        words = _WORD_PATTERN.findall(text.lower())
        counts = Counter(chain.from_iterable(map(self._known_terms, words)))
        scale = _TYPICAL_WORD_COUNT / max(len(words), _TYPICAL_WORD_COUNT)
        return [(term, math.sqrt(count * scale)) for term, count in counts.items()]

    @cached_property
    def _known_terms(self) -> Callable[[str], tuple[int, ...]]:
        term_to_index = {term: index for index, term in enumerate(self.terms)}

        @lru_cache(_WORD_CACHE_SIZE)
        def get_term_indices(word: str) -> tuple[int, ...]:
            return tuple(
                term_to_index[term]
                for term in _extract_terms(word)
                if term in term_to_index
            )

        return get_term_indices

    def __reduce__(self):
        return Vocabulary, (self.terms,)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model with one non-negative weight per term, then the intercept."""

    vocabulary: Vocabulary
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        toxic: DataFrame,
        unlabelled: DataFrame,
        prior: float,
        text: str = "text",
        *,
        toxic_rows: int = 3_000,
        unlabelled_rows: int = 9_000,
        seed: int = 0,
    ) -> ToxicityModel:
        """Train on at most `toxic_rows` toxic and `unlabelled_rows` unlabelled distinct texts.

        `unlabelled` should be representative of the corpus, including toxic texts. `prior` is the
        toxic fraction of its distinct texts, not its rows, because the sample is deduplicated.
        The vocabulary holds every term that is significantly more frequent in the toxic examples.
        Null texts are treated as empty. If either input is empty, the model predicts the prior.
        """
        if not 0 < prior < 1:
            raise ValueError("the prior must lie strictly between 0 and 1")
        dfs_by_label = {"toxic": toxic, "unlabelled": unlabelled}
        toxic_df, unlabelled_df = (
            df.select(F.lit(label).alias("label"), text_or_empty(text).alias("text"))
            for label, df in dfs_by_label.items()
        )
        combined_df = toxic_df.union(unlabelled_df)
        counts = dict.fromkeys(dfs_by_label, 0) | dict(
            count_distinct_per_label(combined_df).collect()
        )
        quotas = {"toxic": toxic_rows, "unlabelled": unlabelled_rows}
        with scratch_tables(toxic.sparkSession, "toxicity") as materialize:
            sample_df = materialize(sample_per_label(combined_df, counts, quotas, seed))
            sizes = dict(sample_df.groupBy("label").count().collect())
            if len(sizes) < len(dfs_by_label):
                return cls(Vocabulary(()), np.array([_log_odds(prior)]))
            vocabulary = _select_predictive_terms(
                sample_df, sizes["toxic"] / sum(sizes.values())
            )
            return cls(vocabulary, _fit_weights(sample_df, vocabulary, prior))

    def score(
        self, docs: DataFrame, text: str = "text", into: str = "toxicity"
    ) -> DataFrame:
        """Add or replace the column `into` with the probability that each full text is toxic.

        Null and empty texts get the minimum score, the same as a text with no vocabulary terms.
        Duplicate rows score the same, other columns are preserved, and empty input stays empty.
        """
        return docs.withColumn(
            into, apply_row_udf(self.probability, "double", text_or_empty(text))
        )

    def probability(self, text: str) -> float:
        weighted_sum = sum(
            self.weights[term] * value for term, value in self.vocabulary.features(text)
        )
        return float(sigmoid(weighted_sum + self.weights[-1]))


def risk_gradient(
    weights: np.ndarray, toxic: SparseExamples, unlabelled: SparseExamples, prior: float
) -> np.ndarray:
    """Return the gradient of the prior-corrected logistic risk.

    If the estimated risk on clean text is negative, return its negated gradient to raise it instead.
    """
    size = len(weights)
    toxic_logits = toxic.margins(weights)
    unlabelled_logits = unlabelled.margins(weights)
    clean_risk = (
        np.logaddexp(0, unlabelled_logits).mean()
        - prior * np.logaddexp(0, toxic_logits).mean()
    )
    clean_gradient = unlabelled.gradient(sigmoid(unlabelled_logits), size)
    clean_gradient -= prior * toxic.gradient(sigmoid(toxic_logits), size)
    if clean_risk < 0:
        return -clean_gradient
    return prior * toxic.gradient(sigmoid(toxic_logits) - 1, size) + clean_gradient


def _fit_weights(
    sample_df: DataFrame, vocabulary: Vocabulary, prior: float
) -> np.ndarray:
    """Fit the model in a single executor task, so the driver collects only the weights."""

    def fit_group(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
        datasets = (
            _build_examples(batch.sort_by("lot"), label)
            for label in ("toxic", "unlabelled")
        )
        yield {"weights": [_minimise_risk(*datasets, prior, len(vocabulary.terms) + 1)]}

    features = apply_row_udf(vocabulary.features, _FEATURES_TYPE, F.col("text")).alias(
        "features"
    )
    training_df = sample_df.select(F.lit(0).alias("model"), "label", "lot", features)
    [model_row] = map_groups(
        training_df, ["model"], fit_group, "weights array<double>"
    ).collect()
    return np.array(model_row.weights)


def _minimise_risk(
    toxic: SparseExamples, unlabelled: SparseExamples, prior: float, size: int
) -> np.ndarray:
    is_term = np.arange(size) < size - 1
    penalty = is_term * _L1_PENALTY * prior / math.sqrt(toxic.count)
    return minimise_with_adam(
        lambda weights: risk_gradient(weights, toxic, unlabelled, prior) + penalty,
        np.where(is_term, 0, _log_odds(prior)),
        lowest=np.where(is_term, 0, -np.inf),
    )


def _select_predictive_terms(sample_df: DataFrame, toxic_fraction: float) -> Vocabulary:
    """Select the terms overrepresented in toxic texts, using a log-likelihood ratio threshold."""
    batch_counts = map_batches(
        sample_df, _count_terms, "term string, texts long, toxic long"
    )
    term_counts = (
        batch_counts.groupBy("term")
        .sum("texts", "toxic")
        .toDF("term", "texts", "toxic")
    )
    n_texts, n_toxic = F.col("texts"), F.col("toxic")
    log_likelihood_ratio = sum(
        F.zeroifnull(observed * F.ln(observed / (n_texts * fraction)))
        for observed, fraction in (
            (n_toxic, toxic_fraction),
            (n_texts - n_toxic, 1 - toxic_fraction),
        )
    )
    is_overrepresented = (n_toxic > 1) & (n_toxic > n_texts * toxic_fraction)
    selected_df = term_counts.filter(
        is_overrepresented & (log_likelihood_ratio >= _MIN_LOG_LIKELIHOOD_RATIO)
    )
    return Vocabulary(
        tuple(sorted(row.term for row in selected_df.select("term").collect()))
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for row_slice in split_by_size(
            np.asarray(pc.binary_length(batch["text"])), _COUNT_BATCH_BYTES
        ):
            doc_freq, toxic_freq = Counter(), Counter()
            for row in batch[row_slice].to_pylist():
                words = set(_WORD_PATTERN.findall(row["text"].lower()))
                terms = set(chain.from_iterable(map(_extract_terms, words)))
                doc_freq.update(terms)
                if row["label"] == "toxic":
                    toxic_freq.update(terms)
            yield {
                "term": [*doc_freq],
                "texts": [*doc_freq.values()],
                "toxic": [toxic_freq[x] for x in doc_freq],
            }


def _extract_terms(word: str) -> list[str]:
    return [
        word,
        *[word[:length] + "-" for length in _STEM_LENGTHS if len(word) > length],
    ]


def _build_examples(batch: pa.RecordBatch, label: str) -> SparseExamples:
    features = batch["features"].filter(pc.equal(batch["label"], label))
    term_indices, values = map(np.asarray, features.flatten().flatten())
    return SparseExamples(
        len(features), np.asarray(features.value_parent_indices()), term_indices, values
    )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
