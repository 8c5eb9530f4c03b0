"""Detect personally identifiable information (PII) by weak supervision, without hand-labelled spans.

Pattern, gazetteer and context labelers vote on every mention in the corpus. Expectation-
maximisation (Dawid and Skene, 1979) uses the vote pattern counts to estimate each labeler's
accuracy, and hence the probability that each mention is PII. A logistic classifier is trained on
these soft labels, using the votes plus features the labelers lack: a span's shape and neighbouring
words. It classifies only the ambiguous candidates; high-confidence matches are always reported.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.batches import apply_row_udf
from tableferry.llm.columns import text_or_empty
from tableferry.llm.linear import SparseExamples, minimise_with_adam, sigmoid
from tableferry.llm.pii_labelers import LABELERS, Mention, apply_labelers
from tableferry.llm.pii_patterns import (
    KINDS,
    find_candidate_spans,
    find_high_confidence_spans,
)
from tableferry.llm.sampling import sample_per_label
from tableferry.storage import scratch_tables

# Each kind has one weight per labeler plus an intercept. Hashed feature weights come after these.
_WEIGHTS_PER_KIND = len(LABELERS) + 1
_NUM_VOTE_WEIGHTS = len(KINDS) * _WEIGHTS_PER_KIND
_NUM_HASHED_FEATURES = 1 << 16
# Priors: a labeler is correct in 16 of 20 votes, and a mention is PII with probability 0.5.
_ASSUMED_ACCURACY, _ASSUMED_VOTES = 0.8, 20
_LOWEST_ACCURACY, _HIGHEST_ACCURACY = 0.55, 0.98
_LOWEST_SHARE, _HIGHEST_SHARE = 0.2, 0.5
_L2_PENALTY = 0.01
_TIE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LabelModel:
    """The fraction of mentions that are PII and each labeler's accuracy, for one PII kind."""

    share: float
    accuracy: np.ndarray

    @classmethod
    def estimate(
        cls, patterns: np.ndarray, counts: np.ndarray, num_iterations: int = 200
    ) -> LabelModel:
        """Fit the model to vote pattern counts by expectation-maximisation.

        Estimates are clipped so that a single-class corpus cannot dominate later predictions:
        no labeler is inverted or treated as perfect, and a mention needs votes to count as PII.
        """
        model = cls(_HIGHEST_SHARE, np.full(patterns.shape[1], _ASSUMED_ACCURACY))
        total_votes = counts @ (patterns != 0) + _ASSUMED_VOTES
        for _ in range(num_iterations):
            expected_positives = counts * sigmoid(
                patterns @ model.log_odds[:-1] + model.log_odds[-1]
            )
            correct_votes = expected_positives @ (patterns > 0) + (
                counts - expected_positives
            ) @ (patterns < 0)
            accuracy = (
                correct_votes + _ASSUMED_ACCURACY * _ASSUMED_VOTES
            ) / total_votes
            class_prior = (expected_positives.sum() + _ASSUMED_VOTES / 2) / (
                counts.sum() + _ASSUMED_VOTES
            )
            model = cls(
                float(np.clip(class_prior, _LOWEST_SHARE, _HIGHEST_SHARE)),
                accuracy.clip(_LOWEST_ACCURACY, _HIGHEST_ACCURACY),
            )
        return model

    @property
    def log_odds(self) -> np.ndarray:
        """Return the log-odds weight of each labeler's vote, followed by the prior log odds."""
        probabilities = np.append(self.accuracy, self.share)
        return np.log(probabilities / (1 - probabilities))


@dataclass(frozen=True)
class PiiModel:
    """A label model for each PII kind, and the weights of the final span classifier."""

    reliabilities: dict[str, LabelModel]
    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs_df: DataFrame, text: str = "text", *, pattern_rows: int = 500
    ) -> PiiModel:
        """Fit the label models on all mentions, deduplicated by value and context.

        The classifier is fitted on at most `pattern_rows` mentions per kind and vote pattern.
        If there are no mentions, the model falls back to a majority vote.
        """
        mention_features = apply_row_udf(
            _featurize_mentions,
            "array<struct<kind: string, votes: array<tinyint>, traits: array<int>, value: long>>",
            text_or_empty(text),
        )
        with scratch_tables(docs_df.sparkSession, "pii") as materialize:
            mentions_df = materialize(
                docs_df.select(mention_features.alias("all"))
                .select(F.inline("all"))
                .distinct()
            )
            mentions_df = mentions_df.withColumn(
                "label", F.to_json(F.struct("kind", "votes"))
            )
            pattern_counts = (
                mentions_df.groupBy("label", "kind", "votes").count().collect()
            )
            label_counts = {row.label: row["count"] for row in pattern_counts}
            sampled_df = sample_per_label(
                mentions_df,
                label_counts,
                dict.fromkeys(label_counts, pattern_rows),
                seed=0,
            )
            sample = sampled_df.toArrow().sort_by("lot")
        counts_by_kind = defaultdict(dict)
        for _, kind, pattern, count in pattern_counts:
            counts_by_kind[kind][tuple(pattern)] = count
        label_models = {kind: _fit_label_model(counts_by_kind[kind]) for kind in KINDS}
        return cls(label_models, _fit_classifier(sample, label_models))

    def find(
        self, docs_df: DataFrame, text: str = "text", output_column: str = "spans"
    ) -> DataFrame:
        """Add or replace `output_column` with the (kind, start, end, certain) spans of each full text.

        Spans are sorted by start, then in `KINDS` order; `spans.redact_spans` masks them. Candidates
        with a probability of 0.5, or contained in an accepted candidate, are dropped. Null and empty
        texts have no spans. Duplicate rows get identical spans, other columns are preserved, and
        empty input gives an empty result.
        """
        return_type = (
            "array<struct<kind: string, start: int, end: int, certain: boolean>>"
        )
        return docs_df.withColumn(
            output_column, apply_row_udf(self.spans, return_type, text_or_empty(text))
        )

    def spans(self, text: str) -> list[tuple[str, int, int, bool]]:
        high_confidence_spans = find_high_confidence_spans(text)
        detected_spans = [(*span, True) for span in high_confidence_spans]
        max_end = 0
        for span in sorted(
            find_candidate_spans(text, high_confidence_spans),
            key=lambda x: (x.start, -x.end),
        ):
            if span.end > max_end and self.is_personal(Mention.of(text, span)):
                detected_spans.append((*span, False))
                max_end = span.end
        return sorted(detected_spans, key=lambda span: (span[1], KINDS.index(span[0])))

    def is_personal(self, mention: Mention) -> bool:
        indices, values = _build_feature_vector(
            mention.kind, apply_labelers(mention), _hash_features(mention)
        )
        return self.weights[indices] @ values + self.weights[-1] > _TIE_TOLERANCE


def _featurize_mentions(text: str) -> list[tuple[str, list[int], list[int], int]]:
    high_confidence_spans = find_high_confidence_spans(text)
    mentions = {
        Mention.of(text, span)
        for span in (
            *high_confidence_spans,
            *find_candidate_spans(text, high_confidence_spans),
        )
    }
    return [
        (x.kind, apply_labelers(x), _hash_features(x), zlib.crc32(x.value.encode()))
        for x in mentions
    ]


def _hash_features(mention: Mention) -> list[int]:
    shape = re.sub(r"[^\W\d]+", "a", re.sub("[0-9]", "0", mention.value))
    features = [f"shape {shape}", *(f"within {word}" for word in set(mention.words))]
    features += [f"before {word}" for word in mention.words_before[-2:]]
    features += [f"after {word}" for word in mention.words_after[:1]]
    return sorted(
        {
            zlib.crc32(f"{mention.kind} {x}".encode()) % _NUM_HASHED_FEATURES
            for x in features
        }
    )


def _build_feature_vector(
    kind: str, votes: list[int], hashed_features: list[int]
) -> tuple[list[int], list[int]]:
    offset = KINDS.index(kind) * _WEIGHTS_PER_KIND
    indices = [
        *range(offset, offset + _WEIGHTS_PER_KIND),
        *(_NUM_VOTE_WEIGHTS + bucket for bucket in hashed_features),
    ]
    return indices, [*votes, 1, *[1] * len(hashed_features)]


def _fit_label_model(pattern_counts: dict[tuple[int, ...], int]) -> LabelModel:
    patterns = sorted(pattern_counts)
    counts = np.array([pattern_counts[pattern] for pattern in patterns], float)
    return LabelModel.estimate(np.array(patterns).reshape(-1, len(LABELERS)), counts)


def _fit_classifier(
    sample: pa.Table, label_models: dict[str, LabelModel]
) -> np.ndarray:
    """Minimise cross-entropy on the soft labels, L2-regularised towards the label model weights."""
    prior_weights = np.zeros(_NUM_VOTE_WEIGHTS + _NUM_HASHED_FEATURES + 1)
    prior_weights[:_NUM_VOTE_WEIGHTS] = np.concatenate(
        [label_models[kind].log_odds for kind in KINDS]
    )
    if not sample.num_rows:
        return prior_weights
    rows = sample.to_pylist()
    feature_indices, values = zip(
        *(_build_feature_vector(x["kind"], x["votes"], x["traits"]) for x in rows)
    )
    row_indices = np.repeat(np.arange(len(rows)), [len(x) for x in feature_indices])
    examples = SparseExamples(
        len(rows), row_indices, np.concatenate(feature_indices), np.concatenate(values)
    )
    soft_labels = sigmoid(examples.margins(prior_weights))
    rng = np.random.default_rng(0)
    is_vote = (examples.feature < _NUM_VOTE_WEIGHTS) & (
        examples.feature % _WEIGHTS_PER_KIND < len(LABELERS)
    )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        # Apply dropout to the votes so the hashed features learn to compensate when labelers abstain.
        masked_values = examples.value * ~(is_vote & (rng.random(len(is_vote)) < 0.3))
        masked_examples = SparseExamples(
            examples.count, examples.example, examples.feature, masked_values
        )
        gradient = masked_examples.gradient(
            sigmoid(masked_examples.margins(weights)) - soft_labels, len(weights)
        )
        gradient[-1] = 0  # Freeze the global intercept, since each kind has its own
        return gradient + _L2_PENALTY * (weights - prior_weights)

    return minimise_with_adam(compute_gradient, prior_weights, steps=200, rate=0.05)
