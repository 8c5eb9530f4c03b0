"""Hierarchical language identification: predict the family, then the language within it.

One-vs-rest linear support vector machines (SVMs) select the family. One-vs-one SVMs then vote on
the language. Each is trained on a single pair, so it learns the features that distinguish closely
related languages rather than those they share. SVMs are trained in parallel, one per task.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import column
from tableferry.llm.batches import Columns, map_groups, apply_row_udf
from tableferry.llm.columns import text_or_empty
from tableferry.llm.sampling import count_distinct_per_label, sample_per_label

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Any other label is treated as its own family.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "Indo-Aryan": ("as", "bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Iranian": ("fa", "ku", "ps", "tg"),
    "Malayo-Polynesian": ("id", "jv", "ms", "su", "tl"),
    "Romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "Semitic": ("am", "ar", "he", "mt"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}

_FEATURE_BITS = 14
_NUM_FEATURES = 1 << _FEATURE_BITS
_BATCH_BYTES = 1 << 18
_LETTER = regex.compile(r"\p{L}")
_PENALTY, _MOST_EPOCHS, _TOLERANCE = 2.0, 20, 0.05
_EXCERPT_WORDS = 4
_SLOPE = 4.0


@dataclass(frozen=True)
class LanguageModel:
    """Two-stage language classifier.

    `family_weights` has one row per family; `pair_weights[f]` has one per language pair in `f`.
    """

    families: list[tuple[str, ...]]
    family_weights: np.ndarray
    pair_weights: list[np.ndarray]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        language: str = "lang",
        *,
        sample_rows: int = 8_000,
        families: Mapping[str, tuple[str, ...]] = FAMILIES,
        seed: int = 0,
    ) -> LanguageModel:
        """Train on at most `sample_rows` distinct texts, with an equal quota per language.

        Allow a few hundred rows per language. Rows with a null language or no letters are
        ignored. If no rows remain, the model classifies every text as undetermined.
        """
        labelled_df = docs.select(
            column(language).cast("string").alias("label"),
            text_or_empty(text).alias("text"),
        ).filter(F.col("label").isNotNull() & F.col("text").rlike(_LETTER.pattern))
        counts = dict(count_distinct_per_label(labelled_df).take(sample_rows + 1))
        if len(counts) > sample_rows:
            raise ValueError(
                f"{language} holds more languages than sample_rows can cover"
            )
        groups = _group_by_family(sorted(counts), families)
        svm_specs = [(group, tuple(counts)) for group in groups]
        svm_specs += [
            ((pos,), (pos, neg)) for x in groups for pos, neg in combinations(x, 2)
        ]
        weights = np.zeros((len(svm_specs), _NUM_FEATURES), np.float32)
        if len(counts) > 1:
            quotas = dict.fromkeys(counts, sample_rows // len(counts))
            weights_df = _fit_svms(
                sample_per_label(labelled_df, counts, quotas, seed), svm_specs
            )
            for svm_id, weight_bytes in weights_df.collect():
                weights[svm_id] = np.frombuffer(weight_bytes, np.float32)
        sizes = [len(groups), *(math.comb(len(group), 2) for group in groups)]
        family_weights, *pair_weights = np.split(weights, np.cumsum(sizes)[:-1])
        return cls(groups, family_weights, pair_weights)

    def predict(
        self, docs: DataFrame, text: str = "text", into: str = "language"
    ) -> DataFrame:
        """Add or replace the column `into` with a (code, score) prediction for each full text.

        The score ranges from 0 to 1 and increases with the predicted language's minimum margin.
        Ties resolve to the first code with score 0. Null text or text without letters returns
        `und` with score 0. Duplicate rows get the same prediction, other columns are preserved,
        and empty input produces an empty result.
        """
        schema = "struct<code: string, score: double>"
        return docs.withColumn(
            into, apply_row_udf(self.classify, schema, text_or_empty(text))
        )

    def classify(self, text: str) -> tuple[str, float]:
        if not self.families or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        features = _extract_features(text)
        margins = self.family_weights @ features
        family = margins.argmax()
        family_margin = (
            margins[family] - np.delete(margins, family).max(initial=-np.inf)
        ) / 2
        languages = self.families[family]
        pair_margins = np.full((len(languages), len(languages)), np.inf)
        pairs = combinations(range(len(languages)), 2)
        for (i, j), margin in zip(pairs, self.pair_weights[family] @ features):
            pair_margins[i, j], pair_margins[j, i] = margin, -margin
        best_idx = np.lexsort(
            (-pair_margins.min(axis=1), -(pair_margins > 0).sum(axis=1))
        )[0]
        min_margin = max(0.0, min(family_margin, pair_margins[best_idx].min()))
        return languages[best_idx], math.tanh(_SLOPE * min_margin)


def _group_by_family(
    languages: list[str], families: Mapping[str, tuple[str, ...]]
) -> list[tuple[str, ...]]:
    family_by_code = {code: codes for codes in families.values() for code in codes}
    groups = defaultdict(list)
    for language in languages:
        groups[
            family_by_code.get(regex.split("[-_]", language.lower())[0], language)
        ].append(language)
    return [tuple(group) for group in groups.values()]


def _extract_features(text: str) -> np.ndarray:
    """Return a unit vector of square-root relative frequencies of hashed byte 1- to 4-grams."""
    data = np.frombuffer(f" {text.lower()}    ".encode(), np.uint8)
    counts = np.zeros(_NUM_FEATURES, np.float32)
    ngrams = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
    for offset in range(0, len(ngrams), _BATCH_BYTES):
        chunk = ngrams[offset : offset + _BATCH_BYTES].copy()
        hashes = (
            np.concatenate([chunk & 0xFF, chunk & 0xFFFF, chunk & 0xFFFFFF, chunk])
            * 0x9E3779B1
        )
        counts += np.bincount(hashes >> (32 - _FEATURE_BITS), minlength=_NUM_FEATURES)
    return np.sqrt(counts / (4 * len(ngrams)))


def _fit_svms(
    sample_df: DataFrame, svm_specs: list[tuple[tuple[str, ...], tuple[str, ...]]]
) -> DataFrame:
    """Fit one binary SVM per (positive languages, all training languages) spec."""

    def fit_batch(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
        for start, end in pairwise(bounds):
            rows = batch[start:end].sort_by(
                [("lot", "ascending"), ("positive", "ascending")]
            )
            yield {
                "machine": rows["machine"][:1],
                "weights": [_fit_svm(rows).tobytes()],
            }

    label_mapping = pa.Table.from_pylist(
        [
            {
                "machine": svm_id,
                "label": language,
                "positive": language in positive_languages,
            }
            for svm_id, (positive_languages, training_languages) in enumerate(svm_specs)
            for language in training_languages
        ]
    )
    examples_df = sample_df.join(
        sample_df.sparkSession.createDataFrame(label_mapping), "label"
    )
    return map_groups(
        examples_df, ["machine"], fit_batch, "machine long, weights binary"
    )


def _build_training_examples(
    rows: pa.RecordBatch,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return sparse (indices, values) features per example, with values negated for negative rows.

    Each full text is augmented with an excerpt of a few words so the model also handles short
    texts. Examples share two large buffers because, unlike many small allocations, these are
    returned to the OS when freed.
    """
    rng, indices, values, bounds = (
        np.random.default_rng(0),
        bytearray(),
        bytearray(),
        [0],
    )
    for text, is_positive in zip(rows["text"], rows["positive"].to_pylist()):
        words = text.as_py().split()
        start = rng.integers(len(words))
        excerpt = " ".join(words[start : start + 1 + rng.integers(_EXCERPT_WORDS)])
        for features in map(_extract_features, (text.as_py(), excerpt)):
            nonzero = np.flatnonzero(features).astype(np.uint16)
            indices += nonzero.tobytes()
            values += (
                features[nonzero] if is_positive else -features[nonzero]
            ).tobytes()
            bounds.append(bounds[-1] + len(nonzero))
    indices, values = np.frombuffer(indices, np.uint16), np.frombuffer(
        values, np.float32
    )
    return [(indices[start:end], values[start:end]) for start, end in pairwise(bounds)]


def _fit_svm(rows: pa.RecordBatch) -> np.ndarray:
    """Minimise the squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    rng = np.random.default_rng(0)
    examples = _build_training_examples(rows)
    weights = np.zeros(_NUM_FEATURES, np.float32)
    duals = [0.0] * len(examples)
    ridge = 0.5 / _PENALTY
    for _ in range(_MOST_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(examples)).tolist():
            indices, values = examples[i]
            gradient = float(weights.take(indices) @ values) - 1 + ridge * duals[i]
            if step := max(-duals[i], -gradient / (1 + ridge)):
                duals[i] += step
                weights[indices] += step * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights
