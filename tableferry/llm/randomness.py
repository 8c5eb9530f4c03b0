"""Statistical randomness tests for tokens, implemented with built-in Spark expressions."""

import math
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableferry.llm.columns import let

# Alphabets used to encode keys, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "HEX": digits + "ABCDEF",
    "base32": ascii_lowercase + "234567",
    "BASE32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "BASE36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
}
_CHAR_CLASSES = (digits, ascii_uppercase, ascii_lowercase)
_CHAR_CLASS_RUN_PATTERN = "[0-9]+|[A-Z]+|[a-z]+|[+/]+"
_MIN_P_VALUE = 1e-100


def run_randomness_tests(token: Column) -> Column:
    """Return (encoding, length, p), where a small p-value is evidence that the token is not random.

    `p` is the minimum p-value of three tests with the Šidák correction. Unlike a product of
    p-values, this stays valid when the same repetition triggers two tests. The token must have at
    least two characters, all from the standard or URL-safe base64 alphabet.
    """

    def combine_tests(normalized_token: Column, encoding: Column) -> Column:
        alphabet = encoding["alphabet"]
        length = F.length(normalized_token)
        size = F.length(alphabet)
        symbols = F.transform(
            F.split(normalized_token, ""),
            lambda symbol: F.position(symbol, alphabet) - 1,
        )
        min_p_value = F.least(
            let(
                symbols,
                lambda x: F.least(
                    uniformity_p_value(x, size), serial_correlation_p_value(x, size)
                ),
            ),
            runs_p_value(normalized_token, encoding["alike"], encoding["alike_thrice"]),
        )
        p_value = -F.expm1(3 * F.log1p(-min_p_value))
        return F.struct(
            encoding["name"].alias("encoding"),
            length.alias("length"),
            p_value.alias("p"),
        )

    return let(
        F.translate(token, "-_", "+/"),
        lambda normalized: let(
            _infer_encoding(normalized),
            lambda encoding: combine_tests(normalized, encoding),
        ),
    )


def uniformity_p_value(symbols: Column, size: Column) -> Column:
    """Run Pearson's chi-squared test for uniform symbols, using the Wilson-Hilferty approximation."""
    length = F.size(symbols)
    variance = 2 / (9 * (size - 1))
    sum_squared_counts = F.aggregate(
        F.array_distinct(symbols),
        F.lit(0.0),
        lambda acc, symbol: acc
        + F.pow(length - F.size(F.array_remove(symbols, symbol)), 2),
    )
    chi_squared = size * sum_squared_counts / length - length
    return _normal_tail(
        (F.cbrt(chi_squared / (size - 1)) - 1 + variance) / F.sqrt(variance)
    )


def runs_p_value(token: Column, pair_prob: Column, triple_prob: Column) -> Column:
    """Test for too few runs of digits, uppercase, lowercase and punctuation, as is typical of words.

    `pair_prob` and `triple_prob` are the probabilities that two and three random symbols share a
    character class.
    """
    num_pairs = F.length(token) - 1
    variance = num_pairs * pair_prob * (1 - pair_prob) + 2 * (num_pairs - 1) * (
        triple_prob - pair_prob * pair_prob
    )
    num_transitions = F.regexp_count(token, F.lit(_CHAR_CLASS_RUN_PATTERN)) - 1
    return _normal_tail(
        (num_pairs * (1 - pair_prob) - num_transitions) / F.sqrt(variance)
    )


def serial_correlation_p_value(symbols: Column, size: Column) -> Column:
    """Run a two-sided test for lag-1 autocorrelation of the symbols."""
    num_pairs = F.size(symbols) - 1
    mean = (size - 1) / 2
    variance = (size * size - 1) / 12
    cross_product_sum = F.aggregate(
        F.sequence(F.lit(1), num_pairs),
        F.lit(0.0),
        lambda acc, i: acc + (symbols[i] - mean) * (symbols[i - 1] - mean),
    )
    return 2 * _normal_tail(F.abs(cross_product_sum) / variance / F.sqrt(num_pairs))


def _infer_encoding(token: Column) -> Column:
    """Return the smallest matching encoding. A letters-only token may be a word, so it gets base62."""
    candidates = []
    for name, alphabet in ENCODINGS.items():
        class_counts = Counter(
            tuple(symbol in char_class for char_class in _CHAR_CLASSES)
            for symbol in alphabet
        )
        class_probs = [count / len(alphabet) for count in class_counts.values()]
        is_match = token.rlike(rf"\A[{re.escape(alphabet)}]+\z")
        encoding = F.struct(
            F.lit(name).alias("name"),
            F.lit(alphabet).alias("alphabet"),
            F.lit(sum(prob**2 for prob in class_probs)).alias("alike"),
            F.lit(sum(prob**3 for prob in class_probs)).alias("alike_thrice"),
        )
        is_single_case = len(alphabet) < len(ENCODINGS["base62"])
        candidates.append(
            F.when(
                is_match & token.rlike("[0-9]") if is_single_case else is_match,
                encoding,
            )
        )
    return F.coalesce(*candidates)


def _normal_tail(z: Column) -> Column:
    """Approximate P(Z > z) to within 0.3% relative error (Börjesson and Sundberg, 1979)."""

    def approximate_tail(x: Column) -> Column:
        density = F.exp(-x * x / 2) / math.sqrt(2 * math.pi)
        tail_prob = F.least(
            density / (0.661 * F.abs(x) + 0.339 * F.sqrt(x * x + 5.51)), F.lit(0.5)
        )
        return F.greatest(
            F.when(x < 0, 1 - tail_prob).otherwise(tail_prob), F.lit(_MIN_P_VALUE)
        )

    return let(z, approximate_tail)
