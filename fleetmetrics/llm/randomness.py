"""Statistical tests for whether a string was drawn at random from an encoding's alphabet."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

# Strings with a p-value below this are treated as non-random, regardless of length.
_MIN_P_VALUE = 1e-6

# An approximate bigram model of words and names: character class transition weights, the
# probability of a vowel after a consonant or a vowel, and letter frequencies.
_CHAR_CLASSES = (ascii_lowercase, ascii_uppercase, digits, "+/-_")
_CLASS_TRANSITION_WEIGHTS = (
    (82, 8, 3, 7),
    (50, 42, 4, 4),
    (10, 10, 70, 10),
    (55, 25, 10, 10),
)
_NEXT_VOWEL_PROBS = (0.6, 0.2)
_VOWEL_WEIGHTS = dict(zip("aeiouy", (85, 120, 75, 70, 35, 12), strict=True))
_CONSONANT_WEIGHTS = dict(
    zip(
        "bcdfghjklmnpqrstvwxz",
        (15, 33, 42, 17, 20, 28, 4, 10, 45, 28, 72, 23, 3, 65, 68, 72, 13, 10, 4, 6),
        strict=True,
    )
)


class Encoding(NamedTuple):
    """An alphabet used to encode keys, split into character classes."""

    name: str
    kinds: tuple[str, ...]
    decay: float
    """Words and names of n such characters have a mean p-value below ``2 ** (-decay * n)``."""

    @property
    def alphabet(self) -> str:
        return "".join(self.kinds)


# Ordered by alphabet size, smallest first.
ENCODINGS = (
    Encoding("base16", (digits, "abcdef"), 0.4),
    Encoding("base16", (digits, "ABCDEF"), 0.4),
    Encoding("base26", (ascii_lowercase,), 0.1),
    Encoding("base26", (ascii_uppercase,), 0.1),
    Encoding("base32", (ascii_uppercase, "234567"), 0.3),
    Encoding("base36", (digits, ascii_lowercase), 0.3),
    Encoding("base36", (digits, ascii_uppercase), 0.3),
    Encoding("base62", (digits, ascii_uppercase, ascii_lowercase), 0.35),
    Encoding("base64", (digits + "+/", ascii_uppercase, ascii_lowercase), 0.35),
    Encoding("base64url", (digits + "-_", ascii_uppercase, ascii_lowercase), 0.35),
)


def infer_encoding(token: str) -> Encoding | None:
    """Return the encoding with the smallest alphabet that covers ``token``, or None."""
    chars = set(token)
    return next(
        (encoding for encoding in ENCODINGS if chars.issubset(encoding.alphabet)), None
    )


def _chi_squared_tail(statistic: float, dof: int) -> float:
    """Compute the exact upper-tail probability using the incomplete gamma function recurrence."""
    half = statistic / 2
    if half <= 0 or not dof:
        return 1.0
    tail = math.erfc(math.sqrt(half)) if dof % 2 else 0.0
    for twice_shape in range(dof % 2, dof - 1, 2):
        shape = twice_shape / 2
        tail += math.exp(shape * math.log(half) - half - math.lgamma(shape + 1))
    return min(tail, 1.0)


def _two_sided_p_value(z_score: float) -> float:
    return math.erfc(abs(z_score) / math.sqrt(2))


def uniformity_test(token: str, cells: Sequence[str]) -> float:
    """Run Pearson's chi-squared test that each alphabet cell is used in proportion to its size."""
    counts = Counter(token)
    expected_per_char = len(token) / sum(map(len, cells))
    frequencies = (
        (sum(counts[char] for char in cell), expected_per_char * len(cell))
        for cell in cells
    )
    statistic = sum(
        (observed - expected) ** 2 / expected for observed, expected in frequencies
    )
    return _chi_squared_tail(statistic, len(cells) - 1)


def runs_test(values: Sequence[float]) -> float:
    """Test whether consecutive zero-centred values change sign half of the time."""
    n_pairs = len(values) - 1
    sign_changes = sum((prev < 0) != (curr < 0) for prev, curr in pairwise(values))
    return _two_sided_p_value((2 * sign_changes - n_pairs) / math.sqrt(n_pairs))


def serial_correlation_test(values: Sequence[float]) -> float:
    """Test whether standardised values have zero lag-1 autocorrelation."""
    product_sum = sum(prev * curr for prev, curr in pairwise(values))
    return _two_sided_p_value(product_sum / math.sqrt(len(values) - 1))


def combined_p_value(token: str, encoding: Encoding) -> float:
    """Combine the p-values of all tests using Fisher's method.

    The result is approximately uniform if ``token`` is random.
    """
    alphabet = encoding.alphabet
    mean = (len(alphabet) - 1) / 2
    stddev = math.sqrt((len(alphabet) ** 2 - 1) / 12)
    standardised = {
        char: (index - mean) / stddev for index, char in enumerate(alphabet)
    }
    values = [standardised[char] for char in token]
    p_values = [runs_test(values), serial_correlation_test(values)]
    p_values.append(uniformity_test(token, alphabet))
    if len(encoding.kinds) > 1:
        p_values.append(uniformity_test(token, encoding.kinds))
    product = math.prod(p_values)
    return (
        _chi_squared_tail(-2 * math.log(product), 2 * len(p_values)) if product else 0.0
    )


def _text_transition_weight(prev: str, char: str) -> float:
    """Return the relative likelihood that ``char`` follows ``prev`` in a word or name."""
    prev_class, char_class = (
        next(i for i, chars in enumerate(_CHAR_CLASSES) if c in chars)
        for c in (prev, char)
    )
    if not char.isalpha():
        return _CLASS_TRANSITION_WEIGHTS[prev_class][char_class] / len(
            _CHAR_CLASSES[char_class]
        )
    vowel_prob = _NEXT_VOWEL_PROBS[prev.lower() in _VOWEL_WEIGHTS]
    prob, weights = (
        (vowel_prob, _VOWEL_WEIGHTS)
        if char.lower() in _VOWEL_WEIGHTS
        else (1 - vowel_prob, _CONSONANT_WEIGHTS)
    )
    return (
        _CLASS_TRANSITION_WEIGHTS[prev_class][char_class]
        * prob
        * weights[char.lower()]
        / sum(weights.values())
    )


def _build_transition_log_odds(alphabet: str) -> dict[str, dict[str, float]]:
    """Compute the log2 odds of each character transition in random versus ordinary text."""
    log_odds = {}
    for prev in alphabet:
        weights = {char: _text_transition_weight(prev, char) for char in alphabet}
        mean = sum(weights.values()) / len(alphabet)
        log_odds[prev] = {
            char: math.log2(mean / weight) for char, weight in weights.items()
        }
    return log_odds


_TRANSITION_LOG_ODDS = {
    encoding.alphabet: _build_transition_log_odds(encoding.alphabet)
    for encoding in ENCODINGS
}


def log2_e_value(token: str, encoding: Encoding) -> float:
    """Return the log2 of the mean of two e-values against ``token`` being ordinary text.

    Ordinary text often passes the randomness tests when short, and its pass rate decays
    exponentially with length. The first e-value divides the p-value by its mean for ordinary text
    of that length. Its expectation is at most 1, but it gives only a few bits of evidence for a
    short key. The second is the bigram likelihood ratio of random to ordinary text, discounted by
    the same p-value.
    """
    p_value = combined_p_value(token, encoding)
    if p_value < _MIN_P_VALUE:
        return -math.inf
    log_odds = _TRANSITION_LOG_ODDS[encoding.alphabet]
    log_likelihood_ratio = sum(log_odds[prev][char] for prev, char in pairwise(token))
    low, high = sorted((encoding.decay * len(token), log_likelihood_ratio))
    return math.log2(p_value) + high + math.log2((1 + 2 ** (low - high)) / 2)
