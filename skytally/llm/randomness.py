"""Statistical tests for whether short strings look like text-encoded random data."""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from skytally.llm.words import segment_starts


class Encoding(NamedTuple):
    name: str
    alphabet: str


# Ordered by increasing alphabet size.
ENCODINGS = (
    Encoding("decimal", string.digits),
    Encoding("base16", string.digits + "abcdef"),
    Encoding("base16", string.digits + "ABCDEF"),
    Encoding("base32", string.ascii_uppercase + "234567"),
    Encoding("base36", string.digits + string.ascii_uppercase),
    Encoding("base36", string.digits + string.ascii_lowercase),
    Encoding("base62", string.digits + string.ascii_uppercase + string.ascii_lowercase),
    Encoding(
        "base64", string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
    ),
    Encoding(
        "base64url",
        string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
    ),
)
_FIRST_MIXED_CASE = 6
# These letters make up about two thirds of European-language prose but only a third of the alphabet.
_COMMON_LETTERS = "etaoinsrh"


def infer_encoding(token: str) -> Encoding | None:
    """Return the encoding with the smallest alphabet that could have produced the token, or None.

    All single-case encodings include digits, so letter-only tokens are matched against mixed-case encodings only.
    """
    candidates = ENCODINGS[_FIRST_MIXED_CASE:] if token.isalpha() else ENCODINGS
    return next(
        (encoding for encoding in candidates if not token.strip(encoding.alphabet)),
        None,
    )


def run_randomness_tests(tokens: Sequence[str], alphabet: str) -> dict[str, np.ndarray]:
    """Return each test's p-values under the null hypothesis that a token's characters are independent and uniform."""
    char_to_value = np.zeros(128, np.int64)
    char_to_value[list(alphabet.encode())] = np.arange(len(alphabet))
    values = char_to_value[np.frombuffer("".join(tokens).encode(), np.uint8)]
    lengths = np.array([len(token) for token in tokens])
    row_ids = np.repeat(np.arange(len(tokens)), lengths)
    # Wrap around at the end of each token so that every character has a successor.
    next_indices = np.arange(len(values)) + 1
    next_indices[np.cumsum(lengths) - 1] = segment_starts(lengths)
    return {
        "symbols": _chi_squared_test(
            values, row_ids, lengths, np.arange(len(alphabet))
        ),
        "classes": _chi_squared_test(
            values, row_ids, lengths, _character_classes(alphabet)
        ),
        "runs": _runs_test(values >= len(alphabet) / 2, next_indices, row_ids, lengths),
        "serial": _serial_correlation_test(
            values, next_indices, row_ids, lengths, len(alphabet)
        ),
    }


def combine_p_values(p_values: dict[str, np.ndarray]) -> np.ndarray:
    """Combine each token's p-values using Simes' method, which allows for positive dependence between tests."""
    sorted_p_values = np.sort(np.stack(list(p_values.values()), axis=1), axis=1)
    return (sorted_p_values * len(p_values) / np.arange(1, len(p_values) + 1)).min(
        axis=1
    )


def _character_classes(alphabet: str) -> np.ndarray:
    """Group the alphabet into a few coarse bins, so even short tokens have counts large enough to detect skew."""
    if alphabet.isdigit():
        return np.arange(len(alphabet)) // 2
    features = [
        (symbol.isupper(), symbol.islower(), symbol.lower() in _COMMON_LETTERS)
        for symbol in alphabet
    ]
    return np.unique(features, axis=0, return_inverse=True)[1].ravel()


def _chi_squared_test(
    values: np.ndarray,
    row_ids: np.ndarray,
    lengths: np.ndarray,
    value_to_bin: np.ndarray,
) -> np.ndarray:
    """Run Pearson's chi-squared test of uniformity over alphabet bins, using the Wilson-Hilferty tail approximation."""
    bin_probs = np.bincount(value_to_bin) / len(value_to_bin)
    observed = np.bincount(
        row_ids * len(bin_probs) + value_to_bin[values],
        minlength=len(lengths) * len(bin_probs),
    )
    expected = np.outer(lengths, bin_probs)
    statistic = ((observed.reshape(expected.shape) - expected) ** 2 / expected).sum(
        axis=1
    )
    dof = len(bin_probs) - 1
    variance = 2 / (9 * dof)
    return (
        _erfc((np.cbrt(statistic / dof) - 1 + variance) / math.sqrt(2 * variance)) / 2
    )


def _runs_test(
    is_upper_half: np.ndarray,
    next_indices: np.ndarray,
    row_ids: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Test whether a token switches between the two halves of the alphabet too rarely or too often."""
    runs = np.bincount(row_ids, is_upper_half != is_upper_half[next_indices])
    return _two_sided_p_value(
        np.maximum(0, np.abs(runs - lengths / 2) - 1) / np.sqrt(lengths / 4)
    )


def _serial_correlation_test(
    values: np.ndarray,
    next_indices: np.ndarray,
    row_ids: np.ndarray,
    lengths: np.ndarray,
    alphabet_size: int,
) -> np.ndarray:
    """Test for correlation between consecutive character values."""
    standardised = (values - (alphabet_size - 1) / 2) / math.sqrt(
        (alphabet_size**2 - 1) / 12
    )
    return _two_sided_p_value(
        np.bincount(row_ids, standardised * standardised[next_indices])
        / np.sqrt(lengths)
    )


def _two_sided_p_value(z: np.ndarray) -> np.ndarray:
    return _erfc(np.abs(z) / math.sqrt(2))


def _erfc(values: np.ndarray) -> np.ndarray:
    return np.fromiter(map(math.erfc, values), float, len(values))
