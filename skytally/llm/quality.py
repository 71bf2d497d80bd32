"""Score document quality with weak supervision, using heuristic rules as votes rather than hard filters.

Each rule votes junk, votes good or abstains. The label model estimates each rule's accuracy from the whole unlabeled
corpus, and documents are kept based on their posterior probability of being good. A single outlier metric therefore
does not reject a document that the other rules support. Two base checks apply regardless of the votes: a document
needs at least 50 words, and at most half of them may be in repeated trigrams.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.label_model import LabelModel, fit_label_model, vote
from skytally.llm.words import (
    Words,
    distinct,
    segment_sums,
    split_words,
    make_text_udf,
    window_hashes,
)
from skytally.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_plain_words",
    "n_short_words",
    "n_letterless_words",
    "n_shouted_words",
    "n_exclaimed_words",
    "n_lines",
    "n_ended_lines",
)

# Letters, optionally joined by hyphens or apostrophes and surrounded by ordinary prose punctuation.
_PLAIN_WORD_PATTERN = r"""^[\p{Ps}\p{Pi}"'¿¡]?\pL[\pL\pM'’-]*[\p{Pe}\p{Pf}"]?[.,;:!?…]?[\p{Pe}\p{Pf}"']?$"""
_SENTENCE_END_PATTERN = r"""[.!?…。！？]["'\p{Pe}\p{Pf}]?$"""


class QualityRule(NamedTuple):
    """A labeling rule on the ratio of two metrics: votes junk past ``junk``, good at or past ``good``, else abstains.

    It never flags a metric below ``min_count``, since a single occurrence produces a large ratio in a short text.
    """

    name: str
    measure: str
    per: str
    junk: float
    good: float
    min_count: int = 0

    def vote(self, metrics: Column) -> Column:
        ratio = F.try_divide(metrics[self.measure], metrics[self.per])
        if self.junk > self.good:
            return vote(
                (ratio > self.junk) & (metrics[self.measure] >= self.min_count),
                ratio <= self.good,
            )
        return vote(ratio < self.junk, ratio >= self.good)


QUALITY_RULES = (
    QualityRule("symbols", "n_symbols", "n_words", junk=0.1, good=0.02),
    QualityRule("odd words", "n_plain_words", "n_words", junk=0.7, good=0.9),
    QualityRule(
        "words without letters", "n_letterless_words", "n_words", junk=0.2, good=0.05
    ),
    QualityRule("few function words", "n_short_words", "n_words", junk=0.08, good=0.15),
    QualityRule("long words", "word_chars", "n_words", junk=12, good=9),
    QualityRule("capitals", "n_shouted_words", "n_words", junk=0.4, good=0.1),
    QualityRule("exclamations", "n_exclaimed_words", "n_words", junk=0.2, good=0.05),
    QualityRule("unfinished lines", "n_ended_lines", "n_lines", junk=0.3, good=0.7),
    QualityRule(
        "repeated lines", "n_dup_lines", "n_lines", junk=0.3, good=0.1, min_count=2
    ),
    QualityRule("repeated phrases", "n_repeat_words", "n_words", junk=0.3, good=0.15),
    QualityRule("small vocabulary", "n_distinct_words", "n_words", junk=0.1, good=0.3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_quality: float = 0.5,
) -> DataFrame:
    """Return doc_id, the ``QUALITY_METRICS``, base_failed, quality and kept for each row of ``docs`` (doc_id, text).

    ``quality`` is the posterior probability that the document is good. A document is kept if it passes the base checks
    and meets ``min_quality``. Null and empty texts have all-zero metrics, receive no votes and fail the base checks.
    Long texts are not truncated. Rows with null or duplicate ids and duplicate rows are all preserved. Other columns
    are ignored, and empty input yields no rows.
    """
    metrics_df = materialize(docs.select("doc_id", measure("text").alias("measures")))
    metrics = F.col("measures")
    quality = _quality_score(metrics, rules, fit_rules(metrics_df, rules))
    result_cols = {"base_failed": _fails_base_checks(metrics), "quality": quality}
    is_kept = ~F.col("base_failed") & (F.col("quality") >= min_quality)
    return metrics_df.withColumns(result_cols).select(
        "doc_id", "measures.*", *result_cols, is_kept.alias("kept")
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_quality: float = 0.5,
) -> DataFrame:
    """Return the rows that ``assess_quality`` keeps, with all columns. Texts are scanned twice but never shuffled."""
    metrics_df = docs.select(
        F.struct("*").alias("record"), measure("text").alias("measures")
    )
    metrics = F.col("measures")
    quality = _quality_score(metrics, rules, fit_rules(metrics_df, rules))
    return metrics_df.filter(
        ~_fails_base_checks(metrics) & (quality >= min_quality)
    ).select("record.*")


def fit_rules(
    metrics_df: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> LabelModel:
    """Fit a label model on the ``measures`` column to estimate each rule's accuracy.

    Documents are deduplicated by their metrics, so a large group of duplicates cannot form its own class.
    """
    return fit_label_model(
        metrics_df.select("measures").distinct(),
        [rule.vote(F.col("measures")) for rule in rules],
    )


def measure(text: Column | str) -> Column:
    """Compute the ``QUALITY_METRICS`` of a text as a struct. Words are delimited by ASCII whitespace."""
    return make_text_udf(
        _compute_metrics, ", ".join(f"{name} long" for name in QUALITY_METRICS)
    )(text)


def _quality_score(
    metrics: Column, rules: Sequence[QualityRule], model: LabelModel
) -> Column:
    return 1 - model.posterior(F.array(*(rule.vote(metrics) for rule in rules)))


def _fails_base_checks(metrics: Column) -> Column:
    n_words = metrics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _compute_metrics(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    split_lines = pc.split_pattern(texts, "\n")
    encoded = split_lines.flatten().dictionary_encode()
    lines = Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        split_lines.value_lengths().to_numpy(),
    )
    trimmed = pc.ascii_trim_whitespace(lines.vocabulary)
    has_word = np.asarray(pc.not_equal(trimmed, ""))
    vocabulary = words.vocabulary
    word_lengths = np.asarray(pc.utf8_length(vocabulary))
    is_plain = np.asarray(pc.match_substring_regex(vocabulary, _PLAIN_WORD_PATTERN))
    metrics = {
        "n_words": words.counts,
        "word_chars": words.total(word_lengths),
        "n_symbols": words.total(pc.count_substring_regex(vocabulary, "[#*$%&|<>]")),
        "n_dup_lines": lines.total(has_word) - _count_distinct_words(lines, has_word),
        "n_repeat_words": _count_repeated_ngram_words(words, 3),
        "n_distinct_words": _count_distinct_words(words, word_lengths > 0),
        "n_plain_words": words.total(is_plain),
        "n_short_words": words.total(is_plain & (word_lengths <= 3)),
        "n_letterless_words": words.counts
        - words.total(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_shouted_words": words.total(
            np.asarray(pc.utf8_is_upper(vocabulary)) & (word_lengths > 1)
        ),
        "n_exclaimed_words": words.total(pc.ends_with(vocabulary, "!")),
        "n_lines": lines.total(has_word),
        "n_ended_lines": lines.total(
            pc.match_substring_regex(trimmed, _SENTENCE_END_PATTERN)
        ),
    }
    return pa.StructArray.from_arrays(
        [metrics[name] for name in QUALITY_METRICS], QUALITY_METRICS
    )


def _count_distinct_words(words: Words, vocab_mask: np.ndarray) -> np.ndarray:
    """Count the distinct vocabulary entries in each text, considering only those selected by ``vocab_mask``."""
    row_word_keys = distinct(
        (words.rows() << 32 | words.codes)[vocab_mask[words.codes]]
    )
    return np.bincount(row_word_keys >> 32, minlength=len(words.counts))


def _count_repeated_ngram_words(words: Words, ngram_size: int) -> np.ndarray:
    """Count the words in each text that belong to an n-gram repeated within that text.

    Each word is hashed with its row index, so an n-gram that spans two texts occurs only once.
    """
    ngram_hashes = window_hashes(
        (words.rows() << 32 | words.codes).astype(np.uint64), ngram_size
    )
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(ngram_size):
        is_repeated[order[duplicate_indices] + offset] = is_repeated[
            order[duplicate_indices + 1] + offset
        ] = True
    return segment_sums(is_repeated, words.counts)
