"""Detect credentials in text by matching known patterns and testing long tokens for randomness.

Keys are encoded random data, while words, paths and identifiers are not. Every long token is run through the tests in
``randomness``. Significantly non-random tokens are discarded and the rest are reported. Significance is determined
over the whole corpus by the Benjamini-Hochberg procedure, stratified by encoding and length band because the tests
have far more power on long tokens than on short ones.
"""

import math
import re
from collections import defaultdict
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm import randomness
from skytally.llm.words import make_text_udf
from skytally.workspace import materialize


class SecretPattern(NamedTuple):
    """A regex whose capture ``group`` is a secret if it has at least ``min_length`` characters."""

    kind: str
    pattern: re.Pattern
    group: int
    min_length: int


_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = (
    SecretPattern(
        "assign", re.compile(_ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6
    ),
    SecretPattern("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    SecretPattern("hex", re.compile("[0-9a-f]{24,}"), 0, 24),
)
KNOWN_KINDS = [rule.kind for rule in SECRET_PATTERNS]

_LONG_TOKEN_PATTERN = re.compile("[A-Za-z0-9+/_-]{20,}")
# Tokens that encode fewer bits are too short to be keys or to be tested reliably.
_MIN_BITS = 80
# P-values are rounded up to a logarithmic grid, so the corpus aggregates to a fixed-size histogram.
_STEPS_PER_DECADE, _DECADES = 20, 20
_TOKEN_BATCH_SIZE = 20_000
_SPAN_ARROW_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "kind": pa.string(),
        "band": pa.int32(),
        "p_value": pa.float64(),
    }
)
_SPANS_DDL = "array<struct<start: bigint, end: bigint, kind: string, band: int, p_value: double>>"


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.01, whole_matches: bool = False
) -> DataFrame:
    """Return doc_id and secret ``spans`` (kind, start, end) for each row of ``docs`` (doc_id, text).

    Offsets are zero-based code point indices with exclusive ends. ``kind`` is the matching pattern's kind, or the
    encoding of a token that passed the randomness tests and is not fully covered by known patterns. Spans are sorted by
    start, with known patterns first on ties. ``false_discovery_rate`` bounds the expected fraction of truly random
    tokens among those discarded. An assignment's span covers its value, or with ``whole_matches`` extends from its
    keyword to the end of its value.

    Null and empty texts have no spans, and long texts are not truncated. Rows with null or duplicate ids and duplicate
    rows are all preserved. Other columns are ignored, and empty input yields no rows.
    """
    if not 0 < false_discovery_rate < 1:
        raise ValueError("false_discovery_rate must lie between 0 and 1.")
    scan_udf = make_text_udf(
        partial(_scan_candidate_spans, whole_matches=whole_matches), _SPANS_DDL
    )
    scanned = materialize(docs.select("doc_id", scan_udf("text").alias("spans")))
    tested_spans = scanned.select(F.inline("spans")).filter(
        F.col("p_value").isNotNull()
    )
    cutoffs = compute_fdr_cutoffs(tested_spans, false_discovery_rate).collect()
    cutoff_map = F.map_from_arrays(
        F.lit([f"{row.kind} {row.band}" for row in cutoffs]).cast("array<string>"),
        F.lit([row.cutoff for row in cutoffs]).cast("array<double>"),
    )

    def is_secret(span: Column) -> Column:
        cutoff = F.try_element_at(
            cutoff_map, F.concat_ws(" ", span["kind"], span["band"])
        )
        return F.coalesce(span["p_value"] > cutoff, F.lit(True))

    def select_output_fields(span: Column) -> Column:
        return F.struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        )

    return scanned.select(
        "doc_id",
        F.transform(F.filter("spans", is_secret), select_output_fields).alias("spans"),
    )


def compute_fdr_cutoffs(
    tested_spans: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Return the largest ``p_value`` rejected by the Benjamini-Hochberg procedure for each (kind, band), if any."""
    stratum = Window.partitionBy("kind", "band")
    cumulative_fraction = F.sum("count").over(stratum.orderBy("p_value")) / F.sum(
        "count"
    ).over(stratum)
    histogram = (
        tested_spans.groupBy("kind", "band", "p_value")
        .count()
        .withColumn("bound", false_discovery_rate * cumulative_fraction)
    )
    rejected = histogram.filter(F.col("p_value") <= F.col("bound"))
    return rejected.groupBy("kind", "band").agg(F.max("p_value").alias("cutoff"))


def redact_spans(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """Replace each span in the text with ``mask``. Overlapping spans are merged into a single mask."""

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = F.substring(text, acc["end"] + 1, span["start"] - acc["end"])
        redacted = F.when(
            span["start"] >= acc["end"],
            F.concat(acc["text"], preceding_text, F.lit(mask)),
        )
        return make_accumulator(
            redacted.otherwise(acc["text"]), F.greatest(acc["end"], span["end"])
        )

    def make_accumulator(redacted: Column, end: Column) -> Column:
        return F.struct(redacted.alias("text"), end.cast("int").alias("end"))

    def append_remaining_text(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr(text, acc["end"] + 1))

    return F.aggregate(
        spans, make_accumulator(F.lit(""), F.lit(0)), redact_span, append_remaining_text
    )


def _scan_candidate_spans(texts: pa.Array, whole_matches: bool) -> pa.Array:
    """Return spans for known pattern matches (without a p-value) and all other long tokens (with a p-value)."""
    spans_per_text = []
    candidates_by_encoding = defaultdict(list)
    for text in texts.to_pylist():
        spans = [
            {
                "start": match.start(0 if whole_matches else rule.group),
                "end": match.end(),
                "kind": rule.kind,
            }
            for rule in SECRET_PATTERNS
            for match in rule.pattern.finditer(text)
            if len(match[rule.group]) >= rule.min_length
        ]
        covered = np.zeros(len(text), bool)
        for span in spans:
            covered[span["start"] : span["end"]] = True
        for match in _LONG_TOKEN_PATTERN.finditer(text):
            token, (start, end), encoding = (
                match[0],
                match.span(),
                randomness.infer_encoding(match[0]),
            )
            bits = len(token) * math.log2(len(encoding.alphabet)) if encoding else 0
            if bits >= _MIN_BITS and not covered[start:end].all():
                spans.append(
                    {
                        "start": start,
                        "end": end,
                        "kind": encoding.name,
                        "band": _length_band(token),
                    }
                )
                candidates_by_encoding[encoding].append((token, spans[-1]))
        spans_per_text.append(sorted(spans, key=lambda span: span["start"]))

    for encoding, candidates in candidates_by_encoding.items():
        for batch_start in range(0, len(candidates), _TOKEN_BATCH_SIZE):
            tokens, spans = zip(
                *candidates[batch_start : batch_start + _TOKEN_BATCH_SIZE]
            )
            p_values = randomness.combine_p_values(
                randomness.run_randomness_tests(tokens, encoding.alphabet)
            )
            for span, p_value in zip(spans, _quantize_p_values(p_values)):
                span["p_value"] = p_value
    return pa.array(spans_per_text, pa.list_(_SPAN_ARROW_TYPE))


def _length_band(token: str) -> int:
    """Return the token's log-scale length band, with two bands per doubling of length."""
    return int(2 * math.log2(len(token)))


def _quantize_p_values(p_values: np.ndarray) -> np.ndarray:
    steps = np.ceil(_STEPS_PER_DECADE * np.log10(np.maximum(p_values, 10.0**-_DECADES)))
    return 10 ** (steps / _STEPS_PER_DECADE)
