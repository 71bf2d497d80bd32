"""Tests for secret scanning. All credentials in this module are fake test data."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.llm import randomness, secret_scan
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, prose

BASE62 = next(
    encoding.alphabet for encoding in randomness.ENCODINGS if encoding.name == "base62"
)


def find_reference_spans(text, whole_matches=False):
    """Find spans of the known secret formats using simple reference regexes."""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_secret_spans(spark, texts):
    rows = secret_scan.find_secrets(
        make_documents_df(spark, enumerate(texts))
    ).collect()
    return [[tuple(span) for span in row.spans] for row in sorted(rows)]


def test_known_format_edge_cases(spark):
    cases = {
        '😀 PassWord\' = "abcdef"': [("assign", 15, 21)],
        "token=abcde token:token=abcdef": [("assign", 18, 30)],
        "to\u212aen=abcdef secret\t=abcdef": [],
        "AKIA" + "A" * 15 + " xAKIA" + "7" * 16: [("access", 21, 41)],
        "apikey:" + "0a" * 12 + " " + "f" * 23: [("assign", 7, 31), ("hex", 7, 31)],
    }
    assert scan_secret_spans(spark, cases) == list(cases.values())


def test_known_formats_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "=",
        ":",
        " ",
        "'",
        "AKIA",
        "0123456789ab",
        "ABCDEFGH",
        "é",
        "x.y",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    actual = [
        [span for span in spans if span[0] in secret_scan.KNOWN_KINDS]
        for spans in scan_secret_spans(spark, texts)
    ]
    assert (
        actual == [find_reference_spans(text) for text in texts]
        and sum(map(len, actual)) > 200
    )


def test_detects_random_keys_and_ignores_long_words(spark):
    rng = random.Random(1)
    keys = [
        "".join(rng.choices(encoding.alphabet, k=40))
        for encoding in randomness.ENCODINGS[2:] * 30
    ]
    non_secrets = [
        *("".join(prose(rng, 6).split())[:-1] for _ in range(200)),
        "AbstractSingletonProxyFactoryBean",
        "/usr/share/doc/some-package/examples",
        "a-rather-long-article-slug-from-2024",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
        "A1" * 20,
        "-" * 40,
    ]
    actual = scan_secret_spans(
        spark, [f"see {token} here" for token in keys + non_secrets]
    )
    assert sum(
        [span[1:] for span in spans] == [(4, 44)] for spans in actual[: len(keys)]
    ) >= 0.97 * len(keys)
    assert not any(actual[len(keys) :])


@pytest.mark.parametrize(
    "encoding", randomness.ENCODINGS, ids=lambda encoding: encoding.name
)
def test_p_values_are_calibrated_on_random_tokens(encoding):
    rng = random.Random(2)
    tokens = [
        "".join(rng.choices(encoding.alphabet, k=rng.randint(24, 90)))
        for _ in range(4000)
    ]
    assert (
        np.mean(
            randomness.combine_p_values(
                randomness.run_randomness_tests(tokens, encoding.alphabet)
            )
            < 0.01
        )
        < 0.02
    )
    assert randomness.infer_encoding(encoding.alphabet) == encoding


@pytest.mark.parametrize(
    "test, token",
    [
        ("symbols", "aB3x" * 12),
        ("classes", "thequickbrownfoxjumpsoverlazy"),
        ("runs", BASE62),
        ("serial", BASE62),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(test, token):
    assert randomness.run_randomness_tests([token], BASE62)[test][0] < 1e-4


def test_fdr_cutoffs_use_step_up_procedure_per_band(spark):
    p_values_by_band = {
        1: [0.01, 0.03, 0.035, 0.9],
        2: [0.03, 0.9],
        3: [0.02, 0.02, 0.5],
    }
    rows = [
        ("base62", band, p_value)
        for band, p_values in p_values_by_band.items()
        for p_value in p_values
    ]
    cutoffs_df = secret_scan.compute_fdr_cutoffs(
        spark.createDataFrame(rows, ["kind", "band", "p_value"]), 0.05
    )
    assert {row.band: row.cutoff for row in cutoffs_df.collect()} == {1: 0.035, 3: 0.02}


def test_redaction_merges_overlapping_spans(spark):
    docs = make_documents_df(
        spark,
        [(1, f"😀 token={'0a' * 12}xyz and {'b' * 24}."), (2, "clean"), (3, None)],
    )
    redacted_text = secret_scan.redact_spans(F.col("text"), F.col("spans"))
    rows = (
        docs.join(secret_scan.find_secrets(docs), "doc_id")
        .select("doc_id", redacted_text)
        .collect()
    )
    assert dict(rows) == {1: "😀 token=[SECRET] and [SECRET].", 2: "clean", 3: None}


def test_detects_secret_at_end_of_very_long_text(spark):
    assert scan_secret_spans(spark, ["word " * 1_000_000 + "passwd=abcdef"]) == [
        [("assign", 5_000_007, 5_000_013)]
    ]


def test_handles_edge_case_and_empty_tables(odd_docs, no_docs):
    actual = secret_scan.find_secrets(odd_docs).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        row[0] for row in EDGE_CASE_DOCUMENTS
    )
    assert all(row.spans == [] for row in actual)
    assert secret_scan.find_secrets(no_docs).collect() == []
