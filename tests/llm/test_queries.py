"""Tests for the predefined corpus queries against the sample dataset."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from skytally.llm import queries
from tests.llm.corpus import make_documents_df
from tests.llm.test_jaccard_join import brute_force_similarity_groups, drop_link_counts
from tests.llm.test_quality import compute_reference_metrics
from tests.llm.test_secret_scan import find_reference_spans
from tests.llm.test_token_files import get_tokenizer_path


@pytest.fixture
def column(data_dir):
    """Return a function that reads a sample table column into a dict keyed and sorted by ID."""

    def read_column(table_name, column_name):
        table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        return dict(sorted(zip(table[0].to_pylist(), table[column_name].to_pylist())))

    return read_column


@pytest.fixture
def result(spark, data_dir):
    def run_query(query, expected_types):
        result_df = query(spark, data_dir)
        assert [dtype for _, dtype in result_df.dtypes] == expected_types.split()
        return sorted(result_df.collect(), key=lambda row: row[0])

    return run_query


def test_secret_spans(result, column):
    rows = result(queries.secret_spans, "bigint bigint bigint bigint string string")
    for row, text in zip(rows, column("documents", "text").values(), strict=True):
        spans = find_reference_spans(text, whole_matches=True)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    # These credentials are fake test data.
    text = f"😀 Token = '{'0a' * 12}' secret=short"
    make_documents_df(spark, [(1, text)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected_spans = "assign:2:35,hex:11:35"
    (row,) = queries.secret_spans(spark, str(tmp_path)).collect()
    assert row == (
        1,
        1,
        0,
        1,
        hashlib.sha256(expected_spans.encode()).hexdigest(),
        expected_spans,
    )


def test_shuffled_shards(result, column):
    rows = result(queries.shuffled_shards, "bigint bigint bigint string int bigint int")
    texts = {
        doc_id: text.encode() for doc_id, text in column("documents", "text").items()
    }
    assert [row[:4] for row in rows] == [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[4:6] for row in rows) == [
        divmod(i, len(rows) // 40) for i in range(len(rows))
    ]


def test_token_checksums(result, column):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    start = 0
    rows = result(queries.token_checksums, "bigint bigint bigint bigint")
    for row, (doc_id, text) in zip(
        rows, column("documents", "text").items(), strict=True
    ):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        assert row == (doc_id, start, len(token_ids), zlib.crc32(token_ids))
        start += len(token_ids)


def test_benchmark_leaks(result, column):
    rows = result(queries.benchmark_leaks, "bigint boolean bigint bigint bigint")
    items = column("benchmark", "text")
    verbatim_ids = {
        doc_id
        for doc_id, text in column("documents", "text").items()
        if any(item in text for item in items.values())
    }
    flagged_ids = {row.doc_id for row in rows if row.contaminated}
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(verbatim_ids)
    )


def test_near_copy_groups(result, column):
    rows = result(queries.near_copy_groups, "bigint bigint bigint")
    assert Counter(map(tuple, rows)) == drop_link_counts(
        brute_force_similarity_groups(list(column("documents", "text").items()), 3, 90)
    )


def test_training_mixture(result):
    rows = result(queries.training_mixture, "bigint string string string int bigint")
    total_tokens = sum(row.n_tokens for row in rows)
    for domain, weight in queries.DOMAIN_WEIGHTS.items():
        assert sum(
            row.n_tokens for row in rows if row.domain == domain
        ) / total_tokens == pytest.approx(weight, abs=0.03)


def test_archived_pages(result, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
    expected = sorted(connection.sql(queries.ARCHIVED_PAGES_SQL).fetchall())
    assert (
        result(queries.archived_pages, "bigint bigint string string bigint") == expected
    )


def test_page_articles(result, column):
    rows = result(queries.page_articles, "bigint string string bigint")
    for row, markup in zip(rows, column("pages", "html").values(), strict=True):
        paragraphs = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", paragraph)).split())
            for paragraph in paragraphs
        )
        assert row.text == "\n\n".join(filter(None, texts)) and row.n_chars == len(
            row.text
        )


def test_quality_verdicts(result, column):
    rows = result(queries.quality_verdicts, "bigint " * 6 + "boolean boolean double")
    assert [row[:7] for row in rows] == [
        compute_reference_metrics(*doc) for doc in column("documents", "text").items()
    ]
    labels = column("labels", "quality")
    assert (
        np.mean(
            [
                row.kept == labels[row.doc_id]
                for row in rows
                if row.doc_id in labels and not row.base_failed
            ]
        )
        > 0.99
    )


def test_toxicity_scores(result, column):
    rows = result(queries.toxicity_scores, "bigint boolean double int")
    labels = column("labels", "toxic")
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in labels
            ]
        )
        > 0.93
    )
