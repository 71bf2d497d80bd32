import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skytally.llm import decontamination
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    ORDINARY_TEXT,
    make_benchmark_df,
    make_documents_df,
    prose,
    generate_prose_words,
    with_clashing_columns,
)


def reference_substring_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    candidates = [(len(pattern), 0)]
    for end, symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (pattern_symbol != symbol),
                    prev_column[row + 1] + 1,
                    column[row] + 1,
                )
            )
        candidates.append((column[-1], end))
    return min(candidates)


@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert decontamination.min_substring_edit_distance(
        pattern, text
    ) == reference_substring_edit_distance(pattern, text)


@pytest.mark.parametrize(
    "error_percent, block_bytes", [(0, 10**6), (20, 10**6), (35, 300)]
)
def test_finds_all_matches_within_error_threshold(spark, error_percent, block_bytes):
    rng = random.Random(error_percent)
    items = [rng.choices("abc", k=rng.randint(1, 18)) for _ in range(30)]
    texts = [rng.choices("abcd", k=rng.randint(0, 50)) for _ in range(80)]
    benchmark = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    actual = dict(
        decontamination.find_contamination(
            docs, benchmark, error_percent, block_bytes
        ).collect()
    )
    for doc_id, text in enumerate(texts):
        scored = [
            (*reference_substring_edit_distance(item, text), item_id, len(item))
            for item_id, item in enumerate(items)
        ]
        expected = [
            (edits, id_, size, end)
            for edits, end, id_, size in scored
            if 100 * edits <= error_percent * size
        ]
        assert [tuple(match) for match in actual[doc_id]] == sorted(expected)


def test_drops_documents_with_reformatted_or_edited_items_and_keeps_clean_documents(
    spark,
):
    rng = random.Random(1)
    item = generate_prose_words(rng, 20)

    def apply_edits(num_edits):
        return " ".join(
            "changed" if i % 4 == 1 and i < 4 * num_edits else word
            for i, word in enumerate(item)
        )

    passages = [
        ",\n".join(item).upper(),
        apply_edits(4),
        apply_edits(5),
        " ".join(item[:10]),
        "",
    ]
    docs = make_documents_df(
        spark,
        [
            (i, f"{prose(rng, 30)} {passage} {prose(rng, 30)}")
            for i, passage in enumerate(passages)
        ],
    )
    clean_docs = decontamination.drop_contaminated(
        docs, make_benchmark_df(spark, [(7, " ".join(item))])
    )
    assert sorted(row.doc_id for row in clean_docs.collect()) == [2, 3, 4]


def test_handles_edge_case_and_empty_inputs(spark, odd_docs, no_docs):
    first_line = ORDINARY_TEXT.splitlines()[0]
    last_line = LONG_TEXT.splitlines()[-1]
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, first_line),
        (4, first_line),
        (None, last_line),
    ]
    benchmark = with_clashing_columns(make_benchmark_df(spark, items))
    actual = decontamination.find_contamination(odd_docs, benchmark).collect()
    match_counts = Counter(
        (row.doc_id, match.item_id) for row in actual for match in row.matches
    )
    assert len(actual) == len(EDGE_CASE_DOCUMENTS) and match_counts == {
        (4, 4): 2,
        (5, 4): 1,
        (2**63 - 1, None): 1,
    }
    clean_docs = decontamination.drop_contaminated(odd_docs, benchmark)
    assert (
        clean_docs.columns == odd_docs.columns
        and clean_docs.count() == len(EDGE_CASE_DOCUMENTS) - 4
    )
    assert (
        decontamination.drop_contaminated(odd_docs, benchmark, block_bytes=100).count()
        == len(EDGE_CASE_DOCUMENTS) - 4
    )
    assert decontamination.drop_contaminated(
        odd_docs, make_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_DOCUMENTS)
    assert decontamination.find_contamination(no_docs, benchmark).collect() == []
