import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from skytally.llm.offsets import with_offsets
from skytally.llm.words import in_chunks, split_terms, split_words
from tests.llm.corpus import words_of


def as_lists(words):
    flat_words = words.vocabulary.take(words.codes).to_pylist()
    return [
        flat_words[end - count : end]
        for count, end in zip(words.counts, np.cumsum(words.counts))
    ]


@given(st.lists(st.none() | st.text("ab \t\n\r\x0b\x0c\x1c\x85\u00a0é😀")))
def test_words_split_on_ascii_whitespace_only(texts):
    assert as_lists(split_words(pa.array(texts, pa.string()))) == [
        words_of(text) for text in texts
    ]


def test_terms_ignore_case_punctuation_and_unicode_form():
    texts = pa.array(
        ["Café, well-known! ... ＡＢ", "CAFE\u0301 well known ab", None, "中文x"]
    )
    composed, decomposed, null_terms, cjk_terms = as_lists(split_terms(texts))
    assert composed == decomposed and len(composed) == 4
    assert (null_terms, cjk_terms) == ([], ["中", "文", "x"])


def test_large_batches_are_chunked_without_splitting_texts():
    texts = ["x" * 1_000_000] * 7 + ["y" * 9_000_000, None, "z"]
    chunks = list(in_chunks([pa.record_batch({"text": texts})]))
    assert len(chunks) > 2
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts


def test_offsets_accumulate_across_key_ranges(spark):
    rows = with_offsets(
        spark.range(0, 30_000, 3).selectExpr("id", "id AS amount"), "id", "amount"
    ).collect()
    assert (
        all(row.offset == sum(range(0, row.id, 3)) for row in rows[::97])
        and len(rows) == 10_000
    )
