import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skytally.llm import stream_vbyte, token_files
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, prose

EOS_TOKEN_ID = 1


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assert_round_trip(docs, rows, output_path, tokenizer_path):
    token_files.write_token_files(docs, str(output_path), tokenizer_path, EOS_TOKEN_ID)
    stored_rows = sorted(
        token_files.read_token_files(docs.sparkSession, str(output_path)).collect(),
        key=lambda row: row.start,
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (
            row[0],
            (
                *tokenizer.encode(row[1] or "", add_special_tokens=False).ids,
                EOS_TOKEN_ID,
            ),
        )
        for row in rows
    ]
    assert Counter(
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4"))) for row in stored_rows
    ) == Counter(expected)
    assert [row.doc_id for row in stored_rows] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is not None, doc_id)
    )
    assert [row.start for row in stored_rows] == np.cumsum(
        [0, *(row.n_tokens for row in stored_rows)]
    ).tolist()[:-1]


def test_stream_vbyte_matches_hand_computed_encoding():
    control, data = stream_vbyte.encode(
        np.array([5, 0x0102, 0x030405, 0x06070809, 256]), np.array([5])
    )
    assert control.to_pylist() == [bytes([0b11100100, 0b01])]
    assert data.to_pylist() == [bytes([5, 2, 1, 5, 4, 3, 9, 8, 7, 6, 0, 1, 0, 0, 0])]


@given(
    st.lists(
        st.lists(
            st.sampled_from([0, 255, 256, 65535, 65536, 2**24])
            | st.integers(0, 2**32 - 1)
        )
    )
)
def test_stream_vbyte_round_trips(sequences):
    values = np.array(sum(sequences, []), np.uint32)
    counts = np.array([len(sequence) for sequence in sequences], np.int64)
    assert (
        stream_vbyte.decode(*stream_vbyte.encode(values, counts), counts).tolist()
        == values.tolist()
    )


def test_decode_rejects_truncated_sequence():
    with pytest.raises(ValueError, match="do not agree"):
        stream_vbyte.decode(pa.array([b"\x01"]), pa.array([b"abcd"]), np.array([4]))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_stored_token_ids_match_tokenizer_output(spark, tmp_path, name):
    rng = random.Random(0)
    fragments = [
        *" \t\n\x0b\x1c\x85\u00a0\u2003\u0301ΣİßA1'.😀中",
        "'s",
        "it",
        "it,",
        "?",
        "<|endoftext|>",
        "  ",
    ]
    rows = [
        (rng.randrange(10**12), "".join(rng.choices(fragments, k=rng.randrange(40))))
        for _ in range(500)
    ]
    assert_round_trip(
        make_documents_df(spark, rows),
        rows,
        tmp_path / "store",
        get_tokenizer_path(name),
    )


def test_files_are_sorted_by_doc_id_and_frequent_tokens_use_one_byte(spark, tmp_path):
    rows = [(i * 7919 % 1000, prose(random.Random(i), 60)) for i in range(200)]
    assert_round_trip(
        make_documents_df(spark, rows), rows, tmp_path / "store", get_tokenizer_path()
    )
    files = sorted(tmp_path.glob("store/documents/*.parquet"))
    stored_columns = pa.concat_tables(map(pq.read_table, files)).to_pydict()
    assert len(files) > 1 and stored_columns["doc_id"] == sorted(row[0] for row in rows)
    assert sum(map(len, stored_columns["data"])) < 1.3 * sum(stored_columns["n_tokens"])
    counts = (
        pq.read_table(tmp_path / "store/ranks").sort_by("rank")["count"].to_pylist()
    )
    assert counts == sorted(counts, reverse=True) and sum(counts) == sum(
        stored_columns["n_tokens"]
    )


def test_skewed_ids_are_spread_across_files(spark, tmp_path):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(40)] + [
        (20, "the same")
    ] * 360
    assert_round_trip(
        make_documents_df(spark, rows), rows, tmp_path / "store", get_tokenizer_path()
    )
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("store/documents/*.parquet")
        )
        < 200
    )


def test_handles_edge_case_and_empty_tables(odd_docs, no_docs, tmp_path):
    assert_round_trip(
        odd_docs, EDGE_CASE_DOCUMENTS, tmp_path / "odd", get_tokenizer_path()
    )
    assert_round_trip(
        odd_docs.filter("text IS NULL"),
        EDGE_CASE_DOCUMENTS[:1],
        tmp_path / "null",
        get_tokenizer_path(),
    )
    assert_round_trip(no_docs, [], tmp_path / "none", get_tokenizer_path())
