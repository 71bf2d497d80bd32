import random
import string
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skytally.llm import jaccard_join
from skytally.llm.prefix_tree import OrderedSets, find_similar_sets
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    ORDINARY_TEXT,
    make_documents_df,
    prose,
    generate_prose_words,
    words_of,
)

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text, width):
    words = words_of((text or "").translate(LOWER_CASE))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similarity_groups(rows, width, percent):
    shingle_sets = [get_shingles(row[1], width) for row in rows]

    def is_similar(a, b):
        return (
            a
            and 100 * len(a & b) >= percent * max(len(a), len(b))
            and 100 * len(a & b) >= percent * len(a | b)
        )

    neighbors = [
        [i for i, b in enumerate(shingle_sets) if is_similar(a, b)]
        for a in shingle_sets
    ]
    expected = []
    for i, row in enumerate(rows):
        visited, frontier = {i}, {i}
        while (
            frontier := {neighbor for node in frontier for neighbor in neighbors[node]}
            - visited
        ):
            visited |= frontier
        component_id = min(
            (rows[node][0] for node in visited if rows[node][0] is not None),
            default=None,
        )
        expected.append(
            (row[0], len(shingle_sets[i]), component_id, max(0, len(neighbors[i]) - 1))
        )
    return Counter(expected)


def collect_similarity_groups(docs, *args):
    return Counter(
        map(
            tuple,
            jaccard_join.find_similarity_groups(
                docs, *args, count_links=True
            ).collect(),
        )
    )


def drop_link_counts(expected):
    return Counter(row[:3] for row in expected.elements())


def generate_near_duplicates(rng):
    """Generate chain and star clusters of edited copies, many near the thresholds, and texts sharing only a passage."""
    shared_passage = generate_prose_words(rng, 60)
    texts = []
    for cluster_size in [1] * 20 + [2] * 20 + [6] * 5 + [70]:
        cluster = [
            generate_prose_words(rng, rng.choice([1, 2, 4, 30, 80, 150]))
            + shared_passage * (rng.random() < 0.4)
        ]
        while len(cluster) < cluster_size:
            words = list(rng.choice([cluster[0], cluster[-1]]))
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randint(0, 1)] = generate_prose_words(
                rng, rng.randint(0, 1)
            )
            cluster.append(words)
        texts += [
            rng.choice([str.upper, str])(rng.choice(" \n").join(words))
            for words in cluster
        ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


collections_of_sets = st.lists(
    st.tuples(st.sets(st.integers(0, 11), min_size=1), st.integers(0, 2)), max_size=25
)


@given(collections_of_sets, collections_of_sets, st.integers(1, 100))
def test_prefix_tree_pairs_match_brute_force(indexed_sets, probe_sets, percent):
    def to_ordered_sets(sets):
        lengths = np.array([len(tokens) for tokens, _ in sets], np.int64)
        tokens = np.array(
            [token for tokens, _ in sets for token in sorted(tokens)], np.int64
        )
        return OrderedSets(
            tokens,
            lengths,
            lengths + np.array([num_unshared for _, num_unshared in sets], np.int64),
        )

    pairs = [
        (a, b)
        for a, matches in find_similar_sets(
            to_ordered_sets(indexed_sets), to_ordered_sets(probe_sets), percent
        )
        for b in matches
    ]
    assert sorted(pairs) == [
        (a, b)
        for a, (left, left_unshared) in enumerate(indexed_sets)
        for b, (right, right_unshared) in enumerate(probe_sets)
        if 100 * len(left & right)
        >= percent * (len(left | right) + left_unshared + right_unshared)
    ]


@pytest.mark.parametrize(
    "width, percent, tile_sets", [(3, 90, 512), (5, 80, 16), (1, 40, 50), (2, 100, 512)]
)
def test_groups_and_link_counts_match_brute_force(spark, width, percent, tile_sets):
    rows = generate_near_duplicates(random.Random(width))
    assert collect_similarity_groups(
        make_documents_df(spark, rows), width, percent, tile_sets
    ) == brute_force_similarity_groups(rows, width, percent)


@pytest.mark.parametrize("width, percent, tile_sets", [(3, 90, 4), (5, 80, 8)])
def test_skipping_already_connected_sets_preserves_components(
    spark, width, percent, tile_sets
):
    words = generate_prose_words(random.Random(0), 400)
    chain = [
        (1000 + start, " ".join(words[start : start + 100]))
        for start in range(0, 300, 4)
    ]
    rows = generate_near_duplicates(random.Random(width)) + chain
    actual = jaccard_join.find_similarity_groups(
        make_documents_df(spark, rows), width, percent, tile_sets
    ).collect()
    assert Counter(map(tuple, actual)) == drop_link_counts(
        brute_force_similarity_groups(rows, width, percent)
    )


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original_join_parts = jaccard_join._join_parts
    shuffled_row_counts = []

    def spy_join_parts(partitioned_sets, target_parts, percent):
        shuffled_row_counts.append(
            partitioned_sets.select(F.explode(target_parts)).count()
        )
        return original_join_parts(partitioned_sets, target_parts, percent)

    monkeypatch.setattr(jaccard_join, "_join_parts", spy_join_parts)
    docs = make_documents_df(
        spark, [(doc_id, f"{ORDINARY_TEXT} copy{doc_id}") for doc_id in range(2000)]
    )
    assert {
        row.component_id
        for row in jaccard_join.find_similarity_groups(docs, tile_sets=20).collect()
    } == {0}
    assert sum(shuffled_row_counts) == 3 * 2000


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark, either_method):
    words = [f"w{i}" for i in range(22)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:20])),
        (3, " ".join(words[3:])),
        (4, "É b"),
        (5, "é B"),
    ]
    expected = [(1, 20, 1, 1), (2, 18, 1, 1), (3, 17, 3, 0), (4, 1, 4, 0), (5, 1, 5, 0)]
    duplicates = [(doc_id, "a group of copies") for doc_id in range(10, 70)]
    expected += [(doc_id, 2, 10, 59) for doc_id, _ in duplicates]
    assert collect_similarity_groups(
        make_documents_df(spark, rows + duplicates), 3, 90
    ) == Counter(expected)


def test_long_texts_are_not_truncated(spark):
    midpoint = len(LONG_TEXT) // 2
    rows = [
        (1, LONG_TEXT),
        (2, f"{LONG_TEXT} and more"),
        (3, LONG_TEXT[:midpoint] + LONG_TEXT[midpoint:][::-1]),
    ]
    assert collect_similarity_groups(
        make_documents_df(spark, rows), 5, 80
    ) == brute_force_similarity_groups(rows, 5, 80)


@pytest.mark.parametrize("shared_id", [None, 7])
def test_rows_with_same_id_are_read_once_per_pass_and_deduplicated_by_group(
    spark, monkeypatch, shared_id
):
    original_in_chunks = jaccard_join.in_chunks
    rows_read = spark.sparkContext.accumulator(0)

    def spy_in_chunks(batches):
        for chunk in original_in_chunks(batches):
            rows_read.add(len(chunk) if "set_id" in chunk.schema.names else 0)
            yield chunk

    monkeypatch.setattr(jaccard_join, "in_chunks", spy_in_chunks)
    originals = [prose(random.Random(seed), 60) for seed in range(20)]
    rows = [
        (shared_id, f"{text} copy{copy}") for text in originals for copy in (0, 1, 1, 2)
    ] + [(3, originals[0])]
    deduplicated = jaccard_join.drop_near_duplicates(
        make_documents_df(spark, rows)
    ).collect()
    # The sets are read twice: once to count their shingles and once to order them.
    assert 0 < rows_read.value <= 2 * len(rows)
    expected = [(3, originals[0]), *((shared_id, text) for text in originals[1:])]
    assert Counter(
        (row.doc_id, row.text.partition(" copy")[0]) for row in deduplicated
    ) == Counter(expected)


def test_handles_edge_case_and_empty_inputs(odd_docs, no_docs):
    assert collect_similarity_groups(odd_docs, 3, 90) == brute_force_similarity_groups(
        EDGE_CASE_DOCUMENTS, 3, 90
    )
    deduplicated = jaccard_join.drop_near_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert Counter(row[:4] for row in deduplicated.collect()) == Counter(
        {row for row in EDGE_CASE_DOCUMENTS if row[0] != 5}
    )
    assert jaccard_join.drop_near_duplicates(no_docs).collect() == []
