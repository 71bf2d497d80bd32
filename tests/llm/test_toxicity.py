"""Tests for toxicity classification. The abusive texts in this module are synthetic test data."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skytally.llm import lexicons, toxicity
from skytally.llm.words import split_terms
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_prose_words,
    table,
    with_clashing_columns,
)

# Synthetic insults absent from the built-in lexicons, followed by insults that a built-in lexicon matches.
INSULTS = [
    [f"grox{vowel}{consonant}" for vowel in "aeiou" for consonant in "klmn"],
    ["Idiot", "moron,", "STUPID"],
]


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def generate_text(doc_id, toxic):
    rng = random.Random(doc_id)
    words = generate_prose_words(rng, rng.randint(40, 300))
    words += rng.choices(INSULTS[doc_id % 2], k=toxic * (1 + len(words) // 60))
    rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def truth():
    return {doc_id: int(doc_id % 7 == 0) for doc_id in range(900)}


@pytest.fixture(scope="module")
def docs(spark, truth):
    return make_documents_df(
        spark,
        [(doc_id, generate_text(doc_id, toxic)) for doc_id, toxic in truth.items()],
    )


def predict_labels(docs, model):
    return {
        doc_id: int(score >= 0.3)
        for doc_id, score in docs.select("doc_id", model.score("text")).collect()
    }


def test_classifies_held_out_documents(spark, docs, truth):
    train_labels_df = make_labels_df(
        spark, [row for row in truth.items() if row[0] < 400]
    )
    model = toxicity.train_toxicity_model(
        docs, train_labels_df, max_mining_rows=300, max_training_rows=700
    )
    predictions = predict_labels(docs.filter("doc_id >= 400"), model)
    confusion_matrix = Counter(
        (truth[doc_id], predicted) for doc_id, predicted in predictions.items()
    )
    assert confusion_matrix[1, 0] <= 2 and confusion_matrix[0, 1] <= 2
    assert "grox*" in model.lexicons["sure stems"]
    assert model.label_model.accuracies[model.voters.index("sure stems")] > 0.95
    assert (
        model.label_model.correlations[
            model.voters.index("insults"), model.voters.index("insults, often")
        ]
        > 0.5
    )


def test_built_in_labeling_functions_work_without_labeled_data(spark, docs, truth):
    predictions = predict_labels(
        docs, toxicity.train_toxicity_model(docs, make_labels_df(spark, []))
    )
    assert (
        np.mean(
            [
                predictions[doc_id]
                for doc_id, toxic in truth.items()
                if toxic and doc_id % 2
            ]
        )
        > 0.8
    )
    assert not any(predictions[doc_id] for doc_id, toxic in truth.items() if not toxic)


def test_near_duplicates_of_one_toxic_document_yield_no_lexicon_terms(spark):
    rows = [(doc_id, generate_text(doc_id, 0), 0) for doc_id in range(200)]
    rows += [
        (doc_id, f"{generate_text(1000, 0)} copy{doc_id}", 1)
        for doc_id in range(200, 260)
    ]
    mined_lexicons = lexicons.mine_lexicons(
        table(spark, rows, doc_id=pa.int64(), text=pa.string(), toxic=pa.int32())
    )
    assert not any(mined_lexicons.values())


def test_lexicon_entries_match_whole_terms_or_prefixes():
    terms = split_terms(
        pa.array(["Scum, scumble; IDIOTS! an idiot, idiotic", "unidiotic", None])
    )
    assert lexicons.count_lexicon_hits(
        terms, {"a": ["scum"], "b": ["idiot*", "scum"]}
    ).tolist() == [[1, 3], [0, 0], [0, 0]]
    for name, entries in lexicons.SEED_LEXICONS.items():
        expanded_terms = split_terms(
            pa.array([entry.replace("*", "s") for entry in entries])
        )
        assert lexicons.count_lexicon_hits(expanded_terms, {name: entries}).all()


def test_handles_edge_case_and_empty_tables(spark, odd_docs, no_docs):
    edge_case_labels_df = make_labels_df(
        spark, [(None, 1), (4, None), (4, 0), (6, 0), (6, 1), (99, 1), (1, 0)]
    )
    model = toxicity.train_toxicity_model(
        odd_docs, with_clashing_columns(edge_case_labels_df)
    )
    scores = odd_docs.select("doc_id", model.score("text")).collect()
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2] and dict(scores)[4] == dict(scores)[5]

    untrained_model = toxicity.train_toxicity_model(no_docs, make_labels_df(spark, []))
    assert no_docs.select(untrained_model.score("text")).collect() == []
    assert {
        row[0] for row in odd_docs.select(untrained_model.score("text")).collect()
    } == {0}
