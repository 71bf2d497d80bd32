import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skytally.llm.mixing import (
    MixtureLevel,
    MixtureRecipe,
    allocate_leaf_budgets,
    sample_mixture,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df

LEVELS = [
    MixtureLevel("domain", {"web": 1, "books": 1}, other_weight=0),
    MixtureLevel("lang", {"en": 3}),
    MixtureLevel("source"),
]


def budgets(spark, tokens_by_path, total_budget, max_epochs=1):
    sizes_df = spark.createDataFrame(
        [(path.split("/"), size) for path, size in tokens_by_path.items()],
        ["path", "tokens"],
    )
    leaves = allocate_leaf_budgets(
        sizes_df, MixtureRecipe(LEVELS, tokens=total_budget, max_epochs=max_epochs)
    ).collect()
    budget_by_path = {"/".join(leaf.path): leaf.budget for leaf in leaves}
    return [budget_by_path[path] for path in tokens_by_path]


@pytest.mark.parametrize(
    "supplies, expected",
    [
        pytest.param(
            [9999, 9999, 9999, 9999],
            [150, 150, 100, 400],
            id="weights multiply down the tree",
        ),
        pytest.param(
            [50, 9999, 9999, 9999],
            [50, 250, 100, 400],
            id="a sibling makes up a shortage",
        ),
        pytest.param(
            [50, 100, 9999, 9999], [50, 100, 250, 400], id="then the other language"
        ),
        pytest.param(
            [50, 100, 120, 9999],
            [50, 100, 120, 530],
            id="and only then the other domain",
        ),
        pytest.param(
            [50, 100, 120, 10], [50, 100, 120, 10], id="a small corpus is taken whole"
        ),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, supplies, expected
):
    tokens_by_path = dict(
        zip(
            ["web/en/a", "web/en/b", "web/de/a", "books/en/c", "spam/en/d"],
            [*supplies, 9999],
        )
    )
    assert budgets(spark, tokens_by_path, 800) == [*expected, 0]


def test_max_epochs_multiplies_leaf_capacity(spark):
    assert budgets(spark, {"web/en/a": 100, "books/en/c": 9999}, 800, max_epochs=3) == [
        300,
        500,
    ]


def test_samples_shortest_prefix_that_meets_each_leaf_budget(spark, either_method):
    rng = random.Random(0)
    sources = ["large"] * 500 + ["small"] * 30 + ["tiny"] * 2
    docs = make_documents_df(
        spark,
        [
            (doc_id, "word " * rng.randint(0, 30), "en", source)
            for doc_id, source in enumerate(sources)
        ],
    )
    recipe = MixtureRecipe(
        [MixtureLevel("lang"), MixtureLevel("source")],
        tokens=2400,
        max_epochs=3,
        seed=5,
    )
    candidates = docs.withColumn("epoch", F.explode(F.lit([0, 1, 2]))).orderBy(
        "epoch", recipe.draw("doc_id", "epoch")
    )
    candidates = candidates.collect()
    tiny_tokens = sum(row.n_chars // 5 for row in candidates if row.source == "tiny")
    remaining_budget = {
        "tiny": tiny_tokens + 1,
        **dict.fromkeys(["large", "small"], (2400 - tiny_tokens + 1) // 2),
    }
    expected = []
    for row in candidates:
        if remaining_budget[row.source] > 0:
            remaining_budget[row.source] -= row.n_chars // 5
            expected.append(row)
    assert sorted(sample_mixture(docs.repartition(5), recipe).collect()) == sorted(
        expected
    )
    assert max(row.epoch for row in expected if row.source == "small") == 2


def test_token_count_column_overrides_word_count(spark):
    docs = spark.range(100).select(
        F.col("id").alias("doc_id"),
        F.lit("a").alias("source"),
        F.lit(10).alias("tokens"),
    )
    assert (
        sample_mixture(
            docs, MixtureRecipe([MixtureLevel("source")], share=0.25), F.col("tokens")
        ).count()
        == 25
    )


def test_null_and_duplicate_ids_do_not_exceed_budget(spark):
    rows = [(None, f"text {i}", "en", "nameless") for i in range(100)] + [
        (7, "the same", "en", "copies")
    ] * 100
    sampled = sample_mixture(
        make_documents_df(spark, rows),
        MixtureRecipe([MixtureLevel("source")], share=0.25),
    ).collect()
    assert Counter(row.source for row in sampled) == {"nameless": 25, "copies": 25}


def test_recipe_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixtureRecipe([MixtureLevel("source", {"a": -1})])


def test_handles_edge_case_and_empty_tables(odd_docs, no_docs):
    recipe = MixtureRecipe(
        [MixtureLevel("lang"), MixtureLevel("source")], share=5, max_epochs=2
    )
    sampled = sample_mixture(odd_docs, recipe).collect()
    rows_with_tokens = [row for row in EDGE_CASE_DOCUMENTS if row[0] not in (2, 3)]
    assert Counter(row[:4] for row in sampled) == Counter(2 * rows_with_tokens)
    assert {row.epoch for row in sampled} == {0, 1}
    assert {
        row[name] for row in sampled for name in ("path", "record", "odd.name")
    } == {"extra"}
    assert sample_mixture(no_docs, recipe).collect() == []
