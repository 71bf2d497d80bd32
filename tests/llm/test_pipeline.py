import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_COLUMNS,
    make_benchmark_df,
    make_documents_df,
    prose,
    generate_prose_words,
)

BENCHMARK_ITEM = prose(random.Random(99), 24)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs the pipeline on the given documents and collects each stage's output."""

    def run_pipeline(docs):
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        make_benchmark_df(spark, [(1, BENCHMARK_ITEM)]).write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        shards_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
        stage_dfs = [
            spark.read.parquet(str(tmp_path / "out" / name))
            for name, _ in corpus_pipeline.STAGES[:-1]
        ]
        assert all(stage_df.columns == docs.columns for stage_df in stage_dfs)
        return [stage_df.collect() for stage_df in [*stage_dfs, shards_df]]

    return run_pipeline


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_each_stage_removes_expected_documents(spark, run):
    rng = random.Random(0)
    clean_texts = [prose(rng, 200) for _ in range(200)]
    bad_texts = {
        200: "too short",
        201: " ".join(f"{word}$$$" for word in generate_prose_words(rng, 100)),
        202: clean_texts[0],
        203: clean_texts[1].upper().capitalize() + " One more line.",
        204: f"{prose(rng, 100)}\n{BENCHMARK_ITEM}",
    }
    rows = [
        (doc_id, text, "en", f"src{doc_id % 20}")
        for doc_id, text in [*enumerate(clean_texts), *bad_texts.items()]
    ]
    filtered, deduplicated, decontaminated, mixed, sharded = run(
        make_documents_df(spark, rows)
    )
    assert ids(filtered) == Counter([*range(200), 202, 203, 204])
    assert ids(deduplicated) == Counter([*range(200), 204])
    assert ids(decontaminated) == Counter(range(200))
    assert set(mixed) < set(decontaminated)
    assert sum(row.source in ("src18", "src19") for row in mixed) == pytest.approx(
        0.2 * 160, abs=2
    )
    assert Counter(
        tuple(row[name] for name in DOCUMENT_COLUMNS) for row in sharded
    ) == Counter(map(tuple, mixed))
    assert {row.shard for row in sharded} == set(range(40))


def test_all_stages_handle_edge_case_rows(run, odd_docs):
    filtered, deduplicated, decontaminated, mixed, sharded = run(odd_docs)
    assert ids(filtered) == Counter([4, 4, 5, None, 2**63 - 1])
    assert ids(deduplicated) == ids(decontaminated) == Counter([4, None, 2**63 - 1])
    assert ids(mixed) == ids(sharded) and set(ids(mixed)) == set(ids(deduplicated))


def test_all_stages_handle_empty_table(run, no_docs):
    assert run(no_docs) == [[]] * 5
