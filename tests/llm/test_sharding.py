from collections import Counter
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skytally.llm import sharding
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df


def collect_shard_assignments(sharded_df):
    return {
        row.doc_id: (row.shard, row.slot)
        for row in sharded_df.select("doc_id", "shard", "slot").collect()
    }


def test_permutation_matches_in_place_fisher_yates(spark):
    cases_df = spark.range(1, 130).select(
        F.when(F.col("id") < 129, F.col("id")).otherwise(5000).alias("count"), "id"
    )
    draws = F.transform(
        F.sequence(F.lit(0), F.col("count").cast("int") - 1),
        lambda i: sharding.draw(F.col("id"), i),
    )
    for swap_positions, final_positions in cases_df.select(
        draws, sharding.fisher_yates(F.col("count"), F.col("id"))
    ).collect():
        shuffled = []
        for index, position in enumerate(swap_positions):
            shuffled.append(index)
            shuffled[index], shuffled[position] = shuffled[position], index
        assert [shuffled[position] for position in final_positions] == list(
            range(len(swap_positions))
        )


def test_all_permutations_are_equally_likely(spark):
    shuffles = (
        spark.range(12_000)
        .select(sharding.fisher_yates(F.lit(4), F.col("id")))
        .collect()
    )
    observed_counts = Counter(tuple(row[0]) for row in shuffles)
    assert (
        sum(
            (observed_counts[order] - 500) ** 2 / 500
            for order in permutations(range(4))
        )
        < 50
    )


@pytest.mark.parametrize("rows, shards", [(1003, 40), (7, 40), (50, 1)])
def test_shards_are_balanced_and_slots_are_contiguous(spark, rows, shards):
    docs = make_documents_df(
        spark, [(doc_id, "the same text") for doc_id in range(rows)]
    )
    assignments = collect_shard_assignments(
        sharding.shuffle_into_shards(docs, shards, bucket_bytes=2000)
    )
    sizes = [
        sum(shard == target_shard for shard, _ in assignments.values())
        for target_shard in range(shards)
    ]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == rows
    assert sorted(assignments.values()) == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def test_assignments_depend_on_seed_but_not_partitioning(spark):
    docs = make_documents_df(
        spark, [(doc_id, f"text {doc_id}") for doc_id in range(400)]
    )
    baseline, repartitioned, reseeded = (
        collect_shard_assignments(
            sharding.shuffle_into_shards(df, 4, seed, bucket_bytes=1000)
        )
        for df, seed in [(docs, 1), (docs.repartition(7), 1), (docs, 2)]
    )
    assert baseline == repartitioned
    assert sum(baseline[doc_id] == reseeded[doc_id] for doc_id in baseline) < 10
    assert 10 < sum(baseline[doc_id][0] == 0 for doc_id in range(100)) < 40


def test_skewed_ids_are_spread_across_buckets(spark):
    rows = [(doc_id, f"text {i:03}") for i in range(300) for doc_id in (i, None)] + [
        (-1, "the same")
    ] * 300
    baseline, reordered = (
        sharding.shuffle_into_shards(docs, 4, bucket_bytes=720).collect()
        for docs in (
            make_documents_df(spark, rows),
            make_documents_df(spark, rows[::-1]).repartition(3),
        )
    )
    assert Counter(row[:2] for row in baseline) == Counter(rows) and set(
        baseline
    ) == set(reordered)
    assert {(row.shard, row.slot) for row in baseline} == {
        (shard, slot) for shard in range(4) for slot in range(225)
    }
    assert max(Counter(row.bucket for row in baseline).values()) < 60


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    docs = make_documents_df(
        spark, [(doc_id, f"text {doc_id}") for doc_id in range(300)]
    )
    sharded_df = sharding.shuffle_into_shards(docs, 3, bucket_bytes=600)
    assert collect_shard_assignments(
        sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    ) == collect_shard_assignments(sharded_df)
    files = sorted(
        tmp_path.glob("shards/shard=1/*/*.parquet"),
        key=lambda file: int(file.parent.name.split("=")[1]),
    )
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(100))


def test_physical_plan_has_no_python_operators(spark, data_dir, capsys):
    sharding.shuffle_into_shards(
        spark.read.parquet(f"{data_dir}/documents.parquet"), 40
    ).explain()
    plan = capsys.readouterr().out
    assert "Exchange" in plan and not any(
        name in plan for name in ("Python", "Arrow", "Pandas", "RDD")
    )


def test_handles_edge_case_and_empty_tables(odd_docs, no_docs, tmp_path):
    stored_rows = sharding.write_shards(
        sharding.shuffle_into_shards(odd_docs, 3), str(tmp_path / "odd")
    ).collect()
    assert Counter(row[:4] for row in stored_rows) == Counter(EDGE_CASE_DOCUMENTS)
    assert len({(row.shard, row.slot) for row in stored_rows}) == len(
        EDGE_CASE_DOCUMENTS
    )
    assert (
        {row["record"] for row in stored_rows}
        == {row["odd.name"] for row in stored_rows}
        == {"extra"}
    )
    assert (
        sharding.write_shards(
            sharding.shuffle_into_shards(no_docs, 3), str(tmp_path / "none")
        ).collect()
        == []
    )
