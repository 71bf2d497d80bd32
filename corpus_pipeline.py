"""Pipeline that turns raw documents into shuffled training shards.

Each stage is a function of (spark, docs, sf_dir), where ``sf_dir`` is the dataset directory. Its output is written to
Parquet and read back as the next stage's ``docs``, so executor loss never triggers recomputation of an earlier stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from skytally.llm import decontamination, jaccard_join, mixing, quality, sharding
from skytally.llm.queries import SEED, NUM_SHARDS, read_corpus_table, training_recipe
from skytally.session import build_session
from skytally.workspace import scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, based on a vote across the quality rules."""
    return quality.drop_low_quality(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs, width=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the dataset's benchmark."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample and repeat documents according to the training recipe."""
    return mixing.sample_mixture(docs, training_recipe(), with_epoch=False)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a shard, bucket and slot using a seeded shuffle."""
    return sharding.shuffle_into_shards(docs, NUM_SHARDS, SEED)


STAGES = [
    ("quality", filter_quality),
    ("near_copies", remove_near_copies),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the dataset's documents and return the written shards.

    Each stage writes to ``<output_dir>/<stage name>``. The default is a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or scratch_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (last_name, last_stage) = STAGES
    for name, stage in intermediate_stages:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return sharding.write_shards(
        last_stage(spark, docs, sf_dir), f"{output_dir}/{last_name}"
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to shuffled training shards."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for each stage's result"
    )
    options = parser.parse_args()
    print(
        f"{run(build_session(), options.data, options.output).count()} documents in {NUM_SHARDS} shards"
    )
