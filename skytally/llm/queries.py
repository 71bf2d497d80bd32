"""Queries that run the corpus operators on a dataset with production parameters.

A dataset is a directory of Parquet tables: documents (doc_id, text, lang, source, n_chars), pages (page_id, url, html),
benchmark (item_id, text) and labels (doc_id, quality, toxic). Queries that write output use a new directory under
``spark.checkpoint.dir`` and compute their results by reading that output back.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm import (
    decontamination,
    jaccard_join,
    mixing,
    quality,
    secret_scan,
    sharding,
    token_files,
    toxicity,
    warc,
    wrappers,
)
from skytally.workspace import scratch_folder

SEED = 20250411
NUM_SHARDS = 40
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.3
# WARC records require a timestamp, and the pages table has none.
CRAWL_TIME = datetime(2025, 1, 1, tzinfo=UTC)
# Sources for each curated domain; all other sources map to "web".
CURATED_SOURCES = {
    "science": ("src10", "src11", "src12", "src13", "src14"),
    "books": ("src18", "src19"),
}
DOMAIN_WEIGHTS = {"web": 0.5, "science": 0.3, "books": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def source_to_domain(source: Column) -> Column:
    return F.coalesce(
        *(
            F.when(source.isin(*names), domain)
            for domain, names in CURATED_SOURCES.items()
        ),
        F.lit("web"),
    )


def training_recipe() -> mixing.MixtureRecipe:
    """Build the training recipe: 80% of the corpus's words, equal source weights per language, at most two epochs."""
    levels = [
        mixing.MixtureLevel(source_to_domain(F.col("source")), DOMAIN_WEIGHTS),
        mixing.MixtureLevel("lang", LANGUAGE_WEIGHTS, other_weight=0.02),
        mixing.MixtureLevel("source"),
    ]
    return mixing.MixtureRecipe(levels, share=0.8, max_epochs=2, seed=SEED)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts per known pattern, a digest of those spans, and all spans as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return secret_scan.find_secrets(
        read_corpus_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.KNOWN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*secret_scan.KNOWN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shuffled shards and return each document's location. Row counts are equal, so ``grown_shard`` is null."""
    shuffled = sharding.shuffle_into_shards(
        read_corpus_table(spark, data_dir, "documents"), NUM_SHARDS, SEED
    )
    return sharding.write_shards(shuffled, scratch_folder(spark, "shards")).select(
        "doc_id",
        sharding.record_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token file offset, length and checksum. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = scratch_folder(spark, "tokens")
    token_files.write_token_files(docs, output_dir, tokenizer_path, END_OF_DOCUMENT_ID)
    tokenized_docs = token_files.read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count, and closest item with its distance in words."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    closest_match = F.get("matches", 0)
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        closest_match["item_id"].alias("closest_item"),
        closest_match["distance"].alias("distance"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and a Jaccard similarity of at least 0.9."""
    return jaccard_join.find_similarity_groups(
        read_corpus_table(spark, data_dir, "documents"), width=3, percent=90
    )


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and epoch sampled by the training recipe."""
    sampled = mixing.sample_mixture(
        read_corpus_table(spark, data_dir, "documents"), training_recipe()
    )
    domain = source_to_domain(F.col("source")).alias("domain")
    token_count = mixing.word_count("text").alias("n_tokens")
    return sampled.select("doc_id", domain, "lang", "source", "epoch", token_count)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to a content-addressed archive and read back each WARC record's size, digest and type."""
    archive_dir = scratch_folder(spark, "archive")
    warc.write_archive(
        warc.build_page_records(
            read_corpus_table(spark, data_dir, "pages"), CRAWL_TIME
        ),
        archive_dir,
    )
    return warc.read_pages(spark, archive_dir).select(
        "page_id",
        F.length("content").cast("long").alias("payload_bytes"),
        F.sha2("content", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), firsts AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER equal, page_id) END AS refers_to
    FROM payloads WINDOW equal AS (PARTITION BY payload_digest)
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM firsts
"""


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = wrappers.extract_articles(read_corpus_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, whether it is kept, and its probability of being good."""
    base_metrics = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assessed = quality.assess_quality(read_corpus_table(spark, data_dir, "documents"))
    return assessed.select("doc_id", *base_metrics, "base_failed", "kept", "quality")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for a deterministic 25% split are held out for evaluation."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.train_toxicity_model(docs, labels.filter(~is_held_out), seed=SEED)
    scored = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )
