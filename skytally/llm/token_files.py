"""Compact storage for a tokenized corpus, sorted by document id.

Token ids are remapped to their frequency rank in the corpus, so the 256 most frequent take one byte, and the ranks
are encoded with ``stream_vbyte``. Parquet is the container format, which provides Spark's commit protocol on any file
system and stores the control and data streams as separate columns. A token store is a directory of three tables:

- ``ranks``: token_id, rank and count for every token id in the corpus.
- ``documents``: doc_id, n_tokens, control, data, part and start_in_part. One file per part, in ascending order.
- ``parts``: the token offset of each part. Written last, so its presence marks the store as complete.
"""

import math
import os
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skytally.llm import stream_vbyte
from skytally.llm.offsets import with_offsets
from skytally.llm.row_marks import DEFAULT_ROWS_PER_ID, mark_records
from skytally.llm.words import (
    from_blobs,
    in_chunks,
    split_words,
    segment_starts,
    to_blobs,
    configure_arrow_batch_size,
)
from skytally.operators.skew import Lookup
from skytally.session import overridden, shuffle_partitions
from skytally.sources.folders import Folder
from skytally.workspace import shared_folder

_TOKENS_PER_PART = 32 * 1024 * 1024
# Each task caches its word encodings, so input partitions should be large enough for a high cache hit rate.
_INPUT_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "128m"}
_MAX_CACHE_BYTES = 48 * 1024 * 1024
_ROW_GROUP_BYTES = 8 * 1024 * 1024
_WORD_BATCH_SIZE = 100
_TRAILING_PUNCTUATION_PATTERN = "[A-Za-z][.,;:!?]$"
_WHITESPACE_PROBE_TEXT = " It's  a\tprobe, of\nspacing:\r\n 12 3 \u0301e ! ? 's \x0b\x0c中 文 end. Yes! No? so; thus: don't. "


def write_token_files(
    docs_df: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each row of ``docs_df`` (doc_id, text), append ``end_id``, and write to the new directory ``path``.

    ``tokenizer_path`` points to a definition for the tokenizers library; no special tokens are added. A null or empty
    text encodes to just ``end_id``, and long texts are not truncated. Null ids sort first. Rows with duplicate ids are
    all kept, in an order determined by their tokens, and a heavily duplicated id can span several parts. Other columns
    are ignored. Empty input produces an empty store.
    """
    spark = docs_df.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    if not 0 <= end_id < 2**32:
        raise ValueError("end_id must fit an unsigned 32-bit integer.")
    dtype = np.min_scalar_type(
        max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    )
    id_field = f"doc_id {docs_df.schema['doc_id'].dataType.simpleString()}"
    tokenize = partial(
        _tokenize, spark.sparkContext.broadcast(definition), end_id, dtype
    )

    configure_arrow_batch_size(spark)
    shared_dir = Folder(spark, shared_folder(spark))
    with shared_dir.working_folder("tokens") as staging_dir:
        tokenized_df = docs_df.select("doc_id", "text").mapInArrow(
            tokenize, f"{id_field}, ids binary"
        )
        with overridden(spark, _INPUT_PARTITION_CONF):
            tokenized_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
                shared_dir / staging_dir, compression="zstd"
            )
        tokenized_df = spark.read.schema(tokenized_df.schema).parquet(
            shared_dir / staging_dir
        )

        counts_df = tokenized_df.select("ids").mapInArrow(
            partial(_count_token_ids, dtype), "token_id long, count long"
        )
        counts_df = counts_df.groupBy("token_id").agg(F.sum("count").alias("count"))
        rank = F.row_number().over(Window.orderBy(F.desc("count"), "token_id")) - 1
        counts_df.withColumn("rank", rank).write.parquet(f"{path}/ranks")
        ranks = _read_ranks(spark, path)

        num_parts = max(
            shuffle_partitions(spark),
            math.ceil(ranks["count"].to_numpy().sum() / _TOKENS_PER_PART),
        )
        salted_df = mark_records(tokenized_df, DEFAULT_ROWS_PER_ID).select(
            "record.*", "mark"
        )
        sorted_df = salted_df.repartitionByRange(
            num_parts, "doc_id", "mark"
        ).sortWithinPartitions("doc_id", "mark", "ids")
        encoded_df = sorted_df.select(
            "doc_id", "ids", F.spark_partition_id().alias("part")
        ).mapInArrow(
            partial(_encode_part, ranks["token_id"].to_numpy().astype(dtype)),
            f"{id_field}, part int, start_in_part long, n_tokens long, control binary, data binary",
        )
        encoded_df.write.parquet(f"{path}/documents", compression="zstd")
    part_sizes_df = (
        spark.read.parquet(f"{path}/documents")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    with_offsets(part_sizes_df, "part", "n_tokens").write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a token store as doc_id, ``start`` (global token offset), n_tokens and ``ids`` (little-endian uint32)."""
    id_of_rank = _read_ranks(spark, path)["token_id"].to_numpy().astype("<u4")

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in in_chunks(batches, "data"):
            counts = chunk["n_tokens"].to_numpy()
            ids = id_of_rank.take(
                stream_vbyte.decode(chunk["control"], chunk["data"], counts)
            )
            yield chunk.drop_columns(["control", "data"]).append_column(
                "ids", to_blobs(ids, counts)
            )

    offset_lookup = Lookup(
        spark.read.parquet(f"{path}/parts").select("part", "offset"), "part"
    )
    start = (F.col("offset") + F.col("start_in_part")).alias("start")
    encoded_df = offset_lookup.join_to(spark.read.parquet(f"{path}/documents"))
    encoded_df = encoded_df.select("doc_id", start, "n_tokens", "control", "data")
    return encoded_df.mapInArrow(
        decode_batches,
        encoded_df.drop("control").withColumnRenamed("data", "ids").schema,
    )


def _read_ranks(spark: SparkSession, path: str) -> pa.Table:
    """Collect the ranks table to the driver, sorted by rank. Its size is bounded by the vocabulary size."""
    return spark.read.parquet(f"{path}/ranks").toArrow().sort_by("rank")


class _CachingEncoder:
    """Tokenizer wrapper that caches the encoding of each distinct word, handling trailing punctuation separately.

    This is only valid for tokenizers that already discard whitespace and split off trailing punctuation. A probe text
    checks for this behavior, and all other tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str, kind: np.dtype):
        self.tokenizer = Tokenizer.from_str(definition)
        self.kind = kind
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocab = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self.ends_word[
            [vocab[token] for token in vocab if suffix and token.endswith(suffix)]
        ] = True
        self.remembered = pa.schema(
            {"word": pa.string(), "ids": pa.binary()}
        ).empty_table()
        probe = pa.array([_WHITESPACE_PROBE_TEXT])
        self.splits_words = np.array_equal(
            self._whole(probe)[0], self._word_by_word(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        return self._word_by_word(texts) if self.splits_words else self._whole(texts)

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self.tokenizer.encode_batch_fast(
            texts.fill_null("").to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self.kind
        )
        return ids, np.fromiter(map(len, encodings), np.int64)

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        vocabulary = words.vocabulary.cast(pa.string())
        has_punctuation = pc.match_substring_regex(
            vocabulary, _TRAILING_PUNCTUATION_PATTERN
        )
        stripped_word_ids = self._ids_of(
            pc.if_else(
                has_punctuation, pc.utf8_slice_codeunits(vocabulary, 0, -1), vocabulary
            )
        )
        punctuation = pc.if_else(
            has_punctuation, pc.utf8_slice_codeunits(vocabulary, -1), ""
        ).dictionary_encode()
        punctuation_ids = (
            self._encode_words(punctuation.dictionary)["ids"]
            .combine_chunks()
            .take(punctuation.indices)
        )
        encoded_vocabulary = pc.binary_join_element_wise(
            stripped_word_ids, punctuation_ids, b""
        )
        counts = words.total(pc.binary_length(encoded_vocabulary)) // self.kind.itemsize
        return (
            np.frombuffer(
                encoded_vocabulary.take(words.codes).buffers()[2],
                self.kind,
                counts.sum(),
            ),
            counts,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        cache_hits = self.remembered.filter(pc.is_in(self.remembered["word"], words))
        cache_misses = words.filter(
            pc.invert(pc.is_in(words, cache_hits["word"]))
        ).unique()
        new_entries = self._encode_words(
            cache_misses.take(pc.sort_indices(pc.utf8_is_alpha(cache_misses)))
        )
        if self.remembered.nbytes < _MAX_CACHE_BYTES:
            self.remembered = pa.concat_tables([self.remembered, new_entries])
        entries = pa.concat_tables([cache_hits, new_entries])
        return entries["ids"].combine_chunks().take(pc.index_in(words, entries["word"]))

    def _encode_words(self, words: pa.Array) -> pa.Table:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        ids = []
        counts = np.zeros(len(words), np.int64)
        for start in range(0, len(word_list), _WORD_BATCH_SIZE):
            batch = slice(start, start + _WORD_BATCH_SIZE)
            batch_ids, counts[batch] = self._as_one_text(
                word_list[batch]
            ) or self._one_by_one(word_list[batch])
            ids += batch_ids
        return pa.table(
            {"word": words, "ids": to_blobs(np.array(ids, self.kind), counts)}
        )

    def _as_one_text(self, words: list[str]) -> tuple[list[int], np.ndarray] | None:
        """Encode the words as one string, which is twice as fast, and return the token ids and per-word counts.

        Returns None unless all words are alphabetic and the tokens mark every word boundary.
        """
        if not (self.ends_word.any() and all(map(str.isalpha, words))):
            return None
        ids = self.tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )[0].ids
        word_ends = np.flatnonzero(self.ends_word[ids])
        return (
            (ids, np.diff(word_ends, prepend=-1))
            if len(word_ends) == len(words)
            else None
        )

    def _one_by_one(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return encoding.ids, np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )


def _tokenize(
    definition: Broadcast,
    end_id: int,
    kind: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism because Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = _CachingEncoder(definition.value, kind)
    for chunk in in_chunks(batches):
        ids, counts = encoder.encode(chunk["text"])
        ids_with_eos = to_blobs(np.insert(ids, np.cumsum(counts), end_id), counts + 1)
        yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids_with_eos})


def _count_token_ids(
    kind: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(0, np.int64)
    for chunk in in_chunks(batches, "ids"):
        counts = np.bincount(from_blobs(chunk["ids"], kind)[0], minlength=len(totals))
        counts[: len(totals)] += totals
        totals = counts
    yield pa.record_batch(
        {"token_id": np.flatnonzero(totals), "count": totals[totals > 0]}
    )


def _encode_part(
    id_of_rank: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rank_of_id = np.zeros(int(id_of_rank.max(initial=0)) + 1, np.uint32)
    offset = 0
    rank_of_id[id_of_rank] = np.arange(len(id_of_rank))
    for chunk in in_chunks(batches, "ids"):
        ids, counts = from_blobs(chunk["ids"], id_of_rank.dtype)
        control, data = stream_vbyte.encode(rank_of_id.take(ids), counts)
        metadata = {
            "doc_id": chunk["doc_id"],
            "part": chunk["part"],
            "start_in_part": offset + segment_starts(counts),
        }
        yield pa.record_batch(
            {**metadata, "n_tokens": counts, "control": control, "data": data}
        )
        offset += counts.sum()
