"""Detect benchmark contamination in a corpus, including reformatted or lightly edited items.

A match may differ from its item by up to k word insertions, deletions or substitutions. Each item is split into k + 1
pieces. An edit affects at most one piece, so by the pigeonhole principle every match contains an exact piece. Documents
are searched for the pieces, and only the span around each hit is verified with Myers' bit-parallel algorithm. There are
no false negatives within k edits. The benchmark is broadcast in bounded-size blocks to avoid shuffling the corpus.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.words import (
    concat_ranges,
    split_terms,
    segment_starts,
    make_text_udf,
    window_hashes,
)
from skytally.operators.skew import Lookup
from skytally.workspace import materialize

BLOCK_BYTES = 16 * 1024 * 1024

_MATCH_FIELDS = ("distance", "item_id", "item_words", "end_word")
_MATCHES_ARROW_TYPE = pa.list_(pa.struct(dict.fromkeys(_MATCH_FIELDS, pa.int64())))
_MATCHES_DDL = (
    f"array<struct<{', '.join(f'{field}: bigint' for field in _MATCH_FIELDS)}>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 20,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the doc_id and ``matches`` against ``benchmark`` (item_id, text) for each row of ``docs`` (doc_id, text).

    Each match contains ``item_id``, ``item_words``, the minimum word-level edit ``distance`` between the item and any
    span of the text, and ``end_word``, the exclusive end offset in words of the first such span. Matches are sorted by
    distance, then item ID. The maximum distance is ``error_percent`` of the item's word count, rounded down. Case,
    punctuation and whitespace differences do not count as edits.

    Texts and items that are null or contain no words yield no matches, as does an empty benchmark. Long texts are not
    truncated. Items are deduplicated; documents with null or duplicate IDs each keep their row. Other columns are
    ignored, and empty input returns no rows.
    """
    matched_df = _with_matches(
        docs.select("doc_id", "text"), benchmark, error_percent, block_bytes
    )
    return matched_df.select("record.doc_id", F.sort_array("matches").alias("matches"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 20,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` for which ``find_contamination`` finds a match, preserving all columns."""
    return (
        _with_matches(docs, benchmark, error_percent, block_bytes)
        .filter(F.size("matches") == 0)
        .select("record.*")
    )


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, error_percent: int, block_bytes: int
) -> DataFrame:
    """Return each row as a ``record`` struct alongside its ``matches``.

    Eagerly computes the benchmark size. If it exceeds one block, the corpus is scanned once per block so that no
    executor holds more than one at a time, and the matches are joined back to the documents on a digest of the text.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must lie between 0 and 99.")
    items_df = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    total_bytes = items_df.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    num_blocks = max(1, math.ceil(total_bytes / block_bytes))
    record = F.struct("*").alias("record")

    def broadcast_index(block_id: int) -> Broadcast:
        table = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).toArrow()
        return docs.sparkSession.sparkContext.broadcast(
            vars(PieceIndex.build(table, error_percent))
        )

    def find_matches(index: Broadcast) -> Column:
        return make_text_udf(partial(_search_index, index), _MATCHES_DDL)("text")

    if num_blocks == 1:
        return docs.select(record, find_matches(broadcast_index(0)).alias("matches"))
    digest = F.sha2("text", 256).alias("digest")
    block_matches = []
    for index in map(broadcast_index, range(num_blocks)):
        block_matches.append(
            materialize(
                docs.select(digest, F.explode(find_matches(index)).alias("match"))
            )
        )
        index.unpersist()
    matches = reduce(lambda acc, df: acc.union(df), block_matches).groupBy("digest")
    matches = Lookup(matches.agg(F.collect_set("match").alias("matches")), "digest")
    matched_df = matches.join_to(docs.select(digest, record), "left")
    return matched_df.select(
        "record", F.coalesce("matches", F.array()).alias("matches")
    )


def _search_index(index: Broadcast, texts: pa.Array) -> pa.Array:
    return PieceIndex(**index.value).search(texts)


class PieceIndex:
    """Index of one benchmark block: word hashes, plus sorted piece hashes, item indices and offsets per piece width."""

    def __init__(
        self,
        ids: list,
        words: np.ndarray,
        lengths: np.ndarray,
        budgets: np.ndarray,
        pieces: dict,
    ):
        self.ids = ids
        self.words = words
        self.lengths = lengths
        self.budgets = budgets
        self.pieces = pieces

    @classmethod
    def build(cls, items: pa.Table, error_percent: int) -> "PieceIndex":
        terms = split_terms(items["text"].combine_chunks())
        words, lengths = terms.hashes(), terms.counts
        max_edits = lengths * error_percent // 100
        num_pieces = np.minimum(max_edits + 1, lengths)
        item_idx = np.repeat(np.arange(len(num_pieces)), num_pieces)
        piece_idx = concat_ranges(np.zeros_like(num_pieces), num_pieces)
        starts = piece_idx * lengths[item_idx] // num_pieces[item_idx]
        ends = (piece_idx + 1) * lengths[item_idx] // num_pieces[item_idx]
        pieces = {}
        for width in np.unique(ends - starts).tolist():
            indices = np.flatnonzero(ends - starts == width)
            hashes = window_hashes(words, width)[
                segment_starts(lengths)[item_idx[indices]] + starts[indices]
            ]
            order = np.argsort(hashes)
            pieces[width] = (
                hashes[order],
                item_idx[indices][order],
                starts[indices][order],
            )
        return cls(items["item_id"].to_pylist(), words, lengths, max_edits, pieces)

    def search(self, texts: pa.Array) -> pa.Array:
        terms = split_terms(texts)
        words = terms.hashes()
        text_starts = segment_starts(terms.counts)
        item_starts = segment_starts(self.lengths)
        best_matches: list[dict[int, tuple]] = [{} for _ in terms.counts]
        for row, item_idx, start, end in self._stretches(words, terms.counts):
            pattern = self.words[
                item_starts[item_idx] : item_starts[item_idx] + self.lengths[item_idx]
            ].tolist()
            span = words[start:end].tolist()
            # Prefilter on word overlap: hits on a phrase shared by many items rarely have enough matching words nearby.
            if (
                sum(map(set(pattern).__contains__, span))
                < len(pattern) - self.budgets[item_idx]
            ):
                continue
            distance, match_end = min_substring_edit_distance(pattern, span)
            if distance <= self.budgets[item_idx] and (
                item_idx not in best_matches[row]
                or distance < best_matches[row][item_idx][0]
            ):
                best_matches[row][item_idx] = (
                    distance,
                    self.ids[item_idx],
                    len(pattern),
                    start + match_end - text_starts[row],
                )
        return pa.array(
            [list(matches.values()) for matches in best_matches], _MATCHES_ARROW_TYPE
        )

    def _piece_hits(self, words: np.ndarray) -> np.ndarray:
        """Return piece hits as a 3 x N array: position in ``words``, item index and offset within the item."""
        hits = [np.empty((3, 0), np.int64)]
        for width, (hashes, item_indices, offsets) in self.pieces.items():
            ngram_hashes = window_hashes(words, width)
            # A bitmap of hash prefixes filters out most n-grams before the binary search.
            prefix_bits = len(hashes).bit_length() + 5
            bitmap = np.zeros(1 << prefix_bits, bool)
            bitmap[hashes >> np.uint64(64 - prefix_bits)] = True
            positions = np.flatnonzero(
                bitmap[ngram_hashes >> np.uint64(64 - prefix_bits)]
            )
            first_match = np.searchsorted(hashes, ngram_hashes[positions])
            match_counts = (
                np.searchsorted(hashes, ngram_hashes[positions], "right") - first_match
            )
            piece_idx = concat_ranges(first_match, match_counts)
            hits.append(
                np.stack(
                    [
                        np.repeat(positions, match_counts),
                        item_indices[piece_idx],
                        offsets[piece_idx],
                    ]
                )
            )
        return np.concatenate(hits, axis=1)

    def _stretches(
        self, words: np.ndarray, word_counts: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield candidate spans as [row, item index, start, end], merging overlaps for the same row and item."""
        positions, item_idx, offsets = self._piece_hits(words)
        row = np.searchsorted(np.cumsum(word_counts), positions, "right")
        start = np.maximum(
            positions - offsets - self.budgets[item_idx],
            segment_starts(word_counts)[row],
        )
        end = np.minimum(
            positions - offsets + self.lengths[item_idx] + self.budgets[item_idx],
            np.cumsum(word_counts)[row],
        )
        current = None
        for span in np.stack([row, item_idx, start, end], axis=1)[
            np.lexsort((start, item_idx, row))
        ].tolist():
            if current and span[:2] == current[:2] and span[2] <= current[3]:
                current[3] = max(current[3], span[3])
                continue
            if current:
                yield current
            current = span
        if current:
            yield current


def min_substring_edit_distance(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, and its earliest end offset.

    Uses Myers (1999): each column of the distance matrix is encoded as two bit vectors marking the positive and
    negative vertical deltas. Python's arbitrary-precision integers support patterns of any length.
    """
    symbol_masks: dict = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    vert_pos = all_rows_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        eq_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((eq_mask & vert_pos) + vert_pos) ^ vert_pos) | eq_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        if distance < best[0]:
            best = distance, end
        horiz_pos = horiz_pos << 1
        horiz_neg = horiz_neg << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & all_rows_mask
        vert_neg = horiz_pos & diag_zero & all_rows_mask
    return best
