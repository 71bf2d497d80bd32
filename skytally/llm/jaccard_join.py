"""Group near-duplicate documents with an exact Jaccard similarity self-join on word n-grams.

Prefix trees verify every match (see ``prefix_tree``). The preceding steps co-locate candidate sets and introduce no
false negatives.

1. Deduplicate identical shingle sets, keeping a count of copies.
2. Prune sets with too many unique shingles (found in no other set) to reach the threshold.
3. Sort the shingles of the remaining sets in one global order, rarest first.
4. Group sets connected by shared prefix shingles into blocks. Matching sets always share a prefix shingle.
5. Pack blocks into tiles of a few hundred sets, splitting large blocks across tiles. Each tile builds one tree.
6. Emit one row per matched set from each tile, never the pairs, and merge those rows into connected components.
7. In large blocks, skip comparisons between sets that the first few tiles already connected, so the cost of a huge
   near-duplicate cluster is linear in its size.

Shingles are compared by 56-bit hashes and sets by 64-bit hashes. Shingles are shuffled in packed arrays, once per chunk
of documents containing them, so a passage shared by many documents does not cause task skew.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.prefix_tree import OrderedSets, find_similar_sets
from skytally.llm.shingles import SHINGLE_BITS, build_shingle_sets, sort_segments
from skytally.llm.words import (
    from_blobs,
    in_chunks,
    concat_ranges,
    segment_sums,
    segment_starts,
    make_text_udf,
    to_blobs,
    to_lists,
)
from skytally.operators.graphs import connected_components, label_components
from skytally.operators.skew import Lookup
from skytally.session import shuffle_partitions
from skytally.workspace import materialize, materialize_and_sum

TILE_SETS = 512

_SHINGLES_PER_GROUP = 500_000
_MIN_LANES = 256
# Step 2 samples part of the shingle hash range: the percentage a match is allowed to miss, plus this margin.
_WITNESS_MARGIN_PERCENT = 15
_SEVERAL_OWNERS = 0


def find_similarity_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    tile_sets: int = TILE_SETS,
    count_links: bool = False,
) -> DataFrame:
    """Return doc_id, n_shingles and component_id for each row of ``docs`` (doc_id, text).

    Two rows match when 100 * intersection >= ``percent`` * union for their sets of ``width``-word shingles.
    ``component_id`` is the smallest doc_id in the row's connected component, including its own. ``tile_sets`` controls
    tree size and does not affect results. ``count_links`` adds ``n_links``, the number of other rows that a row matches
    directly; this requires comparing all sets in a block, even those already connected.

    Null texts and texts without words have an empty set and match nothing. Long texts are not truncated. Rows with
    duplicate ids and fully duplicate rows are each evaluated on their own text. Rows with a null id match normally, but
    null never identifies a component. Other columns are ignored, and empty input returns no rows.
    """
    grouped = _assign_row_groups(docs, width, percent, tile_sets, count_links)
    n_links = [F.zeroifnull("n_links").alias("n_links")] if count_links else []
    return grouped.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        *n_links,
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest doc_id in each ``find_similarity_groups`` group, preserving all columns.

    Null ids sort last, a text hash breaks ties between equal ids, and rows with the same id and text are deduplicated.
    Texts without words form their own groups and are kept. Empty input returns no rows.
    """
    is_representative = F.coalesce(
        F.col("row_hash") == F.col("first_hash"), F.lit(True)
    ).alias("leads")
    key_counts = (
        _assign_row_groups(docs, width, percent)
        .groupBy(F.struct("doc_id", "row_hash").alias("key"), is_representative)
        .count()
    )
    duplicate_keys = Lookup(
        key_counts.filter(~F.col("leads") | (F.col("count") > 1)).drop("count"), "key"
    )
    records = docs.select(
        F.struct("doc_id", _row_hash()).alias("key"), F.struct("*").alias("record")
    )
    joined = duplicate_keys.join_to(records, "left")
    unique_docs = joined.filter(F.col("leads").isNull()).select("record.*")
    if duplicate_keys.rows.filter("leads").isEmpty():
        return unique_docs
    return unique_docs.union(
        joined.filter("leads").select("record.*").dropDuplicates(["doc_id", "text"])
    )


def _assign_row_groups(
    docs: DataFrame,
    width: int,
    percent: int,
    tile_sets: int = TILE_SETS,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's doc_id, row_hash and n_shingles, plus ``_summarize_components`` columns for matched rows."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive and percent between 1 and 100.")
    texts = docs.select("doc_id", "text")
    set_info_udf = make_text_udf(
        partial(_compute_set_ids_and_sizes, width), "set_id long, n_shingles long"
    )
    doc_sets = texts.select(
        "doc_id", _row_hash(), set_info_udf("text").alias("set")
    ).select("doc_id", "row_hash", "set.*")
    doc_sets, total_shingles = materialize_and_sum(doc_sets, F.col("n_shingles"))
    first_row = F.min(
        F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "row_hash")
    )
    sets = doc_sets.filter(F.col("n_shingles") > 0).groupBy("set_id")
    sets = sets.agg(
        first_row.alias("first"),
        F.count("*").alias("copies"),
        F.max("n_shingles").alias("size"),
    )

    candidates = _filter_candidate_sets(
        sets, texts, width, percent, _choose_bucket_count(total_shingles)
    )
    matches = _join_in_tiles(
        _order_tokens_by_frequency(candidates, texts, width, percent),
        percent,
        tile_sets,
        count_links,
    )
    return Lookup(_summarize_components(sets, matches), "set_id").join_to(
        doc_sets, "left"
    )


def _row_hash() -> Column:
    """Build a join key from doc_id and text. Joining on the id alone would fan out on null or duplicate ids."""
    return F.xxhash64("doc_id", "text").alias("row_hash")


def _compute_set_ids_and_sizes(width: int, texts: pa.Array) -> pa.Array:
    sets = build_shingle_sets(texts, width)
    return pa.StructArray.from_arrays(
        [sets.ids(), sets.sizes], ["set_id", "n_shingles"]
    )


def _choose_bucket_count(shingles: int) -> int:
    """Return the bucket count for counting shingles. A shingle's bucket (``lane``) is its hash modulo this count."""
    return max(_MIN_LANES, math.ceil(shingles / _SHINGLES_PER_GROUP))


def _pack_by_bucket(lane: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """Return one row per bucket, packing each column's values into a blob in input order."""
    order = np.argsort(
        lane.astype(np.min_scalar_type(lane.max(initial=0))), kind="stable"
    )
    bucket_ids, lengths = np.unique(lane, return_counts=True)
    packed = {
        name: to_blobs(values[order], lengths) for name, values in columns.items()
    }
    return {"lane": pa.array(bucket_ids, pa.int64()), **packed}


def _filter_candidate_sets(
    sets: DataFrame, texts: DataFrame, width: int, percent: int, num_buckets: int
) -> DataFrame:
    """Drop sets with too many unique shingles (found in no other set) to reach the similarity threshold.

    Sampled hashes are truncated to 32 bits within their bucket. Both truncation and sampling only part of the hash
    range can undercount unique shingles, but never overcount them.
    """
    sample_limit = np.uint64(
        2**SHINGLE_BITS * (100 - percent + _WITNESS_MARGIN_PERCENT) // 100
    )

    def sample_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in in_chunks(batches):
            chunk_sets = build_shingle_sets(chunk["text"], width)
            in_sample = chunk_sets.shingles < sample_limit
            hashes, owners = _find_unique_owners(
                chunk_sets.shingles[in_sample],
                np.repeat(chunk_sets.ids(), chunk_sets.sizes)[in_sample],
            )
            local_hashes, bucket_ids = np.divmod(hashes, np.uint64(num_buckets))
            yield pa.record_batch(
                _pack_by_bucket(
                    bucket_ids, witnesses=local_hashes.astype(np.uint32), owners=owners
                )
            )

    def count_unique_shingles(lane: pa.Table) -> pa.Table:
        _, owners = _find_unique_owners(
            from_blobs(lane["witnesses"], np.uint32)[0],
            from_blobs(lane["owners"], np.int64)[0],
        )
        return pa.table(
            np.unique(owners[owners != _SEVERAL_OWNERS], return_counts=True),
            ["set_id", "private"],
        )

    samples = texts.select("text").mapInArrow(
        sample_shingles, "lane long, witnesses binary, owners binary"
    )
    unique_counts = samples.groupBy("lane").applyInArrow(
        count_unique_shingles, "set_id long, private long"
    )
    unique_counts = unique_counts.groupBy("set_id").agg(
        F.sum("private").alias("private")
    )
    max_overlap = F.col("size") - F.coalesce("private", F.lit(0))
    return sets.join(unique_counts.hint("merge"), "set_id", "left").filter(
        100 * max_overlap >= percent * F.col("size")
    )


def _find_unique_owners(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and each key's owner, or ``_SEVERAL_OWNERS`` if it has more than one."""
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] + 1))
    min_owners = np.minimum.reduceat(owners, starts)
    max_owners = np.maximum.reduceat(owners, starts)
    return keys[starts], np.where(min_owners == max_owners, min_owners, _SEVERAL_OWNERS)


def _order_tokens_by_frequency(
    sets: DataFrame, texts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return set_id, copies, size, the ``tokens`` shared with other sets (rarest first) and the blocking columns.

    Sets are hash-partitioned into packs. Each pack shuffles its distinct shingles to their buckets and receives their
    frequency classes in the same order. A token is a shingle with its class in the high byte. Within a pack, sets that
    share a prefix token get the same ``anchor``, and only the first of them lists that token in its ``prefix``.
    """
    set_lookup = Lookup(
        sets.select("first.row_hash", "set_id", "copies", "size"), "row_hash"
    )
    total_shingles = set_lookup.rows.agg(F.sum("size")).first()[0] or 0
    num_buckets = _choose_bucket_count(total_shingles)
    num_packs = max(
        shuffle_partitions(sets.sparkSession),
        math.ceil(total_shingles / _SHINGLES_PER_GROUP),
    )

    def extract_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in in_chunks(batches):
            chunk_sets = build_shingle_sets(chunk["text"], width)
            rows = chunk.drop_columns("text").append_column(
                "shingles", chunk_sets.blobs()
            )
            yield _deduplicate_sets(
                rows.filter(chunk_sets.ids() == chunk["set_id"].to_numpy())
            )

    def count_shingles(pack: pa.Table) -> pa.Table:
        hashes, counts = np.unique(
            from_blobs(_deduplicate_sets(pack)["shingles"], np.uint64)[0],
            return_counts=True,
        )
        rows = pa.table(
            _pack_by_bucket(
                hashes % np.uint64(num_buckets),
                shingles=hashes,
                counts=counts.astype(np.uint32),
            )
        )
        return rows.append_column("pack", pa.repeat(pack["pack"][0], len(rows)))

    pack_id = F.pmod("set_id", F.lit(num_packs)).alias("pack")
    packed = set_lookup.join_to(texts.select(_row_hash(), "text"))
    packed = packed.select(pack_id, "set_id", "copies", "text")
    packed = packed.mapInArrow(
        extract_shingle_sets, "pack long, set_id long, copies long, shingles binary"
    ).groupBy("pack")
    partial_counts = packed.applyInArrow(
        count_shingles, "lane long, shingles binary, counts binary, pack long"
    )
    classes = partial_counts.groupBy("lane").applyInArrow(
        _compute_frequency_classes, "pack long, lane long, classes binary"
    )
    return packed.cogroup(classes.groupBy("pack")).applyInArrow(
        lambda pack, frequency_classes: _order_pack_tokens(
            pack, frequency_classes, num_buckets, percent
        ),
        "set_id long, copies long, size long, tokens binary, prefix array<long>, anchor long",
    )


def _deduplicate_sets[Rows: (pa.Table, pa.RecordBatch)](rows: Rows) -> Rows:
    return rows.take(np.unique(rows["set_id"].to_numpy(), return_index=True)[1])


def _compute_frequency_classes(lane: pa.Table) -> pa.Table:
    """Return the log-scaled number of sets containing each of a pack's shingles; 0 means exactly one set."""
    shingles, lengths = from_blobs(lane["shingles"], np.uint64)
    inverse = np.unique(shingles, return_inverse=True)[1]
    frequencies = np.bincount(inverse, from_blobs(lane["counts"], np.uint32)[0])
    classes = np.minimum(255, np.ceil(6 * np.log2(frequencies))).astype(np.uint8)
    return lane.select(["pack", "lane"]).append_column(
        "classes", to_blobs(classes[inverse], lengths)
    )


def _order_pack_tokens(
    pack: pa.Table, frequency_classes: pa.Table, num_buckets: int, percent: int
) -> pa.Table:
    pack = _deduplicate_sets(pack)
    shingles, sizes = from_blobs(pack["shingles"], np.uint64)
    hashes, inverse = np.unique(shingles, return_inverse=True)
    classes = np.empty(len(hashes), np.uint64)
    bucket_order = np.argsort(hashes % np.uint64(num_buckets), kind="stable")
    classes[bucket_order] = from_blobs(
        frequency_classes.sort_by("lane")["classes"], np.uint8
    )[0]
    is_shared = classes[inverse] > 0
    lengths = segment_sums(is_shared, sizes)
    tokens = sort_segments(
        (classes[inverse] << np.uint64(SHINGLE_BITS) | shingles)[is_shared], lengths
    )
    # Prefix filter: a match shares at least k = ceil(size * percent / 100) tokens, so one precedes the last k - 1.
    prefix_lengths = np.maximum(0, lengths - (percent * sizes + 99) // 100 + 1)
    prefixes, anchors = _link_prefixes_within_pack(
        tokens[concat_ranges(segment_starts(lengths), prefix_lengths)], prefix_lengths
    )
    blocking_columns = {"prefix": prefixes, "anchor": pack["set_id"].take(anchors)}
    columns = {"size": sizes, "tokens": to_blobs(tokens, lengths), **blocking_columns}
    return pa.table(
        {"set_id": pack["set_id"], "copies": pack["copies"], **columns}
    ).filter(prefix_lengths > 0)


def _link_prefixes_within_pack(
    prefixes: np.ndarray, lengths: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return each set's prefix tokens not seen in an earlier prefix, and the first set in its connected component."""
    set_indices = np.repeat(np.arange(len(lengths)), lengths)
    _, first_positions, inverse = np.unique(
        prefixes, return_index=True, return_inverse=True
    )
    first_set_indices = set_indices[first_positions][inverse]
    is_first = set_indices == first_set_indices
    deduped_prefixes = to_lists(
        prefixes[is_first].view(np.int64), segment_sums(is_first, lengths)
    )
    return deduped_prefixes, label_components(
        len(lengths), set_indices, first_set_indices
    )


def _join_in_tiles(
    ordered_sets: DataFrame, percent: int, tile_sets: int, count_links: bool
) -> DataFrame:
    """Return one row per tile and matched set: set_id, its tile-local component ``leader`` and its ``links`` count."""
    load = F.greatest(F.lit(1 / tile_sets), F.col("size") / _SHINGLES_PER_GROUP)
    ordered_sets, total_load = materialize_and_sum(ordered_sets, load)
    postings = ordered_sets.select(
        F.explode("prefix").alias("token"), F.col("set_id").alias("a")
    )
    cross_pack_edges = postings.join(
        postings.groupBy("token").agg(F.min("a").alias("b")), "token"
    ).select("a", "b")
    blocks = connected_components(
        cross_pack_edges.union(ordered_sets.select("set_id", "anchor"))
        .filter("a != b")
        .distinct()
    )

    # Bins are half full on average. Oversized bins are split into partitions, and each pair of partitions is a tile.
    num_bins = max(1, math.ceil(2 * total_load))
    binned = blocks.select(
        F.col("node").alias("set_id"), F.pmod("leader", F.lit(num_bins)).alias("bin")
    )
    binned = materialize(
        binned.join(ordered_sets.select("set_id", load.alias("load")), "set_id")
    )
    num_parts, part = F.col("parts"), F.col("part")
    assignments = binned.join(
        binned.groupBy("bin").agg(F.ceil(F.sum("load")).alias("parts")), "bin"
    )
    assignments = Lookup(
        assignments.withColumn("part", F.pmod(F.xxhash64("set_id"), num_parts)),
        "set_id",
    )
    if count_links:
        return _join_parts(
            assignments.join_to(ordered_sets),
            F.sequence(F.lit(0), num_parts - 1),
            percent,
        )

    adjacent_parts = F.array_distinct(
        F.array(F.pmod(part - 1, num_parts), part, F.pmod(part + 1, num_parts))
    )
    matches = _join_parts(assignments.join_to(ordered_sets), adjacent_parts, percent)
    pending_sets = assignments.rows.filter(num_parts > F.size(adjacent_parts))
    if pending_sets.isEmpty():
        return matches
    repartitioned = Lookup(
        _partition_by_largest_component(pending_sets, matches), "set_id"
    ).join_to(ordered_sets)
    return matches.union(
        _join_parts(repartitioned, F.sequence(F.lit(0), F.col("partners") - 1), percent)
    )


def _partition_by_largest_component(sets: DataFrame, matches: DataFrame) -> DataFrame:
    """Assign each set a new ``part`` within its bin, to be compared with partitions 0 to ``partners`` - 1.

    Sets outside a bin's largest component take the first partitions and are compared with all partitions. Sets inside
    it are compared only with those outside.
    """
    labeled = sets.join(
        _find_component_representatives(matches), "set_id", "left"
    ).withColumn("leader", F.coalesce("leader", "set_id"))
    labeled = materialize(labeled.select("set_id", "bin", "load", "leader"))
    component_sizes = labeled.groupBy("bin", "leader").count()
    largest = component_sizes.groupBy("bin").agg(
        F.max(F.struct("count", "leader")).alias("largest")
    )
    labeled = labeled.join(largest, "bin")
    in_largest = F.col("leader") == F.col("largest.leader")
    loads = {
        "outer": F.when(~in_largest, F.col("load")),
        "inner": F.when(in_largest, F.col("load")),
    }
    part_counts = labeled.groupBy("bin").agg(
        *(F.ceil(F.sum(load)).alias(side) for side, load in loads.items())
    )
    num_outer = F.col("outer")
    num_inner = F.col("inner")
    set_hash = F.xxhash64("set_id")
    return labeled.join(part_counts.filter(num_outer > 0), "bin").select(
        "set_id",
        "bin",
        F.when(in_largest, num_outer + F.pmod(set_hash, num_inner))
        .otherwise(F.pmod(set_hash, num_outer))
        .alias("part"),
        F.when(in_largest, num_outer)
        .otherwise(num_outer + num_inner)
        .alias("partners"),
    )


def _join_parts(placed: DataFrame, partners: Column, percent: int) -> DataFrame:
    """Replicate each set to the tiles pairing its ``part`` with ``partners``, and run the similarity join per tile."""
    tiled = placed.select(
        "bin",
        "part",
        "set_id",
        "copies",
        "size",
        "tokens",
        F.explode(partners).alias("other"),
    )
    tiled = tiled.withColumns(
        {
            "stored_part": F.least("part", "other"),
            "probe_part": F.greatest("part", "other"),
        }
    )
    tiles = tiled.groupBy("bin", "stored_part", "probe_part")
    return materialize(
        tiles.applyInArrow(
            lambda tile: _join_tile(tile, percent),
            "set_id long, leader long, links long",
        )
    )


def _find_component_representatives(matches: DataFrame) -> DataFrame:
    """Map each matched set to the representative (``leader``) of its connected component across all tiles."""
    edges = matches.select(
        F.col("set_id").alias("a"), F.col("leader").alias("b")
    ).distinct()
    return connected_components(edges).withColumnRenamed("node", "set_id")


def _join_tile(tile: pa.Table, percent: int) -> pa.Table:
    ids, copies, sizes, part = (
        tile[name].to_numpy() for name in ("set_id", "copies", "size", "part")
    )
    tokens, lengths = from_blobs(tile["tokens"], np.uint64)
    tokens = np.unique(tokens, return_inverse=True)[1]
    build_part = tile["stored_part"][0].as_py()
    probe_part = tile["probe_part"][0].as_py()
    build_rows = np.flatnonzero(part == build_part)
    probe_rows = np.flatnonzero(part == probe_part)

    def select_sets(rows: np.ndarray) -> OrderedSets:
        return OrderedSets(
            tokens[concat_ranges(segment_starts(lengths)[rows], lengths[rows])],
            lengths[rows],
            sizes[rows],
        )

    adjacency = np.zeros((len(ids), len(ids)), bool)
    for build_index, probe_indices in find_similar_sets(
        select_sets(build_rows), select_sets(probe_rows), percent
    ):
        adjacency[build_rows[build_index], probe_rows[probe_indices]] = True
    np.fill_diagonal(adjacency, False)
    link_counts = (adjacency | adjacency.T) @ copies
    representatives = ids[label_components(len(ids), *np.nonzero(adjacency))]
    return pa.table(
        {"set_id": ids, "leader": representatives, "links": link_counts}
    ).filter(link_counts > 0)


def _summarize_components(sets: DataFrame, matches: DataFrame) -> DataFrame:
    """Return set_id, n_links and the id and hash of the component's first row, for sets whose rows have a match."""
    link_counts = matches.groupBy("set_id").agg(F.sum("links").alias("links"))
    members = sets.join(link_counts, "set_id", "left").join(
        _find_component_representatives(matches), "set_id", "left"
    )
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    members = members.select(
        "set_id",
        "first",
        F.coalesce("leader", "set_id").alias("leader"),
        n_links.alias("n_links"),
    )
    members = materialize(members.filter(F.col("n_links") > 0))
    components = members.groupBy("leader").agg(F.min("first").alias("first"))
    components = components.selectExpr(
        "leader", "first.doc_id AS component_id", "first.row_hash AS first_hash"
    )
    return members.join(components, "leader").select(
        "set_id", "component_id", "first_hash", "n_links"
    )
