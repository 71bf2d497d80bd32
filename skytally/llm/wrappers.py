"""Article extraction from web pages using per-host wrapper induction.

Each host's seed is a page with its most common layout. The host's other pages are aligned with the seed, and Spark
aggregates the match count, identical-text count and amount of variable text for each seed node. Nodes with constant
text form the template. The node containing the headline or most of the variable text is the content node; ads and
comments also vary, but sit outside it. Extraction aligns each page with the seed again.

Alignment runs within each partition and only partial aggregates are grouped by host, so skewed hosts are safe.
"""

import json
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.html_tree import Node, align_trees, parse_html
from skytally.llm.words import in_chunks, make_text_udf
from skytally.operators.skew import Lookup
from skytally.workspace import materialize

# A page with no distinct headline is a duplicate of the seed if they share at least this fraction of its text.
_DUPLICATE_THRESHOLD = 0.8
_LAYOUT_DEPTH = 4
# Minimum share of its parent's variable text for a child to be the content node, with and without the headline.
_SHARE_WITH_HEADLINE = 0.25
_SHARE_WITHOUT_HEADLINE = 0.6
_SEED_CACHE_SIZE = 1024

NodeWeightFn = Callable[[Node], int]


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    host = F.regexp_extract(
        url,
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)",
        1,
    )
    return F.nullif(F.lower(host), F.lit(""))


def induce_wrappers(
    pages: DataFrame, min_pages: int = 3, min_constant_share: float = 0.8
) -> DataFrame:
    """Induce a wrapper for each host in ``pages`` (url, html) that has multiple distinct pages.

    Returns ``host``, ``seed`` (a JSON tree), and ``template`` and ``content`` (seed node indices in document order).
    A node belongs to the template if its text is identical on at least ``min_pages`` pages, including the seed,
    and on at least ``min_constant_share`` of the pages that contain the node.
    """
    summarize_udf = make_text_udf(
        _summarize_pages, "outline string, layout long, slots long, nodes long"
    )
    host_pages = pages.select(extract_host("url").alias("host"), "html").dropna()
    outlines = materialize(
        host_pages.select("host", summarize_udf("html").alias("page")).select(
            "host", "page.*"
        )
    )
    layouts = outlines.filter(F.col("slots") > 0).groupBy("host", "layout", "slots")
    layouts = layouts.agg(
        F.count("*").alias("pages"),
        F.min(F.struct("nodes", "outline"))["outline"].alias("seed"),
    )
    seeds = Lookup(
        layouts.groupBy("host").agg(
            F.max(F.struct("pages", "slots", "seed"))["seed"].alias("seed")
        ),
        "host",
    )

    outlines_with_seed = seeds.join_to(outlines.select("host", "outline"))
    partial_sums = outlines_with_seed.mapInArrow(
        _compare_with_seeds,
        "host string, node int, matched long, same long, varying long",
    )
    is_constant = (F.sum("same") + 1 >= min_pages) & (
        F.sum("same") >= min_constant_share * F.sum("matched")
    )
    node_stats = partial_sums.groupBy("host", "node").agg(
        is_constant.alias("constant"), F.sum("varying").alias("varying")
    )
    host_stats = node_stats.groupBy("host").agg(
        F.sort_array(F.collect_list(F.when(F.col("constant"), F.col("node")))).alias(
            "template"
        ),
        F.collect_list(F.array("node", "varying")).alias("varying"),
    )
    content_index = F.arrow_udf(_find_content_indices, "int")("seed", "varying")
    return seeds.rows.join(host_stats, "host").select(
        "host", "seed", "template", content_index.alias("content")
    )


def extract_articles(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return page_id, url and the article ``text`` for each row of ``pages`` (page_id, url, html).

    ``wrappers`` may come from an earlier crawl; by default they are induced from ``pages``. Character references
    are decoded, whitespace within a block is collapsed, and blocks are joined by a blank line. If a page has no
    wrapper (e.g. a null url or a single-page host) or does not match it, the content node is selected using only
    that page's text.

    Null or empty html yields an empty string, malformed markup is parsed best-effort, and long pages are not
    truncated. Duplicate rows and rows with null or duplicate ids are preserved. Other columns are ignored.
    """
    wrappers = Lookup(induce_wrappers(pages) if wrappers is None else wrappers, "host")
    pages_with_wrapper = wrappers.join_to(
        pages.select("page_id", "url", "html", extract_host("url").alias("host")),
        "left",
    )
    return pages_with_wrapper.mapInArrow(
        _extract_article_batches,
        pages.select("page_id", "url", F.col("html").alias("text")).schema.toNullable(),
    )


def find_content_node(root: Node, weight: NodeWeightFn) -> Node:
    """Return the node containing the article, where ``weight`` gives each node's amount of variable text."""
    has_headline = partial(_has_headline, weight=weight)
    for tag in ("article", "main"):
        candidates = [node for node in root.walk() if node.tag == tag]
        candidates = [
            node
            for node in candidates
            if has_headline(node) or weight(node) >= _SHARE_WITH_HEADLINE * weight(root)
        ]
        if candidates:
            root = max(candidates, key=lambda node: (has_headline(node), weight(node)))
            break
    while root.tag != "article" and root.children and weight(root):
        headline_children = [child for child in root.children if has_headline(child)]
        best_child = max(headline_children or root.children, key=weight)
        has_direct_prose = (
            any(child.tag == "p" and weight(child) for child in root.children)
            and not headline_children
        )
        min_share = (
            _SHARE_WITH_HEADLINE if headline_children else _SHARE_WITHOUT_HEADLINE
        )
        if (
            not best_child.children
            or has_direct_prose
            or weight(best_child) < min_share * weight(root)
        ):
            break
        root = best_child
    return root


def _summarize_pages(markups: pa.Array) -> pa.Array:
    summaries = []
    for markup in markups.to_pylist():
        outline = parse_html(markup).outline()
        layout_paths = sorted(set(_iter_layout_paths(outline, _LAYOUT_DEPTH)))
        outline_json = json.dumps(outline, separators=(",", ":"))
        summaries.append(
            (
                outline_json,
                zlib.crc32(repr(layout_paths).encode()),
                len(layout_paths),
                outline_json.count("["),
            )
        )
    int_fields = dict.fromkeys(("layout", "slots", "nodes"), pa.int64())
    return pa.array(summaries, pa.struct({"outline": pa.string(), **int_fields}))


def _iter_layout_paths(outline: list, depth: int) -> Iterator[tuple[str, ...]]:
    """Yield the tag and name path of each node down to ``depth``. The set of paths defines a page's layout."""
    for child in outline[4:] if depth else ():
        yield from (
            (*child[:2], *path) for path in [(), *_iter_layout_paths(child, depth - 1)]
        )


def _make_cached_seed_parser() -> Callable[[str], list[Node]]:
    """Return an LRU-cached function that parses a seed's JSON into its nodes in document order."""
    return lru_cache(_SEED_CACHE_SIZE)(
        lambda seed: list(Node.from_outline(json.loads(seed)).walk())
    )


def _make_variable_text_weight(root: Node, constant_ids: set[int]) -> NodeWeightFn:
    """Return a function giving the amount of prose under a node, excluding leaves whose id is in ``constant_ids``."""
    weights: dict[int, int] = {}
    for node in reversed(list(root.walk())):
        leaf_weight = 0 if id(node) in constant_ids else node.prose
        weights[id(node)] = (
            sum(weights[id(child)] for child in node.children)
            if node.children
            else leaf_weight
        )
    return lambda node: weights[id(node)]


def _compare_with_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align pages with their seeds and yield each chunk's match statistics, summed by host and seed node."""
    parse_seed = _make_cached_seed_parser()
    count_fields = dict.fromkeys(("matched", "same", "varying"), pa.int64())
    row_type = pa.struct({"host": pa.string(), "node": pa.int32(), **count_fields})
    for chunk in in_chunks(batches, "outline"):
        partial_sums = defaultdict(lambda: [0, 0, 0])
        for row in chunk.to_pylist():
            seed_nodes, page = parse_seed(row["seed"]), Node.from_outline(
                json.loads(row["outline"])
            )
            aligned_pairs = align_trees(seed_nodes[0], page)
            constant_ids = {
                id(node)
                for seed_node, node in aligned_pairs
                if seed_node.mark and seed_node.mark == node.mark
            }
            weight = _make_variable_text_weight(page, constant_ids)
            if _is_seed_duplicate(page, weight):
                continue
            index_by_id = {
                id(seed_node): index for index, seed_node in enumerate(seed_nodes)
            }
            for seed_node, node in aligned_pairs:
                totals = partial_sums[row["host"], index_by_id[id(seed_node)]]
                totals[:] = (
                    totals[0] + 1,
                    totals[1] + (id(node) in constant_ids),
                    totals[2] + weight(node),
                )
        yield pa.RecordBatch.from_struct_array(
            pa.array(
                [(*key, *totals) for key, totals in partial_sums.items()], row_type
            )
        )


def _is_seed_duplicate(page: Node, varying: NodeWeightFn) -> bool:
    """Return whether a page duplicates the seed's article, which would make that article look like template text."""
    return (
        not _has_headline(page, varying)
        and page.prose - varying(page) >= _DUPLICATE_THRESHOLD * page.prose
    )


def _has_headline(node: Node, weight: NodeWeightFn) -> bool:
    return any(
        descendant.tag == "h1" and weight(descendant) for descendant in node.walk()
    )


def _find_content_indices(seeds: pa.Array, varying: pa.Array) -> pa.Array:
    def find_content_index(
        seed_nodes: list[Node], indexed_weights: list[list[int]]
    ) -> int:
        weights = {id(seed_nodes[index]): weight for index, weight in indexed_weights}
        content_node = find_content_node(
            seed_nodes[0], lambda node: weights.get(id(node), 0)
        )
        return next(
            index for index, node in enumerate(seed_nodes) if node is content_node
        )

    return pa.array(
        map(
            find_content_index,
            map(_make_cached_seed_parser(), seeds.to_pylist()),
            varying.to_pylist(),
        ),
        pa.int32(),
    )


def _extract_article_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parse_seed = _make_cached_seed_parser()

    def extract_text(
        html: str | None,
        seed: str | None,
        template: list[int] | None,
        content: int | None,
    ) -> str:
        page = parse_html(html or "")
        constant_ids = set()
        content_node = None
        if seed:
            seed_nodes = parse_seed(seed)
            matches = {
                id(seed_node): node
                for seed_node, node in align_trees(seed_nodes[0], page)
            }
            template_pairs = [
                (seed_nodes[index], matches.get(id(seed_nodes[index])))
                for index in template
            ]
            constant_ids = {
                id(node)
                for seed_node, node in template_pairs
                if node and node.mark == seed_node.mark
            }
            content_node = matches.get(id(seed_nodes[content]))
            content_node = (
                content_node
                if content_node and content_node.name == seed_nodes[content].name
                else None
            )
        return "\n\n".join(
            _iter_content_blocks(
                content_node
                or find_content_node(
                    page, _make_variable_text_weight(page, constant_ids)
                ),
                constant_ids,
            )
        )

    for chunk in in_chunks(batches, "html"):
        texts = [
            extract_text(**row)
            for row in chunk.select(["html", "seed", "template", "content"]).to_pylist()
        ]
        yield chunk.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _iter_content_blocks(node: Node, constant_ids: set[int]) -> Iterator[str]:
    """Yield the text blocks under a node, skipping template text and link-only lists and divs."""
    if node.text and id(node) not in constant_ids:
        yield node.text
    for child in node.children:
        if child.prose or child.tag not in ("div", "ol", "ul"):
            yield from _iter_content_blocks(child, constant_ids)
