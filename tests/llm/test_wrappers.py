import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skytally.llm import wrappers
from skytally.llm.html_tree import align_trees, parse_html
from tests.llm.corpus import make_pages_df, prose, with_clashing_columns

# The flat and nested layouts have no semantic markup to identify the article.
FLAT_LAYOUT = "<div>Welcome to our site</div><h1>{0}</h1>{1}<p>Tell your friends about us</p><div>All rights reserved</div>"
NESTED_LAYOUT = """
    <div class=a1><a href=/>Home</a> <a href=/x>{2}</a></div>
    <div class=b1><div class=c1><h1>{0}</h1><div class=d1>{1}<p>Tell your friends about us</p></div></div>
    <div class=e1><p>{3}</p><p>{2}</p></div></div><div class=f1>{2}</div>
"""
SEMANTIC_LAYOUT = """
    <header><h1>The site</h1></header><nav><ul><li>{2}</ul></nav><div class="cookie-notice">{2}</div>
    <main><article><header><h1>{0}</h1></header>{1}<div class=ad>{2}</div><form>{2}<input></form></article>
    <section id=comments><article><p>{2} {2} {2}</p></article></section></main><aside>{2}</aside><footer>{2}</footer>
"""


def blocks(markup):
    return [node.text for node in parse_html(markup).walk() if node.text]


def make_site_pages(layout, host, page_ids):
    """Yield (page row, expected article text) pairs for the given layout."""
    boilerplate = prose(random.Random(0), 600)
    for page_id in page_ids:
        rng = random.Random(page_id)
        headline, *paragraphs = prose(rng, 12 * rng.randint(4, 30)).splitlines()
        html = layout.format(
            headline,
            "".join(f"<p>{text}</p>" for text in paragraphs),
            prose(rng, 8),
            boilerplate,
        )
        yield (page_id, host and f"https://{host}/{page_id}", html), "\n\n".join(
            [headline, *paragraphs]
        )


def extract_article_texts(pages_df, wrappers_df=None):
    return {
        row.page_id: row.text
        for row in wrappers.extract_articles(pages_df, wrappers_df).collect()
    }


@pytest.mark.parametrize(
    "markup, expected",
    [
        ("<p> a \n\t b&nbsp;&amp;lt; &#x1F600;&copy </p><p> </p>", ["a b &lt; 😀©"]),
        ("<p><b>un<i>closed<br>line<p>next</P>tail", ["unclosed line", "next", "tail"]),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>x --><p>text',
            ["text"],
        ),
        ("<div title='a > b' class=text>1 < 2</div>", ["1 < 2"]),
        (
            "<ul><li>one<li>two<ul><li>inner</ul></ul><table><tr><td>a<td>b<tr><td>c",
            ["one", "two", "inner", *"abc"],
        ),
        (
            "<p>a <span class=ad>buy <span>it</span> now</span>b<svg/><button>c</button><i hidden>d</i>",
            ["a b"],
        ),
        ("<pre>x <span class=comment># why</span></pre>", ["x # why"]),
        (
            "<form><div class=with-sidebar><article><h1>a</h1><p>b</article></div></form>",
            ["a", "b"],
        ),
        ("<article class='post comments-open'><h1>a</h1><p>b</article>", ["a", "b"]),
        ("<div class=has-sidebar><h1>a</h1><p>" + "b" * 500, ["a", "b" * 500]),
        (
            "<div class=site-header><h1>a</h1><p>b</div><div class=post-header>c</div><h2 id=social-life>d",
            ["c", "d"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
        ("<p>cut off <a href='x", ["cut off"]),
        (
            f"<p>a&#{'9' * 5000};b&#{'0' * 5000}65;c&#{'0' * 5000};",
            ["a\ufffdbAc\ufffd"],
        ),
    ],
    ids=range(14),
)
def test_parse_html_extracts_text_blocks(markup, expected):
    assert blocks(markup) == expected


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <b> </b> <li> <td> </table> <a> </a> <br> <hr> x y".split()
        )
    )
)
def test_parse_html_preserves_text_and_order_for_any_tag_nesting(tokens):
    assert "".join(blocks("".join(tokens))).replace(" ", "") == "".join(
        token for token in tokens if token in "xy"
    )


def test_alignment_preserves_hierarchy_and_order_and_prefers_matching_text():
    a = parse_html("<div><p>one</p><p>same</p></div><h2>title</h2><p>moved</p>")
    b = parse_html(
        "<h2>early</h2><div><p>same</p><p>two</p><p>same</p><p>moved</p></div><h2>late</h2>"
    )
    pairs = {(left.text, right.text) for left, right in align_trees(a, b) if left.text}
    assert (
        pairs - {("one", "same"), ("one", "two")}
        == {("same", "same"), ("title", "late")}
        and len(pairs) == 3
    )


def test_extracts_articles_from_every_layout(spark, either_method):
    pages = [
        *make_site_pages(FLAT_LAYOUT, "a.example", range(60)),
        *make_site_pages(NESTED_LAYOUT, "B.example:80", range(60, 66)),
    ]
    pages += make_site_pages(SEMANTIC_LAYOUT, "c.example", range(70, 75))
    assert extract_article_texts(make_pages_df(spark, [row for row, _ in pages])) == {
        row[0]: article for row, article in pages
    }


def test_induced_wrapper_removes_unmarked_boilerplate(spark):
    (row, article), *training_pages = make_site_pages(
        FLAT_LAYOUT, "a.example", range(6)
    )
    wrappers_df = wrappers.induce_wrappers(
        make_pages_df(spark, [row for row, _ in training_pages])
    )
    assert (
        "All rights reserved" in extract_article_texts(make_pages_df(spark, [row]))[0]
    )
    assert extract_article_texts(make_pages_df(spark, [row]), wrappers_df) == {
        0: article
    }


def test_duplicate_pages_and_common_passages_are_not_boilerplate(spark):
    (row, article), *other_pages = make_site_pages(
        SEMANTIC_LAYOUT, "a.example", range(3)
    )
    duplicates = [(page_id, *row[1:]) for page_id in range(10, 50)]
    assert set(extract_article_texts(make_pages_df(spark, duplicates)).values()) == {
        article
    }
    assert (
        extract_article_texts(
            make_pages_df(spark, duplicates + [row for row, _ in other_pages])
        )[10]
        == article
    )

    quote_layout = SEMANTIC_LAYOUT.replace("{1}", "<p>A saying.</p>{1}")
    pages = [
        *make_site_pages(quote_layout, "a.example", range(10)),
        *make_site_pages(SEMANTIC_LAYOUT, "a.example", range(10, 20)),
    ]
    assert (
        sum(
            "A saying." in text
            for text in extract_article_texts(
                make_pages_df(spark, [row for row, _ in pages])
            ).values()
        )
        == 10
    )


def test_extraction_handles_edge_cases_and_empty_input(spark):
    paragraphs = [f"paragraph {i}" for i in range(30_000)]
    cases = [
        ((1, "http://a.example/", None), ""),
        ((2, "http://a.example/", ""), ""),
        ((None, "no url", "just text"), "just text"),
        ((4, "http://a.example/", "<nav>menu</nav><article></article>"), ""),
        (
            (5, "http://b.example/", "<p>" + "<p>".join(paragraphs)),
            "\n\n".join(paragraphs),
        ),
        (
            (5, "http://b.example/", "<p>" + "<p>".join(paragraphs[::-1])),
            "\n\n".join(paragraphs[::-1]),
        ),
        *make_site_pages(SEMANTIC_LAYOUT, None, [7, 7]),
    ]
    actual = wrappers.extract_articles(
        with_clashing_columns(make_pages_df(spark, [row for row, _ in cases]))
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (*row[:2], article) for row, article in cases
    )
    assert extract_article_texts(make_pages_df(spark, [])) == {}


def test_long_pages_with_alternating_blocks_are_not_truncated(spark):
    books = [[f"Block {i} of book {book}" for i in range(20_000)] for book in range(3)]
    bodies = [
        "".join(map("<h2>{}</h2><p>{}</p>".format, texts[::2], texts[1::2]))
        for texts in books
    ]
    rows = [
        (i, f"https://books.example/{i}", f"{body}<div>Free to read</div>")
        for i, body in enumerate(bodies)
    ]
    actual = (
        wrappers.extract_articles(make_pages_df(spark, rows))
        .orderBy("page_id")
        .collect()
    )
    assert [row.text.split("\n\n") for row in actual] == books


@pytest.mark.parametrize(
    "tags, count", [(["p"], 20), (["h2", "p"], 300)], ids=["alike", "mixed"]
)
def test_removes_boilerplate_within_long_block_sequence(spark, tags, count):
    articles = [
        [f"Block {i} of page {page_id}" for i in range(count)] for page_id in range(4)
    ]
    rows = []
    for page_id, texts in enumerate(articles):
        body = [
            "<{0}>{1}</{0}>".format(tags[i % len(tags)], text)
            for i, text in enumerate(texts)
        ]
        body.insert(count // 2, "<p>Tell your friends about us</p>")
        rows.append((page_id, f"https://long.example/{page_id}", "".join(body)))
    assert extract_article_texts(make_pages_df(spark, rows)) == dict(
        enumerate(map("\n\n".join, articles))
    )


def test_finds_article_among_many_similar_siblings(spark):
    teasers = "".join(
        f"<div><h3>Teaser</h3><h4>number {i}</h4></div>" for i in range(20)
    )
    text = " ".join(prose(random.Random(0), 300).split())
    markup = f"{teasers}<div><h1>Headline</h1><p>{text}</p></div>{teasers}"
    assert extract_article_texts(make_pages_df(spark, [(1, None, markup)])) == {
        1: f"Headline\n\n{text}"
    }


@pytest.mark.parametrize("seed", range(20))
def test_alignment_is_optimal_for_long_sibling_sequences(seed):
    rng = random.Random(seed)

    def generate_markup(count, depth=2):
        elements = []
        for tag in rng.choices(["div", "section"][: 1 + seed % 2], k=count):
            nested = depth and rng.random() < 0.1 * (seed % 4)
            inner = (
                generate_markup(rng.choice([1, 2, 3, 40]), depth - 1)
                if nested
                else rng.randrange(4**seed + 1)
            )
            elements.append(f"<{tag} class={rng.choice('aaaab')}>{inner}</{tag}>")
        return "".join(elements)

    def score_pair(a, b):
        return 1 + 2 * (a.name == b.name) + 2 * (a.mark == b.mark)

    def compute_optimal_score(a, b):
        scores = Counter()
        for i, left in enumerate(a.children):
            for j, right in enumerate(b.children):
                match_score = scores[i - 1, j - 1] + (
                    compute_optimal_score(left, right) if left.tag == right.tag else 0
                )
                scores[i, j] = max(scores[i - 1, j], scores[i, j - 1], match_score)
        return score_pair(a, b) + max(scores.values(), default=0)

    a = parse_html(generate_markup(50))
    b = parse_html(generate_markup(70))
    pairs = align_trees(a, b)
    assert (len(a.children), len(b.children)) == (50, 70)
    assert sum(score_pair(*pair) for pair in pairs) == compute_optimal_score(a, b)
    positions = {
        id(node): position
        for tree in (a, b)
        for position, node in enumerate(tree.walk())
    }
    for matched_positions in zip(
        *sorted((positions[id(left)], positions[id(right)]) for left, right in pairs)
    ):
        assert list(matched_positions) == sorted(set(matched_positions))
