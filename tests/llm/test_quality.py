import random
from collections import Counter

from skytally.llm import quality
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    prose,
    generate_prose_words,
    words_of,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
# Each function builds deliberately low-quality text from a list of words.
JUNK_GENERATORS = [
    lambda words: " ".join(f"{word}###" for word in words),
    lambda words: " | ".join(word for word in words if len(word) > 3),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
]


def compute_reference_metrics(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def assert_metrics_match(docs, rows):
    actual = quality.assess_quality(docs).select(*BASE_COLUMNS).collect()
    assert Counter(map(tuple, actual)) == Counter(
        compute_reference_metrics(*row[:2]) for row in rows
    )


def get_kept_doc_ids(spark, texts):
    assessed_df = quality.assess_quality(make_documents_df(spark, enumerate(texts)))
    return sorted(row.doc_id for row in assessed_df.collect() if row.kept)


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = [*"aab#😀<\t\r\u00a0", " ", " ", "\n", "a b\n"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(300))))
        for doc_id in range(300)
    ]
    assert_metrics_match(make_documents_df(spark, rows), rows)


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(n_repeated, n_unique):
        return " ".join(
            [*map(str, range(n_repeated // 2))] * 2 + [f"w{i}" for i in range(n_unique)]
        )

    texts = [make_text(0, 49), make_text(0, 50), make_text(50, 50), make_text(50, 49)]
    actual = sorted(
        quality.assess_quality(make_documents_df(spark, enumerate(texts))).collect()
    )
    assert [row.base_failed for row in actual] == [True, False, False, True]
    assert not actual[0].kept and not actual[3].kept


def test_drops_junk_but_keeps_documents_failing_one_rule(spark):
    rng = random.Random(1)
    clean = [prose(rng, rng.randint(60, 400)) for _ in range(300)]
    borderline = [prose(rng, 120).replace(".", "") for _ in range(19)]
    repeated_line = prose(rng, 12)
    borderline.append(
        f"{repeated_line}\n{' '.join(generate_prose_words(rng, 40))}.\n{repeated_line}"
    )
    junk = [
        make_junk(generate_prose_words(rng, 150)) for make_junk in JUNK_GENERATORS * 15
    ]
    assert get_kept_doc_ids(spark, clean + borderline + junk) == list(range(320))
    filtered_df = quality.drop_low_quality(
        make_documents_df(spark, enumerate(clean + borderline + junk))
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(320))


def test_filtering_is_stable_across_junk_ratios(spark):
    rng = random.Random(2)
    clean = [prose(rng, rng.randint(50, 300)) for _ in range(500)]
    junk = [
        make_junk(generate_prose_words(rng, rng.randint(100, 200)))
        for make_junk in JUNK_GENERATORS * 100
    ]
    assert get_kept_doc_ids(spark, clean) == list(range(500))
    assert get_kept_doc_ids(spark, clean[:30] + junk) == list(range(30))
    assert get_kept_doc_ids(spark, clean[:100] + junk[:10] + junk[:1] * 400) == list(
        range(100)
    )
    assert get_kept_doc_ids(spark, clean + junk[:3]) == list(range(500))
    assert get_kept_doc_ids(spark, junk) == []


def test_handles_edge_case_and_empty_tables(odd_docs, no_docs):
    assert_metrics_match(odd_docs, EDGE_CASE_DOCUMENTS)
    filtered_df = quality.drop_low_quality(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        [4, 4, 5, None, 2**63 - 1]
    )
    assert (
        quality.assess_quality(no_docs).collect()
        == quality.drop_low_quality(no_docs).collect()
        == []
    )
