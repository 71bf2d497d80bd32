"""Handwritten lexicons and regex patterns for detecting abusive text, plus lexicon mining from labeled documents."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.shingles import build_shingle_sets
from skytally.llm.words import (
    Words,
    distinct,
    in_chunks,
    concat_ranges,
    split_terms,
    segment_starts,
    make_text_udf,
    to_lists,
)
from skytally.operators.skew import Lookup

# A lexicon entry (cue) is either a term from ``split_terms`` or a stem: a prefix of longer terms followed by "*".
Lexicons = Mapping[str, Sequence[str]]

# Common abusive words. These only seed the labeling functions; each lexicon's reliability is learned.
SEED_LEXICONS: Lexicons = {
    "insults": "bastard bastards cretin dimwit idiot idiot* imbecil* jerk loser losers moron moron* scum".split(),
    "contempt": "brainless despicable disgusting dumb pathetic repulsive stupid vile worthless".split(),
    "profanity": "arsehol* asshol* bitch bitch* bullshit dickhead fuck fuck* shit shitty wanker".split(),
    "other languages": "abruti connard connasse salaud salope arschloch dummkopf trottel gilipollas pendej*".split(),
}
# RE2 patterns for abusive phrases.
PATTERNS = {
    "name-calling": r"(?i)\byou('re| are)? (such |just )?(an? )?(\w+ )?(idiot|moron|loser|fool|clown|joke|trash)s?\b",
    "threats": r"(?i)\b(kill yourself|drop dead|go to hell|shut up|i('ll| will) (kill|hurt|destroy) you)\b",
    "masked profanity": r"(?i)\b(f[*#@]{1,2}c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
    "shouting": r"([A-Z]{2,}[!,]* ){3}[A-Z]{2,}!",
}

_STEM_LENGTHS = range(3, 9)
_SIGNATURE_SHINGLES = 8
# Thresholds for mined cues: (minimum precision, minimum log-likelihood ratio against the base rate).
_CONFIDENCE_TIERS = {"sure": (0.9, 16.0), "likely": (0.75, 6.0)}


def extract_stems(terms: pa.Array, length: int) -> pa.Array:
    """Return each term's first ``length`` characters plus "*", or null if the term is no longer than ``length``."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(terms, 0, length), "*", ""
    )
    return pc.if_else(pc.greater(pc.utf8_length(terms), length), stems, None)


def count_lexicon_hits(terms: Words, lexicons: Lexicons) -> np.ndarray:
    """Count the matching terms for each text and lexicon."""
    cue_masks: dict[str, int] = {}
    for bit, cues in enumerate(lexicons.values()):
        cue_masks.update({cue: cue_masks.get(cue, 0) | 1 << bit for cue in cues})
    cues, masks = pa.array(cue_masks, pa.string()), np.array([*cue_masks.values(), 0])
    cue_indices = [
        pc.index_in(form, cues).fill_null(-1).to_numpy()
        for form in _expand_with_stems(terms.vocabulary)
    ]
    term_masks = np.bitwise_or.reduce(masks[cue_indices], axis=0)[terms.codes]
    rows, term_masks = terms.rows()[term_masks > 0], term_masks[term_masks > 0]
    hits = [
        np.bincount(rows[term_masks >> bit & 1 > 0], minlength=len(terms.counts))
        for bit in range(len(lexicons))
    ]
    return np.stack(hits, axis=1)


def mine_lexicons(examples: DataFrame, max_cues: int = 5000) -> Lexicons:
    """Find terms and stems that predict toxic rows in ``examples`` (doc_id, text, toxic), grouped by confidence tier.

    Each near-duplicate cluster counts as one document; otherwise all its rare words would look toxic. ``max_cues``
    limits the model size, keeping the cues with the highest log-likelihood ratio.
    """
    examples = _drop_near_duplicate_examples(examples).select("text", "toxic")
    toxic_count, total_count = examples.agg(F.sum("toxic"), F.count("*")).first()
    base_rate = ((toxic_count or 0) + 1) / (total_count + 2)
    cue_stats = examples.mapInArrow(
        _count_cues, "cue string, toxic long, total long"
    ).groupBy("cue")
    cue_stats = cue_stats.agg(
        (F.sum("toxic") / F.sum("total")).alias("precision"),
        F.sum("total").alias("total"),
    )

    def kl_divergence_term(observed: Column, expected: float) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)

    precision = F.col("precision")
    llr = F.col("total") * (
        kl_divergence_term(precision, base_rate)
        + kl_divergence_term(1 - precision, 1 - base_rate)
    )
    tiers = [
        F.when((precision >= min_precision) & (llr >= min_llr), name)
        for name, (min_precision, min_llr) in _CONFIDENCE_TIERS.items()
    ]
    candidates = cue_stats.withColumn("tier", F.coalesce(*tiers)).filter(
        F.col("tier").isNotNull() & (precision > base_rate)
    )
    top_cues = candidates.orderBy(llr.desc(), "cue").limit(max_cues).collect()
    return {
        f"{tier} {kind}": [
            row.cue
            for row in top_cues
            if row.tier == tier and row.cue.endswith("*") == (kind == "stems")
        ]
        for tier in _CONFIDENCE_TIERS
        for kind in ("terms", "stems")
    }


def _expand_with_stems(terms: pa.Array) -> list[pa.Array]:
    return [terms, *(extract_stems(terms, length) for length in _STEM_LENGTHS)]


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the toxic and total document frequency of each cue, per chunk."""
    for chunk in in_chunks(batches):
        terms = split_terms(chunk["text"])
        is_toxic = chunk["toxic"].to_numpy() > 0
        for form in map(pc.dictionary_encode, _expand_with_stems(terms.vocabulary)):
            codes = form.indices.fill_null(-1).to_numpy()[terms.codes]
            rows, codes = np.divmod(
                distinct((terms.rows() << 32 | codes)[codes >= 0]), 1 << 32
            )
            doc_counts = np.bincount(codes, minlength=len(form.dictionary))
            toxic_counts = np.bincount(codes[is_toxic[rows]], minlength=len(doc_counts))
            yield pa.record_batch(
                {"cue": form.dictionary, "toxic": toxic_counts, "total": doc_counts}
            ).filter(doc_counts > 0)


def _drop_near_duplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop documents that share most of their bottom-k shingle hashes with documents that have smaller ids."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        sets = build_shingle_sets(texts, 5)
        lengths = np.minimum(sets.sizes, _SIGNATURE_SHINGLES)
        return to_lists(
            sets.shingles[concat_ranges(segment_starts(sets.sizes), lengths)].view(
                np.int64
            ),
            lengths,
        )

    signatures = examples.select(
        "doc_id",
        make_text_udf(compute_signatures, "array<long>")("text").alias("signature"),
    )
    postings = signatures.select(
        F.explode_outer("signature").alias("mark"),
        "doc_id",
        F.size("signature").alias("marks"),
    )
    first_per_hash = (
        postings.groupBy("mark")
        .agg(F.min(F.struct("doc_id", "marks")).alias("first"))
        .select("first.*")
    )
    representatives = (
        first_per_hash.groupBy("doc_id", "marks")
        .count()
        .filter(2 * F.col("count") >= F.col("marks"))
    )
    return Lookup(representatives.select("doc_id"), "doc_id").join_to(
        examples, "left_semi"
    )
