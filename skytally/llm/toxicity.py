"""Document toxicity scoring with weak supervision.

Lexicons and regex patterns act as labeling functions that vote on every document. The label model estimates their
accuracies and correlations from the votes, anchored by any available labels, and converts each document's votes into
a probability. A logistic regression is trained on these soft labels. Its features include all terms and stems of a
text as well as the hit counts, so it can generalize to words that only co-occur with lexicon entries. A document's
score depends only on its text.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DoubleType, StructType

from skytally.llm.label_model import LabelModel, fit_label_model, vote
from skytally.llm.lexicons import (
    PATTERNS,
    SEED_LEXICONS,
    Lexicons,
    count_lexicon_hits,
    mine_lexicons,
    extract_stems,
)
from skytally.llm.words import (
    Words,
    distinct,
    hash_strings,
    in_chunks,
    split_terms,
    make_text_udf,
    to_lists,
)
from skytally.operators.skew import Lookup
from skytally.workspace import materialize, materialize_and_count

_HASH_BITS = 14
_STEM_LENGTH = 5
# Each lexicon's density-based labeling function requires at least two hits and at least one hit per this many terms.
_TERMS_PER_HIT = 200
# L1 (lasso) penalty, as a multiple of the chance correlation between a feature and the target.
_L1_PENALTY = 0.5
_NEGLIGIBLE_WEIGHT = 1e-3
_ROWS_PER_TRAINING_TASK = 2000


class ToxicityModel(NamedTuple):
    """Trained toxicity classifier.

    ``voters`` lists the labeling function names in the same order as the label model's accuracies and correlations.
    """

    lexicons: Lexicons
    voters: list[str]
    label_model: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability, never null. Null is scored as empty text; long texts are not truncated."""
        lexicons, weights = self.lexicons, self.weights

        def compute_margins(texts: pa.Array) -> pa.Array:
            rows, features, values = _extract_sparse_features(lexicons, texts)
            return pa.array(
                np.bincount(rows, weights[features] * values, len(texts)), pa.float64()
            )

        return 1 / (
            1 + F.exp(-self.bias - make_text_udf(compute_margins, "double")(text))
        )


def train_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_mining_rows: int = 20_000,
    max_training_rows: int = 10_000,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on ``docs_df`` (doc_id, text) and ``labels_df`` (doc_id, toxic). Labels may be sparse or absent.

    Lexicons are mined from at most ``max_mining_rows`` labeled documents, and the classifier is trained on at most
    ``max_training_rows`` documents. Both are seeded samples. The label model is fitted to the votes on all documents.

    Labels with a null value, a null id or no matching document are ignored, and conflicting labels resolve to toxic.
    Documents with a null id are treated as unlabeled, and rows with the same id share a label. Other columns are
    ignored. If the input is empty or has no evidence of toxicity, the model scores all texts at or near 0.
    """
    labels_df = labels_df.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    labels_df = Lookup(
        labels_df.agg(F.max(F.col("toxic").cast("boolean")).cast("int").alias("toxic")),
        "doc_id",
    )
    texts = docs_df.select("doc_id", "text")
    lexicons = {
        **SEED_LEXICONS,
        **mine_lexicons(
            materialize(_sample_by_hash(labels_df.rows, texts, max_mining_rows, seed))
        ),
    }

    hits = make_text_udf(partial(_build_hit_lists, lexicons), "array<long>")("text")
    hits_df = labels_df.join_to(
        materialize(texts.select("doc_id", hits.alias("hits"))), "left"
    )
    votes = _build_vote_columns(lexicons, F.col("hits"))
    label_model = fit_label_model(
        hits_df, list(votes.values()), F.col("toxic"), correlated=True
    )

    target = F.coalesce(
        F.col("toxic").cast("double"), label_model.posterior(F.array(*votes.values()))
    )
    training_df = _sample_by_hash(
        hits_df.select("doc_id", target.alias("target")),
        texts,
        max_training_rows,
        seed + 1,
    )
    return ToxicityModel(
        lexicons, list(votes), label_model, *_fit_classifier(training_df, lexicons)
    )


def _sample_by_hash(
    labels_df: DataFrame, texts: DataFrame, limit: int, seed: int
) -> DataFrame:
    """Sample at most ``limit`` ids from ``labels_df`` and join them to ``texts``. The limit bounds the broadcast size.

    The ids with the lowest hashes are selected. The final selection runs in a single task, so a hash threshold first
    reduces the candidates to about twice the limit.
    """
    labels_df, id_hash = labels_df.where(F.col("doc_id").isNotNull()), F.xxhash64(
        F.lit(seed), "doc_id"
    )
    candidates_df = labels_df.where(
        id_hash / 2.0**64 + 0.5 <= 2 * limit / max(labels_df.count(), 1)
    ).orderBy(id_hash, *labels_df.columns)
    max_exprs = [F.max(name).alias(name) for name in labels_df.drop("doc_id").columns]
    return texts.join(
        F.broadcast(candidates_df.limit(limit).groupBy("doc_id").agg(*max_exprs)),
        "doc_id",
    )


def _count_hits(lexicons: Lexicons, texts: pa.Array, terms: Words) -> np.ndarray:
    """Return a hit count matrix with one row per text and a column for each lexicon, then each pattern."""
    pattern_hits = [
        pc.count_substring_regex(texts, pattern).to_numpy()
        for pattern in PATTERNS.values()
    ]
    return np.column_stack([count_lexicon_hits(terms, lexicons), *pattern_hits])


def _build_hit_lists(lexicons: Lexicons, texts: pa.Array) -> pa.Array:
    """Return one list per text containing its hit counts followed by its term count."""
    terms = split_terms(texts)
    counts = np.column_stack([_count_hits(lexicons, texts, terms), terms.counts])
    return to_lists(counts.ravel(), np.full(len(counts), counts.shape[1]))


def _build_vote_columns(lexicons: Lexicons, hits: Column) -> dict[str, Column]:
    term_count, votes = F.element_at(hits, -1), {}
    for index, name in enumerate([*lexicons, *PATTERNS]):
        votes[name] = vote(hits[index] > 0, term_count > 0)
        if name in lexicons:
            is_frequent = (hits[index] >= 2) & (
                hits[index] * _TERMS_PER_HIT >= term_count
            )
            votes[f"{name}, often"] = vote(is_frequent, term_count >= _TERMS_PER_HIT)
    return votes


def _extract_sparse_features(
    lexicons: Lexicons, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return features in COO format (row, feature, value): hashed term and stem indicators, then hit features."""
    terms = split_terms(texts)
    forms = terms.vocabulary, pc.coalesce(
        extract_stems(terms.vocabulary, _STEM_LENGTH), terms.vocabulary
    )
    buckets = [
        (hash_strings(form) >> np.uint64(64 - _HASH_BITS)).astype(np.int64)[terms.codes]
        for form in forms
    ]
    rows, features = np.divmod(
        distinct((terms.rows() << _HASH_BITS | np.stack(buckets)).ravel()),
        1 << _HASH_BITS,
    )
    hits = _count_hits(lexicons, texts, terms)
    hit_values = np.hstack(
        [
            np.log1p(hits),
            np.log1p(_TERMS_PER_HIT * hits / np.maximum(terms.counts, 1)[:, None]),
        ]
    )
    hit_rows, hit_features = np.nonzero(hit_values)
    return (
        np.concatenate([rows, hit_rows]),
        np.concatenate([features, hit_features + (1 << _HASH_BITS)]),
        np.concatenate([np.ones(len(rows)), hit_values[hit_rows, hit_features]]),
    )


def _fit_classifier(
    training_df: DataFrame, lexicons: Lexicons
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on (text, target) rows and return its weights and bias.

    Each row is expanded into a toxic example weighted by ``target`` and a non-toxic one weighted by ``1 - target``.
    """
    num_features = (1 << _HASH_BITS) + 2 * (len(lexicons) + len(PATTERNS))
    vector_type = to_arrow_type(VectorUDT())

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in in_chunks(batches):
            rows, features, values = _extract_sparse_features(
                lexicons, chunk["text"].fill_null("")
            )
            order = np.argsort(rows, kind="stable")
            lengths = np.bincount(rows, minlength=len(chunk))
            sparse_tags = np.zeros(len(chunk), np.int8)
            sizes = np.full(len(chunk), num_features, np.int32)
            entries = to_lists(features[order].astype(np.int32), lengths), to_lists(
                values[order], lengths
            )
            vectors = pa.StructArray.from_arrays(
                [sparse_tags, sizes, *entries], vector_type.names
            ).cast(vector_type)
            yield pa.record_batch({"features": vectors, "target": chunk["target"]})

    schema = StructType().add("features", VectorUDT()).add("target", DoubleType())
    features_df, num_rows = materialize_and_count(
        training_df.select("text", "target").mapInArrow(vectorize, schema)
    )
    if not num_rows:
        return np.zeros(num_features, np.float32), -math.inf
    label_and_weight = F.posexplode(F.array(1 - F.col("target"), "target")).alias(
        "label", "weight"
    )
    weighted_df = features_df.coalesce(
        math.ceil(num_rows / _ROWS_PER_TRAINING_TASK)
    ).select("features", label_and_weight)
    lasso = LogisticRegression(
        weightCol="weight",
        regParam=_L1_PENALTY / math.sqrt(num_rows),
        elasticNetParam=1,
        maxIter=40,
    )
    model = lasso.fit(weighted_df.where(F.col("weight") >= _NEGLIGIBLE_WEIGHT))
    return model.coefficients.toArray().astype(np.float32), model.intercept
