"""Toxicity severity scoring, using ordinal regression trained on labeled documents.

A document's features are the term frequencies of its hashed words and stems. Stems let the
inflected forms of an insult share a feature. Spark measures each feature's association with the
grade and scales the feature by that log odds ratio (Wang and Manning, ACL 2012). Features with no
statistically significant association get a scale of zero, which keeps the model sparse.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, log1p, sqrt, xxhash64

from shelfscope.llm.batches import (
    to_utf8_bytes,
    from_lists,
    hash_words,
    slice_batches,
    normalize_texts,
    sizes_to_offsets,
    load_broadcast_model,
    broadcast_model,
    to_lists,
)
from shelfscope.llm.documents import valid_utf8_text
from shelfscope.llm.ordinal import fit_ordinal, grade_probabilities
from shelfscope.sources.scratch import work_tables

MAX_GRADES = 32

# The number of hashed features, which also bounds the size of the broadcast model.
_NUM_FEATURES = 1 << 22
# Approximate a word's stem by its prefix, which avoids language-specific rules.
_STEM_LETTERS = 5
# Smoothing term added to a text's length, so that one word cannot dominate a very short text.
_PRIOR_WORDS = 50
# Z-score threshold for the mean grade of a feature's documents relative to all documents.
_MIN_EVIDENCE = 3.5


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with ascending ``grades``, ``thresholds`` between them, and shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray


def _compute_term_frequencies(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, feature index and frequency per 100 words of each word and stem."""
    tokenized = [text.split() for text in normalize_texts(texts)]
    lengths = np.array([len(words) for words in tokenized])
    encoded = pa.array(chain.from_iterable(tokenized), pa.string()).dictionary_encode()
    stems = pc.utf8_slice_codeunits(encoded.dictionary, 0, _STEM_LETTERS)
    # Invert stem hashes so that a stem does not collide with an identically spelled word.
    hashes = np.stack(
        [
            hash_words(to_utf8_bytes(encoded.dictionary)),
            ~hash_words(to_utf8_bytes(stems)),
        ]
    )
    buckets = (hashes % _NUM_FEATURES).astype(int)[:, encoded.indices.to_numpy()]
    flat_indices = np.repeat(np.arange(len(texts)) * _NUM_FEATURES, lengths) + buckets
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, features = np.divmod(flat_indices, _NUM_FEATURES)
    return rows, features, 100 * counts / (lengths[rows] + _PRIOR_WORDS)


def _to_dense(features: np.ndarray, values: np.ndarray) -> np.ndarray:
    dense = np.zeros(_NUM_FEATURES, np.float32)
    dense[features] = values
    return dense


def _build_vector_batch(
    grades: pa.Array, features: np.ndarray, values: np.ndarray, offsets: np.ndarray
):
    list_arrays = to_lists(features.astype(np.int32), offsets), to_lists(
        np.float32(values), offsets
    )
    return pa.record_batch([grades, *list_arrays], ["grade", "features", "values"])


def _featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 2 << 20):
        rows, features, values = _compute_term_frequencies(batch["text"])
        offsets = sizes_to_offsets(np.bincount(rows, minlength=len(batch)))
        yield _build_vector_batch(batch["grade"], features, values, offsets)


def _rescale(
    scales: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    dense_scales = _to_dense(*scales.value)
    for batch in batches:
        (features, offsets), (values, _) = map(
            from_lists, (batch["features"], batch["values"])
        )
        scaled = values * dense_scales[features]
        is_nonzero = scaled != 0
        yield _build_vector_batch(
            batch["grade"],
            features[is_nonzero],
            scaled[is_nonzero],
            sizes_to_offsets(is_nonzero)[offsets],
        )


def _compute_feature_scales(
    examples: DataFrame, grade_counts: dict[float, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features associated with the grade and their absolute log odds ratios."""
    min_grade = min(grade_counts)
    grade_range = max(grade_counts) - min(grade_counts)
    mean = sum(
        (grade - min_grade) / grade_range * n for grade, n in grade_counts.items()
    ) / sum(grade_counts.values())
    by_feature = examples.select("grade", explode("features").alias("feature")).groupBy(
        "feature"
    )
    totals = by_feature.agg(
        count("*").alias("n"),
        F.sum((col("grade") - min_grade) / grade_range).alias("bad"),
    )
    n, severity_sum = col("n"), col("bad")
    is_significant = F.abs(severity_sum - n * mean) > _MIN_EVIDENCE * sqrt(
        n * mean * (1 - mean)
    )
    log_odds_ratio = F.abs(
        log1p(severity_sum / mean) - log1p((n - severity_sum) / (1 - mean))
    )
    selected = (
        totals.filter(is_significant)
        .select("feature", log_odds_ratio.alias("scale"))
        .toArrow()
    )
    return selected["feature"].to_numpy(), selected["scale"].to_numpy()


def train_severity_model(
    documents: DataFrame,
    labels: DataFrame,
    grade_column: str = "toxic",
    max_examples: int = 50_000,
    l2_penalty: float = 1.0,
) -> SeverityModel:
    """Fit the model on a bounded sample of the labeled documents.

    Labels with nulls or without a matching document are ignored. Duplicate ids are resolved to
    the highest grade and the text that sorts last. With fewer than two distinct grades, the model
    always predicts the only grade, or 0 if there is none.

    Args:
        documents: ``doc_id`` and ``text``.
        labels: ``doc_id`` and a grade column with up to ``MAX_GRADES`` distinct numbers, where
            higher is more severe. A binary 0/1 label is treated as two grades.
        grade_column: the name of the grade column in ``labels``.
        max_examples: the maximum number of training documents; larger inputs are sampled by a
            hash of the id. The model is fitted on their sparse vectors on the driver.
        l2_penalty: the L2 (ridge) regularization strength.
    """
    spark = documents.sparkSession
    valid_labels = labels.select(
        "doc_id", col(grade_column).cast("double").alias("grade")
    ).dropna()
    highest_grades = valid_labels.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    matched_labels = highest_grades.join(
        documents.select("doc_id").distinct(), "doc_id"
    )
    schema = "grade double, features array<int>, values array<float>"
    with work_tables(spark) as stage:
        sample = stage(
            matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
        )
        grade_counts = dict(sample.groupBy("grade").count().take(MAX_GRADES + 1))
        if len(grade_counts) > MAX_GRADES:
            raise ValueError(
                f"The column {grade_column} has more than {MAX_GRADES} grades"
            )
        if len(grade_counts) < 2:
            empty = np.empty(0, int)
            return SeverityModel(
                np.array(list(grade_counts) or [0.0]), empty, empty, empty
            )

        sampled = documents.select("doc_id", "text").join(broadcast(sample), "doc_id")
        texts = sampled.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
        examples = stage(
            texts.select("grade", valid_utf8_text()).mapInArrow(_featurize, schema)
        )
        scales = spark.sparkContext.broadcast(
            _compute_feature_scales(examples, grade_counts)
        )
        matrix = examples.mapInArrow(partial(_rescale, scales), schema).toArrow()

    (flat_features, offsets), (values, _) = map(
        from_lists, (matrix["features"], matrix["values"])
    )
    features, columns = np.unique(flat_features, return_inverse=True)
    grades, ranks = np.unique(matrix["grade"].to_numpy(), return_inverse=True)
    rows = np.repeat(np.arange(len(matrix)), np.diff(offsets))
    weights, thresholds = fit_ordinal(rows, columns, values, ranks, l2_penalty)
    return SeverityModel(
        grades, thresholds, features, weights * _to_dense(*scales.value)[features]
    )


def _score_batches(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = load_broadcast_model(shared)
    weights = _to_dense(model.features, model.weights)
    for batch in slice_batches(batches, 2 << 20):
        rows, features, values = _compute_term_frequencies(batch["text"])
        scores = np.bincount(rows, values * weights[features], len(batch))
        probabilities = grade_probabilities(scores, model.thresholds)
        median_index = np.searchsorted(model.thresholds, scores)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "expected_severity": probabilities @ model.grades,
                "grade": model.grades[median_index],
                "toxic": median_index > 0,
                "probabilities": to_lists(
                    probabilities.ravel(), np.arange(len(batch) + 1) * len(model.grades)
                ),
            }
        )


def score_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Score each full text without a shuffle. Null or empty texts are scored with no features.

    Returns:
        ``doc_id``; ``expected_severity``, the mean grade under the model; ``grade``, the median
        grade, with ties going to the lower; ``toxic``, whether the median is above the lowest
        grade; and the ``probabilities`` of all grades, in ascending grade order.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model)
    texts = documents.select("doc_id", valid_utf8_text())
    score_schema = "expected_severity double, grade double, toxic boolean, probabilities array<double>"
    return texts.mapInArrow(
        partial(_score_batches, model_broadcast),
        f"{texts.drop('text').schema.toDDL()}, {score_schema}",
    )
