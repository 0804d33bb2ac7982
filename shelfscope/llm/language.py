"""Span-level language identification for mixed-language text.

A word's script narrows its candidates to the languages written in that script. A character n-gram
model scores the word for each candidate, and the Viterbi algorithm finds the highest-scoring label
sequence for the full text, applying a penalty for each language switch.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct, when

from shelfscope.llm.batches import (
    slice_batches,
    sizes_to_offsets,
    load_broadcast_model,
    broadcast_model,
)
from shelfscope.llm.documents import valid_utf8_text
from shelfscope.llm.scripts import (
    MAX_NGRAM_LENGTH,
    NUM_SCRIPTS,
    TokenizedTexts,
    hash_ngrams,
    script_table,
    split_words,
)

UNDETERMINED = "und"

# Together, these limit the broadcast model to 128 MB.
MAX_LANGUAGES = 256
_HASH_BITS = 17

_NUM_BUCKETS = 1 << _HASH_BITS
_SLICE_BYTES = 3 << 20
_MIN_SCRIPT_SHARE = 0.02
_SMOOTHING = 0.01
# Caps how much a single word, such as a name or loanword, can penalize a candidate language.
_MAX_WORD_EVIDENCE = 6.0
_EXCLUDED_SCORE = -1e4

_SPAN_TYPE = pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]
)
_PREDICTION_TYPE = pa.struct(
    [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("spans", pa.list_(_SPAN_TYPE)),
    ]
)


@dataclass(frozen=True)
class LanguageModel:
    """Character n-gram model, with languages ordered by descending training word count.

    Attributes:
        languages: language labels.
        weights: log probability of each hashed n-gram, per language.
        writes: boolean mask of the scripts each language uses, indexed by script and language.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    writes: np.ndarray


def _count_features(
    table: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count features per language within a task, indexing n-gram buckets first, then scripts."""
    counts_by_language = defaultdict(lambda: np.zeros(_NUM_BUCKETS + NUM_SCRIPTS))
    for batch in slice_batches(batches, _SLICE_BYTES):
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            words = split_words(texts, table.value)
            counts = counts_by_language[language.as_py()]
            word_counts = np.bincount(words.entries)
            for word_ids, buckets in hash_ngrams(words, _HASH_BITS):
                counts[:_NUM_BUCKETS] += np.bincount(
                    buckets, word_counts[word_ids], _NUM_BUCKETS
                )
            counts[_NUM_BUCKETS:] += np.bincount(
                words.scripts, word_counts, NUM_SCRIPTS
            )
    for language, counts in counts_by_language.items():
        nonzero = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            [pa.repeat(language, len(nonzero)), nonzero, counts[nonzero]],
            ["lang", "feature", "uses"],
        )


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train a model on the full ``text`` of every row with a non-null ``lang``.

    Rows are not deduplicated. Languages whose texts contain no letters are skipped. Raises
    ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    labelled = documents.select("lang", valid_utf8_text()).filter(
        col("lang").isNotNull()
    )
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(
            f"The training documents have more than {MAX_LANGUAGES} languages"
        )
    table = documents.sparkSession.sparkContext.broadcast(script_table())
    partial_counts = labelled.mapInArrow(
        partial(_count_features, table), "lang string, feature int, uses double"
    )
    totals = partial_counts.groupBy("lang", "feature").agg(F.sum("uses").alias("uses"))
    language_stats = (
        totals.groupBy("lang")
        .agg(
            collect_list(struct("feature", "uses")).alias("features"),
            F.sum(when(col("feature") >= _NUM_BUCKETS, col("uses"))).alias("words"),
        )
        .toArrow()
        .sort_by([("words", "descending"), ("lang", "ascending")])
    )
    counts = np.zeros((len(language_stats), _NUM_BUCKETS + NUM_SCRIPTS), np.float32)
    for row, features in zip(counts, language_stats["features"], strict=True):
        feature_ids, feature_counts = features.values.flatten()
        row[feature_ids.to_numpy()] = feature_counts.to_numpy()
    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts, [_NUM_BUCKETS])
    )
    background = (
        _SMOOTHING
        * (ngram_freqs.sum(axis=0) + 1 / _NUM_BUCKETS)
        / (len(ngram_freqs) + 1)
    )
    return LanguageModel(
        tuple(language_stats["lang"].to_pylist()),
        np.log(ngram_freqs + background),
        (script_freqs >= _MIN_SCRIPT_SHARE).T,
    )


def _score_words(words: TokenizedTexts, model: LanguageModel) -> np.ndarray:
    """Score each vocabulary entry per language, relative to its best candidate language."""
    candidates = model.writes[words.scripts]
    scores = np.zeros(candidates.shape[::-1], np.float32)
    candidate_languages = np.flatnonzero(candidates.any(axis=0))
    for word_ids, buckets in hash_ngrams(words, _HASH_BITS):
        for language in candidate_languages:
            scores[language] += np.bincount(
                word_ids, model.weights[language][buckets], len(candidates)
            )
    # Normalize because each letter is counted once per n-gram length.
    scores = scores.T / MAX_NGRAM_LENGTH
    scores -= scores.max(axis=1, keepdims=True, where=candidates, initial=-np.inf)
    scores = np.where(
        candidates, np.maximum(scores, -_MAX_WORD_EVIDENCE), _EXCLUDED_SCORE
    )
    scores[~candidates.any(axis=1)] = 0
    return np.ascontiguousarray(scores)


def viterbi(
    scores: np.ndarray, word_ids: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> list[list[tuple[int, int, int]]]:
    """Return each text's best label sequence as runs of (start word, end word, language).

    The scores for word ``i`` are ``scores[word_ids[i]]``. Decoding is vectorized across texts, one
    word per step. The switch penalty is constant, so each language either extends its own path or
    switches from the best one.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    pos = offsets[longest_first]
    rows = np.arange(len(lengths))
    path_scores = np.zeros((len(pos), scores.shape[1]), scores.dtype)
    run_starts = np.repeat(pos[:, None], scores.shape[1], axis=1)
    best_languages, best_run_starts = np.empty((2, len(word_ids)), np.int64)
    for n in active_counts.tolist():
        if n < len(pos):
            pos = pos[:n]
            rows = rows[:n]
            path_scores = path_scores[:n]
            run_starts = run_starts[:n]
        np.copyto(run_starts, pos[:, None], where=path_scores < -switch_penalty)
        np.maximum(path_scores, -switch_penalty, out=path_scores)
        path_scores += scores.take(word_ids.take(pos), axis=0)
        best = path_scores.argmax(axis=1)
        path_scores -= path_scores[rows, best][:, None]
        best_languages[pos], best_run_starts[pos] = best, run_starts[rows, best]
        pos += 1

    paths = []
    for start, end in pairwise(offsets.tolist()):
        runs = []
        while end > start:
            runs.append(
                (int(best_run_starts[end - 1]), end, int(best_languages[end - 1]))
            )
            end = runs[-1][0]
        paths.append(runs[::-1])
    return paths


def _label_texts(
    texts: pa.Array, model: LanguageModel, table: np.ndarray, switch_penalty: float
) -> Iterator[tuple]:
    words = split_words(texts, table)
    scores = _score_words(words, model)
    letter_offsets = sizes_to_offsets(words.ends - words.starts)
    paths = [[]] * len(texts)
    if model.languages:
        paths = viterbi(scores, words.entries, words.offsets, switch_penalty)
    for runs in paths:
        letter_counts, weighted_counts = np.zeros((2, len(model.languages)))
        spans = []
        for start, end, language in runs:
            totals = scores.take(words.entries[start:end], axis=0).sum(
                axis=0, dtype=np.float64
            )
            odds = np.exp(totals - totals.max())
            size = letter_offsets[end] - letter_offsets[start]
            letter_counts[language] += size
            weighted_counts[language] += size * odds[language] / odds.sum()
            spans.append(
                (words.starts[start], words.ends[end - 1], model.languages[language])
            )
        if spans:
            dominant = letter_counts.argmax()
            yield model.languages[dominant], weighted_counts[
                dominant
            ] / letter_counts.sum(), spans
        else:
            yield UNDETERMINED, 0.0, []


def _label_batches(
    shared: Broadcast, switch_penalty: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model, table = load_broadcast_model(shared)
    for batch in slice_batches(
        batches, _SLICE_BYTES // (1 + len(model.languages) // 32)
    ):
        labels = list(_label_texts(batch["text"], model, table, switch_penalty))
        yield pa.record_batch(
            [batch["doc_id"], pa.array(labels, _PREDICTION_TYPE)], ["doc_id", "label"]
        )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Identify each document's languages from its full text alone, without a shuffle.

    Text that is null or has no letters is labelled ``und`` with a score of 0 and no spans, as is
    all text if the model has no languages. A word in a script that no language uses inherits the
    surrounding language. Ties go to the language with the most training words.

    Returns:
        A DataFrame with ``doc_id``; ``lang_pred``, the language with the most letters; ``score``,
        its fraction of the letters, weighted by its probability in each of its spans; and
        ``spans``, each with ``start``, ``end`` (exclusive, in code points) and ``lang``.
    """
    broadcast = broadcast_model(documents.sparkSession, (model, script_table()))
    texts = documents.select("doc_id", valid_utf8_text())
    label_ddl = "lang_pred string, score double, spans array<struct<start int, end int, lang string>>"
    schema = f"{texts.drop('text').schema.toDDL()}, label struct<{label_ddl}>"
    labelled = texts.mapInArrow(
        partial(_label_batches, broadcast, switch_penalty), schema
    )
    return labelled.select("doc_id", "label.*")
