"""Detect license notices anywhere in a text, even when rewrapped or slightly reworded.

Texts and templates are represented as sequences of two-word shingles. Sliding windows of a text
are hashed into MinHash bands and looked up in an LSH index of all template windows. Each collision
is verified by computing the exact containment of the template's shingles in the nearby passage.

By the pigeonhole principle, a passage that differs from a template by a few word substitutions has
at least one window with a known minimum similarity to a template window. The number of bands is
derived from that similarity to keep the false negative rate within a given limit.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from re import finditer

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array

from shelfscope.llm.batches import (
    hash_shingles,
    hash_texts,
    hash_words,
    slice_batches,
    normalize_texts,
    odd_multipliers,
    concat_ranges,
    load_broadcast_model,
    broadcast_model,
)
from shelfscope.llm.documents import valid_utf8_text
from shelfscope.llm.license_texts import TEMPLATES, Template

# Limits the broadcast index to about 100 MB with the default settings.
MAX_TEMPLATE_WORDS = 200_000

_SHINGLE_WORDS = 2
_WINDOW_SHINGLES = 4
_ROWS_PER_BAND = 3
_FILTER_BITS = 18
# Maximum passage length relative to its template, allowing for inserted words.
_MAX_PASSAGE_LENGTH_RATIO = 1.25

_MATCH_TYPE = pa.struct(
    [
        ("license", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("containment", pa.float64()),
    ]
)


@dataclass(frozen=True)
class _ShingledTemplate:
    """A template's shingles. A match must contain ``needed`` of them within ``reach`` positions."""

    license: str
    shingles: frozenset[int]
    needed: int
    reach: int


def bands_needed(similarity: float, false_negative_rate: float) -> int:
    """Return the minimum number of LSH bands to meet ``false_negative_rate`` at ``similarity``."""
    if similarity == 1:
        return 1
    return math.ceil(
        math.log(false_negative_rate) / math.log1p(-(similarity**_ROWS_PER_BAND))
    )


def _window_shape(length: int, max_missing: int) -> tuple[int, int, float]:
    """Return window width, stride and minimum similarity with ``max_missing`` shingles missing."""
    width = min(length, _WINDOW_SHINGLES)
    stride = width // 2 if length > width else 1
    min_overlap = width - max_missing // ((length - stride + 1) // width)
    if min_overlap < 1:
        raise ValueError(
            "The containment is too low for a template to be found reliably"
        )
    return width, stride, min_overlap / (2 * width - min_overlap)


class _BandIndex:
    """MinHash LSH index over all windows of templates that share a window width and stride."""

    def __init__(
        self, width: int, stride: int, num_bands: int, templates: dict[int, np.ndarray]
    ):
        self._width, self._stride = width, stride
        self._orders = (
            odd_multipliers(num_bands * _ROWS_PER_BAND)
            .astype(np.uint32)
            .reshape(num_bands, -1)
        )
        windows = [self._windows(shingles, 1) for shingles in templates.values()]
        template_ids = np.repeat(list(templates), [w.shape[1] for w in windows]).astype(
            np.int32
        )
        self._tables = []
        for keys in self._keys(np.hstack(windows)):
            order = np.argsort(keys)
            prefilter = np.zeros(1 << _FILTER_BITS, bool)
            prefilter[keys >> (32 - _FILTER_BITS)] = True
            self._tables.append((prefilter, keys[order], template_ids[order]))

    def _windows(self, shingles: np.ndarray, stride: int) -> np.ndarray:
        """Return a matrix of shingle hashes with one column per sliding window."""
        count = max(len(shingles) - self._width + 1, 0)
        rows = [
            shingles[offset : offset + count : stride] for offset in range(self._width)
        ]
        return np.array(rows).astype(np.uint32)

    def _keys(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        for multipliers in self._orders:
            keys = np.zeros(windows.shape[1], np.uint32)
            for multiplier in multipliers:
                keys += (windows * multiplier).min(axis=0)
                keys *= multiplier
            yield keys

    def collisions(self, shingles: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (template ID, position) for each window sharing a band with a template window."""
        bands = self._keys(self._windows(shingles, self._stride))
        for keys, (prefilter, sorted_keys, template_ids) in zip(
            bands, self._tables, strict=True
        ):
            windows = np.flatnonzero(prefilter.take(keys >> (32 - _FILTER_BITS)))
            low, high = (
                np.searchsorted(sorted_keys, keys[windows], side)
                for side in ("left", "right")
            )
            positions = np.repeat(windows * self._stride, high - low)
            yield from zip(
                template_ids[concat_ranges(low, high)].tolist(),
                positions.tolist(),
                strict=True,
            )


def _build_index(
    templates: Sequence[Template], containment_percent: int, false_negative_rate: float
) -> tuple[list[_ShingledTemplate], list[_BandIndex]]:
    texts = normalize_texts(
        pa.array([template.text for template in templates], pa.string())
    )
    if sum(len(text.split()) for text in texts) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"The templates have more than {MAX_TEMPLATE_WORDS} words")
    shingled = []
    by_shape = defaultdict(dict)
    min_similarity = {}
    for template_id, (template, text) in enumerate(zip(templates, texts, strict=True)):
        shingles = hash_shingles(hash_words(text.split()), _SHINGLE_WORDS)
        if not len(shingles):
            raise ValueError(
                f"A template of {template.license} has fewer than two words"
            )
        distinct, counts = np.unique(shingles, return_counts=True)
        min_hits = -(-containment_percent * len(distinct) // 100)
        max_span = math.ceil(_MAX_PASSAGE_LENGTH_RATIO * len(shingles))
        shingled.append(
            _ShingledTemplate(
                template.license, frozenset(distinct.tolist()), min_hits, max_span
            )
        )
        width, stride, similarity = _window_shape(
            len(shingles), int(np.sort(counts)[min_hits:].sum())
        )
        by_shape[width, stride][template_id] = shingles
        min_similarity[width, stride] = min(
            similarity, min_similarity.get((width, stride), 1)
        )
    return shingled, [
        _BandIndex(
            *shape, bands_needed(min_similarity[shape], false_negative_rate), group
        )
        for shape, group in by_shape.items()
    ]


def _find_candidate_regions(
    collisions: set[tuple[int, int]],
    templates: list[_ShingledTemplate],
    offsets: list[int],
) -> list[list[int]]:
    """Return the regions to verify as [text ID, template ID, start, end], merging overlaps."""
    regions = []
    for template_id, pos in sorted(collisions):
        text_id = bisect_left(offsets, pos + 1) - 1
        max_span = templates[template_id].reach
        start = max(pos - max_span, offsets[text_id])
        end = min(pos + max_span, offsets[text_id + 1] - _SHINGLE_WORDS + 1)
        if (
            regions
            and regions[-1][:2] == [text_id, template_id]
            and regions[-1][3] >= start
        ):
            regions[-1][3] = end
        else:
            regions.append([text_id, template_id, start, end])
    return regions


def _find_passages(
    shingles: list[int], template: _ShingledTemplate
) -> Iterator[tuple[int, int, int]]:
    """Yield (matched shingle count, start word, end word) for passages meeting the threshold."""
    if len(template.shingles.intersection(shingles)) < template.needed:
        return
    hits = [pos for pos, shingle in enumerate(shingles) if shingle in template.shingles]
    for i, start in enumerate(hits):
        span_hits = hits[i : bisect_left(hits, start + template.reach, i)]
        first_seen = {shingles[pos]: pos for pos in reversed(span_hits)}
        if len(first_seen) >= template.needed:
            yield len(first_seen), start, max(first_seen.values()) + _SHINGLE_WORDS


def _select_best_matches(text: bytes, passages: list[tuple]) -> list[tuple]:
    """Resolve overlapping passages, preferring more matched shingles, then higher containment."""
    word_spans = [word.span() for word in finditer("[^ ]+", text.decode())]
    covered = np.zeros(len(word_spans), bool)
    matches = []
    for _, neg_containment, length, start, license_id in sorted(passages):
        if not covered[start : start + length].any():
            covered[start : start + length] = True
            matches.append(
                (
                    license_id,
                    word_spans[start][0],
                    word_spans[start + length - 1][1],
                    -neg_containment,
                )
            )
    return sorted(matches, key=lambda match: match[1])


def _scan_batches(
    index: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    templates, band_indexes = load_broadcast_model(index)
    # Small slices keep the windows in the CPU cache across all bands.
    for batch in slice_batches(batches, 1 << 18):
        texts = normalize_texts(batch["text"])
        word_hashes, offsets = hash_texts(texts)
        shingles = hash_shingles(word_hashes, _SHINGLE_WORDS)
        collisions = {
            hit
            for band_index in band_indexes
            for hit in band_index.collisions(shingles)
        }
        passages = defaultdict(list)
        for text_id, template_id, start, end in _find_candidate_regions(
            collisions, templates, offsets.tolist()
        ):
            template = templates[template_id]
            shift = start - offsets[text_id]
            for num_hits, first, last in _find_passages(
                shingles[start:end].tolist(), template
            ):
                containment = num_hits / len(template.shingles)
                passages[text_id].append(
                    (
                        -num_hits,
                        -containment,
                        last - first,
                        first + shift,
                        template.license,
                    )
                )
        matches = [
            _select_best_matches(text, passages[text_id]) if text_id in passages else []
            for text_id, text in enumerate(texts)
        ]
        yield pa.record_batch(
            [batch["doc_id"], pa.array(matches, pa.list_(_MATCH_TYPE))],
            ["doc_id", "matches"],
        )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    containment_percent: int = 85,
    false_negative_rate: float = 1e-4,
) -> DataFrame:
    """Find license notices in each full text, ignoring case, punctuation and line breaks.

    Null or empty text has no matches. Overlapping passages are resolved by most matched shingles,
    then highest containment, shortest length, earliest start and license name. The scan does not
    require a shuffle.

    Args:
        documents: DataFrame with ``doc_id`` and ``text`` columns.
        templates: templates of at least two words each and at most ``MAX_TEMPLATE_WORDS`` in total.
        containment_percent: minimum percentage of a template's shingles a passage must contain.
        false_negative_rate: maximum probability that the LSH lookup misses such a passage.

    Returns:
        A DataFrame with ``doc_id``; the sorted, distinct ``licenses``; and ``matches`` in text
        order, each with ``license``, ``start``, ``end`` (exclusive, in code points) and
        ``containment``.
    """
    index = _build_index(templates, containment_percent, false_negative_rate)
    broadcast = broadcast_model(documents.sparkSession, index)
    texts = documents.select("doc_id", valid_utf8_text())
    match_ddl = "struct<license string, start int, end int, containment double>"
    schema = f"{texts.drop('text').schema.toDDL()}, matches array<{match_ddl}>"
    licenses = sort_array(array_distinct("matches.license")).alias("licenses")
    return texts.mapInArrow(partial(_scan_batches, broadcast), schema).select(
        "doc_id", licenses, "matches"
    )
