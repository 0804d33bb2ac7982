"""Utilities for processing Arrow batches of text within a Spark task."""

import pickle
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

_ASCII_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a size-bounded model, using cloudpickle to include its class definitions."""
    return spark.sparkContext.broadcast(cloudpickle.dumps(model))


def load_broadcast_model(broadcast: Broadcast):
    """Deserialize a model that was broadcast with ``broadcast_model``."""
    return pickle.loads(broadcast.value)


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices of about ``target_bytes`` of ``text`` to limit memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        slice_ids = (np.cumsum(sizes) - sizes) // target_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
    # Python workers are reused across tasks, so release memory the JVM needs for the next stage.
    pa.default_memory_pool().release_unused()


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert an Arrow string array to a list of UTF-8 byte strings."""
    return texts.cast(pa.large_binary()).to_pylist()


def normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase the texts and replace each non-word character with one space."""
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return [
        text.translate(_ASCII_PUNCTUATION_TO_SPACE) for text in to_utf8_bytes(cleaned)
    ]


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def hash_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offset into it."""
    tokenized = [text.split() for text in texts]
    return hash_words(chain.from_iterable(tokenized)), sizes_to_offsets(
        [len(words) for words in tokenized]
    )


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each shingle of ``width`` consecutive word hashes."""
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= ODD_MULTIPLIER
    return hashes ^ (hashes >> np.uint64(32))


def odd_multipliers(count: int) -> np.ndarray:
    """Return deterministic odd multipliers that pseudorandomly permute well-mixed hashes."""
    return hash_words(b"order %d" % i for i in range(count)) | np.uint64(1)


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` into one array."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric Arrow list array into values and row offsets."""
    sizes = pc.list_value_length(lists).to_numpy()
    return pc.list_flatten(lists).to_numpy(), sizes_to_offsets(sizes)
