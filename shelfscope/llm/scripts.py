"""Word tokenization by Unicode script, and character n-gram hashing."""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfscope.llm.batches import ODD_MULTIPLIER, sizes_to_offsets

# The main Unicode blocks of widely used scripts. All other letters share one fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_NO_LETTER, _MARK, _OTHER_SCRIPT = 0, 1, 2
NUM_SCRIPTS = _OTHER_SCRIPT + 1 + len(SCRIPT_RANGES)
MAX_NGRAM_LENGTH = 4


@cache
def script_table() -> np.ndarray:
    """Build a lookup table that maps each code point to a script id below ``NUM_SCRIPTS``."""
    category_ids = {"L": _OTHER_SCRIPT, "M": _MARK}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    table = np.fromiter(
        (category_ids.get(name[0], _NO_LETTER) for name in categories), np.uint8
    )
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), _OTHER_SCRIPT + 1):
        for low, high in blocks:
            block = table[low : high + 1]
            block[block == _OTHER_SCRIPT] = script_id
    return table


@dataclass
class TokenizedTexts:
    """The flattened words of a batch of texts, with their vocabulary.

    Attributes:
        offsets: the start offset of each text's words.
        starts, ends: each word's span in its text, in code points.
        entries: each word's vocabulary index.
        letters, letter_offsets: the vocabulary's lowercase code points and per-word offsets.
        scripts: the script id of each vocabulary word.
    """

    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    entries: np.ndarray
    letters: np.ndarray
    letter_offsets: np.ndarray
    scripts: np.ndarray


def split_words(texts: pa.Array, script_lookup: np.ndarray) -> TokenizedTexts:
    """Split texts at script boundaries. Combining marks inherit the previous character's script."""
    lower = pc.utf8_lower(texts).to_pylist()
    text_offsets = sizes_to_offsets([len(text) + 1 for text in lower]) + 1
    code_points = np.frombuffer(
        " ".join(["", *lower, ""]).encode("utf-32-le"), np.uint32
    )
    script_ids = script_lookup[code_points]
    marks = np.flatnonzero(script_ids == _MARK)
    script_ids[marks] = script_ids[
        np.maximum.accumulate((marks - 1) * (script_ids[marks - 1] != _MARK))
    ]

    boundaries = np.flatnonzero(script_ids[1:] != script_ids[:-1]) + 1
    is_word = script_ids[boundaries[:-1]] != _NO_LETTER
    starts = boundaries[:-1][is_word]
    ends = boundaries[1:][is_word]
    byte_offsets = (sizes_to_offsets(ends - starts) * code_points.itemsize).astype(
        np.int32
    )
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(code_points[script_ids != _NO_LETTER]),
    ]
    encoded = pa.Array.from_buffers(
        pa.binary(), len(starts), buffers
    ).dictionary_encode()
    letter_offsets = sizes_to_offsets(
        pc.binary_length(encoded.dictionary).to_numpy() // code_points.itemsize
    )
    letters = np.frombuffer(
        encoded.dictionary.buffers()[2], np.uint32, letter_offsets[-1]
    )

    offsets = np.searchsorted(starts, text_offsets)
    text_start = np.repeat(text_offsets[:-1], np.diff(offsets))
    return TokenizedTexts(
        offsets,
        starts - text_start,
        ends - text_start,
        encoded.indices.to_numpy(),
        letters,
        letter_offsets,
        script_lookup[letters[letter_offsets[:-1]]],
    )


def hash_ngrams(
    words: TokenizedTexts, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield vocabulary indices and hash buckets for n-grams of space-padded words."""
    padded = np.insert(words.letters, words.letter_offsets, ord(" "))
    sizes = np.diff(words.letter_offsets) + 1
    vocab_indices = np.repeat(np.arange(len(sizes)), sizes)
    remaining_chars = np.cumsum(sizes)[vocab_indices] - np.arange(len(vocab_indices))
    hashes = np.zeros(len(vocab_indices), np.uint64)
    for offset in range(MAX_NGRAM_LENGTH):
        next_chars = padded[offset : offset + len(vocab_indices)]
        hashes[: len(next_chars)] += next_chars
        hashes *= ODD_MULTIPLIER
        in_bounds = remaining_chars >= offset
        yield vocab_indices[in_bounds], (
            hashes[in_bounds] >> np.uint64(64 - bits)
        ).view(np.int64)
