"""Token ids for batches of texts, computed once per distinct word."""

import json
import unicodedata
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfscope.llm.batches import from_lists, sizes_to_offsets, to_lists

# UTF-8 leading bytes of letters, digits and other characters that cannot be whitespace.
_STARTS_WORD = np.array(
    [
        (
            chr(byte).isalnum()
            if byte < 0x80
            else byte > 0xC2 and byte not in (0xE1, 0xE2, 0xE3)
        )
        for byte in range(256)
    ]
)
# After an ASCII letter or digit, any of these delimiters starts a new pre-token.
_STOPS = ".,;:!?)\n"
_ENDS_WORD = _STARTS_WORD & (np.arange(256) < 0x80)
_KNOWN = pa.schema([("word", pa.binary()), ("ids", pa.list_(pa.uint32()))])
_WORDS_PER_CALL = 512
_CACHE_BYTES = 48 << 20

# A byte-level model maps visible bytes to themselves and the rest to code points from U+0100.
_HIDDEN = np.array([byte == 0x20 or not chr(byte).isprintable() for byte in range(256)])
_SYMBOLS = np.where(_HIDDEN, 255 + np.cumsum(_HIDDEN), np.arange(256)).astype("<u2")
_END_OF_WORD, _END_OF_PIECE = "\x00", "\x01"
# ASCII punctuation, excluding "<" and "[" because added tokens start with them.
_PUNCTUATION = r"!-/:;=-@\\-`{-~"
_PLAIN_WORDS_PER_CALL = 64


def _splits_before_words(definition: dict) -> bool:
    """Return whether the tokenizer is guaranteed to split at every space that precedes a word."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition["model"].get("dropout")
        and all(
            token["content"][0] in "<["
            and " " not in token["content"]
            and not token["rstrip"]
            for token in definition["added_tokens"]
        )
    )


def _stable_letter_ranges() -> str:
    """Return the ranges of letters present since Unicode 3.2, on which all regex engines agree."""
    legacy_category = unicodedata.ucd_3_2_0.category
    is_letter = [
        char.isalpha() and legacy_category(char)[0] == "L"
        for char in map(chr, range(0x10000))
    ]
    boundaries = np.flatnonzero(np.diff(is_letter)).reshape(-1, 2)
    return "".join(
        f"{chr(before_start + 1)}-{chr(end)}" for before_start, end in boundaries
    )


def _preserves_boundary_markers(model: dict) -> bool:
    """Return whether the model is a plain BPE over all bytes that never merges an end marker."""
    end_markers = {
        chr(_SYMBOLS[ord(marker)]) for marker in (_END_OF_WORD, _END_OF_PIECE)
    }
    unsupported_options = (
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and all(chr(symbol) in model["vocab"] for symbol in _SYMBOLS)
        and all(
            len(token) == 1 or end_markers.isdisjoint(token) for token in model["vocab"]
        )
    )


class _FastPathEncoder:
    """Encodes ordinary words directly with a byte-level tokenizer's model, many per string.

    A tokenizer spends most of its time on pre-tokenization and character offset tracking. This
    encoder marks the same pre-token boundaries in bulk, with bytes the model cannot merge across.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._model = Tokenizer(tokenizer.model)
        self._end_of_word, self._end_of_piece = (
            tokenizer.token_to_id(chr(_SYMBOLS[ord(marker)]))
            for marker in (_END_OF_WORD, _END_OF_PIECE)
        )
        letters = _stable_letter_ranges()
        visible = f"[{letters}0-9{_PUNCTUATION}]+"
        self._one_piece = f"^ ?[{letters}]+$"
        self._plain = rf"^ ?{visible}(?:(?: |\n\n?){visible})*\n?$"
        self._piece = (
            rf"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[0-9]+| ?[{_PUNCTUATION}]+|\n"
        )

    def accepts(self, words: pa.Array) -> np.ndarray:
        """Return a mask of the words eligible for the fast path.

        These contain only letters, digits, punctuation, single spaces and short runs of newlines.
        """
        matches = pc.match_substring_regex(words.view(pa.string()), self._plain)
        return matches.to_numpy(zero_copy_only=False)

    def tokenize(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. All words must pass ``accepts``."""
        texts = words.view(pa.string())
        needs_split = pc.invert(pc.match_substring_regex(texts, self._one_piece))
        delimited = pc.replace_substring_regex(
            texts.filter(needs_split), self._piece, rf"\0{_END_OF_PIECE}"
        )
        marked = pc.replace_with_mask(texts, needs_split, delimited)
        terminated = pc.binary_join_element_wise(marked, "", _END_OF_WORD)
        offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
        data = np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1])
        symbols = _SYMBOLS[data].tobytes().decode("utf-16-le")
        batch_ranges = pairwise([*offsets[:-1:_PLAIN_WORDS_PER_CALL], offsets[-1]])
        id_batches = (
            self._model.encode_batch_fast([symbols[start:end]])[0].ids
            for start, end in batch_ranges
        )
        ids = np.fromiter(chain.from_iterable(id_batches), np.uint32)
        is_end = ids == self._end_of_word
        is_token = ~is_end & (ids != self._end_of_piece)
        return to_lists(
            ids[is_token], np.concatenate([[0], np.cumsum(is_token)[is_end]])
        )


class WordEncoder:
    """A tokenizer with a size-bounded cache of token ids per word.

    The ids match those from encoding each full text. If the tokenizer's configuration cannot
    guarantee this, full texts are encoded instead of individual words.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_word = _splits_before_words(config)
        use_fast_path = self._by_word and _preserves_boundary_markers(config["model"])
        self._plain = _FastPathEncoder(self._tokenizer) if use_fast_path else None
        added_token_chars = "".join(
            token["content"] for token in config.get("added_tokens", [])
        )
        self._stops = bytes(
            chr(byte) in set(_STOPS) - set(added_token_chars) for byte in range(256)
        )
        self._known = _KNOWN.empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offset into them."""
        words, first_word_indices = self._split(texts)
        encoded = words.dictionary_encode()
        ids, offsets = from_lists(
            self._ids_of(encoded.dictionary).take(encoded.indices)
        )
        return ids, offsets[first_word_indices]

    def _ids_of(self, vocabulary: pa.Array) -> pa.ListArray:
        # Look up cached words in the batch vocabulary; this direction needs a smaller hash table.
        indices = pc.index_in(self._known["word"], vocabulary)
        hit_indices = indices.drop_null().to_numpy()
        is_new = np.ones(len(vocabulary), bool)
        is_new[hit_indices] = False
        new_words = vocabulary.filter(is_new)
        new_ids = self._learn(new_words)
        all_ids = pa.concat_arrays(
            [*self._known["ids"].filter(indices.is_valid()).chunks, new_ids]
        )

        # Frequent words are cached early, so evict the newer half.
        if self._known.nbytes > _CACHE_BYTES:
            self._known = self._known[: len(self._known) // 2]
        self._known = pa.concat_tables(
            [self._known, pa.table([new_words, new_ids], schema=_KNOWN)]
        )
        return all_ids.take(
            np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_new)]))
        )

    def _learn(self, words: pa.Array) -> pa.ListArray:
        """Encode words with the fast path where possible, falling back to the full tokenizer."""
        is_fast_path = (
            self._plain.accepts(words) if self._plain else np.zeros(len(words), bool)
        )
        fallback_words = words.filter(~is_fast_path)
        batch_starts = range(0, len(fallback_words), _WORDS_PER_CALL)
        id_batches = [
            self._tokenize(fallback_words.slice(start, _WORDS_PER_CALL))
            for start in batch_starts
        ]
        if is_fast_path.any():
            id_batches.append(self._plain.tokenize(words.filter(is_fast_path)))
        ids = pa.chunked_array(id_batches, _KNOWN.field("ids").type).combine_chunks()
        positions = np.where(
            is_fast_path,
            len(fallback_words) + np.cumsum(is_fast_path),
            np.cumsum(~is_fast_path),
        )
        return ids.take(positions - 1)

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words of all texts, with leading spaces, and each text's offset into them.

        Delimiters and line breaks become separate words, which reduces the vocabulary size.
        """
        text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
        data_buffer = pa.concat_arrays([texts]).buffers()[2]
        data = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            spaces = np.flatnonzero(data[:-1] == ord(" "))
            is_boundary[spaces] = _STARTS_WORD[data[spaces + 1]]
            delimiters = np.flatnonzero(
                np.frombuffer(data[:-1].tobytes().translate(self._stops), bool)
            )
            is_boundary[delimiters] = _ENDS_WORD[data[delimiters - 1]]
            newlines = delimiters[
                (data[delimiters] == ord("\n")) & _STARTS_WORD[data[delimiters + 1]]
            ]
            is_boundary[newlines] = is_boundary[newlines + 1] = True
            is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(word_offsets), data_buffer]
        words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
        return words, np.searchsorted(word_offsets, text_offsets.astype(np.int32))

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(texts))
        return to_lists(np.array(encoding.ids, np.uint32), sizes_to_offsets(sizes))
