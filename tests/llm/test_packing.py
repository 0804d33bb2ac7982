"""Tests that tokenization and sequence packing preserve every document's tokens exactly."""

import random
import string
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfscope.llm import tokens
from shelfscope.llm.packing import (
    assemble_sequences,
    split_into_chunks,
    resolve_tokenizer_path,
)
from tests.llm.corpora import collect_sorted_by_id, create_documents_df, generate_text
from tests.support import assert_rows_equal, get_physical_plan


def _encode_texts(texts, name="byte_bpe_50k.json") -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(monkeypatch, name):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 20_000)
    rng = random.Random(4)
    fragments = [
        *"   \n\t'.!1aé漢😀\xa0\x85\u2003\u3000\u1680",
        "the",
        "'s",
        "\n\n",
        "<|endoftext|>",
    ]
    encoder = tokens.WordEncoder(Path(resolve_tokenizer_path(name)).read_text("utf-8"))
    for fragment_limit in (1, 40, 40, 3, 40):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))
            for _ in range(1000)
        ]
        ids, offsets = encoder.encode(pa.array(["left out", *texts])[1:])
        assert [
            ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == _encode_texts(texts, name)


def test_word_encoding_with_punctuation_matches_full_text_tokenization():
    rng = random.Random(6)
    fragments = [
        *string.punctuation,
        *"     \n\n\n\r\x00\x01aZ09ßЖ漢ªµ×²\u0301\u02c6",
        "<|endoftext|>",
    ]
    fragments += [
        "the",
        "ing",
        "Word",
        "2024",
        "'s",
        "'t",
        "'re",
        "'ve",
        "'m",
        "'ll",
        "'d",
        "'S",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    texts += [f"a{chr(code)}'s" for code in range(0x10000) if chr(code).isalpha()]

    encoder = tokens.WordEncoder(Path(resolve_tokenizer_path()).read_text("utf-8"))
    ids, offsets = encoder.encode(pa.array(texts))

    assert [
        ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == _encode_texts(texts)


def test_plain_words_are_batch_tokenized_once_regardless_of_trailing_punctuation(
    monkeypatch,
):
    monkeypatch.setattr(
        tokens.WordEncoder, "_tokenize", lambda _, words: pytest.fail(str(words))
    )
    texts = [" größere größere, größere. größere! it's (12) ещё"]
    encoder = tokens.WordEncoder(Path(resolve_tokenizer_path()).read_text("utf-8"))

    ids, _ = encoder.encode(pa.array(texts))

    assert [ids.tolist()] == _encode_texts(texts)
    assert (
        sum(word.startswith(b" gr") for word in encoder._known["word"].to_pylist()) == 1
    )


def test_every_token_is_packed_exactly_once(spark):
    rng = random.Random(5)
    texts = [generate_text(rng, rng.randrange(60)) for _ in range(300)] + [
        None,
        "",
        generate_text(rng, 50_000),
    ]
    chunks_df = split_into_chunks(
        create_documents_df(spark, texts), resolve_tokenizer_path(), length=100
    )
    assert "hashpartitioning" not in get_physical_plan(chunks_df)

    sequences = collect_sorted_by_id(assemble_sequences(chunks_df, length=100))

    tokens_by_doc = defaultdict(list)
    for sequence in sequences:
        position = 0
        for chunk in sequence.boundaries:
            assert (chunk.offset, chunk.start) == (
                position,
                len(tokens_by_doc[chunk.doc_id]),
            )
            position += chunk.length
            tokens_by_doc[chunk.doc_id] += sequence.input_ids[chunk.offset : position]
        assert position == sequence.n_tokens
    assert tokens_by_doc == {
        doc_id: [*ids, 1] for doc_id, ids in enumerate(_encode_texts(texts))
    }
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {row.n_tokens for row in sequences[:-1]} == {100}
    for chunk in chunks_df.collect():
        doc_token_ids = tokens_by_doc[chunk.doc_id]
        assert chunk.doc_tokens == len(doc_token_ids)
        assert (
            chunk.ids
            == np.array(doc_token_ids[chunk.start :][: chunk.length], "<u4").tobytes()
        )
    assert (
        collect_sorted_by_id(assemble_sequences(chunks_df.repartition(5), length=100))
        == sequences
    )


@pytest.mark.parametrize(
    ("empty_texts", "input_ids"), [(3, [1, 1, 1, 9, 9, 9]), (4, [1] * 4)]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, empty_texts, input_ids
):
    chunks_df = split_into_chunks(
        create_documents_df(spark, [""] * empty_texts),
        resolve_tokenizer_path(),
        length=6,
    )
    sequences_df = assemble_sequences(chunks_df, length=6, padding_id=9)
    assert_rows_equal(sequences_df.drop("boundaries"), [(0, empty_texts, input_ids)])
