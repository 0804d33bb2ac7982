"""Pack documents into training sequences by concatenating and chunking their tokens.

The first pass tokenizes each document and materializes it with its token offset in its partition.
Prefix sums over the partition totals convert these to offsets in a global token stream, which the
second pass splits into windows. No global sort is needed, and only the last window is padded.
Offsets depend only on the materialized table, so second-pass task retries are deterministic.
"""

import os
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
)

from shelfscope.llm.batches import slice_batches, sizes_to_offsets, to_lists
from shelfscope.llm.documents import text_or_empty
from shelfscope.llm.tokens import WordEncoder
from shelfscope.sources.constants import create_literal_df
from shelfscope.sources.scratch import materialize_to_scratch

SEQUENCE_LENGTH = 2048
_ID_BYTES = 4
_BOUNDARY_FIELDS = ["offset", "doc_id", "start", "length"]


def resolve_tokenizer_path(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``directory``, falling back to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("Name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def _tokenize(
    shared: Broadcast, separator_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = WordEncoder(shared.value["definition"])
    batch_offset = 0
    for batch in slice_batches(batches, 4 << 20):
        ids, offsets = shared.value["encoder"].encode(batch["text"])
        ids = np.insert(ids, offsets[1:], separator_id).astype("<u4", copy=False)
        offsets += np.arange(len(offsets))
        buffers = [
            None,
            pa.py_buffer((offsets * _ID_BYTES).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        packed = pa.Array.from_buffers(pa.binary(), len(batch), buffers)
        yield pa.record_batch(
            [batch["doc_id"], batch_offset + offsets[:-1], np.diff(offsets), packed],
            ["doc_id", "before", "doc_tokens", "ids"],
        )
        batch_offset += len(ids)


def _tokenize_with_offsets(
    documents: DataFrame, tokenizer_path: str, separator_id: int
) -> DataFrame:
    """Return each document's token ``ids``, token count and global start offset (``first``)."""
    spark = documents.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    texts = documents.select("doc_id", text_or_empty())
    schema = (
        f"{texts.drop('text').schema.toDDL()}, before long, doc_tokens long, ids binary"
    )
    tokenized = texts.mapInArrow(
        partial(_tokenize, tokenizer_broadcast, separator_id), schema
    )
    materialized = materialize_to_scratch(
        tokenized.withColumn("part", spark_partition_id())
    )
    tokenizer_broadcast.destroy()

    # Safe to collect: there is one row per first-pass task, regardless of the document count.
    totals = sorted(
        materialized.groupBy("part").agg(F.sum("doc_tokens").alias("tokens")).collect()
    )
    starts = accumulate((row.tokens for row in totals), initial=0)
    base_offsets = [
        (row.part, start) for row, start in zip(totals, starts, strict=False)
    ]
    with_offsets = materialized.join(
        broadcast(create_literal_df(spark, "part int, base long", base_offsets)), "part"
    )
    return with_offsets.withColumn("first", col("base") + col("before"))


def split_into_chunks(
    documents: DataFrame,
    tokenizer_path: str,
    length: int = SEQUENCE_LENGTH,
    separator_id: int = 1,
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per chunk.

    Each document's tokens are followed by ``separator_id``, so a null or empty text yields only
    the separator. Long texts span as many sequences as needed. Every row is packed, including
    duplicates and rows with a null id. Input order is preserved.

    Args:
        documents: DataFrame with ``doc_id`` and ``text`` columns.
        tokenizer_path: path to a ``tokenizers`` JSON file; only needed on the driver.
        length: number of tokens per sequence.
        separator_id: token id appended to each document.

    Returns:
        ``doc_id``; ``start``, the chunk's token offset in the document; the chunk's ``length``;
        ``doc_tokens``; ``sequence_id``, consecutive from 0; ``offset``, the chunk's position in
        that sequence; and ``ids``, encoded as little-endian unsigned 32-bit integers.
    """
    if length < 1:
        raise ValueError("A sequence needs room for at least one token")
    sequence_ids = sequence(
        expr(f"first div {length:d}"), expr(f"(first + doc_tokens - 1) div {length:d}")
    )
    doc_start = col("first")
    seq_start = col("sequence_id") * length
    start = greatest(doc_start, seq_start)
    end = least(doc_start + col("doc_tokens"), seq_start + length)
    tokenized = _tokenize_with_offsets(documents, tokenizer_path, separator_id)
    # Slice before exploding to avoid copying all of a long document's tokens into every row.
    slices = transform(
        sequence_ids,
        lambda seq_id: struct(
            seq_id.alias("sequence_id"),
            substring(
                "ids",
                (greatest(seq_id * length - doc_start, lit(0)) * _ID_BYTES + 1).cast(
                    "int"
                ),
                (
                    least((seq_id + 1) * length - doc_start, lit(length)) * _ID_BYTES
                ).cast("int"),
            ).alias("ids"),
        ),
    )
    return tokenized.select("doc_id", "first", "doc_tokens", inline(slices)).select(
        "doc_id",
        (start - doc_start).alias("start"),
        (end - start).alias("length"),
        "doc_tokens",
        "sequence_id",
        (start - seq_start).alias("offset"),
        "ids",
    )


def _merge_adjacent_chunks(
    length: int, complete: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge contiguous chunks, yielding full sequences if ``complete`` and partial ones if not."""
    for batch in filter(len, batches):
        seq_ids, offsets, sizes = (
            batch[name].to_numpy() for name in ("sequence_id", "offset", "length")
        )
        is_contiguous = (seq_ids[1:] == seq_ids[:-1]) & (
            offsets[1:] == offsets[:-1] + sizes[:-1]
        )
        run_offsets = np.flatnonzero(np.concatenate([[True], ~is_contiguous, [True]]))
        token_offsets = sizes_to_offsets(sizes)[run_offsets]
        ids = np.frombuffer(
            pa.concat_arrays([batch["ids"]]).buffers()[2], "<i4", token_offsets[-1]
        )
        boundaries = to_lists(
            batch.select(_BOUNDARY_FIELDS).to_struct_array(), run_offsets
        )
        merged = pa.record_batch(
            [seq_ids[run_offsets[:-1]], boundaries, to_lists(ids, token_offsets)],
            ["sequence_id", "boundaries", "input_ids"],
        )
        yield merged.filter((np.diff(token_offsets) == length) == complete)


def assemble_sequences(
    chunks: DataFrame, length: int = SEQUENCE_LENGTH, padding_id: int = 0
) -> DataFrame:
    """Merge chunks into rows of ``sequence_id``, ``n_tokens``, ``input_ids`` and ``boundaries``.

    A short sequence is padded to ``length`` unless its token count is a power of two. Chunks may
    arrive in any order. In the order ``split_into_chunks`` produces, nearly all are contiguous, so
    only sequences that span a batch boundary are shuffled.
    """
    boundaries = array(struct(*_BOUNDARY_FIELDS)).alias("boundaries")
    schema = f"{chunks.select('sequence_id', boundaries).schema.toDDL()}, input_ids array<int>"
    full_sequences, fragments = (
        chunks.mapInArrow(partial(_merge_adjacent_chunks, length, complete), schema)
        for complete in (True, False)
    )
    sorted_fragments = sort_array(collect_list(struct("boundaries", "input_ids")))
    reassembled = fragments.groupBy("sequence_id").agg(
        *(
            flatten(sorted_fragments[name]).alias(name)
            for name in ("boundaries", "input_ids")
        )
    )
    n_tokens = size("input_ids")
    pad_length = when(bit_count(n_tokens) == 1, 0).otherwise(length - n_tokens)
    padded = concat("input_ids", array_repeat(lit(padding_id), pad_length))
    return full_sequences.select(
        "sequence_id", n_tokens.alias("n_tokens"), "input_ids", "boundaries"
    ).union(reassembled.select("sequence_id", n_tokens, padded, "boundaries"))
