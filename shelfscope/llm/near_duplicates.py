"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Texts with identical shingle sets are collapsed into one *node*, which is indexed by each
   (coordinate, value) pair of its signature.
2. Each node's values are sorted by ascending frequency. Two nodes with enough matching coordinates
   must share a value in the *prefix* of that order, so boilerplate generates no candidates.
3. The most representative node in a prefix posting list is its *anchor*, and lists with the same
   anchor form a *bucket*. Buckets are partitioned into bounded blocks, with the anchor replicated
   to each. A task counts a block's collisions and verifies them against the full shingle sets. It
   emits one link per node rather than every matching pair.
4. Nodes connected to their anchor are transitively connected across blocks. Only the remaining
   nodes probe the other blocks, unless their unique shingles rule out a match there. Splitting a
   large bucket therefore loses no links.
5. The duplicate groups are the connected components of the link graph.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfscope.llm.batches import (
    to_utf8_bytes,
    from_lists,
    slice_batches,
    sizes_to_offsets,
    to_lists,
)
from shelfscope.llm.documents import (
    wrap_documents,
    row_key,
    unwrap_documents,
    text_or_empty,
)
from shelfscope.llm.minhash import Block, SimilarityConfig
from shelfscope.scaling.components import connected_components
from shelfscope.scaling.groups import (
    find_hot_keys_from_counts,
    lookup,
    broadcast_or_salted_join,
    salted_lookup,
)
from shelfscope.sources.scratch import Stage, materialize_to_scratch, work_tables

DEFAULT_SIMILARITY = SimilarityConfig()

# Target shingles per block. Each set has a minimum weight, which also bounds the member count.
BLOCK_SHINGLES = 1 << 20
_LEAST_WEIGHT = 1 << 10

_SLICE_BYTES = 4 << 20


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    return to_lists(
        np.concatenate(rows).view(np.int64),
        sizes_to_offsets([len(row) for row in rows]),
    )


def _sketch_batches(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        shingle_sets = [
            similarity.shingles(text) for text in to_utf8_bytes(batch["text"])
        ]
        yield (
            batch.drop_columns("text")
            .append_column(
                "size", pa.array([len(shingles) for shingles in shingle_sets])
            )
            .append_column(
                "digest",
                pa.array(
                    [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
                ),
            )
            .append_column(
                "signature",
                _lists([similarity.signature(shingles) for shingles in shingle_sets]),
            )
        )


def _shingle_batches(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        shingle_sets = [
            similarity.shingles(text) for text in to_utf8_bytes(batch["text"])
        ]
        yield batch.drop_columns("text").append_column("shingles", _lists(shingle_sets))


def _link_block(similarity: SimilarityConfig, members: pa.Table) -> pa.Table:
    """Return each member's ``root`` and, in multi-block buckets, its shingles not in the anchor."""
    members = members.sort_by([("is_anchor", "descending"), ("node", "ascending")])
    indices = np.arange(len(members))
    block = Block(members, indices.copy(), similarity)
    block.link(0, indices > 0)
    pending = block.roots != 0
    for member in np.flatnonzero(pending):
        block.link(member, ~pending)
        pending[member] = False

    shingles, offsets = from_lists(members["shingles"])
    not_in_anchor = np.zeros(len(shingles), bool)
    if members["blocks"][0].as_py() > 1:
        not_in_anchor = ~np.isin(shingles, shingles[: offsets[1]])
    return (
        members.select(["anchor", "node", "size", "blocks"])
        .append_column("root", members["node"].take(block.roots))
        .append_column(
            "foreign",
            to_lists(shingles[not_in_anchor], sizes_to_offsets(not_in_anchor)[offsets]),
        )
    )


def _link_probe_block(similarity: SimilarityConfig, members: pa.Table) -> pa.Table:
    """Match a probe block against one block of its bucket and return new links between roots."""
    initial_roots = members["root"].to_numpy()
    _, root_indices, inverse = np.unique(
        initial_roots, return_index=True, return_inverse=True
    )
    block = Block(members, root_indices[inverse], similarity)
    is_probe = members["visiting"].to_numpy()
    for member in np.flatnonzero(is_probe):
        block.link(member, ~is_probe)
    merged = root_indices[block.roots[root_indices] != root_indices]
    return pa.table(
        {"a": initial_roots[merged], "b": initial_roots[block.roots[merged]]}
    )


def _assign_buckets(
    nodes: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes with enough shared ``values`` to match, and their anchor assignments."""
    postings = nodes.select("node", explode("signature").alias("value"))
    value_counts = stage(postings.groupBy("value").count().filter(col("count") > 1))
    hot_keys = find_hot_keys_from_counts(value_counts, ["value"], "count")
    sorted_values = sort_array(collect_list(struct("count", "value")))["value"].alias(
        "values"
    )
    postings_by_node = lookup(postings, value_counts, ["value"], hot=hot_keys).groupBy(
        "node"
    )
    ranked = postings_by_node.agg(sorted_values, F.sum("count").alias("typical"))
    candidates = stage(ranked.filter(size("values") >= similarity.min_matches))

    prefix = F.slice("values", 1, size("values") - similarity.min_matches + 1)
    prefixes = candidates.select("node", "typical", explode(prefix).alias("value"))
    anchors = prefixes.groupBy("value").agg(
        F.max(struct("typical", "node"))["node"].alias("anchor"),
        count("*").alias("members"),
    )
    anchored = lookup(
        prefixes.drop("typical"), anchors.filter("members > 1"), ["value"], hot=hot_keys
    )
    return candidates.drop("typical"), anchored.select("anchor", "node").distinct()


def _blocks_needed() -> Column:
    return ceil(F.sum(greatest("size", lit(_LEAST_WEIGHT))) / BLOCK_SHINGLES)


def _hash_block_id(num_blocks_col: str) -> Column:
    return pmod(xxhash64("node"), num_blocks_col)


def _all_block_ids(num_blocks_col: str) -> Column:
    return sequence(lit(0), col(num_blocks_col) - 1)


def _link_within_blocks(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    stage: Stage,
) -> DataFrame:
    with_sizes = stage(members.join(shingle_sets.select("node", "size"), "node"))
    large_buckets = (
        with_sizes.groupBy("anchor")
        .agg(_blocks_needed().alias("blocks"))
        .filter("blocks > 1")
    )
    with_counts = broadcast_or_salted_join(
        with_sizes.drop("size"), stage(large_buckets), ["anchor"], "left"
    ).fillna(1)
    is_anchor = col("node") == col("anchor")
    block_ids = when(is_anchor, _all_block_ids("blocks")).otherwise(
        array(_hash_block_id("blocks"))
    )
    assignments = with_counts.select(
        "*", is_anchor.alias("is_anchor"), explode(block_ids).alias("block")
    )
    return (
        lookup(assignments, shingle_sets, ["node"])
        .groupBy("anchor", "block")
        .applyInArrow(
            lambda block: _link_block(similarity, block),
            "anchor long, node long, size long, blocks long, root long, foreign array<long>",
        )
    )


def _find_cross_block_candidates(
    crowd: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return members that are not connected to their anchor but could match within the bucket.

    Shingles unique to one member cannot contribute to an intersection. A member is pruned if its
    remaining shingles cannot meet the threshold even against the bucket's smallest set.
    """
    postings = crowd.select("anchor", "node", explode("foreign").alias("shingle"))
    sole_owner = when(count("*") == 1, F.min("node")).alias("node")
    shingle_owners = postings.groupBy("anchor", "shingle").agg(sole_owner)
    unique_counts = shingle_owners.dropna().groupBy("anchor", "node").count()
    min_sizes = crowd.groupBy("anchor").agg(F.min("size").alias("smallest"))
    unanchored = crowd.drop("foreign").filter(col("root") != col("anchor"))
    bounds = broadcast_or_salted_join(unanchored, min_sizes, ["anchor"]).join(
        unique_counts, ["anchor", "node"], "left"
    )
    max_overlap = col("size") - coalesce("count", lit(0))
    candidates = bounds.filter(
        similarity.is_met(max_overlap, col("size"), col("smallest"))
    )
    return candidates.select(*unanchored.columns)


def _link_across_blocks(
    crowd: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    stage: Stage,
) -> DataFrame:
    probes = stage(_find_cross_block_candidates(crowd, similarity))
    probe_block_counts = stage(
        probes.groupBy("anchor").agg(_blocks_needed().alias("parties"))
    )
    targets = crowd.select(*probes.columns, lit(False).alias("visiting"))
    combined = broadcast_or_salted_join(
        targets.union(probes.select("*", lit(True))), probe_block_counts, ["anchor"]
    )
    probe_block = _hash_block_id("parties")
    target_block = _hash_block_id("blocks")
    num_blocks = col("blocks")
    pair_ids = when(
        col("visiting"),
        transform(_all_block_ids("blocks"), lambda i: probe_block * num_blocks + i),
    ).otherwise(
        transform(_all_block_ids("parties"), lambda i: i * num_blocks + target_block)
    )
    return (
        lookup(combined.drop("size"), shingle_sets, ["node"])
        .select(
            "anchor",
            "root",
            "visiting",
            "values",
            "shingles",
            explode(pair_ids).alias("at"),
        )
        .groupBy("anchor", "at")
        .applyInArrow(
            lambda block_pair: _link_probe_block(similarity, block_pair),
            "a long, b long",
        )
    )


def _find_links(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Return enough links (``a``, ``b``) to preserve the full similarity graph's components."""
    candidates, members = _assign_buckets(nodes, similarity, stage)
    with_keys = candidates.join(nodes.select("node", "row_key", "size"), "node")
    candidate_texts = with_keys.join(
        texts.drop("doc_id").dropDuplicates(["row_key"]), "row_key"
    )
    shingle_sets = stage(
        candidate_texts.select("node", "size", "values", "text").mapInArrow(
            partial(_shingle_batches, similarity),
            "node long, size long, values array<long>, shingles array<long>",
        )
    )
    with_roots = stage(_link_within_blocks(members, shingle_sets, similarity, stage))
    links = with_roots.select(col("node").alias("a"), col("root").alias("b"))
    multi_block_members = with_roots.filter(col("blocks") > 1)
    if multi_block_members.isEmpty():
        return links
    return links.union(
        _link_across_blocks(multi_block_members, shingle_sets, similarity, stage)
    )


def _assign_components(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = documents.select("doc_id", row_key(), text_or_empty())
    schema = f"{texts.drop('text').schema.toDDL()}, size long, digest binary, signature array<long>"
    sketched = texts.mapInArrow(partial(_sketch_batches, similarity), schema)
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    with work_tables(documents.sparkSession) as stage:
        sketches = stage(sketched.withColumn("node", monotonically_increasing_id()))
        by_digest = sketches.filter(col("size") > 0).groupBy("digest", "size")
        nodes = stage(
            by_digest.agg(
                F.min("node").alias("node"),
                F.min(sort_key).alias("keeper"),
                any_value("signature").alias("signature"),
                count("*").alias("copies"),
            )
        ).withColumn("row_key", col("keeper.row_key"))

        components = connected_components(_find_links(texts, nodes, similarity, stage))
        labelled = nodes.select("digest", "node", "keeper").join(
            components, "node", "left"
        )
        labelled = stage(
            labelled.withColumn("component", coalesce("component", "node"))
        )
        canonical_docs = labelled.groupBy("component").agg(
            F.min("keeper").alias("keeper")
        )
        canonical_by_digest = salted_lookup(
            labelled.select("digest", "component"), canonical_docs, ["component"]
        )
        rows = sketches.select("row_key", "doc_id", "size", "digest")
        hot_keys = find_hot_keys_from_counts(nodes, ["digest"], "copies")
        canonical = coalesce("keeper", sort_key)
        return materialize_to_scratch(
            lookup(rows, canonical_by_digest, ["digest"], "left", hot_keys).select(
                "row_key",
                "doc_id",
                col("size").alias("n_shingles"),
                canonical["doc_id"].alias("component_id"),
                (canonical["row_key"] == col("row_key")).alias("kept"),
            )
        )


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return each document's ``n_shingles``, its group's ``component_id`` and a ``kept`` flag.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Every link is verified
    against both full shingle sets, compared by 64-bit hashes. Each group is a connected component.
    Its id is its smallest ``doc_id``, and that document is marked ``kept``.

    A null text or one with no words has no shingles and forms its own group. Null ids sort last.
    If different texts share an id, only one is kept per group. Duplicate rows get identical
    results.
    """
    return _assign_components(documents, similarity).drop("row_key")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return one row per group with all its columns, even if that row has exact duplicates."""
    canonical_docs = _assign_components(documents, similarity).filter("kept")
    return unwrap_documents(
        wrap_documents(documents)
        .dropDuplicates(["row_key"])
        .join(canonical_docs, "row_key", "left_semi")
    )
