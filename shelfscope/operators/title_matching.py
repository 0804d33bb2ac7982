"""Exact similarity join of titles within a brand, at a default Jaccard threshold of 0.9.

Titles with identical token sets are grouped first. For distinct sets, this high threshold leaves
two cases. A set of up to 18 tokens can only match a smaller set by deleting one token, which is a
plain equi-join with no false positives. Longer sets must share one of their rarest tokens
(prefix filtering; Bayardo, Ma and Srikant, WWW 2007).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_remove,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    md5,
    sort_array,
    struct,
    unhex,
)

from shelfscope.functions.words import extract_words
from shelfscope.scaling.groups import (
    find_hot_keys_by_sampling,
    join_in_chunks,
    find_hot_keys_from_counts,
    lookup,
    salted_lookup,
)
from shelfscope.scaling.rows import with_columns_once
from shelfscope.sources.scratch import checkpoint_eagerly


def _hash_token_set(brand: Column, tokens: Column) -> Column:
    return unhex(md5(concat_ws(" ", tokens, lit("|"), brand)))


def _match_by_token_deletion(
    token_sets: DataFrame, shared_per_difference: int
) -> DataFrame:
    """Match each short token set to the sets that equal it with one token deleted."""
    size = F.size("words")
    short_sets = token_sets.filter(
        size.between(shared_per_difference + 1, 2 * shared_per_difference)
    )
    deletion_variants = short_sets.withColumn("word", explode("words")).select(
        col("set_id").alias("set_a"),
        _hash_token_set(col("brand"), array_remove("words", col("word"))).alias(
            "set_id"
        ),
        ((size - 1) / size).alias("similarity"),
    )
    matches = lookup(
        deletion_variants, token_sets.select("set_id"), ["set_id"], "left_semi"
    )
    return matches.withColumnRenamed("set_id", "set_b")


def _sort_tokens_by_frequency(token_sets: DataFrame) -> DataFrame:
    """Sort each set's ``words`` by ascending document frequency (``sets``) within its brand."""
    postings = token_sets.select(
        "set_id", "brand", "size", explode("words").alias("word")
    )
    frequencies = postings.groupBy("brand", "word").agg(count("*").alias("sets"))
    return (
        salted_lookup(postings, frequencies, ["brand", "word"])
        .groupBy("set_id", "brand", "size")
        .agg(sort_array(collect_list(struct("sets", "word"))).alias("words"))
    )


def _prefix_filter_candidates(
    token_sets: DataFrame, shared_per_difference: int
) -> DataFrame:
    """Return candidate pairs of a long ``set_a`` and a ``set_b`` of equal or smaller size."""
    sorted_sets = _sort_tokens_by_frequency(token_sets)
    size = col("size")

    def explode_prefixes(side: str, max_unmatched_tokens: Column) -> DataFrame:
        prefix_tokens = inline(
            F.slice("words", 1, (floor(max_unmatched_tokens) + 1).cast("int"))
        )
        side_cols = [col("set_id").alias(f"set_{side}"), size.alias(f"size_{side}")]
        return sorted_sets.select(*side_cols, "brand", prefix_tokens).filter(
            col("sets") > 1
        )

    # The smaller set of a pair contributes at most half of their symmetric difference.
    larger_set_prefixes = explode_prefixes("a", size / (shared_per_difference + 1))
    smaller_set_prefixes = explode_prefixes("b", size / (2 * shared_per_difference + 1))
    size_a, size_b = col("size_a"), col("size_b")
    return (
        join_in_chunks(
            larger_set_prefixes,
            smaller_set_prefixes,
            ["brand", "word"],
            "sets",
            "set_b",
        )
        .filter(size_a > 2 * shared_per_difference)
        .filter(
            (size_a > size_b) | ((size_a == size_b) & (col("set_a") > col("set_b")))
        )
        .filter(shared_per_difference * (size_a - size_b) <= size_b)
        .select("set_a", "set_b")
        .distinct()
    )


def _match_long_token_sets(
    token_sets: DataFrame, shared_per_difference: int
) -> DataFrame:
    """Return matching pairs whose larger set is too long for ``_match_by_token_deletion``."""
    with_size = token_sets.withColumn("size", F.size("words"))
    long_sets = with_size.filter(col("size") >= 2 * shared_per_difference)
    candidates = pairs = checkpoint_eagerly(
        _prefix_filter_candidates(long_sets, shared_per_difference)
    )
    for side in ("a", "b"):
        tokens = long_sets.select("set_id", "words").toDF(
            f"set_{side}", f"words_{side}"
        )
        join_keys = [f"set_{side}"]
        candidates = lookup(
            candidates,
            tokens,
            join_keys,
            hot=find_hot_keys_by_sampling(pairs, join_keys),
        )
    intersection_size = F.size(array_intersect("words_a", "words_b"))
    union_size = F.size("words_a") + F.size("words_b") - intersection_size
    matches = candidates.filter(
        intersection_size >= shared_per_difference * (union_size - intersection_size)
    )
    return matches.select(
        "set_a", "set_b", (intersection_size / union_size).alias("similarity")
    )


def _tokenize_titles(listings: DataFrame) -> DataFrame:
    """Tokenize each brand's distinct titles, keeping the lowest ``price`` and dropping empty sets."""
    brand, name = col("brand"), col("name")
    title_prices = (
        listings.filter(brand.isNotNull() & name.isNotNull() & (col("new_money") > 0))
        .groupBy("brand", "name")
        .agg(F.min("new_money").alias("price"))
    )
    tokenized = with_columns_once(
        title_prices, {"words": sort_array(array_distinct(extract_words(name)))}
    )
    return tokenized.filter(F.size("words") > 0).withColumn(
        "set_id", _hash_token_set(brand, col("words"))
    )


def _expand_to_title_pairs(
    set_pairs: DataFrame, token_sets: DataFrame, titles: DataFrame
) -> DataFrame:
    """Expand matching token set pairs into unique title pairs."""
    title_counts = token_sets.select(col("set_id").alias("set_b"), "titles")
    set_titles = titles.select("set_id", struct("name", "price", "brand"))
    hot_keys = find_hot_keys_from_counts(title_counts, ["set_b"], "titles")
    pairs_with_counts = lookup(set_pairs, title_counts, ["set_b"])
    left = lookup(
        set_titles.toDF("set_a", "one"), pairs_with_counts, ["set_a"], hot=hot_keys
    )
    right = lookup(
        set_titles.toDF("set_b", "other"), title_counts, ["set_b"], hot=hot_keys
    )
    pairs = join_in_chunks(left, right, ["set_b"], "titles", "other").filter(
        (col("set_a") != col("set_b")) | (col("one.name") < col("other.name"))
    )
    title_a = least("one", "other")
    title_b = greatest("one", "other")
    return pairs.select(
        title_a["brand"].alias("brand"),
        title_a["name"].alias("name_a"),
        title_b["name"].alias("name_b"),
        "similarity",
        title_a["price"].alias("price_a"),
        title_b["price"].alias("price_b"),
    )


def match_titles(listings: DataFrame, shared_per_difference: int = 9) -> DataFrame:
    """Return every pair of similar titles within a brand, with their lowest prices.

    Two titles match if they share at least ``shared_per_difference`` tokens for each token found in
    only one of them. The default corresponds to a Jaccard ``similarity`` of 0.9. Case, whitespace
    and token order are ignored.
    """
    titles = checkpoint_eagerly(_tokenize_titles(listings))
    token_sets = checkpoint_eagerly(
        titles.groupBy("set_id", "brand", "words").agg(count("*").alias("titles"))
    )
    exact_matches = token_sets.filter(col("titles") > 1).select(
        "set_id", "set_id", lit(1.0)
    )
    set_pairs = (
        exact_matches.toDF("set_a", "set_b", "similarity")
        .unionByName(_match_by_token_deletion(token_sets, shared_per_difference))
        .unionByName(_match_long_token_sets(token_sets, shared_per_difference))
    )
    return _expand_to_title_pairs(set_pairs, token_sets, titles)
