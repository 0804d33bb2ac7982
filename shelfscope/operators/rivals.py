"""Exact top-N competitors per seller, without a full self-join on popular products.

Pairing all sellers of a product is quadratic, and best-sellers may be offered by nearly everyone.
Sellers are therefore paired directly only on products with few sellers. The rest are *hot*
products, which make up a seller's *basket*. Sellers with identical baskets are processed as one
group. Ties are broken by name, so only a group's first few sellers can rank on the basket alone.

Baskets are compared in a similar way, treating each basket's most *frequent* products (the
``staples`` column) separately:

* Two baskets are paired directly on a product unless it is a frequent product of both.
* Baskets that share only frequent products tie with all others containing that itemset, so only
  the first few baskets per itemset are candidates.

Each additional frequent product doubles a basket's itemsets, so the support threshold doubles
with each rank. Prices are compared last, for the selected competitors only.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_join,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    getbit,
    greatest,
    inline,
    lit,
    md5,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from shelfscope.operators.products import get_lowest_price_offers, get_product_offers
from shelfscope.scaling.groups import join_in_chunks, salted_lookup
from shelfscope.sources.scratch import materialize_to_scratch


def _top_n_per_key(
    df: DataFrame, key: str, limit: int, *order: Column | str
) -> DataFrame:
    """Return the top ``limit`` rows per key with their ``position``. Tasks prune before the shuffle."""
    position = row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= limit)


def _with_product_frequency(df: DataFrame) -> DataFrame:
    """Add ``holders``, the number of rows with the same product."""
    product_counts = df.groupBy("product").agg(count("*").alias("holders"))
    return materialize_to_scratch(salted_lookup(df, product_counts, ["product"]))


def _join_pair_attributes(
    pairs: DataFrame, table: DataFrame, key: str, other_key: str
) -> DataFrame:
    """Join ``table`` on ``key``, then on ``other_key`` with its columns prefixed by ``rival_``."""
    competitor_table = table.toDF(
        other_key, *(f"rival_{name}" for name in table.columns[1:])
    )
    return salted_lookup(
        salted_lookup(pairs, table, [key]), competitor_table, [other_key]
    )


def _build_seller_profiles(offers: DataFrame, crowd: int) -> DataFrame:
    """Return each seller's product count and 128-bit ``basket`` hash (null for an empty basket)."""
    hashes = (
        when(col("holders") > crowd, xxhash64(lit(seed), "product")) for seed in (1, 2)
    )
    low, high = (
        F.sum(product_hash.cast("decimal(20, 0)")).cast("string")
        for product_hash in hashes
    )
    basket_hash = unhex(md5(concat(low, lit(" "), high))).alias("basket")
    return offers.groupBy("seller").agg(count("*").alias("products"), basket_hash)


def _get_frequent_products(
    basket_products: DataFrame, crowd: int, max_staples: int
) -> DataFrame:
    """Return each basket's ``first_name`` and its sorted frequent products as ``staples``."""
    top_products = _top_n_per_key(
        basket_products, "basket", max_staples, desc("holders"), "product"
    )
    is_frequent = col("holders") > greatest(lit(crowd), F.pow(2, col("position") + 1))
    frequent_products = sort_array(collect_list(when(is_frequent, col("product"))))
    return top_products.groupBy("basket", "first_name").agg(
        frequent_products.alias("staples")
    )


def _direct_basket_pairs(basket_products: DataFrame, baskets: DataFrame) -> DataFrame:
    """Return one row per ordered basket pair and shared product that is not frequent in both."""
    is_frequent = array_contains("staples", col("product")).alias("staple")
    joined = salted_lookup(basket_products.drop("first_name"), baskets, ["basket"])
    flagged = joined.select("basket", "product", "holders", is_frequent)
    left = flagged.filter(~col("staple")).drop("staple")
    right = flagged.withColumnRenamed("basket", "rival_basket")
    pairs = join_in_chunks(left, right, ["product"], "holders", "rival_basket")
    # The left side excludes frequent products, so emit the reverse pair for those on the right.
    forward_pair = struct("basket", "rival_basket")
    reverse_pair = struct(
        col("rival_basket").alias("basket"), col("basket").alias("rival_basket")
    )
    directed_pairs = when(col("staple"), array(forward_pair, reverse_pair)).otherwise(
        array(forward_pair)
    )
    return pairs.select(inline(directed_pairs), lit(1).alias("others"))


def _frequent_itemset_pairs(baskets: DataFrame, limit: int) -> DataFrame:
    """Pair each basket with the first ``limit`` baskets for each subset of its frequent products.

    Once ``limit`` baskets share an itemset, smaller itemsets cannot yield a closer competitor and
    are pruned.
    """
    # Each bitmask selects a subset of the basket's frequent products.
    masks = sequence(lit(1), F.pow(2, size("staples")).cast("int") - 1)
    itemset = F.filter("staples", lambda _, index: getbit("mask", index) == 1)
    itemsets = (
        baskets.filter(size("staples") > 0)
        .withColumn("mask", explode(masks))
        .select(
            "basket", "first_name", "mask", array_join(itemset, "").alias("combination")
        )
    )
    by_itemset = _top_n_per_key(itemsets, "combination", limit, "first_name").groupBy(
        "combination"
    )
    top_baskets = by_itemset.agg(collect_list("basket").alias("leaders"))
    itemset_size = bit_count("mask")
    size_threshold = F.max(when(size("leaders") == limit, itemset_size).otherwise(0))
    return (
        salted_lookup(itemsets, top_baskets, ["combination"])
        .withColumn("assured", size_threshold.over(Window.partitionBy("basket")))
        .filter(itemset_size >= col("assured"))
        .select(
            "basket", explode("leaders").alias("rival_basket"), lit(0).alias("others")
        )
    )


def _rare_product_pairs(offers: DataFrame, crowd: int) -> DataFrame:
    """Return one row per ordered seller pair and shared product with at most ``crowd`` sellers."""
    by_rare_product = offers.filter(col("holders").between(2, crowd)).groupBy("product")
    sellers = by_rare_product.agg(collect_list("seller").alias("sellers"))
    exploded = sellers.withColumn("seller", explode("sellers"))
    return exploded.select(
        "seller", explode("sellers").alias("rival"), lit(1).alias("rare")
    )


def _tally(candidates: DataFrame) -> DataFrame:
    """Group by the first two columns and sum the third."""
    *key_cols, count_col = candidates.columns
    return materialize_to_scratch(
        candidates.groupBy(*key_cols).agg(F.sum(count_col).alias(count_col))
    )


def _hot_product_overlap() -> Column:
    return coalesce("others", lit(0)) + size(
        array_intersect("staples", "rival_staples")
    )


def _top_sellers_per_basket(
    overlaps: DataFrame, baskets: DataFrame, representatives: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` sellers per basket, ranked by how many of its products they offer."""
    basket_pairs = _join_pair_attributes(overlaps, baskets, "basket", "rival_basket")
    scored = basket_pairs.withColumn("shared", _hot_product_overlap())
    ranked = _top_n_per_key(scored, "basket", limit, desc("shared"), "rival_first_name")
    nearest_baskets = materialize_to_scratch(
        ranked.select("basket", "rival_basket", "shared")
    )
    competitors = representatives.select(
        col("basket").alias("rival_basket"), col("seller").alias("rival")
    )
    candidates = salted_lookup(nearest_baskets, competitors, ["rival_basket"])
    return _top_n_per_key(candidates, "basket", limit, desc("shared"), "rival").select(
        "basket", "rival"
    )


def _compare_competitor_prices(competitors: DataFrame, prices: DataFrame) -> DataFrame:
    """Count the shared products that each seller prices below and above each competitor."""
    seller_prices = salted_lookup(
        prices, competitors.select("seller", "rival"), ["seller"]
    )
    competitor_prices = prices.withColumnsRenamed(
        {"seller": "rival", "price": "rival_price"}
    )
    price_diff = col("price") - col("rival_price")
    by_pair = salted_lookup(
        seller_prices, competitor_prices, ["rival", "product"]
    ).groupBy("seller", "rival")
    counts = count_if(price_diff < 0).alias("cheaper_on"), count_if(
        price_diff > 0
    ).alias("dearer_on")
    return competitors.join(by_pair.agg(*counts), ["seller", "rival"])


def find_seller_competitors(
    listings: DataFrame, top_n: int = 5, crowd: int = 64, max_staples: int = 20
) -> DataFrame:
    """Find each seller's ``top_n`` competitors by shared product count and compare their prices.

    ``overlap`` is the Jaccard similarity of the two sellers' product sets. A product with more than
    ``crowd`` sellers is hot, and a basket has at most ``max_staples`` frequent products. These two
    settings only shift work between pairing strategies and never change the result.
    """
    lowest_offers = get_lowest_price_offers(get_product_offers(listings))
    prices = materialize_to_scratch(
        lowest_offers.select(md5("name").alias("product"), "seller", "price")
    )
    offers = _with_product_frequency(prices)
    profiles = materialize_to_scratch(_build_seller_profiles(offers, crowd))

    # Keep one extra candidate, because a seller may appear in its own candidate list.
    limit = top_n + 1
    representatives = materialize_to_scratch(
        _top_n_per_key(profiles.filter("basket IS NOT NULL"), "basket", limit, "seller")
    )
    first_sellers = representatives.filter("position = 1").select("seller", "basket")
    hot_offers = salted_lookup(
        offers.filter(col("holders") > crowd), first_sellers, ["seller"]
    )
    basket_products = _with_product_frequency(
        hot_offers.select("basket", col("seller").alias("first_name"), "product")
    )
    baskets = materialize_to_scratch(
        _get_frequent_products(basket_products, crowd, max_staples)
    )
    overlaps = _tally(
        _direct_basket_pairs(basket_products, baskets).union(
            _frequent_itemset_pairs(baskets, limit)
        )
    )

    top_sellers = _top_sellers_per_basket(overlaps, baskets, representatives, limit)
    basket_candidates = salted_lookup(profiles, top_sellers, ["basket"]).select(
        "seller", "rival", lit(0)
    )
    candidates = _tally(
        _rare_product_pairs(offers, crowd)
        .union(basket_candidates)
        .filter("seller != rival")
    )
    sellers = materialize_to_scratch(
        salted_lookup(profiles, baskets.drop("first_name"), ["basket"], "left")
    )
    seller_pairs = _join_pair_attributes(candidates, sellers, "seller", "rival")
    shared_count = col("rare") + coalesce(_hot_product_overlap(), lit(0))
    scored = salted_lookup(
        seller_pairs, overlaps, ["basket", "rival_basket"], "left"
    ).select(
        "seller",
        "rival",
        shared_count.alias("shared_products"),
        (shared_count / (col("products") + col("rival_products") - shared_count)).alias(
            "overlap"
        ),
    )
    top_competitors = _top_n_per_key(
        scored, "seller", top_n, desc("shared_products"), "rival"
    )
    ranked = top_competitors.select(
        "seller", "rival", "position", "shared_products", "overlap"
    )
    return _compare_competitor_prices(materialize_to_scratch(ranked), prices)
