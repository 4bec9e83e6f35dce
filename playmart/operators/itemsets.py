"""Frequent itemset mining with exact support counts.

Uses Apriori: itemsets grow one item at a time, and only where both parent itemsets are frequent and
present in the basket (Agrawal and Srikant, 1994). Spark's FP-growth is unsuitable because it cannot
limit the itemset size, holds each basket as one array, and collects all frequent items in one
process.

Any number of large baskets can be counted with bitmaps instead of enumerating their itemsets. Each
large basket is assigned one bit, an itemset has one row per bitmap word in which it occurs, and its
support is the bit count of the intersection of its parents' bitmaps. Itemsets that are frequent in
large baskets alone still need candidate generation, but only from parents that occur in enough of
those baskets, and only once per word if the word's baskets overlap heavily.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.numbers import int_div
from playmart.operators.joins import join_skewed
from playmart.operators.keys import assign_sequential_ids
from playmart.operators.tiles import generate_pairs_within_groups
from playmart.scratch import ScratchSpace

LARGE_BASKET_SIZE = 256
WORD_BITS = 64
ALL_BITS_MASK = -1


@dataclass(frozen=True)
class FrequentItemsets:
    """The total basket count and the frequent itemsets, keyed by size starting at 1.

    Itemsets of size k have columns ``item_1`` to ``item_k``, in ascending order, and ``n_baskets``.
    """

    n_baskets: int
    by_size: dict[int, DataFrame]


def get_item_columns(size: int) -> list[str]:
    """Return the column names for an itemset of ``size`` items."""
    return [f"item_{position}" for position in range(1, size + 1)]


def find_frequent_itemsets(
    df: DataFrame,
    basket: Column,
    item: Column,
    min_baskets: int,
    max_size: int,
    large_basket_size: int = LARGE_BASKET_SIZE,
) -> FrequentItemsets:
    """Find all itemsets of up to ``max_size`` items found in at least ``min_baskets`` baskets."""
    is_frequent = F.col("n_baskets") >= min_baskets
    result_scratch = ScratchSpace(df.sparkSession)
    with ScratchSpace(df.sparkSession) as scratch:
        basket_items = scratch.store(
            df.select(basket.alias("basket"), item.alias("item_1")).distinct()
        )
        n_baskets = basket_items.select("basket").distinct().count()
        supports = basket_items.groupBy("item_1").agg(F.count("*").alias("n_baskets"))
        by_size = {1: result_scratch.store(supports.filter(is_frequent))}

        frequent_basket_items = join_skewed(
            basket_items, by_size[1].select("item_1"), "item_1", "left_semi"
        )
        small_baskets, bitmaps = _split_by_basket_size(
            frequent_basket_items, large_basket_size, scratch
        )
        for size in range(2, max_size + 1):
            item_cols = get_item_columns(size)
            small_baskets = _extended(
                scratch.store(small_baskets), ["basket", "size"], item_cols
            )
            counts = small_baskets.groupBy(*item_cols).agg(
                F.count("*").alias("n_baskets")
            )
            if bitmaps is not None:
                bitmaps = scratch.store(bitmaps)
                candidates = _generate_large_basket_candidates(
                    bitmaps, item_cols, min_baskets, scratch
                ).select("*", F.lit(0))
                counts = scratch.store(
                    _sum_basket_counts(counts.union(candidates), item_cols)
                )
                bitmaps = scratch.store(
                    _intersect_bitmaps(counts.select(*item_cols), bitmaps, item_cols)
                )
                large_basket_counts = bitmaps.select(
                    *item_cols, F.bit_count("bits").alias("n_baskets")
                )
                counts = _sum_basket_counts(
                    counts.unionByName(large_basket_counts), item_cols
                )
            by_size[size] = result_scratch.store(counts.filter(is_frequent))
            frequent_itemsets = by_size[size].select(*item_cols)
            small_baskets = join_skewed(
                small_baskets, frequent_itemsets, item_cols, "left_semi"
            )
            if bitmaps is not None:
                bitmaps = join_skewed(
                    bitmaps, frequent_itemsets, item_cols, "left_semi"
                )
    return FrequentItemsets(n_baskets, by_size)


def _split_by_basket_size(
    basket_items: DataFrame, large_basket_size: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame | None]:
    """Return the items of small baskets, and per-item bitmaps of large baskets (``None`` if none).

    Bitmaps hold ``bits`` per ``word``. The largest basket is assigned the lowest bit.
    """
    sizes = (
        basket_items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    baskets = scratch.store(sizes.withColumn("id", F.monotonically_increasing_id()))
    is_large = F.col("size") > large_basket_size
    small_baskets = join_skewed(
        basket_items, baskets.filter(~is_large), "basket"
    ).select(F.col("id").alias("basket"), "size", "item_1")
    if baskets.filter(is_large).isEmpty():
        return small_baskets, None
    sorted_baskets = (
        baskets.filter(is_large).orderBy(F.desc("size"), "id").select("basket")
    )
    large_baskets, _ = assign_sequential_ids(sorted_baskets, "number", 0, 1, scratch)
    word = int_div(F.col("number"), WORD_BITS).alias("word")
    bits = F.bit_or(_bit_mask(F.col("number") % WORD_BITS)).alias("bits")
    return small_baskets, join_skewed(basket_items, large_baskets, "basket").groupBy(
        "item_1", word
    ).agg(bits)


def _generate_large_basket_candidates(
    bitmaps: DataFrame, item_cols: list[str], min_baskets: int, scratch: ScratchSpace
) -> DataFrame:
    """Generate a superset of the itemsets that are frequent in the large baskets alone.

    Each such itemset is generated from the last basket that contains it, by which point both
    parents have occurred in at least ``min_baskets - 1`` earlier baskets. Pairs are generated per
    basket or pooled across the whole word, whichever produces fewer.
    """
    *prefix_cols, last_col, _ = item_cols
    bits, n_bits = F.col("bits"), F.bit_count("bits")
    prior_count = (
        F.sum(n_bits).over(Window.partitionBy(*prefix_cols, last_col).orderBy("word"))
        - n_bits
    )
    bit_positions = F.filter(
        F.sequence(F.lit(0), F.lit(WORD_BITS - 1)), lambda i: F.getbit(bits, i) == 1
    )
    first_eligible = F.greatest(min_baskets - F.col("earlier"), F.lit(1)).cast("int")
    pairing_units = F.array_append(
        F.slice(bit_positions, first_eligible, WORD_BITS), ALL_BITS_MASK
    )
    eligible_parents = scratch.store(
        bitmaps.withColumn("earlier", prior_count)
        .filter(F.col("earlier") + n_bits >= min_baskets)
        .select(
            *prefix_cols,
            last_col,
            "word",
            "bits",
            F.explode(pairing_units).alias("unit"),
        )
    )
    group_cols = ["word", *prefix_cols]
    is_pooled_unit = F.col("unit") == ALL_BITS_MASK
    unit_sizes = eligible_parents.groupBy(*group_cols, "unit").agg(
        F.count("*").alias("size")
    )
    pooling_savings = F.sum(
        F.when(is_pooled_unit, -1).otherwise(1) * F.col("size") ** 2
    )
    selected_units = unit_sizes.withColumn(
        "pooled", pooling_savings.over(Window.partitionBy(*group_cols)) > 0
    )
    selected_units = selected_units.filter(
        (F.col("pooled") == is_pooled_unit) & (F.col("size") > 1)
    ).drop("pooled")
    selected_parents = join_skewed(
        eligible_parents, selected_units, [*group_cols, "unit"]
    )
    pairs = _extended(
        selected_parents, ["word", "unit", "size"], item_cols, carry=["bits"]
    )
    return pairs.filter(F.col("left.bits").bitwiseAND(F.col("right.bits")) != 0).select(
        *item_cols
    )


def _intersect_bitmaps(
    candidates: DataFrame, bitmaps: DataFrame, item_cols: list[str]
) -> DataFrame:
    """Intersect the bitmaps of each candidate's two parents, keeping only non-zero words."""
    *prefix_cols, last_col, new_col = item_cols
    other_bitmaps = bitmaps.withColumnsRenamed(
        {last_col: new_col, "bits": "other_bits"}
    )
    with_first_parent = join_skewed(candidates, bitmaps, [*prefix_cols, last_col])
    with_both_parents = join_skewed(
        with_first_parent, other_bitmaps, [*prefix_cols, new_col, "word"]
    )
    intersection = F.col("bits").bitwiseAND(F.col("other_bits"))
    return with_both_parents.select(
        *item_cols, "word", intersection.alias("bits")
    ).filter("bits != 0")


def _extended(
    itemsets: DataFrame,
    group_cols: list[str],
    item_cols: list[str],
    carry: list[str] | None = None,
) -> DataFrame:
    """Merge each pair of itemsets in a group that differ only in their last item.

    ``itemsets`` must have a ``size`` column holding the group size.
    """
    *prefix_cols, last_col, new_col = item_cols
    pairs = generate_pairs_within_groups(
        itemsets, [*group_cols, *prefix_cols], last_col, F.col("size"), carry or ()
    )
    merged = pairs.withColumns(
        {last_col: F.col("left")[last_col], new_col: F.col("right")[last_col]}
    )
    return merged if carry else merged.drop("left", "right")


def _sum_basket_counts(counts: DataFrame, item_cols: list[str]) -> DataFrame:
    return counts.groupBy(*item_cols).agg(F.sum("n_baskets").alias("n_baskets"))


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))
