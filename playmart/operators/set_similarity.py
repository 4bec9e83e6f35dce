"""Exact Jaccard similarity self-join using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

When all sets use the same token order, rarest first, two similar sets must share a prefix token.
Only the prefixes are joined, so very frequent tokens do not generate candidate pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.numbers import int_div
from playmart.operators.joins import join_skewed
from playmart.operators.keys import ROW_BITS
from playmart.operators.ordered import with_row_number
from playmart.operators.tiles import generate_pairs_within_groups
from playmart.scratch import ScratchSpace, materialize

# A token ID holds a unique ID in this many low bits and its frequency bucket in the high bits.
ID_BITS = 56


def find_similar_sets(
    df: DataFrame,
    id_col: str,
    token_cols: Sequence[str],
    threshold: Fraction,
    min_size: int = 1,
) -> DataFrame:
    """Find all pairs of IDs whose token sets have a Jaccard similarity of at least ``threshold``.

    Returns ``first`` and ``second`` (with ``first < second``), ``n_shared`` and ``jaccard``.
    """
    with ScratchSpace(df.sparkSession) as scratch:
        set_tokens = scratch.store(
            df.select(F.col(id_col).alias("owner"), *token_cols).distinct()
        )
        ordered_tokens = scratch.store(
            _order_tokens(set_tokens, token_cols, min_size, scratch)
        )
        candidates = _generate_candidate_pairs(ordered_tokens, threshold)
        left_tokens = ordered_tokens.select(F.col("owner").alias("first"), "token")
        right_tokens = ordered_tokens.select(F.col("owner").alias("second"), "token")
        candidate_tokens = join_skewed(left_tokens, candidates, "first")
        overlaps = (
            join_skewed(
                candidate_tokens, right_tokens, ["second", "token"], "left_semi"
            )
            .groupBy(*candidates.columns)
            .agg(F.count("*").alias("n_shared"))
        )
        n_shared = F.col("n_shared")
        n_union = F.col("both_sizes") - n_shared
        similar_pairs = overlaps.filter(n_shared >= _ceil_multiply(n_union, threshold))
        jaccard = (n_shared / n_union).alias("jaccard")
        return materialize(similar_pairs.select("first", "second", "n_shared", jaccard))


def _order_tokens(
    df: DataFrame, token_cols: Sequence[str], min_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each ``owner`` and encoded ``token`` with its ``position`` and the set's ``size``."""
    frequency_bucket = F.floor(F.log2("count"))
    token_id = F.shiftleft(frequency_bucket, ID_BITS) + F.monotonically_increasing_id()
    vocab = scratch.store(
        df.groupBy(*token_cols).count().select(*token_cols, token_id.alias("token"))
    )
    set_sizes = df.groupBy("owner").agg(F.count("*").alias("size"))
    encoded = join_skewed(df, vocab, token_cols).select("owner", "token")
    block = F.shiftright("token", ROW_BITS)
    ranked = with_row_number(encoded, ["owner"], block, ["token"], "position")
    return join_skewed(ranked, set_sizes.filter(F.col("size") >= min_size), "owner")


def _generate_candidate_pairs(
    ordered_tokens: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the pairs that can still reach the threshold, given their prefix overlap."""
    tokens = ordered_tokens.withColumn(
        "tail", _ceil_multiply(F.col("size"), threshold) - 1
    )
    prefixes = tokens.withColumn("rest", F.col("size") - F.col("position")).filter(
        "rest >= tail"
    )
    token_counts = (
        prefixes.groupBy("token")
        .agg(F.count("*").alias("n_owners"))
        .filter("n_owners > 1")
    )
    prefix_matches = generate_pairs_within_groups(
        join_skewed(prefixes, token_counts, "token"),
        ["token"],
        "owner",
        F.col("n_owners"),
        carry=["size", "tail", "rest"],
    )

    def get_pair_cols(field: str) -> tuple[Column, Column]:
        return F.col("left")[field], F.col("right")[field]

    smaller_size = F.least(*get_pair_cols("size"))
    larger_size = F.greatest(*get_pair_cols("size"))
    pairs = (
        prefix_matches.filter(smaller_size >= _ceil_multiply(larger_size, threshold))
        .groupBy(
            F.col("left.owner").alias("first"),
            F.col("right.owner").alias("second"),
            (smaller_size + larger_size).alias("both_sizes"),
        )
        .agg(
            F.count("*").alias("in_fronts"),
            F.min(
                F.least(*get_pair_cols("rest"), F.greatest(*get_pair_cols("tail")))
            ).alias("still_possible"),
        )
    )
    min_overlap = _ceil_multiply(F.col("both_sizes"), threshold / (1 + threshold))
    return pairs.filter(pairs.in_fronts + pairs.still_possible >= min_overlap).select(
        "first", "second", "both_sizes"
    )


def _ceil_multiply(value: Column, factor: Fraction) -> Column:
    return int_div(
        value * factor.numerator + (factor.denominator - 1), factor.denominator
    )
