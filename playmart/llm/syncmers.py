"""Document fingerprints from closed syncmers (Edgar, 2021), using only Spark SQL functions.

A k-mer is ``k`` consecutive symbols. It is a closed syncmer if its smallest s-mer, by hash, is its
first or last. This depends only on the k-mer itself, so a passage has the same anchors in every
document, and any ``k - s`` consecutive k-mers include at least one. A fingerprint is the array of
a text's anchors, each with a ``hash`` and a ``position`` measured in symbols.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import join_skewed

# Symbols are words, or single characters in scripts without spaces: Thai, Lao, Kana, Han.
WORD_PATTERN = r"[^\s\x{0E00}-\x{0EFF}\x{3040}-\x{9FFF}]+|\S"
CHARACTER_PATTERN = r"(?s)."
PADDING_SYMBOL = -(1 << 63)


def fingerprint(
    text: Column | str, k: int = 6, s: int = 1, symbol_pattern: str = WORD_PATTERN
) -> Column:
    """Return the text's closed syncmers in order. Equal texts have equal fingerprints.

    The text is padded with ``k - 1`` padding symbols on each side, so even a single symbol has
    anchors. Anchors that start in the leading padding have negative positions. A text that is null
    or has no symbols has no anchors. If the smallest s-mer occurs several times, only one
    occurrence needs to be first or last.
    """
    if not 0 < s < k:
        raise ValueError("s must be positive and less than k")
    symbols = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(symbol_pattern), 0
    )
    padding = F.array_repeat(F.lit(PADDING_SYMBOL), k - 1)

    def extract_anchors(padded: Column) -> Column:
        starts = (
            find_syncmer_starts(padded)
            if s == 1
            else _evaluate_once(_hash_ngrams(padded, s), find_syncmer_starts)
        )
        return F.transform(starts, lambda i: build_anchor(padded, i))

    def find_syncmer_starts(s_mers: Column) -> Column:
        n_k_mers = F.size(s_mers) - (k - s)
        return F.filter(
            F.sequence(F.lit(0), n_k_mers - 1),
            lambda i: (
                F.least(s_mers[i], s_mers[i + (k - s)])
                == F.array_min(F.slice(s_mers, i + 1, k - s + 1))
            )
            & (n_k_mers >= k),
        )

    def build_anchor(padded: Column, i: Column) -> Column:
        k_mer_hash = F.xxhash64(F.slice(padded, i + 1, k))
        return F.struct(k_mer_hash.alias("hash"), (i - (k - 1)).alias("position"))

    return _evaluate_once(
        F.concat(padding, F.transform(symbols, lambda x: F.xxhash64(x)), padding),
        extract_anchors,
    )


def format_fingerprint(anchors: Column) -> Column:
    """Format a fingerprint as space-separated ``position:hash`` items, with hexadecimal hashes."""
    items = F.transform(
        anchors, lambda a: F.concat_ws(":", a["position"], F.hex(a["hash"]))
    )
    return F.array_join(items, " ")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' anchor hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def find_aligned_passages(
    queries: DataFrame, corpus: DataFrame, min_anchors: int = 3
) -> DataFrame:
    """Find query passages in a corpus. Both inputs have an id column followed by a fingerprint.

    Shared anchors with the same ``shift`` from query to document position form one passage. Each
    output row has ``query_id``, ``doc_id``, ``shift``, ``n_anchors`` and the ``first`` and ``last``
    anchor positions in the query. Every occurrence of an anchor is counted, on both sides.

    Evenly spaced repeats of an anchor are joined as a single run, so the cost of joining two runs
    is roughly the sum of their lengths rather than the product. Irregular repeats are paired
    individually. Skewed anchors are split across tasks.
    """
    query_runs = (
        _extract_anchor_runs(queries)
        .toDF("query_id", "hash", "q_start", "q_step", "q_size")
        .distinct()
    )
    doc_runs = _extract_anchor_runs(corpus).toDF(
        "doc_id", "hash", "d_start", "d_step", "d_size"
    )
    # Split runs with different steps into interleaved runs that share a common step.
    is_same_step = F.col("q_step") == F.col("d_step")
    pairs = join_skewed(doc_runs, query_runs, "hash").withColumn(
        "step",
        F.when(is_same_step, F.col("q_step")).otherwise(
            F.col("q_step") * F.col("d_step")
        ),
    )
    pairs = _with_common_step(_with_common_step(pairs, "q"), "d")
    lag = F.col("lag")
    step = F.col("step")
    start = F.col("q_start")
    low = F.greatest(-lag, F.lit(0))
    high = F.least(F.col("q_size"), F.col("d_size") - lag) - 1
    shift = (F.col("d_start") - start + lag * step).cast("int")
    return (
        pairs.withColumn(
            "lag", F.explode(F.sequence(1 - F.col("q_size"), F.col("d_size") - 1))
        )
        .groupBy("query_id", "doc_id", shift.alias("shift"))
        .agg(
            F.sum(high - low + 1).alias("n_anchors"),
            F.min(start + low * step).cast("int").alias("first"),
            F.max(start + high * step).cast("int").alias("last"),
        )
        .filter(F.col("n_anchors") >= min_anchors)
    )


def _extract_anchor_runs(fingerprints: DataFrame) -> DataFrame:
    """Return the id, ``hash``, ``start``, ``step`` and ``size`` of each evenly spaced anchor run."""

    def build_runs(anchors: Column) -> Column:
        def gap_before(i: Column) -> Column:
            """Return the distance from the previous anchor, or null if its hash differs."""
            current = F.get(anchors, i)
            previous = F.get(anchors, i - 1)
            return F.when(
                current["hash"] == previous["hash"],
                current["position"] - previous["position"],
            )

        def build_run(start: Column, end: Column) -> Column:
            size = F.coalesce(end, F.size(anchors)) - start
            return F.struct(
                anchors[start]["hash"].alias("hash"),
                anchors[start]["position"].alias("start"),
                F.when(size > 1, gap_before(start + 1))
                .otherwise(1)
                .cast("long")
                .alias("step"),
                size.alias("size"),
            )

        indices = F.transform(anchors, lambda _, i: i)
        starts = F.filter(
            indices,
            lambda i: gap_before(i).isNull() | (gap_before(i) != gap_before(i - 1)),
        )
        return _evaluate_once(
            starts,
            lambda s: F.transform(
                s, lambda start, i: build_run(start, F.get(s, i + 1))
            ),
        )

    sorted_anchors = F.sort_array("anchors")
    return fingerprints.toDF("id", "anchors").select(
        "id", F.inline(_evaluate_once(sorted_anchors, build_runs))
    )


def _with_common_step(pairs: DataFrame, side: str) -> DataFrame:
    """Split one side's run into interleaved runs spaced by ``step``, a multiple of its own step."""
    start, step, size = (F.col(f"{side}_{name}") for name in ("start", "step", "size"))
    stride = F.call_function("div", F.col("step"), step)
    subrun_idx = F.col("nth")
    return pairs.withColumn(
        "nth", F.explode(F.sequence(F.lit(0), F.least(stride, size) - 1))
    ).withColumns(
        {
            f"{side}_start": start + subrun_idx * step,
            f"{side}_size": F.call_function("div", size - subrun_idx - 1, stride) + 1,
        }
    )


def _hash_ngrams(symbols: Column, width: int) -> Column:
    starts = F.sequence(F.lit(1), F.size(symbols) - width + 1)
    return F.transform(starts, lambda i: F.xxhash64(F.slice(symbols, i, width)))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of per element inside a lambda."""
    return F.transform(F.array(value), func)[0]
