"""Exact BM25 search over a corpus for a batch of queries.

Each task builds an inverted index of its own documents, one shard at a time, so the text is never
shuffled and even a term that occurs in every document has one bounded posting list per shard. A
search joins the query terms to those posting lists, ranks each shard for a block of queries, and
merges the per-shard top-k results. Weights are computed over the whole corpus and scores are
integers, so the result does not depend on the sharding.

A sample of pilot shards, about sqrt(n_shards), is ranked first. Their k-th best score is a lower
bound for the final top k, so it is used as the score threshold for the remaining shards. This
leaves about 2k * sqrt(n_shards) candidates to merge per query, instead of k from every shard.
"""

from __future__ import annotations

import math
import secrets
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.filesystem import escape_glob
from playmart.llm.arrays import to_binary_array, to_list_array, run_offsets
from playmart.llm.batches import (
    ROW_BYTES,
    with_arrow_columns,
    arrow_schema,
    iter_slices,
    make_record_batch,
    sanitize_text,
)
from playmart.llm.hybrid_ranking import ScoredPostings, top_k_documents
from playmart.llm.terms import numbered, spellings, extract_terms
from playmart.operators.joins import join_skewed, measure_size_bytes
from playmart.operators.rows import top_n_per_group
from playmart.scratch import ScratchSpace

SHARD_BYTES = 16 << 20
TERMS_PER_BLOCK = 100_000
BROADCAST_BYTES = 16 << 20
# A posting list is short if it covers at most 1 / SHORT_LIST_RATIO of a shard's documents.
SHORT_LIST_RATIO = 8
MERGE_FAN_IN = 64
MAX_PILOTS = 4096

# Each row holds a term's posting list for one shard or, if term is null, the shard's document metadata.
INDEX_ENTRY_SCHEMA = "shard long, term string, df long, postings binary, ids array<long>, lengths array<long>"
HIT_SCHEMA = "query long, shard long, doc long, score long"


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 scoring for a corpus of ``n_docs`` documents and ``n_terms`` total terms."""

    n_docs: int
    n_terms: int
    k1_tenths: int
    b_percent: int

    def weight(self, doc_freq: Column) -> Column:
        """Return the inverse document frequency, scaled by 1,000."""
        return F.floor(1000 * F.log(F.lit(2.0 * self.n_docs + 2) / (2 * doc_freq + 1)))

    def damping(self, doc_lengths: Iterable[int]) -> np.ndarray:
        """Return each document's length norm, ``k1 * (1 - b + b * dl / avgdl)``, scaled by 1,000."""
        scaled_lengths = (
            self.b_percent * n * self.n_docs // max(self.n_terms, 1)
            for n in doc_lengths
        )
        return self.k1_tenths * (
            100 - self.b_percent + np.fromiter(scaled_lengths, np.int64)
        )

    @staticmethod
    def saturation(tf: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the term frequency saturation factor, scaled by 1,000,000."""
        return 1_000_000_000 * tf // (1000 * tf + length_norms)


@dataclass(frozen=True)
class TextIndex:
    """A persisted inverted index built by ``index_documents``, reusable across searches.

    ``n_docs`` is the number of documents with at least one term, and ``n_terms`` their total length.
    """

    rows: DataFrame
    n_docs: int
    n_terms: int
    n_shards: int

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        id_col: str = "item_id",
        text_col: str = "text",
        k1_tenths: int = 12,
        b_percent: int = 25,
        terms_per_block: int = TERMS_PER_BLOCK,
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> DataFrame:
        """Return the top ``k`` documents per query as ``id_col``, ``rank``, ``doc_id`` and ``score``.

        Scores are BM25 scaled by 1e9, and a repeated query term counts once per occurrence. Only
        positive scores are returned, so a null, empty or unmatched query produces no rows. Ties are
        broken by ascending ``doc_id``, nulls last. Each row is a separate query, even if its id is
        null or duplicated, and long queries are not truncated.

        Query terms are broadcast if their size is at most ``broadcast_bytes``, and shuffled
        otherwise. Each task ranks one shard for a block of about ``terms_per_block`` query terms.
        """
        if k < 1 or k1_tenths < 0 or not 0 <= b_percent <= 100:
            raise ValueError(
                "k must be positive, k1 not negative, and b from 0 to 100 percent"
            )
        bm25 = Bm25(self.n_docs, self.n_terms, k1_tenths, b_percent)
        scratch = ScratchSpace(queries.sparkSession)
        texts = queries.select(
            F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
        )
        tokenized_queries = scratch.store(
            with_arrow_columns(
                texts, _tokenize_terms, "terms array<string>", "text"
            ).select(F.monotonically_increasing_id().alias("query"), "id", "terms")
        )
        query_terms = tokenized_queries.select(
            "query", F.explode("terms").alias("term")
        )
        n_blocks = max(1, math.ceil(query_terms.count() / terms_per_block))
        join_fn = (
            _broadcast_join
            if measure_size_bytes(query_terms) <= broadcast_bytes
            else join_skewed
        )

        weights = scratch.store(
            join_fn(self.rows, query_terms.select("term").distinct(), "term")
            .groupBy("term")
            .agg(bm25.weight(F.sum("df")).alias("weight"))
            .filter(F.col("weight") > 0)
        )
        term_counts = query_terms.groupBy("query", "term").count()
        query_block = F.pmod(F.xxhash64("query"), F.lit(n_blocks)).alias("block")
        all_blocks = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")

        def search_shards(
            index_rows: DataFrame, terms_with_thresholds: DataFrame
        ) -> DataFrame:
            term_queries = F.collect_list(F.struct("query", "count", "floor")).alias(
                "askers"
            )
            block_terms = (
                terms_with_thresholds.groupBy(query_block, "term")
                .agg(term_queries)
                .join(weights, "term")
            )
            shard_metadata = index_rows.filter(F.isnull("term")).select(
                "shard", all_blocks, "ids", "lengths"
            )
            return (
                join_fn(index_rows, scratch.store(block_terms), "term")
                .select("shard", "block", "postings", "weight", "askers")
                .unionByName(shard_metadata, allowMissingColumns=True)
                .groupBy("shard", "block")
                .applyInArrow(_make_shard_ranker(bm25, k), HIT_SCHEMA)
            )

        is_pilot = F.col("shard").isin(self._pilots())
        pilot_hits = scratch.store(
            _merge_top_k(
                search_shards(
                    self.rows.filter(is_pilot),
                    term_counts.withColumn("floor", F.lit(1)),
                ),
                k,
            )
        )
        thresholds = pilot_hits.filter(F.col("rank") == k).select(
            "query", F.col("score").alias("floor")
        )
        counts_with_thresholds = term_counts.join(thresholds, "query", "left").fillna(
            {"floor": 1}
        )
        hits = search_shards(self.rows.filter(~is_pilot), counts_with_thresholds)
        ranked = _merge_top_k(hits.unionByName(pilot_hits.select(hits.columns)), k)
        results = ranked.join(tokenized_queries.select("query", "id"), "query")
        return results.select("id", "rank", "doc", "score").toDF(
            id_col, "rank", "doc_id", "score"
        )

    def _pilots(self) -> list[int]:
        shards = (
            self.rows.filter(F.isnull("term"))
            .select("shard")
            .orderBy(F.xxhash64("shard"))
        )
        return [
            shard
            for (shard,) in shards.take(min(math.isqrt(self.n_shards), MAX_PILOTS))
        ]


def index_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
    path: str | None = None,
) -> TextIndex:
    """Build an inverted index of documents identified by integer ids.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null texts
    and texts without terms are not counted and never match. Each row is a separate document, even
    if its id is null or duplicated. Texts larger than ``shard_bytes`` are indexed in full.

    The index lasts until the application ends, unless ``path`` gives a new directory to write it to.
    """
    spark = docs.sparkSession
    path = path or ScratchSpace(spark).new_path()
    texts = docs.select(F.col(id_col).cast("long"), sanitize_text(text_col))
    index_partition = partial(
        _build_inverted_index,
        schema=arrow_schema(INDEX_ENTRY_SCHEMA),
        shard_bytes=shard_bytes,
        salt=secrets.randbits(63),
    )
    texts.toDF("id", "text").mapInArrow(
        index_partition, INDEX_ENTRY_SCHEMA
    ).write.parquet(path)
    return open_index(spark, path)


def open_index(spark: SparkSession, *paths: str) -> TextIndex:
    """Open the indexes that ``index_documents`` wrote to ``paths`` as a single corpus.

    No corpus-wide statistics are stored, so new documents can be indexed incrementally. Opening the
    new index together with the earlier ones gives the same ranking as a full rebuild.
    """
    rows = spark.read.schema(INDEX_ENTRY_SCHEMA).parquet(*map(escape_glob, paths))
    lengths = rows.select(F.posexplode("lengths").alias("place", "n"))
    totals = (F.count_if(F.col("n") > 0), F.sum("n"), F.count_if(F.col("place") == 0))
    n_docs, n_terms, n_shards = lengths.agg(*totals).first()
    return TextIndex(rows, n_docs, n_terms or 0, n_shards)


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[list[list[pa.Array]]]:
    slices, size_bytes = [], 0
    for ids, texts in iter_slices(batches, max(1, shard_bytes // 16)):
        slices.append([ids, texts])
        size_bytes += texts.nbytes + ROW_BYTES * len(texts)
        if size_bytes >= shard_bytes:
            yield slices
            slices, size_bytes = [], 0
    if slices:
        yield slices


def _build_inverted_index(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, shard_bytes: int, salt: int
) -> Iterator[pa.RecordBatch]:
    """Yield the document metadata and posting lists for each shard of a partition.

    A posting is a (document index, term frequency) pair, with documents numbered in id order.
    ``salt`` prevents shard id collisions between separately built indexes.
    """
    for shard_idx, slices in enumerate(_iter_shards(batches, shard_bytes)):
        shard_id = salt ^ (TaskContext.get().partitionId() << 32 | shard_idx)
        ids, texts = map(pa.concat_arrays, zip(*slices))
        id_order = pc.sort_indices(ids)
        terms = extract_terms(texts.take(id_order))
        codes, vocabulary = numbered(terms)
        token_doc_idx = np.repeat(np.arange(len(ids)), terms.counts)
        term_doc_keys, tf = np.unique(
            codes * len(ids) + token_doc_idx, return_counts=True
        )
        term_idx, doc_idx = np.divmod(term_doc_keys, len(ids))
        offsets = run_offsets(term_idx)
        postings = to_binary_array(
            np.column_stack((doc_idx, tf)).astype("<u4"), 2 * offsets
        )
        doc_metadata = (
            to_list_array(column, [0, len(ids)])
            for column in (ids.take(id_order), terms.counts)
        )
        yield make_record_batch(
            schema, [[shard_id], [None], [None], [None], *doc_metadata]
        )
        nulls = pa.nulls(len(vocabulary))
        columns = [
            np.full(len(nulls), shard_id),
            vocabulary,
            np.diff(offsets),
            postings,
        ]
        yield make_record_batch(schema, [*columns, nulls, nulls])


def _make_shard_ranker(bm25: Bm25, k: int):
    schema = arrow_schema(HIT_SCHEMA)

    def rank_shard(group: pa.Table) -> pa.Table:
        (shard,) = group.filter(pc.is_valid(group["ids"])).to_pylist()
        ids = shard["ids"]
        length_norms = bm25.damping(shard["lengths"])
        postings_by_query = defaultdict(list)
        for term in (
            group.select(["postings", "weight", "askers"]).drop_null().to_pylist()
        ):
            doc_idx, tf = (
                np.frombuffer(term["postings"], "<u4")
                .reshape(-1, 2)
                .T.astype(np.int64, "C")
            )
            scored_postings = ScoredPostings(
                doc_idx, term["weight"] * bm25.saturation(tf, length_norms[doc_idx])
            )
            for query in term["askers"]:
                postings_by_query[query["query"], query["floor"]].append(
                    scored_postings.times(query["count"])
                )
        max_short_length = len(ids) // SHORT_LIST_RATIO
        hits = [
            {
                "query": query_id,
                "shard": shard["shard"],
                "doc": ids[doc_idx],
                "score": score,
            }
            for (query_id, min_score), posting_lists in postings_by_query.items()
            for score, doc_idx in top_k_documents(
                posting_lists, k, max_short_length, min_score
            )
        ]
        return pa.Table.from_pylist(hits, schema)

    return rank_shard


def _merge_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Merge the top ``k`` hits in two stages, so no task collects a query's hits from all shards."""
    order = [F.desc("score"), F.col("doc").asc_nulls_last()]
    bucketed = hits.withColumn("heat", F.pmod(F.xxhash64("shard"), F.lit(MERGE_FAN_IN)))
    return top_n_per_group(
        top_n_per_group(bucketed, ["query", "heat"], order, k), ["query"], order, k
    )


def _tokenize_terms(texts: pa.Array) -> list:
    terms = extract_terms(texts)
    return [to_list_array(spellings(terms).cast(pa.string()), terms.first)]


def _broadcast_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    return left.join(F.broadcast(right), on)
