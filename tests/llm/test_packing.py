from __future__ import annotations

import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playmart.llm import jobs
from playmart.llm.grouping_ga import Island
from playmart.llm.packing import EvolutionConfig, pack_sequences
from playmart.llm.segments import get_tokenizer_path
from playmart.llm.token_pieces import TextEncoder, tokenize_into_pieces
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import to_multiset, data_dir, frame

TOKENIZER_PATH = get_tokenizer_path(jobs.BYTE_BPE_FILE)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = TextEncoder(Path(TOKENIZER_PATH).read_text())
FRAGMENTS = [
    *"ab Z.,!*'s1é×÷ÿ\n\t\r\x0b\x1c\x85\xa0\u2003\u3000漢😀",
    "  ",
    "'ll",
    "<|endoftext|>",
]


def ids_of(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def count_gapless_sequences(rows, capacity):
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == end_offsets[row["sequence_id"]]
        end_offsets[row["sequence_id"]] += row["length"]
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def generate_triplet_sizes(count):
    """Generate triplets that exactly fill ``count`` bins of 1000, a hard case for greedy packing."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, count)
    second = rng.integers(250, (1000 - first) // 2)
    return np.concatenate((first, second, 1000 - first - second))


def min_bins_brute_force(sizes, capacity, bin_loads=()):
    """Return the minimum number of bins by trying every item in every bin."""
    if not sizes:
        return len(bin_loads)
    size, *remaining = sizes
    next_states = {
        tuple(sorted((*bin_loads[:n], load + size, *bin_loads[n + 1 :])))
        for n, load in enumerate((*bin_loads, 0))
        if load + size <= capacity
    }
    return min(
        min_bins_brute_force(remaining, capacity, state) for state in next_states
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=6)
)
def test_per_word_encoding_matches_tokenizer(texts):
    assert ENCODER(pa.array(texts, pa.string())).to_pylist() == list(map(ids_of, texts))


def test_splits_only_long_documents_with_remainder_piece_first(spark):
    texts = [*EDGE_CASE_TEXTS[:-1], " a" * 7, " a" * 8, " a" * 15, " a" * 20]
    pieces = (
        tokenize_into_pieces(documents(spark, texts), TOKENIZER_PATH, 8, 2)
        .orderBy("piece")
        .collect()
    )
    for doc_id, text in enumerate(texts):
        doc_pieces = [piece for piece in pieces if piece.doc_id == doc_id]
        assert np.frombuffer(b"".join(p.ids for p in doc_pieces), "<u4").tolist() == [
            *ids_of(text),
            2,
        ]
        assert (
            all(piece.length == 8 for piece in doc_pieces[1:])
            and 0 < doc_pieces[0].length <= 8
        )
        assert [p.start for p in doc_pieces] == [
            sum(q.length for q in doc_pieces[: p.piece]) for p in doc_pieces
        ]


def test_crossover_assigns_each_item_to_one_bin_within_capacity():
    island = Island(generate_triplet_sizes(30), 1000, np.random.default_rng(1))
    parents = island.founders(2)
    for _ in range(50):
        parents = [parents[1], island.crossover(*parents)]
        bin_loads = island.fills(parents[1])
        assert (
            bin_loads.min() > 0
            and bin_loads.max() <= 1000
            and bin_loads.sum() == 30_000
        )


@pytest.fixture(scope="module")
def small_cases():
    """Return the bin counts from greedy, genetic and exhaustive search on 60 small inputs."""
    rng, bin_counts = np.random.default_rng(2), []
    for _ in range(60):
        sizes = rng.integers(20, 48, 9)
        island = Island(sizes, 100, rng)
        population = island.founders(8)
        evolved = island.evolve(population, 8, 200)[0]
        bin_counts.append(
            (
                population[0].max() + 1,
                evolved.max() + 1,
                min_bins_brute_force(sizes.tolist(), 100),
            )
        )
    return np.array(bin_counts).T


def test_evolved_bin_count_is_between_optimum_and_greedy(small_cases):
    greedy, evolved, optimum = small_cases
    assert all(optimum <= evolved) and all(evolved <= np.minimum(greedy, optimum + 1))
    assert evolved.sum() < greedy.sum()


@pytest.mark.xfail(
    strict=True, reason="the search can miss a packing that leaves almost no room"
)
def test_evolution_reaches_optimum_on_small_cases(small_cases):
    _, evolved, optimum = small_cases
    assert all(evolved == optimum)


def test_island_model_outperforms_best_fit_decreasing(spark):
    sizes = generate_triplet_sizes(40)
    n_greedy_bins = (
        Island(sizes, 1000, np.random.default_rng(0)).founders(1)[0].max() + 1
    )
    packed = pack_sequences(
        frame(spark, length=sizes), 1000, search=EvolutionConfig(generations=200)
    )
    assert (
        40
        <= count_gapless_sequences(packed.toArrow().to_pylist(), 1000)
        < n_greedy_bins
    )


def test_sharded_packing_handles_duplicates_and_invalid_lengths(spark):
    lengths = [*[3, 7] * 40, 10, 10, None, 0, 11]
    pieces = frame(
        spark, length=lengths, offset=["clash"] * 85, _item=["extra"] * 85
    ).coalesce(1)
    packed = pack_sequences(
        pieces, 10, search=EvolutionConfig(shard_items=20, epochs=1)
    )
    assert to_multiset(packed, "length", "_item") == to_multiset(
        pieces, "length", "_item"
    )
    assert count_gapless_sequences(packed.dropna().toArrow().to_pylist(), 10) == 42
    assert to_multiset(packed.filter("sequence_id IS NULL"), "length") == {
        (None,): 1,
        (0,): 1,
        (11,): 1,
    }


def test_empty_input(spark):
    assert (
        pack_sequences(
            tokenize_into_pieces(documents(spark, []), TOKENIZER_PATH, 8, 2), 8
        ).count()
        == 0
    )


def test_job_packs_all_tokens_near_lower_bound(spark):
    input_dir = data_dir("sf0.01")
    docs = pq.read_table(f"{input_dir}/documents.parquet").to_pylist()
    tokens_by_doc = {
        doc["doc_id"]: np.array([*ids_of(doc["text"]), 2], "<u4") for doc in docs
    }
    rows = jobs.packed_pieces(spark, input_dir).toArrow().to_pylist()
    n_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(row["length"] for row in rows) == n_tokens
    for row in rows:
        assert row["ids_crc32"] == zlib.crc32(
            tokens_by_doc[row["doc_id"]][row["start"] :][: row["length"]]
        )
    assert count_gapless_sequences(rows, 1024) <= 1.005 * n_tokens / 1024
