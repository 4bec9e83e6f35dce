from __future__ import annotations

import random
import struct
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from playmart.llm import jobs
from playmart.llm.piece_codec import PieceModel, decode_pieces, encode_pieces
from playmart.llm.piece_lattice import Lattice, find_best_boundary_states
from playmart.llm.segments import get_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_sorted_rows
from tests.support import data_dir

MODEL_PATH = get_tokenizer_path(jobs.PIECE_MODEL_FILE)
REFERENCE_PROCESSOR = SentencePieceProcessor(model_file=MODEL_PATH)
MODEL = PieceModel(Path(MODEL_PATH).read_bytes())
PIECE_STRINGS = MODEL.spellings()
FRAGMENTS = [*"aeinrst =-.\n\t1é漢😀𓀀", "   ", "the", "ing", "====", "<s>", "<0x41>"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_encoding_matches_sentencepiece_and_round_trips(text):
    (ids,) = MODEL.encode(pa.array([text]))
    assert ids.to_pylist() == [REFERENCE_PROCESSOR.encode(text)]
    assert (
        b"".join(PIECE_STRINGS[piece_id] for piece_id in ids[0].as_py())
        == (text and f" {text}").encode()
    )


@pytest.mark.parametrize("seed", range(20))
def test_unigram_scan_finds_optimal_segmentation(seed):
    rng = random.Random(seed)
    pieces = ["".join(p) for n in (1, 2, 3, 4) for p in product("ab", repeat=n)]
    scores = {
        p: -rng.uniform(1, 9) for p in pieces if len(p) == 1 or rng.random() < 0.6
    }
    text = "".join(rng.choices("ab", k=13))
    lattice = Lattice(scores, merges=False)

    def enumerate_segmentations(suffix):
        prefixes = [piece for piece in scores if suffix.startswith(piece)]
        return [
            [p, *tail]
            for p in prefixes
            for tail in enumerate_segmentations(suffix[len(p) :])
        ] or [[]]

    boundaries = [*range(0, 13, rng.randint(1, 5)), 13]
    states = [lattice.states_at(text, boundary) for boundary in boundaries]
    matrices = [
        lattice.transfer(text, *state_pair, end)
        for state_pair, end in zip(pairwise(states), boundaries[1:])
    ]
    best_states = [
        candidates[i]
        for candidates, i in zip(
            states, find_best_boundary_states(matrices), strict=True
        )
    ]
    path = [
        piece
        for endpoints in pairwise(best_states)
        for piece in lattice.path(text, *endpoints)
    ]
    best_score = max(
        sum(map(scores.get, segmentation))
        for segmentation in enumerate_segmentations(text)
    )
    for actual in (path, list(map(lattice.spell, lattice.best_paths([text])[0]))):
        assert "".join(actual) == text and np.isclose(
            sum(map(scores.get, actual)), best_score
        )


@pytest.mark.parametrize("chunk_chars", [3, 50, 4096])
def test_token_ids_are_independent_of_chunk_size(spark, chunk_chars):
    rng = random.Random(chunk_chars)
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "w" * 5001,
        " " * 131,
        "=" * 77 + "-",
        "internationalisation" * 9,
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=150)) for _ in range(10)]
    doc_ids = [*range(len(texts)), *[None] * (len(texts) - 1), len(texts) - 1]
    docs_df = documents(spark, texts * 2, doc_ids)
    rows = collect_sorted_rows(
        decode_pieces(encode_pieces(docs_df, MODEL_PATH, chunk_chars), MODEL_PATH)
    )
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert row["ids"] == REFERENCE_PROCESSOR.encode(row["text"] or "")
        assert (row["decoded"], row["_document"]) == (row["text"] or "", "extra")


def build_model_bytes(pieces: dict[str, float], model_type: int) -> bytes:
    """Serialize a synthetic SentencePiece model without byte fallback or normalisation."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    scored_entries = (
        encode_field(1, p.encode()) + b"\x15" + struct.pack("<f", s)
        for p, s in pieces.items()
    )
    entries = [encode_field(1, b"<unk>") + b"\x18\x02", *scored_entries]
    return b"".join(encode_field(1, entry) for entry in entries) + encode_field(
        2, bytes([0x18, model_type])
    )


@pytest.mark.parametrize(
    ("model_type", "step"), [(1, 0.37), (2, 1)], ids=["unigram", "bpe"]
)
def test_merges_consecutive_unknowns_without_byte_fallback(
    spark, tmp_path, model_type, step
):
    pieces = {
        piece: -step * 2**n
        for n, piece in enumerate(["ab", "▁a", "▁ab", "a", "b", "▁"])
    }
    (tmp_path / "model").write_bytes(build_model_bytes(pieces, model_type))
    processor = SentencePieceProcessor(model_file=str(tmp_path / "model"))
    rng = random.Random(0)
    texts = [
        "漢字",
        "é" * 30,
        *("".join(rng.choices("aab 漢😀", k=n)) for n in range(40)),
    ]
    rows = collect_sorted_rows(
        encode_pieces(documents(spark, texts), str(tmp_path / "model"), 8)
    )
    assert [row["ids"] for row in rows] == processor.encode(texts)


def test_decodes_edge_case_ids_and_encodes_empty_input(spark):
    word_id = REFERENCE_PROCESSOR.piece_to_id("▁the")
    lead_byte_id = REFERENCE_PROCESSOR.piece_to_id("<0xC3>")
    rows = [
        (0, None),
        (1, [1, word_id, 2]),
        (2, [word_id, None, -1, 10**6]),
        (3, [lead_byte_id]),
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id int, ids array<int>")
    decoded_rows = collect_sorted_rows(decode_pieces(encoded_df, MODEL_PATH))
    assert [row["decoded"] for row in decoded_rows] == [
        "",
        "the",
        "the" + " ⁇ " * 3,
        "\ufffd",
    ]
    assert encode_pieces(documents(spark, []), MODEL_PATH).count() == 0


def test_job_matches_sentencepiece(spark):
    input_dir = data_dir("sf0.01")
    texts = (
        pq.read_table(f"{input_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    rows = collect_sorted_rows(jobs.sentence_piece_ids(spark, input_dir))
    assert [row["ids"] for row in rows] == REFERENCE_PROCESSOR.encode(
        texts, num_threads=1
    )
    assert all(row["round_trip"] for row in rows)
