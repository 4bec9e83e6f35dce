"""SentencePiece encoding and decoding, using a parallel scan to encode large documents.

Large documents are split at fixed offsets, possibly mid-word, and the chunks are distributed across
tasks. Each chunk produces a transfer matrix between the pieces that could span its two boundaries.
Multiplying the matrices resolves the boundary pieces, after which each chunk is backtraced
independently. Single-chunk documents have known boundaries and are encoded without a shuffle.
Decoding is a table lookup in Spark SQL.
"""

from __future__ import annotations

from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from playmart.llm.arrays import flatten_list_array, to_list_array, slice_by_size
from playmart.llm.batches import (
    with_arrow_columns,
    document_key,
    iter_slices,
    sanitize_text,
    unique_column_name,
)
from playmart.llm.piece_lattice import (
    Lattice,
    find_best_boundary_states,
    max_plus_matmul,
)
from playmart.llm.segments import ID_LIST_TYPE, TEXT_BYTES_PER_CALL, SegmentCache
from playmart.scratch import materialize

CHUNK_CHARS = 32_768
CHARS_PER_PASS = 150_000
SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "
CHUNK_SCHEMA = "document long, chunk int, text string, start int, stop int"
BOUNDARY_SCHEMA = "document long, chunk int, entry int, final int"


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    chunk_chars: int = CHUNK_CHARS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add an ``ids`` column of token IDs matching SentencePiece's encoding of each full text.

    The result does not depend on ``chunk_chars``. Null and empty texts produce no tokens, and null
    or duplicate document IDs are supported. The model file is read on the driver and must be a BPE
    or unigram model without user-defined symbols. If the model has no byte fallback, consecutive
    unknown characters collapse into a single unknown token.
    """
    model = PieceModel(Path(model_path).read_bytes())
    text = sanitize_text(text_col)
    is_large = F.length(text) > chunk_chars
    small_df = with_arrow_columns(
        docs.filter(~is_large),
        model.encode,
        "ids array<int>",
        text,
        slice_bytes=TEXT_BYTES_PER_CALL,
    )

    key_col = unique_column_name(docs, "document")
    large_df = docs.filter(is_large).withColumn(key_col, document_key(id_col, text_col))
    chunks = (
        large_df.select(key_col, text)
        .mapInArrow(partial(_split_into_chunks, model, chunk_chars), CHUNK_SCHEMA)
        .dropDuplicates(["document", "chunk"])
    )
    span_cols = ("text", "start", "stop")
    chunks = materialize(
        with_arrow_columns(
            chunks, model.matrices, "n_entries int, matrix binary", *span_cols
        )
    )
    boundaries = (
        chunks.drop(*span_cols)
        .groupBy("document")
        .applyInArrow(_resolve_chunk_boundaries, BOUNDARY_SCHEMA)
    )
    resolved_df = chunks.join(boundaries.hint("shuffle_hash"), ["document", "chunk"])
    chunk_ids_df = with_arrow_columns(
        resolved_df, model.backtrace, "ids array<int>", *span_cols, "entry", "final"
    )
    ordered_ids = F.flatten(
        F.sort_array(F.collect_list(F.struct("chunk", "ids")))["ids"]
    )
    doc_ids_df = chunk_ids_df.groupBy(F.col("document").alias(key_col)).agg(
        ordered_ids.alias("ids")
    )
    encoded_df = small_df.unionByName(
        large_df.drop("ids").join(doc_ids_df, key_col).drop(key_col)
    )

    unk_id = model.processor.unk_id()
    if model.processor.piece_to_id("<0x00>") != unk_id:
        return encoded_df
    collapsed_ids = F.filter(
        "ids", lambda x, i: (x != unk_id) | ~F.get("ids", i - 1).eqNullSafe(x)
    )
    return encoded_df.withColumn("ids", collapsed_ids)


def decode_pieces(df: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """Decode token IDs into a ``decoded`` text column. A null array decodes to an empty string.

    Control tokens are dropped, null and unknown IDs decode to the model's unknown-text marker, and
    invalid UTF-8 bytes decode to U+FFFD. The round trip is lossless if the model has byte fallback
    and applies no normalization, except that SentencePiece treats U+2581 as a space.
    """
    model = PieceModel(Path(model_path).read_bytes())
    # Hex-encode pieces so that partial UTF-8 characters can be concatenated like any other piece.
    hex_lookup = F.split(
        F.lit(",".join(piece_bytes.hex() for piece_bytes in model.spellings())), ","
    )
    unknown_hex = F.lit(UNKNOWN_TEXT.encode().hex())
    pieces = F.transform(
        ids_col, lambda x: F.coalesce(F.get(hex_lookup, x.try_cast("int")), unknown_hex)
    )
    text = F.make_valid_utf8(F.unhex(F.array_join(pieces, "")).cast("string"))
    if model.processor.normalize("a").startswith(SPACE_MARK):
        text = F.regexp_replace(text, r"\A ", "")
    return df.withColumn("decoded", F.coalesce(text, F.lit("")))


class PieceModel:
    """A serialized model, loaded lazily in each task.

    The SentencePiece library provides the vocabulary tables and text normalization.
    """

    def __init__(self, serialized: bytes) -> None:
        self._serialized = serialized

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    @cached_property
    def lattice(self) -> Lattice:
        scores = {
            piece: self.processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        # Infer the model type: BPE scores are negated ranks, while unigram scores are fractional.
        return Lattice(
            scores, merges=all(score.is_integer() for score in scores.values())
        )

    def encode(self, texts: pa.Array) -> list:
        """Encode unchunked texts into token IDs."""
        normalized = [self.processor.normalize(text) for text in texts.to_pylist()]
        return [self._words(pa.array(normalized, pa.large_string()))]

    def matrices(self, texts: pa.Array, starts: pa.Array, stops: pa.Array) -> list:
        """Return the entry state count and serialized transfer matrix of each chunk.

        Text between the first and last split points is skipped, because it adds the same constant
        to every element of the matrix.
        """
        lattice, matrices = self.lattice, []
        for text, start, stop in zip(
            *(column.to_pylist() for column in (texts, starts, stops))
        ):
            entries = lattice.states_at(text, start)
            exits = lattice.states_at(text, stop)
            if splits := self._outer_cuts(text, start, stop):
                head = lattice.transfer(
                    text, entries, lattice.states_at(text, splits[0]), splits[0]
                )
                tail = lattice.transfer(text, [("", splits[1])], exits, stop)
                matrices.append(max_plus_matmul(head.max(axis=1, keepdims=True), tail))
            else:
                matrices.append(lattice.transfer(text, entries, exits, stop))
        return [
            [len(matrix) for matrix in matrices],
            [matrix.tobytes() for matrix in matrices],
        ]

    def backtrace(self, *columns: pa.Array) -> list:
        """Return the IDs of pieces starting in each chunk, given its entry and final states."""
        lattice = self.lattice
        heads = []
        middles = []
        tails = []
        for text, start, stop, entry, final in zip(
            *(column.to_pylist() for column in columns)
        ):
            entry = lattice.states_at(text, start)[entry]
            final = lattice.states_at(text, stop)[final]
            head, middle = [], ""
            if splits := self._outer_cuts(text, start, stop):
                head_exits = lattice.states_at(text, splits[0])
                best_exit = head_exits[
                    lattice.transfer(text, [entry], head_exits, splits[0]).argmax()
                ]
                head = lattice.path(text, entry, best_exit)
                middle = text[splits[0] : splits[1]]
                entry = ("", splits[1])
            heads.append(self._numbered(head))
            middles.append(middle)
            tails.append(self._numbered(lattice.path(text, entry, final)))
        ids, offsets = flatten_list_array(
            self._words(pa.array(middles, pa.large_string()))
        )
        chunk_parts = zip(heads, np.split(ids, offsets[1:-1]), tails)
        return [[np.concatenate(parts).astype(np.int32) for parts in chunk_parts]]

    def spellings(self) -> list[bytes]:
        """Return the decoded bytes of each token, indexed by token ID."""
        model = self.processor
        id_to_bytes = [b""] * model.get_piece_size()
        for byte in range(256):
            id_to_bytes[model.piece_to_id(f"<0x{byte:02X}>")] = bytes([byte])
        id_to_bytes[model.unk_id()] = UNKNOWN_TEXT.encode()
        for piece, piece_id in self._ids.items():
            id_to_bytes[piece_id] = piece.replace(SPACE_MARK, " ").encode()
        return id_to_bytes

    def _outer_cuts(self, text: str, start: int, stop: int) -> tuple[int, int] | None:
        """Return a chunk's first and last split points (positions no piece can span), if any."""
        data = text[start:stop].encode()
        splits = np.flatnonzero(self.lattice.find_cuts(np.frombuffer(data, np.uint8)))
        if not len(splits):
            return None
        return start + len(data[: splits[0]].decode()), stop - len(
            data[splits[-1] :].decode()
        )

    def _numbered(self, pieces: list[str]) -> list[int]:
        ids = []
        for piece in pieces:
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids += [
                    self.processor.piece_to_id(f"<0x{byte:02X}>")
                    for byte in piece.encode()
                ]
        return ids

    @cached_property
    def _words(self) -> SegmentCache:
        return SegmentCache(self.lattice.find_cuts, self._encode_words)

    def _encode_words(self, words: list[str]) -> pa.Array:
        parts = [pa.array([], ID_LIST_TYPE)]
        for batch_slice in slice_by_size(
            np.fromiter(map(len, words), np.int64, len(words)), CHARS_PER_PASS
        ):
            pieces, offsets = self.lattice.best_paths(words[batch_slice])
            unique_pieces, inverse = np.unique(pieces, return_inverse=True)
            piece_texts = map(self.lattice.spell, unique_pieces.tolist())
            ids = pa.array(
                [self._numbered([piece]) for piece in piece_texts], ID_LIST_TYPE
            ).take(inverse)
            parts.append(to_list_array(ids.flatten(), ids.offsets.to_numpy()[offsets]))
        return pa.concat_arrays(parts)

    @cached_property
    def _ids(self) -> dict[str, int]:
        """Mapping from piece to token ID, excluding byte, control, unknown and unused pieces."""
        model = self.processor
        piece_ids = list(range(model.get_piece_size()))
        predicates = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        special_mask = map(
            any, zip(*(predicate(piece_ids) for predicate in predicates))
        )
        pieces = model.id_to_piece(piece_ids)
        return {
            piece: i
            for i, (piece, is_special) in enumerate(zip(pieces, special_mask))
            if not is_special
        }


def _split_into_chunks(model: PieceModel, chunk_chars: int, batches):
    """Normalize texts and split them into overlapping chunks, yielding ``CHUNK_SCHEMA`` batches.

    ``start`` and ``stop`` locate the chunk within ``text``, which includes context on both sides.
    """
    overlap = model.lattice.longest
    for doc_keys, texts in iter_slices(batches):
        rows = []
        for doc_key, text in zip(doc_keys.to_pylist(), texts.to_pylist()):
            text = model.processor.normalize(text)
            for chunk_idx, start in enumerate(range(0, max(len(text), 1), chunk_chars)):
                stop = min(start + chunk_chars, len(text))
                window_start = max(0, start - overlap)
                window = text[window_start : stop + overlap]
                rows.append(
                    (
                        doc_key,
                        chunk_idx,
                        window,
                        start - window_start,
                        stop - window_start,
                    )
                )
        dtypes = (pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int32())
        columns = [pa.array(column, dtype) for column, dtype in zip(zip(*rows), dtypes)]
        yield pa.record_batch(
            columns, names=["document", "chunk", "text", "start", "stop"]
        )


def _resolve_chunk_boundaries(chunks):
    """Return the entry and final states of one document's chunks as ``BOUNDARY_SCHEMA`` rows."""
    chunks = chunks.sort_by("chunk")
    packed_matrices = zip(chunks["matrix"].to_pylist(), chunks["n_entries"].to_pylist())
    states = find_best_boundary_states(
        [np.frombuffer(data).reshape(n, -1) for data, n in packed_matrices]
    )
    states = pa.array(states, pa.int32())
    state_columns = {"entry": states[:-1], "final": states[1:]}
    return pa.table(
        {"document": chunks["document"], "chunk": chunks["chunk"], **state_columns}
    )
