"""Tokenize documents with byte-level BPE and split them into pieces that fit a training sequence."""

from __future__ import annotations

import json
import re
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from playmart.llm.arrays import to_binary_array, flatten_list_array, expand_runs
from playmart.llm.batches import (
    arrow_schema,
    iter_slices,
    make_record_batch,
    sanitize_text,
)
from playmart.llm.segments import ID_LIST_TYPE, TEXT_BYTES_PER_CALL, SegmentCache
from playmart.llm.words import is_space

PIECE_SCHEMA = "piece int, start long, length long, ids binary"
PUNCTUATION = ".,;:!?#$%&*"
IS_PUNCTUATION = np.isin(np.arange(256), list(PUNCTUATION.encode()))
PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Map the characters allowed in a plain word to their byte-level BPE symbols.
BYTE_LEVEL_PRE_TOKENIZER = ByteLevel(add_prefix_space=False, use_regex=False)
BYTE_SYMBOLS = {
    code: BYTE_LEVEL_PRE_TOKENIZER.pre_tokenize_str(chr(code))[0][0]
    for code in range(0x20, 0x100)
}


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into pieces of at most ``max_length`` ids.

    Only longer documents are split, and every piece but the first is then full. Each row has the
    document id, the ``piece`` number, the piece's ``start`` and ``length`` in tokens, and its
    ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields only ``eos_id``,
    and duplicate rows yield duplicate pieces. The ``tokenizers`` file is read on the driver.
    """
    encoder = TextEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    output_ddl = f"id {texts.schema['id'].dataType.simpleString()}, {PIECE_SCHEMA}"
    schema = arrow_schema(output_ddl)

    def tokenize_batches(batches):
        for doc_ids, batch_texts in iter_slices(batches, TEXT_BYTES_PER_CALL):
            token_ids, offsets = flatten_list_array(encoder(batch_texts))
            token_ids = np.insert(token_ids, offsets[1:], eos_id).astype("<u4")
            n_tokens = np.diff(offsets) + 1
            n_pieces = -(-n_tokens // max_length)
            text_idx, piece_idx = expand_runs(n_pieces)
            end = n_tokens[text_idx] - (n_pieces[text_idx] - 1 - piece_idx) * max_length
            start = np.maximum(end - max_length, 0)
            packed = to_binary_array(token_ids, np.append(0, np.cumsum(end - start)))
            yield make_record_batch(
                schema, [doc_ids.take(text_idx), piece_idx, start, end - start, packed]
            )

    return texts.mapInArrow(tokenize_batches, output_ddl).withColumnRenamed(
        "id", id_col
    )


class TextEncoder:
    """Encodes texts as token ids using a ``tokenizers`` config, without adding special tokens."""

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._word_by_word = _is_byte_level_bpe(json.loads(tokenizer_json))

    def __call__(self, texts: pa.Array) -> pa.Array:
        return self._cache(texts)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _cache(self) -> SegmentCache:
        return SegmentCache(self._find_cuts, self._encode)

    def _encode(self, segments: list[str]) -> pa.Array:
        """Encode segments. Plain words skip pre-tokenization, which halves their encoding time."""
        tokenizer = self._tokenizer
        bpe_tokenize = self._tokenizer.model.tokenize
        token_ids = [
            (
                [token.id for token in bpe_tokenize(segment.translate(BYTE_SYMBOLS))]
                if self._word_by_word and PLAIN_WORD_PATTERN.fullmatch(segment)
                else tokenizer.encode(segment, add_special_tokens=False).ids
            )
            for segment in segments
        ]
        return pa.array(token_ids, ID_LIST_TYPE)

    def _find_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of positions where the byte-level regex splits regardless of context.

        These are before whitespace that follows non-whitespace, before punctuation that follows a
        Latin letter, and between a single line feed and such a letter. Never splits after a byte
        that could end a Unicode space.
        """
        is_boundary = np.zeros(len(data), bool)
        if self._word_by_word:
            prev_byte = np.append(np.uint8(0), data)[:-1]
            is_ascii_letter = (data | 0x20) - np.uint8(ord("a")) < 26
            is_letter = is_ascii_letter | (prev_byte == 0xC3) & (data | 0x20 != 0xB7)
            is_non_space = (data - np.uint8(0x21) <= 0x7E - 0x21) | (
                prev_byte - np.uint8(0xC3) <= 0xDF - 0xC3
            )
            is_boundary[1:] = (
                is_space(data[1:]) & is_non_space[:-1]
                | IS_PUNCTUATION[data[1:]] & is_letter[:-1]
            )
            is_boundary[1:] |= (
                is_boundary[:-1] & (data[:-1] == ord("\n")) & is_ascii_letter[1:]
            )
        return is_boundary


def _is_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE. Other tokenizers get unsplit texts."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        not any(config.get(step) for step in ("normalizer", "truncation", "padding"))
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].isalpha()
            or set(token["content"]) & set(string.whitespace + PUNCTUATION)
            for token in config.get("added_tokens", [])
        )
    )
