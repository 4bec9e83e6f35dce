from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from playmart.llm import jobs
from playmart.llm.segments import get_tokenizer_path
from playmart.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_random_words
from tests.support import to_multiset, frame


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    texts = [" ".join(generate_random_words(rng, 300)) for _ in range(40)]
    shared_passage = " ".join(generate_random_words(rng, 60))
    expected = dict(enumerate(texts))
    texts[1], texts[2] = f"{shared_passage} {texts[1]}", f"{shared_passage}\n{texts[2]}"
    # This credential is fake.
    texts[3], expected[3] = (
        texts[3] + ' token = "made0up"',
        texts[3] + ' token = "[SECRET]"',
    )
    texts += [texts[0], texts[4].replace(" ", " changed ", 1)]
    texts += [f"BUY{n}!! " * 80 for n in range(9)]
    doc_ids = list(range(len(texts)))
    docs = {"doc_id": doc_ids, "text": texts, "n_chars": list(map(len, texts))}
    pq.write_table(pa.table(docs), tmp_path / "documents.parquet")
    labels = {"doc_id": doc_ids, "quality": [int(n < 42) for n in doc_ids]}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")

    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.BYTE_BPE_FILE))
    tokens_by_doc = {}
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    } == expected


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS * 2, []], ids=["odd", "empty"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_preserve_schema(
    spark, tmp_path, name, stage, texts
):
    extra_cols = dict.fromkeys(
        ("score", "predicted", "kept", "masked", "n_words", "length"), F.lit("x")
    )
    docs = documents(spark, texts, [None, *range(7)] * 2 if texts else []).withColumns(
        extra_cols
    )
    # Only the text "x" is labelled as low quality.
    labels = frame(
        spark, doc_id=list(range(7)), quality=[int(n != 2) for n in range(7)]
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    result = materialize(stage(spark, docs, str(tmp_path)))
    if name == "packing":
        assert to_multiset(result.filter("piece = 0"), "doc_id") == to_multiset(
            docs, "doc_id"
        )
    else:
        expected = {
            "quality": docs.filter("NOT text <=> 'x'"),
            "near_duplicates": docs.distinct(),
        }
        assert result.dtypes == docs.dtypes and to_multiset(result) == to_multiset(
            expected.get(name, docs)
        )
