from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from playmart.llm.postings import pack_postings, find_duplicate_postings
from tests.support import to_multiset

N_DOCUMENTS = 300


def make_postings_fixture(spark, doc_ids):
    """Return a single-partition DataFrame and a function that generates its postings.

    Each document gets two postings: the shared key 1 and a key unique to that document.
    """

    def generate_postings(documents):
        posting_doc_ids = np.repeat(documents.to_numpy(), 2)
        positions = np.arange(len(posting_doc_ids)) % 2
        return (
            np.where(positions, posting_doc_ids + 2, 1).astype(np.uint64),
            posting_doc_ids,
            positions,
        )

    return (
        spark.createDataFrame(pa.table({"document": doc_ids})).coalesce(1),
        generate_postings,
    )


def test_reports_only_duplicate_keys(spark):
    duplicates_df = find_duplicate_postings(
        *make_postings_fixture(spark, list(range(N_DOCUMENTS))), 2 * N_DOCUMENTS, "key"
    )
    assert dict(duplicates_df.collect()) == dict.fromkeys(range(N_DOCUMENTS), [1])


def test_bucketing_is_deterministic_across_task_retries(spark):
    """A retried task may receive rows in a different order, and only some buckets read its output."""
    row_orders = [
        random.Random(seed).sample(range(N_DOCUMENTS), N_DOCUMENTS) for seed in (0, 1)
    ]
    first_attempt_df, retry_df = (
        pack_postings(*make_postings_fixture(spark, order), 16) for order in row_orders
    )
    assert to_multiset(first_attempt_df) == to_multiset(retry_df)


def test_hot_key_does_not_skew_buckets(spark):
    packed_rows = pack_postings(
        *make_postings_fixture(spark, list(range(N_DOCUMENTS))), 16
    ).collect()
    assert max(len(row.repeated) for row in packed_rows) < N_DOCUMENTS / 4
