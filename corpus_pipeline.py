"""Pipeline that turns raw documents into packed training sequences.

Quality filtering runs first so that the more expensive stages process less data. Near-duplicate
removal must precede repeated-passage removal, or every copy of a document would lose its whole
text. Secret masking is the last step before tokenization.

Each stage takes ``(spark, docs, data_dir)``. All but the last return the columns of ``docs``, with
``n_chars`` recomputed where the text changed. Null text is treated as empty and stays null, and
empty input produces empty output. Every stage processes the full text, regardless of length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import jobs
from playmart.llm.batches import unique_column_name
from playmart.llm.jaccard import drop_similar_documents
from playmart.llm.packing import pack_sequences
from playmart.llm.secret_scan import mask_secrets
from playmart.llm.substrings import remove_repeated_passages
from playmart.scratch import ScratchSpace


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter documents with a quality model trained on the ``labels`` table in ``data_dir``.

    Duplicate rows are kept or dropped together, and count once in training.
    """
    wrapped_df, struct_name = _wrap_rows(docs)
    scored_df = jobs.fit_quality_model(spark, docs, data_dir).score(wrapped_df)
    return scored_df.filter(F.col("predicted") == 1).select(f"{struct_name}.*")


def keep_one_of_similar(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id.

    Duplicate rows are reduced to one. Blank texts with different ids are all kept.
    """
    return drop_similar_documents(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that occur more than once, and drop documents left empty as a result.

    Duplicate rows share all their passages, so they are dropped unless too short to contain one.
    """
    wrapped_df, struct_name = _wrap_rows(docs)
    deduped_df = remove_repeated_passages(wrapped_df, jobs.PASSAGE_WORDS)
    is_changed = F.col("n_removed") > 0
    remaining_df = deduped_df.filter(
        ~is_changed | (F.col("n_removed") < F.col("n_words"))
    )
    return _apply_text_updates(remaining_df, struct_name, is_changed, F.col("kept"))


def mask_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask every secret in the text. All rows are kept, including duplicates."""
    wrapped_df, struct_name = _wrap_rows(docs)
    return _apply_text_updates(
        mask_secrets(wrapped_df), struct_name, F.col("n_secrets") > 0, F.col("masked")
    )


def pack_for_training(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a sequence.

    Duplicate rows are each packed.
    """
    return pack_sequences(jobs.split_token_sequences(docs), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_similar),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", mask_credentials),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing between stages."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, packing_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return packing_stage(spark, docs, sf_dir)


def _wrap_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """Select the id, the text and the full row as a struct; also return the struct column's name.

    Nesting the original columns prevents columns added later from overwriting them.
    """
    struct_name = unique_column_name(docs, "row")
    return docs.select("doc_id", "text", F.struct("*").alias(struct_name)), struct_name


def _apply_text_updates(
    wrapped_df: DataFrame, struct_name: str, is_changed: Column, new_text: Column
) -> DataFrame:
    updates = {"text": new_text, "n_chars": F.length(new_text).cast("long")}
    original_cols = {
        name: F.col(struct_name)[name]
        for name in wrapped_df.schema[struct_name].dataType.names
    }
    return wrapped_df.select(
        *(
            (
                F.when(is_changed, updates[name]).otherwise(value)
                if name in updates
                else value
            ).alias(name)
            for name, value in original_cols.items()
        )
    )
