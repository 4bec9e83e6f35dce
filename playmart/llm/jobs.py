"""Jobs that run the corpus operators on a directory of Parquet tables, with production settings.

The directory holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding, label) and ``benchmark`` (item_id, text), each as
``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.batches import sanitize_text
from playmart.llm.embedding_dedup import find_similar_vectors
from playmart.llm.jaccard import find_similar_documents
from playmart.llm.language import train_language_model
from playmart.llm.lexical_search import index_documents
from playmart.llm.licence_scan import CORE_LICENCE_PHRASES, scan_licences
from playmart.llm.packing import pack_sequences
from playmart.llm.piece_codec import decode_pieces, encode_pieces
from playmart.llm.quality import QualityModel, train_quality_model
from playmart.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from playmart.llm.segments import get_tokenizer_path
from playmart.llm.substrings import remove_repeated_passages
from playmart.llm.token_pieces import tokenize_into_pieces

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
PASSAGE_WORDS = 35


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for secrets, returning per-pattern counts, a hash of those matches and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return scan_secrets(_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return each one's position and checksum."""
    pieces = split_token_sequences(_texts(spark, data_dir))
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_sequences(checksummed, SEQUENCE_TOKENS)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity of 0.9 on three-word shingles."""
    return find_similar_documents(
        _texts(spark, data_dir), shingle_words=3, threshold=0.9
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and return word counts and a hash of each remaining text."""
    return remove_repeated_passages(_texts(spark, data_dir), PASSAGE_WORDS).select(
        "doc_id", "n_words", "n_removed", words_digest("kept").alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _in_fold(4, 2).alias("held_out")
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def similar_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label at a cosine similarity of 0.93, and count their links."""
    return find_similar_vectors(
        read_table(spark, data_dir, "embeddings"), 0.93, group_col="label"
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that decoding round-trips the text."""
    model_path = get_tokenizer_path(PIECE_MODEL_FILE)
    return decode_pieces(
        encode_pieces(_texts(spark, data_dir), model_path), model_path
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        (F.col("decoded") == sanitize_text("text")).alias("round_trip"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction. A fifth of the labels are held out."""
    docs = _texts(spark, data_dir)
    scored = fit_quality_model(spark, docs, data_dir).score(docs)
    return scored.select(
        "doc_id", _in_fold(5, 0).alias("held_out"), "score", "predicted"
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top 20 documents for each benchmark item to surface benchmark contamination."""
    index = index_documents(_texts(spark, data_dir))
    return index.search(read_table(spark, data_dir, "benchmark"), k=20)


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and terms, and the positions of the three core phrases."""
    core_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*CORE_LICENCE_PHRASES)
    )
    core_labels = F.array_sort(F.array_distinct(F.flatten("core.labels")))
    return (
        scan_licences(_texts(spark, data_dir))
        .withColumn("core", core_notices)
        .select(
            "doc_id",
            "n_words",
            F.size("core").cast("long").alias("n_base"),
            F.array_min("core.word").alias("first_word"),
            F.array_max("core.word").alias("last_word"),
            F.array_join(core_labels, ",").alias("base_labels"),
            F.array_join("labels", ",").alias("labels"),
            "score",
            "terms",
            F.array_join("binding", ",").alias("binding"),
        )
    )


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train the quality model on ``docs`` and the labels in ``data_dir`` that are not held out."""
    return train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~_in_fold(5, 0))
    )


def split_token_sequences(docs: DataFrame) -> DataFrame:
    """Tokenize documents and split their token ids into pieces that fit a training sequence."""
    return tokenize_into_pieces(
        docs, get_tokenizer_path(BYTE_BPE_FILE), SEQUENCE_TOKENS, EOS_TOKEN_ID
    )


def words_digest(text_col: str) -> Column:
    """Return the SHA-256 of a text after normalizing whitespace to single spaces between words."""
    normalized = F.regexp_replace(text_col, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return F.sha2(F.btrim(normalized), 256)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the row to ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
