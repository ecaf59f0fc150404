"""Runnable jobs ``job(spark, data_dir)`` over a folder of corpus tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.alignment import alignment_report, load_tokenizers
from strata.llm.byte_pairs import decode_bytes, encode_bytes, load_ranks
from strata.llm.language_id import fit_languages, predict_languages
from strata.llm.mixing import mix
from strata.llm.near_duplicates import near_duplicates
from strata.llm.ngram_filter import score_texts
from strata.llm.pieces import encode_pieces, load_pieces
from strata.llm.pivot_clusters import cluster_vectors
from strata.llm.quality_rules import quality_report
from strata.llm.token_files import read_token_digests, write_token_files
from strata.llm.toxic_spans import fit_toxic_spans, tag_toxic_spans
from strata.llm.vector_duplicates import near_duplicate_vectors
from strata.llm.words import crc32_of_id
from strata.session import new_workspace


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents (four-word shingles, Jaccard 0.8 or more)."""
    return near_duplicates(read(spark, data_dir, "documents"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts, distances from language references and verdict of all documents."""
    return quality_report(read(spark, data_dir, "documents"))


def toxic_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels outside the held-out fold, whose ids have a CRC-32 that leaves 2 when divided by 4."""
    return read(spark, data_dir, "labels").filter(f"{crc32_of_id('doc_id')} % 4 != 2")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score, verdict at 0.3 and offending spans of all documents."""
    docs = read(spark, data_dir, "documents")
    tagger = fit_toxic_spans(docs, toxic_training_labels(spark, data_dir))
    return tag_toxic_spans(docs, tagger).select(
        "doc_id", F.expr(f"{crc32_of_id('doc_id')} % 4 = 2").alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"), "spans")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raked probability and draw of all documents, towards tempered shares of source, language and text form."""
    return mix(read(spark, data_dir, "documents")).select(
        "row.doc_id", "row.source", "row.lang", "topic", "tokens", "probability", "kept")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names, read on the driver only."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids, score and the next best segmentations of all documents."""
    pieces = load_pieces(model_file or tokenizer_file("piece_bpe_32k.model"))
    return encode_pieces(read(spark, data_dir, "documents"), pieces)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of all documents, learned outside the held-out fold (CRC-32 of the id leaves 2 when divided by 4)."""
    docs, fold = read(spark, data_dir, "documents"), crc32_of_id("doc_id")
    return predict_languages(docs, fit_languages(docs.filter(f"{fold} % 4 != 2"))).select(
        "doc_id", F.expr(f"{fold} % 4 = 2").alias("held_out"), "lang_pred", "score")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents' token ids as wavelet-matrix shards; return what the files hold of each document."""
    definition = Path(tokenizer or tokenizer_file("byte_bpe_50k.json")).read_text(encoding="utf-8")
    folder = new_workspace(spark, "tokens")
    write_token_files(read(spark, data_dir, "documents"), folder, definition)
    return read_token_digests(spark, folder)


def document_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned from those whose id has a CRC-32 that does not leave 1 when divided by 5."""
    docs, fold = read(spark, data_dir, "documents"), crc32_of_id("doc_id")
    scores = score_texts(docs, docs.filter(f"coalesce({fold} % 5 != 1, true)"))
    return scores.withColumn("held_out", F.expr(f"{fold} % 5 = 1"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, by label and a cosine of 0.98 or more."""
    return near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def document_token_alignment(spark: SparkSession, data_dir: str, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Groups and links between the tokens that two tokenizers make of each document."""
    pair = load_tokenizers(byte_level or tokenizer_file("byte_bpe_50k.json"), pieces or tokenizer_file("piece_bpe_32k.model"))
    return alignment_report(read(spark, data_dir, "documents"), pair)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest of 16 centroids to every embedding, after three rounds in whole numbers."""
    return cluster_vectors(read(spark, data_dir, "embeddings"))


def document_byte_tokens(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Digests of all documents' byte-level token ids, and of the bytes decoded from them."""
    vocabulary = load_ranks(ranks or tokenizer_file("byte_bpe_50k.tiktoken"))
    return decode_bytes(encode_bytes(read(spark, data_dir, "documents"), vocabulary), vocabulary).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
