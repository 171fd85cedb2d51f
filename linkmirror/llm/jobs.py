"""Runnable jobs over a folder of tables, one per operator, with production settings.

Each takes ``(spark, tables_dir)`` and reads ``documents``, ``labels``,
``pages`` or ``embeddings`` from there.  Tokenizer files are taken from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmirror.llm import (compression_classifier, dart_minhash, mixing, packing, quality_rules,
                            substring_dedup, token_files, topk, toxicity, warc)
from linkmirror.llm.words import WHITE_SPACE
from linkmirror.sources.tables import new_run_folder

#: Every fifth document by this hash is kept from the classifiers, to judge them by.
HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document keeps once passages of earlier documents are cut, as a digest."""
    kept = substring_dedup.remove_repeats(_read(spark, tables_dir, "documents"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def mix_to_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources at weights 1, 2, 3 takes from each document."""
    return (mixing.mix_sources(_read(spark, tables_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "source"))


def derive_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata and plain-text records of every captured page, read back from the archive files they go to."""
    folder = new_run_folder(spark, "warc")
    warc.write_warc_files(warc.derivatives(warc.page_responses(_read(spark, tables_dir, "pages"))), folder)
    return warc.read_warc_files(spark, folder)


def vote_on_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_rules.judge_quality(_read(spark, tables_dir, "documents"))


def _scored(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def classify_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic."""
    return _scored(toxicity.score_toxicity(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"),
                                           ~F.expr(HELD_OUT)), 0.5)


def pack_along_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each token of every document lies in the training sequences."""
    return (packing.pack_documents(_read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                    "sequence_id", "offset"))


def write_token_planes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document into token files and read them back."""
    folder = new_run_folder(spark, "token_files")
    token_files.write_token_files(_read(spark, tables_dir, "documents"), folder,
                                  tokenizer_file("word_bpe_49k.json"), end_id=2)
    return (token_files.read_token_files(spark, folder)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def classify_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality."""
    return _scored(compression_classifier.score_quality(
        _read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"), ~F.expr(HELD_OUT)), 0.3)


def search_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector."""
    return topk.top_k(_read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return dart_minhash.near_duplicates(_read(spark, tables_dir, "documents"))
