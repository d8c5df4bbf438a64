"""Ready jobs over a folder of Parquet tables: ``documents``, ``pages``, ``benchmark``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from flowstats.llm import (
    close_vectors, decontamination, fingerprints, language_id, main_text, near_duplicates, packing, private_data,
    secret_scan, token_files)
from flowstats.session import table_path


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key() -> str:
    """The secret behind surrogates: SURROGATE_KEY, or else a new one that nobody keeps."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def detect_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document from its text."""
    return language_id.identify(_read(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article of every web page."""
    return main_text.extract(_read(spark, data_dir, "pages"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by surrogates."""
    return private_data.pseudonymise(_read(spark, data_dir, "documents"), surrogate_key())


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document, and measure how an edit and another text change it."""
    return fingerprints.edit_report(_read(spark, data_dir, "documents"))


def write_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all documents as seekable token files and list what the files return."""
    return token_files.token_file_report(
        _read(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1)


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.pack(_read(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share 80% of their word pairs."""
    return near_duplicates.near_duplicates(_read(spark, data_dir, "documents"), width=2)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which documents hold passages of ten words or more from the test items."""
    return decontamination.contamination(
        _read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in all documents."""
    return secret_scan.secrets(_read(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all embeddings that point almost the same way."""
    return close_vectors.close_vectors(_read(spark, data_dir, "embeddings"))
