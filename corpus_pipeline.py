"""A training corpus from raw documents.

Each stage takes all documents that the one before it kept; its result is
stored before the next one reads it, so a lost executor costs one stage at
most. The last stage lays the documents out in training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowstats.llm import (
    decontamination, jobs, language_id, near_duplicates, packing, private_data)
from flowstats.session import new_run_dir, table_path

#: Texts below this score are in no language that the labelled documents teach.
LEAST_SCORE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents whose language is recognised."""
    network = language_id.learn(docs, ~language_id.held_out(docs))
    # The documents' own columns can be named like those of the prediction.
    own = {c: f"own_{i}" if c != "text" else c for i, c in enumerate(docs.columns)}
    return (language_id.predict(docs.withColumnsRenamed(own), network)
            .filter((F.col("lang_pred") != language_id.UNKNOWN)
                    & (F.col("score") >= LEAST_SCORE))
            .select(*[F.col(name).alias(c) for c, name in own.items()]))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one(docs)


def no_test_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove the documents that hold passages of the test items."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    return decontamination.without_passages(docs, items)


def no_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by surrogates."""
    return private_data.pseudonymise(docs, jobs.surrogate_key())


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens, with their ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(docs, tokenizer, with_ids=True)


STAGES = [
    ("known_language", known_language),
    ("one_of_each", one_of_each),
    ("no_test_items", no_test_items),
    ("no_private_data", no_private_data),
    ("sequences", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
