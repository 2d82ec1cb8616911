"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is
written as Parquet before the next begins, so a run that loses machines repeats
one stage at most. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.jobs import SOURCE_WEIGHTS
from storelens.llm.mixing import mixed, plan_mix
from storelens.llm.near_duplicates import one_of_each
from storelens.llm.packing import pack, token_pieces
from storelens.llm.personal_data import find_personal_data, learn_patterns, masked
from storelens.llm.quality_rules import quality_rules
from storelens.sources.sinks import fresh_run_dir


def keep_prose(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules(docs, into="_quality").where("_quality.kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each(docs, shingle_words=4, max_distance=4)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    found = find_personal_data(docs, learn_patterns(docs), into="_spans")
    clean = found.withColumn("text", masked(F.col("text"), F.col("_spans")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for, shuffled."""
    return mixed(plan_mix(docs, SOURCE_WEIGHTS, into="_mix"), into="_mix")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their places in sequences of 2048 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(token_pieces(docs, ranks, longest=2048), sequence_length=2048)


STAGES = [
    ("quality rules", keep_prose),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``; returns the packed sequences."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), fresh_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
