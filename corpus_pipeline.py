"""From raw documents to token files, in stages.

Each stage takes the session, the documents that the stage before kept and
the folder with the other tables, and returns a DataFrame. ``run`` writes
every stage's result as Parquet to the shared work folder and reads it again
as the next one's input, so a failure costs one stage, not the whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdclake.llm.decontaminate import drop_leaking_documents
from cdclake.llm.jobs import TOKENIZER, in_fold
from cdclake.llm.language_id import keep_known_languages, language_samples
from cdclake.llm.mixing import mixed_documents
from cdclake.llm.simhash import drop_near_duplicates
from cdclake.llm.token_files import token_index, tokenizer_path, write_token_files
from cdclake.session import fresh_dir


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and texts in no language of the labelled ones."""
    return keep_known_languages(docs, language_samples(docs.where(~in_fold(3, 1))))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaking_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixed_documents(docs)


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents as token ids; return the index of the files."""
    path = fresh_dir(spark, "corpus")
    write_token_files(docs, path, tokenizer_path(TOKENIZER))
    return token_index(spark, path)


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmark),
    ("source_mix", mixed),
    ("token_files", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the last one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"stage-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
