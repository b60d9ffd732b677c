"""Jobs over the tables ``documents``, ``benchmark``, ``labels``, ``embeddings`` and ``conversations``.

Each takes the session and the folder that holds ``<table>.parquet``. Models
learn from a fixed share of the documents, told apart by the CRC-32 of their
ids; the others are marked ``held_out`` and show how well a model does on
texts it has not seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdclake.llm.conversations import rotate_perspectives
from cdclake.llm.decontaminate import benchmark_leaks
from cdclake.llm.language_id import language_of, language_samples
from cdclake.llm.lexical_search import rank_documents
from cdclake.llm.mixing import mix_sources
from cdclake.llm.nearest import nearest_rows
from cdclake.llm.piece_counts import piece_count
from cdclake.llm.quality import fit_quality, quality_of
from cdclake.llm.recurrent_lm import score_documents
from cdclake.llm.repeated_lines import dropped_lines, line_bitmaps, with_bitmaps, without_lines
from cdclake.llm.simhash import near_duplicate_groups
from cdclake.llm.token_files import token_index, tokenizer_path, write_token_files
from cdclake.session import fresh_dir

TOKENIZER = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` shares of all ids."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents: ``doc_id, item_id, edits``."""
    return benchmark_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when sources are mixed to their target weights."""
    return mix_sources(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of them."""
    docs = table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    samples = language_samples(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of("text", samples).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids; place, length and checksum of each, read back from the files."""
    path = fresh_dir(spark, "token-ids")
    write_token_files(table(spark, data_dir, "documents"), path, tokenizer_path(TOKENIZER))
    return token_index(spark, path)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding."""
    return nearest_rows(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every document, learnt from nine tenths of them."""
    docs, held_out = table(spark, data_dir, "documents"), in_fold(10, 0)
    return score_documents(docs, ~held_out, {"held_out": held_out})


def document_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under a piece vocabulary."""
    return table(spark, data_dir, "documents").select("doc_id", piece_count("text", tokenizer_path(PIECES)).alias("n_tokens"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from labels of four fifths of them."""
    docs, metadata = table(spark, data_dir, "documents"), ["n_chars"]
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    machine = fit_quality(docs.where(~in_fold(5, 0)).join(labels, "doc_id"), metadata)
    scored = docs.select("doc_id", in_fold(5, 0).alias("held_out"), quality_of(machine, "text", metadata).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from each participant's side."""
    return rotate_perspectives(table(spark, data_dir, "conversations"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many of them ten or more documents share, and a digest of the rest."""
    docs = table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked, text, dropped = with_bitmaps(docs, line_bitmaps(docs)), F.col("row.text"), F.col("dropped")
    return marked.select(
        "row.doc_id", F.size(F.split(text, "\n")).cast("long").alias("n_lines"), dropped_lines(dropped).alias("n_dropped"),
        F.sha2(without_lines(text, dropped), 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents for each benchmark item, by shared words."""
    return rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
