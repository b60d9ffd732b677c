"""Lines that many documents share, such as menus, footers and licence lines.

A line is compared by its key: without white space at its ends, ASCII letters
in lower case. Every line becomes a slim row of its key's hash, its document
and its place. The rows are range-partitioned by hash and document and sorted
by place, so a line that stands in a third of all documents spreads over many
tasks. There a document's first line of each key streams by and is counted,
which gives the number of documents per key.

The result is one compressed bitmap per document instead of its text: a list
of 64-line words with a bit for each line to drop, and only the words that
have any. ``without_lines`` applies it to the text.

All steps are DataFrame operations. Documents are told apart by id and text,
so unrelated texts that share an id, or have none, keep their own bitmaps;
repeated rows count as one document and get the same one. A null text is
empty, which is one empty line. An empty table gives no rows.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdclake.session import written

MIN_DOCS = 10
MIN_CHARS = 1
WHITE_SPACE = " \t\n\v\f\r"
WORD_LINES = 64
BITMAP = "array<struct<word: int, bits: long>>"


def _text_digest() -> Column:
    return F.xxhash64("text")


def line_keys(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id, digest, line, h1, h2`` for every line whose key has ``min_chars`` code points or more.

    ``h1`` and ``h2`` are 128 bits of hash that stand for the key.
    """
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    lines = docs.select("doc_id", _text_digest().alias("digest"), F.posexplode(F.split(lower, "\n")).alias("line", "said"))
    keyed = lines.select("doc_id", "digest", "line", F.btrim("said", F.lit(WHITE_SPACE)).alias("key"))
    return keyed.where(F.char_length("key") >= min_chars).select(
        "doc_id", "digest", "line", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


def shared_keys(lines: DataFrame, min_docs: int) -> DataFrame:
    """``h1, h2, kept`` of the keys found in at least ``min_docs`` documents; ``kept`` is their first line of all."""
    document = ["h1", "h2", "doc_id", "digest"]
    laid = lines.repartitionByRange(*document).sortWithinPartitions(*document, "line")
    first = F.row_number().over(Window.partitionBy(*document).orderBy("line")) == 1
    return (
        laid.withColumn("first", first).where("first").groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("docs"), F.min(F.struct("doc_id", "digest", "line")).alias("kept"))
        .where(F.col("docs") >= min_docs).select("h1", "h2", "kept")
    )


def line_bitmaps(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS, keep_first: bool = False) -> DataFrame:
    """``doc_id, digest, dropped``: the lines to drop of each document that has any.

    Lines go whose key stands in at least ``min_docs`` documents, all of them
    or, with ``keep_first``, all but the first by document and place.
    ``digest`` is the XXH64 of the text.
    """
    lines = written(line_keys(docs, min_chars), "line-keys")
    # Written out, so that the join sees its size and may split a line that stands everywhere.
    shared = written(shared_keys(lines, min_docs), "shared-lines")
    going = lines.join(shared if keep_first else shared.drop("kept"), ["h1", "h2"])
    if keep_first:
        going = going.where(~F.struct("doc_id", "digest", "line").eqNullSafe(F.col("kept")))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("line") % WORD_LINES)
    words = going.groupBy("doc_id", "digest", F.floor(F.col("line") / WORD_LINES).cast("int").alias("word")).agg(
        F.bit_or(bit).alias("bits"))
    return words.groupBy("doc_id", "digest").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``row, dropped``: each document as a struct, with its bitmap or null."""
    marks = bitmaps.select(F.col("doc_id").alias("_doc"), F.col("digest").alias("_text"), "dropped")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("_id"), _text_digest().alias("_digest"))
    return rows.join(marks, F.col("_id").eqNullSafe(F.col("_doc")) & (F.col("_digest") == F.col("_text")), "left").select("row", "dropped")


def without_lines(text: Column, dropped: Column) -> Column:
    """``text`` without the lines of a bitmap column, the others joined as they were."""
    def filled(entry: Column, i: Column) -> Column:
        before = F.coalesce(F.get(dropped, i - 1)["word"], F.lit(-1))
        return F.concat(F.array_repeat(F.lit(0).cast("long"), entry["word"] - before - 1), F.array(entry["bits"]))

    def bits(word: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(WORD_LINES - 1)), lambda i: F.call_function("shiftright", word, i).bitwiseAND(1))

    marks = F.flatten(F.transform(F.flatten(F.transform(dropped, filled)), bits))
    # Marks past the last line meet no line and give null, like dropped lines.
    kept = F.zip_with(F.split(text, "\n"), marks, lambda line, drop: F.when(F.coalesce(drop, F.lit(0)) == 0, line))
    return F.when(dropped.isNull(), text).otherwise(F.array_join(F.filter(kept, lambda line: line.isNotNull()), "\n"))


def dropped_lines(dropped: Column) -> Column:
    """Number of lines in a bitmap column; 0 for null."""
    return F.coalesce(F.aggregate(dropped, F.lit(0).cast("long"), lambda n, entry: n + F.bit_count(entry["bits"])), F.lit(0))


def drop_repeated_lines(docs: DataFrame, **options: object) -> DataFrame:
    """``docs`` with their texts cleaned of shared lines, columns unchanged; options as for ``line_bitmaps``."""
    marked = with_bitmaps(docs, line_bitmaps(docs, **options))
    cleaned = F.col("row").withField("text", without_lines(F.col("row.text"), F.col("dropped")))
    return marked.select(cleaned.alias("row")).select("row.*")
