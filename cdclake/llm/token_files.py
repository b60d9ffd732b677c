"""Token ids of documents in ORC files.

The files hold one row per document, in ascending ``doc_id`` order over all
files: ``doc_id``, ``shard`` (the file's place in that order), ``shard_start``
(ids before the document in its shard) and ``ids``. ORC stores the ids with
integer run-length encoding in stripes that tasks read in parallel; its row
index and a Bloom filter on ``doc_id`` let a lookup skip stripes and row
groups. ``shard_start`` turns into a position in the whole sequence by adding
the lengths of earlier shards, one number each.

A null text is an empty one, which still gets the end id. Rows that share a
``doc_id`` are all written, next to each other; a null ``doc_id`` comes first.
An empty table gives no rows. Other columns of the documents are ignored.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdclake.llm.words import WordMemo, held_alone, words_of

FILE_SCHEMA = "doc_id long, shard int, shard_start long, ids array<int>"
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
}
# Documents turned into ids at a time.
CHUNK = 500
# ASCII signs without the apostrophe, which starts contractions, and the letters of Latin-1.
PLAIN = re.compile("[!-&(-~À-ÖØ-öø-ÿ]+")
# What a lower-case plain word is cut into.
RUNS = re.compile("[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


@held_alone
def word_encoder(tokenizer_file: str) -> WordMemo:
    """``memo[word]``: a word's ids as little-endian 32-bit integers.

    For byte-level tokenizers that ignore case, cut texts at white space and
    drop it, so that the ids of a text are those of its words in turn. They
    also part letters, single digits and other signs, so words of plain
    characters are put together from such runs, which repeat far more often.
    """
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    tokenizer, as_bytes = Tokenizer.from_file(tokenizer_file), ByteLevel(add_prefix_space=False, use_regex=False)
    model = tokenizer.model

    def run_ids(run: str) -> bytes:
        mapped = run if run.isascii() else as_bytes.pre_tokenize_str(run)[0][0]
        return b"".join([token.id.to_bytes(4, "little") for token in model.tokenize(mapped)])

    runs = WordMemo(run_ids)

    def ids(word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if word.isalpha():
            return runs[text.lower()]
        if PLAIN.fullmatch(text) and "<|" not in text:
            return b"".join([runs[run] for run in RUNS.findall(text.lower())])
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<i4").tobytes()

    return WordMemo(ids, limit=800_000)


def encode_text(text: bytes | None, tokenizer_file: str, end_id: int) -> bytes:
    """All ids of a text and the end id, as little-endian 32-bit integers."""
    memo = word_encoder(tokenizer_file)
    return b"".join([*[memo[word] for word in words_of(text)], end_id.to_bytes(4, "little")])


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Encode every text of ``docs`` and write the files to ``path``."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                ids = [encode_text(text, tokenizer_file, end_id) for text in part.column("text").to_pylist()]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").cast(pa.int64()),
                    pa.array(np.full(len(ids), shard, np.int32)),
                    pa.array(start + ends[:-1]),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4"))),
                ], names=["doc_id", "shard", "shard_start", "ids"])
                start += int(ends[-1])

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(encode, FILE_SCHEMA).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the files; filters on ``doc_id`` skip stripes that cannot match."""
    return spark.read.schema(FILE_SCHEMA).orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` per document, from the files alone.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    CRC-32 of its ids as little-endian 32-bit integers.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            ends, values = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<i4", copy=False)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("shard"), batch.column("shard_start"),
                pa.array(np.diff(ends).astype(np.int64)),
                pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])], pa.int64()),
            ], names=["doc_id", "shard", "shard_start", "n_tokens", "ids_crc32"])

    rows = read_token_files(spark, path).mapInArrow(
        digest, "doc_id long, shard int, shard_start long, n_tokens long, ids_crc32 long").checkpoint()
    lengths = rows.groupBy("shard").agg(F.max(F.col("shard_start") + F.col("n_tokens")).alias("_length"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = lengths.select("shard", F.coalesce(F.sum("_length").over(before), F.lit(0)).alias("_base"))
    return rows.join(bases, "shard").select(
        "doc_id", (F.col("_base") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
