"""Near-duplicate documents by 64-bit fingerprints.

A fingerprint sums up a text's word shingles: a bit is set when it is set in
over half of their XXH64 hashes. Documents whose fingerprints differ in at
most two bits are linked, and linked documents form groups.

Links are found among the distinct fingerprints only. Each is cut into three
segments, and two differing bits leave one segment equal and a second with at
most one of them. The binary Golay code turns that into equal keys: a segment
is decoded to all codewords within distance four, six at most, and segments
one bit apart always share a codeword. A key joins one segment's codeword
with another's exact bits, 33 bits in all, so unrelated fingerprints rarely
meet.

Keys shared by many fingerprints (thousands of near copies of one text) are
not expanded into pairs. There each fingerprint is linked to its 64
neighbours at one bit's distance instead: two fingerprints at distance two
have such a neighbour in common, so the groups are the same and the work
stays in proportion.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdclake.operators.linkage import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
# (first bit, width) of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Generator polynomial of the (23, 12) Golay code.
GOLAY = 0b101011100011
# Fingerprints of a key that are still compared pair by pair.
PAIRED = 32


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint; zero for a text without words.

    ASCII letters are lower-cased, words are runs of anything but ASCII white
    space, and a text shorter than a shingle is a shingle itself.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_of(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` as a column."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return fingerprints.asNondeterministic()((F.col(text) if isinstance(text, str) else text).cast("binary"))


def syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the code's generator; zero for codewords."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY << (bit - 11), 0)
    return rest


@lru_cache(maxsize=1)
def error_patterns() -> np.ndarray:
    """Per syndrome, the error patterns of up to four bits that cause it (-1: none further)."""
    errors = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    found: list[list[int]] = [[] for _ in range(1 << 11)]
    for error, cause in zip(errors.tolist(), syndrome(errors).tolist()):
        found[cause].append(error)
    width = max(map(len, found))
    return np.array([row + [-1] * (width - len(row)) for row in found])


def near_codewords(segment: np.ndarray) -> np.ndarray:
    """Indices (12 bits) of the codewords within distance four of each word, -1 where there are fewer."""
    errors = error_patterns()[syndrome(segment)]
    return np.where(errors >= 0, (segment[:, None] ^ errors) >> 11, -1)


def segment_keys(prints: DataFrame) -> DataFrame:
    """``fingerprint, key`` rows: two fingerprints within two bits share a key."""

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy()
            parts = [(values >> first) & ((1 << width) - 1) for first, width in SEGMENTS]
            for i in range(3):
                coded = near_codewords(parts[i])
                key = (np.int64(i) << 40) | (coded << 22) | parts[(i + 1) % 3][:, None]
                row, column = np.nonzero(coded >= 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values[row]), pa.array(key[row, column])], names=["fingerprint", "key"])

    return prints.select("fingerprint").mapInArrow(keys, "fingerprint long, key long")


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """``a, b`` links whose connected groups are those of fingerprints within two bits.

    ``prints`` has distinct fingerprints. A link may lead to a value one bit
    away that only joins others and belongs to no document.
    """
    keys = segment_keys(prints)
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = keys.join(shared, "key").checkpoint()
    few, many = met.where(F.col("n") <= PAIRED), met.where(F.col("n") > PAIRED)
    pairs = (
        few.select("key", F.col("fingerprint").alias("a"))
        .join(few.select("key", F.col("fingerprint").alias("b")), "key")
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))
    )
    one_bit_off = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.col("a").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    hubs = many.select(F.col("fingerprint").alias("a")).distinct().select("a", F.explode(one_bit_off).alias("b"))
    return pairs.select("a", "b").union(hubs)


def _grouped(docs: DataFrame, shingle_words: int, *more: Column) -> DataFrame:
    """``doc_id``, the ``more`` columns, ``fingerprint, component_id`` and ``_group``, which no two groups share."""
    marked = docs.select("doc_id", *more, fingerprint_of("text", shingle_words).alias("fingerprint")).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("_first")).checkpoint()
    linked = connected_components(fingerprint_links(prints)).withColumnRenamed("node", "fingerprint")
    placed = prints.join(linked, "fingerprint", "left")
    joined = placed.where("component is not null").groupBy("component").agg(F.min("_first").alias("_least"))
    groups = placed.join(joined, "component", "left").select(
        "fingerprint", F.coalesce("_least", "_first").alias("component_id"), F.coalesce("component", "fingerprint").alias("_group"))
    return marked.join(groups, "fingerprint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint, component_id``, one row per document.

    ``component_id`` is the smallest ``doc_id`` in the document's group,
    itself included. Null texts count as empty; all texts without words share
    fingerprint zero and so one group. Rows with a null ``doc_id`` belong to
    their group but never name it unless all its ids are null. An empty table
    gives no rows.
    """
    return _grouped(docs, shingle_words).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each group, one with the smallest id; columns unchanged.

    Rows are told apart by id and text, so unrelated texts that share an id,
    or have none, are all kept. Of one id's texts in a group the one with the
    smallest hash stays, and repeated rows are cut to one.
    """
    digest = F.xxhash64("text")
    rows = _grouped(docs, shingle_words, digest.alias("_digest")).groupBy("_group", "doc_id").agg(F.min("_digest").alias("_digest"))
    kept = rows.groupBy("_group").agg(
        F.min("doc_id").alias("_kept_id"), F.coalesce(F.min_by("_digest", "doc_id"), F.min("_digest")).alias("_kept_digest"))
    one_each = docs.select(F.struct("*").alias("row"), "doc_id", digest.alias("_digest")).join(
        kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("_digest") == F.col("_kept_digest")), "left_semi")
    return one_each.dropDuplicates(["doc_id", "_digest"]).select("row.*")
