"""Benchmark passages in documents, allowing for edits.

An item may occur with as many edits as its error budget, a share of its
length. Cut into one piece more than that, an occurrence leaves at least one
piece untouched, so exact hits of the pieces, found by one Aho-Corasick
automaton for all items, lead to every occurrence. Each is verified by Myers'
bit-parallel edit distance around the place where the hit puts it.

Case and white space are ignored. Items shorter than ``MIN_CHARS`` must occur
without an edit and as whole words. Such items of a single word say too
little to prove a leak and take no part; nor do null items. Scripts that
write words without spaces have no marks of whole words, and there up to
``SPACELESS_WORD`` characters count as one. The benchmark is
sent to the tasks in blocks of bounded size, each matched against all
documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdclake.llm.words import held_alone

ERROR_RATE = 0.07
MIN_CHARS = 40
SPACELESS_WORD = 4
# Thai to Tibetan, Burmese, Khmer, kana, and Chinese characters.
SPACELESS = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
# Characters of benchmark text matched in one pass over the documents.
BLOCK_CHARS = 4_000_000


class Item(NamedTuple):
    item_id: int
    text: str
    errors: int


def normalize(text: str) -> str:
    return " ".join(text.lower().split())


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether neither end of ``text[start:end]`` lies within a word."""
    return not any(
        0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum() and not SPACELESS.search(text[at - 1:at + 1])
        for at in (start, end))


def single_word(text: str) -> bool:
    return " " not in text and len(SPACELESS.findall(text)) <= SPACELESS_WORD


def pieces(text: str, errors: int) -> list[tuple[int, str]]:
    """``text`` cut into ``errors + 1`` pieces of nearly equal length, with their offsets."""
    cuts = [len(text) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]


def edit_distance_within(pattern: str, text: str, most: int) -> int | None:
    """Fewest edits between ``pattern`` and any part of ``text``; None above ``most``."""
    masks: dict[str, int] = {}
    for i, char in enumerate(pattern):
        masks[char] = masks.get(char, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, score, best = full, 0, len(pattern), len(pattern)
    for char in text:
        match = masks.get(char, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right_up, right_down = down | (full & ~(diagonal | up)), up & diagonal
        score += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | (full & ~(diagonal | right_up)), right_up & diagonal
        best = min(best, score)
    return best if best <= most else None


class Matcher:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[Item]):
        self.items = items
        where: dict[str, list[tuple[int, int]]] = {}
        for n, item in enumerate(items):
            for offset, piece in pieces(item.text, item.errors):
                where.setdefault(piece, []).append((n, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, places in where.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def leaks(self, text: str) -> dict[int, int]:
        """Fewest edits per item id found in ``text``."""
        text, found = normalize(text), {}
        checked: dict[int, int] = {}  # per item, the start verified last
        for end, (length, places) in self.automaton.iter(text):
            for n, offset in places:
                item, start = self.items[n], end + 1 - length - offset
                if found.get(item.item_id) == 0 or checked.get(n) == start:
                    continue
                checked[n] = start
                if text.startswith(item.text, max(start, 0)):
                    if len(item.text) >= MIN_CHARS or whole_words(text, start, end + 1):
                        found[item.item_id] = 0
                    continue
                window = text[max(0, start - item.errors):start + len(item.text) + item.errors]
                distance = edit_distance_within(item.text, window, item.errors)
                if distance is not None:
                    found[item.item_id] = min(distance, found.get(item.item_id, distance))
        return found


@held_alone
def _matcher(block: Broadcast) -> Matcher:
    return Matcher(block.value)


def benchmark_blocks(benchmark: DataFrame, error_rate: float, block_chars: int = BLOCK_CHARS) -> Iterator[list[Item]]:
    """The items to search for, in lists of at most ``block_chars`` characters (or one id's items)."""
    block, size = [], 0
    # Items with one id are neighbours and stay in one block, so that they are reported together.
    for item_id, text in benchmark.where("text is not null").select("item_id", "text").orderBy("item_id").toLocalIterator():
        text = normalize(text)
        short = len(text) < MIN_CHARS
        if not text or short and single_word(text):
            continue
        if block and size + len(text) > block_chars and item_id != block[-1].item_id:
            yield block
            block, size = [], 0
        block.append(Item(item_id, text, 0 if short else int(len(text) * error_rate)))
        size += len(text)
    if block:
        yield block


def _leaks_of(text: str, block: Broadcast) -> Column:
    @F.pandas_udf("array<struct<item_id: long, edits: int>>")
    def leaks(texts: pd.Series) -> pd.Series:
        matcher = _matcher(block)
        return pd.Series([
            [{"item_id": i, "edits": e} for i, e in sorted(matcher.leaks(text).items())] if text else []
            for text in texts])

    return leaks.asNondeterministic()(text)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """``doc_id, item_id, edits`` for every item that a document contains.

    ``edits`` is the fewest over its occurrences. Documents without a leak,
    null texts and empty tables give no rows; repeated documents give their
    rows each, repeated item ids one together.
    """
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, edits int")
    for items in benchmark_blocks(benchmark, error_rate):
        block = docs.sparkSession.sparkContext.broadcast(items)
        hits = docs.select("doc_id", F.explode(_leaks_of("text", block)).alias("leak"))
        found = found.union(hits.select("doc_id", "leak.item_id", "leak.edits"))
    return found


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """``docs`` without those that contain a benchmark item, columns unchanged.

    Rows go by their own text, whatever other rows have the same id.
    """
    digest = F.xxhash64("text")
    leaking = benchmark_leaks(docs.select(digest.alias("doc_id"), "text"), benchmark, error_rate).select("doc_id").distinct()
    rows = docs.select(F.struct("*").alias("row"), digest.alias("doc_id"))
    return rows.join(leaking, "doc_id", "left_anti").select("row.*")
