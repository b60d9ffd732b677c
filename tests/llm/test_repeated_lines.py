"""Shared lines against a plain version, on made-up texts."""

import random
from collections import defaultdict

import pytest

from cdclake.llm.repeated_lines import drop_repeated_lines, line_bitmaps

LOWER = {c: c + 32 for c in range(65, 91)}


def key(line):
    return line.strip(" \t\n\v\f\r").translate(LOWER)


def plain(rows, min_docs, min_chars, keep_first):
    """Texts by (id, text) without the shared lines."""
    where = defaultdict(set)
    for i, text in set(rows):
        for at, line in enumerate((text or "").split("\n")):
            if len(key(line)) >= min_chars:
                where[key(line)].add((i, text, at))
    shared = {k for k, places in where.items() if len({p[:2] for p in places}) >= min_docs}
    first = {min(p for p in where[k]) for k in shared} if keep_first else set()
    return {
        (i, text): text and "\n".join(
            line for at, line in enumerate(text.split("\n")) if key(line) not in shared or (i, text, at) in first)
        for i, text in rows}


@pytest.mark.parametrize("min_docs, min_chars, keep_first", [(10, 1, False), (2, 0, False), (3, 4, True)])
def test_shared_lines_go(spark, min_docs, min_chars, keep_first):
    rng = random.Random(7)
    common = ["Home | About", "  home | ABOUT\t", "", " ", "Ärger", "ärger", " x", "x", "All rights reserved"]
    rows = [(i, "\n".join(rng.choices(common, k=rng.randrange(6)) + [f"line {rng.randrange(400)}" for _ in range(rng.randrange(5))]))
            for i in range(60)]
    rows += [(61, None), (62, ""), (63, "\n\n"), rows[3], (64, "\n".join(f"line {i}" for i in range(200)) + "\nx")]
    docs = spark.createDataFrame([(*row, "a", 1) for row in rows], "doc_id long, text string, digest string, h1 int")
    cleaned = drop_repeated_lines(docs, min_docs=min_docs, min_chars=min_chars, keep_first=keep_first)
    assert cleaned.columns == docs.columns
    expected = plain(rows, min_docs, min_chars, keep_first)
    if keep_first:  # the first line of all goes by a hash of the text where ids are equal, and here they are not
        assert len({i for i, _ in rows}) == len(expected)
    assert sorted((r["doc_id"], r["text"] or "") for r in cleaned.collect()) == sorted((i, expected[i, t] or "") for i, t in rows)


def test_texts_without_an_id_keep_their_own_lines(spark):
    rows = [(None, "a\nb\nmine"), (None, "b\nyours\na"), (None, "b\nyours\na"), (5, "a\nb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cleaned = drop_repeated_lines(docs, min_docs=3)
    assert sorted((r["doc_id"] or 0, r["text"]) for r in cleaned.collect()) == [(0, "mine"), (0, "yours"), (0, "yours"), (5, "")]
    assert line_bitmaps(docs.limit(0)).count() == 0 and drop_repeated_lines(docs.limit(0)).count() == 0
