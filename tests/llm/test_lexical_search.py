"""Ranked search against a plain version that scores every pair, on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np

from cdclake.llm import lexical_search
from cdclake.llm.lexical_search import rank_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def plain(docs, items, k):
    counted = [(i, Counter(terms(text))) for i, text in docs]
    sizes = [own.total() for _, own in counted]
    total, length = sum(n > 0 for n in sizes), sum(sizes)
    holding = Counter(term for _, own in counted for term in own)
    rows = set()
    for item_id, text in set(items):
        scored = []
        for (doc_id, own), n in zip(counted, sizes):
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1)))
                * (1_000_000_000 * own[t] // (1000 * own[t] + 12 * (75 + 25 * n * total // length)))
                for t in terms(text) if own[t])
            if score:
                scored.append((-score, doc_id is not None, doc_id or 0))
        rows |= {(item_id, rank, doc if known else None, -score) for rank, (score, known, doc) in enumerate(sorted(scored)[:k], 1)}
    return rows


def made_up_texts():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)] + ["É", "é", "naïve", "Ab"]
    text = lambda n, at: " ".join(rng.choices(words[at:at + 60], k=n)) + rng.choice(["", ".", "-ab", "\x00_x"])
    docs = [(i, text(rng.randrange(1, 90), rng.randrange(250))) for i in range(3_000)]
    docs += [(5_000 + i, docs[7][1]) for i in range(300)]  # copies that tie
    docs += [(None, docs[7][1]), (9_000, None), (9_001, ""), (9_002, "?!"), (9_003, "w1 " * 40_000), docs[9]]
    items = [(i, text(rng.randrange(1, 30), rng.randrange(250))) for i in range(40)]
    items += [(50, docs[7][1]), (51, "nothing here"), (52, None), (53, "..."), (None, "w5 W5 é"), items[0], (0, "w9 w9")]
    return docs, items


def test_search_equals_scoring_every_pair(spark, monkeypatch):
    docs, items = made_up_texts()
    expected = plain(docs, items, 20)
    frames = [spark.createDataFrame([(*row, "x") for row in rows], f"{name} long, text string, item string")
              for rows, name in ((docs, "doc_id"), (items, "item_id"))]
    found = [tuple(r) for r in rank_documents(*frames).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 30)  # two blocks of queries
    assert {tuple(r) for r in rank_documents(*frames, k=3).collect()} == plain(docs, items, 3)
    assert rank_documents(frames[0].limit(0), frames[1]).count() == 0 == rank_documents(frames[0], frames[1].limit(0)).count()


def test_bounds_leave_out_most_pairs(monkeypatch):
    """Documents of other subjects than a query's are left out as whole batches."""
    rng = np.random.default_rng(1)
    subjects = [[f"s{s}t{i}".encode() for i in range(40)] for s in range(64)]
    columns = {term: i for i, term in enumerate(t for own in subjects for t in own)}
    block = lexical_search.Block(
        list(range(64)), columns, [Counter(columns[t] for t in rng.choice(own, 20)) for own in subjects])
    search = lexical_search.Search(block, np.full(len(columns), 1000), 4096, 4096 * 30, 5, np.zeros(64))
    scored = []
    exact = search._score
    monkeypatch.setattr(search, "_score", lambda group, items: (scored.append(len(items)), exact(group, items)))
    rows = [Counter(columns[t] for t in rng.choice(subjects[i % 64], 30)) for i in range(4096)]
    search.show(np.arange(4096), np.full(4096, 30), np.cumsum([0, *map(len, rows)]),
                np.array([c for row in rows for c in row]), np.array([n for row in rows for n in row.values()]))
    assert sum(scored) < 0.1 * 64 * 4096 / lexical_search.FAN
    assert search.found().num_rows == 64 * 5
