"""Language of a text by cross-parsing against labelled text.

For each language a suffix automaton is built over a sample of its text. A
word is parsed greedily into the longest pieces that occur in that sample,
with the spaces around words taking part, so a known word is one phrase and a
foreign one falls into several. The language whose sample parses the text
into the fewest phrases wins. A phrase counts the same in all languages and a
letter that a sample lacks counts as ``UNSEEN`` phrases, so a language with
little text to learn from wins no texts of others.

Only letters count: everything else parts words, and case is ignored. A null
text, or one without a letter, is ``und`` (undetermined) with score 0, as is
every text when no labelled text was given. Equal languages go to the first
by name.
"""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdclake.llm.words import WordMemo, held_alone, words_of

UNDETERMINED = "und"
# Letters, and signs such as a half or a circled one, which ``letter_runs`` leaves out.
LETTERS = re.compile(r"[^\W\d_]+")
UNSEEN = 4

# Parts of a long text that each give a piece to the sample.
PARTS = 6
CUT_WORDS = re.compile(r"^\S+\s|\s\S+$")

# Bits of a count in a sum of packed counts.
LANE = 40

# (language, sample text) per language, ordered by name.
Samples = tuple[tuple[str, str], ...]


def letter_runs(text: str) -> list[str]:
    """Runs of letters in lower case."""
    runs = LETTERS.findall(text.lower())
    if all(map(str.isalpha, runs)):
        return runs
    return "".join(char if char.isalpha() else " " for char in " ".join(runs)).split()


class SuffixAutomaton:
    """All substrings of one text; ``moves[state]`` maps a character to the next state."""

    def __init__(self, text: str):
        self.moves: list[dict[str, int]] = [{}]
        length, link, last = [0], [-1], 0
        for char in text:
            state = len(self.moves)
            self.moves.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at >= 0 and char not in self.moves[at]:
                self.moves[at][char] = state
                at = link[at]
            if at >= 0:
                target = self.moves[at][char]
                if length[target] != length[at] + 1:
                    copy = len(self.moves)
                    self.moves.append(dict(self.moves[target]))
                    length.append(length[at] + 1)
                    link.append(link[target])
                    while at >= 0 and self.moves[at].get(char) == target:
                        self.moves[at][char] = copy
                        at = link[at]
                    link[target] = target = copy
                link[state] = target
            last = state

    def phrases(self, text: str, unseen: int = 1) -> int:
        """Longest-match pieces that ``text`` falls into; an unseen character counts as ``unseen``."""
        moves, state, count = self.moves, 0, 0
        for char in text:
            following = moves[state].get(char)
            if following is None:
                count += state > 0
                following = moves[0].get(char, 0)
                count += unseen * (following == 0)
            state = following
        return count + (state > 0)


@held_alone
def _parser(samples: Samples) -> WordMemo:
    """``memo[word]``: its letters, its runs of letters and its phrases in each language.

    The counts share one integer, ``LANE`` bits each, so a text's counts are
    a plain sum over its words.
    """
    automata = [SuffixAutomaton(text) for _, text in samples]

    def parse(run: str) -> int:
        counts = [len(run), 1, *(automaton.phrases(f" {run} ", UNSEEN) for automaton in automata)]
        return sum(count << (LANE * i) for i, count in enumerate(counts))

    runs = WordMemo(parse)
    return WordMemo(lambda word: sum(runs[run] for run in letter_runs(word.decode("utf-8", "replace"))))


def identify(text: bytes | None, samples: Samples) -> tuple[str, float, float | None]:
    """Language, score (0 to 1) and phrases per character of the winning parse of one text.

    The score compares the two best languages: 0.5 when both parse the text
    equally well, near 1 when the second needs many more phrases. A text in a
    known language has long phrases; one in an unknown script has a phrase
    per character.
    """
    total = sum(map(_parser(samples).__getitem__, words_of(text)))
    letters, runs, *phrases = [(total >> (LANE * i)) & ((1 << LANE) - 1) for i in range(2 + len(samples))]
    if not letters or not samples:
        return UNDETERMINED, 0.0, None
    best = phrases.index(min(phrases))
    second = min(phrases[:best] + phrases[best + 1:], default=math.inf)
    return samples[best][0], 1 / (1 + phrases[best] / second), phrases[best] / (letters + runs)


def _pieces(chars: int) -> Column:
    """A text of up to ``chars`` characters whole, else a piece of every part, at a place drawn by a hash."""
    length, size = F.char_length("text"), chars // PARTS
    pieces = []
    for i in range(PARTS):
        drawn = F.pmod(F.xxhash64("doc_id", F.lit(i)), F.lit(1 << 20)) / (1 << 20)
        start = F.floor(length * i / PARTS + drawn * (length / PARTS - size))
        pieces.append(F.substring("text", (start + 1).cast("int"), F.lit(size)))
    return F.when(length <= chars, F.array("text")).otherwise(F.array(*pieces))


def _letters(pieces: list[str]) -> str:
    whole = pieces if len(pieces) == 1 else [CUT_WORDS.sub("", piece) for piece in pieces]
    return " ".join(letter_runs(" ".join(whole)))


def language_samples(labelled: DataFrame, texts: int = 100, chars: int = 600) -> Samples:
    """Sample text per language from ``doc_id, text, lang`` rows.

    At most ``texts`` documents per language, picked by a hash of their id,
    give at most ``chars`` characters each, from all parts of their text;
    rows without language or text take no part, nor do languages without a
    letter. The bound keeps the automata small enough for every task.
    """
    known = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    place = F.xxhash64(F.col("doc_id").cast("string"))
    # One row per language tells where to cut its documents, so that few more than wanted are moved.
    shares = known.groupBy("lang").agg((2 * texts / F.count(F.lit(1))).alias("share"))
    picked = (
        known.join(F.broadcast(shares), "lang").where(place / F.lit(2.0 ** 64) + 0.5 <= F.col("share"))
        .select("lang", place.alias("_place"), _pieces(chars).alias("_text"))
        .withColumn("_nth", F.expr("row_number() over (partition by lang order by _place, _text)"))
        .where(F.col("_nth") <= texts)
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("_nth", "_text"))).alias("_rows"))
    )
    found = ((row["lang"], " ".join([" ", *(_letters(t) for _, t in row["_rows"]), " "])) for row in picked.collect())
    return tuple(sorted((lang, text) for lang, text in found if text.strip()))


def language_of(text: Column | str, samples: Samples) -> Column:
    """``struct<lang_pred, score, phrases_per_char>`` of each text."""

    @F.pandas_udf("lang_pred string, score double, phrases_per_char double")
    def identified(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([identify(text, samples) for text in texts], columns=["lang_pred", "score", "phrases_per_char"])

    return identified.asNondeterministic()((F.col(text) if isinstance(text, str) else text).cast("binary"))


def keep_known_languages(docs: DataFrame, samples: Samples, max_phrases_per_char: float = 0.9) -> DataFrame:
    """``docs`` without texts in no known language, columns unchanged.

    Texts without letters go, and texts that even the best language parses
    almost character by character.
    """
    found = docs.select(F.struct("*").alias("row"), language_of("text", samples).alias("language"))
    return found.where(F.col("language.phrases_per_char") <= max_phrases_per_char).select("row.*")
