"""Token counts under a unigram piece vocabulary, without making the tokens.

A word, with the space before it, is cut into the pieces whose scores have the
largest sum. An Aho-Corasick automaton names the pieces that end at each
character; going forward, each position keeps its best score and the number
of pieces behind it, nothing else.

Ties follow the usual tokenizers: of equal sums the one whose last piece is
longest wins. A character that is no piece itself can be skipped as unknown,
at ten below the worst score, and unknown characters in a row count as one
token. White space only parts words. Null and empty texts have no tokens.
"""

from __future__ import annotations


import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from cdclake.llm.words import WordMemo, held_alone, words_of

SPACE = "▁"
UNKNOWN_PENALTY = 10.0


def read_pieces(model_file: str) -> dict[str, float]:
    """Pieces and scores of a SentencePiece model, without its control, unknown and byte entries."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return {
        model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}


class PieceCounter:
    def __init__(self, pieces: dict[str, float]):
        self.pieces, self.unknown = pieces, min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def count(self, text: str) -> int:
        """Tokens of one word."""
        ending: list[list[tuple[int, float]]] = [[] for _ in text]
        if self.pieces:
            for end, piece in self.automaton.iter(text):  # longest first
                ending[end].append(piece)
        best, counts, unknown = [0.0], [0], [False]
        for end, found in enumerate(ending):
            top, count, skipped = None, 0, False
            for length, score in found:
                start = end + 1 - length
                if top is None or best[start] + score > top:
                    top, count = best[start] + score, counts[start] + 1
            if text[end] not in self.pieces and (top is None or best[end] + self.unknown > top):
                top, count, skipped = best[end] + self.unknown, counts[end] + (not unknown[end]), True
            best.append(top)
            counts.append(count)
            unknown.append(skipped)
        return counts[-1]


@held_alone
def _word_counts(model_file: str) -> WordMemo:
    counter = PieceCounter(read_pieces(model_file))
    return WordMemo(lambda word: counter.count(SPACE + word.decode("utf-8", "replace")))


def piece_count(text: Column | str, model_file: str) -> Column:
    """Number of tokens of each text."""

    @F.pandas_udf("long")
    def counts(texts: pd.Series) -> pd.Series:
        memo = _word_counts(model_file)
        return pd.Series([sum(map(memo.__getitem__, words_of(text))) for text in texts], dtype="int64")

    return counts.asNondeterministic()((F.col(text) if isinstance(text, str) else text).cast("binary"))
