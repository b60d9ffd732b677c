"""Words of a text, and values kept per word while a task runs."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import wraps
from typing import Any

_held: dict[Hashable, Any] = {}


def held_alone(build: Callable[..., Any]) -> Callable[..., Any]:
    """Keep what ``build`` returned last, in one place that all such functions share.

    Spark goes on using a Python worker for the next operator of a job. What
    this one built (automata, word tables) then makes room for what that one
    builds, so a worker never holds the tables of two operators.
    """

    @wraps(build)
    def held(*args: Hashable) -> Any:
        key = build, args
        if key not in _held:
            _held.clear()
            _held[key] = build(*args)
        return _held[key]

    return held


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of anything but ASCII white space, as UTF-8; none for a null text."""
    return text.split() if text else []


class WordMemo(dict):
    """``memo[word]``: the value of ``compute(word)``, computed once while it is kept.

    Texts repeat their words, so work done per distinct word costs little.
    At ``limit`` words the memo forgets them all and starts again, which
    bounds its memory and changes no value.
    """

    def __init__(self, compute: Callable[[bytes], Any], limit: int = 400_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word: bytes) -> Any:
        value = self.compute(word)
        if len(self) >= self.limit:
            self.clear()
        self[word] = value
        return value
