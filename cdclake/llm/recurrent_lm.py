"""Log-likelihood of whole documents under a gated recurrent language model.

Tokens are words, ASCII letters in lower case, and one end per document. The
vocabulary is open: every word belongs to a class given by its ending, and the
model predicts the class, then the word within it. Frequent words are
outcomes of their own; the rest of a class is one outcome, whose words share
its probability by their counts in all training documents. So probabilities
add up to one over all words, with one place per class for words never seen.

The network is a small gated recurrent unit in numpy. It is trained by
truncated backpropagation on all training documents, each read whole. Tasks
train side by side on their shares of the texts, and their weights are
averaged after each round. Scoring carries the state from window to window,
so a document is read whole whatever its length.
"""

from __future__ import annotations

import copy
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdclake.llm.samples import most_counted
from cdclake.llm.words import WordMemo, held_alone

CLASSES = 128
# Words that are outcomes of their own, and words whose counts every task holds.
FREQUENT_WORDS = 2_000
COUNTED_WORDS = 200_000
# Tokens that a task trains on in a round at least, and that it holds at once.
TASK_TOKENS = 1_000_000
HELD_TOKENS = 4_000_000
# Shorter training texts are read repeatedly until they come to so many tokens.
LEAST_TOKENS = 1_200_000
SMOOTHING = 0.1
END = b""
COUNT_BITS = 48


def word_class(word: bytes) -> int:
    """Class of a word by its last two characters; the end has its own."""
    return 1 + zlib.crc32(word.decode("utf-8", "replace")[-2:].encode()) % (CLASSES - 1) if word else 0


def tokens_of(text: bytes | None) -> list[bytes]:
    return [*(text or b"").lower().split(), END]


def _word_class(word: Column) -> Column:
    ending = F.crc32(F.right(word, F.lit(2)).cast("binary"))
    return F.when(word == "", 0).otherwise(1 + ending % (CLASSES - 1)).cast("int")


class GatedModel:
    """A gated recurrent unit over outcomes that are grouped in classes.

    Outcomes of a class lie next to each other; ``starts[c]`` is the first of
    class ``c`` and stands for the rest of its words.
    """

    def __init__(self, sizes: np.ndarray, units: int = 24, seed: int = 0):
        rng, outcomes = np.random.default_rng(seed), int(sizes.sum())
        self.units, self.starts = units, np.concatenate([[0], np.cumsum(sizes)])
        self.class_of = np.repeat(np.arange(len(sizes), dtype=np.int16), sizes)
        shapes = {"input": (outcomes, 3 * units), "state": (units, 3 * units), "classes": (len(sizes), units),
                  "class_bias": (len(sizes),), "words": (outcomes, units), "word_bias": (outcomes,)}
        self.weights = {name: (0.1 * rng.standard_normal(shape) * (len(shape) > 1)).astype("f4") for name, shape in shapes.items()}

    def step(self, state: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
        """The state after reading one token per row, and what the gradient needs."""
        n, given, own = self.units, self.weights["input"][tokens], state @ self.weights["state"]
        gates = 0.5 + 0.5 * np.tanh(0.5 * (given[:, :2 * n] + own[:, :2 * n]))
        keep, reset = gates[:, :n], gates[:, n:]
        new = np.tanh(given[:, 2 * n:] + reset * own[:, 2 * n:])
        return new + keep * (state - new), keep, reset, new, own[:, 2 * n:]

    def log_probabilities(self, states: np.ndarray, tokens: np.ndarray, gradient: dict[str, np.ndarray] | None = None
                          ) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of each token after its state.

        With ``gradient`` the output weights' gradients of their negative sum
        are added to it, and the states' gradient is returned as well.
        """
        w, order = self.weights, np.argsort(self.class_of[tokens], kind="stable")
        tokens, classes = tokens[order], self.class_of[tokens[order]]
        states = np.ascontiguousarray(states[order].T)  # a column per token, so sums over outcomes are quick
        logs, back = np.empty(len(tokens), "f4"), np.empty_like(states)
        for a in range(0, len(tokens), 1_024):  # few enough for the processor's cache
            some, picked = states[:, a:a + 1_024], (classes[a:a + 1_024], np.arange(len(classes[a:a + 1_024])))
            shares = w["classes"] @ some + w["class_bias"][:, None]
            logs[a:a + 1_024] = _softmax(shares, picked)
            if gradient is not None:
                shares[picked] -= 1
                gradient["classes"] += shares @ some.T
                gradient["class_bias"] += shares.sum(axis=1)
                back[:, a:a + 1_024] = w["classes"].T @ shares
        cuts = np.searchsorted(classes, np.arange(len(self.starts), dtype=np.int16)).tolist()
        for c, (a, b) in enumerate(zip(cuts, cuts[1:])):
            first, last = self.starts[c], self.starts[c + 1]
            if a == b or last - first == 1:
                continue
            picked = tokens[a:b] - first, np.arange(b - a)
            shares = w["words"][first:last] @ states[:, a:b] + w["word_bias"][first:last, None]
            logs[a:b] += _softmax(shares, picked)
            if gradient is not None:
                shares[picked] -= 1
                gradient["words"][first:last] += shares @ states[:, a:b].T
                gradient["word_bias"][first:last] += shares.sum(axis=1)
                back[:, a:b] += w["words"][first:last].T @ shares
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        return logs[place], None if gradient is None else back.T[place]

    def train(self, text: np.ndarray, rates: Callable[[int], float], moments: dict[str, np.ndarray], streams: int = 256, window: int = 16) -> None:
        """One pass of Adam over the whole text, ``streams`` parts of it side by side.

        Gradients stop at the start of a window of ``window`` tokens, states
        carry on. ``moments`` keeps Adam's means between calls; ``rates``
        gives the rate of a step by the steps before it.
        """
        streams = min(streams, -(-len(text) // window))
        text = np.concatenate([[0], text])  # the first token follows an end
        length = -(-(len(text) - 1) // streams)
        text = np.resize(text, streams * length + 1)
        inputs, targets = text[:-1].reshape(streams, length).T, text[1:].reshape(streams, length).T
        state, n = np.zeros((streams, self.units), "f4"), self.units
        for first in range(0, length, window):
            read, wanted = inputs[first:first + window], targets[first:first + window]
            starts = (read == 0)[:, :, None]  # of documents
            gradient = {name: np.zeros_like(w) for name, w in self.weights.items()}
            before, steps = [], []
            for tokens, start in zip(read, starts):
                before.append(np.where(start, np.float32(0), state))
                steps.append(self.step(before[-1], tokens))
                state = steps[-1][0]
            _, back = self.log_probabilities(np.concatenate([s[0] for s in steps]), wanted.ravel(), gradient)
            back, carried = back.reshape(len(read), streams, n), np.zeros((streams, n), "f4")
            to_given, to_own = np.empty((2, len(read), streams, 3 * n), "f4")
            for t in reversed(range(len(read))):
                _, keep, reset, new, own = steps[t]
                total = back[t] + carried
                to_new = total * (1 - keep) * (1 - new * new)
                to_given[t, :, :n] = to_own[t, :, :n] = total * (before[t] - new) * keep * (1 - keep)
                to_given[t, :, n:2 * n] = to_own[t, :, n:2 * n] = to_new * own * reset * (1 - reset)
                to_given[t, :, 2 * n:], to_own[t, :, 2 * n:] = to_new, to_new * reset
                carried = np.where(starts[t], np.float32(0), total * keep + to_own[t] @ self.weights["state"].T)
            gradient["state"] = np.concatenate(before).T @ to_own.reshape(-1, 3 * n)
            order = np.argsort(read, axis=None, kind="stable")
            tokens, firsts = np.unique(read.ravel()[order], return_index=True)
            gradient["input"][tokens] = np.add.reduceat(to_given.reshape(-1, 3 * n)[order], firsts)
            self._adam(gradient, rates, moments, streams)

    def _adam(self, gradient: dict[str, np.ndarray], rates: Callable[[int], float], moments: dict[str, Any], streams: int) -> None:
        done = moments.get("steps", 0)
        moments["steps"] = done + 1
        for name, g in gradient.items():
            mean, square = moments.setdefault(name, np.zeros((2, *g.shape), "f4"))
            g /= streams
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            self.weights[name] -= rates(done) / (1 - 0.9 ** (done + 1)) * mean / (np.sqrt(square / (1 - 0.99 ** (done + 1))) + 1e-6)

    def score(self, documents: list[np.ndarray], together: int = 4_000, predicted: int = 16_384) -> np.ndarray:
        """Natural log probability of each document, all its tokens counted.

        ``together`` documents are read side by side, longest first, and their
        states turned into probabilities whenever ``predicted`` have gathered.
        """
        found = np.zeros(len(documents))
        by_length = sorted(range(len(documents)), key=lambda i: -len(documents[i]))
        for first in range(0, len(by_length), together):
            rows = by_length[first:first + together]
            lengths = np.array([len(documents[i]) for i in rows])
            offsets, text = np.concatenate([[0], np.cumsum(lengths)[:-1]]), np.concatenate([documents[i] for i in rows])
            live = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # documents longer than t
            state, last, waiting = np.zeros((len(rows), self.units), "f4"), np.zeros(len(rows), np.int64), []
            total, gathered = np.zeros(len(rows)), 0
            for t, n in enumerate(live.tolist()):
                state = self.step(state[:n], last[:n])[0]
                last = text[offsets[:n] + t]
                waiting.append((state, last))
                gathered += n
                if gathered >= predicted or t + 1 == len(live):
                    logs, _ = self.log_probabilities(*map(np.concatenate, zip(*waiting)))
                    owners = np.concatenate([np.arange(len(tokens)) for _, tokens in waiting])
                    total += np.bincount(owners, logs, minlength=len(rows))
                    waiting, gathered = [], 0
            found[rows] = total
        return found


def _softmax(scores: np.ndarray, picked: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Logs of the picked shares, one per column; ``scores`` become the shares."""
    scores -= scores.max(axis=0)
    wanted = scores[picked]
    np.exp(scores, out=scores)
    total = scores.sum(axis=0)
    scores /= total
    return wanted - np.log(total)


class Scorer:
    """The model with the words it knows; sent to every task."""

    def __init__(self, frequent: list[bytes], counts: dict[bytes, int], rest: np.ndarray):
        """``rest``: tokens and distinct words per class that have no outcome of their own."""
        classes: list[list[bytes]] = [[] for _ in range(CLASSES)]
        for word in frequent:
            classes[word_class(word)].append(word)
        self.model = GatedModel(np.array([1 + len(words) for words in classes]))
        self.outcomes = {word: int(self.model.starts[c]) + 1 + i for c, words in enumerate(classes) for i, word in enumerate(words)}
        self.outcomes[END] = 0
        self.counts = counts
        self.rest_logs = np.log10(rest[:, 0] + SMOOTHING * (rest[:, 1] + 1))

    def outcome(self, word: bytes) -> int:
        return self.outcomes.get(word, int(self.model.starts[word_class(word)]))


@held_alone
def _word_values(scorer: Broadcast) -> WordMemo:
    """``memo[word]``: its outcome above ``COUNT_BITS`` bits with its count plus one, zero where only the word table has it."""
    known = scorer.value
    return WordMemo(lambda word: known.outcome(word) << COUNT_BITS | known.counts.get(word, -1) + 1)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, count`` over all texts; the empty word stands for the documents' ends."""
    words = docs.select(F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("said")).where("said <> ''")
    # Case is folded after counting: on every distinct word once, not on all texts.
    folded = F.translate("said", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counted = words.groupBy("said").agg(F.count(F.lit(1)).alias("n")).groupBy(folded.alias("word")).agg(F.sum("n").alias("count"))
    return counted.union(docs.agg(F.count(F.lit(1)).alias("count")).where("count > 0").select(F.lit(""), "count"))


def _held(texts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """The texts joined to pieces of about ``HELD_TOKENS``."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= HELD_TOKENS:
            yield np.concatenate(held)
            held, size = [], 0
    if held:
        yield np.concatenate(held)


def _added(a: tuple[int, dict[str, np.ndarray]] | None, b: tuple[int, dict[str, np.ndarray]] | None) -> tuple[int, dict[str, np.ndarray]] | None:
    if a is None or b is None:
        return b if a is None else a
    return a[0] + b[0], {name: w + b[1][name] for name, w in a[1].items()}


def train_on_all(scorer: Scorer, texts: DataFrame, tokens: int) -> None:
    """Train the scorer's model on every token of the coded ``texts``, ``tokens`` in all.

    Each text takes part in one round. A round reads as much as all before it,
    so few tasks find the direction and many follow it; the model after a
    round is the mean of its tasks' models, weighted by their tokens.
    """
    if not tokens:
        return
    most_tasks, repeats = texts.rdd.getNumPartitions(), -(-LEAST_TOKENS // tokens)
    streams, window = int(np.clip(tokens // 20_000, 64, 512)), 16
    bounds = [0.0, *(0.5 ** k for k in reversed(range(1 + int(np.log2(max(tokens / TASK_TOKENS, 1))))))]
    for low, high in zip(bounds, bounds[1:]):
        tasks = int(np.clip((high - low) * tokens // TASK_TOKENS, 1, most_tasks))
        steps = (high - low) * tokens * repeats / tasks / streams / window
        start = texts.sparkSession.sparkContext.broadcast(scorer.model)

        def rate(done: int, low: float = low, high: float = high, steps: float = steps) -> float:
            left = 1 - low - (high - low) * done / steps
            return 0.01 * (streams / 64) ** 0.5 * min(1, max(0.02, 2 * left))

        def trained(rows: Iterable[Any], start: Broadcast = start, rate: Callable[[int], float] = rate) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
            model, moments, read = copy.deepcopy(start.value), {}, 0
            for text in _held(np.frombuffer(row["_outcomes"], np.int16) for row in rows):
                model.train(np.tile(text, repeats), rate, moments, streams, window)
                read += len(text)
            if read:
                yield read, {name: np.float32(read) * w for name, w in model.weights.items()}

        chosen = texts.where((F.col("_place") >= low) & (F.col("_place") < high)).select("_outcomes")
        total = chosen.repartition(tasks).rdd.mapPartitions(trained).treeAggregate(None, _added, _added)
        if total is not None:
            scorer.model.weights = {name: (w / total[0]).astype("f4") for name, w in total[1].items()}
        start.unpersist()


def known_words(counts: DataFrame) -> Scorer:
    """A scorer that has yet to be trained, from the ``word_counts`` of the training documents."""
    known = {word.encode(): count for word, count in most_counted(counts, COUNTED_WORDS)}
    frequent = [word for word in list(known)[:FREQUENT_WORDS] if word != END]
    rest = np.zeros((CLASSES, 2))
    for row in counts.groupBy(_word_class(F.col("word")).alias("c")).agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("v")).collect():
        rest[row["c"]] = row["n"], row["v"]
    for word in [*frequent, *([END] if END in known else [])]:
        rest[word_class(word)] -= known[word], 1
    return Scorer(frequent, known, rest)


def coded_texts(docs: DataFrame, scorer: Broadcast) -> DataFrame:
    """``docs`` with ``_outcomes`` in place of ``_text``, and the sums that need no trained model.

    ``_counted`` adds up the logs of the counts, ``_model`` what words without
    an outcome of their own take of their class, and ``_rare`` lists the words
    whose counts only the word table has.
    """
    kept = [c for c in docs.columns if c != "_text"]
    rare_type = pa.list_(pa.struct([("word", pa.string()), ("n", pa.int64())]))

    def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values = scorer.value, _word_values(scorer)
        starts, class_of = known.model.starts, known.model.class_of
        for batch in batches:
            columns: dict[str, list[Any]] = {c: [] for c in ("n_tokens", "_known", "_counted", "_model", "_rare", "_outcomes")}
            for text in batch.column("_text"):
                tokens = tokens_of(text.as_py())
                packed = np.fromiter(map(values.__getitem__, tokens), np.int64, len(tokens))
                outcomes, seen = packed >> COUNT_BITS, (packed & ((1 << COUNT_BITS) - 1)) - 1
                rare = Counter(tokens[i] for i in np.flatnonzero(seen < 0))
                in_rest = outcomes == starts[class_of[outcomes]]
                in_rest[-1] = False
                logs = np.log10(np.maximum(seen, 0) + SMOOTHING)
                columns["n_tokens"].append(len(tokens))
                columns["_known"].append(int((seen > 0).sum()))
                columns["_counted"].append(float(logs[seen >= 0].sum()))
                columns["_model"].append(float(logs[in_rest & (seen >= 0)].sum() - known.rest_logs[class_of[outcomes[in_rest]]].sum()))
                columns["_rare"].append([{"word": word.decode("utf-8", "replace"), "n": k} for word, k in rare.items()])
                columns["_outcomes"].append(outcomes.astype(np.int16).tobytes())
            arrays = {c: pa.array(values_, rare_type if c == "_rare" else None) for c, values_ in columns.items()}
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *arrays.values()], names=[*kept, *arrays])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name in kept)
    return docs.mapInArrow(coded, schema + "n_tokens long, _known long, _counted double, _model double, "
                           "_rare array<struct<word: string, n: long>>, _outcomes binary")


def score_documents(docs: DataFrame, learns: Column, carry: dict[str, Column] | None = None) -> DataFrame:
    """``doc_id``, the ``carry`` columns, ``n_tokens, n_known, train_tokens, base_score, score``.

    The model learns from the rows where ``learns`` holds. ``score`` is its
    log10 probability of the whole text, ``base_score`` that of smoothed word
    frequencies: ``(c + 0.1) / (N + 0.1 (V + 1))`` per token with count ``c``
    among ``N`` training tokens of ``V`` kinds. ``n_known`` counts tokens with
    ``c > 0``. A null text is an empty one and consists of its end. Repeated
    rows are scored each. With no training documents every word is unseen.
    """
    broadcast, carry = docs.sparkSession.sparkContext.broadcast, carry or {}
    counts = word_counts(docs.where(learns)).checkpoint()
    n, v = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    base_log = float(np.log10(n + SMOOTHING * (v + 1)))
    scorer, kept = known_words(counts), ["doc_id", *carry]
    given = docs.select("doc_id", *(column.alias(c) for c, column in carry.items()), learns.alias("_learns"), F.col("text").cast("binary").alias("_text"))
    # Texts are split and looked up once, for training and scoring alike.
    rows = coded_texts(given, broadcast(scorer)).withColumns({"_place": F.rand(0), "_row": F.monotonically_increasing_id()}).checkpoint()
    train_on_all(scorer, rows.where("_learns"), n)
    trained = broadcast(scorer.model)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents = [np.frombuffer(outcomes.as_py(), np.int16) for outcomes in batch.column("_outcomes")]
            score = batch.column("_model").to_numpy() + trained.value.score(documents) / np.log(10)
            yield batch.drop_columns(["_outcomes", "_model"]).append_column("_model", pa.array(score))

    read = rows.select("_row", *kept, "n_tokens", "_known", "_counted", "_outcomes", "_model")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in read.schema if f.name != "_outcomes")
    # Words outside the table that every task holds meet their counts in a join.
    rare = rows.select("_row", F.inline("_rare")).join(counts, "word", "left").groupBy("_row").agg(
        F.sum(F.when(F.col("count") > 0, F.col("n")).otherwise(0)).alias("_rare_known"),
        F.sum(F.col("n") * F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias("_rare_logs"))
    extra = F.coalesce("_rare_logs", F.lit(0.0))
    return read.mapInArrow(scored, schema).join(rare, "_row", "left").select(
        *kept, "n_tokens", (F.col("_known") + F.coalesce("_rare_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("_counted") + extra - F.col("n_tokens") * base_log).alias("base_score"),
        (F.col("_model") + extra).alias("score"))
