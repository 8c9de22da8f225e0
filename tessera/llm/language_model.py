"""Log-likelihood of whole documents under a gated recurrent language model.

Word counts cover the whole training corpus and give a smoothed unigram model.
The recurrent model predicts the frequent words, of which there are more the
larger the vocabulary: first the class of the next word, then the word within
its class.  One class stands for all other words, which share its probability
as the unigram model does.  Every executor trains
on its own documents by truncated backpropagation, and the weights are
averaged.  When scoring, the state runs on from window to window to the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored
from tessera.llm.words import words

HIDDEN = 32
WINDOW, LANES = 16, 512
#: Stands for the end of a text; no word's hash is reserved, a clash is as unlikely as between two words.
END = np.int64(0x1B873593CC9E2D51)
COUNTS_AT_ONCE = 1 << 22
#: So many texts run side by side when scored.
TEXTS_AT_ONCE = 1000
#: Tokens whose classes or words are scored in one step.
ROWS_AT_ONCE = 512
#: Weights are averaged in pieces of so many numbers.
PIECE = 1 << 16


def classes_for(distinct: int) -> int:
    """Number of classes, and of words in each, for so many different words: their product grows as the root of the vocabulary."""
    return max(45, math.ceil(4 * distinct ** 0.25))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_share(x: np.ndarray, at: np.ndarray, error: bool) -> np.ndarray:
    """Log of the softmax of each column at one place.  Uses up ``x``, which then holds the gradient if ``error`` is asked for."""
    every = np.arange(len(at))
    x -= x.max(axis=0)
    own = x[at, every]
    np.exp(x, out=x)
    total = x.sum(axis=0)
    if error:
        x *= 1 / total
        x[at, every] -= 1
    return own - np.log(total)


def _predict(states: np.ndarray, out: np.ndarray, bias: np.ndarray, at: np.ndarray, room: np.ndarray,
             learned: tuple[np.ndarray, np.ndarray, np.ndarray] | None) -> np.ndarray:
    """Log probability of each row's ``at``; adds to the gradients of ``out``, ``bias`` and ``states`` if they are given.

    A few rows at a time share one ``room`` for their scores, which so stays in the processor's cache.
    """
    logs = np.empty(len(at), np.float32)
    for low in range(0, len(at), ROWS_AT_ONCE):
        rows = slice(low, low + ROWS_AT_ONCE)
        own = states[rows]
        scores = room[:len(bias) * len(own)].reshape(len(bias), len(own))
        np.matmul(out.T, own.T, out=scores)
        scores += bias[:, None]
        logs[rows] = _log_share(scores, at[rows], learned is not None)
        if learned is not None:
            learned[0][:] += (scores @ own).T
            learned[1][:] += scores.sum(axis=1)
            learned[2][rows] += scores.T @ out.T
    return logs


def _sums_by_key(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``keys`` and the sums of their ``rows``, adding neighbours of one key until each stands alone."""
    order = np.argsort(keys, kind="stable")
    keys, rows = keys[order], rows[order]
    while True:
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        if new.all():
            return keys, rows
        first = np.flatnonzero(new)
        odd = (np.arange(len(keys)) - np.repeat(first, np.diff(np.append(first, len(keys))))) % 2 == 1
        second = np.flatnonzero(odd)
        rows[second - 1] += rows[second]
        keys, rows = keys[~odd], rows[~odd]


def _descend(w: np.ndarray, gradient: np.ndarray, mean: np.ndarray, square: np.ndarray, rate: float) -> None:
    """One step of Adam in place; uses up ``gradient``."""
    mean *= np.float32(0.9)
    mean += np.float32(0.1) * gradient
    gradient *= gradient
    gradient *= np.float32(0.01)
    square *= np.float32(0.99)
    square += gradient
    np.sqrt(square, out=gradient)
    gradient += np.float32(1e-6)
    np.divide(mean, gradient, out=gradient)
    gradient *= np.float32(rate)
    w -= gradient


class Weights(NamedTuple):
    """``inputs``: each previous word's share of the gates; ``recur``: the state's.  Token 0 is any other word."""

    inputs: np.ndarray
    recur: np.ndarray
    class_out: np.ndarray
    class_bias: np.ndarray
    word_out: np.ndarray
    word_bias: np.ndarray

    @classmethod
    def initial(cls, shares: np.ndarray) -> Weights:
        """Random weights whose outputs start at the given unigram ``shares`` of the tokens; as many classes as words in each."""
        rng, n = np.random.default_rng(5), math.isqrt(len(shares) - 1)
        by_class = shares[1:].reshape(n, n)
        classes = np.log(np.concatenate([shares[:1], by_class.sum(axis=1)]))

        def normal(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        return cls(normal(len(shares), 3 * HIDDEN), normal(HIDDEN, 3 * HIDDEN), normal(HIDDEN, n + 1),
                   classes.astype(np.float32), np.zeros((n, HIDDEN, n), np.float32), np.log(by_class).astype(np.float32))

    def step(self, token: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        given, own = self.inputs[token], state @ self.recur
        gates = _sigmoid(given[:, :2 * HIDDEN] + own[:, :2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(given[:, 2 * HIDDEN:] + reset * own[:, 2 * HIDDEN:])
        return new + keep * (state - new), keep, reset, new, own[:, 2 * HIDDEN:]

    def log_likelihood(self, states: np.ndarray, target: np.ndarray, gradient: Weights | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of each target; with ``gradient``, also adds to it and returns the states' gradient."""
        n_classes, class_words = self.word_bias.shape
        kind = np.where(target > 0, (target - 1) // class_words + 1, 0)
        order = np.argsort(kind.astype(np.int32), kind="stable")
        states, kind, word = states[order], kind[order], (target[order] - 1) % class_words
        back = None if gradient is None else np.zeros_like(states)
        room = np.empty(ROWS_AT_ONCE * max(n_classes + 1, class_words), np.float32)
        logs = _predict(states, self.class_out, self.class_bias, kind, room, gradient and (gradient.class_out, gradient.class_bias, back))
        bounds = np.searchsorted(kind, np.arange(1, n_classes + 2))
        for c in np.flatnonzero(np.diff(bounds)):
            at = slice(bounds[c], bounds[c + 1])
            logs[at] += _predict(states[at], self.word_out[c], self.word_bias[c], word[at], room,
                                 gradient and (gradient.word_out[c], gradient.word_bias[c], back[at]))
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        return logs[place], None if back is None else back[place]


def train_on(weights: Weights, tokens: np.ndarray, rate: float = 0.004) -> Weights:
    """One pass over a stream of texts, each closed by token ``1``, in parallel lanes and windows.

    Gradients run back through one window; the state runs on into the next and
    starts anew after the end of a text.  Of the inputs, only the rows of words
    that a window holds are changed in it.
    """
    lanes = max(1, min(LANES, len(tokens) // (4 * WINDOW)))
    steps = -(-len(tokens) // lanes)
    # The last lanes are filled up with ends, which are not learned from.
    real = (np.arange(lanes * steps) < len(tokens)).reshape(lanes, steps).T
    stream = np.concatenate([tokens, np.ones(lanes * steps - len(tokens), np.int64)]).reshape(lanes, steps).T
    before = np.concatenate([np.ones((1, lanes), np.int64), stream[:-1]])
    weights = Weights(*[w.copy() for w in weights])
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    state = np.zeros((lanes, HIDDEN), np.float32)
    gradient = weights._replace(inputs=None, **{name: np.empty_like(w) for name, w in weights._asdict().items() if name != "inputs"})
    kept, changes = np.empty((6, WINDOW, lanes, HIDDEN), np.float32), np.empty((2, WINDOW, lanes, 3 * HIDDEN), np.float32)
    for turn, low in enumerate(range(0, steps, WINDOW)):
        seen, target = before[low:low + WINDOW], stream[low:low + WINDOW]
        old, own, states, new, keep, reset = kept[:, :len(seen)]
        for t, token in enumerate(seen):
            old[t] = state * (token != 1)[:, None]
            state, keep[t], reset[t], new[t], own[t] = weights.step(token, old[t])
            states[t] = state
        for g in gradient[1:]:
            g.fill(0)
        learned = real[low:low + WINDOW].ravel()
        back = np.zeros((len(learned), HIDDEN), np.float32)
        back[learned] = weights.log_likelihood(states.reshape(-1, HIDDEN)[learned], target.ravel()[learned], gradient)[1]
        back = back.reshape(len(seen), lanes, HIDDEN)
        # How the state's error goes on into the new state, its share of the old one, and the part that is reset.
        to_new, to_keep, to_reset = (1 - keep) * (1 - new * new), (old - new) * keep * (1 - keep), own * reset * (1 - reset)
        given, recurrent = changes[:, :len(seen)]
        later = np.zeros_like(state)
        for t in range(len(seen) - 1, -1, -1):
            error = back[t] + later
            into_new = error * to_new[t]
            np.multiply(error, to_keep[t], out=given[t, :, :HIDDEN])
            np.multiply(into_new, to_reset[t], out=given[t, :, HIDDEN:2 * HIDDEN])
            given[t, :, 2 * HIDDEN:] = into_new
            recurrent[t] = given[t]
            recurrent[t, :, 2 * HIDDEN:] *= reset[t]
            later = (error * keep[t] + recurrent[t] @ weights.recur.T) * (seen[t] != 1)[:, None]
        gradient.recur[:] = old.reshape(-1, HIDDEN).T @ recurrent.reshape(-1, 3 * HIDDEN)
        correct = rate * math.sqrt(1 - 0.99 ** (turn + 1)) / (1 - 0.9 ** (turn + 1))
        share = np.float32(1 / learned.sum())
        for w, g, m in zip(weights[1:], gradient[1:], moments[1:]):
            g *= share
            _descend(w, g, *m, correct)
        token, change = _sums_by_key(seen.ravel(), given.reshape(-1, 3 * HIDDEN))
        change *= share
        rows = [x[token] for x in (weights.inputs, *moments[0])]
        _descend(rows[0], change, *rows[1:], correct)
        for x, changed in zip((weights.inputs, *moments[0]), rows):
            x[token] = changed
    return weights


class LanguageModel(NamedTuple):
    """``known``: sorted hashes of the words that executors hold, with ``counts`` and ``tokens``."""

    known: np.ndarray
    counts: np.ndarray
    tokens: np.ndarray
    total: int
    distinct: int
    weights: Weights

    def log_unigram(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.1) / (self.total + 0.1 * (self.distinct + 1)))

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word stands in ``known``, and whether it does."""
        at = np.minimum(np.searchsorted(self.known, hashes), max(len(self.known) - 1, 0))
        return at, self.known[at] == hashes if len(self.known) else np.zeros(len(hashes), bool)

    def recurrent(self, stream: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Log10 probability of each text's tokens; texts of like length run side by side."""
        length, result = np.diff(bounds), np.empty(len(bounds) - 1)
        order = np.argsort(-length, kind="stable")
        for low in range(0, len(order), TEXTS_AT_ONCE):
            rows = order[low:low + TEXTS_AT_ONCE]
            result[rows] = self._side_by_side(stream, bounds[rows], length[rows])
        return result

    def _side_by_side(self, stream: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Log10 probabilities of texts given by start and length, the longest first."""
        running, total = -length, np.zeros(len(length))
        state, token = np.zeros((len(length), HIDDEN), np.float32), np.ones(len(length), np.int64)
        for low in range(0, int(length.max(initial=0)), WINDOW):
            states, targets, rows = [], [], []
            for t in range(low, low + WINDOW):
                n = int(np.searchsorted(running, -t, "left"))
                if not n:
                    break
                state = self.weights.step(token[:n], state[:n])[0]
                token = stream[start[:n] + t]
                states.append(state)
                targets.append(token)
                rows.append(np.arange(n))
            logs, _ = self.weights.log_likelihood(np.concatenate(states), np.concatenate(targets))
            row = np.concatenate(rows)
            total[:row.max() + 1] += np.bincount(row, logs)
        return total / math.log(10)


def _streams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with an end after each, and the texts' bounds."""
    parts, sizes = [np.empty(0, np.int64)], [np.zeros(1, np.int64)]
    for found in words(texts):
        parts.append(np.insert(found.hashes.view(np.int64), found.bounds[1:], END))
        sizes.append(np.diff(found.bounds) + 1)
    return np.concatenate(parts), np.cumsum(np.concatenate(sizes))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        word, n = np.unique(np.concatenate(waiting), return_counts=True)
        waiting.clear()
        return pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], ["word", "n"])

    for batch in batches:
        waiting.append(_streams(batch.column("text"))[0])
        if sum(map(len, waiting)) >= COUNTS_AT_ONCE:
            yield counted()
    if waiting:
        yield counted()


def _summed(key: tuple, group: pa.Table) -> pa.Table:
    counts = group.column("n").to_pylist()
    sums = sum(np.frombuffer(w.as_py(), np.float32) * np.float64(n) for w, n in zip(group.column("weights"), counts))
    return pa.table({"piece": group.column("piece")[:1], "weights": [(sums / sum(counts)).astype(np.float32).tobytes()], "n": [sum(counts)]})


def train(texts: DataFrame, counts: DataFrame, held: int = 1 << 18, rounds: int = 2) -> LanguageModel:
    """Learn from every ``text``; ``counts`` are its words' (``word``, ``n``).

    Executors hold the ``held`` most frequent words, or all that the recurrent model predicts if these are more.  Each of the
    ``rounds`` trains on another part of all texts, every task from the same
    weights; the driver receives one average, whatever the number of tasks.
    """
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count(F.lit(1)).alias("distinct")).first()
    frequent = classes_for(sums["distinct"]) ** 2
    top = counts.filter(F.col("word") != int(END)).orderBy(F.desc("n"), "word").limit(max(held, frequent)).toPandas()
    ends = counts.filter(F.col("word") == int(END)).first()
    word = np.concatenate([[END], top.word.to_numpy(np.int64)])
    count = np.concatenate([[ends["n"] if ends else 0], top.n.to_numpy(np.int64)])
    token = np.where(np.arange(len(word)) < frequent, np.arange(len(word)) + 1, 0)
    shares = np.full(frequent + 1, 1e-7)
    shares[1:min(len(count), frequent) + 1] = count[:frequent] + 0.1
    shares[0] = max(sums["total"] - count[:frequent].sum(), 0) + 0.1 * max(sums["distinct"] + 1 - frequent, 1)
    order = np.argsort(word)
    model = LanguageModel(word[order], count[order], token[order], sums["total"], sums["distinct"], Weights.initial(shares / shares.sum()))
    # Each task passes on a whole set of weights, so it learns from as many tokens at least.
    tasks = max(1, math.ceil(sums["total"] / rounds / sum(w.size for w in model.weights)))
    for turn in range(rounds):
        def learn(batches: Iterator[pa.RecordBatch], model: LanguageModel = model) -> Iterator[pa.RecordBatch]:
            weights, n = model.weights, 0
            for batch in batches:
                stream, _ = _streams(batch.column("text"))
                at, found = model.look_up(stream)
                if len(stream):
                    weights, n = train_on(weights, np.where(found, model.tokens[at], 0)), n + len(stream)
            if n:
                flat = np.concatenate([w.ravel() for w in weights])
                for piece, low in enumerate(range(0, len(flat), PIECE)):
                    yield pa.RecordBatch.from_arrays([pa.array([piece]), pa.array([flat[low:low + PIECE].tobytes()]), pa.array([n])], ["piece", "weights", "n"])

        part = texts.filter(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(rounds)) == turn).select("text").coalesce(tasks)
        pieces = "piece long, weights binary, n long"
        learned = (part.mapInArrow(learn, pieces).groupBy("piece", F.pmod(F.xxhash64("weights"), F.lit(math.ceil(tasks / 16)))).applyInArrow(_summed, pieces)
                   .groupBy("piece").applyInArrow(_summed, pieces).collect())
        if learned:
            flat = np.concatenate([np.frombuffer(r["weights"], np.float32) for r in sorted(learned, key=lambda r: r["piece"])])
            cuts = np.cumsum([w.size for w in model.weights])[:-1]
            model = model._replace(weights=Weights(*[x.reshape(w.shape).astype(np.float32) for x, w in zip(np.split(flat, cuts), model.weights)]))
    return model


def score_documents(docs: DataFrame, learned_from: str = "learned", held: int = 1 << 18) -> DataFrame:
    """Score every ``text``, learning from the rows where the boolean column ``learned_from`` is true.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``: the
    tokens (words and one end), those seen in training, the size of the
    training corpus, and the log10 probability of the whole text under the
    smoothed unigram and the recurrent model.  NULL counts as empty.  Words
    beyond the ``held`` ones of the executors are counted by a join, so every count is exact.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col(learned_from).alias("learned"))
    training = docs.filter("learned").select("text")
    counts = stored(training.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    model = train(training, counts, held)
    logs_held = model.log_unigram(model.counts)
    frequent = (10.0 ** logs_held[model.tokens > 0]).sum()
    rest = math.log10(max(1 - frequent, 1e-12))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stream, bounds = _streams(batch.column("text"))
            at, found = model.look_up(stream)
            token = np.where(found, model.tokens[at], 0) if len(model.known) else np.zeros(len(stream), np.int64)
            row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            unigram = np.where(found, logs_held[at], 0.0)
            # The unigram of a word not held is added by the join below; its share of the rest is taken here.
            other = np.where(token == 0, unigram - rest, 0.0)
            n = len(bounds) - 1
            rare = np.flatnonzero(~found)
            cuts = np.searchsorted(row[rare], np.arange(n + 1))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(np.bincount(row, found & (model.counts[at] > 0), n).astype(np.int64)),
                pa.array(np.bincount(row, unigram, n)), pa.array(model.recurrent(token, bounds) + np.bincount(row, other, n)),
                pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(stream[rare]))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])

    scored = stored(docs.select("doc_id", "text").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "scores")
    seen = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    log = F.log10((F.coalesce("n", F.lit(0)) + 0.1) / (model.total + 0.1 * (model.distinct + 1)))
    late = seen.groupBy("row").agg(F.count("n").alias("more"), F.sum(log).alias("logs"))
    logs, more = F.coalesce("logs", F.lit(0.0)), F.coalesce("more", F.lit(0))
    return scored.drop("rare").join(late, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + more).alias("n_known"), F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("base_score") + logs).alias("base_score"),
        (F.col("score") + logs).alias("score"))
