"""Score documents with a gated recurrent language model trained on the corpus.

The probability of a word is factored: a recurrent state, carried through the
whole document, predicts the word's class by one softmax and, for frequent
words, the word within its class by another.  Rare words are classed by their
ending, and within a class follow their counts in all training documents.

The recurrent weights are fitted by truncated backpropagation.  A small sample
gives them a start; then tasks read every training document, each in one of a
few rounds, and their weights are averaged after each round.  Word counts cover
every training document too.
"""

from __future__ import annotations

import copy
import hashlib
import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.llm.common import chunks, identified, store, text_bytes, with_own_columns
from sirenlake.session import read_table

STATE = 32
# Words that the network itself tells apart, and the size of their classes.
FREQUENT_WORDS = 2048
CLASS_WORDS = 64
ENDING_CLASSES = 32
# Counts sent to every task; counts of other words are joined.
SHARED_COUNTS = 1 << 19
# Documents that give the recurrent weights their start, at most, and steps of fitting on them.
SAMPLE_DOCUMENTS = 1000
STEPS = 500
LANES, WINDOW = 64, 24
# Rounds that all training documents are dealt to, and the rates of learning in the first and after the last.
ROUNDS = 4
FIRST_RATE, LAST_RATE = 0.004, 0.0005
MAX_LANES = 512
CHUNK_BYTES = 16 << 20
# Text that a task lays in lanes at a time while fitting.
FIT_BYTES = 4 << 20
END = np.uint64(1)
_SEARCH_BITS = 19

_LETTER = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
# Masks for the first 0 to 8 bytes of a word of memory.
_FIRST_BYTES = np.array([256**n - 1 for n in range(9)], dtype=np.uint64)
_FREQUENT_CLASSES = FREQUENT_WORDS // CLASS_WORDS
_CLASSES = _FREQUENT_CLASSES + ENDING_CLASSES + 1


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _word_hashes(lowered: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A hash of each word, read eight bytes at a time for all words at once."""
    wide = np.ndarray(len(lowered) + 1, dtype="<u8", buffer=np.append(lowered, np.zeros(8, dtype=np.uint8)), strides=(1,))
    hashes, at, step = length.astype(np.uint64), np.arange(len(start)), 0
    while len(at):
        left = length[at] - step
        hashes[at] = _scramble(hashes[at] + (wide[start[at] + step] & _FIRST_BYTES[np.minimum(left, 8)]))
        step += 8
        at = at[left > 8]
        if step == 64:
            for i in at.tolist():
                rest = lowered[start[i] + step : start[i] + length[i]].tobytes()
                hashes[i] ^= np.uint64(int.from_bytes(hashlib.blake2b(rest, digest_size=8).digest(), "little"))
            break
    return hashes


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all rows, each row closed by END; the ending class of each; and where rows start.

    ASCII letters count in lower case, in hashes and in endings.
    """
    letter = _LETTER[data]
    starts, ends = letter.copy(), letter.copy()
    starts[1:] &= ~letter[:-1]
    ends[:-1] &= ~letter[1:]
    inner = offsets[1:-1]
    first, last = inner[inner < len(data)], inner[inner > 0] - 1
    starts[first], ends[last] = letter[first], letter[last]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    lowered = _LOWER[data]
    before = np.searchsorted(start, offsets)
    counts = np.diff(before)
    row_starts = before + np.arange(len(offsets))
    tokens = np.full(row_starts[-1], END, dtype=np.uint64)
    endings = np.zeros(len(tokens), dtype=np.int64)
    place = np.arange(len(start)) + np.repeat(np.arange(len(counts)), counts)
    tokens[place] = _word_hashes(lowered, start, end - start + 1) | np.uint64(2)  # no word is END
    second = np.where(end > start, lowered[end - 1], 0).astype(np.int64)
    endings[place] = (lowered[end].astype(np.int64) * 7 + second * 13) % ENDING_CLASSES
    return tokens, endings, row_starts


def count_words(docs: DataFrame) -> DataFrame:
    """``word, ending, n``: how often each token occurs in ``docs``, the end of a document included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in chunks(batches, "text", CHUNK_BYTES):
            tokens, endings, _ = _tokens(*text_bytes(table["text"]))
            words, first, n = np.unique(tokens, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(endings[first].astype(np.int32)), pa.array(n)], names=["word", "ending", "n"])

    counted = docs.select("text").mapInArrow(count, "word long, ending int, n long")
    return store(counted.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")


@dataclass
class Vocabulary:
    """Shared counts, sorted by word, and what is known of all the others together."""

    words: np.ndarray
    counts: np.ndarray
    # The network's number for a word: frequent words first, then ending classes, then END.
    numbers: np.ndarray
    total: int
    distinct: int
    ending_totals: np.ndarray
    ending_distinct: np.ndarray

    def __post_init__(self):
        # A last word above all others ends every search; its count is that of unshared words.
        self.words = np.append(self.words, np.uint64(2**64 - 1))
        self.counts, self.numbers = np.append(self.counts, -1), np.append(self.numbers, -1)
        # Where words with each value of their highest bits begin: few steps are left from there.
        self.begins = np.searchsorted(self.words, np.arange(1 << _SEARCH_BITS, dtype=np.uint64) << np.uint64(64 - _SEARCH_BITS))

    def look_up(self, tokens: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number, count) of each token; the count is -1 where it is not among the shared ones."""
        at = self.begins[tokens >> np.uint64(64 - _SEARCH_BITS)]
        behind = np.flatnonzero(self.words[at] < tokens)
        while len(behind):
            at[behind] += 1
            behind = behind[self.words[at[behind]] < tokens[behind]]
        found = self.words[at] == tokens
        count, number = np.where(found, self.counts[at], -1), np.where(found, self.numbers[at], -1)
        number = np.where(number < 0, FREQUENT_WORDS + endings, number)
        number[tokens == END] = FREQUENT_WORDS + ENDING_CLASSES
        return number, count


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Take the most frequent words, a bounded number, and sum up the rest by ending."""
    # How many words reach each count, by steps of a few percent, tells where to cut without a sort.
    step = F.floor(F.log2("n") * 16)
    least, room = None, SHARED_COUNTS
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        room -= row["count"]
        if room < 0:
            break
        least = row["step"]
    top = counts.where(step >= (least if least is not None else 1 << 20)).toArrow()
    words, n, endings = (top[c].to_numpy() for c in ("word", "n", "ending"))
    order = np.lexsort((words, -n))
    words, n, endings = words[order].view(np.uint64), n[order], endings[order]
    numbers = np.full(len(words), -1, dtype=np.int64)
    frequent = np.flatnonzero(words != END)[:FREQUENT_WORDS]
    numbers[frequent] = np.arange(len(frequent))
    totals, distinct = np.zeros((2, ENDING_CLASSES), dtype=np.int64)
    sums = counts.where(F.col("word") != int(END)).groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    for row in sums:
        totals[row["ending"]], distinct[row["ending"]] = row["n"], row["v"]
    whole = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    totals -= np.bincount(endings[frequent], n[frequent], minlength=ENDING_CLASSES).astype(np.int64)
    distinct -= np.bincount(endings[frequent], minlength=ENDING_CLASSES)
    order = np.argsort(words)
    return Vocabulary(words[order], n[order], numbers[order], whole[0], whole[1], totals, distinct)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _softmax(x: np.ndarray, chosen: np.ndarray, error: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Log probability of each row's chosen column; with ``error``, also the gradient of its negative.  Overwrites ``x``."""
    rows = np.arange(len(x))
    # Rows are shifted only where exponentials could leave the range of floats.
    if len(x) and max(x.max(), -x.min()) > 60:
        x -= x.max(axis=1, keepdims=True)
    picked = x[rows, chosen]
    np.exp(x, out=x)
    total = x @ np.ones(x.shape[1], dtype=x.dtype)
    if error:
        x /= total[:, None]
        x[rows, chosen] -= 1
    return picked - np.log(total), x if error else None


def word_class(numbers: np.ndarray) -> np.ndarray:
    """The class of each network number."""
    return np.where(numbers < FREQUENT_WORDS, numbers // CLASS_WORDS, numbers - FREQUENT_WORDS + _FREQUENT_CLASSES)


class GatedModel:
    """A gated recurrent unit with a class softmax and one softmax within each class of frequent words."""

    def __init__(self, frequencies: np.ndarray):
        """``frequencies`` of the network's numbers set the output biases, so fitting starts at unigram odds."""
        random = np.random.default_rng(11)
        size = FREQUENT_WORDS + ENDING_CLASSES + 1
        frequencies = frequencies + 0.5
        by_class = np.bincount(word_class(np.arange(size)), frequencies, minlength=_CLASSES)

        def small(*shape):
            return (random.standard_normal(shape) * 0.1).astype(np.float32)

        self.weights = {
            "input": small(size, 3 * STATE), "state": small(STATE, 3 * STATE), "gate": np.zeros(3 * STATE, dtype=np.float32),
            "class": small(STATE, _CLASSES) * 0, "class_bias": np.log(by_class).astype(np.float32),
            "word": small(_FREQUENT_CLASSES, STATE, CLASS_WORDS) * 0,
            "word_bias": np.log(frequencies[:FREQUENT_WORDS]).astype(np.float32).reshape(-1, CLASS_WORDS),
        }
        self.begin(FIRST_RATE)

    def begin(self, rate: float) -> None:
        """Forget the course of earlier fitting and learn at ``rate`` from now on."""
        self.moments, self.steps, self.rate = None, 0, rate

    def step(self, state: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state after reading one token per lane, and the gates that gave it."""
        w = self.weights
        x = w["input"][numbers] + w["gate"]
        h = state @ w["state"]
        gates = _sigmoid(x[:, : 2 * STATE] + h[:, : 2 * STATE])
        keep, reset = gates[:, :STATE], gates[:, STATE:]
        inner = h[:, 2 * STATE :]
        new = np.tanh(x[:, 2 * STATE :] + reset * inner)
        return new + keep * (state - new), keep, reset, inner, new

    def log_probabilities(self, states: np.ndarray, numbers: np.ndarray, gradients: dict | None = None):
        """Natural log probability of each number after its state; with ``gradients``, also the states' gradient."""
        w = self.weights
        classes = word_class(numbers)
        result, error = _softmax(states @ w["class"] + w["class_bias"], classes, gradients is not None)
        back = None
        if gradients is not None:
            gradients["class"] += states.T @ error
            gradients["class_bias"] += error.sum(axis=0)
            back = error @ w["class"].T
        order = np.argsort(classes.astype(np.int16), kind="stable")
        bounds = np.searchsorted(classes[order], np.arange(_FREQUENT_CLASSES + 1))
        for c in range(_FREQUENT_CLASSES):
            own = order[bounds[c] : bounds[c + 1]]
            if len(own):
                held = states[own]
                inside, error = _softmax(held @ w["word"][c] + w["word_bias"][c], numbers[own] % CLASS_WORDS, gradients is not None)
                result[own] += inside
                if gradients is not None:
                    gradients["word"][c] += held.T @ error
                    gradients["word_bias"][c] += error.sum(axis=0)
                    back[own] += error @ w["word"][c].T
        return result, back

    def fit(self, numbers: np.ndarray, lanes: int, rates: np.ndarray | None = None) -> None:
        """Truncated backpropagation over documents laid end to end in lanes; states run on between windows.

        There is one step for each of ``rates``, going round the documents; by
        default as many as read them once, at the rate ``self.rate``.
        """
        end = FREQUENT_WORDS + ENDING_CLASSES
        if not len(numbers):
            return
        length = -(-len(numbers) // lanes)
        # The last lane is filled up from the start.
        targets = np.resize(numbers, lanes * length)
        inputs, targets = (x.reshape(lanes, length) for x in (np.append(end, targets[:-1]), targets))
        if rates is None:
            rates = np.full(-(-length // WINDOW), self.rate)
        if self.moments is None:
            self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        state, at = np.zeros((lanes, STATE), dtype=np.float32), 0
        w = self.weights
        for rate in rates.tolist():
            self.steps += 1
            if at >= length:
                state, at = np.zeros_like(state), 0
            x, y = inputs[:, at : at + WINDOW].T, targets[:, at : at + WINDOW].T
            at += WINDOW
            trace = []
            for numbers in x:
                # A document starts from an empty state.
                before = np.where((numbers == end)[:, None], np.float32(0), state)
                state, *gates = self.step(before, numbers)
                trace.append((before, *gates, state))
            gradients = {k: np.zeros_like(v) for k, v in w.items()}
            _, outer = self.log_probabilities(np.concatenate([t[-1] for t in trace]), y.ravel(), gradients)
            outer = outer.reshape(len(x), lanes, STATE)
            before, keep, reset, inner, new = (np.stack([t[i] for t in trace]) for i in range(5))
            # How the gates' inputs move the state, for the whole window at once.
            by_new = (1 - keep) * (1 - new * new)
            by_keep = (before - new) * keep * (1 - keep)
            by_reset = by_new * inner * reset * (1 - reset)
            by_inner = by_new * reset
            runs_on = (x != end)[:, :, None]
            later = np.zeros_like(state)
            d_h = np.empty((*x.shape, 3 * STATE), dtype=np.float32)
            for t in range(len(x) - 1, -1, -1):
                error = outer[t]
                error += later
                np.multiply(error, by_keep[t], out=d_h[t, :, :STATE])
                np.multiply(error, by_reset[t], out=d_h[t, :, STATE : 2 * STATE])
                np.multiply(error, by_inner[t], out=d_h[t, :, 2 * STATE :])
                later = (error * keep[t] + d_h[t] @ w["state"].T) * runs_on[t]
            d_h = d_h.reshape(-1, 3 * STATE)
            gradients["state"] += before.reshape(-1, STATE).T @ d_h
            d_h[:, 2 * STATE :] = (outer * by_new).reshape(-1, STATE)
            gradients["gate"] += d_h.sum(axis=0)
            column = x.ravel()[:, None] * (3 * STATE) + np.arange(3 * STATE)
            gradients["input"] += np.bincount(column.ravel(), d_h.ravel(), w["input"].size).reshape(-1, 3 * STATE).astype(np.float32)
            for k, (first, second) in self.moments.items():
                g = np.clip(gradients[k] / y.size, -0.1, 0.1)
                first += 0.1 * (g - first)
                second += 0.01 * (g * g - second)
                w[k] -= (rate * (first / (1 - 0.9**self.steps)) / (np.sqrt(second / (1 - 0.99**self.steps)) + 1e-6)).astype(np.float32)

    def score(self, numbers: np.ndarray, starts: np.ndarray, lanes: int = 512) -> np.ndarray:
        """Natural log probability of every token; each document is read whole, its state carried to its end."""
        end = FREQUENT_WORDS + ENDING_CLASSES
        lengths = np.diff(starts)
        order = np.argsort(-lengths, kind="stable")
        # Documents go, longest first, to the lane with least to do.
        queue = [(0, lane, []) for lane in range(min(lanes, len(lengths)))]
        for doc in order.tolist():
            load, lane, held = heapq.heappop(queue)
            held.append(np.arange(starts[doc], starts[doc + 1]))
            heapq.heappush(queue, (load + int(lengths[doc]), lane, held))
        queue.sort(key=lambda entry: -entry[0])
        loads = np.array([entry[0] for entry in queue])
        places = [np.concatenate(entry[2]) for entry in queue]
        previous = np.append(end, numbers[:-1])
        previous[starts[:-1]] = end
        result = np.empty(len(numbers), dtype=np.float32)
        state = np.zeros((len(queue), STATE), dtype=np.float32)
        for low in range(0, int(loads.max(initial=0)), 64):
            states, seen = [], []
            width = int((loads > low).sum())
            window = np.full((width, 64), -1)
            for lane in range(width):
                part = places[lane][low : low + 64]
                window[lane, : len(part)] = part
            for t in range(64):
                active = int((loads > low + t).sum())
                if not active:
                    break
                at = window[:active, t]
                read = previous[at]
                state = np.where((read == end)[:, None], np.float32(0), state[:active])
                state = self.step(state, read)[0]
                states.append(state)
                seen.append(at)
            at = np.concatenate(seen)
            result[at] = self.log_probabilities(np.concatenate(states), numbers[at])[0]
        return result


def fit_model(training: DataFrame, vocabulary: Vocabulary) -> GatedModel:
    """Fit the recurrent weights on all documents.

    They start from the ``SAMPLE_DOCUMENTS`` documents with the smallest hash of their id.
    """
    rank = F.xxhash64(F.lit("sample"), F.col("doc"))
    limit = training.select(rank.alias("rank")).orderBy("rank").limit(SAMPLE_DOCUMENTS).agg(F.max("rank")).first()[0]
    frequencies = np.zeros(FREQUENT_WORDS + ENDING_CLASSES + 1)
    known = vocabulary.numbers >= 0
    frequencies[vocabulary.numbers[known]] = vocabulary.counts[known]
    frequencies[FREQUENT_WORDS:-1] = vocabulary.ending_totals
    frequencies[-1] = vocabulary.counts[vocabulary.words == END].sum()
    model = GatedModel(frequencies)
    shared = training.sparkSession.sparkContext.broadcast(vocabulary)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, endings, starts = _tokens(*text_bytes(batch.column("text")))
            numbers = shared.value.look_up(tokens, endings)[0].astype(np.int16)
            yield pa.RecordBatch.from_arrays([pa.array(
                [numbers[a:b].tobytes() for a, b in zip(starts, starts[1:], strict=False)], pa.binary())], names=["numbers"])

    if limit is not None:
        rows = training.where(rank <= limit).select("text").mapInArrow(number, "numbers binary").limit(SAMPLE_DOCUMENTS).collect()
        sample = np.concatenate([np.frombuffer(row["numbers"], dtype=np.int16) for row in rows] or [[]]).astype(np.int64)
        model.fit(sample, LANES, 0.01 * (1 - 0.9 * np.arange(1, STEPS + 1) / STEPS))
    for number_of_round in range(ROUNDS):
        model.begin(FIRST_RATE * (LAST_RATE / FIRST_RATE) ** (number_of_round / ROUNDS))
        own = F.pmod(F.xxhash64("doc", "text"), F.lit(ROUNDS)) == number_of_round
        fit_round(training.where(own), shared, model)
    return model


def fit_round(training: DataFrame, vocabulary: Broadcast, model: GatedModel) -> None:
    """Let every task fit the model on its own documents, and give it the average of their weights by tokens read."""
    start = training.sparkSession.sparkContext.broadcast(model)
    schema = "tokens long, weights binary"

    def row(tokens: int, weights: np.ndarray) -> pa.RecordBatch:
        data = pa.array([weights.astype(np.float32).tobytes()], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([tokens], pa.int64()), data], names=["tokens", "weights"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Tasks of one Python worker share the broadcast model.
        own, read = copy.deepcopy(start.value), 0
        for table in chunks(batches, "text", FIT_BYTES):
            tokens, endings, _ = _tokens(*text_bytes(table["text"]))
            numbers = vocabulary.value.look_up(tokens, endings)[0]
            # Few documents go in few lanes, so that they still make some steps.
            own.fit(numbers, int(np.clip(len(numbers) // (50 * WINDOW), 8, MAX_LANES)))
            read += len(numbers)
        if read:
            yield row(read, np.concatenate([w.ravel() for w in own.weights.values()]))

    def average(rows: Iterator[tuple[int, bytes]]) -> tuple[int, np.ndarray]:
        tokens, total = 0, np.zeros(sum(w.size for w in model.weights.values()))
        for n, weights in rows:
            tokens += n
            total += n * np.frombuffer(weights, dtype=np.float32).astype(np.float64)
        return tokens, total / max(tokens, 1)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, weights = average((r["tokens"], r["weights"]) for batch in batches for r in batch.to_pylist())
        if tokens:
            yield row(tokens, weights)

    # Averages of groups of tasks keep what the driver gathers small.
    groups = math.isqrt(max(training.rdd.getNumPartitions(), 1))
    merged = training.select("text").mapInArrow(fit, schema).repartition(groups).mapInArrow(merge, schema)
    tokens, weights = average((r["tokens"], r["weights"]) for r in merged.collect())
    if tokens:
        at = 0
        for k, w in model.weights.items():
            model.weights[k] = weights[at : at + w.size].astype(np.float32).reshape(w.shape)
            at += w.size
    model.begin(model.rate)


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``docs`` scored by a model of ``training``; both hold ``doc_id`` and ``text``.

    Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word counts alone) and
    ``score`` (by the model).  A null text is empty and has one token, its end.
    Other columns of ``docs`` stay, ``text`` does not.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return with_own_columns(docs, lambda texts: _scored(texts, training), added).drop("text")


def _scored(docs: DataFrame, training: DataFrame) -> DataFrame:
    training = identified(training).select("doc", "text")
    counts = count_words(training)
    vocabulary = build_vocabulary(counts)
    model = fit_model(training, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))
    own = [c for c in docs.columns if c != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = shared.value
        for table in chunks(batches, "text", CHUNK_BYTES):
            tokens, endings, starts = _tokens(*text_bytes(table["text"]))
            number, count = vocabulary.look_up(tokens, endings)
            logs = model.score(number, starts) / np.log(10)
            rare = (number >= FREQUENT_WORDS) & (tokens != END)
            ending = np.where(rare, number - FREQUENT_WORDS, 0)
            size = np.log10(vocabulary.ending_totals + vocabulary.ending_distinct + 1)
            shared_count = np.log10(np.maximum(count, 0) + 1)
            base = np.where(count >= 0, shared_count, 0)
            logs = logs + np.where(rare, base - size[ending], 0)
            row = np.repeat(np.arange(table.num_rows), np.diff(starts))
            sums = [np.add.reduceat(x.astype(np.float64), starts[:-1]) for x in (count > 0, base, logs)]
            other = count < 0
            pairs, n = np.unique(np.stack([row[other], tokens[other].view(np.int64)]), axis=1, return_counts=True) if other.any() else (np.zeros((2, 0), dtype=np.int64), np.zeros(0, dtype=np.int64))
            rows, blank = table.num_rows, pa.nulls(len(n), pa.float64())
            doc, text_hash = (table[c].combine_chunks() for c in ("doc", "text_hash"))
            yield pa.RecordBatch.from_arrays(
                [doc, text_hash, pa.array(np.diff(starts)), *(pa.array(s) for s in sums), pa.nulls(rows, pa.int64())], names=names)
            yield pa.RecordBatch.from_arrays(
                [doc.take(pa.array(pairs[0])), text_hash.take(pa.array(pairs[0])), pa.array(n), blank, blank, blank, pa.array(pairs[1])], names=names)

    names = ["doc", "text_hash", "n", "known", "base", "logs", "word"]
    keyed = identified(docs)
    scored = store(keyed.select("doc", "text_hash", "text").dropDuplicates(["doc", "text_hash"]).mapInArrow(
        score, "doc long, text_hash long, n long, known double, base double, logs double, word long"), "scored")
    key = ["doc", "text_hash"]
    # Words without a shared count: their counts come by a join, and add up per document.
    count = F.log10(F.col("c") + 1) * F.col("n")
    rest = (
        scored.where("word IS NOT NULL").join(counts.select("word", F.col("n").alias("c")), "word")
        .groupBy(key).agg(F.sum("n").alias("more_known"), F.sum(count).alias("more"))
    )
    total = vocabulary.total + vocabulary.distinct + 1
    more = F.coalesce("more", F.lit(0.0))
    joined = keyed.select(*own, *key).join(scored.where("word IS NULL").drop("word"), key).join(rest, key, "left")
    return joined.select(
        *own, F.lit(None).cast("string").alias("text"), F.col("n").alias("n_tokens"), (F.col("known").cast("long") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n") * float(np.log10(total))).alias("base_score"), (F.col("logs") + more).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log probability; every seventh document is held out of training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    docs = read_table(spark, tables_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return score_documents(docs, docs.where("NOT held_out"))
