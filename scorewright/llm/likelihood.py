"""Document scores from a masked language model over words.

Every word is predicted from the two words on either side of it, and a document's
score is the sum of those conditional log-probabilities (its masked
pseudo-likelihood). The network predicts a word's class: one of the most frequent
words of the corpus, or a hashed group of all others. A word of a group also counts
with its probability within the group, its share of the group's occurrences in the
whole corpus. The counts of all words stay a distributed table. Tasks get those of words
that make up a fair part of the corpus, a table of bounded size; for the other words the
counts are joined to the words of the documents.

The network is fitted on the whole corpus in `rounds` passes. In each pass every
partition starts from the same weights, masks one word in `rounds`, other ones in
each pass, learns to predict them, and returns its weights; their mean, weighted
by words, is the next start. So the passes together predict every word once. Weights have a fixed size, and tasks combine them before the
driver sees them.

Defined results for odd input: a text that is null or has no words has 0 words and
score 0. Beyond the ends of a text the network sees an edge class, so a single
word is scored as well. Repeated rows get equal scores, and ties in word frequency
go by hash. An empty table gives an empty result. Only the id and text columns are
read.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.totals import total
from scorewright.llm.words import hash_spans, lower_ascii, text_chunks, word_spans

FREQUENT = 192
CLASSES = 256
EDGE = CLASSES
HIDDEN = 32
# Tasks know the counts of words with at least this part of all occurrences.
KNOWN_PART = 2.0**-20
_SLOT_BITS = 21
_AROUND = (-2, -1, 1, 2)
_BATCH = 512
# The last row of the second matrix is the bias.
_SHAPES = ((len(_AROUND), CLASSES + 1, HIDDEN), (HIDDEN + 1, CLASSES))
_ENDS = np.cumsum([int(np.prod(s)) for s in _SHAPES])


def _words(column):
    for first, data, offsets in text_chunks(column):
        data = lower_ascii(data)
        starts, ends, firsts = word_spans(data, offsets)
        yield first, hash_spans(data, starts, ends), firsts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, words, _ in _words(batch.column(0)):
            words, n = np.unique(words, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) for every word of a text column, as a hash and its number of occurrences."""
    return texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame) -> np.ndarray:
    """Hashes of the most frequent words, most frequent first."""
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    return np.array([r["word"] for r in top], dtype=np.int64).view(np.uint64)


def usual_words(counts: DataFrame, occurrences: float) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the words that make up at least KNOWN_PART of all occurrences.

    There are at most 1 / KNOWN_PART such words, whatever the size of the corpus.
    """
    usual = counts.where(F.col("n") >= float(occurrences * KNOWN_PART)).toArrow()
    return usual["word"].to_numpy().view(np.uint64), usual["n"].to_numpy()


def _class_totals(frequent):
    """Per partition of word counts: the occurrences of every class."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(CLASSES)
        for batch in batches:
            words, n = (batch.column(c).to_numpy() for c in ("word", "n"))
            totals += np.bincount(_classes(words.view(np.uint64), frequent), n, minlength=CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array([totals.tobytes()], pa.binary())], ["totals"])

    return add


def _classes(words, frequent):
    """Class of every word: its rank if frequent, else a group by hash."""
    other = FREQUENT + (words % np.uint64(CLASSES - FREQUENT)).astype(np.int64)
    if not len(frequent):
        return other
    order = np.argsort(frequent)
    at = np.minimum(np.searchsorted(frequent[order], words), len(frequent) - 1)
    return np.where(frequent[order][at] == words, order[at], other)


def _contexts(classes, firsts):
    """Classes around every word (words, 4), with edges between the texts."""
    text_of = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    at = np.arange(len(classes)) + 2 * (text_of + 1)
    padded = np.full(len(classes) + 2 * len(firsts), EDGE)
    padded[at] = classes
    return np.stack([padded[at + k] for k in _AROUND], axis=1)


def _distinct_words(words, begins):
    """Text, hash and number of occurrences of every distinct word of each text."""
    text_of = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    order = np.lexsort((words, text_of))
    words = words[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (text_of[1:] != text_of[:-1])
    at = np.flatnonzero(new)
    return text_of[at], words[at], np.diff(np.append(at, len(words)))


class KnownCounts:
    """Logarithms of the counts of some words, found by the first bits of their hashes.

    Of words with the same first bits only the most frequent one is found.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        order = np.argsort(counts, kind="stable")
        slots = self._slots(words[order])
        # An empty slot holds a word of another slot, so nothing equals it.
        self.words = ~(np.arange(1 << _SLOT_BITS, dtype=np.uint64) << np.uint64(64 - _SLOT_BITS))
        self.logs = np.zeros(1 << _SLOT_BITS)
        self.words[slots] = words[order]
        self.logs[slots] = np.log(counts[order])

    @staticmethod
    def _slots(words):
        return (words >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)

    def find(self, words):
        """Whether each word is known, and the logarithm of its count or 0."""
        slots = self._slots(words)
        known = self.words[slots] == words
        return known, np.where(known, self.logs[slots], 0.0)


class WindowNetwork:
    """Probabilities of a word's class from the classes around it."""

    def __init__(self, weights: np.ndarray | None = None, seed: int = 11):
        if weights is None:
            weights = np.random.default_rng(seed).normal(0, 0.1, _ENDS[-1])
        parts = np.split(np.asarray(weights, np.float32), _ENDS[:-1])
        self.around, self.out = (p.reshape(s).copy() for p, s in zip(parts, _SHAPES))
        self.seen = [np.full(p.shape, 1e-3, np.float32) for p in (self.around, self.out)]
        # Every batch writes into the same memory. The last hidden value is always 1, for the bias.
        self._hidden = np.ones((_BATCH, HIDDEN + 1), np.float32)
        self._scores = np.empty((_BATCH, CLASSES), np.float32)
        self._ones = np.ones(CLASSES, np.float32)

    def weights(self) -> np.ndarray:
        return np.concatenate([self.around.ravel(), self.out.ravel()])

    def _forward(self, contexts):
        """Hidden values and scores of at most _BATCH words."""
        hidden = self.around[0].take(contexts[:, 0], axis=0)
        for k in range(1, len(_AROUND)):
            hidden += self.around[k].take(contexts[:, k], axis=0)
        np.tanh(hidden, out=hidden)
        self._hidden[: len(hidden), :HIDDEN] = hidden
        return hidden, np.matmul(self._hidden[: len(hidden)], self.out, out=self._scores[: len(hidden)])

    def log_probabilities(self, contexts, classes) -> np.ndarray:
        result = np.empty(len(classes))
        for at in range(0, len(classes), _BATCH):
            part = slice(at, at + _BATCH)
            _, scores = self._forward(contexts[part])
            own = scores[np.arange(len(scores)), classes[part]]
            result[part] = own - np.log(np.exp(scores, out=scores) @ self._ones)
        return result

    def _slopes(self, contexts, classes):
        """Slopes of the mean loss of at most _BATCH words, shaped like the weights."""
        hidden, scores = self._forward(contexts)
        # Errors are left as multiples of each word's total; the smaller factors of the products are divided instead.
        error = np.exp(scores, out=scores)
        totals = error @ self._ones
        error[np.arange(len(classes)), classes] -= totals
        share = (1 / (len(classes) * totals))[:, None]
        out = np.ascontiguousarray((error.T @ (self._hidden[: len(error)] * share)).T)
        back = (error @ self.out[:HIDDEN].T) * (1 - hidden * hidden) * share
        back = back.T.astype(np.float64, order="C").ravel()
        around = np.empty_like(self.around)
        cells = np.arange(HIDDEN)[:, None] * (CLASSES + 1)
        for k in range(len(_AROUND)):
            at = (contexts[:, k] + cells).ravel()
            around[k] = np.bincount(at, back, around[k].size).reshape(HIDDEN, -1).T
        return around, out

    def learn(self, contexts, classes, rate=0.1):
        """One step of adaptive gradient descent on a batch of at most _BATCH words.

        Weights stay within +-2 and the bias within +-10, which keeps every
        exponential finite.
        """
        for value, seen, slope in zip((self.around, self.out), self.seen, self._slopes(contexts, classes)):
            seen += slope * slope
            slope *= rate
            slope /= np.sqrt(seen)
            value -= slope
        for value, most in ((self.around, 2), (self.out[:HIDDEN], 2), (self.out[HIDDEN], 10)):
            np.clip(value, -most, most, out=value)


def _learn_partition(frequent, start, turn, rounds):
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, n = WindowNetwork(start.value), 0
        for batch in batches:
            for _, words, firsts in _words(batch.column(0)):
                classes = _classes(words, frequent)
                contexts = _contexts(classes, firsts)
                masked = np.random.default_rng(turn).permutation(np.arange(turn, len(classes), rounds))
                for at in range(0, len(masked), _BATCH):
                    part = masked[at : at + _BATCH]
                    network.learn(contexts[part], classes[part])
                n += len(masked)
        if n:
            weighted = np.append(network.weights().astype(np.float64) * n, n)
            yield pa.RecordBatch.from_arrays([pa.array([weighted.tobytes()], pa.binary())], ["weights"])

    return learn


def fit_network(texts: DataFrame, frequent: np.ndarray, rounds: int = 2) -> WindowNetwork:
    """The network after `rounds` passes over a one-column table of texts."""
    network = WindowNetwork()
    for turn in range(rounds):
        start = texts.sparkSession.sparkContext.broadcast(network.weights())
        learned = total(texts.mapInArrow(_learn_partition(frequent, start, turn, rounds), "weights binary"), "weights", np.float64)
        if learned is None:
            break
        network = WindowNetwork(learned[:-1] / learned[-1])
    return network


def score_likelihood(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = 2) -> DataFrame:
    """(id, n_words, log_likelihood, log_likelihood_per_word) for every row of `docs`."""
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    texts = rows.select("text")
    counts = word_counts(texts).checkpoint()
    frequent = frequent_words(counts)
    totals = total(counts.mapInArrow(_class_totals(frequent), "totals binary"), "totals", np.float64)
    totals = np.zeros(CLASSES) if totals is None else totals
    weights = fit_network(texts, frequent, rounds).weights()
    usual = rows.sparkSession.sparkContext.broadcast(usual_words(counts, totals.sum()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for every text, and one for each of its words of a group whose count is not known here."""
        network, known_counts = WindowNetwork(weights), KnownCounts(*usual.value)
        in_group = np.log(np.maximum(totals, 1))
        in_group[: len(frequent)] = 0
        for batch in batches:
            numbers = batch.column(0).to_numpy()
            for first, words, firsts in _words(batch.column(2)):
                classes = _classes(words, frequent)
                each = network.log_probabilities(_contexts(classes, firsts), classes) - in_group[classes]
                grouped = np.flatnonzero(classes >= FREQUENT)
                known, logs = known_counts.find(words[grouped])
                each[grouped] += logs
                joined = grouped[~known]
                sums = np.concatenate(([0], np.cumsum(each)))
                n = np.diff(firsts)
                value = np.where(n > 0, sums[firsts[1:]] - sums[firsts[:-1]], 0.0)
                number = numbers[first : first + len(n)]
                # A text's own row has no occurrences; its number in place of a word spreads these rows over the join.
                none = pa.array(np.zeros(len(n), np.int32))
                docs = batch.column(1).slice(first, len(n))
                yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(number), none, docs, pa.array(n), pa.array(value)], names)
                text_of, own, times = _distinct_words(words[joined], np.searchsorted(joined, firsts))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(number[text_of]),
                        pa.array(own.view(np.int64)),
                        pa.array(times.astype(np.int32)),
                        pa.nulls(len(own), batch.schema.field(1).type),
                        pa.nulls(len(own), pa.int64()),
                        pa.nulls(len(own), pa.float64()),
                    ],
                    names,
                )

    names = ["text", "word", "times", "doc", "n_words", "value"]
    kind = rows.schema["id"].dataType.simpleString()
    numbered = rows.select(F.monotonically_increasing_id().alias("number"), F.struct("id").alias("doc"), "text")
    parts = numbered.mapInArrow(score, f"text long, word long, times int, doc struct<id:{kind}>, n_words long, value double")
    # Words that occur once add log 1 = 0.
    parts = parts.join(counts.where("n > 1"), "word", "left")
    added = F.coalesce("value", F.col("times") * F.log("n"), F.lit(0.0))
    scored = parts.groupBy("text").agg(
        F.sum(added).alias("log_likelihood"), F.max("n_words").alias("n_words"), F.first("doc", ignorenulls=True).alias("doc")
    )
    return scored.select(
        F.col("doc.id").alias(id_col),
        "n_words",
        "log_likelihood",
        (F.col("log_likelihood") / F.greatest("n_words", F.lit(1))).alias("log_likelihood_per_word"),
    )
