"""Draw documents so that their word statistics resemble a target collection.

Word n-grams are hashed into `BUCKETS` buckets. A bucket's gain says how much more
frequent it is in the target than in the corpus, on a log scale in thousandths. A
document weighs the mean gain of its n-grams, and noise that is fixed by its id turns
the weights into a draw without replacement: the highest sums win.

Sums of gains are computed on bit planes. The bucket counts of a document become one
row of `BUCKETS` bits for each binary digit of a count; the gains become such rows
too, for positive and negative ones apart. The bits that two planes share, counted and
multiplied by the power of two of both digits, add up to the exact sum.

Totals and gains have a fixed size. The noise spreads the documents over the scores,
and ranks come from a range-partitioned sort of the drawn documents only.

Defined results for odd input: a text that is null or has no words has no features and
weight 0, and is drawn only if `least_words` is 0. A null id counts as an empty one.
Repeated rows are documents of their own and take ranks of their own. With an empty
corpus the result is empty; with an empty target every gain follows from the corpus
alone. Only the id and text columns are read, so others may have any name.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.totals import total
from scorewright.llm.words import lower_ascii, text_chunks, word_spans
from scorewright.operators.ordering import number_rows

BUCKETS = 10_000
BLOCK_TEXTS = 128
LONG_WORD = 40

# Words are runs of ASCII letters, digits and all characters beyond ASCII.
_SEPARATORS = np.ones(256, dtype=bool)
_SEPARATORS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_CRC_STEPS = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
_CRC_STEPS ^= _CRC_STEPS[0]


def crc32_spans(data, starts, ends):
    """CRC-32 of the byte ranges [start, end), all ranges one byte further at each step."""
    length = ends - starts
    order = np.argsort(-length, kind="stable")
    starts, length = starts[order], length[order]
    state = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    long = int(np.searchsorted(-length, -LONG_WORD))
    for n in range(long):
        state[n] = zlib.crc32(data[starts[n] : starts[n] + length[n]]) ^ 0xFFFFFFFF
    for step in range(LONG_WORD):
        last = int(np.searchsorted(-length, -step))
        if last <= long:
            break
        part = slice(long, last)
        state[part] = _CRC_STEPS[(state[part] ^ data[starts[part] + step]) & 0xFF] ^ (state[part] >> 8)
    result = np.empty(len(state), np.uint32)
    result[order] = ~state
    return result


def text_buckets(column: pa.Array, size: int):
    """Per chunk of texts: number of words, buckets of all n-grams of 1 to `size` words, and the text of each."""
    for _, data, offsets in text_chunks(column):
        data = lower_ascii(data)
        starts, ends, firsts = word_spans(data, offsets, _SEPARATORS)
        counts = np.diff(firsts)
        text_of = np.repeat(np.arange(len(counts)), counts)
        buckets, texts = [crc32_spans(data, starts, ends) % BUCKETS], [text_of]
        if size > 1:
            words = np.concatenate((data, [32])).astype(np.uint8)
            lengths = ends - starts + 1
            joined = words[np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())]
            ends = np.cumsum(lengths)
            joined[ends - 1] = 32
            starts, ends = ends - lengths, ends - 1
        for n in range(2, size + 1):
            whole = text_of[n - 1 :] == text_of[: max(0, len(text_of) - n + 1)]
            buckets.append(crc32_spans(joined, starts[: len(whole)][whole], ends[n - 1 :][whole]) % BUCKETS)
            texts.append(text_of[n - 1 :][whole])
        yield counts, np.concatenate(buckets).astype(np.int64), np.concatenate(texts)


def bucket_totals(rows: DataFrame, text_col: str, size: int) -> np.ndarray:
    """Number of n-grams in each bucket over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, buckets, _ in text_buckets(batch.column(0), size):
                sums += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], ["sums"])

    found = total(rows.select(rows[text_col].alias("text")).mapInArrow(count, "sums binary"), "sums", np.int64)
    return np.zeros(BUCKETS, np.int64) if found is None else found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed frequencies, target over corpus, rounded down."""
    corpus, target = corpus.astype(float), target.astype(float)
    ratio = (target + 1) * (corpus.sum() + BUCKETS) / ((corpus + 1) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _bits(rows: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    packed = np.packbits(rows, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


class GainPlanes:
    """Gains as bit planes, one for each sign and binary digit."""

    def __init__(self, gains: np.ndarray):
        digits = range(int(np.abs(gains).max(initial=0)).bit_length())
        planes = [(sign << k, sign * gains >> k & (sign * gains > 0)) for sign in (1, -1) for k in digits]
        self.planes = [(factor, _bits(bits[None].astype(bool))[0]) for factor, bits in planes if bits.any()]

    def sums(self, counts: np.ndarray) -> np.ndarray:
        """Sum of count times gain over the buckets, for each row of `counts`."""
        sums = np.zeros(len(counts), np.int64)
        for digit in range(int(counts.max(initial=0)).bit_length()):
            bits = _bits(counts >> digit & 1)
            for factor, plane in self.planes:
                sums += (factor << digit) * np.bitwise_count(bits & plane).sum(axis=1, dtype=np.int64)
        return sums


def _weigh(gains: np.ndarray, size: int):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = GainPlanes(gains)
        for batch in batches:
            first = 0
            for n_words, buckets, texts in text_buckets(batch.column(1), size):
                order = np.argsort(texts, kind="stable")
                buckets, texts = buckets[order], texts[order]
                features = np.bincount(texts, minlength=len(n_words))
                sums = []
                for low in range(0, len(n_words), BLOCK_TEXTS):
                    high = min(low + BLOCK_TEXTS, len(n_words))
                    part = slice(*np.searchsorted(texts, (low, high)))
                    cells = (texts[part] - low) * BUCKETS + buckets[part]
                    counts = np.bincount(cells, minlength=(high - low) * BUCKETS).reshape(-1, BUCKETS)
                    sums.append(planes.sums(counts.astype(np.int32)))
                weight = np.concatenate(sums) // np.maximum(features, 1)
                ids = batch.column(0).slice(first, len(n_words))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, (n_words, features, weight))], ["id", "n_words", "n_features", "weight"])
                first += len(n_words)

    return weigh


def noise(id_column, seed: int):
    """Thousandths of a Gumbel variate that the id and the seed fix."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(id_column.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    size: int = 1,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, n_features, weight, score, rank) for every row of `docs`.

    Of the N documents of at least `least_words` words, the floor(percent * N / 100)
    highest scores are drawn and ranked from 1, ties by the smaller id; rank is null
    for the others. `target` has a column `text_col` as well.
    """
    gains = bucket_gains(bucket_totals(docs, text_col, size), bucket_totals(target, text_col, size))
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    weighed = rows.mapInArrow(_weigh(gains, size), f"id {kind}, n_words long, n_features long, weight long")
    scored = weighed.withColumn("score", F.col("weight") + noise(F.col("id"), seed)).checkpoint()

    able = F.col("n_words") >= least_words
    by_score = scored.where(able).groupBy("score").count().toPandas().sort_values("score", ascending=False)
    drawn = percent * int(by_score["count"].sum()) // 100
    enough = by_score["score"][by_score["count"].cumsum() >= drawn] if drawn else []
    if not len(enough):
        return _result(scored.withColumn("rank", F.lit(None).cast("long")), id_col)
    near = able & (F.col("score") >= int(enough.iloc[0]))
    ranked = number_rows(scored.where(near), [], [F.col("score").desc(), F.col("id").asc_nulls_last()], "rank")
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).cast("long")
    rest = scored.where(~near).withColumn("rank", F.lit(None).cast("long"))
    return _result(ranked.withColumn("rank", rank).union(rest), id_col)


def _result(rows: DataFrame, id_col: str) -> DataFrame:
    return rows.select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
