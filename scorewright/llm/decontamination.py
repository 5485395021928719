"""Search for benchmark items in documents, verbatim or paraphrased.

Benchmark items and documents are compared as passages of `PASSAGE` words:

1. Word weights are inverse document frequencies over the whole corpus.
2. A randomised singular value decomposition of the weighted benchmark passages gives
   a latent space. Tasks multiply their passages with the basis, and the products are
   added up. The rank follows the number of passages (`RANK` of it), so that a larger
   benchmark is told apart as well as a small one.
3. Every document is cut into overlapping passages, and those whose latent vector has a
   cosine of `cosine` or more with a benchmark passage are candidates. A word adds the
   same to a cosine wherever it stands, so these amounts are worked out once per word
   and benchmark passage, and a document's passage only adds up those of its words.
4. A candidate is verified in the document's words around the passage. The item is
   found if the longest common subsequence covers `verbatim` of its words, or
   `paraphrase` of them when its answer, the last `ANSWER` words, is covered as well.

Benchmark items are searched in blocks of about `BLOCK_CHARS` of text, and their passages have a latent
space for every `SPACE_PASSAGES` of them, which bounds what is broadcast; every block is
held against all documents.

Defined results for odd input: null texts and texts without words match nothing.
Words are runs of letters, digits and non-ASCII characters in lower case, so
punctuation does not matter. Items of fewer than `LEAST_WORDS` words are found only
where all their words stand in the document as one unbroken sequence. Repeated rows on either side give repeated
results. An empty table on either side gives an empty result. Only the id and text
columns are read.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.totals import total
from scorewright.llm.words import distinct_per_group, hash_spans, shingles, text_chunks, word_spans

PASSAGE = 16
STRIDE = 8
BLOCK_CHARS = 300_000
LEAST_WORDS = 8
ANSWER = 5
SPACE_PASSAGES = 512
RANK = 0.75
_PASSAGES_AT_ONCE = 128

_PLAIN = np.full(256, 32, dtype=np.uint8)
_PLAIN[48:58] = np.arange(48, 58)
_PLAIN[65:91] = np.arange(97, 123)
_PLAIN[97:123] = np.arange(97, 123)
_PLAIN[128:] = np.arange(128, 256)


def _words(column):
    """Per chunk: first row, word hashes and the index of every text's first word."""
    if not pa.types.is_null(column.type):
        column = pc.utf8_lower(column)
    for first, data, offsets in text_chunks(column):
        data = _PLAIN[data]
        starts, ends, firsts = word_spans(data, offsets)
        yield first, hash_spans(data, starts, ends), firsts


def _cut(firsts):
    """Begin, end and text of the overlapping passages of all texts."""
    n = np.diff(firsts)
    per_text = np.where(n == 0, 0, 1 + np.maximum(-(-(n - PASSAGE) // STRIDE), 0))
    text_of = np.repeat(np.arange(len(n)), per_text)
    begin = firsts[text_of] + (np.arange(len(text_of)) - (np.cumsum(per_text) - per_text)[text_of]) * STRIDE
    return begin, np.minimum(begin + PASSAGE, firsts[text_of + 1]), text_of


def _known(words, vocabulary):
    """Position in the sorted vocabulary, or its length for other words."""
    at = np.searchsorted(vocabulary, words)
    return np.where(vocabulary[np.minimum(at, len(vocabulary) - 1)] == words, at, len(vocabulary))


def _document_counts(vocabulary):
    """Per partition: the number of texts, and of texts with each word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary.value) + 2, np.int64)
        for batch in batches:
            for _, words, firsts in _words(batch.column(0)):
                text_of = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
                terms = _known(words, vocabulary.value)
                known = terms < len(vocabulary.value)
                begins = np.searchsorted(text_of[known], np.arange(len(firsts)))
                counts[:-1] += np.bincount(distinct_per_group(terms[known], begins)[0], minlength=len(counts) - 1)
                counts[-1] += len(firsts) - 1
        yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()], pa.binary())], ["counts"])

    return count


def _ranges(begins, lengths):
    """Indices of all ranges one after the other."""
    return np.arange(lengths.sum()) + np.repeat(begins - (np.cumsum(lengths) - lengths), lengths)


def _lengths(words, square, begin, end):
    """Lengths of the passages' weighted word vectors; a repeated word counts with its square."""
    total = np.zeros(len(begin))
    for apart in range(min(PASSAGE, len(words))):
        same = square[apart:] * (words[apart:] == words[: len(words) - apart])
        sums = np.concatenate(([0], np.cumsum(same)))
        total += (2 if apart else 1) * (sums[np.maximum(end - apart, begin).clip(max=len(same))] - sums[begin.clip(max=len(same))])
    return np.sqrt(np.maximum(total, 1e-18))


def common_subsequence(a, b) -> int:
    """Length of the longest common subsequence, with one bit per word of `a`."""
    places: dict[int, int] = {}
    for k, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        met = row & places.get(word, 0)
        row = (row + met | row - met) & full
    return len(a) - row.bit_count()


def _weighted(passages, weight):
    """Matrix of passages (lists of word numbers) and words, with rows of length 1."""
    row = np.repeat(np.arange(len(passages)), [len(p) for p in passages])
    terms = np.concatenate(passages)
    matrix = np.zeros((len(passages), len(weight)), np.float32)
    np.add.at(matrix, (row, terms), weight[terms])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _passage_products(weight, basis):
    """Per partition: A'(A B) for its weighted passages A and the basis B."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(basis)
        for batch in batches:
            for first in range(0, len(batch), _PASSAGES_AT_ONCE):
                matrix = _weighted(batch.column(0).slice(first, _PASSAGES_AT_ONCE).to_pylist(), weight)
                product += matrix.T @ (matrix @ basis)
        yield pa.RecordBatch.from_arrays([pa.array([product.tobytes()], pa.binary())], ["product"])

    return multiply


def latent_space(passages: DataFrame, weight, rank: int, rounds: int = 3, seed: int = 5) -> np.ndarray:
    """Orthonormal basis (words, rank) of the leading right singular vectors of the weighted passages.

    `passages` has one column, the list of a passage's word numbers.
    """
    basis = np.random.default_rng(seed).normal(size=(len(weight), min(rank, len(weight)))).astype(np.float32)
    for _ in range(rounds):
        basis, _ = np.linalg.qr(basis)
        products = passages.mapInArrow(_passage_products(weight, basis), "product binary")
        basis = total(products, "product", np.float32).reshape(basis.shape)
    left, size, _ = np.linalg.svd(basis, full_matrices=False)
    return left[:, size > size[0] * 1e-6]


class _Space:
    """What each word adds to the latent cosine with each of some benchmark passages."""

    def __init__(self, session, first, passages, weight):
        self.first = first
        terms, local = np.unique(np.concatenate(passages), return_inverse=True)
        local = np.split(local, np.cumsum([len(p) for p in passages])[:-1])
        own = weight[terms].astype(np.float32)
        table = pa.table({"terms": pa.array(local, pa.list_(pa.int64()))})
        space = latent_space(session.createDataFrame(table), own, int(np.ceil(RANK * len(passages))))
        vectors = _weighted(local, own) @ space
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
        # Row 0 stands for all words that these passages lack.
        self.row = np.zeros(len(weight), np.int32)
        self.row[terms] = np.arange(1, len(terms) + 1)
        self.added = np.concatenate((np.zeros((1, len(passages)), np.float32), own[:, None] * (space @ vectors.T)))
        self.most = self.added.max(axis=1).clip(min=0).astype(np.float64)

    def similar(self, terms, begin, end, least):
        """(document passage, benchmark passage) of all pairs whose latent product reaches `least`."""
        rows = self.row[terms]
        most = np.concatenate(([0], np.cumsum(self.most[rows])))
        able = np.flatnonzero(most[end] - most[begin] >= least * (1 - 1e-6))
        known = np.flatnonzero(rows)
        first, last = np.searchsorted(known, begin[able]), np.searchsorted(known, end[able])
        rows = rows[known]
        for at in range(0, len(able), _PASSAGES_AT_ONCE):
            part = slice(at, at + _PASSAGES_AT_ONCE)
            size = last[part] - first[part]
            sums = np.add.reduceat(self.added[rows[_ranges(first[part], size)]], np.cumsum(size) - size, axis=0)
            found, passage = np.nonzero(sums >= least[able[part], None])
            yield able[part][found], self.first + passage


class _Items:
    """Benchmark items with the latent spaces of their passages."""

    def __init__(self, session, items, vocabulary, weight, cosine):
        self.vocabulary, self.square, self.cosine = vocabulary, weight**2, cosine
        self.words = [list(map(int, w)) for _, w in items]
        firsts = np.concatenate(([0], np.cumsum([len(w) for _, w in items])))
        begin, end, self.item = (part[np.diff(firsts)[_cut(firsts)[2]] >= LEAST_WORDS] for part in _cut(firsts))
        self.place = begin - firsts[self.item]
        terms = _known(np.concatenate([w for _, w in items]), vocabulary)
        passages = [terms[a:b] for a, b in zip(begin, end)]
        parts = range(0, len(passages), SPACE_PASSAGES)
        self.spaces = [_Space(session, at, passages[at : at + SPACE_PASSAGES], weight) for at in parts]

        self.short: dict[int, dict[int, list[int]]] = {}
        for number, (_, own) in enumerate(items):
            if len(own) < LEAST_WORDS:
                (sequence,), _ = shingles(own, np.array([0, len(own)]), len(own))
                self.short.setdefault(len(own), {}).setdefault(int(sequence), []).append(number)

    def short_items(self, words, firsts):
        """(text, item) for the short items that stand in a text as one sequence."""
        for size, items in self.short.items():
            sequences, begins = shingles(words, firsts, size)
            at = np.flatnonzero(np.isin(sequences, np.array(list(items), np.uint64)))
            for text, sequence in zip(np.searchsorted(begins, at, side="right") - 1, sequences[at].tolist()):
                yield from ((text, item) for item in items[sequence])

    def candidates(self, words, firsts):
        """(text, item, first word of the document's passage, place in the item) of similar passages."""
        terms = _known(words, self.vocabulary)
        begin, end, text_of = _cut(firsts)
        least = self.cosine * _lengths(words, self.square[terms], begin, end)
        for space in self.spaces:
            for own, passage in space.similar(terms, begin, end, least):
                yield from zip(text_of[own], self.item[passage], begin[own], self.place[passage])


def _search(items, verbatim, paraphrase, numbers):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = items.value
        for batch in batches:
            for first, words, firsts in _words(batch.column(1)):
                best = {found: (1.0, 1.0) for found in known.short_items(words, firsts)}
                for text, item, begin, place in known.candidates(words, firsts):
                    own = known.words[item]
                    start = max(firsts[text], begin - place - STRIDE)
                    near = words[start : min(firsts[text + 1], begin - place + len(own) + PASSAGE)].tolist()
                    overlap = common_subsequence(own, near) / len(own)
                    answer = common_subsequence(own[-ANSWER:], near) / ANSWER
                    if overlap >= verbatim or (overlap >= paraphrase and answer >= verbatim):
                        best[text, item] = max(best.get((text, item), (0, 0)), (overlap, answer))
                rows = sorted(best)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array([first + t for t, _ in rows], pa.int64())),
                        numbers.take(pa.array([i for _, i in rows], pa.int64())),
                        pa.array([best[r][0] for r in rows], pa.float64()),
                        pa.array([best[r][1] for r in rows], pa.float64()),
                    ],
                    ["id", "item", "overlap", "answer_overlap"],
                )

    return search


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, words, firsts in _words(batch.column(1)):
            lists = pa.ListArray.from_arrays(pa.array(firsts.astype(np.int32)), pa.array(words.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(lists)), lists], ["item", "words"])


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
    cosine: float = 0.4,
    verbatim: float = 0.75,
    paraphrase: float = 0.5,
) -> DataFrame:
    """(id, item, overlap, answer_overlap) for every document and benchmark item found in it."""
    context = docs.sparkSession.sparkContext
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    items = benchmark.select(benchmark[item_col].alias("item"), benchmark[text_col].alias("text"))
    item_kind, kind = (d.schema[c].dataType.simpleString() for d, c in ((items, "item"), (rows, "id")))
    schema = f"id {kind}, item {item_kind}, overlap double, answer_overlap double"
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    found = [docs.sparkSession.createDataFrame([], schema)]
    for block in range(blocks):
        texts = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        table = texts.mapInArrow(_item_words, f"item {item_kind}, words array<long>")
        table = table.where(F.size("words") > 0).toArrow()
        if not len(table):
            continue
        words = [np.asarray(w.values, dtype=np.int64).view(np.uint64) for w in table["words"]]
        vocabulary = np.unique(np.concatenate(words))
        counted = rows.select("text").mapInArrow(_document_counts(context.broadcast(vocabulary)), "counts binary")
        counts = total(counted, "counts", np.int64)
        if counts is None:
            break
        weight = np.log((counts[-1] + 1) / (counts[:-1] + 1)) + 0.01
        weight[-1] = np.median(weight[:-1])
        shared = context.broadcast(_Items(docs.sparkSession, list(zip(table["item"], words)), vocabulary, weight, cosine))
        numbers = table["item"].combine_chunks()
        found.append(rows.mapInArrow(_search(shared, verbatim, paraphrase, numbers), schema))
    return reduce(DataFrame.union, found).withColumnsRenamed({"id": id_col, "item": item_col})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` in which no benchmark item is found, with all their columns.

    Rows with equal ids are told apart by their texts.
    """
    keyed = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        F.struct(docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("version")).alias("name"),
    )
    texts = keyed.select("name", F.col("row")[text_col].alias("text"))
    items = benchmark.select("item_id", "text")
    found = find_benchmark_items(texts, items, "name").select("name.*").distinct()
    same = (F.col("name.version") == found["version"]) & F.col("name.id").eqNullSafe(found["id"])
    return keyed.join(found, same, "left_anti").select("row.*")
