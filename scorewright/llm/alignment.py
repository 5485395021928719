"""Which tokens of one tokenizer stand for which tokens of another one.

Every text is encoded by a byte-level vocabulary A and a piece vocabulary B. Byte
offsets where tokens of both end cut the text into groups, and within a group every
token of A is linked with every token of B. The count of an id pair is the number of
documents that hold it linked; a link is the best of its A id when no other pair of
that id has a higher count.

Most groups hold one token of each side with the same bytes. Their partner is known
from the vocabularies alone, so these identity pairs are counted in a vector with one
place for each A id. Only pairs from irregular groups are shuffled: documents are
packed into chunks, a chunk sends every distinct pair once, and gets its count back.
What reaches the driver has the size of vocabulary A, whatever the corpus.

Defined results for odd input: a text that is null, empty, or that a tokenizer does
not give back byte for byte has no tokens; its numbers are 0 and its groups an empty
string. Repeated rows are documents of their own. An empty table gives an empty
result. Only the id and text columns are read, so others may have any name.
"""

import hashlib
import json
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.byte_pairs import SPLIT_PATTERN
from scorewright.llm.totals import total

PART_BYTES = 1 << 20
CHUNK_BYTES = 8 << 20

_NUMBERS = ("n_a", "n_b", "n_groups", "n_links")
_RESULT = ", ".join(f"{name} long" for name in (*_NUMBERS, "n_best", "count_sum")) + ", groups string"


def _byte_letters() -> dict[str, int]:
    """The printable letter that a byte-level vocabulary writes for each byte, and the byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class TokenizerPair:
    """Vocabularies A (a byte-level BPE definition in JSON) and B (a sentence-piece model), from their files' bytes."""

    def __init__(self, definition: bytes, model: bytes):
        self.definition, self.model = definition, model
        letters = _byte_letters()
        parsed = json.loads(definition)
        special = {token["id"] for token in parsed["added_tokens"] if token["special"]}
        tokens = {i: bytes(letters[c] for c in t) for t, i in parsed["model"]["vocab"].items() if i not in special}
        self.bytes_a = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        pieces = self.coder_b
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if pieces.IsByte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(pieces.IdToPiece, range(pieces.GetPieceSize())))
        ]
        by_use = sorted(range(len(self.bytes_b)), key=lambda i: not pieces.IsByte(i))  # a byte piece only where no other has its byte
        same = {self.bytes_b[i]: i for i in by_use}
        self.identity = np.array([same.get(b, -1) for b in self.bytes_a])

    def __getstate__(self):
        return {k: v for k, v in vars(self).items() if k not in ("coder_a", "coder_b")}

    @cached_property
    def coder_a(self) -> tiktoken.Encoding:
        """Ids rise in the order of merges, so they serve as ranks."""
        ranks = {b: i for i, b in enumerate(self.bytes_a) if b}
        return tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def coder_b(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both tokenizers for each text after one space; none where they don't give its bytes back."""
        texts = [text or "" for text in texts]
        found_b = self.coder_b.encode(texts, num_threads=1)
        found_a = []
        for n, text in enumerate(texts):
            spaced = " " + text
            a, raw = self.coder_a.encode_ordinary(spaced), spaced.encode()
            whole = text and raw == b"".join([self.bytes_a[i] for i in a]) == b"".join([self.bytes_b[i] for i in found_b[n]])
            found_a.append(a if whole else [])
            if not whole:
                found_b[n] = []
        return found_a, found_b


class _Groups:
    """Tokens of a list of texts, cut into groups where tokens of both sides end."""

    def __init__(self, pair: TokenizerPair, found_a: list[list[int]], found_b: list[list[int]]):
        self.pair, self.texts = pair, len(found_a)
        self.counts = [np.array([len(ids) for ids in found], np.int64) for found in (found_a, found_b)]
        self.ids = [np.array(list(chain.from_iterable(found)), np.int64) for found in (found_a, found_b)]
        lengths = [np.array([len(b) for b in table]) for table in (pair.bytes_a, pair.bytes_b)]
        ends = [np.cumsum(length[ids]) for length, ids in zip(lengths, self.ids)]
        last = [np.isin(own, other, assume_unique=True) for own, other in (ends, ends[::-1])]
        self.of = [np.cumsum(x) - x for x in last]
        self.sizes = [np.bincount(of) if len(of) else np.zeros(0, np.int64) for of in self.of]
        self.text_of = np.repeat(np.arange(self.texts), self.counts[0])[last[0]]

    def numbers(self) -> list[np.ndarray]:
        """Per text: tokens of A and of B, groups, links."""
        links = np.bincount(self.text_of, self.sizes[0] * self.sizes[1], self.texts).astype(np.int64)
        return [*self.counts, np.bincount(self.text_of, minlength=self.texts), links]

    def spelled(self, names: np.ndarray) -> list[str]:
        """Per text its groups as `a1,a2|b1;a3|b2,b3`; `names` has each number with each separator."""
        left, right = self.sizes
        begins = np.cumsum(left + right) - left - right
        merged = np.empty(len(self.ids[0]) + len(self.ids[1]), np.int64)
        for ids, of, size, shift in zip(self.ids, self.of, self.sizes, (0, left)):
            merged[(begins + shift - (np.cumsum(size) - size))[of] + np.arange(len(ids))] = ids
        merged[begins + left - 1] += len(names) // 3
        merged[begins + left + right - 1] += 2 * (len(names) // 3)
        parts, ends = names[merged], np.cumsum(self.counts[0] + self.counts[1])
        return ["".join(parts[a:b])[:-1] for a, b in zip([0, *ends[:-1]], ends)]

    def _distinct(self, side: int, irregular: np.ndarray):
        """Distinct (group, id) of one side in irregular groups, with their number."""
        width = len(self.pair.bytes_a) + len(self.pair.bytes_b)
        keep = irregular[self.of[side]]
        keys, times = np.unique(self.of[side][keep] * width + self.ids[side][keep], return_counts=True)
        return keys // width, keys % width, times

    def linked(self):
        """Distinct linked ids of each text and how often: (text, a, times) of identity pairs and
        (text, a * size of B + b, times) of all others."""
        pair, width = self.pair, len(self.pair.bytes_b)
        single = (self.sizes[0] == 1) & (self.sizes[1] == 1)
        heads = [np.cumsum(size) - size for size in self.sizes]
        a = self.ids[0][heads[0]]
        single &= pair.identity[a] == self.ids[1][heads[1]]
        (of_a, ids_a, times_a), (of_b, ids_b, times_b) = (self._distinct(side, ~single) for side in (0, 1))
        first, many = np.searchsorted(of_b, of_a), np.searchsorted(of_b, of_a, side="right")
        many -= first
        each = np.repeat(np.arange(len(of_a)), many)
        other = np.arange(len(each)) + np.repeat(first - (np.cumsum(many) - many), many)
        text, left, right, times = self.text_of[of_a[each]], ids_a[each], ids_b[other], times_a[each] * times_b[other]
        known = pair.identity[left] == right
        exact = _summed(
            np.concatenate((self.text_of[single], text[known])),
            np.concatenate((a[single], left[known])),
            np.concatenate((np.ones(single.sum(), np.int64), times[known])),
            len(pair.bytes_a),
        )
        return exact, _summed(text[~known], left[~known] * width + right[~known], times[~known], len(pair.bytes_a) * width)


def _summed(text, key, times, width):
    """Times summed for each distinct (text, key), in order."""
    keys, at = np.unique(text * width + key, return_inverse=True)
    return keys // width, keys % width, np.bincount(at, times, len(keys)).astype(np.int64)


def _packed(array, kind=np.int32) -> bytes:
    return zstandard.compress(np.ascontiguousarray(array, kind).tobytes(), 1)


def _unpacked(value) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(value.as_buffer()), np.int32)


def _parts(column: pa.Array):
    """Lists of texts of about PART_BYTES each."""
    texts, size = [], 0
    for text in column:
        texts.append(text.as_py())
        size += len(texts[-1] or "")
        if size >= PART_BYTES:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts


class _Chunk:
    """Documents gathered until their texts reach CHUNK_BYTES."""

    def __init__(self):
        self.rows, self.exact, self.others, self.texts, self.size = [], [], [], 0, 0

    def add(self, rows: pa.StructArray, size: int, exact, others):
        for kept, (text, *rest) in ((self.exact, exact), (self.others, others)):
            kept.append((text + self.texts, *rest))
        self.rows.append(rows)
        self.texts += len(rows)
        self.size += size

    def batch(self) -> pa.RecordBatch:
        rows = pa.concat_arrays(self.rows)
        exact, (text, key, times) = ([np.concatenate(x) for x in zip(*kept)] for kept in (self.exact, self.others))
        pairs, at, docs = np.unique(key, return_inverse=True, return_counts=True)
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        packed = [pa.array([_packed(x)], pa.binary()) for x in (*exact, text, at, times)]
        return pa.RecordBatch.from_arrays([one(rows), one(pa.array(pairs)), one(pa.array(docs)), *packed, pa.nulls(1, pa.binary())], _CHUNK)


_PACKS = ("text", "exact", "exact_times", "other_text", "other", "other_times")
_CHUNK = ["docs", "pairs", "pair_docs", *_PACKS, "vector"]


def _link(pair: TokenizerPair, digest: bool):
    """Documents as chunks, and for each task the document counts of identity pairs as a vector."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = max(len(pair.bytes_a), len(pair.bytes_b))
        names = np.array([f"{i}{mark}" for mark in ",|;" for i in range(width)], object)
        vector = np.zeros(len(pair.bytes_a), np.int64)
        chunk = _Chunk()
        empty = None
        for batch in batches:
            first = 0
            for texts in _parts(batch.column(1)):
                groups = _Groups(pair, *pair.encode(texts))
                spelled = groups.spelled(names)
                if digest:
                    spelled = [text and hashlib.sha256(text.encode()).hexdigest() for text in spelled]
                ids = batch.column(0).slice(first, len(texts))
                rows = pa.StructArray.from_arrays([ids, *map(pa.array, groups.numbers()), pa.array(spelled, pa.string())], ["id", *_NUMBERS, "groups"])
                exact, others = groups.linked()
                vector += np.bincount(exact[1], minlength=len(vector))
                chunk.add(rows, sum(len(t or "") for t in texts), exact, others)
                first += len(texts)
                if chunk.size >= CHUNK_BYTES:
                    yield chunk.batch()
                    chunk = _Chunk()
                empty = rows.slice(0, 0)
        if chunk.rows:
            yield chunk.batch()
        if empty is not None:
            last = _Chunk()
            nothing = [np.zeros(0, np.int64)] * 3
            last.add(empty, 0, nothing, nothing)
            batch = last.batch()
            yield batch.set_column(len(_CHUNK) - 1, "vector", pa.array([vector.tobytes()], pa.binary()))

    return link


def _count(exact: np.ndarray, best: np.ndarray, width: int):
    """Adds to every document of a chunk how many of its links are best and the sum of their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = {name: batch.column(name)[row] for name in batch.schema.names}
                docs = value["docs"].values
                text, a, times, other_text, other, other_times = (_unpacked(value[name]) for name in _PACKS)
                known = value["known"].values
                pairs, counts = (known.field(k).to_numpy() for k in (0, 1)) if known is not None else (np.zeros(0, np.int64),) * 2
                order = np.argsort(pairs)
                pairs, counts = pairs[order][other], counts[order][other]
                text = np.concatenate((text, other_text))
                times = np.concatenate((times, other_times)).astype(np.int64)
                counts = np.concatenate((exact[a], counts))
                a = np.concatenate((a, pairs // width))
                n_best = _exact_sums(text, times * (counts == best[a]), len(docs))
                yield pa.RecordBatch.from_arrays(
                    [*(docs.field(k) for k in range(5)), n_best, _exact_sums(text, times * counts, len(docs)), docs.field(5)],
                    ["id", *_NUMBERS, "n_best", "count_sum", "groups"],
                )

    return count


def _exact_sums(text, values, n) -> pa.Array:
    """Integer sums per text; `text` need not be sorted."""
    sums = np.zeros(n, np.int64)
    np.add.at(sums, text, values)
    return pa.array(sums)


def align_tokens(
    docs: DataFrame, pair: TokenizerPair, id_col: str = "doc_id", text_col: str = "text", digest: bool = False
) -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) for every row of `docs`.

    `groups` spells the ids of each group, A before B, as `a1,a2|b1;a3|b2,b3`; with
    `digest` it is the SHA-256 of that (still empty for a text without tokens).
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    doc = ", ".join(f"{name}: bigint" for name in _NUMBERS)
    packs = ", ".join(f"{name} binary" for name in (*_PACKS, "vector"))
    chunks = rows.mapInArrow(
        _link(pair, digest), f"docs array<struct<id: {kind}, {doc}, groups: string>>, pairs array<long>, pair_docs array<long>, {packs}"
    ).checkpoint()

    width = len(pair.bytes_b)
    exact = total(chunks, "vector", np.int64)
    exact = np.zeros(len(pair.bytes_a), np.int64) if exact is None else exact
    chunks = chunks.where("vector IS NULL").drop("vector").withColumn("chunk", F.monotonically_increasing_id())
    sent = chunks.select(F.explode(F.arrays_zip("pairs", "pair_docs")).alias("sent"))
    counts = sent.groupBy(F.col("sent.pairs").alias("pair")).agg(F.sum("sent.pair_docs").alias("count")).checkpoint()
    best = exact.copy()
    highest = counts.groupBy(F.expr(f"pair div {width}").alias("a")).agg(F.max("count").alias("count")).toPandas()
    np.maximum.at(best, highest["a"].to_numpy(np.int64), highest["count"].to_numpy(np.int64))

    known = chunks.select("chunk", F.explode("pairs").alias("pair")).join(counts, "pair")
    known = known.groupBy("chunk").agg(F.collect_list(F.struct("pair", "count")).alias("known"))
    answered = chunks.drop("pairs", "pair_docs").join(known, "chunk", "left")
    return answered.mapInArrow(_count(exact, best, width), f"id {kind}, {_RESULT}").withColumnRenamed("id", id_col)
