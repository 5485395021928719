"""Byte-level BPE encoding and decoding with a rank file, as SQL over token positions.

A rank file lists every token's bytes with its rank, which is also its id. The
merge table follows from it: any two tokens whose joined bytes are a token may
merge, and the lowest rank goes first.

Texts are split into words by a pattern. Inside each task a recursive DuckDB query
takes one row per token position of every new word, joins neighbouring positions
with the merge table and contracts the leftmost pair of lowest rank, until no
pair is left. Long words contract all occurrences of that pair at once where the
ranks prove that the order does not matter. The tokens of a text are those of its
words in turn; ordered aggregation decodes them.

Tasks work in batches of `BATCH_BYTES` of text (more only for a single longer
text). A Python worker remembers the tokens of about `KNOWN_WORDS` words, also for
its later tasks.

Defined results for odd input: a null or empty text has no tokens and decodes to
empty bytes. Strings of special tokens are ordinary text. Repeated rows get equal
results. An empty table gives an empty result. Only the id and text columns are
read.
"""

import base64
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WORD_SPACE = re.compile(r" (?=\S)").split
BATCH_BYTES = 1 << 20
KNOWN_WORDS = 250_000
LONG_WORD = 48

# What neighbouring tokens merge to.
_PAIRS = "SELECT pos, merged FROM start_tokens JOIN merges ON token = left_token AND next = right_token"

# One contraction a step: the leftmost pair of lowest rank in every word. `ranks`
# holds what each token and its successor merge to (the largest integer if they
# don't), so a step looks up only the two pairs beside the new token. Token -1
# stands at both ends of a word.
_CONTRACT = """
WITH RECURSIVE steps(word, tokens, ranks, best) AS (
    SELECT word, tokens, ranks, list_min(ranks) FROM start_words
    UNION ALL
    SELECT word, tokens, ranks, list_min(ranks) FROM (
        SELECT word, tokens[:pos - 1] || [best] || tokens[pos + 2:] AS tokens,
            ranks[:pos - 2] || [coalesce(before.merged, 2147483647), coalesce(behind.merged, 2147483647)]
                || ranks[pos + 2:] AS ranks
        FROM (
            SELECT *, tokens[pos - 1] AS previous, tokens[pos + 2] AS following
            FROM (SELECT *, list_position(ranks, best) AS pos FROM steps WHERE best < 2147483647)
        )
        LEFT JOIN merges AS before ON before.left_token = previous AND before.right_token = best
        LEFT JOIN merges AS behind ON behind.left_token = best AND behind.right_token = following
    )
)
SELECT word, tokens[2:-2] AS tokens FROM steps WHERE best = 2147483647
"""

# The same for long words; a settled pair contracts everywhere at once. Of a run
# of overlapping pairs (one repeated token) every second one is taken.
_CONTRACT_LONG = """
WITH RECURSIVE steps(word, step, pos, token) AS (
    SELECT word, 0, pos, token FROM start_tokens
    UNION ALL
    SELECT word, step + 1, pos, CASE WHEN taken THEN merged ELSE token END
    FROM (
        SELECT *, lag(taken, 1, false) OVER (PARTITION BY word ORDER BY pos) AS joined
        FROM (
            SELECT *, lowest AND (settled OR pos = first)
                AND row_number() OVER (PARTITION BY word, lowest, place - nth ORDER BY pos) % 2 = 1 AS taken
            FROM (
                SELECT *, row_number() OVER (PARTITION BY word, lowest ORDER BY pos) AS nth
                FROM (
                    SELECT *, coalesce(merged = min(merged) OVER (PARTITION BY word), false) AS lowest,
                        arg_min(pos, merged::BIGINT * 4294967296 + pos) OVER (PARTITION BY word) AS first
                    FROM (
                        SELECT *, lead(token) OVER (PARTITION BY word ORDER BY pos) AS next,
                            row_number() OVER (PARTITION BY word ORDER BY pos) AS place
                        FROM steps
                    )
                    LEFT JOIN merges ON token = left_token AND next = right_token
                )
            )
        )
        WHERE first IS NOT NULL
    )
    WHERE NOT joined
)
SELECT word, list(token ORDER BY pos) AS tokens
FROM steps JOIN (SELECT word, max(step) AS step FROM steps GROUP BY word) USING (word, step)
GROUP BY word
"""

_DECODE = "SELECT list(bytes ORDER BY place) AS bytes FROM text_tokens JOIN vocabulary USING (token)"


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from the content of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """All pairs of tokens that join to a token.

    `settled` marks merged tokens that cannot take part in a merge of lower rank
    than their own, so that merging one occurrence never delays another.
    """
    rows = [
        (ranks[token[:k]], ranks[token[k:]], rank)
        for token, rank in ranks.items()
        for k in range(1, len(token))
        if token[:k] in ranks and token[k:] in ranks
    ]
    left, right, merged = np.array(rows, dtype=np.int64).reshape(-1, 3).T
    unsettled = np.union1d(left[merged < left], right[merged < right])
    return pa.table({
        "left_token": left.astype(np.int32), "right_token": right.astype(np.int32), "merged": merged.astype(np.int32),
        "settled": ~np.isin(merged, unsettled),
    })


def _cut(text: str) -> list:
    """Pieces of a text that split into words independently of each other.

    A word never goes on over a space that something other than white space
    follows, so the text is cut there. The pieces come without that space; the
    first one, which had none, is in a tuple.
    """
    pieces = _WORD_SPACE(text)
    pieces[0] = (pieces[0],)
    return pieces


class KnownTokens:
    """Keys, numbered as they come, and the tokens of each."""

    def __init__(self):
        self.numbers = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        # The tokens of key k are tokens[begins[k]:begins[k + 1]].
        self.tokens, self.begins = np.empty(0, np.int32), np.zeros(1, np.int64)

    def number(self, groups) -> tuple[np.ndarray, list[int]]:
        """Numbers of the keys of all groups, and where each group ends."""
        found, ends = [], [0]
        for keys in groups:
            found.extend(map(self.numbers.__getitem__, keys))
            ends.append(len(found))
        return np.array(found, np.int64), ends

    def new(self) -> list:
        """The keys whose tokens are still to be added."""
        return list(islice(self.numbers, len(self.begins) - 1, None))

    def add(self, tokens: pa.ListArray):
        self.tokens = np.concatenate((self.tokens, tokens.flatten().to_numpy()))
        self.begins = np.concatenate((self.begins, self.begins[-1] + np.cumsum(tokens.value_lengths().to_numpy())))

    def join(self, numbers: np.ndarray, ends: list[int]) -> pa.ListArray:
        """The tokens of every group of keys."""
        begins = self.begins[numbers]
        runs = self.begins[numbers + 1] - begins
        cuts = np.concatenate(([0], np.cumsum(runs)))
        tokens = self.tokens[np.arange(cuts[-1]) + np.repeat(begins - cuts[:-1], runs)]
        return pa.ListArray.from_arrays(pa.array(cuts[ends], pa.int32()), pa.array(tokens))


class BytePairCoder:
    """Encoder and decoder of one task, around an in-memory DuckDB connection."""

    def __init__(self, ranks: dict[bytes, int]):
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.bytes_to_token = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        merges = merge_table(ranks)
        vocabulary = pa.table({"token": pa.array(ranks.values(), pa.int32()), "bytes": pa.array(ranks, pa.binary())})
        self.db.execute("CREATE TABLE merges AS SELECT * FROM merges")
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM vocabulary")
        self._forget()

    def _forget(self):
        self.words, self.pieces = KnownTokens(), KnownTokens()

    def _contract(self, query: str, **tables: pa.Table) -> tuple[np.ndarray, pa.ListArray]:
        """Word numbers and their tokens."""
        for name, table in tables.items():
            self.db.register(name, table)
        found = self.db.sql(query).to_arrow_table().combine_chunks()
        for name in tables:
            self.db.unregister(name)
        return found["word"].to_numpy(), found["tokens"].cast(pa.list_(pa.int32())).combine_chunks()

    def _contract_short(self, word: np.ndarray, raw: list[bytes], length: np.ndarray):
        runs = length + 2
        ends = np.cumsum(runs)
        tokens = np.full(ends[-1], -1, np.int32)
        inner = np.ones(len(tokens), bool)
        inner[ends - runs] = inner[ends - 1] = False
        tokens[inner] = self.bytes_to_token[np.frombuffer(b"".join(raw), np.uint8)]
        start_tokens = pa.table({"pos": np.arange(len(tokens) - 1), "token": tokens[:-1], "next": tokens[1:]})
        self.db.register("start_tokens", start_tokens)
        pairs = self.db.sql(_PAIRS).fetchnumpy()
        self.db.unregister("start_tokens")
        ranks = np.full(len(tokens), np.iinfo(np.int32).max, np.int32)
        ranks[pairs["pos"]] = pairs["merged"]
        cuts = pa.array(np.append(0, ends), pa.int32())
        start_words = {"word": word, "tokens": pa.ListArray.from_arrays(cuts, tokens), "ranks": pa.ListArray.from_arrays(cuts, ranks)}
        return self._contract(_CONTRACT, start_words=pa.table(start_words))

    def _contract_long(self, word: np.ndarray, raw: list[bytes], length: np.ndarray):
        return self._contract(_CONTRACT_LONG, start_tokens=pa.table({
            "word": np.repeat(word, length),
            "pos": np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length),
            "token": self.bytes_to_token[np.frombuffer(b"".join(raw), np.uint8)],
        }))

    def _learn_words(self, words: list[str]):
        raw = [w.encode() for w in words]
        length = np.array([len(w) for w in raw])
        numbers, tokens = [], []
        for contract, part in ((self._contract_short, length <= LONG_WORD), (self._contract_long, length > LONG_WORD)):
            picked = np.flatnonzero(part)
            if len(picked):
                number, found = contract(picked, [raw[k] for k in picked], length[picked])
                numbers.append(number)
                tokens.append(found)
        self.words.add(pa.concat_arrays(tokens).take(pa.array(np.argsort(np.concatenate(numbers)))))

    def _learn_pieces(self, pieces: list):
        words, ends = self.words.number(self.split(p[0] if isinstance(p, tuple) else " " + p) for p in pieces)
        if new := self.words.new():
            self._learn_words(new)
        self.pieces.add(self.words.join(words, ends))

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The token ids of every text."""
        if len(self.pieces.numbers) > KNOWN_WORDS:
            self._forget()
        pieces, ends = self.pieces.number(map(_cut, texts))
        if new := self.pieces.new():
            self._learn_pieces(new)
        return self.pieces.join(pieces, ends)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that the ids of every text stand for."""
        token = ids.flatten()
        if not len(token):
            return pa.array([b""] * len(ids), pa.binary())
        self.db.register("text_tokens", pa.table({"place": np.arange(len(token)), "token": token}))
        found = self.db.sql(_DECODE).to_arrow_table()["bytes"].combine_chunks().flatten()
        # The bytes of neighbouring tokens lie side by side, so a text's bytes are one slice.
        cuts = np.concatenate(([0], np.cumsum(pc.binary_length(found).to_numpy())))
        start = np.frombuffer(found.buffers()[1], np.int32)[found.offset]
        ends = (start + cuts[np.concatenate(([0], np.cumsum(ids.value_lengths().to_numpy())))]).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), found.buffers()[2]])


def _batches(column):
    """Slices (first, length) of about BATCH_BYTES of text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(column):
        start = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, start + BATCH_BYTES, side="right")))
        yield first, last - first
        first = last


def encode_texts(
    docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, ids, decoded) for every row: the text's token ids and the bytes they decode to."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairCoder(shared.value)  # one for each task: a reused worker keeps nothing of it
        for batch in batches:
            for first, n in _batches(batch.column(1)):
                texts = [t or "" for t in batch.column(1).slice(first, n).to_pylist()]
                ids = coder.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), ids, coder.decode(ids)], ["id", "ids", "decoded"]
                )

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, ids array<int>, decoded binary").withColumnRenamed("id", id_col)
