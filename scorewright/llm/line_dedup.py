"""Removal of lines that repeat an earlier line of the corpus, exactly or nearly.

A line is a set of five-word shingles (its tokens). It is removed when an earlier
line, by document id and position, shares at least `percent` per cent of the
union of both sets. This is an exact set-similarity join:

1. Equal lines form one class; all but its first occurrence are later matches.
2. Tokens are ordered by rarity. A table of `SLOTS` counts over all lines, whose
   size does not depend on the corpus, tells frequent tokens from rare ones.
3. Two similar lines share a token in their prefixes, the first
   `n - ceil(t * n) + 1` tokens in that order. Lines that do so meet in the group
   of the token's leader.
4. Inside a group, lengths and the positions of the first common token rule out
   most pairs; the rest is verified by counting common tokens. Large groups are
   cut into blocks, and each pair of blocks is a task of its own.

A line of fewer than five words has its whole word sequence as its one token, so only
exact repeats of it are removed; these are known by their class and need no join.
Lines without words always stay. Words and tokens
are compared in lower case (A-Z) by 64-bit hashes.

Defined results for odd input: a null text stays null and has no lines. Rows
without an id come after all others. Rows with equal ids are told apart by their
texts; exact repeats of a row keep the same lines as the row. A document all of
whose lines are removed keeps an empty text. An empty table gives an empty
result. All columns of the input are returned.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.totals import total
from scorewright.llm.words import (
    distinct_per_group,
    hash_spans,
    lower_ascii,
    mix,
    sequence_hashes,
    shingles,
    text_chunks,
    word_spans,
)

WORDS = 5
SLOTS = 1 << 18
MEMBER_SLOTS = 1 << 24
BLOCK_LINES = 2_000
VERSION_SLOTS = 1 << 20
COMMON_LINES = 1_000


def _signed(hashes):
    return pa.array(hashes.view(np.int64))


def _lines(column, least=WORDS):
    """Per chunk: text, position and class of every line of `least` words or more, and its tokens."""
    for first, data, offsets in text_chunks(column):
        edges = np.unique(np.concatenate((offsets, np.flatnonzero(data == 10) + 1)))
        text_of = np.searchsorted(offsets, edges[:-1], side="right") - 1
        place = np.arange(len(text_of)) - np.searchsorted(edges[:-1], offsets)[text_of]
        data = lower_ascii(data)
        starts, ends, firsts = word_spans(data, edges)
        words = hash_spans(data, starts, ends)
        classes = sequence_hashes(words, firsts)
        long = np.diff(firsts) >= least
        yield first + text_of[long], place[long], classes[long], (words, firsts, long)


def _slot(tokens):
    return (tokens >> np.uint64(40)).astype(np.int64) % SLOTS


def _shingles(words, firsts, rows):
    """Shingles of the chosen lines, with their boundaries."""
    counts = firsts[rows + 1] - firsts[rows]
    begins = np.concatenate(([0], np.cumsum(counts)))
    at = np.arange(begins[-1]) + np.repeat(firsts[rows] - begins[:-1], counts)
    return shingles(words[at], begins)


def _tokens(classes, frequency, words, firsts, long):
    """Distinct classes with their tokens, the rarest first, and the tokens' boundaries.

    The highest five bits of a token are the magnitude of its frequency, so its
    number alone gives the order.
    """
    _, one = np.unique(classes, return_index=True)
    tokens, begins = _shingles(words, firsts, np.flatnonzero(long)[one])
    band = np.log2(frequency[_slot(tokens)] + 1).astype(np.uint64)
    tokens = np.minimum(band, np.uint64(31)) << np.uint64(59) | tokens >> np.uint64(5)
    return classes[one], *distinct_per_group(tokens, begins)


class _Once:
    """Passes every class once; a task uses it to skip lines that it has sent."""

    def __init__(self):
        self.seen: set[int] = set()

    def __call__(self, classes):
        new = np.fromiter((c not in self.seen for c in classes.tolist()), bool, len(classes))
        self.seen.update(classes[new].tolist())
        return new


def _prefix_length(size, percent):
    return size - -(-size * percent // 100) + 1


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every line, and one with the token counts of the partition."""
    frequency = np.zeros(SLOTS, np.int64)
    names = ["row", "place", "class", "counts"]
    kind = None
    for batch in batches:
        kind = batch.schema.field(0).type
        for text, place, classes, (words, firsts, long) in _lines(batch.column(1), least=1):
            tokens, _ = _shingles(words, firsts, np.flatnonzero(long))
            frequency += np.bincount(_slot(tokens), minlength=SLOTS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text)), pa.array(place), _signed(classes), pa.nulls(len(text), pa.binary())],
                names,
            )
    if kind is None:
        return
    yield pa.RecordBatch.from_arrays(
        [pa.nulls(1, kind), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.array([frequency.tobytes()], pa.binary())],
        names,
    )


def _send_prefixes(owners, percent, shared):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once = _Once()
        for batch in batches:
            for _, _, classes, (words, firsts, long) in _lines(batch.column(0)):
                new = once(classes)
                long[np.flatnonzero(long)[~new]] = False
                classes, tokens, begins = _tokens(classes[new], shared.value, words, firsts, long)
                size = np.diff(begins)
                keep = np.arange(len(tokens)) - np.repeat(begins[:-1], size) < np.repeat(_prefix_length(size, percent), size)
                tokens, classes = tokens[keep], np.repeat(classes, size)[keep]
                tokens = mix(tokens)
                owner = (tokens % np.uint64(owners)).astype(np.int64)
                order = np.argsort(owner, kind="stable")
                cut = np.searchsorted(owner[order], np.arange(owners + 1))
                full = np.flatnonzero(np.diff(cut))
                packed = [
                    pa.array([values[order[cut[k] : cut[k + 1]]].tobytes() for k in full], pa.binary())
                    for values in (classes, (tokens >> np.uint64(32)).astype(np.uint32))
                ]
                yield pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), *packed], ["owner", "classes", "tokens"])

    return send


def _shared_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(leader, class) for the prefix tokens of two classes or more.

    Half of each token's hash arrives here; two tokens that agree in it only add
    a candidate.
    """
    parts = ([], [])
    for batch in batches:
        for part, name, kind in zip(parts, ("classes", "tokens"), (np.uint64, np.uint32)):
            part.extend(np.frombuffer(v.as_buffer(), kind) for v in batch.column(name))
    if not parts[0]:
        return
    classes, tokens = (np.concatenate(p) for p in parts)
    order = np.argsort(tokens)
    tokens = tokens[order]
    again = np.zeros(len(tokens) + 1, bool)
    again[1:-1] = tokens[1:] == tokens[:-1]
    repeated = again[1:] | again[:-1]
    tokens, classes = tokens[repeated], classes[order[repeated]].view(np.int64)
    if not len(tokens):
        return
    begins = np.flatnonzero(np.concatenate(([True], tokens[1:] != tokens[:-1])))
    runs = np.diff(np.append(begins, len(tokens)))
    leader = np.repeat(np.minimum.reduceat(classes, begins), runs)
    several = np.repeat(np.maximum.reduceat(classes, begins), runs) != leader
    pairs = np.unique(np.stack((leader[several], classes[several]), axis=1), axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["leader", "class"])


def _mark_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    marked = np.zeros(MEMBER_SLOTS, bool)
    for batch in batches:
        marked[batch.column(0).to_numpy() % MEMBER_SLOTS] = True
    yield pa.RecordBatch.from_arrays([pa.array([np.packbits(marked).tobytes()], pa.binary())], ["marked"])


def _member_tokens(frequency, members):
    """Tokens, in order of rarity, of the lines that may be members of a group."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked, once = np.unpackbits(members.value).astype(bool), _Once()
        for batch in batches:
            for _, _, classes, (words, firsts, long) in _lines(batch.column(0)):
                may = marked[classes.view(np.int64) % MEMBER_SLOTS]
                may[may] = once(classes[may])
                long[np.flatnonzero(long)[~may]] = False
                classes, tokens, begins = _tokens(classes[may], frequency.value, words, firsts, long)
                lists = pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), _signed(tokens))
                yield pa.RecordBatch.from_arrays([_signed(classes), lists], ["class", "tokens"])

    return collect


def _later_matches(percent):
    """Classes of a group, or of two blocks of it, that are similar to an earlier one.

    A partition arrives sorted by group and, within it, by first occurrence.
    """

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches))
        if not len(rows):
            return
        leader, left, right, block, classes = (
            rows[c].to_numpy() for c in ("leader", "left", "right", "block", "class")
        )
        lists = rows["tokens"].combine_chunks()
        tokens, begins = lists.flatten().to_numpy().view(np.uint64), lists.offsets.to_numpy() - lists.offsets[0].as_py()
        new = (np.diff(leader) != 0) | (np.diff(left) != 0) | (np.diff(right) != 0)
        cuts = [0, *(np.flatnonzero(new) + 1).tolist(), len(rows)]
        later = np.zeros(len(rows), bool)
        for first, last in zip(cuts, cuts[1:]):
            part = slice(first, last)
            blocks = block[part] if left[first] != right[first] else None
            later[part] = _later(tokens[begins[first] : begins[last]], np.diff(begins[first : last + 1]), blocks, percent)
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(classes[later]))], ["class"])

    return match


def _later(tokens, size, block, percent):
    """Which lines of a group, in order of occurrence, are similar to one before them."""
    later = np.zeros(len(size), bool)
    begins = np.cumsum(size) - size
    values, tokens = np.unique(tokens, return_inverse=True)
    prefix = _prefix_length(size, percent)
    position = np.zeros(len(values), np.int64)
    for i in range(len(size) - 1):
        fits = ~later[i + 1 :] & (100 * size[i + 1 :] >= percent * size[i]) & (100 * size[i] >= percent * size[i + 1 :])
        if block is not None:
            fits &= block[i + 1 :] != block[i]
        other = i + 1 + np.flatnonzero(fits)
        if not len(other):
            continue
        own = tokens[begins[i] : begins[i] + size[i]]
        position[own] = np.arange(1, len(own) + 1)
        at, cuts = _ranges(begins[other], prefix[other])
        seen = position[tokens[at]]
        place = at - np.repeat(begins[other], prefix[other])
        first = np.minimum.reduceat(np.where((seen > 0) & (seen <= prefix[i]), place, len(tokens)), cuts)
        met = first < len(tokens)
        other, first = other[met], first[met]
        here = position[tokens[begins[other] + first]] - 1
        most = np.minimum(size[i] - here, size[other] - first)
        other = other[100 * most >= percent * (size[i] + size[other] - most)]
        if len(other):
            at, cuts = _ranges(begins[other], size[other])
            common = np.add.reduceat((position[tokens[at]] > 0).astype(np.int64), cuts)
            later[other[100 * common >= percent * (size[i] + size[other] - common)]] = True
        position[own] = 0
    return later


def _ranges(begins, lengths):
    """Indices of all ranges one after the other, and where each begins; no range is empty."""
    cuts = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(begins - cuts, lengths), cuts


def _row_key(docs, id_col, text_col):
    """What tells rows apart and orders them: the id, nulls last, and the hash of the text."""
    return F.struct(docs[id_col].isNull().alias("missing"), docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("version"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """(missing, id, version, lines): the positions (from 0) of a row's lines that repeat an earlier one.

    missing, id and version are the fields of the row's key.
    """
    spark = docs.sparkSession
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(_row_key(docs, id_col, text_col).alias("row"), docs[text_col].alias("text"))
    texts = rows.select("text")
    kind = rows.schema["row"].dataType.simpleString()
    found = rows.mapInArrow(_occurrences, f"row {kind}, place long, class long, counts binary").checkpoint()
    counts = total(found, "counts", np.int64)
    frequency = spark.sparkContext.broadcast(np.zeros(SLOTS, np.int64) if counts is None else counts)
    lines = found.where("class IS NOT NULL").select("class", "row.*", "place")
    firsts = lines.groupBy("class").agg(
        F.min(F.struct("missing", "id", "version", "place")).alias("first"), F.count(F.lit(1)).alias("n")
    )

    members = (
        texts.mapInArrow(_send_prefixes(owners, percent, frequency), "owner int, classes binary, tokens binary")
        .repartitionById(owners, "owner")
        .mapInArrow(_shared_prefixes, "leader long, class long")
        .distinct()
        .checkpoint()
    )
    marks = total(members.select("class").mapInArrow(_mark_members, "marked binary"), "marked", np.uint8, np.bitwise_or)
    marked = spark.sparkContext.broadcast(np.zeros(MEMBER_SLOTS // 8, np.uint8) if marks is None else marks)
    sets = texts.mapInArrow(_member_tokens(frequency, marked), "class long, tokens array<long>")
    sets = sets.join(members.select("class").distinct(), "class", "left_semi").dropDuplicates(["class"])
    sets = sets.join(firsts, "class").select("class", "tokens", "first.*")

    blocks = members.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / BLOCK_LINES).cast("int").alias("blocks"))
    dealt = members.join(blocks, "leader").withColumn("block", F.expr("int(pmod(xxhash64(class), blocks))"))
    paired = dealt.withColumn("partner", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "leader", "class", "block", F.least("block", "partner").alias("left"), F.greatest("block", "partner").alias("right")
    )
    group = ("leader", "left", "right")
    groups = paired.join(sets, "class").repartition(*group).sortWithinPartitions(*group, "missing", "id", "version", "place")
    matches = groups.select(*group, "block", "class", "tokens").mapInArrow(_later_matches(percent), "class long")
    similar = matches.distinct().withColumn("similar", F.lit(True))

    verdicts = firsts.join(similar, "class", "left").where("n > 1 OR similar").checkpoint()
    # Fewer than COMMON_LINES lines can make up more than that fraction of all. Their verdicts go to
    # every task, so the occurrences of a very common line stay where they are.
    is_common = F.col("n") > lines.count() / COMMON_LINES
    common = F.broadcast(verdicts.where(is_common))
    judged = lines.join(common, "class").unionByName(
        lines.join(common, "class", "left_anti").join(verdicts.where(~is_common), "class")
    )
    later = judged.where(F.col("similar").isNotNull() | ~F.struct("missing", "id", "version", "place").eqNullSafe(F.col("first")))
    return later.groupBy("missing", "id", "version").agg(F.collect_set("place").alias("lines"))


def remove_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, removed_col: str | None = None
) -> DataFrame:
    """`docs` with the repeated lines taken out of their texts.

    `removed_col` names an extra column for the number of lines removed; it replaces
    a column of that name.
    """
    kept_columns = [c for c in docs.columns if c != removed_col]
    repeats = repeated_lines(docs, id_col, text_col, percent).checkpoint()
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), _row_key(docs, id_col, text_col).alias("key"))
    # At most VERSION_SLOTS numbers tell which texts may hold repeated lines; only those are shuffled.
    slots = F.broadcast(repeats.select(F.pmod("version", F.lit(VERSION_SLOTS)).alias("slot")).distinct())
    may_repeat = F.pmod("key.version", F.lit(VERSION_SLOTS)) == slots["slot"]
    untouched = rows.join(slots, may_repeat, "left_anti")
    joined = rows.join(slots, may_repeat, "left_semi").join(
        repeats,
        (F.col("key.version") == repeats["version"]) & F.col("key.id").eqNullSafe(repeats["id"]),
        "left",
    )
    kept = F.array_join(
        F.filter(F.split(F.col("text"), "\n", -1), lambda line, place: ~F.array_contains("lines", place.cast("long"))), "\n"
    )
    text = F.when(F.col("lines").isNull(), F.col("text")).otherwise(kept)
    joined = joined.withColumn("text", F.col("row")[text_col])
    columns = [text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in kept_columns]
    if removed_col:
        columns.append(F.coalesce(F.size("lines"), F.lit(0)).alias(removed_col))
    same = [F.col("row")[c].alias(c) for c in kept_columns] + ([F.lit(0).alias(removed_col)] if removed_col else [])
    return joined.select(*columns).union(untouched.select(*same))
