"""Consistent placement of rows on training shards through a lookup table.

Every shard has a preference order over the slots of a prime-sized table, given
by an offset and a step from its name. The shards take turns, each claiming the
free slot it prefers most, until the table is full: all shards own the same
number of slots (give or take one), and adding or removing a shard moves few
other slots. A row's key is hashed to a slot, and a broadcast join with the
table (fixed size, `slots` rows) gives its shard.

Defined results for odd input: rows with equal keys share a shard. A row whose
key columns are all null is placed by its `spread` columns instead, so that a
large group of rows without a key is not sent to one shard. An empty table
gives an empty result. Existing columns named slot or shard are replaced.
"""

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65537


def _preference(name: str, slots: int) -> tuple[int, int]:
    digest = hashlib.sha256(name.encode()).digest()
    offset = int.from_bytes(digest[:8], "big") % slots
    step = int.from_bytes(digest[8:16], "big") % (slots - 1) + 1
    return offset, step


def claim_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """Index of the owning shard for every slot; `slots` must be prime."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be distinct and not empty")
    if slots < len(shards) or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be a prime not below the number of shards")
    preferences = [_preference(name, slots) for name in shards]
    position = [offset for offset, _ in preferences]
    owner = [-1] * slots
    free = slots
    while free:
        for shard, (_, step) in enumerate(preferences):
            slot = position[shard]
            while owner[slot] >= 0:
                slot = (slot + step) % slots
            owner[slot] = shard
            position[shard] = (slot + step) % slots
            free -= 1
            if not free:
                break
    return owner


def slot_table(spark: SparkSession, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """The lookup table as rows (slot, shard)."""
    owner = F.from_json(F.lit(json.dumps(claim_slots(shards, slots))), "array<int>")
    names = F.from_json(F.lit(json.dumps(list(shards))), "array<string>")
    return (
        spark.range(1)
        .select(names.alias("names"), F.posexplode(owner).alias("slot", "owner"))
        .select("slot", F.col("names")[F.col("owner")].alias("shard"))
    )


def assign_shards(
    rows: DataFrame,
    keys: Sequence[str],
    shards: Sequence[str],
    spread: Sequence[str] = (),
    slots: int = SLOTS,
) -> DataFrame:
    """`rows` with the columns slot and shard."""
    key = F.xxhash64(*[rows[k] for k in keys])
    if spread:
        key = F.when(F.coalesce(*[rows[k].cast("string") for k in keys]).isNotNull(), key).otherwise(
            F.xxhash64(*[rows[k] for k in spread])
        )
    placed = rows.withColumn("slot", F.pmod(key, F.lit(slots)).cast("int")).drop("shard")
    return placed.join(F.broadcast(slot_table(rows.sparkSession, shards, slots)), "slot", "left")


def write_shards(assigned: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Write one folder per shard, each in `files_per_shard` parts of about the same size."""
    part = F.pmod(F.col("slot"), F.lit(files_per_shard))
    assigned.repartition("shard", part).write.partitionBy("shard").parquet(path)
