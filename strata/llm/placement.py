"""Stable placement of rows on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime size. The
shards take turns, each claiming the first free slot of its order, until the table is
full. Rows find their shard by one lookup. All shards own nearly the same number of slots,
and adding or removing a shard moves few rows between the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The index of the owning shard for every slot; ``slots`` must be prime."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shard names must be given and differ")
    if slots < len(shards) or slots < 2 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be a prime, and no less than the shards")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    place = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owner, free = [-1] * slots, slots
    while True:
        for shard in range(len(shards)):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            owner[place[shard]] = shard
            free -= 1
            if not free:
                return owner


def place_rows(df: DataFrame, key: str, shards: Sequence[str], slots: int = SLOTS,
               into: str = "shard") -> DataFrame:
    """Add the name of each row's shard, chosen by the value of ``key``.

    Equal keys share a shard, and all rows with a null key share one too. A column that is
    already named ``into`` is replaced. The broadcast table has exactly ``slots`` rows,
    whatever the size of ``df``.
    """
    owners = F.lit(",".join(map(str, fill_slots(shards, slots))))
    names = F.array(*map(F.lit, shards))
    longest = max(map(len, df.columns), default=0)
    key_slot, slot, owner, shard = (name.ljust(longest + 1, "_") for name in ("key_slot", "slot", "owner", "shard"))  # clash with no column
    table = (df.sparkSession.range(1)
             .select(F.posexplode(F.split(owners, ",")).alias(slot, owner))
             .select(slot, F.get(names, F.col(owner).cast("int")).alias(shard)))
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() != into.lower()]
    return (df.withColumn(key_slot, F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(slots)))
            .join(F.broadcast(table), F.col(key_slot) == F.col(slot))
            .select(*kept, F.col(shard).alias(into)))


def write_shards(placed: DataFrame, path: str, into: str = "shard") -> None:
    """Write whole rows as Parquet, with one folder under ``path`` for each value of ``into``.

    Rows are shuffled once. Spark then splits shards that are larger than
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` over several tasks and files, and lets one task write
    several small ones. So neither a hot key nor a large input gives files that one task can't write.
    ``path`` must not exist yet. An empty table gives a folder without shards.
    """
    placed.hint("rebalance", into).write.partitionBy(into).parquet(path)


def read_shards(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The rows of all written shards, with the columns of ``like``; reading one shard reads only its folder."""
    return spark.read.schema(like.schema).parquet(path).select(*[F.col(f"`{c}`") for c in like.columns])
