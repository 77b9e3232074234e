"""Sharding: place rows by a lookup table that shards fill in turns.

Every shard prefers the slots of a prime-sized table in an order of its own.  Shards
take turns, each claiming the first free slot in its order, until the table is full, so
shards hold nearly equal numbers of slots.  A row hashes to a slot and goes to the shard
that owns it.  When a shard is added or removed, few other slots change owner.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots; a prime at least a hundred times the number of shards keeps them even.
SLOTS = 65537


def fill_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot; ``slots`` is prime, and names are distinct."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("give distinct shard names, no more than there are slots")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    place, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        place.append(int.from_bytes(digest[:8], "big") % slots)
        step.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)
    owner, free = [-1] * slots, slots
    while True:
        for shard in range(len(shards)):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            owner[place[shard]] = shard
            free -= 1
            if not free:
                return owner


def assign_shards(df: DataFrame, keys: Sequence[str], shards: Sequence[str], slots: int = SLOTS,
                  out: str = "shard") -> DataFrame:
    """Add ``out``: the name of the shard that each row belongs to.

    The table has ``slots`` short rows whatever the data, and is sent to every executor,
    so no row of ``df`` moves.  Rows with equal ``keys`` share a shard; null keys are
    equal to one another.  An existing column named ``out`` is replaced, so it can't be
    one of ``keys``.  An empty table gives an empty result.
    """
    owner = [(slot, shards[shard]) for slot, shard in enumerate(fill_table(shards, slots))]
    table = df.sparkSession.createDataFrame(owner, "slot int, shard string")
    slot = F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")
    placed = df.drop(out).select(F.struct("*").alias("row"), slot.alias("slot"))
    return placed.join(F.broadcast(table), "slot").select("row.*", F.col("shard").alias(out))
