"""Placement of keys on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime size.
The shards take turns, and each claims the first slot of its order that is still free,
until none is left: all get the same number of slots, give or take one, and when a
shard joins or leaves, few other slots change hands. A key's hash names its slot, so
a broadcast of the table places any number of rows in constant time each.

Rules: equal keys go to one shard; a null key is placed like any other value; an
empty table gives an empty result.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_table(shards: list[str], size: int = 65_537) -> list[int]:
    """For each slot, the position in ``shards`` of its owner. ``size`` must be a prime above the shard count."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards need distinct names, and at least one")
    if size <= len(shards) or any(size % d == 0 for d in range(2, int(size ** 0.5) + 1)):
        raise ValueError(f"{size} is not a prime above the number of shards")
    state = []
    for name in shards:
        digest = blake2b(name.encode("utf-8"), digest_size=16).digest()
        state.append([int.from_bytes(digest[:8], "little") % size,
                      int.from_bytes(digest[8:], "little") % (size - 1) + 1])
    table, left = [-1] * size, size
    while left:
        for shard, (slot, step) in enumerate(state[:left]):
            while table[slot] >= 0:
                slot = (slot + step) % size
            table[slot] = shard
            state[shard][0] = (slot + step) % size
        left -= min(left, len(state))
    return table


def assign_shards(rows: DataFrame, key_col: str, shards: list[str], size: int = 65_537) -> DataFrame:
    """Place each key on a shard: (key, slot, shard). Only the table of ``size`` slots is broadcast."""
    owners = ",".join(map(str, fill_table(shards, size)))
    names = F.array(*map(F.lit, shards))
    table = rows.sparkSession.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
    table = table.select("slot", names[F.col("owner").cast("int")].alias("shard"))
    slot = F.pmod(F.xxhash64(F.col(key_col)), F.lit(size)).cast("int")
    return (rows.select(F.col(key_col), slot.alias("slot"))
            .join(F.broadcast(table), "slot").select(key_col, "slot", "shard"))
