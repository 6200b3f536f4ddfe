"""Placing rows on shards through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a prime-sized
table. The shards take turns claiming their next free slot until the table is
full, so each holds an equal number of slots, and when a shard is added or
removed few other slots change hands. A row's shard is then one lookup.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A prime well above a hundred times the usual number of shards.
TABLE_SIZE = 65_537


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[str]:
    """The shard that owns each slot; ``size`` must be prime and at least the number of shards."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct names, at least one and no more than there are slots")
    if any(size % n == 0 for n in range(2, int(size ** 0.5) + 1)):
        raise ValueError("the table size must be prime")
    turns = []
    for shard in sorted(shards):
        digest = blake2b(shard.encode(), digest_size=16).digest()
        start, step = (int.from_bytes(part, "big") for part in (digest[:8], digest[8:]))
        turns.append((shard, start % size, step % (size - 1) + 1))
    owners: list[str | None] = [None] * size
    tried = [0] * len(turns)
    free = size
    while True:
        for n, (shard, start, step) in enumerate(turns):
            while owners[slot := (start + tried[n] * step) % size] is not None:
                tried[n] += 1
            owners[slot] = shard
            free -= 1
            if not free:
                return owners


def place(spark: SparkSession, rows: DataFrame, shards: list[str], key: str = "doc_id",
          size: int = TABLE_SIZE) -> DataFrame:
    """Add the columns ``slot`` and ``shard`` (replacing any so named) to every row.

    Equal keys share a shard, null keys too. The table has ``size`` rows
    whatever the input, so it is broadcast and no row is moved to find its shard.
    """
    table = spark.createDataFrame(list(enumerate(lookup_table(shards, size))), "slot int, shard string")
    rows = rows.drop("slot", "shard") if key not in ("slot", "shard") else rows
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(size)).cast("int")
    return rows.withColumn("slot", slot).join(F.broadcast(table), "slot")
