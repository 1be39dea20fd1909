"""Consistent placement of documents on shards through a permutation-filled table.

Every shard has its own preference order over the slots of a table of prime size:
``offset, offset + skip, offset + 2 * skip, ...`` modulo the size.  The shards take
turns, each claiming the first slot of its order that is still free, until the
table is full.  All shards so hold nearly equal numbers of slots, and adding or
removing a shard changes the owner of few slots besides those that must move.

A document's slot is a hash of its key modulo the size; its shard is the slot's
owner.  The table's size does not depend on the data, so it is broadcast and a
placement costs one lookup, with no shuffle of the documents.

Defined results: a NULL key has a slot of its own like any other value; equal keys
go to the same shard; columns of the input that bear the name of an added column
are kept under that name with a ``source_`` prefix.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The owner (position in ``shards``) of every slot; ``size`` must be prime."""
    if size < 2 or any(size % d == 0 for d in range(2, int(size ** 0.5) + 1)):
        raise ValueError("the table size must be a prime number")
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct names, at least one and at most one per slot")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    position = [int.from_bytes(d[:8], "big") % size for d in digests]
    skip = [int.from_bytes(d[8:16], "big") % (size - 1) + 1 for d in digests]
    owner = [-1] * size
    claimed = 0
    while True:
        for shard in range(len(shards)):
            while owner[position[shard]] >= 0:
                position[shard] = (position[shard] + skip[shard]) % size
            owner[position[shard]] = shard
            claimed += 1
            if claimed == size:
                return owner


def lookup_table(spark: SparkSession, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """The filled table as rows (slot, shard)."""
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, size)))), ",")
    return (spark.range(1).select(F.posexplode(owners).alias("slot", "owner"))
            .select("slot", F.element_at(F.array(*map(F.lit, shards)),
                                         F.col("owner").cast("int") + 1).alias("shard")))


def place(rows: DataFrame, key: str, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """``rows`` with the columns ``slot`` and ``shard`` of each row's key."""
    kept = rows.select(*(F.col(f"`{c}`").alias(f"source_{c}" if c in ("slot", "shard") else c)
                         for c in rows.columns))
    name = f"source_{key}" if key in ("slot", "shard") else key
    slot = F.pmod(F.xxhash64(F.col(f"`{name}`").cast("string")), F.lit(size)).cast("int")
    # the lookup table has one short row per slot whatever the input's size
    return (kept.withColumn("slot", slot)
            .join(F.broadcast(lookup_table(rows.sparkSession, shards, size)), "slot", "left")
            .select(*kept.columns, "slot", "shard"))


def shard_names(count: int) -> list[str]:
    return [f"shard-{i:05d}" for i in range(count)]


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document among 256, with the size of its text in bytes."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sized = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"))
    return place(sized, "doc_id", shard_names(256))
