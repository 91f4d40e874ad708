"""Shards of near-equal bytes through fixed virtual slots.

A record's slot is a hash of its id, so it never changes.  Thousands of slots
are few enough to plan with on one machine whatever the corpus holds: only
their byte sums leave the cluster.  A map from slots to shards is the one thing
that rebalancing edits; every edit is stored as a new version, and moving a
slot moves just its own records.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

# Virtual slots.  Fixed for the life of a corpus: changing it moves records.
SLOTS = 8192

MAP_SCHEMA = "version int, virtual_slot int, shard int, bytes bigint, rows bigint, first_row bigint"


def virtual_slot(doc_id="doc_id"):
    """The slot of a record (NULL ids share one)."""
    return F.pmod(F.xxhash64(doc_id), F.lit(SLOTS)).cast("int")


def slot_sums(records: DataFrame) -> list[tuple[int, int, int]]:
    """(slot, bytes, rows) of each used slot; at most ``SLOTS`` of them.
    ``records`` has ``virtual_slot`` and ``size``."""
    sums = records.groupBy("virtual_slot").agg(F.sum("size"), F.count(F.lit(1)))
    return sorted(tuple(r) for r in sums.collect())


def spread(sums: list[tuple[int, int, int]], shards: int) -> dict[int, int]:
    """First map: the heaviest slot goes to the lightest shard, over and over."""
    loads = [(0, shard) for shard in range(shards)]
    where = {}
    for slot, size, _ in sorted(sums, key=lambda s: (-s[1], s[0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        where[slot] = shard
    return where


def rebalance(sums: list[tuple[int, int, int]], where: dict[int, int], shards: int) -> dict[int, int]:
    """Edit a map for grown data or another number of shards.

    Slots of dropped shards and slots the map doesn't know go to the lightest
    shard.  Then slots move from the heaviest shard to the lightest while the gap
    between the two is wider than the largest slot; all others stay.
    """
    size = {slot: b for slot, b, _ in sums}
    held: dict[int, list[int]] = {shard: [] for shard in range(shards)}
    homeless = []
    for slot in sorted(size, key=lambda s: (-size[s], s)):
        held.get(where.get(slot, -1), homeless).append(slot)
    load = {shard: sum(size[s] for s in slots) for shard, slots in held.items()}

    def put(slot: int, shard: int) -> None:
        held[shard].append(slot)
        load[shard] += size[slot]

    for slot in homeless:
        put(slot, min(load, key=lambda s: (load[s], s)))
    widest = max(size.values(), default=0)
    while True:
        heavy = max(load, key=lambda s: (load[s], -s))
        light = min(load, key=lambda s: (load[s], s))
        gap = load[heavy] - load[light]
        if gap <= widest:
            break
        slot = min(held[heavy], key=lambda s: (abs(gap - 2 * size[s]), s))
        held[heavy].remove(slot)
        load[heavy] -= size[slot]
        put(slot, light)
    return {slot: shard for shard, slots in held.items() for slot in slots}


def map_rows(sums: list[tuple[int, int, int]], where: dict[int, int], version: int) -> list[tuple]:
    """Rows of ``MAP_SCHEMA``; ``first_row`` counts the shard's rows in earlier slots."""
    rows, seen = [], {}
    for slot, size, n in sums:
        shard = where[slot]
        rows.append((version, slot, shard, size, n, seen.get(shard, 0)))
        seen[shard] = seen.get(shard, 0) + n
    return rows


def save_map(spark: SparkSession, rows: list[tuple], folder: str, version: int) -> DataFrame:
    """Add a version to the map table in ``folder`` and return that version.
    Earlier versions stay, so a reader can pin one."""
    table = spark.createDataFrame(rows, MAP_SCHEMA).drop("version")
    path = f"{folder.rstrip('/')}/version={version:06d}"
    table.coalesce(1).write.parquet(path)
    return spark.read.schema(table.schema).parquet(path).withColumn("version", F.lit(version))


def newest_map(spark: SparkSession, folder: str) -> tuple[int, dict[int, int]]:
    """The newest stored version and its shard of each slot; 0 and none where no map
    is stored."""
    try:
        maps = spark.read.schema(MAP_SCHEMA).parquet(folder)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    version = maps.agg(F.max("version")).first()[0]
    if version is None:
        return 0, {}
    return version, dict(maps.where(F.col("version") == version).select("virtual_slot", "shard").collect())


def assign(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard (gapless from 0,
    by virtual slot, then id), to records with ``virtual_slot`` and ``doc_id``.
    The map has at most ``SLOTS`` rows and is broadcast."""
    within = Window.partitionBy("virtual_slot").orderBy("doc_id")
    return (
        records.withColumn("_row", F.row_number().over(within))
        .join(F.broadcast(slot_map.select("virtual_slot", "shard", "first_row")), "virtual_slot")
        .withColumn("slot", F.col("first_row") + F.col("_row") - 1)
        .drop("_row", "first_row")
    )


def measured(docs: DataFrame) -> DataFrame:
    """What sharding needs of each document: ``doc_id``, ``size`` (UTF-8 bytes of
    the text plus 8 for the id), ``text_crc32`` and ``virtual_slot``.  NULL text
    counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        virtual_slot().alias("virtual_slot"),
    )


def shard(records: DataFrame, shards: int, folder: str) -> DataFrame:
    """Deal measured records to shards ``0`` to ``shards - 1`` of near-equal bytes.

    The first map is stored in ``folder`` as version 1.  Where one is stored already, as
    for a corpus that has grown or gets more shards, the newest is edited and
    saved as the next version; records of slots that stay keep their shard.
    ``records`` is read twice.  An empty table gives no rows; repeated ids share a
    slot, each row with its own place."""
    spark = records.sparkSession
    sums = slot_sums(records)
    version, stored = newest_map(spark, folder)
    where = rebalance(sums, stored, shards) if stored else spread(sums, shards)
    return assign(records, save_map(spark, map_rows(sums, where, version + 1), folder, version + 1))
