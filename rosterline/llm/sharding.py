"""Hash-based sharding with fixed virtual slots.

Each document's text hashes to one of a few thousand stable slots. A small map assigns slots to shards so that the
shards are balanced by byte size. When the corpus grows or the shard count changes, the next version of the map
reassigns a few slots, and only the documents in those slots need to be rewritten.
"""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.filesystem import FileSystem
from rosterline.llm.frames import running_total
from rosterline.session import materialize

SLOTS = 4_096


@dataclass(frozen=True)
class SlotMap:
    """A versioned assignment of slots to shards.

    Attributes:
        shard_of: the shard assigned to each slot.
        slot_bytes: the size of each slot when this version was created.
        scattered: skewed slots that have at some point exceeded the average shard size because of a heavily duplicated
            text. Documents in these slots are rehashed by id. In all other slots, identical texts share a shard.
    """

    version: int
    shards: int
    shard_of: list[int]
    slot_bytes: list[int]
    scattered: list[int]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Publish this version atomically. Raises ``FileExistsError`` if another writer has already published it."""
        fs = FileSystem(spark, folder)
        staging_dir = fs.new_path(folder, prefix="_draft-")
        try:
            fs.create(f"{staging_dir}/map.json", json.dumps(asdict(self)))
            fs.move(staging_dir, f"{folder}/v{self.version}")
        finally:
            fs.remove(staging_dir)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> SlotMap:
        """Load a saved version, defaulting to the latest."""
        fs = FileSystem(spark, folder)
        versions = [
            int(name[1:]) for name in fs.names(folder) if re.fullmatch(r"v\d+", name)
        ]
        if not versions or version not in (None, *versions):
            raise FileNotFoundError(f"{folder} holds no such slot map")
        return cls(
            **json.loads(fs.read_text(f"{folder}/v{version or max(versions)}/map.json"))
        )


def plan_shards(docs: DataFrame, shards: int, slots: int = SLOTS) -> SlotMap:
    """Build the initial slot map for a corpus. If the corpus is empty, slots are assigned round-robin."""
    return rebalance(
        docs,
        SlotMap(0, shards, [slot % shards for slot in range(slots)], [0] * slots, []),
    )


def rebalance(
    docs: DataFrame,
    current: SlotMap,
    shards: int | None = None,
    tolerance: float = 0.002,
) -> SlotMap:
    """Build the next version of the slot map for the current corpus, optionally changing the number of ``shards``.

    Slots move to the least loaded shard until sizes differ by at most ``tolerance`` times the mean shard size, or no
    move improves the balance. An already balanced map keeps all its assignments.
    """
    shards = shards or current.shards
    slots = len(current.shard_of)
    if not 0 < shards <= slots:
        raise ValueError(f"cannot deal {slots} slots to {shards} shards")
    sizes = _slot_bytes(docs, slots, current.scattered)
    skewed_slots = sorted(
        {*current.scattered, *np.flatnonzero(sizes > sizes.sum() / shards).tolist()}
    )
    if skewed_slots != current.scattered:
        sizes = _slot_bytes(docs, slots, skewed_slots)
    slot_to_shard = _balance_shards(
        np.array(current.shard_of), sizes, shards, tolerance
    )
    return SlotMap(
        current.version + 1,
        shards,
        slot_to_shard.tolist(),
        sizes.tolist(),
        skewed_slots,
    )


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` columns without a shuffle.

    Every row is assigned, including those with a null text or id. Duplicate rows get the same assignment.
    """
    slot_to_shard = F.from_json(F.lit(json.dumps(slot_map.shard_of)), "array<int>")
    docs_with_slot = docs.withColumn(
        "virtual_slot", _slot(len(slot_map.shard_of), slot_map.scattered)
    )
    return docs_with_slot.withColumn("shard", F.get(slot_to_shard, "virtual_slot"))


def build_manifest(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard`` and in-shard ``position``.

    The size is the text's byte length plus one separator; null text is treated as empty. Positions are contiguous from
    0 and follow the sort order of :func:`write_shards`: by slot, then by id with nulls first.
    """
    entries = assign_shards(docs.select("doc_id", "text"), slot_map).select(
        "doc_id",
        _document_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        "virtual_slot",
        "shard",
    )
    with_row_id = materialize(
        entries.withColumn("serial", F.monotonically_increasing_id())
    )
    with_sort_key = with_row_id.withColumn(
        "place", F.struct("virtual_slot", "doc_id", "size", "text_crc32", "serial")
    )
    ranked = running_total(with_sort_key, ["shard"], ["place"], F.lit(1))
    return ranked.select(*entries.columns, (F.col("total") - 1).alias("position"))


def write_shards(docs: DataFrame, slot_map: SlotMap, folder: str) -> None:
    """Write Parquet to a new ``folder``, partitioned by shard. Files in name order cover consecutive slot ranges."""
    sort_cols = ["shard", "virtual_slot", "doc_id"]
    sorted_docs = (
        assign_shards(docs, slot_map)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    sorted_docs.write.partitionBy("shard").parquet(folder)


def _document_bytes() -> Column:
    return F.zeroifnull(F.octet_length("text")).cast("bigint") + 1


def _slot(slots: int, skewed_slots: list[int]) -> Column:
    text_slot = F.pmod(F.xxhash64("text"), slots).cast("int")
    return F.when(
        text_slot.isin(skewed_slots), F.pmod(F.xxhash64("doc_id"), slots).cast("int")
    ).otherwise(text_slot)


def _slot_bytes(docs: DataFrame, slots: int, skewed_slots: list[int]) -> np.ndarray:
    totals = (
        docs.groupBy(_slot(slots, skewed_slots).alias("slot"))
        .agg(F.sum(_document_bytes()).alias("size"))
        .toArrow()
    )
    sizes = np.zeros(slots, np.int64)
    sizes[totals["slot"].to_numpy()] = totals["size"].to_numpy()
    return sizes


def _balance_shards(
    slot_to_shard: np.ndarray, sizes: np.ndarray, shards: int, tolerance: float
) -> np.ndarray:
    """Greedily reassign slots to the least loaded shard.

    Each step picks the slot that most reduces the sum of squared loads, so few moves are needed.
    """
    orphaned_slots = np.flatnonzero(slot_to_shard >= shards)
    slot_to_shard[orphaned_slots] = np.arange(len(orphaned_slots)) % shards
    while True:
        loads = np.bincount(slot_to_shard, sizes, shards)
        gains = sizes * (loads[slot_to_shard] - loads.min() - sizes)
        if np.ptp(loads) <= tolerance * loads.mean() or gains.max() <= 0:
            return slot_to_shard
        slot_to_shard[gains.argmax()] = loads.argmin()
