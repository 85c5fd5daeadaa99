"""Tests for sharding with virtual slots."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from rosterline.llm import plans, sharding
from rosterline.llm.sharding import SlotMap
from tests.llm.corpus import (
    make_edge_case_rows,
    to_multiset,
    make_documents_df,
    make_text,
    with_conflicting_columns,
)
from tests.support import read_stored_rows


def make_corpus(size):
    return [(n, make_text(n, 3 + n % 9)) for n in range(size)]


def unevenness(slot_map):
    shard_bytes = np.bincount(slot_map.shard_of, slot_map.slot_bytes, slot_map.shards)
    return np.ptp(shard_bytes) / shard_bytes.mean()


def moved_fraction(before, after):
    moved_mask = np.array(before.shard_of) != after.shard_of
    return np.array(after.slot_bytes)[moved_mask].sum() / sum(after.slot_bytes)


def expected_document_metadata(doc_id, text):
    return doc_id, len((text or "").encode()) + 1, zlib.crc32((text or "").encode())


def test_manifest_has_sixteen_balanced_shards_without_gaps(spark, corpus_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(corpus_dir, "documents")
    }
    rows = plans.shard_manifest(spark, corpus_dir).collect()
    shards = [[row for row in rows if row.shard == shard] for shard in range(16)]

    assert to_multiset([row[:3] for shard in shards for row in shard]) == to_multiset(
        [expected_document_metadata(*item) for item in texts.items()]
    )
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard))) for shard in shards
    )
    shard_bytes = [sum(row.size for row in shard) for shard in shards]
    assert max(shard_bytes) < 1.01 * min(shard_bytes)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_hot_key_is_spread_across_shards(spark):
    docs_df = make_documents_df(
        spark,
        make_corpus(2_000) + [(n, make_text("same", 7)) for n in range(2_000, 3_000)],
    )
    slot_map = sharding.plan_shards(docs_df, 16)

    shard_bytes = Counter()
    for row in sharding.build_manifest(docs_df, slot_map).collect():
        shard_bytes[row.shard] += row.size
    assert len(slot_map.scattered) == 1
    assert len(shard_bytes) == 16 and max(shard_bytes.values()) < 1.01 * min(
        shard_bytes.values()
    )


def test_rebalance_keeps_data_movement_near_minimum(spark):
    docs_df = make_documents_df(spark, make_corpus(6_000))
    initial = sharding.plan_shards(docs_df, 16)
    unchanged, scaled_out, scaled_in = (
        sharding.rebalance(docs_df, initial, num_shards) for num_shards in (16, 17, 12)
    )
    after_append = sharding.rebalance(
        make_documents_df(spark, make_corpus(7_000)), initial
    )

    assert (unchanged.version, unchanged.shard_of) == (2, initial.shard_of)
    assert moved_fraction(initial, scaled_out) < 1.1 / 17
    assert (
        moved_fraction(initial, scaled_in) < 1.1 * 4 / 16
        and max(scaled_in.shard_of) == 11
    )
    assert moved_fraction(initial, after_append) < 0.02
    assert max(map(unevenness, (initial, scaled_out, scaled_in, after_append))) < 0.005


def test_slot_map_versions_are_retained_and_never_overwritten(spark, tmp_path):
    first = sharding.plan_shards(make_documents_df(spark, make_corpus(50)), 2, slots=64)
    second = sharding.rebalance(make_documents_df(spark, make_corpus(50)), first, 3)
    with pytest.raises(FileNotFoundError):
        SlotMap.load(spark, str(tmp_path))
    for slot_map in (first, second):
        slot_map.save(spark, str(tmp_path))

    with pytest.raises(FileExistsError):
        second.save(spark, str(tmp_path))
    assert (
        SlotMap.load(spark, str(tmp_path), 1),
        SlotMap.load(spark, str(tmp_path)),
    ) == (first, second)


def test_written_shards_match_manifest_for_edge_case_rows(spark, tmp_path):
    rows = [*make_edge_case_rows(), *make_corpus(200)]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    slot_map = sharding.plan_shards(docs_df, 4)
    sharding.write_shards(docs_df, slot_map, str(tmp_path / "shards"))
    entries = sharding.build_manifest(docs_df, slot_map).orderBy("position").collect()

    assert to_multiset([row[:3] for row in entries]) == to_multiset(
        [expected_document_metadata(*row[:2]) for row in rows]
    )
    doc_ids_by_shard = defaultdict(list)
    for file in sorted((tmp_path / "shards").glob("shard=*/part-*")):
        doc_ids_by_shard[file.parent.name] += (
            pq.ParquetFile(file).read()["doc_id"].to_pylist()
        )
    assert doc_ids_by_shard == {
        f"shard={shard}": [row.doc_id for row in entries if row.shard == shard]
        for shard in range(4)
    }


def test_empty_input_distributes_slots_evenly_across_shards(spark):
    slot_map = sharding.plan_shards(make_documents_df(spark, []), 16)
    assert set(Counter(slot_map.shard_of).values()) == {sharding.SLOTS // 16}
    assert (
        sharding.build_manifest(make_documents_df(spark, []), slot_map).collect() == []
    )
