"""Tests that shards are balanced, contiguously numbered and deterministic, even with duplicates and oversized rows."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hazecast.llm.sharding import assign_shards, write_shards
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents, table, with_clashes


def make_varied_texts(count):
    rng = random.Random(count)
    return [f"{index} " + "é" * int(rng.lognormvariate(4, 1)) for index in range(count)]


def get_shard_assignments(docs_df, num_shards, **kwargs):
    assigned_df = assign_shards(docs_df, num_shards, **kwargs).toPandas()
    assert len(assigned_df) == docs_df.count()
    assert assigned_df["size"].tolist() == [
        len((text or "").encode()) + 1 for text in assigned_df.text
    ]
    assert assigned_df.shard.between(0, num_shards - 1).all()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assigned_df.groupby("shard").slot
    )
    return assigned_df


def assert_balanced(assigned_df, num_shards):
    shard_sizes = assigned_df.groupby("shard")["size"].sum().tolist()
    assert shard_sizes == pytest.approx(
        [assigned_df["size"].sum() / num_shards] * num_shards, rel=0.03
    )


def test_colocates_duplicates_in_balanced_shards_regardless_of_partitioning(spark):
    docs_df = make_documents(
        spark,
        make_varied_texts(8000) + ["large group " * 15] * 800 + ["small group"] * 30,
    )
    baseline_df, repartitioned_df = (
        get_shard_assignments(docs_df.repartition(num_partitions), 8)
        for num_partitions in (1, 7)
    )
    assert_balanced(baseline_df, 8)
    assert baseline_df.groupby("text").shard.nunique().max() == 1
    assert sorted(baseline_df.values.tolist()) == sorted(
        repartitioned_df.values.tolist()
    )


def test_splits_duplicate_group_larger_than_one_shard(spark):
    assigned_df = get_shard_assignments(
        make_documents(
            spark, make_varied_texts(4000) + ["copy " * 50] * 4000 + [None] * 4000
        ),
        8,
    )
    assert_balanced(assigned_df, 8)


def test_splits_large_groups_of_identical_rows_regardless_of_partitioning(spark):
    rows = [
        *enumerate(make_varied_texts(4000)),
        *[(7, "copy " * 50)] * 4000,
        *[(None, None)] * 4000,
    ]
    docs_df = table(spark, rows, "doc_id long, text string")
    baseline_df, repartitioned_df = (
        get_shard_assignments(docs_df.repartition(num_partitions), 8)
        for num_partitions in (1, 7)
    )
    assert_balanced(baseline_df, 8)
    assert (
        baseline_df.set_index(["shard", "slot"])
        .sort_index()
        .equals(repartitioned_df.set_index(["shard", "slot"]).sort_index())
    )


def test_oversized_record_gets_dedicated_shard(spark):
    assigned_df = get_shard_assignments(
        make_documents(spark, ["x" * 1_000_000, *make_varied_texts(3000)]), 4
    )
    oversized_shard = assigned_df.shard[assigned_df.doc_id == 0].item()
    assert (assigned_df.shard == oversized_shard).sum() == 1
    assert_balanced(assigned_df[assigned_df.shard != oversized_shard], 3)


def test_handles_edge_case_rows_and_more_shards_than_records(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (None, None), *[(1, "again")] * 5]
    assigned_df = get_shard_assignments(
        with_clashes(table(spark, rows, "doc_id long, text string")), 40
    )
    assert (assigned_df[["key", "Range", "a.b"]] == "mine").all(axis=None)


def test_shard_files_are_sorted_by_slot(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_shards(
        assign_shards(make_documents(spark, make_varied_texts(500)), 2),
        str(tmp_path / "shards"),
    )
    shard_dirs = sorted(Path(tmp_path, "shards").glob("shard=*"))
    slots_by_shard = [
        pq.read_table(sorted(shard_dir.glob("*.parquet")))["slot"].to_pylist()
        for shard_dir in shard_dirs
    ]
    assert slots_by_shard == [list(range(len(slots))) for slots in slots_by_shard]
    assert (len(slots_by_shard), sum(map(len, slots_by_shard))) == (2, 500)


def test_empty_input(spark):
    assert assign_shards(make_documents(spark, []), 8).collect() == []
