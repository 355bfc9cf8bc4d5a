"""Tables are written by tasks of bounded size."""

from __future__ import annotations

import pytest

from tracefidelity import session as S


@pytest.mark.parametrize("size, found", [("64", 64), ("16m", 16 << 20), ("64MB", 64 << 20), ("134217728b", 1 << 27), ("1g", 1 << 30)])
def test_sizes_are_read_as_settings_have_them(size, found):
    assert S.size_in_bytes(size) == found


def test_a_table_is_written_by_tasks_of_bounded_size(spark, scratch, monkeypatch):
    spark.range(200_000).coalesce(1).write.option("parquet.block.size", 50_000).parquet(f"{scratch}/numbers")
    table = spark.read.parquet(f"{scratch}/numbers")
    before = {name: spark.conf.get(name) for name in S.TASK_SIZES}
    monkeypatch.setattr(S, "TASK_BYTES", 100_000)
    saved = S.TableStore(spark, f"{scratch}/store").save(table, "numbers")
    assert len(table.inputFiles()) == 1 and len(saved.inputFiles()) > 2
    assert saved.distinct().count() == saved.count() == 200_000
    assert {name: spark.conf.get(name) for name in S.TASK_SIZES} == before


def test_a_session_with_smaller_tasks_keeps_them(spark):
    name = S.TASK_SIZES[0]
    before = spark.conf.get(name)
    spark.conf.set(name, "1m")
    try:
        with S.small_tasks(spark):
            assert S.size_in_bytes(spark.conf.get(name)) == 1 << 20
    finally:
        spark.conf.set(name, before)
