"""Tests for session tuning that bounds task size on large inputs without changing results."""

import pytest
from leadrank.sources.sizing import (
    SHUFFLE_PARTITIONS_SETTING,
    STATE_STORE_PREFIX,
    tune_session_for_input,
)

SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"


def test_shuffle_partitions_scale_with_input_without_mutating_base_session(spark):
    base_session = spark.newSession()
    base_session.conf.set(SPLIT_SIZE_SETTING, "2m")
    base_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    original_conf = base_session.conf.getAll
    session_1gb, session_6gb = (
        tune_session_for_input(base_session, size_gb << 30) for size_gb in (1, 6)
    )
    assert [
        session.conf.get(SHUFFLE_PARTITIONS_SETTING)
        for session in (session_1gb, session_6gb)
    ] == ["128", "768"]
    assert session_1gb.conf.get(SPLIT_SIZE_SETTING) == str(2 << 20)
    assert session_1gb.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert (
        tune_session_for_input(base_session, 1000) is base_session
        and base_session.conf.getAll == original_conf
    )


def test_large_streams_use_bounded_memory_rocksdb_state_store(spark):
    conf = tune_session_for_input(spark, 1 << 30).conf
    assert "RocksDB" in conf.get(f"{STATE_STORE_PREFIX}.providerClass")
    assert conf.get(f"{STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage") == "true"
