import math
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from leadrank.domain import DateRange
from leadrank.sources import keyed_table
from leadrank.sources.dated_table import DatePartitionedTable, PartitionNotFoundError
from leadrank.sources.folder import Folder
from leadrank.sources.inputs import Inputs
from leadrank.sources.keyed_table import (
    DELETED_COLUMN,
    BatchId,
    KeyedTable,
    make_latest_row_resolver,
)
from leadrank.sources.scratch import checkpoint_root
from leadrank.sources.text_files import read_csv, write_csv
from tests.support import TODAY, assert_same_rows, days_ago, make_df

EDGE_CASE_STRINGS = [
    None,
    "",
    " x ",
    '"',
    '""',
    "a,b",
    "\\",
    '\\"',
    "\\N",
    "a\r\nb",
    "\r",
    "#",
    "é😀",
    "\0",
]


def days(spark, **days_ago_by_name):
    """Build one row per keyword: the key is its name, the value its age in days."""
    return make_df(
        spark,
        name=list(days_ago_by_name),
        score_date=list(map(days_ago, days_ago_by_name.values())),
    )


def names(rows):
    return sorted(row.name for row in rows.collect())


def list_parquet_files(directory):
    return set(Path(directory).rglob("*.parquet"))


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that reopens the same date-partitioned table to simulate separate runs."""
    return partial(DatePartitionedTable, spark, f"{tmp_path}/table")


def test_rerun_overwrites_only_target_partition(spark, open_table):
    open_table().replace(days(spark, old=1, first=0), DateRange(days_ago(1), TODAY))
    open_table().replace(days(spark, second=0, stray=1), TODAY)
    assert names(open_table().read(TODAY)) == ["second"]
    assert names(open_table().read()) == ["old", "second"]
    assert all(
        f"score_date={TODAY}" in path for path in open_table().read(TODAY).inputFiles()
    )
    with pytest.raises(PartitionNotFoundError):
        open_table().read(days_ago(2))


def test_catalog_reflects_overwritten_and_expired_partitions(spark, open_table):
    table_name = f"dated_{uuid4().hex}"
    open_table().replace(
        days(spark, gone=9, old=8), DateRange(days_ago(9), days_ago(8))
    )
    open_table().expire(before=days_ago(8))
    open_table(catalog_name=table_name).replace(days(spark, first=0), TODAY)
    assert names(spark.table(table_name)) == ["first", "old"]
    open_table(catalog_name=table_name).replace(days(spark, second=0), TODAY)
    open_table(catalog_name=table_name).expire(before=TODAY)
    assert names(spark.table(table_name)) == ["second"]


def test_empty_rerun_truncates_target_partition(spark, open_table):
    df = days(spark, old=1, first=0)
    open_table().replace(df, DateRange(days_ago(1), TODAY))
    open_table().replace(df.filter("name = 'nobody'"), TODAY)
    assert names(open_table().read()) == ["old"]
    assert open_table().dates() == [days_ago(1), TODAY]


def test_failed_rerun_preserves_published_partition(spark, open_table):
    open_table().replace(days(spark, first=0), TODAY)
    failing_col = F.when(F.col("id") < 0, "never").otherwise(
        F.raise_error("lost executor")
    )
    df = spark.range(3).select(
        failing_col.alias("name"), F.lit(TODAY).alias("score_date")
    )
    with pytest.raises(PySparkException, match="lost executor"):
        open_table().replace(df, TODAY)
    assert names(open_table().read()) == ["first"]


def test_partitions_expire_across_runs_and_can_be_republished(spark, open_table):
    open_table().replace(
        days(spark, gone=8, kept=7), DateRange(days_ago(8), days_ago(7))
    )
    assert open_table().expire(before=days_ago(7)) == [days_ago(8)]
    assert open_table().expire(before=days_ago(7)) == []
    assert names(open_table().read()) == ["kept"]
    open_table().replace(days(spark, back=8), days_ago(8))
    assert names(open_table().read()) == ["back", "kept"]


def test_expiry_deletes_only_directories_written_by_current_run(spark, tmp_path):
    DatePartitionedTable(spark, str(tmp_path)).replace(
        days(spark, earlier=9), days_ago(9)
    )
    table = DatePartitionedTable(spark, str(tmp_path))
    table.replace(days(spark, own=8), days_ago(8))
    table.expire(before=TODAY)
    assert not Path(tmp_path, f"score_date={days_ago(8)}").exists()
    assert Path(tmp_path, f"score_date={days_ago(9)}", "_EXPIRED").exists()
    assert len(list_parquet_files(tmp_path)) == 1


def test_clustered_table_is_sorted_within_each_file(spread_out, tmp_path):
    df = spread_out.range(200).select(
        (F.col("id") % 7).alias("name"), F.lit(TODAY).alias("score_date")
    )
    DatePartitionedTable(spread_out, str(tmp_path), ["name"]).replace(df, TODAY)
    values_per_file = [
        pq.ParquetFile(path).read()["name"].to_pylist()
        for path in list_parquet_files(tmp_path)
    ]
    assert all(values == sorted(values) for values in values_per_file)
    assert sum(len(set(values)) for values in values_per_file) == 7


def total_per_key(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def count_stored_rows(files):
    return sum(pq.ParquetFile(path).metadata.num_rows for path in files)


def test_upsert_writes_only_incoming_rows_without_duplicating_keys(
    spark, spread_out, tmp_path
):
    seed_df = spark.range(20_000).select(
        F.col("id").alias("key"), F.lit(1).alias("amount")
    )
    KeyedTable(spark, str(tmp_path), total_per_key).upsert(seed_df)
    seed_files = list_parquet_files(tmp_path)
    reopened_table = KeyedTable(spread_out, str(tmp_path), total_per_key)
    reopened_table.upsert(
        make_df(spread_out, key=range(0, 20_000, 200), amount=[5] * 100)
    )
    assert (
        seed_files < list_parquet_files(tmp_path)
        and count_stored_rows(list_parquet_files(tmp_path) - seed_files) == 100
    )
    assert_same_rows(
        reopened_table.read().groupBy("amount").count(), [(1, 19_900), (6, 100)]
    )
    assert_same_rows(
        reopened_table.read(make_df(spread_out, key=[200, 201, -1])),
        [(200, 6), (201, 1)],
    )


def test_compaction_skips_large_batch_and_preserves_tombstones(
    spark, tmp_path, monkeypatch
):
    def make_batch(keys, value, deleted=False):
        return make_df(
            spark,
            key=keys,
            value=[value] * len(keys),
            **{DELETED_COLUMN: [deleted] * len(keys)},
        )

    monkeypatch.setattr(keyed_table, "MAX_BATCHES", 2)
    table = KeyedTable(spark, str(tmp_path), make_latest_row_resolver(["key"]))
    table.upsert(make_batch(range(5000), "seed"))
    seed_files = set(table.read().inputFiles())
    for batch_df in (
        make_batch([1, 2], "old"),
        make_batch([2, 3], "gone", True),
        make_batch([1], "new"),
    ):
        table.upsert(batch_df)
    assert (
        seed_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) == 2
    )
    assert_same_rows(
        table.read().filter("key < 5"), [(0, "seed"), (1, "new"), (4, "seed")]
    )


def test_failed_batch_has_no_effect_and_retries_are_idempotent(spark, tmp_path):
    def upsert_batch(batch_number, resolver=total_per_key):
        table = KeyedTable(spark, str(tmp_path), resolver)
        table.upsert(make_df(spark, key=[1], amount=[1]), BatchId("feed", batch_number))
        return table.read()

    def failing_resolver(rows):
        return rows.filter(F.assert_true(F.col("amount") < 0, "lost executor").isNull())

    upsert_batch(0)
    with pytest.raises(PySparkException, match="lost executor"):
        upsert_batch(1, failing_resolver)
    for batch_number in (1, 1, 0):
        assert_same_rows(upsert_batch(batch_number), [(1, 2)])


def test_cleanup_deletes_only_old_versions_written_by_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_BATCHES", 1)
    df = make_df(spark, key=[1], amount=[1])
    KeyedTable(spark, str(tmp_path), total_per_key).upsert(df)
    previous_run_files = list_parquet_files(tmp_path)
    table = KeyedTable(spark, str(tmp_path), total_per_key)
    for _ in range(4):
        table.upsert(df)
    assert previous_run_files < list_parquet_files(tmp_path)
    assert (
        len(list_parquet_files(tmp_path) - previous_run_files) == 3
    ), "the last merge and the two that it came from"
    assert_same_rows(table.read(), [(1, 5)])


def test_write_note_never_overwrites_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_note("notes/first", {"text": "é"})
    with pytest.raises(FileExistsError):
        folder.write_note("notes/first", {})
    assert folder.read_note("notes/first") == {"text": "é"}


@pytest.mark.parametrize("multi_line", [True, False])
def test_csv_round_trip_preserves_all_values(spread_out, tmp_path, multi_line):
    texts = [
        text for text in EDGE_CASE_STRINGS if multi_line or "\r" not in (text or "")
    ]
    df = make_df(
        spread_out,
        first=texts,
        amount=([None, math.nan, math.inf, -math.inf, 0.1 + 0.2, 5e-324] * 3)[
            : len(texts)
        ],
        last=texts,
    ).withColumn("at", F.lit("2018-11-04 00:30:00.123456").cast("timestamp_ntz"))
    assert write_csv(df.repartition(3), f"{tmp_path}/rows") == multi_line
    assert_same_rows(
        read_csv(spread_out, f"{tmp_path}/rows", df.schema, multi_line), df
    )


def test_single_line_csv_is_split_into_multiple_partitions(spark, tmp_path):
    Path(tmp_path, "leads.csv").write_text(
        "\n".join(["lead_id", *map(str, range(9000))])
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    leads_df = Inputs(session, str(tmp_path), "single-line-csv").leads
    assert leads_df.rdd.getNumPartitions() > 3
    assert_same_rows(leads_df, [(str(i),) for i in range(9000)])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_input_allows_reordered_and_missing_columns(spark, tmp_path, line_end):
    csv_text = line_end.join(["n_contacts_total,note,lead_id", "3,call back,a", ""])
    Path(tmp_path, "leads.csv").write_bytes(csv_text.encode())
    leads_df = Inputs(spark, str(tmp_path), "csv").leads
    assert_same_rows(leads_df.select("lead_id", "n_contacts_total"), [("a", 3)])


def test_catalog_inputs_are_cast_to_declared_types(spark):
    spark.sql(
        "SELECT 'a' AS lead_id, 3 AS n_contacts_total"
    ).createOrReplaceGlobalTempView("leads")
    leads_df = Inputs(spark, "global_temp", "catalog").leads
    assert leads_df.dtypes == [("lead_id", "string"), ("n_contacts_total", "bigint")]


def test_cluster_requires_shared_checkpoint_directory():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=cluster_context, conf={}))
