import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadrank.llm.bounds import collect_most_frequent, salt_groups
from leadrank.llm.shards import gather, scatter, assign_shards
from leadrank.llm.text import iter_text_blocks
from tests.support import make_df

INT64_STRATEGY = st.integers(-(2**63), 2**63 - 1)


@settings(max_examples=50)
@given(st.lists(st.tuples(INT64_STRATEGY, INT64_STRATEGY)))
def test_scatter_gather_round_trip(entries):
    keys, values = np.array(entries, np.int64).reshape(-1, 2).T
    sharded_table = pa.Table.from_batches(
        [scatter(assign_shards(keys, 5), keys, values)]
    )
    assert sorted(zip(*gather(sharded_table, 2).tolist())) == sorted(entries)
    for row_index, shard in enumerate(sharded_table["shard"].to_pylist()):
        assert set(
            assign_shards(gather(sharded_table.slice(row_index, 1), 2)[0], 5)
        ) == {shard}


def test_strided_keys_are_sharded_evenly():
    assert np.bincount(assign_shards(np.arange(12_800) * 128, 128)).max() < 150


def test_text_blocks_preserve_rows_without_splitting_long_texts():
    texts = [b"a" * size for size in (3, 0, 4, 50, 2, 2)]
    batch = pa.record_batch({"text": texts})
    blocks = [block["text"].to_pylist() for block in iter_text_blocks([batch], 8)]
    assert sum(blocks, []) == texts and len(blocks) == 2


def test_only_large_groups_are_salted(spark):
    df = spark.range(600).withColumn("key", F.least("id", F.lit(200)))
    salted_counts = (
        salt_groups(df, "key", F.lit(1), 50, "id")
        .groupBy("key", "part")
        .count()
        .collect()
    )
    assert (
        len(salted_counts) == 200 + 8
        and max(row["count"] for row in salted_counts) < 80
    )


def test_collect_most_frequent_never_exceeds_limit(spark):
    counts_df = make_df(spark, n=[9, 5, 5, 5, 1])
    assert [len(collect_most_frequent(counts_df, "n", limit)) for limit in (3, 4)] == [
        1,
        4,
    ]
