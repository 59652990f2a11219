"""Convert one row per turn into one row of token ids per conversation."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from leadrank.llm.bounds import maybe_broadcast
from leadrank.llm.chat.template import TURN_END, TURN_START, ChatCodec, ChatTemplate
from leadrank.llm.text import BLOCK_BYTES, each_value
from leadrank.operators.ordering import with_running_totals

PART_KEY = ("conv_id", "part", "is_whole")
FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "is_whole": pa.bool_(),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Tokenize each conversation into ``input_ids`` and a ``loss_mask``.

    ``turns_df`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Each conversation produces one row with ``is_whole`` set, unless it exceeds the template's
    ``part_bytes``. It is then split into parts that are encoded by separate tasks and must be read
    in ascending ``part`` order.

    Turns are sorted by ``turn`` with nulls last, breaking ties by role and then text. A null role
    or text is treated as an empty string. Duplicate rows are kept as separate turns, and rows with
    a null ``conv_id`` are dropped. Empty input produces empty output.
    """
    tokenizer_broadcast = template.tokenizer.broadcast(turns_df.sparkSession)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in zip(*map(each_value, batch.columns))
        )
        codec, buffer, n_bytes = None, [], 0
        for key, part_rows in groupby(rows, itemgetter(0, 1, 2)):
            codec = codec or ChatCodec(template, tokenizer_broadcast.value)
            ids, mask = codec.assemble(row[3:] for row in part_rows)
            buffer.append((*key, ids, mask))
            n_bytes += ids.nbytes
            if n_bytes >= BLOCK_BYTES:
                yield pa.record_batch(list(zip(*buffer)), FORMATTED_SCHEMA)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), FORMATTED_SCHEMA)

    sorted_df = _partition_and_sort_turns(turns_df, template.part_bytes).select(
        *PART_KEY, "role", "text"
    )
    return sorted_df.mapInArrow(encode_partition, from_arrow_schema(FORMATTED_SCHEMA))


def _partition_and_sort_turns(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Co-locate and sort each part's turns. Only oversized conversations need running totals."""
    cleaned_df = turns_df.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        "turn",
        *(
            F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
            for name in ("role", "text")
        ),
    )
    sort_keys = [F.asc_nulls_last("turn"), F.asc("role"), F.asc("text")]
    n_bytes = (
        F.octet_length("role") + F.octet_length("text") + len(TURN_START + TURN_END)
    )
    sizes_df = cleaned_df.groupBy("conv_id").agg(F.sum(n_bytes).alias("n_bytes"))
    oversized_ids_df = maybe_broadcast(
        sizes_df.where(F.col("n_bytes") > part_bytes).select("conv_id")
    )

    parts_df = cleaned_df.withColumns(
        {"part": F.lit(0).cast("long"), "is_whole": F.lit(True)}
    )
    if not oversized_ids_df.isEmpty():
        oversized_df = cleaned_df.join(oversized_ids_df, "conv_id", "left_semi")
        split_df = with_running_totals(
            oversized_df, sort_keys, {"bytes": n_bytes}, ["conv_id"]
        ).select(
            *cleaned_df.columns,
            F.floor((F.col("cum_bytes") - n_bytes) / part_bytes).alias("part"),
            F.lit(False).alias("is_whole"),
        )
        parts_df = parts_df.join(oversized_ids_df, "conv_id", "left_anti").unionByName(
            split_df
        )
    return parts_df.repartition("conv_id", "part").sortWithinPartitions(
        "conv_id", "part", *sort_keys
    )
