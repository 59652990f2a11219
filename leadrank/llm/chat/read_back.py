"""Decode formatted conversations from their token ids and loss masks to audit training data."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from leadrank.llm.chat.formatting import FORMATTED_SCHEMA, PART_KEY
from leadrank.llm.chat.template import ChatCodec, ChatTemplate
from leadrank.llm.text import each_value

DECODED_SCHEMA = pa.schema(
    [
        *map(FORMATTED_SCHEMA.field, PART_KEY),
        ("formatted", pa.string()),
        ("turns", pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))),
        ("learned_text", pa.string()),
    ]
)
DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
HASH_COLUMNS = ("turns_sha256", "loss_sha256")
COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
ROWS_PER_BATCH = 64


def decode_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode each row into its ``formatted`` text, ``turns`` and ``learned_text`` (loss targets)."""
    tokenizer_broadcast = template.tokenizer.broadcast(formatted_df.sparkSession)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        codec = None
        for batch in batches:
            codec = codec or ChatCodec(template, tokenizer_broadcast.value)
            keys = batch.select(PART_KEY).to_pylist()
            for key, *columns in zip(keys, batch["input_ids"], batch["loss_mask"]):
                ids, mask = (
                    column.values.to_numpy(zero_copy_only=False) for column in columns
                )
                yield key | {
                    "formatted": codec.text(ids),
                    "turns": list(codec.turns(ids)),
                    "learned_text": codec.learned_text(ids, mask),
                }

    return formatted_df.select(*FORMATTED_SCHEMA.names).mapInArrow(
        lambda batches: _to_record_batches(decode_partition(batches), DECODED_SCHEMA),
        from_arrow_schema(DECODED_SCHEMA),
    )


def conversation_digests(decoded_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests to reconcile an export with its source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256``
    covers ``learned_text``. Unsplit conversations are hashed before the shuffle. Partial digests
    cannot be merged, so the parts of a split conversation are hashed incrementally in one task.
    """
    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], newline, t["text"], newline)
    )
    hash_inputs = dict(
        zip(HASH_COLUMNS, (F.array_join(lines, ""), F.col("learned_text")))
    )
    parts_df = decoded_df.select(
        *PART_KEY,
        F.size("turns").alias("n_turns"),
        F.length("learned_text").alias("loss_chars"),
        F.length("formatted").alias("formatted_chars"),
        *(
            F.when(F.col("is_whole"), F.sha2(text, 256)).otherwise(text).alias(name)
            for name, text in hash_inputs.items()
        ),
    )
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(_merge_parts(batches), DIGEST_SCHEMA),
        from_arrow_schema(DIGEST_SCHEMA),
    )


def _merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    rows = (row for batch in batches for row in each_value(batch.to_struct_array()))
    for (conv_id, is_whole), parts in groupby(rows, itemgetter("conv_id", "is_whole")):
        if is_whole:
            yield from parts
            continue
        counts, hashers = Counter(), {name: sha256() for name in HASH_COLUMNS}
        for part in parts:
            counts.update({name: part[name] for name in COUNT_COLUMNS})
            for name, hasher in hashers.items():
                hasher.update(part[name].encode())
        digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
        yield {"conv_id": conv_id, **counts, **digests}


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while batch_rows := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)
