"""Pack tokenized documents into training sequences using minimum bin slack.

``tokenize_and_split`` splits documents into tokenized pieces, ``assign_sequences`` assigns each
piece to a sequence, and ``build_sequences`` concatenates the token ids. Assignment needs only the
lengths, so token ids are shuffled only when the sequences themselves are needed.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from leadrank.llm.bin_slack import pack_bins
from leadrank.llm.text import filter_valid_doc_ids, iter_text_blocks
from leadrank.llm.tokens import (
    TOKEN_ID_DTYPE,
    TextEncoder,
    TokenizerFile,
    serialize_token_ids,
)
from leadrank.operators.ordering import with_row_number
from leadrank.sources.scratch import as_scratch_table

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 2
WORD_BPE = TokenizerFile("word_bpe_49k.json", word_wise=True)

# Larger encoding batches have a lower proportion of previously unseen words.
ENCODING_BYTES = 32 << 20

PIECE_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "start", "length", "doc_tokens"), pa.int64())
    | {"ids": pa.binary()}
)
SLOTS_TYPE = pa.struct(
    {
        name: pa.int64()
        for name in ("first_piece", "first_sequence", "n_sequences", "offset")
    }
)


def tokenize_and_split(
    documents: DataFrame,
    tokenizer: TokenizerFile = WORD_BPE,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Each piece has its ``doc_id``, its ``start`` in the document, its ``length``, the document's
    ``doc_tokens``, and its ``ids`` as little-endian 32-bit integers; other input columns are
    ignored. A null or empty text produces only ``end_id``. Duplicate rows are not deduplicated,
    rows with a null ``doc_id`` are dropped, and empty input produces empty output.
    """
    tokenizer_broadcast = tokenizer.broadcast(documents.sparkSession)
    end_bytes = serialize_token_ids([end_id])
    bytes_per_token = TOKEN_ID_DTYPE.itemsize

    def split_document(doc_id: int, ids: bytes) -> Iterator[tuple]:
        n_tokens = len(ids) // bytes_per_token
        for start in range(0, n_tokens, capacity):
            piece = ids[start * bytes_per_token : (start + capacity) * bytes_per_token]
            yield doc_id, start, len(piece) // bytes_per_token, n_tokens, piece

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for encoding_batch in iter_text_blocks(batches, ENCODING_BYTES):
            encoder = encoder or TextEncoder(
                tokenizer_broadcast.value, tokenizer.word_wise
            )
            encoded = encoder.encode(encoding_batch["text"])
            for block in iter_text_blocks([encoding_batch]):
                tokenized_docs = (
                    (doc_id, next(encoded) + end_bytes)
                    for doc_id in block["doc_id"].to_pylist()
                )
                pieces = [
                    piece
                    for document in tokenized_docs
                    for piece in split_document(*document)
                ]
                yield pa.record_batch(list(zip(*pieces)), PIECE_SCHEMA)

    text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    texts = filter_valid_doc_ids(documents).select("doc_id", text)
    return texts.mapInArrow(tokenize_batches, from_arrow_schema(PIECE_SCHEMA))


def assign_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, seed: int = 0
) -> DataFrame:
    """Add a zero-based ``sequence_id`` and a contiguous ``offset`` to every piece.

    Pieces must have ``doc_id``, ``start`` and a ``length`` between 1 and ``capacity``. Other
    columns are passed through; existing ``sequence_id`` and ``offset`` columns are overwritten.
    Only the length histogram is collected to the driver. Pieces of equal length fill the planned
    slots in seeded random order, round-robin across sequences, which puts duplicates of a piece in
    different sequences wherever the plan allows it.
    """
    materialized = as_scratch_table(pieces.drop("sequence_id", "offset"), "pieces")
    length = F.col("length")
    histogram = dict(
        materialized.groupBy(F.when(length.between(1, capacity), length))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces are empty or longer than {capacity} tokens"
        )
    # Safe to broadcast: one row per length, so at most ``capacity`` rows.
    plan = F.broadcast(
        materialized.sparkSession.createDataFrame(
            _allocate_slots_by_length(histogram, capacity)
        )
    )

    piece_key = [F.col("piece.doc_id"), F.col("piece.start")]
    nested = materialized.select("length", F.struct("*").alias("piece"))
    numbered = with_row_number(
        nested, "number", [F.xxhash64(*piece_key, F.lit(seed)), *piece_key], ["length"]
    )
    candidate_slots = F.filter(
        "slots", lambda slots: slots["first_piece"] < F.col("number")
    )
    assigned = numbered.join(plan, "length").withColumn(
        "slots", F.element_at(candidate_slots, -1)
    )
    slot_index = F.col("number") - 1 - F.col("slots.first_piece")
    n_sequences = F.col("slots.n_sequences")
    return assigned.select(
        "piece.*",
        (F.col("slots.first_sequence") + slot_index % n_sequences).alias("sequence_id"),
        (F.col("slots.offset") + F.floor(slot_index / n_sequences) * length).alias(
            "offset"
        ),
    )


def build_sequences(
    assigned_pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pad_id: int = 0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, ``n_tokens`` and ``pieces``.

    A sequence has at most ``capacity`` pieces, which bounds the group size. ``keep`` lists
    additional columns to include with each piece.
    """
    piece_struct = F.struct("offset", "doc_id", "start", "length", *keep, "ids")
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece_struct)).alias("pieces"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        F.rpad(
            ids,
            capacity * TOKEN_ID_DTYPE.itemsize,
            F.lit(serialize_token_ids([pad_id])),
        ).alias("ids"),
        "n_tokens",
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _allocate_slots_by_length(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Return the sequence ranges allocated to each piece length, in piece order."""
    slots = defaultdict(list)
    assigned_counts = Counter()
    first_sequence = 0
    for bin_pattern, n_sequences in pack_bins(histogram, capacity):
        offset = 0
        for length, count in sorted(bin_pattern.items(), reverse=True):
            slots[length].append(
                (assigned_counts[length], first_sequence, n_sequences, offset)
            )
            assigned_counts[length] += count * n_sequences
            offset += count * length
        first_sequence += n_sequences
    return pa.table(
        {
            "length": pa.array(list(slots), pa.int64()),
            "slots": pa.array(list(slots.values()), pa.list_(SLOTS_TYPE)),
        }
    )
