"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Two bigram models are fitted: one on the target documents and one on all documents. So that scores
reflect only differences in language, the models share their vocabulary and smoothing, and the
background counts are scaled down to the size of the target instead of being sampled.

    p(word | previous) = (count(previous, word) + prior * p(word)) / (count(previous) + prior)

All vocabulary words and corpus bigrams are stored in sharded tables that grow with the corpus.
Only the most frequent (hot) words are broadcast. Each block of documents looks up its remaining
words in the shards, and its bigrams are then shuffled to the shards for scoring.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadrank.llm.arrays import sum_by_key
from leadrank.llm.bounds import collect_most_frequent
from leadrank.llm.shards import (
    ENTRIES_PER_SHARD,
    SHARD_SCHEMA,
    gather,
    pack_columns,
    reduce_by_shard,
    cogroup_by_shard,
    scatter,
    shard_count,
    assign_shards,
    unpack_columns,
)
from leadrank.llm.text import (
    each_value,
    filter_valid_doc_ids,
    iter_text_blocks,
    encode_utf8,
    hash_windows,
    hash_words,
)
from leadrank.sources.scratch import as_bucketed_table, as_scratch_table

# Token ids for the document boundary, out-of-vocabulary words and the first vocabulary word.
BOUNDARY, UNKNOWN, FIRST_WORD = 0, 1, 2

# Losses are summed as fixed-point integers so that the total does not depend on task order.
UNITS_PER_BIT = 1 << 16

TYPICAL_WORD_BYTES = 6

# Each task processes one bucket of blocks, which holds about as many words as this many shards.
SHARDS_PER_BUCKET = 4

# Bigrams of two broadcast tokens get a compact id-based key. Others use a hash with this bit set.
SIGN_BIT = np.iinfo(np.int64).min


@dataclass(frozen=True)
class LanguageModelSettings:
    """Settings shared by the target and background models.

    Attributes:
        min_count: Minimum count in the target for a word to be included in the vocabulary.
        max_words: Maximum number of words to broadcast. The rest of the vocabulary is looked up
            in shards. Does not affect the scores.
        prior: Weight of the unigram model within each context, as a pseudo-count.
        lookups_per_task: Bigram shards that receive more lookups than this are replicated.
    """

    min_count: int = 2
    max_words: int = 500_000
    prior: float = 200.0
    lookups_per_task: int = 2 * ENTRIES_PER_SHARD


class Vocabulary(NamedTuple):
    """The broadcast part of the vocabulary, with totals for the full vocabulary.

    Attributes:
        words: The hashes of the most frequent words.
        counts: Each broadcast token's count, with one row for the target and one for the background.
        totals: The number of tokens in the target and in the background.
        n_distinct: The number of distinct tokens, including those that are not broadcast.
    """

    words: pd.Index
    counts: np.ndarray
    totals: np.ndarray
    n_distinct: int

    def encode(self, texts: pa.RecordBatch) -> pa.RecordBatch:
        """Encode a block of texts as one row. ``other`` words get ids after the broadcast ones."""
        doc_hashes = _hash_lowercase_words(texts["text"])
        words = np.concatenate(doc_hashes)
        n_words = np.array([len(hashes) for hashes in doc_hashes])
        tokens = self.words.get_indexer(words) + FIRST_WORD
        is_missing = tokens < FIRST_WORD
        other_words, other_idx = np.unique_inverse(words[is_missing])
        tokens[is_missing] = self.counts.shape[1] + other_idx
        doc_id = texts["doc_id"].to_numpy()
        in_target = texts["in_target"].to_numpy()
        return pa.record_batch(
            {
                "documents": [pack_columns(doc_id, in_target, n_words)],
                # The first column is delta-encoded, which would inflate the ids, so pass zeros.
                "tokens": [pack_columns(np.zeros_like(tokens), tokens)],
                "other": [pack_columns(other_words)],
            }
        )

    def loss(
        self,
        model: int,
        context_count: np.ndarray,
        word_count: np.ndarray,
        bigram_count: np.ndarray,
        prior: float,
    ) -> np.ndarray:
        """Compute each bigram's loss in bits from a model's context, word and bigram counts."""
        target_size = self.totals[0]
        scale = target_size / max(self.totals[model], 1)
        unigram_prob = (scale * word_count + 1) / (target_size + self.n_distinct)
        return -np.log2(
            (scale * bigram_count + prior * unigram_prob)
            / (scale * context_count + prior)
        )


class EncodedBlock:
    """A block of encoded documents, with the hash and counts of every token they contain."""

    def __init__(self, row: dict, vocabulary: Vocabulary) -> None:
        self.doc_id, self.in_target, self.n_words = unpack_columns(row["documents"], 3)
        self.n_hot = vocabulary.counts.shape[1]
        rare_words = (
            unpack_columns(row["rare"], 4)
            if row["rare"]
            else np.empty((4, 0), np.int64)
        )
        self.hashes = np.r_[
            BOUNDARY, UNKNOWN, vocabulary.words.to_numpy(), rare_words[1]
        ]
        self.counts = np.hstack([vocabulary.counts, rare_words[2:]])

        raw_ids = unpack_columns(row["tokens"], 2)[1]
        id_map = np.arange(raw_ids.max(initial=0) + 1)
        id_map[self.n_hot :] = UNKNOWN
        id_map[self.n_hot + rare_words[0]] = self.n_hot + np.arange(rare_words.shape[1])
        self.tokens = np.insert(
            id_map[raw_ids], np.r_[0, np.cumsum(self.n_words)], BOUNDARY
        )

        context_ids = self.tokens[:-1]
        word_ids = self.tokens[1:]
        hashed_keys = hash_windows(self.hashes[self.tokens], 2) | SIGN_BIT
        both_hot = np.maximum(context_ids, word_ids) < self.n_hot
        self.keys = np.where(both_hot, context_ids * self.n_hot + word_ids, hashed_keys)

    def bigrams(self) -> list[np.ndarray]:
        """Return each text's bigram keys: one per word, plus one for the closing boundary."""
        return np.split(self.keys, np.cumsum(self.n_words + 1))[:-1]

    def word_counts(self, hashed_keys: np.ndarray) -> np.ndarray:
        """Return target and background counts for each key's first token, then for its second."""
        positions = np.flatnonzero(self.keys < 0)
        positions = positions[np.argsort(self.keys[positions])]
        idx = positions[np.searchsorted(self.keys[positions], hashed_keys)]
        return np.vstack(
            [self.counts[:, self.tokens[idx]], self.counts[:, self.tokens[idx + 1]]]
        )


@dataclass(frozen=True)
class LanguageModelPair:
    """A target and a background bigram model.

    ``vocabulary`` holds the fields of a ``Vocabulary``, ``rare_words`` the sharded remainder of the
    vocabulary, if any, and ``bigrams`` one row of counts per shard. ``fitted`` holds the training
    documents as encoded blocks.
    """

    vocabulary: Broadcast[tuple]
    rare_words: DataFrame | None
    bigrams: DataFrame
    fitted: DataFrame
    n_shards: int
    settings: LanguageModelSettings

    @classmethod
    def fit(
        cls, documents: DataFrame, in_target: Column, settings: LanguageModelSettings
    ) -> LanguageModelPair:
        """Fit the background model on all documents and the target model on those ``in_target``."""
        texts = _prepare_texts(documents, in_target)
        n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
        n_shards = shard_count(n_bytes // TYPICAL_WORD_BYTES)
        vocabulary, rare_words = _build_vocabulary(texts, n_shards, settings)
        broadcast_vocab = texts.sparkSession.sparkContext.broadcast(tuple(vocabulary))
        blocks = _encode(texts, broadcast_vocab, rare_words, n_shards)

        def count_bigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_blocks(batches, broadcast_vocab):
                yield _partial_counts(block.bigrams(), block.in_target, n_shards)

        def merge_counts(shard: int, *entries: np.ndarray) -> pa.RecordBatch:
            keys, target, background = sum_by_key(*entries)
            counts = pack_columns(keys, target, background)
            return pa.record_batch(
                {"shard": [shard], "entries": [counts], "n": [background.sum()]}
            )

        partial_counts = blocks.mapInArrow(count_bigrams, SHARD_SCHEMA)
        bigram_counts = reduce_by_shard(
            partial_counts, 3, merge_counts, f"{SHARD_SCHEMA}, n long"
        )
        bigrams = as_scratch_table(bigram_counts, "bigrams")
        return cls(broadcast_vocab, rare_words, bigrams, blocks, n_shards, settings)

    def score(self, documents: DataFrame, in_target: Column | None = None) -> DataFrame:
        """Return each document's ``n_tokens``, both mean losses in bits and their difference.

        When scoring the training documents, pass ``in_target`` again for leave-one-out scoring.
        This excludes a document's own occurrences of each bigram, so they cannot bias its score.
        """
        texts = _prepare_texts(
            documents, F.lit(False) if in_target is None else in_target
        )
        blocks = _encode(texts, self.vocabulary, self.rare_words, self.n_shards)
        return self._score(blocks, leave_out=in_target is not None)

    def score_fitted(self) -> DataFrame:
        """Compute ``score`` for all training documents without re-reading the input."""
        return self._score(self.fitted, leave_out=True)

    def _score(self, blocks: DataFrame, leave_out: bool) -> DataFrame:
        n_replicas = F.ceil(F.col("n") / self.settings.lookups_per_task)
        replica_counts = np.ones(self.n_shards, np.int64)
        for shard, count in (
            self.bigrams.where(n_replicas > 1).select("shard", n_replicas).collect()
        ):
            replica_counts[shard] = count
        last_replica_id = F.col("shard") + (n_replicas - 1) * self.n_shards
        replica_ids = F.explode(
            F.sequence("shard", last_replica_id, F.lit(self.n_shards))
        )
        replicas = self.bigrams.select(replica_ids.alias("shard"), "entries")

        cogrouped = (
            self._lookups(blocks, replica_counts)
            .groupBy("shard")
            .cogroup(replicas.groupBy("shard"))
        )
        losses = cogrouped.applyInArrow(self._losses(leave_out), SHARD_SCHEMA)
        totals = reduce_by_shard(
            losses,
            4,
            _sum_losses,
            "doc_id long, n_tokens long, target long, background long",
        )
        denominator = F.col("n_tokens") * UNITS_PER_BIT
        return totals.select(
            "doc_id",
            "n_tokens",
            (F.col("target") / denominator).alias("target_loss"),
            (F.col("background") / denominator).alias("background_loss"),
            ((F.col("target") - F.col("background")) / denominator).alias("score"),
        )

    def _lookups(self, blocks: DataFrame, replica_counts: np.ndarray) -> DataFrame:
        """Route each document's distinct bigrams to one replica of their shard.

        Bigrams with ``hashed`` keys are emitted in separate rows that include their word counts.
        """
        broadcast_vocab = self.vocabulary
        n_shards = self.n_shards

        def build_lookups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_blocks(batches, broadcast_vocab):
                keys, counts = zip(*map(np.unique_counts, block.bigrams()))
                doc_id, in_target = _repeat_per_key(
                    block.doc_id, keys
                ), _repeat_per_key(block.in_target, keys)
                keys, counts = np.concatenate(keys), np.concatenate(counts)
                shard = assign_shards(keys, n_shards)
                shard += n_shards * assign_shards(doc_id, replica_counts[shard])
                for is_hashed, mask in ((False, keys >= 0), (True, keys < 0)):
                    entries = [
                        column[mask]
                        for column in (shard, doc_id, keys, counts, in_target)
                    ]
                    rows = scatter(
                        *entries, *(block.word_counts(keys[mask]) if is_hashed else ())
                    )
                    yield rows.append_column("hashed", pa.repeat(is_hashed, len(rows)))

        return blocks.mapInArrow(build_lookups, f"{SHARD_SCHEMA}, hashed boolean")

    def _losses(self, leave_out: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
        """Build the function that computes partial per-document losses for one shard's lookups."""
        broadcast_vocab = self.vocabulary
        n_shards = self.n_shards
        prior = self.settings.prior

        def score_shard(lookups: pa.Table, bigrams: pa.Table) -> pa.Table:
            vocabulary = Vocabulary(*broadcast_vocab.value)
            stored_keys, *stored_counts = gather(bigrams, 3)
            key_index = pd.Index(stored_keys)
            partial_losses = []
            for is_hashed, n_columns in ((False, 4), (True, 8)):
                columns = gather(
                    lookups.filter(pc.equal(lookups["hashed"], is_hashed)), n_columns
                )
                doc_id, keys, occurrences, in_target, *unigram_counts = columns
                key_idx = key_index.get_indexer(keys)
                own_counts = occurrences * leave_out
                losses = []
                for model, held_out in enumerate((own_counts * in_target, own_counts)):
                    if is_hashed:
                        context_count, word_count = unigram_counts[model::2]
                    else:
                        counts = vocabulary.counts[model]
                        context_count, word_count = (
                            counts[ids] for ids in np.divmod(keys, len(counts))
                        )
                    bigram_count = (
                        np.append(stored_counts[model], 0)[key_idx] - held_out
                    )
                    bits = vocabulary.loss(
                        model, context_count - held_out, word_count, bigram_count, prior
                    )
                    losses.append(
                        np.rint(bits * occurrences * UNITS_PER_BIT).astype(np.int64)
                    )
                partial_losses.append([doc_id, occurrences, *losses])
            sums = sum_by_key(*map(np.concatenate, zip(*partial_losses)))
            return pa.Table.from_batches(
                [scatter(assign_shards(sums[0], n_shards), *sums)]
            )

        return score_shard


def cross_entropy_difference(
    documents: DataFrame,
    in_target: Column,
    settings: LanguageModelSettings = LanguageModelSettings(),
) -> DataFrame:
    """Fit both models and score every document. A lower ``score`` means closer to the target.

    Returns ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score``; other
    input columns are ignored. Only ASCII letters are lowercased. End-of-document counts as a token,
    so null or empty text has one token and a finite score. A null ``in_target`` is treated as
    false, and all scores are 0 if there are no target documents. Rows without a ``doc_id`` are
    dropped. Rows sharing one are all counted in a single result row. Empty input returns no rows.
    """
    return LanguageModelPair.fit(documents, in_target, settings).score_fitted()


def _prepare_texts(documents: DataFrame, in_target: Column) -> DataFrame:
    target_flag = F.coalesce(in_target, F.lit(False)).cast("long")
    return filter_valid_doc_ids(documents).select(
        "doc_id", encode_utf8("text").alias("text"), target_flag.alias("in_target")
    )


def _hash_lowercase_words(texts: pa.Array) -> list[np.ndarray]:
    return [hash_words(text.lower().split()) for text in each_value(texts)]


def _repeat_per_key(values: np.ndarray, keys: list[np.ndarray]) -> np.ndarray:
    """Repeat each document's value once for each of its keys."""
    return np.repeat(values, [len(doc_keys) for doc_keys in keys])


def _partial_counts(
    keys: list[np.ndarray], in_target: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Compute a block's target and background counts for each key, partitioned by shard."""
    target_flags = _repeat_per_key(in_target, keys)
    counts = sum_by_key(np.concatenate(keys), target_flags, np.ones_like(target_flags))
    return scatter(assign_shards(counts[0], n_shards), *counts)


def _build_vocabulary(
    texts: DataFrame, n_shards: int, settings: LanguageModelSettings
) -> tuple[Vocabulary, DataFrame | None]:
    """Return the part of the vocabulary to broadcast and the sharded remainder, if any."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            in_target = block["in_target"].to_numpy()
            yield _partial_counts(
                _hash_lowercase_words(block["text"]), in_target, n_shards
            )

    def merge_counts(shard: int, *entries: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            sum_by_key(*entries), names=["word", "target", "background"]
        )

    def shard_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [column.to_numpy() for column in batch.columns]
            yield scatter(assign_shards(columns[0], n_shards), *columns)

    def collect_sums(df: DataFrame, *columns: Column | str) -> np.ndarray:
        return np.array([total or 0 for total in df.agg(*map(F.sum, columns)).first()])

    partial_counts = texts.mapInArrow(count_words, SHARD_SCHEMA)
    words = as_scratch_table(
        reduce_by_shard(
            partial_counts, 3, merge_counts, "word long, target long, background long"
        ),
        "words",
    )
    vocab_words = words.where(F.col("target") >= settings.min_count)
    hot_words = collect_most_frequent(vocab_words, "target", settings.max_words)
    hot_words = hot_words.sort_by([("target", "descending"), ("word", "ascending")])
    hot_counts = np.array(
        [hot_words[model].to_numpy() for model in ("target", "background")]
    )
    n_texts = collect_sums(texts, "in_target", F.lit(1))
    n_words = collect_sums(words, "target", "background")
    vocab_size, *n_known_tokens = collect_sums(
        vocab_words, F.lit(1), "target", "background"
    )
    vocabulary = Vocabulary(
        words=pd.Index(hot_words["word"].to_numpy()),
        counts=np.column_stack([n_texts, n_words - n_known_tokens, hot_counts]),
        totals=n_texts + n_words,
        n_distinct=FIRST_WORD + int(vocab_size),
    )
    if vocab_size == len(hot_words):
        return vocabulary, None
    rare_words = (
        vocab_words.where(F.col("target") < int(hot_counts[0, -1]))
        if len(hot_words)
        else vocab_words
    )
    return vocabulary, rare_words.mapInArrow(shard_words, SHARD_SCHEMA)


def _encode(
    texts: DataFrame,
    broadcast_vocab: Broadcast[tuple],
    rare_words: DataFrame | None,
    n_shards: int,
) -> DataFrame:
    """Encode each block of texts as one row, joined with the ``rare_words`` that it contains.

    Lookups are deduplicated per block, so even a very common word cannot skew its shard. Blocks and
    lookup results are bucketed identically, so later passes over the blocks need no shuffle.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(
            Vocabulary(*broadcast_vocab.value).encode, iter_text_blocks(batches)
        )

    def build_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, packed_words in zip(
                each_value(batch["block"]), each_value(batch["other"])
            ):
                (words,) = unpack_columns(packed_words, 1)
                source_location = np.full_like(words, block_id), np.arange(len(words))
                yield scatter(assign_shards(words, n_shards), words, *source_location)

    def resolve_lookups(
        requests: np.ndarray, vocab_entries: np.ndarray
    ) -> pa.RecordBatch:
        match_idx = pd.Index(vocab_entries[0]).get_indexer(requests[0])
        _, block_id, word_idx = requests[:, match_idx >= 0]
        return scatter(block_id, word_idx, *vocab_entries[:, match_idx[match_idx >= 0]])

    def pack_matches(block_id: int, *entries: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"block": [block_id], "rare": [pack_columns(*entries)]})

    encoded = texts.mapInArrow(
        encode_blocks, "documents binary, tokens binary, other binary"
    )
    if rare_words is None:
        blocks = as_scratch_table(encoded.drop("other"), "ids")
        return blocks.withColumn("rare", F.lit(None).cast("binary"))
    bucket_spec = "block", n_shards // SHARDS_PER_BUCKET
    with_block_ids = encoded.withColumn("block", F.monotonically_increasing_id())
    blocks = as_bucketed_table(with_block_ids, "ids", *bucket_spec)
    lookups = blocks.select("block", "other").mapInArrow(build_lookups, SHARD_SCHEMA)
    matches = cogroup_by_shard(
        lookups, rare_words, (3, 3), resolve_lookups, SHARD_SCHEMA
    )
    packed_matches = reduce_by_shard(
        matches, 4, pack_matches, "block long, rare binary"
    )
    rare_by_block = as_bucketed_table(packed_matches, "rare-words", *bucket_spec)
    return blocks.join(rare_by_block, "block", "left").select(
        "documents", "tokens", "rare"
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], broadcast_vocab: Broadcast[tuple]
) -> Iterator[EncodedBlock]:
    vocabulary = Vocabulary(*broadcast_vocab.value)
    for batch in batches:
        for row in each_value(batch.to_struct_array()):
            yield EncodedBlock(row, vocabulary)


def _sum_losses(shard: int, *entries: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        sum_by_key(*entries), names=["doc_id", "n_tokens", "target", "background"]
    )
