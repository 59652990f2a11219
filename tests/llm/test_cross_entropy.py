import math
import random
from collections import Counter
from dataclasses import replace
from itertools import pairwise
from statistics import mean

import pytest
from pyspark.sql import functions as F

from leadrank.llm.cross_entropy import (
    LanguageModelSettings,
    LanguageModelPair,
    cross_entropy_difference,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    ascii_lower,
    collect_by_id,
    collect_concurrently,
    documents,
    generate_text,
    split_words,
)
from tests.support import physical_plan

RNG = random.Random(1)
LANGUAGES = SYLLABLES[:5], SYLLABLES[3:8]
TEXTS = dict(
    enumerate(
        [generate_text(RNG, 150, LANGUAGES[n % 2]) for n in range(40)] + EDGE_CASE_TEXTS
    )
)
TARGET_DOC_IDS = {doc_id for doc_id in range(0, 24, 2)}
UNSEEN_TEXTS = {100: generate_text(RNG, 80, LANGUAGES[0]), 101: "never seen before"}

# Low broadcast and per-task lookup limits force vocabulary sharding and shard replication.
SETTINGS = LanguageModelSettings(max_words=120, prior=20, lookups_per_task=60)


def brute_force_losses(doc_id, text):
    """Return a text's target and background losses, using leave-one-out for training documents."""
    word_counts = Counter(
        word
        for target_id in TARGET_DOC_IDS
        for word in split_words(ascii_lower(TEXTS[target_id]))
    )
    vocabulary = {word for word, n in word_counts.items() if n >= SETTINGS.min_count}
    assert len(vocabulary) > SETTINGS.max_words

    def get_bigrams(doc_text):
        tokens = [
            word if word in vocabulary else None
            for word in split_words(ascii_lower(doc_text))
        ]
        return list(pairwise(["", *tokens, ""]))

    target_size = sum(
        len(get_bigrams(TEXTS[target_id])) for target_id in TARGET_DOC_IDS
    )
    losses = []
    for train_ids in (TARGET_DOC_IDS, TEXTS):
        bigram_counts = Counter(
            bigram for train_id in train_ids for bigram in get_bigrams(TEXTS[train_id])
        )
        unigram_counts = Counter(word for _, word in bigram_counts.elements())
        held_out_counts = Counter(get_bigrams(text) if doc_id in train_ids else [])
        scale = target_size / bigram_counts.total()
        token_losses = []
        for bigram in get_bigrams(text):
            unigram_prob = (scale * unigram_counts[bigram[1]] + 1) / (
                target_size + len(vocabulary) + 2
            )
            numerator = (
                scale * (bigram_counts[bigram] - held_out_counts[bigram])
                + SETTINGS.prior * unigram_prob
            )
            denominator = (
                scale * (unigram_counts[bigram[0]] - held_out_counts[bigram])
                + SETTINGS.prior
            )
            token_losses.append(-math.log2(numerator / denominator))
        losses.append(mean(token_losses))
    return losses


@pytest.fixture(scope="module")
def results(spark):
    corpus_df = documents(
        spark, [*TEXTS.items(), (None, "no id")], ["score", "shard", "in_target"]
    )
    in_target = F.when(F.col("doc_id").isin(*TARGET_DOC_IDS), True)

    def score_seen_and_unseen():
        models = LanguageModelPair.fit(corpus_df, in_target, SETTINGS)
        return models.score(corpus_df, in_target).union(
            models.score(documents(spark, UNSEEN_TEXTS.items()))
        )

    def score_with_broadcast_limit(n_words):
        return cross_entropy_difference(
            corpus_df, in_target, replace(SETTINGS, max_words=n_words)
        )

    duplicates_df = documents(spark, [(1, "a b a"), (1, "a b a"), (2, "b " * 200_000)])
    return collect_concurrently(
        spark,
        {
            "scores": score_seen_and_unseen,
            "all sharded": lambda: score_with_broadcast_limit(0),
            "all broadcast": lambda: score_with_broadcast_limit(10_000),
            "no target": lambda: cross_entropy_difference(duplicates_df, F.lit(False)),
            "no rows": lambda: cross_entropy_difference(
                documents(spark, []), F.lit(True)
            ),
        },
    )


def test_losses_match_brute_force(results):
    scores = collect_by_id(results["scores"])
    assert set(scores) == set(TEXTS | UNSEEN_TEXTS)
    for doc_id, text in (TEXTS | UNSEEN_TEXTS).items():
        target_loss, background_loss = brute_force_losses(doc_id, text)
        expected = (
            doc_id,
            len(split_words(text)) + 1,
            target_loss,
            background_loss,
            target_loss - background_loss,
        )
        assert scores[doc_id] == pytest.approx(expected, abs=1e-4)


def test_scores_are_independent_of_broadcast_limit(results):
    baseline = collect_by_id(row for row in results["scores"] if row.doc_id in TEXTS)
    assert (
        collect_by_id(results["all sharded"])
        == baseline
        == collect_by_id(results["all broadcast"])
    )


def test_in_domain_texts_outside_target_set_score_lower(results):
    scores = collect_by_id(results["scores"])
    in_domain, out_of_domain = (
        [scores[n].score for n in range(start, 40, 2)] for start in (24, 1)
    )
    assert max(in_domain) < 0 < min(out_of_domain)


def test_empty_target_scores_zero_and_duplicate_ids_are_aggregated(results):
    assert sorted(
        (row.doc_id, row.n_tokens, row.score) for row in results["no target"]
    ) == [
        (1, 8, 0),
        (2, 200_001, 0),
    ]
    assert results["no rows"] == []


def test_rare_word_join_avoids_shuffle(spread_out):
    models = LanguageModelPair.fit(
        documents(spread_out, TEXTS.items()), F.lit(True), SETTINGS
    )
    plan = physical_plan(models.fitted)
    assert "Join" in plan and "Exchange" not in plan
    assert not [
        table
        for table in spread_out.catalog.listTables()
        if table.name.startswith("scratch_")
    ]
