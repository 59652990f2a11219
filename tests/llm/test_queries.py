"""Tests for the named corpus queries and pipeline stages, run on the sample tables."""

from collections import Counter, defaultdict
from functools import partial
from zlib import crc32

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from leadrank.concurrency import run_concurrently
from leadrank.llm import plain_sql
from leadrank.llm.__main__ import get_corpus_queries, main
from leadrank.llm.bounds import ARROW_BATCH_BYTES, ARROW_BATCH_SETTING
from leadrank.llm.stages import drop_near_duplicates
from leadrank.sources.scratch import as_scratch_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_concurrently,
    documents,
    split_words,
)
from tests.support import assert_same_rows

QUERIES = get_corpus_queries()
CONFLICTING_COLUMNS = [
    "score",
    "copies",
    "row",
    "rest",
    "size",
    "component_id",
    "n_removed_lines",
]


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    cases = {name: partial(query, spark, sample_dir) for name, query in QUERIES.items()}
    return collect_concurrently(spark, cases)


@pytest.fixture(scope="module")
def corpus(sample_dir):
    return collect_by_id(pq.read_table(f"{sample_dir}/documents.parquet").to_pylist())


@pytest.fixture(scope="module")
def quality(sample_dir):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    return {row["doc_id"]: row["quality"] for row in labels}


@pytest.fixture(scope="module")
def stages(spark, sample_dir):
    """Return each stage's output for the sample plus edge cases, duplicates and conflicting columns."""
    sample_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    edge_case_df = documents(spark, enumerate(EDGE_CASE_TEXTS, 10**6))
    docs_df = sample_df.union(sample_df.filter("doc_id < 20")).unionByName(
        edge_case_df, allowMissingColumns=True
    )
    docs_df = docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs_df.dtypes
        docs_df = as_scratch_table(stage(spark, docs_df, sample_dir), name)
        assert name == "packing" or docs_df.dtypes == input_dtypes
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("nearest_embeddings", plain_sql.NEAREST_EMBEDDINGS_SQL),
        ("similar_documents", plain_sql.SIMILAR_DOCUMENTS_SQL),
    ],
    ids=["embeddings", "documents"],
)
def test_queries_match_reference_sql(results, sample_dir, name, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        assert_same_rows(results[name], connection.execute(statement).fetchall())


def test_query_results_cover_every_document(results, corpus):
    for name in QUERIES.keys() - {"nearest_embeddings", "packed_pieces"}:
        assert collect_by_id(results[name]).keys() == corpus.keys(), name
    assert {row.doc_id for row in results["packed_pieces"]} == corpus.keys()


def test_cli_runs_query_and_saves_result(spark, sample_dir, results, tmp_path):
    main(["compression_verdicts", "--input", sample_dir, "--save", f"{tmp_path}/saved"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/saved"), results["compression_verdicts"]
    )


def test_held_out_labels_are_predicted(results, quality):
    rows = results["quality_scores"]
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in quality]
    is_correct = [row.predicted == quality[row.doc_id] for row in held_out_rows]
    assert sum(is_correct) >= 0.85 * len(is_correct)


def test_compression_bands_do_not_reject_high_quality_documents(results, quality):
    high_quality_rows = [
        row for row in results["compression_verdicts"] if quality.get(row.doc_id) == 1
    ]
    assert high_quality_rows and all(
        row.kept or row.base_failed for row in high_quality_rows
    )


def test_source_mix_follows_cyclic_weights(results, corpus):
    rows_by_source = defaultdict(list)
    for row in results["source_mix"]:
        assert (
            row.size == len(split_words(corpus[row.doc_id]["text"]))
            and row.taken <= 3 * row.size
        )
        rows_by_source[corpus[row.doc_id]["source"]].append(row)
    normalized_targets = set()
    for weight, (_, rows) in zip(
        (5, 2, 1) * len(rows_by_source), sorted(rows_by_source.items())
    ):
        target = rows[0].target
        limit = 3 * sum(row.size for row in rows)
        assert abs(sum(row.taken for row in rows) - target) < max(
            row.size for row in rows
        )
        assert target <= limit == 3 * rows[0].source_size
        normalized_targets |= {round(target / weight, 6)} if target < limit else set()
    assert len(normalized_targets) == 1
    total_size = sum(row.size for row in results["source_mix"])
    assert sum(rows[0].target for rows in rows_by_source.values()) == pytest.approx(
        total_size
    )


def test_each_stage_transforms_previous_stage_output(stages, corpus, quality):
    filtered, cleaned, deduplicated, mixed, packed = stages.values()
    ids = [{row.doc_id for row in rows} for rows in stages.values()]
    assert ids[0] > ids[1] >= ids[2] > ids[3] == ids[4]
    high_quality_ids = {doc_id for doc_id, label in quality.items() if label}
    assert (
        len(high_quality_ids - ids[0]) <= 0.05 * len(high_quality_ids)
        and quality.keys() - high_quality_ids - ids[0]
    )

    lines = (line for row in deduplicated for line in (row.text or "").split("\n"))
    long_lines = [line for line in lines if len(line) > 60]
    assert len(long_lines) == len(set(long_lines)) and len(deduplicated) == len(ids[2])
    assert all(row.n_chars == len(row.text) for row in cleaned if row.text)
    assert {row[name] for row in filtered + mixed for name in CONFLICTING_COLUMNS} == {
        "extra"
    }

    copies_by_doc = Counter(row.doc_id for row in mixed)
    tokens_by_doc = Counter()
    tokens_by_sequence = Counter()
    for chunk in packed:
        tokens_by_doc[chunk.doc_id] += chunk.length
        tokens_by_sequence[chunk.sequence_id] += chunk.length
    assert (
        1 < max(copies_by_doc.values()) <= 3
        and max(tokens_by_sequence.values()) == 4096
    )
    assert tokens_by_doc == {
        chunk.doc_id: copies_by_doc[chunk.doc_id] * chunk.doc_tokens for chunk in packed
    }


def test_every_stage_handles_empty_input(spark, sample_dir):
    empty_df = spark.read.parquet(f"{sample_dir}/documents.parquet").limit(0)
    stages = [stage for _, stage in corpus_pipeline.STAGES]
    assert not any(
        run_concurrently(
            spark, lambda stage: stage(spark, empty_df, sample_dir).count(), stages
        )
    )


def test_near_duplicate_stage_limits_arrow_batch_size(spark, monkeypatch):
    session, batch_sizes = spark.newSession(), []
    original_setting = session.conf.get(ARROW_BATCH_SETTING)

    def measure_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def fake_jaccard_join(docs_df):
        batch_sizes_df = docs_df.coalesce(1).mapInArrow(
            measure_batch_sizes, "size long"
        )
        batch_sizes.extend(row.size for row in batch_sizes_df.collect())
        return docs_df.select("doc_id", F.col("doc_id").alias("component_id"))

    monkeypatch.setattr("leadrank.llm.stages.jaccard_join", fake_jaccard_join)
    docs_df = session.range(2000).selectExpr(
        "id AS doc_id", "repeat('word ', 1000) AS text"
    )
    drop_near_duplicates(session, docs_df, "")
    assert sum(batch_sizes) > 10_000_000 and max(batch_sizes) < 1.1 * ARROW_BATCH_BYTES
    assert session.conf.get(ARROW_BATCH_SETTING) == original_setting
