import json
from pathlib import Path

import pytest

from leadrank import cli
from leadrank.jobs import streams
from leadrank.plans.catalog import discover_queries
from leadrank.sources.outputs import CALL_LIST, Outputs
from tests.support import (
    TODAY,
    assert_same_rows,
    collect_by_lead,
    days_ago,
    document,
    table,
)


def list_parquet_files(base_dir, table_name):
    return set(Path(base_dir, table_name).rglob("*.parquet"))


def run_command(*args):
    cli.main([str(arg) for arg in args])


def test_daily_pipeline_runs_end_to_end_with_saved_model(
    spark, awkward_dir, tmp_path, capsys
):
    input_args = ["--input", awkward_dir, "--date", TODAY]
    model_args = ["--model", tmp_path / "model"]
    fast_settings = json.dumps({"max_rounds": 5, "folds": 2, "max_depth": 2})
    run_command(
        "train",
        *input_args,
        *model_args,
        "--fit-vocabulary",
        99,
        "--settings",
        fast_settings,
    )
    run_command("evaluate", *input_args, *model_args)
    run_command(
        "daily-with-model",
        *input_args,
        *model_args,
        "--output",
        tmp_path,
        "--model-version",
        "v2",
    )
    run_command("export", "--output", tmp_path, "--date", TODAY)
    run_command("sync-queue", "--output", tmp_path, "--date", TODAY)

    thresholds_json, metrics_json, export_dir, changes_path = (
        capsys.readouterr().out.splitlines()
    )
    call_list = Outputs(spark, str(tmp_path)).dated(CALL_LIST).read(TODAY).collect()
    assert json.loads(metrics_json)["auroc"] >= 0.5
    assert {row.model_version for row in call_list} == {"v2"}
    assert (
        min(row.propensity_score for row in call_list)
        >= json.loads(thresholds_json)["t90"]
    )
    assert list(Path(export_dir).glob("*.csv"))
    assert spark.read.parquet(changes_path).count() == len(call_list)


def test_crm_sync_rejects_unpublished_date(spark, tmp_path):
    with pytest.raises(SystemExit, match=f"nothing for {TODAY}"):
        run_command("sync-queue", "--output", tmp_path, "--date", TODAY)


def test_feature_tables_can_be_backfilled(spark, sample_dir, tmp_path):
    path_args = ["--input", sample_dir, "--output", tmp_path]
    run_command("features", *path_args, "--since", days_ago(1), "--date", TODAY)
    assert len(list(tmp_path.glob("*/score_date=*"))) == 4 * 2


def test_queries_can_be_listed_and_run_for_other_dates(
    spark, sample_dir, tmp_path, capsys
):
    run_command("queries")
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    input_args = ["--input", sample_dir, "--date", days_ago(3), "--days", 2]
    run_command("query", "scoring_coverage", *input_args, "--save", tmp_path / "q")
    saved_df = spark.read.parquet(f"{tmp_path}/q").select("score_date")
    assert_same_rows(saved_df, [(days_ago(4),), (days_ago(3),)])


def test_stream_ingests_new_files_since_last_run(spark, empty_dir, tmp_path):
    path_args = ["--input", empty_dir, "--output", tmp_path, "--landing", tmp_path]
    for lead_id in "ab":
        incoming_df = table(spark, "raw_predictions", [(document(lead_id, 0.5),)])
        incoming_df.write.parquet(f"{tmp_path}/raw_predictions/{lead_id}")
        run_command("stream", "staged-scores", *path_args)
    stored_df = streams.staged_scores(Outputs(spark, str(tmp_path))).stored()
    assert set(collect_by_lead(stored_df)) == {"a", "b"}
