"""End-to-end tests of the CSV-to-risk-score pipeline and the CLI. All encounters are synthetic."""

import json
import random

import pandas as pd
import pytest
from tests.helpers import assert_same_rows, collect_by_key, macro_auc, values
from wardlight import cli
from wardlight.operators.quality import DataQualityError
from wardlight.plans import end_to_end, features
from wardlight.plans.end_to_end import (
    STAGE_MANIFEST_FILE,
    STAGE_RESULT_TABLES,
    raw_to_risk_scores,
)
from wardlight.sources.csv_files import read_lines


def read_stage_run_ids(folder) -> dict[str, str | None]:
    return {
        stage: (folder / stage).read_json(STAGE_MANIFEST_FILE).get("run")
        for stage in STAGE_RESULT_TABLES
    }


def test_interrupted_run_resumes_from_completed_stages(
    spark, small_dir, folder, monkeypatch
):
    scores = raw_to_risk_scores(spark, small_dir, folder.root).toArrow()
    assert scores.to_pandas()[["p0", "p1", "p2"]].sum(
        axis=1
    ).to_numpy() == pytest.approx(1)
    assert len(scores) == sum(values(folder.read("load/class_balance"), "n"))
    initial_run_ids = read_stage_run_ids(folder)

    def fail_after_partial_write(root) -> None:
        root.write_json("train/model/model.json", {})
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "_train", fail_after_partial_write)
        raw_to_risk_scores(spark, small_dir, folder.root, stage="train")
    with pytest.raises(DataQualityError, match="needs stage train"):
        raw_to_risk_scores(spark, small_dir, folder.root, stage="score")

    assert_same_rows(raw_to_risk_scores(spark, small_dir, folder.root), scores)
    assert [
        s
        for s, run_id in read_stage_run_ids(folder).items()
        if run_id == initial_run_ids[s]
    ] == ["load", "features"]
    with pytest.raises(DataQualityError, match="needs stage load"):
        raw_to_risk_scores(spark, small_dir, folder.root, stage="score", seed=1)


def test_pipeline_meets_minimum_auc_on_test_set(spark, large_dir):
    scores = raw_to_risk_scores(spark, large_dir).toPandas()
    assert (scores.dataset == "train").sum() >= 10_000
    assert macro_auc(scores[scores.dataset == "test"]) >= 0.55


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text("\n".join(map(str, range(1, 2001))))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    lines = collect_by_key(read_lines(small_split_session, str(tmp_path)), "line_no")
    assert {line_no: row.line_text for line_no, row in lines.items()} == {
        line_no: str(line_no) for line_no in range(1, 2001)
    }


def test_cli_prints_or_exports_results(spark, small_dir, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    cli.main(["diagnosis_missing_audit", "--data-dir", small_dir])
    assert "diag_3" in capsys.readouterr().out
    cli.main(
        ["rare_categories", "--data-dir", small_dir, "--export", str(tmp_path / "rare")]
    )
    exported = pd.concat(map(pd.read_csv, (tmp_path / "rare").glob("*.csv")))
    assert (exported.rare_values.map(json.loads).map(len) == exported.n_rare).all()
    with pytest.raises(SystemExit, match="no wardlight job wrote"):
        cli.main(["quality_gates", "--data-dir", small_dir, "--output", str(tmp_path)])
