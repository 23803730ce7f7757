"""Resumable pipeline from raw CSV extracts to risk scores.

Each stage reads the persisted output of upstream stages, writes to its own subfolder and then writes
a manifest. The manifest records the stage's inputs, so it is invalidated when the extracts, the
parameters or an upstream stage change.
"""

import json
import logging
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlight.models.feature_sets import training_table
from wardlight.models.learners import Logistic
from wardlight.models.risk_model import RiskModel
from wardlight.operators import quality
from wardlight.operators.cohort import TEST, TRAIN, union_train_test
from wardlight.plans.feature_tables import encode_sets, read_encoded_sets
from wardlight.plans.ingestion import split_deliveries
from wardlight.schema import ENCOUNTER_ID, PROBABILITY_COLUMNS
from wardlight.sources.folder import Folder
from wardlight.sources.tables import read_table

log = logging.getLogger(__name__)

STAGE_MANIFEST_FILE = "receipt.json"

# Stages in execution order, each mapped to its result table.
STAGE_RESULT_TABLES = {
    "load": "class_balance",
    "features": "feature_layout",
    "train": "top_features",
    "score": "scores",
}


def raw_to_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stage: str | None = None,
    test_share: float = 0.2,
    seed: int = 42,
    min_frequency: int = 1,
) -> DataFrame:
    """Load, split and encode the encounters, train the logistic model and score every encounter.

    Completed stages in ``output`` are reused and partially written ones are rerun. Passing ``stage``
    (load, features, train or score) reruns only that stage and returns its result table.
    """
    if stage is not None and stage not in STAGE_RESULT_TABLES:
        raise ValueError(
            f"Unknown stage {stage!r}; choose from {', '.join(STAGE_RESULT_TABLES)}."
        )
    root = Folder.for_job(spark, "risk-scores", output)
    lines_df = read_table(spark, data_dir, "extract_lines")
    input_fingerprint = Folder(spark, data_dir).fingerprint("extract_lines.parquet")
    stages = {
        "load": (
            partial(split_deliveries, root / "load", lines_df, test_share, seed),
            {
                "deliveries": [str(data_dir), *input_fingerprint],
                "test_share": test_share,
                "seed": seed,
            },
        ),
        "features": (
            partial(_run_encoding_stage, root, min_frequency),
            {"min_frequency": min_frequency},
        ),
        "train": (partial(_train, root), {}),
        "score": (partial(_score, root), {}),
    }
    run_id = None
    for name, (run_stage, params) in stages.items():
        folder = root / name
        stage_inputs = {**params, "previous_stage": run_id}
        run_id = None if name == stage else _get_completed_run_id(folder, stage_inputs)
        if run_id:
            log.info("Reusing the finished stage %s.", name)
        elif stage not in (None, name):
            raise quality.DataQualityError(
                f"Stage {stage} needs stage {name} to finish first."
            )
        else:
            folder.write_json(STAGE_MANIFEST_FILE, {})
            run_stage()
            run_id = uuid.uuid4().hex
            folder.write_json(
                STAGE_MANIFEST_FILE, {"run": run_id, "made_from": stage_inputs}
            )
        if name == stage:
            break
    return folder.read(STAGE_RESULT_TABLES[name])


def _get_completed_run_id(folder: Folder, made_from: dict) -> str | None:
    """Return the ID of the run that completed this stage with the same inputs, or None."""
    try:
        manifest = (
            folder.read_json(STAGE_MANIFEST_FILE)
            if folder.has(STAGE_MANIFEST_FILE)
            else {}
        )
    except json.JSONDecodeError:
        return None
    return manifest["run"] if manifest.get("made_from") == made_from else None


def _run_encoding_stage(root: Folder, min_frequency: int) -> None:
    load_folder = root / "load"
    encode_sets(
        load_folder.read(TRAIN),
        load_folder.read(TEST),
        root / "features",
        min_frequency,
    )


def _train(root: Folder) -> None:
    train_df, _ = read_encoded_sets(root / "features")
    model = RiskModel.fit(training_table(train_df), Logistic())
    model.save(root / "train" / "model")
    (root / "train").write("top_features", model.top_features(root.spark))


def _score(root: Folder) -> None:
    features_df = union_train_test(*read_encoded_sets(root / "features"))
    scores_df = RiskModel.load(root / "train" / "model").predict(features_df)
    columns = [ENCOUNTER_ID, "dataset", "label", *PROBABILITY_COLUMNS, "predicted"]
    (root / "score").write("scores", scores_df.select(*columns))
