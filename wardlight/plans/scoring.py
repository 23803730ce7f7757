"""Jobs that score encounters and explain each prediction for clinicians."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.probabilities import confidence, readmission_score
from wardlight.models.coefficients import explain_logistic
from wardlight.models.feature_sets import (
    clinical_features,
    scoring_features,
    training_table,
)
from wardlight.models.learners import Forest, Learner, Logistic
from wardlight.models.linear import LinearModel
from wardlight.models.risk_model import RiskModel
from wardlight.models.shapley import explain_trees
from wardlight.operators.cohort import get_labelled_encounters
from wardlight.operators.triage import CASE_COLUMNS, select_representative_cases
from wardlight.plans.feature_tables import read_encoded_sets
from wardlight.plans.ingestion import store_current_stays
from wardlight.schema import ENCOUNTER_ID, PROBABILITY_COLUMNS
from wardlight.session import checkpoint, repartition_if_small
from wardlight.sources.folder import Folder
from wardlight.sources.tables import read_table, read_test, read_train


def score_saved_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every test encounter with the saved linear model, and write the ``scores`` table."""
    model = LinearModel.from_table(read_table(spark, data_dir, "model_weights"))
    scores_df = model.score(read_test(spark, data_dir)).select(
        ENCOUNTER_ID,
        *PROBABILITY_COLUMNS,
        "predicted",
        (F.col("p1") + F.col("p2")).alias("readmission_score"),
    )
    return Folder.for_job(spark, "scores", output).write("scores", scores_df)


def explain_linear_predictions(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the saved linear model's top feature contributions for each test prediction.

    Contributions are relative to the training feature means. Positive values favour the predicted
    class.
    """
    model = LinearModel.from_table(read_table(spark, data_dir, "model_weights"))
    scored_df = model.score(
        repartition_if_small(read_test(spark, data_dir), ENCOUNTER_ID)
    )
    contributions_df = model.explain(
        scored_df, model.background(read_train(spark, data_dir)), top
    )
    return contributions_df.select(
        ENCOUNTER_ID, "driver_rank", "predicted", "term", "contribution"
    )


def score_trained_model(
    spark: SparkSession, data_dir: str, model_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Score every test encounter with a model saved by a training, selection or tuning job.

    A model trained on stored encoded tables requires the same ``features_dir`` used in training.
    """
    model = RiskModel.load(Folder(spark, model_dir))
    if features_dir:
        return model.predict(read_encoded_sets(Folder(spark, features_dir))[1])
    return model.predict(scoring_features(read_test(spark, data_dir)))


def score_new_deliveries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Score the latest version of each ingested encounter, and flag likely readmissions.

    Uses the model in ``model_dir``, which can be any model trained on the clinical features. If
    omitted, a logistic model is trained on the training encounters and saved as ``model``. Writes
    the ``scores`` table, and writes invalid files and lines to ``quarantined_*``.
    """
    folder = Folder.for_job(spark, "delivery-scores", output)
    model, _ = _load_or_train_model(folder, data_dir, model_dir, Logistic())
    encounters_df = store_current_stays(
        folder, read_table(spark, data_dir, "extract_lines")
    )
    scores_df = model.predict(
        clinical_features(encounters_df, "file_id", "line_no")
    ).select(
        ENCOUNTER_ID,
        "file_id",
        "line_no",
        "label",
        *PROBABILITY_COLUMNS,
        "predicted",
        readmission_score().alias("readmission_score"),
        (readmission_score() >= threshold).alias("is_flagged"),
    )
    return folder.write("scores", scores_df)


def tree_attribution(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
    top: int = 10,
) -> DataFrame:
    """Return a tree model's top Shapley contributions for each test prediction.

    Loads a random forest or boosted model from ``model_dir``. If omitted, a forest is trained and
    saved as ``model``. Forest contributions are to the predicted class probability; boosted model
    contributions are in log odds. Writes the ``attributions`` table.
    """
    folder = Folder.for_job(spark, "tree-attribution", output)
    model, model_folder = _load_or_train_model(folder, data_dir, model_dir, Forest())
    vectors_df = model.design.transform(scoring_features(read_test(spark, data_dir)))
    scored_df = model.predict_vectors(vectors_df).select(
        ENCOUNTER_ID, "predicted", "features"
    )
    contributions_df = explain_trees(scored_df, model, model_folder, top)
    columns = [ENCOUNTER_ID, "driver_rank", "predicted", "feature", "contribution"]
    return folder.write("attributions", contributions_df.select(*columns))


def explain_representative_cases(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
    top: int = 10,
) -> DataFrame:
    """Explain the most confident correct, least confident and most confident wrong predictions.

    Cases are selected from the test set. Loads the model from ``model_dir``, or trains a logistic
    model if omitted. Logistic contributions are relative to the mean of all labelled training
    encounters; tree model contributions are Shapley values.
    """
    folder = Folder.for_job(spark, "cases", output)
    model, model_folder = _load_or_train_model(folder, data_dir, model_dir, Logistic())
    test = get_labelled_encounters(read_test(spark, data_dir))
    scored_df = model.predict(scoring_features(test)).withColumn(
        "confidence", confidence()
    )
    selected_df = select_representative_cases(
        checkpoint(scored_df.drop(*PROBABILITY_COLUMNS)), by=[]
    )
    selected_df = checkpoint(selected_df.select(*CASE_COLUMNS))
    encounters_df = test.filter(
        F.col(ENCOUNTER_ID).isin([row[ENCOUNTER_ID] for row in selected_df.collect()])
    )
    vectors_df = model.design.transform(clinical_features(encounters_df)).select(
        ENCOUNTER_ID, "features"
    )
    cases_df = vectors_df.join(F.broadcast(selected_df), ENCOUNTER_ID).select(
        *CASE_COLUMNS, "features"
    )
    if not isinstance(model.learner, Logistic):
        return explain_trees(cases_df, model, model_folder, top)
    background_df = get_labelled_encounters(read_train(spark, data_dir))
    return explain_logistic(cases_df, model, clinical_features(background_df), top)


def _load_or_train_model(
    folder: Folder, data_dir: str, model_dir: str | None, default: Learner
) -> tuple[RiskModel, Folder]:
    """Load the model from ``model_dir`` or train ``default``; return the model and its folder."""
    model_folder = Folder(folder.spark, model_dir) if model_dir else folder / "model"
    if not model_dir:
        train = training_table(clinical_features(read_train(folder.spark, data_dir)))
        RiskModel.fit(train, default).save(model_folder)
    return RiskModel.load(model_folder), model_folder
