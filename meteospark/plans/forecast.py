"""End-to-end forecasting pipeline, from the raw feed to model selection and the dashboard table."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteospark.execution import map_concurrently, run_concurrently
from meteospark.functions.power import TARGETS
from meteospark.models import families
from meteospark.models.families import DEFAULT_SETTINGS, FAMILIES
from meteospark.models.linear import LinearModel
from meteospark.models.storage import save_model
from meteospark.models.trees import Settings
from meteospark.operators.serving import daily_potential
from meteospark.plans.cleaning import clean_weather
from meteospark.plans.features import build_features
from meteospark.plans.model_choice import comparison_table
from meteospark.plans.splitting import split_train_test
from meteospark.plans.training import TUNERS
from meteospark.plans.training_run import METRICS, TrainingRun
from meteospark.sources.files import fingerprint
from meteospark.sources.output import OutputFolder, Stage
from meteospark.sources.schemas import MEASURE_LIMITS, WEATHER_CLEAN, WEATHER_FEED
from meteospark.sources.tables import find_tables, read_table


def _train_family(
    run: TrainingRun, family: str, folder: OutputFolder, settings: Settings | None
) -> None:
    spark = folder.spark
    if settings:
        model = families.fit_prepared_families(run.training_set(), [settings])[family]
    else:
        model = LinearModel.fit(run.train)
    predictions, _ = run_concurrently(
        spark,
        lambda: folder.write_table(
            "predictions", families.prediction_table(model, run.test)
        ),
        lambda: save_model(spark, model, folder.path("model")),
    )
    metrics = families.prediction_metrics(predictions)
    folder.write_json(
        "metrics",
        run.record(
            family, {t: {name: metrics[t][name] for name in METRICS} for t in TARGETS}
        ),
    )


def _train_and_compare(
    split: Stage, folder: OutputFolder, settings: Sequence[Settings], tune: bool
) -> None:
    """Train and compare all model families. Each is a separate stage, so a restart reruns only unfinished ones."""
    run = TrainingRun.start(
        folder.spark, split.folder.root, folder.root, "forecast_end_to_end"
    )
    configs_by_family = {
        config.family: config for config in (*DEFAULT_SETTINGS, *settings)
    }

    def train_and_evaluate(family: str) -> dict:
        if tune:
            stage = folder.run_stage(
                family,
                lambda out: TUNERS[family](replace(run, output=out)),
                split,
                "tuned",
            )
        else:
            config = configs_by_family.get(family)
            stage = folder.run_stage(
                family,
                lambda out: _train_family(run, family, out, config),
                split,
                repr(config),
            )
        record = stage.folder.read_json("metrics")
        return {target: record[f"{target.name}_model"] for target in TARGETS}

    metrics = dict(
        zip(FAMILIES, map_concurrently(folder.spark, train_and_evaluate, FAMILIES))
    )
    folder.write_table("model_comparison", comparison_table(run, metrics))


def _build_dashboard(
    clean_folder: OutputFolder, models_folder: OutputFolder, folder: OutputFolder
) -> None:
    best_models = dict(
        models_folder.read_table("model_comparison")
        .filter("is_best")
        .select("target", "model_name")
        .collect()
    )
    df = read_table(folder.spark, clean_folder.root, WEATHER_CLEAN).withColumnRenamed(
        "feed_id", "row_id"
    )
    for target in TARGETS:
        predictions = models_folder.subfolder(best_models[target.name]).read_table(
            "predictions"
        )
        df = df.join(predictions.select("row_id", target.predicted), "row_id")
    model_name = ", ".join(
        f"{target.name}: {best_models[target.name]}" for target in TARGETS
    )
    folder.write_table(
        "daily_potential",
        daily_potential(df.withColumn("model_name", F.lit(model_name))),
    )


def forecast_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Sequence[Settings] = DEFAULT_SETTINGS,
    tune: bool = False,
) -> DataFrame:
    """Clean the feed, build features, split the data, train all four model families and serve the best models.

    The stages write to ``clean``, ``features``, ``split``, ``models`` and ``dashboard``. A rerun with the same
    ``out_dir`` skips completed stages whose input files and settings are unchanged and recomputes the rest.
    With ``tune``, each family runs the hyperparameter search of its ``train_`` job and ``settings`` is ignored.
    Returns the test metrics of all eight models.
    """
    fingerprints = [
        fingerprint(spark, path)
        for path in find_tables(spark, data_dir, WEATHER_FEED, MEASURE_LIMITS)
    ]
    output = OutputFolder.for_job(spark, out_dir, "forecast_end_to_end")
    clean = output.run_stage(
        "clean",
        lambda out: clean_weather(spark, data_dir, out.root),
        inputs=repr(fingerprints),
    )
    features = output.run_stage(
        "features",
        lambda out: build_features(spark, clean.folder.root, out.root),
        clean,
    )
    split = output.run_stage(
        "split",
        lambda out: split_train_test(spark, features.folder.root, out.root),
        features,
    )
    settings_key = "tuned" if tune else repr(list(settings))
    models = output.run_stage(
        "models",
        lambda out: _train_and_compare(split, out, settings, tune),
        split,
        settings_key,
    )
    output.run_stage(
        "dashboard",
        lambda out: _build_dashboard(clean.folder, models.folder, out),
        models,
    )
    return models.folder.read_table("model_comparison").drop("baseline_mae")
