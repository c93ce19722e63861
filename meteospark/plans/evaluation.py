"""Model evaluation jobs based on the prediction log and training run records."""

from pyspark.sql import DataFrame, SparkSession

from meteospark.execution import materialize, run_concurrently, create_session_with_conf
from meteospark.functions.power import TARGETS
from meteospark.functions.values import all_present
from meteospark.operators import run_records, scoring
from meteospark.operators.lookups import broadcast_if_small
from meteospark.operators.ordering import POSITION, sample_evenly_spaced
from meteospark.operators.scoring import PLOT_POINTS
from meteospark.sources.keyed_table import KeyedTable
from meteospark.sources.output import OutputFolder
from meteospark.sources.run_folders import find_runs, read_runs
from meteospark.sources.schemas import METRICS_FILES, PREDICTION_LOG, WEATHER_OBS
from meteospark.sources.tables import find_table_path, read_table, read_tables


def read_log_and_readings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the prediction log and the archive, with actuals for both targets added to the archive."""
    log, archive = read_tables(spark, data_dir, PREDICTION_LOG, WEATHER_OBS)
    return log, scoring.with_actuals(archive)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and R² per model and target over all logged predictions."""
    log, readings = read_log_and_readings(spark, data_dir)
    scored = scoring.unpivot_targets(
        scoring.join_readings(log, readings), ["model_name"]
    )
    return scoring.compute_error_metrics(scored, ["model_name", "target"])


def prediction_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual value, predicted value (clipped at zero) and residual per prediction and target."""
    log, readings = read_log_and_readings(spark, data_dir)
    scored = scoring.unpivot_targets(
        scoring.join_readings(log, readings), ["prediction_id", "model_name", "obs_id"]
    )
    return scoring.with_clipped_residuals(scored).select(
        "prediction_id",
        "target",
        "model_name",
        "obs_id",
        "actual",
        "predicted",
        "residual",
        "was_clipped",
    )


def plot_sample(
    spark: SparkSession, data_dir: str, *, points: int = PLOT_POINTS
) -> DataFrame:
    """Downsample each model's predictions to evenly spaced points for an actual-versus-predicted plot."""
    log, readings = read_log_and_readings(spark, data_dir)
    sample = materialize(
        sample_evenly_spaced(
            log.drop("datetime"), ["model_name"], ["prediction_id"], points
        )
    )
    sampled_readings = readings.join(
        broadcast_if_small(sample.select("obs_id")), "obs_id", "left_semi"
    )
    value_exprs = (
        f"{column} AS {prefix}_{target.name}"
        for target in TARGETS
        for prefix, column in (
            ("actual", target.actual),
            ("predicted", target.predicted),
        )
    )
    joined = sample.join(sampled_readings, "obs_id", "left")
    return joined.selectExpr("prediction_id", "model_name", POSITION, *value_exprs)


def compare_on_common_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models using only the readings scored by all of them, so their metrics are comparable."""
    log, readings = read_log_and_readings(spark, data_dir)
    scored = scoring.unpivot_targets(
        scoring.get_latest_predictions(log).join(readings, "obs_id"),
        ["model_name", "obs_id"],
    )
    return scoring.rank_on_common_rows(
        scored, log.select("model_name").distinct().count()
    )


def best_model_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the model with the lowest RMSE for wind and for solar in each country."""
    log, readings = read_log_and_readings(spark, data_dir)
    joined = scoring.get_latest_predictions(log).join(
        readings.filter(all_present("country")), "obs_id"
    )
    scored = scoring.unpivot_targets(joined, ["country", "model_name"])
    metrics = scoring.compute_error_metrics(
        scored, ["country", "target", "model_name"]
    ).drop("r2_score")
    return scoring.select_best_models(metrics, ["country", "target"]).select(
        "country",
        "target",
        "model_name",
        "rmse",
        "mae",
        "scored_rows",
        "models_compared",
    )


def _read_parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse ``metrics_files``, falling back to the run records in the subfolders of ``data_dir``."""
    spark = create_session_with_conf(spark, run_records.PARSER_SETTINGS)
    if find_table_path(spark, data_dir, METRICS_FILES) is None and (
        runs := find_runs(spark, data_dir)
    ):
        records = read_runs(spark, runs)
    else:
        records = read_table(spark, data_dir, METRICS_FILES, spread=True)
    return materialize(run_records.parse_records(records))


def load_metrics_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new JSON records from all model families into the keyed table ``model_metrics`` and return it.

    Records that are not complete JSON objects with a model type are written to ``unreadable_files``.
    """
    records = _read_parsed_records(spark, data_dir)
    output = OutputFolder.for_job(spark, out_dir, "load_metrics_files")
    table = KeyedTable(spark, output.path("model_metrics"), ["metrics_id", "target"])
    metrics = run_records.explode_target_metrics(records)
    new_metrics = (
        metrics
        if table.version is None
        else metrics.join(table.read(), list(table.key), "left_anti")
    )
    run_concurrently(
        spark,
        lambda: table.apply(new_metrics.selectExpr("*", "'insert' AS change")),
        lambda: output.write_table(
            "unreadable_files", run_records.filter_invalid_records(records)
        ),
    )
    return table.read()


def compare_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank each experiment's saved runs by MAE, RMSE and R², and flag the best model per target.

    Writes ``model_comparison`` and ``unreadable_files``.
    """
    records = _read_parsed_records(spark, data_dir)
    tables = {
        "model_comparison": run_records.compare_runs(records),
        "unreadable_files": run_records.filter_invalid_records(records),
    }
    return OutputFolder.for_job(spark, out_dir, "compare_models").write_tables(tables)[
        "model_comparison"
    ]
