"""Serving tables for the dashboard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteospark.execution import materialize
from meteospark.functions.power import TARGETS
from meteospark.functions.values import all_present, clip_at_zero
from meteospark.operators.lookups import join_lookup
from meteospark.operators.scoring import select_best_models, unpivot_targets
from meteospark.sources.schemas import LOCATION_KEY

KEY_WEATHER_COLUMNS = ("temperature_celsius", "wind_kph", "uv_index", "cloud")


def daily_potential(predictions_df: DataFrame, wind_weight: float = 0.5) -> DataFrame:
    """Average predicted potential and weather per ``model_name``, ``country`` and ``last_updated`` date.

    Wind and solar have different units, so each is min-max scaled to [0, 1] per model before
    ``overall_potential`` is computed as their weighted average.
    """
    valid_df = predictions_df.filter(
        all_present("country", "last_updated", *(t.predicted for t in TARGETS))
    )
    daily_df = materialize(
        valid_df.groupBy(
            "model_name",
            "country",
            F.col("last_updated").cast("date").alias("obs_date"),
        ).agg(
            F.count("*").alias("readings"),
            *(
                F.avg(clip_at_zero(F.col(t.predicted))).alias(f"predicted_{t.name}")
                for t in TARGETS
            ),
            *(F.avg(name).alias(f"mean_{name}") for name in KEY_WEATHER_COLUMNS),
        )
    )
    ranges_df = daily_df.groupBy("model_name").agg(
        *(F.min(f"predicted_{t.name}").alias(f"_min_{t.name}") for t in TARGETS),
        *(F.max(f"predicted_{t.name}").alias(f"_max_{t.name}") for t in TARGETS),
    )

    def min_max_scale(target: str) -> Column:
        low = F.col(f"_min_{target}")
        high = F.col(f"_max_{target}")
        return F.coalesce(
            F.try_divide(F.col(f"predicted_{target}") - low, high - low), F.lit(0.0)
        )

    overall_potential = wind_weight * min_max_scale("wind") + (
        1 - wind_weight
    ) * min_max_scale("solar")
    return join_lookup(daily_df, ranges_df, ["model_name"]).select(
        "model_name",
        "country",
        "obs_date",
        "readings",
        *(f"predicted_{target.name}" for target in TARGETS),
        overall_potential.alias("overall_potential"),
        *(f"mean_{name}" for name in KEY_WEATHER_COLUMNS),
    )


def latest_forecasts(df: DataFrame) -> DataFrame:
    """Return the latest forecast per target and location from the model with the lowest RMSE on that target.

    A single aggregation computes each model's errors and latest forecasts, so the input is scanned once.
    """
    scored_df = unpivot_targets(
        df,
        ["model_name", *LOCATION_KEY, "last_updated", "obs_id", *KEY_WEATHER_COLUMNS],
    )
    error = F.col("actual") - F.col("predicted")
    forecast = F.struct(
        F.col("last_updated").alias("datetime"),
        "obs_id",
        "predicted",
        *KEY_WEATHER_COLUMNS,
    )
    summary_df = materialize(
        scored_df.filter(all_present("predicted"))
        .groupBy("target", "model_name", *LOCATION_KEY)
        .agg(
            F.sum(error * error).alias("squared_error"),
            F.count(error).alias("scored_rows"),
            F.max(F.when(all_present(*LOCATION_KEY, "last_updated"), forecast)).alias(
                "latest"
            ),
        )
    )
    rmse_df = (
        summary_df.filter("scored_rows > 0")
        .groupBy("target", "model_name")
        .agg(F.sqrt(F.sum("squared_error") / F.sum("scored_rows")).alias("rmse"))
    )
    best_df = join_lookup(
        summary_df,
        select_best_models(rmse_df, ["target"]),
        ["target", "model_name"],
        "left_semi",
    )
    return best_df.filter(all_present("latest")).select(
        "target",
        *LOCATION_KEY,
        "model_name",
        "latest.obs_id",
        "latest.datetime",
        clip_at_zero(F.col("latest.predicted")).alias("predicted"),
        *(f"latest.{name}" for name in KEY_WEATHER_COLUMNS),
    )
