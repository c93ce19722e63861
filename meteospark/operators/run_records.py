"""Parse the JSON metrics records of training runs into tables for comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.functions.power import TARGETS
from meteospark.operators.ordering import get_latest_per_key

# Record schema: the top-level numeric fields and the numeric fields of each target's object.
RUN_FIELDS = {"training_rows": "bigint", "testing_rows": "bigint"}
TARGET_FIELDS = {
    "mae": "double",
    "rmse": "double",
    "r2_score": "double",
    "training_time_seconds": "double",
    "best_cv_score": "double",
    "selected_feature_count": "bigint",
}
PARAMETER_OBJECTS = ("best_params", "best_parameters")

# JSON allows duplicate keys, with the last value taking precedence. Spark rejects them without this setting.
PARSER_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# To preserve their formatting, numbers are quoted and prefixed with a marker character that never occurs in text.
_NUMBER_MARKER = "﷐"
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'
_MARKED_NUMBER_PATTERN = f'^{_NUMBER_MARKER}|"{_NUMBER_MARKER}([^"]*)"'


def _json_type(document: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(document, path, "variant"))


def _json_number(document: Column, path: str, data_type: str) -> Column:
    """Extract a JSON number, or null for other types. Spark's cast would also accept strings and booleans."""
    is_number = _json_type(document, path).rlike("^(BIGINT|DOUBLE|DECIMAL)")
    return F.when(is_number, F.try_variant_get(document, path, data_type))


def _format_parameters(document: Column, path: str) -> Column:
    """Format hyperparameters as sorted ``name=value`` pairs, stripping nested estimator prefixes from names."""
    params = F.coalesce(
        *(
            F.try_variant_get(document, f"{path}.{name}", "map<string,string>")
            for name in PARAMETER_OBJECTS
        )
    )

    def normalize_entry(entry: Column) -> Column:
        value = F.coalesce(
            F.regexp_replace(entry.value, _MARKED_NUMBER_PATTERN, "$1"), F.lit("null")
        )
        return F.array(F.regexp_replace(entry.key, "(?s)^.*__", ""), value)

    entries = F.transform(F.map_entries(params), normalize_entry)
    return F.array_join(
        F.transform(F.sort_array(entries), lambda entry: F.array_join(entry, "=")), ","
    )


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Parse ``body`` into ``model_type``, row counts and a ``targets`` array, setting ``reason`` if invalid.

    The session must be configured with ``PARSER_SETTINGS``.
    """
    # Spark's parser stops after the first JSON value. To detect trailing content, append a sentinel that
    # cannot occur in the body: it is parsed as the second element only if the body is exactly one value.
    sentinel = F.md5("body")
    wrapped = F.concat(F.lit("["), "body", F.lit(',"'), sentinel, F.lit('"]'))
    with_quoted_numbers = F.regexp_replace(
        "body", _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"'
    )
    parsed_df = raw_df.withColumns(
        {
            "_json": F.try_parse_json(wrapped),
            "_text": F.try_parse_json(with_quoted_numbers),
        }
    )

    document = F.col("_json")
    reason = F.when(
        ~F.try_variant_get(document, "$[1]", "string").eqNullSafe(sentinel),
        "invalid_json",
    ).when(
        ~_json_type(document, "$[0].model_type").eqNullSafe("STRING"), "no_model_type"
    )

    def extract_metrics(target: str) -> Column:
        path = f"$[0].{target}_model"
        metrics = F.struct(
            F.lit(target).alias("target"),
            *(
                _json_number(document, f"{path}.{name}", dtype).alias(name)
                for name, dtype in TARGET_FIELDS.items()
            ),
            _format_parameters(F.col("_text"), f"$.{target}_model").alias(
                "best_params"
            ),
        )
        return F.when(_json_type(document, path).startswith("OBJECT"), metrics)

    return parsed_df.select(
        *raw_df.columns,
        reason.alias("reason"),
        F.try_variant_get(document, "$[0].model_type", "string").alias("model_type"),
        *(
            _json_number(document, f"$[0].{name}", dtype).alias(name)
            for name, dtype in RUN_FIELDS.items()
        ),
        F.array_compact(
            F.array(*(extract_metrics(target.name) for target in TARGETS))
        ).alias("targets"),
    )


def filter_invalid_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NOT NULL").select(
        "metrics_id", "experiment_id", "written_at", "body", "reason"
    )


def explode_target_metrics(parsed_df: DataFrame) -> DataFrame:
    """Return one row per valid record and target."""
    run_cols = ["experiment_id", "model_type", *RUN_FIELDS]
    exploded_df = parsed_df.filter("reason IS NULL").select(
        "metrics_id", *run_cols, F.inline("targets")
    )
    return exploded_df.select(
        "metrics_id", "target", *run_cols, *TARGET_FIELDS, "best_params"
    )


def compare_runs(parsed_df: DataFrame) -> DataFrame:
    """Rank the latest run of each model type within its experiment and target.

    ``same_split`` is false if the runs' train or test row counts differ or are missing. Each window
    partition holds one row per model type, regardless of how many records an experiment has.
    """
    valid_df = parsed_df.filter("reason IS NULL").drop("body")
    metrics_df = explode_target_metrics(
        get_latest_per_key(valid_df, ["experiment_id", "model_type"], "metrics_id")
    )
    window = Window.partitionBy("experiment_id", "target")

    def rank_by(metric: str, sort_order: Column) -> Column:
        return F.when(
            F.col(metric).isNotNull(), F.rank().over(window.orderBy(sort_order))
        )

    def is_consistent(name: str) -> Column:
        has_no_nulls = F.count(name).over(window) == F.count("*").over(window)
        return has_no_nulls & (F.min(name).over(window) == F.max(name).over(window))

    is_top_ranked = (
        F.row_number().over(window.orderBy(F.asc_nulls_last("rmse"), "model_type")) == 1
    )
    return metrics_df.select(
        "experiment_id",
        "target",
        "model_type",
        "metrics_id",
        "mae",
        "rmse",
        "r2_score",
        rank_by("mae", F.asc_nulls_last("mae")).alias("mae_rank"),
        rank_by("rmse", F.asc_nulls_last("rmse")).alias("rmse_rank"),
        rank_by("r2_score", F.desc_nulls_last("r2_score")).alias("r2_rank"),
        (F.col("rmse").isNotNull() & is_top_ranked).alias("is_best"),
        (is_consistent("training_rows") & is_consistent("testing_rows")).alias(
            "same_split"
        ),
    )
