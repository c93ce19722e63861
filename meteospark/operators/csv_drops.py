"""Parse and validate raw CSV landing files, stored as one row per line: ``file_id``, ``line_no``, ``line_text``.

Every file has its own header, so lines are joined to their file's header and parsed in parallel across
partitions. A file never has to be collected into a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteospark.functions.csv_text import (
    is_decimal_number,
    is_missing_number,
    is_whole_number,
    split_fields,
)
from meteospark.functions.times import parse_reading_time
from meteospark.operators.lookups import Lookup
from meteospark.sources.schemas import (
    MEASURES,
    WEATHER_COLUMNS,
    WEATHER_TEXT_COLUMNS,
    csv_header,
)

_HEADER_LINE = 1
_REQUIRED_HEADERS = [csv_header(name) for name in WEATHER_COLUMNS]
_COLUMN_POSITIONS = {
    name: f"places[{index}]" for index, name in enumerate(WEATHER_COLUMNS)
}


def _field_sql(column: str) -> str:
    """Return SQL that extracts a weather column's raw text, or null if the header or line lacks it."""
    return f"get(fields, {_COLUMN_POSITIONS[column]})"


def _numeric_fields() -> Column:
    return F.expr(f"array({', '.join(map(_field_sql, MEASURES))})")


def _matches_header_width() -> Column:
    return F.coalesce(F.array_size("fields") == F.col("width"), F.lit(False))


def _parse_time_field() -> Column:
    return parse_reading_time(F.expr(_field_sql("last_updated")))


class CsvLandingFiles:
    """Lines from weather CSV files, each joined to its file's header."""

    def __init__(self, lines_df: DataFrame):
        required_names = F.lit(_REQUIRED_HEADERS)
        header_names = F.col("names")
        headers_df = lines_df.filter(F.col("line_no") == _HEADER_LINE).select(
            "file_id", split_fields(F.col("line_text")).alias("names")
        )
        layout_cols = {
            "width": F.array_size(header_names),
            "places": F.transform(
                required_names,
                lambda name: (F.array_position(header_names, name) - 1).cast("int"),
            ),
            "usable": F.array_size(F.array_except(required_names, header_names)) == 0,
        }
        self._headers = headers_df
        layout_lookup = Lookup(
            headers_df.withColumns(layout_cols).drop("names"), ["file_id"]
        )
        self._lines = layout_lookup.join_to(
            lines_df.withColumn("fields", split_fields(F.col("line_text")))
        )
        self._data = self._lines.filter(F.col("line_no") != _HEADER_LINE)

    @staticmethod
    def _line_fault() -> Column:
        numbers_valid = F.forall(
            _numeric_fields(),
            lambda text: is_missing_number(text) | is_decimal_number(text),
        )
        return (
            F.when(F.col("fields").isNull(), "open_quote")
            .when(~_matches_header_width(), "wrong_field_count")
            .when(_parse_time_field().isNull(), "unreadable_time")
            .when(~numbers_valid, "bad_number")
        )

    def readings(self) -> DataFrame:
        """Parse valid lines into typed weather readings, keeping their ``file_id``."""
        valid_df = self._data.filter(F.col("usable") & self._line_fault().isNull())
        numeric_values = F.transform(
            _numeric_fields(),
            lambda text: F.when(~is_missing_number(text), text.cast("double")),
        )
        typed_cols = {
            name: F.expr(f"get(numbers, {index})")
            for index, name in enumerate(MEASURES)
        }
        typed_cols |= {
            name: F.expr(f"nullif({_field_sql(name)}, '')")
            for name in WEATHER_TEXT_COLUMNS
        } | {"last_updated": _parse_time_field()}
        columns = (typed_cols[name].alias(name) for name in WEATHER_COLUMNS)
        return valid_df.withColumn("numbers", numeric_values).select(
            "file_id", *columns
        )

    def rejected_lines(self) -> DataFrame:
        """Return malformed lines and all lines of files without a valid header, with a rejection ``reason``."""
        reason = (
            F.when(F.col("width").isNull(), "file_without_header")
            .when(~F.col("usable"), "file_lacks_columns")
            .when(F.col("line_no") != _HEADER_LINE, self._line_fault())
        )
        checked_df = self._lines.select(
            "file_id", "line_no", "line_text", reason.alias("reason")
        )
        return checked_df.filter("reason IS NOT NULL")

    def audit(self) -> DataFrame:
        """Report each file's missing columns, extra columns and malformed line counts."""
        is_data = F.col("line_no") != _HEADER_LINE
        has_time_column = F.expr(f"{_COLUMN_POSITIONS['last_updated']} >= 0")
        counts_df = self._lines.groupBy("file_id").agg(
            F.count_if(is_data).alias("data_lines"),
            F.count_if(is_data & ~_matches_header_width()).alias("wrong_width_lines"),
            F.count_if(
                is_data
                & _matches_header_width()
                & has_time_column
                & _parse_time_field().isNull()
            ).alias("bad_time_lines"),
        )
        required_names = F.lit(_REQUIRED_HEADERS)
        header_names = F.coalesce("names", F.array())
        audit_df = counts_df.join(self._headers, "file_id", "left").select(
            "file_id",
            F.array_sort(F.array_except(required_names, header_names)).alias(
                "missing_columns"
            ),
            F.array_sort(F.array_except(header_names, required_names)).alias(
                "extra_columns"
            ),
            *counts_df.columns[1:],
        )
        error_count = (
            F.array_size("missing_columns")
            + F.col("wrong_width_lines")
            + F.col("bad_time_lines")
        )
        return audit_df.withColumn("passed", error_count == 0)

    def inferred_types(self) -> DataFrame:
        """Infer the narrowest type (bigint, double or string) that fits every value, per file and column."""
        text = F.col("col")
        is_missing = is_missing_number(text)
        fields_df = self._data.filter(_matches_header_width()).select(
            "file_id", F.posexplode("fields")
        )
        column_stats_df = fields_df.groupBy("file_id", "pos").agg(
            F.bool_and(is_whole_number(text)).alias("whole"),
            F.bool_and(is_missing | is_decimal_number(text)).alias("decimal"),
            F.count_if(is_missing).alias("missing_count"),
        )
        inferred_type = (
            F.when(F.col("whole"), "bigint")
            .when(F.col("decimal"), "double")
            .otherwise("string")
        )
        return column_stats_df.join(self._headers, "file_id").select(
            "file_id",
            (F.col("pos") + 1).alias("column_position"),
            F.get("names", F.col("pos")).alias("column_name"),
            inferred_type.alias("inferred_type"),
            "missing_count",
        )
