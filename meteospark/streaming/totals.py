"""Running totals stored directly in the serving table.

No state store is needed, so keys are never evicted and late rows are never dropped. Each batch is
aggregated independently, and only the affected keys are read and written.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteospark.execution import materialize
from meteospark.sources.keyed_table import KeyedTable


def add_to_totals(
    table: KeyedTable,
    totals: DataFrame,
    batch_id: int,
    derived_columns: Mapping[str, Column] | None = None,
) -> None:
    """Add a batch's ``totals`` (one row per key) to the running totals and recompute ``derived_columns``."""
    if table.has(batch_id):
        return
    if table.version is not None:
        totals = materialize(totals)
        value_columns = [name for name in totals.columns if name not in table.key]
        previous_totals = table.read(keys=totals.select(*table.key)).select(
            *table.key, F.struct(*value_columns).alias("_earlier")
        )
        totals = totals.join(previous_totals, list(table.key), "left").selectExpr(
            *table.key,
            *(
                f"{name} + coalesce(_earlier.{name}, 0) AS {name}"
                for name in value_columns
            ),
        )
    table.upsert(totals.withColumns(dict(derived_columns or {})), batch_id)
