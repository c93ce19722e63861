from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meteospark.errors import MissingInputError
from meteospark.execution import create_small_dataframe
from meteospark.sources.keyed_table import KeyedTable


@pytest.fixture
def rows(spark):
    return lambda **values: create_small_dataframe(
        spark, values.items(), "key string, value int"
    )


def read_as_dict(table: KeyedTable, **filters) -> dict:
    records = table.read(**filters).collect()
    assert len(records) == len(dict(records))
    return dict(records)


def test_apply_handles_upserts_inserts_and_deletes(spark, rows, out):
    table = KeyedTable(spark, str(out), ["key"])
    with pytest.raises(MissingInputError):
        table.read()
    table.upsert(rows(a=1, b=1, c=1))
    for changes in (
        [("b", 2, "upsert"), ("c", 0, "remove"), ("d", 2, "insert")],
        [("c", 3, "insert"), ("d", 0, "remove")],
    ):
        table.apply(
            create_small_dataframe(
                spark, changes, "key string, value int, change string"
            )
        )
    assert (read_as_dict(table), table.version) == ({"a": 1, "b": 2, "c": 3}, 2)
    assert read_as_dict(table, keys=rows(b=0, d=0, x=0).select("key")) == {"b": 2}


def test_upsert_skips_already_committed_versions(spark, rows, out):
    table = KeyedTable(spark, str(out), ["key"])
    for version, value in ((0, 1), (1, 2), (1, 3), (0, 4)):
        table.upsert(rows(a=value), version)
    assert read_as_dict(table) == {"a": 2}


def test_precedence_overrides_write_order(spark, rows, out):
    table = KeyedTable(spark, str(out), ["key"], precedence=["value"])
    table.upsert(rows(a=5, b=5))
    table.upsert(rows(a=4, b=6, c=9))
    table.upsert(rows(c=8))
    assert read_as_dict(table) == {"a": 5, "b": 6, "c": 9}


def test_failed_write_leaves_table_unchanged(spark, rows, out):
    table = KeyedTable(spark, str(out), ["key"])
    table.upsert(rows(a=1))
    failing_df = (
        rows(a=2, b=0)
        .repartition(2)
        .withColumn("value", F.expr("CAST(4 / value AS INT)"))
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.upsert(failing_df)
    assert (read_as_dict(table), table.version) == ({"a": 1}, 0)
    table.upsert(rows(b=2))
    assert read_as_dict(table) == {"a": 1, "b": 2}


def test_compacts_accumulated_changes_into_snapshot(spark, rows, out):
    table = KeyedTable(spark, str(out), ["key"], max_changes=2)
    for value, key in enumerate("abac"):
        table.upsert(rows(**{key: value}))
    assert read_as_dict(table) == {"a": 2, "b": 1, "c": 3}
    assert [Path(path).name.lstrip("0") for path in table.superseded()] == [
        "-snapshot",
        "1-changes",
        "2-changes",
    ]


def test_key_lookups_and_compaction_prune_partitions(spark, rows, out):
    table = KeyedTable(spark, str(out), ["key"], max_changes=2, partition="ascii(key)")
    table.upsert(rows())
    assert read_as_dict(table) == {}
    for values in ({"a": 1, "aa": 1, "b": 1}, {"a": 2}, {"a": 3, "c": 3}):
        table.upsert(rows(**values))
    assert read_as_dict(table) == {"a": 3, "aa": 1, "b": 1, "c": 3}
    assert [path.name for path in out.glob("*3-snapshot/*=*")] == ["table_part=97"]
    assert {
        Path(path).parent.name for path in table.read(keys=rows(b=0)).inputFiles()
    } == {"table_part=98"}
    assert [Path(path).name.lstrip("0") for path in table.superseded()] == [
        "-snapshot",
        "2-changes",
    ]
