"""Tests that store commits are atomic and never delete existing files."""

from datetime import date

import pytest

from holdfast.plans.utilities import register_tables
from holdfast.schemas import MissingInputError
from holdfast.sources import dated_log, keyed_table
from holdfast.sources.dated_log import DatePartitionedLog
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.store import Store
from tests.support import assert_same_rows, column, create_dataframe

KEY_VALUE_SCHEMA = {"key": "string", "value": "bigint"}


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def test_new_version_replaces_rows_without_deleting_files(spark, store, tmp_path):
    (tmp_path / "unrelated.txt").write_text("keep me")
    store.publish({"a": spark.range(3), "b": spark.range(1)})
    existing_paths = set(tmp_path.rglob("*"))
    store.publish({"a": spark.range(2)})

    reopened_store = Store(spark, store.path)
    assert (reopened_store.read("a").count(), reopened_store.read("b").count()) == (
        2,
        1,
    )
    assert existing_paths <= set(tmp_path.rglob("*"))


def test_failed_update_is_not_visible(spark, store):
    store.publish({"a": spark.range(3)})
    with pytest.raises(Exception, match="stopped"), store.update(step=2) as draft:
        draft.replace("a", spark.range(9))
        draft.replace(
            "b", spark.range(9).selectExpr("int(raise_error('stopped')) AS id")
        )
    assert store.read("a").count() == 3
    assert "b" not in store and "step" not in store.notes


def test_concurrent_write_conflict_fails_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.update(writer="slow"):
        Store(spark, store.path).note(writer="fast")
    assert store.notes["writer"] == "fast"


def test_reopened_store_finds_latest_version(spark, store):
    for version in range(1, 20):
        store.note(number=version)
        assert Store(spark, store.path).notes["number"] == version


def test_missing_dataset_error_includes_name(store):
    assert store.read_if_present("scores") is None
    with pytest.raises(MissingInputError, match="scores"):
        store.read("scores")


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_edge_case_strings_survive_round_trip(spark, store, file_format):
    texts = [
        None,
        "",
        " padded ",
        "a,b",
        'say "hi"',
        "back\\slash",
        "two\nlines",
        "#1",
        "北湾",
    ]
    df = create_dataframe(spark, [(text, 1) for text in texts], KEY_VALUE_SCHEMA)
    store.publish({"texts": df}, file_format)
    assert_same_rows(store.read("texts"), df)


def test_register_tables_tracks_store_without_overwriting_other_tables(
    spark, tmp_path, caplog
):
    store = Store(spark, f"{tmp_path}/the team's 100% store")
    spark.sql(f"CREATE DATABASE published LOCATION '{tmp_path}/database'")
    for texts in (["old"], [None, "", "a,b", "two\nlines"]):
        df = create_dataframe(spark, [(text, 1) for text in texts], KEY_VALUE_SCHEMA)
        with store.update() as draft:
            draft.replace("01_report", df, "csv")
            KeyedTable("changes", ("key",)).upsert(draft, df)
            draft.folder("model")
        registered_df = register_tables(spark, store.path, "published")
        assert column(registered_df, "table_name") == ["01_report"]
        assert "Not registering changes" in caplog.text
        assert_same_rows(spark.table("published.01_report"), df)

    other_store = Store(spark, f"{tmp_path}/other")
    other_store.publish({"01_report": spark.range(1)})
    with pytest.raises(ValueError, match="does not belong"):
        register_tables(spark, other_store.path, "published")
    assert_same_rows(spark.table("published.01_report"), df)


def test_upserts_match_dict_updates_across_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_PARTS", 2)
    table, expected = KeyedTable("pairs", ("key",)), {}
    for changes in [
        {"a": [1, 2], None: [3], "gone": [None]},
        {"a": [4], "b": [5]},
        {None: [None], "b": [6, 7]},
        {"a": [None], None: [8]},
    ]:
        rows = [(key, value) for key, values in changes.items() for value in values]
        with store.update() as draft:
            upserted_df = table.upsert(
                draft, create_dataframe(spark, rows, KEY_VALUE_SCHEMA), "value IS NULL"
            )
        expected |= changes
        expected_rows = [
            (k, v) for k, values in expected.items() for v in values if v is not None
        ]
        assert_same_rows(
            table.read(store), create_dataframe(spark, expected_rows, KEY_VALUE_SCHEMA)
        )
        assert upserted_df.count() == sum(value is not None for _, value in rows)
        assert len(store.parts("pairs")) <= 2


def test_read_days_prunes_other_partitions(spark, store):
    log = DatePartitionedLog("log")
    days = [date(2024, 1, 1), date(2024, 2, 1)]
    for day in days:
        with store.update() as draft:
            log.append(
                draft,
                create_dataframe(spark, [(day,)], {"activity_date": "date"}),
                [day],
            )
    for version, day in enumerate(days, start=1):
        df = log.read_days(store, [day])
        assert column(df, "activity_date") == [day]
        assert all(f"v00000{version}" in path for path in df.inputFiles())


def test_compaction_bounds_part_count_without_rewriting_large_part(
    spark, store, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_PARTS", 3)
    monkeypatch.setattr(dated_log, "MAX_PARTS_PER_PERIOD", 3)
    table = KeyedTable("keyed", ("id",))
    log = DatePartitionedLog("dated")
    day = date(2024, 1, 1)
    for ids in [range(50_000), *([n] for n in range(5))]:
        df = spark.range(ids[0], ids[-1] + 1).selectExpr(
            "id", f"DATE '{day}' AS activity_date"
        )
        with store.update() as draft:
            table.upsert(draft, df, withdraw_where=str(len(ids) == 1))
            keyed_table.append_with_compaction(draft, "plain", df, ["id"])
            log.append(draft, df, [day])
        assert all(len(store.parts(name)) <= 3 for name in ("keyed", "plain", "dated"))
    assert all("v000001" in store.folders(name)[0] for name in ("keyed", "plain"))
    counts = (
        table.read(store).count(),
        store.read("plain").count(),
        store.read("dated").count(),
    )
    assert counts == (49_995, 50_005, 50_005)
