"""Tests that fixed-path outputs hold only the latest rows and never overwrite unmanaged files."""

import pytest

from holdfast.sources.fixed_files import FixedFiles
from tests.support import read_csv_records


@pytest.fixture
def outputs(spark, tmp_path):
    return FixedFiles(spark, str(tmp_path))


def ids(path):
    return [int(row["id"]) for row in read_csv_records(path)]


def test_republish_overwrites_all_rows_and_leaves_no_stale_files(
    spark, outputs, tmp_path
):
    first_df = spark.range(0, 9, numPartitions=3)
    second_df = spark.range(20, 22, numPartitions=1)
    outputs.publish(dict.fromkeys("abc", lambda: first_df), in_parts=["b"])
    assert ids(tmp_path / "a.csv") == ids(tmp_path / "b.csv") == list(range(9))
    outputs.publish(
        dict.fromkeys("ab", lambda: second_df), withdrawn=["c"], in_parts=["b"]
    )

    assert [ids(tmp_path / f"{name}.csv") for name in "abc"] == [[20, 21], [20, 21], []]
    assert (
        outputs.names() == ["a", "b"]
        and outputs.read("b").collect() == second_df.collect()
    )
    visible_files = {
        path.name for path in tmp_path.iterdir() if not path.name.startswith(".")
    }
    assert visible_files == {"a.csv", "b.csv", "c.csv", "_published.json"}


def test_failed_publish_leaves_existing_files_unchanged(spark, outputs, tmp_path):
    outputs.publish({"a": lambda: spark.range(2)})
    failing_df = spark.range(9).selectExpr("int(raise_error('stopped')) AS id")
    with pytest.raises(Exception, match="stopped"):
        outputs.publish({"a": lambda: spark.range(5), "b": lambda: failing_df})
    assert ids(tmp_path / "a.csv") == [0, 1] and not list(tmp_path.glob("_staging*"))


def test_publish_refuses_to_overwrite_unmanaged_file(spark, outputs, tmp_path):
    (tmp_path / "b.csv").write_text("mine")
    with pytest.raises(FileExistsError, match="b.csv was not written by this job"):
        outputs.publish(dict.fromkeys("ab", lambda: spark.range(2)))
    assert [path.read_text() for path in tmp_path.iterdir()] == ["mine"]
