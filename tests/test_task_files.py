"""Delivery files written and read directly in executor tasks match those from Spark's built-in writer and reader."""

from unittest import mock

import pytest
from pyspark.sql.functions import col

from barwright.functions import clock
from barwright.functions.measures import MEASURES
from barwright.plans.publishing.issuing import (
    CHECKS,
    check_deliveries,
    write_deliveries,
)
from barwright.plans.publishing.requested import publish_requested_datasets
from barwright.session import materialize
from barwright.sources import taskfiles
from barwright.sources.deliverables import Deliverables
from barwright.sources.tables import create_small_table
from tests.compare import assert_same_rows
from tests.examples import at_minute
from tests.files import read_file_contents, list_visible_files
from tests.tables import make_quote, collect_tuples


@pytest.fixture
def due(spark):
    rows = [
        ("1", "A/B", "../A B", 1, "Süd", "note", 1),
        ("-2", "CCCDDD", "CCCDDD", 0, "vendor", "note", 1),
    ]
    schema = "id STRING, pair STRING, stem STRING, n_gaps BIGINT, source STRING, note STRING, interval_minutes INT"
    return materialize(create_small_table(spark, rows, schema))


def write_sample_deliveries(files, pending_df):
    step = col("step")
    columns = {
        "ts": clock.minute_to_timestamp(step),
        "missing_bar": step < col("n_gaps"),
        **dict.fromkeys(MEASURES, step / 8),
    }
    bars_df = pending_df.crossJoin(files.spark.range(3000).toDF("step")).withColumns(
        columns
    )
    return write_deliveries(
        files, pending_df, bars_df, bars_df.filter("missing_bar").select("id", "ts")
    )


def test_task_io_matches_spark_writer_and_detects_corruption(spark, due, tmp_path, out):
    out.mkdir()
    files = Deliverables(spark, str(out), key="id").in_tasks(due)
    with mock.patch.object(taskfiles, "BLOCK_CHARS", 1000):
        task_result = write_sample_deliveries(files, due)
    spark_result = write_sample_deliveries(
        Deliverables(spark, str(tmp_path / "plain"), key="id"), due
    )
    assert read_file_contents(out) == read_file_contents(tmp_path / "plain")
    assert_same_rows(task_result.listed, spark_result.listed)
    assert collect_tuples(task_result.checked, "id") == collect_tuples(
        spark_result.checked, "id"
    )

    # Simulate corruption by swapping two CSV header columns and deleting a metadata file.
    (csv_path,), (metadata_path,) = list_visible_files(
        out / "bars" / "id=1"
    ), list_visible_files(out / "metadata" / "id=-2")
    csv_path.write_text(csv_path.read_text().replace("open,high", "high,open"))
    metadata_path.unlink()
    checks_df = check_deliveries(task_result.listed, files).select("id", *CHECKS)
    assert collect_tuples(checks_df, "id") == [
        ("-2", False, False, True, False),
        ("1", True, True, False, False),
    ]
    with pytest.raises(Exception, match="does not conform"):
        files.read_bars().collect()


def test_hadoop_only_filesystem_falls_back_to_spark_io(spark, due, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.deliveries.link./out", tmp_path.as_uri()
    )
    files = Deliverables(spark, "viewfs://deliveries/out", key="id")
    assert files.in_tasks(due) is files


def test_driver_does_not_list_or_rename_request_files(spark, tables, out):
    request = {
        "pair": "AAABBB",
        "interval_minutes": 1,
        "side": "bid",
        "start_ts": at_minute(0),
        "end_ts": at_minute(9),
    }
    data_dir = tables(
        fx_quotes=[make_quote(at_minute(0), 1.0), make_quote(at_minute(2), 4.0)],
        extract_requests=[request] * 40,
    )
    with mock.patch("barwright.sources.textfiles.rename_files") as rename_files:
        result_df = publish_requested_datasets(spark, data_dir, str(out))
    rename_files.assert_not_called()
    assert [path for path in result_df.inputFiles() if "request_id=" in path] == []
    assert (
        collect_tuples(result_df.select("total_rows", "mean_close", "gap_lines"))
        == [(3, 2.0, 1)] * 40
    )
    assert (
        sum(path.name.startswith("AAABBB_1m") for path in list_visible_files(out))
        == 160
    )
