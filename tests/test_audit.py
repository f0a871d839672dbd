import json
from unittest import mock

from barwright.plans.audit.repair import repair_delivered_bars
from barwright.plans.audit.validation import (
    metadata_repairs,
    read_published,
    repair_delivery_metadata,
)
from tests.examples import DELIVERY, STEM, make_delivered_rows
from tests.files import list_visible_files
from tests.tables import collect_records, collect_tuples


def test_repair_changes_only_invalid_metadata_and_is_idempotent(
    spark, awkward_dir, out
):
    repairs = {
        row["delivery_id"]: row
        for row in collect_records(
            repair_delivery_metadata(spark, awkward_dir, str(out))
        )
    }
    published = read_published(spark, awkward_dir)
    repaired_df = spark.read.parquet(f"{out}/repaired_files")
    assert {row["action"] for row in repairs.values()} == {"create", "update"}

    rewritten_files = collect_records(repaired_df.exceptAll(published.stored))
    assert sorted(file["delivery_id"] for file in rewritten_files) == sorted(repairs)
    assert published.stored.exceptAll(repaired_df).count() == sum(
        row["action"] == "update" for row in repairs.values()
    )
    for file in rewritten_files:
        assert file["size_bytes"] == len(file["content"].encode())
        assert (
            json.loads(file["content"])["total_rows"]
            == repairs[file["delivery_id"]]["total_rows"]
        )

    assert metadata_repairs(published._replace(stored=repaired_df)).isEmpty()


def test_writes_repaired_files_without_driver_side_renames(spark, tables, out):
    lines = [("2024-01-08T00:00:00Z", {}), ("2024-01-08T00:02:00Z", {})]
    rows = [
        row
        for delivery_id in range(1, 41)
        for row in make_delivered_rows(*lines, delivery_id=delivery_id)
    ]
    with mock.patch("barwright.sources.textfiles.rename_files") as rename_files:
        repaired_df = repair_delivered_bars(
            spark, tables(deliveries=[DELIVERY] * 40, delivered_bars=rows), str(out)
        )
    rename_files.assert_not_called()
    action_counts = collect_tuples(
        repaired_df.groupBy("line_no", "action").count(), "line_no"
    )
    assert action_counts == [(1, "kept", 40), (2, "added", 40), (3, "kept", 40)]
    assert sum(path.name.startswith(STEM) for path in list_visible_files(out)) == 160
