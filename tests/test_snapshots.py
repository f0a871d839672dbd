import pytest

from barwright.sources.snapshots import Snapshot
from barwright.sources.tables import create_small_table
from tests.tables import collect_tuples


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_table(spark, values, "month STRING, n INT")


def test_readers_have_snapshot_isolation(spark, rows, out):
    writer = Snapshot(spark, str(out))
    writer.replace("a", rows(("01", 1)))
    writer.commit(step="first")
    first_version_df = Snapshot(spark, str(out)).read("a")

    writer.replace("a", rows(("01", 2)))
    writer.append("b", rows(("01", 3)))
    assert collect_tuples(writer.read("a")) == [("01", 2)]
    assert "b" not in Snapshot(spark, str(out))
    assert collect_tuples(Snapshot(spark, str(out)).read("a")) == [("01", 1)]

    writer.commit()
    latest = Snapshot(spark, str(out))
    assert (collect_tuples(latest.read("a")), collect_tuples(latest.read("b"))) == (
        [("01", 2)],
        [("01", 3)],
    )
    assert (latest.version, latest.notes) == (2, {"step": "first"})
    assert collect_tuples(first_version_df) == [("01", 1)]
    assert [path.rpartition("-")[0] for path in latest.unused_writes()] == [
        "a/write=v1"
    ]


def test_partitions_support_replace_truncate_append_and_compact(spark, rows, out):
    snapshot = Snapshot(spark, str(out))
    snapshot.replace("t", rows(("01", 1), ("02", 2), ("03", 3)), ["month"])
    january_writes = snapshot.partitions("t")["month=01"]
    snapshot.replace(
        "t", rows(("02", 20)), ["month"], partitions=["month=02", "month=03"]
    )
    snapshot.append("t", rows(("02", 21)), ["month"])
    assert collect_tuples(snapshot.read("t", ["month=02", "month=09"]), "n") == [
        ("02", 20),
        ("02", 21),
    ]

    snapshot.compact("t")
    assert collect_tuples(snapshot.read("t"), "n") == [
        ("01", 1),
        ("02", 20),
        ("02", 21),
    ]
    assert snapshot.partitions("t")["month=01"] == january_writes
    assert len(snapshot.partitions("t")["month=02"]) == 1


def test_concurrent_writer_cannot_overwrite_a_commit(spark, out):
    first = Snapshot(spark, str(out))
    second = Snapshot(spark, str(out))
    first.commit(writer="first")
    with pytest.raises(FileExistsError):
        second.commit(writer="second")
    assert Snapshot(spark, str(out)).notes == {"writer": "first"}


def test_snapshot_loads_latest_committed_version(spark, out):
    for version in range(10):
        snapshot = Snapshot(spark, str(out))
        assert snapshot.version == version
        snapshot.commit()


@pytest.mark.parametrize(("first_pack_chars", "n_folders"), [(4, 2), (0, 3)])
def test_packed_partitions_are_replaced_individually_and_table_layout_is_preserved(
    spark, rows, out, first_pack_chars, n_folders
):
    snapshot = Snapshot(spark, str(out))
    snapshot.append(
        "t",
        rows(("2024-01", 1), ("2024-02", 2), ("2025-01", 3)),
        ["month"],
        pack_chars=first_pack_chars,
    )
    snapshot.commit()
    assert len(list(out.glob("t/write=*/*=*"))) == n_folders

    snapshot = Snapshot(spark, str(out))
    snapshot.replace(
        "t",
        rows(("2024-02", 20)),
        ["month"],
        partitions=["month=2024-02", "month=2025-01"],
        pack_chars=4,
    )
    assert collect_tuples(snapshot.read("t"), "n") == [("2024-01", 1), ("2024-02", 20)]
    assert collect_tuples(snapshot.read("t", ["month=2024-01"])) == [("2024-01", 1)]
