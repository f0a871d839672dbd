from unittest import mock

import pytest

from barwright import cli
from barwright.catalog import JOBS
from tests.files import read_file_contents
from tests.tables import make_quote, make_segment_tables, collect_tuples


@pytest.fixture(autouse=True)
def shared_session(spark):
    with mock.patch.object(cli, "build_session", return_value=spark):
        yield


def test_every_job_has_a_subcommand_with_help(capsys):
    parser = cli.build_parser()
    for args in [[], *[[job.__name__] for job in JOBS]]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
        assert "usage: barwright" in capsys.readouterr().out


def test_cli_runs_pipeline_end_to_end(spark, tables, out, tmp_path):
    quotes = [
        make_quote(f"2024-01-0{day} 10:0{m}", m + 1.0, side="ask")
        for day in (8, 9)
        for m in (0, 2)
    ]
    input_dir = tables(
        fx_quotes=[
            *quotes,
            make_quote("2024-01-08 10:01"),
            make_quote("2024-01-08 10:00", 1.0, "CCCDDD", side="ask"),
        ]
    )
    path_args = [
        "--data",
        input_dir,
        "--out",
        str(out),
        "--result",
        str(tmp_path / "result"),
    ]
    job_args = "--pairs AAABBB --side ask --first-date 2024-01-01 --last-date 2024-01-08 --no-fill".split()

    assert cli.main(["quotes_to_deliverables", *path_args, *job_args]) == 0
    result_df = spark.read.parquet(str(tmp_path / "result")).select(
        "timestamp", "close"
    )
    assert [close for _, close in collect_tuples(result_df, "timestamp")] == [
        1.0,
        None,
        3.0,
    ]
    assert (
        "left empty"
        in read_file_contents(out / "metadata")[
            "AAABBB_1m_UTC_2024-01-08_2024-01-08_meta.json"
        ]
    )


def test_exits_nonzero_on_rejected_input_or_failed_validation(
    tables, awkward_dir, out, capsys
):
    input_dir = tables(**make_segment_tables([("AAABBB", None)]))
    assert (
        cli.main(
            ["merge_raw_segments", "--data", input_dir, "--out", str(out), "--strict"]
        )
        == 1
    )
    assert "absent file" in capsys.readouterr().err
    assert (
        cli.main(["validate_deliveries", "--data", awkward_dir, "--out", str(out)]) == 1
    )


def test_fails_fast_when_result_directory_exists(empty_dir, out, tmp_path, capsys):
    assert (
        cli.main(
            [
                "clean_bars",
                "--data",
                empty_dir,
                "--out",
                str(out),
                "--result",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert "exists already" in capsys.readouterr().err
    assert not out.exists()
