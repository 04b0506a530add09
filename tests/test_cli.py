from liftledger.cli import main, discover_queries
from liftledger.sources.exports import CSV, read_export

CAMPAIGN_ARGS = [
    "--code",
    "THAW26",
    "--start",
    "2026-02-26",
    "--end",
    "2026-03-26",
    "--post-days",
    "14",
]


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(len(line.split()) > 4 for line in lines)


def test_query_prints_and_exports_result(spark, odd_dir, tmp_path, capsys):
    assert (
        main(
            [
                "query",
                "geo_join_audit",
                "--data",
                odd_dir,
                "--output",
                str(tmp_path),
                "--format",
                "csv",
            ]
        )
        == 0
    )
    assert "no_current_version" in capsys.readouterr().out
    assert read_export(spark, str(tmp_path), CSV).count() == 5


def test_study_runs_with_campaign_arguments(spark, odd_dir, tmp_path, capsys):
    assert (
        main(
            [
                "study",
                "--data",
                odd_dir,
                "--output",
                str(tmp_path),
                "--replicates",
                "7",
                *CAMPAIGN_ARGS,
            ]
        )
        == 0
    )
    assert "extra_revenue" in capsys.readouterr().out
    assert read_export(spark, f"{tmp_path}/resamples").count() == 7


def test_invalid_input_logs_error_and_returns_nonzero_exit_code(
    spark, odd_dir, tmp_path, caplog
):
    assert main(["report", "--data", str(tmp_path)]) == 1
    assert (
        main(
            [
                "evaluate",
                "--data",
                odd_dir,
                "--output",
                str(tmp_path),
                "--load-to",
                "2020-01-01",
                *CAMPAIGN_ARGS,
            ]
        )
        == 1
    )
    assert (
        "campaigns does not exist" in caplog.text
        and "No orders were loaded" in caplog.text
    )
