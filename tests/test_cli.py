import pytest

from clickrank import cli
from tests.support import (
    SAMPLE,
    SAMPLE_VIEWS,
    expected_leaderboard,
    write_log_file,
    line,
    collect_sorted,
)


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert "--output" in capsys.readouterr().out


def test_invalid_duration_reports_expected_format(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(
            [
                "rank-logged-items",
                "--input",
                "in",
                "--output",
                "out",
                "--size",
                "an hour",
            ]
        )
    assert "expected a number and one of ms, s, m, h, d" in capsys.readouterr().err


def test_logs_are_published_and_ranked(spark, inbox, output, tmp_path):
    write_log_file(inbox, [line(*fields) for fields in SAMPLE])
    topic_args = [
        "--records",
        str(tmp_path / "topic"),
        "--topic",
        "clicks",
        "--show",
        "0",
    ]
    cli.main(
        [
            "publish-log-files",
            "--input",
            inbox,
            "--output",
            str(tmp_path / "loader"),
            *topic_args,
        ]
    )
    ranking_args = ["--size", "10m", "--slide", "120s", "--top", "2"]
    cli.main(
        [
            "rank-topic-items",
            "--output",
            output,
            "--until",
            "end-of-input",
            *ranking_args,
            *topic_args,
        ]
    )
    assert collect_sorted(
        spark.read.parquet(f"{output}/ranking").drop("version")
    ) == expected_leaderboard(SAMPLE_VIEWS, 2, 600, 120)


def test_builtin_query_is_shown_and_saved(spark, awkward_data, output, capsys):
    cli.main(
        [
            "query",
            "top_items",
            "--data",
            awkward_data,
            "--output",
            output,
            "--show",
            "3",
        ]
    )
    assert "only showing top 3 rows" in capsys.readouterr().out
    assert spark.read.parquet(output).columns == [
        "window_end_ms",
        "item_id",
        "cnt",
        "row_num",
    ]
