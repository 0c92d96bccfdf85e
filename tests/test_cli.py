"""End-to-end CLI tests of the warehouse lifecycle. Services, email addresses and tokens are fake."""

import json

import pytest

from playtally.cli import main
from playtally.schemas import REPORTS
from playtally.sources.calls import register_pickle_by_value
from tests.support import (
    SUNDAY,
    at,
    multiset,
    play,
    report,
    rows,
    write_export,
    write_parquet,
)

register_pickle_by_value(__name__)

MAIL_ARGS = ("--sender", "charts@mail.example", "--subject", "Your chart")


def music(request):
    track = {"name": "Song", "album": {"name": "Album"}, "artists": [{"name": "Bo"}]}
    return 200, json.dumps(
        {"items": [{"played_at": f"2024-01-27T0{request.slot}:00:00Z", "track": track}]}
    )


def mail(message):
    return 202, message.html


@pytest.fixture
def export(tmp_path):
    return write_export(
        tmp_path / "export",
        play_history=[play(), play()],
        users=[(1, "one@mail.example", "fake-1")],
        signups=[(1, None, "two@mail.example", "fake-2", at("2024-01-24"))],
        staged_batches=[
            (1, 1, '[{"played_at":"2024-01-22T00:00:00Z","artist_name":"Cy"}]')
        ],
    )


@pytest.fixture
def run(spark, warehouse, export, tmp_path):
    def run_command(name, *options):
        main([name, "--warehouse", warehouse.root, *map(str, options)], spark)

    run_command("create-tables", "--export", export, "--database", tmp_path.name)
    return run_command


def run_fetch(run, landing_path):
    run(
        "fetch",
        "--landing",
        landing_path,
        "--service",
        f"{__name__}:music",
        "--slots",
        2,
    )


def test_pipeline_from_signup_to_email_delivery(run, warehouse, export, tmp_path):
    run("take-signups", "--signups", f"{export}/signups.parquet")
    run_fetch(run, tmp_path / "landing")
    run("compact")
    run(
        "ingest-then-report",
        "--landing",
        tmp_path / "landing",
        "--as-of",
        SUNDAY,
        *MAIL_ARGS,
    )
    run("deliver", "--service", f"{__name__}:mail", "--dates", SUNDAY)
    assert rows(warehouse.reports.read(), "user_id", "wrapped") == multiset(
        (1, report(Bo=2, Ana=1)), (2, report(Bo=2))
    )
    receipts = rows(warehouse.receipts.read(), "user_id", "outcome", "answer")
    assert (
        2,
        "sent",
        "<ul><li>{'artist_name': 'Bo', 'count': 2}</li></ul>",
    ) in receipts


def test_restate_and_backfill_past_weeks(run, warehouse, export):
    run("report", "--as-of", SUNDAY, "--pooled", *MAIL_ARGS)
    run("catch-up", "2024-01-21", SUNDAY)
    run("restate", "--batches", f"{export}/staged_batches.parquet")
    run("load-batches", "--batches", f"{export}/staged_batches.parquet")
    run("backfill", "--weeks", SUNDAY, SUNDAY)
    run("queue", *MAIL_ARGS)
    assert rows(warehouse.reports.read(), "wrapped") == multiset(
        ("[]",), (report(Ana=2, Cy=1),)
    )
    assert rows(warehouse.outbox.read(), "wrapped") == multiset(
        ("[]",), (report(Ana=2),)
    )
    assert rows(warehouse.week_charts.read(), "artist_name", "count") == multiset(
        ("Ana", 2), ("Cy", 1)
    )


def test_transform_and_load_as_separate_commands(spark, run, tmp_path):
    run_fetch(run, tmp_path / "landing")
    run(
        "transform",
        "--landing",
        tmp_path / "landing",
        "--records",
        tmp_path / "records",
    )
    run("load-records", "--records", tmp_path / "records")
    run("ingest", "--landing", tmp_path / "landing")
    run("refresh-catalog", "--database", tmp_path.name)
    assert spark.table(f"{tmp_path.name}.play_history").count() == 4


def test_streaming_commands(run, warehouse, tmp_path):
    run_fetch(run, tmp_path / "landing")
    run("stream-ingest", "--landing", tmp_path / "landing")
    run("stream-fetch-state", "--landing", tmp_path / "landing")
    run("stream-week-counts", "--plays", warehouse.history.path, "--files-per-batch", 1)
    run("stream-top-artists", "--plays", warehouse.history.path, "--as-of", SUNDAY)
    run("stream-trailing-songs", "--plays", warehouse.history.path)
    run("stream-closed-weeks", "--plays", warehouse.history.path)
    run("stream-outbox", *MAIL_ARGS)
    assert rows(warehouse.fetch_state.read(), "user_id", "requests") == multiset((1, 2))
    assert rows(warehouse.week_counts.read(), "artist_name", "count") == multiset(
        ("Ana", 1), ("Bo", 2)
    )
    assert rows(warehouse.current_charts.read(), "rank", "artist_name") == multiset(
        (1, "Ana"), (2, "Bo")
    )
    assert (SUNDAY, 2, "Bo") in rows(
        warehouse.song_charts.read(), "as_of", "rank", "artist_name"
    )


def test_query_reads_warehouse_as_of_date(spark, run, warehouse, tmp_path):
    for as_of, expected in [
        ("2024-01-30", multiset(("Ana", 2))),
        ("2024-01-31", multiset()),
    ]:
        output = str(tmp_path / as_of)
        main(
            [
                "query",
                "top_artists",
                "--export",
                warehouse.root,
                "--as-of",
                as_of,
                "--output",
                output,
            ],
            spark,
        )
        assert rows(spark.read.parquet(output)) == expected
    with pytest.raises(SystemExit, match="takes no as_of"):
        main(
            [
                "query",
                "song_counts",
                "--export",
                warehouse.root,
                "--as-of",
                "2024-01-30",
            ],
            spark,
        )


def test_query_prints_result_or_writes_parquet(spark, export, tmp_path, capsys):
    command = ["query", "top_artists", "--export", export, "--as-of", str(SUNDAY)]
    main(command, spark)
    main([*command, "--output", f"{tmp_path}/out"], spark)
    assert "Ana" in capsys.readouterr().out
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == multiset(("Ana", 2))


def test_query_as_of_defaults_to_today(spark, export, tmp_path):
    main(
        ["query", "top_artists", "--export", export, "--output", f"{tmp_path}/out"],
        spark,
    )
    assert spark.read.parquet(f"{tmp_path}/out").isEmpty()


def test_store_reports_validates_external_reports(run, warehouse, tmp_path):
    write_parquet(
        tmp_path / "offered.parquet", REPORTS, [(1, "[]", None), (9, "[]", None)]
    )
    run("store-reports", "--reports", tmp_path / "offered.parquet", "--as-of", SUNDAY)
    assert rows(warehouse.reports.read()) == multiset((1, "[]", SUNDAY))
    assert rows(warehouse.refused_reports.read()) == multiset(
        (9, "[]", None, "unknown_user")
    )
