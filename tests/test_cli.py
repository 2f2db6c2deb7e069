"""End-to-end CLI tests covering the store lifecycle."""

import pytest

from tapeloom.cli import get_all_plans, main
from tests.comparison import expected_rows


def test_store_lifecycle_from_provision_to_clear(spark, awkward_dir, tmp_path, capsys):
    store = str(tmp_path / "store")

    def count_trades() -> int:
        capsys.readouterr()
        main(
            [
                "sql",
                store,
                "select count(*) from (table alder_trades union all table birch_trades)",
            ]
        )
        return int(capsys.readouterr().out.splitlines()[3].strip("| "))

    main(["provision", store])
    assert count_trades() == 0
    main(
        [
            "ingest",
            store,
            awkward_dir,
            "--channels",
            "trades",
            "--batch-bytes",
            "1000000",
        ]
    )
    assert count_trades() == expected_rows("trades_ingest", awkward_dir).num_rows
    main(["backfill", store, awkward_dir, "--exchanges", "birch"])
    main(["check", store, "--as-of", "2025-03-06T00:45"])
    output, report_dir = capsys.readouterr().out.split("The full reports are in ")
    assert (
        "|birch   |BTC-USDT|" in output
        and not spark.read.parquet(f"{report_dir.strip()}/latency").isEmpty()
    )
    main(["merge", store, awkward_dir])
    main(["compact", store, "--days", "2025-03-05"])
    count_before_archive = count_trades()
    main(["archive", store, "2025-03-07"])
    assert count_trades() < count_before_archive

    with pytest.raises(SystemExit):
        main(["clear", store])
    assert count_trades() > 0
    main(["clear", store, "--yes"])
    assert count_trades() == 0


def test_live_tables_and_closing_books_are_written_to_store(
    spark, awkward_dir, tmp_path
):
    main(["watch", str(tmp_path), awkward_dir, "latest_quotes"])
    main(["close", str(tmp_path), awkward_dir])
    quotes = spark.read.parquet(str(tmp_path / "live" / "latest_quotes"))
    levels = spark.read.parquet(str(tmp_path / "closing_books")).filter(
        "side is not null"
    )
    assert quotes.count() == expected_rows("stream_latest_quotes", awkward_dir).num_rows
    assert levels.count() == expected_rows("daily_closing_books", awkward_dir).num_rows


def test_lists_plans_and_runs_plan_by_name(spark, awkward_dir, tmp_path, capsys):
    main(["plans"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_plans()
    )
    main(["run", "dq_checks_run", awkward_dir, "--output", str(tmp_path / "result")])
    assert "p99_latency_ms" in spark.read.parquet(str(tmp_path / "result")).columns
