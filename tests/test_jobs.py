"""Tests for behavior common to all jobs and for the CLI that runs them."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from shareledger import cli
from tests.ledgers import WORKED_EXAMPLE
from tests.support import collect_sorted, write_ledger


def test_every_job_handles_empty_ledger(spark, tmp_path):
    ledger_dir = write_ledger(tmp_path)
    jobs = {
        name: job
        for name, job in cli.get_all_jobs().items()
        if "ledger_dir" in job.__annotations__
    }
    empty_ids_dir = f"{ledger_dir}/shareholder.parquet"
    jobs["remove_holders_by_id"] = partial(
        jobs["remove_holders_by_id"], ids_dir=empty_ids_dir
    )
    with ThreadPoolExecutor(6) as pool:
        row_counts = dict(
            zip(
                jobs,
                pool.map(
                    lambda job: len(job(spark, ledger_dir).collect()), jobs.values()
                ),
            )
        )
    nonzero_counts = {name: count for name, count in row_counts.items() if count}
    assert nonzero_counts == {
        "key_high_water_marks": 3,
        "ledger_scan": 44,
        "report_batch_run": 12,
    }


def test_cli_passes_typed_options_and_writes_result(spark, tmp_path):
    ledger_dir = write_ledger(tmp_path / "ledger", **WORKED_EXAMPLE)
    result_dir = str(tmp_path / "result")
    cli.main(
        [
            "share_register_as_of",
            ledger_dir,
            "--record-date",
            "2020-01-03",
            "--result",
            result_dir,
        ]
    )
    assert collect_sorted(spark.read.parquet(result_dir)) == [
        (11, 5, "Direct_Holder", 120_000, 100)
    ]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.get_all_jobs())
