import inspect
import subprocess
import sys
from pathlib import Path

import pytest

from tallydesk import cli
from tallydesk.catalog import get_jobs, get_job_description
from tallydesk.sinks.tables import get_latest_snapshot_path
from tests.building import make_county_record, values


def test_every_job_has_standard_signature_and_description():
    for job in get_jobs().values():
        assert list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
        assert get_job_description(job).endswith(".")


def test_each_job_package_imports_in_fresh_interpreter():
    packages = {job.__module__.rpartition(".")[0] for job in get_jobs().values()}
    root = Path(cli.__file__).parents[1]
    processes = [
        subprocess.Popen([sys.executable, "-c", f"import {package}"], cwd=root)
        for package in packages
    ]
    assert [process.wait() for process in processes] == [0] * len(packages)


def test_help_prints_usage_for_cli_and_every_job(capsys):
    for args in [[], *[[name] for name in get_jobs()]]:
        with pytest.raises(SystemExit) as exc_info:
            cli.main([*args, "--help"])
        assert (
            exc_info.value.code == 0 and "usage: tallydesk" in capsys.readouterr().out
        )


def test_cli_passes_options_to_job_and_saves_result(
    spark, landing, out, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    landing.add("wire_results", [make_county_record(1, "A", "Tervane", 1200)])
    options = [
        "--out-dir",
        str(out),
        "--run-time",
        "2020-11-04T05:30",
        "--save",
        str(out / "rows"),
    ]
    cli.main(["president_county_sheet", landing.path, *options])
    assert "1,200" in capsys.readouterr().out
    assert (
        out
        / "president_county_sheet/president_county_sheet_QV_20201104-05-30.index.json"
    ).exists()
    assert values(
        spark.read.parquet(get_latest_snapshot_path(spark, str(out / "rows"))), "county"
    ) == ["A", "Total"]

    cli.main(["stream_latest_results", landing.path, "--files-per-batch", "1"])
    assert "1200" in capsys.readouterr().out
