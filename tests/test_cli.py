"""End-to-end tests for the CLI, from loading downloads to exporting tables."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from reelmarket.cli import main
from reelmarket.jobs.registry import JOBS
from reelmarket.warehouse.build import ALL_TABLES
from tests import brute_force, datasets
from tests.support import assert_same_table, run_sql_definition


def test_every_job_is_listed_with_description(capsys):
    main(["jobs"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, description in lines] == list(JOBS)


def test_every_job_is_documented():
    page = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in page] == []


def test_run_writes_job_result_to_parquet(spark, worked_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(["run", "top_companies", "--data", worked_dir, "--output", output_path])
    assert_same_table(
        spark.read.parquet(output_path), run_sql_definition(worked_dir, "top_companies")
    )


def test_job_without_tables_rejects_warehouse_option(worked_dir, tmp_path):
    with pytest.raises(SystemExit, match="keeps no tables"):
        main(
            ["run", "top_companies", "--data", worked_dir, "--warehouse", str(tmp_path)]
        )


def test_downloads_are_loaded_queried_and_exported(
    small_dir, warehouse, tmp_path, capsys
):
    rows = brute_force.table(small_dir, "download_zips")
    archives = {row["zip_name"]: row["content"] for row in rows}
    downloads_dir = tmp_path / "downloads"
    downloads_dir.mkdir()
    for name, content in archives.items():
        (downloads_dir / name).write_bytes(content)

    sectors = [
        ("symbol", "sector_name"),
        *brute_force.read_sector_map(small_dir).items(),
    ]
    (tmp_path / "sectors.csv").write_text(datasets.to_csv_text(sectors))
    options = {
        "downloads": downloads_dir,
        "sector-map": tmp_path / "sectors.csv",
        "watch-list": Path(small_dir, "watch_list.parquet"),
        "warehouse": warehouse.root,
    }
    outputs = []
    for _ in range(2):
        main(["load", *(f"--{name}={value}" for name, value in options.items())])
        outputs.append(capsys.readouterr().out)
    assert outputs[0] == outputs[1]
    assert warehouse.tables() == sorted(ALL_TABLES)
    assert {
        file.name: file.read_bytes() for file in downloads_dir.iterdir()
    } == archives

    main(["sql", "SELECT max(weekday) FROM dim_time", "--warehouse", warehouse.root])
    assert "Wednesday" in capsys.readouterr().out

    main(["export", "--warehouse", warehouse.root, "--to", str(tmp_path / "csv")])
    export_dirs = dict(line.split() for line in capsys.readouterr().out.splitlines())
    dim_time_csv = next(Path(urlparse(export_dirs["dim_time"]).path).glob("*.csv"))
    assert dim_time_csv.read_text().startswith("date,year,month,day,quarter,weekday\n")
