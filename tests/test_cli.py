"""Test the CLI and loading entities from a configuration file."""

import gzip
import re
from pathlib import Path

import pytest

from dockhand import plans
from dockhand.cli import STREAMS, main
from dockhand.jobs import JOBS
from dockhand.plans.config import load_entities_from_config
from dockhand.streaming.ingest import ExtractIngest
from tests.awkward import VENDOR_HEADER
from tests.support import parse_timestamp, to_sorted_rows

PAYABLES_PLAN_PATH = str(Path(plans.__file__).with_name("payables.toml"))


def test_failed_run_exits_with_1_and_can_be_reprocessed(
    sample, warehouse, tmp_path, capsys
):
    files_dir = tmp_path / "delivered"
    common_args = [
        "--source",
        sample,
        "--target",
        str(warehouse.folder),
        "--files",
        str(files_dir),
    ]
    assert main(["load", *common_args, "--entities", "CURRENCIES,CUSTOM_FORM"]) == 1
    assert "Run 1 failed.\nCUSTOM_FORM" in capsys.readouterr().err

    (files_dir / "inbox").mkdir(parents=True)
    (files_dir / "inbox/CUSTOM_FORM.1.csv").write_text(
        "Custom Form Id,Custom Form Name,Type\n07,a,b"
    )
    assert (
        main(["reprocess", *common_args, "--run-id", "1", "--entities", "CUSTOM_FORM"])
        == 0
    )
    assert "Run 1 (Re-Process)" in capsys.readouterr().out
    assert to_sorted_rows(warehouse.staging("CUSTOM_FORM").read()) == [
        (1, "a", "b", "07")
    ]


def test_configured_entities_are_loaded_with_their_scripts(sample, warehouse, tmp_path):
    script = tmp_path / "scripts/bills/1_last_bill.sql"
    script.parent.mkdir(parents=True)
    script.write_text(
        "SELECT max(date_last_modified) < :run_time AS is_past FROM staged_bills"
    )
    arguments = ["load", "--source", sample, "--target", str(warehouse.folder)]
    arguments += [
        "--config",
        PAYABLES_PLAN_PATH,
        "--scripts",
        str(tmp_path / "scripts"),
    ]
    arguments += [
        "--compression",
        "gzip",
        "--run-time",
        "2025-01-01",
        "--point-in-time",
    ]
    assert main(arguments) == 0
    assert set(warehouse.catalog()) == {
        "staged_departments",
        "staged_bills",
        "last_bill",
    }
    assert to_sorted_rows(warehouse.table("last_bill").read()) == [(True,)]


def test_config_file_sets_paths_targets_and_scripts(warehouse, tmp_path, capsys):
    (tmp_path / "steps/Sites").mkdir(parents=True)
    (tmp_path / "steps/Sites/1_site_count.sql").write_text(
        "SELECT count(*) AS sites FROM sites"
    )
    (tmp_path / "load.toml").write_text(
        'scripts = "steps"\n[entities.SITES]\nkind = "flat_file"\npath = "any name [1].txt"\n'
        'merge = { key = "id" }'
    )
    target_args = ["--target", str(warehouse.folder)]
    for records in ("1,a\n2,b", "2,c\n9000,d"):
        (tmp_path / "any name [1].txt").write_text(f"Id,Name\n{records}")
        assert (
            main(["load", *target_args, "--config", str(tmp_path / "load.toml")]) == 0
        )
    assert to_sorted_rows(warehouse.table("sites").read(), "name") == [
        ("a",),
        ("c",),
        ("d",),
    ]
    query = "SELECT concat('sites: ', sites) FROM configured_final.site_count"
    assert main(["sql", query, *target_args, "--schema", "configured"]) == 0
    assert "sites: 3" in capsys.readouterr().out


def test_restage_loads_landed_batch_without_source(sample, warehouse):
    common_args = ["--target", str(warehouse.folder), "--entities", "LOCATIONS"]
    assert main(["restage", *common_args]) == 1
    assert main(["load", "--source", sample, *common_args, "--land-only"]) == 0
    assert warehouse.staging("LOCATIONS").current() is None
    assert main(["restage", *common_args]) == 0
    assert warehouse.staging("LOCATIONS").read().count() > 0


@pytest.mark.parametrize("job", ["warehouse_load"])
def test_job_with_failed_load_prints_result_and_exits_with_1(
    spark, tmp_path, capsys, job
):
    csv_path = tmp_path / "31-12-2024/VENDORS-RunID-3-31122024234000.1.csv"
    csv_path.parent.mkdir()
    # Intentionally truncated inside a quoted field.
    csv_path.write_text(VENDOR_HEADER + '\n"cut sho')
    assert main(["run", job, "--files", str(tmp_path)]) == 1
    assert "run_id" in capsys.readouterr().out


def test_job_accepts_parameters_and_writes_to_output_dir(spark, sample, tmp_path):
    path_args = ["--source", sample, "--output", str(tmp_path / "out")]
    assert (
        main(["run", "payables_aging", *path_args, "--set", "closing=2024-10-01"]) == 0
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert to_sorted_rows(output_df) == to_sorted_rows(
        JOBS["payables_aging"](spark, sample, parse_timestamp("2024-10-01"))
    )


def test_stream_ingests_extracts_from_csv_directory(spark, tmp_path, configure):
    # This limit makes Spark fail if it tries to read any file as a single binary value.
    configure({"spark.sql.sources.binaryFile.maxLength": 1})
    csv_path = tmp_path / "landed/31-12-2024/VENDORS-RunID-3-31122024234000.1.csv"
    csv_path.parent.mkdir(parents=True)
    csv_path.write_text(VENDOR_HEADER + '\n"3","7",,,,,,,')
    compressed = gzip.compress(csv_path.read_bytes().replace(b'"7"', b'"8"'))
    csv_path.with_name(csv_path.name.replace(".1.csv", ".2.csv.gz")).write_bytes(
        compressed
    )
    path_args = ["--files", str(tmp_path / "landed"), "--target", str(tmp_path / "job")]
    assert main(["stream", "extract_ingest", *path_args]) == 0
    assert to_sorted_rows(
        ExtractIngest(spark, tmp_path / "job").records(), "vendor_id"
    ) == [(7,), (8,)]


def test_superseded_lists_only_replaced_directories(sample, warehouse, capsys):
    target_args = ["--target", str(warehouse.folder)]
    for _ in range(2):
        main(
            [
                "load",
                "--source",
                sample,
                *target_args,
                "--run-id",
                "1",
                "--entities",
                "LOCATIONS",
            ]
        )
    capsys.readouterr()
    assert main(["superseded", *target_args]) == 0
    first_attempt = warehouse.landing.folder.glob("LOCATIONS/*/run=1/_replaced-*")[0]
    first_version = warehouse.staging("LOCATIONS").folder.glob("v*")[0]
    assert capsys.readouterr().out.split() == [str(first_attempt), str(first_version)]


def test_jobs_command_lists_all_jobs(capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_all_jobs_are_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert set(re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE)) == {*JOBS, *STREAMS}


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (
            ["load", "--target", "unused", "--entities", "VENDOR"],
            "unknown entities: VENDOR",
        ),
        (["load", "--target", "unused", "--delimiter", "||"], "one character"),
        (["load", "--target", "unused", "--config", "missing.toml"], "missing.toml"),
        (["run", "spend_cube", "--target", "unused"], "stores no tables"),
        (["run", "payables_aging", "--set", "close=1"], "takes closing"),
        (
            ["run", "payables_aging", "--set", "closing=soon"],
            "cannot read the value of closing",
        ),
        (["stream", "error_bursts", "--target", "unused"], "--inbox is needed"),
        (["run", "spend_cube"], "--source is needed"),
    ],
)
def test_invalid_arguments_exit_with_usage_error(spark, capsys, arguments, complaint):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize(
    "settings",
    [
        'kind = "dimension"',
        'kind = "cube"\ntable = "t"',
        'kind = "fact"\ntable = "t"\nmark = "modified"',
        'kind = "fact"\ntable = "t"\ntext = "trimmed"',
        'kind = "fact"\ndatabase_sql = "SELECT 1"',
        'kind = "fact"\ntable = "t"\nmerge = { table = "t" }',
        'kind = "fact"\ntable = "t"\ndatabase_table = "t"',
    ],
)
def test_invalid_config_error_includes_entity_name(folder, settings):
    (folder / "load.toml").create(f"[entities.BILLS]\n{settings}".encode())
    with pytest.raises(ValueError, match="entity BILLS"):
        load_entities_from_config(folder / "load.toml")
