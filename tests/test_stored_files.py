"""Tests that stored files load consistently or are rejected, for any name, size or compression.

Most files here are intentionally corrupt.
"""

import gzip
import json
import lzma
import math
import random
from datetime import date
from pathlib import Path

import pytest

from dockhand.cli import main
from dockhand.functions.columns import column
from dockhand.plans.entity import Entity, EntityKind, Run, flat_files
from dockhand.plans.load import run_load
from dockhand.plans.verification import build_verification_report
from dockhand.plans.warehouse import Warehouse
from dockhand.sources import files
from dockhand.sources.blocks import FILE_BYTES_SETTING, RECORD_BYTES_SETTING
from dockhand.sources.delivered import (
    parse_delivery,
    read_delivered_files,
    read_delivery,
)
from dockhand.sources.dialects import EXTRACT_DIALECT, FLAT_FILE
from dockhand.sources.extracts import ExtractFormat
from dockhand.sources.pieces import OpenFiles
from dockhand.sources.strict_csv import StrictReader
from dockhand.streaming.ingest import ExtractIngest
from tests.support import parse_timestamp, sort_rows, to_sorted_rows
from tests.test_compression import CHECKSUMMED_COMPRESSORS, lz4, zipped
from tests.test_csv import reference_parse_csv

SPLIT_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
FEW_PARTITIONS_CONF = {"spark.sql.files.maxPartitionNum": 8}


def write_files(folder: Path, contents: dict[str, bytes]) -> Path:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return folder


@pytest.mark.parametrize(
    "dialect", [EXTRACT_DIALECT, FLAT_FILE], ids=["extract", "flat file"]
)
def test_random_files_match_in_memory_parsing_regardless_of_splits_or_compression(
    spark, table, tmp_path, configure, dialect
):
    escaped = (
        '"\\"\\\n\\\\","é"\n' if dialect is EXTRACT_DIALECT else '"""\n""\n",é\n\n'
    )
    valid_records = ['"a","b"\n', ",\r\n", '"\n",""\n', '",\n,\n","\r\n\n"\n', escaped]
    fragments = valid_records * 12 + ['"', '""', "\\", ",", "\n", "\r", "x", '"y"']
    rng = random.Random(4)
    bodies = {
        f"{n}": "".join(rng.choices(fragments, k=n % 12))[: 99 - n % 50]
        for n in range(90)
    }
    plain = {name: f"a,b\n{body}".encode() for name, body in bodies.items()} | {
        "empty": b""
    }
    reader = StrictReader({"a": column, "b": column}, dialect)
    in_memory = reader.parse(table("file_path string, content binary", *plain.items()))
    verdicts = to_sorted_rows(in_memory.verdicts(), "file_path", "reason", "records")
    assert len({reason for _, reason, _ in verdicts}) == 4

    configure({FILE_BYTES_SETTING: 3, SPLIT_BYTES_SETTING: 37} | FEW_PARTITIONS_CONF)
    write_files(
        tmp_path,
        plain | {f"{name}z": gzip.compress(text) for name, text in plain.items()},
    )
    stored = reader.parse(read_delivered_files(spark, tmp_path))
    expected = (
        (name + suffix, *verdict) for name, *verdict in verdicts for suffix in ("", "z")
    )
    assert to_sorted_rows(
        stored.verdicts(), "file_path", "reason", "records"
    ) == sort_rows(expected)
    assert to_sorted_rows(stored.records("file_path")) == sort_rows(
        (name + suffix, *record)
        for name, reason, _ in verdicts
        for record in (
            [] if reason else reference_parse_csv(bodies[name], dialect is FLAT_FILE)
        )
        for suffix in ("", "z")
    )


def test_every_delivered_file_is_loaded_or_reported(warehouse, tmp_path):
    def load(run_id: int, path: Path):
        entity = Entity("FEED", EntityKind.FLAT_FILE, flat_files(path=path))
        return run_load(warehouse, {}, [entity], Run(run_id)).outcomes[0]

    names = [
        "a.csv",
        "_b.csv",
        ".c",
        "_sub/d=1/e",
        "f [1]*{é}+%20.csv",
        "_ g+%.gz",
        "h.bz2",
    ]
    names += ["i.gz", "packed.csv"]
    contents = {name: f'\N{BOM}"The\nId",Name\n1,{name}'.encode() for name in names}
    contents["i.gz"] = gzip.compress(contents["i.gz"][:7]) + gzip.compress(
        contents["i.gz"][7:]
    )
    contents["packed.csv"] = gzip.compress(contents["packed.csv"])
    folder = write_files(
        tmp_path / "_drop zone", contents | {"_SUCCESS": b"", ".gone.crc": b"x"}
    )
    assert load(1, folder).error is None
    staged = to_sorted_rows(warehouse.staging("FEED").read(), "name", "the_id")
    assert staged == sort_rows((name, "1") for name in contents)

    write_files(folder, {"_empty": b""})
    assert "/_empty cannot be loaded: empty file" in load(2, folder).error
    write_files(
        folder,
        {"_temporary/0/part": contents["a.csv"], "cut.gz": contents["packed.csv"][:-1]},
    )
    assert "part is still being written" in load(3, folder).error
    assert (
        "cut.gz cannot be loaded: broken compression"
        in load(4, folder / "cut.gz").error
    )
    assert warehouse.staging("FEED").current().notes["run_id"] == 1


def test_corrupt_files_do_not_produce_oversized_chunks(spark, tmp_path, configure):
    configure(
        {
            FILE_BYTES_SETTING: 2000,
            RECORD_BYTES_SETTING: 50_000,
            SPLIT_BYTES_SETTING: 90_000,
        }
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    unquoted = b"1,abc\n" * 30_000
    quoted = b'1,"abc"\n' * 20_000
    cases = {
        "never closed": (b'0,"x\n' + unquoted[:30_000], "broken quoting"),
        "stray": (b'0,5" nail\n' + unquoted, "broken quoting"),
        "stray among quotes": (quoted + b'0,"x\n' + quoted, "broken quoting"),
        "closed far away": (b'0,"x\n' + unquoted + b'"\n', "record too long"),
        "one line": (unquoted.replace(b"\n", b"\r"), "record too long"),
        "sound": (unquoted + b'0,"' + b"\n" * 3000 + b'"\n' + quoted, None),
    }
    contents = {name: b"Id,Name\n" + body for name, (body, _) in cases.items()}
    contents |= {f"{name}.gz": gzip.compress(text) for name, text in contents.items()}
    compressed = contents["sound.gz"]
    bad_checksum = compressed[:-6] + b"?" + compressed[-5:]
    corrupt_gzips = {
        "cut": compressed[:-300],
        "changed": bad_checksum,
        "longer": compressed + b"?",
    }
    listed_files = read_delivered_files(
        spark, write_files(tmp_path, contents | corrupt_gzips)
    )

    open_files = OpenFiles.of(listed_files, FLAT_FILE)
    assert open_files.pieces.where("length(content) > 4000").isEmpty()
    expected = {name: cases[name.removesuffix(".gz")][1] for name in contents}
    expected |= dict.fromkeys(corrupt_gzips, "broken compression")
    assert (
        dict(
            to_sorted_rows(parse_delivery(open_files).verdicts(), "file_path", "reason")
        )
        == expected
    )


def test_every_codec_matches_uncompressed_rows_and_validation_results(
    spark, tmp_path, configure
):
    configure(
        {FILE_BYTES_SETTING: 2000, SPLIT_BYTES_SETTING: 3000} | FEW_PARTITIONS_CONF
    )
    records = [(f"{n}", f"{n**7:x}\n{n}") for n in range(2000)]
    valid = "".join(["Id,Name\n", *(f'{n},"{name}"\n' for n, name in records)]).encode()
    malformed = valid + b'0,5" nail\n'
    cases = {"plain": (valid, None), "plain stray": (malformed, "broken quoting")}
    cases |= {
        "lz4": (lz4(valid), None),
        "lz4 cut": (lz4(valid)[:-2], "broken compression"),
    }
    cases |= {"zip of two": (zipped(valid, valid), "unsupported compression")}
    for name, compress in CHECKSUMMED_COMPRESSORS.items():
        compressed = compress(valid)
        multi_member = compress(valid[:777]) + compress(b"") + compress(valid[777:])
        cases |= {
            name: (compressed if compress is zipped else multi_member, None),
            f"{name} stray": (compress(malformed), "broken quoting"),
            f"{name} empty": (compress(b""), "empty file"),
            f"{name} cut": (compressed[:-2], "broken compression"),
            f"{name} changed": (
                compressed[:900] + b"????" + compressed[904:],
                "broken compression",
            ),
        }
    write_files(tmp_path, {name: content for name, (content, _) in cases.items()})

    parsed = parse_delivery(read_delivered_files(spark, tmp_path))

    reasons = {name: reason for name, (_, reason) in cases.items()}
    assert dict(to_sorted_rows(parsed.verdicts(), "file_path", "reason")) == reasons
    expected = (
        (name, *record) for name in reasons if not reasons[name] for record in records
    )
    assert to_sorted_rows(parsed.records("file_path")) == sort_rows(expected)


def test_file_modified_after_listing_fails_the_job(spark, tmp_path):
    listed_files = read_delivery(spark, write_files(tmp_path, {"a.csv": b"Id\n1\n"}))
    write_files(tmp_path, {"a.csv": b"Id\n1\n2345"})
    with pytest.raises(Exception, match="a.csv changed while it was being read"):
        parse_delivery(listed_files)


def test_digest_detects_any_changed_byte_and_is_independent_of_splits(
    spark, folder, tmp_path, configure, monkeypatch
):
    text = b"ab\n\ncd\nef\ngh\n"
    mutations = [
        text[:n] + byte + text[n + 1 :]
        for n in range(len(text))
        for byte in (b"?", b"\n")
    ]
    variants = {text, text[:-1], b"", b"ab\n\ngh\nef\ncd\n", *mutations}
    write_files(
        tmp_path, {f"{index}.gz": content for index, content in enumerate(variants)}
    )
    monkeypatch.setattr(files, "_FEW_FILES", 99)
    unsplit_digests = files.digests(spark, folder.files())
    assert len(set(unsplit_digests.values())) == len(variants)
    configure({SPLIT_BYTES_SETTING: 4} | FEW_PARTITIONS_CONF)
    monkeypatch.setattr(files, "_FEW_BYTES", 0)
    monkeypatch.setattr(files, "_ALIASES_PER_SCAN", 10)
    assert files.digests(spark, folder.files()) == unsplit_digests


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_verify_reports_all_corrupt_batches(
    spark, table, tmp_path, capsys, compression
):
    warehouse = Warehouse(
        spark, tmp_path, extract_format=ExtractFormat(compression=compression)
    )
    verify_args = ["verify", "--target", str(tmp_path)]
    assert main(verify_args) == 1
    for entity, run_id in [("A", 1), ("A", 2), ("B", 1), ("B", 2), ("B", 3)]:
        warehouse.landing.land(
            entity, date(2025, 1, 1), run_id, table("name string", ("Acme",))
        )
    assert main(verify_args) == 0 and main([*verify_args, "--entities", "A,C"]) == 1
    assert "No batch of C has landed" in capsys.readouterr().err

    corrupt_1, corrupt_2, missing, sibling, _ = sorted(
        tmp_path.glob("landing/*/*/*/*/part-00001*")
    )
    for part in (corrupt_1, corrupt_2):
        part.write_bytes(part.read_bytes()[:-3] + b"?" + part.read_bytes()[-2:])
    missing.unlink()
    write_files(sibling.parent, {"_more": b""})

    assert to_sorted_rows(build_verification_report(warehouse).drop("folder")) == [
        ("A", 1, 1, "damaged", [corrupt_1.name], [], []),
        ("A", 2, 1, "damaged", [corrupt_2.name], [], []),
        ("B", 1, 1, "damaged", [], [missing.name], []),
        ("B", 2, 1, "damaged", [], [], ["_more"]),
        ("B", 3, 1, "intact", [], [], []),
    ]
    assert main(verify_args) == 1 and len(capsys.readouterr().err.splitlines()) == 4


def test_file_stream_rejects_empty_file_once(spark, tmp_path):
    def ingest_files(contents: dict[int, bytes]) -> ExtractIngest:
        template = "01-01-2025/VENDORS-RunID-7-01012025120000.{}.csv"
        inbox = write_files(
            tmp_path / "in", {template.format(n): text for n, text in contents.items()}
        )
        job = ExtractIngest(spark, tmp_path / "job")
        job.catch_up(job.watch_files(inbox))
        return job

    valid = b'header\n"7","1",,,,,,,\n'
    count_columns = ("files_loaded", "files_rejected", "records")
    assert to_sorted_rows(ingest_files({0: valid}).result(), *count_columns) == [
        (1, 0, 1)
    ]
    assert to_sorted_rows(ingest_files({1: b""}).result(), *count_columns) == [
        (1, 1, 1)
    ]
    job = ingest_files({2: gzip.compress(valid)})
    assert to_sorted_rows(job.result(), *count_columns) == [(2, 1, 2)]
    assert to_sorted_rows(job.quarantine(), "reason") == [("empty file",)]


def test_cli_bulk_loads_extract(warehouse, tmp_path, capsys):
    write_files(
        tmp_path,
        {"good": gzip.compress(b'h\n"1"|"Acme"'), "bad": b'h\n"2"|"Ac"me Ltd"'},
    )
    options = [
        "--target",
        str(warehouse.folder),
        "--entity",
        "FIRMS",
        "--delimiter",
        "|",
    ]
    options += ["--columns", "id int, name string"]
    assert main(["bulk-load", str(tmp_path / "good"), *options]) == 0
    assert main(["bulk-load", str(tmp_path / "bad"), *options]) == 1
    assert "bad cannot be loaded: broken quoting" in capsys.readouterr().err
    assert to_sorted_rows(warehouse.staging("FIRMS").read()) == [(1, "Acme")]
