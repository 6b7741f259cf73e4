"""Zip archives: their lines, fingerprints and loads, and archives that can't be read."""

from __future__ import annotations

import hashlib
import os
import zipfile

import pytest

from incident_lake.plans.warehouse import Warehouse, ingest_archives, ingest_zip_archives
from incident_lake.session import new_run_dir
from incident_lake.sources import zips
from lines import line_store, render

DATA = {
    "nibrs-2019.zip": {"NIBRS2019.txt": b"BH one\n\n\r\n01 \xe9\x00two\r\nlast without end", "readme.txt": b"read me\n"},
    "nibrs-2020.zip": {"b.txt": b"02 tie\n", "a.txt": b"01 tie\n", "c/": b""},
    "nibrs-2021.zip.bak": {"x.txt": b"no archive\n"},
}


@pytest.fixture()
def folder(tmp_path):
    for i, (name, members) in enumerate(DATA.items()):
        with zipfile.ZipFile(tmp_path / name, "w", [zipfile.ZIP_DEFLATED, zipfile.ZIP_STORED][i % 2]) as packed:
            for member, data in members.items():
                packed.writestr(member, data)
    (tmp_path / "nibrs-2022.zip.d").mkdir()
    return str(tmp_path)


@pytest.mark.parametrize("piece", [1, 7, 1 << 22])
def test_lines_of_the_data_members(spark, folder, monkeypatch, piece):
    monkeypatch.setattr(zips, "PIECE", piece)
    archive = zips.Archive(folder, "nibrs-2019.zip")
    rows = [r for b in zips._Lines(folder, []).read(archive) for r in b.to_pylist()]
    assert b"".join(r["line"] for r in rows) == DATA["nibrs-2019.zip"]["NIBRS2019.txt"]
    assert [(r["line_no"], r["line"][-1:] == b"\n") for r in rows] == [(1, True), (2, True), (3, True), (4, True), (5, False)]


def test_decoded_lines_and_fingerprints(spark, folder):
    got = [tuple(r) for r in zips.read_zip_archives(spark, folder).orderBy("nibrs_year", "line_no").collect()]
    assert got == [(2019, "nibrs-2019.zip", i + 1, line) for i, line in enumerate(["BH one", "", "", "01 \xe9 two", "last without end"])] + [
        (2020, "nibrs-2020.zip", 1, "01 tie")]
    prints = {r.source_file: r for r in zips.zip_fingerprints(spark, folder).collect()}
    data = DATA["nibrs-2019.zip"]["NIBRS2019.txt"]
    assert prints["nibrs-2019.zip"].file_hash == hashlib.sha256(data).hexdigest()
    assert (prints["nibrs-2019.zip"].byte_count, prints["nibrs-2019.zip"].nibrs_year) == (len(data), 2019)
    assert zips.zip_lines(spark, folder, []).count() == 0 and zips.zip_lines(spark, folder, ["nibrs-2020.zip"]).count() == 1


def test_unreadable_archives_are_named(spark, tmp_path):
    good = tmp_path / "good.zip"
    with zipfile.ZipFile(good, "w", zipfile.ZIP_DEFLATED) as packed:
        packed.writestr("NIBRS2019.txt", os.urandom(5000))
    data = bytearray(good.read_bytes())
    data[2500] ^= 255  # deliberately damaged within the member
    with zipfile.ZipFile(tmp_path / "none.zip", "w"):
        pass
    for name, content in {"damaged": bytes(data), "cut off": bytes(data[:3000]), "no bytes": b"", "no members": (tmp_path / "none.zip").read_bytes()}.items():
        bad = tmp_path / name
        bad.mkdir()
        (bad / "nibrs-2019.zip").write_bytes(content)
        with pytest.raises(Exception, match="nibrs-2019.zip can't be read"):
            zips.read_zip_archives(spark, str(bad)).collect()


def test_a_load_from_zips_equals_one_from_lines(spark, tmp_path):
    rows, folder = [], str(tmp_path)
    for year in (2019, 2020):
        lines = [render("01", ori="AL001000A", incident_no=f"I{i}") + "\n" for i in range(year - 2010)] + ["ZZ junk\n"]
        rows += [(f"nibrs-{year}.zip", "data.txt", i + 1, line.encode()) for i, line in enumerate(lines)]
        with zipfile.ZipFile(tmp_path / f"nibrs-{year}.zip", "w") as packed:
            packed.writestr("data.txt", "".join(lines))
    listing = spark.createDataFrame([("nibrs-2019.zip",), ("nibrs-2020.zip",)], "path string")
    houses = [Warehouse(new_run_dir(spark, "zips")) for _ in range(2)]
    first = ingest_archives(spark, houses[0], listing, line_store(spark, rows)).drop("ingested_at")
    second = ingest_zip_archives(spark, houses[1], folder).drop("ingested_at")
    assert sorted(first.collect()) == sorted(second.collect()) and first.count() == 2
    for table in ("raw/administrative", "rejected_lines"):
        one, two = (spark.read.parquet(f"{h.root}/{table}") for h in houses)
        assert sorted(map(str, one.collect())) == sorted(map(str, two.select(*one.columns).collect()))
    assert ingest_zip_archives(spark, houses[1], folder).count() == 0
