"""WARC archives: exact round trips, revisits, and damaged records."""

from __future__ import annotations

import io

import pytest

from incident_lake.llm import warc
from incident_lake.session import new_run_dir


def archived(spark, pages, **options):
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    written = warc.write_archives(df, new_run_dir(spark, "warc"), "2024-01-01T00:00:00Z", **options).cache()
    assert sum(r.records for r in written.collect()) == len(pages)
    return {int(r.key): r for r in warc.read_archives(written).collect()}


def test_round_trip(spark):
    big = "é<p>\r\n\r\n" * 400_000
    pages = [(1, "http://a/x y", "same"), (2, "http://b/", "same"), (3, None, None), (4, "", ""), (5, "http://c/\r\nX: y", big),
             (6, "http://d/", "WARC/1.1\r\n\r\n"), (7, "http://a/", "same")]
    got = archived(spark, pages)
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("revisit", "7"), 2: ("revisit", "7"), 3: ("revisit", "4"), 4: ("response", None), 5: ("response", None),
        6: ("response", None), 7: ("response", None)}
    for key, _, html in pages:
        data = (html or "").encode()
        assert (got[key].payload_bytes, got[key].payload_digest) == (len(data), warc.digest(data))
        assert got[key].payload == (data if got[key].record_type == "response" else None)
    assert got[1].uri == "http://a/x%20y" and got[5].uri == "http://c/%0D%0AX:%20y"


def test_small_payloads_are_never_revisits(spark):
    got = archived(spark, [(1, "u", "same"), (2, "u", "same"), (3, "u", "longer"), (4, "u", "longer")], min_revisit_bytes=5)
    assert [got[k].refers_to for k in (1, 2, 3, 4)] == [None, None, "4", None]


def test_no_pages(spark):
    assert archived(spark, []) == {}


def test_damage_is_found():
    good = [warc.record(str(i), "http://a/", b"text" * i, None, "2024-01-01T00:00:00Z") for i in range(3)]
    found = list(warc.members(io.BytesIO(b"".join(good))))
    assert [warc.parse(m)["payload_bytes"] for m in found] == [0, 4, 8]
    for broken in (found[2].replace(b"texttext", b"textTEXT"), found[2][:-1], found[2] + b"x", b""):
        with pytest.raises(ValueError):
            warc.parse(broken)
    with pytest.raises(ValueError):
        list(warc.members(io.BytesIO(good[2][:-9])))
