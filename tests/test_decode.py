"""Reading stored lines, routing them and cutting them into raw fields."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from incident_lake.operators import audit
from incident_lake.operators.decode import decode_segment, rejected_lines, route_segments
from incident_lake.operators.layouts import SEGMENTS
from incident_lake.sources.archives import archive_manifest, data_members, file_fingerprint, read_archive_lines
from lines import decoded, line_store, render, stored_rows


def test_data_member_is_the_largest(spark):
    rows = stored_rows(["01" + "x" * 60] * 3) + stored_rows(["readme"], member="readme.txt")
    members = data_members(line_store(spark, rows)).collect()
    assert [(m.source_file, m.member, m.nibrs_year) for m in members] == [("nibrs-2021.zip", "NIBRS2021.txt", 2021)]


def test_only_yearly_archive_names(spark):
    names = ["nibrs-2021.zip", "nibrs-2020.zip.bak", "NIBRS-2021.ZIP", "nibrs-1989.zip", "nibrs-20190.zip",
             "nibrs-2018 (1).zip", "nibrs-1990.zip", "nibrs-2039.zip", "nibrs-2040.zip"]
    rows = [r for n in names for r in stored_rows(["01"], source_file=n)]
    got = {r.source_file for r in read_archive_lines(line_store(spark, rows)).collect()}
    assert got == {"nibrs-2021.zip", "nibrs-1990.zip", "nibrs-2039.zip"}
    listing = spark.createDataFrame([(f"/raw/{n}",) for n in names], "path string")
    assert {r.nibrs_year for r in archive_manifest(listing).collect()} == {2021, 1990, 2039}


def test_decoding_latin1_terminators_and_nul(spark):
    # Made-up raw lines: a Latin-1 letter, a NUL, CR LF and LF endings, an inner CR, trailing spaces, no terminator.
    raw = [b"BH city \xe9t\xe9\x00 x\r\n", b"02 inner\rcr  \n", b"07 last", b"\n", b"0\r\n"]
    rows = [("nibrs-2016.zip", "NIBRS2016.txt", i, v) for i, v in enumerate(raw)]
    got = [r.line for r in read_archive_lines(line_store(spark, rows)).orderBy("line_no").collect()]
    assert got == ["BH city été  x", "02 inner\rcr  ", "07 last", "", "0"]


def test_route_and_reject_cover_every_line(spark):
    lines = ["01" + "a" * 10, "w1lower", "ZZjunk", "", "9", "99x", "W3", "B2" + " " * 200]
    df = decoded(spark, lines)
    routed = route_segments(df).collect()
    rejected = rejected_lines(df).collect()
    assert sorted(r.segment for r in routed) == ["01", "B2", "W3"]
    assert len(routed) + len(rejected) == len(lines)
    assert {r.reason for r in rejected} == {"unknown_segment"}


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("0123456789ABW w#-\t")), max_size=150), max_size=12))
def test_routed_plus_rejected_is_everything(spark, texts):
    df = decoded(spark, texts)
    assert route_segments(df).count() + rejected_lines(df).count() == len(texts)


def test_fields_rejoin_into_the_line(spark):
    for seg in SEGMENTS:
        if seg.code in ("BH", "B1", "B2", "B3"):
            continue
        for line in [seg.code + "".join(chr(65 + i % 26) for i in range(seg.nominal_length + 7)),
                     seg.code + "12345", seg.code]:
            row = decode_segment(decoded(spark, [line]), seg).first()
            assert "".join(row[f.name] for f in seg.layout) == line
            assert all(row[f.name] is not None for f in seg.layout)


def test_header_parts_are_cut_to_layout_length(spark):
    for seg in [s for s in SEGMENTS if s.code in ("BH", "B1", "B2", "B3")]:
        line = seg.code + "9" * (seg.nominal_length + 20)
        row = decode_segment(decoded(spark, [line]), seg).first()
        assert "".join(row[f.name] for f in seg.layout) == line[: seg.nominal_length]


def test_raw_columns_and_positions(spark):
    line = render("02", state_code="44", ori="VT001000A", incident_no="X1", incident_date="20150102",
                  ucr_offense_code="13A", attempted_or_completed="C", bias_motivation="88")
    row = decode_segment(decoded(spark, [line + "Z"], 2015), "02").first()
    assert row.ori == "VT001000A" and row.ucr_offense_code == "13A" and row.bias_motivation == "88Z"
    assert row.incident_no == "X1          "


def test_segment_counts_include_zeros(spark):
    df = decoded(spark, ["01a", "01b", "02", "zz", ""])
    counts = {(r.segment): r.line_count for r in audit.segment_counts(df).collect()}
    assert counts["01"] == 2 and counts["02"] == 1 and counts["W6"] == 0 and counts["ALL"] == 5
    assert len(counts) == 15


def test_fingerprint_matches_hashlib(spark):
    raw = [b"01abc\r\n", b"02\x00\xe9\n", b"03"]
    rows = [("nibrs-2019.zip", "NIBRS2019.txt", 5 * (i + 1), v) for i, v in enumerate(raw)]
    rows += [("nibrs-2019.zip", "readme.txt", 1, b"x\n")]
    got = file_fingerprint(line_store(spark, list(reversed(rows)))).first()
    assert got.file_hash == hashlib.sha256(b"".join(raw)).hexdigest()
    assert got.byte_count == sum(len(v) for v in raw)
    swapped = [rows[1], rows[0], rows[2]]
    swapped = [(a, b, n, v) for (a, b, _, v), n in zip(swapped, [5, 10, 15])]
    assert file_fingerprint(line_store(spark, swapped)).first().file_hash != got.file_hash


def test_real_tables_hash(spark, small_tables):
    import pyarrow.parquet as pq

    t = pq.read_table(f"{small_tables}/archive_lines.parquet").to_pandas()
    got = {r.source_file: r.file_hash for r in file_fingerprint(
        spark.read.parquet(f"{small_tables}/archive_lines.parquet")).collect()}
    for name, group in t.groupby("source_file"):
        sizes = group.groupby("member").line.apply(lambda s: sum(len(v) for v in s))
        member = sizes.sort_values(ascending=False).index[0]
        data = group[group.member == member].sort_values("line_no").line
        assert got[name] == hashlib.sha256(b"".join(data)).hexdigest()
