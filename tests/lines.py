"""Building archive lines for tests: render fields into fixed-width lines and wrap them as stored rows."""

from __future__ import annotations

from incident_lake.operators.layouts import BY_CODE


def render(code: str, values: dict[str, str] | None = None, **kw) -> str:
    """A line of segment ``code`` with the given field values (padded or cut to width); other fields blank."""
    values = {**(values or {}), **kw}
    seg = BY_CODE[code]
    parts = []
    for f in seg.layout:
        if f.name == "segment":
            v = code
        else:
            v = values.get(f.name, "")
        parts.append(v if f.open and f.name in values else v.ljust(f.width)[: f.width])
    return "".join(parts)


def stored_rows(lines: list[str], source_file: str = "nibrs-2021.zip", member: str = "NIBRS2021.txt",
                terminator: str = "\n") -> list[tuple]:
    """Rows of the line store for ``lines`` of one member: (source_file, member, line_no, bytes)."""
    return [(source_file, member, 10 * (i + 1), (line + terminator).encode("latin-1")) for i, line in enumerate(lines)]


LINE_STORE_SCHEMA = "source_file string, member string, line_no bigint, line binary"


def line_store(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, LINE_STORE_SCHEMA)


def decoded(spark, lines: list[str], year: int = 2021):
    """Decoded lines ``(nibrs_year, source_file, line_no, line)`` straight from text."""
    return spark.createDataFrame([(year, f"nibrs-{year}.zip", i, line) for i, line in enumerate(lines)],
                                 "nibrs_year int, source_file string, line_no bigint, line string")
