"""Routing lines to segments and cutting them into raw fixed-width fields.

One table operator serves all 14 record types: the layout is data, and each
field is a ``substring`` of the decoded line.  A field past the end of a short
line is shorter or empty, never NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .layouts import BY_CODE, SEGMENT_CODES, Field, Segment

REJECT_UNKNOWN_SEGMENT = "unknown_segment"


def segment_code(line: Column) -> Column:
    """The first two characters of a line (shorter for empty or one-character lines)."""
    return F.substring(line, 1, 2)


def is_known_segment(line: Column) -> Column:
    """True when the line starts with one of the 14 segment codes (case-sensitive)."""
    return segment_code(line).isin(*SEGMENT_CODES)


def route_segments(lines: DataFrame) -> DataFrame:
    """Lines whose first two characters are a segment code, with that code as ``segment``.

    Input: decoded lines with ``nibrs_year, source_file, line_no, line``.
    """
    return (lines.where(is_known_segment(F.col("line")))
            .select("nibrs_year", segment_code(F.col("line")).alias("segment"),
                    "source_file", "line_no", "line"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines with no known segment code (blank, short, lower-case or unknown codes), with a reason."""
    return (lines.where(~is_known_segment(F.col("line")))
            .select("nibrs_year", "source_file", "line_no", "line",
                    F.lit(REJECT_UNKNOWN_SEGMENT).alias("reason")))


def cut_field(line: Column, f: Field, *, nominal: bool = False) -> Column:
    """One field of a fixed-width line; an open last field runs to the line end unless ``nominal``."""
    if f.open and not nominal:
        return F.substr(line, F.lit(f.start))
    return F.substring(line, f.start, f.width)


def cut_fields(line: Column, layout, *, nominal: bool = False) -> list[Column]:
    return [cut_field(line, f, nominal=nominal).alias(f.name) for f in layout]


def cut_line(lines: DataFrame, layout: Sequence[Field]) -> DataFrame:
    """``nibrs_year`` and the fields of ``cut_fields``.

    In a line of ASCII only, characters are bytes: its fields are cut at once, without a walk over the characters
    before them.  Other lines are cut by characters.
    """
    line, plain = F.col("line"), F.col("_bytes")

    def cut(f: Field) -> Column:
        part = F.substr(plain, F.lit(f.start)) if f.open else F.substring(plain, f.start, f.width)
        return F.when(plain.isNotNull(), part.cast("string")).otherwise(cut_field(line, f)).alias(f.name)

    ascii_bytes = F.when(F.octet_length(line) == F.char_length(line), line.cast("binary"))
    return (lines.select(F.col("nibrs_year").cast("int").alias("nibrs_year"), "line", ascii_bytes.alias("_bytes"))
            .select("nibrs_year", *map(cut, layout)))


def decode_segment(lines: DataFrame, segment: Segment | str) -> DataFrame:
    """Raw table of one segment: ``nibrs_year`` then every layout field as an untrimmed string.

    ``lines`` needs ``nibrs_year`` and ``line``; only lines starting exactly with the
    segment code are kept, repeats included.
    """
    seg = BY_CODE[segment] if isinstance(segment, str) else segment
    return cut_line(lines.where(segment_code(F.col("line")) == F.lit(seg.code)), seg.layout)


def raw_to_line(seg: Segment) -> Column:
    """Rebuild a line from a raw table's fields: they are contiguous, so joining them gives the line back."""
    return F.concat(*[F.col(f.name) for f in seg.layout])
