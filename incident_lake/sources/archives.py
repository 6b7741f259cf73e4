"""Archive sources: the folder listing, the data member's lines and their fingerprint.

The line store has one row per line of a member of a yearly zip archive:
``(source_file, member, line_no, line binary)``.  A yearly archive is named
``nibrs-YYYY.zip`` with YYYY in 1990-2039; its data member is the member whose
line values total the most bytes (archives also carry small decoy members).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Whole-name pattern of a yearly archive: case-sensitive, year 1990-2039, nothing before or after.
ARCHIVE_NAME = r"\Anibrs-(199[0-9]|20[0-3][0-9])\.zip\z"

# The same names as a list: looking a name up is much cheaper than matching the pattern on every line.
ARCHIVE_NAMES = [f"nibrs-{year}.zip" for year in range(1990, 2040)]


class MissingArchiveError(ValueError):
    """A requested archive year has no archive in the folder."""


def archive_year(name: Column) -> Column:
    """The year of a yearly archive name, or NULL when the name is not one."""
    return F.when(name.rlike(ARCHIVE_NAME), F.regexp_extract(name, ARCHIVE_NAME, 1).cast("int"))


def archive_manifest(listing: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """Yearly archives of a folder listing: ``(path, nibrs_year)``.

    Only the last part of the path counts, and it must be exactly ``nibrs-YYYY.zip``;
    ``.bak``/``.part`` suffixes, copies, other case and out-of-range years are not archives.
    With ``years`` given, a requested year that has no archive raises ``MissingArchiveError``
    (checked on the small manifest, one row per archive).
    """
    name = F.regexp_extract(F.col("path"), r"([^/]*)\z", 1)
    manifest = (listing.select("path", archive_year(name).alias("nibrs_year"))
                .where(F.col("nibrs_year").isNotNull()))
    if years is not None:
        wanted = sorted(set(int(y) for y in years))
        manifest = manifest.where(F.col("nibrs_year").isin(wanted))
        found = {r.nibrs_year for r in manifest.select("nibrs_year").distinct().collect()}
        missing = [y for y in wanted if y not in found]
        if missing:
            raise MissingArchiveError(f"no archive for requested year(s) {missing}")
    return manifest


def data_members(archive_lines: DataFrame, *totals: Column) -> DataFrame:
    """Per yearly archive, the member whose line values total the most bytes.

    Returns ``(source_file, member, nibrs_year, byte_count)``, one row per archive, and the member's
    further ``totals``, which are named aggregates of its lines.
    The byte totals are a map-side-combined aggregate, so only one small row per
    (archive, member) is shuffled; ties go to the smaller member name.
    """
    sizes = (archive_lines
             .where(F.col("source_file").isin(ARCHIVE_NAMES))
             .groupBy("source_file", "member")
             .agg(F.sum(F.octet_length("line")).alias("byte_count"), *totals))
    best = Window.partitionBy("source_file").orderBy(F.col("byte_count").desc(), F.col("member"))
    return (sizes.withColumn("_rank", F.row_number().over(best))
            .where(F.col("_rank") == 1)
            .select("source_file", "member", archive_year(F.col("source_file")).alias("nibrs_year"),
                    "byte_count", *sizes.columns[3:]))


def data_member_keys(archive_lines: DataFrame, members: DataFrame | None = None) -> list[tuple[str, str]]:
    """``(source_file, member)`` of every yearly archive's data member, collected to the driver.

    ``members`` may hold the result of ``data_members`` if it is known.

    The result has one entry per yearly archive, so at most 50 (years 1990-2039,
    enforced by the name pattern): a proven bound, whatever the size of the store.
    """
    members = data_members(archive_lines) if members is None else members
    return [(r.source_file, r.member) for r in members.select("source_file", "member").collect()]


def is_data_member(keys: list[tuple[str, str | None]]) -> Column:
    """Exact match on one of the given ``(source_file, member)`` pairs; Parquet can push it down.

    A pair without a member stands for an archive of which only the data member was read.
    """
    cond = F.lit(False)
    for source_file, member in keys:
        same = F.col("source_file") == F.lit(source_file)
        cond = cond | (same if member is None else same & (F.col("member") == F.lit(member)))
    return cond


def data_member_lines(archive_lines: DataFrame, keys: list[tuple[str, str]] | None = None) -> DataFrame:
    """Raw rows of each archive's data member, tagged with ``nibrs_year``.

    The data members are chosen once (``data_member_keys``, a small aggregate) unless
    ``keys`` are given; the rows are then a filtered scan of the line store, with no
    join and no shuffle.
    """
    keys = data_member_keys(archive_lines) if keys is None else keys
    year = F.substring(F.col("source_file"), 7, 4).cast("int")
    return archive_lines.where(is_data_member(keys)).withColumn("nibrs_year", year)


def archive_names(archive_lines: DataFrame) -> list[str]:
    """The yearly archives of a line store, by name: at most 50, as the name pattern allows no more."""
    names = archive_lines.where(F.col("source_file").rlike(ARCHIVE_NAME)).select("source_file").distinct()
    return sorted(r.source_file for r in names.collect())


def revised_lines(archive_lines: DataFrame, updates: DataFrame) -> DataFrame:
    """The line store after corrected and new archives: those of ``updates``, and the others as they were."""
    replaced = archive_names(updates)
    return archive_lines.where(~F.col("source_file").isin(replaced)).unionByName(updates)


def terminator_length(raw: Column) -> Column:
    """Bytes of the final line terminator: 2 for CR LF, 1 for a lone LF, else 0."""
    return (F.when(F.substring(raw, -2, 2) == F.lit(b"\r\n"), F.lit(2))
            .when(F.substring(raw, -1, 1) == F.lit(b"\n"), F.lit(1))
            .otherwise(F.lit(0)))


def decode_line(raw: Column) -> Column:
    """Latin-1 bytes to text: drop one final LF or CR LF, turn each NUL into a space.

    Every byte is one character in Latin-1, so decoding never fails and the text is
    as long as the bytes; the terminator is found and cut off on the bytes, so each
    line is decoded once.  Inner CRs and trailing spaces are kept.
    """
    body = F.substr(raw, F.lit(1), F.octet_length(raw) - terminator_length(raw))
    return F.replace(F.decode(body, "ISO-8859-1"), F.lit("\u0000"), F.lit(" "))


def has_code(raw: Column, codes: Sequence[str]) -> Column:
    """True for raw lines that start with one of the two-character codes, told by their first two bytes."""
    return F.substring(raw, 1, 2).isin(*[F.lit(code.encode("latin-1")) for code in codes])


def read_archive_lines(archive_lines: DataFrame, keys: list[tuple[str, str]] | None = None,
                       codes: Sequence[str] | None = None) -> DataFrame:
    """Decoded data-member lines: ``(nibrs_year, source_file, line_no, line)``, repeats kept.

    With ``codes``, only the lines of those record types; the others are dropped before
    they are decoded.
    """
    keys = data_member_keys(archive_lines) if keys is None else keys
    if codes is not None:  # first, as it costs less than telling the members apart
        archive_lines = archive_lines.where(has_code(F.col("line"), codes))
    rows = data_member_lines(archive_lines, keys)
    return rows.select("nibrs_year", "source_file", "line_no", decode_line(F.col("line")).alias("line"))


#: The fingerprint's lines are sorted in stretches of so many line numbers and hashed in blocks of about so many bytes.
STRETCH, BLOCK_BYTES = 10_000, 1 << 16

#: A task sorts about so many lines, however large the archives are.
SORTED_LINES = 1_000_000


def _binary_bytes(values: pa.Array) -> memoryview:
    """The concatenated bytes of a binary Arrow array, without copying row by row."""
    import numpy as np

    offset_type = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    _, offsets_buf, data_buf = values.buffers()
    offsets = np.frombuffer(offsets_buf, dtype=offset_type)[values.offset: values.offset + len(values) + 1]
    if data_buf is None or len(offsets) == 0:
        return memoryview(b"")
    return memoryview(data_buf)[int(offsets[0]): int(offsets[-1])]


def _joined_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines that arrive in order, joined into compressed blocks of about ``BLOCK_BYTES`` with their first line number.

    A block never spans two stretches of ``STRETCH`` line numbers, as the next stretch may lie in another task.
    """
    import numpy as np
    import pyarrow.compute as pc

    for batch in batches:
        if batch.num_rows == 0:
            continue
        names, numbers, values = batch.column("source_file"), batch.column("line_no").to_numpy(), batch.column("line")
        filled = np.cumsum(pc.binary_length(values).to_numpy(zero_copy_only=False), dtype=np.int64) // BLOCK_BYTES
        cut = pc.not_equal(names[1:], names[:-1]).to_numpy(zero_copy_only=False) | (np.diff(numbers // STRETCH) != 0) | (np.diff(filled) != 0)
        starts = np.concatenate(([0], np.flatnonzero(cut) + 1))
        blocks = [_binary_bytes(values.slice(a, b - a)) for a, b in zip(starts, [*starts[1:], len(names)])]
        yield pa.RecordBatch.from_arrays(
            [names.take(pa.array(starts)), pa.array(numbers[starts], pa.int64()),
             pa.array([len(b) for b in blocks], pa.int64()),
             pa.array([pa.compress(b, "zstd", asbytes=True) for b in blocks], pa.binary())],
            names=["source_file", "line_no", "size", "block"])


def _sha256_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Running SHA-256 per archive over the blocks of ``_joined_lines``, which arrive in (source_file, line_no) order."""
    import hashlib

    current = None
    digest = None
    count = 0
    files, hashes, counts = [], [], []

    def flush():
        if current is not None:
            files.append(current)
            hashes.append(digest.hexdigest())
            counts.append(count)

    for batch in batches:
        for name, size, block in zip(batch.column("source_file").to_pylist(), batch.column("size").to_pylist(), batch.column("block")):
            if name != current:
                flush()
                current, digest, count = name, hashlib.sha256(), 0
            digest.update(pa.decompress(block.as_buffer(), size, "zstd"))
            count += size
    flush()
    yield pa.RecordBatch.from_arrays(
        [pa.array(files, pa.string()), pa.array(hashes, pa.string()), pa.array(counts, pa.int64())],
        names=["source_file", "file_hash", "byte_count"])


def line_blocks(lines: DataFrame, line_count: int | None = None) -> DataFrame:
    """``(source_file, line_no, size, block)``: lines ``(source_file, line_no, line)`` joined in order and compressed.

    A block holds ``size`` bytes, packed with Zstandard; ``line_no`` is its first.  All tasks take part, so whoever needs
    a whole file in order has only its compressed blocks to sort.  The lines are counted first unless ``line_count`` is
    given, so that more of them mean more tasks and not larger ones.
    """
    line_count = lines.count() if line_count is None else line_count
    n_parts = max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), line_count // SORTED_LINES + 1)
    return (lines.select("source_file", "line_no", "line")
            .repartition(n_parts, "source_file", F.floor(F.col("line_no") / STRETCH))
            .sortWithinPartitions("source_file", "line_no")
            .mapInArrow(_joined_lines, "source_file string, line_no bigint, size bigint, block binary"))


def by_archive(blocks: DataFrame, archive: Column) -> DataFrame:
    """Blocks with one task per yearly archive, so that no task holds two of them; other names are spread by hash."""
    n_parts = len(ARCHIVE_NAMES)
    return blocks.repartitionById(n_parts, F.coalesce(archive_year(archive), F.hash(archive)))


def file_fingerprint(archive_lines: DataFrame, keys: list[tuple[str, str]] | None = None,
                     line_count: int | None = None) -> DataFrame:
    """SHA-256 of each archive's data member: ``(source_file, nibrs_year, byte_count, file_hash)``.

    The digest is of the line values exactly as stored (terminators and NULs included),
    concatenated in ``line_no`` order.  All tasks first sort lines, a stretch of line
    numbers each, and join them into compressed blocks.  SHA-256 is a sequential chain, so one
    task per archive then puts the blocks in order and feeds them to the hash in Arrow
    batches; it sorts and holds compressed bytes only.  All archives hash in parallel.
    ``line_count``, the number of these lines, spares a scan if it is known.
    """
    lines = data_member_lines(archive_lines, keys)
    hashed = (by_archive(line_blocks(lines, line_count), F.col("source_file"))
              .sortWithinPartitions("source_file", "line_no")
              .select("source_file", "size", "block")
              .mapInArrow(_sha256_stream, "source_file string, file_hash string, byte_count bigint"))
    return hashed.select("source_file", archive_year(F.col("source_file")).alias("nibrs_year"),
                         "byte_count", "file_hash")
