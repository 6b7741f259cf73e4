"""Yearly zip archives as a Spark data source: their data members' lines, and fingerprints taken while reading.

An archive is named ``nibrs-YYYY.zip``.  Its data member is the one with the largest uncompressed size, ties going to
the smaller name.  A compressed member can only be read from its start, so each archive is one partition.  Members
stream by in pieces; memory does not depend on their size.
"""

from __future__ import annotations

import hashlib
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from .archives import ARCHIVE_NAME, archive_year, decode_line

LINES = "source_file string, member string, line_no bigint, line binary"
FINGERPRINTS = "source_file string, member string, byte_count bigint, file_hash string"
PIECE = 1 << 22


class ArchiveError(ValueError):
    """An archive that is empty, damaged, or packed in a way that can't be read."""


@dataclass
class Archive(InputPartition):
    """One zip archive, by the folder's address and its name there."""

    folder: str
    name: str


def archives_in(folder: str) -> list[str]:
    """The yearly archives of a folder by name: at most 50, as the name pattern allows no more."""
    store, place = pafs.FileSystem.from_uri(folder)
    files = (f.base_name for f in store.get_file_info(pafs.FileSelector(place)) if f.type == pafs.FileType.File)
    return sorted(name for name in files if re.match(ARCHIVE_NAME.replace(r"\z", r"\Z"), name))


def _pieces(archive: Archive) -> Iterator[tuple[str, bytes]]:
    """The data member's name and its bytes in order; damage anywhere in it is an error that names the archive."""
    store, place = pafs.FileSystem.from_uri(archive.folder)
    try:
        with store.open_input_file(f"{place}/{archive.name}") as file, zipfile.ZipFile(file) as packed:
            members = [m for m in packed.infolist() if m.file_size]
            if not members:
                raise ArchiveError("it holds no data")
            largest = min(members, key=lambda m: (-m.file_size, m.filename))
            with packed.open(largest) as data:
                while piece := data.read(PIECE):
                    yield largest.filename, piece
    except (ValueError, zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError) as error:
        raise ArchiveError(f"archive {archive.name} can't be read: {error}") from error


def _cut(data: bytes, last: bool) -> tuple[pa.Array, bytes]:
    """The lines of ``data`` with their terminators, and what follows the last LF, which is a line if it is the ``last``."""
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1
    if last and (not len(ends) or ends[-1] < len(data)):
        ends = np.append(ends, len(data))
    offsets = np.concatenate(([0], ends)).astype(np.int32)
    lines = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return lines, data[offsets[-1]:]


class _Lines(DataSourceReader):
    """Every line of the archives' data members, numbered from 1."""

    def __init__(self, folder: str, names: list[str]):
        self.folder, self.names = folder, names

    def partitions(self) -> Sequence[Archive]:
        return [Archive(self.folder, name) for name in self.names]

    def read(self, partition: Archive) -> Iterator[pa.RecordBatch]:
        count, rest, member = 0, b"", ""
        for member, piece in _pieces(partition):
            lines, rest = _cut(rest + piece, last=False)
            yield self._batch(partition, member, count, lines)
            count += len(lines)
        if rest:
            yield self._batch(partition, member, count, _cut(rest, last=True)[0])

    @staticmethod
    def _batch(archive: Archive, member: str, before: int, lines: pa.Array) -> pa.RecordBatch:
        same = [pa.array([name] * len(lines), pa.string()) for name in (archive.name, member)]
        numbers = pa.array(np.arange(before + 1, before + len(lines) + 1), pa.int64())
        return pa.record_batch([*same, numbers, lines], names=["source_file", "member", "line_no", "line"])


class _Fingerprints(_Lines):
    """The size and SHA-256 of the archives' data members."""

    def read(self, partition: Archive) -> Iterator[pa.RecordBatch]:
        digest, size, member = hashlib.sha256(), 0, ""
        for member, piece in _pieces(partition):
            digest.update(piece)
            size += len(piece)
        yield pa.record_batch([pa.array([v]) for v in (partition.name, member, size, digest.hexdigest())],
                              names=["source_file", "member", "byte_count", "file_hash"])


class IncidentArchives(DataSource):
    """``spark.read.format("incident_archives").load(folder)``; option ``content`` is ``lines`` or ``fingerprints``.

    Option ``names`` restricts it to some archives, separated by commas.
    """

    @classmethod
    def name(cls) -> str:
        return "incident_archives"

    def schema(self) -> str:
        return FINGERPRINTS if self.options.get("content") == "fingerprints" else LINES

    def reader(self, schema) -> DataSourceReader:
        folder = self.options["path"].rstrip("/")
        names = self.options["names"].split(",") if "names" in self.options else archives_in(folder)
        return (_Fingerprints if self.options.get("content") == "fingerprints" else _Lines)(folder, names)


def _load(spark: SparkSession, folder: str, names: Sequence[str] | None, content: str) -> DataFrame:
    spark.dataSource.register(IncidentArchives)
    reader = spark.read.format("incident_archives").option("content", content)
    if names is not None:
        if not names:
            return spark.createDataFrame([], FINGERPRINTS if content == "fingerprints" else LINES)
        reader = reader.option("names", ",".join(names))
    return reader.load(folder)


def zip_lines(spark: SparkSession, folder: str, names: Sequence[str] | None = None) -> DataFrame:
    """The line store of a folder of archives: ``(source_file, member, line_no, line)``, data members only."""
    return _load(spark, folder, names, "lines")


def zip_fingerprints(spark: SparkSession, folder: str, names: Sequence[str] | None = None) -> DataFrame:
    """``(source_file, nibrs_year, byte_count, file_hash)`` per archive, hashed in one pass over its data member.

    The hash equals that of ``archives.file_fingerprint`` over the extracted lines, but no line is shuffled.
    """
    return _load(spark, folder, names, "fingerprints").select(
        "source_file", archive_year(F.col("source_file")).alias("nibrs_year"), "byte_count", "file_hash")


def read_zip_archives(spark: SparkSession, folder: str, names: Sequence[str] | None = None) -> DataFrame:
    """Decoded data-member lines ``(nibrs_year, source_file, line_no, line)`` of a folder of archives."""
    return zip_lines(spark, folder, names).select(
        archive_year(F.col("source_file")).alias("nibrs_year"), "source_file", "line_no", decode_line(F.col("line")).alias("line"))
