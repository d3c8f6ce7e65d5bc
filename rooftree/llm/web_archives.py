"""Web archives packaged as ZIP files, laid out like WACZ: WARC files stored beside their indexes.

Packages are read without extraction. The first stage lists the members in each package's central
directory and converts its indexes into byte ranges. The ranges are then repartitioned so that many
tasks can read one large package in parallel, each fetching adjacent records in a single range read.

Packages can be stored on any file system that Arrow can open from the executors.
"""

import hashlib
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rooftree.functions.numbers import integer_divide
from rooftree.llm.columns import text_or_empty
from rooftree.llm.warc_records import (
    build_record,
    decompress_gzip,
    format_index_line,
    parse_index,
    parse_record,
)
from rooftree.llm.words import map_batches
from rooftree.llm.zip_directory import STORED, list_members
from rooftree.operators.joins import Lookup
from rooftree.session import written

MIN_REVISIT_BYTES = 1000
PACKAGE_BYTES = 2**30
RANGE_BYTES = 2**21

# Package folder layout and the names of the members this module writes.
_WARC_FOLDER = "archive/"
_INDEX_FOLDER = "indexes/"
_WARC = "data.warc.gz"
_INDEX = "index.cdxj"
_MANIFEST = "datapackage.json"
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")

# The index is sorted in memory, so also roll over to a new package once it reaches this size.
_INDEX_BYTES = 2**25
_RANGES_PER_BATCH = 10_000

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_packages(
    pages: DataFrame,
    output_dir: str,
    fetched_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write one record per page, dated ``fetched_at`` in UTC, and return each package's ``path``.

    Pages with identical ``html`` of at least ``min_revisit_bytes`` are deduplicated: the one with
    the largest ``page_id`` becomes the response record and the rest become revisit records. Null
    html gives an empty payload, a null or empty ``url`` becomes ``urn:page:ID``, and a null id is
    omitted from its record. Duplicate rows each get a record, other columns are ignored, and empty
    input produces no packages.

    Each task attempt writes its own files, and only those of the successful attempt are returned.
    Read the returned paths rather than listing ``output_dir``.
    """
    payload = text_or_empty("html").cast("binary")
    content_hash = F.when(
        F.length(payload) >= min_revisit_bytes, F.unhex(F.sha2(payload, 256))
    )
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        text_or_empty("url").alias("url"),
        payload.alias("payload"),
        content_hash.alias("content"),
    )
    duplicate_hashes = (
        hashed_pages.groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("content").alias("n"))
        .where("n > 1")
    )
    pages_with_original = Lookup(duplicate_hashes, ["content"]).attach(hashed_pages)
    original_id = F.nullif("original", "page_id").alias("original")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for first_row in rows:
            path = f"{output_dir.rstrip('/')}/{uuid.uuid4().hex}.wacz"
            _write_package(path, chain([first_row], rows), fetched_at, package_bytes)
            yield pa.record_batch({"path": [path]})

    records = pages_with_original.select("page_id", "url", "payload", original_id)
    return written(map_batches(records, write_partition, "path string", "payload"))


def read_packages(packages: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Return one row per indexed record of the packages in the ``path`` column.

    Each row has ``record_id``, ``record_type``, ``url``, the record id it ``refers_to``, the
    declared ``payload_digest`` in hexadecimal, the ``payload`` without HTTP headers, and
    ``page_id`` if this module wrote the record. Null paths, duplicate paths and other columns are
    ignored, and empty input gives an empty result. A package that is corrupt, lacks an index or
    has a compressed WARC member fails the job with an error that names its path.
    """

    def list_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with _open_package(path) as file:
                for ranges in batched(_record_ranges(file), _RANGES_PER_BATCH):
                    columns = [path] * len(ranges), *map(list, zip(*ranges))
                    yield pa.record_batch(list(columns), ["path", "start", "end"])

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for path, package_rows in groupby(rows, itemgetter("path")):
            with _open_package(path) as file:
                for _, adjacent_rows in groupby(package_rows, itemgetter("stretch")):
                    yield _read_records(
                        file, [(row["start"], row["end"]) for row in adjacent_rows]
                    )

    n_partitions = packages.sparkSession.sparkContext.defaultParallelism
    return (
        packages.select("path")
        .dropna()
        .repartition(n_partitions, "path")
        .distinct()
        .mapInArrow(list_ranges, "path string, start bigint, end bigint")
        .withColumn("stretch", integer_divide(F.col("start"), range_bytes))
        # Range rows are small but expensive to process, so AQE must not coalesce these partitions.
        .repartition(2 * n_partitions, "path", "stretch")
        .sortWithinPartitions("path", "start")
        .mapInArrow(fetch_records, from_arrow_schema(_RECORD_SCHEMA))
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the given columns of the record each row ``refers_to``.

    The struct is null if there is no such record. The input is materialized first, so drop
    unneeded data before calling.
    """
    records = written(records.drop("original"))
    referenced_ids = (
        records.select(F.col("refers_to").alias("record_id")).dropna().distinct()
    )
    originals = (
        Lookup(referenced_ids, ["record_id"])
        .matching(records)
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.max(F.struct(*columns)).alias("original"))
    )
    return Lookup(originals, ["refers_to"]).attach(records)


def _write_package(
    path: str, pages: Iterable[dict], fetched_at: datetime, max_bytes: int
) -> None:
    """Stream pages into a package until it reaches a size limit or the input is exhausted."""
    filesystem, file_path = FileSystem.from_uri(path)
    filesystem.create_dir(file_path.rpartition("/")[0])
    index_lines = []
    index_bytes = 0
    offset = 0
    checksum = hashlib.sha256()
    with filesystem.open_output_stream(file_path) as sink, zipfile.ZipFile(
        sink, "w"
    ) as package:
        with package.open(_WARC_FOLDER + _WARC, "w", force_zip64=True) as warc:
            for page in pages:
                record, entry = build_record(page, fetched_at)
                warc.write(record)
                checksum.update(record)
                entry |= {"filename": _WARC, "offset": offset, "length": len(record)}
                index_lines.append(format_index_line(entry, fetched_at))
                offset, index_bytes = offset + len(record), index_bytes + len(
                    index_lines[-1]
                )
                if offset >= max_bytes or index_bytes >= _INDEX_BYTES:
                    break
        index = b"".join(sorted(index_lines))
        package.writestr(_INDEX_FOLDER + _INDEX, index)
        resources = [
            _resource_descriptor(_WARC_FOLDER, _WARC, offset, checksum.hexdigest()),
            _resource_descriptor(
                _INDEX_FOLDER, _INDEX, len(index), hashlib.sha256(index).hexdigest()
            ),
        ]
        package.writestr(
            _MANIFEST, json.dumps({"profile": "data-package", "resources": resources})
        )


def _resource_descriptor(folder: str, name: str, n_bytes: int, sha256: str) -> dict:
    return {
        "name": name,
        "path": folder + name,
        "bytes": n_bytes,
        "hash": f"sha256:{sha256}",
    }


@contextmanager
def _open_package(path: str) -> Iterator[pa.NativeFile]:
    filesystem, file_path = FileSystem.from_uri(path)
    with filesystem.open_input_file(file_path) as file:
        try:
            yield file
        except (ValueError, KeyError, zlib.error) as error:
            raise ValueError(f"{path} cannot be read: {error!r}") from error


def _record_ranges(file: pa.NativeFile) -> Iterator[tuple[int, int]]:
    """Yield the start and end byte offsets of each indexed record within the package."""
    warcs, indexes = {}, []
    for member in list_members(file):
        if member.name.startswith(_INDEX_FOLDER) and member.name.endswith(
            _INDEX_SUFFIXES
        ):
            indexes.append(member)
        elif member.name.startswith(_WARC_FOLDER) and not member.name.endswith("/"):
            if member.method != STORED:
                raise ValueError(
                    f"{member.name} is compressed, so it cannot be read in ranges."
                )
            warcs[member.name.removeprefix(_WARC_FOLDER)] = (
                member.start(file),
                member.size,
            )
    if warcs and not indexes:
        raise ValueError("It has no index.")

    for index in indexes:
        chunks = (
            decompress_gzip(index.chunks(file))
            if index.name.endswith(".gz")
            else index.chunks(file)
        )
        for name, offset, length in parse_index(chunks):
            start, size = warcs[name]
            if not 0 <= offset < offset + length <= size:
                raise ValueError(f"The index points outside {name}.")
            yield start + offset, start + offset + length


def _read_records(file: pa.NativeFile, ranges: list[tuple[int, int]]) -> pa.RecordBatch:
    read_start = ranges[0][0]
    read_end = max(end for _, end in ranges)
    data = file.read_at(read_end - read_start, read_start)
    records = [
        parse_record(data[start - read_start : end - read_start])
        for start, end in ranges
    ]
    return pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
