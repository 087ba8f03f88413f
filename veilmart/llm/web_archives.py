"""Read and write web archives packaged as ZIP files in the WACZ format.

A package contains WARC files under ``archive/``, stored without ZIP compression, and CDXJ indexes
under ``indexes/``. Packages are never extracted. One job reads the ZIP directories and indexes into
a filterable DataFrame of byte ranges; a second reads only those ranges, splitting large packages
across many tasks.

Tasks open files through Arrow, so folders can be on a shared disk, HDFS, S3 or GCS.
"""

import hashlib
import json
import posixpath
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache, partial
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    floor,
    make_valid_utf8,
    md5,
    regexp_replace,
    sha2,
    struct,
    substring_index,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_schema

from veilmart.llm import warc
from veilmart.llm.arrays import CHUNK_BYTES, rebatch_by_bytes
from veilmart.llm.corpus import text_bytes
from veilmart.llm.workers import prepare_workers
from veilmart.llm.zip_directory import (
    STORED,
    BrokenArchiveError,
    inflate,
    read_directory,
)
from veilmart.operators import skew
from veilmart.operators.joins import salted_join
from veilmart.storage import files, leaves_only_result, materialize, scratch_scope

# A task rolls over to a new package once either limit is reached.
PACKAGE_BYTES = 2**30
PACKAGE_RECORDS = 200_000
# Split size: records that start in the same split of a package are read by the same task.
STRETCH_BYTES = 8 * 2**20

_MANIFEST_NAME = "_manifest"
_WARC_NAME = "data.warc.gz"
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_BATCH_ROWS = 10_000

_PACKAGE_SCHEMA = pa.schema({"name": pa.string(), "records": pa.int64()})
_INDEX_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "mime": pa.string(),
        "digest": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "original_id": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_packages(
    pages: DataFrame,
    folder: str,
    revisit_from_bytes: int = 0,
    captured_at: datetime | None = None,
    package_bytes: int = PACKAGE_BYTES,
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WACZ packages in a new folder.

    Payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the largest id is
    written as a response and the others as revisits of it. Ties on id go to the greater url; rows
    that match on all three columns produce identical records. A null html becomes an empty payload,
    a null url becomes ``about:blank``, and a null id sorts lowest and is read back as null.

    Each package is renamed to its final name only when complete, and a retried task reuses the same
    names. ``_manifest`` lists the packages and is committed after all of them are written.
    """
    prepare_workers(pages.sparkSession)
    folder = files.qualify_path(pages.sparkSession, folder)
    url = make_valid_utf8("url").alias("url")
    rows = pages.select(
        col("page_id").cast("long"), url, text_bytes("html").alias("payload")
    )
    rows = rows.withColumn("content", sha2("payload", 256)).withColumn(
        "record_id", _record_id()
    )
    write_fn = partial(
        _write_partition,
        folder=quote(folder, safe="/:@"),
        captured_at=captured_at or datetime.now(UTC),
        package_bytes=package_bytes,
    )
    with scratch_scope():
        revisits = _revisits(rows.where(F.length("payload") >= revisit_from_bytes))
        records = rows.join(revisits, "record_id", "left").drop("content")
        # Sort deterministically so that a retried task produces the same package boundaries.
        sorted_records = records.sortWithinPartitions("record_id")
        manifest = sorted_records.mapInArrow(
            write_fn, from_arrow_schema(_PACKAGE_SCHEMA)
        )
        manifest.write.parquet(f"{folder}/{_MANIFEST_NAME}")


def read_index(spark: SparkSession, folder: str, pattern: str = "*.wacz") -> DataFrame:
    """Return the ``path``, ``offset`` and ``length`` of each indexed record in a folder's packages.

    ``url``, ``mime`` and ``digest`` come straight from the index. A package that is corrupt, has no
    index or has ZIP-compressed WARC files fails the job, with its path in the error message.
    If the folder has a manifest, it must be committed and every package it lists must exist.
    """
    prepare_workers(spark)
    if files.path_exists(spark, f"{folder}/{_MANIFEST_NAME}"):
        _require_all_packages(spark, folder)
    return _list_paths(spark, folder, pattern).mapInArrow(
        _index_partition, from_arrow_schema(_INDEX_ENTRY_SCHEMA)
    )


def read_records(entries: DataFrame) -> DataFrame:
    """Read the WARC records referenced by the given index entries.

    Each has ``record_id``, ``record_type``, ``page_id``, ``url``, ``date``, ``payload_digest`` and
    ``payload``. A revisit has no payload; its ``original_id`` references the record that stores it.
    """
    prepare_workers(entries.sparkSession)
    split_id = floor(col("offset") / STRETCH_BYTES)
    ranges = entries.select("path", "offset", "length")
    # Entries are far smaller than their records, so Spark must not coalesce partitions by size.
    ranges = ranges.repartition(skew.shuffle_partitions(entries), "path", split_id)
    sorted_ranges = ranges.sortWithinPartitions("path", "offset")
    return sorted_ranges.mapInArrow(_read_partition, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(
    records: DataFrame, inherited_cols: Iterable[str] = ("payload",)
) -> DataFrame:
    """Fill in each revisit's ``inherited_cols`` from its original record.

    The original's page id is added as ``refers_to``. Revisits with no matching original get nulls.
    """
    inherited_cols = list(inherited_cols)
    records = materialize(records, "records")
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    revisits = records.where(is_revisit).drop(*inherited_cols)
    originals = non_revisits.groupBy(col("record_id").alias("original_id")).agg(
        first("page_id").alias("refers_to"),
        *[first(name).alias(name) for name in inherited_cols],
    )
    resolved = salted_join(
        revisits, originals, ["original_id"], "left", spread_by="record_id"
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _list_paths(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return files_df.select("path")


def _require_all_packages(spark: SparkSession, folder: str) -> None:
    manifest_path = f"{folder}/{_MANIFEST_NAME}"
    if not files.list_parquet_files(spark, manifest_path):
        raise BrokenArchiveError(
            f"{folder}: the job that wrote these packages did not finish"
        )
    manifest = spark.read.schema(from_arrow_schema(_PACKAGE_SCHEMA)).parquet(
        f"{manifest_path}/*.parquet"
    )
    name = substring_index("path", "/", -1).alias("name")
    missing = manifest.join(
        _list_paths(spark, folder, "*.wacz").select(name), "name", "left_anti"
    )
    if package := missing.first():
        raise BrokenArchiveError(
            f"{folder}: {package.name} with {package.records} records is missing"
        )


def _record_id() -> Column:
    """Build a name-based UUID so that a revisit can reference a record written by another task."""
    hex_digest = md5(to_json(struct("page_id", "url", "content")))
    uuid_pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


@leaves_only_result
def _revisits(rows: DataFrame) -> DataFrame:
    """Map each record with a duplicate payload to the ``original`` record that stores it."""
    rows = materialize(rows.drop("payload"), "digests")
    originals = rows.groupBy("content").agg(
        count("*").alias("copies"),
        F.max(struct("page_id", "url", "record_id")).alias("original"),
    )
    originals = materialize(originals.where(col("copies") > 1), "originals")
    hot_keys = skew.hot_keys_from_counts(originals, ["content"], "copies")
    duplicates = salted_join(
        rows, originals, ["content"], spread_by="record_id", hot=hot_keys
    )
    revisits = duplicates.where(col("record_id") != col("original.record_id"))
    return revisits.select("record_id", "original").distinct()


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    captured_at: datetime,
    package_bytes: int,
) -> Iterator[pa.RecordBatch]:
    fs, output_dir = _resolve_filesystem(folder)
    pages = chain.from_iterable(
        batch.to_pylist() for batch in rebatch_by_bytes(batches, "payload")
    )
    # _write_package consumes the same iterator, so this loop only sees each package's first page.
    for package_num, first_page in enumerate(pages):
        name = f"pages-{TaskContext.get().partitionId():06d}-{package_num:04d}.wacz"
        temp_path = f"{output_dir}/.{uuid.uuid4().hex}.draft"
        fs.create_dir(output_dir)
        with fs.open_output_stream(temp_path, buffer_size=2**20) as sink:
            with zipfile.ZipFile(sink, "w") as package:
                record_count = _write_package(
                    package, chain([first_page], pages), captured_at, package_bytes
                )
        fs.move(temp_path, f"{output_dir}/{name}")
        yield pa.RecordBatch.from_pylist(
            [{"name": name, "records": record_count}], _PACKAGE_SCHEMA
        )


def _write_package(
    package: zipfile.ZipFile,
    pages: Iterator[dict],
    captured_at: datetime,
    package_bytes: int,
) -> int:
    """Write pages up to the package limits, add the index and metadata, and return the count."""
    index_lines, size, checksum = [], 0, hashlib.sha256()
    with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as member:
        for page in pages:
            record, entry = warc.format_record(page, captured_at)
            entry |= {"filename": _WARC_NAME, "offset": size, "length": len(record)}
            index_lines.append(warc.format_index_line(entry, captured_at))
            checksum.update(record)
            size += member.write(record)
            if size >= package_bytes or len(index_lines) >= PACKAGE_RECORDS:
                break
    index = "".join(sorted(index_lines)).encode()
    package.writestr("indexes/index.cdxj", index, zipfile.ZIP_DEFLATED)
    resources = [
        dict(
            name=posixpath.basename(path),
            path=path,
            hash=f"sha256:{digest}",
            bytes=length,
        )
        for path, digest, length in (
            (f"archive/{_WARC_NAME}", checksum.hexdigest(), size),
            ("indexes/index.cdxj", hashlib.sha256(index).hexdigest(), len(index)),
        )
    ]
    metadata = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    package.writestr("datapackage.json", json.dumps(metadata, indent=2))
    return len(index_lines)


def _index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with _open_package(path) as package:
            for entries in batched(_iter_index_entries(package), _BATCH_ROWS):
                yield pa.RecordBatch.from_pylist(
                    [e | {"path": path} for e in entries], _INDEX_ENTRY_SCHEMA
                )


def _iter_index_entries(package: pa.NativeFile) -> Iterator[dict]:
    """Yield the entries of every index in a package, with offsets relative to the package start."""
    members = read_directory(package.read_at, package.size())

    @cache
    def locate_warc(filename: str) -> tuple[int, int]:
        member = members.get(f"archive/{filename}")
        if member is None or member.method != STORED:
            raise BrokenArchiveError(
                f"archive/{filename} is missing, or not stored as it is"
            )
        return member.data_offset(package.read_at), member.stored_size

    index_names = [
        n for n in members if n.startswith("indexes/") and n.endswith(_INDEX_SUFFIXES)
    ]
    if not index_names:
        raise BrokenArchiveError("there is no index")
    for name in index_names:
        chunks = members[name].chunks(package.read_at)
        lines = _iter_lines(
            inflate(chunks, warc.GZIP_WBITS) if name.endswith(".gz") else chunks
        )
        for entry in filter(None, map(warc.parse_index_line, lines)):
            start, size = locate_warc(entry["filename"])
            if not 0 <= entry["offset"] < entry["offset"] + entry["length"] <= size:
                raise BrokenArchiveError(
                    f"{name} points outside of {entry['filename']}"
                )
            yield entry | {"offset": start + entry["offset"]}


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ranges = chain.from_iterable(batch.to_pylist() for batch in batches)
    for path, package_ranges in groupby(ranges, itemgetter("path")):
        with _open_package(path) as package:
            for group in _group_contiguous_ranges(package_ranges):
                start = group[0].start
                data = package.read_at(group[-1].stop - start, start)
                records = [
                    warc.parse_record(data[r.start - start : r.stop - start])
                    for r in group
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _group_contiguous_ranges(entries: Iterable[dict]) -> Iterator[list[range]]:
    """Group contiguous byte ranges so that each group can be read in a single request."""
    group: list[range] = []
    for entry in entries:
        byte_range = range(entry["offset"], entry["offset"] + entry["length"])
        if group and (
            byte_range.start != group[-1].stop
            or byte_range.stop - group[0].start > CHUNK_BYTES
        ):
            yield group
            group = []
        group.append(byte_range)
    yield group


@contextmanager
def _open_package(path: str) -> Iterator[pa.NativeFile]:
    fs, fs_path = _resolve_filesystem(quote(path, safe="/:@"))
    try:
        with fs.open_input_file(fs_path) as package:
            yield package
    except BrokenArchiveError as error:
        raise BrokenArchiveError(f"{path}: {error}") from error


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
