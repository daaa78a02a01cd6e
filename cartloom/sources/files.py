"""List, read and write whole files on the executors as rows of (file_name, body).

Spark's writers generate their own file names, but these names hold the extraction timestamp and
must be preserved. Its readers skip empty files and names starting with a dot or underscore, but no
file may be dropped here. Tasks therefore use Arrow's file systems: local, HDFS, S3, GCS and Azure.
The task functions are self-contained, so executors do not need this package installed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.session import ScratchSpace, allow_repeated_json_keys, materialize
from cartloom.sources.filesystem import get_file_system, to_hadoop_path, qualified_uri
from cartloom.sources.inputs import file_stream
from cartloom.sources.literals import create_literal_df

TRANSFERS_PER_TASK = 8

_LISTING_SCHEMA = "uri string, path string, is_folder boolean, size_bytes bigint, saved_at timestamp_ntz"
_TEMP_FILE_PATTERN = r"/\.[0-9a-f]{32}\.draft\z"

# Percent-encodings for characters that are invalid in file names or would allow path traversal.
_ESCAPES = {"2F": "/", "00": "\0", "2E": ".", "3A": ":"}
_ESCAPE_LOOKAHEAD = f"(?=(25)*({'|'.join(_ESCAPES)}))"


def list_files(
    spark: SparkSession, *folders: str, subfolders: str | None = None
) -> DataFrame:
    """List files with sizes and UTC modification times but no bodies, skipping missing folders.

    Subfolders whose names start with ``subfolders`` are also listed, in parallel tasks.
    """
    uris = [(_to_arrow_uri(spark, folder), None) for folder in folders]
    listing_df = _list_folder_contents(
        create_literal_df(spark, "uri string, path string", uris)
    )
    basename = F.substring_index("path", "/", -1)
    if subfolders:
        listing_df = materialize(listing_df)
        subfolders_df = listing_df.filter(
            F.col("is_folder") & basename.startswith(subfolders)
        )
        listing_df = listing_df.union(
            _list_folder_contents(_repartition_for_transfers(subfolders_df))
        )
    files_df = listing_df.filter(
        ~F.col("is_folder") & ~F.col("path").rlike(_TEMP_FILE_PATTERN)
    )
    return files_df.select(
        _unescape(basename).alias("file_name"), "size_bytes", "saved_at", "uri", "path"
    )


def with_bodies(listing_df: DataFrame) -> DataFrame:
    """Read the listed files into a ``body`` column, which is null for files deleted since listing."""
    allow_repeated_json_keys(listing_df.sparkSession)
    template_df = listing_df.drop("uri", "path").withColumn("body", F.lit(b""))
    metadata_cols = template_df.columns[:-1]
    max_workers = TRANSFERS_PER_TASK

    def download(batches):
        from concurrent.futures import ThreadPoolExecutor
        from functools import cache

        import pyarrow as pa
        from pyarrow.fs import FileSystem

        get_fs = cache(lambda uri: FileSystem.from_uri(uri)[0])

        def read_file(uri: str, path: str) -> bytes | None:
            try:
                with get_fs(uri).open_input_stream(path, compression=None) as stream:
                    return stream.read()
            except FileNotFoundError:
                return None

        with ThreadPoolExecutor(max_workers) as pool:
            for batch in batches:
                for offset in range(0, len(batch), 4 * max_workers):
                    chunk = batch.slice(offset, 4 * max_workers)
                    bodies = pool.map(
                        read_file, chunk["uri"].to_pylist(), chunk["path"].to_pylist()
                    )
                    yield chunk.select(metadata_cols).append_column(
                        "body", pa.array(bodies, pa.binary())
                    )

    files_df = _repartition_for_transfers(listing_df).mapInArrow(
        download, template_df.schema.toNullable()
    )
    return files_df.withColumn("body", F.col("body").cast("string"))


def read_files(
    spark: SparkSession, *folders: str, prefix: str = "", subfolders: str | None = None
) -> DataFrame:
    """Return the name and body of each file from ``list_files`` whose name starts with ``prefix``."""
    listing_df = list_files(spark, *folders, subfolders=subfolders).drop(
        "size_bytes", "saved_at"
    )
    return with_bodies(listing_df.filter(F.col("file_name").startswith(prefix)))


def write_files(files_df: DataFrame, root: str, *folders: Column) -> DataFrame:
    """Write each file to ``root/[folders/]file_name`` and return the rows without their bodies.

    Rows from ``list_files`` are copied by the file system without being read. Each write is atomic
    and overwrites any file of the same name, so task retries and reruns are idempotent. File names
    come from the data and are preserved, apart from the percent-encodings in ``_ESCAPES``.
    """
    spark = files_df.sparkSession
    get_file_system(spark, root).mkdirs(to_hadoop_path(spark, root))
    uri = _to_arrow_uri(spark, root)
    manifest_schema = files_df.drop("body", "uri", "path").schema
    metadata_cols = manifest_schema.names
    max_workers = TRANSFERS_PER_TASK
    content_cols = ["body"] if "body" in files_df.columns else ["uri", "path"]

    def upload(batches):
        import uuid
        from concurrent.futures import ThreadPoolExecutor
        from functools import cache

        from pyarrow.fs import FileSystem, copy_files

        target_fs, base_path = FileSystem.from_uri(uri)
        puts_are_atomic = target_fs.type_name in ("s3", "gcs")
        resolve_uri = cache(FileSystem.from_uri)
        ensure_dir = cache(target_fs.create_dir)

        def write_file(file: dict) -> None:
            directory = f"{base_path}/{file['_folder']}".rstrip("/")
            final_path = write_path = f"{directory}/{file['_name']}"
            if not puts_are_atomic:
                ensure_dir(directory)
                write_path = f"{directory}/.{uuid.uuid4().hex}.draft"
            if "body" in file:
                with target_fs.open_output_stream(
                    write_path, compression=None
                ) as stream:
                    stream.write(file["body"])
            elif (source_fs := resolve_uri(file["uri"])[0]).equals(target_fs):
                target_fs.copy_file(file["path"], write_path)
            else:
                copy_files(file["path"], write_path, source_fs, target_fs)
            if write_path != final_path:
                target_fs.move(write_path, final_path)

        with ThreadPoolExecutor(
            1 if target_fs.type_name == "local" else max_workers
        ) as pool:
            for batch in batches:
                list(
                    pool.map(
                        write_file,
                        batch.select(["_folder", "_name", *content_cols]).to_pylist(),
                    )
                )
                yield batch.select(metadata_cols)

    files_df = (
        files_df if "body" in content_cols else _repartition_for_transfers(files_df)
    )
    allow_colons = not uri.startswith(("hdfs:", "viewfs:"))
    uploads_df = files_df.withColumns(
        {
            "_folder": F.concat_ws(
                "/", *(_escape(folder, allow_colons) for folder in folders)
            ),
            "_name": _escape(F.col("file_name"), allow_colons),
            **{
                name: F.col(name).cast("binary")
                for name in content_cols
                if name == "body"
            },
        }
    )
    return materialize(uploads_df.mapInArrow(upload, manifest_schema))


class Inbox:
    """A landing folder, with a registry of discovered files stored in the ``register`` folder.

    ``look`` adds new files to the registry, which ``stream`` reads. A file must be complete when it
    appears under its final name; it is ingested once, regardless of its modification time.
    """

    def __init__(self, spark: SparkSession, folder: str, register: str):
        self._spark = spark
        self._folder = folder
        self._register = register
        self._schema = list_files(spark, folder).schema.toDDL()
        get_file_system(spark, register).mkdirs(to_hadoop_path(spark, register))

    def look(self, files_per_entry: int = 1000) -> None:
        """Register the files that have arrived since the last poll."""
        registered_df = self._spark.read.schema(self._schema).parquet(self._register)
        with ScratchSpace(self._spark) as scratch:
            listing_df = list_files(self._spark, self._folder)
            new_files_df = scratch.materialize(
                listing_df.join(registered_df, "path", "left_anti")
            )
            if not new_files_df.isEmpty():
                writer = new_files_df.write.option("maxRecordsPerFile", files_per_entry)
                writer.mode("append").parquet(self._register)

    def stream(self, entries_per_batch: int = 100) -> DataFrame:
        """Return the registered files as a stream of (file_name, saved_at, body)."""
        listing_df = file_stream(self._spark, self._schema, entries_per_batch).parquet(
            self._register
        )
        return with_bodies(listing_df.drop("size_bytes"))


def _to_arrow_uri(spark: SparkSession, path: str) -> str:
    return re.sub(r"^s3[an]:", "s3:", qualified_uri(spark, path))


def _repartition_for_transfers(listing_df: DataFrame) -> DataFrame:
    """Repartition to parallelize transfers; a listing is too small for Spark to split by itself."""
    return listing_df.repartition(
        listing_df.sparkSession.sparkContext.defaultParallelism, "path"
    )


def _list_folder_contents(folders_df: DataFrame) -> DataFrame:
    """List each folder, identified by its ``uri`` or by a ``path`` on that URI's file system."""

    def list_entries(batches):
        import pyarrow as pa
        from pyarrow.fs import FileSelector, FileSystem, FileType

        for folder in (row for batch in batches for row in batch.to_pylist()):
            fs, base_path = FileSystem.from_uri(folder["uri"])
            entries = fs.get_file_info(
                FileSelector(folder["path"] or base_path, allow_not_found=True)
            )
            columns = {
                "uri": pa.repeat(folder["uri"], len(entries)),
                "path": pa.array([entry.path for entry in entries], pa.string()),
                "is_folder": pa.array(
                    [e.type == FileType.Directory for e in entries], pa.bool_()
                ),
                "size_bytes": pa.array([entry.size for entry in entries], pa.int64()),
                "saved_at": pa.array(
                    [entry.mtime for entry in entries], pa.timestamp("us")
                ),
            }
            yield from pa.table(columns).to_batches(10_000)

    return folders_df.select("uri", "path").mapInArrow(list_entries, _LISTING_SCHEMA)


def _escape(name: Column, allow_colons: bool) -> Column:
    """Percent-encode a name, escaping ``%`` only where it would start an escape sequence."""
    name = F.regexp_replace(name, f"%{_ESCAPE_LOOKAHEAD}", "%25")
    for code in ("2F", "00") if allow_colons else ("2F", "00", "3A"):
        name = F.replace(name, F.lit(_ESCAPES[code]), F.lit(f"%{code}"))
    return F.regexp_replace(name, r"\A\.(?=\.?\z)", "%2E")


def _unescape(name: Column) -> Column:
    for code, character in _ESCAPES.items():
        name = F.replace(name, F.lit(f"%{code}"), F.lit(character))
    return F.regexp_replace(name, f"%25{_ESCAPE_LOOKAHEAD}", "%")
