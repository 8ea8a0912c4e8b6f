"""Cataloguing the raw zone: file listing -> manifest (path, split, class, label).

The manifest is built from paths alone, so the file scan reads only the
``path`` column and the whole job is one map-only stage.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagesift.functions.paths import class_from_path, split_from_path
from pagesift.sources.blobs import UNFINISHED, filesystem_for
from pagesift.sources.tables import MANIFEST
from pagesift.sources.versions import latest_version, new_version


# Page bytes that a task holds before it passes them on.
FETCH_BYTES = 64 << 20


class EmptyListingError(RuntimeError):
    """Raised when a listing or manifest holds no files."""


def scan_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursive listing of every file under ``root`` (path, modificationTime, length), whatever its name or size.

    Spark's own file listing passes over empty files and names that start with
    '_' or '.', so tasks walk the folders instead; the driver looks up the
    folders of the first two levels only.  Paths begin with ``root`` as given.
    Only files that `write_files` has not finished are left out.
    """
    from pyarrow import fs

    filesystem, base = filesystem_for(root)
    level, folders = [base], [(base, False)]
    for depth in range(2):
        level = [i.path for folder in level for i in filesystem.get_file_info(fs.FileSelector(folder))
                 if i.type == fs.FileType.Directory]
        folders = [(f, False) for f, _ in folders] + [(f, depth == 1) for f in level]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = filesystem_for(root)
        for batch in batches:
            for folder, deep in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                files = [i for i in filesystem.get_file_info(fs.FileSelector(folder, recursive=deep))
                         if i.type == fs.FileType.File and not UNFINISHED.fullmatch(i.base_name)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([root.rstrip("/") + i.path[len(base):] for i in files], pa.string()),
                    pa.array([i.mtime for i in files], pa.timestamp("us", "UTC")),
                    pa.array([i.size for i in files], pa.int64())], names=["path", "modificationTime", "length"])

    tasks = min(len(folders), 4 * spark.sparkContext.defaultParallelism)
    return (spark.createDataFrame(folders, "folder string, deep boolean").repartition(tasks)
            .mapInArrow(walk, "path string, modificationTime timestamp, length long"))


def build_manifest(listing: DataFrame, root: str, path_col: str = "path", keep: Sequence[str] = ()) -> DataFrame:
    category, label = class_from_path(path_col)
    return listing.select(
        F.col(path_col).alias("image_path"),
        split_from_path(path_col, root).alias("split"),
        category.alias("category"),
        label.alias("label"),
        *keep,
    )


def require_rows(df: DataFrame, what: str) -> None:
    if df.isEmpty():
        raise EmptyListingError(f"{what} has no files")


def write_manifest(manifest: DataFrame, root: str) -> str:
    """Write a new manifest version under ``root``, partitioned by split; returns its folder.

    Readers take the newest committed version, so this replaces the previous
    manifest without deleting it.
    """
    path = new_version(root)
    manifest.write.partitionBy("split").parquet(path)
    return path


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest at ``path`` (or its newest version); ``split`` comes from the folder names."""
    path = latest_version(path) or path
    df = spark.read.schema(MANIFEST).parquet(path).select("image_path", "split", "category", "label")
    require_rows(df, f"manifest {path}")
    return df


def fetch_from_storage(manifest: DataFrame, root: str, path_col: str = "image_path") -> DataFrame:
    """Attach each file's bytes by reading its path from storage inside the tasks.

    No shuffle: each task opens the file system of ``root`` once and reads the
    files of its own rows by their place below it, so spaces and other signs in
    their names need no escaping.  A file that is gone gives NULL content and a
    ``fetch_error``; any other failure of the storage fails the job.
    """
    schema = T.StructType(manifest.schema.fields + [
        T.StructField("content", T.BinaryType()), T.StructField("fetch_error", T.StringType())])
    prefix = root.rstrip("/")

    def read(batches):
        filesystem, base = filesystem_for(root)
        for pdf in batches:
            start, contents, errors = 0, [], []
            for path in pdf[path_col]:
                if sum(len(c) for c in contents if c) > FETCH_BYTES:  # a batch of large pages goes on in parts
                    yield pdf.iloc[start:start + len(contents)].assign(content=contents, fetch_error=errors)
                    start, contents, errors = start + len(contents), [], []
                try:
                    if not path.startswith(prefix + "/"):
                        raise FileNotFoundError(f"{path} is not below {root}")
                    with filesystem.open_input_stream(base + path[len(prefix):]) as file:
                        contents.append(file.read())
                    errors.append(None)
                except FileNotFoundError as missing:
                    contents.append(None)
                    errors.append(str(missing))
            yield pdf.iloc[start:].assign(content=contents, fetch_error=errors)

    return manifest.mapInPandas(read, schema)
