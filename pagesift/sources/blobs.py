"""Writing one file per row (the raw zone and the archive are folders of files).

Spark's file sinks write table files, not arbitrary per-row files, so these
sinks run inside ``foreachPartition``: each task opens the target file system
once (``pyarrow.fs``: local, HDFS or object stores by URI) and writes its rows'
bytes.  Writes go to a temporary name that is then moved into place, so a
retried task or a replayed micro-batch never leaves a half-written file.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame

# Names of files that are still being written.
UNFINISHED = re.compile(r"\.[0-9a-f]{32}\.tmp")


def filesystem_for(root: str):
    from pyarrow import fs

    if "://" in root and not root.startswith("file:"):
        filesystem, base = fs.FileSystem.from_uri(root)
    else:
        filesystem, base = fs.LocalFileSystem(), root.removeprefix("file://").removeprefix("file:")
    return filesystem, base.rstrip("/")


def make_dirs(root: str, relative_dirs: Iterable[str]) -> None:
    filesystem, base = filesystem_for(root)
    for rel in relative_dirs:
        filesystem.create_dir(f"{base}/{rel}", recursive=True)


def _write_partition(root: str, overwrite: bool):
    def write(rows) -> None:
        from pyarrow import fs

        filesystem, base = filesystem_for(root)
        for row in rows:
            target = f"{base}/{row['path']}"
            if not overwrite and filesystem.get_file_info(target).type != fs.FileType.NotFound:
                continue
            parent = target.rsplit("/", 1)[0]
            filesystem.create_dir(parent, recursive=True)
            tmp = f"{parent}/.{uuid.uuid4().hex}.tmp"
            with filesystem.open_output_stream(tmp) as out:
                out.write(bytes(row["content"] or b""))
            filesystem.move(tmp, target)

    return write


def write_files(df: DataFrame, root: str, overwrite: bool = True) -> None:
    """Write ``content`` of each row to ``root/path``.

    ``df`` must have one row per path (reduce first).  With ``overwrite=False``
    an existing file is left untouched (first writer wins).
    """
    df.select("path", "content").foreachPartition(_write_partition(root, overwrite))
