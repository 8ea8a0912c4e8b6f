"""Non-destructive output folders: versions and once-per-batch writes.

Jobs never delete earlier output.  "Replace the previous manifest" means
writing a new ``version=<nanoseconds>-<id>`` folder and reading the newest committed
one; a micro-batch writes ``batch_id=N/attempt=<id>`` only when no earlier
attempt of that batch committed (a replay after a crash recomputes the same
rows, so skipping it is exact).  A write is committed when Spark's ``_SUCCESS``
marker is present; files of an uncommitted attempt never become visible
(they stay under ``_temporary``).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame


def _fs(root: str):
    from pagesift.sources.blobs import filesystem_for

    return filesystem_for(root)


def subdirs(root: str, prefix: str) -> list[str]:
    from pyarrow import fs

    filesystem, base = _fs(root)
    try:
        infos = filesystem.get_file_info(fs.FileSelector(base, allow_not_found=True))
    except (FileNotFoundError, OSError):
        return []
    return sorted(i.base_name for i in infos if i.type == fs.FileType.Directory and i.base_name.startswith(prefix))


def is_committed(path: str) -> bool:
    from pyarrow import fs

    filesystem, base = _fs(path)
    return filesystem.get_file_info(f"{base}/_SUCCESS").type != fs.FileType.NotFound


def new_version(root: str) -> str:
    """A fresh version folder under ``root``, ordered by creation time (nanoseconds)."""
    return f"{root.rstrip('/')}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_version(root: str) -> str | None:
    """The newest committed version folder under ``root``, or None."""
    for name in reversed(subdirs(root, "version=")):
        path = f"{root.rstrip('/')}/{name}"
        if is_committed(path):
            return path
    return None


def write_batch_once(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write a micro-batch's rows unless an earlier attempt of the same batch committed."""
    batch_dir = f"{folder.rstrip('/')}/batch_id={batch_id}"
    if any(is_committed(f"{batch_dir}/{a}") for a in subdirs(batch_dir, "attempt=")):
        return
    df.write.parquet(f"{batch_dir}/attempt={uuid.uuid4().hex[:12]}")


def committed_attempts(folder: str) -> list[str]:
    """For each batch under ``folder``, its first committed attempt; a replay may have left others half done."""
    found = []
    for batch in subdirs(folder, "batch_id="):
        batch_dir = f"{folder.rstrip('/')}/{batch}"
        found += [f"{batch_dir}/{a}" for a in subdirs(batch_dir, "attempt=") if is_committed(f"{batch_dir}/{a}")][:1]
    return found


def latest_batch(folder: str) -> str | None:
    """The committed attempt folder of the highest batch id under ``folder``, or None."""
    batches = sorted(subdirs(folder, "batch_id="), key=lambda n: int(n.split("=", 1)[1]))
    for name in reversed(batches):
        batch_dir = f"{folder.rstrip('/')}/{name}"
        for attempt in subdirs(batch_dir, "attempt="):
            if is_committed(f"{batch_dir}/{attempt}"):
                return f"{batch_dir}/{attempt}"
    return None
