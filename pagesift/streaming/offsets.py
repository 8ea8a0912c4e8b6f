"""Which record each landed file came from, kept in small files that a batch finds by its own record ids.

Ids count upwards as a topic grows, so a batch touches few ranges of ids, new
ones mostly, however long the topic's history is.  Each range has one Parquet
file with the largest landed offset of its paths, which is read and replaced as
a whole.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesift.sources.blobs import filesystem_for

RANGE_IDS = 4096


def _by_range(records: DataFrame):
    return records.groupBy("split", F.floor(F.col("id") / RANGE_IDS).alias("id_range"))


def _read(filesystem, path: str) -> pd.DataFrame:
    import pyarrow.parquet as pq

    try:
        with filesystem.open_input_file(path) as file:
            return pq.read_table(file).to_pandas()
    except FileNotFoundError:
        return pd.DataFrame({"path": pd.Series(dtype=str), "topic_offset": pd.Series(dtype="int64")})


def landed_offsets(records: DataFrame, index: str) -> DataFrame:
    """``landed_path, landed_offset`` of those ``records (split, id, path)`` that have a file."""
    def look_up(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        filesystem, base = filesystem_for(index)
        known = _read(filesystem, f"{base}/{key[0]}/{key[1]}.parquet")
        return known[known["path"].isin(rows["path"])].set_axis(["landed_path", "landed_offset"], axis=1)

    return _by_range(records.select("split", "id", "path")).applyInPandas(look_up, "landed_path string, landed_offset long")


def remember_offsets(records: DataFrame, index: str) -> None:
    """Note the ``topic_offset`` of each landed path; a smaller one than is known changes nothing, so replays do no harm."""
    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        import pyarrow as pa
        import pyarrow.parquet as pq

        filesystem, base = filesystem_for(index)
        folder = f"{base}/{key[0]}"
        known = pd.concat([_read(filesystem, f"{folder}/{key[1]}.parquet"), rows[["path", "topic_offset"]]])
        filesystem.create_dir(folder, recursive=True)
        unfinished = f"{folder}/.{uuid.uuid4().hex}.tmp"
        with filesystem.open_output_stream(unfinished) as file:
            pq.write_table(pa.Table.from_pandas(known.groupby("path", as_index=False).max(), preserve_index=False), file)
        filesystem.move(unfinished, f"{folder}/{key[1]}.parquet")
        return pd.DataFrame({"n": [len(known)]})

    merged = _by_range(records.select("split", "id", "path", "topic_offset")).applyInPandas(merge, "n long")
    merged.write.format("noop").mode("overwrite").save()
