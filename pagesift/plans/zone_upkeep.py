"""Keeping the raw zone and its gold table in shape: packing small files, refreshing changed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.functions.paths import class_from_path, split_from_path
from pagesift.operators import ocr
from pagesift.operators.ranking import stored
from pagesift.plans.raw_zone import RAW_ZONE_ROOT, TEXT_LAYER, raw_files, zone_dir
from pagesift.sources.versions import latest_version, new_version

PACKED_FILE_BYTES = 128 << 20

GOLD_FIELDS = "image_path string, category string, label int, ocr_text string, error string, modificationTime timestamp"


def pack_files(pages: DataFrame, root: str, packed_dir: str, file_bytes: int = PACKED_FILE_BYTES) -> DataFrame:
    """Pack page files into a table with at most one file per split for each started ``file_bytes`` of pages.

    Every page is stored with the checksum of its source.  The table is then
    read back, and its list of files becomes the newest version under
    ``packed_dir/files`` only if all checksums and the row count agree.
    Returns that list: ``path, split, length, sha256``.
    """
    spark = pages.sparkSession
    pages = pages.select("path", split_from_path("path", root).alias("split"),
                         F.coalesce("content", F.lit("").cast("binary")).alias("content"), "length")
    sizes = pages.groupBy("split").agg(F.sum("length").alias("bytes"), F.count("*").alias("n")).collect()  # a row per split
    number, n_files = F.lit(0), 0
    for size in sizes:
        files = max(1, -(-(size["bytes"] or 0) // file_bytes))
        own = F.lit(n_files) + F.pmod(F.xxhash64("path"), F.lit(files))
        number = F.when(F.col("split").eqNullSafe(F.lit(size["split"])), own.cast("int")).otherwise(number)
        n_files += files
    listed = new_version(f"{packed_dir}/files")
    packed_to = f"{packed_dir}/pages/{listed.rsplit('/', 1)[1]}"
    (pages.select("path", "split", "content", F.sha2("content", 256).alias("source_sha256"))
     .repartitionById(max(1, n_files), number).write.partitionBy("split").parquet(packed_to))

    packed = spark.read.schema("path string, content binary, source_sha256 string, split string").parquet(packed_to)
    n_packed, n_pages = packed.count(), sum(size["n"] for size in sizes)
    if n_packed != n_pages:
        raise RuntimeError(f"{n_pages} pages were to be packed, but {packed_to} holds {n_packed}")
    checksum = F.sha2("content", 256)
    damaged = F.raise_error(F.concat(F.lit("packed bytes differ from their source: "), "path"))
    packed.select("path", "split", F.octet_length("content").cast("long").alias("length"),
                  F.when(checksum == F.col("source_sha256"), checksum).otherwise(damaged).alias("sha256")).write.parquet(listed)
    return spark.read.schema("path string, split string, length long, sha256 string").parquet(listed)


def pack_raw_zone(spark: SparkSession, tables_dir: str, root: str = RAW_ZONE_ROOT) -> DataFrame:
    """Pack the raw zone's small page files into few large ones and list what was packed, with checksums."""
    return pack_files(raw_files(spark, tables_dir), root, f"{zone_dir(spark, tables_dir)}/packed")


PACK_RAW_ZONE_SQL = f"""
SELECT path,
       CASE WHEN starts_with(path, '{RAW_ZONE_ROOT}/') AND contains(substr(path, {len(RAW_ZONE_ROOT) + 2}), '/')
                 AND split_part(substr(path, {len(RAW_ZONE_ROOT) + 2}), '/', 1) IN ('train', 'test', 'validation')
            THEN split_part(substr(path, {len(RAW_ZONE_ROOT) + 2}), '/', 1) END AS split,
       octet_length(content)::BIGINT AS length, sha256(content) AS sha256
FROM raw_files
"""


def refresh_gold(pages: DataFrame, previous: DataFrame, gold_dir: str, engine=TEXT_LAYER,
                 root: str = RAW_ZONE_ROOT) -> DataFrame:
    """Bring a gold table in line with the raw zone, extracting text from new and changed pages only.

    ``pages`` lists the zone (``path, modificationTime, content``), one row per
    file; ``previous`` is a gold table that has each page's ``modificationTime``.
    A page with the same time keeps its row, and one that left the zone is
    dropped.  Paths and times are compared first, so the bytes of unchanged
    pages are not looked at when few pages changed.

    The new table becomes the newest version under ``gold_dir``.  Its ``action``
    says what was done: 'kept', 'updated' or 'added'.
    """
    ocr.require_engine(engine)
    known = previous.select(F.col("image_path").alias("known_path"), F.col("modificationTime").alias("known_time"))
    action = (F.when(F.col("known_path").isNull(), "added")
              .when(F.col("known_time").eqNullSafe(F.col("modificationTime")), "kept").otherwise("updated"))
    actions = stored(pages.select("path", "modificationTime").join(known, F.col("path") == F.col("known_path"), "left")
                     .select(F.col("path").alias("listed_path"), action.alias("action")), "actions")

    columns = ["image_path", "split", "category", "label", "ocr_text", "error", "modificationTime", "action"]
    category, label = class_from_path("path")
    changed = pages.join(actions.where("action <> 'kept'"), F.col("path") == F.col("listed_path"))
    fresh = (ocr.extract_text(changed, engine)
             .withColumns({"image_path": F.col("path"), "split": split_from_path("path", root), "category": category, "label": label}))
    kept = previous.drop("action").join(actions.where("action = 'kept'"), F.col("image_path") == F.col("listed_path"))
    out = new_version(gold_dir)
    fresh.select(*columns).unionByName(kept.select(*columns)).write.partitionBy("split").parquet(out)
    return pages.sparkSession.read.schema(f"{GOLD_FIELDS}, action string, split string").parquet(out).select(*columns)


def current_gold(spark: SparkSession, gold_dir: str) -> DataFrame:
    """The newest refreshed gold table under ``gold_dir``, empty before the first refresh."""
    newest, schema = latest_version(gold_dir), f"{GOLD_FIELDS}, split string"
    return spark.read.schema(schema).parquet(newest) if newest else spark.createDataFrame([], schema)
