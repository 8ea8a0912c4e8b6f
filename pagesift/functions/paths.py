"""Raw-zone and archive path building and parsing.

The raw zone stores each page at ``{root}/{split}/{slug}_class_{label}/img_{id}.jpg``;
the path is the page's metadata, so the catalogue recovers split, class and label
by parsing it back.  All helpers are Catalyst expressions (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLITS = ("train", "test", "validation")

# A class folder is a whole path segment "X_class_N" with N all ASCII digits.
CLASS_SEGMENT = r"(?:^|/)([^/]+)_class_([0-9]+)(?:/|$)"

ARCHIVE_ROOT = "/judiciary/classified"
UNREADABLE_FOLDER = "unreadable"
UPLOAD_EXTENSIONS = ("jpg", "jpeg", "png")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def category_slug(c: Column | str) -> Column:
    """Lower-case and turn each space into '_'."""
    return F.lower(F.replace(_col(c), F.lit(" "), F.lit("_")))


def split_from_path(path: Column | str, root: str) -> Column:
    """The first folder below ``root`` when it is a known split, else NULL."""
    path = _col(path)
    prefix = root.rstrip("/") + "/"
    rel = F.substring(path, len(prefix) + 1, 1 << 30)
    first = F.substring_index(rel, "/", 1)
    inside = path.startswith(prefix) & F.contains(rel, F.lit("/"))
    return F.when(inside & first.isin(*SPLITS), first)


def class_from_path(path: Column | str) -> tuple[Column, Column]:
    """(category, label) from the first ``X_class_N`` segment; ('', NULL) if none.

    The category is slugged; the label is NULL (never an error) when N does not
    fit an int.
    """
    path = _col(path)
    raw = F.regexp_extract(path, CLASS_SEGMENT, 1)
    digits = F.regexp_extract(path, CLASS_SEGMENT, 2)
    category = category_slug(raw)
    label = F.when(digits != "", digits.try_cast("int"))
    return category, label


def storage_path(split: Column | str, category: Column | str, label: Column | str,
                 record_id: Column | str, root: str | None = None) -> Column:
    """``[root/]split/slug(category)_class_label/img_id.jpg``."""
    rel = F.concat(
        _col(split), F.lit("/"), category_slug(category), F.lit("_class_"),
        _col(label).cast("string"), F.lit("/img_"), _col(record_id).cast("string"), F.lit(".jpg"),
    )
    if root is None:
        return rel
    return F.concat(F.lit(root.rstrip("/") + "/"), rel)


def file_name(path: Column | str) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_col(path), "/", -1)


def extension(name: Column | str) -> Column:
    """Lower-cased text after the last '.', or '' when there is no dot."""
    name = _col(name)
    return F.when(F.contains(name, F.lit(".")), F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))


def is_accepted_upload(name: Column | str, extensions=UPLOAD_EXTENSIONS) -> Column:
    return extension(name).isin(*extensions)


def strip_authority(path: Column | str) -> Column:
    """Drop a URI scheme and authority ('hdfs://host:port', 'file:') leaving the absolute path."""
    return F.regexp_replace(F.regexp_replace(_col(path), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*", ""), r"^file:", "")


def strip_file_scheme(path: Column | str) -> Column:
    """Drop a leading 'file:' URI scheme."""
    return F.regexp_replace(_col(path), r"^file:", "")


def resolve_local_path(path: Column | str, working_dir: str) -> Column:
    """Absolute local path: no 'file:' prefix; relative paths join ``working_dir``."""
    p = strip_file_scheme(path)
    return F.when(p.startswith("/"), p).otherwise(F.concat(F.lit(working_dir.rstrip("/") + "/"), p))


def has_parent_segment(path: Column | str) -> Column:
    """True when any '/'-separated segment is '..'."""
    return F.array_contains(F.split(_col(path), "/"), "..")


def archive_path(folder: Column | str, name: Column | str, root: str = ARCHIVE_ROOT) -> Column:
    return F.concat(F.lit(root.rstrip("/") + "/"), _col(folder), F.lit("/"), _col(name))
