"""Topic message format: UTF-8 JSON records, image bytes carried as Latin-1 text.

An image message is ``{"id", "split", "label", "category", "width", "height",
"image_bytes"}`` where ``image_bytes`` holds one character per byte with the same
code (0-255), so any byte string survives JSON.  An inbound message is
``{"file_path", "status"}``.

Parsing uses Spark's VARIANT type (``try_parse_json``) so the JSON type of each
field is known exactly: a quoted number is a string, ``1.0`` is not an integer.
Everything stays a Catalyst expression, usable on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.functions.paths import SPLITS, UPLOAD_EXTENSIONS, extension, file_name, has_parent_segment

LATIN1 = "ISO-8859-1"

# Columns that hold a record once it is parsed.
PARSED, PARSED_TEXT = "_json", "_json_text"

# Largest accepted encoded message (the broker's request size limit).
MAX_MESSAGE_BYTES = 10_485_760


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_wire(data: Column | str) -> Column:
    """Bytes -> text with one Latin-1 character per byte."""
    return F.decode(_col(data), LATIN1)


def from_wire(text: Column | str) -> Column:
    """Latin-1 text -> bytes; call only on text whose characters are all <= U+00FF."""
    return F.encode(_col(text), LATIN1)


def is_latin1(text: Column | str) -> Column:
    """True when no character is above U+00FF (NULL stays NULL)."""
    return ~_col(text).rlike(r"[^\x{00}-\x{FF}]")


def encode_image_message(record_id, split, label, category, width, height, image) -> Column:
    """One UTF-8 JSON message (binary) per image record."""
    payload = F.struct(
        _col(record_id).cast("bigint").alias("id"),
        _col(split).alias("split"),
        _col(label).cast("int").alias("label"),
        _col(category).alias("category"),
        _col(width).cast("int").alias("width"),
        _col(height).cast("int").alias("height"),
        to_wire(image).alias("image_bytes"),
    )
    return F.to_json(payload).cast("binary")


def encode_inbound_message(file_path: Column | str, status: str = "INBOUND") -> Column:
    return F.to_json(F.struct(_col(file_path).alias("file_path"), F.lit(status).alias("status"))).cast("binary")


def require_utf8_jvm(spark: SparkSession) -> None:
    """Fail unless the JVM's default charset is UTF-8.

    Spark reads the strings of a parsed record in that charset.  With another
    one, which Java 17 takes from a plain C locale, image bytes would be spoilt
    and every record rejected.
    """
    charset = spark.sparkContext._jvm.java.nio.charset.Charset.defaultCharset().name()
    if charset != "UTF-8":
        raise RuntimeError(f"the JVM reads text as {charset}; start driver and executors with -Dfile.encoding=UTF-8")


def with_parsed_json(df: DataFrame, value_col: str = "value", text_field: str | None = "image_bytes") -> DataFrame:
    """Add the parsed record and its long text field, which the ``*_message_fields`` functions read.

    Both come out of a generator.  Spark neither merges a generator into the
    expressions above it nor moves a filter below it, so each record is parsed
    once however many fields and checks use it.  Of a field that an object
    repeats, the last value counts.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(value_col).cast("string")
    parsed = df.select("*", F.explode(F.array(F.when(F.is_valid_utf8(text), F.try_parse_json(text)))).alias(PARSED))
    if text_field is None:
        return parsed
    require_utf8_jvm(df.sparkSession)
    return parsed.select("*", F.explode(F.array(json_string(F.col(PARSED), text_field))).alias(PARSED_TEXT))


def parse_json_object(value: Column | str) -> tuple[Column, Column, Column]:
    """(variant, is_utf8, is_object) for a binary UTF-8 JSON value parsed by `with_parsed_json`."""
    utf8 = F.coalesce(F.is_valid_utf8(_col(value).cast("string")), F.lit(False))
    parsed = F.col(PARSED)
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    return parsed, utf8, is_object


def _json_type(v: Column, field: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))


def json_int(v: Column, field: str, spark_type: str = "bigint") -> Column:
    """The field when it is a JSON integer, else NULL."""
    return F.when(_json_type(v, field) == "BIGINT", F.try_variant_get(v, f"$.{field}", spark_type))


def json_string(v: Column, field: str) -> Column:
    """The field when it is a JSON string, else NULL."""
    return F.when(_json_type(v, field) == "STRING", F.try_variant_get(v, f"$.{field}", "string"))


def _first_error(checks: list[tuple[Column, str]]) -> Column:
    """The message of the first failing check, NULL when all pass."""
    expr = None
    for ok, message in reversed(checks):
        expr = F.when(~ok, F.lit(message)) if expr is None else F.when(~ok, F.lit(message)).otherwise(expr)
    return expr


def safe_category(category: Column) -> Column:
    return ((F.length(category) > 0) & ~F.contains(category, F.lit("/"))
            & ~F.contains(category, F.lit("\\")) & ~F.contains(category, F.lit("..")))


def image_message_fields(value: Column | str) -> dict[str, Column]:
    """Typed fields, byte count, decoded content, validity and first error of an image message."""
    v, utf8, is_object = parse_json_object(value)
    rid = json_int(v, "id", "bigint")
    split = json_string(v, "split")
    label = json_int(v, "label", "int")
    category = json_string(v, "category")
    width = json_int(v, "width", "int")
    height = json_int(v, "height", "int")
    image_text = F.col(PARSED_TEXT)
    latin1 = F.coalesce(is_latin1(image_text), F.lit(False))
    n_bytes = F.when(latin1, F.length(image_text).cast("bigint"))
    error = _first_error([
        (utf8, "value is not valid UTF-8"),
        (v.isNotNull(), "value is not JSON"),
        (is_object, "value is not a JSON object"),
        (rid.isNotNull(), "id is missing or not an integer"),
        (rid >= 0, "id is negative"),
        (label.isNotNull(), "label is missing or not an integer"),
        (label >= 0, "label is negative"),
        (F.coalesce(split.isin(*SPLITS), F.lit(False)), "split is missing or unknown"),
        (F.coalesce(safe_category(category), F.lit(False)), "category is missing, empty or unsafe"),
        (image_text.isNotNull(), "image_bytes is missing or not a string"),
        (latin1, "image_bytes has a character above U+00FF"),
    ])
    return {
        "id": rid,
        "split": split,
        "label": label,
        "category": category,
        "width": width,
        "height": height,
        "n_bytes": n_bytes,
        "content": F.when(latin1, from_wire(image_text)),
        "valid": error.isNull(),
        "error": error,
    }


def inbound_message_fields(value: Column | str, working_dir: str) -> dict[str, Column]:
    """file_path, resolved local path, file name and routing checks of an inbound message."""
    from pagesift.functions.paths import resolve_local_path

    v, utf8, is_object = parse_json_object(value)
    raw_path = F.when(is_object, json_string(v, "file_path"))
    file_path = F.when(F.length(raw_path) > 0, raw_path)
    local = resolve_local_path(file_path, working_dir)
    name = file_name(local)
    safe = ~has_parent_segment(local)
    accepted = safe & extension(name).isin(*UPLOAD_EXTENSIONS)
    parse_error = _first_error([
        (utf8, "value is not valid UTF-8"),
        (v.isNotNull(), "value is not JSON"),
        (is_object, "value is not a JSON object"),
        (file_path.isNotNull(), "file_path is missing, empty or not a string"),
    ])
    return {
        "file_path": file_path,
        "local_path": local,
        "file_name": name,
        "safe": safe,
        "accepted": accepted,
        "parse_error": parse_error,
    }
