"""Text extraction with a pluggable engine.

An engine turns page bytes into text.  Two kinds are supported:

* ``TextLayerEngine`` - pages whose content carries a UTF-8 text layer.  It is
  a Catalyst expression (``is_valid_utf8`` + cast), so extraction stays in the
  JVM and in whole-stage codegen.
* ``PythonEngine(fn)`` - any ``bytes -> str`` callable (for example a wrapper
  around an OCR library).  It runs in Arrow batches through ``mapInPandas``;
  the callable is created once per task by ``factory`` so heavy models are not
  re-loaded per row, and an exception on one page becomes that row's error
  instead of failing the task.

Either way the result adds ``raw_text`` (engine text, NULL on failure) and
``error`` (NULL on success).  ``extract_text`` then derives the cleaned line
``ocr_text`` ('' on failure, so the page is kept).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagesift.functions.text import decode_utf8, normalize_text
from pagesift.operators.partitioning import spread


class TextLayerEngine:
    """Reads a page's UTF-8 text layer; invalid UTF-8 is an extraction failure."""

    name = "text-layer"

    def apply(self, df: DataFrame, content_col: str) -> DataFrame:
        text = decode_utf8(content_col)
        error = F.when(F.col(content_col).isNull(), F.lit("page content is missing")).when(
            text.isNull(), F.lit("page content is not valid UTF-8"))
        return df.withColumn("raw_text", text).withColumn("error", error)


class PythonEngine:
    """Runs a ``bytes -> str`` function per page in Arrow batches, capturing errors."""

    def __init__(self, factory: Callable[[], Callable[[bytes], str]], name: str = "python"):
        self.factory = factory
        self.name = name

    def apply(self, df: DataFrame, content_col: str) -> DataFrame:
        factory = self.factory
        out_schema = T.StructType(df.schema.fields + [
            T.StructField("raw_text", T.StringType()), T.StructField("error", T.StringType())])

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            engine = factory()
            for pdf in batches:
                texts, errors = [], []
                for data in pdf[content_col]:
                    try:
                        if data is None:
                            raise ValueError("page content is missing")
                        texts.append(engine(bytes(data)))
                        errors.append(None)
                    except Exception as exc:
                        texts.append(None)
                        errors.append(f"{type(exc).__name__}: {exc}")
                yield pdf.assign(raw_text=texts, error=errors)

        return spread(df).mapInPandas(run, out_schema)


def require_engine(engine) -> None:
    if engine is None or not hasattr(engine, "apply"):
        raise ValueError("a text extraction engine is required")


def extract_text(df: DataFrame, engine, content_col: str = "content") -> DataFrame:
    """Add raw_text, ocr_text and error; a failed page keeps its row with ocr_text ''."""
    require_engine(engine)
    out = engine.apply(df, content_col)
    return out.withColumn("ocr_text", F.when(F.col("error").isNull(), normalize_text("raw_text")).otherwise(F.lit("")))
