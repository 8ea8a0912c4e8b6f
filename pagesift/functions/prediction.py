"""Presenting a prediction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_result(category: Column | str, confidence: Column | str) -> tuple[Column, Column]:
    """(upper-case class name, confidence as a two-decimal percentage such as '97.25%')."""
    category = F.col(category) if isinstance(category, str) else category
    confidence = F.col(confidence) if isinstance(confidence, str) else confidence
    return F.upper(category), F.format_string("%.2f%%", confidence)
