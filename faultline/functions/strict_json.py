"""A strict check of JSON text, which Spark's own parsers leave to the reader."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType, StringType


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def object_of(text: str | None) -> str | None:
    """The JSON object that the whole text is, each key once with its last value, else null."""
    try:
        value = None if text is None else json.loads(text, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return None
    return json.dumps(value) if isinstance(value, dict) else None


def is_object(text: str | None) -> bool:
    """Is the whole text one JSON object?  Repeated keys are allowed, text after it is not."""
    try:
        return text is not None and isinstance(json.loads(text, parse_constant=_no_constant), dict)
    except (ValueError, RecursionError):
        return False


@pandas_udf(BooleanType())
def is_json_object(text: pd.Series) -> pd.Series:
    return text.map(is_object).astype(bool)


@pandas_udf(StringType())
def json_object(text: pd.Series) -> pd.Series:
    """Text that Spark's parsers read as :func:`object_of` does; they refuse repeated keys themselves."""
    return text.map(object_of)
