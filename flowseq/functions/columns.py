"""Column expressions for names, paths and non-finite numbers.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def normalize_name_py(raw: str) -> str:
    """Clean one raw header name: strip white space, replace every character
    outside a-z, A-Z, 0-9 by one underscore, lower-case."""
    return re.sub(r"[^a-zA-Z0-9]", "_", raw.strip()).lower()


def normalize_name(col: Column | str) -> Column:
    """Column version of :func:`normalize_name_py`."""
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(stripped, r"[^a-zA-Z0-9]", "_"))


def file_name(path: Column | str) -> Column:
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(c, r"([^/]*)$", 1)


def parent_dir(path: Column | str) -> Column:
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(c, r"^(.*)/[^/]*$", 1)


def file_stem(path: Column | str) -> Column:
    """File name without its last extension only (inner dots stay)."""
    return F.regexp_replace(file_name(path), r"\.[^.]*$", "")


def finite_or_null(col: Column | str) -> Column:
    """The value when it is a finite number, else null (NaN and infinities)."""
    c = F.col(col) if isinstance(col, str) else col
    d = c.cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(INF)), c)


def is_missing_number(col: Column | str) -> Column:
    """True for null, NaN and infinite values."""
    c = F.col(col) if isinstance(col, str) else col
    d = c.cast("double")
    return d.isNull() | F.isnan(d) | (F.abs(d) == F.lit(INF))


def is_present(col: Column | str, dtype: str) -> Column:
    """Present means not null and, for floating columns, not NaN.  Infinity
    counts as present."""
    c = F.col(col) if isinstance(col, str) else col
    if dtype in ("double", "float"):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def float_or_zero(col: Column | str) -> Column:
    """Cast to float first (an overflow becomes infinity), then null, NaN and
    infinity become 0."""
    c = F.col(col) if isinstance(col, str) else col
    f = c.cast("float")
    return F.when(f.isNull() | F.isnan(f) | (F.abs(f) == F.lit(INF)), F.lit(0.0).cast("float")).otherwise(f)


def nan_to_zero(arr: Column | str) -> Column:
    """Replace NaN (and null) elements of a numeric array by 0, keeping the
    element type."""
    c = F.col(arr) if isinstance(arr, str) else arr
    return F.transform(c, lambda x: F.when(x.isNull() | F.isnan(x), F.lit(0.0).cast("float")).otherwise(x))


def nan_to_zero_double(arr: Column | str) -> Column:
    c = F.col(arr) if isinstance(arr, str) else arr
    return F.transform(c, lambda x: F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x.cast("double")))
