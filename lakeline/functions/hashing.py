"""Hash columns: payload hashes, surrogate keys and change hashes.

All hashes are lowercase hex MD5 of UTF-8 text, so they can be recomputed
by any engine that prints values the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL part inside a surrogate key. It is the
# placeholder of the widely used SQL surrogate-key macro, kept so keys agree
# with tables built that way.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def record_hash(data: str | Column = "data") -> Column:
    """MD5 of the payload text exactly as stored; NULL for a NULL payload."""
    return F.md5(_col(data))


def surrogate_key(*parts: str | Column) -> Column:
    """MD5 of the parts as text joined by '-', NULL parts as a placeholder."""
    texts = [F.coalesce(_col(p).cast("string"), F.lit(NULL_KEY_PART)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def change_hash(*attrs: str | Column) -> Column:
    """MD5 of the tracked attributes as text, concatenated, NULLs skipped.

    Decimals print with their full scale (12.50), so a price column should
    carry its declared scale before it is hashed.
    """
    return F.md5(F.concat_ws("", *[_col(a).cast("string") for a in attrs]))


def split_bucket(seed: int | str, key_text: Column, buckets: int = 100) -> Column:
    """Bucket in [0, buckets) from the first 8 hex digits of MD5(seed|key)."""
    digest = F.md5(F.concat(F.lit(f"{seed}|"), key_text))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(buckets))
