"""Type 2 slowly changing dimensions from change feeds.

A change feed delivers (key, attributes..., effective_date) rows. Versions
are the distinct rows; each version is valid from its effective date up to
the next version's, the last one being open-ended and current.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeline.functions import hashing
from lakeline.functions.dates import OPEN_EXPIRY
from lakeline.session import checkpoint_root


@dataclass
class Scd2Result:
    versions: DataFrame
    rejected: DataFrame  # feed rows left out for a NULL effective date


def _version_window(key: str, attrs: list[str], effective: str) -> Window:
    # Same-day versions are ordered by their attributes, NULLs first, so the
    # result does not depend on input order.
    return Window.partitionBy(key).orderBy(
        F.col(effective).asc(), *[F.col(a).asc_nulls_first() for a in attrs])


def _order_columns(attrs: list[str], effective: str) -> list[Column]:
    return [F.col(effective).asc(), *[F.col(a).asc_nulls_first() for a in attrs]]


def _neighbours_by_window(df: DataFrame, key: str, attrs: list[str], effective: str,
                          prev_cols: list[str], next_cols: list[str]) -> DataFrame:
    """Previous and next row values per key with one window (each key in one task)."""
    w = _version_window(key, attrs, effective)
    return df.select(
        "*", *[F.lag(c).over(w).alias(f"_prev_{c}") for c in prev_cols],
        F.lag(F.lit(1)).over(w).isNull().alias("_is_first"),
        *[F.lead(c).over(w).alias(f"_next_{c}") for c in next_cols],
        F.lead(F.lit(1)).over(w).isNull().alias("_is_last"))


def _neighbours(df: DataFrame, key: str, attrs: list[str], effective: str,
                      prev_cols: list[str], next_cols: list[str]) -> DataFrame:
    """Add ``_prev_*``/``_next_*`` values and ``_is_first``/``_is_last`` per key in version order.

    Rows are range-partitioned on (key, order), so that a very large key spans
    many partitions; neighbours are found inside each
    partition, and across partition edges from a small table of each
    partition's first and last row."""
    checkpoint_root(df.sparkSession)
    order = _order_columns(attrs, effective)
    ranged = (df.repartitionByRange(F.col(key), *order)
              .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))
    local = _neighbours_by_window(ranged, key, attrs, effective, prev_cols, next_cols)
    # Partition ids rise with the sort order, so ordering within a key is (_pid, local order).
    w = Window.partitionBy(key, "_pid").orderBy(*order)
    values = F.struct(*[F.col(c) for c in sorted(set(prev_cols) | set(next_cols))])
    edges = (ranged.select(key, "_pid", values.alias("_v"),
                           F.row_number().over(w).alias("_rn"),
                           F.count(F.lit(1)).over(Window.partitionBy(key, "_pid")).alias("_cnt"))
             .groupBy(key, "_pid")
             .agg(F.max(F.when(F.col("_rn") == 1, F.col("_v"))).alias("_head"),
                  F.max(F.when(F.col("_rn") == F.col("_cnt"), F.col("_v"))).alias("_tail")))
    across = Window.partitionBy(key).orderBy("_pid")
    edges = edges.select(key, "_pid", F.lag("_tail").over(across).alias("_before"),
                         F.lead("_head").over(across).alias("_after"))
    joined = local.join(edges, [key, "_pid"], "left")
    out = joined
    for c in prev_cols:
        out = out.withColumn(f"_prev_{c}", F.when(F.col("_is_first"), F.col("_before")[c])
                             .otherwise(F.col(f"_prev_{c}")))
    for c in next_cols:
        out = out.withColumn(f"_next_{c}", F.when(F.col("_is_last"), F.col("_after")[c])
                             .otherwise(F.col(f"_next_{c}")))
    out = (out.withColumn("_is_first", F.col("_is_first") & F.col("_before").isNull())
              .withColumn("_is_last", F.col("_is_last") & F.col("_after").isNull()))
    return out.drop("_pid", "_before", "_after")


def scd2(feed: DataFrame, key: str, attrs: list[str], *, key_name: str,
         effective: str = "effective_date", hash_casts: dict[str, str] | None = None,
         collapse_unchanged: bool = False, unique_keys: bool = False) -> Scd2Result:
    """Build type 2 history of ``attrs`` per ``key``.

    ``key_name`` receives MD5(key, '-', change_hash); it repeats when a
    history returns to an earlier state (A, B, A). With
    ``collapse_unchanged`` a version equal to the one before it (NULL equal
    to NULL) merges into it, and ``key_name`` also covers the effective date,
    which makes it unique. ``unique_keys`` adds the effective date to the key
    without merging versions.

    Versions are the distinct feed rows (a partially aggregated distinct, so
    repeated deliveries collapse map-side). Previous and next versions are
    found over a range partitioning that splits very large keys.
    """
    eff = F.col(effective)
    rejected = feed.where(eff.isNull())
    versions = feed.where(eff.isNotNull()).select(key, *attrs, effective).distinct()
    if collapse_unchanged:
        marked = _neighbours(versions, key, attrs, effective, attrs, [])
        same_as_prev = F.lit(True)
        for a in attrs:
            same_as_prev = same_as_prev & F.col(a).eqNullSafe(F.col(f"_prev_{a}"))
        versions = marked.where(F.col("_is_first") | ~same_as_prev).select(key, *attrs, effective)
    casts = hash_casts or {}
    hashed_attrs: list[Column] = [F.col(a).cast(casts[a]) if a in casts else F.col(a)
                                  for a in attrs]
    chash = hashing.change_hash(*hashed_attrs)
    key_parts = [F.col(key).cast("string"), chash]
    if collapse_unchanged or unique_keys:
        key_parts.append(F.date_format(eff, "yyyy-MM-dd"))
    linked = _neighbours(versions, key, attrs, effective, [], [effective])
    out = linked.select(
        F.md5(F.concat_ws("-", *key_parts)).alias(key_name),
        F.col(key), *[F.col(a) for a in attrs], eff,
        F.coalesce(F.col(f"_next_{effective}"), F.lit(OPEN_EXPIRY)).alias("expiry_date"),
        F.col("_is_last").alias("is_current"),
    )
    return Scd2Result(out, rejected)


CUSTOMER_ATTRS = ["name", "email", "address"]
PRODUCT_ATTRS = ["name", "category", "price"]


def dim_customers_scd2(feed: DataFrame) -> Scd2Result:
    """Customer history on name, email and address."""
    return scd2(feed, "customer_id", CUSTOMER_ATTRS, key_name="customer_key")


def dim_products_scd2(feed: DataFrame) -> Scd2Result:
    """Product history on name, category and price (hashed with two decimals)."""
    return scd2(feed, "product_id", PRODUCT_ATTRS, key_name="product_key",
                hash_casts={"price": "decimal(18,2)"})


def customer_history_collapsed(feed: DataFrame) -> Scd2Result:
    """Customer history with unchanged restatements merged and unique keys."""
    return scd2(feed, "customer_id", CUSTOMER_ATTRS, key_name="version_key",
                collapse_unchanged=True)
