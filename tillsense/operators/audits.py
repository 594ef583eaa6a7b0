"""Audits of the raw feed and the landing folder, for monitoring ingestion.

They read bronze (the raw records) and the landing listing. Per-file and
per-order results come from partial aggregation; the listing side is one row
per file, so joins against it stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsense.config import ensure_checkpoint_dir
from tillsense.functions.flags import PLAUSIBLE_HIGH, PLAUSIBLE_LOW, canonical_region
from tillsense.functions.times import calendar_day, folder_date, parse_feed_time
from tillsense.sources.landing import is_data_file

# Validity checks on raw order rows, in report order.
QUALITY_CHECKS = (
    "order_id_null",
    "order_id_repeated",
    "order_time_null",
    "order_time_unparsed",
    "region_blank",
    "region_padded",
    "store_null",
    "amount_null",
    "amount_negative",
    "quantity_null",
    "quantity_not_positive",
    "temperature_null",
    "temperature_nan",
    "temperature_implausible",
    "flag_null",
    "flag_type_mismatch",
)


def _row_checks() -> dict[str, F.Column]:
    c = F.col
    temp = c("Temperature")
    flag, kind = c("AnomalyFlag"), c("AnomalyType")
    region = c("Region")
    return {
        "order_id_null": c("OrderID").isNull(),
        "order_time_null": c("OrderTime").isNull(),
        "order_time_unparsed": c("OrderTime").isNotNull() & parse_feed_time("OrderTime").isNull(),
        "region_blank": region.isNull() | (F.trim(region) == ""),
        "region_padded": region.startswith(" ") | region.endswith(" "),
        "store_null": c("StoreID").isNull(),
        "amount_null": c("SalesAmount").isNull(),
        "amount_negative": c("SalesAmount") < 0,
        "quantity_null": c("Quantity").isNull(),
        "quantity_not_positive": c("Quantity") <= 0,
        "temperature_null": temp.isNull(),
        "temperature_nan": F.isnan(temp),
        "temperature_implausible": ~F.isnan(temp) & ((temp < PLAUSIBLE_LOW) | (temp > PLAUSIBLE_HIGH)),
        "flag_null": flag.isNull(),
        "flag_type_mismatch": ((flag == 1) & kind.isNull()) | ((flag == 0) & kind.isNotNull()),
    }


def raw_quality_report(bronze: DataFrame) -> DataFrame:
    """Rows failing each validity check; every check listed, zeros included.

    Row-level checks are one aggregate of conditional counts. Repeated order
    ids need counts per OrderID, a second aggregate. Both become rows and are
    unioned, so no join is needed.
    """
    checks = _row_checks()
    counts = bronze.agg(*[F.count(F.when(cond, F.lit(1))).alias(name) for name, cond in checks.items()])
    stacked = counts.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).alias("failing_rows")) for n in checks]))
    )
    repeated = (
        bronze.where(F.col("OrderID").isNotNull())
        .groupBy("OrderID")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failing_rows"))
        .select(F.lit("order_id_repeated").alias("check"), "failing_rows")
    )
    return stacked.unionByName(repeated)


# Columns whose values make a delivered version of an order.
VERSION_COLUMNS = (
    "OrderTime",
    "Region",
    "StoreID",
    "SalesAmount",
    "Quantity",
    "Temperature",
    "AnomalyFlag",
    "AnomalyType",
)


def duplicate_order_report(bronze: DataFrame) -> DataFrame:
    """Orders delivered more than once: rows, files, distinct versions, first/last file.

    Versions compare with nulls equal to nulls and NaN equal to NaN, as Spark
    grouping does. Rows are first collapsed per (OrderID, file, version), so
    exact repeats are merged map-side before any shuffle.
    """
    version = F.struct(*[F.col(c) for c in VERSION_COLUMNS])
    per_copy = (
        bronze.where(F.col("OrderID").isNotNull())
        .groupBy(F.col("OrderID"), F.col("source_file"), version.alias("v"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_copy.groupBy("OrderID")
        .agg(
            F.sum("n").alias("raw_rows"),
            F.count_distinct("source_file").alias("files"),
            F.count_distinct("v").alias("versions"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
        )
        .where(F.col("raw_rows") > 1)
    )


def region_variant_audit(bronze: DataFrame) -> DataFrame:
    """Every raw Region spelling with its canonical region and row count."""
    return bronze.groupBy(F.col("Region").alias("raw_region")).agg(F.count(F.lit(1)).alias("rows")).select(
        "raw_region", canonical_region("raw_region").alias("canonical"), "rows"
    )


def store_region_conflicts(silver: DataFrame) -> DataFrame:
    """Stores whose orders name two or more regions, with the main one and its share."""
    region = canonical_region("Region")
    per = (
        silver.where(F.col("StoreID").isNotNull() & region.isNotNull())
        .groupBy(F.col("StoreID"), region.alias("region"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    main = F.min(F.struct((-F.col("n")).alias("neg"), F.col("region").alias("region")))
    return (
        per.groupBy("StoreID")
        .agg(F.count(F.lit(1)).alias("regions"), F.sum("n").alias("total"), main.alias("main"))
        .where(F.col("regions") >= 2)
        .select(
            "StoreID",
            "regions",
            F.col("main.region").alias("main_region"),
            (-F.col("main.neg") / F.col("total")).alias("main_share"),
        )
    )


def late_arrival_report(bronze: DataFrame, listing: DataFrame, late_days: int = 7) -> DataFrame:
    """Per drop: rows, unparsed times, largest lag behind the folder date, late rows.

    Rows are collapsed to (file, order day) counts map-side; the folder date
    and lag are then computed once per (file, day), and the listing joins in
    on one row per file.
    """
    per_day = bronze.groupBy(
        F.col("source_file"), calendar_day(parse_feed_time("OrderTime")).alias("day")
    ).agg(F.count(F.lit(1)).alias("n"))
    lag = F.datediff(folder_date("source_file"), F.col("day"))
    per_file = per_day.groupBy("source_file").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("day").isNull(), F.col("n"))), F.lit(0)).alias("unparsed_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
        F.coalesce(F.sum(F.when(lag > late_days, F.col("n"))), F.lit(0)).alias("late_rows"),
    )
    files = listing.select(F.col("path").alias("source_file"), "modification_time")
    return per_file.join(files, "source_file", "left").select(
        "source_file",
        folder_date("source_file").alias("folder_date"),
        "modification_time",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("unparsed_rows").cast("bigint").alias("unparsed_rows"),
        "max_lag_days",
        F.col("late_rows").cast("bigint").alias("late_rows"),
    )


def file_reconciliation(bronze: DataFrame, listing: DataFrame) -> DataFrame:
    """Listed data files against loaded rows: ok, empty or unlisted per path."""
    rows = bronze.groupBy(F.col("source_file").alias("path")).agg(F.count(F.lit(1)).alias("rows"))
    listed = listing.where(is_data_file("path")).select("path", "length", F.lit(True).alias("listed"))
    joined = listed.join(rows, "path", "full_outer")
    is_listed = F.coalesce(F.col("listed"), F.lit(False))
    n = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "path",
        is_listed.alias("listed"),
        n.alias("rows"),
        "length",
        F.when(is_listed & (n > 0), "ok").when(is_listed, "empty").otherwise("unlisted").alias("status"),
    )


def heavy_hitter_stores(bronze: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Stores holding at least ``min_share`` of all raw rows, with exact shares.

    One pass over the raw rows: per-store counts (the null store included)
    come from a map-side aggregate and are checkpointed; the total is the sum
    of those counts, taken from the checkpoint as a scalar subquery.
    """
    ensure_checkpoint_dir(bronze.sparkSession)
    per = bronze.groupBy("StoreID").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = per.select(F.sum("n")).scalar()
    return per.where(F.col("StoreID").isNotNull()).select(
        "StoreID", (F.col("n") / total).alias("share")
    ).where(F.col("share") >= min_share)
