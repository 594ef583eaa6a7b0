"""Every delivered version of an order, when it was current, and past figures as they stood."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsense.functions.money import as_money
from tillsense.functions.times import month_start
from tillsense.operators.cleaning import normalise_orders
from tillsense.operators.dedup import keep_first, keep_last, survivor_order


def with_file_times(drops: DataFrame, listing: DataFrame) -> DataFrame:
    """``drops`` with ``file_time``, when their file was last written; null for files missing from the listing."""
    times = listing.select(F.col("path").alias("source_file"), F.col("modification_time").alias("file_time"))
    return drops.join(times, "source_file", "left").select(*drops.columns, "file_time")


def delivered_orders(drops: DataFrame, listing: DataFrame) -> DataFrame:
    """One cleaned row per OrderID and file, with ``file_time``; rows without an OrderID are left out.

    Repeats within a file never leave their map task, so an order that is sent
    over and over costs one row per file.
    """
    keyed = drops.where(F.col("OrderID").isNotNull())
    per_file = keep_first(keyed, ["OrderID", "source_file"], survivor_order(keyed))
    return with_file_times(normalise_orders(per_file), listing)


def order_version_history(drops: DataFrame, listing: DataFrame) -> DataFrame:
    """The versions of each order, in the order in which their files came.

    Files count in the order of their time, then path; unlisted ones come
    first. A file starts a new version where it changes any column of the
    cleaned order. ``valid_from`` is the time of that file, ``valid_to`` that of
    the next version.
    """
    rows = delivered_orders(drops, listing)
    columns = [c for c in rows.columns if c != "file_time"]
    compared = F.struct(*[c for c in columns if c not in ("OrderID", "source_file")])
    by_order = Window.partitionBy("OrderID").orderBy(F.col("file_time").asc_nulls_first(), "source_file")
    rows = rows.withColumns({"_now": compared, "_place": F.row_number().over(by_order)})
    changed = (F.col("_place") == 1) | ~F.col("_now").eqNullSafe(F.lag("_now").over(by_order))
    versions = rows.withColumn("_changed", changed).where("_changed")
    following = F.lead("_place").over(by_order)
    return versions.select(
        *columns,
        F.row_number().over(by_order).alias("version"),
        F.col("file_time").alias("valid_from"),
        F.lead("file_time").over(by_order).alias("valid_to"),
        following.isNull().alias("is_current"),
    )


def monthly_sales_revisions(drops: DataFrame, listing: DataFrame) -> DataFrame:
    """Monthly sales per region as they stood at the end of each month in which files came in.

    An order adds its figures to the first month end after its file came, and
    takes them back at the first one after a later file replaced it. These
    changes are summed per region and month before they are added up over
    time, so the orders are read once, however many month ends there are.
    Files missing from the listing count from the first month end on.
    """
    month_end = F.add_months(F.date_trunc("month", "file_time"), 1).cast("timestamp")
    files = with_file_times(drops.select("source_file").distinct(), listing)
    ends = files.select(month_end.alias("reported_at")).where("reported_at IS NOT NULL").distinct()
    rows = delivered_orders(drops, listing).withColumn("since", month_end)
    rows = keep_last(rows, ["OrderID", "since"], ["file_time", "source_file"])
    until = F.lead("since").over(Window.partitionBy("OrderID").orderBy(F.col("since").asc_nulls_first()))
    rows = rows.select("Region", month_start("OrderTime").alias("Month"), as_money("SalesAmount").alias("sales"), F.col("Quantity").cast("bigint").alias("units"), "since", until.alias("until"))
    came = rows.select("*", F.lit(1).alias("sign"), F.col("since").alias("at"))
    went = rows.where("until IS NOT NULL").select("*", F.lit(-1).alias("sign"), F.col("until").alias("at"))
    sums = {
        "orders": F.sum("sign"),
        "sales": F.sum(F.col("sales") * F.col("sign")),
        "priced": F.sum(F.when(F.col("sales").isNotNull(), F.col("sign"))),
        "units": F.sum(F.col("units") * F.col("sign")),
        "counted": F.sum(F.when(F.col("units").isNotNull(), F.col("sign"))),
    }
    changes = came.unionByName(went).groupBy("Region", "Month", "at").agg(*[total.alias(name) for name, total in sums.items()])
    # one row per group and month end from its first change on: both sides are calendar-sized
    known = changes.join(ends, F.col("at").isNull() | (F.col("at") <= F.col("reported_at")))
    known = known.groupBy("reported_at", "Region", "Month").agg(*[F.sum(name).alias(name) for name in sums]).where("orders > 0")
    return known.select(
        "reported_at",
        "Region",
        "Month",
        F.when(F.col("priced") > 0, F.col("sales")).cast("double").alias("TotalSales"),
        F.when(F.col("counted") > 0, F.col("units")).alias("UnitsSold"),
    )
