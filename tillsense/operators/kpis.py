"""Gold KPIs over silver.

Each KPI is one ``groupBy`` with partial (map-side) aggregation, so a hot
store or region is pre-aggregated before the shuffle. Money is summed
exactly in DECIMAL and returned as DOUBLE.

Silver holds one row per OrderID; the distinct-order counts below rely on
that and count non-null OrderIDs, which spares a second shuffle of every
order id. ``distinct_orders`` restores a true distinct count for other input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsense.functions.flags import TIER_DEFAULT, TIER_THRESHOLDS, any_flag, tier
from tillsense.functions.money import money_sum, money_total
from tillsense.functions.times import calendar_day, month_start

GRAINS = {"month": month_start, "day": calendar_day}


def order_count(distinct: bool) -> Column:
    """Distinct non-null OrderIDs; a plain count when OrderID is already unique."""
    return F.count_distinct("OrderID") if distinct else F.count("OrderID")


def sales_by_period(silver: DataFrame, grain: str = "month", units: bool = True) -> DataFrame:
    """Sales (and units) per region and calendar month or day.

    The period column is ``Month`` (TIMESTAMP) or ``Day`` (DATE). Null regions
    and null times are groups of their own; periods without orders are absent.
    """
    period = "Month" if grain == "month" else "Day"
    measures = [money_total("SalesAmount").alias("TotalSales")]
    if units:
        measures.append(F.sum("Quantity").cast("bigint").alias("UnitsSold"))
    return silver.groupBy(F.col("Region"), GRAINS[grain]("OrderTime").alias(period)).agg(*measures)


def monthly_sales_basic(silver: DataFrame) -> DataFrame:
    """First version of gold monthly_sales: Region, Month, TotalSales."""
    return sales_by_period(silver, "month", units=False)


def monthly_sales(silver: DataFrame) -> DataFrame:
    """Gold monthly_sales: Region, Month, TotalSales, UnitsSold."""
    return sales_by_period(silver, "month", units=True)


def daily_sales_by_region(silver: DataFrame) -> DataFrame:
    """Sales and units per region and calendar day."""
    return sales_by_period(silver, "day", units=True)


def anomaly_trend(silver: DataFrame) -> DataFrame:
    """Daily system and temperature anomaly counts and sales per store."""
    return silver.groupBy(F.col("StoreID"), calendar_day("OrderTime").alias("Day")).agg(
        F.sum("AnomalyFlag").cast("bigint").alias("SystemAnomalies"),
        F.sum("IsTempAnomaly").cast("bigint").alias("TempAnomalies"),
        money_total("SalesAmount").alias("Sales"),
    )


def anomaly_impact(silver: DataFrame, distinct_orders: bool = False) -> DataFrame:
    """Sales and orders with, without and of unknown anomaly status."""
    return silver.groupBy(any_flag("AnomalyFlag", "IsTempAnomaly").alias("AnomalyDetected")).agg(
        money_total("SalesAmount").alias("TotalSales"),
        order_count(distinct_orders).alias("Orders"),
    )


def store_totals(silver: DataFrame) -> DataFrame:
    """Per store: exact DECIMAL sales total and summed system flags.

    Shared by the tier and weighted-average KPIs, so one aggregate serves both.
    """
    return silver.groupBy("StoreID").agg(
        money_sum("SalesAmount").alias("total"),
        F.sum("AnomalyFlag").cast("bigint").alias("flags"),
    )


def store_performance(
    silver: DataFrame,
    thresholds: Sequence[tuple[float, str]] = TIER_THRESHOLDS,
    default: str = TIER_DEFAULT,
    totals: DataFrame | None = None,
) -> DataFrame:
    """All-time sales per store with a tier compared on the exact total."""
    totals = store_totals(silver) if totals is None else totals
    return totals.select(
        "StoreID",
        F.col("total").cast("double").alias("TotalSales"),
        tier("total", thresholds, default).alias("Tier"),
    )


def stores_with_anomalies(silver: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Stores whose summed system flag is above 0, with all of their sales."""
    totals = store_totals(silver) if totals is None else totals
    return totals.where(F.col("flags") > 0).select(
        "StoreID",
        F.col("total").cast("double").alias("TotalSales"),
        F.col("flags").alias("AnomalyCount"),
    )


def weighted_average(
    df: DataFrame,
    value: Column | str,
    weight: Column | str,
    name: str = "WeightedAvgSales",
    group_by: Sequence[str] = (),
) -> DataFrame:
    """sum(value * weight) / sum(weight), exact in the numerator.

    ``value`` should be DECIMAL; the products are summed exactly, then cast to
    DOUBLE before the division. A null value adds nothing to the numerator but
    its weight still counts in the denominator. With no input rows and no
    grouping, the single output row holds null.
    """
    value = F.col(value) if isinstance(value, str) else value
    weight = F.col(weight) if isinstance(weight, str) else weight
    numerator = F.sum(value * weight).cast("double")
    denominator = F.sum(weight).cast("double")
    return df.groupBy(*group_by).agg(F.try_divide(numerator, denominator).alias(name))


def weighted_avg_sales(silver: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Average store sales weighted by the stores' system anomaly counts."""
    totals = store_totals(silver) if totals is None else totals
    return weighted_average(totals.where(F.col("flags") > 0), "total", "flags")


def weighted_avg_sales_by_region(silver: DataFrame) -> DataFrame:
    """The anomaly-weighted average of store sales within each region.

    Groups are (Region, StoreID) as silver holds them; a group qualifies when
    its summed system flag is above 0. ``stores`` counts qualifying groups.
    """
    groups = silver.groupBy("Region", "StoreID").agg(
        money_sum("SalesAmount").alias("total"), F.sum("AnomalyFlag").cast("bigint").alias("flags")
    )
    qualifying = groups.where(F.col("flags") > 0)
    numerator = F.sum(F.col("total") * F.col("flags")).cast("double")
    return qualifying.groupBy("Region").agg(
        F.try_divide(numerator, F.sum("flags").cast("double")).alias("WeightedAvgSales"),
        F.count(F.lit(1)).alias("stores"),
    )
