"""One silver table of the orders from CSV drops and from the broker, and gold rebuilt from it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillsense.operators import kpis
from tillsense.plans import refresh
from tillsense.sources.releases import Release
from tillsense.sources.tables import Lakehouse

GOLD_BUILDERS = {
    refresh.MONTHLY_SALES: kpis.monthly_sales,
    refresh.ANOMALY_TREND: kpis.anomaly_trend,
    refresh.ANOMALY_IMPACT: kpis.anomaly_impact,
    refresh.STORE_PERFORMANCE: kpis.store_performance,
    refresh.WEIGHTED_AVG: kpis.weighted_avg_sales,
}


def combined_silver(batch: DataFrame, streamed: DataFrame) -> DataFrame:
    """All orders of both silver tables with the columns of ``batch``; an order found in both keeps its batch row.

    What streamed orders lack is null. Orders without an id are never taken
    for the same one.
    """
    new = streamed.join(batch.select("OrderID"), "OrderID", "left_anti")
    return batch.unionByName(new.select(*[c for c in batch.columns if c in new.columns]), allowMissingColumns=True)


def unified_refresh(batch: DataFrame, streamed: DataFrame, lake: Lakehouse) -> None:
    """Rebuild silver and the five gold tables from both sources and publish them together.

    A run that stops anywhere leaves the release published before it; a run on
    the same orders publishes the same rows again. Read the tables with
    ``sources.releases.published``.
    """
    release = Release(lake)
    silver = release.write(combined_silver(batch, streamed), "silver", refresh.SILVER_TABLE)
    for name, build in GOLD_BUILDERS.items():
        release.write(build(silver), "gold", name)
    release.publish()
