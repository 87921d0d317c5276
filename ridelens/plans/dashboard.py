"""Dashboard assembly: everything the operations page shows, as rows.

Each section comes from its own job: all alerts with a readable message, the riskiest
drivers with their 30-day activity, the surge recommendation per zone with the place where
its drivers pick passengers up, and the hour-by-hour demand forecast. Sections differ in
their fields, so a row holds them as JSON next to the fields every section has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions import time as T
from ridelens.plans.churn import driver_risk_page
from ridelens.plans.detectors import unified_alert_feed
from ridelens.plans.forecast import demand_forecast_hours
from ridelens.plans.surge import surge_recommendation
from ridelens.sources.tables import as_tables


def zone_positions(t) -> DataFrame:
    """Mean pickup point of the rides that each zone's drivers served; GPS failures left out."""
    zones = t.work_areas.select(F.col("id").alias("work_area_id"), F.lower("ville").alias("zone"))
    drivers = t.drivers.select(F.col("user_id").alias("driver_id"), "work_area_id").join(F.broadcast(zones), "work_area_id")
    rides = t.rides.where("pickup_lat != 0 or pickup_lon != 0").select("driver_id", "pickup_lat", "pickup_lon")
    return rides.join(drivers, "driver_id").groupBy("zone").agg(F.avg("pickup_lat").alias("lat"), F.avg("pickup_lon").alias("lon"))


def dashboard_assembly(spark, source, as_of=T.AS_OF, top_drivers: int = 10, forecast_hours: int = 24) -> DataFrame:
    """Rows (section, label, value, details, as_of) of the sections alerts, drivers, surge and demand."""
    t = as_tables(spark, source)

    def section(name: str, df: DataFrame, label: str, value: str | Column) -> DataFrame:
        value = F.col(value) if isinstance(value, str) else value
        return df.select(F.lit(name).alias("section"), F.col(label).cast("string").alias("label"), value.cast("double").alias("value"),
                         F.to_json(F.struct(*df.columns)).alias("details"), T.lit_ts(as_of).alias("as_of"))

    message = F.format_string("%s: %s (%s, score %.2f)", "alert_type", "description", "severity", "score")
    alerts = unified_alert_feed(spark, source, as_of).withColumn("message", message)
    drivers = driver_risk_page(spark, source, as_of, page=1, page_size=top_drivers)
    surge = surge_recommendation(spark, source, as_of).join(zone_positions(t), "zone", "left")
    demand = demand_forecast_hours(spark, source, as_of, hours=forecast_hours)
    amount = next(c for c, kind in demand.dtypes[1:] if kind in ("double", "bigint", "int"))
    return (section("alerts", alerts, "affected_entity", "score")
            .union(section("drivers", drivers, "driver_id", "churn_probability"))
            .union(section("surge", surge, "zone", "recommended_surge"))
            .union(section("demand", demand, demand.columns[0], amount)))
