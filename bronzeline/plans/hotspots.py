"""Churn around each customer's address, to find places where an outage or a competitor drives people away."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzeline.plans.analytics import churned_customers
from bronzeline.plans.current import locations_current, status_current_by_quarter
from bronzeline.session import new_dir
from bronzeline.sinks.snapshots import read_snapshot, write_snapshot

EARTH_RADIUS_KM = 6371.0


def churn_hotspots(spark: SparkSession, root: str, radius_km: float = 10.0) -> DataFrame:
    """Per customer with a valid position: the other customers within ``radius_km`` and how many of them churned."""
    path = new_dir(spark, "customer-positions")
    placed = (locations_current(spark, root).where("latitude between -90 and 90 and longitude between -180 and 180")
              .select("customer_id", "latitude", "longitude")
              .join(churned_customers(status_current_by_quarter(spark, root)), "customer_id", "left")
              .withColumn("churned", F.coalesce("churned", F.lit(False))))
    return neighbourhood_churn(read_snapshot(spark, path, write_snapshot(placed, path)), radius_km)


def neighbourhood_churn(customers: DataFrame, radius_km: float) -> DataFrame:
    """Neighbours of ``customers`` (customer_id, latitude, longitude, churned) along the Earth's surface.

    Positions become points in space, where poles and the 180th meridian are like any other place, and
    the surface distance becomes a straight one.  Points lie in cubes of that width, so neighbours are in
    adjacent cubes.  Customers at one position are counted once before the join, however many they are.
    """
    reach = 2 * EARTH_RADIUS_KM * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    width = max(reach, 1e-3) * (1 + 1e-9)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    places = (customers.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n"), F.count_if("churned").alias("left"))
              .withColumns({a: e * EARTH_RADIUS_KM for a, e in axes.items()})
              .withColumns({f"c{a}": F.floor(F.col(a) / width) for a in axes}))
    around = places.select("latitude", "longitude", *axes, *[f"c{a}" for a in axes])
    for a in axes:
        around = around.withColumn(f"c{a}", F.explode(F.array(*[F.col(f"c{a}") + i for i in (-1, 0, 1)])))
    others = places.select(*[F.col(a).alias(f"{a}2") for a in axes], "n", "left", *[f"c{a}" for a in axes])
    apart = sum(((F.col(a) - F.col(f"{a}2")) * (F.col(a) - F.col(f"{a}2")) for a in axes), F.lit(0.0))
    near = (around.join(others, [f"c{a}" for a in axes]).where(apart <= reach * reach)
            .groupBy("latitude", "longitude").agg(F.sum("n").alias("n"), F.sum("left").alias("left")))
    counts = customers.join(near, ["latitude", "longitude"]).select(
        "customer_id", (F.col("n") - 1).alias("neighbours"), (F.col("left") - F.col("churned").cast("long")).alias("churned_neighbours"))
    return counts.withColumn("churn_rate", F.when(F.col("neighbours") > 0, F.col("churned_neighbours") / F.col("neighbours")))
