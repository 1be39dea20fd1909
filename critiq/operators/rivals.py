"""Nearest places that share a category, through a grid whose cells grow until they suffice.

Places are points on a sphere in space, so neither the date line nor the poles need care.
Every place looks for others of its categories in the two nearest grid cells along each
axis.  All places nearer than half a cell's side lie there, so a place is done once its
``k``-th nearest rival is nearer than that.  The others look again in larger cells.  Dense towns
finish in small cells, and few places are left when the cells grow large.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from critiq.session import stored

EARTH_KM = 6371.0
#: side of the smallest grid cells, and how much larger the next ones are
FIRST_SIDE_KM, GROWTH = 2.0, 8.0


def category_names(categories: str = "categories") -> Column:
    """The distinct names of a comma-separated list, without blanks around them."""
    names = F.transform(F.split(categories, ","), lambda name: F.trim(name))
    return F.array_distinct(F.filter(names, lambda name: name != ""))


def great_circle_km(lat_1: str, lon_1: str, lat_2: str, lon_2: str) -> Column:
    """Distance over the surface of the sphere."""
    a, b = F.radians(lat_1), F.radians(lat_2)
    half = (F.pow(F.sin((b - a) / 2), 2)
            + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lon_2) - F.radians(lon_1)) / 2), 2))
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(half), F.lit(1.0)))


def _cell(axis: str, side: float) -> Column:
    return F.floor(F.col(axis) / F.lit(side))


def in_nearest_cells(places: DataFrame, side: float) -> DataFrame:
    """A row for each of the eight cells ``_x``, ``_y``, ``_z`` that hold all within half a ``side``."""
    for axis in "xyz":  # one generator in each projection
        first = F.floor(F.col(axis) / F.lit(side) - 0.5)
        places = places.select("*", F.explode(F.array(first, first + 1)).alias(f"_{axis}"))
    return places


def nearest_rivals(businesses: DataFrame, k: int = 5) -> DataFrame:
    """For each open business the ``k`` nearest open ones that share a category with it.

    Businesses without usable coordinates or categories neither have nor are rivals.
    Distances are rounded to metres; ties go to the smaller id.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    places = stored(
        businesses.where((F.col("is_open") == 1) & F.col("latitude").between(-90, 90)
                         & F.col("longitude").between(-180, 180))
        .select("business_id", "latitude", "longitude",
                (EARTH_KM * F.cos(lat) * F.cos(lon)).alias("x"), (EARTH_KM * F.cos(lat) * F.sin(lon)).alias("y"),
                (EARTH_KM * F.sin(lat)).alias("z"), F.explode(category_names()).alias("category")),
        "places")
    # of many places at one spot, those with the k + 1 smallest ids leave no room for others
    spot = Window.partitionBy("category", "latitude", "longitude").orderBy("business_id")
    rivals = stored(places.withColumn("_n", F.row_number().over(spot)).where(F.col("_n") <= k + 1)
                    .select("category", "x", "y", "z", F.col("business_id").alias("rival_id"),
                            F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon")), "rivals")
    ranked = Window.partitionBy("business_id").orderBy("distance_km", "rival_id")
    found, waiting, side = None, places, FIRST_SIDE_KM
    columns = ["business_id", "rank", "rival_id", "distance_km"]
    while True:
        last = side > 4 * EARTH_KM
        looking = in_nearest_cells(
            waiting.select("business_id", "category", "latitude", "longitude", "x", "y", "z"), side)
        near = (looking.drop("x", "y", "z")
                .join(rivals.select("*", *[_cell(axis, side).alias(f"_{axis}") for axis in "xyz"])
                      .drop("x", "y", "z"), ["category", "_x", "_y", "_z"])
                .where(F.col("business_id") != F.col("rival_id"))
                .select("business_id", "rival_id",
                        F.round(great_circle_km("latitude", "longitude", "_lat", "_lon"), 3).alias("distance_km"))
                # rivals in several common categories share a rank; only k of them leave a task
                .withColumn("rank", F.dense_rank().over(ranked)).where(F.col("rank") <= k)
                .select(*columns).distinct())
        if last:
            return near if found is None else found.unionByName(near)
        near = stored(near, "near-rivals")
        # places outside the searched cells are farther away than this
        certain = 2 * EARTH_KM * math.asin(side / (4 * EARTH_KM)) - 0.002
        done = near.where((F.col("rank") == k) & (F.col("distance_km") < certain)).select("business_id")
        part = near.join(done, "business_id", "left_semi").select(*columns)
        found = part if found is None else found.unionByName(part)
        waiting = stored(waiting.join(done, "business_id", "left_anti"), "places")
        if waiting.isEmpty():
            return found
        side *= GROWTH
