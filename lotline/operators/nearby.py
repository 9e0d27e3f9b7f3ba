"""The nearest comparable vehicles of every inventory vehicle, exactly and without comparing all pairs.

Places become points on the unit sphere, where straight-line distance grows
with the distance over ground, and neither the poles nor the 180th meridian are
special. Space is cut into cubes of side 4, 2, 1, 1/2, ... For a place, take
the smallest of its cubes that holds enough vehicles: none of the nearest is
farther away than the cube's diagonal, so the few cubes that this radius
touches hold them all.

Where vehicles are dense, cubes are small, so a model that makes up a third of
the inventory costs each vehicle no more than a rare one. Vehicles at one place
are looked up once, and only the first few of them can be anyone's neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.text import trim_spaces
from lotline.sources.store import ensure_checkpoint_dir

NEIGHBOURS = 5
EARTH_RADIUS_KM = 6371.0
#: Cube sides are 4 / 2 ** level; the smallest is about six metres.
LEVELS = 22
#: Distances are ranked in whole metres, so equal ones may differ by up to one.
METRE = 0.001 / EARTH_RADIUS_KM
#: Cubes that one task looks up; each gives a few pairs of vehicles, which the task sorts.
CUBES_PER_TASK = 100_000
#: Vehicles whose cubes one task counts, at every level.
VEHICLES_PER_TASK = 20_000


def _places(inventory: DataFrame) -> DataFrame:
    """Vehicles with usable coordinates; one place has one pair of coordinates."""
    lat, long = F.col("latitude"), F.col("longitude")
    usable = ~F.isnan(lat) & ~F.isnan(long) & lat.between(-90, 90) & long.between(-180, 180)
    return inventory.where(usable).select(
        F.lower(trim_spaces("make")).alias("make"),
        F.lower(trim_spaces("model")).alias("model"),
        lat.alias("lat"),
        F.when(F.abs(lat) == 90, 0.0).when(long == -180, 180.0).otherwise(long).alias("long"),
        "vin",
        "listing_price",
    ).where("make is not null and model is not null")


def _on_sphere(lat: str, long: str) -> Column:
    y, x = F.radians(lat), F.radians(long)
    return F.array(F.cos(y) * F.cos(x), F.cos(y) * F.sin(x), F.sin(y))


def _side(level: Column) -> Column:
    return F.lit(4.0) / F.pow(F.lit(2.0), level)


def _cube(point: Column, level: Column) -> Column:
    return F.transform(point, lambda x: F.floor((x + 1) / _side(level)))


def _cubes_within(point: Column, radius: Column, level: Column) -> Column:
    """Every cube that a ball round the point touches."""
    along = F.transform(point, lambda x: F.sequence(F.floor((x + 1 - radius) / _side(level)), F.floor((x + 1 + radius) / _side(level))))
    return F.flatten(F.flatten(F.transform(along[0], lambda a: F.transform(along[1], lambda b: F.transform(along[2], lambda c: F.array(a, b, c))))))


def _distance_km(lat: str, long: str, lat2: str, long2: str) -> Column:
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), F.lit(2.0))
    h = half(lat, lat2) + F.cos(F.radians(lat)) * F.cos(F.radians(lat2)) * half(long, long2)
    return F.round(2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(h), F.lit(1.0))), 3)


def _over_ground_km(straight: Column) -> Column:
    """The distance over ground that belongs to a straight line through the unit sphere."""
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(straight / 2, F.lit(1.0)))


def comparable_vehicles(inventory: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Each vehicle's nearest vehicles of the same make and model, however far away.

    Makes and models are equal ignoring case and outer spaces. Ties go to the
    smaller vin. Vehicles without usable coordinates take no part.
    """
    ensure_checkpoint_dir(inventory.sparkSession)
    model, place = ["make", "model"], ["make", "model", "lat", "long"]
    vehicles = _places(inventory).checkpoint()
    enough = neighbours + 1  # a vehicle finds itself too
    first = F.row_number().over(Window.partitionBy(*place).orderBy("vin"))
    spread = vehicles.repartition(-(-vehicles.count() // VEHICLES_PER_TASK) or 1, *place)
    offered = spread.withColumn("_n", first).where(F.col("_n") <= enough).drop("_n")
    offered = offered.withColumn("point", _on_sphere("lat", "long")).checkpoint()

    # vehicles offered are enough to count: a place with more has enough by itself
    levels = F.sequence(F.lit(0), F.lit(LEVELS))
    cubes = offered.select(*place, "point", F.explode(levels).alias("level")).withColumn("cube", _cube(F.col("point"), F.col("level")))
    full = cubes.groupBy(*model, "level", "cube").count().where(F.col("count") >= enough).drop("count").checkpoint()
    # full cubes are few and fit a hash table; sorting the cubes of all vehicles takes far more memory
    smallest = cubes.join(full.hint("shuffle_hash"), [*model, "level", "cube"], "left_semi").groupBy(*place).agg(F.max("level").alias("level"))

    # a model with fewer vehicles than that is one cube
    asked = offered.select(*place, "point").distinct().join(smallest, place, "left")
    radius = F.when(F.col("level").isNotNull(), _side(F.col("level")) * 3**0.5 + 2 * METRE).otherwise(2.0)
    asked = asked.withColumns({"radius": radius, "level": F.greatest(F.coalesce("level", F.lit(0)) - 1, F.lit(0))})
    within = F.when(F.col("level") == 0, F.array(_cube(F.col("point"), F.lit(0)))).otherwise(_cubes_within(F.col("point"), F.col("radius"), F.col("level")))
    asked = asked.select(*place, "level", (_over_ground_km(F.col("radius")) + 0.002).alias("reach_km"), F.explode(within).alias("cube")).checkpoint()

    used = asked.select(*model, "level").distinct()
    held = offered.join(used, model).withColumn("cube", _cube(F.col("point"), F.col("level")))
    held = held.select(*model, "level", "cube", F.col("lat").alias("lat2"), F.col("long").alias("long2"), F.col("vin").alias("comparable_vin"), F.col("listing_price").alias("price2"))
    # cubes stick out of the radius, and what lies there is none of the nearest
    tasks = -(-asked.count() // CUBES_PER_TASK) or 1
    key = [*model, "level", "cube"]
    pairs = asked.repartition(tasks, *key).join(held, key).withColumn("distance_km", _distance_km("lat", "long", "lat2", "long2")).where("distance_km <= reach_km")
    nearest = F.row_number().over(Window.partitionBy(*place).orderBy("distance_km", "comparable_vin"))
    found = pairs.withColumn("_n", nearest).where(F.col("_n") <= enough)
    found = found.groupBy(*place).agg(F.array_sort(F.collect_list(F.struct("distance_km", "comparable_vin", "price2"))).alias("near"))

    others = F.slice(F.filter("near", lambda x: x["comparable_vin"] != F.col("vin")), 1, neighbours)
    listed = vehicles.join(found, place).select("vin", "listing_price", F.posexplode(others).alias("at", "other"))
    return listed.select(
        "vin",
        "other.comparable_vin",
        (F.col("at") + 1).alias("position"),
        "other.distance_km",
        (F.col("other.price2") - F.col("listing_price")).alias("price_difference"),
    )
