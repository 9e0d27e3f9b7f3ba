"""Which vehicle stands behind each listing that shows only the dealer placeholder VIN.

What sellers choose from lists (colour, fuel, gearbox, ...) stays the same when
they post a vehicle again, and its mileage grows a little. So listings that
agree in all of that are lined up by mileage, and neighbours are taken for one
vehicle if the step between them is one that usually stays within a vehicle.
How often a step of each size does so is learned from neighbours whose VINs are
known, on every run: the more vehicles share a description, the shorter the
steps that still tell them apart.

Listings are only compared with their neighbours, so a description that very
many vehicles share costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.text import trim_spaces
from lotline.operators.sequences import running_totals, with_previous
from lotline.sources.store import ensure_checkpoint_dir

PLACEHOLDER_VIN = "0" * 17
#: Share of known neighbours that must be one vehicle before others are taken for one.
SURE = 0.85
STABLE = ("year", "fuel_type", "transmission", "drivetrain", "exterior_color", "vehicle_condition")


def _description() -> Column:
    """One text of everything that stays the same, NULLs included."""
    typed = [F.lower(trim_spaces(c)) for c in ("make", "model")]
    return F.to_json(F.array(*typed, *(F.col(c).cast("string") for c in STABLE)))


def longest_steps(neighbours: DataFrame, sure: float = SURE) -> DataFrame:
    """The longest step that keeps within one vehicle, in the same state and between two: at most two rows.

    A step's size is the number of bits of its mileage. Neighbours with known
    VINs decide: the share ``sure`` of all steps up to that size joins listings of one vehicle.
    """
    same = (F.col("known.vin") == F.col("prev_known.vin")).cast("int")
    sizes = neighbours.where("known is not null and prev_known is not null").groupBy("near", "size").agg(F.sum(same).alias("same"), F.count("*").alias("n"))
    upto = Window.partitionBy("near").orderBy("size")  # at most 64 rows each
    share = F.sum("same").over(upto) / F.sum("n").over(upto)
    return sizes.withColumn("share", share).where(F.col("share") >= sure).groupBy("near").agg(F.max("size").alias("longest"))


def link_placeholder_listings(fact: DataFrame, sure: float = SURE) -> DataFrame:
    """listing_id and vehicle_id of every listing with the placeholder VIN.

    ``vehicle_id`` is the VIN of the known listing that is nearest in mileage
    among those of the same vehicle. Vehicles without one are named after their
    listing of lowest mileage.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    known = F.when(F.col("vin").rlike(r"\A[A-Za-z0-9]{17}\z") & (F.col("vin") != PLACEHOLDER_VIN), F.struct("vin", "mileage"))
    rows = fact.select("listing_id", "mileage", "state", _description().alias("key"), known.alias("known"), (F.col("vin") == PLACEHOLDER_VIN).alias("hidden"))
    rising, falling = [F.asc("mileage"), F.asc("listing_id")], [F.desc("mileage"), F.desc("listing_id")]

    lined_up = with_previous(rows, "key", rising, ["mileage", "state", "known"])
    lined_up = lined_up.withColumns({"size": F.length(F.bin(F.col("mileage") - F.col("prev_mileage"))), "near": F.col("state").eqNullSafe(F.col("prev_state"))}).checkpoint()
    steps = F.broadcast(longest_steps(lined_up, sure))
    begins = F.when(~F.coalesce(F.col("size") <= F.col("longest"), F.lit(False)), F.struct("mileage", "listing_id"))
    stepped = lined_up.join(steps, "near", "left").select(*rows.columns, begins.alias("begin"))
    # the last start so far names the vehicle
    vehicles = running_totals(stepped, "key", rising, {"start": (F.max, F.greatest, F.col("begin"))})
    vehicles = vehicles.select(*rows.columns, F.col("start.listing_id").alias("first"))

    below = with_previous(vehicles, "first", rising, [], fill=["known"]).withColumnRenamed("last_known", "below").drop("_seq")
    both = with_previous(below, "first", falling, [], fill=["known"]).withColumnRenamed("last_known", "above").where("hidden")
    nearer = F.col("mileage") - F.col("below.mileage") <= F.col("above.mileage") - F.col("mileage")
    found = F.when(F.col("above").isNull() | nearer, F.col("below.vin")).otherwise(F.col("above.vin"))
    return both.select("listing_id", F.coalesce(found, F.concat(F.lit("unknown vehicle of "), F.col("first").cast("string"))).alias("vehicle_id"))
