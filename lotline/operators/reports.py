"""Operational and market reports over the flow's datasets.

Every report is an aggregate or a keyed join on top of the published datasets;
grouped work relies on Spark's partial (map-side) aggregation, so a hot key
such as the dealer placeholder VIN or a dominant state is collapsed before the
shuffle instead of landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotline.functions.text import is_blank, title_case, trim_spaces
from lotline.operators.review import AUTOMATED, PENDING, held_reason
from lotline.operators.sequences import SEQ, with_previous
from lotline.operators.sizing import broadcast_if_bounded
from lotline.operators.standardize import is_kept_title
from lotline.schemas import FACT_COLUMNS, FLAG_COLUMNS, RAW_LISTINGS

ISSUES = [
    ("vin", "has_vin_issue"),
    ("make", "has_make_issue"),
    ("model", "has_model_issue"),
    ("price", "has_price_issue"),
    ("mileage", "has_mileage_issue"),
]

MICROS_PER_HOUR = 3_600_000_000.0

PLACEHOLDER_VIN = "0" * 17


def _days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` (truncated), for timestamps without zone."""
    return F.timestamp_diff("DAY", start, end).cast("int")


def _hours_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(MICROS_PER_HOUR)


# ---------------------------------------------------------------- raw input


def _fingerprint(value: Column, is_text: bool) -> Column:
    """What stands for a value when distinct ones are counted: the SHA-256 of a text, so that long ones aren't shuffled."""
    return F.sha2(value, 256) if is_text else value.cast("string")


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """NULLs, blanks and distinct values of every raw column, copies included.

    NULL and blank counts are one plain aggregate. Distinct values are counted
    by unpivoting (column, fingerprint) and aggregating twice; the first
    aggregation combines map-side, so frequent values (an always-empty column,
    a placeholder VIN) shrink before the shuffle. Doubles are normalised first
    so NaN is one value and -0.0 equals 0.0.
    """
    fields = RAW_LISTINGS.fields
    counts = []
    cells = []
    for field in fields:
        c = F.col(f"`{field.name}`")
        text = isinstance(field.dataType, T.StringType)
        counts.append(F.count(F.when(c.isNull(), F.lit(1))).alias(f"n_{field.name}"))
        blank = F.count(F.when(c.isNotNull() & (trim_spaces(c) == ""), F.lit(1))) if text else F.lit(None)
        counts.append(blank.cast("bigint").alias(f"b_{field.name}"))
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            value = F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0, F.lit(0.0)).otherwise(c)
        else:
            value = c
        cells.append(F.when(c.isNotNull(), F.struct(F.lit(field.name).alias("column_name"), _fingerprint(value, text).alias("fp"))))
    totals = raw.agg(*counts)
    per_column = totals.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(f.name).alias("column_name"), F.col(f"n_{f.name}").alias("null_rows"),
                         F.col(f"b_{f.name}").alias("blank_rows"))
                for f in fields
            ])
        ).alias("e")
    ).select("e.*")
    present = raw.select(F.explode(F.filter(F.array(*cells), lambda x: x.isNotNull())).alias("e")).select("e.*")
    distinct = (
        present.groupBy("column_name", "fp").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    return per_column.join(distinct, "column_name", "left").select(
        "column_name",
        F.col("null_rows").cast("bigint"),
        F.col("blank_rows").cast("bigint"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
    )


def title_filter_report(raw: DataFrame) -> DataFrame:
    """Each raw title value, its staged spelling, listings, and whether staging drops it."""
    per_id = raw.select("id", "title_status").distinct()
    counted = per_id.groupBy("title_status").agg(F.count(F.lit(1)).alias("listings"))
    staged_title = title_case("title_status")
    return counted.select(
        "title_status",
        staged_title.alias("staged_title"),
        "listings",
        (~F.coalesce(is_kept_title(staged_title), F.lit(False))).alias("dropped"),
    )


def raw_duplicate_records(raw: DataFrame) -> DataFrame:
    """Ids delivered in more than one raw row."""
    return (
        raw.groupBy("id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("scraped_at").alias("first_scraped_at"))
        .where(F.col("copies") > 1)
    )


# ---------------------------------------------------------------- staging and repair


def vin_variant_groups(staged: DataFrame) -> DataFrame:
    """VINs equal once trimmed and upper-cased but stored in several spellings."""
    keyed = staged.where(F.col("vin").isNotNull()).select(
        F.upper(trim_spaces("vin")).alias("vin_key"), "vin"
    ).where(F.col("vin_key") != "")
    spellings = keyed.groupBy("vin_key", "vin").agg(F.count(F.lit(1)).alias("n"))
    grouped = spellings.groupBy("vin_key").agg(
        F.sort_array(F.collect_list("vin")).alias("variants"), F.sum("n").alias("listings")
    )
    return grouped.where(F.size("variants") >= 2).select(
        "vin_key", "variants", F.col("listings").cast("bigint")
    )


def make_repair_coverage(staged: DataFrame, dictionary: DataFrame, matches: DataFrame) -> DataFrame:
    """Listings repaired by each dictionary entry, plus make-less ones left unrepaired."""
    repaired = matches.groupBy("manufacturer").agg(F.count(F.lit(1)).alias("repaired_listings"))
    per_entry = dictionary.select("manufacturer").join(repaired, "manufacturer", "left").select(
        "manufacturer", F.coalesce("repaired_listings", F.lit(0)).cast("bigint").alias("repaired_listings")
    )
    unrepaired = (
        staged.where(F.col("make").isNull())
        .join(matches.select("listing_id"), "listing_id", "left_anti")
        .agg(F.count(F.lit(1)).cast("bigint").alias("repaired_listings"))
        .select(F.lit(None).cast("string").alias("manufacturer"), "repaired_listings")
    )
    return per_entry.unionByName(unrepaired)


def unknown_make_report(staged: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Supplied makes that no dictionary entry knows, with their staged row counts."""
    per_make = (
        staged.where(~is_blank("make"))
        .groupBy("make")
        .agg(F.count(F.lit(1)).alias("listings"))
        .withColumn("match_key", F.lower(trim_spaces("make")))
    )
    known = broadcast_if_bounded(dictionary.select("match_key"))
    return per_make.join(known, "match_key", "left_anti").select("make", "listings")


# ---------------------------------------------------------------- review loop


def audit_issue_summary(audit: DataFrame) -> DataFrame:
    """Audit rows per review status and issue type (a row counts once per issue)."""
    issues = F.filter(
        F.array(*[F.when(F.col(flag) == 1, F.lit(name)) for name, flag in ISSUES]),
        lambda x: x.isNotNull(),
    )
    return (
        audit.select("approval_status", F.explode(issues).alias("issue"))
        .groupBy("approval_status", "issue")
        .agg(F.count(F.lit(1)).alias("listings"))
    )


def review_backlog(audit: DataFrame) -> DataFrame:
    """Pending problem listings per state: how many, how many with several issues, oldest."""
    flags = sum((F.col(c) for c in FLAG_COLUMNS[1:]), F.col(FLAG_COLUMNS[0]))
    return (
        audit.where(F.col("approval_status") == PENDING)
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("pending_listings"),
            F.count(F.when(flags >= 2, F.lit(1))).alias("multi_issue_listings"),
            F.min("posting_date").alias("oldest_posting_date"),
        )
    )


def held_after_review(resolved: DataFrame) -> DataFrame:
    """Approved or updated listings the release gates still hold back, with the first reason."""
    return (
        resolved.withColumn("held_reason", held_reason())
        .where(F.col("held_reason").isNotNull())
        .select("listing_id", "approval_status", "held_reason")
    )


def correction_changes(audit: DataFrame) -> DataFrame:
    """Every value a reviewer changed on an 'updated' decision, and whether it was applied."""
    fields = [
        ("listing_price", "corrected_listing_price", True),
        ("vin", "corrected_vin", True),
        ("make", "corrected_make", True),
        ("model", "corrected_model", True),
        ("mileage", "corrected_mileage", True),
        ("title_status", "corrected_title_status", False),
    ]
    changes = F.array(
        *[
            F.struct(
                F.lit(name).alias("field"),
                F.col(name).cast("string").alias("original_value"),
                F.col(fix).cast("string").alias("corrected_value"),
                F.lit(applied).alias("applied"),
            )
            for name, fix, applied in fields
        ]
    )
    exploded = audit.where(F.col("approval_status") == "updated").select(
        "listing_id", F.explode(changes).alias("c")
    )
    return exploded.select("listing_id", "c.*").where(
        F.col("corrected_value").isNotNull()
        & ~F.col("original_value").eqNullSafe(F.col("corrected_value"))
    )


def review_turnaround(audit: DataFrame) -> DataFrame:
    """Hours from posting to the current decision, per review status."""
    hours = _hours_between(F.col("posting_date"), F.col("reviewed_at"))
    return (
        audit.where(F.col("reviewed_at").isNotNull() & F.col("posting_date").isNotNull())
        .groupBy("approval_status")
        .agg(
            F.count(F.lit(1)).alias("decisions"),
            F.avg(hours).alias("avg_hours"),
            F.max(hours).alias("max_hours"),
        )
    )


def daily_quality_report(classified: DataFrame, audit: DataFrame, quarantine: DataFrame, fact: DataFrame) -> DataFrame:
    """Per posting day: staged rows and how they split across the flow's outcomes."""
    day = F.to_date("posting_date").alias("posting_day")
    zero = F.lit(0)
    parts = [
        classified.select(day, F.lit(1).alias("staged"), zero.alias("automated"), zero.alias("audited"),
                          zero.alias("released"), zero.alias("quarantined"), zero.alias("pending")),
        fact.select(day, zero.alias("staged"),
                    F.when(F.col("record_resolution") == AUTOMATED, 1).otherwise(0).alias("automated"),
                    zero.alias("audited"),
                    F.when(F.col("record_resolution").isin("approved", "updated"), 1).otherwise(0).alias("released"),
                    zero.alias("quarantined"), zero.alias("pending")),
        audit.select(day, zero.alias("staged"), zero.alias("automated"), F.lit(1).alias("audited"),
                     zero.alias("released"), zero.alias("quarantined"),
                     F.when(F.col("approval_status") == PENDING, 1).otherwise(0).alias("pending")),
        quarantine.select(day, zero.alias("staged"), zero.alias("automated"), zero.alias("audited"),
                          zero.alias("released"), F.lit(1).alias("quarantined"), zero.alias("pending")),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    measures = ["staged", "automated", "audited", "released", "quarantined", "pending"]
    return union.groupBy("posting_day").agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])


def resolution_counts(fact: DataFrame, inventory: DataFrame) -> DataFrame:
    """Fact rows and inventory rows per admission path."""
    f = fact.groupBy("record_resolution").agg(F.count(F.lit(1)).alias("fact_rows"))
    i = inventory.groupBy("record_resolution").agg(F.count(F.lit(1)).alias("inventory_rows"))
    return f.join(i, "record_resolution", "left").select(
        "record_resolution", "fact_rows", F.coalesce("inventory_rows", F.lit(0)).cast("bigint").alias("inventory_rows")
    )


def flow_reconciliation(
    raw: DataFrame,
    staged: DataFrame,
    audit: DataFrame,
    quarantine: DataFrame,
    resolved: DataFrame,
    fact: DataFrame,
    inventory: DataFrame,
) -> DataFrame:
    """Row counts of every stage and the four invariants of a correct build, in one row."""
    def count(df: DataFrame) -> Column:
        return df.select(F.count(F.lit(1))).scalar()

    automated = count(fact.where(F.col("record_resolution") == AUTOMATED))
    released = count(fact.where(F.col("record_resolution") != AUTOMATED))
    both = count(quarantine.select("listing_id").join(fact.select("listing_id"), "listing_id", "left_semi"))
    cond = None
    for c in FACT_COLUMNS:
        term = inventory[c].eqNullSafe(fact[c])
        cond = term if cond is None else cond & term
    stray = count(inventory.join(fact, cond, "left_anti"))
    base = raw.sparkSession.range(1).select(
        count(raw).alias("raw_rows"),
        raw.select(F.count_distinct("id")).scalar().alias("raw_ids"),
        count(staged).alias("staged_rows"),
        automated.alias("automated_rows"),
        count(audit).alias("audit_rows"),
        count(quarantine).alias("quarantine_rows"),
        count(resolved).alias("resolved_rows"),
        released.alias("released_rows"),
        count(fact).alias("fact_rows"),
        count(inventory).alias("inventory_rows"),
        (both == 0).alias("disjoint"),
        (stray == 0).alias("inventory_in_fact"),
    )
    return base.select(
        "raw_rows", "raw_ids", "staged_rows", "automated_rows", "audit_rows", "quarantine_rows",
        "resolved_rows", "released_rows", "fact_rows", "inventory_rows",
        (F.col("staged_rows") == F.col("automated_rows") + F.col("audit_rows")).alias("staged_split"),
        (F.col("fact_rows") == F.col("automated_rows") + F.col("released_rows")).alias("fact_split"),
        "disjoint", "inventory_in_fact",
    )


# ---------------------------------------------------------------- fact and history


def weekly_listing_trend(fact: DataFrame) -> DataFrame:
    """Admitted listings, distinct vehicles and average price per state and ISO week."""
    week = F.to_date(F.date_trunc("week", "posting_date")).alias("week_start")
    return (
        fact.groupBy("state", week)
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct("vin").alias("vehicles"),
            F.avg("listing_price").alias("avg_price"),
        )
    )


def dealer_placeholder_share(fact: DataFrame) -> DataFrame:
    """Share of admitted listings per state and ISO week whose VIN is the dealer placeholder.

    Such listings can't be followed per vehicle.
    """
    week = F.to_date(F.date_trunc("week", "posting_date")).alias("week_start")
    placeholder = F.count(F.when(F.col("vin") == PLACEHOLDER_VIN, F.lit(1)))
    return fact.groupBy("state", week).agg(
        F.count(F.lit(1)).alias("listings"),
        placeholder.alias("placeholder_listings"),
        (placeholder / F.count(F.lit(1))).alias("placeholder_share"),
    )


def vin_attribute_conflicts(fact: DataFrame) -> DataFrame:
    """VINs whose listings disagree on (make, model, year), NULL counted as a value."""
    combos = fact.groupBy("vin", "make", "model", "year").agg(F.count(F.lit(1)).alias("n"))
    return (
        combos.groupBy("vin")
        .agg(
            F.sum("n").cast("bigint").alias("listings"),
            F.count(F.lit(1)).alias("combinations"),
            F.count_distinct("make").alias("makes"),
        )
        .where(F.col("combinations") > 1)
    )


def vin_price_history(fact: DataFrame) -> DataFrame:
    """Per-vin price observations in one aggregation (no window, no join).

    The first price orders dates ascending with undated listings last; the
    latest price uses the inventory's order (undated first, then newest), so it
    is the price of that vin's inventory row.
    """
    undated = F.col("posting_date").isNull()
    return fact.groupBy("vin").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("listing_price").alias("avg_price"),
        F.min("listing_price").alias("min_price"),
        F.max("listing_price").alias("max_price"),
        F.min_by("listing_price", F.struct(undated, F.col("posting_date"), F.col("listing_id"))).alias("first_price"),
        F.max_by("listing_price", F.struct(undated, F.col("posting_date"), F.col("listing_id"))).alias("latest_price"),
        F.min("posting_date").alias("first_posted"),
        F.max("posting_date").alias("last_posted"),
    )


def vin_price_timeline(inventory: DataFrame, fact: DataFrame) -> DataFrame:
    """Every fact listing next to its vehicle's current inventory listing.

    A one-to-many equi-join on vin; adaptive execution splits the partition of a
    heavily reposted vin across tasks (skew join) since the inventory side has
    a single row per vin.
    """
    current = inventory.select(
        "vin", F.col("listing_id").alias("current_listing_id"), F.col("listing_price").alias("current_price")
    )
    return fact.join(current, "vin").select(
        "vin",
        "listing_id",
        "posting_date",
        "listing_price",
        "current_listing_id",
        (F.col("listing_price") - F.col("current_price")).alias("price_vs_current"),
    )


def _chronological_order() -> list[Column]:
    """Oldest first within a vin, undated listings last, then by listing id."""
    return [F.asc_nulls_last("posting_date"), F.asc("listing_id")]


def price_change_events(fact: DataFrame) -> DataFrame:
    """Each listing paired with the same vehicle's previous one, and the price change.

    Uses the range-partitioned ordered scan, so a heavily reposted vin is
    spread over many tasks instead of one window partition.
    """
    rows = fact.select("vin", "listing_id", "posting_date", "listing_price")
    paired = with_previous(rows, "vin", _chronological_order(), ["listing_id", "listing_price"])
    return paired.where(F.col(SEQ) > 1).select(
        "vin",
        "listing_id",
        F.col("prev_listing_id").alias("previous_listing_id"),
        F.col("prev_listing_price").alias("previous_price"),
        "listing_price",
        (F.col("listing_price") - F.col("prev_listing_price")).alias("price_change"),
    )


def price_direction_changes(fact: DataFrame) -> DataFrame:
    """Vehicles with 3+ listings and how often their price turns between up and down.

    Successive differences come from one ordered scan; zero moves are dropped
    and a second ordered scan over the remaining moves compares each with the
    previous one.
    """
    rows = fact.select("vin", "listing_id", "posting_date", "listing_price")
    paired = with_previous(rows, "vin", _chronological_order(), ["listing_price"])
    moves = paired.select(
        "vin", F.col(SEQ).alias("position"),
        F.signum(F.col("listing_price") - F.col("prev_listing_price")).cast("int").alias("direction"),
    ).where(F.col("direction").isNotNull() & (F.col("direction") != 0))
    turns = (
        with_previous(moves, "vin", [F.asc("position")], ["direction"])
        .groupBy("vin")
        .agg(F.count(F.when(F.col("direction") != F.col("prev_direction"), F.lit(1))).cast("int").alias("direction_changes"))
    )
    sizes = fact.groupBy("vin").agg(
        F.count(F.lit(1)).alias("listings"), F.count_distinct("listing_price").alias("distinct_prices")
    ).where(F.col("listings") >= 3)
    return sizes.join(turns, "vin", "left").select(
        "vin", "listings", "distinct_prices",
        F.coalesce("direction_changes", F.lit(0)).cast("int").alias("direction_changes"),
    )


def listing_rank_by_vin(fact: DataFrame, null_dates_first: bool = True) -> DataFrame:
    """Each fact row's position within its vin, newest first (rank 1 = inventory row)."""
    date = F.desc_nulls_first("posting_date") if null_dates_first else F.desc_nulls_last("posting_date")
    rows = fact.select("listing_id", "vin", "posting_date")
    ranked = with_previous(rows, "vin", [date, F.desc("listing_id")], [])
    return ranked.select("listing_id", "vin", "posting_date", F.col(SEQ).cast("int").alias("listing_rank"))


def repost_activity(fact: DataFrame) -> DataFrame:
    """How often and across how many regions and states each vehicle is reposted."""
    return (
        fact.groupBy("vin")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct("region").alias("regions"),
            F.count_distinct("state").alias("states"),
            F.min("posting_date").alias("first_posted"),
            F.max("posting_date").alias("last_posted"),
        )
        .where(F.col("listings") >= 2)
        .withColumn("span_days", _days_between(F.col("first_posted"), F.col("last_posted")))
    )


# ---------------------------------------------------------------- inventory


def regional_inventory_summary(inventory: DataFrame) -> DataFrame:
    return inventory.groupBy("state", "region").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.avg("listing_price").alias("avg_price"),
        F.min("listing_price").alias("min_price"),
        F.max("listing_price").alias("max_price"),
        F.avg("mileage").alias("avg_mileage"),
    )


def make_model_catalog(inventory: DataFrame) -> DataFrame:
    return inventory.groupBy("make", "model").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.min("listing_price").alias("min_price"),
        F.max("listing_price").alias("max_price"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
    )


def price_band_histogram(inventory: DataFrame, band: int = 5000) -> DataFrame:
    start = (F.floor(F.col("listing_price") / F.lit(float(band))) * F.lit(band)).cast("bigint")
    return inventory.groupBy("make", start.alias("band_start")).agg(F.count(F.lit(1)).alias("vehicles"))


def market_price_by_model_year(inventory: DataFrame) -> DataFrame:
    """Exact median price per (make, model, year)."""
    return inventory.groupBy("make", "model", "year").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.median("listing_price").cast("double").alias("median_price"),
    )


def make_share_by_state(inventory: DataFrame) -> DataFrame:
    """Each make's share of a state's inventory and its rank there.

    The window runs over the (state, make) counts, not over vehicles.
    """
    counts = inventory.groupBy("state", "make").agg(F.count(F.lit(1)).alias("vehicles"))
    in_state = Window.partitionBy("state")
    ranked = Window.partitionBy("state").orderBy(F.desc("vehicles"), F.asc_nulls_last("make"))
    return counts.select(
        "state",
        "make",
        "vehicles",
        (F.col("vehicles") / F.sum("vehicles").over(in_state)).alias("share"),
        F.row_number().over(ranked).alias("rank"),
    )


def inventory_freshness(inventory: DataFrame, fact: DataFrame) -> DataFrame:
    """Age in whole days of each inventory listing relative to the newest fact posting."""
    as_of = fact.select(F.max("posting_date")).scalar()
    return inventory.select(
        "vin", "listing_id", "posting_date", _days_between(F.col("posting_date"), as_of).alias("age_days")
    )


def inventory_geo_grid(inventory: DataFrame) -> DataFrame:
    """Vehicles and average price per one-degree cell, valid coordinates only."""
    lat, lon = F.col("latitude"), F.col("longitude")
    valid = (
        lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
        & lat.between(-90, 90) & lon.between(-180, 180)
    )
    return (
        inventory.where(valid)
        .groupBy(F.floor(lat).cast("int").alias("lat_cell"), F.floor(lon).cast("int").alias("lon_cell"))
        .agg(F.count(F.lit(1)).alias("vehicles"), F.avg("listing_price").alias("avg_price"))
    )


def inventory_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Vehicles added, removed or replaced between two inventory builds."""
    b = before.select(*[F.col(c).alias(f"b_{c}") for c in FACT_COLUMNS])
    a = after.select(*[F.col(c).alias(f"a_{c}") for c in FACT_COLUMNS])
    joined = b.join(a, F.col("b_vin") == F.col("a_vin"), "full_outer")
    same = None
    for c in FACT_COLUMNS:
        term = F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
        same = term if same is None else same & term
    change = (
        F.when(F.col("b_vin").isNull(), F.lit("added"))
        .when(F.col("a_vin").isNull(), F.lit("removed"))
        .when(~same, F.lit("replaced"))
    )
    return joined.select(
        F.coalesce("a_vin", "b_vin").alias("vin"),
        change.alias("change"),
        F.col("b_listing_id").alias("before_listing_id"),
        F.col("a_listing_id").alias("after_listing_id"),
        F.col("a_record_resolution").alias("after_resolution"),
    ).where(F.col("change").isNotNull())


def stale_inventory_listings(inventory: DataFrame, audit: DataFrame, fact: DataFrame) -> DataFrame:
    """Inventory vehicles whose shown listing is older than one still held back.

    One row per (vin, held listing): the inventory row's listing and date, and
    a listing of the same vin that ranks before it in the inventory's own
    order (newer date, an undated listing counting as newest, ties by larger
    listing id) but sits in the audit queue unreleased: pending, rejected, or
    approved/updated yet failing the release gates. days_newer is the whole
    days between the two dates (NULL if either is undated). The inventory side
    has one row per vin, so the join never multiplies audit rows.
    """
    held = audit.join(fact.select("listing_id"), "listing_id", "left_anti").select(
        "vin",
        F.col("listing_id").alias("held_listing_id"),
        F.col("posting_date").alias("held_posting_date"),
        "approval_status",
    )
    shown = inventory.select(
        "vin", F.col("listing_id").alias("shown_listing_id"), F.col("posting_date").alias("shown_posting_date")
    )
    held_date, shown_date = F.col("held_posting_date"), F.col("shown_posting_date")
    same_date = (held_date.isNull() & shown_date.isNull()) | (held_date == shown_date)
    ranks_before = (
        (held_date.isNull() & shown_date.isNotNull())
        | (held_date > shown_date)
        | (same_date & (F.col("held_listing_id") > F.col("shown_listing_id")))
    )
    return held.join(shown, "vin").where(ranks_before).select(
        "vin", "shown_listing_id", "shown_posting_date", "held_listing_id", "held_posting_date", "approval_status",
        F.timestamp_diff("DAY", shown_date, held_date).cast("int").alias("days_newer"),
    )


def reviewer_scorecard(votes: DataFrame) -> DataFrame:
    """Each reviewer's median turnaround and agreement with colleagues on the same listings.

    Only the final vote of a reviewer on a listing counts: the latest
    submitted, ties to the larger vote id. Votes are alike when equal but for
    case and outer spaces. Colleagues' votes are counted per listing and never
    paired; the median comes from positions in each reviewer's ordered gaps,
    so a busy reviewer's votes needn't fit in one task.
    """
    final = (
        votes.dropna(subset=["reviewer_id", "listing_id", "vote", "submitted_at"])
        .groupBy("listing_id", "reviewer_id")
        .agg(F.max(F.struct("submitted_at", "vote_id", "opened_at", "vote")).alias("f"))
        .select(
            "listing_id", "reviewer_id", F.lower(trim_spaces("f.vote")).alias("vote"),
            F.timestamp_diff("MICROSECOND", F.col("f.opened_at"), F.col("f.submitted_at")).alias("gap"),
        )
    )
    alike = final.groupBy("listing_id", "vote").agg(F.count(F.lit(1)).alias("alike"))
    everyone = alike.groupBy("listing_id").agg(F.sum("alike").alias("everyone"))
    compared = final.join(alike, ["listing_id", "vote"]).join(everyone, "listing_id")
    ordered = with_previous(compared, "reviewer_id", [F.col("gap"), F.col("listing_id")], [])
    totals = ordered.groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum(F.col("everyone") - 1).alias("comparisons"),
        F.sum(F.col("alike") - 1).alias("agreements"),
    )
    middle = F.col(SEQ).isin(F.expr("(listings + 1) div 2"), F.expr("listings div 2 + 1"))
    medians = ordered.join(totals, "reviewer_id").where(middle).groupBy("reviewer_id").agg((F.avg("gap") / 60_000_000).alias("median_minutes"))
    rate = F.when(F.col("comparisons") > 0, F.col("agreements") / F.col("comparisons"))
    return totals.join(medians, "reviewer_id").select(
        "reviewer_id", "listings", "median_minutes", "comparisons", "agreements", rate.alias("agreement_rate")
    )
