"""Declared schemas of the inputs and the published datasets.

Inputs are never type-inferred: every reader conforms what it finds to one of
these StructTypes (see ``lotline.sources.tables.conform``).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw listings as delivered by the marketplace scraper, in delivery order.
RAW_LISTINGS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("price", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("manufacturer", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("condition", T.StringType()),
        T.StructField("cylinders", T.StringType()),
        T.StructField("fuel", T.StringType()),
        T.StructField("odometer", T.LongType()),
        T.StructField("title_status", T.StringType()),
        T.StructField("transmission", T.StringType()),
        T.StructField("VIN", T.StringType()),
        T.StructField("drive", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("paint_color", T.StringType()),
        T.StructField("image_url", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("long", T.DoubleType()),
        T.StructField("posting_date", T.TimestampNTZType()),
        T.StructField("scraped_at", T.TimestampNTZType()),
    ]
)

# Review decisions appended by the operations team; no key, all nullable.
REVIEWS = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("approval_status", T.StringType()),
        T.StructField("corrected_vin", T.StringType()),
        T.StructField("corrected_make", T.StringType()),
        T.StructField("corrected_model", T.StringType()),
        T.StructField("corrected_listing_price", T.LongType()),
        T.StructField("corrected_mileage", T.LongType()),
        T.StructField("corrected_title_status", T.StringType()),
        T.StructField("review_notes", T.StringType()),
        T.StructField("reviewed_at", T.TimestampNTZType()),
    ]
)

# Hand-kept list of preferred manufacturer spellings.
DICTIONARY = T.StructType([T.StructField("manufacturer", T.StringType())])

# One row per time a reviewer opened a listing for review.
REVIEW_VOTES = T.StructType(
    [
        T.StructField("vote_id", T.LongType()),
        T.StructField("listing_id", T.LongType()),
        T.StructField("reviewer_id", T.LongType()),
        T.StructField("vote", T.StringType()),
        T.StructField("opened_at", T.TimestampNTZType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
    ]
)

# Saved shopper searches with financing terms.
SEARCHES = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("searched_at", T.TimestampNTZType()),
        T.StructField("make", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("min_price", T.LongType()),
        T.StructField("max_price", T.LongType()),
        T.StructField("max_mileage", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("monthly_budget", T.DoubleType()),
        T.StructField("down_payment", T.DoubleType()),
        T.StructField("apr", T.DoubleType()),
        T.StructField("term_months", T.IntegerType()),
    ]
)

# Staged name <- raw name, in published column order.
STAGED_FROM_RAW = [
    ("listing_id", "id"),
    ("listing_price", "price"),
    ("vin", "VIN"),
    ("make", "manufacturer"),
    ("model", "model"),
    ("year", "year"),
    ("mileage", "odometer"),
    ("fuel_type", "fuel"),
    ("transmission", "transmission"),
    ("drivetrain", "drive"),
    ("exterior_color", "paint_color"),
    ("vehicle_condition", "condition"),
    ("title_status", "title_status"),
    ("posting_date", "posting_date"),
    ("region", "region"),
    ("state", "state"),
    ("latitude", "lat"),
    ("longitude", "long"),
]

# The 18 listing columns every downstream dataset starts with.
LISTING_COLUMNS = [staged for staged, _ in STAGED_FROM_RAW]

QUALITY_COLUMNS = [
    "model_quality_status",
    "price_quality_status",
    "price_quality_reason",
    "mileage_quality_status",
]

FLAG_COLUMNS = [
    "has_vin_issue",
    "has_make_issue",
    "has_model_issue",
    "has_price_issue",
    "has_mileage_issue",
]

REVIEW_COLUMNS = [f.name for f in REVIEWS.fields if f.name != "listing_id"]

CLASSIFIED_COLUMNS = LISTING_COLUMNS + QUALITY_COLUMNS
AUDIT_COLUMNS = CLASSIFIED_COLUMNS + FLAG_COLUMNS + REVIEW_COLUMNS
RESOLVED_COLUMNS = LISTING_COLUMNS + [
    "approval_status",
    "review_notes",
    "reviewed_at",
    "resolved_model_quality_status",
    "resolved_price_quality_status",
    "resolved_mileage_quality_status",
]
FACT_COLUMNS = LISTING_COLUMNS + ["record_resolution"]
