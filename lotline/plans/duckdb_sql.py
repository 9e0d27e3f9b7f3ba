"""DuckDB SQL stating what the flow's datasets contain.

These statements run over the input tables registered as views under their
own names (car_listings, listing_reviews, make_dictionary, shopper_searches)
and are used by the tests to check the Spark jobs on small inputs. They are
written for clarity, not speed, and share nothing with the Spark code but the
rule constants.
"""

from __future__ import annotations

from lotline.functions.text import WORD_PIECE


def _title(expr: str) -> str:
    pattern = WORD_PIECE.replace("'", "''")
    return (
        f"(CASE WHEN {expr} IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"regexp_extract_all(lower({expr}), '{pattern}'), "
        f"lambda p: upper(substring(p, 1, 1)) || substring(p, 2)), '') END)"
    )


def _blank(expr: str) -> str:
    return f"({expr} IS NULL OR trim({expr}, ' ') = '')"


def _model_status(expr: str) -> str:
    return (
        f"CASE WHEN {_blank(expr)} THEN 'missing' "
        f"WHEN upper(trim({expr}, ' ')) IN ('-', '--', '/', 'N/A', 'NA', 'NONE', 'UNKNOWN') THEN 'invalid' "
        f"WHEN left(trim({expr}, ' '), 1) IN ('$', '*', '/', '(') THEN 'invalid' "
        f"ELSE 'accepted' END"
    )


def _price_status(expr: str) -> str:
    return (
        f"CASE WHEN {expr} IS NULL THEN 'missing' WHEN {expr} <= 0 THEN 'invalid_nonpositive' "
        f"WHEN {expr} < 500 THEN 'suspiciously_low' WHEN {expr} > 1000000 THEN 'suspiciously_high' "
        f"ELSE 'accepted' END"
    )


def _mileage_status(expr: str, limit: int) -> str:
    return (
        f"CASE WHEN {expr} IS NULL THEN 'missing' WHEN {expr} < 0 THEN 'invalid' "
        f"WHEN {expr} >= {limit} THEN 'suspicious' ELSE 'accepted' END"
    )


LISTING = (
    "listing_id, listing_price, vin, make, model, year, mileage, fuel_type, transmission, "
    "drivetrain, exterior_color, vehicle_condition, title_status, posting_date, region, state, "
    "latitude, longitude"
)
CLASSIFIED = LISTING + ", model_quality_status, price_quality_status, price_quality_reason, mileage_quality_status"
FLAGS = "has_vin_issue, has_make_issue, has_model_issue, has_price_issue, has_mileage_issue"
REVIEW = (
    "approval_status, corrected_vin, corrected_make, corrected_model, corrected_listing_price, "
    "corrected_mileage, corrected_title_status, review_notes, reviewed_at"
)
AUDIT = f"{CLASSIFIED}, {FLAGS}, {REVIEW}"
FACT = LISTING + ", record_resolution"


def _flow_ctes(reviews: str = "listing_reviews", dictionary: str = "make_dictionary") -> str:
    return f"""
WITH raw_unique AS (
  SELECT * FROM car_listings QUALIFY row_number() OVER (PARTITION BY id) = 1
),
staged AS (
  SELECT id AS listing_id, price AS listing_price, upper("VIN") AS vin,
         {_title('manufacturer')} AS make, {_title('model')} AS model, year,
         odometer AS mileage, {_title('fuel')} AS fuel_type,
         {_title('transmission')} AS transmission, upper(drive) AS drivetrain,
         {_title('paint_color')} AS exterior_color, {_title('condition')} AS vehicle_condition,
         {_title('title_status')} AS title_status, posting_date, {_title('region')} AS region,
         upper(state) AS state, lat AS latitude, long AS longitude
  FROM raw_unique
  WHERE {_title('title_status')} IS NOT NULL
    AND {_title('title_status')} NOT IN ('Missing', 'Parts Only', 'Salvage')
),
dict AS (
  SELECT min(m) AS manufacturer, lower(m) AS match_key
  FROM (SELECT trim(manufacturer, ' ') AS m FROM {dictionary})
  WHERE m IS NOT NULL AND m <> ''
  GROUP BY lower(m)
),
prefix_match AS (
  SELECT s.listing_id, s.model, arg_max(d.manufacturer, length(d.match_key)) AS manufacturer,
         max(length(d.match_key)) AS match_length
  FROM staged s JOIN dict d
    ON s.make IS NULL AND starts_with(lower(s.model), d.match_key || ' ')
  GROUP BY s.listing_id, s.model
),
repaired_base AS (
  SELECT s.listing_id, s.listing_price, s.vin, coalesce(s.make, m.manufacturer) AS make,
         CASE WHEN m.listing_id IS NOT NULL THEN trim(substring(s.model, m.match_length + 2), ' ')
              ELSE s.model END AS model,
         s.year, s.mileage, s.fuel_type, s.transmission, s.drivetrain, s.exterior_color,
         s.vehicle_condition, s.title_status, s.posting_date, s.region, s.state, s.latitude, s.longitude
  FROM staged s LEFT JOIN prefix_match m ON s.listing_id = m.listing_id
),
repaired AS (
  SELECT *, {_model_status('model')} AS model_quality_status FROM repaired_base
),
priced AS (
  SELECT *, {_price_status('listing_price')} AS price_quality_status,
         CASE WHEN listing_price IS NULL THEN 'Listing price is missing'
              WHEN listing_price <= 0 THEN 'Price is zero or negative'
              WHEN listing_price < 500 THEN 'Price is below consumer inventory threshold'
              WHEN listing_price > 1000000 THEN 'Price exceeds plausible marketplace threshold'
         END AS price_quality_reason
  FROM repaired
),
classified AS (
  SELECT {CLASSIFIED} FROM (SELECT *, {_mileage_status('mileage', 999999)} AS mileage_quality_status FROM priced)
),
current_review AS (
  SELECT listing_id, {REVIEW} FROM {reviews}
  WHERE listing_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY listing_id
    ORDER BY reviewed_at DESC NULLS LAST, approval_status DESC NULLS LAST,
             corrected_vin DESC NULLS LAST, corrected_make DESC NULLS LAST,
             corrected_model DESC NULLS LAST, corrected_listing_price DESC NULLS LAST,
             corrected_mileage DESC NULLS LAST, corrected_title_status DESC NULLS LAST,
             review_notes DESC NULLS LAST) = 1
),
flagged AS (
  SELECT *,
    CASE WHEN {_blank('vin')} THEN 1 ELSE 0 END AS has_vin_issue,
    CASE WHEN {_blank('make')} THEN 1 ELSE 0 END AS has_make_issue,
    CASE WHEN model_quality_status <> 'accepted' THEN 1 ELSE 0 END AS has_model_issue,
    CASE WHEN price_quality_status <> 'accepted' THEN 1 ELSE 0 END AS has_price_issue,
    CASE WHEN mileage_quality_status <> 'accepted' THEN 1 ELSE 0 END AS has_mileage_issue
  FROM classified
),
audit AS (
  SELECT f.listing_id, f.listing_price, f.vin, f.make, f.model, f.year, f.mileage, f.fuel_type,
         f.transmission, f.drivetrain, f.exterior_color, f.vehicle_condition, f.title_status,
         f.posting_date, f.region, f.state, f.latitude, f.longitude, f.model_quality_status,
         f.price_quality_status, f.price_quality_reason, f.mileage_quality_status,
         f.has_vin_issue, f.has_make_issue, f.has_model_issue, f.has_price_issue, f.has_mileage_issue,
         coalesce(r.approval_status, 'pending') AS approval_status, r.corrected_vin, r.corrected_make,
         r.corrected_model, r.corrected_listing_price, r.corrected_mileage, r.corrected_title_status,
         r.review_notes, r.reviewed_at
  FROM flagged f LEFT JOIN current_review r ON f.listing_id = r.listing_id
  WHERE f.has_vin_issue + f.has_make_issue + f.has_model_issue + f.has_price_issue + f.has_mileage_issue > 0
),
quarantine AS (
  SELECT {AUDIT} FROM audit WHERE approval_status = 'rejected'
),
corrected AS (
  SELECT listing_id,
    CASE WHEN approval_status = 'updated' THEN coalesce(corrected_listing_price, listing_price) ELSE listing_price END AS listing_price,
    CASE WHEN approval_status = 'updated' THEN coalesce(corrected_vin, vin) ELSE vin END AS vin,
    CASE WHEN approval_status = 'updated' THEN coalesce(corrected_make, make) ELSE make END AS make,
    CASE WHEN approval_status = 'updated' THEN coalesce(corrected_model, model) ELSE model END AS model,
    year,
    CASE WHEN approval_status = 'updated' THEN coalesce(corrected_mileage, mileage) ELSE mileage END AS mileage,
    fuel_type, transmission, drivetrain, exterior_color, vehicle_condition, title_status,
    posting_date, region, state, latitude, longitude, approval_status, review_notes, reviewed_at
  FROM audit WHERE approval_status IN ('approved', 'updated')
),
resolved AS (
  SELECT *, {_model_status('model')} AS resolved_model_quality_status,
         {_price_status('listing_price')} AS resolved_price_quality_status,
         {_mileage_status('mileage', 1000000)} AS resolved_mileage_quality_status
  FROM corrected
),
fact AS (
  SELECT {LISTING}, 'automated' AS record_resolution FROM classified
  WHERE model_quality_status = 'accepted' AND price_quality_status = 'accepted'
    AND mileage_quality_status = 'accepted' AND NOT {_blank('vin')} AND NOT {_blank('make')}
  UNION ALL
  SELECT {LISTING}, approval_status AS record_resolution FROM resolved
  WHERE NOT {_blank('vin')} AND NOT {_blank('make')} AND (
    (approval_status = 'updated' AND resolved_model_quality_status = 'accepted'
      AND resolved_price_quality_status = 'accepted' AND resolved_mileage_quality_status = 'accepted')
    OR (approval_status = 'approved' AND listing_price > 0 AND NOT {_blank('model')}
      AND mileage IS NOT NULL AND mileage >= 0))
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vin ORDER BY posting_date DESC NULLS FIRST, listing_id DESC) AS listing_rank
  FROM fact
),
inventory AS (
  SELECT {FACT} FROM ranked WHERE listing_rank = 1
)
"""


FLOW_CTES = _flow_ctes()

STAGED_LISTINGS_SQL = FLOW_CTES + "SELECT * FROM staged"
DICTIONARY_SQL = FLOW_CTES + "SELECT manufacturer, match_key FROM dict"
PREFIX_MATCHES_SQL = FLOW_CTES + "SELECT listing_id, model, manufacturer, CAST(match_length AS INTEGER) AS match_length FROM prefix_match"
REPAIRED_LISTINGS_SQL = FLOW_CTES + "SELECT * FROM repaired"
PRICE_QUALITY_SQL = FLOW_CTES + "SELECT * FROM priced"
CLASSIFIED_LISTINGS_SQL = FLOW_CTES + "SELECT * FROM classified"
CURRENT_REVIEWS_SQL = FLOW_CTES + "SELECT listing_id, " + REVIEW + " FROM current_review"
AUDIT_QUEUE_SQL = FLOW_CTES + "SELECT * FROM audit"
QUARANTINE_SQL = FLOW_CTES + "SELECT * FROM quarantine"
RESOLVED_LISTINGS_SQL = FLOW_CTES + "SELECT * FROM resolved"
LISTING_FACT_SQL = FLOW_CTES + "SELECT * FROM fact"
CONSUMER_INVENTORY_SQL = FLOW_CTES + "SELECT * FROM inventory"
LISTING_RANK_SQL = FLOW_CTES + "SELECT listing_id, vin, posting_date, CAST(listing_rank AS INTEGER) AS listing_rank FROM ranked"


# ---------------------------------------------------------------- checks

CHECK_UNIQUE_LISTING_IDS_SQL = FLOW_CTES + """
SELECT 'staged' AS dataset, listing_id, count(*) AS occurrences FROM staged WHERE listing_id IS NOT NULL GROUP BY listing_id HAVING count(*) > 1
UNION ALL
SELECT 'fact', listing_id, count(*) FROM fact WHERE listing_id IS NOT NULL GROUP BY listing_id HAVING count(*) > 1
UNION ALL
SELECT 'inventory', listing_id, count(*) FROM inventory WHERE listing_id IS NOT NULL GROUP BY listing_id HAVING count(*) > 1
"""

CHECK_NOT_NULL_COLUMNS_SQL = FLOW_CTES + """
SELECT 'staged' AS dataset, 'listing_id' AS column_name, count(*) FILTER (WHERE listing_id IS NULL) AS null_rows FROM staged
UNION ALL SELECT 'fact', 'listing_id', count(*) FILTER (WHERE listing_id IS NULL) FROM fact
UNION ALL SELECT 'fact', 'listing_price', count(*) FILTER (WHERE listing_price IS NULL) FROM fact
UNION ALL SELECT 'fact', 'vin', count(*) FILTER (WHERE vin IS NULL) FROM fact
UNION ALL SELECT 'fact', 'make', count(*) FILTER (WHERE make IS NULL) FROM fact
UNION ALL SELECT 'fact', 'mileage', count(*) FILTER (WHERE mileage IS NULL) FROM fact
UNION ALL SELECT 'fact', 'record_resolution', count(*) FILTER (WHERE record_resolution IS NULL) FROM fact
UNION ALL SELECT 'inventory', 'listing_id', count(*) FILTER (WHERE listing_id IS NULL) FROM inventory
UNION ALL SELECT 'inventory', 'listing_price', count(*) FILTER (WHERE listing_price IS NULL) FROM inventory
"""

CHECK_RESOLUTION_VALUES_SQL = FLOW_CTES + """
SELECT record_resolution, count(*) AS "rows" FROM fact
WHERE record_resolution IS NOT NULL AND record_resolution NOT IN ('automated', 'approved', 'updated')
GROUP BY record_resolution
"""

CHECK_INVENTORY_POSITIVE_PRICE_SQL = FLOW_CTES + "SELECT listing_id, vin, listing_price FROM inventory WHERE listing_price <= 0"

CHECK_INVENTORY_COORDINATES_SQL = FLOW_CTES + """
SELECT listing_id, vin, latitude, longitude FROM inventory
WHERE NOT (latitude BETWEEN -90 AND 90) OR NOT (longitude BETWEEN -180 AND 180)
"""

CHECK_STAGED_TITLES_SQL = FLOW_CTES + """
SELECT listing_id, title_status FROM staged WHERE title_status IN ('Missing', 'Parts Only', 'Salvage')
"""

CHECK_INVENTORY_VIN_UNIQUE_SQL = FLOW_CTES + """
SELECT vin, count(*) AS "rows" FROM inventory GROUP BY vin HAVING count(*) > 1
"""

CHECK_REVIEW_STATUS_VALUES_SQL = """
SELECT approval_status, count(*) AS decisions, count(DISTINCT listing_id) AS listings
FROM listing_reviews
WHERE approval_status IS NOT NULL AND approval_status NOT IN ('pending', 'approved', 'updated', 'rejected')
GROUP BY approval_status
"""

RUN_LISTING_CHECKS_SQL = FLOW_CTES + """
, results AS (
  SELECT 'staged' AS dataset, 'unique' AS "check", 'listing_id' AS column_name,
         (SELECT count(*) FROM (SELECT listing_id FROM staged WHERE listing_id IS NOT NULL GROUP BY listing_id HAVING count(*) > 1)) AS failing
  UNION ALL SELECT 'staged', 'not_null', 'listing_id', (SELECT count(*) FROM staged WHERE listing_id IS NULL)
  UNION ALL SELECT 'staged', 'excluded_title', 'title_status', (SELECT count(*) FROM staged WHERE title_status IN ('Missing', 'Parts Only', 'Salvage'))
  UNION ALL SELECT 'fact', 'unique', 'listing_id', (SELECT count(*) FROM (SELECT listing_id FROM fact WHERE listing_id IS NOT NULL GROUP BY listing_id HAVING count(*) > 1))
  UNION ALL SELECT 'fact', 'not_null', 'listing_id', (SELECT count(*) FROM fact WHERE listing_id IS NULL)
  UNION ALL SELECT 'fact', 'not_null', 'listing_price', (SELECT count(*) FROM fact WHERE listing_price IS NULL)
  UNION ALL SELECT 'fact', 'not_null', 'vin', (SELECT count(*) FROM fact WHERE vin IS NULL)
  UNION ALL SELECT 'fact', 'not_null', 'make', (SELECT count(*) FROM fact WHERE make IS NULL)
  UNION ALL SELECT 'fact', 'not_null', 'mileage', (SELECT count(*) FROM fact WHERE mileage IS NULL)
  UNION ALL SELECT 'fact', 'not_null', 'record_resolution', (SELECT count(*) FROM fact WHERE record_resolution IS NULL)
  UNION ALL SELECT 'fact', 'accepted_values', 'record_resolution', (SELECT count(DISTINCT record_resolution) FROM fact WHERE record_resolution NOT IN ('automated', 'approved', 'updated'))
  UNION ALL SELECT 'inventory', 'unique', 'listing_id', (SELECT count(*) FROM (SELECT listing_id FROM inventory WHERE listing_id IS NOT NULL GROUP BY listing_id HAVING count(*) > 1))
  UNION ALL SELECT 'inventory', 'not_null', 'listing_id', (SELECT count(*) FROM inventory WHERE listing_id IS NULL)
  UNION ALL SELECT 'inventory', 'not_null', 'listing_price', (SELECT count(*) FROM inventory WHERE listing_price IS NULL)
  UNION ALL SELECT 'inventory', 'positive', 'listing_price', (SELECT count(*) FROM inventory WHERE listing_price <= 0)
  UNION ALL SELECT 'inventory', 'coordinates', 'latitude,longitude', (SELECT count(*) FROM inventory WHERE NOT (latitude BETWEEN -90 AND 90) OR NOT (longitude BETWEEN -180 AND 180))
)
SELECT dataset, "check", column_name, CAST(failing AS BIGINT) AS failing, failing = 0 AS passed FROM results
"""

# ---------------------------------------------------------------- raw and staging reports


def _profile_sql() -> str:
    from lotline.schemas import RAW_LISTINGS
    from pyspark.sql import types as T

    parts = []
    for f in RAW_LISTINGS.fields:
        q = f'"{f.name}"'
        text = isinstance(f.dataType, T.StringType)
        blank = f"count(*) FILTER (WHERE {q} IS NOT NULL AND trim({q}, ' ') = '')" if text else "NULL"
        parts.append(
            f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE {q} IS NULL) AS null_rows, "
            f"CAST({blank} AS BIGINT) AS blank_rows, count(DISTINCT {q}) AS distinct_values FROM car_listings"
        )
    return "\nUNION ALL\n".join(parts)


RAW_COLUMN_PROFILE_SQL = _profile_sql()

TITLE_FILTER_REPORT_SQL = f"""
WITH per_id AS (SELECT DISTINCT id, title_status FROM car_listings)
SELECT title_status, {_title('title_status')} AS staged_title, count(*) AS listings,
       ({_title('title_status')} IS NULL OR {_title('title_status')} IN ('Missing', 'Parts Only', 'Salvage')) AS dropped
FROM per_id GROUP BY title_status
"""

RAW_DUPLICATE_RECORDS_SQL = """
SELECT id, count(*) AS copies, min(scraped_at) AS first_scraped_at FROM car_listings GROUP BY id HAVING count(*) > 1
"""

VIN_VARIANT_GROUPS_SQL = FLOW_CTES + """
SELECT vin_key, list_sort(list(DISTINCT vin)) AS variants, count(*) AS listings
FROM (SELECT upper(trim(vin, ' ')) AS vin_key, vin FROM staged WHERE vin IS NOT NULL)
WHERE vin_key <> ''
GROUP BY vin_key HAVING count(DISTINCT vin) >= 2
"""

MAKE_REPAIR_COVERAGE_SQL = FLOW_CTES + """
SELECT d.manufacturer, count(m.listing_id) AS repaired_listings
FROM dict d LEFT JOIN prefix_match m ON d.manufacturer = m.manufacturer GROUP BY d.manufacturer
UNION ALL
SELECT NULL, count(*) FROM staged s WHERE s.make IS NULL AND s.listing_id NOT IN (SELECT listing_id FROM prefix_match)
"""

UNKNOWN_MAKE_REPORT_SQL = FLOW_CTES + """
SELECT make, count(*) AS listings FROM staged
WHERE make IS NOT NULL AND trim(make, ' ') <> '' AND lower(trim(make, ' ')) NOT IN (SELECT match_key FROM dict)
GROUP BY make
"""

# ---------------------------------------------------------------- review reports

AUDIT_ISSUE_SUMMARY_SQL = FLOW_CTES + """
SELECT approval_status, issue, count(*) AS listings FROM (
  SELECT approval_status, 'vin' AS issue FROM audit WHERE has_vin_issue = 1
  UNION ALL SELECT approval_status, 'make' FROM audit WHERE has_make_issue = 1
  UNION ALL SELECT approval_status, 'model' FROM audit WHERE has_model_issue = 1
  UNION ALL SELECT approval_status, 'price' FROM audit WHERE has_price_issue = 1
  UNION ALL SELECT approval_status, 'mileage' FROM audit WHERE has_mileage_issue = 1
) GROUP BY approval_status, issue
"""

REVIEW_BACKLOG_SQL = FLOW_CTES + """
SELECT state, count(*) AS pending_listings,
       count(*) FILTER (WHERE has_vin_issue + has_make_issue + has_model_issue + has_price_issue + has_mileage_issue >= 2) AS multi_issue_listings,
       min(posting_date) AS oldest_posting_date
FROM audit WHERE approval_status = 'pending' GROUP BY state
"""

HELD_AFTER_REVIEW_SQL = FLOW_CTES + f"""
SELECT listing_id, approval_status,
  CASE WHEN {_blank('vin')} THEN 'vin'
       WHEN {_blank('make')} THEN 'make'
       WHEN (approval_status = 'updated' AND resolved_model_quality_status <> 'accepted')
         OR (approval_status = 'approved' AND {_blank('model')}) THEN 'model'
       WHEN (approval_status = 'updated' AND resolved_price_quality_status <> 'accepted')
         OR (approval_status = 'approved' AND (listing_price IS NULL OR listing_price <= 0)) THEN 'price'
       WHEN (approval_status = 'updated' AND resolved_mileage_quality_status <> 'accepted')
         OR (approval_status = 'approved' AND (mileage IS NULL OR mileage < 0)) THEN 'mileage'
  END AS held_reason
FROM resolved WHERE listing_id NOT IN (SELECT listing_id FROM fact)
"""

CORRECTION_CHANGES_SQL = FLOW_CTES + """
, updated AS (SELECT * FROM audit WHERE approval_status = 'updated')
SELECT listing_id, field, original_value, corrected_value, applied FROM (
  SELECT listing_id, 'listing_price' AS field, CAST(listing_price AS VARCHAR) AS original_value, CAST(corrected_listing_price AS VARCHAR) AS corrected_value, true AS applied FROM updated
  UNION ALL SELECT listing_id, 'vin', vin, corrected_vin, true FROM updated
  UNION ALL SELECT listing_id, 'make', make, corrected_make, true FROM updated
  UNION ALL SELECT listing_id, 'model', model, corrected_model, true FROM updated
  UNION ALL SELECT listing_id, 'mileage', CAST(mileage AS VARCHAR), CAST(corrected_mileage AS VARCHAR), true FROM updated
  UNION ALL SELECT listing_id, 'title_status', title_status, corrected_title_status, false FROM updated
) WHERE corrected_value IS NOT NULL AND original_value IS DISTINCT FROM corrected_value
"""

REVIEW_TURNAROUND_SQL = FLOW_CTES + """
SELECT approval_status, count(*) AS decisions,
       avg((epoch_us(reviewed_at) - epoch_us(posting_date)) / 3600000000.0) AS avg_hours,
       max((epoch_us(reviewed_at) - epoch_us(posting_date)) / 3600000000.0) AS max_hours
FROM audit WHERE reviewed_at IS NOT NULL AND posting_date IS NOT NULL GROUP BY approval_status
"""

DAILY_QUALITY_REPORT_SQL = FLOW_CTES + """
SELECT posting_day, sum(staged) AS staged, sum(automated) AS automated, sum(audited) AS audited,
       sum(released) AS released, sum(quarantined) AS quarantined, sum(pending) AS pending
FROM (
  SELECT CAST(posting_date AS DATE) AS posting_day, 1 AS staged, 0 AS automated, 0 AS audited, 0 AS released, 0 AS quarantined, 0 AS pending FROM classified
  UNION ALL SELECT CAST(posting_date AS DATE), 0, CASE WHEN record_resolution = 'automated' THEN 1 ELSE 0 END, 0,
         CASE WHEN record_resolution IN ('approved', 'updated') THEN 1 ELSE 0 END, 0, 0 FROM fact
  UNION ALL SELECT CAST(posting_date AS DATE), 0, 0, 1, 0, 0, CASE WHEN approval_status = 'pending' THEN 1 ELSE 0 END FROM audit
  UNION ALL SELECT CAST(posting_date AS DATE), 0, 0, 0, 0, 1, 0 FROM quarantine
) GROUP BY posting_day
"""

RESOLUTION_COUNTS_SQL = FLOW_CTES + """
SELECT f.record_resolution, f.n AS fact_rows, coalesce(i.n, 0) AS inventory_rows
FROM (SELECT record_resolution, count(*) AS n FROM fact GROUP BY record_resolution) f
LEFT JOIN (SELECT record_resolution, count(*) AS n FROM inventory GROUP BY record_resolution) i
  ON f.record_resolution IS NOT DISTINCT FROM i.record_resolution
"""

FLOW_RECONCILIATION_SQL = FLOW_CTES + """
, c AS (
  SELECT (SELECT count(*) FROM car_listings) AS raw_rows,
         (SELECT count(DISTINCT id) FROM car_listings) AS raw_ids,
         (SELECT count(*) FROM staged) AS staged_rows,
         (SELECT count(*) FROM fact WHERE record_resolution = 'automated') AS automated_rows,
         (SELECT count(*) FROM audit) AS audit_rows,
         (SELECT count(*) FROM quarantine) AS quarantine_rows,
         (SELECT count(*) FROM resolved) AS resolved_rows,
         (SELECT count(*) FROM fact WHERE record_resolution <> 'automated') AS released_rows,
         (SELECT count(*) FROM fact) AS fact_rows,
         (SELECT count(*) FROM inventory) AS inventory_rows,
         (SELECT count(*) FROM quarantine WHERE listing_id IN (SELECT listing_id FROM fact)) = 0 AS disjoint,
         (SELECT count(*) FROM (SELECT * FROM inventory EXCEPT ALL SELECT * FROM fact)) = 0 AS inventory_in_fact
)
SELECT raw_rows, raw_ids, staged_rows, automated_rows, audit_rows, quarantine_rows, resolved_rows,
       released_rows, fact_rows, inventory_rows, staged_rows = automated_rows + audit_rows AS staged_split,
       fact_rows = automated_rows + released_rows AS fact_split, disjoint, inventory_in_fact
FROM c
"""

# ---------------------------------------------------------------- fact and history reports

WEEKLY_LISTING_TREND_SQL = FLOW_CTES + """
SELECT state, CAST(date_trunc('week', posting_date) AS DATE) AS week_start, count(*) AS listings,
       count(DISTINCT vin) AS vehicles, avg(listing_price) AS avg_price
FROM fact GROUP BY state, CAST(date_trunc('week', posting_date) AS DATE)
"""

DEALER_PLACEHOLDER_SHARE_SQL = FLOW_CTES + """
SELECT state, CAST(date_trunc('week', posting_date) AS DATE) AS week_start, count(*) AS listings,
       count(*) FILTER (vin = repeat('0', 17)) AS placeholder_listings,
       count(*) FILTER (vin = repeat('0', 17)) / count(*) AS placeholder_share
FROM fact GROUP BY state, CAST(date_trunc('week', posting_date) AS DATE)
"""

VIN_ATTRIBUTE_CONFLICTS_SQL = FLOW_CTES + """
SELECT vin, count(*) AS listings, count(DISTINCT (make, model, year)) AS combinations, count(DISTINCT make) AS makes
FROM fact GROUP BY vin HAVING count(DISTINCT (make, model, year)) > 1
"""

VIN_PRICE_HISTORY_SQL = FLOW_CTES + """
, firsts AS (
  SELECT vin, listing_price AS first_price FROM fact
  QUALIFY row_number() OVER (PARTITION BY vin ORDER BY posting_date ASC NULLS LAST, listing_id ASC) = 1
)
SELECT f.vin, count(*) AS listings, avg(f.listing_price) AS avg_price, min(f.listing_price) AS min_price,
       max(f.listing_price) AS max_price, any_value(x.first_price) AS first_price,
       any_value(i.listing_price) AS latest_price, min(f.posting_date) AS first_posted, max(f.posting_date) AS last_posted
FROM fact f JOIN firsts x ON f.vin = x.vin JOIN inventory i ON f.vin = i.vin
GROUP BY f.vin
"""

VIN_PRICE_TIMELINE_SQL = FLOW_CTES + """
SELECT f.vin, f.listing_id, f.posting_date, f.listing_price, i.listing_id AS current_listing_id,
       f.listing_price - i.listing_price AS price_vs_current
FROM fact f JOIN inventory i ON f.vin = i.vin
"""

PRICE_CHANGE_EVENTS_SQL = FLOW_CTES + """
SELECT vin, listing_id, previous_listing_id, previous_price, listing_price, listing_price - previous_price AS price_change
FROM (
  SELECT vin, listing_id, listing_price,
         lag(listing_id) OVER w AS previous_listing_id, lag(listing_price) OVER w AS previous_price,
         row_number() OVER w AS rn
  FROM fact WINDOW w AS (PARTITION BY vin ORDER BY posting_date ASC NULLS LAST, listing_id ASC)
) WHERE rn > 1
"""

PRICE_DIRECTION_CHANGES_SQL = FLOW_CTES + """
, diffs AS (
  SELECT vin, posting_date, listing_id,
         sign(listing_price - lag(listing_price) OVER (PARTITION BY vin ORDER BY posting_date ASC NULLS LAST, listing_id ASC)) AS direction
  FROM fact
),
moves AS (
  SELECT vin, direction <> lag(direction) OVER (PARTITION BY vin ORDER BY posting_date ASC NULLS LAST, listing_id ASC) AS turn
  FROM diffs WHERE direction IS NOT NULL AND direction <> 0
),
turns AS (SELECT vin, count(*) FILTER (WHERE turn) AS direction_changes FROM moves GROUP BY vin),
sizes AS (SELECT vin, count(*) AS listings, count(DISTINCT listing_price) AS distinct_prices FROM fact GROUP BY vin HAVING count(*) >= 3)
SELECT s.vin, s.listings, s.distinct_prices, CAST(coalesce(t.direction_changes, 0) AS INTEGER) AS direction_changes
FROM sizes s LEFT JOIN turns t ON s.vin = t.vin
"""

REPOST_ACTIVITY_SQL = FLOW_CTES + """
SELECT vin, count(*) AS listings, count(DISTINCT region) AS regions, count(DISTINCT state) AS states,
       min(posting_date) AS first_posted, max(posting_date) AS last_posted,
       CAST(floor((epoch_us(max(posting_date)) - epoch_us(min(posting_date))) / 86400000000.0) AS INTEGER) AS span_days
FROM fact GROUP BY vin HAVING count(*) >= 2
"""

LISTING_RANK_BY_VIN_SQL = LISTING_RANK_SQL

# ---------------------------------------------------------------- inventory reports

REGIONAL_INVENTORY_SUMMARY_SQL = FLOW_CTES + """
SELECT state, region, count(*) AS vehicles, avg(listing_price) AS avg_price, min(listing_price) AS min_price,
       max(listing_price) AS max_price, avg(mileage) AS avg_mileage
FROM inventory GROUP BY state, region
"""

MAKE_MODEL_CATALOG_SQL = FLOW_CTES + """
SELECT make, model, count(*) AS vehicles, min(listing_price) AS min_price, max(listing_price) AS max_price,
       min(year) AS min_year, max(year) AS max_year
FROM inventory GROUP BY make, model
"""

PRICE_BAND_HISTOGRAM_SQL = FLOW_CTES + """
SELECT make, CAST(floor(listing_price / 5000.0) * 5000 AS BIGINT) AS band_start, count(*) AS vehicles
FROM inventory GROUP BY make, CAST(floor(listing_price / 5000.0) * 5000 AS BIGINT)
"""

MARKET_PRICE_BY_MODEL_YEAR_SQL = FLOW_CTES + """
SELECT make, model, year, count(*) AS vehicles, CAST(median(listing_price) AS DOUBLE) AS median_price
FROM inventory GROUP BY make, model, year
"""

MAKE_SHARE_BY_STATE_SQL = FLOW_CTES + """
SELECT state, make, vehicles, vehicles / sum(vehicles) OVER (PARTITION BY state) AS share,
       CAST(row_number() OVER (PARTITION BY state ORDER BY vehicles DESC, make ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT state, make, count(*) AS vehicles FROM inventory GROUP BY state, make)
"""

INVENTORY_FRESHNESS_SQL = FLOW_CTES + """
SELECT vin, listing_id, posting_date,
       CAST(floor((epoch_us((SELECT max(posting_date) FROM fact)) - epoch_us(posting_date)) / 86400000000.0) AS INTEGER) AS age_days
FROM inventory
"""

INVENTORY_GEO_GRID_SQL = FLOW_CTES + """
SELECT CAST(floor(latitude) AS INTEGER) AS lat_cell, CAST(floor(longitude) AS INTEGER) AS lon_cell,
       count(*) AS vehicles, avg(listing_price) AS avg_price
FROM inventory
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY 1, 2
"""

# ---------------------------------------------------------------- shopper searches

_SEARCH_CTES = FLOW_CTES + """
, matches AS (
  SELECT s.search_id, i.vin, i.listing_id, i.listing_price, i.mileage
  FROM shopper_searches s JOIN inventory i ON
    (s.make IS NULL OR lower(trim(i.make, ' ')) = lower(trim(s.make, ' ')))
    AND (s.model IS NULL OR lower(trim(i.model, ' ')) = lower(trim(s.model, ' '))
         OR starts_with(lower(trim(i.model, ' ')), lower(trim(s.model, ' ')) || ' '))
    AND (s.min_price IS NULL OR i.listing_price >= s.min_price)
    AND (s.max_price IS NULL OR i.listing_price <= s.max_price)
    AND (s.max_mileage IS NULL OR i.mileage <= s.max_mileage)
    AND (s.state IS NULL OR lower(trim(i.state, ' ')) = lower(trim(s.state, ' ')))
),
page AS (
  SELECT search_id, vin, listing_id, listing_price, mileage,
         CAST(row_number() OVER (PARTITION BY search_id ORDER BY listing_price ASC NULLS LAST, mileage ASC NULLS LAST, vin ASC) AS INTEGER) AS position
  FROM matches QUALIFY position <= 20
),
terms AS (
  SELECT search_id, monthly_budget, down_payment, apr, term_months,
         (apr IS NOT NULL AND apr >= 0 AND term_months IS NOT NULL AND term_months > 0) AS usable
  FROM shopper_searches
)
"""


def _payment(financed: str) -> str:
    return (
        f"CASE WHEN NOT t.usable THEN NULL WHEN t.apr = 0 THEN {financed} / t.term_months "
        f"ELSE {financed} * (t.apr / 12) / (1 - pow(1 + t.apr / 12, -t.term_months)) END"
    )


_FINANCED = (
    "(CASE WHEN m.listing_price IS NULL THEN NULL "
    "ELSE greatest(CAST(m.listing_price AS DOUBLE) - coalesce(t.down_payment, 0), 0) END)"
)

SEARCH_INVENTORY_SQL = _SEARCH_CTES + "SELECT * FROM page"

LOAN_PAYMENT_QUOTES_SQL = _SEARCH_CTES + f"""
SELECT m.search_id, m.vin, {_FINANCED} AS financed, {_payment(_FINANCED)} AS monthly_payment
FROM page m JOIN terms t ON m.search_id = t.search_id WHERE t.usable
"""

AFFORDABLE_INVENTORY_SQL = _SEARCH_CTES + f"""
, quoted AS (
  SELECT m.search_id, m.vin, {_payment(_FINANCED)} AS payment FROM matches m JOIN terms t ON m.search_id = t.search_id
)
SELECT t.search_id, count(q.vin) AS matches,
       CASE WHEN t.monthly_budget IS NULL OR NOT t.usable THEN NULL
            ELSE count(q.vin) FILTER (WHERE q.payment <= t.monthly_budget) END AS affordable,
       arg_min(q.vin, (q.payment, q.vin)) FILTER (WHERE q.payment <= t.monthly_budget) AS best_vin,
       min(q.payment) FILTER (WHERE q.payment <= t.monthly_budget) AS best_payment
FROM terms t LEFT JOIN quoted q ON t.search_id = q.search_id
GROUP BY t.search_id, t.monthly_budget, t.usable
"""

# ---------------------------------------------------------------- sinks

APPEND_REVIEW_DECISIONS_SQL = """
SELECT listing_id, coalesce(approval_status, 'pending') AS approval_status, corrected_vin, corrected_make,
       corrected_model, corrected_listing_price, corrected_mileage, corrected_title_status, review_notes, reviewed_at
FROM listing_reviews
"""

RAW_LISTINGS_SQL = "SELECT * FROM car_listings"

# ---------------------------------------------------------------- streams

UNIQUE_RAW_LISTINGS_SQL = "SELECT * FROM car_listings QUALIFY row_number() OVER (PARTITION BY id) = 1"

DAILY_QUALITY_COUNTS_SQL = FLOW_CTES + f"""
SELECT CAST(posting_date AS DATE) AS posting_day, count(*) AS listings,
       count(*) FILTER (WHERE price_quality_status <> 'accepted') AS price_issues,
       count(*) FILTER (WHERE mileage_quality_status <> 'accepted') AS mileage_issues,
       count(*) FILTER (WHERE model_quality_status <> 'accepted') AS model_issues,
       count(*) FILTER (WHERE {_blank('vin')}) AS vin_issues
FROM classified GROUP BY 1
"""

# ---------------------------------------------------------------- own additions

STALE_INVENTORY_LISTINGS_SQL = FLOW_CTES + """
SELECT i.vin, i.listing_id AS shown_listing_id, i.posting_date AS shown_posting_date,
       a.listing_id AS held_listing_id, a.posting_date AS held_posting_date, a.approval_status,
       CAST(floor((epoch_us(a.posting_date) - epoch_us(i.posting_date)) / 86400000000.0) AS INTEGER) AS days_newer
FROM audit a JOIN inventory i ON a.vin = i.vin
WHERE a.listing_id NOT IN (SELECT listing_id FROM fact)
  AND ((a.posting_date IS NULL AND i.posting_date IS NOT NULL)
       OR a.posting_date > i.posting_date
       OR (a.posting_date IS NOT DISTINCT FROM i.posting_date AND a.listing_id > i.listing_id))
"""

REVIEWER_SCORECARD_SQL = """
WITH final AS (
    SELECT *, lower(trim(vote, ' ')) AS said FROM review_votes
    WHERE reviewer_id IS NOT NULL AND listing_id IS NOT NULL AND vote IS NOT NULL AND submitted_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reviewer_id, listing_id ORDER BY submitted_at DESC, vote_id DESC) = 1
), pairs AS (
    SELECT a.reviewer_id, count(b.vote_id) AS comparisons, count(*) FILTER (WHERE a.said = b.said) AS agreements
    FROM final a LEFT JOIN final b ON a.listing_id = b.listing_id AND a.reviewer_id <> b.reviewer_id GROUP BY 1
), own AS (
    SELECT reviewer_id, count(*) AS listings, median((epoch_us(submitted_at) - epoch_us(opened_at)) / 60000000.0) AS median_minutes
    FROM final GROUP BY 1
)
SELECT reviewer_id, listings, median_minutes, comparisons, agreements,
       CASE WHEN comparisons > 0 THEN agreements / comparisons END AS agreement_rate
FROM own JOIN pairs USING (reviewer_id)
"""

SUGGEST_MISSING_VINS_SQL = FLOW_CTES + """
SELECT a.listing_id, min(f.vin) AS suggested_vin, count(*) AS matching_listings
FROM audit a JOIN fact f ON lower(trim(a.make, ' ')) = lower(trim(f.make, ' ')) AND lower(trim(a.model, ' ')) = lower(trim(f.model, ' '))
     AND a.year = f.year AND abs(a.mileage - f.mileage) <= 1000
WHERE a.approval_status = 'pending' AND a.has_vin_issue = 1
  AND regexp_full_match(f.vin, '[A-Za-z0-9]{17}') AND f.vin <> repeat('0', 17)
GROUP BY a.listing_id HAVING count(DISTINCT f.vin) = 1
"""

REPOST_WAITING_TIMES_SQL = FLOW_CTES + """
, waits AS (
  SELECT make, posting_date, lead(posting_date) OVER (PARTITION BY vin ORDER BY posting_date, listing_id) AS reposted,
         (SELECT max(posting_date) FROM fact) AS newest
  FROM fact WHERE posting_date IS NOT NULL AND vin <> '00000000000000000'
),
lengths AS (
  SELECT make, floor(epoch(coalesce(reposted, newest) - posting_date) / 86400)::INTEGER AS days, reposted IS NOT NULL AS ended FROM waits
),
counts AS (
  SELECT e.make, e.days, (SELECT count(*) FROM lengths l WHERE l.make = e.make AND l.days >= e.days) AS at_risk, count(*) AS reposts
  FROM lengths e WHERE ended GROUP BY e.make, e.days
)
SELECT make, days, at_risk, reposts, product(1 - reposts / at_risk) OVER (PARTITION BY make ORDER BY days) AS share_waiting FROM counts
"""

SAVED_SEARCH_ALERTS_SQL = FLOW_CTES + """
, arrived AS (
  SELECT f.*, r.scraped_at FROM fact f JOIN (SELECT DISTINCT id, scraped_at FROM car_listings) r ON f.listing_id = r.id
)
SELECT s.search_id, f.vin, f.listing_id, f.listing_price, f.scraped_at AS alerted_at
FROM shopper_searches s JOIN arrived f ON
  f.scraped_at > s.searched_at
  AND (s.make IS NULL OR lower(trim(f.make, ' ')) = lower(trim(s.make, ' ')))
  AND (s.model IS NULL OR starts_with(lower(trim(f.model, ' ')) || ' ', lower(trim(s.model, ' ')) || ' '))
  AND (s.min_price IS NULL OR f.listing_price >= s.min_price)
  AND (s.max_price IS NULL OR f.listing_price <= s.max_price)
  AND (s.max_mileage IS NULL OR f.mileage <= s.max_mileage)
  AND (s.state IS NULL OR lower(trim(f.state, ' ')) = lower(trim(s.state, ' ')))
QUALIFY row_number() OVER (PARTITION BY s.search_id, f.vin ORDER BY f.scraped_at, f.listing_id) = 1
"""

COMPARABLE_VEHICLES_SQL = FLOW_CTES + """
, placed AS (
  SELECT vin, listing_price, lower(trim(make, ' ')) AS make, lower(trim(model, ' ')) AS model, radians(latitude) AS lat, radians(longitude) AS long
  FROM inventory WHERE NOT isnan(latitude) AND NOT isnan(longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
pairs AS (
  SELECT a.vin, b.vin AS comparable_vin, b.listing_price - a.listing_price AS price_difference,
         round(2 * 6371 * asin(least(1, sqrt(sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.long - a.long) / 2) ** 2))), 3) AS distance_km
  FROM placed a JOIN placed b ON a.make = b.make AND a.model = b.model AND a.vin <> b.vin
)
SELECT vin, comparable_vin, CAST(row_number() OVER (PARTITION BY vin ORDER BY distance_km, comparable_vin) AS INTEGER) AS position, distance_km, price_difference
FROM pairs QUALIFY position <= 5
"""
