"""Small hand-made inputs for rule tests. All rows are invented for the tests."""

from __future__ import annotations

import datetime as dt

from lotline import schemas

BASE = {
    "price": 10000,
    "manufacturer": "ford",
    "model": "focus",
    "odometer": 50000,
    "title_status": "clean",
    "posting_date": dt.datetime(2021, 4, 1),
    "lat": 40.0,
    "long": -100.0,
}

# The dictionary's awkward features: capitals, two words, a hyphen, a
# duplicate and a trailing space.
DICTIONARY = ["Ford", "Genesis", "Chevrolet", "BMW", "Land Rover", "Mercedes-Benz", "Mazda", "Mazda", "Freightliner "]


def raw_row(listing_id: int, **changes) -> tuple:
    values = dict(BASE, id=listing_id, VIN=f"v{listing_id}", url=f"u{listing_id}", region="r", state="ny",
                  scraped_at=dt.datetime(2021, 4, 2))
    values.update(changes)
    return tuple(values.get(f.name) for f in schemas.RAW_LISTINGS.fields)


def review_row(listing_id: int, status: str | None, reviewed_at=dt.datetime(2021, 5, 1), **changes) -> tuple:
    values = {"listing_id": listing_id, "approval_status": status, "reviewed_at": reviewed_at}
    values.update(changes)
    return tuple(values.get(f.name) for f in schemas.REVIEWS.fields)


def frames(spark, listings, reviews=(), dictionary=DICTIONARY):
    from lotline.plans.flow import FlowInputs

    return FlowInputs(
        spark.createDataFrame(list(listings), schemas.RAW_LISTINGS),
        spark.createDataFrame(list(reviews), schemas.REVIEWS),
        spark.createDataFrame([(m,) for m in dictionary], schemas.DICTIONARY),
    )
