"""Edge cases of staging, repair, classification, review and inventory,
each changing one field of an otherwise clean listing."""

from __future__ import annotations

import datetime as dt

import pytest

from lotline.functions import title_case
from lotline.plans import flow
from lotline.plans.policy import DEFAULT, LITERAL
from tests.listings import frames, raw_row, review_row


def _listings():
    return [
        raw_row(1),
        raw_row(2, title_status="SALVAGE"),
        raw_row(3, title_status="parts only"),
        raw_row(4, title_status="missing"),
        raw_row(5, title_status=None),
        raw_row(6, title_status="rebuilt"),
        raw_row(7, manufacturer=None, model="genesis g70 3.3t sedan"),
        raw_row(8, manufacturer=None, model="land rover lr4"),
        raw_row(9, manufacturer=None, model="bmw x5"),
        raw_row(10, manufacturer="bmw", model="bmw x5"),
        raw_row(11, manufacturer=None, model="mazda cx-5"),
        raw_row(12, manufacturer=None, model="freightliner cascadia"),
        raw_row(13, manufacturer=None, model="chevorlet impala"),
        raw_row(14, manufacturer=None, model="ford"),
        raw_row(15, manufacturer=None, model="ford "),
        raw_row(16, manufacturer=" "),
        raw_row(17, model="n/a"),
        raw_row(18, model="*coming soon*"),
        raw_row(19, model=None),
        raw_row(20, price=None),
        raw_row(21, price=0),
        raw_row(22, price=499),
        raw_row(23, price=500),
        raw_row(24, price=1000000),
        raw_row(25, price=1000001),
        raw_row(26, odometer=None),
        raw_row(27, odometer=-1),
        raw_row(28, odometer=999999),
        raw_row(29, odometer=0),
        raw_row(30, odometer=999998),
        raw_row(31, VIN=None),
        raw_row(32, VIN=" "),
        raw_row(33, manufacturer=None, price=0),
        raw_row(40, price=1500000),
        raw_row(41, price=0),
        raw_row(42, price=0),
        raw_row(43, price=0),
        raw_row(44, odometer=999999),
        raw_row(45, odometer=None),
        raw_row(46, model="n/a"),
        raw_row(47, VIN=None),
        raw_row(48, price=0),
        raw_row(49),
        raw_row(50, price=0),
        raw_row(51, price=499),
        raw_row(52, price=499),
        raw_row(60, VIN="same1", price=25000, posting_date=dt.datetime(2021, 9, 1)),
        raw_row(61, VIN="same1", price=24000, posting_date=dt.datetime(2021, 10, 1)),
        raw_row(62, VIN="same1", price=0, posting_date=dt.datetime(2021, 11, 1)),
        raw_row(63, VIN="same2", posting_date=dt.datetime(2021, 10, 1)),
        raw_row(64, VIN="same2", posting_date=dt.datetime(2021, 10, 1)),
        raw_row(65, VIN="same3", posting_date=None),
        raw_row(66, VIN="same3"),
        raw_row(67, lat=91.0),
        raw_row(68, long=-181.0),
        raw_row(69, lat=90.0, long=-180.0),
        raw_row(70, lat=None, long=None),
        raw_row(1),  # a re-delivered copy
    ]


def _reviews():
    return [
        review_row(40, "approved"),
        review_row(41, "approved", corrected_listing_price=22000),
        review_row(42, "updated", corrected_listing_price=22000),
        review_row(43, "updated", corrected_listing_price=100),
        review_row(44, "updated"),
        review_row(45, "approved"),
        review_row(46, "approved"),
        review_row(47, "updated", corrected_vin="abc"),
        review_row(48, "rejected"),
        review_row(49, "rejected"),
        review_row(50, "updated", corrected_listing_price=22000, corrected_title_status="Salvage"),
        review_row(51, "Approved"),
        review_row(52, "approved", reviewed_at=dt.datetime(2021, 5, 1)),
        review_row(52, "rejected", reviewed_at=dt.datetime(2021, 5, 2)),
        review_row(999, "approved"),
        review_row(None, "rejected"),
    ]


def _build(spark, policy=DEFAULT):
    inputs = frames(spark, _listings(), _reviews())
    out = flow.evaluate(inputs, policy)
    return {
        "staged": {r.listing_id: r for r in flow.staged(inputs).collect()},
        "classified": {r.listing_id: r for r in out.classified.collect()},
        "audit": {r.listing_id: r for r in out.audit.collect()},
        "quarantine": {r.listing_id: r for r in out.quarantine.collect()},
        "resolved": {r.listing_id: r for r in out.resolved.collect()},
        "fact": [r for r in out.fact.collect()],
        "inventory": {r.vin: r for r in out.inventory.collect()},
        "audit_rows": [r for r in out.audit.collect()],
    }


@pytest.fixture(scope="module")
def built(spark):
    return _build(spark)


@pytest.fixture(scope="module")
def literal(spark):
    return _build(spark, LITERAL)


def fact_row(built, listing_id):
    rows = [r for r in built["fact"] if r.listing_id == listing_id]
    assert len(rows) <= 1
    return rows[0] if rows else None


@pytest.mark.parametrize("text,expected", [
    ("vost-kerran", "Vost-Kerran"), ("2.0t", "2.0t"), ("o'clock", "O'clock"), ("FORD  f-150", "Ford  F-150"),
    ("", ""), (None, None), ("élan verde", "Élan Verde"), ("a=b c_d", "A=b C_D"), ("x\ty", "X\tY"),
])
def test_title_case(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(title_case("t").alias("t")).first()["t"]
    assert got == expected


def test_clean_listing_is_automated(built):
    r = fact_row(built, 1)
    assert (r.record_resolution, r.make, r.model, r.vin) == ("automated", "Ford", "Focus", "V1")


@pytest.mark.parametrize("listing_id", [2, 3, 4, 5])
def test_excluded_and_null_titles_are_dropped(built, listing_id):
    assert listing_id not in built["staged"]
    assert listing_id not in built["audit"]


def test_rebuilt_title_is_kept(built):
    assert fact_row(built, 6).title_status == "Rebuilt"


@pytest.mark.parametrize("listing_id,make,model", [
    (7, "Genesis", "G70 3.3t Sedan"), (8, "Land Rover", "Lr4"), (9, "BMW", "X5"), (10, "Bmw", "Bmw X5"),
    (11, "Mazda", "Cx-5"), (12, "Freightliner", "Cascadia"),
])
def test_make_repair(built, listing_id, make, model):
    r = fact_row(built, listing_id)
    assert (r.make, r.model) == (make, model)


@pytest.mark.parametrize("listing_id", [13, 14, 16])
def test_unrepaired_make_is_audited(built, listing_id):
    assert built["audit"][listing_id].has_make_issue == 1
    assert fact_row(built, listing_id) is None


def test_name_with_trailing_space_leaves_empty_model(built):
    a = built["audit"][15]
    assert (a.make, a.model, a.model_quality_status) == ("Ford", "", "missing")


@pytest.mark.parametrize("listing_id,column,status", [
    (17, "model_quality_status", "invalid"), (18, "model_quality_status", "invalid"),
    (19, "model_quality_status", "missing"), (20, "price_quality_status", "missing"),
    (21, "price_quality_status", "invalid_nonpositive"), (22, "price_quality_status", "suspiciously_low"),
    (25, "price_quality_status", "suspiciously_high"), (26, "mileage_quality_status", "missing"),
    (27, "mileage_quality_status", "invalid"), (28, "mileage_quality_status", "suspicious"),
])
def test_classification_routes_to_audit(built, listing_id, column, status):
    assert built["audit"][listing_id][column] == status
    assert built["audit"][listing_id].approval_status == "pending"


@pytest.mark.parametrize("listing_id", [23, 24, 29, 30])
def test_bounds_are_accepted(built, listing_id):
    r = fact_row(built, listing_id)
    assert r is not None and r.record_resolution == "automated"
    assert built["classified"][listing_id].price_quality_reason is None


@pytest.mark.parametrize("listing_id", [31, 32])
def test_blank_vin_is_an_issue(built, listing_id):
    assert built["audit"][listing_id].has_vin_issue == 1


def test_several_issues_make_one_audit_row(built):
    a = built["audit"][33]
    assert (a.has_make_issue, a.has_price_issue, a.approval_status) == (1, 1, "pending")


@pytest.mark.parametrize("listing_id,resolution,price", [
    (40, "approved", 1500000), (42, "updated", 22000), (44, "updated", 10000), (46, "approved", 10000),
    (47, "updated", 10000), (50, "updated", 22000),
])
def test_reviewed_listings_released(built, listing_id, resolution, price):
    r = fact_row(built, listing_id)
    assert (r.record_resolution, r.listing_price) == (resolution, price)


@pytest.mark.parametrize("listing_id", [41, 43, 45, 51])
def test_reviewed_listings_held(built, listing_id):
    assert fact_row(built, listing_id) is None


def test_corrections_are_applied_as_given(built):
    assert fact_row(built, 47).vin == "abc"
    assert fact_row(built, 46).model == "N/A"
    assert fact_row(built, 50).title_status == "Clean"
    assert built["resolved"][43].resolved_price_quality_status == "suspiciously_low"


def test_rejections(built):
    assert 48 in built["quarantine"] and fact_row(built, 48) is None
    assert 49 not in built["quarantine"] and fact_row(built, 49).record_resolution == "automated"
    assert 51 not in built["quarantine"] and 51 not in built["resolved"]
    assert 52 in built["quarantine"] and fact_row(built, 52) is None


def test_copies_collapse(built):
    assert sum(1 for r in built["fact"] if r.listing_id == 1) == 1


@pytest.mark.parametrize("vin,listing_id", [("SAME1", 61), ("SAME2", 64), ("SAME3", 65)])
def test_inventory_keeps_latest_valid_listing(built, vin, listing_id):
    assert built["inventory"][vin].listing_id == listing_id


def test_inventory_has_out_of_range_coordinates(built):
    ids = {r.listing_id for r in built["inventory"].values()}
    assert {67, 68, 69, 70} <= ids


def test_literal_duplicate_dictionary_entry_doubles_the_listing(literal):
    rows = [r for r in literal["fact"] if r.listing_id == 11]
    assert len(rows) == 2 and {(r.make, r.model) for r in rows} == {("Mazda", "Cx-5")}


def test_literal_trailing_space_entry_does_not_repair(literal):
    assert literal["audit"][12].has_make_issue == 1
    assert not [r for r in literal["fact"] if r.listing_id == 12]


def test_literal_blank_make_is_also_admitted(literal):
    assert literal["audit"][16].has_make_issue == 1
    assert [r.record_resolution for r in literal["fact"] if r.listing_id == 16] == ["automated"]


def test_literal_every_decision_joins_the_audit(literal):
    assert sorted(r.approval_status for r in literal["audit_rows"] if r.listing_id == 52) == ["approved", "rejected"]
    assert 52 in literal["quarantine"]
    assert [r.record_resolution for r in literal["fact"] if r.listing_id == 52] == ["approved"]


def test_literal_matches_default_elsewhere(built, literal):
    differing = {11, 12, 16, 52}
    default_ids = sorted(r.listing_id for r in built["fact"] if r.listing_id not in differing)
    literal_ids = sorted(r.listing_id for r in literal["fact"] if r.listing_id not in differing)
    assert default_ids == literal_ids
