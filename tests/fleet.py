"""A synthetic fleet dataset, small enough to calculate the expected bills by hand."""

import json

from haulbook.sources.schemas import DISPATCH_RATES, DRIVERS, FSC_RATES, LOADS, RATES

RIDGE = "Ridge Haulers, LLC"
DEFAULT_VALIDITY = ("2025-01-01", "2099-12-31")

DRIVER_ROWS = [
    (0, "Unknown", "Unknown", None, True, "company"),
    (1, RIDGE, "Jose Munoz", "11", True, "company"),
    (2, RIDGE, "Jose Munoz Jr.", "12", True, "individual"),
    (3, "House Fleet", "Ana Pena", "13", True, "company"),
    (4, "Delta Freight", "Li Chen", "14", False, None),
    (5, "Delta Freight", "René Diaz", "15", True, "company"),
    (6, RIDGE, "A. J. Fox", "16", True, "company"),
    (7, RIDGE, "AJ Foxe", "17", True, "company"),
]
RATE_ROWS = [
    (
        1,
        "Quarry A",
        "Plant 1",
        None,
        "10.00",
        "per_ton",
        True,
        "2025-01-01",
        "2025-03-31",
    ),
    (2, "Quarry A", "Plant 1", None, "11.00", None, True, "2025-04-01", "2099-12-31"),
    (
        3,
        "Quarry A",
        "Plant 1",
        RIDGE,
        "12.35",
        "per_ton",
        True,
        "2025-01-01",
        "2025-03-31",
    ),
    (4, "Quarry B", "Plant 1", None, "300.00", "flat", False, *DEFAULT_VALIDITY),
    (5, "Quarry B", "Plant 2", None, "9.50", "per_ton", None, *DEFAULT_VALIDITY),
    (6, "Quarry C", "Plant 2", None, None, "per_ton", True, *DEFAULT_VALIDITY),
]
FSC_ROWS = [
    (1, "12.50", "2025-03-01", "2025-03-31"),
    (2, "15.00", "2025-04-08", "2025-04-30"),
]
FEE_ROWS = [
    (1, RIDGE, None, "8.00", *DEFAULT_VALIDITY),
    (2, RIDGE, "Jose Munoz Jr.", "5.00", *DEFAULT_VALIDITY),
    (3, "House Fleet", None, "0.00", *DEFAULT_VALIDITY),
]

DEFAULT_TICKET_VALUES = {
    "company_name": "ridge",
    "driver_name": "josé muñoz",
    "delivery_date": "2025-03-20",
    "truck_number": "11",
    "pick_up": "Quarry A",
    "drop_off": "Plant 1",
    "tons": "20.00",
}
"""Defaults for every ticket field except the ticket number. The ticket is worth 247.00 and pays 255.65."""


def load(
    load_id: int,
    driver_id: int,
    delivered_on: str,
    billed_on: str | None,
    lane: str,
    tons: str,
    **overrides,
) -> dict:
    _, company, driver, truck, _, _ = DRIVER_ROWS[driver_id]
    pick_up, drop_off = lane.split(" > ")
    return {
        "load_id": load_id,
        "company_name": company,
        "driver_name": driver,
        "delivery_date": delivered_on,
        "truck_number": truck or "0",
        "ticket_number": f"T{load_id}",
        "pick_up": pick_up,
        "drop_off": drop_off,
        "tons": tons,
        "statement_date": billed_on,
        **overrides,
    }


def make_ticket(seq: int, number: str | None, **changes) -> dict:
    return {
        "ingest_seq": seq,
        "ticket_number": number,
        **DEFAULT_TICKET_VALUES,
        **changes,
    }


def make_submission(
    submission_id: int,
    number: str | None,
    received_at: str = "2025-03-20 12:00",
    **changes,
) -> tuple:
    return (
        submission_id,
        received_at,
        json.dumps({"ticket_number": number, **DEFAULT_TICKET_VALUES, **changes}),
    )


def make_driver_edit(edit_id: int, **fields) -> tuple:
    return edit_id, "2025-06-01", json.dumps(fields)


def make_price_edit(edit_id: int, table: str, row_id: int | None, **fields) -> tuple:
    """Build an upsert edit from `fields`, or a delete edit if none are given."""
    edit_type, row_json = ("upsert", json.dumps(fields)) if fields else ("delete", None)
    return edit_id, "2025-06-01", table, edit_type, row_id, row_json


def make_correction(correction_id: int, load_id: int, **fields) -> dict:
    return {
        "correction_id": correction_id,
        "corrected_at": "2025-06-01",
        "load_id": load_id,
        **fields,
    }


UNMATCHED_NAMES = {"raw_driver_name": "kim", "raw_company_name": "ridge"}
LOAD_ROWS = [
    load(1, 1, "2025-03-31", "2025-04-06", "quarry a > PLANT 1", "20.30"),
    load(2, 2, "2025-03-01", "2025-03-02", "Quarry A > Plant 1", "22.00"),
    load(3, 3, "2025-03-10", "2025-03-16", "Quarry A > Plant 1", "25.00"),
    load(4, 4, "2025-03-10", "2025-03-16", "Quarry A > Plant 1", "18.00"),
    load(
        5,
        0,
        "2025-03-10",
        "2025-03-16",
        "Quarry A > Plant 1",
        "10.00",
        **UNMATCHED_NAMES,
    ),
    load(6, 1, "2025-03-12", "2025-03-16", "Quarry B > Plant 1", "24.00"),
    load(7, 1, "2025-04-01", "2025-04-06", "Quarry A > Plant 1", "20.00"),
    load(8, 1, "2025-03-12", "2025-03-16", "Quarry B > Plant 2", "20.00"),
    load(9, 2, "2025-03-14", "2025-03-16", "Quarry C > Plant 2", "20.00"),
    load(10, 1, "2025-03-14", "2025-03-16", "Quarry-A > Plant 1", "20.00"),
]

TABLES = {
    DRIVERS: DRIVER_ROWS,
    RATES: RATE_ROWS,
    FSC_RATES: FSC_ROWS,
    DISPATCH_RATES: FEE_ROWS,
    LOADS: LOAD_ROWS,
}
