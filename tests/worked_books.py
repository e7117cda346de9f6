"""Synthetic ledger data in round numbers, with hand-calculated expected output for each report.

The ten loads produce nine statement lines:

    load  recipient  rate  subtotal  surcharge    fee  payout
       1  Acme          1       100         10  11.00   99.00
       2  Acme          2       120         12  13.20  118.80
       3  Bob Ray       2       120         12  13.20  118.80   two surcharge periods overlap
       3  Bob Ray       2       120         24  14.40  129.60
       4  Acme          4       150          0  15.00  135.00
       5  Zed           1       200         20      -       -   before Zed's only fee agreement
       6  Zed           1       200         20  22.00  198.00
       7  Zed           1       200          0      -       -   after that agreement ends
       9  Unknown       1        50          0      -       -   loads 8 and 10 have no rate
"""

from haulbook.sources import schemas
from tests.fleet import make_driver_edit, make_price_edit

YEAR = ("2025-01-01", "2025-12-31")
APRIL = ("2025-04-01", "2025-04-30")

DRIVERS = [
    (0, "Unknown", "Unknown", None, True, "company"),
    (1, "Acme", "Ann Lee", "1", True, "company"),
    (2, "Acme", "Bob Ray", "2", False, "individual"),
    (3, "Zed", "René Roy", "3", True, "company"),
    (4, "Zed", "Lee Ann", None, True, "company"),
]


def _make_load(
    load_id: int,
    driver_id: int,
    delivery_day: str,
    statement_day: str | None,
    lane: str,
    tons: int,
    **overrides: str,
) -> dict:
    return {
        "load_id": load_id,
        "company_name": DRIVERS[driver_id][1],
        "driver_name": DRIVERS[driver_id][2],
        "delivery_date": f"2025-{delivery_day}",
        "statement_date": statement_day and f"2025-{statement_day}",
        "truck_number": driver_id,
        "ticket_number": f"T{load_id}",
        "pick_up": lane.split()[0],
        "drop_off": lane.split()[1],
        "tons": tons,
        **overrides,
    }


def _make_ticket(
    ingest_seq: int, ticket_number: str | None, **overrides: object
) -> dict:
    submitted_fields = {
        "company_name": "acme",
        "driver_name": "ann lee",
        "ticket_number": ticket_number,
        **overrides,
    }
    return (
        _make_load(
            0,
            1,
            "01-10",
            None,
            "Pit Yard",
            10,
            ingest_seq=ingest_seq,
            submitted_at="2025-07-01 23:00",
        )
        | submitted_fields
    )


_INCREASED_DOCK_RATE = {
    "rate_per_ton": 200,
    "rate_type": "flat",
    "start_date": APRIL[0],
    "end_date": APRIL[1],
}

TABLES = {
    schemas.DRIVERS: DRIVERS,
    schemas.RATES: [
        (1, "Pit", "Yard", None, 10, "per_ton", True, *YEAR),
        (2, "Pit", "Yard", "Acme", 12, "per_ton", True, "2025-02-01", "2025-02-28"),
        (3, "Pit", "Dock", None, 100, "flat", False, *YEAR),
        (4, "PIT", "dock", None, 150, "flat", False, *APRIL),
        (5, "Hill", "Mill", None, 5, "per_ton", True, "2025-06-01", "2025-05-01"),
    ],
    schemas.FSC_RATES: [
        (1, 10, "2025-01-01", "2025-02-28"),
        (2, 20, "2025-02-20", "2025-02-28"),
        (3, 5, "2026-01-01", "2026-01-07"),
    ],
    schemas.DISPATCH_RATES: [
        (1, "Acme", None, 10, *YEAR),
        (2, "Zed", None, 10, "2025-02-01", "2025-02-15"),
    ],
    schemas.LOADS: [
        _make_load(
            1,
            1,
            "01-10",
            "01-12",
            "Pit Yard",
            10,
            created_at="2025-01-10 23:00",
            ticket_number="T-2",
        ),
        _make_load(
            2,
            1,
            "02-06",
            "02-09",
            "pit YARD",
            10,
            created_at="2025-02-20",
            material="sand",
            ticket_image_url="u",
        ),
        _make_load(
            3,
            2,
            "02-21",
            "02-23",
            "Pit Yard",
            10,
            created_at="2025-02-22",
            ticket_image_url="u",
        ),
        _make_load(
            4, 1, "04-10", "04-13", "Pit Dock", 40, truck_number="9", material="Sand"
        ),
        _make_load(5, 3, "01-20", "01-26", "Pit Yard", 20, created_at="2025-01-21"),
        _make_load(6, 3, "02-10", "02-16", "Pit Yard", 20),
        _make_load(7, 3, "04-11", "04-13", "Pit Yard", 20),
        _make_load(8, 0, "04-11", "04-13", "Pit Yards", 0, raw_driver_name="Ann Le"),
        _make_load(9, 0, "04-11", "04-13", "Pit Yard", 5, raw_driver_name="ann lea"),
        _make_load(10, 0, "04-12", None, "Quarry Port", 5, raw_driver_name="Ann Le"),
    ],
    schemas.RAW_TICKETS: [
        _make_ticket(1, "T-2", tons=12),
        _make_ticket(2, "N1"),
        _make_ticket(3, "N1", driver_name="Ann Lee", company_name="A.C.M.E."),
        _make_ticket(4, "N1", driver_name="rene", company_name="zed", drop_off="Dock"),
        _make_ticket(5, None, driver_name="LEE", company_name=""),
    ],
    schemas.LOAD_CORRECTIONS: [],
    schemas.DRIVER_EDITS: [
        make_driver_edit(1, company_name="Acme", driver_name="Bob Ray")
    ],
    schemas.PRICE_EDITS: [
        make_price_edit(1, "fsc_rates", 2),
        make_price_edit(
            2, "rates", None, pick_up="Quarry", drop_off="Port", rate_per_ton=1
        ),
        make_price_edit(
            3, "rates", 4, pick_up="Pit", drop_off="Dock", **_INCREASED_DOCK_RATE
        ),
    ],
    schemas.STATEMENT_REQUESTS: [
        (1, "2025-02-10", "Acme", "2025-01-01", "2025-02-09"),
        (2, "2025-02-10", "Acme", "2025-01-01", "2025-02-09"),
        (3, "2025-02-20", "Acme", "2025-02-01", "2025-02-28"),
        (4, "2025-01-01", "Zed", None, None),
        (5, "2025-01-01", "acme", *YEAR),
    ],
}

# One row per line, with all columns in order. A dash is null.
EXPECTED_REPORTS = {
    "match_candidates": """
        annlee | acme | 1 | Ann Lee | 3 | 1
        lee    |      | 1 | Ann Lee | 1 | 2
        lee    |      | 4 | Lee Ann | 1 | 2""",
    "accent_fold_changes": "4 | rene | zed | - | Unknown | 3 | René Roy",
    "dropped_resubmissions": """
        1 | T-2 | ledger | tons                 | 2.00
        4 | N1  | batch  | driver_name,drop_off | 0.00""",
    "check_required": """
        2025-07-01 | company_name     | False | 5 | 0 | 1 | -
        2025-07-01 | driver_name      | False | 5 | 0 | 0 | -
        2025-07-01 | delivery_date    | True  | 5 | 0 | 0 | -
        2025-07-01 | truck_number     | True  | 5 | 0 | 0 | -
        2025-07-01 | ticket_number    | True  | 5 | 1 | 0 | 5
        2025-07-01 | material         | False | 5 | 5 | 0 | -
        2025-07-01 | pick_up          | True  | 5 | 0 | 0 | -
        2025-07-01 | drop_off         | True  | 5 | 0 | 0 | -
        2025-07-01 | tons             | True  | 5 | 0 | 0 | -
        2025-07-01 | ticket_image_url | False | 5 | 5 | 0 | -
        2025-07-01 | statement_date   | False | 5 | 5 | 0 | -""",
    "check_unique": """
        N1  | 0 | 3 | 2 | 4 | 2
        T-2 | 1 | 1 | 1 | 1 | 2""",
    "check_foreign_key": """
        raw_tickets | LEE     | 1 | 5 | False
        raw_tickets | ann lee | 2 | 1 | True
        raw_tickets | rene    | 1 | 4 | False""",
    "rank_rates": """
        1 | 1 | 1 | False | 10.00  | per_ton
        2 | 2 | 1 | True  | 12.00  | per_ton
        2 | 1 | 2 | False | 10.00  | per_ton
        3 | 2 | 1 | True  | 12.00  | per_ton
        3 | 1 | 2 | False | 10.00  | per_ton
        4 | 4 | 1 | False | 150.00 | flat
        4 | 3 | 2 | False | 100.00 | flat
        5 | 1 | 1 | False | 10.00  | per_ton
        6 | 1 | 1 | False | 10.00  | per_ton
        7 | 1 | 1 | False | 10.00  | per_ton
        9 | 1 | 1 | False | 10.00  | per_ton""",
    "price_lineage": """
        1 | 1 | 1 | - | 1 | 1 | 1
        2 | 1 | 1 | - | 1 | 2 | 1
        3 | 2 | 1 | - | 1 | 2 | 2
        3 | 2 | 2 | - | 1 | 2 | 2
        4 | 1 | - | - | 1 | 4 | 1
        5 | 3 | 1 | - | - | 1 | 1
        6 | 3 | 1 | - | 2 | 1 | 1
        7 | 3 | - | - | - | 1 | 1
        9 | 0 | - | - | - | 1 | 1""",
    "fuel_surcharge_by_period": """
        1 | 10.00 | 2025-01-01 | 2025-02-28 | 5 | 5 | 5 | 740.00 | 74.00
        2 | 20.00 | 2025-02-20 | 2025-02-28 | 1 | 1 | 1 | 120.00 | 24.00
        3 | 5.00  | 2026-01-01 | 2026-01-07 | 0 | 0 | 0 | -      | -""",
    "effective_rate_timeline": """
        1 | 2025-01-01 | 2025-12-31 | pit | yard | -    | 10.00  | per_ton
        2 | 2025-02-01 | 2025-02-28 | pit | yard | Acme | 12.00  | per_ton
        3 | 2025-01-01 | 2025-03-31 | pit | dock | -    | 100.00 | flat
        4 | 2025-04-01 | 2025-04-30 | pit | dock | -    | 150.00 | flat
        3 | 2025-05-01 | 2025-12-31 | pit | dock | -    | 100.00 | flat""",
    "contract_rate_premium": "Acme | 2 | 2 | 240.00 | 200.00 | 40.00",
    "rate_usage": """
        1 | used      | 7 | 5 | 75.00 | 2025-01-10 | 2025-04-11
        2 | used      | 2 | 2 | 20.00 | 2025-02-06 | 2025-02-21
        3 | outranked | 1 | 0 | -     | -          | -
        4 | used      | 1 | 1 | 40.00 | 2025-04-10 | 2025-04-10
        5 | unused    | 0 | 0 | -     | -          | -""",
    "repricing_adjustments": """
        3  | Acme    | Bob Ray | 2025-02-23 | 2 | 1 | 248.40 | 118.80 | -129.60
        4  | Acme    | Ann Lee | 2025-04-13 | 1 | 1 | 135.00 | 180.00 | 45.00
        10 | Unknown | Unknown | -          | 0 | 1 | -      | -      | 0.00""",
    "recipient_changes": """
        Acme    | 3 | 5 | 352.80 | 601.20 | 248.40
        Bob Ray | 2 | 0 | 248.40 | -      | -248.40""",
    "year_to_date_payouts": """
        Acme    | 2025-01-12 | 1 | 11.00 | 99.00  | 11.00 | 99.00
        Acme    | 2025-02-09 | 1 | 13.20 | 118.80 | 24.20 | 217.80
        Acme    | 2025-04-13 | 1 | 15.00 | 135.00 | 39.20 | 352.80
        Bob Ray | 2025-02-23 | 2 | 27.60 | 248.40 | 27.60 | 248.40
        Unknown | 2025-04-13 | 1 | 0.00  | 0.00   | 0.00  | 0.00
        Zed     | 2025-01-26 | 1 | 0.00  | 0.00   | 0.00  | 0.00
        Zed     | 2025-02-16 | 1 | 22.00 | 198.00 | 22.00 | 198.00
        Zed     | 2025-04-13 | 1 | 0.00  | 0.00   | 22.00 | 198.00""",
    "stale_statements": """
        1 | Acme | 2 | 1 | 118.80 | 2025-02-20 00:00:00
        2 | Acme | 2 | 1 | 118.80 | 2025-02-20 00:00:00""",
    "statement_coverage": """
        Acme    | 1 | 1 | 1 | 135.00 | 118.80
        Bob Ray | 2 | 0 | 0 | 248.40 | -
        Unknown | 1 | 0 | 0 | -      | -
        Zed     | 0 | 3 | 0 | -      | -""",
    "scorecards": "9 | 8 | 145.00 | 1260.00 | 98.00 | 88.80 | 799.20",
    "monthly_trend": """
        2025-01-01 | 2 | 30.00 | 300.00 | 30.00 | 11.00 | 99.00  | - | -
        2025-02-01 | 4 | 50.00 | 560.00 | 68.00 | 62.80 | 565.20 | 2 | 466.20
        2025-04-01 | 3 | 65.00 | 400.00 | 0.00  | 15.00 | 135.00 | - | -""",
    "company_month_over_month": """
        Acme    | 2025-01-01 | 1 | 100.00 | - | -   | 2
        Acme    | 2025-02-01 | 3 | 360.00 | 2 | 2.6 | 1
        Acme    | 2025-04-01 | 1 | 150.00 | - | -   | 2
        Unknown | 2025-04-01 | 1 | 50.00  | - | -   | 3
        Zed     | 2025-01-01 | 1 | 200.00 | - | -   | 1
        Zed     | 2025-02-01 | 1 | 200.00 | 0 | 0   | 2
        Zed     | 2025-04-01 | 1 | 200.00 | - | -   | 1""",
    "rolling_company_revenue": """
        Acme    | 2025-01-10 | 1 | 100.00 | 1 | 100.00
        Acme    | 2025-02-06 | 1 | 120.00 | 2 | 220.00
        Acme    | 2025-02-21 | 2 | 240.00 | 3 | 360.00
        Acme    | 2025-04-10 | 1 | 150.00 | 1 | 150.00
        Unknown | 2025-04-11 | 1 | 50.00  | 1 | 50.00
        Zed     | 2025-01-20 | 1 | 200.00 | 1 | 200.00
        Zed     | 2025-02-10 | 1 | 200.00 | 2 | 400.00
        Zed     | 2025-04-11 | 1 | 200.00 | 1 | 200.00""",
    "route_performance": """
        pit | dock | 1 | 1 | 40.00  | 150.00  | 0.00  | 15.00 | 135.00 | 3.75
        pit | yard | 8 | 3 | 105.00 | 1110.00 | 98.00 | 73.80 | 664.20 | 10.5714""",
    "top_routes": """
        True  | -       | 1 | pit | yard | 105.00 | 8
        True  | -       | 2 | pit | dock | 40.00  | 1
        False | Acme    | 1 | pit | dock | 40.00  | 1
        False | Acme    | 2 | pit | yard | 40.00  | 4
        False | Unknown | 1 | pit | yard | 5.00   | 1
        False | Zed     | 1 | pit | yard | 60.00  | 3""",
    "revenue_pools": """
        total     | -       | -       | 9 | 1260.00 | 98.00 | 88.80 | 799.20
        company   | Acme    | -       | 5 | 610.00  | 58.00 | 66.80 | 601.20
        company   | Unknown | -       | 1 | 50.00   | 0.00  | -     | -
        company   | Zed     | -       | 3 | 600.00  | 40.00 | 22.00 | 198.00
        recipient | Acme    | Acme    | 3 | 370.00  | 22.00 | 39.20 | 352.80
        recipient | Acme    | Bob Ray | 2 | 240.00  | 36.00 | 27.60 | 248.40
        recipient | Unknown | Unknown | 1 | 50.00   | 0.00  | -     | -
        recipient | Zed     | Zed     | 3 | 600.00  | 40.00 | 22.00 | 198.00""",
    "profit_margin": """
        company  | Acme    | 5 | 66.80 | 668.00 | 0.1
        company  | Zed     | 1 | 22.00 | 220.00 | 0.1
        material | sand    | 2 | 28.20 | 282.00 | 0.1
        material | -       | 4 | 60.60 | 606.00 | 0.1
        month    | 2025-01 | 1 | 11.00 | 110.00 | 0.1
        month    | 2025-02 | 4 | 62.80 | 628.00 | 0.1
        month    | 2025-04 | 1 | 15.00 | 150.00 | 0.1""",
    "load_frequency": """
        0 | Unknown  | Unknown | 3 | 2 | 2 | 2025-04-11 | 2025-04-12 | 0
        1 | Ann Lee  | Acme    | 3 | 3 | 1 | 2025-01-10 | 2025-04-10 | 62
        2 | Bob Ray  | Acme    | 1 | 1 | 1 | 2025-02-21 | 2025-02-21 | -
        3 | René Roy | Zed     | 3 | 3 | 1 | 2025-01-20 | 2025-04-11 | 59
        4 | Lee Ann  | Zed     | 0 | 0 | 0 | -          | -          | -""",
    "ticket_lateness": """
        Acme    | 4 | 3 | 1 | 1 | 1 | 1 | 14
        Unknown | 3 | 0 | 0 | 0 | 0 | - | -
        Zed     | 3 | 1 | 0 | 0 | 0 | 1 | 1""",
    "haul_regions": """
        dock   | dock | 4 | 9 | 135.00
        pit    | dock | 4 | 9 | 135.00
        yard   | dock | 4 | 9 | 135.00
        yards  | dock | 4 | 9 | 135.00
        port   | port | 2 | 1 | 5.00
        quarry | port | 2 | 1 | 5.00""",
    "held_payouts": """
        Unknown | no_fee | - | 1 | 5.00  | 50.00  | 2025-04-11 | 2025-04-11
        Zed     | no_fee | - | 1 | 20.00 | 220.00 | 2025-01-20 | 2025-01-20
        Zed     | no_fee | - | 1 | 20.00 | 200.00 | 2025-04-11 | 2025-04-11""",
    "double_billing_causes": "- | 1,2 | - | - | 1 | 1 | 118.80",
    "ledger_control_totals": """
        2025-01-01 | 2 | 0 | 1 | 1 | 0 | 30.00 | 0.00 | 30.00
        2025-02-01 | 3 | 0 | 0 | 3 | 1 | 40.00 | 0.00 | 50.00
        2025-04-01 | 5 | 2 | 2 | 1 | 0 | 70.00 | 5.00 | 65.00""",
    "registry_mismatches": """
        1 | truck    | Ann Lee | 1 | 40.00 | 2025-04-10 | 2025-04-10
        2 | inactive | Bob Ray | 1 | 10.00 | 2025-02-21 | 2025-02-21""",
    "tonnage_outliers": """
        4 | T4 | Ann Lee | 40.00 | 10.00 | too_heavy
        8 | T8 | Unknown | 0.00  | 5.00  | not_positive""",
    "duplicate_load_groups": """
        1 | 1 | 3 | T-2 | 10.00 | 20.00
        2 | 1 | 3 | T2  | 10.00 | 20.00
        3 | 1 | 3 | T3  | 10.00 | 20.00""",
    "suggest_lanes": """
        pit    | yards | 1 | 0.00 | pit | yard | 1
        quarry | port  | 1 | 5.00 | -   | -    | -""",
    "unknown_queue": """
        8  | T8  | 2025-04-11 | Ann Le  | - | - | 2 | -
        9  | T9  | 2025-04-11 | ann lea | - | - | 1 | 50.00
        10 | T10 | 2025-04-12 | Ann Le  | - | - | 2 | -""",
    "suggest_matches": """
        Ann Le  | 1 | 1 | Ann Lee | 0.666667 | 2
        Ann Le  | 2 | 4 | Lee Ann | 0.666667 | 2
        ann lea | 1 | 1 | Ann Lee | 0.6      | 1
        ann lea | 2 | 4 | Lee Ann | 0.6      | 1""",
    "unknown_name_groups": """
        annle  | 2 | annle | 2 | 3
        annlea | 1 | annle | 2 | 3""",
    "similar_drivers": "1 | 4 | 1 | False",
    "approx_similar_drivers": "1 | 4 | 1 | False",
}
