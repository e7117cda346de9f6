"""Edge-case rows to append to the sample tables. All are synthetic test data, including the malformed JSON."""

from haulbook.sources import schemas
from tests.fleet import (
    DEFAULT_VALIDITY,
    make_correction,
    make_driver_edit,
    make_price_edit,
    make_submission,
    make_ticket,
)

BASE_ID = 7_000_000_000_000
"""Greater than every existing ID in the sample tables."""

EDGE_CASE_COMPANY = ' Odd/Ends, "24:7"\n'
EDGE_CASE_TEXTS = [
    "",
    " ",
    " a ",
    "a,b",
    '"',
    '""',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\r",
]
EDGE_CASE_TEXTS += ["#a", "\\N", "null", "007", "🚚é"]

_DRIVERS = [
    (BASE_ID + 1, EDGE_CASE_COMPANY, "Søren Weiß", "01", None, "individual"),
    (BASE_ID + 2, EDGE_CASE_COMPANY, "SOREN WEISS", None, False, None),
    (BASE_ID + 3, EDGE_CASE_COMPANY, "Soren Weiss", "1", True, "company"),
    (BASE_ID + 4, "", "", "", True, "company"),
    (BASE_ID + 5, "Ærø", "Weiss, Soren", "1", True, "individual"),
    (BASE_ID + 6, EDGE_CASE_COMPANY.upper(), "Q", "2", True, "company"),
    (
        BASE_ID + 7,
        EDGE_CASE_COMPANY,
        " ".join(f"name{n}x{n * n}" for n in range(40)),
        "3",
        True,
        "company",
    ),
    (
        BASE_ID + 8,
        EDGE_CASE_COMPANY,
        " ".join(f"name{n}x{n * n}" for n in range(38)),
        "3",
        True,
        "company",
    ),
]
_RATES = [
    (
        BASE_ID + 1,
        "Odd Pit",
        "É",
        None,
        "10.01",
        "per_ton",
        True,
        "0001-01-01",
        "9999-12-31",
    ),
    (
        BASE_ID + 2,
        "ODD PIT",
        "é",
        None,
        "20.00",
        "flat",
        None,
        "2025-03-01",
        "2025-06-30",
    ),
    (BASE_ID + 3, "Odd Pit", "É", None, None, None, True, "2025-04-01", "2025-04-01"),
    (
        BASE_ID + 4,
        "Odd Pit",
        "É",
        None,
        "30.00",
        "per_ton",
        False,
        "2025-03-01",
        "2025-03-10",
    ),
    (
        BASE_ID + 5,
        "Odd Pit",
        "É",
        EDGE_CASE_COMPANY,
        "-7.77",
        "per_ton",
        True,
        "2025-05-01",
        "2025-05-31",
    ),
    (BASE_ID + 6, "Odd Pit", "É", "", "5.00", "per_ton", True, *DEFAULT_VALIDITY),
    (
        BASE_ID + 7,
        "Odd Pit",
        "Back",
        EDGE_CASE_COMPANY,
        "5.00",
        "per_ton",
        True,
        "2025-12-31",
        "2025-01-01",
    ),
    (BASE_ID + 8, "", "", None, "1.00", "per_ton", True, "2025-01-01", "2025-01-31"),
    (BASE_ID + 9, "", "", None, "1.00", "per_ton", True, "2025-02-01", "2025-02-28"),
]
_SURCHARGES = [
    (BASE_ID + 1, "-3.33", "1900-01-01", "2024-12-31"),
    (BASE_ID + 2, "999.99", "2025-05-12", "2025-05-12"),
]
_FEES = [
    (BASE_ID + 1, EDGE_CASE_COMPANY, None, "7.25", *DEFAULT_VALIDITY),
    (BASE_ID + 2, EDGE_CASE_COMPANY, None, "999.99", "2025-05-01", "2025-05-15"),
    (
        BASE_ID + 3,
        EDGE_CASE_COMPANY,
        "Soren Weiss",
        "-1.00",
        "2025-05-10",
        "2025-07-31",
    ),
    (BASE_ID + 4, "", "", "3.00", *DEFAULT_VALIDITY),
]
_DAYS = [
    "2025-02-28",
    "2025-03-01",
    "2025-03-11",
    "2025-04-01",
    "2025-04-02",
    "2025-05-12",
    "2025-07-01",
    "1969-12-31",
]
_LOADS = [
    {
        "load_id": BASE_ID + n,
        "created_at": [None, "2025-06-01 23:59:59.999999", "1969-12-31 23:59:59.5"][
            n % 3
        ],
        "company_name": [
            EDGE_CASE_COMPANY,
            EDGE_CASE_COMPANY,
            None,
            "",
            EDGE_CASE_COMPANY.upper(),
        ][n % 5],
        "driver_name": [
            *(row[2] for row in _DRIVERS[:4]),
            "Unknown",
            "soren weiss",
            "Nobody",
        ][n % 7],
        "delivery_date": _DAYS[n % 8],
        "truck_number": EDGE_CASE_TEXTS[n % 12],
        "ticket_number": "-" * n if n % 9 == 0 else f"odd{' ' * (n % 3)}{n // 3}",
        "material": [None, *EDGE_CASE_TEXTS][n % 13],
        "pick_up": "odd pit" if n % 11 else "od pit!",
        "drop_off": "É" if n % 17 else "Back",
        "tons": ["20.05", "-20.05", "0.00", "0.50", "99999999.99", "21.00"][n // 8 % 6],
        "ticket_image_url": [None, "", f"image-{n // 12}"][n % 3],
        "statement_date": [None, "2025-06-01", "2025-12-31"][n // 5 % 3],
        "raw_driver_name": [
            None,
            "...",
            "Sören Weis",
            "soren weiss",
            "q",
            _DRIVERS[6][2][6:],
        ][n % 6],
        "raw_company_name": [None, "", "odd"][n // 7 % 3],
    }
    for n in range(1, 281)
]
_TICKETS = [
    make_ticket(
        BASE_ID + 1,
        "odd-new",
        driver_name="Sören Weiß",
        company_name="ENDS",
        submitted_at="1969-12-31 23:30",
    ),
    make_ticket(
        BASE_ID + 2, "odd-new", driver_name="SØREN WEIẞ", company_name="", tons="21.00"
    ),
    make_ticket(BASE_ID + 3, "odd-new ", driver_name="🚚", company_name="🚚"),
    make_ticket(BASE_ID + 4, "odd1", driver_name=None, company_name=None),
    make_ticket(
        BASE_ID + 5, "odd-long", driver_name=_DRIVERS[6][2][-60:], company_name="4"
    ),
    {"ingest_seq": BASE_ID + 6},
]
_PAYLOAD_TEXTS = [
    None,
    "",
    "{}",
    "7",
    '"text"',
    '[{"ticket_number": "odd-list"}]',
    '{"ticket_number": "odd-tail"} and more',
    '{"ticket_number": "odd-two"}, {}',
    "{'ticket_number': 'odd-quotes'}",
    '{"ticket_number": "odd-cut", "tons": 2',
    '{"truck_number": 1.50, "ticket_number": 12, "tons": 12345678.905, "material": "5, 6]"}',
    '{"tons": 1e2, "delivery_date": 20260101, "statement_date": "2026-1-1"}',
    '{"tons": "99999999.995", "delivery_date": "02/29/2025", "statement_date": "2024-02-29\\n"}',
    '{"extra": {"tons": "1"}, "Tons": "2", "delivery_date": "  ", "material": " \\"x\\" "}',
]
_PAYLOADS = [
    *((BASE_ID + n, "2026-12-31", text) for n, text in enumerate(_PAYLOAD_TEXTS)),
    *[
        make_submission(
            BASE_ID + 20,
            "odd-loop",
            "2026-12-31 10:00",
            pick_up="Odd Pit",
            drop_off="é",
            tons=" +20.005 ",
        )
    ]
    * 3,
    make_submission(BASE_ID + 21, "odd-loop", "2026-12-31 10:10"),
    make_submission(BASE_ID + 22, "odd-loop", "2026-12-31 10:20:00.000001"),
]
_REQUESTS = [
    (
        BASE_ID + n,
        "2025-06-01 23:59:59.999999" if n % 2 else "2025-01-01",
        recipient,
        start,
        end,
    )
    for n, (recipient, start, end) in enumerate(
        [
            (EDGE_CASE_COMPANY, "2025-06-01", "2025-06-01"),
            (EDGE_CASE_COMPANY, "2025-06-01", "2025-06-01"),
            (EDGE_CASE_COMPANY, "2025-01-01", "9999-12-31"),
            (EDGE_CASE_COMPANY, "nonsense", None),
            (EDGE_CASE_COMPANY, " 2025-06-01", "2025-12-31"),
            (EDGE_CASE_COMPANY, "nonsense", "nonsense"),
            (EDGE_CASE_COMPANY, "2025-12-31", "2025-06-01"),
            ("Søren Weiß", "", ""),
            (None, None, None),
            ("", "2025-01-01", "2025-12-31"),
        ]
    )
]
_CORRECTIONS = [
    make_correction(BASE_ID + 1, BASE_ID + 1, tons="1.00", pick_up=""),
    make_correction(
        BASE_ID + 2, BASE_ID + 1, tons="2.00", drop_off="", company_name=""
    ),
    make_correction(BASE_ID + 3, BASE_ID + 1, tons="3.00", driver_name="soren weiss"),
    make_correction(BASE_ID + 4, BASE_ID + 4, driver_name="Q"),
    make_correction(BASE_ID + 5, BASE_ID + 5),
    make_correction(BASE_ID + 6, -1, tons="1.00"),
]
_DRIVER_EDITS = [
    make_driver_edit(
        BASE_ID + 1,
        driver_name="Soren Weis",
        company_name="odd",
        truck_number=7,
        is_active="true",
    ),
    make_driver_edit(
        BASE_ID + 2,
        driver_name="Q",
        company_name="",
        is_active=None,
        statement_type=None,
    ),
    make_driver_edit(BASE_ID + 3, driver_name="Q", company_name="x", is_active=""),
    make_driver_edit(
        BASE_ID + 4, driver_name=True, company_name=0, statement_type="Company"
    ),
    make_driver_edit(
        BASE_ID + 5,
        driver_name="Soren Weiss",
        company_name=EDGE_CASE_COMPANY,
        statement_type="individual",
    ),
    make_driver_edit(BASE_ID + 6),
]
_PRICE_EDITS = [
    make_price_edit(BASE_ID + 1, "rates", BASE_ID + 2),
    make_price_edit(
        BASE_ID + 2,
        "rates",
        BASE_ID + 2,
        pick_up="odd pit",
        drop_off="é",
        rate_per_ton=" ",
        rate_type=None,
    ),
    make_price_edit(BASE_ID + 3, "rates", BASE_ID + 50),
    make_price_edit(BASE_ID + 4, "rates", None),
    make_price_edit(BASE_ID + 5, "fsc_rates", None, fsc_percentage="999.995"),
    make_price_edit(
        BASE_ID + 6,
        "fsc_rates",
        None,
        fsc_percentage=1,
        pick_up="x",
        rate_type="x",
        end_date="01/02/2025",
    ),
    make_price_edit(
        BASE_ID + 7,
        "dispatch_rates",
        BASE_ID + 1,
        company_name=EDGE_CASE_COMPANY,
        apply_fsc="x",
    ),
    make_price_edit(
        BASE_ID + 8,
        "dispatch_rates",
        None,
        company_name=EDGE_CASE_COMPANY,
        fee_percentage=None,
    ),
    make_price_edit(
        BASE_ID + 9,
        "dispatch_rates",
        None,
        company_name=EDGE_CASE_COMPANY,
        start_date="",
    ),
    (BASE_ID + 10, "2026-12-31", None, None, None, None),
]

EDGE_CASE_ROWS = {
    schemas.DRIVERS: _DRIVERS,
    schemas.RATES: _RATES,
    schemas.FSC_RATES: _SURCHARGES,
    schemas.DISPATCH_RATES: _FEES,
    schemas.LOADS: _LOADS,
    schemas.RAW_TICKETS: _TICKETS,
    schemas.TICKET_PAYLOADS: _PAYLOADS,
    schemas.LOAD_CORRECTIONS: _CORRECTIONS,
    schemas.STATEMENT_REQUESTS: _REQUESTS,
    schemas.DRIVER_EDITS: _DRIVER_EDITS,
    schemas.PRICE_EDITS: _PRICE_EDITS,
}
