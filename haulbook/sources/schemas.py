"""Schemas, constraints and defaults for the billing tables and their input feeds."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

UNKNOWN = "Unknown"
"""Fallback driver and company name for tickets whose entered names have no match."""


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema and constraints. The first column is its ID; `defaults` holds SQL expressions.

    Constraints are validated by `haulbook.plans.checks` rather than on read, so that invalid rows can be
    loaded and reported.
    """

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    choices: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def id_column(self) -> str:
        return next(iter(self.columns))

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    def with_columns(self, **columns: str) -> "TableSpec":
        return replace(self, columns={**self.columns, **columns})


# A price is effective from its start date to its end date, inclusive. The defaults represent an open-ended range.
VALIDITY_COLUMNS = {"start_date": "date", "end_date": "date"}
VALIDITY_DEFAULTS = {"start_date": "DATE '2025-01-01'", "end_date": "DATE '2099-12-31'"}

TICKET_FIELDS = {
    "company_name": "string",
    "driver_name": "string",
    "delivery_date": "date",
    "truck_number": "string",
    "ticket_number": "string",
    "material": "string",
    "pick_up": "string",
    "drop_off": "string",
    "tons": "decimal(10,2)",
    "ticket_image_url": "string",
    "statement_date": "date",
}
# Driver and company names are optional: a ticket without them is booked to the fallback driver.
REQUIRED_TICKET_FIELDS = (
    "delivery_date",
    "truck_number",
    "ticket_number",
    "pick_up",
    "drop_off",
    "tons",
)

DRIVERS = TableSpec(
    "drivers",
    {
        "driver_id": "bigint",
        "company_name": "string",
        "driver_name": "string",
        "truck_number": "string",
        "is_active": "boolean",
        "statement_type": "string",
    },
    required=("driver_id", "company_name", "driver_name"),
    unique=("driver_id", "driver_name"),
    defaults={"is_active": "true", "statement_type": "'company'"},
    choices={"statement_type": ("company", "individual")},
)

RATES = TableSpec(
    "rates",
    {
        "rate_id": "bigint",
        "pick_up": "string",
        "drop_off": "string",
        "company_name": "string",
        "rate_per_ton": "decimal(10,2)",
        "rate_type": "string",
        "apply_fsc": "boolean",
        **VALIDITY_COLUMNS,
    },
    required=("rate_id", "pick_up", "drop_off", *VALIDITY_COLUMNS),
    unique=("rate_id",),
    defaults={"rate_type": "'per_ton'", "apply_fsc": "true", **VALIDITY_DEFAULTS},
    choices={"rate_type": ("per_ton", "flat")},
)

FSC_RATES = TableSpec(
    "fsc_rates",
    {"id": "bigint", "fsc_percentage": "decimal(5,2)", **VALIDITY_COLUMNS},
    required=("id", "fsc_percentage", *VALIDITY_COLUMNS),
    unique=("id",),
    defaults=VALIDITY_DEFAULTS,
)

DISPATCH_RATES = TableSpec(
    "dispatch_rates",
    {
        "id": "bigint",
        "company_name": "string",
        "driver_name": "string",
        "fee_percentage": "decimal(5,2)",
        **VALIDITY_COLUMNS,
    },
    required=("id", "company_name", "fee_percentage", *VALIDITY_COLUMNS),
    unique=("id",),
    defaults={"fee_percentage": "8.00", **VALIDITY_DEFAULTS},
)

LOADS = TableSpec(
    "loads",
    {
        "load_id": "bigint",
        "created_at": "timestamp",
        **TICKET_FIELDS,
        "raw_driver_name": "string",
        "raw_company_name": "string",
    },
    required=("load_id", "driver_name", *REQUIRED_TICKET_FIELDS),
    unique=("load_id", "ticket_number"),
    defaults={"created_at": "current_timestamp()"},
)

LEDGER = LOADS.with_columns(ingest_seq="bigint", feed="string")
"""`loads` as stored by intake: each booked load also records its source feed and its sequence number in that feed."""

RAW_TICKETS = TableSpec(
    "raw_tickets",
    {"ingest_seq": "bigint", "submitted_at": "timestamp", **TICKET_FIELDS},
    required=REQUIRED_TICKET_FIELDS,
)

TICKET_PAYLOADS = TableSpec(
    "ticket_payloads",
    {"submission_id": "bigint", "received_at": "timestamp", "payload": "string"},
)

LOAD_CORRECTIONS = TableSpec(
    "load_corrections",
    {
        "correction_id": "bigint",
        "corrected_at": "timestamp",
        "load_id": "bigint",
        "company_name": "string",
        "driver_name": "string",
        "pick_up": "string",
        "drop_off": "string",
        "tons": "decimal(10,2)",
        "statement_date": "date",
    },
)

STATEMENT_REQUESTS = TableSpec(
    "statement_requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "statement_recipient": "string",
        "start_date": "string",
        "end_date": "string",
    },
)

DRIVER_EDITS = TableSpec(
    "driver_edits",
    {"edit_id": "bigint", "edited_at": "timestamp", "row_json": "string"},
)

PRICE_EDITS = TableSpec(
    "price_edits",
    {
        "edit_id": "bigint",
        "edited_at": "timestamp",
        "price_table": "string",
        "edit_type": "string",
        "row_id": "bigint",
        "row_json": "string",
    },
)

PRICE_TABLES = (RATES, FSC_RATES, DISPATCH_RATES)
BILLING_TABLES = (DRIVERS, *PRICE_TABLES, LOADS)

STORED_SPECS = {DRIVERS: DRIVERS.with_columns(last_edit_id="bigint"), LOADS: LEDGER} | {
    spec: spec.with_columns(new_edit_id="bigint") for spec in PRICE_TABLES
}
"""Specs with the metadata columns that jobs add: a driver's last applied edit, or a streamed price's insert edit."""

EDIT_RECORD = TableSpec(
    "edit_record",
    {
        "edit_id": "bigint",
        "price_table": "string",
        "row_id": "bigint",
        "merge_number": "bigint",
    },
)
"""Log of processed price edits, including deletes, so that none is applied twice or overwritten by an older edit."""
