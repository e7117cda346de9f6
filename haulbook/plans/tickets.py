"""Parse form submissions into tickets and classify them as accepted, duplicate or rejected.

A ticket number is billed once, across all companies and dates: the first complete ticket with that number
is kept, even if an amendment arrives later. Rejected tickets are excluded from deduplication.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, coalesce, expr

from haulbook.functions.aggregates import aggregate
from haulbook.functions.dates import utc_date, utc_hour
from haulbook.functions.labels import all_matching_labels, first_matching_label
from haulbook.operators.joins import Lookup, lookup
from haulbook.operators.json_rows import parse_json_rows
from haulbook.operators.screen import semi_join
from haulbook.operators.sizing import materialize_if_large, repartition_if_needed
from haulbook.plans.names import Registry, resolve_names
from haulbook.plans.registry_history import RegistryHistory
from haulbook.sources.schemas import REQUIRED_TICKET_FIELDS, TICKET_FIELDS, UNKNOWN
from haulbook.sources.scratch import materialize

OVERDUE_AFTER_DAYS = 7


def first_missing_field() -> Column:
    """Return the name of a ticket's first required field that is null. Empty strings count as present."""
    return first_matching_label(
        {name: f"{name} IS NULL" for name in REQUIRED_TICKET_FIELDS}
    )


def parse_tickets(payloads: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse each submission into one typed row, deduplicating redeliveries and passing through `extra_columns`.

    `problems` lists the fields that fail to parse, or is `payload` if the text is not a JSON object.
    The raw `payload` is retained only for tickets that will be rejected, so they can be quarantined.
    """
    parsed = parse_json_rows(
        repartition_if_needed(payloads, "submission_id", growth=3),
        "payload",
        TICKET_FIELDS,
    ).withColumns(
        {
            "problems": expr(
                "if(is_object, nullif(array_join(unparsed, ','), ''), 'payload')"
            ),
            "missing": first_missing_field(),
        }
    )
    rejected_payload = (
        "if(problems IS NULL AND missing IS NULL, NULL, payload) AS payload"
    )
    return parsed.selectExpr(
        "submission_id", *TICKET_FIELDS, "problems", rejected_payload, *extra_columns
    ).distinct()


def submitted_tickets(payloads: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse and materialize submissions as a batch for `clean_loads`. The submission id gives the arrival order."""
    return materialize(
        parse_tickets(payloads, *extra_columns).withColumnRenamed(
            "submission_id", "ingest_seq"
        )
    )


def get_first_arrivals(tickets: DataFrame) -> DataFrame:
    """Return each ticket number's earliest `ingest_seq` in the batch (`first_seq`) and its row count (`arrivals`)."""
    return aggregate(
        tickets,
        ["ticket_number"],
        "min(ingest_seq) AS first_seq",
        "count(*) AS arrivals",
    )


def filter_ledger_by_ticket_numbers(
    ticket_numbers: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Semi-join the ledger to the distinct `ticket_numbers`. Few non-matching rows, if any, are shuffled."""
    return semi_join(ledger, ticket_numbers.select("ticket_number"))


def find_duplicate_ticket_numbers(tickets: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find the numbers duplicated in the batch, with their `first_seq`, or already `in_ledger`. Most are neither."""
    first_arrivals = materialize_if_large(get_first_arrivals(tickets))
    existing = filter_ledger_by_ticket_numbers(
        first_arrivals, ledger.select("ticket_number")
    ).selectExpr("*", "true AS in_ledger")
    return aggregate(
        first_arrivals.unionByName(existing, allowMissingColumns=True).where(
            "in_ledger OR arrivals > 1"
        ),
        ["ticket_number"],
        "min(first_seq) AS first_seq",
        "bool_or(in_ledger) AS in_ledger",
    )


def clean_loads(
    tickets: DataFrame,
    drivers: DataFrame | Registry | RegistryHistory,
    ledger: DataFrame,
) -> DataFrame:
    """Prepare each ticket for the ledger, adding its `outcome` and a `reason` if it is not accepted.

    Names are resolved, and a missing statement date defaults to the delivery date.
    Tickets parsed from payloads are also rejected if they have parse errors in `problems`.
    """
    error = (
        coalesce("problems", first_missing_field())
        if "problems" in tickets.columns
        else first_missing_field()
    )
    checked = tickets.withColumn("fault", error)
    duplicate_numbers = find_duplicate_ticket_numbers(
        checked.where("fault IS NULL"), ledger
    )
    duplicate_rules = {"ledger": "in_ledger", "batch": "first_seq < ingest_seq"}
    outcomes = {
        "rejected": "fault IS NOT NULL",
        "duplicate": " OR ".join(duplicate_rules.values()),
        "accepted": "true",
    }
    derived_columns = {
        "statement_date": coalesce("statement_date", "delivery_date"),
        "outcome": first_matching_label(outcomes),
        "reason": coalesce("fault", first_matching_label(duplicate_rules)),
    }
    registry = Registry.of(drivers) if isinstance(drivers, DataFrame) else drivers
    resolved = registry.resolve(
        checked, along_with=[Lookup(duplicate_numbers, ["ticket_number"])]
    )
    return resolved.withColumns(derived_columns).drop("fault", "first_seq", "in_ledger")


def dropped_resubmissions(
    tickets: DataFrame, drivers: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the duplicates that differ from the retained ticket with the same number, listing the changed fields."""
    compared_fields = "driver_name", "delivery_date", "pick_up", "drop_off", "tons"
    trip = "struct(driver_name, delivery_date, lower(pick_up) AS pick_up, lower(drop_off) AS drop_off, tons) AS trip"
    cleaned = clean_loads(tickets, drivers, ledger).where("outcome != 'rejected'")
    cleaned = materialize(
        cleaned.selectExpr("ticket_number", "ingest_seq", trip, "outcome")
    )
    duplicates = cleaned.where("outcome = 'duplicate'")

    existing = ledger.selectExpr(
        "ticket_number", "load_id AS entry", trip, "'ledger' AS kept_in"
    )
    accepted = cleaned.where("outcome = 'accepted'").selectExpr(
        "ticket_number", "ingest_seq", "trip", "'batch'"
    )
    originals = aggregate(
        filter_ledger_by_ticket_numbers(
            duplicates.select("ticket_number").distinct(), existing.union(accepted)
        ),
        ["ticket_number", "kept_in"],
        "min_by(trip, entry) AS kept",
    )
    changed_fields = all_matching_labels(
        {name: f"trip.{name} != kept.{name}" for name in compared_fields}
    )
    return (
        lookup(
            duplicates,
            originals,
            ["ticket_number"],
            "inner",
            spread_by="ingest_seq",
            where="trip != kept",
        )
        .withColumn("changed_fields", array_join(changed_fields, ","))
        .selectExpr(
            "ingest_seq",
            "ticket_number",
            "kept_in",
            "changed_fields",
            "CAST(trip.tons - kept.tons AS decimal(20,2)) AS tons_difference",
        )
    )


def feed_health(tickets: DataFrame, drivers: DataFrame | Registry) -> DataFrame:
    """Count total, incomplete, unmatched and overdue tickets per UTC hour of submission."""
    resolved = resolve_names(
        tickets.where("submitted_at IS NOT NULL"), drivers
    ).withColumns(
        {
            "hour_start": utc_hour("submitted_at"),
            "sent_on": utc_date("submitted_at"),
            "missing": first_missing_field(),
        }
    )
    return aggregate(
        resolved,
        ["hour_start"],
        "count(*) AS tickets",
        "count(missing) AS incomplete",
        f"count_if(driver_name = '{UNKNOWN}') AS unmatched",
        f"count_if(datediff(sent_on, delivery_date) > {OVERDUE_AFTER_DAYS}) AS overdue",
    )
