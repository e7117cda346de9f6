"""Price loads using effective-dated lane rates, the fuel surcharge (FSC) index and dispatch fees.

Overlapping rates are resolved on the rate table before any load is read, so pricing is a sequence of
lookup joins with no window over the ledger. The joins need no shuffle while the price tables are small
enough to broadcast. Otherwise they need two: one by company and driver, one by company and lane.

Overlapping surcharge or fee rows are not deduplicated: the load gets one line per matching row.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from haulbook.operators.intervals import (
    DATE_BUCKETS,
    explode_date_buckets,
    date_bucket,
    flatten_intervals,
)
from haulbook.operators.joins import Lookup, lookup_all
from haulbook.operators.salting import HotKeys
from haulbook.operators.sizing import repartition_if_needed
from haulbook.session import run_concurrently
from haulbook.sources.database import Database
from haulbook.sources.schemas import DRIVERS, LOADS, PRICE_TABLES

HOUSE_COMPANIES = ("House Fleet",)
"""The dispatcher's own fleet, which is exempt from the fuel surcharge."""

LANE = ("lane_from", "lane_to")
LANE_KEYS = ("lower(pick_up) AS lane_from", "lower(drop_off) AS lane_to")
"""Lane join keys. Matching ignores case but is sensitive to whitespace, punctuation and accents."""

PAYEE_KEY = "lower(driver_name) AS payee"
IS_EFFECTIVE = "delivery_date BETWEEN _from AND _to"
VALID_DATES = ("start_date AS _from", "end_date AS _to")

PRICING_INPUT_COLUMNS = (
    "load_id",
    "company_name",
    "driver_name",
    "delivery_date",
    "pick_up",
    "drop_off",
    "tons",
)
"""The only load columns that pricing reads."""

STATEMENT_COLUMNS = (
    "load_id",
    "company_name",
    "driver_name",
    "statement_recipient",
    "delivery_date",
    "statement_date",
    "ticket_number",
    "truck_number",
    "material",
    "pick_up",
    "drop_off",
    "tons",
    "rate",
    "subtotal",
    "active_dispatch_rate",
    "active_fsc_rate",
    "apply_fsc",
    "fsc_amount",
    "dispatch_fee_total",
    "final_total",
)


def lane_rates(rates: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return rates keyed by lane with a `terms` struct. Within a company, the greater struct takes precedence."""
    terms_expr = (
        "struct(start_date, rate_id, rate_per_ton, rate_type, apply_fsc) AS terms"
    )
    return rates.selectExpr(
        *per, *LANE_KEYS, "company_name", "start_date", "end_date", terms_expr
    )


def effective_rates(rates: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the effective terms per lane and company as non-overlapping date intervals."""
    return flatten_intervals(
        lane_rates(rates, per), [*per, *LANE, "company_name"], "terms"
    )


def rate_lookups(rates: DataFrame, per: Sequence[str] = ()) -> list[Lookup]:
    """Build the lookups for a load's `contract` and `generic` terms.

    They are separate to avoid joining a load to other companies' contracts on a high-volume lane.
    """
    contract_rates = effective_rates(rates.where("company_name IS NOT NULL"), per)
    generic_rates = effective_rates(rates.where("company_name IS NULL"), per)
    return [
        Lookup(
            df.selectExpr(*per, *keys, *VALID_DATES, f"terms AS {name}"),
            [*per, *keys],
            where=IS_EFFECTIVE,
            growth=2,
        )
        for name, df, keys in (
            ("contract", contract_rates, (*LANE, "company_name")),
            ("generic", generic_rates, LANE),
        )
    ]


def driver_lookup(drivers: DataFrame, per: Sequence[str] = ()) -> Lookup:
    """Build a case-insensitive lookup of all registry rows matching the load's driver name."""
    return Lookup(
        drivers.selectExpr(*per, PAYEE_KEY, "driver_id", "statement_type"),
        [*per, "payee"],
    )


def surcharge_lookup(fsc_rates: DataFrame, per: Sequence[str] = ()) -> Lookup:
    """Build a lookup of all FSC periods containing the delivery date."""
    join_keys = [*per, "calendar_slot"]
    periods = explode_date_buckets(fsc_rates).selectExpr(
        *join_keys, *VALID_DATES, "id AS fsc_id", "fsc_percentage"
    )
    return Lookup(periods, join_keys, where=IS_EFFECTIVE, growth=DATE_BUCKETS)


def fee_lookups(dispatch_rates: DataFrame, per: Sequence[str] = ()) -> list[Lookup]:
    """Build the lookups for driver-specific fees within a company and for company-wide fees."""
    fees = dispatch_rates.selectExpr("*", PAYEE_KEY)

    def build_lookup(name: str, df: DataFrame, *keys: str) -> Lookup:
        fee_rates = df.selectExpr(
            *per, *keys, *VALID_DATES, f"id AS {name}_id", f"fee_percentage AS {name}"
        )
        return Lookup(fee_rates, [*per, *keys], where=IS_EFFECTIVE)

    # `payee` is derived from the driver name. Adding it as a join key lets the registry lookup share this shuffle.
    return [
        build_lookup(
            "driver_fee",
            fees.where("driver_name IS NOT NULL"),
            "company_name",
            "driver_name",
            "payee",
        ),
        build_lookup("company_fee", fees.where("driver_name IS NULL"), "company_name"),
    ]


@dataclass(frozen=True)
class PriceBook:
    """Reference data that determines a load's payout and recipient.

    If the book is too large to broadcast and `hot_keys` is not set, pricing first counts the join keys
    of the input loads so that the hot keys can be salted.
    """

    lookups: Sequence[Lookup]
    exempt_companies: Sequence[str] = HOUSE_COMPANIES
    hot_keys: HotKeys | None = None

    @classmethod
    def of(
        cls,
        drivers: DataFrame,
        rates: DataFrame,
        fsc_rates: DataFrame,
        dispatch_rates: DataFrame,
        exempt_companies: Sequence[str] = HOUSE_COMPANIES,
        per: Sequence[str] = (),
    ) -> "PriceBook":
        """Build a price book from the driver registry and price tables.

        If the tables contain multiple snapshots, the `per` columns identify each one, and each load
        selects its snapshot through the same columns.
        """
        lookups = [
            driver_lookup(drivers, per),
            *fee_lookups(dispatch_rates, per),
            *rate_lookups(rates, per),
        ]
        return cls([*lookups, surcharge_lookup(fsc_rates, per)], exempt_companies)

    @classmethod
    def read(
        cls, database: Database, exempt_companies: Sequence[str] = HOUSE_COMPANIES
    ) -> "PriceBook":
        return cls.of(
            *(database.read(spec) for spec in (DRIVERS, *PRICE_TABLES)),
            exempt_companies,
        )

    def materialized(self) -> "PriceBook":
        """Return a copy with its derived tables materialized for reuse across batches."""

        def prepare_lookup(lookup: Lookup) -> Lookup:
            return lookup.materialized() if lookup.growth > 1 else lookup.measured()

        return replace(
            self,
            lookups=run_concurrently(
                self.lookups[0].table.sparkSession, prepare_lookup, self.lookups
            ),
        )

    def salted_for(self, loads: DataFrame) -> "PriceBook":
        """Return a copy with hot keys precomputed from `loads`, for batches or streams with similar key skew."""
        shuffle_keys = [lookup.on for lookup in self.lookups if not lookup.is_small]
        return replace(
            self, hot_keys=HotKeys.among(with_price_keys(loads), shuffle_keys)
        )


def round_to_cents(amount_expr: str) -> str:
    """Return SQL that rounds an exact amount to cents, with ties rounded away from zero."""
    return f"CAST({amount_expr} AS decimal(18,2))"


def subtotal_for_terms(terms_col: str) -> Column:
    """Compute a load's subtotal under the given terms: the flat fee, or tons times the per-ton rate."""
    return expr(
        round_to_cents(
            f"if({terms_col}.rate_type = 'flat', 1, tons) * {terms_col}.rate_per_ton"
        )
    )


def unit_rate() -> Column:
    """Return the per-ton rate to display, or null for a flat fee. A null rate type is treated as per-ton."""
    return expr("if(terms.rate_type = 'flat', NULL, terms.rate_per_ton)")


def resolve_recipient() -> Column:
    """Return the statement recipient: the driver if registered as an individual, otherwise the load's company."""
    return expr("if(statement_type = 'individual', driver_name, company_name)")


def active_dispatch_rate() -> Column:
    """Return the driver's fee, falling back to the company's. If neither exists, the fee and payout are null."""
    return coalesce("driver_fee", "company_fee")


def active_fsc_rate(exempt_companies: Sequence[str]) -> Column:
    """Return the FSC rate to display, or 0 if the company is exempt, the rate disables FSC or no period matches."""
    is_exempt = col("company_name").isin(list(exempt_companies)) | expr(
        "NOT terms.apply_fsc"
    )
    return when(is_exempt, expr("0.00")).otherwise(
        expr("coalesce(fsc_percentage, 0.00)")
    )


def attach_rate(loads: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the lane keys, the effective `contract` and `generic` terms, and the selected `terms` (null if unmatched)."""
    joined = lookup_all(
        loads.selectExpr("*", *LANE_KEYS), rate_lookups(rates), "load_id"
    )
    return _choose_terms(joined)


def price_all_loads(loads: DataFrame, book: PriceBook) -> DataFrame:
    """Return the lines for every load, including the load columns and the ids of the matched reference rows.

    Loads without a rate or a registered driver are kept, with `is_priced` set to false.
    """
    return compute_amounts(match_prices(loads, book), book.exempt_companies)


def with_price_keys(loads: DataFrame) -> DataFrame:
    """Add the join keys used by the price book's lookups."""
    return loads.selectExpr("*", *LANE_KEYS, PAYEE_KEY).withColumn(
        "calendar_slot", date_bucket("delivery_date")
    )


def match_prices(loads: DataFrame, book: PriceBook) -> DataFrame:
    """Return one row per load and combination of matching registry, surcharge and fee rows."""
    keyed_loads = with_price_keys(repartition_if_needed(loads, "load_id"))
    return _choose_terms(
        lookup_all(keyed_loads, book.lookups, "load_id", book.hot_keys)
    )


def compute_amounts(
    matched_loads: DataFrame, exempt_companies: Sequence[str]
) -> DataFrame:
    """Add the recipient, the effective percentages and the four amounts to the output of `match_prices`.

    The surcharge is paid only when `apply_fsc` is true; a null flag displays the FSC rate but pays nothing.
    The dispatch fee applies to subtotal plus surcharge. Each amount is rounded independently from
    unrounded inputs, so a payout can differ by a cent from the sum of its displayed components.
    """
    rated_loads = matched_loads.withColumns(
        {
            "is_priced": expr("terms IS NOT NULL AND driver_id IS NOT NULL"),
            "statement_recipient": resolve_recipient(),
            "rate": unit_rate(),
            "subtotal": subtotal_for_terms("terms"),
            "active_dispatch_rate": active_dispatch_rate(),
            "active_fsc_rate": active_fsc_rate(exempt_companies),
            "apply_fsc": expr("terms.apply_fsc"),
        }
    )
    return rated_loads.selectExpr(
        "*",
        "if(apply_fsc, subtotal * (active_fsc_rate * 0.01), 0) AS exact_surcharge",
        "subtotal + exact_surcharge AS exact_gross",
        "exact_gross * (active_dispatch_rate * 0.01) AS exact_fee",
        f"{round_to_cents('exact_surcharge')} AS fsc_amount",
        f"{round_to_cents('exact_fee')} AS dispatch_fee_total",
        f"{round_to_cents('exact_gross - exact_fee')} AS final_total",
    )


def priced_lines(loads: DataFrame, book: PriceBook) -> DataFrame:
    """Return the statement lines with all intermediate columns."""
    return price_all_loads(loads, book).where("is_priced")


def statements(loads: DataFrame, book: PriceBook) -> DataFrame:
    """Return the statement lines with the twenty published columns. `loads` may be a streaming DataFrame."""
    return priced_lines(loads, book).selectExpr(*STATEMENT_COLUMNS)


def read_ledger_and_book(
    database: Database, exempt_companies: Sequence[str] = HOUSE_COMPANIES
) -> tuple[DataFrame, PriceBook]:
    """Read the loads and the price book from a database."""
    return database.read(LOADS), PriceBook.read(database, exempt_companies)


def read_statements(
    database: Database, exempt_companies: Sequence[str] = HOUSE_COMPANIES
) -> DataFrame:
    """Return the statement lines for a database's entire ledger."""
    return statements(*read_ledger_and_book(database, exempt_companies))


def _choose_terms(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "coalesce(contract, generic) AS terms")
