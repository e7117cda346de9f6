"""Match manually entered driver and company names to the registry.

A raw name matches when it is a case-insensitive substring of the registered name, comparing only letters
and digits. Partial names therefore match, while misspellings and extra words do not. By default, accents
are folded in raw names only; `fold_registry` folds both sides.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, lower

from haulbook.functions.aggregates import aggregate
from haulbook.functions.text import name_key
from haulbook.operators.containment import (
    containment_join,
    first_containing,
    build_ngram_index,
)
from haulbook.operators.joins import Lookup, lookup, lookup_all
from haulbook.operators.sizing import fits_broadcast
from haulbook.session import run_concurrently
from haulbook.sources.schemas import UNKNOWN
from haulbook.sources.scratch import materialize

RAW_NAME_KEYS = ("driver_key", "company_key")

_FRAGMENT = "lower(driver_key) AS fragment"
_CONTAINMENT_COLUMNS = {"fragment": "person", "company_key": "firm"}

_VAGUE_NAMES = 16
"""A registry is considered small if this many copies of it fit within the broadcast threshold."""

_NO_NAME = "?"
"""Sentinel key for null names. It matches no registry key, whereas an empty string would match all of them."""


def normalize_names(tickets: DataFrame) -> DataFrame:
    """Add `driver_key` (case preserved for exact matching) and `company_key`, derived from the raw names."""
    keys = name_key("driver_name", fold=True), lower(
        name_key("company_name", fold=True)
    )
    return tickets.withColumns(
        {name: coalesce(key, lit(_NO_NAME)) for name, key in zip(RAW_NAME_KEYS, keys)}
    )


def with_match_keys(drivers: DataFrame, fold: bool = False) -> DataFrame:
    """Add the registry match keys: `exact_key` and the lowercased `person` and `firm`."""
    keys = {
        "exact_key": name_key("driver_name", fold),
        "firm": lower(name_key("company_name", fold)),
    }
    return drivers.withColumns(keys).selectExpr("*", "lower(exact_key) AS person")


@dataclass(frozen=True)
class Registry:
    """All drivers, active or not, with their match keys and an optional n-gram index built by `indexed`."""

    entries: DataFrame
    index: DataFrame | None = None
    entry_id: str = "driver_id"

    @classmethod
    def of(cls, drivers: "DataFrame | Registry", fold: bool = False) -> "Registry":
        if isinstance(drivers, Registry):
            return drivers
        return cls(
            with_match_keys(
                drivers.select("driver_id", "driver_name", "company_name"), fold
            )
        )

    def indexed(self) -> "Registry":
        """Return a copy with its keys and n-gram index materialized for reuse across batches."""
        entries = materialize(self.entries)
        return Registry(
            entries,
            materialize(
                build_ngram_index(entries, _CONTAINMENT_COLUMNS.values(), self.entry_id)
            ),
            self.entry_id,
        )

    def candidates(self, raw_keys: DataFrame) -> DataFrame:
        """Join each distinct pair of raw name keys to every driver whose keys contain both as substrings."""
        fragments = raw_keys.selectExpr("*", _FRAGMENT)
        return containment_join(
            fragments, self.entries, _CONTAINMENT_COLUMNS, self.entry_id, self.index
        )

    def best(self, raw_keys: DataFrame) -> DataFrame:
        """Select the `winner` per distinct key pair: exact match first, then shortest name, then lowest driver id.

        For a small registry, all candidates are enumerated. For a large one, most keys resolve to their top-ranked
        exact name match. The remaining keys are searched for the top-ranked substring match, and also for the
        top-ranked exact match if several drivers share the name.
        """
        sort_fields = (
            "length(driver_name) AS width, driver_id, driver_name, company_name"
        )
        if fits_broadcast(self.entries, _VAGUE_NAMES):
            matches = self.candidates(raw_keys).selectExpr(
                "*", f"struct(driver_key != exact_key, {sort_fields}) AS offer"
            )
        else:
            matches = self._first_offers(
                raw_keys,
                self.entries.selectExpr("*", f"struct({sort_fields}) AS entry"),
            )
        return aggregate(matches, RAW_NAME_KEYS, "min(offer) AS winner")

    def _first_offers(self, raw_keys: DataFrame, entries: DataFrame) -> DataFrame:
        agg_exprs = "count(*) AS namesakes", "min(struct(entry, firm)) AS leader"
        by_name = aggregate(
            entries.dropna(subset=self.entry_id),
            ["exact_key AS driver_key"],
            *agg_exprs,
        )
        joined = lookup(
            materialize(raw_keys), by_name, ["driver_key"], spread_by="company_key"
        )
        entry_expr = (
            "if(contains(leader.firm, company_key), leader.entry, NULL) AS entry"
        )
        joined = materialize(joined.selectExpr(*RAW_NAME_KEYS, "namesakes", entry_expr))
        exact_matches = joined.where("entry IS NOT NULL").selectExpr(
            *RAW_NAME_KEYS, "driver_key AS exactly", "entry"
        )

        exact_key_expr = "explode(if(namesakes > 1, array(driver_key, NULL), array(NULL))) AS exactly"
        unresolved = joined.where("entry IS NULL").selectExpr(
            *RAW_NAME_KEYS, _FRAGMENT, exact_key_expr
        )
        exact_columns = ("exactly", "exact_key")
        fallback_matches = first_containing(
            unresolved,
            entries,
            _CONTAINMENT_COLUMNS,
            exact_columns,
            self.entry_id,
            "entry",
            self.index,
        )
        matches = exact_matches.union(fallback_matches.select(*exact_matches.columns))
        return matches.selectExpr("*", "struct(exactly IS NULL, entry.*) AS offer")

    def resolve(
        self, tickets: DataFrame, along_with: Sequence[Lookup] = ()
    ) -> DataFrame:
        return resolve_names(tickets, self, along_with=along_with)


def best_matches(
    normalized: DataFrame, drivers: DataFrame | Registry, fold_registry: bool = False
) -> DataFrame:
    """Return the best registry match for each pair of raw name keys as `winner`."""
    return Registry.of(drivers, fold_registry).best(
        normalized.select(*RAW_NAME_KEYS).distinct()
    )


def _with_best_match(
    df: DataFrame,
    drivers: DataFrame | Registry,
    row_id: str,
    fold_registry: bool = False,
    along_with: Sequence[Lookup] = (),
) -> DataFrame:
    normalized = normalize_names(df)

    def build_match_lookup() -> Lookup:
        return Lookup(
            best_matches(normalized, drivers, fold_registry), RAW_NAME_KEYS
        ).measured()

    # Name matching runs as a sequence of small jobs, leaving capacity to measure the other lookups concurrently.
    tasks = build_match_lookup, *(other.measured for other in along_with)
    return lookup_all(
        normalized,
        run_concurrently(df.sparkSession, lambda task: task(), tasks),
        row_id,
    )


def _or_unknown(name: str) -> str:
    return f"coalesce({name}, '{UNKNOWN}')"


def resolve_names(
    tickets: DataFrame,
    drivers: DataFrame | Registry,
    row_id: str = "ingest_seq",
    fold_registry: bool = False,
    along_with: Sequence[Lookup] = (),
) -> DataFrame:
    """Replace both raw names with those of the best registry match, or `Unknown`, and add its `driver_id`.

    The original values are kept as `raw_driver_name` and `raw_company_name`. Pass other ticket lookups
    in `along_with` so that hot keys are counted only once, on the input tickets.
    """
    return assign_matched_driver(
        _with_best_match(tickets, drivers, row_id, fold_registry, along_with)
    )


def assign_matched_driver(matched: DataFrame) -> DataFrame:
    """Set each ticket's driver id and names from its `winner`, keeping the original names in `raw_*` columns."""
    passthrough_columns = [
        name
        for name in matched.columns
        if name not in ("driver_name", "company_name", "winner", *RAW_NAME_KEYS)
    ]
    return matched.selectExpr(
        *passthrough_columns,
        "winner.driver_id",
        f"{_or_unknown('winner.driver_name')} AS driver_name",
        f"{_or_unknown('winner.company_name')} AS company_name",
        "driver_name AS raw_driver_name",
        "company_name AS raw_company_name",
    )


def match_candidates(tickets: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return all candidate drivers for each pair of raw names, with the pair's ticket and candidate counts."""
    ticket_counts = aggregate(
        normalize_names(tickets),
        ["lower(driver_key) AS driver_key", "company_key"],
        "count(*) AS tickets",
    )
    pairs = Registry.of(drivers).candidates(ticket_counts)
    pairs = materialize(
        pairs.select(*RAW_NAME_KEYS, "driver_id", "driver_name", "tickets")
    )
    candidate_counts = aggregate(pairs, RAW_NAME_KEYS, "count(*) AS candidates")
    return lookup(
        pairs, candidate_counts, RAW_NAME_KEYS, "inner", spread_by="driver_id"
    )


def accent_fold_changes(tickets: DataFrame, drivers: DataFrame) -> DataFrame:
    """Find tickets that would resolve to a different driver with `fold_registry` enabled."""
    normalized = normalize_names(tickets)
    folded = best_matches(normalized, drivers, fold_registry=True).withColumnRenamed(
        "winner", "folded"
    )
    changed = (
        best_matches(normalized, drivers)
        .join(folded, list(RAW_NAME_KEYS), "full")
        .where("winner.driver_id IS DISTINCT FROM folded.driver_id")
    )
    return lookup(
        normalized, changed, RAW_NAME_KEYS, "inner", spread_by="ingest_seq"
    ).selectExpr(
        "ingest_seq",
        "driver_name AS raw_driver_name",
        "company_name AS raw_company_name",
        "winner.driver_id",
        f"{_or_unknown('winner.driver_name')} AS driver_name",
        "folded.driver_id AS folded_driver_id",
        f"{_or_unknown('folded.driver_name')} AS folded_driver_name",
    )


def unmatchable_drivers(drivers: DataFrame) -> DataFrame:
    """Find drivers whose own registered names resolve to another driver or have no match."""
    return (
        _with_best_match(drivers, drivers, "driver_id")
        .where("winner.driver_id IS DISTINCT FROM driver_id")
        .selectExpr(
            "driver_id",
            "driver_name",
            "company_name",
            "if(winner IS NULL, 'no_match', 'shadowed') AS problem",
            "winner.driver_id AS winner_id",
            "winner.driver_name AS winner_name",
        )
    )
