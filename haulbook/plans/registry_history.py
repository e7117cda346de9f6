"""Match raw names against the driver registry as of each ticket's arrival time.

Point-in-time snapshots of the registry are never built. Names are matched once against every company each driver
has belonged to. An as-of join then finds each candidate's company at the ticket's timestamp.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from haulbook.functions.aggregates import aggregate
from haulbook.operators.joins import Lookup, lookup, lookup_all
from haulbook.operators.temporal import as_of_join
from haulbook.plans.edits import apply_driver_edits
from haulbook.plans.names import (
    RAW_NAME_KEYS,
    Registry,
    assign_matched_driver,
    normalize_names,
    with_match_keys,
)
from haulbook.sources.scratch import materialize

_MIN_LONG = -(2**63)
"""Sentinel valid-from timestamp for the initial registry rows. Timestamps are in microseconds."""


@dataclass(frozen=True)
class RegistryHistory:
    """Version history of the driver registry.

    `versions` has one row per initial registry row and per valid edit, with the driver, the company, the `edit_id`
    and the valid-from timestamp `since`.
    """

    versions: DataFrame

    @classmethod
    def of(cls, drivers: DataFrame, checked_edits: DataFrame) -> "RegistryHistory":
        """Build the history. New drivers get the same ids as when all edits are merged into the registry."""
        driver_ids = materialize(
            apply_driver_edits(drivers, checked_edits).select(
                "driver_name", "driver_id"
            )
        )
        valid_edits = checked_edits.where("problem IS NULL")
        edits = valid_edits.selectExpr(
            "driver_name", "company_name", "edit_id", "unix_micros(edited_at) AS since"
        )
        initial_versions = drivers.selectExpr(
            "driver_id", "driver_name", "company_name", f"{_MIN_LONG}L AS since"
        )
        edited_versions = lookup(
            edits, driver_ids, ["driver_name"], "inner", spread_by="edit_id"
        )
        return cls(
            materialize(
                edited_versions.unionByName(initial_versions, allowMissingColumns=True)
            )
        )

    def resolve(
        self, tickets: DataFrame, along_with: Sequence[Lookup] = ()
    ) -> DataFrame:
        """Resolve names like `resolve_names`, but as of each ticket's `received_at`.

        Only edits made at or before that time apply, and the one with the highest id determines a driver's company.
        Also adds the matched driver's latest `edit_id` as of that time.
        """
        names = normalize_names(tickets).selectExpr(
            "ingest_seq", *RAW_NAME_KEYS, "unix_micros(received_at) AS asked_at"
        )
        candidates = materialize(
            self.contenders(names.select(*RAW_NAME_KEYS).distinct())
        )
        pairs = lookup(
            names,
            candidates,
            RAW_NAME_KEYS,
            "inner",
            spread_by="ingest_seq",
            where="first_at <= asked_at",
        )

        keyed_versions = with_match_keys(self.versions)
        states = keyed_versions.selectExpr(
            "driver_id", "since", "struct(edit_id, company_name, firm) AS state"
        )
        joined = as_of_join(
            materialize(pairs),
            states,
            ["driver_id"],
            "asked_at",
            "since",
            "state",
            "ingest_seq",
        )
        agg_expr = "max_by(struct(driver_id, driver_name, state.company_name, state.edit_id), merit) AS winner"
        best_matches = materialize(
            aggregate(
                joined.where("contains(state.firm, company_key)"),
                ["ingest_seq"],
                agg_expr,
            )
        )
        matched_tickets = lookup_all(
            tickets, [Lookup(best_matches, ["ingest_seq"]), *along_with], "ingest_seq"
        )
        return assign_matched_driver(matched_tickets.selectExpr("*", "winner.edit_id"))

    def contenders(self, name_keys: DataFrame) -> DataFrame:
        """Return the drivers that could be the best match for each pair of raw name keys at some point in time.

        A candidate is pruned if a higher-ranked one is already a permanent match by the time it first matches.
        This keeps the candidate set small, even for a blank name.
        """
        score = "struct(driver_key = exact_key AS exact, -length(driver_name) AS brevity, ~driver_id AS age) AS merit"
        matches = Registry(
            materialize(self._entries()), entry_id="entry_id"
        ).candidates(name_keys)
        time_aggs = "min(first_at) AS first_at", "min(settled_at) AS settled_at"
        candidates = materialize(
            aggregate(
                matches, [*RAW_NAME_KEYS, "driver_id", "driver_name", score], *time_aggs
            )
        )
        permanent = candidates.where("settled_at IS NOT NULL").selectExpr(
            *RAW_NAME_KEYS, "settled_at", "merit AS rival"
        )
        joined = as_of_join(
            candidates,
            permanent,
            RAW_NAME_KEYS,
            "first_at",
            "settled_at",
            "rival",
            "driver_id",
        )
        return joined.where("rival IS NULL OR merit >= rival").drop(
            "rival", "settled_at"
        )

    def _entries(self) -> DataFrame:
        """Return one row per driver and company.

        The pair is never valid before `first_at`. If `settled_at` is not null, it is always valid from then on.
        """
        entries = aggregate(
            self.versions,
            ["driver_id", "driver_name", "company_name"],
            "min(since) AS first_at",
        )
        summaries = aggregate(
            self.versions,
            ["driver_id"],
            "max(struct(edit_id, since, company_name)) AS final",
            "min(company_name) = max(company_name) AS stays",
        )
        settled_at_expr = "CASE WHEN stays THEN first_at WHEN company_name = final.company_name THEN final.since END"
        return with_match_keys(
            lookup(entries, summaries, ["driver_id"], "inner", spread_by="company_name")
        ).selectExpr(
            "* EXCEPT (final, stays)",
            f"{settled_at_expr} AS settled_at",
            "monotonically_increasing_id() AS entry_id",
        )
