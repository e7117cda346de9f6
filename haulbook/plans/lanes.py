"""Route network analysis: fuzzy matching of misspelled lanes and detection of connected regions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from haulbook.functions.aggregates import TONS_SUM, aggregate, stack_expr
from haulbook.operators.components import connected_components
from haulbook.operators.edit_distance import edit_distance_join
from haulbook.operators.joins import lookup
from haulbook.plans.reports import BY_LANE
from haulbook.sources.scratch import materialize

SITES = ("pick_up", "drop_off")
SUGGESTED_SITES = ("suggested_pick_up", "suggested_drop_off")


def lane_traffic(loads: DataFrame) -> DataFrame:
    """Return the load count and total tons per lowercased lane."""
    return aggregate(loads, BY_LANE, "count(*) AS loads", TONS_SUM)


def suggest_lanes(
    loads: DataFrame, rates: DataFrame, max_distance: int = 2
) -> DataFrame:
    """For each lane without a rate, suggest the closest rated lane within `max_distance` edits, if any.

    Edit distance is computed per site rather than per lane, so a site shared by many lanes is compared only once.
    """
    rated = rates.selectExpr(*BY_LANE).distinct()
    unrated = materialize(lookup(lane_traffic(loads), rated, SITES, "left_anti"))
    sites_expr = f"explode(array({', '.join(SITES)})) AS text"
    site_matches = materialize(
        edit_distance_join(
            unrated.selectExpr(sites_expr), rated.selectExpr(sites_expr), max_distance
        )
    )

    pick_ups, drop_offs = (
        site_matches.toDF(site, f"suggested_{site}", f"{site}_edits") for site in SITES
    )
    # Explode the allowed pick-up distances into a join key so the combined distance stays within max_distance.
    drop_offs = drop_offs.selectExpr(
        "*", f"explode(sequence(0, {max_distance} - drop_off_edits)) AS pick_up_edits"
    )
    candidates = lookup(unrated, pick_ups, ["pick_up"], "inner", spread_by="drop_off")
    candidates = lookup(
        candidates,
        drop_offs,
        ["drop_off", "pick_up_edits"],
        "inner",
        spread_by="pick_up",
        growth=max_distance + 1,
    )
    nearest = aggregate(
        lookup(
            candidates,
            rated.toDF(*SUGGESTED_SITES),
            SUGGESTED_SITES,
            "left_semi",
            spread_by=", ".join(SITES),
        ),
        SITES,
        f"min(struct(pick_up_edits + drop_off_edits AS distance, {', '.join(SUGGESTED_SITES)})) AS nearest",
    )
    return lookup(unrated, nearest, SITES).selectExpr(
        *unrated.columns,
        *(f"nearest.{name}" for name in (*SUGGESTED_SITES, "distance")),
    )


def haul_regions(loads: DataFrame) -> DataFrame:
    """Return each site with its region (connected component) and that region's traffic totals.

    Placeholder sites such as `-` are excluded because they would connect unrelated regions.
    """
    has_valid_sites = " AND ".join(f"{site} RLIKE '[a-z0-9]'" for site in SITES)
    lanes = materialize(lane_traffic(loads)).where(has_valid_sites)
    components = connected_components(lanes.select(*SITES)).toDF("site", "component")

    # Attribute each lane's traffic to its pick-up only, to avoid double counting within a region.
    endpoints = lanes.selectExpr(
        stack_expr(
            ["site", "loads", "tons"], "pick_up, loads, tons", "drop_off, NULL, NULL"
        )
    )
    site_traffic = aggregate(endpoints, ["site"], "sum(loads) AS loads", TONS_SUM)
    members = materialize(
        lookup(site_traffic, components, ["site"]).withColumn(
            "component", coalesce("component", "site")
        )
    )
    regions = aggregate(
        members,
        ["component"],
        "min(site) AS region_site",
        "count(*) AS region_sites",
        "sum(loads) AS region_loads",
        "CAST(sum(tons) AS decimal(20,2)) AS region_tons",
    )
    site_regions = lookup(
        members.select("site", "component"),
        regions,
        ["component"],
        "inner",
        spread_by="site",
    )
    return site_regions.drop("component")
