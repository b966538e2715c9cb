"""Loading feed days anew, so that revisions and late events reach every layer."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismart.operators.days import fully_landed_days
from seismart.plans import core
from seismart.plans.ingest import IngestPlan, clashes_after, load_in_order
from seismart.plans.warehouse import CORE_TABLES, MART_TABLES, Warehouse


def restate(
    warehouse: Warehouse,
    requests: DataFrame,
    lines: DataFrame,
    places: DataFrame | None = None,
    days: Iterable | None = None,
) -> list:
    """Replace the staged rows of feed days by their latest landed files; returns the days replaced.

    Days (by default every requested one) are checked like pending days, in
    date order, each against staging as the earlier days left it and without
    its own rows. A day that passes is replaced whole. One that does not, or is
    empty or not fully landed, keeps its rows, and the report of rejected days
    says why.

    With ``places``, the star schema and the marts of the replaced days are
    built anew. All tables change in one step: a reader sees every day all old or
    all new, and after a stop every day is as it was.
    """
    staging = warehouse.staging()
    plan = IngestPlan(requests, lines, staging.limit(0), days)
    links = plan.shared_ids(staging)
    replaced = load_in_order([r[0] for r in plan.loadable_days().collect()], links)

    found = plan.violations().unionByName(plan.key_rows(clashes_after(links, replaced)))
    landed = F.broadcast(fully_landed_days(requests).withColumnRenamed("day", "feed_date"))
    warehouse.write_rejected(found.join(landed, "feed_date", "left_semi").distinct())
    if not replaced:
        return []
    with warehouse.one_step():
        warehouse.clear_days(replaced, (*CORE_TABLES, *MART_TABLES))
        warehouse.write_days(plan.rows_of(replaced), "raw_earthquakes")
        if places is not None:
            core.build_star(warehouse, places, replaced)
            core.publish_marts(warehouse, replaced)
    if places is not None and not warehouse.history().isEmpty():
        core.publish_history(warehouse, replaced)
    return replaced
