"""Report registry and report argument parsing for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame

from lakemill.bom import analysis
from lakemill.functions.times import utc_now
from lakemill.loading import bookings, columns, partial_updates, staging
from lakemill.models import demand, late_delivery, operation_hours, unusual_bookings
from lakemill.quality import increments, keys, profiles, reconciliation
from lakemill.reports import capacity, finance, sales, shop_floor, supply

Report = Callable[..., DataFrame]

REPORTS: dict[str, Report] = {
    report.__name__: report
    for report in (
        analysis.bom_cycles,
        analysis.bom_explosion,
        analysis.bom_lead_times,
        analysis.bom_low_level_codes,
        analysis.bom_weight_rollup,
        analysis.bom_where_used,
        analysis.multilevel_net_requirements,
        bookings.load_fetched_bookings,
        bookings.shift_text_times,
        capacity.finite_capacity_schedule,
        columns.drop_duplicate_columns,
        columns.fetched_schema_drift,
        demand.forecast_monthly_demand,
        finance.purchase_invoice_match,
        finance.receivables_ageing,
        finance.supplier_spend_rollup,
        increments.closed_orders_still_planned,
        increments.high_water_marks,
        increments.late_rows_missed,
        increments.merge_change_set,
        keys.case_blind_key_collisions,
        keys.orphan_references,
        keys.source_key_audit,
        late_delivery.predict_late_delivery,
        operation_hours.predict_operation_hours,
        partial_updates.upsert_fetched_items,
        profiles.approx_hot_keys,
        profiles.approx_landing_delay_quantiles,
        profiles.approx_source_profile,
        reconciliation.deleted_at_source,
        sales.address_city_lookup,
        sales.allocate_stock_to_backlog,
        sales.order_delivery_terms,
        sales.sales_order_history,
        sales.sales_price_at_order_time,
        shop_floor.overlapping_bookings,
        shop_floor.planned_versus_booked_hours,
        shop_floor.work_centre_weekly_load,
        staging.stage_rows_as_text,
        supply.material_shortages,
        supply.peg_supply_to_orders,
        supply.projected_stock,
        unusual_bookings.flag_unusual_bookings,
    )
}

# Parsers keyed by the type of a parameter's default value. Durations are given in days.
_ARGUMENT_PARSERS: dict[type, Callable[[str], Any]] = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: lambda days: timedelta(days=float(days)),
}


def parse_report_arguments(
    report: Report, assignments: Iterable[str], target_dir: str
) -> dict[str, Any]:
    """Parse `name=value` strings into keyword arguments for a report. `now` defaults to the current UTC time."""
    parameters = inspect.signature(report).parameters
    kwargs = {
        name: value
        for name, value in (("target_dir", target_dir), ("now", utc_now()))
        if name in parameters
    }
    parsers = {
        name: _ARGUMENT_PARSERS.get(type(parameter.default))
        for name, parameter in parameters.items()
    }
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if not parsers.get(name):
            supported_names = (
                ", ".join(name for name in parsers if parsers[name]) or "nothing"
            )
            raise SystemExit(
                f"{report.__name__} cannot be given {name!r}; it takes {supported_names}."
            )
        kwargs[name] = parsers[name](raw_value)
    return kwargs
