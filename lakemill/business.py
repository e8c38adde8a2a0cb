"""Status codes, thresholds and default dates shared across jobs."""

from datetime import datetime

# Default as-of time for reports.
REPORT_DATE = datetime(2025, 7, 1)

# Cutoff that replays and audits use to split the lake's history into already loaded and pending rows.
REPLAY_CUTOFF = datetime(2025, 1, 1)

# Production orders are open up to this status.
LAST_OPEN_ORDER_STATUS = 70

# Operations are open up to status 5, blocked at 6 and finished from 7 on; up to 50 they still hold stock.
LAST_OPEN_OPERATION_STATUS = 5
FIRST_FINISHED_OPERATION_STATUS = 7
LAST_STOCK_HOLDING_OPERATION_STATUS = 50

# Sales and purchase orders are open below these statuses.
FIRST_CLOSED_SALES_STATUS = 30
FIRST_CLOSED_PURCHASE_STATUS = 25

# Status of an approved BOM, and the code prefix of sales-only items.
APPROVED_BOM_STATUS = 20
SALES_ITEM_PREFIX = "SLS"

# Planned-order line type that represents demand.
PLANNED_DEMAND_KIND = 2

# Defaults for a missing operation number and a missing work centre.
DEFAULT_OPERATION = 10
UNASSIGNED_WORK_CENTRE = "999"

MAIN_WAREHOUSE = "1"

# Purchase invoice type and earliest fiscal years included in reports.
PURCHASE_INVOICE_TYPE = "F02"
FIRST_PURCHASE_INVOICE_YEAR = 2021
FIRST_SALES_INVOICE_YEAR = 2020
