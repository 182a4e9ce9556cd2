"""Default parameters of the nightly run (each job accepts overrides)."""

from datetime import date, datetime

RUN_AS_OF = datetime(2025, 7, 1, 6, 0, 0)
SOURCE_SYSTEM = "warehouse"

# Business period of the sales data, both days included.
PERIOD_START = date(2024, 1, 1)
PERIOD_END = date(2025, 6, 30)

SALES_JOB = "load_sales_daily"
INCREMENTAL_AS_OF = datetime(2025, 6, 15, 5, 0, 0)
INVENTORY_RUN_DATE = date(2025, 6, 15)
SUMMARY_AS_OF = datetime(2025, 6, 30, 0, 0, 0)
FIRST_LOAD_DATE = date(2024, 1, 1)
PRODUCT_RUN_DATE = date(2025, 6, 1)
SUPPLIER_RUN_DATE = date(2025, 4, 1)
CLEANSE_RUN_DATE = date(2025, 6, 1)
POINT_IN_TIME = date(2024, 11, 15)
KEY_START = 1000
RERUN_LOAD_DAY = date(2025, 3, 10)
COVER_START = date(2025, 6, 1)
COVER_END = date(2025, 6, 30)
REFRESH_WINDOW = (datetime(2025, 6, 14, 5, 0, 0), datetime(2025, 6, 15, 5, 0, 0))
CHANGE_CUTOFFS = [datetime(2025, 6, 1), datetime(2025, 7, 1), datetime(2025, 8, 1)]
SAMPLE_RATE = 0.01
FREQUENT_SHARE = 0.01
LATE_FEED_DATE = date(2024, 9, 1)
KEYED_UNTIL = [date(2025, 6, 1), None]
LOWER_IS_BETTER = ("customer_email_repeats",)
CLASS_LIMITS = (80, 95)
NIGHTS_PER_RUN = 200
FORECAST_MONTH = date(2025, 6, 1)
