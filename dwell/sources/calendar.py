"""The built-in holiday calendar of the monthly report (2020 to 2023).

Callers normally pass their own ``day_overrides`` table; this is the default
when they have none.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dwell import schemas

# Days off that fall on a weekday rule's working day (or on a weekend, where they
# change nothing), 2020 to 2023, as the monthly report has always used them.
DAYS_OFF = """
2020-01-01 2020-01-02 2020-01-03 2020-01-04 2020-01-05 2020-01-06 2020-01-07 2020-01-08
2020-02-24 2020-03-09 2020-05-01 2020-05-04 2020-05-05 2020-05-08 2020-05-11 2020-06-12
2020-10-04
2021-01-01 2021-01-02 2021-01-03 2021-01-04 2021-01-05 2021-01-06 2021-01-07 2021-01-08
2021-02-23 2021-03-08 2021-05-01 2021-05-07 2021-06-12 2021-11-04
2022-01-01 2022-01-02 2022-01-03 2022-01-04 2022-01-05 2022-01-06 2022-01-07 2022-01-08
2022-01-09 2022-02-23 2022-03-07 2022-03-08 2022-05-01 2022-05-02 2022-05-03 2022-05-09
2022-05-10 2022-06-13 2022-11-04
2023-01-01 2023-01-02 2023-01-03 2023-01-04 2023-01-05 2023-01-06 2023-01-07 2023-01-08
2023-02-23 2023-02-24 2023-03-08 2023-05-01 2023-05-08 2023-05-09 2023-06-12 2023-11-06
"""

# Working days that fall on a weekend.
WORKING_DAYS = """
2022-03-05
"""


def _dates(text: str) -> list[dt.date]:
    return [dt.date.fromisoformat(t) for t in text.split()]


def default_overrides(spark: SparkSession) -> DataFrame:
    """The built-in calendar as a ``(day, is_working)`` table of 67 rows."""
    rows = [(d, False) for d in _dates(DAYS_OFF)] + [(d, True) for d in _dates(WORKING_DAYS)]
    return spark.createDataFrame(rows, schemas.OVERRIDES)
