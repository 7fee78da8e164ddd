"""Stays: the time each transition measures, in its from-status.

A transition ends a stay that began, by the first rule that matches:

* ``self``: from New to New, the stay is empty and starts at the row's own stop;
* ``created``: from New to any other non-null status, at the issue's creation;
* ``previous``: otherwise at the rounded stop of the previous numbered row of
  the same issue (``scope="issue"``) or of the whole numbering
  (``scope="global"``, the unscoped rule of the legacy monthly report);
* ``first``: in issue scope, an issue's first row that matches no earlier rule
  starts at the issue's creation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwell import statuses as st

INTERVAL_COLUMNS = (
    "id",
    "issue_key",
    "jira_login",
    "person_name",
    "start_time",
    "stop_time",
    "from_status",
    "to_status",
)


def start_rule(scope: str = "issue") -> Column:
    """Name of the start rule that applies to a numbered transition."""
    frm, to = F.col("from_status"), F.col("to_status")
    new = F.lit(st.NEW)
    rule = F.when((frm == new) & (to == new), F.lit("self")).when((frm == new) & to.isNotNull(), F.lit("created"))
    if scope == "global":
        return rule.otherwise(F.lit("previous"))
    if scope != "issue":
        raise ValueError(f"scope must be 'issue' or 'global', not {scope!r}")
    return rule.when(F.col("prev_same_issue"), F.lit("previous")).otherwise(F.lit("first"))


def start_time(scope: str = "issue") -> Column:
    """Start of the stay under ``scope``; see the module docstring."""
    rule = start_rule(scope)
    return (
        F.when(rule == "self", F.col("stop_rounded"))
        .when(rule.isin("created", "first"), F.col("create_date"))
        .otherwise(F.col("prev_stop"))
    )


def status_intervals(numbered: DataFrame, scope: str = "issue") -> DataFrame:
    """Stays from numbered transitions (see ``number_transitions``).

    Keeps the numbering's helper columns and replaces ``stop_time`` by its
    rounded value; ``start_rule`` names the rule that applied.
    """
    return numbered.select(
        "*",
        start_rule(scope).alias("start_rule"),
        start_time(scope).alias("start_time"),
    ).withColumn("stop_time", F.col("stop_rounded"))
