"""Who works on issues: handovers between people, and the names that logins went by."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwell.operators import sequence


def work_handovers(transitions: DataFrame, calendar) -> DataFrame:
    """Per pair of logins: how often one follows the other on an issue, how often the work comes straight back, and the business time between.

    Each change gets the author before it from the numbering and the author
    after it by a join on the number, so that no issue's history is gathered.
    """
    known = transitions.filter(F.col("jira_login").isNotNull() & F.col("stop_time").isNotNull())
    numbered = sequence.number_transitions(sequence.drop_exact_repeats(known), carry=["jira_login"])
    following = numbered.select((F.col("id") - 1).alias("id"), F.col("issue_key").alias("_next_key"), F.col("jira_login").alias("_next_login"))
    handed = numbered.filter(F.col("prev_same_issue") & (F.col("prev_jira_login") != F.col("jira_login"))).join(following, "id", "left")
    measured = calendar.with_business_seconds(handed, "prev_stop", "stop_rounded", "_seconds")
    back = (F.col("_next_key") == F.col("issue_key")) & (F.col("_next_login") == F.col("prev_jira_login"))
    per_issue = measured.groupBy(F.col("prev_jira_login").alias("from_login"), F.col("jira_login").alias("to_login"), "issue_key").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(back).alias("_back"), F.sum("_seconds").alias("_seconds")
    )
    return per_issue.groupBy("from_login", "to_login").agg(
        F.sum("_n").alias("n_handovers"),
        F.count(F.lit(1)).alias("n_issues"),
        F.sum("_back").alias("n_returned"),
        F.sum("_seconds").alias("business_seconds"),
    )


def author_name_history(transitions: DataFrame) -> DataFrame:
    """The display names of each login with the periods in which it went by them.

    A name that returns after another begins a new period. Rows are compared
    with the one before them in a global sort, so that a busy login is spread
    over many tasks; only the changes of name are then gathered per login.
    """
    named = transitions.select("jira_login", "stop_time", "person_name").dropna().distinct()
    # the numbering orders the rows of each key by time
    numbered = sequence.number_transitions(named.withColumnRenamed("jira_login", "issue_key"), ties=["person_name"], carry=["person_name"])
    same = F.col("prev_same_issue") & (F.col("prev_person_name") == F.col("person_name"))
    changes = numbered.filter(~F.coalesce(same, F.lit(False)))
    login = Window.partitionBy("issue_key").orderBy("id")
    return changes.select(
        F.col("issue_key").alias("jira_login"),
        F.row_number().over(login).cast("long").alias("period_no"),
        "person_name",
        F.col("stop_time").alias("valid_from"),
        F.lead("stop_time").over(login).alias("valid_to"),
    )
