"""dwell: time-in-status reporting for issue-tracker histories on Apache Spark.

The library turns tracker changelogs into status transitions, measures how long
each issue stayed in each status (wall-clock and business hours under a holiday
calendar), classifies the transitions and publishes monthly reports.

Layout:
  functions/  Column -> Column helpers (time rounding, parsing, formatting, labels)
  sources/    readers: staged tables, search-response JSON pages, staged CSV lines
  sinks/      writers: staging CSV, monthly tables, the Windows-1251 export, landing
  operators/  DataFrame -> DataFrame building blocks (numbering, stays, calendar, report)
  plans/      jobs that bind a folder of tables to the operators
  streaming/  Structured Streaming ingest of search pages
"""

__all__ = ["runtime", "schemas", "statuses"]
