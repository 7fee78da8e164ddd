"""Declared schemas of every table the library reads. Readers never infer."""

from pyspark.sql import types as T

S = T.StringType()
TS_NTZ = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRANSITIONS = _struct(
    ("issue_key", S),
    ("stop_time", TS_NTZ),
    ("jira_login", S),
    ("person_name", S),
    ("from_status", S),
    ("to_status", S),
)
TRANSITION_COLUMNS = [f.name for f in TRANSITIONS.fields]

CREATES = _struct(("issue_key", S), ("create_date", TS_NTZ))

OVERRIDES = _struct(("day", T.DateType()), ("is_working", T.BooleanType()))

STATUS_CLASSES = _struct(("status", S), ("minstr_stat", S), ("work_stat", S))

REPORT = _struct(
    ("id", T.LongType()),
    ("issue_key", S),
    ("person_name", S),
    ("start_time", S),
    ("status", S),
    ("stop_time", S),
    ("return_check", S),
    ("close_date", T.DateType()),
    ("wrk_t_minstr", T.LongType()),
    ("minstr_stat", S),
    ("wrk_t_all", T.LongType()),
    ("work_stat", S),
)

ISSUE_INDEX = _struct(
    ("issue_id", T.LongType()),
    ("issue_key", S),
    ("project", S),
    ("issuetype", S),
    ("status", S),
    ("summary", S),
    ("reporter", S),
    ("labels", T.ArrayType(S)),
    ("components", T.ArrayType(S)),
    ("created", TS_NTZ),
    ("resolutiondate", TS_NTZ),
)

SEARCH_PAGES = _struct(
    ("page_id", T.LongType()),
    ("batch_id", T.LongType()),
    ("fetched_at", T.TimestampType()),
    ("body", S),
)

STAGED_CSV = _struct(
    ("line_id", T.LongType()),
    ("file_name", S),
    ("line_no", T.LongType()),
    ("line", S),
)

# One issue of a search response as the tracker returns it, reduced to the paths the jobs read.
CHANGE_ITEM = _struct(("field", S), ("fromString", S), ("toString", S))
AUTHOR = _struct(("key", S), ("displayName", S), ("active", S))
HISTORY = _struct(
    ("id", S),
    ("created", S),
    ("author", AUTHOR),
    ("items", T.ArrayType(CHANGE_ITEM)),
)
ISSUE = _struct(
    ("id", S),
    ("key", S),
    ("fields", _struct(("created", S))),
    ("changelog", _struct(("histories", T.ArrayType(HISTORY)))),
)

# The fields the monthly download requests, besides the issue key itself.
REQUESTED_FIELDS = (
    "customfield_10005",
    "summary",
    "reporter",
    "status",
    "created",
    "resolutiondate",
    "customfield_10526",
    "customfield_10011",
    "components",
    "customfield_10010",
    "customfield_11120",
    "customfield_16702",
    "customfield_16609",
)

# The same issue with every requested field and the histories kept as raw JSON text.
ISSUE_RAW_FIELDS = _struct(
    ("key", S),
    ("fields", _struct(*[(f, S) for f in REQUESTED_FIELDS])),
    ("changelog", _struct(("histories", S))),
)
