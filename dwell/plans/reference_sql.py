"""DuckDB statements that state what some jobs return, used to test them.

Each statement reads the staged tables as views under their own names
(``status_rows``, ``created_rows``, ``day_overrides``, ``status_classes``,
``issue_index``). Business time is computed day by day here, independently of
the closed form the library uses.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of the statement ``<name>.sql`` stored beside the jobs."""
    return resources.files("dwell.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")


_NUMBERED = """
distinct_rows AS (SELECT DISTINCT * FROM status_rows),
numbered AS (
  SELECT row_number() OVER (ORDER BY issue_key ASC NULLS LAST, stop_time ASC NULLS LAST,
           jira_login ASC NULLS LAST, person_name ASC NULLS LAST,
           from_status ASC NULLS LAST, to_status ASC NULLS LAST) AS id, *,
         date_trunc('second', stop_time + INTERVAL 500 MILLISECOND) AS stop_r
  FROM distinct_rows)"""

_STAYS = _NUMBERED + """,
creates AS (SELECT issue_key, min(create_date) AS create_date FROM created_rows GROUP BY issue_key),
prev AS (
  SELECT n.*, c.create_date,
         lag(n.stop_r) OVER (PARTITION BY n.issue_key ORDER BY n.id) AS prev_stop,
         lag(n.id) OVER (PARTITION BY n.issue_key ORDER BY n.id) AS prev_id,
         lag(n.stop_r) OVER (ORDER BY n.id) AS prev_stop_global
  FROM numbered n LEFT JOIN creates c ON c.issue_key = n.issue_key),
stays AS (
  SELECT id, issue_key, jira_login, person_name, from_status, to_status, stop_r AS stop_time, create_date,
         CASE WHEN prev_id IS NOT NULL THEN prev_stop END AS previous_stop,
         CASE WHEN from_status = 'Новая' AND to_status = 'Новая' THEN 'self'
              WHEN from_status = 'Новая' AND to_status IS NOT NULL THEN 'created'
              WHEN prev_id IS NOT NULL THEN 'previous' ELSE 'first' END AS start_rule,
         CASE WHEN from_status = 'Новая' AND to_status = 'Новая' THEN stop_r
              WHEN from_status = 'Новая' AND to_status IS NOT NULL THEN create_date
              WHEN prev_id IS NOT NULL THEN prev_stop
              ELSE create_date END AS start_time,
         CASE WHEN from_status = 'Новая' AND to_status = 'Новая' THEN stop_r
              WHEN from_status = 'Новая' AND to_status IS NOT NULL THEN create_date
              ELSE prev_stop_global END AS start_global
  FROM prev)"""

_CALENDAR = """
overrides AS (
  SELECT day, bool_or(is_working) AS is_working FROM day_overrides
  WHERE is_working IS NOT NULL GROUP BY day)"""

_MEASURED = _STAYS + "," + _CALENDAR + """,
span_days AS (
  SELECT s.id, CAST(g.d AS DATE) AS d
  FROM stays s, LATERAL (SELECT unnest(generate_series(CAST(s.start_time AS DATE),
                                                       CAST(s.stop_time AS DATE), INTERVAL 1 DAY)) AS d) g
  WHERE s.start_time IS NOT NULL AND s.stop_time IS NOT NULL
    AND CAST(s.start_time AS DATE) <= CAST(s.stop_time AS DATE)),
working AS (
  SELECT sd.id, sd.d FROM span_days sd LEFT JOIN overrides o ON o.day = sd.d
  WHERE coalesce(o.is_working, isodow(sd.d) < 6)),
per_stay AS (SELECT id, count(*) AS n, min(d) AS first_d, max(d) AS last_d FROM working GROUP BY id),
trims AS (
  SELECT s.*, p.n, p.first_d, p.last_d,
    CASE WHEN p.first_d = CAST(s.start_time AS DATE)
         THEN least(greatest(CAST(epoch(s.start_time - CAST(CAST(s.start_time AS DATE) AS TIMESTAMP)) AS BIGINT) - 32400, 0), 32400)
         ELSE 0 END AS head_seconds,
    CASE WHEN p.last_d = CAST(s.stop_time AS DATE)
         THEN 32400 - least(greatest(CAST(epoch(s.stop_time - CAST(CAST(s.stop_time AS DATE) AS TIMESTAMP)) AS BIGINT) - 32400, 0), 32400)
         ELSE 0 END AS tail_seconds
  FROM stays s LEFT JOIN per_stay p ON p.id = s.id),
measured AS (
  SELECT *,
    CAST(CASE WHEN start_time IS NULL OR stop_time IS NULL OR n IS NULL THEN 0
              ELSE 32400 * n - head_seconds - tail_seconds END AS BIGINT) AS business_seconds,
    CAST(epoch(stop_time) - epoch(start_time) AS BIGINT) AS elapsed_seconds
  FROM trims)"""

_REPORT_ROWS = _MEASURED + """,
report_rows AS (
  SELECT m.id, m.issue_key, m.person_name, m.start_time, m.stop_time,
         m.from_status || ' - ' || m.to_status AS status,
         CASE WHEN m.from_status = 'Выполнено' AND m.to_status = 'Возвращено' THEN '1' ELSE '0' END AS return_check,
         CASE WHEN m.to_status = 'Закрыто' THEN CAST(m.stop_time AS DATE) END AS close_date,
         m.business_seconds AS wrk_t_minstr, m.elapsed_seconds AS wrk_t_all
  FROM measured m),
classified AS (
  SELECT r.*, c.minstr_stat, c.work_stat FROM report_rows r JOIN status_classes c ON c.status = r.status)"""

TRANSITION_ID = f"WITH {_NUMBERED} SELECT id, issue_key, stop_time, jira_login, person_name, from_status, to_status FROM numbered"

DEDUPE_TRANSITIONS = "SELECT DISTINCT * FROM status_rows"

EARLIEST_CREATES = "SELECT issue_key, min(create_date) AS create_date FROM created_rows GROUP BY issue_key"

STATUS_INTERVALS = f"""WITH {_STAYS}
SELECT id, issue_key, jira_login, person_name, start_time, stop_time, from_status, to_status FROM stays"""

PREVIOUS_TRANSITION = f"WITH {_STAYS} SELECT id, issue_key, previous_stop FROM stays"

JOIN_CREATE_DATE = f"WITH {_STAYS} SELECT id, issue_key, create_date FROM stays"

INTERVAL_START = f"WITH {_STAYS} SELECT id, start_rule, start_time FROM stays"

ELAPSED_TIME = f"WITH {_STAYS} SELECT id, CAST(epoch(stop_time) - epoch(start_time) AS BIGINT) AS elapsed_seconds FROM stays"

SCOPE_START_DIFFERENCES = f"""WITH {_STAYS}
SELECT id, issue_key, start_time AS start_issue, start_global FROM stays
WHERE start_time IS DISTINCT FROM start_global"""

BUSINESS_TIME = f"WITH {_MEASURED} SELECT id, business_seconds FROM measured"

WORKING_DAY_COUNT = f"WITH {_MEASURED} SELECT id, CAST(coalesce(n, 0) AS BIGINT) AS n_working_days FROM measured"

WORKING_DAY_BOUNDS = f"WITH {_MEASURED} SELECT id, first_d AS first_day, last_d AS last_day FROM measured"

HEAD_TRIM = f"""WITH {_MEASURED}, heads AS (
  SELECT s.id,
    CASE WHEN s.start_time IS NOT NULL AND s.stop_time IS NOT NULL
              AND CAST(s.start_time AS DATE) <= CAST(s.stop_time AS DATE)
              AND coalesce(o.is_working, isodow(CAST(s.start_time AS DATE)) < 6)
         THEN least(greatest(CAST(epoch(s.start_time - CAST(CAST(s.start_time AS DATE) AS TIMESTAMP)) AS BIGINT) - 32400, 0), 32400)
         ELSE 0 END AS head_seconds
  FROM stays s LEFT JOIN overrides o ON o.day = CAST(s.start_time AS DATE))
SELECT id, CAST(head_seconds AS BIGINT) AS head_seconds FROM heads"""

TAIL_TRIM = f"""WITH {_MEASURED}, tails AS (
  SELECT s.id,
    CASE WHEN s.start_time IS NOT NULL AND s.stop_time IS NOT NULL
              AND CAST(s.start_time AS DATE) <= CAST(s.stop_time AS DATE)
              AND coalesce(o.is_working, isodow(CAST(s.stop_time AS DATE)) < 6)
         THEN 32400 - least(greatest(CAST(epoch(s.stop_time - CAST(CAST(s.stop_time AS DATE) AS TIMESTAMP)) AS BIGINT) - 32400, 0), 32400)
         ELSE 0 END AS tail_seconds
  FROM stays s LEFT JOIN overrides o ON o.day = CAST(s.stop_time AS DATE))
SELECT id, CAST(tail_seconds AS BIGINT) AS tail_seconds FROM tails"""

REPORT_COLUMNS = f"""WITH {_REPORT_ROWS}
SELECT id, issue_key, person_name, strftime(start_time, '%Y-%m-%d %H:%M:%S') AS start_time, status,
       strftime(stop_time, '%Y-%m-%d %H:%M:%S') AS stop_time, return_check, close_date, wrk_t_minstr, wrk_t_all
FROM report_rows"""

STATUS_TIME_REPORT_GLOBAL = (
    "WITH "
    + _REPORT_ROWS.replace(
        "WHEN prev_id IS NOT NULL THEN prev_stop\n              ELSE create_date END AS start_time",
        "ELSE prev_stop_global END AS start_time",
    )
    + """
SELECT id, issue_key, person_name, strftime(start_time, '%Y-%m-%d %H:%M:%S') AS start_time, status,
       strftime(stop_time, '%Y-%m-%d %H:%M:%S') AS stop_time, return_check, close_date, wrk_t_minstr,
       minstr_stat, wrk_t_all, work_stat
FROM classified"""
)

DATE_SERIES = f"""WITH {_MEASURED}
SELECT id, d AS day FROM span_days"""

EXPAND_WORKING_DAYS = f"""WITH {_MEASURED}
SELECT id, d AS day FROM working
UNION ALL
SELECT id, CAST(NULL AS DATE) AS day FROM measured WHERE n IS NULL"""

ISSUE_STATUS_TOTALS = f"""WITH {_MEASURED}
SELECT issue_key, from_status, count(*) AS n_stays, CAST(sum(business_seconds) AS BIGINT) AS business_seconds,
       CAST(sum(elapsed_seconds) AS BIGINT) AS elapsed_seconds
FROM measured GROUP BY issue_key, from_status"""

PERSON_MONTH_TOTALS = f"""WITH {_REPORT_ROWS}
SELECT person_name, CAST(date_trunc('month', stop_time) AS DATE) AS month, count(*) AS n_rows,
       CAST(sum(CASE WHEN return_check = '1' THEN 1 ELSE 0 END) AS BIGINT) AS n_returns,
       CAST(sum(wrk_t_minstr) AS BIGINT) AS business_seconds, CAST(sum(wrk_t_all) AS BIGINT) AS elapsed_seconds
FROM classified GROUP BY ALL"""

STATUS_CLASS_TOTALS = f"""WITH {_REPORT_ROWS}
SELECT CAST(date_trunc('month', stop_time) AS DATE) AS month, minstr_stat, work_stat, count(*) AS n_rows,
       CAST(sum(wrk_t_minstr) AS BIGINT) AS business_seconds, CAST(sum(wrk_t_all) AS BIGINT) AS elapsed_seconds
FROM classified GROUP BY ALL"""

REVERSED_STAYS = f"""WITH {_MEASURED}
SELECT id, issue_key, start_time, stop_time, elapsed_seconds, business_seconds FROM measured
WHERE start_time IS NOT NULL AND stop_time IS NOT NULL AND stop_time < start_time"""

UNMAPPED_STATUS_LABELS = """
WITH labelled AS (SELECT DISTINCT * FROM status_rows)
SELECT from_status || ' - ' || to_status AS status, count(*) AS n_rows, count(DISTINCT issue_key) AS n_issues
FROM labelled l
WHERE from_status || ' - ' || to_status IS NULL
   OR NOT EXISTS (SELECT 1 FROM status_classes c WHERE c.status = l.from_status || ' - ' || l.to_status)
GROUP BY 1"""

CONFLICTING_CREATES = """
SELECT issue_key, count(*) AS n_rows, count(DISTINCT create_date) AS n_distinct,
       min(create_date) AS earliest, max(create_date) AS latest
FROM created_rows GROUP BY issue_key HAVING count(DISTINCT create_date) >= 2"""

TRANSITIONS_WITHOUT_CREATES = """
SELECT s.issue_key, count(*) AS n_rows,
       bool_or(EXISTS (SELECT 1 FROM created_rows c WHERE c.issue_key = s.issue_key)) AS has_key_row
FROM status_rows s
WHERE NOT EXISTS (SELECT 1 FROM created_rows c WHERE c.issue_key = s.issue_key AND c.create_date IS NOT NULL)
GROUP BY s.issue_key"""

CALENDAR_OVERRIDES = f"WITH {_CALENDAR} SELECT day, is_working FROM overrides"

OVERRIDE_DEFAULT = """
SELECT DISTINCT day, is_working, coalesce(is_working, isodow(day) < 6) AS effective FROM day_overrides"""

_DATES = """
dates AS (SELECT DISTINCT CAST(date_trunc('second', stop_time + INTERVAL 500 MILLISECOND) AS DATE) AS day
          FROM status_rows WHERE stop_time IS NOT NULL)"""

IS_WORKING_DAY = f"""WITH {_DATES}, {_CALENDAR}
SELECT d.day, coalesce(o.is_working, isodow(d.day) < 6) AS is_working FROM dates d LEFT JOIN overrides o ON o.day = d.day"""

JOIN_OVERRIDES = f"""WITH {_DATES}, {_CALENDAR}
SELECT d.day, o.is_working FROM dates d LEFT JOIN overrides o ON o.day = d.day"""

ISO_WEEKDAY = f"""WITH {_DATES}
SELECT day, CAST(isodow(day) AS INTEGER) AS iso_weekday, isodow(day) >= 6 AS is_weekend FROM dates"""

ROUND_TO_SECOND = """
SELECT issue_key, stop_time, date_trunc('second', stop_time + INTERVAL 500 MILLISECOND) AS rounded FROM status_rows"""

CLOSE_DATE = """
SELECT issue_key, stop_time, to_status,
       CASE WHEN to_status = 'Закрыто' THEN CAST(date_trunc('second', stop_time + INTERVAL 500 MILLISECOND) AS DATE) END AS close_date
FROM status_rows"""

RETURN_FLAG = """
SELECT issue_key, stop_time, from_status, to_status,
       CASE WHEN from_status = 'Выполнено' AND to_status = 'Возвращено' THEN '1' ELSE '0' END AS return_check
FROM status_rows"""

TRANSITION_LABEL = "SELECT issue_key, stop_time, from_status || ' - ' || to_status AS status FROM status_rows"

FILTER_PROJECTS = "SELECT issue_id, issue_key, project FROM issue_index WHERE project IN ('SUPP', 'MPDOM')"

FILTER_ISSUE_TYPE = """
SELECT issue_id, issue_key, issuetype FROM issue_index WHERE issuetype IS NULL OR issuetype <> 'Sub-task'"""

FILTER_SAVED = """
SELECT issue_id, issue_key FROM issue_index WHERE NOT coalesce(list_contains(labels, 'тест'), false)"""

CLOSED_IN_PERIOD = """
SELECT issue_id, issue_key FROM issue_index i
WHERE EXISTS (SELECT 1 FROM status_rows s WHERE s.issue_key = i.issue_key AND s.to_status = 'Закрыто'
              AND s.stop_time >= TIMESTAMP '2026-02-01' AND s.stop_time < TIMESTAMP '2026-03-01')"""

MONTHLY_COHORT = """
WITH picked AS (
  SELECT issue_key, issue_id, created FROM issue_index i
  WHERE project IN ('SUPP', 'MPDOM') AND (issuetype IS NULL OR issuetype <> 'Sub-task')
    AND NOT coalesce(list_contains(labels, 'тест'), false)
    AND EXISTS (SELECT 1 FROM status_rows s WHERE s.issue_key = i.issue_key AND s.to_status = 'Закрыто'
                AND s.stop_time >= TIMESTAMP '2026-02-01' AND s.stop_time < TIMESTAMP '2026-03-01'))
SELECT issue_key, issue_id, created FROM picked
ORDER BY created ASC NULLS LAST, issue_key ASC NULLS LAST, issue_id LIMIT 200000"""

OLDEST_ISSUES = """
SELECT row_number() OVER (ORDER BY created ASC NULLS LAST, issue_key ASC NULLS LAST, issue_id) AS rank, issue_key, created
FROM issue_index QUALIFY rank <= 200000"""

ISSUE_CYCLE_TIMES = f"""WITH {_STAYS}, {_CALENDAR},
closes AS (
  SELECT issue_key, min(id) AS first_id, min(CASE WHEN to_status = 'Закрыто' THEN id END) AS close_id,
         max(create_date) AS create_date
  FROM stays GROUP BY issue_key),
spans AS (
  SELECT c.issue_key, c.create_date, s.stop_time AS first_close, c.close_id - c.first_id + 1 AS n_transitions
  FROM closes c JOIN stays s ON s.id = c.close_id),
span_days AS (
  SELECT sp.issue_key, CAST(g.d AS DATE) AS d
  FROM spans sp, LATERAL (SELECT unnest(generate_series(CAST(sp.create_date AS DATE), CAST(sp.first_close AS DATE), INTERVAL 1 DAY)) AS d) g
  WHERE sp.create_date IS NOT NULL AND sp.first_close IS NOT NULL AND CAST(sp.create_date AS DATE) <= CAST(sp.first_close AS DATE)),
working AS (
  SELECT sd.issue_key, sd.d FROM span_days sd LEFT JOIN overrides o ON o.day = sd.d
  WHERE coalesce(o.is_working, isodow(sd.d) < 6)),
per AS (SELECT issue_key, count(*) AS n, min(d) AS first_d, max(d) AS last_d FROM working GROUP BY issue_key)
SELECT sp.issue_key, sp.create_date, sp.first_close, sp.n_transitions,
  CAST(CASE WHEN sp.create_date IS NULL OR sp.first_close IS NULL OR p.n IS NULL THEN 0
       ELSE 32400 * p.n
         - CASE WHEN p.first_d = CAST(sp.create_date AS DATE)
                THEN least(greatest(CAST(epoch(sp.create_date - CAST(CAST(sp.create_date AS DATE) AS TIMESTAMP)) AS BIGINT) - 32400, 0), 32400) ELSE 0 END
         - CASE WHEN p.last_d = CAST(sp.first_close AS DATE)
                THEN 32400 - least(greatest(CAST(epoch(sp.first_close - CAST(CAST(sp.first_close AS DATE) AS TIMESTAMP)) AS BIGINT) - 32400, 0), 32400) ELSE 0 END
       END AS BIGINT) AS business_seconds,
  CAST(epoch(sp.first_close) - epoch(sp.create_date) AS BIGINT) AS elapsed_seconds
FROM spans sp LEFT JOIN per p ON p.issue_key = sp.issue_key"""

_OCCURRENCES = """
readable AS (
  SELECT page_id, batch_id, fetched_at, body FROM search_pages
  WHERE CASE WHEN json_valid(body) THEN json_type(body, '$.issues') = 'ARRAY' ELSE false END),
occ AS (
  SELECT r.page_id, r.batch_id, r.fetched_at, CAST(k.i AS INTEGER) AS issue_pos,
         json_extract(r.body, '$.issues[' || k.i || ']') AS issue
  FROM readable r, LATERAL (SELECT unnest(range(CAST(json_array_length(r.body, '$.issues') AS BIGINT))) AS i) k)"""

_HISTORIES = _OCCURRENCES + """,
hist AS (
  SELECT o.page_id, o.batch_id, o.fetched_at, o.issue_pos, o.issue ->> '$.key' AS issue_key, CAST(k.i AS INTEGER) AS hist_pos,
         json_extract(o.issue, '$.changelog.histories[' || k.i || ']') AS h
  FROM occ o, LATERAL (SELECT unnest(range(CAST(coalesce(json_array_length(o.issue, '$.changelog.histories'), 0) AS BIGINT))) AS i) k),
items AS (
  SELECT h.*, CAST(k.i AS INTEGER) AS item_pos, json_extract(h.h, '$.items[' || k.i || ']') AS item
  FROM hist h, LATERAL (SELECT unnest(range(CAST(coalesce(json_array_length(h.h, '$.items'), 0) AS BIGINT))) AS i) k),
status_items AS (SELECT * FROM items WHERE item ->> '$.field' = 'status')"""

SCAN_ISSUE_JSON = f"""WITH {_OCCURRENCES}
SELECT page_id, issue_pos, TRY_CAST(issue ->> '$.id' AS BIGINT) AS issue_id, issue ->> '$.key' AS issue_key,
       issue ->> '$.fields.created' AS created,
       CAST(CASE WHEN json_type(issue, '$.changelog.histories') = 'ARRAY'
                 THEN json_array_length(issue, '$.changelog.histories') END AS INTEGER) AS n_histories
FROM occ"""

EXTRACT_CREATES = f"""WITH {_OCCURRENCES}
SELECT page_id, issue_pos, issue ->> '$.key' AS issue_key, issue ->> '$.fields.created' AS created FROM occ"""

QUARANTINE_BAD_PAGES = """
SELECT page_id, batch_id, fetched_at, CAST(length(body) AS BIGINT) AS body_chars FROM search_pages
WHERE NOT CASE WHEN json_valid(body) THEN coalesce(json_type(body, '$.issues') = 'ARRAY', false) ELSE false END"""

FLATTEN_CHANGELOG = f"""WITH {_HISTORIES},
counts AS (
  SELECT page_id, issue_pos, hist_pos, count(*) FILTER (WHERE item ->> '$.field' = 'status') AS n_status
  FROM items GROUP BY ALL)
SELECT h.page_id, h.issue_pos, h.hist_pos, h.issue_key, h.h ->> '$.id' AS history_id, h.h ->> '$.created' AS created,
       h.h ->> '$.author.key' AS author_key, h.h ->> '$.author.displayName' AS author_name,
       CAST(CASE WHEN json_type(h.h, '$.items') = 'ARRAY' THEN json_array_length(h.h, '$.items') END AS INTEGER) AS n_items,
       CAST(coalesce(c.n_status, 0) AS INTEGER) AS n_status_items
FROM hist h LEFT JOIN counts c USING (page_id, issue_pos, hist_pos)"""

JSON_PATH = f"""WITH {_HISTORIES}
SELECT page_id, issue_pos, hist_pos, h ->> '$.author.key' AS author_key, h ->> '$.author.displayName' AS author_name,
       CAST(h -> '$.author.active' AS BOOLEAN) AS author_active, h ->> '$.created' AS created
FROM hist"""

EXTRACT_STATUS_CHANGES = f"""WITH {_HISTORIES}
SELECT page_id, issue_pos, hist_pos, item_pos, issue_key, h ->> '$.created' AS created,
       h ->> '$.author.key' AS author_key, h ->> '$.author.displayName' AS author_name,
       item ->> '$.fromString' AS from_string, item ->> '$.toString' AS to_string
FROM status_items"""

_WALL_CLOCK = "TRY_CAST(regexp_replace(h ->> '$.created', '[+-][0-9]{{4}}$', '') AS TIMESTAMP)"

CHANGELOG_TO_TABLES = f"""WITH {_HISTORIES}
SELECT page_id, issue_pos, hist_pos, item_pos, issue_key, {_WALL_CLOCK.format()} AS stop_time,
       h ->> '$.author.key' AS jira_login, h ->> '$.author.displayName' AS person_name,
       item ->> '$.fromString' AS from_status, item ->> '$.toString' AS to_status
FROM status_items"""

MERGE_ISSUE_SNAPSHOTS = f"""WITH {_OCCURRENCES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY issue ->> '$.key' ORDER BY fetched_at DESC, page_id DESC) AS rk FROM occ),
newest AS (SELECT * FROM ranked WHERE rk = 1),
hist_items AS (
  SELECT n.page_id, n.issue_pos, json_extract(n.issue, '$.changelog.histories[' || k.i || ']') AS h
  FROM newest n, LATERAL (SELECT unnest(range(CAST(coalesce(json_array_length(n.issue, '$.changelog.histories'), 0) AS BIGINT))) AS i) k),
status_counts AS (
  SELECT hi.page_id, hi.issue_pos, count(*) AS n
  FROM hist_items hi, LATERAL (SELECT unnest(range(CAST(coalesce(json_array_length(hi.h, '$.items'), 0) AS BIGINT))) AS i) k
  WHERE json_extract(hi.h, '$.items[' || k.i || ']') ->> '$.field' = 'status'
  GROUP BY ALL)
SELECT n.issue ->> '$.key' AS issue_key, TRY_CAST(n.issue ->> '$.id' AS BIGINT) AS issue_id, n.page_id, n.batch_id, n.fetched_at,
       n.issue ->> '$.fields.created' AS created,
       CAST(CASE WHEN json_type(n.issue, '$.changelog.histories') = 'ARRAY'
                 THEN json_array_length(n.issue, '$.changelog.histories') END AS INTEGER) AS n_histories,
       CAST(coalesce(s.n, 0) AS INTEGER) AS n_status_items
FROM newest n LEFT JOIN status_counts s ON s.page_id = n.page_id AND s.issue_pos = n.issue_pos"""

LATE_TRANSITIONS = f"""WITH {_HISTORIES},
items_seen AS (
  SELECT issue_key, h ->> '$.id' AS history_id, item_pos, {_WALL_CLOCK.format()} AS stop_time, fetched_at
  FROM status_items),
firsts AS (
  SELECT issue_key, history_id, item_pos, min(stop_time) AS stop_time, min(fetched_at) AS first_fetched_at
  FROM items_seen GROUP BY ALL)
SELECT issue_key, history_id, item_pos, stop_time, first_fetched_at,
       CAST(date_trunc('month', stop_time) AS DATE) AS stop_month
FROM firsts
WHERE stop_time IS NOT NULL
  AND first_fetched_at >= CAST(CAST(date_trunc('month', stop_time) + INTERVAL 2 MONTH AS DATE) AS TIMESTAMP) AT TIME ZONE 'UTC'"""

AUTHOR_HOUR_PROFILE = f"""WITH {_CALENDAR},
t AS (
  SELECT jira_login, date_trunc('second', stop_time + INTERVAL 500 MILLISECOND) AS t FROM status_rows
  WHERE jira_login IS NOT NULL AND stop_time IS NOT NULL)
SELECT jira_login, CAST(hour(t.t) AS INTEGER) AS hour, count(*) AS n_changes,
       CAST(sum(CASE WHEN coalesce(o.is_working, isodow(CAST(t.t AS DATE)) < 6)
                      AND hour(t.t) BETWEEN 9 AND 17 THEN 1 ELSE 0 END) AS BIGINT) AS n_in_business_hours
FROM t LEFT JOIN overrides o ON o.day = CAST(t.t AS DATE)
GROUP BY ALL"""

CLASSIFY_TRANSITIONS = f"""WITH {_NUMBERED}
SELECT n.id, c.status, c.minstr_stat, c.work_stat
FROM numbered n JOIN status_classes c ON c.status = n.from_status || ' - ' || n.to_status"""

ATTACH_ELAPSED = f"""WITH {_STAYS}
SELECT id, issue_key, start_time, stop_time, CAST(epoch(stop_time) - epoch(start_time) AS BIGINT) AS elapsed_seconds
FROM stays"""

_DURATION_TEXT = """CASE WHEN {s} IS NULL THEN NULL ELSE
  (CASE WHEN {s} < 0 THEN '-' ELSE '' END) ||
  (CASE WHEN abs({s}) < 36000 THEN '0' ELSE '' END) || CAST(abs({s}) // 3600 AS VARCHAR) || ':' ||
  lpad(CAST((abs({s}) % 3600) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(abs({s}) % 60 AS VARCHAR), 2, '0') END"""

FORMAT_DURATION = f"""WITH {_MEASURED}
SELECT id, {_DURATION_TEXT.format(s="elapsed_seconds")} AS elapsed_text,
       {_DURATION_TEXT.format(s="business_seconds")} AS business_text
FROM measured"""

FORMAT_TIMESTAMP = """
SELECT issue_key, stop_time,
       strftime(date_trunc('second', stop_time + INTERVAL 500 MILLISECOND), '%Y-%m-%d %H:%M:%S') AS stop_text
FROM status_rows"""

TO_DATE = """
SELECT issue_key, stop_time, CAST(date_trunc('second', stop_time + INTERVAL 500 MILLISECOND) AS DATE) AS stop_date
FROM status_rows"""

SCAN_TABLE = "SELECT issue_key, stop_time, jira_login, person_name, from_status, to_status FROM status_rows"

PREVIOUS_MONTH = f"""WITH {_DATES}
SELECT day AS as_of, CAST(date_trunc('month', day) - INTERVAL 1 MONTH AS DATE) AS lo,
       CAST(date_trunc('month', day) AS DATE) AS hi
FROM dates"""

MONTHLY_TABLE_NAME = f"""WITH {_DATES}
SELECT day AS as_of,
       'full_result_' || lower(strftime(CAST(date_trunc('month', day) - INTERVAL 1 MONTH AS DATE), '%B')) || '_' ||
       strftime(CAST(date_trunc('month', day) - INTERVAL 1 MONTH AS DATE), '%Y') AS table_name
FROM dates"""

APPROX_DISTINCT_ISSUES_PER_PERSON = """
SELECT jira_login, count(*) AS n_rows, CAST(count(DISTINCT issue_key) AS DOUBLE) AS approx_issues
FROM status_rows WHERE jira_login IS NOT NULL GROUP BY jira_login"""

COHORT_ISSUE_SUMMARY = f"""WITH {_REPORT_ROWS},
cohort AS ({MONTHLY_COHORT})
SELECT issue_key, count(*) AS n_rows, CAST(sum(wrk_t_minstr) AS BIGINT) AS business_seconds,
       CAST(sum(wrk_t_all) AS BIGINT) AS elapsed_seconds,
       CAST(sum(CASE WHEN return_check = '1' THEN 1 ELSE 0 END) AS BIGINT) AS n_returns,
       max(close_date) AS last_close_date
FROM classified WHERE issue_key IN (SELECT issue_key FROM cohort)
GROUP BY issue_key"""

_NEWEST = _OCCURRENCES + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY issue ->> '$.key' ORDER BY fetched_at DESC, page_id DESC) AS rk FROM occ),
newest AS (SELECT * FROM ranked WHERE rk = 1),
newest_hist AS (
  SELECT n.page_id, n.issue_pos, n.issue ->> '$.key' AS issue_key, CAST(k.i AS INTEGER) AS hist_pos,
         json_extract(n.issue, '$.changelog.histories[' || k.i || ']') AS h
  FROM newest n, LATERAL (SELECT unnest(range(CAST(coalesce(json_array_length(n.issue, '$.changelog.histories'), 0) AS BIGINT))) AS i) k),
newest_items AS (
  SELECT h.*, CAST(k.i AS INTEGER) AS item_pos, json_extract(h.h, '$.items[' || k.i || ']') AS item
  FROM newest_hist h, LATERAL (SELECT unnest(range(CAST(coalesce(json_array_length(h.h, '$.items'), 0) AS BIGINT))) AS i) k),
newest_transitions AS (
  SELECT page_id, issue_pos, hist_pos, item_pos, issue_key,
         TRY_CAST(regexp_replace(h ->> '$.created', '[+-][0-9]{4}$', '') AS TIMESTAMP) AS stop_time,
         h ->> '$.author.key' AS jira_login, h ->> '$.author.displayName' AS person_name,
         item ->> '$.fromString' AS from_status, item ->> '$.toString' AS to_status
  FROM newest_items WHERE item ->> '$.field' = 'status'),
newest_creates AS (
  SELECT issue ->> '$.key' AS issue_key,
         date_trunc('second', TRY_CAST(regexp_replace(issue ->> '$.fields.created', '[+-][0-9]{4}$', '') AS TIMESTAMP)
                    + INTERVAL 500 MILLISECOND) AS create_date
  FROM newest)"""

STREAM_CHANGELOG_INGEST = f"""WITH {_NEWEST}
SELECT page_id, hist_pos, item_pos, issue_key, stop_time, jira_login, person_name, from_status, to_status
FROM newest_transitions"""

_REPORT_SELECT = """
SELECT id, issue_key, person_name, strftime(start_time, '%Y-%m-%d %H:%M:%S') AS start_time, status,
       strftime(stop_time, '%Y-%m-%d %H:%M:%S') AS stop_time, return_check, close_date, wrk_t_minstr,
       minstr_stat, wrk_t_all, work_stat
FROM classified"""


def _report_over(source: str, creates: str) -> str:
    """The report fragments over another transition source, ordered by changelog position, no repeats dropped."""
    text = _REPORT_ROWS.replace(
        "distinct_rows AS (SELECT DISTINCT * FROM status_rows)", f"distinct_rows AS (SELECT * FROM {source})"
    ).replace(
        """jira_login ASC NULLS LAST, person_name ASC NULLS LAST,
           from_status ASC NULLS LAST, to_status ASC NULLS LAST) AS id""",
        "hist_pos ASC NULLS LAST, item_pos ASC NULLS LAST) AS id",
    ).replace(
        "creates AS (SELECT issue_key, min(create_date) AS create_date FROM created_rows GROUP BY issue_key)",
        f"creates AS (SELECT issue_key, min(create_date) AS create_date FROM {creates} GROUP BY issue_key)",
    )
    return text


STREAM_STATUS_REPORT = f"WITH {_NEWEST}, {_report_over('newest_transitions', 'newest_creates')}{_REPORT_SELECT}"

MONTHLY_STATUS_REPORT = f"""WITH {_NEWEST},
cohort_keys AS (
  SELECT issue_key FROM (
    SELECT issue_key, issue_id, created FROM issue_index i
    WHERE project IN ('SUPP', 'MPDOM') AND (issuetype IS NULL OR issuetype <> 'Sub-task')
      AND NOT coalesce(list_contains(labels, 'тест'), false)
      AND EXISTS (SELECT 1 FROM newest_transitions s WHERE s.issue_key = i.issue_key AND s.to_status = 'Закрыто'
                  AND s.stop_time >= TIMESTAMP '2026-02-01' AND s.stop_time < TIMESTAMP '2026-03-01')
    ORDER BY created ASC NULLS LAST, issue_key ASC NULLS LAST, issue_id LIMIT 200000)),
cohort_transitions AS (SELECT * FROM newest_transitions WHERE issue_key IN (SELECT issue_key FROM cohort_keys)),
cohort_creates AS (SELECT * FROM newest_creates WHERE issue_key IN (SELECT issue_key FROM cohort_keys)),
{_report_over('cohort_transitions', 'cohort_creates')}{_REPORT_SELECT}"""

LAND_ISSUE_BATCHES = "SELECT page_id, batch_id, fetched_at, body FROM search_pages"

SINK_MONTHLY_TABLE = f"WITH {_REPORT_ROWS}{_REPORT_SELECT}"

_QUOTED = "CASE WHEN {c} IS NULL THEN '' ELSE '\"' || replace({c}, '\"', '\"\"') || '\"' END"

SINK_STAGING_CSV = f"""WITH {_HISTORIES}
SELECT page_id, issue_pos, hist_pos, item_pos,
       {_QUOTED.format(c="issue_key")} || ',' || {_QUOTED.format(c="(h ->> '$.created')")} || ',' ||
       {_QUOTED.format(c="(h ->> '$.author.key')")} || ',' || {_QUOTED.format(c="(h ->> '$.author.displayName')")} || ',' ||
       {_QUOTED.format(c="(item ->> '$.fromString')")} || ',' || {_QUOTED.format(c="(item ->> '$.toString')")} AS line
FROM status_items"""

BACKFILL_MONTHLY_REPORTS = """
WITH months AS (
  SELECT CAST(m AS DATE) AS report_month
  FROM (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS m)),
closes AS (
  SELECT DISTINCT CAST(date_trunc('month', stop_time) AS DATE) AS report_month, issue_key FROM status_rows
  WHERE to_status = 'Закрыто' AND stop_time IS NOT NULL),
picked AS (
  SELECT c.report_month, i.issue_key, i.issue_id, i.created
  FROM closes c JOIN issue_index i ON i.issue_key = c.issue_key
  WHERE c.report_month IN (SELECT report_month FROM months)
    AND i.project IN ('SUPP', 'MPDOM') AND (i.issuetype IS NULL OR i.issuetype <> 'Sub-task')
    AND NOT coalesce(list_contains(i.labels, 'тест'), false)),
cohorts AS (
  SELECT report_month, issue_key FROM picked
  QUALIFY row_number() OVER (PARTITION BY report_month
                             ORDER BY created ASC NULLS LAST, issue_key ASC NULLS LAST, issue_id) <= 200000),
distinct_rows AS (SELECT DISTINCT * FROM status_rows),
month_rows AS (SELECT c.report_month, d.* FROM distinct_rows d JOIN cohorts c ON c.issue_key = d.issue_key),
numbered AS (
  SELECT row_number() OVER (PARTITION BY report_month ORDER BY issue_key ASC NULLS LAST, stop_time ASC NULLS LAST,
           jira_login ASC NULLS LAST, person_name ASC NULLS LAST,
           from_status ASC NULLS LAST, to_status ASC NULLS LAST) AS id, *,
         date_trunc('second', stop_time + INTERVAL 500 MILLISECOND) AS stop_r
  FROM month_rows),
creates AS (SELECT issue_key, min(create_date) AS create_date FROM created_rows GROUP BY issue_key),
prev AS (
  SELECT n.*, c.create_date,
         lag(n.stop_r) OVER (PARTITION BY n.report_month, n.issue_key ORDER BY n.id) AS prev_stop,
         lag(n.id) OVER (PARTITION BY n.report_month, n.issue_key ORDER BY n.id) AS prev_id
  FROM numbered n LEFT JOIN creates c ON c.issue_key = n.issue_key),
stays AS (
  SELECT report_month, id, issue_key, person_name, from_status, to_status, stop_r AS stop_time,
         CASE WHEN from_status = 'Новая' AND to_status = 'Новая' THEN stop_r
              WHEN from_status = 'Новая' AND to_status IS NOT NULL THEN create_date
              WHEN prev_id IS NOT NULL THEN prev_stop
              ELSE create_date END AS start_time
  FROM prev),
overrides AS (
  SELECT day, bool_or(is_working) AS is_working FROM day_overrides
  WHERE is_working IS NOT NULL GROUP BY day),
span_days AS (
  SELECT s.report_month, s.id, CAST(g.d AS DATE) AS d
  FROM stays s, LATERAL (SELECT unnest(generate_series(CAST(s.start_time AS DATE),
                                                       CAST(s.stop_time AS DATE), INTERVAL 1 DAY)) AS d) g
  WHERE s.start_time IS NOT NULL AND s.stop_time IS NOT NULL
    AND CAST(s.start_time AS DATE) <= CAST(s.stop_time AS DATE)),
working AS (
  SELECT sd.report_month, sd.id, sd.d FROM span_days sd LEFT JOIN overrides o ON o.day = sd.d
  WHERE coalesce(o.is_working, isodow(sd.d) < 6)),
per_stay AS (
  SELECT report_month, id, count(*) AS n, min(d) AS first_d, max(d) AS last_d FROM working GROUP BY ALL),
measured AS (
  SELECT s.*,
    CAST(CASE WHEN s.start_time IS NULL OR s.stop_time IS NULL OR p.n IS NULL THEN 0
    ELSE 32400 * p.n
      - CASE WHEN p.first_d = CAST(s.start_time AS DATE)
             THEN least(greatest(CAST(epoch(s.start_time - CAST(CAST(s.start_time AS DATE) AS TIMESTAMP)) AS BIGINT) - 32400, 0), 32400)
             ELSE 0 END
      - CASE WHEN p.last_d = CAST(s.stop_time AS DATE)
             THEN 32400 - least(greatest(CAST(epoch(s.stop_time - CAST(CAST(s.stop_time AS DATE) AS TIMESTAMP)) AS BIGINT) - 32400, 0), 32400)
             ELSE 0 END
    END AS BIGINT) AS business_seconds
  FROM stays s LEFT JOIN per_stay p ON p.report_month = s.report_month AND p.id = s.id)
SELECT m.report_month, m.id, m.issue_key, m.person_name,
       strftime(m.start_time, '%Y-%m-%d %H:%M:%S') AS start_time,
       m.from_status || ' - ' || m.to_status AS status,
       strftime(m.stop_time, '%Y-%m-%d %H:%M:%S') AS stop_time,
       CASE WHEN m.from_status = 'Выполнено' AND m.to_status = 'Возвращено' THEN '1' ELSE '0' END AS return_check,
       CASE WHEN m.to_status = 'Закрыто' THEN CAST(m.stop_time AS DATE) END AS close_date,
       m.business_seconds AS wrk_t_minstr, c.minstr_stat,
       CAST(epoch(m.stop_time) - epoch(m.start_time) AS BIGINT) AS wrk_t_all, c.work_stat
FROM measured m JOIN status_classes c ON c.status = m.from_status || ' - ' || m.to_status"""

# Business seconds from a to b: the overlap with 09:00-18:00 of every working day.
_OPEN_SECONDS = """coalesce((
  SELECT sum(greatest(0, epoch(least({b}, g.d + INTERVAL 18 HOUR)) - epoch(greatest({a}, g.d + INTERVAL 9 HOUR))))
  FROM (SELECT unnest(generate_series(date_trunc('day', {a}), {b}, INTERVAL 1 DAY)) AS d) g
  LEFT JOIN overrides o ON o.day = CAST(g.d AS DATE)
  WHERE coalesce(o.is_working, isodow(g.d) < 6)), 0)"""

CURRENT_STATUS_AGES = f"""WITH {_NUMBERED}, {_CALENDAR},
latest AS (
  SELECT issue_key, stop_r, to_status FROM numbered WHERE stop_time < TIMESTAMP '2026-03-15'
  QUALIFY row_number() OVER (PARTITION BY issue_key ORDER BY id DESC) = 1),
now AS (
  SELECT issue_key, to_status AS status, stop_r AS since FROM latest
  UNION ALL
  SELECT issue_key, 'Новая', min(create_date) FROM created_rows
  WHERE issue_key NOT IN (SELECT issue_key FROM latest) GROUP BY issue_key HAVING min(create_date) < TIMESTAMP '2026-03-15')
SELECT issue_key, status, since,
       CAST({_OPEN_SECONDS.format(a="since", b="TIMESTAMP '2026-03-15'")} AS BIGINT) AS business_seconds,
       CAST(epoch(TIMESTAMP '2026-03-15') - epoch(since) AS BIGINT) AS elapsed_seconds
FROM now WHERE status IS DISTINCT FROM 'Закрыто'"""

HISTORY_BREAKS = f"""WITH {_NUMBERED},
steps AS (
  SELECT *, row_number() OVER w AS k, lag(to_status) OVER w AS before,
         row_number() OVER (PARTITION BY issue_key ORDER BY id DESC) AS from_end
  FROM numbered WHERE stop_time IS NOT NULL WINDOW w AS (PARTITION BY issue_key ORDER BY id)),
found AS (
  SELECT id, CASE k WHEN 1 THEN 'start' ELSE 'middle' END AS kind, issue_key,
         CASE k WHEN 1 THEN 'Новая' ELSE before END AS expected, from_status AS found FROM steps
  UNION ALL
  SELECT DISTINCT s.id, 'end', s.issue_key, s.to_status, i.status
  FROM steps s JOIN issue_index i ON i.issue_key = s.issue_key WHERE s.from_end = 1)
SELECT * FROM found WHERE expected IS DISTINCT FROM found"""

STATUS_PATHS = f"""WITH {_NUMBERED}, {_CALENDAR},
creates AS (SELECT issue_key, min(create_date) AS create_date FROM created_rows GROUP BY issue_key),
issues AS (
  SELECT issue_key, arg_min(coalesce(from_status, '?'), id) || ' > ' || string_agg(coalesce(to_status, '?'), ' > ' ORDER BY id) AS path,
         max(id) AS last_id
  FROM numbered GROUP BY issue_key),
closed AS (
  SELECT i.path, c.create_date AS a, n.stop_r AS b
  FROM issues i JOIN numbered n ON n.id = i.last_id AND n.to_status = 'Закрыто' LEFT JOIN creates c ON c.issue_key = i.issue_key),
timed AS (SELECT path, CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN {_OPEN_SECONDS.format(a="a", b="b")} END AS seconds FROM closed)
SELECT path, count(*) AS n_issues, median(seconds) AS median_business_seconds FROM timed GROUP BY path"""

# Each issue's status is looked up anew for every single day.
DAILY_STATUS_BACKLOG = f"""WITH {_NUMBERED},
days AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS day),
moved AS (
  SELECT d.day, n.issue_key, arg_max(struct_pack(s := n.to_status), n.id).s AS status
  FROM days d JOIN numbered n ON n.stop_time < d.day + INTERVAL 1 DAY GROUP BY ALL),
created AS (SELECT issue_key, min(create_date) AS create_date FROM created_rows GROUP BY issue_key),
fresh AS (
  SELECT d.day, c.issue_key, 'Новая' AS status FROM days d JOIN created c ON c.create_date < d.day + INTERVAL 1 DAY
  WHERE NOT EXISTS (SELECT 1 FROM moved m WHERE m.day = d.day AND m.issue_key = c.issue_key))
SELECT day, status, count(*) AS n_issues FROM (SELECT * FROM moved UNION ALL SELECT * FROM fresh) GROUP BY ALL"""

_FIRST_CLOSES = """
created AS (SELECT issue_key, min(create_date) AS create_date FROM created_rows GROUP BY issue_key HAVING min(create_date) < {t}),
closes AS (
  SELECT c.issue_key, c.create_date, (SELECT min(n.stop_r) FROM numbered n WHERE n.issue_key = c.issue_key
    AND n.to_status = 'Закрыто' AND n.stop_r >= c.create_date AND n.stop_r < {t}) AS closed_at
  FROM created c)"""

# The deadline is the end of the third nine-hour share, found by adding up the open time of day after day.
CLOSE_DEADLINES = f"""WITH {_NUMBERED}, {_CALENDAR}, {_FIRST_CLOSES.format(t="TIMESTAMP '2026-06-11'")},
open_days AS (
  SELECT c.issue_key, g.d, greatest(c.create_date, g.d + INTERVAL 9 HOUR) AS a,
         greatest(0, epoch(g.d + INTERVAL 18 HOUR) - epoch(greatest(c.create_date, g.d + INTERVAL 9 HOUR))) AS seconds
  FROM closes c, LATERAL (SELECT unnest(generate_series(date_trunc('day', c.create_date), c.create_date + INTERVAL 60 DAY, INTERVAL 1 DAY)) AS d) g
  LEFT JOIN overrides o ON o.day = CAST(g.d AS DATE)
  WHERE coalesce(o.is_working, isodow(g.d) < 6)),
sums AS (SELECT *, sum(seconds) OVER (PARTITION BY issue_key ORDER BY d) AS upto FROM open_days),
due AS (
  SELECT issue_key, a + to_seconds(CAST(97200 - (upto - seconds) AS BIGINT)) AS due_at
  FROM sums WHERE upto >= 97200 QUALIFY row_number() OVER (PARTITION BY issue_key ORDER BY d) = 1)
SELECT c.issue_key, c.create_date, d.due_at, c.closed_at,
       CASE WHEN c.closed_at <= d.due_at THEN 'met' WHEN c.closed_at > d.due_at THEN 'missed'
            WHEN TIMESTAMP '2026-06-11' <= d.due_at THEN 'open' ELSE 'overdue' END AS state
FROM closes c JOIN due d ON d.issue_key = c.issue_key"""

TIME_TO_CLOSE_CURVE = f"""WITH {_NUMBERED}, {_CALENDAR}, {_FIRST_CLOSES.format(t="TIMESTAMP '2026-07-01'")},
ends AS (SELECT *, coalesce(closed_at, TIMESTAMP '2026-07-01') AS b FROM closes),
ages AS (
  SELECT CAST(date_trunc('month', create_date) AS DATE) AS created_month, closed_at,
         CAST(floor({_OPEN_SECONDS.format(a="create_date", b="b")} / 32400) AS BIGINT) AS age_days
  FROM ends),
closed AS (SELECT created_month, age_days, count(*) AS n_closed FROM ages WHERE closed_at IS NOT NULL GROUP BY ALL),
risk AS (
  SELECT *, (SELECT count(*) FROM ages a WHERE a.created_month = c.created_month AND a.age_days >= c.age_days) AS n_at_risk
  FROM closed c)
SELECT created_month, age_days, n_at_risk, n_closed,
       (SELECT product(1 - s.n_closed / s.n_at_risk) FROM risk s
        WHERE s.created_month = r.created_month AND s.age_days <= r.age_days) AS open_share
FROM risk r"""

WORK_HANDOVERS = f"""WITH {_NUMBERED}, {_CALENDAR},
steps AS (
  SELECT issue_key, jira_login AS b, stop_r AS until, lag(jira_login) OVER w AS a, lag(stop_r) OVER w AS since, lead(jira_login) OVER w AS c
  FROM numbered WHERE jira_login IS NOT NULL AND stop_time IS NOT NULL WINDOW w AS (PARTITION BY issue_key ORDER BY id)),
timed AS (SELECT *, {_OPEN_SECONDS.format(a="since", b="until")} AS seconds FROM steps WHERE a <> b)
SELECT a AS from_login, b AS to_login, count(*) AS n_handovers, count(DISTINCT issue_key) AS n_issues,
       count(*) FILTER (WHERE c = a) AS n_returned, CAST(sum(seconds) AS BIGINT) AS business_seconds
FROM timed GROUP BY a, b"""

AUTHOR_NAME_HISTORY = """
WITH named AS (
  SELECT jira_login, person_name, stop_time, lag(person_name) OVER (PARTITION BY jira_login ORDER BY stop_time, person_name) AS before
  FROM status_rows WHERE jira_login IS NOT NULL AND person_name IS NOT NULL AND stop_time IS NOT NULL)
SELECT jira_login, row_number() OVER w AS period_no, person_name, stop_time AS valid_from, lead(stop_time) OVER w AS valid_to
FROM named WHERE before IS DISTINCT FROM person_name WINDOW w AS (PARTITION BY jira_login ORDER BY stop_time, person_name)"""

# Every single position is looked up.
DOWNLOAD_COVERAGE = """
WITH read AS (
  SELECT batch_id, coalesce(CAST(body ->> '$.startAt' AS BIGINT), 0) AS s, coalesce(CAST(body ->> '$.total' AS BIGINT), 0) AS total,
         CAST(json_array_length(body, '$.issues') AS BIGINT) AS n
  FROM search_pages WHERE CASE WHEN json_valid(body) THEN json_type(body, '$.issues') = 'ARRAY' ELSE false END),
runs AS (SELECT batch_id, greatest(max(total), coalesce(max(s + n) FILTER (WHERE n > 0), 0)) AS expected FROM read GROUP BY batch_id),
came AS (SELECT DISTINCT batch_id, unnest(range(s, s + n)) AS p FROM read),
places AS (
  SELECT r.batch_id, g.p, c.p IS NOT NULL AS delivered
  FROM runs r, LATERAL (SELECT unnest(range(r.expected)) AS p) g LEFT JOIN came c ON c.batch_id = r.batch_id AND c.p = g.p),
runs_of AS (SELECT *, p - row_number() OVER (PARTITION BY batch_id, delivered ORDER BY p) AS stretch FROM places)
SELECT batch_id, min(p) AS first_position, max(p) AS last_position, delivered FROM runs_of GROUP BY batch_id, delivered, stretch
UNION ALL
SELECT DISTINCT batch_id, 0, CAST(NULL AS BIGINT), false FROM search_pages WHERE batch_id NOT IN (SELECT batch_id FROM read)"""

#: Job name -> statement, for the tests.
BY_JOB = {
    "close_deadlines": CLOSE_DEADLINES,
    "time_to_close_curve": TIME_TO_CLOSE_CURVE,
    "work_handovers": WORK_HANDOVERS,
    "author_name_history": AUTHOR_NAME_HISTORY,
    "download_coverage": DOWNLOAD_COVERAGE,
    "daily_status_backlog": DAILY_STATUS_BACKLOG,
    "current_status_ages": CURRENT_STATUS_AGES,
    "history_breaks": HISTORY_BREAKS,
    "status_paths": STATUS_PATHS,
    "status_time_report": None,
    "status_time_report_global": STATUS_TIME_REPORT_GLOBAL,
    "transition_id": TRANSITION_ID,
    "dedupe_transitions": DEDUPE_TRANSITIONS,
    "earliest_creates": EARLIEST_CREATES,
    "status_intervals": STATUS_INTERVALS,
    "previous_transition": PREVIOUS_TRANSITION,
    "join_create_date": JOIN_CREATE_DATE,
    "interval_start": INTERVAL_START,
    "elapsed_time": ELAPSED_TIME,
    "scope_start_differences": SCOPE_START_DIFFERENCES,
    "business_time": BUSINESS_TIME,
    "working_day_count": WORKING_DAY_COUNT,
    "date_series": DATE_SERIES,
    "expand_working_days": EXPAND_WORKING_DAYS,
    "working_day_bounds": WORKING_DAY_BOUNDS,
    "head_trim": HEAD_TRIM,
    "tail_trim": TAIL_TRIM,
    "report_columns": REPORT_COLUMNS,
    "issue_status_totals": ISSUE_STATUS_TOTALS,
    "person_month_totals": PERSON_MONTH_TOTALS,
    "status_class_totals": STATUS_CLASS_TOTALS,
    "reversed_stays": REVERSED_STAYS,
    "unmapped_status_labels": UNMAPPED_STATUS_LABELS,
    "conflicting_creates": CONFLICTING_CREATES,
    "transitions_without_creates": TRANSITIONS_WITHOUT_CREATES,
    "calendar_overrides": CALENDAR_OVERRIDES,
    "override_default": OVERRIDE_DEFAULT,
    "is_working_day": IS_WORKING_DAY,
    "join_overrides": JOIN_OVERRIDES,
    "iso_weekday": ISO_WEEKDAY,
    "round_to_second": ROUND_TO_SECOND,
    "close_date": CLOSE_DATE,
    "return_flag": RETURN_FLAG,
    "transition_label": TRANSITION_LABEL,
    "filter_projects": FILTER_PROJECTS,
    "filter_issue_type": FILTER_ISSUE_TYPE,
    "filter_saved": FILTER_SAVED,
    "closed_in_period": CLOSED_IN_PERIOD,
    "monthly_cohort": MONTHLY_COHORT,
    "oldest_issues": OLDEST_ISSUES,
    "issue_cycle_times": ISSUE_CYCLE_TIMES,
    "scan_issue_json": SCAN_ISSUE_JSON,
    "extract_creates": EXTRACT_CREATES,
    "quarantine_bad_pages": QUARANTINE_BAD_PAGES,
    "flatten_changelog": FLATTEN_CHANGELOG,
    "json_path": JSON_PATH,
    "extract_status_changes": EXTRACT_STATUS_CHANGES,
    "changelog_to_tables": CHANGELOG_TO_TABLES,
    "merge_issue_snapshots": MERGE_ISSUE_SNAPSHOTS,
    "late_transitions": LATE_TRANSITIONS,
    "author_hour_profile": AUTHOR_HOUR_PROFILE,
    "classify_transitions": CLASSIFY_TRANSITIONS,
    "attach_elapsed": ATTACH_ELAPSED,
    "format_duration": FORMAT_DURATION,
    "format_timestamp": FORMAT_TIMESTAMP,
    "to_date": TO_DATE,
    "scan_table": SCAN_TABLE,
    "previous_month": PREVIOUS_MONTH,
    "monthly_table_name": MONTHLY_TABLE_NAME,
    "approx_distinct_issues_per_person": APPROX_DISTINCT_ISSUES_PER_PERSON,
    "cohort_issue_summary": COHORT_ISSUE_SUMMARY,
    "stream_changelog_ingest": STREAM_CHANGELOG_INGEST,
    "stream_status_report": STREAM_STATUS_REPORT,
    "monthly_status_report": MONTHLY_STATUS_REPORT,
    "land_issue_batches": LAND_ISSUE_BATCHES,
    "sink_monthly_table": SINK_MONTHLY_TABLE,
    "order_report": SINK_MONTHLY_TABLE,
    "sink_staging_csv": SINK_STAGING_CSV,
    "backfill_monthly_reports": BACKFILL_MONTHLY_REPORTS,
}


def statement(job: str) -> str:
    """The statement that states what ``job`` returns."""
    sql = BY_JOB[job]
    return load(job) if sql is None else sql
