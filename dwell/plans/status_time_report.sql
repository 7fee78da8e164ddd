-- Time-in-status report, computed day by day: working dates of each stay are
-- expanded and counted, then the first and last day are trimmed.
WITH distinct_rows AS (SELECT DISTINCT * FROM status_rows),
numbered AS (
  SELECT row_number() OVER (ORDER BY issue_key ASC NULLS LAST, stop_time ASC NULLS LAST,
           jira_login ASC NULLS LAST, person_name ASC NULLS LAST,
           from_status ASC NULLS LAST, to_status ASC NULLS LAST) AS id, *
  FROM distinct_rows),
rounded AS (
  SELECT *, date_trunc('second', stop_time + INTERVAL 500 MILLISECOND) AS stop_r FROM numbered),
creates AS (SELECT issue_key, min(create_date) AS create_date FROM created_rows GROUP BY issue_key),
prev AS (
  SELECT r.*, c.create_date,
         lag(r.stop_r) OVER (PARTITION BY r.issue_key ORDER BY r.id) AS prev_stop,
         lag(r.id) OVER (PARTITION BY r.issue_key ORDER BY r.id) AS prev_id
  FROM rounded r LEFT JOIN creates c ON c.issue_key = r.issue_key),
stays AS (
  SELECT id, issue_key, person_name, from_status, to_status, stop_r AS stop_time,
         CASE WHEN from_status = 'Новая' AND to_status = 'Новая' THEN stop_r
              WHEN from_status = 'Новая' AND to_status IS NOT NULL THEN create_date
              WHEN prev_id IS NOT NULL THEN prev_stop
              ELSE create_date END AS start_time
  FROM prev),
overrides AS (
  SELECT day, bool_or(is_working) AS is_working FROM day_overrides
  WHERE is_working IS NOT NULL GROUP BY day),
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
measured AS (
  SELECT s.*,
    CASE WHEN s.start_time IS NULL OR s.stop_time IS NULL OR p.n IS NULL THEN 0
    ELSE 32400 * p.n
      - CASE WHEN p.first_d = CAST(s.start_time AS DATE)
             THEN least(greatest(CAST(epoch(s.start_time - CAST(CAST(s.start_time AS DATE) AS TIMESTAMP)) AS BIGINT) - 32400, 0), 32400)
             ELSE 0 END
      - CASE WHEN p.last_d = CAST(s.stop_time AS DATE)
             THEN 32400 - least(greatest(CAST(epoch(s.stop_time - CAST(CAST(s.stop_time AS DATE) AS TIMESTAMP)) AS BIGINT) - 32400, 0), 32400)
             ELSE 0 END
    END AS business_seconds
  FROM stays s LEFT JOIN per_stay p ON p.id = s.id)
SELECT m.id, m.issue_key, m.person_name,
       strftime(m.start_time, '%Y-%m-%d %H:%M:%S') AS start_time,
       m.from_status || ' - ' || m.to_status AS status,
       strftime(m.stop_time, '%Y-%m-%d %H:%M:%S') AS stop_time,
       CASE WHEN m.from_status = 'Выполнено' AND m.to_status = 'Возвращено' THEN '1' ELSE '0' END AS return_check,
       CASE WHEN m.to_status = 'Закрыто' THEN CAST(m.stop_time AS DATE) END AS close_date,
       CAST(m.business_seconds AS BIGINT) AS wrk_t_minstr,
       c.minstr_stat,
       CAST(epoch(m.stop_time) - epoch(m.start_time) AS BIGINT) AS wrk_t_all,
       c.work_stat
FROM measured m JOIN status_classes c ON c.status = m.from_status || ' - ' || m.to_status
