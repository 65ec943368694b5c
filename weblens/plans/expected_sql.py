"""DuckDB statements stating what the deterministic queries return (expected results).

They are written independently of the Spark jobs, directly from each query's
definition, and run over the same landed tables registered as views under
their own names.  The test suite compares each job with its statement.
Approximate and randomised queries have no statement.
"""

# Token split of a line: a space, then a quoted token (group 1) or a plain one (group 2).
_TOKEN_RE = r' (?:"((?:[^"\\]|\\"?)*)(?:"|\z)|([^ ]*))'


def _tokens_cte(name: str, source: str) -> str:
    return f"""{name} AS (
  SELECT log_file, line_no, received_at, line,
         tok[1] AS ip, tok[2] AS ident, tok[3] AS auth_user, tok[4] AS time_token, tok[5] AS zone_token,
         tok[6] AS request_line, tok[7] AS status_code, tok[8] AS size, tok[9] AS referrer, tok[10] AS user_agent,
         string_split(tok[6], ' ')[1] AS method_word,
         string_split(string_split(tok[6], ' ')[2], '?')[1] AS path
  FROM (
    SELECT *, list_transform(list_zip(q, p),
               lambda z: coalesce(nullif(replace(z[1], '\\"', '"'), ''), nullif(z[2], ''))) AS tok
    FROM (
      SELECT *, regexp_extract_all(' ' || t, '{_TOKEN_RE}', 1) AS q,
                regexp_extract_all(' ' || t, '{_TOKEN_RE}', 2) AS p
      FROM (SELECT *, regexp_replace(line, '\\r\\z', '') AS t FROM {source})
      WHERE t <> ''
    )
  )
)"""


# Every delivered non-empty line (copies kept) and one row per (log_file, line_no).
ALL_LINES_CTE = _tokens_cte("all_lines", "access_lines")
DISTINCT_LINES_CTE = _tokens_cte("lines", "(SELECT DISTINCT * FROM access_lines)")

_EVENT_TIME = """CASE WHEN regexp_full_match(time_token, '\\[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
           AND regexp_full_match(zone_token, '[+-][0-9]{4}\\]')
      THEN try_strptime(substr(time_token, 2) || ' ' || substr(zone_token, 1, 5), '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC' END"""

TIMED_LINES_CTE = f"""timed_all AS (SELECT *, {_EVENT_TIME} AS event_time FROM lines),
timed AS (SELECT * FROM timed_all WHERE event_time IS NOT NULL AND ip IS NOT NULL),
timed_any AS (SELECT * FROM timed_all WHERE event_time IS NOT NULL)"""


def _raw_cte(name: str, source: str, whole_value: bool = False) -> str:
    referrer = "CASE WHEN referrer = '-' THEN 'Null' ELSE referrer END" if whole_value else "replace(referrer, '-', 'Null')"
    return f"""{name} AS (
  SELECT ip, replace(replace(time_token, '[', ''), ']', '') AS datetime, method_word AS method,
         regexp_replace(string_split(request_line, ' ')[2], '[@+#$%^!\\-,?=]', '', 'g') AS request,
         status_code, size, {referrer} AS referrer, user_agent
  FROM {source}
)"""


RAW_CTE = _raw_cte("raw", "all_lines")

_INT32 = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"


def _cleansed_cte(name: str, source: str, rewrite: bool = True) -> str:
    method = "replace(method, 'GET', 'PUT')" if rewrite else "method"
    status = _INT32.format(c="status_code")
    size = _INT32.format(c="size")
    return f"""{name}_handoff AS (
  SELECT DISTINCT nullif(trim(ip, ' '), '') AS ip, nullif(trim(datetime, ' '), '') AS datetime,
         nullif(trim(method, ' '), '') AS method, nullif(trim(request, ' '), '') AS request,
         nullif(trim(status_code, ' '), '') AS status_code, nullif(trim(size, ' '), '') AS size,
         nullif(trim(referrer, ' '), '') AS referrer, nullif(trim(user_agent, ' '), '') AS user_agent
  FROM {source}
),
{name} AS (
  SELECT ip,
         CASE WHEN regexp_full_match(datetime, '[0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN strftime(try_strptime(datetime, '%d/%b/%Y:%H:%M:%S'), '%m-%d-%Y:%H:%M:%S') END AS datetime,
         {method} AS method, request,
         {status} AS status_code,
         CAST(sign({size}) * ((abs(CAST({size} AS BIGINT)) + 5) // 10) / 100.0 AS DOUBLE) AS size,
         referrer, user_agent
  FROM {name}_handoff
)"""


CLEANSED_CTE = _cleansed_cte("cleansed", "raw")
CURATED_CTE = """curated AS (
  SELECT coalesce(ip, 'Na') AS ip, coalesce(datetime, 'Na') AS datetime, coalesce(method, 'Na') AS method,
         coalesce(request, 'Na') AS request, status_code, size, coalesce(user_agent, 'Na') AS user_agent
  FROM cleansed
)"""
DATED_CTE = """dated AS (
  SELECT *, make_date(CAST(substr(datetime, 7, 4) AS INTEGER), CAST(substr(datetime, 1, 2) AS INTEGER),
                      CAST(substr(datetime, 4, 2) AS INTEGER)) AS day,
         CAST(substr(datetime, 12, 2) AS INTEGER) AS hour,
         replace(split_part(datetime, ':', 1) || ':' || split_part(datetime, ':', 2), ':', ' ') AS day_hour
  FROM cleansed WHERE datetime IS NOT NULL
)"""

_PER_CLIENT = """per_client AS (
  SELECT CASE WHEN datetime LIKE '%:%' THEN replace(split_part(datetime, ':', 1) || ':' || split_part(datetime, ':', 2), ':', ' ')
              ELSE datetime END AS day_hour, ip,
         count(*) FILTER (WHERE method = 'PUT') AS no_put, count(*) FILTER (WHERE method = 'POST') AS no_post,
         count(*) FILTER (WHERE method = 'HEAD') AS no_head
  FROM curated GROUP BY 1, 2
)"""
_ACROSS_SELECT = """SELECT CAST(row_number() OVER (ORDER BY day_hour COLLATE "C") - 1 AS BIGINT) AS row_id, day_hour,
       CAST(count(*) AS BIGINT) AS no_of_clients, CAST(sum(no_put) AS BIGINT) AS no_put,
       CAST(sum(no_post) AS BIGINT) AS no_post, CAST(sum(no_head) AS BIGINT) AS no_head
FROM per_client GROUP BY day_hour"""

_LINE_LAYERS = f"WITH {ALL_LINES_CTE},\n{RAW_CTE},\n{CLEANSED_CTE}"
_HANDOFF_LAYERS = f"WITH {_cleansed_cte('cleansed', 'raw_log_details')}"

HOURLY_PER_CLIENT_SQL = f"""{_LINE_LAYERS},
{CURATED_CTE},
{_PER_CLIENT}
SELECT CAST(row_number() OVER (ORDER BY day_hour COLLATE "C", ip COLLATE "C") - 1 AS BIGINT) AS row_id,
       day_hour, ip, no_put, no_post, no_head
FROM per_client"""

HOURLY_ACROSS_CLIENTS_SQL = f"""{_LINE_LAYERS},
{CURATED_CTE},
{_PER_CLIENT}
{_ACROSS_SELECT}"""

HANDOFF_HOURLY_REPORTS_SQL = f"""{_HANDOFF_LAYERS},
{CURATED_CTE},
{_PER_CLIENT}
{_ACROSS_SELECT}"""

CHRONOLOGICAL_HOURLY_REPORT_SQL = f"""{_LINE_LAYERS},
{CURATED_CTE},
{_PER_CLIENT},
across AS (
  SELECT day_hour, count(*) AS n, sum(no_put) AS a, sum(no_post) AS b, sum(no_head) AS c,
         try_strptime(day_hour, '%m-%d-%Y %H') AS hour_start
  FROM per_client GROUP BY day_hour
)
SELECT CAST(row_number() OVER (ORDER BY hour_start NULLS LAST, day_hour COLLATE "C") - 1 AS BIGINT) AS row_id, day_hour,
       CAST(n AS BIGINT) AS no_of_clients, CAST(a AS BIGINT) AS no_put, CAST(b AS BIGINT) AS no_post,
       CAST(c AS BIGINT) AS no_head, hour_start
FROM across"""

HOURLY_ALL_METHODS_SQL = f"""WITH {ALL_LINES_CTE},
{RAW_CTE},
{_cleansed_cte("cleansed", "raw", rewrite=False)},
{CURATED_CTE}
SELECT CASE WHEN datetime LIKE '%:%' THEN replace(split_part(datetime, ':', 1) || ':' || split_part(datetime, ':', 2), ':', ' ')
            ELSE datetime END AS day_hour, method,
       count(*) AS requests, count(DISTINCT ip) AS clients
FROM curated GROUP BY 1, 2"""

ACCESS_LOG_TOKENS_SQL = f"""WITH {ALL_LINES_CTE}
SELECT log_file, line_no, ip, ident, auth_user, time_token, zone_token, request_line, status_code, size, referrer, user_agent
FROM all_lines"""

# Distinct delivered lines ---------------------------------------------------------------

_LINES = f"WITH {DISTINCT_LINES_CTE}"
_TIMED = f"WITH {DISTINCT_LINES_CTE},\n{TIMED_LINES_CTE}"
_IS_ERROR = "coalesce(" + _INT32.format(c="status_code") + " BETWEEN 400 AND 599, false)"

PATH_PREFIX_ROLLUP_SQL = f"""{_LINES}
SELECT CASE WHEN path LIKE '/%' THEN regexp_extract(path, '^/([^/]*)', 1) END AS section,
       count(*) AS requests, count(DISTINCT ip) AS clients, count(*) FILTER (WHERE {_IS_ERROR}) AS errors
FROM lines GROUP BY 1"""

TOP_REQUESTED_PATHS_SQL = f"""{_LINES},
counts AS (SELECT path, count(*) AS requests, count(DISTINCT ip) AS clients FROM lines WHERE path IS NOT NULL GROUP BY path),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY requests DESC, path COLLATE "C") AS INTEGER) AS rank, * FROM counts)
SELECT rank, path, requests, clients FROM ranked WHERE rank <= 100"""

NOT_FOUND_PATHS_SQL = f"""{_LINES}
SELECT path, count(*) AS requests, count(DISTINCT ip) AS clients
FROM lines WHERE status_code = '404' AND path IS NOT NULL GROUP BY path"""

_HOST = "CASE WHEN contains(referrer, '://') THEN lower(regexp_extract(referrer, '://([^/?#]*)', 1)) END"

REFERRER_HOST_COUNTS_SQL = f"""{_LINES}
SELECT {_HOST} AS host, count(*) AS requests, count(DISTINCT ip) AS clients FROM lines GROUP BY 1"""

REFERRER_PATH_TRANSITIONS_SQL = f"""{_LINES},
internal AS (
  SELECT CASE WHEN regexp_extract(referrer, '://[^/?#]*([^?#]*)', 1) = '' THEN '/'
              ELSE regexp_extract(referrer, '://[^/?#]*([^?#]*)', 1) END AS from_path, path AS to_path, ip
  FROM lines WHERE {_HOST} = 'www.north-pine-outfitters.example' AND path IS NOT NULL
)
SELECT from_path, to_path, count(*) AS transitions, count(DISTINCT ip) AS clients FROM internal GROUP BY 1, 2"""

PROTOCOL_MIX_DAILY_SQL = f"""{_LINES},
d AS (
  SELECT CASE WHEN regexp_matches(time_token, '^\\[[0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}}')
              THEN CAST(try_strptime(substr(time_token, 2, 11), '%d/%b/%Y') AS DATE) END AS day,
         string_split(request_line, ' ')[3] AS protocol
  FROM lines
)
SELECT day, protocol, count(*) AS requests FROM d WHERE day IS NOT NULL GROUP BY 1, 2"""

RESPONSE_SIZE_HISTOGRAM_SQL = f"""{_LINES}
SELECT CASE WHEN regexp_full_match(status_code, '[0-9]{{3}}') THEN substr(status_code, 1, 1) || 'xx' ELSE 'other' END AS status_class,
       CASE WHEN regexp_full_match(size, '[0-9]+') THEN CAST(length(ltrim(size, '0')) AS INTEGER) END AS digits,
       count(*) AS responses
FROM lines GROUP BY 1, 2"""

OVERSIZED_RESPONSES_SQL = f"""{_LINES},
b AS (SELECT log_file, line_no, ip, request_line,
             CASE WHEN regexp_full_match(size, '[0-9]+') THEN TRY_CAST(size AS BIGINT) END AS bytes FROM lines)
SELECT * FROM b WHERE bytes >= 2147483648"""

SCANNER_DETECTION_SQL = f"""{_LINES}
SELECT ip, count(DISTINCT path) FILTER (WHERE status_code = '404') AS not_found_paths, count(*) AS requests
FROM lines WHERE ip IS NOT NULL GROUP BY ip
HAVING count(DISTINCT path) FILTER (WHERE status_code = '404') >= 10"""

_DECLARED = "coalesce(regexp_matches(lower(user_agent), 'bot|crawler|spider|curl|wget|python-requests|http-client|probe'), false)"

AGENT_RULE_BOT_CLIENTS_SQL = f"""{_LINES}
SELECT ip, count(*) AS requests, count(*) FILTER (WHERE {_DECLARED}) AS declared,
       (count(*) FILTER (WHERE {_DECLARED})) / count(*) AS declared_share
FROM lines WHERE ip IS NOT NULL GROUP BY ip HAVING count(*) FILTER (WHERE {_DECLARED}) > 0"""

CLIENT_PROFILES_SQL = f"""{_TIMED}
SELECT ip, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS requests,
       count(DISTINCT path) AS distinct_paths, count(DISTINCT user_agent) AS distinct_agents,
       avg(CASE WHEN coalesce(method_word = 'HEAD', false) THEN 1.0 ELSE 0.0 END) AS head_share,
       avg(CASE WHEN {_IS_ERROR} THEN 1.0 ELSE 0.0 END) AS error_share,
       avg(CASE WHEN referrer IS NOT NULL AND referrer <> '-' THEN 1.0 ELSE 0.0 END) AS referred_share
FROM timed GROUP BY ip"""

REQUEST_RATE_SPIKES_SQL = f"""{_TIMED}
SELECT ip, date_trunc('minute', event_time) AS minute, count(*) AS requests, count(DISTINCT path) AS distinct_paths
FROM timed GROUP BY 1, 2 HAVING count(*) >= 60"""

NEW_VS_RETURNING_DAILY_SQL = f"""{_TIMED},
firsts AS (SELECT ip, CAST(min(event_time) AS DATE) AS first_day FROM timed GROUP BY ip),
days AS (SELECT DISTINCT ip, CAST(event_time AS DATE) AS day FROM timed)
SELECT day, count(*) AS clients, count(*) FILTER (WHERE day = first_day) AS new_clients,
       count(*) FILTER (WHERE day <> first_day) AS returning_clients
FROM days JOIN firsts USING (ip) GROUP BY day"""

ROLLING_24H_DISTINCT_CLIENTS_SQL = f"""{_TIMED},
hours AS (SELECT unnest(generate_series(date_trunc('hour', min(event_time)), date_trunc('hour', max(event_time)), INTERVAL 1 HOUR)) AS hour_start FROM timed)
SELECT h.hour_start,
       (SELECT count(*) FROM timed t WHERE date_trunc('hour', t.event_time) = h.hour_start) AS requests,
       (SELECT count(DISTINCT ip) FROM timed t WHERE t.event_time >= h.hour_start - INTERVAL 23 HOUR
                                                AND t.event_time < h.hour_start + INTERVAL 1 HOUR) AS clients_24h
FROM hours h"""

HOURLY_VOLUME_ANOMALIES_SQL = f"""{_TIMED},
hours AS (SELECT unnest(generate_series(date_trunc('hour', min(event_time)), date_trunc('hour', max(event_time)), INTERVAL 1 HOUR)) AS hour_start FROM timed_any),
counts AS (SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS n FROM timed_any GROUP BY 1),
series AS (SELECT hour_start, coalesce(n, 0) AS requests FROM hours LEFT JOIN counts USING (hour_start)),
stats AS (
  SELECT hour_start, requests, row_number() OVER w AS pos,
         avg(requests) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS trailing_mean,
         stddev_pop(requests) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS trailing_sd
  FROM series WINDOW w AS (ORDER BY hour_start)
)
SELECT hour_start, CAST(requests AS BIGINT) AS requests, trailing_mean, trailing_sd FROM stats
WHERE pos > 24 AND trailing_sd > 0 AND abs(requests - trailing_mean) > 3 * trailing_sd"""

LATE_ARRIVAL_REPORT_SQL = f"""{_TIMED}
SELECT date_trunc('hour', event_time) AS event_hour, count(*) AS lines,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000) AS late_1h,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 86400000000) AS late_1d,
       CAST(floor(max(epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM timed_any GROUP BY 1"""

_SESSIONS = f"""{_TIMED},
gaps AS (
  SELECT ip, event_time, log_file, line_no, path, referrer,
         CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
  FROM timed WINDOW w AS (PARTITION BY ip ORDER BY event_time)
),
numbered AS (SELECT *, sum(s) OVER (PARTITION BY ip ORDER BY event_time) AS sid FROM gaps),
sessions AS (
  SELECT ip, sid, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS requests
  FROM numbered GROUP BY ip, sid
)"""

CLIENT_SESSIONS_SQL = f"""{_SESSIONS}
SELECT ip, session_start, session_end, requests FROM sessions"""

SESSION_LENGTH_HISTOGRAM_SQL = f"""{_SESSIONS}
SELECT CASE WHEN requests >= 32 THEN '32+' WHEN requests >= 16 THEN '16-31' WHEN requests >= 8 THEN '8-15'
            WHEN requests >= 4 THEN '4-7' WHEN requests >= 2 THEN '2-3' ELSE '1' END AS band,
       count(*) AS sessions, avg(epoch_us(session_end) - epoch_us(session_start)) / 1000000.0 AS avg_seconds
FROM sessions GROUP BY 1"""

CHECKOUT_FUNNEL_DAILY_SQL = f"""{_SESSIONS},
steps AS (
  SELECT ip, sid,
         min(event_time) FILTER (WHERE path LIKE '/product/%') AS v
  FROM numbered GROUP BY ip, sid
),
carts AS (
  SELECT n.ip, n.sid, min(n.event_time) AS c FROM numbered n JOIN steps s USING (ip, sid)
  WHERE n.path LIKE '/api/v2/cart%' AND n.event_time >= s.v GROUP BY n.ip, n.sid
),
outs AS (
  SELECT DISTINCT n.ip, n.sid FROM numbered n JOIN carts c USING (ip, sid)
  WHERE n.path LIKE '/checkout%' AND n.event_time >= c.c
)
SELECT CAST(se.session_start AS DATE) AS day, count(*) AS sessions, count(st.v) AS viewed, count(ca.c) AS carted,
       count(o.sid) AS checked_out
FROM sessions se JOIN steps st USING (ip, sid) LEFT JOIN carts ca USING (ip, sid) LEFT JOIN outs o USING (ip, sid)
GROUP BY 1"""

ALSO_VIEWED_PRODUCTS_SQL = f"""{_SESSIONS},
views AS (
  SELECT DISTINCT ip, sid, split_part(path, '/', 3) AS product FROM numbered
  WHERE starts_with(path, '/product/') AND split_part(path, '/', 3) <> ''
),
pairs AS (
  SELECT a.product, b.product AS other_product, count(*) AS visits_together
  FROM views a JOIN views b USING (ip, sid) WHERE a.product <> b.product GROUP BY 1, 2
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY product ORDER BY visits_together DESC, other_product COLLATE "C") AS INTEGER) AS rank FROM pairs
)
SELECT product, rank, other_product, visits_together FROM ranked WHERE rank <= 10"""

_IN_ORDER = 'PARTITION BY ip, sid ORDER BY event_time, log_file COLLATE "C", line_no'

CLIENT_PATH_SEQUENCES_SQL = f"""{_SESSIONS},
followed AS (
  SELECT ip, sid, path AS first_path, lead(path, 1) OVER w AS second_path, lead(path, 2) OVER w AS third_path
  FROM numbered WHERE path IS NOT NULL WINDOW w AS ({_IN_ORDER})
)
SELECT first_path, second_path, third_path, count(DISTINCT (ip, sid)) AS sessions, count(*) AS occurrences
FROM followed WHERE third_path IS NOT NULL GROUP BY 1, 2, 3"""

VISIT_SOURCES_SQL = f"""{_SESSIONS},
entries AS (
  SELECT ip, {_HOST} AS source_host, path AS landing_path, row_number() OVER ({_IN_ORDER}) AS place,
         count(*) FILTER (WHERE starts_with(path, '/checkout')) OVER (PARTITION BY ip, sid) > 0 AS paid
  FROM numbered
)
SELECT source_host, landing_path, count(*) AS visits, count(DISTINCT ip) AS clients, count(*) FILTER (WHERE paid) AS checkouts
FROM entries WHERE place = 1 GROUP BY 1, 2"""

WEEKLY_CLIENT_RETENTION_SQL = f"""{_TIMED},
weeks AS (SELECT DISTINCT ip, CAST(date_trunc('week', event_time) AS DATE) AS week FROM timed),
cohorts AS (SELECT ip, min(week) AS cohort_week FROM weeks GROUP BY ip),
sizes AS (SELECT cohort_week, count(*) AS cohort_clients FROM cohorts GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, cohort_clients, count(*) AS active_clients,
       count(*) / cohort_clients AS retention
FROM weeks JOIN cohorts USING (ip) JOIN sizes USING (cohort_week) GROUP BY 1, 2, 3"""

# Cleansed rows of the delivered lines -------------------------------------------------------------

_CLEANSED = f"{_LINE_LAYERS},\n{DATED_CTE}"

DAILY_TRAFFIC_SUMMARY_SQL = f"""{_CLEANSED}
SELECT day, count(*) AS requests, count(DISTINCT ip) AS clients, coalesce(sum(size), 0.0) AS kb_served,
       count(*) FILTER (WHERE size IS NULL) AS unknown_size
FROM dated GROUP BY day"""

STATUS_CODE_DAILY_SQL = f"""{_CLEANSED}
SELECT day, status_code, count(*) AS requests FROM dated GROUP BY 1, 2"""

HOURLY_ERROR_RATE_SQL = f"""{_CLEANSED}
SELECT day_hour, count(*) AS requests, count(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS server_errors,
       (count(*) FILTER (WHERE status_code BETWEEN 400 AND 599)) / count(*) AS error_share
FROM dated GROUP BY day_hour"""

TOP_CLIENTS_SQL = f"""{_LINE_LAYERS},
c AS (SELECT ip, count(*) AS requests, coalesce(sum(size), 0.0) AS kb_served FROM cleansed WHERE ip IS NOT NULL GROUP BY ip),
r AS (SELECT CAST(row_number() OVER (ORDER BY requests DESC, ip COLLATE "C") AS INTEGER) AS rank, * FROM c)
SELECT rank, ip, requests, kb_served FROM r WHERE rank <= 50"""

BYTES_PER_CLIENT_SQL = f"""{_LINE_LAYERS}
SELECT ip, count(*) AS requests, coalesce(sum(size), 0.0) AS kb_served, max(size) AS max_kb,
       count(*) FILTER (WHERE size IS NULL) AS unknown_size
FROM cleansed WHERE ip IS NOT NULL GROUP BY ip"""

USER_AGENT_COUNTS_SQL = f"""{_LINE_LAYERS}
SELECT user_agent, count(*) AS requests, count(DISTINCT ip) AS clients FROM cleansed GROUP BY user_agent"""

BUSIEST_HOUR_PER_DAY_SQL = f"""{_CLEANSED},
h AS (SELECT day, hour, count(*) AS requests FROM dated GROUP BY 1, 2),
r AS (SELECT *, sum(requests) OVER (PARTITION BY day) AS day_requests,
             row_number() OVER (PARTITION BY day ORDER BY requests DESC, hour) AS k FROM h)
SELECT day, hour, requests, CAST(day_requests AS BIGINT) AS day_requests FROM r WHERE k = 1"""

WEEKDAY_HOUR_PROFILE_SQL = f"""{_CLEANSED},
w AS (SELECT CAST(isodow(day) AS INTEGER) AS weekday, hour, day FROM dated),
c AS (SELECT weekday, hour, count(*) AS requests FROM w GROUP BY 1, 2),
d AS (SELECT weekday, count(DISTINCT day) AS days FROM w GROUP BY 1)
SELECT weekday, hour, requests, days, requests / days AS avg_requests FROM c JOIN d USING (weekday)"""

EXACT_SIZE_MEDIAN_DAILY_SQL = f"""{_CLEANSED}
SELECT day, count(size) AS sized, CAST(median(size) AS DOUBLE) AS median_kb, avg(size) AS mean_kb FROM dated GROUP BY day"""

HOT_CLIENT_SHARE_HOURLY_SQL = f"""{_CLEANSED},
p AS (SELECT day_hour, ip, count(*) AS n FROM dated WHERE ip IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, sum(n) OVER (PARTITION BY day_hour) AS requests,
             row_number() OVER (PARTITION BY day_hour ORDER BY n DESC, ip COLLATE "C") AS k FROM p)
SELECT day_hour, CAST(requests AS BIGINT) AS requests, ip AS top_ip, n AS top_requests, n / requests AS top_share FROM r WHERE k = 1"""

METHOD_STATUS_ROLLUP_SQL = f"""{_CLEANSED},
b AS (SELECT day, coalesce(method, 'Na') AS method,
             CASE WHEN status_code BETWEEN 100 AND 599 THEN CAST(status_code // 100 AS VARCHAR) || 'xx' ELSE 'other' END AS status_class
      FROM dated)
SELECT 0 AS level, day, method, status_class, count(*) AS requests FROM b GROUP BY 2, 3, 4
UNION ALL SELECT 1, day, method, NULL, count(*) FROM b GROUP BY 2, 3
UNION ALL SELECT 2, day, NULL, NULL, count(*) FROM b GROUP BY 2
UNION ALL SELECT 3, NULL, NULL, NULL, count(*) FROM b"""

DEDUPE_RATE_DAILY_SQL = f"""WITH {ALL_LINES_CTE},
{RAW_CTE},
h AS (
  SELECT nullif(trim(ip, ' '), '') AS ip, nullif(trim(datetime, ' '), '') AS datetime,
         nullif(trim(method, ' '), '') AS method, nullif(trim(request, ' '), '') AS request,
         nullif(trim(status_code, ' '), '') AS status_code, nullif(trim(size, ' '), '') AS size,
         nullif(trim(referrer, ' '), '') AS referrer, nullif(trim(user_agent, ' '), '') AS user_agent
  FROM raw
),
r AS (SELECT ip, datetime, method, request, status_code, size, referrer, user_agent, count(*) AS n FROM h GROUP BY ALL),
d AS (
  SELECT CASE WHEN regexp_full_match(datetime, '[0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN CAST(try_strptime(datetime, '%d/%b/%Y:%H:%M:%S') AS DATE) END AS day, n FROM r
)
SELECT day, CAST(sum(n) AS BIGINT) AS raw_rows, count(*) AS distinct_records, CAST(sum(n) - count(*) AS BIGINT) AS removed
FROM d GROUP BY day"""

APPROX_FREQUENT_CLIENTS_SQL = f"""{_LINE_LAYERS},
k AS (SELECT ip FROM cleansed WHERE ip IS NOT NULL),
c AS (SELECT ip, count(*) AS requests_estimate FROM k GROUP BY ip)
SELECT ip, requests_estimate, requests_estimate / (SELECT count(*) FROM k) AS share_estimate
FROM c WHERE requests_estimate >= 0.01 * (SELECT count(*) FROM k)"""

# Labels ------------------------------------------------------------------------------------------------------

CURRENT_LABELS_CTE = """labels_norm AS (SELECT lower(trim(ip, ' ')) AS ip, label, labeled_at, labeler FROM ip_labels),
current_labels AS (
  SELECT ip, label, labeled_at, labeler, reviews, conflicting FROM (
    SELECT *, row_number() OVER (PARTITION BY ip ORDER BY labeled_at DESC, (label = 'bot') DESC, labeler DESC) AS k,
           count(*) OVER (PARTITION BY ip) AS reviews,
           count(DISTINCT label) OVER (PARTITION BY ip) > 1 AS conflicting
    FROM labels_norm
  ) WHERE k = 1
)"""

CURRENT_IP_LABELS_SQL = f"""WITH {CURRENT_LABELS_CTE}
SELECT ip, label, labeled_at, reviews, conflicting FROM current_labels"""

LABELED_BOT_SHARE_HOURLY_SQL = f"""{_CLEANSED},
{CURRENT_LABELS_CTE}
SELECT day_hour, count(*) AS requests, count(*) FILTER (WHERE l.label = 'bot') AS bot_requests,
       (count(*) FILTER (WHERE l.label = 'bot')) / count(*) AS bot_share
FROM dated d LEFT JOIN current_labels l ON lower(d.ip) = l.ip GROUP BY day_hour"""

LABEL_QUALITY_CHECK_SQL = f"""{_LINES},
{CURRENT_LABELS_CTE},
seen AS (SELECT lower(ip) AS ip, count(*) AS requests, count(*) FILTER (WHERE {_DECLARED}) AS declared
         FROM lines WHERE ip IS NOT NULL GROUP BY 1)
SELECT * FROM (
  SELECT l.ip, CASE WHEN s.requests IS NULL THEN 'unseen'
                    WHEN l.label = 'human' AND s.declared / s.requests >= 0.5 THEN 'declared_bot_labeled_human' END AS issue,
         l.label, l.labeler, coalesce(s.requests, 0) AS requests
  FROM current_labels l LEFT JOIN seen s USING (ip)
) WHERE issue IS NOT NULL"""

# Delivery ------------------------------------------------------------------------------------------------------

REDELIVERY_DEDUPE_SQL = "SELECT DISTINCT log_file, line_no, received_at, line FROM access_lines"

PER_FILE_INGEST_STATS_SQL = """SELECT log_file, count(*) AS rows, count(DISTINCT line_no) AS distinct_lines,
       count(*) - count(DISTINCT line_no) AS redelivered,
       count(DISTINCT line_no) FILTER (WHERE regexp_full_match(line, '[ \\t\\r\\n]*')) AS blank_lines,
       max(line_no) AS max_line_no, min(received_at) AS first_received, max(received_at) AS last_received
FROM access_lines GROUP BY log_file"""

MANIFEST_RECONCILIATION_SQL = """WITH d AS (SELECT log_file, count(DISTINCT line_no) AS n FROM access_lines GROUP BY log_file)
SELECT coalesce(m.log_file, d.log_file) AS log_file, m.server, m.declared_lines, coalesce(d.n, 0) AS delivered_lines,
       CASE WHEN m.log_file IS NULL THEN 'not_in_manifest' WHEN coalesce(d.n, 0) = 0 THEN 'not_delivered'
            WHEN m.declared_lines > coalesce(d.n, 0) THEN 'missing_lines'
            WHEN m.declared_lines < coalesce(d.n, 0) THEN 'extra_lines' ELSE 'ok' END AS state
FROM log_files m FULL OUTER JOIN d ON m.log_file = d.log_file"""

MALFORMED_LINE_QUARANTINE_SQL = f"""WITH dl AS (SELECT DISTINCT log_file, line_no, line FROM access_lines),
t AS (
  SELECT *, list_transform(list_zip(q, p),
            lambda z: coalesce(nullif(replace(z[1], '\\"', '"'), ''), nullif(z[2], ''))) AS tok,
         list_bool_or(list_transform(r[1:10], lambda x: starts_with(x, '"')
              AND NOT regexp_full_match(x, '"(?:[^"\\\\]|\\\\"?)*"') )) AS unclosed
  FROM (
    SELECT *, regexp_extract_all(' ' || s, '{_TOKEN_RE}', 1) AS q, regexp_extract_all(' ' || s, '{_TOKEN_RE}', 2) AS p,
           regexp_extract_all(' ' || s, ' ("(?:[^"\\\\]|\\\\"?)*(?:"|\\z)|[^ ]*)', 1) AS r
    FROM (SELECT *, regexp_replace(line, '\\r\\z', '') AS s FROM dl)
  )
),
c AS (
  SELECT log_file, line_no, line,
    CASE WHEN regexp_full_match(line, '\\s*') THEN 'blank'
         WHEN len(tok) < 10 OR coalesce(unclosed, false) THEN 'short'
         WHEN NOT (coalesce(regexp_full_match(tok[4], '\\[[0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}'), false)
                   AND coalesce(regexp_full_match(tok[5], '[+-][0-9]{{4}}\\]'), false)
                   AND try_strptime(substr(tok[4], 2) || ' ' || substr(tok[5], 1, 5), '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL) THEN 'time'
         WHEN NOT coalesce(regexp_full_match(tok[6], '[A-Z]+ [^ ]+ [^ ]+'), false) THEN 'request'
         WHEN NOT coalesce(regexp_full_match(tok[7], '[0-9]{{3}}'), false) THEN 'status'
         WHEN NOT coalesce(regexp_full_match(tok[8], '-|[0-9]+'), false) THEN 'size'
    END AS reason
  FROM t
)
SELECT * FROM c WHERE reason IS NOT NULL"""


# Statements by query name.
BY_QUERY = {
    "access_log_tokens": ACCESS_LOG_TOKENS_SQL,
    "hourly_per_client": HOURLY_PER_CLIENT_SQL,
    "hourly_across_clients": HOURLY_ACROSS_CLIENTS_SQL,
    "handoff_hourly_reports": HANDOFF_HOURLY_REPORTS_SQL,
    "chronological_hourly_report": CHRONOLOGICAL_HOURLY_REPORT_SQL,
    "hourly_all_methods": HOURLY_ALL_METHODS_SQL,
    "path_prefix_rollup": PATH_PREFIX_ROLLUP_SQL,
    "top_requested_paths": TOP_REQUESTED_PATHS_SQL,
    "not_found_paths": NOT_FOUND_PATHS_SQL,
    "referrer_host_counts": REFERRER_HOST_COUNTS_SQL,
    "referrer_path_transitions": REFERRER_PATH_TRANSITIONS_SQL,
    "protocol_mix_daily": PROTOCOL_MIX_DAILY_SQL,
    "response_size_histogram": RESPONSE_SIZE_HISTOGRAM_SQL,
    "oversized_responses": OVERSIZED_RESPONSES_SQL,
    "scanner_detection": SCANNER_DETECTION_SQL,
    "agent_rule_bot_clients": AGENT_RULE_BOT_CLIENTS_SQL,
    "client_profiles": CLIENT_PROFILES_SQL,
    "request_rate_spikes": REQUEST_RATE_SPIKES_SQL,
    "new_vs_returning_daily": NEW_VS_RETURNING_DAILY_SQL,
    "rolling_24h_distinct_clients": ROLLING_24H_DISTINCT_CLIENTS_SQL,
    "hourly_volume_anomalies": HOURLY_VOLUME_ANOMALIES_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "client_sessions": CLIENT_SESSIONS_SQL,
    "session_length_histogram": SESSION_LENGTH_HISTOGRAM_SQL,
    "checkout_funnel_daily": CHECKOUT_FUNNEL_DAILY_SQL,
    "also_viewed_products": ALSO_VIEWED_PRODUCTS_SQL,
    "client_path_sequences": CLIENT_PATH_SEQUENCES_SQL,
    "visit_sources": VISIT_SOURCES_SQL,
    "weekly_client_retention": WEEKLY_CLIENT_RETENTION_SQL,
    "daily_traffic_summary": DAILY_TRAFFIC_SUMMARY_SQL,
    "status_code_daily": STATUS_CODE_DAILY_SQL,
    "hourly_error_rate": HOURLY_ERROR_RATE_SQL,
    "top_clients": TOP_CLIENTS_SQL,
    "bytes_per_client": BYTES_PER_CLIENT_SQL,
    "user_agent_counts": USER_AGENT_COUNTS_SQL,
    "busiest_hour_per_day": BUSIEST_HOUR_PER_DAY_SQL,
    "weekday_hour_profile": WEEKDAY_HOUR_PROFILE_SQL,
    "exact_size_median_daily": EXACT_SIZE_MEDIAN_DAILY_SQL,
    "hot_client_share_hourly": HOT_CLIENT_SHARE_HOURLY_SQL,
    "method_status_rollup": METHOD_STATUS_ROLLUP_SQL,
    "dedupe_rate_daily": DEDUPE_RATE_DAILY_SQL,
    "approx_frequent_clients": APPROX_FREQUENT_CLIENTS_SQL,
    "current_ip_labels": CURRENT_IP_LABELS_SQL,
    "labeled_bot_share_hourly": LABELED_BOT_SHARE_HOURLY_SQL,
    "label_quality_check": LABEL_QUALITY_CHECK_SQL,
    "redelivery_dedupe": REDELIVERY_DEDUPE_SQL,
    "per_file_ingest_stats": PER_FILE_INGEST_STATS_SQL,
    "manifest_reconciliation": MANIFEST_RECONCILIATION_SQL,
    "malformed_line_quarantine": MALFORMED_LINE_QUARANTINE_SQL,
}

# Event-time windows over distinct timed lines -------------------------------------------------------

SLIDING_REQUESTS_SQL = f"""{_TIMED},
w AS (
  SELECT ip, to_timestamp(floor(epoch(event_time) / 300) * 300 - k * 300) AS window_start
  FROM timed_any, (SELECT unnest([0, 1]) AS k)
)
SELECT window_start AT TIME ZONE 'UTC' AS window_start, count(*) AS requests, count(DISTINCT ip) AS clients
FROM w GROUP BY 1"""

ERROR_ALERTS_SQL = f"""{_TIMED},
w AS (
  SELECT to_timestamp(floor(epoch(event_time) / 300) * 300) AT TIME ZONE 'UTC' AS window_start,
         CASE WHEN regexp_full_match(status_code, '[0-9]{{3}}') AND CAST(status_code AS INTEGER) BETWEEN 500 AND 599 THEN 1 ELSE 0 END AS e
  FROM timed_any
)
SELECT window_start, count(*) AS requests, CAST(sum(e) AS BIGINT) AS server_errors FROM w GROUP BY 1
HAVING count(*) >= 100 AND sum(e) >= 0.05 * count(*)"""

# The hourly reports without their ids, as kept by the incremental and streaming jobs.
PER_CLIENT_COUNTS_SQL = f"""{_LINE_LAYERS},
{CURATED_CTE},
{_PER_CLIENT}
SELECT day_hour, ip, no_put, no_post, no_head FROM per_client"""

HOURLY_TOTALS_SQL = f"""{_LINE_LAYERS},
{CURATED_CTE},
{_PER_CLIENT}
SELECT day_hour, CAST(count(*) AS BIGINT) AS no_of_clients, CAST(sum(no_put) AS BIGINT) AS no_put,
       CAST(sum(no_post) AS BIGINT) AS no_post, CAST(sum(no_head) AS BIGINT) AS no_head
FROM per_client GROUP BY day_hour"""

HOURLY_BYTES_PER_CLIENT_SQL = f"""{_LINE_LAYERS},
{CURATED_CTE}
SELECT CASE WHEN datetime LIKE '%:%' THEN replace(split_part(datetime, ':', 1) || ':' || split_part(datetime, ':', 2), ':', ' ')
            ELSE datetime END AS day_hour, ip,
       count(*) AS requests, coalesce(sum(size), 0.0) AS kb_served, count(*) FILTER (WHERE size IS NULL) AS unknown_size
FROM curated GROUP BY 1, 2"""

CURATED_ROWS_PER_DAY_SQL = f"""{_LINE_LAYERS},
{CURATED_CTE}
SELECT CASE WHEN datetime = 'Na' THEN 'Na' ELSE substr(datetime, 1, 10) END AS day, count(*) AS rows
FROM curated GROUP BY 1"""

LINES_AND_RAW_ROWS_PER_FILE_SQL = """SELECT log_file, count(*) AS lines,
       count(*) FILTER (WHERE regexp_replace(line, '\r\\z', '') <> '') AS raw_rows
FROM access_lines GROUP BY log_file"""

RAW_HANDOFF_AS_TEXT_SQL = """SELECT CAST(row_id AS VARCHAR) AS row_id,
       nullif(trim(ip, ' '), '') AS ip, nullif(trim(datetime, ' '), '') AS datetime,
       nullif(trim(method, ' '), '') AS method, nullif(trim(request, ' '), '') AS request,
       nullif(trim(status_code, ' '), '') AS status_code, nullif(trim(size, ' '), '') AS size,
       nullif(trim(referrer, ' '), '') AS referrer, nullif(trim(user_agent, ' '), '') AS user_agent
FROM raw_log_details"""

BY_QUERY.update(
    {
        "resumable_file_ingest": LINES_AND_RAW_ROWS_PER_FILE_SQL,
        "hourly_bytes_per_client": HOURLY_BYTES_PER_CLIENT_SQL,
        "incremental_hourly_merge": HOURLY_TOTALS_SQL,
        "incremental_per_client_merge": PER_CLIENT_COUNTS_SQL,
    }
)
