"""Common table expressions (CTEs) shared by the queries' reference SQL."""

from footfall.queries.period import AS_OF


def null_if_marker_sql(expr: str) -> str:
    """Return SQL that converts `expr` to NULL if it is empty or 'null' (case-insensitive)."""
    return f"CASE WHEN lower({expr}) NOT IN ('', 'null') THEN {expr} END"


LINES = r"""
fields AS (SELECT *, string_split(line_text, chr(9)) AS f FROM log_lines),
lines AS (
    SELECT *, CASE WHEN line_no = 1 THEN 'first_line'
                   WHEN len(f) <> 5 THEN 'field_count'
                   WHEN NOT regexp_full_match(f[1], '/[^\x09-\x0d ]+') THEN 'bad_app'
                   WHEN NOT regexp_full_match(f[3], '/[^\x09-\x0d ]*') THEN 'bad_path'
                   WHEN f[5] = '' THEN 'no_time' END AS reason
    FROM fields)"""

REQUESTS = rf"""{LINES},
requests AS (
    SELECT *, ts::DATE AS day FROM (
        SELECT file_name, line_no, f[1] AS app, {null_if_marker_sql("f[2]")} AS corp_id, f[3] AS path,
               CASE WHEN f[4] LIKE '[_%]' THEN f[4][2:-2] END AS args,
               CASE WHEN regexp_matches(f[5], '^\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d') AND f[5] NOT LIKE '0000%'
                    THEN try_strptime(f[5][1:19], '%Y-%m-%d %H:%M:%S') END AS ts
        FROM lines WHERE reason IS NULL)),
visits AS (SELECT * FROM requests WHERE corp_id IS NOT NULL AND ts IS NOT NULL)"""

SESSIONS = f"""{REQUESTS},
gaps AS (SELECT *, date_diff('second', lag(ts) OVER (PARTITION BY app, corp_id ORDER BY ts), ts) AS gap FROM visits),
numbered AS (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY app, corp_id ORDER BY ts) AS visit FROM gaps)"""

_KEYWORD = """trim(replace(string_split(args, ',')[4], '"', ''), ' ')"""

EVENTS = f"""{REQUESTS},
carriers AS (SELECT * FROM requests WHERE regexp_full_match(corp_id, '[0-9]+') AND args IS NOT NULL),
product_clicks AS (
    SELECT * FROM (
        SELECT corp_id, unnest(string_split(replace(args, '"', ''), ',')) AS product_id, ts
        FROM carriers WHERE path = '/mobile/queryQuoteAndArticle')
    WHERE {null_if_marker_sql("product_id")} IS NOT NULL),
category_clicks AS (
    SELECT * FROM (
        SELECT corp_id, regexp_extract(args, ':([^,}}]*)', 1) AS parent_id, ts
        FROM carriers WHERE path = '/mobile/querySubscribe2')
    WHERE {null_if_marker_sql("parent_id")} IS NOT NULL),
searches AS (
    SELECT corp_id, {null_if_marker_sql("string_split(args, ',')[2]")} AS group_id, {null_if_marker_sql(_KEYWORD)} AS keyword, ts, file_name
    FROM carriers WHERE path = '/mobile/queryQuanPublishBySearch'),
clicks AS (
    SELECT corp_id, product_id, NULL::VARCHAR AS parent_id, ts FROM product_clicks
    UNION ALL SELECT corp_id, NULL, parent_id, ts FROM category_clicks),
click_counts AS (SELECT corp_id, product_id, parent_id, count(*) AS clicks FROM clicks GROUP BY ALL),
group_searches AS (
    SELECT corp_id, group_id, count(*) AS searches FROM searches WHERE group_id IS NOT NULL GROUP BY ALL)"""

RECENCY_WEIGHTS = f"""{EVENTS},
heated AS (
    SELECT *, 1 / greatest(date_sub('hour', ts, TIMESTAMP '{AS_OF}'), 1) AS heat
    FROM searches WHERE keyword IS NOT NULL AND ts <= TIMESTAMP '{AS_OF}'),
prefixed AS (SELECT keyword[1:n] AS prefix, keyword, heat FROM heated, range(1, 6) t(n) WHERE n <= length(keyword)),
prefix_scores AS (SELECT prefix, sum(heat) AS score, count(*) AS searches FROM prefixed GROUP BY ALL)"""

STATUSES = f"""{REQUESTS},
hours AS (SELECT app, corp_id, day, hour(ts)::INT AS hour, count(*) AS hits FROM visits GROUP BY ALL),
days AS (
    SELECT app, corp_id, day, sum(hits) AS hits, count(*) AS hours, max(hits) AS peak,
           max(hits) >= CASE WHEN count(*) > 1 THEN 3 ELSE 6 END AS is_active
    FROM hours GROUP BY app, corp_id, day),
observed AS (SELECT count(DISTINCT file_name) AS n_days FROM log_lines),
statuses AS (
    SELECT app, corp_id, sum(hits)::BIGINT AS hits, count(*) FILTER (is_active) AS active_days,
           CASE WHEN sum(hits) < 3 * n_days THEN 'low_volume'
                WHEN bool_or(is_active) THEN 'active' ELSE 'no_active_day' END AS status
    FROM days, observed GROUP BY app, corp_id, n_days)"""

SUBSCRIPTIONS = f"""
subscriptions AS (
    SELECT DISTINCT {null_if_marker_sql("corp_id")} AS corp_id, {null_if_marker_sql("product_id")} AS product_id,
           {null_if_marker_sql("parent_id")} AS parent_id
    FROM product_subscriptions)"""

EARNED_POINTS = f"""{EVENTS}, {SUBSCRIPTIONS},
earned AS (
    SELECT corp_id, product_id, sum(direct)::BIGINT AS direct, sum(inherited)::BIGINT AS inherited,
           sum(direct + inherited)::BIGINT AS score
    FROM (SELECT corp_id, product_id, 5 AS direct, 0 AS inherited FROM product_clicks
          UNION ALL SELECT corp_id, product_id, 0, 1 FROM category_clicks JOIN subscriptions USING (corp_id, parent_id))
    WHERE product_id IS NOT NULL GROUP BY ALL)"""

ACTIVITY = rf"""
activity AS (
    SELECT line_id, {null_if_marker_sql("f[1]")} AS corp_id, {null_if_marker_sql("f[2]")} AS product_id, {null_if_marker_sql("f[3]")} AS parent_id,
           try_cast(f[4] AS BIGINT) AS clicks,
           CASE WHEN regexp_full_match(f[5], '\d{{4}}-\d\d-\d\d') AND f[5] NOT LIKE '0000%'
                THEN try_cast(f[5] AS DATE) END AS click_date
    FROM (SELECT line_id, string_split(rtrim(line_text, chr(9)), chr(9)) AS f FROM activity_lines)
    WHERE len(f) >= 5 AND ({null_if_marker_sql("f[4]")} IS NULL OR regexp_full_match(f[4], '-?[0-9]{{1,10}}')))"""

POINTS = f"""
points AS (
    SELECT corp_id, product_id, sum(points)::BIGINT AS score FROM interest_points
    WHERE {null_if_marker_sql("corp_id")} IS NOT NULL AND {null_if_marker_sql("product_id")} IS NOT NULL AND points IS NOT NULL
    GROUP BY ALL)"""


def build_neighbours_sql(scores_table: str) -> str:
    """Build the holdings, weights, neighbours and suggestions CTEs from a table of summed scores."""
    return f"""
held AS (SELECT corp_id, product_id, score FROM {scores_table} WHERE score > 0),
weights AS (SELECT product_id, sum(score)::BIGINT AS freq, 1 / (ln(sum(score)) + 1) AS weight FROM held GROUP BY ALL),
totals AS (SELECT corp_id, sum(weight) AS total FROM held JOIN weights USING (product_id) GROUP BY ALL),
neighbours AS (
    SELECT a.corp_id, b.corp_id AS neighbor_id, abs(round(1 - 2 * sum(weight) / (x.total + y.total), 9)) AS distance
    FROM held a JOIN held b USING (product_id) JOIN weights USING (product_id)
    JOIN totals x ON x.corp_id = a.corp_id JOIN totals y ON y.corp_id = b.corp_id
    WHERE a.corp_id <> b.corp_id GROUP BY a.corp_id, b.corp_id, x.total, y.total HAVING distance <= 0.5),
suggestions AS (
    SELECT n.*, theirs.product_id FROM neighbours n JOIN held theirs ON theirs.corp_id = n.neighbor_id
    WHERE NOT EXISTS (FROM held own WHERE own.corp_id = n.corp_id AND own.product_id = theirs.product_id))"""


NEIGHBOURS = f"{POINTS}, {build_neighbours_sql('points')}"
