"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is one query over the input tables registered as views under
their own names.  The SQL is written independently of the Spark plans, as
plainly as the rules allow, and the test suite compares the jobs with it.
Shared steps are common table expressions that the queries below reuse.
"""

from __future__ import annotations

# ---------------------------------------------------------------- shared steps

_PARSED = r"""
msgs AS (SELECT DISTINCT seq, received_at, value FROM feed_messages),
j0 AS (
  SELECT seq, received_at, value,
         CASE WHEN json_valid(value) AND trim(value) <> '' THEN value::JSON END AS j
  FROM msgs
),
j1 AS (
  SELECT *, CASE
      WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed_json'
      WHEN json_type(j->'user') IS DISTINCT FROM 'OBJECT'
        OR json_type(j->'user'->'screen_name') IS DISTINCT FROM 'VARCHAR'
        OR NOT json_exists(j, '$.user.protected') THEN 'missing_user'
      ELSE 'usable' END AS outcome
  FROM j0
),
parsed AS (
  SELECT seq, received_at, outcome,
    CASE WHEN outcome = 'usable' THEN (j->>'id')::BIGINT END AS post_id,
    CASE WHEN outcome = 'usable' THEN strptime(j->>'created_at', '%a %b %d %H:%M:%S %z %Y') END AS created_at,
    CASE WHEN outcome = 'usable' THEN (j->'user'->>'id')::BIGINT END AS user_id,
    CASE WHEN outcome = 'usable' THEN j->'user'->>'screen_name' END AS screen_name,
    CASE WHEN outcome = 'usable' THEN (j->'user'->>'protected')::BOOLEAN END AS protected,
    CASE WHEN outcome = 'usable' THEN (j->'coordinates'->'coordinates'->>0)::DOUBLE END AS lon,
    CASE WHEN outcome = 'usable' THEN (j->'coordinates'->'coordinates'->>1)::DOUBLE END AS lat,
    CASE WHEN outcome = 'usable' THEN j->>'text' END AS text,
    CASE WHEN outcome = 'usable' THEN j->>'lang' END AS lang,
    CASE WHEN outcome = 'usable' THEN (j->>'in_reply_to_status_id')::BIGINT END AS reply_to,
    value
  FROM j1
),
usable AS (SELECT * FROM parsed WHERE outcome = 'usable'),
arrivals AS (SELECT *, row_number() OVER (ORDER BY seq) AS idx FROM usable)
"""

_BOXES = r"""
boxes AS (
  SELECT priority, region, west, south, east, north,
    coalesce(west <= east AND south <= north AND west BETWEEN -180 AND 180 AND east BETWEEN -180 AND 180
      AND south BETWEEN -90 AND 90 AND north BETWEEN -90 AND 90, false) AS valid
  FROM geo_boxes
),
vboxes AS (SELECT * FROM boxes WHERE valid)
"""

_TAGGED = _PARSED + "," + _BOXES + r""",
tagged AS (
  SELECT a.*, b.priority, b.region
  FROM arrivals a JOIN vboxes b
    ON a.lon BETWEEN b.west AND b.east AND a.lat BETWEEN b.south AND b.north
),
sights AS (SELECT * FROM tagged WHERE protected = false),
firsts AS (
  SELECT screen_name, arg_min(seq, (seq, priority)) AS first_seq, arg_min(idx, (seq, priority)) AS idx,
         arg_min(priority, (seq, priority)) AS priority, arg_min(region, (seq, priority)) AS region
  FROM sights GROUP BY screen_name
),
capped AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY region ORDER BY first_seq) AS rank FROM firsts)
  WHERE rank <= 1000
)
"""

# Boxes fill in ascending priority; each admits the first 1,000 names by their
# first sighting in the box, skipping names admitted by an earlier box.
_PRIORITY = _TAGGED + r""",
per_box AS (
  SELECT priority, region, screen_name, min(seq) AS first_seq, arg_min(idx, seq) AS idx FROM sights GROUP BY ALL
),
ranked_boxes AS (SELECT priority, row_number() OVER (ORDER BY priority) AS k FROM vboxes),
fold AS (
  SELECT 0 AS k, []::STRUCT(idx BIGINT, region VARCHAR, screen_name VARCHAR)[] AS admitted
  UNION ALL
  SELECT f.k + 1, list_concat(f.admitted, coalesce((
      SELECT list({'idx': idx, 'region': region, 'screen_name': screen_name} ORDER BY first_seq)
      FROM (SELECT p.* FROM per_box p JOIN ranked_boxes b ON p.priority = b.priority
            WHERE b.k = f.k + 1
              AND NOT list_contains(list_transform(f.admitted, lambda a: a.screen_name), p.screen_name)
            ORDER BY p.first_seq LIMIT 1000)), []))
  FROM fold f WHERE f.k < (SELECT count(*) FROM ranked_boxes)
),
proster AS (
  SELECT a.idx AS idx, a.region AS region, a.screen_name AS screen_name
  FROM (SELECT unnest(admitted) AS a FROM fold WHERE k = (SELECT count(*) FROM ranked_boxes))
)
"""

_ROSTER = r"""
scan AS (
  SELECT line, string_split(line, ',') AS raw FROM roster_lines
  WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
),
fields AS (SELECT line, list_transform(raw, lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f FROM scan),
read AS (
  SELECT line,
    CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS idx,
    CASE WHEN len(f) >= 2 THEN f[2] END AS region,
    CASE WHEN len(f) >= 3 THEN f[3] END AS screen_name,
    len(f)::INTEGER AS n_fields
  FROM fields
),
clean AS (
  SELECT min(idx) AS idx, lower(region) AS region, screen_name FROM read
  WHERE idx IS NOT NULL AND region IS NOT NULL AND screen_name IS NOT NULL AND region <> '' AND screen_name <> ''
  GROUP BY lower(region), screen_name
),
positioned AS (
  SELECT region, screen_name, idx, row_number() OVER (PARTITION BY region ORDER BY idx) - 1 AS position FROM clean
),
batched AS (
  SELECT region, screen_name, idx, position, (position // 150)::INTEGER AS batch_no
  FROM positioned WHERE position // 150 < 6
)
"""

_TIMELINES = r"""
okpages AS (
  SELECT screen_name, page, fetched_at, json_extract(body, '$[*]') AS arr
  FROM timeline_pages WHERE http_status = 200 AND ltrim(body) LIKE '[%' AND json_valid(body)
),
tposts0 AS (
  SELECT screen_name, page, fetched_at, (generate_subscripts(arr, 1) - 1)::INTEGER AS position,
         unnest(arr) AS p, (arr[-1]->>'id')::BIGINT - 1 AS next_max_id
  FROM okpages
),
tposts AS (
  SELECT screen_name, page, fetched_at, position, (p->>'id')::BIGINT AS post_id,
    strptime(p->>'created_at', '%a %b %d %H:%M:%S %z %Y') AS created_at,
    (p->'user'->>'id')::BIGINT AS user_id, p->>'text' AS text, p->>'lang' AS lang,
    (p->>'in_reply_to_status_id')::BIGINT AS reply_to, next_max_id
  FROM tposts0
),
dposts AS (
  SELECT screen_name, post_id, any_value(created_at) AS created_at, any_value(text) AS text,
         any_value(lang) AS lang, any_value(reply_to) AS reply_to, any_value(user_id) AS user_id
  FROM tposts GROUP BY screen_name, post_id
),
recent AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY screen_name ORDER BY post_id DESC)::INTEGER AS rank FROM dposts)
  WHERE rank <= 400
)
"""

_SCORES = r"""
used AS (
  SELECT screen_name, count(*) AS n_requests,
    arg_max(http_status, (requested_at, http_status = 200)) AS http_status,
    max(requested_at) AS requested_at,
    arg_max(body, (requested_at, http_status = 200)) AS body
  FROM score_responses GROUP BY screen_name
),
traits0 AS (
  SELECT *, CASE WHEN http_status = 200 AND json_valid(body)
    THEN json_extract(body, '$.tree.children[0].children[0].children') END AS tj
  FROM used
),
status AS (
  SELECT screen_name, n_requests, http_status, requested_at, tj,
    CASE WHEN http_status = 200 AND json_type(tj) = 'ARRAY' THEN 'ok'
         WHEN http_status = 404 THEN 'not_found'
         WHEN http_status = 429 THEN 'rate_limited'
         ELSE 'error' END AS status
  FROM traits0
),
tnodes AS (
  SELECT screen_name, (generate_subscripts(arr, 1) - 1)::INTEGER AS trait_pos, unnest(arr) AS t
  FROM (SELECT screen_name, json_extract(tj, '$[*]') AS arr FROM status WHERE status = 'ok')
),
fnodes AS (
  SELECT screen_name, t->>'id' AS trait, trait_pos,
         (generate_subscripts(arr, 1) - 1)::INTEGER AS facet_pos, unnest(arr) AS f
  FROM (SELECT *, json_extract(t, '$.children[*]') AS arr FROM tnodes)
),
flat AS (
  SELECT screen_name, trait, trait_pos, facet_pos, f->>'id' AS facet, (f->>'percentage')::DOUBLE AS percentage
  FROM fnodes
),
picked AS (
  SELECT * FROM flat
  WHERE trait_pos < 5 AND percentage IS NOT NULL AND facet IS NOT NULL AND (
       (trait = 'Openness' AND facet_pos = 3) OR (trait = 'Conscientiousness' AND facet_pos = 2)
    OR (trait = 'Extraversion' AND facet_pos = 5) OR (trait = 'Agreeableness' AND facet_pos = 1)
    OR (trait = 'Neuroticism' AND facet_pos = 4))
),
facets AS (
  SELECT screen_name, trait, facet, percentage FROM (
    SELECT *, row_number() OVER (PARTITION BY screen_name, facet ORDER BY trait_pos DESC) AS k FROM picked
  ) WHERE k = 1
)
"""

_LEXICON = r"""
toks AS (SELECT screen_name, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS token FROM recent),
tcounts AS (SELECT screen_name, token, count(*) AS n FROM toks GROUP BY ALL),
lex AS (SELECT lower(word) AS token, facet, weight FROM lexicon)
"""


def _q(*parts: str, body: str, recursive: bool = False) -> str:
    """One statement: the shared steps, then ``body`` (which may open with more steps)."""
    return ("WITH RECURSIVE " if recursive else "WITH ") + ",".join(parts) + "\n" + body


# ---------------------------------------------------------------- feed

PARSE_FEED_MESSAGES_SQL = _q(_PARSED, body="SELECT seq, received_at, outcome, post_id, created_at, user_id, screen_name, protected, lon, lat, text, lang, reply_to, value FROM parsed")

QUARANTINE_BAD_MESSAGES_SQL = _q(_PARSED, body="SELECT seq, received_at, outcome AS reason, value FROM parsed WHERE outcome <> 'usable'")

PUBLIC_POSTS_SQL = _q(_PARSED, body="SELECT seq, post_id, user_id, screen_name, created_at, lon, lat FROM usable WHERE protected = false")

NUMBER_ARRIVALS_SQL = _q(_PARSED, body="SELECT seq, idx, screen_name FROM arrivals")

VALID_GEO_BOXES_SQL = _q(_BOXES, body="SELECT priority, region, valid FROM boxes")

TAG_REGIONS_SQL = _q(_TAGGED, body="SELECT seq, priority, region, screen_name, protected, lon, lat FROM tagged")

BOX_OVERLAPS_SQL = _q(_BOXES, body="""
SELECT a.priority AS priority_a, a.region AS region_a, b.priority AS priority_b, b.region AS region_b,
  (a.west >= b.west AND a.east <= b.east AND a.south >= b.south AND a.north <= b.north)
  OR (b.west >= a.west AND b.east <= a.east AND b.south >= a.south AND b.north <= a.north) AS contains
FROM vboxes a JOIN vboxes b ON a.priority < b.priority
  AND a.west <= b.east AND b.west <= a.east AND a.south <= b.north AND b.south <= a.north""")

FIRST_SEEN_USERS_SQL = _q(_TAGGED, body="SELECT screen_name, first_seq, idx, priority, region FROM firsts")

CAP_PER_REGION_SQL = _q(_TAGGED, body="SELECT region, screen_name, first_seq, rank FROM capped")

COLLECT_ROSTER_SQL = _q(_PRIORITY, body="SELECT idx, region, screen_name FROM proster", recursive=True)

WRITE_ROSTER_LINES_SQL = _q(_PRIORITY, body="SELECT idx::VARCHAR || ',' || region || ',' || screen_name AS line FROM proster", recursive=True)

POLICY_ROSTER_DIFF_SQL = _q(_PRIORITY, body="""
SELECT region, screen_name, 'priority_only' AS side FROM (SELECT region, screen_name FROM proster EXCEPT SELECT region, screen_name FROM capped)
UNION ALL
SELECT region, screen_name, 'first_seen_only' AS side FROM (SELECT region, screen_name FROM capped EXCEPT SELECT region, screen_name FROM proster)""", recursive=True)

COLLECT_ROSTER_FIRST_SEEN_SQL = _q(_TAGGED, body="SELECT idx, region, screen_name FROM capped")

USERS_IN_SEVERAL_REGIONS_SQL = _q(_TAGGED, body="""
SELECT s.screen_name, d.n_regions, d.regions, count(*) AS n_sightings
FROM sights s JOIN (
  SELECT screen_name, count(*) AS n_regions, list(region ORDER BY priority) AS regions
  FROM (SELECT DISTINCT screen_name, priority, region FROM sights) GROUP BY screen_name HAVING count(*) >= 2
) d USING (screen_name)
GROUP BY s.screen_name, d.n_regions, d.regions""")

REGION_HOURLY_VOLUME_SQL = _q(_TAGGED, body="""
SELECT region, to_timestamp(floor(epoch_us(created_at) / 3600000000) * 3600) AS hour,
  count(DISTINCT post_id) AS n_posts, count(DISTINCT screen_name) AS n_users
FROM sights GROUP BY ALL""")

TOP_POSTERS_PER_REGION_SQL = _q(_TAGGED, body="""
SELECT region, rank, screen_name, n_posts FROM (
  SELECT region, screen_name, n_posts,
    row_number() OVER (PARTITION BY region ORDER BY n_posts DESC, screen_name COLLATE "C")::INTEGER AS rank
  FROM (SELECT region, screen_name, count(DISTINCT post_id) AS n_posts FROM sights GROUP BY ALL))
WHERE rank <= 10""")

AUTHOR_ACTIVITY_SQL = _q(_TAGGED, body="""
SELECT u.user_id, arg_max(u.screen_name, u.seq) AS last_name, count(*) AS n_messages,
  count(DISTINCT u.post_id) AS n_posts, count(*) FILTER (WHERE u.protected = false) AS n_public,
  count(*) FILTER (WHERE u.seq IN (SELECT seq FROM tagged)) AS n_tagged,
  count(*) / (SELECT count(*) FROM usable) AS share
FROM usable u GROUP BY u.user_id""")

REGION_GRID_DENSITY_SQL = _q(_TAGGED, body="""
SELECT region, floor(lon / 0.01)::BIGINT AS cell_x, floor(lat / 0.01)::BIGINT AS cell_y,
  count(DISTINCT post_id) AS n_posts, count(DISTINCT screen_name) AS n_users
FROM sights GROUP BY ALL""")

FEED_QUALITY_DAILY_SQL = _q(_TAGGED, body="""
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_messages,
  count(*) FILTER (WHERE outcome = 'malformed_json') AS malformed_json,
  count(*) FILTER (WHERE outcome = 'missing_user') AS missing_user,
  count(*) FILTER (WHERE outcome = 'usable') AS usable,
  count(*) FILTER (WHERE outcome = 'usable' AND protected IS DISTINCT FROM false) AS not_public,
  count(*) FILTER (WHERE outcome = 'usable' AND (lon IS NULL OR lat IS NULL)) AS no_point,
  count(*) FILTER (WHERE outcome = 'usable' AND lon IS NOT NULL AND lat IS NOT NULL AND seq NOT IN (SELECT seq FROM tagged)) AS outside,
  count(*) FILTER (WHERE outcome = 'usable' AND seq IN (SELECT seq FROM tagged)) AS tagged
FROM parsed GROUP BY ALL""")

REDELIVERED_POSTS_SQL = _q(_PARSED, body="""
SELECT post_id, count(DISTINCT seq) AS n_deliveries, min(seq) AS first_seq, max(seq) AS last_seq
FROM usable GROUP BY post_id HAVING count(DISTINCT seq) >= 2""")

SCREEN_NAME_CHANGES_SQL = _q(_PARSED, body="""
SELECT user_id, count(*) AS n_names, list(screen_name ORDER BY first) AS names
FROM (SELECT user_id, screen_name, min(seq) AS first FROM usable GROUP BY ALL)
GROUP BY user_id HAVING count(*) >= 2""")

CASE_COLLIDING_NAMES_SQL = _q(_PARSED, body="""
SELECT lower(screen_name) AS name_key, count(DISTINCT screen_name) AS n_names,
  list(DISTINCT screen_name ORDER BY screen_name COLLATE "C") AS names, count(DISTINCT user_id) AS n_accounts
FROM usable GROUP BY lower(screen_name) HAVING count(DISTINCT screen_name) >= 2""")

LATE_ARRIVALS_SQL = _q(_PARSED, body="""
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_posts,
  count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(created_at)) / 1e6 > 300) AS n_late,
  max((epoch_us(received_at) - epoch_us(created_at)) / 1e6)::DOUBLE AS max_lateness
FROM usable GROUP BY ALL""")

# ---------------------------------------------------------------- roster

LOAD_RAW_FEED_SQL = _q(_PARSED, body="""
SELECT row_number() OVER (ORDER BY created_at NULLS LAST, post_id NULLS LAST, value) AS idx, post_id, created_at, user_id, screen_name,
  protected, lon, lat, n_copies, value
FROM (SELECT DISTINCT ON (value) * FROM usable) u JOIN (SELECT value, count(*) AS n_copies FROM feed_messages GROUP BY ALL) USING (value)""")

PURGE_WITHDRAWN_POSTS_SQL = _q(_PARSED, body="""
, latest AS (
  SELECT * FROM usable WHERE protected = false AND post_id IS NOT NULL AND user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY seq DESC) = 1
)
SELECT post_id, seq, user_id, screen_name, created_at, lon, lat, lang, text FROM latest
WHERE post_id NOT IN (SELECT (j->>'$.delete.status.id')::BIGINT FROM j1 WHERE (j->>'$.delete.status.id') IS NOT NULL)
  AND user_id IN (SELECT user_id FROM usable GROUP BY user_id HAVING arg_max(coalesce(protected, true), seq) = false)""")

READ_ROSTER_SQL = _q(_ROSTER, body="SELECT line, idx, region, screen_name, n_fields FROM read")

ROSTER_LINE_ERRORS_SQL = _q(_ROSTER, body="""
SELECT line, CASE WHEN idx IS NULL THEN 'not_a_number' WHEN n_fields < 3 THEN 'too_few_fields'
  WHEN region = '' OR screen_name = '' THEN 'empty_field' WHEN n_fields > 3 THEN 'extra_fields' END AS reason
FROM read WHERE idx IS NULL OR n_fields <> 3 OR region = '' OR screen_name = ''""")

CLEAN_ROSTER_SQL = _q(_ROSTER, body="SELECT idx, region, screen_name FROM clean")

FILTER_ROSTER_REGIONS_SQL = _q(_ROSTER, body="SELECT idx, region, screen_name FROM clean WHERE lower(region) IN ('lisbon', 'toronto')")

ASSIGN_BATCHES_SQL = _q(_ROSTER, body="SELECT region, screen_name, idx, position, batch_no FROM batched")

TAKE_BATCH_SQL = _q(_ROSTER, body="SELECT idx, region, screen_name FROM clean WHERE lower(region) = 'toronto' ORDER BY idx LIMIT 150")

ROSTER_REGION_SIZES_SQL = _q(_ROSTER, body="""
SELECT lower(region) AS region, count(*) AS n_lines, count(DISTINCT screen_name) AS n_users,
  count(*) - count(DISTINCT screen_name) AS n_repeats, min(idx) AS min_idx, max(idx) AS max_idx
FROM read WHERE idx IS NOT NULL AND region IS NOT NULL AND screen_name IS NOT NULL GROUP BY lower(region)""")

_ATTEMPTS = "att AS (SELECT DISTINCT attempt_id, idx, lower(region) AS region, screen_name, batch_no, attempted_at, outcome FROM score_attempts)"

PENDING_USERS_SQL = _q(_ROSTER, _ATTEMPTS, body="""
SELECT idx, region, screen_name FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM att a WHERE a.idx = c.idx AND a.region = c.region)""")

BATCH_PROGRESS_REPORT_SQL = _q(_ATTEMPTS, body="""
SELECT region, batch_no, outcome, count(*) AS n_attempts, min(attempted_at) AS first_at, max(attempted_at) AS last_at
FROM att GROUP BY ALL""")

RETRY_QUEUE_SQL = _q(_ATTEMPTS, body="""
SELECT idx, region, max(screen_name) AS screen_name, count(*) AS n_attempts, max(attempted_at) AS last_at
FROM att GROUP BY idx, region HAVING bool_and(outcome = 'rate_limited')""")

# ---------------------------------------------------------------- timelines

PARSE_TIMELINE_PAGES_SQL = _q(_TIMELINES, body="SELECT * FROM tposts")

RECENT_POSTS_SQL = _q(_TIMELINES, body="SELECT screen_name, post_id, rank, created_at, text, lang, reply_to FROM recent")

TIMELINE_PAGE_SQL = _q(_TIMELINES, body="""
SELECT screen_name, ((rank - 1) // 200)::INTEGER AS page, ((rank - 1) % 200 + 1)::INTEGER AS rank, post_id FROM recent""")

_TSTATUS = r"""
tstatus AS (
  SELECT u.screen_name,
    CASE WHEN coalesce(p.n_posts, 0) > 0 THEN 'ok' WHEN u.any200 THEN 'empty'
         WHEN u.p0 = 404 THEN 'not_found' WHEN u.p0 = 429 THEN 'rate_limited' ELSE 'error' END AS status,
    coalesce(p.n_posts, 0) AS n_posts, p.newest_id, p.oldest_id
  FROM (SELECT screen_name, bool_or(http_status = 200) AS any200,
          arg_max(http_status, fetched_at) FILTER (WHERE page = 0) AS p0
        FROM timeline_pages GROUP BY screen_name) u
  LEFT JOIN (SELECT screen_name, count(DISTINCT post_id) AS n_posts, max(post_id) AS newest_id, min(post_id) AS oldest_id
             FROM tposts GROUP BY screen_name) p USING (screen_name)
)
"""

TIMELINE_LOOKUP_STATUS_SQL = _q(_TIMELINES, _TSTATUS, body="SELECT * FROM tstatus")

TIMELINE_COVERAGE_SQL = _q(_TIMELINES, body="""
SELECT u.screen_name, u.n_requests, u.n_ok, u.n_requests - u.n_ok AS n_failed,
  coalesce(p.n_post_rows, 0) AS n_post_rows, coalesce(p.n_posts, 0) AS n_posts,
  coalesce(p.n_post_rows, 0) - coalesce(p.n_posts, 0) AS n_repeats, u.first_fetch, u.last_fetch,
  coalesce(p.n_posts, 0) > 400 AS capped
FROM (SELECT screen_name, count(*) AS n_requests, count(*) FILTER (WHERE http_status = 200) AS n_ok,
        min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch FROM timeline_pages GROUP BY ALL) u
LEFT JOIN (SELECT screen_name, count(*) AS n_post_rows, count(DISTINCT post_id) AS n_posts FROM tposts GROUP BY ALL) p
USING (screen_name)""")

TIMELINE_CURSOR_FAULTS_SQL = _q(_TIMELINES, body="""
SELECT screen_name, page, fetched_at, max_id, expected_max_id FROM (
  SELECT t.screen_name, t.page, t.fetched_at, t.max_id,
    (SELECT CASE WHEN q.http_status = 200 THEN
        (SELECT min(post_id) - 1 FROM tposts x WHERE x.screen_name = q.screen_name AND x.page = q.page AND x.fetched_at = q.fetched_at) END
     FROM timeline_pages q
     WHERE q.screen_name = t.screen_name AND q.page = t.page - 1 AND q.fetched_at <= t.fetched_at
     ORDER BY q.fetched_at DESC LIMIT 1) AS expected_max_id
  FROM timeline_pages t WHERE t.page >= 1)
WHERE expected_max_id IS NOT NULL AND (max_id IS NULL OR max_id <> expected_max_id)""")

ROSTER_POSTS_SQL = _q(_ROSTER, _TIMELINES, body="""
SELECT c.region, c.screen_name, c.idx, r.post_id, r.rank FROM clean c LEFT JOIN recent r USING (screen_name)""")

CONTENT_ITEMS_SQL = _q(_TIMELINES, body="""
SELECT screen_name, user_id::VARCHAR AS userid, post_id::VARCHAR AS id, 'feed-client' AS sourceid,
  'text/plain' AS contenttype, lang AS language, text AS content, reply_to IS NOT NULL AS reply, false AS forward
FROM recent""")

REGION_REPLY_SHARE_SQL = _q(_ROSTER, _TIMELINES, body="""
SELECT c.region, count(*) AS n_posts, count(r.reply_to) AS n_replies, count(r.reply_to) / count(*) AS share
FROM clean c JOIN recent r USING (screen_name) GROUP BY c.region""")

REGION_LANGUAGE_MIX_SQL = _q(_ROSTER, _TIMELINES, body="""
SELECT region, lang, n_posts, n_posts / sum(n_posts) OVER (PARTITION BY region) AS share
FROM (SELECT c.region, r.lang, count(*) AS n_posts FROM clean c JOIN recent r USING (screen_name) GROUP BY ALL)""")

# ---------------------------------------------------------------- scoring

SCORE_LOOKUP_STATUS_SQL = _q(_SCORES, body="SELECT screen_name, status, http_status, n_requests, requested_at FROM status")

FLATTEN_TRAITS_SQL = _q(_SCORES, body="SELECT * FROM flat")

EXTRACT_FACETS_SQL = _q(_SCORES, body="SELECT * FROM facets")

FACET_CATALOG_SQL = _q(_SCORES, body="""
SELECT trait, facet_pos, facet, count(DISTINCT screen_name) AS n_users,
  count(*) FILTER (WHERE percentage IS NULL) AS n_null, avg(percentage) AS mean_percentage
FROM flat GROUP BY ALL""")

SCORE_LEXICON_SQL = _q(_TIMELINES, _LEXICON, body="""
SELECT u.screen_name, f.facet, u.n_tokens,
  coalesce((SELECT sum(t.n * l.weight) FROM tcounts t JOIN lex l USING (token)
            WHERE t.screen_name = u.screen_name AND l.facet = f.facet), 0) / u.n_tokens AS score
FROM (SELECT screen_name, sum(n) AS n_tokens FROM tcounts GROUP BY ALL) u, (SELECT DISTINCT facet FROM lex) f""")

LEXICON_COVERAGE_SQL = _q(_TIMELINES, _LEXICON, body="""
SELECT screen_name, sum(n) AS n_tokens, coalesce(sum(n) FILTER (WHERE token IN (SELECT token FROM lex)), 0) AS n_matched,
  count(*) AS n_distinct,
  coalesce(sum(n) FILTER (WHERE token IN (SELECT token FROM lex)), 0) / sum(n) AS share
FROM tcounts GROUP BY screen_name""")

MERGE_ROSTER_RUNS_SQL = _q(_PRIORITY, _ROSTER, body="""
SELECT idx, region, screen_name, 'stored' AS source FROM clean
UNION ALL
SELECT n.idx, lower(n.region), n.screen_name, 'new' FROM proster n
WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.region = lower(n.region) AND c.screen_name = n.screen_name)""", recursive=True)

# ---------------------------------------------------------------- profiles

PLAN_TIMELINE_REQUESTS_SQL = _q(_PRIORITY, _ROSTER, _TIMELINES, body="""
, names AS (
  SELECT screen_name, min(idx) AS idx FROM (
    SELECT idx, region, screen_name FROM clean
    UNION ALL SELECT idx, lower(region), screen_name FROM proster WHERE (lower(region), screen_name) NOT IN (SELECT (region, screen_name) FROM clean)
  ) GROUP BY ALL
),
state AS (
  SELECT n.*, (SELECT count(*) FROM timeline_pages p WHERE p.screen_name = n.screen_name AND page = 0 AND http_status <> 429) AS settled,
    (SELECT max(fetched_at) FROM timeline_pages p WHERE p.screen_name = n.screen_name AND page = 0 AND http_status = 200) AS t
  FROM names n
),
due AS (
  SELECT screen_name, idx, 0 AS page, NULL::BIGINT AS max_id, 2 AS n_requests FROM state WHERE settled = 0
  UNION ALL
  SELECT s.screen_name, s.idx, 1, min(p.post_id) - 1, 1
  FROM state s JOIN tposts p ON p.screen_name = s.screen_name AND p.page = 0 AND p.fetched_at = s.t
  WHERE settled > 0 AND NOT EXISTS (
    SELECT 1 FROM timeline_pages q WHERE q.screen_name = s.screen_name AND q.page = 1 AND q.http_status <> 429 AND q.fetched_at >= s.t)
  GROUP BY ALL
)
SELECT *, (coalesce(sum(n_requests) OVER (ORDER BY idx, screen_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) // 300)::BIGINT AS "window"
FROM due""", recursive=True)

_VALUES = "vals AS (SELECT b.region, b.screen_name, f.trait, f.facet, f.percentage FROM batched b JOIN facets f USING (screen_name))"

REGION_PROFILES_SQL = _q(_ROSTER, _SCORES, _VALUES, body="""
SELECT region, facet, count(*) AS n_users, sum(percentage) AS total, sum(percentage) / count(*) AS mean
FROM vals GROUP BY ALL""")

_FEED_BATCHED = r"""
fb AS (
  SELECT lower(region) AS region, screen_name, idx,
    row_number() OVER (PARTITION BY lower(region) ORDER BY idx) - 1 AS position FROM proster
)
"""

FEED_TO_REGION_PROFILES_SQL = _q(_PRIORITY, _SCORES, _FEED_BATCHED, body="""
SELECT b.region, f.facet, count(*) AS n_users, sum(f.percentage) AS total, sum(f.percentage) / count(*) AS mean
FROM fb b JOIN facets f USING (screen_name) WHERE b.position < 900 GROUP BY ALL""", recursive=True)

REGION_PROFILES_LITERAL_SQL = _q(_ROSTER, _SCORES, _VALUES, body="""
SELECT region, facet, count(*) AS n_users, sum(percentage) AS total, sum(percentage) / 1000 AS mean
FROM vals GROUP BY ALL""")

REGION_PROFILES_ALL_USERS_SQL = _q(_ROSTER, _SCORES, body="""
SELECT c.region, f.facet, count(*) AS n_users, sum(f.percentage) AS total, sum(f.percentage) / count(*) AS mean
FROM clean c JOIN facets f USING (screen_name) GROUP BY ALL""")

REGION_FACET_STATS_SQL = _q(_ROSTER, _SCORES, _VALUES, body="""
SELECT region, facet, count(*) AS n_users, avg(percentage) AS mean, stddev_samp(percentage) AS stddev,
  min(percentage) AS min, max(percentage) AS max, stddev_samp(percentage) / sqrt(count(*)) AS std_error
FROM vals GROUP BY ALL""")

REGION_PROFILE_WIDE_SQL = _q(_ROSTER, _SCORES, _VALUES, body="""
SELECT v.region, o.n_users,
  avg(percentage) FILTER (WHERE trait = 'Openness') AS openness,
  avg(percentage) FILTER (WHERE trait = 'Conscientiousness') AS conscientiousness,
  avg(percentage) FILTER (WHERE trait = 'Extraversion') AS extraversion,
  avg(percentage) FILTER (WHERE trait = 'Agreeableness') AS agreeableness,
  avg(percentage) FILTER (WHERE trait = 'Neuroticism') AS neuroticism
FROM vals v JOIN (SELECT b.region, count(DISTINCT b.screen_name) AS n_users FROM batched b
                  JOIN status s USING (screen_name) WHERE s.status = 'ok' GROUP BY b.region) o USING (region)
GROUP BY v.region, o.n_users""")

REGION_TOP_WORDS_SQL = _q(_ROSTER, _TIMELINES, _LEXICON, body="""
SELECT region, rank, token, n, n_users FROM (
  SELECT region, token, n, n_users,
    row_number() OVER (PARTITION BY region ORDER BY n DESC, token COLLATE "C")::INTEGER AS rank
  FROM (SELECT b.region, t.token, sum(t.n) AS n, count(DISTINCT t.screen_name) AS n_users
        FROM batched b JOIN tcounts t USING (screen_name) GROUP BY ALL))
WHERE rank <= 20""")


_USERS = r"""
uprof AS (
  SELECT c.idx, c.region, c.screen_name,
    CASE WHEN t.screen_name IS NULL THEN 'not_fetched' WHEN t.status <> 'ok' THEN t.status
         WHEN s.screen_name IS NULL THEN 'not_scored' ELSE s.status END AS status,
    coalesce(n.n, 0)::INTEGER AS n_posts, m.facets
  FROM clean c
  LEFT JOIN tstatus t USING (screen_name)
  LEFT JOIN status s USING (screen_name)
  LEFT JOIN (SELECT screen_name, count(*) AS n FROM recent GROUP BY ALL) n USING (screen_name)
  LEFT JOIN (SELECT screen_name, map_from_entries(list(struct_pack(k := facet, v := percentage))) AS facets
             FROM facets GROUP BY ALL) m USING (screen_name)
)
"""

USER_PROFILES_SQL = _q(_ROSTER, _TIMELINES, _TSTATUS, _SCORES, _USERS, body="""
SELECT idx, region, screen_name, status, n_posts,
  CASE WHEN status = 'ok' THEN coalesce(facets, MAP {}::MAP(VARCHAR, DOUBLE)) END AS facets
FROM uprof""")

SCORE_NEXT_BATCH_SQL = _q(_ROSTER, _TIMELINES, _TSTATUS, _SCORES, _USERS, _ATTEMPTS, body="""
SELECT idx, region, screen_name, batch_no, outcome FROM (
  SELECT c.idx, c.region, c.screen_name,
    (coalesce((SELECT max(batch_no) FROM att a WHERE a.region = c.region) + 1, 0))::INTEGER AS batch_no,
    u.status AS outcome,
    row_number() OVER (PARTITION BY c.region ORDER BY st.idx IS NOT NULL, c.idx) AS k
  FROM clean c
  LEFT JOIN (SELECT idx, region, bool_or(outcome IN ('ok', 'not_found', 'error', 'empty')) AS done
             FROM att GROUP BY ALL) st ON st.idx = c.idx AND st.region = c.region
  LEFT JOIN uprof u ON u.region = c.region AND u.screen_name = c.screen_name
  WHERE NOT coalesce(st.done, false))
WHERE k <= 150""")

_PROFILES = r"""
prof AS (
  SELECT region, facet, count(*) AS n_users, sum(percentage) AS total, sum(percentage) / count(*) AS mean
  FROM vals GROUP BY ALL
)
"""

COMPARE_REGIONS_SQL = _q(_ROSTER, _SCORES, _VALUES, _PROFILES, body="""
SELECT a.region AS region_a, b.region AS region_b, count(*) AS n_facets,
  sqrt(sum((a.mean - b.mean) * (a.mean - b.mean))) AS distance,
  map_from_entries(list(struct_pack(k := a.facet, v := a.mean - b.mean))) AS diffs
FROM prof a JOIN prof b ON a.facet = b.facet AND a.region < b.region GROUP BY ALL""")

COMPARE_REGIONS_WITHIN_LANGUAGE_SQL = _q(_ROSTER, _TIMELINES, _SCORES, _VALUES, _PROFILES, body="""
, langs AS (
  SELECT screen_name, lang FROM (SELECT screen_name, lang, count(*) AS n FROM recent WHERE lang IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY screen_name ORDER BY n DESC, lang) = 1
),
means AS (SELECT region, facet, lang, count(*) AS n, avg(percentage) AS m FROM vals JOIN langs USING (screen_name) GROUP BY ALL)
SELECT a.region AS region_a, b.region AS region_b, a.facet, count(*) AS n_languages, sum(a.n)::BIGINT AS n_a, sum(b.n)::BIGINT AS n_b,
  (SELECT mean FROM prof WHERE region = a.region AND facet = a.facet) - (SELECT mean FROM prof WHERE region = b.region AND facet = a.facet) AS raw_diff,
  sum((a.m - b.m) * a.n * b.n / (a.n + b.n)) / sum(a.n * b.n / (a.n + b.n)) AS adjusted_diff
FROM means a JOIN means b ON a.facet = b.facet AND a.lang = b.lang AND a.region < b.region GROUP BY ALL""")

REGION_PROFILE_RECORDS_SQL = _q(_ROSTER, _SCORES, _VALUES, _PROFILES, body="""
SELECT region, map_from_entries(list(struct_pack(k := facet, v := mean))) AS facets, max(n_users) AS n_users
FROM prof GROUP BY region""")

USER_REGION_AFFINITY_SQL = _q(_ROSTER, _SCORES, _VALUES, body="""
, uvec AS (
  SELECT region, screen_name,
    max(percentage) FILTER (WHERE trait = 'Openness') AS o, max(percentage) FILTER (WHERE trait = 'Conscientiousness') AS c,
    max(percentage) FILTER (WHERE trait = 'Extraversion') AS e, max(percentage) FILTER (WHERE trait = 'Agreeableness') AS a,
    max(percentage) FILTER (WHERE trait = 'Neuroticism') AS n
  FROM vals GROUP BY ALL
),
rvec AS (
  SELECT region, avg(percentage) FILTER (WHERE trait = 'Openness') AS o, avg(percentage) FILTER (WHERE trait = 'Conscientiousness') AS c,
    avg(percentage) FILTER (WHERE trait = 'Extraversion') AS e, avg(percentage) FILTER (WHERE trait = 'Agreeableness') AS a,
    avg(percentage) FILTER (WHERE trait = 'Neuroticism') AS n
  FROM vals GROUP BY region
),
dists AS (
  SELECT u.region, u.screen_name, r.region AS cand,
    sqrt((u.o - r.o) * (u.o - r.o) + (u.c - r.c) * (u.c - r.c) + (u.e - r.e) * (u.e - r.e)
         + (u.a - r.a) * (u.a - r.a) + (u.n - r.n) * (u.n - r.n)) AS d
  FROM uvec u, rvec r
  WHERE u.o IS NOT NULL AND u.c IS NOT NULL AND u.e IS NOT NULL AND u.a IS NOT NULL AND u.n IS NOT NULL
    AND r.o IS NOT NULL AND r.c IS NOT NULL AND r.e IS NOT NULL AND r.a IS NOT NULL AND r.n IS NOT NULL
)
SELECT region, screen_name, arg_min(cand, (d, cand)) AS nearest, min(d) AS distance, arg_min(cand, (d, cand)) = region AS same
FROM dists GROUP BY region, screen_name""")

SCORE_RESPONSE_ANOMALIES_SQL = _q(_SCORES, body="""
, first5 AS (
  SELECT screen_name, trait_pos, t->>'id' AS id,
    CASE t->>'id' WHEN 'Openness' THEN 3 WHEN 'Conscientiousness' THEN 2 WHEN 'Extraversion' THEN 5
                  WHEN 'Agreeableness' THEN 1 WHEN 'Neuroticism' THEN 4 END AS want,
    coalesce(json_array_length(t->'children'), 0) AS nkids, t
  FROM tnodes WHERE trait_pos < 5
),
shape AS (
  SELECT s.screen_name, json_array_length(s.tj)::INTEGER AS n_traits,
    coalesce((SELECT list(id ORDER BY trait_pos) FROM first5 f WHERE f.screen_name = s.screen_name AND f.want IS NULL), []) AS unknown_traits,
    coalesce((SELECT list(id ORDER BY trait_pos) FROM first5 f WHERE f.screen_name = s.screen_name AND f.want IS NOT NULL AND f.nkids <= f.want), []) AS short_traits,
    (SELECT count(*) FROM first5 f WHERE f.screen_name = s.screen_name AND f.want IS NOT NULL AND f.nkids > f.want
       AND (f.t->'children'->f.want)->>'percentage' IS NULL)::INTEGER AS null_facets
  FROM status s WHERE s.status = 'ok'
)
SELECT * FROM shape WHERE n_traits <> 5 OR len(unknown_traits) > 0 OR len(short_traits) > 0 OR null_facets > 0""")

REGION_PROFILES_LEXICON_SQL = _q(_ROSTER, _TIMELINES, _LEXICON, body="""
, scores AS (
  SELECT u.screen_name, f.facet,
    coalesce((SELECT sum(t.n * l.weight) FROM tcounts t JOIN lex l USING (token)
              WHERE t.screen_name = u.screen_name AND l.facet = f.facet), 0) / u.n_tokens AS score
  FROM (SELECT screen_name, sum(n) AS n_tokens FROM tcounts GROUP BY ALL) u, (SELECT DISTINCT facet FROM lex) f
)
SELECT b.region, s.facet, count(*) AS n_users, sum(s.score) AS total, sum(s.score) / count(*) AS mean
FROM batched b JOIN scores s USING (screen_name) GROUP BY ALL""")

REGION_SCORING_YIELD_SQL = _q(_ROSTER, _TIMELINES, _TSTATUS, _SCORES, body="""
SELECT b.region, count(*) AS n_users,
  count(*) FILTER (WHERE st = 'ok') AS n_ok, count(*) FILTER (WHERE st = 'not_found') AS n_not_found,
  count(*) FILTER (WHERE st = 'rate_limited') AS n_rate_limited, count(*) FILTER (WHERE st = 'error') AS n_error,
  count(*) FILTER (WHERE st = 'empty') AS n_empty, count(*) FILTER (WHERE st = 'not_fetched') AS n_not_fetched,
  count(*) FILTER (WHERE st = 'not_scored') AS n_not_scored,
  count(*) FILTER (WHERE st = 'ok') / count(*) AS ok_share
FROM (SELECT b.region, CASE WHEN t.screen_name IS NULL THEN 'not_fetched' WHEN t.status <> 'ok' THEN t.status
                            WHEN s.screen_name IS NULL THEN 'not_scored' ELSE s.status END AS st
      FROM batched b LEFT JOIN tstatus t USING (screen_name) LEFT JOIN status s USING (screen_name)) b
GROUP BY b.region""")

TRAIT_CORRELATIONS_SQL = _q(_ROSTER, _SCORES, _VALUES, body="""
, uvec AS (
  SELECT region, screen_name,
    max(percentage) FILTER (WHERE trait = 'Openness') AS openness,
    max(percentage) FILTER (WHERE trait = 'Conscientiousness') AS conscientiousness,
    max(percentage) FILTER (WHERE trait = 'Extraversion') AS extraversion,
    max(percentage) FILTER (WHERE trait = 'Agreeableness') AS agreeableness,
    max(percentage) FILTER (WHERE trait = 'Neuroticism') AS neuroticism
  FROM vals GROUP BY ALL
),
full5 AS (
  SELECT * FROM uvec WHERE openness IS NOT NULL AND conscientiousness IS NOT NULL AND extraversion IS NOT NULL
    AND agreeableness IS NOT NULL AND neuroticism IS NOT NULL
),
longv AS (
  UNPIVOT full5 ON openness, conscientiousness, extraversion, agreeableness, neuroticism INTO NAME trait VALUE v
),
ord AS (SELECT * FROM (VALUES ('openness', 0), ('conscientiousness', 1), ('extraversion', 2), ('agreeableness', 3), ('neuroticism', 4)) t(trait, k))
SELECT a.region, a.trait AS trait_a, b.trait AS trait_b, count(*) AS n_users,
  CASE WHEN count(*) >= 2 AND NOT isnan(corr(a.v, b.v)) THEN corr(a.v, b.v) END AS corr
FROM longv a JOIN longv b ON a.region = b.region AND a.screen_name = b.screen_name
JOIN ord oa ON oa.trait = a.trait JOIN ord ob ON ob.trait = b.trait
WHERE oa.k < ob.k
GROUP BY ALL""")

# A stream's final output equals its batch job's result.
STREAM_TAG_REGIONS_SQL = _q(_TAGGED, body="SELECT seq, priority, region, screen_name, lon, lat FROM tagged WHERE protected = false")
STREAM_QUARANTINE_SQL = QUARANTINE_BAD_MESSAGES_SQL
STREAM_FIRST_SEEN_SQL = FIRST_SEEN_USERS_SQL
STREAM_CAP_PER_REGION_SQL = CAP_PER_REGION_SQL
STREAM_REGION_HOURLY_VOLUME_SQL = REGION_HOURLY_VOLUME_SQL
STREAM_FEED_QUALITY_SQL = FEED_QUALITY_DAILY_SQL
COLLECT_ROSTER_STREAM_SQL = COLLECT_ROSTER_SQL

# Boxes take turns: each starts after the message that filled the one before.
COLLECT_ROSTER_LIVE_SQL = _q(_TAGGED, body="""
, live_boxes AS (SELECT priority, row_number() OVER (ORDER BY priority) AS k FROM vboxes),
turns AS (
  SELECT 0 AS k, 0::BIGINT AS after, []::STRUCT(idx BIGINT, region VARCHAR, screen_name VARCHAR)[] AS admitted
  UNION ALL
  SELECT t.k + 1, CASE WHEN len(new) = 1000 THEN new[1000].idx ELSE 9223372036854775807 END, list_concat(t.admitted, new)
  FROM (SELECT t.*, coalesce((
      SELECT list({'idx': idx, 'region': region, 'screen_name': screen_name} ORDER BY idx)
      FROM (SELECT s.region, s.screen_name, min(s.idx) AS idx FROM sights s JOIN live_boxes b ON s.priority = b.priority
            WHERE b.k = t.k + 1 AND s.idx > t.after
              AND NOT list_contains(list_transform(t.admitted, lambda a: a.screen_name), s.screen_name)
            GROUP BY ALL ORDER BY 3 LIMIT 1000)), []) AS new
    FROM turns t WHERE t.k < (SELECT count(*) FROM live_boxes)) t
)
SELECT a.idx AS idx, a.region AS region, a.screen_name AS screen_name
FROM (SELECT unnest(admitted) AS a FROM turns WHERE k = (SELECT count(*) FROM live_boxes))""", recursive=True)


def all_queries() -> dict[str, str]:
    """Query name -> SQL, for every constant above."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[: -len("_SQL")].lower()] = value
    return out
