"""Expected-result SQL (DuckDB dialect) stating the final results of the stream jobs.

A stream job's final result over a whole table equals a batch query over it;
these are those batch queries.
"""

from moodstream.plans.posts_sql import SCORED_POSTS_CTE, scored_cte

_LETTERS = r"\p{L}+"
_HAS_HAPPY = f"list_contains(regexp_extract_all(lower(text), '{_LETTERS}'), 'happy')"

PUBLISH_SENTIMENT_STREAM_SQL = f"""
WITH {SCORED_POSTS_CTE}
SELECT text AS key, label AS value FROM scored WHERE lang = 'en' AND text IS NOT NULL AND {_HAS_HAPPY}
"""

CONSOLE_SCORED_POSTS_SQL = PUBLISH_SENTIMENT_STREAM_SQL

PUBLISH_WITH_AUDIT_TABLE_SQL = f"""
WITH {SCORED_POSTS_CTE}
SELECT post_id, received_at, text AS key, label AS value FROM scored
WHERE lang = 'en' AND text IS NOT NULL AND {_HAS_HAPPY}
"""

POSTS_STREAM_DEDUP_SQL = "SELECT DISTINCT post_id, created_at, received_at, user_id, lang, text FROM posts"

FEED_PARTITION_PROGRESS_SQL = """
SELECT topic, partition, count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max(timestamp) AS max_timestamp
FROM post_feed GROUP BY topic, partition
"""

WINDOWED_SENTIMENT_STREAM_SQL = f"""
WITH {SCORED_POSTS_CTE}
SELECT time_bucket(INTERVAL 10 MINUTE, created_at AT TIME ZONE 'UTC') AS window_start, label, count(*) AS posts
FROM scored WHERE lang = 'en' GROUP BY ALL
"""

SLIDING_SENTIMENT_AVERAGE_SQL = f"""
WITH {SCORED_POSTS_CTE},
e AS (SELECT created_at AT TIME ZONE 'UTC' AS ts, weighted FROM scored WHERE lang = 'en' AND main_class >= 0),
w AS (SELECT time_bucket(INTERVAL 15 MINUTE, ts) - INTERVAL (15 * k) MINUTE AS window_start, weighted
      FROM e, range(0, 4) r(k))
SELECT window_start, count(*) AS posts, avg(weighted) AS avg_weighted FROM w GROUP BY window_start
"""

KEYWORD_MENTIONS_HOURLY_SQL = f"""
WITH t AS (SELECT track_id, topic, keywords, langs, list_transform(keywords, lambda k: lower(trim(k))) AS kws FROM tracks),
p AS (SELECT created_at, lang, coalesce(regexp_extract_all(lower(text), '{_LETTERS}'), []) AS ws FROM posts)
SELECT t.track_id, date_trunc('hour', p.created_at AT TIME ZONE 'UTC') AS hour, t.topic, count(*) AS posts
FROM p, t
WHERE (t.langs IS NULL OR (p.lang IS NOT NULL AND list_contains(t.langs, p.lang)))
  AND (len(t.keywords) = 0 OR len(list_intersect(t.kws, p.ws)) > 0)
GROUP BY ALL
"""

USER_SESSIONS_SQL = f"""
WITH {SCORED_POSTS_CTE},
o AS (SELECT user_id, created_at AT TIME ZONE 'UTC' AS ts, label,
             lag(created_at AT TIME ZONE 'UTC') OVER (PARTITION BY user_id ORDER BY created_at) AS prev
      FROM scored),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                    OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid
      FROM o)
SELECT user_id, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS posts,
       count(*) FILTER (WHERE label = 'NEGATIVE') AS negative
FROM g GROUP BY user_id, sid
"""

# A valid post record: valid UTF-8 holding a JSON object with an integer id
# and a created_at string in the one accepted UTC form.
_FEED = r"""
f AS (SELECT topic, partition, "offset", timestamp, value,
             CASE WHEN decode(value) IS NOT NULL AND json_valid(decode(value))
                       AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
      FROM post_feed),
d AS (SELECT *, json_type(j, '$.id') AS id_type,
             CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' THEN j ->> '$.created_at' END AS created_raw,
             CASE WHEN json_type(j, '$.lang') = 'VARCHAR' THEN j ->> '$.lang' END AS lang,
             CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN j ->> '$.text' END AS text,
             CASE WHEN json_type(j, '$.user.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.user.id' AS BIGINT) END AS user_id
      FROM f)
"""

POST_FEED_INGEST_SELECT = r"""
SELECT topic, partition, "offset", TRY_CAST(j ->> '$.id' AS BIGINT) AS post_id,
       strptime(created_raw, '%Y-%m-%dT%H:%M:%S.%gZ') AS created_at, timestamp AS received_at, user_id, lang, text
FROM d
WHERE id_type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(j ->> '$.id' AS BIGINT) IS NOT NULL
  AND regexp_full_match(created_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
  AND try_strptime(created_raw, '%Y-%m-%dT%H:%M:%S.%gZ') IS NOT NULL
"""

POST_FEED_INGEST_SQL = "WITH " + _FEED + POST_FEED_INGEST_SELECT

PUBLISH_FEED_SENTIMENT_SQL = "WITH " + _FEED + ", " + scored_cte(
    "SELECT topic, partition, \"offset\", lang, text FROM d WHERE j IS NOT NULL") + f"""
SELECT topic, partition, "offset", text AS key, label AS value FROM scored
WHERE lang = 'en' AND text IS NOT NULL AND {_HAS_HAPPY}
"""

PUBLISH_TRACKED_TOPICS_SQL = "WITH " + _FEED + ", " + scored_cte(
    "SELECT topic, partition, \"offset\", lang, text FROM d WHERE j IS NOT NULL") + f""",
t AS (SELECT track_id, topic, keywords, langs, list_transform(keywords, lambda k: lower(trim(k))) AS kws FROM tracks),
q AS (SELECT *, coalesce(regexp_extract_all(lower(text), '{_LETTERS}'), []) AS words FROM scored)
SELECT t.track_id, t.topic, q.topic AS source_topic, q.partition AS source_partition, q."offset" AS source_offset,
       q.text AS key, q.label AS value
FROM q, t
WHERE (t.langs IS NULL OR (q.lang IS NOT NULL AND list_contains(t.langs, q.lang)))
  AND (len(t.keywords) = 0 OR len(list_intersect(t.kws, q.words)) > 0)
"""

LIVE_TOPIC_DASHBOARD_SQL = "WITH " + _FEED + ", " + scored_cte(f"""
    SELECT DISTINCT post_id, created_at, lang, text FROM ({POST_FEED_INGEST_SELECT})""") + f""",
t AS (SELECT topic, keywords, langs, list_transform(keywords, lambda k: lower(trim(k))) AS kws FROM tracks),
q AS (SELECT *, coalesce(regexp_extract_all(lower(text), '{_LETTERS}'), []) AS words FROM scored),
m AS (SELECT DISTINCT t.topic, q.rid, date_trunc('hour', q.created_at) AS hour, q.label FROM q, t
      WHERE (t.langs IS NULL OR (q.lang IS NOT NULL AND list_contains(t.langs, q.lang)))
        AND (len(t.keywords) = 0 OR len(list_intersect(t.kws, q.words)) > 0))
SELECT topic, hour, count(*) AS posts, count(*) FILTER (WHERE label = 'NEGATIVE') AS negative,
       count(*) FILTER (WHERE label = 'NEUTRAL') AS neutral, count(*) FILTER (WHERE label = 'POSITIVE') AS positive,
       count(*) FILTER (WHERE label = 'NOT_UNDERSTOOD') AS not_understood
FROM m GROUP BY topic, hour
"""

LEXICON_SWITCH_PREVIEW_SQL = f"""
WITH old AS (WITH {scored_cte("SELECT *, row_number() OVER () AS row_id FROM posts")} SELECT row_id, label FROM scored WHERE lang = 'en'),
new AS (WITH {scored_cte("SELECT *, row_number() OVER () AS row_id FROM posts", "lexicon_wide")} SELECT row_id, label FROM scored WHERE lang = 'en')
SELECT old.label AS old_label, new.label AS new_label, count(*) AS posts FROM old JOIN new USING (row_id) GROUP BY ALL
"""

SENTIMENT_CORRECTIONS_SQL = f"""
WITH {SCORED_POSTS_CTE},
v AS (SELECT post_id, received_at, text, label,
             row_number() OVER (PARTITION BY post_id, received_at ORDER BY encode(text) DESC NULLS LAST, created_at DESC, user_id DESC) AS rn
      FROM scored WHERE lang = 'en'),
b AS (SELECT *, lag(label) OVER (PARTITION BY post_id ORDER BY received_at) AS old_label FROM v WHERE rn = 1)
SELECT post_id, received_at, text, old_label, label AS new_label FROM b WHERE old_label <> label
"""

SENTIMENT_DASHBOARD_COUNTS_SQL = """
SELECT topic, decode(value) AS label, count(*) AS messages FROM messages GROUP BY topic, decode(value)
"""

SENTIMENT_DASHBOARD_HOURLY_SQL = """
SELECT topic, decode(value) AS label, date_trunc('hour', timestamp AT TIME ZONE 'UTC') AS window_start,
       count(*) AS messages
FROM messages GROUP BY ALL
"""

POSTS_LATEST_UPSERT_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at DESC,
                                        encode(text) DESC NULLS LAST, created_at DESC, user_id DESC,
                                        encode(lang) DESC NULLS LAST) AS rn,
                  count(DISTINCT received_at) OVER (PARTITION BY post_id) AS versions
           FROM posts)
SELECT post_id, created_at, received_at, user_id, lang, text, versions FROM r WHERE rn = 1
"""

POST_STREAM_SQL = "SELECT post_id, created_at, received_at, user_id, lang, text FROM posts"

TOPIC_SOURCE_SQL = """
SELECT topic, partition, "offset", timestamp, decode(key) AS key, decode(value) AS value FROM messages
"""

MESSAGE_SEARCH_SQL = f"""
WITH m AS (SELECT decode(key) AS text, count(*) AS records FROM messages WHERE key IS NOT NULL GROUP BY ALL),
d AS (SELECT *, len(words) AS length FROM (SELECT *, regexp_extract_all(lower(text), '{_LETTERS}') AS words FROM m) WHERE len(words) > 0),
a AS (SELECT count(*) AS number, avg(length) AS mean_length FROM d),
k AS (SELECT DISTINCT track_id, lower(trim(k)) AS word FROM (SELECT track_id, unnest(keywords) AS k FROM tracks)),
h AS (SELECT word, text, length, records, len(list_filter(words, lambda w: w = word)) AS times
      FROM d, (SELECT DISTINCT word FROM k) WHERE list_contains(words, word)),
r AS (SELECT word, ln(1 + (number - count(*) + 0.5) / (count(*) + 0.5)) AS rarity FROM h, a GROUP BY word, number),
s AS (SELECT track_id, text, records,
             round(sum(rarity * times / (times + 0.3 + 0.9 * length / mean_length)), 6) AS score
      FROM k JOIN h USING (word) JOIN r USING (word), a GROUP BY ALL)
SELECT track_id, row_number() OVER (PARTITION BY track_id ORDER BY score DESC, text) AS rank, text, score, records
FROM s QUALIFY rank <= 10
"""
