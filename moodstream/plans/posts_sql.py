"""Expected-result SQL (DuckDB dialect) stating what the post jobs return.

Each constant is a complete query over views named after the tables. They are
written in the row form (one row per sentence, then per word, joined to the
lexicon) so they check the array form of the Spark scorer independently.
"""

# Sentence pattern, ASCII white space and letter runs, as RE2 patterns.
_SENTENCE = r"[^.!?\t\n\x0B\f\r ][^.!?]*[.!?]*"
_TRAILING_WS = r"[\t\n\x0B\f\r ]+$"
_LETTERS = r"\p{L}+"
_ASTRAL = r"[^\x{10000}-\x{10FFFF}]"


def scored_cte(source: str, lexicon: str = "lexicon") -> str:
    """CTEs scoring the ``text`` of every row of ``source`` with a lexicon table.

    ``p`` is the source with a row id, ``sentences`` one row per sentence with
    its UTF-16 length and class, ``scored`` the source rows with main_class,
    average, weighted and label.
    """
    return f"""
p AS (SELECT *, row_number() OVER () AS rid FROM ({source})),
sl AS (SELECT rid, regexp_extract_all(text, '{_SENTENCE}') AS parts FROM p WHERE text IS NOT NULL),
s1 AS (SELECT rid, unnest(parts) AS raw, generate_subscripts(parts, 1) AS pos FROM sl),
s2 AS (SELECT rid, pos, regexp_replace(raw, '{_TRAILING_WS}', '') AS sentence FROM s1),
s3 AS (SELECT rid, pos, sentence,
              CAST(length(sentence) + length(regexp_replace(sentence, '{_ASTRAL}', '', 'g')) AS INTEGER) AS n,
              regexp_extract_all(lower(sentence), '{_LETTERS}') AS ws
       FROM s2),
w1 AS (SELECT rid, pos, ws, unnest(ws) AS word, generate_subscripts(ws, 1) AS j FROM s3),
w2 AS (SELECT rid, pos, word,
              CASE WHEN j > 1 AND ws[j - 1] IN ('not', 'no', 'never') THEN -1 ELSE 1 END AS sign FROM w1),
sc AS (SELECT rid, pos, sum(coalesce(l.weight, 0) * sign) AS total
       FROM w2 LEFT JOIN {lexicon} l ON l.term = w2.word GROUP BY rid, pos),
sentences AS (SELECT s3.rid, s3.pos, s3.sentence, s3.n,
                     CAST(least(greatest(2 + coalesce(sc.total, 0), 0), 4) AS INTEGER) AS class
              FROM s3 LEFT JOIN sc ON sc.rid = s3.rid AND sc.pos = s3.pos),
per_post AS (SELECT rid, count(*) AS k,
                    first(class ORDER BY n DESC, pos ASC) AS main_class,
                    sum(class)::DOUBLE / count(*) AS average,
                    sum(class * n)::DOUBLE / sum(n) AS weighted
             FROM sentences GROUP BY rid),
scored AS (SELECT p.*, coalesce(pp.main_class, -1) AS main_class,
                  coalesce(pp.average, -1.0) AS average, coalesce(pp.weighted, -1.0) AS weighted,
                  CASE WHEN coalesce(pp.weighted, -1.0) <= 0 THEN 'NOT_UNDERSTOOD'
                       WHEN pp.weighted < 1.5 THEN 'NEGATIVE'
                       WHEN pp.weighted < 3.0 THEN 'NEUTRAL'
                       WHEN pp.weighted < 4.5 THEN 'POSITIVE'
                       ELSE 'NOT_UNDERSTOOD' END AS label
           FROM p LEFT JOIN per_post pp ON pp.rid = p.rid)
"""


SCORED_POSTS_CTE = scored_cte("SELECT * FROM posts")

_HAS_HAPPY = f"list_contains(regexp_extract_all(lower(text), '{_LETTERS}'), 'happy')"

POST_SENTIMENT_SCORES_SQL = f"""
WITH {SCORED_POSTS_CTE}
SELECT post_id, received_at, CAST(main_class AS INTEGER) AS main_class, average, weighted, label FROM scored
"""

SENTENCE_CLASSES_SQL = f"""
WITH {SCORED_POSTS_CTE}
SELECT p.post_id, p.received_at, CAST(s.pos AS INTEGER) AS pos, s.sentence, s.n, s.class
FROM sentences s JOIN p ON p.rid = s.rid
"""

SENTENCE_SPLIT_SQL = f"""
WITH {SCORED_POSTS_CTE}
SELECT p.post_id, p.received_at, CAST(s.pos AS INTEGER) AS pos, s.sentence, s.n
FROM sentences s JOIN p ON p.rid = s.rid
"""

HAPPY_SENTIMENT_BREAKDOWN_SQL = f"""
WITH {SCORED_POSTS_CTE}
SELECT label, count(*) AS posts FROM scored
WHERE lang = 'en' AND text IS NOT NULL AND {_HAS_HAPPY}
GROUP BY label
"""

KEYWORD_FILTER_SQL = f"""
SELECT post_id, received_at, text FROM posts WHERE text IS NOT NULL AND {_HAS_HAPPY}
"""

LANGUAGE_FILTER_SQL = """
SELECT post_id, received_at, lang FROM posts WHERE lang = 'en'
"""

LABEL_DISTRIBUTION_BY_LANG_SQL = f"""
WITH {SCORED_POSTS_CTE}
SELECT lang, label, count(*) AS posts FROM scored GROUP BY lang, label
"""

HOURLY_SENTIMENT_TREND_SQL = f"""
WITH {SCORED_POSTS_CTE}
SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC') AS hour, count(*) AS posts,
       count(*) FILTER (WHERE label = 'NEGATIVE') AS negative,
       count(*) FILTER (WHERE label = 'NEUTRAL') AS neutral,
       count(*) FILTER (WHERE label = 'POSITIVE') AS positive,
       count(*) FILTER (WHERE label = 'NOT_UNDERSTOOD') AS not_understood,
       avg(weighted) FILTER (WHERE main_class >= 0) AS avg_weighted
FROM scored WHERE lang = 'en' GROUP BY 1
"""

USER_SENTIMENT_PROFILE_SQL = f"""
WITH {SCORED_POSTS_CTE}
SELECT user_id, count(*) AS posts, count(*) FILTER (WHERE main_class >= 0) AS scored,
       count(*) FILTER (WHERE label = 'NEGATIVE') AS negative,
       count(*) FILTER (WHERE label = 'POSITIVE') AS positive,
       avg(weighted) FILTER (WHERE main_class >= 0) AS avg_weighted
FROM scored GROUP BY user_id
"""

TOP_POSTING_USERS_SQL = """
WITH c AS (SELECT user_id, count(*) AS posts FROM posts GROUP BY user_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY posts DESC, user_id ASC) AS INTEGER) AS rank, user_id, posts FROM c)
SELECT rank, user_id, posts, posts::DOUBLE / (SELECT count(*) FROM posts) AS share FROM r WHERE rank <= 10
"""

TOP_NEGATIVE_USERS_SQL = f"""
WITH {SCORED_POSTS_CTE},
c AS (SELECT user_id, count(*) AS negative_posts FROM scored WHERE lang = 'en' AND label = 'NEGATIVE' GROUP BY user_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY negative_posts DESC, user_id ASC) AS INTEGER) AS rank, user_id, negative_posts FROM c)
SELECT rank, user_id, negative_posts FROM r WHERE rank <= 20
"""

HASHTAG_COUNTS_SQL = r"""
WITH t AS (SELECT DISTINCT rid, tag FROM (
             SELECT row_number() OVER () AS rid,
                    unnest(regexp_extract_all(lower(text), '#[\p{L}\p{Nd}_]+')) AS tag
             FROM posts WHERE text IS NOT NULL)),
c AS (SELECT tag AS hashtag, count(*) AS posts FROM t GROUP BY tag),
r AS (SELECT CAST(row_number() OVER (ORDER BY posts DESC, hashtag ASC) AS INTEGER) AS rank, hashtag, posts FROM c)
SELECT rank, hashtag, posts FROM r WHERE rank <= 50
"""

LATE_ARRIVALS_DAILY_SQL = """
WITH d AS (SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
                  (epoch_us(received_at) - epoch_us(created_at)) / 1e6 AS delay FROM posts)
SELECT day, count(*) AS rows, count(*) FILTER (WHERE delay > 3600) AS late_rows,
       max(delay) AS max_delay_seconds FROM d GROUP BY day
"""

KEYED_SAMPLE_POSTS_SQL = """
SELECT * FROM posts
WHERE CAST(('0x' || substr(md5('42:' || CAST(post_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 = 0
"""

REPEATED_TEXTS_SQL = r"""
WITH c AS (SELECT text, count(*) AS rows, count(DISTINCT user_id) AS users, min(created_at) AS first_seen
           FROM posts WHERE regexp_matches(text, '[^\t\n\x0B\f\r ]') GROUP BY text HAVING count(*) >= 5),
r AS (SELECT CAST(row_number() OVER (ORDER BY rows DESC, text ASC) AS INTEGER) AS rank, * FROM c)
SELECT rank, text, rows, users, first_seen FROM r WHERE rank <= 100
"""

LEXICON_TERM_HITS_SQL = f"""
WITH e AS (SELECT row_number() OVER () AS rid, regexp_extract_all(lower(text), '{_LETTERS}') AS ws
           FROM posts WHERE lang = 'en' AND text IS NOT NULL),
w AS (SELECT rid, unnest(ws) AS word FROM e),
c AS (SELECT word, count(DISTINCT rid) AS posts, count(*) AS occurrences FROM w GROUP BY word)
SELECT l.term, l.weight, coalesce(c.posts, 0) AS posts, coalesce(c.occurrences, 0) AS occurrences
FROM lexicon l LEFT JOIN c ON c.word = l.term
"""

NEGATIVE_SPIKE_HOURS_SQL = f"""
WITH {SCORED_POSTS_CTE},
h AS (SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC') AS hour, count(*) AS posts,
             count(*) FILTER (WHERE label = 'NEGATIVE') AS negative
      FROM scored WHERE lang = 'en' GROUP BY 1),
s AS (SELECT hour, posts, negative, negative::DOUBLE / posts AS share FROM h),
b AS (SELECT s.*, (SELECT avg(x.share) FROM s x WHERE x.hour >= s.hour - INTERVAL 24 HOUR AND x.hour < s.hour) AS baseline FROM s)
SELECT hour, posts, negative, share, baseline,
       coalesce(posts >= 20 AND baseline IS NOT NULL AND share > 1.5 * baseline, false) AS spike FROM b
"""

TRACK_MATCHES_SQL = f"""
WITH t AS (SELECT track_id, topic, keywords, langs,
                  list_transform(keywords, lambda k: lower(trim(k))) AS kws FROM tracks),
p AS (SELECT post_id, received_at, lang, coalesce(regexp_extract_all(lower(text), '{_LETTERS}'), []) AS ws FROM posts)
SELECT t.track_id, t.topic, p.post_id, p.received_at
FROM p, t
WHERE (t.langs IS NULL OR (p.lang IS NOT NULL AND list_contains(t.langs, p.lang)))
  AND (len(t.keywords) = 0 OR len(list_intersect(t.kws, p.ws)) > 0)
"""

TRACK_SENTIMENT_COUNTS_SQL = f"""
WITH {SCORED_POSTS_CTE},
t AS (SELECT track_id, topic, keywords, langs, list_transform(keywords, lambda k: lower(trim(k))) AS kws FROM tracks),
q AS (SELECT label, lang, coalesce(regexp_extract_all(lower(text), '{_LETTERS}'), []) AS ws FROM scored)
SELECT t.track_id, t.topic, q.label, count(*) AS posts
FROM q, t
WHERE (t.langs IS NULL OR (q.lang IS NOT NULL AND list_contains(t.langs, q.lang)))
  AND (len(t.keywords) = 0 OR len(list_intersect(t.kws, q.ws)) > 0)
GROUP BY t.track_id, t.topic, q.label
"""

MESSAGE_PROJECTION_SQL = f"""
WITH {SCORED_POSTS_CTE}
SELECT text AS key, label AS value FROM scored WHERE lang = 'en' AND text IS NOT NULL AND {_HAS_HAPPY}
"""

AIRLINE_MENTION_SENTIMENT_SQL = f"""
WITH {SCORED_POSTS_CTE},
m AS (SELECT DISTINCT rid, label, unnest(regexp_extract_all(lower(text), '@[\\p{{L}}\\p{{Nd}}_]+')) AS mention
      FROM scored WHERE lang = 'en' AND text IS NOT NULL)
SELECT mention, count(*) AS posts,
       count(*) FILTER (WHERE label = 'NEGATIVE') AS negative,
       count(*) FILTER (WHERE label = 'NEUTRAL') AS neutral,
       count(*) FILTER (WHERE label = 'POSITIVE') AS positive,
       count(*) FILTER (WHERE label = 'NOT_UNDERSTOOD') AS not_understood,
       (count(*) FILTER (WHERE label = 'NEGATIVE'))::DOUBLE / count(*) AS negative_share
FROM m GROUP BY mention
"""

LEXICON_COVERAGE_BY_LANG_SQL = f"""
WITH t AS (SELECT list(term) AS terms FROM lexicon),
f AS (SELECT lang, coalesce(len(list_intersect(regexp_extract_all(lower(text), '{_LETTERS}'), t.terms)) > 0, false) AS hit
      FROM posts, t)
SELECT lang, count(*) AS posts, count(*) FILTER (WHERE hit) AS covered,
       (count(*) FILTER (WHERE hit))::DOUBLE / count(*) AS share
FROM f GROUP BY lang
"""
