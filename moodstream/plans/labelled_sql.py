"""Expected-result SQL (DuckDB dialect) stating what the labelled-tweet jobs return."""

from moodstream.plans.posts_sql import scored_cte

_LABELLED = "SELECT * FROM labelled_posts WHERE text IS NOT NULL AND airline_sentiment IS NOT NULL"

# Human label against the lexicon label (lower-cased) of every labelled row.
_PAIRS = f"""
WITH {scored_cte(_LABELLED)},
pairs AS (SELECT airline, airline_sentiment AS truth, lower(label) AS prediction FROM scored)
"""

# Per true class: support, predicted, tp and P, R, F; grouped by ``g``.
_PER_CLASS = """
conf AS (SELECT {g} truth, prediction, count(*) AS rows FROM pairs GROUP BY ALL),
sup AS (SELECT {g} truth, sum(rows) AS support FROM conf GROUP BY ALL),
prd AS (SELECT {g} prediction AS truth, sum(rows) AS predicted FROM conf GROUP BY ALL),
tps AS (SELECT {g} truth, sum(rows) AS tp FROM conf WHERE truth = prediction GROUP BY ALL),
pc AS (SELECT {gs} sup.truth, CAST(sup.support AS BIGINT) AS support,
              CAST(coalesce(prd.predicted, 0) AS BIGINT) AS predicted, CAST(coalesce(tps.tp, 0) AS BIGINT) AS tp
       FROM sup LEFT JOIN prd ON prd.truth = sup.truth {jp}
                LEFT JOIN tps ON tps.truth = sup.truth {jt}),
m AS (SELECT *, CASE WHEN predicted > 0 THEN tp::DOUBLE / predicted ELSE 0.0 END AS precision,
             tp::DOUBLE / support AS recall FROM pc),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
                     ELSE 0.0 END AS f1 FROM m)
"""

_NO_GROUP = _PER_CLASS.format(g="", gs="", jp="", jt="")
_BY_AIRLINE = _PER_CLASS.format(
    g="airline,", gs="sup.airline,",
    jp="AND prd.airline IS NOT DISTINCT FROM sup.airline",
    jt="AND tps.airline IS NOT DISTINCT FROM sup.airline")

LEXICON_CONFUSION_MATRIX_SQL = _PAIRS + """
SELECT truth, prediction, count(*) AS rows FROM pairs GROUP BY truth, prediction
"""

LEXICON_PER_CLASS_METRICS_SQL = _PAIRS + "," + _NO_GROUP + """
SELECT truth, support, predicted, tp, precision, recall, f1 FROM f
"""

LEXICON_METRICS_SQL = _PAIRS + "," + _NO_GROUP + """
SELECT CAST(sum(support) AS BIGINT) AS rows, sum(tp)::DOUBLE / sum(support) AS accuracy,
       sum(support * precision) / sum(support) AS weighted_precision,
       sum(support * recall) / sum(support) AS weighted_recall,
       sum(support * f1) / sum(support) AS weighted_f1
FROM f
"""

LEXICON_METRICS_BY_AIRLINE_SQL = _PAIRS + "," + _BY_AIRLINE + """
SELECT airline, CAST(sum(support) AS BIGINT) AS rows, sum(tp)::DOUBLE / sum(support) AS accuracy,
       sum(support * f1) / sum(support) AS weighted_f1
FROM f GROUP BY airline
"""

AIRLINE_LABEL_SHARE_SQL = """
SELECT airline, count(*) AS rows,
       count(*) FILTER (WHERE airline_sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE airline_sentiment = 'neutral') AS neutral,
       count(*) FILTER (WHERE airline_sentiment = 'positive') AS positive,
       (count(*) FILTER (WHERE airline_sentiment = 'negative'))::DOUBLE / count(*) AS negative_share
FROM labelled_posts WHERE airline_sentiment IS NOT NULL GROUP BY airline
"""

NEGATIVE_REASON_COUNTS_SQL = """
SELECT airline, negativereason, count(*) AS rows FROM labelled_posts
WHERE airline_sentiment = 'negative' GROUP BY airline, negativereason
"""

LABEL_INDEX_SQL = f"""
WITH c AS (SELECT airline_sentiment, count(*) AS rows FROM ({_LABELLED}) GROUP BY airline_sentiment)
SELECT airline_sentiment, CAST(row_number() OVER (ORDER BY rows DESC, airline_sentiment ASC) - 1 AS DOUBLE) AS label, rows
FROM c
"""

TRAIN_TEST_SPLIT_SQL = """
WITH b AS (SELECT tweet_id,
                  CAST(CAST(('0x' || substr(md5('42:' || tweet_id), 1, 8)) AS BIGINT) % 100 AS INTEGER) AS bucket
           FROM labelled_posts WHERE text IS NOT NULL)
SELECT tweet_id, bucket, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split FROM b
"""

# Java's split on white space drops trailing empty tokens; RE2 splitting keeps
# them, so trailing white space is cut first. A text of only white space gives
# no tokens; a text without white space gives itself.
TOKENIZE_SQL = r"""
SELECT tweet_id,
       CASE WHEN regexp_replace(text, '[\t\n\x0B\f\r ]+$', '') = '' AND text <> '' THEN []::VARCHAR[]
            ELSE regexp_split_to_array(lower(regexp_replace(text, '[\t\n\x0B\f\r ]+$', '')), '[\t\n\x0B\f\r ]')
       END AS words
FROM labelled_posts WHERE text IS NOT NULL
"""

NON_NULL_TEXT_SQL = "SELECT * FROM labelled_posts WHERE text IS NOT NULL"

AIRLINE_DAILY_LABELS_SQL = """
SELECT airline, CAST(try_strptime(tweet_created, '%Y-%m-%d %H:%M:%S %z') AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS rows,
       count(*) FILTER (WHERE airline_sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE airline_sentiment = 'neutral') AS neutral,
       count(*) FILTER (WHERE airline_sentiment = 'positive') AS positive
FROM labelled_posts WHERE airline_sentiment IS NOT NULL GROUP BY ALL
"""

LEXICON_FROM_LABELS_SQL = r"""
WITH r AS (SELECT airline_sentiment AS label, list_distinct(regexp_extract_all(lower(text), '\p{L}+')) AS words
           FROM labelled_posts WHERE text IS NOT NULL AND airline_sentiment IN ('positive', 'negative')),
t AS (SELECT count(*) FILTER (WHERE label = 'positive') AS pos, count(*) FILTER (WHERE label = 'negative') AS neg FROM r),
w AS (SELECT label, unnest(words) AS term FROM r),
c AS (SELECT term, count(*) FILTER (WHERE label = 'positive') AS positive_rows,
             count(*) FILTER (WHERE label = 'negative') AS negative_rows FROM w GROUP BY term),
l AS (SELECT c.*, ((positive_rows + 10.0::DOUBLE * pos / (pos + neg)) / pos) / ((negative_rows + 10.0::DOUBLE * neg / (pos + neg)) / neg) AS lift
      FROM c, t WHERE pos > 0 AND neg > 0)
SELECT term, positive_rows, negative_rows, lift, CAST(least(greatest(round(log2(lift)), -3), 3) AS INTEGER) AS weight FROM l
"""
