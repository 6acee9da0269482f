"""Expected-result SQL (DuckDB dialect) stating what the message jobs return."""

from moodstream.plans.posts_sql import scored_cte

MESSAGES_DEDUP_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT topic, key, value, timestamp FROM messages)
SELECT topic, decode(value) AS label, count(*) AS messages FROM d GROUP BY topic, decode(value)
"""

MESSAGES_VS_LEXICON_SQL = f"""
WITH {scored_cte("SELECT topic, decode(key) AS text, decode(value) AS published FROM messages")}
SELECT topic, published, label AS rescored, count(*) AS records FROM scored GROUP BY topic, published, label
"""
