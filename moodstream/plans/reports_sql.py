"""Expected-result SQL (DuckDB dialect) stating what the report jobs return."""

from moodstream.plans.posts_sql import scored_cte

LEXICON_JOIN_FORM_SCORES_SQL = f"""
WITH {scored_cte("SELECT * FROM trip_reports", "lexicon_wide")}
SELECT report_id, CAST(main_class AS INTEGER) AS main_class, average, weighted, label FROM scored
"""
