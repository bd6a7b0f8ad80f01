"""DuckDB CTEs and SQL fragments shared by the ``_SQL`` statements of several queries."""

ACTIONS_CTE = "actions AS (SELECT * FROM user_action WHERE actiontype IS NOT NULL AND actiontime IS NOT NULL)"

LATE_ACTIONS_CTE = "late AS (SELECT * FROM late_action WHERE actiontype IS NOT NULL AND actiontime IS NOT NULL)"

ACTIONS_WITH_LATE_CTE = f"""{LATE_ACTIONS_CTE},
actions AS (
    SELECT * FROM user_action WHERE actiontype IS NOT NULL AND actiontime IS NOT NULL
    UNION ALL SELECT userid, actiontype, actiontime FROM late)"""

TIMELINE_CTE = """
sequenced AS (
    SELECT *, row_number() OVER (PARTITION BY userid ORDER BY actiontime, actiontype) AS seq FROM actions),
timeline AS (
    SELECT userid, seq, actiontype, actiontime,
           actiontime - lag(actiontime) OVER history AS gap,
           lead(actiontime) OVER history - actiontime AS dwell,
           max(actiontime) OVER (PARTITION BY userid) - actiontime AS recency
    FROM sequenced WINDOW history AS (PARTITION BY userid ORDER BY seq))"""

DAY_EXPR = "(DATE '1970-01-01' + floor(actiontime / 86400)::INT)"
MONTH_EXPR = f"date_trunc('month', {DAY_EXPR})::DATE"

HORIZONS_EXPR = "unnest([600, 1800, 3600, 36000, 100000, 100000000]::BIGINT[])"

SHARE_EXPRS = ", ".join(
    f"count(*) FILTER (actiontype = {k}) / count(*) AS type_share_{k}"
    for k in range(1, 10)
)

RECENCY_EXPRS = ", ".join(
    f"coalesce(max(actiontime) - max(actiontime) FILTER (actiontype = {k}), 100000) AS action_last_{k}"
    for k in range(1, 10)
)

SCREENED_FEATURES_CTE = f"""
totals AS (SELECT userid, count(*) AS time_count, {SHARE_EXPRS}, {RECENCY_EXPRS} FROM actions GROUP BY userid),
filled AS (
    SELECT userid, coalesce(COLUMNS('time_count|type_share|action_last'), 0)::DOUBLE
    FROM user_profile LEFT JOIN totals USING (userid)),
cells AS (UNPIVOT filled ON COLUMNS(* EXCLUDE userid) INTO NAME feature VALUE score)"""

REVIEWS_CTE = """
reviews AS (
    SELECT c.userid, c.orderid, CASE WHEN NOT isnan(c.rating) THEN c.rating END AS rating,
           c.tags, c.commentskeywords, h.userid AS history_userid, h.ordertime AS history_ordertime,
           h.ordertype AS history_ordertype, h.city AS history_city, h.country AS history_country,
           h.continent AS history_continent
    FROM user_comment c LEFT JOIN order_history h ON c.orderid = h.orderid)"""


def mode_sql(column: str, source_sql: str) -> str:
    """Build a subquery for the non-null mode in ``source_sql`` (``table WHERE ...``), taking the lowest value on ties."""
    return f"(SELECT {column} FROM {source_sql} AND {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


def review_mode_sql(column: str) -> str:
    """Build a correlated subquery for the mode of a ``reviews`` column for the profile aliased as ``p``."""
    return mode_sql(f"r.{column}", "reviews r WHERE r.userid = p.userid")


def join_profiles_sql(per_user_sql: str) -> str:
    """Build SQL that left joins the profile users to a query with one row per user, filling nulls with 0."""
    return f"""
SELECT userid, coalesce(COLUMNS(* EXCLUDE userid), 0)
FROM (SELECT userid FROM user_profile) LEFT JOIN ({per_user_sql}) USING (userid)"""


def grouped_auc_sql(group_by: str) -> str:
    """Build SQL for the ROC AUC per group of ``scored(label, score)``, using the rank sum of the positives."""
    return f"""
SELECT {group_by}, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (sum(place) FILTER (label = 1) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS place FROM scored)
GROUP BY {group_by}"""


FIELD_VALUES_CTE = f"""{REVIEWS_CTE},
described AS (
    SELECT p.*, {review_mode_sql("history_city")} AS city, {review_mode_sql("history_country")} AS country,
           {review_mode_sql("history_continent")} AS continent
    FROM user_profile p),
field_values AS (
    SELECT userid, ordertype, field, coalesce(field_value, 'empty') AS field_value
    FROM (SELECT userid, ordertype, unnest([0, 1, 2, 3, 4, 5]) AS field,
                 unnest([gender, province, age, city, country, continent]) AS field_value
          FROM order_future LEFT JOIN described USING (userid)))"""

DICTIONARY_CTE = """
dictionary AS (
    SELECT field, field_value, row_number() OVER (ORDER BY field, field_value) - 1 AS feature_index,
           count(*) AS users
    FROM field_values GROUP BY field, field_value)"""

WORD_PATTERN = r"'[\p{L}\p{N}_]+'"
