"""DuckDB reference SQL for the slice, KPI and experiment queries.

The statements share building blocks (per-user activity, the unit table, a tail
probability by Simpson's rule), so they are assembled here from named fragments
into one top-level constant per query. They run over views named ``feed_actions``, ``message_actions`` and ``experiments`` with the jobs'
default parameters: day 2023-01-31 and report date 2023-02-01.
"""

from __future__ import annotations

_LABEL = "CASE WHEN gender = 0 THEN 'female' ELSE 'male' END"


def _activity(where: str) -> str:
    """CTEs f, m, s, r, act: per (date, user) metrics of the dates selected by ``where``."""
    return f"""f AS (
    SELECT CAST(event_time AS DATE) AS event_date, user_id,
           count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
    FROM feed_actions WHERE {where} GROUP BY 1, 2
),
m AS (SELECT CAST(event_time AS DATE) AS event_date, user_id, receiver_id FROM message_actions WHERE {where}),
s AS (SELECT event_date, user_id, count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent FROM m GROUP BY 1, 2),
r AS (SELECT event_date, receiver_id AS user_id, count(*) AS messages_received, count(DISTINCT user_id) AS users_received
      FROM m GROUP BY 1, 2),
fs AS (
    SELECT coalesce(f.event_date, s.event_date) AS event_date, coalesce(f.user_id, s.user_id) AS user_id,
           views, likes, messages_sent, users_sent
    FROM f FULL JOIN s ON f.event_date = s.event_date AND f.user_id = s.user_id
),
act AS (
    SELECT coalesce(fs.event_date, r.event_date) AS event_date, coalesce(fs.user_id, r.user_id) AS user_id,
           coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
           coalesce(messages_received, 0) AS messages_received, coalesce(messages_sent, 0) AS messages_sent,
           coalesce(users_received, 0) AS users_received, coalesce(users_sent, 0) AS users_sent
    FROM fs FULL JOIN r ON fs.event_date = r.event_date AND fs.user_id = r.user_id
)"""


_SUMS = """CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_received) AS BIGINT) AS messages_received, CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received, CAST(sum(users_sent) AS BIGINT) AS users_sent"""


_DAY = "CAST(event_time AS DATE) = DATE '2023-01-31'"

# Per (date, user) activity over all dates, as the stream job maintains it.
STREAMING_USER_DAY = f"""WITH {_activity("TRUE")}
SELECT event_date, user_id, views::BIGINT AS views, likes::BIGINT AS likes,
       messages_received::BIGINT AS messages_received, messages_sent::BIGINT AS messages_sent,
       users_received::BIGINT AS users_received, users_sent::BIGINT AS users_sent
FROM act"""

# Notebook variant: users with a feed row and a sent message that day, labelled from that day's rows.
DAILY_SLICES_BOTH_ACTIVE = f"""WITH g AS (
    SELECT user_id, {_LABEL} AS gender,
           CASE WHEN age > 65 THEN 'old' WHEN age >= 20 THEN 'adult' ELSE 'young' END AS age, os,
           count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
    FROM feed_actions WHERE {_DAY} GROUP BY ALL
),
m AS (SELECT * FROM message_actions WHERE {_DAY}),
s AS (SELECT user_id, count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent FROM m GROUP BY user_id),
r AS (SELECT receiver_id AS user_id, count(*) AS messages_received, count(DISTINCT user_id) AS users_received
      FROM m GROUP BY receiver_id),
placed AS (
    SELECT g.*, s.messages_sent, s.users_sent, coalesce(r.messages_received, 0) AS messages_received,
           coalesce(r.users_received, 0) AS users_received
    FROM g JOIN s USING (user_id) LEFT JOIN r USING (user_id) WHERE g.os IS NOT NULL
),
long AS (
    SELECT 'gender' AS dimension, gender AS dimension_value, * EXCLUDE (gender, age, os, user_id) FROM placed
    UNION ALL SELECT 'age', age, * EXCLUDE (gender, age, os, user_id) FROM placed
    UNION ALL SELECT 'os', os, * EXCLUDE (gender, age, os, user_id) FROM placed
)
SELECT DATE '2023-01-31' AS event_date, dimension, dimension_value, {_SUMS}
FROM long GROUP BY dimension, dimension_value"""

# Rows per event date and log, and those ingested after 11:00 the next day.
LATE_ARRIVALS_BY_DAY = """WITH rows AS (
    SELECT 'feed' AS log, event_time, ingested_at FROM feed_actions
    UNION ALL SELECT 'message', event_time, ingested_at FROM message_actions
)
SELECT CAST(event_time AS DATE) AS event_date, log, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE ingested_at > CAST(CAST(event_time AS DATE) + 1 AS TIMESTAMP) + INTERVAL 11 HOUR)::BIGINT AS late_count,
       count(*) FILTER (WHERE ingested_at > CAST(CAST(event_time AS DATE) + 1 AS TIMESTAMP) + INTERVAL 11 HOUR) / count(*) AS late_share
FROM rows GROUP BY 1, 2"""

# Feed rows kept by ingestion, with their event date.
FEED_LOG_INGEST = """SELECT *, CAST(event_time AS DATE) AS event_date FROM feed_actions
WHERE user_id IS NOT NULL AND event_time IS NOT NULL"""
MESSAGE_LOG_INGEST = """SELECT *, CAST(event_time AS DATE) AS event_date FROM message_actions
WHERE user_id IS NOT NULL AND receiver_id IS NOT NULL AND event_time IS NOT NULL"""


def _kpis(where: str, by: str = "") -> str:
    keys = f"CAST(event_time AS DATE) AS date{', ' + by if by else ''}"
    return f"""SELECT {keys}, count(DISTINCT user_id)::BIGINT AS dau,
       count(*) FILTER (WHERE action = 'like')::BIGINT AS likes, count(*) FILTER (WHERE action = 'view')::BIGINT AS views,
       100.0 * count(*) FILTER (WHERE action = 'like') / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr,
       count(*) FILTER (WHERE action = 'like') / count(DISTINCT user_id) AS lpu,
       count(DISTINCT post_id)::BIGINT AS posts,
       (count(*) FILTER (WHERE action = 'like') + count(*) FILTER (WHERE action = 'view'))::BIGINT AS events
FROM feed_actions WHERE {where} GROUP BY ALL"""


_WINDOW = "CAST(event_time AS DATE) BETWEEN DATE '2023-01-24' AND DATE '2023-01-31'"
# KPIs of the eight days before the report date.
DAILY_KPIS = _kpis(_WINDOW)
# KPIs per date and experiment group over all dates.
DAILY_KPIS_BY_GROUP = _kpis("TRUE", "exp_group")
# KPIs of every date, as the stream job maintains them.
STREAMING_DAILY_KPIS = _kpis("TRUE")


def _long_kpis(kpis: str) -> str:
    return f"""WITH k AS ({kpis}),
w AS (SELECT date, dau::DOUBLE AS dau, posts::DOUBLE AS posts, likes::DOUBLE AS likes, views::DOUBLE AS views,
             ctr::DOUBLE AS ctr, lpu::DOUBLE AS lpu FROM k),
long AS (
    SELECT date, 'dau' AS metric, dau AS value FROM w
    UNION ALL SELECT date, 'posts', posts FROM w
    UNION ALL SELECT date, 'likes', likes FROM w
    UNION ALL SELECT date, 'views', views FROM w
    UNION ALL SELECT date, 'ctr', ctr FROM w
    UNION ALL SELECT date, 'lpu', lpu FROM w
)"""


# The six charted series of the report window.
KPI_SERIES = _long_kpis(_kpis(_WINDOW)) + "\nSELECT date, metric, value FROM long"

# Change of each KPI against one and seven calendar days earlier, for every date.
KPI_CHANGES = _long_kpis(_kpis("TRUE")) + """
SELECT l.date, l.metric, l.value, d.value AS day_ago, w.value AS week_ago,
       (l.value - d.value) / nullif(d.value, 0) AS change_day,
       (l.value - w.value) / nullif(w.value, 0) AS change_week
FROM long l
LEFT JOIN long d ON d.metric = l.metric AND d.date = l.date - 1
LEFT JOIN long w ON w.metric = l.metric AND w.date = l.date - 7"""

_UNITS = """units AS (
    SELECT e.experiment_id, f.exp_group, f.user_id,
           count(*) FILTER (WHERE f.action = 'like')::BIGINT AS likes,
           count(*) FILTER (WHERE f.action = 'view')::BIGINT AS views,
           count(*) FILTER (WHERE f.action = 'like') / nullif(count(*) FILTER (WHERE f.action = 'view'), 0) AS ctr,
           any_value(CASE WHEN f.exp_group = e.control_group THEN 'control' ELSE 'treatment' END) AS role
    FROM feed_actions f JOIN experiments e
      ON f.exp_group IN (e.control_group, e.treatment_group)
     AND CAST(f.event_time AS DATE) BETWEEN e.start_date AND e.end_date
    GROUP BY 1, 2, 3
)"""

# Likes, views and CTR per experiment, group and user.
USER_CTR = f"WITH {_UNITS}\nSELECT experiment_id, exp_group, user_id, likes, views, ctr FROM units"

# Users per group and their share of the experiment.
GROUP_BALANCE = f"""WITH {_UNITS}
SELECT experiment_id, exp_group, count(*)::BIGINT AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY experiment_id) AS share
FROM units GROUP BY 1, 2"""

# Pooled CTR per group.
GLOBAL_CTR = f"""WITH {_UNITS}
SELECT experiment_id, exp_group, count(*)::BIGINT AS users, sum(likes)::BIGINT AS likes, sum(views)::BIGINT AS views,
       sum(likes) / nullif(sum(views), 0) AS ctr
FROM units GROUP BY 1, 2"""

_PRIORS = """own AS (SELECT experiment_id, exp_group, sum(likes) / nullif(sum(views), 0) AS g FROM units GROUP BY 1, 2),
shared AS (SELECT experiment_id, sum(likes) / nullif(sum(views), 0) AS g FROM units GROUP BY 1),
smooth AS (
    SELECT u.*, (u.likes + 5 * o.g) / (u.views + 5) AS smoothed_group, (u.likes + 5 * s.g) / (u.views + 5) AS smoothed_shared
    FROM units u JOIN own o USING (experiment_id, exp_group) JOIN shared s USING (experiment_id)
)"""

# CTR shrunk toward the own-group and the shared pooled CTR with weight 5.
SMOOTHED_CTR = f"""WITH {_UNITS},
{_PRIORS}
SELECT experiment_id, exp_group, user_id, likes, views, smoothed_group, smoothed_shared FROM smooth"""

_LINEAR = """k AS (
    SELECT u.experiment_id, sum(u.likes) / nullif(sum(u.views), 0) AS k
    FROM units u JOIN experiments e ON u.experiment_id = e.experiment_id AND u.exp_group = e.control_group
    GROUP BY 1
),
linear AS (SELECT u.*, u.likes - k.k * u.views AS linearized_likes FROM units u LEFT JOIN k USING (experiment_id))"""

# Likes minus the control's pooled CTR times views.
LINEARIZED_METRIC = f"""WITH {_UNITS},
{_LINEAR}
SELECT experiment_id, exp_group, user_id, likes, views, linearized_likes FROM linear"""

# Midrank of each non-NULL user CTR within the experiment's pooled sample.
CTR_MIDRANKS = f"""WITH {_UNITS}
SELECT experiment_id, exp_group, user_id, ctr,
       rank() OVER (PARTITION BY experiment_id ORDER BY ctr)
         + (count(*) OVER (PARTITION BY experiment_id, ctr) - 1) / 2.0 AS midrank
FROM units WHERE ctr IS NOT NULL"""

# Twenty equal-width bins of user CTR per group, edges shared within the experiment.
CTR_HISTOGRAM = f"""WITH {_UNITS},
v AS (SELECT * FROM units WHERE ctr IS NOT NULL),
e AS (SELECT experiment_id, min(ctr) AS lo, max(ctr) AS hi FROM v GROUP BY 1),
g AS (SELECT DISTINCT experiment_id, exp_group FROM v),
bins AS (
    SELECT g.experiment_id, g.exp_group, e.lo, e.hi, b.bin
    FROM g JOIN e USING (experiment_id),
         LATERAL (SELECT unnest(range(1, CASE WHEN e.hi = e.lo THEN 2 ELSE 21 END)) AS bin) b
),
c AS (
    SELECT v.experiment_id, v.exp_group,
           CASE WHEN e.hi = e.lo THEN 1 ELSE least(floor((v.ctr - e.lo) / ((e.hi - e.lo) / 20.0))::INT + 1, 20) END AS bin,
           count(*) AS n
    FROM v JOIN e USING (experiment_id) GROUP BY 1, 2, 3
)
SELECT b.experiment_id, b.exp_group, b.bin::INT AS bin,
       CASE WHEN b.hi = b.lo THEN b.lo ELSE b.lo + (b.bin - 1) * ((b.hi - b.lo) / 20.0) END AS lower,
       CASE WHEN b.hi = b.lo THEN b.hi ELSE b.lo + b.bin * ((b.hi - b.lo) / 20.0) END AS upper,
       coalesce(c.n, 0)::BIGINT AS n
FROM bins b LEFT JOIN c USING (experiment_id, exp_group, bin)"""


def _welch(samples: str, value: str, extra_keys: str = "") -> str:
    """Welch test per experiment over CTE ``samples`` (role, value), p from Simpson's rule on the t density."""
    keys = f"experiment_id{extra_keys}"
    return f"""mom AS (
    SELECT {keys},
           count({value}) FILTER (WHERE role = 'control') AS n1, avg({value}) FILTER (WHERE role = 'control') AS m1,
           var_samp({value}) FILTER (WHERE role = 'control') AS v1,
           count({value}) FILTER (WHERE role = 'treatment') AS n2, avg({value}) FILTER (WHERE role = 'treatment') AS m2,
           var_samp({value}) FILTER (WHERE role = 'treatment') AS v2
    FROM {samples} WHERE {value} IS NOT NULL GROUP BY ALL
),
t AS (
    SELECT *, v1 / n1 AS a, v2 / n2 AS b,
           CASE WHEN n1 >= 2 AND n2 >= 2 AND v1 / n1 + v2 / n2 > 0 THEN (m1 - m2) / sqrt(v1 / n1 + v2 / n2) END AS statistic,
           CASE WHEN n1 >= 2 AND n2 >= 2 AND v1 / n1 + v2 / n2 > 0
                THEN (v1 / n1 + v2 / n2) ^ 2 / ((v1 / n1) ^ 2 / (n1 - 1) + (v2 / n2) ^ 2 / (n2 - 1)) END AS df
    FROM mom
),
grid AS (
    SELECT {keys}, df, k, atan(abs(statistic) / sqrt(df)) / 2000 AS h,
           CASE WHEN k = 0 OR k = 2000 THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END AS w
    FROM t, range(0, 2001) r(k) WHERE statistic IS NOT NULL
),
integral AS (
    SELECT {keys}, any_value(df) AS df, sum(w * cos(k * h) ^ (df - 1)) * any_value(h) / 3 AS area
    FROM grid GROUP BY ALL
),
welch AS (
    SELECT t.{keys.replace(", ", ", t.")}, coalesce(t.n1, 0)::BIGINT AS n_control, coalesce(t.n2, 0)::BIGINT AS n_treatment,
           t.m1 AS control_mean, t.m2 AS treatment_mean, t.statistic, t.df,
           greatest(0, least(1, 1 - 2 * exp(lgamma((i.df + 1) / 2) - lgamma(i.df / 2)) / sqrt(pi()) * i.area)) AS p_value
    FROM t LEFT JOIN integral i USING ({keys})
)"""


def _welch_query(samples_ctes: str, samples: str, value: str) -> str:
    return f"""WITH {samples_ctes},
{_welch(samples, value)}
SELECT e.experiment_id, coalesce(n_control, 0)::BIGINT AS n_control, coalesce(n_treatment, 0)::BIGINT AS n_treatment,
       statistic, df, p_value
FROM experiments e LEFT JOIN welch USING (experiment_id)"""


# Welch test of user CTR, control against treatment.
WELCH_TTEST = _welch_query(_UNITS, "units", "ctr")
# Welch test of CTR smoothed toward the shared prior.
SMOOTHED_TTEST = _welch_query(f"{_UNITS},\n{_PRIORS}", "smooth", "smoothed_shared")
# Welch test of CTR smoothed toward each group's own prior.
SMOOTHED_TTEST_GROUP_PRIOR = _welch_query(f"{_UNITS},\n{_PRIORS}", "smooth", "smoothed_group")

# Welch tests of raw CTR and of linearized likes, two rows per experiment.
LINEARIZED_TTEST = f"""WITH {_UNITS},
{_LINEAR},
samples AS (
    SELECT experiment_id, 'ctr' AS metric, role, ctr AS x FROM units
    UNION ALL SELECT experiment_id, 'linearized_likes', role, linearized_likes FROM linear
),
{_welch("samples", "x", ", metric")}
SELECT e.experiment_id, m.metric, coalesce(n_control, 0)::BIGINT AS n_control, coalesce(n_treatment, 0)::BIGINT AS n_treatment,
       control_mean, treatment_mean, statistic, df, p_value
FROM experiments e CROSS JOIN (VALUES ('ctr'), ('linearized_likes')) m(metric)
LEFT JOIN welch w ON w.experiment_id = e.experiment_id AND w.metric = m.metric"""

# Rank-sum test of user CTR with tie and continuity corrections; normal tail by Simpson's rule.
MANN_WHITNEY = f"""WITH {_UNITS},
v AS (
    SELECT experiment_id, role, ctr,
           rank() OVER (PARTITION BY experiment_id ORDER BY ctr)
             + (count(*) OVER (PARTITION BY experiment_id, ctr) - 1) / 2.0 AS midrank
    FROM units WHERE ctr IS NOT NULL
),
ties AS (SELECT experiment_id, sum(c::DOUBLE ^ 3 - c) AS tie FROM (SELECT experiment_id, count(*) AS c FROM v GROUP BY experiment_id, ctr) GROUP BY 1),
agg AS (
    SELECT experiment_id, count(*) FILTER (WHERE role = 'control')::DOUBLE AS n1, count(*) FILTER (WHERE role = 'treatment')::DOUBLE AS n2,
           sum(midrank) FILTER (WHERE role = 'control') AS r1
    FROM v GROUP BY 1
),
z AS (
    SELECT a.*, a.r1 - a.n1 * (a.n1 + 1) / 2 AS u,
           a.n1 * a.n2 / 12 * (a.n1 + a.n2 + 1 - t.tie / ((a.n1 + a.n2) * (a.n1 + a.n2 - 1))) AS s2
    FROM agg a JOIN ties t USING (experiment_id)
),
zz AS (
    SELECT *, CASE WHEN n1 > 0 AND n2 > 0 AND s2 > 0 THEN (abs(u - n1 * n2 / 2) - 0.5) / sqrt(s2) END AS zval FROM z
),
grid AS (
    SELECT experiment_id, k, abs(zval) / 2000 AS h, CASE WHEN k = 0 OR k = 2000 THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END AS w
    FROM zz, range(0, 2001) r(k) WHERE zval IS NOT NULL
),
integral AS (SELECT experiment_id, sum(w * exp(-0.5 * (k * h) * (k * h))) * any_value(h) / 3 / sqrt(2 * pi()) AS area FROM grid GROUP BY 1)
SELECT e.experiment_id, coalesce(zz.n1, 0)::BIGINT AS n_control, coalesce(zz.n2, 0)::BIGINT AS n_treatment,
       CASE WHEN zz.zval IS NOT NULL THEN zz.u END AS u, zz.zval AS z,
       CASE WHEN zz.zval IS NULL THEN NULL WHEN zz.zval <= 0 THEN 1.0 ELSE least(1, 2 * (0.5 - i.area)) END AS p_value
FROM experiments e LEFT JOIN zz USING (experiment_id) LEFT JOIN integral i USING (experiment_id)"""

# Running pooled CTR of each experiment group, as the stream job reports it once caught up.
STREAMING_EXPERIMENT_CTR = GLOBAL_CTR


def reference_constants() -> dict[str, str]:
    """Query name to SQL for the statements assembled in this module."""
    return {
        "streaming_user_day": STREAMING_USER_DAY,
        "daily_slices_both_active": DAILY_SLICES_BOTH_ACTIVE,
        "late_arrivals_by_day": LATE_ARRIVALS_BY_DAY,
        "feed_log_ingest": FEED_LOG_INGEST,
        "message_log_ingest": MESSAGE_LOG_INGEST,
        "daily_kpis": DAILY_KPIS,
        "daily_kpis_by_group": DAILY_KPIS_BY_GROUP,
        "streaming_daily_kpis": STREAMING_DAILY_KPIS,
        "kpi_series": KPI_SERIES,
        "kpi_changes": KPI_CHANGES,
        "user_ctr": USER_CTR,
        "group_balance": GROUP_BALANCE,
        "global_ctr": GLOBAL_CTR,
        "streaming_experiment_ctr": STREAMING_EXPERIMENT_CTR,
        "smoothed_ctr": SMOOTHED_CTR,
        "linearized_metric": LINEARIZED_METRIC,
        "ctr_midranks": CTR_MIDRANKS,
        "ctr_histogram": CTR_HISTOGRAM,
        "welch_ttest": WELCH_TTEST,
        "smoothed_ttest": SMOOTHED_TTEST,
        "smoothed_ttest_group_prior": SMOOTHED_TTEST_GROUP_PRIOR,
        "linearized_ttest": LINEARIZED_TTEST,
        "mann_whitney": MANN_WHITNEY,
        "daily_message_kpis": DAILY_MESSAGE_KPIS,
        "daily_app_activity": DAILY_APP_ACTIVITY,
        "filter_compare": FILTER_COMPARE,
        "agg_count_nonnull": AGG_COUNT_NONNULL,
        "join_full_activity": JOIN_FULL_ACTIVITY,
        "sort": SORT,
        "message_kpi_changes": MESSAGE_KPI_CHANGES,
    }

# Messenger KPIs per date.
DAILY_MESSAGE_KPIS = """SELECT CAST(event_time AS DATE) AS date, count(DISTINCT user_id)::BIGINT AS senders,
       count(DISTINCT receiver_id)::BIGINT AS receivers, count(*)::BIGINT AS messages,
       count(*) / count(DISTINCT user_id) AS messages_per_sender
FROM message_actions GROUP BY 1"""

# Daily users by the products they used (messenger use means sending).
DAILY_APP_ACTIVITY = """WITH f AS (SELECT DISTINCT CAST(event_time AS DATE) AS date, user_id FROM feed_actions),
m AS (SELECT DISTINCT CAST(event_time AS DATE) AS date, user_id FROM message_actions),
j AS (SELECT coalesce(f.date, m.date) AS date, f.user_id IS NOT NULL AS in_feed, m.user_id IS NOT NULL AS in_messenger
      FROM f FULL JOIN m ON f.date = m.date AND f.user_id = m.user_id)
SELECT date, count(*) FILTER (WHERE in_feed AND NOT in_messenger)::BIGINT AS feed_only,
       count(*) FILTER (WHERE in_messenger AND NOT in_feed)::BIGINT AS messenger_only,
       count(*) FILTER (WHERE in_feed AND in_messenger)::BIGINT AS both,
       count(*)::BIGINT AS total
FROM j GROUP BY 1"""

# Unit-table rows of each experiment's control group.
FILTER_COMPARE = f"""WITH {_UNITS}
SELECT experiment_id, exp_group, user_id, likes, views, ctr FROM units WHERE role = 'control'"""

# Non-NULL values of each unit-table column per experiment group.
AGG_COUNT_NONNULL = f"""WITH {_UNITS}
SELECT experiment_id, exp_group, count(user_id)::BIGINT AS user_id, count(likes)::BIGINT AS likes,
       count(views)::BIGINT AS views, count(ctr)::BIGINT AS ctr
FROM units GROUP BY 1, 2"""

# Feed and messenger metrics of the default day per active user.
JOIN_FULL_ACTIVITY = f"""WITH {_activity(_DAY)}
SELECT event_date, user_id, views::BIGINT AS views, likes::BIGINT AS likes,
       messages_received::BIGINT AS messages_received, messages_sent::BIGINT AS messages_sent,
       users_received::BIGINT AS users_received, users_sent::BIGINT AS users_sent
FROM act"""

# Daily feed KPIs over all dates (the sorted table; order is not compared).
SORT = _kpis("TRUE")

# Messenger KPI changes against one and seven calendar days earlier.
MESSAGE_KPI_CHANGES = f"""WITH k AS ({DAILY_MESSAGE_KPIS}),
long AS (
    SELECT date, 'senders' AS metric, senders::DOUBLE AS value FROM k
    UNION ALL SELECT date, 'receivers', receivers::DOUBLE FROM k
    UNION ALL SELECT date, 'messages', messages::DOUBLE FROM k
    UNION ALL SELECT date, 'messages_per_sender', messages_per_sender::DOUBLE FROM k
)
SELECT l.date, l.metric, l.value, d.value AS day_ago, w.value AS week_ago,
       (l.value - d.value) / nullif(d.value, 0) AS change_day,
       (l.value - w.value) / nullif(w.value, 0) AS change_week
FROM long l
LEFT JOIN long d ON d.metric = l.metric AND d.date = l.date - 1
LEFT JOIN long w ON w.metric = l.metric AND w.date = l.date - 7"""

ALIASES = {
    "create_table": "daily_slices_backfill",
    "daily_load": "daily_slices_backfill",
    "derived_column": "daily_kpis",
    "fill_null": "message_activity",
    "derived_table": "bucket_transform",
    "join_full_messages": "message_activity",
    "join_left_messages": "message_activity_senders",
    "join_left_profile": "user_day",
    "join_anti": "messenger_only_users",
    "join_scalar": "linearized_metric",
    "agg_group": "feed_activity",
    "agg_count_if": "feed_activity",
    "agg_count_distinct": "daily_kpis",
    "agg_distinct": "user_profiles",
    "agg_sum": "slice_gender",
    "agg_pivot_sum": "slice_os",
    "agg_ratio_of_sums": "global_ctr",
    "agg_grouping_sets": "daily_slices",
    "window_calendar_lag": "kpi_changes",
    "window_midrank": "ctr_midranks",
    "union_all": "user_profiles",
    "concat_slices": "daily_slices",
    "fn_date_offset": "daily_kpis",
    "fn_key_coalesce": "message_activity",
    "fn_arithmetic": "linearized_metric",
    "fn_pct_change": "kpi_changes",
    "row_apply": "smoothed_ctr",
    "sample_statistic": "welch_ttest",
    "histogram": "ctr_histogram",
}
