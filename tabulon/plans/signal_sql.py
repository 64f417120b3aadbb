"""Reference SQL (DuckDB dialect) stating what the deterministic event jobs return.

Each constant is a query over a view named ``collisions``. The tests run them in
DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from tabulon.schemas import EVENT_COLUMNS, EVENT_FEATURES

SIGNAL_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS null_count, "
    + (f"CAST(count_if(isnan({c})) AS BIGINT)" if c != "event_id" else "CAST(0 AS BIGINT)")
    + " AS nan_count FROM collisions" for c in EVENT_COLUMNS
)

SIGNAL_CLASS_BALANCE = (
    "SELECT label, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM collisions GROUP BY label"
)

SIGNAL_DESCRIBE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(v) AS BIGINT) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, "
    f"min(v) AS min, max(v) AS max FROM (SELECT CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS v FROM collisions)"
    for c in EVENT_FEATURES
)

SIGNAL_PREVIEW = "SELECT * FROM collisions ORDER BY event_id LIMIT 5"

SIGNAL_INGEST = "SELECT * FROM collisions"

SIGNAL_MAJORITY_BASELINE = (
    "WITH t AS (SELECT count(*) AS rows, count_if(label = 1) AS positives FROM collisions WHERE label IN (0, 1)) "
    "SELECT rows, positives, "
    "CAST(CASE WHEN rows = 0 THEN NULL WHEN 2 * positives >= rows THEN 1 ELSE 0 END AS DOUBLE) AS majority_label, "
    "CASE WHEN rows > 0 THEN greatest(positives, rows - positives) / rows END AS accuracy, "
    "CASE WHEN rows > 0 THEN 0.5::DOUBLE END AS hard_label_auc FROM t"
)

# Share of (positive, negative) pairs where the positive's value is greater; ties count one half.
SIGNAL_FEATURE_AUC = (
    "WITH long AS ("
    + " UNION ALL ".join(
        f"SELECT '{f}' AS feature, {i} AS pos_in_table, label, {f} AS v FROM collisions "
        f"WHERE label IN (0, 1) AND {f} IS NOT NULL AND NOT isnan({f})" for i, f in enumerate(EVENT_FEATURES))
    + "), counts AS (SELECT feature, v, count_if(label = 1) AS pos, count_if(label = 0) AS neg FROM long GROUP BY 1, 2), "
    "cum AS (SELECT feature, pos, neg, coalesce(sum(neg) OVER (PARTITION BY feature ORDER BY v "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM counts), "
    "agg AS (SELECT feature, sum(pos) AS n_pos, sum(neg) AS n_neg, sum(pos * (neg_below + neg / 2.0)) AS u "
    "FROM cum GROUP BY 1), names AS ("
    + " UNION ALL ".join(f"SELECT '{f}' AS feature" for f in EVENT_FEATURES)
    + ") SELECT names.feature, CAST(coalesce(n_pos, 0) AS BIGINT) AS n_pos, CAST(coalesce(n_neg, 0) AS BIGINT) AS n_neg, "
    "CASE WHEN n_pos > 0 AND n_neg > 0 THEN CAST(u AS DOUBLE) / (n_pos * n_neg) END AS auc "
    "FROM names LEFT JOIN agg USING (feature)"
)
