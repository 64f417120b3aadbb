"""Reference SQL (DuckDB dialect) stating what the deterministic claims jobs return.

Each constant is a query over views named after the tables (``vehicle_claims``,
``vehicle_renewals``). The tests run them in DuckDB and compare with the Spark
jobs. Wide column lists are generated from the schema lists.
"""

from __future__ import annotations

from tabulon.schemas import (
    CLAIMS_CATEGORIES,
    CLAIMS_NUMERIC,
    CLAIMS_RATINGS,
    CLAIMS_REQUIRED,
    CLAIMS_SCHEMA,
    CLAIMS_TARGET,
)

_STRINGS = [f.name for f in CLAIMS_SCHEMA.fields if f.dataType.simpleString() == "string"]
_DOUBLES = [f.name for f in CLAIMS_SCHEMA.fields if f.dataType.simpleString() == "double"]
_NCOLS = len(CLAIMS_SCHEMA.fields)


def _missing(c: str) -> str:
    if c in _STRINGS:
        return f'("{c}" IS NULL OR "{c}" = \'?\')'
    if c in _DOUBLES:
        return f'("{c}" IS NULL OR isnan("{c}"))'
    return f'("{c}" IS NULL)'


def _present(c: str) -> str:
    return f"NOT {_missing(c)}"


_CLEAN_WHERE = " AND ".join(_present(c) for c in CLAIMS_REQUIRED)

# Cleaned rows: no missing model input (sentinel '?' counts as missing), years as text.
CLEANED_ROWS_CTE = (
    "cleaned AS (SELECT Row_ID, CAST(Calendar_Year AS VARCHAR) AS Calendar_Year, "
    "CAST(Model_Year AS VARCHAR) AS Model_Year, Cat3, Cat8, Cat9, Cat10, "
    + ", ".join(CLAIMS_NUMERIC) + f", {CLAIMS_TARGET} FROM vehicle_claims WHERE {_CLEAN_WHERE})"
)

CLAIMS_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count_if(\"{c}\" IS NULL) AS BIGINT) AS null_count FROM vehicle_claims"
    for c in [f.name for f in CLAIMS_SCHEMA.fields]
)

CLAIMS_MISSING_PROFILE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({_missing(c)}) AS BIGINT) AS missing, "
    f"CAST(count_if({_missing(c)}) AS DOUBLE) / NULLIF(count(*), 0) AS missing_rate FROM vehicle_claims"
    for c in [f.name for f in CLAIMS_SCHEMA.fields]
)


def _describe(c: str, table: str) -> str:
    v = f'CASE WHEN isnan("{c}") THEN NULL ELSE "{c}" END'
    return (f"SELECT '{c}' AS column_name, CAST(count({v}) AS BIGINT) AS n, avg({v}) AS mean, "
            f"stddev_samp({v}) AS stddev, min({v}) AS min, max({v}) AS max FROM {table}")


CLAIMS_DESCRIBE = " UNION ALL ".join(_describe(c, "vehicle_claims") for c in CLAIMS_RATINGS + [CLAIMS_TARGET])


def _pearson(a: str, b: str, table: str) -> str:
    ok = f"({_present(a)} AND {_present(b)})"
    xa, xb = f'CASE WHEN {ok} THEN "{a}" END', f'CASE WHEN {ok} THEN "{b}" END'
    if a == b:
        r = f"CASE WHEN count({xa}) >= 2 AND stddev_samp({xa}) > 0 THEN 1.0::DOUBLE END"
    else:
        r = (f"CASE WHEN count({xa}) >= 2 AND stddev_samp({xa}) > 0 AND stddev_samp({xb}) > 0 "
             f"THEN greatest(-1.0, least(1.0, covar_samp({xa}, {xb}) / (stddev_samp({xa}) * stddev_samp({xb})))) END")
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST(count({xa}) AS BIGINT) AS n, "
            f"CAST({r} AS DOUBLE) AS r FROM {table}")


CLAIMS_TARGET_CORRELATION = "SELECT col_a AS column_name, n, r FROM (" + " UNION ALL ".join(
    _pearson(c, CLAIMS_TARGET, "vehicle_claims") for c in CLAIMS_RATINGS) + ")"

CLAIMS_CORRELATION_RANKING = (
    "SELECT CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, column_name) AS INTEGER) AS rank, "
    f"column_name, r FROM ({CLAIMS_TARGET_CORRELATION})"
)

CLAIMS_CORRELATION_MATRIX = " UNION ALL ".join(
    _pearson(a, b, "vehicle_claims") for a in CLAIMS_RATINGS + [CLAIMS_TARGET] for b in CLAIMS_RATINGS + [CLAIMS_TARGET]
)

CLAIMS_SHAPE = (
    f"SELECT Calendar_Year AS calendar_year, count(*) AS rows, {_NCOLS} AS columns FROM vehicle_claims GROUP BY 1 "
    f"UNION ALL SELECT NULL, count(*), {_NCOLS} FROM vehicle_claims"
)

CLAIMS_PREVIEW = "SELECT * FROM vehicle_claims ORDER BY Row_ID LIMIT 5"

CLAIMS_INGEST = "SELECT * FROM vehicle_claims"

CLAIMS_NONZERO_FLAG = (
    "SELECT Row_ID, Claim_Amount, CAST(CASE WHEN Claim_Amount IS NULL THEN NULL WHEN Claim_Amount = 0 THEN 0 "
    "ELSE 1 END AS DOUBLE) AS claim FROM vehicle_claims"
)

CLAIMS_NULLIFY_SENTINELS = "SELECT " + ", ".join(
    f"CASE WHEN \"{f.name}\" = '?' THEN NULL ELSE \"{f.name}\" END AS \"{f.name}\"" if f.name in _STRINGS
    else f'"{f.name}"' for f in CLAIMS_SCHEMA.fields) + " FROM vehicle_claims"

CLAIMS_CLEAN_TABLE = f"WITH {CLEANED_ROWS_CTE} SELECT * FROM cleaned"

CLAIMS_SEVERITY_ROWS = f"WITH {CLEANED_ROWS_CTE} SELECT * FROM cleaned WHERE Claim_Amount > 0"

CLAIMS_CLASS_BALANCE = (
    "WITH t AS (SELECT Calendar_Year, CAST(CASE WHEN Claim_Amount = 0 THEN 0 ELSE 1 END AS DOUBLE) AS claim "
    "FROM vehicle_claims WHERE Claim_Amount IS NOT NULL) "
    "SELECT Calendar_Year AS calendar_year, claim, count(*) AS rows, "
    "count(*) / sum(count(*)) OVER (PARTITION BY Calendar_Year) AS share FROM t GROUP BY 1, 2"
)

CLAIMS_ZERO_BASELINE_ERROR = (
    f"WITH {CLEANED_ROWS_CTE} "
    "SELECT Calendar_Year AS calendar_year, count(*) AS rows, avg(Claim_Amount * Claim_Amount) AS mse, "
    "avg(abs(Claim_Amount)) AS mae FROM cleaned GROUP BY 1 "
    "UNION ALL SELECT NULL, count(*), avg(Claim_Amount * Claim_Amount), avg(abs(Claim_Amount)) FROM cleaned "
    ""
)

_LEVELS_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS level FROM cleaned" for c in CLAIMS_CATEGORIES)

CLAIMS_INDEX_CATEGORIES = (
    f"WITH {CLEANED_ROWS_CTE}, long AS ({_LEVELS_LONG}), "
    "counts AS (SELECT column_name, level, count(*) AS rows FROM long GROUP BY 1, 2) "
    "SELECT column_name, level, rows, CAST(row_number() OVER (PARTITION BY column_name "
    "ORDER BY rows DESC, level) - 1 AS INTEGER) AS idx FROM counts"
)

CLAIMS_ONE_HOT = (
    f"WITH {CLEANED_ROWS_CTE}, long AS ("
    + " UNION ALL ".join(f"SELECT Row_ID, '{c}' AS column_name, {c} AS level FROM cleaned" for c in CLAIMS_CATEGORIES)
    + "), counts AS (SELECT column_name, level, count(*) AS rows FROM long GROUP BY 1, 2), "
    "idx AS (SELECT column_name, level, row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, level) - 1 "
    "AS idx, count(*) OVER (PARTITION BY column_name) AS k FROM counts) "
    "SELECT long.Row_ID, long.column_name, CAST(idx.k - 1 AS INTEGER) AS size, "
    "CAST(CASE WHEN idx.idx < idx.k - 1 THEN idx.idx END AS INTEGER) AS slot "
    "FROM long JOIN idx USING (column_name, level)"
)

_LEVEL_COUNTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT CASE WHEN {_present(c)} THEN \"{c}\" END) AS BIGINT) AS levels "
    "FROM vehicle_claims" for c in _STRINGS)

CLAIMS_PRUNE_COLUMNS = (
    f"WITH prof AS ({CLAIMS_MISSING_PROFILE}), lev AS ({_LEVEL_COUNTS}) "
    "SELECT prof.column_name, prof.missing_rate, lev.levels, "
    "NOT (prof.column_name IN ('Row_ID', 'Household_ID', 'Vehicle') OR coalesce(prof.missing_rate > 0.35, FALSE) "
    "OR coalesce(lev.levels > 8, FALSE)) OR prof.column_name = 'Claim_Amount' AS kept "
    "FROM prof LEFT JOIN lev USING (column_name)"
)

RENEWALS_INGEST = "SELECT * FROM vehicle_renewals"

RENEWALS_UNSEEN_LEVELS = (
    f"WITH {CLEANED_ROWS_CTE}, seen AS ({_LEVELS_LONG}), new AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS level FROM vehicle_renewals "
        f"WHERE {c} IS NOT NULL AND CAST({c} AS VARCHAR) <> '?'" for c in CLAIMS_CATEGORIES)
    + ") SELECT column_name, level, count(*) AS rows FROM new "
    "WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.column_name = new.column_name AND seen.level = new.level) "
    "GROUP BY 1, 2"
)

_FACTORS = ["Calendar_Year", "Model_Year", "Blind_Make"] + [f"Cat{i}" for i in range(1, 13)] + ["OrdCat", "NVCat"]

CLAIMS_RATING_FACTORS = f"""
WITH known AS (
  SELECT DISTINCT ON (Row_ID) * FROM vehicle_claims WHERE Claim_Amount IS NOT NULL AND NOT isnan(Claim_Amount)
), long AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS factor, nullif(CAST({c} AS VARCHAR), '?') AS level, Claim_Amount AS a FROM known" for c in _FACTORS)}
)
SELECT factor, level, count(*) AS vehicle_years, count(*) FILTER (a > 0) AS claims, sum(a) AS paid,
       count(*) FILTER (a > 0) / count(*) AS frequency, avg(a) FILTER (a > 0) AS average_claim,
       avg(a) / nullif((SELECT avg(Claim_Amount) FROM known), 0) AS relativity
FROM long GROUP BY factor, level
"""

_NUMBERS = [f"Var{i}" for i in range(1, 8)] + [f"NVVar{i}" for i in range(1, 5)]
_DRIFT_SIDES = [("history", "vehicle_claims"), ("renewal", "vehicle_renewals")]


def _drift_rows(columns: list[str], value: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{side}' AS side, '{c}' AS feature, {value.format(c=c)} AS v FROM (SELECT DISTINCT ON (Row_ID) * FROM {table})"
        for side, table in _DRIFT_SIDES for c in columns)


RENEWALS_DRIFT_REPORT = f"""
WITH numbers AS ({_drift_rows(_NUMBERS, "CASE WHEN NOT isnan({c}) THEN {c} END")}),
categories AS ({_drift_rows(["Model_Year", "Cat3", "Cat8", "Cat9", "Cat10"], "nullif(CAST({c} AS VARCHAR), '?')")}),
totals AS (
  SELECT feature, count(v) FILTER (side = 'history') AS h, count(v) FILTER (side = 'renewal') AS r,
         count(*) FILTER (side = 'history') AS ha, count(*) FILTER (side = 'renewal') AS ra
  FROM (SELECT side, feature, CAST(v AS VARCHAR) AS v FROM numbers UNION ALL FROM categories) GROUP BY feature
), steps AS (
  SELECT feature, v, sum(count(*) FILTER (side = 'history')) OVER w AS h, sum(count(*) FILTER (side = 'renewal')) OVER w AS r
  FROM numbers WHERE v IS NOT NULL GROUP BY feature, v WINDOW w AS (PARTITION BY feature ORDER BY v)
), levels AS (
  SELECT feature, v, count(*) FILTER (side = 'history') AS h, count(*) FILTER (side = 'renewal') AS r
  FROM categories WHERE v IS NOT NULL GROUP BY feature, v
), distances AS (
  SELECT s.feature, max(abs(s.h / t.h - s.r / t.r)) AS d FROM steps s JOIN totals t USING (feature) GROUP BY s.feature
  UNION ALL SELECT s.feature, sum(abs(s.h / t.h - s.r / t.r)) / 2 FROM levels s JOIN totals t USING (feature) GROUP BY s.feature
)
SELECT feature, h AS history_rows, r AS renewal_rows, (ha - h) / ha AS history_missing_rate, (ra - r) / ra AS renewal_missing_rate, d AS distance
FROM totals LEFT JOIN distances USING (feature)
"""

CLAIMS_EXPERIENCE_FEATURES = """
WITH once AS (SELECT DISTINCT ON (Row_ID) * FROM vehicle_claims),
known AS (SELECT *, CAST(Claim_Amount > 0 AS INT) AS claim FROM once WHERE Claim_Amount IS NOT NULL AND NOT isnan(Claim_Amount)),
counts AS (
  SELECT o.Row_ID, o.Blind_Make AS make, o.Blind_Model AS model, o.Blind_Submodel AS submodel,
         (SELECT count(*) FROM known k WHERE k.Calendar_Year < o.Calendar_Year AND k.Household_ID = o.Household_ID) AS hr,
         (SELECT sum(claim) FROM known k WHERE k.Calendar_Year < o.Calendar_Year AND k.Household_ID = o.Household_ID) AS hc,
         (SELECT avg(claim) FROM known k WHERE k.Calendar_Year < o.Calendar_Year) AS overall,
         (SELECT count(*) FROM known k WHERE k.Calendar_Year < o.Calendar_Year AND k.Blind_Make = o.Blind_Make) AS r1,
         (SELECT sum(claim) FROM known k WHERE k.Calendar_Year < o.Calendar_Year AND k.Blind_Make = o.Blind_Make) AS c1,
         (SELECT count(*) FROM known k WHERE k.Calendar_Year < o.Calendar_Year AND k.Blind_Make = o.Blind_Make
             AND k.Blind_Model = o.Blind_Model) AS r2,
         (SELECT sum(claim) FROM known k WHERE k.Calendar_Year < o.Calendar_Year AND k.Blind_Make = o.Blind_Make
             AND k.Blind_Model = o.Blind_Model) AS c2,
         (SELECT count(*) FROM known k WHERE k.Calendar_Year < o.Calendar_Year AND k.Blind_Make = o.Blind_Make
             AND k.Blind_Model = o.Blind_Model AND k.Blind_Submodel = o.Blind_Submodel) AS r3,
         (SELECT sum(claim) FROM known k WHERE k.Calendar_Year < o.Calendar_Year AND k.Blind_Make = o.Blind_Make
             AND k.Blind_Model = o.Blind_Model AND k.Blind_Submodel = o.Blind_Submodel) AS c3
  FROM once o
), makes AS (SELECT *, CASE WHEN make = '?' THEN overall ELSE (coalesce(c1, 0) + 100 * overall) / (r1 + 100) END AS m1 FROM counts),
models AS (SELECT *, CASE WHEN model = '?' THEN m1 ELSE (coalesce(c2, 0) + 100 * m1) / (r2 + 100) END AS m2 FROM makes)
SELECT Row_ID, hr AS household_years, CAST(coalesce(hc, 0) AS BIGINT) AS household_claims, overall AS overall_rate, m1 AS make_rate, m2 AS model_rate,
       CASE WHEN submodel = '?' THEN m2 ELSE (coalesce(c3, 0) + 100 * m2) / (r3 + 100) END AS submodel_rate
FROM models
"""
