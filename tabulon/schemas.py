"""Column layouts of the two workloads.

These are the declared schemas that ingest validates against and the feature
specifications that the models use. Names are the canonical ones used in storage.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

# Display names of the 28 event features in export order, before normalisation.
EVENT_FEATURE_DISPLAY_NAMES = [
    "lepton pT", "lepton eta", "lepton phi",
    "missing energy magnitude", "missing energy phi",
    "jet 1 pt", "jet 1 eta", "jet 1 phi", "jet 1 b-tag",
    "jet 2 pt", "jet 2 eta", "jet 2 phi", "jet 2 b-tag",
    "jet 3 pt", "jet 3 eta", "jet 3 phi", "jet 3 b-tag",
    "jet 4 pt", "jet 4 eta", "jet 4 phi", "jet 4 b-tag",
    "m_jj", "m_jjj", "m_lv", "m_jlv", "m_bb", "m_wbb", "m_wwbb",
]


def normalise_name(name: str) -> str:
    """Storage name of a column: lower case, spaces to underscores, hyphens dropped."""
    return re.sub(r"\s+", "_", name.strip().lower()).replace("-", "")


EVENT_ID = "event_id"
EVENT_LABEL = "label"
EVENT_FEATURES = [normalise_name(n) for n in EVENT_FEATURE_DISPLAY_NAMES]
EVENT_COLUMNS = [EVENT_ID, EVENT_LABEL] + EVENT_FEATURES

EVENT_SCHEMA = T.StructType(
    [T.StructField(EVENT_ID, T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in [EVENT_LABEL] + EVENT_FEATURES]
)

# Vehicle-year tables: identifiers, categories, ratings and the claim amount.
CLAIMS_ID = "Row_ID"
CLAIMS_TARGET = "Claim_Amount"
CLAIMS_FLAG = "claim"

_CLAIMS_FIELDS = [
    ("Row_ID", T.LongType()), ("Household_ID", T.LongType()), ("Vehicle", T.IntegerType()),
    ("Calendar_Year", T.IntegerType()), ("Model_Year", T.IntegerType()),
    ("Blind_Make", T.StringType()), ("Blind_Model", T.StringType()), ("Blind_Submodel", T.StringType()),
] + [(f"Cat{i}", T.StringType()) for i in range(1, 13)] + [
    ("OrdCat", T.StringType()),
] + [(f"Var{i}", T.DoubleType()) for i in range(1, 9)] + [
    ("NVCat", T.StringType()),
] + [(f"NVVar{i}", T.DoubleType()) for i in range(1, 5)]

RENEWALS_SCHEMA = T.StructType([T.StructField(n, t) for n, t in _CLAIMS_FIELDS])
CLAIMS_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in _CLAIMS_FIELDS] + [T.StructField(CLAIMS_TARGET, T.DoubleType())]
)
CLAIMS_COLUMNS = [f.name for f in CLAIMS_SCHEMA.fields]

# Columns that identify a row or a household rather than describe a vehicle.
CLAIMS_IDENTIFIERS = ["Row_ID", "Household_ID", "Vehicle"]

# Model inputs of the claim-amount workload. The years are categories.
CLAIMS_CATEGORIES = ["Model_Year", "Calendar_Year", "Cat3", "Cat8", "Cat9", "Cat10"]
CLAIMS_YEAR_COLUMNS = ["Calendar_Year", "Model_Year"]
CLAIMS_NUMERIC = [f"Var{i}" for i in range(1, 8)] + [f"NVVar{i}" for i in range(1, 5)]
CLAIMS_RATINGS = [f"Var{i}" for i in range(1, 9)] + [f"NVVar{i}" for i in range(1, 5)]

# A cleaned row has a value in every one of these columns (Var8 is required, then dropped).
CLAIMS_REQUIRED = (
    ["Calendar_Year", "Model_Year", "Cat3", "Cat8", "Cat9", "Cat10"]
    + CLAIMS_RATINGS + [CLAIMS_TARGET]
)

# Column order of the cleaned claims table.
CLAIMS_CLEAN_COLUMNS = (
    [CLAIMS_ID, "Calendar_Year", "Model_Year", "Cat3", "Cat8", "Cat9", "Cat10"]
    + CLAIMS_NUMERIC + [CLAIMS_TARGET]
)

# Columns a renewal row needs before it can be scored.
RENEWALS_REQUIRED = ["Calendar_Year", "Model_Year", "Cat3", "Cat8", "Cat9", "Cat10"] + CLAIMS_NUMERIC

MISSING_SENTINELS = ("?",)
