"""Declared schemas of the input tables and a reader that applies them.

Jobs never infer input types: a declared schema fixes column types (timestamps are
``timestamp_ntz``, identifiers ``bigint``) and lets the Parquet scan prune columns and push
filters without a schema-discovery pass over the files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS, DT = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRACKS = _schema(
    ("track_id", S), ("track_name", S), ("artists", S), ("album_name", S), ("track_genre", S),
    ("popularity", I), ("duration_ms", L), ("explicit", B), ("danceability", D), ("energy", D),
    ("loudness", D), ("speechiness", D), ("acousticness", D), ("instrumentalness", D),
    ("liveness", D), ("valence", D), ("tempo", D),
)
LISTENERS = _schema(
    ("user_id", L), ("user_name", S), ("user_country", S), ("user_age", I), ("created_at", TS),
)
PLAYS = _schema(
    ("user_id", L), ("track_id", S), ("listen_time", TS), ("listened_ms", L),
    ("batch_file", S), ("ingested_at", TS),
)
ASSESSMENTS = _schema(
    ("id_assessment", L), ("code_module", S), ("code_presentation", S),
    ("assessment_type", S), ("date", I), ("weight", D),
)
VLE_SITES = _schema(
    ("id_site", L), ("code_module", S), ("code_presentation", S), ("activity_type", S),
    ("week_from", I), ("week_to", I),
)
STUDENT_INFO = _schema(
    ("code_module", S), ("code_presentation", S), ("id_student", L), ("gender", S),
    ("region", S), ("highest_education", S), ("imd_band", S), ("age_band", S),
    ("num_of_prev_attempts", I), ("studied_credits", I), ("disability", S), ("final_result", S),
)
STUDENT_REGISTRATION = _schema(
    ("code_module", S), ("code_presentation", S), ("id_student", L),
    ("date_registration", I), ("date_unregistration", I),
)
STUDENT_ASSESSMENT = _schema(
    ("id_assessment", L), ("id_student", L), ("date_submitted", I), ("is_banked", I),
    ("score", D),
)
TRIP_USERS = _schema(("users_id", L), ("banned", S), ("role", S))
TRIPS = _schema(
    ("id", L), ("client_id", L), ("driver_id", L), ("city_id", I), ("status", S),
    ("request_at", S),
)
VENUE_VISITS = _schema(("id", L), ("visit_date", DT), ("people", I))
RAW_PAGES = _schema(("page_id", L), ("url", S), ("html_content", S), ("created_at", TS))
CUSTOMER = _schema(
    ("c_custkey", L), ("c_name", S), ("c_nationkey", I), ("c_acctbal", D), ("c_mktsegment", S),
)
ORDERS = _schema(
    ("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", D),
    ("o_orderdate", TS), ("o_orderpriority", S),
)
LINEITEM = _schema(
    ("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L), ("l_linenumber", I),
    ("l_quantity", D), ("l_extendedprice", D), ("l_discount", D), ("l_tax", D),
    ("l_returnflag", S), ("l_linestatus", S), ("l_shipdate", TS),
)
DOCUMENTS = _schema(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L))
STUDENT_VLE = _schema(
    ("code_module", S), ("code_presentation", S), ("id_student", L), ("id_site", L), ("date", I),
    ("sum_click", I),
)
BANK = _schema(
    ("client_id", L), ("age", I), ("job", S), ("education", S), ("balance", L), ("duration", I),
    ("campaign", I), ("deposit", S),
)
PASSENGERS = _schema(
    ("PassengerId", L), ("Survived", I), ("Pclass", I), ("Name", S), ("Sex", S), ("Age", D),
    ("SibSp", I), ("Parch", I), ("Ticket", S), ("Fare", D), ("Cabin", S), ("Embarked", S),
)
PRICES = _schema(("date", S), ("instrument", S), ("close", D))

SCHEMAS: dict[str, T.StructType] = {
    "tracks": TRACKS,
    "listeners": LISTENERS,
    "plays": PLAYS,
    "assessments": ASSESSMENTS,
    "vle_sites": VLE_SITES,
    "student_info": STUDENT_INFO,
    "student_registration": STUDENT_REGISTRATION,
    "student_assessment": STUDENT_ASSESSMENT,
    "trip_users": TRIP_USERS,
    "trips": TRIPS,
    "venue_visits": VENUE_VISITS,
    "raw_pages": RAW_PAGES,
    "customer": CUSTOMER,
    "orders": ORDERS,
    "lineitem": LINEITEM,
    "documents": DOCUMENTS,
    "student_vle": STUDENT_VLE,
    "bank": BANK,
    "passengers": PASSENGERS,
    "prices": PRICES,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Parquet scan of one or more files or folders, with an optional declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
