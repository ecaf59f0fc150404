"""Declared schemas of every layer, one declaration per entity and layer.

Landing schemas are what the feeds deliver; bronze adds the pending flag;
silver tables hold the cleansed latest row per key plus the audit stamp and
the drop day of the stored row (``source_load_date``), which lets a merge tell
an older delivery from a newer one whatever order batches arrive in.
"""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------- landing
BRANCH_LANDING = T.StructType([
    T.StructField("branch_id", T.LongType()),
    T.StructField("branch_country", T.StringType()),
    T.StructField("branch_city", T.StringType()),
    T.StructField("load_date", T.DateType()),
])

AGENT_LANDING = T.StructType([
    T.StructField("agent_id", T.LongType()),
    T.StructField("agent_name", T.StringType()),
    T.StructField("agent_email", T.StringType()),
    T.StructField("agent_phone", T.StringType()),
    T.StructField("branch_id", T.LongType()),
    T.StructField("create_timestamp", T.TimestampType()),
    T.StructField("load_date", T.DateType()),
])

CUSTOMER_TEXT_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "phone", "country", "city",
    "registration_date", "date_of_birth", "gender",
]

# The customer drop is CSV; every field is read as text.
CUSTOMER_LANDING = T.StructType(
    [T.StructField(c, T.StringType()) for c in CUSTOMER_TEXT_COLUMNS]
    + [T.StructField("load_date", T.DateType())]
)

# The declared customer types, applied by ``sources.landing.read_csv_typed``.
CUSTOMER_TYPED = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("registration_date", T.TimestampType()),
    T.StructField("date_of_birth", T.TimestampType()),
    T.StructField("gender", T.StringType()),
    T.StructField("load_date", T.DateType()),
])

POLICY_LANDING = T.StructType([
    T.StructField("policy_id", T.LongType()),
    T.StructField("policy_type", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("start_date", T.TimestampType()),
    T.StructField("end_date", T.TimestampType()),
    T.StructField("premium", T.IntegerType()),
    T.StructField("coverage_amount", T.StringType()),
    T.StructField("load_date", T.DateType()),
])

POLICY_AGENT_LANDING = T.StructType([
    T.StructField("policy_id", T.LongType()),
    T.StructField("agent_id", T.LongType()),
    T.StructField("assigned_at", T.TimestampType()),
])

CLAIM_LANDING = T.StructType([
    T.StructField("claim_id", T.LongType()),
    T.StructField("policy_id", T.LongType()),
    T.StructField("date_of_claim", T.TimestampType()),
    T.StructField("claim_amount", T.LongType()),
    T.StructField("claim_status", T.StringType()),
    T.StructField("LastUpdatedTimeStamp", T.TimestampType()),
    T.StructField("load_date", T.DateType()),
])

LANDING = {
    "branch": BRANCH_LANDING,
    "agent": AGENT_LANDING,
    "customer": CUSTOMER_LANDING,
    "policy": POLICY_LANDING,
    "policy_agent": POLICY_AGENT_LANDING,
    "claim": CLAIM_LANDING,
}

# Name of the pending flag per bronze entity; agent bronze has none.
PENDING_FLAG = {
    "branch": "Flag",
    "customer": "Flag",
    "policy": "Merge_Flag",
    "claim": "Merge_Flag",
}


def with_flag(schema: T.StructType, flag: str) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(flag, T.StringType())])


BRONZE = {
    "branch": with_flag(BRANCH_LANDING, "Flag"),
    "agent": AGENT_LANDING,
    "customer": with_flag(CUSTOMER_LANDING, "Flag"),
    "policy": with_flag(POLICY_LANDING, "Merge_Flag"),
    "claim": with_flag(CLAIM_LANDING, "Merge_Flag"),
}

# ---------------------------------------------------------------- silver
SILVER_BRANCH = T.StructType([
    T.StructField("branch_id", T.LongType()),
    T.StructField("branch_country", T.StringType()),
    T.StructField("branch_city", T.StringType()),
    T.StructField("merge_timestamp", T.TimestampType()),
    T.StructField("source_load_date", T.DateType()),
])

SILVER_CUSTOMER = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("registration_date", T.TimestampType()),
    T.StructField("date_of_birth", T.TimestampType()),
    T.StructField("gender", T.StringType()),
    T.StructField("merge_timestamp", T.TimestampType()),
    T.StructField("source_load_date", T.DateType()),
])

SILVER_POLICY = T.StructType([
    T.StructField("policy_id", T.LongType()),
    T.StructField("policy_type", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("start_date", T.TimestampType()),
    T.StructField("end_date", T.TimestampType()),
    T.StructField("premium", T.IntegerType()),
    T.StructField("coverage_amount", T.StringType()),
    T.StructField("merge_timestamp", T.TimestampType()),
    T.StructField("source_load_date", T.DateType()),
])

SILVER_CLAIM = T.StructType([
    T.StructField("claim_id", T.LongType()),
    T.StructField("policy_id", T.LongType()),
    T.StructField("date_of_claim", T.DateType()),
    T.StructField("claim_amount", T.DoubleType()),
    T.StructField("claim_status", T.StringType()),
    T.StructField("LastUpdatedTimeStamp", T.TimestampType()),
    T.StructField("merge_timestamp", T.TimestampType()),
    T.StructField("source_load_date", T.DateType()),
])

SILVER_AGENT = T.StructType([
    T.StructField("agent_id", T.LongType()),
    T.StructField("agent_name", T.StringType()),
    T.StructField("agent_email", T.StringType()),
    T.StructField("agent_phone", T.StringType()),
    T.StructField("branch_id", T.LongType()),
    T.StructField("create_timestamp", T.TimestampType()),
    T.StructField("flag", T.IntegerType()),
    T.StructField("merge_timestamp", T.TimestampType()),
])

SILVER = {
    "branch": SILVER_BRANCH,
    "customer": SILVER_CUSTOMER,
    "policy": SILVER_POLICY,
    "claim": SILVER_CLAIM,
    "agent": SILVER_AGENT,
}

# ---------------------------------------------------------------- gold
GOLD_CLAIM_ANALYSIS = T.StructType([
    T.StructField("policy_type", T.StringType()),
    T.StructField("avg_claim_amount", T.DoubleType()),
    T.StructField("max_claim_amount", T.DoubleType()),
    T.StructField("min_claim_amount", T.DoubleType()),
    T.StructField("total_claims", T.LongType()),
    T.StructField("updated_timestamp", T.TimestampType()),
])

GOLD_CLAIMS_BY_TYPE_STATUS = T.StructType([
    T.StructField("policy_type", T.StringType()),
    T.StructField("claim_status", T.StringType()),
    T.StructField("total_claim", T.LongType()),
    T.StructField("total_claim_amount", T.DoubleType()),
    T.StructField("updated_timestamp", T.TimestampType()),
])

GOLD_PREMIUM_BY_TYPE_MONTH = T.StructType([
    T.StructField("policy_type", T.StringType()),
    T.StructField("sale_month", T.StringType()),
    T.StructField("total_premium", T.LongType()),
    T.StructField("updated_timestamp", T.TimestampType()),
])

GOLD_SALES_BY_AGENT = T.StructType([
    T.StructField("branch_id", T.LongType()),
    T.StructField("agent_id", T.LongType()),
    T.StructField("total_premium", T.LongType()),
    T.StructField("total_sales", T.LongType()),
    T.StructField("updated_timestamp", T.TimestampType()),
])

GOLD = {
    "claim_analysis": GOLD_CLAIM_ANALYSIS,
    "claims_by_type_status": GOLD_CLAIMS_BY_TYPE_STATUS,
    "premium_by_type_month": GOLD_PREMIUM_BY_TYPE_MONTH,
    "sales_by_agent": GOLD_SALES_BY_AGENT,
}
