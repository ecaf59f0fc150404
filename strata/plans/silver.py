"""Silver layer: cleanse bronze rows and keep the latest accepted row per key.

Each entity has

* ``<entity>_rules``  - the ordered row rules (first failed rule = reason);
* ``accept_<entity>`` - accepted, cleaned rows in the silver column shape;
* ``latest_<entity>`` - one accepted row per key, by the entity's tie rule;
* ``upsert_<entity>`` - the silver table's next state after merging a batch.

Parent checks are semi joins against the distinct parent keys, so a parent
delivered twice never multiplies its children. The parent keys are hashed and
the children stream past them unsorted: one group plan can hold a large share
of all claims, and sorting them would keep that share in one task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import (
    null_or_empty_default,
    parse_id_text,
    parse_timestamp_text,
    positive_decimal_text,
    upper_trim,
    utc_date,
)
from strata.operators.latest import greatest_first, latest_per_key
from strata.operators.merge import merge_upsert
from strata.operators.quality import Rule, all_set, passes_all

# Agents delivered without an email get this address (NULL or empty text only).
DEFAULT_AGENT_EMAIL = "test@gmail.com"

# The genders the customer rule accepts, compared exactly.
ALLOWED_GENDERS = ("Male", "Female")

CLAIM_REQUIRED = ("claim_id", "policy_id", "claim_status", "claim_amount", "LastUpdatedTimeStamp")


def _distinct_keys(df: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    out = df.select(F.col(key).alias(alias or key)).filter(F.col(alias or key).isNotNull())
    return out.distinct()


def known(df: DataFrame, parents: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: the row's ``key`` is among ``parents``' distinct keys."""
    p = _distinct_keys(parents, key, "_parent_key").withColumn(flag, F.lit(True)).hint("shuffle_hash")
    j = df.join(p, df[key] == p["_parent_key"], "left").drop("_parent_key")
    return j.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def semi(df: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is among ``parents``' distinct keys."""
    p = _distinct_keys(parents, key, "_parent_key").hint("shuffle_hash")
    return df.join(p, df[key] == p["_parent_key"], "left_semi")


def stamp_and_day(df: DataFrame, now) -> DataFrame:
    """Add the audit stamp (``now``) and the drop day of the row."""
    return df.withColumn("merge_timestamp", F.lit(now).cast("timestamp")).withColumn(
        "source_load_date", F.col("load_date")
    )


def not_older(*columns: str):
    """Merge guard: the source row has a later drop day than the stored one or,
    on the same day, is not less in ``columns``, so batches may split a day."""
    order = ["source_load_date", *columns]

    def guard(s, t) -> F.Column:
        return t("source_load_date").isNull() | s("source_load_date").isNull() | (
            F.struct(*[s(c) for c in order]) >= F.struct(*[t(c) for c in order]))

    return guard


# ====================================================================== branch
def branch_rules() -> list[Rule]:
    return [Rule("id_missing", F.col("branch_id").isNotNull())]


def clean_branch(df: DataFrame) -> DataFrame:
    """Country loses outer spaces (not tabs) and is upper-cased; city stays."""
    return df.withColumn("branch_country", upper_trim("branch_country"))


def accept_branch(bronze: DataFrame) -> DataFrame:
    return clean_branch(bronze.filter(passes_all(branch_rules())))


def latest_branch(accepted: DataFrame) -> DataFrame:
    return latest_per_key(accepted, ["branch_id"], greatest_first("load_date", "branch_country", "branch_city"))


branch_not_older = not_older("branch_country", "branch_city")


def upsert_branch(target: DataFrame, bronze_pending: DataFrame, now) -> DataFrame:
    src = stamp_and_day(latest_branch(accept_branch(bronze_pending)), now)
    return merge_upsert(target, src, ["branch_id"], now, guard=branch_not_older, check_cardinality=False)


# ====================================================================== customer
def customer_typed(df: DataFrame) -> DataFrame:
    """Add the parsed id and dates used by the rules."""
    return df.withColumns({
        "_id": parse_id_text("customer_id"),
        "_reg": parse_timestamp_text("registration_date"),
        "_dob": parse_timestamp_text("date_of_birth"),
    })


def customer_rules() -> list[Rule]:
    return [
        Rule("id_invalid", F.col("_id").isNotNull()),
        Rule("gender_invalid", F.col("gender").isin(list(ALLOWED_GENDERS))),
        Rule("date_invalid", F.col("_reg").isNotNull() & F.col("_dob").isNotNull()),
        Rule("registration_not_after_birth", F.col("_reg") > F.col("_dob")),
    ]


_CUSTOMER_TEXT = ["first_name", "last_name", "email", "phone", "country", "city", "registration_date", "date_of_birth", "gender"]
# Columns that are parsed, so that the tie rule needs their delivered text as well.
_CUSTOMER_PARSED = ["registration_date", "date_of_birth", "customer_id"]


def accept_customer(bronze: DataFrame) -> DataFrame:
    """Accepted rows, typed; ``_text_*`` keep the delivered text of parsed columns for the tie rule."""
    t = customer_typed(bronze).filter(passes_all(customer_rules()))
    return t.select(
        F.col("_id").alias("customer_id"),
        "first_name", "last_name", "email", "phone", "country", "city",
        F.col("_reg").alias("registration_date"),
        F.col("_dob").alias("date_of_birth"),
        "gender",
        "load_date",
        *[F.col(c).alias(f"_text_{c}") for c in _CUSTOMER_PARSED],
    )


def latest_customer(accepted: DataFrame) -> DataFrame:
    """Latest drop wins; ties go to the row greatest in its text columns, in order."""
    order = greatest_first("load_date", *[f"_text_{c}" if c in _CUSTOMER_PARSED else c for c in [*_CUSTOMER_TEXT, "customer_id"]])
    out = latest_per_key(accepted, ["customer_id"], order)
    return out.drop(*[c for c in out.columns if c.startswith("_text_")])


customer_not_older = not_older(*_CUSTOMER_TEXT)


def upsert_customer(target: DataFrame, bronze_pending: DataFrame, now) -> DataFrame:
    src = stamp_and_day(latest_customer(accept_customer(bronze_pending)), now)
    return merge_upsert(target, src, ["customer_id"], now, guard=customer_not_older, check_cardinality=False)


# ====================================================================== policy
def policy_rules(customer_known: str = "_customer_known") -> list[Rule]:
    return [
        Rule("id_missing", all_set("policy_id", "customer_id")),
        Rule("customer_unknown", F.col(customer_known)),
        Rule("premium_not_positive", F.col("premium") > 0),
        Rule("coverage_not_positive", positive_decimal_text("coverage_amount")),
        Rule("end_not_after_start", F.col("end_date") > F.col("start_date")),
    ]


def policy_row_rules() -> list[Rule]:
    """The policy rules that need no other table."""
    return [r for r in policy_rules() if r.name != "customer_unknown"]

POLICY_COLUMNS = ["policy_id", "policy_type", "customer_id", "start_date", "end_date", "premium", "coverage_amount"]


def accept_policy(bronze: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Row rules first (cheap, pushed before the join), then the customer check
    as a semi join against distinct silver customer ids."""
    rows = bronze.filter(passes_all(policy_row_rules()))
    return semi(rows, silver_customers, "customer_id").select(*POLICY_COLUMNS, "load_date")


def latest_policy(accepted: DataFrame) -> DataFrame:
    order = greatest_first("load_date", *POLICY_COLUMNS[1:])
    return latest_per_key(accepted, ["policy_id"], order)


policy_not_older = not_older(*POLICY_COLUMNS[1:])


def upsert_policy(target: DataFrame, bronze_pending: DataFrame, silver_customers: DataFrame, now) -> DataFrame:
    """Matches update the business columns but keep the insert stamp."""
    src = stamp_and_day(latest_policy(accept_policy(bronze_pending, silver_customers)), now)
    update = POLICY_COLUMNS[1:] + ["source_load_date"]
    return merge_upsert(target, src, ["policy_id"], now, update_cols=update, guard=policy_not_older, check_cardinality=False)


# ====================================================================== claim
def claim_row_rules() -> list[Rule]:
    return [
        Rule("required_missing", all_set(*CLAIM_REQUIRED)),
        Rule("amount_not_positive", F.col("claim_amount") > 0),
    ]


def claim_rules(policy_known: str = "_policy_known") -> list[Rule]:
    return claim_row_rules() + [Rule("policy_unknown", F.col(policy_known))]


CLAIM_ORDER = ("LastUpdatedTimeStamp", "load_date", "claim_status", "claim_amount", "policy_id", "date_of_claim")


def accept_claim_versions(bronze: DataFrame, bronze_policies: DataFrame) -> DataFrame:
    """Accepted claim versions as delivered (timestamps, 64-bit amounts)."""
    rows = bronze.filter(passes_all(claim_row_rules()))
    return semi(rows, bronze_policies, "policy_id")


def latest_claim(versions: DataFrame) -> DataFrame:
    """Newest version per claim, whatever order the drops arrived in."""
    return latest_per_key(versions, ["claim_id"], greatest_first(*CLAIM_ORDER))


def claim_to_silver(latest: DataFrame, now) -> DataFrame:
    return stamp_and_day(latest, now).select(
        "claim_id",
        "policy_id",
        utc_date("date_of_claim").alias("date_of_claim"),
        F.col("claim_amount").cast("double").alias("claim_amount"),
        "claim_status",
        "LastUpdatedTimeStamp",
        "merge_timestamp",
        "source_load_date",
    )


def claim_not_older(s, t) -> F.Column:
    """Stored version is replaced only by one that wins the claim ordering."""
    src = F.struct(
        s("LastUpdatedTimeStamp"), s("source_load_date"), s("claim_status"), s("claim_amount"), s("policy_id"), s("date_of_claim")
    )
    tgt = F.struct(
        t("LastUpdatedTimeStamp"), t("source_load_date"), t("claim_status"), t("claim_amount"), t("policy_id"), t("date_of_claim")
    )
    return F.coalesce(src >= tgt, F.lit(True))


def upsert_claim(target: DataFrame, bronze_pending: DataFrame, bronze_policies: DataFrame, now) -> DataFrame:
    src = claim_to_silver(latest_claim(accept_claim_versions(bronze_pending, bronze_policies)), now)
    return merge_upsert(target, src, ["claim_id"], now, guard=claim_not_older, check_cardinality=False)


# ====================================================================== agent
def agent_rules(branch_known: str = "_branch_known") -> list[Rule]:
    return [
        Rule("id_missing", F.col("agent_id").isNotNull()),
        Rule("branch_unknown", F.col(branch_known)),
        Rule("phone_length", F.length("agent_phone") == 10),
    ]


AGENT_ATTRS = ["agent_id", "agent_name", "agent_email", "agent_phone", "branch_id", "create_timestamp"]
AGENT_TRACKED = ["agent_name", "agent_email", "agent_phone", "branch_id"]


def accept_agent(bronze: DataFrame, bronze_branches: DataFrame, default_email: str = DEFAULT_AGENT_EMAIL) -> DataFrame:
    """Accepted agent rows with the email defaulted; repeats kept."""
    rows = bronze.filter(F.col("agent_id").isNotNull() & (F.length("agent_phone") == 10))
    rows = semi(rows, bronze_branches, "branch_id")
    return rows.withColumn("agent_email", null_or_empty_default("agent_email", default_email))


def agent_snapshot_rows(accepted: DataFrame) -> DataFrame:
    """One row per snapshot and agent: the greatest in its attributes."""
    order = greatest_first("agent_name", "agent_email", "agent_phone", "branch_id", "create_timestamp")
    return latest_per_key(accepted, ["agent_id", "load_date"], order)
