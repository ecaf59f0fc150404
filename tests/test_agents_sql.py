"""Agent statements agree with plain-SQL statements of their rules."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.jobs import agents, silver
from strata.jobs import duckdb_sql as Q
from strata.schemas import SILVER_AGENT
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duck_rows

CASES = [
    (silver.silver_agent_history, Q.SILVER_AGENT_HISTORY_SQL, False),
    (agents.agent_changed_pairs, Q.AGENT_CHANGED_PAIRS_SQL, False),
    (agents.agent_changed_targets, Q.AGENT_CHANGED_TARGETS_SQL, False),
    (agents.agent_expire_where_exists, Q.AGENT_EXPIRE_WHERE_EXISTS_SQL, False),
    (agents.agent_expire_changed, Q.AGENT_EXPIRE_WHERE_EXISTS_SQL, False),
    (agents.agent_new_or_changed, Q.AGENT_NEW_OR_CHANGED_SQL, False),
    (agents.agent_history_three_step, Q.AGENT_HISTORY_THREE_STEP_SQL, False),
    (agents.agent_merge_latest_per_branch, Q.AGENT_MERGE_LATEST_PER_BRANCH_SQL, False),
    (agents.agent_history_as_of, Q.AGENT_HISTORY_AS_OF_SQL, False),
    (agents.agents_name_prefix, Q.AGENTS_NAME_PREFIX_SQL, False),
    (agents.first_agents_sorted, Q.FIRST_AGENTS_SORTED_SQL, True),
    (agents.email_null_or_empty_default, Q.EMAIL_NULL_OR_EMPTY_DEFAULT_SQL, False),
    (agents.agent_detail_changes, Q.AGENT_DETAIL_CHANGES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_agent_job_matches_sql(spark, job, sql, ordered, folder):
    data_dir = f"{data_root()}/{folder}"
    assert_same_rows(job(spark, data_dir).collect(), duck_rows(data_dir, sql), ordered=ordered)


NOW = dt.datetime(2025, 1, 1)
DAY = dt.datetime(2024, 1, 1)
BATCH = "agent_id bigint, agent_name string, agent_email string, agent_phone string, branch_id bigint, create_timestamp timestamp"


def _stored_agent(spark):
    return spark.createDataFrame([(1, "Ann", "a@example.com", "5550000001", 7, DAY, 1, DAY)] * 2, SILVER_AGENT)
