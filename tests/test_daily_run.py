"""The day-range medallion run: agreement with SQL, independence of the range
size, and resuming after a stop."""

from __future__ import annotations

from strata.jobs import duckdb_sql as Q
from strata.jobs.common import Workspace
from strata.plans.daily import MedallionTables, run_days
from strata.sources.feeds import Feeds
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duck_rows

COLUMNS = ["claim_id", "policy_id", "date_of_claim", "claim_amount", "claim_status", "LastUpdatedTimeStamp", "merge_timestamp"]


def _days(feeds: Feeds):
    return sorted({r[0] for r in feeds.claim.select("load_date").union(feeds.policy.select("load_date")).distinct().collect()})


def test_ranges_and_resume_match_sql(spark):
    data_dir = f"{data_root()}/sf0.001"
    feeds = Feeds(spark, data_dir)
    days = _days(feeds)
    expected = duck_rows(data_dir, Q.DAILY_MEDALLION_RUN_SQL)

    big = MedallionTables(spark, Workspace(spark, "daily-big").root)
    run_days(big, feeds, days, days_per_range=len(days))
    assert_same_rows(big.silver["claim"].read().select(*COLUMNS).collect(), expected)

    # Stop after the first half, then resume: the run continues at the next day.
    part = MedallionTables(spark, Workspace(spark, "daily-resume").root)
    half = days[: len(days) // 2]
    run_days(part, feeds, half, days_per_range=len(half) // 2 + 1)
    assert part.last_done_day() == half[-1]
    run_days(part, feeds, days, days_per_range=len(days) // 3 + 1)
    assert_same_rows(part.silver["claim"].read().select(*COLUMNS).collect(), expected)
    # Bronze kept every delivered claim row exactly once, all acknowledged.
    bronze = part.bronze["claim"].read()
    assert bronze.count() == feeds.claim.count()
    assert bronze.filter("Merge_Flag = 'False'").count() == 0
