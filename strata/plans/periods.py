"""Reports over time: earned premium, open claims, claim reserves, payouts and cover.

Each follows amounts through time by their changes: a row says when an amount
begins or ends, the changes are summed up per group and period, and a running
sum over the periods gives the amounts. Work grows with the rows, not with rows
times periods. All days, months and quarters are those of UTC. Single claims meet
their policies in hash joins, which never hold the claims of one large policy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import month_text, utc_date
from strata.operators.latest import greatest_first, latest_per_key
from strata.plans.silver import CLAIM_ORDER
from strata.plans.timeline import valid_days

DAY_MICROS = 86_400_000_000
_UP_TO_NOW = (Window.unboundedPreceding, 0)


# ------------------------------------------------------------ earned premium
def premium_earned_by_month(policies: DataFrame) -> DataFrame:
    """(month, policy_type, earned_premium): yearly premiums earned by the day, a 365th each, parts of days included.

    A policy adds its premium to the running sum from the month of its start to
    the month before that of its end, as if it covered whole months. The first
    and last month are put right by the time missed before the start and covered
    before the end. Sums are exact decimals until the last division.
    """
    def month(c: str) -> Column:
        return F.trunc(utc_date(c), "month")

    def within(c: str) -> Column:
        return (F.unix_micros(c) - F.unix_date(month(c)) * F.lit(DAY_MICROS)).cast("decimal(20,0)")

    premium, none = F.col("premium").cast("decimal(10,0)"), F.lit(0).cast("decimal(38,0)")
    terms = policies.filter("start_date < end_date and premium is not null")
    changes = terms.select("policy_type", F.explode(F.array(
        F.struct(month("start_date").alias("month"), premium.alias("rate"), (-premium * within("start_date")).cast("decimal(38,0)").alias("part")),
        F.struct(month("end_date").alias("month"), (-premium).cast("decimal(10,0)").alias("rate"), (premium * within("end_date")).cast("decimal(38,0)").alias("part")),
    )).alias("c")).groupBy("policy_type", "c.month").agg(F.sum("c.rate").cast("decimal(38,0)").alias("rate"), F.sum("c.part").alias("part"))
    between = changes.groupBy("policy_type").agg(F.min("month").alias("a"), F.max("month").alias("b")).select(
        "policy_type", F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("month"), none.alias("rate"), none.alias("part"))
    months = changes.unionByName(between).groupBy("policy_type", "month").agg(F.sum("rate").alias("rate"), F.sum("part").alias("part"))
    running = F.sum("rate").over(Window.partitionBy("policy_type").orderBy("month").rowsBetween(*_UP_TO_NOW)).cast("decimal(19,0)")
    length = (F.datediff(F.add_months("month", 1), "month") * F.lit(DAY_MICROS)).cast("decimal(19,0)")
    earned = months.withColumn("earned", running * length + F.col("part")).filter("earned > 0")
    return earned.select(month_text("month").alias("month"), "policy_type", (F.col("earned").cast("double") / F.lit(365.0 * DAY_MICROS)).alias("earned_premium"))


# ------------------------------------------------------------ open claims
def claim_backlog_by_day(claims: DataFrame, policy_feed: DataFrame, policies: DataFrame, drop_days: DataFrame) -> DataFrame:
    """(load_date, policy_type, open_claims): claims that stood at 'Pending' at the end of each drop day.

    ``claims`` are the delivered claim versions that pass their row rules. A
    version is known once it has landed and a row of its policy has, too; the
    newest known version counts, so one that arrives late never reopens a claim.
    Types are those of the silver ``policies``; claims without one are left out.
    ``drop_days`` has the days to report in its column ``load_date``.
    """
    landed = policy_feed.filter("policy_id is not null").groupBy("policy_id").agg(F.min("load_date").alias("_landed"))
    known = claims.join(landed.hint("shuffle_hash"), "policy_id").withColumn("_known", F.greatest("load_date", "_landed"))
    spans = valid_days(known, "claim_id", "_known", greatest_first(*CLAIM_ORDER), F.struct(*CLAIM_ORDER)).filter("claim_status = 'Pending'")
    changes = spans.select("policy_id", F.explode(F.array(
        F.struct(F.col("valid_from").alias("day"), F.lit(1).alias("n")), F.struct(F.col("valid_to").alias("day"), F.lit(-1).alias("n")))).alias("c")
    ).filter("c.day is not null").groupBy("policy_id", "c.day").agg(F.sum("c.n").alias("n"))
    typed = changes.join(policies.filter("policy_type is not null").select("policy_id", "policy_type"), "policy_id")
    days = drop_days.select("load_date").distinct()
    last = F.lit(days.agg(F.max("load_date")).scalar())
    between = typed.groupBy("policy_type").agg(F.min("day").alias("a")).filter(F.col("a") <= last).select(
        "policy_type", F.explode(F.sequence("a", last)).alias("day"), F.lit(0).alias("n"))
    by_day = typed.select("policy_type", "day", "n").unionByName(between).groupBy("policy_type", "day").agg(F.sum("n").alias("n"))
    running = F.sum("n").over(Window.partitionBy("policy_type").orderBy("day").rowsBetween(*_UP_TO_NOW))
    backlog = by_day.select(F.col("day").alias("load_date"), "policy_type", running.alias("open_claims")).filter("open_claims > 0")
    return backlog.join(days, "load_date", "left_semi")


# ------------------------------------------------------------ claim reserves
def quarter_number(day: Column) -> Column:
    """Quarters since year 0."""
    return F.year(day) * 4 + F.quarter(day) - 1


def quarter_text(number: Column) -> Column:
    return F.format_string("%04d-Q%d", F.floor(number / 4), number % 4 + 1)


def claim_triangle(claims: DataFrame, versions: DataFrame, policies: DataFrame, last: int) -> DataFrame:
    """(policy_type, accident, age, amount): what the claims of a quarter had come to ``age`` quarters later.

    ``accident`` and ``last``, the latest quarter seen, are quarter numbers. A
    claim counts with the amount of its newest version updated by the end of the
    quarter, and with nothing before the first or while it is rejected. It
    belongs to the day of loss and policy that its silver row names.
    """
    typed = claims.filter("date_of_claim is not null").select("claim_id", "policy_id", quarter_number(F.col("date_of_claim")).alias("accident")).filter(
        F.col("accident") <= last).join(policies.filter("policy_type is not null").select("policy_id", "policy_type").hint("shuffle_hash"), "policy_id").drop("policy_id")
    newest = latest_per_key(versions.withColumn("_quarter", quarter_number(utc_date("LastUpdatedTimeStamp"))).filter(F.col("_quarter") <= last),
                            ["claim_id", "_quarter"], greatest_first(*CLAIM_ORDER), deal_by=["claim_id"])
    value = F.when(F.col("claim_status") == "Rejected", 0).otherwise(F.col("claim_amount")).cast("decimal(20,0)")
    before = F.lag("value", 1).over(Window.partitionBy("claim_id").orderBy("_quarter"))
    steps = newest.withColumn("value", value).select("claim_id", "_quarter", (F.col("value") - F.coalesce(before, F.lit(0))).alias("step"))
    changes = typed.join(steps, "claim_id", "left").groupBy(
        "policy_type", "accident", F.greatest(F.col("_quarter") - F.col("accident"), F.lit(0)).alias("age")).agg(F.sum("step").alias("step"))
    ages = changes.select("policy_type", "accident").distinct().select(
        "policy_type", "accident", F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("accident"))).alias("age"), F.lit(0).alias("step"))
    cells = changes.unionByName(ages).groupBy("policy_type", "accident", "age").agg(F.coalesce(F.sum("step"), F.lit(0)).alias("step"))
    running = F.sum("step").over(Window.partitionBy("policy_type", "accident").orderBy("age").rowsBetween(*_UP_TO_NOW))
    return cells.select("policy_type", "accident", "age", running.cast("double").alias("amount"))


def claim_reserves(triangle: DataFrame, last: int) -> DataFrame:
    """(policy_type, accident_quarter, incurred, ultimate, reserve) by chain ladder.

    The factor of an age is how much the amounts of all quarters old enough grew
    from it to the next, 1 if they were nothing. A quarter's latest amount is
    carried on by the factors of the ages it has yet to reach.
    """
    per_quarter = Window.partitionBy("policy_type", "accident").orderBy("age")
    grown = triangle.withColumn("next", F.lead("amount").over(per_quarter))
    factors = grown.groupBy("policy_type", "age").agg(
        F.sum(F.when(F.col("next").isNotNull(), F.col("amount"))).alias("from"), F.sum("next").alias("to"))
    factor = F.when(F.coalesce("from", F.lit(0.0)) == 0, 1.0).otherwise(F.col("to") / F.col("from"))
    ahead = Window.partitionBy("policy_type").orderBy("age").rowsBetween(0, Window.unboundedFollowing)
    growth = factors.select("policy_type", "age", F.product(factor).over(ahead).alias("growth"))
    latest = triangle.filter(F.col("accident") + F.col("age") == last).join(growth, ["policy_type", "age"])
    ultimate = F.col("amount") * F.col("growth")
    return latest.select("policy_type", quarter_text(F.col("accident")).alias("accident_quarter"), F.col("amount").alias("incurred"),
                         ultimate.alias("ultimate"), (ultimate - F.col("amount")).alias("reserve"))


# ------------------------------------------------------------ payouts
def payouts_within_limit(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """(claim_id, policy_id, claim_amount, paid_amount, remaining_limit) of approved claims, paid until the cover is used up.

    Claims are paid in the order of their last update, then of their ids. What a
    policy has paid before a claim is the sum of its earlier days plus that of
    earlier claims on the same day, so a policy with very many claims is shared
    out by day. Sums are exact decimals. A limit of 10^28 or more is beyond them
    and is reduced as a floating-point number.
    """
    total = "decimal(28,0)"
    approved = claims.filter("claim_status = 'Approved'").select(
        "claim_id", "policy_id", "claim_amount", F.col("claim_amount").cast("decimal(19,0)").alias("_amount"),
        "LastUpdatedTimeStamp", utc_date("LastUpdatedTimeStamp").alias("_day"))
    by_day = Window.partitionBy("policy_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = approved.groupBy("policy_id", "_day").agg(F.sum("_amount").alias("_sum")).select(
        "policy_id", "_day", F.coalesce(F.sum("_sum").over(by_day), F.lit(0)).cast(total).alias("_earlier"))
    text = F.trim("coverage_amount")
    limits = policies.select("policy_id", text.try_cast("decimal(37,9)").alias("_limit"), text.try_cast("double").alias("_large"))
    within_day = Window.partitionBy("policy_id", "_day").orderBy("LastUpdatedTimeStamp", "claim_id").rowsBetween(*_UP_TO_NOW)
    due = approved.withColumn("_today", F.sum("_amount").over(within_day).cast(total)).join(
        earlier, ["policy_id", "_day"]).join(limits.hint("shuffle_hash"), "policy_id").withColumn("_due", (F.col("_earlier") + F.col("_today")).cast(total))

    def left(claimed: Column) -> Column:
        exact = F.greatest(F.col("_limit") - claimed, F.lit(0)).cast("double")
        return F.coalesce(exact, F.greatest(F.col("_large") - claimed.cast("double"), F.lit(0.0)))

    before = left((F.col("_due") - F.col("_amount")).cast(total))
    return due.select("claim_id", "policy_id", "claim_amount", F.least("claim_amount", before).alias("paid_amount"), left(F.col("_due")).alias("remaining_limit"))


# ------------------------------------------------------------ unbroken cover
def joined_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Join the spans of each key that overlap or touch; ``policies`` are added up."""
    before = Window.partitionBy(*keys).orderBy("covered_from", "covered_to")
    reached = F.max("covered_to").over(before.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("covered_from") <= F.col("_reached"), 0).otherwise(1)
    numbered = spans.withColumn("_reached", reached).withColumn("_span", F.sum(starts).over(before.rowsBetween(*_UP_TO_NOW)))
    return numbered.groupBy(*keys, "_span").agg(
        F.min("covered_from").alias("covered_from"), F.max("covered_to").alias("covered_to"), F.sum("policies").alias("policies")).drop("_span")


def customer_cover_periods(policies: DataFrame) -> DataFrame:
    """(customer_id, covered_from, covered_to, policies, returned_at): stretches of time with a policy in force throughout.

    Policies are joined within the month of their start first, so that a customer
    with very many policies, such as a fleet, is shared out by month.
    """
    spans = policies.groupBy("customer_id", F.col("start_date").alias("covered_from"), F.col("end_date").alias("covered_to")).agg(
        F.count(F.lit(1)).alias("policies")).withColumn("_month", F.trunc(utc_date("covered_from"), "month"))
    periods = joined_spans(joined_spans(spans, ["customer_id", "_month"]).drop("_month"), ["customer_id"])
    following = F.lead("covered_from").over(Window.partitionBy("customer_id").orderBy("covered_from"))
    return periods.select("customer_id", "covered_from", "covered_to", "policies", following.alias("returned_at"))
