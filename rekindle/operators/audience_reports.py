"""Audience reports: exclusion reasons, eligibility funnel, threshold sensitivity and daily turnover."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.functions.time import build_date_spine, filter_date_range
from rekindle.functions.values import holds, matching_labels
from rekindle.operators.audience import (
    DEFAULT_RULES,
    AudienceRules,
    get_search_counts,
    select_audiences_between,
    select_scored_renters,
    get_suppressed_renters,
)
from rekindle.operators.joins import salted_lookup_join, union_by_name
from rekindle.operators.scores import (
    DEFAULT_THRESHOLD,
    PROBABILITY,
    latest_daily_scores,
    latest_scores,
    filter_scores_for_day,
)
from rekindle.sources.inputs import RenterData

# Maps each eligibility rule, in reporting order, to the exclusion reason for profiles that fail it.
EXCLUSION_REASONS = {
    "dormant": "not_dormant",
    "churned": "not_churned",
    "searching": "few_searches",
    "has_phone": "no_phone",
    "sms_consent": "no_consent",
    "not_suppressed": "suppressed",
    "no_dnd": "dnd_active",
}


def get_exclusion_reasons(
    data: RenterData, run_date: date, rules: AudienceRules = DEFAULT_RULES
) -> DataFrame:
    """Return each profile row excluded from the audience, with a reason for every rule it fails."""
    reasons = matching_labels(
        {
            EXCLUSION_REASONS[rule]: ~passed
            for rule, passed in _build_rule_checks(run_date, rules).items()
        }
    )
    return (
        salted_lookup_join(
            data.profiles,
            _build_renter_facts(data, run_date, rules),
            "renter_id",
            how="left",
        )
        .select(
            "renter_id",
            F.zeroifnull("search_count").alias("search_count"),
            reasons.alias("reasons"),
        )
        .filter(F.size("reasons") > 0)
    )


def compute_funnel(
    data: RenterData,
    scores: DataFrame,
    run_date: date,
    threshold: float = DEFAULT_THRESHOLD,
    rules: AudienceRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the profile rows remaining and dropped at each step of the eligibility funnel."""
    steps = {
        "profiles": F.lit(True),
        **_build_rule_checks(run_date, rules),
        "scored": F.col(PROBABILITY).isNotNull(),
        "reaches_threshold": holds(F.col(PROBABILITY) >= threshold),
    }
    failed_steps = [
        F.when(~passed, step_number)
        for step_number, passed in enumerate(steps.values())
    ]
    facts = _build_renter_facts(data, run_date, rules).join(
        latest_scores(filter_scores_for_day(scores, run_date)), "renter_id", "left"
    )
    first_failures = salted_lookup_join(
        data.profiles, facts, "renter_id", how="left"
    ).select(F.coalesce(*failed_steps, F.lit(len(steps))).alias("first_failure"))
    step_metrics = [
        F.struct(
            F.lit(step_number).alias("step_number"),
            F.lit(step_name).alias("step_name"),
            F.count_if(F.col("first_failure") > step_number).alias("remaining"),
            F.count_if(F.col("first_failure") == step_number).alias("dropped"),
        )
        for step_number, step_name in enumerate(steps)
    ]
    return first_failures.agg(F.array(*step_metrics).alias("steps")).select(
        F.inline("steps")
    )


def sweep_thresholds(
    data: RenterData,
    scores: DataFrame,
    run_date: date,
    threshold_pcts: Iterable[int] = range(0, 101, 5),
    rules: AudienceRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the scored audience's size and expected conversions at each threshold, selecting the audience once.

    Renters are aggregated by the highest threshold they meet; each bin then also counts toward all lower thresholds.
    """
    sorted_pcts = sorted(set(threshold_pcts))
    highest_threshold_met = F.coalesce(
        *(F.when(F.col(PROBABILITY) >= pct / 100, pct) for pct in reversed(sorted_pcts))
    )
    bin_totals = (
        select_scored_renters(data, scores, run_date, sorted_pcts[0] / 100, rules)
        .groupBy(highest_threshold_met.alias("reached"))
        .agg(
            F.sum("audience_rows").alias("audience_size"),
            F.count("*").alias("renters"),
            F.sum(PROBABILITY).alias("expected_conversions"),
        )
    )
    thresholds = F.explode(F.lit(sorted_pcts)).alias("threshold_pct")
    passing_bins = bin_totals.select("*", thresholds).filter(
        F.col("threshold_pct") <= F.col("reached")
    )
    metric_cols = ("audience_size", "renters", "expected_conversions")
    return (
        union_by_name(
            [
                passing_bins,
                scores.sparkSession.range(1, numPartitions=1).select(thresholds),
            ]
        )
        .groupBy("threshold_pct")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in metric_cols))
    )


def compute_turnover(
    data: RenterData,
    scores: DataFrame,
    start_date: date,
    end_date: date,
    threshold: float = DEFAULT_THRESHOLD,
    rules: AudienceRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the renters who stayed in, entered and left the scored audience on each date, relative to the previous day."""
    baseline_date = start_date - timedelta(1)
    passing_scores = (
        latest_daily_scores(
            filter_date_range(scores, "scored_at", baseline_date, end_date)
        )
        .filter(F.col(PROBABILITY) >= threshold)
        .select("renter_id", F.col("score_date").alias("run_date"))
    )
    # A renter has at most one entry per date in the range, so the collected set is bounded.
    members = (
        select_audiences_between(data, baseline_date, end_date, rules)
        .select(*passing_scores.columns)
        .distinct()
        .join(passing_scores, passing_scores.columns)
        .groupBy("renter_id")
        .agg(F.collect_set("run_date").alias("dates"))
    )
    next_dates = F.transform("dates", lambda day: F.date_add(day, 1))
    membership_flags = members.select(
        "dates", F.explode(F.array_union("dates", next_dates)).alias("run_date")
    ).select(
        "run_date",
        F.array_contains("dates", F.col("run_date")).alias("today"),
        F.array_contains("dates", F.date_sub("run_date", 1)).alias("yesterday"),
    )
    is_member = F.col("today")
    was_member = F.col("yesterday")
    return (
        union_by_name(
            [
                membership_flags,
                build_date_spine(scores.sparkSession, start_date, end_date, "run_date"),
            ]
        )
        .filter(F.col("run_date").between(start_date, end_date))
        .groupBy("run_date")
        .agg(
            F.count_if(is_member).alias("members"),
            F.count_if(is_member & was_member).alias("stayed"),
            F.count_if(is_member & ~was_member).alias("entered"),
            F.count_if(~is_member & was_member).alias("departed"),
        )
    )


def _build_renter_facts(
    data: RenterData, run_date: date, rules: AudienceRules
) -> DataFrame:
    suppressed = get_suppressed_renters(data.suppressions).withColumn(
        "suppressed", F.lit(True)
    )
    return get_search_counts(data, run_date, rules).join(
        suppressed, "renter_id", "full"
    )


def _build_rule_checks(run_date: date, rules: AudienceRules) -> dict[str, Column]:
    """Build a predicate per eligibility rule for profile rows joined to renter facts. Results are never null."""
    checks = {
        **rules.profile_checks(run_date),
        "searching": F.col("search_count") >= rules.min_searches,
        "not_suppressed": F.col("suppressed").isNull(),
    }
    return {rule: holds(checks[rule]) for rule in EXCLUSION_REASONS}
