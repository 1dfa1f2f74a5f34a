"""Daily audience selection: churned, dormant renters who still search and can be contacted by SMS.

Activity, suppressions and scores are each reduced to one row per renter before any join, so they are
co-partitioned when joined. The wide profile rows are shuffled once, at the end. Time-based rules use
the run date rather than the current time, so a rerun selects the same renters.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rekindle.functions.time import start_of_day, filter_date_range
from rekindle.operators.joins import salted_lookup_join
from rekindle.operators.scores import (
    DEFAULT_THRESHOLD,
    PROBABILITY,
    latest_scores,
    filter_scores_for_day,
)
from rekindle.sources.inputs import RenterData

CONTACT_COLUMNS = ("renter_id", "email", "phone")
AUDIENCE_COLUMNS = (*CONTACT_COLUMNS, "last_login", "search_count", "days_since_login")
SCORE_COLUMNS = (PROBABILITY, "model_version")


@dataclass(frozen=True)
class AudienceRules:
    """Audience eligibility settings. The defaults match the reactivation campaign."""

    status: str = "churned"
    dormant_days: int = 30
    event_type: str = "search"
    window_days: int = 90
    min_searches: int = 3

    def __post_init__(self) -> None:
        if self.window_days < 1 or self.min_searches < 1:
            raise ValueError("window_days and min_searches must be positive")

    def profile_checks(self, run_date: date | Column) -> dict[str, Column]:
        """Return the eligibility predicates that use only profile columns. A null result fails the rule."""
        return {
            "dormant": F.col("last_login") < start_of_day(run_date, -self.dormant_days),
            "churned": F.col("subscription_status") == self.status,
            "has_phone": F.col("phone") != "",
            "sms_consent": F.col("sms_consent"),
            "no_dnd": F.col("dnd_until").isNull()
            | (F.col("dnd_until") <= start_of_day(run_date)),
        }


DEFAULT_RULES = AudienceRules()


def searches(activity: DataFrame, rules: AudienceRules = DEFAULT_RULES) -> DataFrame:
    """Return search events with a non-null renter id and timestamp. Duplicates are kept because events have no id."""
    return activity.filter(
        (F.col("event_type") == rules.event_type)
        & F.col("renter_id").isNotNull()
        & F.col("event_timestamp").isNotNull()
    )


def filter_recent_searches(
    activity: DataFrame, run_date: date, rules: AudienceRules = DEFAULT_RULES
) -> DataFrame:
    """Return searches in the trailing window, up to but excluding ``run_date``."""
    start_date = run_date - timedelta(rules.window_days)
    end_date = run_date - timedelta(1)
    return filter_date_range(
        searches(activity, rules), "event_timestamp", start_date, end_date
    )


def search_counts(
    activity: DataFrame, run_date: date, rules: AudienceRules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``search_count`` for each renter who searched in the trailing window."""
    return (
        filter_recent_searches(activity, run_date, rules)
        .groupBy("renter_id")
        .agg(F.count("*").alias("search_count"))
    )


def get_search_counts(
    data: RenterData, run_date: date, rules: AudienceRules = DEFAULT_RULES
) -> DataFrame:
    """Return the precomputed search counts for ``run_date`` if ``data`` has them, otherwise compute them from activity."""
    if data.stored_counts:
        return data.stored_counts(run_date).select("renter_id", "search_count")
    return search_counts(data.activity, run_date, rules)


def get_suppressed_renters(suppressions: DataFrame) -> DataFrame:
    """Return distinct suppressed renter ids regardless of reason or date, so later opt-outs also apply to reruns."""
    return (
        suppressions.filter(F.col("renter_id").isNotNull())
        .select("renter_id")
        .distinct()
    )


def filter_eligible_profiles(
    profiles: DataFrame, run_date: date | Column, rules: AudienceRules = DEFAULT_RULES
) -> DataFrame:
    """Return the profile rows that pass all profile-level eligibility checks."""
    return profiles.filter(reduce(and_, rules.profile_checks(run_date).values()))


def select_audience(
    data: RenterData,
    run_date: date,
    rules: AudienceRules = DEFAULT_RULES,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Return one row per eligible profile row, unordered. Duplicate profiles are evaluated independently.

    If given, ``facts`` is left-joined to add its other columns. It must have at most one row per ``renter_id``.
    """
    renters = _get_active_searchers(data, run_date, rules)
    extra_cols = []
    if facts is not None:
        renters = renters.join(facts, "renter_id", "left")
        extra_cols = facts.drop("renter_id").columns
    return _join_eligible_profiles(renters, data.profiles, run_date, rules).select(
        *AUDIENCE_COLUMNS, *extra_cols
    )


def select_scored_audience(
    data: RenterData,
    scores: DataFrame,
    run_date: date,
    threshold: float = DEFAULT_THRESHOLD,
    rules: AudienceRules = DEFAULT_RULES,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Return audience rows for renters whose latest score on ``run_date`` is at least ``threshold``.

    The threshold is applied after selecting the latest score, so a newer low score overrides an older high one.
    Unscored renters are excluded. Pass ``cutoff`` to replay the selection as of that timestamp.
    """
    passing_scores = _get_passing_scores(
        filter_scores_for_day(scores, run_date, cutoff), threshold
    )
    renters = _get_active_searchers(data, run_date, rules).join(
        passing_scores, "renter_id"
    )
    return _join_eligible_profiles(renters, data.profiles, run_date, rules).select(
        *AUDIENCE_COLUMNS, *SCORE_COLUMNS
    )


def select_scored_renters(
    data: RenterData,
    scores: DataFrame,
    run_date: date,
    threshold: float = DEFAULT_THRESHOLD,
    rules: AudienceRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the distinct renters in the scored audience, with their probability and ``audience_rows`` count.

    This is cheaper when contact details are not needed: all four inputs are reduced to one row per renter first.
    """
    return (
        filter_eligible_profiles(data.profiles, run_date, rules)
        .groupBy("renter_id")
        .agg(F.count("*").alias("audience_rows"))
        .join(_get_active_searchers(data, run_date, rules), "renter_id")
        .join(
            _get_passing_scores(filter_scores_for_day(scores, run_date), threshold),
            "renter_id",
        )
        .select("renter_id", PROBABILITY, "audience_rows")
    )


def select_audiences_between(
    data: RenterData,
    start_date: date,
    end_date: date,
    rules: AudienceRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the audience for every ``run_date`` from ``start_date`` to ``end_date``, in one pass over each table.

    Profiles and suppressions hold current state, so this shows who would be selected now for those dates.
    """
    intervals = _build_search_count_intervals(
        data.activity, start_date, end_date, rules
    ).join(get_suppressed_renters(data.suppressions), "renter_id", "left_anti")
    # An eligible profile stays eligible on later dates, so filtering on the end date finds every candidate.
    candidates = salted_lookup_join(
        filter_eligible_profiles(data.profiles, end_date, rules), intervals, "renter_id"
    )
    daily_candidates = candidates.withColumn(
        "run_date", F.explode(F.sequence("first_date", "last_date"))
    )
    return (
        filter_eligible_profiles(daily_candidates, F.col("run_date"), rules)
        .withColumn("days_since_login", _days_since_login(F.col("run_date")))
        .select("run_date", *AUDIENCE_COLUMNS)
    )


def order_by_id(audience: DataFrame) -> DataFrame:
    """Sort by renter id."""
    return audience.orderBy(*_renter_sort_keys())


def order_by_score(audience: DataFrame) -> DataFrame:
    """Sort by probability descending, then by renter id."""
    return audience.orderBy(F.desc(PROBABILITY), *_renter_sort_keys())


def _renter_sort_keys() -> list[Column | str]:
    """Return the sort keys, with the source partition id as a tiebreaker so exact duplicates don't all go to one task."""
    return [*CONTACT_COLUMNS, "last_login", F.spark_partition_id()]


def _get_active_searchers(
    data: RenterData, run_date: date, rules: AudienceRules
) -> DataFrame:
    return (
        get_search_counts(data, run_date, rules)
        .filter(F.col("search_count") >= rules.min_searches)
        .join(get_suppressed_renters(data.suppressions), "renter_id", "left_anti")
    )


def _get_passing_scores(scores_for_day: DataFrame, threshold: float) -> DataFrame:
    return latest_scores(scores_for_day).filter(F.col(PROBABILITY) >= threshold)


def _join_eligible_profiles(
    renters: DataFrame, profiles: DataFrame, run_date: date, rules: AudienceRules
) -> DataFrame:
    joined = salted_lookup_join(
        filter_eligible_profiles(profiles, run_date, rules), renters, "renter_id"
    )
    return joined.withColumn("days_since_login", _days_since_login(run_date))


def _days_since_login(run_date: date | Column) -> Column:
    return F.datediff(F.lit(run_date), F.to_date("last_login")).cast("long")


def _build_search_count_intervals(
    activity: DataFrame, start_date: date, end_date: date, rules: AudienceRules
) -> DataFrame:
    """Build run date intervals over which a renter's search count is constant and at least ``rules.min_searches``.

    Each search contributes +1 on the day it enters the trailing window and -1 on the day it leaves, so the
    cost does not grow with the number of run dates.
    """
    activity_in_range = filter_date_range(
        activity,
        "event_timestamp",
        start_date - timedelta(rules.window_days),
        end_date - timedelta(1),
    )
    entry_date = F.date_add(F.to_date("event_timestamp"), 1)
    deltas = F.array(
        F.struct(
            F.greatest(entry_date, F.lit(start_date)).alias("first_date"),
            F.lit(1).alias("change"),
        ),
        F.struct(
            F.date_add(entry_date, rules.window_days).alias("first_date"),
            F.lit(-1).alias("change"),
        ),
    )
    daily_deltas = (
        searches(activity_in_range, rules)
        .select("renter_id", F.inline(deltas))
        .filter(F.col("first_date") <= end_date)
        .groupBy("renter_id", "first_date")
        .agg(F.sum("change").alias("change"))
    )
    date_window = Window.partitionBy("renter_id").orderBy("first_date")
    next_change_date = F.coalesce(
        F.lead("first_date").over(date_window), F.lit(end_date + timedelta(1))
    )
    return daily_deltas.select(
        "renter_id",
        "first_date",
        F.date_sub(next_change_date, 1).alias("last_date"),
        F.sum("change").over(date_window).alias("search_count"),
    ).filter(F.col("search_count") >= rules.min_searches)
