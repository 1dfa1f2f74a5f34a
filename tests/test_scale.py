"""Test scalability properties: scan pruning, skewed key handling, and groups that span partitions."""

import re
from collections import Counter
from dataclasses import replace
from itertools import accumulate, combinations, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from rekindle.delivery.batching import classify_recipients
from rekindle.functions.time import start_of_day
from rekindle.models import unsubscribe
from rekindle.monitoring.runs import find_overlapping_runs
from rekindle.operators.audience import AUDIENCE_COLUMNS, order_by_id, select_audience
from rekindle.operators.components import connected_components
from rekindle.operators.identity import build_contact_edges
from rekindle.operators.joins import lookup_join, salted_lookup_join, union_by_name
from rekindle.operators.ordering import (
    PARTITION_ID,
    number_streaks,
    running_max,
    running_sum,
    sort_into_partitions,
)
from rekindle.operators.sent_log import SentLog
from rekindle.operators.snapshots import AudienceSnapshots
from rekindle.plans.audiences import reactivation_audience, scored_audience
from rekindle.plans.run_health import concurrent_runs
from rekindle.plans.run_health_sql import CONCURRENT_RUNS
from rekindle.sources.inputs import create_local_dataframe, read_table
from rekindle.sources.schemas import DATE_PARTITIONS, LONG, STRING, columns
from tests.support import (
    DAY,
    HOUR,
    MIDNIGHT,
    MINUTE,
    RUN_DATE,
    TICK,
    assert_same_rows,
    get_physical_plan,
    profile,
    make_renter_data,
    rows,
    run_duckdb_sql,
    get_sample_dir,
    session_settings,
    sum_shuffle_metric,
    table,
    values,
    write_tables,
)


@pytest.mark.parametrize("job", [reactivation_audience, scored_audience])
def test_audience_plan_pushes_down_filters_prunes_columns_and_avoids_python_udfs(
    spark, job
):
    plan = get_physical_plan(job(spark, get_sample_dir("sf0.001")))
    pushed_filters, read_schema = (
        " ".join(re.findall(f"{field}: .*", plan))
        for field in ("PushedFilters", "ReadSchema")
    )
    assert (
        "EqualTo(event_type,search)" in pushed_filters
        and "GreaterThanOrEqual(event_timestamp,2025-01-29T00:00)" in pushed_filters
    )
    assert (
        "EqualTo(subscription_status,churned)" in pushed_filters
        and "LessThan(last_login,2025-03-30T00:00)" in pushed_filters
    )
    assert ("GreaterThanOrEqual(scored_at,2025-04-29T00:00)" in pushed_filters) == (
        job is scored_audience
    )
    assert not re.search(
        "utm_source|property_id|suppression_reason|created_at", read_schema
    )
    assert not re.search("Python|Arrow|SinglePartition|Cartesian|NestedLoop", plan)


def test_date_partitions_are_pruned_without_changing_results(spark, odd_dir, tmp_path):
    for name in (
        "renter_profiles",
        "suppression_list",
        "renter_activity",
        "renter_send_scores",
    ):
        df = read_table(spark, odd_dir, name)
        partition_cols = {
            date_col: F.to_date(ts_col)
            for ts_col, date_col in DATE_PARTITIONS.items()
            if ts_col in df.columns
        }
        df.withColumns(partition_cols).write.partitionBy(*partition_cols).parquet(
            str(tmp_path / f"{name}.parquet")
        )
    partitioned = scored_audience(spark, str(tmp_path))
    partition_filters = " ".join(
        re.findall("PartitionFilters: .*", get_physical_plan(partitioned))
    )
    assert re.search(r"event_date#\d+ >= 2025-01-29", partition_filters) and re.search(
        r"score_date#\d+ >= 2025-04-29", partition_filters
    )
    assert rows(partitioned) == rows(scored_audience(spark, odd_dir))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_key_across_tasks(spark, how):
    skewed = spark.range(90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    lookup = (
        spark.range(how == "left_anti", 90_000, 2)
        .groupBy(F.col("id").alias("key"))
        .count()
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(settings):
        joined = lookup_join(skewed, lookup, "key", how=how).withColumn(
            "task", F.spark_partition_id()
        )
        partition_sizes = values(
            joined.groupBy("task").agg(F.count_if(F.length("text") > 0).alias("rows")),
            "rows",
        )
    assert sum(partition_sizes) > 59_000 and max(partition_sizes) < 6_000


@pytest.mark.parametrize(
    ("how", "partitions"),
    [("inner", 8), ("left", 8), ("left_semi", 8), ("left_anti", 8), ("left", 1)],
)
def test_salted_join_distributes_duplicates_and_null_keys_without_changing_results(
    spark, how, partitions, as_if_large
):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 1000 + 1 END AS key"
    skewed = spark.range(900_000, numPartitions=partitions).selectExpr(key_expr)
    lookup = (
        spark.range(0, 1_000, 2)
        .groupBy(F.col("id").alias("key"))
        .agg(F.sum("id").alias("fact"))
    )
    with session_settings({"spark.sql.shuffle.partitions": "64"}):
        salted = salted_lookup_join(skewed, lookup, "key", how=how)
        unsalted = skewed.join(lookup, "key", how)
        assert (
            max(values(salted.groupBy(F.spark_partition_id()).count(), "count"))
            < 200_000
        )
        assert rows(salted.groupBy(salted.columns).count()) == rows(
            unsalted.groupBy(unsalted.columns).count()
        )


def test_unsubscribe_model_pushes_lookback_window_down_to_activity_scan(spark, odd_dir):
    sends = table(
        "sent_log", [dict(campaign_id="spring", renter_id="a", run_date=RUN_DATE)]
    )
    activity = read_table(spark, odd_dir, "renter_activity")
    plan = get_physical_plan(
        unsubscribe.build_training_examples(sends, table("suppression_list"), activity)
    )
    assert (
        "GreaterThanOrEqual(event_timestamp,2025-01-29T00:00), LessThan(event_timestamp,2025-04-29T00:00)"
        in plan
    )


def test_broadcast_semi_join_filters_snapshot_and_sent_log_before_shuffle(folder):
    data = make_renter_data([profile(f"r{i}") for i in range(20)])
    snapshots = AudienceSnapshots(folder / "audiences")
    sent_log = SentLog(folder / "log")
    snapshots.stage(RUN_DATE, select_audience(data, RUN_DATE))
    sent_log.extend(data.profiles.withColumn("campaign_id", F.lit("spring")))
    incoming = table(
        "suppression_list", [dict(renter_id="r1"), dict(renter_id="stranger")]
    ).select("renter_id")
    members = snapshots.members_among(RUN_DATE, incoming)
    classified = classify_recipients(incoming, sent_log.reached("spring", incoming))
    for df in (members, classified):
        assert (
            "Exchange"
            not in re.search(
                "BroadcastHashJoin LeftSemi.*?Scan parquet",
                get_physical_plan(df),
                re.DOTALL,
            )[0]
        )
    assert values(members) == ["r1"] and values(classified, "skip_reason") == [
        None,
        "already_sent",
    ]


def test_audience_preserves_all_rows_of_heavily_duplicated_profile(spark, as_if_large):
    data = make_renter_data([profile("a"), profile("b")])
    fields = [
        F.lit(value).alias(name)
        for name, value in profile("a").items()
        if name != "last_login"
    ]
    duplicates = spark.range(200_000).select(
        *fields, start_of_day(RUN_DATE, -99).alias("last_login")
    )
    audience = select_audience(
        replace(data, profiles=union_by_name([data.profiles, duplicates])), RUN_DATE
    )
    assert rows(audience.groupBy("renter_id", "search_count").count()) == [
        ("a", 3, 200_001),
        ("b", 3, 1),
    ]


def test_sort_distributes_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates = spark.range(8_000, numPartitions=8).select(
        *(F.lit("same").alias(name) for name in AUDIENCE_COLUMNS)
    )
    partition_ids = values(
        order_by_id(duplicates).withColumn("task", F.spark_partition_id()), "task"
    )
    assert max(Counter(partition_ids).values()) <= 2_000


def test_running_aggregates_and_streaks_are_correct_when_group_spans_partitions(
    spark, as_if_large
):
    rng = Random(3)
    groups = {
        "a": [1, 2, 1],
        "hot": [rng.choice([1, 1, 1, n]) for n in range(600)],
        "same": [7] * 300,
        "z": [7],
    }
    records = [
        dict(group=name, place=n, value=value)
        for name, group_values in groups.items()
        for n, value in enumerate(group_values)
    ]
    df = create_local_dataframe(
        spark,
        rng.sample(records, len(records)),
        columns(group=STRING, place=LONG, value=LONG),
    )

    def collect_ordered(result, column):
        return [value for *_, value in rows(result, "group", "place", column)]

    def apply_per_group(func):
        return [
            value for group_values in groups.values() for value in func(group_values)
        ]

    def get_streak_numbers(group_values):
        return [
            number
            for number, (_, streak) in enumerate(groupby(group_values), 1)
            for _ in streak
        ]

    assert (
        max(
            values(
                sort_into_partitions(df, ["group", "place"])
                .groupBy(PARTITION_ID)
                .count(),
                "count",
            )
        )
        < 200
    )
    assert collect_ordered(
        running_sum(df, ["group"], ["place"], F.col("value"), "sum"), "sum"
    ) == apply_per_group(accumulate)
    with_max = running_max(df, ["group"], ["place"], F.col("value"), "max")
    assert collect_ordered(with_max, "max") == apply_per_group(
        lambda group_values: accumulate(group_values, max)
    )
    numbered = number_streaks(df, ["group"], ["place"], "value")
    assert collect_ordered(numbered, "position") == apply_per_group(
        lambda group_values: range(1, len(group_values) + 1)
    )
    assert collect_ordered(numbered, "stretch") == apply_per_group(get_streak_numbers)


def test_simultaneous_runs_split_across_tasks_yield_each_pair_once():
    simultaneous_runs = [
        dict(run_id=run_id, campaign_id="spring", started_at=MIDNIGHT)
        for run_id in range(30)
    ]
    pairs = find_overlapping_runs(
        table("run_history", simultaneous_runs), starts_per_task=4
    )
    assert rows(pairs, "run_id_a", "run_id_b") == list(combinations(range(30), 2))


def run(run_id, start, end, campaign="spring") -> dict:
    return dict(run_id=run_id, campaign_id=campaign, started_at=start, finished_at=end)


def test_non_overlapping_runs_are_filtered_before_binned_joins(as_if_large):
    daily_runs = [
        run(day, MIDNIGHT + day * DAY, MIDNIGHT + day * DAY + HOUR)
        for day in range(2_000)
    ]
    pairs = find_overlapping_runs(
        table("run_history", [*daily_runs, run(-1, MIDNIGHT + 59 * MINUTE, None)])
    )
    assert 0 < sum_shuffle_metric(pairs) < 200
    assert rows(pairs) == [("spring", -1, 0, MIDNIGHT + 59 * MINUTE, 60.0)]


@pytest.mark.parametrize("slices", [1, 8, 100])
def test_overlaps_are_detected_when_campaign_spans_partitions(
    spark, tmp_path, slices, as_if_large
):
    rng = Random(7)
    history = [run(-1, MIDNIGHT + 2 * DAY, MIDNIGHT + 7 * DAY)]
    for i in range(400):
        start = MIDNIGHT + i * HOUR
        duration = rng.choice([TICK, MINUTE, HOUR, HOUR + TICK])
        history.append(
            run(
                i,
                start,
                start + duration,
                rng.choice(["autumn", "winter", *["spring"] * 6]),
            )
        )
    data_dir = write_tables(tmp_path, run_history=history)
    with session_settings({"spark.sql.shuffle.partitions": str(slices)}):
        assert_same_rows(
            concurrent_runs(spark, data_dir).toArrow(),
            run_duckdb_sql(CONCURRENT_RUNS, data_dir),
        )


def test_overlap_detection_handles_nulls_duplicate_ids_and_zero_duration(as_if_large):
    one_am, two_am, three_am = (MIDNIGHT + hours * HOUR for hours in (1, 2, 3))
    history = [
        *(run(run_id, one_am, two_am, None) for run_id in (1, 2)),
        *(
            run(run_id, start, two_am, "no length")
            for run_id, start in enumerate([one_am, two_am, three_am, None], 3)
        ),
        *[run(7, one_am, two_am, "copies alone")] * 2,
        *(run(run_id, one_am, two_am, "copies") for run_id in (8, 8, 9)),
        *(run(10, start, three_am, "same id") for start in (one_am, two_am)),
        *(run(run_id, one_am, two_am, "null id") for run_id in (None, 11)),
    ]
    assert rows(find_overlapping_runs(table("run_history", history))) == [
        *[("copies", 8, 9, one_am, 3600.0)] * 2,
        ("null id", 11, 11, one_am, 3600.0),
        ("same id", 10, 10, two_am, 3600.0),
    ]
    assert rows(find_overlapping_runs(table("run_history"))) == []


def test_placeholder_phone_adds_one_edge_per_renter():
    profiles = table(
        "renter_profiles", [profile(f"r{i}", phone="000") for i in range(500)]
    )
    assert build_contact_edges(profiles).count() == 500


def test_connected_components_on_long_paths_stars_and_random_graphs(spark):
    rng = Random(5)
    shuffled_nodes = rng.sample(range(1_000, 3_000), 2_000)
    edges = [
        *zip(range(700), range(1, 701)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((3_999, leaf) for leaf in range(3_000, 3_999)),
        *(
            (rng.randrange(4_000, 4_400), rng.randrange(4_400, 4_800))
            for _ in range(450)
        ),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        smaller, larger = sorted((components[src], components[dst]), key=len)
        larger |= smaller
        components.update(dict.fromkeys(smaller, larger))
    edges_df = create_local_dataframe(
        spark,
        [dict(a=a, b=b) for a, b in [*edges, (9_000, 9_000)]],
        columns(a=LONG, b=LONG),
    )
    assert rows(connected_components(edges_df)) == sorted(
        (node, min(component)) for node, component in components.items()
    )
