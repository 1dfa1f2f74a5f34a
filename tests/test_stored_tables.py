"""Tests for input readers and for stored table behavior under reruns, failures and replays."""

import re
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rekindle.monitoring.deliveries import alert_on_differences, reconcile
from rekindle.monitoring.runs import build_run_notifications
from rekindle.operators.alerts import alert_table, emit_alerts
from rekindle.operators.audience import search_counts, select_audience
from rekindle.operators.reports import BillingTable
from rekindle.operators.scores import PROBABILITY
from rekindle.operators.snapshots import SNAPSHOT_SCHEMA, AudienceSnapshots
from rekindle.operators.stores import (
    ActivityStore,
    LatestScoreStore,
    RollingSearchCounts,
)
from rekindle.plans.audiences import reactivation_audience, stage_audience_snapshot
from rekindle.plans.upkeep import activity_daily_store
from rekindle.sources.folders import (
    SUPERSEDED_FOLDER,
    folder_name,
    get_shared_root,
    create_workspace,
)
from rekindle.sources.inputs import read_parquet, read_renter_data, read_table
from rekindle.sources.schemas import SUPPRESSIONS_SCHEMA, SchemaMismatchError
from tests.support import (
    DAY,
    HOUR,
    MIDNIGHT,
    RUN_DATE,
    events,
    get_physical_plan,
    profile,
    make_renter_data,
    rows,
    get_sample_dir,
    score,
    table,
    values,
)


def audience(renter_ids):
    return select_audience(
        make_renter_data([profile(renter_id) for renter_id in renter_ids]), RUN_DATE
    )


def test_rejects_input_with_missing_or_mistyped_column(spark, folder):
    spark.sql("SELECT 7 AS renter_id, 'bounced' AS suppression_reason").write.parquet(
        folder.path
    )
    with pytest.raises(
        SchemaMismatchError,
        match="renter_id is int, not string; suppressed_at is missing",
    ):
        read_parquet(spark, folder.path, SUPPRESSIONS_SCHEMA)


def test_drops_extra_columns_and_reads_zoned_timestamps_as_utc(spark, folder):
    query = "SELECT TIMESTAMP '2025-04-29 00:00:00Z' suppressed_at, 'a' renter_id, '' suppression_reason, 1 extra"
    spark.sql(query).write.parquet(folder.path, partitionBy="extra")
    assert rows(read_parquet(spark, folder.path, SUPPRESSIONS_SCHEMA)) == [
        ("a", "", MIDNIGHT)
    ]


def test_workspaces_use_checkpoint_dir_and_require_it_on_clusters(spark):
    assert create_workspace(spark, "job").path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert create_workspace(spark, "job") != create_workspace(spark, "job")
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_spark)


def test_arbitrary_ids_map_to_unique_safe_folder_names():
    names = {
        folder_name(raw_id)
        for raw_id in ("a/b", "a-b", "A-b", "..", "", "_hidden", "é" * 500)
    }
    assert len({name.lower() for name in names}) == 7
    assert all(name.replace("-", "").isalnum() and len(name) < 60 for name in names)


def test_restaging_overwrites_snapshot_even_with_empty_audience(spark, folder):
    snapshots = AudienceSnapshots(folder)
    snapshots.stage(RUN_DATE - DAY, audience("x"))
    first_path = snapshots.stage(RUN_DATE, audience("ab"))
    assert values(spark.read.parquet(first_path)) == ["a", "b"]
    second_path = snapshots.stage(RUN_DATE, audience(""))
    assert spark.read.parquet(second_path).columns == SNAPSHOT_SCHEMA.names[1:]
    assert (
        values(snapshots.read(RUN_DATE)),
        values(snapshots.read(RUN_DATE - DAY)),
    ) == ([], ["x"])
    assert second_path == first_path and values(spark.read.parquet(folder.path)) == [
        "x"
    ]
    (superseded_path,) = Path(folder.path).glob(f"{SUPERSEDED_FOLDER}/*")
    assert values(spark.read.parquet(str(superseded_path))) == ["a", "b"]
    with pytest.raises(LookupError):
        snapshots.read(RUN_DATE + DAY)


def test_direct_parquet_read_of_restaged_snapshots_has_no_stale_rows(spark, folder):
    result_df = stage_audience_snapshot(
        spark, get_sample_dir("sf0.001"), output=folder.path
    )
    stored_df = spark.read.parquet(folder.path)
    assert (
        values(stored_df) == values(result_df)
        and min(values(stored_df, PROBABILITY)) >= 0.3
    )


def test_activity_store_audience_matches_raw_log_and_prunes_partitions(spark, tmp_path):
    raw_dir = get_sample_dir("sf0.001")
    for name in ("renter_profiles.parquet", "suppression_list.parquet"):
        (tmp_path / name).symlink_to(f"{raw_dir}/{name}")
    activity_daily_store(
        spark, raw_dir, output=str(tmp_path / "renter_activity.parquet")
    )
    audience_df = reactivation_audience(spark, str(tmp_path))
    assert rows(audience_df) == rows(reactivation_audience(spark, raw_dir))
    assert re.search(
        r"PartitionFilters: .*event_date#\d+ >= 2025-01-29",
        get_physical_plan(audience_df),
    )


def test_backfill_also_overwrites_days_with_empty_audience(folder):
    snapshots = AudienceSnapshots(folder)
    for day in (RUN_DATE - 2 * DAY, RUN_DATE - DAY):
        snapshots.stage(day, audience("x"))
    snapshots.stage_range(
        RUN_DATE - DAY, RUN_DATE, audience("a").withColumn("run_date", F.lit(RUN_DATE))
    )
    assert rows(snapshots.table.read(), "run_date", "renter_id") == [
        (RUN_DATE - 2 * DAY, "x"),
        (RUN_DATE, "a"),
    ]


def test_failed_rerun_preserves_previous_snapshot(folder):
    snapshots = AudienceSnapshots(folder)
    snapshots.stage(RUN_DATE, audience("a"))
    with pytest.raises(Exception, match="lost"):
        snapshots.stage(
            RUN_DATE,
            audience("b").withColumn("phone", F.raise_error("lost").cast("string")),
        )
    assert values(snapshots.read(RUN_DATE)) == ["a"]


def test_activity_store_reloads_single_day_and_reads_only_window_partitions(folder):
    store = ActivityStore(folder)
    yesterday = MIDNIGHT - DAY
    timestamps = dict(
        old=MIDNIGHT - 91 * DAY,
        oldest=MIDNIGHT - 90 * DAY,
        wrong=yesterday,
        today=MIDNIGHT,
        untimed=None,
    )
    store.load(
        table(
            "renter_activity",
            [events(renter_id, 1, ts)[0] for renter_id, ts in timestamps.items()],
        )
    )
    store.reload_day(
        table("renter_activity", events("late", 2, yesterday) + events("other_day")),
        RUN_DATE - DAY,
    )
    assert values(store.table.read()) == [
        "late",
        "late",
        "old",
        "oldest",
        "today",
        "untimed",
    ]
    window_df = store.trailing_window(RUN_DATE)
    assert values(window_df) == ["late", "late", "oldest"]
    partitions_read = {Path(file).parent.name for file in window_df.inputFiles()}
    assert partitions_read == {"event_date=2025-01-29", "event_date=2025-04-28"}


def test_upsert_keeps_latest_score_and_does_not_rewrite_other_partitions(folder):
    store = LatestScoreStore(folder)
    store.upsert(
        table(
            "renter_send_scores",
            [score("a", None, MIDNIGHT + 9 * HOUR), score("a", 0.2, MIDNIGHT - DAY)],
        )
    )
    previous_day_location = store.table.location(RUN_DATE - DAY)
    store.upsert(table("renter_send_scores", [score("a", 0.9), score("b", 0.5)]))
    assert rows(store.table.read([RUN_DATE]), "renter_id", PROBABILITY) == [
        ("a", None),
        ("b", 0.5),
    ]
    assert store.table.location(RUN_DATE - DAY) == previous_day_location


def test_incremental_count_update_needs_only_two_days_and_is_idempotent(
    spark, folder, odd_dir
):
    activity_df = read_table(spark, odd_dir, "renter_activity")
    counts = RollingSearchCounts(folder)
    with pytest.raises(LookupError):
        counts.advance(activity_df, RUN_DATE)
    counts.recount(activity_df, RUN_DATE - DAY)
    boundary_days_df = activity_df.filter(
        F.to_date("event_timestamp").isin(RUN_DATE - DAY, RUN_DATE - 91 * DAY)
    )
    for _ in range(2):
        counts.advance(boundary_days_df, RUN_DATE)
        assert rows(counts.read(RUN_DATE).drop("qualifies")) == rows(
            search_counts(activity_df, RUN_DATE)
        )


def test_audience_from_stored_counts_does_not_scan_activity_log(spark, folder, odd_dir):
    data = read_renter_data(spark, odd_dir)
    counts = RollingSearchCounts(folder)
    counts.recount(data.activity, RUN_DATE)
    audience_df = select_audience(replace(data, stored_counts=counts.read), RUN_DATE)
    assert rows(audience_df) == rows(select_audience(data, RUN_DATE)) != []
    assert set(data.activity.inputFiles()).isdisjoint(audience_df.inputFiles())


def test_billing_merge_keeps_first_row_and_quarantines_untagged_messages_once(folder):
    billing = BillingTable(folder)
    key = dict(campaign_id="spring", run_date=RUN_DATE, renter_id="a")
    untagged = dict(key, message_id=9, renter_id=None)
    billing.merge(
        table(
            "delivery_export",
            [dict(key, message_id=2, delivered_at=MIDNIGHT + HOUR), untagged, untagged],
        )
    )
    billing.merge(
        table(
            "delivery_export",
            [dict(key, message_id=1, delivered_at=MIDNIGHT), untagged],
        )
    )
    assert (
        values(billing.billable.read(), "message_id"),
        values(billing.set_aside.read(), "message_id"),
    ) == ([2], [9])


def test_run_notifications_are_emitted_once(spark, folder, odd_dir):
    alerts = alert_table(folder)
    notifications_df = build_run_notifications(
        read_table(spark, odd_dir, "run_history")
    )
    assert [
        emit_alerts(alerts, notifications_df),
        emit_alerts(alerts, notifications_df),
    ] == [True, False]
    assert alerts.read().count() == notifications_df.count()


def test_reconciliation_alerts_only_on_mismatch(folder):
    alerts = alert_table(folder)
    pair = dict(campaign_id="spring", renter_id="a")
    for message_ids, expected_details in (([1, 1], []), ([1, 2], ["duplicate=1"])):
        deliveries_df = table(
            "delivery_export",
            [dict(pair, message_id=message_id) for message_id in message_ids],
        )
        alert_on_differences(
            reconcile(table("sent_log", [pair]), deliveries_df), alerts, RUN_DATE
        )
        assert values(alerts.read(), "detail") == expected_details
