"""Tests for the sent log and its JSON import and export. All documents, including corrupt ones, are synthetic."""

import json
import re
from pathlib import Path

import pytest

from rekindle.functions.strict_json import extract_error_code
from rekindle.operators.sent_log import SentLog
from rekindle.operators.sent_log_files import (
    CorruptSentLogError,
    merge_files,
    document_name,
    export_documents,
    import_pairs,
    validate_files,
    quarantine_table,
    read_export,
    read_files,
)
from rekindle.sources.folders import Folder
from tests.odd_tables import CAMPAIGN_IDS, RENTER_IDS
from tests.support import (
    DAY,
    RUN_DATE,
    get_physical_plan,
    collect_records,
    rows,
    session_settings,
    table,
    values,
)


def entries(campaign_id, renter_ids, run_date=None):
    return table(
        "sent_log",
        [
            dict(campaign_id=campaign_id, renter_id=renter_id, run_date=run_date)
            for renter_id in renter_ids
        ],
    )


def files(*bodies):
    return table(
        "sent_log_files",
        [dict(file_path=str(i), body=body) for i, body in enumerate(bodies)],
    )


def list_stored_files(folder):
    return sorted(Path(folder.path).rglob("*"))


def test_log_persists_unique_renters_per_campaign_and_keeps_first_run_date(folder):
    assert values(SentLog(folder).reached("spring")) == []
    assert SentLog(folder).extend(entries("spring", "ab", RUN_DATE))
    assert SentLog(folder).extend(
        entries("spring", ["b", "c", "c", None], RUN_DATE + DAY)
    )
    assert SentLog(folder).extend(entries("autumn", "a"))
    assert rows(SentLog(folder).table.read()) == [
        ("autumn", "a", None),
        ("spring", "a", RUN_DATE),
        ("spring", "b", RUN_DATE),
        ("spring", "c", RUN_DATE + DAY),
    ]


def test_extend_writes_nothing_without_new_entries(folder):
    log = SentLog(folder)
    assert not log.extend(entries("spring", ""))
    assert list_stored_files(folder) == []
    log.extend(entries("spring", "ab"))
    files_before = list_stored_files(folder)
    assert not log.extend(entries("spring", "ba"))
    assert list_stored_files(folder) == files_before


def test_campaign_read_prunes_partitions_and_distinguishes_similar_ids(folder):
    log = SentLog(folder)
    campaigns = ["spring", "Spring", "", " ", "a/b", "é"]
    log.extend(
        table(
            "sent_log",
            [
                dict(campaign_id=campaign, renter_id=str(i))
                for i, campaign in enumerate(campaigns)
            ],
        )
    )
    assert [values(log.reached(campaign)) for campaign in campaigns] == [
        [str(i)] for i in range(6)
    ]
    assert (
        len(log.reached("spring").inputFiles())
        == 1
        < len(log.table.read().inputFiles())
    )
    assert re.search(
        r"PartitionFilters: .*campaign_bucket#\d+ = \d+",
        get_physical_plan(log.reached("spring")),
    )


def test_legacy_layout_raises_instead_of_reading_as_empty(folder):
    entries("spring", "a").write.parquet((folder / "load=1").path)
    with pytest.raises(ValueError, match="older layout"):
        SentLog(folder).reached("spring")


def test_compaction_merges_files_deduplicates_and_recovers_from_interruption(
    folder, monkeypatch
):
    log = SentLog(folder / "sent log é")
    for batch_df in (
        entries("spring", "ab", RUN_DATE),
        entries("spring", "ab", RUN_DATE),
        entries("spring", "c"),
    ):
        log.table.append(batch_df.coalesce(1))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "set_aside", lambda *_: 1 / 0)
        log.compact()
    assert set(values(log.reached("spring"))) == set("abc")
    assert rows(log.compact()) == [("spring", 8, 3, 1, RUN_DATE, RUN_DATE, 4, 1)]
    assert log.extend(entries("spring", "cd"), "spring")
    assert rows(log.compact()) == [("spring", 4, 4, 2, RUN_DATE, RUN_DATE, 2, 1)]
    assert values(folder.spark.read.parquet(log.folder.path)) == list("abcd")


def test_validation_requires_single_strict_json_object_of_string_arrays():
    bodies_by_verdict = {
        "empty": [None, ""],
        "valid": [
            "{}",
            ' \n{"c": []}\t',
            '{"c": 1, "c": ["a"]}',
            '{"c": ["\\ud800"]}',
            '{"": [""]}',
        ],
        "corrupt": [
            *[
                " ",
                "null",
                "[]",
                '"c"',
                "{",
                '{"c": ["a"',
                '{"c": []}{"c": []}',
                '{"c": []} x',
                "{'c': ['a']}",
            ],
            *[
                '{"c": ["a",]}',
                '{"c": [],}',
                '{"c": [1]}',
                '{"c": [null]}',
                '{"c": null}',
                '{"c": [["a"]]}',
            ],
            *[
                '{"c": ["a"], "c": 1}',
                '{"c": NaN, "c": []}',
                '{"c": ["a\nb"]}',
                '{"c": ["\\x41"]}',
            ],
            *["\N{BYTE ORDER MARK}{}", "[" * 200_000],
        ],
    }
    results = collect_records(
        validate_files(
            files(*(body for bodies in bodies_by_verdict.values() for body in bodies))
        )
    )
    assert {row["body"]: row["verdict"] for row in results} == {
        body: verdict
        for verdict, bodies in bodies_by_verdict.items()
        for body in bodies
    }


def test_import_decodes_escapes_and_counts_each_pair_once_per_file():
    bodies = [
        '{"\\u00e9": ["a", "\\u0061", "\\ud83c\\udfe0"]}',
        '{"é": ["lost"], "é": ["a"]}',
        '{"é": ["a", "cut',
    ]
    assert rows(import_pairs(files(*bodies))) == [("é", "a", 2), ("é", "\U0001f3e0", 1)]


def test_extracts_error_code_only_from_strict_json_object():
    expected_codes = {
        '{"error": {"code": "first", "code": "l\\u0061st"}}': "last",
        ' {"error": {"code": ""}} ': "",
        '{"error": {"code": "gone"}, "error": 1}': None,
        '{"error": {"code": "lax"},}': None,
        '{"error": {"code": "lax", "load": NaN}}': None,
        '[{"error": {"code": "wrapped"}}]': None,
        '{"error": {"code": 7}}': None,
        None: None,
    }
    assert (
        dict(rows(files(*expected_codes).select("body", extract_error_code("body"))))
        == expected_codes
    )


def test_documents_are_sorted_and_round_trip_when_split_across_tasks(
    spark, folder, as_if_large
):
    pairs = [
        dict(campaign_id=campaign, renter_id=renter)
        for campaign in CAMPAIGN_IDS
        for renter in RENTER_IDS
    ]
    export_folder = export_documents(table("sent_log", pairs * 2), folder)
    assert {
        path.name: json.loads(path.read_bytes())
        for path in list_stored_files(export_folder)
    } == {
        document_name(campaign): {campaign: sorted(RENTER_IDS)}
        for campaign in CAMPAIGN_IDS
    }
    with session_settings({"spark.sql.files.maxPartitionBytes": "200"}):
        assert rows(read_export(folder)) == [
            (campaign, renter, position)
            for campaign in sorted(CAMPAIGN_IDS)
            for position, renter in enumerate(sorted(RENTER_IDS), 1)
        ]
    assert import_pairs(read_files(spark, export_folder.path)).count() == len(pairs)


def test_skewed_campaign_is_written_by_multiple_tasks(
    spark, folder, as_if_large, monkeypatch
):
    concat_calls = []
    monkeypatch.setattr(
        Folder, "join_in_place", lambda parts_folder, names: concat_calls.append(names)
    )
    pairs_df = spark.range(3000).selectExpr(
        "if(id % 4 = 0, string(id % 40), 'hot') campaign_id", "string(id) renter_id"
    )
    document_path = Path(export_documents(pairs_df, folder).path) / document_name("hot")
    assert json.loads(document_path.read_text()) == {
        "hot": values(pairs_df.filter("campaign_id = 'hot'"))
    }
    assert max(map(len, concat_calls)) >= 5 and [
        path.name for path in Path(folder.path).iterdir()
    ] == ["documents"]


def test_export_overwrites_previous_export_only_on_success(spark, folder):
    export_documents(entries("spring", "ab"), folder)
    export_documents(entries("autumn", "c"), folder)
    failing_df = spark.range(2).selectExpr(
        "'winter' as campaign_id", "if(id = 0, 'd', raise_error('lost')) as renter_id"
    )
    with pytest.raises(Exception, match="lost"):
        export_documents(failing_df, folder)
    assert rows(read_export(folder)) == [("autumn", "c", 1)]


def test_corrupt_file_is_quarantined_and_blocks_sending_unless_allowed(
    spark, folder, tmp_path
):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "good.json").write_text('{"spring": ["a"]}')
    (tmp_path / "logs" / "bad.json").write_text('{"spring": ["b", ')
    files_df = read_files(spark, str(tmp_path / "logs"))
    log = SentLog(folder / "log")
    quarantine = quarantine_table(folder / "quarantine")
    with pytest.raises(CorruptSentLogError):
        merge_files(files_df, log, quarantine)
    merge_files(files_df, log, quarantine, allow_corrupt=True)
    assert values(log.reached("spring")) == ["a"]
    ((path, body),) = rows(quarantine.read(), "quarantine_path", "body")
    assert (
        path.endswith("logs/bad.json.corrupt")
        and body == (tmp_path / "logs" / "bad.json").read_text()
    )
