"""Generate small random tables with nulls, ties, duplicates, hot keys and boundary values.

All data is synthetic, including the contact details and the deliberately malformed JSON.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product
from math import inf, nan
from random import Random

from rekindle.sources.schemas import REGISTRY_SCHEMA
from tests.support import DAY, HOUR, MIDNIGHT, MINUTE, RUN_DATE, TICK

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_IDS = [
    "",
    " ",
    "R1",
    "r1 ",
    'quo"te\\',
    "line\nbreak",
    ",:[",
    "é",
    "￮",
    "\U0001f3e0",
]
RENTER_IDS = [f"r{i}" for i in range(60)] + EDGE_CASE_IDS
CAMPAIGN_IDS = ["winback_sms", "Winback_sms", "", "a/b=c %41", '_é"\n']
# New York's clocks skip from 02:00 to 03:00 on this day.
DST_TRANSITION = datetime(2025, 3, 9, 1, 30)


class _RandomDataGenerator(Random):
    def pick(self, *options):
        return self.choice(options)

    def mostly(self, default, *edge_cases):
        return default if self.random() < 0.85 else self.choice(edge_cases)

    def renter(self):
        return self.mostly(self.choice(RENTER_IDS), "r1", "r1", None, "stranger")

    def campaign(self):
        return self.choice(CAMPAIGN_IDS + CAMPAIGN_IDS[:1] * 2)

    def near(self, timestamp):
        return timestamp + self.pick(-TICK, 0 * TICK, 0 * TICK, TICK)

    def with_copies(self, rows):
        rows = rows + self.sample(rows, len(rows) // 8) + rows[:1] * (len(rows) // 8)
        return self.sample(rows, len(rows))


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table. Keys are unique or non-null only where production tables guarantee it."""
    rng = _RandomDataGenerator(seed)
    return {
        "renter_profiles": rng.with_copies(
            [_generate_profile(rng) for _ in range(130)]
        ),
        "renter_activity": rng.with_copies([_generate_event(rng) for _ in range(700)]),
        "suppression_list": rng.with_copies(
            [_generate_suppression(rng) for _ in range(40)]
        ),
        "renter_send_scores": rng.with_copies(
            [_generate_score(rng) for _ in range(900)]
        ),
        "renter_intent_scores": rng.with_copies(
            [_generate_score(rng) for _ in range(200)]
        ),
        "segment_registry": _build_registry_rows(),
        "sent_log": [
            dict(
                campaign_id=campaign_id,
                renter_id=renter_id,
                run_date=rng.mostly(_generate_recent_date(rng), None),
            )
            for campaign_id, renter_id in rng.sample(
                list(product(CAMPAIGN_IDS, RENTER_IDS)), 130
            )
        ],
        "sent_log_files": [
            dict(
                file_path=f"worker{i}.json",
                modified_at=MIDNIGHT,
                body=_generate_json_document(rng),
            )
            for i in range(40)
        ],
        "send_attempts": rng.with_copies(
            [_call(rng, request_id) for request_id in range(400)]
        ),
        "delivery_export": rng.with_copies(
            [_generate_message(rng, message_id) for message_id in range(400)]
        ),
        "campaign_runs": [
            _generate_report(rng, campaign_id, days_ago)
            for campaign_id, days_ago in rng.sample(
                list(product(CAMPAIGN_IDS, range(45))), 120
            )
        ],
        "run_history": [
            _generate_run(rng, run_id) for run_id in rng.sample(range(1000), 150)
        ],
    }


def _generate_recent_date(rng):
    return RUN_DATE - rng.pick(1, 2, 9) * DAY


def _generate_profile(rng):
    return dict(
        renter_id=rng.renter(),
        email=rng.mostly(
            f"m{rng.randrange(900)}@mail.example",
            None,
            "",
            " M1@MAIL.example ",
            "É@x",
            "é@x",
        ),
        phone=rng.mostly(
            f"+999{rng.randrange(900)}", None, "", " ", "n/a", "(999) 1", "٩٩٩"
        ),
        last_login=rng.mostly(
            rng.near(MIDNIGHT - rng.pick(30, 33, 45, 200, 200) * DAY),
            None,
            datetime(1969, 5, 5),
        ),
        subscription_status=rng.mostly("churned", "Churned", "active", None),
        sms_consent=rng.mostly(True, False, None),
        dnd_until=rng.mostly(None, rng.near(MIDNIGHT), rng.near(MIDNIGHT - 3 * DAY)),
    )


def _generate_event(rng):
    days_ago = rng.pick(0, 1, 2, 3, 6, 14, 20, 89, 90, 91, 93, 110, rng.randrange(120))
    return dict(
        renter_id=rng.renter(),
        event_type=rng.mostly(
            "search", "subscribe", "subscribe", "Search", "page_view", None
        ),
        event_timestamp=rng.mostly(
            rng.near(MIDNIGHT - days_ago * DAY), None, DST_TRANSITION + HOUR
        ),
        utm_source=rng.pick(None, "", "mail"),
    )


def _generate_suppression(rng):
    return dict(
        renter_id=rng.mostly(rng.choice(RENTER_IDS[50:62]), None, "stranger"),
        suppression_reason=rng.pick(
            "unsubscribed", "unsubscribed", "Unsubscribed", "bounced", None
        ),
        suppressed_at=rng.mostly(rng.near(MIDNIGHT - rng.pick(2, 9, 14) * DAY), None),
    )


def _generate_score(rng):
    scored_at = (
        MIDNIGHT - rng.pick(0, 0, 0, 1, 2, 5, 7, 7) * DAY + rng.pick(0, 4, 5, 23) * HOUR
    )
    return dict(
        renter_id=rng.renter(),
        predicted_conversion_probability=rng.mostly(
            rng.randrange(21) / 20, None, nan, -0.1, 1.5
        ),
        model_version=rng.mostly(rng.pick("v1", "v2", "v3"), None, "V3", ""),
        scored_at=rng.mostly(rng.near(scored_at), None),
    )


def _build_registry_rows():
    send_table = "ml.renter_send_scores"
    intent_table = "ml.renter_intent_scores"
    policies = ("wait", "skip", "fallback_unscored")
    entries = [
        ("main", "winback_sms", "scored.sql", send_table, None, 0.3, 2.0, "wait"),
        ("", "winback_sms", "scored.sql", send_table, "v3", 0.55, inf, "skip"),
        ("../intent", "a/b=c %41", "scored.sql", intent_table, None, 0.0, 0.1, "wait"),
        ("everyone", "", "unscored.sql", "no.table", None, 1.0, 1.0, "skip"),
        ("nobody", "rare", "scored.sql", intent_table, "V3", 1.0, 24.0, "skip"),
        *(
            (policy, policy, "scored.sql", send_table, "v9", 0.5, 1.0, policy)
            for policy in policies
        ),
        *[("twice", "twice", "scored.sql", send_table, None, 0.5, 1.0, "wait")] * 2,
        ("wrong", "wrong", "Scored.sql", "bare", None, nan, nan, "Wait"),
        (None, "nameless", "scored.sql", send_table, None, 1.5, 0.0, "wait"),
        (None,) * 8,
    ]
    return [dict(zip(REGISTRY_SCHEMA.names, entry)) for entry in entries]


def _generate_json_document(rng):
    content = {
        rng.campaign(): rng.choices(RENTER_IDS, k=rng.randrange(9))
        for _ in range(rng.randrange(4))
    }
    valid = json.dumps(
        content, indent=rng.pick(None, 2), ensure_ascii=rng.pick(True, False)
    )
    corrupt = rng.pick(
        valid[:-1],
        valid * 2,
        " ",
        "[]",
        "null",
        '{"c": ["a", 7]}',
        '{"c": [null]}',
        '{"c": "a"}',
    )
    return rng.pick(
        valid,
        valid,
        f"\n {valid}\t",
        '{"c": ["a"], "c": ["b"]}',
        corrupt,
        corrupt,
        None,
        "",
    )


def _call(rng, request_id):
    batch_id = rng.randrange(150)
    bodies = [
        '{"error": {"code": "down"}}',
        '{"error": {"code": "d\\u00e9"}}',
        '{"error": {"code": 7}}',
    ]
    return dict(
        request_id=request_id,
        campaign_id=rng.mostly(CAMPAIGN_IDS[batch_id % 2], rng.campaign()),
        run_date=rng.mostly(RUN_DATE - DAY, _generate_recent_date(rng)),
        batch_id=batch_id * 3,
        attempt=rng.mostly(rng.pick(1, 1, 2, 3), 5, 6, 7, 0),
        batch_size=rng.pick(1, 100),
        attempted_at=rng.near(
            rng.pick(DST_TRANSITION, MIDNIGHT - HOUR) + rng.randrange(30) * 5 * MINUTE
        ),
        status_code=rng.mostly(
            rng.pick(200, 429, 429, 503, None), 199, 299, 300, 499, 500, 599, 600
        ),
        elapsed_ms=rng.mostly(
            rng.pick(0.0, 50.0, 5000.0, rng.uniform(0, 3000)), None, nan, -1.0
        ),
        error_type=rng.pick("Timeout", None),
        response_body=rng.pick(
            *bodies,
            bodies[0] * 2,
            bodies[0][:-1],
            '{"error": "busy"}',
            "<html>",
            "",
            None,
        ),
        renter_ids=rng.pick(None, [], [rng.renter() for _ in range(3)]),
    )


def _generate_message(rng, message_id):
    return dict(
        message_id=message_id,
        campaign_id=rng.mostly(rng.campaign(), None),
        run_date=rng.mostly(_generate_recent_date(rng), None),
        renter_id=rng.renter(),
        phone=rng.mostly(f"+0999{rng.randrange(40)}", "0999-1", "n/a", None),
        delivered_at=rng.mostly(
            rng.near(MIDNIGHT - rng.pick(2, 8, 9, 13, 14, 21) * DAY), None
        ),
        price=rng.mostly(Decimal("0.0071"), None, Decimal("99999.9999")),
    )


def _generate_report(rng, campaign_id, days_ago):
    return dict(
        campaign_id=campaign_id,
        run_date=RUN_DATE - days_ago * DAY,
        audience_size=(
            rng.mostly(30, 0, 31, 60, 61) if campaign_id else rng.mostly(0, 1)
        ),
        total_sent=rng.pick(0, 99, 399) if campaign_id else 0,
        total_failed=rng.pick(0, 1, 1, 5) if campaign_id else 0,
        total_skipped=rng.randrange(5),
        elapsed_seconds=1.5,
    )


def _generate_run(rng, run_id):
    start = rng.near(DST_TRANSITION + rng.randrange(60) * HOUR)
    duration = rng.mostly(
        rng.pick(0, 1, 2, 3, 4) * HOUR,
        -HOUR,
        TICK,
        timedelta(days=4000),
        3 * HOUR + TICK,
    )
    tasks = [
        dict(
            task_name=rng.pick("send", "report", None),
            task_state=rng.pick("success", "failed", "skipped", None),
            tries=rng.pick(1, 2, None),
            duration_seconds=rng.pick(1.5, 20.0, nan, None),
        )
        for _ in range(3)
    ]
    totals = dict(
        total_sent=rng.mostly(run_id, None),
        total_failed=0,
        total_skipped=2,
        elapsed_seconds=rng.mostly(0.25, None),
    )
    return dict(
        run_id=run_id,
        campaign_id=rng.mostly(rng.campaign(), f"once{run_id}"),
        run_date=RUN_DATE - rng.randrange(20) * DAY,
        run_type="scheduled",
        run_state=rng.pick("success", "success", "failed", "Success", "running"),
        started_at=start,
        finished_at=rng.mostly(start + duration, None),
        release_tag=rng.mostly("2.0" if start.day > 9 else "1.0", "", "1.0", None),
        tasks=rng.mostly(tasks, None, [], [None, *tasks]),
        send_totals=rng.mostly(totals, None),
    )
