"""Tests for alert routing, suppression, notifications, and correlation with incident tickets and logs."""

import itertools
import random
from collections import defaultdict

import pytest

from signalyard import schemas
from signalyard.operators import incidents
from signalyard.operators.alert_routing import GROUP_KEY, route_alerts, suppress_repeats
from signalyard.operators.notifications import evaluate_groups
from tests.builders import make_alert, timestamp_at, make_df, make_log, ms
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def routed(spark):
    """Return routed alerts with gaps at and around every timing threshold, including ties and redeliveries."""
    rng = random.Random(4)
    gaps_by_service = {
        "flapping": [
            0,
            0.001,
            10,
            30,
            299.999,
            300,
            300.001,
            310,
            330,
            330.001,
            450,
            599.999,
            600,
            3600,
            14400,
        ],
        "steady": [0, 60, 150, 300],
    }
    alert_variants = [{}, {"alert_type": "SECURITY_EVENT"}, {"severity": "CRITICAL"}]
    alerts = []
    for (service, gaps), overrides in itertools.product(
        gaps_by_service.items(), alert_variants
    ):
        for seconds in itertools.accumulate(rng.choices(gaps, k=150)):
            alerts.append(
                make_alert(
                    f"{rng.random()}", seconds, service_name=service, **overrides
                )
            )
    return route_alerts(make_df(spark, schemas.ALERTS, alerts + alerts[::7]))


def group_routed_alerts(routed_df):
    groups = defaultdict(list)
    for row in sorted(
        collect_rows(routed_df), key=lambda row: (row["triggered_at"], row["alert_id"])
    ):
        groups[tuple(row[name] for name in GROUP_KEY)].append(row)
    return [(dict(zip(GROUP_KEY, key)), alerts) for key, alerts in groups.items()]


def reference_notifications(routed_df):
    notifications = []
    for group, alerts in group_routed_alerts(routed_df):
        pending = [row["triggered_at"] for row in alerts]
        while pending:
            opened_at, seen, fired_at = pending[0], [], None
            for now in itertools.count(
                opened_at + alerts[0]["group_wait_s"] * 1000, 300_000
            ):
                while pending and pending[0] <= now:
                    seen.append(pending.pop(0))
                status = "resolved" if now - seen[-1] >= 300_000 else "firing"
                if (
                    status == "resolved"
                    or fired_at is None
                    or now - fired_at >= alerts[0]["repeat_interval_s"] * 1000
                ):
                    fired_at = now
                    notifications.append(
                        group
                        | {
                            "notified_at": now,
                            "status": status,
                            "opened_at": opened_at,
                            "alert_count": len(seen),
                        }
                    )
                if status == "resolved":
                    break
    return notifications


def test_routing_uses_first_matching_route_across_spelling_variants(spark):
    alerts = [
        make_alert("a", 0, severity="Critical", alert_type="SECURITY_EVENT"),
        make_alert("b", 0, alert_type="SecurityEvent"),
        make_alert("c", 0, severity="CRITICAL "),
    ]
    routed_df = route_alerts(make_df(spark, schemas.ALERTS, alerts * 2)).orderBy(
        "alert_id"
    )
    assert routed_df.select(
        "receiver", "group_wait_s", "repeat_interval_s"
    ).collect() == [
        ("critical-alerts", 10, 3600),
        ("security-alerts", 0, 14400),
        ("default", 30, 14400),
    ]


@pytest.mark.parametrize("walk_limit", [0, 125, 1000])
def test_sequential_and_distributed_suppression_match_reference(routed, walk_limit):
    expected = []
    for group, alerts in group_routed_alerts(routed):
        sent_at = None
        for row in alerts:
            if (
                sent_at is None
                or row["triggered_at"] - sent_at >= row["repeat_interval_s"] * 1000
            ):
                sent_at = row["triggered_at"]
                expected.append(
                    {
                        "alert_id": row["alert_id"],
                        **group,
                        "triggered_at": sent_at,
                        "held_back": 0,
                    }
                )
            else:
                expected[-1]["held_back"] += 1
    assert_same_rows(suppress_repeats(routed, walk_limit), expected)


def test_notifications_match_sequential_reference(routed):
    result = evaluate_groups(routed)
    assert_same_rows(result.notifications, reference_notifications(routed))
    assert result.open_groups.isEmpty()


def test_notifications_are_independent_of_batch_boundaries(routed):
    actual, open_groups_df = [], None
    for after_ms, until_ms in itertools.pairwise(
        [None, ms(305), ms(3610), ms(3611), ms(15_000), None]
    ):
        batch_df = routed.filter(
            f"triggered_at > {after_ms or 0} AND triggered_at <= {until_ms or 2**62}"
        )
        notifications_df, open_groups_df = evaluate_groups(
            batch_df, open_groups_df, after_ms, until_ms
        )
        actual += collect_rows(notifications_df)
    assert_same_rows(actual, reference_notifications(routed))


def make_ticket(ticket_id, started_at, ended_at, service_name="shop"):
    return {
        "ticket_id": ticket_id,
        "service_name": service_name,
        "started_at": started_at,
        "ended_at": ended_at,
    }


def test_incident_coverage_matches_alerts_to_overlapping_tickets(spark):
    tickets = [
        make_ticket(1, timestamp_at(-10), timestamp_at(0.000001)),
        make_ticket(2, timestamp_at(-10), timestamp_at(0)),
        make_ticket(3, timestamp_at(60), timestamp_at(70)),
        make_ticket(4, timestamp_at(days=-9000), timestamp_at(days=9000)),
        make_ticket(5, timestamp_at(5), timestamp_at(5)),
        make_ticket(6, timestamp_at(0), None),
        make_ticket(7, timestamp_at(0), timestamp_at(60), service_name=None),
    ]
    alerts = [
        make_alert("b", 61.5),
        make_alert("a", 61.5, alert_type="SECURITY_EVENT", severity="CRITICAL"),
        make_alert("b", 61.5),
    ]
    coverage_df = incidents.incident_coverage(
        make_df(spark, schemas.INCIDENT_TICKETS, tickets),
        make_df(spark, schemas.ALERTS, alerts),
    )
    assert sorted(coverage_df.drop("service_name", "kind").collect()) == [
        (1, 2, 1, "SECURITY_EVENT", 71.5),
        (2, 0, 0, None, None),
        (3, 0, 0, None, None),
        (4, 2, 1, "SECURITY_EVENT", 9000 * 86400 + 61.5),
    ]


def test_backtest_counts_each_minute_once_and_overlapping_tickets_separately(spark):
    minute_counts = [
        ("shop", ms(0), 10, 1),
        ("shop", ms(60), 10, 3),
        ("shop", ms(600), 4, 2),
        ("shop", ms(660), 4, 0),
    ]
    counts_df = make_df(
        spark,
        "service_name STRING, window_start_ms LONG, event_count LONG, error_count LONG",
        minute_counts,
    )
    tickets = [
        make_ticket(1, timestamp_at(30), timestamp_at(90)),
        make_ticket(2, timestamp_at(30), timestamp_at(90)),
    ]
    tickets += [
        make_ticket(3, timestamp_at(660), timestamp_at(700)),
        make_ticket(4, timestamp_at(9), timestamp_at(1)),
    ]
    result_df = incidents.backtest_thresholds(
        counts_df, make_df(spark, schemas.INCIDENT_TICKETS, tickets), (0, 10, 30, 50)
    )
    assert sorted(result_df.collect()) == [
        (0, 3, 2, 2, 2 / 3, 2 / 3),
        (10, 2, 1, 2, 0.5, 2 / 3),
        (30, 1, 0, 0, 0.0, 0.0),
        (50, 0, 0, 0, None, 0.0),
    ]


def test_log_evidence_handles_unaligned_inverted_and_unmatched_windows(spark):
    alerts = [
        make_alert("odd", 0, window_start=ms(0.5), window_end=ms(7.25)),
        make_alert("inverted", 0, window_start=ms(1), window_end=ms(0)),
        make_alert("elsewhere", 0, service_name="other"),
    ]
    logs = [
        make_log(timestamp_at(-299.500001)),
        make_log(timestamp_at(-299.5)),
        make_log(timestamp_at(0.499999)),
        make_log(timestamp_at(0.5), trace_id=""),
        make_log(timestamp_at(7.25)),
    ]
    logs += [
        make_log(timestamp_at(7.249999), body="b"),
        make_log(timestamp_at(7.249999), body="a"),
        make_log(timestamp_at(7.249998), body="", trace_id="other"),
    ]
    evidence_df = incidents.log_evidence(
        make_df(spark, schemas.ALERTS, alerts),
        make_df(spark, schemas.STORED_LOGS, logs),
    )
    assert sorted(evidence_df.drop("service_name").collect()) == [
        ("elsewhere", 0, 0, 0, None),
        ("inverted", 0, 2, 0, None),
        ("odd", 4, 2, 2, "a"),
    ]
