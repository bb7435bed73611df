"""Test point-in-time URL filtering against hand-written cases and a rule log replay. All hosts are fictitious."""

import random
from datetime import date, datetime, timedelta

from gridmetrics.llm.url_filter import (
    RULE_ACTIONS,
    drop_blocked,
    flag_blocked_captures,
    build_validity_intervals,
)
from tests.builders import make_df
from tests.compare import collect_sorted
from tests.llm.documents import documents

ENTRY_SCHEMA = "list_name string, kind string, pattern string, action string, entry_date date, expires_on date"
CAPTURE_SCHEMA = "page_id long, url string, fetched_at timestamp, rule string"
MICROSECOND_IN_DAYS = 1e-6 / 86_400


def date_from_offset(days):
    return None if days is None else date(2024, 1, 1) + timedelta(days)


def timestamp_from_offset(days):
    return None if days is None else datetime(2024, 1, 1) + timedelta(days)


def make_entries_df(spark, *entries):
    return make_df(
        spark,
        [
            (*entry[:4], date_from_offset(entry[4]), date_from_offset(entry[5]))
            for entry in entries
        ],
        ENTRY_SCHEMA,
    )


def make_captures_df(spark, captures):
    return documents(
        spark,
        [
            (page_id, url, timestamp_from_offset(days), "mine")
            for page_id, (url, days) in enumerate(captures)
        ],
        CAPTURE_SCHEMA,
    )


def test_entry_is_valid_until_superseded_or_expired(spark):
    history = [("block", 1, None), ("remove", 3, None), ("block", 8, None)]
    history += [("allow", 5, 9), ("block", 5, 6), ("block", 5, 7)]
    invalid_entries = [("block", None, None), ("shrug", 2, None), (None, 2, None)]
    null_host_entry = ("l", "host", None, *history[0])
    entries_df = make_entries_df(
        spark,
        null_host_entry,
        *(("l", "host", "a.test", *entry) for entry in history + invalid_entries),
    )
    intervals = collect_sorted(
        build_validity_intervals(entries_df), "valid_from", "valid_to", "action"
    )
    assert intervals == [
        (date_from_offset(1), date_from_offset(3), "block"),
        (date_from_offset(5), date_from_offset(7), "block"),
        (date_from_offset(8), None, "block"),
    ]


def test_most_specific_active_rule_takes_precedence(spark, configure):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    entries_df = make_entries_df(
        spark,
        ("spam", "domain", "Bad.Test", "block", 1, 9),
        ("appeals", "host", "ok.bad.test", "allow", 3, None),
        ("takedowns", "prefix", "https://ok.bad.test/forum/", "block", 4, None),
        (None, "url", "ok.bad.test/forum/rules?v=2", "allow", 0, None),
        ("a", "host", "tied.test", "block", 0, None),
        ("b", "host", "tied.test", "allow", 0, None),
    )
    cases = {
        ("http://bad.test", 1 - MICROSECOND_IN_DAYS): (False, None),
        ("http://bad.test", 1): (True, "domain bad.test"),
        ("HTTPS://someone@www.BAD.test.:8080/x#y", 9 - MICROSECOND_IN_DAYS): (
            True,
            "domain bad.test",
        ),
        ("http://bad.test", 9): (False, None),
        ("http://notbad.test/bad.test", 2): (False, None),
        ("http://bad.test@good.test/", 2): (False, None),
        ("ok.bad.test/forum/1", 2): (True, "domain bad.test"),
        ("ok.bad.test/forum/1", 3): (False, "host ok.bad.test"),
        ("ok.bad.test/forum/1", 4): (True, "prefix ok.bad.test/forum"),
        ("ok.bad.test/forums", 4): (False, "host ok.bad.test"),
        ("ok.bad.test/forum/rules/?v=2#top", 4): (
            False,
            "url ok.bad.test/forum/rules?v=2",
        ),
        ("ok.bad.test/forum" + "/deep" * 100_000, 4): (
            True,
            "prefix ok.bad.test/forum",
        ),
        ("tied.test", 0): (True, "host tied.test"),
        ("bad.test", None): (False, None),
        ("", 2): (False, None),
        (None, 2): (False, None),
    }
    captures_df = make_captures_df(spark, cases)
    flagged_rows = collect_sorted(
        flag_blocked_captures(captures_df, entries_df), "page_id", "blocked", "rule"
    )
    assert [row[1:] for row in flagged_rows] == list(cases.values())
    allowed_rows = [
        (page_id, "mine")
        for page_id, (blocked, _) in enumerate(cases.values())
        if not blocked
    ]
    assert collect_sorted(
        drop_blocked(captures_df.union(captures_df), entries_df), "page_id", "rule"
    ) == sorted(2 * allowed_rows)


def test_blocked_flags_match_rule_log_replay(spark, capsys):
    rng = random.Random(17)
    hosts = ["hot.test"] * 5 + [f"h{i}.test" for i in range(10)]
    history = [
        (
            rng.choice(hosts),
            rng.choice(RULE_ACTIONS),
            start,
            rng.choice([None, start + rng.randint(0, 6)]),
        )
        for start in rng.choices(range(40), k=150)
    ]
    captures = [(rng.choice(hosts), rng.uniform(-2, 45)) for _ in range(3000)]

    def is_blocked(host, days):
        host_entries = [
            (start, RULE_ACTIONS.index(a), 99 if end is None else end)
            for h, a, start, end in history
            if h == host
        ]
        _, action_index, end = max(
            (entry for entry in host_entries if entry[0] <= days), default=(0, 0, 0)
        )
        return RULE_ACTIONS[action_index] == "block" and days < end

    flagged_df = flag_blocked_captures(
        make_captures_df(spark, captures),
        make_entries_df(spark, *(("l", "domain", *entry) for entry in history)),
    )
    assert collect_sorted(flagged_df, "page_id", "blocked") == [
        (page_id, is_blocked(*capture)) for page_id, capture in enumerate(captures)
    ]
    flagged_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        slow_operator in plan for slow_operator in ("Python", "NestedLoop", "Cartesian")
    )


def test_handles_empty_entries_or_captures(spark):
    assert collect_sorted(
        flag_blocked_captures(
            make_captures_df(spark, [("a.test", 0)]), make_entries_df(spark)
        ),
        "blocked",
    ) == [(False,)]
    assert (
        flag_blocked_captures(
            make_captures_df(spark, []),
            make_entries_df(spark, ("l", "host", "a.test", "block", 0, None)),
        ).collect()
        == []
    )
