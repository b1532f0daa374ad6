"""Tests for point-in-time URL rules against a reference implementation. All URLs are synthetic."""

import random
from datetime import UTC, datetime, timedelta

from hopweave.llm.url_lists import ACTIONS, apply_url_rules, build_validity_intervals
from hopweave.operators.relational import create_small_table
from tests.helpers import assert_rows
from tests.llm.support import with_clashing_columns


def epoch_day_to_datetime(day: float | None) -> datetime | None:
    return (
        None if day is None else datetime(1970, 1, 1, tzinfo=UTC) + timedelta(days=day)
    )


def intervals_of(spark, entries):
    rows = [
        (*entry, epoch_day_to_datetime(effective_day))
        for *entry, effective_day in entries
    ]
    df = create_small_table(
        spark, rows, "list_name STRING, pattern STRING, action STRING, dated TIMESTAMP"
    )
    return build_validity_intervals(with_clashing_columns(df))


def capture_table(spark, captures):
    rows = [
        (n, url, epoch_day_to_datetime(fetch_day))
        for n, (url, fetch_day) in enumerate(captures)
    ]
    return create_small_table(
        spark, rows, "number INT, url STRING, fetched_at TIMESTAMP"
    )


def expected_url_match(entries: list[tuple], url: str, fetch_day: int) -> tuple:
    latest_actions = {}
    for list_name, pattern, action, effective_day in sorted(
        entries, key=lambda e: (e[3], -ACTIONS.index(e[2]))
    ):
        if effective_day <= fetch_day:
            latest_actions[list_name, pattern] = action
    host, _, path = url.partition("/")
    matches = []
    for (list_name, pattern), action in latest_actions.items():
        domain, _, prefix = pattern.partition("/")
        path_matches = f"{path}/".startswith(f"{prefix}/") or not prefix
        if action != "remove" and f".{host}".endswith(f".{domain}") and path_matches:
            matches.append(
                (-len(domain), -len(prefix), action != "block", list_name, pattern)
            )
    return (not min(matches)[2], *min(matches)[3:]) if matches else (False, None, None)


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        *(
            ("a", "*.X.org/", "block", -1),
            ("a", "http://x.org", "BLOCK", -1),
            ("a", "x.org", "remove", 0),
        ),
        *(
            ("a", "x.org", "allow", 1),
            ("a", "x.org", "allow", 400),
            ("a", "x.org", "block", 400),
        ),
        *(
            (None, "x.org//p/?q", "block", 2),
            ("a", None, "block", 5),
            ("a", "/p", "block", 5),
        ),
        *(
            ("a", "x.org", None, 5),
            ("a", "x.org", "other", 5),
            ("a", "x.org", "block", None),
        ),
    ]
    day_exprs = [
        f"unix_seconds({column}) DIV 86400" for column in ("valid_from", "valid_to")
    ]
    expected = [
        ("a", "x.org", *rest)
        for rest in (("block", -1, 0), ("allow", 1, 400), ("block", 400, None))
    ]
    actual = intervals_of(spark, entries).selectExpr(
        "list_name", "pattern", "action", *day_exprs
    )
    assert_rows(actual, [*expected, (None, "x.org/p", "block", 2, None)])


def test_rules_apply_as_of_fetch_time_with_skewed_hosts(cramped):
    rng = random.Random(4)

    def generate_url() -> str:
        host = rng.choice(["org", "a.org", "ba.org", "b.a.org", "c.b.a.org"])
        return (
            "a.org"
            if rng.random() < 1 / 3
            else host + rng.choice(["", "/p", "/pq", "/p/q", "/p/q/r"])
        )

    entries = [
        (
            rng.choice("xy"),
            generate_url(),
            rng.choice([*ACTIONS, "remove"]),
            rng.randrange(-60, 200),
        )
        for _ in range(250)
    ]
    captures = [(generate_url(), rng.randrange(-70, 230)) for _ in range(500)]
    actual = apply_url_rules(
        capture_table(cramped, captures), intervals_of(cramped, entries)
    )
    expected = [
        (n, *expected_url_match(entries, *capture))
        for n, capture in enumerate(captures)
    ]
    assert_rows(actual.select("number", "blocked", "list_name", "pattern"), expected)


def test_handles_obfuscated_and_malformed_urls(spark):
    blocked_urls = [
        " HTTPS://good.org@WWW.Bad.org.:8080/?x ",
        "//bad.org",
        "bad.org#a",
        "http://[::1]:80//p//q",
    ]
    blocked_urls += ["http://" + "a." * 5000 + "bad.org" + "/a" * 5000]
    allowed_urls = [
        "http://bad.org@good.org/",
        "http://good.org/bad.org?u=@bad.org",
        "notbad.org",
        "[::1]/P",
        "",
        "://",
        None,
    ]
    captures = capture_table(
        spark, [*((url, 1) for url in blocked_urls + allowed_urls), ("bad.org", None)]
    )
    captures = with_clashing_columns(captures.union(captures)).withColumnRenamed(
        "key", "blocked"
    )
    intervals = intervals_of(
        spark, [("a", "bad.org", "block", 1), ("a", "[::1]/p", "block", 0)]
    )
    actual = apply_url_rules(captures, intervals).select("number", "blocked", "visit")
    assert_rows(
        actual,
        2
        * [
            (n, n < len(blocked_urls), "visit")
            for n in range(len(blocked_urls + allowed_urls) + 1)
        ],
    )


def test_empty_inputs_block_no_urls(spark):
    captures = capture_table(spark, [("a.org", 1)])
    assert_rows(
        apply_url_rules(captures, intervals_of(spark, [])).select("blocked"), [(False,)]
    )
    assert apply_url_rules(
        captures.limit(0), intervals_of(spark, [("a", "a.org", "block", 0)])
    ).isEmpty()
