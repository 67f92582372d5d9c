import random
from datetime import timedelta

from panelwright.llm.url_lists import apply_url_lists, build_validity_intervals
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
)
from tests.support import (
    collect_by_key,
    parse_utc_timestamp,
    collect_sorted_rows,
    create_df,
)

ENTRIES_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "n long, url string, fetched_at timestamp"


def at(days):
    return (
        None
        if days is None
        else parse_utc_timestamp("2024-01-01") + timedelta(days=days)
    )


def create_entries_df(spark, entries):
    return create_df(
        spark,
        ENTRIES_SCHEMA,
        [(*entry[:3], at(entry[3]), at(entry[4])) for entry in entries],
    )


def blocked(spark, entries, captures) -> list[bool]:
    captures_df = create_df(
        spark,
        CAPTURES_SCHEMA,
        [(n, url, at(day)) for n, (url, day) in enumerate(captures)],
    )
    blocked_by_id = collect_by_key(
        apply_url_lists(captures_df, create_entries_df(spark, entries)), "n", "blocked"
    )
    return [blocked_by_id[n] for n in range(len(captures))]


def test_builds_validity_intervals_from_entries(spark):
    events = [
        ("block", 1, None),
        ("remove", 3, None),
        ("block", 5, 7),
        ("block", 5, 6),
        ("remove", 5, None),
    ]
    events += [
        ("allow", 9, 20),
        ("block", 11, None),
        ("block", 11, 12),
        ("typo", 15, None),
        ("block", None, None),
    ]
    entries = [("a", "x.example", *event) for event in events * 2]
    entries += [
        ("b", "x.example", "block", 4, 4),
        (None, "x.example", "block", 1, None),
        ("a", "", "block", 1, None),
    ]
    actual = collect_sorted_rows(
        build_validity_intervals(create_entries_df(spark, entries)),
        "action",
        "valid_from",
        "valid_to",
    )
    expected = [("block", 1, 3), ("block", 5, 7), ("allow", 9, 11), ("block", 11, None)]
    assert len(actual) == 4 and set(actual) == {
        (action, at(start), at(end)) for action, start, end in expected
    }


def test_interval_includes_start_and_excludes_end(spark):
    entries = [
        ("a", "x.example", "block", 2, None),
        ("a", "x.example", "remove", 4, None),
    ]
    expected_by_day = {1.999: False, 2: True, 3.999: True, 4: False, None: False}
    assert blocked(
        spark, entries, [("http://x.example/", day) for day in expected_by_day]
    ) == list(expected_by_day.values())


def test_patterns_match_whole_host_labels_and_path_segments_and_most_specific_wins(
    spark,
):
    action_by_pattern = {
        "*.bad.example": "block",
        "bad.example/open/": "allow",
        "https://ok.example/a/b": "block",
    }
    action_by_pattern |= {"0.0.1": "block", "[::1]": "block", "tie.example": "allow"}
    entries = [("a", *entry, 0, None) for entry in action_by_pattern.items()] + [
        ("b", "tie.example", "block", 0, None)
    ]
    expected_by_url = {
        "HTTPS://user@Deep.Sub.BAD.example.:8080/x?q#f": True,
        "bad.example": True,
        "http://notbad.example/": False,
        "http://ok.example/?next=http://bad.example": False,
        "http://bad.example@ok.example/": False,
        "http://bad.example/open/page": False,
        "http://bad.example/opening": True,
        "http://ok.example/a": False,
        "http://" + "a." * 20_000 + "ok.example//a/b" + "/c" * 20_000: True,
        "http://10.0.0.1/": False,
        "http://[::1]:80/": True,
        "http://tie.example/": True,
        "": False,
        None: False,
    }
    assert blocked(spark, entries, [(url, 1) for url in expected_by_url]) == list(
        expected_by_url.values()
    )


def test_time_sliced_skewed_host_matches_sequential_replay(slicing_spark):
    rng = random.Random(3)
    hosts = ["hot.example"] * 3 + ["a.example", "b.example"]
    entries = [
        (
            "a",
            rng.choice(hosts),
            rng.choice(["block", "remove"]),
            day,
            rng.choice([None, day + 2]),
        )
        for day in rng.sample(range(200), 80)
    ]
    captures = [
        (f"http://{rng.choice(hosts)}/{n}", rng.randrange(200)) for n in range(400)
    ]

    def reference_is_blocked(url: str, day: int) -> bool:
        host_history = [
            entry
            for entry in entries
            if entry[1] == url.split("/")[2] and entry[3] <= day
        ]
        _, _, action, _, expiry = max(
            host_history, key=lambda entry: entry[3], default=[None] * 5
        )
        return action == "block" and (expiry is None or day < expiry)

    assert blocked(slicing_spark, entries, captures) == [
        reference_is_blocked(*capture) for capture in captures
    ]


def test_empty_tables(spark):
    assert blocked(spark, [], [("http://x.example", 1)]) == [False]
    assert blocked(spark, [("a", "x.example", "block", 0, None)], []) == []


def test_preserves_duplicate_rows_and_conflicting_columns_without_python_udfs(spark):
    captures_df = create_df(spark, CAPTURES_SCHEMA, [(1, "x.example", at(1))] * 2)
    entries_df = add_conflicting_columns(
        create_entries_df(spark, [("a", "x.example", "block", 0, None)]),
        "valid_from",
        "labels",
    )
    result_df = apply_url_lists(
        add_conflicting_columns(
            captures_df, "blocked", "active_entries", "pattern", "at"
        ),
        entries_df,
    )
    assert_conflicting_columns_preserved(result_df)
    assert (
        collect_sorted_rows(result_df, "blocked", "pattern", "active_entries.pattern")
        == [(True, "mine", ["x.example"])] * 2
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "InArrow", "NestedLoop", "Cartesian")
    )
