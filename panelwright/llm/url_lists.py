"""Point-in-time URL filtering: each capture is checked against the list entries that were active at its fetch time.

A list is a change log of timestamped entries. These are converted to validity intervals, and an as-of join finds the
interval for each capture. The join sorts captures together with the intervals of their pattern, so its cost is the sum
of the two sizes rather than their product, and hot hosts are split into time ranges. Only built-in Spark functions are
used.

A pattern is a host with an optional path. It matches that host and its subdomains, and that path and its subpaths, on
whole labels and segments. Scheme, user info, port, query, fragment and host case are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.columns import as_column
from panelwright.llm.frames import left_join_lookup
from panelwright.operators import running
from panelwright.operators.joins import join_lookup
from panelwright.operators.timeline import Timeline
from panelwright.scratch import materialise
from panelwright.session import configure_session

# Supported entry actions, ordered from least to most strict.
ACTIONS = ("remove", "allow", "block")

# Group 1 captures the host and group 2 the path.
_URL = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
_NUMERIC_HOST = r"^(\[.*|[0-9.]+)$"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert ``list_name, pattern, action, effective_at, expires_at`` to intervals ``[valid_from, valid_to)``.

    A block or allow entry is valid until it expires or is superseded by the next entry for the same list and pattern,
    regardless of that entry's action. A null ``valid_to`` is open-ended. Timestamp ties are broken by strictest action,
    then latest expiry, which also removes duplicate rows. Entries without a list, a host, a timestamp or one of the
    ``ACTIONS`` are ignored.
    """
    configure_session(entries.sparkSession)
    parsed = entries.select(
        "list_name",
        _host_labels(F.col("pattern")).alias("labels"),
        _path_segments(F.col("pattern")).alias("segments"),
        F.col("effective_at").cast("timestamp").alias("valid_from"),
        F.array_position(F.lit(list(ACTIONS)), F.col("action")).alias("strictness"),
        F.col("expires_at").cast("timestamp").alias("expires_at"),
        "action",
    )
    valid = parsed.dropna(subset=["list_name", "valid_from"]).where(
        (F.size("labels") > 0) & (F.col("strictness") > 0)
    )
    pattern = F.concat_ws("/", F.concat_ws(".", "labels"), "segments").alias("pattern")
    depths = F.size("labels").alias("host_depth"), F.size("segments").alias(
        "path_depth"
    )
    strictest_entry = F.max(
        F.struct("strictness", F.isnull("expires_at"), "expires_at", "action")
    ).alias("ruling")
    changes = materialise(
        valid.groupBy("list_name", pattern, *depths, "valid_from").agg(strictest_entry)
    )

    timeline = Timeline.of(changes, ["list_name", "pattern"], ["valid_from"])
    with_next = timeline.scan(changes, superseded_at=running.following("valid_from"))
    valid_to = F.least("superseded_at", "ruling.expires_at").alias("valid_to")
    intervals = with_next.select(
        *changes.drop("ruling", "valid_from").columns,
        "ruling.action",
        "valid_from",
        valid_to
    )
    return intervals.where(
        (F.col("action") != "remove")
        & _is_unexpired(F.col("valid_from"), F.col("valid_to"))
    )


def apply_url_lists(
    captures: DataFrame,
    entries: DataFrame,
    *,
    url: str = "url",
    fetched_at: str = "fetched_at"
) -> DataFrame:
    """Add the ``active_entries`` that matched each capture at its fetch time, and a ``blocked`` flag.

    Entries are sorted by most host labels, then most path segments, then block before allow, then list name. The first
    one determines ``blocked``. A capture has no entries and is not blocked if it lacks a host or a timestamp, or if the
    lists are empty. Duplicate rows get the same result, and existing columns with the output names are overwritten.
    URLs may be of any length, and empty input returns no rows.
    """
    intervals = materialise(build_validity_intervals(entries))
    join_key = F.struct(
        as_column(url).alias("url"), as_column(fetched_at).cast("timestamp").alias("at")
    )
    matches = _join_matching_patterns(
        captures.select(F.inline(F.array(join_key))).dropna().distinct(), intervals
    )

    # Null URLs sort first, so an interval precedes any captures fetched exactly at its start time.
    entry = F.struct(*intervals.columns).alias("entry")
    interval_starts = intervals.select(
        "list_name", "pattern", F.col("valid_from").alias("at"), entry
    )
    merged = materialise(matches.unionByName(interval_starts, allowMissingColumns=True))
    as_of = Timeline.of(merged, ["list_name", "pattern"], ["at", "url"]).scan(
        merged, entry=running.last_non_null("entry")
    )
    active = as_of.dropna(subset=["url", "entry"]).where(
        _is_unexpired(F.col("at"), F.col("entry.valid_to"))
    )

    precedence = (
        -F.col("entry.host_depth"),
        -F.col("entry.path_depth"),
        F.col("entry.action") != "block",
    )
    ranked_entry = F.struct(
        *precedence,
        F.col("entry").dropFields("host_depth", "path_depth").alias("entry")
    )
    entries_by_capture = active.groupBy(F.struct("url", "at").alias("capture")).agg(
        F.sort_array(F.collect_list(ranked_entry))["entry"].alias("active_entries")
    )
    is_blocked = F.get("active_entries", 0)["action"].eqNullSafe("block")
    joined = left_join_lookup(captures, join_key, entries_by_capture, "capture")
    return joined.withColumns(
        {
            "active_entries": F.coalesce("active_entries", F.array()),
            "blocked": is_blocked,
        }
    )


def _join_matching_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each capture to its matching patterns, generating candidates only up to the maximum depth in the lists."""
    max_host_depth, max_path_depth = (
        intervals.agg(F.max("host_depth"), F.max("path_depth")).fillna(0).first()
    )
    parsed = captures.withColumns(
        {"labels": _host_labels(F.col("url")), "segments": _path_segments(F.col("url"))}
    )
    label_counts = F.sequence(
        F.lit(1), F.least(F.size("labels"), F.lit(max(max_host_depth, 1)))
    )
    segment_counts = F.sequence(
        F.lit(0), F.least(F.size("segments"), F.lit(max_path_depth))
    )

    def build_host_patterns(label_count: Column) -> Column:
        host = F.concat_ws(".", F.slice("labels", -label_count, label_count))
        return F.transform(
            segment_counts,
            lambda count: F.concat_ws("/", host, F.slice("segments", 1, count)),
        )

    patterns = F.explode(
        F.flatten(F.transform(label_counts, build_host_patterns))
    ).alias("pattern")
    candidates = parsed.where(F.size("labels") > 0).select("url", "at", patterns)
    return join_lookup(
        candidates,
        intervals.select("pattern", "list_name").distinct(),
        "pattern",
        how="inner",
    )


def _host_labels(url: Column) -> Column:
    """Split a URL's host into labels, dropping a leading ``*``. An IP address is a single label."""
    host = F.lower(F.regexp_extract(url, _URL, 1))
    return F.when(host.rlike(_NUMERIC_HOST), F.array(host)).otherwise(
        F.regexp_extract_all(host, F.lit("[^.*]+"), 0)
    )


def _path_segments(url: Column) -> Column:
    return F.array_remove(F.split(F.regexp_extract(url, _URL, 2), "/"), "")


def _is_unexpired(timestamp: Column, valid_to: Column) -> Column:
    return valid_to.isNull() | (timestamp < valid_to)
