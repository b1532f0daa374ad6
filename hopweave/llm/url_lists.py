"""Point-in-time URL filtering: each capture is matched against the lists as of its fetch time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    btrim,
    col,
    concat_ws,
    element_at,
    explode,
    explode_outer,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    lower,
    md5,
    regexp_extract,
    sequence,
    split,
    struct,
    unhex,
    unix_micros,
    when,
)

from hopweave.functions.columns import get_period_number
from hopweave.llm.corpus import wrap_rows_in_struct
from hopweave.operators.skew import lookup_join
from hopweave.plans.snapshots import snapshot

# Valid actions for a list entry, in order of precedence for entries with the same date.
ACTIONS = ("block", "allow", "remove")

# Bucket time into periods to spread a frequently updated entry over many keys and avoid skew.
_PERIOD_HOURS = 14 * 24

# An optional scheme and user, then the host (group 1), an optional port and the path (group 2).
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*"
    r"([^?#]*?)\s*(?:[?#]|$)"
)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert ``(list_name, pattern, action, dated)`` entries into validity intervals.

    A pattern is a host, which also matches its subdomains, and an optional path, which also matches
    its subpaths. An entry is valid from its date up to, but not including, the next entry for the
    same list and pattern; ``remove`` only closes the previous interval. The result has
    ``list_name``, the canonical ``pattern``, ``action``, ``valid_from`` and ``valid_to``, which is
    null for open intervals.

    Entries are deduplicated. Those without a host, a date or a known action are ignored.
    """
    precedence = array_position(lit(list(ACTIONS)), lower("action"))
    valid_entries = entries.filter(
        (_extract_host("pattern") != "") & (precedence > 0) & isnotnull("dated")
    )
    changes = valid_entries.groupBy(
        "list_name",
        concat_ws(
            "/", _extract_host("pattern"), _extract_path_segments("pattern")
        ).alias("pattern"),
        col("dated").cast("timestamp").alias("valid_from"),
    ).agg(F.min(precedence).cast("int").alias("precedence"))
    changes = changes.withColumn("period", _get_period("valid_from"))

    # The last interval of a period ends at the first change of the next non-empty period.
    key_cols = ["list_name", "pattern"]
    first_changes = changes.groupBy(*key_cols, "period").agg(
        F.min("valid_from").alias("valid_from")
    )
    end_markers = first_changes.withColumn(
        "period", lag("period").over(Window.partitionBy(*key_cols).orderBy("period"))
    )
    timeline = changes.unionByName(
        end_markers.dropna(subset="period"), allowMissingColumns=True
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy(*key_cols, "period").orderBy("valid_from")
    )
    action = element_at(lit(list(ACTIONS)), col("precedence")).alias("action")
    intervals = timeline.select(
        *key_cols, action, "valid_from", valid_to.alias("valid_to")
    )
    return intervals.filter("action != 'remove'")


def apply_url_rules(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add ``blocked`` and the best matching interval to rows with ``url`` and ``fetched_at``.

    Intervals from :func:`build_validity_intervals` that match the URL and are valid at the fetch
    time are ranked by longest host, then longest path, then ``block`` before ``allow``, then list
    name. Hosts are case-insensitive. The scheme, user, port, query and fragment are ignored.

    A capture with no matching rule, no host or no fetch time is not blocked and has null interval
    columns. Duplicate captures are preserved. Added columns overwrite any with the same name.
    """
    rules = snapshot(
        _bucket_rules_by_period(intervals),
        labels=F.max("n_labels"),
        depth=F.max("n_segments"),
    )
    fetched_at = col("fetched_at").cast("timestamp")
    visit_key = unhex(md5(concat_ws(" ", unix_micros(fetched_at), "url")))
    visit_key = when(fetched_at.isNotNull(), visit_key)
    visits = captures.select(
        visit_key.alias("visit"),
        fetched_at.alias("at"),
        split(_extract_host("url"), r"\.").alias("labels"),
        _extract_path_segments("url").alias("segments"),
    ).dropna()
    # No pattern has more labels or segments than these, so longer join keys could never match.
    max_labels = rules.metrics["labels"] or 1
    max_depth = rules.metrics["depth"] or 0
    probes = (
        visits.withColumn(
            "n", expr(f"explode(sequence(1, least(size(labels), {max_labels:d})))")
        )
        .withColumn(
            "m", expr(f"explode(sequence(0, least(size(segments), {max_depth:d})))")
        )
        .withColumn("period", explode(array(lit(None), _get_period("at"))))
        .withColumn(
            "pattern",
            expr(
                "concat_ws('/', array_join(slice(labels, -n, n), '.'), slice(segments, 1, m))"
            ),
        )
        .select("visit", "at", _build_join_key())
    )
    active_matches = lookup_join(
        probes, rules.df, "slot", table_rows=rules.rows
    ).filter("valid_from <= at AND (valid_to IS NULL OR at < valid_to)")
    rule_cols = ["list_name", "pattern", "action", "valid_from", "valid_to"]
    sort_keys = map(expr, ["-n_labels", "-n_segments", "action != 'block'"])
    best_matches = snapshot(
        active_matches.groupBy("visit").agg(
            F.min(struct(*sort_keys, *rule_cols)).alias("rule")
        )
    )

    joined = lookup_join(
        wrap_rows_in_struct(captures, visit=visit_key),
        best_matches.df,
        "visit",
        "left",
        best_matches.rows,
    )
    row = col("row").withField("blocked", col("rule.action").eqNullSafe("block"))
    for name in rule_cols:
        row = row.withField(name, col("rule")[name])
    return joined.select(row.alias("row")).select("row.*")


def _bucket_rules_by_period(intervals: DataFrame) -> DataFrame:
    """Bucket short intervals by the one or two periods they span; long ones get a null period.

    A pattern has few long intervals, and a capture joins only to those and its period's changes.
    """
    first = _get_period("valid_from")
    last = _get_period("valid_to")
    periods = when(last - first <= 1, sequence(first, last))
    return intervals.withColumn("period", explode_outer(periods)).select(
        _build_join_key(),
        expr(r"size(split(substring_index(pattern, '/', 1), '[.]')) AS n_labels"),
        expr("size(split(pattern, '/')) - 1 AS n_segments"),
        "list_name",
        "pattern",
        "action",
        "valid_from",
        "valid_to",
    )


def _build_join_key() -> Column:
    return expr("concat(coalesce(string(period), ''), ' ', pattern) AS slot")


def _get_period(timestamp_col: str) -> Column:
    return get_period_number(timestamp_col, _PERIOD_HOURS)


def _extract_host(url_col: str) -> Column:
    return btrim(lower(regexp_extract(url_col, _URL_PATTERN, 1)), lit("*."))


def _extract_path_segments(url_col: str) -> Column:
    return array_remove(split(regexp_extract(url_col, _URL_PATTERN, 2), "/"), "")
