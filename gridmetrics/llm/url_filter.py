"""Point-in-time filtering of captured URLs against blocklists and allowlists, using only DataFrame operations.

Each list is a change log of dated entries. An entry becomes a validity interval that lasts until the rule's next
entry. A rule's intervals are collected into one row, bounded at one interval per day. Each URL is joined to its
few candidate rules and takes the interval containing its fetch date, so rule history never causes join fan-out.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.llm.frames import evaluate_once, pack_row, unpack_row
from gridmetrics.llm.skew import salted_join
from gridmetrics.llm.staging import StagedTable

# Ordered from least to most specific.
RULE_KINDS = ("domain", "host", "prefix", "url")
# Ordered from least to most strict.
RULE_ACTIONS = ("remove", "allow", "block")

# Captures host, path and query, skipping the optional scheme, user info and port.
_URL_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)(?::[0-9]*)?([^?#\s]*)(\?[^#\s]+)?"
_MICROS_PER_DAY = 86_400_000_000
_VERDICT_COLUMNS = ("list_name", "rule", "valid_from", "valid_to")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert dated list entries into validity intervals for each rule.

    Returns ``list_name``, ``kind``, ``rule``, ``action``, ``valid_from`` and ``valid_to`` (exclusive; null if open).

    ``entries`` has ``list_name``, ``kind``, ``pattern``, ``action``, ``entry_date`` and ``expires_on``. The kinds
    are ``domain`` (including subdomains), ``host``, ``prefix`` (a host and whole path segments) and ``url``. An
    entry blocks, allows or removes its pattern from its date until the next entry for it in the same list, or
    until it expires. Entries on the same date are deduplicated by strictest action, then latest expiry.

    Entries without a date, a host, or a known kind and action are ignored. A null list name is a separate list.
    """
    host, path, query = _parse_url(F.col("pattern"))
    kind = F.col("kind")
    host_path = F.concat(host, path)
    pattern = (
        F.when(kind == "url", F.concat(host_path, query))
        .when(kind == "prefix", host_path)
        .otherwise(host)
    )
    expiry = F.col("expires_on").try_cast("date")
    valid_df = entries.filter(
        kind.isin(*RULE_KINDS) & F.col("action").isin(*RULE_ACTIONS) & (host != "")
    ).select(
        "list_name",
        "kind",
        F.concat_ws(" ", kind, pattern).alias("rule"),
        F.col("entry_date").try_cast("date").alias("valid_from"),
        F.struct(
            _place(RULE_ACTIONS, "action"),
            expiry.isNull(),
            expiry.alias("expiry"),
            "action",
        ).alias("entry"),
    )
    daily_groups = valid_df.dropna(subset="valid_from").groupBy(
        "list_name", "kind", "rule", "valid_from"
    )
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("list_name", "rule").orderBy("valid_from")
    )
    valid_to = F.least(next_valid_from, "entry.expiry").alias("valid_to")
    return (
        daily_groups.agg(F.max("entry").alias("entry"))
        .select("list_name", "kind", "rule", "entry.action", "valid_from", valid_to)
        .filter(
            (F.col("action") != "remove")
            & F.coalesce(F.col("valid_from") < F.col("valid_to"), F.lit(True))
        )
    )


def flag_blocked_captures(
    captures: DataFrame, entries: DataFrame, *, id_column: str = "page_id"
) -> DataFrame:
    """Flag each capture (``url``, ``fetched_at`` and an id) using the entries in effect on its UTC fetch date.

    Adds ``blocked`` and the deciding entry's ``list_name``, ``rule``, ``valid_from`` and ``valid_to``, overwriting
    input columns with those names. The most specific rule takes precedence, so a host or path can be allowed within
    a blocked domain. If several lists have the same rule, ``block`` takes precedence, then the greatest list name.

    Matching ignores scheme, user info, port, fragment, trailing slashes and host case. A capture without a host
    or a fetch time matches nothing and is not blocked. Long URLs are not truncated. Duplicate rows and null ids
    are preserved. Empty ``captures`` produces empty output; with empty ``entries``, nothing is blocked.
    """
    flagged_df = _apply_url_rules(captures, entries, id_column).select(
        "row", "blocked", *(f"verdict.{name}" for name in _VERDICT_COLUMNS)
    )
    return unpack_row(flagged_df, "blocked", *_VERDICT_COLUMNS)


def drop_blocked(
    captures: DataFrame, entries: DataFrame, *, id_column: str = "page_id"
) -> DataFrame:
    """Drop the captures that :func:`flag_blocked_captures` marks as blocked, leaving all columns unchanged."""
    return unpack_row(
        _apply_url_rules(captures, entries, id_column).filter(~F.col("blocked"))
    )


def _apply_url_rules(
    captures: DataFrame, entries: DataFrame, id_column: str
) -> DataFrame:
    history = F.collect_list(F.struct("action", "valid_from", "valid_to")).alias(
        "history"
    )
    rules = StagedTable(
        build_validity_intervals(entries)
        .groupBy("list_name", "kind", "rule")
        .agg(history),
        labels=F.max(F.when(F.col("kind") == "domain", F.size(F.split("rule", r"\.")))),
        segments=F.max(F.when(F.col("kind") == "prefix", F.size(F.split("rule", "/")))),
    )

    host, path, query = _parse_url(F.col("url"))
    micros = F.unix_micros(F.col("fetched_at").try_cast("timestamp"))
    fetch_date = F.date_from_unix_date(
        ((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / _MICROS_PER_DAY).cast(
            "int"
        )
    )
    visit_key = F.struct(
        host.alias("host"),
        path.alias("path"),
        query.alias("query"),
        fetch_date.alias("day"),
    )
    parsed_df = captures.select(
        pack_row(), F.xxhash64(id_column).alias("capture"), visit_key.alias("visit")
    )

    rule_keys = _candidate_rule_keys(
        F.col("visit"), rules.totals["labels"], rules.totals["segments"]
    )
    candidates_df = StagedTable(parsed_df.select("visit").distinct()).rows.withColumn(
        "rule", F.explode(rule_keys)
    )
    active_intervals = F.filter(
        "history", lambda interval: _interval_contains(interval, F.col("visit.day"))
    )
    matches_df = salted_join(
        candidates_df, rules.rows, "rule", spread_by="visit"
    ).select("*", F.inline(active_intervals))
    precedence = F.struct(
        _place(RULE_KINDS, "kind"),
        F.length("rule"),
        _place(RULE_ACTIONS, "action"),
        *_VERDICT_COLUMNS,
        "action",
    )
    verdicts_df = matches_df.groupBy("visit").agg(F.max(precedence).alias("verdict"))

    joined_df = salted_join(
        parsed_df, verdicts_df, "visit", "left", spread_by="capture"
    )
    return joined_df.withColumn("blocked", F.col("verdict.action").eqNullSafe("block"))


def _parse_url(url: Column) -> tuple[Column, Column, Column]:
    host, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    return F.btrim(F.lower(host), F.lit(".")), F.rtrim(path, F.lit("/")), query


def _candidate_rule_keys(
    visit_key: Column, max_labels: int, max_segments: int
) -> Column:
    """Build all rule keys that could match a URL, up to the maximum domain and prefix depths in the lists."""

    def depth_range(parts: Column, max_depth: int) -> Column:
        return F.slice(F.sequence(F.lit(1), F.size(parts)), 1, max_depth)

    def build_domain_keys(parts: Column) -> Column:
        return F.transform(
            depth_range(parts, max_labels),
            lambda n: _build_rule_key("domain", F.slice(parts, -n, n), "."),
        )

    def build_prefix_keys(parts: Column) -> Column:
        return F.transform(
            depth_range(parts, max_segments),
            lambda n: _build_rule_key("prefix", F.slice(parts, 1, n), "/"),
        )

    host_path = F.concat(visit_key.host, visit_key.path)
    return F.concat(
        evaluate_once(F.split(visit_key.host, r"\."), build_domain_keys),
        evaluate_once(F.split(host_path, "/"), build_prefix_keys),
        F.array(
            F.concat(F.lit("host "), visit_key.host),
            F.concat(F.lit("url "), host_path, visit_key.query),
        ),
    )


def _build_rule_key(kind: str, parts: Column, separator: str) -> Column:
    return F.concat(F.lit(f"{kind} "), F.array_join(parts, separator))


def _interval_contains(interval: Column, day: Column) -> Column:
    return (interval.valid_from <= day) & (
        interval.valid_to.isNull() | (day < interval.valid_to)
    )


def _place(order: tuple[str, ...], column: str) -> Column:
    return F.array_position(F.lit(list(order)), F.col(column))
