"""Allow or block URLs by host and path rules, as a sort-merge range join in Spark SQL.

Reversing the host labels turns each rule into a prefix, which covers an interval of keys. Rules
and URLs are range-partitioned and sorted together, and a sweep over each range tracks the stack of
open rule intervals at each URL. The first pass matches a URL's host and parent domains, and the
second matches path prefixes under each. Rules are not broadcast, and a hot host is split across
many ranges to avoid skew.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    get,
    inline,
    last,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    split,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from sigsieve.errors import InvalidOptionError
from sigsieve.functions.sql import array
from sigsieve.llm.support.execution import text_column
from sigsieve.llm.support.tables import reliable_checkpoint, scratch_tables

VERDICTS = ("allow", "block")
RULE_SCHEMA = "verdict string, host string, path string"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_SAMPLES_PER_RANGE = 30

# Sentinel bytes that never occur in UTF-8: a key/salt separator and an interval upper bound.
_BEFORE_SALT, _AFTER_ALL = b"\xfe", b"\xff"


def _ascii_lower(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _host_key(host: Column) -> Column:
    """Map ``example.org`` to ``org.example.``, a key prefix shared only by its subdomains."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key(host_key: str) -> Column:
    return concat_ws("/", host_key, "path")


def _compute_range_bounds(points: DataFrame) -> list[bytes]:
    """Sample bounds that split the points into even ranges. They only affect load balancing."""
    n_ranges = 4 * int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hash_ordered_df = points.select("position").orderBy(xxhash64("position"))
    sample = sorted(
        row.position
        for row in hash_ordered_df.limit(n_ranges * _SAMPLES_PER_RANGE).collect()
    )
    return sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _range_index(position: Column, bounds: list[bytes]) -> Column:
    """Count the bounds less than or equal to the position, using binary search."""
    bounds_array = expr(array(f"X'{bound.hex()}'" for bound in bounds)).cast(
        "array<binary>"
    )
    steps = lit([1 << power for power in range(len(bounds).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(bounds_array, index + step - 1) <= position, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)


def _build_interval_endpoints(prefixes: DataFrame, bounds: list[bytes]) -> DataFrame:
    """Emit both endpoints of each prefix interval for every range that it overlaps."""
    start = col("prefix").cast("binary")
    end = concat(start, lit(_AFTER_ALL))
    range_id = explode(sequence(_range_index(start, bounds), _range_index(end, bounds)))
    endpoints = [
        struct(position.alias("position"), lit(delta).alias("change"))
        for position, delta in ((start, 1), (end, -1))
    ]
    return prefixes.withColumn("range", range_id).select(
        "range", "value", inline(F.array(endpoints))
    )


def with_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add ``stack``: the ``value`` of each ``prefix`` matching a point's ``key``, shortest first.

    Both inputs must be deduplicated, and both are scanned more than once.
    """
    salt = xxhash64(*points.columns).cast("string").cast("binary")
    position = concat(col("key").cast("binary"), lit(_BEFORE_SALT), salt)
    salted_df = points.withColumns({"position": position, "change": lit(0)})
    bounds = _compute_range_bounds(salted_df)
    salted_df = salted_df.withColumn("range", _range_index(col("position"), bounds))
    endpoints_df = _build_interval_endpoints(prefixes, bounds)

    window = Window.partitionBy("range").orderBy("position")
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    depth = F.sum("change").over(window).cast("int")
    max_depth = (
        endpoints_df.select(depth.alias("depth")).agg(F.max("depth")).first()[0] or 1
    )

    # Level n of the stack holds the interval that was last opened at depth n.
    open_depth = when(col("change") == 1, col("depth"))
    levels = [
        last(when(open_depth == level, col("value")), ignorenulls=True).over(window)
        for level in range(1, max_depth + 1)
    ]
    events_df = salted_df.unionByName(
        endpoints_df, allowMissingColumns=True
    ).withColumn("depth", depth)
    stacks_df = events_df.withColumn("stack", F.slice(F.array(levels), 1, col("depth")))
    return stacks_df.where("change = 0").select(*points.columns, "stack")


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Keep one valid rule per host and path. On conflict, ``block`` takes precedence."""
    valid_rules = rules.where(col("host").isNotNull() & col("verdict").isin(*VERDICTS))
    grouped_rules = valid_rules.groupBy(
        _ascii_lower(text_column("host")).alias("host"),
        text_column("path").alias("path"),
    )
    deduplicated_rules = grouped_rules.agg(F.max("verdict").alias("verdict"))
    return deduplicated_rules.withColumn("host_key", _host_key(col("host")))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    bare_hosts: bool = True,
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` (host and path, or null) and the ``verdict``.

    Rules follow ``RULE_SCHEMA``. A rule matches its host and all subdomains if its path is a
    prefix of the URL's. The longest rule takes precedence, with ties broken by the longer host;
    unmatched URLs get ``default``. Rules with a null host or unknown verdict are ignored, and a
    null path matches every path. A URL that is null or lacks ``://`` has an empty host and path.
    ``bare_hosts`` strips the user info, port and trailing dot from the host. Duplicate rows are
    evaluated independently.
    """
    if default not in VERDICTS:
        raise InvalidOptionError(f"The default verdict is one of {VERDICTS}")
    host, path = (
        regexp_extract(text_column(url), _URL_PATTERN, group) for group in (1, 2)
    )
    if bare_hosts:
        host = regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")
    parsed_df = pages.withColumns({"host": _ascii_lower(host), "path": path}).drop(
        "rule", "verdict"
    )

    with scratch_tables(pages.sparkSession, "url-rules") as scratch:
        rules = scratch.store(_deduplicate_rules(rules), "rules")
        distinct_urls = scratch.store(
            parsed_df.select("host", "path").distinct(), "targets"
        )

        host_prefixes = rules.selectExpr(
            "host_key AS prefix", "host_key AS value"
        ).distinct()
        host_matches = with_matching_prefixes(
            distinct_urls.withColumn("key", _host_key(col("host"))), host_prefixes
        )
        host_matches = scratch.store(
            host_matches.selectExpr("host", "path", "explode(stack) AS above"), "hosts"
        )

        rule_name = concat("host", "path")
        ranked_rule = struct(
            length(rule_name), length("host"), rule_name.alias("rule"), "verdict"
        )
        path_prefixes = rules.select(
            _path_key("host_key").alias("prefix"), ranked_rule.alias("value")
        )
        path_matches = with_matching_prefixes(
            host_matches.withColumn("key", _path_key("above")), path_prefixes
        )
        path_matches = path_matches.where("size(stack) > 0").groupBy("host", "path")
        best_matches = path_matches.agg(F.max(array_max("stack")).alias("winner"))
        best_matches = reliable_checkpoint(
            best_matches.select("host", "path", "winner.rule", "winner.verdict")
        )

    join_condition = [parsed_df[key] == best_matches[key] for key in ("host", "path")]
    verdict = coalesce(best_matches["verdict"], lit(default)).alias("verdict")
    return parsed_df.join(best_matches, join_condition, "left").select(
        parsed_df["*"], best_matches["rule"], verdict
    )
