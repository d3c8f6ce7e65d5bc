"""Allow and block rules for URLs, applied by a sort-merge range join.

Reversing the host turns ``example.com/en/`` into the key ``com.example./en/``, so each rule covers
one contiguous key interval. Prefix intervals nest, so a sweep over the sorted keys pushes each rule
onto a stack at its start and pops it at its end; a URL matches the rule on top of the stack. Each
URL is looked up under its own host and under each parent domain that could have a path rule.

The sweep uses window functions over balanced range partitions, each of which inherits the stack
from the preceding partitions. Neither the rules nor the URLs of one host need to fit in one task.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rooftree.llm.columns import text_or_empty
from rooftree.llm.tables import running_totals, get_shuffle_partitions, range_partition
from rooftree.operators.joins import Lookup
from rooftree.session import written

ALLOW, BLOCK = "allow", "block"

# The change in stack height for each event type.
_PUSH, _LOOK, _POP = 1, 0, -1

# This byte never occurs in UTF-8, so it sorts after every possible suffix of a key.
_MAX_KEY_SUFFIX = b"\xff"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame of ``verdict``, ``host`` and ``path`` from a short list of rules."""
    rules_array = F.lit([list(rule) for rule in rules]).cast("array<array<string>>")
    fields = [
        F.col("col")[i].alias(name)
        for i, name in enumerate(("verdict", "host", "path"))
    ]
    return spark.range(0, 1, 1, 1).select(F.explode(rules_array)).select(*fields)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each ``page_id`` with its URL's ``host``, ``path``, matching ``rule`` and ``verdict``.

    The host follows the first ``://`` in ``url``, with A-Z lowercased; the path ends at ``?`` or
    ``#``. Both are empty if the URL is null or has no ``://``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's; an empty or null rule path matches any path.
    The longest rule takes precedence, then the longer host, then ``block``. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    Rules with a missing host, unknown verdict or invalid path are ignored, as are other columns.
    Null ids are preserved, duplicate pages yield one row, and empty input gives empty output.
    """
    intervals = written(_rule_intervals(rules))
    events = _lookup_keys(pages, intervals).unionByName(
        _ends(intervals), allowMissingColumns=True
    )
    sort_keys = ["key", F.desc("step"), "page_id"]
    partitioned = range_partition(events, sort_keys)

    def add_stack_height(events_df: DataFrame) -> DataFrame:
        return running_totals(events_df, sort_keys, height=F.col("step"))

    # The top of the stack is the rule most recently pushed at the current height.
    height_window = Window.partitionBy("slice", "height").orderBy(*sort_keys)
    last_pushed = F.last("rule", True).over(
        height_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    stacks = _inherited_stacks(
        add_stack_height(partitioned.where(F.col("step") != _LOOK))
    )
    return (
        Lookup(stacks, ["slice", "height"])
        .attach(add_stack_height(partitioned).withColumn("rule", last_pushed))
        .where(F.col("step") == _LOOK)
        .groupBy("page_id", "host", "path")
        .agg(F.max(F.coalesce("rule", "inherited")).alias("best"))
        .withColumn("rule", F.col("best.name"))
        .withColumn("verdict", F.coalesce("best.verdict", F.lit(default)))
        .drop("best")
    )


def _rule_intervals(rules: DataFrame) -> DataFrame:
    """Return one rule per ``key``. The greatest ``rule`` struct takes precedence."""
    host = _ascii_lower(text_or_empty("host"))
    path = text_or_empty("path")
    verdict = F.col("verdict")
    name = F.concat(host, path)
    labels = _reversed_host_labels(host)
    rule = F.struct(
        F.length(name).alias("length"),
        F.length(host).alias("host_length"),
        verdict,
        name.alias("name"),
    )
    is_valid = (
        (host != "")
        & ((path == "") | path.startswith("/"))
        & verdict.isin(ALLOW, BLOCK)
    )
    metadata_cols = F.size(labels).alias("depth"), (path != "").alias("has_path")
    rules_by_key = rules.where(is_valid).groupBy(
        _sort_key(labels, path).alias("key"), *metadata_cols
    )
    return rules_by_key.agg(F.max(rule).alias("rule"))


def _ends(intervals: DataFrame) -> DataFrame:
    pushes = intervals.select("key", F.lit(_PUSH).alias("step"), "rule")
    end_key = F.concat("key", F.lit(_MAX_KEY_SUFFIX)).alias("key")
    pops = intervals.select(end_key, F.lit(_POP).alias("step"))
    return pushes.unionByName(pops, allowMissingColumns=True)


def _lookup_keys(pages: DataFrame, intervals: DataFrame) -> DataFrame:
    """Build URL keys by truncating the host to the maximum rule depth and each path rule depth."""
    path_depths = F.collect_set(F.when(F.col("has_path"), F.col("depth")))
    max_depth, depths = intervals.agg(F.max("depth"), path_depths).first()
    host, path = (
        F.regexp_extract(text_or_empty("url"), "://([^/?#]*)([^?#]*)", i)
        for i in (1, 2)
    )
    parsed = pages.select(
        "page_id", _ascii_lower(host).alias("host"), path.alias("path")
    )
    keys = [
        _sort_key(
            F.slice(_reversed_host_labels(F.col("host")), 1, depth), F.col("path")
        )
        for depth in sorted({max_depth or 1, *depths})
    ]
    exploded_key = F.explode(F.array_distinct(F.array(*keys)))
    return parsed.select("*", exploded_key.alias("key"), F.lit(_LOOK).alias("step"))


def _inherited_stacks(boundary_events: DataFrame) -> DataFrame:
    """For each partition and stack height, return the rule last pushed by an earlier partition."""
    last_partition = get_shuffle_partitions(boundary_events.sparkSession) - 1
    next_push = F.lead("slice", 1, last_partition).over(
        Window.partitionBy("height").orderBy("slice")
    )
    target_partitions = F.explode(F.sequence(F.col("slice") + 1, "until"))
    return (
        boundary_events.where(
            (F.col("step") == _PUSH) & (F.col("slice") < last_partition)
        )
        .groupBy("slice", "height")
        .agg(F.max_by("rule", "key").alias("inherited"))
        .withColumn("until", next_push)
        .select(target_partitions.alias("slice"), "height", "inherited")
    )


def _reversed_host_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _sort_key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("."), path).cast("binary")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
