"""Quality filters with adaptive thresholds per language and source.

Metrics are computed once per text. Signals are summarised per group in quantile sketches, stored as
tables of logarithmic buckets as in DDSketch (Masson, Rim and Lee, 2019). The sketches have at most
1.6% relative error, are independent of row order, and merge by adding counts. A document is
rejected when a signal lies far outside its group's quartiles, so a clean group loses no documents.

Only built-in Spark expressions are used, and evaluation never shuffles the text.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftree.functions.numbers import magnitude_bucket
from rooftree.llm.columns import let, text_or_empty
from rooftree.llm.tables import select_texts, anti_join_ids
from rooftree.operators.joins import Lookup
from rooftree.session import with_pushdown_barrier, written

GROUP_COLUMNS = ("lang", "source")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_WINDOW_WORDS = 3


class Signal(NamedTuple):
    """A ratio of two counts. ``least_margin`` is the minimum fence margin, in case the IQR is 0."""

    name: str
    count: str
    per: str
    least_margin: float
    may_be_low: bool = True


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 1.5, may_be_low=False),
    Signal("symbols", "n_symbols", "n_words", 0.1),
    Signal("capitals", "n_capitals", "word_chars", 0.1),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.3),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.3),
)


def evaluate_quality(
    docs: DataFrame,
    by: Sequence[str] = GROUP_COLUMNS,
    iqr_factor: float = 3.0,
    min_docs: int = 100,
) -> DataFrame:
    """Return ``compute_text_metrics`` rows with ``kept`` and ``outliers`` (out-of-bounds signals).

    Tukey fences are fitted on the documents that pass the base rules; see ``fit_fences``. A null
    language or source forms its own group, and fences are inclusive. Duplicate rows are counted and
    evaluated separately, other columns are ignored, and empty input returns an empty result.
    """
    metrics = written(compute_text_metrics(docs, by))
    return apply_fences(
        metrics, fit_fences(build_sketches(metrics, by), by, iqr_factor, min_docs), by
    )


def drop_low_quality_documents(
    docs: DataFrame, by: Sequence[str] = GROUP_COLUMNS, **options
) -> DataFrame:
    """Return rows passing ``evaluate_quality`` unchanged, even if a rejected row has their id."""
    rejected = evaluate_quality(docs, by, **options).where(~F.col("kept"))
    return anti_join_ids(docs, rejected, digest=_content_hash(by))


def compute_text_metrics(
    docs: DataFrame, by: Sequence[str] = GROUP_COLUMNS
) -> DataFrame:
    """Return ``doc_id``, the group columns, counts over the untruncated text, and ``base_failed``.

    Words are split on ASCII whitespace. ``n_lines`` counts non-blank lines, ``n_dup_lines`` those
    that duplicate an earlier line, and ``n_repeat_words`` the words in any repeated trigram.
    A null or empty text has zero counts and fails the minimum word count.
    ``digest`` hashes the text and group columns to distinguish rows that share an id.
    """
    n_words = F.col("n_words")
    n_repeats = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeats > MAX_REPEAT_PERCENT * n_words
    )
    counts = F.inline(F.array(_counts(F.col("text"))))
    texts = select_texts(docs, *by, _content_hash(by).alias("digest"))
    return texts.select("doc_id", *by, "digest", counts).withColumn(
        "base_failed", base_failed
    )


def build_sketches(metrics: DataFrame, by: Sequence[str] = GROUP_COLUMNS) -> DataFrame:
    """Build a sketch per group and ``signal``: each bucket's ``n_docs`` and ``highest`` value."""
    return (
        metrics.where(~F.col("base_failed"))
        .select(*by, F.inline(_signal_values()))
        .groupBy(*by, "signal", magnitude_bucket(F.col("value")).alias("bucket"))
        .agg(F.count("*").alias("n_docs"), F.max("value").alias("highest"))
    )


def merge_sketches(by: Sequence[str], *sketches: DataFrame) -> DataFrame:
    """Merge sketches from multiple crawls or finer-grained groups with no loss of accuracy."""
    return (
        reduce(DataFrame.unionByName, sketches)
        .groupBy(*by, "signal", "bucket")
        .agg(F.sum("n_docs").alias("n_docs"), F.max("highest").alias("highest"))
    )


def fit_fences(
    sketches: DataFrame,
    by: Sequence[str] = GROUP_COLUMNS,
    iqr_factor: float = 3.0,
    min_docs: int = 100,
) -> DataFrame:
    """Compute Tukey ``fences`` per group and signal, ``iqr_factor`` IQRs beyond the quartiles.

    Groups with fewer than ``min_docs`` documents get no fences. As a fallback, sketches are also
    rolled up to coarser groups and the whole corpus; ``depth`` is the number of ``by`` columns used.
    """
    depth, group_cols = F.col("depth"), ["depth", *by]
    expanded = sketches.withColumn("depth", F.explode(F.lit(list(range(len(by) + 1)))))
    expanded = expanded.withColumns(
        {key: F.when(depth > i, F.col(key)) for i, key in enumerate(by)}
    )

    window = Window.partitionBy(*group_cols, "signal")
    ranked = merge_sketches(group_cols, expanded).withColumns(
        {
            "rank": F.sum("n_docs").over(window.orderBy("bucket")),
            "size": F.sum("n_docs").over(window),
        }
    )
    q1, q3 = (
        F.min(F.when(F.col("rank") >= quantile * F.col("size"), F.col("highest")))
        for quantile in (0.25, 0.75)
    )
    margin = F.greatest(iqr_factor * (q3 - q1), _signal_attribute("least_margin"))
    fence = F.struct(
        F.when(~_signal_attribute("may_be_low"), q1 - margin).alias("low"),
        (q3 + margin).alias("high"),
    )
    return (
        ranked.where((F.col("size") >= min_docs) | (depth == 0))
        .groupBy(*group_cols, "signal")
        .agg(fence.alias("fence"))
        .groupBy(*group_cols)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("signal", "fence"))).alias(
                "fences"
            )
        )
    )


def apply_fences(
    metrics: DataFrame, fences: DataFrame, by: Sequence[str] = GROUP_COLUMNS
) -> DataFrame:
    """Join each document to the most specific fences available for its group and flag outliers."""
    fences = written(fences)
    depths = range(len(by), 0, -1)
    joined = metrics
    for depth in depths:
        level_fences = fences.where(F.col("depth") == depth)
        level_fences = level_fences.select(
            *by[:depth], F.col("fences").alias(f"fences_{depth}")
        )
        joined = Lookup(level_fences, by[:depth]).attach(joined)
    (global_json,) = fences.where("depth = 0").agg(F.max(F.to_json("fences"))).first()
    global_fences = F.from_json(
        F.lit(global_json).cast("string"), fences.schema["fences"].dataType
    )
    effective_fences = F.coalesce(
        *(f"fences_{depth}" for depth in depths), global_fences
    )

    def is_outlier(signal: Column) -> Column:
        fence = effective_fences[signal["signal"]]
        return (signal["value"] < fence["low"]) | (signal["value"] > fence["high"])

    outliers = F.filter(_signal_values(), is_outlier)["signal"].alias("outliers")
    evaluated = with_pushdown_barrier(
        joined.select(*metrics.columns, outliers), "outliers"
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("outliers") == 0)
    )


def _content_hash(by: Sequence[str]) -> Column:
    return F.xxhash64(text_or_empty(), *by)


def _signal_values() -> Column:
    def to_struct(signal: Signal) -> Column:
        value = F.try_divide(signal.count, signal.per)
        return F.struct(F.lit(signal.name).alias("signal"), value.alias("value"))

    return F.array(*map(to_struct, SIGNALS))


def _signal_attribute(field: str) -> Column:
    entries = [
        F.lit(part)
        for signal in SIGNALS
        for part in (signal.name, getattr(signal, field))
    ]
    return F.create_map(*entries)[F.col("signal")]


def _counts(text: Column) -> Column:
    def count(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > _WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(expr.cast("bigint").alias(name) for name, expr in counts.items())
        )

    all_words = F.array_remove(F.split(text, r"\s+"), "")
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        all_words, lambda words: let(non_blank_lines, lambda lines: count(words, lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting makes duplicates adjacent. N-grams are first sorted as packed integers (hash in the high
    bits, start index in the low bits); only the few sharing a hash are re-sorted as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + i) for i in range(_WINDOW_WORDS)]

    def pack_ngram(start: Column) -> Column:
        return F.shiftleft(F.hash(*get_ngram(start)).cast("bigint"), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS)
    candidates = _filter_duplicated(
        F.transform(starts, pack_ngram), lambda packed: F.shiftright(packed, 32)
    )
    repeated = _filter_duplicated(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    covered = F.transform(
        repeated["start"], lambda i: F.sequence(i, i + _WINDOW_WORDS - 1)
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _filter_duplicated(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with a duplicate ``key``. Sorting the items must also order them by key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(F.get(sorted_items, i - 1)), key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), keep_duplicates)
