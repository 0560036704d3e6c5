"""Exact and near-duplicate line removal using a deletion-neighbourhood join.

Each variant of a line has one gap per allowed edit, and each gap deletes zero or one characters.
Two lines are within the maximum edit distance if and only if they share a variant, including gap
positions. Each line is therefore compared only with the earliest line for each of its variants,
regardless of how many lines share that variant.

The implementation uses only native Spark expressions. For a single edit, lines are first split
into coarse spans: a gap can only produce a match in a span whose prefix and suffix also occur in
another line. This prunes almost all variants without introducing false negatives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    log2,
    posexplode,
    right,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from almoner.llm.documents import (
    WORD_PATTERN,
    document_key,
    staged,
    text_hash,
    text_or_empty,
    join_document_results,
)
from almoner.operators.skew import lookup_join, with_group_aggregates

COUNT_COLUMNS = ("n_lines", "n_removed")
# Number of sub-spans each candidate edit span is split into at each pruning step.
SPLIT_FACTORS = (2, 16, 16)
# Half-line lengths are rounded down to a multiple of this, so most lines need only one length.
HALF_STEP = 8


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_length: int = 16
) -> DataFrame:
    """Remove lines from ``text`` that are within ``max_edits`` edits of any earlier line.

    Adds n_lines (the non-blank line count) and n_removed, and preserves other columns. Lines are
    split on line feeds and ordered by doc_id (nulls first), then by line number. Matching runs
    against the original input, so a removed line can still cause later lines to be removed. Lines
    shorter than ``min_length`` only match exactly, and blank lines are always kept.

    All rows are returned, and null text stays null. Rows with the same id and text are treated as
    one document and get the same result; rows with the same id but different text are ordered by
    text hash. A line of n characters has about (2n)**max_edits variants, so ``max_edits`` above 1
    is only practical for short lines.
    """
    if max_edits < 0:
        raise ValueError("max_edits cannot be negative")
    texts = docs.select("doc_id", "text")
    lines = staged(
        _find_candidate_lines(texts, min_length)
        if max_edits <= 1
        else _explode_lines(texts)
    )
    distinct_lines = staged(lines.groupBy("line").agg(F.min("place").alias("place")))
    long_lines = distinct_lines.filter(F.length("line") >= min_length)
    retained_lines = distinct_lines.join(
        _find_near_duplicate_lines(long_lines, max_edits), "place", "left_anti"
    )
    removed = (
        lines.select("place")
        .distinct()
        .join(retained_lines, "place", "left_anti")
        .groupBy("place.document")
        .agg(collect_list("place.number"))
    )
    return join_document_results(docs, staged(removed), _line_removal_columns)


def _split() -> Column:
    return split(text_or_empty(), "\n")


def _has_text(line: Column) -> Column:
    return line.rlike(WORD_PATTERN.removesuffix("+"))


def _line_position() -> Column:
    return struct("document", "number").alias("place")


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one (place, line) row per non-blank line."""
    split_docs = texts.select(document_key().alias("document"), _split().alias("lines"))
    lines = split_docs.select("document", posexplode("lines").alias("number", "line"))
    return lines.filter(_has_text(col("line"))).select(_line_position(), "line")


def _find_candidate_lines(texts: DataFrame, min_length: int) -> DataFrame:
    """Return (place, line) for lines that share a prefix or suffix with another line.

    A single edit leaves one half of a line unchanged. Only hashes are shuffled to find candidates.
    """
    line, length = col("line"), col("length")
    half_hashes = (
        xxhash64(
            lit(side),
            slice_fn(line, floor(longer_length / (2 * HALF_STEP)) * HALF_STEP),
        )
        for longer_length in (length, length + 1)
        for side, slice_fn in enumerate((left, right))
    )
    blocking_keys = when(length < min_length, array(xxhash64(line))).otherwise(
        array(*half_hashes)
    )
    hashed_lines = (
        texts.select("doc_id", text_hash(), _split().alias("lines"))
        .select("doc_id", "text_hash", posexplode("lines").alias("number", "line"))
        .filter(_has_text(line))
        .withColumn("length", F.length(line))
        .select(
            "doc_id",
            "text_hash",
            "number",
            explode(array_distinct(blocking_keys)).alias("key"),
        )
    )
    candidates = (
        _filter_duplicate_keys(hashed_lines)
        .groupBy("doc_id", "text_hash")
        .agg(collect_set("number").alias("numbers"))
        .select(struct("doc_id", "text_hash").alias("document"), "numbers")
    )
    return (
        texts.join(staged(candidates), document_key() == col("document"))
        .select("document", "numbers", _split().alias("lines"))
        .select("document", "lines", explode("numbers").alias("number"))
        .select(_line_position(), get("lines", "number").alias("line"))
    )


def _filter_duplicate_keys(df: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once."""
    with_counts = with_group_aggregates(staged(df), ["key"], {"sharing": count("*")})
    return with_counts.filter(col("sharing") > 1).drop("sharing")


def _find_near_duplicate_lines(distinct_lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of ``distinct_lines`` within ``max_edits`` edits of an earlier line."""
    if max_edits == 1:
        spans = _find_candidate_edit_spans(distinct_lines)
    else:
        spans = distinct_lines.select(
            "place", lit(0).alias("key"), col("line").alias("open")
        )
    variants = staged(_generate_gap_variants(spans, max_edits))
    first_occurrences = variants.groupBy("key").agg(F.min("place").alias("earlier"))
    is_later = col("place") > col("earlier")
    candidate_pairs = (
        lookup_join(variants, first_occurrences, ["key"], "inner", is_later)
        .drop("key")
        .distinct()
    )
    earlier_lines = distinct_lines.select(
        col("place").alias("earlier"), col("line").alias("other")
    )
    return (
        lookup_join(staged(candidate_pairs), earlier_lines, ["earlier"], "inner")
        .join(distinct_lines, "place")
        .filter(_is_within_edit_distance(col("line"), col("other"), max_edits))
        .select("place")
    )


def _is_within_edit_distance(line: Column, other: Column, max_edits: int) -> Column:
    """Check whether the Levenshtein distance between two lines is at most ``max_edits``.

    Spark's levenshtein is quadratic in the line length even with a threshold, so matching first or
    last halves are repeatedly trimmed beforehand. Trimming does not change the distance.
    """

    def trim_common_half(pair: Column, _: Column) -> Column:
        a, b = pair[0], pair[1]
        half_length = floor(least(F.length(a), F.length(b)) / 2)

        def take_remainder(slice_fn: Callable[[Column, Column], Column]) -> Column:
            return array(
                slice_fn(a, F.length(a) - half_length),
                slice_fn(b, F.length(b) - half_length),
            )

        return (
            when(left(a, half_length) == left(b, half_length), take_remainder(right))
            .when(right(a, half_length) == right(b, half_length), take_remainder(left))
            .otherwise(pair)
        )

    def is_within_threshold(pair: Column) -> Column:
        return levenshtein(pair[0], pair[1], max_edits) >= 0

    trim_steps = sequence(lit(0), floor(log2(F.length(line))))
    return aggregate(
        trim_steps,
        array(line, other).cast("array<string>"),
        trim_common_half,
        is_within_threshold,
    )


def _find_candidate_edit_spans(distinct_lines: DataFrame) -> DataFrame:
    """Return (place, key, open) for the short spans that may contain a single edit.

    The key hashes all of the line outside the span. Span boundaries are based on the longer line
    of a pair, whose span has length ``width``, so each line is emitted twice: once as the longer
    line and once as the shorter.
    """
    text = col("open")
    width = col("width")
    start = col("start")
    spans = distinct_lines.select(
        "place",
        col("line").alias("open"),
        explode(array(F.length("line"), F.length("line") + 1)).alias("width"),
    ).withColumn("key", width)
    for split_factor in SPLIT_FACTORS:
        step = ceil(width / split_factor).cast("int")
        suffix_length = greatest(width - start - step, lit(0))
        subspans = spans.withColumn("start", explode(sequence(lit(0), width - 1, step)))
        spans = _filter_duplicate_keys(
            subspans.select(
                "place",
                substr(text, start + 1, F.length(text) - start - suffix_length).alias(
                    "open"
                ),
                (width - start - suffix_length).alias("width"),
                xxhash64("key", left(text, start), right(text, suffix_length)).alias(
                    "key"
                ),
            )
        )
    return spans.drop("width")


def _generate_gap_variants(spans: DataFrame, num_gaps: int) -> DataFrame:
    """Return (place, key) for every placement of ``num_gaps`` gaps in each span's ``open`` text."""
    text = col("open")
    offset = col("at")
    num_deleted = col("deleted")
    for _ in range(num_gaps):
        spans = (
            spans.withColumn("deleted", explode(array(lit(0), lit(1))))
            .filter(num_deleted <= F.length(text))
            .withColumn("at", explode(sequence(lit(0), F.length(text) - num_deleted)))
            .select(
                "place",
                xxhash64("key", left(text, offset)).alias("key"),
                substr(text, offset + num_deleted + 1).alias("open"),
            )
        )
    return spans.select("place", xxhash64("key", text).alias("key"))


def _line_removal_columns(removed: Column) -> dict[str, Column]:
    def concat_retained_lines(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), removed)
        return array_join(
            transform(retained_indices, lambda index: get(lines, index)), "\n"
        )

    # Pass the lines as an argument so the text is split once rather than once per line.
    deduplicated_text = transform(array(_split()), concat_retained_lines)[0]
    return {
        "n_lines": size(F.filter(_split(), _has_text)).cast("long"),
        "n_removed": coalesce(array_size(removed), lit(0)).cast("long"),
        "text": when(removed.isNull(), col("text")).otherwise(deduplicated_text),
    }
