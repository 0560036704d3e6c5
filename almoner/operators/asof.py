"""As-of join: match each row to the latest event with the same key on or before its date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_date,
)

from almoner.operators.skew import lookup_join

BLOCK_DAYS = 366


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    row_date: str,
    event_date: str,
    *,
    max_age_days: int | None = None,
    usual_dates: tuple[date, date] | None = None,
) -> DataFrame:
    """Left join each row to the single event valid on its date. Null dates never match.

    Same-day events are deduplicated to the greatest by their other columns, compared left to right
    with nulls lowest. An event is valid until the key's next event, for at most ``max_age_days``.
    It is replicated to every date bin its validity period overlaps, and the join is on key and
    bin. Each row is therefore compared with at most one bin of events, even for a hot key.

    Without ``max_age_days`` a key's last event never expires, so ``usual_dates`` must bound the
    bins. Dates outside that range are clamped to the first or last bin and still match exactly.
    """
    if max_age_days is None and usual_dates is None:
        raise ValueError(
            "give max_age_days or usual_dates, to bound the copies of each event"
        )

    def get_bin(epoch_day: Column) -> Column:
        if usual_dates:
            min_day, max_day = (unix_date(lit(bound)) for bound in usual_dates)
            epoch_day = greatest(min_day, least(epoch_day, max_day))
        return floor(epoch_day / BLOCK_DAYS)

    value_columns = [name for name in events.columns if name not in (key, event_date)]
    daily_events = (
        events.filter(isnotnull(event_date))
        .groupBy(key, event_date)
        .agg(F.max(struct(*value_columns)).alias("event"))
        .select(key, event_date, "event.*")
    )
    valid_from = unix_date(event_date)
    # With one row per key and day, window partition size is bounded by the date range.
    valid_to = lead(valid_from).over(Window.partitionBy(key).orderBy(event_date)) - 1
    if max_age_days is not None:
        valid_to = least(valid_to, valid_from + max_age_days)
    periods = daily_events.withColumn("_last_day", valid_to).withColumn(
        "_block", explode(sequence(get_bin(valid_from), get_bin(col("_last_day"))))
    )

    row_day = unix_date(row_date)
    is_in_period = row_day.between(valid_from, coalesce("_last_day", row_day))
    binned_rows = rows.withColumn("_block", get_bin(row_day))
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast.
    joined = lookup_join(
        binned_rows, periods.hint("merge"), [key, "_block"], "left", is_in_period
    )
    return joined.drop("_block", "_last_day")
