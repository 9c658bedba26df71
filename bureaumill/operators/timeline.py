"""As-of joins and rolling counts that avoid sorting all rows of a skewed key in one task.

Both operators first reduce their input to one row per key and day. Window size is then bounded by
the number of calendar days, regardless of how many rows a key has.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def join_as_of(
    events_df: DataFrame,
    daily_df: DataFrame,
    key_col: str,
    event_date_col: str,
    max_age_days: int | None = None,
) -> DataFrame:
    """Join each event to the latest daily row for its key dated on or before the event date.

    ``daily_df`` has one row per ``key_col`` and ``file_date``, with an ``n_reports`` count. The
    matching row is added as the struct ``latest`` (null if there is none within ``max_age_days``),
    and the sum of the counts in the lookback window as ``n_candidates``. Null keys and dates never
    match.
    """
    value_cols = [name for name in daily_df.columns if name != key_col]
    history_df = daily_df.select(
        key_col,
        F.col("file_date").alias(event_date_col),
        F.struct(*value_cols).alias("row"),
    )
    event_keys_df = events_df.select(key_col, event_date_col).dropna().distinct()
    lookback_window = _trailing_window(key_col, event_date_col, max_age_days)
    matches_df = (
        history_df.unionByName(event_keys_df, allowMissingColumns=True)
        .withColumns(
            {
                "latest": F.last("row", ignorenulls=True).over(lookback_window),
                "n_candidates": F.sum("row.n_reports").over(lookback_window),
            }
        )
        .filter(F.isnull("row"))
        .drop("row")
    )
    return events_df.join(matches_df, [key_col, event_date_col], "left").fillna(
        {"n_candidates": 0}
    )


def with_trailing_count(
    df: DataFrame, key_col: str, date_col: str, window_days: int, output_col: str
) -> DataFrame:
    """Add a rolling row count per key over the ``window_days`` days ending on each row's date.

    The input is read twice, so pass a DataFrame that is cheap to recompute.
    """
    rolling_count = F.sum("count").over(
        _trailing_window(key_col, date_col, window_days - 1)
    )
    counts_df = (
        df.groupBy(key_col, date_col)
        .count()
        .select(key_col, date_col, rolling_count.alias(output_col))
    )
    return df.join(counts_df, [key_col, date_col])


def _trailing_window(
    key_col: str, date_col: str, lookback_days: int | None
) -> WindowSpec:
    start = Window.unboundedPreceding if lookback_days is None else -lookback_days
    return (
        Window.partitionBy(key_col)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(start, 0)
    )
