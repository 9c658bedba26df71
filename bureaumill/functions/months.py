"""The month column used as the table partition key and the grouping key of most summaries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_MONTH = "none"


def file_month() -> Column:
    """Format ``file_date`` as ``YYYY-MM``, or return ``none`` if the date is null."""
    month = F.col("file_date").cast("string").substr(1, 7)
    return F.coalesce(month, F.lit(NO_MONTH)).alias("file_month")
