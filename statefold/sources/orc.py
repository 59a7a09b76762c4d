"""Guard against dates and timestamps that ORC cannot represent and Spark would silently alter."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error, unix_micros, when


def fail_on_lossy_timestamps(df: DataFrame) -> DataFrame:
    """Return ``df`` with checks that raise at execution time on values that ORC would alter."""

    def validate_column(name: str, dtype: str) -> Column:
        value = col(name)
        # ORC's calendar omits the ten days skipped by the Gregorian cutover in October 1582.
        is_lossy = value.cast("date").between("1582-10-05", "1582-10-14")
        if dtype == "timestamp":
            # ORC stores the last second of 1969, from .001 onward, as the first second of 1970.
            is_lossy |= unix_micros(value).between(-999_000, -1)
        message = concat(lit(f"Use Parquet: ORC cannot store {name} = "), value)
        return when(is_lossy, raise_error(message)).otherwise(value)

    time_cols = {
        name: dtype for name, dtype in df.dtypes if dtype in ("date", "timestamp")
    }
    return df.withColumns(
        {name: validate_column(name, dtype) for name, dtype in time_cols.items()}
    )
