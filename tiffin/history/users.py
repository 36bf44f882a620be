"""The history of user names and logins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from tiffin.functions import times
from tiffin.operators.sequences import (
    add_window_columns,
    next_row,
    previous_row,
    count_before,
)


def name_periods(versions: DataFrame) -> DataFrame:
    """Collapse consecutive user versions with the same name and login into validity intervals."""
    tracked_columns = ["user_name", "user_login"]
    updates = add_window_columns(
        versions,
        ["user_id"],
        ["update_ts"],
        save_no=count_before(),
        earlier=previous_row(*tracked_columns),
        later=next_row("update_ts"),
    )
    # Each period ends where the next starts; the last one includes the user's latest version.
    updates = updates.withColumn(
        "is_start", ~struct(*tracked_columns).eqNullSafe(col("earlier"))
    )
    boundaries = updates.filter(col("is_start") | col("later").isNull()).drop(
        "earlier", "later"
    )
    periods = add_window_columns(
        boundaries,
        ["user_id"],
        ["save_no"],
        end=next_row("update_ts", "save_no", "is_start"),
    )
    is_superseded = col("end.is_start")
    active_to = when(is_superseded, col("end.update_ts")).otherwise(
        times.literal(times.OPEN_END)
    )
    end_version_no = coalesce("end.save_no", "save_no") + when(
        is_superseded, 0
    ).otherwise(1)
    return periods.filter("is_start").select(
        "user_id",
        col("update_ts").alias("active_from"),
        active_to.alias("active_to"),
        *tracked_columns,
        (end_version_no - col("save_no")).alias("saves"),
    )
