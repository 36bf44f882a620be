"""Customer reports over a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.customers import bonus, cohorts, duplicates
from tiffin.plans.star import Star
from tiffin.sources.folder import Sources


def bonus_balance_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each user's bonus transactions with a running balance and an overdraft flag."""
    star = Star.from_folder(spark, source_dir)
    return bonus.build_bonus_ledger(star.lines, star.latest_orders)


def user_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return weekly retention for user cohorts defined by their first closed order."""
    return cohorts.weekly_retention(Star.from_folder(spark, source_dir).latest_orders)


def linked_user_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group likely duplicate users, linked transitively by shared current or historical logins."""
    return duplicates.group_users_by_shared_login(
        Star.from_folder(spark, source_dir).user_versions
    )
