"""Entity resolution for user accounts that belong to the same customer."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, translate, trim

from tiffin.operators.components import connected_components
from tiffin.operators.keyed import join_lookup
from tiffin.storage.scratch import materialize


def group_users_by_shared_login(user_versions: DataFrame) -> DataFrame:
    """Group users connected by shared logins and return each user's group id and group size.

    The group id is its lowest user id. Logins are trimmed and compared ignoring ASCII case.
    """
    normalized_login = translate(
        trim("user_login"), string.ascii_uppercase, string.ascii_lowercase
    )
    logins = materialize(
        user_versions.select("user_id", normalized_login.alias("login")).distinct()
    )
    # Linking a login's users to its lowest user id connects them all with one edge each.
    login_stats = (
        logins.filter(col("login") != "")
        .groupBy("login")
        .agg(F.min("user_id").alias("first_holder"), count("*").alias("holders"))
    )
    edges = join_lookup(logins, login_stats.filter(col("holders") > 1), ["login"])
    roots = connected_components(edges.select("user_id", "first_holder")).toDF(
        "user_id", "root"
    )

    group_sizes = roots.groupBy(col("root").alias("group_id")).agg(
        (count("*") + 1).alias("size")
    )
    users = logins.select("user_id").distinct().join(roots, "user_id", "left")
    grouped = users.withColumn("group_id", coalesce("root", "user_id"))
    return join_lookup(grouped, group_sizes, ["group_id"], "left").select(
        "user_id", "group_id", coalesce("size", lit(1)).alias("group_size")
    )
