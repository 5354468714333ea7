"""Identity resolution: group emails that belong to one person but differ in an exact join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    when,
)

from footing.functions.text import folded_email, extract_phone_digits
from footing.operators.components import connected_components
from footing.operators.profiles import parse_profile_saves
from footing.operators.skew import skew_aware_join
from footing.sources import tables
from footing.sources.scratch import materialize_as_table


def resolve_identity_groups(saves: DataFrame) -> DataFrame:
    """Return each email with the minimum email of its identity group and the group size.

    Emails are linked by a shared match key: the same address ignoring case and padding, or the
    same birth date and phone number. Each email is linked only to the minimum email with that
    key, which yields the same connected components as linking all pairs.
    """
    phone_digits = extract_phone_digits(col("phone"))
    email_key = concat(lit("email "), folded_email(col("email")))
    contact_key = when(
        (phone_digits != "") & (col("birthDay") != ""),
        concat_ws(" ", phone_digits, "birthDay"),
    )
    match_keys = saves.select(
        "email", explode(array(email_key, contact_key)).alias("trait")
    )
    match_keys = materialize_as_table(match_keys.filter("trait IS NOT NULL").distinct())

    min_emails = match_keys.groupBy("trait").agg(F.min("email").alias("smallest"))
    roots = connected_components(
        skew_aware_join(match_keys, min_emails, ["trait"]), "email", "smallest"
    )
    roots = roots.toDF("email", "root")
    group_sizes = roots.groupBy(col("root").alias("group_email")).agg(
        count("*").alias("others")
    )
    email_groups = (
        match_keys.select("email")
        .distinct()
        .join(roots, "email", "left")
        .selectExpr("email", "coalesce(root, email) AS group_email")
    )
    return skew_aware_join(
        email_groups, group_sizes, ["group_email"], "left"
    ).selectExpr("email", "group_email", "1 + coalesce(others, 0) AS group_size")


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer emails by person, linking repeat sign-ups and spelling variants."""
    return resolve_identity_groups(
        parse_profile_saves(tables.change_records(spark, data_dir))
    )
