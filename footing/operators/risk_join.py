"""The risk join: a many-to-many join of scores to profile saves on exact email match."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    to_json,
)

from footing import schemas
from footing.operators.profiles import parse_profile_saves
from footing.operators.scores import parse_customer_scores, score_events
from footing.operators.skew import Lanes, Traffic, sample_traffic
from footing.session import session_settings
from footing.sources.scratch import materialize

POINT_COLUMNS = ("customer", "score", "email", "birthYear")
POINT_SCHEMA = "customer string, score float, email string, birthYear string"


@dataclass(frozen=True)
class JoinLanes:
    """Salt bucket counts for the hot keys on the score side and on the profile side."""

    scores: Lanes = Lanes()
    profiles: Lanes = Lanes()

    @classmethod
    def measure(cls, score_records: DataFrame, saves: DataFrame) -> "JoinLanes":
        """Compute salt bucket counts for both sides from sampled scores and all ``saves``."""
        traffic = Traffic.measure(_sample_score_emails(score_records), saves, "email")
        return cls(*traffic.lanes(split_right=True))


@dataclass(frozen=True)
class MatchWindow:
    """How long before and after a score a profile may be saved to match it, bounds inclusive."""

    before: timedelta
    after: timedelta

    def holds(self) -> Column:
        """Build the time-range join condition from the time and clock columns of both sides.

        A clock column is the time clamped to the range that a watermark supports, which never
        moves two times further apart. The first predicate lets Spark evict state; the second
        is the exact check.
        """
        score_clock = col("score_clock")
        score_time = col("score_time")
        profile_time = col("profile_time")
        before = lit(self.before)
        after = lit(self.after)
        clamped_time = greatest(
            score_time - before, least(profile_time, score_time + after)
        )
        return col("profile_clock").between(
            score_clock - before, score_clock + after
        ) & (clamped_time == profile_time)


def estimate_traffic(
    score_records: DataFrame,
    change_records: DataFrame,
    earlier: DataFrame | None = None,
) -> Traffic:
    """Estimate row counts for hot keys, parsing only a sample of each feed."""
    score_emails = _sample_score_emails(score_records)
    saves = parse_profile_saves(sample_traffic(change_records))
    return Traffic.measure(
        score_emails, saves, "email", right_is_sample=True, earlier=earlier
    )


def join_scores_to_profiles(
    score_records: DataFrame, change_records: DataFrame
) -> DataFrame:
    """Join scores to profiles. Streaming inputs are not salted, so they should have no hot keys."""
    if score_records.isStreaming or change_records.isStreaming:
        scores = parse_customer_scores(score_records).select("customer", "score")
        profiles = parse_profile_saves(change_records).select("email", "birthYear")
        return scores.join(profiles, col("customer") == col("email"))
    return join_scores_to_profiles_with_times(score_records, change_records).select(
        *POINT_COLUMNS
    )


def join_scores_to_profiles_with_times(
    score_records: DataFrame, change_records: DataFrame
) -> DataFrame:
    """Join scores to profiles in batch mode, keeping ``score_time`` and ``profile_time``.

    Adaptive query execution detects skew by input bytes, but a modestly sized key can still
    produce a very large output. The join is therefore salted based on measured row counts.
    """
    saves = materialize(prepare_profile_side(with_salt(change_records)))
    salting = JoinLanes.measure(score_records, saves)
    return salted_join(prepare_score_side(with_salt(score_records)), saves, salting)


def with_salt(records: DataFrame) -> DataFrame:
    """Add ``salt`` to a batch. The partition ID spreads exact duplicates and is stable on retry."""
    return records.withColumn(
        "salt", F.hash(*schemas.POSITION_COLUMNS, spark_partition_id())
    )


def prepare_score_side(salted_records: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse the score feed and select the columns that :func:`salted_join` needs."""
    events = score_events(salted_records).filter("customer IS NOT NULL")
    return events.selectExpr(
        "customer", "score", "record_time AS score_time", "salt", *extra_cols
    )


def prepare_profile_side(salted_records: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse the change feed for :func:`salted_join`, dropping names, phones and birth dates."""
    saves = parse_profile_saves(salted_records)
    return saves.selectExpr(
        "email", "birthYear", "record_time AS profile_time", "salt", *extra_cols
    )


def salted_join(
    scores: DataFrame,
    profiles: DataFrame,
    salting: JoinLanes,
    window: MatchWindow | None = None,
    keep_unmatched_scores: bool = False,
) -> DataFrame:
    """Join :func:`prepare_score_side` to :func:`prepare_profile_side` output, salting hot keys.

    Each save is replicated to all score salt buckets of its key, or sent to ``only_lane`` if set.

    A streaming join writes a micro-batch's left side to state first, then probes it once per pair.
    Profiles are on the left because the few rows being probed stay in the state store's cache.
    """
    if keep_unmatched_scores:
        # A replicated score would be emitted as unmatched by every bucket that has no match.
        salting = JoinLanes(scores=salting.scores)
    pinned_bucket = col("only_lane") if "only_lane" in profiles.columns else lit(None)
    first_bucket = lit(0)
    last_bucket = salting.scores.count_for("email") - 1
    target_buckets = sequence(
        coalesce(pinned_bucket, first_bucket), coalesce(pinned_bucket, last_bucket)
    )
    scores = scores.select(
        "*",
        salting.scores.one_of("customer", "salt").alias("_score_lane"),
        salting.profiles.all_of("customer").alias("_wanted_profile_lane"),
    ).drop("salt")
    profiles = profiles.select(
        "*",
        salting.profiles.one_of("email", "salt").alias("_profile_lane"),
        explode(target_buckets).alias("_wanted_score_lane"),
    ).drop("salt", "only_lane")
    join_condition = expr(
        "customer = email AND _score_lane = _wanted_score_lane"
        " AND _wanted_profile_lane = _profile_lane"
    )
    if window is not None:
        join_condition &= window.holds()
    # Use UTC so that a window of whole days keeps its length across DST transitions.
    with session_settings(scores.sparkSession, {"spark.sql.session.timeZone": "UTC"}):
        joined = profiles.join(
            scores, join_condition, "right" if keep_unmatched_scores else "inner"
        )
    return joined.drop(
        "_score_lane", "_wanted_score_lane", "_profile_lane", "_wanted_profile_lane"
    )


def get_saves_from_state(left_state: DataFrame) -> DataFrame:
    """Return one copy of each save in a streaming :func:`salted_join`'s state, ready to replay."""
    saves = left_state.select("value.*").filter("_wanted_score_lane = 0")
    return saves.drop("_wanted_score_lane").withColumnRenamed("_profile_lane", "salt")


def to_graph_records(points: DataFrame) -> DataFrame:
    """Serialize points for the graph: keyed by customer, with a JSON value of four strings."""
    fields = struct(*(col(name).cast("string").alias(name) for name in POINT_COLUMNS))
    value = to_json(fields, {"ignoreNullFields": "true"})
    return points.select(col("customer").alias("key"), value.alias("value"))


def _sample_score_emails(score_records: DataFrame) -> DataFrame:
    return parse_customer_scores(sample_traffic(score_records)).selectExpr(
        "customer AS email"
    )
