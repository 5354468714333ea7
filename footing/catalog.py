"""Registry of named queries. Each takes a session and a data directory and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footing.plans.assessments.due_scores import (
    missing_score_audit,
    risk_score_recompute,
)
from footing.plans.assessments.timing import assessor_timing_bias, step_test_summary
from footing.plans.customers.engagement import customer_retention, time_to_first_score
from footing.plans.customers.smoothing import score_moving_average
from footing.plans.customers.trends import (
    customer_risk_summary,
    rising_score_runs,
    score_outliers,
)
from footing.plans.decoding.changes import (
    birth_year,
    change_feed_parse,
    first_member,
    member_decode,
    profile_parse,
    set_member_decode,
    set_name_decode,
    usable_profiles,
)
from footing.plans.decoding.scores import payload_text, score_parse, score_project
from footing.plans.graph.birth_years import (
    approx_score_quantiles,
    risk_by_age_and_month,
    risk_by_birth_year,
    top_risk_customers,
)
from footing.plans.graph.points import graph_point_sample, risk_graph_grid
from footing.plans.graph.publication import graph_freshness, publish_reconciliation
from footing.plans.matching.backfill import risk_backfill, risk_join, risk_wire
from footing.plans.matching.diagnostics import (
    join_bound_coverage,
    join_fanout,
    unmatched_scores,
)
from footing.plans.matching.identity import customer_identity_groups
from footing.plans.matching.one_profile import (
    risk_join_as_of,
    risk_join_current_profile,
)
from footing.plans.matching.resume import risk_resume_from_offsets
from footing.plans.models.age import score_age_regression
from footing.plans.models.forecast import next_score_forecast
from footing.plans.models.segments import customer_risk_segments
from footing.plans.models.steps import score_from_steps_model
from footing.plans.monitoring.accounts import (
    approx_active_customers,
    approx_heavy_customers,
)
from footing.plans.monitoring.offsets import offset_gaps, reader_lag
from footing.plans.monitoring.traffic import feed_throughput, score_lateness
from footing.plans.quality.census import payload_field_census
from footing.plans.quality.profiles import birth_day_validation, skipped_profiles
from footing.plans.quality.quarantine import (
    change_feed_quarantine,
    score_feed_quarantine,
)
from footing.plans.upkeep.compaction import archive_compaction
from footing.plans.upkeep.daily_summary import daily_risk_refresh
from footing.plans.upkeep.history import profile_history
from footing.plans.upkeep.sorted_sets import sorted_set_rebuild
from footing.streaming.customers.jumps import stream_score_jump_alerts
from footing.streaming.customers.silences import stream_silent_customers
from footing.streaming.customers.visits import stream_visit_sessions
from footing.streaming.feeds.archive import topic_replay
from footing.streaming.feeds.dedupe import stream_score_dedupe
from footing.streaming.feeds.monitors import stream_profiles, stream_scores
from footing.streaming.feeds.routing import stream_set_routing
from footing.streaming.joins.bounded import (
    stream_risk_join_bounded,
    stream_risk_join_outer,
)
from footing.streaming.joins.late_records import stream_late_record_drop
from footing.streaming.joins.restart import stream_risk_restart
from footing.streaming.joins.risk import (
    stream_risk_join,
    stream_risk_join_distinct,
    stream_risk_publish,
)
from footing.streaming.joins.views import sql_incomplete_saves, sql_over_views
from footing.streaming.tables.latest_risk import stream_latest_risk
from footing.streaming.tables.profiles import profile_upsert
from footing.streaming.tables.scores import score_upsert
from footing.streaming.tables.windows import stream_risk_windows

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    query.__name__: query
    for query in (
        topic_replay,
        stream_score_dedupe,
        stream_profiles,
        stream_scores,
        stream_set_routing,
        stream_risk_join_bounded,
        stream_risk_join_outer,
        stream_late_record_drop,
        stream_risk_restart,
        stream_risk_publish,
        stream_risk_join,
        stream_risk_join_distinct,
        sql_over_views,
        sql_incomplete_saves,
        stream_latest_risk,
        profile_upsert,
        score_upsert,
        stream_risk_windows,
        stream_score_jump_alerts,
        stream_silent_customers,
        stream_visit_sessions,
        change_feed_parse,
        set_name_decode,
        set_member_decode,
        first_member,
        member_decode,
        profile_parse,
        usable_profiles,
        birth_year,
        payload_text,
        score_parse,
        score_project,
        payload_field_census,
        birth_day_validation,
        skipped_profiles,
        change_feed_quarantine,
        score_feed_quarantine,
        archive_compaction,
        daily_risk_refresh,
        profile_history,
        sorted_set_rebuild,
        risk_join,
        risk_wire,
        risk_backfill,
        join_fanout,
        join_bound_coverage,
        unmatched_scores,
        customer_identity_groups,
        risk_join_current_profile,
        risk_join_as_of,
        risk_resume_from_offsets,
        approx_active_customers,
        approx_heavy_customers,
        offset_gaps,
        reader_lag,
        feed_throughput,
        score_lateness,
        risk_by_birth_year,
        risk_by_age_and_month,
        top_risk_customers,
        approx_score_quantiles,
        risk_graph_grid,
        graph_point_sample,
        publish_reconciliation,
        graph_freshness,
        time_to_first_score,
        customer_retention,
        score_moving_average,
        customer_risk_summary,
        rising_score_runs,
        score_outliers,
        missing_score_audit,
        risk_score_recompute,
        step_test_summary,
        assessor_timing_bias,
        score_age_regression,
        next_score_forecast,
        customer_risk_segments,
        score_from_steps_model,
    )
}
