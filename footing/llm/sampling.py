"""The holdout split and bounded, deterministic sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from footing.operators.skew import skew_aware_join
from footing.operators.top_rows import top_n_per_group


def held_out() -> Column:
    """Return a predicate that selects the 20% of ids whose labels are held out for testing."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def random_sort_key(seed: int) -> Column:
    """Return a sort key that orders documents pseudo-randomly and reproducibly."""
    return xxhash64(lit(seed), "doc_id")


def sample_labelled_excerpts(
    docs: DataFrame,
    labels: DataFrame,
    max_samples: int,
    max_chars: int,
    seed: int,
    max_per_label: int | None = None,
) -> list[tuple]:
    """Sample up to ``max_samples`` (label, excerpt) pairs of up to ``max_chars`` characters each.

    ``labels`` has ``doc_id`` and ``label``. Labels are sampled round-robin so rare ones are
    represented, each capped at ``max_per_label`` if set. Excerpts start at a random offset.
    """
    labels = labels.select("doc_id", "label").dropna().distinct()
    quota = max_samples if max_per_label is None else min(max_samples, max_per_label)
    # Downsample frequent labels to a safe multiple of the quota so a single task can rank them.
    is_candidate = pmod(random_sort_key(seed + 2), col("count")) < 2 * quota + 20
    candidates_df = skew_aware_join(
        labels, labels.groupBy("label").count(), ["label"]
    ).filter(is_candidate)
    ranked_df = top_n_per_group(
        candidates_df, "label", [random_sort_key(seed), "doc_id"], quota
    )
    sampled_df = ranked_df.orderBy("place", "label").limit(max_samples)
    start = pmod(
        random_sort_key(seed + 1), greatest(length("text") - max_chars + 1, lit(1))
    )
    excerpts_df = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_df), "doc_id")
        .groupBy("label", "doc_id")
        .agg(F.max(substring("text", start.cast("int") + 1, max_chars)))
    )
    return sorted(
        (label, excerpt) for label, _, excerpt in excerpts_df.collect() if excerpt
    )
