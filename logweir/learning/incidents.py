"""Group anomalous log messages into incidents.

1. A template is anomalous in a time slot if its activity exceeds what its overall share of fleet activity
   predicts. A service's activity is the square root of its row count, so many hosts outweigh one noisy host.
2. Nearby anomalous slots are sessionized into episodes. A burst is a highly unlikely episode spanning several hosts.
3. Episodes are paired with the strongest concurrent burst rather than compared pairwise. Co-occurrence counts over
   the full history distinguish templates caused by the same fault from those that overlap by chance.
4. Nearby episodes of one fault form an incident, whose earliest message is the likely root cause. Concurrent
   faults therefore produce separate incidents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.times import MINUTE, time_slot
from logweir.learning.templates import mine_templates
from logweir.operators.filters import filter_not_null
from logweir.operators.graphs import connected_components
from logweir.operators.joins import Lookup
from logweir.operators.ordered import sessionize_slots
from logweir.scratch import materialize, materialize_with_sum, tight_compression

SLOT_SECONDS = 5 * MINUTE
# Maximum gap within an episode, and maximum lead time between a cause and its burst.
GAP_SECONDS = 15 * MINUTE
# Poisson log-likelihood ratio thresholds, for probabilities of roughly 1 in 20 and 1 in a million.
UNUSUAL, BURST = 3.0, 14.0
MIN_BURST_HOSTS = 2

_TEMPLATE_SLOT_KEYS = ["template_id", "slot"]


@tight_compression()
def group_incidents(history: DataFrame, by_service: bool = False) -> DataFrame:
    """Return one row per incident and episode, with `is_first_cause` set on each incident's earliest episode.

    Each row has the `template`, the first message's time, host and ident, the row, host and service counts,
    and the peak slot anomaly score, `surprise`. With `by_service`, templates are tracked separately per service,
    which is useful when services share message formats but fail for different reasons.
    """
    rows = mine_templates(filter_not_null(history, "time_stamp", "host", "message"))
    if by_service:
        rows = rows.withColumn("template_id", F.xxhash64("template_id", "ident"))
    occurrences = _template_occurrences(rows)
    slots = _classify_episodes(
        materialize(_find_anomalous_slots(occurrences)), occurrences
    )
    faults = (
        connected_components(_learn_episode_links(slots))
        .select("node", "component")
        .toDF("kind", "fault")
    )
    # Most episodes are not linked to a fault, so filter them out before aggregating.
    fault_slots = slots.join(faults, "kind").select(
        *_TEMPLATE_SLOT_KEYS, "episode", "fault", "is_burst", "surprise"
    )
    episodes = _aggregate_episodes(
        _occurrences_in_slots(fault_slots, occurrences)
    ).withColumn("start", F.col("first.time_stamp"))
    sessionized = sessionize_slots(
        episodes, ["fault"], "start", "last_seen", GAP_SECONDS
    )
    incident_episodes = materialize(
        sessionized.withColumn("incident_id", F.xxhash64("fault", "session_start"))
    )
    incidents = incident_episodes.groupBy("incident_id").agg(
        F.min("first.time_stamp").alias("started_at"),
        F.max("last_seen").alias("ended_at"),
        F.min(F.struct("first", "episode"))["episode"].alias("cause"),
        F.max("is_burst").alias("has_burst"),
    )
    return incident_episodes.join(incidents.filter("has_burst"), "incident_id").select(
        "incident_id",
        "started_at",
        "ended_at",
        (F.col("episode") == F.col("cause")).alias("is_first_cause"),
        "template",
        F.col("first.time_stamp").alias("first_seen"),
        F.col("first.host").alias("first_host"),
        F.col("first.ident").alias("first_ident"),
        "row_count",
        "host_count",
        "service_count",
        "surprise",
    )


def _template_occurrences(rows: DataFrame) -> DataFrame:
    """Materialize each row's template, time, host and ident, then add `slot`. Pre-aggregation would save too little."""
    occurrences = materialize(
        rows.select("template_id", "template", "time_stamp", "host", "ident")
    )
    return occurrences.withColumn("slot", time_slot("time_stamp", SLOT_SECONDS))


def _aggregate_slot_activity(occurrences: DataFrame) -> DataFrame:
    """Compute `activity` and the first and last timestamps (`start`, `end`) per template and slot."""
    # Most rows are unique per template, slot and service, so omit names and timestamps to keep this shuffle small.
    service_counts = occurrences.groupBy(
        *_TEMPLATE_SLOT_KEYS, F.xxhash64("host", "ident")
    ).count()
    activity = service_counts.groupBy(_TEMPLATE_SLOT_KEYS).agg(
        F.sum(F.sqrt("count")).alias("activity")
    )
    time_ranges = occurrences.groupBy(_TEMPLATE_SLOT_KEYS).agg(
        F.min("time_stamp").alias("start"), F.max("time_stamp").alias("end")
    )
    return activity.join(time_ranges, _TEMPLATE_SLOT_KEYS)


def _find_anomalous_slots(occurrences: DataFrame) -> DataFrame:
    """Return each template's anomalous slots with `surprise`, `episode` and its count of normal slots, `usual_slots`.

    `is_strong` marks episodes whose peak score reaches the burst threshold.
    """
    slot_activity, total = materialize_with_sum(
        _aggregate_slot_activity(occurrences), F.col("activity")
    )
    template_totals = slot_activity.groupBy("template_id").agg(
        F.sum("activity").alias("template_total")
    )
    slot_totals = slot_activity.groupBy("slot").agg(
        F.sum("activity").alias("slot_total")
    )
    observed = F.col("activity")
    expected = F.col("template_total") / F.lit(total) * F.col("slot_total")
    anomaly_score = F.when(
        observed > expected,
        observed * F.log(observed / expected) - (observed - expected),
    )
    scored = (
        slot_activity.join(template_totals, "template_id")
        .join(slot_totals, "slot")
        .withColumn("surprise", anomaly_score)
    )
    is_anomalous = (F.col("surprise") >= UNUSUAL).eqNullSafe(True)
    scored = scored.withColumn(
        "usual_slots", F.count_if(~is_anomalous).over(Window.partitionBy("template_id"))
    )
    sessionized = sessionize_slots(
        scored.filter(is_anomalous), ["template_id"], "start", "end", GAP_SECONDS
    )
    episode = F.xxhash64("template_id", "session_start").alias("episode")
    peak_score = F.max("surprise").over(
        Window.partitionBy("template_id", "session_start")
    )
    return sessionized.select(
        *_TEMPLATE_SLOT_KEYS,
        "surprise",
        "usual_slots",
        episode,
        (peak_score >= BURST).alias("is_strong"),
    )


def _occurrences_in_slots(slots: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Inner join `occurrences` to `slots` on template and slot."""
    return Lookup.store(slots).join_stored(occurrences, _TEMPLATE_SLOT_KEYS, "inner")


def _classify_episodes(slots: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Add the episode's `is_burst` flag and `kind` to each slot. Only strong episodes need a distinct host count."""
    candidates = _occurrences_in_slots(
        slots.filter("is_strong").select(*_TEMPLATE_SLOT_KEYS, "episode"), occurrences
    )
    burst_flags = candidates.groupBy("episode").agg(
        (F.count_distinct("host") >= MIN_BURST_HOSTS).alias("is_burst")
    )
    flagged = (
        Lookup.store(burst_flags.filter("is_burst"))
        .join_stored(slots, ["episode"])
        .fillna(False, "is_burst")
    )
    return flagged.withColumn("kind", F.xxhash64("template_id", "is_burst"))


def _aggregate_episodes(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("episode", "fault", "is_burst", "template").agg(
        F.min(F.struct("time_stamp", "host", "ident")).alias("first"),
        F.max("time_stamp").alias("last_seen"),
        F.count("*").alias("row_count"),
        F.count_distinct("host").alias("host_count"),
        F.count_distinct("ident").alias("service_count"),
        F.max("surprise").alias("surprise"),
    )


def _learn_episode_links(slots: DataFrame) -> DataFrame:
    """Return `src, dst` edges from each episode `kind` to its related burst kinds, plus a self-loop per burst kind.

    A template's bursts are linked to another's if at least half of them co-occur with those. Non-burst episodes use
    the same threshold, but must co-occur more than once, and the template's normal slots count towards the total.
    """
    # Causes precede a burst and other effects may follow it, so extend each burst to the surrounding slots.
    slot_radius = GAP_SECONDS // SLOT_SECONDS
    nearby_slots = F.explode(
        F.sequence(F.col("slot") - slot_radius, F.col("slot") + slot_radius)
    )
    # Average strength over the full history so that a recurring incident always has the same dominant burst.
    bursts = slots.filter("is_burst").withColumn(
        "strength", F.avg("surprise").over(Window.partitionBy("template_id"))
    )
    strongest = F.max(F.struct("strength", "kind"))["kind"].alias("partner")
    pairs = slots.join(
        bursts.withColumn("slot", nearby_slots).groupBy("slot").agg(strongest), "slot"
    )

    cooccurrences = pairs.groupBy("kind", "is_burst", "partner").agg(
        F.count_distinct("episode").alias("together")
    )
    normal_slot_count = F.max(
        F.when(F.col("is_burst"), 0).otherwise(F.col("usual_slots"))
    )
    totals = slots.groupBy("kind").agg(
        (F.count_distinct("episode") + normal_slot_count).alias("overall")
    )
    is_linked = (2 * F.col("together") >= F.col("overall")) & (
        F.col("is_burst") | (F.col("together") > 1)
    )
    edges = (
        cooccurrences.join(totals, "kind").filter(is_linked).select("kind", "partner")
    )
    return edges.union(bursts.select("kind", "kind")).toDF("src", "dst")
