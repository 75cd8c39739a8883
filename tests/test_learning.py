"""Tests that the models beat their baselines on held-out data and recover known patterns from synthetic rows."""

from __future__ import annotations

import random
import zlib
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweir.learning import attribution, forecast, hosts, incidents, templates
from logweir.plans import learning
from logweir.schemas import INPUT_TABLE_SCHEMAS
from logweir.sources.tables import read_table
from tests import wordings
from tests.compare import assert_rows_equal, collect_rows

START = datetime(2023, 12, 1)
NAMES = [
    first + second
    for first in ("ba", "ke", "lo", "mi", "nu", "ru")
    for second in ("dax", "gri", "plo", "qua")
]
MODELS = [
    learning.predict_host_role,
    learning.predict_missing_ident,
    learning.cluster_hosts,
    learning.forecast_volume,
    learning.mine_templates,
    learning.group_incidents,
]


def make_history_df(spark, events):
    """Build a log history DataFrame from `(seconds, host, ident, message)` tuples."""
    rows = []
    for seconds, host, ident, message in events:
        timestamp = START + timedelta(seconds=seconds)
        rows.append(
            (f"{timestamp:%Y%m%d}", timestamp, None, host, ident, None, None, message)
        )
    return spark.createDataFrame(rows, INPUT_TABLE_SCHEMAS["log_history"])


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.__name__)
def test_empty_input_returns_empty_result(spark, empty_dir, model):
    assert model(spark, empty_dir).collect() == []


def test_role_prediction_beats_majority_baseline_on_held_out_hosts(spark, large_dir):
    result = learning.predict_host_role(spark, large_dir).toPandas()
    assert list(result.held_out) == [
        zlib.crc32(host.encode()) % 5 == 0 for host in result.host
    ]
    held_out = result[result.held_out & result.known_role.notna()]
    majority_role = result[~result.held_out].known_role.mode()[0]
    assert len(held_out) >= 20 and result.predicted_role.notna().all()
    assert (held_out.known_role != held_out.predicted_role).sum() <= (
        held_out.known_role != majority_role
    ).sum() / 4


def test_held_out_roles_do_not_leak_into_training(spark, sample_dir):
    history = read_table(spark, sample_dir, "log_history")
    masked_history = history.withColumn(
        "role", F.when(F.crc32("host") % 5 == 0, "secret").otherwise(F.col("role"))
    )
    expected, actual = (
        hosts.predict_host_role(df).select("host", "predicted_role")
        for df in (history, masked_history)
    )
    assert_rows_equal(actual, collect_rows(expected))
    unlabelled = hosts.predict_host_role(
        history.withColumn("role", F.lit(None).cast("string"))
    )
    assert_rows_equal(unlabelled.select("predicted_role").distinct(), [(None,)])


def test_ident_prediction_beats_majority_baseline_on_later_shards(spark, sample_dir):
    result = learning.predict_missing_ident(spark, sample_dir).toPandas()
    labelled = result[result.ident.notna()]
    assert len(labelled) >= 1000 and result.predicted_ident.notna().all()
    assert (labelled.ident != labelled.predicted_ident).sum() <= (
        labelled.ident != labelled.ident.mode()[0]
    ).sum() / 8
    assert result.groupby("message").predicted_ident.nunique().max() == 1


def test_out_of_vocabulary_message_falls_back_to_most_frequent_ident(spark):
    train_events = [
        (0, "a", "web", "GET page 1"),
        (0, "a", "web", "GET page 2"),
        (0, "a", "db", "slow query 3"),
    ]
    test_events = [
        (0, "a", None, "slow query 77"),
        (0, "a", None, "slow query 77"),
        (86_400, "a", "new", "never seen"),
    ]
    result = attribution.predict_missing_ident(
        make_history_df(spark, train_events + test_events), "20231202"
    )
    assert_rows_equal(
        result, [("slow query 77", None, 2, "db"), ("never seen", "new", 1, "web")]
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_clusters_are_tight_and_distances_exact(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_tight_clusters(
        learning.cluster_hosts(spark, data_dir),
        read_table(spark, data_dir, "log_history"),
    )


def test_clustering_separates_hosts_by_few_informative_idents_among_thousands(spark):
    rng = random.Random(5)
    events = [
        (0, f"host{n}", f"common{ident}", "")
        for n in range(80)
        for ident in rng.sample(range(2500), 500)
    ]
    events += [
        (0, f"host{n}", f"telling{n % 8}", "") for n in range(80) for _ in range(100)
    ]
    history = make_history_df(spark, events)
    clustered = hosts.cluster_hosts(history)
    assert_tight_clusters(clustered, history)
    assert (
        len(
            {
                (int(host[4:]) % 8, cluster)
                for host, cluster in collect_rows(clustered.select("host", "cluster"))
            }
        )
        == 8
    )


def test_hosts_with_identical_profiles_share_a_cluster(spark):
    events = [
        (0, host, ident, "")
        for copies, host in enumerate(NAMES, 1)
        for ident in "ab" * copies
    ]
    assert_rows_equal(
        hosts.cluster_hosts(make_history_df(spark, events))
        .select("cluster", "distance")
        .distinct(),
        [(0, 0.0)],
    )


def assert_tight_clusters(clustered, history):
    result = clustered.toPandas().set_index("host")
    valid_df = history.dropna(subset=["host", "ident", "time_stamp"])
    counts = (
        valid_df.select("host", "ident")
        .toPandas()
        .groupby(["host", "ident"])
        .size()
        .unstack(fill_value=0)
    )
    assert counts.sum(axis=1).to_dict() == result.row_count.to_dict()

    profiles = counts.div(counts.sum(axis=1), axis=0).loc[result.index]
    centroids = profiles.groupby(result.cluster).mean()
    assigned_sq_dist = (
        (profiles.to_numpy() - centroids.loc[result.cluster].to_numpy()) ** 2
    ).sum(axis=1)
    nearest_sq_dist = (
        ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    np.testing.assert_allclose(result.distance, assigned_sq_dist, atol=1e-12)
    assert set(result.cluster) <= set(range(8))
    assert np.mean(assigned_sq_dist <= nearest_sq_dist + 1e-12) >= 0.95
    assert (
        assigned_sq_dist.sum()
        <= 0.7 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_forecast_beats_mean_baseline_without_data_leakage(spark, large_dir):
    history = read_table(spark, large_dir, "log_history")
    train_df = history.where(
        "time_stamp >= '2023-12-01' AND time_stamp < '2023-12-22' AND role IS NOT NULL"
    )
    hourly_means = {
        role: count / (21 * 24)
        for role, count in collect_rows(train_df.groupBy("role").count())
    }
    result = learning.forecast_volume(spark, large_dir)
    hourly = result.toPandas()
    assert len(hourly) == 144 * len(hourly_means) and (hourly.forecast_rows >= 0).all()
    error = (hourly.actual_rows - hourly.forecast_rows).abs().sum()
    assert (
        error <= 0.9 * (hourly.actual_rows - hourly.role.map(hourly_means)).abs().sum()
    )
    train_only_result = forecast.forecast_volume(train_df, START.date(), 21, 6)
    assert_rows_equal(
        train_only_result.drop("actual_rows"), collect_rows(result.drop("actual_rows"))
    )


def test_learned_templates_generalize_to_unseen_messages(spark):
    weights = {
        "feature <*> switched on for <*>": 10,
        "request from <*> was refused today": 100,
        "backup of <*> failed after <*>": 1,
        "queue <*> <*> <*>": 30,
        "<*> <*> delivered <*>": 20,
        "replica is in step": 10,
        "session opened for <*>": 10,
        "session closed for <*>": 10,
    }
    rng = random.Random(7)

    def generate_history(count):
        chosen = rng.choices(list(weights), list(weights.values()), k=count)
        messages = (
            " ".join(
                rng.choice(NAMES) if token == "<*>" else token
                for token in template.split()
            )
            for template in chosen
        )
        return make_history_df(
            spark,
            [
                (0, "a", template, message)
                for template, message in zip(chosen, messages, strict=True)
            ],
        )

    assigned = templates.Templates.learn(generate_history(8000)).assign(
        generate_history(2000)
    )
    assert_rows_equal(
        assigned.select("ident", "template").distinct(),
        zip(weights, weights, strict=True),
    )


def test_recovers_1000_equally_frequent_templates_with_same_length_and_ident(spark):
    rng = random.Random(6)
    expected = [
        (wordings.fill_template(rng, template), template)
        for template in wordings.generate_templates(rng, 1000) * 12
    ]
    mined = templates.mine_templates(
        make_history_df(spark, [(0, "a", "app", message) for message, _ in expected])
    )
    assert_rows_equal(mined.select("message", "template"), expected)


def test_mined_templates_do_not_depend_on_listed_words_limit(spark, monkeypatch):
    rng = random.Random(14)
    events = [
        (0, "a", "app", wordings.fill_template(rng, template))
        for template in wordings.generate_templates(rng, 100) * 12
    ]
    history = make_history_df(spark, events + rng.choices(events, k=300))
    expected = collect_rows(templates.mine_templates(history))
    monkeypatch.setattr("logweir.learning.wordings.LISTED_WORDS", 1)
    assert_rows_equal(templates.mine_templates(history), expected)


def test_templates_of_largest_sample_service_keep_constant_tokens(spark, sample_dir):
    history = read_table(spark, sample_dir, "service_history")
    mined = templates.mine_templates(history).dropna(subset="message").toPandas()
    wildcard_counts = mined[mined.ident == mined.ident.mode()[0]].template.str.count(
        r"<\*>"
    )
    assert (wildcard_counts == 1).mean() >= 0.9 and (
        wildcard_counts <= 1
    ).mean() >= 0.97


def test_saved_rules_assign_one_template_to_variable_length_lists(spark, space):
    rng = random.Random(13)

    def generate_history(lengths):
        list_messages = (
            f"evicted keys {' '.join(rng.choices(NAMES, k=length))}"
            for length in lengths
        )
        other_messages = (
            f"queue {rng.choice(NAMES)} drained by {rng.choice(NAMES)}" for _ in lengths
        )
        return make_history_df(
            spark,
            [(0, "a", "app", message) for message in (*list_messages, *other_messages)],
        )

    model = templates.Templates.learn(
        generate_history([1, 2, 3] * 100 + list(range(4, 40)))
    )
    model.rules.write.parquet(space.path("rules"))
    assigned = templates.Templates(spark.read.parquet(space.path("rules"))).assign(
        generate_history([1, 3, 4, 39, 5000])
    )
    assert_rows_equal(
        assigned.groupBy("template").count(),
        [("evicted keys <...>", 5), ("queue <*> drained by <*>", 5)],
    )


@pytest.mark.parametrize("outline_words", [templates.OUTLINE_WORDS, 1])
def test_masking_out_of_vocabulary_tokens_does_not_change_matches(
    spark, no_broadcasts, monkeypatch, outline_words
):
    monkeypatch.setattr(templates, "OUTLINE_WORDS", outline_words)
    patterns = [
        (["disk", None, None],),
        (["disk", None, "full"],),
        (["disk", "full", None],),
        (["fan", "is", None],),
    ]
    key_columns = {
        "_item": F.xxhash64(F.size("_pattern"), F.lit(0), F.col("_pattern")[0])
    }
    length_rules = spark.range(1).selectExpr(
        "xxhash64(array('disk', 'list')) AS _opening", "3 AS _length"
    )
    rules = spark.createDataFrame(patterns, "_pattern array<string>").withColumns(
        key_columns
    )
    expected = [
        ("disk sda full", "disk <*> full"),
        (" disk  sdb full", "disk <*> full"),
        ("disk full sda", "disk full <*>"),
        ("disk is slow", "disk <*> <*>"),
        ("disk sda slow", "disk <*> <*>"),
        ("disk list sda sdb", "disk <...>"),
        ("fan is slow", "fan is <*>"),
        *(
            (unmatched, unmatched)
            for unmatched in (
                "fan was slow",
                "fan  got loud",
                "disk sda is full",
                "",
                " ",
            )
        ),
        (None, templates.NO_MESSAGE),
    ] * 2
    history = make_history_df(
        spark, [(0, "a", "app", message) for message, _ in expected]
    ).withColumn("length", F.lit(7))
    assigned = templates.Templates(
        rules.unionByName(length_rules, allowMissingColumns=True)
    ).assign(history)
    assert_rows_equal(
        assigned.select("message", "template", "length"),
        ((*pair, 7) for pair in expected),
    )


def test_every_row_gets_a_matching_template(spark, awkward_dir):
    mined = learning.mine_templates(spark, awkward_dir)
    source = read_table(spark, awkward_dir, "log_history").select(mined.columns[:-2])
    assert_rows_equal(mined.select(source.columns), collect_rows(source))
    for message, template in collect_rows(
        mined.select("message", "template").distinct()
    ):
        if template not in (templates.REJECTED_PAYLOAD, templates.NO_MESSAGE):
            tokens, pattern = (
                [token for token in text.split(" ") if token]
                for text in (message, template)
            )
            assert all(
                pattern_token in (token, "<*>")
                for token, pattern_token in zip(tokens, pattern, strict=True)
            )


@pytest.mark.parametrize("further_templates", [0, 500])
def test_finds_root_cause_of_recurring_outages_and_excludes_unrelated_event(
    spark, further_templates
):
    rng = random.Random(8)
    duration_seconds = 3 * 86_400
    outage_starts = (30_000, 120_000, 200_000)
    routine_templates = [
        "served page {} quickly",
        "cache holds {} keys now",
        "clock moved by {} ms since boot",
    ]
    routine_templates += [
        template.replace("<*>", "{}")
        for template in wordings.generate_templates(rng, further_templates)
    ]
    events = [
        (
            rng.randrange(duration_seconds),
            rng.choice(NAMES),
            "app",
            rng.choice(routine_templates).format(rng.randrange(999)),
        )
        for _ in range(12_000)
    ]
    for start in outage_starts:
        events.append(
            (start, "vault", "kernel", f"disk failure at sector {start} of the array")
        )
        for host in NAMES[:12]:
            events.append(
                (
                    start + rng.randint(60, 400),
                    host,
                    "web",
                    "cannot reach the store at all , giving up",
                )
            )
            events.append(
                (start + rng.randint(200, 600), host, "proxy", "backend down")
            )
    events.append(
        (
            outage_starts[0] - 10,
            "desk",
            "app",
            "someone plugged in a new keyboard by pure chance this morning",
        )
    )

    result = incidents.group_incidents(make_history_df(spark, events))
    root_causes = result.where("is_first_cause").select("started_at", "first_host")
    assert_rows_equal(
        root_causes,
        ((START + timedelta(seconds=start), "vault") for start in outage_starts),
    )
    incident_idents = result.groupBy("incident_id").agg(
        F.concat_ws(" ", F.sort_array(F.collect_list("first_ident")))
    )
    assert_rows_equal(incident_idents.drop("incident_id"), [("kernel proxy web",)] * 3)


def test_incidents_cover_sample_outages_while_flagging_few_rows(spark, sample_dir):
    result = learning.group_incidents(spark, sample_dir).toPandas()
    history = read_table(spark, sample_dir, "log_history")
    outage_row_count = history.where(
        F.col("message").startswith("ERROR cannot reach")
    ).count()
    assert (
        result[result.template.str.startswith("ERROR cannot reach")].row_count.sum()
        >= 0.8 * outage_row_count
        > 0
    )
    assert result.row_count.sum() <= 0.05 * history.count()


def test_concurrent_faults_with_shared_templates_form_separate_incidents(spark):
    rng = random.Random(9)
    fault_starts = {"db": (20_000, 90_000, 200_000), "dns": (50_000, 140_000, 200_030)}
    events = [
        (rng.randrange(250_000), rng.choice(NAMES), "app", f"served page {n} quickly")
        for n in range(9000)
    ]
    for fault, starts in fault_starts.items():
        for start in starts:
            events += [
                (start + 10 * n, "vault", fault, "lost the quorum") for n in range(4)
            ]
            events += [
                (start + rng.randint(60, 400), host, f"{fault}-user", "call timed out")
                for host in NAMES[:9]
            ]
    result = incidents.group_incidents(make_history_df(spark, events), by_service=True)
    idents = F.concat_ws(
        " ",
        F.sort_array(F.collect_list(F.struct("first_seen", "first_ident")))[
            "first_ident"
        ],
    )
    expected = (
        (START + timedelta(seconds=offset), f"{fault} {fault}-user")
        for fault in fault_starts
        for offset in fault_starts[fault]
    )
    assert_rows_equal(
        result.groupBy("incident_id", "started_at").agg(idents).drop("incident_id"),
        expected,
    )
