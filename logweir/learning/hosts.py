"""Role prediction, clustering and anomaly scoring based on each host's distribution of log rows by service."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir.functions.aggregates import most_frequent
from logweir.learning.naive_bayes import NaiveBayes
from logweir.operators.filters import filter_not_null
from logweir.operators.joins import lookup_join
from logweir.operators.ordered import add_running_aggregate
from logweir.scratch import materialize, materialize_counting, new_scratch_path

# A single k-means run may place two centroids in the same group of hosts, so keep the best of several runs.
CLUSTER_ATTEMPTS = 4

_IDENT_BLOCKS = 1024


def predict_host_role(history: DataFrame, hold_out_one_in: int = 5) -> DataFrame:
    """Return each host's `known_role` and a `predicted_role` based only on its ident counts.

    Hosts marked `held_out`, selected by a hostname checksum, are excluded from training so accuracy can be measured.
    """
    counts = materialize(
        _filter_service_rows(history).groupBy("host", "ident", "role").count()
    )
    role_counts = counts.groupBy("host", "role").agg(F.sum("count").alias("count"))
    hosts = role_counts.groupBy("host").agg(most_frequent("role").alias("known_role"))
    hosts = materialize(
        hosts.withColumn("held_out", F.crc32("host") % hold_out_one_in == 0)
    )
    training_hosts = hosts.filter(F.col("known_role").isNotNull() & ~F.col("held_out"))

    # Log-scale the counts: services log in bursts, so each additional row from a service is less informative.
    weights = counts.groupBy("host", "ident").agg(F.log1p(F.sum("count")))
    features = weights.toDF("item", "feature", "weight")
    labels = training_hosts.select("host", "known_role").toDF("item", "label")
    model = NaiveBayes.train(features.join(labels, "item"))
    fallback_role = (
        training_hosts.groupBy("known_role")
        .count()
        .agg(most_frequent("known_role"))
        .scalar()
    )
    predicted = hosts.join(
        model.predict(features).withColumnRenamed("item", "host"), "host", "left"
    )
    return predicted.select(
        *hosts.columns, F.coalesce("label", fallback_role).alias("predicted_role")
    )


def cluster_hosts(history: DataFrame, clusters: int = 8, seed: int = 0) -> DataFrame:
    """Cluster hosts with k-means on their profiles (each ident's share of the host's rows).

    `distance` is the squared distance from a host's profile to its cluster centroid. Larger values mean
    the host is less similar to the rest of its cluster.
    """
    counts = materialize(_filter_service_rows(history).groupBy("host", "ident").count())
    hosts = materialize(_assign_clusters(counts, clusters, seed))
    shares = counts.join(hosts, "host").withColumn(
        "share", F.col("count") / F.col("row_count")
    )
    share_sums = shares.groupBy("cluster", "ident").agg(F.sum("share").alias("sum"))
    cluster_sizes = hosts.groupBy("cluster").agg(F.count("*").alias("size"))
    centroids = materialize(
        share_sums.join(cluster_sizes, "cluster").withColumn(
            "mean", F.col("sum") / F.col("size")
        )
    )
    norms = centroids.groupBy("cluster").agg(F.sum(F.col("mean") ** 2).alias("norm"))
    # |profile - mean|^2 = |mean|^2 + the sum, over the host's own idents, of share * (share - 2 * mean).
    host_terms = F.sum(F.col("share") * (F.col("share") - 2 * F.col("mean"))).alias(
        "own_terms"
    )
    distance_terms = (
        shares.join(centroids, ["cluster", "ident"])
        .groupBy(*hosts.columns)
        .agg(host_terms)
        .join(norms, "cluster")
    )
    distance = F.greatest(F.col("norm") + F.col("own_terms"), F.lit(0.0))
    return distance_terms.select(*hosts.columns, distance.alias("distance"))


def score_unusual_host_days(history: DataFrame, first_scored_shard: str) -> DataFrame:
    """Score each host's shards from `first_scored_shard` onwards against its role's earlier ident distribution.

    The anomaly score, `surprise`, is the mean negative log-probability of the rows' idents. Add-one smoothing
    reserves probability mass for one unseen ident.
    """
    rows = filter_not_null(history, "host", "role", "ident")
    is_scored = F.col("shard") >= first_scored_shard
    baseline_counts = materialize(
        rows.filter(~is_scored).groupBy("role", "ident").agg(F.count("*").alias("seen"))
    )
    role_totals = baseline_counts.groupBy("role").agg(F.sum("seen").alias("role_total"))
    vocabulary_size = baseline_counts.select("ident").distinct().count()

    counts = rows.filter(is_scored).groupBy("shard", "host", "role", "ident").count()
    with_baseline = lookup_join(
        lookup_join(counts, baseline_counts, ["role", "ident"]), role_totals, ["role"]
    )
    with_baseline = with_baseline.fillna(0, ["seen", "role_total"])
    probability = (F.col("seen") + 1) / (F.col("role_total") + vocabulary_size + 1)
    return with_baseline.groupBy("shard", "host", "role").agg(
        F.sum("count").alias("row_count"),
        (F.sum(-F.col("count") * F.log(probability)) / F.sum("count")).alias(
            "surprise"
        ),
    )


def _filter_service_rows(history: DataFrame) -> DataFrame:
    return filter_not_null(history, "host", "ident", "time_stamp")


def _assign_clusters(counts: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Return `host, row_count, cluster` from rows of `host, ident, count`."""
    profiles = _build_host_profiles(counts)
    profile_hashes = [
        row.profile
        for row in profiles.select("profile")
        .distinct()
        .orderBy("profile")
        .take(clusters + 1)
    ]
    if len(profile_hashes) <= clusters:
        cluster_id = (
            F.array_position(
                F.lit(profile_hashes).cast("array<bigint>"), F.col("profile")
            )
            - 1
        )
        return profiles.select(
            "host", "row_count", cluster_id.cast("int").alias("cluster")
        )
    k_means = KMeans(k=clusters, maxIter=100, tol=1e-6, predictionCol="cluster")
    candidate_models = (
        k_means.setSeed(seed + attempt).fit(profiles)
        for attempt in range(CLUSTER_ATTEMPTS)
    )
    model = min(candidate_models, key=lambda candidate: candidate.summary.trainingCost)
    return model.transform(profiles).select("host", "row_count", "cluster")


def _build_host_profiles(counts: DataFrame) -> DataFrame:
    """Return `host`, `row_count`, a sparse `features` vector with one dimension per ident, and its hash, `profile`."""
    idents = counts.select("ident", F.lit(1).alias("one")).distinct()
    block = F.pmod(F.xxhash64("ident"), F.lit(_IDENT_BLOCKS))
    numbered = add_running_aggregate(
        idents, [], F.col("ident"), block, "one", F.sum, "axis"
    )
    ident_indices, num_features = materialize_counting(
        numbered.selectExpr("ident", "INT(axis - 1) AS axis")
    )
    entries = F.sort_array(F.collect_list(F.struct("axis", "count"))).alias("entries")
    hosts = (
        lookup_join(counts, ident_indices, ["ident"])
        .groupBy("host")
        .agg(F.sum("count").alias("row_count"), entries)
    )
    shares = F.transform("entries.count", lambda count: count / F.col("row_count"))
    # No built-in function creates sparse vectors, so write Spark ML's underlying struct and read it back as VectorUDT.
    vector_values = (
        F.lit(0).cast("byte"),
        F.lit(num_features),
        F.col("entries.axis"),
        shares,
    )
    fields = zip(VectorUDT.sqlType().names, vector_values, strict=True)
    vectors = hosts.select(
        "host",
        "row_count",
        F.struct(*(value.alias(name) for name, value in fields)).alias("features"),
    )
    spark = counts.sparkSession
    path = new_scratch_path(counts.sparkSession, "profiles")
    vectors.withColumn("profile", F.xxhash64("features")).sortWithinPartitions(
        "host"
    ).write.parquet(path)
    schema = StructType.fromDDL("host STRING, row_count BIGINT, profile BIGINT").add(
        "features", VectorUDT()
    )
    return spark.read.schema(schema).parquet(path)
