"""Playing style similarity and clustering based on VPIP, PFR and aggression."""

import itertools

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from feltmill.analytics.frequencies import player_frequencies
from feltmill.functions.sql import add_columns, named, struct
from feltmill.model.events import build_ordered_events
from feltmill.operators.joins import lookup_join
from feltmill.operators.neighbours import find_nearest_neighbours
from feltmill.sources.scratch import materialize

STYLE_FEATURES = ("vpip_rate", "pfr_rate", "aggression")

# Below this sample size, rates reflect the cards dealt more than the player's style.
MIN_HANDS = 20


def style_points(rows: DataFrame) -> DataFrame:
    """Return the hand count and :data:`STYLE_FEATURES` of each player with at least :data:`MIN_HANDS` hands."""
    players = player_frequencies(build_ordered_events(rows))
    return players.filter(f"hands >= {MIN_HANDS}").select(
        "player", "hands", *STYLE_FEATURES
    )


def similar_players(points: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Find the exact nearest neighbours of each player in :func:`style_points`."""
    return find_nearest_neighbours(points, "player", STYLE_FEATURES, num_neighbours)


def style_clusters(
    points: DataFrame, num_styles: int = 4
) -> tuple[DataFrame, DataFrame]:
    """Cluster :func:`style_points` with k-means. Return the players with their ``style``, and each
    style's size and mean rates. Styles are numbered by ascending mean VPIP (tightest to loosest).
    """
    points = materialize(points)
    clustered = _with_cluster(points, num_styles)
    means = clustered.groupBy("cluster").agg(
        *named(
            players="count(*)",
            **{feature: f"avg({feature})" for feature in STYLE_FEATURES},
        )
    )
    sorted_means = means.agg(
        *named(
            means=f"sort_array(collect_list({struct(*STYLE_FEATURES, 'cluster', 'players')}))"
        )
    )
    profiles = materialize(
        sorted_means.selectExpr("posexplode(means) AS (style, mean)").select(
            "style", "mean.*"
        )
    )
    players = lookup_join(
        clustered, profiles.select("cluster", "style"), ["cluster"], size=num_styles
    )
    return players.select(*points.columns, "style"), profiles.select(
        "style", "players", *STYLE_FEATURES
    )


def _with_cluster(points: DataFrame, num_clusters: int) -> DataFrame:
    if points.select(*STYLE_FEATURES).distinct().count() <= num_clusters:
        return add_columns(points, cluster=struct(*STYLE_FEATURES))
    vectors = VectorAssembler(
        inputCols=list(STYLE_FEATURES), outputCol="features"
    ).transform(points)
    # With very few points, initialization can leave a cluster empty; retry with another seed.
    for seed in itertools.count():
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=100, predictionCol="cluster"
        ).fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(vectors)
