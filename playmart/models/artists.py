"""Entity resolution for artist ids, and detection of artist communities with shared listeners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playmart.operators.communities import find_communities
from playmart.operators.graphs import connected_components
from playmart.operators.joins import skew_join
from playmart.operators.relational import count_per_key
from playmart.warehouse import materialize


def resolve_artist_identities(catalogue: DataFrame) -> DataFrame:
    """Group artist ids transitively linked by shared names, returning each id's group and group size.

    Names are lowercased and trimmed before matching. Each id is linked only to the smallest id with
    the same name, which gives the same connected components as linking all pairs.
    """
    artist_records = catalogue.filter("artist_id IS NOT NULL")
    names = artist_records.selectExpr(
        "artist_id AS src", "trim(lower(artist_name)) AS name"
    )
    names = names.filter("name <> ''")
    min_ids = names.groupBy("name").agg(expr("min(src) AS dst"))
    components = connected_components(
        skew_join(names.distinct(), min_ids, "name", spread_by="src")
    )
    groups = materialize(
        artist_records.selectExpr("artist_id AS node")
        .distinct()
        .join(components, "node", "left")
        .selectExpr("node AS artist_id", "coalesce(component, node) AS group_id")
    )
    group_sizes = count_per_key(groups, ["group_id"], "group_size")
    groups_with_size = skew_join(groups, group_sizes, "group_id", spread_by="artist_id")
    return groups_with_size.select("artist_id", "group_id", "group_size")


def detect_artist_communities(songplays: DataFrame) -> DataFrame:
    """Assign each played artist to a community, as a proxy for the genre that the catalogue lacks.

    The graph is bipartite between artists and sessions, so it is linear in the number of plays rather
    than quadratic in session length. A community is a set of artists and sessions with more internal
    edges than their degrees predict, and takes the id of its most played artist. An artist that
    shares no session with another forms a singleton community.
    """
    artist_plays = songplays.filter("artist_id IS NOT NULL").selectExpr(
        "*", "'artist ' || artist_id AS node"
    )
    edges = artist_plays.selectExpr(
        "node AS src", "'session ' || session_id AS dst", "1L AS weight"
    ).distinct()
    play_counts = count_per_key(artist_plays, ["node", "artist_id"], "plays")
    members = materialize(play_counts.join(find_communities(edges), "node"))
    communities = members.groupBy("community").agg(
        expr("min((-plays, artist_id)).artist_id AS community_id"),
        expr("count(*) AS community_size"),
    )
    labelled_members = skew_join(
        members, communities, "community", spread_by="artist_id"
    )
    return labelled_members.select(
        "artist_id", "community_id", "community_size", "plays"
    )
