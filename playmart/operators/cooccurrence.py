"""Exact co-occurrence counts for item pairs that share multiple baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playmart.operators.joins import sample_keys, skew_join
from playmart.operators.relational import count_per_key, top_k_per_key
from playmart.session import get_shuffle_partitions
from playmart.warehouse import materialize


def find_frequent_pairs(
    memberships: DataFrame, min_support: int, tile: int = 256
) -> DataFrame:
    """Return all item pairs that co-occur in at least `min_support` baskets.

    Takes non-null ``basket`` and ``item`` columns. Returns ``item_a`` < ``item_b``, their ``shared``
    basket count, and each item's total basket count as ``baskets_a`` and ``baskets_b``.

    Generating all pairs in a basket is quadratic in its size, so this uses prefix filtering (Bayardo,
    Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007). Each item's prefix excludes its
    `min_support` - 1 largest baskets, since a frequent pair must also co-occur in another basket. The
    largest baskets therefore generate no candidates. They are only probed to complete the counts of
    candidates found elsewhere.

    Args:
        tile: Approximate number of items per basket that one task pairs up. Larger baskets are tiled.
    """
    basket_items = materialize(memberships.select("basket", "item").distinct())
    basket_sizes = count_per_key(basket_items, ["basket"], "size")
    ranked = skew_join(
        basket_items, basket_sizes, "basket", spread_by="item"
    ).selectExpr("*", "struct(size, basket) AS rank")
    largest_baskets = top_k_per_key(ranked, ["item"], "rank", min_support, tie_break=[])
    items = largest_baskets.groupBy("item").agg(
        expr(f"max(if(place = {min_support}, rank, NULL)) AS last_entered"),
        *(
            expr(f"max(if(place = {n}, basket, NULL)) AS out_{n}")
            for n in range(1, min_support)
        ),
    )
    items = items.join(count_per_key(basket_items, ["item"], "baskets"), "item")
    prefixes = skew_join(ranked, items, "item", "inner", spread_by="basket").filter(
        "rank <= last_entered"
    )
    pairs = _count_candidate_pairs(materialize(prefixes), min_support, tile)

    # Probe the smallest excluded basket first, since it prunes most of the pairs that need all of them.
    for n in reversed(range(1, min_support)):
        join_keys = [f"out_{n}", "partner"]
        pairs = materialize(pairs)
        partner_lookup = basket_items.selectExpr(
            f"basket AS out_{n}", "item AS partner", "1 AS there"
        )
        probed = skew_join(
            pairs,
            partner_lookup,
            join_keys,
            spread_by="item",
            keys_from=sample_keys(pairs, join_keys),
        )
        updated_counts = probed.withColumn(
            "shared", expr("shared + coalesce(there, 0)")
        ).drop("there", join_keys[0])
        pairs = updated_counts.filter(f"shared + {n - 1} >= {min_support}")
    return pairs.selectExpr(
        "least(item, partner) AS item_a",
        "greatest(item, partner) AS item_b",
        "shared",
        "if(item < partner, baskets, partner_baskets) AS baskets_a",
        "if(item < partner, partner_baskets, baskets) AS baskets_b",
    )


def _count_candidate_pairs(
    prefixes: DataFrame, min_support: int, tile: int
) -> DataFrame:
    """Count, for each candidate pair, the baskets that are in both items' prefixes.

    ``item`` is the one whose prefix ends first, so any shared basket not counted here is one of
    its excluded baskets.
    """
    tiles_per_side_sql = f"ceil(size / {tile})"
    tile_index_sql = f"pmod(hash(item), {tiles_per_side_sql})"
    all_indices_sql = f"explode(sequence(0, {tiles_per_side_sql} - 1))"
    items = prefixes.selectExpr(
        "*", f"{tile_index_sql} AS down", f"{all_indices_sql} AS across"
    )
    partners = prefixes.selectExpr(
        "basket",
        f"{all_indices_sql} AS down",
        f"{tile_index_sql} AS across",
        "item AS partner",
        "baskets AS partner_baskets",
        "last_entered AS partner_last",
    )
    tile_keys = ["basket", "down", "across"]
    excluded_basket_cols = [f"out_{n}" for n in range(1, min_support)]
    candidates = (
        items.repartition(get_shuffle_partitions(prefixes.sparkSession), *tile_keys)
        .join(partners, tile_keys)
        .filter(
            "last_entered < partner_last OR (last_entered = partner_last AND item < partner)"
        )
    )
    return count_per_key(
        candidates,
        ["item", "partner", "baskets", "partner_baskets", *excluded_basket_cols],
        "shared",
    )
