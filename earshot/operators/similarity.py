"""Item-item collaborative filtering based on the cosine similarity of artist ratings.

Neighbours need at least two shared listeners, so they still share one after each artist's most
active listener is excluded. Pairs are generated from the remaining cells, and one lookup per pair
restores the excluded contribution. The largest account, which would otherwise dominate the
self-join, therefore generates no pairs.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, xxhash64

from earshot.operators.bitmaps import filter_by_bitmap
from earshot.operators.joins import join_dimensions, is_hot_key
from earshot.operators.ranking import number_rows, top_n_per_group
from earshot.session import run_concurrently, get_shuffle_partitions
from earshot.sources.workspace import materialize

DEFAULT_NEIGHBOURS = 10
# Similarities equal to this many decimals are ties.
DECIMALS = 9
# The self-join is salted on a pair's first artist, with about this many artists per user slice.
ARTISTS_PER_SLICE = 256
# Number of cells whose contributions one task can aggregate and rank in memory.
CELLS_PER_TASK = 150_000


def similar_artists(cells: DataFrame, n: int = DEFAULT_NEIGHBOURS) -> DataFrame:
    """Find each artist's ``n`` nearest neighbours by cosine similarity of positive ratings.

    Returns ``artist``, ``place``, ``similar_artist``, ``n_shared`` and ``similarity``. Ties are
    broken by artist name.
    """
    cells = materialize(cells.filter("rating > 0"))
    n_cells = count("*").alias("n_cells")
    rating_norm = expr("sqrt(sum(rating * rating)) AS length")
    eligible_artists = (
        cells.groupBy("artist")
        .agg(n_cells, rating_norm)
        .filter("n_cells > 1")
        .drop("n_cells")
    )
    eligible_users = cells.groupBy("user_id").agg(n_cells).filter("n_cells > 1")
    artists, users = run_concurrently(
        cells.sparkSession,
        partial(number_rows, eligible_artists, ["artist"], "a"),
        partial(number_rows, eligible_users, ["n_cells", "user_id"], "user"),
    )
    indexed_cells = join_dimensions(
        cells, {"user_id": users, "artist": artists}, "inner"
    )
    pairs = _compute_pair_similarities(
        materialize(indexed_cells.drop("artist", "user_id"))
    ).filter("n_shared > 1")

    symmetric_pairs = pairs.selectExpr(
        "stack(2, a, b, b, a) AS (a, b)", "n_shared", "similarity"
    )
    order = [F.round("similarity", DECIMALS).desc(), "b"]
    neighbours = materialize(top_n_per_group(symmetric_pairs, ["a"], order, n))
    names = artists.select("a", "artist")
    with_names = join_dimensions(
        neighbours, {"a": names, "b": names.toDF("b", "similar_artist")}
    )
    return with_names.select(
        "artist", "place", "similar_artist", "n_shared", "similarity"
    )


def recommend_neighbours(cells: DataFrame, neighbours: DataFrame, n: int) -> DataFrame:
    """Recommend ``n`` unheard artists to each user in the stored ``cells`` by item similarity.

    Every artist that a user rates above 0 contributes rating times similarity to each of its
    ``neighbours``. Returns ``user_id``, ``slot``, ``artist``, the summed ``score``, ``n_sources``,
    and the top contributing artist as ``because_of``. All ties are broken by artist name.

    Each cell is shuffled by user once, with its artist's neighbours as a single array.
    Contributions are then exploded, aggregated and ranked within the partition. They are only
    shuffled for hot users large enough to fill a task.
    """
    neighbour_lists = neighbours.groupBy("artist").agg(
        expr("collect_list(struct(similar_artist, similarity)) AS nearest")
    )
    sources = join_dimensions(cells, {"artist": neighbour_lists})
    is_hot_user = is_hot_key(cells, "user_id")
    n_partitions = max(
        get_shuffle_partitions(cells.sparkSession), cells.count() // CELLS_PER_TASK
    )
    if is_hot_user is None:
        return _rank_candidates(sources.repartition(n_partitions, "user_id"), n)
    by_user = sources.filter(~is_hot_user).repartition(n_partitions, "user_id")
    return _rank_candidates(by_user, n).union(
        _rank_candidates(sources.filter(is_hot_user), n)
    )


def _rank_candidates(sources: DataFrame, n: int) -> DataFrame:
    """Build top-``n`` lists from all of each user's cells, joined to their ``nearest`` artists."""
    # Each cell also emits its own artist with a null similarity to mark it as heard.
    heard_marker = (
        "array(named_struct('similar_artist', artist, 'similarity', double(NULL)))"
    )
    candidates_expr = f"coalesce(concat(if(rating > 0, nearest, NULL), {heard_marker}), {heard_marker})"
    contributions = sources.selectExpr(
        "user_id",
        "artist AS source",
        "rating",
        f"inline({candidates_expr}) AS (candidate, similarity)",
    )
    scored = contributions.groupBy("user_id", col("candidate").alias("artist")).agg(
        expr("sum(rating * similarity) AS score"),
        expr("count(*) AS n_sources"),
        expr(
            f"min(struct(-round(rating * similarity, {DECIMALS}), source)).source because_of"
        ),
        expr("bool_or(similarity IS NULL) AS is_heard"),
    )
    unheard = scored.filter("NOT is_heard").drop("is_heard")
    order = [F.round("score", DECIMALS).desc(), "artist"]
    return top_n_per_group(unheard, ["user_id"], order, n, "slot")


def _compute_pair_similarities(cells: DataFrame) -> DataFrame:
    """Compute ``n_shared`` and ``similarity`` for pairs of artists ``a`` and ``b``.

    Users must be indexed by ascending cell count. Each pair appears once, and pairs with only one
    shared listener may be omitted.
    """
    most_active_users = cells.groupBy("a").agg(
        F.max("user").alias("last_user"), max_by("rating", "user").alias("last_rating")
    )
    remaining_cells = materialize(
        join_dimensions(cells, {"a": most_active_users}).filter("user < last_user")
    )
    n_slices = f"ceil(n_cells / {ARTISTS_PER_SLICE})"

    def salt_cells(alias: str, salt_expr: str) -> DataFrame:
        cell_struct = (
            f"struct(a AS id, rating, length, last_user, last_rating) AS {alias}"
        )
        salted = remaining_cells.selectExpr(
            "user", f"{salt_expr} AS slice", cell_struct
        )
        return salted.repartition(
            get_shuffle_partitions(cells.sparkSession), "user", "slice"
        )

    # Of the two excluded listeners, only the less active one can have heard both artists.
    if_x_less_active = "if(x.last_user <= y.last_user, {}, {})"
    pair_stats = materialize(
        salt_cells("x", f"pmod(a, {n_slices})")
        .join(
            salt_cells("y", f"explode(sequence(0, {n_slices} - 1))"), ["user", "slice"]
        )
        .filter("x.id < y.id")
        .groupBy(
            expr(f"{if_x_less_active.format('y.id', 'x.id')} AS a"),
            expr(f"{if_x_less_active.format('x.id', 'y.id')} AS b"),
        )
        .agg(
            expr("count(*) AS n_shared"),
            expr("sum(x.rating * y.rating) AS product"),
            expr("max(x.length * y.length) AS lengths"),
            expr("max(least(x.last_user, y.last_user)) AS user"),
            expr(
                f"max({if_x_less_active.format('x.last_rating', 'y.last_rating')}) AS last_rating"
            ),
            expr("max(if(x.last_user = y.last_user, y.last_rating, NULL)) AS rating"),
        )
    )
    # No lookup is needed if both artists excluded the same listener. Most other pairs co-occur only
    # once, and a bitmap filter drops those for which a lookup cannot find a second listener.
    resolved = pair_stats.filter("rating IS NOT NULL")
    unresolved = pair_stats.filter("rating IS NULL").drop("rating")
    cell_hash = xxhash64("a", "user")
    bitmap_matches = filter_by_bitmap(
        unresolved.filter("n_shared = 1"), cell_hash, remaining_cells.select(cell_hash)
    )
    lookup_pairs = unresolved.filter("n_shared > 1").unionByName(bitmap_matches)
    lookup_results = lookup_pairs.join(
        remaining_cells.select("a", "user", "rating"), ["a", "user"], "left"
    )
    return resolved.unionByName(lookup_results).selectExpr(
        "a",
        "b",
        "n_shared + int(rating IS NOT NULL) AS n_shared",
        "(product + coalesce(last_rating * rating, 0)) / lengths AS similarity",
    )
