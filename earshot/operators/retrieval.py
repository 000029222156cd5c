"""Top-N retrieval of unheard artists, without scoring every user-artist pair.

A prediction is bounded by the product of the two vector norms (Teflioudi, Gemulla and Mykytiuk,
2015), so the catalog is partitioned into *pages* of bounded size, largest norms first. The first
page is broadcast and is the only one most users need. The remaining artists are bucketed into bands
of similar norm, and ordered by direction within each band using a tree of :mod:`cones`. A user is
shuffled only to pages that pass both the norm and the angle bound. Within a page, exact search also
prunes by angle, while approximate search probes only the sectors in the user's direction.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    bround,
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    floor,
    least,
    lit,
    log,
    try_divide,
    when,
    xxhash64,
)

from earshot.functions.vectors import norm
from earshot.operators.cones import (
    CONE_SCHEMA,
    fit_leaves,
    measure_cones,
    find_nearest_leaves,
    find_candidate_pages,
    sample_size,
)
from earshot.operators.factors import FactorModel, to_numpy
from earshot.operators.joins import join_dimensions, narrow_to
from earshot.operators.pages import PICKS, ArtistPage, tie_tolerance
from earshot.operators.ranking import number_rows, top_n_per_group
from earshot.operators.sectors import SectorPage, assign_sectors, compute_principal_axes
from earshot.session import run_concurrently
from earshot.sources.outputs import Release
from earshot.sources.tables import create_literal_df
from earshot.sources.workspace import (
    broadcast_if_small,
    checkpoint_and_collect_if_small,
    materialize,
)

LIST_LENGTH = 10

PAGE_SIZE = 65_536
USERS_PER_TASK = 50_000
# Norms within a band differ by at most this factor. The last band holds all smaller norms.
BAND_RATIO, LAST_BAND = 1.03, 31

# An index is fitted on this many users and tuned to this recall against their exact top N.
SAMPLE_USERS = 512
RECALL = 0.96

PageReader = Callable[[pa.Table], ArtistPage]


@dataclass(frozen=True)
class ArtistCatalog:
    """A model's ``artists``, each assigned to a ``page``.

    Attributes:
        cones: bounding cones for all pages but the first. There is at most one per page plus one
            per leaf in each band, so a billion artists need fewer than 150,000.
        only_page: all artists, if they fit in one page and have already been collected.
    """

    artists: DataFrame
    cones: DataFrame
    n_pages: int
    only_page: pa.Table | None = None

    @classmethod
    def of(cls, model: FactorModel) -> ArtistCatalog:
        artists = model.artists.selectExpr("artist", "factors", "0 AS page")
        head = artists.limit(PAGE_SIZE + 1).toArrow()
        if len(head) <= PAGE_SIZE:
            return cls(
                artists,
                create_literal_df(artists.sparkSession, [], CONE_SCHEMA),
                1,
                head,
            )
        with_norms = artists.withColumn("length", norm("factors", model.rank))
        by_norm = number_rows(with_norms, [desc("length"), "artist"], "position")
        is_after_first_page = col("position") >= PAGE_SIZE
        n_remaining, max_norm = (
            by_norm.filter(is_after_first_page).agg(count("*"), F.max("length")).first()
        )
        n_pages = 1 + math.ceil(n_remaining / PAGE_SIZE)
        stride = math.ceil(n_pages * PAGE_SIZE / sample_size(n_pages))
        sample = (
            by_norm.filter(col("position") % stride == 0).toArrow().sort_by("position")
        )
        leaves = fit_leaves(to_numpy(sample["factors"]))

        @arrow_udf("bigint")
        def assign_leaf(vectors: pa.Array) -> pa.Array:
            return pa.array(find_nearest_leaves(to_numpy(vectors), leaves))

        raw_band = floor(log(BAND_RATIO, try_divide(lit(max_norm), "length")))
        band = when(is_after_first_page, least(raw_band, lit(LAST_BAND))).otherwise(-1)
        bucketed = by_norm.withColumns({"band": band, "leaf": assign_leaf("factors")})
        numbered = number_rows(bucketed, ["band", "leaf", "position"], "place")
        paged = numbered.withColumn("page", expr(f"int(place div {PAGE_SIZE})"))
        cones = _group_by_page(paged.filter("page > 0"), n_pages).applyInArrow(
            measure_cones, CONE_SCHEMA
        )
        return cls(paged.select(artists.columns), materialize(cones), n_pages)


@dataclass(frozen=True)
class ArtistIndex:
    """A catalog with a ``sector`` per artist, valid until the artist factors change.

    Attributes:
        axes: the principal axes of the user vectors, used to cluster artists into sectors.
        reach: controls how many sectors a search probes; see :class:`SectorPage`.
    """

    catalog: ArtistCatalog
    axes: np.ndarray
    reach: float

    @classmethod
    def build(
        cls,
        model: FactorModel,
        cells: DataFrame,
        n: int = LIST_LENGTH,
        recall: float = RECALL,
    ) -> ArtistIndex:
        """Index all artists and tune ``reach`` to the target ``recall`` against exact search.

        Axes and reach are fitted on ``SAMPLE_USERS`` users, sampled by a hash of their id.
        """
        sample = checkpoint_and_collect_if_small(
            model.users.orderBy(xxhash64("user_id"), "user_id").limit(SAMPLE_USERS)
        )
        user_factors = dict(sample.select("user_id", "factors").collect())
        axes = compute_principal_axes(
            np.reshape(
                [user_factors[user] for user in sorted(user_factors)], (-1, model.rank)
            )
        )

        def cluster_page(page: pa.Table) -> pa.Table:
            page = page.sort_by("artist")
            return page.append_column(
                "sector", [assign_sectors(to_numpy(page["factors"]), axes)]
            )

        catalog = ArtistCatalog.of(model)
        sample_cells = narrow_to(cells, sample, "user_id")
        schema = "artist string, factors array<double>, page int, sector int"
        clustered = _group_by_page(catalog.artists, catalog.n_pages).applyInArrow(
            cluster_page, schema
        )
        artists, exact_recs = run_concurrently(
            cells.sparkSession,
            lambda: materialize(clustered),
            lambda: sorted(
                _search_catalog(catalog, sample, sample_cells, n, ArtistPage).collect()
            ),
        )
        min_scores = {rec.user_id: rec.prediction for rec in exact_recs}
        rows = [
            {"artist": a, "factors": user_factors[u], "floor": min_scores[u]}
            for u, _, a, _ in exact_recs
        ]
        ground_truth = pa.Table.from_pylist(rows)
        index = cls(
            ArtistCatalog(artists, catalog.cones, catalog.n_pages), axes, reach=0.0
        )
        if not exact_recs:
            return index

        def compute_required_reach(page: pa.Table) -> pa.Table:
            return pa.table(
                {"reach": SectorPage(page, axes, 0.0).reach_needed(ground_truth)}
            )

        required = (
            _group_by_page(artists, catalog.n_pages)
            .applyInArrow(compute_required_reach, "reach double")
            .toArrow()
        )
        return replace(
            index, reach=float(np.quantile(required["reach"], recall, method="higher"))
        )

    def save(self, release: Release) -> ArtistIndex:
        """Write ``artist_index`` and ``artist_cones``, and return the reloaded index."""
        release.write("artist_index", self.catalog.artists)
        release.write("artist_cones", self.catalog.cones)
        release.notes["n_pages"] = self.catalog.n_pages
        release.notes.update(axes=self.axes.tolist(), reach=self.reach)
        return self.load(release)

    @classmethod
    def load(cls, release: Release) -> ArtistIndex:
        """Load an index written by :meth:`save`."""
        artists = release.read("artist_index")
        cones = release.read("artist_cones")
        catalog = ArtistCatalog(artists, cones, release.notes["n_pages"])
        return cls(catalog, np.array(release.notes["axes"]), release.notes["reach"])

    def recommend(
        self, users: DataFrame, cells: DataFrame, n: int = LIST_LENGTH
    ) -> DataFrame:
        """Approximate :func:`recommend_unheard` using the index.

        Lists are full length and predictions are exact, but the selected artists may differ.
        """
        read_page = partial(SectorPage, axes=self.axes, reach=self.reach)
        return _search_catalog(self.catalog, users, cells, n, read_page)


def recommend_unheard(
    model: FactorModel,
    cells: DataFrame,
    n: int = LIST_LENGTH,
    decimals: int | None = None,
) -> DataFrame:
    """Return the model's top ``n`` artists for each user, excluding pairs in ``cells``.

    Returns ``user_id``, ``slot``, ``artist`` and ``prediction``. Ties are broken by artist name. If
    ``decimals`` is set, predictions equal to that many decimals count as ties.
    """
    read_page = partial(ArtistPage, decimals=decimals)
    return _search_catalog(
        ArtistCatalog.of(model), model.users, cells, n, read_page, decimals
    )


def merge_top_lists(
    candidates: DataFrame, n: int, decimals: int | None = None
) -> DataFrame:
    """Merge each user's disjoint candidate lists into a single top-``n`` list."""
    score = col("prediction") if decimals is None else bround("prediction", decimals)
    return top_n_per_group(
        candidates.drop("slot"), ["user_id"], [score.desc(), "artist"], n, "slot"
    )


def restrict_model_to_cells(model: FactorModel, cells: DataFrame) -> FactorModel:
    """Filter the model to the users and artists that appear in ``cells``."""

    def filter_to_cells(vectors: DataFrame, join_key: str) -> DataFrame:
        return vectors.join(cells.select(join_key).distinct(), join_key)

    return replace(
        model,
        users=filter_to_cells(model.users, "user_id"),
        artists=filter_to_cells(model.artists, "artist"),
    )


def _search_catalog(
    catalog: ArtistCatalog,
    users: DataFrame,
    cells: DataFrame,
    n: int,
    read_page: PageReader,
    decimals: int | None = None,
) -> DataFrame:
    first_page = catalog.only_page or catalog.artists.filter("page = 0").toArrow()
    users = _with_heard_artists(users, cells, first_page)
    if catalog.n_pages == 1:
        return _explode_recommendations(_search_page(users, first_page, n, read_page))

    cones = users.sparkSession.sparkContext.broadcast(
        catalog.cones.toArrow().sort_by("page")
    )

    def route_users(recs: pa.Table) -> pa.Table:
        nth_scores = pc.list_slice(recs["predictions"], n - 1, n)
        min_scores = np.full(len(recs), -np.inf)
        min_scores[pc.list_parent_indices(nth_scores)] = pc.list_flatten(nth_scores)
        pages = find_candidate_pages(
            cones.value, to_numpy(recs["factors"]), min_scores - tie_tolerance(decimals)
        )
        return recs.append_column("floor", [min_scores]).append_column("pages", pages)

    recs = materialize(_search_page(users, first_page, n, read_page, route_users))
    completed = recs.filter("size(pages) = 0")
    pending = recs.filter("size(pages) > 0")
    if pending.isEmpty():
        return _explode_recommendations(completed)
    extra_recs = _search_remaining_pages(pending, catalog.artists, cells, n, read_page)
    return _explode_recommendations(completed).union(
        merge_top_lists(
            _explode_recommendations(pending).union(
                _explode_recommendations(extra_recs)
            ),
            n,
            decimals,
        )
    )


def _group_by_page(artists: DataFrame, n_pages: int) -> GroupedData:
    return artists.repartitionById(n_pages, "page").groupBy("page")


def _with_heard_artists(
    users: DataFrame, cells: DataFrame, artists: pa.Table
) -> DataFrame:
    """Add each user's ``heard`` artists from one page. The page size bounds the array length."""
    artist_names = users.sparkSession.createDataFrame(artists.select(["artist"]))
    heard = (
        cells.join(broadcast(artist_names), "artist", "left_semi")
        .groupBy("user_id")
        .agg(collect_list("artist").alias("heard"))
    )
    return users.join(heard, "user_id", "left")


def _search_page(
    users: DataFrame,
    artists: pa.Table,
    n: int,
    read_page: PageReader,
    route_users: Callable[[pa.Table], pa.Table] | None = None,
) -> DataFrame:
    """Broadcast one page and search it for all ``users`` without shuffling them.

    ``route_users`` adds each user's score threshold (``floor``) and remaining candidate ``pages``.
    It runs here because a separate step would need a second Python worker per task.
    """
    spark = users.sparkSession
    schema = f"{PICKS}, floor double, pages array<int>" if route_users else PICKS
    if not len(artists):
        return spark.createDataFrame([], schema)
    broadcast_artists = spark.sparkContext.broadcast(artists)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page = read_page(broadcast_artists.value)
        for user_batch in _coalesce_batches(batches):
            for recs in page.search_in_pieces(user_batch, n):
                yield from (route_users(recs) if route_users else recs).to_batches()
            pa.default_memory_pool().release_unused()

    return users.mapInArrow(search_partition, schema)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine record batches into large tables of bounded size.

    Searching more users together makes each bucket narrower.
    """
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= USERS_PER_TASK:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _search_remaining_pages(
    users: DataFrame,
    catalog: DataFrame,
    cells: DataFrame,
    n: int,
    read_page: PageReader,
) -> DataFrame:
    """Search each user's candidate ``pages``."""
    user_pages = users.selectExpr(
        "user_id", "factors", "floor", "explode(pages) AS page"
    )

    # Salt to limit skew: replicate a page once for every USERS_PER_TASK users who need it.
    n_copies = ceil(count("*") / USERS_PER_TASK).alias("n_copies")
    copies_per_page = broadcast_if_small(user_pages.groupBy("page").agg(n_copies))
    candidate_artists = catalog.join(copies_per_page, "page")

    user_cells = narrow_to(cells, users, "user_id").select("user_id", "artist")
    heard = (
        join_dimensions(
            user_cells, {"artist": candidate_artists.select("artist", "page")}, "inner"
        )
        .groupBy("user_id", "page")
        .agg(collect_list("artist").alias("heard"))
    )
    user_pages = (
        user_pages.join(heard, ["user_id", "page"], "left")
        .join(copies_per_page, "page")
        .selectExpr("* EXCEPT (n_copies)", "pmod(xxhash64(user_id), n_copies) AS copy")
    )
    replicated_pages = candidate_artists.selectExpr(
        "* EXCEPT (page, n_copies)",
        "page AS page_no",
        "explode(sequence(0, n_copies - 1)) AS copy",
    )

    def search_group(page_users: pa.Table, artists: pa.Table) -> pa.Table:
        return (
            read_page(artists).search(page_users, n)
            if len(page_users)
            else pa.table({})
        )

    cogrouped = user_pages.groupBy("page", "copy").cogroup(
        replicated_pages.groupBy("page_no", "copy")
    )
    return cogrouped.applyInArrow(search_group, PICKS)


def _explode_recommendations(recs: DataFrame) -> DataFrame:
    return recs.selectExpr(
        "user_id", "posexplode(arrays_zip(artists, predictions))"
    ).selectExpr(
        "user_id",
        "pos + 1 AS slot",
        "col.artists AS artist",
        "col.predictions AS prediction",
    )
