"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

When shingles are sorted in a global order, two sets with enough overlap must share a shingle among
their first few elements, their *prefixes*. This holds for any ordering, so a candidate pair must
pass the prefix filter under all of them before its sets are compared (Rong et al., 2013).

The first ordering is by ascending document frequency and generates the candidates. The others are
by hash. In every ordering, shingles unique to one document come first; they are counted but never
stored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sha2,
    size,
    sort_array,
    struct,
)

from hopweave.functions.columns import total
from hopweave.graph.components import find_connected_components
from hopweave.graph.edges import get_canonical_endpoints
from hopweave.llm import shingles
from hopweave.llm.corpus import wrap_rows_in_struct, select_id_and_text, exclude_keys
from hopweave.llm.texts import limit_arrow_batch_size
from hopweave.operators.ranking import top_per_group
from hopweave.operators.relational import create_small_table
from hopweave.operators.skew import fan_out_join, lookup_join
from hopweave.plans.snapshots import Snapshot, snapshot

LINK_SCHEMA = "src BIGINT, dst BIGINT, n_common BIGINT, n_union BIGINT"

# Pivots per bucket grow by this factor each pass, capped at the largest limit that Spark applies
# before a shuffle. Passes continue until every bucket is resolved, so the cap loses no results.
_PIVOT_GROWTH, _MOST_PIVOTS = 32, 1000


@dataclass(frozen=True)
class JaccardJoinResult:
    """The result of :func:`jaccard_join`.

    ``members`` has a row per id: ``doc_id``, ``n_rows``, ``n_shingles``, ``representative_id`` (the
    smallest id with the same set) and ``component_id`` (the smallest id in its connected component).
    ``spanning_links`` is a subset of :attr:`links` sufficient to connect every component.
    """

    members: DataFrame
    spanning_links: DataFrame
    _find_links: Callable[[], DataFrame]

    @cached_property
    def links(self) -> DataFrame:
        """Return one ``(src, dst, n_common, n_union)`` row per similar pair of representatives.

        Computed lazily because ``k`` near-duplicates produce ``k (k - 1) / 2`` links.
        The first access rescans the documents.
        """
        return self._find_links()


def jaccard_join(
    docs: DataFrame, shingle_size: int = 5, percent: int = 80, n_orderings: int = 3
) -> JaccardJoinResult:
    """Cluster the documents that are linked by a Jaccard similarity of at least ``percent``.

    A document's set holds its distinct shingles of ``shingle_size`` words, with A-Z lower-cased; a
    shorter text is one shingle. Shingles are compared by 64-bit hashes. The components match those
    of the *full* similarity graph, but pairs already known to be connected are skipped, so a large
    cluster of near-duplicates costs about one comparison per member. Only ``links`` compares all
    candidate pairs.

    Texts that are null or have no words are never linked, nor are ids whose rows have different
    sets. Duplicate rows count once, and rows with a null id are excluded.
    """
    if not (shingle_size >= 1 and 0 < percent <= 100 and n_orderings >= 2):
        raise ValueError("need width >= 1, 0 < percent <= 100 and orders >= 2")
    limit_arrow_batch_size(docs.sparkSession)
    docs = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    members = _group_identical_sets(docs, shingle_size)
    with _build_ordered_sets(docs, members, shingle_size, percent, n_orderings) as sets:
        links, components = _link_buckets(sets, percent)
    component_ids = components.df.selectExpr("id AS representative_id", "component")
    labelled = lookup_join(
        members.df, component_ids, "representative_id", "left", components.rows
    )
    component_id = coalesce("component", "representative_id").alias("component_id")

    def find_links() -> DataFrame:
        with _build_ordered_sets(
            docs, members, shingle_size, percent, n_orderings
        ) as sets:
            return _find_all_similar_pairs(sets, percent)

    clustered = labelled.select(
        "doc_id", "n_rows", "n_shingles", "representative_id", component_id
    )
    return JaccardJoinResult(clustered, links, find_links)


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each component found by :func:`jaccard_join`.

    Duplicate rows are reduced to one. Rows with a null id, null text or no words are all kept.
    """
    members = jaccard_join(docs, shingle_size, percent).members
    dupes = snapshot(
        members.filter("doc_id != component_id OR n_rows > 1"), most=F.max("n_rows")
    )
    deduped = exclude_keys(
        docs, col("doc_id"), Snapshot(dupes.df.select("doc_id"), dupes.rows)
    )
    if (dupes.metrics["most"] or 1) == 1:
        return deduped
    repeated_ids = dupes.df.filter("doc_id = component_id").select("doc_id")
    rows = wrap_rows_in_struct(docs, doc_id=col("doc_id"), digest=sha2("text", 256))
    rows = lookup_join(rows, repeated_ids, "doc_id", "left_semi", dupes.rows)
    return deduped.union(rows.dropDuplicates(["doc_id", "digest"]).select("row.*"))


def _group_identical_sets(docs: DataFrame, shingle_size: int) -> Snapshot:
    """Return each id with its set size, representative and whether it is eligible for linking."""
    by_id = (
        shingles.compute_set_digests(docs, shingle_size)
        .groupBy("doc_id")
        .agg(
            expr("count(*) AS n_rows"),
            expr("max(n) AS n_shingles"),
            expr(
                "IF(min(digest) = max(digest) AND max(n) > 0, min(digest), NULL) AS digest"
            ),
        )
    )
    with snapshot(by_id) as digests:
        groups = digests.df.filter("digest IS NOT NULL").groupBy("digest")
        min_ids = groups.agg(
            expr("min(doc_id) AS least"), expr("count(*) AS n")
        ).filter("n > 1")
        with snapshot(min_ids) as dupes:
            members = lookup_join(
                digests.df, dupes.df, "digest", "left", dupes.rows
            ).selectExpr(
                "doc_id",
                "n_rows",
                "n_shingles",
                "coalesce(least, doc_id) AS representative_id",
                "digest IS NOT NULL AS may_link",
            )
            return snapshot(members, shingles=total(expr("n_rows * n_shingles")))


def _build_ordered_sets(
    docs: DataFrame,
    members: Snapshot,
    shingle_size: int,
    percent: int,
    n_orderings: int,
) -> Snapshot:
    """Build ordered sets for representatives whose prefix shares a shingle with another document.

    ``shared`` lists the shared shingles rarest first; the first ``n_prefix`` are in the prefix.
    ``prefixes`` holds the prefix under each of the other orderings.
    """
    unshared = shingles.count_unshared_shingles(
        docs, shingle_size, members.metrics["shingles"]
    )
    eligible = (
        members.df.filter("may_link AND doc_id = representative_id")
        .join(unshared, "doc_id", "left")
        .filter(
            f"100 * (n_shingles - coalesce(n_unshared, 0)) >= {percent:d} * n_shingles"
        )
    )
    with snapshot(eligible.select("doc_id")) as ids:
        texts = lookup_join(docs, ids.df, "doc_id", "left_semi", ids.rows)
        sets = snapshot(shingles.build_shingle_sets(texts, shingle_size))
    tokens = sets.df.selectExpr("doc_id AS id", "n", "explode(shingles) AS token")
    frequencies = tokens.groupBy("token").agg(expr("count(*) AS df")).filter("df > 1")
    with sets, snapshot(frequencies) as shared_tokens:
        rarest_first = array_distinct(
            sort_array(collect_list(struct("df", "token"))).token
        )
        ordered = (
            lookup_join(
                tokens, shared_tokens.df, "token", table_rows=shared_tokens.rows
            )
            .groupBy("id", "n")
            .agg(rarest_first.alias("shared"))
            .withColumn(
                "n_prefix", expr(f"size(shared) - ({percent:d} * n + 99) DIV 100 + 1")
            )
            .filter("n_prefix > 0")
        )
        prefixes = expr(
            f"""transform(sequence(2, {n_orderings:d}), seed ->
                slice(sort_array(transform(shared, t -> xxhash64(seed, t))), 1, int(n_prefix)))"""
        )
        return snapshot(
            ordered.withColumn("prefixes", prefixes), tokens=total(size("shared"))
        )


def _build_prefix_postings(sets: Snapshot, percent: int) -> DataFrame:
    """Return a ``(token, id, n, reach)`` posting for each shingle in each rarest-first prefix.

    ``reach`` is the size of the largest set that can be similar if this shingle is the first they
    share (the positional filter of Xiao et al., 2008).
    """
    return sets.df.selectExpr(
        "id",
        "n",
        "size(shared) AS n_shared",
        "posexplode(slice(shared, 1, int(n_prefix)))",
    ).selectExpr(
        "col AS token",
        "id",
        "n",
        f"bigint(n_shared - pos) * {100 + percent:d} DIV {percent:d} - n AS reach",
    )


def _find_all_similar_pairs(sets: Snapshot, percent: int) -> DataFrame:
    """Return all similar pairs, splitting large buckets across several tasks to limit skew."""
    postings = _build_prefix_postings(sets, percent)
    left, right = (
        postings.toDF("token", side, f"{side}_n", f"{side}_reach")
        for side in ("src", "dst")
    )
    pairs = fan_out_join(left, right, "token").filter(
        "src < dst AND src_n <= dst_reach AND dst_n <= src_reach"
    )
    with snapshot(pairs.select("src", "dst").distinct()) as candidates:
        return snapshot(_verified(candidates, sets, percent)).df


def _link_buckets(sets: Snapshot, percent: int) -> tuple[DataFrame, Snapshot]:
    """Return the spanning links, and ``(id, component, size)`` for the linked sets.

    A *bucket* holds the sets that share a given shingle in their rarest-first prefix. Each pass
    compares a few pivots per bucket with its members in other components, then removes the pivots.
    A bucket is resolved once its members are in one component or cannot be similar.
    """
    spark = sets.df.sparkSession
    links = create_small_table(spark, [], LINK_SCHEMA)
    components = Snapshot(
        create_small_table(spark, [], "id BIGINT, component BIGINT, size BIGINT"), 0
    )
    postings = _build_prefix_postings(sets, percent)
    buckets = _filter_unresolved_buckets(postings, components)
    n_pivots = 1
    while buckets.rows:
        order_by = ["size", expr("n - reach"), "id"]
        with buckets, snapshot(
            top_per_group(buckets.df, ["token"], order_by, n_pivots)
        ) as pivots:
            with snapshot(_pair_with_pivots(buckets.df, pivots)) as candidates:
                new_links = snapshot(_verified(candidates, sets, percent))
            if new_links.rows:
                links = links.union(new_links.df)
                components = components.advance(
                    find_connected_components(links.select("src", "dst"))
                )
            non_pivots = buckets.df.join(pivots.df, ["token", "id"], "left_anti")
            remaining = _filter_unresolved_buckets(
                non_pivots.select(*postings.columns), components
            )
        buckets = remaining
        n_pivots = min(n_pivots * _PIVOT_GROWTH, _MOST_PIVOTS)
    return links, components


def _filter_unresolved_buckets(postings: DataFrame, components: Snapshot) -> Snapshot:
    """Return the postings that could still merge two components, with component id and size."""
    labelled = lookup_join(
        postings, components.df, "id", "left", components.rows
    ).withColumns(
        {"component": coalesce("component", "id"), "size": coalesce("size", lit(1))}
    )
    # In a similar pair, the smaller set's reach is at least the larger set's size, so reach >= n.
    bucket_stats = labelled.groupBy("token").agg(
        expr("min(IF(reach >= n, n, NULL)) AS least_n"),
        expr("max(reach) AS most_reach"),
        expr("min(component) < max(component) AS mixed"),
    )
    with snapshot(bucket_stats.filter("mixed AND least_n IS NOT NULL")) as active:
        joined = lookup_join(
            labelled, active.df, "token", table_rows=active.rows, keys_like=postings
        )
        return snapshot(
            joined.filter("reach >= least_n AND n <= most_reach").select(
                labelled.columns
            )
        )


def _pair_with_pivots(buckets: DataFrame, pivots: Snapshot) -> DataFrame:
    lookup = pivots.df.select(
        "token", struct("id", "n", "reach", "component").alias("pivot")
    )
    pairs = lookup_join(buckets, lookup, "token", table_rows=pivots.rows).filter(
        "component != pivot.component AND n <= pivot.reach AND pivot.n <= reach"
    )
    edges = pairs.selectExpr("id AS src", "pivot.id AS dst").select(
        *get_canonical_endpoints()
    )
    return edges.distinct().toDF("src", "dst")


def _verified(candidates: Snapshot, sets: Snapshot, percent: int) -> DataFrame:
    """Return the candidates that pass the remaining prefix filters and the similarity threshold."""

    def join_set_columns(pairs: DataFrame, *columns: str) -> DataFrame:
        for side in ("dst", "src"):
            lookup = sets.df.select(
                col("id").alias(side), struct(*columns).alias(f"of_{side}")
            )
            pairs = lookup_join(
                pairs, lookup, side, "inner", sets.metrics["tokens"], candidates
            )
        return pairs

    filtered_pairs = join_set_columns(candidates.df, "prefixes").filter(
        "array_min(zip_with(of_src.prefixes, of_dst.prefixes, (a, b) -> arrays_overlap(a, b)))"
    )
    overlaps = join_set_columns(
        filtered_pairs.select("src", "dst"), "n", "shared"
    ).selectExpr(
        "src",
        "dst",
        "bigint(size(array_intersect(of_src.shared, of_dst.shared))) AS n_common",
        "of_src.n + of_dst.n - n_common AS n_union",
    )
    return overlaps.filter(f"100 * n_common >= {percent:d} * n_union")
