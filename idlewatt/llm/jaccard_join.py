"""Exact Jaccard similarity self-join on word shingles, tiled by set size.

1. A count-min sketch orders each document's shingles by ascending frequency. Most documents have
   too many unique shingles to match any other document and are pruned here.
2. Identical sets are deduplicated and the results are partitioned into *cells* of bounded size.
   Each cell holds sets from one size band, and near-duplicates tend to land in the same cell.
3. Two cells form a *tile* if their bands are equal or adjacent and their sets share a prefix
   shingle. Every link (a pair that meets the threshold) belongs to exactly one tile.
4. Within a tile, a bitmap filter gives an upper bound on each overlap. Only the pairs that pass
   the filter are intersected, as sorted arrays.
5. Tiles emit a spanning forest and link counts instead of materializing the pairs.

A large group of near-duplicates spans many cells, and every pair of those cells would be a tile.
To avoid this, each such cell is first compared with a single hub cell. The sets connected by that
pass form a *cluster* (the ``crowd`` column), whose remaining internal links cannot change the
components and can be skipped. Candidate links that cross a cluster boundary are still checked.

Prefix filtering follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008), and the overlap bound follows Sandes et al., "Bitmap Filter" (2020).
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from idlewatt.errors import ConfigurationError
from idlewatt.llm.count_min import DocumentBlocks
from idlewatt.llm.documents import (
    pack,
    row_key,
    checkpoint_and_release_shuffles,
    get_shuffle_partitions,
    unpack,
)
from idlewatt.llm.jaccard_tiles import (
    SHINGLE_SET_SCHEMA,
    LINK_SCHEMA,
    SimilarityCriteria,
    build_shingle_sets,
)
from idlewatt.operators.components import connected_components
from idlewatt.operators.joins import lookup_join

SHINGLE_WORDS = 5
THRESHOLD = 0.75

# Target number of sets per cell. Large sets count as one extra set per _SHINGLES_PER_SET shingles.
SETS_PER_CELL = 128
_SHINGLES_PER_SET = 4096


def _assign_cells(sets: DataFrame, cell_sets: int) -> DataFrame:
    """Assign each set to a ``cell`` by size band and blocking key (``home``).

    Oversized groups are hash-partitioned across several cells and flagged with ``is_split``.
    ``hub`` is the first cell of each group.
    """
    load = F.sum(1 + floor(col("n_shingles") / _SHINGLES_PER_SET))
    group_stats = sets.groupBy("band", "home").agg(
        ceil(load / cell_sets).alias("parts"), count("*").alias("residents")
    )
    cell_columns = {
        "cell": xxhash64("band", "home", pmod(xxhash64("digest"), col("parts"))),
        "hub": xxhash64("band", "home", lit(0).cast("long")),
        "is_split": col("parts") > 1,
        "is_alone": col("residents") == 1,
    }
    joined = lookup_join(sets, group_stats, ["band", "home"], "inner")
    return checkpoint_and_release_shuffles(
        joined.withColumns(cell_columns).drop("parts", "residents")
    )


def _pairs_to_tiles(pairs: DataFrame, first_col: str, second_col: str) -> DataFrame:
    left = least(first_col, second_col).alias("left")
    right = greatest(first_col, second_col).alias("right")
    return pairs.select(left, right).distinct()


def _find_candidate_tiles(sets: DataFrame) -> DataFrame:
    """Return the cell pairs (``left``, ``right``) that may contain a new link.

    Each cluster is joined as a single unit, and is expanded into its cells only where it matches
    another cluster or cell.
    """

    def explode_prefix(length_col: str) -> Column:
        return explode(F.slice("shared", 1, col(length_col))).alias("shingle")

    def build_postings(length_col: str, side: str) -> DataFrame:
        group_id = coalesce("crowd", "cell").alias("party")
        metadata = struct(
            group_id, "band", "is_alone", isnotnull("crowd").alias("is_crowd")
        )
        return sets.select(explode_prefix(length_col), metadata.alias(side)).distinct()

    small, large = col("small"), col("large")
    pairs = (
        lookup_join(
            build_postings("n_probed", "large"),
            build_postings("n_indexed", "small"),
            ["shingle"],
            "inner",
        )
        .where((large["band"] - small["band"]).between(0, 1))
        .where(
            (small["party"] != large["party"])
            | ~(small["is_alone"] | small["is_crowd"])
        )
        .select(
            when(small["is_crowd"] | large["is_crowd"], col("shingle")).alias(
                "shingle"
            ),
            small["party"].alias("one"),
            large["party"].alias("other"),
        )
        .distinct()
    )
    cluster_postings = sets.where(isnotnull("crowd")).select(
        explode_prefix("n_probed"), "crowd", "cell"
    )
    for side in ("one", "other"):
        cells = cluster_postings.distinct().withColumnRenamed("crowd", side)
        pairs = lookup_join(pairs, cells, ["shingle", side])
        pairs = pairs.withColumn(side, coalesce("cell", side)).drop("cell")
    return _pairs_to_tiles(pairs, "one", "other")


def _compare(
    sets: DataFrame,
    tiles: DataFrame,
    similarity: SimilarityCriteria,
    every_link: bool = False,
) -> DataFrame:
    """Compare the sets in each tile and return the resulting links."""
    tile_cells = tiles.withColumn(
        "cell", explode(array_distinct(array("left", "right")))
    )
    members = sets.select("cell", "digest", "n_shingles", "copies", "shared")
    # Tiles are compute-heavy for their size in bytes, so Spark must not coalesce these partitions.
    return checkpoint_and_release_shuffles(
        lookup_join(members, tile_cells, ["cell"], "inner")
        .repartition(get_shuffle_partitions(sets.sparkSession), "left", "right")
        .groupBy("left", "right")
        .applyInArrow(lambda tile: similarity.compare(tile, every_link), LINK_SCHEMA)
    )


def _find_spanning_links(
    sets: DataFrame, similarity: SimilarityCriteria, cell_sets: int
) -> DataFrame:
    """Find enough links to connect every component, skipping the tiles within clusters."""
    split_sets = sets.where("is_split")
    if split_sets.isEmpty():
        return _compare(sets, _find_candidate_tiles(sets), similarity)
    hub_tiles = _find_candidate_tiles(split_sets.where("cell = hub")).union(
        _pairs_to_tiles(split_sets, "cell", "hub")
    )
    hub_links = _compare(split_sets, hub_tiles.distinct(), similarity)

    roots = connected_components(hub_links, "digest", "anchor")
    large_roots = (
        roots.groupBy("root")
        .count()
        .where(col("count") >= cell_sets / 4)
        .select("root")
    )
    clusters = (
        lookup_join(roots, large_roots, ["root"], "inner")
        .unionByName(large_roots.withColumn("node", col("root")))
        .select(col("node").alias("digest"), xxhash64("root").alias("crowd"))
    )
    clustered = split_sets.drop("crowd").join(clusters, "digest", "left")
    reassigned = _assign_cells(
        clustered.withColumn("home", coalesce("crowd", "home")), cell_sets
    )
    sets = sets.where(~col("is_split")).unionByName(reassigned)
    return hub_links.union(_compare(sets, _find_candidate_tiles(sets), similarity))


def _assign_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links`` and the component representative (``leader``) for each set ``digest``."""
    roots = connected_components(links, "digest", "anchor").withColumnRenamed(
        "node", "digest"
    )
    link_counts = links.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
    sets_with_roots = checkpoint_and_release_shuffles(
        sets.select("digest", "first", "copies")
        .join(roots, "digest", "left")
        .join(link_counts, "digest", "left")
        .select(
            "digest",
            "first",
            coalesce("root", "digest").alias("root"),
            (col("copies") - 1 + zeroifnull("n_links")).alias("n_links"),
        )
    )
    representatives = sets_with_roots.groupBy("root").agg(
        F.min("first")["key"].alias("leader")
    )
    return lookup_join(sets_with_roots, representatives, ["root"], "inner").select(
        "digest", "leader", "n_links"
    )


def _join(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    cell_sets: int,
    block_bytes: int | None,
    every_link: bool = False,
) -> DataFrame:
    """Run the self-join and return ``key``, ``n_shingles``, ``n_links`` and ``leader`` per row.

    ``n_links`` counts the links found, and ``leader`` is the key of the component representative.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ConfigurationError(
            "a shingle needs a word, and the threshold must be in (0, 1]"
        )
    similarity = SimilarityCriteria(
        shingle_words, Fraction(threshold).limit_denominator()
    )
    shingle_sets = checkpoint_and_release_shuffles(
        DocumentBlocks(docs, block_bytes).with_estimates(
            lambda block: build_shingle_sets(block["text"], shingle_words)[0],
            similarity.describe,
            SHINGLE_SET_SCHEMA,
        )
    ).withColumn("key", struct("doc_id", "content"))

    set_columns = ("n_shingles", "band", "home", "n_probed", "n_indexed")
    distinct_sets = (
        shingle_sets.where(isnotnull("digest"))
        .groupBy("digest", *set_columns)
        .agg(
            F.min(struct(isnull("doc_id"), "key")).alias("first"),
            count("*").alias("copies"),
            first("shared").alias("shared"),
        )
    )
    sets = _assign_cells(distinct_sets, cell_sets).withColumn(
        "crowd", lit(None).cast("long")
    )
    if every_link:
        components = _assign_components(
            sets, _compare(sets, _find_candidate_tiles(sets), similarity, every_link)
        )
    else:
        components = _assign_components(
            sets, _find_spanning_links(sets, similarity, cell_sets)
        )

    rows = shingle_sets.select("key", "n_shingles", "digest")
    singletons = rows.where(isnull("digest")).withColumns(
        {"leader": col("key"), "n_links": lit(0).cast("long")}
    )
    return (
        lookup_join(rows, components, ["digest"], "inner")
        .unionByName(singletons)
        .drop("digest")
    )


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    cell_sets: int = SETS_PER_CELL,
    block_bytes: int | None = None,
    count_links: bool = False,
) -> DataFrame:
    """Group documents into connected components by the Jaccard similarity of their shingle sets.

    Two documents are linked if their similarity is at least ``threshold``. Returns each row's
    ``doc_id``, ``n_shingles`` (its set size) and ``component_id`` (the smallest id in its
    component). Other input columns are ignored. ``cell_sets`` and ``block_bytes`` control task
    size and do not affect the result. ``count_links`` adds ``n_links``, the number of other rows
    linked to each row. This compares all distinct near-duplicates pairwise, at quadratic cost.

    ASCII letters are lowercased. Text shorter than a shingle counts as one shingle, and text that
    is null or has no words matches nothing. Duplicate rows are linked like any other exact copies.
    Rows with a null id are included, but ``component_id`` is null only if every id in the
    component is null. Empty input returns no rows.
    """
    joined = _join(docs, shingle_words, threshold, cell_sets, block_bytes, count_links)
    columns = ["key.doc_id", "n_shingles", col("leader.doc_id").alias("component_id")]
    return (
        joined.select(*columns, "n_links") if count_links else joined.select(*columns)
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    cell_sets: int = SETS_PER_CELL,
    block_bytes: int | None = None,
) -> DataFrame:
    """Keep one row per component of :func:`jaccard_components`, preserving all columns.

    The row with the smallest id is kept, with nulls ordered last. Rows with the same id and text
    are always deduplicated.
    """
    joined = _join(docs, shingle_words, threshold, cell_sets, block_bytes)
    duplicate_keys = joined.where(col("key") != col("leader")).select("key").distinct()
    distinct_rows = pack(docs, key=row_key("text")).dropDuplicates(["key"])
    return unpack(distinct_rows.join(duplicate_keys, "key", "left_anti"))
