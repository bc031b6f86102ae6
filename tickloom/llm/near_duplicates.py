"""Near-duplicate detection using MinHash LSH with sequential Bayesian verification.

1. Compute a MinHash sketch of every text in one pass. Texts with identical shingle sets are
   collapsed into one *node*.
2. Nodes whose signatures match in a band share an LSH *bucket* and become candidate pairs.
3. Compare each node with one *hub*, the most frequent representative of its buckets. This connects
   a cluster of close duplicates of any size in linear time.
4. Compare the remaining candidate pairs that are not yet connected, in tiles of bounded size, so no
   bucket is capped. Only this step is quadratic, in the number of unconnected nodes per bucket.

Steps 3 and 4 prune by signature and verify on the full shingle sets; see :mod:`.verification`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    explode,
    greatest,
    least,
    lit,
    min_by,
    mode,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    signum,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from tickloom.llm.minhash import SKETCH_SCHEMA, SimilarityConfig
from tickloom.llm.rows import ROW_COLUMN, pack_rows, unpack_rows
from tickloom.llm.texts import with_text_fields
from tickloom.llm.verification import ANY_BAND, LEFT, RIGHT, find_verified_edges
from tickloom.operators.graph import connected_components
from tickloom.operators.skew import lookup_join
from tickloom.session import materialize, materialize_result

# Approximate maximum nodes per block (fewer for long texts). Each tile holds two blocks.
BLOCK_NODES = 500

_SHINGLES_PER_NODE = 1000


def _row_key() -> Column:
    """Return a join key that identifies a row's text even when ids are null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    keyed = docs.select(_row_key().alias("row_key"), "text")
    return materialize(
        with_text_fields(keyed, similarity.sketch, SKETCH_SCHEMA).drop("text")
    )


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """One numbered row per distinct non-empty set. The numbers are fixed by being written."""
    distinct_sets = (
        sketches.where(col("n_shingles") > 0)
        .groupBy("fingerprint", "n_shingles", "signature")
        .agg(
            F.min("row_key").alias("row_key"),
            F.min("row_key.doc_id").alias("first_id"),
            count("*").alias("copies"),
        )
    )
    return materialize(distinct_sets.withColumn("node", monotonically_increasing_id()))


def _join_bucket_stats(df: DataFrame, bucket_stats: DataFrame) -> DataFrame:
    """Join per-bucket stats, materialized to force a new shuffle so skewed buckets can be split."""
    return df.join(materialize(bucket_stats).hint("merge"), "bucket")


def _bucket_members(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the nodes of each multi-node ``bucket``, with the minimum node id as its ``hub``.

    The bucket id encodes its band: ``bucket`` modulo the number of bands is the band index.
    """
    band = col("band")
    band_width = similarity.band_hashes
    key = shiftright(
        xxhash64(substring("signature", band * band_width + 1, band_width)), 1
    )
    banded = nodes.withColumn(
        "band", explode(lit(list(range(similarity.bands))))
    ).select(
        (key - pmod(key, lit(similarity.bands)) + band).alias("bucket"),
        "node",
        "n_shingles",
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("*").alias("size")
    )
    candidate_buckets = buckets.where(col("size") > 1).drop("size")
    return materialize(_join_bucket_stats(banded, candidate_buckets))


def _assign_hub_tiles(members: DataFrame) -> DataFrame:
    """Create a two-row (hub, node) tile for every node that has a hub other than itself."""
    non_hubs = members.where(col("node") != col("hub"))
    pairs = non_hubs.groupBy("node").agg(mode("hub", deterministic=True).alias("hub"))
    sides = explode(create_map(lit(LEFT), "hub", lit(RIGHT), "node"))
    tiles = pairs.select(
        col("node").cast("string").alias("tile"), sides.alias("side", "node")
    )
    return tiles.withColumns({"band": lit(ANY_BAND), "component": col("node")})


def _assign_remaining_tiles(
    members: DataFrame, num_bands: int, block_nodes: int
) -> DataFrame:
    """Assign nodes to tiles that cover every cross-component pair within each bucket.

    The bucket's largest component and its remaining nodes are hash-partitioned into separate
    blocks. Each block of remaining nodes is paired with every block, but blocks of the largest
    component are never paired with each other.
    """
    load = F.sum(col("n_shingles") + _SHINGLES_PER_NODE).alias("load")
    capacity = block_nodes * _SHINGLES_PER_NODE
    layouts = (
        members.groupBy("bucket", "component")
        .agg(load)
        .groupBy("bucket")
        .agg(
            F.max(struct("load", "component")).alias("main"),
            F.sum("load").alias("load"),
        )
        .where(col("load") > col("main.load"))
        .select(
            "bucket",
            col("main.component").alias("main"),
            ceil(col("main.load") / capacity).alias("main_blocks"),
            ceil((col("load") - col("main.load")) / capacity).alias("rest_blocks"),
        )
    )
    main_blocks = col("main_blocks")
    rest_blocks = col("rest_blocks")
    in_main = col("component") == col("main")
    node_hash = xxhash64("node")
    block = when(in_main, rest_blocks + pmod(node_hash, main_blocks))
    block = block.otherwise(pmod(node_hash, rest_blocks))
    paired_blocks = sequence(
        lit(0), rest_blocks + when(in_main, 0).otherwise(main_blocks) - 1
    )
    assignments = _join_bucket_stats(members, layouts).withColumn(
        "other", explode(paired_blocks)
    )
    return assignments.select(
        concat_ws(":", "bucket", least(block, "other"), greatest(block, "other")).alias(
            "tile"
        ),
        signum(block - col("other")).cast("int").alias("side"),
        pmod("bucket", lit(num_bands)).alias("band"),
        "node",
        "component",
    )


def _relabel_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each row's ``component`` with the component it was merged into, if any."""
    mapping = components.select(
        col("node").alias("component"), col("component").alias("to")
    )
    joined = lookup_join(df, mapping, ["component"], "left")
    return joined.withColumn("component", coalesce("to", "component")).drop("to")


def _find_duplicate_components(
    docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Map each ``fingerprint`` in a multi-row cluster to its ``component`` and ``component_id``."""
    texts = docs.select(_row_key().alias("row_key"), "text")

    def build_clusters() -> DataFrame:
        nodes = _build_nodes(sketches)
        members = _bucket_members(nodes, similarity).withColumn(
            "component", col("node")
        )
        candidates = materialize(
            nodes.join(members.select("node").distinct(), "node", "left_semi")
        )

        def compute_components(tiles: DataFrame) -> DataFrame:
            return connected_components(
                find_verified_edges(tiles, candidates, texts, similarity)
            )

        hub_components = compute_components(_assign_hub_tiles(members))
        tile_components = compute_components(
            _assign_remaining_tiles(
                _relabel_components(members, hub_components),
                similarity.bands,
                block_nodes,
            )
        )
        singletons = nodes.select(
            "fingerprint", "first_id", "copies", col("node").alias("component")
        )
        clustered = _relabel_components(
            _relabel_components(singletons, hub_components), tile_components
        )
        stats = clustered.groupBy("component").agg(
            F.min("first_id").alias("component_id"), F.sum("copies").alias("rows")
        )
        duplicates = lookup_join(
            clustered, materialize(stats.where(col("rows") > 1)), ["component"]
        )
        return duplicates.select("fingerprint", "component", "component_id")

    return materialize_result(docs.sparkSession, build_clusters)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the minimum id in the row's connected component of similar texts, and
    ``kept`` is true when it equals the row's id. A text that is null or has no words has no
    shingles and matches nothing. A row with a null id is matched normally, but is kept only if all
    ids in its cluster are null. Identical rows get identical results. ``block_nodes`` only affects
    how the work is partitioned.
    """
    sketches = _compute_sketches(docs, similarity)
    clusters = _find_duplicate_components(docs, sketches, similarity, block_nodes)
    fingerprints = sketches.select("row_key.doc_id", "n_shingles", "fingerprint")
    component_id = coalesce("component_id", "doc_id")
    return lookup_join(fingerprints, clusters, ["fingerprint"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Deduplicate to exactly one row per :func:`find_near_duplicates` cluster, with all columns.

    The row with the minimum id is kept, with ties broken by the sort order of the rows as JSON.
    Rows with no words belong to no cluster and are always kept.
    """
    sketches = _compute_sketches(docs, similarity)
    clusters = _find_duplicate_components(docs, sketches, similarity, block_nodes)
    has_min_id = col("row_key.doc_id").eqNullSafe(col("component_id")).alias("leads")
    members = lookup_join(
        sketches.select("row_key", "fingerprint"), clusters, ["fingerprint"]
    )
    members = materialize(members.select("row_key", "component", has_min_id).distinct())

    flagged = lookup_join(
        pack_rows(docs, row_key=_row_key()), members, ["row_key"], "left"
    )
    canonical = flagged.where("leads").groupBy("component")
    canonical = canonical.agg(min_by(ROW_COLUMN, to_json(ROW_COLUMN)).alias(ROW_COLUMN))
    return unpack_rows(
        flagged.where(col("leads").isNull())
        .select(ROW_COLUMN)
        .union(canonical.select(ROW_COLUMN))
    )
