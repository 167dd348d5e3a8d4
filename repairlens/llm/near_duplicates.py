"""Near-duplicate clustering: LSH banding finds candidates, and full shingle sets verify them.

The result is equivalent to verifying every pair that shares a bucket, without enumerating pairs:

1. Exact duplicates are removed.
2. In a large bucket, each text is compared with the most central one. This labels a cluster of near
   duplicates in linear time, and texts with the same label need no further comparison.
3. Buckets that still contain several labels are compared in tiles (pairs of bounded-size blocks).
   A tile skips pairs it has already connected and emits at most one edge per text.
4. Connected components over the edges give the final groups.

Step 3 is quadratic only when many texts are similar but fall below the match threshold. No exact
method avoids that, and tiling distributes the work evenly.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairlens.llm.arrays import list_lengths
from repairlens.llm.rows import (
    KEY_TYPE,
    Materializer,
    pack_columns,
    id_from_key,
    select_keyed_texts,
    row_key,
    materialize_result,
    unpack_columns,
    workspace,
)
from repairlens.llm.salting import join_summary, salted, summarize
from repairlens.llm.sketches import IntegerSets, SimilarityConfig, dense_ids
from repairlens.llm.tasks import compute_in_chunks
from repairlens.operators.components import connected_components
from repairlens.operators.frames import union_by_name
from repairlens.operators.joins import inner_join
from repairlens.operators.skew import find_hot_keys

# Target texts per block. Blocks hold fewer when texts are larger than BLOCK_TEXT_BYTES.
BLOCK_TEXTS = 128
BLOCK_TEXT_BYTES = 2**14
# Run another central-text pass only if the last one labelled at least this fraction of its texts
# and left more than this many blocks unlabelled. Otherwise tiling finds the same edges for less.
_MIN_PROGRESS = 0.25
_MIN_BLOCKS_LEFT = 16


def _find_shared_buckets(
    distinct_docs: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the texts that share any bucket, with their ``shared`` buckets and bucket sizes."""
    exploded = distinct_docs.select(
        "doc", "n_bytes", "salt", F.explode("buckets").alias("bucket")
    )
    bucket_sizes = summarize(exploded, ["bucket"], size=F.count("*")).where("size > 1")
    by_text = join_summary(exploded, bucket_sizes, ["bucket"]).groupBy(
        "doc", "n_bytes", "salt"
    )
    return by_text.agg(F.collect_list(F.struct("bucket", "size")).alias("shared"))


def _link_to_central_texts(
    candidates: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    materialize: Materializer,
) -> DataFrame:
    """Return verified edges from each ``doc`` in a large bucket to a central text, its ``label``.

    Centrality is the sum of a text's bucket sizes, since more typical texts land in larger buckets.
    """
    large_buckets = F.filter("shared", lambda bucket: bucket["size"] > BLOCK_TEXTS)
    centrality = F.aggregate(
        "shared.size", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    rank = F.struct(centrality.alias("centrality"), "doc").alias("rank")
    pending = candidates.select(
        "doc", "salt", rank, large_buckets["bucket"].alias("buckets")
    )
    pending = pending.where(F.size("buckets") > 0)
    labels = pending.select("doc", F.col("doc").alias("label")).limit(0)
    n_pending = pending.count()
    while n_pending:
        exploded = pending.select(
            "doc", "salt", "rank", F.explode("buckets").alias("bucket")
        )
        centres = summarize(
            exploded, ["bucket"], centre=F.max("rank"), waiting=F.count("*")
        )
        centres = centres.where(F.col("waiting") > BLOCK_TEXTS)
        centres_by_doc = join_summary(exploded, centres, ["bucket"]).groupBy(
            "doc", "salt"
        )
        assigned = materialize(
            centres_by_doc.agg(F.max("centre")["doc"].alias("label"))
        )
        centre_texts = summarize(assigned, ["label"]).join(
            texts.toDF("label", "model"), "label"
        )
        pairs = join_summary(assigned.join(texts, "doc"), centre_texts, ["label"])
        is_match = compute_in_chunks(
            similarity.pairs_linked, ["text", "model"], "linked boolean"
        )
        matched = materialize(
            pairs.select("doc", "label", is_match).where("linked").drop("linked")
        )
        labels = labels.unionByName(matched)
        n_attempted = n_pending
        n_pending = n_pending - matched.count()
        if (
            not _MIN_BLOCKS_LEFT * BLOCK_TEXTS
            < n_pending
            <= (1 - _MIN_PROGRESS) * n_attempted
        ):
            break
        pending = materialize(pending.join(matched, "doc", "left_anti"))
    return labels


def _assign_blocks(
    candidates: DataFrame, labels: DataFrame, materialize: Materializer
) -> DataFrame:
    """Assign a ``block`` to each text in a mixed-label bucket, listing those buckets in ``seats``.

    A bucket's ``host`` is its dominant (most frequent) label; ``is_guest`` flags any other label.
    Texts are blocked by the most frequent of their buckets' dominant labels and by whether they
    have that label, so each text needs few tiles. Each text also gets a ``ticket``, a surrogate key
    that is stable only once the result is materialized.
    """
    labelled = candidates.join(labels, "doc", "left").select(
        "doc",
        "n_bytes",
        "salt",
        F.coalesce("label", "doc").alias("label"),
        F.inline("shared"),
    )
    label_counts = summarize(labelled, ["bucket", "label"], texts=F.count("*")).groupBy(
        "bucket"
    )
    mixed_buckets = label_counts.agg(
        F.max(F.struct("texts", "label")).alias("host"),
        F.bit_or("salts").alias("salts"),
        F.count("*").alias("labels"),
    ).where("labels > 1")
    membership = F.struct(
        "bucket", (F.col("label") != F.col("host.label")).alias("is_guest")
    )
    unresolved = materialize(
        join_summary(labelled, mixed_buckets, ["bucket"])
        .groupBy("doc", "label", "n_bytes", "salt")
        .agg(
            F.max("host")["label"].alias("host"),
            F.collect_list(membership).alias("seats"),
        )
        .withColumn("home", F.xxhash64("host", F.col("host") == F.col("label")))
    )
    weighted_count = F.sum(F.greatest(F.col("n_bytes") / BLOCK_TEXT_BYTES, F.lit(1)))
    block_counts = summarize(
        unresolved, ["home"], blocks=F.ceil(weighted_count / BLOCK_TEXTS)
    )
    block = F.xxhash64("home", F.pmod(F.xxhash64("doc"), "blocks"))
    blocked = join_summary(unresolved, block_counts, ["home"])
    surrogate_key = F.monotonically_increasing_id().alias("ticket")
    return blocked.select("doc", "label", "seats", block.alias("block"), surrogate_key)


def _assign_tiles(blocked: DataFrame) -> DataFrame:
    """Map each ``ticket`` to every ``tile`` in which it may have a match.

    Pairs where both texts have the bucket's dominant label need no tile. Texts are aggregated to
    one row per bucket and block before the join.
    """
    members = blocked.select("ticket", "block", F.inline("seats"))
    minority = members.where("is_guest")
    hot_keys = find_hot_keys(members, ["bucket"])

    def pair_blocks(left: DataFrame, right: DataFrame) -> DataFrame:
        left_blocks = left.groupBy("bucket", "block").agg(
            F.collect_list("ticket").alias("party")
        )
        right_blocks = right.select("bucket", F.col("block").alias("other")).distinct()
        return inner_join(left_blocks, right_blocks, ["bucket"], hot_keys)

    tile = F.sort_array(F.array("block", "other")).alias("tile")
    tiles = union_by_name(
        [pair_blocks(members, minority), pair_blocks(minority, members)]
    ).groupBy(tile)
    tile_members = tiles.agg(
        F.array_distinct(F.flatten(F.collect_list("party"))).alias("party")
    )
    return tile_members.select("tile", F.explode("party").alias("ticket"))


def _find_tile_links(
    blocked: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges that span the components formed by the verified pairs in each tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        batch = tile.combine_chunks().to_batches()[0]
        left_block, right_block = batch["tile"][0].as_py()
        blocks = batch["block"].to_numpy()
        row_indices = np.arange(len(batch))
        memberships = batch["seats"]
        buckets = IntegerSets(
            dense_ids(memberships.flatten().field("bucket")), list_lengths(memberships)
        )
        shingles = similarity.sets(batch["text"])
        keys = np.stack(
            [field.to_numpy() for field in batch["label"].flatten()], axis=1
        )
        _, first_rows, labels = np.unique(
            keys, axis=0, return_index=True, return_inverse=True
        )
        groups = labels.copy()
        for i in np.flatnonzero(blocks == left_block):
            pair_mask = (
                row_indices > i if left_block == right_block else blocks == right_block
            )
            candidates = np.flatnonzero(pair_mask & (groups != groups[i]))
            if len(candidates):
                candidates = candidates[buckets.overlaps(i, candidates) > 0]
                to_merge = groups[
                    np.append(candidates[similarity.linked(shingles, i, candidates)], i)
                ]
                groups[np.isin(groups, to_merge)] = to_merge.min()
        relabelled = first_rows[groups[first_rows] != labels[first_rows]]
        endpoints = {"doc": relabelled, "label": first_rows[groups[relabelled]]}
        return pa.table(
            {name: batch["label"].take(indices) for name, indices in endpoints.items()}
        )

    tiles = (
        blocked.join(texts, "doc")
        .join(_assign_tiles(blocked), "ticket")
        .groupBy("tile")
    )
    return tiles.applyInArrow(find_edges, f"doc {KEY_TYPE}, label {KEY_TYPE}")


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc`` key, ``n_shingles``, and the smallest key in its ``component``."""
    with workspace(docs.sparkSession, "sketches") as materialize:
        all_texts = select_keyed_texts(docs)
        sketch = compute_in_chunks(
            similarity.buckets, ["text"], "n_shingles bigint, buckets array<bigint>"
        )
        digest = F.unhex(F.sha2("text", 256)).alias("digest")
        n_bytes = F.octet_length("text").alias("n_bytes")
        sketched = materialize(
            salted(all_texts.select("doc", digest, n_bytes, sketch), "doc")
        )
        non_empty_docs = sketched.where("n_shingles > 0")
        deduplicated = summarize(
            non_empty_docs,
            ["digest", "n_bytes"],
            doc=F.min("doc"),
            buckets=F.first("buckets"),
        )
        distinct_docs = materialize(salted(deduplicated, "doc"))

        candidates = materialize(_find_shared_buckets(distinct_docs, materialize))
        candidate_texts = all_texts.join(candidates.hint("merge"), "doc", "left_semi")
        texts = materialize(
            candidate_texts.dropDuplicates(["doc"]).select("doc", "text")
        )
        labels = _link_to_central_texts(candidates, texts, similarity, materialize)
        edges = _find_tile_links(
            materialize(_assign_blocks(candidates, labels, materialize)),
            texts,
            similarity,
        )
        components = connected_components(labels.unionByName(edges), "doc", "label")

        by_text = distinct_docs.join(
            components.withColumnRenamed("node", "doc"), "doc", "left"
        )
        component = F.coalesce("component", "doc").alias("component")
        by_text = by_text.select("digest", "salts", component)
        empty_docs = sketched.where("n_shingles = 0").withColumn(
            "component", F.col("doc")
        )
        result = union_by_name(
            [join_summary(non_empty_docs, by_text, ["digest"]), empty_docs]
        )
        return materialize_result(
            result.select("doc", "n_shingles", "component"), "near-duplicates"
        )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true when
    that is the row's own id. A text that is null or has no words has no shingles and matches
    nothing. Rows that share an id are each evaluated on their own text, so duplicate rows get
    identical results. Null ids sort last. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return _assign_components(docs, similarity).select(
        id_from_key("doc").alias("doc_id"),
        "n_shingles",
        id_from_key("component").alias("component_id"),
        (F.col("doc.id") == F.col("component.id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`near_duplicate_groups` group.

    The row with the smallest id is kept; ties between different texts are broken by hash.
    """
    representatives = (
        _assign_components(docs, similarity)
        .where("doc = component")
        .select("doc")
        .distinct()
    )
    keyed_docs = pack_columns(docs, doc=row_key("doc_id", "text")).dropDuplicates(
        ["doc"]
    )
    return unpack_columns(
        keyed_docs.join(representatives, "doc", "left_semi").select("row")
    )
