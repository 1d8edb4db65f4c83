"""Near-duplicate detection using LSH over SetSketch registers, likelihood filtering and exact verification.

1. Rows with identical shingle sets are deduplicated to one representative.
2. Representatives with a matching band of registers hash to the same bucket.
3. Each is compared with the most frequent pivot among its buckets. This connects a large cluster of
   near-duplicates in linear time.
4. In every bucket that still spans multiple components, all cross-component pairs are compared. Bucket size is
   not capped. Skewed buckets are first pruned using exact counts of shared shingles, which removes members that
   share only a passage, for example, and are then split into tiles of bounded size.

Candidate pairs are only materialized within a tile. The first pass emits the members whose texts need to be
fetched, and the second emits a spanning forest of the verified edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.llm.batches import (
    from_byte_view,
    byte_view,
    chunk_slices,
    groups,
    rebatch_by_text_size,
)
from ledgerhound.llm.set_sketch import (
    REGISTERS,
    filter_candidate_pairs,
    shingle_sets,
    compute_sketches,
)
from ledgerhound.llm.text import (
    doc_id,
    limit_arrow_batch_size,
    row_no,
    sanitize_text,
    row_struct,
)
from ledgerhound.operators.graphs import connected_components, with_component_leader
from ledgerhound.operators.joins import lookup_join
from ledgerhound.session import materialize_as_table

# Maximum probability that a pair at the threshold shares no band. The widest band within this limit is used.
MAX_MISS_RATE = 1e-6

# A document's weight in a tile is its shingle count, floored at this value to bound the number of rows per tile.
_MIN_WEIGHT = 4096

# A bucket's tile count is quadratic in its slice count, so above this it is cheaper to prune by shingle counts first.
_SKEWED_BUCKET_SLICES = 4

_SKETCH_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, digest binary, registers binary"
)

# Join key from a sketch back to its text, even when many rows share an id.
_TEXT_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match when the Jaccard similarity of their ``words``-word shingle sets is at least ``threshold``."""

    words: int = 5
    threshold: float = 0.75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0.1 <= self.threshold <= 1:
            raise ValueError("words must be at least 1, and threshold from 0.1 to 1")

    def band_width(self) -> int:
        """Return the number of registers per LSH band."""
        miss_rates = {
            width: (1 - self.threshold**width) ** (REGISTERS // width)
            for width in range(1, 33)
        }
        return max(width for width, rate in miss_rates.items() if rate <= MAX_MISS_RATE)


def mark_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    slice_shingles: int = 1 << 20,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Shingles are built
    from the full text with A-Z lowercased and are compared by 64-bit hash. A tile holds two slices of a bucket,
    each of about ``slice_shingles`` shingles; this setting does not affect the result.

    A text shorter than the shingle size forms one shingle. Null, empty or blank texts have no shingles; like rows
    with a null id, they match nothing and are kept. Rows that share an id count as one document with the edges of
    all their texts, but each produces an output row. Other columns are ignored. Empty input produces no rows.
    """
    texts = (
        limit_arrow_batch_size(documents)
        .select(doc_id(), sanitize_text())
        .withColumn("text_hash", F.xxhash64("text"))
    )
    sketches = materialize_as_table(
        texts.mapInArrow(partial(_compute_sketches, similarity), _SKETCH_SCHEMA).select(
            "*", row_no()
        )
    )
    digest_groups = (
        sketches.dropna()
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("node"),
            F.min_by("row_no", "doc_id").alias("chosen"),
            F.count("*").alias("copies"),
        )
    )
    duplicate_groups = materialize_as_table(
        digest_groups.filter("copies > 1").drop("copies")
    )
    sketches_with_nodes = lookup_join(
        sketches, duplicate_groups, ["digest"]
    ).withColumn(
        "node", F.when(F.col("digest").isNotNull(), F.coalesce("node", "doc_id"))
    )
    search = _LinkSearch(texts, sketches.dropna(), similarity, slice_shingles)
    representatives = sketches_with_nodes.filter(
        "node is not null and row_no = coalesce(chosen, row_no)"
    )
    components = _assign_component_ids(
        search.links(representatives).union(_links_within_ids(sketches_with_nodes))
    )
    component_id = F.coalesce("component_id", "node", "doc_id")
    return lookup_join(
        sketches_with_nodes.select("doc_id", "n_shingles", "node"), components, ["node"]
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by ``mark_near_duplicates``, preserving all columns regardless of name."""
    duplicate_ids = materialize_as_table(
        mark_near_duplicates(documents, similarity).filter("not kept").select("doc_id")
    )
    return lookup_join(
        documents.select(doc_id(), row_struct()), duplicate_ids, ["doc_id"], "anti"
    ).select("row.*")


@dataclass(frozen=True)
class _LinkSearch:
    texts: DataFrame
    sketches: DataFrame
    similarity: SimilarityConfig
    slice_shingles: int

    def links(self, representatives: DataFrame) -> DataFrame:
        """Return enough edges (``node``, ``neighbour``) to form the same components as the full similarity graph."""
        members = self._shared_buckets(representatives)
        pivot_edges = self._confirmed_links(_build_pivot_buckets(members))
        clustered = materialize_as_table(
            with_component_leader(members, connected_components(pivot_edges), "doc_id")
        )
        regrouped = clustered.withColumns(
            {"side": F.col("leader"), "component": F.col("leader")}
        ).drop("leader", "pivot")
        return pivot_edges.union(
            self._confirmed_links(self._without_hopeless(regrouped))
        )

    def _shared_buckets(self, representatives: DataFrame) -> DataFrame:
        """Return the members of all non-singleton LSH buckets, with each bucket's smallest id as ``pivot``."""
        width = self.similarity.band_width()
        band_starts = range(1, REGISTERS - width + 2, width)
        band_hashes = F.array(
            *[
                F.xxhash64(F.lit(start), F.substring("registers", start, width))
                for start in band_starts
            ]
        )
        weight = F.greatest("n_shingles", F.lit(_MIN_WEIGHT)).alias("weight")
        bands = representatives.select(
            "row_no",
            "doc_id",
            weight,
            F.posexplode(band_hashes).alias("band", "bucket"),
        )
        buckets = bands.groupBy("bucket").agg(
            F.min("doc_id").alias("pivot"), F.count("*").alias("members")
        )
        shared_buckets = materialize_as_table(
            buckets.filter("members > 1").drop("members")
        )
        return materialize_as_table(
            lookup_join(bands, shared_buckets, ["bucket"], "inner")
        )

    def _without_hopeless(self, members: DataFrame) -> DataFrame:
        """Prune skewed buckets in linear time without losing any edges.

        A document can only match if the fraction of its shingles also found on another ``side`` meets the threshold.
        """
        skewed_buckets = materialize_as_table(
            self._slicing(members).filter(F.col("mixed_slices") > _SKEWED_BUCKET_SLICES)
        )
        if skewed_buckets.isEmpty():
            return members
        skewed_rows, other_rows = (
            lookup_join(members, skewed_buckets.select("bucket"), ["bucket"], how)
            for how in ("semi", "anti")
        )
        text_keys = self.sketches.select("row_no", *_TEXT_KEY).hint("merge")
        skewed_docs = materialize_as_table(
            skewed_rows.select("row_no", "side").distinct().join(text_keys, "row_no")
        )
        shingles = materialize_as_table(
            lookup_join(self.texts, skewed_docs, _TEXT_KEY, "inner").mapInArrow(
                partial(_with_shingles, self.similarity),
                "row_no long, side long, size long, shingles array<long>",
            )
        ).select("row_no", "side", "size", F.explode("shingles").alias("shingle"))
        shingle_flags = shingles.groupBy("shingle").agg(
            (F.min("side") < F.max("side")).alias("is_shared")
        )
        candidates = (
            lookup_join(
                shingles,
                materialize_as_table(
                    shingle_flags.filter("is_shared").select("shingle")
                ),
                ["shingle"],
                "semi",
            )
            .groupBy("row_no", "size")
            .count()
            .filter(F.col("count") / F.col("size") >= self.similarity.threshold)
        )
        candidate_rows = lookup_join(
            skewed_rows,
            materialize_as_table(candidates.select("row_no")),
            ["row_no"],
            "semi",
        )
        return materialize_as_table(other_rows.unionByName(candidate_rows))

    def _confirmed_links(self, members: DataFrame) -> DataFrame:
        """Return verified edges between members with the same ``bucket`` and a different ``side``."""
        tiles = (
            self._tiles(members)
            .join(self.sketches.drop("digest").hint("merge"), "row_no")
            .drop("row_no")
        )
        candidates = materialize_as_table(
            _repartition_by_tile(tiles).mapInArrow(
                partial(_filter_candidate_rows, self.similarity), tiles.schema
            )
        )
        candidate_texts = lookup_join(
            self.texts, candidates.select(*_TEXT_KEY), _TEXT_KEY, "semi"
        ).dropDuplicates(_TEXT_KEY)
        tiles_with_texts = _repartition_by_tile(
            candidates.join(candidate_texts.hint("merge"), _TEXT_KEY)
        )
        edges = tiles_with_texts.mapInArrow(
            partial(_verify_candidate_pairs, self.similarity),
            "node long, neighbour long",
        )
        return materialize_as_table(edges)

    def _slicing(self, members: DataFrame) -> DataFrame:
        """For each bucket with multiple sides, return its largest side and the slice counts for it and the rest.

        Slices of the largest side (by weight) are never paired with each other, so a huge component with a few
        outliers has linear cost. A small bucket uses a single slice for all members.
        """
        side_weights = members.groupBy("bucket", "side").agg(
            F.sum("weight").alias("weight")
        )
        buckets = side_weights.groupBy("bucket").agg(
            F.max_by("side", "weight").alias("main_side"),
            F.max("weight").alias("main"),
            F.sum("weight").alias("all"),
        )
        main_weight = F.col("main")
        total_weight = F.col("all")
        return buckets.filter(total_weight > main_weight).select(
            "bucket",
            "main_side",
            F.ceil((total_weight - main_weight) / self.slice_shingles).alias(
                "mixed_slices"
            ),
            F.when(
                total_weight > self.slice_shingles,
                F.ceil(main_weight / self.slice_shingles),
            )
            .otherwise(0)
            .alias("main_slices"),
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Assign members to tiles so that every cross-side pair in a bucket shares a tile."""
        mixed_slices = F.col("mixed_slices")
        main_slices = F.col("main_slices")
        is_main = (F.col("side") == F.col("main_side")) & (main_slices > 0)
        row_hash = F.xxhash64("row_no")
        slice_id = F.when(
            is_main, mixed_slices + F.pmod(row_hash, main_slices)
        ).otherwise(F.pmod(row_hash, mixed_slices))
        partner_slices = F.sequence(
            F.lit(0), mixed_slices + F.when(is_main, 0).otherwise(main_slices) - 1
        )
        return (
            lookup_join(
                members,
                materialize_as_table(self._slicing(members)),
                ["bucket"],
                "inner",
            )
            .select(
                "*", slice_id.alias("slice"), F.explode(partner_slices).alias("partner")
            )
            .select(
                F.xxhash64(
                    "bucket",
                    F.least("slice", "partner"),
                    F.greatest("slice", "partner"),
                ).alias("tile"),
                F.signum(F.col("slice") - F.col("partner")).cast("byte").alias("half"),
                "band",
                "row_no",
                "side",
                "component",
            )
        )


def _build_pivot_buckets(members: DataFrame) -> DataFrame:
    """Build one band-independent bucket per pivot.

    The pivot is on one side, and the documents for which it is the most frequent pivot are on the other.
    """
    member_cols = ["row_no", "doc_id", "weight"]
    pivot_counts = (
        members.filter("doc_id != pivot").groupBy(*member_cols, "pivot").count()
    )
    top_pivot = F.max_by("pivot", F.struct("count", F.bitwise_not("pivot"))).alias(
        "bucket"
    )
    assigned_members = (
        pivot_counts.groupBy(*member_cols)
        .agg(top_pivot)
        .withColumn("side", F.lit(0).cast("long"))
    )
    pivots = (
        members.filter("doc_id = pivot")
        .select(*member_cols, F.col("pivot").alias("bucket"))
        .distinct()
    )
    pivot_buckets = materialize_as_table(
        assigned_members.unionByName(pivots.withColumn("side", F.lit(1).cast("long")))
    )
    return pivot_buckets.withColumns({"band": F.lit(0), "component": F.col("doc_id")})


def _links_within_ids(sketches_with_nodes: DataFrame) -> DataFrame:
    """Return edges from each id with multiple distinct texts to the representative of each text."""
    nodes = sketches_with_nodes.select("doc_id", "node").dropna()
    id_flags = nodes.groupBy("doc_id").agg(
        (F.min("node") < F.max("node")).alias("differs")
    )
    return lookup_join(
        nodes,
        materialize_as_table(id_flags.filter("differs").select("doc_id")),
        ["doc_id"],
        "semi",
    )


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile")


def _assign_component_ids(edges: DataFrame) -> DataFrame:
    components = connected_components(edges)
    component_ids = materialize_as_table(
        components.groupBy("leader").agg(F.min("node").alias("component_id"))
    )
    return lookup_join(components, component_ids, ["leader"]).drop("leader")


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute a sketch per row. ``digest`` identifies the shingle set and is null for rows that cannot match."""
    for batch in rebatch_by_text_size(batches):
        doc_shingles = shingle_sets(batch["text"], similarity.words)
        sizes = np.array([len(shingles) for shingles in doc_shingles])
        is_unmatchable = batch["doc_id"].is_null().to_numpy(zero_copy_only=False) | (
            sizes == 0
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": sizes,
                "digest": pa.array(
                    [xxhash.xxh3_128_digest(shingles) for shingles in doc_shingles],
                    pa.binary(),
                    mask=is_unmatchable,
                ),
                "registers": from_byte_view(
                    compute_sketches(doc_shingles).ravel(),
                    REGISTERS * np.arange(len(doc_shingles) + 1),
                ).cast(pa.binary()),
            }
        )


def _with_shingles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        doc_shingles = pa.array(
            [
                shingles.view(np.int64)
                for shingles in shingle_sets(batch["text"], similarity.words)
            ]
        )
        with_sizes = batch.select(["row_no", "side"]).append_column(
            "size", doc_shingles.value_lengths().cast(pa.int64())
        )
        yield with_sizes.append_column("shingles", doc_shingles)


def _iter_candidate_pairs(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each tile that has candidate pairs, with their row indices sorted by descending estimated similarity."""
    width = similarity.band_width()
    for _, tile_batches in groups(batches, "tile"):
        tile = pa.concat_batches(list(tile_batches))
        half = tile["half"].to_numpy()
        side = tile["side"].to_numpy()
        pairs = np.argwhere((half[:, None] == -half) & (side[:, None] < side))
        registers = byte_view(tile["registers"])[0].reshape(-1, REGISTERS)
        pairs, estimates = filter_candidate_pairs(
            registers, tile["n_shingles"].to_numpy(), pairs, similarity.threshold
        )
        if not len(pairs):
            continue
        # Skip pairs that collide in an earlier band; that band's bucket handles them.
        band = tile["band"][0].as_py()
        earlier_bands = registers[:, : band * width].reshape(len(tile), band, width)
        is_new = (
            ~(earlier_bands[pairs[:, 0]] == earlier_bands[pairs[:, 1]])
            .all(axis=2)
            .any(axis=1)
        )
        if is_new.any():
            yield tile, pairs[is_new][np.argsort(-estimates[is_new])]


def _filter_candidate_rows(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile, pairs in _iter_candidate_pairs(similarity, batches):
        yield tile.take(np.unique(pairs))


def _verify_candidate_pairs(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile, pairs in _iter_candidate_pairs(similarity, batches):
        texts = tile["text"]
        doc_shingles = [
            shingles
            for row_slice in chunk_slices(texts)
            for shingles in shingle_sets(texts[row_slice], similarity.words)
        ]
        components = tile["component"].to_numpy().copy()
        is_edge = np.zeros(len(pairs), bool)
        for i, (left, right) in enumerate(pairs.tolist()):
            if (
                components[left] != components[right]
                and _jaccard(doc_shingles[left], doc_shingles[right])
                >= similarity.threshold
            ):
                components[components == components[right]] = components[left]
                is_edge[i] = True
        yield pa.record_batch(
            [tile["doc_id"].take(endpoints) for endpoints in pairs[is_edge].T],
            ["node", "neighbour"],
        )


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return intersection_size / (len(left) + len(right) - intersection_size)
