"""Main-text extraction using wrappers inferred from all the pages of each host.

1. Parse each page once and collapse repeated elements to get its shape: an expression without repetition counts.
2. Aggregate slot statistics by host and shape, which reduces large hosts before any shuffle.
   Texts that appear on at least half of a host's pages become constants, which anchor the alignment.
3. Merge each host's shapes into its wrapper by sequential alignment, first within buckets and then across them.
4. Match each shape against the wrapper. Statistics pooled by position distinguish content from template text.
5. Keep each page's article blocks, plus its loose blocks if they make up a large share of its text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerhound.llm.batches import groups, rebatch_by_text_size
from ledgerhound.llm.html_tokens import parse_page
from ledgerhound.llm.main_region import (
    DOMINANT_SHARE,
    MIN_TEMPLATE_PAGES,
    Evidence,
    Role,
    assign_slot_roles,
)
from ledgerhound.llm.text import limit_arrow_batch_size, null_to_empty, sanitize_text
from ledgerhound.llm.wrappers import (
    Node,
    merge_into_wrapper,
    fold_repeats,
    generalise_long_runs,
)
from ledgerhound.operators.joins import lookup_join
from ledgerhound.session import materialize_as_table

_BUCKETS_PER_HOST = 256

# No new branches are added once a wrapper reaches this size. Slots missing from it are grouped by path.
_MAX_WRAPPER_NODES = 1000

_PARSED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "host": pa.string(),
        "shape_id": pa.int64(),
        "shape": pa.string(),
        "blocks": pa.list_(pa.string()),
        "block_slots": pa.list_(pa.int32()),
        "slots": pa.list_(pa.struct({"chars": pa.int64(), "text_hash": pa.int64()})),
        "page_hash": pa.int64(),
    }
)
_WRAPPER_SCHEMA = "host string, part long, pages long, expression string"


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Return the id, URL and article ``text`` for each row of ``page_id``, ``url`` and ``html``.

    The text consists of the article's blocks in page order, with character references decoded and single spaces
    within and between blocks. Pages are parsed in full and never truncated, however long, nested or malformed.

    Null, empty and boilerplate-only pages produce empty text. Pages whose URL has no host share one wrapper,
    and a single-page host uses that page as its wrapper. Duplicate rows and rows with null ids are preserved.
    Other columns are ignored, and empty input produces no rows.
    """
    parsed_df = _materialize_parsed_pages(pages_df)
    shapes_df = _aggregate_shapes(parsed_df)
    roles_df = _with_pooled_evidence(shapes_df).mapInArrow(
        _classify_slots, "host string, shape_id long, roles array<int>"
    )
    blocks_df = parsed_df.select(
        "page_id", "url", "host", "shape_id", "blocks", "block_slots", "slots.chars"
    )
    return lookup_join(
        blocks_df, materialize_as_table(roles_df), ["host", "shape_id"]
    ).select(
        "page_id", "url", F.array_join(_select_article_blocks(), " ").alias("text")
    )


def infer_wrappers(pages_df: DataFrame) -> DataFrame:
    """Return each ``host`` with its ``pages`` count and wrapper ``expression``, readable by ``Node.from_json``."""
    return _build_wrappers(_aggregate_shapes(_materialize_parsed_pages(pages_df)))


def _select_article_blocks() -> Column:
    def count_chars(min_role: Role) -> Column:
        lengths = F.zip_with(
            "chars",
            "roles",
            lambda chars, role: F.when(role >= min_role.value, chars).otherwise(0),
        )
        return F.aggregate(
            lengths, F.lit(0).cast("long"), lambda total, chars: total + chars
        )

    def filter_blocks(min_role: Role) -> Column:
        return F.filter(
            "blocks",
            lambda _, index: F.get("roles", F.get("block_slots", index))
            >= min_role.value,
        )

    article_dominates = count_chars(Role.ARTICLE) >= DOMINANT_SHARE * count_chars(
        Role.LOOSE
    )
    return F.when(article_dominates, filter_blocks(Role.ARTICLE)).otherwise(
        filter_blocks(Role.LOOSE)
    )


def _materialize_parsed_pages(pages_df: DataFrame) -> DataFrame:
    host = F.lower(
        F.regexp_extract(null_to_empty("url"), r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#]*)", 1)
    )
    input_df = limit_arrow_batch_size(pages_df).select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        host.alias("host"),
        sanitize_text("html").alias("text"),
    )
    return materialize_as_table(
        input_df.mapInArrow(_parse_pages, from_arrow_schema(_PARSED_SCHEMA))
    )


def _aggregate_shapes(parsed_df: DataFrame) -> DataFrame:
    """Return one row per host and ``shape``, with its ``pages`` count, slot ``evidence`` and host ``constants``."""
    keys = ["host", "shape_id"]
    hash_bounds = [
        agg_fn(name)
        for name in ("held.text_hash", "page_hash")
        for agg_fn in (F.min, F.max)
    ]
    evidence_df = (
        parsed_df.select(
            *keys, "page_hash", F.posexplode("slots").alias("slot", "held")
        )
        .groupBy(*keys, "slot")
        .agg(F.array(F.count("*"), F.sum("held.chars"), *hash_bounds).alias("evidence"))
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("slot", "evidence")))[
                "evidence"
            ].alias("evidence")
        )
    )
    shapes_df = parsed_df.groupBy(*keys, "shape").agg(F.count("*").alias("pages"))
    shapes_df = materialize_as_table(shapes_df.join(evidence_df.hint("merge"), keys))
    return lookup_join(shapes_df, _aggregate_hosts(shapes_df), ["host"])


def _aggregate_hosts(shapes_df: DataFrame) -> DataFrame:
    """Return each host's ``host_pages`` count and ``constants``: hashes of texts frequent enough to be template."""
    evidence = _unpack_evidence("held")
    page_counts_df = materialize_as_table(
        shapes_df.groupBy("host").agg(F.sum("pages").alias("host_pages"))
    )
    recurring_df = (
        shapes_df.select("host", F.explode("evidence").alias("held"))
        .where(evidence.lowest_text == evidence.highest_text)
        .groupBy("host", evidence.lowest_text.alias("text_hash"))
        .agg(
            F.sum(evidence.pages).alias("pages"),
            (F.min(evidence.lowest_page) == F.max(evidence.highest_page)).alias(
                "is_copy"
            ),
        )
        .where((F.col("pages") >= MIN_TEMPLATE_PAGES) & ~F.col("is_copy"))
    )
    constants_df = (
        lookup_join(materialize_as_table(recurring_df), page_counts_df, ["host"])
        .where(2 * F.col("pages") >= F.col("host_pages"))
        .groupBy("host")
        .agg(F.collect_list("text_hash").alias("constants"))
    )
    return materialize_as_table(
        page_counts_df.join(constants_df.hint("merge"), "host", "left")
    )


def _build_wrappers(shapes_df: DataFrame) -> DataFrame:
    """Build one wrapper per host, aligning parts in hash order so the result is independent of storage layout."""
    wrappers_df = shapes_df.withColumnRenamed("shape", "text").mapInArrow(
        _shapes_to_wrappers, _WRAPPER_SCHEMA
    )
    for num_buckets in (_BUCKETS_PER_HOST, 1):
        wrappers_df = (
            wrappers_df.withColumn(
                "bucket",
                F.concat_ws(
                    " ", F.pmod("part", F.lit(num_buckets)).cast("string"), "host"
                ),
            )
            .repartition("bucket")
            .sortWithinPartitions("bucket", "part")
            .mapInArrow(_align_buckets, _WRAPPER_SCHEMA)
        )
    return wrappers_df.drop("part")


def _with_pooled_evidence(shapes_df: DataFrame) -> DataFrame:
    """Return each shape as ``text``, with evidence ``pooled`` by slot position across all of the host's pages."""
    keys = ["host", "shape_id"]
    wrappers_df = materialize_as_table(
        _build_wrappers(shapes_df).select("host", F.col("expression").alias("text"))
    )
    located_df = lookup_join(shapes_df, wrappers_df, ["host"]).mapInArrow(
        _locate_slots,
        "host string, shape_id long, evidence array<array<long>>, place array<long>",
    )
    exploded_df = located_df.select(
        *keys, F.posexplode(F.arrays_zip("evidence", "place")).alias("slot", "found")
    )
    slots_df = materialize_as_table(exploded_df.select(*keys, "slot", "found.*"))
    aggs = zip(
        (F.sum, F.sum, F.min, F.max, F.min, F.max),
        _unpack_evidence("evidence"),
        strict=True,
    )
    positions_df = slots_df.groupBy("host", "place").agg(
        F.array(*[agg_fn(col) for agg_fn, col in aggs]).alias("pooled")
    )
    pooled_df = (
        lookup_join(
            slots_df.drop("evidence"),
            materialize_as_table(positions_df),
            ["host", "place"],
        )
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("slot", "pooled")))["pooled"].alias(
                "pooled"
            )
        )
    )
    return (
        shapes_df.drop("constants")
        .withColumnRenamed("shape", "text")
        .join(pooled_df.hint("merge"), keys)
    )


def _unpack_evidence(name: str) -> Evidence:
    """Unpack an evidence array column into one column per ``Evidence`` field."""
    return Evidence(*[F.col(name)[index] for index in range(len(Evidence._fields))])


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_text_size(batches):
        yield pa.RecordBatch.from_pylist(
            [
                page | _extract_page_structure(page["text"])
                for page in chunk.to_pylist()
            ],
            _PARSED_SCHEMA,
        )


def _extract_page_structure(html: str) -> dict[str, object]:
    tree, blocks = parse_page(html)
    fold_repeats(tree)
    block_slots, slots = [0] * len(blocks), []
    for slot_index, slot in enumerate(tree.slots()):
        text = " ".join(blocks[block_index] for block_index in slot.filling)
        slots.append((len(text), _hash(text)))
        for block_index in slot.filling:
            block_slots[block_index] = slot_index
        slot.filling = []
    shape = tree.to_json()
    # Duplicates of an article share the same longest block, even if the surrounding ads differ.
    page_hash = _hash(max(blocks, key=len, default=""))
    return {
        "shape_id": _hash(shape),
        "shape": shape,
        "blocks": blocks,
        "block_slots": block_slots,
        "slots": slots,
        "page_hash": page_hash,
    }


def _build_sample_tree(
    shape: str, evidence: list[list[int]], constants: list[int] | None
) -> Node:
    """Deserialize a shape into a tree ready for alignment, with each slot holding its own index."""
    sample = Node.from_json(shape)
    constant_hashes = set(constants or ())
    for index, (slot, stats) in enumerate(
        zip(sample.slots(), map(Evidence._make, evidence), strict=True)
    ):
        slot.filling = [index]
        if (
            stats.lowest_text == stats.highest_text
            and stats.lowest_text in constant_hashes
        ):
            slot.constant = stats.lowest_text
    generalise_long_runs(sample)
    return sample


def _shapes_to_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_expression(row: dict) -> str:
        wrapper = _build_sample_tree(row["text"], row["evidence"], row["constants"])
        for slot in wrapper.slots():
            slot.filling = []
        return wrapper.to_json()

    for chunk in rebatch_by_text_size(batches):
        expressions = pa.array(map(build_expression, chunk.to_pylist()), pa.string())
        columns = [chunk["host"], chunk["shape_id"], chunk["pages"], expressions]
        yield pa.record_batch(columns, ["host", "part", "pages", "expression"])


def _align_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, bucket_batches in groups(batches, "bucket"):
        rows = (
            row
            for batch in bucket_batches
            for row in batch.drop_columns("bucket").to_pylist()
        )
        merged = next(rows)
        wrapper = Node.from_json(merged["expression"])
        for row in rows:
            under_node_limit = sum(1 for _ in wrapper.walk()) < _MAX_WRAPPER_NODES
            merge_into_wrapper(
                wrapper, Node.from_json(row["expression"]), grow=under_node_limit
            )
            merged["pages"] += row["pages"]
        yield pa.RecordBatch.from_pylist([merged | {"expression": wrapper.to_json()}])


def _classify_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def get_roles(row: dict) -> list[Role]:
        is_template = [
            Evidence(*stats).is_template(row["host_pages"]) for stats in row["pooled"]
        ]
        avg_chars = [
            stats.chars / stats.pages for stats in map(Evidence._make, row["evidence"])
        ]
        return assign_slot_roles(Node.from_json(row["text"]), avg_chars, is_template)

    for chunk in rebatch_by_text_size(batches):
        roles = pa.array(
            [get_roles(row) for row in chunk.to_pylist()], pa.list_(pa.int32())
        )
        yield chunk.select(["host", "shape_id"]).append_column("roles", roles)


def _locate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def get_positions(row: dict) -> list[int]:
        return _match_slots(
            Node.from_json(row["text"]),
            _build_sample_tree(row["shape"], row["evidence"], row["constants"]),
        )

    for chunk in rebatch_by_text_size(batches):
        positions = pa.array(
            map(get_positions, chunk.to_pylist()), pa.list_(pa.int64())
        )
        yield chunk.select(["host", "shape_id", "evidence"]).append_column(
            "place", positions
        )


def _match_slots(wrapper: Node, sample: Node) -> list[int]:
    """Return a position hash for each sample slot, from its matching wrapper slot or, if unmatched, its path."""
    for index, slot in enumerate(wrapper.slots()):
        slot.filling = [f"slot {index}"]
    merge_into_wrapper(wrapper, sample)
    positions, path_counts = {}, Counter()
    # Number constants first so their positions do not depend on how much content precedes them.
    for path, slot in sorted(
        _iter_leaf_paths(wrapper), key=lambda entry: entry[1].constant is None
    ):
        position = next(
            (entry for entry in slot.filling if isinstance(entry, str)), None
        )
        if position is None:
            path_counts[path] += 1
            position = f"{path} {path_counts[path]}"
        positions |= {
            entry: _hash(position) for entry in slot.filling if isinstance(entry, int)
        }
    return [positions[index] for index in range(len(positions))]


def _iter_leaf_paths(node: Node, parent_path: str = "") -> Iterator[tuple[str, Node]]:
    for member in node.members():
        path = f"{parent_path}/{member.label}"
        yield from (
            _iter_leaf_paths(member, path) if member.children else [(path, member)]
        )


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1
