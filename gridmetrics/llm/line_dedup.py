"""Line-level exact and near-duplicate removal with MinHash LSH, using only DataFrame operations.

1. Identical lines are deduplicated, starting map-side before the shuffle. Each distinct line gets a bucket per band.
2. Each line is compared with the hub (the most frequent member) of each of its buckets. This takes one
   comparison per spoke (non-hub member) and already connects a cluster of near-duplicates of any size.
3. Bucket members that remain in different components may still be similar. They are compared in blocks,
   using a bitmap prefilter with no false negatives, so no edge is lost.
4. Union-find computes the connected components, and the first line of each is kept.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.llm.components import find_roots
from gridmetrics.llm.frames import (
    ROW_KEY,
    evaluate_once,
    document_id,
    get_first_per_key,
    id_key,
    row_hash,
    text_bytes,
)
from gridmetrics.llm.shingles import (
    compute_band_keys,
    build_shingle_bitmaps,
    is_similar,
    may_be_similar,
)
from gridmetrics.llm.skew import broadcast_or_salted_join, salted_join
from gridmetrics.llm.staging import StagedTable

BLOCK_LINES = 1024

_LINE_POSITION_KEY = [*ROW_KEY, "line_no"]
# Line ids encode negated log frequency in the bits above monotonically_increasing_id, so frequent lines sort first.
_FREQUENCY_MULTIPLIER = 1 << 56


class SimilarityConfig(NamedTuple):
    """MinHash LSH settings. Lines match if their ``shingle_chars``-character shingles reach the Jaccard ``threshold``.

    The default bands give over 99% candidate recall at the threshold and nearly 100% at a similarity of 0.9 or more.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 10
    band_rows: int = 4


def dedup_lines(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Keep one line per connected component of similar lines: the first occurrence in the smallest ``doc_id``.

    Lines are split on LF and not normalised; equality is based on a 128-bit hash. Blank lines are always kept.
    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and
    ``removed_lines`` (zero-based). ``block_lines`` limits the work per task and does not affect the result.

    Null text is treated as empty, which is one blank line. Invalid UTF-8 bytes become U+FFFD. Long texts and lines
    are compared in full. A null id sorts as 0, and different texts with the same id are ordered by hash. Lines in
    duplicate rows are deduplicated like any others. Empty input produces empty output. Only the ``doc_id`` and
    ``text`` columns are read.
    """
    if not 0 < similarity.threshold <= 1 or min(similarity[1:]) < 1:
        raise ValueError(
            "the threshold must be in (0, 1], and the other parameters positive"
        )
    texts = docs.select(
        document_id(), id_key(), row_hash(), text_bytes().cast("string").alias("text")
    )
    occurrences = texts.select(
        *ROW_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "text")
    )

    lines = StagedTable(
        _get_distinct_lines(occurrences.filter(~_is_blank(F.col("text"))), similarity)
    )
    members = _get_bucket_members(lines.rows)
    candidate_ids = StagedTable(members.rows.select("line").distinct())
    candidates = _with_text(
        _join_staged(lines.rows, candidate_ids, "line", "semi"),
        candidate_ids.count,
        texts,
    )
    roots = _find_connected_components(
        lines.rows,
        members.rows,
        candidates.rows.select("line", "text"),
        similarity,
        block_lines,
    )

    components = _with_root(candidates.rows.select("line", *_LINE_POSITION_KEY), roots)
    first_occurrences = (
        components.groupBy("root")
        .agg(F.min(F.struct(*_LINE_POSITION_KEY)).alias("first"))
        .select("first.*")
    )
    kept_lines = StagedTable(
        _join_staged(lines.rows, candidate_ids, "line", "anti")
        .select(*_LINE_POSITION_KEY)
        .union(first_occurrences)
        .repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(F.collect_list("line_no").alias("kept"))
    )
    for table in (lines, members, candidate_ids, candidates, roots):
        table.discard()
    return _rebuild_documents(texts, kept_lines.rows)


def _is_blank(line: Column) -> Column:
    # The first-character check short-circuits for most lines, which avoids decoding the rest for the regex.
    return (F.ascii(line) <= ord(" ")) & ~line.rlike(r"\S")


def _join_staged(
    df: DataFrame,
    table: StagedTable,
    join_key: str,
    how: str = "inner",
    spread_by: str = "line",
) -> DataFrame:
    return broadcast_or_salted_join(
        df, table.rows, table.count, join_key, how, spread_by=spread_by
    )


def _with_root(df: DataFrame, roots: StagedTable) -> DataFrame:
    joined = broadcast_or_salted_join(
        df,
        roots.rows.toDF("line", "root"),
        roots.count,
        "line",
        "left",
        spread_by="line",
    )
    return joined.withColumn("root", F.coalesce("root", "line"))


def _get_distinct_lines(
    occurrences: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each distinct line's id, first position and LSH buckets. More frequent lines get smaller ids."""
    digest_cols = {
        "digest": F.xxhash64("text"),
        "second_digest": F.xxhash64(F.lit(1), "text"),
    }
    distinct_lines = (
        occurrences.withColumns(digest_cols)
        .groupBy(*digest_cols)
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct(*_LINE_POSITION_KEY)).alias("first"),
            F.first("text").alias("text"),
        )
        .select(*digest_cols, "copies", "first.*", "text")
    )
    band_keys = compute_band_keys(
        distinct_lines,
        list(digest_cols),
        ["copies", *_LINE_POSITION_KEY],
        *similarity[1:],
    )
    line_id = (
        F.monotonically_increasing_id()
        - F.floor(F.log2("copies")) * _FREQUENCY_MULTIPLIER
    )
    return band_keys.select(line_id.alias("line"), *_LINE_POSITION_KEY, "buckets")


def _get_bucket_members(lines: DataFrame) -> StagedTable:
    """Return ``bucket``, ``line`` and ``hub`` for buckets that contain more than one line."""
    entries = lines.select("line", F.explode("buckets").alias("bucket"))
    id_bounds = entries.groupBy("bucket").agg(
        F.min("line").alias("hub"), F.max("line").alias("last")
    )
    shared_buckets = StagedTable(
        id_bounds.filter(F.col("hub") != F.col("last")).drop("last")
    )
    members = StagedTable(_join_staged(entries, shared_buckets, "bucket"))
    shared_buckets.discard()
    return members


def _with_text(lines: DataFrame, num_lines: int, texts: DataFrame) -> StagedTable:
    """Look up each line's text by position, splitting only the documents that contain a requested line."""
    lines_by_doc = lines.groupBy("row_hash").agg(
        F.collect_list(F.struct("line", *_LINE_POSITION_KEY)).alias("wanted")
    )

    def extract_lines(line_texts: Column) -> Column:
        doc_lines = F.filter("wanted", lambda line: line["id_key"] == F.col("id_key"))
        return F.transform(
            doc_lines, lambda line: line.withField("text", line_texts[line["line_no"]])
        )

    joined = broadcast_or_salted_join(
        texts, lines_by_doc, num_lines, "row_hash", spread_by="id_key"
    )
    return StagedTable(
        get_first_per_key(
            joined.select(
                F.inline(evaluate_once(F.split("text", "\n"), extract_lines))
            ),
            ["line"],
            "line_no",
        )
    )


def _find_connected_components(
    lines: DataFrame,
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_lines: int,
) -> StagedTable:
    """Return the component roots of the graph whose edges connect similar lines that share a bucket."""
    spokes = members.filter(F.col("line") != F.col("hub"))
    roots = find_roots(
        _verify_candidate_pairs(spokes.select("hub", "line"), texts, similarity)
    )

    unresolved = _find_unresolved_spokes(
        _with_root(spokes.select("bucket", "line"), roots)
    )
    if not unresolved.count:
        return roots
    unresolved_ids = StagedTable(unresolved.rows.select("line").distinct())
    bitmaps = build_shingle_bitmaps(
        _join_staged(texts, unresolved_ids, "line", "semi"),
        "line",
        similarity.shingle_chars,
    )
    band_cols = [
        F.col("buckets")[band].alias(f"bucket_{band}")
        for band in range(similarity.bands)
    ]
    buckets = _join_staged(lines, unresolved_ids, "line", "semi").select(
        "line", *band_cols
    )
    enriched_spokes = StagedTable(
        unresolved.rows.join(bitmaps.hint("merge"), "line").join(
            buckets.hint("merge"), "line"
        )
    )
    pairs = _find_cross_component_pairs(enriched_spokes.rows, similarity, block_lines)
    final_roots = find_roots(
        _verify_candidate_pairs(pairs, texts, similarity).union(roots.rows)
    )
    for table in (roots, unresolved, unresolved_ids, enriched_spokes):
        table.discard()
    return final_roots


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the line id pairs that meet the similarity threshold, as ``left`` and ``right``."""
    distinct_pairs = StagedTable(pairs.toDF("left", "right").distinct()).rows
    joined = distinct_pairs
    for side, other_side in (("left", "right"), ("right", "left")):
        joined = salted_join(
            joined,
            texts.toDF(side, f"{side}_text"),
            side,
            spread_by=other_side,
            sample_from=distinct_pairs,
        )
    is_match = is_similar(
        F.col("left_text"),
        F.col("right_text"),
        similarity.shingle_chars,
        similarity.threshold,
    )
    return joined.filter(is_match).select("left", "right")


def _find_unresolved_spokes(spokes: DataFrame) -> StagedTable:
    """Return spokes that span multiple components within a bucket, flagging those outside the largest as ``stray``."""
    component_sizes = spokes.groupBy("bucket", "root").agg(F.count("*").alias("size"))
    buckets = StagedTable(
        component_sizes.groupBy("bucket")
        .agg(F.sum("size").alias("size"), F.max(F.struct("size", "root")).alias("main"))
        .withColumns(
            {"strays": F.col("size") - F.col("main.size"), "main": F.col("main.root")}
        )
        .filter(F.col("strays") > 0)
    )
    unresolved = StagedTable(
        _join_staged(spokes, buckets, "bucket").withColumn(
            "stray", F.col("root") != F.col("main")
        )
    )
    buckets.discard()
    return unresolved


def _find_cross_component_pairs(
    spokes: DataFrame, similarity: SimilarityConfig, block_lines: int
) -> DataFrame:
    """Return candidate pairs between each ``stray`` spoke and the spokes of other components in its bucket.

    A pair that shares multiple buckets is evaluated only in the first one.
    """

    def assign_block(count_col: str) -> Column:
        return F.pmod(F.xxhash64("line"), F.ceil(F.col(count_col) / block_lines))

    def explode_blocks(count_col: str) -> Column:
        return F.explode(
            F.sequence(F.lit(0), F.ceil(F.col(count_col) / block_lines) - 1)
        )

    left_df = spokes.filter("stray").select(
        "*",
        assign_block("strays").alias("down"),
        explode_blocks("size").alias("across"),
    )
    right_df = spokes.select(
        "*",
        explode_blocks("strays").alias("down"),
        assign_block("size").alias("across"),
    )
    left_id = F.col("one.line")
    right_id = F.col("other.line")
    band_keys = [
        (F.col(f"one.bucket_{band}"), F.col(f"other.bucket_{band}"))
        for band in range(similarity.bands)
    ]
    first_shared_bucket = F.coalesce(
        *(F.when(left_key == right_key, left_key) for left_key, right_key in band_keys)
    )
    return (
        left_df.alias("one")
        .join(right_df.alias("other").hint("merge"), ["bucket", "down", "across"])
        .filter(
            (F.col("one.root") != F.col("other.root"))
            & (~F.col("other.stray") | (left_id < right_id))
        )
        .filter(
            (F.col("bucket") == first_shared_bucket)
            & may_be_similar("one", "other", similarity.threshold)
        )
        .select(F.least(left_id, right_id), F.greatest(left_id, right_id))
    )


def _rebuild_documents(texts: DataFrame, kept_lines: DataFrame) -> DataFrame:
    """Rebuild each document from its blank lines and ``kept_lines``. Among duplicate rows, only one keeps the latter."""

    def rebuild_document(lines: Column) -> Column:
        line_numbers = F.sequence(F.lit(0), F.size(lines) - 1)
        duplicate_lines = F.filter(
            F.array_except(line_numbers, "kept"),
            lambda line_no: ~_is_blank(lines[line_no]),
        )

        def drop_lines(removed_lines: Column) -> Column:
            remaining_lines = F.transform(
                F.array_except(line_numbers, removed_lines),
                lambda line_no: lines[line_no],
            )
            return F.struct(
                F.concat_ws("\n", remaining_lines).alias("text"),
                F.size(lines).cast("long").alias("n_lines"),
                F.size(removed_lines).cast("long").alias("n_removed"),
                removed_lines.alias("removed_lines"),
            )

        return evaluate_once(duplicate_lines, drop_lines)

    is_first_copy = (
        F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy(*ROW_KEY)) == 1
    )
    return (
        texts.join(kept_lines.hint("merge"), ROW_KEY, "left")
        .withColumn(
            "kept",
            F.coalesce(
                F.when(is_first_copy, F.col("kept")), F.array().cast("array<int>")
            ),
        )
        .select(
            "doc_id",
            F.inline(F.transform(F.array(F.split("text", "\n")), rebuild_document)),
        )
    )
