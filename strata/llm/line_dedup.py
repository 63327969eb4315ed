"""Line-level deduplication: remove blocks of lines that also appear in an earlier document.

A *seed* is a minimal run of lines long enough to count as a block; every common block is covered by common seeds.
For each seed containing a rare line, a document is paired with the earliest document that has that seed, so a seed
in n documents produces n - 1 pairs. Each pair is aligned by patience diff on line hashes, and the aligned blocks are
deleted from the later document, including moved and repeated ones. An alignment matches each line only once and can
therefore split a block, so any duplicate seeds it misses are deleted too.

The shorter document of a pair (the *guest*) is shuffled to the longer one (the *host*), so the cost of a pair scales
with the guest's shared lines. A book that quotes or is quoted by thousands of pages is therefore neither replicated
nor rescanned for each page.

Frequent lines (boilerplate, widely quoted passages, texts with thousands of copies) generate no pairs, which avoids
replicating the earliest document to all the others. They are still deduplicated: a seed of frequent lines is deleted
if an earlier document has the identical seed. A line is thus deleted if and only if it is part of a block found in a
single earlier document, regardless of its frequency in the corpus.

Lines are split on line feeds and trimmed before comparison. Documents are ordered by ascending ``doc_id``, nulls
last, with ties broken by a hash of the text. Duplicate rows are treated as one document and get the same result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.arrays import objects
from strata.llm.corpus import document_key, keyed_rows
from strata.llm.execution import bind, ship_library, limit_arrow_batch_size, store
from strata.llm.patience import align_with_moves, candidate_positions
from strata.llm.seeds import generate_seeds
from strata.operators.joins import lookup_join

MIN_BLOCK_CHARS = 50
RARE_OCCURRENCES = 100

# Target number of guest lines per batch. The host's line count is used instead if it is larger.
_ALIGNMENT_BATCH_LINES = 4096
_MATCHES_TYPE = pa.list_(
    pa.struct({"guest": pa.int32(), "at_guest": pa.int32(), "at_host": pa.int32()})
)
_SEEDS_TYPE = pa.list_(
    pa.struct(
        {
            "first_line": pa.int32(),
            "n_lines": pa.int32(),
            "seed": pa.binary(),
            "rare": pa.bool_(),
        }
    )
)


def common_blocks(
    docs: DataFrame,
    min_block_chars: int = MIN_BLOCK_CHARS,
    rare_occurrences: int = RARE_OCCURRENCES,
) -> DataFrame:
    """Return the duplicate blocks to delete.

    The columns are ``doc_id``, ``first_line`` (zero-based), ``n_lines``, ``source_id`` and ``source_line``.
    A block needs at least ``min_block_chars`` characters, since shorter ones match by chance. A line is rare if it
    occurs at most ``rare_occurrences`` times in the corpus. Only aligned blocks have a source. Blocks may overlap.
    """
    blocks = _find_duplicate_blocks(docs, min_block_chars, rare_occurrences)
    source_id = F.col("source.doc_id").alias("source_id")
    return blocks.select(
        "doc.doc_id", "first_line", "n_lines", source_id, "source_line"
    )


def delete_common_blocks(
    docs: DataFrame,
    min_block_chars: int = MIN_BLOCK_CHARS,
    rare_occurrences: int = RARE_OCCURRENCES,
) -> DataFrame:
    """Return each input row as the struct ``row``, with its deduplicated ``text``, ``n_lines`` and ``n_deleted``.

    Lines outside duplicate blocks are unchanged, even if repeated within a document. Null text stays null and has
    zero lines; text with every line deleted becomes an empty string.
    """
    line_numbers = F.explode(
        F.sequence("first_line", F.col("first_line") + F.col("n_lines") - 1)
    ).alias("line_no")
    duplicate_lines = _find_duplicate_blocks(
        docs, min_block_chars, rare_occurrences
    ).select("doc", line_numbers)
    deletions = store(
        duplicate_lines.groupBy("doc").agg(F.collect_set("line_no").alias("deleted"))
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "deleted"
        )
        return F.array_join(
            F.transform(remaining_indices, lambda line_no: lines[line_no]), "\n"
        )

    text = F.col("row.text")
    lines = F.split("row.text", "\n")
    return lookup_join(keyed_rows(docs), deletions, "doc").select(
        "row",
        F.when(F.col("deleted").isNull() | text.isNull(), text)
        .otherwise(bind(lines, join_remaining_lines))
        .alias("text"),
        F.coalesce(F.array_size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("deleted"), F.lit(0)).cast("long").alias("n_deleted"),
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_block_chars: int = MIN_BLOCK_CHARS,
    rare_occurrences: int = RARE_OCCURRENCES,
) -> DataFrame:
    """Remove duplicate blocks from ``text`` and drop rows that become blank as a result."""
    cleaned = delete_common_blocks(docs, min_block_chars, rare_occurrences)
    retained_docs = cleaned.filter(
        (F.col("n_deleted") == 0) | F.col("text").rlike(r"\S")
    )
    return retained_docs.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _find_duplicate_blocks(
    docs: DataFrame, min_block_chars: int, rare_occurrences: int
) -> DataFrame:
    shared_lines = store(
        _shared_lines(docs, rare_occurrences).withColumn("size", F.size("lines"))
    )
    duplicate_seeds = store(_repeated_seeds(shared_lines, min_block_chars))
    pairs = duplicate_seeds.filter("rare").select("doc", "size", "source").distinct()
    matched_lines = _aligned_lines(_build_alignment_batches(pairs, shared_lines))

    diagonal_keys = ["doc", "source", "shift"]
    # Gaps and islands: line number minus row number is constant within a run of consecutive lines.
    run_id = F.col("line_no") - F.row_number().over(
        Window.partitionBy(*diagonal_keys).orderBy("line_no")
    )
    span_aggs = [
        F.min("line_no").alias("first_line"),
        F.count("*").cast("int").alias("n_lines"),
    ]
    runs = (
        matched_lines.withColumn("run", run_id)
        .groupBy(*diagonal_keys, "run")
        .agg(*span_aggs, F.sum("chars").alias("chars"))
    )
    block_cols = [
        "doc",
        "first_line",
        "n_lines",
        "source",
        (F.col("first_line") + F.col("shift")).alias("source_line"),
    ]
    aligned_blocks = store(
        runs.filter(F.col("chars") >= min_block_chars).select(*block_cols)
    )
    return aligned_blocks.unionByName(
        _unaligned_blocks(duplicate_seeds, aligned_blocks), allowMissingColumns=True
    )


def _shared_lines(docs: DataFrame, rare_occurrences: int) -> DataFrame:
    """Collect, in order, each document's lines that also occur in another document. Only these can be aligned."""
    trimmed = F.btrim("line", F.lit(" \t\r"))
    lines = store(
        docs.select(document_key().alias("doc"), "text")
        .select("doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .select(
            "doc",
            "line_no",
            F.unhex(F.md5(trimmed)).alias("digest"),
            F.length(trimmed).alias("chars"),
        )
    )
    shared_digests = (
        lines.groupBy("digest")
        .agg(
            F.min("doc").alias("first_holder"),
            F.max("doc").alias("last_holder"),
            F.count("*").alias("occurrences"),
        )
        .filter(F.col("first_holder") != F.col("last_holder"))
        .select("digest", (F.col("occurrences") <= rare_occurrences).alias("rare"))
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("line_no", "digest", "chars", "rare"))
    )
    return (
        lookup_join(lines, shared_digests, "digest", "inner")
        .distinct()
        .groupBy("doc")
        .agg(sorted_lines.alias("lines"))
    )


def _repeated_seeds(shared_lines: DataFrame, min_block_chars: int) -> DataFrame:
    """Return seeds that also occur in an earlier document, with the earliest such document as ``source``."""
    ship_library(shared_lines.sparkSession)

    @F.arrow_udf(
        "array<struct<first_line int, n_lines int, seed binary, rare boolean>>"
    )
    def extract_seeds(
        line_numbers: pa.Array, digests: pa.Array, char_counts: pa.Array, rare: pa.Array
    ) -> pa.Array:
        documents = zip(*map(objects, (line_numbers, digests, char_counts, rare)))
        return pa.array(
            [list(generate_seeds(*lines, min_block_chars)) for lines in documents],
            _SEEDS_TYPE,
        )

    seeds_col = extract_seeds(
        "lines.line_no", "lines.digest", "lines.chars", "lines.rare"
    )
    with limit_arrow_batch_size(shared_lines.sparkSession):
        seeds = store(shared_lines.select("doc", "size", F.inline(seeds_col)))
    seed_sources = seeds.groupBy("seed").agg(F.min("doc").alias("source"))
    return (
        lookup_join(seeds, seed_sources, "seed", "inner")
        .filter(F.col("source") != F.col("doc"))
        .drop("seed")
    )


def _unaligned_blocks(
    duplicate_seeds: DataFrame, aligned_blocks: DataFrame
) -> DataFrame:
    """Return duplicate seeds not contained in any aligned block, merging those that overlap."""
    start = F.col("first_line")
    end = F.col("first_line") + F.col("n_lines")
    intervals = duplicate_seeds.select("doc", start, end.alias("end")).unionByName(
        aligned_blocks.select("doc", start, end.alias("aligned_end")),
        allowMissingColumns=True,
    )
    running_window = Window.partitionBy("doc").orderBy("first_line")
    max_aligned_end = F.coalesce(F.max("aligned_end").over(running_window), F.lit(0))
    max_previous_end = F.coalesce(
        F.max("end").over(running_window.rangeBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    return (
        intervals.withColumn("covered", max_aligned_end)
        .filter(F.col("end") > F.col("covered"))
        .withColumn("opening", F.when(start >= max_previous_end, start))
        .withColumn("first_line", F.max("opening").over(running_window))
        .groupBy("doc", "first_line")
        .agg((F.max("end") - start).alias("n_lines"))
    )


def _build_alignment_batches(pairs: DataFrame, shared_lines: DataFrame) -> DataFrame:
    """Return one row per batch: a ``host``, its ``lines`` and a subset of its ``guests`` (``doc``, ``lines``)."""
    sized_pairs = lookup_join(
        pairs,
        shared_lines.select("doc", "size").toDF("source", "source_size"),
        "source",
        "inner",
    )
    sides = F.struct("size", "doc"), F.struct(
        F.col("source_size").alias("size"), F.col("source").alias("doc")
    )
    host_pairs = sized_pairs.select(
        F.greatest(*sides).alias("host"), F.least(*sides).alias("guest")
    )
    host_pairs = store(
        host_pairs.select("host.*", "guest.*").toDF("host_size", "host", "size", "doc")
    )
    n_batches = F.sum("size") / F.greatest(
        F.max("host_size"), F.lit(_ALIGNMENT_BATCH_LINES)
    )
    with_batch_counts = lookup_join(
        host_pairs,
        host_pairs.groupBy("host").agg(F.ceil(n_batches).alias("parties")),
        "host",
        "inner",
    )
    batches = (
        lookup_join(
            with_batch_counts, shared_lines.select("doc", "lines"), "doc", "inner"
        )
        .groupBy("host", F.pmod(F.xxhash64("doc"), "parties").alias("party"))
        .agg(F.collect_list(F.struct("doc", "lines")).alias("guests"))
    )
    return lookup_join(
        batches,
        shared_lines.select(F.col("doc").alias("host"), "lines"),
        "host",
        "inner",
    )


def _aligned_lines(batches: DataFrame) -> DataFrame:
    """Return the aligned lines of each pair's later document, with ``shift`` as the offset to the source line."""
    ship_library(batches.sparkSession)

    @F.arrow_udf("array<struct<guest int, at_guest int, at_host int>>")
    def find_matches(digests: pa.Array, rare: pa.Array, guests: pa.Array) -> pa.Array:
        return pa.array(
            map(_align_batch, objects(digests), objects(rare), objects(guests)),
            _MATCHES_TYPE,
        )

    def to_alignment_input(guest: Column) -> Column:
        return F.struct(
            (guest["doc"] > F.col("host")).alias("is_later"),
            guest["lines"]["digest"].alias("digests"),
        )

    def resolve_match(match: Column) -> Column:
        guest = F.col("guests")[match["guest"]]
        host_line = F.col("lines")[match["at_host"]]
        sides = (guest["doc"], guest["lines"][match["at_guest"]]), (
            F.col("host"),
            host_line,
        )
        locations = [
            F.struct(doc.alias("doc"), line["line_no"].alias("line_no"))
            for doc, line in sides
        ]
        return F.struct(
            F.greatest(*locations).alias("later"),
            F.least(*locations).alias("earlier"),
            host_line["chars"].alias("chars"),
        )

    matches = find_matches(
        "lines.digest", "lines.rare", F.transform("guests", to_alignment_input)
    )
    shift = F.col("earlier.line_no") - F.col("later.line_no")
    lines = batches.select(F.inline(F.transform(matches, resolve_match)))
    return lines.select(
        "later.*", F.col("earlier.doc").alias("source"), "chars", shift.alias("shift")
    )


def _align_batch(
    host: Sequence[bytes], rare: Sequence[bool], guests: Sequence[Mapping]
) -> list[tuple[int, int, int]]:
    """Align each guest with the regions of the host around their shared rare lines.

    Common blocks outside these regions contain only frequent lines and are detected without pairwise alignment.
    """
    rare_positions = defaultdict(list)
    for pos, (digest, is_rare) in enumerate(zip(host, rare)):
        if is_rare:
            rare_positions[digest].append(pos)
    matches = []
    for guest_idx, guest in enumerate(guests):
        guest_digests = list(guest["digests"])
        host_positions = candidate_positions(guest_digests, rare_positions, len(host))
        host_digests = [host[pos] for pos in host_positions]
        if guest["is_later"]:
            matches += [
                (guest_idx, i, host_positions[j])
                for i, j in align_with_moves(guest_digests, host_digests)
            ]
        else:
            matches += [
                (guest_idx, j, host_positions[i])
                for i, j in align_with_moves(host_digests, guest_digests)
            ]
    return matches
