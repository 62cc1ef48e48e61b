"""Extract the main text of web pages by removing content repeated across pages of the same host.

A host's pages are concatenated into a token stream: the words of each block, delimited by tokens for its
enclosing tags. A suffix array over the stream finds long token runs (n-grams) shared by distinct pages.
Blocks covered by these runs form the host's template and are removed, leaving the page-specific text.

Large hosts are split into groups of pages, each with its own suffix array. Group counts are aggregated by a
64-bit hash of each run before any threshold is applied, so the output does not depend on the split. Most runs are
singletons, found on only one page of their group. These are shuffled only if they could change the host's result.

Repetition alone cannot detect the menu of a single-page host, or ads and comments that differ on every page.
A final markup-based filter therefore drops the boilerplate that the page marks as outside its article.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    when,
    xxhash64,
)

from tallywatch.llm.batches import (
    MAX_TASKS,
    make_sliced_udf,
    to_struct_array,
    with_struct_fields,
)
from tallywatch.llm.html_blocks import Zone, parse_html_blocks
from tallywatch.llm.parcels import flag_run_starts
from tallywatch.llm.suffix_array import count_owners_per_run
from tallywatch.llm.words import (
    Words,
    count_flags_per_range,
    window_coverage_mask,
    mix64,
    counts_to_offsets,
    window_start_indices,
    window_hashes,
)
from tallywatch.operators.frames import join_salted
from tallywatch.scratch import materialize

MIN_RUN_TOKENS = 8

# Target size of a page group. It bounds task memory and does not affect the result.
GROUP_PAGES = 200
GROUP_BYTES = 4 << 20

# A block counts as covered if at least this fraction of its words is in shared runs.
MIN_COVERAGE_RATIO = 0.8

# Text on at least this fraction of a host's distinct pages is template, regardless of its position. Articles
# can quote each other, so text inside article markup must also reach a minimum page count.
SITE_WIDE_RATIO = 0.6
MIN_PAGES_IN_ARTICLE = 5

# Broadcast limit for large hosts or heavily duplicated pages, at about 32 bytes each. Above it, use a shuffle join.
MAX_BROADCAST_HOSTS = 1_000_000

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]+)"
_BLOCKS_ARROW_TYPE = pa.list_(
    pa.struct({"slot": pa.int64(), "zone": pa.int8(), "linked": pa.bool_()})
)
_BLOCKS_DDL = "array<struct<slot: long, zone: byte, linked: boolean>>"
_GROUP_KEYS = ("host", "cohort", "part")
_GROUP_DDL = "host long, cohort long, part long"
_RUNS_DDL = f"{_GROUP_DDL}, runs array<long>, holders array<long>"
_COUNTS_DDL = (
    f"{_RUNS_DDL}, bucket long, distinct_pages long, cohorts long, copies boolean, "
    "slots array<long>, surpluses array<long>, outside array<boolean>"
)
_SLOTS_DDL = f"{_GROUP_DDL}, slot long, words long, shared_words long"
_RESULT_DDL = "page_id long, url string, text string, n_blocks long, n_template_blocks long, n_furniture_blocks long"


def extract_main_text(
    pages: DataFrame,
    min_run_tokens: int = MIN_RUN_TOKENS,
    group_bytes: int = GROUP_BYTES,
    max_broadcast_hosts: int = MAX_BROADCAST_HOSTS,
) -> DataFrame:
    """Return one row per page with ``page_id``, ``url`` and the main ``text`` of its full ``html``, one block per line.

    Of a page's ``n_blocks``, ``n_template_blocks`` were removed because they repeat across the host, and
    another ``n_furniture_blocks`` were removed as boilerplate based on their markup.

    Null or empty HTML gives an empty text. A page without a host is processed on its own. Pages with identical
    content, including duplicate rows, count as one page and all keep their text. Null IDs are preserved,
    other columns are ignored, and empty input gives empty output.
    """
    if min_run_tokens < 1:
        raise ValueError("A run needs at least one token.")
    pages, num_partitions = _parse_and_group_pages(
        pages, group_bytes, max_broadcast_hosts
    )
    page_groups = pages.repartition(num_partitions, *_GROUP_KEYS).groupBy(*_GROUP_KEYS)

    run_counts_df = page_groups.applyInArrow(
        lambda group: _count_runs(min_run_tokens, group), _COUNTS_DDL
    )
    buckets = run_counts_df.repartition(num_partitions, "host", "bucket").groupBy(
        "host", "bucket"
    )

    recount_flags_df = buckets.applyInArrow(
        _check_needs_recount, f"{_GROUP_DDL}, doubt boolean"
    )
    recount_df = recount_flags_df.withColumn(
        "doubt", F.max("doubt").over(Window.partitionBy("host"))
    ).filter("doubt")
    recount_groups = page_groups.cogroup(
        recount_df.repartition(num_partitions, *_GROUP_KEYS).groupBy(*_GROUP_KEYS)
    )
    singleton_runs_df = recount_groups.applyInArrow(
        partial(_collect_singleton_runs, min_run_tokens), f"{_RUNS_DDL}, bucket long"
    )
    all_runs = buckets.cogroup(
        singleton_runs_df.repartition(num_partitions, "host", "bucket").groupBy(
            "host", "bucket"
        )
    )
    shared_runs_df = all_runs.applyInArrow(_find_shared_runs, _RUNS_DDL).repartition(
        num_partitions, *_GROUP_KEYS
    )

    slot_counts_df = page_groups.cogroup(
        shared_runs_df.groupBy(*_GROUP_KEYS)
    ).applyInArrow(partial(_count_slot_words, min_run_tokens), _SLOTS_DDL)
    surplus = F.sum(2 * col("shared_words") - col("words")).over(
        Window.partitionBy("host", "slot")
    )
    template_slots_df = (
        slot_counts_df.withColumn("surplus", surplus)
        .filter("surplus > 0")
        .select(*_GROUP_KEYS, "slot")
    )

    host_template_df = shared_runs_df.unionByName(
        template_slots_df, allowMissingColumns=True
    ).repartition(num_partitions, *_GROUP_KEYS)
    return page_groups.cogroup(host_template_df.groupBy(*_GROUP_KEYS)).applyInArrow(
        partial(_extract_group, min_run_tokens), _RESULT_DDL
    )


def _parse_and_group_pages(
    pages: DataFrame, group_bytes: int, max_broadcast_hosts: int
) -> tuple[DataFrame, int]:
    """Return the parsed pages with their group keys (``host``, ``cohort``, ``part``), and a partition count.

    Pages with the same ``content`` hash share a cohort, so distinct page counts can be summed across cohorts.
    Content with too many duplicates for one group gets its own cohort, salted into parts and flagged as ``copies``.
    Pages of a split host also get its ``distinct_pages`` count, the number of ``buckets`` used to aggregate its
    runs, and the number of regular (non-``copies``) ``cohorts``.
    """
    spark = pages.sparkSession
    host = nullif(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit(""))
    row_hash = xxhash64("page_id", "url", "html")
    pages = pages.select(col("page_id").cast("long"), "url", "html")
    pages = pages.withColumn(
        "host", when(host.isNull(), row_hash).otherwise(xxhash64(host))
    )
    parsed = make_sliced_udf(
        spark,
        _parse_pages,
        f"blocks {_BLOCKS_DDL}, lines binary, size long, content long",
    )("html")

    load = coalesce(F.sum(octet_length("html")), lit(0)) / group_bytes
    content_stats_df = (
        with_struct_fields(pages, parsed)
        .groupBy("host", "content")
        .agg(count("*").alias("rows"), load.alias("load"))
    )
    content_stats_df = materialize(content_stats_df, "contents").rows
    host_aggs = (
        F.sum("rows").alias("rows"),
        F.sum("load").alias("load"),
        count("*").alias("distinct_pages"),
    )
    groups_needed = ceil(greatest(col("rows") / GROUP_PAGES, "load"))
    large_hosts_df = (
        content_stats_df.groupBy("host").agg(*host_aggs).filter(groups_needed > 1)
    )
    large_hosts_df = large_hosts_df.select(
        "host",
        "distinct_pages",
        groups_needed.alias("cohorts"),
        (floor("load") + 1).alias("buckets"),
    )
    large_hosts_df, num_large_hosts = materialize(large_hosts_df, "hosts")
    skewed_content_df = content_stats_df.filter(groups_needed > 1).select(
        "host", "content", groups_needed.alias("parts")
    )
    num_skewed_contents, num_partitions = content_stats_df.select(
        count_if(groups_needed > 1), expr("coalesce(ceil(sum(load)), 0)")
    ).first()

    def join_lookup(
        df: DataFrame, lookup_df: DataFrame, lookup_size: int, join_keys: list[str]
    ) -> DataFrame:
        if lookup_size <= max_broadcast_hosts:
            return df.join(broadcast(lookup_df), join_keys, "left")
        return join_salted(df, lookup_df, join_keys, "left")

    # Salting by position spreads out even identical rows. Sort first so positions are stable across task retries.
    pages = pages.sortWithinPartitions(row_hash).withColumn(
        "position", monotonically_increasing_id()
    )
    pages = with_struct_fields(
        join_lookup(pages, large_hosts_df, num_large_hosts, ["host"]), parsed
    ).drop("html")
    pages = join_lookup(
        pages, skewed_content_df, num_skewed_contents, ["host", "content"]
    )
    cohort = expr("if(parts IS NULL, pmod(content, coalesce(cohorts, 1)), content)")
    part = expr("pmod(xxhash64(position), coalesce(parts, 1))")
    pages = pages.withColumns(
        {"cohort": cohort, "part": part, "copies": isnotnull("parts")}
    ).drop("position", "parts")
    return pages, min(
        max(num_partitions, spark.sparkContext.defaultParallelism), MAX_TASKS
    )


def _parse_pages(pages: pa.Array) -> pa.StructArray:
    """Parse each page into ``blocks`` and a ``content`` hash of its non-boilerplate text.

    Block texts are stored in ``lines``, with their uncompressed byte count in ``size``. They are compressed
    here because shuffle compression barely shrinks prose.
    """
    raw_pages = pages.cast(pa.binary()).fill_null(b"").to_pylist()
    parsed = [
        parse_html_blocks(raw_html.decode(errors="replace")) for raw_html in raw_pages
    ]
    contents = (
        "\n".join(block.text for block in blocks if block.zone > Zone.FURNITURE)
        for blocks in parsed
    )
    hashes = np.array(
        [xxhash.xxh3_64_intdigest(content.encode()) for content in contents], np.uint64
    )
    lines = ["\n".join(block.text for block in blocks).encode() for blocks in parsed]
    codec = pa.Codec("zstd")
    return to_struct_array(
        blocks=pa.array(
            [[block[1:] for block in blocks] for blocks in parsed], _BLOCKS_ARROW_TYPE
        ),
        lines=pa.array(
            [codec.compress(page, asbytes=True) for page in lines], pa.binary()
        ),
        size=pa.array(map(len, lines), pa.int64()),
        content=hashes.view(np.int64),
    )


def _block_texts(pages: pa.Table) -> pa.Array:
    compressed = zip(pages["lines"].to_pylist(), pages["size"].to_pylist(), strict=True)
    codec = pa.Codec("zstd")
    lines = pa.array(
        [
            codec.decompress(page, size, asbytes=True)
            for page, size in compressed
            if size
        ],
        pa.binary(),
    )
    return pc.split_pattern(lines, b"\n").flatten().cast(pa.string())


class _BlockArrays:
    """Columnar view of a page group's blocks, with one array entry per block."""

    def __init__(self, pages: pa.Table) -> None:
        page_blocks = pages["blocks"].combine_chunks()
        texts = _block_texts(pages)
        fields = page_blocks.flatten().flatten()
        self.texts = texts.to_numpy(zero_copy_only=False)
        self.slots, self.zones, self.linked = (
            array.to_numpy(zero_copy_only=False) for array in fields
        )
        self.words = Words(texts)
        self.offsets = counts_to_offsets(page_blocks.value_lengths().to_numpy())
        self.pages = np.repeat(np.arange(len(page_blocks)), np.diff(self.offsets))

    def words_in_page(self, mask: np.ndarray) -> np.ndarray:
        """For each block, return the total word count of the blocks on its page selected by ``mask``."""
        return np.bincount(self.pages, self.words.counts * mask)[self.pages]

    def joined(self, mask: np.ndarray) -> pa.Array:
        """For each page, join the blocks selected by ``mask`` with newlines."""
        ranges = pairwise(self.offsets.tolist())
        return pa.array(
            [
                "\n".join(self.texts[start:end][mask[start:end]])
                for start, end in ranges
            ],
            pa.string(),
        )


class _TokenRuns:
    """All runs of ``length`` tokens within a group's pages, with their start indices (``firsts``) and ``hashes``."""

    def __init__(self, blocks: _BlockArrays, length: int) -> None:
        self.words, self.length = blocks.words, length
        self.tokens, self.pages, self.is_word = _build_token_stream(blocks)
        # Require room for one extra token so that no run includes the end-of-page sentinel.
        self.firsts = window_start_indices(
            counts_to_offsets(np.bincount(self.pages)), length + 1
        )
        self.hashes = mix64(
            window_hashes(self.tokens.view(np.uint64), length)[self.firsts]
        ).view(np.int64)

    def shared_by(self, pages: float, shared: pa.Table) -> np.ndarray:
        """Flag the blocks covered by ``shared`` runs that occur on at least ``pages`` distinct pages of the host."""
        frequent_runs = pc.list_flatten(shared["runs"]).filter(
            _flatten_to_numpy(shared["holders"]) >= pages
        )
        return self.covering(
            pc.is_in(self.hashes, frequent_runs.combine_chunks()).to_numpy(
                zero_copy_only=False
            )
        )

    def holders(self, pages: pa.Table) -> np.ndarray:
        """For each run, count the distinct pages in the group that contain it."""
        if not len(self.firsts):
            return np.zeros(0, np.int64)
        content_ids = np.unique_inverse(pages["content"].to_numpy()).inverse_indices
        return count_owners_per_run(self.tokens, content_ids[self.pages], self.length)[
            self.firsts
        ]

    def covering(self, run_mask: np.ndarray) -> np.ndarray:
        """Flag the blocks covered by the runs selected by ``run_mask``."""
        is_covered = window_coverage_mask(
            self.firsts[run_mask], self.length, len(self.tokens)
        )
        return (
            count_flags_per_range(is_covered[self.is_word], self.words.offsets)
            >= MIN_COVERAGE_RATIO * self.words.counts
        )


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _collect_lists_by_key(
    keys: np.ndarray, **columns: np.ndarray
) -> tuple[np.ndarray, dict[str, pa.ListArray]]:
    """Return the distinct keys and each column collected into one list per key. Equal keys must be contiguous."""
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    offsets = pa.array(np.append(starts, len(keys)), pa.int32())
    return keys[starts], {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }


def _take_group_keys(
    table: pa.Table, row_indices: np.ndarray
) -> dict[str, pa.ChunkedArray]:
    return {name: table[name].take(row_indices) for name in _GROUP_KEYS}


def _split_by_bucket(
    buckets: np.ndarray, value_buckets: np.ndarray, **columns: np.ndarray
) -> dict[str, pa.ListArray]:
    """Split each column into one list per bucket. ``buckets`` and ``value_buckets`` must be sorted ascending."""
    offsets = pa.array(
        np.append(np.searchsorted(value_buckets, buckets), len(value_buckets)),
        pa.int32(),
    )
    return {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }


def _hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return ((hashes >> 32) + (1 << 31)) * num_buckets >> 32


def _count_runs(min_run_tokens: int, pages: pa.Table) -> pa.Table:
    """Return a group's distinct runs and their distinct page counts, as one row per bucket.

    Singleton runs are omitted unless the group consists of duplicates of one page. Each slot is reported with its
    group-local surplus (shared minus unshared words) and whether it has a block ``outside`` an article.
    Every group emits a row for bucket 0.
    """
    blocks = _BlockArrays(pages)
    runs = _TokenRuns(blocks, min_run_tokens)
    page_counts = runs.holders(pages)
    num_buckets = pages["buckets"][0].as_py() or 1
    emit_mask = (page_counts > 1) | pages["copies"][0].as_py()
    hashes, first_indices = np.unique(runs.hashes[emit_mask], return_index=True)

    slots, slot_indices = np.unique_inverse(blocks.slots)
    surpluses = np.bincount(
        slot_indices, blocks.words.counts * (2 * runs.covering(page_counts > 1) - 1)
    ).astype(np.int64)
    outside_article = np.bincount(slot_indices, blocks.zones != Zone.ARTICLE) > 0

    run_buckets = _hash_to_bucket(hashes, num_buckets)
    slot_buckets = slots * num_buckets >> 32
    buckets = np.unique(np.concatenate([[0], run_buckets, slot_buckets]))
    first_row = np.zeros_like(buckets)
    return pa.table(
        {
            **_take_group_keys(pages, first_row),
            **_split_by_bucket(
                buckets,
                run_buckets,
                runs=hashes,
                holders=page_counts[emit_mask][first_indices],
            ),
            "bucket": buckets,
            **{
                name: pages[name].take(first_row)
                for name in ("distinct_pages", "cohorts", "copies")
            },
            **_split_by_bucket(
                buckets,
                slot_buckets,
                slots=slots,
                surpluses=surpluses,
                outside=outside_article,
            ),
        }
    )


def _check_needs_recount(bucket: pa.Table) -> pa.Table:
    """Check whether the omitted singleton runs could change the classification of a run or slot in this bucket.

    A cohort that did not report a run has it on at most one page, which matters only if the run could then reach
    the site-wide threshold. Additional shared runs only increase a slot's surplus, so they matter only for slots
    without a positive surplus, and only outside articles. Bucket 0 emits a row for every group of the host; other
    buckets emit a single row.
    """
    needs_recount = False
    if (distinct_pages := bucket["distinct_pages"][0].as_py()) is not None:
        num_cohorts = bucket["cohorts"][0].as_py()
        site_wide_threshold = SITE_WIDE_RATIO * distinct_pages
        _, run_indices = np.unique_inverse(_flatten_to_numpy(bucket["runs"]))
        is_regular_cohort = ~np.repeat(
            bucket["copies"].to_numpy(), pc.list_value_length(bucket["runs"]).to_numpy()
        )
        missing_cohorts = num_cohorts - np.bincount(run_indices, is_regular_cohort)
        may_be_site_wide = (missing_cohorts > 0) & (
            np.bincount(run_indices, _flatten_to_numpy(bucket["holders"]))
            + missing_cohorts
            >= site_wide_threshold
        )
        _, slot_indices = np.unique_inverse(_flatten_to_numpy(bucket["slots"]))
        surpluses, outside_counts = (
            np.bincount(slot_indices, _flatten_to_numpy(bucket[name]))
            for name in ("surpluses", "outside")
        )
        needs_recount = (
            num_cohorts >= site_wide_threshold
            or may_be_site_wide.any()
            or ((surpluses <= 0) & (outside_counts > 0)).any()
        )
    row_indices = np.arange(len(bucket) if bucket["bucket"][0].as_py() == 0 else 1)
    return pa.table(
        {
            **_take_group_keys(bucket, row_indices),
            "doubt": np.full(len(row_indices), needs_recount),
        }
    )


def _collect_singleton_runs(
    min_run_tokens: int, pages: pa.Table, doubts: pa.Table
) -> pa.Table:
    """Return a group's omitted singleton runs, as one row per bucket, if its host needs a recount."""
    hashes = np.zeros(0, np.int64)
    if len(doubts) and not pages["copies"][0].as_py():
        runs = _TokenRuns(_BlockArrays(pages), min_run_tokens)
        hashes = np.sort(runs.hashes[runs.holders(pages) == 1])
        hashes = hashes[flag_run_starts(hashes)]
    num_buckets = pages["buckets"][0].as_py() or 1
    buckets, list_columns = _collect_lists_by_key(
        _hash_to_bucket(hashes, num_buckets), runs=hashes, holders=np.ones_like(hashes)
    )
    return pa.table(
        {
            **_take_group_keys(pages, np.zeros_like(buckets)),
            **list_columns,
            "bucket": buckets,
        }
    )


def _find_shared_runs(repeated: pa.Table, lone: pa.Table) -> pa.Table:
    """Return each group's runs in this bucket that occur on multiple distinct pages of the host, with page counts."""
    bucket = pa.concat_tables(
        [
            table.select([*_GROUP_KEYS, "runs", "holders"])
            for table in (repeated, lone)
            if len(table)
        ]
    )
    hashes = _flatten_to_numpy(bucket["runs"])
    counts = _flatten_to_numpy(bucket["holders"])
    source_rows = np.repeat(
        np.arange(len(bucket)), pc.list_value_length(bucket["runs"]).to_numpy()
    )
    cohorts = bucket["cohort"].to_numpy()[source_rows]
    order = np.lexsort((cohorts, hashes))
    is_new_hash = flag_run_starts(hashes[order])
    # The parts of a cohort contain duplicates of the same page, so count each cohort only once.
    deduplicated_counts = counts[order] * (
        is_new_hash | flag_run_starts(cohorts[order])
    )
    page_counts = np.empty_like(counts)
    page_counts[order] = np.add.reduceat(
        deduplicated_counts, np.flatnonzero(is_new_hash)
    )[np.cumsum(is_new_hash) - 1]
    is_shared = page_counts > 1
    row_indices, list_columns = _collect_lists_by_key(
        source_rows[is_shared], runs=hashes[is_shared], holders=page_counts[is_shared]
    )
    return pa.table({**_take_group_keys(bucket, row_indices), **list_columns})


def _count_slot_words(
    min_run_tokens: int, pages: pa.Table, shared: pa.Table
) -> pa.Table:
    """Count a group's words per slot, both in total and in blocks shared across the host's pages."""
    blocks = _BlockArrays(pages)
    slots, slot_indices = np.unique_inverse(blocks.slots)
    is_shared = _TokenRuns(blocks, min_run_tokens).shared_by(2, shared)
    return pa.table(
        {
            **_take_group_keys(pages, np.zeros_like(slots)),
            "slot": slots,
            "words": np.bincount(slot_indices, blocks.words.counts).astype(np.int64),
            "shared_words": np.bincount(
                slot_indices, blocks.words.counts * is_shared
            ).astype(np.int64),
        }
    )


def _extract_group(min_run_tokens: int, pages: pa.Table, of_host: pa.Table) -> pa.Table:
    blocks = _BlockArrays(pages)
    distinct_pages = pages["distinct_pages"][0].as_py() or len(
        pages["content"].unique()
    )
    is_template = _flag_template_blocks(blocks, min_run_tokens, distinct_pages, of_host)
    is_content = _select_content_blocks(blocks, ~is_template)
    return pa.table(
        {
            "page_id": pages["page_id"],
            "url": pages["url"],
            "text": blocks.joined(is_content),
            "n_blocks": np.diff(blocks.offsets),
            "n_template_blocks": count_flags_per_range(is_template, blocks.offsets),
            "n_furniture_blocks": count_flags_per_range(
                ~is_template & ~is_content, blocks.offsets
            ),
        }
    )


def _flag_template_blocks(
    blocks: _BlockArrays, min_run_tokens: int, distinct_pages: int, of_host: pa.Table
) -> np.ndarray:
    """Flag the blocks in the host's template, given the shared runs and template slots in ``of_host``.

    A block is template if most pages share it. Outside articles, so is every block in a slot where most text is
    shared by at least two pages, since such slots hold rotating ads or teasers.
    """
    runs = _TokenRuns(blocks, min_run_tokens)
    site_wide_threshold = SITE_WIDE_RATIO * distinct_pages
    in_article = blocks.zones == Zone.ARTICLE
    is_template = np.where(
        in_article,
        runs.shared_by(max(site_wide_threshold, MIN_PAGES_IN_ARTICLE), of_host),
        runs.shared_by(site_wide_threshold, of_host)
        | np.isin(blocks.slots, of_host["slot"].drop_null().to_numpy()),
    )

    # A page that would lose most of its article, or all of its text, is a near-duplicate, so keep those blocks.
    is_content = blocks.zones > Zone.FURNITURE
    loses_most_of_article = in_article & (
        2 * blocks.words_in_page(is_template & in_article)
        > blocks.words_in_page(in_article)
    )
    loses_all_content = is_content & (
        blocks.words_in_page(is_content & ~is_template) == 0
    )
    return is_template & ~loses_most_of_article & ~loses_all_content


def _build_token_stream(
    blocks: _BlockArrays,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the tokens of all pages, their page indices and a word mask. Each page ends with a unique sentinel."""
    is_last_block = np.diff(blocks.pages, append=-1) != 0
    offsets = counts_to_offsets(blocks.words.counts + 2 + is_last_block)
    tokens = np.zeros(offsets[-1], np.int64)
    tokens[offsets[:-1]] = 2 * blocks.slots + 1
    tokens[offsets[:-1] + blocks.words.counts + 1] = 2 * blocks.slots + 2
    tokens[offsets[1:][is_last_block] - 1] = -1 - blocks.pages[is_last_block]
    is_word = tokens == 0
    tokens[is_word] = blocks.words.hashes().view(np.int64)
    return tokens, np.repeat(blocks.pages, np.diff(offsets)), is_word


def _select_content_blocks(
    blocks: _BlockArrays, is_candidate: np.ndarray
) -> np.ndarray:
    """Select each page's candidate blocks, narrowing to the main and then the article zone where possible.

    A zone is used only if it holds at least a quarter of the words selected so far. Link-heavy blocks are kept only
    inside an article. An article nested in boilerplate is used as a fallback when the page has no other content.
    """
    is_content = (
        is_candidate
        & (blocks.zones >= Zone.UNMARKED)
        & (~blocks.linked | (blocks.zones == Zone.ARTICLE))
    )
    for zone in (Zone.MAIN, Zone.ARTICLE):
        in_zone = is_content & (blocks.zones >= zone)
        is_content = np.where(
            4 * blocks.words_in_page(in_zone) >= blocks.words_in_page(is_content),
            in_zone,
            is_content,
        )
    return np.where(
        blocks.words_in_page(is_content) > 0,
        is_content,
        is_candidate & (blocks.zones == Zone.BURIED),
    )
