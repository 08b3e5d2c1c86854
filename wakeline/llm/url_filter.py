"""Classify URLs against allow and block rules indexed as sorted arrays of 64-bit digests.

Spark builds the index shards and distributes one copy to each executor, whose workers memory-map it to
share the same memory pages. Each URL is expanded into the few candidate rules that could match it. Their xxhash
digests are looked up with one vectorised binary search per batch, and matches are verified against the stored strings.
"""

import math
from collections.abc import Iterator, Sequence
from contextvars import Context
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import get_bytes_and_offsets, concat_ranges, find_runs
from wakeline.llm.binary_files import write_chunks
from wakeline.llm.corpus import checkpoint_to_storage
from wakeline.operators.joins import lookup
from wakeline.sources.scratch import scratch_folder

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SHARD_BYTES = 32 << 20
_BYTES_PER_RULE = 17


class DigestShard:
    """A view of one shard file: the rule count, sorted digests, string offsets, block flags, and rule strings."""

    def __init__(self, content: np.ndarray):
        n_rules = int(content[:8].view("<i8")[0])
        section_ends = np.cumsum([8, 8 * n_rules, 8 * (n_rules + 1), n_rules])
        _, digests, offsets, block_flags, strings = np.split(content, section_ends)
        self.digests = digests.view("<u8")
        self.blocks = block_flags.view(bool)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(strings)]
        self.strings = pa.Array.from_buffers(pa.large_binary(), n_rules, buffers)

    @staticmethod
    def encode(
        strings: pa.Array, digests: np.ndarray, block_flags: np.ndarray
    ) -> bytes:
        order = np.argsort(digests)
        data, offsets = get_bytes_and_offsets(strings.take(order))
        count = np.array([len(order)], "<i8")
        sections = (
            count,
            digests[order].astype("<u8"),
            offsets.astype("<i8"),
            block_flags[order],
            data,
        )
        return b"".join(section.tobytes() for section in sections)

    def find(
        self, strings: pa.Array, digests: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the strings that match a rule, and their block flags. Safe against hash collisions."""
        starts, ends = (
            np.searchsorted(self.digests, digests, side) for side in ("left", "right")
        )
        probe_indices = np.repeat(np.arange(len(digests)), ends - starts)
        rule_indices = concat_ranges(starts, ends - starts)
        is_match = pc.equal(
            strings.take(probe_indices), self.strings.take(rule_indices)
        ).to_numpy(zero_copy_only=False)
        return probe_indices[is_match], self.blocks[rule_indices[is_match]]


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_index_bytes: int = 4 << 30,
) -> DataFrame:
    """Return each page's ``page_id``, the ``host`` and ``path`` of its ``url``, the matching ``rule`` and the ``verdict``.

    ``rules`` has ``host``, ``path`` and a ``verdict`` of allow or block. A rule matches its host and all
    subdomains when its path is a prefix of the URL's. Host matching is ASCII case-insensitive. The longest
    rule takes precedence, with ties broken by the longer host; a rule with conflicting verdicts blocks.
    If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. Rules without a host or verdict
    are ignored, and a null path matches every path. URLs may have any length, duplicate rows and null
    ids are preserved, other columns are ignored, and either table may be empty. If the index would exceed
    ``max_index_bytes``, the rules are joined instead of distributed to the executors, with the same result.
    """
    unique_rules = checkpoint_to_storage(_deduplicate_rules(rules))
    # The number of distinct path lengths collected is bounded by the length of the longest path.
    n_bytes, max_labels, path_lengths = unique_rules.agg(
        F.sum(F.octet_length("rule") + _BYTES_PER_RULE),
        F.max("n_labels"),
        F.collect_set("path_length"),
    ).first()
    url = F.coalesce("url", F.lit(""))
    host = _lower_ascii(F.regexp_extract(url, _URL_PATTERN, 1))
    path = F.regexp_extract(url, _URL_PATTERN, 2)
    parsed_urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    candidates = _build_candidate_rules(max_labels or 0, path_lengths)

    if (n_bytes or 0) <= max_index_bytes:
        probe = partial(
            _probe_shards,
            _distribute_shards(unique_rules, math.ceil((n_bytes or 0) / _SHARD_BYTES)),
        )
        schema = f"{parsed_urls.schema.toDDL()}, rule string, blocks boolean"
        classified = parsed_urls.withColumn("candidates", candidates).mapInArrow(
            probe, schema
        )
    else:
        classified = _match_rules_by_join(parsed_urls, candidates, unique_rules)
    verdict = (
        F.when(F.col("blocks"), "block")
        .when(~F.col("blocks"), "allow")
        .otherwise(default)
    )
    return classified.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict")
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    path = F.regexp_replace(F.coalesce("path", F.lit("")), "^(?=[^/])", "/")
    verdict_error = F.raise_error(
        F.concat(F.lit("a verdict must be allow or block, not "), "verdict")
    )
    is_block_rule = F.when(
        F.col("verdict").isin("allow", "block"), F.col("verdict") == "block"
    ).otherwise(verdict_error)
    by_rule = rules.filter("host != '' AND verdict IS NOT NULL").groupBy(
        F.concat(_lower_ascii(F.col("host")), path).alias("rule"),
        F.size(F.split("host", r"\.")).alias("n_labels"),
        F.length(path).alias("path_length"),
    )
    return by_rule.agg(F.max(is_block_rule).alias("blocks"))


def _build_candidate_rules(max_labels: int, path_lengths: Sequence[int]) -> Column:
    """Build the URL's candidate rules, limited by ``max_labels`` and ``path_lengths``, highest precedence first."""
    label_counts = F.sequence(
        F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(max(max_labels, 1)))
    )
    host_suffixes = F.transform(
        label_counts,
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    prefix_lengths = F.filter(
        F.lit(list(path_lengths)).cast("array<int>"),
        lambda length: length <= F.length("path"),
    )

    def build_host_candidates(host: Column) -> Column:
        def build_candidate(length: Column) -> Column:
            rule = F.concat(host, F.left("path", length)).alias("rule")
            return F.struct(
                (F.length(host) + length).alias("length"),
                F.length(host).alias("host_length"),
                rule,
            )

        return F.transform(prefix_lengths, build_candidate)

    return F.sort_array(
        F.flatten(F.transform(host_suffixes, build_host_candidates)), asc=False
    ).rule


def _compute_digests(strings: pa.Array) -> np.ndarray:
    """Compute the same hashes as Spark's ``xxhash64``, as unsigned integers."""
    return np.fromiter(
        (xxhash.xxh64_intdigest(data, 42) for data in strings.to_pylist()),
        np.uint64,
        len(strings),
    )


def _distribute_shards(rules: DataFrame, n_shards: int) -> list[str]:
    """Write one shard file per digest range, distribute the files to the executors, and return their names."""
    if n_shards == 0:
        return []

    def encode_shard(shard_rules: pa.Table) -> pa.Table:
        digests = shard_rules["digest"].to_numpy().view(np.uint64)
        content = DigestShard.encode(
            shard_rules["rule"].combine_chunks(),
            digests,
            shard_rules["blocks"].to_numpy(),
        )
        return pa.table({"content": [content]})

    spark = rules.sparkSession
    shard_id = F.shiftright(F.shiftrightunsigned("digest", 32) * n_shards, 32)
    hashed_rules = rules.withColumn("digest", F.xxhash64("rule")).withColumn(
        "shard", shard_id
    )
    # Executors that start later fetch the files too, so the folder must outlive any scratch scope.
    folder = Context().run(scratch_folder, spark, "url-rules") + "/shards"
    file_names = write_chunks(
        hashed_rules.groupBy("shard").applyInArrow(encode_shard, "content binary"),
        folder,
        ".digests",
        1,
    )
    for name in file_names:
        spark.sparkContext.addFile(f"{folder}/{name}")
    return file_names


def _probe_shards(
    file_names: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    mapped_files = (
        np.frombuffer(pa.memory_map(SparkFiles.get(name)).read_buffer(), np.uint8)
        for name in file_names
    )
    shards = [DigestShard(content) for content in mapped_files if len(content)]
    for batch in batches:
        candidates = batch["candidates"].flatten()
        strings = candidates.cast(pa.large_binary())
        digests = _compute_digests(strings)
        is_match, block_flags = np.zeros((2, len(strings)), bool)
        for shard in shards:
            probe_indices = np.flatnonzero(
                (digests >= shard.digests[0]) & (digests <= shard.digests[-1])
            )
            hits, hit_block_flags = shard.find(
                strings.take(probe_indices), digests[probe_indices]
            )
            is_match[probe_indices[hits]], block_flags[probe_indices[hits]] = (
                True,
                hit_block_flags,
            )

        match_indices = np.flatnonzero(is_match)
        row_indices = np.repeat(
            np.arange(len(batch)), batch["candidates"].value_lengths().to_numpy()
        )[match_indices]
        best_matches, (run_starts, _) = np.full(len(batch), -1), find_runs(row_indices)
        best_matches[row_indices[run_starts]] = match_indices[run_starts]
        best_matches = pa.array(best_matches, mask=best_matches < 0)
        classified = batch.drop_columns("candidates").append_column(
            "rule", candidates.take(best_matches)
        )
        yield classified.append_column(
            "blocks", pa.array(block_flags).take(best_matches)
        )


def _match_rules_by_join(
    parsed_urls: DataFrame, candidates: Column, rules: DataFrame
) -> DataFrame:
    distinct_urls = parsed_urls.select("host", "path").distinct()
    ranked_candidates = distinct_urls.select(
        "host", "path", F.posexplode(candidates).alias("rank", "rule")
    )
    matches = lookup(
        ranked_candidates, rules.select("rule", "blocks"), ["rule"], "inner"
    )
    best_matches = matches.groupBy("host", "path").agg(
        F.min_by(F.struct("rule", "blocks"), "rank").alias("winner")
    )
    return lookup(
        parsed_urls, best_matches.select("host", "path", "winner.*"), ["host", "path"]
    )
