"""Group near-duplicate documents with an exact Jaccard similarity join on word shingles.

The join follows Xiao et al., "Efficient similarity joins for near duplicate detection" (2008). With
shingles ordered rarest first, two similar sets must share a shingle in their *prefixes*, the first
few of each. Sets are joined on prefix shingles; length, positional and suffix filters prune
candidate pairs inside the join; and each remaining pair is verified once.

A large near-duplicate group has quadratically many links, nearly all redundant. Identical sets are
therefore deduplicated, and the join runs in two passes. The first pairs each set only with
representatives: the most central sets containing its prefix shingles. The second is exhaustive, but
skips already connected pairs without enumerating them. The resulting connected components are
exactly those of the full similarity graph.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citemill.llm.arrays import get_binary_buffers, listed, lengths_to_offsets
from citemill.llm.frames import nest_columns, fingerprint, unnest_columns
from citemill.llm.shingles import frequency_classes, rank_shingles
from citemill.operators.graph import connected_components
from citemill.operators.skew import HotKeys, salted_join
from citemill.workspace import drops_unread_pins, pin

# Tokens are assigned to 256 buckets by their lowest byte. These four 64-bit words hold the parity
# of each bucket's size for the suffix that follows a prefix token.
_PARITY_COLUMNS = [f"parity{word}" for word in range(4)]
_PREFIX_FIELDS = ["token", *_PARITY_COLUMNS]

_TOKEN_BYTES = 8


def _unpack_tokens(token_lists: pa.Array) -> Iterator[np.ndarray]:
    """Decode each binary-packed set into its sorted token array."""
    data, offsets = get_binary_buffers(token_lists)
    tokens = data.view(np.int64)
    return (
        tokens[begin:end] for begin, end in pairwise((offsets // _TOKEN_BYTES).tolist())
    )


def _mean_rarities(sizes: pa.Array, token_lists: pa.Array) -> pa.Array:
    """Compute each set's mean shingle rarity. Among near duplicates, the original scores lowest."""
    sums = [frequency_classes(tokens).sum() for tokens in _unpack_tokens(token_lists)]
    return pa.array((-np.array(sums) / sizes.to_numpy()).astype(np.float32))


def _intersection_sizes(left: pa.Array, right: pa.Array) -> pa.Array:
    """Count the tokens shared by each pair of sets."""
    pairs = zip(_unpack_tokens(left), _unpack_tokens(right))
    return pa.array(
        [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs], pa.int64()
    )


@dataclass(frozen=True)
class _JaccardThreshold:
    """A minimum Jaccard similarity and the filters derived from it, in integer arithmetic."""

    percent: int

    def overlap(self, left_size: Column, right_size: Column) -> Column:
        """Return the minimum overlap for sets of these sizes to meet the threshold."""
        numerator = (left_size.cast("bigint") + right_size) * self.percent
        return F.call_function(
            "div", numerator + 99 + self.percent, F.lit(100 + self.percent)
        )

    def prefixes(self, sizes: pa.Array, token_lists: pa.Array) -> pa.Array:
        """Return each set's prefix tokens, each with the parity bitmap of its suffix.

        Shingles unique to a set sort first and count towards its prefix length.
        """
        prefixes = [np.empty((0, len(_PREFIX_FIELDS)), np.int64)]
        for size, tokens in zip(sizes.to_pylist(), _unpack_tokens(token_lists)):
            length = len(tokens) - (size * self.percent + 99) // 100 + 1
            bits = np.zeros((len(tokens), len(_PARITY_COLUMNS)), np.int64)
            bits[np.arange(len(tokens)), tokens >> 6 & 3] = 1 << (tokens & 63)
            running_xor = np.bitwise_xor.accumulate(bits)
            prefixes.append(
                np.column_stack(
                    [tokens[:length], running_xor[:length] ^ running_xor[-1]]
                )
            )
        entries = pa.StructArray.from_arrays(
            list(np.concatenate(prefixes).T), _PREFIX_FIELDS
        )
        return listed(
            entries, lengths_to_offsets([len(prefix) for prefix in prefixes[1:]])
        )

    def reaches(self, posting: Column, size: Column) -> Column:
        """Check whether enough tokens remain, including ``posting``, to match a set of ``size``."""
        return posting["rest"] + 1 >= self.overlap(posting["size"], size)

    def passes_filters(self, left: Column, right: Column) -> Column:
        """Apply the length, positional and suffix filters to two postings of the same token.

        Assumes the two sets share no earlier token.
        """
        min_overlap = self.overlap(left["size"], right["size"])
        length_filter = F.least(left["size"], right["size"]) >= min_overlap
        position_filter = F.least(left["rest"], right["rest"]) + 1 >= min_overlap
        # Each bucket with differing parity holds at least one token found in only one suffix.
        min_unmatched = sum(
            F.bit_count(left[word].bitwiseXOR(right[word])) for word in _PARITY_COLUMNS
        )
        suffix_filter = left["rest"] + right["rest"] - min_unmatched >= 2 * (
            min_overlap - 1
        )
        return length_filter & position_filter & suffix_filter


def _deduplicate_sets(
    ranked: DataFrame, threshold: _JaccardThreshold
) -> tuple[DataFrame, DataFrame]:
    """Return distinct sets with enough shared tokens to match, and edges from their duplicates."""
    n_shared = F.call_function("div", F.length("tokens"), F.lit(_TOKEN_BYTES))
    unique_marker = F.when(n_shared < F.col("size"), F.monotonically_increasing_id())
    eligible = ranked.filter(
        n_shared * 100 >= F.col("size").cast("bigint") * threshold.percent
    )
    eligible = pin(
        eligible.select("*", *fingerprint("size", "tokens", unique_marker)), "eligible"
    )

    distinct_df = eligible.groupBy("high", "low").agg(
        F.min("id").alias("id"),
        F.first("size").alias("size"),
        F.first("tokens").alias("tokens"),
    )
    entry_ddl = ", ".join(f"{field}: BIGINT" for field in _PREFIX_FIELDS)
    prefix = F.arrow_udf(threshold.prefixes, f"ARRAY<STRUCT<{entry_ddl}>>")(
        "size", "tokens"
    )
    new_cols = {
        "set": F.monotonically_increasing_id(),
        "n_shared": n_shared.cast("int"),
        "rarity": F.arrow_udf(_mean_rarities, "FLOAT")("size", "tokens"),
        "prefix": prefix,
    }
    sets = pin(distinct_df.withColumns(new_cols), "sets")

    originals = sets.select("high", "low", F.col("id").alias("original"))
    joined = salted_join(
        eligible.select("high", "low", "id"), originals, ["high", "low"], "inner"
    )
    return sets, joined.filter(F.col("id") != F.col("original")).select(
        "id", "original"
    )


def _build_prefix_postings(sets: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per prefix token of each set. ``rest`` is the number of tokens after it."""
    exploded = sets.select(
        "rarity", "set", "size", "n_shared", *extra_cols, F.posexplode("prefix")
    )
    posting = F.struct(
        "rarity",
        "set",
        "size",
        (F.col("n_shared") - F.col("pos") - 1).alias("rest"),
        *[F.col("col")[word].alias(word) for word in _PARITY_COLUMNS],
        *extra_cols,
    )
    return exploded.select("col.token", posting.alias("posting"))


def _pair_with_representatives(
    postings: DataFrame, hot_keys: HotKeys, threshold: _JaccardThreshold
) -> DataFrame:
    """Pair each set with up to two representatives of its prefix tokens.

    A token's representative is its set with the lowest mean rarity. Of those that pass the filters,
    choose the one with the lowest rarity overall and the one for the rarest token.
    """
    posting = F.col("posting")
    representative = F.col("centre")
    token_stats = postings.groupBy("token").agg(
        F.min(posting).alias("centre"), F.count("*").alias("n")
    )
    joined = hot_keys.scatter(postings).join(
        hot_keys.replicate(token_stats.filter(F.col("n") > 1)), hot_keys.key
    )
    joined = joined.filter(
        (posting["set"] != representative["set"])
        & threshold.passes_filters(posting, representative)
    )
    partners = F.array(
        F.min_by(representative["set"], representative["rarity"]),
        F.max_by(representative["set"], posting["rest"]),
    )
    candidates = joined.groupBy(posting["set"].alias("one")).agg(
        partners.alias("partners")
    )
    return _deduplicate_pairs(candidates.select("one", F.explode("partners")))


def _cross_component_postings(
    postings: DataFrame, hot_keys: HotKeys, threshold: _JaccardThreshold
) -> DataFrame:
    """Return postings that may link components, flagging those in the token's most common one.

    Postings too late in their set to match even the smallest candidate are pruned, since they would
    always fail the positional filter. This applies to the distant near duplicates in a large group.
    """
    posting = F.col("posting")
    candidate_size = F.when(
        threshold.reaches(posting, posting["size"]), posting["size"]
    )
    component_stats = postings.groupBy("token", "posting.component").agg(
        F.count("*").alias("count"), F.min(candidate_size).alias("smallest")
    )
    token_stats = component_stats.groupBy("token").agg(
        F.max_by("component", "count").alias("commonest"),
        F.min("smallest").alias("smallest"),
        F.count("*").alias("n"),
    )
    joined = hot_keys.scatter(postings).join(
        hot_keys.replicate(token_stats.filter(F.col("n") > 1)), hot_keys.key
    )
    joined = joined.filter(threshold.reaches(posting, F.col("smallest")))
    is_majority = (posting["component"] == F.col("commonest")).alias("majority")
    return joined.select("token", "posting", is_majority)


def _cross_component_pairs(
    postings: DataFrame, hot_keys: HotKeys, threshold: _JaccardThreshold
) -> DataFrame:
    """Return all cross-component set pairs that share a prefix token and pass the filters.

    Postings from a token's most common component are its ``majority``. They are indexed under a
    separate join key, which only postings from other components probe.
    """
    candidates = pin(
        _cross_component_postings(postings, hot_keys, threshold), "contested"
    )

    # The smaller set of a pair needs a larger overlap, so a shorter prefix of it is indexed.
    small, large = F.col("small"), F.col("large")
    indexed = candidates.withColumnRenamed("posting", "small")
    indexed = indexed.filter(threshold.reaches(small, small["size"]))
    probe_keys = F.explode(F.array_distinct(F.array(F.lit(False), ~F.col("majority"))))
    probes = candidates.select(
        "token", F.col("posting").alias("large"), probe_keys.alias("majority")
    )

    is_ordered = (small["size"] < large["size"]) | (
        (small["size"] == large["size"]) & (small["set"] < large["set"])
    )
    is_cross_component = small["component"] != large["component"]
    joined = hot_keys.scatter(probes).join(
        hot_keys.replicate(indexed), [*hot_keys.key, "majority"]
    )
    joined = joined.filter(
        is_cross_component & is_ordered & threshold.passes_filters(small, large)
    )
    return _deduplicate_pairs(joined.select(small["set"], large["set"]))


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    cols = ["one", "other"]
    return (
        pairs.toDF(*cols)
        .select(F.least(*cols), F.greatest(*cols))
        .toDF(*cols)
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: _JaccardThreshold
) -> DataFrame:
    """Return the document ids of the candidate ``pairs`` that meet the Jaccard threshold."""
    joined = pairs
    for join_key in pairs.columns:
        set_struct = F.struct("id", "size", "tokens").alias(f"{join_key}_set")
        lookup = sets.select(F.col("set").alias(join_key), set_struct)
        joined = salted_join(joined, lookup, [join_key], "inner", skew_of=pairs)
    left, right = F.col("one_set"), F.col("other_set")
    overlap = F.arrow_udf(_intersection_sizes, "BIGINT")(
        left["tokens"], right["tokens"]
    )
    matches = joined.filter(overlap >= threshold.overlap(left["size"], right["size"]))
    return matches.select(left["id"], right["id"])


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = salted_join(rows, components.toDF("id", "component"), ["id"])
    return joined.withColumn("component", F.coalesce("component", "id"))


@drops_unread_pins
def similar_groups(
    documents: DataFrame, n_words: int = 5, percent: int = 75
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for each row of ``documents``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A document's shingles are its
    distinct n-grams of ``n_words`` words, or the whole word sequence if it is shorter. Documents
    are linked if their shingle sets have a Jaccard similarity of at least ``percent``, and
    ``component_id`` is the smallest ``doc_id`` in the connected component.

    A text without words has an empty set and no links. A row with a null id has no links and a null
    component. Rows that share an id are compared independently but form one node of the graph.
    """
    if n_words < 1 or not 0 < percent <= 100:
        raise ValueError("n_words must be positive and percent between 1 and 100")
    threshold = _JaccardThreshold(percent)
    sizes, ranked = rank_shingles(documents, n_words, as_bytes=True)
    sets, duplicate_edges = _deduplicate_sets(ranked, threshold)
    prefixes = sets.select("id", "set", "size", "n_shared", "rarity", "prefix")
    hot_keys = HotKeys.of(
        prefixes.select(F.explode("prefix.token").alias("token")), ["token"]
    )

    seed_pairs = pin(
        _pair_with_representatives(
            _build_prefix_postings(prefixes), hot_keys, threshold
        ),
        "pairs",
    )
    components = connected_components(
        duplicate_edges.union(_verify_pairs(seed_pairs, sets, threshold))
    )

    postings = _build_prefix_postings(
        pin(_with_component(prefixes, components), "prefixes"), "component"
    )
    new_pairs = pin(
        _cross_component_pairs(postings, hot_keys, threshold).subtract(seed_pairs),
        "pairs",
    )
    components = connected_components(
        components.union(_verify_pairs(new_pairs, sets, threshold))
    )
    return _with_component(sizes, components).toDF(
        "doc_id", "n_shingles", "component_id"
    )


@drops_unread_pins
def drop_similar(
    documents: DataFrame, n_words: int = 5, percent: int = 75
) -> DataFrame:
    """Drop near duplicates, keeping the row with the smallest id per ``similar_groups`` component.

    Ties on the id are broken by a hash of the text. All rows with a null id are kept.
    """
    groups = similar_groups(documents, n_words, percent)
    duplicate_ids = (
        groups.filter(F.col("doc_id") != F.col("component_id"))
        .select("doc_id")
        .distinct()
    )
    nested_df = nest_columns(
        documents, doc_id=F.col("doc_id").cast("bigint"), variant=F.xxhash64("text")
    )
    has_id = F.col("doc_id").isNotNull()
    unique_by_id = (
        nested_df.filter(has_id)
        .groupBy("doc_id")
        .agg(F.min_by("row", "variant").alias("row"))
    )
    deduplicated = unique_by_id.join(
        pin(duplicate_ids, "dropped"), "doc_id", "left_anti"
    )
    return unnest_columns(deduplicated).union(unnest_columns(nested_df.filter(~has_id)))
