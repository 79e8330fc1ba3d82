"""Classify URLs by site rules and a blocklist of any size, using only Spark expressions.

Site rules take precedence. Any other URL is blocked if its canonical form is on the blocklist. A
blocked Bloom filter (Putze et al., 2007) rules out most URLs map-side, and only candidate matches
go through an exact hash join with the blocklist, which removes the false positives.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citemill.llm.frames import nest_columns, unnest_columns
from citemill.operators.skew import salted_join
from citemill.workspace import pin, materialize_with_metric

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?i)\A(?:utm_[a-z]+|fbclid|gclid|ref)(?:=|\z)"

# A block is one cache line of eight words, and a URL sets one bit in each.
_BLOCK_WORD_COLUMNS = [f"word{i}" for i in range(8)]
_BLOCK_BITS = 64 * len(_BLOCK_WORD_COLUMNS)


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a ``path`` prefix on a lowercase ``host`` and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """Host and path, as in ``example.net/en/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches this host and path."""
        return F.concat(F.lit("."), host).endswith(f".{self.host}") & path.startswith(
            self.path
        )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to the next ``/``, ``?`` or ``#``."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to the next ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of ``url``, or null if it has no host.

    Removes the scheme, user info, ``www.``, default port, duplicate and trailing slashes, tracking
    parameters and fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(
        url_host(url), r"\A(?:.*@)?(?:www\.)?|\.?(?::80|:443)?\z", ""
    )
    path = F.regexp_replace(url_path(url), r"/(?=/|\z)", "")
    params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(params), "&"), F.lit(""))
    return F.concat(F.nullif(host, F.lit("")), F.concat_ws("?", path, query))


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter over strings, stored as a DataFrame of blocks.

    A lookup reads one block and may return false positives, but never false negatives.
    """

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, keys: DataFrame, n_bits: int) -> BlockedBloomFilter:
        """Build a filter of about ``n_bits`` bits from the ``key`` column."""
        n_blocks = max(1, math.ceil(n_bits / _BLOCK_BITS))
        words = [F.bit_or(mask).alias(word) for word, mask in cls._bits().items()]
        return cls(
            pin(cls._hashed(keys, n_blocks).groupBy("block").agg(*words), "bloom"),
            n_blocks,
        )

    def test(self, df: DataFrame, broadcast_bytes: int) -> DataFrame:
        """Add a ``possible`` column indicating whether ``key`` may be in the set.

        A filter larger than ``broadcast_bytes`` is not broadcast and uses a salted join on block.
        """
        hashed = self._hashed(df, self.n_blocks)
        if self.n_blocks * _BLOCK_BITS // 8 <= broadcast_bytes:
            joined = hashed.join(F.broadcast(self.blocks), "block", "left")
        else:
            joined = salted_join(hashed, self.blocks, ["block"])
        bit_checks = [
            F.col(word).bitwiseAND(mask) != 0 for word, mask in self._bits().items()
        ]
        might_contain = F.col("key").isNotNull() & F.coalesce(
            reduce(and_, bit_checks), F.lit(False)
        )
        return joined.select(*df.columns, might_contain.alias("possible"))

    @staticmethod
    def _hashed(df: DataFrame, n_blocks: int) -> DataFrame:
        block = F.pmod(F.xxhash64("key"), F.lit(n_blocks))
        return df.withColumns({"block": block, "pattern": F.xxhash64(F.lit(1), "key")})

    @staticmethod
    def _bits() -> dict[str, Column]:
        def build_mask(word_index: int) -> Column:
            bit_position = (
                F.shiftright("pattern", 6 * word_index).bitwiseAND(63).cast("int")
            )
            return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)

        return {
            word: build_mask(word_index)
            for word_index, word in enumerate(_BLOCK_WORD_COLUMNS)
        }


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[SiteRule] = (),
    bits_per_url: float = 16,
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` to every row of ``pages``.

    Both inputs need a ``url`` column. ``listed`` indicates whether the canonical URL is on the
    blocklist. ``rule`` names the longest matching rule (the first on a tie), which determines the
    ``verdict``. If no rule matches, listed URLs are blocked and all others allowed.

    A null URL, or one without ``://``, has an empty host and path and is allowed; in the blocklist
    it is ignored. Duplicate pages get the same verdict, and blocklist entries are deduplicated.
    Candidate matches are shuffled with all their columns, so drop unneeded wide columns first.
    """
    keys = blocklist.select(canonical_url("url").alias("key")).distinct().dropna()
    keys, n_keys = materialize_with_metric(keys, "blocklist", F.count("*"))
    bloom = BlockedBloomFilter.of(keys, math.ceil(n_keys * bits_per_url))

    df = nest_columns(
        pages, host=url_host("url"), path=url_path("url"), key=canonical_url("url")
    )
    probed = bloom.test(df, broadcast_bytes)
    entries = keys.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    candidates = salted_join(probed.filter("possible"), entries, ["key"])
    non_candidates = probed.filter(~F.col("possible"))
    df = candidates.unionByName(non_candidates, allowMissingColumns=True).fillna(
        False, ["listed"]
    )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_conditions = [
        (rule, rule.fits(F.col("host"), F.col("path"))) for rule in sorted_rules
    ]
    names = [F.when(condition, rule.name) for rule, condition in rule_conditions]
    verdicts = [F.when(condition, rule.verdict) for rule, condition in rule_conditions]
    return unnest_columns(
        df,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.coalesce(*names, F.lit(None).cast("string")),
        verdict=F.coalesce(
            *verdicts, F.when(F.col("listed"), "block").otherwise("allow")
        ),
        listed=F.col("listed"),
    )
