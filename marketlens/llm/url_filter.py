"""URL rules over whole crawls: a blocked Bloom filter first, an exact hash join after it.

A rule names a host and a path, and fits that host and all its subdomains where
the URL's path starts with the rule's.  Every URL is broken into the (host,
path) pairs that a fitting rule could have, with no more host labels than any rule has.  Most of them are in no list, and a
Bloom filter of bounded size tells so without a shuffle; what passes meets the
rules in an exact join, which removes the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter is a table of at most 2^18 blocks of 64 bits (4 MB), which bounds its broadcast.
MAX_BLOCKS = 1 << 18
BITS_PER_RULE = 16
PROBES = 5

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(host: Column, path: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(host, path), F.lit(blocks))


def _mask(host: Column, path: Column) -> Column:
    """The bits of a key within its block, from a hash that is independent of the block's."""
    bits = F.xxhash64(path, host, F.lit("bits"))
    mask = F.lit(0).cast("long")
    for n in range(PROBES):
        bit = F.shiftrightunsigned(bits, 6 * n).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return mask


def bloom_blocks(rules: DataFrame, blocks: int) -> DataFrame:
    """The filter of the rules' keys: one 64-bit word per occupied block."""
    return (rules.select(_block(F.col("host"), F.col("path"), blocks).alias("block"),
                         _mask(F.col("host"), F.col("path")).alias("mask"))
            .groupBy("block").agg(F.bit_or("mask").alias("word")))


def match_rules(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``urls``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  The longest fitting rule
    (host and path together, then the longer host) wins; of equal rules with
    different verdicts the first in alphabetical order, so ``allow`` before
    ``block``.  URLs that no rule fits, null ones and ones without ``://``
    included, get a null rule and ``default``.  Rules with a null part are
    ignored.  Input columns that bear one of the added names are replaced.
    Repeated rows stay.
    """
    rules = (rules.where(F.col("host").isNotNull() & F.col("path").isNotNull() & F.col("verdict").isNotNull())
             .groupBy("host", "path").agg(F.min("verdict").alias("verdict")))
    # Prefixes are only tried at lengths that some rule has, of which there are few.
    facts = rules.agg(F.count("*").alias("n"), F.collect_set(F.length("path")).alias("lengths"),
                      F.max(F.size(F.split("host", r"\."))).alias("labels")).first()
    blocks = 1
    while blocks * 64 < facts["n"] * BITS_PER_RULE and blocks < MAX_BLOCKS:
        blocks *= 2

    rows = urls.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    labels = F.split("host", r"\.")
    shortest = F.greatest(F.lit(1), F.size(labels) - (facts["labels"] or 1) + 1)
    hosts = F.transform(F.sequence(shortest, F.size(labels)),
                        lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    lengths = F.filter(F.array(*(F.lit(n) for n in sorted(facts["lengths"]))).cast("array<int>"),
                       lambda n: n <= F.length("path"))
    keys = (rows.where(F.col("host") != "")
            .select("host", "path", F.explode(hosts).alias("key_host"), lengths.alias("lengths"))
            .select("host", "path", "key_host", F.explode("lengths").alias("length"))
            .select("host", "path", "key_host", F.substring("path", F.lit(1), F.col("length")).alias("key_path")))
    probed = keys.withColumns({"block": _block(F.col("key_host"), F.col("key_path"), blocks),
                               "mask": _mask(F.col("key_host"), F.col("key_path"))})
    possible = (probed.join(F.broadcast(bloom_blocks(rules, blocks)), "block")
                .where(F.col("word").bitwiseAND(F.col("mask")) == F.col("mask"))
                .select("host", "path", "key_host", "key_path").distinct())
    exact = possible.join(rules.withColumnsRenamed({"host": "key_host", "path": "key_path"}), ["key_host", "key_path"])
    found = exact.groupBy("host", "path").agg(F.max_by(
        F.struct(F.concat("key_host", "key_path").alias("rule"), "verdict"),
        F.struct(F.length("key_host") + F.length("key_path"), F.length("key_host"))).alias("won")).select(
            "host", "path", "won.*")
    kept = [c for c in rows.columns if c not in ("rule", "verdict")]
    return (rows.select(*kept).join(found, ["host", "path"], "left")
            .select(*kept, "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")))
