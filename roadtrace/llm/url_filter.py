"""Allow and block lists for URLs: a blocked Bloom filter in front of an exact join.

A list entry is a host and path, such as ``example.net/en/``.  It fits its
host and all subdomains.  An entry that ends in ``/`` fits every path that
starts with its own; any other entry fits just that path.  The longest
fitting entry decides.

Each URL is looked up under every host suffix and every leading folder of
its path.  The Bloom filter has a fixed size whatever the list's length, so
it is sent to all tasks as one constant; only look-ups that it lets pass
reach the join with the list, which removes its false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2**15 blocks of 64 bits, 256 KiB in all; at 16 bits an entry this suits lists of some 130,000 entries,
#: and longer lists stay right but let more look-ups through to the join.
FILTER_BLOCKS = 1 << 15
BITS_PER_KEY = 4


def url_host(url: Column) -> Column:
    """The host: what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(_after_scheme(url), r"(?s)\A([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """The path: what follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"(?s)\A[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def lookup_keys(host: Column, path: Column) -> Column:
    """Every entry that could fit: each host suffix with each leading folder of the path and the path itself."""
    labels = F.split(host, r"\.", -1)
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    folders = F.split(path, "/", -1)
    paths = F.when(F.size(folders) > 1, F.transform(
        F.sequence(F.lit(1), F.size(folders) - 1),
        lambda i: F.concat(F.array_join(F.slice(folders, 1, i), "/"), F.lit("/")))).otherwise(F.array().cast("array<string>"))
    paths = F.array_union(paths, F.array(path))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


def _block(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BLOCKS)).cast("int")


def _bits(key: Column) -> Column:
    """The bits of a key in its block, taken six at a time from a second hash."""
    second = F.xxhash64(key, F.lit(1))
    bits = F.lit(0).cast("bigint")
    for i in range(BITS_PER_KEY):
        place = F.shiftrightunsigned(second, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), place))
    return bits


def bloom_filter(keys: DataFrame, key: str) -> Column:
    """The filter over ``keys`` as one constant, an array of ``FILTER_BLOCKS`` numbers of 64 bits."""
    blocks = keys.select(_block(F.col(key)).alias("block"), _bits(F.col(key)).alias("bits"))
    blocks = blocks.groupBy("block").agg(F.bit_or("bits").alias("bits"))
    held = blocks.agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("held"))
    return held.select(F.transform(F.sequence(F.lit(0), F.lit(FILTER_BLOCKS - 1)),
                                   lambda i: F.coalesce(F.try_element_at("held", i), F.lit(0).cast("bigint")))).scalar()


def filter_urls(pages: DataFrame, entries: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Judge every row's URL by a list.

    ``entries`` has the columns ``entry`` (host and path) and ``verdict``;
    of an entry listed more than once, the smallest verdict counts.  Rows
    keep their columns and get ``host``, ``path``, ``rule`` (the entry that
    decided, else null) and ``verdict`` (the entry's, else ``default``);
    input columns of these names are replaced.  A null URL, or one without
    ``://``, has an empty host and path, which no entry fits.  Repeated rows
    stay repeated.
    """
    entries = (entries.where("entry IS NOT NULL").groupBy("entry").agg(F.min("verdict").alias("verdict")))
    named = pages.withColumns({"host": url_host(F.col(f"`{url}`")), "path": url_path(F.col(f"`{url}`"))})
    named = named.withColumns({"host": F.coalesce("host", F.lit("")), "path": F.coalesce("path", F.lit(""))})
    held = bloom_filter(entries, "entry")

    def may_be_listed(key: Column) -> Column:
        return F.element_at(held, _block(key) + 1).bitwiseAND(_bits(key)) == _bits(key)

    seen = named.select("host", "path").distinct()
    lookups = seen.select("host", "path", F.explode(lookup_keys(F.col("host"), F.col("path"))).alias("entry"))
    hits = lookups.where(may_be_listed(F.col("entry")))
    decided = (hits.join(entries, "entry").groupBy("host", "path")
               .agg(F.max(F.struct(F.length("entry").alias("n"), "entry", "verdict")).alias("best"))
               .select("host", "path", F.col("best.entry").alias("rule"), F.col("best.verdict").alias("verdict")))
    kept = [F.col(f"`{c}`") for c in named.columns if c not in ("rule", "verdict", "host", "path")]
    return (named.select(*kept, "host", "path").join(decided, ["host", "path"], "left")
            .select(*kept, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")))
