"""Judge urls by a long list of canonical hosts and paths.

Every listed entry is a host followed by the start of a path, such as
``example.com/en/`` or a whole page ``example.com/en/7.html``. The few entries
that could fit a url are its host's suffixes joined with prefixes of its path.
A blocked Bloom filter of the list drops nearly all that are not listed, and an
exact join of the rest removes the filter's false positives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: The filter never takes more 64-bit words (32 MB). A longer list only means more false positives.
MAX_WORDS = 1 << 22
#: Entries for each 64-bit word, of which every entry sets up to four bits.
ENTRIES_PER_WORD = 4


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; empty without one."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``; empty without a ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


class BlockedBloom:
    """A Bloom filter in which all bits of an entry lie in one 64-bit word."""

    def __init__(self, keys: DataFrame, hashed: str, count: int):
        words = 1
        while words * ENTRIES_PER_WORD < count and words < MAX_WORDS:
            words *= 2
        h = F.col(hashed)
        mask = F.lit(0).cast("long")
        for k in range(4):
            mask = mask.bitwiseOR(F.expr(f"shiftleft(1L, cast(shiftrightunsigned({hashed}, {6 * k}) & 63 AS int))"))
        word = F.shiftrightunsigned(h, 24).bitwiseAND(F.lit(words - 1))
        rows = keys.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits")).toArrow()
        self.words = np.zeros(words, np.uint64)
        self.words[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)

    def may_contain(self, hashes: np.ndarray) -> np.ndarray:
        h = hashes.view(np.uint64)
        mask = np.zeros(len(h), np.uint64)
        for k in range(4):
            mask |= np.uint64(1) << (h >> np.uint64(6 * k) & np.uint64(63))
        return self.words[(h >> np.uint64(24)) & np.uint64(len(self.words) - 1)] & mask == mask


def judge_urls(pages: DataFrame, rules: DataFrame, unlisted: str = "allow", id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, the longest fitting ``rule`` and the ``verdict``.

    ``rules`` has rule (host and start of a path) and verdict. A rule fits its
    host and all subdomains, where the url's path starts with the rule's. A url
    that no rule fits has a null rule and the verdict ``unlisted``. Null urls
    have an empty host and path. Repeated pages stay, other columns are ignored;
    of a repeated rule the alphabetically last verdict holds ("block" over
    "allow"), and null or hostless rules fit nothing.
    """
    text = F.col("rule")
    slash = F.locate("/", text)
    host = F.translate(F.when(slash > 0, F.substr(text, F.lit(1), slash - 1)).otherwise(text), _UPPER, _LOWER)
    path = F.when(slash > 0, F.substr(text, slash)).otherwise("")
    listed = rules.where(text.isNotNull()).select(host.alias("h"), path.alias("p"), text.alias("rule"), "verdict").where(F.col("h") != "")
    listed = listed.groupBy(F.concat("h", "p").alias("key")).agg(
        F.max("verdict").alias("listed_verdict"), F.min("rule").alias("rule"), F.first(F.length("p")).alias("length"), F.first(F.size(F.split("h", r"\."))).alias("labels")
    )
    shape = listed.agg(F.count("*").alias("n"), F.collect_set("length").alias("lengths"), F.max("labels").alias("labels")).first()
    bloom = BlockedBloom(listed.select(F.xxhash64("key").alias("h")), "h", shape["n"])
    shared = pages.sparkSession.sparkContext.broadcast(bloom)

    @F.arrow_udf("array<boolean>")
    def possible(hashes: pa.Array) -> pa.Array:
        hits = shared.value.may_contain(hashes.flatten().to_numpy(zero_copy_only=False))
        offsets = np.concatenate([[0], np.cumsum(hashes.value_lengths().to_numpy(zero_copy_only=False))])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hits, pa.bool_()))

    labels = F.split("host", r"\.")
    first = F.greatest(F.size(labels) - F.lit(shape["labels"] or 0), F.lit(0))
    suffixes = F.transform(F.sequence(first, F.size(labels) - 1), lambda i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    lengths = F.filter(F.lit(sorted(shape["lengths"])).cast("array<int>"), lambda n: n <= F.length("path"))
    prefixes = F.transform(lengths, lambda n: F.substring(F.col("path"), F.lit(1), n))
    keys = F.flatten(F.transform(F.when(F.size(labels) > first, suffixes).otherwise(F.array().cast("array<string>")), lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))

    parts = pages.select(F.col(id_column), host_of(F.col(url_column)).alias("host"), path_of(F.col(url_column)).alias("path")).withColumn("keys", keys)
    hits = parts.withColumn("hits", possible(F.transform("keys", lambda k: F.xxhash64(k))))
    kept = hits.select(id_column, "host", "path", F.filter("keys", lambda k, i: F.get("hits", i)).alias("keys"))
    tried = kept.select(id_column, "host", "path", F.greatest(F.size("keys"), F.lit(1)).alias("tries"), F.explode_outer("keys").alias("key"))
    best = F.struct(F.length("rule"), "rule")
    judged = tried.join(listed.select("key", "rule", "listed_verdict"), "key", "left").groupBy(id_column, "host", "path").agg(
        F.max_by("rule", F.when(F.col("rule").isNotNull(), best)).alias("rule"),
        F.max_by("listed_verdict", F.when(F.col("rule").isNotNull(), best)).alias("listed_verdict"),
        F.floor(F.count("*") / F.first("tries")).alias("copies"),
    )
    return judged.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        id_column, "host", "path", "rule", F.coalesce("listed_verdict", F.lit(unlisted)).alias("verdict")
    )
