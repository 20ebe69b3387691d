"""Tokens and text predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewire.functions.hashing import hash60

# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
NOT_WORD_CHAR = r"[^\p{L}\p{N}]"

# Phrases that mark analyst, price-target, earnings and trading commentary.
COMMENTARY_PHRASES = ("price target", "upgrades", "downgrades", "earnings beat",
                      "earnings miss", "trading at")

# Sensitive words that the optional keyword filter removes.
SENSITIVE_WORDS = ("war", "conflict", "crisis", "earthquake", "hurricane", "flood",
                   "pandemic", "death")


def tokens(text: Column) -> Column:
    """Lower-cased tokens of the whole text, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def is_commentary(title: Column, phrases=COMMENTARY_PHRASES) -> Column:
    """True when the lower-cased title contains any commentary phrase."""
    low = F.lower(title)
    cond = F.lit(False)
    for p in phrases:
        cond = cond | low.contains(p)
    return cond


def whole_word_pattern(words) -> str:
    """Regex matching any of ``words`` bounded by non-letter-or-digit or text ends."""
    alternation = "|".join(words)
    return f"(^|{NOT_WORD_CHAR})({alternation})($|{NOT_WORD_CHAR})"


def has_whole_word(title: Column, words=SENSITIVE_WORDS) -> Column:
    """True when the lower-cased title holds one of ``words`` as a whole word."""
    return F.lower(title).rlike(whole_word_pattern(words))


def token_ids(text: Column, max_length: int = 32) -> Column:
    """Padded token ids and mask of the first ``max_length`` tokens.

    Each token's id is its portable 60-bit hash (never 0); shorter texts are
    padded with id 0 and mask 0, so every row has ``max_length`` of each.
    Returns a struct of ``ids ARRAY<BIGINT>`` and ``mask ARRAY<INT>``.
    """
    toks = F.slice(tokens(text), 1, max_length)
    ids = F.transform(toks, lambda t: F.greatest(hash60(t), F.lit(1)))
    pad = F.greatest(F.lit(max_length) - F.size(toks), F.lit(0))
    return F.struct(F.concat(ids, F.array_repeat(F.lit(0).cast("bigint"), pad)).alias("ids"),
                    F.concat(F.array_repeat(F.lit(1), F.size(toks)), F.array_repeat(F.lit(0), pad)).alias("mask"))
