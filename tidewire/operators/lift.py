"""Which words precede large index moves: per-token lift over the corpus rate.

A headline "precedes a large move" when the return bin of the next session is
outside the central bin, i.e. the index moved by more than 1% either way. For
each token, the share of headlines containing it that precede a large move is
compared with the same share over all headlines; a lift above 1 marks words
that turn up before large moves more often than headlines in general do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions.text import tokens

# The central return bin, (-0.01, 0.01]; any other bin is a large move.
CENTRAL_BIN = 5


def token_move_lift(pairs: DataFrame, central_bin: int = CENTRAL_BIN) -> DataFrame:
    """Per token of the whole title (each counted once per headline): headlines
    containing it, how many of those precede a large move, their share, the
    corpus share and the lift ``share / corpus_share``.

    ``pairs`` holds one row per headline with its next-session ``bin``. Token
    counts are summed map-side before the shuffle on the token, so a word found
    in most headlines costs one partial row per task. The two corpus totals are
    one global aggregate, read back as literals.
    """
    large = (F.col("bin") != F.lit(central_bin)).cast("long")
    totals = pairs.agg(F.count("*").alias("n"), F.coalesce(F.sum(large), F.lit(0)).alias("large")).first()
    n, n_large = int(totals["n"]), int(totals["large"])
    per_token = (pairs.select(F.explode(F.array_distinct(tokens(F.col("title")))).alias("token"),
                              large.alias("_large"))
                 .groupBy("token").agg(F.count("*").alias("headlines"), F.sum("_large").alias("large_moves")))
    lift = F.when(F.lit(n_large) > 0,
                  (F.col("large_moves") * F.lit(n)) / (F.col("headlines") * F.lit(n_large)))
    corpus = F.lit(n_large / n if n else None).cast("double")
    return per_token.select("token", "headlines", "large_moves",
                            (F.col("large_moves") / F.col("headlines")).alias("share"),
                            corpus.alias("corpus_share"), lift.alias("lift"))
