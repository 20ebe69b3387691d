"""Remove lines whose template recurs across documents.

A tree of fixed depth sorts the lines as log parsers do: first by their number
of words, then by their leading words, with words that hold digits generalised
to ``<*>``. A leaf holds as many templates as its lines need: each line belongs to
the most frequent line of its leaf with which it shares stretches that hold at least
half of the words after the leading ones, so fields may vary anywhere. In longer lines
one of the leading words may vary too, if all other words are the same. Any other line
is a template of its own.

Copies of a text with small changes share their prose, which is no template. So
texts that share most of their lines form a family, and a family counts once.
There a line is known by its first and by its last words, as changes often
spare one of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.llm.near_duplicates import components
from tidewire.sources.store import TableStore

LEADING_WORDS = 3
STRETCHES = 8
#: Shorter lines keep all of their leading words.
LEAST_WORDS_TO_VARY_LEADING = 8
#: Shorter lines are templates only as they are, and in more texts, as they also recur by chance.
LEAST_WORDS = 5
#: How many times as many texts a short line must be in.
SHORT_TIMES = 3
#: Lines of so many words can't recur by chance, so two texts are enough.
LONG_WORDS = 50
#: Bytes that count as a word at least, for scripts without spaces.
WORD_BYTES = 8
#: Words at either end of a line by which families know it.
END_WORDS = 5


def _words(line: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(line, r"\S*[0-9]\S*", "<*>")), r"\s+")


def _bounds(count: Column, k: int) -> tuple[Column, Column]:
    """Where stretch ``k`` of the words after the leading ones begins and ends. In short lines some are empty."""
    rest = F.greatest(count - LEADING_WORDS, F.lit(0))
    return F.floor(rest * k / STRETCHES).cast("int"), F.floor(rest * (k + 1) / STRETCHES).cast("int")


def _stretch(words: Column, count: Column, k: int) -> Column:
    start, end = _bounds(count, k)
    return F.hash(F.slice(words, start + LEADING_WORDS + 1, end - start))


def _same_words(count: Column, ours: Column, theirs: Column) -> Column:
    """How many words lie in stretches that are the same in both lines."""
    words = F.lit(0)
    for k in range(STRETCHES):
        start, end = _bounds(count, k)
        words += F.when(F.get(ours, F.lit(k)) == F.get(theirs, F.lit(k)), end - start).otherwise(0)
    return words


def _templates(lines: DataFrame, store: TableStore) -> DataFrame:
    """form and template of the lines that belong to another, more frequent one.

    Lines meet only where they share a stretch of words, or all words but a leading
    one, and each such group passes on just its most frequent line. So the work grows
    with the number of different lines, however many of them a leaf holds.
    """
    forms = lines.groupBy("form").agg(*(F.first(c).alias(c) for c in ("leaf", "n", "leading", "stretches")), F.count("*").alias("lines"))
    forms = store.write(forms.where(F.col("n") >= LEAST_WORDS), "forms")
    shared_leaves = forms.groupBy("leaf").agg(F.count("*").alias("forms")).where("forms > 1").select("leaf")

    def stretch_key(k: int) -> Column:
        start, end = _bounds(F.col("n"), k)
        return F.when(end > start, F.xxhash64("leaf", F.lit(k), F.get("stretches", F.lit(k))))

    by_stretch = forms.join(shared_leaves, "leaf").select("form", "n", "stretches", "lines", F.explode(F.array(*map(stretch_key, range(STRETCHES)))).alias("key")).where("key is not null")
    commonest = by_stretch.groupBy("key").agg(F.max(F.struct("lines", "form", "stretches")).alias("best"), F.count("*").alias("forms")).where("forms > 1")
    alike = by_stretch.join(commonest.select("key", "best"), "key").where(_same_words(F.col("n"), F.col("stretches"), F.col("best.stretches")) * 2 >= F.col("n") - LEADING_WORDS)

    others = lambda k: F.array(*(F.get("leading", F.lit(i)) for i in range(LEADING_WORDS) if i != k))
    varied = F.array(*(F.xxhash64("n", F.lit(k), others(k), "stretches") for k in range(LEADING_WORDS)))
    by_rest = forms.where(F.col("n") >= LEAST_WORDS_TO_VARY_LEADING).select("form", "lines", F.explode(varied).alias("key"))
    leading = by_rest.groupBy("key").agg(F.max(F.struct("lines", "form")).alias("best"), F.count("*").alias("forms")).where("forms > 1")
    varying = by_rest.join(leading.select("key", "best"), "key")

    found = alike.select("form", F.struct("best.lines", "best.form").alias("best")).union(varying.select("form", "best"))
    return found.groupBy("form").agg(F.max("best").alias("best")).select("form", F.col("best.form").alias("template")).where("form <> template")


def _texts_wanted(words: Column, least_texts: int) -> Column:
    """In how many texts a line of so many words must be."""
    return F.when(words < LEAST_WORDS, SHORT_TIMES * least_texts).when(words >= LONG_WORDS, min(least_texts, 2)).otherwise(least_texts)


def _families(lines: DataFrame, store: TableStore) -> DataFrame:
    """text_hash and family of the texts that share most of their lines with others.

    Each end of a line leads to the smallest and to the largest text that has it, so
    comparisons grow with the number of lines and not of pairs of texts. These two
    may have changes of their own, so what is found is then compared as a whole.
    """
    ends = lines.select("text_hash", "size", "length", F.explode(F.array("start", "end")).alias("end"))
    common = ends.groupBy("end").agg(F.min("text_hash").alias("first"), F.max("text_hash").alias("last")).where("first < last").select("end")
    ends = ends.join(store.write(common, "common"), "end").groupBy("text_hash", "end").agg(F.max("size").alias("size"), F.max("length").alias("length"))
    placed, links = store.write(ends.withColumn("family", F.col("text_hash")), "ends"), None
    for _ in range(2):
        family = F.struct("family", "size")
        hubs = placed.groupBy("end").agg(F.array(F.min(family), F.max(family)).alias("hubs"))
        met = placed.join(hubs, "end").select("text_hash", "family", "size", "length", "end", F.explode("hubs").alias("hub")).where("family <> hub.family")
        shared = met.groupBy("text_hash", "family", F.col("hub.family").alias("hub")).agg(F.sum("length").alias("length"), F.max(F.greatest("size", "hub.size")).alias("size"))
        # both ends of a line count its length, so more than the size is more than half
        found = store.write(shared.where("length > size").select(F.col("family").alias("a"), F.col("hub").alias("b")).distinct(), "links")
        links = found if links is None else links.union(found)
        families = components(links, store).select(F.col("node").alias("text_hash"), F.col("group_id").alias("family"))
        placed = placed.drop("family").join(families, "text_hash", "left").withColumn("family", F.coalesce("family", "text_hash"))
    return families


def mark_lines(documents: DataFrame, least_texts: int) -> DataFrame:
    """For each text with lines to drop: its hash and a flag for every line up to the last of them."""
    store = TableStore.for_run(documents.sparkSession, f"lines-{uuid.uuid4().hex[:8]}")
    split = documents.where(F.col("text").isNotNull()).select(F.xxhash64("text").alias("text_hash"), F.split("text", "\n").alias("split"))
    # beside the generator, the size would be computed again for every line
    sized = split.select("text_hash", F.length(F.array_join(F.array_distinct("split"), "")).alias("size"), "split")
    texts = sized.select("text_hash", "size", F.posexplode("split").alias("at", "line"))
    words = texts.select("text_hash", "size", "at", "line", F.length("line").alias("length"), _words(F.col("line")).alias("words")).withColumn("n", F.size("words"))
    whole = F.when(F.col("line").rlike(r"\S"), F.xxhash64(F.trim("line")))
    leaf = F.when(F.col("n") >= LEAST_WORDS, F.xxhash64("n", F.slice("words", 1, LEADING_WORDS))).otherwise(whole)
    leading = F.array(*(F.hash(F.get("words", F.lit(k))) for k in range(LEADING_WORDS)))
    wanted = _texts_wanted(F.greatest("n", F.floor(F.octet_length("line") / WORD_BYTES)), least_texts)
    stretches = F.array(*(_stretch(F.col("words"), F.col("n"), k) for k in range(STRETCHES)))
    start = F.xxhash64(F.lit(0), F.slice("words", 1, END_WORDS))
    end = F.xxhash64(F.lit(1), F.slice("words", F.greatest(F.col("n") - END_WORDS + 1, F.lit(1)), END_WORDS))
    lines = store.write(words.select("text_hash", "size", "at", "length", "n", wanted.alias("wanted"), leaf.alias("leaf"), leading.alias("leading"), stretches.alias("stretches"), start.alias("start"), end.alias("end")), "lines")

    filled = lines.where(F.col("leaf").isNotNull()).withColumn("form", F.xxhash64("leaf", "stretches"))
    placed = filled.select("text_hash", "at", "wanted", "form").join(_templates(filled, store), "form", "left")
    placed = placed.select("text_hash", "at", "wanted", F.coalesce("template", "form").alias("template"))
    placed = store.write(placed.distinct(), "placed")
    counted = placed.join(_families(lines, store), "text_hash", "left").groupBy("template", F.coalesce("family", "text_hash").alias("family")).agg(F.max("wanted").alias("wanted"))
    recurring = counted.groupBy("template").agg(F.count("*").alias("families"), F.max("wanted").alias("wanted")).where("families >= wanted").select("template")
    dropped = placed.join(recurring, "template", "left_semi").groupBy("text_hash").agg(F.sort_array(F.collect_list("at")).alias("dropped"))
    kept_before = lambda at, i: at - F.coalesce(F.get("dropped", i - 1), F.lit(-1)) - 1
    flags = F.transform("dropped", lambda at, i: F.concat(F.array_repeat(F.lit(False), kept_before(at, i)), F.array(F.lit(True))))
    return dropped.select("text_hash", F.flatten(flags).alias("flags"))


def drop_recurring_lines(documents: DataFrame, least_texts: int = 3) -> DataFrame:
    """``documents`` with ``text`` freed of lines whose template occurs in ``least_texts`` or more different texts.

    All rows and columns stay. Equal texts count once, and so do texts that share
    most of their lines, so the prose of copies is left for deduplication. A line of
    under five words must be the same in three times as many texts, and for one of 50
    words or more two texts are enough. Null and empty texts and blank lines stay too.
    """
    columns = documents.columns
    marks = mark_lines(documents.select("text"), least_texts).select(F.col("text_hash").alias("_text_hash"), F.col("flags").alias("_flags"))
    joined = documents.withColumn("_text_hash", F.xxhash64("text")).join(marks, "_text_hash", "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, at: ~F.coalesce(F.get("_flags", at), F.lit(False))), "\n")
    return joined.withColumn("text", F.when(F.col("_flags").isNull(), F.col("text")).otherwise(kept)).select(*columns)
