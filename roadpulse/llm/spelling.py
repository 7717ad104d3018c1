"""Spelling variants: words one edit apart, each traced to its most frequent form.

Near words are found by an asymmetric join of chunks. The longer word of a pair is cut into two disjoint chunks;
the other gives its grams of the same length, at the same place or one before. One edit leaves a chunk whole, so
near words always meet. Half a word alone would bring thousands of others along, as many words begin or end alike:
the chunk that holds the edit is therefore cut again in the same way, until at most three letters are open, and the
words meet on all the chunks that stayed whole. Every pair that meets is then verified by its edit distance.

All joins are merge joins: a stored vocabulary is small on disk, but many times as large once its keys are made, so
a copy of it does not belong in the memory of the driver and of every executor.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.workspace import stage

#: Letters that may stay open in a join; longer chunks are halved again.
OPEN_LETTERS = 3
#: Chunks of one word, at most.
MOST_CHUNKS = 64


def words_of(text: Column) -> Column:
    """All runs of letters (A to Z and U+00C0 to U+00FF), with A to Z in lower case. Null texts have none."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.regexp_extract_all(lower, F.lit("([a-zÀ-ÿ]+)"), F.lit(1)), F.array().cast("array<string>"))


def count_words(words: DataFrame, shortest: int = 5, rarest: int = 3) -> DataFrame:
    """How often (n) each ``word`` of at least ``shortest`` letters stands in the rows, if ``rarest`` times or more."""
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= rarest)


def chunk_keys(word: Column, longer: int) -> Column:
    """One key for each chunk that an edit may fall into: what stays whole before and after it.

    ``longer`` is 0 for a partner of the same length and 1 for a longer one. The longer word is cut by its own length,
    the shorter one as if it had lost a letter in the open chunk.
    """
    size = F.length(word) + longer
    chunks = F.least(F.pow(F.lit(2), F.greatest(F.lit(1), F.ceil(F.log2(size / OPEN_LETTERS)))), F.lit(MOST_CHUNKS)).cast("int")

    def key(at: Column) -> Column:
        start, end = F.floor(at * size / chunks).cast("int"), F.floor((at + 1) * size / chunks).cast("int")
        return F.xxhash64(size, at, F.substring(word, F.lit(1), start), F.substring(word, end + 1 - longer, size))

    return F.transform(F.sequence(F.lit(0), chunks - 1), key)


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs (word, near) that differ by one inserted, deleted or replaced letter, in both directions."""
    whole = words.select("word", F.explode(chunk_keys(F.col("word"), 0)).alias("key"))
    grams = words.select(F.col("word").alias("near"), F.explode(F.concat(
        F.transform(chunk_keys(F.col("word"), 0), lambda k: F.struct(k.alias("key"), F.lit(True).alias("equal"))),
        F.transform(chunk_keys(F.col("word"), 1), lambda k: F.struct(k.alias("key"), F.lit(False).alias("equal"))))).alias("gram"))
    met = whole.join(grams.select("near", "gram.*").hint("merge"), "key").where((~F.col("equal") | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1))
    both = F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))
    return met.select(F.inline(both)).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """The last form (root) that each word's chain of forms (word, form) leads to.

    Every form is at least twice as frequent as its word, so chains are short and never closed; each step doubles the
    part of the chain that is covered.
    """
    reached = stage(forms.select("word", F.col("form").alias("root")), "spelling-forms")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(further.hint("merge"), "root", "left_semi").isEmpty():
            return reached
        reached = stage(reached.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-forms")


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Each counted word (word, n) with its form, root, n_near and form_n.

    A word's form is its most frequent near word (ties: the smallest), if that is at least ``times`` (2 or more) as
    frequent; otherwise null. The root is the last form reached, or the word itself. An empty table gives an empty result.
    """
    words = stage(words.select("word", "n"), "spelling-words")
    counted = near_pairs(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")).hint("merge"), "near")
    best = counted.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    chosen = words.join(best.hint("merge"), "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), (-F.col("best.less")).alias("near_n"), "best.near")
    is_form = F.col("near_n") >= times * F.col("n")
    linked = stage(chosen.select(
        "word", "n", "n_near", F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")), "spelling-links")
    roots = last_forms(linked.where(F.col("form").isNotNull()))
    return linked.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
