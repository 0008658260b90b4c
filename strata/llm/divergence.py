"""Quality rules from the divergence of a text's histograms from those of its language.

Two histograms describe a text: its characters by class, and the most common words of the
supported languages. The reference of a language holds the median share of every class and
word over all its texts of sufficient length, so that odd texts don't shape it. A text is kept if, for some language, the Jensen-Shannon distances to the
references stay within limits. Texts too short for a stable histogram skip that test.
Everything is built from SQL functions; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import written

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in a is that for it with was "
    "der die und den von zu das mit sich des auf ist "
    "de la le et les en un une du est que dans "
    "el y los del se las por con no para su al").split()
SPACE = "[\\x20\\x09-\\x0D]"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, window: int = 5) -> Column:
    """How many words lie in a window of ``window`` words that occurs at least twice."""
    def covered(hashes: Column) -> Column:
        def positions(ordered: Column) -> Column:
            twin = lambda e, i: (e.h == F.get(ordered, i - 1).h) | (e.h == F.get(ordered, i + 1).h)
            return F.sort_array(F.transform(F.filter(ordered, twin), lambda e: e.i))
        gaps = lambda p: F.transform(p, lambda x, i: F.least(
            F.lit(window), F.coalesce(F.get(p, i + 1) - x, F.lit(window))))
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        total = F.aggregate(let(let(ordered, positions), gaps), F.lit(0), lambda a, b: a + b)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(total)

    def windows(h: Column) -> Column:
        starts = F.slice(h, F.lit(1), F.greatest(F.size(h) - (window - 1), F.lit(0)))
        return F.transform(starts, lambda x, i: F.xxhash64(
            x, *[F.get(h, i + k) for k in range(1, window)]))
    return let(let(F.transform(words, lambda w: F.xxhash64(w)), windows), covered)


def histograms(df: DataFrame, text: str = "text") -> DataFrame:
    """Word and line counts of every text with both of its histograms (``chars``, ``common``)."""
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    spelled = [v for w in COMMON_WORDS for v in (w, w.capitalize())]

    def measured(words: Column) -> Column:
        common = F.lower(F.concat(F.lit(" "), F.array_join(F.filter(words, lambda w: w.isin(spelled)), "  "), F.lit(" ")))
        counts = lambda c: F.array(*[
            (F.octet_length(c) - F.octet_length(F.replace(c, F.lit(f" {w} "), F.lit("")))) / (len(w.encode()) + 2)
            for w in COMMON_WORDS])
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                        repeated_words(words).cast("long").alias("n_repeat_words"),
                        let(common, counts).alias("common"))

    without = lambda pattern: F.length(body) - F.length(F.regexp_replace(body, pattern, ""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    words = F.array_remove(F.split(body, SPACE + "+"), "")
    found = df.select("*", let(words, measured).alias("__words"), F.length(body).alias("__length"),
                      without("[#*$%&|<>]+").cast("long").alias("n_symbols"),
                      let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                      without("\\p{Lu}+").alias("__upper"), without("[0-9.,;:!?'\"()-]+").alias("__marks"))
    w, n = F.col("__words"), F.col("__length")
    rest = w.word_chars - F.col("n_symbols") - F.col("__upper") - F.col("__marks")
    chars = F.array(*[x.cast("double") for x in (
        n - w.word_chars, F.col("n_symbols"), F.col("__upper"), F.col("__marks"), rest)])
    other = w.n_words - F.aggregate(w.common, F.lit(0.0), lambda a, b: a + b)
    return found.select(*[F.col(f"`{c}`") for c in df.columns], w.n_words.alias("n_words"),
                        w.word_chars.alias("word_chars"), "n_symbols", "n_dup_lines",
                        w.n_repeat_words.alias("n_repeat_words"), chars.alias("chars"),
                        F.concat(w.common, F.array(other)).alias("common"))


def distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of a histogram to a reference of shares."""
    def to(total: Column) -> Column:
        part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
        both = F.zip_with(counts, reference, lambda c, q: let(
            c / total, lambda p: (part(p, (p + q) / 2) + part(q, (p + q) / 2)) / 2))
        return F.sqrt(F.greatest(F.aggregate(both, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))
    return F.when(let(counts, total_of) > 0, let(total_of(counts), to)).otherwise(0.0)


def total_of(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)


def shares(counts: str) -> Column:
    return let(F.nullif(total_of(F.col(counts)), F.lit(0.0)), lambda total: F.transform(counts, lambda c: c / total)).alias(counts)


def typical(name: str, size: int) -> Column:
    """The median share of every bin, scaled to add up to 1."""
    middle = F.array(*[F.coalesce(F.percentile_approx(F.get(name, F.lit(i)), 0.5, 500), F.lit(0.0)) for i in range(size)])
    return let(middle, lambda m: F.transform(m, lambda x: F.coalesce(
        x / F.nullif(total_of(m), F.lit(0.0)), F.lit(0.0))))


def judge_texts(df: DataFrame, id_col: str = "doc_id", text: str = "text", lang: str = "lang",
                min_chars: int = 60, min_words: int = 60,
                max_chars_distance: float = 0.17, max_words_distance: float = 0.45) -> DataFrame:
    """One row per input row: its id, the counts, both distances, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under 10 words and those in which over a fifth of the words
    repeat. A null text counts as empty. Rows without a language don't shape a reference;
    if no row has one, the histograms exclude nothing. Texts under ``min_chars`` characters
    skip the test on characters, those under ``min_words`` words the test on common words.
    """
    counted = written(histograms(df.select(F.col(f"`{id_col}`").alias(id_col), F.col(f"`{text}`").alias("__text"),
                                           F.col(f"`{lang}`").alias("__lang")), "__text").drop("__text"), "histograms")
    references = (counted.where((F.col("n_words") >= min_words) & F.col("__lang").isNotNull())
                  .select("__lang", shares("chars"), shares("common")).groupBy("__lang")
                  .agg(typical("chars", 5).alias("chars"), typical("common", len(COMMON_WORDS) + 1).alias("common"))
                  .agg(F.collect_list(F.struct("chars", "common")).alias("__references")))
    nearest = lambda column: F.coalesce(F.array_min(F.transform(
        F.col("__references"), lambda r: distance(F.col(column), r[column]))), F.lit(0.0))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    near = (((F.col("word_chars") < min_chars) | (F.col("chars_distance") <= max_chars_distance))
            & ((F.col("n_words") < min_words) | (F.col("words_distance") <= max_words_distance)))
    return (counted.crossJoin(F.broadcast(references))  # a single row: one reference a language
            .select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    nearest("chars").alias("chars_distance"), nearest("common").alias("words_distance"))
            .withColumn("base_failed", failed).withColumn("kept", ~failed & near))
