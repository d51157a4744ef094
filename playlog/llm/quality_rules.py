"""Line-first document cleaning with DataFrame functions only.

Every line is judged on its own: boilerplate notices, navigation bars, lines that do
not end like a sentence and lines strewn with symbols are removed.  A document is then rejected when
it is too short, repeats itself too much, or lost too much of its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.llm.words import let, words_of

BOILERPLATE = (
    r"(?i)licensed under|all rights reserved|copyright \(c\)|©|terms of (use|service)|privacy policy"
    r"|accept (all )?cookies|enable javascript|lorem ipsum|subscribe to our|sign in to|log in to"
)
NAVIGATION = r"(\s[|>»›·•]\s.*){3}"
SENTENCE_END = r"[.!?…。！？:;][\"'”’»)\]]*\s*$"
SYMBOLS = r"[#*$%&|<>]+"
WINDOW = 5


def line_passes(line: Column) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules.

    It must end like a sentence, and at most a tenth of it may be symbols.
    """
    symbols = (F.length(line) - F.length(F.regexp_replace(line, SYMBOLS, ""))).cast("long")
    return (line.rlike(SENTENCE_END) & (10 * symbols <= F.length(line))
            & ~line.rlike(NAVIGATION) & ~line.rlike(BOILERPLATE))


def repeated_word_count(words: Column) -> Column:
    """Number of words lying in a five-word window that occurs at least twice in ``words``.

    Windows are compared by a 64-bit hash.  Most texts have no repeated window,
    which one pass over the hashes shows; only the others are sorted.
    """
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def repeated_starts(ordered: Column) -> Column:
        same = F.filter(ordered, lambda w, i: (w["h"] == F.get(ordered, i + 1)["h"])
                        | F.coalesce(w["h"] == F.get(ordered, F.greatest(i - 1, F.lit(0)))["h"], F.lit(False)) & (i > 0))
        return F.sort_array(F.transform(same, lambda w: w["i"]))

    def count(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(let(pairs, repeated_starts), covered))

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    return F.when(F.size(words) <= WINDOW, F.lit(0).cast("long")).otherwise(let(windows, count))


def judge_documents(docs: DataFrame, text: str = "text", least_words: int = 10,
                    most_repeated_percent: int = 20, most_lost_percent: int = 70) -> DataFrame:
    """Add counts, the cleaned text and the verdict to every document.

    Added columns (replacing any of the same name): ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``cleaned`` (the passing
    lines), ``base_failed`` and ``kept``.  A null or empty text has no words and
    fails; the text is never cut, whatever its length; repeated rows are judged
    alike; an empty table gives an empty result.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.split(whole, "\n")
    filled = F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = let(words_of(F.col(text)), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        repeated_word_count(words).alias("n_repeat_words")))
    duplicates = let(filled, lambda kept: (F.size(kept) - F.size(F.array_distinct(kept))).cast("long"))
    cleaned = F.array_join(F.filter(lines, line_passes), "\n")
    too_repetitive = 100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words")
    length = F.length(whole).cast("long")
    lost = length - F.length("cleaned")
    return (
        docs.withColumn("_measured", measured)
        .withColumns({
            "n_words": F.col("_measured.n_words"),
            "word_chars": F.col("_measured.word_chars"),
            "n_repeat_words": F.col("_measured.n_repeat_words"),
            "n_symbols": F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long"),
            "n_dup_lines": duplicates,
            "cleaned": cleaned,
        })
        .withColumn("base_failed", (F.col("n_words") < least_words) | too_repetitive)
        .withColumn("kept", ~F.col("base_failed") & (100 * lost <= most_lost_percent * length))
        .drop("_measured")
    )
