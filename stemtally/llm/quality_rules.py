"""Quality rules whose thresholds follow the corpus.

Two base rules are fixed: a document needs a minimum of words, and only a small
share of them may lie in five-word windows that the document repeats. All other
limits follow from what is usual for the document's language and source. Each
(language, source) group has one quantile sketch per measure. A limit lies
beyond a high quantile of the group, but never beyond the same limit of the
language and of the corpus, so a source full of junk cannot raise its own. The
limits are joined back onto the documents, and a document fails if its count is
more than chance makes of the limit in a text of its length. Everything is a
built-in column function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemtally.llm.text import free_name, let, words
from stemtally.operators.materialize import materialized

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
SYMBOLS = "[#*$%&|<>]"
SHOUTED = "[A-Z]{2,}"
WORD = r"[^\x20\x09-\x0D]"

# A limit lies FENCE times as far from the group's median as the quantile HIGH
# does. It holds as long as less than 1 - HIGH of the corpus is junk.
HIGH = 0.8
FENCE = 4.0
# Counts scatter by chance around what a rate predicts; so many deviations pass.
DEVIATIONS = 3.0
# Added to counts before they become rates: that a short text has no symbol
# doesn't show that a long one has none.
UNSEEN = 0.5
MEASURES = ("word_length", "symbols", "shouted", "dup_lines")
# Languages differ in word length by nature: the corpus sets no limit on it, and
# short words are as odd as long ones.
BY_LANGUAGE = "word_length"
# A group's own limits weigh as much as its documents, those of the wider group
# (its language, then the corpus) as much as this many.
PRIOR_DOCS = 200
# Groups whose limits are sent to every executor (about 100 bytes each).
# Beyond that many, the limits are joined by a shuffle.
MAX_BROADCAST_GROUPS = 100_000


def repeated_window_words(word_list: Column, window: int = WINDOW) -> Column:
    """How many words lie in windows of ``window`` words that occur at least
    twice in the list, the first occurrence included."""

    def covered(starts: Column) -> Column:
        def gain(start: Column, i: Column) -> Column:
            return F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - start, F.lit(window)))

        return F.aggregate(F.transform(starts, gain), F.lit(0), lambda total, x: total + x)

    def twice(order: Column) -> Column:
        def equal_to(i: Column) -> Column:
            return F.coalesce(F.get(order, i)["hash"], F.lit(0))

        return F.filter(
            order,
            lambda x, i: ((i > 0) & (equal_to(i - 1) == x["hash"]))
            | ((i + 1 < F.size(order)) & (equal_to(i + 1) == x["hash"])),
        )

    def count(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        starts = F.array_sort(F.transform(let(ordered, twice), lambda x: x["start"]))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(starts, covered))

    def windows(w: Column) -> Column:
        first = F.sequence(F.lit(0), F.size(w) - window)
        return F.transform(first, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)]))

    return let(word_list, lambda w: F.when(F.size(w) <= window, 0).otherwise(let(windows(w), count)))


def counts(text: Column, with_repeats: bool = True) -> Column:
    """Struct of the counts of a text that the rules are built on."""

    def count(w: Column) -> Column:
        found = [
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.regexp_count(text, F.lit(SHOUTED)).cast("long").alias("n_shouted"),
        ]
        if with_repeats:
            found.append(repeated_window_words(w).cast("long").alias("n_repeat_words"))
        return F.struct(*found)

    def lines(found: Column) -> Column:
        return F.struct(
            F.size(found).cast("long").alias("n_lines"),
            (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        )

    with_word = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(WORD)))
    return F.struct(let(words(text), count).alias("words"), let(with_word, lines).alias("lines"))


def _measures(found: Column) -> dict[str, tuple[Column, Column]]:
    """What is counted for each measure, and in how many words or lines."""
    n_words = F.greatest(found["words"]["n_words"], F.lit(1))
    return {
        "word_length": (found["words"]["word_chars"], n_words),
        "symbols": (found["words"]["n_symbols"], n_words),
        "shouted": (found["words"]["n_shouted"], n_words),
        "dup_lines": (found["lines"]["n_dup_lines"], F.greatest(found["lines"]["n_lines"], F.lit(1))),
    }


def fences(counted: DataFrame, column: str) -> DataFrame:
    """(lang, source, limits) for every group of documents; ``limits`` has the
    lowest and the highest usual rate per measure, and ``column`` holds the
    counts. Null languages and sources are groups too."""
    measured = counted.select(
        F.col("lang").cast("string"), F.col("source").cast("string"),
        *[((n + UNSEEN) / size).alias(name) for name, (n, size) in _measures(F.col(column)).items()],
    )
    own = materialized(
        measured.groupBy("lang", "source").agg(
            F.count("*").alias("docs"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]
        )
    )

    def merged(by: list[str]) -> DataFrame:
        return own.groupBy(*by).agg(
            F.sum("docs").alias("docs"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES]
        )

    def limits(sketches: DataFrame) -> Column:
        out = []
        for name in MEASURES:
            low, middle, high = (
                F.kll_sketch_get_quantile_double(sketches[name], F.lit(q)) for q in (1 - HIGH, 0.5, HIGH)
            )
            bottom = F.greatest(middle - FENCE * (middle - low), F.lit(0.0)) if name == BY_LANGUAGE else F.lit(0.0)
            out += [bottom.alias(f"{name}_low"), (middle + FENCE * (high - middle)).alias(f"{name}_high")]
        return F.struct(*out)

    by_lang = merged(["lang"])
    by_lang = by_lang.select("lang", "docs", limits(by_lang).alias("lang_limits"))
    overall = merged([])
    overall = overall.select(limits(overall).alias("all_limits"))
    groups = own.select("lang", "source", "docs", limits(own).alias("own_limits")).alias("g")

    def blended(docs: str, own: Column, wider: Column) -> Column:
        return (F.col(docs) * own + PRIOR_DOCS * wider) / (F.col(docs) + PRIOR_DOCS)

    def strictest(name: str) -> list[Column]:
        def ends(end: str) -> list[Column]:
            own, lang, every = (F.col(x)[f"{name}_{end}"] for x in ("own_limits", "lang_limits", "all_limits"))
            if name == BY_LANGUAGE:
                return [blended("g.docs", own, lang), lang]
            of_lang = blended("l.docs", lang, every)
            return [blended("g.docs", own, of_lang), of_lang, every]

        return [F.greatest(*ends("low")).alias(f"{name}_low"), F.least(*ends("high")).alias(f"{name}_high")]

    return materialized(
        groups.join(by_lang.alias("l"), F.col("g.lang").eqNullSafe(F.col("l.lang")), "left")
        .crossJoin(F.broadcast(overall))  # one row
        .select("g.lang", "g.source", F.struct(*[x for name in MEASURES for x in strictest(name)]).alias("limits"))
    )


def _judged(counted: DataFrame, column: str, limits: DataFrame) -> DataFrame:
    """``counted`` with its counts in ``column`` replaced by the verdict."""
    if limits.count() <= MAX_BROADCAST_GROUPS:
        limits = F.broadcast(limits)
    same = counted["lang"].cast("string").eqNullSafe(limits["lang"]) & counted["source"].cast(
        "string"
    ).eqNullSafe(limits["source"])
    found = counted[column]
    within = F.lit(True)
    for measure, (n, size) in _measures(found).items():
        low, high = (limits["limits"][f"{measure}_{end}"] * size for end in ("low", "high"))
        within &= n.between(
            low - DEVIATIONS * F.sqrt(low) - DEVIATIONS**2, high + DEVIATIONS * F.sqrt(high) + DEVIATIONS**2
        )
    of_words = found["words"]
    failed = (of_words["n_words"] < MIN_WORDS) | (
        100 * of_words["n_repeat_words"] > MAX_REPEAT_PERCENT * of_words["n_words"]
    )
    verdict = F.struct(
        of_words["n_words"], of_words["word_chars"], of_words["n_symbols"], found["lines"]["n_dup_lines"],
        # One condition, not a conjunction: the optimizer would push the parts of a
        # filter on it below the join, and count each text once more for every part.
        of_words["n_repeat_words"], failed.alias("base_failed"), F.when(failed, False).otherwise(within).alias("kept"),
    )
    rest = [counted[c] for c in counted.columns if c != column]
    return counted.join(limits, same).select(*rest, verdict.alias(column))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept) for each row. A null text counts as empty and fails."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    counted = materialized(docs.select("doc_id", "lang", "source", counts(text).alias("found")))
    return _judged(counted, "found", fences(counted, "found")).select("doc_id", "found.*")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns. The
    texts are read twice rather than stored: for the limits, then to judge."""
    column = free_name(docs, "found")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    limits = fences(docs.select("lang", "source", counts(text, False).alias(column)), column)
    judged = _judged(docs.withColumn(column, counts(text)), column, limits)
    return judged.where(F.col(column)["kept"]).drop(column)
