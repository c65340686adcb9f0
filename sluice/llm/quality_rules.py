"""Rule-based text quality: repetition counts, and how far a text's histograms stray from its language's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.session import cut_lineage

SPACE = r"\x20\x09-\x0D"
BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

MIN_WORDS = 20  # shorter texts fail, and their histograms say nothing
MAX_REPEATED_PERCENT = 30
COMMON_WORDS = 16  # words in a language's reference histogram; all others share one more class
MIN_HISTOGRAM_WORDS = 50  # a shorter text's common words are too few to compare
MAX_CHARACTER_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.42
MIN_REFERENCE_WORDS = 1_000  # a language with fewer words in the corpus has no histogram to compare with
BROADCAST_LANGUAGES = 10_000  # with more languages, references and documents are both dealt by language
SKETCH_ITEMS = 8192

# Character classes of the histogram besides lower case, which comes first, and all others, which come last.
CLASSES = {"symbol": f"[{SYMBOLS}]", "upper": r"\p{Lu}", "digit": r"\p{Nd}",
           "punctuation": rf"[\p{{P}}&&[^{SYMBOLS}]]"}

ADDED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
         "character_distance", "word_distance", "kept")


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores behind it until no column has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def let(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def judge_documents(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Add quality counts and a verdict to every document; all input columns stay, in front.

    The added columns are those of ``ADDED``; an input column of such a name is replaced. A null text counts
    as empty, which fails the base rules. ``n_repeat_words`` compares windows of eight words by 64-bit hashes.

    ``kept`` is false if the base rules fail or if a histogram of the text lies further than its limit, in
    Jensen-Shannon distance, from that of the document's language over the whole corpus. A missing language
    is a language like any other. The histograms of languages with under ``MIN_REFERENCE_WORDS`` words in the
    corpus say too little, so their texts have no distances and pass by the base rules alone.
    """
    judged, found = _judged(docs, text_col, lang_col)
    return judged.select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() not in ADDED),
                         *(F.col(found)[c].alias(c) for c in ADDED[:-1]), _is_kept(F.col(found)).alias("kept"))


def regular_documents(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents that ``judge_documents`` keeps, with their own columns only, whatever their names."""
    judged, found = _judged(docs, text_col, lang_col)
    return judged.where(_is_kept(F.col(found))).select(*(F.col(f"`{c}`") for c in docs.columns))


def _judged(docs: DataFrame, text_col: str, lang_col: str) -> tuple[DataFrame, str]:
    """The documents with a struct of their measures, and the name of that column."""
    references = _references(docs, text_col, lang_col)
    reference, found = unused_name(docs, "reference"), unused_name(docs, "measures")
    of_lang = F.col(reference)
    few = references.count() <= BROADCAST_LANGUAGES
    references = references.select(F.struct("*").alias(reference))
    joined = docs.join(F.broadcast(references) if few else references,
                       F.col(f"`{lang_col}`").eqNullSafe(of_lang.lang), "left")
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    measured = let(_words(text), lambda words: _measures(text, words, of_lang.common, of_lang.shares, of_lang.classes))
    # A one-element explode: filters on its columns stay above it, so each text is measured once.
    return joined.select(*(F.col(f"`{c}`") for c in docs.columns), F.explode(F.array(measured)).alias(found)), found


def _is_kept(found: Column) -> Column:
    return (~found.base_failed & (F.coalesce(found.character_distance, F.lit(0.0)) <= MAX_CHARACTER_DISTANCE)
            & (F.coalesce(found.word_distance, F.lit(0.0)) <= MAX_WORD_DISTANCE))


def _measures(text: Column, words: Column, common: Column, shares: Column, classes: Column) -> Column:
    """All columns that ``judge_documents`` adds but the verdict, as one struct."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")

    def counts(word_chars: Column, by_class: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"), word_chars.cast("long").alias("word_chars"),
            by_class[1 + list(CLASSES).index("symbol")].cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"), by_class.alias("by_class"))

    def verdicts(c: Column) -> Column:
        failed = (c.n_words < MIN_WORDS) | (100 * c.n_repeat_words > MAX_REPEATED_PERCENT * c.n_words)
        comparable = ~failed & (c.n_words >= MIN_HISTOGRAM_WORDS) & common.isNotNull()
        return F.struct(
            *(c[name].alias(name) for name in ADDED[:5]), failed.alias("base_failed"),
            F.when(~failed & classes.isNotNull(), _distance(c.by_class, classes)).alias("character_distance"),
            F.when(comparable, _distance(_common_counts(words, common), shares)).alias("word_distance"))

    return let(let(F.length(F.array_join(words, "")), lambda n: let(
        _class_counts(text, n), lambda by_class: counts(n, by_class))), verdicts)


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+"))


def _class_counts(text: Column, word_chars: Column) -> Column:
    """Characters of words by class: lower case, ``CLASSES`` in order, and all others."""
    def split_up(rest: Column) -> Column:
        each = F.array(*(F.length(rest) - F.length(F.regexp_replace(rest, f"{pattern}+", ""))
                         for pattern in CLASSES.values()))
        return let(each, lambda e: F.transform(F.concat(
            F.array(word_chars - F.length(rest)), e,
            F.array(F.length(rest) - F.aggregate(e, F.lit(0), lambda a, b: a + b))), lambda n: n.cast("double")))

    return let(F.regexp_replace(text, rf"[\p{{Ll}}{SPACE}]+", ""), split_up)


def _repeated_words(words: Column) -> Column:
    """Words covered by windows of ``WINDOW`` words that occur at least twice in the text."""
    def count(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            let(F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), covered))

    def covered(windows: Column) -> Column:
        repeated = F.filter(windows, lambda w, i: (w.h == F.get(windows, i - 1).h) | (w.h == F.get(windows, i + 1).h))
        return let(F.sort_array(F.transform(repeated, lambda w: w.i)), spread)

    def spread(starts: Column) -> Column:
        reach = F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.get(starts, i + 1) - s))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def doubled(hashes: Column, reach: int) -> Column:
        """Hashes of windows twice as long, from those of windows of ``reach`` words."""
        return let(hashes, lambda h: F.zip_with(h, F.slice(h, reach + 1, F.size(h) - reach),
                                                lambda a, b: F.xxhash64(a, b)))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    for reach in (1, 2, 4):
        hashes = doubled(hashes, reach)
    hashes = let(hashes, lambda h: F.slice(h, 1, F.size(words) - WINDOW + 1))  # the last ones are incomplete
    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(hashes, count))


def _common_counts(words: Column, common: Column) -> Column:
    """How often each common word occurs in the text, then all other words."""
    def count(found: Column) -> Column:
        each = F.transform(common, lambda c: (F.size(found) - F.size(F.array_remove(found, c))).cast("double"))
        return F.concat(each, F.array((F.size(words) - F.size(found)).cast("double")))

    return let(F.filter(words, lambda w: F.array_contains(common, w)), count)


def _distance(counts: Column, shares: Column) -> Column:
    """Jensen-Shannon distance, 0 to 1, between a histogram of counts and one of shares."""
    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def divergence(bound: Column, n: Column) -> Column:
        return total(F.zip_with(bound, shares, lambda c, q: (part(c / n, q) + part(q, c / n)) / 2))

    return let(counts, lambda c: let(total(c), lambda n: F.when(
        n > 0, F.sqrt(F.greatest(F.lit(0.0), divergence(c, n))))))


def _references(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """Histograms of common words and character classes of each language with enough words.

    Each task keeps a mergeable sketch of the frequent words of every language in its documents.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    texts = docs.select(F.col(f"`{lang_col}`").alias("_lang"), text.alias("text"))
    common = (texts.select("_lang", F.explode(_words(F.col("text"))).alias("word")).groupBy("_lang")
              .agg(F.count("word").alias("n"), F.expr(f"approx_top_k(word, {COMMON_WORDS}, {SKETCH_ITEMS})").alias("top")))
    n_classes = len(CLASSES) + 2
    solid = F.length(F.regexp_replace("text", f"[{SPACE}]+", ""))
    classes = (texts.select("_lang", _class_counts(F.col("text"), solid).alias("counts")).groupBy("_lang")
               .agg(*(F.sum(F.col("counts")[i]).alias(f"c{i}") for i in range(n_classes)))
               .withColumnRenamed("_lang", "lang"))
    by_lang = cut_lineage(common.join(classes, F.col("_lang").eqNullSafe(F.col("lang"))).drop("lang"))
    shares = F.transform("top", lambda t: t["count"] / F.col("n"))
    of_classes = sum(F.col(f"c{i}") for i in range(n_classes))
    return by_lang.where(F.col("n") >= MIN_REFERENCE_WORDS).select(
        F.col("_lang").alias("lang"), F.transform("top", lambda t: t["item"]).alias("common"),
        F.concat(shares, F.array(F.greatest(F.lit(0.0), 1 - F.aggregate(shares, F.lit(0.0), lambda a, b: a + b))))
        .alias("shares"),
        F.array(*(F.col(f"c{i}") / of_classes for i in range(n_classes))).alias("classes"))
