"""Quality rules: repetition limits and divergence from a language's usual text.

Every document gets plain counts (words, symbols, repeated lines, repeated
five-word windows) and two histograms: character classes, and the most common
words of its language.  The Jensen-Shannon distance of each histogram to the
average histogram of all documents of that language tells how unlike normal
text it is.  Histograms of short texts are noise: the character
distance counts only from a minimum length on, and shorter texts may reach a
larger word distance.

Everything is a JVM-side column expression: one pass over the texts builds the
references (one row per language), a second one compares; no text is shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.llm.expressions import let, table, words_of

#: The most common words of each language that has a word reference.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im", "dem"],
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "for", "it", "as", "was", "with", "be", "by", "on"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no", "una"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "par"],
}
#: Documents of any other or unknown language share one character reference.
OTHER_LANGUAGE = "other"
SYMBOLS = "#*$%&|<>"
CHARACTER_CLASSES = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:!?'\"()[]{}-_/\\@^~`+=", SYMBOLS]
WINDOW = 5


@dataclass(frozen=True)
class QualityLimits:
    """What a document may reach before it is rejected."""

    min_words: int = 10
    max_repeat_percent: int = 20
    #: Jensen-Shannon distances (0 to 1), and the words from which on they hold.
    max_character_distance: float = 0.35
    min_words_for_characters: int = 20
    max_word_distance: float = 0.26
    min_words_for_common: int = 100
    #: Shorter texts may reach this word distance divided by the square root of their words, as sampling noise does.
    short_word_distance: float = 2.75


def _repeated_words(words: Column) -> Column:
    """Words inside five-word windows that occur twice or more, first ones included."""
    def paired(a: Column, b: Column, ahead: int) -> Column:
        return F.zip_with(a, F.slice(b, ahead + 1, F.size(b)), lambda x, y: F.xxhash64(x, y))

    def windows(hashes: Column) -> Column:
        pairs = let(hashes, lambda h: paired(h, h, 1))
        fours = let(pairs, lambda p: paired(p, p, 2))
        return F.slice(paired(fours, hashes, WINDOW - 1), 1, F.size(hashes) - (WINDOW - 1))

    def covered(starts: Column) -> Column:
        gaps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def repeated_starts(ordered: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            return F.coalesce(F.get(ordered, a)["hash"] == F.get(ordered, b)["hash"], F.lit(False))

        kept = F.filter(ordered, lambda x, k: same(k, k - 1) | same(k, k + 1))
        return F.sort_array(F.transform(kept, lambda x: x["at"]))

    def count(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(
            let(let(ordered, repeated_starts), covered)
        )

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= WINDOW, F.lit(0).cast("long")).otherwise(let(let(hashes, windows), count))


def marks_of(text: Column) -> Column:
    """Only the capitals, digits, punctuation and symbols of a text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[^!-`{-~]+", "")


def _count_of(marks: Column, characters: str) -> Column:
    return (F.length(marks) - F.length(F.translate(marks, characters, ""))).cast("long")


def base_measures(text: Column, words: Column, marks: Column) -> Column:
    """Struct of plain counts of a text, given its words and marks; a NULL text counts as empty."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\t-\r ]"))
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _count_of(marks, SYMBOLS).alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).alias("n_repeat_words"),
    )


def _shares(counts: Column) -> Column:
    """Counts as shares of their sum; NULLs when there is nothing to count."""
    total = F.aggregate(counts, F.lit(0.0), lambda s, x: s + x)
    return let(total, lambda n: F.transform(counts, lambda x: F.when(n > 0, x / n)))


def character_histogram(words: Column, marks: Column) -> Column:
    """Shares of capitals, digits, punctuation, symbols and all other characters within words."""
    def counts(marks: Column) -> Column:
        return F.array(*[_count_of(marks, c).cast("double") for c in CHARACTER_CLASSES])

    inner = F.length(F.array_join(words, ""))
    with_rest = let(counts(marks), lambda c: F.concat(c, F.array(inner - F.aggregate(c, F.lit(0.0), lambda s, x: s + x))))
    return let(with_rest, _shares)


def common_word_histogram(words: Column, language: Column) -> Column:
    """Share of each common word of the language, written in small letters, and of all other words."""
    every = sorted({w for words in COMMON_WORDS.values() for w in words})
    joined = F.concat(F.lit(" "), F.array_join(F.filter(words, lambda w: w.isin(every)), "  "), F.lit(" "))

    def count(text: Column, word: str) -> Column:
        rest = F.replace(text, F.lit(f" {word} "), F.lit(""))
        return (F.octet_length(text) - F.octet_length(rest)) / F.lit(float(len(f" {word} ".encode())))

    def counts(text: Column) -> Column:
        listed = F.array().cast("array<double>")
        for lang, common in COMMON_WORDS.items():
            listed = F.when(language == lang, F.array(*[count(text, w) for w in common])).otherwise(listed)
        return listed

    with_rest = let(let(joined, counts), lambda c: F.concat(c, F.array(F.size(words) - F.aggregate(c, F.lit(0.0), lambda s, x: s + x))))
    return let(with_rest, _shares)


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Square root of the Jensen-Shannon divergence in bits of two equally long histograms."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(F.lit(0.0))

    terms = F.zip_with(p, q, lambda x, y: (part(x, y) + part(y, x)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x), F.lit(0.0)))


def _histograms(text: Column, language: Column, *more: Callable[[Column, Column], Column]) -> Column:
    """Struct of both histograms and of what else is made from the words and marks of a text."""
    return let(
        words_of(text),
        lambda words: let(
            marks_of(text),
            lambda marks: F.struct(
                character_histogram(words, marks).alias("characters"),
                common_word_histogram(words, language).alias("words"),
                *[make(words, marks) for make in more],
            ),
        ),
    )


def language_key(lang: Column) -> Column:
    return F.when(lang.isin(*COMMON_WORDS), lang).otherwise(F.lit(OTHER_LANGUAGE))


def language_references(documents: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Average histograms of every language over all documents that have words.

    At most one row per language of ``COMMON_WORDS`` and one for the rest.
    """
    n_words = len(next(iter(COMMON_WORDS.values()))) + 1
    language = language_key(F.col(lang))
    shares = documents.select(language.alias("language"), _histograms(F.col(text), language).alias("own")).select("language", "own.*")

    def mean(name: str, size: int) -> Column:
        return F.array(*[F.coalesce(F.avg(F.get(name, F.lit(i))), F.lit(0.0)) for i in range(size)])

    return shares.groupBy("language").agg(mean("characters", 5).alias("characters"), mean("words", n_words).alias("words"))


def judge_quality(
    documents: DataFrame, text: str = "text", lang: str = "lang", output: str = "quality", limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """All documents with a struct column ``output`` of their measures and verdict.

    Fields: the counts of ``base_measures``, ``character_distance`` and
    ``word_distance`` (NULL for texts too short to tell or without a reference),
    ``base_failed`` and ``kept``.  A NULL, empty or wordless text fails the base
    rules.  Rows stay as they are, repeated ones too; an input column named like
    ``output`` is replaced.  An empty table gives an empty table.
    """
    references = language_references(documents, text, lang)
    kept_columns = [c for c in documents.columns if c.lower() != output.lower()]
    language = language_key(F.col(lang))
    measured = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in kept_columns]).alias("document"),
        language.alias("language"),
        _histograms(F.col(text), language, lambda words, marks: base_measures(F.col(text), words, marks).alias("base")).alias("own"),
    ).select("document", "language", "own.base", F.col("own.characters").alias("own_characters"), F.col("own.words").alias("own_words"))
    joined = measured.join(F.broadcast(references), "language", "left")
    n = F.col("base.n_words")
    characters = F.when(n >= limits.min_words_for_characters, jensen_shannon_distance(F.col("own_characters"), F.col("characters")))
    common = F.when(
        (n > 0) & (F.col("language") != OTHER_LANGUAGE),
        jensen_shannon_distance(F.col("own_words"), F.col("words")),
    )
    failed = (n < limits.min_words) | (100 * F.col("base.n_repeat_words") > limits.max_repeat_percent * n)
    judged = joined.select("document", "base", characters.alias("character_distance"), common.alias("word_distance"), failed.alias("base_failed"))
    words = F.col("base.n_words")
    allowed = F.when(words >= limits.min_words_for_common, limits.max_word_distance).otherwise(limits.short_word_distance / F.sqrt(words))
    kept = (
        ~F.col("base_failed")
        & (F.coalesce("character_distance", F.lit(0.0)) <= limits.max_character_distance)
        & (F.col("word_distance").isNull() | (F.col("word_distance") <= allowed))
    )
    return judged.select(
        "document.*",
        F.struct("base.*", "character_distance", "word_distance", "base_failed", kept.alias("kept")).alias(output),
    )


def keep_good_documents(documents: DataFrame, text: str = "text", lang: str = "lang", limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The documents whose verdict is to keep them, with their own columns.

    The row number keeps the optimizer from moving the filter below the measures,
    where it would repeat their expressions many times over.
    """
    judged = judge_quality(documents, text, lang, "__quality", limits).withColumn("__row", F.monotonically_increasing_id())
    return judged.where("__quality.kept and __row >= 0").select([F.col(f"`{c}`") for c in documents.columns])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts, distances and verdict of every document."""
    judged = judge_quality(table(spark, data_dir, "documents").select("doc_id", "text", "lang"))
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "character_distance", "word_distance"]
    return judged.select("doc_id", *[f"quality.{name}" for name in fields])
