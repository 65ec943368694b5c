"""Format-preserving pseudonyms for personal data in texts.

Email addresses, phone and card numbers, social security numbers, network
addresses, dates and access keys are found by pattern and replaced by a keyed
permutation (a Feistel network) within their own format.  The same value gets
the same pseudonym in every document, so links between documents stay, while
the key is needed to get back.  All of it is JVM-side column expressions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.llm.expressions import let, table

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"
OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
ADDRESS = rf"(?<![0-9.])(?:{OCTET}\.){{3}}{OCTET}(?![0-9]|\.[0-9])"
DATE = r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
PHONE = r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])|(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![0-9])"
CARD = r"(?<![0-9A-Za-z])[0-9](?:[ -]?[0-9]){12,18}(?![0-9A-Za-z])"
#: Whatever stands behind a marker, as a whole: it may hold parts that look like a date or a card number.
#: A marker is a word or the last part of a name such as apiKey or API_KEY.  An ordinary word behind it is no secret: that takes a
#: digit, or a small letter before a capital.
MARKER = r"(?:(?<![A-Za-z])(?i:token|password|secret|key)|(?<=[a-z])(?:Token|Password|Secret|Key))"
MARKED_SECRET = (
    rf"(?<={MARKER}[\"']? ?[=:] ?[\"']?)(?=[A-Za-z_.+/=-]*(?:[0-9]|[a-z][A-Z]))"
    r"[A-Za-z0-9_.+/=-]{11,}[A-Za-z0-9]"
)
ACCESS_KEY = r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])"
PERSONAL = "|".join([EMAIL, MARKED_SECRET, ADDRESS, DATE, SOCIAL, PHONE, CARD, ACCESS_KEY])
#: Whatever PERSONAL finds has one of these; most texts are done after this quick look.
HINT = "[0-9@=:]|AKIA"
ROUNDS = 4
#: Longer halves of a value enter the keyed numbers as a digest, so that the work grows with the length and not its square.
LONG_HALF = 100
#: 400 years of the calendar repeat after 146,097 = 189 * 773 days.
FIRST_DAY, YEARS_PARTS = "1800-01-01", (189, 773)


def _keyed(key: str, *parts: Column) -> Column:
    """A 32-bit number that only the key's owner can tell from its inputs."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def permuted_number(number: Column, left: int, right: int, key: str) -> Column:
    """A keyed permutation of the numbers from 0 to ``left * right - 1``."""
    start = F.struct(
        F.floor(number / right).cast("long").alias("a"), (number % right).cast("long").alias("b"), F.lit(left).alias("m"), F.lit(right).alias("n")
    )

    def turn(state: Column, number: Column) -> Column:
        moved = (state["a"] + _keyed(key, number, state["b"])) % state["m"]
        return F.struct(state["b"].alias("a"), moved.alias("b"), state["n"].alias("m"), state["m"].alias("n"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s["a"] * right + s["b"])


def permuted_characters(value: Column, key: str) -> Column:
    """A keyed permutation of letters and digits: each stays a capital, small letter or digit."""

    def moved(text: Column, other: Column, number: Column) -> Column:
        def step(c: Column, at: Column) -> Column:
            code, shift = F.ascii(c), _keyed(key, number, at, other)
            base = F.when(code < 58, 48).when(code < 91, 65).otherwise(97)
            return F.char(base + (code - base + shift) % F.when(code < 58, 10).otherwise(26))

        return F.array_join(F.transform(F.array_remove(F.split(text, ""), ""), step), "")

    def short(half: Column) -> Column:
        return F.when(F.length(half) > LONG_HALF, F.sha2(half, 256)).otherwise(half)

    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), half).alias("a"), F.substring(value, half + 1, F.length(value)).alias("b"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        start,
        lambda s, number: F.struct(s["b"].alias("a"), let(short(s["b"]), lambda other: moved(s["a"], other, number)).alias("b")),
        lambda s: F.concat(s["a"], s["b"]),
    )


def luhn_digit(digits: Column) -> Column:
    """The check digit that completes a card number."""
    values = F.transform(F.array_remove(F.split(F.reverse(digits), ""), ""), lambda c, i: c.cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
    total = F.aggregate(values, F.lit(0), lambda s, x: s + F.when(x > 9, x - 9).otherwise(x))
    return ((10 - total % 10) % 10).cast("string")


def _refilled(value: Column, characters: Column) -> Column:
    """``value`` with its letters and digits replaced one by one; everything between them stays."""
    between = F.split(value, "[A-Za-z0-9]", -1)
    return F.array_join(F.zip_with(between, F.array_remove(F.split(characters, ""), ""), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def _only_characters(value: Column) -> Column:
    return F.regexp_replace(value, "[^A-Za-z0-9]", "")


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one personal value, by its kind; a valid card number or date stays valid."""

    def plain(v: Column) -> Column:
        return _refilled(v, permuted_characters(_only_characters(v), key))

    def card(v: Column) -> Column:
        def numbers(digits: Column) -> Column:
            body = F.substring(digits, F.lit(1), F.length(digits) - 1)
            valid = luhn_digit(body) == F.substring(digits, -1, 1)
            kept_valid = let(permuted_characters(body, key), lambda b: F.concat(b, luhn_digit(b)))
            return F.when(valid, kept_valid).otherwise(permuted_characters(digits, key))

        return _refilled(v, let(_only_characters(v), numbers))

    def address(v: Column) -> Column:
        number = F.aggregate(F.split(v, r"\."), F.lit(0).cast("long"), lambda s, x: s * 256 + x.cast("long"))
        return let(
            permuted_number(number, 65_536, 65_536, key),
            lambda n: F.concat_ws(".", *[(F.floor(n / 256**k) % 256).cast("string") for k in (3, 2, 1, 0)]),
        )

    def date(v: Column) -> Column:
        day = F.datediff(F.try_to_timestamp(v, F.lit("yyyy-MM-dd")).cast("date"), F.lit(FIRST_DAY).cast("date"))
        moved = let(day, lambda d: F.when((d >= 0) & (d < YEARS_PARTS[0] * YEARS_PARTS[1]), permuted_number(d, *YEARS_PARTS, key)))
        return F.coalesce(F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), moved.cast("int")), "yyyy-MM-dd"), v)

    def email(v: Column) -> Column:
        return F.concat(plain(F.substring_index(v, "@", 1)), F.lit("@"), F.substring_index(v, "@", -1))

    return (
        F.when(value.contains("@"), email(value))
        .when(value.rlike(f"^{ADDRESS}$"), address(value))
        .when(value.rlike(f"^{DATE}$"), date(value))
        .when(value.rlike(f"^{CARD}$"), card(value))
        .otherwise(plain(value))
    )


def pseudonymize(documents: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """Documents whose text has pseudonyms for all personal values; the rest of it stays as it is.

    ``count`` names a column for the number of values found.  NULL and empty texts
    stay; an impossible date stays too, as it names no day.  Columns keep their order.
    """
    found = F.when(F.col(text).rlike(HINT), F.regexp_extract_all(F.col(text), F.lit(PERSONAL), F.lit(0))).otherwise(F.array().cast("array<string>"))

    def replaced(values: Column) -> Column:
        pieces = F.split(F.col(text), PERSONAL, -1)  # as many as values, and one more
        names = F.transform(values, lambda v: pseudonym(v, key))
        joined = F.array_join(F.zip_with(pieces, names, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
        return F.struct(F.when(F.size(values) > 0, joined).otherwise(F.col(text)).alias("text"), F.size(values).alias("count"))

    result = documents.withColumn("__replaced", let(found, replaced))
    columns = [F.coalesce("__replaced.text", F.col(text)).alias(c) if c == text else F.col(f"`{c}`") for c in documents.columns if c != count]
    return result.select(*columns, *([F.coalesce("__replaced.count", F.lit(0)).alias(count)] if count else []))


def document_pseudonyms(spark: SparkSession, data_dir: str, key: str = "corpus") -> DataFrame:
    """Every document with pseudonyms for its personal values, and how many it has."""
    return pseudonymize(table(spark, data_dir, "documents").select("doc_id", "text"), key, count="n_replaced")
