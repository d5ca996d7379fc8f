"""Personal data in texts replaced by keyed pseudonyms of the same format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorlens.llm.expressions import let

ROUNDS = 8

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"  # possessive: a long host takes no stack
SECRET = r"(?<![A-Za-z0-9])[0-9a-fA-F]{32,128}(?![A-Za-z0-9])"
ADDRESS = r"(?<![0-9.])\d{1,3}(?:\.\d{1,3}){3}(?![0-9]|\.[0-9])"
DATE = r"(?<![0-9-])\d{4}-\d{2}-\d{2}(?![0-9-])"
# International numbers: groups of 3-3-4 digits, or 8 to 15 digits in any groups
# that are not the start of a date, an address or (put in for each text) a card.
CARDS = "(?!)"
PHONE = (
    r"\+\d{1,3}[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?![0-9])"
    rf"|\+[1-9](?:\d|[ .()/-]{{1,3}}(?!{DATE}|{ADDRESS}|{CARDS})\d){{7,14}}(?![0-9])"
)
# National numbers with clear separators: groups of 3-3-4 digits, or a leading 0.
NATIONAL = (
    r"(?<![0-9+])(?<![0-9][.-])(?:\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}|[2-9]\d{2}[ .-]\d{3}[ .-]\d{4}"
    r"|0\d(?:[ .-]\d{2}){4}|(?:\(0\d{1,4}\) ?|0\d{1,4}[ /-])\d{3,4}[ -]?\d{3,4})(?![0-9]|[.-][0-9])"
)
CARD = r"(?<![0-9])\d(?:[ -]?\d){12,18}(?![0-9])"
LONG_RUN = r"\d(?:[ -]?\d){12}"
# Runs of 1 to 4 groups of four digits or more, from every group on: a card next
# to another number is one of them.
GROUPS = tuple(rf"(?<![0-9])(?=(\d{{4,19}}(?:[ -]\d{{4,19}}){{{k}}})(?![0-9]))" for k in range(4))
FOUND = "|".join((EMAIL, SECRET, ADDRESS, DATE, PHONE, CARDS, NATIONAL))
# Country codes: the digits of an international number that stay.
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

# Dates from 1900 to 2099 are permuted among themselves: 229 * 319 days.
FIRST_DAY, DAYS = "1900-01-01", (229, 319)


def _feistel(kind: str, key: str, left: Column, right: Column, left_size: Column, right_size: Column) -> Column:
    """A keyed permutation of the pairs (left < left_size, right < right_size).

    Every round adds a keyed hash of one half to the other, modulo its size, so
    each round can be undone and distinct pairs stay distinct.
    """

    def noise(half: Column, turn: Column) -> Column:
        seed = F.concat_ws("|", F.lit(key), F.lit(kind), turn, left_size, right_size, half)
        return F.conv(F.substring(F.sha2(seed, 256), 1, 15), 16, 10).cast("long")

    def turn(state: Column, i: Column) -> Column:
        a, b = state["a"], state["b"]
        return F.when(i % 2 == 0, F.struct(F.pmod(a + noise(b, i), left_size).alias("a"), b.alias("b"))).otherwise(
            F.struct(a.alias("a"), F.pmod(b + noise(a, i), right_size).alias("b"))
        )

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def _permuted_digits(kind: str, key: str, digits: Column) -> Column:
    """A string of 2 to 18 digits, permuted among the strings of its length."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    size = lambda count: F.pow(F.lit(10.0), count).cast("long")
    state = _feistel(
        kind, key, F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, n), size(half), size(n - half)
    )
    digits_of = lambda x, count: F.lpad(x.cast("string"), count, F.lit("0"))
    return let(state, lambda s: F.concat(digits_of(s["a"], half), digits_of(s["b"], n - half)))


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum with every second digit from the right doubled, from the last (0) or the one before it (1)."""

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 != doubled, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _valid_cards(text: Column) -> Column:
    """The distinct card numbers with a right check digit in a text, as written there."""

    def right(run: Column) -> Column:
        digits = F.regexp_replace(run, "[ -]", "")
        return F.when(F.length(digits).between(13, 19), F.pmod(_luhn_sum(digits, 1), F.lit(10)) == 0).otherwise(False)

    def grouped(text: Column) -> Column:
        return F.filter(F.concat(*(F.regexp_extract_all(text, F.lit(g), F.lit(1)) for g in GROUPS)), right)

    # A longer run that passes by chance gives way to the card inside it.
    whole = F.filter(F.regexp_extract_all(text, F.lit(CARD), F.lit(0)), right)
    found = F.array_distinct(F.concat(grouped(text), whole))
    return F.filter(found, lambda run: ~F.exists(grouped(run), lambda part: part != run))


def _refilled(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced in order by ``digits``."""
    return F.aggregate(
        F.split(shape, ""),
        F.struct(F.lit("").alias("text"), F.lit(0).alias("used")),
        lambda s, c: F.when(
            c.rlike(r"\d"),
            F.struct(F.concat(s["text"], F.substring(digits, s["used"] + 1, F.lit(1))).alias("text"), (s["used"] + 1).alias("used")),
        ).otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["used"].alias("used"))),
        lambda s: s["text"],
    )


def _secret(found: Column, key: str) -> Column:
    code = F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lower(found)), 512), F.lit(1), F.length(found))
    return F.when(found == F.upper(found), F.upper(code)).otherwise(code)


def _address(found: Column, key: str) -> Column:
    parts = F.transform(F.split(found, r"\."), lambda x: x.cast("int"))
    size = F.lit(65536).cast("long")
    state = _feistel("address", key, parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], size, size)
    octets = lambda s: F.concat_ws(".", F.floor(s["a"] / 256), s["a"] % 256, F.floor(s["b"] / 256), s["b"] % 256)
    return F.when(F.forall(parts, lambda x: x < 256), let(state, octets)).otherwise(found)


def _date(found: Column, key: str) -> Column:
    first = F.lit(FIRST_DAY).cast("date")
    day = F.date_diff(found.try_cast("date"), first)
    state = _feistel("date", key, F.floor(day / DAYS[1]), day % DAYS[1], *(F.lit(d).cast("long") for d in DAYS))
    new = let(state, lambda s: F.date_add(first, (s["a"] * DAYS[1] + s["b"]).cast("int")).cast("string"))
    return F.when(day.between(0, DAYS[0] * DAYS[1] - 1), new).otherwise(found)


def _phone(found: Column, key: str, digits: Column) -> Column:
    """All digits permuted but the country code or the leading 0 of a national number."""
    kept = F.when(found.startswith("+"), F.regexp_extract(digits, COUNTRY, 0)).otherwise(F.regexp_extract(digits, "^0?", 0))
    national = let(kept, lambda k: F.concat(k, _permuted_digits("phone", key, F.substring(digits, F.length(k) + 1, F.length(digits)))))
    return let(national, lambda new: _refilled(found, new))


def _card(found: Column, key: str, digits: Column) -> Column:
    body = _permuted_digits("card", key, F.substring(digits, F.lit(1), F.length(digits) - 1))
    checked = lambda x: F.concat(x, F.pmod(-_luhn_sum(x, 0), F.lit(10)).cast("string"))
    return let(let(body, checked), lambda new: _refilled(found, new))


def _pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match, or the match itself where it fails its check."""
    digits = F.regexp_replace(found, r"\D", "")
    code = F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lower(found)), 256), 1, 16)
    return (
        F.when(found.contains("@"), F.concat(code, F.lit("@mail.invalid")))
        .when(found.rlike(f"^(?:{SECRET})$"), _secret(found, key))
        .when(found.rlike(f"^(?:{ADDRESS})$"), _address(found, key))
        .when(found.rlike(f"^(?:{DATE})$"), _date(found, key))
        .when(found.startswith("+") | (F.length(digits) < 13), let(digits, lambda d: _phone(found, key, d)))
        .otherwise(let(digits, lambda d: _card(found, key, d)))
    )


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced, and ``n_replaced``.

    Equal values get equal pseudonyms in every document under one ``key``;
    without the key they cannot be traced back. Replaced are

    * payment card numbers with a right check digit (the new one is right too),
      international phone numbers after a plus sign, national ones with clear
      separators (the country code or leading 0 stays), IPv4 addresses and ISO dates from 1900 to
      2099: permuted among the values of their format by a keyed Feistel network;
    * e-mail addresses and hexadecimal secrets of 32 places or more with a digit: coded by a
      keyed hash, secrets to their own length up to 128.

    A card number is also found next to other numbers, such as its expiry date
    or security code, if its groups have four digits or more. Numbers and dates
    that fail their check stay, as does all other text. A
    null text stays null with 0 replaced. An existing column ``n_replaced`` is
    replaced; all other columns are kept.
    """
    text = F.col("text")
    suspect = text.rlike("[0-9@]") & text.rlike(f"{FOUND}|{CARD}")  # the first, quick test clears most texts
    cards = F.when(text.rlike(CARD), F.array_join(_valid_cards(text), "|")).otherwise("")
    found = F.when(F.col("_cards") == "", FOUND).otherwise(
        F.replace(F.lit(FOUND), F.lit(CARDS), F.concat(F.lit(rf"(?<![0-9])(?={LONG_RUN})(?:"), F.col("_cards"), F.lit(")(?![0-9])")))
    )
    marked = documents.withColumn("_cards", F.when(suspect, cards)).withColumn("_found", found)
    pairs = F.transform(
        F.regexp_extract_all("text", F.col("_found"), F.lit(0)),
        lambda x: F.struct(x.alias("old"), _pseudonym(x, key).alias("new")),
    )
    gaps = F.split(text, F.col("_found"), -1)
    marked = marked.withColumn("_pairs", F.when(F.col("_cards").isNotNull(), pairs))
    behind = F.slice(gaps, F.lit(2), F.size("_pairs"))  # outside the function below, which would split the text for each pair
    joined = F.concat(gaps[0], F.array_join(F.zip_with("_pairs", behind, lambda p, gap: F.concat(p["new"], gap)), ""))
    changed = F.size(F.filter("_pairs", lambda p: p["old"] != p["new"]))
    return marked.withColumns(
        {
            "n_replaced": F.when(F.col("_pairs").isNull(), 0).otherwise(changed),
            "text": F.when(F.col("_pairs").isNull(), text).otherwise(joined),
        }
    ).drop("_cards", "_found", "_pairs")
