"""Pseudonyms for personal data that keep its format, in SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincanopy.llm.sketches import let

#: Turns of the Feistel network.
TURNS = 8
#: Characters of an international bank account number after its country and check digits, and the countries that use so many.
ACCOUNT_LENGTHS = {
    11: "NO", 12: "BE", 14: "DK FI FO FK GL NL SD", 15: "MK SI", 16: "AT BA EE KZ LT LU MN XK", 17: "CH HR LI LV", 18: "BG BH CR DE GB GE IE ME RS VA",
    19: "AE GI IL IQ OM SO TL", 20: "AD CZ ES MD PK RO SA SE SK TN VG", 21: "LY PT ST", 22: "IS TR", 23: "BI DJ FR GR IT MC MR SM",
    24: "AL AZ BY CY DO GT HN HU LB NI PL SV", 25: "BR EG PS QA UA", 26: "JO KW MU YE", 27: "MT SC", 28: "LC", 29: "RU",
}
_ACCOUNTS = "|".join(rf"(?:{'|'.join(countries.split())})\d\d(?: ?[0-9A-Z]){{{length}}}" for length, countries in ACCOUNT_LENGTHS.items())
#: What is looked for, in this order.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![\w-])",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z])",
    "account": rf"(?<![0-9A-Za-z])(?:{_ACCOUNTS})(?![0-9A-Za-z])",
    "address": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)",
    "date": r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?!(?!T\d\d)[\w/-]|\.\d)",
    "tax_number": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)",
    "card": r"(?<!\w)(?:\d{13,19}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{1,4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)",
}
ANY = "|".join(PATTERNS.values())
#: Leading digits that card issuers use.
ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|64[4-9]|65)"
#: Dates are permuted inside three ranges, which hold all days of the years 1 to 9999: before 1900, to 2039-09-28, and later.
#: For each its first day, counted from 1900-01-01, and two radices whose product is its number of days.
FIRST_DAY = "1900-01-01"
DAY_RANGES = ((-693595, 931, 745), (0, 220, 232), (51040, 1928, 1508))
#: The same for the days after the 12th of a month alone, which can only be read as month/day/year; a month has 18.436875 on average.
LATE_DAY_RANGES = ((-420139, 567, 741), (8, 174, 178), (30980, 1278, 1378))
LATE_DAYS = 18.436875


def permute(values: Column, radices: Column, key: str) -> Column:
    """A keyed permutation of symbol arrays: symbol ``i`` is below ``radices[i]`` before and after.

    A Feistel network over the symbols at even and at odd places, which take
    turns: those of one kind move by a keyed digest of the others.  Each turn
    can be undone, so different values never get the same pseudonym.  Symbols
    with radix 1 stay as they are.
    """

    def turn(now: Column, number: Column) -> Column:
        others = F.filter(now, lambda _, at: at % 2 != number % 2)
        seen = F.concat_ws("|", F.lit(key), number.cast("string"), F.array_join(others.cast("array<string>"), ","))
        # Every symbol that moves takes a step from a place of its own; one digest has 16.
        further = F.sequence(F.lit(1), F.floor((F.size(now) - 1) / 32).cast("int"))
        more = F.array_join(F.transform(further, lambda n: F.sha2(F.concat_ws("|", seen, n.cast("string")), 256)), "")
        digest = F.concat(F.sha2(seen, 256), F.when(F.size(now) > 32, more).otherwise(""))

        def moved(digest: Column) -> Column:
            def move(value: Column, at: Column) -> Column:
                step = F.conv(F.substring(digest, (at / 2).cast("int") * 4 + 1, F.lit(4)), 16, 10).cast("int")
                return F.when(at % 2 == number % 2, F.pmod(value + step, F.element_at(radices, at + 1))).otherwise(value)

            return F.transform(now, move)

        return let(digest, moved)

    return F.aggregate(F.sequence(F.lit(1), F.lit(TURNS)), values, turn)


def _permute_characters(found: Column, key: str, first: Column | int = 0, end: Column | None = None, letters: int = 26) -> Column:
    """Permute the digits and ASCII letters of a string between two places (from 0); case and other signs stay."""
    end = F.length(found) if end is None else end
    codes = F.transform(F.sequence(F.lit(1), F.length(found)), lambda at: F.ascii(F.substring(found, at, F.lit(1))))

    def symbol(code: Column, at: Column) -> Column:
        """The code that stands for 0, and the number of codes from there on."""
        free = (at >= first) & (at < end)
        return (
            F.when(free & code.between(48, 57), F.struct(F.lit(48).alias("zero"), F.lit(10).alias("radix")))
            .when(free & code.between(65, 64 + letters), F.struct(F.lit(65).alias("zero"), F.lit(letters).alias("radix")))
            .when(free & code.between(97, 96 + letters), F.struct(F.lit(97).alias("zero"), F.lit(letters).alias("radix")))
            .otherwise(F.struct(code.alias("zero"), F.lit(1).alias("radix")))
        )

    def run(codes: Column) -> Column:
        return let(F.transform(codes, symbol), lambda kinds: write(codes, kinds))

    def write(codes: Column, kinds: Column) -> Column:
        values = F.zip_with(codes, kinds, lambda code, kind: code - kind["zero"])
        moved = permute(values, F.transform(kinds, lambda kind: kind["radix"]), key)
        return F.array_join(F.zip_with(moved, kinds, lambda value, kind: F.chr(value + kind["zero"])), "")

    return let(codes, run)


def luhn_sum(digits: Column) -> Column:
    """The check sum of a string of digits; a multiple of ten for a valid card number."""

    def weigh(at: Column) -> Column:
        digit = F.substring(digits, -at, F.lit(1)).cast("int")
        return F.when(at % 2 == 1, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), weigh), F.lit(0), lambda total, digit: total + digit)


def _card(found: Column, key: str) -> Column:
    """Issuer and check digit stay valid; null if the number isn't."""
    digits = F.regexp_replace(found, "[ -]", "")
    issuer = F.when(digits.startswith("4"), 1).otherwise(4)

    def closed(moved: Column) -> Column:
        body = F.substring(moved, F.lit(1), F.length(moved) - 1)
        check = F.pmod(-luhn_sum(F.concat(F.regexp_replace(body, "[ -]", ""), F.lit("0"))), F.lit(10))
        return F.concat(body, check.cast("string"))

    return F.when(digits.rlike(ISSUERS) & (luhn_sum(digits) % 10 == 0), let(_permute_characters(found, key, issuer, F.length(found) - 1), closed))


def _address(found: Column, key: str) -> Column:
    parts = F.split(found, r"\.").cast("array<int>")
    moved = permute(parts, F.array_repeat(F.lit(256), 4), key)
    return F.when(F.forall(parts, lambda part: part < 256), F.array_join(moved.cast("array<string>"), "."))


def account_remainder(account: Column) -> Column:
    """The remainder by 97 of a bank account number without blanks; 1 for a valid one."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    codes = F.transform(F.sequence(F.lit(1), F.length(account)), lambda at: F.ascii(F.substring(moved, at, F.lit(1))))
    return F.aggregate(codes, F.lit(0), lambda rest, code: F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97)


def _account(found: Column, key: str) -> Column:
    """The country stays and the check digits are right; null if those of the number aren't."""

    def closed(moved: Column) -> Column:
        body = F.substring(moved, F.lit(5), F.length(moved))
        check = 98 - account_remainder(F.regexp_replace(F.concat(F.substring(moved, 1, 2), F.lit("00"), body), " ", ""))
        return F.concat(F.substring(moved, 1, 2), F.lpad(check.cast("string"), 2, "0"), body)

    return F.when(account_remainder(F.regexp_replace(found, " ", "")) == 1, let(_permute_characters(found, key, 4), closed))


def _permute_day(day: Column, key: str, within: tuple[tuple[int, int, int], ...] = DAY_RANGES) -> Column:
    """Another day of the same range, both counted from ``FIRST_DAY``."""
    ranges = [F.array(*map(F.lit, numbers)) for numbers in within]
    own = F.when(day < within[1][0], ranges[0]).when(day < within[2][0], ranges[1]).otherwise(ranges[2])

    def move(own: Column) -> Column:
        first, low = own[0], own[2]
        values = F.array(F.floor((day - first) / low).cast("int"), (day - first) % low)
        return let(permute(values, F.slice(own, 2, 2), key), lambda x: first + x[0] * low + x[1])

    return let(own, move)


def _permute_late_day(day: Column, key: str) -> Column:
    """Another day after the 12th of a month for such a day, so that none of them meets an earlier day of a month."""
    start = F.to_date(F.lit(FIRST_DAY))

    def before(month: Column) -> Column:
        """How many late days lie between the start and a month, both counted from there."""
        return F.datediff(F.add_months(start, month), start) - 12 * month

    def found(rank: Column) -> Column:
        near = F.floor(rank / LATE_DAYS).cast("int")
        month = F.array_max(F.filter(F.array(near - 1, near, near + 1), lambda month: before(month) <= rank))
        return let(month, lambda month: F.date_add(F.add_months(start, month), (rank - before(month) + 12).cast("int")))

    month = (F.year(day) - 1900) * 12 + F.month(day) - 1
    rank = let(month, before) + F.dayofmonth(day) - 13
    return let(let(rank, lambda rank: _permute_day(rank, key, LATE_DAY_RANGES)), found)


def _date(found: Column, key: str) -> Column:
    """Null for days that don't exist; a date with slashes is read as day/month/year if it can be."""
    start = F.to_date(F.lit(FIRST_DAY))

    def moved(day: Column) -> Column:
        return F.date_add(start, let(F.datediff(day, start), lambda number: _permute_day(number, key)))

    results = []
    for sign, layout, change in (
        ("-", "yyyy-MM-dd", moved), (".", "dd.MM.yyyy", moved), ("/", "dd/MM/yyyy", moved), ("/", "MM/dd/yyyy", lambda day: _permute_late_day(day, key))
    ):
        day = F.to_date(F.try_to_timestamp(found, F.lit(layout)))
        results.append(F.when(found.contains(sign) & day.isNotNull(), F.date_format(let(day, change), layout)))
    return F.coalesce(*results)


def _pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match, or null if it isn't valid."""
    domain_end = F.length(found) - F.length(F.substring_index(found, ".", -1))
    country = F.length(F.regexp_extract(found, r"^\+\d{1,2}", 0))
    return (
        F.when(found.contains("@"), _permute_characters(found, key, end=domain_end))
        .when(found.rlike(r"^[0-9A-Fa-f]{32,}$"), _permute_characters(found, key, letters=6))
        .when(found.rlike(r"^[A-Z]{2}\d\d"), _account(found, key))
        .when(found.rlike(r"^\d{1,3}(?:\.\d{1,3}){3}$"), _address(found, key))
        .when(found.rlike(r"^(?:\d{4}-\d\d-\d\d|\d\d([./])\d\d\1\d{4})$"), _date(found, key))
        .when(found.rlike(r"^\d{3}-\d\d-\d{4}$"), _permute_characters(found, key))
        .when(found.rlike(r"^(?:[+(]|\d{3}[.-]\d{3}[.-]\d{4}$)"), _permute_characters(found, key, country))
        .otherwise(_card(found, key))
    )


def pseudonymize(text: Column, key: str) -> Column:
    """A text column as a struct of ``text`` with pseudonyms and ``replaced``, their number.

    Replaced are e-mail addresses, phone numbers, card numbers with a known
    issuer and a right check digit, international bank account numbers with
    right check digits, network addresses, tax numbers, existing dates (also
    those of timestamps), and long hexadecimal secrets.  Each is permuted inside its own
    format under ``key``: separators, letter case, country codes and top domains
    stay, check digits stay right, and equal values get equal pseudonyms in all
    documents.  Everything else in a text stays as it is.  A null text
    stays null, with 0 replacements.
    """

    def rebuilt(found: Column) -> Column:
        new = F.transform(found, lambda x: F.coalesce(_pseudonym(x, key), x))

        def join(new: Column) -> Column:
            written = F.zip_with(F.split(text, ANY), new, lambda between, x: F.concat(between, F.coalesce(x, F.lit(""))))
            changed = F.zip_with(found, new, lambda old, x: (old != x).cast("int"))
            return F.struct(F.array_join(written, "").alias("text"), F.aggregate(changed, F.lit(0), lambda a, b: a + b).alias("replaced"))

        return let(new, join)

    # Most texts have neither a digit nor an @, and are done after one quick search.
    return F.when(text.rlike("[0-9@]"), let(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), rebuilt)).otherwise(
        F.struct(text.alias("text"), F.lit(0).alias("replaced"))
    )


def pseudonymize_documents(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in ``text_col``; all rows and other columns stay as they are."""
    return docs.withColumn(text_col, pseudonymize(F.col(text_col), key)["text"])
