"""Format-preserving pseudonyms for personal data, with column functions only.

Card numbers, phone numbers, IP addresses, social security numbers, dates and
e-mail addresses are found by pattern and validated (check digit, octets below
256, days that exist). Each valid value is replaced by another valid value of
the same format: a keyed Feistel network permutes the values of that format, so
equal values get equal pseudonyms in every document and different values never
share one. No table of replacements is kept or joined.

Where a permuted number is no valid value (31 February), it is permuted again
until it is one; that keeps the permutation one to one.

The step is a projection without a shuffle. Values that fail validation and
texts without a match pass unchanged; a null text stays null.
"""

from __future__ import annotations

from collections.abc import Callable
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.llm.tables import read_table

SHORTEST_KEY = 16
ROUNDS = 8
WALK = 64
# What each kind of value looks like. Digits next to a match would make it part of something else.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])|(?<![\d/.])\d{1,2}[/.]\d{1,2}[/.]\d{4}(?![\d/])"
# Groupings of known length come first, so that a number that follows is not taken for a part.
PHONE = r"(?<![\d.])(?:" + "|".join([
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}",  # 3-3-4
    r"(?:\+33[ .-]?|0)[1-9](?:[ .-]?\d{2}){4}",  # French pairs
    r"[6-9]\d{2}(?: \d{3}){2}|[6-9]\d{2}(?: \d{2}){3}|[89]\d \d{3} \d{2} \d{2}",  # Spanish
    r"\+\d(?:[ ./-]?(?:\(\d{1,4}\) ?)?\d){7,14}",  # international
    r"\(0[1-9]\d{0,3}\) ?\d(?:[ ./-]?\d){3,8}|0[1-9](?:[ ./-]?\d){6,10}",  # area code with its zero
]) + r")(?!\d)"
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
CARD = r"(?<!\d)(?:\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19})(?!\d)"
# All but addresses of mail start with one of a few signs, which rules out most of a text at once.
PERSONAL = f"{EMAIL}|(?=[0-9+(])(?:{'|'.join([ADDRESS, SOCIAL, DATE, PHONE, CARD])})"
FIRST_YEAR, YEARS = 1900, 200
HALVES = "struct<a: bigint, b: bigint>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _padded(number: Column, width: int | Column) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _halves(a: Column, b: Column) -> Column:
    return F.struct(a.cast("bigint").alias("a"), b.cast("bigint").alias("b"))


def _noise(secret: Column, step: Column, value: Column) -> Column:
    """64 hex digits that depend on the key, the format, the round and one half of the value."""
    return F.sha2(F.concat_ws("|", secret, step.cast("string"), value.cast("string")), 256)


def permuted(halves: Column, m: Column, n: Column, secret: Column) -> Column:
    """Feistel network on pairs (a, b) with a below ``m`` and b below ``n``, one to one."""
    def turn(s: Column, step: Column) -> Column:
        def moved(part: Column, by: Column, size: Column) -> Column:
            push = F.conv(F.substring(_noise(secret, step, by), 1, 14), 16, 10).cast("bigint")
            return (part + push % size) % size
        odd = step % 2 == 1
        return F.when(odd, _halves(moved(s["a"], s["b"], m), s["b"])).otherwise(
            _halves(s["a"], moved(s["b"], s["a"], n))).cast(HALVES)
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves.cast(HALVES), turn)


def permuted_within(halves: Column, m: Column, n: Column, secret: Column,
                    valid: Callable[[Column], Column]) -> Column:
    """``permuted``, again and again until the pair is valid."""
    kind = "struct<a: bigint, b: bigint, done: boolean>"

    def again(s: Column, _: Column) -> Column:
        return F.when(s["done"], s).otherwise(_let(
            permuted(_halves(s["a"], s["b"]), m, n, secret),
            lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), valid(t).alias("done")))).cast(kind)

    start = F.struct(halves["a"].alias("a"), halves["b"].alias("b"), F.lit(False).alias("done"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), start.cast(kind), again)


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order; signs and spaces stay in place."""
    def one(new: Column, i: Column) -> Column:
        old = F.substring(value, i, F.lit(1))
        place = F.length(_digits(F.substring(value, F.lit(1), i)))
        return F.when(old.between("0", "9"), F.substring(new, place, F.lit(1))).otherwise(old)
    return _let(digits, lambda new: F.array_join(F.transform(
        F.sequence(F.lit(1), F.length(value)), lambda i: one(new, i)), ""))


def check_digit(payload: Column) -> Column:
    """Luhn check digit of a string of digits."""
    def total(p: Column) -> Column:
        def add(sum_: Column, i: Column) -> Column:
            doubled = F.substring(p, F.length(p) - i + 1, F.lit(1)).cast("int") * (1 + i % 2)
            return sum_ + doubled - F.when(doubled > 9, 9).otherwise(0)
        return F.aggregate(F.sequence(F.lit(1), F.length(p)), F.lit(0), add)
    return _let(payload, lambda p: ((10 - total(p) % 10) % 10).cast("string"))


def _card(value: Column, key: str) -> Column:
    def new_number(payload: Column) -> Column:
        left = F.length(payload) - 9
        new = permuted(_halves(F.substring(payload, F.lit(1), left), F.substring(payload, left + 1, F.lit(9))),
                       _power_of_ten(left), F.lit(10 ** 9),
                       F.concat(F.lit(f"{key}|card"), left.cast("string")))
        number = _let(new, lambda n: F.concat(_padded(n["a"], left), _padded(n["b"], 9)))
        return _let(number, lambda n: F.concat(n, check_digit(n)))

    def replaced(digits: Column) -> Column:
        payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
        return F.when(check_digit(payload) == F.right(digits, F.lit(1)),
                      _refilled(value, _let(payload, new_number))).otherwise(value)
    return _let(_digits(value), replaced)


def _power_of_ten(exponent: Column) -> Column:
    return F.rpad(F.lit("1"), exponent + 1, "0").cast("bigint")


def _phone(value: Column, key: str) -> Column:
    """The digits after a country code or a leading zero move, among numbers of their length."""
    def replaced(digits: Column) -> Column:
        kept = F.when(value.startswith("+"), F.regexp_extract(digits, COUNTRY, 0)).otherwise(
            F.regexp_extract(digits, "^0", 0))
        return _let(kept, lambda k: _refilled(value, F.concat(k, moved(F.substring(
            digits, F.length(k) + 1, F.length(digits))))))

    def moved(number: Column) -> Column:
        right = F.floor(F.length(number) / 2).cast("int")
        left = F.length(number) - right
        new = permuted(_halves(F.substring(number, F.lit(1), left), F.substring(number, left + 1, right)),
                       _power_of_ten(left), _power_of_ten(right), F.lit(f"{key}|phone"))
        return _let(new, lambda n: F.concat(_padded(n["a"], left), _padded(n["b"], right)))
    return _let(_digits(value), replaced)


def _address(value: Column, key: str) -> Column:
    half = F.lit(1 << 16)

    def replaced(part: Column) -> Column:
        new = permuted(_halves(part[0] * 256 + part[1], part[2] * 256 + part[3]), half, half,
                       F.lit(f"{key}|address"))
        return F.when(F.array_max(part) < 256, _let(new, lambda n: F.concat_ws(
            ".", F.shiftright(n["a"], 8), n["a"] % 256, F.shiftright(n["b"], 8), n["b"] % 256))
        ).otherwise(value)
    return _let(F.transform(F.split(value, r"\."), lambda x: x.cast("int")), replaced)


def _social(value: Column, key: str) -> Column:
    def valid(s: Column) -> Column:  # area, group and serial number that are in use
        area = F.floor(s["a"] / 10)
        group = (s["a"] % 10) * 10 + F.floor(s["b"] / 10 ** 4)
        return area.between(1, 899) & (area != 666) & (group > 0) & (s["b"] % 10 ** 4 > 0)

    def replaced(old: Column) -> Column:
        new = permuted_within(old, F.lit(10 ** 4), F.lit(10 ** 5), F.lit(f"{key}|social"), valid)
        return F.when(valid(old), _refilled(value, _let(
            new, lambda n: F.concat(_padded(n["a"], 4), _padded(n["b"], 5))))).otherwise(value)
    return _let(_halves(F.left(_digits(value), F.lit(4)), F.right(_digits(value), F.lit(5))), replaced)


def _date(value: Column, key: str) -> Column:
    """Year-month-day with hyphens, day.month.year with dots, either order with slashes.

    Days and months keep their number of digits.
    """
    year_first = value.contains("-")

    def exists(text: Column) -> Column:
        return F.coalesce(*[F.try_to_date(text, f) for f in (
            "yyyy-MM-dd", "d.M.yyyy", "d/M/yyyy", "M/d/yyyy")]).isNotNull()

    def replaced(fields: Column) -> Column:  # year, then the two others in their order
        year, first, second = (fields[k] for k in range(3))
        sizes = [F.when(F.length(f) == 1, 9).otherwise(31) for f in (first, second)]

        def shown(s: Column) -> Column:
            new_year = _padded(s["a"] + FIRST_YEAR, 4)
            pair = F.concat(_padded(F.floor(s["b"] / sizes[1]) + 1, F.length(first)),
                            _padded(s["b"] % sizes[1] + 1, F.length(second)))
            return _refilled(value, F.when(year_first, F.concat(new_year, pair)).otherwise(F.concat(pair, new_year)))

        old = _halves(year.cast("int") - FIRST_YEAR,
                      (first.cast("int") - 1) * sizes[1] + second.cast("int") - 1)
        known = exists(value) & year.between(str(FIRST_YEAR), str(FIRST_YEAR + YEARS - 1))
        kind = F.concat(F.lit(f"{key}|date"), F.regexp_extract(value, "[-./]", 0))
        return F.when(known, _let(permuted_within(
            old, F.lit(YEARS), sizes[0] * sizes[1], kind, lambda s: exists(shown(s))), shown)).otherwise(value)

    return _let(F.split(value, "[-./]"), lambda f: _let(
        F.when(year_first, f).otherwise(F.array(f[2], f[0], f[1])), replaced))


def _email(value: Column, key: str) -> Column:
    """Letters and digits move within their kind; the last label of the domain stays."""
    def shifted(part: Column, noise: Column) -> Column:
        return _let(noise, lambda n: shifted_by(part, n))

    def shifted_by(part: Column, noise: Column) -> Column:
        def one(i: Column) -> Column:
            c = F.ascii(F.substring(part, i, F.lit(1)))
            push = F.conv(F.substring(noise, 1 + 2 * ((i - 1) % 32), F.lit(2)), 16, 10).cast("int")

            def within(first: str, size: int) -> Column:
                return F.char(ord(first) + (c - ord(first) + push) % size)
            return (F.when(c.between(ord("a"), ord("z")), within("a", 26))
                    .when(c.between(ord("A"), ord("Z")), within("A", 26))
                    .when(c.between(ord("0"), ord("9")), within("0", 10)).otherwise(F.char(c)))
        return F.array_join(F.transform(F.sequence(F.lit(1), F.length(part)), one), "")

    def turn(s: Column, step: Column) -> Column:
        secret, odd = F.lit(f"{key}|email"), step % 2 == 1
        return F.struct(
            F.when(odd, shifted(s["a"], _noise(secret, step, s["b"]))).otherwise(s["a"]).alias("a"),
            F.when(odd, s["b"]).otherwise(shifted(s["b"], _noise(secret, step, s["a"]))).alias("b"))

    # The last label and its dot stay; the rest is split in the middle.
    end = F.length(F.substring_index(value, ".", -1)) + 1
    size = F.length(value) - end
    half = F.floor(size / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), half).alias("a"),
                     F.substring(value, half + 1, size - half).alias("b"))
    return F.concat(F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn,
                                lambda s: F.concat(s["a"], s["b"])),
                    F.substring(value, size + 1, end))


def pseudonym(value: Column, key: str) -> Column:
    """Pseudonym of one matched value, or the value itself where it is not valid."""
    return (F.when(value.contains("@"), _email(value, key))
            .when(value.rlike(f"^(?:{ADDRESS})$"), _address(value, key))
            .when(value.rlike(f"^(?:{SOCIAL})$"), _social(value, key))
            .when(value.rlike(f"^(?:{DATE})$"), _date(value, key))
            .when(value.rlike(f"^(?:{PHONE})$"), _phone(value, key))
            .otherwise(_card(value, key)))


def pseudonymised(text: Column, key: str) -> Column:
    """The text with every personal value replaced by its pseudonym."""
    between = F.split(text, PERSONAL, -1)
    new = F.transform(F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)), lambda v: pseudonym(v, key))
    joined = F.array_join(F.flatten(F.zip_with(
        between, new, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    return F.when(text.rlike("[0-9@]") & text.rlike(PERSONAL), joined).otherwise(text)


def pseudonymise_documents(docs: DataFrame, key: str | None = None) -> DataFrame:
    """The documents with pseudonyms in their texts; all other columns stay as they are.

    Whoever has the key can undo the pseudonyms. Without one, a random key is used and
    forgotten, so values stay linked within this result only.
    """
    if key is not None and len(key) < SHORTEST_KEY:
        raise ValueError(f"the key of pseudonyms needs {SHORTEST_KEY} characters or more")
    return docs.withColumn("text", pseudonymised(F.col("text"), key or token_hex(32)))


def private_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``documents`` with pseudonyms for its personal data."""
    return pseudonymise_documents(read_table(spark, data_dir, "documents"))
