"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same format.

Each value is a list of digits, octets, letters or day numbers, and a Feistel
network permutes the lists of one format among themselves: equal values get
equal pseudonyms in every document, different values different ones, and
whoever has the key can undo it. Everything is a SQL expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activitylake.llm.text import free_name

ROUNDS = 8
#: Dates from 1900-01-01 on that are permuted among themselves: DAYS * DAYS of them, up to 2099-08-04.
DAYS = 270
FIRST_DAY = "1900-01-01"
#: Most permutations in a row until a day after the 12th comes up; two in five days are earlier.
DAY_TURNS = 64

EMAIL = r"(?<![\w.%+-])[\w.%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+)+"
IPV4 = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)"
PHONE = r"\+\d{1,3}[ .-]?(?:\(0\) ?)?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\w)"
#: Without country code: ten digits as in North America, five pairs as in France, or an area code with a leading zero.
NATIONAL_PHONE = (
    r"(?<![\w.+-])(?:(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}|0\d(?:[ .-]?\d\d){4}"
    r"|(?:\(0\d{2,5}\) ?|0\d{2,5}[ /-])(?:\d{3,4}[ -]\d{3,4}|\d{5,8}))(?![\w-]|\.\d)"
)
#: Countries by the length of their account numbers (IBAN).
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}
_ACCOUNTS = "|".join(rf"(?:{countries})\d\d(?: ?[A-Z0-9]){{{n - 4}}}" for n, countries in IBAN_LENGTHS.items())
IBAN = rf"(?<!\w)(?=[A-Z]{{2}}\d\d)(?:{_ACCOUNTS})(?!\w)"
ISO_DATE = r"(?<![\w-])\d{4}-\d\d-\d\d(?![\w-])"
LOCAL_DATE = r"(?<![\w./])(?:\d{1,2}\.\d{1,2}\.|\d{1,2}/\d{1,2}/)\d{4}(?!\w|[./]\d)"
SOCIAL_SECURITY = r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"
CARD = r"(?<![\w])\d(?:[ -]?\d){12,18}(?!\w)"
VALUE = "|".join([EMAIL, IBAN, IPV4, PHONE, ISO_DATE, LOCAL_DATE, SOCIAL_SECURITY, NATIONAL_PHONE, CARD])


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def permute(values: Column, sizes: Column, key: str) -> Column:
    """A keyed permutation of all integer lists with ``0 <= values[i] < sizes[i]``.

    In turn, each half of the list is shifted by hashes of the other half.
    """

    def halves(both: Column) -> Column:
        values, sizes = both["values"], both["sizes"]
        half = F.floor(F.size(values) / 2).cast("int")
        rest = F.size(values) - half
        return F.struct(
            F.slice(values, 1, half).alias("a"),
            F.slice(sizes, 1, half).alias("a_size"),
            F.slice(values, half + 1, rest).alias("b"),
            F.slice(sizes, half + 1, rest).alias("b_size"),
        )

    start = _let(F.struct(values.alias("values"), sizes.alias("sizes")), halves)

    def turn(s: Column, number: Column) -> Column:
        def shifted(value: Column, i: Column) -> Column:
            digest = F.sha2(F.concat_ws(",", F.lit(key), number.cast("string"), i.cast("string"), s["b"].cast("array<string>")), 256)
            shift = F.conv(F.substring(digest, 1, 13), 16, 10).cast("long")
            return F.pmod(value + shift, F.get(s["a_size"], i)).cast("int")

        return F.struct(s["b"].alias("a"), s["b_size"].alias("a_size"), F.transform(s["a"], shifted).alias("b"), s["a_size"].alias("b_size"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["a"], s["b"]))


def _all(values: Column, size: int) -> Column:
    return F.transform(values, lambda _: F.lit(size))


def _fill(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced in turn."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def put(s: Column, c: Column) -> Column:
        digit = c.between("0", "9")
        return F.struct(F.concat(s["out"], F.when(digit, F.get(digits, s["at"]).cast("string")).otherwise(c)).alias("out"), (s["at"] + digit.cast("int")).alias("at"))

    return F.aggregate(F.split(form, ""), start, put, lambda s: s["out"])


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of digits that a check digit is to follow."""
    doubled = F.transform(F.reverse(digits), lambda d, i: F.when(i % 2 == 0, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d)


def _number(value: Column, key: str) -> Column:
    """Card, phone or social security number: the first digit stays, and a card's check digit is made to fit."""
    digits = F.split(F.regexp_replace(value, r"\D", ""), "").cast("array<int>")

    def phone(digits: Column) -> Column:
        free = F.slice(digits, 2, F.size(digits) - 1)
        return _fill(value, F.concat(F.slice(digits, 1, 1), permute(free, _all(free, 10), key)))

    def card(digits: Column) -> Column:
        free = F.slice(digits, 2, F.size(digits) - 2)
        new = F.concat(F.slice(digits, 1, 1), permute(free, _all(free, 10), key))
        checked = _let(new, lambda x: F.concat(x, F.array(F.pmod(-_luhn_sum(x), F.lit(10)).cast("int"))))
        valid = F.pmod(-_luhn_sum(F.slice(digits, 1, F.size(digits) - 1)), F.lit(10)) == F.element_at(digits, -1)
        return F.when(valid, _let(checked, lambda x: _fill(value, x))).otherwise(value)

    return F.when(value.rlike(f"^(?:{CARD})$"), _let(digits, card)).otherwise(_let(digits, phone))


def _address(value: Column, key: str) -> Column:

    def moved(octets: Column) -> Column:
        new = F.array_join(permute(octets, _all(octets, 256), key).cast("array<string>"), ".")
        return F.when(F.forall(octets, lambda x: x < 256), new).otherwise(value)

    return _let(F.split(value, r"\.").cast("array<int>"), moved)


def _date(value: Column, key: str) -> Column:
    """A date stands for its day number; one that the calendar doesn't have stays.

    With slashes the month comes first if it can, else the day. Dates of the
    second kind have days after the 12th, and so have their pseudonyms, which
    therefore differ from all of the first kind.
    """
    first = F.lit(FIRST_DAY).cast("date")

    def day_of(number: Column) -> Column:
        return F.date_add(first, F.get(number, F.lit(0)) * DAYS + F.get(number, F.lit(1)))

    def turned(number: Column) -> Column:
        return permute(number, _all(number, DAYS), key)

    def moved(form: str, otherwise: Column = value) -> Column:
        def shown(new: Column) -> Column:
            long_form = form.replace("d.M", "dd.MM").replace("M/d", "MM/dd").replace("d/M/", "dd/MM/")
            return F.when(F.length(value) == 10, F.date_format(day_of(new), long_form)).otherwise(F.date_format(day_of(new), form))

        def inside(day: Column) -> Column:
            new = turned(F.array((day / DAYS).cast("int"), day % DAYS))
            if form == "d/M/yyyy":
                new = F.aggregate(F.sequence(F.lit(1), F.lit(DAY_TURNS)), new, lambda n, _: F.when(F.dayofmonth(day_of(n)) > 12, n).otherwise(turned(n)))
            return F.when(day.between(0, DAYS * DAYS - 1), _let(new, shown)).when(day.isNull(), otherwise).otherwise(value)

        return _let(F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), first), inside)

    slashed = moved("M/d/yyyy", moved("d/M/yyyy"))
    return F.when(value.contains("-"), moved("yyyy-MM-dd")).when(value.contains("."), moved("d.M.yyyy")).otherwise(slashed)


def _letters(text: Column, key: str) -> Column:
    """``text`` with its ASCII letters and digits permuted, each within its kind."""

    def symbol(c: Column) -> Column:
        base = F.when(c.between("0", "9"), 48).when(c.between("A", "Z"), 65).when(c.between("a", "z"), 97).otherwise(0)
        size = F.when(base == 0, 1).when(base == 48, 10).otherwise(26)
        return F.struct(c.alias("c"), base.alias("base"), size.alias("size"), F.when(base == 0, 0).otherwise(F.ascii(c) - base).alias("value"))

    def moved(symbols: Column) -> Column:
        new = permute(symbols["value"], symbols["size"], key)
        return F.array_join(F.zip_with(symbols, new, lambda s, v: F.when(s["base"] == 0, s["c"]).otherwise(F.char(s["base"] + v))), "")

    return _let(F.transform(F.split(text, ""), symbol), moved)


def _email(value: Column, key: str) -> Column:
    """The letters and digits before the @ are permuted; the domain stays."""
    return F.concat(_letters(F.substring_index(value, "@", 1), key), F.lit("@"), F.substring_index(value, "@", -1))


def _iban(value: Column, key: str) -> Column:
    """The country stays, and the check digits are made to fit; a number whose check digits are wrong stays."""

    def remainder(text: Column) -> Column:
        def add(total: Column, c: Column) -> Column:
            return F.when(c.between("0", "9"), total * 10 + F.ascii(c) - 48).otherwise(total * 100 + F.ascii(c) - 55) % 97

        return F.aggregate(F.split(text, ""), F.lit(0), add)

    def moved(plain: Column) -> Column:
        country = F.substring(plain, 1, 2)

        def checked(account: Column) -> Column:
            digits = F.lpad((98 - remainder(F.concat(account, country, F.lit("00")))).cast("string"), 2, "0")
            return F.concat(country, digits, account)

        def spaced(new: Column) -> Column:
            def put(c: Column, i: Column) -> Column:
                at = F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), " ", ""))
                return F.when(c == " ", c).otherwise(F.substring(new, at, F.lit(1)))

            return F.array_join(F.transform(F.split(value, ""), put), "")

        new = _let(_let(_letters(F.substring(plain, 5, 30), key), checked), spaced)
        return F.when(remainder(F.concat(F.substring(plain, 5, 30), F.substring(plain, 1, 4))) == 1, new).otherwise(value)

    return _let(F.regexp_replace(value, " ", ""), moved)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one text that ``VALUE`` matches; what fails validation stays as it is."""
    is_date = value.rlike(f"^(?:{ISO_DATE}|{LOCAL_DATE})$")
    return (
        F.when(value.contains("@"), _email(value, key))
        .when(value.rlike("^[A-Z]"), _iban(value, key))
        .when(value.rlike(f"^(?:{IPV4})$"), _address(value, key))
        .when(is_date, _date(value, key))
        .otherwise(_number(value, key))
    )


def pseudonymize(docs: DataFrame, key: str, text: str = "text", changed: str | None = None) -> DataFrame:
    """``docs`` with all personal values in ``text`` replaced by their pseudonyms.

    Replaced are e-mail names, IPv4 addresses, international and national
    phone numbers, calendar dates from 1900 to mid 2099, social security
    numbers, and card and account numbers (IBAN) with right check digits. Null texts stay null. ``changed`` names
    a column for the number of values found and replaced.
    """
    gaps, found = F.split(text, VALUE, -1), F.regexp_extract_all(text, F.lit(VALUE), F.lit(0))
    old, new = free_name(docs, "old_values"), free_name(docs, "new_values")
    marked = docs.withColumn(old, F.when(F.col(text).rlike("[0-9@]"), found)).withColumn(new, F.transform(old, lambda v: pseudonym(v, key)))
    joined = F.array_join(F.zip_with(gaps, F.col(new), lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), "")
    count = F.size(F.filter(F.zip_with(old, new, lambda a, b: a != b), lambda differs: differs))
    out = marked.withColumn(text, F.when(F.size(new) > 0, joined).otherwise(F.col(text)))
    if changed:
        out = out.withColumn(changed, F.when(F.size(new) > 0, count).otherwise(0))
    return out.drop(old, new)
