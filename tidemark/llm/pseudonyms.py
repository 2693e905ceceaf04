"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

Each value found is checked first: card numbers by their check digit, internet addresses by their ranges,
dates by the calendar.  A keyed Feistel network then permutes it within its own format, so equal values
stay equal in every document, different values stay different, and a card's check digit stays right.
Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
EMAIL = r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}"
DATE = r"\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4}"
#: A date that a time follows, as in ``1985-03-14T10:00``.
STAMP = r"\d{4}-\d{2}-\d{2}(?=T\d{2}:?\d{2})"
FORMATS = ("yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy")
PHONE = r"\+?\d{1,3}[ .-]?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}|\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}|\d{3}-\d{3}-\d{4}"
#: With a country code, or three groups parted by blanks or points and no number beside them.
PHONE += r"|\+\d(?:[ .-]?\d){7,14}|(?<![0-9] )(?:\d{3} \d{3} \d{4}|\d{3}\.\d{3}\.\d{4})(?! [0-9])"
IDENTITY = r"\d{3}-\d{2}-\d{4}"
CARD = r"\d(?:[ -]?\d){12,18}"
START, END = r"(?<![A-Za-z0-9._%+@-])", r"(?![A-Za-z0-9]|[.@-][A-Za-z0-9])"
PATTERN = f"{START}(?:{STAMP}|(?:{'|'.join((EMAIL, ADDRESS, DATE, PHONE, IDENTITY, CARD))}){END})"
#: Cards as they are printed.  Between other numbers, a grouped one must start like those of an issuer.
CARD_START, CARD_END = r"(?<![A-Za-z0-9._%+@])(?<![A-Za-z]-)", r"(?![A-Za-z0-9]|[.@][A-Za-z0-9]|-[A-Za-z])"
ISSUER = r"(?:(?<![0-9][ -])|(?=[3-6]|2[2-7]))"
FOURS = r"\d{4}([ -])\d{4}\2\d{4}\2\d{4}"
PRINTED = (rf"\d{{13,19}}|{ISSUER}(?:{FOURS}|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}}|\d{{4}}[ -]\d{{4}}[ -]\d{{4}}[ -]\d{{2,3}}|\d{{6}}[ -]\d{{13}})",
           rf"{ISSUER}{FOURS}\2\d{{3}}")
#: The Gregorian calendar repeats after 400 years of 146,097 days, which is 189 times 773.
FIRST_DAY, DAYS = "1800-01-01", (189, 773)


def permute(values: Column, sizes: Column, key: str) -> Column:
    """Permute equally long arrays of whole numbers, the i-th from 0 to ``sizes[i]`` - 1, one to one."""
    half = F.floor(F.size(values) / 2).cast("int")
    parts = lambda a: (F.slice(a, F.lit(1), half), F.slice(a, half + 1, F.size(a)))
    (a, b), (m, n) = parts(values.cast("array<long>")), parts(sizes.cast("array<long>"))

    def step(s, r):
        def moved(x, i):
            seed = F.concat_ws(",", F.lit(key), r.cast("string"), i.cast("string"), s["b"].cast("array<string>"))
            return F.pmod(x + F.conv(F.substring(F.sha2(seed, 256), 1, 12), 16, 10).cast("long"), F.get(s["m"], i))
        return F.struct(s["b"].alias("a"), F.transform(s["a"], moved).alias("b"), s["n"].alias("m"), s["m"].alias("n"))

    start = F.struct(a.alias("a"), b.alias("b"), m.alias("m"), n.alias("n"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: F.concat(s["a"], s["b"]))


def _chars(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _filled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced in order."""
    place = lambda i: F.length(_digits(F.substring(form, F.lit(1), i + 1)))
    return F.array_join(F.transform(_chars(form), lambda c, i: F.when(c.between("0", "9"), F.substring(digits, place(i), F.lit(1))).otherwise(c)), "")


def _luhn(digits: Column) -> Column:
    """The check sum of all but the last digit, as the digit that makes the number valid."""
    body = F.reverse(F.substring(digits, F.lit(1), F.length(digits) - 1))
    worth = lambda c, i: F.when(i % 2 == 0, F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), c.cast("int") + 1)).otherwise(c.cast("int"))
    total = F.aggregate(F.transform(_chars(body), worth), F.lit(0), lambda s, x: s + x)
    return F.pmod(10 - total % 10, F.lit(10)).cast("string")


def _email(value: Column, key: str) -> Column:
    """Letters and digits before the ``@`` are permuted among their own kind; case, signs and domain stay."""
    local = _chars(F.substring_index(value, "@", 1))
    kind = lambda c: F.when(c.between("0", "9"), 10).when(F.lower(c).between("a", "z"), 26).otherwise(1)
    number = lambda c: F.ascii(F.lower(c)) - F.when(c.between("0", "9"), 48).when(F.lower(c).between("a", "z"), 97).otherwise(F.ascii(c))
    moved = permute(F.transform(local, number), F.transform(local, kind), key)

    def char(c, n):
        letter = F.char(n + 97)
        return (F.when(c.between("0", "9"), n.cast("string")).when(c.between("a", "z"), letter)
                .when(c.between("A", "Z"), F.upper(letter)).otherwise(c))
    return F.concat(F.array_join(F.zip_with(local, moved, char), ""), F.lit("@"), F.substring_index(value, "@", -1))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that ``PATTERN`` finds, or the value itself if its check fails."""
    is_ = lambda pattern: value.rlike(f"^(?:{pattern})$")
    swapped = lambda d: F.array_join(permute(_chars(d), F.transform(_chars(d), lambda _: F.lit(10)), key), "")
    digits = _digits(value)
    octets = F.split(value, r"\.").cast("array<int>")
    body = swapped(F.substring(digits, F.lit(1), F.length(digits) - 1))
    card = F.concat(body, _luhn(F.concat(body, F.lit("0"))))
    day = F.datediff(F.coalesce(*[F.try_to_date(value, form) for form in FORMATS]), F.lit(FIRST_DAY).cast("date"))
    new = permute(F.array(F.floor(day / DAYS[1]), day % DAYS[1]), F.array(*map(F.lit, DAYS)), key)
    date = F.date_add(F.lit(FIRST_DAY).cast("date"), (F.get(new, F.lit(0)) * DAYS[1] + F.get(new, F.lit(1))).cast("int"))
    country = F.when(value.rlike(r"^\+?\d{1,3}[ .-]?\(|^\+\d{1,3}[ .-]"), F.regexp_extract(value, r"^\+?(\d+)", 1)).otherwise("")
    local = F.substring(digits, F.length(country) + 1, F.length(digits))
    changed = (
        F.when(value.contains("@"), _email(value, key))
        .when(is_(ADDRESS), F.when(F.forall(octets, lambda x: x < 256),
              F.array_join(permute(octets, F.transform(octets, lambda _: F.lit(256)), key).cast("array<string>"), ".")))
        .when(is_(DATE), F.when(day.between(0, DAYS[0] * DAYS[1] - 1),
              F.when(value.contains("-"), F.date_format(date, FORMATS[0])).when(value.contains("."), F.date_format(date, FORMATS[1]))
              .otherwise(F.date_format(date, FORMATS[2]))))
        .when(is_(PHONE), _filled(value, F.concat(country, swapped(local))))
        .when(is_(IDENTITY), _filled(value, swapped(digits)))
        .when(_luhn(digits) == F.substring(digits, -1, 1), _filled(value, card)))
    return F.coalesce(changed, value)


def _pattern(text: Column) -> Column:
    """``PATTERN``, or one that first finds the cards with a right check digit, whatever numbers stand beside them."""
    printed = F.concat(*[F.regexp_extract_all(text, F.lit(f"{CARD_START}(?=({form}){CARD_END})"), F.lit(1)) for form in PRINTED])
    valid = F.filter(F.array_distinct(printed), lambda v: _luhn(_digits(v)) == F.substring(v, -1, 1))
    cards = F.when(text.rlike(CARD), F.array_join(valid, "|"))
    others = "|".join((EMAIL, ADDRESS, DATE, PHONE, IDENTITY))
    return F.when(cards != "", F.concat(
        F.lit(f"{CARD_START}(?:"), cards, F.lit(f"){CARD_END}|{START}(?:{STAMP}|(?:{others}|\\d(?:(?![ -](?:"), cards, F.lit(f"){CARD_END})[ -]?\\d){{12,18}}){END})"))).otherwise(PATTERN)


def pseudonymize(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with its texts' personal values replaced, and their number added as ``pseudonyms``.

    Rows, other columns and the rest of each text stay as they are.  A null text stays null and has none.
    Values that only look like personal ones, such as card numbers with a wrong check digit, stay.
    """
    text = F.col(column)
    found = F.regexp_extract_all(text, F.col("_pattern"), F.lit(0))
    count = F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda x: x))
    # Most texts hold neither digits nor addresses and are passed on unread.
    likely = text.rlike("[0-9@]")
    return (docs.withColumn("_pattern", F.when(likely, _pattern(text))).withColumn("_found", F.when(likely, found)).withColumn("_new", F.transform("_found", lambda v: pseudonym(v, key)))
            .withColumn("pseudonyms", F.greatest(F.lit(0), F.coalesce(count, F.lit(0))))
            .withColumn(column, F.when(F.size("_found") > 0, F.array_join(F.zip_with(
                F.split(text, F.col("_pattern"), -1), "_new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")).otherwise(text))
            .drop("_pattern", "_found", "_new"))
