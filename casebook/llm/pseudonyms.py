"""Format-preserving pseudonyms for personal data.

Mail addresses, phone, card and social security numbers, IP addresses and dates are validated
and replaced by others of the same form: a keyed Feistel network permutes all values of a form,
so equal values stay equal across documents, different ones stay different, and whoever holds
the key can undo it.  What is permuted are a value's bare digits or its day, so a number written
with and without blanks, or a date in two notations, stays linked too.  All steps are built-in
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
_ADDRESS = rf"(?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?[0-9])"
#: Notations of dates: a pattern, and how to read and write it, with and without leading zeros.
#: Where day and month could be either, the day comes first.
_YEAR, _TWO = "(?:19|20)[0-9]{2}", "[0-3]?[0-9]"
_MONTH = "January|February|March|April|May|June|July|August|September|October|November|December"
_DATES = [
    *((f"{_YEAR}{x}{_TWO}{x}{_TWO}", [(f"yyyy{y}MM{y}dd", f"yyyy{y}M{y}d")]) for x, y in (("-", "-"), ("/", "/"), (r"\.", "."))),
    *(
        (f"{_TWO}{x}{_TWO}{x}{_YEAR}", [(f"dd{y}MM{y}yyyy", f"d{y}M{y}yyyy"), (f"MM{y}dd{y}yyyy", f"M{y}d{y}yyyy")])
        for x, y in (("-", "-"), ("/", "/"), (r"\.", "."))
    ),
    (f"{_TWO} (?:{_MONTH}) {_YEAR}", [("dd MMMM yyyy", "d MMMM yyyy")]),
    (f"(?:{_MONTH}) {_TWO}, {_YEAR}", [("MMMM dd, yyyy", "MMMM d, yyyy")]),
]
_DATE = rf"(?<![0-9A-Za-z./-])(?:{'|'.join(pattern for pattern, _ in _DATES)})(?![0-9A-Za-z/-]|\.[0-9])"
_SOCIAL = r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"
_CARD = r"(?<![0-9A-Za-z])[2-6](?:[ -]?[0-9]){12,18}(?![0-9A-Za-z])"
_PHONE = (
    r"(?:\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}"
    r"|(?<![0-9A-Za-z.-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4})(?![0-9A-Za-z])"
)
_PERSONAL = "|".join((_MAIL, _ADDRESS, _DATE, _SOCIAL, _PHONE, _CARD))
#: The days that dates are permuted among: 172 times 425 from 1900 on, to the start of 2100.
_FIRST_DAY = "1900-01-01"


def _keyed(key: str, round_: Column, text: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), round_.cast("string"), text), 512)


def _number(digits: Column) -> Column:
    return F.conv(digits, 16, 10).cast("long")


def permute_text(text: Column, key: str) -> Column:
    """Permute digits among digits and letters among letters of their case; the rest stays."""

    def shifted(half: Column, stream: Column) -> Column:
        def one(character: Column, at: Column) -> Column:
            by = _number(F.substring(stream, 4 * (at % 32) + 1, F.lit(4)))
            turn = lambda low, size: F.char(low + (F.ascii(character) - low + by) % size)
            return (
                F.when(character.rlike("^[0-9]$"), turn(48, 10))
                .when(character.rlike("^[a-z]$"), turn(97, 26))
                .when(character.rlike("^[A-Z]$"), turn(65, 26))
                .otherwise(character)
            )

        return F.array_join(F.transform(F.split(half, ""), one), "")

    middle = F.floor(F.length(text) / 2).cast("int")
    halves = F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        F.struct(
            F.substring(text, F.lit(1), middle).alias("a"),
            F.substring(text, middle + 1, F.length(text)).alias("b"),
        ),
        lambda x, i: F.struct(x["b"].alias("a"), shifted(x["a"], _keyed(key, i, x["b"])).alias("b")),
    )
    return F.concat(halves["a"], halves["b"])


def permute_pair(a: Column, b: Column, sizes: tuple[int, int], key: str) -> Column:
    """Permute the pairs below ``sizes``: a struct of the new ``a`` and ``b``."""

    def both(x: Column, i: Column) -> Column:
        by = lambda half, side: _number(F.substring(_keyed(key + side, i, half.cast("string")), 1, 12))
        left = (x["a"] + by(x["b"], "a")) % sizes[0]
        return F.struct(left.alias("a"), x["b"].alias("b"))

    def other(x: Column, i: Column) -> Column:
        by = _number(F.substring(_keyed(key + "b", i, x["a"].cast("string")), 1, 12))
        return F.struct(x["a"].alias("a"), ((x["b"] + by) % sizes[1]).alias("b"))

    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        start,
        lambda x, i: F.when(i % 2 == 1, both(x, i)).otherwise(other(x, i)),
    )


def luhn_sum(digits: Column) -> Column:
    """The checksum of a card number's digits; a valid number's is a multiple of ten."""

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, -at, F.lit(1)).cast("int")
        twice = 2 * digit
        return total + F.when(at % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _bare(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced by ``digits`` in order, and all else as it is."""
    start = F.struct(F.lit("").alias("done"), digits.alias("left"))

    def put(x: Column, character: Column) -> Column:
        digit = character.rlike("^[0-9]$")
        return F.struct(
            F.concat(x["done"], F.when(digit, F.substring(x["left"], 1, 1)).otherwise(character)).alias("done"),
            F.when(digit, F.substring(x["left"], F.lit(2), F.length(x["left"]))).otherwise(x["left"]).alias("left"),
        )

    return F.aggregate(F.split(value, ""), start, put)["done"]


def _once(value: Column, use) -> Column:
    """``use`` of a value that is worked out once."""
    return F.transform(F.array(value), use)[0]


def _card(number: Column, key: str) -> Column:
    """Another valid card number of the same issuer class; other numbers are no cards."""

    def other(digits: Column) -> Column:
        second = F.substring(digits, 1, 1) == "2"
        valid = (luhn_sum(digits) % 10 == 0) & (~second | F.substring(digits, 1, 4).between("2221", "2720"))
        kept = F.when(second, 4).otherwise(1)
        body = F.concat(
            F.substring(digits, F.lit(1), kept),
            permute_text(F.substring(digits, kept + 1, F.length(digits) - kept - 1), key + "card"),
        )
        new = _once(body, lambda x: F.concat(x, ((10 - luhn_sum(F.concat(x, F.lit("0"))) % 10) % 10).cast("string")))
        return F.when(valid, _refilled(number, new)).otherwise(number)

    return _once(_bare(number), other)


def _last_digits(value: Column, count: int, key: str) -> Column:
    """``value`` with its last ``count`` digits permuted."""

    def other(digits: Column) -> Column:
        head = F.length(digits) - count
        new = permute_text(F.substring(digits, head + 1, F.lit(count)), key)
        return _refilled(value, F.concat(F.substring(digits, F.lit(1), head), new))

    return _once(_bare(value), other)


def _address(text: Column, key: str) -> Column:
    part = lambda i: F.split(text, r"\.")[i].cast("long")
    new = permute_pair(part(0) * 256 + part(1), part(2) * 256 + part(3), (65536, 65536), key + "ip")
    return F.transform(
        F.array(new),
        lambda x: F.concat_ws(
            ".",
            *(y.cast("long").cast("string") for h in ("a", "b") for y in (F.floor(x[h] / 256), x[h] % 256)),
        ),
    )[0]


def _date(text: Column, key: str) -> Column:
    """Another day from 1900 to 2099 in the same notation; impossible dates stay."""
    first = F.lit(_FIRST_DAY).cast("date")

    def moved(day: Column) -> Column:
        new = permute_pair(F.floor(day / 425), day % 425, (172, 425), key + "date")
        return _once(new, lambda x: F.date_add(first, (x["a"] * 425 + x["b"]).cast("int")))

    written = []
    for pattern, notations in _DATES:
        for padded, short in notations:
            # A date without a leading zero where one could be is written without any.
            zeros = text.rlike(rf"(?<![0-9])0[0-9](?![0-9])") | ~text.rlike(r"(?<![0-9])[0-9](?![0-9])")
            day = F.when(text.rlike(f"^(?:{pattern})$"), F.datediff(F.try_to_date(text, short), first))
            new = moved(day)
            written.append(F.when(zeros, F.date_format(new, padded)).otherwise(F.date_format(new, short)))
    return F.coalesce(*written, text)


def pseudonym(value: Column, key: str) -> Column:
    """Another value of the same form for a piece of personal data."""
    is_ = lambda pattern: value.rlike(f"^(?:{pattern})$")
    local = F.substring_index(value, "@", 1)
    return (
        F.when(
            F.contains(value, F.lit("@")),
            F.concat(permute_text(local, key + "mail"), F.substring(value, F.length(local) + 1, F.length(value))),
        )
        .when(is_(_ADDRESS), _address(value, key))
        .when(is_(_DATE), _date(value, key))
        .when(is_(_CARD) & ~is_(_SOCIAL), _card(value, key))
        .when(is_(_SOCIAL), _last_digits(value, 6, key + "social"))
        # The country and area code stay.
        .otherwise(_last_digits(value, 7, key + "phone"))
    )


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace personal data in ``text_col``; all other columns stay.

    Adds ``n_replaced``, how many values were changed (in place of a column of that name).
    Numbers that fail their checks (a card's checksum, an impossible date) are left as they
    are, and so are null texts and those without personal data.
    """
    text = F.col(text_col)
    # Every form has a digit or an @, which most texts lack.
    may = text.rlike("[0-9@]")
    found = F.when(may, F.regexp_extract_all(text, F.lit(_PERSONAL), F.lit(0)))
    # All of the caller's columns travel in one, so that none clashes with those made here.
    split = docs.select(F.struct("*").alias("row"), found.alias("found")).withColumn(
        "new", F.when(F.size("found") > 0, F.transform("found", lambda value: pseudonym(value, key)))
    )
    text = F.col("row")[text_col]
    between = F.split(text, _PERSONAL, -1)
    joined = F.array_join(
        F.flatten(F.transform(F.arrays_zip(between.alias("x"), F.col("new").alias("y")), lambda z: F.array(z["x"], F.coalesce(z["y"], F.lit(""))))),
        "",
    )
    changed = F.size(F.filter(F.arrays_zip("found", "new"), lambda z: z["found"] != z["new"]))
    columns = {c: F.col("row")[c] for c in docs.columns}
    columns[text_col] = F.when(F.col("new").isNull(), text).otherwise(joined)
    columns["n_replaced"] = F.when(F.col("new").isNull(), 0).otherwise(changed)
    return split.select(*(column.alias(name) for name, column in columns.items()))
