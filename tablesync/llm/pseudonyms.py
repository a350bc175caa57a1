"""Format-preserving pseudonyms for personal data, in DataFrame expressions alone.

Each value found is put through a keyed Feistel network within its own format: a card number
becomes another card number, a date another date. The mapping is one to one for each key, so
equal values stay equal across documents and different ones stay different.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.store import read, unused

KEY_SETTING = "tablesync.pseudonyms.key"
ROUNDS = 8

# What is replaced. A value starts where no word goes on, so that most positions of a text are
# passed at once; a name before an @ has at most 64 characters.
EMAIL = r"[\w.%+-]{1,64}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
SECRET = r"(?i:password|passwd|token|secret|api_key)\s{0,3}[=:]\s{0,3}[\"']?[\w+/.-]{6,}+|AKIA[A-Z0-9]{16}(?!\w)"
DAY = r"(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})"
DATE = rf"{DAY}(?:(?=T\d|[/-]{DAY})|(?![\w/-]|\.\d))"
INTERVAL_START = rf"(?:{DAY}|T\d\d[\d:.+-]{{0,24}})[/-]"
ADDRESS = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)"
SOCIAL = r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-]|\.\d)"
PHONE = (
    r"(?:\+\d{1,3}[ .-]?|1[.-])?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3}[ .-]?\d{4}(?![\w-]|\.\d)"
    r"|\+\d(?:[ ./()-]{0,2}\d){7,14}(?!\d)"  # other countries group their digits in many ways
)
ISSUER = r"^(?:[3-6]|2[2-7])"  # how the numbers of payment cards begin
CARD = r"\d(?:[ -]?\d){12,18}(?![\w-]|\.\d)"
PRIVATE = rf"(?<!\w)(?:{EMAIL}|{SECRET}|(?=[\d+(])(?:(?<!\d[./-])(?:{DATE}|{ADDRESS}|{SOCIAL}|{PHONE}|{CARD})|(?<={INTERVAL_START}){DATE}))"

# 1900-01-01 to 2099-12-31 are 17 * 4297 days.
_FIRST_DAY, _WEEKS, _SLOTS = "1900-01-01", 17, 4297


def pseudonymise(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``docs`` with every personal value in ``text_column`` replaced; all columns and rows are kept.

    Replaced are e-mail addresses (the part before the ``@``), card and phone numbers, social
    security numbers, IPv4 addresses, dates, and access keys and passwords. Valid dates,
    addresses and card numbers stay valid. Impossible
    dates are left, and so are long numbers that no card can have: those with a wrong check
    digit or beginning. Equal digits map to equal digits, however they are spaced, and addresses
    that differ in case alone to pseudonyms that do. Null texts stay null; texts without
    personal data come back unchanged.
    """
    found, parts = unused(docs, "found"), unused(docs, "parts")
    text = F.col(text_column)
    names = docs.columns
    rebuilt = F.concat_ws(
        "",
        F.transform(
            F.arrays_zip(F.col(parts).alias("p"), F.transform(found, lambda value: _pseudonym(value, key)).alias("v")),
            lambda pair: F.concat(pair["p"], F.coalesce(pair["v"], F.lit(""))),
        ),
    )
    marked = docs.withColumn(found, F.regexp_extract_all(text, F.lit(PRIVATE), F.lit(0)))
    cut = marked.withColumn(parts, F.when(F.size(found) > 0, F.split(text, PRIVATE, -1)))
    return cut.withColumn(text_column, F.when(F.col(parts).isNull(), text).otherwise(rebuilt)).select(*names)


def _pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value, by the first format that fits."""
    name = F.substring_index(value, "@", 1)
    opening = F.regexp_extract(value, r"^(AKIA|\w+\s*[=:]\s*[\"']?)", 1)
    return (
        F.when(value.contains("@"), F.concat(_scrambled(name, key), F.substr(value, F.length(name) + 1)))
        .when(value.rlike(f"^(?:{SECRET})$"), F.concat(opening, _scrambled(F.substr(value, F.length(opening) + 1), key)))
        .when(value.rlike(f"^(?:{DATE})$"), _date(value, key))
        .when(value.rlike(f"^(?:{ADDRESS})$"), _address(value, key))
        .otherwise(_digits(value, key))
    )


def _noise(key: str, step: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), step.cast("string"), half.cast("string")), 256)


def _number(noise: Column, size: int) -> Column:
    """A number below ``size`` from a digest; 48 bits leave no bias that matters."""
    return F.conv(F.substring(noise, 1, 12), 16, 10).cast("bigint") % size


def _scrambled(value: Column, key: str) -> Column:
    """Letters and digits changed to others of their kind; the two halves change each other in turn."""
    half = (F.length(value) / 2).cast("int")
    start = F.struct(F.substr(value, F.lit(1), half).alias("a"), F.substr(value, half + 1).alias("b"))

    def step(state: Column, turn: Column) -> Column:
        return F.struct(state["b"].alias("a"), _shifted(state["a"], _noise(key, turn, F.lower(state["b"]))).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda state: F.concat(state["a"], state["b"]))


def _shifted(half: Column, noise: Column) -> Column:
    def moved(letter: Column, place: Column) -> Column:
        by = F.conv(F.substr(noise, (place * 2) % 62 + 1, F.lit(2)), 16, 10).cast("int") + (place / 31).cast("int")
        result = letter
        for first, last in ("09", "az", "AZ"):
            size = ord(last) - ord(first) + 1
            result = F.when(letter.between(first, last), F.char((F.ascii(letter) - ord(first) + by) % size + ord(first))).otherwise(result)
        return result

    return F.when(half == "", half).otherwise(F.concat_ws("", F.transform(F.split(half, ""), moved)))


def _digits(value: Column, key: str) -> Column:
    """Other digits in the same places. A card number keeps its issuer's first two digits and gets a right
    check digit; a number as long as a card's that is none stays as it is."""
    digits = F.regexp_replace(value, r"\D", "")
    size = F.length(digits)
    body = F.substr(digits, F.lit(1), size - 1)
    changed = F.concat(F.substr(digits, F.lit(1), F.lit(2)), _scrambled(F.substr(body, F.lit(3)), key))
    is_card = digits.rlike(ISSUER) & (_luhn(body) == F.right(digits, F.lit(1)).cast("int"))
    card = F.when(is_card, F.concat(changed, _luhn(changed).cast("string"))).otherwise(digits)
    return _refilled(value, F.when((size >= 13) & ~value.startswith("+"), card).otherwise(_scrambled(digits, key)))


def _luhn(body: Column) -> Column:
    """The check digit of a card number without its last digit."""
    def add(total: Column, pair: Column) -> Column:
        doubled = pair["digit"] * (pair["place"] % 2 + 1)
        return total + (doubled / 10).cast("int") + doubled % 10

    digits = F.transform(F.split(F.reverse(body), ""), lambda d, i: F.struct(d.cast("int").alias("digit"), (i + 1).alias("place")))
    return (10 - F.aggregate(digits, F.lit(0), add) % 10) % 10


def _refilled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced by ``digits``, in order."""
    def put(state: Column, letter: Column) -> Column:
        digit = letter.between("0", "9")
        return F.struct(
            F.concat(state["text"], F.when(digit, F.substr(digits, state["next"], F.lit(1))).otherwise(letter)).alias("text"),
            (state["next"] + digit.cast("int")).alias("next"),
        )

    return F.aggregate(F.split(form, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), put, lambda state: state["text"])


def _pair(high: Column, low: Column, sizes: tuple[int, int], key: str) -> Column:
    """The pair ``(high, low)`` permuted among all pairs below ``sizes``; each turn moves both in turn."""
    def step(state: Column, turn: Column) -> Column:
        moved = (state["a"] + _number(_noise(key, turn * 2, state["b"]), sizes[0])) % sizes[0]
        return F.struct(moved.alias("a"), state["b"].alias("b"))

    def other(state: Column, turn: Column) -> Column:
        moved = (state["b"] + _number(_noise(key, turn * 2 + 1, state["a"]), sizes[1])) % sizes[1]
        return F.struct(state["a"].alias("a"), moved.alias("b"))

    def either(state: Column, turn: Column) -> Column:
        return F.when(turn % 2 == 0, step(state, turn)).otherwise(other(state, turn))

    start = F.struct(high.cast("bigint").alias("a"), low.cast("bigint").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, either)


def _address(value: Column, key: str) -> Column:
    octet = [F.split(value, r"\.")[i].cast("bigint") for i in range(4)]
    mixed = F.transform(F.array(_pair(octet[0] * 256 + octet[1], octet[2] * 256 + octet[3], (1 << 16, 1 << 16), key)), lambda p: F.concat_ws(
        ".", *[x.cast("string") for x in ((p["a"] / 256).cast("int"), p["a"] % 256, (p["b"] / 256).cast("int"), p["b"] % 256)]
    ))
    return mixed[0]


def _date(value: Column, key: str) -> Column:
    """Another day of 1900 to 2099 in the same layout. A slashed date is read day first if it can be."""
    result = value
    for layout, form in (("MM/dd/yyyy", r"/"), ("dd/MM/yyyy", r"/"), ("dd.MM.yyyy", r"\."), ("yyyy-MM-dd", "-")):
        day = F.datediff(F.try_to_timestamp(value, F.lit(layout)).cast("date"), F.lit(_FIRST_DAY).cast("date"))
        fits = value.rlike(form) & day.between(0, _WEEKS * _SLOTS - 1)
        days = F.transform(
            F.array(_pair((day / _SLOTS).cast("int"), day % _SLOTS, (_WEEKS, _SLOTS), key)), lambda p: p["a"] * _SLOTS + p["b"]
        )
        moved = F.date_add(F.lit(_FIRST_DAY).cast("date"), days[0].cast("int"))
        result = F.when(fits, F.date_format(moved, layout)).otherwise(result)
    return result


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key, from the session's settings; unset, a fixed one that protects nothing."""
    return spark.conf.get(KEY_SETTING, "unset") or "unset"


def pseudonymise_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms."""
    return pseudonymise(read(spark, sf_dir, "documents"), pseudonym_key(spark)).select("doc_id", "text")
