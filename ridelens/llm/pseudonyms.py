"""Personal numbers and dates replaced by keyed pseudonyms of the same format."""

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8

EMAIL = r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
CARD = (r"(?<![\w.-])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![\w-])")
PHONE = r"(?<![\w.-])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])"
#: Phone numbers in other groupings: with a country code, with a leading 0, or nine digits as 3-2-2-2.
ABROAD = r"(?<![\w.-])\+[1-9](?:[ ()./-]{0,2}[0-9]){7,14}(?![\w-])"
NATIONAL = (r"(?<![\w./-])(?:(?![0-9]+(?![0-9 ()./-]))(?:\(0[1-9]|0[1-9])(?:[ ()./-]{0,2}[0-9]){7,10}|[6-9][0-9]{2}(?:[ .-][0-9]{2}){3})"
            r"(?![\w/-])")
COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
SOCIAL = r"(?<![\w.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"
ADDRESS = r"(?<![\w.-])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![\w-]|\.[0-9])"
#: A time may follow right after a date.
DATE = (r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{2}[./][0-9]{2}[./][0-9]{4})"
        r"(?:(?=T[0-9]{2}:?[0-9]{2})|(?![\w/-]))")
#: All but the first characters that a number can start with are passed over at once.
NUMBERS = f"(?=[0-9+(])(?:{PHONE}|{ABROAD}|{SOCIAL}|{DATE}|{ADDRESS}|{CARD}|{NATIONAL})"
PERSONAL = f"{EMAIL}|{NUMBERS}"

#: The Gregorian calendar repeats after 400 years; dates from here up to then have pseudonyms.
FIRST_DAY, DAYS = "1700-01-01", 146097
#: Days up to the 12th of their month in 400 years.
EARLY_DAYS = (240, 240)
#: Where the key for the documents' pseudonyms is looked up.
KEY_SETTING = "spark.ridelens.pseudonymKey"
DATE_FORMATS = [(r"^\d{4}-", "yyyy-MM-dd"), (r"^\d{4}/", "yyyy/MM/dd"), (r"^\d{2}\.\d{2}\.", "dd.MM.yyyy"),
                (r"^\d{2}/(?:0\d|1[0-2])/", "dd/MM/yyyy"), (r"^(?:0\d|1[0-2])/\d{2}/", "MM/dd/yyyy")]
#: Days after the 12th of their month in 400 years: 9 * 9833, or 18.436875 a month.
LATE_DAYS = (9, 9833)


def permuted(left: Column, right: Column, sizes: tuple[Column, Column], key: Column, kind: str,
             written: Callable[[Column], Column] = lambda pair: pair) -> Column:
    """A keyed permutation of the pairs (a, b) with a and b below ``sizes``, as a struct of both.

    A Feistel network: each round adds a keyed hash of one half to the other,
    which the same hash could take away again, so no two pairs meet. ``written``
    turns the struct into the result; it may name both halves, and the rounds still run once.
    """
    def step(pair: Column, turn: Column) -> Column:
        def moved(half: Column, other: Column, size: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", key, F.lit(kind), turn, other), 256)
            return (half + F.conv(F.substring(digest, 1, 12), 16, 10).cast("bigint")) % size
        even = turn % 2 == 0
        return F.struct(F.when(even, moved(pair["a"], pair["b"], sizes[0])).otherwise(pair["a"]).alias("a"),
                        F.when(even, pair["b"]).otherwise(moved(pair["b"], pair["a"], sizes[1])).alias("b"))

    start = F.struct(left.cast("bigint").alias("a"), right.cast("bigint").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, written)


def _permuted_digits(digits: Column, key: Column, kind: str) -> Column:
    """A string of up to 18 digits permuted among those of its length."""
    n_left = F.floor(F.length(digits) / 2).cast("int")
    n_right = F.length(digits) - n_left
    power = [F.rpad(F.lit("1"), n + 1, "0").cast("bigint") for n in (n_left, n_right)]
    return permuted(digits.substr(F.lit(1), n_left), digits.substr(n_left + 1, n_right), tuple(power), key, kind, lambda pair: F.concat(
        F.lpad(pair["a"].cast("string"), n_left, "0"), F.lpad(pair["b"].cast("string"), n_right, "0")))


def _check_sum(digits: Column) -> Column:
    """The Luhn sum of digits that a check digit is still to follow: every other one from the last counts double."""
    return F.aggregate(F.split(F.reverse(digits), ""), F.struct(F.lit(0).alias("sum"), F.lit(2).alias("times")),
                       lambda s, d: F.struct((s["sum"] + (d.cast("int") * s["times"]) % 10
                                              + F.floor(d.cast("int") * s["times"] / 10).cast("int")).alias("sum"),
                                             (3 - s["times"]).alias("times")))["sum"]


def _check_digit(digits: Column) -> Column:
    return ((10 - _check_sum(digits) % 10) % 10).cast("string")


def _refilled(found: Column, digits: Column) -> Column:
    """``found`` with its digits replaced in order; everything between them stays.

    The new digits are part of the state, so they are worked out once and not for each character.
    """
    done = F.aggregate(F.split(found, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("at"), digits.alias("digits")),
                       lambda s, c: F.struct(
                           F.concat(s["text"], F.when(c.rlike("[0-9]"), s["digits"].substr(s["at"], F.lit(1))).otherwise(c)).alias("text"),
                           (s["at"] + c.rlike("[0-9]").cast("int")).alias("at"), s["digits"].alias("digits")))
    return done["text"]


def _late_day(day: Column, date: Column, key: Column) -> Column:
    """A date after the 12th of its month permuted among all such dates.

    So a date written day first never becomes one that also reads as month first.
    """
    first = F.lit(FIRST_DAY).cast("date")
    rank = day - 12 * ((F.year(date) - F.year(first)) * 12 + F.month(date))
    pair = permuted(F.floor(rank / LATE_DAYS[1]), rank % LATE_DAYS[1], tuple(map(F.lit, LATE_DAYS)), key, "late day")

    def before(month: Column) -> Column:
        return F.datediff(F.add_months(first, month), first) - 12 * month

    def dated(place: Column) -> Column:
        guess = F.floor(place / 18.436875).cast("int")
        month = F.array_max(F.filter(F.array(guess - 1, guess, guess + 1), lambda m: before(m) <= place))
        return F.transform(F.array(month), lambda m: F.date_add(F.add_months(first, m), (place - before(m) + 12).cast("int")))[0]

    return F.transform(F.array(pair), lambda p: dated(p["a"] * LATE_DAYS[1] + p["b"]))[0]


def _early_day(day: Column, date: Column, key: Column) -> Column:
    """A date up to the 12th of its month permuted among all such dates."""
    first = F.lit(FIRST_DAY).cast("date")
    rank = ((F.year(date) - F.year(first)) * 12 + F.month(date) - 1) * 12 + F.dayofmonth(date) - 1
    pair = permuted(F.floor(rank / EARLY_DAYS[1]), rank % EARLY_DAYS[1], tuple(map(F.lit, EARLY_DAYS)), key, "early day")
    return F.transform(F.array(pair), lambda p: F.date_add(
        F.add_months(first, F.floor((p["a"] * EARLY_DAYS[1] + p["b"]) / 12).cast("int")), (p["b"] % 12).cast("int")))[0]


def _moved_date(found: Column, key: Column) -> Column:
    """A date's pseudonym in its own layout; one date has one pseudonym in all layouts."""
    date = None
    for pattern, layout in DATE_FORMATS:  # the last one that fits counts
        date = F.when(found.rlike(pattern), F.try_to_timestamp(found, F.lit(layout)).cast("date")).otherwise(date)

    def moved(own: Column) -> Column:
        day = F.datediff(own, F.lit(FIRST_DAY).cast("date"))
        new = F.when(F.dayofmonth(own) > 12, _late_day(day, own, key)).otherwise(_early_day(day, own, key))
        return F.when((day >= 0) & (day < DAYS), new)

    def written(new: Column) -> Column:
        text = None
        for pattern, layout in DATE_FORMATS:
            text = F.when(found.rlike(pattern), F.date_format(new, layout)).otherwise(text)
        return text

    # Each step sees the value of the one before, which is worked out once.
    return F.coalesce(F.transform(F.transform(F.array(date), moved), written)[0], found)


def pseudonym(found: Column, key: Column) -> Column:
    """The pseudonym of a match of PERSONAL; numbers and dates that aren't valid stay as they are.

    Equal numbers get equal pseudonyms, however they are grouped. Card numbers
    keep a valid check digit; phone numbers their country code and the first digits
    of area and exchange, or in other countries the first digit after it; social
    security numbers their area.
    """
    digits = F.regexp_replace(found, "[^0-9]", "")
    n = F.length(digits)
    body = digits.substr(F.lit(1), n - 1)
    new_body = _permuted_digits(body, key, "card")
    card = F.when(_check_digit(body) == F.right(digits, F.lit(1)),
                  _refilled(found, F.concat(new_body, _check_digit(new_body)))).otherwise(found)

    own = F.right(digits, F.lit(10))
    moved = _permuted_digits(F.concat(own.substr(2, 2), own.substr(5, 6)), key, "phone")
    phone = _refilled(found, F.concat(digits.substr(F.lit(1), n - 10), own.substr(1, 1), moved.substr(1, 2),
                                      own.substr(4, 1), moved.substr(3, 6)))

    lead = F.when(found.startswith("+"), F.regexp_extract(digits, f"^{COUNTRY}0*[0-9]", 0)).otherwise(
        F.regexp_extract(digits, "^0*[0-9]", 0))
    abroad = _refilled(found, F.concat(lead, _permuted_digits(digits.substr(F.length(lead) + 1, n - F.length(lead)), key, "abroad")))

    group, serial = digits.substr(4, 2).cast("int"), digits.substr(6, 4).cast("int")
    moved_social = permuted(group - 1, serial - 1, (F.lit(99), F.lit(9999)), key, "social", lambda pair: F.concat_ws(
        "-", digits.substr(1, 3), F.lpad((pair["a"] + 1).cast("string"), 2, "0"), F.lpad((pair["b"] + 1).cast("string"), 4, "0")))
    social = F.when((group > 0) & (serial > 0) & ~digits.rlike("^(000|666|9)"), moved_social).otherwise(found)

    parts = F.transform(F.split(found, r"\."), lambda p: p.cast("int"))
    moved_address = permuted(
        parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], (F.lit(65536), F.lit(65536)), key, "address",
        lambda pair: F.concat_ws(".", F.floor(pair["a"] / 256), pair["a"] % 256, F.floor(pair["b"] / 256), pair["b"] % 256))
    address = F.when(F.forall(parts, lambda p: p < 256), moved_address).otherwise(found)

    date = _moved_date(found, key)

    email = F.concat(F.lit("u"), F.substring(F.sha2(F.concat_ws("|", key, F.lit("email"), F.lower(found)), 256), 1, 12),
                     F.regexp_extract(found, "@.*", 0))
    foreign = found.startswith("+") & ~digits.rlike("^1[0-9]{10}$")
    return (F.when(found.contains("@"), email).when(foreign, abroad)
            .when(found.startswith("+") | found.rlike(f"^(?:{PHONE})$"), phone)
            .when(found.rlike(f"^(?:{SOCIAL})$"), social).when(found.rlike(f"^(?:{DATE})$"), date)
            .when(found.rlike(f"^(?:{ADDRESS})$"), address)
            .when(found.rlike(f"^(?:{CARD})$"), card).otherwise(abroad))


def pseudonymise(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace personal numbers, dates and e-mail names in whole texts by keyed pseudonyms.

    Returns ``id_col``, ``text`` and ``n_replaced`` for every row. The same value
    gets the same pseudonym in every text, so documents stay linked. Different numbers
    and dates never meet; e-mail names are hashes of 48 bits, so two of them may. Null texts stay null; empty texts, repeated rows and
    rows without an id are treated like any other. Other columns are ignored.
    """
    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    some = text.rlike(NUMBERS) | (text.contains("@") & text.rlike(EMAIL))
    # Columns of their own, so the result's text and count share them; most texts have none.
    rows = rows.withColumn("found", F.when(some, F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))))
    rows = rows.withColumn("new", F.transform("found", lambda m: pseudonym(m, F.lit(key))))
    joined = F.array_join(F.zip_with(F.split(text, PERSONAL, -1), "new", lambda gap, m: F.concat(gap, F.coalesce(m, F.lit("")))), "")
    changed = F.size(F.filter(F.arrays_zip("found", "new"), lambda p: p["found"] != p["new"]))
    return rows.select(F.col("id").alias(id_col), F.when(F.col("found").isNull(), text).otherwise(joined).alias("text"),
                       F.when(F.col("found").isNull(), 0).otherwise(changed).alias("n_replaced"))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal numbers, dates and e-mail names replaced.

    The key is the session's setting KEY_SETTING. Without one, each run draws its own, and
    its pseudonyms can't be linked to another run's.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    return pseudonymise(spark.read.parquet(f"{data_dir}/documents.parquet"), key)
