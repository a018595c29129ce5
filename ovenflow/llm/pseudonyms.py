"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

Each value is replaced by another of the same format under a secret key: a card number by
a card number with a valid check digit, a date by a date. A Feistel network permutes the
values of a format, so different values never get the same pseudonym, and equal ones get
the same in every document. Records stay linked, and whoever has the key can undo it.

Only values that pass their format's check are replaced; other numbers are left alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROUNDS = 10

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
EMAIL = "(?<![\\p{L}\\p{N}._%+-])[\\p{L}\\p{N}._%+-]++@[A-Za-z0-9-]+(?:\\.[A-Za-z0-9-]+)+"
IP_ADDRESS = f"(?<![0-9.]){_OCTET}(?:\\.{_OCTET}){{3}}(?![0-9]|\\.[0-9])"
ISO_DATE = "(?<![0-9-])(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?![0-9-])"
WRITTEN_DATE = "(?<![0-9./])[0-9]{1,2}(?:/[0-9]{1,2}/|\\.[0-9]{1,2}\\.)(?:19|20)[0-9]{2}(?![0-9/])"
SOCIAL_SECURITY = "(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"
#: Ten digits in groups, or in one that starts as area codes do, so that times in seconds stay.
PHONE = "(?<![0-9])(?:\\+[0-9]{1,3}[ .-]?)?(?:(?:\\([0-9]{3}\\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|[2-9][0-9]{9})(?![0-9])"
_NO_CARD = "|".join((WRITTEN_DATE, EMAIL, IP_ADDRESS, ISO_DATE, SOCIAL_SECURITY, PHONE))
#: Groups of digits up to the next other value; card numbers may stand anywhere among them.
CARD_RUN = f"(?<![0-9])(?=[0-9](?:[ -]?[0-9]){{12}})[0-9]++(?:[ -](?!{_NO_CARD})[0-9]++)*+"
ANY_VALUE = f"{_NO_CARD}|{CARD_RUN}"
#: Lengths of card numbers, the usual ones first.
_CARD_LENGTHS = (16, 15, 19, 18, 17, 14, 13)

#: Dates from 1900 to 2099 count as days from the first one.
_FIRST_DAY, _DAY_SIDES = "1900-01-01", (319, 229)


def permuted(value: Column, left_size: Column | int, right_size: Column | int, key: Column, tweak: Column) -> Column:
    """A keyed permutation of the numbers below ``left_size * right_size``.

    In each round one half is shifted by a keyed hash of the other, modulo its own size.
    Every ``tweak`` has its own permutation.
    """
    left_size, right_size = (F.lit(size).cast("bigint") if isinstance(size, int) else size for size in (left_size, right_size))

    def shift(half: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", key, tweak, turn.cast("string"), half.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 14), 16, 10).cast("bigint")

    def turn(halves: Column, n: Column) -> Column:
        left, right = halves["left"], halves["right"]
        return F.when(n % 2 == 0, F.struct(((left + shift(right, n)) % left_size).alias("left"), right.alias("right"))).otherwise(
            F.struct(left.alias("left"), ((right + shift(left, n)) % right_size).alias("right"))
        )

    # Whole-number division, as "/" would round large numbers.
    start = F.struct(F.call_function("div", value, right_size).alias("left"), (value % right_size).alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(_ROUNDS - 1)), start, turn, lambda halves: halves["left"] * right_size + halves["right"])


def _until(settled: Callable[[Column], Column], value: Column, turn: Callable[[Column], Column], turns: int) -> Column:
    """``value``, permuted on by ``turn`` until it is settled. Values that start settled stay apart."""
    return F.aggregate(F.sequence(F.lit(1), F.lit(turns)), value, lambda n, _: F.when(settled(n), n).otherwise(turn(n)))


def _permuted_digits(digits: Column, key: Column, tweak: Column) -> Column:
    """Other digits of the same number, up to 18."""
    length = F.length(digits)
    half = F.floor(length / 2)
    # Both halves are cut from the text, as a division of large numbers would round.
    power = lambda n: F.rpad(F.lit("1"), (n + 1).cast("int"), F.lit("0")).cast("bigint")
    return F.lpad(permuted_text(digits, half, power, key, tweak), length, F.lit("0"))


def permuted_text(digits: Column, half: Column, power: Callable[[Column], Column], key: Column, tweak: Column) -> Column:
    right_size = power(F.length(digits) - half)
    return permuted(digits.cast("bigint"), power(half), right_size, key, tweak).cast("string")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _refilled(form: Column, digits: Column) -> Column:
    """``form`` with its digits, from left to right, replaced by others."""
    place = lambda i: F.length(_digits(F.substring(form, F.lit(1), i + 1)))
    return F.array_join(F.transform(F.split(form, ""), lambda c, i: F.when(c.between("0", "9"), F.substring(digits, place(i), F.lit(1))).otherwise(c)), "")


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def _cards_apart(run: Column, lengths: tuple[int, ...] = _CARD_LENGTHS) -> Column:
    """A run of digit groups in parts, so that each valid card number of whole groups is one."""
    if not lengths:
        return F.array(run)
    # The lookahead finds numbers that overlap, too.
    found = F.regexp_extract_all(run, F.lit(f"(?<![0-9])(?=([0-9](?:[ -]?[0-9]){{{lengths[0] - 1}}})(?![0-9]))"), F.lit(1))
    cards = F.transform(F.filter(found, _is_card), lambda card: F.concat(F.lit("|"), card))
    # (?!) never matches, for runs without a card.
    pattern = F.concat(F.lit("(?<![0-9])(?:(?!)"), F.array_join(cards, ""), F.lit(")(?![0-9])"))
    parts = lambda between, card: F.concat(_cards_apart(between, lengths[1:]), F.array_compact(F.array(card)))
    return F.flatten(F.zip_with(F.split(run, pattern), F.regexp_extract_all(run, pattern, F.lit(0)), parts))


def _parts(value: Column) -> Column:
    """What ANY_VALUE matched, as single values and the digits between them."""
    run = value.rlike("^[0-9](?:[ -]?[0-9]){12}[0-9 -]*+$")
    return F.when(run & ~_is_card(value) & value.rlike("[ -]"), _cards_apart(value)).otherwise(F.array(value))


def _card(value: Column, key: Column) -> Column:
    digits = _digits(value)
    changed = _permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, F.lit("card"))
    check = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda c: F.call_function("luhn_check", F.concat(changed, c.cast("string"))))
    return F.when(_is_card(value), _refilled(value, F.concat(changed, F.get(check, F.lit(0)).cast("string")))).otherwise(value)


def _phone(value: Column, key: Column) -> Column:
    """The country code stays; the ten digits behind it change."""
    digits = _digits(value)
    code = F.length(digits) - 10
    changed = _permuted_digits(F.substring(digits, code + 1, F.lit(10)), key, F.lit("phone"))
    return _refilled(value, F.concat(F.substring(digits, F.lit(1), code), changed))


def _social_security(value: Column, key: Column) -> Column:
    """Another valid number: nine in ten numbers of this form are, so 32 turns are never used up."""
    turn = lambda digits: _permuted_digits(digits, key, F.lit("ssn"))
    valid = lambda digits: digits.rlike("^(?!000|666|9)[0-9]{3}(?!00)[0-9]{2}(?!0000)[0-9]{4}$")
    return _refilled(value, _until(valid, turn(_digits(value)), turn, 32))


def _ip_address(value: Column, key: Column) -> Column:
    number = F.aggregate(F.split(value, "\\."), F.lit(0).cast("bigint"), lambda n, octet: n * 256 + octet.cast("bigint"))
    octets = lambda n: F.concat_ws(".", *(F.shiftright(n, bits).bitwiseAND(F.lit(255)).cast("string") for bits in (24, 16, 8, 0)))
    changed = F.transform(F.array(permuted(number, 65_536, 65_536, key, F.lit("ip"))), octets)
    return F.get(changed, F.lit(0))


def _date(value: Column, form: str, key: Column) -> Column:
    """Another date in the same form; null if ``value`` is none.

    A date is permuted on until its day is above 12 if it was, and up to 12 if not. So a
    month-first date isn't read day-first afterwards, and one date has one pseudonym in all forms.
    """
    first = F.lit(_FIRST_DAY).cast("date")
    day = F.try_to_timestamp(value, F.lit(form)).cast("date")
    turn = lambda n: permuted(n, *_DAY_SIDES, key, F.lit("date"))
    # Each kind has over a third of all days; 64 turns are never used up.
    settled = lambda n: (F.dayofmonth(F.date_add(first, n.cast("int"))) > 12) == (F.dayofmonth(day) > 12)
    changed = _until(settled, turn(F.datediff(day, first).cast("bigint")), turn, 64)
    return F.date_format(F.date_add(first, changed.cast("int")), form)


def _day_or_month_first(value: Column, separator: str, key: Column) -> Column:
    """Dates are read day-first, and month-first if that gives none; some write 5 for 05."""
    read = lambda *forms: F.coalesce(*(_date(value, separator.join(form), key) for form in forms), value)
    padded = read(("dd", "MM", "yyyy"), ("MM", "dd", "yyyy"))
    return F.when(F.length(value) == 10, padded).otherwise(read(("d", "M", "yyyy"), ("M", "d", "yyyy")))


def _email(value: Column, key: Column) -> Column:
    """Letters and digits before the @ change, in runs; each run's permutation depends on all before it.

    A name with other letters than a to z is first written in these, behind ``xn--``.
    """
    name, domain = F.lower(F.substring_index(value, "@", 1)), F.substring_index(value, "@", -1)
    foreign = name.rlike("[^a-z0-9._%+-]")
    name = F.when(foreign, F.translate(F.hex(F.encode(name, "UTF-8")), "0123456789ABCDEF", "abcdefghijklmnop")).otherwise(name)
    runs = F.regexp_extract_all(name, F.lit("[a-z]{1,12}|[0-9]{1,12}|[^a-z0-9]+"), F.lit(0))
    letters, places = "abcdefghijklmnopqrstuvwxyz", "0123456789abcdefghijklmnop"

    def changed(done: Column, run: Column) -> Column:
        tweak = F.concat_ws("|", F.lit("mail"), F.lower(domain), done["old"])
        power = lambda n: F.conv(F.rpad(F.lit("1"), (n + 1).cast("int"), F.lit("0")), 26, 10).cast("bigint")
        number = F.conv(F.translate(run, letters, places), 26, 10)
        half = F.floor(F.length(run) / 2)
        other = permuted(number.cast("bigint"), power(half), power(F.length(run) - half), key, tweak)
        word = F.translate(F.lpad(F.lower(F.conv(other.cast("string"), 10, 26)), F.length(run), F.lit("0")), places, letters)
        new = F.when(run.rlike("^[a-z]"), word).when(run.rlike("^[0-9]"), _permuted_digits(run, key, tweak)).otherwise(run)
        return F.struct(F.concat(done["old"], run).alias("old"), F.concat(done["new"], new).alias("new"))

    start = F.struct(F.lit("").alias("old"), F.lit("").alias("new"))
    return F.concat(F.when(foreign, "xn--").otherwise(""), F.aggregate(runs, start, changed, lambda done: done["new"]), F.lit("@"), domain)


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one value; other digits stay."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (
        F.when(value.contains("@"), _email(value, key))
        .when(whole(IP_ADDRESS), _ip_address(value, key))
        .when(whole(ISO_DATE), F.coalesce(_date(value, "yyyy-MM-dd", key), value))
        .when(whole(WRITTEN_DATE), F.when(value.contains("/"), _day_or_month_first(value, "/", key)).otherwise(_day_or_month_first(value, ".", key)))
        .when(whole(SOCIAL_SECURITY), _social_security(value, key))
        .when(whole(PHONE), _phone(value, key))
        .otherwise(_card(value, key))
    )


def pseudonymized(documents: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every whole text with its personal values replaced.

    Returns one row per input row: the id column, ``n_replaced`` and ``text``. Replaced
    are e-mail addresses, IPv4 addresses, dates from 1900 to 2099, US social security
    numbers, telephone numbers of ten digits, and card numbers with a valid check digit.
    A null text stays null. Other columns are not read. ``key`` must stay secret: with it
    pseudonyms can be undone. It reaches the tasks as data of one row, so no query plan or
    event log shows it.
    """
    secret = documents.sparkSession.createDataFrame([(key,)], "key string").scalar()
    found = documents.select(id_col, F.col(text_col).cast("string").alias("text"), secret.alias("_key")).select(
        id_col, "text", "_key", F.regexp_extract_all("text", F.lit(ANY_VALUE), F.lit(0)).alias("_old"), F.split("text", ANY_VALUE).alias("_between")
    )
    found = found.withColumn("_old", F.transform("_old", _parts))
    changed = found.withColumn("_new", F.transform("_old", lambda parts: F.transform(parts, lambda value: pseudonym(value, F.col("_key")))))
    pieces = F.zip_with("_between", "_new", lambda between, new: F.concat(between, F.coalesce(F.array_join(new, ""), F.lit(""))))
    n_replaced = F.size(F.filter(F.zip_with(F.flatten("_old"), F.flatten("_new"), lambda old, new: old != new), lambda differs: differs))
    return changed.select(
        id_col,
        F.greatest(F.lit(0), n_replaced).cast("bigint").alias("n_replaced"),
        F.when(F.size("_old") > 0, F.array_join(pieces, "")).otherwise(F.col("text")).alias("text"),
    )
