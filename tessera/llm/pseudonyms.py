"""Personal numbers, dates and addresses replaced by format-preserving pseudonyms.

Each validated value is permuted within its own format by a keyed Feistel
network, so equal values get equal pseudonyms in every document, different
values stay different, and whoever holds the key can undo it:

* digits stay digits, letters keep their case, and separators stay in place;
* card numbers keep a valid check digit, network addresses valid octets;
* dates become other real dates of the 73,051 days from 1900 on, in the same notation.

Everything is built from Spark's own column functions.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.spans import gaps, matches, whole_rows
from tessera.sources.tables import table_path

ROUNDS = 8
KEY_SETTING = "spark.tessera.pseudonymKey"

# Starts where its run of characters does, or right after the value before it.  No domain has more labels.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@"
         r"[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,125}\.[A-Za-z]{2,63}(?![A-Za-z])")
ADDRESS = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"
# Notation and format of dates.
DATES = ((r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "yyyy-MM-dd"), (r"[0-9]{4}/[0-9]{2}/[0-9]{2}", "yyyy/MM/dd"),
         (r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}", "dd.MM.yyyy"), (r"[0-9]{2}/[0-9]{2}/[0-9]{4}", "MM/dd/yyyy"))
SOCIAL = r"[0-9]{3}-[0-9]{2}-[0-9]{4}"
CARD = r"[0-9](?:[ -]?[0-9]){12,18}"
# Usual groupings of cards: none, four by four, and 4-6-5 or 4-6-4.
PLAIN_CARD, FOURS = "[0-9]{13,19}", "[0-9]{4}(?:[ -][0-9]{4}){3}"
GROUPED_CARD = rf"(?:{PLAIN_CARD}|{FOURS}|[0-9]{{4}}[ -][0-9]{{6}}[ -][0-9]{{4,5}})(?![0-9])"
LOCAL_PHONE = r"[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}"
# Values that end a card or phone number before them.
NEXT = rf"(?:{ADDRESS}|{'|'.join(p for p, _ in DATES)}|{SOCIAL}|{PLAIN_CARD})(?![0-9])"
NEXT_OR_PHONE = rf"(?:{NEXT}|{LOCAL_PHONE}(?![0-9]))"
# Digits in groups that may hold cards among other numbers.
CARD_RUN = rf"[0-9](?:(?![ -]{NEXT_OR_PHONE})[ -]?[0-9]){{12,}}+"
# Longest card with its separators, and the character after it.
CARD_REACH = 38
CARDS = rf"{PLAIN_CARD}(?![0-9])|{FOURS}(?=(?:[ -]{FOURS})*(?![ -]?[0-9]))|{CARD_RUN}"
PHONE = (r"\+1[ .-]?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])"
         rf"|\+[0-9]{{1,3}}[ .-]?(?:\([0-9]{{1,4}}\)[ .-]?)?[0-9]{{2,5}}(?![ .-]{NEXT})[ .-]?[0-9]{{2,5}}"
         rf"(?:(?![ .-]{NEXT_OR_PHONE})[ .-]?[0-9]{{2,5}}){{0,3}}"
         rf"|\([0-9]{{3}}\)[ .-]?[0-9]{{3}}[ .-][0-9]{{4}}|{LOCAL_PHONE}")
# Any value, not inside a longer run of its characters.
VALUE = (rf"{EMAIL}|(?<![0-9.])(?:{ADDRESS})(?![0-9]|\.[0-9])"
         rf"|(?<![0-9])(?:{'|'.join(p for p, _ in DATES)}|{SOCIAL}|{CARDS}|{PHONE})(?![0-9])")
FIRST_DAY = "1900-01-01"
# The days of two centuries as a product, the sizes of the network's two halves.
DAY_HALVES = (229, 319)
ADDRESS_HALVES = (65536, 65536)
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _digest(key: str, round_no: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), round_no.cast("string"), half.cast("string")).cast("binary"), 256)


def _byte(digest: Column, i: Column) -> Column:
    """Byte ``i`` of a digest in hexadecimal, starting anew after the last."""
    return F.conv(F.substring(digest, F.pmod(i, F.lit(32)) * 2 + 1, F.lit(2)), 16, 10).cast("int")


def permute_number(value: Column, halves: tuple[int, int], key: str) -> Column:
    """A keyed permutation of the integers below ``halves[0] * halves[1]``."""
    state = F.struct(F.floor(value / halves[1]).cast("long").alias("l"), F.pmod(value, F.lit(halves[1])).cast("long").alias("r"))

    def turn(acc: Column, i: Column) -> Column:
        even = i % 2 == 0
        draw = F.conv(F.substring(_digest(key, i, F.when(even, acc["r"]).otherwise(acc["l"])), 1, 12), 16, 10).cast("long")
        return F.struct(F.when(even, (acc["l"] + draw) % halves[0]).otherwise(acc["l"]).alias("l"),
                        F.when(even, acc["r"]).otherwise((acc["r"] + draw) % halves[1]).alias("r"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), state, turn, lambda acc: acc["l"] * halves[1] + acc["r"])


def _shifted(text: Column, digest: Column) -> Column:
    """Every letter and digit moved along its own alphabet by its byte of the digest."""
    def move(char: Column, i: Column) -> Column:
        out = char
        for alphabet in (DIGITS, LOWER, UPPER):
            at = F.instr(F.lit(alphabet), char)
            moved = F.substring(F.lit(alphabet), F.pmod(at - 1 + _byte(digest, i), F.lit(len(alphabet))) + 1, F.lit(1))
            out = F.when(at > 0, moved).otherwise(out)
        return out

    return F.array_join(F.transform(F.filter(F.split(text, ""), lambda c: c != ""), move), "")


def permute_text(text: Column, key: str) -> Column:
    """A keyed permutation of the texts with the same kinds of characters in the same places."""
    cut = F.floor(F.length(text) / 2).cast("int")
    state = F.struct(F.substring(text, F.lit(1), cut).alias("l"), F.substring(text, cut + 1, F.length(text)).alias("r"))

    def turn(acc: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(F.when(even, _shifted(acc["l"], _digest(key, i, acc["r"]))).otherwise(acc["l"]).alias("l"),
                        F.when(even, acc["r"]).otherwise(_shifted(acc["r"], _digest(key, i, acc["l"]))).alias("r"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), state, turn, lambda acc: F.concat(acc["l"], acc["r"]))


def check_sum(digits: Column) -> Column:
    """Luhn sum of a digit string; a valid card number's is a multiple of ten."""
    values = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""), lambda c, i: F.when(
        i % 2 == 0, c.cast("int")).otherwise(F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), c.cast("int"))))
    return F.aggregate(values, F.lit(0), lambda a, v: a + v)


def _into_places(digits: Column, form: Column) -> Column:
    """``form`` with its digits replaced, in order, by ``digits``."""
    state = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))

    def place(acc: Column, c: Column) -> Column:
        digit = c.rlike("[0-9]")
        return F.struct(F.concat(acc["out"], F.when(digit, F.substring(digits, acc["at"], F.lit(1))).otherwise(c)).alias("out"),
                        (acc["at"] + digit.cast("int")).alias("at"))

    return F.aggregate(F.filter(F.split(form, ""), lambda c: c != ""), state, place, lambda acc: acc["out"])


def _card(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    body = permute_text(F.substring(digits, F.lit(1), F.length(digits) - 1), f"{key}|card")
    whole = F.transform(F.array(body), lambda b: F.concat(b, F.pmod(-check_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))
    return F.when(check_sum(digits) % 10 == 0, F.transform(whole, lambda w: _into_places(w, value))[0])


def _cards(run: Column, key: str) -> Column:
    """The run with every valid card in it replaced: its longest start, or a usual grouping from any group on."""
    sizes = F.transform(F.split(run, "[ -]"), lambda group: F.length(group))

    def step(acc: Column, size: Column) -> Column:
        at = acc["at"]
        rest = F.substring(run, at, F.lit(CARD_REACH))
        tried = F.array(F.when(at == 1, F.regexp_extract(rest, f"^{CARD}(?![0-9])", 0)),
                        F.regexp_extract(rest, f"^{GROUPED_CARD}", 0))
        new = F.get(F.filter(F.transform(tried, lambda c: F.when(c != "", _card(c, key))), lambda c: c.isNotNull()), F.lit(0))
        new = F.transform(F.array(F.when(at >= acc["next"], new)), lambda n: F.struct(
            (at + size + 1).alias("at"), F.coalesce(at + F.length(n), acc["next"]).alias("next"),
            F.when(n.isNull(), acc["found"]).otherwise(F.concat(acc["found"], F.array(F.struct(at.alias("at"), n.alias("new"))))).alias("found")))
        return new[0]

    none = F.array().cast("array<struct<at:int,new:string>>")
    found = F.aggregate(sizes, F.struct(F.lit(1).alias("at"), F.lit(1).alias("next"), none.alias("found")), step, lambda acc: acc["found"])

    def put(acc: Column, card: Column) -> Column:
        return F.struct((card["at"] + F.length(card["new"])).alias("at"),
                        F.concat(acc["out"], F.substring(run, acc["at"], card["at"] - acc["at"]), card["new"]).alias("out"))

    return F.aggregate(found, F.struct(F.lit(1).alias("at"), F.lit("").alias("out")), put,
                       lambda acc: F.concat(acc["out"], F.substring(run, acc["at"], F.length(run))))


def _address(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("long"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda a, o: a * 256 + o)
    new = F.transform(F.array(permute_number(number, ADDRESS_HALVES, f"{key}|address")), lambda n: F.concat_ws(
        ".", *(F.pmod(F.floor(n / 256**i), F.lit(256)).cast("string") for i in (3, 2, 1, 0))))[0]
    return F.when(F.forall(octets, lambda o: o < 256), new)


def _date(value: Column, form: str, key: str) -> Column:
    day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date"))
    new = permute_number(day.cast("long"), DAY_HALVES, f"{key}|date")
    shown = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), new.cast("int")), form)
    return F.when(day.between(0, DAY_HALVES[0] * DAY_HALVES[1] - 1), shown)


def _phone(value: Column, key: str) -> Column:
    country = F.regexp_extract(value, r"^\+[0-9]{1,3}(?=[ .(-])|^", 0)
    rest = F.substring(value, F.length(country) + 1, F.length(value))
    digits = permute_text(F.regexp_replace(rest, "[^0-9]", ""), f"{key}|phone")
    return F.concat(country, F.transform(F.array(digits), lambda d: _into_places(d, rest))[0])


def pseudonym(value: Column, key: str) -> Column:
    """The value's pseudonym, or the value itself where it is not valid in any format."""
    def only(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    name, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    rules = [(only(EMAIL), F.concat(permute_text(name, f"{key}|name"), F.lit("@"), domain)),
             (only(ADDRESS), _address(value, key)),
             *((only(p), _date(value, form, key)) for p, form in DATES),
             (only(SOCIAL), _into_places(permute_text(F.regexp_replace(value, "-", ""), f"{key}|social"), value)),
             (only("[0-9](?:[ -]?[0-9]){12,}+"), _cards(value, key)), (only(PHONE), _phone(value, key))]
    new = reduce(lambda rest, rule: F.when(rule[0], rule[1]).otherwise(rest), reversed(rules), F.lit(None).cast("string"))
    return F.coalesce(new, value)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every personal value in ``text`` replaced, and ``n_replaced``, the number of changed ones.

    Null and empty texts stay as they are.  The same key gives the same pseudonyms
    in every run.
    """
    text = F.col("text")
    found = whole_rows(docs).withColumn("_found", F.when(text.rlike("[0-9@]"), matches(text, VALUE)))
    new = found.withColumn("_new", F.transform("_found", lambda v: pseudonym(v, key)))
    joined = F.array_join(F.zip_with(gaps(text, VALUE), "_new", lambda gap, v: F.concat(gap, F.coalesce(v, F.lit("")))), "")
    changed = F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda c: c)
    kept = [c for c in docs.columns if c != "n_replaced"]
    return new.select(*(F.when(F.size("_found") > 0, joined).otherwise(text).alias("text") if c == "text"
                        else F.col("row")[c].alias(c) for c in kept),
                      F.when(F.size("_found") > 0, F.size(changed)).otherwise(0).cast("long").alias("n_replaced"))


def document_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with pseudonyms for personal values.

    The key comes from the setting ``spark.tessera.pseudonymKey``; without one a
    random key links values within this result only.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    return pseudonymize(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text"), key)
