"""Format-preserving pseudonyms for personal data.

Numbers that pass validation (payment cards, phone numbers, social security
numbers, IP addresses) and dates are replaced by others of the same format,
through a keyed Feistel permutation: each half of the value is shifted in turn
by a keyed digest of the other half.  A permutation never maps two values to
one, and equal values get equal pseudonyms in all documents, so records stay
linked.  The names in e-mail addresses become keyed digests in letters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, DAYS = "1900-01-01", (250, 292)

#: What to look for, by kind; which of these a match is, is decided again on the match alone.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "date": r"(?:19|20)[0-9]{2}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])"
    r"|(?:0[1-9]|[12][0-9]|3[01])\.(?:0[1-9]|1[0-2])\.(?:19|20)[0-9]{2}"
    r"|(?:0[1-9]|1[0-2])/(?:0[1-9]|[12][0-9]|3[01])/(?:19|20)[0-9]{2}",
    "ip": r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
    "ssn": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "phone": r"(?:\+[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}|\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,4}"
    r"|(?:[2-9][0-9]{2}(?:-[0-9]{3}-|\.[0-9]{3}\.| [0-9]{3} )[0-9]{4}|0[0-9]{2,4}[ /-][0-9]{6,8})(?![ .-]?[0-9])",
}
#: Numbers in a row that may hold cards, up to where another kind begins.
PATTERNS["card"] = rf"[0-9](?:(?:[ -](?!(?:{PATTERNS['date']}|{PATTERNS['ip']}|{PATTERNS['ssn']})(?![A-Za-z0-9_])))?[0-9]){{12,199}}"
ANY = r"(?<![A-Za-z0-9_])(?:" + "|".join(PATTERNS.values()) + r")(?![A-Za-z0-9_])"


def permuted(value: Column, sizes: tuple[Column, Column], key: str, kind: str) -> Column:
    """A keyed permutation of the whole numbers from 0 up to the product of ``sizes``."""
    a, b = (s.cast("bigint") for s in sizes)

    def shifted(half: Column, by: Column, turn: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), turn, by, a, b), 256)
        return F.pmod(half + F.conv(F.substring(digest, 1, 14), 16, 10).cast("bigint"), size)

    def turn(now: Column, i: Column) -> Column:
        left = F.when(i % 2 == 0, shifted(now["left"], now["right"], i, a)).otherwise(now["left"])
        right = F.when(i % 2 == 1, shifted(now["right"], now["left"], i, b)).otherwise(now["right"])
        return F.struct(left.alias("left"), right.alias("right"))

    halves = F.struct(F.floor(value / b).cast("bigint").alias("left"), F.pmod(value, b).cast("bigint").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), halves, turn, lambda now: now["left"] * b + now["right"])


def _let(value: Column, then) -> Column:
    """``then`` of ``value``, which is computed once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """As many digits (1 to 18), permuted."""
    n = F.length(digits)
    half = F.floor(n / 2)
    sizes = (F.pow(F.lit(10), n - half), F.pow(F.lit(10), half))
    return F.lpad(permuted(digits.cast("bigint"), sizes, key, kind).cast("string"), n, "0")


def _refilled(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced by ``digits``, one for one."""
    each = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substring(digits, i, F.lit(1)))
    return F.array_join(F.zip_with(F.split(text, "[0-9]", -1), F.concat(each, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")


def _card(match: Column, key: str) -> Column:
    def renumbered(digits: Column) -> Column:
        inner = F.concat(F.substring(digits, 1, 1), _permuted_digits(F.substring(digits, F.lit(2), F.length(digits) - 2), key, "card"))
        return _let(inner, lambda start: F.get(F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda c: F.concat(start, c.cast("string"))), lambda n: F.call_function("luhn_check", n)), F.lit(0)))

    return _refilled(match, _let(_digits(match), renumbered))


def _cards(match: Column, key: str) -> Column:
    """Struct (n, text): ``match`` with each card in it renumbered, and their number.

    A card is the longest valid run of whole numbers from where it begins, so
    an expiry date, a check code or any other number may stand beside it.
    """
    numbers = F.regexp_extract_all(match, F.lit("[ -]?[0-9]+"), F.lit(0))

    def found_in(parts: Column) -> Column:
        def run(at: Column, n: Column) -> Column:
            return F.array_join(F.slice(parts, at, n), "")

        def valid(at: Column, n: Column) -> Column:
            return _let(_digits(run(at, n)), lambda d: F.length(d).between(13, 19) & F.call_function("luhn_check", d))

        def step(now: Column, at: Column) -> Column:
            lengths = F.sequence(F.lit(1), F.least(F.lit(19), F.size(parts) - at + 1))
            longest = F.coalesce(F.array_max(F.filter(lengths, lambda n: valid(at, n))), F.lit(0))
            taken = lambda n: F.when(n > 0, F.struct((at + n).alias("next"), (now["n"] + 1).alias("n"), F.concat(now["text"], _card(run(at, n), key)).alias("text"))).otherwise(
                F.struct((at + 1).alias("next"), now["n"].alias("n"), F.concat(now["text"], F.get(parts, at - 1)).alias("text"))
            )
            return F.when(at < now["next"], now).otherwise(_let(longest, taken))

        start = F.struct(F.lit(1).alias("next"), F.lit(0).alias("n"), F.lit("").alias("text"))
        return F.aggregate(F.sequence(F.lit(1), F.size(parts)), start, step, lambda now: F.struct(now["n"].alias("n"), now["text"].alias("text")))

    return _let(numbers, found_in)


def _phone(match: Column, key: str) -> Column:
    changed = lambda digits: F.concat(F.substring(digits, 1, 1), _permuted_digits(F.substring(digits, F.lit(2), F.length(digits) - 1), key, "phone"))
    return _refilled(match, _let(_digits(match), changed))


def _ip(match: Column, key: str) -> Column:
    value = F.aggregate(F.split(match, r"\."), F.lit(0).cast("bigint"), lambda n, part: n * 256 + part.cast("bigint"))
    parts = lambda n: F.concat_ws(".", *[F.pmod(F.floor(n / (1 << s)), F.lit(256)).cast("string") for s in (24, 16, 8, 0)])
    return _let(permuted(value, (F.lit(1 << 16), F.lit(1 << 16)), key, "ip"), parts)


def _ssn(match: Column, key: str) -> Column:
    """Another valid number: no area 000, 666 or from 900, no group 00 and no serial 0000."""
    part = lambda d, at, n: F.substring(d, at, n).cast("bigint")
    rank = lambda d: (part(d, 1, 3) - F.when(part(d, 1, 3) > 666, 2).otherwise(1)) * (99 * 9999) + (part(d, 4, 2) - 1) * 9999 + part(d, 6, 4) - 1
    area = lambda n: F.floor(n / (99 * 9999)) + F.when(n >= 665 * 99 * 9999, 2).otherwise(1)
    padded = lambda number, width: F.lpad(number.cast("string"), width, "0")
    text = lambda n: F.concat_ws("-", padded(area(n), 3), padded(F.pmod(F.floor(n / 9999), F.lit(99)) + 1, 2), padded(F.pmod(n, F.lit(9999)) + 1, 4))
    return _let(permuted(_let(_digits(match), rank), (F.lit(898), F.lit(99 * 9999)), key, "ssn"), text)


def _date(match: Column, key: str) -> Column:
    """Another day, written alike; one day has the same pseudonym in all forms."""
    first = F.lit(FIRST_DAY).cast("date")
    iso = F.regexp_replace(F.regexp_replace(match, r"^(..)\.(..)\.(....)$", "$3-$2-$1"), "^(..)/(..)/(....)$", "$3-$1-$2")
    day = F.datediff(F.try_to_date(iso, "yyyy-MM-dd"), first)
    alike = lambda d: F.when(match.contains("."), F.date_format(d, "dd.MM.yyyy")).when(match.contains("/"), F.date_format(d, "MM/dd/yyyy")).otherwise(F.date_format(d, "yyyy-MM-dd"))
    moved = lambda n: F.when(n.between(0, DAYS[0] * DAYS[1] - 1), F.date_add(first, permuted(n, tuple(map(F.lit, DAYS)), key, "date").cast("int")))
    return _let(_let(day, moved), alike)


def _email(match: Column, key: str) -> Column:
    name = F.substring_index(match, "@", 1)
    digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit("email"), F.lower(match)), 256)
    letters = F.translate(F.substring(digest, F.lit(1), F.greatest(F.lit(12), F.length(name))), "0123456789", "ghijkmnpqr")
    return F.concat(letters, F.lit("@"), F.substring_index(match, "@", -1))


def pseudonym(match: Column, key: str) -> Column:
    """Struct (kind, text, n) for a match of ``ANY`` with n values; the kind is null and the text unchanged if none is valid."""
    whole = lambda kind: match.rlike("^(?:" + PATTERNS[kind] + ")$")
    octets = F.forall(F.split(match, r"\."), lambda part: part.cast("int") <= 255)
    length = F.length(_digits(match))
    valid = (
        ("email", whole("email"), _email(match, key)),
        ("date", whole("date") & _date(match, key).isNotNull(), _date(match, key)),
        ("ip", whole("ip") & octets, _ip(match, key)),
        ("ssn", whole("ssn") & ~match.rlike("^(?:000|666|9)|-00-|-0000$"), _ssn(match, key)),
        ("phone", whole("phone") & length.between(8, 15), _phone(match, key)),
    )
    one = lambda kind, text, n=F.lit(1): F.struct(kind.cast("string").alias("kind"), text.alias("text"), n.alias("n"))
    cards = _let(_cards(match, key), lambda c: one(F.when(c["n"] > 0, F.lit("card")), c["text"], c["n"]))
    out = F.when(whole("card"), cards).otherwise(one(F.lit(None), match))
    for kind, holds, text in reversed(valid):
        out = F.when(holds, one(F.lit(kind), text)).otherwise(out)
    return out


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in the whole text of every row of ``docs`` (doc_id, text).

    Returns doc_id, text with the pseudonyms, and the number of replaced values
    of each kind (n_email, n_date, ...), one row per input row.  Null stays null.
    The same ``key`` gives the same pseudonyms; keep it secret.
    """
    found = F.when(F.col("text").rlike(ANY), F.struct(F.split("text", ANY, -1).alias("between"), F.regexp_extract_all("text", F.lit(ANY), F.lit(0)).alias("matches")))
    held = docs.select("doc_id", "text", F.explode(F.array(found)).alias("f"))
    held = held.select("doc_id", "text", "f", F.explode(F.array(F.transform("f.matches", lambda m: pseudonym(m, key)))).alias("new"))
    parts = F.zip_with("f.between", F.concat(F.transform("new", lambda n: n["text"]), F.array(F.lit(""))), lambda a, b: F.concat(a, b))
    kinds = F.coalesce(F.flatten(F.transform("new", lambda n: F.array_repeat(F.coalesce(n["kind"], F.lit("")), n["n"]))), F.array().cast("array<string>"))
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in PATTERNS]
    return held.select("doc_id", F.when(F.col("f").isNull(), F.col("text")).otherwise(F.array_join(parts, "")).alias("text"), *counts)
