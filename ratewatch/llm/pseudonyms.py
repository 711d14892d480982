"""Format-preserving pseudonyms for personal data.

Each value that passes its check (card numbers by their check digit, dates by the calendar,
addresses by their range, ...) is swapped for another of the same form by a permutation that a
secret key picks. The permutation is a Feistel network over exactly the values of that form, so
equal values stay equal across documents, different ones stay different, and whoever has the key
can reverse it. No value is its own pseudonym.
"""

from __future__ import annotations

import bisect
import datetime
import hashlib
import math
import re
import secrets
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ratewatch.llm import words as w
from ratewatch.llm.columns import column

KEY_SETTING = "spark.ratewatch.pseudonymKey"
_ROUNDS = 10
_FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
_DAYS = datetime.date(2100, 1, 1).toordinal() - _FIRST_DAY
#: Days after the 12th of a month: their dates can be read in one order only.
_LATE_DAYS = [d for d in range(_DAYS) if datetime.date.fromordinal(d + _FIRST_DAY).day > 12]
#: Characters that stand for each other. Letters outside these stay as they are.
_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ")
_HEX_ALPHABETS = ("0123456789", "abcdef")


class Permutation:
    """A keyed permutation of 0 .. size-1 for each kind and size."""

    def __init__(self, key: bytes):
        self._key = hashlib.blake2b(key, digest_size=32).digest()

    def _mix(self, label: bytes, step: int, value: int, modulus: int) -> int:
        data = label + bytes([step]) + value.to_bytes(value.bit_length() // 8 + 1, "big")
        wide = -(-modulus.bit_length() // 8) + 8  # 64 bits to spare, so that no value is likelier
        out = hashlib.shake_128(self._key + data).digest(wide)
        return int.from_bytes(out, "big") % modulus

    def _network(self, label: bytes, value: int, size: int, forward: bool) -> int:
        """The network works on pairs (below ``left``, below ``right``); as there may be a few
        more pairs than values, it is repeated until the result is a value."""
        left = math.isqrt(size - 1) + 1
        right = -(-size // left)
        while True:
            a, b = divmod(value, right)
            for step in range(_ROUNDS) if forward else reversed(range(_ROUNDS)):
                sign = 1 if forward else -1
                if step % 2:
                    b = (b + sign * self._mix(label, step, a, right)) % right
                else:
                    a = (a + sign * self._mix(label, step, b, left)) % left
            value = a * right + b
            if value < size:
                return value

    def move(self, kind: str, value: int, size: int) -> int:
        """Another value below ``size`` (the same one only if there is no other)."""
        label = f"{kind}:{size}:".encode()
        there = self._network(label, value, size, True)
        return self._network(label, (there + 1) % size, size, False)

    def respell(self, kind: str, text: str, alphabets: tuple[str, ...] = _ALPHABETS) -> str:
        """``text`` with its letters and digits moved within their alphabets, case kept."""
        places = [(i, next((a for a in alphabets if c.lower() in a), "")) for i, c in enumerate(text)]
        places = [(i, a) for i, a in places if a]
        value, size = 0, 1
        for i, alphabet in places:
            value = value * len(alphabet) + alphabet.index(text[i].lower())
            size *= len(alphabet)
        if size == 1:
            return text
        value, out = self.move(kind, value, size), list(text)
        for i, alphabet in reversed(places):
            value, at = divmod(value, len(alphabet))
            out[i] = alphabet[at].upper() if text[i].isupper() else alphabet[at]
        return "".join(out)


def check_digit(digits: str) -> str:
    """The digit that makes ``digits`` and it a valid card number (Luhn)."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        doubled = int(d) * 2 if i % 2 == 0 else int(d)
        total += doubled - 9 if doubled > 9 else doubled
    return str(-total % 10)


def _refill(pattern: str, digits: str) -> str:
    """``pattern`` with its digits replaced, one after another."""
    left = iter(digits)
    return re.sub(r"\d", lambda _: next(left), pattern)


def _card(p: Permutation, m: re.Match) -> str | None:
    """The first digit stays: payment cards start with 2 to 6, so other long numbers are none."""
    digits = re.sub(r"\D", "", m[0])
    if digits[0] not in "23456" or check_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None if m[0].isdigit() else m[0]  # groups of a long number are no phone number either
    body = digits[0] + p.respell("card", digits[1:-1])
    return _refill(m[0], body + check_digit(body))


def _account_check(country: str, account: str) -> str:
    """The two check digits of an IBAN."""
    number = "".join(str(int(c, 36)) for c in account.replace(" ", "") + country)
    return f"{98 - int(number + '00') % 97:02}"


def _account(p: Permutation, m: re.Match) -> str:
    """An IBAN's country stays, its account moves and gets new check digits. Words in capitals behind
    it look like more of it, so the longest part that passes the check counts."""
    text = m[0]
    while len(text.replace(" ", "")) >= 15:
        country, account = text[:2], text[4:]
        if _account_check(country, account) == text[2:4]:
            new = p.respell("iban", account)
            return country + _account_check(country, new) + new + m[0][len(text):]
        text = text.rpartition(" ")[0]
    return m[0]


def _date(p: Permutation, m: re.Match) -> str | None:
    """Dates with slashes are read month first, others day first, and the other way round where that
    gives no date. The latter stay among days after the 12th, so that their pseudonyms are read in
    the same order and never equal one of the usual order."""
    parts = [int(x) for x in re.findall(r"\d+", m[0])]
    month_first, day_first = (2, 0, 1), (2, 1, 0)
    if len(m[0].split(m["sep"])[0]) == 4:
        orders = [(0, 1, 2)]
    else:
        orders = [month_first, day_first] if m["sep"] == "/" else [day_first, month_first]
    for order in orders:
        try:
            day = datetime.date(*(parts[i] for i in order)).toordinal() - _FIRST_DAY
            break
        except ValueError:
            continue
    else:
        return None
    if not 0 <= day < _DAYS:
        return None
    if order == orders[0]:
        day = p.move("date", day, _DAYS)
    else:
        day = _LATE_DAYS[p.move("late date", bisect.bisect_left(_LATE_DAYS, day), len(_LATE_DAYS))]
    new = datetime.date.fromordinal(day + _FIRST_DAY)
    out = ["", "", ""]
    short = 1 if min(map(len, m[0].split(m["sep"]))) == 1 else 2  # 1/5/1980
    for i, (value, size) in zip(order, ((new.year, 4), (new.month, short), (new.day, short))):
        out[i] = f"{value:0{size}}"
    return m["sep"].join(out)


def _address(p: Permutation, m: re.Match) -> str | None:
    parts = [int(x) for x in m[0].split(".")]
    if max(parts) > 255:
        return None
    value = p.move("ip", int.from_bytes(bytes(parts), "big"), 1 << 32)
    return ".".join(map(str, value.to_bytes(4, "big")))


def _social(p: Permutation, m: re.Match) -> str | None:
    def valid(text: str) -> bool:
        return text[:3] not in ("000", "666") and text[0] != "9" and text[4:6] != "00" and text[7:] != "0000"

    text = m[0]
    if not valid(text):
        return None
    text = p.respell("ssn", text)
    while not valid(text):
        text = p.respell("ssn", text)
    return text


def _phone(p: Permutation, m: re.Match) -> str:
    prefix = m["country"] or m["long"] or m["trunk"] or ""
    return prefix + p.respell("phone", m[0][len(prefix):])


def _email(p: Permutation, m: re.Match) -> str:
    return p.respell("email", m["user"]) + m["host"]


def _secret(p: Permutation, m: re.Match) -> str:
    hexadecimal = re.fullmatch(r"[0-9a-fA-F]+", m["secret"])
    return m["label"] + p.respell("secret", m["secret"], _HEX_ALPHABETS if hexadecimal else _ALPHABETS)


#: Phone numbers: with a country code, in any usual grouping; without one, only in groups that plain
#: numbers don't have. Which form a number has depends on its groups, which its pseudonym keeps.
_PHONE = r"""(?x) (?<!\w) (?:
    (?P<country> \+\d{1,3}[ .-]? (?:\(0\)[ ]?)? )
    (?: \(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}                               # (415) 555-2671
      | (?!\d{4}[.-]\d\d[.-]\d\d(?!\d) | \d\d[.-]\d\d[.-]\d{4}(?!\d))          # a date after an offset like +1
        (?: \d{1,3}(?:[ .-]?\d\d){3,4} | \(?\d(?:\)?[ .-]?\d){6,11} ) )         # 1 23 45 67 89, 98765 43210
  | (?<!\d[.-]) (?:
        (?P<long> 1[ .-] )? (?:\(\d{3}\)[ ]?|\d{3}[ .-]) \d{3}[ .-]\d{4}        # (415) 555-2671, 415-555-2671
      | \d{3}(?P<gap>[ -])\d\d(?P=gap)\d\d(?P=gap)\d\d                          # 612 34 56 78
      | (?P<trunk> \(?0 )
        (?: \d(?P<pair>[ .-]?)\d\d(?P=pair)\d\d(?P=pair)\d\d(?P=pair)\d\d        # 01 23 45 67 89
          | \d{1,4}\)?[ -]\d{3,4}[ -]?(?:\d{3,4}|\d\d[ -]\d\d)                   # 020 7946 0958, 044 668 18 00
          | \d{2,4}/[ ]?\d{6,8} )                                               # 0171/1234567
    ) (?![.-]\d)
) (?!\w)"""

_IBAN = r"(?<!\w)[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,4})?)(?!\w)"
_BOOK = r"(?i:\bISBN(?:-1[03])?:?\s*)\d[\d -]{8,15}[\dX](?!\w)"

#: Kind, pattern, and what gives the pseudonym: None leaves the value to later forms, and the value
#: itself keeps it from them. Of forms that overlap, the first in this order counts.
FORMS: list[tuple[str, str, Callable]] = [
    ("email", r"(?<![\w.+-])(?P<user>[\w.+-]{1,64})(?P<host>@[\w-]+(?:\.[\w-]+)+)", _email),
    ("secret", r"(?P<label>\b(?i:token|secret|password|api[_ -]?key)\b[\"']?\s*[=:]\s*[\"']?)(?P<secret>[\w-]{16,})", _secret),
    ("iban", _IBAN, _account),
    ("book", _BOOK, lambda p, m: m[0]),
    ("card", r"(?<!\w)(?:\d{13,19}|\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)", _card),
    ("phone", _PHONE, _phone),
    ("ip", r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)", _address),
    ("ssn", r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", _social),
    ("date", r"(?<![\w./-])\d{4}(?P<sep>[-/.])\d{2}(?P=sep)\d{2}(?=T\d\d:|(?![\w/-]|\.\d))", _date),
    ("date", r"(?<![\w./-])\d{1,2}(?P<sep>[-/.])\d{1,2}(?P=sep)\d{4}(?![\w/-]|\.\d)", _date),
]
_COMPILED = [(kind, re.compile(pattern), pseudonym) for kind, pattern, pseudonym in FORMS]


def replace_all(text: str, permutation: Permutation) -> tuple[str, list[str]]:
    """``text`` with pseudonyms, and the kind of each value that was replaced."""
    settled: list[tuple[int, int, str]] = []  # begin, end and new text, in order
    found: list[str] = []
    for kind, pattern, pseudonym in _COMPILED:
        for m in pattern.finditer(text):
            i = bisect.bisect_left(settled, (m.start(),))
            free = (i == 0 or settled[i - 1][1] <= m.start()) and (i == len(settled) or m.end() <= settled[i][0])
            new = pseudonym(permutation, m) if free else None
            if new is not None:
                settled.insert(i, (m.start(), m.end(), new))
                found += [kind] if new != m[0] else []
    out, at = [], 0
    for begin, end, new in settled:
        out += [text[at:begin], new]
        at = end
    return "".join([*out, text[at:]]), found


def session_key(spark: SparkSession) -> str:
    """The secret in the setting ``spark.ratewatch.pseudonymKey``; without it, a new random one,
    so that pseudonyms are linked within this run only and nobody can reverse them."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def pseudonymise(docs: DataFrame, key: str, text: str = "text", found: str = "replaced") -> DataFrame:
    """``docs`` with pseudonyms in its texts, and an array column ``found`` with the kind of each
    value replaced (a column of that name is replaced).

    Values that fail their check stay, as does all other text. A null text stays null, with
    nothing found. Repeated rows, and runs with the same key, get equal results."""
    candidates = np.zeros(256, bool)
    candidates[[*b"@0123456789=:"]] = True

    def replace(texts: pa.Array) -> pa.Array:
        permutation = Permutation(key.encode())

        def part(texts: pa.Array) -> pa.Array:
            data, offsets = w.text_bytes(texts)
            new, kinds = texts.to_pylist(), [[] for _ in range(len(texts))]
            for i in np.flatnonzero(w.totals(candidates[data], offsets)).tolist():
                new[i], kinds[i] = replace_all(new[i], permutation)
            return pa.StructArray.from_arrays([pa.array(new, pa.string()), pa.array(kinds, pa.list_(pa.string()))], ["text", "found"])

        return w.in_slices(texts, part)

    kind = StructType([StructField("text", StringType()), StructField("found", ArrayType(StringType()))])
    swapped = docs.select(F.struct(*[column(c) for c in docs.columns]).alias("row"), F.arrow_udf(replace, kind)(column(text)).alias("new"))
    kept = [F.col("new.text").alias(c) if c.lower() == text.lower() else F.col("row")[c].alias(c)
            for c in docs.columns if c.lower() != found.lower()]
    return swapped.select(*kept, F.col("new.found").alias(found))
