"""Format-preserving pseudonyms for personal data in texts.

Addresses, numbers and dates that pass the checks of their kind are replaced by
others of the same form: a keyed Feistel network permutes all values of a format
among themselves.  Equal values get equal pseudonyms in every document, so what
was linked stays linked, and nothing can be traced back without the key.
"""

from __future__ import annotations

import datetime
import hashlib
import math
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()

# One alternative per kind. Lookarounds keep matches off the inside of longer words and numbers.
PATTERN = re.compile(r"""
    (?P<email>(?<![\w.%+-])[\w.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![\w-]))
  | (?P<date>(?<![\w./-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4})(?![\w/-]|\.\d))
  | (?P<ip>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d))
  | (?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))
  | (?P<phone>(?<![\w+])\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\w)
      |(?<![\w+])\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d{2,4}){2,5}(?!\w)
      |(?<![\w(])\(\d{3}\)[ ]?\d{3}[ .-]\d{4}(?!\w)|(?<![\w.-])\d{3}([.-])\d{3}\6\d{4}(?![\w-]))
  | (?P<card>(?<![\w-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-]))
  | (?P<iban>(?<!\w)[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?(?!\w))
  | (?P<secret>(?<!\w)(?:AKIA|ASIA)[A-Z0-9]{16}(?!\w)
      |(?i:password)["']?[ \t]*[=:][ \t]*["']?[^\s"']{6,128}
      |(?i:token)["']?[ \t]*[=:][ \t]*["']?[^\s"']{16,128})
""", re.VERBOSE)
LABEL = re.compile(r"""(?i:password|token)["']?[ \t]*[=:][ \t]*["']?""")
# Texts without any of these hold nothing that the pattern could find.
HINT = r"""@|[0-9][0-9 .()/-]{5,}[0-9]|(?i:password|token)["']?[ \t]*[=:]|A[KS]IA|[A-Z]{2}[0-9]{2}"""


def permute(value: int, size: int, key: bytes, format_: str) -> int:
    """The pseudonym of ``value`` among the numbers below ``size``: a bijection for every key and format."""
    left_size = math.isqrt(size - 1) + 1
    right_size = -(-size // left_size)

    def mix(half: int, number: int, most: int) -> int:
        digest = hashlib.blake2b(f"{format_}|{size}|{number}|{half}".encode(), key=key, digest_size=32)
        return int.from_bytes(digest.digest(), "big") % most

    while True:
        left, right = divmod(value, right_size)
        for number in range(0, ROUNDS, 2):
            left = (left + mix(right, number, left_size)) % left_size
            right = (right + mix(left, number + 1, right_size)) % right_size
        value = left * right_size + right
        if value < size:  # else walk on along the cycle, back into the format
            return value


def permute_characters(text: str, key: bytes, kind: str) -> str:
    """Digits become digits and ASCII letters become letters of the same case; all else stays."""
    value, size, form = 0, 1, ""
    for c in text:
        base = 10 if "0" <= c <= "9" else 26 if c.isascii() and c.isalpha() else 1
        form += {10: "9", 26: "a", 1: "-"}[base]
        if base > 1:
            value, size = value * base + (int(c) if base == 10 else ord(c.lower()) - 97), size * base
    if size == 1:
        return text
    form = form.replace("-", "")
    value = permute(value, size, key, kind + form)
    out = []
    for c in reversed(text):
        if "0" <= c <= "9":
            value, digit = divmod(value, 10)
            c = str(digit)
        elif c.isascii() and c.isalpha():
            value, letter = divmod(value, 26)
            c = chr(letter + (65 if c.isupper() else 97))
        out.append(c)
    return "".join(reversed(out))


def luhn(digits: str) -> int:
    """Check sum of a card number; 0 (modulo 10) where it is valid."""
    return sum(int(d) if n % 2 == 0 else sum(divmod(2 * int(d), 10)) for n, d in enumerate(reversed(digits))) % 10


def iban_rest(text: str) -> int:
    compact = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97


def refill(form: str, digits: str) -> str:
    """``form`` with its digits replaced by ``digits``."""
    left = iter(digits)
    return "".join(next(left) if "0" <= c <= "9" else c for c in form)


def _email(text: str, key: bytes) -> str:
    name, _, top = text.rpartition(".")
    return f"{permute_characters(name, key, 'email')}.{top}"


def _date(text: str, key: bytes) -> str | None:
    parts = re.findall(r"\d+", text)
    year_first = len(parts[0]) == 4
    year, month, day = parts if year_first else parts[::-1]
    swapped = int(month) > 12 and text[-5] == "/"  # month before day
    try:
        found = datetime.date(int(year), *map(int, (day, month) if swapped else (month, day))).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= found <= LAST_DAY:
        return None
    new = datetime.date.fromordinal(FIRST_DAY + permute(found - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date"))
    if year_first:
        return new.isoformat()
    return "{:02}{}{:02}{}{:04}".format(*((new.month, text[-5], new.day) if swapped else
                                          (new.day, text[-5], new.month)), text[-5], new.year)


def _ip(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip").to_bytes(4, "big")))


def _ssn(text: str, key: bytes) -> str | None:
    if text[:3] in ("000", "666") or text[0] == "9" or text[4:6] == "00" or text[7:] == "0000":
        return None
    return permute_characters(text, key, "ssn")


def _phone(text: str, key: bytes) -> str | None:
    """The country code stays."""
    if not 8 <= sum("0" <= c <= "9" for c in text) <= 15:
        return None
    code = re.match(r"\+\d{1,3}(?=\D)|\+?", text)[0]
    return code + permute_characters(text[len(code):], key, "phone")


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if luhn(digits) or not int(digits):
        return None
    body = permute_characters(digits[:-1], key, "card")
    return refill(text, body + str((10 - luhn(body + "0")) % 10))


def _iban(text: str, key: bytes) -> str | None:
    if iban_rest(text) != 1:
        return None
    body = permute_characters(text[4:], key, "iban")
    return f"{text[:2]}{98 - iban_rest(text[:2] + '00' + body):02}{body}"


def _secret(text: str, key: bytes) -> str:
    """The label stays; a labelled value of another kind gets the pseudonym that it has elsewhere."""
    if label := LABEL.match(text):
        value = text[label.end():]
        other = PATTERN.fullmatch(value)
        return label[0] + (other and KINDS[other.lastgroup](value, key) or permute_characters(value, key, "secret"))
    head = 4 if text.startswith(("AKIA", "ASIA")) else 0
    return text[:head] + permute_characters(text[head:], key, "secret")


KINDS: dict[str, Callable[[str, bytes], str | None]] = {
    "email": _email, "date": _date, "ip": _ip, "ssn": _ssn, "phone": _phone, "card": _card, "iban": _iban,
    "secret": _secret}


def pseudonymize(text: str, key: bytes) -> tuple[str, int]:
    """``text`` with all personal data replaced, and how many values were."""
    count = 0

    def swap(match: re.Match) -> str:
        nonlocal count
        new = KINDS[match.lastgroup](match[0], key)
        if new is None:
            return match[0]
        count += 1
        return new

    return PATTERN.sub(swap, text), count


def pseudonymized(text: Column, key: str) -> Column:
    """Struct ``text``, ``n_replaced`` for a text column; null texts stay null, texts without finds unchanged."""
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()

    @F.arrow_udf("struct<text: string, n_replaced: int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            batch = batch.cast(pa.string())
            likely = pc.fill_null(pc.match_substring_regex(batch, HINT), False)
            found = [pseudonymize(t, secret) for t in batch.filter(likely).to_pylist()]
            texts = pc.replace_with_mask(batch, likely, pa.array([t for t, _ in found], pa.string()))
            counts = pc.replace_with_mask(pa.array([0] * len(batch), pa.int32()), likely,
                                          pa.array([n for _, n in found], pa.int32()))
            yield pa.StructArray.from_arrays([texts, counts], ["text", "n_replaced"])

    return run(text)
