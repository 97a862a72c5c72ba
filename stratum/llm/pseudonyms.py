"""Format-preserving pseudonyms for personal data in texts.

A value that passes its validation is replaced by another valid value of the
same format, chosen by a keyed Feistel permutation of all values of that
format. Equal values get equal pseudonyms in every document, different values
get different ones, and the holder of the key can reverse them.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from bisect import bisect
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROUNDS = 8
_KEPT_PSEUDONYMS = 200_000
# Characters that are permuted as one number; longer codes change piece by piece.
_CODE_PIECE = 256

_FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
_DAYS = datetime.date(2100, 1, 1).toordinal() - _FIRST_DAY

_DIGIT = re.compile(r"\d")
_CARD = re.compile(r"(?<!\d)(?:\d{13,19}|\d{4}(?:([ -])\d{4})(?:\1\d{4}){1,2}(?:\1\d{1,4})?|\d{4}([ -])\d{6}\2\d{5})(?!\d)")
_ADDRESS = re.compile(r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)")
_DATE = re.compile(r"(?<![\d./-])(?:(\d{4})-(\d\d)-(\d\d)|(\d\d)([./])(\d\d)\5(\d{4}))(?![\d]|[./-]\d)")
_PHONE = re.compile(r"(?<![\w.])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?![\w]|[.-]\d)")
# A whole run of name characters, an address only with the second part: a long
# word is passed over once and not tried again from each of its characters.
_MAIL = re.compile(r"[\w.%+-]+(@(?:[\w-]+\.)+[^\W\d_]{2,})?")
# An assigned secret: a name for one, then = or :, then 16 characters or more.
_SECRET = re.compile(r"[=:]\s*[\"']?([A-Za-z0-9_+/-]{16,})")
_SECRET_NAME = re.compile(r"(?:token|secret|key|passw(?:or)?d|pwd)[\"']?\s*$", re.IGNORECASE)


class FeistelPermutation:
    """A keyed permutation of the tuples of digits below given radices."""

    def __init__(self, key: str):
        self._key = hashlib.blake2b(key.encode()).digest()

    def _round(self, number: int, other: int, tweak: bytes) -> int:
        data = tweak + number.to_bytes(1, "big") + other.to_bytes(other.bit_length() // 8 + 1, "big")
        return int.from_bytes(hashlib.blake2b(data, key=self._key).digest(), "big")

    def permute(self, digits: Sequence[int], radices: Sequence[int], inverse: bool = False) -> list[int]:
        """The image of ``digits``, or with ``inverse`` its preimage."""
        half = (len(digits) + 1) // 2
        tweak = repr(tuple(radices)).encode()
        parts, sizes = [], []
        for own, limits in ((digits[:half], radices[:half]), (digits[half:], radices[half:])):
            value = size = 0
            size = 1
            for digit, radix in zip(own, limits):
                value, size = value * radix + digit, size * radix
            parts.append(value)
            sizes.append(size)
        for number in reversed(range(_ROUNDS)) if inverse else range(_ROUNDS):
            side = number % 2
            shift = self._round(number, parts[1 - side], tweak)
            parts[side] = (parts[side] - shift if inverse else parts[side] + shift) % sizes[side]
        image = []
        for value, limits in zip(reversed(parts), (radices[half:], radices[:half])):
            for radix in reversed(limits):
                value, digit = divmod(value, radix)
                image.append(digit)
        return image[::-1]

    def number(self, value: int, size: int, inverse: bool = False) -> int:
        """The image of ``value`` among the numbers below ``size``: permuted
        within the next power of two until it falls below (cycle walking)."""
        bits = max(2, (size - 1).bit_length())
        while True:
            image = self.permute([value >> i & 1 for i in range(bits)], [2] * bits, inverse)
            value = sum(bit << i for i, bit in enumerate(image))
            if value < size:
                return value


def _check_digit(digits: Sequence[int]) -> int:
    """The Luhn digit that completes ``digits``."""
    doubled = [sum(divmod(2 * d, 10)) if i % 2 == 0 else d for i, d in enumerate(reversed(digits))]
    return -sum(doubled) % 10


def _refilled(pattern: str, digits: Sequence[int]) -> str:
    left = iter(digits)
    return "".join(str(next(left)) if c.isdigit() else c for c in pattern)


class Pseudonymizer:
    """Finds personal data in a text and replaces each value."""

    def __init__(self, key: str):
        self.key = key
        self._known: dict[tuple[str, str, bool], str | None] = {}
        self._permutation = FeistelPermutation(key)

    def __getstate__(self) -> dict:
        return {"key": self.key}

    def __setstate__(self, state: dict) -> None:
        self.__init__(state["key"])

    def card(self, value: str, inverse: bool) -> str | None:
        digits = [int(c) for c in value if c.isdecimal()]
        if _check_digit(digits[:-1]) != digits[-1] or not any(digits):
            return None
        image = self._permutation.permute(digits[:-1], [10] * (len(digits) - 1), inverse)
        return _refilled(value, [*image, _check_digit(image)])

    def address(self, value: str, inverse: bool) -> str | None:
        parts = [int(p) for p in value.split(".")]
        if max(parts) > 255 or value != ".".join(map(str, parts)):
            return None
        return ".".join(map(str, self._permutation.permute(parts, [256] * 4, inverse)))

    def date(self, value: str, inverse: bool) -> str | None:
        parts = re.split(r"[./-]", value)
        year_first = len(parts[0]) == 4
        try:
            day = datetime.date(*map(int, parts if year_first else reversed(parts))).toordinal() - _FIRST_DAY
        except ValueError:
            return None
        if not 0 <= day < _DAYS:
            return None
        image = datetime.date.fromordinal(_FIRST_DAY + self._permutation.number(day, _DAYS, inverse))
        return image.strftime("%Y-%m-%d" if year_first else f"%d{value[2]}%m{value[2]}%Y")

    def phone(self, value: str, inverse: bool) -> str | None:
        digits = [int(c) for c in value if c.isdecimal()]
        if not 8 <= len(digits) <= 15:
            return None
        # The country code stays.
        kept = len(re.match(r"\+?(\d*)", value)[1]) if re.match(r"\+\d{1,3}[ .(-]", value) else 0
        return _refilled(value, digits[:kept] + self._permutation.permute(digits[kept:], [10] * (len(digits) - kept), inverse))

    def code(self, value: str, inverse: bool) -> str | None:
        """Letters and digits change within their kind, all else stays."""
        kinds = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
        spots = [(i, kind) for i, c in enumerate(value) for kind in kinds if c in kind]
        if not spots:
            return None
        changed = list(value)
        for first in range(0, len(spots), _CODE_PIECE):
            piece = spots[first : first + _CODE_PIECE]
            image = self._permutation.permute([k.index(value[i]) for i, k in piece], [len(k) for _, k in piece], inverse)
            for (i, kind), digit in zip(piece, image):
                changed[i] = kind[digit]
        return "".join(changed)

    def mail(self, value: str, inverse: bool) -> str | None:
        """The top-level domain stays."""
        name, dot, top = value.rpartition(".")
        changed = self.code(name, inverse)
        return changed and changed + dot + top

    def replace(self, text: str, inverse: bool = False) -> tuple[str, list[str]]:
        """The text with pseudonyms, and the kind of each value replaced."""
        found: list[tuple[int, int, str, str]] = []

        def look(kind: str, start: int, value: str, method: Callable[[str, bool], str | None]) -> None:
            if len(self._known) > _KEPT_PSEUDONYMS:
                self._known.clear()
            place = (kind, value, inverse)
            if place not in self._known:
                self._known[place] = method(value, inverse)
            if self._known[place] is not None:
                found.append((start, start + len(value), kind, self._known[place]))

        if "@" in text:
            for m in _MAIL.finditer(text):
                if m[1]:
                    look("mail", m.start(), m[0], self.mail)
        for m in _SECRET.finditer(text) if "=" in text or ":" in text else ():
            if _SECRET_NAME.search(text, max(0, m.start() - 20), m.start()):
                look("secret", m.start(1), m[1], self.code)
        numbers = _DIGIT.search(text)
        for kind, pattern, method in (
            ("card", _CARD, self.card), ("address", _ADDRESS, self.address), ("date", _DATE, self.date), ("phone", _PHONE, self.phone),
        ):
            for m in pattern.finditer(text) if numbers else ():
                look(kind, m.start(), m[0], method)
        parts, kinds, end = [], [], 0
        # Where two values overlap, the earlier kind in the order above wins.
        taken: list[tuple[int, int, str, str]] = []
        for value in found:
            at = bisect(taken, value)
            if (at == 0 or taken[at - 1][1] <= value[0]) and (at == len(taken) or value[1] <= taken[at][0]):
                taken.insert(at, value)
        for start, stop, kind, pseudonym in taken:
            parts += [text[end:start], pseudonym]
            kinds.append(kind)
            end = stop
        return "".join([*parts, text[end:]]), kinds


def pseudonymize(docs: DataFrame, text: str, key: str) -> DataFrame:
    """``docs`` with ``text`` pseudonymised and ``replaced``, the kinds of the
    values in order: card (Luhn digit), address (IPv4), date (1900 to 2099),
    phone, mail and secret. Numbers that fail their validation stay. An absent
    text stays absent and has an empty list."""
    names = docs.sparkSession.sparkContext.broadcast(Pseudonymizer(key))

    @F.arrow_udf("text string, replaced array<string>")
    def replace(texts: pa.Array) -> pa.Array:
        rows = [(None, []) if t is None else names.value.replace(t) for t in (v.as_py() for v in texts)]
        return pa.StructArray.from_arrays(
            [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.list_(pa.string()))], ["text", "replaced"]
        )

    return docs.withColumn("_named", replace(text)).withColumn(text, F.col("_named.text")).withColumn(
        "replaced", F.col("_named.replaced")
    ).drop("_named")
