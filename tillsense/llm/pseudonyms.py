"""Personal data replaced by pseudonyms of the same format.

Card numbers, bank accounts, insurance and phone numbers, network addresses, dates, mail
addresses and access keys are found by pattern and checked: a card number
must have a valid check digit, a date must exist. Each kind's valid values
are numbered from 0, and a keyed permutation (a Feistel network over that
range) gives the value that takes the old one's place. Equal values so get
equal pseudonyms in every document and every run with the same key,
different values get different ones, and nobody without the key can tell
which stood there.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from bisect import bisect
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from tillsense.llm.columns import with_columns

ROUNDS = 8


class Permutation:
    """Keyed permutations of the whole numbers below any size."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def __call__(self, value: int, size: int, kind: str) -> int:
        """The number below ``size`` that takes the place of ``value``.

        The network permutes the next larger even power of two; a result
        outside the range is permuted again until it falls inside.
        """
        half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
        mask, width = (1 << half) - 1, (half + 7) // 8
        tweak = f"{kind}:{size}:".encode()
        while True:
            left, right = value >> half, value & mask
            for k in range(ROUNDS):
                digest = hashlib.blake2b(tweak + bytes([k]) + right.to_bytes(width, "big"), key=self.key, digest_size=max(width, 8)).digest()
                left, right = right, left ^ int.from_bytes(digest, "big") & mask
            value = left << half | right
            if value < size:
                return value


def luhn_digit(digits: str) -> str:
    """The check digit that follows ``digits`` in a card number."""
    total = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _digits(permute: Permutation, digits: str, kind: str) -> str:
    return str(permute(int(digits), 10 ** len(digits), kind)).zfill(len(digits)) if digits else ""


def _refill(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order."""
    new = iter(digits)
    return re.sub(r"[0-9]", lambda _: next(new), shape)


def _card(found: str, permute: Permutation) -> str | None:
    digits = re.sub(r"[^0-9]", "", found)
    if luhn_digit(digits[:-1]) != digits[-1] or not digits.strip("0"):
        return None
    body = _digits(permute, digits[:-1], "card")
    return _refill(found, body + luhn_digit(body))


def _iban_check(country: str, account: str) -> int:
    return 98 - int("".join(str(int(c, 36)) for c in f"{account}{country}00")) % 97


def _iban(found: str, permute: Permutation) -> str | None:
    plain = found.replace(" ", "")
    country, check, account = plain[:2], plain[2:4], plain[4:]
    if not 11 <= len(account) <= 30 or _iban_check(country, account) != int(check):
        return None
    account = _characters(account, permute, "account")
    new = iter(f"{country}{_iban_check(country, account):02d}{account}")
    return "".join(" " if c == " " else next(new) for c in found)


def _phone(found: str, permute: Permutation) -> str | None:
    """All digits but the country code change; numbers that start with 0 stay among themselves."""
    digits = re.sub(r"[^0-9]", "", found)
    lead = len(re.match(r"\+?([0-9]*)", found)[1]) if found[0] == "+" else 0
    lead = min(lead, 3) if lead < len(digits) else 2
    body = digits[lead:]
    if not 7 <= len(digits) <= 15 or len(body) < 4:
        return None
    new = permute(int(body), 10 ** len(body), f"phone{digits[:lead]}")
    while (body[0] == "0") != (new < 10 ** (len(body) - 1)):
        new = permute(new, 10 ** len(body), f"phone{digits[:lead]}")
    return _refill(found, digits[:lead] + str(new).zfill(len(body)))


def _insurance(found: str, permute: Permutation) -> str | None:
    """Insurance numbers of three, two and four digits; no group may be all zeros."""

    def valid(digits: str) -> bool:
        return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"

    digits = found.replace("-", "")
    if not valid(digits):
        return None
    digits = _digits(permute, digits, "insurance")
    while not valid(digits):
        digits = _digits(permute, digits, "insurance")
    return _refill(found, digits)


def _address(found: str, permute: Permutation) -> str | None:
    parts = [int(x) for x in found.split(".")]
    if max(parts) > 255:
        return None
    new = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, "address")
    return ".".join(map(str, new.to_bytes(4, "big")))


#: Dates from 1900 to 2099 stay among each other.
_FIRST_DAY = dt.date(1900, 1, 1).toordinal()
_DAYS = dt.date(2100, 1, 1).toordinal() - _FIRST_DAY


def _date(found: str, permute: Permutation) -> str | None:
    year_first = found[4] in "-/."
    mark = found[4] if year_first else re.search(r"[^0-9]", found)[0]
    for order in [f"%Y{mark}%m{mark}%d"] if year_first else [f"%d{mark}%m{mark}%Y", f"%m{mark}%d{mark}%Y"]:
        try:
            day = dt.datetime.strptime(found, order).date()
            break
        except ValueError:
            continue
    else:
        return None
    place = day.toordinal() - _FIRST_DAY
    if not 0 <= place < _DAYS:
        return None
    new = dt.date.fromordinal(_FIRST_DAY + permute(place, _DAYS, "date"))
    while order.startswith("%m") and new.day <= 12:  # would be read day first, as another date's pseudonym
        new = dt.date.fromordinal(_FIRST_DAY + permute(new.toordinal() - _FIRST_DAY, _DAYS, "date"))
    width = 2 if year_first or len(found) == 10 else 1
    return order.replace("%Y", f"{new.year}").replace("%m", f"{new.month:0{width}d}").replace("%d", f"{new.day:0{width}d}")


def _characters(found: str, permute: Permutation, kind: str) -> str:
    """Letters become letters of their case, and digits digits; the rest stays."""
    sets = [next((s for s in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ") if c in s), "") for c in found]
    value, size = 0, 1
    for c, letters in zip(found, sets, strict=True):
        if letters:
            value, size = value * len(letters) + letters.index(c), size * len(letters)
    value, out = permute(value, size, kind + re.sub(r"[0-9]", "9", found) * (size < 2)), []
    for c, letters in zip(reversed(found), reversed(sets), strict=True):
        if letters:
            value, k = divmod(value, len(letters))
            c = letters[k]
        out.append(c)
    return "".join(reversed(out))


def _mail(found: str, permute: Permutation) -> str:
    """The name and the host change; the ending, such as .com, stays."""
    host, _, ending = found.rpartition(".")
    return f"{_characters(host, permute, 'mail')}.{ending}"


def _phrase(found: str, permute: Permutation) -> str:
    return _characters(found, permute, "secret")


def _secret(found: str, permute: Permutation) -> str | None:
    if not re.search(r"[0-9]", found):
        return None
    if re.fullmatch(r"[0-9a-f]+", found):
        return f"{permute(int(found, 16), 16 ** len(found), 'secret'):0{len(found)}x}"
    return _characters(found, permute, "secret")


#: Each kind's pattern and what gives its pseudonym, or None for a value that isn't valid. Earlier kinds win.
KINDS: dict[str, tuple[str, Callable[[str, Permutation], str | None]]] = {
    "secret": (r"(?i:token|key|secret|password|passwd|pwd)[\"']?\s{0,3}[=:]\s{0,3}[\"']?(?P<secret_value>[A-Za-z0-9_+/.\-]{8,})", _secret),
    "password": (r"(?i:password|passwd|pwd)(?:[\"']?\s?[=:]\s?[\"']|=)(?P<password_value>[A-Za-z_+/.\-]{8,})", _phrase),
    "mail": (r"(?<![\w.+%-])[A-Za-z0-9][\w.+%-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}", _mail),
    "iban": (r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)", _iban),
    "insurance": (r"(?<![\w.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])", _insurance),
    "address": (r"(?<![\w.])(?<![Vv]ersion )(?<![Rr]elease )(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\w|\.[0-9])", _address),
    "date": (r"(?<![\w./-])(?:[0-9]{4}(?P<mark>[-/.])[0-9]{2}(?P=mark)[0-9]{2}|[0-9]{1,2}(?P<mark2>[-/.])[0-9]{1,2}(?P=mark2)[0-9]{4})(?=[Tt_][0-9]{2}|[Zz]?(?![\w/-]))", _date),
    "card": (r"(?<!\w)(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}(?:[ -][0-9]{1,3})?|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?!\w)", _card),
    "phone": (r"(?<!\w)(?:\+[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\)[ .-]?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,3}(?!\w)|(?<!\w)\+[0-9]{1,3}(?:[ .-]?[0-9]{2,5}){2,5}(?!\w)|(?<![\w.-])[0-9]{3}(?P<gap>[ .-])[0-9]{3}(?P=gap)[0-9]{4}(?![\w-]| [0-9])|(?<![\w.-])(?<![0-9] )0[1-9][0-9]{1,3}[ /-][0-9]{5,8}(?![\w-]| [0-9])", _phone),
}
#: Characters of which a value of these kinds needs one.
MARKS = {"secret": "=:", "password": "=:", "insurance": "-", "mail": "@", "address": ".", "phone": "(+-. /"}
#: Text without any of these holds no value of any kind.
_HINT = re.compile(r"[0-9@=:]")


@lru_cache(maxsize=1)
def _patterns() -> list[tuple[str, re.Pattern]]:
    return [(kind, re.compile(pattern)) for kind, (pattern, _) in KINDS.items()]


def pseudonymise(text: str, permute: Permutation) -> tuple[str, dict[str, int]]:
    """``text`` with its personal data replaced, and how many values of each kind were."""
    counts: dict[str, int] = {}
    if not _HINT.search(text):
        return text, counts
    taken: list[tuple[int, int, str]] = []  # in text order, so only the neighbours of a place can overlap it
    for kind, pattern in _patterns():
        if not any(mark in text for mark in MARKS.get(kind, ("",))):
            continue
        for m in pattern.finditer(text):
            group = f"{kind}_value" if kind in ("secret", "password") else 0
            a, b = m.span(group)
            k = bisect(taken, (a, b))
            if k and taken[k - 1][1] > a or k < len(taken) and taken[k][0] < b:
                continue
            new = KINDS[kind][1](m[group], permute)
            if new is not None:
                taken.insert(k, (a, b, new))
                counts[kind] = counts.get(kind, 0) + 1
    out, at = [], 0
    for a, b, new in taken:
        out += text[at:a], new
        at = b
    return "".join(out) + text[at:], counts


def with_pseudonyms(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced under ``key``.

    Adds ``replaced``, the number of values replaced by kind. Null texts stay
    null, and texts without personal data stay as they are.
    """
    permute = Permutation(key)

    def replace(part: pa.RecordBatch) -> list[pa.Array]:
        texts, counts = [], []
        for value in part.column("text"):
            text, found = pseudonymise(value.as_py(), permute) if value.is_valid else (None, {})
            texts.append(text)
            counts.append(list(found.items()))
        return [pa.array(texts, pa.string()), pa.array(counts, pa.map_(pa.string(), pa.int32()))]

    return with_columns(docs, "text string, replaced map<string, int>", replace).select(*[c for c in docs.columns if c.lower() != "replaced"], "replaced")
