"""Finding personal data: patterns propose spans, check sums confirm them, context scores them.

Always reported: e-mail addresses, IP addresses whose parts fit a byte, card
numbers that pass the Luhn check, and international phone numbers. Looser
patterns (bank account numbers, social security numbers, local phone numbers)
are reported when a check sum or a nearby word lifts their score to
``LEAST_SCORE``. Every pattern takes time in proportion to the text, also on long
runs of digits or letters.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from airwaves.llm.documents import map_texts
from airwaves.llm.spans import SPANS, to_arrow

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn", "local_phone")
LEAST_SCORE = 0.6
#: Characters before a span in which a context word counts.
NEAR = 48
#: A proposed span's score before its context is read, and the words that raise it by 0.3.
SCORES = {
    "email": (0.7, r"mail|contact|write"),
    "ip": (0.6, r"\bip\b|address|host|server"),
    "card": (0.7, r"card|visa|credit|payment|karte|carte|tarjeta"),
    "phone": (0.6, r"phone|tel|call|fax|mobile|ruf"),
    "iban": (0.7, r"iban|account|bank|konto|compte|cuenta"),
    "ssn": (0.4, r"ssn|social security"),
    "local_phone": (0.4, r"phone|tel|call|fax|mobile|ruf"),
}
_CONTEXT = {kind: re.compile(words, re.IGNORECASE) for kind, (_, words) in SCORES.items()}

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_MAILBOX = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
# A pattern finds its first character fast; only then it looks at the character before.
_IP = re.compile(r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
_SSN = re.compile(r"[0-9](?<![0-9A-Za-z-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])")
_LOCAL_PHONE = re.compile(r"[(0-9](?<![0-9A-Za-z+(.-].)(?:(?<=\()[0-9]{3}\) ?|(?<=[0-9])[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z-])")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def passes_mod97(account: str) -> bool:
    """The check of international bank account numbers (letters count from A = 10)."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str):
    # From each "@": its domain to the right, then its mailbox to the left, up to the last match.
    free = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _MAILBOX:
            start -= 1
        if start < m.start():
            free = m.end()
            yield start, free


def _ips(text: str):
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            yield m.span()


def _cards(text: str):
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _NOT_DIGITS.sub("", m[0])) <= 19 and passes_luhn(digits):
            yield m.span()


def _phones(text: str):
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
            yield m.span()


def _ibans(text: str):
    for m in _IBAN.finditer(text):
        account = m[0]
        while len(account.replace(" ", "")) >= 15:  # a following short word may look like the last group
            if passes_mod97(account.replace(" ", "")):
                yield m.start(), m.start() + len(account)
                break
            account = account.rpartition(" ")[0]


_FINDERS = {
    "email": _emails,
    "ip": _ips,
    "card": _cards,
    "phone": _phones,
    "iban": _ibans,
    "ssn": lambda text: (m.span() for m in _SSN.finditer(text)),
    "local_phone": lambda text: (m.span() for m in _LOCAL_PHONE.finditer(text)),
}


def personal_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of all personal data in ``text``, by start, then as in ``KINDS``."""
    found: list[tuple[int, int, str, int, float]] = []
    taken = bytearray(len(text))  # 1 at every character of a span found so far
    for order, kind in enumerate(KINDS):
        for start, end in _FINDERS[kind](text):
            if kind not in BASE_KINDS and taken.find(1, start, end) >= 0:
                continue  # part of what a stricter pattern has
            score = SCORES[kind][0] + 0.3 * bool(_CONTEXT[kind].search(text, max(0, start - NEAR), start))
            if kind in BASE_KINDS or score >= LEAST_SCORE:
                found.append((start, order, kind, end, round(score, 2)))
                taken[start:end] = b"\1" * (end - start)
    return [(kind, start, end, score) for start, _, kind, end, score in sorted(found)]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, score) for every row of ``docs``.

    Null and empty texts have no spans. Repeated rows give repeated results; an empty
    table gives none. Positions are code points, ends exclusive.
    """
    return map_texts(docs, [StructField("spans", SPANS)], lambda texts: [to_arrow([personal_spans(t) for t in texts])])
