"""Personal data replaced by keyed surrogates of the same kind.

A surrogate is a keyed permutation of the entity's letters and digits within
their own classes, so it keeps script, case, length and punctuation. Equal
entities get equal surrogates in every document, however they are punctuated,
and different ones never collide, without any shared table. Listed names
change places within their list, which keeps script and gender. Email addresses
grow by a last label that no real address has.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
import secrets
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.names import FAMILY_FIRST, FAMILY_NAMES, GIVEN_NAMES, LINKS, TITLES

ENTITIES = "array<struct<start: int, length: int, kind: string, surrogate: string>>"

# Characters that stand in for each other: vowels, consonants and digits, then
# the letters of other scripts by their code ranges.
CLASSES = ["aeiou", "bcdfghjklmnpqrstvwxyz", "0123456789", "àáâãäåæèéêëìíîïòóôõöøùúûü", "çðñýþÿß",
           # A final sigma stays: it shares its capital with the other one.
           *("".join(map(chr, range(a, b + 1))).replace("ς", "") for a, b in (
               (0x3B1, 0x3C9), (0x430, 0x44F), (0x5D0, 0x5EA), (0x627, 0x63A), (0x905, 0x939),
               (0x3041, 0x3096), (0x30A1, 0x30FA), (0x4E00, 0x9FFF), (0xAC00, 0xD7A3)))]
HEX = "0123456789abcdef"
# Country codes of one and two digits; all others have three.
SHORT_CODES = ["1", "7", "20", "27", "30", "31", "32", "33", "34", "36", "39", "40", "41", "43", "44", "45", "46", "47", "48",
               "49", "51", "52", "53", "54", "55", "56", "57", "58", "60", "61", "62", "63", "64", "65", "66", "81", "82", "84",
               "86", "90", "91", "92", "93", "94", "95", "98"]

LIST_OF = {name: group for group, names in [*GIVEN_NAMES.items(), *FAMILY_NAMES.items()] for name in names}
LEADING = {name for script in FAMILY_FIRST for name in FAMILY_NAMES[script]}
CASED = [name for (script, _), names in GIVEN_NAMES.items() if script not in FAMILY_NAMES for name in names]


def one_of(names: list[str]) -> str:
    return f"(?:{'|'.join(sorted(names, key=len, reverse=True))})"


def uncased_name(script: str) -> str:
    """Matches a full name in a script without capitals."""
    given = [name for (of, _), names in GIVEN_NAMES.items() if of == script for name in names]
    family = FAMILY_NAMES[script]
    if script in FAMILY_FIRST:  # Korean parts words by spaces, the others do not
        return rf"{r'(?<!\w)' if script == 'korean' else ''}{one_of(family)}[ \u3000]?{one_of(given)}"
    return rf"(?<!\w){one_of(given)}(?: {one_of(given)})* {one_of([*family, *given])}(?!\w)"


SMALL = "".join(c for c in map(chr, range(0x530)) if c.islower())
NAME_PART = rf"[^\W\d_{SMALL}][^\W\d_]+(?:[-'’][^\W\d_]+)*"
LINKED_PART = rf"(?:(?:[^\W\d_{SMALL}]\.|{'|'.join(LINKS)}) )*{NAME_PART}"
TITLED = re.compile(rf"\b{one_of(TITLES)}\b\.? (?P<name>{LINKED_PART}(?: {LINKED_PART}){{0,2}})")
TITLE_SIGNS = [f"{title}{end}" for title in TITLES for end in (" ", ". ")]
GIVEN = re.compile(rf"[{''.join(sorted({name[0] for name in CASED}))}](?<![\w-].)[^\W\d_]+(?=[ -])")
BEHIND_GIVEN = re.compile(rf"(?:-{NAME_PART})? (?:(?:[^\W\d_{SMALL}]\.|{'|'.join(LINKS)}) )*(?P<part>{NAME_PART})")
UNCASED_SIGN = re.compile(r"[\u0590-\u06ff\u0900-\u097f\u3041-\u9fff\uac00-\ud7a3]")
UNCASED = re.compile("|".join(map(uncased_name, FAMILY_NAMES)))
NUMBER_SIGNS = re.compile(r"[@0-9]")
SHORTEST_ACCOUNT = 15
# Each kind is searched on its own, in this order: what one has taken is closed
# to those behind it. Dates and times are no entities and only close their digits.
NUMBERS = {kind: re.compile(pattern, re.VERBOSE) for kind, pattern in {
    "email": r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "secret": r"\b(?:[0-9a-f]{32,}|(?:AKIA|ghp_|sk-)[A-Za-z0-9]{16,})\b",
    "address": r"""(?<!\d)(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)
                 | (?<![\w:.])(?i:[23][0-9a-f]{3}|f[cd][0-9a-f]{2}|fe[89ab][0-9a-f]):(?:[0-9A-Fa-f]{0,4}:){1,6}
                   (?:[0-9A-Fa-f]{1,4}|(?<=::))(?!\w|:\w|\.\d)""",
    "moment": r"""(?<![\w-])\d{4}-\d\d-\d\d(?!-?\d)
                | (?<![\w./])(?:0?[1-9]|[12]\d|3[01])([./])(?:0?[1-9]|[12]\d|3[01])\1(?:19|20)\d\d(?![./]?\d)
                | (?:(?<![\w:.])|(?<=\d\dT))\d{1,2}:\d\d(?::\d\d(?:[.,]\d+)?)?(?![\d:])""",
    "account": r"\b[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?\b",
    "card": r"(?<![\w.+-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "person_id": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"""(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?|\(\d{2,4}\)[ .-]?|\d{2,4}[ .-](?=\d{2,4}[ .-]\d))
                 \d{2,}(?:[ .-]\d{2,}){0,5}(?![\w-])
               | (?<![\w+])(?<!\d[.,-])(?:
                   0\d{1,5}[ /.-]\d{3,9} | \(0\d{1,5}\)[ ]?\d{3,9} | [2-9]\d\d[ .-][2-9]\d{6} | [6-9]\d{4}[ -]\d{5}
                 | 00[1-9]\d{7,9} | 0[1-9]\d{7,10} | 1?[2-9]\d\d[2-9]\d{6} | [6-9]\d{8,9} | 1[3-9]\d{9} | 8\d{10}
                 | [1-9]\d9\d{8})(?![\w-]|[.,]\d)""",
}.items()}


def luhn(digits: list[int]) -> int:
    """The check digit that payment cards add to these digits."""
    doubled = [d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
    return -sum(doubled) % 10


def account_remainder(value: str) -> int:
    """What an IBAN's check digits are made from, its first four characters moved to the end."""
    return int("".join(str(int(c, 36)) for c in value)) % 97


def listed_parts(word: str) -> list[str]:
    """The listed names that a word consists of: one, or a family and a given
    name written together. Empty for other words."""
    if word in LIST_OF:
        return [word]
    return next(([word[:i], word[i:]] for i in range(1, min(len(word), 4))
                 if word[:i] in LEADING and word[i:] in LIST_OF), [])


class Surrogates:
    """Surrogates under one key."""

    def __init__(self, key: str):
        self.key = key.encode()
        self.place = {c: (i, j) for i, s in enumerate(CLASSES) for j, c in enumerate(s)}
        shuffled = [sorted(names, key=lambda n: self.stream(f"list {n}", 8))
                    for names in [*GIVEN_NAMES.values(), *FAMILY_NAMES.values()]]
        self.next_name = {a: b for s in shuffled for a, b in zip(s, s[1:] + s[:1], strict=True)}
        self.of = lru_cache(maxsize=100_000)(self.make)

    def stream(self, message: str, length: int) -> bytes:
        return hashlib.shake_256(self.key + b"\0" + message.encode()).digest(length)

    def permute(self, kind: str, values: list[int], sizes: list[int]) -> list[int]:
        """A Feistel network over digits of mixed size: a permutation, so that
        different values stay different."""
        sides, sizes_of = [values[::2], values[1::2]], [sizes[::2], sizes[1::2]]
        for step in range(8):
            side = step % 2
            noise = self.stream(f"{kind} {step} {sizes} {sides[1 - side]}", 4 * len(sides[side]))
            sides[side] = [(v + int.from_bytes(noise[4 * i:4 * i + 4], "big")) % n
                           for i, (v, n) in enumerate(zip(sides[side], sizes_of[side], strict=True))]
        values[::2], values[1::2] = sides
        return values

    def reshape(self, kind: str, value: str, fixed: int = 0, alphabet: str = "") -> str:
        """Permutes letters and digits after the first ``fixed`` of them; case
        and all other characters stay."""
        lower = [c.lower() if len(c.lower()) == 1 else c for c in value]
        place = {c: (0, i) for i, c in enumerate(alphabet)} or self.place
        classes = [alphabet] if alphabet else CLASSES
        spots = [i for i, c in enumerate(lower) if c in place][fixed:]
        found = self.permute(kind, [place[lower[i]][1] for i in spots],
                             [len(classes[place[lower[i]][0]]) for i in spots])
        out = list(value)
        for i, v in zip(spots, found, strict=True):
            new = classes[place[lower[i]][0]][v]
            out[i] = new.upper() if value[i] != lower[i] and len(new.upper()) == 1 else new
        return "".join(out)

    def name(self, value: str) -> str:
        """Each part on its own, so that a surname alone still refers to the same person."""
        def part(word: str) -> str:
            if word in LINKS:
                return word
            if known := listed_parts(word):
                return "".join(self.next_name[w] for w in known)
            new = self.reshape("name", word)
            while listed_parts(new):  # a list's name belongs to another person
                new = self.reshape("name", new)
            return new
        return re.sub(r"[^ \u3000'’-]+", lambda m: part(m[0]), value)

    def card(self, value: str) -> str:
        """Valid numbers stay valid and invalid ones invalid."""
        digits = [int(c) for c in value if c.isdecimal()]
        new = self.permute("card", digits[:-1], [10] * (len(digits) - 1))
        new.append((luhn(new) + digits[-1] - luhn([int(c) for c in value if c.isdecimal()][:-1])) % 10)
        left = iter(new)
        return "".join(str(next(left)) if c.isdecimal() else c for c in value)

    def make(self, kind: str, value: str) -> str:
        if kind == "email":
            own, domain = value.split("@", 1)
            # Reserved for examples: nobody's mail goes there. The last label counts, as mail.com is not mail.org.
            return f"{self.reshape('email', own)}@{self.reshape('domain', domain)}.example"
        if kind == "address" and ":" in value:
            # The first group tells the kind of network and, like a country code, nobody's identity.
            first, *rest = (int(x, 16) for x in ipaddress.ip_address(value).exploded.split(":"))
            groups = [first, *self.permute(kind, rest, [65536] * 7)]
            return str(ipaddress.ip_address(":".join(f"{x:x}" for x in groups)))
        if kind == "address":
            parts = self.permute(kind, [int(x) for x in value.split(".")], [256] * 4)
            return ".".join(map(str, parts))
        if kind == "secret" and not set(value) - set(HEX):
            return self.reshape(kind, value, alphabet=HEX)
        if kind in ("name", "card"):
            return getattr(self, kind)(value)
        if kind == "account":
            new = self.reshape(kind, value, fixed=4)
            plain = new.replace(" ", "")
            return f"{new[:2]}{98 - account_remainder(plain[4:] + plain[:2] + '00'):02}{new[4:]}"
        fixed = 0
        if kind == "phone" and value.startswith("+"):  # a country code is no personal data
            digits = re.sub(r"\D", "", value)
            fixed = next((len(c) for c in SHORT_CODES if digits.startswith(c)), 3)
        return self.reshape(kind, value, fixed=fixed)


def entity_in(kind: str, value: str) -> str:
    """What of a match is an entity, from its start on; empty if nothing is."""
    if kind == "address":
        try:
            return value if ipaddress.ip_address(value) else ""
        except ValueError:
            return ""
    if kind == "account":  # capitals behind an account look like more of it
        while len(plain := value.replace(" ", "")) >= SHORTEST_ACCOUNT:
            if account_remainder(plain[4:] + plain[:4]) == 1:
                return value
            value = value.rpartition(" ")[0]
        return ""
    return value if kind != "phone" or 9 <= sum(c.isdecimal() for c in value) <= 15 else ""


def find_numbers(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all entities but names."""
    found = []
    for kind, pattern in NUMBERS.items():
        if kind == "email" and "@" not in text:
            continue
        parts, done, start = [], 0, 0
        while m := pattern.search(text, start):
            a, b = m.start(), m.start() + len(entity_in(kind, m[0]))
            start = max(b, a + 1)  # another may begin inside a match that was none
            if b > a:
                parts += [text[done:a], "\0" * (b - a)]
                done = b
                if kind != "moment":
                    found.append((a, b, kind))
        if parts:
            text = "".join([*parts, text[done:]])
    return found


def find_names(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of names behind a title or with a listed given name."""
    found = []
    if any(sign in text for sign in TITLE_SIGNS):
        found += [(*m.span("name"), "name") for m in TITLED.finditer(text)]
    done = 0
    for m in GIVEN.finditer(text):
        if m.start() < done:  # a further given name of the same person
            continue
        last, end = m[0], m.end()
        while last in LIST_OF and (more := BEHIND_GIVEN.match(text, end)):
            last, end = more["part"], more.end()
        if end > m.end():
            found.append((m.start(), end, "name"))
            done = end
    if UNCASED_SIGN.search(text):
        found += [(*m.span(), "name") for m in UNCASED.finditer(text)]
    return found


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of each entity, in order and without overlaps."""
    found = find_numbers(text) if NUMBER_SIGNS.search(text) else []
    found += find_names(text)
    kept, end = [], 0
    for a, b, kind in sorted(found, key=lambda x: (x[0], -x[1])):
        if a >= end:
            kept.append((a, b, kind))
            end = b
    return kept


def session_key(spark: SparkSession) -> str:
    """The secret in ``spark.aerolith.salt``, or one for this call alone:
    surrogates then agree within a table but not with those of other runs."""
    return spark.conf.get("spark.aerolith.salt", None) or secrets.token_hex(16)


def replace_entities(text: Column, key: str) -> Column:
    """A struct of the ``text`` with surrogates and its ``entities``: start and
    length in the original, kind and surrogate.

    Kinds are email, secret, address (IP), account (IBAN), card, person_id,
    phone and name (after a title or with a listed given name). A null text
    stays null without entities; a text without entities stays as it is.
    """
    if not key:
        raise ValueError("surrogates need a secret key")

    def replace(value: str | None, of: Callable[[str, str], str]) -> tuple[str | None, list[dict]]:
        entities, parts, done = [], [], 0
        for a, b, kind in find_entities(value) if value else ():
            new = of(kind, value[a:b])
            parts += [value[done:a], new]
            entities.append({"start": a, "length": b - a, "kind": kind, "surrogate": new})
            done = b
        return ("".join([*parts, value[done:]]) if entities else value), entities

    @F.pandas_udf(f"text string, entities {ENTITIES}")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        made = Surrogates(key)
        for texts in batches:
            yield pd.DataFrame([replace(t, made.of) for t in texts], columns=["text", "entities"])
    return run(text)
