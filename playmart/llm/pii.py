"""Personal data replaced by keyed surrogates of the same type and format.

Detected e-mail and street addresses, phone, card, account, social security and identity
document numbers, birth dates, IPv4 and IPv6 addresses, secrets and personal names give way
to invented ones that look alike: same length, separators and letter case, digits for
digits, vowels for vowels, letters of the same script, given names of the same gender,
valid dates and check digits. A name is two capitalised words or more that begin with a
common given name or stand where persons are named; after a title one word is enough.

A surrogate comes from a secret, keyed permutation of all values that share the
original's format. Equal originals therefore get equal surrogates in every document
(coreference), different ones get different surrogates (distinctness), and none keeps
its value, without a table that grows with the corpus. ``collisions`` checks this on
a corpus.

Rules: a null text stays null and an empty one empty; repeated rows give repeated
results; text without personal data comes back unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import date, timedelta
from functools import lru_cache
from hashlib import blake2b
from ipaddress import IPv6Address

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèìòùâêîôûäöü", "ñçß",
             "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ")
HEX = "0123456789abcdef"
_PLACE = {c: (a, i) for a in ALPHABETS for i, c in enumerate(a)}

# Titles and given names tell a person's gender.
TITLES = {"m": "Mr|Herr|Señor|Don|Monsieur|Господин", "f": "Mrs|Ms|Miss|Frau|Señora|Doña|Madame|Mme|Госпожа",
          "": "Dr|Prof|Doctor|Professor|Docteur|Доктор"}
GIVEN_NAMES = {
    "m": ["James", "John", "Robert", "Michael", "William", "David", "Richard", "Thomas", "Daniel", "Matthew", "Peter",
          "Hans", "Jürgen", "Stefan", "Pierre", "Jacques", "François", "Antoine", "Carlos", "Miguel", "Javier", "Pablo",
          "Kevin", "Brian", "George", "Edward", "Steven", "Paul", "Mark", "Andrew", "Joshua", "Kenneth", "Ryan", "Eric",
          "Klaus", "Wolfgang", "Markus", "Andreas", "Michel", "Philippe", "Nicolas", "José", "Juan", "Luis", "Antonio",
          "Manuel", "Ahmed", "Mohammed", "Wei", "Raj"],
    "f": ["Mary", "Patricia", "Jennifer", "Linda", "Elizabeth", "Barbara", "Susan", "Jessica", "Sarah", "Karen",
          "Ursula", "Sabine", "Monika", "Claudia", "Camille", "Brigitte", "Sophie", "Juliette", "Carmen", "Lucía",
          "Pilar", "Isabel", "Emily", "Emma", "Olivia", "Anna", "Laura", "Julia", "Nancy", "Lisa", "Margaret", "Sandra",
          "Ashley", "Amanda", "Rachel", "Hannah", "Petra", "Heike", "Katrin", "Marie", "Nathalie", "Chloé", "María",
          "Maria", "Ana", "Elena", "Sofía", "Fatima", "Aisha", "Mei", "Priya"],
    "m-cyrillic": ["Иван", "Сергей", "Дмитрий", "Алексей", "Николай", "Михаил"],
    "f-cyrillic": ["Анна", "Мария", "Елена", "Ольга", "Наталья", "Татьяна"],
}
_GIVEN = {name: (group, i) for group, names in GIVEN_NAMES.items() for i, name in enumerate(names)}
_CAPITAL = r"[A-ZÀ-ÖØ-ÞА-ЯΑ-Ω][\w'’-]*[^\W\d_]"
# Capitalised words in a row that begin a word (the class comes first, which makes the search fast).
_RUN = re.compile(r"[A-ZÀ-ÖØ-ÞА-ЯΑ-Ω](?<![\w'’-].)(?:[\w'’-]*[^\W\d_])(?: " + _CAPITAL + ")+")
# What stands before and after the names of persons.
_BEFORE = re.compile(r"(?i)(?:\b(?:name is|named?:?|i am|i'm|dear|hi|hello|regards,|sincerely,|signed(?: by)?:?|contact:?|met|told|"
                     r"asked|e?mailed|phoned|married|patient|customer|client|employee|tenant|author|attn:?|heiße|"
                     r"name ist|liebe[r]?|je m'appelle|chère?|me llamo|estimad[oa]|querid[oa]|меня зовут))\s+$")
_AFTER = re.compile(r"(?:,? (?:said|says|wrote|writes|told|asked|replied|lives|lived|works|worked|was born|born|phoned|e?mailed|"
                    r"married|died|wohnt|arbeitet|schrieb|sagte|habite|travaille|vive|trabaja)\b|,? [(<]?[\w.+-]+@|,? \(?\+\d)")
# Capitalised words that are part of no name, though they may stand in such places.
NOT_NAMES = frozenset("I Am The This That These Those A An And Or Of In On At To For From With By Is Are Was You We They He She It "
                      "My Your Our Sir Madam Customer Client Service Services Support Team Sales Manager Office Department "
                      "Hiring Company Inc Ltd University College School Hospital City State States United New York North South "
                      "East West Street Road Avenue Public General License Version Monday Tuesday Wednesday Thursday Friday "
                      "Saturday Sunday".split())
_CUES = frozenset("Dear Hi Hello Contact Patient Customer Client Employee Author Met Named Signed".split())

MONTHS = {
    "en": "January February March April May June July August September October November December".split(),
    "de": "Januar Februar März April Mai Juni Juli August September Oktober November Dezember".split(),
    "fr": "janvier février mars avril mai juin juillet août septembre octobre novembre décembre".split(),
    "es": "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre".split(),
}
_MONTH = {name.lower(): (names, i + 1) for names in reversed(MONTHS.values()) for i, name in enumerate(names)}
_BORN = (r"(?i:\b(?:born|birth ?da(?:y|te)|date of birth|d\.?o\.?b\.?|geboren|geb\.|geburtsdatum|née?|date de naissance|"
         r"nacid[oa]|fecha de nacimiento)(?:\s+(?:on|is|was|am|le|el))?\s*:?\s*)")
_DOCUMENT = (r"(?i:\b(?:passport|reisepass|passeport|pasaporte|driver'?s licen[cs]e|driving licen[cs]e|führerschein|"
             r"identity card|id card|national id|(?:personal)?ausweis|carte d'identité|dni|nie|tax id|steuer-id)"
             r"(?:\s*(?:number|no\b|nr\b|num\b|id\b|is\b|n°|is:|[.:#]))*\s*)")
# Numbers of orders and the like are nobody's phone number.
_ORDER = re.compile(
    r"(?i)\b(?:order|invoice|ticket|tracking|reference|ref|item|case|serial|parcel|bestellung|rechnung|commande|facture|"
    r"pedido|factura)(?:\s*(?:number|no\b|nr\b|num\b|id\b|is\b|n°|[.:#]))*\s*$")
_STREET = ("Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Dr|Boulevard|Blvd|Way|Court|Ct|Place|Pl|Square|Sq|Terrace|Highway|Hwy|"
           "Calle|Avenida|Plaza|Apt|Suite|Unit")
_PLACE_END = (rf"(?:,? (?:Apt|Suite|Unit)\.? \w+)?(?:, {_CAPITAL}(?: {_CAPITAL})?(?:, [A-Z]{{2}})? \d{{5}}(?:-\d{{4}})?"
              rf"|,? \d{{5}} {_CAPITAL})?")
# Mail hosts that anyone can use, and those reserved for examples, tell nothing about a person.
OPEN_HOSTS = frozenset("gmail googlemail yahoo hotmail outlook live msn icloud aol gmx web proton protonmail mail yandex "
                       "orange free laposte telefonica example".split())

# What may stand between the digits of a phone number.
_GAP = r"[ \u00a0.-]?"
# Formats of phone numbers; the first that fits is taken, so that one number does not run into the next.
PHONES = (
    rf"(?:\+?1{_GAP})?(?:\(\d{{3}}\){_GAP}|[2-9]\d\d{_GAP})\d{{3}}{_GAP}\d{{4}}",  # North America
    rf"(?:(?:\+|00)33{_GAP}(?:\(0\){_GAP})?[1-9]|0[1-9])(?:{_GAP}\d\d){{4}}",  # France
    rf"(?:\+\d{{1,3}}{_GAP}(?:\(\d{{1,5}}\){_GAP})?|\(\+\d{{1,3}}\){_GAP}|00[1-9])"
    rf"(?:\d{{1,4}}/)?\d(?:{_GAP}\d){{4,13}}(?<=\d\d)",
    rf"(?:\(\d{{2,5}}\)[ /-]?|0\d{{1,4}} ?/ ?|0\d)(?:{_GAP}\d){{4,10}}(?<=\d\d)",  # with an area code
    rf"[78]{_GAP}\(?\d{{3}}\)?{_GAP}\d{{3}}{_GAP}\d\d{_GAP}\d\d",  # Russia
    r"[2-9]\d{8,9}|1[2-9]\d{9}|[6-9]\d{4}[ -]\d{5}",  # without groups, and India
    r"[6-9]\d\d(?:[ .-]\d\d){3}|(?<!\d )\d\d(?: \d\d){3}(?! \d)",  # Spain, Denmark and Norway
    r"\d{2,4}[ .-]\d{3,4}[ .-]?\d{3,4}|\d{3}-\d{4}",
)
_DATE = r"\b(?:[0-3]?\d([./-])[01]?\d\1|[01]?\d([./-])[0-3]?\d\2)(?:19|20)\d\d\b|\b(?:19|20)\d\d([./-])[01]?\d\3[0-3]?\d\b"
# Country codes of one and two digits; the others have three.
_COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

PATTERNS = {
    "secret": re.compile(r"(?i)\b(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)\b\s*[=:]\s*[\"']?"
                         r"(?P<v>[A-Za-z0-9+/_-]{8,}=*)"),
    "email": re.compile(r"(?P<v>[^\W_](?:[\w.+-]{0,63})@(?:[A-Za-z0-9-]{1,63}\.)+[A-Za-z]{2,})"),
    "ip": re.compile(r"(?<![\w.])(?P<v>(?:\d{1,3}\.){3}\d{1,3})(?![\w]|\.\d)"),
    "ipv6": re.compile(r"(?<![\w:.])(?P<v>(?:[0-9A-Fa-f]{0,4}:){2,8}(?:[0-9A-Fa-f]{1,4}|(?<=::)))(?!\w|:[\w:])"),
    "account": re.compile(r"\b(?P<v>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"),
    "birth": re.compile(rf"{_BORN}(?P<v>\d{{1,4}}([./-])\d\d?\2\d{{2,4}}|\d\d?\.?(?: de)? [^\W\d_]{{3,10}}(?: de)? \d{{4}}"
                        r"|[A-Z][a-z]{2,8} \d\d?,? \d{4})(?![\w-])"),
    "document": re.compile(rf"{_DOCUMENT}(?P<v>(?=[A-Z-]*\d[A-Z\d-]*\d[A-Z\d-]*\d)[A-Z\d][A-Z\d-]{{4,18}}[A-Z\d])\b"),
    "address": re.compile(rf"\b(?P<v>(?:\d{{1,5}}[a-zA-Z]?,? (?:(?:(?:{_CAPITAL}|\d+(?:st|nd|rd|th)) ){{1,3}}(?:{_STREET})\b"
                          rf"|(?:rue|avenue|boulevard|place|chemin|impasse) (?:(?:de|du|des|la|le|les) |[ld]')*{_CAPITAL}(?: {_CAPITAL})*)"
                          rf"|[A-ZÄÖÜ][\wß-]*(?:straße|strasse|str\.|weg|platz|allee|gasse) \d{{1,4}}[a-z]?"
                          rf"|(?:Calle|Avenida|Plaza) (?:(?:de|del|la|las|los) )*{_CAPITAL}(?: {_CAPITAL})*,? \d{{1,4}}){_PLACE_END})"),
    # Phone numbers are passed over, so that several in a row are no card.
    "card": re.compile(r"(?<![\w.-])(?:0[1-9](?: \d\d){4}\b|0\d{1,4} \d{5,8}\b"
                       r"|(?P<v>\d(?:[ -]?\d){12,18})(?![\w-]))"),
    "ssn": re.compile(r"(?<![\w-])(?P<v>\d{3}-\d{2}-\d{4})(?![\w-])"),
    # Dates are passed over, so that no number begins inside one.
    "phone": re.compile(rf"{_DATE}(?![./-]\d)|(?<!\w)(?<![\d\s]\.)(?P<v>{'|'.join(PHONES)})(?!\w|[.-]\d)"),
    "name": re.compile(rf"\b(?:(?P<m>{TITLES['m']})|(?P<f>{TITLES['f']})|(?:{TITLES['']}))\.?\s+"
                       rf"(?:(?:{TITLES['']})\.?\s+)*(?P<v>{_CAPITAL}(?: {_CAPITAL})?)"),
}

# A text without any of these strings holds no entity of the kind.
HINTS = {"secret": ("=", ":"), "email": ("@",), "ipv6": (":",),
         "name": "|".join(TITLES.values()).split("|"),
         "birth": ("orn ", "ORN ", "irth", "IRTH", "dob", "DOB", "o.b", "O.B", "ebor", "eb.", "ebur", "né ", "née ", "Né ", "Née ",
                   "aissance", "acido ", "acida ", "acimiento"),
         "document": ("assport", "ASSPORT", "eisepass", "asseport", "asaporte", "icense", "icence", "ührerschein", "ity card",
                      "d'identité", "ID card", "al id", "al ID", "usweis", "DNI", "dni", "NIE", "nie", "ax id", "ax ID", "er-ID"),
         "address": (*(f" {w}" for w in _STREET.split("|")), "straße", "strasse", "str.", "weg", "platz", "allee", "gasse",
                     " rue ", " avenue ", " boulevard ", " place ", " chemin ", " impasse ", "Calle", "Avenida", "Plaza")}


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def untitled_names(text: str) -> Iterator[tuple[int, int]]:
    """Where persons are named by two or three capitalised words."""
    for run in _RUN.finditer(text):
        words = [(run.start() + m.start(), run.start() + m.end(), m[0]) for m in re.finditer(r"[^ ]+", run[0])]
        known = [i for i, (_, _, word) in enumerate(words[:-1]) if word in _GIVEN and words[i + 1][2] not in NOT_NAMES]
        last = -1
        for i in known:
            if i > last:
                last = i + 2 if i + 3 == len(words) and words[-1][2] not in NOT_NAMES | _GIVEN.keys() else i + 1
                yield words[i][0], words[last][1]
        if known:
            continue
        cue = words[0][2] in _CUES
        words = words[cue:]
        if 2 <= len(words) <= 3 and not any(w in NOT_NAMES or w in _CUES for _, _, w in words) and len({w for *_, w in words}) > 1:
            start, end = words[0][0], words[-1][1]
            if cue or _BEFORE.search(text, max(0, start - 24), start) or _AFTER.match(text, end):
                yield start, end


class Surrogates:
    """Keyed permutations of the values of a format."""

    def __init__(self, key: bytes):
        self.key = key
        self.value = lru_cache(maxsize=50_000)(self._value)

    def _mix(self, half: int, turn: int, tweak: str, bits: int) -> int:
        data = f"{turn}/{bits}/{half}/{tweak}".encode("utf-8")
        return int.from_bytes(blake2b(data, key=self.key, digest_size=64).digest(), "little") & ((1 << bits) - 1)

    def _permute(self, number: int, size: int, tweak: str, back: bool = False) -> int:
        """A Feistel permutation of 0 to ``size`` - 1; values outside are sent on until one lies inside."""
        bits = max(1, ((size - 1).bit_length() + 1) // 2)
        while True:
            left, right = number >> bits, number & ((1 << bits) - 1)
            for turn in (range(7, -1, -1) if back else range(8)):
                if back:
                    left, right = right ^ self._mix(left, turn, tweak, bits), left
                else:
                    left, right = right, left ^ self._mix(right, turn, tweak, bits)
            number = left << bits | right
            if number < size:
                return number

    def index(self, number: int, size: int, tweak: str) -> int:
        """Another number below ``size``: the one that follows in a secret order, so no number stays."""
        place = (self._permute(number, size, tweak) + 1) % size
        return self._permute(place, size, tweak, back=True)

    def text(self, value: str, tweak: str, alphabet: str | None = None) -> str:
        """A value of the same format; letters keep their case."""
        lower = [c.lower() if len(c.lower()) == 1 else c for c in value]
        places = [(alphabet, alphabet.index(c)) if alphabet and c in alphabet else _PLACE.get(c) for c in lower]
        number, size, form = 0, 1, []
        for c, place in zip(lower, places):
            form.append(place[0][0] if place else c)
            if place:
                number, size = number * len(place[0]) + place[1], size * len(place[0])
        if size == 1:
            return value
        number, out = self.index(number, size, tweak + "/" + "".join(form)), []
        for c, place in zip(reversed(value), reversed(places)):
            if place:
                number, at = divmod(number, len(place[0]))
                new = place[0][at]
                c = new.upper() if c.isupper() and len(new.upper()) == 1 else new
            out.append(c)
        return "".join(reversed(out))

    def _until(self, fits, value: str, tweak: str, alphabet: str | None = None) -> str:
        """The next value in the secret order that fits, as ``value`` does: different ones stay different."""
        value = self.text(value, tweak, alphabet)
        while not fits(value):
            value = self.text(value, tweak, alphabet)
        return value

    def _digits(self, value: str, new: str) -> str:
        """``value`` with its digits replaced by those of ``new``."""
        left = iter(new)
        return "".join(next(left) if c.isdigit() else c for c in value)

    def _address_word(self, word: str) -> str:
        """Names and numbers change; what says street, and words such as "de la", stay."""
        if word[0].isdigit():
            number = re.match(r"\d+", word)[0]
            return self._until(lambda n: n[0] != "0" or number[0] == "0", number, "number") + word[len(number):]
        if word.islower() or word in _STREET.split("|") or len(word) == 2 and word.isupper():
            return word
        kind = re.search(r"(?:straße|strasse|str|weg|platz|allee|gasse)$", word)
        end = kind.start() if kind else len(word)
        return self.text(word[:end], "street") + word[end:]

    def _birth_date(self, value: str) -> str | None:
        """Another day of the same century, written in the same way."""
        parts = re.findall(r"\d+|[^\W\d_]{3,}", value)
        if len(parts) != 3:
            return None
        month = next((i for i, part in enumerate(parts) if not part.isdigit()), None)
        if month is not None:
            order = (2, month, 1 - month)
        elif len(parts[0]) == 4:
            order = (0, 1, 2)
        else:
            american = int(parts[1]) > 12 or "/" in value and int(parts[0]) <= 12
            order = (2, 0, 1) if american else (2, 1, 0)
        year, named, day = (parts[i] for i in order)
        names, number = _MONTH.get(named.lower(), (None, 0)) if month is not None else (None, int(named))
        short = len(year) == 2
        try:
            old = date(int(year) + 1900 * short, number, int(day))
        except ValueError:
            return None
        first = date(old.year - old.year % 100, 1, 1)
        # No one is born in the years to come.
        days = (date(2025 if first.year == 2000 and old.year <= 2025 else first.year + 99, 12, 31) - first).days + 1
        new = first + timedelta(self.index((old - first).days, days, f"birth/{first.year}/{days}"))
        written = [f"{new.year % 100:02d}" if short else f"{new.year:04d}",
                   names[new.month - 1] if names else f"{new.month:0{len(named)}d}", f"{new.day:0{len(day)}d}"]
        by_place = dict(zip(order, written))
        left = iter(by_place[i] for i in range(3))
        return re.sub(r"\d+|[^\W\d_]{3,}", lambda m: next(left), value)

    def _value(self, kind: str, value: str, gender: str = "") -> str | None:
        """The surrogate of an entity; None if the value turns out to be no such entity."""
        digits = "".join(c for c in value if c.isdigit())
        if kind == "email":
            name, _, host = value.rpartition("@")
            # The name before the last dot is the owner's, or the second last as in "co.uk".
            labels = host.split(".")
            at = -3 if len(labels) > 2 and len(labels[-2]) <= 3 and len(labels[-1]) == 2 else -2
            new = labels[:]
            if labels[at].lower() not in OPEN_HOSTS:
                new[at] = self.text(labels[at], "host")
            return self.text(name, "email/" + host.lower()) + "@" + ".".join(new)
        if kind == "birth":
            return self._birth_date(value)
        if kind == "address":
            return re.sub(r"[^\W_]+", lambda m: self._address_word(m[0]), value)
        if kind == "ip":
            parts = [int(p) for p in value.split(".")]
            if not 1 <= parts[0] <= 223 or max(parts) > 255:
                return None
            number = self.index(int.from_bytes(bytes([parts[0] - 1, *parts[1:]]), "big"), 223 << 24, "ip")
            first, *rest = number.to_bytes(4, "big")
            return ".".join(map(str, [first + 1, *rest]))
        if kind == "card":
            if luhn_digit(digits[:-1]) != digits[-1]:
                return self._digits(value, self.text(digits, "number"))
            body = digits[0] + self.text(digits[1:-1], "card/" + digits[0])
            return self._digits(value, body + luhn_digit(body))
        if kind == "phone":
            if not 7 <= len(digits) <= 15:
                return None
            # The country's code and leading zeros stay, so that a number is the same one with and without them.
            abroad = "(?:00)?" if "+" in value else "00"
            front = re.match(rf"(?:{abroad}{_COUNTRY})?0*", digits).end()
            own = digits[front:]
            if not own:
                return None
            return self._digits(value, digits[:front] + self._until(lambda n: n[0] != "0", own, "phone"))
        if kind == "ipv6":
            try:
                address = IPv6Address(value)
            except ValueError:
                return None
            # Words such as "a::b" are no addresses.
            if address.is_loopback or address.is_unspecified or not digits and value.count(":") < 3:
                return None
            if address.ipv4_mapped:
                at = value.lower().rindex("ffff:") + 5 if value.lower().count("ffff:") == 1 else len(value) - 4
                return value[:at] + self.text(value[at:], "ipv6", HEX)
            new = IPv6Address(self._until(lambda a: str(IPv6Address(a)) == a, str(address), "ipv6", HEX))
            new = new.exploded if len(value) == 39 else str(new)
            return new.upper() if value.isupper() else new
        if kind == "account":
            return value[:2] + self.text(value[2:], "account/" + value[:2])
        if kind == "secret":
            return self.text(value, "secret", HEX if set(value) <= set(HEX) else None)
        if kind == "name":
            given, *rest = value.split(" ")
            given, rest = ([given], rest) if rest else ([], [given])
            family = " ".join(self.text(name, "family") for name in rest)
            if not given:
                return family
            group, at = _GIVEN.get(given[0], (None, 0))
            if group is None:
                return self.text(given[0], "given/" + gender) + " " + family
            names = GIVEN_NAMES[group]
            return names[self.index(at, len(names), "given/" + group)] + " " + family
        return self.text(value, kind)

    def replace(self, text: str | None) -> tuple[str | None, list[dict]]:
        """The text with surrogates, and what was replaced: kind, original, surrogate and its start in the new text."""
        if not text:
            return text, []
        taken: list[tuple[int, int, str, str]] = []

        def take(kind: str, start: int, end: int, gender: str = ""):
            if all(end <= a or b <= start for a, b, _, _ in taken):
                new = self.value(kind, text[start:end], gender)
                if new is not None:
                    taken.append((start, end, kind, new))

        digits = re.search(r"\d", text) is not None
        for kind, pattern in PATTERNS.items():
            if not (any(h in text for h in HINTS[kind]) if kind in HINTS else digits):
                continue
            for m in pattern.finditer(text):
                if m["v"] is not None and not (kind == "phone" and m["v"].isdigit() and _ORDER.search(
                        text, max(0, m.start() - 40), m.start())):
                    take(kind, *m.span("v"), ("m" if m["m"] else "f" if m["f"] else "") if kind == "name" else "")
        for start, end in untitled_names(text):
            take("name", start, end)
        out, at, size, found = [], 0, 0, []
        for start, end, kind, new in sorted(taken):
            out += text[at:start], new
            size += start - at
            found.append({"kind": kind, "original": text[start:end], "surrogate": new, "start": size})
            size, at = size + len(new), end
        return "".join([*out, text[at:]]), found


def surrogate_text(text: Column, key: str) -> Column:
    """The text with surrogates for personal data."""
    @F.pandas_udf("string")
    def replaced(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        surrogates = Surrogates(key.encode("utf-8"))
        for texts in batches:
            yield texts.map(lambda t: surrogates.replace(t)[0])
    return replaced(text)


ENTITIES = "array<struct<kind: string, original: string, surrogate: string, start: int>>"


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put surrogates into every text: (id, text, entities). The same ``key`` gives the same surrogates.

    ``entities`` names the originals; drop or protect it before the result is passed on.
    """
    if not 1 <= len(key.encode("utf-8")) <= 64:
        raise ValueError("the key must have 1 to 64 bytes")
    shape = pa.list_(pa.struct([("kind", pa.string()), ("original", pa.string()), ("surrogate", pa.string()),
                                ("start", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key.encode("utf-8"))
        for batch in batches:
            done = [surrogates.replace(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([t for t, _ in done], pa.string()), pa.array([e for _, e in done], shape)],
                names=[id_col, "text", "entities"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, f"`{id_col}` {kind}, text string, entities {ENTITIES}")


def collisions(replaced: DataFrame) -> DataFrame:
    """Surrogates that stand for several originals (letter case aside): (kind, surrogate, originals). None is right."""
    entity = replaced.select(F.explode("entities").alias("e")).select(
        "e.kind", F.lower("e.surrogate").alias("surrogate"), F.lower("e.original").alias("original")).distinct()
    return entity.groupBy("kind", "surrogate").agg(F.count("*").alias("originals")).where("originals > 1")
