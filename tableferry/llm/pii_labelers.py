"""Cheap, noisy labelling functions that vote on whether a span is PII.

A labeler returns True for PII, False for non-PII, or None to abstain. Votes are not treated as
ground truth: `pii` estimates each labeler's accuracy per kind from their agreement.
"""

import ipaddress
import re
from dataclasses import dataclass

from tableferry.llm.pii_patterns import Span, extract_digits, passes_luhn

_WORD = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARS, _CONTEXT_WORDS = 48, 4


def _parse_word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Common given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = _parse_word_set("""
    alice ana andrea andreas anna anne antonio barbara camille carlos carmen charles claire daniel
    david elena elizabeth emily emma francisco françois hans isabel jacques james jane javier jean
    jennifer jessica john josé joseph juan julia jürgen karen klaus laura linda louis lucía luis
    manuel maria marie mary maría michael michel miguel monika nathalie nicolas olivia patricia paul
    pedro peter petra philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula
    william wolfgang
""")
SURNAMES = _parse_word_set("""
    anderson bauer becker bernard brown clark davis díaz dubois dupont durand fernández fischer
    garcia garcía gómez gonzález harris hernández hoffmann jackson johnson jones koch laurent lee
    lefebvre leroy lewis lópez martin martínez meyer miller moore moreau müller pérez petit richter
    robinson rodríguez sánchez schmidt schneider schulz simon smith taylor thompson wagner walker
    weber white williams wilson
""")
# Street suffixes, and words that indicate a place or institution name.
STREET_WORDS = _parse_word_set(
    "ave avenue blvd boulevard court drive lane place rd road square st street way"
)
INSTITUTION_WORDS = STREET_WORDS | _parse_word_set("""
    airport bank church city college company corporation county foundation hospital hotel inc
    institute lake license ltd museum policy public republic river school states university
""")
# Context keywords that precede each PII kind, and keywords that precede non-PII numbers.
CUES = {
    "email": _parse_word_set("contact correo courriel email mail write"),
    "ip": _parse_word_set("address client host ip ipv login"),
    "card": _parse_word_set(
        "amex card carte credit debit kreditkarte mastercard tarjeta visa"
    ),
    "phone": _parse_word_set(
        "call cell fax mobile phone tel telefon telephone teléfono téléphone"
    ),
    "national_id": _parse_word_set("security social ssn taxpayer"),
    "iban": _parse_word_set("account compte cuenta iban konto transfer"),
    "address": _parse_word_set("address deliver home live lives resides ship"),
    "name": _parse_word_set(
        "dear dr frau herr madame monsieur mr mrs ms name patient señor señora signed"
    ),
}
NON_PII_CUES = _parse_word_set(
    "build checksum invoice isbn item order part serial sku tracking version"
)

_COMMON_FORMATS = {
    "email": re.compile(r"(?i).*\W(?:com|org|net|edu|gov|[a-z]{2})"),
    "card": re.compile(
        r"[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9 -]{13,15}"
    ),
    "phone": re.compile(r"[+(0].*|[2-9][0-9]{2}([.-])[0-9]{3}\1[0-9]{4}"),
    "national_id": re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
}
_CARD_ISSUERS = re.compile("4|5[1-5]|2[2-7]|3[4-8]|6[025]")


@dataclass(frozen=True)
class Mention:
    """A span's kind, text and surrounding context."""

    kind: str
    value: str
    before: str
    after: str

    @classmethod
    def of(cls, text: str, span: Span) -> "Mention":
        kind, start, end = span
        left_context = text[max(start - _CONTEXT_CHARS, 0) : start]
        return cls(
            kind, text[start:end], left_context, text[end : end + _CONTEXT_CHARS]
        )

    @property
    def words(self) -> list[str]:
        return _WORD.findall(self.value.lower())

    @property
    def words_before(self) -> list[str]:
        return _WORD.findall(self.before.lower())[-_CONTEXT_WORDS:]

    @property
    def words_after(self) -> list[str]:
        return _WORD.findall(self.after.lower())[:_CONTEXT_WORDS]


def usual_format(mention: Mention) -> bool | None:
    pattern = _COMMON_FORMATS.get(mention.kind)
    return pattern and bool(pattern.fullmatch(mention.value))


def validates(mention: Mention) -> bool | None:
    if mention.kind == "card":
        return passes_luhn(mention.value)
    if mention.kind == "iban":
        iban = mention.value.replace(" ", "")
        return int("".join(str(int(x, 36)) for x in iban[4:] + iban[:4])) % 97 == 1
    if mention.kind == "ip":
        try:
            return not ipaddress.ip_address(mention.value).is_loopback
        except ValueError:
            return False
    return None


def stands_alone(mention: Mention) -> bool | None:
    """Vote against spans inside a longer token or decimal number, and for standalone card numbers."""
    if re.search(r"(?:\w|[0-9][.,])\Z", mention.before) or re.match(
        r"\w|[.,][0-9]", mention.after
    ):
        return False
    return mention.kind == "card" or None


def listed_start(mention: Mention) -> bool | None:
    if mention.kind == "name":
        return not GIVEN_NAMES.isdisjoint(mention.words[:-1])
    return (
        mention.kind == "card"
        and bool(_CARD_ISSUERS.match(extract_digits(mention.value)))
        or None
    )


def listed_end(mention: Mention) -> bool | None:
    gazetteer = {"name": SURNAMES, "address": STREET_WORDS}.get(mention.kind)
    return gazetteer and not gazetteer.isdisjoint(mention.words[1:])


def names_no_person(mention: Mention) -> bool | None:
    words = mention.words
    is_non_person = not INSTITUTION_WORDS.isdisjoint(words) or len(set(words)) < len(
        words
    )
    return False if mention.kind == "name" and is_non_person else None


def announced(mention: Mention) -> bool | None:
    context_words = mention.words_before
    if mention.kind == "name":
        context_words = context_words[-2:] + mention.words[:1]
    return not CUES[mention.kind].isdisjoint(context_words) or None


def announced_as_impersonal(mention: Mention) -> bool | None:
    return None if NON_PII_CUES.isdisjoint(mention.words_before[-2:]) else False


LABELERS = (
    usual_format,
    validates,
    stands_alone,
    listed_start,
    listed_end,
    names_no_person,
    announced,
    announced_as_impersonal,
)


def apply_labelers(mention: Mention) -> list[int]:
    """Return each labeler's vote: 1 for PII, -1 for non-PII, 0 if it abstains."""
    return [{True: 1, False: -1, None: 0}[labeler(mention)] for labeler in LABELERS]
