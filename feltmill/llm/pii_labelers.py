"""Weak supervision labelers. Each votes on a candidate span: PII (1), not PII (-1) or abstain (0)."""

import re
from collections.abc import Callable
from typing import NamedTuple

from feltmill.llm.pii_patterns import KEY_PREFIXES, Span, extract_digits, passes_luhn

# Maximum size, in words and characters, of the window that context labelers inspect before a span.
_CONTEXT_WORDS, _CONTEXT_CHARACTERS = 3, 48

_WORD = re.compile(r"[^\W\d_]+")


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# High-precision formats that rarely match anything other than PII.
_STRICT_SHAPES = {
    "email": re.compile(r".+(@|[(\[]at[)\]]).+"),
    "ip": re.compile(
        r"(\d{1,3}\.){3}\d{1,3}|([0-9a-fA-F]{1,4}:){7}\w+|[23f][0-9a-f]{3}(:\w+)*::.+"
    ),
    "phone": re.compile(r"\+.{10,}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4}"),
    "national_id": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}"),
    "secret": re.compile(f"({'|'.join(KEY_PREFIXES)}).{{16,}}"),
}

# Gazetteers: common given names, family names and street types.
_GIVEN_NAMES = _words("""
    ahmed alice amanda ana andrea andreas andrew anna anne antonio barbara brian camille carlos carmen carol charles
    christopher claire claudia daniel david elena elizabeth emily emma fatima francisco françois george hans helen
    isabel jacques james jane javier jean jennifer jessica john jorge jose joseph josé juan julia karen karl kevin
    klaus laura linda lisa lucas luis manuel maria marie martin mary maría matthew michael michel miguel mohammed
    monika nancy nathalie nicolas olivia patricia paul pedro peter petra philippe pierre priya richard robert sabine
    sandra sarah sophie stefan steven susan thomas ursula wei william wolfgang yuki
""")
_FAMILY_NAMES = _words("""
    anderson becker bernard brown chen clark davis dubois dupont durand fernández fischer garcia garcía gonzález
    gómez harris hernández hoffmann jackson johnson jones khan kim kumar lee lefebvre leroy lewis lópez martínez
    meyer miller moore moreau müller nguyen patel pérez robinson rodríguez rossi schmidt schneider schulz silva singh
    smith sánchez tanaka taylor thompson wagner walker wang weber williams wilson zhang
""")
_STREET_TYPES = _words(
    "ave avenue blvd boulevard court drive lane place rd road square st street terrace way"
)

# Words indicating that a capitalised phrase is a sentence start, organisation, place or title.
_NON_NAME_WORDS = _words("""
    airport and apache avenue bank city college commons company corporation county creative das der die el for
    foundation general hospital hotel inc institute lake las le les license los ltd museum new north of park public
    reserved rights river road saint san santa school software south states street the this united university
""")

# Context keywords that typically precede each PII kind, in English, German, French and Spanish.
_CUES = {
    "email": _words("contact correo courriel email mail write"),
    "ip": _words("address client host ip ipv login"),
    "card": _words(
        "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
    ),
    "phone": _words(
        "call cell fax handy mobile móvil phone tel telefon telephone teléfono tél téléphone"
    ),
    "national_id": _words("security social ssn taxpayer"),
    "iban": _words("account compte cuenta iban konto transfer"),
    "birth_date": _words(
        "birth birthday born dob geboren geburtsdatum nacida nacido nacimiento naissance née"
    ),
    "address": _words("address adresse anschrift dirección lives living resides ship"),
    "secret": _words(
        "apikey auth bearer contraseña credential key passwd password passwort secret token"
    ),
    "name": _words(
        "dear dr frau herr madame mme monsieur mr mrs ms name prof regards señor señora signed sincerely"
    ),
}

# Context keywords that typically precede non-personal identifiers, such as order or version numbers.
_NEGATIVE_CUES = _words("""
    article build checksum commit digest doi ean hash invoice isbn item md order part product published release
    revision serial sha sku ticket tracking updated version
""")


class Mention(NamedTuple):
    """A span's value and context, used as labeler input. The word lists are lowercased."""

    kind: str
    value: str
    words: list[str]
    before: str
    words_before: list[str]
    words_after: list[str]

    @classmethod
    def of(cls, text: str, span: Span) -> "Mention":
        """Build a mention from a span and its surrounding context."""
        value = text[span.start : span.end]
        before = text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start]
        after = text[span.end : span.end + _CONTEXT_CHARACTERS]
        words, words_before, words_after = (
            _WORD.findall(part.lower()) for part in (value, before, after)
        )
        return cls(
            span.kind,
            value,
            words,
            before,
            words_before[-_CONTEXT_WORDS:],
            words_after[:1],
        )


def _vote_strict_format(mention: Mention) -> int:
    pattern = _STRICT_SHAPES.get(mention.kind)
    return int(bool(pattern and pattern.fullmatch(mention.value)))


def _vote_check_digits(mention: Mention) -> int:
    if mention.kind == "card":
        return 1 if passes_luhn(extract_digits(mention.value)) else -1
    if mention.kind == "iban":
        iban = mention.value.replace(" ", "")
        return (
            1
            if int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
            == 1
            else -1
        )
    return -(
        mention.kind == "phone" and not 9 <= len(extract_digits(mention.value)) <= 15
    )


def _vote_placeholder(mention: Mention) -> int:
    is_repeated_word = mention.kind == "name" and len(set(mention.words)) == 1
    return -(is_repeated_word or len(set(filter(str.isalnum, mention.value))) < 2)


def _vote_known_first_word(mention: Mention) -> int:
    return int(mention.kind == "name" and mention.words[0] in _GIVEN_NAMES)


def _vote_known_last_word(mention: Mention) -> int:
    gazetteer = {"name": _FAMILY_NAMES, "address": _STREET_TYPES}.get(mention.kind)
    return int(bool(gazetteer) and mention.words[-1] in gazetteer)


def _vote_non_name_word(mention: Mention) -> int:
    return -(mention.kind == "name" and not _NON_NAME_WORDS.isdisjoint(mention.words))


def _vote_cue(mention: Mention) -> int:
    return int(not _CUES[mention.kind].isdisjoint(mention.words_before))


def _vote_negative_cue(mention: Mention) -> int:
    return -(not _NEGATIVE_CUES.isdisjoint(mention.words_before))


def _vote_missing_cue(mention: Mention) -> int:
    return _vote_cue(mention) - 1


class Labeler(NamedTuple):
    """A named voting function and its prior accuracy."""

    name: str
    vote: Callable[[Mention], int]
    prior_accuracy: float


LABELERS = (
    Labeler("regex: strict shape", _vote_strict_format, 0.95),
    Labeler("regex: check digits", _vote_check_digits, 0.95),
    Labeler("regex: placeholder", _vote_placeholder, 0.98),
    Labeler("gazetteer: first word", _vote_known_first_word, 0.85),
    Labeler("gazetteer: last word", _vote_known_last_word, 0.85),
    Labeler("gazetteer: impersonal word", _vote_non_name_word, 0.9),
    Labeler("context: cue", _vote_cue, 0.85),
    Labeler("context: counter cue", _vote_negative_cue, 0.9),
    Labeler("context: unannounced", _vote_missing_cue, 0.6),
)


def apply_labelers(mention: Mention) -> tuple[int, ...]:
    """Return each labeler's vote on the mention, in ``LABELERS`` order."""
    return tuple(labeler.vote(mention) for labeler in LABELERS)
