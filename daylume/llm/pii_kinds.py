"""PII kind definitions: the patterns that generate candidate spans, and the rules each labeler applies to them.

Patterns are Java regular expressions. Lookbehinds and possessive quantifiers keep matching linear in time and avoid
stack overflows on arbitrarily long runs of letters or digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    transform,
    translate,
    when,
)


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII. A labeler abstains if its field is unset.

    Candidates are the leftmost, non-overlapping matches of ``pattern``. ``sign`` is a prefilter regex: texts that do
    not match it are skipped. If the kind is ``certain``, ``valid`` alone classifies its candidates, which then serve as
    labeled examples for training.

    - Regex labelers: ``valid`` votes positive or negative; ``shape`` votes positive for a span in the typical format.
    - Gazetteer labelers: ``listed`` votes positive for a span with a known name or prefix; ``excluded`` votes negative.
    - Context labelers: a word from ``cues`` shortly before a span votes positive; one from ``NEGATIVE_CUES``, negative.
    """

    name: str
    pattern: str
    sign: str | None = None
    certain: bool = False
    valid: Callable[[Column], Column] | None = None
    shape: str | None = None
    listed: str | None = None
    excluded: str | None = None
    cues: str | None = None


def build_alternation_pattern(words: str) -> str:
    """Build a regex matching any of the whitespace-separated ``words``, where ``_`` represents a space."""
    return "(?:" + "|".join(word.replace("_", " ") for word in words.split()) + ")"


# Common given names and surnames in English, French, German and Spanish.
GIVEN_NAMES = """Alejandro Alice Ana Andrea Andreas Andrew Anna Anne Antonio Barbara Carlos Carmen Catherine Charles
Christopher Claire Daniel David Elena Elizabeth Emily Emma Francisco François Hans Isabel Isabelle Jacques James Jane
Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucía Luis Manuel Margaret
Maria María Marie Mary Matthew Michael Michel Miguel Monika Nathalie Nicolas Patricia Paul Peter Philippe Pierre
Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"""
SURNAMES = """Anderson Becker Bernard Brown Davis Dubois Durand Fernández Fischer García González Hoffmann Jackson
Johnson Jones Lefebvre Leroy López Martin Martínez Meyer Miller Moore Moreau Müller Pérez Rodríguez Sánchez Schmidt
Schneider Schulz Smith Taylor Thompson Wagner Weber Williams Wilson"""

# Words indicating that a capitalized phrase names a location, organization or other non-person entity.
NON_PERSON_WORDS = """Academy Airport Avenue Bank Bridge Church City College Company County Foundation Hall Hospital Hotel
Institute Lake License Museum Park Prize River Road Saint San Santa School Square Station Street University"""

# Street types that follow or precede the street name.
STREET_SUFFIXES = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Street Terrace"
)
STREET_PREFIXES = "allée avenida avenue boulevard calle chemin rue"

# Placeholder values used in documentation instead of real secrets.
PLACEHOLDERS = "changeme example none null password placeholder redacted required secret undefined your"

# Words indicating that the following number is a non-personal identifier.
NEGATIVE_CUES = "build chapter invoice isbn item model order page part release section serial sku tracking version"

PHONE_CUES = "call cell fax mobile móvil phone portable tel telefon teléfono telephone téléphone tél"


def _extract_digits(span: Column) -> Column:
    return regexp_replace(span, "[^0-9]", "")


def _is_card_number(span: Column) -> Column:
    """Return whether the span has 14 to 19 digits and passes the Luhn check."""

    def luhn_value(digit: Column, pos: Column) -> Column:
        return (
            when(pos % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    values = transform(regexp_extract_all(reverse(span), lit("[0-9]"), 0), luhn_value)
    passes_luhn = aggregate(values, lit(0), lambda acc, x: acc + x) % 10 == 0
    return when(length(_extract_digits(span)).between(14, 19), passes_luhn).otherwise(
        False
    )


def _is_iban(span: Column) -> Column:
    """Validate the IBAN checksum: with its first four characters moved to the end, the number must be 1 modulo 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = regexp_replace(span, "^(.{4})(.*)", "$2$1")
    return (
        aggregate(
            regexp_extract_all(rotated, lit("[A-Z0-9]"), 0), lit(0), update_remainder
        )
        == 1
    )


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}{1,24}+"
_LEFT_BOUNDARY = r"(?<![\p{L}\p{N}+(/.-])(?<![0-9)] )"
_RIGHT_BOUNDARY = r"(?![\p{L}\p{N}]|[ ./-][0-9])"
DIGIT = "[0-9]"

PII_KINDS = (
    PiiKind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        sign="@",
        certain=True,
        valid=lambda span: lit(True),
        shape=r"\.[A-Za-z]{2,12}$",
        listed=rf"(?i)\.{build_alternation_pattern('com de edu es fr gov io net org uk')}$",
        excluded=rf"(?i)^{build_alternation_pattern('admin contact info no-reply noreply sales support webmaster')}@",
        cues="contact correo courriel e-mail email mail mailto",
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        sign=DIGIT,
        certain=True,
        valid=lambda span: span.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        shape=r"^[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}$",
        excluded=r"^(?:0|127|255)\.",
        cues="address client host ip server",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        sign=DIGIT,
        certain=True,
        valid=_is_card_number,
        shape=r"^[0-9]{4}(?:[ -]?[0-9]{4}){3}$",
        listed=r"^(?:3[47]|4|5[1-5]|6011).{11}",
        cues="amex card carte karte mastercard tarjeta visa",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        sign=DIGIT,
        certain=True,
        valid=lambda span: length(_extract_digits(span)).between(10, 15),
        shape=r"^\+[0-9]{1,3}[ .-]",
        listed=rf"^\+{build_alternation_pattern('1 33 34 39 44 49 52 55 61 81 82 86 91')}",
        cues=PHONE_CUES,
    ),
    PiiKind(
        "phone",
        rf"(?=[(0-9]){_LEFT_BOUNDARY}(?:\([0-9]{{2,5}}\) ?|[0-9]{{2,5}}[ ./-])"
        rf"[0-9]{{2,8}}+(?:[ .-][0-9]{{2,4}}+){{0,3}}+{_RIGHT_BOUNDARY}",
        sign=DIGIT,
        valid=lambda span: when(~length(_extract_digits(span)).between(7, 12), False),
        shape=r"^(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}$|^0[1-9](?:[ .][0-9]{2}){4}$",
        excluded=r"^\(?8(?:00|66|77|88)\b|^(?:19|20)[0-9]{2}[/-]",
        cues=PHONE_CUES,
    ),
    PiiKind(
        "ssn",
        rf"(?=[0-9]){_LEFT_BOUNDARY}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_RIGHT_BOUNDARY}",
        sign=DIGIT,
        valid=lambda span: ~span.rlike("^(?:000|666|9)|-00-|-0000"),
        cues="social_security ssn",
    ),
    PiiKind(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        sign=DIGIT,
        valid=_is_iban,
        cues="account compte cuenta iban konto",
    ),
    PiiKind(
        "birthdate",
        rf"(?=[0-9]){_LEFT_BOUNDARY}(?:[0-9]{{1,2}}[./-][0-9]{{1,2}}[./-][0-9]{{4}}|[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})"
        + _RIGHT_BOUNDARY,
        sign=DIGIT,
        valid=lambda span: when(~span.rlike("(?:19|20)[0-9]{2}"), False),
        cues="birth birthday born dob geboren geburtsdatum nacida nacido nacimiento naissance né née",
    ),
    PiiKind(
        "address",
        rf"(?=[0-9]){_LEFT_BOUNDARY}[0-9]{{1,5}}+,?(?: {build_alternation_pattern(STREET_PREFIXES)}(?: d[eu]s?+)?(?: la)?)?"
        rf"(?: {_CAPITALISED_WORD}){{1,4}}+",
        sign=DIGIT,
        listed=rf"\p{{Ll}} {build_alternation_pattern(STREET_SUFFIXES)}(?!\p{{L}})| {build_alternation_pattern(STREET_PREFIXES)} ",
        cues="address adresse dirección habite lives_at resides_at ship_to",
    ),
    PiiKind(
        "name",
        rf"\p{{Lu}}(?<![\p{{L}}\p{{N}}].)\p{{Ll}}{{1,24}}+(?<!Mr|Mrs|Ms|Dr|Dear|Herr|Frau|Monsieur|Madame|Señor|Señora)"
        rf"(?: {_CAPITALISED_WORD}){{1,3}}+(?![\p{{L}}\p{{N}}])",
        listed=rf"(?:^| ){build_alternation_pattern(GIVEN_NAMES)} | {build_alternation_pattern(SURNAMES)}$",
        excluded=rf"(?:^| ){build_alternation_pattern(NON_PERSON_WORDS)}(?: |$)",
        cues="dear dr frau herr madame monsieur mr mrs ms my_name_is señor señora signed",
    ),
    PiiKind(
        "credential",
        r"(?<=[=: \"'])(?<=(?i:password|passwd|pwd|secret|token|api[_-]?key)[\"']? ?[=:] ?[\"']?)[^\s\"'=:,;]{6,}+",
        sign="[=:]",
        shape=r"^(?=.*[0-9])(?=.*\p{L})",
        excluded=rf"(?i)^(?:{build_alternation_pattern(PLACEHOLDERS)}|[$<{{*]|xxx)",
    ),
)
