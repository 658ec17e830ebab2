"""PII kinds, each with its candidate pattern and the rules used by the labelers.

Patterns use Java regex syntax. Possessive quantifiers and lookbehinds keep matching linear and
avoid stack overflows, even on a megabyte of text with no spaces.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers: frequent given names and family names in English, French, German and Spanish.
GIVEN_NAMES = """
    Alice Ana Andrea Andreas Anna Anne Antonio Barbara Camille Carlos Carmen Catherine Charles
    Christian Claire Daniel David Elena Elizabeth Emily Emma Francisco Hans Isabel James Jane Javier
    Jean Jennifer Jessica John José Joseph Juan Julia Karen Klaus Laura Linda Lisa Louis Lucía Luis
    Manuel Maria María Marie Mark Mary Michael Michel Monika Nathalie Patricia Paul Peter Philippe
    Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
""".split()
FAMILY_NAMES = """
    Anderson Becker Bernard Brown Davis Dubois Durand Fernández Fischer García González Hoffmann
    Johnson Jones Leroy López Martin Martínez Meyer Miller Moreau Müller Pérez Petit Rodríguez
    Sánchez Schmidt Schneider Smith Taylor Wagner Weber Williams Wilson
""".split()
# Words that mark a capitalised phrase as a place or an organisation.
PLACE_WORDS = """
    Airport Avenue Bank City College Company County Foundation Hospital Hotel Institute Lake License
    Museum New North Park River Road Saint San School South Street United University
""".split()
# Titles and greetings that precede a name.
NAME_CUES = (
    "Attn Contact Dear Dr Frau Herr Madame Mme Monsieur Mr Mrs Ms Prof Sr Sra".split()
)
# Common top-level domains, and countries that issue IBANs.
DOMAINS = "com net org edu gov info io ca ch de es eu fr it nl uk us".split()
IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE".split()


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Candidates match ``pattern``, which only runs on text that passes the cheap ``hint`` prefilter.
    For a ``base`` kind, a match is reported if and only if it is ``valid``. For other kinds,
    validity is one vote among several, and may be null to abstain. The remaining fields are
    regexes: ``listed`` matches gazetteer entries, ``harmless`` matches known non-PII values, and
    ``cues`` matches the preceding text.
    """

    name: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column]
    listed: str
    harmless: str
    cues: str
    base: bool = False


def _alternation_pattern(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _preceding_cue_pattern(words: str) -> str:
    return rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})[^\n]{{0,16}}\z"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_valid_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_valid_card(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = (
        F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
    )
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), passes_luhn
    ).otherwise(False)


def _is_valid_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_mod97) == 1


_MAIL_CUES = _preceding_cue_pattern(
    "e-?mail|mail|mailto|contact|write to|courriel|correo"
)
_PHONE_CUES = _preceding_cue_pattern(
    "phone|tel|call|mobile|fax|cell|telefon|téléphone|teléfono"
)
_OBFUSCATED_DOT_PATTERN = r"(?:\.| ?[\[(]dot[\])] ?)"

KINDS = (
    PiiKind(
        "email",
        hint="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        valid=lambda value: F.lit(True),
        listed=rf"(?i)\.{_alternation_pattern(DOMAINS)}$",
        harmless="(?i)^(?:no-?reply|info|support|admin|webmaster|sales)@",
        cues=_MAIL_CUES,
        base=True,
    ),
    PiiKind(
        "ip",
        hint="[0-9]",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        valid=_is_valid_ip,
        listed=r"^(?:10|192\.168|172\.(?:1[6-9]|2[0-9]|3[01]))\.",
        harmless=r"^(?:0|127|255)\.",
        cues=_preceding_cue_pattern("ip|host|server|client|address|from"),
        base=True,
    ),
    PiiKind(
        "card",
        hint="[0-9]",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        valid=_is_valid_card,
        listed="^(?:4|5[1-5]|2[2-7]|3[47]|6011|65).{11,}",
        harmless="^(?:19|20)[0-9]{2}$",
        cues=_preceding_cue_pattern(
            "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta"
        ),
        base=True,
    ),
    PiiKind(
        "phone",
        hint="[0-9]",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        valid=lambda value: F.length(_extract_digits(value)).between(9, 15),
        listed=r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
        harmless=r"^\+(?:1\D*)?8(?:00|66|77|88)",
        cues=_PHONE_CUES,
        base=True,
    ),
    PiiKind(
        "secret",
        hint="[0-9]|A[KS]IA",
        pattern=r"(?<![\w-])(?=[A-Za-z_-]*+[0-9]|A[KS]IA[A-Z]{16}\b)"
        r"(?=[0-9_-]*+[A-Za-z])[\w-]{8,}+",
        valid=lambda value: F.when(
            value.rlike("^[A-Z0-9]{20}$|^[a-z]+[_-][\\w-]{20,}$"), True
        ),
        listed="^(?:AKIA|ASIA|AIza|gh[opsu]_|glpat-|sk[_-]|xox[abp]-)",
        harmless=r"(?i)^(?:[a-z]+[_-]?[0-9]{1,4}|[0-9]+(?:st|nd|rd|th)?(?:-[a-z]+)++)$",
        cues=r"(?iu)(?:password|passwd|pwd|passwort|mot de passe|contraseña|secret|token|key)"
        r"""["']?\s*(?:[=:]|\bis\b)\s*["']?\z|\bBearer \z""",
    ),
    PiiKind(
        "ssn",
        hint="[0-9]",
        pattern="(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        valid=lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
        listed="^(?!000|666)(?:[0-6]|7[0-6])",
        harmless="^123-45-6789$",
        cues=_preceding_cue_pattern("ssn|social security|taxpayer"),
    ),
    PiiKind(
        "iban",
        hint="[0-9]",
        pattern=r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        valid=_is_valid_iban,
        listed=f"^{_alternation_pattern(IBAN_COUNTRIES)}",
        harmless="^XX|^..00",
        cues=_preceding_cue_pattern("iban|account|konto|compte|cuenta"),
    ),
    PiiKind(
        "localphone",
        hint="[0-9]",
        pattern=r"(?<![0-9+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        valid=lambda value: _extract_digits(value).rlike("^[2-9]..[2-9]"),
        listed=r"^\(?[2-9][01]",
        harmless=r"^\(?8(?:00|66|77|88)",
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "spelledemail",
        hint=r"[\[(]",
        pattern=rf"(?<![\w.%+-])[\w.%+-]++ ?[\[(]at[\])] ?[\w-]++(?:{_OBFUSCATED_DOT_PATTERN}[\w-]++)++",
        valid=lambda value: F.lit(True),
        listed=rf"(?i)\b{_alternation_pattern(DOMAINS)}$",
        harmless=r"(?i)^(?:no-?reply|info|support|admin|webmaster|sales)\b",
        cues=_MAIL_CUES,
    ),
    PiiKind(
        "name",
        hint=" ",
        pattern=rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_alternation_pattern(NAME_CUES)} )"
        r"\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++){1,2}+",
        valid=lambda value: F.when(
            value.rlike(
                f"(?:^| ){_alternation_pattern(GIVEN_NAMES)} (?:.* )?{_alternation_pattern(FAMILY_NAMES)}$"
            ),
            True,
        ).when(
            ~value.rlike(
                f"(?:^| ){_alternation_pattern(GIVEN_NAMES + FAMILY_NAMES)}(?: |$)"
            ),
            False,
        ),
        listed=f"(?:^| ){_alternation_pattern(GIVEN_NAMES)} ",
        harmless=f"(?:^| ){_alternation_pattern(PLACE_WORDS)}(?: |$)",
        cues=rf"(?i)(?<!\p{{L}})(?:{_alternation_pattern(NAME_CUES)}|name is|name|signed by|regards)[.:,]?\s\z",
    ),
)
BASE_KINDS = tuple(kind.name for kind in KINDS if kind.base)
