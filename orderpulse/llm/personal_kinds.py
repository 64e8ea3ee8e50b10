"""PII kind definitions, with the validators and word lists the labelers use. Patterns are Java regular expressions.

Repeated groups use possessive quantifiers, and patterns only match from the start of a run of their characters. This
gives the same matches as the naive patterns, but in linear time and without recursion, regardless of run length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PiiKind:
    """The candidate pattern and labeling rules for one kind of PII. Word lists are whitespace-separated."""

    name: str
    pattern: str
    needs: str
    """Cheap prefilter regex. It must match every text that contains a match of ``pattern``."""
    is_valid: Callable[[Column], Column] | None = None
    """Strict validator for a match. Returns true, false, or null if the format is inconclusive."""
    base: bool = False
    """If true, valid matches are always reported and all others are dropped, regardless of the votes."""
    known: str = ""
    """Gazetteer: words that give a positive vote when found in a candidate."""
    excluded: str = ""
    """Gazetteer: words that give a negative vote when found in a candidate."""
    cues: str = ""
    """Context: words that give a positive vote when found shortly before a candidate."""
    counter_cues: str = ""
    """Context: words that give a negative vote when found shortly before a candidate."""
    trailing_cues: str = ""
    """Context: words that give a positive vote when found immediately after a candidate."""


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = F.transform(F.split(F.reverse(_extract_digits(match)), ""), luhn_term)
    return F.length(_extract_digits(match)).between(12, 19) & (
        F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    )


def _is_iban(match: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_mod97) == 1


def _make_regex_validator(
    yes: str = "(?!)", no: str = "(?!)"
) -> Callable[[Column], Column]:
    return lambda match: F.when(match.rlike(no), False).when(match.rlike(yes), True)


_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_LOCAL_PART = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"
_YEAR_PATTERN = "(?:19|20)[0-9]{2}"
_OBFUSCATED_SYMBOL_TEMPLATE = r" ?[\[({{]{word}[\])}}] ?"
_AT = _OBFUSCATED_SYMBOL_TEMPLATE.format(word="(?i:at)")
_DOT = _OBFUSCATED_SYMBOL_TEMPLATE.format(word="(?i:dot)")
_ALONE = r"(?<![\p{L}\p{N}])"
_ENDS = r"(?![\p{L}\p{N}])"
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}{1,24}+(?:-\p{Lu}\p{Ll}{1,24}+)?"
_TITLES = (
    "Dear|Dr|Frau|Herr|Madame|Miss|Mme|Monsieur|Mr|Mrs|Ms|Prof|Señor|Señora|Sr|Sra"
)

# Common English, German, French and Spanish words, grouped by what they indicate and sorted alphabetically.
_MAIL_DOMAINS = (
    "com de edu es fr gmail gmx gov hotmail icloud mail net org outlook proton uk yahoo"
)
_ROLE_ACCOUNTS = "abuse admin info noreply postmaster sales support webmaster"
_MAIL_CUES = "contact correo courriel email from kontakt mail mailto reach write"
_PHONE_CUES = "appelez call cell fax handy llame mobile móvil phone tel telefon telephone teléfono téléphone"
_NETWORK_CUES = "addr address client host ip ipv4 ipv6 login server"
_PAYMENT_CUES = "account amex card carte compte credit cuenta debit iban karte konto mastercard tarjeta visa"
_NUMBER_LABELS = "article build doi ean invoice isbn order part ref release serial sku ticket tracking version"
_STREET_SUFFIXES = (
    "Ave|Avenue|Blvd|Boulevard|Court|Drive|Lane|Place|Rd|Road|St|Street|Terrace|Way"
)
_GIVEN_NAMES = """
    ahmed alice ana andrea andreas anna anne antonio barbara carlos carmen charles christopher claire daniel david
    elizabeth emily emma fatima francisco françois hans helen isabel jacques james jane javier jean jennifer jessica
    john josé joseph juan julia jürgen karen klaus laura linda lisa lucía luis manuel margaret maria marie maría mary
    matthew michael michel mohammed monika nathalie nicolas olivia patricia paul peter petra philippe pierre priya
    richard robert sabine sarah sophie stefan susan thomas ursula wei william wolfgang
"""
_FAMILY_NAMES = """
    anderson becker bernard brown chen davis dubois dupont durand fernández fischer garcia garcía gonzález hoffmann
    johnson jones khan kim lefebvre leroy lópez martin martínez meyer miller moreau müller nguyen patel pérez
    rodríguez sánchez schmidt schneider singh smith taylor wagner wang weber williams wilson
"""
_NON_PERSON_WORDS = """
    airport avenue bank church city college company corporation county foundation general gmbh hospital hotel inc
    institute lake license ltd museum national new park public river road saint san santa school street united
    university
"""

PII_KINDS = (
    PiiKind(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@{_LABEL}(?:\.{_LABEL})++",
        needs="@",
        is_valid=lambda match: match.isNotNull(),
        base=True,
        known=_MAIL_DOMAINS,
        excluded=_ROLE_ACCOUNTS,
        cues=_MAIL_CUES,
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        needs="[0-9]",
        is_valid=lambda match: match.rlike(
            rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"
        ),
        base=True,
        cues=_NETWORK_CUES,
        counter_cues=_NUMBER_LABELS,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        needs="[0-9]",
        is_valid=_is_card,
        base=True,
        cues=_PAYMENT_CUES,
        counter_cues=_NUMBER_LABELS,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        needs="[0-9]",
        is_valid=lambda match: F.length(_extract_digits(match)).between(9, 15),
        base=True,
        cues=_PHONE_CUES,
        counter_cues=_NUMBER_LABELS,
    ),
    PiiKind(
        "spelled_email",
        rf"(?<!{_LOCAL_PART}){_LOCAL_PART}++(?:{_AT}| (?i:at) ){_LABEL}(?:(?:{_DOT}| (?i:dot) |\.){_LABEL})++",
        needs=rf"(?i)[\[({{ ](?:at(?:[\])}}]| {_LABEL}\.{_LABEL})|dot\b)",
        is_valid=_make_regex_validator(yes=_AT),
        known=_MAIL_DOMAINS,
        excluded=f"{_ROLE_ACCOUNTS} www",
        cues=_MAIL_CUES,
    ),
    PiiKind(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        needs=":[0-9A-Fa-f]{1,4}:",
        is_valid=lambda match: match.rlike("^(?:[^:]+:){7}[^:]+$|::"),
        cues=_NETWORK_CUES,
    ),
    PiiKind(
        "iban",
        rf"[A-Z](?<![\p{{L}}\p{{N}}].)[A-Z][0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?{_ENDS}",
        needs="[0-9]",
        is_valid=_is_iban,
        cues=_PAYMENT_CUES,
    ),
    PiiKind(
        "national_id",
        r"(?<![\w+-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        needs="[0-9]",
        is_valid=_make_regex_validator(yes="^", no="^(?:000|666|9)|-00-|-0000"),
        cues="security social ssn tax taxpayer",
        counter_cues=_NUMBER_LABELS,
    ),
    PiiKind(
        "local_phone",
        rf"(?<![\w+.-])(?:\([0-9]{{2,5}}\) ?|[0-9]{{2,5}}[ ./-])[0-9]{{2,8}}(?:[ .-][0-9]{{2,4}}){{0,3}}{_ENDS}",
        needs="[0-9]",
        is_valid=_make_regex_validator(
            yes=r"^(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$",
            no=r"^(?!(?:\D*\d){7,12}$)",
        ),
        cues=_PHONE_CUES,
        counter_cues=_NUMBER_LABELS,
    ),
    PiiKind(
        "account",
        rf"(?<![\w+.-])[0-9](?:[ -]?[0-9]){{7,18}}+{_ENDS}",
        needs="[0-9]",
        cues=f"{_PAYMENT_CUES} passport",
        counter_cues=_NUMBER_LABELS,
    ),
    PiiKind(
        "birth_date",
        rf"{_ALONE}(?:[0-3]?[0-9][./][0-3]?[0-9][./]{_YEAR_PATTERN}|{_YEAR_PATTERN}-[01][0-9]-[0-3][0-9]){_ENDS}",
        needs="[0-9]",
        cues="birth birthday born dob geboren geburtsdatum nacida nacido nacimiento naissance né née",
    ),
    PiiKind(
        "address",
        rf"{_ALONE}[0-9]{{1,5}} (?:{_CAPITALISED_WORD_PATTERN} ){{1,3}}(?:{_STREET_SUFFIXES}){_ENDS}",
        needs="[0-9]",
        known="ave avenue blvd boulevard lane rd road street",
        cues="address deliver home live lives resides ship",
    ),
    PiiKind(
        "person",
        rf"(?=\p{{Lu}}){_ALONE}(?!(?:{_TITLES}) ){_CAPITALISED_WORD_PATTERN}(?: \p{{Lu}}\.)?(?: {_CAPITALISED_WORD_PATTERN}){{1,2}}{_ENDS}",
        needs=r" (?<=[\p{L}]\.? )\p{Lu}",
        known=f"{_GIVEN_NAMES} {_FAMILY_NAMES}",
        excluded=_NON_PERSON_WORDS,
        cues=f"{_TITLES.lower().replace('|', ' ')} name named patient regards signed sincerely",
        trailing_cues="aged born dijo said sagte says wrote",
    ),
)
