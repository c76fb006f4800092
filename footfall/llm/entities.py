"""Detect personally identifiable information (PII) in text with Spark regular expressions."""

import string
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    flatten,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)

# Common given names, by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emma Hannah Isabel Jane Jennifer"
        " Julia Laura Linda Lucía Maria Marie Mary Olivia Sarah Sophie Susan"
    ).split(),
    ("latin", "male"): (
        "Antonio Carlos Daniel David François George Hans James Javier John José Juan Jürgen Klaus"
        " Louis Lukas Michael Paul Peter Pierre Richard Robert Thomas William"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    ("greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

# Titles that precede a name.
HONORIFICS = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
)

# Gender-specific suffixes of Slavic and Greek surnames.
GENDERED_ENDINGS = "ski ska ová ов ова ев ева ин ина ский ская ος ου ης η".split()

# European country codes that prefix an IBAN.
IBAN_COUNTRIES = (
    "AD AL AT BA BE BG CH CY CZ DE DK EE ES FI FR GB GR HR HU IE IS IT LI LT LU LV MC MD ME MK MT"
    " NL NO PL PT RO RS SE SI SK SM TR UA"
).split()

# Cased letters and digits identify an entity. All other characters are formatting.
ALPHANUMERIC = r"[\p{LC}0-9]"
NON_ALPHANUMERIC = r"[^\p{LC}0-9]"

_START = rf"(?<!{ALPHANUMERIC})"
_END = rf"(?!{ALPHANUMERIC})"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX_PAIR = r"\p{XDigit}{2}"
_HEX_GROUP = r"(?::\p{XDigit}{1,4})"
_LABEL = r"[\p{LC}0-9-]{1,63}"
_NAME_WORD = r"(?:Ma?c|O')?\p{Lu}\p{Ll}{1,30}"
_GIVEN_NAME = "|".join(name for names in GIVEN_NAMES.values() for name in names)


class EntityPattern(NamedTuple):
    """A regex for one entity format. `lead` and `tail` match its non-identifying prefix and suffix.

    `context` is a lookaround assertion that must hold at the start of the match.
    """

    kind: str
    body: str
    lead: str = ""
    tail: str = ""
    context: str = ""


# Listed in order of precedence. Each pattern needs an entry in `PREFILTER_PATTERNS`.
IDENTIFIER_PATTERNS = (
    EntityPattern(
        "email",
        rf"{ALPHANUMERIC}[\p{{LC}}0-9._%+-]{{0,63}}+@{_LABEL}(?:\.{_LABEL}){{0,8}}",
        tail=r"\.\p{LC}{2,24}",
    ),
    EntityPattern(
        "ip_address",
        rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
        context=r"(?=\d)(?<!\d\.)",
    ),
    EntityPattern(
        "ipv6_address",
        rf"\p{{XDigit}}{{4}}(?:{_HEX_GROUP}{{7}}|{_HEX_GROUP}{{0,5}}:{_HEX_GROUP}{{1,6}})",
        context=r"(?=[23fF])",
    ),
    EntityPattern(
        "mac_address",
        rf"(?![\d-]{{17}}){_HEX_PAIR}(?:[:-]{_HEX_PAIR}){{5}}(?![:-]\p{{XDigit}})",
        context=rf"(?={_HEX_PAIR}[:-])(?<!\b{_HEX_PAIR}[:-])",
    ),
    EntityPattern(
        "iban",
        rf"(?:{'|'.join(IBAN_COUNTRIES)})\d\d ?[A-Z\d]{{4}}"
        r"(?: ?(?=[A-Z]{0,3}\d)[A-Z\d]{4}){1,6}(?: ?\d{1,3})?",
        context=r"(?=[A-Z]{2}\d\d(?: ?[A-Z\d]){11})",
    ),
    EntityPattern("card", r"\d{4}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})"),
    EntityPattern("national_id", r"\d{3}-\d{2}-\d{4}"),
    EntityPattern(
        "phone",
        r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        lead=r"(?:\+\d{1,3}[ .-])?",
    ),
    EntityPattern(
        "phone",
        r"\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}",
        lead=r"\+(?:\d{1,3}[ .-]|[17]|\d\d)",
    ),
    EntityPattern("secret", r"[A-Z0-9]{16}", lead="A[KS]IA"),
    EntityPattern("secret", r"[\w-]{20,255}", lead="gh[opsu]_|sk-|xox[bp]-"),
    EntityPattern(
        "secret",
        r"(?=[\w+/-]{0,254}\d)[\w+/-]{16,255}",
        context=r"""(?=[\w+/-]{16})(?<=(?i:key|token|secret|password)["']? ?[:=] ?["']?)""",
    ),
)
NAME_PATTERNS = (
    EntityPattern("given_name", _GIVEN_NAME),
    EntityPattern(
        "surname", r"\p{Lu}[\p{LC}']+?", tail=f"(?:{'|'.join(GENDERED_ENDINGS)})?"
    ),
)

# Every text with a mention matches one of these patterns; all other texts skip the full search.
# The patterns are grouped by the character class they start with.
PREFILTER_PATTERNS = {
    r"\p{Lu}": {
        "name": rf"(?=.\p{{Ll}}++\.? \p{{Lu}})(?:(?:{'|'.join(HONORIFICS)})\.?|{_GIVEN_NAME}) ",
        "access key": "A[KS]IA[A-Z0-9]{16}",
    },
    string.digits: {
        "ip address": r"\d(?:\.\d{1,3}){3}",
        "iban": r"(?<=[A-Z]{2})\d\d ?[A-Z\d]{4} ?[A-Z\d]{4}",
        "card": r"\d{4}(?:[ -]?\d){9}",
        "national id": r"\d{3}-\d{2}-\d{4}",
        "phone": r"(?<!\d)\d{3}[ .-]\d{4}",
    },
    r"@:=+_\-": {
        "email": rf"@(?:{_LABEL}\.){{1,9}}\p{{LC}}{{2}}",
        "ipv6 address": rf"{_HEX_GROUP}{{7}}|:{_HEX_GROUP}",
        "mac address": rf"(?:[:-]{_HEX_PAIR}){{5}}",
        "international phone": r"\+\d[\d ().-]{5}",
        "token": r"[_-](?<=gh[opsu]_|sk-|xox[bp]-)[\w-]{20}",
        "secret": r"""[:=](?= ?["']?[\w+/-]{16})(?<=(?i:key|token|secret|password)["']? ?[:=])""",
    },
}


def matches_prefilter(text: Column) -> Column:
    """Cheaply check for mentions, with no false negatives and few false positives; never null."""
    prefilter = "|".join(
        f"(?=[{start}])(?:{'|'.join(patterns.values())})"
        for start, patterns in PREFILTER_PATTERNS.items()
    )
    # Skipping runs of characters that can't start a match is faster than trying every position.
    no_match_pattern = rf"^(?:[^{''.join(PREFILTER_PATTERNS)}]+|(?!{prefilter}).)*+\z"
    return text.isNotNull() & ~text.rlike(no_match_pattern)


def extract_name_words(text: Column) -> Column:
    """Return the distinct words of names that follow an honorific or start with a given name."""
    prefix_pattern = (
        rf"(?:{'|'.join(HONORIFICS)})\.? |(?=(?:{_GIVEN_NAME}) {_NAME_WORD}{_END})"
    )
    name_pattern = (
        rf"(?:(?:{_GIVEN_NAME}) (?=(?:{_GIVEN_NAME}) ))?{_NAME_WORD}(?: {_NAME_WORD})?"
    )
    pattern = rf"(?=\p{{Lu}}){_START}(?:{prefix_pattern})({name_pattern}(?:-{_NAME_WORD})?){_END}"
    names = regexp_extract_all(text, lit(pattern), 1)
    return array_distinct(flatten(transform(names, lambda name: split(name, "[ -]"))))


def build_mention_pattern(name_words: Column) -> Column:
    """Build a regex that matches any identifier or any of `name_words`, anywhere in a text."""
    identifier_regexes = (
        f"{pattern.context}(?:{pattern.lead})(?:{pattern.body}){pattern.tail}"
        for pattern in IDENTIFIER_PATTERNS
    )
    alternatives = concat_ws("|", lit("|".join(identifier_regexes)), name_words)
    return concat(lit(f"{_START}(?:"), alternatives, lit(f"){_END}"))


def parsed(mention: Column, name_words: Column) -> Column:
    """Parse a mention into a struct of `kind`, `lead`, `body` and `tail`."""

    def parse_first_match(patterns: tuple[EntityPattern, ...]) -> Column:
        candidates = []
        for pattern in patterns:
            regex = f"^({pattern.lead})({pattern.body})({pattern.tail})$"
            fields = (
                regexp_extract(mention, regex, group).alias(field)
                for group, field in enumerate(("lead", "body", "tail"), start=1)
            )
            candidate = struct(lit(pattern.kind).alias("kind"), *fields)
            candidates.append(when(mention.rlike(regex), candidate))
        return coalesce(*candidates)

    is_name = array_contains(name_words, mention)
    return when(is_name, parse_first_match(NAME_PATTERNS)).otherwise(
        parse_first_match(IDENTIFIER_PATTERNS)
    )


def identity(kind: Column, body: Column) -> Column:
    """Return an entity's canonical form, dropping case and formatting where not significant."""
    return (
        when(kind.isin("secret", "ip_address", "given_name"), body)
        .when(kind.isin("email", "ipv6_address"), lower(body))
        .otherwise(lower(regexp_replace(body, NON_ALPHANUMERIC, "")))
    )
