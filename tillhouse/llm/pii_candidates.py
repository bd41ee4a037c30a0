"""Column expressions that extract candidate PII spans and their features from each text.

Patterns use possessive or bounded quantifiers, so matching takes linear time and long matches
do not need a deep stack.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.corpus import bind_once

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")


class Generator(NamedTuple):
    """A regex for one PII kind. Texts are prefiltered: a match must contain one of ``signs`` (by default, a digit)."""

    kind: str
    pattern: str
    signs: tuple[str, ...] = ()


# Strict formats. A match that passes validation is treated as PII regardless of the model.
BASE_GENERATORS = (
    Generator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ("@",),
    ),
    Generator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    Generator("card", r"[0-9](?:[\x20-]?[0-9])++"),
    Generator("phone", r"\+[0-9][\x20().0-9-]+[0-9]", ("+",)),
)

# Loose formats, tuned for recall. Their matches can overlap each other and the strict matches.
_AT = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
# The first lookbehind is cheap and short-circuits the second at nearly every position.
_SECRET_CUE_LOOKBEHIND = (
    r"(?<= is )(?<=(?i:password|passphrase|passwd|pwd|token|key) is )"
)
LOOSE_GENERATORS = (
    Generator(
        "email",
        rf"(?i)(?<![\p{{L}}\d._%+-])[\p{{L}}\d._%+-]++{_AT}[\p{{L}}\d-]++(?:{_DOT}[\p{{L}}\d-]++)++",
        (
            "@",
            *(
                template % at
                for at in ("at", "At", "aT", "AT")
                for template in (" %s ", "%s]", "%s)", "%s}")
            ),
        ),
    ),
    Generator(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])", (":",)
    ),
    Generator(
        "card", r"(?<!\d)(?:\d{13,19}|\d{4}([ .-])\d{4,6}\1\d{4,5}(?:\1\d{1,4})?)(?!\d)"
    ),
    Generator(
        "phone",
        r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ ./-])\d{3,4}[ .-]?\d{3,4}(?!\d)",
    ),
    Generator("phone", r"(?<![\w+])[+(]?\d(?:[ ()./-]{0,2}\d){6,14}(?!\d)"),
    Generator("national_id", r"(?<![\d-])\d{3}([ -])\d{2}\1\d{4}(?![\d-])"),
    Generator("iban", r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    Generator("secret", r"""(?<=[=:] ?["']?)[^\s"',;]{6,}+""", ("=", ":")),
    Generator("secret", _SECRET_CUE_LOOKBEHIND + r"""[^\s"',;]{6,}+""", (" is ",)),
    Generator("secret", r"(?<![\w-])(?=[\w-]*\d)[\w-]{20,}+"),
    Generator("secret", r"\bAKIA[A-Z0-9]{16}\b", ("AKIA",)),
)

# Context keywords for each PII kind, and for numbers and codes that only resemble PII.
CUES = {
    "email": "mail|email|contact|write|reach",
    "ip": "ip|ipv6|host|address|client",
    "card": "card|visa|mastercard|amex|carte|karte|tarjeta",
    "phone": "phone|tel|telephone|telefon|teléfono|téléphone|call|ring|dial|text|whatsapp|mobile|cell|fax",
    "national_id": "ssn|social security|taxpayer|national id",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "secret": "password|passphrase|passwd|pwd|passwort|secret|token|key|apikey|bearer",
}
NON_PII_CUES = "order|invoice|isbn|version|commit|checksum|serial|tracking|total|price|date|ref|part|page|id"

_CONTEXT_CHARS = 24
_SCAN_BLOCK = 256
_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_DATE_PATTERN = r"^(?:(?:19|20)\d\d[./-][01]?\d[./-][0-3]?\d|[0-3]?\d[./-][0-3]?\d[./-](?:19|20)\d\d|(?:19|20)\d\d-20\d\d$)"


def find_matches(text: Column, generators: tuple[Generator, ...]) -> Column:
    """Return each generator's leftmost, non-overlapping matches in a non-null text.

    Each match is a struct of ``generator`` (its index in the tuple), ``kind``, ``start``, ``end`` (code
    points, end exclusive), ``value``, and the context immediately ``before`` and ``after`` it.
    """

    def search(index: int, generator: Generator, has_digit: Column) -> Column:
        may_match = (
            reduce(or_, map(text.contains, generator.signs))
            if generator.signs
            else has_digit
        )
        generator_fields = (
            F.lit(index).alias("generator"),
            F.lit(generator.kind).alias("kind"),
        )
        gaps = F.split(text, generator.pattern).alias("gaps")
        return bind_once(
            F.when(may_match, F.regexp_extract_all(text, F.lit(generator.pattern), 0)),
            lambda values: F.when(
                F.size(values) > 0,
                F.struct(*generator_fields, values.alias("values"), gaps),
            ),
        )

    def locate_matches(result: Column) -> Column:
        # A match's start offset is the total length of all preceding gaps and matches.
        lengths = F.transform(
            result.values, lambda value, n: F.length(result.gaps[n]) + F.length(value)
        )

        def build_match(offset: Column, n: Column) -> Column:
            start = offset + F.length(result.gaps[n])
            return F.struct(
                result.generator.alias("generator"),
                result.kind.alias("kind"),
                start.alias("start"),
                (start + F.length(result.values[n])).alias("end"),
                result.values[n].alias("value"),
                F.right(result.gaps[n], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(result.gaps[n + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            )

        return F.transform(exclusive_scan(lengths, lambda acc, x: acc + x), build_match)

    results = bind_once(
        text.rlike("[0-9]"),
        lambda has_digit: F.array(
            *(search(n, g, has_digit) for n, g in enumerate(generators))
        ),
    )
    return F.flatten(F.transform(F.array_compact(results), locate_matches))


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an integer array, starting from 0.

    Each append copies the array, so values are processed in blocks to keep long inputs cheap.
    """

    def scan(items: Column, initial: Column) -> Column:
        def accumulate(acc: Column, item: Column) -> Column:
            return F.array_append(acc, combine(F.element_at(acc, -1), item))

        return F.slice(
            F.aggregate(items, F.array(initial), accumulate), 1, F.size(items)
        )

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_SCAN_BLOCK))
        return F.transform(starts, lambda start: F.slice(items, start, _SCAN_BLOCK))

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda a, b: combine(a, b)),
        )
        return F.flatten(F.zip_with(blocks, scan(totals, F.lit(0)), scan))

    return bind_once(bind_once(values, split_into_blocks), scan_blocks)


def passes_base_check(match: Column) -> Column:
    digits = _extract_digits(match.value)
    return (
        F.when(
            match.kind == "ip",
            match.value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
        )
        .when(
            match.kind == "card",
            F.length(digits).between(14, 19) & (luhn_sum(digits) % 10 == 0),
        )
        .when(match.kind == "phone", F.length(digits).between(10, 15))
        .otherwise(True)
    )


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum of a digit string. The sum of a valid number is divisible by 10."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.ascii(
                F.when(
                    index % 2 == 1, F.translate(digit, "0123456789", "0246813579")
                ).otherwise(digit)
            )
            - 48
        )

    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), weight_digit),
        F.lit(0),
        lambda a, b: a + b,
    )


def extract_features(match: Column) -> Column:
    """Build the feature vector for a loose match from its generator, format and context."""
    value, before = match.value, F.lower(match.before)

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    def follows_cue(cues: str) -> Column:
        return before.rlike(rf"(?<!\p{{L}})(?:{cues})(?!\p{{L}})")

    generator_features = [
        match.generator == index for index in range(len(LOOSE_GENERATORS))
    ]
    format_features = [
        F.length(value),
        *map(
            count_matches,
            (
                r"\d",
                r"\d+",
                r"\p{Ll}",
                r"\p{Lu}",
                " ",
                r"\.",
                "-",
                "/",
                ":",
                "_",
                r"[\[({]",
                "@",
            ),
        ),
        F.size(F.array_distinct(F.split(value, ""))),
        F.length(F.regexp_extract(value, r"^\D*(\d*)", 1)),
        F.length(F.regexp_extract(F.reverse(value), r"^\D*(\d*)", 1)),
        F.length(_extract_digits(value)).between(13, 19)
        & (luhn_sum(_extract_digits(value)) % 10 == 0),
        *map(
            value.rlike,
            (
                _DATE_PATTERN,
                r"^\+",
                "^0",
                "^[2-6]",
                r"^\p{XDigit}+$",
                r"(?i)\W(?:com|org|net|edu|\w\w)$",
            ),
        ),
    ]
    context_features = [
        F.coalesce(
            *(
                F.when(match.kind == kind, follows_cue(cues))
                for kind, cues in CUES.items()
            )
        ),
        follows_cue(NON_PII_CUES),
        before.rlike(r"\d[ .,/-]?$"),
        before.rlike(r"[$€£#] ?$"),
        before.rlike(r"""[=:] ?["']?$"""),
        match.after.rlike(r"^[ .,/:-]?\d"),
    ]
    return F.array(
        *(
            feature.cast("int")
            for feature in (*generator_features, *format_features, *context_features)
        )
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")
