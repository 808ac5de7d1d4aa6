"""Generate candidate PII spans and extract their format and context features.

The patterns favor recall, so candidates may overlap. A match of one of the four strict patterns
that also passes validation is marked as certain; all other candidates are left to the classifier.
"""

import ipaddress
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")
CERTAIN_KINDS = PII_KINDS[:4]

CONTEXT_CHARS = 28


class Span(NamedTuple):
    """A PII kind and its code point range, from ``start`` to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    return "".join(_NUMBER_RE.findall(value))


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def iban_remainder(account: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in account[4:] + account[:4])) % 97


def _is_ip_address(value: str) -> bool:
    if ":" not in value:
        return all(
            int(octet.lstrip("0")[:4] or 0) <= 255
            for octet in _NUMBER_RE.findall(value)
        )
    try:
        return ipaddress.ip_address(value).version == 6
    except ValueError:
        return False


_VALIDATORS: dict[str, Callable[[str], object]] = {
    "email": lambda value: True,
    "ip": _is_ip_address,
    "card": lambda value: 13 <= len(digits := extract_digits(value)) <= 19
    and passes_luhn(digits),
    "phone": lambda value: 9 <= len(extract_digits(value)) <= 15,
    "national_id": regex.compile(r"(?!000|666|9)...\D?(?!00)..\D?(?!0000)").match,
    "iban": lambda value: iban_remainder(value.replace(" ", "")) == 1,
    "secret": lambda value: len(set(value)) >= 12,
}

# The leading assertions do not affect matches; they keep the search linear on long runs of letters.
_STRICT_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]++)++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(](?:dot|\.)[\])] ?)"
_LOOSE_PATTERNS = {
    "email": rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{0,8}}",
    "ip": (
        r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}\b"
        rf"|(?<![0-9])[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}+){{3}}"
    ),
    "card": r"(?<![0-9])[0-9]{4}(?:(?:[ .-]?[0-9]{4}){3}|[ -]?[0-9]{6}[ -]?[0-9]{5})(?![0-9])",
    "phone": r"(?<![\w+(])(?=(?:[ ()+./-]{0,2}[0-9]){7})\+?\(?[0-9]+(?:\)?[ ./-]?\(?[0-9]++){0,5}+",
    "national_id": r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}",
}
# Fixed-length formats find the correct end offset even when another number follows immediately.
_FIXED_FORMAT_PATTERNS = {
    "phone": (
        r"(?:\+[0-9]{1,3} ?)?(?:\([0-9]{3}\) ?|\b[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}\b"
        r"|(?:\+[0-9]{2} |\b0)(?:[0-9](?: [0-9]{2}){4}|[0-9]{2}(?: [0-9]{4}){2})\b"
        r"|\b0[0-9]{3} [0-9]{7}\b|\+?\b[0-9]{10,13}\b|\b[0-9]{3}-[0-9]{4}\b"
    )
}
_CANDIDATE_PATTERNS = [
    (kind, regex.compile(pattern), patterns is _STRICT_PATTERNS)
    for patterns in (_LOOSE_PATTERNS, _FIXED_FORMAT_PATTERNS, _STRICT_PATTERNS)
    for kind, pattern in patterns.items()
]

# Candidates never span lines and always contain a digit or an at sign, so other lines are skipped.
TRIGGER_PATTERN = r"[0-9@]|[\[(][aA][tT][\])]"
_TRIGGER_RE = regex.compile(TRIGGER_PATTERN)
_NUMBER_RE = regex.compile(r"[0-9]+")

# Context keywords that indicate each kind of PII, and those that indicate non-PII numbers and codes.
PII_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "write to", "contact", "correo", "courriel"),
    "ip": ("ip", "ip address", "host", "client", "connected from", "remote"),
    "card": (
        "card",
        "card number",
        "visa",
        "mastercard",
        "amex",
        "carte",
        "karte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "teléfono",
        "téléphone",
    ),
    "national_id": ("ssn", "social security", "tax id", "national id"),
    "iban": ("iban", "account", "transfer to", "konto", "cuenta", "compte"),
    "secret": ("token", "key", "api_key", "secret", "password", "bearer"),
}
NON_PII_KEYWORDS = (
    *(
        "order",
        "invoice",
        "tracking",
        "ticket",
        "serial",
        "part",
        "sku",
        "isbn",
        "reference",
    ),
    *(
        "version",
        "release",
        "build",
        "commit",
        "checksum",
        "sha256",
        "md5",
        "uuid",
        "section",
    ),
    *("total", "price", "population", "date", "timestamp", "pages", "score"),
)


def _compile_keyword_pattern(keywords: tuple[str, ...]) -> regex.Pattern:
    """Compile a pattern that matches any of the keywords with no digits after it.

    A keyword followed by a number refers to that number rather than to the candidate.
    """
    return regex.compile(r"(?i)(?<!\p{L})\L<words>(?!\p{L})[^0-9]*\Z", words=keywords)


_KEYWORD_PATTERNS = {
    kind: _compile_keyword_pattern(words) for kind, words in PII_KEYWORDS.items()
}
_LEFT_CONTEXT_PATTERNS = [
    _compile_keyword_pattern(NON_PII_KEYWORDS),
    *map(regex.compile, (r"[$€£#] ?\Z", r"[=:] ?[\"']?\Z", r"[\pL_/-]\Z")),
    *map(regex.compile, (r"[0-9)][.,/:-]?\Z", r"(?<![0-9.-])[0-9]{1,4}\)? \Z")),
]
_RIGHT_CONTEXT_PATTERNS = [
    *map(
        regex.compile, (r"[.,/:-]?[0-9(]", r" [0-9]{1,4}(?![0-9])", r"[\pL_]|[./-]\pL")
    )
]
_SHAPE_PATTERNS = [
    *map(regex.compile, (r"^\+", r"^\(", r"^0", r"^[0-9a-fA-F]+$", r"^[A-Za-z]{2,4}_")),
    regex.compile(r"\b(?:19|20)[0-9]{2}\b"),
    regex.compile(r"^[1-9][0-9]{0,2}(?:[ .][0-9]{3})++$"),
    regex.compile(rf"(?i){_DOT}\pL{{2,24}}$"),
]


def find_candidates(text: str) -> dict[Span, bool]:
    """Map each candidate span in the text to whether it is certain (a validated strict match)."""
    candidates = {}
    for line_start, line in _lines_to_search(text):
        for kind, pattern, is_strict in _CANDIDATE_PATTERNS:
            for match in pattern.finditer(line):
                span = Span(kind, line_start + match.start(), line_start + match.end())
                is_certain = is_strict and bool(_VALIDATORS[kind](match[0]))
                if (
                    is_certain
                    or kind != "card"
                    or 12 <= len(extract_digits(match[0])) <= 20
                ):
                    candidates[span] = is_certain
    return candidates


def features(text: str, span: Span) -> list[float]:
    """Build a candidate's feature vector from its kind, format, and left and right context."""
    value = text[span.start : span.end]
    left_context = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    right_context = text[span.end : span.end + CONTEXT_CHARS]
    digit_runs = [len(number) for number in _NUMBER_RE.findall(value)] or [0]
    flags = (
        *(span.kind == kind for kind in PII_KINDS),
        _VALIDATORS[span.kind](value),
        _KEYWORD_PATTERNS[span.kind].search(left_context),
        *(pattern.search(left_context) for pattern in _LEFT_CONTEXT_PATTERNS),
        *(pattern.match(right_context) for pattern in _RIGHT_CONTEXT_PATTERNS),
        *(pattern.search(value) for pattern in _SHAPE_PATTERNS),
    )
    sizes = (
        len(value),
        sum(digit_runs),
        len(digit_runs),
        digit_runs[0],
        digit_runs[-1],
        min(digit_runs),
        max(digit_runs),
    )
    case_ratios = (
        sum(map(predicate, value)) / len(value)
        for predicate in (str.isupper, str.islower)
    )
    return [*map(float, (*map(bool, flags), *sizes, *map(value.count, " -./:")))] + [
        *case_ratios
    ]


def _lines_to_search(text: str) -> Iterator[tuple[int, str]]:
    end = 0
    while trigger := _TRIGGER_RE.search(text, end):
        start = text.rfind("\n", 0, trigger.start()) + 1
        end = text.find("\n", trigger.end()) + 1 or len(text)
        yield start, text[start:end]
