"""High-recall patterns that generate candidate PII spans, and the features used to filter out false positives."""

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from grainhouse.llm.pii.patterns import KINDS, Span, extract_digits, is_card, is_phone

# Maximum distance a candidate extends from its trigger (a digit, at sign or spelled-out dot).
_SEARCH_RADIUS = 200
_TRIGGER_PATTERN = r"[0-9@(\[](?:(?<=[0-9@])[0-9@]*|(?i:at|dot)[)\]])"
_CONTEXT_CHARS = 32

_AT_PATTERN = r"(?: ?@ ?| ?[(\[]at[)\]] ?| at )"
_DOT_PATTERN = r"(?:\.| ?[(\[]dot[)\]] ?| dot )"
_MONTH_PATTERN = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"

# Context words indicating that the number that follows is not PII.
_NON_PII_CUES = (
    "order invoice ref reference tracking serial isbn sku part version release build commit checksum hash sha "
    "total price population timestamp section page published updated posted"
).split()


def _is_ip_address(value: str) -> bool:
    try:
        return bool(ipaddress.ip_address(value))
    except ValueError:
        return False


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _make_regex_validator(pattern: str) -> Callable[[str], bool]:
    return lambda value: re.search(pattern, value) is not None


class _CandidateGenerator(NamedTuple):
    """High-recall `patterns` for one PII kind, a `check` that true positives usually pass, and context `cues`."""

    patterns: list[str]
    check: Callable[[str], bool]
    cues: list[str]


_CANDIDATE_GENERATORS = {
    "email": _CandidateGenerator(
        [
            rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT_PATTERN}[\w-]{{1,30}}+(?:{_DOT_PATTERN}[\w-]{{1,20}}){{1,3}}"
        ],
        _make_regex_validator(r"(?i)\W(com|org|net|edu|gov|info|[a-z]{2})$"),
        "email mail contact write reach".split(),
    ),
    "ip": _CandidateGenerator(
        [
            r"\b[0-9]{1,3}(?:\.[0-9]{1,3}){3}\b",
            r"(?i)(?<![\w:])[0-9a-f]{1,4}(?::[0-9a-f]{0,4}){2,7}\b",
        ],
        _is_ip_address,
        "ip address host client login".split(),
    ),
    "card": _CandidateGenerator(
        [
            r"\b[0-9]{4}(?:[ .-]{0,2}[0-9]{4}){3}\b",
            r"\b[0-9]{4}[ .-]?[0-9]{6}[ .-]?[0-9]{5}\b",
            r"\b[0-9]{12,19}\b",
        ],
        is_card,
        "card visa mastercard amex credit debit".split(),
    ),
    "phone": _CandidateGenerator(
        [
            r"(?<!\w)[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}\b",
            r"(?<!\w)\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}\b",
        ],
        is_phone,
        "phone tel telephone telefon call mobile cell fax".split(),
    ),
    "ssn": _CandidateGenerator(
        [r"\b[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}\b"],
        _make_regex_validator(r"^(?!000|666|9)...-(?!00)..-(?!0000)"),
        "ssn social security taxpayer".split(),
    ),
    "iban": _CandidateGenerator(
        [r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"],
        _is_iban,
        "iban account bank transfer".split(),
    ),
    "secret": _CandidateGenerator(
        [r"(?a)(?<![\w+/-])(?=[A-Za-z_+/-]{0,160}+[0-9])[\w+/-]{20,160}(?![\w+/-])"],
        _make_regex_validator(r"^(AKIA|ghp_|sk_|sk-|xox[bp]-)"),
        "token key secret password bearer".split(),
    ),
    "birthdate": _CandidateGenerator(
        [
            r"\b[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{2,4}\b",
            rf"\b(?:[0-9]{{1,2}} {_MONTH_PATTERN}|{_MONTH_PATTERN} [0-9]{{1,2}},) [0-9]{{4}}\b",
        ],
        _make_regex_validator(r"(19|20)[0-9]{2}"),
        "born birth birthday dob".split(),
    ),
}


def find_candidates(text: str) -> list[Span]:
    """Return all candidate PII spans in `text`. Spans may overlap, within or across kinds."""
    return sorted(
        {
            Span(kind, *match.span())
            for start, end in _find_search_regions(text)
            for kind, generator in _CANDIDATE_GENERATORS.items()
            for pattern in generator.patterns
            for match in re.compile(pattern).finditer(text, start, end)
        }
    )


def extract_features(text: str, span: Span) -> list[float]:
    """Build a candidate's feature vector from its format, adjacent characters and proximity to cue words."""
    generator = _CANDIDATE_GENERATORS[span.kind]
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    group_lengths = [len(group) for group in re.findall(r"[^\W_]+", value)] or [0]
    words_nearest_first = re.findall("[a-z]+", before.lower())[::-1]
    other_cues = [
        cue
        for other in _CANDIDATE_GENERATORS.values()
        if other is not generator
        for cue in other.cues
    ]
    return [
        *(span.kind == kind for kind in KINDS),
        generator.check(value),
        len(value),
        len(extract_digits(value)),
        sum(map(str.islower, value)),
        sum(map(str.isupper, value)),
        *(value.count(char) for char in " -./:@(["),
        value[0] in "+(0",
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        bool(re.search(r"[0-9][ ()./:-]{1,2}$", before)),
        bool(re.search(r"\w[./:-]$", before)),
        bool(re.match(r" [0-9]", after)),
        bool(re.match(r"[./:-]\w", after)),
        before.rstrip(" \"'").endswith(("=", ":")),
        *(
            _score_cue_proximity(words_nearest_first, cues)
            for cues in (generator.cues, other_cues, _NON_PII_CUES)
        ),
    ]


def _score_cue_proximity(words: list[str], cues: list[str]) -> float:
    return next(
        (1 / distance for distance, word in enumerate(words, 1) if word in cues), 0
    )


def _find_search_regions(text: str) -> Iterator[list[int]]:
    """Yield the [start, end] regions of `text` that may contain a candidate. Most prose has none."""
    triggers = [
        match.span()
        for pattern in (_TRIGGER_PATTERN, " dot ", " DOT ")
        for match in re.finditer(pattern, text)
    ]
    region = None
    for start, end in sorted(triggers):
        if region and start - _SEARCH_RADIUS > region[1]:
            yield region
            region = None
        region = [
            region[0] if region else max(start - _SEARCH_RADIUS, 0),
            end + _SEARCH_RADIUS,
        ]
    if region:
        yield region
