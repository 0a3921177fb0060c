"""Detect PII in text, generate format-preserving surrogates and format them for substitution.

An *entity* is a kind and a normalised value, so ``(555) 010-1234`` and ``555-010-1234`` are the
same entity, as are the family names in ``John Smith`` and ``Dr. Smith``.
"""

import hmac
import string
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

from askmill.llm.names import (
    FAMILY_ENDINGS,
    FAMILY_STEMS,
    FEMININE_ENDINGS,
    GIVEN_NAMES,
    PARTICLES,
    TITLES,
)

# Name, address and secret surrogates grow by one part after this many collisions.
_ATTEMPTS_PER_LENGTH = 3

_NAME_GENDERS = {
    name: gender
    for by_gender in GIVEN_NAMES.values()
    for gender, names in by_gender.items()
    for name in names
}
_TITLE_GENDERS = {
    title: gender for gender, titles in TITLES.items() for title in titles
}
_GIVEN, _TITLE, _PARTICLE = map("|".join, (_NAME_GENDERS, _TITLE_GENDERS, PARTICLES))

_UPPERCASE_PATTERN = r"(?=[\p{Latin}\p{Cyrillic}\p{Greek}])\p{Lu}"
_NAME_PATTERN = rf"(?:[OD]['’])?{_UPPERCASE_PATTERN}[\p{{L}}\p{{M}}]{{1,30}}(?:-{_UPPERCASE_PATTERN}\p{{L}}{{1,30}}){{0,8}}\b"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_SECRET_NAME_PATTERN = r"(?i:token|secret|password|passwd|(?:api|access)[_-]?key)"

# Documented access key prefixes for common services.
_KEY_PREFIX_PATTERN = r"AKIA|ASIA|AIza|gh[oprsu]_|glpat-|[rs]k_live_|xox[abp]-"

# Country codes grouped by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "TR",
    27: "FR|GR|IT",
    28: "HU|PL",
}
_IBAN_PATTERN = "|".join(
    rf"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{length // 4 - 1}}}"
    rf"(?: ?[A-Z0-9]){{{length % 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)
_HEXTET_PATTERN = r"(?::[0-9A-Fa-f]{1,4})"
_GLOBAL_IPV6_PATTERN = rf"[23][0-9A-Fa-f]{{3}}(?:{_HEXTET_PATTERN}{{7}}|{_HEXTET_PATTERN}{{1,5}}:{_HEXTET_PATTERN}{{1,5}})"

# Each pattern captures the span to replace in a group named after its kind. Earlier patterns
# take precedence.
_IDENTIFIER_PATTERNS = (
    r"(?<![\w.+-])(?P<email>[\w.+-]{1,64}@(?:[\w-]{1,63}\.){1,8}\p{L}{2,24})",
    rf"{_SECRET_NAME_PATTERN}[\"']? ?[=:] ?[\"']?(?=[A-Za-z_+/-]{{0,64}}[0-9])"
    r"(?P<secret>[A-Za-z0-9_+/-]{12,})",
    rf"(?<!\w)(?:{_KEY_PREFIX_PATTERN})(?P<secret>[A-Za-z0-9_-]{{16,}})",
    rf"(?<!\w)(?=[A-Z]{{2}}[0-9])(?P<iban>{_IBAN_PATTERN})(?!\w)",
    rf"(?<!\w)(?P<ipv6>{_GLOBAL_IPV6_PATTERN})(?!:?\w)",
    rf"(?<!\w|\d\.)(?P<ip>(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN})(?!\w|\.\d)",
    r"(?<![\w+]|\d[.-])(?P<card>\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)",
    r"(?<![\w-])(?P<ssn>\d{3}-\d{2}-\d{4})(?![\w-])",
    r"(?<!\w)(?:\+\d{1,3}[ .-]?)?(?P<phone>(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4})(?!\d)",
    r"(?<![\w+])\+(?:[17]|\d{2,3}?)[ .-]?(?P<phone>\d(?:[ -]?\d){7,10})(?!\d)",
)
_NAME_PART_PATTERN = (
    rf"(?:\p{{Lu}}\. ){{0,2}}(?:(?:{_PARTICLE}) ){{0,2}}(?P<name>{_NAME_PATTERN})"
)
_PERSON_PATTERN = (
    rf"\b(?:(?:(?P<title>{_TITLE})\.? ){{1,3}}(?:\p{{Lu}}\. ){{0,2}}(?P<name>{_NAME_PATTERN})"
    rf"|(?P<name>{_GIVEN}) {_NAME_PART_PATTERN})(?: (?!(?:{_TITLE})\b){_NAME_PART_PATTERN}){{0,3}}"
)

# Fast Arrow prefilters: texts that do not match can skip the full regex search.
_IDENTIFIER_PREFILTER_PATTERN = rf"[\p{{Nd}}@]|{_KEY_PREFIX_PATTERN}"
_PERSON_PREFILTER_PATTERN = rf"(?:{_TITLE}|{_GIVEN})\.? (?:(?:{_PARTICLE}) )*\p{{Lu}}"

_NUMBER_KINDS = ("card", "ssn", "phone")
_GIVEN_NAME_KIND_BY_GENDER = {
    "female": "female_name",
    "male": "male_name",
    "any": "given_name",
}
*GENDERED_KINDS, UNGENDERED_KIND = _GIVEN_NAME_KIND_BY_GENDER.values()


class Mention(NamedTuple):
    """An occurrence of an entity at character offsets ``start`` to ``end`` (exclusive)."""

    start: int
    end: int
    kind: str
    value: str


def _replace_suffix(name: str, replacements: dict[str, str]) -> str:
    matched = next((suffix for suffix in replacements if name.endswith(suffix)), None)
    return name.removesuffix(matched) + replacements[matched] if matched else name


def _expand_ipv6(address: str) -> str:
    """Return the IPv6 address in lower case, with ``::`` expanded and leading zeros removed."""
    expanded = address.replace("::", ":" + "0:" * (8 - address.count(":")))
    return ":".join(f"{int(hextet, 16):x}" for hextet in expanded.split(":"))


def _build_mention(kind: str, text: str, start: int, end: int) -> Mention:
    value = text[start:end]
    if kind in _NUMBER_KINDS:
        value = "".join(str(int(char)) for char in value if char.isdecimal())
    elif kind == "iban":
        value = value.replace(" ", "")
    elif kind == "ipv6":
        value = _expand_ipv6(value)
    elif kind == "family_name":
        value = _replace_suffix(
            value.lower(), {f: m for m, f in FEMININE_ENDINGS.items()}
        )
    elif kind != "secret":
        value = value.lower()
    return Mention(start, end, kind, value)


def _classify_name_parts(titles: list[str], names: list[str]) -> Iterator[str]:
    """Yield the entity kind of each part of a person's name.

    In a multi-part name, the first part is a given name and the last is a family name. Any other
    part is a given name only if it appears in ``GIVEN_NAMES``.
    """
    genders = [_TITLE_GENDERS[title] for title in titles]
    title_gender = next((gender for gender in genders if gender != "any"), "any")
    for position, name in enumerate(names):
        name_gender = _NAME_GENDERS.get(name.title())
        if position == 0 < len(names) - 1:
            yield _GIVEN_NAME_KIND_BY_GENDER[name_gender or title_gender]
        elif name_gender and not 0 < position == len(names) - 1:
            yield _GIVEN_NAME_KIND_BY_GENDER[name_gender]
        else:
            yield "family_name"


def _find_person_mentions(text: str) -> Iterator[Mention]:
    """Detect names introduced by a title or known given name, and yield all their occurrences."""
    kind_by_name = {}
    for match in regex.finditer(_PERSON_PATTERN, text):
        names = match.captures("name")
        for name, kind in zip(
            names, _classify_name_parts(match.captures("title"), names), strict=True
        ):
            existing_kind = kind_by_name.setdefault(name.lower(), kind)
            if existing_kind == UNGENDERED_KIND and kind in GENDERED_KINDS:
                kind_by_name[name.lower()] = kind
    for match in regex.finditer(rf"\b{_NAME_PATTERN}", text) if kind_by_name else ():
        if match[0].lower() in kind_by_name:
            yield _build_mention(kind_by_name[match[0].lower()], text, *match.span())


def find_mentions(texts: pa.Array) -> list[list[Mention]]:
    """Return the non-overlapping PII mentions in each text, sorted by position."""
    identifier_regex = regex.compile("|".join(_IDENTIFIER_PATTERNS))
    mentions = [[] for _ in range(len(texts))]

    def prefilter_texts(pattern: str) -> Iterator[tuple[int, str]]:
        rows = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
        return zip(rows.to_pylist(), texts.take(rows).to_pylist(), strict=True)

    for row, text in prefilter_texts(_IDENTIFIER_PREFILTER_PATTERN):
        for match in identifier_regex.finditer(text):
            mentions[row].append(
                _build_mention(match.lastgroup, text, *match.span(match.lastgroup))
            )
    for row, text in prefilter_texts(_PERSON_PREFILTER_PATTERN):
        masked = (
            identifier_regex.sub(lambda match: "\n" * len(match[0]), text)
            if mentions[row]
            else text
        )
        mentions[row] = sorted([*mentions[row], *_find_person_mentions(masked)])
    return mentions


class _KeyedRandom:
    """Deterministic HMAC-based random generator, seeded only by a secret key and a context."""

    def __init__(self, key: bytes, context: str) -> None:
        self.seed = hmac.digest(key, context.encode(), "sha256")
        self.throws = count()

    def pick(self, options: Sequence) -> object:
        digest = hmac.digest(self.seed, next(self.throws).to_bytes(8), "sha256")
        return options[int.from_bytes(digest) % len(options)]

    def digits(self, length: int) -> str:
        return "".join(self.pick(string.digits) for _ in range(length))

    def look_alike(
        self, text: str, ascii_alphabet: str = string.ascii_lowercase
    ) -> str:
        """Randomise digits and letters, preserving letter script, case and other characters."""

        def replace(char: str) -> str:
            if not char.isalpha():
                return self.pick(string.digits) if char.isalnum() else char
            letter = self.pick(
                ascii_alphabet if char.isascii() else _alphabet(char.lower()[0])
            )
            return letter.upper()[0] if char.isupper() else letter

        return "".join(map(replace, text))


def _unicode_script(letter: str) -> str:
    return unicodedata.name(letter, "").partition(" ")[0]


def _alphabet(letter: str) -> list[str]:
    """Return the letters at nearby code points that have the same script and case."""
    nearby = map(chr, range(max(ord(letter) - 32, 0), ord(letter) + 32))
    target = _unicode_script(letter), unicodedata.category(letter)
    return [
        char
        for char in nearby
        if (_unicode_script(char), unicodedata.category(char)) == target
    ]


def _luhn_check_digit(digits: str) -> str:
    doubled = [sum(divmod(2 * int(digit), 10)) for digit in digits[::-2]]
    return str(-(sum(doubled) + sum(map(int, digits[-2::-2]))) % 10)


def _generate_iban(rng: _KeyedRandom, value: str) -> str:
    """Generate an IBAN for the same country, with valid mod-97 check digits."""
    country = value[:2]
    account = rng.look_alike(value[4:])
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{country}{98 - number % 97:02d}{account}"


def _generate_ipv6(rng: _KeyedRandom, value: str, extra_length: int) -> str:
    """Generate an IPv6 address, keeping the first and zero hextets so it compresses identically."""

    def randomise_hextet(hextet: str) -> str:
        digits = min(len(hextet) + extra_length, 4)
        return (
            hextet
            if hextet == "0"
            else f"{rng.pick(range(16 ** (digits - 1), 16**digits)):x}"
        )

    first, *rest = value.split(":")
    return ":".join([first, *map(randomise_hextet, rest)])


def _generate_name(rng: _KeyedRandom, kind: str, value: str, num_parts: int) -> str:
    script = (
        _unicode_script(value[0])
        if _unicode_script(value[0]) in GIVEN_NAMES
        else "LATIN"
    )
    if kind == "family_name":
        names = [
            stem + suffix
            for stem in FAMILY_STEMS[script]
            for suffix in FAMILY_ENDINGS[script]
        ]
    else:
        genders = [
            g
            for g in GIVEN_NAMES[script]
            if kind in (_GIVEN_NAME_KIND_BY_GENDER[g], "given_name")
        ]
        names = [name for gender in genders for name in GIVEN_NAMES[script][gender]]
    return "-".join(rng.pick(names) for _ in range(num_parts)).lower()


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a normalised surrogate with the entity's kind, gender, script and format."""
    rng = _KeyedRandom(key, f"{attempt}:{kind}:{value}")
    extra_length = attempt // _ATTEMPTS_PER_LENGTH
    match kind:
        case "email":
            local_part, _, domain = value.rpartition("@")
            host, _, tld = domain.rpartition(".")
            host = _KeyedRandom(key, f"domain:{domain}").look_alike(host)
            return (
                f"{rng.look_alike(local_part)}{rng.digits(extra_length)}@{host}.{tld}"
            )
        case "secret":
            is_hex = set(value) <= set(string.hexdigits + "-")
            letters = "abcdef" if is_hex else string.ascii_lowercase
            return rng.look_alike(value, letters) + rng.digits(extra_length)
        case "ip":
            octet_ranges = [range(1, 224), range(256), range(256), range(1, 255)]
            return ".".join(str(rng.pick(octet_range)) for octet_range in octet_ranges)
        case "ipv6":
            return _generate_ipv6(rng, value, extra_length)
        case "iban":
            return _generate_iban(rng, value)
        case "card":
            digits = value[:1] + rng.digits(len(value) - 2)
            return digits + _luhn_check_digit(digits)
        case "ssn" | "phone":
            return rng.pick("2345678") + rng.digits(len(value) - 1)
    return _generate_name(rng, kind, value, value.count("-") + 1 + extra_length)


def format_surrogate(kind: str, surrogate: str, original: str) -> str:
    """Format a surrogate to match the original mention's layout, digit script, case and gender."""
    if kind in _NUMBER_KINDS:
        digits = map(int, surrogate)
        return "".join(
            chr(ord(char) - int(char) + next(digits)) if char.isdecimal() else char
            for char in original
        )
    if kind == "iban":
        surrogate_chars = iter(surrogate)
        return "".join(
            char if char == " " else next(surrogate_chars) for char in original
        )
    if kind == "ipv6":
        hextets = (hextet for hextet in surrogate.split(":") if hextet != "0")
        surrogate = regex.sub(
            r"0*[^0:]\w*", lambda match: next(hextets).zfill(len(match[0])), original
        )
    if kind == "family_name" and original.lower().endswith(
        tuple(FEMININE_ENDINGS.values())
    ):
        surrogate = "-".join(
            _replace_suffix(part, FEMININE_ENDINGS) for part in surrogate.split("-")
        )
    if original.isupper():
        return surrogate.upper()
    return surrogate.title() if kind.endswith("_name") else surrogate
