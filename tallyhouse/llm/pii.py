"""PII detection and redaction by anchor expansion. Rows are processed independently, with no shuffle.

A single Aho-Corasick pass over a text finds the *anchors*: at-signs, plus signs, digits, URL schemes and cues such
as ``password``. From each anchor, a small parser expands left and right and validates the candidate. A parser
never restarts inside a range it has already scanned, valid or not, so the runtime is linear in the text length.

=========== ==================================================================================================
``email``   A local part, ``@`` and a domain of at least two labels.
``ip``      An IPv4 address: four dot-separated numbers of at most 255.
``card``    12 to 19 digits, optionally separated by single spaces or dashes, that pass the Luhn check.
``phone``   ``+`` and 9 to 15 digits, optionally separated by spaces, dots, dashes or parentheses.
``ipv6``    A valid IPv6 address with at least three groups.
``login``   The username and password in a URL.
``dial``    The number after ``tel:`` or ``sms:``.
``handle``  A standalone ``@`` and username, excluding well-known code annotations.
``iban``    An international bank account number that passes the mod-97 check.
``account`` At least six digits after a cue such as ``account no.`` or ``passport``, unless a date or year range.
``secret``  The value assigned to a cue such as ``password``, unless it is code, or an access key of known format.
=========== ==================================================================================================
"""

import ipaddress
import re
from collections.abc import Callable, Collection
from string import ascii_letters, ascii_uppercase, digits, hexdigits

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import with_computed_columns
from tallyhouse.llm.columns import text_bytes

BASE_KINDS = ("email", "ip", "card", "phone")

ACCOUNT_CUES = ("account", "acct", "customer", "passport", "ssn")
SECRET_CUES = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "apikey",
    "access_key",
    "secret_key",
)
# The published prefixes of cloud and code-hosting access keys.
KEY_PREFIXES = ("AKIA", "ASIA", "ghp_")
# Decorators, annotations and documentation tags, which look like handles.
CODE_ANNOTATIONS = frozenset(
    """abstractmethod author cache classmethod dataclass deprecated example import link media override param property
    return returns see since staticmethod test throws type version""".split()
)

_LOCAL_PART = frozenset(ascii_letters + digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED_NUMBERS = re.compile(r"[0-9]+(?:(?:\.[0-9]+){3})?")
_DIGIT_GROUPS = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE_NUMBER = re.compile(r"\+?[0-9][ ().0-9-]+[0-9]")
_HEX_GROUPS = re.compile(r"[0-9A-Fa-f:]*[0-9A-Fa-f](?:\.[0-9]+){0,3}|:+")
_AUTHORITY = re.compile(r"[^\s/?#]*")
_HANDLE = re.compile(r"[A-Za-z_][A-Za-z0-9_]{2,29}(?![\w@(-]|\.\w)")
_IBAN = re.compile(r"(?<![^\W_])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_YEARS_OR_DATE = re.compile(
    r"(?:1[89]|20)[0-9]{2}-(?:(?:1[89]|20)?[0-9]{2}|[01][0-9]-[0-3][0-9])"
)
# Matches a call, a subscript, or an identifier without digits that follows a space.
_EXPRESSION = re.compile(r"(?<![\"'])[A-Za-z_][\w.]*[(\[].*|(?<= )[A-Za-z_.]+\)*")
_ACCOUNT = re.compile(
    r"(?i: (?:number|no|nr|id))?[ .:#=]{1,4}([A-Z]{0,2}[0-9]+(?:-[0-9]+)*)(?!\w)"
)
_SECRET_ASSIGNMENT = re.compile(
    r"""["']? {0,3}(?:= {0,3}|: {0,3}(?=["']|[^\s0-9]{0,64}[0-9]))["']?([^\s"',;&]{6,})"""
)
_ACCESS_KEY = re.compile(
    r"(?<!\w)(?:[A-Z]{4}[A-Z0-9]{16}|[a-z]{3}_[A-Za-z0-9]{36})(?!\w)"
)

_SPANS_TYPE = "array<struct<kind string, start int, end int>>"

Span = tuple[str, int, int]
# The (start, end, is_valid) of a candidate, or None if the parser found no candidate at the anchor.
ParseResult = tuple[int, int, bool] | None


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``: ``kind``, ``start`` and exclusive ``end``, in code points.

    Spans are sorted by start, then by kind in the order listed in the module docstring. Spans of different kinds
    may overlap. Null text has no spans.
    """
    scanner = PiiScanner()

    def find_spans(text):
        return (scanner.spans(text.decode(errors="replace")),)

    return with_computed_columns(
        docs, text_bytes(), find_spans, f"spans {_SPANS_TYPE}", keep=["doc_id"]
    )


def redact(docs: DataFrame, kinds: Collection[str] | None = None) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``. Null text stays null.

    Overlapping spans are merged and take the kind of the first. If ``kinds`` is given, only those are redacted.
    """
    scanner = PiiScanner(kinds)

    def redact_text(raw):
        if raw is None:
            return (None,)
        text = raw.decode(errors="replace")
        parts = []
        cursor = 0
        for kind, start, end in scanner.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return ("".join([*parts, text[cursor:]]),)

    columns = {name: F.col(f"`{name.replace('`', '``')}`") for name in docs.columns}
    passthrough = [
        F.lit("").alias(name) if name.lower() == "text" else column
        for name, column in columns.items()
    ]
    return with_computed_columns(
        docs, F.col("text").cast("binary"), redact_text, "text string", passthrough
    ).select(*columns.values())


class PiiScanner:
    """Detects PII with an Aho-Corasick automaton that maps each anchor to the parsers it triggers."""

    def __init__(self, kinds: Collection[str] | None = None):
        selected = [entry for entry in _kinds() if kinds is None or entry[0] in kinds]
        if not selected or set(kinds or ()) - {kind for kind, *_ in selected}:
            raise ValueError(f"not a list of known kinds: {kinds}")
        self._kinds, anchors, self._parsers = zip(*selected)
        self._automaton = ahocorasick.Automaton()
        for anchor in {anchor for kind_anchors in anchors for anchor in kind_anchors}:
            parser_indices = [
                index
                for index, kind_anchors in enumerate(anchors)
                if anchor in kind_anchors
            ]
            self._automaton.add_word(anchor, (len(anchor), parser_indices))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return the sorted, deduplicated PII spans in ``text``."""
        matches, cursors = [], [0] * len(self._parsers)
        for last, (length, parser_indices) in self._automaton.iter(text):
            first = last + 1 - length
            for index in parser_indices:
                if first >= cursors[index] and (
                    result := self._parsers[index](
                        text, first, last + 1, cursors[index]
                    )
                ):
                    start, cursors[index], is_valid = result
                    if is_valid:
                        matches.append((start, index, cursors[index]))
        return list(
            dict.fromkeys(
                (self._kinds[index], start, end)
                for start, index, end in sorted(matches)
            )
        )


def _kinds() -> (
    list[tuple[str, list[str], Callable[[str, int, int, int], ParseResult]]]
):
    """Return each PII kind with its anchors and parser.

    A parser takes the text, the anchor's start (``first``) and exclusive end (``after``), and the lowest offset
    it may expand left to (``floor``).
    """

    def case_variants(*cues: str) -> list[str]:
        return [
            convert(cue)
            for cue in cues
            for convert in (str.lower, str.capitalize, str.upper)
        ]

    return [
        ("email", ["@"], _parse_email),
        ("ip", list(digits), _parse_ipv4),
        ("card", list(digits), _parse_card),
        ("phone", ["+"], _parse_phone),
        ("ipv6", [f"{digit}:" for digit in hexdigits], _parse_ipv6),
        ("login", ["://"], _parse_url_credentials),
        ("dial", case_variants("tel:", "sms:"), _parse_phone_uri),
        ("handle", ["@"], _parse_handle),
        (
            "iban",
            [letter + digit for letter in ascii_uppercase for digit in digits],
            _parse_iban,
        ),
        ("account", case_variants(*ACCOUNT_CUES), _parse_account),
        ("secret", case_variants(*SECRET_CUES), _parse_secret_assignment),
        ("secret", list(KEY_PREFIXES), _parse_access_key),
    ]


def _parse_email(text: str, first: int, after: int, floor: int) -> ParseResult:
    start = _expand_left(text, first, floor, _LOCAL_PART)
    domain = _DOMAIN.match(text, after)
    return (start, domain.end(), True) if domain and start < first else None


def _parse_ipv4(text: str, first: int, after: int, floor: int) -> ParseResult:
    match = _DOTTED_NUMBERS.match(text, first)
    octets = [octet.lstrip("0") for octet in match.group().split(".")]
    return (
        first,
        match.end(),
        len(octets) == 4 and all((len(octet), octet) <= (3, "255") for octet in octets),
    )


def _parse_card(text: str, first: int, after: int, floor: int) -> ParseResult:
    match = _DIGIT_GROUPS.match(text, first)
    number = _extract_digits(match.group())
    luhn_terms = (
        sum(divmod(int(digit) << (index % 2), 10))
        for index, digit in enumerate(reversed(number))
    )
    return first, match.end(), 12 <= len(number) <= 19 and sum(luhn_terms) % 10 == 0


def _parse_phone(text: str, first: int, after: int, floor: int) -> ParseResult:
    match = _PHONE_NUMBER.match(text, first)
    return match and (
        first,
        match.end(),
        9 <= len(_extract_digits(match.group())) <= 15,
    )


def _parse_ipv6(text: str, first: int, after: int, floor: int) -> ParseResult:
    start = _expand_left(text, first, floor, hexdigits + ":")
    match = _HEX_GROUPS.match(text, start)
    try:
        ipaddress.IPv6Address(match.group())
    except ValueError:
        return start, match.end(), False
    is_standalone = (
        _starts_word(text, start) and not text[match.end() : match.end() + 1].isalnum()
    )
    return (
        start,
        match.end(),
        is_standalone and sum(map(bool, match.group().split(":"))) >= 3,
    )


def _parse_url_credentials(
    text: str, first: int, after: int, floor: int
) -> ParseResult:
    userinfo, _, host = _AUTHORITY.match(text, after).group().rpartition("@")
    return (
        after,
        after + len(userinfo),
        bool(userinfo and host) and not _starts_word(text, first),
    )


def _parse_phone_uri(text: str, first: int, after: int, floor: int) -> ParseResult:
    match = _PHONE_NUMBER.match(text, after)
    return match and (
        after,
        match.end(),
        _starts_word(text, first) and 7 <= len(_extract_digits(match.group())) <= 15,
    )


def _parse_handle(text: str, first: int, after: int, floor: int) -> ParseResult:
    match = _HANDLE.match(text, after)
    is_standalone = first == 0 or text[first - 1] in " \t\n("
    return match and (
        first,
        match.end(),
        is_standalone and match.group().lower() not in CODE_ANNOTATIONS,
    )


def _parse_iban(text: str, first: int, after: int, floor: int) -> ParseResult:
    """Parse an IBAN. The regex may overmatch, so trailing groups are dropped until the checksum passes."""
    match = _IBAN.match(text, first - 1)
    candidate = match.group() if match else ""
    while len(number := candidate.replace(" ", "")) >= 15:
        if (
            int("".join(str(int(char, 36)) for char in number[4:] + number[:4])) % 97
            == 1
        ):
            return match.start(), match.start() + len(candidate), True
        candidate = candidate.rpartition(" ")[0]
    return None


def _parse_account(text: str, first: int, after: int, floor: int) -> ParseResult:
    match = _ACCOUNT.match(text, after)
    is_account = (
        match
        and 6 <= len(_extract_digits(match.group(1))) <= 20
        and not _YEARS_OR_DATE.fullmatch(match.group(1))
    )
    return match and (*match.span(1), is_account and _starts_word(text, first))


def _parse_secret_assignment(
    text: str, first: int, after: int, floor: int
) -> ParseResult:
    """Parse an assigned secret. Colons are common in prose, so a value after one must be quoted or contain a digit."""
    match = _SECRET_ASSIGNMENT.match(text, after)
    return match and (
        *match.span(1),
        match.group(1) != "[SECRET]"
        and not _EXPRESSION.fullmatch(text, *match.span(1)),
    )


def _parse_access_key(text: str, first: int, after: int, floor: int) -> ParseResult:
    match = _ACCESS_KEY.match(text, first)
    return match and (*match.span(), True)


def _expand_left(
    text: str, start: int, floor: int, allowed: str | frozenset[str]
) -> int:
    while start > floor and text[start - 1] in allowed:
        start -= 1
    return start


def _starts_word(text: str, start: int) -> bool:
    return start == 0 or not text[start - 1].isalnum()


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))
