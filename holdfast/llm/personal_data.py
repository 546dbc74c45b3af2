"""Personal data in texts, found also where it is disguised.

Plain identifiers are found in the text as it stands.  A transducer then
rewrites disguises (look-alike letters, spelled digits, "at" and "dot" written
out) into plain characters and remembers where each rewritten stretch came
from.  The same detectors run over the rewritten text, and what they find is
mapped back to positions in the source.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone")

Span = tuple[int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def emails(text: str) -> Iterator[Span]:
    """Addresses, leftmost first: each ``@`` extends left as far as its part may reach."""
    done, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                done = domain.end()
                yield start, done
        at = text.find("@", max(at + 1, done))


def addresses(text: str) -> Iterator[Span]:
    """Four numbers joined by dots, each at most 255."""
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.groups()):
            yield m.span()


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def cards(text: str) -> Iterator[Span]:
    """14 to 19 digits, singly spaced or hyphenated at most, that pass the Luhn check."""
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                yield m.span()


def phones(text: str) -> Iterator[Span]:
    """A plus sign and 10 to 15 digits with the usual separators."""
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                yield m.span()


DETECTORS: dict[str, Callable[[str], Iterator[Span]]] = dict(zip(KINDS, (emails, addresses, cards, phones)))


def detect(text: str) -> list[tuple[int, int, int]]:
    """All plain identifiers as (start, position of the kind, end), sorted."""
    return sorted((start, k, end) for k, kind in enumerate(KINDS) for start, end in DETECTORS[kind](text))


#: Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = str.maketrans(
    "аеорсухіјѕԁһԛԝАВЕКМНОРСТХІЈЅαοενικρτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "aeopcyxijsdhqwABEKMHOPCTXIJSaoevikptuxABEZHIKMNOPTYX",
)
#: Digits as spelled in English, with the letter O for zero.
SPELLED = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
           "seven": "7", "eight": "8", "nine": "9", "plus": "+"}

_UNUSUAL = re.compile("[Ͱ-ԯ！-～①-⓿\U0001d400-\U0001d7ff]")
_WORD = r"(?:zero|oh|one|two|three|four|five|six|seven|eight|nine)"
#: A spelled digit or a number; numbers already joined by dots stay as they are.
_DIGIT = rf"(?:{_WORD}|(?<![0-9]\.)[0-9]++(?!\.[0-9]))"
_DISGUISE = re.compile(
    rf"""(?P<at>(?<!\s)\s*+[\[({{<]\s*at\s*[\])}}>]\s* | (?<=[a-z0-9])\s+at\s+(?=[a-z0-9-]+(?:\s+dot\s+|\s*[\[({{<]\s*dot\b)))
       | (?P<dot>(?<!\s)\s*+[\[({{<]\s*dot\s*[\])}}>]\s* | (?<=[a-z0-9])\s+dot\s+(?=[a-z0-9]))
       | (?P<digits>\b(?:plus[\s-]+)?{_DIGIT}(?:[\s,-]+{_DIGIT})*\b(?!@))""",
    re.X | re.I,
)
_HINT = re.compile(rf"[\[({{<]\s*(?:at|dot)\s*[\])}}>]|\sdot\s|[0-9+][\s,().-]*{_WORD}\b"
                   rf"|\b(?:plus|{_WORD})[\s,().-]+(?:[0-9]|{_WORD}\b)", re.I)


class Rewritten:
    """A text under construction, with the source stretch of every piece."""

    def __init__(self):
        self.parts: list[str] = []
        self.starts: list[int] = []  # of each piece in the rewritten text
        self.sources: list[tuple[int, int, bool]] = []  # source start and end; whether characters map one to one
        self.length = 0

    def add(self, text: str, start: int, end: int, exact: bool) -> None:
        if text:
            self.parts.append(text)
            self.starts.append(self.length)
            self.sources.append((start, end, exact))
            self.length += len(text)

    def text(self) -> str:
        return "".join(self.parts)

    def source(self, start: int, end: int) -> Span:
        """The source characters behind rewritten characters ``start`` to ``end``."""
        first, last = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        a, _, exact_a = self.sources[first]
        b, stop, exact_b = self.sources[last]
        return a + (start - self.starts[first] if exact_a else 0), b + end - self.starts[last] if exact_b else stop


def _plain(text: str) -> str:
    """Look-alikes as the characters they look like, one for one."""
    def one(m: re.Match) -> str:
        folded = unicodedata.normalize("NFKC", m[0].translate(LOOKALIKES))
        return folded if len(folded) == 1 else m[0]

    return _UNUSUAL.sub(one, text)


def rewrite(text: str) -> Rewritten | None:
    """The text without disguises, or None when it has none."""
    plain = text if text.isascii() else _plain(text)
    if plain == text and not _HINT.search(plain):
        return None
    out, done = Rewritten(), 0
    for m in _DISGUISE.finditer(plain):
        if m["digits"] and not re.search("[A-Za-z]", m[0]):
            continue  # a plain list of numbers
        out.add(plain[done : m.start()], done, m.start(), True)
        if m["digits"]:
            if m[0][0].isupper() and re.search(r"[.!?]\s$", plain[max(0, m.start() - 2) : m.start()]):
                out.add("\n", m.start(), m.start(), False)  # a new sentence does not go on with the number before it
            for word in re.finditer(r"[a-z]+|[0-9]+", m[0], re.I):
                at = m.start() + word.start()
                out.add(SPELLED.get(word[0].lower(), word[0]), at, at + len(word[0]), word[0].isdigit())
        else:
            out.add("@" if m["at"] else ".", m.start(), m.end(), False)
        done = m.end()
    out.add(plain[done:], done, len(plain), True)
    return out


def detect_disguised(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Identifiers that only the rewritten text shows in full: no ``known`` one of their kind covers them."""
    rewritten = rewrite(text)
    if rewritten is None:
        return []
    taken = [[(start, end) for start, k, end in known if k == kind] for kind in range(len(KINDS))]
    found = []
    for start, kind, end in detect(rewritten.text()):
        start, end = rewritten.source(start, end)
        before = bisect_right(taken[kind], (start, len(text)))
        if not before or taken[kind][before - 1][1] < end:
            found.append((start, kind, end))
    return found


def describe(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers in every whole text.

    Returns one row per input row: the id column; ``n_email``, ``n_ip``,
    ``n_card`` and ``n_phone``, the plain identifiers; ``base_sha256`` over
    the plain spans; ``spans``, all spans including the disguised ones, as
    ``kind:start:end`` in code points with the end exclusive, sorted by start
    and then by kind; and ``n_disguised``.  A null text counts as empty.
    Repeated rows and null ids stay; other columns are not read.
    """
    source = docs.select(id_col, text_col)
    kind = source.schema[0].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_py() or ""
                plain = detect(text)
                hidden = detect_disguised(text, plain)
                counts = [0] * len(KINDS)
                for _, k, _ in plain:
                    counts[k] += 1
                rows.append((*counts, hashlib.sha256(describe(plain).encode()).hexdigest(),
                             describe(sorted(plain + hidden)), len(hidden)))
            columns = list(zip(*rows)) if rows else [()] * (len(KINDS) + 3)
            types = [pa.int64()] * len(KINDS) + [pa.string(), pa.string(), pa.int64()]
            names = [id_col, *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_disguised"]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))], names)

    return source.mapInArrow(
        scan, f"`{id_col}` {kind}, " + ", ".join(f"n_{k} long" for k in KINDS)
        + ", base_sha256 string, spans string, n_disguised long")
