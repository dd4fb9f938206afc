"""Personal identifiers in texts, also where they are written in disguise.

Four kinds are found by plain patterns: e-mail addresses, IP addresses, payment card numbers (checked by
their check digit) and phone numbers with a country prefix. A transducer then rewrites disguises in one
pass over the text: look-alike letters of other scripts and full-width forms, digits spelled as words,
"at" and "dot" in brackets or as words, and characters without width. It notes which source characters
each rewritten piece stands for. The same patterns run over the rewritten text, and spans found only
there are mapped back to the source.

Spans are code point offsets in the source text, the end excluded.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from string import ascii_letters, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.llm.rows import map_texts

KINDS = ("email", "ip", "card", "phone")

# An e-mail address is one or more of these characters, an @ and a domain.
_LOCAL_CHARS = ascii_letters + digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Tried only where a run of digits begins, since its other digits would fail alike.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")

# Letters of other scripts that look like Latin ones, each above its look-alike.
_LOOK_ALIKES = dict(zip(
    "аеорсухіјѕԁһԛԝАВЕКМНОРСТХІЈЅαοντρικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "aeopcyxijsdhqwABEKMHOPCTXIJSaovtpikABEZHIKMNOPTYX",
    strict=True,
)) | {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}
_INVISIBLE = "­​‌‍⁠﻿"

# Words for the digits 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = {
    word: str(digit)
    for words in (
        "zero one two three four five six seven eight nine",
        "null eins zwei drei vier fünf sechs sieben acht neun",
        "zéro un deux trois quatre cinq six sept huit neuf",
        "cero uno dos tres cuatro cinco seis siete ocho nueve",
    )
    for digit, word in enumerate(words.split())
}
_DIGIT_WORD = "(?:" + "|".join(sorted(DIGIT_WORDS, key=len, reverse=True)) + ")"
_PLUS = rf"\bplus\s+(?={_DIGIT_WORD}\b|[0-9])"
_AT_WORD, _DOT_WORD = "(?:at|arroba)", "(?:dot|punkt|point|punto)"
# Leading blanks are tried from the first one only.
_BRACKETED = r"(?:(?<!\s)\s++)?[\[({{<]\s*{}\s*[\])}}>]\s*"

# What the transducer rewrites; the name of the group that matched says how.
_DISGUISES = re.compile(
    "|".join([
        f"(?P<at>{_BRACKETED.format('(?:@|' + _AT_WORD + ')')}|&#64;|&commat;"
        # The bare word only before a name with a disguised dot, and spaced signs only on both sides.
        rf"|(?<=\w)\s+{_AT_WORD}\s+(?=[\w-]+(?:\s+dot\s+|\s*[\[({{<]\s*{_DOT_WORD}\s*[\])}}>]\s*)\w)|(?<=\w)[ ]+@[ ]+(?=\w))",
        rf"(?P<dot>{_BRACKETED.format('(?:[.]|' + _DOT_WORD + ')')}|&#46;|&period;|(?<=\w)\s+dot\s+(?=\w))",
        f"(?P<plus>{_PLUS})",
        # Spelled digits count in runs of at least three, or beside a disguised dot.
        rf"(?P<digits>\b{_DIGIT_WORD}(?:[\s,-]+{_DIGIT_WORD}){{2,}}\b|(?<=\bdot ){_DIGIT_WORD}(?:[\s,-]+{_DIGIT_WORD})*\b"
        rf"|\b{_DIGIT_WORD}(?:[\s,-]+{_DIGIT_WORD})*(?= dot {_DIGIT_WORD}\b))",
        f"(?P<none>[{_INVISIBLE}]+)",
        f"(?P<alike>[{re.escape(''.join(_LOOK_ALIKES))}])",
    ]),
    re.IGNORECASE,
)
# One group per digit, since matches that ignore case include letters that lower() leaves, such as the long s.
_ONE_DIGIT_WORD = re.compile(
    "|".join(f"(?P<d{d}>" + "|".join(sorted((w for w in DIGIT_WORDS if DIGIT_WORDS[w] == d), key=len, reverse=True)) + ")" for d in "0123456789"),
    re.IGNORECASE,
)
# Every text that the transducer changes has one of these, so the others need not pass through it.
_BRACKET_HINT = re.compile(rf"[\[({{<]\s*(?:@|\.|{_AT_WORD}|{_DOT_WORD})\s*[\])}}>]", re.IGNORECASE)
_DIGIT_WORD_SET = frozenset(DIGIT_WORDS)
_PLUS_HINT = re.compile(_PLUS)
_WORD = re.compile(r"\w+")
# The last three match i and s when case is ignored, but lower() does not make them these letters.
_ALIKE_HINT = re.compile(f"[{re.escape(''.join(_LOOK_ALIKES))}{_INVISIBLE}\u0130\u0131\u017f]")

Span = tuple[str, int, int]


def _luhn(number: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in number[-2::-2]]
    return (sum(doubled) + sum(map(int, number[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses, found from each @, so that no character is looked at for more than two of them."""
    free = 0
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        local = len(before) - len(before.rstrip(_LOCAL_CHARS))
        domain = _DOMAIN.match(text, at + 1) if local else None
        if domain:
            yield at - local, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def plain_spans(text: str) -> list[Span]:
    """Identifiers by the plain patterns, by kind and then start; matches that fail their check are dropped."""
    spans: list[Span] = []
    if "@" in text:
        spans += [("email", *span) for span in _emails(text)]
    if not _DIGIT.search(text):
        return spans
    if "." in text:
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for match in _CARD.finditer(text):
        number = _NOT_DIGIT.sub("", match[0]) if match.end() - match.start() >= 13 else ""
        if 13 <= len(number) <= 19 and _luhn(number):
            spans.append(("card", *match.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return spans


class Rewritten:
    """A text with its disguises rewritten, and the way back to source offsets."""

    def __init__(self, source: str):
        parts: list[str] = []
        # Where each piece starts in the rewritten text and in the source, and whether it was rewritten.
        self.starts, self.sources, self.changed = [0], [0], [False]
        self._made, self._read = 0, 0

        def emit(text: str, start: int, end: int, changed: bool) -> None:
            if end > start:
                self.starts.append(self._made)
                self.sources.append(start)
                self.changed.append(changed)
                parts.append(text)
                self._made += len(text)
                self._read = end

        for match in _DISGUISES.finditer(source):
            emit(source[self._read : match.start()], self._read, match.start(), False)
            kind = match.lastgroup
            if kind == "digits":
                for word in _ONE_DIGIT_WORD.finditer(source, match.start(), match.end()):
                    emit("", self._read, word.start(), True)
                    emit(word.lastgroup[1:], word.start(), word.end(), True)
            else:
                text = {"at": "@", "dot": ".", "plus": "+", "none": ""}.get(kind)
                emit(_LOOK_ALIKES.get(match[0], match[0]) if text is None else text, match.start(), match.end(), True)
        emit(source[self._read :], self._read, len(source), False)
        self.text = "".join(parts)

    def source_span(self, start: int, end: int) -> tuple[int, int, bool]:
        """Source offsets of a span of the rewritten text, and whether it holds anything rewritten."""
        first, last = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1

        def whole(piece: int) -> int:
            return self.sources[piece + 1] if piece + 1 < len(self.sources) else self._read

        begin = self.sources[first] if self.changed[first] else self.sources[first] + start - self.starts[first]
        stop = whole(last) if self.changed[last] else self.sources[last] + end - self.starts[last]
        return begin, stop, any(self.changed[first : last + 1])


def _may_be_disguised(text: str) -> bool:
    """Whether the transducer could change ``text``: true for every text that it changes, and for few others."""
    lower = text.lower()
    if "&" in text and any(mark in lower for mark in ("&#64;", "&#46;", "&commat;", "&period;")) or " @ " in text:
        return True
    if any(bracket in text for bracket in "([{<") and _BRACKET_HINT.search(text):
        return True
    if not text.isascii() and _ALIKE_HINT.search(text):
        return True
    # Words end where the transducer's patterns end them, at any character that is not part of a word.
    words = _WORD.findall(lower)
    if "dot" in words or "plus" in lower and _PLUS_HINT.search(lower):
        return True
    if _DIGIT_WORD_SET.isdisjoint(words):
        return False
    at = [i for i, word in enumerate(words) if word in _DIGIT_WORD_SET]
    return any(last - first == 2 for first, last in zip(at, at[2:]))


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that show only once disguises are rewritten and that no plain span covers."""
    if not _may_be_disguised(text):
        return []
    rewritten = Rewritten(text)
    out: list[Span] = []
    for kind, start, end in plain_spans(rewritten.text):
        begin, stop, changed = rewritten.source_span(start, end)
        if changed and not any(k == kind and a <= begin and stop <= b for k, a, b in plain):
            out.append((kind, begin, stop))
    return out


def find_identifiers(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Identifiers in every whole text.

    Adds to the columns ``keep`` (all but the text unless given) ``plain`` and ``spans``, arrays of (kind,
    start, end) by kind and start: those found by the plain patterns, and all. Null texts have none.
    """
    kind_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    order = {kind: i for i, kind in enumerate(KINDS)}

    def rows(spans: list[Span]) -> list[dict]:
        return [{"kind": k, "start": a, "end": b} for k, a, b in sorted(spans, key=lambda s: (order[s[0]], s[1], s[2]))]

    def run(column: pa.Array) -> Iterator[tuple[int, int, dict[str, pa.Array]]]:
        plain, spans = [], []
        for value in column:
            source = value.as_py() or ""
            found = plain_spans(source)
            plain.append(rows(found))
            spans.append(rows(found + disguised_spans(source, found)))
        yield 0, len(column), {"plain": pa.array(plain, kind_type), "spans": pa.array(spans, kind_type)}

    spans = "array<struct<kind:string,start:long,end:long>>"
    return map_texts(docs, text, run, f"plain {spans}, spans {spans}", keep)


def mask_spans(text: str, spans: list[Span]) -> str:
    """The text with each span, or group of overlapping spans, replaced by its kind in angle brackets."""
    parts, end = [], 0
    for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= end:
            parts += [text[end:start], f"<{kind}>"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def mask_identifiers(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every identifier in its texts replaced by its kind, such as ``<email>``; null texts stay null."""

    def run(column: pa.Array) -> Iterator[tuple[int, int, dict[str, pa.Array]]]:
        masked = []
        for value in column:
            source = value.as_py()
            found = plain_spans(source or "")
            found += disguised_spans(source or "", found)
            masked.append(mask_spans(source, found) if found else source)
        yield 0, len(column), {text: pa.array(masked, pa.string())}

    return map_texts(docs, text, run, f"`{text}` string").select(*docs.columns)
