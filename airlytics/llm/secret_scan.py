"""Secrets in texts, including those hidden under layers of encoding.

Each text is searched as it stands. Then a worklist unwraps it: percent escapes, backslash
escapes, base64 (also of compressed data) each give a new layer, which is searched and
unwrapped in turn until no new layer appears. Layers already seen, by any route, are not
taken up again. A find in a layer is mapped back to the span of the original text it came from.
"""

from __future__ import annotations

import base64
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import NamedTuple
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlytics.llm.texts import chunks, table

# The kinds of secrets in their order of report: pattern, group whose length counts, least length.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
BACKSLASHES = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
NEXT_LINE = re.compile(r"[ \t]*\r?\n[ \t]*([A-Za-z0-9+/_-]+={0,2})(?=[ \t]*(?:\r?\n|\Z))")
SEPARATOR = re.compile(r"[/_-]")
STANDARD = str.maketrans("-_", "+/")
# Share of readable characters from which decoded data counts as text that may hold more layers.
READABLE = 0.8
# Compressed data is inflated in pieces of this size, which overlap so that no secret is cut.
PIECE_BYTES = 16_000_000
OVERLAP = 100_000
Span = tuple[str, int, int]
# Decoded texts that are searched but stand for a span of the layer as a whole.
Aside = tuple[Iterable[str], int, int]
# Start and end of an encoded part, and its decoded strings with the rest of their Piece.
Part = tuple[int, int, list[tuple[str, int, int, int, int]]]


class Piece(NamedTuple):
    """Letters start..end of a layer that were decoded from letters origin..source of its parent;
    `step` parent letters stand for `unit` decoded ones (0: only the whole piece maps back)."""
    start: int
    end: int
    origin: int
    source: int
    step: int
    unit: int


def find(text: str) -> list[Span]:
    """Secrets that stand openly in a text, per kind leftmost and without overlap."""
    found = []
    lowered = text.lower()
    for kind, (pattern, group, least) in KINDS.items():
        if kind == "assign" and not any(name in lowered for name in NAMES):
            continue
        found += [(kind, *m.span()) for m in pattern.finditer(text)
                  if m.end(group) - m.start(group) >= least]
    return found


def _inflated(data: bytes) -> Iterator[bytes]:
    """What compressed data holds, piece by piece; nothing if the data isn't compressed."""
    if data[:2] != b"\x1f\x8b" and (data[:1] != b"\x78" or int.from_bytes(data[:2]) % 31):
        return
    inflate, before = zlib.decompressobj(47), b""
    while True:
        try:
            piece = inflate.decompress(data, PIECE_BYTES)
        except zlib.error:
            return
        if before and not piece:
            return
        yield before + piece
        if inflate.eof or len(piece) < PIECE_BYTES:
            return
        before, data = piece[-OVERLAP:], inflate.unconsumed_tail


def _decoded(data: bytes) -> str:
    """Text behind the bytes, or behind their first piece if they are compressed."""
    return _text(next(_inflated(data), data))


def _text(data: bytes) -> str:
    """Text in UTF-8 or UTF-16; invalid bytes are replaced."""
    if data[:2] in (b"\xff\xfe", b"\xfe\xff"):
        return data.decode("utf-16", "replace")
    # In UTF-16, one byte of each letter names its alphabet: few values, and zero for Latin.
    for high, code in ((data[1::2], "utf-16-le"), (data[::2], "utf-16-be")):
        if 8 * high.count(0) > len(high) and 4 * len(set(high)) <= len(high) + 4:
            return data.decode(code, "replace")
    return data.decode(errors="replace")


def _clarity(text: str) -> float:
    """The share of readable characters, among them spaces, format characters and escapes."""
    if text.isprintable() and "\ufffd" not in text:
        return float(text != "")
    return sum(c != "\ufffd" and (c.isprintable() or c.isspace() or c == "\x1b"
                                  or unicodedata.category(c) == "Cf") for c in text) / len(text)


def _percent(part: str) -> tuple[str, int, int]:
    text = unquote_to_bytes(part).decode(errors="replace")
    return text, 3, int(len(text) * 3 == len(part))


def _backslash(part: str) -> tuple[str, int, int]:
    codes = re.findall(r"\\[ux]([0-9A-Fa-f]+)", part)
    text = "".join(chr(int(c, 16)) for c in codes)
    # Two halves of a letter beyond U+FFFF are one letter.
    whole = text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    even = len({len(c) for c in codes}) == 1 and len(whole) == len(codes)
    return whole, len(codes[0]) + 2, int(even)


def _replaced(pattern: re.Pattern, decode: Callable) -> Callable:
    """Function that gives the parts of a text which match a pattern, decoded."""
    def parts(text: str, aside: list[Aside]) -> Iterator[Part]:
        for m in pattern.finditer(text):
            string, step, unit = decode(m[0])
            yield m.start(), m.end(), [(string, m.start(), m.end(), step, unit)]
    return parts


def _bytes(letters: str) -> bytes:
    """The bytes behind base64 letters; a last letter that stands for no whole byte is left out."""
    letters = letters[:-1] if len(letters) % 4 == 1 else letters
    return base64.b64decode(letters + "=" * (-len(letters) % 4))


def _lines(text: str, start: int, end: int, most: int | None = None) -> list[tuple[int, int]]:
    """Spans of the lines over which base64 that begins in start..end may go on: each as long as
    the one before it, but for the first and the last. Stops at `most` lines."""
    lines = [(start, end)]
    width = end - start
    while len(lines) != most and text[end - 1] != "=" and (m := NEXT_LINE.match(text, end)):
        size = m.end(1) - m.start(1)
        if size > width:
            break
        lines.append(m.span(1))
        if size < width and len(lines) > 2:
            break
        width, end = size, m.end(1)
    return lines


def _by_line(string: str, lines: list[tuple[int, int]]) -> Iterator[tuple[str, int, int, int, int]]:
    """Decoded text cut where its base64 lines end. Four letters that a line end parts stay whole."""
    done, held, origin = 0, 0, lines[0][0]
    for start, end in lines[:-1]:
        if held and held + end - start < 4:
            held += end - start
            continue
        if held:
            start += 4 - held
            yield string[done:done + 3], origin, start, 4, 0
            done += 3
        held = (end - start) % 4
        origin = end - held
        yield string[done:done + (origin - start) // 4 * 3], start, origin, 4, 3
        done += (origin - start) // 4 * 3
    start, end = lines[-1]
    if held:
        start = min(start + 4 - held, end)
        yield string[done:done + 3], origin, start, 4, 0
        done += 3
    yield string[done:], start, end, 4, 3


def _joined(text: str, lines: list[tuple[int, int]]) -> str:
    return "".join(text[a:b] for a, b in lines).rstrip("=").translate(STANDARD)


def _begins(letters: str, line: int) -> bool:
    """Whether base64 of text or of compressed data begins here, by its first letters, of which
    `line` stand before the line's end."""
    for size in (24, max(100, min(line, 4096))):
        head = _bytes(letters[:size])
        plain = next(_inflated(head), head)
        # The start of compressed data may not give any letters yet.
        if len(head) < 12 or plain and _clarity(_text(plain)) < READABLE:
            return False
    return True


def _base64_parts(text: str, aside: list[Aside]) -> Iterator[Part]:
    """Readable parts of a text in base64, which may go over several lines or follow a path.

    What decodes to other data is added to `aside`, from each of the four letters at which
    groups can begin, and so is what inflates to more than one piece.
    """
    at = judged = 0
    while m := BASE64.search(text, at):
        at = m.end()
        # Within lines that were decoded in vain, only a part that begins like text is tried.
        near, size = _joined(text, _lines(text, *m.span(), 3)), m.end() - m.start()
        skips = [skip for skip in (0, *(s.end() for s in SEPARATOR.finditer(m[0])))
                 if not skip and m.start() >= judged
                 or _begins(near[skip:skip + 4096], size - skip)]
        if not skips:
            continue
        lines = _lines(text, *m.span())
        # The last line, or all but the first, may be words that only look like base64.
        counts = sorted({1, max(1, len(lines) - 1), len(lines)}, reverse=True)
        letters = [_joined(text, lines[:n]) for n in counts]
        best = (0.0, 0, 0, b"", "")
        for skip in skips:
            for count, joined in zip(counts, letters):
                if len(joined) - skip < 16:
                    continue
                data = _bytes(joined[skip:])
                string = _decoded(data)
                clarity = _clarity(string)
                if clarity > best[0]:
                    best = clarity, skip, count, data, string
                if clarity == 1:
                    break
            if best[0] >= READABLE:
                break
        clarity, skip, count, data, string = best
        if clarity < READABLE:
            if m.start() >= judged:
                judged = lines[-1][1]
                aside += [([_decoded(_bytes(letters[0][i:])).replace("\0", "")], m.start(), judged)
                          for i in range(4)]
            continue
        at = lines[count - 1][1]
        lines = [(m.start() + skip, m.end()), *lines[1:count]]
        if len(string) >= PIECE_BYTES // 4 and len(list(islice(_inflated(data), 2))) > 1:
            aside.append((map(_text, _inflated(data)), lines[0][0], at))
            string = " "
        plain = string.isascii() and len(string) == len(data)
        yield lines[0][0], at, (list(_by_line(string, lines)) if plain
                                else [(string, lines[0][0], at, 4, 0)])


DECODERS = (_replaced(ESCAPES, _percent), _replaced(BACKSLASHES, _backslash), _base64_parts)


def unwrap(text: str, parts: Iterable[Part]) -> tuple[str, list[Piece]] | None:
    """The text with its encoded parts replaced, and where its pieces come from."""
    out, pieces, done, at = [], [], 0, 0
    for start, end, strings in parts:
        for string, first, last, s, u in ((text[done:start], done, start, 1, 1), *strings):
            if string:
                pieces.append(Piece(at, at + len(string), first, last, s, u))
                out.append(string)
                at += len(string)
        done = end
    if not done:
        return None
    if done < len(text):
        pieces.append(Piece(at, at + len(text) - done, done, len(text), 1, 1))
        out.append(text[done:])
    return "".join(out), pieces


def _mapped(pieces: list[Piece], start: int, end: int) -> tuple[int, int]:
    """The parent's span behind a span of a layer."""
    first = pieces[bisect_right(pieces, start, key=lambda p: p.start) - 1]
    last = pieces[bisect_right(pieces, end - 1, key=lambda p: p.start) - 1]
    low = first.origin + (start - first.start) // first.unit * first.step if first.unit else first.origin
    high = (last.origin + -(-(end - last.start) // last.unit) * last.step) if last.unit else last.source
    return low, min(high, last.source)


def scan(text: str | None, above: frozenset[str] = frozenset()) -> tuple[list[Span], list[Span]]:
    """Secrets that stand openly in the text, and further ones under its encodings.

    Spans are (kind, start, end) in letters of the text. A find inside an open or hidden span of
    the same kind is not reported again. `above` are texts that this one was decoded from; they
    are not unwrapped again.
    """
    if not text:
        return [], []
    base = find(text)
    hidden: set[Span] = set()
    seen, work = {text, *above}, [] if text in above else [(text, [])]
    while work:
        layer, route = work.pop()
        for decoder in DECODERS:
            aside: list[Aside] = []
            unwrapped = unwrap(layer, decoder(layer, aside))
            for texts, first, last in aside:
                for kind in {k for t in texts for spans in scan(t, above | {text, layer})
                             for k, _, _ in spans}:
                    start, end = first, last
                    for pieces in reversed(route):
                        start, end = _mapped(pieces, start, end)
                    hidden.add((kind, start, end))
            if unwrapped is None or unwrapped[0] in seen:
                continue
            inner, way = unwrapped[0], [*route, unwrapped[1]]
            seen.add(inner)
            work.append((inner, way))
            for kind, start, end in find(inner):
                for pieces in reversed(way):
                    start, end = _mapped(pieces, start, end)
                hidden.add((kind, start, end))
    fresh: list[Span] = []
    held = list(base)
    for span in sorted(hidden, key=lambda s: (s[1] - s[2], s)):
        if not any(k == span[0] and a <= span[1] and span[2] <= b for k, a, b in held):
            fresh.append(span)
            held.append(span)
    return base, fresh


def listed(spans: Iterable[Span]) -> str:
    """Spans as kind:start:end, by start, then kind, joined by commas."""
    order = list(KINDS)
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(
        spans, key=lambda s: (s[1], order.index(s[0]), s[2])))


def scan_texts(df: DataFrame, text: str = "text") -> DataFrame:
    """Add string columns `open_spans` and `hidden_spans` with the secrets of each whole text.

    Each lists kind:start:end (letters, end exclusive) joined by commas; both are empty for texts
    without secrets and for NULL. Other columns stay; of the same name they are replaced. Secrets
    in a compressed part that inflates to over 16 MB get the span of the whole part.
    """
    new = ["open_spans", "hidden_spans"]
    names = [c for c in df.columns if c not in new]
    schema = df.select(*[F.col(f"`{c}`") for c in names],
                       *[F.lit("").alias(c) for c in new]).schema

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            found = [scan(t) for t in batch[text].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in names], *[pa.array([listed(f[i]) for f in found], pa.string())
                                               for i in range(2)]], [*names, *new])

    return df.mapInArrow(search, schema)


def scan_documents(spark: SparkSession, base: str) -> DataFrame:
    """Counts and spans of the secrets in every document; `spans` adds those under encodings."""
    found = scan_texts(table(spark, base, "documents").select("doc_id", "text"))
    spans = F.split("open_spans", ",")
    both = F.filter(F.concat(spans, F.split("hidden_spans", ",")), lambda s: s != "")
    order = F.array(*[F.lit(k) for k in KINDS])

    def key(span):
        part = F.split(span, ":")
        return F.struct(part[1].cast("long").alias("start"),
                        F.array_position(order, part[0]).alias("kind"),
                        part[2].cast("long").alias("end"), span.alias("span"))

    ordered = F.transform(F.sort_array(F.transform(both, key)), lambda s: s["span"])
    return found.select(
        "doc_id", *[F.regexp_count("open_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
                    for kind in KINDS],
        F.sha2(F.col("open_spans").cast("binary"), 256).alias("base_sha256"),
        F.array_join(ordered, ",").alias("spans"))
