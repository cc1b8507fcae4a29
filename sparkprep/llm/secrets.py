"""Secrets in texts: keyword automaton, anchored patterns near its hits, checksums.

An Aho-Corasick automaton reads each text once and reports the few places where a keyword
stands; regular expressions are only tried there. Long hexadecimal strings have no keyword,
so their places come from sampled characters instead. Tokens with a built-in checksum are
reported when it fits.
"""

from __future__ import annotations

import functools
import re
import string
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.llm.arrow import BATCH_BYTES, raw_texts
from sparkprep.session import bound_arrow_batches

ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]+")
# Access tokens of code hosts and package registries: 30 random characters, then their CRC-32
# in six digits to base 62.
CHECKED = re.compile(rb"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
KEYWORDS = {"assign": ["password", "passwd", "secret", "token", "apikey", "api_key"], "access": ["akia"],
            "checked": ["ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"]}
KINDS = ("assign", "access", "hex", "checked")
SHORTEST_VALUE, SHORTEST_ACCESS, SHORTEST_HEX = 6, 20, 24
HEX_DIGITS = np.isin(np.arange(256), list(b"0123456789abcdef"))


@functools.cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def has_valid_checksum(body: bytes, digits: bytes) -> bool:
    """Whether ``digits`` are the CRC-32 of ``body`` to base 62."""
    value = 0
    for c in digits.decode():
        value = value * 62 + BASE62.index(c)
    return value == zlib.crc32(body)


def _hex_places(text: bytes) -> Iterator[int]:
    """Where hexadecimal strings may begin that are long enough: every such string covers two
    neighbouring multiples of half the shortest length and all that lies between them."""
    step = SHORTEST_HEX // 2
    digit = HEX_DIGITS[np.frombuffer(text, np.uint8)]
    count = (len(text) - 1) // step
    hit = np.ones(max(count, 0), bool)
    for offset in (0, 5, 7, 3, step):
        hit &= digit[offset:offset + count * step:step][:count]
    after = 0
    for at in (np.flatnonzero(hit) * step).tolist():
        if at < after:
            continue
        start = at
        while start > after and digit[start - 1]:
            start -= 1
        after = HEX.match(text, start).end()
        yield start


def find_secrets(text: bytes) -> list[tuple[int, int, int]]:
    """(start, kind, end) in bytes, in order; kind is a place in ``KINDS``. Matches of one kind
    do not overlap; those of different kinds may."""
    places = {"assign": [], "access": [], "checked": []}
    # One character for each byte, so that places in the lower-cased text are places in the bytes.
    for end, (kind, length) in _automaton().iter(text.lower().decode("latin-1")):
        places[kind].append(end + 1 - length)
    found = []
    for kind, pattern in (("assign", ASSIGN), ("access", ACCESS), ("checked", CHECKED)):
        after = 0
        for at in sorted(places[kind]):
            if at < after or not (m := pattern.match(text, at)):
                continue
            after = m.end()
            if (kind == "assign" and len(m[1]) >= SHORTEST_VALUE or kind == "access" and len(m[0]) >= SHORTEST_ACCESS
                    or kind == "checked" and has_valid_checksum(m[1], m[2])):
                found.append((at, KINDS.index(kind), after))
    for at in _hex_places(text):
        if (end := HEX.match(text, at).end()) - at >= SHORTEST_HEX:
            found.append((at, KINDS.index("hex"), end))
    return sorted(found)


def scan(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` but the text, plus ``secrets``: an array of (kind, start, end) in
    characters, end exclusive, ordered by start and kind.

    Kinds: ``assign`` (a value given to a password, secret, token or key), ``access`` (cloud
    access key), ``hex`` (long hexadecimal string) and ``checked`` (token with a valid
    checksum). Null and empty texts have none. A column named ``secrets`` is replaced.
    """
    bound_arrow_batches(docs.sparkSession, BATCH_BYTES)
    keep = [c for c in docs.columns if c.lower() not in ("secrets", text_col.lower())]
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = raw_texts(batch.column(len(keep)))
            data = data.tobytes()
            rows = []
            for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
                text = data[a:b]
                if found := find_secrets(text):
                    chars = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
                    found = [{"kind": KINDS[k], "start": int(chars[s]), "end": int(chars[e])} for s, k, e in found]
                rows.append(found)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(rows, pa.list_(span))], [*keep, "secrets"])

    source = docs.select(*keep, F.col(text_col).cast("string").alias("_text"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.select(*keep).schema]
    return source.mapInArrow(run, ", ".join([*fields, "secrets array<struct<kind:string,start:bigint,end:bigint>>"]))
