"""Byte-level BPE encoding and decoding against a published rank file.

Texts are cut into words without regular expressions. Every character becomes a symbol of a
small automaton, every symbol a transition function, and composing the functions of
neighbours (an associative scan) gives the state before each character, and so the cuts.
Words go through a cache in front of the pair merging.
"""

from __future__ import annotations

import base64
import functools
import os
import sys
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.llm.arrow import BATCH_BYTES, blocks, raw_texts
from sparkprep.session import bound_arrow_batches

# Character classes.
LETTER, NUMBER, OTHER, SPACE, BLANK, QUOTE, END = range(7)
# What the Unicode standard lists as white space, without the space itself.
BLANKS = [*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Endings that split off after an apostrophe: 's 't 'm 'd 're 've 'll.
SHORT, LONG = "stmd", ("re", "ve", "ll")

# States before a character: at a cut; in a word, number or run of signs; after the space that
# belongs to what follows; in white space; with one or two letters of an ending to come.
CUT, WORD, DIGITS, SIGNS, LED, GAP, ONE, TWO = range(8)
# Symbols: the classes letter, number, other; white space followed by more or by the end; the
# last space or blank of a run; apostrophes that can start an ending of one or two letters;
# letters that can be the first or the second of an ending.
S_LETTER, S_NUMBER, S_OTHER, S_GAP, S_SPACE, S_BLANK, S_END1, S_END2, S_FIRST, S_SECOND = range(10)


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a word starts at this character."""
    if symbol in (S_FIRST, S_SECOND):
        if state in (ONE, TWO):
            return (CUT if state == ONE else ONE), False
        symbol = S_LETTER
    if symbol in (S_END1, S_END2):
        if state not in (SIGNS, LED):
            return (ONE if symbol == S_END1 else TWO), True
        symbol = S_OTHER
    if symbol in (S_LETTER, S_NUMBER, S_OTHER):
        run = (WORD, DIGITS, SIGNS)[symbol]
        return run, state not in (run, LED)
    return {S_GAP: (GAP, state != GAP), S_SPACE: (LED, True), S_BLANK: (CUT, True)}[symbol]


@functools.cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Transition functions as numbers: per symbol, their composition table, the state that a
    constant function gives (or -1), per state the constant function, and the cuts."""
    functions = [tuple(_step(s, x)[0] for s in range(8)) for x in range(10)] + [(s,) * 8 for s in range(8)]
    functions = list(dict.fromkeys(functions))
    known = {f: i for i, f in enumerate(functions)}
    done = 0
    while done < len(functions):
        done = len(functions)
        for f in functions[:done]:
            for g in functions[:done]:
                if (h := tuple(g[s] for s in f)) not in known:
                    known[h] = len(functions)
                    functions.append(h)
    after = np.array([[known[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint8)
    constant = np.array([f[0] if len(set(f)) == 1 else -1 for f in functions], np.int8)
    of_symbol = np.array([known[tuple(_step(s, x)[0] for s in range(8))] for x in range(10)], np.uint8)
    fixed = np.array([known[(s,) * 8] for s in range(8)], np.uint8)
    cuts = np.array([[_step(s, x)[1] for x in range(10)] for s in range(8)])
    return of_symbol, after, constant, fixed, cuts


@functools.cache
def _classes() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    kinds = np.fromiter((ord(unicodedata.category(chr(c))[0]) for c in range(0x32400)), np.uint8, 0x32400)
    table[:0x32400][kinds == ord("L")] = LETTER
    table[:0x32400][kinds == ord("N")] = NUMBER
    table[BLANKS], table[32], table[39] = BLANK, SPACE, QUOTE
    return table


def word_starts(chars: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Whether a word starts at each character. ``texts``: where the texts in ``chars`` start."""
    if not len(chars):
        return np.zeros(0, bool)
    of_symbol, after, constant, fixed, cuts = _automaton()
    kind = _classes()[chars]
    following = np.append(kind[1:], np.uint8(END))
    ends = texts[1:] - 1
    following[ends[ends >= 0]] = END
    symbol = np.array([S_LETTER, S_NUMBER, S_OTHER, S_SPACE, S_BLANK, S_OTHER], np.uint8)[kind]
    white = (kind == SPACE) | (kind == BLANK)
    symbol[white & ((following == SPACE) | (following == BLANK) | (following == END))] = S_GAP
    quotes = np.flatnonzero((kind == QUOTE) & (following == LETTER))
    first = chars[quotes + 1]
    short = np.isin(first, [ord(c) for c in SHORT])
    second = np.where(following[quotes + 1] == LETTER, chars[np.minimum(quotes + 2, len(chars) - 1)], 0)
    long = np.zeros(len(quotes), bool)
    for a, b in LONG:
        long |= (first == ord(a)) & (second == ord(b))
    symbol[quotes[short]], symbol[quotes[long]] = S_END1, S_END2
    symbol[quotes[short | long] + 1], symbol[quotes[long] + 2] = S_FIRST, S_SECOND

    f = of_symbol[symbol]
    begins = texts[texts < len(chars)]
    f[begins] = after[fixed[CUT], f[begins]]
    reach = 1
    while len(open_ := np.flatnonzero(constant[f] < 0)):
        f[open_] = after[f[open_ - reach], f[open_]]
        reach *= 2
    before = np.empty(len(chars), np.int8)
    before[1:] = constant[f[:-1]]
    before[begins] = CUT
    return cuts[before, symbol]


class WordCache(dict):
    """Token numbers of words. Looking up a new word merges its pairs and keeps the result."""

    def __init__(self, ranks: dict[bytes, int], most: int = 1_000_000):
        super().__init__()
        self.ranks, self.most = ranks, most
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.ids, self.ends = array("i"), array("q", [0])

    def __missing__(self, word: str) -> int:
        at = self[word] = len(self.ends) - 1
        self.ids.extend(merge(word.encode("utf-8", "replace"), self.ranks))
        self.ends.append(len(self.ids))
        return at


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word: the pair of the lowest rank merges first, from the left."""
    if (whole := ranks.get(word)) is not None:
        return [whole]
    if len(word) > 400:
        return _merge_long(word, ranks)
    parts = [word[i:i + 1] for i in range(len(word))]
    none, get = len(ranks), ranks.get
    pairs = [get(word[i:i + 2], none) for i in range(len(word) - 1)]
    while pairs and (low := min(pairs)) < none:
        i = pairs.index(low)
        parts[i] += parts.pop(i + 1)
        pairs.pop(i)
        if i:
            pairs[i - 1] = get(parts[i - 1] + parts[i], none)
        if i < len(pairs):
            pairs[i] = get(parts[i] + parts[i + 1], none)
    return [ranks[p] for p in parts]


def _merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same with a heap and links, for words of any length."""
    import heapq

    end, n = list(range(1, len(word) + 1)), len(word)
    start_before = list(range(-1, n - 1))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(word[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle >= n or end[middle] != stop:  # one of the two has merged since
            continue
        end[i], end[middle] = stop, 0
        if stop < n:
            start_before[stop] = i
            if (r := ranks.get(word[i:end[stop]])) is not None:
                heapq.heappush(heap, (r, i, end[stop]))
        if (left := start_before[i]) >= 0 and (r := ranks.get(word[left:stop])) is not None:
            heapq.heappush(heap, (r, left, stop))
    out, i = [], 0
    while i < n:
        out.append(ranks[word[i:end[i]]])
        i = end[i]
    return out


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file: base64 and number on each line."""
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines()) if a}


def encode_texts(texts: list[str], cache: WordCache) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and the offsets between the texts."""
    if len(cache) > cache.most:
        cache.clear()
    joined = "".join(texts)
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    begin = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))])
    starts = np.flatnonzero(word_starts(chars, begin[:-1]))
    edges = starts.tolist()
    words = np.fromiter(map(cache.__getitem__, [joined[a:b] for a, b in zip(edges, [*edges[1:], len(joined)])]), np.int64, len(edges))
    ends, ids = np.frombuffer(cache.ends, np.int64), np.frombuffer(cache.ids or array("i", [0]), np.int32)
    count = ends[words + 1] - ends[words]
    total = np.concatenate([[0], np.cumsum(count)])
    tokens = ids[np.repeat(ends[words] - total[:-1], count) + np.arange(total[-1])]
    return tokens, total[np.searchsorted(starts, begin)]


def _rank_file(spark: SparkSession, path: str):
    """The rank file as a broadcast: it has a fixed size of about a megabyte."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


@functools.lru_cache(maxsize=2)
def _cache_of(lines: bytes) -> WordCache:
    return WordCache(read_ranks(lines))


@functools.lru_cache(maxsize=2)
def _tokens_of(lines: bytes) -> tuple[list[bytes], np.ndarray]:
    ranks = read_ranks(lines)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table, np.fromiter(map(len, table), np.int32, len(table))


def encode(docs: DataFrame, rank_path: str | None = None, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` but the text, plus ``ids`` and ``ends``: the tokens of the whole
    text and the byte offset at which each one ends, so that a slice of tokens can be traced
    to its place in the text. Null and empty texts give empty arrays. Special tokens are
    ordinary text. ``rank_path`` defaults to byte_bpe_50k.tiktoken in $TOKENIZER_DIR.
    Columns named like a result are replaced.
    """
    bound_arrow_batches(docs.sparkSession, BATCH_BYTES)
    shared = _rank_file(docs.sparkSession, rank_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    keep = [c for c in docs.columns if c.lower() not in ("ids", "ends", text_col.lower())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, (_, widths) = _cache_of(shared.value), _tokens_of(shared.value)
        for batch in blocks(batches, "_text", BATCH_BYTES // 4):
            tokens, offsets = encode_texts([t or "" for t in batch.column(len(keep)).to_pylist()], cache)
            ends = np.cumsum(widths[tokens], dtype=np.int64)
            base = np.concatenate([[0], ends])[offsets[:-1]]
            ends = (ends - np.repeat(base, np.diff(offsets))).astype(np.int32)
            at = pa.array(offsets.astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.ListArray.from_arrays(at, pa.array(tokens)), pa.ListArray.from_arrays(at, pa.array(ends))], [*keep, "ids", "ends"])

    source = docs.select(*keep, F.col(text_col).cast("string").alias("_text"))
    lists = [T.StructField(name, T.ArrayType(T.IntegerType())) for name in ("ids", "ends")]
    schema = T.StructType([*source.select(*keep).schema, *lists])
    return source.mapInArrow(run, schema)


def decode(encoded: DataFrame, rank_path: str | None = None, ids_col: str = "ids") -> DataFrame:
    """All columns of ``encoded`` plus ``decoded``, the bytes that the tokens stand for. Null
    counts as no tokens. An unknown token id is an error."""
    shared = _rank_file(encoded.sparkSession, rank_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = encoded.drop(*[c for c in encoded.columns if c.lower() == "decoded"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, _ = _tokens_of(shared.value)
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index(ids_col))
            tokens, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy().tolist()
            values = [b"".join(map(table.__getitem__, tokens[a:b].tolist())) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema, T.StructField("decoded", T.BinaryType())]))
