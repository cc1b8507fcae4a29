"""Language identification with interpolated Kneser-Ney character models.

Every language has a model of four-character sequences. The sequences of all languages are
kept in one sorted array of hashes per order, beside a row of log-probabilities with one
column per language. A text belongs to the language whose model needs the fewest bits per
character, unless even that one needs more than labelled texts do.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.llm.arrow import BATCH_BYTES, blocks
from sparkprep.session import bound_arrow_batches

ORDER = 4
BITS = np.uint64(16)
# An odd multiplier spreads packed sequences evenly and maps no two of them to one hash.
SPREAD = np.uint64(0x9E3779B97F4A7C15)
GAP = np.uint64(32)
CHARS_AT_ONCE = 1 << 20
UNKNOWN = "und"
# Pieces that stand for a text too long to be learned from as a whole.
PIECES = 8
# A language with fewer texts than this needs all of them for its model.
ENOUGH_TO_HOLD_BACK = 20


@functools.cache
def _folded() -> np.ndarray:
    """Lower-case letters for the characters below 65,536; a space for everything else.
    Letters beyond share one symbol."""
    table = np.full(0x110000, 32, np.uint16)
    for c in range(0x10000):
        ch = chr(c)
        if ch.isalpha():
            low = ch.lower()
            table[c] = ord(low) if len(low) == 1 else c
    for first, last in ((0x10000, 0x1FFFF), (0x20000, 0x323AF)):
        kinds = np.fromiter((unicodedata.category(chr(c))[0] == "L" for c in range(first, last + 1)), bool, last + 1 - first) \
            if first == 0x10000 else np.ones(last + 1 - first, bool)
        table[first:last + 1][kinds] = 0xFFFF
    return table


def _symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all texts in a row, each text led by spaces, and where each begins and ends."""
    pad = " " * (ORDER - 1)
    chars = np.frombuffer((pad + pad.join(texts)).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(lengths + len(pad))
    return _folded()[chars], ends - lengths, ends


def _packed(symbols: np.ndarray) -> np.ndarray:
    """The four symbols that end at each position, the last one in the lowest bits."""
    s = symbols.astype(np.uint64)
    out = s.copy()
    for back in range(1, ORDER):
        out[back:] |= s[:-back] << (BITS * np.uint64(back))
    return out


def count_sequences(samples: DataFrame) -> DataFrame:
    """(lang, seq, n): how often each packed sequence occurs in the texts of each language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            texts = batch.column(1).to_pylist()
            for lang in dict.fromkeys(langs):
                symbols, begin, end = _symbols([texts[i] for i in np.flatnonzero(langs == lang)])
                inside = np.zeros(len(symbols) + 1, np.int8)
                np.add.at(inside, begin, 1)
                np.add.at(inside, end, -1)
                keys, n = np.unique(_packed(symbols)[np.cumsum(inside[:-1]) > 0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys)), pa.array(keys.view(np.int64)), pa.array(n)], ["lang", "seq", "n"])

    return samples.select("lang", "text").mapInArrow(run, "lang string, seq bigint, n bigint").groupBy("lang", "seq").agg(F.sum("n").alias("n"))


@dataclass
class Table:
    """Hashes of the sequences of one length, sorted, with a row of values for each."""
    hashes: np.ndarray
    values: np.ndarray

    @staticmethod
    def of(keys: np.ndarray, values: np.ndarray) -> Table:
        hashes = keys * SPREAD
        order = np.argsort(hashes)
        return Table(hashes[order], values[order].astype(np.float32))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers, and whether the key is there at all."""
        wanted = keys * SPREAD
        at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
        return at, self.hashes[at] == wanted


@dataclass
class Model:
    langs: list[str]
    grams: list[Table]      # bits of the last symbol given the ones before it, by length - 1
    contexts: list[Table]   # extra bits for falling back from a context of this length
    mean_bits: float = 0.0
    limit_bits: float = np.inf

    def bits(self, keys: np.ndarray, length: int = ORDER) -> np.ndarray:
        """Bits of the last symbol of each packed sequence, in every language."""
        table = self.grams[length - 1]
        at, known = table.find(keys)
        out = table.values[at]
        rest = np.flatnonzero(~known)
        if len(rest):
            if length == 1:
                out[rest] = self.grams[0].values.max(axis=0) + 1
                return out
            key = keys[rest]
            out[rest] = self.bits(key & np.uint64((1 << (16 * (length - 1))) - 1), length - 1)
            context = self.contexts[length - 1]
            at, known = context.find(key >> BITS)
            out[rest[known]] += context.values[at[known]]
        return out

    def cross_entropy(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text in every language, and its number of letters."""
        symbols, begin, end = _symbols(texts)
        keys = _packed(symbols)
        total = np.zeros((len(texts), len(self.langs)))
        for at in range(0, len(keys), CHARS_AT_ONCE):
            stop = min(at + CHARS_AT_ONCE, len(keys))
            sums = np.vstack([np.zeros(len(self.langs)), np.cumsum(self.bits(keys[at:stop]), axis=0, dtype=np.float64)])
            a, b = np.clip(begin, at, stop) - at, np.clip(end, at, stop) - at
            total += sums[b] - sums[a]
        letters = np.concatenate([[0], np.cumsum(symbols != GAP)])
        return total / np.maximum(end - begin, 1)[:, None], letters[end] - letters[begin]

    def excess(self, bits: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """Bits per character above the usual; a short text counts for less, as chance moves it more."""
        return (bits - self.mean_bits) * np.sqrt(letters / (letters + 100.0))


def estimate(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> Model:
    """Interpolated Kneser-Ney models from the sequences of each language and their counts."""
    langs = sorted(counts)
    levels = []  # by length, longest first: per language the keys and counts
    now = {lang: counts[lang] for lang in langs}
    for length in range(ORDER, 0, -1):
        levels.append(now)
        # A shorter sequence counts once for every different symbol seen before it.
        now = {lang: np.unique(keys & np.uint64((1 << (16 * (length - 1))) - 1), return_counts=True) for lang, (keys, _) in now.items()}
    grams: list[Table] = []
    contexts: list[Table] = []
    plain: list[np.ndarray] = []
    for length, level in enumerate(reversed(levels), 1):
        keys = np.unique(np.concatenate([k for k, _ in level.values()]))
        above = np.unique(keys >> BITS) if length > 1 else np.zeros(1, np.uint64)
        where = np.searchsorted(above, keys >> BITS) if length > 1 else np.zeros(len(keys), int)
        share, back = np.zeros((len(keys), len(langs))), np.ones((len(above), len(langs)))
        for c, lang in enumerate(langs):
            own, n = level[lang]
            once, twice = (n == 1).sum(), (n == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            seen = np.zeros(len(keys))
            seen[np.searchsorted(keys, own)] = n
            total = np.bincount(where, seen, len(above))
            kinds = np.bincount(where, seen > 0, len(above))
            used = total > 0
            back[used, c] = discount * kinds[used] / total[used]
            share[:, c] = np.maximum(seen - discount, 0) / np.maximum(total, 1)[where]
        if length == 1:
            lower = np.full((len(keys), len(langs)), 1 / (len(keys) + 1))
        else:
            lower = plain[-1][np.searchsorted(previous, keys & np.uint64((1 << (16 * (length - 1))) - 1))]
        chance = share + back[where] * lower
        plain.append(chance)
        previous = keys
        grams.append(Table.of(keys, -np.log2(chance)))
        contexts.append(Table.of(above, -np.log2(back)))
    return Model(langs, grams, contexts)


def train(labelled: DataFrame, docs_per_language: int = 400, max_chars: int = 40_000, seed: int = 7,
          accepted: float = 0.999, slack_bits: float = 1.5) -> Model:
    """A model from (key, text, lang) rows. Rows without text or language are left out.

    Learns from a sample: about ``docs_per_language`` texts in each language, chosen by a hash of
    ``key``, and of each at most ``max_chars`` characters, so its size is bounded. Longer texts
    give pieces from random places all over them. There is one row of
    counts per language, which every task gets. In languages with enough texts a fifth of the sample
    is not counted but calibrates the rejection: the limit lets through the share ``accepted``
    of those texts, with ``slack_bits`` to spare, which keeps texts of mixed languages.
    """
    usable = labelled.where("lang is not null and text is not null").where(F.length("text") > 0)
    n = F.count(F.lit(1))
    share = usable.groupBy("lang").agg((F.lit(float(docs_per_language)) / n).alias("_share"), (n >= ENOUGH_TO_HOLD_BACK).alias("_enough"))
    draw = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(1_000_000)) / 1e6
    sample = usable.withColumn("_draw", draw).join(F.broadcast(share), "lang").where("_draw < _share")
    sample = sample.withColumn("_held", F.col("_enough") & (F.col("_draw") / F.least(F.col("_share"), F.lit(1.0)) < 0.2))
    part, piece = F.floor(F.length("text") / PIECES).cast("int"), max_chars // PIECES
    pieces = [F.substring("text", i * part + 1 + F.pmod(F.xxhash64(F.lit(seed + i), "key"), part - piece + 1).cast("int"), F.lit(piece)) for i in range(PIECES)]
    sample = sample.withColumn("text", F.when(F.length("text") > max_chars, F.concat_ws(" ", *pieces)).otherwise(F.col("text")))
    rows = count_sequences(sample.where("not _held")).toArrow()
    names = np.array(rows["lang"].to_pylist(), object)
    keys, n = rows["seq"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    if not len(names):
        return Model([], [], [])
    order = np.argsort(keys)
    names, keys, n = names[order], keys[order], n[order]
    model = estimate({lang: (keys[names == lang], n[names == lang]) for lang in set(names)})
    found = identify(sample.where("_held"), model, id_cols=["lang"]).select("bits", "letters").where("letters > 0").toArrow()
    bits, letters = found["bits"].to_numpy(), found["letters"].to_numpy()
    if len(bits):
        model.mean_bits = float(np.average(bits, weights=letters))
        model.limit_bits = float(np.quantile(model.excess(bits, letters), accepted)) + slack_bits
    return model


def identify(docs: DataFrame, model: Model, id_cols: list[str] | None = None, text_col: str = "text") -> DataFrame:
    """``id_cols`` (default: all columns) of every row plus ``lang_pred``, ``score``, ``bits``,
    ``letters`` and ``rejected``.

    Null texts and texts without letters are ``und``, have score 0 and are rejected; other
    texts get a learned language and are rejected if they fit it far worse than labelled texts
    do. ``score`` compares the language with the others, from 0 to 1. Without any learned
    language every text is ``und``. Columns named like a result are replaced.
    """
    bound_arrow_batches(docs.sparkSession, BATCH_BYTES)
    results = "lang_pred string, score double, bits double, letters bigint, rejected boolean"
    names = [part.split()[0] for part in results.split(", ")]
    keep = [c for c in id_cols or docs.columns if c.lower() not in names]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        labels = np.array([*model.langs, UNKNOWN], object)
        for batch in blocks(batches, "_text", BATCH_BYTES // 4):
            texts = [t or "" for t in batch.column(len(keep)).to_pylist()]
            if model.langs:
                bits, letters = model.cross_entropy(texts)
            else:
                bits, letters = np.zeros((len(texts), 1)), np.zeros(len(texts), np.int64)
            best = bits.argmin(axis=1)
            low = bits[np.arange(len(bits)), best]
            # Evidence of more than 32 characters would leave no scores between 0 and 1.
            weight = np.minimum(letters, 32)[:, None]
            score = 1 / np.exp2(-(bits - low[:, None]) * weight).sum(axis=1)
            none = letters == 0
            rejected = none | (model.excess(low, letters) > model.limit_bits)
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:len(keep)], pa.array(labels[np.where(none, len(labels) - 1, best)], pa.string()),
                pa.array(np.where(none, 0.0, score)), pa.array(low), pa.array(letters), pa.array(rejected)], [*keep, *names])

    source = docs.select(*keep, F.col(text_col).cast("string").alias("_text"))
    schema = source.select(*keep).schema
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return source.mapInArrow(run, f"{fields}, {results}" if fields else results)


def fold(key: Column, folds: int = 4) -> Column:
    """A fixed fold of each key: the CRC-32 of its text, modulo ``folds``."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds))
