"""Find collocations: phrases that occur more often than their parts would suggest.

Phrase counts are weighted automata: a path spells a phrase, its weight is the count.  Each
task builds such transducers from the sorted n-grams of its texts, one for each range of
prefixes.  States with the same continuations are shared.  The transducers of a range are
united and their weights summed, also over all paths with the same two first words, which
gives the counts of word pairs.  To score a phrase, the counts of its parts are needed, and
these lie in other ranges.  Each range therefore sends the parts it needs as one transducer
to every other range, which composes it with its own counts and returns the weights.  A part
that very many phrases have is asked for once per range.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake.llm import common

LEAST_COUNT = 10
COVERED_PERCENT = 50  # a phrase goes if a longer one has so large a part of its occurrences
PHRASES = 2000
SCALE = 1_000_000
RANGE_BYTES = 8 << 20  # texts per range of prefixes
RANGES_TOGETHER = 64  # frequent phrases are few, so so many ranges exchange parts as one
WORDS_AT_ONCE = 1_000_000
CHUNK_BYTES = 4 << 20
SALTS = 64
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
_ROW = "lang string, range int, sender int, total long, packed binary"
_COUNTS, _COVERED = -2, -1  # senders that come before the ranges

# What each byte is: 0 part of a word, 1 between words, 2 between pieces.  Capitals are lowered.
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _pack(*arrays: np.ndarray) -> bytes:
    """Unsigned whole numbers in as few bytes as the largest takes."""
    small = [a.astype(np.min_scalar_type(a.max() if len(a) else 0)) for a in arrays]
    head = np.array([[len(a), a.itemsize] for a in small], np.int64)
    return zstandard.compress(b"".join([np.int64(len(small)).tobytes(), head.tobytes(), *[a.tobytes() for a in small]]), 1)


def _unpack(packed: bytes) -> list[np.ndarray]:
    data = zstandard.decompress(packed)
    arrays, at = [], 8 + 16 * int(np.frombuffer(data, np.int64, 1)[0])
    for n, width in np.frombuffer(data[8:at], np.int64).reshape(-1, 2):
        arrays.append(np.frombuffer(data, f"u{width}", n, at))
        at += n * width
    return arrays


def _sorted_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct words in byte order, and the label of each given word, from 1."""
    coded = words.dictionary_encode()
    order = pc.sort_indices(coded.dictionary)
    label = np.empty(len(order), np.int64)
    label[order.to_numpy()] = np.arange(1, len(order) + 1)
    return coded.dictionary.take(order), label[coded.indices.to_numpy()]


def _code(paths: np.ndarray, words: int) -> np.ndarray:
    """One number per path, in the order of the paths."""
    code, most = paths[0].astype(np.uint64), words + 1
    for labels in paths[1:]:
        if most * (words + 1) >= 1 << 64:
            distinct, code = np.unique(code, return_inverse=True)
            code, most = code.astype(np.uint64), len(distinct)
        code, most = code * np.uint64(words + 1) + labels.astype(np.uint64), most * (words + 1)
    return code


@dataclass
class Transducer:
    """Weights of paths of up to three words.

    ``first`` and ``second`` are labels in ``words`` (from 1; 0 ends a phrase), ``state`` is
    what follows: the state's arcs have the label ``third`` and a weight.
    """

    words: pa.Array
    first: np.ndarray
    second: np.ndarray
    state: np.ndarray
    arcs: np.ndarray  # arcs of each state
    third: np.ndarray
    weight: np.ndarray

    @staticmethod
    def build(words: pa.Array, paths: np.ndarray, weight: np.ndarray) -> Transducer:
        """From distinct paths (three rows of labels) in order.  Words without a path are left out."""
        used = np.zeros(len(words) + 1, bool)
        used[paths.ravel()] = True
        used[0] = False
        label = np.cumsum(used)
        first, second, third = label[paths]
        begin = np.flatnonzero(np.r_[True, (paths[:2, 1:] != paths[:2, :-1]).any(axis=0)][: len(weight)])
        arcs = np.diff(np.r_[begin, len(weight)])
        if len(begin):
            print_of = np.add.reduceat((third.astype(np.uint64) * _MIX[0] + weight.astype(np.uint64)) * _MIX[1] ^ _MIX[2], begin)
            _, keep, state = np.unique(print_of + arcs.astype(np.uint64) * _MIX[2], return_index=True, return_inverse=True)
            twin = np.arange(len(weight)) + np.repeat(begin[keep[state]] - begin, arcs)
            alike = (arcs == arcs[keep[state]]).all() and (third == third[twin]).all() and (weight == weight[twin]).all()
            if not alike:  # two prints agree by chance
                keep = state = np.arange(len(begin))
            kept = np.repeat(begin[keep] - np.r_[0, np.cumsum(arcs[keep])[:-1]], arcs[keep]) + np.arange(arcs[keep].sum())
        else:
            keep = state = kept = np.empty(0, np.int64)
        return Transducer(words.filter(pa.array(used[1:])), first[begin], second[begin], state, arcs[keep], third[kept], weight[kept])

    def paths(self) -> tuple[np.ndarray, np.ndarray]:
        """All paths in order, as three rows of labels, and their weights."""
        arcs = self.arcs.astype(np.int64)[self.state]
        start = (np.cumsum(self.arcs, dtype=np.int64) - self.arcs)[self.state]
        at = np.repeat(start - (np.cumsum(arcs) - arcs), arcs) + np.arange(arcs.sum())
        return np.stack([np.repeat(self.first, arcs), np.repeat(self.second, arcs), self.third[at]]).astype(np.int64), self.weight[at].astype(np.int64)

    def pack(self) -> bytes:
        text = np.frombuffer(b"".join(self.words.to_pylist()), np.uint8)
        sizes = pc.binary_length(self.words).to_numpy()
        return _pack(text, sizes, self.first, self.second, self.state, self.arcs, self.third, self.weight)

    @staticmethod
    def unpack(packed: bytes) -> Transducer:
        text, sizes, *rest = _unpack(packed)
        return Transducer(_word_array(text, np.r_[0, np.cumsum(sizes, dtype=np.int64)]), *rest)


def _word_array(text: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(text))])


def _summed(words: pa.Array, paths: np.ndarray, weight: np.ndarray) -> Transducer:
    """The transducer of paths in any order; weights of equal ones are summed."""
    code = _code(paths, len(words))
    order = np.argsort(code)
    code = code[order]
    begin = np.flatnonzero(np.r_[True, code[1:] != code[:-1]][: len(code)])
    return Transducer.build(words, paths[:, order[begin]], np.add.reduceat(weight[order], begin) if len(begin) else weight)


def union(parts: list[Transducer]) -> Transducer:
    """One transducer with all paths and the sums of their weights."""
    words, label = _sorted_words(pa.concat_arrays([p.words for p in parts]))
    paths, weights, at = [], [], 0
    for part in parts:
        own, weight = part.paths()
        paths.append(np.r_[0, label[at : at + len(part.words)]][own])
        weights.append(weight)
        at += len(part.words)
    return _summed(words, np.concatenate(paths, axis=1), np.concatenate(weights))


def prefix_range(words: pa.Array, paths: np.ndarray, ranges: int) -> np.ndarray:
    """The range of each path, by its first two words."""
    word = np.r_[np.uint64(0), np.fromiter(map(xxhash.xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words))]
    mixed = word[paths[0]] * _MIX[0] + word[paths[1]] * _MIX[1]
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(ranges)).astype(np.int64)


def _by_range(words: pa.Array, paths: np.ndarray, weight: np.ndarray, ranges: int) -> Iterator[tuple[int, Transducer]]:
    """Split ordered paths into one transducer per range."""
    of = prefix_range(words, paths, ranges)
    order = np.argsort(of, kind="stable")
    begin = np.flatnonzero(np.r_[True, np.diff(of[order]) != 0][: len(of)])
    for some in np.split(order, begin[1:]) if len(of) else []:
        yield int(of[some[0]]), Transducer.build(words, paths[:, some], weight[some])


def text_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of some texts in order, and the number of the piece that each is in."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = _LOWER[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]]
    starts = np.unique(offsets[:-1] - offsets[0])
    starts = starts[starts < len(data)]
    kind = _KIND[data]
    inside = kind == 0
    begins = inside & ~np.r_[False, inside[:-1]][: len(data)]
    begins[starts] = inside[starts]
    cuts = kind == 2
    cuts[starts] = True  # a separator at the start of a text makes no further cut
    at = np.flatnonzero(begins)
    letters = np.cumsum(inside, dtype=np.int32)
    return _word_array(data[inside], np.r_[letters[at] - 1, inside.sum()]), np.cumsum(cuts, dtype=np.int32)[at]


def _row(lang: str, part: int, sender: int, total: int, packed: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([part], pa.int32()), pa.array([sender], pa.int32()),
                                       pa.array([total], pa.int64()), pa.array([packed], pa.binary())], ["lang", "range", "sender", "total", "packed"])


def _shard_counts(docs: DataFrame, ranges: int) -> DataFrame:
    """Transducers of the texts of each task: single words with their counts, and each place's
    next two or three words."""
    def transducers(lang: str, found: list) -> Iterator[pa.RecordBatch]:
        words, label = _sorted_words(pa.concat_arrays([w for w, _ in found]))
        piece = np.concatenate([p.astype(np.int64) + (i << 32) for i, (_, p) in enumerate(found)])
        following = [np.r_[np.where(piece[n:] == piece[:-n], label[n:], 0), np.zeros(min(n, len(label)), np.int64)] for n in (1, 2)]
        paths = np.stack([label, *following])[:, following[0] > 0]
        alone = np.arange(1, len(words) + 1)
        singles = np.stack([alone, 0 * alone, 0 * alone])
        ones = np.ones(paths.shape[1], np.int64)
        counts = _summed(words, np.concatenate([singles, paths], axis=1), np.r_[np.bincount(label, minlength=len(words) + 1)[1:], ones])
        for part, transducer in _by_range(counts.words, *counts.paths(), ranges):
            yield _row(lang, part, _COUNTS, 0, transducer.pack())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list] = {}
        held = 0
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                sizes = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
                for some in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(sizes // CHUNK_BYTES)) + 1):
                    words, piece = text_words(texts.slice(some[0], len(some)))
                    if len(words):
                        waiting.setdefault(lang, []).append((words, piece))
                        held += len(words)
                    if held >= WORDS_AT_ONCE:
                        for name in waiting:
                            yield from transducers(name, waiting[name])
                        waiting, held = {}, 0
        for name in waiting:
            yield from transducers(name, waiting[name])

    return docs.mapInArrow(count, _ROW)


def _per_range(rows: DataFrame, work, schema: str) -> DataFrame:
    """Call ``work(lang, range, rows)`` for each range, its rows (sender, packed) ordered by sender."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = (row for batch in batches for row in zip(*[batch[c].to_pylist() for c in ("lang", "range", "sender")], batch["packed"]))
        for (lang, part), some in groupby(each, lambda r: r[:2]):
            yield from work(lang, part, ((sender, packed.as_py()) for *_, sender, packed in some))

    return rows.repartition("lang", "range").sortWithinPartitions("lang", "range", "sender").mapInArrow(run, schema)


def _frequent(counts: Transducer, least: int) -> Transducer:
    """The phrases found at least ``least`` times, each with its whole count."""
    paths, weight = counts.paths()
    pair = np.repeat(np.arange(len(counts.state)), counts.arcs[counts.state])
    of_pair = np.zeros(len(counts.state), np.int64)
    np.add.at(of_pair, pair, weight)  # summed over all third words
    longer = paths[2] > 0
    every = np.concatenate([np.stack([counts.first, counts.second, 0 * counts.first]).astype(np.int64), paths[:, longer]], axis=1)
    weight = np.r_[of_pair, weight[longer]]
    return _summed(counts.words, every[:, weight >= least], weight[weight >= least])


def _parts(counts: Transducer, ranges: int, together: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """What a range needs to score its phrases.

    Returns the distinct parts, their ranges, the largest count of a longer phrase that ends
    with each, and four places in the parts: first word and rest, all but the last word and
    the last one.
    """
    paths, weight = counts.paths()
    phrase = paths[1] > 0
    (a, b, c), weight = paths[:, phrase], weight[phrase]
    none, three = 0 * a, c > 0
    asked = np.concatenate([[a, none], [b, c], [a, np.where(three, b, none)], [np.where(three, c, b), none]], axis=1)
    code, where = np.unique(_code(asked, len(counts.words)), return_inverse=True)
    parts = np.zeros((3, len(code)), np.int64)
    parts[:2, where] = asked
    longest = np.zeros(len(code), np.int64)
    places = np.split(where, 4)
    np.maximum.at(longest, places[1][three], weight[three])
    return parts, prefix_range(counts.words, parts, ranges) // together, longest, places


def compose(asked: Transducer, counts: Transducer) -> tuple[np.ndarray, np.ndarray]:
    """For each path of ``asked``, of one or two words, its place among the paths of ``counts``
    and its weight there; all of them must be there."""
    paths, weight = counts.paths()
    short = np.flatnonzero(paths[2] == 0)
    own = _code(paths[:2, short], len(counts.words))
    label = np.r_[0, pc.index_in(asked.words, counts.words).to_numpy() + 1]
    at = short[np.searchsorted(own, _code(label[asked.paths()[0][:2]], len(counts.words)))]
    return at, weight[at]


def _count_phrases(docs: DataFrame, least: int, ranges: int, together: int) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases with the counts of their parts, and the words of each language."""
    def unite(lang, part, rows):
        whole, waiting, size = [], [], 0
        for _, packed in rows:
            waiting.append(Transducer.unpack(packed))
            size += len(waiting[-1].state)
            if size > 2 * sum(len(w.state) for w in whole) + 100_000:
                whole, waiting, size = [union(whole + waiting)], [], 0
        counts = union(whole + waiting)
        paths, weight = counts.paths()
        yield _row(lang, part // together, _COUNTS, int(weight[paths[1] == 0].sum()), _frequent(counts, least).pack())

    def widen(lang, part, rows):
        yield _row(lang, part, _COUNTS, 0, union([Transducer.unpack(packed) for _, packed in rows]).pack())

    def ask(batches):
        for batch in batches:
            for lang, part, packed in zip(batch["lang"].to_pylist(), batch["range"].to_pylist(), batch["packed"]):
                counts = Transducer.unpack(packed.as_py())
                parts, of, longest, _ = _parts(counts, ranges, together)
                for to in np.unique(of):
                    yield _row(lang, int(to), part, 0, Transducer.build(counts.words, parts[:, of == to], longest[of == to]).pack())

    def answer(lang, part, rows):
        counts = Transducer.unpack(next(rows)[1])
        longest = np.zeros(len(counts.paths()[1]), np.int64)
        for sender, packed in rows:
            asked = Transducer.unpack(packed)
            at, weight = compose(asked, counts)
            np.maximum.at(longest, at, asked.paths()[1])
            yield _row(lang, sender, part, 0, _pack(weight))
        yield _row(lang, part, _COVERED, 0, _pack(longest))

    def gather(lang, part, rows):
        counts = Transducer.unpack(next(rows)[1])
        longest = _unpack(next(rows)[1])[0].astype(np.int64)
        parts, of, _, places = _parts(counts, ranges, together)
        found = np.zeros(parts.shape[1], np.int64)
        for sender, packed in rows:
            found[of == sender] = _unpack(packed)[0]
        paths, weight = counts.paths()
        pair = np.cumsum(np.r_[True, (paths[:2, 1:] != paths[:2, :-1]).any(axis=0)][: len(weight)]) - 1
        within = np.zeros(len(weight), np.int64)  # by pair: the largest count of a phrase that begins with it
        np.maximum.at(within, pair[paths[2] > 0], weight[paths[2] > 0])
        short = paths[2] == 0
        covered = short & (100 * np.maximum(longest, within[pair]) >= COVERED_PERCENT * weight)
        phrase = paths[1] > 0
        keep = ~covered[phrase]
        label = paths[:, phrase][:, keep]
        words = pa.concat_arrays([pa.array([b""], pa.binary()), counts.words])
        a, b, c = (words.take(pa.array(x)) for x in label)
        text = pc.binary_join_element_wise(a, b, b" ")
        text = pc.if_else(pa.array(label[2] > 0), pc.binary_join_element_wise(text, c, b" "), text).cast(pa.string())
        numbers = [weight[phrase][keep], *[found[p][keep] for p in places]]
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(text), pa.string()), text, *map(pa.array, numbers)], ["lang", "phrase", "a", "l1", "r1", "l2", "r2"])

    united = common.settle(_per_range(_shard_counts(docs, ranges), unite, _ROW), "phrase-ranges")
    counts = common.settle(_per_range(united, widen, _ROW), "phrase-counts")
    answers = _per_range(counts.union(counts.mapInArrow(ask, _ROW)), answer, _ROW)
    scored = _per_range(counts.union(answers), gather, "lang string, phrase string, a long, l1 long, r1 long, l2 long, r2 long")
    return scored, united.groupBy("lang").agg(F.sum("total").alias("n"))


def cut_score(whole: str, left: str, right: str) -> Column:
    """How much more often a phrase occurs than its parts suggest, in millionths, rounded down.

    The products have up to 38 digits, enough for counts under 10**15.
    """
    return F.expr(f"1000000BD * cast({whole} as decimal(15)) * cast({whole} as decimal(15)) "
                  f"div (cast({left} as decimal(18)) * cast({right} as decimal(18)))")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST_COUNT, most: int = PHRASES,
                 range_bytes: int = RANGE_BYTES, together: int = RANGES_TOGETHER) -> DataFrame:
    """Each language's ``most`` best phrases of two or three words.

    Returns lang, rank, phrase, a (its count), l and r (counts of its parts), n (all words of
    the language) and score.  The parts are those of the cut with the lowest score.  Phrases do not
    reach over punctuation or line ends.  Null languages count as ``und``, null and blank
    texts have no words.  Repeated rows all count.  Phrases are counted in ranges of about
    ``range_bytes`` of text, and frequent ones scored in ranges ``together`` times as wide.
    """
    rows = docs.select(F.coalesce(docs[lang].cast("string"), F.lit("und")).alias("lang"), F.coalesce(docs[text], F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found, words = _count_phrases(rows, least, -(-size // range_bytes) or 1, together)
    cuts = found.withColumn("cut1", cut_score("a", "l1", "r1")).withColumn("cut2", cut_score("a", "l2", "r2"))
    first = F.col("cut1") <= F.col("cut2")
    scored = cuts.select("lang", "phrase", "a", F.when(first, F.col("l1")).otherwise(F.col("l2")).alias("l"),
                         F.when(first, F.col("r1")).otherwise(F.col("r2")).alias("r"), F.least("cut1", "cut2").alias("score"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    salt = F.pmod(F.xxhash64("phrase"), F.lit(SALTS))
    # The best of each salt first, so that one task orders a bounded number of phrases.
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", salt).orderBy(*order))).where(F.col("rank") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language in the documents."""
    return collocations(common.read(spark, tables_dir, "documents"))
