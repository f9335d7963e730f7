"""Encode texts as tokens of a byte-pair vocabulary with word ends, and decode them.

Distinct words form a trie, which is walked depth first: the words are sorted, and only
the current branch is held.  Each node stands for a prefix and knows the last token of that
prefix's encoding; it follows from the nodes above.  Shared prefixes are encoded once.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm import common

WORD_END = "</w>"
_END = b"\xff"  # stands for a word's end; no UTF-8 text has this byte
# Texts of these characters are split here; others by the tokenizer's own splitter, whose
# Unicode tables may be of another version.
_COMMON = regex.compile(r"[\x00-ԯḀ-⯿぀-ヿ一-龥︀-️\U0001f300-\U0001faff]*+")
# For texts of Latin letters and common signs, this pattern of the faster standard module
# finds the same pieces as that of the vocabulary file.
_LATIN = re.compile(r"[\t-\r -~À-ɏ‐-‧]*")
_LATIN_PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
_TEXTS_AT_ONCE = 250
_ONE = (1,)
_MOST_WORDS = 200_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes follow from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordEncoder:
    """Encodes words by the merges of a vocabulary file in the ``tokenizers`` JSON format."""

    def __init__(self, spec: dict) -> None:
        letters = _byte_letters()

        def raw(token: str) -> bytes:
            core = token.removesuffix(WORD_END)
            return bytes(letters[c] for c in core) + (_END if core != token else b"")

        vocab = spec["model"]["vocab"]
        self.ids = {raw(token): i for token, i in vocab.items()}
        # By the last two bytes of a text: the lengths of the tokens it may end with.
        lengths: dict[bytes, set[int]] = {}
        single = {raw_token for raw_token in self.ids if len(raw_token) == 1}
        for token in self.ids:
            if len(token) > 1:
                lengths.setdefault(token[-2:], {1} if token[-1:] in single else set()).add(len(token))
        self.tails = {tail: tuple(sorted(found, reverse=True)) for tail, found in lengths.items()}
        self.names = {i: token for token, i in vocab.items()}
        # For each token its two parts and the time of its merge; for each pair, that time.
        self.parts: dict[int, tuple[int, int]] = {}
        self.made = dict.fromkeys(vocab.values(), -1)
        self.merged: dict[tuple[int, int], int] = {}
        for time, (left, right) in enumerate(spec["model"]["merges"]):
            pair, whole = (vocab[left], vocab[right]), vocab[left + right]
            self.merged[pair] = time
            self.parts[whole], self.made[whole] = pair, time
        self.fitting: dict[int, bool] = {}

    def fits(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart when their letters are encoded together.

        Goes back in time through the pieces that met at the boundary.  A merge of two
        such pieces would have come first unless one of them was used up earlier; among
        equal merges the leftmost comes first.
        """
        both = left << 32 | right
        found = self.fitting.get(both)
        if found is None:
            x, y, x_used, y_used = left, right, float("inf"), float("inf")
            found = True
            while found:
                time = self.merged.get((x, y))
                if time is not None and time < x_used and time <= y_used:
                    found = False
                elif self.made[x] > self.made[y]:
                    x_used, x = self.made[x], self.parts[x][1]
                elif self.made[y] >= 0:
                    y_used, y = self.made[y], self.parts[y][0]
                else:
                    break
            if len(self.fitting) > 2 * _MOST_WORDS:
                self.fitting.clear()
            self.fitting[both] = found
        return found

    def encode(self, words: Iterable[bytes]) -> Iterator[list[int]]:
        """Token ids of each of several non-empty words in sorted order.

        ``last`` and ``before`` hold the current branch of the trie: per prefix length,
        the last token and the length without it.  The next word keeps what it shares.
        """
        ids, fits, tails = self.ids, self.fits, self.tails
        last, before, branch = [-1], [0], b""
        for word in words:
            size = shared = len(os.path.commonprefix((branch, word[:-1])))
            del last[shared + 1 :], before[shared + 1 :]
            for end in range(size + 1, len(word) + 1):
                prefix = word[:end] if end < len(word) else word + _END
                size = len(prefix)
                for length in tails.get(prefix[-2:], _ONE):
                    start = size - length
                    if start >= 0:
                        token = ids.get(prefix[start:])
                        if token is not None and (start == 0 or fits(last[start], token)):
                            break
                else:
                    raise ValueError(f"the vocabulary has no token for {prefix!r}")
                last.append(token)
                before.append(start)
            found = []
            at = len(word)
            while at:
                found.append(last[at])
                at = before[at]
            last.pop()
            before.pop()
            branch = word[:-1]
            yield found[::-1]


class TextCodec:
    """Encodes whole texts as the vocabulary file's own pipeline does, and decodes ids."""

    def __init__(self, spec: str) -> None:
        loaded = json.loads(spec)
        self.spec = spec
        self.words = WordEncoder(loaded)
        self.letters = _byte_letters()
        self.special = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        self.names = self.words.names | {i: t for t, i in self.special.items()}
        self.parted = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        pattern = loaded["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.piece = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.latin = pattern == r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        self.known: dict[str, bytes] = {}
        self.decoded: dict[str, str] = {}

    @cached_property
    def library(self):
        """The tokenizer itself; it takes much memory, and few texts need it."""
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.spec)

    def pieces(self, text: str) -> list[str]:
        """The words of a text after normalization; special tokens stay whole."""
        if self.parted and any(token in text for token in self.special):
            parts = self.parted.split(text)
            return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else self._plain(part))]
        return self._plain(text)

    def _plain(self, text: str) -> list[str]:
        if self.latin and _LATIN.fullmatch(text):
            return _LATIN_PIECE.findall(unicodedata.normalize("NFC", text).lower())
        if _COMMON.fullmatch(text):
            # Letters are lowered one by one, so a final sigma is like any other.
            return self.piece.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        split = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return [bytes(self.letters[c] for c in piece).decode() for piece, _ in split]

    def encode_batch(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """Per text its ids as little-endian 32-bit numbers, and the decoded text."""
        split = [self.pieces(text) for text in texts]
        if len(self.known) > _MOST_WORDS:
            self.known.clear()
            self.decoded.clear()
        new = set().union(*split).difference(self.known)
        coded = {token: [self.special[token]] for token in new.intersection(self.special)}
        plain = sorted(new.difference(coded))  # by code point, which is also the order of UTF-8
        coded.update(zip(plain, self.words.encode(w.encode() for w in plain)))
        for word, ids in coded.items():
            self.known[word], self.decoded[word] = struct.pack(f"<{len(ids)}I", *ids), self.decode(ids)
        for words in split:
            yield b"".join(map(self.known.__getitem__, words)), " ".join(map(self.decoded.__getitem__, words))

    def decode(self, ids: list[int]) -> str:
        """The tokens of ``ids``, parted by spaces, as a file without a decoder has it."""
        return " ".join([self.names[i] for i in ids])


@lru_cache(maxsize=1)
def _codec(spec: str) -> TextCodec:
    return TextCodec(spec)


def tokenize(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, ids (little-endian 32-bit numbers, joined) and decoded.

    ``vocabulary`` is a JSON file on the machine that runs the Spark driver; executors
    get a copy.  Null and blank texts have no ids and decode to an empty text.
    """
    common.small_batches(docs.sparkSession)
    with open(vocabulary, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(spec.value)
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(at, _TEXTS_AT_ONCE)
                found = list(codec.encode_batch([t or "" for t in part["text"].to_pylist()]))
                yield pa.RecordBatch.from_arrays(
                    [part["key"], pa.array([i for i, _ in found], pa.binary()), pa.array([t for _, t in found], pa.string())],
                    ["key", "ids", "decoded"])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return rows.mapInArrow(encode, f"key {rows.schema['key'].dataType.simpleString()}, ids binary, decoded string")


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: doc_id, n_tokens and SHA-256 digests of the ids and the decoded text."""
    return tokenize(docs, vocabulary).select(
        F.col("key").alias("doc_id"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document with the vocabulary in ``$TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(common.read(spark, tables_dir, "documents"), vocabulary)
