"""Byte-pair encoding of whole texts in linear time, and decoding.

Byte-pair merging leaves every prefix of a word with exactly one last token. An automaton over the
vocabulary, a trie with suffix links, lists the tokens that end at each byte. Of these, the last token
is the one that can stand beside the last token of what comes before it. The ids then follow from
the end of the word backwards. No merge is ever carried out, so a word of a million letters costs
only a million steps.

Two tokens can stand side by side if merging their bytes gives them again. That is decided by taking
their merges back, latest first, and looking for an earlier merge across the seam.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import pre_tokenizers

#: How byte-level vocabularies cut a text into words before merging bytes.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A place where every text is cut: a word that follows a letter and a space.
CUT = regex.compile(r"(?<=[A-Za-z])(?= [A-Za-z])")
LONG_TEXT, LONG_WORD, WORDS_HELD, PAIRS_HELD = 1_000_000, 100, 250_000, 250_000
IDS_PER_BATCH = 2_000_000


def encode_texts(docs: DataFrame, vocabulary_file: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the token ids of every whole text in ``ids_col``, in place of the text.

    ``vocabulary_file`` is a byte-level BPE vocabulary in the format of the tokenizers library, present on
    every executor. The ids are those of its ``encode(text, add_special_tokens=False)``; a special token
    written out in a text becomes that token. A null or empty text has no ids. All other columns stay;
    a column named like ``ids_col`` is replaced. Rows are encoded one by one, so repeated ones don't matter.
    """
    others = [c for c in docs.columns if c not in (text_col, ids_col)]
    source = docs.select(F.struct(*others).alias("row") if others else F.lit(0).alias("row"), F.col(text_col).cast("string").alias("text"))
    encoded = source.mapInArrow(partial(_encode_batches, vocabulary_file=vocabulary_file),
                                T.StructType([source.schema["row"]]).add("ids", T.ArrayType(T.IntegerType())))
    return encoded.select(*[F.col("row")[c].alias(c) for c in others], F.col("ids").alias(ids_col))


def decode_ids(encoded: DataFrame, vocabulary_file: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with the text that its ids stand for in ``text_col``, next to the ids.

    Special tokens are written out. Null ids and ids beyond the vocabulary are skipped, bytes that are
    no UTF-8 become U+FFFD, and a null or empty list gives an empty text. A column named like ``text_col`` is replaced.
    """
    others = [c for c in encoded.columns if c != text_col]
    source = encoded.withColumn(ids_col, F.col(ids_col).cast("array<int>")).select(F.struct(*others).alias("row"))
    decoded = source.mapInArrow(partial(_decode_batches, vocabulary_file=vocabulary_file, ids_col=ids_col),
                                T.StructType([source.schema["row"]]).add("text", T.StringType()))
    return decoded.select(*[F.col("row")[c].alias(c) for c in others], F.col("text").alias(text_col))


def _byte_letters() -> dict[int, int]:
    """The byte behind each letter of a vocabulary file: printable Latin-1 stands for itself, the rest follows from U+0100 on."""
    itself = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: b for b in itself} | {256 + k: b for k, b in enumerate(b for b in range(256) if b not in itself)}


BYTE_OF = _byte_letters()


class Vocabulary:
    """A byte-level BPE vocabulary. Bytes are handled as the Latin-1 characters with their numbers."""

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as source:
            read = json.load(source)
        model, split, added = read["model"], read.get("pre_tokenizer") or {}, read.get("added_tokens") or []
        plain = (model["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                 and not split.get("add_prefix_space") and not read.get("normalizer") and not read.get("post_processor")
                 and not any(model.get(k) for k in ("dropout", "ignore_merges", "byte_fallback", "continuing_subword_prefix",
                                                    "end_of_word_suffix"))
                 and not any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip")))
        if not plain:
            raise ValueError(f"{file} is no plain byte-level BPE vocabulary")
        self.special = {t["content"]: t["id"] for t in added}
        self._specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self._split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str

        ids: dict[str, int] = model["vocab"]
        size = max([*ids.values(), *self.special.values()]) + 1
        self.rank, self.left, self.right = [-1] * size, [-1] * size, [-1] * size
        self.merged: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            whole = ids[a + b]
            if self.rank[whole] >= 0:
                raise ValueError(f"two merges give the token {a + b!r}")
            self.rank[whole], self.left[whole], self.right[whole] = rank, ids[a], ids[b]
            self.merged[ids[a], ids[b]] = rank
        self.automaton = ahocorasick.Automaton()
        self.whole: dict[str, bytes] = {}
        for text, token in ids.items():
            # a token whose halves merge with others first never comes out of an encoding
            if self.rank[token] < 0 or self.side_by_side(self.left[token], self.right[token], 3 * self.rank[token] + 1):
                word = text.translate(BYTE_OF)
                self.whole[word] = _packed([token])
                self.automaton.add_word(word, (token, len(word)))
        self.automaton.make_automaton()
        self.neighbours = _Bounded(lambda pair: self.side_by_side(*pair), PAIRS_HELD)
        self.known = _Bounded(self._encode_word, WORDS_HELD)
        self.same_class = set(map(chr, range(128)))

    def side_by_side(self, a: int, b: int, before: float = float("inf")) -> bool:
        """Whether merging the bytes of ``a`` and ``b`` leaves them apart, at least up to the time ``before``.

        Merges of one rank go from left to right, so the times are 3 x rank left of the seam, 1 more across
        it, and 2 more right of it.
        """
        while True:
            across = self.merged.get((a, b))
            if across is not None and 3 * across + 1 < before:
                return False
            at_left, at_right = 3 * self.rank[a], 3 * self.rank[b] + 2
            if at_left > at_right:
                before, a = at_left, self.right[a]
            elif self.rank[b] >= 0:
                before, b = at_right, self.left[b]
            else:
                return True

    def encode_bytes(self, word: str) -> bytes:
        """The packed ids of one word, given as the Latin-1 characters of its bytes."""
        if word in self.whole:
            return self.whole[word]
        last: list[int | None] = [None] * (len(word) + 1)  # the last token of every prefix
        starts = [0] * (len(word) + 1)
        neighbours = self.neighbours
        for end, (token, length) in self.automaton.iter(word):
            end += 1
            if last[end] is None:
                start = end - length
                if start == 0 or neighbours[last[start], token]:
                    last[end], starts[end] = token, start
        ids, end = [], len(word)
        while end:
            ids.append(last[end])
            end = starts[end]
        return _packed(ids[::-1])

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        parts, at = [], 0
        for found in self._specials.finditer(text) if self._specials else ():
            parts += self._encode_part(text[at:found.start()])
            parts.append(_packed([self.special[found.group()]]))
            at = found.end()
        parts += self._encode_part(text[at:] if at else text)
        return np.frombuffer(b"".join(parts), np.int32)

    def _encode_part(self, text: str) -> Iterator[bytes]:
        at = 0
        while at < len(text):
            cut = CUT.search(text, at + LONG_TEXT) if len(text) - at > LONG_TEXT else None
            part = text[at:cut.start()] if cut else text[at:]
            at += len(part)
            if part.isascii() or self._cut_alike(part):
                yield b"".join(map(self.known.__getitem__, WORDS.findall(part)))
            else:
                yield b"".join([self._encode_word(part[start:end]) for _, (start, end) in self._split(part)])

    def _encode_word(self, word: str) -> bytes:
        return self.encode_bytes(word if word.isascii() else word.encode().decode("latin-1"))

    def forget(self) -> None:
        """Free the memory of words and pairs met so far."""
        self.known.clear()
        self.neighbours.clear()

    def _cut_alike(self, text: str) -> bool:
        """Whether ``WORDS`` cuts a text as the tokenizers library does.

        The two may know different versions of Unicode, and take a new letter for something else. Every
        character is therefore tried once between two of other classes.
        """
        for letter in set(text) - self.same_class:
            around = "!{}1" if regex.match(r"\p{L}", letter) else "a{}!" if regex.match(r"\p{N}", letter) else "a{}1"
            if len(self._split(around.format(letter))) != 3:
                return False
            self.same_class.add(letter)
        return True


def _packed(ids: list[int]) -> bytes:
    """Ids as 32-bit numbers one after the other: a third of the memory of a list, and quick to join."""
    return array("i", ids).tobytes()


class _Bounded(dict):
    """Remembers results of a function, and starts anew when it holds too many. Long texts aren't kept."""

    def __init__(self, function: Callable, most: int):
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, key):
        found = self.function(key)
        if len(key) <= LONG_WORD:
            if len(self) >= self.most:
                self.clear()
            self[key] = found
        return found


@lru_cache(2)
def vocabulary(file: str) -> Vocabulary:
    """The vocabulary in ``file``, read once in every Python process."""
    return Vocabulary(file)


@lru_cache(2)
def token_bytes(file: str) -> list[bytes]:
    """The bytes of every token in ``file``."""
    with open(file, encoding="utf-8") as source:
        read = json.load(source)
    found = {token: text.translate(BYTE_OF).encode("latin-1") for text, token in read["model"]["vocab"].items()}
    found |= {t["id"]: t["content"].encode() for t in read.get("added_tokens") or []}
    return [found.get(token, b"") for token in range(max(found) + 1)]


def decode(ids: list[int], known: list[bytes]) -> str:
    """The text of some ids, given the bytes of every token. Ids beyond them are skipped."""
    try:
        found = b"".join([known[i] for i in ids])
    except IndexError:
        found = b"".join([known[i] for i in ids if i < len(known)])
    return found.decode("utf-8", "replace")


def _encode_batches(batches: Iterator[pa.RecordBatch], vocabulary_file: str) -> Iterator[pa.RecordBatch]:
    known = vocabulary(vocabulary_file)
    for batch in batches:
        rows, texts = batch.columns
        at, ids, ends = 0, [], [0]
        for k, text in enumerate(texts, 1):
            ids.append(known.encode(text.as_py() or ""))
            ends.append(ends[-1] + len(ids[-1]))
            if ends[-1] >= IDS_PER_BATCH or k == len(texts):
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([rows[at:k], lists], ["row", "ids"])
                at, ids, ends = k, [], [0]
    known.forget()  # the next task of this process may be of another kind


def _decode_batches(batches: Iterator[pa.RecordBatch], vocabulary_file: str, ids_col: str) -> Iterator[pa.RecordBatch]:
    known = token_bytes(vocabulary_file)
    for batch in batches:
        rows = batch.column(0)
        lists = rows.field(ids_col).fill_null([])
        ids, ends = lists.values.fill_null(-1).to_numpy(), lists.offsets.to_numpy()
        ids = np.where(ids < 0, len(known), ids)
        texts = pa.array((decode(ids[at:to].tolist(), known) for at, to in zip(ends[:-1], ends[1:])), pa.string())
        yield pa.RecordBatch.from_arrays([rows, texts], ["row", "text"])
