"""BPE encoding that shares the work on common word beginnings.

The tokens of a word are fixed by a chain of last tokens: if ``t`` is the last
token of a prefix, the tokens before it are those of the prefix without ``t``.
And ``t`` is the one token that ends the prefix and would not have merged with
the last token before it.  So the encodings of all distinct words follow from
one walk through their trie, depth first, with one last token for each node.
The sorted words are that trie in depth-first order: what a word shares with
the one before it has been encoded already.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the vocabulary's own patterns know it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
# The same for lower-case ASCII, which Python's own module splits in half the time.
ASCII_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\t-\r a-z0-9]+")
WORDS_REMEMBERED = 250_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


class PrefixEncoder:
    """Encodes words with a BPE file of the ``tokenizers`` library whose last characters carry a word-end mark."""

    def __init__(self, vocabulary: str):
        saved = json.loads(vocabulary)
        model = saved["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in saved["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.mark: str = model["end_of_word_suffix"]
        # One character stands for the mark, so that a word's last symbol has one more character.
        self.end = "\x00"
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.rank: dict[tuple[str, str], int] = {}
        self.parts: dict[str, tuple[int, str, str]] = {}
        for rank, pair in enumerate(merges):
            left, right = (p.replace(self.mark, self.end) for p in pair)
            self.rank[left, right] = rank
            self.parts.setdefault(left + right, (rank, left, right))
        self.longest = max(map(len, self.parts), default=1)
        self.letters = byte_characters()
        self.stays: dict[tuple[str, str], bool] = {}
        self.packed_ids = {t.replace(self.mark, self.end): np.array([i], "<u4").tobytes() for t, i in (self.ids | self.special).items()}
        # Ids and decoded text of the words met so far.
        self.ids_of: dict[str, bytes] = {}
        self.names_of: dict[str, str] = {}

    def apart(self, left: str, right: str) -> bool:
        """Two neighbouring tokens stay two tokens when their characters are merged anew.

        Undoes the later merge of the two again and again: as long as both
        sides were being built, a merge across the border must never have come
        first.
        """
        limit = len(self.rank)
        while True:
            across = self.rank.get((left, right), limit)
            if across < limit:
                return False
            made_left, made_right = self.parts.get(left), self.parts.get(right)
            if made_left is None and made_right is None:
                return True
            # On equal ranks the merge further left comes first, so the right side is undone first.
            if made_right is None or (made_left is not None and made_left[0] > made_right[0]):
                limit, left = made_left[0], made_left[2]
            else:
                limit, right = made_right[0] + 1, made_right[1]

    def spelled(self, word: str) -> str:
        """The word in the vocabulary's characters, one for each byte."""
        if word.isascii() and word.isalnum():
            return word
        return "".join([self.letters[b] for b in word.encode("utf-8", "surrogatepass")])

    def encode_words(self, words: list[str]) -> None:
        """Remember the tokens of every distinct word."""
        parts, stays, longest, mark = self.parts, self.stays, self.longest, self.end
        # last[n] is the last token of the word's first n characters.
        last: list[str] = [""]
        before = ""
        for text, word in sorted([(self.spelled(word), word) for word in words]):
            size = len(text)
            shared, most = 0, min(len(before), size - 1)
            while shared < most and before[shared] == text[shared]:
                shared += 1
            del last[shared + 1:]
            before = text[:-1]
            text += mark
            for length in range(shared + 1, size + 1):
                # The last character and the end mark are one symbol.
                end = length if length < size else size + 1
                for start in range(end - longest if end > longest else 0, length - 1):
                    token = text[start:end]
                    if token in parts:
                        if not start:
                            break
                        pair = last[start], token
                        if pair not in stays:
                            stays[pair] = self.apart(*pair)
                        if stays[pair]:
                            break
                else:
                    token = text[length - 1:end]
                last.append(token)
            names, end = [last.pop()], size + 1
            end -= len(names[0])
            while end > 0:
                names.append(last[end])
                end -= len(last[end])
            names.reverse()
            self.ids_of[word] = b"".join([self.packed_ids[t] for t in names])
            self.names_of[word] = " ".join(names).replace(mark, self.mark)

    def words(self, text: str) -> list[str]:
        """The pieces that are merged within, after the vocabulary's normalisation."""
        if text.isascii():
            return ASCII_WORD.findall(text.lower())
        # Sigma has one lower-case form here, wherever it stands.
        return WORD.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode_texts(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """(ids as little-endian 32-bit integers, decoded text) of each text."""
        split = []
        for text in texts:
            if self.split_special and self.split_special.search(text):
                split.append(list(chain.from_iterable(
                    [part] if i % 2 else self.words(part) for i, part in enumerate(self.split_special.split(text)))))
            else:
                split.append(self.words(text))
        distinct = set(chain.from_iterable(split))
        if len(self.ids_of) + len(distinct) > WORDS_REMEMBERED or len(self.stays) > WORDS_REMEMBERED:
            self.stays = {}
            # Frequent words are mostly among those at hand, so these are kept.
            known = distinct & self.ids_of.keys()
            self.ids_of = {w: self.ids_of[w] for w in known}
            self.names_of = {w: self.names_of[w] for w in known}
        for special in self.special:
            self.ids_of[special], self.names_of[special] = self.packed_ids[special], special
        self.encode_words(list(distinct - self.ids_of.keys()))
        for words in split:
            yield b"".join(map(self.ids_of.__getitem__, words)), " ".join(map(self.names_of.__getitem__, words))


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> PrefixEncoder:
    """One encoder for all tasks of a worker process, as most words come again."""
    return PrefixEncoder(vocabulary)


RESULT = "struct<ids binary, n_tokens long, decoded string>"
TEXTS_AT_ONCE = 1000


def encoded(text: Column, vocabulary_file: str) -> Column:
    """``ids`` (little-endian unsigned 32-bit integers), ``n_tokens`` and ``decoded`` text of each document.

    The ids are those of the ``tokenizers`` library without added special
    tokens; special tokens written out in a text are recognised.  The decoded
    text lists the tokens with blanks between them, as the file has no decoder.
    Null and empty texts have no ids.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()

    def of(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        prefixes = encoder(vocabulary)
        for texts in columns:
            rows = []
            for start in range(0, len(texts), TEXTS_AT_ONCE):
                rows += prefixes.encode_texts([t or "" for t in texts.slice(start, TEXTS_AT_ONCE).to_pylist()])
            ids, decoded = zip(*rows) if rows else ((), ())
            yield pa.StructArray.from_arrays(
                [pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(decoded, pa.string())],
                names=["ids", "n_tokens", "decoded"])

    of.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(of, RESULT)(text)
