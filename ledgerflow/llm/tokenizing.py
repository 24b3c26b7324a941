"""Token ids of whole texts, with a cache of the words each worker process has met.

Byte-pair tokenizers treat every word on its own, so encoding each distinct word once
gives the same ids as encoding the text, several times faster. Most words are letters and
perhaps some signs; their ids come from the tokenizer's model directly, without the search
for places to cut.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Distinct words a worker process keeps encoded; the cache starts anew beyond that. It bounds memory, not results.
CACHED_WORDS = 250_000

#: Texts in which a byte-level tokenizer does not cut at every space, and where it cuts those.
_UNEVEN = r" ([\s\v\x1c-\x1f\x{85}\pZ]|$)"
_CUT = re.compile(r" (?=\S)")

#: Words whose parts are known without the tokenizer's search: letters, then signs or none.
_LETTERS = "".join(c for c in map(chr, range(0x41, 0x250)) if c.isalpha() and c not in "\u00aa\u00ba\u0130\u0149\u01f0")
_SIGNS = ".,;:!?*#$%&"
_PLAIN = re.compile(f" ?[{_LETTERS}]+[{_SIGNS}]*")

#: Many words are encoded as one text with this sign between them; those that hold it or white space are not.
_BETWEEN = "~"
_APART = re.compile(rf"[\s{_BETWEEN}]|^$")
_TOGETHER = 100


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer's definition for all executors: one file of a few megabytes, whatever the corpus."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _strings(values: pa.Array) -> list[str]:
    return values.to_numpy(zero_copy_only=False).tolist()  # several times faster than to_pylist


@lru_cache(maxsize=1)
def text_encoder(definition: str, spaces_matter: bool) -> TextEncoder:
    """The worker process's encoder, which the next task finds with the words it has met."""
    return TextEncoder(definition, spaces_matter)


class TextEncoder:
    """Encodes texts to unsigned 32-bit ids as the tokenizer does without adding special tokens.

    ``spaces_matter`` is True for tokenizers that keep white space and give each word
    the one space before it (byte level), False for those that drop white space.
    """

    def __init__(self, definition: str, spaces_matter: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
        self._tokenizer = Tokenizer.from_str(definition)
        self._spaces_matter = spaces_matter
        self._between = self._tokenizer.encode(f" {_BETWEEN}", add_special_tokens=False).ids
        self._parts = self._plain_parts()
        self._forget()

    def _plain_parts(self) -> dict[int, str] | None:
        """What the model gets for each letter and space; None if the tokenizer cuts plain words in other places."""

        def parts(text: str) -> list[str]:
            normalizer, cutter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
            text = normalizer.normalize_str(text) if normalizer else text
            return [part for part, _ in cutter.pre_tokenize_str(text)] if cutter else [text]

        start = " " if self._spaces_matter else ""
        letters = {letter: "".join(parts(letter)) for letter in _LETTERS}
        space = parts(" a")[0].removesuffix(letters["a"]) if start else ""
        run = space + "".join(letters.values())
        added = (token.content for token in self._tokenizer.get_added_tokens_decoder().values())
        if parts(start + _LETTERS + _SIGNS) != [run, _SIGNS] or any(set(token) <= set(f" {_LETTERS}{_SIGNS}") for token in added):
            return None
        return str.maketrans(letters | {" ": space})

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._signs: dict[str, list[int]] = {}
        self._ids = np.empty(0, np.uint32)
        self._ends = np.zeros(1, np.int64)  # the ids of word i lie between ends i and i + 1

    def _numbers(self, words: list[str]) -> np.ndarray:
        """The cache's number of each word, after encoding those it lacks."""
        if len(self._known) + len(words) > CACHED_WORDS:
            self._forget()
        new = dict.fromkeys(word for word in words if word not in self._known)
        plain = [word for word in new if _PLAIN.fullmatch(word)] if self._parts else []
        for word in plain:
            del new[word]
        apart = [word for word in new if _APART.search(word, int(self._spaces_matter and word[:1] == " "))
                 or self._spaces_matter and word[:1] != " " or len(self._between) != 1]
        for word in apart:
            del new[word]
        for part, encode in ((plain, self._encode_plain), (apart, self._encode_apart), (list(new), self._encode_together)):
            if part:
                ids, ends = encode(part)
                self._known.update(zip(part, range(len(self._known), len(self._known) + len(part)), strict=True))
                self._ends = np.append(self._ends, self._ends[-1] + ends)
                self._ids = np.append(self._ids, ids)
        return np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that ``_PLAIN`` describes."""
        ids, ends, tokenize = array("I"), array("q"), self._tokenizer.model.tokenize
        for word in "\n".join(words).translate(self._parts).split("\n"):
            letters = word.rstrip(_SIGNS)
            ids.extend([token.id for token in tokenize(letters)])
            if len(letters) < len(word):
                signs = word[len(letters):]
                if signs not in self._signs:
                    self._signs[signs] = [token.id for token in tokenize(signs)]
                ids.extend(self._signs[signs])
            ends.append(len(ids))
        return np.array(ids, np.uint32), np.array(ends, np.int64)

    def _encode_apart(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        return np.array(encoded.ids, np.uint32), np.searchsorted(np.array(encoded.word_ids, np.int64), np.arange(len(words)), "right")

    def _encode_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that begin anew after white space; much faster than one by one."""
        after = f" {_BETWEEN}" if self._spaces_matter else f" {_BETWEEN} "
        texts = [after.join([*words[i : i + _TOGETHER], ""]) for i in range(0, len(words), _TOGETHER)]
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        between = np.flatnonzero(ids == self._between[0])
        if len(between) != len(words):
            return self._encode_apart(words)
        return np.delete(ids, between), between - np.arange(len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids end. A null counts as an empty text."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self._spaces_matter:
            return self._encode_words(pc.split_pattern(pc.replace_substring(texts, "\n", " "), " "))
        uneven = pc.match_substring_regex(texts, _UNEVEN)
        if not pc.any(uneven).as_py():
            return self._encode_words(pc.split_pattern(texts, " "))
        rows = np.empty(len(texts), object)
        for mask, cut in (
            (pc.invert(uneven), lambda some: pc.split_pattern(some, " ")),
            (uneven, lambda some: pa.array([_CUT.split(text) for text in some.to_pylist()], pa.large_list(pa.large_string()))),
        ):
            ids, ends = self._encode_words(cut(texts.filter(mask)))
            for row, part in zip(np.flatnonzero(mask.to_numpy(zero_copy_only=False)), np.split(ids, ends)[:-1], strict=True):
                rows[row] = part
        return np.concatenate(rows), np.cumsum([len(part) for part in rows])

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``encode`` for lists of words; where spaces matter, all but a text's first word have lost one."""
        first = words.offsets.to_numpy()
        found = words.values.dictionary_encode()
        place = found.indices.to_numpy()
        distinct = _strings(found.dictionary)
        if self._spaces_matter:
            heads = found.dictionary.take(pa.array(place[first[:-1]])).dictionary_encode()
            both = self._numbers([*_strings(heads.dictionary), *(" " + word for word in distinct)])
            number = both[len(heads.dictionary):][place]
            number[first[:-1]] = both[heads.indices.to_numpy()]
        else:
            number = self._numbers(distinct)[place]
        starts, lengths = self._ends[number], np.diff(self._ends)[number]
        ends = np.append(0, np.cumsum(lengths))
        ids = self._ids[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        return ids, ends[first[1:]]
