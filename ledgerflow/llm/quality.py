"""Quality rules for documents: counts of repetition and symbols, and n-gram perplexity.

A character n-gram model with modified Kneser-Ney smoothing is counted by Spark over all
documents of a language. It holds every n-gram of real characters that the documents use,
so it grows with them; it is kept in sorted files of which a task reads one at a time.
Each n-gram's probability leaves one occurrence of it out, so a document is judged by what
the others say, not by itself. It is rejected if its bits per character lie outside its
language's band.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.tables import read_corpus_table, saved, text_slices
from ledgerflow.session import shared_output_dir
from ledgerflow.sources.export_files import arrow_file_system

ORDER = 5

#: Languages whose n-grams a task holds at once; a slice of texts in more takes more passes.
LANGUAGES_PER_PASS = 16

#: N-grams in one file of the model, and bytes of text whose n-grams are held at once: 30 times as much memory.
NGRAMS_PER_FILE = 500_000
SLICE_BYTES = 2 << 20

#: A language's band ends this many quartile distances beyond its quartiles, and this many bits at least:
#: a passage in another language or a list of numbers does not condemn a document, random characters do.
BAND = 4.0
LEAST_BAND_BITS = 1.5

#: A document without enough words, or mostly made of repeated passages, fails whatever its language.
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW_WORDS = 8

_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"


class TextNgrams:
    """The n-grams that end at each character of some texts; spaces stand before a text's first.

    keys: the different ones as 64-bit hashes of language and characters. places: for every
    character of all texts, the number of its n-gram in ``keys``.
    """

    def __init__(self, texts: list[str], languages: list[str]):
        before = " " * (ORDER - 1)
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self._codes = np.frombuffer("".join(before + text for text in texts).encode("utf-32-le"), np.uint32)
        self._starts = np.arange(self.lengths.sum()) + np.repeat(np.arange(len(texts)) * len(before), self.lengths)
        seeds = np.array([int.from_bytes(language.encode()) for language in languages], np.uint64)
        windows = max(0, len(self._codes) - len(before))
        hashes = np.repeat(seeds, self.lengths + len(before))[:windows]
        for i in range(ORDER):
            hashes ^= self._codes[i : i + windows]
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(32)
        hashes = hashes[self._starts]
        encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
        self.keys, self.places = encoded.dictionary.to_numpy(), encoded.indices.to_numpy()

    def counted(self, languages: list[str]) -> pa.RecordBatch:
        """``language, ngram, key, count`` of the different n-grams."""
        first = np.flatnonzero(np.diff(np.maximum.accumulate(self.places), prepend=-1))
        codes = self._codes[self._starts[first][:, None] + np.arange(ORDER)]
        characters = codes.tobytes().decode("utf-32-le")
        ngrams = [characters[i : i + ORDER] for i in range(0, len(characters), ORDER)]
        text = np.searchsorted(np.cumsum(self.lengths), first, "right")
        columns = [pa.array([languages[i] for i in text], pa.string()), pa.array(ngrams, pa.string()), pa.array(self.keys), pa.array(np.bincount(self.places, minlength=len(first)))]
        return pa.RecordBatch.from_arrays(columns, ["language", "ngram", "key", "count"])

    def bits_per_character(self, model: str) -> list[float | None]:
        """Each text's mean of its n-grams' bits; null for an empty text. All n-grams must be in the model."""
        bits = np.zeros(len(self.keys))
        for path in _model_files(model):
            keys, known = _model_file(model, path)
            place = np.minimum(np.searchsorted(keys, self.keys), len(keys) - 1)
            found = keys[place] == self.keys
            bits[found] = known[place[found]]
        ends = np.cumsum(self.lengths)
        each = bits[self.places]
        return [float(each[end - length : end].mean()) if length else None for end, length in zip(ends, self.lengths)]


def _language_passes(languages: list[str]) -> Iterator[list[int]]:
    """The rows of a slice, in groups of at most LANGUAGES_PER_PASS languages."""
    number = {language: i for i, language in enumerate(dict.fromkeys(languages))}
    for start in range(0, len(number), LANGUAGES_PER_PASS):
        yield [i for i, language in enumerate(languages) if start <= number[language] < start + LANGUAGES_PER_PASS]


@lru_cache(maxsize=1)
def _model_files(model: str) -> list[str]:
    _model_file.cache_clear()  # an earlier model's files are not read again
    files, folder = arrow_file_system(model)
    return sorted(file.path for file in files.get_file_info(pafs.FileSelector(folder)) if file.path.endswith(".parquet") and file.size)


@lru_cache(maxsize=8)
def _model_file(model: str, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and their bits; a small model stays in the worker's memory."""
    rows = pq.read_table(path, filesystem=arrow_file_system(model)[0])
    return (rows["key"].to_numpy(), rows["bits"].to_numpy()) if len(rows) else (np.zeros(1, np.int64), np.zeros(1, np.float32))


def count_ngrams(documents: DataFrame) -> DataFrame:
    """``language, ngram, key, count`` over the whole texts of ``language, text`` rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            texts, languages = ([value or "" for value in batch.column(name).to_pylist()] for name in ("text", "language"))
            for rows in _language_passes(languages):
                own = [languages[i] for i in rows]
                yield TextNgrams([texts[i] for i in rows], own).counted(own)

    partial = documents.select("language", "text").mapInArrow(count, "language string, ngram string, key long, count long")
    return partial.groupBy("language", "ngram", "key").agg(F.sum("count").alias("count"))


def _discounts(level: DataFrame) -> DataFrame:
    """``of, d``: what is taken off counts of 1, 2 and more, by how many n-grams of a language occur 1 to 4 times."""
    n = [F.count_if(F.col("count") == i).cast("double") for i in range(1, 5)]
    found = level.groupBy(F.col("language").alias("of")).agg(F.array(*n).alias("n"))
    n = [F.col("n")[i] for i in range(4)]
    share = n[0] / (n[0] + 2 * n[1])
    cuts = [F.greatest(F.lit(0.05), F.least(F.lit(most), i - (i + 1) * share * F.try_divide(n[i], n[i - 1]))) for i, most in ((1, 0.95), (2, 1.9), (3, 2.9))]
    usual = F.array(*map(F.lit, (0.5, 0.75, 0.9)))
    # Written first: a row per language, so no join on it gathers a language's n-grams.
    return saved(found.select("of", F.when(F.array_min("n") > 0, F.array(*cuts)).otherwise(usual).alias("d")), "ngram-discounts")


def smoothed_levels(counts: DataFrame) -> list[DataFrame]:
    """Per length from 1 to ORDER, each n-gram's probability ``p`` of its last character after the others.

    p_others: the same with one occurrence of the n-gram left out. unseen: the share that the
    characters before it leave to what shorter n-grams say.
    """
    levels = [counts]
    for length in range(ORDER - 1, 0, -1):  # below the highest order, count the different characters before an n-gram
        shorter = levels[0].groupBy("language", F.substring("ngram", 2, length).alias("ngram")).agg(F.count("*").alias("count"))
        levels.insert(0, saved(shorter, "ngram-levels"))
    smoothed: list[DataFrame] = []
    for length, level in enumerate(levels, 1):
        c = F.col("count")

        def cut(count: Column) -> Column:
            return F.when(count > 0, F.col("d")[F.least(count, F.lit(3)).cast("int") - 1]).otherwise(0.0)

        same = Window.partitionBy("language", F.substring("ngram", 1, length - 1))  # a row per character that follows
        level = level.join(_discounts(level), F.col("language") == F.col("of"))
        level = level.withColumns({"total": F.sum("count").over(same), "cuts": F.sum(cut(c)).over(same)})
        if smoothed:
            lower = smoothed[-1].select(F.col("language").alias("l"), F.col("ngram").alias("suffix"), F.col("p").alias("lower"), F.col("p_others").alias("lower_others"))
            level = level.join(lower, (F.col("language") == F.col("l")) & (F.substring("ngram", 2, length - 1) == F.col("suffix")))
        else:  # one more character than seen
            any_character = 1 / (F.count("*").over(same) + 1)
            level = level.withColumns({"lower": any_character, "lower_others": any_character})
        rest = F.when(c == 1, F.col("lower_others")).otherwise(F.col("lower"))
        others = (c - 1 - cut(c - 1) + (F.col("cuts") - cut(c) + cut(c - 1)) * rest) / F.nullif(F.col("total") - 1, F.lit(0))
        level = level.select(
            "language", "ngram", *(["key"] if length == ORDER else []),
            ((c - cut(c) + F.col("cuts") * F.col("lower")) / F.col("total")).alias("p"),
            F.coalesce(others, rest).alias("p_others"),
            (F.col("cuts") / F.col("total")).alias("unseen"),
        )
        smoothed.append(level if length == ORDER else saved(level, "ngram-probabilities"))
    return smoothed


def write_model(documents: DataFrame) -> str:
    """Folder of the n-gram model of all ``language, text`` rows: ``key, bits`` in files sorted by key."""
    counts = saved(count_ngrams(documents), "ngram-counts")
    model = shared_output_dir(documents.sparkSession, "ngram-model")
    bits = smoothed_levels(counts)[-1].select("key", (-F.log2("p_others")).cast("float").alias("bits"))
    bits.repartitionByRange(1 + counts.count() // NGRAMS_PER_FILE, "key").sortWithinPartitions("key").write.parquet(model)
    return model


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words in windows of ``window`` words that occur twice or more, the first occurrence included."""
    if len(words) <= window:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(word, len(number)) for word in words), np.int64, len(words))
    if len(number) == len(words):
        return 0
    # Number the runs of 1, 2, 4, ... words exactly; a longer run is a pair of shorter ones.
    runs, size = ids, 1
    while size < window:
        step = min(size, window - size)
        pairs = runs[:-step] * (len(words) + 1) + runs[step:]
        _, runs, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(counts) == len(pairs):
            return 0
        size += step
    starts = np.flatnonzero(counts[runs] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    return int((np.cumsum(change) > 0).sum())


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated passages."""
    data = text.encode()
    words = data.split()
    spaces = len(data) - len(data.translate(None, _SPACE))
    symbols = len(data) - len(data.translate(None, b"#*$%&|<>"))
    lines = [line for line in data.split(b"\n") if line.strip(_SPACE)]
    return len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), repeated_words(words)


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def language_code() -> Column:
    """The first part of ``lang`` in lower case; empty for a null or anything else."""
    return F.lower(F.regexp_extract(F.coalesce("lang", F.lit("")), "^([A-Za-z]{2,3})([^A-Za-z]|$)", 1))


def _with_language(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), language_code().alias("language"), "text")


def _bits_per_character(texts: list[str], languages: list[str], model: str) -> list[float | None]:
    bits: list[float | None] = [None] * len(texts)
    for rows in _language_passes(languages):
        found = TextNgrams([texts[i] for i in rows], [languages[i] for i in rows]).bits_per_character(model)
        for i, value in zip(rows, found, strict=True):
            bits[i] = value
    return bits


def measure_documents(documents: DataFrame, model: str) -> DataFrame:
    """Text counts and bits per character of each document, under the model of all documents in its language."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            counts = zip(*map(text_counts, texts), strict=True)
            bits = _bits_per_character(texts, batch.column("language").to_pylist(), model)
            columns = [*(batch.column(name) for name in ("doc_id", "text_key", "language")), *(pa.array(column, pa.int64()) for column in counts), pa.array(bits, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "language", *COUNTS, "bits_per_character"])

    counts = ", ".join(f"{name} long" for name in COUNTS)
    measured = documents.mapInArrow(measure, f"doc_id long, text_key long, language string, {counts}, bits_per_character double")
    return saved(measured, "document-measures")


def fails_counts(n_words: int | Column, n_repeat_words: int | Column) -> bool | Column:
    """Too few words, or too many of them in repeated passages."""
    return (n_words < LEAST_WORDS) | (100 * n_repeat_words > MOST_REPEATED_PERCENT * n_words)


def language_bands(measures: DataFrame) -> DataFrame:
    """``of, low, high``: the bits per character that each language's documents with enough words allow."""
    quartiles = F.percentile_approx("bits_per_character", [0.25, 0.75], 10_000)
    bands = measures.where(~fails_counts(F.col("n_words"), F.col("n_repeat_words"))).groupBy(F.col("language").alias("of")).agg(quartiles.alias("q"))
    margin = F.greatest(BAND * (F.col("q")[1] - F.col("q")[0]), F.lit(LEAST_BAND_BITS))
    # Written first: a row per language, so no join on it gathers a language's documents.
    return saved(bands.select("of", (F.col("q")[0] - margin).alias("low"), (F.col("q")[1] + margin).alias("high")), "language-bands")


def judge_documents(documents: DataFrame) -> DataFrame:
    """Counts, perplexity and verdict of each ``doc_id, text, lang`` row.

    base_failed: too few words, or too many in repeated passages. kept: not base_failed,
    and bits per character within the band of the document's language, which all its
    documents with enough words set. A null or empty text has no words and fails. Repeated
    rows and null doc_ids are judged like any other; other columns are ignored.
    """
    documents = _with_language(documents)
    measures = measure_documents(documents, write_model(documents))
    judged = measures.join(language_bands(measures), F.col("language") == F.col("of"), "left")
    judged = judged.withColumn("base_failed", fails_counts(F.col("n_words"), F.col("n_repeat_words")))
    inside = F.coalesce(F.col("bits_per_character").between(F.col("low"), F.col("high")), F.lit(False))
    return judged.select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & inside).alias("kept"), "bits_per_character", "language", "text_key")


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns as they are.

    The texts are read once more and judged where they are; they are never shuffled.
    """
    keyed = _with_language(documents)
    model = write_model(keyed)
    # A row per language code, of which there are fewer than 20,000.
    bands = {row.of: (row.low, row.high) for row in language_bands(measure_documents(keyed, model)).collect()}
    return documents.where(_passes(model, bands)(language_code(), F.col("text")))


def _passes(model: str, bands: dict[str, tuple[float, float]]):
    """Whether a text is good."""

    @F.arrow_udf(T.BooleanType())
    def passes(languages: pa.Array, texts: pa.Array) -> pa.Array:
        verdicts: list[bool] = []
        for batch in text_slices(iter([pa.RecordBatch.from_arrays([languages, texts], ["language", "text"])]), "text", SLICE_BYTES):
            own, of = [text or "" for text in batch.column("text").to_pylist()], batch.column("language").to_pylist()
            for text, language, bits in zip(own, of, _bits_per_character(own, of, model), strict=True):
                n_words, *_, n_repeat_words = text_counts(text)
                low, high = bands.get(language, (1.0, 0.0))
                verdicts.append(bool(text) and not fails_counts(n_words, n_repeat_words) and low <= bits <= high)
        return pa.array(verdicts, pa.bool_())

    return passes


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on all documents of a folder of tables."""
    return judge_documents(read_corpus_table(spark, root, "documents")).drop("language", "text_key")
