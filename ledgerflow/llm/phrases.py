"""Phrases whose words occur together more often than apart, per language.

Every word of a text starts a suffix of the text. Suffixes go to tasks by their first two
words; a task sorts pointers to them word by word, each time into smaller, equal and larger
ones. The size of an equal part is the count of the words read so far, and parts that are
too small to hold a frequent phrase are left unsorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read_corpus_table, saved, text_slices, utf8_values

BREAK = b"\xff"  # never part of UTF-8
SPACED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
FILTER_BITS = 24  # the filter of frequent words takes 2 MB at most, whatever the corpus
BUCKET_ROWS = 1 << 20  # suffixes that a task holds at a time, about
WORDS = "lang string, word string, id long, n long"
SUFFIXES = "lang string, bucket long, suffixes binary"
COUNTS = "lang string, ids array<long>, n long"


def _words(texts: list[bytes]) -> pa.DictionaryArray:
    """The texts' lower-case words in order, with a BREAK after every piece of a text."""
    joined = b"\n".join([*texts, b""]).translate(SPACED)
    return pa.array(joined.replace(b"\n", b" \xff ").split(), pa.binary()).dictionary_encode()


def _word_ids(words: pa.Array, seed: int) -> np.ndarray:
    """64-bit identifiers of words; the break has 0."""
    ids = (0 if word == BREAK else xxhash.xxh64_intdigest(word, seed) or 1 for word in words.to_pylist())
    return np.fromiter(ids, np.uint64, len(words)).view(np.int64)


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.DictionaryArray]]:
    for batch in text_slices(batches, "text"):
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), utf8_values(batch.column("text"))):
            texts.setdefault(lang, []).append(text)
        for lang, group in texts.items():
            yield lang, _words(group)


def _count_words(seed: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _by_language(batches):
            known, n = words.dictionary, np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
            ids = _word_ids(known, seed)
            known, ids, n = known.filter(pa.array(ids != 0)).cast(pa.string()), ids[ids != 0], n[ids != 0]
            yield pa.record_batch([pa.array([lang] * len(known), pa.string()), known, pa.array(ids), pa.array(n, pa.int64())], names=["lang", "word", "id", "n"])

    return count


def _frequent_filter(frequent: DataFrame) -> np.ndarray:
    """A bit per bucket of word identifiers, set if the bucket holds a frequent word.

    It may pass rare words, which only cost time, and never stops a frequent one.
    """
    part = F.shiftright(F.col("id").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)), 15)  # Spark's bitmaps have 2**15 bits
    maps = frequent.groupBy(part.alias("part")).agg(F.expr("bitmap_construct_agg(id & 32767)").alias("bits")).collect()
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for part, found in maps:
        bits[part * 4096 : (part + 1) * 4096] = np.frombuffer(found, np.uint8)
    return bits


def _route_suffixes(bits: np.ndarray, buckets: int, longest: int, seed: int):
    """Cut texts at words that no frequent phrase can hold and send suffixes to their buckets.

    Suffixes that are equal within a slice of texts travel once, with their number.
    """

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _by_language(batches):
            ids = _word_ids(words.dictionary, seed)
            place = ids & ((1 << FILTER_BITS) - 1)
            ids[(bits[place >> 3] >> (place & 7) & 1) == 0] = 0
            text = np.concatenate([ids[words.indices.to_numpy()], np.zeros(longest, np.int64)])
            starts = np.flatnonzero((text[:-1] != 0) & (text[1:] != 0))
            if not len(starts):
                continue
            suffixes = np.stack([text[starts + k] for k in range(longest)], axis=1)
            for k in range(2, longest):  # nothing counts beyond the end of a piece
                suffixes[suffixes[:, k - 1] == 0, k] = 0
            suffixes = _merged(np.column_stack([suffixes, np.ones(len(suffixes), np.int64)]))
            leading = suffixes[:, 0] * 31 + suffixes[:, 1]
            bucket = ((leading ^ (leading >> 32)) & 0x7FFFFFFF) % buckets
            order = np.argsort(bucket, kind="stable")
            suffixes, bucket = suffixes[order], bucket[order]
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
            parts = [part.tobytes() for part in np.split(suffixes, cuts[1:])]
            yield pa.record_batch([pa.array([lang] * len(cuts), pa.string()), pa.array(bucket[cuts]), pa.array(parts, pa.binary())], names=["lang", "bucket", "suffixes"])

    return route


def _merged(suffixes: np.ndarray) -> np.ndarray:
    """Equal suffixes once each, with the sum of their numbers (the last column)."""
    order = np.lexsort(suffixes[:, :-1].T)
    suffixes = suffixes[order]
    new = np.ones(len(suffixes), bool)
    new[1:] = (suffixes[1:, :-1] != suffixes[:-1, :-1]).any(axis=1)
    starts = np.flatnonzero(new)
    merged = suffixes[starts]
    merged[:, -1] = np.add.reduceat(suffixes[:, -1], starts)
    return merged


def frequent_prefixes(suffixes: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, int]]:
    """Every sequence of two or more leading words that at least ``least`` suffixes start with, and their number.

    ``suffixes`` has a row per suffix: its words (0 after its end), then how often it
    occurs. A multikey quicksort of pointers to them, without the parts that are too small.
    """
    numbers, depth_end = suffixes[:, -1], suffixes.shape[1] - 1
    todo = [(np.arange(len(suffixes)), 0)]
    while todo:
        pointers, depth = todo.pop()
        if numbers[pointers].sum() < least:
            continue
        words = suffixes[pointers, depth]
        pivot = words[len(words) // 2]
        equal = pointers[words == pivot]
        if len(equal) < len(pointers):
            todo += [(pointers[words < pivot], depth), (pointers[words > pivot], depth)]
        size = int(numbers[equal].sum())
        if pivot == 0 or size < least:
            continue
        if depth:
            yield suffixes[equal[0], : depth + 1], size
        if depth + 1 < depth_end:
            todo.append((equal, depth + 1))


def _count_phrases(longest: int, least: int):
    """Count the frequent phrases of each bucket; a task's rows come bucket by bucket."""
    schema = pa.schema([("lang", pa.string()), ("ids", pa.list_(pa.int64())), ("n", pa.int64())])

    def found(lang: str, parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        rows = list(frequent_prefixes(np.concatenate(parts), least))
        if rows:
            ids, numbers = zip(*rows)
            yield pa.record_batch([pa.array([lang] * len(rows), pa.string()), pa.array(ids, pa.list_(pa.int64())), pa.array(numbers, pa.int64())], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, parts, held, limit = None, [], 0, 2 * BUCKET_ROWS
        for batch in batches:
            for lang, bucket, part in zip(*(column.to_pylist() for column in batch.columns)):
                if (lang, bucket) != key:
                    if parts:
                        yield from found(key[0], parts)
                    key, parts, held, limit = (lang, bucket), [], 0, 2 * BUCKET_ROWS
                parts.append(np.frombuffer(part, np.int64).reshape(-1, longest + 1))
                held += len(parts[-1])
                if held > limit:  # very frequent phrases arrive from every slice of texts: keep each suffix once
                    parts = [_merged(np.concatenate(parts))]
                    held = len(parts[0])
                    limit = 2 * max(held, BUCKET_ROWS)
        if parts:
            yield from found(key[0], parts)

    return count


def phrase_counts(documents: DataFrame, longest: int = 3, least: int = 10, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Numbers of words by language, and how often each frequent phrase occurs.

    The second table has lang, words (array, one word or more) and n for all phrases of up
    to ``longest`` words within a piece of text that occur ``least`` times or more.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    words = texts.mapInArrow(_count_words(seed), WORDS).groupBy("lang", "word", "id").agg(F.sum("n").alias("n"))
    words = saved(words, "words")
    totals = saved(words.groupBy("lang").agg(F.sum("n").alias("total")), "word-totals")
    frequent = words.where(F.col("n") >= least)
    if not frequent.groupBy("lang", "id").count().where("count > 1").isEmpty():
        return phrase_counts(documents, longest, least, seed + 1)  # two words share an identifier

    buckets = max(1, (totals.agg(F.sum("total")).first()[0] or 0) // BUCKET_ROWS)
    route = _route_suffixes(_frequent_filter(frequent), buckets, longest, seed)
    suffixes = texts.mapInArrow(route, SUFFIXES).repartition("lang", "bucket").sortWithinPartitions("lang", "bucket")
    phrases = saved(suffixes.mapInArrow(_count_phrases(longest, least), COUNTS), "phrases")

    spelled = phrases.select("lang", "ids", "n", F.posexplode("ids").alias("place", "id")).join(frequent.select("lang", "id", "word"), ["lang", "id"])
    spelled = spelled.groupBy("lang", "ids", "n").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda p: p["word"]).alias("words"))
    counts = frequent.select("lang", F.array("word").alias("words"), "n").unionByName(spelled.select("lang", "words", "n"))
    return totals, saved(counts, "phrase-counts")


def collocations(documents: DataFrame, longest: int = 3, least: int = 10, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of two to ``longest`` words, by how firmly their words belong together.

    Columns: lang, rank, phrase, a (its count), l and r (those of its parts at the weakest
    cut), n (words of the language), score (millionths of a*a / (l*r), rounded down).
    Left out are phrases seen less than ``least`` times and those that occur at least half
    the time inside one longer phrase. Ties go to the more frequent phrase, then to the one
    lower in code point order.

    Texts are cut at punctuation and line ends; only A to Z are lower-cased. Every copy of a
    row counts. A null text is empty and a null language is ``und``; other columns are
    ignored. Without frequent phrases the result is empty.
    """
    totals, counts = phrase_counts(documents, longest, least)
    phrases = counts.where(F.size("words") > 1).withColumnRenamed("n", "a")

    part = lambda name, number: counts.select("lang", F.col("words").alias(name), F.col("n").alias(number))
    cuts = phrases.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.expr("slice(words, 1, k)")).withColumn("right", F.expr("slice(words, k + 1, size(words))"))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    wide = lambda name: F.col(name).cast("decimal(15,0)")
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (wide("a") * wide("a")), wide("l") * wide("r"))
    scored = cuts.groupBy("lang", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), s -> slice(words, s, m))))")
    inside = phrases.where(F.size("words") > 2).select("lang", F.explode(inner).alias("words"), F.col("a").alias("longer"))
    inside = inside.groupBy("lang", "words").agg(F.max("longer").alias("longer"))
    kept = scored.join(inside, ["lang", "words"], "left").where("longer is null or 100 * longer < 50 * a")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.select("lang", F.concat_ws(" ", "words").alias("phrase"), "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The firmest phrases of each language of the documents."""
    return collocations(read_corpus_table(spark, root, "documents"))
