"""Quality rules that measure how much of a text repeats itself.

For several n-gram lengths, the share of word characters that lie inside an
n-gram found at least twice in the text; likewise the share inside lines that
repeat an earlier line. N-grams and lines are compared by 64-bit rolling
hashes, in numpy, over whole texts. Each document is judged on its own, so the
job is one scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgrid.llm.blocks import HASH_BASE, TextBlock, find_words, marks_before, mix, span_hashes, sums_per_text, text_blocks

#: Largest share of word characters inside repeated n-grams, by n-gram length in words.
#: Short n-grams catch stuttering, which repeats all of them, and spare long natural texts, which repeat many.
GRAM_LIMITS = {2: 0.95, 3: 0.80, 4: 0.50, 5: 0.30, 8: 0.25, 12: 0.20}
#: Largest share of word characters inside repeated lines.
LINE_LIMIT = 0.30
#: Base rule: fewer words than this fail, and so does a larger share of words in repeated 5-word windows.
MIN_WORDS, WINDOW, MAX_REPEAT_PERCENT = 10, 5, 20

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

MEASURES = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "repeated_line_chars",
    *(f"repeated_{n}gram_chars" for n in GRAM_LIMITS),
]


def found_twice(keys: np.ndarray) -> np.ndarray:
    """Marks every key that occurs at least twice."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    mark = np.zeros(len(keys), bool)
    mark[order[1:][same]] = mark[order[:-1][same]] = True
    return mark


def found_before(keys: np.ndarray) -> np.ndarray:
    """Marks every key that also occurs at an earlier position."""
    again = np.flatnonzero(found_twice(keys))
    order = again[np.argsort(keys[again], kind="stable")]
    mark = np.zeros(len(keys), bool)
    mark[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return mark


def inside_repeated_grams(hashes: np.ndarray, text: np.ndarray, lengths: Iterable[int]) -> dict[int, np.ndarray]:
    """For each length, marks the words that lie in an n-gram found at least twice in their text.

    A repeated n-gram begins with a repeated shorter one, so each length looks
    only where the one before it found something.
    """
    marks, starts = {}, np.arange(len(hashes))
    for n in sorted(lengths):
        starts = starts[: np.searchsorted(starts, len(hashes) - n, "right")]
        starts = starts[text[starts] == text[starts + n - 1]]
        keys = text[starts].astype(np.uint64)
        for i in range(n):
            keys *= HASH_BASE
            keys += hashes[starts + i]
        starts = starts[found_twice(mix(keys))]
        marks[n] = np.zeros(len(hashes), bool)
        for i in range(n):
            marks[n][starts + i] = True
    return marks


def measure_block(block: TextBlock) -> list[np.ndarray]:
    """The columns of MEASURES for every text of a block."""
    data, offsets = block.data, block.offsets
    words = find_words(data, offsets)
    text = words.text_of()
    first_bytes = (data & 0xC0) != 0x80
    word_chars = marks_before(first_bytes, words.end) - marks_before(first_bytes, words.start)
    hashes = span_hashes(data, words.start, words.end)

    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends = ends - ((data[ends - 1] == 10) if len(ends) else 0)
    word_at = np.searchsorted(words.start, starts)
    has_word = np.searchsorted(words.start, ends) > word_at
    starts, ends, word_at = starts[has_word], ends[has_word], word_at[has_word]
    line_text = np.searchsorted(offsets, starts, "right") - 1
    again = found_before(mix(span_hashes(data, starts, ends) + line_text.astype(np.uint64) * HASH_BASE))
    all_word_chars = np.append(0, np.cumsum(word_chars))
    line_chars = all_word_chars[np.searchsorted(words.start, ends)] - all_word_chars[word_at]
    lines = np.searchsorted(line_text, np.arange(len(offsets)))

    repeated = inside_repeated_grams(hashes, text, {WINDOW, *GRAM_LIMITS})
    return [
        np.diff(words.first),
        sums_per_text(word_chars, words.first),
        np.diff(marks_before(SYMBOLS[data], offsets)),
        sums_per_text(again, lines),
        sums_per_text(repeated[WINDOW], words.first),
        sums_per_text(again * line_chars, lines),
        *(sums_per_text(repeated[n] * word_chars, words.first) for n in GRAM_LIMITS),
    ]


def measure_repetition(docs: DataFrame) -> DataFrame:
    """The input's other columns with the columns of MEASURES and both verdicts.

    ``base_failed`` holds where a text has fewer than MIN_WORDS words or more
    than MAX_REPEAT_PERCENT percent of them in repeated windows; ``kept`` is
    false there and where a share of repeated characters exceeds its limit. A
    null or empty text has no words and fails. Input columns named like a
    measure are replaced.
    """
    passed = [c for c in docs.columns if c not in ("text", *MEASURES, "base_failed", "kept")]
    schema = docs.select(*passed).schema
    for name in MEASURES:
        schema = schema.add(name, "long")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            columns = [pa.array(c.astype(np.int64)) for c in measure_block(block)]
            yield pa.RecordBatch.from_arrays([*(block.rows.column(c) for c in passed), *columns], names=[*passed, *MEASURES])

    measured = docs.select(*passed, "text").mapInArrow(measure, schema)
    return judged(measured)


def judged(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents."""
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    repeats = F.col("repeated_line_chars") > LINE_LIMIT * F.col("word_chars")
    for n, limit in GRAM_LIMITS.items():
        repeats |= F.col(f"repeated_{n}gram_chars") > limit * F.col("word_chars")
    return measured.withColumn("base_failed", base_failed).withColumn("kept", ~base_failed & ~repeats)


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's repetition measures and whether the quality rules keep it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return measure_repetition(docs)


def drop_repetitive(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the quality rules keep, with their columns unchanged."""
    measured = measure_repetition(docs.select(F.struct(*docs.columns).alias("document"), "text"))
    return measured.where("kept").select("document.*")
