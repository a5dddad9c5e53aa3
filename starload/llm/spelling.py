"""Spelling variants: rare words that differ from a frequent one by a single character.

Words one edit apart are found by asymmetric chunks. The shorter word of a pair (of equally long
ones either) gives its two halves as chunks; an edit can spoil only one of them. The other word gives its
positional grams of the same length, at the places where a surviving chunk can then stand: where it
stood, or one further on if a character was inserted before it. Equal chunk and gram make a
candidate, which is then verified. Chunks are half a word long, so few words share one, and only the
vocabulary takes part in the join, not the text.

A word's form is its most frequent near word, if that is several times as frequent; forms are
followed to their root. NULL and empty texts have no words. Texts are read whole. Ties go to the
word that comes first by its code points, repeated rows count each time, tables without words
give no rows, and columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.common import read_table, spread
from starload.session import cut_lineage

LEAST_LETTERS = 6
LEAST_COUNT = 5
# How many times as frequent as a word its form is, at least.
RATIO = 5

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``doc_id, word``: every run of at least so many Latin letters, A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{least_letters},}}"), F.lit(0))
    words = spread(docs.select("doc_id", "text")).select("doc_id", F.explode(runs).alias("run"))
    plain = F.octet_length("run") == F.char_length("run")
    lower = F.when(plain, F.lower("run")).otherwise(F.translate("run", CAPITALS, SMALL))
    return words.select("doc_id", lower.alias("word"))


def vocabulary(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n``: the distinct words that are long and frequent enough."""
    long_enough = words.where(F.char_length("word") >= least_letters)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: all words one inserted, deleted or replaced character apart, both ways.

    ``words`` holds distinct words of two or more characters with their count ``n``.
    """
    length = F.char_length("word")
    half = F.floor(length / 2).cast("int")

    def piece(start: Column | int, size: Column, whole: Column | int, chunk: int) -> Column:
        return F.struct(
            F.lit(whole).alias("length"), F.lit(chunk).alias("chunk"),
            F.substring("word", F.lit(start) + 1, size).alias("letters"),
        )

    chunks = words.select(
        F.col("word").alias("short"), F.col("n").alias("short_n"), F.inline(F.array(piece(0, half, length, 0), piece(half, half, length, 1)))
    )
    shorter = F.floor((length - 1) / 2).cast("int")
    replaced = [piece(0, half, length, 0), piece(half, half, length, 1)]
    inserted = [piece(chunk * shorter + shift, shorter, length - 1, chunk) for chunk in (0, 1) for shift in (0, 1)]
    grams = words.select("word", "n", F.inline(F.array(*replaced, *inserted)))
    same_length = F.char_length("short") == length
    pairs = (
        chunks.join(grams, ["length", "chunk", "letters"])
        .where(~same_length | (F.col("short") < F.col("word")))
        .where(F.levenshtein("short", "word", 1) == 1)
        .select("short", "short_n", "word", "n")
        .distinct()  # both halves may have survived
    )
    ways = F.array(
        F.struct(F.col("word"), F.col("short").alias("near"), F.col("short_n").alias("near_n")),
        F.struct(F.col("short").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return pairs.select(F.inline(ways))


def follow(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms of each word lead (``forms`` has ``word, form``, none NULL).

    Every round doubles the steps taken. Counts grow along a chain by the ratio, so chains are short.
    """
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = cut_lineage(roots.join(further, "root", "left"))
        roots = stepped.select("word", F.coalesce("further", "root").alias("root"))
        if stepped.where("further IS NOT NULL").isEmpty():
            return roots


def spelling_forms(
    words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, ratio: int = RATIO
) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of each distinct word among ``words`` (column ``word``)."""
    known = cut_lineage(vocabulary(words, least_letters, least_count))
    near = near_words(known).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("top")
    )
    most = -F.col("top.col1")
    is_form = most >= ratio * F.col("n")
    formed = cut_lineage(
        known.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("top.near")).alias("form"), F.when(is_form, most).alias("form_n"),
        )
    )
    roots = follow(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all ``documents``."""
    return spelling_forms(words_of(read_table(spark, data_dir, "documents")))
