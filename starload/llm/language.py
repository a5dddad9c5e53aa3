"""Language identification by compression.

A text compresses best next to text of its own language. For each language a raw zstandard
dictionary is filled with samples; a document is compressed with each of them, block by block
over its whole length, and gets the language whose output is smallest. The score is the share
by which the runner-up is larger. Where it is below a margin the guess is marked as rejected.

Dictionaries are fitted on at most ``SAMPLE_TEXTS`` excerpts of ``SAMPLE_CHARS`` characters per
language. Everything else covers all rows. A NULL text, or one without a letter, is ``und``
with score 0 and rejected. With no labelled text at all, every document is ``und``, and choosing
documents by language is an error. Of two languages with equally small output the first by name wins.
Copies of a text count once in the samples; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.common import on_workers, read_table, spread

SAMPLE_TEXTS = 300
SAMPLE_CHARS = 500
BLOCK_BYTES = 4_096
# Greedy matching from four bytes on: nearly as telling as the slow levels at twice their speed.
MATCHING = {"window_log": 18, "hash_log": 17, "chain_log": 17, "search_log": 4, "min_match": 4}
# The runner-up must be larger by this share for a guess to be accepted.
MARGIN = 0.002
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")


def language_samples(labelled: DataFrame) -> dict[str, bytes]:
    """Sample text per language from ``text, lang``: a repeatable, bounded choice of excerpts."""
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL AND text != ''")
    # The draw is by text, so repeated rows of one text must not make its language look large.
    texts = usable.groupBy("lang").agg(F.approx_count_distinct("text").alias("n"))
    counts = {row.lang: max(row.n, 1) for row in texts.collect()}
    if not counts:
        return {}
    shares = F.create_map(
        *[F.lit(x) for lang, n in counts.items() for x in (lang, 2 * SAMPLE_TEXTS / n)]
    )
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.element_at(shares, F.col("lang")) * (1 << 30)
    excerpts = (
        usable.where(drawn)
        .select("lang", F.substring("text", 1, SAMPLE_CHARS).alias("excerpt"))
        .distinct()
        .collect()
    )
    chosen: dict[str, list[str]] = {}
    for lang, excerpt in sorted(excerpts):
        chosen.setdefault(lang, []).append(excerpt.lower())
    return {
        lang: "\n".join(texts[:: len(texts) // SAMPLE_TEXTS + 1]).encode() for lang, texts in chosen.items()
    }


class Compressors:
    """One compressor per language, each primed with that language's sample."""

    def __init__(self, samples: dict[str, bytes]):
        matching = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_dict_id=False, **MATCHING
        )
        self.of = {}
        for lang, sample in sorted(samples.items()):
            primed = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            primed.precompute_compress(compression_params=matching)
            self.of[lang] = zstandard.ZstdCompressor(dict_data=primed, compression_params=matching)

    def guess(self, text: str | None) -> tuple[str, float]:
        """The language of the smallest output and the runner-up's excess over it."""
        if not text or not self.of or not _LETTER.search(text):
            return UNKNOWN, 0.0
        raw = text.lower().encode()
        blocks = [raw[i : i + BLOCK_BYTES] for i in range(0, len(raw), BLOCK_BYTES)]
        sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in self.of.items())
        best, lang = sizes[0]
        return lang, 1 - best / sizes[1][0] if len(sizes) > 1 else 1.0


def with_language(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to documents, judged by ``text`` alone.

    They replace columns of these names.
    """
    on_workers(docs.sparkSession)
    docs = docs.drop("lang_pred", "score", "accepted")
    shared = docs.sparkSession.sparkContext.broadcast(samples)
    at = docs.columns.index("text")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = Compressors(shared.value)
        for batch in batches:
            guesses = [compressors.guess(text) for text in batch.column(at).to_pylist()]
            langs = pa.array([lang for lang, _ in guesses], pa.string())
            scores = pa.array([score for _, score in guesses], pa.float64())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, langs, scores], [*batch.schema.names, "lang_pred", "score"]
            )

    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return spread(docs).mapInArrow(judge, schema).withColumn(
        "accepted", (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MARGIN)
    )


def held_out() -> Column:
    """A quarter of the documents, by id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those not held out."""
    docs = read_table(spark, data_dir, "documents")
    samples = language_samples(docs.where(~held_out()))
    texts = docs.select("doc_id", held_out().alias("held_out"), "text")
    return with_language(texts, samples).drop("text")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The documents whose language is recognised, with their own columns."""
    samples = language_samples(docs.where(~held_out()))
    if not samples and not docs.isEmpty():
        raise ValueError("no document has a text and a language to learn from")
    judged = with_language(docs.select(F.struct(*docs.columns).alias("row"), "text"), samples)
    return judged.where("accepted").select("row.*")
