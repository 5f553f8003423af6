"""Text normalisation: tokens, stop words, Porter stems and the cleaned review text.

Tokenising and stop-word removal are built-in expressions that stay inside
whole-stage code generation.  Stemming is the only Python step: an Arrow UDF
maps each batch of token arrays to their stems, calling the stemmer once per
distinct word of the batch (with a bounded per-task cache), so no token is
shuffled and no per-token Python runs.

The stemmer's modules are pickled by value into the UDF, so executors need
only PySpark and PyArrow, not this package.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType

from tastemeter.functions import porter
from tastemeter.functions import text as T

# Distinct words remembered per task; review vocabularies repeat heavily.
STEM_CACHE_SIZE = 200_000


def _stem_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Stem each Arrow batch of token lists, calling Python once per distinct word.

    The batch's tokens are dictionary-encoded in Arrow; only the distinct
    words are stemmed (through the task's bounded cache), and the stems are
    gathered back onto the original list offsets.  Null lists and null tokens
    stay null.
    """
    cache: dict[str, str] = {}
    stem = porter.stem
    for lists in batches:
        encoded = pc.dictionary_encode(lists.values)
        stems = []
        for word in encoded.dictionary.to_pylist():
            s = cache.get(word)
            if s is None:
                s = stem(word)
                if len(cache) < STEM_CACHE_SIZE:
                    cache[word] = s
            stems.append(s)
        values = pa.array(stems, type=lists.type.value_type).take(encoded.indices)
        yield type(lists).from_arrays(lists.offsets, values, mask=lists.is_null())


cloudpickle.register_pickle_by_value(porter)
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))

porter_stems = arrow_udf(_stem_batches, ArrayType(StringType()))
porter_stems.__doc__ = "Stem every token of every array, keeping order and repeats."


def stems_of(text: str | Column) -> Column:
    """Stems of a raw text column: tokens, then stop words out, then stemmed."""
    return porter_stems(T.content_tokens(T.tokens(text)))


def cleaned_text(text: str | Column) -> Column:
    """The cleaned review text: stems joined by single spaces ('' when none)."""
    return F.array_join(stems_of(text), " ")


def tokenize(df: DataFrame, text_col: str = "Review", out_col: str = "tokens") -> DataFrame:
    """Add lower-case ASCII word tokens of ``text_col``."""
    return df.withColumn(out_col, T.tokens(text_col))


def remove_stopwords(df: DataFrame, tokens_col: str = "tokens", out_col: str = "tokens",
                     stop_words=T.STOP_WORDS, min_length: int = T.MIN_TOKEN_LENGTH) -> DataFrame:
    """Drop stop words and tokens under ``min_length`` letters, keeping order and repeats."""
    return df.withColumn(out_col, T.content_tokens(tokens_col, stop_words, min_length))


def stem_tokens(df: DataFrame, tokens_col: str = "tokens", out_col: str = "stems") -> DataFrame:
    """Replace each token by its Porter stem (see ``tastemeter.functions.porter``)."""
    return df.withColumn(out_col, porter_stems(F.col(tokens_col)))


def preprocess_text(df: DataFrame, text_col: str = "Review",
                    out_col: str = "cleaned_review") -> DataFrame:
    """Add the cleaned text: tokenised, stop words removed, stemmed, space-joined."""
    return df.withColumn(out_col, cleaned_text(text_col))


def review_length(df: DataFrame, text_col: str = "Review",
                  out_col: str = "review_length") -> DataFrame:
    """Add the raw text length in code points, whitespace included; null stays null."""
    return df.withColumn(out_col, F.length(text_col).cast("bigint"))


def shorten_names(df: DataFrame, name_col: str = "Restaurant", out_col: str = "short_name",
                  width: int = 25) -> DataFrame:
    """Add a display name: over ``width`` code points, the first 22 plus '...'."""
    return df.withColumn(out_col, T.shorten(name_col, width, width - 3))


def word_stems(df: DataFrame, text_col: str = "Review") -> DataFrame:
    """Corpus dictionary: each distinct content token, its stem and its occurrences.

    Tokens are counted with a partial (map-side) aggregation, so a frequent word
    costs one row per task; the stemmer then runs once per distinct word.
    """
    counted = (df.select(F.explode(T.content_tokens(T.tokens(text_col))).alias("word"))
               .groupBy("word").agg(F.count("*").alias("occurrences")))
    return counted.select(
        "word",
        F.element_at(porter_stems(F.array("word")), 1).alias("stem"),
        "occurrences")
