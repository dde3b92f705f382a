"""Column expressions for text: lexical embedding, hashing and word windows.

The default embedder is feature hashing (Weinberger et al., 2009): the text is
lower-cased, split into maximal runs of Unicode letters and numbers, and each
token adds one to the bucket given by the first eight hex digits of its MD5,
modulo the dimension.  Tokens are found with Spark built-ins; an Arrow-batched
NumPy helper counts them, and hashes each distinct token of its batch once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

# Lexical embedding settings: tokens are runs of letters (L) and numbers (N).
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
DIMENSION = 256
EMBEDDER_NAME = "lexical-md5-buckets"

VECTOR_TYPE = T.StructType(
    [T.StructField("embedding", T.ArrayType(T.FloatType())), T.StructField("norm", T.DoubleType())]
)


def tokens(text: Column) -> Column:
    """Lower-cased letter/number runs of a text, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def token_bucket(token: Column, dim: int = DIMENSION) -> Column:
    """Bucket of one token: first 8 hex digits of its MD5 as an unsigned int, mod ``dim``."""
    head = F.conv(F.substring(F.md5(token), 1, 8), 16, 10).cast("bigint")
    return F.pmod(head, F.lit(dim)).cast("int")


def token_buckets(text: Column, dim: int = DIMENSION) -> Column:
    """Array with the bucket of every token of the text (empty for null text)."""
    return F.transform(F.coalesce(tokens(text), F.array().cast("array<string>")), lambda t: token_bucket(t, dim))


COUNTED_AT_ONCE = 512  # texts whose tokens a task counts together


def count_vectors(lists: pa.Array, bucket_of: Callable[[pa.Array], np.ndarray], dim: int = DIMENSION) -> pa.Array:
    """Bucket counts and their Euclidean norm for each list of tokens or buckets (zeros for null), a bounded number at a time."""
    counts, norms = np.zeros((len(lists), dim), np.float32), np.zeros(len(lists))
    for start in range(0, len(lists), COUNTED_AT_ONCE):
        some = lists.slice(start, COUNTED_AT_ONCE)
        sizes = pc.fill_null(pc.list_value_length(some), 0).to_numpy(zero_copy_only=False)
        at = np.repeat(np.arange(len(some), dtype=np.int64) * dim, sizes) + bucket_of(some.flatten())
        dense = np.bincount(at, minlength=len(some) * dim).reshape(-1, dim).astype(np.float64)
        counts[start : start + len(some)] = dense
        norms[start : start + len(some)] = np.sqrt((dense * dense).sum(axis=1))
    ends = pa.array(np.arange(len(lists) + 1, dtype=np.int32) * dim)
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, pa.array(counts.ravel())), pa.array(norms)], ["embedding", "norm"])


def buckets_of_tokens(tokens: pa.Array, dim: int = DIMENSION) -> np.ndarray:
    """``token_bucket`` of every token; each distinct one is hashed once."""
    coded = tokens.cast(pa.binary()).dictionary_encode()
    buckets = [int.from_bytes(hashlib.md5(t).digest()[:4], "big") % dim for t in coded.dictionary.to_pylist()]
    return np.asarray(buckets, dtype=np.int64)[coded.indices.to_numpy(zero_copy_only=False)]


@arrow_udf(VECTOR_TYPE)
def bucket_histogram(buckets: pa.Array) -> pa.Array:
    """Dense 256-bucket count vector and its Euclidean norm for each row's bucket array."""
    return count_vectors(buckets, lambda flat: flat.to_numpy(zero_copy_only=False))


@arrow_udf(VECTOR_TYPE)
def token_histogram(words: pa.Array) -> pa.Array:
    """The same for each row's token array."""
    return count_vectors(words, buckets_of_tokens)


def lexical_vector(text: Column) -> Column:
    """struct(embedding array<float>, norm double) of a text under the lexical embedder."""
    return token_histogram(tokens(text))


def content_hash(text: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 text (null for null text)."""
    return F.md5(text)


def position_key(path: Column, seq: Column) -> Column:
    """Chunk key from its document and position: md5(path + '#' + seq)."""
    return F.md5(F.concat(path, F.lit("#"), seq.cast("string")))


def label_form(label: Column) -> Column:
    """A label without white space at its ends, in lower case: the form in which misspelt labels are compared."""
    return F.lower(F.regexp_replace(label, r"(?U)^\s+|\s+$", ""))


# White space that separates words: space, tab, LF, VT, FF, CR.
BARE_WORD_PATTERN = r"[^ \t\n\x0B\f\r]+"
WORD_PATTERN = BARE_WORD_PATTERN + r"[ \t\n\x0B\f\r]*"


def words(text: Column) -> Column:
    """Words of a text, each with the white space that follows it; leading white space dropped."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_windows(word_array: Column, size: int, overlap: int) -> Column:
    """Array of struct(seq, text, n_words) windows over a word array.

    Windows start at 0, size - overlap, 2 * (size - overlap), ... up to the last
    start not above max(n - overlap - 1, 0); each holds up to ``size`` words.
    No words give no windows.  ``word_array`` should be a stored column: an expression
    would be evaluated again for every window.
    """
    step = size - overlap
    n = F.size(word_array)
    last_start = F.greatest(n - F.lit(overlap + 1), F.lit(0))
    starts = F.when(n > 0, F.sequence(F.lit(0), last_start, F.lit(step))).otherwise(F.array().cast("array<int>"))
    return F.transform(
        starts,
        lambda s, i: F.struct(
            i.alias("seq"),
            F.array_join(F.slice(word_array, s + 1, F.lit(size)), "").alias("text"),
            F.least(n - s, F.lit(size)).alias("n_words"),
        ),
    )
