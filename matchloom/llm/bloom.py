"""A Bloom filter that drops most non-matching rows before a join's shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BYTES = 32 << 20

_KEYS_PER_WORD = 5


def build_bloom_predicate(
    df: DataFrame, key: str, max_bytes: int = MAX_BYTES
) -> Column:
    """Return a predicate on ``key`` that is true for every key in the materialized ``df``.

    The probed column must have the same type. The false positive rate is about 1%. The filter's
    size is capped at ``max_bytes``; beyond that, more keys only raise the false positive rate.
    """
    n_words = min(df.count() // _KEYS_PER_WORD + 1, max_bytes // 8)
    word_index = F.pmod(F.xxhash64(key), n_words)
    mask = F.expr(
        " | ".join(f"shiftleft(1L, hash({seed}, `{key}`) & 63)" for seed in range(4))
    )
    nonzero_words = (
        df.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits")).toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_words = df.sparkSession.sparkContext.broadcast(words)

    def lookup_words(indices: pa.Array) -> pa.Array:
        return pa.array(broadcast_words.value[indices.to_numpy()])

    return F.arrow_udf(lookup_words, "bigint")(word_index).bitwiseAND(mask) == mask
