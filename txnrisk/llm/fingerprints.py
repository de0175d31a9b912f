"""Document fingerprints by one-permutation MinHash.

Every five-word shingle is hashed once.  The top bits of the hash choose one of 256
bins, and each bin keeps its smallest hash.  An empty bin borrows from other bins in
an order that is its own and the same for every document (optimal densification), so
equal bins stay as likely as shingles are shared.  The fingerprint packs the low eight
bits of each bin; the likeness of two fingerprints is corrected for bits that agree
by chance.

All steps are array expressions over one row; nothing is shuffled.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.text import ascii_lower, whole, words

BINS = 256
#: Bins that an empty bin tries one after another before it looks through all of them.
TRIES = 6
CHANCE = 1 / 256

_random = random.Random(1)
_ORDERS = [_random.sample(range(BINS), TRIES) for _ in range(BINS)]
_LOW_BITS = (1 << 56) - 1


def _shingles(hashes: str) -> Column:
    """Hash of every run of five words; of the whole sequence if it is shorter."""
    count = F.greatest(F.size(hashes) - 4, F.least(F.size(hashes), F.lit(1)))
    return F.transform(F.slice(hashes, F.lit(1), count), lambda first, i: F.xxhash64(
        first, *[F.get(hashes, i + k) for k in range(1, 5)]))


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 56)


def _is_empty(value: Column) -> Column:
    return value.bitwiseAND(F.lit(_LOW_BITS)) == F.lit(_LOW_BITS)


def _filled(own: Column, i: Column) -> Column:
    """The value of bin ``i``, or of the first bin with a value in the bin's own order of the others."""
    orders = F.array(*[F.array(*map(F.lit, order)) for order in _ORDERS])
    value = F.when(~_is_empty(own), own)
    for k in range(TRIES):
        tried = F.get("_bins", F.get(F.get(orders, i), F.lit(k)))
        value = value.when(~_is_empty(tried), tried)
    ranked = F.transform("_values", lambda v: F.struct(F.xxhash64(i, _bin(v)).alias("rank"), v.alias("value")))
    return value.otherwise(F.array_min(ranked).getField("value"))


def add_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add the column ``name``, the fingerprint of the column ``text``, as 512 hex digits.

    Texts with the same words have the same fingerprint; A-Z count as a-z.  It is
    empty for a null text and for one without words.
    """
    own = [c for c in docs.columns if c != name]
    # The largest value of each bin is added, so that after sorting every bin has a first value.
    ends = F.array(*[F.lit((i << 56 | _LOW_BITS) - (i > 127) * (1 << 64)) for i in range(BINS)])
    low_byte = lambda x: F.lpad(F.hex(x.bitwiseAND(F.lit(255))), 2, "0")
    return (docs.select(F.struct(*own).alias("row"), F.col(text).alias("text"))
            .withColumn("_hashes", F.transform(words(ascii_lower(whole("text"))), lambda w: F.xxhash64(w)))
            .withColumn("_sorted", F.sort_array(F.concat(_shingles("_hashes"), ends)))
            .withColumn("_bins", F.filter("_sorted", lambda x, i: (i == 0) | (
                _bin(x) != _bin(F.get("_sorted", i - 1)))))
            .withColumn("_values", F.filter("_bins", lambda x: ~_is_empty(x)))
            .withColumn(name, F.when(F.size("_values") == 0, "").otherwise(
                F.array_join(F.transform(F.transform("_bins", _filled), low_byte), "")))
            .select("row.*", name))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated share (0 to 1) of the shingles of two texts that both have, from their fingerprints.

    1 for two texts without words, 0 for one with and one without; null if either is null.
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    same = F.size(F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)),
                           lambda i: F.substr(a, 2 * i + 1, F.lit(2)) == F.substr(b, 2 * i + 1, F.lit(2)))) / BINS
    corrected = F.greatest((same - CHANCE) / (1 - CHANCE), F.lit(0.0))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).when(a.isNotNull() & b.isNotNull(), corrected)
