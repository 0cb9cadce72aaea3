"""I-Match fingerprints: hashes of the terms that tell documents apart.

Only terms whose inverse document frequency lies in a band count: frequent
terms say little, and rare ones are often typing errors or names. The lexicon
of such terms is split at random into subsets, and a document gets one hash
per subset, over its distinct terms that lie in it. An edit changes the
hashes of the subsets that it touches and leaves the others alone, so the
share of equal hashes tells how alike two documents are.

A subset's hash combines the hashes of its terms by exclusive or. Like a hash
of the sorted terms it depends on the set alone, but it needs no list of a
document's terms, only one number per subset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A term counts if it is in at most 1 of 8 and at least 1 of 2,000 documents: at
# most 2,000 times an average document's distinct terms, whatever the corpus.
LEAST_IDF = 2.08
MOST_IDF = 7.6

# Subsets that split the lexicon, then subsets that split ever sparser samples
# of it: long documents have hashes that few of their terms decide, too.
SUBSETS = 16
SAMPLES = (0, 3, 6, 9)

HASH_DIGITS = 4
NO_TERM = "-" * HASH_DIGITS

_NOT_TERM = r"[^\p{L}\p{N}]+"


def term_hashes(text: Column) -> Column:
    """Hashes of the distinct terms of a text: runs of letters and digits, in lower case."""
    terms = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), _NOT_TERM))
    return F.transform(F.array_remove(terms, ""), lambda t: F.xxhash64(t))


def build_lexicon(documents: DataFrame, least_idf: float = LEAST_IDF, most_idf: float = MOST_IDF) -> DataFrame:
    """The hashed terms of the band, one per row, from counts over all documents.

    The band's upper end bounds the number of rows, so that every task can hold them.
    """
    size = documents.count()
    found = documents.select(F.explode(term_hashes(F.col("text"))).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("documents"))
    idf = F.ln(F.lit(float(max(size, 1))) / F.col("documents"))
    return found.filter(idf.between(least_idf, most_idf)).select("term")


def fingerprints(rows: DataFrame, keys: list[str], lexicon: DataFrame) -> DataFrame:
    """The keys of ``rows`` and the fingerprint of their ``text``.

    A fingerprint has four hexadecimal digits per subset, or ``----`` where
    the text has no term. A text without any term of the lexicon is judged by
    all its terms in one. Equal texts have equal fingerprints; null and empty
    texts have no terms at all. ``keys`` must tell rows apart; if ``rows`` are
    already partitioned by some of them, no row is moved.
    """
    terms = rows.select(*keys, F.explode_outer(term_hashes(F.col("text"))).alias("term"))
    # The lexicon's size is bounded by its band.
    known = F.broadcast(lexicon.select("term", F.lit(True).alias("known")))
    mark, subset = F.xxhash64("term"), F.pmod(F.shiftright("term", 16), F.lit(SUBSETS))
    hashes = [F.bit_xor(F.when(F.col("known") & (subset == s) & _sampled(bits), mark)).alias(f"_{bits}_{s}")
              for bits in SAMPLES for s in range(SUBSETS)]
    found = terms.join(known, "term", "left").groupBy(*keys).agg(
        F.count_if("known").alias("_known"), F.bit_xor(F.when(F.col("term").isNotNull(), mark)).alias("_all"), *hashes)
    subsets = F.concat(*(_digits(f"_{bits}_{s}") for bits in SAMPLES for s in range(SUBSETS)))
    # All 64 bits, over as many subsets as they fill, so that unrelated texts don't meet by chance.
    everything = F.coalesce(F.lpad(F.hex("_all"), 16, "0"), F.lit("-" * 16))
    return found.select(*keys, F.when(F.col("_known") > 0, subsets).otherwise(
        F.repeat(everything, F.lit(len(hashes) * HASH_DIGITS // 16))).alias("fingerprint"))


def _sampled(bits: int) -> Column:
    """Whether a term is in the sample that keeps one in 2 ** bits."""
    return F.shiftrightunsigned("term", 64 - bits) == 0 if bits else F.lit(True)


def _digits(column: str) -> Column:
    return F.coalesce(F.lpad(F.hex(F.shiftrightunsigned(column, 64 - 4 * HASH_DIGITS)), HASH_DIGITS, "0"), F.lit(NO_TERM))


def likeness(a: Column, b: Column) -> Column:
    """Of the subsets in which either text has a term, the share with equal hashes; 1 for equal fingerprints."""
    places = F.sequence(F.lit(0), F.lit(len(SAMPLES) * SUBSETS - 1))

    def part(of: Column, place: Column) -> Column:
        return F.substring(of, place * HASH_DIGITS + 1, F.lit(HASH_DIGITS))

    used = F.filter(places, lambda p: (part(a, p) != NO_TERM) | (part(b, p) != NO_TERM))
    equal = F.filter(used, lambda p: part(a, p) == part(b, p))
    return F.when(a == b, F.lit(1.0)).when(F.size(used) == 0, F.lit(0.0)).otherwise(F.size(equal) / F.size(used))
