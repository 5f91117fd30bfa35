"""I-Match fingerprints: hashes of a text's telling terms under several random lexicons.

The lexicon holds the terms whose document frequency lies in a band: neither
function words nor one-off strings.  Each randomised subset of it keeps a
random part of the terms; a text's entry for that subset is one hash of the
sorted distinct terms that are left.  Thinner subsets survive larger edits, so
the share of equal entries tells how alike two texts are.

A text copied so often that its own terms are frequent has next to none in the
lexicon.  So there are entries for random parts of all terms too, and these are
compared where the lexicon says too little of either text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.llm.texts import hashed_words

#: Random orders of the lexicon, and the bits that must be zero for a term to stay in each thinner subset.
ORDERS = range(8)
MASKS = (1, 7, 31, 127, 511)
#: A subset that keeps more terms of a text than this would not survive a small edit and says nothing.
CROWDED = 3
#: A text with a smaller share of its terms in the lexicon is told by all of them.
LEAST_KNOWN = 0.1


def terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words."""
    return F.array_distinct(hashed_words(F.lower(text)))


def choose_lexicon(docs: DataFrame, text: str, low: float = 0.01, high: float = 0.1) -> list[int]:
    """Hashes of the terms found in ``low`` to ``high`` of all documents (inverse frequencies of 4.6 down to 2.3).

    At most the mean number of distinct terms of a document, divided by ``low``, can be that frequent, whatever the
    size of the corpus, so the lexicon fits in a query.
    """
    rows = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    total = rows.count()
    frequent = rows.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").count() \
                   .where((F.col("count") >= max(2, low * total)) & (F.col("count") <= high * total))
    return sorted(r["term"] for r in frequent.select("term").collect())


def add_fingerprint(docs: DataFrame, text: str, lexicon: list[int], name: str) -> DataFrame:
    """Add the entries of the text's fingerprint as ``name``, an array of 32-bit hashes.

    The first entry covers the whole lexicon, or all terms if too few are in it.  Then come the subsets of the lexicon,
    all null if too few terms are in it, and those of all terms.  An entry is null where a subset keeps no term or more
    than a few.  Equal texts have equal fingerprints; a null text counts as empty.
    """
    known = F.expr(f"filter(_terms, t -> t IN ({', '.join(f'{t}L' for t in lexicon) or 'null'}))")
    rows = docs.withColumn("_terms", F.sort_array(terms(F.coalesce(F.col(text), F.lit(""))))).withColumn("_known", known)
    rows = rows.withColumn("_known", F.when(F.size("_known") >= LEAST_KNOWN * F.size("_terms"), F.col("_known"))
                           .otherwise(F.array().cast("array<bigint>")))
    rows = rows.withColumn(name, F.array(F.when(F.size("_known") > 0, F.hash("_known")).otherwise(F.hash("_terms"))))
    seeds = F.array(*[F.lit(i) for i in ORDERS])
    for among in ("_known", "_terms"):
        rows = rows.withColumn("_left", F.array(*[F.col(among) for _ in ORDERS]))
        for mask in MASKS:
            rows = rows.withColumn("_left", F.zip_with("_left", seeds, lambda kept, seed: F.filter(
                kept, lambda t: F.xxhash64(t, seed).bitwiseAND(mask) == 0)))
            rows = rows.withColumn(name, F.concat(name, F.transform("_left", lambda t: F.when(F.size(t).between(1, CROWDED), F.hash(t)))))
    return rows.drop("_terms", "_known", "_left")


def likeness(a: str, b: str) -> Column:
    """Share of equal entries among the subsets that say something of either text.

    It is 1 for texts with the same terms in the lexicon and near 0 for unrelated ones.  Subsets of all terms are compared
    if those of the lexicon say nothing of one of the texts.
    """
    subsets = len(ORDERS) * len(MASKS)
    told = [F.exists(F.slice(x, 2, subsets), lambda e: e.isNotNull()) for x in (a, b)]
    first = F.when(told[0] & told[1], 2).otherwise(2 + subsets)
    pairs = F.zip_with(F.slice(a, first, subsets), F.slice(b, first, subsets), lambda x, y: F.when(
        x.isNotNull() | y.isNotNull(), x.eqNullSafe(y).cast("int")))
    told = F.filter(pairs, lambda p: p.isNotNull())
    share = F.aggregate(told, F.lit(0), lambda n, p: n + p) / F.size(told)
    return F.when(F.get(a, F.lit(0)) == F.get(b, F.lit(0)), F.lit(1.0)).when(F.size(told) > 0, share).otherwise(F.lit(0.0))


def printable(entries: str) -> Column:
    return F.array_join(F.transform(entries, lambda e: F.coalesce(F.lower(F.hex(e.cast("bigint").bitwiseAND(0xFFFFFFFF))),
                                                                  F.lit("-"))), ".")
