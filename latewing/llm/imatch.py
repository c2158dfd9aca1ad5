"""Document fingerprints from the informative terms of a text (I-Match).

Terms that occur in very many documents say little about a text, and those
that occur in very few are often noise. The fingerprint keeps the distinct
terms between the two, in sorted order, and hashes them once for each of
several random subsets of the lexicon: a changed word changes only the hashes
of the subsets that hold it. A hash of all words stands before them and tells
texts apart that share their informative terms or have none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.llm.lineage import cut

TERM_BREAKS = r"[\s\p{Punct}]+"
# Sparsity and number of the lexicon's subsets: each holds one in so many of its terms. The sparse ones
# tell how much of a long text is the same, the dense ones do so for a short text.
SUBSETS = ((4, 2), (16, 6), (64, 16), (256, 16), (1024, 16))
HASH_DIGITS = 8
# Stands in for the hash of a subset without terms.
NO_TERMS = "0" * HASH_DIGITS
# Lexicons with up to so many terms are broadcast; larger ones are joined by shuffling.
BROADCAST_TERMS = 5_000_000


def terms(text: Column) -> Column:
    """Distinct lower-case words of a text; punctuation at its start or end adds an empty one."""
    return F.array_distinct(F.split(F.lower(text), TERM_BREAKS))


def lexicon(docs: DataFrame, text_col: str, least_share: float, most_share: float) -> DataFrame:
    """``term`` hashes whose share of documents lies in the band.

    Inverse document frequency is the logarithm of one over that share. No
    more terms can reach ``least_share`` than a document has distinct terms on
    average, divided by it, whatever the size of the corpus.
    """
    count = docs.count()
    words = docs.select(F.explode(terms(F.col(text_col))).alias("term")).where("term <> ''")
    found = words.groupBy(F.xxhash64("term").alias("term"))
    return found.agg(F.count("*").alias("n")).where(F.col("n").between(least_share * count, most_share * count)).select("term")


def _subset_of(code: Column, sparsity: int) -> Column:
    """Number, below ``sparsity``, of the random part of the lexicon that a term is in."""
    # Codes are hashes, and each sparsity looks at bits of its own.
    used = sum(s.bit_length() - 1 for s, _ in SUBSETS if s < sparsity)
    return F.shiftright(code, used).bitwiseAND(F.lit(sparsity - 1))


def _subset_hashes(found: Column, sparsity: int, subsets: int) -> Column:
    """Hashes of the terms in each of the first ``subsets`` parts; zeros where there are none."""
    digits = lambda own: F.right(F.lpad(F.lower(F.hex(F.xxhash64(F.sort_array(own)))), 16, "0"), F.lit(HASH_DIGITS))
    hashed = lambda own: F.when(F.size(own) > 0, digits(own)).otherwise(NO_TERMS)
    parts = F.sequence(F.lit(0), F.lit(subsets - 1))
    return F.transform(F.transform(parts, lambda k: F.filter(found, lambda t: _subset_of(t, sparsity) == k)), hashed)


def likeness(a: Column, b: Column) -> Column:
    """Share of the hashes that either text has which are the same in both; 1 for equal fingerprints."""
    none = F.lit(NO_TERMS)
    hashes = lambda print_: F.regexp_extract_all(print_, F.lit(f".{{{HASH_DIGITS}}}"), F.lit(0))
    same = F.zip_with(hashes(a), hashes(b), lambda x, y: F.when((x != none) | (y != none), x == y))
    return F.when(a == b, 1.0).otherwise(F.size(F.filter(same, lambda s: s)) / F.greatest(F.size(F.array_compact(same)), F.lit(1)))


def _fingerprint(number: int) -> Column:
    """A hash of all words, then one for each subset, side by side."""
    every = F.right(F.lpad(F.lower(F.hex(f"every_{number}")), 16, "0"), F.lit(HASH_DIGITS))
    hashes = [_subset_hashes(F.col(f"terms_{number}_{s}"), s, n) for s, n in SUBSETS]
    return F.array_join(F.concat(F.array(F.coalesce(every, F.lit(NO_TERMS))), *hashes), "")


def fingerprints(
    texts: DataFrame, corpus: DataFrame, text_cols: dict[str, str], corpus_text_col: str = "text",
    least_share: float = 0.0002, most_share: float = 0.05,
) -> DataFrame:
    """``texts`` with a fingerprint, hashes side by side, for each entry ``text column: new column`` in place of the text.

    The lexicon comes from all of ``corpus``. Texts without words, null ones
    included, share the fingerprint of zeros. The other columns of
    ``texts`` must identify its rows: rows equal in them are merged.
    """
    band = cut(lexicon(corpus, corpus_text_col, least_share, most_share)).withColumn("code", F.shiftright("term", 32).cast("int"))
    band = F.broadcast(band) if band.count() <= BROADCAST_TERMS else band
    kept = [c for c in texts.columns if c not in text_cols]
    each = F.explode(F.array(*[F.struct(F.lit(k).alias("number"), F.col(c).alias("text")) for k, c in enumerate(text_cols)]))
    found = texts.select(*kept, each.alias("t")).select(*kept, "t.number", terms(F.coalesce("t.text", F.lit(""))).alias("words"))
    # A hash of all words goes along with a row of its own, so every text keeps a row.
    every = F.when(F.array_join("words", "") != "", F.xxhash64(F.sort_array("words"))).alias("every")
    found = found.select(*kept, "number", every, F.concat(F.array(F.lit("")), "words").alias("words"))
    words = found.select(*kept, "number", "every", F.explode_outer("words").alias("word"))
    words = words.withColumn("term", F.when(F.col("word") != "", F.xxhash64("word")))
    rows = words.join(band, "term", "left").where("code IS NOT NULL OR term IS NULL")
    sets = []
    for k in range(len(text_cols)):
        own = F.col("number") == k
        for sparsity, subsets in SUBSETS:
            used = own & (_subset_of(F.col("code"), sparsity) < subsets)
            sets.append(F.collect_list(F.when(used, F.col("code"))).alias(f"terms_{k}_{sparsity}"))
        sets.append(F.max(F.when(own, F.col("every"))).alias(f"every_{k}"))
    grouped = rows.groupBy(*kept).agg(*sets)
    return grouped.select(*kept, *[_fingerprint(k).alias(name) for k, name in enumerate(text_cols.values())])
