"""Near-identical organization names, by the Jaccard similarity of their trigrams.

This is an exact set-similarity join by prefix filtering (Xiao et al., WWW 2008). With each name's
trigrams ordered rarest first, two similar names must share two trigrams among their first few. So
names meet only on such pairs of rare trigrams, and never for ending in 'Foundation'. Pairs are
used because there are only so many trigrams: any single one gets common as the names grow.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    bit_count,
    bit_xor,
    call_function,
    col,
    collect_list,
    explode,
    greatest,
    length,
    lit,
    pmod,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    xxhash64,
)

from almoner.functions.evaluation import evaluate_once
from almoner.functions.numbers import safe_divide, integer_divide
from almoner.functions.text import folded, trigrams
from almoner.operators.skew import lookup_join
from almoner.operators.tiling import tiled_join
from almoner.session import materialize, shuffle_partitions


def similar_organization_names(
    external_giving: DataFrame, least_similarity: float = 0.8
) -> DataFrame:
    """Every pair of names, ignoring case and extra spaces, that is at least that similar."""
    least = Fraction(least_similarity).limit_denominator(10_000)
    if not 0 < least <= 1:
        raise ValueError("least_similarity must be above 0 and at most 1")
    name = folded(regexp_replace("organization_name", " +", " ")).alias("name")
    names = (
        external_giving.select("organization_name")
        .distinct()
        .select(name)
        .filter(length("name") >= 3)
        # Names are few bytes but much work, so they must not be merged into a few tasks.
        .repartition(shuffle_partitions(external_giving.sparkSession), "name")
        .distinct()
    )
    profiles = materialize(_build_trigram_profiles(materialize(names)))

    # The name with fewer trigrams must share a greater part of them, so its prefix is shorter.
    smaller = _build_signatures(profiles, 2 * least / (1 + least), "small")
    larger = _build_signatures(profiles, least, "large")
    ends = ("small_name", "large_name")
    candidates = (
        tiled_join(smaller, larger, "signature", _is_candidate_pair(least))
        .select(
            F.least(*ends).alias("name_a"),
            greatest(*ends).alias("name_b"),
            _combined_size(),
        )
        .distinct()
    )
    shared = F.size(array_intersect(trigrams("name_a"), trigrams("name_b")))
    compared = candidates.withColumn("shared", evaluate_once(shared))
    shared = col("shared")
    either = col("both_sizes") - col("shared")
    return compared.filter(
        shared * least.denominator >= either * least.numerator
    ).select("name_a", "name_b", safe_divide(shared, either).alias("similarity"))


def _build_trigram_profiles(names: DataFrame) -> DataFrame:
    """Each name's trigrams, rarest first, and a 64-bit sketch of them."""
    occurrences = names.select("name", explode(trigrams("name")).alias("trigram"))
    counted = lookup_join(
        occurrences, occurrences.groupBy("trigram").count(), ["trigram"]
    )
    bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(F.hash("trigram"), lit(64))
    )
    return counted.groupBy("name").agg(
        sort_array(collect_list(struct("count", "trigram")))["trigram"].alias(
            "trigrams"
        ),
        bit_xor(bit).alias("sketch"),
    )


def _build_signatures(profiles: DataFrame, overlap: Fraction, side: str) -> DataFrame:
    """The pairs of trigrams of which a name has one in common with any that shares ``overlap``.

    If a name may lack k of its trigrams in the other, two of its first k + 2 are shared. A last
    trigram that all names have makes that hold for names of only one as well.
    """
    size = F.size("trigrams").cast("long")
    spare = 1 - overlap
    may_lack = integer_divide(size * spare.numerator, spare.denominator).cast("int")
    prefix = F.slice(array_append("trigrams", ""), 1, may_lack + 2)
    after_first = F.slice("prefix", col("place") + 2, F.size("prefix"))
    return (
        profiles.select("name", "sketch", size.alias("size"), prefix.alias("prefix"))
        .select("*", posexplode("prefix").alias("place", "first"))
        .withColumn("second", explode(after_first))
        .select(xxhash64("first", "second"), "name", "size", "sketch")
        .toDF("signature", f"{side}_name", f"{side}_size", f"{side}_sketch")
    )


def _combined_size() -> Column:
    return (col("small_size") + col("large_size")).alias("both_sizes")


def _is_candidate_pair(least: Fraction) -> Column:
    """Cheap tests that no similar pair fails.

    Their sizes must be close. And each trigram flips one bit of a sketch, so two sketches differ
    in no more bits than there are trigrams that only one of the names has.
    """
    small = col("small_size")
    large = col("large_size")
    in_order = (small < large) | (
        (small == large) & (col("small_name") < col("large_name"))
    )
    close_in_size = small * least.denominator >= large * least.numerator
    unshared = (1 - least) / (1 + least)
    differing_bits = bit_count(col("small_sketch").bitwiseXOR(col("large_sketch")))
    close_in_sketch = (
        differing_bits * unshared.denominator <= (small + large) * unshared.numerator
    )
    return close_in_sketch & close_in_size & in_order
