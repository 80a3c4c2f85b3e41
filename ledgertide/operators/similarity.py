"""Set similarity join that finds wallets with nearly the same recipients."""

import math
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.operators.labels import filter_unlisted
from ledgertide.operators.transfers import payments
from ledgertide.plans.joins import skewed_join, union_by_name, tiled_join
from ledgertide.plans.scans import with_running_aggregates
from ledgertide.plans.staging import stage

# Recipient sets larger than this are ranked in chunks.
_LARGE_SET = 100_000
_CHUNKS_PER_FREQUENCY = 1024

# Sets up to this size use multi-recipient signatures, subject to the width and count limits below.
_SMALL_SET = 64
_MAX_SIGNATURE_WIDTH = 4
_MAX_SIGNATURES = 128


def _assign_recipient_set_ids(edges: DataFrame, min_recipients: int) -> DataFrame:
    """Return the recipient set `size` and `set_id` of each wallet with at least `min_recipients`.

    `set_id` is the lowest wallet address with that set. Sets are identified by their size and two
    independent 64-bit digests.
    """
    digests = {
        f"digest_{seed}": F.xxhash64(F.lit(seed), "recipient") for seed in (1, 2)
    }
    wallets = (
        edges.groupBy("wallet")
        .agg(
            F.count("*").alias("size"),
            *(F.bit_xor(d).alias(name) for name, d in digests.items()),
        )
        .filter(F.col("size") >= min_recipients)
    )
    set_keys = ["size", *digests]
    set_ids = wallets.groupBy(*set_keys).agg(F.min("wallet").alias("set_id"))
    return skewed_join(wallets, set_ids, set_keys).select("wallet", "set_id", "size")


def _meets_jaccard_threshold(overlap: Column, threshold: Fraction) -> Column:
    union_size = F.col("size_a") + F.col("size_b") - overlap
    return overlap * threshold.denominator >= union_size * threshold.numerator


def _signature_width(size: int, threshold: Fraction) -> int:
    """Return the number of recipients per signature for pairs whose larger set has this size."""
    min_overlap = math.ceil(threshold * size)
    widths = (
        range(2, min(min_overlap, _MAX_SIGNATURE_WIDTH) + 1)
        if size <= _SMALL_SET
        else ()
    )
    return max(
        (k for k in widths if math.comb(size - min_overlap + k, k) <= _MAX_SIGNATURES),
        default=1,
    )


def _build_signature_ranks(threshold: Fraction) -> pa.Table:
    """Build a lookup table of the prefix `ranks` that form signatures for each small set `size`.

    If two sets share n recipients, the first k shared ones lie within each set's prefix of length
    `size - n + k`. The smaller set must share a larger fraction of its recipients, so it needs a
    shorter prefix.
    """
    rows = []
    for size in range(1, _SMALL_SET + 1):
        partner_sizes = [
            other for other in range(size, _SMALL_SET + 1) if size >= threshold * other
        ]
        roles = (True, [size], threshold * size), (
            False,
            partner_sizes,
            2 * threshold / (1 + threshold) * size,
        )
        for is_larger, larger_sizes, min_overlap in roles:
            for width in {
                _signature_width(larger, threshold) for larger in larger_sizes
            } - {1}:
                prefix = range(1, min(size, size - math.ceil(min_overlap) + width) + 1)
                rows += [
                    (size, is_larger, ranks) for ranks in combinations(prefix, width)
                ]
    fields = {
        "size": pa.int64(),
        "is_larger": pa.bool_(),
        "ranks": pa.list_(pa.int32()),
    }
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(fields)))


def _generate_signatures(ranked_members: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate each set's signatures, both as the larger and as the smaller set of a pair.

    `most` is an upper bound on the overlap if the signature holds the first shared recipients.
    """
    size, rank = F.col("size"), F.col("rank")
    sorted_hashes = F.sort_array(
        F.collect_list(F.struct(rank, F.xxhash64("recipient").alias("code")))
    )
    rank_lookup = F.broadcast(
        ranked_members.sparkSession.createDataFrame(_build_signature_ranks(threshold))
    )
    multi_signatures = (
        ranked_members.filter(size <= _SMALL_SET)
        .groupBy("set_id", "size")
        .agg(sorted_hashes["code"].alias("codes"))
        .join(rank_lookup, "size")
        .select(
            F.xxhash64(
                F.transform("ranks", lambda index: F.element_at("codes", index))
            ),
            "set_id",
            size,
            size - F.array_max("ranks") + F.size("ranks"),
            "is_larger",
        )
    )
    width_one_sizes = [
        n for n in range(1, _SMALL_SET + 2) if _signature_width(n, threshold) == 1
    ]
    partner_sizes = {
        n
        for larger in width_one_sizes
        for n in range(math.ceil(threshold * larger), larger + 1)
    }
    is_larger = F.col("is_larger")
    max_overlap = size - rank + 1
    uses_width_one = F.when(is_larger, size.isin(width_one_sizes)).otherwise(
        size.isin(partner_sizes)
    )
    single_signatures = (
        ranked_members.filter(
            (F.col("payers") > 1)
            & (max_overlap * threshold.denominator >= size * threshold.numerator)
        )
        .withColumn("is_larger", F.explode(F.array(F.lit(True), F.lit(False))))
        .filter(uses_width_one | (size > _SMALL_SET))
        .select(F.xxhash64("recipient"), "set_id", size, max_overlap, is_larger)
    )
    return multi_signatures.union(single_signatures).toDF(
        "signature", "set_id", "size", "most", "is_larger"
    )


def _generate_candidate_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate set pairs by prefix and positional filtering, rarest recipients first."""
    frequencies = members.groupBy("recipient").agg(F.count("*").alias("payers"))
    salt = F.pmod(F.xxhash64("recipient"), _CHUNKS_PER_FREQUENCY)
    frequency_bucket = F.floor(F.log2("payers")) * _CHUNKS_PER_FREQUENCY + salt
    ranked_members = with_running_aggregates(
        skewed_join(members, frequencies, "recipient").withColumn(
            "rarity", frequency_bucket
        ),
        ["set_id"],
        F.when(F.col("size") > _LARGE_SET, F.col("rarity")).otherwise(0),
        ["rarity", "recipient"],
        rank=(F.sum, F.lit(1)),
    )
    signatures = stage(_generate_signatures(stage(ranked_members), threshold))
    larger = signatures.filter("is_larger").drop("is_larger")
    smaller = signatures.filter("NOT is_larger").drop("is_larger")
    return (
        tiled_join(
            larger.toDF("signature", "set_a", "size_a", "most_a"),
            smaller.toDF("signature", "set_b", "size_b", "most_b"),
            ["signature"],
        )
        .filter("size_a > size_b OR (size_a = size_b AND set_a < set_b)")
        .filter(_meets_jaccard_threshold(F.least("most_a", "most_b"), threshold))
        .select("set_a", "size_a", "set_b", "size_b")
        .distinct()
    )


def find_similar_wallets(
    transfers: DataFrame,
    entities: DataFrame,
    min_similarity: float = 0.6,
    min_recipients: int = 5,
) -> DataFrame:
    """Find all pairs of unlisted wallets whose unlisted recipients have a high Jaccard similarity.

    The result is exact. Candidates come from prefix filtering: with recipients ordered rarest
    first, the prefixes of two similar sets must overlap (Xiao et al., 2008; Wang et al., 2012).
    Small sets are therefore compared only if they share two to four prefix recipients, and large
    sets if they share one. Identical sets are deduplicated before comparison, and skewed keys are
    handled with a tiled join.
    """
    threshold = Fraction(str(min_similarity))
    unlisted_payments = filter_unlisted(
        payments(transfers), entities, "from_address", "to_address"
    )
    edges = (
        unlisted_payments.select("from_address", "to_address")
        .toDF("wallet", "recipient")
        .distinct()
    )
    edges = stage(edges)
    wallets = stage(_assign_recipient_set_ids(edges, min_recipients))
    distinct_sets = wallets.filter(F.col("wallet") == F.col("set_id"))
    members = edges.join(distinct_sets, "wallet").select("set_id", "size", "recipient")

    recipients = members.select("set_id", "recipient")
    similar_pairs = (
        _generate_candidate_pairs(members, threshold)
        .join(recipients.toDF("set_a", "recipient"), "set_a")
        .join(recipients.toDF("set_b", "recipient"), ["set_b", "recipient"])
        .groupBy("set_a", "size_a", "set_b", "size_b")
        .agg(F.count("*").alias("shared_count"))
        .filter(_meets_jaccard_threshold(F.col("shared_count"), threshold))
    )
    duplicate_sets = (
        wallets.filter(F.col("wallet") != F.col("set_id")).drop("wallet").distinct()
    )
    identical_pairs = duplicate_sets.select(
        "set_id", "size", "set_id", "size", "size"
    ).toDF(*similar_pairs.columns)
    set_wallets = wallets.select("set_id", "wallet")
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared_count")
    left_expanded = stage(
        tiled_join(
            stage(union_by_name(similar_pairs, identical_pairs)),
            set_wallets.toDF("set_a", "one"),
            ["set_a"],
        )
    )
    return (
        tiled_join(left_expanded, set_wallets.toDF("set_b", "other"), ["set_b"])
        .filter((F.col("set_a") != F.col("set_b")) | (F.col("one") < F.col("other")))
        .select(
            F.least("one", "other").alias("wallet_a"),
            F.greatest("one", "other").alias("wallet_b"),
            "shared_count",
            (F.col("shared_count") / union_size).alias("similarity"),
        )
    )
