"""Reproducible stratified holdout splits that exclude users and items not seen in training.

Each row gets a sampling key (`ticket`), a seeded hash of its values and its index among its
duplicates. The rows with the lowest keys in each stratum are sampled. The sample therefore depends
only on the data and the seed, not on row order, partitioning or task retries.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from starfit.functions.measures import double_literal
from starfit.functions.ratings import MAX_RATING, MIN_RATING
from starfit.operators.lookup import Lookup, join_lookups, build_key_lookup, store_all
from starfit.operators.selection import find_values_at_ranks
from starfit.session import estimate_partitions
from starfit.sources.scratch import checkpoint_columnar

# Default holdout fraction, and the seeds for the validation and test samples.
HOLDOUT_FRACTION = 0.1
VALIDATION_SEED = 1
TEST_SEED = 7623

# Maximum number of duplicates of one row that a task numbers at a time.
MAX_DUPLICATES_PER_CHUNK = 100_000

_MAX_SAMPLING_KEY = 2**63 - 1


def sample_stratified_holdout(
    ratings: DataFrame, share: float = HOLDOUT_FRACTION, seed: int = TEST_SEED
) -> DataFrame:
    """Add `stratum` and the sample flag `drawn`, true for exactly `ceil(share * n)` of a stratum's n rows."""
    return _sample_by_stratum(with_row_keys(ratings), share, seed).select(
        *ratings.columns, "stratum", "drawn"
    )


def split_holdout(
    ratings: DataFrame,
    remainder_label: str,
    holdout_label: str,
    seed: int,
    share: float = HOLDOUT_FRACTION,
) -> DataFrame:
    """Add the sample flag `drawn` and a `split` label.

    Sampled rows whose user and item both occur in the unsampled rows get `holdout_label`. All other
    rows get `remainder_label`.
    """
    flagged_df = _flag_holdout(_sample_by_stratum(with_row_keys(ratings), share, seed))
    return flagged_df.select(
        *ratings.columns,
        "drawn",
        when(col("held"), holdout_label).otherwise(remainder_label).alias("split"),
    )


def split_train_test_validation(
    ratings: DataFrame,
    share: float = HOLDOUT_FRACTION,
    validation_seed: int = VALIDATION_SEED,
    test_seed: int = TEST_SEED,
) -> DataFrame:
    """Split off 'validation', then split the remaining rows into 'test' and 'train'.

    Adds `split`, plus the validation and test sample flags as `drawn_first` and `drawn_second`.
    """
    first_split_df = _flag_holdout(
        _sample_by_stratum(with_row_keys(ratings), share, validation_seed)
    )
    first_split_df = first_split_df.selectExpr(
        *ratings.columns, "row_key", "drawn AS drawn_first", "held AS in_validation"
    )
    dev_filter = "NOT in_validation"
    second_split_df = _flag_holdout(
        _sample_by_stratum(first_split_df, share, test_seed, among=dev_filter),
        among=dev_filter,
    )
    split_sql = "CASE WHEN in_validation THEN 'validation' WHEN held THEN 'test' ELSE 'train' END"
    return second_split_df.selectExpr(
        *ratings.columns,
        "drawn_first",
        "drawn AS drawn_second",
        f"{split_sql} AS split",
    )


def flag_known_ids(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Add `item_known` and `user_known`, which flag whether each ID occurs in `train`, not necessarily in the same row."""
    return join_lookups(
        holdout,
        build_key_lookup(train, "item_id", "item_known"),
        build_key_lookup(train, "user_id", "user_known"),
    )


def filter_covered(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Return the holdout rows whose user and item both occur in `train`. Models are compared on these rows."""
    covered_df = join_lookups(
        holdout,
        build_key_lookup(train, "item_id"),
        build_key_lookup(train, "user_id"),
        how="left_semi",
    )
    return covered_df.select(*holdout.columns)


def filter_cold_start(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Return the holdout rows whose user or item is not in `train`, with `unseen` set to 'user', 'item' or 'both'."""
    cold_start_df = flag_known_ids(holdout, train).where(
        "NOT (item_known AND user_known)"
    )
    return cold_start_df.selectExpr(
        *holdout.columns,
        "IF(item_known, 'user', IF(user_known, 'item', 'both')) AS unseen",
    )


def move_cold_start_to_train(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union both tables with a `split` label, reassigning cold-start test rows to train and flagging them as `moved`."""
    is_cold_start = "NOT (item_known AND user_known)"
    labelled_test_df = flag_known_ids(test, train).selectExpr(
        *test.columns,
        f"IF({is_cold_start}, 'train', 'test') AS split",
        f"{is_cold_start} AS moved",
    )
    return train.selectExpr("*", "'train' AS split", "false AS moved").unionByName(
        labelled_test_df
    )


def compute_strata_boundaries(ratings: DataFrame) -> list[float]:
    """Return the minimum, exact quartiles and maximum of the ratings, deduplicated and sorted ascending.

    The strata are the right-closed intervals between these values. The lowest includes the minimum.
    """

    def get_quartile_positions(max_rank: int) -> list[Fraction]:
        return [Fraction(max_rank * quartile, 4) for quartile in range(5)]

    def get_interpolation_ranks(n: int) -> list[int]:
        return [
            round_fn(position)
            for position in get_quartile_positions(n - 1)
            for round_fn in (math.floor, math.ceil)
        ]

    values_df = ratings.selectExpr("0 AS group", "rating AS value")
    value_by_rank = find_values_at_ranks(
        values_df, get_interpolation_ranks, (MIN_RATING, MAX_RATING)
    ).get(0)
    if value_by_rank is None:
        return []
    boundaries = set()
    for position in get_quartile_positions(max(value_by_rank)):
        lower = value_by_rank[math.floor(position)]
        upper = value_by_rank[math.ceil(position)]
        boundaries.add(lower + (upper - lower) * float(position % 1))
    return sorted(boundaries)


def with_row_keys(
    df: DataFrame, copies_per_run: int = MAX_DUPLICATES_PER_CHUNK
) -> DataFrame:
    """Add `row_key`, a 64-bit hash that also distinguishes duplicate rows.

    To avoid a sort, duplicates are counted and then exploded again with a sequence number. A row
    with more than `copies_per_run` duplicates is split into chunks that are spread across tasks.
    """
    columns = df.columns
    # xxhash64 skips nulls, so without the null flags (null, 'x') and ('x', null) would collide.
    row_hash = expr(
        "xxhash64({})".format(
            ", ".join(f"`{name}`, isnull(`{name}`)" for name in columns)
        )
    )
    counts_df = _counted(df, row_hash).withColumn("row_hash", row_hash)
    counts_df, metrics = checkpoint_columnar(
        counts_df, most_copies="coalesce(max(last_copy), 0)"
    )
    chunks_df = counts_df.selectExpr("*", "1L AS first_copy")
    if metrics["most_copies"] > copies_per_run:
        skewed_chunks_df = (
            counts_df.where(f"last_copy > {copies_per_run}")
            .selectExpr(
                "*",
                f"explode(sequence(1L, last_copy, {copies_per_run}L)) AS first_copy",
            )
            .withColumn(
                "last_copy",
                expr(f"least(last_copy, first_copy + {copies_per_run - 1})"),
            )
            .repartition(df.sparkSession.sparkContext.defaultParallelism, "first_copy")
        )
        chunks_df = chunks_df.where(f"last_copy <= {copies_per_run}").unionByName(
            skewed_chunks_df
        )
    exploded_df = chunks_df.selectExpr(
        "*", "explode(sequence(first_copy, last_copy)) AS copy_no"
    )
    return exploded_df.select(*columns, expr("xxhash64(row_hash, copy_no) AS row_key"))


def _counted(df: DataFrame, row_hash: Column) -> DataFrame:
    """Return the distinct rows, each with its occurrence count as `last_copy`.

    String columns dominate row size, so when there are any, only rows with a duplicate hash are
    shuffled. If the duplicate hashes are too many to broadcast, all rows are shuffled.
    """
    count_expr = expr("count(*) AS last_copy")
    if "string" in dict(df.dtypes).values():
        hashed_df = df.withColumn("_hash", row_hash)
        n_partitions = estimate_partitions(df.sparkSession, df.count())
        hash_counts_df = (
            hashed_df.select("_hash")
            .repartition(n_partitions, "_hash")
            .groupBy("_hash")
            .count()
        )
        duplicate_hashes = Lookup(hash_counts_df.where("count > 1"), ["_hash"])
        if duplicate_hashes.fits_broadcast:
            unique_df, duplicates_df = (
                join_lookups(hashed_df, duplicate_hashes, how=how)
                for how in ("left_anti", "left_semi")
            )
            unique_df = unique_df.select(*df.columns, expr("1L AS last_copy"))
            return unique_df.unionByName(
                duplicates_df.groupBy(*df.columns).agg(count_expr)
            )
    return df.groupBy(*df.columns).agg(count_expr)


def _sample_by_stratum(
    keyed_df: DataFrame, share: float, seed: int, among: str = "true"
) -> DataFrame:
    """Add `stratum` and `drawn`, sampling only from rows that match the SQL predicate `among`.

    Each stratum's sampling key threshold is found by rank selection, so no rows are sorted.
    """
    if not 0 < share <= 1:
        raise ValueError(
            f"the holdout share must be above 0 and at most 1, not {share}"
        )
    exact_share = Fraction(str(share))
    inner_boundaries = compute_strata_boundaries(keyed_df.where(among))[1:-1]
    stratum = lit(len(inner_boundaries) + 1)
    for stratum_id, upper_bound in reversed(list(enumerate(inner_boundaries, 1))):
        stratum = when(
            expr(f"rating <= {double_literal(upper_bound)}"), stratum_id
        ).otherwise(stratum)
    sampling_key = expr(f"shiftrightunsigned(xxhash64({seed}L, row_key), 1)")
    stratified_df = keyed_df.withColumns({"stratum": stratum, "ticket": sampling_key})
    keys_by_stratum = find_values_at_ranks(
        stratified_df.where(among).selectExpr("stratum AS group", "ticket AS value"),
        lambda n: [math.ceil(n * exact_share) - 1],
        (0, _MAX_SAMPLING_KEY),
    )
    thresholds = [
        max(keys_by_stratum.get(stratum_id, {}).values(), default=-1)
        for stratum_id in range(1, len(inner_boundaries) + 2)
    ]
    within_threshold = f"ticket <= get(array({', '.join(f'{threshold}L' for threshold in thresholds)}), stratum - 1)"
    return stratified_df.selectExpr(
        "* EXCEPT (ticket)", f"{among} AND {within_threshold} AS drawn"
    )


def _flag_holdout(sampled_df: DataFrame, among: str = "true") -> DataFrame:
    """Add `held`, true for sampled rows whose user and item both occur in unsampled rows matching `among`.

    Few IDs have all their rows sampled, so the join uses those IDs instead of the known ones.
    """

    def find_fully_sampled_ids(key: str) -> Lookup:
        ids_df = (
            sampled_df.where(among)
            .groupBy(key)
            .agg(expr(f"bool_and(drawn) AS {key}_lost"))
            .where(f"{key}_lost")
        )
        return Lookup(ids_df, [key], [f"{key}_lost"], default=False)

    cold_start_lookups = store_all(
        [find_fully_sampled_ids("item_id"), find_fully_sampled_ids("user_id")]
    )
    holdout_flag = expr("drawn AND NOT item_id_lost AND NOT user_id_lost AS held")
    if all(lookup.fits_broadcast for lookup in cold_start_lookups):
        return join_lookups(sampled_df, *cold_start_lookups).select(
            *sampled_df.columns, holdout_flag
        )
    # Scanning the input twice is cheaper than shuffling the unsampled rows, which need no join.
    joined_df = join_lookups(sampled_df.where("drawn"), *cold_start_lookups).select(
        *sampled_df.columns, holdout_flag
    )
    return joined_df.unionByName(
        sampled_df.where("NOT drawn").selectExpr("*", "false AS held")
    )
