import random
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.calendar import fill_calendar
from tallyhouse.operators.changes import missing_rows
from tallyhouse.operators.grouping import count_rows_per_frame, not_in
from tallyhouse.operators.history import previous_value, running_total
from tallyhouse.operators.ranking import number_rows, top_k_per_group
from tallyhouse.operators.sizes import prune_by_key_ranges
from tallyhouse.operators.skew import find_hot_keys, skew_aware_join, deterministic_salt
from tallyhouse.operators.turns import select_non_overlapping
from tallyhouse.sources.scratch import materialize
from tests.support import to_multiset, make_dataframe, get_executed_plan, settings


@pytest.fixture(scope="module")
def events():
    """Generate skewed events: about half with key 0, a quarter with a null key, and the rest across many keys."""
    rng = random.Random(3)
    return [
        (
            rng.choice([0, 0, None, rng.randrange(1, 200)]),
            event_time,
            rng.choice([None] * 8 + [-3, 5]),
        )
        for event_time in rng.sample(range(4000), 4000)
    ]


@pytest.fixture(scope="module")
def skewed(spark, events):
    return materialize(
        make_dataframe(spark, "key bigint, at bigint, value bigint", events)
    )


@pytest.fixture
def many_tasks(spark, as_if_large):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        yield


def largest_partition_share(df):
    partition_sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_only_keys_exceeding_per_task_share_are_hot(skewed, many_tasks):
    assert len(find_hot_keys(skewed, "key")) == 2
    assert find_hot_keys(skewed, "at") == find_hot_keys(skewed.limit(0), "key") == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_plain_join_and_distributes_hot_keys(
    spark, skewed, many_tasks, how
):
    lookup_df = make_dataframe(
        spark,
        "key int, label string",
        [(0, "again"), (None, "null")] + [(n, "x") for n in range(100)],
    )
    joined_df = skew_aware_join(skewed, lookup_df, "key", how)
    assert to_multiset(joined_df) == to_multiset(skewed.join(lookup_df, "key", how))
    assert (
        largest_partition_share(joined_df)
        < 0.25
        < largest_partition_share(skewed.join(lookup_df, "key", how))
    )
    assert "Broadcast" not in get_executed_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_handles_complex_types_and_special_column_names(
    spark, skewed, many_tasks, how
):
    extra_columns = {
        "tags": F.create_map(F.lit("at"), "at"),
        "nested.`part": F.struct(
            "at", F.array(F.create_map("at", "value")).alias("maps")
        ),
        "loose": F.parse_json(F.col("at").cast("string")),
        "_SALT": F.lit("mine"),
    }
    df = materialize(skewed.withColumns(extra_columns).drop("at", "value").coalesce(1))
    lookup_df = spark.range(100).select(
        F.col("id").alias("key"), F.create_map("id", "id").alias("labels")
    )
    joined_df = skew_aware_join(df, lookup_df, "key", how)
    expected_df = df.join(lookup_df, "key", how)
    assert to_multiset(joined_df.select(F.to_json(F.struct("*")))) == to_multiset(
        expected_df.select(F.to_json(F.struct("*")))
    )
    assert (
        largest_partition_share(joined_df) < 0.25 < largest_partition_share(expected_df)
    )


@pytest.mark.parametrize(
    "unsteady",
    [
        lambda attempt: F.lit(0.1 * attempt),
        lambda attempt: F.lit(f"text {attempt}"),
        lambda attempt: (F.rand(attempt) * 1000).cast("bigint"),
        lambda attempt: F.monotonically_increasing_id(),
    ],
)
def test_salt_is_stable_on_retry_despite_row_order_and_nondeterministic_values(
    skewed, unsteady
):
    def compute_salts(attempt):
        df = skewed.sortWithinPartitions(F.col("at") * attempt).withColumn(
            "unsteady", unsteady(attempt)
        )
        return to_multiset(df.select("at", deterministic_salt(df, 16).alias("salt")))

    assert compute_salts(1) == compute_salts(-1)


def test_salt_excludes_values_that_depend_on_tie_breaking(skewed, many_tasks):
    def compute_salts(agg_fn):
        df = skewed.groupBy("key").agg(agg_fn("at").alias("any"))
        return to_multiset(df.select("key", deterministic_salt(df, 16).alias("salt")))

    assert compute_salts(F.min) == compute_salts(F.max)
    assert len({salt for _, salt in compute_salts(F.min)}) == 16


def test_skew_aware_join_skips_salting_for_broadcastable_table(spark, skewed):
    plan = get_executed_plan(
        skew_aware_join(skewed, materialize(spark.range(5).toDF("key")), "key")
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_selective_join_broadcasts_filtered_input_based_on_measured_size(spark):
    large_df = spark.range(1_000_000)
    filtered_df = large_df.filter("id % 100000 = 0")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert "Exchange hashpartitioning" in get_executed_plan(
            large_df.join(filtered_df, "id")
        )
        joined_df = skew_aware_join(large_df, filtered_df, "id", selective=True)
        assert "Exchange hashpartitioning" not in get_executed_plan(joined_df)
        assert joined_df.count() == 10


def test_skew_aware_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="unmatched"):
        skew_aware_join(skewed, skewed, "key", "full")


def test_prune_by_key_ranges_keeps_all_potential_matches(spark, as_if_large):
    df = spark.range(10)
    assert to_multiset(
        prune_by_key_ranges(
            df, make_dataframe(spark, "id bigint", [(5,), (None,), (3,)]), "id"
        )
    ) == to_multiset([(3,), (4,), (5,)])
    assert prune_by_key_ranges(df, df.limit(0), "id").isEmpty()


def test_prune_by_key_ranges_skips_gaps_caused_by_late_rows(spark, as_if_large):
    df = spark.range(-(10**6), 10**6)
    assert (
        prune_by_key_ranges(
            df,
            make_dataframe(
                spark, "id bigint", zip([-(2**63), -900_000, 7, 999_998, 999_999])
            ),
            "id",
        ).count()
        == 4
    )
    sparse_keys_df = spark.range(-(10**6), 10**6, 200)
    assert (
        prune_by_key_ranges(df, sparse_keys_df, "id").join(sparse_keys_df, "id").count()
        == 10_000
    )
    days_df = make_dataframe(
        spark, "day date", zip([date(1, 1, 1), date(2020, 5, 5), date(2025, 1, 1)])
    )
    assert to_multiset(
        prune_by_key_ranges(days_df, days_df.filter("year(day) != 2020"), "day")
    ) == to_multiset(zip([date(1, 1, 1), date(2025, 1, 1)]))


def test_finds_hot_keys_in_small_batch_anti_joined_with_large_journal(
    spark, skewed, many_tasks
):
    # The journal's estimated size is 800 GB, but none of it has to be scanned.
    journal_df = spark.range(10**11).toDF("at").filter("1 = 0")
    assert (
        set(find_hot_keys(skewed.join(journal_df, "at", "left_anti"), "key"))
        == set(find_hot_keys(skewed, "key"))
        != set()
    )


def test_running_total_of_hot_and_cold_keys(skewed, events, many_tasks):
    totals, expected = defaultdict(int), []
    for key, event_time, value in sorted(events, key=lambda event: event[1]):
        totals[key] += value or 0
        expected.append((key, event_time, value, totals[key]))
    result_df = running_total(skewed, "key", ["at"], F.zeroifnull("value"), "total")
    assert to_multiset(result_df) == to_multiset(expected)
    assert largest_partition_share(result_df) < 0.25


def test_previous_value_of_hot_and_cold_keys(skewed, events, many_tasks):
    # Non-null values end early, so the last one must be forward-filled across all-null slices.
    last_by_key, expected = {}, []
    for key, event_time, value in sorted(events, key=lambda event: event[1]):
        expected.append((key, event_time, value, last_by_key.get(key)))
        if value is not None and event_time < 1500:
            last_by_key[key] = event_time
    value = F.when(F.col("value").isNotNull() & (F.col("at") < 1500), F.col("at"))
    result_df = previous_value(skewed, "key", ["at"], value, "previous")
    assert to_multiset(result_df) == to_multiset(expected)
    assert largest_partition_share(result_df) < 0.25


def test_rows_are_numbered_across_slices(skewed, events, many_tasks):
    numbered_df = number_rows(skewed, [F.desc("at")])
    assert to_multiset(numbered_df) == to_multiset(
        [(*event, 4000 - event[1]) for event in events]
    )
    assert number_rows(skewed.limit(0), ["at"]).isEmpty()


def test_top_k_per_group_applies_limit_before_shuffle(skewed):
    top_k_df = top_k_per_group(skewed, ["key"], ["at"], 2)
    assert "Partial" in next(
        line
        for line in reversed(get_executed_plan(top_k_df).splitlines())
        if "WindowGroupLimit" in line
    )


def admit_sequentially(requests):
    last_end_by_key, admitted = {}, []
    for request_id, key, start, end in sorted(requests, key=lambda request: request[2]):
        if start > last_end_by_key.get(key, -1):
            last_end_by_key[key] = float("inf") if end is None else end
            admitted.append((request_id,))
    return admitted


def random_length(dice):
    return None if dice.random() < 0.004 else dice.choice([0, 0, 1, 2, 3, 10, 90])


@pytest.mark.parametrize(
    ("length", "block_size"),
    [(random_length, 16), (random_length, 10_000), (lambda dice: 4, 100)],
    ids=["many blocks", "one block", "paths that rarely meet"],
)
def test_select_non_overlapping_matches_sequential_reference(
    spark, as_if_large, length, block_size
):
    rng = random.Random(5)
    requests = [
        (
            start,
            rng.choice([1, 2, rng.randrange(3, 30)]),
            start,
            None if duration is None else start + duration,
        )
        for start, duration in enumerate(length(rng) for _ in range(600))
    ]
    rows = [
        (request_id, key, {"at": start}, None if end is None else {"at": end})
        for request_id, key, start, end in requests
    ]
    intervals_df = materialize(
        make_dataframe(
            spark,
            "id bigint, key bigint, start struct<at:bigint>, end struct<at:bigint>",
            rows,
        )
    )
    assert len(find_hot_keys(intervals_df, "key")) == 2
    assert to_multiset(select_non_overlapping(intervals_df, block_size)) == to_multiset(
        admit_sequentially(requests)
    )


@pytest.mark.parametrize(
    ("others", "expected"), [([1, 1], [0, 2]), ([1, None], []), ([], [0, 1, 2])]
)
def test_not_in_follows_sql_semantics_without_broadcast(
    spark, as_if_large, others, expected
):
    result_df = not_in(
        spark.range(3),
        make_dataframe(spark, "id bigint", [(value,) for value in others]),
        "id",
    )
    assert "Broadcast" not in get_executed_plan(result_df)
    assert to_multiset(result_df) == to_multiset([(value,) for value in expected])


def test_missing_rows_distributes_duplicates_across_partitions(
    spark, skewed, many_tasks
):
    desired_df = skewed.select("key")
    existing_df = make_dataframe(spark, "key bigint", [(0,), (None,), (None,), (-1,)])
    missing_df = missing_rows(desired_df, existing_df, copies_per_task=70)
    assert to_multiset(missing_df) == to_multiset(desired_df) - to_multiset(existing_df)
    assert largest_partition_share(missing_df) < 0.25


def test_count_rows_per_frame_includes_empty_dataframes(spark):
    counts_df = count_rows_per_frame(
        {("a", 1): spark.range(3), ("b", 2): spark.range(0)}, "name", "number"
    )
    assert to_multiset(counts_df) == to_multiset([("a", 1, 3), ("b", 2, 0)])


def test_calendar_gaps_are_filled_with_nulls(spark):
    totals_df = make_dataframe(
        spark,
        "month date, n int",
        [(date(2024, 11, 1), 4), (None, 9), (date(2025, 1, 1), 2)],
    )
    assert to_multiset(
        fill_calendar(totals_df, "month", date(2025, 2, 1), "1 month")
    ) == to_multiset(
        [
            (None, 9),
            (date(2024, 11, 1), 4),
            (date(2024, 12, 1), None),
            (date(2025, 1, 1), 2),
            (date(2025, 2, 1), None),
        ]
    )
