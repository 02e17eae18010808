"""Test cluster scalability by inspecting query plans and result sizes."""

from __future__ import annotations

import re
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO
from itertools import product
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from starassay import label_from_activity
from starassay.graph.lockstep import find_lockstep_pairs
from starassay.operators.cohorts import cohort_actions, starring_actors
from starassay.plans.variants import score_scans
from starassay.queries.catalog import QUERIES
from starassay.queries.options import Options
from starassay.toolkit.ordering import RangePartitionedWindow
from starassay.toolkit.set_joins import find_similar_sets
from starassay.toolkit.skew import top_n_per_group, salted_join, with_group_aggregates
from starassay.toolkit.tables import store
from tests.compare import assert_same_rows


@pytest.fixture
def cluster(spark) -> SparkSession:
    """Return a session that simulates cluster-scale data with low AQE thresholds and no auto-broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


@pytest.fixture
def skewed(cluster) -> DataFrame:
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    ids = cluster.range(30_000, numPartitions=8)
    return ids.selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS value"
    )


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def capture_query_plans(
    query: str, spark: SparkSession, data_dir: str, **options: str
) -> list[str]:
    """Return the formatted plan nodes for each of a query's writes and for its result."""
    plans = []

    def with_plan_capture(write):
        def capture_and_write(writer: DataFrameWriter, *args: object) -> None:
            plans.append(get_query_plan(writer._df, "formatted"))
            write(writer, *args)

        return capture_and_write

    methods = ("parquet", "save", "saveAsTable")
    patched_methods = {
        name: with_plan_capture(getattr(DataFrameWriter, name)) for name in methods
    }
    with patch.multiple(DataFrameWriter, **patched_methods):
        plans.append(
            get_query_plan(
                QUERIES[query](spark, data_dir, Options(**options)), "formatted"
            )
        )
    return "\n".join(plans).split("\n\n")


def make_skewed_events(spark: SparkSession) -> DataFrame:
    """Generate events in which one account has a third of the rows and stars all 100 repositories."""
    return spark.range(30_000, numPartitions=4).selectExpr(
        "string(id) AS id",
        "'WatchEvent' AS type",
        "IF(id % 3 = 0, 'hot', string(id)) AS actor",
        "string(IF(id % 3 = 1, 0, id % 100)) AS repo",
        *[f"'' AS {name}" for name in ("org", "avatar_url", "payload")],
        "TIMESTAMP_NTZ '2023-03-01 00:00:00' + make_dt_interval(0, 0, 0, id) AS created_at",
        "DATE '2023-03-01' AS day",
    )


def max_partition_share(
    df: DataFrame, partition_expr: str = "spark_partition_id()"
) -> float:
    row_counts = [
        n
        for _, n in df.selectExpr(f"{partition_expr} AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(row_counts) / sum(row_counts)


def test_skew_join_splits_hot_key_between_two_aggregations(skewed):
    joined = with_group_aggregates(skewed, ["key"], n="count(*)")
    totals = joined.groupBy("key", "n").max("value")
    assert sum(row.n for row in totals.collect()) == 30_000
    assert "skew=true" in get_query_plan(totals)


def test_salted_join_distributes_key_skewed_on_both_sides(cluster):
    left = cluster.range(900).selectExpr("IF(id < 300, 0, id) AS key", "id")
    pairs = salted_join(left, left.toDF("key", "id2"), ["key"], strip_rows=10)
    rows = pairs.selectExpr("id", "id2", "spark_partition_id() AS task").collect()
    expected = [*product(range(300), repeat=2), *[(n, n) for n in range(300, 900)]]
    assert sorted(row[:2] for row in rows) == expected
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 4


def test_group_limit_applies_before_shuffle(skewed):
    plan = get_query_plan(top_n_per_group(skewed, ["key"], ["value"], 5))
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_range_partitioned_window_matches_native_window(skewed):
    range_window = RangePartitionedWindow(["key"], ["value"])
    sliced_df = range_window.sliced(skewed)
    assert (
        max(size for _, size in sliced_df.groupBy("_slice").count().collect()) < 5_000
    )
    over_clause = "OVER (PARTITION BY key ORDER BY value)"
    results = {
        f"row_number() {over_clause}": range_window.with_position(sliced_df, "result"),
        f"lag(value) {over_clause}": range_window.with_previous(
            sliced_df, "value", "result"
        ),
        f"lead(value) {over_clause}": range_window.with_next(
            sliced_df, "value", "result"
        ),
    }
    for native_expr, result in results.items():
        assert_same_rows(
            result.drop("_slice"), skewed.selectExpr("*", f"{native_expr} AS result")
        )


def test_hub_repos_do_not_cause_pair_explosion(spark):
    # Self-joining the stargazers of a hub repository would produce five billion pairs.
    stars = spark.range(100_000).selectExpr(
        "string(id) AS actor",
        "explode(array('hub', 'hub2', string(greatest(id, 1)), concat('own', id))) AS repo",
        "TIMESTAMP_NTZ '2023-03-01 00:00:00' AS star_time",
    )
    assert find_lockstep_pairs(stars).select("actor", "actor2").collect() == [
        ("0", "1")
    ]
    assert find_similar_sets(stars, "actor", "repo", 4, 0.5).collect() == [
        ("0", "1", 3, 0.6)
    ]


def test_identical_accounts_are_all_counted_despite_deduplicated_pairing(spark):
    events = spark.range(4_000).selectExpr(
        "string(id) AS actor",
        "explode(transform(sequence(1, 100), n -> string(n))) AS repo",
        "'WatchEvent' AS type",
        "'ring' AS org",
        "TIMESTAMP_NTZ '2023-03-01 00:00:00' AS created_at",
    )
    targets = spark.range(1, 3).selectExpr("string(id) AS target_repo")
    partner_counts = label_from_activity(events, targets).partner_counts
    assert partner_counts.groupBy("shared_actors").count().collect() == [
        (4_000, 2 * 5_050)
    ]


def test_hot_account_writes_are_distributed_across_tasks(cluster, output):
    events = make_skewed_events(cluster)
    actions = cohort_actions(events, starring_actors(events))
    stored = store(actions, output)
    assert stored.count() == 10_000 * 100 + 20_000
    assert max_partition_share(stored, "left(_metadata.file_name, 10)") < 1 / 4


def test_repo_or_account_with_many_date_ranges_is_distributed_across_partitions(
    cluster,
):
    scans = cluster.range(100).selectExpr(
        "DATE '2023-03-01' - int(id) AS first_day",
        "DATE '2023-03-01' AS last_day",
        "'0' AS target_repo",
    )
    max_shares = []

    def join_and_record_skew(*args: object) -> DataFrame:
        max_shares.append(max_partition_share(joined := salted_join(*args)))
        return joined

    with patch("starassay.plans.variants.salted_join", join_and_record_skew):
        score_scans(make_skewed_events(cluster), scans)
    assert len(max_shares) == 2 and max(max_shares) < 1 / 4


@pytest.mark.parametrize(
    "query",
    [
        *("actor_activity", "actor_similarity", "actor_summary", "actor_pairs"),
        *("repo_activity", "repo_pairs", "repo_clusters", "repo_labels"),
    ],
)
def test_evidence_queries_scan_twice_and_do_not_shuffle_payload(
    cluster, messy_dir, query
):
    nodes = capture_query_plans(query, cluster, messy_dir)
    exchanges = [node for node in nodes if re.match(r"\s*\(\d+\) Exchange", node)]
    assert exchanges and not any("payload" in node for node in exchanges)
    assert not any(re.search("Cartesian|NestedLoop|Python", node) for node in nodes)
    assert sum("archive_events" in node for node in nodes) == 2


def test_large_cohort_bloom_filter_applies_before_payload_parsing(cluster, messy_dir):
    nodes = capture_query_plans("actor_activity", cluster, messy_dir)
    scan_index = next(i for i, node in enumerate(nodes) if "payload" in node)
    assert (
        "archive_events" in nodes[scan_index]
        and "might_contain" in nodes[scan_index + 1]
    )


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_full_run_scans_twice_and_parses_only_cohort_events_once(
    request, messy_dir, session
):
    nodes = capture_query_plans(
        "run_activity_detector", request.getfixturevalue(session), messy_dir
    )
    _, second_scan_index = [
        i for i, node in enumerate(nodes) if "archive_events" in node
    ]
    (parse_index,) = [i for i, node in enumerate(nodes) if "from_json" in node]
    assert "target_repo" not in nodes[parse_index]
    assert any("LeftSemi" in node for node in nodes[second_scan_index:parse_index])
    assert ("might_contain" in nodes[second_scan_index + 1]) == (session == "cluster")


def test_single_target_filter_is_pushed_down_to_scan(cluster, messy_dir):
    nodes = capture_query_plans("rescore_single_target", cluster, messy_dir, repo="t/t")
    assert "EqualTo(repo.name,t/t)" in next(
        node for node in nodes if "archive_events" in node
    )


def test_labelling_scans_archive_twice_and_stays_in_jvm(cluster, messy_dir):
    nodes = capture_query_plans("suspicious_overlap", cluster, messy_dir)
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|Python|SinglePartition", "".join(nodes)
    )
    stars_scan, actions_scan = [scan for scan in nodes if "archive_events" in scan]
    assert "EqualTo(type,WatchEvent)" in stars_scan
    for scan in (stars_scan, actions_scan):
        assert "GreaterThanOrEqual(day,2023-01-01)" in scan
        assert not re.search("payload|avatar_url", scan)
