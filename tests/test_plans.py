"""Test physical plan properties that cannot be verified from query results on small data."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from playmart.analytics import charts, listening
from playmart.operators import sequences
from playmart.operators.joins import delete_matching, skew_join, find_unmatched
from playmart.operators.relational import count_per_key
from playmart.operators.sequences import asof_join, with_lag_lead
from playmart.plans import reports, star
from playmart.schema import SONGPLAYS, STAGING_EVENTS
from playmart.sources.inputs import Inputs
from playmart.sources.mapping import event_paths
from playmart.sources.records import parse_lines
from playmart.warehouse import materialize
from tests.helpers import work_done


@pytest.fixture
def plan(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def inputs(spark, data_root):
    return Inputs(spark, str(data_root / "sf0.001"))


@pytest.fixture
def skewed(spark):
    """Return 600,000 rows, a third with key 0 and a third with a null key, with auto-broadcast and AQE disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 5000 END AS key"
    return session.range(0, 600_000, 1, 4).selectExpr(key_expr, "id * 1000 AS ts")


def max_partition_fraction(df) -> float:
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(F.hash(*df.columns))
    )
    row_counts = [row[1] for row in partition_stats_df.collect()]
    return max(row_counts) / sum(row_counts)


def columns_read(plan_text: str) -> set[frozenset]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    return {frozenset(re.findall(r"(\w+):", schema)) for schema in schemas}


def test_skew_join_distributes_hot_and_null_keys(skewed):
    key_counts_df = count_per_key(skewed, ["key"], "size")
    assert max_partition_fraction(skewed.join(key_counts_df, "key", "left")) > 0.33
    assert (
        max_partition_fraction(skew_join(skewed, key_counts_df, "key", spread_by="ts"))
        < 0.15
    )


def test_fan_out_skew_join_distributes_right_side_hot_key(skewed):
    left_df = skewed.sparkSession.range(5000).toDF("key")
    assert (
        max_partition_fraction(skew_join(left_df, skewed, "key", fans_out=True)) < 0.2
    )


@pytest.mark.parametrize("adaptive", [False, True])
def test_skew_join_on_materialized_input_counts_keys_only_without_aqe(
    skewed, plan, adaptive
):
    session = skewed.sparkSession
    left_df = materialize(skewed.repartition(32, "ts"))
    key_counts_df = materialize(count_per_key(skewed, ["key"], "size"))
    session.conf.set("spark.sql.files.minPartitionNum", "32")
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "256k"
    )
    result_df = skew_join(
        left_df, key_counts_df, "key", spread_by="ts", materialized=True
    )
    assert max_partition_fraction(result_df) < 0.15
    assert (plan(result_df, "simple").count("FileScan") == 2) == adaptive


def test_sequence_operators_distribute_hot_key(skewed):
    non_null_df = skewed.dropna()
    assert (
        max_partition_fraction(
            with_lag_lead(non_null_df, ["key"], ["ts"], following=["ts"])
        )
        < 0.1
    )
    assert (
        max_partition_fraction(
            asof_join(non_null_df, non_null_df, ["key"], "ts", 60_000)
        )
        < 0.1
    )


def test_latest_rows_scan_once_and_shuffle_only_candidates(inputs, plan):
    with patch.object(
        sequences, "materialize", wraps=sequences.materialize
    ) as materialize_spy:
        users_df = star.user_rows(inputs["staging_events"])
    plan_text = "".join(
        plan(df, "simple") for df in (users_df, *materialize_spy.call_args.args)
    )
    assert materialize_spy.call_count == 1 and not any(
        "staging_events" in path for path in users_df.inputFiles()
    )
    assert len(re.findall("WindowGroupLimit .*_lane.* 1, Partial", plan_text)) == 1


def test_wide_table_scans_fact_table_twice_when_salted(inputs, plan, no_broadcasts):
    songs_df = inputs["staging_songs"]
    dimensions = (
        star.users(inputs["staging_events"]),
        star.songs(songs_df),
        star.artists(songs_df),
    )
    with patch.object(
        listening, "materialize", wraps=listening.materialize
    ) as materialize_spy:
        wide_df = listening.flatten(inputs["stored_songplays"], *dimensions)
    assert materialize_spy.call_count == 1
    assert [
        plan(df).count("stored_songplays")
        for df in (wide_df, *materialize_spy.call_args.args)
    ] == [1, 1]


def test_delete_matching_distributes_hot_key_detected_by_sampling(skewed, plan):
    remaining_df = delete_matching(
        skewed, skewed.sparkSession.range(1, 50).toDF("key"), ["key"]
    )
    assert max_partition_fraction(remaining_df) < 0.15
    assert plan(remaining_df, "simple").count("Range (0, 600000") == 1


def test_keys_are_aggregated_before_join(inputs, plan):
    play_counts_df = count_per_key(inputs["stored_songplays"], ["song_id"], "plays")
    plan_text = plan(
        find_unmatched(play_counts_df, inputs["staging_songs"], ["song_id"]), "simple"
    )
    assert plan_text.index("Join") < plan_text.index("partial_count")


def test_fact_table_scans_use_predicate_pushdown_and_column_pruning(inputs, plan):
    plan_text = plan(
        star.songplay_rows(inputs["staging_events"], inputs["staging_songs"])
    )
    assert "EqualTo(page,NextSong)" in plan_text
    assert sorted(map(len, columns_read(plan_text))) == [3, 8]
    assert columns_read(plan(star.time_rows(inputs["staging_events"]))) == {
        frozenset(["ts"])
    }


@pytest.mark.parametrize(("records", "is_shuffled"), [(1, False), (5, True)])
def test_hot_title_plays_are_shuffled_only_with_high_fan_out(
    skewed, records, is_shuffled
):
    placeholder_exprs = (
        f"'' AS {name}" for name in ("level", "location", "user_agent")
    )
    events_df = skewed.selectExpr(
        "'NextSong' AS page",
        "string(coalesce(key, 1)) AS song",
        "ts",
        "1 AS user_id",
        "1 AS session_id",
        *placeholder_exprs,
    )
    songs_df = skewed.sparkSession.range(5000 * records).selectExpr(
        "string(id % 5000) AS title", "string(id) AS song_id", "'a' AS artist_id"
    )
    songplays_df = star.derive_table_rows(SONGPLAYS, events_df, songs_df)
    with work_done(skewed.sparkSession) as metrics:
        assert songplays_df.count() == 600_000 * records
    assert (metrics["rows_shuffled"] > 1000) == is_shuffled
    assert max_partition_fraction(songplays_df) <= 0.25


def test_rankings_apply_top_n_limit_before_shuffle(inputs, plan):
    assert "TakeOrderedAndProject" in plan(
        reports.popular_songs(inputs["stored_songplays"])
    )
    chart_plan = plan(charts.build_weekly_chart(inputs["stored_songplays"]), "simple")
    assert re.search("WindowGroupLimit .* 100, Partial", chart_plan)


def test_lines_are_parsed_once_and_codegen_fits_jit_method_size_limit(
    spark, inputs, plan
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    lines_df = Inputs(session, inputs.data_dir)["event_lines"]
    valid_df = parse_lines(lines_df, STAGING_EVENTS, event_paths(spark)).filter(
        "refusal IS NULL"
    )
    assert plan(valid_df).count("from_json(") == 1 and "Python" not in plan(valid_df)
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan(valid_df, "codegen"))
    assert max(map(int, method_sizes)) < 8000
