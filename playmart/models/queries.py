"""Entry points that run the models on the tables in a data directory.

Predictive models take a `cutoff`: they train on data before that UTC date and log evaluation metrics
on the held-out data from that date on.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playmart.functions.times import midnight_ms
from playmart.models import artists, flow, propensity, segments
from playmart.models.accounts import score_accounts
from playmart.models.forecast import evaluate_forecast, forecast_week
from playmart.models.recommend import Recommender, report_hits
from playmart.sources.inputs import Inputs
from playmart.warehouse import Warehouse, materialize


def group_artist_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist ids that are linked through shared names in the catalogue."""
    return artists.resolve_artist_identities(Inputs(spark, data_dir)["staging_songs"])


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of artists that are played in the same sessions."""
    return artists.detect_artist_communities(
        Inputs(spark, data_dir)["stored_songplays"]
    )


def rank_songs_by_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank songs by PageRank over song transitions rather than by raw play count."""
    return flow.compute_song_pagerank(Inputs(spark, data_dir)["stored_songplays"])


def learn_similar_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each song's ten nearest neighbours based on play order within sessions."""
    return flow.find_similar_songs(Inputs(spark, data_dir)["stored_songplays"])


def recommend_songs(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 10, 21)
) -> DataFrame:
    """Recommend ten unplayed songs for every user and write the results."""
    songplays = Inputs(spark, data_dir)["stored_songplays"]
    cutoff_ms = midnight_ms(cutoff)
    model = Recommender(songplays.filter(f"start_time < {cutoff_ms}"))
    recommendations = Warehouse.scratch(spark).save(
        "recommendations", model.recommend()
    )
    held_out_plays = songplays.filter(f"start_time >= {cutoff_ms}")
    report_hits(held_out_plays, model=recommendations, baseline=model.baseline())
    return recommendations


def _predict_and_evaluate(
    events: DataFrame, target: propensity.PredictionTarget, cutoff: date
) -> DataFrame:
    predictions = propensity.predict(events, target, cutoff)
    scores = Warehouse.scratch(events.sparkSession).save(
        f"{target.outcome}_scores", predictions
    )
    propensity.compute_held_out_auc(scores, target)
    return scores


def predict_churn(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 12, 30)
) -> DataFrame:
    """Write each recently active user's churn risk: the probability of no activity in the next four weeks."""
    return _predict_and_evaluate(
        Inputs(spark, data_dir)["staging_events"], propensity.CHURN, cutoff
    )


def predict_upgrades(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 12, 30)
) -> DataFrame:
    """Write each free user's probability of upgrading to the paid tier within four weeks."""
    return _predict_and_evaluate(
        Inputs(spark, data_dir)["staging_events"], propensity.UPGRADE, cutoff
    )


def segment_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments by time of day, and write the segment centroids."""
    shares = segments.compute_day_part_shares(
        Inputs(spark, data_dir)["stored_songplays"]
    )
    listeners, centroids = segments.segment(materialize(shares))
    Warehouse.scratch(spark).save("segment_centres", centroids)
    return listeners


def forecast_hourly_plays(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 20)
) -> DataFrame:
    """Return forecast and actual plays for each hour of the week starting at the cutoff."""
    forecast = forecast_week(Inputs(spark, data_dir)["staging_events"], cutoff)
    evaluate_forecast(forecast)
    return forecast.drop("baseline")


def flag_unusual_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every listener for signs of account sharing or automation."""
    return score_accounts(Inputs(spark, data_dir)["staging_events"])
