"""Backfill song and artist ids for plays whose catalogue entries arrived late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from playmart.operators.joins import skew_join
from playmart.operators.rules import filter_valid_rows
from playmart.schema import BATCH_NO, SONGPLAYS, TITLED_SONGPLAYS, Field
from playmart.warehouse import Warehouse, materialize

# For backfilled rows, ``matched_in`` is the number of the song batch that supplied the match.
REMATCHED_SONGPLAYS = TITLED_SONGPLAYS.plus(BATCH_NO, Field("matched_in", "int"))


def get_late_catalogue_entries(
    catalogue: DataFrame, song_batches: DataFrame
) -> DataFrame:
    """Return valid, complete entries for titles missing from `catalogue`, with their first batch number."""
    entries = (
        filter_valid_rows(song_batches, SONGPLAYS)
        .dropna(subset=["title", "song_id", "artist_id"])
        .groupBy("title", "song_id", "artist_id")
        .agg(expr("min(batch_no) AS matched_in"))
    )
    return skew_join(
        entries,
        catalogue.select("title").distinct(),
        "title",
        "left_anti",
        spread_by="song_id",
    )


def rematch(
    warehouse: Warehouse, catalogue: DataFrame, song_batches: DataFrame
) -> None:
    """Replace each play with no title match in `catalogue` with one row per late-arriving entry.

    An upsert replaces all rows for a key, so other rows sharing the play's key are rewritten with
    their existing ids. Matched rows are not matched again, which makes the job idempotent.
    """
    late_entries = materialize(
        get_late_catalogue_entries(catalogue, song_batches)
    ).selectExpr("title AS awaited", "struct(song_id, artist_id, matched_in) AS entry")
    fact_table = warehouse.table(REMATCHED_SONGPLAYS)
    stored_plays = fact_table.read().to(StructType.fromDDL(fact_table.spec.ddl))
    plays = stored_plays.selectExpr("*", "if(song_id IS NULL, song, NULL) AS awaited")
    upsert_key = fact_table.spec.replace_on
    matchable_plays = skew_join(
        plays,
        late_entries.select("awaited").distinct(),
        "awaited",
        "left_semi",
        spread_by="start_time",
    )
    affected_plays = materialize(
        skew_join(
            plays,
            matchable_plays.select(*upsert_key).distinct(),
            upsert_key,
            "left_semi",
        )
    )
    column_updates = {
        name: expr(f"coalesce(entry.{name}, {name})")
        for name in ("song_id", "artist_id", "matched_in")
    }
    column_updates["songplay_id"] = expr("if(entry IS NULL, songplay_id, NULL)")
    joined_plays = skew_join(
        affected_plays, late_entries, "awaited", spread_by="start_time", fans_out=True
    )
    fact_table.amend(joined_plays.withColumns(column_updates))
