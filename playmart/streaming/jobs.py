"""Registry of the streaming jobs that consume delivered events."""

from __future__ import annotations

from playmart.sources.inputs import Inputs
from playmart.streaming import activity, engagement, ingest
from playmart.streaming.runner import StreamJob
from playmart.warehouse import Warehouse

_EVENT_JOBS = {
    "current_users": ingest.current_users,
    "distinct_plays": ingest.distinct_plays,
    "hourly_activity": activity.hourly_activity,
    "user_visits": engagement.user_visits,
    "rated_plays": engagement.rated_plays,
}
_EVENT_AND_CATALOGUE_JOBS = {
    "songplays": ingest.upsert_songplays,
    "trending_songs": activity.trending_songs,
}

STREAM_NAMES = sorted(_EVENT_JOBS | _EVENT_AND_CATALOGUE_JOBS)


def build_stream_job(name: str, warehouse: Warehouse, inputs: Inputs) -> StreamJob:
    """Build the streaming job `name`, which reads ``event_batches`` from `inputs` and writes to `warehouse`."""
    events = inputs.stream("event_batches")
    if name in _EVENT_JOBS:
        return _EVENT_JOBS[name](warehouse, events)
    return _EVENT_AND_CATALOGUE_JOBS[name](warehouse, events, inputs["staging_songs"])
