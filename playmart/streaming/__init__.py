"""Structured Streaming jobs that update warehouse tables as files arrive.

Events can arrive months late and must still be counted, so a watermark could never evict state.
State that grows over time is therefore stored in warehouse tables, and each micro-batch reads only
the affected time ranges. Every write records its micro-batch ID, which makes replays idempotent.
"""
