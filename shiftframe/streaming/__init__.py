"""Structured Streaming jobs that keep derived tables current as rows arrive."""

from shiftframe.streaming.jobs import (
    read_store, stream_break_alerts, stream_corrections, stream_daily_totals, stream_open_items, stream_today_status,
    stream_validate,
)
from shiftframe.streaming.live import stream_live_clock
