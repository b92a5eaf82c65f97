"""Structured Streaming jobs over the landing folder of daily feed files."""

from apron.streaming.feeds import feed_landing_stream, feed_merge_stream

__all__ = ["feed_landing_stream", "feed_merge_stream"]
