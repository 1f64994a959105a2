"""Structured Streaming jobs that keep stored tables current as data arrives."""

from quarterline.streaming.filings import FilingStream
from quarterline.streaming.prices import PriceStream

__all__ = ["FilingStream", "PriceStream"]
