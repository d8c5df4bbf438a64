"""Sliding event-time frames.

A *tick* is an evaluation instant: a UTC epoch multiple of the slide. The
*frame* of tick ``t`` is ``[t - span, t)`` in event time, lower edge
inclusive, so a record stamped ``ts`` counts at exactly the ticks with
``ts < t <= ts + span``.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from math import gcd

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def _to_micros(seconds) -> int:
    value = Fraction(str(seconds)) * MICROS
    if value.denominator != 1 or value <= 0:
        raise ValueError(f"duration must be a positive whole number of microseconds: {seconds}")
    return int(value)


@dataclass(frozen=True)
class Frame:
    """Span ``T`` and slide of a sliding report, in seconds."""

    span_s: float = 15
    slide_s: float = 2

    @property
    def span_us(self) -> int:
        return _to_micros(self.span_s)

    @property
    def slide_us(self) -> int:
        return _to_micros(self.slide_s)

    def window(self, ts: Column | str) -> Column:
        """Spark window whose ``end`` is the tick.

        Window starts are aligned to ``-span mod slide`` so that ends fall on
        epoch multiples of the slide. When the slide exceeds the span, a
        tumbling window of one slide is used and ``in_frame`` trims it.
        """
        span, slide = self.span_us, self.slide_us
        if slide <= span:
            offset = (-span) % slide
            return F.window(ts, f"{span} microseconds", f"{slide} microseconds",
                            f"{offset} microseconds")
        return F.window(ts, f"{slide} microseconds")

    def in_frame(self, ts: Column | str, tick: Column | str) -> Column:
        """True when ``ts`` lies in the frame of ``tick``."""
        ts = F.col(ts) if isinstance(ts, str) else ts
        tick = F.col(tick) if isinstance(tick, str) else tick
        return (F.unix_micros(ts) >= F.unix_micros(tick) - F.lit(self.span_us)) & (ts < tick)

    def needs_trim(self) -> bool:
        return self.slide_us > self.span_us

    @property
    def pane_us(self) -> int:
        """Width of the panes every frame is a union of: gcd(span, slide)."""
        return gcd(self.span_us, self.slide_us)

    def bucket_us(self, target_s: int = 3600) -> int:
        """A multiple of the slide near ``target_s``, used to spread ticks over tasks."""
        slide = self.slide_us
        return max(1, round(target_s * MICROS / slide)) * slide


def tick_of_window(window: Column | str = "window") -> Column:
    """The tick of a frame window (its exclusive end)."""
    window = F.col(window) if isinstance(window, str) else window
    return window.getField("end")


def truncate(ts: Column | str, seconds: int) -> Column:
    """``ts`` truncated to a multiple of ``seconds`` since the epoch, in UTC."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    step = F.lit(_to_micros(seconds))
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / step) * step)
