"""Column expressions for slash-delimited packet log lines.

Three layouts exist:

* wire: ``ts/protocol/port/src_ip/dst_ip/data_size``
* labelled: the wire order with ``timestamp:``, ``src_ip:``, ``dest_ip:`` and
  ``data_size:`` prefixes on fields 1, 4, 5 and 6
* stored: the wire layout without the leading ``ts``

Fields after the last one a layout uses are ignored. Every check is a
built-in expression (no Python per row), and failures give NULL through the
``try_`` forms rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss with an optional 1-6 digit fraction, nothing around it.
TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?\z"
DIGITS_PATTERN = r"^[0-9]+\z"
# Everything up to and including the first ':' of a labelled field.
LABEL_PATTERN = r"^[^:]*:"

WIRE_FIELDS = ("ts", "protocol", "port", "src_ip", "dst_ip", "data_size")
STORED_FIELDS = ("protocol", "port", "src_ip", "dst_ip", "data_size")
LABELLED_POSITIONS = (0, 3, 4, 5)


def split_fields(line: Column) -> Column:
    """All '/'-separated fields, keeping empty ones (an empty line has one field)."""
    return F.split(line, "/", -1)


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based), NULL past the end."""
    return F.get(fields, F.lit(i))


def strip_label(value: Column) -> Column:
    """Drop a ``name:`` label; a value without ':' is unchanged."""
    return F.regexp_replace(value, LABEL_PATTERN, "")


def parse_utc_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.f{1,6}]`` as UTC; NULL when malformed or not a real time.

    The shape is checked by pattern; the text is then cast with an explicit
    ``Z`` (UTC) designator, so the result does not depend on the session
    time zone, and impossible dates such as Feb 30 give NULL.
    """
    return F.when(text.rlike(TS_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def parse_unsigned(text: Column, type_name: str) -> Column:
    """ASCII digits only, within ``type_name``; otherwise NULL."""
    return F.when(text.rlike(DIGITS_PATTERN), text.try_cast(type_name))


def format_utc_timestamp(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC, the fraction left out when it is zero.

    Expects the session time zone to be UTC (see ``flowstats.session``).
    """
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), F.coalesce(fraction, F.lit("")))


def parsed_columns(fields: Column, layout: str) -> dict[str, Column]:
    """Typed fields and the first failing check (``reason``) of one line, given its ``split_fields``.

    ``reason`` is NULL for an accepted line, else ``too_few_fields``,
    ``bad_timestamp`` or ``bad_size``, checked in that order. A port that is
    not a number is NULL, not a reason.
    """
    names = STORED_FIELDS if layout == "stored" else WIRE_FIELDS
    raw = {name: field(fields, i) for i, name in enumerate(names)}
    if layout == "labelled":
        for i in LABELLED_POSITIONS:
            raw[names[i]] = strip_label(raw[names[i]])
    elif layout not in ("wire", "stored"):
        raise ValueError(f"unknown layout {layout!r}")
    out: dict[str, Column] = {}
    if "ts" in raw:
        out["ts"] = parse_utc_timestamp(raw["ts"])
    out["protocol"] = raw["protocol"]
    out["port"] = parse_unsigned(raw["port"], "int")
    out["src_ip"] = raw["src_ip"]
    out["dst_ip"] = raw["dst_ip"]
    out["data_size"] = parse_unsigned(raw["data_size"], "bigint")
    reason = F.when(F.size(fields) < len(names), F.lit("too_few_fields"))
    if "ts" in out:
        reason = reason.when(out["ts"].isNull(), F.lit("bad_timestamp"))
    reason = reason.when(out["data_size"].isNull(), F.lit("bad_size"))
    out["reason"] = reason
    return out


def wire_line(ts: Column, protocol: Column, port: Column, src_ip: Column,
              dst_ip: Column, data_size: Column) -> Column:
    """A wire-layout line from typed fields (integers in plain decimal)."""
    return F.concat_ws("/", format_utc_timestamp(ts), protocol, port.cast("string"),
                       src_ip, dst_ip, data_size.cast("string"))
