"""Instants read from text as people and programs write them."""

from __future__ import annotations

import re
from datetime import datetime, timezone, tzinfo
from zoneinfo import ZoneInfo

# Layouts without their zone: ISO 8601, mail (RFC 5322) and the Unix date command.
LAYOUTS = (
    "%Y-%m-%d",
    "%Y-%m-%d %H:%M",
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%d %H:%M:%S.%f",
    "%a, %d %b %Y %H:%M:%S",
    "%a %b %d %H:%M:%S %Y",
)
# An offset at the end, or a zone's letters at the end or before a final year.
_ZONE = re.compile(r"\s*(?P<offset>[+-]\d\d:?\d\d)$|\s*(?P<name>(?<![A-Za-z])[A-Z]{1,5})(?P<year>\s\d{4})?$", re.ASCII)


def _zone_called(name: str, year: int, zone: str) -> tzinfo:
    """The fixed offset that ``name`` stands for: UTC, or ``zone`` in one half of the year."""
    if name in ("Z", "UTC", "GMT"):
        return timezone.utc
    for month in range(1, 13):
        then = datetime(year, month, 1, tzinfo=ZoneInfo(zone))
        if then.tzname() == name:
            return timezone(then.utcoffset())
    raise ValueError(f"{name} is neither UTC nor a name of {zone}")


def parse_time(text: str, zone: str = "UTC") -> datetime:
    """The instant that ``text`` names; a ValueError where it names none.

    Read are ``2021-09-22T14:21:43-04:00``, ``2021-09-22 14:21:43 -0400``,
    ``2021-09-22`` (midnight), ``Wed, 22 Sep 2021 14:21:43 -0400`` and
    ``Wed Sep 22 14:21:43 EDT 2021``.  Text without an offset is wall time in
    ``zone``; a zone's letters must be UTC or belong to ``zone``, because the
    same letters mean different zones in different countries.
    """
    plain = re.sub(r"(?<=\d)T(?=\d)", " ", " ".join(text.split()))
    found = _ZONE.search(plain)
    if found:
        plain = plain[: found.start()] + (found["year"] or "")
    for layout in LAYOUTS:
        try:
            wall = datetime.strptime(plain, layout)
        except ValueError:
            continue
        if found and found["offset"]:
            return wall.replace(tzinfo=datetime.strptime(found["offset"], "%z").tzinfo)
        return wall.replace(tzinfo=_zone_called(found["name"], wall.year, zone) if found else ZoneInfo(zone))
    raise ValueError(f"no time can be read from {text!r}")
