"""Naive timestamp parsing that never goes through the session time zone.

Raw trip times are local wall-clock times without a zone. Parsing them with
``to_timestamp`` would route them through the session zone and move times that
fall into a daylight-saving gap. Instead the text is validated with one anchored
regular expression, brought into dashed form and cast without a zone, which gives NULL for
impossible dates such as 30 February.

Accepted layouts (``M``, ``d``, ``H``, ``m`` and ``s`` take one or two digits):

* ``yyyy-M-d H:m:s`` and ``yyyy-M-d H:m`` (dashed)
* ``M/d/yyyy H:m:s`` and ``M/d/yyyy H:m`` (slashed)
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_D = "[0-9]{1,2}"
_CLOCK = f" {_D}:{_D}"
DASHED = f"^[0-9]{{4}}-{_D}-{_D}{_CLOCK}"
SLASHED = f"^{_D}/{_D}/[0-9]{{4}}{_CLOCK}"


def layout_kind(value: Column, slashed: bool = True, seconds_required: bool = False) -> Column:
    """1 for a dashed layout, 2 for a slashed one, NULL for text in no accepted layout."""
    tail = rf":{_D}\z" if seconds_required else rf"(?::{_D})?\z"
    kind = F.when(value.rlike(DASHED + tail), F.lit(1))
    if slashed:
        kind = kind.when(value.rlike(SLASHED + tail), F.lit(2))
    return kind


def parse_time(value: Column, kind: Column) -> Column:
    """The ``timestamp_ntz`` that a text says, given its :func:`layout_kind`; NULL for impossible dates and times."""
    dashed = F.when(kind == 2, F.regexp_replace(value, "^([0-9]+)/([0-9]+)/([0-9]+)", "$3-$1-$2")).otherwise(value)
    return F.when(kind.isNotNull(), dashed.try_cast("timestamp_ntz"))
