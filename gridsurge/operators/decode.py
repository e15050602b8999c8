"""Record decoding: from raw broker records to validated, gridded events.

Every function is a DataFrame -> DataFrame transform that works the same on a
batch table and on a stream. The payload is parsed once per record; all fields
are read from that one parse within a single projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, SurgeParams
from ..functions import payload as P
from ..functions.grid import cell_key, grid_id
from ..functions.windows import tumbling
from ..sources.tables import ID_COLUMNS

DRIVER = "DRIVER"
REQUEST = "REQUEST"

# Optional fields a decode can add next to valid, lat and lon.
EXTRA_FIELDS = ("payload", "reason", "driver_id", "status", "payload_ts")


def decode(records: DataFrame, keep: Sequence[str] = ID_COLUMNS,
           extras: Sequence[str] = (), text_column: str | None = None) -> DataFrame:
    """Parse each record's value and read its coordinates.

    Output: the ``keep`` columns, then ``valid``, ``lat`` and ``lon`` (null when
    not valid), then any requested extras:

    * ``payload``: the value as UTF-8 text.
    * ``reason``: why the record is invalid (null when valid).
    * ``driver_id``: the payload's ``driver_id`` when it is a JSON integer.
    * ``status``: the payload's ``status`` when it is a JSON string, unchanged.
    * ``payload_ts``: the payload's ``timestamp`` when it is a JSON integer
      (epoch milliseconds) within the years 1 to 9999; other values count as none.

    Records carry the payload as ``value`` bytes, or as text in
    ``text_column`` (archived records, already decoded).
    """
    unknown = set(extras) - set(EXTRA_FIELDS)
    if unknown:
        raise ValueError(f"unknown extras: {sorted(unknown)}")
    keep = list(keep)
    if text_column is None:
        text = records.select(*keep, "value", P.payload_text("value").alias("_payload"))
    else:
        text = records.select(*keep, F.col(text_column).alias("_payload"))
        text = text.withColumn("value", F.col("_payload"))
    parsed = text.select(*keep, "value", "_payload", P.parse_payload("_payload").alias("_node"))
    node = F.col("_node")
    valid = node.isNotNull() & P.has_field(node, "lat") & P.has_field(node, "lon")
    cols = [
        *keep,
        valid.alias("valid"),
        F.when(valid, P.lenient_double(node, "lat")).alias("lat"),
        F.when(valid, P.lenient_double(node, "lon")).alias("lon"),
    ]
    for extra in extras:
        if extra == "payload":
            cols.append(F.col("_payload").alias("payload"))
        elif extra == "reason":
            cols.append(P.reject_reason(F.col("value"), F.col("_payload"), node).alias("reason"))
        elif extra == "driver_id":
            cols.append(P.json_integer(node, "driver_id").alias("driver_id"))
        elif extra == "status":
            cols.append(P.json_text(node, "status").alias("status"))
        elif extra == "payload_ts":
            cols.append(P.epoch_millis(node, "timestamp").alias("payload_ts"))
    return parsed.select(*cols)


def keep_rows(df: DataFrame, condition: str | F.Column, columns: Sequence[str]) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, with ``columns``.

    Written as a generator (``inline`` of a one-row array, or of null) rather
    than a filter: the optimizer pushes filters below projections, which would
    evaluate the payload parse once for the test and again for the output.
    The generator keeps the parse to once per record.
    """
    cond = F.col(condition) if isinstance(condition, str) else condition
    rows = F.when(cond, F.array(F.struct(*columns)))
    return df.select(F.inline(rows)).select(*columns)


def extract_coordinates(records: DataFrame) -> DataFrame:
    """Every record with its validity flag and coerced coordinates."""
    return decode(records, ID_COLUMNS)


def drop_malformed(records: DataFrame) -> DataFrame:
    """Only the records that parse as a JSON object with both coordinate keys."""
    return keep_rows(decode(records, ID_COLUMNS), "valid", ID_COLUMNS)


def malformed_quarantine(records: DataFrame) -> DataFrame:
    """Every record the job drops, with its decoded payload and the reason."""
    decoded = decode(records, ID_COLUMNS, extras=("payload", "reason"))
    return keep_rows(decoded, ~F.col("valid"), [*ID_COLUMNS, "payload", "reason"])


def with_grid(decoded: DataFrame, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Add ``grid_id`` to decoded valid rows."""
    return decoded.withColumn("grid_id", grid_id("lat", "lon", params.grid_decimals))


def assign_grid(records: DataFrame, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Valid records with their cell."""
    decoded = with_grid(decode(records, ID_COLUMNS), params)
    return keep_rows(decoded, "valid", [*ID_COLUMNS, "grid_id"])


def tumbling_window(records: DataFrame, params: SurgeParams = DEFAULT_PARAMS) -> DataFrame:
    """Valid records with their epoch-aligned arrival window."""
    valid = keep_rows(decode(records, ID_COLUMNS), "valid", ID_COLUMNS)
    w = tumbling("arrival_ts", params.window_seconds)
    return valid.select(*ID_COLUMNS, w.alias("_w")).select(
        *ID_COLUMNS, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"))


def tagged_events(records: DataFrame, event_type: str | F.Column, params: SurgeParams = DEFAULT_PARAMS,
                  lineage: bool = False, extras: Sequence[str] = (), text_column: str | None = None) -> DataFrame:
    """Every record as an event tagged with ``event_type``, plus its ``valid`` flag.

    Invalid records keep a null ``grid_id``, ``cell``, ``lat`` and ``lon``.
    ``cell`` is the numeric key of the grid cell (see ``functions.grid``);
    aggregations group on it and name the cell once per group. Aggregations
    count ``valid`` rows instead of filtering first: a filter below the
    projection would be pushed under it by the optimizer and parse each payload
    a second time.
    """
    keep = list(ID_COLUMNS) if lineage else ["arrival_ts"]
    tag = F.lit(event_type) if isinstance(event_type, str) else event_type
    if not isinstance(event_type, str):
        keep = list(dict.fromkeys(keep + ["topic"]))
    decoded = decode(records, keep, extras=extras, text_column=text_column)
    cols = [tag.alias("type"),
            F.when(F.col("valid"), grid_id("lat", "lon", params.grid_decimals)).alias("grid_id"),
            "lat", "lon", "arrival_ts"]
    if lineage:
        cols += ["topic", "topic_partition", "record_offset"]
    cols += list(extras)
    cols += [F.when(F.col("valid"), cell_key("lat", "lon", params.grid_decimals)).alias("cell"), "valid"]
    return decoded.select(*cols)


def events(records: DataFrame, event_type: str, params: SurgeParams = DEFAULT_PARAMS,
           lineage: bool = False, extras: Sequence[str] = ()) -> DataFrame:
    """Valid records as unified events tagged with ``event_type``.

    The tag comes from the topic the records were read from, never from the
    payload. Columns: type, grid_id, lat, lon, arrival_ts, then (with
    ``lineage``) topic, topic_partition and record_offset, then extras.
    """
    tagged = tagged_events(records, event_type, params, lineage, extras)
    return keep_rows(tagged, "valid", [c for c in tagged.columns if c not in ("valid", "cell")])


def driver_events(records: DataFrame, params: SurgeParams = DEFAULT_PARAMS, **kw) -> DataFrame:
    """Valid driver-topic records as DRIVER events."""
    return events(records, DRIVER, params, **kw)


def request_events(records: DataFrame, params: SurgeParams = DEFAULT_PARAMS, **kw) -> DataFrame:
    """Valid request-topic records as REQUEST events."""
    return events(records, REQUEST, params, **kw)


def union_events(drivers: DataFrame, requests: DataFrame) -> DataFrame:
    """Both event streams as one, duplicates kept (UNION ALL)."""
    return drivers.unionByName(requests)


def topic_tag(driver_topic: str, request_topic: str) -> F.Column:
    """DRIVER or REQUEST by the record's topic; null for any other topic."""
    topic = F.col("topic")
    return F.when(topic == driver_topic, F.lit(DRIVER)).when(topic == request_topic, F.lit(REQUEST))
