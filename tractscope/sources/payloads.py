"""Census API payloads: a JSON array of arrays of strings, header row first.

Spark's JSON file reader cannot read an array of arrays as rows, so the body is
parsed with ``from_json`` as ``array<array<string>>`` and exploded with its
position: position 0 is the header and names the cells of every later row.
Each payload is parsed inside the task that holds it, so the work spreads over
the payloads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractscope import schemas as S

_BODY_TYPE = "array<array<string>>"
#: A JSON string. Its possessive parts keep the search from stepping back, whatever the size of the body.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def parse_body(body: str | F.Column = "body") -> F.Column:
    """The body as ``array<array<string>>``; NULL unless it is a JSON array of arrays of strings or nulls.

    Spark reads the first JSON value of a text and ignores what follows, so the body is
    parsed as the first of two values of an array; with anything after it, the array
    doesn't have those two. Spark also reads other values as strings, so what is left of the
    body without its strings must hold no number, truth value or object.
    """
    c = F.col(body) if isinstance(body, str) else body
    values = F.from_json(F.concat(F.lit("["), c, F.lit(",[]]")), f"array<{_BODY_TYPE}>", {"mode": "PERMISSIVE"})
    rows = F.get(values, F.lit(0))
    whole = (F.size(values) == 2) & (F.size(F.get(values, F.lit(1))) == 0)
    strings = ~F.regexp_like(F.regexp_replace(c, _STRING, ""), F.lit("[-0-9{tfNI]"))
    return F.when(whole & strings & ~F.exists(rows, lambda r: r.isNull()), rows)


def _problem(parsed: F.Column) -> F.Column:
    has_header = parsed.isNotNull() & (F.size(parsed) >= 1) & F.try_element_at(parsed, F.lit(1)).isNotNull()
    return (
        F.when(F.col("http_status") != 200, F.lit("http status"))
        .when(F.col("body").isNull() | ~F.coalesce(has_header, F.lit(False)), F.lit("not json"))
    )


def payload_checks(payloads: DataFrame) -> DataFrame:
    """Adds ``parsed`` (the body as arrays, NULL when unusable), ``usable`` and ``problem``.

    problem is 'http status' for a status other than 200, else 'not json' when the
    body is NULL, does not parse as an array of arrays of strings, or has no header row.
    """
    parsed = payloads.withColumn("parsed", F.when(F.col("http_status") == 200, parse_body()))
    return parsed.withColumn("problem", _problem(F.col("parsed"))).withColumn("usable", F.col("problem").isNull())


def payload_verdicts(payloads: DataFrame) -> DataFrame:
    """Request metadata with ``usable``, ``problem`` and the tract-row count; no body.

    The body is parsed inside the scan and dropped, so later steps that move
    rows (choosing each state's current payload) never carry the large bodies.
    """
    checked = payload_checks(payloads)
    return checked.select(
        "request_id", "state_fips", "requested_at", "http_status", "usable", "problem",
        F.when(F.col("usable"), (F.size("parsed") - 1).cast("long")).alias("data_rows"),
    )


def current_payload_flag(checked: DataFrame) -> DataFrame:
    """Adds ``is_current``: the usable payload with the latest request time of its state."""
    w = Window.partitionBy("state_fips").orderBy(
        F.col("usable").desc(), F.col("requested_at").desc(), F.col("request_id").desc()
    )
    return checked.withColumn("is_current", F.col("usable") & (F.row_number().over(w) == 1))


def current_payloads(payloads: DataFrame) -> DataFrame:
    """The payload rows (with their bodies) that are their state's current payload, parsed once."""
    chosen = current_payload_flag(payload_verdicts(payloads)).where(F.col("is_current")).select("request_id")
    return payloads.join(chosen, "request_id", "left_semi").withColumn("parsed", parse_body()).withColumn(
        "usable", F.lit(True)
    )


def payload_rows(checked: DataFrame, columns: Sequence[str] = S.PAYLOAD_COLUMNS, keep: Sequence[str] = ("request_id", "state_fips")) -> DataFrame:
    """One row per data row of each usable payload, cells named by the header.

    ``row_number`` is 1 for the first row after the header. A data row whose
    length differs from the header's fails the job rather than being truncated.
    """
    rows = checked.where(F.col("usable")).select(
        *keep,
        F.try_element_at(F.col("parsed"), F.lit(1)).alias("_header"),
        F.posexplode(F.col("parsed")).alias("_pos", "_row"),
    ).where(F.col("_pos") > 0)
    cells = F.map_from_arrays(F.col("_header"), F.col("_row"))
    return rows.select(
        *keep,
        F.col("_pos").cast("int").alias("row_number"),
        *[F.try_element_at(cells, F.lit(c)).alias(c) for c in columns],
    )
