"""Audit log transforms: delivered files → one row per audit event, and views of it.

Audit files are JSON documents, each an envelope whose ``Records`` array holds
the events. They are read line by line, as Spark's JSON reader does: each
non-blank line is one document, parsed against the declared envelope schema. A
line that is not exactly one complete JSON object (a truncated file, two objects,
any line of a pretty-printed file) yields nothing; a wrongly typed field becomes
null while its event survives; keys match case-sensitively, so ``records``
yields nothing. Every transform here is narrow (no shuffle) except
:func:`dedup_events`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice import schemas
from sluice.functions.columns import event_time, json_object

RECORD_FIELDS = [f.name for f in schemas.AUDIT_RECORD.fields]
EVENT_COLUMNS = ["timestamp"] + RECORD_FIELDS
# Where each event came from: file, delivery time, line in the file, position in its array.
PROVENANCE = ["file_path", "delivered_at", "line_no", "record_no"]

LINE_BREAK = r"\r\n|\r|\n"


def body_lines(body: Column) -> Column:
    """The lines of a file's text, split as a line-oriented reader splits them."""
    return F.split(body, LINE_BREAK)


def file_lines(files: DataFrame) -> DataFrame:
    """One row per line of each delivered file: ``file_path, delivered_at, line_no, line``."""
    return files.select("file_path", "delivered_at",
                        F.posexplode(body_lines(F.col("body"))).alias("line_no", "line"))


def parse_envelope(text: Column) -> Column:
    """One JSON document parsed against the audit envelope schema; null unless it is one complete object."""
    return json_object(text, schemas.AUDIT_ENVELOPE)


def unnest_records(envelopes: DataFrame, envelope_col: str = "envelope", keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``Records`` (a null or empty array gives none), with the
    parsed event time first and the record's 23 fields lifted to top-level columns."""
    keep = keep or []
    exploded = envelopes.select(*keep, F.posexplode(F.col(f"{envelope_col}.Records")).alias("record_no", "record"))
    return exploded.select(event_time(F.col("record.eventTime")).alias("timestamp"), "record.*",
                           *keep, "record_no")


def events_from_files(files: DataFrame, multi_line: bool = False) -> DataFrame:
    """Audit events of delivered files (``file_path, delivered_at, body``), with provenance.

    ``multi_line=True`` reads each whole file as one document, which also accepts
    pretty-printed files.
    """
    if multi_line:
        docs = files.select("file_path", "delivered_at", F.lit(0).alias("line_no"),
                            parse_envelope(F.col("body")).alias("envelope"))
    else:
        docs = (file_lines(files)
                .where(F.trim(F.col("line")) != "")
                .select("file_path", "delivered_at", "line_no", parse_envelope(F.col("line")).alias("envelope")))
    return unnest_records(docs, keep=["file_path", "delivered_at", "line_no"]).select(*EVENT_COLUMNS, *PROVENANCE)


def events_table(events: DataFrame) -> DataFrame:
    """The stored event table: ``timestamp`` and the 23 record fields, nothing else."""
    return events.select(*EVENT_COLUMNS)


def dedup_events(events: DataFrame, columns: list[str] | None = None, where: Column | None = None) -> DataFrame:
    """Drop repeated events: one row per ``eventID``, the copy from the earliest delivered file.

    ``columns`` limits the output to those event columns, so only they travel
    through the shuffle (all columns when omitted). ``where`` keeps the events whose
    chosen copy fulfils it; copies that do not travel as a null.

    Redelivered files and an event repeated at the start of the next file carry
    the same ``eventID``. Among copies, the one delivered first wins, then the
    smaller file path, line and array position, so the choice is deterministic.
    An event without an id cannot be matched and is kept as it is. The min_by
    aggregate is combined map-side, so a heavily repeated id does not gather all
    its copies in one task.
    """
    order = F.struct("delivered_at", "file_path", "line_no", "record_no")
    own_key = F.concat_ws("\u0001", F.lit("\u0002"), "file_path", F.col("line_no").cast("string"),
                          F.col("record_no").cast("string"))
    key = F.coalesce(F.concat(F.lit("\u0003"), F.col("eventID")), own_key)
    keep = columns or events.columns
    event = F.struct(*keep) if where is None else F.when(where, F.struct(*keep))
    return (events.groupBy(key.alias("_event_key")).agg(F.min_by(event, order).alias("_e"))
            .where(F.col("_e").isNotNull()).select("_e.*"))


def file_yield(body: Column) -> Column:
    """Number of events a whole file yields: the sum over its non-blank lines."""
    counts = F.transform(
        F.filter(body_lines(body), lambda l: F.trim(l) != ""),
        lambda l: F.greatest(F.coalesce(F.size(parse_envelope(l).Records), F.lit(0)), F.lit(0)),
    )
    return F.aggregate(counts, F.lit(0).cast("long"), lambda acc, n: acc + n)


def empty_file_reason(body: Column) -> Column:
    """Why a file that yields no events yields none.

    ``empty_records``: one line, a JSON object whose ``Records`` is null or ``[]``;
    ``no_records_key``: one line, a JSON object without the exact key ``Records``;
    ``unreadable``: anything else (several lines, truncated text, not an object).
    """
    lines = F.filter(body_lines(body), lambda l: F.trim(l) != "")
    only = F.element_at(lines, 1)
    keys = F.json_object_keys(only)
    raw_records = F.get_json_object(only, "$.Records")
    one_object = (F.size(lines) == 1) & keys.isNotNull()
    has_key = F.array_contains(keys, "Records")
    empty = raw_records.isNull() | raw_records.rlike(r"^\[\s*\]$")
    return (F.when(one_object & has_key & empty, F.lit("empty_records"))
            .when(one_object & ~has_key, F.lit("no_records_key"))
            .otherwise(F.lit("unreadable")))
