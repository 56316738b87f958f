"""Batch ingest of dropped CSV files: listing, quota, admission, parsing and validation.

Files arrive as rows of a landing table (path, tenant, size, content bytes).
Admission runs on the listing only (path, tenant, size), so no file content is
read before the quota and the tenant check have been applied; content is then
joined back for the admitted paths only. Parsing splits each file into lines
inside its own row (no shuffle) and maps fields to header names, never to
positions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitesense.functions.text import csv_fields, field_by_name, file_lines
from sitesense.functions.time import parse_event_time, valid_date_text, valid_time_text
from sitesense.operators.joins import fits_broadcast
from sitesense.operators.validate import canonical_rooms

SENSOR_COLUMNS = ["part_id", "ts_date", "ts_time", "room", "X", "Y", "Z"]
LISTING = ["path", "tenant", "size_bytes"]


def file_manifest(landing: DataFrame) -> DataFrame:
    """Every dropped file with folder, name, size and whether it is an ingest candidate."""
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    df = landing.select("path", folder.alias("folder"), name.alias("name"), "tenant", "size_bytes")
    candidate = F.col("name").endswith(".csv") & ~F.col("name").startswith("_") & ~F.col("name").startswith(".")
    return df.withColumn("candidate", candidate)


def known_candidates(landing: DataFrame, tenants: DataFrame) -> DataFrame:
    """Candidate files of configured tenants, with the tenant's quota."""
    cands = file_manifest(landing.select(*LISTING)).filter("candidate")
    return cands.join(F.broadcast(tenants.select("tenant", "max_files", "max_file_bytes")), ["tenant"])


def file_count_quota(candidates: DataFrame) -> DataFrame:
    """Rank candidates per drop folder by path; the first ``max_files`` are examined."""
    w = Window.partitionBy("folder").orderBy("path")
    ranked = candidates.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("examined", F.col("rank") <= F.col("max_files"))


def file_size_filter(candidates: DataFrame) -> DataFrame:
    """Candidates at or under their tenant's per-file byte limit (count quota not applied)."""
    return candidates.filter(F.col("size_bytes") <= F.col("max_file_bytes")).select("path", "tenant", "size_bytes")


def admission_log(candidates: DataFrame, logged_at: F.Column | None = None) -> DataFrame:
    """SUCCESS (examined and small enough), FAILED (examined, too large) or SKIPPED, with a text line."""
    ranked = file_count_quota(candidates)
    status = (
        F.when(~F.col("examined"), "SKIPPED")
        .when(F.col("size_bytes") <= F.col("max_file_bytes"), "SUCCESS")
        .otherwise("FAILED")
    )
    at = logged_at if logged_at is not None else F.current_timestamp()
    df = ranked.select("path", "folder", "tenant", status.alias("status"), "size_bytes", at.alias("logged_at"))
    line = F.concat(
        F.col("status"),
        F.lit(": "),
        F.date_format("logged_at", "yyyy-MM-dd-HH:mm:ss"),
        F.lit(" "),
        F.col("path"),
        F.lit(" "),
        F.col("size_bytes").cast("string"),
        F.lit(" bytes"),
    )
    return df.withColumn("line", line)


def admission_summary(log: DataFrame) -> DataFrame:
    """Per drop folder: candidates, success, failed, skipped and admitted bytes."""
    return log.groupBy("folder", "tenant").agg(
        F.count("*").alias("candidates"),
        F.count_if(F.col("status") == "SUCCESS").alias("success"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count_if(F.col("status") == "SKIPPED").alias("skipped"),
        F.coalesce(F.sum(F.when(F.col("status") == "SUCCESS", F.col("size_bytes"))), F.lit(0)).cast("long").alias("admitted_bytes"),
    )


def with_content(paths: DataFrame, landing: DataFrame) -> DataFrame:
    """The content of selected files; only the paths are broadcast or looked up, never the bytes."""
    chosen = F.broadcast(paths) if fits_broadcast(paths) else paths
    return landing.select("path", "content").join(chosen, ["path"])


def _after_first(lines: Column) -> Column:
    return F.slice(lines, F.lit(2), F.greatest(F.size(lines) - 1, F.lit(0)))


def split_lines(files: DataFrame) -> DataFrame:
    """One row per non-empty data line: ``source_path``, ``line_no`` (from 1), ``header``, ``fields``.

    The lines of a file are exploded from its own row, so numbering needs no
    shuffle; the header is parsed once per file.
    """
    lines = files.withColumn("_lines", file_lines(F.col("content"))).drop("content")
    lines = lines.withColumn("header", csv_fields(F.try_element_at("_lines", F.lit(1))))
    data = lines.select(
        *[c for c in lines.columns if c not in ("_lines",)],
        F.posexplode(_after_first(F.col("_lines"))).alias("_pos", "_line"),
    )
    return data.withColumn("line_no", (F.col("_pos") + 1).cast("long")).withColumn(
        "fields", csv_fields(F.col("_line"))
    ).drop("_pos")


def by_header(lines: DataFrame, names: list[str]) -> DataFrame:
    """Fields of each line under the given header names (null when the file lacks the column)."""
    return lines.select(
        "*", *[field_by_name(F.col("header"), F.col("fields"), n).alias(n) for n in names]
    )


def csv_scan(admitted: DataFrame, landing: DataFrame) -> DataFrame:
    """Parse admitted files into text fields aligned by header name."""
    lines = split_lines(with_content(admitted.select("path", "tenant"), landing).withColumnRenamed("path", "source_path"))
    return by_header(lines, SENSOR_COLUMNS)


def header_names(files: DataFrame) -> list[str]:
    """Distinct header names over all files, also those without data: sensor columns first, then others by name.

    The result is the set of column names, which is small whatever the data size.
    """
    header = csv_fields(F.try_element_at(file_lines(F.col("content")), F.lit(1)))
    seen = {r[0] for r in files.select(F.explode(header)).distinct().collect()}
    return [c for c in SENSOR_COLUMNS if c in seen] + sorted(seen - set(SENSOR_COLUMNS))


def union_by_name(candidates: DataFrame, landing: DataFrame) -> DataFrame:
    """All candidate files, aligned by header name, with every column seen in any header."""
    files = with_content(candidates.select("path", "tenant"), landing).withColumnRenamed("path", "source_path")
    lines = split_lines(files)
    names = header_names(files)
    return by_header(lines, names).select("source_path", "line_no", *names)


_PART_ID = r"^-?[0-9]+\z"
_DIGIT = r"^[0-9]\z"


def validate_lines(scanned: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``reason`` (first failing check, null when the line is valid) and typed values."""
    df = canonical_rooms(scanned, lookup, raw="room", out="canonical")
    part_id = F.when(F.col("part_id").rlike(_PART_ID), F.col("part_id").try_cast("long"))
    time_ok = F.coalesce(valid_date_text(F.col("ts_date")) & valid_time_text(F.col("ts_time")), F.lit(False))
    has_room = F.col("room").isNotNull() & (F.col("room") != "")
    digits_ok = F.coalesce(F.col("X").rlike(_DIGIT) & F.col("Y").rlike(_DIGIT) & F.col("Z").rlike(_DIGIT), F.lit(False))
    place_ok = F.when(has_room, F.col("canonical").isNotNull()).otherwise(digits_ok)
    reason = (
        F.when(part_id.isNull(), "bad_part_id").when(~time_ok, "bad_time").when(~place_ok, "bad_place")
    )
    df = df.withColumn("reason", reason)
    event_ts = parse_event_time(F.col("ts_date"), F.col("ts_time"))
    return df.select(
        "*",
        part_id.alias("part_id_v"),
        event_ts.alias("event_ts"),
        F.when(has_room, F.col("canonical")).alias("room_v"),
        F.when(~has_room, F.col("X").try_cast("int")).alias("pos_x"),
        F.when(~has_room, F.col("Y").try_cast("int")).alias("pos_y"),
        F.when(~has_room, F.col("Z").try_cast("int")).alias("pos_z"),
    )


def csv_reject_rows(validated_lines: DataFrame) -> DataFrame:
    return validated_lines.filter(F.col("reason").isNotNull()).select("source_path", "line_no", "tenant", "reason")


def batch_rows(validated_lines: DataFrame) -> DataFrame:
    """Valid lines as typed batch-store rows."""
    ok = validated_lines.filter(F.col("reason").isNull())
    return ok.select(
        "tenant",
        "source_path",
        "line_no",
        F.col("part_id_v").alias("part_id"),
        "event_ts",
        F.to_date("event_ts").alias("event_date"),
        F.col("room_v").alias("room"),
        F.col("pos_x").alias("x"),
        F.col("pos_y").alias("y"),
        F.col("pos_z").alias("z"),
    )


def tenant_route(scanned: DataFrame, tenants: DataFrame, prefix: str = "batch_") -> DataFrame:
    """Parsed rows of configured tenants with their store; other tenants' rows go nowhere."""
    known = scanned.join(F.broadcast(tenants.select("tenant")), ["tenant"], "left_semi")
    return known.select("source_path", "line_no", "tenant", F.concat(F.lit(prefix), F.col("tenant")).alias("store"))


def unrouted_rows(scanned: DataFrame, tenants: DataFrame) -> DataFrame:
    """Number of parsed rows that ``tenant_route`` rejects, for each tenant without configuration."""
    unknown = scanned.join(F.broadcast(tenants.select("tenant")), ["tenant"], "left_anti")
    return unknown.groupBy("tenant").agg(F.count("*").alias("rows"))


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _greedy_pieces(sizes: pd.Series, header: pd.Series, limit: pd.Series) -> pd.Series:
    """Piece number of each line when lines are packed greedily, in order, under ``limit`` bytes."""
    out = []
    for lens, h, lim in zip(sizes, header, limit):
        piece, used, nums = 1, int(h), []
        for n in lens:
            n = int(n)
            if int(h) + n > lim:
                raise ValueError("a line is too long to fit in a piece with the header")
            if used + n > lim:
                piece, used = piece + 1, int(h)
            used += n
            nums.append(piece)
        out.append(nums)
    return pd.Series(out)


def split_oversize(candidates: DataFrame, landing: DataFrame) -> DataFrame:
    """Cut each oversize candidate file into consecutive pieces that fit its tenant's limit.

    Returns one row per data line with ``piece_no``, plus the header, ready to be
    written and summarised. Line sizes count one LF per line.
    """
    over = candidates.filter(F.col("size_bytes") > F.col("max_file_bytes")).select("path", "tenant", "max_file_bytes")
    files = with_content(over, landing).withColumnRenamed("path", "source_path")
    files = files.withColumn("_lines", file_lines(F.col("content"))).drop("content")
    files = files.select(
        "source_path",
        "tenant",
        "max_file_bytes",
        F.try_element_at("_lines", F.lit(1)).alias("header_line"),
        _after_first(F.col("_lines")).alias("_data"),
    )
    sizes = F.transform("_data", lambda s: F.octet_length(s) + 1)
    files = files.withColumn(
        "_piece", _greedy_pieces(sizes, F.octet_length("header_line") + 1, F.col("max_file_bytes"))
    )
    return files.select(
        "source_path",
        "tenant",
        "header_line",
        F.posexplode(F.arrays_zip(F.col("_data").alias("line"), F.col("_piece").alias("piece_no"))).alias("_pos", "_z"),
    ).select(
        "source_path",
        "tenant",
        "header_line",
        (F.col("_pos") + 1).cast("long").alias("line_no"),
        F.col("_z.line").alias("line"),
        F.col("_z.piece_no").alias("piece_no"),
    )


def piece_summary(piece_lines: DataFrame) -> DataFrame:
    """One row per piece: first and last line and the piece's bytes (header included)."""
    return piece_lines.groupBy("source_path", "piece_no").agg(
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        (F.sum(F.octet_length("line") + 1) + F.first(F.octet_length("header_line") + 1)).cast("long").alias("size_bytes"),
    )


def backfill_messages(lines: DataFrame, prefix: str = "backfill_") -> DataFrame:
    """Each data line as a JSON object of its header's columns (string values, null when short)."""
    # Of header columns with one name, the first counts.
    names = F.array_distinct("header")
    values = F.transform(names, lambda n: F.try_element_at(F.col("fields"), F.array_position(F.col("header"), n).cast("int")))
    value = F.to_json(F.map_from_arrays(names, values))
    return lines.select(
        F.concat(F.lit(prefix), F.col("tenant")).alias("topic"), "source_path", "line_no", value.alias("value")
    )
