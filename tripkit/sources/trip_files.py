"""Landed CSV trip exports, one row per text line, parsed with Spark expressions.

A landed file arrives as rows ``(source_file, line_no, line, landed_at)``.
Line 1 of a file is its header and names the eight trip columns, in any
order.  Parsing per data line:

* a final carriage return is dropped;
* an empty line gives no row (and is not malformed);
* fields are split on commas, and a field wrapped in double quotes loses them;
* an empty field is null;
* the line is malformed when its field count differs from the header's, or a
  non-empty field fails its type: integers are an optional minus and digits
  (within range), doubles a decimal number or ``NaN``, and the timestamp a
  real calendar date and time written ``yyyy-MM-dd HH:mm:ss``.  No value
  range is checked here - that is the validity rules' job.

Everything is a JVM-side column expression (split, regex, ``try_cast``,
``try_make_timestamp_ntz``); the only shuffle is the join of each data line
with its file's header, and the header table - one short row per file - is
broadcast behind a row-count check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripkit.functions.rules import is_valid, names_where
from tripkit.sources.workspace import checkpoint_root
from tripkit.sources.schemas import TRIP_FIELDS

INT_PATTERN = r"^-?[0-9]+\z"
DOUBLE_PATTERN = r"^(-?([0-9]+(\.[0-9]*)?|\.[0-9]+)|NaN)\z"
TIMESTAMP_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"

# Largest header table broadcast to the line scan: one row per file of about
# 150 bytes, so 100,000 files stay near 15 MB.  Beyond it the join shuffles
# and adaptive execution splits a hot file's lines across tasks.
MAX_BROADCAST_FILES = 100_000


def _strip_cr(c: Column) -> Column:
    return F.when(c.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(c)


# A field wrapped in double quotes, between commas or line ends; the quotes are dropped.
QUOTED_FIELD = r'(^|,)"([^",]*)"(?=,|$)'


def _fields(c: Column) -> Column:
    """Split a line on commas after removing the quotes around whole fields."""
    return F.split(F.regexp_replace(c, QUOTED_FIELD, "$1$2"), ",", -1)


# Positions of year, month, day, hour, minute, second in yyyy-MM-dd HH:mm:ss.
_TS_PARTS = ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))


def _parse_timestamp(s: Column) -> Column:
    """A real calendar timestamp, or null; the pattern check runs once and the
    parts are read at fixed positions."""
    parts = [F.substring(s, pos, n).try_cast("int") for pos, n in _TS_PARTS]
    return F.when(s.rlike(TIMESTAMP_PATTERN), F.try_make_timestamp_ntz(*parts))


def _typed(s: Column, data_type: str) -> Column:
    """The typed value of a non-empty field text, null when it does not parse."""
    if data_type in ("bigint", "int"):
        return F.when(s.rlike(INT_PATTERN), s.try_cast(data_type))
    if data_type == "double":
        return F.when(s.rlike(DOUBLE_PATTERN), s.try_cast("double"))
    return _parse_timestamp(s)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header names (line 1, carriage return and quotes
    removed) and whether they name the eight trip columns exactly once."""
    names = F.array(*[F.lit(f.name) for f in TRIP_FIELDS])
    h = F.col("header")
    ok = (F.size(h) == F.lit(len(TRIP_FIELDS))) & (
        F.size(F.array_intersect(h, names)) == F.lit(len(TRIP_FIELDS))
    )
    heads = lines.where(F.col("line_no") == 1).select(
        "source_file", _fields(_strip_cr(F.col("line"))).alias("header")
    )
    return heads.withColumn("header_ok", ok)


def _with_headers(lines: DataFrame, max_files: int) -> DataFrame:
    headers = file_headers(lines)
    if headers.count() <= max_files:
        headers = F.broadcast(headers)
    data = lines.where(F.col("line_no") > 1)
    return data.join(headers, "source_file", "left")


def _stage(df: DataFrame) -> DataFrame:
    """Materialise the current columns before the next projection.

    A one-row generator keeps the optimizer from inlining each computed
    column into every later expression that uses it, so per-field texts are
    computed once per line instead of once per reference.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def classify_lines(lines: DataFrame, max_broadcast_files: int = MAX_BROADCAST_FILES) -> DataFrame:
    """Every data line (line_no > 1) with its typed fields and a status.

    ``status`` is ``empty``, ``malformed`` or ``parsed``; ``problems`` lists
    what made a line malformed: ``header`` (the file's header does not name
    the eight trip columns exactly once, or is missing), ``field_count``, or
    the failing column names.
    """
    joined = _with_headers(lines, max_broadcast_files)
    text = _strip_cr(F.col("line"))
    split_lines = _stage(joined.select(
        "source_file", "line_no", "line", "landed_at",
        (text == F.lit("")).alias("_empty"), _fields(text).alias("_f"), F.col("header").alias("_h"),
        F.coalesce(F.col("header_ok"), F.lit(False)).alias("_header_ok"),
    ))
    texts = {}
    for field in TRIP_FIELDS:
        pos = F.array_position(F.col("_h"), F.lit(field.name))
        texts[f"_r_{field.name}"] = F.when(pos > 0, F.try_element_at(F.col("_f"), pos.cast("int")))
    count_ok = F.coalesce(F.size("_f") == F.size("_h"), F.lit(False))
    raw = _stage(split_lines.select(
        "source_file", "line_no", "line", "landed_at", "_empty", count_ok.alias("_count_ok"),
        "_header_ok",
        *[c.alias(n) for n, c in texts.items()],
    ))
    typed_cols = []
    for field in TRIP_FIELDS:
        r = F.col(f"_r_{field.name}")
        present = r.isNotNull() & (r != F.lit(""))
        typed_cols.append(F.when(present, _typed(r, field.dataType.simpleString())).alias(field.name))
        typed_cols.append(present.alias(f"_p_{field.name}"))
    typed = _stage(raw.select("source_file", "line_no", "line", "landed_at", "_empty", "_count_ok",
                              "_header_ok", *typed_cols))
    checks = [("header", ~F.col("_header_ok")), ("field_count", ~F.col("_count_ok"))]
    for field in TRIP_FIELDS:
        checks.append((field.name, F.col(f"_p_{field.name}") & F.col(field.name).isNull()))
    bad = checks[0][1]
    for _, c in checks[1:]:
        bad = bad | c
    status = (
        F.when(F.col("_empty"), F.lit("empty"))
        .when(bad, F.lit("malformed"))
        .otherwise(F.lit("parsed"))
    )
    return typed.select(
        "source_file", "line_no", "line", "landed_at",
        status.alias("status"),
        F.when(~F.col("_empty"), names_where(checks)).alias("problems"),
        *[F.col(f.name).cast(f.dataType.simpleString()).alias(f.name) for f in TRIP_FIELDS],
    )


def parsed_rows(classified: DataFrame) -> DataFrame:
    """Typed trip rows of the well-formed data lines, with source_file and line_no."""
    return classified.where(F.col("status") == "parsed").select(
        "source_file", "line_no", *[f.name for f in TRIP_FIELDS]
    )


def malformed_lines(classified: DataFrame) -> DataFrame:
    """The quarantine: malformed lines as landed, with what was wrong."""
    return classified.where(F.col("status") == "malformed").select(
        "source_file", "line_no", "line", "problems"
    )


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    return parsed_rows(classify_lines(lines))


def file_line_report(classified: DataFrame, valid: Column) -> DataFrame:
    """Per file: data, empty, malformed, parsed and valid line counts."""
    st = F.col("status")
    return classified.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count_if(st != "empty").alias("data_lines"),
        F.count_if(st == "empty").alias("empty_lines"),
        F.count_if(st == "malformed").alias("malformed_lines"),
        F.count_if(st == "parsed").alias("parsed_rows"),
        F.count_if((st == "parsed") & F.coalesce(valid, F.lit(False))).alias("valid_rows"),
    )


def reject_line_report(lines: DataFrame) -> DataFrame:
    """Line counts per landed file, including files holding only a header."""
    per_file = file_line_report(classify_lines(lines), is_valid())
    files = lines.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))
    out = files.join(per_file.drop("landed_at"), "source_file", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "source_file", "landed_at",
        *[F.coalesce(c, zero).alias(c) for c in
          ("data_lines", "empty_lines", "malformed_lines", "parsed_rows", "valid_rows")],
    )


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: line count and two order-sensitive content hashes.

    Each line's hash covers its line number and exact text, and the sums
    are taken over all lines, so the fingerprint is computed by partial
    aggregation without gathering a file's lines in one place.
    """
    h64 = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(20,0)")
    h32 = F.hash(F.col("line"), F.col("line_no")).cast("bigint")
    return lines.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(h64).alias("h64"),
        F.sum(h32).alias("h32"),
    )


FINGERPRINT = ("n_lines", "h64", "h32")


def verify_same_content(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep (source_file, duplicate_of) pairs whose lines are exactly equal.

    Only the lines of candidate files are joined, line by line, on line_no.
    The candidate list (one row per repeated file) is broadcast when it holds
    at most ``MAX_BROADCAST_FILES`` rows.
    """
    small = pairs.count() <= MAX_BROADCAST_FILES

    def side(df):
        return F.broadcast(df) if small else df

    cand = lines.join(side(pairs.select("source_file", "duplicate_of")), "source_file")
    orig = lines.select(
        F.col("source_file").alias("duplicate_of"),
        F.col("line_no"),
        F.col("line").alias("orig_line"),
    ).join(side(pairs.select("duplicate_of").distinct()), "duplicate_of")
    matched = cand.join(orig, ["duplicate_of", "line_no"], "left").groupBy(
        "source_file", "duplicate_of"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("line") == F.col("orig_line")).alias("same"),
    )
    return pairs.join(
        matched.where(F.col("n") == F.col("same")).select("source_file", "duplicate_of"),
        ["source_file", "duplicate_of"],
    )


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Files whose whole content repeats a file that landed earlier.

    Files ordered by (landed_at, source_file); a repeat points to the first
    file in that order with the same content.  Fingerprints find
    candidates; the line-by-line check confirms them exactly.
    """
    fp = file_fingerprints(lines)
    w = Window.partitionBy(*FINGERPRINT).orderBy("landed_at", "source_file")
    ranked = fp.withColumn("duplicate_of", F.first("source_file").over(w)).withColumn(
        "_rn", F.row_number().over(w)
    )
    # One row per candidate file: checkpointed (to the shared checkpoint
    # folder) so the line scan for fingerprints runs once, not per use.
    pairs = ranked.where(F.col("_rn") > 1).select("source_file", "landed_at", "duplicate_of")
    checkpoint_root(lines.sparkSession)
    pairs = pairs.checkpoint(eager=True)
    return verify_same_content(lines, pairs).select("source_file", "landed_at", "duplicate_of")


def _duck_typed(field: str, dt: str) -> str:
    s = f"s_{field}"
    if dt in ("bigint", "int"):
        typ = "BIGINT" if dt == "bigint" else "INTEGER"
        ok = f"regexp_full_match({s}, '-?[0-9]+') AND TRY_CAST({s} AS {typ}) IS NOT NULL"
        val = f"TRY_CAST({s} AS {typ})"
    elif dt == "double":
        ok = f"regexp_full_match({s}, '(-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)|NaN)')"
        val = f"TRY_CAST({s} AS DOUBLE)"
    else:
        ok = (
            f"regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"AND try_strptime({s}, '%Y-%m-%d %H:%M:%S') IS NOT NULL"
        )
        val = f"CAST(try_strptime({s}, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)"
    return ok, val


def _duck_parse_sql() -> str:
    unq = "list_transform(string_split(t, ','), lambda x: regexp_replace(x, '^\"(.*)\"$', '\\1'))"
    picks = ", ".join(
        f"CASE WHEN list_position(hdr, '{f.name}') > 0 THEN nullif(f[list_position(hdr, '{f.name}')], '') END AS s_{f.name}"
        for f in TRIP_FIELDS
    )
    oks, vals = [], []
    for f in TRIP_FIELDS:
        ok, val = _duck_typed(f.name, f.dataType.simpleString())
        oks.append(f"(s_{f.name} IS NULL OR ({ok}))")
        vals.append(f"{val} AS {f.name}")
    return f"""
WITH l AS (SELECT source_file, line_no, landed_at, regexp_replace(line, '\\r$', '') AS t FROM trip_lines),
h AS (SELECT source_file, {unq} AS hdr FROM l WHERE line_no = 1),
d AS (SELECT l.source_file, l.line_no, l.landed_at, l.t, {unq} AS f, h.hdr
      FROM l LEFT JOIN h USING (source_file) WHERE l.line_no > 1),
s AS (SELECT source_file, line_no, landed_at, t = '' AS is_empty,
             coalesce(len(f) = len(hdr), false) AS count_ok, {picks} FROM d),
c AS (SELECT *, CASE WHEN is_empty THEN 'empty'
                     WHEN count_ok AND {' AND '.join(oks)} THEN 'parsed' ELSE 'malformed' END AS status
      FROM s)
"""


_DUCK_PARSE_CTE = _duck_parse_sql()

PARSE_TRIP_LINES_SQL = (
    _DUCK_PARSE_CTE
    + "SELECT source_file, line_no, "
    + ", ".join(
        _duck_typed(f.name, f.dataType.simpleString())[1] + f" AS {f.name}" for f in TRIP_FIELDS
    )
    + " FROM c WHERE status = 'parsed'"
)

REJECT_LINE_REPORT_SQL = (
    _DUCK_PARSE_CTE
    + """, p AS (
  SELECT source_file, status,
         TRY_CAST(s_trip_distance AS DOUBLE) AS d, TRY_CAST(s_fare_amount AS DOUBLE) AS fa,
         TRY_CAST(s_passenger_count AS INTEGER) AS pc FROM c
)
SELECT f.source_file, f.landed_at,
       coalesce(count(*) FILTER (WHERE status <> 'empty'), 0) AS data_lines,
       coalesce(count(*) FILTER (WHERE status = 'empty'), 0) AS empty_lines,
       coalesce(count(*) FILTER (WHERE status = 'malformed'), 0) AS malformed_lines,
       coalesce(count(*) FILTER (WHERE status = 'parsed'), 0) AS parsed_rows,
       coalesce(count(*) FILTER (WHERE status = 'parsed' AND d > 0.1 AND d < 100 AND fa >= 2.5
                                 AND fa < 500 AND pc > 0), 0) AS valid_rows
FROM (SELECT source_file, max(landed_at) AS landed_at FROM trip_lines GROUP BY 1) f
LEFT JOIN p USING (source_file)
GROUP BY f.source_file, f.landed_at
"""
)

REDELIVERED_FILES_SQL = """
WITH c AS (
  SELECT source_file, max(landed_at) AS landed_at,
         string_agg(line, chr(10) ORDER BY line_no) AS content, count(*) AS n
  FROM trip_lines GROUP BY 1
), r AS (
  SELECT source_file, landed_at,
         first_value(source_file) OVER (PARTITION BY content, n ORDER BY landed_at, source_file) AS duplicate_of,
         row_number() OVER (PARTITION BY content, n ORDER BY landed_at, source_file) AS rn
  FROM c
)
SELECT source_file, landed_at, duplicate_of FROM r WHERE rn > 1
"""
