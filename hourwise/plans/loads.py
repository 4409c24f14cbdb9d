"""Loading dropped files into the raw table, and keeping the raw table current.

Every load starts from the same parsed records (``sources.feed``); the variants differ
only in which records they keep and how they write:

* ``load_error_report`` -- dry run: every unparsable field and wrong field count; writes nothing.
* ``load_skip_bad_rows`` -- lenient: append records without unparsable fields.
* ``load_strict`` -- per file all or nothing: append only files whose records are all clean.
* ``full_refresh`` -- replace the table with every record (bad fields NULL).
* ``upsert_records`` -- merge clean records by record index, newest delivery winning.
* ``dedupe_raw`` -- one current row per record index.

Writes go through ``sources.tables``: an overwrite publishes a new committed version, so
readers never see a partly written table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourwise.functions import parsing as P
from hourwise.functions.temporal import as_timestamp_literal, utc_date
from hourwise.operators.joins import join_files, materialize
from hourwise.operators.monitoring import latest_per_key
from hourwise.operators.sketches import reduce_frequent
from hourwise.schema import RAW_FIELDS, RAW_RANGES, RAW_TABLE_SCHEMA
from hourwise.sources import feed
from hourwise.sources.tables import append_to_table, ensure_table, overwrite_table

RAW_NAMES = feed.RAW_NAMES
EXPECTED_FIELDS = len(RAW_FIELDS)
# The type of integers beyond 64 bits.
LONG_INTEGER = "decimal(38,0)"


def _raw_rows(records: DataFrame, loaded_at) -> DataFrame:
    return records.select(*RAW_NAMES, loaded_at.cast("timestamp").alias("loaded_at"))


# ---------------------------------------------------------------------------- dry run


def load_error_report(feed_lines: DataFrame) -> DataFrame:
    """One row per bad field and per record with a wrong field count; nothing is written."""
    rec = feed.parsed_records(feed_lines)
    bad = [
        F.when(
            feed.text_at(i).isNotNull() & F.col(name).isNull(),
            F.struct(F.lit(name).alias("column_name"), feed.text_at(i).alias("raw_value")),
        )
        for i, (name, _) in enumerate(RAW_FIELDS)
    ]
    fields = rec.where(F.col("bad_fields") > 0).select(
        "file_name", "line_no", F.explode(F.filter(F.array(*bad), lambda e: e.isNotNull())).alias("e")
    ).select("file_name", "line_no", "e.column_name", "e.raw_value", F.lit("unparsable").alias("reason"))
    counts = rec.where(F.col("field_count") != EXPECTED_FIELDS).select(
        "file_name", "line_no", F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("string").alias("raw_value"), F.lit("field_count").alias("reason"),
    )
    return fields.unionByName(counts)


# ------------------------------------------------------------------------------ loads


def skip_bad_rows(feed_lines: DataFrame, as_of) -> DataFrame:
    """Records without an unparsable field, stamped ``loaded_at = as_of`` (a wrong field
    count alone does not reject a record: short ones are padded, long ones truncated)."""
    rec = feed.parsed_records(feed_lines)
    return _raw_rows(rec.where(F.col("bad_fields") == 0), as_of_column(as_of))


def load_skip_bad_rows(feed_lines: DataFrame, raw_path: str, as_of) -> DataFrame:
    """Lenient load: create the raw table if missing, append the parsable records and
    return the appended rows."""
    rows = materialize(skip_bad_rows(feed_lines, as_of))
    ensure_table(rows.sparkSession, raw_path, RAW_TABLE_SCHEMA)
    append_to_table(rows, raw_path)
    return rows


def strict_file_status(feed_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per file: loaded (all records clean), records, error_records; plus the records."""
    rec = feed.parsed_records(feed_lines)
    files = feed_lines.select("file_name").distinct()
    stats = rec.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if((F.col("bad_fields") > 0) | (F.col("field_count") != EXPECTED_FIELDS)).alias("error_records"),
    )
    status = files.join(stats, "file_name", "left").select(
        "file_name",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("error_records", F.lit(0)).cast("long").alias("error_records"),
    ).select("file_name", (F.col("error_records") == 0).alias("loaded"), "records", "error_records")
    return status, rec


def load_strict(feed_lines: DataFrame, raw_path: str, as_of, errors_path: str | None = None) -> DataFrame:
    """Strict load: append each file whole if every record is clean, else nothing.

    Returns the per-file status.  Error rows of rejected files are written to
    ``errors_path`` when given.
    """
    status, rec = strict_file_status(feed_lines)
    status = materialize(status)
    clean = status.where("loaded").select("file_name")
    rows = _raw_rows(join_files(rec, clean, "left_semi"), as_of_column(as_of))
    ensure_table(feed_lines.sparkSession, raw_path, RAW_TABLE_SCHEMA)
    append_to_table(rows, raw_path)
    if errors_path:
        rejected = status.where(~F.col("loaded")).select("file_name")
        join_files(load_error_report(feed_lines), rejected, "left_semi").write.mode("append").parquet(errors_path)
    return status


def full_refresh(feed_lines: DataFrame, as_of) -> DataFrame:
    """The complete new raw table: every record (bad fields NULL), one load time."""
    return _raw_rows(feed.parsed_records(feed_lines), as_of_column(as_of))


def reload_full_refresh(feed_lines: DataFrame, raw_path: str, as_of) -> str:
    """Replace the raw table with every record of the files; returns the new version."""
    return overwrite_table(full_refresh(feed_lines, as_of), raw_path)


def as_of_column(as_of):
    return as_timestamp_literal(as_of)


# ------------------------------------------------------------------- extract and gate


def prepare_extract(feed_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-file summary and the headerless extract lines.

    Dates are also read as ``yyyy/MM/dd``, ``MM/dd/yyyy`` or ``yyyyMMdd``.  Summary per
    file: records, earliest and latest parsed date, records without one.  The extract
    holds one line per record with a parsed date: the 17 fields as received, the date
    printed ``yyyy-MM-dd``.
    """
    rec = feed.observe_parse(
        feed.typed_records(feed.record_fields(feed.split_feed(feed_lines)[1]), date_parser=P.parse_any_date)
    )
    summary = rec.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("dteday").alias("earliest_date"),
        F.max("dteday").alias("latest_date"),
        F.count_if(F.col("dteday").isNull()).alias("bad_dates"),
    )
    fields = [F.coalesce(F.try_element_at(F.col("fields"), F.lit(i + 1)), F.lit("")) for i in range(EXPECTED_FIELDS)]
    fields[1] = F.date_format(F.col("dteday"), "yyyy-MM-dd")
    extract = rec.where(F.col("dteday").isNotNull()).select(F.concat_ws(",", *fields).alias("value"))
    return summary, extract


def write_extract(extract: DataFrame, path: str) -> str:
    """Write the extract as headerless CSV text (one record per line) into the new folder ``path``."""
    extract.write.mode("errorifexists").text(path)
    return path


def validate_files(feed_lines: DataFrame) -> DataFrame:
    """Gate before loading: failing checks per file (missing header names, NULLs per
    column, out-of-range season, hour and weather codes).  Files with no rows pass."""
    headers, body = feed.split_feed(feed_lines)
    missing = (
        feed.header_names(headers)
        .select("file_name", F.size(F.array_except(F.array(*[F.lit(n) for n in RAW_NAMES]), F.col("names"))).alias("n"))
        .where(F.col("n") > 0)
        .select("file_name", F.lit("missing_columns").alias("check"), F.lit(None).cast("string").alias("column_name"),
                F.col("n").cast("long").alias("failures"))
    )
    rec = feed.observe_parse(feed.typed_records(feed.record_fields(body)))
    range_checks = {"season": "season_range", "hr": "hour_range", "weathersit": "weather_range"}
    aggs = [F.count_if(F.col(c).isNull()).alias(f"null__{c}") for c in RAW_NAMES]
    aggs += [
        F.count_if(~F.coalesce(F.col(c).between(lo, hi), F.lit(False))).alias(f"range__{c}")
        for c, (lo, hi) in RAW_RANGES.items()
    ]
    per_file = rec.groupBy("file_name").agg(*aggs)
    entries = [
        F.struct(F.lit("null_values").alias("check"), F.lit(c).alias("column_name"), F.col(f"null__{c}").alias("failures"))
        for c in RAW_NAMES
    ] + [
        F.struct(F.lit(range_checks[c]).alias("check"), F.lit(c).alias("column_name"), F.col(f"range__{c}").alias("failures"))
        for c in RAW_RANGES
    ]
    record_checks = per_file.select("file_name", F.inline(F.array(*entries))).where(F.col("failures") > 0)
    return missing.unionByName(record_checks)


def manifest_reconciliation(feed_files: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Declared against received record counts for every manifest entry."""
    _, body = feed.split_feed(feed_lines)
    received = (
        body.where(P.drop_trailing_cr(F.col("line")) != "")
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("received_records"))
    )
    out = feed_files.join(received, "file_name", "left").select(
        "file_name", "arrived_at", "declared_rows",
        F.coalesce("received_records", F.lit(0)).cast("long").alias("received_records"),
    )
    return out.withColumn("matches", F.col("declared_rows") == F.col("received_records"))


def values_text() -> Column:
    """The 16 columns beside ``instant`` as one text, the same for equal values only: NULL equals NULL, and -0.0 equals 0.0."""
    values = [F.when(F.col(n) == 0, 0.0).otherwise(F.col(n)) if isinstance(t, T.DoubleType) else F.col(n)
              for n, t in RAW_FIELDS if n != "instant"]
    return F.concat_ws(",", *[F.coalesce(v.cast("string"), F.lit("")) for v in values])


def load_reconciliation(feed_lines: DataFrame, raw: DataFrame) -> DataFrame:
    """Per dropped file, whether its clean records are in the raw table.

    A record is loaded the same if a raw row equals it in all 17 columns, NULL being equal to NULL; changed if its
    index is there but no such row; and missing otherwise.  The values beside the index are compared as one text, so
    each side is shuffled once.  Equal raw rows, and equal records of a file if their index is frequent, are counted
    before they travel, so neither a record that is sent again and again nor a frequent index fills one task.
    """
    clean = materialize(feed.parsed_records(feed_lines).where(
        (F.col("bad_fields") == 0) & (F.col("field_count") == EXPECTED_FIELDS) & F.col("instant").isNotNull()
    ).select("file_name", *RAW_NAMES))
    records = reduce_frequent(
        clean.select("file_name", "instant", values_text().alias("text"), F.lit(1).cast("long").alias("n")), "instant",
        lambda rows: rows.groupBy("file_name", "instant", "text").agg(F.sum("n").alias("n")))
    stored = raw.where(F.col("instant").isNotNull())
    # Spark takes texts for shorter than these are, and would broadcast too many of them.
    equal = stored.select("instant", values_text().alias("text")).distinct().withColumn("same", F.lit(True)).hint("merge")
    same = materialize(records.join(equal, ["instant", "text"], "left").select(
        "file_name", "instant", "n", F.coalesce("same", F.lit(False)).alias("same")))
    # Only records without an equal raw row have to be looked up by their index.
    others = same.where(~F.col("same")).groupBy("file_name", "instant").agg(F.sum("n").alias("n"))
    known = stored.select("instant").distinct().withColumn("known", F.lit(True))
    looked_up = others.join(known, "instant", "left").select("file_name", "n", F.when(F.col("known"), "changed").otherwise("missing").alias("state"))
    states = same.where("same").select("file_name", "n", F.lit("same").alias("state")).union(looked_up)
    every = feed_lines.select("file_name", F.lit(0).cast("long").alias("n"), F.lit(None).cast("string").alias("state")).distinct()
    count = lambda state: F.coalesce(F.sum(F.when(F.col("state") == state, F.col("n"))), F.lit(0)).cast("long")
    return states.union(every).groupBy("file_name").agg(
        F.sum("n").alias("clean_records"), count("same").alias("loaded_same"), count("changed").alias("loaded_changed"),
        count("missing").alias("missing_records"))


# --------------------------------------------------------------------- schema inference


def inferred_types(feed_lines: DataFrame) -> DataFrame:
    """``(column_name, inferred_type, non_null)`` per raw column, from the field texts.

    A column is ``int``, ``bigint`` or ``decimal(38,0)`` when every non-NULL text is an integer that
    fits, ``string`` when all are integers but some have more digits, else ``double`` when all are decimal numbers, else ``date`` when all are ISO dates,
    else ``string``.  Null tokens are ignored.  One aggregation over the records.
    """
    fields = feed.record_fields(feed.split_feed(feed_lines)[1])
    aggs = []
    for i in range(EXPECTED_FIELDS):
        t = feed.text_at(i)
        aggs += [
            F.count(t).alias(f"n{i}"),
            F.count_if(P.parse_integer(t, "bigint").isNotNull()).alias(f"int{i}"),
            F.count_if(P.parse_integer(t, "int").isNotNull()).alias(f"fits{i}"),
            F.count_if(P.parse_integer(t, LONG_INTEGER).isNotNull()).alias(f"long{i}"),
            F.count_if(t.rlike(P.INTEGER_PATTERN)).alias(f"digits{i}"),
            F.count_if(t.rlike(P.DOUBLE_PATTERN)).alias(f"double{i}"),
            F.count_if(P.parse_iso_date(t).isNotNull()).alias(f"date{i}"),
        ]
    m = fields.agg(*aggs)
    entries = []
    for i, name in enumerate(RAW_NAMES):
        n = F.col(f"n{i}")
        kind = (
            F.when(n == 0, "string")
            .when(F.col(f"fits{i}") == n, "int")
            .when(F.col(f"int{i}") == n, "bigint")
            .when(F.col(f"long{i}") == n, LONG_INTEGER)
            .when(F.col(f"digits{i}") == n, "string")
            .when(F.col(f"double{i}") == n, "double")
            .when(F.col(f"date{i}") == n, "date")
            .otherwise("string")
        )
        entries.append(F.struct(F.lit(name).alias("column_name"), kind.alias("inferred_type"), n.alias("non_null")))
    return m.select(F.inline(F.array(*entries)))


def read_with_inferred_types(feed_lines: DataFrame) -> DataFrame:
    """Records typed by :func:`inferred_types` (the small type table is fetched first,
    as any schema inference must before the typed plan can be built)."""
    types = {r.column_name: r.inferred_type for r in inferred_types(feed_lines).collect()}
    fields = feed.record_fields(feed.split_feed(feed_lines)[1])
    cols = []
    for i, name in enumerate(RAW_NAMES):
        t = feed.text_at(i)
        kind = types[name]
        if kind in ("int", "bigint", LONG_INTEGER):
            value = P.parse_integer(t, kind)
        elif kind == "double":
            value = P.parse_double(t)
        elif kind == "date":
            value = P.parse_iso_date(t)
        else:
            value = t
        cols.append(value.alias(name))
    return fields.select("file_name", "line_no", *cols)


# ----------------------------------------------------------------- keeping raw current


def delivery_order(columns: list[str]) -> list[Column]:
    """What decides between rows of one record: the greatest in this order stands."""
    first = ["loaded_at", "cnt", "registered", "casual"]
    return [F.col(c) for c in [*first, *(c for c in columns if c not in first and c != "instant")]]


def dedupe_raw(raw: DataFrame) -> DataFrame:
    """One row per record index: latest ``loaded_at`` (NULL earliest), then greatest
    ``cnt``, ``registered``, ``casual`` (NULL lowest).  Exact copies collapse; remaining
    ties are broken by the other columns in table order so the choice is repeatable."""
    return latest_per_key(raw.where(F.col("instant").isNotNull()), ["instant"], delivery_order(raw.columns))


def clean_records(feed_lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Fully clean records with ``loaded_at`` = their file's arrival time."""
    rec = feed.parsed_records(feed_lines).where(
        (F.col("bad_fields") == 0) & (F.col("field_count") == EXPECTED_FIELDS) & F.col("instant").isNotNull()
    )
    return join_files(rec, feed_files.select("file_name", "arrived_at"))


def upsert_records(raw: DataFrame, feed_lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """The merged raw table: raw rows whose record index has no clean record, unchanged,
    plus the newest clean record per index (greatest arrival, then file name, then line).

    Merging again with the same records changes nothing.
    """
    latest = latest_per_key(
        clean_records(feed_lines, feed_files).select(*RAW_NAMES, "arrived_at", "file_name", "line_no"),
        ["instant"],
        [F.col("arrived_at"), F.col("file_name"), F.col("line_no")],
    )
    incoming = latest.select(*RAW_NAMES, F.col("arrived_at").alias("loaded_at"))
    kept = raw.join(incoming.select("instant"), "instant", "left_anti")
    return kept.select(*RAW_TABLE_SCHEMA.fieldNames()).unionByName(incoming)


# ------------------------------------------------------------------ DuckDB statements


def _feed_sql(date_expr: str | None = None) -> str:
    """Common table expressions ``hdr``, ``body``, ``recs`` (typed records) over ``feed_lines``."""
    def clean(i):
        c = f"fields[{i + 1}]"
        c = f"""regexp_replace(regexp_replace({c}, '^[ \\t]+|[ \\t]+$', '', 'g'), '^"(.*)"$', '\\1')"""
        return f"case when {c} in ('', 'NULL', 'null', '\\N', 'N/A') then null else {c} end"

    def typed(i, name, dtype):
        t = f"t{i}"
        kind = dtype.simpleString()
        if name == "dteday":
            return date_expr.format(t=t) if date_expr else (
                f"case when regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"then try_strptime({t}, '%Y-%m-%d')::date end")
        if kind in ("int", "bigint", LONG_INTEGER):
            return (f"case when regexp_full_match({t}, '-?[0-9]+(\\.0*)?') "
                    f"then try_cast(regexp_extract({t}, '^(-?[0-9]+)', 1) as {kind}) end")
        return (f"case when regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
                f"then try_cast({t} as double) end")

    texts = ", ".join(f"{clean(i)} as t{i}" for i in range(EXPECTED_FIELDS))
    values = ", ".join(f"{typed(i, n, d)} as {n}" for i, (n, d) in enumerate(RAW_FIELDS))
    bad = " + ".join(f"(t{i} is not null and {n} is null)::int" for i, (n, _) in enumerate(RAW_FIELDS))
    return f"""
with hdr as (select file_name, min(line_no) as header_no from feed_lines group by file_name),
body as (select l.file_name, l.line_no, regexp_replace(l.line, '\\r$', '') as text
         from feed_lines l join hdr h on l.file_name = h.file_name where l.line_no > h.header_no),
split as (select file_name, line_no, string_split(text, ',') as fields from body where text <> ''),
texts as (select file_name, line_no, fields, cast(len(fields) as int) as field_count, {texts} from split),
typed as (select *, {values} from texts),
recs as (select *, cast({bad} as int) as bad_fields from typed),
heads as (select l.file_name, list_transform(string_split(regexp_replace(regexp_replace(l.line, '\\r$', ''), '^﻿', ''), ','),
                 lambda n: regexp_replace(n, '^[ \\t]+|[ \\t]+$', '', 'g')) as names
          from feed_lines l join hdr h on l.file_name = h.file_name and l.line_no = h.header_no),
required(column_name) as (values {", ".join(f"('{n}')" for n in RAW_NAMES)})
"""


_RAW_LIST = ", ".join(RAW_NAMES)
_FEED = _feed_sql()
_AS_OF_SQL = "timestamptz '2013-01-01 00:00:00+00'"

PARSE_FEED_LINES_SQL = _FEED + f"select file_name, line_no, {_RAW_LIST}, field_count, bad_fields from recs"

LOAD_ERROR_REPORT_SQL = _FEED + " union all ".join(
    [f"select file_name, line_no, '{n}' as column_name, t{i} as raw_value, 'unparsable' as reason from recs "
     f"where t{i} is not null and {n} is null" for i, (n, _) in enumerate(RAW_FIELDS)]
    + ["select file_name, line_no, null, null, 'field_count' from recs where field_count <> 17"]
)

LOAD_FILES_SKIP_BAD_ROWS_SQL = _FEED + f"select {_RAW_LIST}, {_AS_OF_SQL} as loaded_at from recs where bad_fields = 0"

RELOAD_RAW_FULL_REFRESH_SQL = _FEED + f"select {_RAW_LIST}, {_AS_OF_SQL} as loaded_at from recs"

LOAD_FILES_STRICT_SQL = _FEED + """
, stats as (select file_name, count(*) as records,
                   count(*) filter (where bad_fields > 0 or field_count <> 17) as error_records
            from recs group by file_name)
select f.file_name, coalesce(error_records, 0) = 0 as loaded, coalesce(records, 0) as records,
       coalesce(error_records, 0) as error_records
from (select distinct file_name from feed_lines) f left join stats using (file_name)
"""

MISSING_HEADER_COLUMNS_SQL = _FEED + """
select h.file_name, r.column_name from heads h, required r where not list_contains(h.names, r.column_name)
"""

MANIFEST_RECONCILIATION_SQL = _FEED + """
, got as (select file_name, count(*) as received_records from recs group by file_name)
select m.file_name, m.arrived_at, m.declared_rows, coalesce(g.received_records, 0) as received_records,
       m.declared_rows = coalesce(g.received_records, 0) as matches
from feed_files m left join got g using (file_name)
"""

LOAD_RECONCILIATION_SQL = _FEED + """
, clean as (select * from recs where bad_fields = 0 and field_count = 17 and instant is not null)
, judged as (
  select file_name, instant in (select instant from rental_hours) as known,
         exists (select 1 from rental_hours r where r.instant = clean.instant and """ + " and ".join(
    f"r.{n} is not distinct from clean.{n}" for n in RAW_NAMES) + """) as same from clean)
select f.file_name, count(j.file_name) as clean_records, count(*) filter (where same) as loaded_same,
       count(*) filter (where known and not same) as loaded_changed, count(*) filter (where not known) as missing_records
from (select distinct file_name from feed_lines) f left join judged j using (file_name) group by f.file_name
"""

VALIDATE_RAW_FILES_SQL = _FEED + """
, missing as (select h.file_name, count(*) as n from heads h, required r
              where not list_contains(h.names, r.column_name) group by h.file_name)
select file_name, 'missing_columns' as "check", null as column_name, n as failures from missing
""" + "".join(
    f"\nunion all select file_name, 'null_values', '{n}', count(*) filter (where {n} is null) from recs group by file_name "
    f"having count(*) filter (where {n} is null) > 0"
    for n in RAW_NAMES
) + "".join(
    f"\nunion all select file_name, '{check}', '{c}', count(*) filter (where not coalesce({c} between {lo} and {hi}, false)) "
    f"from recs group by file_name having count(*) filter (where not coalesce({c} between {lo} and {hi}, false)) > 0"
    for check, c, (lo, hi) in [("season_range", "season", RAW_RANGES["season"]), ("hour_range", "hr", RAW_RANGES["hr"]),
                               ("weather_range", "weathersit", RAW_RANGES["weathersit"])]
)

_ANY_DATE = (
    "coalesce(case when regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') then try_strptime({t}, '%Y-%m-%d')::date end, "
    "case when regexp_full_match({t}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') then try_strptime({t}, '%Y/%m/%d')::date end, "
    "case when regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') then try_strptime({t}, '%m/%d/%Y')::date end, "
    "case when regexp_full_match({t}, '[0-9]{{8}}') then try_strptime({t}, '%Y%m%d')::date end)"
)

PREPARE_LOAD_EXTRACT_SQL = _feed_sql(_ANY_DATE) + """
select file_name, count(*) as records, min(dteday) as earliest_date, max(dteday) as latest_date,
       count(*) filter (where dteday is null) as bad_dates
from recs group by file_name
"""

DEDUPE_RAW_HOURS_SQL = """
select * exclude (rn) from (
  select *, row_number() over (partition by instant order by loaded_at desc nulls last, cnt desc nulls last,
                               registered desc nulls last, casual desc nulls last, """ + ", ".join(
    f"{c} desc nulls last" for c in RAW_NAMES if c not in ("instant", "cnt", "registered", "casual")) + """) as rn
  from rental_hours where instant is not null) where rn = 1
"""

UPSERT_FEED_INTO_RAW_SQL = _FEED + f"""
, clean as (select r.*, m.arrived_at from recs r join feed_files m using (file_name)
            where bad_fields = 0 and field_count = 17 and instant is not null),
latest as (select * from clean qualify row_number() over (partition by instant
           order by arrived_at desc, file_name desc, line_no desc) = 1)
select {_RAW_LIST}, loaded_at from rental_hours where instant not in (select instant from latest)
union all
select {_RAW_LIST}, arrived_at as loaded_at from latest
"""


# ------------------------------------------------------------------ feed and load audits


def late_loads(raw: DataFrame, max_days: int = 1) -> DataFrame:
    """Per UTC load day: rows loaded, and rows loaded more than ``max_days`` days after the
    day they observe (late rows), with the largest delay in days."""
    day = utc_date(F.col("loaded_at"))
    delay = F.datediff(day, F.col("dteday"))
    return (
        raw.select(day.alias("load_day"), delay.alias("delay_days"))
        .groupBy("load_day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay_days") > max_days).alias("late_rows"),
            F.max("delay_days").alias("max_delay_days"),
        )
        .orderBy(F.asc_nulls_last("load_day"))
    )


def sender_feed_quality(feed_files: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Per sender: files received, files failing the gate, records, records with a bad
    field or a wrong field count, and bad fields."""
    failing = validate_files(feed_lines).select("file_name").distinct().withColumn("fails", F.lit(True))
    per_file = feed.parsed_records(feed_lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if((F.col("bad_fields") > 0) | (F.col("field_count") != EXPECTED_FIELDS)).alias("error_records"),
        F.sum("bad_fields").alias("bad_fields"),
    )
    return (
        feed_files.select("file_name", "sender")
        .join(failing, "file_name", "left")
        .join(per_file, "file_name", "left")
        .groupBy("sender")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count_if(F.coalesce("fails", F.lit(False))).alias("failing_files"),
            F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("records"),
            F.coalesce(F.sum("error_records"), F.lit(0)).cast("long").alias("error_records"),
            F.coalesce(F.sum("bad_fields"), F.lit(0)).cast("long").alias("bad_fields"),
        )
        .orderBy(F.asc_nulls_last("sender"))
    )


LATE_LOADS_SQL = """
select cast(loaded_at at time zone 'UTC' as date) as load_day, count(*) as rows,
       count(*) filter (where datediff('day', dteday, cast(loaded_at at time zone 'UTC' as date)) > 1) as late_rows,
       max(datediff('day', dteday, cast(loaded_at at time zone 'UTC' as date))) as max_delay_days
from rental_hours group by load_day order by load_day nulls last
"""

SENDER_FEED_QUALITY_SQL = VALIDATE_RAW_FILES_SQL.replace("select file_name, 'missing_columns' as \"check\"", ", gate as (select file_name, 'missing_columns' as \"check\"", 1) + """)
, per_file as (select file_name, count(*) as records,
                      count(*) filter (where bad_fields > 0 or field_count <> 17) as error_records,
                      sum(bad_fields) as bad_fields from recs group by file_name)
select m.sender, count(*) as files,
       count(*) filter (where m.file_name in (select file_name from gate)) as failing_files,
       cast(coalesce(sum(p.records), 0) as bigint) as records,
       cast(coalesce(sum(p.error_records), 0) as bigint) as error_records,
       cast(coalesce(sum(p.bad_fields), 0) as bigint) as bad_fields
from feed_files m left join per_file p using (file_name) group by m.sender order by m.sender nulls last
"""
