"""Raw export responses: choosing the body, parsing JSON or ``;`` text, and auditing outcomes.

Each response row carries an inline text body or a base64 file.  The body is the inline text when
it is non-empty (even if only spaces), else the decoded file read as UTF-8 with invalid bytes
replaced by U+FFFD; then it is trimmed of white space.  A body starting with ``[`` is a JSON array
of records (single-quoted strings accepted); one starting with ``{`` is a single object, which
holds no records; anything else is ``;``-separated text whose first line is the header.

Everything is a per-row Spark expression -- ``from_json``, ``regexp_extract_all``, higher-order
array functions -- so responses are parsed in parallel where they are stored, and one response's
records are exploded into rows with ``posexplode``: the record position becomes ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import strip_ws

JSON_RECORDS = "array<map<string,string>>"
JSON_OBJECT = "map<string,string>"

# One record of ';' text: a run of wholly quoted fields (which may hold ';', quotes doubled and line
# breaks), unquoted text, or stray quotes, up to an unquoted line break.  Blank lines match nothing.
# The loops are possessive, so a field of any length is matched without recursion.
CSV_RECORD_PATTERN = r'(?:(?<![^;\r\n])"[^"]*+(?:""[^"]*+)*+"(?=[;\r\n]|\z)|[^"\r\n]++|\r(?!\n)|")++'
# One field of a record: a wholly quoted field, or anything up to the next ';'.
CSV_FIELD_PATTERN = r'(?<=^|;)("[^"]*+(?:""[^"]*+)*+"(?=;|\z)|[^;]*(?=;|\z))'
# A field enclosed in double quotes from its first to its last character.
QUOTED_FIELD_PATTERN = r'\A"[^"]*+(?:""[^"]*+)*+"\z'

FAILED, EMPTY, JSON, CSV = "failed", "empty", "json", "csv"
OK, MALFORMED, NOT_A_LIST = "ok", "malformed", "not_a_list"


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body`` (a function of one column).

    Spark SQL has no let-binding, and a filter pushed below a projection inlines every reference
    to a projected expression.  Binding the expensive body parse to a lambda variable keeps it to
    one evaluation per response however often later expressions refer to it.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def response_body(inline: str = "inline_text", file_b64: str = "file_base64") -> Column:
    """Inline text if non-empty, else the base64 file as UTF-8 (bad bytes replaced); trimmed."""
    decoded = F.nullif(F.make_valid_utf8(F.try_to_binary(F.col(file_b64), F.lit("base64")).cast("string")), F.lit(""))
    raw = F.when(F.length(F.col(inline)) > 0, F.col(inline)).otherwise(decoded)
    return strip_ws(raw)


def _kind(b: Column) -> Column:
    return (F.when(F.col("error").isNotNull(), F.lit(FAILED))
            .when(b.isNull() | (b == ""), F.lit(EMPTY))
            .when(b.startswith("[") | b.startswith("{"), F.lit(JSON))
            .otherwise(F.lit(CSV)))


_PARTS = ("body", "kind", "json", "lines", "is_object")


def _parts(s: Column) -> Column:
    b, kind = s["body"], s["kind"]
    # Read inside one more array: a body with anything after its own array isn't valid JSON.
    bodies = F.when((kind == JSON) & b.startswith("[") & b.endswith("]"),
                    F.from_json(F.concat(F.lit("["), b, F.lit("]")), f"array<{JSON_RECORDS}>"))
    json_array = let(bodies, lambda all_: F.when(F.size(all_) == 1, F.get(all_, F.lit(0))))
    lines = F.when(kind == CSV, F.regexp_extract_all(b, F.lit(CSV_RECORD_PATTERN), 0))
    is_object = F.when((kind == JSON) & b.startswith("{"), F.from_json(b, JSON_OBJECT).isNotNull())
    return F.struct(b.alias("body"), kind.alias("kind"), json_array.alias("json"), lines.alias("lines"),
                    is_object.alias("is_object"))


def _with_data(s: Column) -> Column:
    lines = s["lines"]
    data = F.filter(F.slice(lines, 2, F.greatest(F.size(lines), F.lit(1))), lambda ln: strip_ws(ln) != "")
    return F.struct(*[s[c].alias(c) for c in _PARTS], data.alias("data"))


def _with_outcome(s: Column) -> Column:
    kind = s["kind"]
    n = F.when(kind == JSON, F.size(s["json"])).when(kind == CSV, F.size(s["data"]))
    outcome = (F.when(kind == FAILED, F.lit(FAILED))
               .when(kind == EMPTY, F.lit(EMPTY))
               .when(s["is_object"], F.lit(NOT_A_LIST))
               .when((kind == JSON) & s["json"].isNull(), F.lit(MALFORMED))
               .when(n == 0, F.lit(EMPTY))
               .otherwise(F.lit(OK)))
    n_records = F.when(outcome == OK, n).otherwise(F.lit(0)).cast("long")
    return F.struct(*[s[c].alias(c) for c in _PARTS + ("data",)], outcome.alias("outcome"),
                    n_records.alias("n_records"))


def parse_response() -> Column:
    """A struct per response: body, kind, parsed JSON array, split lines, non-blank data lines,
    outcome and record count -- each computed once.

    Kinds: failed, empty, json (starts with ``[`` or ``{``), csv.  Outcomes: failed, empty (no
    body, or no records), not_a_list (a single JSON object), malformed (no JSON array of objects),
    ok.
    """
    body = F.when(F.col("error").isNull(), response_body())
    classified = let(body, lambda b: F.struct(b.alias("body"), _kind(b).alias("kind")))
    return let(let(let(classified, _parts), _with_data), _with_outcome)


def unwrap_payloads(payloads: DataFrame) -> DataFrame:
    """Each response with its chosen body and kind: failed, empty, json or csv."""
    s = let(F.when(F.col("error").isNull(), response_body()),
            lambda b: F.struct(b.alias("body"), _kind(b).alias("kind")))
    return payloads.withColumn("_s", s).select(
        *payloads.columns, F.col("_s.body").alias("body"), F.col("_s.kind").alias("kind"))


def spread(payloads: DataFrame) -> DataFrame:
    """Spread responses evenly over tasks.

    One response body holds a whole month of a company's lines, so parsing costs far more than
    moving the row.  A stream's micro-batch has as many partitions as new files, a batch scan as many
    as file splits; either is dealt out over the session's shuffle partitions.
    """
    return payloads.repartition(int(payloads.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def parsed_responses(payloads: DataFrame) -> DataFrame:
    """Responses with ``parsed`` (see :func:`parse_response`), ``kind``, ``outcome`` and ``n_records``."""
    keep = [c for c in payloads.columns if c not in ("inline_text", "file_base64")]
    return spread(payloads).withColumn("parsed", parse_response()).select(
        *keep, "parsed", F.col("parsed.kind").alias("kind"), F.col("parsed.outcome").alias("outcome"),
        F.col("parsed.n_records").alias("n_records"))


def _first_key_wins(entries: Column, keys: Column | None = None) -> Column:
    """Map from key/value entries, keeping the first entry of each key.

    The entries and their key array are bound once (see :func:`let`), so the duplicate test is a
    plain array lookup per entry.  ``keys`` is the key array when the caller already has it.
    """
    def build(es: Column, ks: Column) -> Column:
        kept = F.filter(es, lambda e, i: e["key"].isNotNull() & (F.array_position(ks, e["key"]) == i + 1))
        return F.map_from_entries(kept)

    if keys is not None:
        return let(entries, lambda es: build(es, keys))
    return let(entries, lambda es: let(F.transform(es, lambda e: e["key"]), lambda ks: build(es, ks)))


def _csv_fields(line: Column) -> Column:
    """The fields of one record; wholly quoted fields lose their quotes and doubled quotes."""
    fields = F.regexp_extract_all(line, F.lit(CSV_FIELD_PATTERN), 1)
    return F.transform(fields, lambda f: F.when(
        f.rlike(QUOTED_FIELD_PATTERN),
        F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def _csv_record(line: Column, header: Column) -> Column:
    """One data line as a map from the (trimmed) header names; empty fields are null."""
    values = F.transform(_csv_fields(line), lambda v: F.nullif(v, F.lit("")))
    entries = F.zip_with(header, values, lambda k, v: F.struct(k.alias("key"), v.alias("value")))
    return _first_key_wins(entries, header)


def _record_maps(p: Column, kinds: tuple[str, ...]) -> Column:
    """All records of one parsed response as an array of string maps (null when unusable).

    JSON elements keep their keys as written; ``;`` lines are keyed by the response's trimmed
    header, which is split once per response and bound for all of its lines.
    """
    ok = p["outcome"] == OK
    json_maps = F.transform(p["json"], lambda m: _first_key_wins(F.map_entries(m)))
    header = F.transform(_csv_fields(F.element_at(p["lines"], 1)), lambda h: strip_ws(h))
    csv_maps = let(header, lambda hdr: F.transform(p["data"], lambda line: _csv_record(line, hdr)))
    maps = F.lit(None).cast("array<map<string,string>>")
    if CSV in kinds:
        maps = F.when(ok & (p["kind"] == CSV), csv_maps).otherwise(maps)
    if JSON in kinds:
        maps = F.when(ok & (p["kind"] == JSON), json_maps).otherwise(maps)
    return maps


def payload_records(parsed: DataFrame, kinds: tuple[str, ...] = (JSON, CSV), keep_empty: bool = False) -> DataFrame:
    """One row per record of each usable response of the given kinds.

    With ``keep_empty`` a response without records stays as one row with a null ``seq``.

    ``seq`` is the record's 1-based position and ``record`` maps each key to its text.  JSON and
    ``;`` records come out of one generator over one parse.  Responses are selected inside the
    exploded expression rather than by a filter, and the outer form of ``posexplode`` is used (its
    empty rows are dropped after the generator), so the optimizer infers no filter that would
    repeat the parse below the generator.
    """
    keep = [c for c in parsed.columns if c != "parsed"]
    rows = parsed.select(*keep, F.posexplode_outer(_record_maps(F.col("parsed"), kinds)).alias("_pos", "record"))
    return ((rows if keep_empty else rows.filter(F.col("_pos").isNotNull()))
            .select(*keep, (F.col("_pos") + 1).cast("long").alias("seq"), "record"))


def parse_json_payloads(payloads: DataFrame) -> DataFrame:
    """Records of JSON array bodies, keyed by each element's own field names."""
    return payload_records(parsed_responses(payloads), (JSON,)).select("payload_id", "seq", "record")


def parse_csv_payloads(payloads: DataFrame) -> DataFrame:
    """Records of ``;`` text bodies, keyed by the trimmed header; empty fields are null."""
    return payload_records(parsed_responses(payloads), (CSV,)).select("payload_id", "seq", "record")


def normalized_fields(record: Column) -> Column:
    """The record with keys trimmed and upper-cased, the first of colliding keys winning."""
    entries = F.transform(F.map_entries(record),
                          lambda e: F.struct(F.upper(strip_ws(e["key"])).alias("key"), e["value"].alias("value")))
    return _first_key_wins(entries)


def ingest_audit(payloads: DataFrame) -> DataFrame:
    """Outcome and record count of every response."""
    return parsed_responses(payloads).select("payload_id", "company_id", "dataset", "outcome", "n_records")


def ingest_audit_totals(audit: DataFrame) -> DataFrame:
    """Outcome counts per (company, dataset), plus a per-company row with a null dataset.

    One grouping-sets aggregation, partially aggregated like any other.
    """
    o = F.col("outcome")
    return (audit.rollup("company_id", "dataset")
            .agg(F.count(F.lit(1)).alias("n_responses"),
                 F.count_if(o == OK).alias("n_ok"),
                 F.count_if(o == FAILED).alias("n_failed"),
                 F.count_if(o.isin(EMPTY, MALFORMED, NOT_A_LIST)).alias("n_problem"),
                 F.sum(F.when(o == OK, F.col("n_records")).otherwise(F.lit(0))).cast("long").alias("n_records"))
            .filter(F.col("company_id").isNotNull()))
