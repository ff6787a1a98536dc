"""Export response parsing against a plain-Python reading, on real tables and made-up edge cases."""

import base64

import duckdb
import pytest
from data_dirs import ODD
from payload_reference import audit, body_of

from ledgerline.sources import payloads as pl

SCHEMA = ("payload_id bigint, company_id string, dataset string, year int, month int, "
          "requested_at timestamp, inline_text string, file_base64 string, error string")


def _b64(raw: bytes) -> str:
    return base64.b64encode(raw).decode()


# Made-up responses covering each body rule.
EDGE_ROWS = [
    (1, "1", "billing", "inline and file: inline wins", "[{\"A\": \"1\"}]", _b64(b'[{"A": "2"}]'), None),
    (2, "1", "billing", "spaces beat the file", "   ", _b64(b'[{"A": "2"}]'), None),
    (3, "1", "billing", "bad utf-8 file", None, "Qf9C", None),
    (4, "1", "billing", "single quotes", "[{'a': 'x', 'b': 3}]", None, None),
    (5, "1", "billing", "truncated", "[{\"a\":", None, None),
    (6, "1", "billing", "object", "{\"a\": 1}", None, None),
    (7, "1", "billing", "empty array", "[]", None, None),
    (8, "1", "billing", "header only", "a;b", None, None),
    (9, "1", "billing", "quoted", "a ; b\r\n01;\"x;y\"\r\n\"q\"\"uote\";\"line\nbreak\"\r\n", None, None),
    (10, "1", "billing", "stray quote", "a;b\n1;5\" disk\n2;z\n", None, None),
    (11, "1", "billing", "blank lines", "a;b\n\n1;2\n\n\n3;4", None, None),
    (12, "1", "billing", "short and long rows", "a;b;c\n1\n1;2;3;4\n;;", None, None),
    (13, "1", "billing", "failed", None, None, "HTTP 500"),
    (14, "1", "billing", "nothing", None, None, None),
    (15, "1", "billing", "duplicate header", "a;a;b\n1;2;3", None, None),
    (16, "1", "billing", "empty fields", "a;b;c\n;x;", None, None),
    (17, "1", "billing", "escaped unicode", "[{\"a\": \"\\u00e9\", \"n\": null}]", None, None),
    (18, "1", "billing", "not objects", "[1, 2]", None, None),
    (19, "1", "billing", "padded json", "  \n [{\"a\": \"1\"}] \n", None, None),
]


def _edge_df(spark):
    rows = [(pid, cid, ds, 2025, 1, None, it, fb, err) for pid, cid, ds, _, it, fb, err in EDGE_ROWS]
    return spark.createDataFrame(rows, SCHEMA)


def _spark_view(spark, df):
    parsed = pl.parsed_responses(df)
    outcomes = {r.payload_id: (r.outcome, r.n_records) for r in parsed.select("payload_id", "outcome", "n_records").collect()}
    recs = {}
    for r in pl.payload_records(parsed).select("payload_id", "seq", "record").collect():
        recs.setdefault(r.payload_id, []).append((r.seq, dict(r.record)))
    return outcomes, {k: [m for _, m in sorted(v, key=lambda x: x[0])] for k, v in recs.items()}


def _compare(rows, outcomes, recs):
    bad = []
    for row in rows:
        oc, expected = audit(row)
        got_oc, got_n = outcomes[row["payload_id"]]
        got = recs.get(row["payload_id"], [])
        if oc != got_oc or got_n != (len(expected) if oc == "ok" else 0) or (oc == "ok" and got != expected):
            bad.append((row["payload_id"], oc, got_oc, expected[:2], got[:2]))
    return bad


def test_edge_cases_match_plain_reading(spark):
    outcomes, recs = _spark_view(spark, _edge_df(spark))
    rows = [dict(payload_id=pid, inline_text=it, file_base64=fb, error=err) for pid, _, _, _, it, fb, err in EDGE_ROWS]
    assert _compare(rows, outcomes, recs) == []


def test_edge_case_details(spark):
    outcomes, recs = _spark_view(spark, _edge_df(spark))
    assert recs[1] == [{"A": "1"}]
    assert outcomes[2] == ("empty", 0)
    assert outcomes[3] == ("empty", 0)
    assert recs[4] == [{"a": "x", "b": "3"}]
    assert outcomes[5] == ("malformed", 0)
    assert outcomes[6] == ("not_a_list", 0)
    assert outcomes[7] == ("empty", 0)
    assert outcomes[8] == ("empty", 0)
    assert recs[9] == [{"a": "01", "b": "x;y"}, {"a": 'q"uote', "b": "line\nbreak"}]
    assert recs[10] == [{"a": "1", "b": '5" disk'}, {"a": "2", "b": "z"}]
    assert recs[11] == [{"a": "1", "b": "2"}, {"a": "3", "b": "4"}]
    assert outcomes[13] == ("failed", 0)
    assert outcomes[14] == ("empty", 0)
    assert recs[15] == [{"a": "1", "b": "3"}]
    assert recs[16] == [{"a": None, "b": "x", "c": None}]
    assert recs[17] == [{"a": "é", "n": None}]
    assert outcomes[18] == ("malformed", 0)


def test_bad_utf8_file_is_replaced(spark):
    df = _edge_df(spark).filter("payload_id = 3")
    body = pl.unwrap_payloads(df).select("body").first()[0]
    assert body == "A\ufffdB" == body_of(None, "Qf9C")


@pytest.mark.parametrize("folder", [ODD], ids=["odd"])
def test_all_responses_match_plain_reading(spark, folder):
    path = f"{folder}/export_payloads.parquet"
    df = spark.read.parquet(path)
    outcomes, recs = _spark_view(spark, df)
    rows = duckdb.sql(f"select payload_id, inline_text, file_base64, error from '{path}'").fetchall()
    rows = [dict(payload_id=a, inline_text=b, file_base64=c, error=d) for a, b, c, d in rows]
    assert _compare(rows, outcomes, recs) == []


def test_audit_totals_add_up(spark):
    df = spark.read.parquet(f"{ODD}/export_payloads.parquet")
    audit_df = pl.ingest_audit(df)
    totals = pl.ingest_audit_totals(audit_df)
    per_company = {r.company_id: r for r in totals.filter("dataset is null").collect()}
    by_dataset = totals.filter("dataset is not null").groupBy("company_id").sum("n_responses", "n_records").collect()
    for r in by_dataset:
        assert per_company[r.company_id].n_responses == r["sum(n_responses)"]
        assert per_company[r.company_id].n_records == r["sum(n_records)"]
    assert sum(r.n_responses for r in per_company.values()) == df.count()


def _records(spark, kind, *bodies):
    """Parsed records of made-up response bodies, in order."""
    rows = [(i, "1", "billing", 2025, 1, None, b, None, None) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, SCHEMA)
    return [(r.payload_id, r.record) for r in kind(df).orderBy("payload_id", "seq").collect()]


def test_csv_quotes_line_ends_and_long_fields(spark):
    long = "x" * 200_000
    got = _records(spark, pl.parse_csv_payloads,
                   'A;B\nPlano A;10\nProduto "B";20',
                   'A;B\r\nx\ry;1',
                   f'A;B\n"{long}";2',
                   'A;B\n"one;""two""\nthree";3')
    assert got == [(0, {"A": "Plano A", "B": "10"}), (0, {"A": 'Produto "B"', "B": "20"}), (1, {"A": "x\ry", "B": "1"}),
                   (2, {"A": long, "B": "2"}), (3, {"A": 'one;"two"\nthree', "B": "3"})]


def test_text_after_a_json_array_makes_it_invalid(spark):
    assert _records(spark, pl.parse_json_payloads, '[{"a":"1"}][{"a":"2"}]', '[{"a":"3"}]') == [(1, {"a": "3"})]
