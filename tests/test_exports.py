"""Export bookkeeping and record conformance against plain-Python computations on the odd tables."""

import datetime as dt
import re
from decimal import Decimal

import duckdb
from data_dirs import ODD
from payload_reference import audit, body_of, strip

from ledgerline.plans import jobs

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _num(text):
    """Decimal-comma text read as a number with 4 places; unreadable, empty or null is 0."""
    if text is None:
        return Decimal(0)
    t = strip(text).replace(",", ".")
    if not NUMBER.fullmatch(t):
        return Decimal(0)
    return Decimal(t).quantize(Decimal("0.0001"), rounding="ROUND_HALF_UP")


def _responses():
    rows = duckdb.sql(f"select payload_id, company_id, dataset, year, month, requested_at, inline_text, "
                      f"file_base64, error from '{ODD}/export_payloads.parquet'").fetchall()
    out = []
    for pid, cid, ds, y, m, at, it, fb, err in rows:
        outcome, recs = audit(dict(inline_text=it, file_base64=fb, error=err))
        out.append(dict(payload_id=pid, company_id=cid, dataset=ds, year=y, month=m,
                        requested_at=at.astimezone(dt.timezone.utc).replace(tzinfo=None),
                        inline_text=it, file_base64=fb, error=err, outcome=outcome, records=recs))
    return out


def _field(rec, key):
    """First value whose key, trimmed and upper-cased, equals ``key``; None when absent."""
    for k, v in rec.items():
        if strip(k).upper() == key:
            return True, v
    return False, None


def test_unwrap_payloads(spark):
    got = {r.payload_id: (r.body, r.kind) for r in jobs.unwrap_payloads(spark, ODD).collect()}
    for r in _responses():
        body = None if r["error"] is not None else body_of(r["inline_text"], r["file_base64"])
        kind = ("failed" if r["error"] is not None else "empty" if not body
                else "json" if body[0] in "[{" else "csv")
        assert got[r["payload_id"]] == (body, kind), r["payload_id"]


def test_export_retry_list(spark):
    groups = {}
    for r in _responses():
        groups.setdefault((r["company_id"], r["dataset"], r["year"], r["month"]), []).append(r)
    expected = set()
    for key, rs in groups.items():
        last = max(rs, key=lambda r: (r["requested_at"], r["payload_id"]))
        if last["outcome"] != "ok":
            reason = "failed" if last["outcome"] == "failed" else "unusable"
            expected.add((*key, reason, last["payload_id"], last["requested_at"], len(rs)))
    got = {tuple(r) for r in jobs.export_retry_list(spark, ODD).collect()}
    assert got == expected


def test_missing_billing_exports(spark):
    scope = [r.company_id for r in jobs.company_scope(spark, ODD).collect()]
    months = [dt.date(2025, m, 1) for m in range(4, 10)]
    landed = {(c, m) for c, m in duckdb.sql(
        f"select distinct company_id, billing_month from '{ODD}/billing_lines.parquet'").fetchall()}
    usable, failed = set(), {}
    for r in _responses():
        if r["dataset"] != "billing" or r["year"] is None or r["month"] is None:
            continue
        key = (r["company_id"], dt.date(r["year"], r["month"], 1))
        if r["outcome"] == "ok":
            usable.add(key)
        if r["outcome"] == "failed":
            failed[key] = failed.get(key, 0) + 1
    expected = {(c, m, failed.get((c, m), 0)) for c in scope for m in months
                if (c, m) not in landed and (c, m) not in usable}
    assert {tuple(r) for r in jobs.missing_billing_exports(spark, ODD).collect()} == expected


def test_conform_price_records(spark):
    expected = set()
    for r in _responses():
        if r["dataset"] != "prices" or r["outcome"] != "ok":
            continue
        for seq, rec in enumerate(r["records"], 1):
            vals = {k: _field(rec, k) for k in ("CODIGOPRODUTO", "VALORMINIMO", "MINIMOVIDAS", "VALORVIDAMES",
                                                "VALORMENSAL", "DATAASSINATURACONTRATO")}
            ppl, fee = _num(vals["VALORVIDAMES"][1]), _num(vals["VALORMENSAL"][1])
            expected.add((r["payload_id"], r["company_id"], seq, vals["CODIGOPRODUTO"][1],
                          _num(vals["VALORMINIMO"][1]) if vals["VALORMINIMO"][0] else None,
                          _num(vals["MINIMOVIDAS"][1]) if vals["MINIMOVIDAS"][0] else None,
                          ppl, fee, vals["DATAASSINATURACONTRATO"][1], ppl > 0 or fee > 0))
    got = {tuple(r) for r in jobs.conform_price_records(spark, ODD).collect()}
    assert got == expected


def test_export_ingest_typed_records(spark):
    expected = set()
    for r in _responses():
        if r["dataset"] != "billing" or r["outcome"] != "ok":
            continue
        month = dt.date(r["year"], r["month"], 1) if r["year"] and r["month"] else None
        for seq, rec in enumerate(r["records"], 1):
            def text(k):
                return _field(rec, k)[1]
            expected.add((r["payload_id"], r["company_id"], month, seq, text("RAZAO_SOCIAL"), text("CODIGO_PRODUTO"),
                          text("NOME_PRODUTO"), _num(text("VALOR_TOTAL_PRODUTO")),
                          _num(text("QUANTIDADE_VIDAS_ATIVAS")), text("DATA_COBRANCA"), text("CODIGO_UNIDADE")))
    got = {tuple(r) for r in jobs.export_ingest(spark, ODD).collect()}
    assert got == expected
