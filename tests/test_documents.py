"""Archive expansion, XML parsing and source extraction against a plain-Python statement."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from fiscalflow.session import materialize, small_arrow_batches
from tests import xml_plain as ref


def _blobs(root):
    path = os.path.join(root, "archive_blobs.parquet")
    return duckdb.sql(f"SELECT path, content FROM read_parquet('{path}')").fetchall()


def _expected_members(root):
    for path, content in _blobs(root):
        members, _ = ref.members(content)
        for name, data in members:
            if name.endswith(".xml"):
                yield path, name, data.decode("utf-8", errors="replace")


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.01" else odd_dir


def _staged_from_plain_parse(spark, docs, out):
    """Write documents parsed in plain Python in the staged nested layout."""
    from fiscalflow.fieldmap import AMOUNTS, HEADER_LEAVES, staged_schema

    rows = []
    for text in docs:
        reason, nsu, leaves = ref.parse(text)
        if reason is not None:
            continue
        header = list(leaves[:5])
        amounts = dict(zip([a.path for a in AMOUNTS], leaves[5:]))

        def group(prefix):
            return {p[len(prefix) + 1:]: v for p, v in amounts.items() if p.startswith(prefix + ".")}

        ibs = group("IBSCBSTot")
        gibs = {k[len("gIBS."):]: v for k, v in ibs.items() if k.startswith("gIBS.")}
        total = {
            "ICMSTot": group("ICMSTot"),
            "vRetTribTot": group("vRetTribTot"),
            **{p: v for p, v in amounts.items() if "." not in p},
            "IBSCBSTot": {
                "gIBS": {"gIBSUF": {k[len("gIBSUF."):]: v for k, v in gibs.items()
                                    if k.startswith("gIBSUF.")},
                         **{k: v for k, v in gibs.items() if "." not in k}},
                "vBCIBSCBS": ibs.get("vBCIBSCBS"),
            },
        }
        ide = dict(zip(HEADER_LEAVES[0][1], header[:4]))
        rows.append({"_NSU": nsu, "NF3eProc": {"NF3e": {"infNF3e": {
            "ide": ide, "emit": {"CNPJ": header[4]}, "total": total}}}})
    spark.createDataFrame(rows, staged_schema()).write.parquet(out)
    return rows


def _replace_sql(lo, hi):
    from fiscalflow.plans import sqlparts

    return f"""
    SELECT * FROM tax_totals WHERE NOT (ID_NF3E > {lo} AND ID_NF3E <= {hi})
       OR (SELECT count(*) FROM {sqlparts.batch('2026-08-01 00:00:00')}) = 0
    UNION ALL SELECT * FROM {sqlparts.batch('2026-08-01 00:00:00')}
    """


def _expect_with_staged(root, staged_path, sql):
    con = duckdb.connect()
    for t in ("receipt_index", "tax_totals"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    con.execute(f"CREATE VIEW staged_invoices AS SELECT * FROM read_parquet('{staged_path}/*.parquet')")
    from tests.compare import _norm
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def packed_files(*files: tuple[str, int]) -> bytes:
    """A tar archive of made-up files, given by name and size."""
    import io
    import tarfile

    packed = io.BytesIO()
    with tarfile.open(fileobj=packed, mode="w") as archive:
        for name, size in files:
            info = tarfile.TarInfo(name)
            info.size = size
            archive.addfile(info, io.BytesIO(name[:1].encode() * size))
    return packed.getvalue()


def test_batch_size_is_put_back(spark):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    with small_arrow_batches(spark, "1m"):
        assert spark.conf.get(name) == "1m"
    assert spark.conf.get(name) == before
