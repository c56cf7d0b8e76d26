"""The invoice field map: one list drives the read schema, the projection and the sink types.

Every amount of the target table comes from one leaf under ``NF3eProc.NF3e.infNF3e.total`` of a
staged invoice. Keeping the mapping as data means the declared Parquet read schema, the flat
projection, the typed target schema and the warehouse DDL are all generated from the same entries
and cannot drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

KEY_SOURCE = "_NSU"
KEY_COLUMN = "ID_NF3E"
LOAD_TIME = "DAT_ULT_ALTERACAO"
RECEIPT_TIME = "DAT_RECEBIMENTO_ES"
TOTAL_PREFIX = "NF3eProc.NF3e.infNF3e.total"

MONEY = T.DecimalType(16, 2)
MONEY_SQL = "NUMERIC(16,2)"


@dataclass(frozen=True)
class Amount:
    """One mapped amount: its path relative to ``total`` and the target column it fills."""

    path: str
    column: str

    @property
    def leaf(self) -> str:
        return self.path.rsplit(".", 1)[-1]

    @property
    def full_path(self) -> str:
        return f"{TOTAL_PREFIX}.{self.path}"


# The 24 tax-total amounts of an electricity e-invoice, in target column order:
# path below NF3eProc.NF3e.infNF3e.total -> warehouse column.
AMOUNTS: tuple[Amount, ...] = (
    Amount("ICMSTot.vBC", "VLR_TOT_ICMS_BASE_CALCULO"),
    Amount("ICMSTot.vICMS", "VLR_TOT_ICMS"),
    Amount("ICMSTot.vICMSDeson", "VLR_TOT_ICMS_DESONERADO"),
    Amount("ICMSTot.vFCP", "VLR_TOT_FCP"),
    Amount("ICMSTot.vBCST", "VLR_TOT_ICMS_ST_BASE_CALCULO"),
    Amount("ICMSTot.vST", "VLR_TOT_ICMS_ST"),
    Amount("ICMSTot.vFCPST", "VLR_TOT_FCP_ST"),
    Amount("vRetTribTot.vRetPIS", "VLR_TOT_PIS_RETIDO"),
    Amount("vRetTribTot.vRetCofins", "VLR_TOT_COFINS_RETIDO"),
    Amount("vRetTribTot.vRetCSLL", "VLR_TOT_CSLL_RETIDO"),
    Amount("vRetTribTot.vIRRF", "VLR_TOT_IRRF_RETIDO"),
    Amount("vCOFINS", "VLR_TOT_COFINS"),
    Amount("vCOFINSEfet", "VLR_TOT_COFINS_EFETIVO"),
    Amount("vPIS", "VLR_TOT_PIS"),
    Amount("vPISEfet", "VLR_TOT_PIS_EFETIVO"),
    Amount("vNF", "VLR_TOT_NFE"),
    Amount("vTotDFe", "VLR_TOT_DFE"),
    Amount("IBSCBSTot.gIBS.gIBSUF.vDevTrib", "VLR_IBS_UF_TOTAL_DEVOLUCAO"),
    Amount("IBSCBSTot.gIBS.gIBSUF.vDif", "VLR_IBS_UF_TOTAL_DIFERIMENTO"),
    Amount("IBSCBSTot.gIBS.gIBSUF.vIBSUF", "VLR_IBS_UF_TOTAL"),
    Amount("IBSCBSTot.gIBS.vCredPres", "VLR_IBS_CREDITO_PRESUMIDO_TOTAL"),
    Amount("IBSCBSTot.gIBS.vCredPresCondSus", "VLR_IBS_CRED_PRES_COND_SUSP_TOT"),
    Amount("IBSCBSTot.gIBS.vIBS", "VLR_IBS_TOTAL"),
    Amount("IBSCBSTot.vBCIBSCBS", "VLR_IBS_CBS_TOTAL_BASE_CALCULO"),
)

AMOUNT_COLUMNS: tuple[str, ...] = tuple(a.column for a in AMOUNTS)
AMOUNT_LEAVES: tuple[str, ...] = tuple(a.leaf for a in AMOUNTS)

# Document header leaves kept when XML is staged: group under infNF3e -> leaves.
HEADER_LEAVES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("ide", ("cUF", "serie", "nNF", "dhEmi")),
    ("emit", ("CNPJ",)),
)
HEADER_COLUMNS: tuple[str, ...] = tuple(leaf for _, leaves in HEADER_LEAVES for leaf in leaves)

TARGET_COLUMNS: tuple[str, ...] = (KEY_COLUMN, *AMOUNT_COLUMNS, LOAD_TIME, RECEIPT_TIME)


def _struct_from_paths(paths: list[list[str]], leaf_type: T.DataType) -> T.StructType:
    """Build a nested struct from split paths, keeping first-seen field order."""
    children: dict[str, list[list[str]]] = {}
    leaves: list[str] = []
    for p in paths:
        if len(p) == 1:
            leaves.append(p[0])
            children.setdefault(p[0], [])
        else:
            children.setdefault(p[0], []).append(p[1:])
    fields = []
    for name, rest in children.items():
        if rest:
            fields.append(T.StructField(name, _struct_from_paths(rest, leaf_type), True))
        else:
            fields.append(T.StructField(name, leaf_type, True))
    return T.StructType(fields)


def total_struct() -> T.StructType:
    """The ``total`` group with every mapped amount leaf as text."""
    return _struct_from_paths([a.path.split(".") for a in AMOUNTS], T.StringType())


def document_struct(with_header: bool = True) -> T.StructType:
    """``NF3eProc`` as staged: ``NF3e.infNF3e.{ide, emit, total}`` with text leaves."""
    inf_fields = []
    if with_header:
        for group, leaves in HEADER_LEAVES:
            inf_fields.append(
                T.StructField(
                    group, T.StructType([T.StructField(x, T.StringType(), True) for x in leaves]), True
                )
            )
    inf_fields.append(T.StructField("total", total_struct(), True))
    inf = T.StructType(inf_fields)
    return T.StructType(
        [T.StructField("NF3e", T.StructType([T.StructField("infNF3e", inf, True)]), True)]
    )


def staged_schema(with_header: bool = True) -> T.StructType:
    """Declared read schema of staged invoices: the key and the nested document."""
    return T.StructType(
        [
            T.StructField(KEY_SOURCE, T.LongType(), True),
            T.StructField("NF3eProc", document_struct(with_header), True),
        ]
    )


def target_schema() -> T.StructType:
    """Typed schema of the warehouse target table."""
    return T.StructType(
        [T.StructField(KEY_COLUMN, T.LongType(), False)]
        + [T.StructField(c, MONEY, True) for c in AMOUNT_COLUMNS]
        + [
            T.StructField(LOAD_TIME, T.TimestampNTZType(), True),
            T.StructField(RECEIPT_TIME, T.TimestampNTZType(), True),
        ]
    )


def target_sql_types() -> list[tuple[str, str]]:
    """Warehouse column types declared when the sink creates the target table."""
    return (
        [(KEY_COLUMN, "BIGINT NOT NULL")]
        + [(c, MONEY_SQL) for c in AMOUNT_COLUMNS]
        + [(LOAD_TIME, "TIMESTAMP"), (RECEIPT_TIME, "TIMESTAMP")]
    )
