"""The foreign-trade dataset: source schemas and the target star schema.

Column names follow the source: `co_` is a code, `no_` a name, `sg_uf` a state, `vl_` US dollars,
and `_por` and `_ing` mark Portuguese and English. Products (NCM) roll up to subheadings (SH6),
headings (SH4) and chapters (SH2) through dimension joins, never by code prefix.
"""

from tradewind.specs import (
    Dataset,
    DimensionSpec,
    FactSpec,
    FlowFileSpec,
    Key,
    TableSpec,
)

EXPORT = "EXP"
IMPORT = "IMP"

# Country prefix of a state's ISO 3166-2 code.
GEO_PREFIX = "BR-"

# Data type of the amounts in source rows; their sums have higher precision.
AMOUNT = "decimal(18,2)"

FACT = FactSpec(
    name="f_trading",
    year=Key("co_ano", "co_ano"),
    lane=(
        Key("co_ncm", "co_ncm"),
        Key("sg_uf_ncm", "sg_uf_ncm", "string"),
        Key("cod_pais", "co_pais"),
    ),
    value="vl_fob",
    measures={EXPORT: "vl_fob_expo", IMPORT: "vl_fob_impo"},
    cluster_by=("sg_uf_ncm", "cod_pais"),
)

# A lane is one product traded between one state and one partner country.
LANE_KEYS = tuple(key.name for key in FACT.lane)

COUNTRIES = DimensionSpec(
    "d_country",
    "PAIS.csv",
    {"co_pais": "bigint", "no_pais": "string", "no_pais_ing": "string"},
    # The source spells the Netherlands two ways, which would split it in reports grouped by name.
    aliases={"no_pais": {"Países Baixos (Holanda)": "Holanda"}},
)
STATES = DimensionSpec(
    "d_state",
    "UF.csv",
    {"sg_uf": "string", "no_uf": "string", "no_regiao": "string"},
)
PRODUCTS = DimensionSpec(
    "d_ncm",
    "NCM.csv",
    {
        "co_ncm": "bigint",
        "co_sh6": "bigint",
        "no_ncm_por": "string",
        "no_ncm_ing": "string",
    },
)
HIERARCHY = DimensionSpec(
    "d_sh",
    "NCM_SH.csv",
    {
        "co_sh6": "bigint",
        "no_sh6_por": "string",
        "no_sh6_ing": "string",
        "co_sh4": "bigint",
        "no_sh4_por": "string",
        "no_sh4_ing": "string",
        "co_sh2": "bigint",
        "no_sh2_por": "string",
        "no_sh2_ing": "string",
    },
)
CHAPTER_LABELS = TableSpec(
    "sh2_labels",
    {"co_sh2": "bigint", "no_sh2_curto_por": "string", "no_sh2_curto_ing": "string"},
    required=("co_sh2",),
    unique=("co_sh2",),
)

TRADE = Dataset(
    fact=FACT,
    files=FlowFileSpec(
        {key.source: key.sql_type for key in FACT.keys} | {FACT.value: AMOUNT}
    ),
    dimensions=(COUNTRIES, STATES, PRODUCTS, HIERARCHY),
)

EXPORT_FLOWS = TableSpec(
    "export_flows",
    {
        "file_year": "bigint",
        "co_ano": "bigint",
        "co_mes": "bigint",
        "co_ncm": "bigint",
        "co_unid": "bigint",
        "co_pais": "bigint",
        "sg_uf_ncm": "string",
        "co_via": "bigint",
        "co_urf": "bigint",
        "qt_estat": "bigint",
        "kg_liquido": "bigint",
        "vl_fob": AMOUNT,
    },
)
IMPORT_FLOWS = TableSpec(
    "import_flows", {**EXPORT_FLOWS.columns, "vl_frete": AMOUNT, "vl_seguro": AMOUNT}
)
FLOW_RELEASES = TableSpec(
    "flow_releases",
    {
        "row_id": "bigint",
        "file_year": "bigint",
        "release_date": "date",
        "sent_at": "timestamp_ntz",
        "flow": "string",
        "co_mes": "bigint",
        "co_ncm": "bigint",
        "sg_uf_ncm": "string",
        "co_pais": "bigint",
        "vl_fob": AMOUNT,
    },
)
FLOW_LINES = TableSpec(
    "flow_lines", {"file_path": "string", "line_no": "bigint", "line_text": "string"}
)
LOOKUP_FILES = TableSpec("lookup_files", {"file_path": "string", "content": "binary"})
