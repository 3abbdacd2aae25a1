"""A full set of small synthetic tables covering edge cases that real data may contain.

Codes and amounts are sampled from low-cardinality lists, so ties, duplicates, nulls and sums of
exactly zero occur frequently.
"""

import datetime
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import arrow_table
from tradewind import trade

STATES = ["KA", "KA", "KA", "SP", "MG", "ka", " KA", "", "a:b"]
PARTNERS = [1, 2, 3, 4, 5, 6, 99]
PRODUCTS = [11, 12, 21, 22, 31, 41, 51, 61, 71, 81, 82, 999]
AMOUNTS = [None, 0, 0, 10, 10, 10, -10, 20, 20, "0.25"]

COUNTRY_ROWS = [
    (1, "Alfa", "Alpha"),
    (2, "Alfa", None),
    (3, "alfa", "Alpha"),
    (4, None, "Nameless"),
    (5, "\uff21", "Wide"),
    (6, "\U0001d400", "Beyond the basic plane"),
]
STATE_ROWS = [
    ("KA", "Ka", "Sul"),
    ("SP", "Ka", None),
    ("MG", None, "Sul"),
    ("RJ", "Rj", "Norte"),
]
PRODUCT_ROWS = [
    (code, subheading, f"Produto {code}", None)
    for code, subheading in zip(
        PRODUCTS, [110, 110, 120, 121, 130, 140, 150, 160, 170, None, 555]
    )
]
HIERARCHY_ROWS = [
    (110, "\tCafé\u00a0, cru", "Coffee, raw", 11, None, None, 1, "Um", "One"),
    (120, "Café , torrado", "Coffee; roasted", 12, None, None, 1, "UM", "ONE"),
    (121, ", sem nome", " ", 12, None, None, 2, "Dois", "Two"),
    (130, "", None, 13, None, None, 3, "Três", "Three"),
    (140, None, "a\nb\n, c", None, None, None, 3, "Tres", None),
    (150, "Café", "Tea", 15, None, None, None, "Sem capítulo", "No chapter"),
    (160, "CAFÉ", "Tea", 16, None, None, 4, "Quatro", "Four"),
    (170, "Chá; mate", "Tea", 17, None, None, 4, "Quatro", "Four"),
]
LABEL_ROWS = [(1, "Grãos", None), (2, "Grãos", "Grains"), (4, None, "Grains")]

CODE_LIST_FILES = {
    "PAIS.csv": (
        'NO_PAIS_ING;X;"CO_PAIS";NO_PAIS\r\n'
        'Netherlands;;"001";"Países Baixos (Holanda)"\r\n'
        '"Países Baixos (Holanda)";;002;Holanda\r\n'
        '"NA";;3;NA\r\n'
    ),
    "UF.csv": 'SG_UF;NO_UF;NO_REGIAO\nKA;"São; ""Ka""\nnova";\nSP; Sp ;"a\\"',
    "NCM.csv": "CO_NCM;CO_SH6;NO_NCM_POR;NO_NCM_ING\n011;0110;a;b\n12;130;a;b\n999;110;;\n21;;;\n",
    "NCM_SH.csv": (
        "CO_SH6;NO_SH6_POR;NO_SH6_ING;CO_SH4;NO_SH4_POR;NO_SH4_ING;CO_SH2;NO_SH2_POR;NO_SH2_ING\n"
        "110;Café, cru;Coffee;11;;;01;Um;One\n"
        "130;Chá;Tea;13;;;03;Três;Three\n"
    ),
}
# Intentionally malformed.
INVALID_CODE_LIST_FILES = {
    "PAIS.csv": "CO_PAIS;NO_PAIS;NO_PAIS_ING\n01;a;b\n1;a;b\n;c;d\nNA;c;d\nX;e;f\nX;e;f\n-2;g;h\n",
    "UF.csv": "SG_UF;NO_UF\nKA;Ka\n",
    "NCM.csv": "CO_NCM;CO_SH6;NO_NCM_POR;NO_NCM_ING\n",
}

HEADER = "CO_ANO;CO_NCM;SG_UF_NCM;CO_PAIS;VL_FOB"
# Data for years before 2026 is intentionally malformed.
FLOW_FILES = {
    "a/EXP_2026.csv": [
        HEADER,
        "2026;011;KA;01;5",
        "2026;11;KA;1;5",
        "",
        "2026;11;NA;1;7",
    ],
    "b/c/EXP_2026.csv": [
        '\ufeff"VL_FOB";"OBS";"CO_PAIS";"SG_UF_NCM";"CO_NCM";"CO_ANO"',
        '-1.500;"a; ""b""";"2";" KA";"12";"2026"',
        ';"";"2";"K;""A";"12";"2026"',
    ],
    "IMP_2026.csv": [HEADER, "2026;11;KA;1;3.25", ";11;KA;1;3"],
    "a/OLD_EXP_2026.csv": [HEADER, "1999;x"],
    "a/EXP_2026.csv.tmp": [HEADER, "1999;x"],
    "a/EXP_2006.csv": [HEADER],
    "a/IMP_2006.csv": [HEADER, ""],
    "a/EXP_2007.csv": [HEADER, "2007;11;KA;1;1"],
    "a/EXP_2008.csv": [HEADER, "2009;11;KA;1;1"],
    "a/IMP_2008.csv": ["CO_ANO;CO_NCM;sg_uf_ncm;CO_PAIS"],
    "a/EXP_2009.csv": [HEADER, "2009;11;KA;1;1"],
    "a/IMP_2009.csv": [HEADER],
    "a/EXP_2010.csv": [
        HEADER,
        "2009;11;KA;1;1",
        '2010;11;"KA;1;1',
        "2010;11;KA;1;1.005",
    ],
    "a/IMP_2010.csv": [
        HEADER,
        HEADER,
        "2010;11;KA;1",
        "2010;11;KA;1;1;",
        "2010; 11;KA;1;1e3",
    ],
    "a/EXP_2015.csv": [HEADER, "2014;;KA;1;1"],
    "a/IMP_2015.csv": [HEADER, "2015;11;KA;1;1"],
}


def write_edge_case_tables(
    output_dir: Path, seed: int = 1, num_rows: int = 600
) -> None:
    """Write all query input tables to `output_dir` as Parquet."""
    rng = random.Random(seed)
    lookups = {f"2026-12/{name}": text for name, text in CODE_LIST_FILES.items()}
    lookups |= {
        f"2026-11/{name}": text for name, text in INVALID_CODE_LIST_FILES.items()
    }
    lines = [
        (path, *line)
        for path, texts in FLOW_FILES.items()
        for line in enumerate(texts, 1)
    ]
    tables = [
        (trade.FACT.table, _fact_rows(rng, num_rows)),
        (trade.EXPORT_FLOWS, _flow_rows(rng, num_rows)),
        (trade.IMPORT_FLOWS, _flow_rows(rng, num_rows)),
        (trade.FLOW_RELEASES, _release_rows(rng, num_rows)),
        (trade.FLOW_LINES, [*lines, ("headless/IMP_2012.csv", 2, "2012;11;KA;1;1")]),
        (
            trade.LOOKUP_FILES,
            [(path, text.encode("latin-1")) for path, text in lookups.items()],
        ),
        (trade.COUNTRIES.table, COUNTRY_ROWS),
        (trade.STATES.table, STATE_ROWS),
        (trade.PRODUCTS.table, PRODUCT_ROWS),
        (trade.HIERARCHY.table, HIERARCHY_ROWS),
        (trade.CHAPTER_LABELS, LABEL_ROWS),
    ]
    for spec, rows in tables:
        shuffled = rng.sample(rows, len(rows))
        pq.write_table(arrow_table(spec, shuffled), output_dir / f"{spec.name}.parquet")


def _random_rows(rng: random.Random, num_rows: int, *choices: list) -> list[tuple]:
    """Generate rows by sampling one value from each list, then duplicate every tenth row."""
    rows = [tuple(map(rng.choice, choices)) for _ in range(num_rows)]
    return rows + rows[::10]


def _fact_rows(rng: random.Random, num_rows: int) -> list[tuple]:
    years = [2006, 2008, 2010, 2015, 2019, 2022, 2023, 2024, 2024, 2025, 2026]
    return _random_rows(
        rng, num_rows, years, PRODUCTS, STATES, PARTNERS, AMOUNTS, AMOUNTS
    ) + [
        (0, 11, "KA", 1, None, None),
        (1997, 11, "KA", 4, 0, 5),
        (1997, 11, "KA", 3, None, 5),
        (1998, 11, "KA", 5, 7, 0),
        (1998, 12, "SP", 6, 7, 0),
        (1998, 12, "SP", 1, -14, 0),
        (10000, 11, "MG", 1, "123456789012345678.123456789", "0.000000001"),
    ]


def _flow_rows(rng: random.Random, num_rows: int) -> list[dict]:
    choices = {
        "file_year": [2020, 2022, 2023, 2024, 2025],
        "lateness": [0] * 8 + [1, -1, None],
        "co_mes": [1, 2, 3, 6, 7, 11, 12, 0, 13, None],
        "co_ncm": [*PRODUCTS, 11, 11, 11, None],
        "co_unid": [1, 2, None],
        "co_pais": [*PARTNERS, None],
        "sg_uf_ncm": [*STATES, None],
        "co_via": [1, 2, None],
        "co_urf": [7, 8, None],
        "qt_estat": [0, 1, 5, None],
        "kg_liquido": [-1, 0, 1, 10, 10, 10, 100, 1000, None],
        "vl_fob": AMOUNTS,
        "vl_frete": AMOUNTS,
        "vl_seguro": AMOUNTS,
    }
    rows = [
        dict(zip(choices, row))
        for row in _random_rows(rng, num_rows, *choices.values())
    ]
    for row in rows:
        if row["lateness"] is not None:
            row["co_ano"] = row["file_year"] - row["lateness"]
    return rows


def _release_rows(rng: random.Random, num_rows: int) -> list[tuple]:
    releases = [
        (2024, 2024, 3),
        (2024, 2024, 9),
        (2024, 2025, 1),
        (2024, 2025, 7),
        (2026, 2026, 3),
    ]
    releases += [(2025, 2025, month) for month in (3, 4, 5, 6, 8)]
    codes = (
        [1, 2, 13, None],
        [11, 12, None],
        ["KA", "ka", None],
        [1, 2, None],
        [None, 10, 10],
    )
    samples = _random_rows(
        rng, num_rows // 2, releases, [0, 23, 24, 900], ["EXP", "IMP"], *codes
    )
    # A release in which every row has a null key retracts all records for its year.
    samples.append(((2026, 2026, 9), 0, "EXP", 1, None, "KA", 1, 10))
    rows = []
    for row_id, ((file_year, year, month), delay_hours, *values) in enumerate(samples):
        released_at = datetime.datetime(year, month, 30)
        sent_at = released_at + datetime.timedelta(hours=delay_hours)
        rows.append((row_id, file_year, released_at.date(), sent_at, *values))
    return rows + rows[::4] + rows[::8]
