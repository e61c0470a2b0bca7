"""Small input tables covering edge cases. All names and corrupt text are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from starmart.sources.schemas import ORDERS, STORE_AREAS, STORES

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
COMBINING_TILDE = "\N{COMBINING TILDE}"
BLANKS = [None, "", "  "]

TIMES = [
    *(f"{month}/{day}/2023 3:05 PM" for month in (9, 11, 12) for day in (2, 30)),
    *(f"0{month}/{day:02}/2024 11:59 pm" for month in (1, 2, 3) for day in (1, 29)),
    "03/10/2024 02:30 AM",
    " 12/31/2023 12:00 AM ",
    "1/1/2024 12:00 Pm",
    "08/15/2022 10:00 AM",
    "04/01/2024 12:01 AM",
]
BAD_TIMES = [
    "25/12/2023 10:00 AM",
    "02/30/2024 10:00 AM",
    "1/1/2024 13:00 PM",
    "2024-01-05",
    "-",
]
DATES = [f"2024-0{month}-{day:02}" for month in (1, 3, 4) for day in (1, 2, 9, 22, 30)]
EDGE_CASE_DATES = [
    " 2024-02-29 x",
    "2023-12-01T",
    "2023-02-29",
    "2024-1-05",
    "05/01/2024",
    "1899-12-31",
]
SNAPSHOT_DAYS = ["31/08/2023", "2/11/2023", "01/01/2024", "29/2/2024"]
AMOUNTS = [
    "R$ 1.234,56",
    "10.005",
    "0",
    "-5,00",
    "49.99",
    "50",
    "2.500",
    "800,00",
    "+.5",
    "7.",
]
EDGE_CASE_AMOUNTS = [
    "R$ -",
    "-",
    "r$ 5",
    "1e3",
    "1,2,3",
    "99999999999999",
    "2,340.75",
    "\t5",
    "-R$1",
]
COUNTS = ["1", "2", " 7 ", "0", "-1", "+3", "2147483647"]
EDGE_CASE_COUNTS = [
    "-",
    "2147483648",
    "2.500",
    "dois",
    "\N{ARABIC-INDIC DIGIT THREE}",
    "3\n",
]
CATEGORIES = [
    *(
        "Ração",
        "RACAO",
        "Ração ",
        f"Raça{COMBINING_TILDE}o",
        "RaÃ§Ã£o",
        "ração medicamentosa",
        "Petiscos",
    ),
    *(
        "brinquedo para gato",
        "Higiene",
        "Serviços",
        "acessório: coleira",
        "outros",
        "N/I",
    ),
    "Higiene " * 7,
]
CHANNELS = [
    "App",
    "whatsapp",
    "site da loja",
    "Loja Física",
    " tel. ",
    "pombo",
    "app ou site",
]
FLAGS = ["S", " sim ", "x", "Não", "0", "f", "N", "talvez", "Sim\t"]
LONG_NAME = "Emporio " + " ".join(f"Setor {number}" for number in range(22))
STORE_NAMES = {
    "S1": "Loja Içara",
    "s1 ": "Loja Gêmea",
    "S2": " LOJA DUPLA",
    "S10": "loja dupla",
    "S3": "Nao Informado",
    "N/I": "Loja Sem Codigo",
    "S4": None,
    "S5": "Loja Sem Area",
    "S6": "Loja Sem Pedido",
    "S7": LONG_NAME,
    "S8": "Loja Desviada",
    " ": "Loja Em Branco",
    "S-LONG-CODE-9": "Loja \N{DOG FACE} Feliz",
}
RAW_STORE_NAMES = [
    *(name for code, name in STORE_NAMES.items() if code != "S6"),
    *(
        " loja  icara/SC ",
        "Loja Icara/sc",
        "Loja   Icara",
        "/SC",
        "Lj Icara",
        "Apelido",
        "Ciclo A",
    ),
    *(
        "Loja Icaar",
        "Loja Dupl",
        "Loja Feliz",
        "Quiosque",
        "Loja Fechada",
        "Loja IÃ§ara",
    ),
    LONG_NAME.replace("Setor 7", "Stor 77"),
]
ALIASES = [
    *(("lj icara", "Loja Içara"), ("LJ ICARA ", "Zzz"), ("Apelido", "Lj Icara")),
    ("", "Loja Dupla"),
    *(
        ("Ciclo A", "Ciclo B"),
        ("Ciclo B", "Ciclo A"),
        ("Cauda", "Ciclo A"),
        ("Eu", "eu"),
    ),
    *(("Loja Desviada", "Loja Dupla"), ("Loja Fechada", "Nenhuma"), ("Vazio", None)),
    *(
        ("Loja Sem Area", "Loja Sem Area"),
        ("Loja Em Branco", "Nenhuma"),
        ("Elo 0", "Apelido"),
    ),
    *((f"Elo {number + 1}", f"Elo {number}") for number in range(5)),
]
AREA_CODES = ["A1", " a1", "Á2", "A2", "A3", "A4", "A5", "A6", "A7", "A8", "N/I"]
DISTRICTS = [
    "Centro",
    " CENTRO",
    "Jardim São Luís",
    "Vila Nova",
    "Ambiguo",
    "Longe",
    "Ilha",
]
DISTRICT_AREAS = [
    *(
        ("centro", "A1"),
        ("Centro ", "a1"),
        ("Jardim Sao Luis", "A2"),
        ("Vila Nova", "A3"),
    ),
    *(
        ("Ambiguo", "A1"),
        ("Ambiguo", "A2"),
        ("Ilha", "Z9"),
        ("Vila Nova", ""),
        (None, "A1"),
    ),
]


def generate_edge_case_tables(seed=1):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)

    def pick(values, edge_cases=()):
        return rng.choice(values if rng.random() < 0.75 else [*edge_cases, *BLANKS])

    def make_order():
        return {
            "order_number": pick(
                [f"P{n}" for n in range(150)], [" p1", "Ṕ2", "P" * 21]
            ),
            **{name: pick(TIMES, BAD_TIMES) for name in ("ordered_at", "intake_at")},
            **{
                name: pick(DATES, EDGE_CASE_DATES)
                for name in ORDERS.columns
                if name.endswith("_on")
            },
            **{
                name: pick(AMOUNTS, EDGE_CASE_AMOUNTS)
                for name in ORDERS.columns
                if "amount" in name
            },
            **{
                n: pick(COUNTS, EDGE_CASE_COUNTS)
                for n in ("items", "returned_units", "cancelled_items")
            },
            "store_code": pick(list(STORE_NAMES), ["S99"]),
            "store_name": (
                "Loja Içara" if rng.random() < 1 / 3 else pick(RAW_STORE_NAMES)
            ),
            "category": pick(CATEGORIES),
            "discounted": pick(FLAGS),
            "channel": pick(CHANNELS),
            "district": pick(DISTRICTS, ['fundos; "portão" azul']),
        }

    def make_store(code):
        return {
            "store_code": code,
            "store_name": STORE_NAMES.get(code, "Loja Antiga"),
            **{
                name: pick([" Norte", "Sul"]) for name in ("city", "state", "subregion")
            },
            "city_population": pick(["52.000", "3", "1.234.567"], ["0", "muita"]),
            "floor_m2": pick(["149", "150", "400", "401", "900"], ["-5", "1.000"]),
            "tier": pick(["Topázio", " TOPAZIO", "Jade", "Rubi"], ["Não informado"]),
            "updated_on": pick(SNAPSHOT_DAYS, ["31/2/2024"]),
        }

    def make_store_area():
        return {
            "store_code": pick([code for code in STORE_NAMES if code != "S5"], ["S77"]),
            "area_code": pick(AREA_CODES),
            **{
                name: pick(["Costa ", "Serra", "Ávila"])
                for name in ("area_name", "region")
            },
            "households": pick(["1.000", "300", "52.000"], ["0", "x"]),
            "weight": pick(
                ["0.5", "0.25", ".33335", "0.1", "0"], ["1", "0,85", "60%", "100"]
            ),
        }

    def make_update(update_id):
        changed_at = datetime(2024, 3, 1, 2, 30) + timedelta(
            hours=24 * rng.randrange(18)
        )
        delay = timedelta(seconds=rng.choice([0, 3600, 3600.001, 900_000]))
        timestamps = {"changed_at": changed_at, "received_at": changed_at + delay}
        return {**make_order(), "update_id": update_id, **timestamps}

    updates = [make_update(update_id) for update_id in range(200)]
    updates[0].update(
        category="Novidade", order_number="NEW", delivered_on="2024-06-30"
    )
    snapshot_codes = [*list(STORE_NAMES)[:-2], "S50"]
    store_areas = [
        *(make_store_area() for _ in range(30)),
        {"area_code": "SOLO", "households": "900.000"},
    ]
    orders = [make_order() for _ in range(500)]
    return {
        "stg_order": orders + orders[:20],
        "stg_store": [make_store(code) for code in STORE_NAMES],
        "stg_store_area": store_areas,
        "store_aliases": [
            {"alias_name": a, "target_name": t} for a, t in ALIASES + ALIASES[:2]
        ],
        "district_areas": [{"district": d, "area_code": a} for d, a in DISTRICT_AREAS],
        "store_snapshots": [
            {**make_store(pick(snapshot_codes)), "record_id": n} for n in range(90)
        ],
        "order_updates": updates + updates[::7],
        "extract_files": [
            *_files(ORDERS, [make_order() for _ in range(240)]),
            *_files(STORES, [make_store(code) for code in list(STORE_NAMES) * 3]),
            *_files(STORE_AREAS, store_areas * 2),
            {
                "file_name": "stray.csv",
                "kind": "other",
                "content": ORDERS.header.encode(),
            },
        ],
    }


def _files(layout, rows):
    """Split rows across valid files with varied formatting, and add files that must be rejected."""
    lines = [";".join(row.get(name) or "" for name in layout.columns) for row in rows]
    header = layout.header
    contents = [
        "\n".join([header, *lines[0::3]]).encode(),
        (BOM + "\r\n".join([header, *lines[1::3], ""])).encode(),
        "\n".join(
            [header, "", "cut;line", header, BOM + header, " ", "\r", *lines[2::3]]
        ).encode(),
        f"{header}\n{lines[0]}\r\r\n".encode(),
        header.encode(),
        f"{header}\n{'ç;' * (len(layout.columns) - 1)}".encode("latin-1"),
        "\n".join([header.lower(), *lines[:2]]).encode(),
        "\n".join(["", header, *lines[:2]]).encode(),
        b"",
    ]
    return [
        {
            "file_name": f"{layout.kind}_{index}.csv",
            "kind": layout.kind,
            "content": content,
        }
        for index, content in enumerate(contents)
    ]
