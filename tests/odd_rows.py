"""Small edge-case tables dominated by nulls, blanks, ties, duplicates and malformed values.

All names, identifiers and corrupted strings are synthetic test data.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from random import Random

from dealscope.schemas import LAYOUTS, MONEY

MIDNIGHT = datetime(2024, 3, 10, tzinfo=timezone.utc)

IDS = [
    "c:1",
    "C:1",
    " c:1",
    "c:1\u00a0",
    "c:2",
    "c:3",
    "f:2",
    "f:4",
    "f:5\t",
    "p:6",
    "7",
    "c:7",
    "c:8",
    "",
    "é:9",
]
NUMBERS = ["1", "2", "2", "3", "4", " 4", "7", "7", "9", "", None]
REFERENCES = [
    *IDS,
    *NUMBERS,
    *["c:2"] * 8,
    "\u00a0 c:2",
    " 2 ",
    "F:4",
    "f:\x7f5",
    "f:9",
    "p:77",
    "x:3:1",
    "c",
    "É:9",
]
BLANKS = [" ", "", None]
NAMES = [
    "Alder",
    "Alder",
    "alder",
    " Alder ",
    'Birch, "B"',
    "Ce\r\ndar\\",
    "#1,200",
    "Ünal",
    "\U0001f333",
    *BLANKS,
]
AMOUNTS = [
    None,
    None,
    *map(
        Decimal,
        ["0", "-5", "0.0001", "0.3", "100", "100", "250.5", "12345678901234.5678"],
    ),
]
DATES = [
    None,
    date(1900, 1, 1),
    date(2004, 12, 31),
    date(2005, 1, 1),
    date(2015, 12, 31),
    date(2016, 1, 1),
]
TIMES = [
    None,
    datetime(1900, 1, 1, 8),
    *[datetime(2013, 3, 10, 2, 30)] * 2,
    datetime(2020, 1, 1),
]
KEYS = [*"1112345678", " 1", "", None]

VALID_TEXTS_BY_TYPE = {
    "int": ["7", " +007 ", "-2147483648"],
    "bigint": ["12", "9223372036854775807"],
    "double": ["1.5", " -2e3", ".5", "5."],
    MONEY: [
        "10",
        "0.00005",
        "-0.00005",
        " 1.5E3 ",
        "0e99",
        "1e-40",
        "99999999999999999999.99994",
    ],
    "date": [
        "2012-02-29",
        " 02/03/2011 ",
        "2011/02/03",
        "0001-01-01",
        "1900-01-01 23:59:59",
    ],
    "timestamp_ntz": [
        "2013-03-10 02:30:00",
        "2013-03-10",
        "12/31/9999",
        "1899-12-31",
        "1900-01-01",
    ],
    "boolean": ["t", "TRUE", "1", "Yes", "y", " true", "no"],
}
INVALID_TEXTS_BY_TYPE = {
    "int": ["1.0", "2147483648", " ", "\u0663", "1\t"],
    "bigint": ["9223372036854775808", "1e3"],
    "double": ["NaN", "1e999", "1d", "0x10"],
    MONEY: ["1,200", "1e20", "99999999999999999999.99995", "."],
    "date": [
        "2011",
        "2011-02-29",
        "2011-2-3",
        "0000-01-01",
        "13/01/2011",
        "2011-01-01\n",
    ],
    "timestamp_ntz": [
        "2011-01-01 24:00:00",
        "2011-01-01T00:00:00",
        "2011/01/01 00:00:00",
        "2011-01-01 00:00:60",
    ],
    "boolean": ["maybe"],
}

# Base PLY file from which ply_files derives valid and malformed variants.
SQUARE_PLY = """ply
format ascii 1.0
comment end_header
element vertex 4
property float z
property float x
property float y
element face 1
property list uchar int vertex_indices
end_header
5 0 0
5 2 0
5 2 1
5e0 0 1
4 0 1 2 3
"""


def tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    vertices, triangles = generate_meshes(rng)
    return {
        **generate_venture_tables(rng),
        "csv_records": csv_records(rng),
        "metric_samples": metric_samples(rng),
        "mesh_vertices": vertices,
        "mesh_triangles": triangles,
        "cloud_points": cloud_points(rng),
        "ply_files": ply_files(),
    }


def generate_venture_tables(rng: Random) -> dict[str, list[dict]]:
    def make_rows(ids, **choices) -> list[dict]:
        return [
            {
                "id": row_id,
                **{name: rng.choice(values) for name, values in choices.items()},
            }
            for row_id in ids
        ]

    ipo_dates = [
        "2011-02-03",
        "2011-02-03",
        " 2012-02-03",
        "02/03/2011",
        "2013/02/03",
        "2011-02-30",
        "0000-01-01",
    ]
    investments = make_rows(
        range(220),
        funding_round_id=[*KEYS, "x"],
        funded_object_id=IDS,
        investor_object_id=REFERENCES,
    )
    return {
        "venture_objects": make_rows(
            IDS,
            entity_id=NUMBERS,
            entity_type=["Company", "Person", "Unknown", "", None],
            name=NAMES,
            permalink=["/p", "", None],
            normalized_name=[" n ", None, None],
            domain=["d.example", None, None],
            country_code=["USA", "USA", "USA", "usa", "UNK", "", None],
            city=["Oak", "oak", " ", "", None],
            founded_at=[*DATES, None, None, None],
            first_milestone_at=DATES[:3],
            first_funding_at=DATES[:4],
            funding_total_usd=AMOUNTS,
            created_at=TIMES,
            updated_at=TIMES,
        ),
        "funding_rounds": make_rows(
            range(200),
            funding_round_id=[*KEYS, "lonely"],
            object_id=REFERENCES,
            funded_at=DATES,
            funding_round_type=[
                "series-a",
                "Series A",
                "series\na",
                "seriesa",
                "series-a ",
                "angel",
                "",
                None,
            ],
            raised_amount_usd=AMOUNTS,
            is_first_round=[True, False],
            is_last_round=[True, False],
        ),
        "investments": investments + investments[:30],
        "acquisitions": make_rows(
            range(120),
            acquisition_id=KEYS,
            acquiring_object_id=REFERENCES,
            acquired_object_id=REFERENCES[:24],
            price_amount=AMOUNTS,
            acquired_at=DATES,
        ),
        "ipos": make_rows(
            range(120),
            ipo_id=KEYS,
            object_id=[*NUMBERS, "c:1"],
            raised_amount=AMOUNTS,
            public_at=[
                *ipo_dates,
                "2011-02-03\n",
                "2011-02-03 00:00:00",
                "2/3/2011",
                "soon",
                "",
                None,
            ],
        ),
        "investor_alias": make_rows(
            range(25), investor_id=REFERENCES, investor_name=NAMES
        ),
    }


def csv_records(rng: Random) -> list[dict]:
    def make_field(name: str, dtype: str) -> str:
        if dtype != "string":
            text = rng.choice(
                INVALID_TEXTS_BY_TYPE[dtype]
                if rng.random() < 0.02
                else [*VALID_TEXTS_BY_TYPE[dtype], "", None]
            )
        elif name.endswith("object_id"):
            text = rng.choice([*REFERENCES, "c:50", " 51"])
        elif name == "id":
            text = rng.choice(["c:50", "f:50", "c:1", None])
        else:
            text = rng.choice(
                [*KEYS, "50", "51", "52"]
                if name.endswith("_id")
                else [*NAMES, "NA", "\n", '"']
            )
        quoted = text is not None and (
            text == "" or rng.random() < 0.2 or any(c in text for c in ',"\r\n')
        )
        return '"' + text.replace('"', '""') + '"' if quoted else text or ""

    records = [("Objects.csv", "1,2")]
    for layout in LAYOUTS:
        texts = [
            ",".join(make_field(name, dtype) for name, dtype in layout.types.items())
            for _ in range(60)
        ]
        malformed = [
            "",
            texts[0] + ",",
            '1,"open',
            'a"b,' + texts[1],
            '"a"b,' + texts[2],
        ]
        records += [(layout.file_name, text) for text in texts + malformed + texts[:5]]
    rows = [
        {"record_no": 3 * n, "file_name": name, "csv_text": text}
        for n, (name, text) in enumerate(records)
    ]
    return rng.sample(rows, len(rows))


def metric_samples(rng: Random) -> list[dict]:
    """Generate metric samples spanning midnight, sorted by arrival time."""
    db_stats = ("blks_hit", "blks_read", "tup_returned", "tup_fetched", "xact_commit")
    mem_stats = ("MemAvailable", "MemTotal", "SwapFree", "SwapTotal")
    fx_stats = (
        "api_request_success",
        "api_request_latency_seconds",
        "rate_count",
        "exporter_scrape_timestamp",
    )
    groups = [
        ("postgres_exporter", ["pg_up", "process_start_time_seconds"], [{}]),
        (
            "postgres_exporter",
            [
                "pg_stat_activity_count",
                "pg_database_size_bytes",
                *[f"pg_stat_database_{name}" for name in db_stats],
            ],
            [
                {"datname": "book", "dat": "1", "Z": "é"},
                {"datname": "idle"},
                {"datname": ""},
            ],
        ),
        (
            "node_exporter",
            [
                "node_load1",
                "node_time_seconds",
                "node_boot_time_seconds",
                "node_procs_running",
            ],
            [{}],
        ),
        (
            "node_exporter",
            [
                "process_start_time_seconds",
                *[f"node_memory_{name}_bytes" for name in mem_stats],
            ],
            [{}],
        ),
        (
            "node_exporter",
            ["node_cpu_seconds_total"],
            [{"cpu": c, "mode": m} for c in "01" for m in ("idle", "Idle")],
        ),
        (
            "node_exporter",
            ["node_filesystem_size_bytes", "node_filesystem_free_bytes"],
            [{"device": d} for d in "ab"],
        ),
        (
            "node_exporter",
            ["node_disk_read_bytes_total", "node_disk_reads_completed_total"],
            [{"device": "a"}],
        ),
        ("fx_custom_exporter", [f"fx_{name}" for name in fx_stats], [{}]),
        (
            "fx_custom_exporter",
            [f"fx_rate_usd_{code}" for code in ("eur", "kzt", "jpy", "EUR")],
            [{}],
        ),
    ]
    series = [
        (job, m, i, labels)
        for job, names, label_sets in groups
        for m in names
        for labels in label_sets
        for i in "ab"
    ]
    rows = []
    for job, metric, instance, labels in series:
        seconds = rng.choice([-420, -200.5, -30])
        value = rng.choice([0.0, -3.0, 80.0])
        is_idle = labels.get("datname") == "idle" or (
            "Swap" in metric and instance == "a"
        )
        while seconds < 420:
            value = (
                0.0
                if is_idle
                else rng.choice(
                    [value, value + 1, value + 2.5, value + 14, value + 2, 0.0, 1.0]
                )
            )
            entries = [
                *labels.items(),
                *rng.choice([[], [], [("note", "")], [("note", None)]]),
            ]
            ts = MIDNIGHT + timedelta(seconds=seconds)
            rows.append(
                {
                    "metric": metric,
                    "job": job,
                    "instance": instance,
                    "labels": rng.sample(entries, len(entries)),
                    "ts": ts,
                    "value": (
                        value
                        if rng.random() < 0.9
                        else rng.choice([None, math.nan, math.inf, -math.inf])
                    ),
                    "received_at": ts
                    + timedelta(
                        seconds=rng.choice(
                            [*[1] * 20, 299, 300, 300.000001, 3600, -900]
                        )
                    ),
                }
            )
            seconds += rng.choice(
                [*[15] * 24, 0, 0, 0, 0.000001, 14.5, 16.5, 30, 60, 300]
            )
    return sorted(rows + rows[::17], key=lambda row: row["received_at"])


def generate_meshes(rng: Random) -> tuple[list[dict], list[dict]]:
    """Generate random faces on small lattices to produce non-manifold edges and tied positions, areas and extents."""
    scales_by_mesh = {
        1: (4, 1, 1),
        2: (1, 4, 1),
        3: (1, 1, 4),
        4: (1, 1, 1),
        5: (1, 0, 1),
        -6: (0, 0, 0),
        7: (0, 2**-24, 0),
    }
    vertices, triangles = [], []
    for mesh_id, scales in {**scales_by_mesh, 8: (1, 2, 2)}.items():
        ids = rng.sample([*range(-5, 30), 2**40, 2**61], 16)
        for vertex_id in ids:
            vertex = {
                axis: rng.choice([-1.0, -0.0, 0.0, 1.0, 3.0]) * scale
                for axis, scale in zip("xyz", scales)
            }
            vertex |= {
                attr: 0.5 if mesh_id % 2 or rng.random() < 0.8 else None
                for attr in ("nx", "ny", "r", "g")
            }
            vertices.append(
                {
                    "mesh_id": mesh_id,
                    "vertex_id": vertex_id,
                    "nz": -2.0,
                    "b": rng.random(),
                    **vertex,
                }
            )
        faces = [
            rng.choices([*ids[:13], 999], k=3)
            for _ in range(40 if mesh_id in scales_by_mesh else 0)
        ]
        faces += [
            permutation
            for a, b, c in faces[:4]
            for permutation in ([a, b, c], [b, c, a], [c, b, a])
        ]
        for triangle_id, face in zip(rng.sample(range(-9, 900), len(faces)), faces):
            triangles.append(
                {
                    "mesh_id": mesh_id,
                    "triangle_id": triangle_id,
                    **dict(zip(("v0", "v1", "v2"), face)),
                }
            )
    return vertices, [
        *triangles,
        {"mesh_id": 9, "triangle_id": 0, "v0": 0, "v1": 1, "v2": 2},
    ]


def cloud_points(rng: Random) -> list[dict]:
    lattice = [
        (x, y, float((x * x + 3 * y) % 4) / 8) for x in range(20) for y in range(20)
    ]
    mixed_density_points = [
        (x, y, math.sin(x) + rng.gauss(0, sigma / 100))
        for sigma in (0.01, 5)
        for x, y in [(rng.gauss(0, sigma), rng.gauss(0, sigma)) for _ in range(400)]
    ]
    clouds = {
        1: lattice + lattice[:40] + [lattice[210]] * 300,
        2: [*mixed_density_points, (1e6, 0, 0), (0, 0, 40), (-30, 30, -30)],
        3: [(1, 2, 3)],
        4: [(1, 2, 3), (1, 2, 4)],
        5: [(1, 2, 3)] * 40,
        6: [(0, 0, 0), (1, 0, 0), (0, 0, 1), (3, 0, 2)],
    }
    points = [
        (cloud_id, position)
        for cloud_id, positions in clouds.items()
        for position in positions
    ]
    ids = rng.sample(range(-50, 10_000), len(points))
    return [
        {
            "point_id": point_id,
            "cloud_id": cloud_id,
            **dict(zip("xyz", map(float, position))),
        }
        for point_id, (cloud_id, position) in zip(ids, points)
    ]


def ply_files() -> list[dict]:
    extra_properties = "".join(
        f"property float {name}\n"
        for name in "blue nx red ny green nz confidence".split()
    )
    header, body = SQUARE_PLY.replace(
        "element face", f"{extra_properties}element face"
    ).split("\nend_header\n")
    extended_ply = (
        header + "\nend_header\n" + body.replace("\n", " 255 0 51 0 0 1 0.5\n", 4)
    )
    replacements = [
        ("\n", " \r\n"),
        (" ", "  "),
        ("4 0 1 2 3\n", "4 0 1 2 3"),
        ("4 0 1 2 3\n", "3 0 1 1\nanything\n"),
        ("4 0 1 2 3", "5 0 1 2 3 1"),
        ("element face 1", "element face 0"),
        ("element face 1", "element face 2"),
        ("element face 1", "element face 99999999999999999999"),
        ("element vertex 4", "element vertex 9223372036854775807"),
        ("element vertex 4", "element vertex 0"),
        ("4 0 1 2 3", "4 0 1 2 4"),
        ("4 0 1 2 3", "4 0 1 2 -1"),
        ("4 0 1 2 3", "3 0 1 2 3"),
        ("4 0 1 2 3", "2 0 1"),
        ("4 0 1 2 3", "3 0 1 2.0"),
        ("4 0 1 2 3", "3 0 1 99999999999999999999"),
        ("5 2 0", "5 2"),
        ("5 2 0", "5 2,5 0"),
        ("5 2 0", "5 NaN 0"),
        ("5 2 0", "5 1e999 0"),
        ("5 2 0", "\n5 2 0"),
        ("ply\n", "solid\n"),
        ("ply\n", "comment first\nply\n"),
        ("ascii", "binary_little_endian"),
        ("float z", "float w"),
        ("\nend_header", ""),
    ]
    texts = [
        SQUARE_PLY,
        SQUARE_PLY,
        extended_ply,
        extended_ply.replace("nz", "nw"),
        None,
        "",
        SQUARE_PLY[:40],
    ]
    texts += [SQUARE_PLY.replace(old, new) for old, new in replacements]
    return [
        {"file_id": n, "file_name": "model.ply", "ply_text": text}
        for n, text in enumerate(texts)
    ]
