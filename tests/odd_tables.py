"""A copy of sample tables in which some values are swapped for odd ones, made up for the tests."""

import math
import random
from datetime import UTC, datetime

import pyarrow.parquet as pq

from citydesk.sources.tables import TABLE_SCHEMAS, table_path
from tests.support import NAN, box, polygon, write_tables

EDGE_CASE_STRINGS = [
    "",
    " ",
    "\t",
    '"',
    'a"b',
    "\\",
    "null",
    "x\r\ny",
    "x\ry",
    "#",
    "%",
    ".*",
    "o'x",
    "a\0b",
]
EDGE_CASE_STRINGS += [
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "🙏",
    "ลูมาริน ",
    "ลูมา",
    "ก" * 128,
]
EDGE_CASE_NUMBERS = [math.inf, -math.inf, NAN, -0.0, 0.0, 90.0, -180.0, 5e-324]
EDGE_CASE_TIMESTAMPS = [
    datetime(*parts, tzinfo=UTC)
    for parts in [
        (1899, 12, 31),
        (1969, 12, 31, 23, 59, 59, 999_999),
        (2024, 3, 10, 2, 30),
    ]
]
NUMERIC_STRINGS = [None, "", "0", "-", "NaN", "inf", "1e2", " 1,234 "]
TIMESTAMP_STRINGS = [
    *EDGE_CASE_STRINGS,
    "1500-03-01 00:00:00+07",
    "2024-01-01 10:00:00+05",
    "2024-01-01 10:00:00-03:30",
    "2024-13-01 10:00:00+00",
]
RESPONSE_BODIES = [
    None,
    "",
    "\n\n",
    "<html>busy</html>",
    'ticket_id,dcode,id,District_Thai_Name,cars\n"",,"",,\nq,9700,1,z,-\nshort\n',
    '{"features": [null, 1, [], {"geometry": 5, "properties": {"ticket_id": "k"}}]}',
    '{"features": [{"geometry": {"type": "Point", "coordinates": [1]}, "properties": 7}]}',
    '{"features": {}}',
    '{"features": []} x',
]
POST_FIELD_VALUES = {
    "complaint": EDGE_CASE_STRINGS,
    "image_after": EDGE_CASE_STRINGS,
    "latitude": EDGE_CASE_NUMBERS,
    "longitude": EDGE_CASE_NUMBERS,
}

EDGE_CASE_VALUES = {
    "complaint_export": {
        **dict.fromkeys(
            ["ticket_id", "comment", "district", "state"], [*EDGE_CASE_STRINGS, None]
        ),
        "type": [f"{{{text}, ถนน,{text}}}" for text in EDGE_CASE_STRINGS]
        + EDGE_CASE_STRINGS,
        "coords": [
            "Infinity,1",
            "1e2,1.3e1",
            "-0,-0",
            " 100.5 , 13.7 ",
            ",13",
            "nan,NAN",
            "+1,.5",
        ],
        "last_activity": TIMESTAMP_STRINGS,
        "reported_at": TIMESTAMP_STRINGS,
    },
    "complaint_store": {
        **POST_FIELD_VALUES,
        "timestamp": EDGE_CASE_TIMESTAMPS,
        "district": EDGE_CASE_STRINGS,
        "subdistrict": EDGE_CASE_STRINGS,
        "categories": [[], [""], EDGE_CASE_STRINGS, EDGE_CASE_STRINGS[:3] * 2],
        "categories_idx": [[], [-1.0], [1.0] * 9],
    },
    "untagged_queue": {**POST_FIELD_VALUES, "timestamp": EDGE_CASE_TIMESTAMPS},
    "landed_files": {"body": RESPONSE_BODIES, "status": [None, 503]},
    "pm_stations": {
        "id": EDGE_CASE_STRINGS,
        "district_name": EDGE_CASE_STRINGS,
        "jan_average_pm25": NUMERIC_STRINGS,
    },
    "traffic_lights": {
        "location_traffic_light": EDGE_CASE_STRINGS,
        "lat": EDGE_CASE_NUMBERS,
        "long": EDGE_CASE_NUMBERS,
    },
    "boundaries": {
        "dname": [*EDGE_CASE_STRINGS, None],
        "geometry": [
            None,
            "{",
            polygon([[1, 1]] * 4),
            polygon(box(-180, -90, 100.5, 90)),
        ],
    },
    "dim_subdistrict": {
        "subdistrict_area": NUMERIC_STRINGS,
        "subdistrict_density_2566": NUMERIC_STRINGS,
    },
}


def write_edge_case_tables(output_dir, samples_dir, replacement_rate=0.15):
    rng = random.Random(9)
    tables = {}
    for name in TABLE_SCHEMAS:
        tables[name] = pq.read_table(table_path(samples_dir, name)).to_pylist()
        for row in tables[name]:
            for column, values in EDGE_CASE_VALUES.get(name, {}).items():
                if rng.random() < replacement_rate:
                    row[column] = rng.choice(values)
    downloads = tables["landed_files"]
    for template_row in {row["dataset"]: row for row in downloads}.values():
        for body in RESPONSE_BODIES:
            downloads.append(
                {
                    **template_row,
                    "file_id": -len(downloads),
                    "status": 200,
                    "body": body,
                }
            )
    return write_tables(output_dir, **tables)
