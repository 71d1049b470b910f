"""Small crash tables covering the edge cases their schemas allow.

All data is synthetic, including the malformed lines and garbled texts. Values are sampled from
short lists to produce frequent ties, nulls, duplicate rows and duplicate keys. The data is skewed:
one crash accounts for about a third of the rows.
"""

from datetime import datetime, timedelta
from random import Random

from wreckon import codes
from wreckon.schemas import FEED_SCHEMAS, TABLE_SCHEMAS, VEHICLE_FIELDS

SKEWED_CRASH_ID = 7
CRASH_IDS = [*range(1, 120), 0, -5, 2**40, 2**62 + 1]

_MISSING = [None, "NA", "UNKNOWN", ""]
_RATINGS = [*codes.HEAVY_DAMAGE, "DAMAGED 4", "damaged 5", None, "NA"]
_VINS = [f"1FTRW08L{serial:09}" for serial in range(150)]
_CHOICES = {
    "crash_id": [*CRASH_IDS, *[SKEWED_CRASH_ID] * 60, *[None] * 6],
    "unit_nbr": [*[1, 2] * 6, 3, None],
    "veh_body_styl_id": [
        *codes.CAR_STYLES,
        *codes.TWO_WHEELER_STYLES,
        "VAN ",
        "BUS",
        *_MISSING,
    ],
    "vin": [
        *_VINS,
        *_VINS[:4] * 12,
        *[codes.PLACEHOLDER_VIN] * 30,
        *[
            "1HGCM82633A004352",
            "1hgcm82633a004352",
            "1M8GDM9AXKP042788",
            "1HGCM82633A00435O",
        ],
        *["1HGCM82633A004352 ", "1HGCM82633A", "1HGCM82633A00435🚗", *_MISSING],
    ],
    "veh_make_id": [
        *["ARROW"] * 40,
        *[f"MAKE {weight}" for weight in range(1, 12) for _ in range(weight)],
        *["ARRO", "ARROWS", "ÄRROW", "arrow", " ARROW ", "RAROW", " ", *_MISSING],
    ],
    "veh_dmag_scl_1_id": _RATINGS,
    "veh_dmag_scl_2_id": _RATINGS,
    "fin_resp_type_id": ["POLICY", "BOND", "NA", *_MISSING],
    "veh_lic_state_id": [*[f"S{number}" for number in range(28)], *_MISSING * 2],
    "veh_color_id": [*[f"C{number}" for number in range(12)], *_MISSING],
    "veh_mod_year": [1999, 2020, codes.UNKNOWN_MODEL_YEAR, None],
    "contrib_factr_id": ["TOO FAST", "DROWSY", *_MISSING],
    "prsn_injry_sev_id": [
        *codes.INJURIES,
        *[codes.NOT_INJURED] * 4,
        "killed",
        *_MISSING,
    ],
    "prsn_gndr_id": [*[codes.MALE, codes.FEMALE] * 3, "MALE ", *_MISSING],
    "drvr_lic_state_id": ["Northland", "Southland", "Unknown", *_MISSING],
    "prsn_ethnicity_id": ["GROUP A", "GROUP B", *_MISSING],
    "prsn_alc_rslt_id": ["Positive", "Positive", "Negative", "positive", "NA", None],
    "drvr_zip": [
        "07801",
        "7801",
        "07801-1234",
        " 07801",
        "10001",
        "20002",
        "99999",
        *_MISSING,
    ],
    "drvr_lic_type_id": [*codes.VALID_LICENSES, codes.UNLICENSED, None],
    "prsn_nbr": [1, 1, 1, 2, None],
    "prsn_age": [0, 17, 24, 25, 60, -1, codes.UNKNOWN_AGE, None],
    "prsn_rest_id": [codes.BELTED, codes.BELTED, codes.NO_RESTRAINT, "UNKNOWN", None],
    "charge": [
        *[
            "SPEEDING",
            "unsafe speed",
            " Speeding\t",
            "SPE ED",
            "overſpeed",
            "RED\r\nLIGHT",
        ],
        *[
            "red  light",
            'SAID "NO", LEFT',
            "C:\\",
            "straße",
            "NO\u00a0BELT",
            "#1",
            " ",
            "",
            None,
        ],
        "x " * 8_000 + "\nspeed",
    ],
    "offense_class": ["SPEED", "SIGNAL", " ", None, None],
    "damaged_property": [
        *[
            "NO DAMAGE",
            "piano damaged",
            "no damage\n",
            "NO  DAMAGE",
            "NO\u00a0DAMAGE",
            "FENCE",
        ],
        *['"GATE", POST', "柵", "123", "", None],
    ],
    "county": ["Ash", "Ash", "ash", "Birch", "", None],
    "road_id": [1, 1, 1, 2, 2**40, None],
    "east_m": [0, 0, -1, -100, 99, 100, 600, 2**31 - 1, None],
    "north_m": [0, 0, -1, 50, 150, 800, -(2**31), None],
    "speed_limit": [30, -1, None],
    "change_type": ["UPSERT", "UPSERT", "UPSERT", codes.DELETE, "delete"],
}

# Timestamps near a year boundary, a leap day, both daylight-saving transitions and mid-year.
_BASE_TIMESTAMPS = [
    datetime(2023, 3, 12, 1, 30),
    datetime(2023, 11, 5, 0, 30),
    datetime(2023, 12, 31, 23, 30),
    datetime(2024, 2, 29, 23),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 6, 30, 23),
]
_TICK = timedelta(microseconds=1)
_HOUR = timedelta(hours=1)
_OFFSETS = [
    0 * _HOUR,
    _TICK,
    _HOUR,
    _HOUR + _TICK,
    3 * _HOUR + _TICK,
    5 * _HOUR + 2 * _TICK,
]
_DELAYS = [
    -_TICK,
    0 * _HOUR,
    _HOUR,
    30 * _HOUR,
    720 * _HOUR,
    720 * _HOUR + _TICK,
    3_000 * _HOUR,
]

_EDGE_CASE_IDS = [
    "007",
    "+7",
    " 7",
    "7.0",
    "1e3",
    "٧",
    "2147483648",
    "9" * 18,
    "9" * 19,
    "CRASH_ID",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate records for all eight tables, keyed by table name."""
    random = Random(seed)
    crashes = [
        _random_crash(random, crash_id)
        for crash_id in [*CRASH_IDS[5:], *range(500, 700)]
    ]
    crash_times = {crash["crash_id"]: crash["crash_ts"] for crash in crashes}
    charges = [_random_record(random, "charges") for _ in range(400)]
    for charge in charges[20:]:
        charge["filed_ts"] = (
            crash_times.get(charge["crash_id"]) or _BASE_TIMESTAMPS[0]
        ) + random.choice(_DELAYS)
    tables = {
        "units": [_random_record(random, "units") for _ in range(400)],
        "primary_person": [
            _random_record(random, "primary_person") for _ in range(400)
        ],
        "charges": charges,
        "damages": [_random_record(random, "damages") for _ in range(150)],
        "crashes": crashes,
        "unit_amendments": [
            _random_amendment(random, amendment_id) for amendment_id in range(200)
        ],
    }
    for records in tables.values():
        records += random.choices(records, k=30) + records[:1] * 20
        random.shuffle(records)
    areas = [("07801", "Ash", 900), ("10001", "Ash", None), ("20002", "Birch", 0)]
    tables["zip_areas"] = [
        dict(zip(TABLE_SCHEMAS["zip_areas"].names, area)) for area in areas
    ]
    tables["delivery_lines"] = _random_delivery_lines(random, tables)
    return tables


def _random_record(random: Random, table_name: str) -> dict:
    columns = [
        column for column in TABLE_SCHEMAS[table_name].names if column in _CHOICES
    ]
    record = {column: random.choice(_CHOICES[column]) for column in columns}
    if record["crash_id"] == SKEWED_CRASH_ID and record.get("unit_nbr"):
        record["unit_nbr"] = random.randint(1, 90)
    return record


def _random_timestamp(random: Random) -> datetime:
    return random.choice(_BASE_TIMESTAMPS) + random.choice(_OFFSETS)


def _random_crash(random: Random, crash_id: int) -> dict:
    crash_ts = _random_timestamp(random)
    return _random_record(random, "crashes") | {
        "crash_id": crash_id,
        "crash_ts": crash_ts if random.random() < 0.95 else None,
        "reported_ts": crash_ts + random.choice(_DELAYS),
    }


def _random_amendment(random: Random, amendment_id: int) -> dict:
    record = _random_record(random, "unit_amendments")
    if record["change_type"] == codes.DELETE or random.random() < 0.4:
        record |= dict.fromkeys(VEHICLE_FIELDS)
    if amendment_id % 3 == 0 or None in (record["crash_id"], record["unit_nbr"]):
        record |= {"crash_id": SKEWED_CRASH_ID, "unit_nbr": 1}
    timestamps = {
        "amended_ts": _random_timestamp(random),
        "received_ts": _random_timestamp(random),
    }
    return record | timestamps | {"amendment_id": amendment_id}


def _random_delivery_lines(random: Random, tables: dict[str, list[dict]]) -> list[dict]:
    files = {("weather", "0.csv"): ['broken"'], ("units", "header_only.csv"): []}
    for feed, schema in FEED_SCHEMAS.items():
        for file_index in range(5):
            records = random.sample(tables[feed], 100)
            rows = [[record[column] for column in schema.names] for record in records]
            files[feed, f"{file_index}.csv"] = [
                _random_csv_line(random, row) for row in rows
            ]
    lines = []
    for (feed, file_name), texts in files.items():
        arrival_ts = random.choice(_BASE_TIMESTAMPS[:3])
        for line_nbr, text in enumerate(["CRASH_ID,UNIT_NBR", *texts], start=1):
            line = [
                len(lines),
                feed,
                file_name,
                line_nbr,
                arrival_ts + line_nbr % 2 * _HOUR,
                text,
            ]
            lines.append(dict(zip(TABLE_SCHEMAS["delivery_lines"].names, line)))
    return lines


def _random_csv_line(random: Random, values: list) -> str:
    def quote_field(text: str) -> str:
        needs_quotes = '"' in text or "," in text or random.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    fields = [
        "" if value is None else " ".join(str(value).splitlines()) for value in values
    ]
    if random.random() < 0.05:
        fields[random.randrange(2)] = random.choice(_EDGE_CASE_IDS)
    line = ",".join(map(quote_field, fields))
    malformed = [
        "",
        f"{line},",
        f'{line}"',
        f'"{line}',
        f' "x",{line}',
        line.partition(",")[2],
    ]
    return random.choice(malformed) if random.random() < 0.1 else line
