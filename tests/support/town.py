"""Small synthetic source tables for tests, including edge cases and malformed rows."""

import datetime
import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from segmentlab.sources.tables import (
    CODE_SUBJECTS,
    EXPORT_LINES,
    PARCELS,
    SALES,
    SAVED_EXTRACT_LINES,
    SCHEMAS,
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
}
FIRST_PARCEL = 5_000_000_000
N_PARCELS = 700
LOCATION_CENTROIDS = [
    (33.7, -117.8),
    (34.0, -118.3),
    (34.2, -119.0),
    (34.6, -118.1),
    (34.1, -117.9),
]
ZONING = [
    "R1",
    "r1",
    " R1 ",
    "",
    "é",
    "e\u0301",
    'a, "b"\\c\nd',
    "007",
    "#1",
    "x" * 10_000,
    None,
]

HEADER = (
    "parcelid,bathroomcnt,bedroomcnt,calculatedfinishedsquarefeet,fips,latitude,longitude,"
    "propertycountylandusecode,propertyzoningdesc,yearbuilt,taxvaluedollarcnt,logerror,"
    "transactiondate"
)


def make_export_line(
    parcel="7", area="1500.0", zoning="R1", error="0.02", date="2017-03-21"
) -> str:
    return f"{parcel},2.0,3,{area},6037,34e6,-118000000.,0710,{zoning},1978,+5.5E5,{error},{date}"


GOOD_LINES = [
    make_export_line(),
    make_export_line(),
    make_export_line(parcel="", area="", zoning='""', error="", date=""),
    make_export_line(
        parcel="-9223372036854775808", area='"12"', error="-.5", date="2016-02-29"
    ),
    make_export_line(zoning='" a, ""b"" \\"'),
    make_export_line(zoning=" 区画 "),
    make_export_line(zoning='"' + 'long "" note, ' * 2_000 + '"'),
    "," * 12,
]

# Intentionally malformed lines.
BAD_LINES = [
    HEADER,
    " ",
    make_export_line()[:20],
    make_export_line() + ",extra",
    make_export_line(zoning='"cut'),
    make_export_line(zoning='a"b'),
    make_export_line(zoning='"a"b'),
    make_export_line(parcel="9223372036854775808"),
    make_export_line(parcel="7.5"),
    *(make_export_line(area=area) for area in ("$5", '"1,850"', " 5", ".")),
    *(make_export_line(area=area) for area in ("NaN", "1e999", "1d", "0x1p3")),
    *(
        make_export_line(date=date)
        for date in ("2017-02-30", "2017-3-1", "14/03/2017", "0000-01-01")
    ),
]


def build_source_tables() -> dict[str, list[dict]]:
    """Generate the rows of every source table. Columns omitted from a row are null."""
    rng = np.random.default_rng(5)
    parcels = [_make_parcel(i, rng) for i in range(N_PARCELS)]
    sales = [_generate_sale(parcel, rng) for parcel in parcels[:620] + parcels[:150]]
    sales += _generate_edge_case_sales(sales, rng)
    _inject_parcel_defects(parcels)
    sales = [{**sale, "id": i} for i, sale in enumerate(rng.permutation(sales))]

    descriptions = ["Single Family Residential", "single family residential"]
    descriptions += ["Single Family Residential ", 'Shop, "é"', None]
    tables = {
        f"{subject}type": [
            {f"{subject}typeid": code, f"{subject}desc": description}
            for code, description in enumerate(descriptions, start=1)
        ]
        for subject in CODE_SUBJECTS
    }
    files = {
        "mixed.csv": [
            HEADER,
            *GOOD_LINES,
            "",
            *BAD_LINES,
            make_export_line(date="2018-01-02"),
        ],
        "data first.csv": [make_export_line(), make_export_line(error="")],
        "blank+first.csv": ["", BAD_LINES[2]],
        "header only.csv": [HEADER],
    }
    tables[EXPORT_LINES] = [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ][::-1]
    return {
        **tables,
        SAVED_EXTRACT_LINES: [],
        PARCELS: parcels,
        SALES: sales + sales[:12],
    }


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table_name].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    for table_name, rows in tables.items():
        write_rows(folder / f"{table_name}.parquet", table_name, rows)
    return str(folder)


def _make_parcel(i: int, rng: np.random.Generator) -> dict:
    def value_or_null(value, probability):
        return value if rng.random() < probability else None

    region_idx = int(rng.integers(len(LOCATION_CENTROIDS)))
    latitude, longitude = (
        rng.normal(LOCATION_CENTROIDS[region_idx], 0.07) * 1e6
    ).round()
    bedrooms = float(rng.integers(1, 7))
    area = round(bedrooms * 450 * rng.lognormal(0, 0.3))
    return {
        **{
            f"{name}typeid": value_or_null(int(rng.integers(1, 7)), 0.4)
            for name in CODE_SUBJECTS
        },
        "parcelid": FIRST_PARCEL + i,
        "id": N_PARCELS - i,
        "propertylandusetypeid": value_or_null(int(rng.integers(2, 7)), 0.1) or 1,
        "bedroomcnt": bedrooms,
        "bathroomcnt": max(round(bedrooms + rng.normal(1, 1.2)), 0) / 2,
        "calculatedfinishedsquarefeet": area,
        "finishedsquarefeet12": value_or_null(area, 0.9),
        "latitude": latitude,
        "longitude": longitude,
        "fips": [6059, 6037, 6111, 6037, 6037][region_idx],
        "regionidzip": 90_000 + region_idx,
        "censustractandblock": 6.0371e13 + 1e6 * region_idx + i % 7,
        "yearbuilt": float(rng.integers(1900, 2017)),
        "assessmentyear": 2016.1,
        "taxvaluedollarcnt": round(area * 200 * rng.lognormal(0, 0.6)),
        "lotsizesquarefeet": value_or_null(round(rng.lognormal(9, 1)), 0.98),
        "unitcnt": value_or_null(1, 0.9),
        "fireplacecnt": value_or_null(1, 0.1),
        "garagecarcnt": value_or_null(2, 0.4),
        "garagetotalsqft": value_or_null(float(rng.integers(600)), 0.4),
        "hashottuborspa": value_or_null(1, 0.04),
        "poolcnt": value_or_null(1, 0.15),
        "taxdelinquencyflag": value_or_null(["Y", "y", "N", "Y ", "", "0"][i % 6], 0.1),
        "propertycountylandusecode": ["0710", "07E1"][i % 2],
        "propertyzoningdesc": ZONING[i % len(ZONING)],
    }


def _generate_sale(parcel: dict, rng: np.random.Generator) -> dict:
    error = 0.01 * parcel["bedroomcnt"] + 0.04 * rng.standard_t(3)
    sale_date = datetime.date(2017, 1, 1) + datetime.timedelta(int(rng.integers(385)))
    return {
        "parcelid": parcel["parcelid"],
        "logerror": round(error, 6),
        "transactiondate": sale_date,
    }


def _generate_edge_case_sales(
    sales: list[dict], rng: np.random.Generator
) -> list[dict]:
    """Generate a hot key with ties on the cutoff date, duplicates, nulls and unmatched parcels."""
    sale_dates = [datetime.date(2017, 12, 31)] * 12 + [datetime.date(2017, 6, 1)] * 380
    hot_key_sales = [
        {
            "parcelid": FIRST_PARCEL + 650,
            "logerror": rng.normal(0, 0.05),
            "transactiondate": sale_date,
        }
        for sale_date in sale_dates
    ]
    return [
        *hot_key_sales,
        *sales[200:210],
        {**sales[300], "parcelid": FIRST_PARCEL + 660},
        {**sales[301], "parcelid": None},
        {**sales[301], "parcelid": None},
        {**sales[302], "parcelid": 1},
        {**sales[303], "logerror": None},
        {**sales[303], "logerror": math.nan},
        {**sales[304], "transactiondate": None},
        {**sales[305], "parcelid": FIRST_PARCEL + 670, "transactiondate": None},
    ]


def _inject_parcel_defects(parcels: list[dict]) -> None:
    """Inject the same defects into sold and unsold parcels, and duplicate one under another ID."""
    defects = [
        {"latitude": None},
        {"longitude": math.nan},
        {"bedroomcnt": math.nan},
        {"taxvaluedollarcnt": None},
        {"propertylandusetypeid": None},
        {"fips": 6999.7, "regionidzip": 1},
        {"fips": None, "regionidzip": math.nan},
        {"yearbuilt": 2020.9},
        {"taxvaluedollarcnt": 9e7},
        *[{"calculatedfinishedsquarefeet": 0}] * 6,
    ]
    for offset, defect in enumerate(defects):
        parcels[400 + offset].update(defect)
        parcels[680 + offset].update(defect)
    parcels[450] = {"parcelid": FIRST_PARCEL + 450, "id": 0}
    parcels[650]["propertylandusetypeid"] = 1
    parcels[660] = {**parcels[300], "parcelid": FIRST_PARCEL + 660, "id": -1}
