"""Generate raw tables of edge-case rows. All content, including the corrupted pages and files, is synthetic test data.

Values have low cardinality, so ties, shared keys and duplicates are frequent. The keys are also skewed:
one facility and one registry id account for over a third of the rows.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from plumeledger.config import DATASET_HEADERS, SOURCE_LABELS
from plumeledger.sources.extracts import GAS_COLUMNS
from tests.support import csv_text, append_raw_file

MISSING_VALUES = [None, "", "NA", "N/A", "null", "NaN"]
EDGE_CASE_IDS = ["g1", "G1 ", "G" * 51, "77", "é", "\U0001f3ed", "\uff27"]
EDGE_CASE_NAMES = [
    "Inc.",
    "NULL",
    "Main Plant",
    "MAIN\u00a0PLANT, L.L.C.",
    "Main Plan",
    'Line\nBreak "Quoted", Ltd.',
    "Carriage\r\nReturn\\",
    " padded ",
    "Acie\u0301rie Ltée",
    "Aciérie",
    "Long " * 70,
    "Long " * 35 + "x" + "Long " * 35,
]
EDGE_CASE_YEARS = [
    "2019.0",
    " 2020 ",
    "2.021e3",
    "2020.5",
    "FY2020",
    "40000",
    "0",
    "-5",
    "32767",
]
EDGE_CASE_REGISTRY_IDS = [
    "0",
    "0.0",
    "12.0",
    "1,000",
    "pending",
    "-4",
    "9223372036854775807",
    "9223372036854775808",
]
EDGE_CASE_QUANTITIES = [
    "0",
    "-0",
    "0.004",
    "-0.005",
    "99999.995",
    "1.2E+03",
    " 7.5 ",
    "1,234.50",
    "withheld",
    "-150000",
    "0.01",
    "9999999999999999.99",
    "99999999999999999999",
]
PROVINCES = [
    "Averond",
    "Averond",
    "Brelmark",
    "Côte-Vélune",
    "Dunvarrek",
    "AVEROND",
    "P" * 51,
    None,
]
SECTORS = [
    "Bulk kiln firing",
    "Bulk kiln firing",
    "Ore digging",
    "Steel, rolled",
    "Pulp",
    "Resin",
    "Power",
    None,
]
PAGE_WITH_STRING_TOTAL = '{"recordsTotal":"3","data":[]}'
NUM_FACILITIES = 150
START_TIME = datetime(2026, 1, 1, tzinfo=UTC)


def write_edge_case_tables(output_dir, seed=0):
    """Write all six raw tables, each as a directory of three files."""
    generator = _TestDataGenerator(seed)
    tables = {
        "gas_reports": generator.repeating(generator.gas_report, 1500),
        "source_reports": generator.repeating(generator.source_report, 1200),
        "p2_records": generator.repeating(generator.p2_record, 1200),
        "gas_revisions": generator.repeating(generator.revision, 400),
        "p2_pages": generator.pages(),
        "landed_files": generator.files(),
    }
    for name, rows in tables.items():
        for part in range(3):
            append_raw_file(output_dir, name, rows[part::3])
    return str(output_dir)


class _TestDataGenerator(random.Random):
    def __init__(self, seed):
        super().__init__(seed)
        self.last_id = 0

    def next_id(self):
        self.last_id += 1
        return self.last_id

    def repeating(self, row_factory, count):
        rows = [row_factory() for _ in range(count)]
        return rows + self.choices(rows, k=count // 5)

    def dirty(self, value, edge_cases=(), rate=0.1):
        if self.random() < rate:
            return self.choice([*MISSING_VALUES, *edge_cases])
        return None if value is None else str(value)

    def site(self, num_facilities=NUM_FACILITIES):
        return 0 if self.random() < 0.4 else int(num_facilities * self.random() ** 2)

    def identity(self, site_id, first_year=2012):
        name = self.choice(
            [f"Works {site_id}", f"WORKS {site_id} Inc.", f"Old Mill {site_id // 2}"]
        )
        return {
            "ghgrp_id": self.dirty(f"G{site_id}", EDGE_CASE_IDS, 0.05),
            "report_year": self.dirty(self.randint(first_year, 2024), EDGE_CASE_YEARS),
            "facility_name": self.dirty(name, EDGE_CASE_NAMES, 0.2),
            "province": self.dirty(PROVINCES[site_id % len(PROVINCES)]),
            "npri_id": self.dirty(
                0 if site_id % 5 == 4 else 10 + site_id - (self.random() < 0.1),
                EDGE_CASE_REGISTRY_IDS,
            ),
            "naics_code": self.dirty(site_id % 7, ["9" * 21]),
            "naics_description": self.dirty(
                SECTORS[site_id // 3 % len(SECTORS)], ["S" * 301]
            ),
        }

    def quantity(self, max_value):
        return self.dirty(
            f"{self.uniform(0, max_value):.3f}", EDGE_CASE_QUANTITIES, 0.2
        )

    def gas_report(self, num_facilities=NUM_FACILITIES):
        row = self.identity(self.site(num_facilities))
        extra_columns = [
            name for name in GAS_COLUMNS if name not in row and self.random() < 0.15
        ]
        co2 = self.choice(
            [self.quantity(200_000), self.quantity(200_000), "100000", "25000", "800"]
        )
        return {
            **row,
            "total_co2e": co2,
            **{name: self.quantity(3) for name in extra_columns},
            "co2_tonnes": co2,
        }

    def source_report(self):
        return {
            **self.identity(self.site(NUM_FACILITIES + 30), first_year=2021),
            "source_code": self.dirty(
                self.choice(list(SOURCE_LABELS)), ["ec_wasteemissions", "C" * 101]
            ),
            "source_co2e": self.choice([self.quantity(1000), "25001"]),
        }

    def p2_record(self):
        site_id = self.site(2 * NUM_FACILITIES)
        flags = ["true", "false", "false", "TRUE", " true", "1"]
        return {
            **self.identity(site_id + 1000 * (site_id % 6 == 5)),
            "city": self.choice(["Here", "There"]),
            "has_p2_plan": self.dirty(self.choice(flags)),
            "has_p2_activity": self.dirty(self.choice(flags)),
        }

    def revision(self):
        filed_at = START_TIME + timedelta(
            days=self.randint(0, 40), hours=self.choice([0, 0, 23])
        )
        return {
            **self.gas_report(NUM_FACILITIES + 40),
            "revision_id": self.next_id(),
            "filed_at": None if self.random() < 0.1 else filed_at,
            "published_at": START_TIME + timedelta(days=31 * self.randint(1, 3)),
            "withdrawn": self.random() < 0.3,
        }

    def page_record(self):
        row = self.p2_record()
        fields = {
            "npriID": self.choice([row["npri_id"], 10 + self.site()]),
            "ghgrpID": row["ghgrp_id"],
            "year": self.choice([row["report_year"], 2024]),
            "facility": row["facility_name"],
            "province": self.choice(
                [{"en": row["province"], "fr": "x"}, {}, None, "flat"]
            ),
            "naics": {"id": 7, "en": row["naics_description"]},
            "hasP2Plan": self.choice([True, False, None, ""]),
            "remarks": [{"facility": "not this one"}],
        }
        return (
            self.choice([None, 5])
            if self.random() < 0.03
            else dict(self.sample(sorted(fields.items()), 7))
        )

    def pages(self):
        pages = []
        for fetch_id in range(40):
            total = self.randint(0, 9)
            for start in range(0, max(total, 1), 3):
                for _ in range(self.choice([0, 1, 1, 1, 1, 1, 2, 2, 3])):
                    records = [self.page_record() for _ in range(min(3, total - start))]
                    body = json.dumps(
                        {"recordsTotal": total, "data": records},
                        ensure_ascii=self.random() < 0.5,
                    )
                    malformed_bodies = [
                        None,
                        "",
                        body[:-1],
                        body + "x",
                        body + body,
                        f"[{body}]",
                        PAGE_WITH_STRING_TOTAL,
                    ]
                    pages.append(
                        {
                            "page_id": self.next_id(),
                            "fetch_id": fetch_id,
                            "page_start": start,
                            "page_length": 3,
                            "http_status": 503 if self.random() < 0.05 else 200,
                            "fetched_at": START_TIME,
                            "body_json": (
                                self.choice(malformed_bodies)
                                if self.random() < 0.15
                                else body
                            ),
                        }
                    )
        return pages

    def files(self):
        row_factories = {
            "gas": self.gas_report,
            "source": self.source_report,
            "p2": self.p2_record,
        }
        texts = [
            ("gas", None),
            ("p2", ""),
            ("source", "\ufeff"),
            ("water", "npri_id\n1\n"),
        ]
        for dataset, row_factory in list(row_factories.items()) * 10:
            columns = [*DATASET_HEADERS[dataset].items(), ("city", 'Note, "extra"')]
            self.shuffle(columns)
            columns = self.choice(
                [
                    columns,
                    columns,
                    columns,
                    columns[2:],
                    [*columns, ("city", columns[0][1])],
                ]
            )
            rows = [
                [row.get(name) for name, _ in columns]
                for row in self.repeating(row_factory, self.choice([0, 20, 40]))
            ]
            rows = [
                (
                    self.choice([row[:-3], [*row, "surplus"], []])
                    if self.random() < 0.1
                    else row
                )
                for row in rows
            ]
            text = csv_text(
                [header for _, header in columns], rows, self.choice(["\n", "\r\n"])
            )
            texts.append(
                (dataset, self.choice([text, "\ufeff" + text, text.rstrip("\r\n")]))
            )
        return [
            {
                "file_id": self.next_id(),
                "dataset": dataset,
                "file_name": "f.csv",
                "landed_at": START_TIME,
                "csv_text": text,
            }
            for dataset, text in texts + texts[-3:]
        ]
