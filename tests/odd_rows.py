"""Generate small tables of edge cases that still conform to their schemas.

All names, addresses and malformed text are synthetic test data. Timestamps are drawn from a
small set of values so that ties and exact boundary values are common.
"""

import random
from datetime import date, datetime, timedelta

PLAIN_STORES = ["alder", "birch", "cedar", "dune"]
EDGE_CASE_STORES = [
    *(
        "",
        " ",
        "Alder",
        "a/b",
        "..",
        "_hidden",
        "50%25+x",
        "dt=1",
        "c:d",
        "[*]{?}",
        "x~",
        "~",
    ),
    *("two\nlines", "é￮", "é\U0001f6d2", "long" * 90, "__HIVE_DEFAULT_PARTITION__"),
]
MAC_ADDRESSES = [
    f"{octet:02X}:11:22:33:44:{octet * 7 % 256:02X}" for octet in range(160, 184)
]
EDGE_CASE_MAC_ADDRESSES = [
    *(
        None,
        None,
        "00:00:00:00:00:00",
        "00:00:00:00:00:00",
        "00-00-00-00-00-00",
        "",
        " ",
        "mac",
    ),
    *(
        MAC_ADDRESSES[0].lower(),
        MAC_ADDRESSES[1].replace(":", "-"),
        f" {MAC_ADDRESSES[2]} ",
    ),
    *(
        f"{MAC_ADDRESSES[3]}\n",
        MAC_ADDRESSES[4][:11],
        'a,"b"',
        "a\r\nb\rc",
        "#1",
        "\\N",
        "\x00\x01",
    ),
    *("﻿A0", "ＡＡ:11:22:33:44:55", "ﬀ:11:22:33:44:55", '"', '""', "junk" * 2000),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "first_seen",
        "2024-03-10",
        "2024-03-10T09:00:00",
        "\t2024-03-10 09:00:00",
    ),
    *(
        "2024-03-10 09:00:00\n",
        "2024-3-10 9:00:00",
        "2024-02-30 09:00:00",
        "2024-03-10 24:00:00",
    ),
    *(
        "2024-03-10 09:00:60",
        "2024-03-10 09:00:00.5",
        "2024-03-10 09:00:0Z",
        "0000-00-00 00:00:00",
    ),
    *(
        "٢٠٢٤-03-10 09:00:00",
        "1970-01-01 00:00:05",
        "1969-12-31 23:59:59",
        "2025-02-27 09:00:00",
    ),
]
SIGNAL_STRENGTHS = [None, -1, 0, 127, -128, -71, -70, -69, -55, -40, -9]
DAYS = [
    *(date(2023, 2, 27), date(2023, 11, 1), date(2023, 12, 31)),
    *(date(2024, 1, 1) + timedelta(weeks=week) for week in range(7)),
    *(date(2024, 2, 18) + timedelta(days) for days in range(15)),
]
SCAN_DAYS = [date(2024, 2, 29), *(date(2024, 3, day) for day in (2, 9, 10, 10, 11, 14))]
FILE_NAMES = ["a.csv"] * 8 + [
    "b.csv",
    "a.csv.metadata",
    "metadata",
    "_x.gz",
    ".a b%.csv",
    "a.CSV",
]


class EdgeCaseRowGenerator:
    """Generate reproducible random rows for each table from a seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def mostly(
        self, typical_values: list, edge_cases: list, edge_case_rate: float = 0.15
    ):
        return self.pick(
            edge_cases if self.random.random() < edge_case_rate else typical_values
        )

    def store(self) -> str:
        return self.mostly(PLAIN_STORES, EDGE_CASE_STORES)

    def address(self) -> str | None:
        return self.mostly(MAC_ADDRESSES, EDGE_CASE_MAC_ADDRESSES, 0.25)

    def span(self, day: date) -> tuple[datetime, datetime]:
        hour = self.pick([0, 2, 9, 9, 10, 23])
        seconds = self.pick([0, 60, 61, 1800, 2100, 3599])
        start = datetime(day.year, day.month, day.day, hour) + timedelta(
            seconds=seconds
        )
        return start, start + timedelta(
            seconds=self.pick([-90, 0, 59, 299, 300, 1800, 14400])
        )

    def text(self, ts: datetime) -> str | None:
        return self.mostly([f" {ts}", f"{ts}", f"  {ts} "], EDGE_CASE_TIMESTAMPS, 0.05)

    def scan(self) -> tuple:
        start, end = self.span(self.mostly(SCAN_DAYS, [date(1969, 12, 31)], 0.01))
        delay = self.pick(
            [0, 0.5, 600, 600, 3600, 3600.001, 10800, 10801, 86400, 400_000, -1, -60]
        )
        timestamps = map(self.text, (start, end))
        received_at = end + timedelta(seconds=delay)
        return (
            self.store(),
            self.address(),
            *timestamps,
            self.pick(SIGNAL_STRENGTHS),
            received_at,
        )

    def visit(self) -> tuple:
        store, day = self.store(), self.pick(DAYS)
        timestamps = map(self.text, self.span(self.mostly([day], DAYS, 0.03)))
        path = f"visits/{store}/dt={day}/{self.pick(FILE_NAMES)}"
        return (
            store,
            day,
            self.address(),
            *timestamps,
            self.pick(SIGNAL_STRENGTHS),
            path,
        )

    def line(self) -> str:
        timestamps = map(
            self.text, self.span(date(2024, 4, 27) + timedelta(self.pick(range(9))))
        )
        power = self.mostly(
            SIGNAL_STRENGTHS, ["-60dBm", "-60.5", "+5", "1234567890", " -007 ", "-"]
        )
        fields = [
            "" if field is None else str(field)
            for field in (self.address(), *timestamps, power)
        ]
        malformed_lines = [
            "",
            "  ",
            "\t",
            ",,,",
            " mac ,x",
            ",".join(fields[:3]),
            ",".join(fields * 2),
        ]
        return self.mostly([",".join(fields)], malformed_lines)

    def upload(self, upload_id: int) -> tuple:
        store = self.store()
        header = "mac, first_seen, last_seen, power"
        first_line = self.pick([header, header, f"﻿{header}", self.line()])
        body = self.pick(["\n", "\r\n", "\r"]).join(
            [first_line, *(self.line() for _ in range(15))]
        )
        path = f"{self.pick(['scans/', '', '_', '../'])}{store}/{upload_id}/{self.pick(FILE_NAMES)}"
        return (
            path,
            store,
            datetime(2024, 5, 4),
            self.mostly([body, f"{body}\n"], [None, ""]),
        )

    def campaign(self, campaign_id: int) -> tuple:
        start = self.pick(DAYS + SCAN_DAYS)
        edge_case_dates = [
            None,
            " 2024-02-01",
            "2024-2-1",
            "2024-02-30",
            "1900-01-01",
            "9999-12-31",
        ]
        dates = [
            self.mostly([str(day)], edge_case_dates, 0.08)
            for day in (start, start + timedelta(self.pick([-1, 0, 1, 6, 20])))
        ]
        name = self.pick([None, "", "sale", "sale", "../../x", "é/\n", "n" * 400])
        kind = self.mostly(["compareAll"], [None, "compareall", "other"])
        store = self.mostly([self.store()], [None, "unknown"], 0.1)
        return (
            campaign_id,
            store,
            name,
            kind,
            *dates,
            datetime(2024, 1, self.pick([1, 2])),
        )

    def request(self, request_id: int) -> tuple:
        job = self.mostly(["daily", "weekly", "weekly", "monthly"], [None, "Daily"])
        stores = [
            self.mostly([self.store()], [None, "unknown"])
            for _ in range(self.pick(range(5)))
        ]
        return (
            request_id,
            job,
            self.span(self.pick(DAYS))[0],
            self.mostly([stores], [None], 0.05),
        )

    def repeated(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.random.choices(rows, k=len(rows) // 10)

    def tables(self) -> dict[str, list[tuple]]:
        groups = ["north", "north", "", "alder", None]
        labels = ["customer", "passerby", "staff", "fixture", "Staff", "unsure", None]
        registered_stores = [
            *PLAIN_STORES[:3],
            *self.random.sample(EDGE_CASE_STORES, 12),
            "silent",
        ]
        opted_out_macs = [
            *self.random.sample(EDGE_CASE_MAC_ADDRESSES, 15),
            MAC_ADDRESSES[5],
            MAC_ADDRESSES[5].lower(),
        ]
        uploads = [self.upload(i) for i in range(80)]
        duplicate_uploads = [(f"again/{path}", *rest) for path, *rest in uploads[:8]]
        return {
            "scans": self.repeated([self.scan() for _ in range(1500)]),
            "visit_history": self.repeated([self.visit() for _ in range(2500)]),
            "scan_files": uploads + duplicate_uploads,
            "stores": [
                (store, self.pick(groups), self.pick(groups))
                for store in registered_stores
            ],
            "campaigns": [self.campaign(i) for i in range(40)],
            "run_requests": self.repeated([self.request(i) for i in range(80)]),
            "device_labels": [
                (i, self.store(), self.address(), self.pick(labels)) for i in range(150)
            ],
            "opt_outs": [
                (*request, datetime(2024, 4, 1))
                for request in enumerate(opted_out_macs)
            ],
        }
