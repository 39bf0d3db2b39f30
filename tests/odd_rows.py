"""Synthetic edge-case rows appended to the sample tables for testing.

The dates, numbers and names that look malformed are intentionally so.
"""

from datetime import datetime, timedelta
from math import inf, nan

from tests.dense import EXPOSURE_MEASURES

NOON = datetime(2023, 1, 2, 12)
WEEK = timedelta(days=7)
TICK = timedelta(microseconds=1)

BAD_DATES = [
    *[
        "2022-11-3",
        "2022-11-03 ",
        " 2022-11-03",
        "2022-11-03\n",
        "2022-11-03T00",
        "+2022-11-03",
    ],
    *[
        "0000-01-01",
        "2023-02-29",
        "2022-00-10",
        "2022-11",
        "2022",
        "２０２２-11-03",
        "2022-11-3 ",
    ],
]
BAD_NUMBERS = [
    *["1e3", "+5", " 5", "5 ", "5\n", "NaN", "Infinity", "5d"],
    *["1.2.3", "-", ".", "-.", "٥"],
]
BAD_QUOTE_DATES = [
    *[
        "jul 1, 2019",
        "JUL 1, 2019",
        "July 1, 2019",
        "Jul  1, 2019",
        "Jul 1,2019",
        "Jul 0, 2019",
    ],
    *["Feb 29, 1900", "Jul 1, 0000", "Foo 1, 2019"],
]
EDGE_CASE_NAMES = [
    *["", " ", 'say "hi", twice', "two\nlines", "cr\r\nlf", "tab\there", "#x\\"],
    # These two sort differently by code point and by UTF-16 code unit.
    *["\U0001f600", "～"],
]

_FEED_ROWS = [
    *[("Odd dates", 1, text, 50.0, NOON) for text in BAD_DATES],
    *[
        ("Odd values", 1, "2022-11-15", v, NOON)
        for v in (inf, -inf, nan, nan, None, -3.0, 0.0, -0.0)
    ],
    *[
        (name, 2, "2022-11-15", 40.0 + i, NOON)
        for i, name in enumerate(EDGE_CASE_NAMES)
    ],
    *[
        (name, 2, "2023-01-15", 30.0 - i, NOON)
        for i, name in enumerate(EDGE_CASE_NAMES)
    ],
    *[
        ("Edges", -(2**53), day, float(i + 1), NOON)
        for i, day in enumerate(
            [
                "2021-11-29",
                "2021-11-30",
                "2022-11-29",
                "2022-11-30",
                "2023-11-29",
                "2023-11-30",
            ]
        )
    ],
    ("Before only", None, "2022-01-03", 7.0, NOON),
    ("Before only", None, "2022-01-03", 7.0, NOON + 100 * WEEK),
    ("After only", 0, "2023-01-03", 7.0, NOON),
    ("Zero base", 1, "2022-11-03", 0.0, NOON),
    ("Zero base", 1, "2023-03-03", 9.0, NOON),
    ("Zero base", 1, "2026-03-03", 9.0, datetime(2026, 1, 1)),
    ("Zero base", 1, "2026-03-04", 8.0, datetime(2026, 1, 1) - TICK),
    *[
        ("Resent", 3, "2022-12-01", 10.0 + i, NOON + delay)
        for i, delay in enumerate([0 * WEEK, WEEK, WEEK + TICK])
    ],
    *[(f"Lone {i}", 999, f"2022-0{i + 1}-10", 5.0 * i, NOON) for i in range(3)],
]

_SPECIAL_CHARS_ID = 'Q "odd",\tid\r\n\\ '
_EDGE_CASE_CODES = ["zz-1003", "z", "", "\U0001f600z-0001"]
_MONTHS = [
    f"{year}-{month:02d}" for year in range(2016, 2021) for month in range(1, 13)
]

EDGE_CASE_ROWS = {
    "sector_postings": _FEED_ROWS,
    "adjusted_postings": _FEED_ROWS,
    "remote_shares": _FEED_ROWS,
    "series_catalog": [
        (_SPECIAL_CHARS_ID, 'A "quoted",\nname', "quotes", 1.0, None),
        ("", "Namesake", "quotes", 1.0, []),
        (
            "ODD",
            "Namesake",
            "observations",
            1.0,
            [None, "ODD", "", "UNKNOWN", "FLAT", "FLAT"],
        ),
        ("FLAT", "Month", "observations", 1.0, ["QBROAD", "ODD"]),
        ("GAPS", "", "daily", -2.0, ["QBROAD"]),
        ("HUGE", "Huge", "daily", inf, ["QBROAD"]),
        ("ELSEWHERE", "Wrong feed", "Quotes", 1.0, ["QBROAD"]),
    ],
    "price_quotes": [
        (series_id, day, None, "", " ", close, "#", "-", NOON + delay)
        for series_id in (_SPECIAL_CHARS_ID, "", "ELSEWHERE")
        for day, close, delay in [
            ("Mar 01, 2019", "1,2,3.", TICK),
            ("Mar 1, 2019", "999", 0 * TICK),
            ("Apr 30, 2019", "-.5", TICK),
            ("Apr 9, 2019", "7", WEEK),
            ("May 1, 2019", "9", TICK),
            ("May 1, 2019", "10", TICK),
            ("Feb 29, 1600", "4", TICK),
            ("Oct 10, 1582", "3", TICK),
            *[("Jun 1, 2019", text, TICK) for text in BAD_NUMBERS],
            *[(text, "5", TICK) for text in BAD_QUOTE_DATES],
        ]
    ],
    "series_observations": [
        *[("ODD", text, "5", NOON) for text in BAD_DATES],
        *[("ODD", "2021-01-01", text, NOON + WEEK) for text in BAD_NUMBERS],
        *[("ODD", "2021-01-01", text, NOON) for text in ("5", "5.0", "05.", "0", "-0")],
        *[
            ("ODD", f"{month}-01", str(i * i % 17), NOON)
            for i, month in enumerate(_MONTHS)
        ],
        *[("FLAT", f"{month}-01", "0.1", NOON) for month in _MONTHS],
        ("ODD", "0001-01-01", "1", NOON),
        ("ODD", "9999-12-31", "2", NOON),
    ],
    "daily_series": [
        *[("GAPS", text, 1.0, NOON) for text in BAD_DATES],
        ("GAPS", "2018-10-31", nan, NOON),
        ("GAPS", "2018-11-04", 2.0, NOON),
        ("GAPS", "2018-11-04", inf, NOON),
        ("GAPS", "2019-03-01", 1e-7, NOON),
        ("GAPS", "2019-06-01", None, NOON),
        ("HUGE", "2019-06-01", 0.0, NOON),
        ("HUGE", "2019-07-01", 1.0, NOON),
    ],
    "occupation_scores": [
        *[
            (code, measure, None, 0.05 * (i + j % 3))
            for i, code in enumerate(["zz-0001", "zz-0002", *_EDGE_CASE_CODES])
            for j, measure in enumerate(EXPOSURE_MEASURES)
        ],
        *[("zz-0001", "ability", None, score) for score in (0.7, 0.7, inf, nan, None)],
        ("zz-0001.01", "rating", None, 0.9),
        ("zz-0009", "observed", None, nan),
        ("zz-0008", "Ability", None, 1.0),
        (None, "ability", None, 1.0),
    ],
    "code_crosswalk": [
        *[("zz-0001", new_code) for new_code in ("zz-0002", "zz-0002", None)],
        ("zz-0002", "zz-0001"),
        ("zz-0002", "zz-0002"),
        (None, "zz-1003"),
        ("", ""),
        ("\U0001f600", "shared"),
        ("～", "shared"),
        *[(f"chain {i}", f"chain {i + step}") for i in range(40) for step in (0, 1)],
    ],
    "occupation_employment": [
        *[
            ("zz-0001", title, "detailed", "000000", "100")
            for title in (None, "\U0001f600", "～")
        ],
        *[
            ("zz-0002", "B", "detailed", "000000", employment)
            for employment in ("007", "1.0", "-1", " 1", "1\n", "")
        ],
        *[(code, None, "detailed", "000000", "250") for code in _EDGE_CASE_CODES],
        ("zz-0009", "", "detailed", "000000", "0"),
        ("zz-0010", "Unscored", "detailed", "000000", "5"),
        ("zz-0011", "Other industry", "detailed", "0", "5"),
    ],
    "sector_rules": [
        ("zz-0001", True, "\U0001f600"),
        ("zz-0002", False, "A prefix of seven never applies"),
        ("zz-0009", True, "No jobs"),
        ("zz-00", False, "～"),
        ("zz-10", True, "An exact rule is no prefix"),
        ("zz-", False, 'say "hi", twice'),
        ("zz", False, "Shadowed"),
        ("\U0001f600z", False, "two\nlines"),
        ("z", True, ""),
    ],
    "source_files": [],
}
