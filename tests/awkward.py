"""Edge-case rows that are accepted as input. All data, including the malformed lines, is synthetic."""

import math
import random

from tests.support import Reading, make_timestamp, make_line_rows, make_reading

NAN = math.nan
CLEAR = "sky is clear"
CITIES = (
    "Tie Town",
    "𝔘nter/über 100%",
    " padded ",
    "a,b",
    "",
    "Far Away",
    "Chatham",
    "No Zone",
    "Twin A",
    "Twin B",
)


def tables() -> dict[str, list[tuple]]:
    return {
        "city_attributes": [
            (10**6 + 2 * i, *row) for i, row in enumerate(_make_attributes())
        ],
        "zone_anchors": [
            (5001, "Asia/Kathmandu", 85.0, 11.0),
            (5000, "America/St_Johns", 86.0, 10.0),
            (5002, "Pacific/Chatham", -85.0, 179.5),
            (5003, "Pacific/Kiritimati", -85.0, 179.5),
            (5004, "Nope/Zone", -85.0, 0.0),
            (5005, "+05:00", -85.0, 20.0),
            (5006, "europe/london", -85.0, 40.0),
            (5007, "EST", 500.0, -700.0),
            (-1, "Australia/Lord_Howe", -0.0, 1e-05),
        ],
        "gazetteer": [
            (900002, "East", "Eastland", 85.0, 11.0),
            (900001, "North", "North/Land = 100%", 86.0, 10.0),
            (900000, None, None, 85.0, 10.0),
        ],
        "known_nations": [
            ("Unplaced", "Lookup Land"),
            ("Twin A", " eastland "),
            ("", "Blank"),
            ("Chatham", ""),
        ],
        "attribute_lines": make_line_rows(
            {
                "z2.csv": [
                    "Tie Town,1,1",
                    "Tie Town,1,1",
                    "Twin A,0.0,-0",
                    "Unplaced, 4.5e1 ,+7.,extra",
                    "",
                    ",1,2",
                ],
                "z1.csv": [
                    "",
                    "Twin A,9,9",
                    "Huge,1e999,0",
                    "Short,1",
                    '"a,b",1,2',
                    "Nan,NaN,1",
                    "Chatham,-85,179",
                ],
            }
        ),
        "temperature_lines": _make_temperature_lines(),
        "description_lines": _make_description_lines(),
        "readings": _make_readings(),
    }


def _make_attributes() -> list[tuple]:
    chained_cities = [
        (f"Chain {(37 * i) % 101:03d}", 80.0, round(0.02 * i, 2)) for i in range(101)
    ]
    colocated_cities = [(f"Crowd {i}", 81.0, 81.0) for i in range(12)]
    return [
        ("Tie Town", 1.0, 1.0),
        ("Tie Town", 85.0, 10.0),
        ("Tie Town", NAN, 3.0),
        ("Tie Town", 3.0, math.inf),
        ("Unplaced", None, 2.0),
        (None, 5.0, 5.0),
        ("𝔘nter/über 100%", 85.0, 11.25),
        (" padded ", 0.0, -0.0),
        ("a,b", -85.0, 21.0),
        ("", -85.0, 41.0),
        ("Far Away", 900.0, -900.0),
        ("Chatham", -85.0, 179.0),
        ("No Zone", -85.0, 0.5),
        ("Twin A", 85.0, 12.0),
        ("Twin B", 85.0, 12.0),
        ("Off the chain", 80.0, 2.020001),
        *chained_cities,
        *colocated_cities,
    ]


def _make_temperature_lines() -> list[tuple]:
    header = "2017-07-01 12:00:00,Tie Town,,Twin A,Tie Town,Unplaced"
    cells = ["173.15", "373.15", "173.14", " 280.5 ", "+281.", "2.8e2", ".28E3"]
    cells += [
        "1e999",
        "NaN",
        "280d",
        "0x1p8",
        " ",
        ".",
        "281.2K",
        "7.5",
        "0",
        "-9999",
        "28125",
        "35025",
    ]
    invalid_times = [
        "2017-02-30 00:00:00",
        "2017-2-3 1:00:00",
        "2017-01-01 24:00:00",
        "2017-01-01 00:00:00Z",
        "",
        "٢",
    ]
    seasonal_lines = [
        f"{year}-{month:02d}-01 {hour:02d}:15:00" + f",{kelvin}" * 5
        for year in (2016, 2017)
        for month, kelvin in ((1, 270.1), (5, 260), (6, 330.225), (10, 340))
        for hour in range(24)
    ]
    base_series = [
        (make_timestamp("2016-02-01", hours=hour), 270 + hour / 8) for hour in range(45)
    ]
    copied_series_lines = [
        f"{time},{kelvin},{kelvin}e0,{kelvin + (hour < 5)},{kelvin + 2 * (hour < 6)}"
        + f",{kelvin}" * 2 * (hour < 23)
        for hour, (time, kelvin) in enumerate(base_series)
    ]
    files = {
        "copies.csv": [
            "t,Gauge,Same,Just similar,Not quite,Brief,Brief too",
            *copied_series_lines,
            *copied_series_lines[:9],
        ],
        "copied again.csv": [
            "t,Elsewhere",
            *[f"{time},{kelvin}" for time, kelvin in base_series],
        ],
        "odd cells.csv": [
            header,
            *[f"2017-01-05 17:00:00,{cell},280,{cell},281,282" for cell in cells],
            *[f"{time},280,280,280,280,280" for time in invalid_times],
            header,
            "",
            "2017-07-05 17:00:00",
            "2017-07-05 17:00:00,300",
            "2017-07-05 07:00:00,301,,302,303,304,305,306",
        ],
        "_seasons/100%+é~.csv": [
            "t,Twin B,𝔘nter/über 100%, padded ,Chatham,Far Away",
            *seasonal_lines,
        ],
        "header only": ["datetime,Twin B"],
        "no cities": ["", "2017-01-01 00:00:00,280"],
    }
    offset_rows = [
        ("late start", 40, "t,Twin B"),
        ("late start", 90, "1999-07-01 07:00:00,290"),
    ]
    return make_line_rows(files) + offset_rows


def _make_description_lines() -> list[tuple]:
    lines = ["time,Chatham,Twin A,Twin A,,Unplaced,Tie Town"]
    for hour in range(24 * 96):
        time = make_timestamp("2017-02-27", hours=hour)
        description = CLEAR if time.hour < 9 and time.day <= 15 else "Sky is Clear"
        lines.append(
            f"{time},{CLEAR},{description},{description},{CLEAR},{CLEAR},{CLEAR if time < make_timestamp('2017-05-15') else ' '}"
        )
    off_hour_lines = ["t,Chatham", '2017-03-01 00:30:00,"haze"', "junk", "t,Chatham"]
    rows_with_gaps = [
        ("gaps", 7, "t,Twin B"),
        ("gaps", 10**12, "2017-03-01 00:00:00,fog"),
    ]
    return (
        make_line_rows({"spring.csv": lines, "between.csv": off_hour_lines})
        + rows_with_gaps
    )


def _make_readings() -> list[Reading]:
    rng = random.Random(5)
    temperatures = [280.0] * 12 + [
        288.0,
        272.0,
        280.125,
        173.15,
        373.15,
        373.16,
        NAN,
        None,
    ]
    descriptions = [CLEAR] * 4 + [CLEAR + " ", "fog", "", None]
    intervals = [
        0,
        1e-6,
        0.5,
        600,
        *[3600 * hours for hours in (1, 1, 1, 3, 6, 7, 24, 36)],
        36 * 3600 + 1,
        2e6,
    ]
    readings = []
    for station, city in enumerate([*CITIES, "Unplaced", "Unheard of", None], -3):
        seconds = 0
        for _ in range(350):
            seconds += rng.choice(intervals)
            time = (
                make_timestamp("2015-12-31", seconds=seconds)
                if rng.random() > 0.02
                else None
            )
            values = rng.choice(temperatures), rng.choice(descriptions)
            station_id = -abs(station) if rng.random() > 0.05 else -50
            readings.append(
                make_reading(
                    city,
                    time,
                    *values,
                    station_id,
                    delay_hours=rng.choice([-1, 0, 1, 48, 48.01, 900]),
                )
            )
    readings += [
        make_reading("Twin A", time, station=2**62)
        for time in ("1969-12-31 23:59:59", "1970-01-01", "2099-07-01")
    ]
    readings += [
        make_reading(
            "Twin B",
            make_timestamp("2016-08-01", hours=hour),
            300.0 + hour % 3,
            station=777,
        )
        for hour in range(300)
    ]
    readings += [
        make_reading("Twin B", None, station=778),
        make_reading("Silent", "2017-01-01", None, None, station=779),
    ]
    return readings + rng.choices(readings, k=300) + [readings[40]] * 200
