"""Small edge-case input tables for tests. All names, requests and malformed lines are synthetic."""

import json
import random
from datetime import date, datetime, time, timedelta

from tests.support import Match, make_match

HOT_TEAM = "Hub"
SIMILAR_NAMES = [HOT_TEAM, "hub", "Hub ", "", "NA", "draw", "Café", "Café"]
SPECIAL_CHAR_NAMES = [
    "North, Upper",
    'The "Reds"',
    "Two\nLines",
    "Ａ",
    "\U0001f981 Lions",
    "back\\slash",
]
INACTIVE_TEAMS = ["Quiet A", "Quiet B", "Quiet C"]
TEAMS = SIMILAR_NAMES + SPECIAL_CHAR_NAMES + INACTIVE_TEAMS

DAYS = [
    *(
        date(year, 6, 1)
        for year in (1872, 1899, 1950, 1999, 2005, 2010, 2015, 2016, 2019, 2021, 2023)
    ),
    *(
        date(year, 1, 1) - timedelta(days_before)
        for year in (2014, 2018, 2025)
        for days_before in (0, 1)
    ),
    date(2025, 8, 1),
]
HOT_DAY = date(2016, 6, 1)
NOON = datetime(2025, 8, 1, 12)

RESULTS_HEADER = (
    "date,home_team,away_team,home_score,away_score,tournament,city,country,neutral"
)


def build_edge_case_tables(seed=7):
    """Build tables with nulls, ties, duplicates and skew: a third of the matches are identical except for seq."""
    rng = random.Random(seed)
    seqs = rng.sample(range(-50, 1000), 298) + [2**62, -(2**62)]
    results = [
        _random_match(rng, seq, (SIMILAR_NAMES, SPECIAL_CHAR_NAMES, INACTIVE_TEAMS))
        for seq in seqs[100:]
    ]
    results += [make_match(seq, HOT_DAY, HOT_TEAM, "hub", 1, 1) for seq in seqs[:100]]
    results += [
        make_match(2000, "2020-02-29", "Never played", "Nor this", None, None),
        make_match(
            2001, "2020-03-01", "Withdrawn A", "Withdrawn B", 2**31 - 1, 2**31 - 2
        ),
    ]
    rng.shuffle(results)
    goals = [_random_goal(rng) for _ in range(400)] + [
        (HOT_DAY, HOT_TEAM, f"Player {n % 7}", n % 9 == 0) for n in range(200)
    ]
    rng.shuffle(goals)
    requested_teams = [*TEAMS, "Never played", "Unknown", None]
    return {
        "match_results": results,
        "goalscorers": goals,
        "result_lines": _make_result_lines(results),
        "goal_lines": _make_goal_lines(goals),
        "result_updates": _make_updates(rng, results),
        "fixtures": [
            (n, *rng.choices(requested_teams, k=2), rng.choice([True, False, None]))
            for n in range(150)
        ],
        "request_log": _make_requests(rng, requested_teams),
        "forecasts": _make_forecasts(rng, [row.seq for row in results]),
        "result_feed": _make_feed(rng, results),
        "goal_feed": _make_feed(
            rng, [(goal_id, *goal) for goal_id, goal in enumerate(goals)]
        ),
    }


def _maybe_null(rng, value):
    return None if rng.random() < 0.05 else value


def _random_match(rng, seq, team_groups):
    values = (
        rng.choice(DAYS),
        *rng.choices(rng.choice(team_groups), k=2),
        rng.randrange(4),
        rng.randrange(3),
        rng.choice(["Friendly", "friendly", "Cup", ""]),
        rng.choice([" padded ", "", "a\r\nb", "x" * 1500]),
        rng.choice(["NA", '"', "#1"]),
        rng.random() < 0.3,
    )
    return Match(seq, *(_maybe_null(rng, value) for value in values))


def _random_goal(rng):
    values = (
        rng.choice(DAYS),
        rng.choice([*TEAMS, "Goals only"]),
        rng.choice(["Ana", "ana", ""]),
        rng.random() < 0.2,
    )
    return tuple(_maybe_null(rng, value) for value in values)


def csv_line(values):
    def format_field(value):
        text = "NA" if value is None else str(value)
        return '"' + text.replace('"', '""') + '"' if set(text) & set(',"') else text

    return ",".join(map(format_field, values))


def _number_lines(files):
    return [
        (file_id, line_no, line)
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _make_result_lines(results):
    lines = [csv_line(row[1:]) for row in results]
    malformed = [
        "",
        RESULTS_HEADER,
        '2020-01-01,"A,B,1,0,Cup,X,Y,TRUE',
        "2021-02-29,A,B,1,0,Cup,X,Y,TRUE",
        "2020-01-01,A",
    ]
    return _number_lines(
        {
            2**40: [RESULTS_HEADER, *lines[:150]],
            -1: [RESULTS_HEADER, *malformed, *lines[150:]],
        }
    )


def _make_goal_lines(goals):
    files = {
        1: [
            "date,team,scorer,penalty",
            *map(csv_line, goals[:300]),
            "",
            "2016-06-01,Hub,Ana,yes",
            "2016-06-01,Hub",
        ],
        2: [
            'minute,"penalty",scorer,team,date',
            *(csv_line((90, *reversed(goal))) for goal in goals[300:]),
        ],
        3: ["date,team,scorer", "2016-06-01,Hub,Ana"],
        4: ["date,team,team,scorer,penalty", "2016-06-01,Hub,Hub,Ana,TRUE"],
    }
    return [*_number_lines(files), (5, 2, "2016-06-01,Hub,Ana,TRUE")]


def _make_updates(rng, results):
    target_seqs = rng.sample(
        [row.seq for row in results if row.home_team in SIMILAR_NAMES], 20
    ) + list(range(3000, 3010))
    rows = []
    for update_id in range(80):
        seq, *values = _random_match(
            rng, rng.choice(target_seqs), ([*SIMILAR_NAMES, "Newcomer"],)
        )
        rows.append(
            (
                update_id,
                NOON + timedelta(hours=rng.randrange(4)),
                seq,
                rng.random() < 0.25,
                *values,
            )
        )
    rows.append((80, NOON, 2001, True, *[None] * 9))
    return _with_redeliveries(rng, rows)


def _make_requests(rng, team_names):
    def random_payload():
        fields = dict(
            zip(("home_team", "away_team"), rng.choices([*team_names, 7], k=2))
        )
        if rng.random() < 0.6:
            fields["neutral"] = rng.choice([True, False, True, False, None, "true"])
        text = json.dumps(
            fields, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )
        return rng.choices(
            [text, text[:-3], f"[{text}]", f"{text} x", "", None], [30, 1, 1, 1, 1, 1]
        )[0]

    rows = [
        (n, NOON + timedelta(minutes=rng.randrange(-1500, 1500)), random_payload())
        for n in range(260)
    ]
    return _with_redeliveries(rng, rows)


def _make_forecasts(rng, seqs):
    def random_probability():
        if rng.random() < 0.05:
            return rng.choice([None, float("nan"), -0.1, 55.0, float("inf")])
        return rng.choice([0.0, 1.0, 0.07, 0.29, 0.57, rng.random(), rng.random()])

    rows = [
        (
            n,
            NOON + timedelta(hours=rng.randrange(2)),
            rng.choice(["wide", "Wide", ""]),
            rng.choice([*seqs, None, 9999]),
            *(random_probability() for _ in range(3)),
        )
        for n in range(900)
    ]
    return _with_redeliveries(
        rng, [*rows, (900, NOON, "only once", 2001, 0.2, 0.2, 0.2)]
    )


def _make_feed(rng, rows):
    """Build a feed with arrival timestamps and duplicate deliveries.

    Most rows arrive on their event date and the rest on a random date. Every timestamp
    falls at the very start or end of the day.
    """

    def random_arrival_time(event_date):
        arrival_date = (
            event_date if event_date and rng.random() < 0.7 else rng.choice(DAYS)
        )
        return datetime.combine(arrival_date, rng.choice([time.min, time.max]))

    return _with_redeliveries(
        rng,
        [
            (key, random_arrival_time(event_date), event_date, *rest)
            for key, event_date, *rest in rows
        ],
    )


def _with_redeliveries(rng, rows):
    delivered = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(delivered)
    return delivered
