"""A small dataset of edge cases. All rows are synthetic test data."""

import numpy as np

from tastemill.models.network import Network
from tests.helpers import SECONDS_PER_DAY, NAN, write_rows

GUEST, N_USERS, N_ITEMS = 0, 40, 48
LATEST_EPOCH_S = 1_700_000_000
HUGE_ID = 2**62 + 1

TRIALS = [
    (1, "dot", 3.0, 2.0, 8.0, 0.2, 0.3, -0.6),
    (2, "dot", 4.0, 2.0, 8.0, 0.2, 0.3, -0.7),
    (3, "hybrid", 2.0, 3.0, 9.0, 0.25, 0.1, -0.8),
    (4, "deep", 3.0, 2.0, 8.0, 0.2, 0.3, -0.8),
    (5, "dot", 5.0, 2.0, 8.0, 0.2, 0.3, None),
    (7, "concatenated", 2.0, 4.0, 16.0, 0.153, 0.276, -0.5),
]

# Synthetic input lines, both valid and deliberately malformed.
RATING_LINES = [
    "1::2::4.5::1700000500",
    " 007 :: 3 :: 05.50 :: 0012 ",
    "1::2::4.5::1700000500",
    "2::5::::",
    "900::901::3::1",
    "0::1::1::5",
    "",
    "user_id::item_id::rating::epoch_s",
    "1::2::3",
    "1::2::3::4::5",
    "1:::2::3::4",
    "-1::2::3::4",
    '"1"::2::3::4',
    "1::2::NaN::4",
    "1::2::3.::4",
    "1::2::.5::4",
    "1::2::3::12345678901",
    "1234567890123456789::2::3::4",
    "١::2::3::4",
    "1::2::3::4 ",
    "1\t::2::3::4",
    "1::2::" + " " * 5000 + "x::4",
]
MOVIE_LINES = [
    b"1::Orbit Run (1977)::Drama",
    b" 1 ::Caf\xe9: Night, Day::",
    b'500::"Unclosed::Comedy|Drama',
    b"501::Caf\xc3\xa9 \x85\x00::Music",
    b"502::",
    b"503:::Colon first",
    b"3::Orbit Run 3::t3",
    b"",
    b"504",
    b"505::a::b::c",
    b"x::Title::Drama",
    b"506\x85::Title::Drama",
]
HISTORIES = [
    (
        "history_dot_16_2_8_0.10_0.35.pkl",
        [0.7, 0.6],
        [0.5, 0.6],
        [0.7, NAN, None],
        [0.5],
    ),
    ("history_hybrid_007_2_8_0.10_0.35.pkl", None, None, [], None),
    ("history_dot_16_2_8_0.1_0.35.pkl", [0.7], [0.5], [0.7], [0.5]),
    ("history_dot_16_2_8_0.10_0.35.pkl\n", [0.7], [0.5], [0.7], [0.5]),
    ("history_dot_1234567890_2_8_0.10_0.35.pkl", [0.7], [0.5], [0.7], [0.5]),
    ("notes.txt", None, None, None, None),
]


def write_edge_case_tables(data_dir):
    rng = np.random.default_rng(7)
    new_rating_lines = [f"3::{item}::4::1800000000" for item in [*range(N_ITEMS), 99]]
    new_rating_lines += [f"4::{item}::2::1800000000" for item in range(0, N_ITEMS, 2)]
    lines = [
        (n, f"day-{n % 3}.dat", text)
        for n, text in enumerate(RATING_LINES + new_rating_lines)
    ]
    tables = {
        "ratings": _make_ratings(rng),
        "movies": _make_movies(),
        "rating_lines": lines,
        "movie_lines": list(enumerate(MOVIE_LINES)),
        "trials": [(*trial, None, None, None, None) for trial in TRIALS],
        "predictions": _make_predictions(rng),
        "user_factors": _factors(rng, [*range(N_USERS - 4), 77, HUGE_ID]),
        "item_factors": _factors(rng, [*range(N_ITEMS - 2), 99]),
        "dense_layers": _make_layers(rng),
        "histories": HISTORIES,
    }
    for name, rows in tables.items():
        write_rows(data_dir, name, rows[::2], "part-0")
        write_rows(data_dir, name, rows[1::2], "part-1")


def _make_ratings(rng):
    rating_values = [0.5, 2.5, 3.0, 3.0, 3.5, 4.0, 4.0, 4.5, 5.0, None, NAN]
    timestamps = [
        None,
        LATEST_EPOCH_S - 180 * SECONDS_PER_DAY,
        LATEST_EPOCH_S - 180 * SECONDS_PER_DAY - 1,
        *range(LATEST_EPOCH_S, 0, -33 * SECONDS_PER_DAY)[:30],
    ]
    rows = [
        (
            user,
            int(item),
            rating_values[rng.integers(len(rating_values))],
            timestamps[rng.integers(len(timestamps))],
        )
        for user in range(1, N_USERS)
        for item in rng.integers(N_ITEMS, size=1 + user % 9)
    ]
    all_items_rated_rows = [
        (GUEST, item, 4.0 - item % 3, item * SECONDS_PER_DAY) for item in range(N_ITEMS)
    ]
    most_items_rated_rows = [
        (2, item, 4.0, LATEST_EPOCH_S - item * SECONDS_PER_DAY)
        for item in range(3, N_ITEMS)
    ]
    duplicate_rows = [(GUEST, 1, rating, 1000) for rating in (5.0, 1.0)] * 400
    edge_case_user_rows = [
        (50, 1, None, 5),
        (50, 2, NAN, None),
        (HUGE_ID, 3, 5.0, -1),
        (51, 4, 3.0, LATEST_EPOCH_S),
    ]
    return (
        rows
        + all_items_rated_rows
        + most_items_rated_rows
        + duplicate_rows
        + edge_case_user_rows
    )


def _make_movies():
    edge_case_movies = {
        4: ("Orbit Run 3", "t1|t1||t2"),
        5: ("orbit run", None),
        6: (None, ""),
        7: (' Café "Night" ', " t1|T1|é"),
        8: ("Orbit Run 8", "|"),
        99: ("Orbit Run, never rated", "t1"),
    }
    default_movies = {
        item: (f"Orbit Run {item}" if item % 2 else f"Film {item}", f"t{item % 12}")
        for item in range(N_ITEMS - 1)
    }
    return [
        (item, *fields)
        for item, fields in {**default_movies, **edge_case_movies}.items()
    ]


def _make_predictions(rng):
    scores = [None, NAN, 0.5, 0.5, 0.0, -0.0, 1.0, -0.2, 1.3, 1e-30, 0.25, 0.2501, 0.75]
    rows = [
        (
            run,
            int(rng.integers(12)) % 8,
            int(rng.integers(N_ITEMS)),
            int(rng.integers(2)),
            score,
        )
        for run in (1, 2, 3)
        for score in [*scores * 8, *rng.random(150).round(3)]
    ]
    single_class_rows = [(4, 1, 1, 1, 0.9), (4, 1, 2, 1, 0.1), (4, 60, 2, 1, 0.1)]
    conflicting_label_rows = [(3, 70, 1, 1, 0.4), (3, 70, 1, 0, 0.4)]
    return (
        rows
        + rows[:30]
        + single_class_rows
        + conflicting_label_rows
        + [(7, 1, 1, 1, NAN), (7, 1, 2, 0, None)]
    )


def _factors(rng, ids):
    rows = []
    for run, _, n_factors, *_, objective in TRIALS:
        if objective is not None:
            vectors = rng.normal(size=(len(ids), int(n_factors))).astype(np.float32)
            vectors[5], vectors[9], vectors[20:23], vectors[30] = (
                0,
                0,
                vectors[3],
                2 * vectors[3],
            )
            rows += [
                (run, id_, vec.tolist())
                for id_, vec in zip(ids, vectors)
                if id_ != run + 10
            ]
    return rows


def _make_layers(rng):
    return [
        (
            run,
            layer_number,
            (rng.normal(size=shape) / 3).tolist(),
            rng.normal(size=shape[1]).tolist(),
        )
        for run, architecture, n_factors, *_ in TRIALS
        for layer_number, shape in enumerate(
            Network(architecture, int(n_factors), architecture == "hybrid").shapes,
            start=1,
        )
    ]
