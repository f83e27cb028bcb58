"""Synthetic test data. All titles, ratings and intentionally malformed lines are fictional."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from reelrank.queries.inputs import FRONT_PAGE_TITLE
from reelrank.sources.tables import SCHEMAS

MOVIE_LINES = [
    "1|Alpha (1995)|01-Jan-1995||url|0|1",
    "2|Beta, The (1996)|15-Mar-1996||url|1|0",
    "3|Café (1971)|4-Feb-1971||url|0|0",
    "4|Twin (1997)|01-Jan-1997||url|0|1",
    "5|Twin (1997)|01-Jan-1997||url|0|1",
    "6|unknown||||1|0",
    "7|Late (1998)|junk||url|0|0",
]
MOVIES = [
    (int(f[0]), f[1], f[2] or None) for f in (line.split("|") for line in MOVIE_LINES)
]

# Small enough to verify by hand. User 3 has tied timestamps, and movie 99 is not in the catalog.
RATINGS = [
    (1, 1, 5.0, 100),
    (1, 4, 4.0, 200),
    (1, 5, 5.0, 300),
    (1, 2, 4.0, 400),
    (1, 3, 2.0, 500),
    (2, 1, 4.0, 100),
    (2, 2, 5.0, 200),
    (2, 3, 3.0, 300),
    (2, 7, 5.0, 400),
    (3, 1, 5.0, 100),
    (3, 6, 1.0, 200),
    (3, 3, 4.0, 200),
    (3, 2, 4.0, 300),
    (4, 2, 2.0, 100),
    (4, 4, 5.0, 200),
    (5, 99, 5.0, 100),
]
CLEAN_RATINGS = RATINGS[:-1]

MALFORMED_RATING_LINES = {
    "1\t2": "field_count",
    "1\t2\t3\t4\t5": "field_count",
    "1,2,3,4": "field_count",
    " ": "field_count",
    "user\tmovie\trating\ttime": "bad_user_id",
    "\t2\t3\t4": "bad_user_id",
    "+1\t2\t3\t4": "bad_user_id",
    '"1"\t2\t3\t4': "bad_user_id",
    "١\t2\t3\t4": "bad_user_id",
    "1\t1234567890123456789\t3\t4": "bad_item_id",
    "1\t 2\tx\tx": "bad_item_id",
    "1\t2\t4,5\t4": "bad_rating",
    "1\t2\t4.\t4": "bad_rating",
    "1\t2\t4 ★\t4": "bad_rating",
    "1\t2\t3\t1704067258000": "bad_time",
    "1\t2\t3\t4\u0085": "bad_time",
}
EDGE_CASE_RATING_LINES = ["007\t0002\t3.5\t9999999999", "1\t2\t\t", "1\t2\t0\t0", ""]
EDGE_CASE_RATING_LINES += MALFORMED_RATING_LINES

MALFORMED_MOVIE_LINES = [
    '2|"Quoted" \\ ÿ\x85 |31-Feb-1994|x',
    "2|NA|04-FEB-1971",
    "003| padded |4-feb-1971|",
    "4||",
    "9000|New (2023)|1-Jan-2023|",
    "9000|New (2023)|1-Jan-2023|",
    "5|two fields",
    "x5|Bad id|",
    "|No id|",
    "",
]

ARCHIVE_CSV_LINES = [
    "user_id,movie_id,rating,timestamp,title,release_date,release_year",
    '1,2,4.0,2020-03-08 02:30:00,"Beta, The ""Cut"" (1996)",1996-03-15,1996.0',
    '"1","2","4","2020-06-18 12:19:40", NA ,"1971-02-04","1971"',
    '1,2,,,"",,',
    f'1,2,3.5,2019-01-01 00:00:00,"{"long, " * 2000}",,',
    ",2,4.0,2020-06-18 12:19:40,No user,,",
    "1,2,4.0,2020-02-30 12:19:40,Impossible day,,",
    "1,2,4.0,2020-02-03 24:00:00,Impossible hour,,",
    "1,2,4.0,last week,Free text,,",
    "1,2,4.0,2020-06-18,Date only,,",
    "1,2,4.0,,Bad date,1971-02-30,1971",
    "1,2,4.0,,Cut year,1971-02-04,19",
    '1,2,4.0,2020-06-18 12:19:40,"Cut, off, here',
    "1,2,4.0,2020-06-18 12:19:40,One,too,,many",
    "",
]

_EDGE_CASE_DATES = [
    "04-FEB-1971",
    "4-feb-1971",
    "31-Feb-1994",
    "01-Jan-95",
    "1995-01-01",
    " 1-Jan-1995",
]
_EDGE_CASE_TITLES = [
    FRONT_PAGE_TITLE,
    FRONT_PAGE_TITLE,
    "NA",
    "na",
    "NA ",
    "",
    'a,"b"\\',
    "a\r\nb",
    "𝔸",
    "ﬁ",
]


def generate_clustered_ratings(users=200, movies=120, seed=1):
    """Generate ratings in four clusters.

    Users mostly rate movies in their own cluster, and always rate those highly.
    """
    rng = random.Random(seed)
    rows = []
    for user in range(users):
        for movie in range(movies):
            same_cluster = user % 4 == movie % 4
            if rng.random() < (0.6 if same_cluster else 0.1):
                rating = rng.choice([4.0, 5.0] if same_cluster else [1.0, 2.0])
                rows.append((user, movie, rating, rng.randrange(10**6)))
    return rows


def rating_lines(rows):
    return [
        "\t".join("" if value is None else str(value) for value in row) for row in rows
    ]


def write_lines(path, lines, encoding="utf-8"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode(encoding))
    return str(path)


def generate_edge_case_tables():
    """Generate all nine tables with nulls, duplicates, ties and skew.

    One user accounts for about a third of the ratings.
    """
    rng = random.Random(7)
    choice = rng.choice
    users = [*range(-1, 70), 2**62]
    movies = [*range(1, 21), -3, 2**40]
    timestamps = [None, 0, *range(1_609_459_200, 1_630_000_000, 302_400)]

    def sample_movies():
        movie_ids = rng.choices([*movies, None, 404], k=rng.randrange(25))
        return choice([None, [], movie_ids, movie_ids, movie_ids])

    def make_rating(user):
        movie = choice([*movies, *movies[:8] * 4, None, 404])
        return user, movie, choice([None, 0, 2, 4, 5, 10]), choice(timestamps)

    def make_factors(ids):
        vectors = [[rng.randint(-4, 4) / 8 for _ in range(64)] for _ in range(9)] + [
            [0.0] * 64
        ]
        return [(id_, choice([0.0, 0.25]), choice(vectors)) for id_ in [*ids[3:], 505]]

    def make_line_rows(texts):
        return [
            (7 * n, f"day {n * 3 // len(texts)}.txt", text)
            for n, text in enumerate(texts)
        ]

    ratings = [
        make_rating(user) for user in users for _ in range(choice([1, 5, 6, 30, 40]))
    ]
    ratings += (
        [make_rating(1) for _ in range(600)]
        + [(2, 1, 5, None)] * 9
        + [(80, 3, None, 5)] * 7
    )
    ratings += [(81, movie, 5, 9) for movie in movies * 2] + ratings[::20]
    titles = [
        *_EDGE_CASE_TITLES,
        None,
        *(f"Movie {number}" for number in range(len(movies))),
    ]
    requests = [
        (
            request_id,
            choice(users),
            sample_movies(),
            sample_movies(),
            choice([None, -1, 0, 1, 3, 50]),
        )
        for request_id in range(60)
    ]
    served_lists = [
        (
            list_id,
            choice("abB"),
            choice([*users, 1, 1, 1, 909]),
            choice(timestamps[1:]),
            sample_movies(),
        )
        for list_id in range(400)
    ]
    raw_lines = rating_lines(
        [make_rating(choice([1, 2, 3, 900])) for _ in range(120)] + ratings[::50]
    )
    return {
        "ratings": ratings,
        "movies": [
            (movie, title, choice([None, *_EDGE_CASE_DATES]))
            for movie, title in zip(movies, titles)
        ],
        "rating_lines": make_line_rows(
            raw_lines + EDGE_CASE_RATING_LINES + raw_lines[:9]
        ),
        "movie_lines": make_line_rows(
            [line.encode("latin-1") for line in MOVIE_LINES + MALFORMED_MOVIE_LINES]
        ),
        "archive_lines": make_line_rows(ARCHIVE_CSV_LINES * 2),
        "user_factors": make_factors(users),
        "movie_factors": make_factors(movies),
        "rank_requests": requests + requests[::4],
        "served_lists": served_lists
        + served_lists[::4]
        + [(999, "unused", 909, 0, None)],
    }


_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<bigint>": pa.list_(pa.int64()),
    "array<float>": pa.list_(pa.float32()),
}


def write_tables(output_dir, tables):
    """Write every table as Parquet, empty if not provided. Ratings are stored as integers."""
    for name, schema in SCHEMAS.items():
        fields = [
            field.split() for field in schema.replace("double", "int").split(", ")
        ]
        arrow_schema = pa.schema(
            [(column, _ARROW_TYPES[dtype]) for column, dtype in fields]
        )
        records = [dict(zip(arrow_schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
