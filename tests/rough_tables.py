"""Generate small input tables with nulls, ties, duplicates and boundary values.

All data is synthetic, including the chat turns and the deliberately malformed responses.
"""

import json
import math
import random
from collections.abc import Callable
from datetime import date, datetime, timedelta

from sightline.plans.tournament.features import DIFFERENCES, TEAM_COLUMNS

DATES = [
    "20160731",
    "20160801",
    "20170430",
    "20170501",
    "20170630",
    "20170701",
    "20170801",
    "20170802",
]
# The last two names sort differently by code point than by UTF-16 code unit.
NAMES = ["a", "a ", "A", "", "é", "ｚ", "𠮷"]
WORDS = [
    "fox",
    "Fox,",
    "red",
    "RED",
    "réva",
    "réva",
    "x86",
    "森川",
    "𠮷",
    "🙂",
    "{0}",
    "%s",
    'a"b\\',
    "\r\n",
]
URIS = [
    "gs://b/1.png",
    "gs://b/2.JPG",
    "https://h/3.mp4",
    "GS://b/4.pdf",
    "gs://",
    "png",
    "x.gs://y.mp3",
]
PATHS = [
    *NAMES,
    ".env",
    "_lib/a.gz",
    "lib",
    "lib/b",
    "c/../d",
    "e\tf",
    "g" * 256,
    "[h]/{i}/%20#+=",
    "j//k",
    "l\\m",
]
CONTENTS = [
    b"",
    b"text",
    b"\xef\xbb\xbfa\r\n",
    "é".encode()[:1],
    b"a\0",
    "𠮷".encode() * 60_000,
    b"\xed\xa0\x80",
]
NUM_ROWS = 150


class RandomDataGenerator(random.Random):
    def any_of(self, *values: object) -> object:
        """Return a randomly chosen value, or occasionally None."""
        return None if self.random() < 0.12 else self.choice(values)

    def some(self, factory: Callable[[], object]) -> list | None:
        return self.any_of([self.any_of(factory()) for _ in range(self.randrange(5))])

    def text(self) -> str | None:
        return self.any_of(" ".join(self.choices(WORDS, k=self.randrange(6))))

    def vector(self) -> list | None:
        values = [float(self.randrange(-1, 3)) for _ in range(3)] + [0.0] * 61
        return self.any_of(
            *[values] * 12,
            [0.0] * 64,
            values[:9],
            [math.nan, *values[1:]],
            [*values[1:], None],
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))


def make_dirty_tables(seed: int) -> dict[str, list[dict]]:
    draw = RandomDataGenerator(seed)

    def make_rows(
        factory: Callable[[RandomDataGenerator, int], dict], count: int = NUM_ROWS
    ) -> list[dict]:
        return [factory(draw, number) for number in range(count)]

    return {
        "web_sessions": draw.with_repeats(make_rows(session)),
        "taxi_trips": make_rows(trip, 4 * NUM_ROWS),
        "tournament_games": make_rows(game),
        "team_seasons": make_rows(team_season, 20),
        "soccer_events": make_rows(soccer_event, 4 * NUM_ROWS),
        "soccer_players": make_rows(
            lambda rng, n: {
                "wyid": n,
                "firstname": rng.any_of(*NAMES),
                "lastname": rng.any_of("b"),
            },
            5,
        ),
        "order_items": make_rows(order_item),
        "shop_users": make_rows(shop_user, 25),
        "questions": draw.with_repeats(make_rows(question)),
        "search_queries": make_rows(search, 25),
        "doc_pages": draw.with_repeats(make_rows(page, 60)),
        "service_logs": draw.with_repeats(make_rows(log_entry, 4 * NUM_ROWS)),
        "conversations": draw.with_repeats(make_rows(turn)),
        "lineitem": make_rows(lambda rng, _: {"l_orderkey": rng.randrange(30)}),
        "orders": make_rows(
            lambda rng, n: {"o_orderkey": n, "o_custkey": rng.any_of(*range(12))}, 25
        ),
        "customer": make_rows(
            lambda rng, n: {
                "c_custkey": n,
                "c_mktsegment": rng.any_of("BUILDING", "building"),
            },
            10,
        ),
        "source_files": make_rows(source_file, 3 * len(PATHS)),
    }


def session(draw: RandomDataGenerator, _: int) -> dict:
    def make_product() -> dict:
        return {
            "v2productname": draw.any_of(*NAMES),
            "v2productcategory": draw.any_of("c"),
            "productquantity": draw.any_of(1, 2),
            "localproductrevenue": draw.any_of(1_005_000, -1_005_000, 0),
        }

    def make_hit() -> dict:
        action = draw.any_of(
            "0", "6", "10", "007", "(not set)", "-9", " 9", "9\n", "٩", "9" * 19
        )
        return {
            "ecommerceaction": draw.any_of({"action_type": action}),
            "product": draw.some(make_product),
        }

    totals = {
        "transactions": draw.any_of(None, 0, 2),
        "newvisits": draw.any_of(1, 1, None, 0),
    }
    totals |= {
        name: draw.any_of(0, 1, 50) for name in ("bounces", "timeonsite", "pageviews")
    }
    return {
        "fullvisitorid": draw.choice(["", "0"]) + str(draw.randrange(15)),
        "visitid": draw.randrange(3),
        "visit_date": draw.choice(DATES),
        "table_suffix": draw.choice(DATES),
        "channelgrouping": draw.any_of("Direct"),
        "totals": draw.any_of(totals),
        "device": draw.any_of(
            {
                "operatingsystem": draw.any_of(*NAMES),
                "ismobile": draw.any_of(True, False),
            }
        ),
        "geonetwork": draw.any_of({"country": draw.text()}),
        "trafficsource": draw.any_of({"source": draw.any_of(*NAMES)}),
        "hits": draw.some(make_hit),
    }


def trip(draw: RandomDataGenerator, number: int) -> dict:
    base_time = draw.choice(
        [
            datetime(2015, 3, 8, 1, 59),
            datetime(2015, 11, 1, 1, 59),
            datetime(1969, 12, 31, 23, 59),
        ]
    )
    pickup = base_time + timedelta(seconds=draw.randrange(1200) / 10)
    duration_seconds = draw.choice([-5, 0, 0.9, 1, 127.7, 3607])
    coords = {
        "longitude": [-75, -74.5, -74, -73.9, -73.1],
        "latitude": [40.1, 40.7, 41, 41.5, 42],
    }
    return {
        "trip_id": number,
        "pickup_datetime": pickup,
        "dropoff_datetime": draw.any_of(pickup + timedelta(seconds=duration_seconds)),
        "passenger_count": draw.any_of(0, 1, 6),
        "trip_distance": draw.any_of(0, -1, 0.6, 3, 20),
        "fare_amount": draw.any_of(0, -6, 6, 30, 200, 200.01),
        "tolls_amount": draw.any_of(0, 5.54),
        **{
            f"{end}_{axis}": draw.any_of(*values)
            for end in ("pickup", "dropoff")
            for axis, values in coords.items()
        },
    }


def game(draw: RandomDataGenerator, number: int) -> dict:
    teams = {
        f"{side}_{name}": draw.any_of(*NAMES)
        for side in ("win", "lose")
        for name in TEAM_COLUMNS
    }
    return {
        "game_id": number,
        "season": draw.randrange(2013, 2019),
        "round": draw.any_of(64),
        **teams,
    }


def team_season(draw: RandomDataGenerator, number: int) -> dict:
    statistics = {name: draw.any_of(*range(9)) for name in DIFFERENCES}
    return {
        "team": NAMES[number % len(NAMES)],
        "season": 2014 + number % 5,
        **statistics,
    }


def soccer_event(draw: RandomDataGenerator, number: int) -> dict:
    return {
        "id": number,
        "matchid": 1,
        "competition": draw.any_of("World Cup", "world cup", "League"),
        "playerid": draw.any_of(*range(9)),
        "eventname": draw.any_of("Shot", "shot", "Free Kick", "Free Kick", "Foul"),
        "subeventname": draw.any_of("Penalty", "Penalty", "Free kick shot", "Shot"),
        "tags": draw.some(lambda: {"id": draw.any_of(101, 7, 8)}),
        "positions": draw.some(
            lambda: {"x": draw.any_of(100, 99, 55, 54, 0), "y": draw.any_of(45, 0, 60)}
        ),
    }


def order_item(draw: RandomDataGenerator, number: int) -> dict:
    year_start = datetime(draw.choice([2022, 2023]), 1, 1)
    return {
        "id": number,
        "order_id": draw.randrange(40),
        "user_id": draw.any_of(*range(30)),
        "status": draw.any_of("Complete", "complete", "Complete "),
        "created_at": year_start
        + timedelta(microseconds=draw.choice([-1, 0, 1, 10**13])),
        "order_delivered_date": draw.any_of(date(2022, 3, 12), date(2022, 3, 15)),
        "order_return_date": draw.any_of(date(2022, 3, 14)),
        "sale_price": draw.any_of(0, 0.1, 10.5, 1234.567),
        "cost": draw.any_of(0.2, 11, 900.004),
    }


def shop_user(draw: RandomDataGenerator, number: int) -> dict:
    source = draw.any_of("Search", "search", "Search ")
    return {
        "user_id": number,
        "traffic_source": source,
        "age": draw.any_of(0),
        "state": draw.any_of(*NAMES),
    }


def question(draw: RandomDataGenerator, number: int) -> dict:
    return {
        "id": 2**62 + number // 2,
        "revision": number % 2 + 2 * draw.randrange(2),
        "title": draw.text(),
        "score": draw.any_of(-1, 0, 1, 2),
        "view_count": draw.any_of(1, 2),
        "topic": draw.any_of(*NAMES),
        "embedding": draw.vector(),
    }


def search(draw: RandomDataGenerator, number: int) -> dict:
    return {
        "query_id": number,
        "query_text": draw.text(),
        "embedding": draw.vector(),
        "image_embedding": draw.vector(),
    }


def page(draw: RandomDataGenerator, number: int) -> dict:
    def make_image() -> dict:
        content = draw.any_of(
            b"", b"\xff\xd8\xff" + draw.randbytes(70), b"\x89PNG\r\n\x1a\n", b"\x89PNG"
        )
        path = draw.any_of(*URIS)
        return {
            "img_path": path,
            "img_desc": draw.text(),
            "embedding": draw.vector(),
            "content": content,
        }

    long_text = " ".join(draw.choices(WORDS, k=900))[
        : draw.choice([1000, 1001, 1900, 1901])
    ]
    repo = draw.choice("rs")
    return {
        "repo": repo,
        "file_name": f"{repo}/{draw.choice(NAMES)}",
        "page_num": number + 1,
        "page_text": draw.any_of(draw.text(), " \n", long_text),
        "images": draw.some(make_image),
    }


def log_entry(draw: RandomDataGenerator, number: int) -> dict:
    def make_recommendation() -> dict:
        fits = draw.any_of(True, False, "no")
        return {
            "item": draw.any_of(0, 1, 2, 3, "1"),
            "fits": fits,
            "explanation": draw.text(),
        }

    responses = {
        "ocr": {
            "responses": draw.some(
                lambda: {
                    "textAnnotations": draw.some(lambda: {"description": draw.text()})
                }
            )
        },
        "translate": {
            "data": {"translations": draw.some(lambda: {"translatedText": draw.text()})}
        },
        "entities": {
            "entities": draw.some(
                lambda: {"name": draw.text(), "type": draw.any_of("PERSON", "", 7)}
            )
        },
        "inspect": {
            "predictionLatency": draw.any_of(
                f"{draw.random():.2f}s", "12s", "12", "1🙂", "1.s", "n/a", 3
            )
        },
        "recommend": draw.some(make_recommendation),
    }
    service = draw.any_of(*responses, "", "a/b=c")
    body = json.dumps(
        responses.get(service),
        ensure_ascii=draw.random() < 0.5,
        indent=draw.choice([None, 1]),
    )
    error_body = json.dumps(
        {"error": draw.any_of({"code": draw.any_of(429, "429", 2**40)}, "busy", False)}
    )
    timestamp = datetime(2024, 3, 10, 2, 10) - timedelta(
        microseconds=draw.choice([0, 1, 10**10])
    )
    return {
        "entry_id": number,
        "logged_at": timestamp,
        "received_at": timestamp,
        "resource": draw.any_of(
            {"type": draw.any_of("k8s_pod", "k8s_node"), "name": draw.any_of("p", "")}
        ),
        "severity": draw.any_of("WARNING", "warning", "ERROR"),
        "service": service,
        "request_id": draw.any_of(*range(30)),
        "media": draw.some(lambda: draw.choice(URIS)),
        "body": draw.any_of(
            *[body] * 8, error_body, body[:-1], body + "}", body * 2, "", " ", "<html>"
        ),
    }


def turn(draw: RandomDataGenerator, _: int) -> dict:
    role = draw.any_of("system", "user", "user", "assistant", "User")
    return {
        "conv_id": draw.randrange(6),
        "turn": draw.any_of(0, 1, 2, 9),
        "role": role,
        "text": draw.any_of(*NAMES),
    }


def source_file(draw: RandomDataGenerator, number: int) -> dict:
    repo_index, path_index = divmod(number, len(PATHS))
    return {
        "file_id": number,
        "repo": f"_repo {repo_index}",
        "path": PATHS[path_index],
        "content": draw.any_of(*CONTENTS),
    }
