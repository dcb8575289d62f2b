"""Small synthetic input tables covering edge cases: nulls, ties, duplicates and malformed values."""

import json
import random
from base64 import b64encode
from datetime import datetime, timedelta

from tests.support import at

NAN, INFINITY = float("nan"), float("inf")
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
ACUTE = "\N{COMBINING ACUTE ACCENT}"


def _build_crm_feeds(rng: random.Random) -> dict[str, list[tuple]]:
    opportunity_ids = ["a", "A", "b", "c", "d", "e"]
    account_ids = ["acc1", "ACC1", "acc2", None]
    parent_ids = [*opportunity_ids[:4], "a", "a", "a", "", "gone", None]

    def build_feed(ids: list[str], make_values) -> list[tuple]:
        # Using few distinct timestamps and fetches makes ties, late changes and ambiguous fetches common.
        timestamps = [at(1), at(1), at(2), at(24), at(24, 0, 1), at(30)]
        rows = [
            (
                rng.choice(ids),
                *make_values(),
                rng.choice(timestamps),
                rng.choice([0, 0, 1, 2, 7, 900]),
            )
            for _ in range(45)
        ]
        return [(index, *row) for index, row in enumerate(rows + rows[:6])]

    def random_amount():
        return rng.choice([None, 0.0, -12.5, 100.25, 0.1, 7e5])

    stages = ["Open", "open", "Open ", "", None]
    opportunities = build_feed(
        opportunity_ids,
        lambda: (
            rng.choice(["x", None]),
            random_amount(),
            rng.choice(stages),
            at(5),
            rng.choice(account_ids),
        ),
    )
    opportunities += [
        (100, "nan", None, NAN, "Unsure", None, None, at(1), 0),
        (101, "nan", None, 5.0, "Unsure", None, None, at(3), 2),
        (102, "huge", None, 1e30, "Huge", None, None, at(3), 1),
        (103, "endless", None, -INFINITY, "Endless", None, None, at(3), 1),
    ]
    return {
        "crm_opportunities": opportunities,
        "crm_quotes": build_feed(
            [f"q{n}" for n in range(25)],
            lambda: ("Q", rng.choice(parent_ids), random_amount(), None, at(9), None),
        ),
        "crm_orders": build_feed(
            [f"o{n}" for n in range(25)],
            lambda: (
                None,
                rng.choice(account_ids),
                rng.choice(parent_ids),
                random_amount(),
                rng.choice(["Draft", "draft", "", None]),
                rng.choice([at(4), at(5, 6, 30), at(20), None]),
            ),
        ),
    }


def _build_crm_responses() -> list[tuple]:
    def build_page(*records) -> str:
        return json.dumps({"totalSize": len(records), "done": True, "records": records})

    responses = [
        (
            "Account",
            build_page(
                {"Id": "acc1", "Name": "One", "AnnualRevenue": "12.5"},
                {"Id": "acc2", "Industry": "Oil"},
            ),
        ),
        (
            "Account",
            build_page(
                {"Id": "acc1", "Name": "Uno"},
                {"Id": "acc1", "Name": "Eins", "AnnualRevenue": 1e21},
            ),
        ),
        (
            "Account",
            build_page(
                {"Id": "acc2", "AnnualRevenue": "NaN"},
                {"Id": "acc3", "AnnualRevenue": "1\n"},
                {"id": "low"},
            ),
        ),
        (
            "Contact",
            build_page(
                {"Id": "c1", "LastName": "Ünal", "AccountId": "acc1"},
                {"Id": "c2", "AccountId": "ACC1"},
            ),
        ),
        (
            "Opportunity",
            build_page(
                {"Id": "", "Amount": "x"},
                {"Id": None},
                None,
                {"Id": "p", "Amount": "01", "CloseDate": "x"},
            ),
        ),
        (
            "Opportunity",
            build_page(
                {"Id": "p", "CloseDate": "2023-02-29"},
                {"Id": "P", "CloseDate": "2024-02-29", "Amount": -0.5},
            ),
        ),
        (
            "Quote",
            build_page(
                {"Id": "q", "IsSyncing": "TRUE"},
                {"Id": "q", "IsSyncing": 1},
                {"Id": "r", "IsSyncing": "false"},
            ),
        ),
        (
            "Quote",
            build_page(
                {"Id": "s", "TotalPrice": True},
                {"Id": "t", "TotalPrice": "1e3", "AccountId": "undeclared"},
            ),
        ),
        ("Order", build_page()),
        ("Order", build_page({"Id": "whole"}, {"Id": "cut"})[:-9]),
        ("Order", build_page({"Id": "trailing"}) + " junk"),
        ("Order", build_page({"Id": "braces"}) + "}"),
        ("Order", f"[{build_page({'Id': 'listed'})}]"),
        ("Order", "{'records': []}"),
        ("Order", '{"records": {"Id": "object"}}'),
        ("Order", '{"records": "[]"}'),
        ("Order", '{"Records": []}'),
        ("Lead", None),
        ("Lead", ""),
        (
            "Lead",
            build_page(
                {
                    "Id": "l",
                    "n": 1,
                    "x": 1,
                    "big": 2**63,
                    "flag": True,
                    "list": [1],
                    "none": None,
                    "mixed": 1,
                }
            ),
        ),
        (
            "Lead",
            build_page(
                {
                    "id": "l",
                    "n": -(2**63),
                    "x": 1.0,
                    "flag": None,
                    "nested": {"a": 1},
                    "mixed": "1",
                },
                {},
            ),
        ),
        ("../Odd name", build_page({"a b": "x"})),
    ]
    return [
        (response_id, object_name, at(1), body)
        for response_id, (object_name, body) in enumerate(responses)
    ]


def _build_text_files() -> list[tuple]:
    sample_text = "Ada Lin of Rex Labs paid 12.50 to the good vendor. The vendor thanked Ada Lin! Was the good vendor paid?"
    entities = [
        (11, "Rex Labs", "ORG"),
        (0, "Ada Lin", "PERSON"),
        (70, "Ada Lin", "PERSON"),
        (0, "Ada", "PERSON"),
    ]
    edge_case_entities = [
        None,
        (None, "no no", "GPE"),
        (3, None, "ORG"),
        (1, "x", None),
        (2, "", "ORG"),
        (2, "C++", "ORG"),
    ]
    phrases = [
        (34, "the good vendor", "pobj"),
        (0, "Ada Lin", "nsubj"),
        (0, "Ada", "dobj"),
        (11, "Rex Labs", "attr"),
    ]
    annotated_texts = [
        (sample_text, entities, phrases),
        (
            "no no no, C++ and C++x. Ada  Lin, Adam, éAda, (Ada) .NET a.NET",
            [*edge_case_entities, (2, ".NET", "ORG")],
            [None],
        ),
        (sample_text, [], []),
        (
            None,
            entities,
            [
                (None, "x", "nsubj"),
                (1, None, "nsubj"),
                (1, "x", None),
                (1, "x", "NSUBJ"),
            ],
        ),
        ("", None, None),
        (f" \t\r\n{NO_BREAK_SPACE}{WIDE_SPACE}", None, None),
        (
            f"?!🙂 Émile{ACUTE} ist GROß.\r\n . \n{NO_BREAK_SPACE}砂雲 ٣٤ ²{WIDE_SPACE}... The THE the  end",
            None,
            None,
        ),
        (
            "a@b.cd_e@f.gh 1.2.3.4.5.6 1234.1.1.1 1.2.3.4@x.y x@y 🙂7.5. v2_3@ a.b@c..d",
            None,
            None,
        ),
        (
            "w" * 1300 + "\n\n\n" + "🙂" * 1100 + " short\n" + "many words here " * 200,
            None,
            None,
        ),
        ("\n\n".join([sample_text] * 30), None, None),
        ("x" * 1024, None, None),
        ("a " * 499 + "\n" + "b" * 499 + " " + "c" * 500, None, None),
    ]
    file_names = [
        "a.txt",
        "a.txt",
        "b c.txt",
        "b c.txt",
        "d.txt",
        "e.txt",
        "f.txt",
        "g.TXT",
        "h.txt",
        "i.txt",
        "i.txt",
        "j.md",
    ]
    splits = [
        "train",
        "train",
        "validation",
        "train",
        "validation",
        None,
        None,
        "test",
        None,
        "train",
        "",
        None,
    ]
    return [
        (
            file_id,
            file_names[file_id],
            at(1 + file_id // 4),
            splits[file_id],
            text,
            ["POSITIVE", "NEGATIVE"][file_id % 2],
            *annotations,
        )
        for file_id, (text, *annotations) in enumerate(annotated_texts)
    ]


def _build_paged_files() -> list[tuple]:
    def build_image(content: bytes, ext: str | None = "png") -> dict:
        return {"ext": ext, "data": b64encode(content).decode()}

    def build_file(*pages) -> bytes:
        return json.dumps({"pages": pages}, ensure_ascii=False).encode()

    logo = build_image(b"\xf0\x89PNG\0 A logo \0twice")
    malformed_images = [
        {"ext": "png", "data": data}
        for data in (None, "", "not base64!", "QUJD=", "QQ")
    ]
    edge_case_images = [
        build_image(b"no zero", None),
        build_image(b"\xe2\0\xff\xfe", "../up"),
        build_image(b"x\0 \n", "gz"),
        build_image(b"\0"),
    ]
    contents = [
        build_file(
            {"text": "🙂 The red fox jum", "images": [logo, *malformed_images, logo]},
            {"text": "ps. The red fox. A red red hen!"},
        ),
        build_file(
            {"text": None},
            {},
            {
                "text": " \n",
                "images": [None, *edge_case_images, {**logo, "ext": "jpeg"}],
            },
        ),
        build_file(),
        build_file({"text": "?!."}),
        build_file({"text": "Intact."}, {"text": "Cut"})[:-4],
        b'{"pages": [{"text": "\xff"}]}',
        b'{"pages": {}}',
        b'[{"pages": []}]',
        b"",
        None,
        build_file(
            {
                "text": "Mail a@b.example from 10.0.0.1 about 3 red hens. The red fox. The red fox."
            }
        ),
    ]
    return [
        (file_id, "same/path.pdf", content) for file_id, content in enumerate(contents)
    ]


def _build_vector_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def random_vector(cluster: int) -> list[float]:
        return [(dim % 5 == cluster) + rng.randint(-2, 2) / 8 for dim in range(384)]

    shared_vector = random_vector(0)
    zero_vector = [0.0] * 384
    invalid_vectors = [
        None,
        [],
        shared_vector[:-1],
        [*shared_vector, 0.0],
        *([value, *shared_vector[1:]] for value in (None, NAN, INFINITY, -INFINITY)),
    ]
    embeddings = [
        shared_vector,
        shared_vector,
        zero_vector,
        *(random_vector(n % 5) for n in range(30)),
        *[shared_vector] * 15,
        [3e38] * 384,
        *invalid_vectors,
    ]
    texts = [None, "", "{context} 100%s", "y" * 65_535, "🙂" * 65_536]
    passages = [
        (n - 5, texts[n] if n < len(texts) else f"passage {n}", vector)
        for n, vector in enumerate(embeddings)
    ]
    questions = [
        *(
            (None, "Was the GOOD vendor paid?", vector)
            for vector in (
                shared_vector,
                shared_vector,
                zero_vector,
                random_vector(1),
                random_vector(3),
                *invalid_vectors,
            )
        ),
        (None, None, random_vector(2)),
        (None, "?! {question}", random_vector(4)),
        (None, "the", None),
        (None, "...", None),
        *((file_id, "Which RED fox?", None) for file_id in (0, 1, 2, 3, 4, 9, 10, 404)),
        *(
            (0, question, None)
            for question in (None, "", "unrelated", "red red", "jumps")
        ),
    ]
    return {
        "passage_vectors": passages,
        "questions": [(n, at(2), *question) for n, question in enumerate(questions)],
    }


def _build_cloud_responses(rng: random.Random) -> list[tuple]:
    def random_instance() -> dict | None:
        instance = {
            "InstanceId": rng.choice(["i", "I", "j", 'q"\\é']),
            "InstanceType": rng.choice(["s", None]),
        }
        return rng.choice(
            [
                {**instance, "State": {"Name": rng.choice(["on", "off"])}},
                instance,
                {"State": {}},
                None,
            ]
        )

    payload_factories = {
        "EC2": lambda: {
            "Reservations": [
                {"Instances": [random_instance(), random_instance()]},
                {},
                None,
                {"Instances": [random_instance()]},
            ]
        },
        "S3": lambda: {
            "Buckets": [{"Name": name} for name in rng.sample(["a", "b", "", None], 2)]
        },
        "EKS": lambda: {"clusters": rng.choices(["k", "K", None], k=rng.randint(0, 3))},
        "CloudWatch": lambda: {
            "MetricAlarms": [{"AlarmName": "z", "StateValue": rng.choice(["OK", None])}]
        },
        "Unknown": lambda: {"clusters": ["k"]},
    }
    rows = []
    for response_id in range(130):
        service = rng.choice(list(payload_factories))
        valid_payload = json.dumps(payload_factories[service]())
        payload = rng.choice(
            [valid_payload] * 25
            + [
                None,
                valid_payload[:-1],
                f"[{valid_payload}]",
                "{}",
                '{"Buckets": null, "clusters": "k"}',
            ]
        )
        scan = rng.choice([("one", 1), ("one", 2), ("one", 9), ("two", 2)])
        region = rng.choice(["north", "south"])
        error = None if payload else "denied"
        rows.append(
            (response_id, *scan, service, region, at(rng.randint(1, 9)), payload, error)
        )
    return [*rows, *rows[:20], (500, "two", 3, "Unknown", "far", at(9), None, None)]


def _build_gpu_tables(rng: random.Random) -> dict[str, list[tuple]]:
    lines = [
        "0, 1, 9",
        "49,20,9",
        "50, 1, 9",
        " 7 ,\t2,3\r",
        "100, 5, 9, extra",
        "[N/A], 1, 9",
        "12.5, -1, 1234567890",
        "",
        "3",
    ]
    hosts = ["hot", "hot", "hot", "Hot", "é", "z"]

    def random_output() -> str | None:
        return rng.choice(
            ["\n".join(rng.choices(lines, k=rng.randint(1, 4))) + "\n"] * 8
            + [None, " \n", "\n\n007, ٣, 9"]
        )

    def random_timestamp() -> datetime:
        return at(4, rng.randint(0, 3), rng.choice([0, 30]))

    polls = [
        (
            n,
            rng.choice(hosts),
            random_timestamp(),
            at(6),
            rng.choice([0] * 7 + [1]),
            random_output(),
        )
        for n in range(90)
    ]
    jobs = [
        (
            n,
            rng.choice([*hosts, "unpolled"]),
            random_timestamp()
            + timedelta(microseconds=rng.choice([0, 0, 1, -1, 9 * 10**9])),
            rng.choice([None, -1, 2, 2, 10]),
            rng.choice([None, -1, 0, 1, 2, 3, 2**31 - 1]),
            rng.choice(["red", "Red", "a,b", "", None]),
            "never run",
        )
        for n in range(60)
    ]
    return {"gpu_polls": polls + polls[:15], "gpu_jobs": jobs + jobs[:10]}


def _build_metric_requests() -> list[tuple]:
    all_metrics = ["count", "sum", "avg", "min", "max", "count"]
    march_range = "2024-03-01/2024-04-01"
    dimension_lists = [
        None,
        [("team", "*"), ("priority", "*"), ("team", "*")],
        [("team", "*"), ("team", "red")],
        [("team", "red"), ("team", "Red")],
        [("team", ""), ("team", "")],
        [("priority", "02")],
        [("priority", "2"), ("team", "*")],
        [("status", "*")],
        [("team", None)],
        [(None, "*")],
        [None],
    ]
    time_ranges = [
        "2024-03-04T00:30:00Z/2024-03-04T02:00:00Z",
        "2024-03-04T00:29:59Z/2024-03-04T00:30:01Z",
        "2024-03-03T23:17:41Z/2025-06-04T01:30:00Z",
        "0001-01-01/9999-12-31",
        "1960-01-01/1960-01-02",
        "2024-03-04/2024-03-04",
        "2024-02-30/2024-03-09",
        "2024-03-04T24:00:00Z/2024-03-09",
        "2024-03-04T00:00:60Z/2024-03-09",
        f"{march_range}\n",
        f"{march_range}/2024-05-01",
        "last week",
        None,
    ]
    requests = [
        *(
            ("gpu_jobs", all_metrics, dimensions, march_range)
            for dimensions in dimension_lists
        ),
        *(("gpu_jobs", all_metrics, [], time_range) for time_range in time_ranges),
        *(
            ("gpu_jobs", metrics, [], march_range)
            for metrics in (None, [], ["sum", None], ["Sum"])
        ),
        *(
            (dataset, all_metrics, [("status", "*")], "2024-03-04/2024-03-20")
            for dataset in ("crm_orders", "CRM_orders", None)
        ),
    ]
    return [(request_id, *request) for request_id, request in enumerate(requests)]


def _build_events(rng: random.Random) -> list[tuple]:
    start = datetime(2024, 1, 8)
    end = datetime(2024, 1, 15)
    timestamps = [
        start,
        end,
        start - timedelta(microseconds=1),
        end - timedelta(microseconds=1),
        None,
    ]
    values = [1.5, -2.0, 9.0, None, NAN, INFINITY]
    rows = [
        (
            n % 40,
            rng.choice(timestamps),
            rng.choice([1, 2, None]),
            rng.choice(["buy", "Buy", None]),
            rng.choice(values),
            None,
        )
        for n in range(80)
    ]
    return [*rows, (99, start, None, "unmeasured", NAN, None)]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Return deterministic rows for every table, keyed by table name."""
    rng = random.Random(7)
    return {
        **_build_crm_feeds(rng),
        **_build_vector_tables(rng),
        **_build_gpu_tables(rng),
        "crm_responses": _build_crm_responses(),
        "text_files": _build_text_files(),
        "paged_files": _build_paged_files(),
        "cloud_responses": _build_cloud_responses(rng),
        "metric_requests": _build_metric_requests(),
        "events": _build_events(rng),
    }
