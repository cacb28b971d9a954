"""Small input tables full of edge cases. Every row, and all the corrupted text, is made up for the tests."""

import random
from datetime import datetime, timedelta

from shardlearn.sources.tables import SCHEMAS

START_TIME = datetime(2025, 1, 1)
NAN, INFINITY = float("nan"), float("inf")
BANK_COLUMNS = [column.split()[0] for column in SCHEMAS["bank_contacts"].split(", ")]
HEADER = ",".join(BANK_COLUMNS)

# Includes values that differ only in case, whitespace or Unicode normalization. The last two sort
# in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_JOBS = [
    "Clerk",
    "clerk ",
    "café",
    "café",
    "null",
    "it's \\ `odd`",
    "x" * 5000,
    "～",
    "\U0001f527",
]


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def vector(rng: random.Random, width: int, invalid_rate: float = 0.0) -> list | None:
    """Generate a random vector that is null or malformed with probability ``invalid_rate``."""
    values = [rng.uniform(-0.5, 0.5) for _ in range(width)]
    if rng.random() >= invalid_rate:
        return values
    invalid_vectors = [
        [*values[:-1], invalid_value]
        for invalid_value in (None, NAN, INFINITY, -INFINITY)
    ]
    return rng.choice([None, [], values[1:], [*values, 0.0], *invalid_vectors])


def make_call(rng: random.Random, record_id: int, nulls: float = 0.01) -> dict:
    record = {
        "age": rng.randint(18, 80),
        "job": rng.choice(
            ["clerk", "cook, head", 'courier "express"', f"trade {rng.randrange(4000)}"]
        ),
        "marital": rng.choice(["alone", "partnered", ""]),
        "education": rng.choice(["basic", "degree"]),
        "in_default": "no",
        "balance": int(rng.paretovariate(1.5) * 100) - 150,
        "housing": rng.choice(["yes", "no"]),
        "loan": rng.choice(["yes", "no"]),
        "contact": rng.choice(["mobile", "landline"]),
        "call_day": rng.randint(1, 28),
        "call_month": "may",
        "duration": int(rng.expovariate(0.01)),
        "campaign": 1,
        "pdays": rng.choice([-1] * 20 + [300]),
        "previous": rng.randrange(3),
        "poutcome": rng.choice(["none", "declined"]),
        "deposit": rng.choice(["yes"] * 10 + ["no"] * 7 + ["Yes"]),
    }
    return {"id": record_id} | {
        column: None if rng.random() < nulls else value
        for column, value in record.items()
    }


def csv_line(record: dict) -> str:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        return '"{}"'.format(text.replace('"', '""')) if set(text) & set('",') else text

    return ",".join(format_field(record[column]) for column in BANK_COLUMNS)


def step(
    agent_id: int, seq: int, rng: random.Random, invalid_rate: float = 0.0, **overrides
) -> dict:
    def maybe_corrupt(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < invalid_rate else default

    return {
        "agent_id": agent_id,
        "seq": seq,
        "state": vector(rng, 4, invalid_rate),
        "action": maybe_corrupt(rng.randrange(2), None, -1, 2),
        "reward": maybe_corrupt(1.0, None, NAN, INFINITY, 0.25),
        "done": maybe_corrupt(rng.random() < 0.06, None),
        "logged_at": START_TIME,
        "received_at": START_TIME,
    } | overrides


def make_episodes(agent_id: int, lengths: list[int], first_seq: int = 0) -> list[dict]:
    """Build a valid step log containing finished episodes of the given lengths."""
    rng = random.Random(agent_id)
    done_flags = [index == length - 1 for length in lengths for index in range(length)]
    return [
        step(agent_id, seq, rng, done=done)
        for seq, done in enumerate(done_flags, first_seq)
    ]


def _shuffle_with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 4)
    return rng.sample(rows, len(rows))


def _make_bank_tables(rng: random.Random) -> dict[str, list[dict]]:
    contacts = [make_call(rng, record_id) for record_id in range(-3, 1400)]
    contacts += [
        make_call(rng, 2**40 + index, nulls=0) | {"job": job}
        for index, job in enumerate(EDGE_CASE_JOBS)
    ]
    prospects = [
        make_call(rng, record_id, nulls=0.02) | {"updated_at": at(version)}
        for record_id in range(80)
        for version in range(rng.randint(1, 3))
    ]
    prospects += [record | {"updated_at": START_TIME} for record in contacts[-40:]]

    base_line = csv_line(
        make_call(rng, 7, nulls=0) | {"job": "JOB", "age": "AGE", "marital": "alone"}
    )
    ages = [
        "2147483647",
        "2147483648",
        "-2147483648",
        "9" * 19,
        "0" * 30 + "7",
        "+5",
        " 5",
        "5 ",
        "1.50",
        "1e3",
    ]
    ages += ["1.", "-", "-0", '"41"', '""', "٤١", "5\r"]
    jobs = [
        '""',
        '""""',
        '"a"",""b"',
        '"open',
        'in"side',
        '"shut"x',
        ' "a"',
        "\\",
        "#",
        "a\rb",
        "￿",
        "null",
    ]
    jobs.append('"{}"'.format('a"", ' * 5000))
    edge_cases = [base_line.replace("AGE", age) for age in ages] + [
        base_line.replace("AGE", "30").replace("JOB", job) for job in jobs
    ]
    base_line = base_line.replace("AGE", "30")
    edge_cases += [
        "",
        HEADER,
        base_line,
        base_line,
        base_line + ",",
        base_line[1:],
        base_line[:20],
        "," * 17,
        "9223372036854775808" + base_line[1:],
    ]
    files = [
        [HEADER, *map(csv_line, contacts)],
        [HEADER],
        [base_line, base_line, csv_line(contacts[0]), HEADER],
    ]
    files += [[HEADER, line] for line in edge_cases]
    lines = [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, file_lines in enumerate(files)
        for line_no, line in enumerate(file_lines, 1)
    ]
    return {
        "bank_contacts": rng.sample(contacts, len(contacts)),
        "bank_prospects": _shuffle_with_duplicates(rng, prospects),
        "bank_csv_lines": rng.sample(lines, len(lines)),
    }


def _make_digit_tables(rng: random.Random) -> dict[str, list[dict]]:
    def generate_pixels() -> list[list[int]]:
        return [
            [rng.choice([0, 0, 0, 255, rng.randrange(256)]) for _ in range(28)]
            for _ in range(28)
        ]

    tail_rows = generate_pixels()[1:]
    invalid_images = [
        None,
        [],
        [[0] * 784],
        tail_rows,
        [None, *tail_rows],
        [[0] * 27, [0] * 29, *tail_rows[1:]],
        [[0] * 56] * 14,
    ]
    invalid_images += [
        [[pixel] + [0] * 27, *tail_rows] for pixel in (None, -1, 256, 2**31 - 1)
    ] + [[[None] * 28] * 28]
    splits = ["train"] * 12 + ["test"] * 4 + ["Train", "", None]
    images = [
        {
            "image_id": image_id,
            "site_id": rng.choice([-5, 1, 1, 1, 2**40]),
            "split": rng.choice(splits),
            "pixels": pixels,
        }
        for image_id, pixels in enumerate(
            [*invalid_images, [[0] * 28] * 28, *(generate_pixels() for _ in range(140))]
        )
    ]
    labels = [
        {
            "image_id": image_id,
            "label": rng.choice([*range(10)] * 3 + [None, -1, 10]),
            "labeled_at": START_TIME,
        }
        for image_id in range(160)
        if rng.random() < 0.95
    ]
    images = [
        image | {"scanned_at": START_TIME} for image in rng.sample(images, len(images))
    ]
    return {
        "digit_images": images,
        "digit_labels": _shuffle_with_duplicates(rng, labels),
    }


def _make_agent_tables(rng: random.Random) -> dict[str, list[dict]]:
    # Sequence numbers cross zero, span word and block boundaries, and reach both int64 limits.
    seqs_by_agent = {
        1: [
            *range(-150, 150),
            *range(8100, 8300),
            *range(2**20 - 1200, 2**20 + 1200),
            *range(2**40, 2**40 + 70),
        ],
        -2: [*range(-(2**63), -(2**63) + 70), *range(2**63 - 70, 2**63)],
        3: [5],
        4: range(0, 6400, 64),
        5: range(200),
    }
    steps = [
        step(
            agent_id,
            seq,
            rng,
            0.03,
            logged_at=at(index // 7 + rng.choice([0] * 30 + [-200, 200])),
        )
        for agent_id, seqs in seqs_by_agent.items()
        for index, seq in enumerate(seqs)
        if seq % 97 != 13
    ]
    steps += [step(6, seq, rng, done=False) for seq in range(150)] + [
        step(7, seq, rng, done=True) for seq in range(70)
    ]
    steps += (
        make_episodes(8, [64, 64, 1, 200], 8192 - 128)
        + make_episodes(9, [9], 8188)
        + [step(10, 0, rng, state=None)]
    )
    transitions = [
        row | {"next_state": vector(rng, 4, 0.05), "stored_at": START_TIME}
        for row in steps
    ]
    checkpoints = [
        {
            "agent_id": agent_id,
            "episode": rng.choice([0, 50, 100]),
            "saved_at": at(second),
        }
        | {"params": vector(rng, 770, 0.3)}
        for agent_id in (-2, 1, 5, 8, 99)
        for second in (0, 3, 4, 11, 150, 9999)
        if (agent_id, second) != (1, 0)
    ]
    checkpoints.append(
        {
            "agent_id": 6,
            "episode": 0,
            "saved_at": START_TIME,
            "params": vector(rng, 770, 1),
        }
    )
    return {
        "agent_steps": _shuffle_with_duplicates(rng, steps),
        "replay_transitions": _shuffle_with_duplicates(rng, transitions),
        "agent_checkpoints": _shuffle_with_duplicates(rng, checkpoints),
    }


def _make_run_tables(rng: random.Random) -> dict[str, list[dict]]:
    uploads = [
        {
            "run_id": run_id,
            "epoch": epoch,
            "worker": worker,
            "sent_at": at(attempt - epoch),
        }
        | {
            "n_rows": rng.choice([1, 3, 500, 2**33, 0, -4, None]),
            "params": vector(rng, 770, 0.2),
        }
        for run_id in range(3)
        for epoch in (-50, 0, 1, 50, 51)
        for worker in range(3)
        for attempt in range(rng.randrange(3))
    ]
    scores = []
    for index in range(600):
        n_classes = rng.choice([2, 10])
        tied_scores = [rng.choice([0.0, 0.5, 1.0]) for _ in range(n_classes)]
        scores.append(
            {
                "run_id": index % 7,
                "example_id": index // 7,
                "split": rng.choice(["test", "Test", "", None]),
            }
            | {
                "n_classes": n_classes,
                "label": rng.choice([0, 0, 1, 1, 1, 2, 9, -1, None]),
                "scored_at": START_TIME,
            }
            | {"scores": rng.choice([tied_scores, vector(rng, n_classes, 0.2)])}
        )
    scores.append(scores[0] | {"run_id": 8, "n_classes": 0, "scores": []})
    return {
        "worker_weights": _shuffle_with_duplicates(rng, uploads),
        "score_log": _shuffle_with_duplicates(rng, scores),
    }


def tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return (
        _make_bank_tables(rng)
        | _make_digit_tables(rng)
        | _make_agent_tables(rng)
        | _make_run_tables(rng)
    )
