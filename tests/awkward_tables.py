"""Small synthetic platform tables that cover data skew and edge cases for the tests.

One account has a third of the log rows, mostly on one day and some with identical timestamps. One
learner has a third of the grades. Timestamps fall in the Paris DST gap on 31 March 2024, in year 1,
near the Unix epoch and on both sides of the idle timeout. Ids are both negative and positive.
"""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from gradecast.functions.labels import PLATFORM_LABELS
from gradecast.sources.tables import SCHEMAS

SHARED_ACCOUNT = 0
LEARNERS = range(-10, 50)
MALFORMED_LABELS = [" COURS  consulté", "Cours consultÃ©"]
LABELS = [*PLATFORM_LABELS.labels, None, "", "Autre", *MALFORMED_LABELS]
TIME_STEPS_SECONDS = [
    0,
    0.4,
    1.2,
    59.999999,
    60,
    299,
    299.999999,
    300,
    301,
    1800,
    -0.5,
    -60,
    86_280,
    -86_280,
]
START_TIMES = [
    datetime(1, 1, 20, 12, 0),
    datetime(1969, 12, 31, 23, 55),
    datetime(2024, 2, 29, 0, 0),
    datetime(2024, 3, 3, 23, 57),
    datetime(2024, 3, 20, 9, 30),
    datetime(2024, 3, 31, 1, 57),
    datetime(2024, 3, 31, 2, 58),
]
INVALID_GRADES = [
    None,
    "",
    "-",
    "12,5",
    "12d",
    "0x10",
    "nan",
    "inf",
    "1e30",
    "1 2",
    "１２",
    ".",
]
EDGE_CASE_GRADES = ["12.", ".5", "-0.5", "+7", "1e1", " 13.9\t", "8\n", "25", "-3"]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Synthetic exports that are deliberately malformed.
LOG_FILES = [
    "",
    "\ufeff",
    "\r\n\n",
    "heure,pseudo,contexte,composant,evenement",
    "heure,Pseudo,evenement\n2024-01-01 10:00:00,a,x\n1,2,3,4\n",
    '\ufeff\r\n"evenement","heure",other,pseudo\r\n'
    "Cours consulté,2024-03-31T02:30:00.123456,,007\r\n"
    "\r\n"
    '"say ""hi"", then\r\n\r\nleave\n",2024-03-31 02:31:00,x," 007"\r\n'
    'NA,"null",#N/A,""\r\n'
    "na,2024-03-31 02:32:00.5,,007",
    "heure,pseudo,contexte,composant,evenement\n"
    '2024-01-01 10:00:00,a,"C:\\dir\\","\\""",Fichier déposé\n'
    "2024-01-01 10:00:00,a,lone\rreturn,🙂, padded \n"
    "2024-01-01 10:01:00,a\n"
    "2024-01-01 10:02:00,a,b,c,d,\n"
    "soon,a,b,c,d,e\n"
    '""\n'
    " \n"
    ",,,,\n"
    f'2024-01-01 10:03:00,a,"{'long, ""text""\n' * 3000}",,""""\n',
    "heure,pseudo,evenement\n"
    + "".join(
        f"{time},b,x\n"
        for time in [
            "2024-02-30 10:00:00",
            "2023-02-29 10:00:00",
            "2024-02-29 24:00:00",
            "2024-02-29 23:59:60",
            "2024-02-29 23:59:59.",
            "2024-02-29 23:59:59.1234567",
            "2024-02-29 23:59:59Z",
            "2024-02-29t23:59:59",
            "2024-2-9 3:05:00",
            "2024-02-29",
            " 2024-02-29 23:59:59",
            '"2024-02-29 23:59:59\n"',
            "2024-02-29 23:59:59.999999",
        ]
    ),
]
GRADE_FILES = [
    "",
    "pseudo,grade\na,12\n",
    'pseudo,note\na,12.9\na,12.9\n007, 7 \nb,"12,5"\nb,12,5\nb\n,3\nNA,4\nb,1e30\n\n"A",-0.5',
    "\ufeffnote,group,pseudo\r\n10,G1,b\r\n11,,b\r\n12,None,b\r\n13,G1\r\n",
]


def write_edge_case_tables(folder):
    rng = random.Random(7)
    log = _generate_log(rng, LEARNERS, first_seq=-500)
    log += [(10**6 + seq, None, 98, None, None, "Fichier déposé") for seq in range(3)]
    log += [(-(2**63), None, 99, "", "", None)]
    late_rows = _generate_log(rng, [*LEARNERS[::4], 70, 98], first_seq=-499)
    write_tables(
        folder,
        activity_log=rng.sample(log, len(log)),
        activity_log_delta=late_rows
        + late_rows[:40]
        + [(seq, *late_rows[0][1:]) for seq, *_ in log[:30]],
        raw_grades=_generate_grades(rng) + [(5, "11")] * 30 + [(5, "4.2")] * 15,
        grade_updates=2
        * [(index, *row) for index, row in enumerate(_generate_grades(rng)[25:])],
        course_roster=[
            (learner, max(learner // 7, 2)) for learner in [*LEARNERS[3:], 98, 200]
        ],
        log_files=[
            (index - 2, "same.csv", text) for index, text in enumerate(LOG_FILES)
        ],
        grade_files=[
            (index, "../odd name", text) for index, text in enumerate(GRADE_FILES)
        ],
        scoring_requests=_generate_requests(rng),
        saved_models=_generate_models(rng),
    )
    return str(folder)


def write_tables(folder, **rows_by_table):
    """Write every platform table as Parquet. Tables not provided are written empty."""
    for table, schema in SCHEMAS.items():
        fields = [column.split() for column in schema.split(", ")]
        arrays = {
            name: pa.array(
                [row[index] for row in rows_by_table.get(table, [])],
                _ARROW_TYPES[data_type],
            )
            for index, (name, data_type) in enumerate(fields)
        }
        pq.write_table(pa.table(arrays), folder / f"{table}.parquet")


def _generate_log(rng, learners, first_seq):
    actions = [(START_TIMES[3], SHARED_ACCOUNT)] * (2 * len(learners))
    actions += [
        (START_TIMES[3] + timedelta(seconds=rng.uniform(0, 900)), SHARED_ACCOUNT)
        for _ in range(8 * len(learners))
    ]
    rng.shuffle(actions)
    for learner in rng.choices([*learners, None], k=4 * len(learners)):
        event_time = rng.choice(START_TIMES)
        for _ in range(rng.randint(1, 9)):
            event_time += timedelta(seconds=rng.choice(TIME_STEPS_SECONDS))
            actions.append((event_time if rng.random() > 0.05 else None, learner))
    text_values = [None, "", "Forum", "forum"]
    return [
        (
            first_seq + 3 * index,
            *action,
            *map(rng.choice, (text_values, text_values, LABELS)),
        )
        for index, action in enumerate(actions)
    ]


def _generate_grades(rng):
    grades = [
        (learner, f"{rng.uniform(0, 20):.2f}")
        for learner in [*LEARNERS[5:], 98, 300, None]
    ]
    return grades + [
        (rng.choice([*LEARNERS, 301]), text)
        for text in INVALID_GRADES + EDGE_CASE_GRADES
    ]


def _generate_requests(rng):
    edge_values = [
        None,
        float("nan"),
        float("inf"),
        -float("inf"),
        -1.0,
        -0.0,
        2.5,
        1e20,
        4000.0,
    ]
    feature_rows = [[float(rng.randint(0, 9)) for _ in range(6)] for _ in range(4)] * 2
    for index, value in enumerate(edge_values):
        feature_rows.append(
            [value if position == index % 6 else 3.0 for position in range(6)]
        )
    return [
        (index, *features) for index, features in enumerate([*feature_rows, [None] * 6])
    ]


def _generate_models(rng):
    def generate_coefficients():
        ranges = [(0, 9), (0.5, 5), (-1, 1)] * 6
        return [rng.uniform(low, high) for low, high in ranges]

    model_ids = rng.sample(range(100), 18)
    return [
        (model_id, "ridge", rng.uniform(8, 12), *generate_coefficients())
        for model_id in model_ids
    ]
