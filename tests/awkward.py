"""A small dataset of the edge-case rows most likely to break a job.

All names, addresses and malformed lines here are synthetic test data.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from proportia import study
from tests import pictures
from tests.helpers import add_rows

NAN, INF = math.nan, math.inf
START_TIME = datetime(2025, 1, 6)

NBSP = "\N{NO-BREAK SPACE}"
NAMES = [
    "Ann Lee",
    "Ann Leeson",
    "ann lee",
    "Bo",
    "Zoë (Z.) Ürt",
    "Иван Петров",
    "a.c",
    "O'Hara",
]
BLANK_NAMES = [None, "", " ", "nan", " NaN ", NBSP]
RACES = [
    "north",
    "north ",
    "North",
    "south",
    f"south{NBSP}",
    'east, "far"',
    "",
    " ",
    None,
]
GENDERS = ["woman", "man", "Man", "\tman", "x.y `z`", "", None]

SURVEY_HEADER = "Id,Start time,Completion time,Email,Name,Photo,race?,gender?"
MEASUREMENT_HEADER = ",".join([*study.TEXT_COLUMNS, *study.NUMERIC_COLUMNS])

# Pixel coordinates in a 1024 x 512 image. The face is 384 by 256, the nose 80 and the mouth 100
# wide, the pupils are 128 apart and each eye is 64 wide.
FACE_LANDMARKS = {
    10: (512, 64),
    152: (512, 448),
    234: (384, 256),
    454: (640, 256),
    468: (448, 192),
    473: (576, 192),
    33: (416, 192),
    133: (480, 192),
    263: (608, 192),
    362: (544, 192),
    102: (480, 288),
    292: (528, 352),
    61: (462, 368),
    291: (562, 368),
}


def scan(
    scan_id: int, path: str, landmark_overrides: dict | None = None, **overrides
) -> dict:
    """Build a scan record from `FACE_LANDMARKS`, with optional landmark and column overrides."""
    pixels = FACE_LANDMARKS | (landmark_overrides or {})
    points = [pixels.get(index, (0, 0)) for index in range(478)]
    landmarks = [
        point and {"x": point[0] / 1024, "y": point[1] / 512} for point in points
    ]
    return {
        "scan_id": scan_id,
        "file_path": path,
        "scanned_at": START_TIME + timedelta(hours=7 * scan_id),
        "decoded": True,
        "width": 1024,
        "height": 512,
        "landmarks": landmarks,
    } | overrides


def photo(path: str, content: bytes = b"", days: int = 0) -> dict:
    return {
        "file_path": path,
        "modified_at": START_TIME + timedelta(days=days),
        "file_size": len(content),
        "content": content,
    }


def make_lines(source_file: str, lines: list[str], first_id: int = 1) -> list[dict]:
    return [
        {
            "line_id": first_id + i,
            "source_file": source_file,
            "line_no": i + 1,
            "line_text": line,
        }
        for i, line in enumerate(lines)
    ]


def make_measurement(row_id: int, rng: random.Random, **overrides) -> dict:
    """Build a valid measurement record for a random face, with optional column overrides."""
    width = rng.lognormvariate(5.8, 0.5)
    ratios = rng.gauss(1.2, 0.07), rng.gauss(1.07, 0.09), rng.gauss(2.35, 0.15)
    nose_width = width * rng.gauss(0.42, 0.03)
    score = 100 - 50 * (abs(ratios[0] - 1.618) + abs(ratios[1] - 1.618)) / 1.618
    numeric_values = (
        score,
        *ratios,
        width * ratios[0],
        width,
        nose_width,
        nose_width * ratios[1],
    )
    return {
        "row_id": row_id,
        "filename": f"IMG_{row_id % 40}_{rng.choice(NAMES)}.jpg",
        "name": rng.choice([*NAMES, " Bo ", "Unknown", None, f"Person {row_id}"]),
        "race": rng.choice(RACES),
        "gender": rng.choice(GENDERS),
        "status": study.STATUS_SUCCESS,
        **dict(zip(study.NUMERIC_COLUMNS, numeric_values, strict=True)),
    } | overrides


def measurements() -> list[dict]:
    """Generate random rows with missing values and outliers; a third duplicate a single row."""
    rng = random.Random(1)
    rows = [make_measurement(3 * i - 20, rng) for i in range(160)]
    for row in rows[:40]:
        row[rng.choice(study.NUMERIC_COLUMNS)] = rng.choice(
            [None, NAN, INF, -INF, 0.0, -1.0]
        )
    for row in rows[40:70]:
        row[study.SCORE_COLUMN] = float(round(row[study.SCORE_COLUMN]))
    for row in rows[70:76]:
        row |= dict.fromkeys(study.NUMERIC_COLUMNS) | {
            "status": rng.choice([study.STATUS_NO_FACE, "success"])
        }
    for row in rows[76:88]:
        row["race"] = f"write-in {row['row_id']}"
    rows[90] |= {"eye_ratio": 40.0, "status": study.STATUS_CORRUPT, "filename": ".Bo"}
    rows[91] |= {
        "email": ' two\r\nlines, "quoted"\\',
        "filename": "x" * 250 + "Ann Leeson.",
    }
    rows[92] |= {
        "email": "NA",
        "name": "\N{GRINNING FACE}",
        "filename": "bo bo ann leeson.Bo",
    }
    rows[93] |= {
        "email": "lone\rreturn",
        "name": "\N{REPLACEMENT CHARACTER}",
        "filename": "abc",
    }
    hot_key_row = make_measurement(
        0, rng, name="Photo Booth", race="north", gender="woman"
    )
    return rows + [hot_key_row | {"row_id": 1000 + i} for i in range(80)]


def _make_responses() -> list[dict]:
    rng = random.Random(2)
    rows = [
        {
            "response_id": 2 * i,
            "name": rng.choice(
                [*NAMES, *BLANK_NAMES, f"{NBSP}Bo\t", *["Photo Booth"] * 7]
            ),
            "email": rng.choice([None, "", f" p{i}@mail.example "]),
            "race": rng.choice(RACES),
            "gender": rng.choice(GENDERS),
        }
        for i in range(90)
    ]
    return rng.sample(rows + rows[:10], 100)


def _make_photos_and_scans() -> tuple[list[dict], list[dict]]:
    paths = [
        "a/IMG_Ann Leeson.jpg",
        "b/IMG_Ann Leeson.jpg",
        "_in/.hidden/ИВАН ПЕТРОВ and Bo.v2.PNG",
        "Bo/nobody.webp",
        "_zoë (z.) ürt.tiff",
        "a/abc.bmp",
        "a/a.c.JPEG",
        "a/photo booth 1.jpg",
        "a/photo booth 2.jpg",
        "a/o'hara.jpg",
        "a/unscanned Bo.jpg",
    ]
    ignored_paths = [
        "a/.Bo.jpg",
        "a/Bo.Jpg",
        "a/Bo.tif",
        "a/Bo.jpg.bak",
        "a/Bo.",
        "jpg",
        "a/Bo.jpg\n",
    ]
    contents = [*pictures.SAMPLE_IMAGES.values(), b"", b"<html>"]
    files = [
        photo(path, contents[i % len(contents)], days=i % 3 * 2)
        for i, path in enumerate(paths + ignored_paths)
    ]
    scans = [
        scan(1, paths[0], decoded=False, width=None, height=None, landmarks=None),
        scan(20, paths[0], scanned_at=START_TIME - timedelta(days=30)),
        scan(2, paths[1]),
        scan(21, paths[1], decoded=False),
        *[scan(3, paths[2], {152: (512, 2000), 61: (-50, 368)})] * 3,
        scan(4, paths[3], {292: FACE_LANDMARKS[102]}),
        scan(5, paths[4], {10: (NAN, 64)}),
        scan(6, paths[5], landmarks=scan(0, "")["landmarks"][:468]),
        scan(7, paths[6], landmarks=[]),
        scan(8, paths[7], {133: FACE_LANDMARKS[33], 291: FACE_LANDMARKS[61]}),
        scan(9, paths[8], {473: None}),
        scan(10, paths[9], width=None),
        scan(11, "gone.jpg", {454: (INF, 0)}),
    ]
    return files, scans


def _make_survey_lines() -> list[dict]:
    first_file = [
        "\N{BYTE ORDER MARK}" + SURVEY_HEADER + "\r",
        "\r",
        "900,a,b,new@mail.example, Bo ,url,NA,man\r",
        '"7","","","","New, ""N"" Person","u,r,l","None"," "\r',
        '901,a,b,x,"Unclosed,url,north,man\r',
        "902,a,b,x,Too Few,url,north",
        "903,a,b,x,Too Many,url,north,man,",
    ]
    second_file = [
        SURVEY_HEADER,
        "",
        " ",
        "5,a,b,later@mail.example,Bo,url,south,null",
        "6,,,,nan,,,",
    ]
    invalid_ids = ("", "-1", "1.0", " 1", "\N{ARABIC-INDIC DIGIT THREE}", "1" * 19)
    second_file += [
        f"{invalid_id},a,b,x,Bad Id,url,north,man" for invalid_id in invalid_ids
    ]
    return make_lines("one.csv", first_file) + make_lines(
        "two.csv", second_file, first_id=100
    )


def _make_measurement_lines() -> list[dict]:
    existing_filename = measurements()[-1]["filename"]
    lines = [
        MEASUREMENT_HEADER,
        f'"{existing_filename}",First,,,,Success,70,1.2,1.1,2.3,120,100,40,44',
        f'"{existing_filename}", Second ,,,,Corrupt File,,NA,N/A,NaN,nan,None,null,"NULL"\r',
        'new.jpg,"a ""b"", c",NA,north,man,Success,7e1,+1.2,.5,2.,-1E-2,100,40,44',
        ",No File,,,,Success,1,1,1,1,1,1,1,1",
        'open.jpg,"Open,,,,Success,1,1,1,1,1,1,1,1',
        "short.jpg,Short,,,,Success,1,1",
    ]
    invalid_numbers = ("1d", "inf", "1e999", " 1", "1_0", "0x1p3", ".", "1e")
    lines += [
        f"bad.jpg,Bad,,,,Success,{value},1,1,1,1,1,1,1" for value in invalid_numbers
    ]
    return make_lines("batch.csv", lines)


def _make_class_predictions() -> list[dict]:
    rng = random.Random(3)
    labels = ["a", "A", "b ", "never true"]
    probabilities = [0.0, -0.0, 0.25, 0.25, 0.5, 1.0, None, NAN, INF]

    def make_prediction(index: int) -> dict:
        entries = [
            {
                "class_label": label,
                "probability": rng.choice([*probabilities, *[rng.random()] * 9]),
            }
            for label in [*labels, None]
        ]
        return {
            "prediction_id": 500 - index,
            "run_name": rng.choice(["knn_1", "knn_2", "knn_2", "plain", "_x"]),
            "fold": index % 3,
            "data_split": rng.choice(["train", "test"]),
            "actual": rng.choice([*labels[:3], None]),
            "predicted": rng.choice([*labels[1:], None]),
            "probabilities": rng.choice([entries, entries, entries + [None], [], None]),
        }

    tied_run_rows = [
        {"prediction_id": 600 + i, "run_name": run, "actual": "a", "predicted": "a"}
        for i, run in enumerate(["twin_b", "twin_a"])
    ]
    unlabelled_row = {"prediction_id": 700, "run_name": "twin_a", "data_split": "train"}
    extra_rows = [
        {"fold": 0, "data_split": "test"} | row
        for row in [*tied_run_rows, unlabelled_row]
    ]
    return [make_prediction(i) for i in range(200)] + extra_rows


def _make_score_predictions() -> list[dict]:
    runs = {
        "reversed": [
            (1.0, 3.0),
            (2.0, 2.0),
            (3.0, 1.0),
            (NAN, 1.0),
            (1.0, None),
            (INF, 1.0),
        ],
        "perfect_constant": [(0.1, 0.1)] * 7,
        "wrong_constant": [(0.1, 0.1), (0.1, 0.2), (0.1, 0.1)],
        "single": [(5.0, 4.0)],
        "nothing": [(None, None)],
    }
    predictions = [(run, *pair) for run, pairs in runs.items() for pair in pairs]
    common_fields = {"fold": 0, "data_split": "test"}
    return [
        {"prediction_id": i, "run_name": run, "actual": actual, "predicted": predicted}
        | common_fields
        for i, (run, actual, predicted) in enumerate(predictions)
    ]


def weights() -> list[dict]:
    rows = [
        ("plain", "linear", "golden_score", "intercept", 9.0, 9.0, 70.0),
        ("plain", "linear", "golden_score", "face_ratio", 1.2, 0.07, 2.0),
        ("plain", "linear", "golden_score", "eye_ratio", 2.3, 0.0, -1.0),
        ("flat", "linear", "golden_score", "intercept", 0.0, 1.0, 70.0),
        ("lost", "linear", "golden_score", "row_id", 0.0, 1.0, 1.0),
        ("other", "linear", "eye_ratio", "intercept", 0.0, 1.0, 2.0),
        ("huge", "logistic", "up", "face_width", 300.0, 1.0, 1e6),
        ("huge", "logistic", "down", "face_width", 300.0, 1.0, -1e6),
        ("huge", "logistic", "Level", "eye_ratio", 2.3, 0.1, 1.0),
        ("tied", "logistic", "b", "intercept", 0.0, 1.0, 1.0),
        ("tied", "logistic", "B", "intercept", 0.0, 1.0, 1.0),
        ("blind", "logistic", "a", "intercept", 0.0, 1.0, 1.0),
        ("blind", "logistic", "b", "Face_Ratio", 0.0, 1.0, 1.0),
    ]
    columns = "model_name model_kind outcome feature feature_mean feature_scale coefficient".split()
    return [dict(zip(columns, row, strict=True)) for row in rows]


def centres() -> list[dict]:
    rows = [
        (1, 0, 0.0, 0.0, 0.0),
        (2, 0, -1.0, 0.0, 0.0),
        (2, 1, 1.0, 0.0, 0.5),
        (3, 0, 0.0, 12.0, 0.0),
        (3, 4, 0.0, 0.0, -1.0),
        (3, 7, 0.0, 0.0, 1.0),
        (4, 0, 0.5, 0.0, 0.0),
        (4, 1, 0.5, 0.0, 0.0),
        (4, 2, -0.5, 0.0, 0.0),
        (4, 3, 99.0, 99.0, 99.0),
    ]
    columns = ["k", "cluster_no", *study.CLUSTER_AXES.values()]
    return [dict(zip(columns, row, strict=True)) for row in rows]


def _make_embeddings() -> list[dict]:
    rng = random.Random(4)
    vectors = [[0.5, *(rng.gauss(0, 1) for _ in range(63))] for _ in range(100)]
    invalid_vectors = [[value, *vectors[1][1:]] for value in (None, NAN, INF, -INF)]
    all_vectors = (
        vectors
        + [vectors[0]] * 50
        + invalid_vectors
        + [None, [], [1.0] * 63, [1.0] * 65]
    )
    return [{"vec_id": i, "embedding": vector} for i, vector in enumerate(all_vectors)]


def tables() -> dict[str, list[dict]]:
    files, scans = _make_photos_and_scans()
    return {
        "measurements": measurements(),
        "survey_responses": _make_responses(),
        "photo_files": files,
        "face_meshes": scans,
        "survey_lines": _make_survey_lines(),
        "measurement_lines": _make_measurement_lines(),
        "class_predictions": _make_class_predictions(),
        "score_predictions": _make_score_predictions(),
        "model_weights": weights(),
        "cluster_centres": centres(),
        "embeddings": _make_embeddings(),
    }


def write(data_dir: Path) -> str:
    """Write each table as two Parquet part files and return the data directory."""
    for table, records in tables().items():
        add_rows(data_dir, table, records[0::2])
        add_rows(data_dir, table, records[1::2])
    return str(data_dir)
