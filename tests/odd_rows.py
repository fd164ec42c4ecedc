"""Edge-case rows for every table. All data is synthetic, including the corrupted text and phone numbers."""

import json
import random
from datetime import datetime, timedelta, timezone

NAN, INF = float("nan"), float("inf")
BASE_TIMESTAMP = datetime(2025, 3, 4, 10, 0, tzinfo=timezone.utc)

_FRAGMENTS = [
    *"0179aZ_ ,.-/!?$£€<>'&;#\t\n\r\x1c\x85\xa0",
    "12",
    "345",
    ",000",
    " 67",
    "-890",
    "www.",
    "HTTPS://",
    "httpſ://",
    "å£",
    "â£",
    "Ì¼",
    "&amp;",
    "&pound",
    "&#163;",
    "&#x1F600;",
    "&#0;",
    "&nope;",
    "½",
    "²",
    "⁄",
    "é",
    "İ",
    "ΟΣ",
    "ǅ",
    "ß",
    "ª",
    "Ⅻ",
    "Ⓐ",
    "１２",
    "٣",
    "𝟗",
    "𝐀",
    "𠀀",
    "😀",
    "\N{COMBINING ACUTE ACCENT}",
    "\N{ZERO WIDTH SPACE}",
    "\N{LINE SEPARATOR}",
    "\N{IDEOGRAPHIC SPACE}",
    "\N{OSMANYA DIGIT ONE}",
    "<URL>",
    "<url>",
    "free",
    "Call now",
    "Mice",
    "hi",
    "last",
    "chance",
    "NOW",
]


def generate_fuzz_texts(count: int, seed: int) -> list[str]:
    """Generate random strings from the fragments most likely to expose regex edge cases."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_FRAGMENTS, k=rng.randint(1, 14))) for _ in range(count)
    ]


TEXTS = [
    None,
    "",
    " ",
    "\t\r\n\x1f\xa0",
    "k ok",
    "Go, a BUS",
    "&amp;amp;",
    "&#1;",
    "âå£5",
    "pay £2500 by 3/4",
    "8am é1234567",
    "1 234-567 89abc",
    "Box42K at 8am",
    "www.a1.test",
    "Two MICE, <NUM> café!",
    "<a B\n c> it's o'er'n",
    "GO4 A! !!!?? !? 1234 1234567 ¼x",
    "Dear all, last... chance",
    "high, I know",
    "geese Data 007 ponies",
    "7" * 20_000,
    "1 " * 10_000 + "2x",
    "1" + ",000" * 5_000 + "x",
    "£1" + ",000" * 5_000,
    "!" * 20_000,
    "ab" * 10_000,
    *generate_fuzz_texts(300, seed=1),
]

CSV_FILES = [
    b"",
    b"\n\r\n",
    b"v1,v2",
    b"v1,v2,,,\r\n",
    b"\n\nv1,v2\n\nham,after empty lines\r\n\r\n\nspam,last",
    b'"v1","v2"\nham,"a, b\r\nc ""d"" \\"\nspam,""\n""\n,\n \nham\nham,one,two,three\nham, padded \n',
    b"text,v2,target,v1\nleft,right,first,second\n",
    b"v1,text\nham,half raw\n",
    b"label,v1,v2\nx,ham,both\n",
    b"V1,V2\nham,wrong case\n",
    b"v1, v2\nham,space\n",
    b'v1,v2\nham,5" nail\nham,lone\rreturn\nham,NA\nnull,\xa3\x85\n',
    b"v1,v2,,,\nham,a,,, \nham,a,b,c,\nham,a,b,c,d,e\n,,,,x\n",
    b"v1,v2,,,,\nham,a,b,c,d,e\n",
    "text,label\ncafé,ham\n,spam\n ,unsure\n".encode(),
    b'v1,v2\nham,"' + b'x"",\n' * 10_000 + b'"\n',
]


def _make_entry(**overrides) -> dict:
    return {
        "preprocessing_mode": "stem",
        "vectorizer_mode": "count_word_char",
        "spam_f1": 0.5,
    } | overrides


HISTORIES = [
    "",
    "{}",
    "null",
    "[{}]",
    '{"a": {}} trailing',
    '{"a": {"b": {}},}',
    "[" * 100_000,
    '{"m": {"h": {"accuracy": 0.1}, "g": {}, "h": {"accuracy": 0.2, "accuracy": 0.3}}, "n": {"h": {}}, "n": 1}',
    '{"model_name": 5, "config": {"z": null, "a": {"y": 1e-5, "x": "é"}, "f": 1.0}, "config_hash": ""}',
    '{"model_name": "a \\"b\\"]", "config": null, "config_hash": "kept", "recorded_at_utc": null, "accuracy": NaN}',
    json.dumps(
        {
            "note": "{}",
            "logistic_regression": {
                "a": _make_entry(
                    accuracy="0.931",
                    spam_recall=0.5000005,
                    weighted_f1=NAN,
                    config={"svd_components": 3.0},
                ),
                "skipped": [1],
                "b": _make_entry(
                    accuracy="n/a",
                    spam_recall=0.0078125,
                    pr_auc=True,
                    recorded_at_utc="2025-01-02T03:04:05",
                ),
                "c": _make_entry(
                    accuracy=1,
                    threshold="1e-1",
                    recorded_at_utc="2025-01-02T03:04:05.5+05:30",
                    config=[],
                ),
                "d": _make_entry(
                    accuracy=10**400,
                    spam_f1="1_0",
                    confusion_matrix_threshold={"tn": 2**70, "fp": "1", "tp": 4},
                ),
            },
            "boosted_trees": {
                "a": _make_entry(
                    accuracy=-INF, weighted_f1=0.0078125, recorded_at_utc="yesterday"
                ),
                "b": _make_entry(accuracy="Infinity", preprocessing_mode=7),
            },
        }
    ),
]

_rng = random.Random(2)
SCORES_BY_RUN = {
    1: [("spam", 0.9), ("spam", 0.7), ("spam", 0.6), ("ham", 0.7), ("ham", 0.2)],
    2: [
        ("spam", 0.5),
        ("ham", 0.5),
        ("ham", -0.0),
        ("ham", 0.0),
        ("spam", 1.0),
        ("ham", 5e-324),
    ],
    3: [
        ("Spam", 0.5),
        (None, 0.5),
        ("spam", None),
        ("spam", NAN),
        ("ham", -1.0),
        ("ham", 1.5),
        ("ham", INF),
    ],
    4: [("ham", 0.9), ("ham", 0.1)],
    5: [("spam", 0.1), ("ham", 0.9)],
    6: [
        (_rng.choice(["ham", "spam"]), 0.5 + _rng.random() * 1e-12)
        for _ in range(3_000)
    ],
}

_SENT_TIMESTAMPS = (
    None,
    BASE_TIMESTAMP - timedelta(microseconds=1),
    BASE_TIMESTAMP - timedelta(days=30_000, minutes=1),
)

_RESULTS = [
    {
        "result_id": -1,
        "config": None,
        "model_name": None,
        "accuracy": NAN,
        "spam_f1": INF,
    },
    {
        "result_id": -2,
        "config": {"test_size": 1e-5, "model_params": {"max_iter": 5}},
        "model_name": "m",
        "accuracy": 0.1,
    },
    {
        "result_id": -3,
        "config": {"test_size": 1e-5, "model_params": {"max_iter": 5}},
        "model_name": "m",
        "accuracy": 0.2,
    },
    {
        "result_id": -4,
        "config": {"data_path": 'é"\\\x7f😀', "model_params": {}},
        "model_name": "m",
    },
]

ROWS_BY_TABLE = {
    "corpus_rows": [
        *(
            {"msg_id": -i, "v1": ("ham", "spam", None)[i % 3], "v2": text}
            for i, text in enumerate(TEXTS)
        ),
        *(
            {"msg_id": 2**62 + i, "v1": "ham", "v2": text}
            for i, text in enumerate(TEXTS[:40])
        ),
        {"msg_id": 2**63 - 1, "v1": "", "v2": None, "c3": "only overflow"},
    ],
    "corpus_files": [
        {"file_id": -i, "file_path": f"odd/{i}.csv", "content": content}
        for i, content in enumerate(CSV_FILES)
    ],
    "inbox": 2
    * [
        {
            "inbox_id": -i,
            "sender_id": i % 3 or None,
            "sent_at": _SENT_TIMESTAMPS[i % 3],
            "received_at": BASE_TIMESTAMP,
            "text": text,
        }
        for i, text in enumerate(TEXTS)
    ],
    "lemma_forms": [
        {"form": form, "lemma": lemma}
        for form, lemma in [
            ("mice", "mouse"),
            ("mice", "mouse"),
            ("geese", "goose"),
            ("geese", "Goose"),
            ("geese", "ganders"),
            ("data", "Data  Points"),
            ("007", "agent"),
            ("<num>", "number"),
            ("k", ""),
            ("mouse", "rodent"),
        ]
    ],
    "run_configs": [
        {
            "run_id": 1,
            "threshold": 0.7,
            "min_precision_for_recommendation": 1.5,
            "test_size": NAN,
            "model_params": {},
        },
        {
            "run_id": 2,
            "threshold": NAN,
            "min_precision_for_recommendation": 0.0,
            "data_path": 'é"\\/\n\x7f😀',
        },
        {
            "run_id": 4,
            "threshold": 1e16,
            "test_size": 1e-5,
            "model_params": {"learning_rate": INF},
            "svd_components": 0,
        },
    ],
    "run_scores": [
        {"run_id": run_id, "msg_id": 10**6 - i, "target": target, "score": score}
        for run_id, scores in SCORES_BY_RUN.items()
        for i, (target, score) in enumerate(scores)
    ],
    "history_files": [
        {"output_dir": f"odd/{i}", "content": content}
        for i, content in enumerate(HISTORIES)
    ],
    "run_results": 2
    * [
        result | {"output_dir": "odd/7", "recorded_at": BASE_TIMESTAMP}
        for result in _RESULTS
    ],
}
