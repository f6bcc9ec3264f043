"""Generate small, entirely synthetic test tables with nulls, duplicates, ties and a skewed key."""

from __future__ import annotations

import csv
import io
import random
from datetime import timedelta

import pyarrow.parquet as pq

from lectern.learning.registry import MODELS
from lectern.sources.pages import PROFESSOR_FIELDS, REVIEW_FIELDS
from lectern.sources.tables import column_names, table_path
from tests.support import NOON, arrow_table, make_fetch_row, make_page_body

PHRASES = [
    "clear lectures",
    "the exams were hard",
    "kind and fair",
    "I'll pass",
    "zzz",
    "Café oﬃce hours",
    "room 101b",
    "٣ quizzes",
    "tab\there",
    'she said "no", twice',
    "two\nlines",
    "back\\slash",
    "Q&A;",
    "wide\u2003gap",
    "🔥🔥",
]
COMMENTS = [
    None,
    "",
    " ",
    "No Comments",
    "\xa0no comments\t",
    "no comments!",
    "a &amp; b",
    "&#39;",
    "123",
    "aa bb",
    "N/A",
]
TAGS = [
    "Kind",
    "kind",
    " KIND\t",
    "Strict  marking",
    "Strict marking",
    "3rd-year",
    "you'll see",
    "★",
    "推荐",
    "",
    "-Funny",
]
RATINGS = [1.0, 2.0, 3.0, 4.0, 5.0] * 4 + [None, 0.5, 4.5, 5.5, -1.0, 0.0]
DATES = [
    None,
    "",
    "2018-05-06",
    "2019-02-30 10:00:00 +0000 UTC",
    "2019-03-10 02:30:00 +0000 UTC",
    "2019-12-31 23:30:00 -0800",
    "2020-01-06 00:00:00 +0000 UTC",
    "2020-01-06 05:29:59 +0530 UTC",
    "2020-12-01 00:00:00 +0000",
    "2021-01-01 00:00:00 -0800 PST",
]
NUMBERS = [
    "0.5",
    "0.5",
    "0.25",
    " 0.75 ",
    "5e-1",
    "+.5",
    "1.",
    None,
    "",
    "nan",
    "inf",
    "1e999",
    "0,5",
    "51%",
    "1d",
    "0x1p2",
]


class _EdgeCaseTableGenerator:
    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self.pick = self._random.choice

    def _with_copies(self, make_row, count: int) -> list[dict]:
        rows = [make_row() for _ in range(count)]
        return rows + self._random.sample(rows, count // 10)

    def _some(self, values: list, max_count: int) -> list:
        return self._random.choices(values, k=self._random.randint(0, max_count))

    def _professor_id(self) -> int:
        return self.pick([1, self._random.randint(2, 40), self._random.randint(2, 40)])

    def _time(self):
        return NOON - timedelta(minutes=self.pick([0, 0, 1, 60, 570]))

    def _run(self) -> dict:
        return {
            "run_id": self.pick([1, 1, 2, 3]),
            "target_col": self.pick(["clarity", "difficulty"]),
        }

    def _review(self) -> dict:
        return {
            "review_id": self._random.randint(1, 600),
            "prof_id": self.pick([self._professor_id()] * 12 + [None]),
            "clarity_rating": self.pick(RATINGS),
            "difficulty_rating": self.pick(RATINGS),
            "class_name": self.pick([None, "", "N/A", "CHEM14", "chem14", " 14"]),
            "comment_text": self.pick(
                [". ".join(self._some(PHRASES, 12))] * 5 + [self.pick(COMMENTS)]
            ),
            "date_text": self.pick(DATES),
            "rating_tags": self.pick(["--".join(self._some(TAGS, 4))] * 5 + [None]),
        }

    def _professor(self) -> dict:
        return {
            "prof_id": self.pick(
                [1, self._random.randint(10, 50), self._random.randint(10, 50)]
            ),
            "first_name": self.pick([None, "", "Ada"]),
            "last_name": self.pick([None, "O'Neil, Jr."]),
            "school_name": self.pick([None, "", "North", "South"]),
            "department": self.pick([None, "", "Maths", "maths"]),
            "avg_rating": self.pick([None, 0.0, 4.5]),
            "num_ratings": self.pick([None, 0, 20, 21, 21]),
            "would_take_again_pct": self.pick([None, -1.0, 80.0]),
            "avg_difficulty": self.pick([None, 2.0]),
        }

    def _pages(self, crawl: str, make_node) -> list[dict]:
        pages = []
        cursors = [None, None, "", "a", "b", "c"]
        for fetch_id in range(240):
            nodes = [
                self.pick([make_node()] * 8 + [None, {}])
                for _ in range(self._random.randint(0, 4))
            ]
            body = make_page_body(
                nodes,
                self.pick(cursors),
                self.pick([True] * 4 + [False]),
                crawl,
                resultCount=self.pick([None, 3, 90]),
            )
            invalid_bodies = [
                None,
                "",
                body[:-1],
                body[:40],
                body + " x",
                '{"data":{"node":null}}',
                '{"errors":[]}',
                f"[{body}]",
            ]
            walk_id = self.pick(
                [1, self._random.randint(2, 45), self._random.randint(2, 45)]
            )
            request = {
                "walk_id": walk_id,
                "prof_id": walk_id,
                "school_id": walk_id % 4,
                "request_cursor": self.pick(cursors),
            }
            response = {
                "fetched_at": self._time(),
                "http_status": self.pick([200] * 12 + [None, 429, 500]),
            }
            pages.append(
                make_fetch_row(
                    fetch_id,
                    self.pick([body] * 5 + [self.pick(invalid_bodies)]),
                    **request,
                    **response,
                )
            )
        return pages

    def reviews(self):
        return self._with_copies(self._review, 1300)

    def professors(self):
        return self._with_copies(self._professor, 60)

    def schools(self):
        return [
            {"school_id": n, "school_code": name[0], "school_name": name}
            for n, name in {1: "North", 2: "South", 9: "Far"}.items()
        ]

    def review_pages(self):
        def make_node() -> dict:
            review = {
                REVIEW_FIELDS[name]: value for name, value in self._review().items()
            }
            return review | self.pick(
                [{}, {}, {"comment": "a\ud83d b\x00\x9f \\ud83d \udd25c"}]
            )

        return self._pages("reviews", make_node)

    def professor_pages(self):
        def make_node() -> dict:
            school = self.pick(
                [
                    None,
                    {},
                    {"name": None},
                    {"name": "North"},
                    "South",
                    '{"name":"North"}',
                ]
            )
            return {
                PROFESSOR_FIELDS[name]: value
                for name, value in self._professor().items()
            } | {"school": school}

        return self._pages("professors", make_node)

    def review_csv(self):
        def make_line() -> str:
            buffer, review = io.StringIO(), self._review() | self.pick(
                [{}] * 5 + [{"clarity_rating": self.pick(NUMBERS)}]
            )
            review |= self.pick(
                [{}] * 9 + [{"prof_id": self.pick([" 7 ", "-7", "7.0", "9" * 19])}]
            )
            quoting = self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            csv.writer(buffer, quoting=quoting).writerow(
                review[name] for name in REVIEW_FIELDS
            )
            text = buffer.getvalue().removesuffix("\r\n")
            return self.pick(
                [text] * 20
                + [
                    "",
                    " ",
                    ",",
                    text + ",",
                    text[:12],
                    'a"b',
                    '"a"b',
                    ",".join(REVIEW_FIELDS.values()),
                ]
            )

        return [
            {"line_id": 900 - n, "file_name": f"{n % 2}.csv", "line_text": make_line()}
            for n in range(800)
        ]

    def stop_words(self):
        entries = [
            ("the", "english"),
            ("were", "english"),
            ("and", "english"),
            ("and", "campus"),
            ("room", "campus"),
        ]
        return [{"word": word, "list_name": name} for word, name in entries]

    def saved_topics(self):
        terms = [
            "clear",
            "clear lectures",
            "exams hard",
            "kind",
            "fair",
            "cafe",
            "office hours",
            "pass",
            "lines",
            "gap",
            "unused",
        ]
        return [
            {
                "term": term,
                "idf": 1 + self._random.random(),
                "weights": self._random.choices([0, 0, 0.1, 0.1, 0.7], k=8),
            }
            for term in terms
        ]

    def fold_scores(self):
        def make_fold_score() -> dict:
            scores = {
                name: self.pick([0.1, 0.2, 0.3] * 4 + [None])
                for name in ("accuracy", "macro_f1", "mae")
            }
            grid_cell = {
                "fold": self._random.randint(1, 6),
                "k": self.pick([3, 4, 5]),
                "model": self.pick(list(MODELS)[:2]),
            }
            return self._run() | grid_cell | scores | {"logged_at": self._time()}

        return self._with_copies(make_fold_score, 500)

    def saved_results(self):
        return [
            {name: self.pick(NUMBERS) for name in column_names("saved_results")}
            | self._run()
            | {
                "row_id": row_id,
                "result_type": self.pick(
                    ["cv_summary"] * 4 + ["test", "test_row", "CV_SUMMARY", None]
                ),
                "k": self.pick(
                    ["3", "3.0", " 5", "5", "5.5", "0", "3e10", "auto", None]
                ),
                "model": self.pick(list(MODELS)[:2]),
            }
            for row_id in range(300)
        ]

    def predictions(self):
        def make_prediction() -> dict:
            ratings = {
                name: self.pick([1, 2, 2, 3, 5, 5, 0, 6, None])
                for name in ("true_rating", "predicted_rating")
            }
            review = {
                "review_id": self._random.randint(1, 30),
                "prof_id": self.pick([None, self._professor_id()]),
            }
            return (
                self._run()
                | {
                    "model": "linear_svc",
                    "k": self.pick([3] * 40 + [5]),
                    "scored_at": self._time(),
                }
                | review
                | ratings
            )

        svc_predictions = self._with_copies(make_prediction, 400)
        xgboost_predictions = [
            row | {"model": "xgboost_cls", "predicted_rating": row["review_id"] % 6}
            for row in svc_predictions[::2]
        ]
        return svc_predictions + xgboost_predictions

    def raw_scores(self):
        values = [0.0, 0.25, 0.5, 0.5, 0.9, 1.0, 2.5, 3.5, 5.5, -0.5, 1e300] * 2 + [
            None
        ]
        families = ["regressor", "classifier", "ordinal", "Ordinal"]
        return [
            {
                "score_id": n,
                "review_id": n % 7,
                "model_family": self.pick(families),
                "scores": self._some(values, 5) if n % 30 else None,
            }
            for n in range(900)
        ]


def write_edge_case_tables(folder: str, tables: list[str], seed: int = 7) -> None:
    """Generate the given tables and write them to ``folder`` as Parquet."""
    generator = _EdgeCaseTableGenerator(seed)
    for table in tables:
        pq.write_table(
            arrow_table(table, getattr(generator, table)()), table_path(folder, table)
        )
