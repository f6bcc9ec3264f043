"""Tests for loading CSV files, with a character-by-character reference parser. Malformed files are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

from lectern.plans.collection import load_export_folder
from lectern.sources.published import read_published


def reference_parse_record(text, start):
    """Return the fields and end offset of the record at ``start``; fields are None if its quoting is malformed."""
    fields, state = [""], "fresh"
    for offset in range(start, len(text)):
        character = text[offset]
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character * (state == "quoted")
        elif text.startswith(("\n", "\r\n"), offset):
            return fields, offset
        elif character == ",":
            fields, state = [*fields, ""], "fresh"
        elif character == '"' and state != "plain":
            fields[-1], state = fields[-1] + '"' * (state == "closed"), "quoted"
        elif character == '"' or state == "closed":
            break
        else:
            fields[-1], state = fields[-1] + character, "plain"
    return None, text.index("\n", start)


def reference_parse_records(text):
    """Yield the starting line number, raw text and fields of each record."""
    text = text.removeprefix("\ufeff")
    start = 0
    line_no = 1
    text += "\n" * (text[-1:] not in "\n")
    while start < len(text):
        fields, end = reference_parse_record(text, start)
        yield line_no, text[start:end].removesuffix("\r"), fields
        start, line_no = (
            text.index("\n", end) + 1,
            line_no + text.count("\n", start, end) + 1,
        )


def write(directory, contents_by_name):
    directory.mkdir()
    for name, text in contents_by_name.items():
        (directory / f"{name}.csv").write_bytes(text.encode())
    return str(directory)


def test_uses_per_file_headers_and_isolates_malformed_records(spark, tmp_path):
    contents_by_name = {
        "a": '\ufeff"comment",,legacyId\r\n"x\r\n\r\n""y""",z,1\r\n\r\n"comment",,legacyId\r\n"open,,2\r\nlast ,,3',
        "b": 'legacyId,comment\n4,"three\n5,lines\nlong",extra\n6,NA\n7,a"b\n8,"never closed\n',
        "c": "",
    }
    write(tmp_path / "files", contents_by_name)
    loaded_df = load_export_folder(
        spark, "files", f"{tmp_path}/out", base=str(tmp_path)
    )
    rows = loaded_df.select(
        "file_name", "line_no", "status", "review_id", "comment_text", "prof_id"
    ).collect()
    assert sorted(rows) == [
        ("a.csv", 2, "ok", 1, 'x\r\n\r\n"y"', None),
        ("a.csv", 7, "malformed", None, None, None),
        ("a.csv", 8, "ok", 3, "last ", None),
        ("b.csv", 2, "malformed", None, None, None),
        ("b.csv", 5, "ok", 6, None, None),
        ("b.csv", 6, "malformed", None, None, None),
        ("b.csv", 7, "malformed", None, None, None),
    ]
    quarantined = read_published(spark, f"{tmp_path}/out", "quarantine").collect()
    assert ("b.csv", 2, '4,"three\n5,lines\nlong",extra') in quarantined
