"""Tests for CSV parsing and validation. All files are synthetic; some are deliberately malformed."""

from __future__ import annotations

import csv
import hashlib
import io
import random
import re
from dataclasses import replace
from datetime import date

import pytest
from hypothesis import strategies as st

from showledger.functions.casts import NULL_TOKENS
from showledger.model import USERS
from showledger.operators import ingest
from tests.support import assert_same_rows, make_csv_files, sorted_rows

HEADER = "user_id,signup_date,age\n"
FILE_VALIDATION_CASES = [
    ("", "empty", None),
    ("\N{BYTE ORDER MARK} \r\n\t\n", "empty", None),
    (HEADER, "ok", 0),
    ('\N{BYTE ORDER MARK}"signup_date"', "ok", 0),
    ("\n \n" + HEADER + '\nu1\n \t\r\n,,\n""\n', "ok", 3),
    (HEADER + '"a\n\nb",junk,NA\r\n5" disk,,"7"', "ok", 2),
    (HEADER + 'a "b\nc" d\n', "ok", 2),
    (HEADER + 'u1,"a""', "open_quote", None),
    (HEADER + 'u1,,,,\nu2,"a\nb\nc\nd\ne\n', "open_quote", None),
    ('user_id,"signup_date\n', "open_quote", None),
    (HEADER + "u1,,,\n", "long_record", None),
    ("age,age\n1,2,3\n", "long_record", None),
    ("user id,user_id,nonsense\n", "repeated_column", None),
    ("signup_date,,Unnamed: 2,Unnamed: 2\n,a,b,c\n", "ok", 1),
    (",signup_date\n", "unknown_column", None),
    ("signup_date, \n", "unknown_column", None),
    ("Age\n", "unknown_column", None),
    ("age\nabc\n", "missing_column", None),
    (HEADER + "u1,,abc\n", "bad_number", None),
    (HEADER + "u1,, \n", "bad_number", None),
    (HEADER + "u1,,3000000000\n", "bad_number", None),
]


def test_validation_returns_first_matching_verdict_per_file(spark):
    cases = [*FILE_VALIDATION_CASES, (None, "unreadable", None)]
    files = make_csv_files(spark, *((USERS.file_name, body) for body, *_ in cases))
    results = ingest.dry_run_validation(files).select(
        "file_id", "verdict", "record_count"
    )
    assert_same_rows(
        results, [(n, *expected) for n, (_, *expected) in enumerate(cases)]
    )


def test_year_validation_accepts_text_but_rejects_fractions(spark):
    files = make_csv_files(
        spark,
        *(
            ("content_raw.csv", f"release_date\n{year}")
            for year in ["TBA", "2019.5", "1e30"]
        ),
    )
    results = ingest.dry_run_validation(files).select("file_id", "verdict")
    assert sorted_rows(results) == [(0, "ok"), (1, "bad_number"), (2, "bad_number")]


def test_fallback_date_format_can_be_configured(spark):
    files = make_csv_files(
        spark, (USERS.file_name, "signup_date\n2024-03-16\n17/03/2024\n30/02/2024\n")
    )
    files = replace(files, date_format="dd/MM/yyyy")
    signup_dates = ingest.typed_records(files).select("signup_date")
    assert_same_rows(signup_dates, [[date(2024, 3, 16)], [date(2024, 3, 17)], [None]])
    assert sorted_rows(ingest.coerced_values(files).select("raw_value")) == [
        ("30/02/2024",)
    ]


def test_header_names_are_normalized(spark):
    header = ', device  type ,"a,""b",Unnamed: 0.1,Unnamed:_0.2,,unnamed_x,Unnamed'
    mapping = ingest.header_mapping(
        make_csv_files(spark, (USERS.file_name, header), ("other", header))
    )
    assert [tuple(row)[2:] for row in mapping.orderBy("column_index").collect()] == [
        ("", "subscription_id"),
        (" device  type ", "device_type"),
        ('a,"b', 'a,"b'),
        ("Unnamed: 0.1", "payment_id"),
        ("Unnamed:_0.2", "log_id"),
        ("", None),
        ("unnamed_x", "unnamed_x"),
        ("Unnamed", None),
    ]


def test_types_are_inferred_from_all_values(spark):
    body = "age,signup_date,country,user_id,device_type\n"
    body += f"1,NA,TRUE,1,true\n-2,,false,{2**63},1\n3\n"
    assert sorted_rows(
        ingest.infer_column_types(make_csv_files(spark, (USERS.file_name, body)))
    ) == [
        (0, "age", "bigint", 3, 0),
        (0, "country", "boolean", 2, 1),
        (0, "device_type", "string", 2, 1),
        (0, "signup_date", "empty", 0, 3),
        (0, "user_id", "double", 2, 1),
    ]


def test_very_long_fields_do_not_cause_stack_overflow(spark):
    text = 'a",\n' * 200_000
    body = 'signup_date,country\n,"' + text.replace('"', '""') + '"\n'
    records = ingest.typed_records(
        make_csv_files(spark, (USERS.file_name, body)), [USERS]
    )
    assert sorted_rows(records.select("country", "defect")) == [
        (text, ingest.NO_DEFECT)
    ]


fields = st.text('ab"", \n\n\r\\é\U0001f3ac', max_size=8)


def parse_csv_reference(text: str) -> list[list[str]] | None:
    """Parse CSV text into records, or return None if a quoted field is unterminated."""
    records = []
    record = [""]
    state = "start"
    is_blank = True
    for char in re.findall(r"\r\n|.", text + "\n", re.DOTALL):
        is_blank &= char.isspace()
        if char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif state == "quoted" or (state, char) == ("closed", '"'):
            record[-1], state = record[-1] + char, "quoted"
        elif char == ",":
            record, state = [*record, ""], "start"
        elif char.endswith("\n"):
            records += [] if is_blank else [record]
            record, state, is_blank = [""], "start", True
        else:
            record[-1], state = record[-1] + char, "plain"
    return None if state == "quoted" else records
