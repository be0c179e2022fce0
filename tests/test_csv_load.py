"""CSV extracts written by hand: other column orders, quoted line breaks, rejected rows."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from workforce.operators.csv_load import load_csv_extracts
from workforce.sources.csv_extract import MissingColumnError, read_extract
from workforce.sources.versions import read_stored


@pytest.fixture
def extracts(tmp_path):
    # Made-up people.
    (tmp_path / "may.csv").write_text(
        "Employee ID,First Name,Last Name,Hiredate,Job Title,Salary\n"
        ' E1 ,Ann,"Lee, ""Al""\nJunior",2020-01-02,Analyst,"85,000.50"\n'
        "E2,Bo,Ray,soon,,$5\n"
        ",Cy,Fox,2020-01-01,Clerk,1\n")
    june = tmp_path / "june"
    june.mkdir()
    (june / "_SUCCESS").write_text("")
    (june / "b.csv").write_text("﻿Salary,Hiredate,EmployeeID,Last Name,First Name,Termdate\n7,01/31/2021,E3,Poe,Di,00/00/0000\n")
    (june / "a.csv").write_text("First Name,Last Name,Hiredate,Employee ID,Shoe Size\n\"Ed\",Kay, ,\"\t\",44\n")
    (june / "none.csv").write_text("Employee ID,First Name,Last Name,Hiredate\n")
    return {"may": str(tmp_path / "may.csv"), "june": str(june)}


def test_rows_are_loaded_by_their_own_headers(spark, extracts, tmp_path):
    target, problems = str(tmp_path / "employees"), str(tmp_path / "problems")
    report = {r.source_file: tuple(r)[1:] for r in load_csv_extracts(spark, extracts, target, problems).collect()}
    assert report == {"may": (3, 2, 1, 1, 1), "june": (2, 1, 1, 1, 0)}
    rows = {r.employee_id: r for r in read_stored(spark, target).collect()}
    assert set(rows) == {"E1", "E2", "E3"}
    assert (rows["E1"].last_name, rows["E1"].salary, rows["E1"].job_title) == ('Lee, "Al"\nJunior', Decimal("85000.50"), "Analyst")
    assert (rows["E3"].first_name, rows["E3"].hiredate, rows["E3"].salary) == ("Di", dt.date(2021, 1, 31), Decimal("7.00"))
    assert (rows["E2"].hiredate, rows["E2"].salary, rows["E2"].city) == (None, None, None)

    kept = [tuple(r) for r in read_stored(spark, problems).collect()]
    values = {r for r in kept if r[2]}
    assert values == {("may", "E2", "hiredate", "soon"), ("may", "E2", "salary", "$5"), ("june", "E3", "termdate", "00/00/0000")}
    rejected = {r[0]: json.loads(r[3]) for r in kept if not r[2]}
    assert rejected["may"]["first_name"] == "Cy" and rejected["june"]["employee_id"] == "\t" and len(kept) == 5


def test_append_keeps_earlier_rows(spark, extracts, tmp_path):
    target, problems = str(tmp_path / "employees"), str(tmp_path / "problems")
    for mode, people in (("replace", 3), ("append", 6), ("replace", 3)):
        assert sum(r.rows_loaded for r in load_csv_extracts(spark, extracts, target, problems, mode).collect()) == 3
        assert read_stored(spark, target).count() == people and read_stored(spark, problems).count() == people * 5 // 3
    with pytest.raises(ValueError):
        load_csv_extracts(spark, extracts, target, problems, "merge")


def test_a_missing_column_stops_the_load(spark, extracts, tmp_path):
    (tmp_path / "june" / "c.csv").write_text("Employee ID,First Name,Last Name\nE9,A,B\n")
    with pytest.raises(MissingColumnError, match="c.csv.*hiredate"):
        load_csv_extracts(spark, extracts, str(tmp_path / "employees"), str(tmp_path / "problems"))
    assert not (tmp_path / "employees.versions").exists()


def test_an_extract_without_rows(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "only header.csv").write_text("Employee ID,First Name,Last Name,Hiredate\n")
    assert read_extract(spark, str(tmp_path / "only header.csv")).count() == 0
    found = load_csv_extracts(spark, {"a": str(tmp_path / "only header.csv")}, str(tmp_path / "e"), str(tmp_path / "p")).collect()
    assert [tuple(r) for r in found] == [("a", 0, 0, 0, 0, 0)]
