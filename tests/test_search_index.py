"""Searches through the index return what searches in the table do, and read one part of it."""

import datetime as dt
import os

import pytest

from shiftframe.operators.lookup import employee_search
from shiftframe.operators.search_index import index_rows, indexed_search, needed_pieces
from shiftframe.plans import jobs
from shiftframe.sources.tables import read_staff

# Names and codes made up for the test.
PEOPLE = [("a", "OPS-100%", "Ann Öster"), ("b", "ops_7", "STRASSE Σίσυφος"), ("c", "X\\Y-12", "Bo"), ("d", "", None),
          ("e", "aaaaaa", "aaaa"), ("f", "T1", "İpek Kelvin Kelvin"), ("g", "T1", "o.p.s")]
PATTERNS = ["ops", "OPS-", "ops_7", "100\\%", "o%s", "öster", "ster", "  ann ", "σίσ", "aaa", "x\\\\y-", "x\\y-1", "kel%vin",
            "nobody", "bo", "", "   ", "%", "p_k", "ops%zzz", "\\"]


def test_pieces_stop_at_wildcards_and_other_alphabets():
    assert needed_pieces(" Abcd%EF_ghi ") == ["abc", "bcd", "ghi"]
    assert needed_pieces("a\\%bc") == ["%bc", "a%b"]
    assert needed_pieces("stößel") == needed_pieces("ab") == needed_pieces("") == []


def test_small_table_with_odd_names(spark):
    now = dt.datetime(2024, 5, 1)
    staff = spark.createDataFrame([(*p, True, now) for p in PEOPLE],
                                  "id string, employee_code string, full_name string, is_active boolean, created_at timestamp")
    index = index_rows(staff).cache()
    for q in [*PATTERNS, None]:
        assert sorted(indexed_search(index, staff, q).collect()) == sorted(employee_search(staff, q).collect()), q
    index.unpersist()


def test_written_index_reads_one_part(spark, data_root, scratch_dir):
    tables, path = os.path.join(data_root, "sf0.01"), os.path.join(scratch_dir, "search")
    jobs.write_search_index(spark, tables, path)
    code = read_staff(spark, tables).first().employee_code
    for q in (code, code[:4], code[:2]):
        found = jobs.indexed_employee_search(spark, tables, path, q)
        assert found.collect() == jobs.employee_search(spark, tables, q).collect() != []
    plan = jobs.indexed_employee_search(spark, tables, path, code)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part" in plan and "(part#" in plan
    with pytest.raises(Exception, match="already exists|ALREADY_EXISTS"):
        jobs.write_search_index(spark, tables, path)
