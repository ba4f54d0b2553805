"""Import of comma-separated choice answers from made-up text files."""

from __future__ import annotations

import pytest

from strata.plans.choice_import import import_choice_answers

HEADER = "respondent_id,choice_id,alternative_id,cloud_storage,customer_support,cloud_services,price,choice\n"
TABLES = {"table": "import_test", "rejected": "import_test_rejected"}


def write(folder, **files) -> str:
    folder.mkdir()
    for name, text in files.items():
        (folder / f"{name}.csv").write_text(HEADER + text, encoding="utf-8")
    return str(folder)


def test_quotes_missing_values_and_copies(spark, tmp_path):
    one = '3000000000,2,3,30gb,no,"email, video",p6,1\n' * 2
    two = '1,2,3," 30GB ","NA",NA,"say ""p6""\nörtlich, 日本",NA\n1,2,4,a b ,#x,\'y\',,0\n'
    rows = [tuple(r) for r in import_choice_answers(spark, write(tmp_path / "in", one=one, two=two), **TABLES).collect()]
    assert sorted(rows, key=str) == sorted(
        [(3000000000, 2, 3, "30gb", "no", "email, video", "p6", 1)] * 2
        + [(1, 2, 3, " 30GB ", None, None, 'say "p6"\nörtlich, 日本', None), (1, 2, 4, "a b ", "#x", "'y'", None, 0)],
        key=str,
    )
    assert spark.table(TABLES["rejected"]).count() == 0


def test_records_that_do_not_fit_are_set_aside(spark, tmp_path):
    bad = ["x,2,3,30gb,no,email,p6,1", "1,2,3,30gb", "1,2,3,30gb,no,email,p6,1,9"]
    path = write(tmp_path / "in", one="1,2,3,30gb,no,email,p6,1\n" + "\n".join(bad) + "\n")
    for _ in range(2):
        assert import_choice_answers(spark, path, **TABLES).count() == 1
        assert sorted(r.record for r in spark.table(TABLES["rejected"]).collect()) == sorted(bad)


def test_other_header_is_an_error(spark, tmp_path):
    path = write(tmp_path / "in", one="1,2,3,30gb,no,email,p6,1\n")
    (tmp_path / "in" / "one.csv").write_text("a,b,c,d,e,f,g,h\n1,2,3,30gb,no,email,p6,1\n")
    with pytest.raises(Exception, match="header"):
        import_choice_answers(spark, path, **TABLES)
