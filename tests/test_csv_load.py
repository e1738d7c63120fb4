"""Reading CSV exports: what fits is kept exactly, what does not is set aside."""

import os

import pytest
from pyspark.sql.types import DateType, DecimalType, IntegerType, StringType, StructField, StructType

from martlet.sources.raw import UNREADABLE, read_csv_checked

SCHEMA = StructType().add("id", IntegerType()).add("price", DecimalType(18, 2)).add("city", StringType())


def written(folder, text):
    path = os.path.join(folder, "shops.csv")
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)
    return path


def test_lines_that_do_not_fit_are_set_aside(spark, tmp_folder):
    # Made-up rows: three good ones, a wrong number, one field too few, one too many.
    path = written(tmp_folder, '﻿city,id,price\n"casa ""nova"", x",1,2.50\n" 01\nb",2,\n"",3,1.00\n'
                               'a,x,1.00\nb,5\nc,6,1.00,extra\n')
    rows = read_csv_checked(spark, path, SCHEMA).collect()
    good = [(r.id, r.price and str(r.price), r.city) for r in rows if r[UNREADABLE] is None]
    assert good == [(1, "2.50", 'casa "nova", x'), (2, None, " 01\nb"), (3, "1.00", None)]
    assert len(rows) == 6


def test_values_are_not_rounded_or_cut_to_fit(spark, tmp_folder):
    schema = StructType([*SCHEMA, StructField("day", DateType())])
    path = written(tmp_folder, "id,price,city,day\n1,2.555,,2018-01-02\n2,2.550,,2018-01-02\n3,1,,2018-01-02 10:00:00\n"
                               "4.5,1,,2018-01-02\n5,1e1,,2018-1-2\n")
    rows = read_csv_checked(spark, path, schema).collect()
    assert [r[UNREADABLE] is None for r in rows] == [False, True, False, False, True]


def test_missing_column_is_an_error(spark, tmp_folder):
    with pytest.raises(ValueError, match="price"):
        read_csv_checked(spark, written(tmp_folder, "id,city\n1,a\n"), SCHEMA)
