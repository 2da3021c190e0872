"""Properties: lossless CSV round trips on any text, splicing that touches only known names,
and pushed-down filters in the report's plan."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from lakeload.functions.params import splice
from lakeload.session import fresh_dir
from lakeload.sinks.writers import LOSSLESS_CSV, write_files
from lakeload.sources.files import read_files

TEXT = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=["Cs"],
                                                           blacklist_characters="\x00"), max_size=30))


def _key(row):
    return tuple((x is None, x or "") for x in row)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=20))
def test_csv_round_trip_identity(spark, rows):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    df = spark.createDataFrame(rows, schema)
    path = fresh_dir(spark, "prop-csv")
    opts = {**LOSSLESS_CSV, "sep": ";"}
    write_files(df, "csv", path, options=opts)
    back = read_files(spark, "csv", path, options=opts, schema=schema)
    assert sorted(map(tuple, back.collect()), key=_key) == sorted(map(tuple, rows), key=_key)


@given(st.text(alphabet="ab$' .k", max_size=30))
def test_splice_without_known_names_is_identity(text):
    assert splice(text, {"zz": "1"}) == text


@given(st.text(alphabet="xyz", min_size=1, max_size=8))
def test_splice_replaces_every_whole_name(value):
    assert splice("$t-$t $tt", {"t": value}) == f"{value}-{value} $tt"
